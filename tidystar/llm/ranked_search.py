"""Ranked lexical search: the documents that score highest for each item of a query set.

Every document becomes a sparse vector over the words of the items: its saturated, length-
normalised word counts as integers.  An item is the vector of its word weights, so a score is an
inner product, and ball trees over blocks of documents find the largest ones exactly
(:mod:`tidystar.llm.ball_tree`).  Each task keeps its best documents per item from block to
block, which lets later blocks skip more, and returns only those.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidystar.llm.ball_tree import BallTree, SparseRows
from tidystar.llm.text_arrays import byte_table, hash_spans, spans, text_slices
from tidystar.llm.workers import prepare_workers
from tidystar.operators.surrogate import number_rows
from tidystar.session import materialize

#: Items searched in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 2000
#: Documents in one ball tree.
TREE_ROWS = 4000

_VALUES = byte_table(lower=True)
# Words are runs of ASCII letters, digits and all characters beyond ASCII.
_GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _words(texts) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, word hashes, first word of each text and the total) of runs of texts."""
    for row, data, offsets in text_slices(texts):
        starts, ends, firsts = spans(data, offsets, _GAPS)
        yield row, hash_spans(data, starts, ends, _VALUES), firsts


def _word_counts(vocabulary):
    """Tasks' work: the length of each text and how often it holds each vocabulary word."""
    def count(batches):
        keys = vocabulary.value
        for batch in batches:
            lengths, sizes, terms, counts = [], [], [], []
            for _, words, firsts in _words(batch["text"]):
                place = np.minimum(np.searchsorted(keys, words), len(keys) - 1)
                known = np.flatnonzero(keys[place] == words)
                owner = np.searchsorted(firsts, known, side="right") - 1
                pairs, times = np.unique(owner * len(keys) + place[known], return_counts=True)
                lengths.append(np.diff(firsts))
                sizes.append(np.bincount(pairs // len(keys), minlength=len(firsts) - 1))
                terms.append(pairs % len(keys))
                counts.append(times)
            if not lengths:
                continue
            starts = pa.array(np.concatenate([[0], np.cumsum(np.concatenate(sizes))]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.concatenate(lengths), pa.int64()),
                 pa.ListArray.from_arrays(starts, pa.array(np.concatenate(terms), pa.int32())),
                 pa.ListArray.from_arrays(starts, pa.array(np.concatenate(counts), pa.int64()))],
                names=["doc_id", "length", "terms", "counts"])
    return count


def _flat(column) -> tuple[np.ndarray, np.ndarray]:
    """Values and row starts of a list column."""
    starts = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))])
    return column.flatten().to_numpy(), starts.astype(np.int64)


def _holders(width: int):
    """Tasks' work: how many documents hold each word, one row per word seen."""
    def count(batches):
        total = np.zeros(width, np.int64)
        for batch in batches:
            total += np.bincount(_flat(batch["terms"])[0], minlength=width)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])],
                                         names=["term", "documents"])
    return count


def _best_documents(shared, size: int):
    """Tasks' work: the ``size`` best documents of the partition for every item."""
    def search(batches):
        queries, total, length = shared.value
        kept: list[list] = [[] for _ in queries]
        doubles = queries.astype(float)

        def search_block(held) -> None:
            labels = np.concatenate([b["doc_id"].to_numpy() for b in held])
            terms, starts = _flat(pa.concat_arrays([b["terms"] for b in held]))
            times, _ = _flat(pa.concat_arrays([b["counts"] for b in held]))
            lengths = np.concatenate([b["length"].to_numpy() for b in held])
            m = 75 + (25 * lengths * total) // length
            weights = (1_000_000_000 * times) // (1000 * times + 12 * np.repeat(m, np.diff(starts)))
            tree = BallTree(SparseRows(terms, weights, starts), queries.shape[1])
            for item, bounds in enumerate(tree.bounds(doubles)):
                tree.search(queries[item], bounds, kept[item], size, labels)

        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows >= TREE_ROWS:
                search_block(held)
                held, rows = [], 0
        if rows:
            search_block(held)
        found = [(item, -label, score) for item, best in enumerate(kept) for score, label in best]
        yield pa.RecordBatch.from_arrays(
            [pa.array([f[k] for f in found], pa.int64()) for k in range(3)],
            names=["item", "doc_id", "score"])
    return search


def _rank_block(docs: DataFrame, texts: list[str], size: int) -> DataFrame | None:
    """The best documents (item, doc_id, score) for the texts of one pass, by their position."""
    spark = docs.sparkSession
    counts = [Counter() for _ in texts]
    for row, words, firsts in _words(pa.array(texts, pa.string())):
        for i in range(len(firsts) - 1):
            counts[row + i].update(words[firsts[i]:firsts[i + 1]].tolist())
    keys = np.array(sorted(set().union(*counts)), np.uint64)
    if not len(keys):
        return None
    vectors = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _word_counts(spark.sparkContext.broadcast(keys)),
        "doc_id long, length long, terms array<int>, counts array<long>"), "word-counts")
    total, length = vectors.filter("length > 0").agg(F.count("*"), F.sum("length")).first()
    if not total:
        return None
    holders = np.zeros(len(keys), np.int64)
    for row in (vectors.select("terms").mapInArrow(_holders(len(keys)), "term int, documents long")
                .groupBy("term").agg(F.sum("documents").alias("documents")).collect()):
        holders[row.term] = row.documents
    weights = [math.floor(1000 * math.log((2 * total + 2) / (2 * int(df) + 1))) for df in holders]
    queries = np.zeros((len(texts), len(keys)), np.int64)
    for item, words in enumerate(counts):
        for word, times in words.items():
            term = int(np.searchsorted(keys, np.uint64(word)))
            queries[item, term] = weights[term] * times
    shared = spark.sparkContext.broadcast((queries, int(total), int(length)))
    return (vectors.filter(F.size("terms") > 0)
            .mapInArrow(_best_documents(shared, size), "item long, doc_id long, score long"))


def rank_documents(docs: DataFrame, items: DataFrame, size: int = 20,
                   items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """The ``size`` documents with the highest scores above 0 for every item.

    ``docs`` has ``doc_id`` (an integer) and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are ignored.  Null texts hold no words.  Documents with equal scores are ranked
    by ``doc_id``; rows without one cannot be named and are left out.  A document row that repeats an id is ranked like any other.  Item rows that
    repeat each other count once; two texts under one ``item_id`` are ranked separately.  Items
    without a word that some document holds return no row.
    """
    prepare_workers(docs.sparkSession)
    docs = docs.filter("doc_id is not null")
    numbered = materialize(number_rows(
        items.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct(),
        ["item_id", "text"], "item", -1), "search-items")
    found = docs.sparkSession.createDataFrame([], "item long, doc_id long, score long")
    for start in range(0, numbered.count(), items_per_pass):
        texts = [row.text for row in numbered.filter(
            F.col("item").between(start, start + items_per_pass - 1)).orderBy("item").collect()]
        block = _rank_block(docs, texts, size)
        if block is not None:
            found = found.unionByName(block.withColumn("item", F.col("item") + start))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    best = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)
    return (best.join(numbered.select("item", "item_id"), "item")
            .select("item_id", "rank", "doc_id", "score"))
