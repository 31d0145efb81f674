"""Link documents whose sets of word n-grams are similar: an exact grouped prefix join.

Two sets whose Jaccard similarity reaches the threshold share an element among the first few
of each, in any order that all sets use.  The order puts n-grams of many documents last, so
that common passages give no candidates.  Documents with equal sets are one node, and nodes
with equal size and prefix form one group.  Groups are filtered by shared prefix n-grams and
size, then their members are verified on whole sets.

Only the classes of linked documents are asked for, so a node is first compared with one
random partner per shared n-gram.  All other candidate pairs are compared only while their ends are
still in different classes.  No link between classes is lost, and a large group of near
copies costs one comparison per member instead of one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidystar.llm import bit_filter
from tidystar.llm.graphs import connected_components
from tidystar.llm.text_arrays import (
    WHITE_SPACE, byte_table, hash_spans, mix, shingle_hashes, spans, text_slices,
)
from tidystar.llm.workers import prepare_workers, release_tables
from tidystar.session import materialize

#: N-grams in more documents than this come last in the order.
COMMON = 12
#: Times every group is compared with random partners before all open pairs are.
PARTNER_ROUNDS = 1
#: Documents are counted for the quarter of n-grams with the lowest hashes, which is where
#: the prefixes lie.
_COUNTED = np.uint64(1 << 62)
#: First prefix n-grams by which a pair of groups is known to share an earlier n-gram.
HEAD = 8
#: Size of the bitmap that holds, per hash bucket, whether a set has an odd number of n-grams.
PARITY_BITS = 512
_TABLE = byte_table(lower=True)


def document_shingles(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; a shorter text is one n-gram."""
    for _, data, offsets in text_slices(texts):
        starts, ends, borders = spans(data, offsets, WHITE_SPACE)
        words = hash_spans(data, starts, ends, _TABLE) if len(starts) else np.zeros(0, np.uint64)
        shingles = shingle_hashes(words, size)
        for a, b in zip(borders[:-1].tolist(), borders[1:].tolist()):
            if b - a >= size:
                yield np.unique(shingles[a:b - size + 1])
            elif b > a:
                yield shingle_hashes(words[a:b], b - a) + np.uint64(b - a)
            else:
                yield np.zeros(0, np.uint64)


def _common_shingles(rows: DataFrame, size: int) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_tables()
        held, total = [], 0

        def flush():
            shingles, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(shingles.view(np.int64)), pa.array(counts)], ["shingle", "n"])
        for batch in batches:
            for found in document_shingles(batch.column("text"), size):
                held.append(found[:np.searchsorted(found, _COUNTED)])
                total += len(held[-1])
                if total > 2_000_000:
                    yield flush()
                    held, total = [], 0
        if held:
            yield flush()
    counts = rows.select("text").mapInArrow(count, "shingle long, n long")
    return bit_filter.build(counts.groupBy("shingle").agg(F.sum("n").alias("n"))
                            .filter(F.col("n") > COMMON).select("shingle"))


def _size_fits(a: str, b: str, percent: int) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _parity_columns() -> list[Column]:
    return [F.col("parity")[k].alias(f"parity{k}") for k in range(PARITY_BITS // 64)]


def _suffixed(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*[name + suffix for name in df.columns])


def _may_link(percent: int) -> Column:
    """False only if the parities (null: unknown) prove two sets too different to link."""
    apart = sum((F.bit_count(F.col(f"parity{k}_a").bitwiseXOR(F.col(f"parity{k}_b")))
                 for k in range(PARITY_BITS // 64)), F.lit(0))
    most = (100 - percent) * (F.col("n_a") + F.col("n_b"))
    return F.coalesce(apart * (100 + percent) <= most, F.lit(True))


def _plausible(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that their sizes and parities do not rule out."""
    known = members.select("node", "n", *_parity_columns())
    return (pairs.join(_suffixed(known, "_a").withColumnRenamed("node_a", "a"), "a")
            .join(_suffixed(known, "_b").withColumnRenamed("node_b", "b"), "b")
            .filter(_may_link(percent)).select("a", "b").distinct())


def _linked(pairs: DataFrame, rows: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets reach the threshold.

    ``pairs`` is a stored table.  Only the texts in it are cut into n-grams again, so the sets
    of all other documents are neither stored nor shuffled.
    """
    wanted = pairs.sparkSession.sparkContext.broadcast(
        bit_filter.build(pairs.select("a").union(pairs.select("b"))))

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_tables()
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            batch = batch.filter(pa.array(bit_filter.contains(wanted.value, ids)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.array([x.view(np.int64) for x in
                           document_shingles(batch.column("text"), size)],
                          pa.list_(pa.int64()))], ["node", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_tables()
        for batch in batches:
            left, right = batch.column("left"), batch.column("right")
            keep = []
            for row in range(batch.num_rows):
                x, y = left[row].values.to_numpy(), right[row].values.to_numpy()
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    sets = materialize(rows.filter("doc_id is not null")
                       .mapInArrow(read_sets, "node long, shingles array<long>"), "shingle-sets")
    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
            .select("a", "b", "left", "right").mapInArrow(compare, "a long, b long"))


def _first_shared(percent: int) -> Column:
    """False if two entries of an n-gram rule out a link by their positions, or share an earlier one.

    All n-grams that two sets share stand at or after the first one in both.  So the first one alone
    must leave room for enough others, and the later ones need not give the pair again.
    """
    most = F.least(F.col("n_a") - F.col("pos_a"), F.col("n_b") - F.col("pos_b"))
    earlier = F.arrays_overlap(F.slice("head_a", F.lit(1), F.col("pos_a")),
                               F.slice("head_b", F.lit(1), F.col("pos_b")))
    return (most * (100 + percent) >= percent * (F.col("n_a") + F.col("n_b"))) & ~earlier


def _group_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """The pairs (lead_a, lead_b) of groups in different classes that share an n-gram and may link.

    A pair comes once for its first shared n-gram, and again only if that is not in both heads.
    """
    entries = entries.withColumnRenamed("shingle", "gram")
    return (_suffixed(entries, "_a")
            .join(_suffixed(entries, "_b"),
                  (F.col("gram_a") == F.col("gram_b")) & (F.col("lead_a") < F.col("lead_b"))
                  & (F.least("low_a", "low_b") < F.greatest("high_a", "high_b"))
                  & _size_fits("n_a", "n_b", percent) & _may_link(percent) & _first_shared(percent))
            .select("lead_a", "lead_b"))


def _partners(entries: DataFrame, attempt: int, percent: int) -> DataFrame:
    """Distinct pairs (a, b) of every lead with one random lead per n-gram and band of sizes.

    After the first attempt only leads of different classes are paired.
    """
    band = F.floor(F.log("n") / float(-np.log(percent / 100))).alias("band")
    classes = [F.col("low")] if attempt else [F.col("lead").alias("low")]
    banded = entries.select("shingle", band, "lead", "n", *classes)
    chosen = banded.groupBy("shingle", "band").agg(F.min(F.struct(
        F.xxhash64("shingle", "lead", F.lit(attempt)).alias("order"), "lead", "n", "low"))
        .alias("partner"))
    return (banded.join(chosen, ["shingle", "band"])
            .filter((F.col("low") != F.col("partner.low")) & _size_fits("n", "partner.n", percent))
            .select(F.least("lead", "partner.lead").alias("a"),
                    F.greatest("lead", "partner.lead").alias("b")).distinct())


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Words are runs without ASCII white space, A-Z lower-cased.  Documents link when their
    sets of ``size``-word n-grams have a Jaccard similarity of at least ``percent`` / 100.
    ``component_id`` is the smallest id reachable by links.  A document without words has no
    n-gram and links with nothing; one with a null id has a null component.  Rows that share
    an id count as one document with the links of all of them.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    common = spark.sparkContext.broadcast(_common_shingles(rows, size))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_tables()
        for batch in batches:
            out = {"n": [], "key": [], "check": [], "prefix": [], "parity": []}
            for found in document_shingles(batch.column("text"), size):
                n = len(found)
                last = bit_filter.contains(common.value, found.view(np.int64))
                length = n - (percent * n + 99) // 100 + 1 if n else 0
                prefix = np.concatenate([found[~last], found[last]])[:length]
                out["n"].append(n)
                out["key"].append(int(mix(found).sum().view(np.int64)))
                out["check"].append(int(np.bitwise_xor.reduce(mix(found + np.uint64(n)))
                                        .view(np.int64)) if n else 0)
                out["prefix"].append(prefix.view(np.int64))
                odd = np.bincount((found & np.uint64(PARITY_BITS - 1)).astype(np.int64),
                                  minlength=PARITY_BITS) & 1
                out["parity"].append(np.packbits(odd.astype(np.uint8)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(out["n"], pa.int64()),
                 pa.array(out["key"], pa.int64()), pa.array(out["check"], pa.int64()),
                 pa.array(out["prefix"], pa.list_(pa.int64())),
                 pa.array(out["parity"], pa.list_(pa.int64()))],
                ["doc_id", "n", "key", "check", "prefix", "parity"])
    described = materialize(rows.mapInArrow(
        describe, "doc_id long, n long, key long, check long, prefix array<long>, "
                  "parity array<long>"), "sets")
    same = ["n", "key", "check"]
    nodes = materialize(described.filter("n > 0 and doc_id is not null").groupBy(*same)
                        .agg(F.min("doc_id").alias("node")), "nodes")
    firsts = described.join(nodes.withColumnRenamed("node", "doc_id"), ["doc_id", *same],
                            "left_semi").dropDuplicates(["doc_id", *same])
    members = firsts.select(F.col("doc_id").alias("node"), "n",
                            F.xxhash64("prefix").alias("prefix_key"), "prefix", "parity")
    groups = members.groupBy("n", "prefix_key").agg(F.min("node").alias("lead"))
    members = materialize(members.join(groups, ["n", "prefix_key"])
                          .select("node", "n", "lead", "parity",
                                  F.when(F.col("node") == F.col("lead"), F.col("prefix"))
                                  .alias("prefix")),
                          "members")
    entries = members.filter("node = lead").select("lead", "n",
                                                   F.posexplode("prefix").alias("pos", "shingle"))
    shared = entries.groupBy("shingle").agg(F.min("lead").alias("first"), F.max("lead").alias("last")) \
        .filter("last > first").select("shingle")
    entries = materialize(entries.join(shared, "shingle", "left_semi"), "prefix-entries")

    inside = members.filter("node > lead").select(F.col("lead").alias("a"), F.col("node").alias("b"))
    # Each lead meets one random partner per shared n-gram, each member its lead.  In a large
    # class of near copies these few links join nearly all of it.
    links, tried = None, None
    for attempt in range(PARTNER_ROUNDS):
        pairs = _partners(entries, attempt, percent)
        pairs = pairs.union(inside).distinct() if tried is None else \
            pairs.join(tried, ["a", "b"], "left_anti")
        pairs = materialize(_plausible(pairs, members, percent), "pairs")
        tried = pairs if tried is None else tried.union(pairs)
        found = materialize(_linked(pairs, rows, size, percent), "links")
        links = found if links is None else links.union(found)
        placed = materialize(members.drop("prefix")
                             .join(connected_components(links), "node", "left")
                             .select("node", "n", "lead", "parity",
                                     F.coalesce("component", "node").alias("component")), "classes")
        spread = placed.groupBy("lead").agg(F.min("component").alias("low"),
                                            F.max("component").alias("high"))
        entries = entries.select("shingle", "lead", "n", "pos").join(spread, "lead")
        still_open = entries.groupBy("shingle").agg(
            F.min("low").alias("l"), F.max("high").alias("h")).filter("l < h").select("shingle")
        entries = materialize(entries.join(still_open, "shingle", "left_semi"), "open-entries")

    # Groups that share an n-gram and are not yet in one class: compare all their members.
    # The parities of two sets differ in no more bits than the sets differ in n-grams.
    alone = placed.groupBy("lead").agg(F.count("*").alias("size")).filter("size = 1").select("lead")
    parities = placed.join(alone, "lead").select("lead", "parity")
    heads = members.filter("node = lead").select("lead", F.slice("prefix", 1, HEAD).alias("head"))
    entries = entries.join(heads.join(parities, "lead", "left"), "lead").select(
        "shingle", "lead", "n", "pos", "head", "low", "high", *_parity_columns())
    group_pairs = (_group_pairs(entries, percent).distinct()
                   .union(spread.filter("low < high").select("lead", "lead")))
    member = placed.select("lead", "node", "n", "component", *_parity_columns())
    pairs = materialize(
        group_pairs.join(_suffixed(member, "_a"), "lead_a").join(_suffixed(member, "_b"), "lead_b")
        .filter((F.col("component_a") != F.col("component_b")) & _may_link(percent))
        .select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b"))
        .distinct().join(tried, ["a", "b"], "left_anti"), "open-pairs")
    links = links.union(_linked(pairs, rows, size, percent))
    # Rows with a repeated id tie their sets together.
    classes = connected_components(links.union(
        described.filter("n > 0 and doc_id is not null").join(nodes, same)
        .filter("doc_id > node").groupBy("doc_id").agg(F.min("node").alias("a"),
                                                       F.max("node").alias("b"))
        .filter("a < b").select("a", "b")))
    return (described.select("doc_id", *same).join(nodes, same, "left")
            .join(classes, "node", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(),
                           F.coalesce("component", "node", "doc_id")).alias("component_id")))
