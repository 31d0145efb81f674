"""Remove passages that repeat an earlier document.

A line here is a sentence or the rest of a text line, so that a passage inside a longer line
is found too.  A passage is a run of consecutive lines with enough words.  Every passage
consists of shortest runs: from each line on and up to each line, as few lines as hold enough
words.  Each shortest run has an owner, the document with the smallest id that holds it, and
goes from all later documents.  So no pair of documents is compared, and a passage goes
wherever, in whatever order and however often either document holds it.  The owner of a run
loses its lines only to documents before it, so no passage disappears from the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidystar.llm.text_arrays import (
    WHITE_SPACE, byte_table, hash_spans, spans, text_slices,
)
from tidystar.llm.workers import prepare_workers, release_tables
from tidystar.session import materialize

#: Repeated runs of lines with fewer words stay.
MIN_BLOCK_WORDS = 20
_TABLE = byte_table(lower=False)
_SENTENCE_END = np.isin(np.arange(256), list(b".!?"))


def _line_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where lines begin: text starts, after line breaks, after a sentence end and a space."""
    begins = np.zeros(len(data) + 1, bool)
    begins[1:] = data == 10
    begins[2:] |= (data[1:] == 32) & _SENTENCE_END[data[:-1]]
    begins[offsets] = True
    return np.flatnonzero(begins[:-1])


def shortest_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, stops) of the shortest runs of lines with enough words, from each line on and
    up to each line.

    Those inside a longer run cover all its lines.  Each line has a word at least.
    """
    total = np.append(0, np.cumsum(words))
    stops = np.searchsorted(total, total + MIN_BLOCK_WORDS)
    starts = np.flatnonzero(stops < len(total))
    back = np.searchsorted(total, total - MIN_BLOCK_WORDS, side="right") - 1
    # Where the run without its last line is long enough too, no run from a line on is the same.
    ends = np.flatnonzero((back >= 0) & (np.append(0, total[:-1]) - total[back] >= MIN_BLOCK_WORDS))
    return np.append(starts, back[ends]), np.append(stops[starts], ends)


def document_runs(texts: pa.Array
                  ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(line starts, first lines, last lines, hashes) of the shortest runs of each text.

    White space around a line does not count, and a blank line belongs to the line before it.
    """
    for _, data, offsets in text_slices(texts):
        first, last, _ = spans(data, offsets, WHITE_SPACE)
        begins = _line_starts(data, offsets)
        word = np.append(np.searchsorted(first, begins), len(first))
        full = np.diff(word) > 0
        begins, word = begins[full], np.append(word[:-1][full], len(first))
        lines = hash_spans(data, first[word[:-1]], last[word[1:] - 1], _TABLE)
        starts, stops = shortest_runs(np.diff(word))
        document = np.searchsorted(offsets, begins, side="right")
        inside = document[starts] == document[stops - 1]
        starts, stops = starts[inside], stops[inside]
        order = np.argsort(starts, kind="stable")
        starts, stops = starts[order], stops[order]
        hashes = hash_spans(np.arange(len(lines)), starts, stops, lines).view(np.int64)
        line = np.searchsorted(begins, offsets)
        run = np.searchsorted(starts, line)
        for k, offset in enumerate(offsets[:-1]):
            a, b = run[k], run[k + 1]
            yield (begins[line[k]:line[k + 1]] - offset, starts[a:b] - line[k],
                   stops[a:b] - 1 - line[k], hashes[a:b])


def repeated_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, runs): hashes of the shortest runs that an earlier document holds."""
    prepare_workers(docs.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_tables()
        for batch in batches:
            runs = [np.unique(x) for *_, x in document_runs(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(runs, pa.list_(pa.int64()))],
                ["doc_id", "runs"])
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    holders = materialize(rows.filter("doc_id is not null and text is not null")
                          .mapInArrow(read, "doc_id long, runs array<long>"), "document-runs"
                          ).select("doc_id", F.explode("runs").alias("run"))
    # Stored, so that the join reads two plain shuffles and can split a run in very many documents.
    owners = materialize(holders.groupBy("run").agg(F.min("doc_id").alias("owner"),
                                                    F.max("doc_id").alias("last"))
                         .filter("last > owner").select("run", "owner"), "run-owners")
    return (holders.join(owners, "run").filter("doc_id > owner")
            .groupBy("doc_id").agg(F.collect_set("run").alias("runs")))


def _without_runs(text: str, begins: np.ndarray, firsts: np.ndarray, lasts: np.ndarray
                  ) -> tuple[str, int]:
    """``text`` without the lines of the given runs, and their number."""
    edges = np.bincount(firsts, minlength=len(begins) + 1) \
        - np.bincount(lasts + 1, minlength=len(begins) + 1)
    keep = np.cumsum(edges)[:-1] == 0
    data = np.frombuffer(text.encode(), np.uint8)
    bounds = np.append(begins, len(data))
    bounds[0] = 0
    return data[np.repeat(keep, np.diff(bounds))].tobytes().decode(), int((~keep).sum())


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
                          ) -> DataFrame:
    """``docs`` without the passages that repeat an earlier document.

    Adds ``removed_lines`` (blank ones do not count) and ``removed_words``.  An exact copy of
    an earlier document of enough words keeps an empty text.  Rows with a null id or text stay
    as they are, and rows that share an id are not compared with each other.
    """
    docs = docs.drop("removed_lines", "removed_words")
    gone = materialize(repeated_runs(docs, doc_id, text), "repeated-runs").select(
        F.col("doc_id").alias("_id"), F.col("runs").alias("_runs"))
    joined = docs.join(gone, F.col(doc_id).cast("long") == F.col("_id"), "left").drop("_id")
    names = docs.columns
    schema = T.StructType([*docs.schema.fields, T.StructField("removed_lines", T.LongType()),
                           T.StructField("removed_words", T.LongType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_tables()
        for batch in batches:
            texts, runs = batch.column(text).to_pylist(), batch.column("_runs")
            counts = [(0, 0)] * len(texts)
            touched = np.flatnonzero(runs.is_valid())
            found = document_runs(batch.column(text).take(pa.array(touched)))
            for row, (begins, firsts, lasts, hashes) in zip(touched.tolist(), found):
                repeated = np.isin(hashes, runs[row].values.to_numpy())
                if repeated.any():
                    before = len(texts[row].split())
                    texts[row], lines = _without_runs(texts[row], begins, firsts[repeated],
                                                      lasts[repeated])
                    counts[row] = lines, before - len(texts[row].split())
            columns = {name: batch.column(name) for name in names}
            columns[text] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(
                [*columns.values(), pa.array([a for a, _ in counts], pa.int64()),
                 pa.array([b for _, b in counts], pa.int64())], schema.names)
    return joined.mapInArrow(cut, schema)
