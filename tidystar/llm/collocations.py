"""Phrases whose words occur together far more often than their parts alone suggest.

Everything is counted per language.  Texts become streams of the numbers of frequent words, kept
as a table.  Phrases are then counted length by length with one pass over the streams and one
shuffle each.  Both parts of a frequent phrase, without its last and without its first word, are
frequent too, so tasks only count the phrases whose parts are in a bitmap of the frequent phrases
one word shorter.  The bitmap has a fixed size, lets every frequent phrase through and is the only
thing sent to the tasks, however many phrases there are.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidystar.llm import bit_filter
from tidystar.llm.text_arrays import byte_table, hash_spans, mix, spans, text_slices
from tidystar.llm.workers import prepare_workers
from tidystar.operators.surrogate import number_rows
from tidystar.session import materialize

#: Entries of a dictionary that is sent to every task at once.
SHARD_ENTRIES = 1_000_000

_VALUES = byte_table(lower=True)
_BORDERS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_GAPS = _BORDERS | np.isin(np.arange(256), list(b" \t"))
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def _word_keys(batch):
    """(bytes, word starts, word ends, word keys, first word of each text) of runs of texts.

    A key is a hash of the word and of its text's language.
    """
    langs = {lang: np.uint64(int.from_bytes(hashlib.blake2b(
        lang.encode(), digest_size=8).digest())) for lang in pc.unique(batch["lang"]).to_pylist()}
    lang_keys = np.array([langs[lang] for lang in batch["lang"].to_pylist()], np.uint64)
    for row, data, offsets in text_slices(batch["text"]):
        starts, ends, firsts = spans(data, offsets, _GAPS)
        owners = np.repeat(np.arange(row, row + len(offsets) - 1), np.diff(firsts))
        keys = mix(hash_spans(data, starts, ends, _VALUES) ^ lang_keys[owners])
        yield data, starts, ends, keys, firsts, owners


def _count_words(batches):
    """Tasks' work: every word of a run of texts with its key and number of occurrences."""
    for batch in batches:
        langs = batch["lang"].to_pylist()
        for data, starts, ends, keys, _, owners in _word_keys(batch):
            unique, first, counts = np.unique(keys, return_index=True, return_counts=True)
            text = data.tobytes().translate(_LOWER)
            words = [text[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([langs[i] for i in owners[first].tolist()], pa.string()),
                 pa.array(words, pa.binary()).cast(pa.string()),
                 pa.array(unique.view(np.int64)), pa.array(counts)],
                names=["lang", "word", "key", "times"])


def _streams(batches):
    """Tasks' work: each text as its word keys, with a 0 before every piece of the text."""
    for batch in batches:
        for data, starts, _, keys, firsts, _ in _word_keys(batch):
            pieces = np.cumsum(_BORDERS[data])[starts] if len(starts) else starts
            border = np.ones(len(keys), bool)
            border[1:] = pieces[1:] != pieces[:-1]
            border[firsts[:-1][np.diff(firsts) > 0]] = True
            before = np.cumsum(border)
            stream = np.zeros(len(keys) + (before[-1] if len(keys) else 0), np.int64)
            stream[np.arange(len(keys)) + before] = keys.view(np.int64)
            ends = firsts + np.r_[0, before][firsts]
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(stream))],
                names=["keys"])


def _number_words(dictionary, last: bool):
    """Tasks' work: replace the keys found in one part of the dictionary by minus their number.

    The ``last`` part turns all keys left into 0 and drops repeated zeros.
    """
    def number(batches):
        keys, numbers = dictionary.value
        for batch in batches:
            column = batch["keys"]
            stream = column.flatten().to_numpy()
            sizes = column.value_lengths().to_numpy(zero_copy_only=False)
            place = np.minimum(np.searchsorted(keys, stream), len(keys) - 1)
            stream = np.where(keys[place] == stream, -numbers[place], stream)
            ends = np.concatenate([[0], np.cumsum(sizes)])
            if last:
                stream = np.where((stream < 0) & (stream >= -(1 << 31)), -stream, 0)
                keep = np.ones(len(stream), bool)
                keep[1:] = (stream[1:] != 0) | (stream[:-1] != 0)
                keep[ends[:-1][sizes > 0]] = True
                stream, ends = stream[keep], np.concatenate([[0], np.cumsum(keep)])[ends]
            kind = pa.int32() if last else pa.int64()
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(stream, kind))],
                names=["keys"])
    return number


def _phrase_hashes(words: list[np.ndarray]) -> np.ndarray:
    """One hash per phrase; ``words`` holds the numbers of all first words, second words, ..."""
    hashes = np.zeros(len(words[0]), np.uint64)
    for numbers in words:
        hashes = mix(hashes ^ numbers.astype(np.uint64))
    return hashes.view(np.int64)


def _count_phrases(size: int, shorter):
    """Tasks' work: the phrases of ``size`` words in a run of texts with their occurrences.

    A phrase is written as the numbers of its words, four bytes each.  ``shorter`` is the bitmap
    of the frequent phrases that are one word shorter; without it all phrases are counted.
    """
    def count(batches):
        for batch in batches:
            stream = batch["keys"].flatten().to_numpy().astype(np.int64)
            at = np.flatnonzero(stream[:max(0, len(stream) - size + 1)])
            for i in range(1, size):
                at = at[stream[at + i] > 0]
            for part in (0, 1) if shorter else ():
                at = at[bit_filter.contains(shorter.value, _phrase_hashes(
                    [stream[at + part + i] for i in range(size - 1)]))]
            if not len(at):
                continue
            same = stream[at]
            for i in range(1, size):
                _, first, same, times = np.unique(
                    same << 32 | stream[at + i], return_index=True, return_inverse=True,
                    return_counts=True)
            words = np.stack([stream[at[first] + i] for i in range(size)], 1).astype(">i4")
            ends = np.arange(len(words) + 1, dtype=np.int32) * (4 * size)
            yield pa.RecordBatch.from_arrays(
                [pa.Array.from_buffers(pa.binary(), len(words),
                                       [None, pa.py_buffer(ends), pa.py_buffer(words.tobytes())]),
                 pa.array(times, pa.int64())], names=["words", "times"])
    return count


def _hash_phrases(size: int):
    """Tasks' work: the hash of every phrase written as in :func:`_count_phrases`."""
    def hashes(batches):
        for batch in batches:
            numbers = np.frombuffer(b"".join(batch["words"].to_pylist()), ">i4").reshape(-1, size)
            yield pa.RecordBatch.from_arrays([pa.array(_phrase_hashes(list(numbers.T)))],
                                             names=["hash"])
    return hashes


def _frequent_words(counts: DataFrame, min_count: int) -> DataFrame:
    """(lang, phrase, times, key, number): the frequent words, numbered from 1."""
    frequent = counts.filter(F.col("times") >= min_count)
    return materialize(number_rows(frequent, ["lang", "phrase"], "number", 0), "frequent-words")


def _numbered_streams(docs: DataFrame, words: DataFrame, total: int) -> DataFrame:
    """Every text as the numbers of its frequent words."""
    spark = docs.sparkSession
    streams = docs.mapInArrow(_streams, "keys array<long>")
    for start in range(0, total, SHARD_ENTRIES):
        part = words.filter(F.col("number").between(start + 1, start + SHARD_ENTRIES)).select(
            "key", "number").toPandas().sort_values("key")
        last = start + SHARD_ENTRIES >= total
        streams = streams.mapInArrow(
            _number_words(spark.sparkContext.broadcast(
                (part["key"].to_numpy(), part["number"].to_numpy())), last),
            "keys array<int>" if last else "keys array<long>")
    return materialize(streams, "word-streams")


def frequent_phrases(docs: DataFrame, max_words: int = 5, min_count: int = 100
                     ) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``max_words`` words that occur ``min_count`` times in a language.

    Returns (lang, phrase, size, times), phrases with single spaces, and (lang, n) with the
    number of words of each language.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                       F.coalesce("text", F.lit("")).alias("text"))
    counts = materialize(
        docs.mapInArrow(_count_words, "lang string, word string, key long, times long")
        .groupBy("lang", "word", "key").agg(F.sum("times").alias("times"))
        .withColumnRenamed("word", "phrase"), "word-counts")
    totals = counts.groupBy("lang").agg(F.sum("times").alias("n"))
    words = _frequent_words(counts, min_count)
    number = words.count()
    result = words.select("lang", "phrase", F.lit(1).alias("size"), "times")
    if not number:
        return result, totals
    streams = _numbered_streams(docs, words, number)
    level = words.select(F.unhex(F.lpad(F.hex("number"), 8, "0")).alias("words"), "lang", "phrase")
    names = level.select(F.col("words").alias("last"), F.col("phrase").alias("word"))
    shorter = None
    for size in range(2, max_words + 1):
        found = (streams.mapInArrow(_count_phrases(size, shorter), "words binary, times long")
                 .groupBy("words").agg(F.sum("times").alias("times"))
                 .filter(F.col("times") >= min_count)
                 .withColumns({"start": F.substring("words", 1, 4 * (size - 1)),
                               "last": F.substring("words", 4 * size - 3, 4)}))
        level = materialize(
            found.join(level.select(F.col("words").alias("start"), "lang", "phrase"), "start")
            .join(names, "last")
            .select("words", "lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), "times"),
            "phrases")
        if level.isEmpty():
            break
        result = result.unionByName(level.select(
            "lang", "phrase", F.lit(size).alias("size"), "times"))
        if size < max_words:
            shorter = spark.sparkContext.broadcast(
                bit_filter.build(level.mapInArrow(_hash_phrases(size), "hash long")))
    return result, totals


def _part(phrase: str, first: str, last: str):
    """The words ``first`` to ``last`` (SQL, counted from 1) of a phrase column."""
    return F.expr(f"concat_ws(' ', slice(split({phrase}, ' '), {first}, {last} - {first} + 1))")


def collocations(docs: DataFrame, max_words: int = 5, min_count: int = 100, top: int = 2000
                 ) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    Reads ``lang`` (null: ``und``) and ``text`` (null: empty); other columns are ignored and
    repeated rows count again.  A phrase lies within a piece between punctuation or line breaks.
    With ``n`` words in the language, its score is the least ``1000 * a * n / (l * r)`` over all
    cuts into two parts, rounded down: ``a``, ``l`` and ``r`` count the phrase and its parts.
    Phrases that always occur inside the same longer phrase are left out.  Equal scores are
    ranked by ``a``, then by the phrase.
    """
    phrases, totals = frequent_phrases(docs, max_words, min_count)
    phrases = materialize(phrases, "frequent-phrases")
    longer = phrases.filter("size > 1")
    inner = longer.filter("size > 2")
    covered = (inner.select("lang", _part("phrase", "1", "size - 1").alias("phrase"), "times")
               .union(inner.select("lang", _part("phrase", "2", "size"), "times")).distinct())
    cuts = longer.join(covered, ["lang", "phrase", "times"], "left_anti").select(
        "lang", "phrase", F.col("times").alias("a"),
        F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"), "size").select(
        "lang", "phrase", "a", "k", _part("phrase", "1", "k").alias("first"),
        _part("phrase", "k + 1", "size").alias("rest"))

    def counted(part: str, name: str) -> DataFrame:
        return phrases.select("lang", F.col("phrase").alias(part), F.col("times").alias(name))

    scored = (cuts.join(counted("first", "l"), ["lang", "first"])
              .join(counted("rest", "r"), ["lang", "rest"]).join(totals, "lang")
              .withColumn("score", F.expr(
                  "(1000 * cast(a as decimal(17)) * cast(n as decimal(17)))"
                  " div (cast(l as decimal(19)) * cast(r as decimal(19)))")))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n",
                    "score"))
