"""Score texts for toxicity with gradient-boosted trees over dense features.

The features are rates of insults, of disguised insults, of insults near a second-person
pronoun, of capitals and of punctuation.  A fixed list of insults is joined by word beginnings
that the labelled rows show to mark toxic texts, so that other languages are covered.
An isotonic regression on labelled rows that the trees did not see turns their margin into a
probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidystar.llm.folds import bounded_sample
from tidystar.llm.text_arrays import WHITE_SPACE, spans, text_slices
from tidystar.llm.workers import prepare_workers
from tidystar.session import materialize

#: Insults looked for; a parameter of every function that reads texts.
INSULTS = (
    "bastard", "bitch", "clown", "coward", "creep", "cretin", "degenerate", "disgusting",
    "dumb", "dumbass", "fool", "freak", "garbage", "idiot", "imbecile", "jerk", "liar", "loser",
    "lunatic", "moron", "pathetic", "pig", "psycho", "retard", "scum", "stupid", "trash", "vermin",
    "worthless",
)
SECOND_PERSON = ("you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dein", "tu", "te",
                 "toi", "vous", "usted", "ustedes")
#: Characters that stand for a letter in disguised words.
LOOKALIKES = {"a": "a4@", "b": "b8", "e": "e3", "g": "g9", "i": "i1!|", "l": "l1|", "o": "o0",
              "s": "s5$", "t": "t7+"}
#: About so many labelled rows at most are learned from, chosen by a hash of their key.
MAX_LABELLED = 20_000
#: Lengths of learned word beginnings, the share of toxic texts that must hold one, how much
#: more frequent it must be there than elsewhere, and how many are kept at most.
STEM_LENGTHS, STEM_SHARE, STEM_RATIO, MAX_STEMS = (3, 4, 5, 6), 0.01, 8, 500
FEATURES = ("stems", "stem_rate", "insults", "insult_rate", "disguised", "near_second_person", "second_person_rate",
            "capital_rate", "punctuation_rate", "exclamation_rate", "digit_rate", "words")
_word = re.compile(r"[^\W\d_]{3,}")
_CLASSES = np.stack([
    np.isin(np.arange(256), list(range(65, 91))),
    np.isin(np.arange(256), list(b"""!"#$%&'()*+,-./:;<=>?@[]^_`{|}~""")),
    np.isin(np.arange(256), list(b"!?")),
    np.isin(np.arange(256), list(range(48, 58)))])


def _patterns(insults: tuple[str, ...], stems: tuple[str, ...]) -> dict[str, str]:
    plain = "(?:" + "|".join(insults) + ")"
    person = "(?:" + "|".join(SECOND_PERSON) + ")"
    # Four letters or more, as shorter words turn up by chance when letters may be spaced.
    disguised = "|".join(
        "[*._-]?".join(f"[{LOOKALIKES.get(c, c).replace('|', '')}*]" if k else f"[{c}]"
                       for k, c in enumerate(word)) for word in insults if len(word) > 3)
    between = r"(?:[^\w]+\w+){0,4}?[^\w]+"
    return {"insults": rf"\b{plain}s?\b", "disguised": rf"\b(?:{disguised})\b",
            "near": rf"\b{person}{between}{plain}s?\b|\b{plain}s?{between}{person}\b",
            "person": rf"\b{person}\b",
            "stems": rf"\b(?:{'|'.join(stems)})" if stems else "[^\\x00-\\x{10FFFF}]"}


def text_features(texts: pa.Array, stems: tuple[str, ...] = (),
                  insults: tuple[str, ...] = INSULTS) -> np.ndarray:
    """A row of ``FEATURES`` for each whole text; null and empty texts give zeros."""
    patterns = _patterns(insults, stems)
    texts = pc.fill_null(texts, "")
    lower = pc.ascii_lower(texts)
    count = lambda of, name: pc.count_substring_regex(of, patterns[name]) \
        .to_numpy(zero_copy_only=False).astype(float)
    plain, hidden, person = count(lower, "insults"), count(lower, "disguised"), count(lower, "person")
    learned = count(lower, "stems")
    near = np.zeros(len(texts))
    rows = np.flatnonzero((plain > 0) & (person > 0))
    if len(rows):
        near[rows] = count(lower.take(pa.array(rows)), "near")
    shares, words = np.zeros((len(texts), 4)), np.zeros(len(texts))
    for row, data, offsets in text_slices(texts):
        stop = row + len(offsets) - 1
        words[row:stop] = np.diff(spans(data, offsets, WHITE_SPACE)[2])
        for k, members in enumerate(_CLASSES):
            sums = np.append(0, np.cumsum(members[data], dtype=np.int64))[offsets]
            shares[row:stop, k] = np.diff(sums) / np.maximum(np.diff(offsets), 1)
    many = np.maximum(words, 1)
    return np.column_stack([
        np.log1p(learned), learned / many, np.log1p(plain), plain / many,
        np.maximum(hidden - plain, 0), near / many, person / many, shares, np.log1p(words)])


def toxic_stems(labelled: DataFrame) -> tuple[str, ...]:
    """Word beginnings far more frequent in texts with label 1 (columns text and label)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[float, Counter] = {0.0: Counter(), 1.0: Counter()}
        for batch in batches:
            lower = pc.ascii_lower(pc.fill_null(batch.column("text"), "")).to_pylist()
            for text, label in zip(lower, batch.column("label").to_pylist()):
                words = set(_word.findall(text))
                found[label].update({w[:k] for k in STEM_LENGTHS for w in words if len(w) >= k})
                found[label][""] += 1
        for label, counts in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.string()), pa.array([label] * len(counts), pa.float64()),
                 pa.array(list(counts.values()), pa.int64())], ["stem", "label", "n"])
    counts = labelled.select("text", "label").mapInArrow(
        count, "stem string, label double, n long").groupBy("stem").agg(
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic"),
        F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("other"))
    total = counts.filter("stem = ''").first()
    if not total or not total.toxic or not total.other:
        return ()
    ratio = (F.col("toxic") / total.toxic) / ((F.col("other") + 2) / total.other)
    rows = counts.filter((F.col("stem") != "") & (F.col("toxic") >= max(5, STEM_SHARE * total.toxic))
                         & (ratio >= STEM_RATIO))
    return tuple(r.stem for r in rows.orderBy(F.desc("toxic"), "stem").limit(MAX_STEMS).collect())


def with_features(docs: DataFrame, text: str = "text", stems: tuple[str, ...] = (),
                  insults: tuple[str, ...] = INSULTS) -> DataFrame:
    """``docs`` without ``text``, with one double column per feature."""
    prepare_workers(docs.sparkSession)
    kept = [c for c in docs.columns if c != text and c not in FEATURES]
    schema = T.StructType([*docs.select(*kept).schema.fields,
                           *[T.StructField(x, T.DoubleType()) for x in FEATURES]])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = text_features(batch.column(text), stems, insults)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], *[pa.array(values[:, k])
                                                     for k in range(len(FEATURES))]], schema.names)
    return docs.select(*kept, text).mapInArrow(measure, schema)


class ToxicityModel:
    """Fitted trees and their calibration; without both classes it scores a constant."""

    def __init__(self, trees, calibration, stems: tuple[str, ...] = (), constant: float = 0.0):
        self._trees, self._calibration = trees, calibration
        self._stems, self._constant = stems, constant

    def score(self, docs: DataFrame, text: str = "text", output: str = "score") -> DataFrame:
        """``docs`` without its text, with the probability that each whole text is toxic."""
        docs = docs.drop(output)
        rows = with_features(docs, text, self._stems)
        kept = [c for c in rows.columns if c not in FEATURES]
        if self._trees is None:
            return rows.select(*kept, F.lit(self._constant).alias(output))
        scored = self._calibration.transform(_margin(self._trees, rows))
        return scored.select(*kept, F.greatest(F.lit(0.0), F.least(F.lit(1.0), "calibrated"))
                             .alias(output))


def _assemble(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="_features").transform(rows)


def _margin(trees, rows: DataFrame) -> DataFrame:
    return trees.transform(_assemble(rows)).withColumn(
        "margin", F.element_at(vector_to_array("_raw"), 2))


def fit(labelled: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id",
        limit: int = MAX_LABELLED) -> ToxicityModel:
    """Fit on about ``limit`` rows with a label 0 or 1; a quarter of them calibrates."""
    rows = materialize(bounded_sample(labelled, label, key, limit).select(
        F.col(text).alias("text"), F.col(label).cast("double").alias("label"),
        F.xxhash64(text).alias("order")), "labelled-texts")
    stems = toxic_stems(rows)
    rows = materialize(with_features(rows, "text", stems), "toxicity-features")
    part = F.pmod(F.xxhash64("order"), F.lit(4)) == 0
    counts = rows.agg(F.avg("label"), F.count_distinct(F.when(~part, F.col("label"))),
                      F.count_if(part)).first()
    if counts[1] < 2 or not counts[2]:
        return ToxicityModel(None, None, stems, counts[0] or 0.0)
    learner = GBTClassifier(featuresCol="_features", labelCol="label", predictionCol="_class",
                            maxIter=20, maxDepth=4, stepSize=0.2, seed=7)
    learner = learner.setRawPredictionCol("_raw").setProbabilityCol("_share")
    trees = learner.fit(_assemble(rows.filter(~part)))
    calibration = IsotonicRegression(featuresCol="margin", labelCol="label",
                                     predictionCol="calibrated").fit(
        _margin(trees, rows.filter(part)).select("margin", "label"))
    return ToxicityModel(trees, calibration, stems)
