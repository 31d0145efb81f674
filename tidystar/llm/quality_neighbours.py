"""Score texts for quality by the votes of the most similar labelled texts.

Texts become counts of hashed byte trigrams and of repeated word runs, weighted by inverse
document frequency and projected on the leading latent dimensions of the labelled texts.  The
labelled vectors, a bounded number, are sent to every task.  There the cosines of each block of
documents with all of them are one exact matrix product, and the nearest vote by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidystar.llm.folds import bounded_sample
from tidystar.llm.text_arrays import (
    WHITE_SPACE, byte_table, hash_spans, shingle_hashes, spans, text_slices,
)
from tidystar.llm.workers import prepare_workers

TERMS = 2048
DIMENSIONS = 48
NEIGHBOURS = 15
#: About so many labelled rows at most are learned from, chosen by a hash of their key.
MAX_LABELLED = 6_000
#: Similarities count with this power, so that close neighbours outvote distant ones.
SHARPNESS = 8
_TABLE = byte_table(lower=False)


def term_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Blocks of term counts (documents x ``TERMS``) of whole texts, in order.

    The last term counts words that continue a run of three words seen before in the text.
    """
    for _, data, offsets in text_slices(texts):
        rows = len(offsets) - 1
        counts = np.zeros((rows, TERMS), np.float32)
        if len(data) > 2:
            wide = data.astype(np.uint32)
            grams = wide[:-2] | wide[1:-1] << np.uint32(8) | wide[2:] << np.uint32(16)
            bins = (grams * np.uint32(2654435761) >> np.uint32(8)) % np.uint32(TERMS - 1)
            # A trigram that reaches into the next text counts for neither.
            inside = np.ones(len(grams), bool)
            for back in (1, 2):
                near = offsets[1:-1] - back
                inside[near[(near >= 0) & (near < len(grams))]] = False
            owner = np.repeat(np.arange(rows), np.diff(offsets))[:len(grams)]
            places = (owner * TERMS + bins)[inside]
            counts += np.bincount(places, minlength=rows * TERMS).reshape(rows, TERMS)
            starts, ends, borders = spans(data, offsets, WHITE_SPACE)
            runs = shingle_hashes(hash_spans(data, starts, ends, _TABLE), 3)
            for row, (a, b) in enumerate(zip(borders[:-1].tolist(), borders[1:].tolist())):
                own = runs[a:max(a, b - 2)]
                counts[row, -1] = 5 * (len(own) - len(np.unique(own)))
        yield counts


def _unit(values: np.ndarray) -> np.ndarray:
    return values / np.maximum(np.linalg.norm(values, axis=1, keepdims=True), 1e-9)


@dataclass
class Neighbours:
    """Term weights, latent directions, and the labelled vectors with their labels."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors in the latent space; a text without terms gives zeros."""
        return _unit(_unit(np.sqrt(counts) * self.weights) @ self.directions)

    def vote(self, counts: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of label 1 among the nearest labelled vectors.

        A text without terms gets the share of label 1 among all of them.
        """
        if not len(self.vectors):
            return np.zeros(len(counts))
        cosines = self.project(counts) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.vectors))
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        votes = np.clip(np.take_along_axis(cosines, nearest, axis=1), 0, 1).astype(float) ** SHARPNESS
        total = votes.sum(axis=1)
        share = (votes * self.labels[nearest]).sum(axis=1) / np.maximum(total, 1e-300)
        return np.where(total > 0, np.clip(share, 0, 1), self.labels.mean())


def fit(labelled: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id",
        limit: int = MAX_LABELLED) -> Neighbours:
    """Learn from about ``limit`` rows with a label 0 or 1 (8 kB each on the driver)."""
    prepare_workers(labelled.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.astype("<f4").tobytes() for block in term_counts(batch.column("text"))
                    for row in block]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.binary())],
                                             ["label", "terms"])
    rows = (bounded_sample(labelled, label, key, limit)
            .select(F.col(label).cast("double").alias("label"), F.col(text).alias("text"))
            .mapInArrow(count, "label double, terms binary").collect())
    labels = np.array([r.label for r in rows])
    counts = np.frombuffer(b"".join(r.terms for r in rows), "<f4").reshape(len(rows), TERMS)
    weights = np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    scaled = _unit(np.sqrt(counts) * weights)
    # Leading right singular vectors by subspace iteration.
    size = min(DIMENSIONS, max(len(rows), 1))
    basis = np.random.default_rng(11).standard_normal((TERMS, size)).astype(np.float32)
    for _ in range(6):
        basis, _ = np.linalg.qr(scaled.T @ (scaled @ basis))
    model = Neighbours(weights, basis.astype(np.float32), np.zeros((0, size), np.float32), labels)
    model.vectors = model.project(counts)
    return model


def score(docs: DataFrame, model: Neighbours, text: str = "text",
          output: str = "score") -> DataFrame:
    """``docs`` without its text, with the vote on each whole text (0 to 1)."""
    spark = docs.sparkSession
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in (text, output)]
    schema = T.StructType([*docs.select(*kept).schema.fields, T.StructField(output, T.DoubleType())])

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = [shared.value.vote(block) for block in term_counts(batch.column(text))]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept],
                 pa.array(np.concatenate(votes) if votes else np.zeros(0))], schema.names)
    return docs.select(*kept, text).mapInArrow(vote, schema)
