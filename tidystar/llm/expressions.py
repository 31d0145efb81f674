"""Column expressions on texts that stay inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def split_words(text: Column, gap: str = WORD_GAP) -> Column:
    """The words between runs of ``gap``; null and empty texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), gap), "")


def shingle_hashes(words: Column, size: int) -> Column:
    """A 64-bit hash of every run of ``size`` words, in text order.

    A run is hashed from two shorter ones that overlap or touch, so its cost grows with the
    logarithm of ``size``.
    """
    if size == 1:
        return F.transform(words, lambda word: F.xxhash64(word))
    half = (size + 1) // 2
    step = size - half
    return let(shingle_hashes(words, half), lambda runs: F.zip_with(
        F.slice(runs, F.lit(1), F.greatest(F.size(runs) - step, F.lit(0))),
        F.slice(runs, F.lit(step + 1), F.size(runs)), lambda a, b: F.xxhash64(a, b)))
