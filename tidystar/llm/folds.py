"""Which rows models learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document belongs to the fold that models never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0,
                      F.lit(False))


def bounded_sample(labelled: DataFrame, label: str, key: str, limit: int) -> DataFrame:
    """About ``limit`` of the rows with a label 0 or 1, or all if there are fewer.

    Rows are chosen by a hash of ``key``, so a repeated or lost task chooses the same ones.
    """
    rows = labelled.filter(F.col(label).isin(0, 1))
    total = rows.count()
    if total <= limit:
        return rows
    return rows.filter(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(1e6 * limit / total))
