"""A set of 64-bit keys in a bitmap of fixed size, small enough to send to every task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 8 MB whatever the number of keys; more keys only raise the share of false members.
BITS = 1 << 26
_BUCKET_BYTES = 4096


def build(keys: DataFrame) -> np.ndarray:
    """The bitmap of the long column of ``keys``, built on the executors."""
    place = F.col(keys.columns[0]).bitwiseAND(F.lit(BITS - 1)) + 1
    buckets = (keys.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    bitmap = np.zeros(BITS // 8, np.uint8)
    for row in buckets:
        start = (row.bucket - 1) * _BUCKET_BYTES
        bitmap[start:start + _BUCKET_BYTES] = np.frombuffer(row.bits, np.uint8)
    return bitmap


def contains(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """True for every key in the set, and for a few others."""
    place = keys.astype(np.int64, copy=False) & (BITS - 1)
    return (bitmap[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
