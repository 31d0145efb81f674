"""Consecutive surrogate keys without a single-partition window.

New members are range-partitioned and sorted on the ordering columns and checkpointed once, so
every later job sees the same partitions in the same order.  Each partition's size is counted
(one small row per partition), the running offsets are computed over those few rows, and every
member gets ``start + offset(partition) + position in partition + 1``.  The keys are dense,
follow the ordering columns, and are computed in parallel whatever the number of members.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark import StorageLevel
from pyspark.sql import functions as F

from tidystar.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def max_key(df: DataFrame, key: str) -> int:
    """Largest stored key (0 when only the unknown member, or nothing, is stored)."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def number_rows(df: DataFrame, order: Sequence[str | Column], key: str, start: int,
                key_type: str = "bigint", bounded: bool = False) -> DataFrame:
    """``df`` with ``key`` = start + 1, start + 2, ... following ``order``.

    ``bounded`` declares that ``df`` can only hold a small, fixed vocabulary (airline codes,
    airports, statuses, sale combinations), whatever the size of the data; such members are
    numbered by one window over a single partition, which saves the checkpoint.
    """
    if bounded:
        w = Window.orderBy(*order)
        return df.withColumn(key, (F.lit(start) + F.row_number().over(w)).cast(key_type))
    checkpoint_root(df.sparkSession)
    parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Persisted first, so writing the checkpoint reuses the sorted blocks instead of
    # computing the plan a second time; the checkpoint keeps partitions and their order.
    sorted_rows = df.repartitionByRange(parts, *order).sortWithinPartitions(*order).persist(
        StorageLevel.MEMORY_AND_DISK)
    ordered = sorted_rows.checkpoint(eager=True)
    sorted_rows.unpersist()
    located = ordered.withColumns({
        "_part": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }).withColumn("_row", F.col("_row") - F.shiftleft(F.col("_part").cast("bigint"), _ROW_BITS))
    sizes = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, so a single-partition window and a broadcast
    # of the offsets are both safe.
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    keyed = located.join(F.broadcast(offsets), "_part").withColumn(
        key, (F.lit(start) + F.col("_offset") + F.col("_row") + F.lit(1)).cast(key_type))
    return keyed.drop("_part", "_row", "_offset")
