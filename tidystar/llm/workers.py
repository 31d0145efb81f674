"""Settings for operators that read whole texts in Python workers."""

from __future__ import annotations

import gc
from collections.abc import Callable, Hashable
from typing import Any

from pyspark.sql import SparkSession

from tidystar.session import ship_package

#: Documents per Arrow batch; texts are long, and a worker holds a few batches at once.
BATCH_ROWS = 1000


def prepare_workers(spark: SparkSession) -> None:
    """Make the package importable by workers and keep the session's Arrow batches small."""
    ship_package(spark)
    if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) > BATCH_ROWS:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


_tables: dict[Hashable, Any] = {}


def kept_tables(key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` builds, kept by this worker for its next tasks.

    A worker serves one operator after another, so it keeps the tables of the last one only.
    """
    if key not in _tables:
        _tables.clear()
        _tables[key] = make()
    # The tables hold millions of small objects without cycles; collections need not visit them.
    gc.freeze()
    return _tables[key]


def release_tables() -> None:
    """Free what another operator left in this worker."""
    _tables.clear()
