"""The daily ticket job on landed CSV files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystar.plans.flights import run_clean_file_load, run_flight_etl
from tidystar.plans.warehouse_load import COUNTER_COLUMNS, LoadResult
from tidystar.schemas import TICKET_COLUMNS
from tidystar.session import materialize
from tidystar.sources.csv_files import read_csv_strings
from tidystar.sources.csv_texts import parse_csv_texts
from tidystar.sources.landing import apply_null_tokens


def load_csv_texts(files: DataFrame, warehouse_root: str, export_folder: str | None = None,
                   loaded_at: dt.datetime | None = None, files_per_commit: int = 1) -> DataFrame:
    """Clean, export and load CSV ``files`` (file_name, content) in the order of their names.

    Returns one row per file.  Its ``status`` is ``unreadable``, ``missing_columns``, ``rejected``
    (validation failed) or ``loaded``; the first two change nothing and have counters of 0.  Like
    every load, a stopped one goes on at the first file not committed.
    """
    parsed = materialize(parse_csv_texts(files, TICKET_COLUMNS), "parsed-csv")
    verdicts = parsed.filter("fields is null").select("file_name", "status", "missing_columns")
    readable = verdicts.filter("status is null").select("file_name")
    rows = (parsed.filter("fields is not null").join(readable, "file_name", "left_semi")
            .select(*[F.col("fields")[i].alias(c) for i, c in enumerate(TICKET_COLUMNS)],
                    F.col("file_name").alias("extract_file"),
                    F.lit(None).cast("timestamp_ntz").alias("extracted_at")))
    counters = run_flight_etl(apply_null_tokens(rows), warehouse_root, export_folder, loaded_at,
                              files_per_commit)
    return (verdicts.join(counters.withColumnRenamed("extract_file", "file_name"), "file_name", "left")
            .select("file_name",
                    F.coalesce("status", F.when(F.col("loaded") | F.col("loaded").isNull(), "loaded")
                               .otherwise("rejected")).alias("status"), "missing_columns",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in COUNTER_COLUMNS]))


def load_clean_csv(spark: SparkSession, folder: str, warehouse_root: str,
                   batch_name: str, loaded_at: dt.datetime | None = None) -> LoadResult:
    """Load a CSV folder of already cleaned tickets as one batch, without cleaning."""
    return run_clean_file_load(read_csv_strings(spark, folder), warehouse_root, batch_name, loaded_at)
