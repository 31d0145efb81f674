"""The daily ticket job: clean every extract file, export it, and load it into the warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidystar.operators.cleaning import drop_stored_duplicates, standardize_tickets
from tidystar.operators.conform import restore_types
from tidystar.operators.profiling import row_audit
from tidystar.operators.validation import missing_columns, require_columns
from tidystar.plans.warehouse_load import LoadResult, load_batches
from tidystar.session import materialize
from tidystar.sources.warehouse_store import COUNTER_SCHEMA, WarehouseStore


def run_ticket_cleaning(raw: DataFrame, report_folder: str | None = None) -> DataFrame:
    """Clean ticket rows and keep the before/after row audit next to them.

    Standardised rows are written before repeats are dropped, so that they are parsed once, and
    cleaned rows because every later step reads them.
    """
    require_columns(raw)
    standardized = materialize(standardize_tickets(raw), "standardized-tickets", compression="zstd")
    cleaned = materialize(drop_stored_duplicates(standardized), "cleaned-tickets",
                          compression="zstd")
    if report_folder:
        audit = row_audit({"before": raw, "after": cleaned})
        audit.coalesce(1).write.mode("overwrite").parquet(f"{report_folder}/row_audit")
    return cleaned


def export_cleaned_files(cleaned: DataFrame, folder: str, batch_col: str = "extract_file"
                         ) -> None:
    """Write each batch's cleaned rows as its own CSV folder (one distributed write).

    Folders of other batches stay.
    """
    (cleaned.repartition(batch_col).write.mode("overwrite")
     .partitionBy(batch_col).option("partitionOverwriteMode", "dynamic")
     .options(header="true", encoding="UTF-8", quote='"', escape='"',
              ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
              timestampNTZFormat="yyyy-MM-dd HH:mm:ss")
     .csv(folder))


def run_flight_etl(raw: DataFrame, warehouse_root: str, export_folder: str | None = None,
                   loaded_at: dt.datetime | None = None, files_per_commit: int = 1) -> DataFrame:
    """Clean ``raw`` ticket rows (tokens already nulled), export them per extract file, and
    load every extract file in ascending order into the warehouse at ``warehouse_root``.

    A daily run finds one new file and commits it.  A backlog may be committed several files at a
    time, with the same result: every file passes or fails on its own.  Files that an earlier run
    reported are neither cleaned, exported nor loaded again, so a stopped run resumes at the first
    file not committed.  Returns the counters of all files that the warehouse has seen.
    """
    store = WarehouseStore(raw.sparkSession, warehouse_root)
    waiting = (raw.select("extract_file").distinct()
               .join(store.counters(), "extract_file", "left_anti"))
    files = sorted(row[0] for row in waiting.collect())
    for first in range(0, len(files), files_per_commit):
        group = files[first:first + files_per_commit]
        rows = raw.filter(F.col("extract_file").between(group[0], group[-1]))
        cleaned = run_ticket_cleaning(
            rows.join(store.counters().select("extract_file"), "extract_file", "left_anti"))
        if export_folder:
            export_cleaned_files(cleaned, export_folder)
        load_batches(store, cleaned, "extract_file", loaded_at)
    return store.counters()


def run_clean_file_load(exported: DataFrame, warehouse_root: str, batch_name: str,
                        loaded_at: dt.datetime | None = None, rerun: bool = False
                        ) -> LoadResult:
    """Second entry point: load an already cleaned export (read as text) as one batch.

    Nothing is cleaned or de-duplicated; the text is only re-typed, and keys are
    canonicalised at load as usual.  A file without all required columns is reported as not
    loaded and writes nothing, so it can be loaded under the same name once it is complete.
    """
    if missing := missing_columns(exported.columns):
        spark = exported.sparkSession
        return LoadResult(
            spark.createDataFrame([(batch_name, exported.count(), 0, 0, 0, False)], COUNTER_SCHEMA),
            spark.createDataFrame([(batch_name, f"column:{name}", 1) for name in missing],
                                  "extract_file string, check_name string, violations bigint"),
            None)
    typed = restore_types(exported).withColumn("extract_file", F.lit(batch_name))
    # Written once: validation, the dimensions and the facts all read the typed batch.
    typed = materialize(typed.withColumn("record_id", F.col("record_id").cast("string")),
                        "typed-batch")
    store = WarehouseStore(exported.sparkSession, warehouse_root)
    return load_batches(store, typed, "extract_file", loaded_at, rerun)
