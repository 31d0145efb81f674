"""Loading ticket batches into the star schema.

``apply_batches`` applies any number of validated batches, in batch-name order, to the
stored warehouse in one set-based pass, and gives exactly what loading them one at a time
would give: insert-only members and new facts are keyed in order of the batch that first
brought them, the Type 1 name is the last batch's, each fact carries its last batch's values,
and passenger history is merged observation by observation in load order (see
:mod:`tidystar.operators.scd2`).  Batch validation never depends on the stored warehouse, so a
failing batch is simply left out and changes nothing.

``load_batches`` wraps it as the daily job: required columns, per-batch validation,
reconciliation of the load counters, and an all-or-nothing commit to a
:class:`~tidystar.sources.warehouse_store.WarehouseStore` that records the applied batches,
so a stopped job resumes at the first batch not committed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidystar.operators.conform import prepare_load_rows
from tidystar.operators.dimensions import (
    INSERT_ONLY, load_dim_airline, load_dim_date, load_insert_only,
)
from tidystar.operators.facts import outdated_links, upsert_facts
from tidystar.operators.scd2 import merge_history, observations
from tidystar.operators.validation import (
    ValidationError, failed_load_report, require_columns,
)
from tidystar.session import materialize
from tidystar.schemas import FACT_TICKET
from tidystar.sources.warehouse_store import VersionWriter, WarehouseStore

COUNTER_COLUMNS = ("processed", "inserted", "updated", "verified")


@dataclass
class LoadResult:
    """Outcome of one commit: per-batch counters and the committed version (if any)."""
    counters: DataFrame          # extract_file, processed, inserted, updated, verified, loaded
    failures: DataFrame          # extract_file, check_name, violations
    version: int | None


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def apply_batches(state: dict[str, DataFrame], rows: DataFrame, writer: VersionWriter,
                  loaded_at: dt.datetime) -> dict[str, DataFrame]:
    """Write the warehouse after applying the prepared, validated batch ``rows`` to ``state``.

    Returns the new tables, read back from ``writer``.
    """
    rows = materialize(rows, "load-rows", compression="zstd")
    new: dict[str, DataFrame] = {}
    new["dim_date"] = writer.write("dim_date", load_dim_date(state["dim_date"], rows))
    new["dim_airline"] = writer.write("dim_airline", load_dim_airline(state["dim_airline"], rows))
    for table in INSERT_ONLY:
        new[table] = writer.write(table, load_insert_only(state[table], rows, table))
    passengers, links = merge_history(state["dim_passenger"], observations(rows))
    new["dim_passenger"] = writer.write("dim_passenger", passengers)
    new["fact_ticket"] = writer.write_facts(
        upsert_facts(state["fact_ticket"], rows, new, links, loaded_at))
    return new


def reconcile(rows: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Per batch: processed rows, inserted (id absent before its batch), updated (matched,
    even if unchanged), verified (fact rows holding the batch's ids after the load)."""
    ids = rows.select("batch", "record_id")
    firsts = (ids.groupBy("record_id").agg(F.min("batch").alias("batch"))
              .join(before.select("record_id"), "record_id", "left_anti")
              .groupBy("batch").agg(F.count("*").alias("inserted")))
    verified = (ids.join(after.select("record_id"), "record_id", "left_semi")
                .groupBy("batch").agg(F.count("*").alias("verified")))
    processed = ids.groupBy("batch").agg(F.count("*").alias("processed"))
    return (processed.join(firsts, "batch", "left").join(verified, "batch", "left")
            .fillna(0, ["inserted", "verified"])
            .select(F.col("batch").alias("extract_file"),
                    F.col("processed").cast("bigint"), F.col("inserted").cast("bigint"),
                    (F.col("processed") - F.col("inserted")).cast("bigint").alias("updated"),
                    F.col("verified").cast("bigint")))


def load_batches(store: WarehouseStore, cleaned: DataFrame, batch_col: str = "extract_file",
                 loaded_at: dt.datetime | None = None, rerun: bool = False) -> LoadResult:
    """Validate and load every batch of ``cleaned`` not yet reported, as one new version.

    ``cleaned`` holds typed ticket rows (timestamps and numbers parsed) with a batch column.
    Batches failing a check are reported and left out; they are not tried again either.  Counters
    are reconciled (verified must equal processed) before the commit and become visible with it.
    With ``rerun`` the batches are applied again even if a version already committed them.
    """
    require_columns(cleaned)
    loaded_at = loaded_at or utc_now()
    # Batch names are few (one per extract file), so they go to the rows, not the rows to them.
    pending = cleaned if rerun else cleaned.join(F.broadcast(
        store.counters().select(F.col("extract_file").alias(batch_col))), batch_col, "left_anti")
    failures = materialize(failed_load_report(pending, batch_col), "load-failures")
    failed = F.broadcast(failures.select(F.col("extract_file").alias(batch_col)).distinct())
    passing = pending.join(failed, batch_col, "left_anti")
    rows = prepare_load_rows(passing, batch_col)
    batches = sorted(r[0] for r in passing.select(batch_col).distinct().collect())
    rejected = (pending.join(failed, batch_col, "left_semi")
                .groupBy(F.col(batch_col).alias("extract_file"))
                .agg(F.count("*").cast("bigint").alias("processed"))
                .select("extract_file", "processed", *[F.lit(0).cast("bigint").alias(c)
                                                       for c in COUNTER_COLUMNS[1:]],
                        F.lit(False).alias("loaded")))
    store.init()
    writer = store.begin()
    if not batches:
        counters = materialize(rejected, "load-counters")
        if counters.isEmpty():
            return LoadResult(counters, failures, None)
        writer.write_counters(counters)
        return LoadResult(counters, failures, writer.commit([]))

    state = store.tables()
    new = apply_batches(state, rows, writer, loaded_at)
    counts = materialize(reconcile(rows, state["fact_ticket"], new["fact_ticket"]),
                         "load-counters")
    bad = counts.filter(F.col("verified") != F.col("processed")).limit(5).collect()
    if bad:
        raise ValidationError(f"load reconciliation failed for {[r[0] for r in bad]}")
    unresolved = new["fact_ticket"].filter(F.col("passenger_key").isNull()).limit(1).count()
    if unresolved:
        raise ValidationError("a ticket's passenger has no version covering its effective time")
    counters = materialize(counts.withColumn("loaded", F.lit(True)).unionByName(rejected),
                           "load-counters")
    writer.write_counters(counters)
    return LoadResult(counters, failures, writer.commit(batches))


def relink_passengers(store: WarehouseStore) -> DataFrame:
    """Point facts to the passenger version valid at their effective time; return the changes.

    A late observation may have split a version after a fact was linked to it.  Only facts with
    a new version are written.
    """
    tables = store.tables()
    links = materialize(outdated_links(tables["fact_ticket"], tables["dim_passenger"]), "new-links")
    if not links.isEmpty():
        writer = store.begin()
        writer.write_facts(links.withColumn("passenger_key", F.col("new_key"))
                           .select(*FACT_TICKET.fieldNames()))
        writer.commit([])
    return links.select("record_id", "passenger_id", "effective_time", "old_valid_from",
                        "new_valid_from")
