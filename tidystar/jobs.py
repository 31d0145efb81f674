"""Named jobs, one function per job, each taking ``(spark, source_dir)``.

``source_dir`` is a folder of parquet tables (``raw_tickets``, ``raw_customers``,
``clean_ticket_export``) holding landed CSV text.  Every job reads those tables, runs the
library's operators on Spark and returns a DataFrame; jobs that write (exports, the
warehouse) write under the session's checkpoint folder.  The warehouse built from
``raw_tickets`` is shared by the jobs of one session and source folder, as a data team would
run the daily load once and point its reports at the stored tables.
"""

from __future__ import annotations

import datetime as dt
import os
import threading
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystar.functions import parse, text
from tidystar.functions.keys import date_key, effective_time, occurrence_id
from tidystar.operators import analytics, profiling, validation
from tidystar.operators.cleaning import (
    clean_customers as clean_customer_rows, drop_duplicates as drop_dup_rows,
    fill_labels as fill_label_rows, fill_zero as fill_zero_rows,
)
from tidystar.operators.conform import (
    conform_measures as conform_rows, prepare_load_rows, restore_types as restore_rows,
)
from tidystar.operators.facts import fact_changes
from tidystar.operators.scd2 import observations
from tidystar.operators.spending import spend_report
from tidystar.plans.customers import run_customer_cleaning
from tidystar.plans.flights import run_clean_file_load, run_flight_etl, run_ticket_cleaning
from tidystar.plans import csv_landing, recovery, warehouse_load
from tidystar.plans.warehouse_load import load_batches
from tidystar.schemas import (
    CUSTOMER_COLUMNS, RESTORED_NUMERIC_COLUMNS, TICKET_COLUMNS, TIMESTAMP_COLUMNS,
    UNKNOWN, WAREHOUSE_TABLES,
)
from tidystar.session import materialize, scratch_path, use_utc
from tidystar.sources.csv_files import read_csv_strings, write_csv
from tidystar.sources.jdbc import export_tables
from tidystar.sources.landing import read_landed, read_table
from tidystar.sources.warehouse_store import WarehouseStore

# Instant at which passenger attributes are reported by ``passenger_as_of``.
AS_OF_INSTANT = dt.datetime(2023, 1, 1, 0, 0, 0)
CLEAN_FILE_BATCH = "clean_ticket_export"
# Years of extract files are waiting when a warehouse is first built.
BACKLOG_FILES_PER_COMMIT = 2000

_lock = threading.RLock()
_built: dict[tuple, object] = {}


def _prepare(spark: SparkSession) -> None:
    use_utc(spark)


def _memo(spark: SparkSession, kind: str, source_dir: str, table: str, build):
    """What ``build`` returns, computed once per session and set of files behind ``table``.

    Files that land later make it build again; a file rewritten under its name does not.
    """
    files = frozenset(read_table(spark, source_dir, table).inputFiles())
    key = (spark.sparkContext.applicationId, kind, source_dir.rstrip("/"), files)
    with _lock:
        if key not in _built:
            _built[key] = build()
        return _built[key]


# -- inputs ------------------------------------------------------------------------------

def raw_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed ticket rows with missing-value tokens turned into nulls."""
    _prepare(spark)
    return read_landed(spark, source_dir, "raw_tickets")


def raw_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed customer rows with missing-value tokens turned into nulls."""
    _prepare(spark)
    return read_landed(spark, source_dir, "raw_customers")


def exported_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """An already cleaned ticket export, read as text, tokens turned into nulls."""
    _prepare(spark)
    return read_landed(spark, source_dir, "clean_ticket_export")


def cleaned_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned ticket rows (with their row audit written alongside), computed once per
    session and source folder."""
    return _memo(spark, "cleaned", source_dir, "raw_tickets",
                 lambda: run_ticket_cleaning(raw_tickets(spark, source_dir),
                                             scratch_path(spark, "ticket-cleaning")))


def _distinct_values(df: DataFrame, column: str, fn) -> DataFrame:
    values = df.select(F.col(column).alias("raw_value")).distinct()
    return values.select("raw_value", fn(F.col("raw_value")).alias("result"))


# -- warehouse builds --------------------------------------------------------------------

def ticket_warehouse(spark: SparkSession, source_dir: str) -> WarehouseStore:
    """The warehouse after every extract file of ``raw_tickets`` is loaded in order."""
    def build():
        store = WarehouseStore(spark, scratch_path(spark, "tickets-warehouse"))
        load_batches(store, cleaned_tickets(spark, source_dir))
        return store
    return _memo(spark, "warehouse", source_dir, "raw_tickets", build)


def two_step_warehouse(spark: SparkSession, source_dir: str) -> WarehouseStore:
    """The same warehouse committed in two loads: the earlier half of the extract files,
    then the rest, so the keys stored by the first load can be compared with the final."""
    def build():
        cleaned = cleaned_tickets(spark, source_dir)
        store = WarehouseStore(spark, scratch_path(spark, "tickets-warehouse-two-step"))
        files = sorted(r[0] for r in cleaned.select("extract_file").distinct().collect())
        if files:
            load_batches(store, cleaned.filter(F.col("extract_file") < files[len(files) // 2]))
        load_batches(store, cleaned)
        return store
    return _memo(spark, "two-step-warehouse", source_dir, "raw_tickets", build)


def warehouse_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The eight tables of the warehouse built from ``raw_tickets``."""
    return ticket_warehouse(spark, source_dir).tables()


def loaded_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load-ready rows of every extract file that passes validation."""
    cleaned = cleaned_tickets(spark, source_dir)
    failed = validation.failed_batches(cleaned).select("extract_file")
    return prepare_load_rows(cleaned.join(failed, "extract_file", "left_anti"))


def clean_file_warehouse(spark: SparkSession, source_dir: str):
    """(store, first result, second result): the cleaned export loaded into an empty
    warehouse, then the same batch loaded again."""
    def build():
        root = scratch_path(spark, "clean-file-warehouse")
        exported = exported_tickets(spark, source_dir)
        first = run_clean_file_load(exported, root, CLEAN_FILE_BATCH)
        first_counts = materialize(first.counters, "clean-file-counters")
        second = run_clean_file_load(exported, root, CLEAN_FILE_BATCH, rerun=True)
        return (WarehouseStore(spark, root), first_counts,
                materialize(second.counters, "clean-file-rerun-counters"))
    return _memo(spark, "clean-file", source_dir, "clean_ticket_export", build)


# -- customers ---------------------------------------------------------------------------

def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer cleaning job: cleaned rows, with reports and a CSV export written."""
    result = run_customer_cleaning(raw_customers(spark, source_dir),
                                   scratch_path(spark, "customers"))
    return result.cleaned


def csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned customers written as a headered UTF-8 CSV folder and read back as text."""
    folder = scratch_path(spark, "customers-csv")
    write_csv(clean_customer_rows(raw_customers(spark, source_dir)), folder)
    return read_csv_strings(spark, folder, tokens=("",))


def profile_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing (null or white-space-only) cells per customer column, largest first."""
    return profiling.profile_missing(raw_customers(spark, source_dir))


def profile_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts and exact-repeat counts of the raw customer and ticket tables."""
    return profiling.profile_duplicates({
        "raw_customers": raw_customers(spark, source_dir),
        "raw_tickets": raw_tickets(spark, source_dir)})


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer column: missing counts and types before and after cleaning."""
    raw = raw_customers(spark, source_dir)
    return profiling.quality_report(raw.select(*CUSTOMER_COLUMNS), clean_customer_rows(raw))


def row_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer row counts and duplicate counts before and after cleaning."""
    raw = raw_customers(spark, source_dir)
    return profiling.row_audit({"before": raw, "after": clean_customer_rows(raw)})


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first twenty customer rows of each stage, in a stated order."""
    raw = raw_customers(spark, source_dir)
    return profiling.preview_rows({"before": raw, "after": clean_customer_rows(raw)},
                                  CUSTOMER_COLUMNS, 20)


def drop_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per distinct raw customer row (no other cleaning)."""
    return drop_dup_rows(raw_customers(spark, source_dir).select(*CUSTOMER_COLUMNS))


def fill_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customer text with missing values replaced by per-column labels."""
    raw = raw_customers(spark, source_dir)
    return fill_label_rows(raw).select("customer_id", "name", "gender", "city", "category")


def title_case_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw customer name and its title-cased form."""
    return _distinct_values(raw_customers(spark, source_dir), "name", text.title_case)


def expand_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw customer gender and its expanded Spanish label."""
    return _distinct_values(raw_customers(spark, source_dir), "gender", text.expand_labels)


def parse_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw signup date and the date it parses to."""
    return _distinct_values(raw_customers(spark, source_dir), "signup_date", parse.parse_date)


# -- ticket cleaning ---------------------------------------------------------------------

def clean_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned, typed and de-duplicated ticket rows (row audit written alongside)."""
    return cleaned_tickets(spark, source_dir)


def flight_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per ticket column: missing counts and types of raw versus cleaned rows."""
    return profiling.quality_report(raw_tickets(spark, source_dir),
                                    cleaned_tickets(spark, source_dir))


def profile_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw ticket column: position, type, non-null count and total rows."""
    df = profiling.profile_schema(raw_tickets(spark, source_dir))
    return df.select("column_name", F.col("position").cast("int"), "data_type", "non_null",
                     "total_rows")


def normalize_whitespace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw airline name with its white space normalised."""
    return _distinct_values(raw_tickets(spark, source_dir), "airline_name",
                            text.normalize_whitespace)


def standardize_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw status and its standardised code."""
    return _distinct_values(raw_tickets(spark, source_dir), "status", text.standardize_code)


def recode_synonyms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw passenger gender and its one-letter code."""
    return _distinct_values(raw_tickets(spark, source_dir), "passenger_gender",
                            text.recode_synonyms)


def parse_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw departure time and the zone-less timestamp it parses to."""
    return _distinct_values(raw_tickets(spark, source_dir), "departure_datetime",
                            parse.parse_timestamp)


def parse_money(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw ticket price and the number it parses to."""
    return _distinct_values(raw_tickets(spark, source_dir), "ticket_price", parse.parse_money)


def coerce_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw passenger age and its plain numeric value."""
    return _distinct_values(raw_tickets(spark, source_dir), "passenger_age",
                            parse.coerce_numeric)


def canonical_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw passenger id and its canonical natural key."""
    return _distinct_values(raw_tickets(spark, source_dir), "passenger_id", text.canonical_key)


def fill_zero(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned tickets' bag counts with missing values set to zero."""
    cleaned = cleaned_tickets(spark, source_dir)
    return fill_zero_rows(cleaned, ["bags_total", "bags_checked"]).select(
        "record_id", "extract_file", "bags_total", "bags_checked")


def effective_time_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each cleaned ticket's passenger attributes take effect."""
    return cleaned_tickets(spark, source_dir).select(
        "record_id", "extract_file",
        effective_time("booking_datetime", "departure_datetime").alias("effective_time"))


def occurrence_id_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flight-occurrence identifier of each cleaned ticket."""
    return cleaned_tickets(spark, source_dir).select(
        "record_id", "extract_file",
        occurrence_id("airline_code", "flight_number", "departure_datetime")
        .alias("occurrence_id"))


def date_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """yyyymmdd date keys of each cleaned ticket's three timestamps."""
    return cleaned_tickets(spark, source_dir).select(
        "record_id", "extract_file",
        date_key("departure_datetime").alias("departure_date_key"),
        date_key("arrival_datetime").alias("arrival_date_key"),
        date_key("booking_datetime").alias("booking_date_key"))


def conform_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned ticket measures conformed to the warehouse column types."""
    return conform_rows(cleaned_tickets(spark, source_dir)).select(
        "record_id", "extract_file", "duration_min", "delay_min", "passenger_age",
        "bags_total", "bags_checked", "price", "price_usd", "seat")


def check_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each required ticket column is present in each ticket table."""
    rows = []
    for table in ("raw_tickets", "clean_ticket_export"):
        columns = read_table(spark, source_dir, table).columns
        rows += [(table, c, ok) for c, ok in validation.check_columns(columns, TICKET_COLUMNS)]
    return spark.createDataFrame(rows, "table_name string, column_name string, present boolean")


def check_business_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Record ids that are null, not whole numbers or shared within a file."""
    return validation.check_business_key(cleaned_tickets(spark, source_dir))


def check_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per extract file, rows breaking the warehouse business rules."""
    return validation.check_rules(cleaned_tickets(spark, source_dir))


def check_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per extract file, values too long or out of range for their columns."""
    return validation.check_domains(cleaned_tickets(spark, source_dir))


def failed_load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every validation that rejects each extract file."""
    return validation.failed_load_report(cleaned_tickets(spark, source_dir))


def restore_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned export re-typed from text."""
    return restore_rows(exported_tickets(spark, source_dir)).select(
        "record_id", *TIMESTAMP_COLUMNS, *RESTORED_NUMERIC_COLUMNS)


# -- warehouse loads ---------------------------------------------------------------------

def flight_etl(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily ticket job over every extract file: load counters per file."""
    return run_flight_etl(raw_tickets(spark, source_dir), scratch_path(spark, "flight-etl-warehouse"),
                          scratch_path(spark, "flight-etl-export"),
                          files_per_commit=BACKLOG_FILES_PER_COMMIT)


def load_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """The final fact table with natural keys, after loading every extract file."""
    t = warehouse_tables(spark, source_dir)
    return analytics.fact_with_natural_keys(t).select(
        "record_id", "occurrence_id", "airline_code", "flight_number", "aircraft_type",
        "origin_airport", "destination_airport", "status", "sales_channel", "payment_method",
        "currency", "cabin_class", "passenger_id", "departure_ts", "arrival_ts", "booking_ts",
        "seat", "duration_min", "delay_min", "price", "price_usd", "bags_total",
        "bags_checked", "ticket_count")


def _run_counters(counters: DataFrame) -> DataFrame:
    """The counters of one run over one batch as one row; a batch without rows has zeros."""
    names = ["processed", "inserted", "updated", "verified"]
    return counters.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in names],
                        F.coalesce(F.bool_and("loaded"), F.lit(True)).alias("loaded"))


def load_clean_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load counters of the cleaned export loaded into an empty warehouse."""
    _, first, _ = clean_file_warehouse(spark, source_dir)
    return _run_counters(first)


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load counters of the cleaned export's load and of its immediate rerun."""
    _, first, second = clean_file_warehouse(spark, source_dir)
    return reduce(DataFrame.unionByName, [
        _run_counters(counters).drop("loaded").select(F.lit(run).alias("run"), "*")
        for run, counters in enumerate([first, second], 1)])


def _clean_file_first_version(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    store, _, _ = clean_file_warehouse(spark, source_dir)
    first = store.log().filter(F.size("batches") > 0).agg(F.min("version")).first()[0]
    return store.tables_at(first or 0)


def warehouse_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the eight stored tables after the cleaned export's load."""
    tables = _clean_file_first_version(spark, source_dir)
    counts = [tables[t].agg(F.count("*").alias("row_count"))
              .select(F.lit(t).alias("table_name"), "row_count") for t in WAREHOUSE_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def jdbc_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored tables written to a private relational database and counted back."""
    return export_tables(_clean_file_first_version(spark, source_dir))


def scd2_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passenger versions built from the cleaned export loaded into an empty warehouse."""
    dim = _clean_file_first_version(spark, source_dir)["dim_passenger"]
    return dim.filter(F.col("passenger_key") != 0)


def build_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows assembled from the cleaned export loaded into an empty warehouse."""
    fact = _clean_file_first_version(spark, source_dir)["fact_ticket"]
    return fact.drop("ticket_key", "loaded_at")


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicate key values per primary and natural key of the warehouse."""
    return validation.check_unique(warehouse_tables(spark, source_dir))


def check_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose dimension key has no dimension row, per foreign key."""
    return validation.check_references(warehouse_tables(spark, source_dir))


def unknown_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """The key-0 member of each dimension and its natural key."""
    t = warehouse_tables(spark, source_dir)
    natural = {
        "dim_airline": F.col("airline_code"),
        "dim_airport": F.col("airport_code"),
        "dim_status": F.col("status"),
        "dim_flight": F.concat_ws("|", "flight_number", "aircraft_type"),
        "dim_sale": F.concat_ws("|", "sales_channel", "payment_method", "currency",
                                "cabin_class"),
        "dim_passenger": F.concat_ws("|", "passenger_id",
                                     F.date_format("valid_from", "yyyy-MM-dd HH:mm:ss")),
        "dim_date": F.col("date").cast("string"),
    }
    parts = []
    for table, nk in natural.items():
        key = t[table].columns[0]
        zero = t[table].filter(F.col(key) == 0)
        parts.append(zero.agg(F.count("*").alias("key0_rows"), F.first(nk).alias("natural_key"))
                     .select(F.lit(table).alias("table_name"), "key0_rows", "natural_key"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per committed warehouse version of the two-step load: when it was committed,
    how many extract files it applied and the first and last of them (from the commit log)."""
    log = two_step_warehouse(spark, source_dir).log().filter(F.size("batches") > 0)
    return log.select(
        "version", "committed_at", F.size("batches").cast("bigint").alias("files"),
        F.array_min("batches").alias("first_file"), F.array_max("batches").alias("last_file"))


def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Final airline keys and whether each equals the key in the first version that held it."""
    store = two_step_warehouse(spark, source_dir)
    final = store.tables()["dim_airline"].filter(F.col("airline_key") != 0)
    versions = [r[0] for r in store.log().select("version").collect()]
    held = reduce(DataFrame.unionByName, [
        store.tables_at(v)["dim_airline"].select("airline_code", F.lit(v).alias("version"),
                                                 F.col("airline_key").alias("key"))
        for v in versions])
    first = held.groupBy("airline_code").agg(F.min_by("key", "version").alias("first_key"))
    return final.join(first, "airline_code").select(
        "airline_code", "airline_key", (F.col("first_key") == F.col("airline_key")).alias("stable"))


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The date dimension after every extract file is loaded."""
    return warehouse_tables(spark, source_dir)["dim_date"]


def scd1_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Type 1 airline dimension after every extract file is loaded."""
    return warehouse_tables(spark, source_dir)["dim_airline"]


def dim_insert_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """The insert-only status dimension after every extract file is loaded."""
    return warehouse_tables(spark, source_dir)["dim_status"]


def dim_role_playing(spark: SparkSession, source_dir: str) -> DataFrame:
    """The airport dimension serving origin and destination roles."""
    return warehouse_tables(spark, source_dir)["dim_airport"]


def dim_composite(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flight dimension keyed by flight number and aircraft type."""
    return warehouse_tables(spark, source_dir)["dim_flight"]


def dim_junk(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sale-detail junk dimension of observed combinations."""
    return warehouse_tables(spark, source_dir)["dim_sale"]


def scd2_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """One passenger observation per extract file, passenger and effective time."""
    obs = observations(loaded_rows(spark, source_dir))
    return obs.select(F.col("batch").alias("extract_file"), "passenger_id", "t", "gender",
                      "age", "nationality")


def scd2_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Type 2 passenger dimension after every extract file is merged in order."""
    dim = warehouse_tables(spark, source_dir)["dim_passenger"]
    return dim.filter(F.col("passenger_key") != 0)


def scd2_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Version histories of passengers with two or more versions."""
    return analytics.passenger_history(warehouse_tables(spark, source_dir))


def passenger_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every passenger version with its version number, single-version passengers included."""
    return analytics.passenger_history(warehouse_tables(spark, source_dir), min_versions=1)


def current_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each passenger's current version and number of versions."""
    return analytics.current_passengers(warehouse_tables(spark, source_dir))


def passenger_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passenger attributes as they stood at the reporting instant."""
    return analytics.passenger_as_of(warehouse_tables(spark, source_dir), AS_OF_INSTANT)


def lookup_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dimension lookup, the number of facts with the unknown key."""
    fact = warehouse_tables(spark, source_dir)["fact_ticket"]
    keys = ("airline_key", "flight_key", "origin_key", "destination_key", "status_key",
            "sale_key")
    one = fact.agg(*[F.count_if(F.col(k) == 0).alias(k) for k in keys])
    entries = F.array(*[F.struct(F.lit(k).alias("lookup"), F.col(k).alias("key0_facts"))
                        for k in keys])
    return one.select(F.inline(entries))


def point_in_time_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """The passenger version each fact is linked to, as of its load."""
    t = warehouse_tables(spark, source_dir)
    versions = t["dim_passenger"].select(
        "passenger_key", "passenger_id",
        F.when(F.col("passenger_key") != 0, F.col("valid_from")).alias("linked_valid_from"))
    return (t["fact_ticket"].join(versions, "passenger_key", "left")
            .select("record_id", F.coalesce("passenger_id", F.lit(UNKNOWN))
                    .alias("passenger_id"),
                    effective_time("booking_ts", "departure_ts").alias("effective_time"),
                    "linked_valid_from"))


def upsert_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fact's ticket key, number of loads and last loading file."""
    fact = warehouse_tables(spark, source_dir)["fact_ticket"]
    loads = (loaded_rows(spark, source_dir).groupBy("record_id")
             .agg(F.countDistinct("batch").cast("int").alias("loads"),
                  F.max("batch").alias("last_file")))
    return fact.select("record_id", "ticket_key").join(loads, "record_id", "left")


def fact_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """New tickets and re-sent tickets with other values, per extract file that brought them."""
    return fact_changes(loaded_rows(spark, source_dir))


def relink_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts moved to the passenger version valid at their effective time.

    The repair is made on a copy of the shared warehouse.
    """
    store = ticket_warehouse(spark, source_dir).fork(scratch_path(spark, "relinked-warehouse"))
    return warehouse_load.relink_passengers(store)


def load_csv_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of every landed CSV file: its status and load counters."""
    _prepare(spark)
    return csv_landing.load_csv_texts(
        read_table(spark, source_dir, "ticket_csv_files"), scratch_path(spark, "csv-warehouse"),
        scratch_path(spark, "csv-export"), files_per_commit=BACKLOG_FILES_PER_COMMIT)


def recover_rejected_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the rows of each rejected extract file went when it was recovered.

    The recovery is made on a copy of the shared warehouse.
    """
    store = ticket_warehouse(spark, source_dir).fork(scratch_path(spark, "recovered-warehouse"))
    return recovery.recover_rejected_files(store, cleaned_tickets(spark, source_dir))


def flight_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per flight occurrence, stored beside the warehouse tables."""
    store = ticket_warehouse(spark, source_dir)
    return store.save_beside("flight_mart", analytics.flight_mart(store.tables()))


def customer_spend_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spending of the cleaned customers by city and category, with subtotals and a total."""
    return spend_report(clean_customer_rows(raw_customers(spark, source_dir)))


def _analytic(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(warehouse_tables(spark, source_dir))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


total_flights = _analytic(analytics.total_flights)
flights_by_airline = _analytic(analytics.flights_by_airline)
top_destinations = _analytic(analytics.top_destinations)
tickets_by_gender = _analytic(analytics.tickets_by_gender)
cancelled_flights = _analytic(analytics.cancelled_flights)
delayed_flights = _analytic(analytics.delayed_flights)
average_delay = _analytic(analytics.average_delay)
sales_summary = _analytic(analytics.sales_summary)
total_tickets = _analytic(analytics.total_tickets)
measures_by_role = _analytic(analytics.measures_by_role)
route_measures = _analytic(analytics.route_measures)
booking_curve = _analytic(analytics.booking_curve)
monthly_airline_measures = _analytic(analytics.monthly_airline_measures)
approx_total_flights = _analytic(analytics.approx_total_flights)
approx_flights_by_airline = _analytic(analytics.approx_flights_by_airline)


def reference_sql(name: str) -> str | None:
    """Plain SQL stating what job ``name`` returns, where SQL can state it (``sql/NAME.sql``).

    The SQL reads the landed tables under their own names, so any SQL engine with those
    tables registered can check the job's result.
    """
    path = os.path.join(os.path.dirname(__file__), "sql", f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as handle:
        return handle.read()


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = os.path.join(os.path.dirname(__file__), "sql")
    return sorted(f[:-4] for f in os.listdir(folder) if f.endswith(".sql"))
