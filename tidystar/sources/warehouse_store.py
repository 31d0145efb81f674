"""A versioned parquet warehouse with all-or-nothing commits.

Parquet tables support no ``MERGE`` or transactions, so a load writes what it changes into a fresh
folder and then appends one row to a commit log.  The row names the folders that make up every
table.  A load that changes nothing in a table names its old folders again.  The fact table
gathers folders: each holds the rows of one load, and a row hides older ones with its record id.
After :data:`MAX_PARTS` loads the fact table is written anew as one folder.

Readers only ever see folders named in the log, so a load that fails (or an executor or driver
lost half-way) leaves the previous version in place.  The log also records which batches each
version applied, and the load counters lie in the version's folder, so an interrupted job resumes
at the first batch not committed and no counter is lost.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from tidystar.operators.dimensions import seed_tables
from tidystar.schemas import WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES

_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.IntegerType(), False),
    T.StructField("folder", T.StringType(), False),
    T.StructField("committed_at", T.TimestampNTZType(), False),
    T.StructField("batches", T.ArrayType(T.StringType()), False),
    T.StructField("tables", T.MapType(T.StringType(), T.ArrayType(T.StringType())), False),
])

#: Folders of the fact table before it is written anew.
MAX_PARTS = 8

COUNTER_SCHEMA = ("extract_file string, processed bigint, inserted bigint, updated bigint, "
                  "verified bigint, loaded boolean")


class WarehouseStore:
    """Tables of the star schema under ``root``, one folder per committed version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_commits"

    # -- reading ----------------------------------------------------------------------
    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _LOG_SCHEMA)

    def latest(self) -> Row | None:
        """The log row of the newest version."""
        return self.log().orderBy(F.col("version").desc()).first()

    def exists(self) -> bool:
        return self.latest() is not None

    def read_table(self, name: str, folders: list[str]) -> DataFrame:
        """One table from its folders, oldest first; a newer fact hides those with its record id."""
        if not folders:
            return self.spark.createDataFrame([], WAREHOUSE_SCHEMAS[name])
        parts = [self.spark.read.schema(WAREHOUSE_SCHEMAS[name]).parquet(f) for f in folders]
        if len(parts) == 1:
            return parts[0]
        visible = [part.join(reduce(DataFrame.unionByName,
                                    [newer.select("record_id") for newer in parts[i + 1:]]),
                             "record_id", "left_anti").select(*part.columns)
                   for i, part in enumerate(parts[:-1])]
        return reduce(DataFrame.unionByName, [*visible, parts[-1]])

    def tables(self) -> dict[str, DataFrame]:
        """The latest committed version of every table (seeds only if none is committed)."""
        latest = self.latest()
        if latest is None:
            return seed_tables(self.spark)
        return {t: self.read_table(t, latest.tables[t]) for t in WAREHOUSE_TABLES}

    def tables_at(self, version: int) -> dict[str, DataFrame]:
        """Every table as committed in ``version`` (counted from 0)."""
        row = self.log().filter(F.col("version") == version).first()
        if row is None:
            raise ValueError(f"no committed version {version} under {self.root}")
        return {t: self.read_table(t, row.tables[t]) for t in WAREHOUSE_TABLES}

    def counters(self) -> DataFrame:
        """The load counters of every batch, as of the commit that reported it first."""
        folders = [f for r in self.log().collect() for f in r.tables.get("load_counters", [])]
        if not folders:
            return self.spark.createDataFrame([], COUNTER_SCHEMA)
        rows = (self.spark.read.schema(COUNTER_SCHEMA).parquet(*folders)
                .withColumn("folder", F.element_at(F.split("_metadata.file_path", "/"), -3)))
        first = F.min_by(F.struct("processed", "inserted", "updated", "verified", "loaded"), "folder")
        return rows.groupBy("extract_file").agg(first.alias("c")).select("extract_file", "c.*")

    # -- writing ----------------------------------------------------------------------
    def init(self) -> None:
        """Create the tables with their unknown members if no version exists yet."""
        if not self.exists():
            writer = self.begin()
            for name, df in seed_tables(self.spark).items():
                if name != "fact_ticket":
                    writer.write(name, df)
            writer.folders["fact_ticket"] = []
            writer.commit([])

    def fork(self, root: str) -> WarehouseStore:
        """A store at ``root`` that starts from the latest version of this one.

        It reads this store's folders and writes only its own.
        """
        copy = WarehouseStore(self.spark, root)
        writer = VersionWriter(copy, None)
        latest = self.latest()
        writer.folders = latest.tables | {"load_counters": [
            f for row in self.log().collect() for f in row.tables.get("load_counters", [])]}
        writer.commit(latest.batches)
        return copy

    def save_beside(self, name: str, df: DataFrame) -> DataFrame:
        """Write a derived table next to the warehouse tables and return it read back."""
        path = f"{self.root}/{name}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def begin(self) -> VersionWriter:
        return VersionWriter(self, self.latest())


class VersionWriter:
    """Writes what one new version changes; nothing is visible until :meth:`commit`."""

    def __init__(self, store: WarehouseStore, latest: Row | None):
        self.store = store
        self.version = latest.version + 1 if latest else 0
        self.folder = f"{store.root}/v{self.version:06d}-{uuid.uuid4().hex[:8]}"
        self.folders = {t: latest.tables[t] for t in WAREHOUSE_TABLES} if latest else {}

    def _save(self, name: str, df: DataFrame) -> str:
        path = f"{self.folder}/{name}"
        df.write.mode("errorifexists").parquet(path, compression="zstd")
        return path

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write one whole table and return it read back (which also cuts its lineage)."""
        self.folders[name] = [self._save(name, df.select(*WAREHOUSE_SCHEMAS[name].fieldNames()))]
        return self.store.read_table(name, self.folders[name])

    def write_facts(self, changed: DataFrame) -> DataFrame:
        """Add new and changed facts and return the whole fact table read back."""
        name = "fact_ticket"
        added = self._save(name, changed.select(*WAREHOUSE_SCHEMAS[name].fieldNames()))
        self.folders[name] = [*self.folders.get(name, []), added]
        if len(self.folders[name]) > MAX_PARTS:
            self.folders[name] = [self._save(
                f"{name}_whole", self.store.read_table(name, self.folders[name]))]
        return self.store.read_table(name, self.folders[name])

    def write_counters(self, counters: DataFrame) -> None:
        """Keep the load counters with the version."""
        self.folders["load_counters"] = [self._save("load_counters", counters)]

    def commit(self, batches: Iterable[str]) -> int:
        missing = [t for t in WAREHOUSE_TABLES if t not in self.folders]
        if missing:
            raise RuntimeError(f"version {self.version} lacks tables: {missing}")
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        row = [(self.version, self.folder, now, sorted(set(batches)), self.folders)]
        self.store.spark.createDataFrame(row, _LOG_SCHEMA).coalesce(1).write.mode(
            "append").parquet(self.store.log_path)
        return self.version
