"""Data-quality profiles: schema, missing cells, duplicates, before/after reports, previews.

Each profile is one aggregation pass over the table (all columns at once) that returns a single
row, which is then turned into one row per column.  Nothing proportional to the data reaches
the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidystar.functions.text import is_blank


def type_name(dtype: T.DataType) -> str:
    """Type name in Spark SQL notation ('string', 'double', 'timestamp_ntz', ...)."""
    return dtype.simpleString()


def _per_column(df: DataFrame, metric: dict[str, Column], value_name: str) -> DataFrame:
    """One aggregation with one metric per column, returned as (column_name, position, value)."""
    names = list(metric)
    one_row = df.agg(*[metric[n].alias(f"m{i}") for i, n in enumerate(names)])
    entries = F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.col(f"m{i}").cast("bigint").alias(value_name))
        for i, n in enumerate(names)
    ])
    return one_row.select(F.inline(entries))


def profile_schema(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, type name, non-null count and the table's row count."""
    names = df.columns
    one_row = df.agg(F.count(F.lit(1)).alias("total_rows"),
                     *[F.count(F.col(n)).alias(f"m{i}") for i, n in enumerate(names)])
    entries = F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(type_name(df.schema[n].dataType)).alias("data_type"),
                 F.col(f"m{i}").alias("non_null"))
        for i, n in enumerate(names)
    ])
    return one_row.select(F.inline(entries), F.col("total_rows"))


def missing_counts(df: DataFrame, blank_is_missing: bool = True) -> DataFrame:
    """(column_name, position, missing): null cells, plus white-space-only text if asked."""
    def missing(n: str) -> Column:
        c = F.col(n)
        string = isinstance(df.schema[n].dataType, T.StringType)
        return F.count_if(is_blank(c) if (blank_is_missing and string) else c.isNull())
    return _per_column(df, {n: missing(n) for n in df.columns}, "missing")


def profile_missing(df: DataFrame) -> DataFrame:
    """Missing cells (null or white space only) per column, largest first."""
    return (missing_counts(df, blank_is_missing=True).select("column_name", "missing")
            .orderBy(F.col("missing").desc(), F.col("column_name").asc()))


def duplicate_counts(df: DataFrame) -> DataFrame:
    """(total_rows, duplicate_rows): rows minus distinct rows, all columns, null equals null.

    Rows are told apart by 128 bits of hashes, so only those are shuffled, not the rows.
    """
    marked = [value for c in df.columns for value in (F.col(c), F.col(c).isNull())]
    return df.agg(F.count(F.lit(1)).alias("total_rows"),
                  F.count_distinct(F.xxhash64(*marked), F.xxhash64(F.lit(1), *marked))
                  .alias("distinct_rows")) \
        .select("total_rows", (F.col("total_rows") - F.col("distinct_rows"))
                .alias("duplicate_rows"))


def profile_duplicates(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count and count of rows repeating another."""
    parts = [duplicate_counts(df).select(F.lit(name).alias("table_name"), "*")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per column: missing before (blank counts) and after (only null), and both types."""
    b = missing_counts(before, blank_is_missing=True).select(
        "column_name", "position", F.col("missing").alias("missing_before"))
    a = missing_counts(after, blank_is_missing=False).select(
        "column_name", F.col("missing").alias("missing_after"))
    types = before.sparkSession.createDataFrame(
        [(n, type_name(before.schema[n].dataType) if n in before.columns else None,
          type_name(after.schema[n].dataType) if n in after.columns else None)
         for n in dict.fromkeys(before.columns + after.columns)],
        "column_name string, type_before string, type_after string")
    return (b.join(a, "column_name", "full_outer").join(types, "column_name", "left")
            .orderBy(F.col("position").asc_nulls_last(), "column_name")
            .select("column_name", "missing_before", "missing_after", "type_before",
                    "type_after"))


def row_audit(stages: dict[str, DataFrame]) -> DataFrame:
    """Row count and exact-duplicate count per named stage."""
    parts = [duplicate_counts(df).select(F.lit(stage).alias("stage"),
                                         F.col("total_rows").alias("row_count"),
                                         "duplicate_rows")
             for stage, df in stages.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def as_text(df: DataFrame) -> DataFrame:
    """Every column as display text: dates 'yyyy-MM-dd', numbers as decimal text."""
    def text(f: T.StructField) -> Column:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            return c
        if isinstance(f.dataType, T.DateType):
            return F.date_format(c, "yyyy-MM-dd")
        return c.cast("string")
    return df.select(*[text(f).alias(f.name) for f in df.schema.fields])


def preview_rows(stages: dict[str, DataFrame], order: Sequence[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows of each stage in a stated order (ascending, nulls first)."""
    parts = []
    for stage, df in stages.items():
        top = df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)
        parts.append(as_text(top).select(F.lit(stage).alias("stage"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
