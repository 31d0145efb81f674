"""CSV text in and out.

Reading keeps every column as a string (no type inference, so leading zeros survive), matches
columns by header name and turns the standard missing-value tokens into nulls.  Writing keeps
leading and trailing spaces, which Spark's CSV writer would otherwise trim.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidystar.schemas import NULL_TOKENS
from tidystar.sources.landing import apply_null_tokens

_READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Keep the empty field distinct from nothing at all: both become null through the tokens.
    "nullValue": "\u0000\u0000never\u0000\u0000",
    "emptyValue": "",
}

_WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files under ``path`` that hold any text, grouped by their first line."""
    lines = spark.read.text(path).filter("value <> ''").select(
        "value", F.col("_metadata.file_path").alias("file"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place"))
    headers = lines.groupBy("file").agg(F.min_by("value", "place").alias("header"))
    groups = headers.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files"))
    return [row.files for row in groups.orderBy("header").collect()]


def _read_alike(spark: SparkSession, files: list[str]) -> DataFrame:
    names = spark.read.options(**_READ_OPTIONS).csv(files[:1]).schema.fieldNames()
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    return spark.read.options(**_READ_OPTIONS).schema(schema).csv(files)


def read_csv_strings(spark: SparkSession, path: str,
                     tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Headered UTF-8 CSV with doubled-quote escapes, every column a nullable string.

    Columns are matched by name across files, whatever their order.  Extra columns are kept
    and null for files without them.  A missing path or a malformed file raises the read error.
    """
    parts = [_read_alike(spark, files) for files in _files_by_header(spark, path)]
    if not parts:
        return _read_alike(spark, [path])
    return apply_null_tokens(
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts), tokens)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a headered UTF-8 CSV folder; values are never trimmed.

    Timestamps are written as ``yyyy-MM-dd HH:mm:ss``, dates as ``yyyy-MM-dd`` and doubles in
    their shortest round-trip text, so reading back and re-typing gives the same rows.
    """
    out = df.select(*[
        F.col(f.name).cast("string").alias(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)
        for f in df.schema.fields
    ])
    out.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)
