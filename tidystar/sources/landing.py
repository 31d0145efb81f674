"""Landed extracts: tables whose business columns hold the text of CSV fields."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidystar.schemas import NULL_TOKENS


def null_tokens(c: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Null when the text equals one of ``tokens`` exactly (case-sensitive, untrimmed)."""
    return F.when(~c.isin(list(tokens)), c)


def apply_null_tokens(df: DataFrame, tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Turn missing-value tokens into nulls in every string column; other columns pass."""
    tokens = list(tokens)
    return df.select(*[
        null_tokens(F.col(f.name), tokens).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_landed(spark: SparkSession, folder: str, name: str,
                tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """A landed extract with its missing-value tokens turned into nulls."""
    return apply_null_tokens(read_table(spark, folder, name), tokens)
