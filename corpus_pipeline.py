"""Prepare a text corpus in five stages, each written as parquet and read by the next one.

``STAGES`` lists (name, function).  A function takes ``(spark, docs, source_dir)``: the rows
that the stage before it kept and the folder of the source tables.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystar.llm import bpe, decontaminate, jaccard_join, language, line_dedup
from tidystar.session import scratch_path
from tidystar.sources.landing import read_table

#: Documents whose best language is less certain than this are rejected.
MIN_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents in a language learned from the labelled ones; ``lang`` is filled if null.

    Texts without a letter and texts between languages go.  If no document has a language, there
    is nothing to tell them by and all stay.
    """
    trees = language.train(docs)
    if trees.languages == [language.UNKNOWN]:
        return docs
    found = language.identify(docs, trees, output="_lang", score="_score")
    kept = found.filter((F.col("_lang") != language.UNKNOWN)
                        & (F.col("_score") >= MIN_LANGUAGE_SCORE))
    return kept.withColumn("lang", F.coalesce("lang", "_lang")).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without passages of earlier ones; those of which nothing is left go."""
    cut = line_dedup.remove_repeated_lines(docs)
    return (cut.filter((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
            .withColumn("n_chars", F.when(F.col("removed_lines") == 0, F.col("n_chars"))
                        .otherwise(F.length("text").cast("long"))).select(*docs.columns))


def one_of_similar(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each class of similar documents."""
    classes = jaccard_join.similar_documents(docs.select("doc_id", "text"))
    copies = classes.filter("component_id < doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that contain no item of the ``benchmark`` table."""
    found = decontaminate.contained_items(docs, read_table(spark, source_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents with their byte-level BPE ids instead of their text.

    Ids are decoded again, and ``round_trip`` says whether that gave back the text.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = bpe.round_trip(docs, ranks)
    return encoded.select("doc_id", "lang", "source", "token_ids",
                          F.size("token_ids").cast("long").alias("n_tokens"),
                          (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("round_trip"))


STAGES = [
    ("language identification", known_language),
    ("line de-duplication", without_repeated_lines),
    ("similar documents", one_of_similar),
    ("benchmark decontamination", without_benchmark_items),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is stored before the next."""
    docs = read_table(spark, source_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
