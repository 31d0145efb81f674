"""Queries over the ``documents`` table, one function each, taking ``(spark, source_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystar.llm import (
    bpe, chat_trees, collocations, decontaminate, jaccard_join, language, line_dedup, line_quality,
    quality_neighbours, ranked_search, secret_scan, token_files, toxicity,
)
from tidystar.llm.folds import held_out
from tidystar.sources.landing import read_table


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "documents")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of every document encoded to byte-level BPE and decoded."""
    return bpe.round_trip_digests(_documents(spark, source_dir),
                                  _vocabulary("byte_bpe_50k.tiktoken"))


def token_file_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place, length and checksum of every document read back from binary token files."""
    return token_files.token_file_digests(_documents(spark, source_dir),
                                          _vocabulary("byte_bpe_50k.json"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document already holds."""
    docs = _documents(spark, source_dir).select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs)


def predicted_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the documents."""
    docs = _documents(spark, source_dir)
    known = docs.select("text", "lang", held_out().alias("held_out"))
    trees = language.train(known.filter("not held_out"))
    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    return language.identify(rows, trees).drop("text")


def similar_document_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class of near copies of every document: 4-word n-grams, similarity 0.85."""
    return jaccard_join.similar_documents(_documents(spark, source_dir), size=4, percent=85)


def secrets_found(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the base kinds, and all places."""
    return secret_scan.secret_summary(_documents(spark, source_dir))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return decontaminate.contained_items(_documents(spark, source_dir),
                                         read_table(spark, source_dir, "benchmark"))


def cleaned_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures of every document and whether line-by-line cleaning keeps it."""
    docs = line_quality.clean_lines(_documents(spark, source_dir).select("doc_id", "text"))
    return docs.drop("text", "clean_text")


def _labelled(spark: SparkSession, source_dir: str, label: str) -> DataFrame:
    """Texts and labels of the folds that models may learn from."""
    labels = read_table(spark, source_dir, "labels").select("doc_id", label)
    docs = _documents(spark, source_dir).select("doc_id", "text")
    return docs.filter(~held_out()).join(labels, "doc_id")


def _scored(docs: DataFrame, threshold: float) -> DataFrame:
    return docs.select("doc_id", held_out().alias("held_out"), "score",
                       (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each document is toxic, learned from four fifths of the labels."""
    model = toxicity.fit(_labelled(spark, source_dir, "toxic"))
    return _scored(model.score(_documents(spark, source_dir).select("doc_id", "text")), 0.5)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality vote on each document, learned from four fifths of the labels."""
    model = quality_neighbours.fit(_labelled(spark, source_dir, "quality"))
    rows = _documents(spark, source_dir).select("doc_id", "text")
    return _scored(quality_neighbours.score(rows, model), 0.3)


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 strongest collocations of two to five words in every language."""
    return collocations.collocations(_documents(spark, source_dir))


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by their words."""
    return ranked_search.rank_documents(_documents(spark, source_dir),
                                        read_table(spark, source_dir, "benchmark"))


def chat_sequences_read_back(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation, read back from packed training sequences."""
    ranks = _vocabulary("byte_bpe_50k.tiktoken")
    return chat_trees.conversation_digests(chat_trees.pack(conversations, ranks), ranks)
