"""Clean texts line by line and reject documents that lose too much.

Every line is judged on its own by punctuation, navigation and boilerplate rules, and lines
that fail are removed.  A document is kept when enough of it remains.  Everything is built-in
column expressions over one row per document, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidystar.llm.expressions import let, shingle_hashes, split_words

#: Words in the windows whose repetition within a text is measured.
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: A document that keeps a smaller share of its characters is rejected.
MIN_KEPT_PERCENT = 50

SYMBOLS = r"[#*$%&|<>]"
#: Runs of symbols or of exclamation and question marks after a word, in four or more places.
PUNCTUATION = r"(?:[#*$%&<>=~^]{2,}[^#*$%&<>=~^]+){3}[#*$%&<>=~^]{2,}" \
              r"|(?:[!?]{2,}[^!?]+){3}[!?]{2,}"
#: Four or more short entries between separators.  It begins at the end of the first entry, so
#: that texts without separators are passed in one step a character.
NAVIGATION = r"[^|»>•·][|»>•·](?:[^|»>•·]{1,60}[|»>•·]){3}"
#: Notices that repeat on many pages.
BOILERPLATE = r"(?i)^\s*(?:all rights reserved|licensed under|released under the" \
              r"|this work is licensed under|copyright (?:\(c\)|©|\d{4})|cookie policy" \
              r"|privacy policy|terms of (?:use|service)|click here|subscribe to our" \
              r"|sign up for|share this|read more)\b.{0,120}$"


def repeated_words(hashes: Column) -> Column:
    """How many words lie in windows that occur twice or more; ``hashes``: of all windows."""
    def covered(places: Column) -> Column:
        return F.aggregate(
            places, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda done, i: F.struct(
                (done["n"] + i + WINDOW - F.greatest(done["end"], i)).alias("n"),
                (i + WINDOW).alias("end")), lambda done: done["n"])

    def marked(ordered: Column) -> Column:
        twin = lambda x, j: F.get(ordered, j)["h"] == x["h"]
        return F.filter(ordered, lambda x, j: F.coalesce(twin(x, j - 1), F.lit(False))
                        | F.coalesce(twin(x, j + 1), F.lit(False)))
    pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    places = let(F.sort_array(pairs), lambda s: F.sort_array(
        F.transform(marked(s), lambda x: x["i"])))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered(places)) \
        .otherwise(F.lit(0))


def clean_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with its measures, the text without failed lines, and the verdict.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``clean_text``, ``n_failed_lines`` and ``kept``; input columns of these
    names are replaced.  A null text counts as empty and is not kept.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "base_failed", "clean_text", "n_failed_lines", "kept"]
    docs = docs.drop(*added)
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        "*", split_words(F.col(text)).alias("_words"),
        F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"))
    rows = rows.select("*", shingle_hashes(F.col("_words"), WINDOW).alias("_windows"),
                       F.filter("_lines", lambda x: ~x.rlike(PUNCTUATION) & ~x.rlike(NAVIGATION)
                                & ~x.rlike(BOILERPLATE)).alias("_good"))
    rows = rows.select(
        *docs.columns, F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.length(body) - F.length(F.regexp_replace(body, SYMBOLS + "+", "")))
        .cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_windows")).cast("long").alias("n_repeat_words"),
        F.array_join("_good", "\n").alias("clean_text"),
        (F.size("_lines") - F.size("_good")).cast("long").alias("n_failed_lines"),
        F.length(F.array_join("_lines", "\n")).alias("_length"))
    failed = (F.col("n_words") < MIN_WORDS) \
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)
    return rows.select(*docs.columns, *added[:-1], (
        ~F.col("base_failed") & (100 * F.length("clean_text") >= MIN_KEPT_PERCENT * F.col("_length"))
    ).alias("kept"))
