"""Find secrets in texts with regular expressions behind a trigram index.

A Boolean query over trigrams is derived from each rule: every alternative of the expression
needs the trigrams of its literal parts.  The index holds, for each trigram that some query
uses, the documents with it.  Intersecting these postings leaves the candidates of a rule, and
only they are searched with its expression.  Rules without a mandatory trigram search every
text.  The index ignores case, so it never loses a match.
"""

from __future__ import annotations

import re._constants as op
import re._parser as expressions
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidystar.llm.expressions import let


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` (valid in Java and Python), leftmost and not overlapping, whose
    ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_key", r"AIza[0-9A-Za-z_-]{35}"),
    Rule("payment", r"sk_live_[0-9A-Za-z]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


def _alternatives(tokens) -> list[list[str]]:
    """The literal runs of every way through a parsed expression; unknown text splits runs."""
    ways = [[""]]
    for kind, value in tokens:
        if kind is op.LITERAL:
            parts = [[chr(value)]]
        elif kind is op.SUBPATTERN:
            parts = _alternatives(value[-1])
        elif kind is op.BRANCH:
            parts = [way for branch in value[1] for way in _alternatives(branch)]
        elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
            parts = [[""], *_alternatives(value[2])]
        elif kind is op.MAX_REPEAT and value[0] > 0:
            parts = [[*way, ""] for way in _alternatives(value[2])]
        else:
            parts = [["", ""]]
        ways = [[*a[:-1], a[-1] + b[0], *b[1:]] for a, b in product(ways, parts)]
    return ways


def trigram_query(pattern: str) -> list[list[str]]:
    """Trigram sets of which a match needs one in full; empty if a match may have none."""
    sets = {tuple(sorted({run[i:i + 3].lower() for run in way for i in range(len(run) - 2)}))
            for way in _alternatives(expressions.parse(pattern))}
    if () in sets:
        return []
    return [list(x) for x in sorted(sets) if not any(set(y) < set(x) for y in sets)]


def candidates(docs: DataFrame, rules: tuple[Rule, ...], doc_id: str, text: str) -> DataFrame:
    """(doc_id, kinds): the indexed rules whose trigram query a document satisfies."""
    needs = [(rule.kind, number, gram, len(grams)) for rule in rules
             for number, grams in enumerate(trigram_query(rule.pattern)) for gram in grams]
    grams = F.array(*[F.lit(x) for x in sorted({gram for _, _, gram, _ in needs})])
    postings = docs.select(F.col(doc_id).alias("doc_id"), F.explode(let(
        F.lower(text), lambda low: F.filter(grams, lambda gram: F.contains(low, gram)))
    ).alias("gram"))
    queries = docs.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.lit(number).alias("way"), F.lit(gram).alias("gram"),
                 F.lit(size).alias("size")) for kind, number, gram, size in needs])))
    # A text lists a trigram once; with repeated ids a count may exceed the need.
    return (postings.join(F.broadcast(queries), "gram").groupBy("doc_id", "kind", "way", "size")
            .agg(F.count("*").alias("found")).filter("found >= size")
            .groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Structs (start, order, end, kind) in code points of the matches that count."""
    pattern = F.lit(rule.pattern)
    lengths = lambda x: F.transform(x, F.length)
    # Texts between matches and the matches alternate, so their lengths give the places.
    between = lengths(F.split(text, rule.pattern, -1))
    matches = lengths(F.regexp_extract_all(text, pattern, F.lit(0)))
    group = lengths(F.regexp_extract_all(text, pattern, F.lit(rule.group)))

    def place(done: Column, x: Column) -> Column:
        start = done["at"] + x["between"]
        end = start + x["match"]
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"),
                        F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(x["group"] >= rule.min_length, F.concat(
            done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))
    found = F.filter(F.arrays_zip(between.alias("between"), matches.alias("match"),
                                  group.alias("group")), lambda x: x["match"].isNotNull())
    none = F.array().cast(_SPAN_TYPE)
    return F.when(text.rlike(rule.pattern), F.aggregate(
        found, F.struct(F.lit(0).alias("at"), none.alias("spans")), place,
        lambda done: done["spans"])).otherwise(none)


_SPAN_TYPE = "array<struct<start:int,order:int,end:int,kind:string>>"


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: spans (start, order, end, kind) by start, then rule order.

    Places count code points, the end is exclusive.  Null and empty texts have no spans.
    Rows that share an id are each searched on their own.
    """
    docs = docs.drop("secrets")
    indexed = {rule.kind for rule in rules if trigram_query(rule.pattern)}
    found = candidates(docs, tuple(r for r in rules if r.kind in indexed), doc_id, text) \
        .select(F.col("doc_id").alias("_id"), F.col("kinds").alias("_kinds"))
    body = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast(_SPAN_TYPE)
    spans = []
    for order, rule in enumerate(rules):
        own = _spans(body, rule, order)
        spans.append(own if rule.kind not in indexed else F.when(
            F.array_contains("_kinds", rule.kind), own).otherwise(none))
    return (docs.join(found, F.col(doc_id).eqNullSafe(F.col("_id")), "left")
            .select(*docs.columns, F.sort_array(F.flatten(F.array(*spans))).alias("secrets")))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def secret_summary(docs: DataFrame) -> DataFrame:
    """Counts per base kind, a digest of the base spans, and all spans of every document."""
    rows = find_secrets(docs.select("doc_id", "text")).select("doc_id", "secrets")
    base = [rule.kind for rule in BASE_RULES]
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    return rows.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(span_text(F.filter("secrets", lambda x: x["kind"].isin(base))), 256)
        .alias("base_sha256"), span_text(F.col("secrets")).alias("spans"))
