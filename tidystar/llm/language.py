"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts up to three bytes long with the counts of the bytes
that follow them.  A text is scored by the exact number of bits that each language's frozen
statistics need to code it: a byte not seen after a context costs an escape and is looked up
after the next shorter one (method C), down to a flat distribution.  All languages are scored
by lookups of whole batches in tables that hold these costs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidystar.llm.text_arrays import text_slices
from tidystar.llm.workers import prepare_workers, release_tables
from tidystar.session import materialize

ORDER = 3
#: A context belongs to a tree when it was seen this often; rarer ones use a shorter context.
MIN_CONTEXT = 32
UNKNOWN = "und"
_PAD = 32
#: Ends every sorted list of contexts, so that a search for any context stays inside.
_NO_CONTEXT = 1 << 32
_LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte the 32-bit code of itself and the three bytes before it (spaces before
    the start of a text)."""
    data = data.astype(np.uint32)
    codes = data.copy()
    for back in range(1, ORDER + 1):
        earlier = np.full(len(data), _PAD, np.uint32)
        earlier[back:] = data[:-back]
        for k in range(back):
            near = offsets[:-1] + k
            earlier[near[near < offsets[1:]]] = _PAD
        codes |= earlier << np.uint32(8 * back)
    return codes


def count_grams(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, gram, n): how often each run of four bytes occurs in the texts of a language.

    Every task sums its own documents first, so the shuffle holds distinct runs only.
    """
    prepare_workers(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_tables()
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def merge(parts):
            grams = np.concatenate([g for g, _ in parts])
            counts = np.concatenate([n for _, n in parts])
            distinct, which = np.unique(grams, return_inverse=True)
            return distinct, np.bincount(which, counts, len(distinct)).astype(np.int64)
        for batch in batches:
            labels = np.array(batch.column("lang").to_pylist(), object)
            for row, data, offsets in text_slices(batch.column("text")):
                if not len(data):
                    continue
                codes = _grams(data, offsets)
                own = labels[row:row + len(offsets) - 1]
                for label in set(own):
                    mask = np.repeat(own == label, np.diff(offsets))
                    parts = held.setdefault(label, [])
                    parts.append(np.unique(codes[mask], return_counts=True))
                    if len(parts) > 16:
                        held[label] = [merge(parts)]
        for label, parts in held.items():
            grams, counts = merge(parts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([label] * len(grams)), pa.array(grams.astype(np.int64)),
                 pa.array(counts)], ["lang", "gram", "n"])
    rows = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    return (rows.filter("lang is not null and text is not null")
            .mapInArrow(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


class ContextTrees:
    """Code lengths in bits of every byte after every known context, for each language."""

    def __init__(self, languages: list[str], orders: np.ndarray, grams: np.ndarray,
                 counts: np.ndarray):
        """``counts`` has a column per language and a row per run of bytes: a context of the
        length in ``orders`` and the byte after it, as one number in ``grams``."""
        self.languages = languages
        alphabet = np.unique(grams & 255)
        self._symbol = np.full(256, len(alphabet), np.int64)  # the last one: never seen
        self._symbol[alphabet] = np.arange(len(alphabet))
        width, n = len(alphabet) + 1, len(languages)
        bits = np.full((1, width, n), 8.0, np.float32)
        keys = np.zeros(1, np.int64)
        levels = []
        for order in range(ORDER + 1):
            rows = np.flatnonzero(orders == order)
            known, which = np.unique(grams[rows] >> 8, return_inverse=True)
            table = np.zeros((len(known), width, n), np.float32)
            table[which, self._symbol[grams[rows] & 255]] = counts[rows]
            shorter = bits[np.searchsorted(keys, known & ((1 << 8 * max(order - 1, 0)) - 1))]
            total = table.sum(axis=1, keepdims=True)
            distinct = (table > 0).sum(axis=1, keepdims=True)
            with np.errstate(divide="ignore", invalid="ignore"):
                own = -np.log2(table / (total + distinct))
                escape = np.where(total > 0, -np.log2(distinct / (total + distinct)), 0)
            bits = np.where(table > 0, own, escape + shorter).astype(np.float32)
            keys = np.append(known, _NO_CONTEXT)
            levels.append((keys, bits))
        self._keys = keys
        self._rows = np.concatenate([bits for _, bits in reversed(levels)])
        # From the two bytes before a position to the row of their longest known context.
        pairs = np.arange(1 << 8 * (ORDER - 1))
        self._short = np.zeros(len(pairs), np.int64)
        base = len(self._rows)
        for order, (keys, bits) in enumerate(levels[:-1]):
            base -= len(bits)
            contexts = pairs & ((1 << 8 * order) - 1)
            at = np.searchsorted(keys, contexts)
            self._short = np.where(keys[at] == contexts, base + at, self._short)

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits for each text (rows) under each language (columns)."""
        result = np.zeros((len(offsets) - 1, len(self.languages)))
        full = np.flatnonzero(np.diff(offsets))
        if len(full):
            codes, which = np.unique(_grams(data, offsets), return_inverse=True)
            contexts = (codes >> 8).astype(np.int64)
            at = np.searchsorted(self._keys, contexts)
            rows = np.where(self._keys[at] == contexts, at, self._short[contexts & 0xFFFF])
            bits = self._rows[rows, self._symbol[codes & 255]]
            result[full] = np.add.reduceat(bits[which], offsets[full], axis=0, dtype=np.float64)
        return result


def train(docs: DataFrame, text: str = "text", lang: str = "lang",
          min_context: int = MIN_CONTEXT) -> ContextTrees:
    """Context trees from all documents with a language.

    Runs of every length are counted in Spark, and only contexts seen ``min_context`` times reach
    the driver; rarer ones use the next shorter context.  The empty context is always kept, so a
    language with a single short text is learned too.
    """
    runs = F.array(*[F.struct(F.lit(order).alias("order"),
                              F.col("gram").bitwiseAND(F.lit((1 << 8 * (order + 1)) - 1)).alias("run"))
                     for order in range(ORDER + 1)])
    counted = materialize(count_grams(docs, text, lang).select("lang", "n", F.inline(runs))
                          .groupBy("order", "run", "lang").agg(F.sum("n").alias("n")), "byte-runs")
    context = F.shiftright("run", 8).alias("context")
    kept = (counted.groupBy("order", context).agg(F.sum("n").alias("seen"))
            .filter((F.col("seen") >= min_context) | (F.col("order") == 0)).drop("seen"))
    rows = (counted.withColumn("context", context).join(kept, ["order", "context"])
            .groupBy("order", "run")
            .agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("n")).toPandas())
    languages = sorted({x for row in rows["n"] for x in row})
    if not languages:
        return ContextTrees([UNKNOWN], np.zeros(1, int), np.array([_PAD]), np.ones((1, 1)))
    counts = np.array([[row.get(x, 0) for x in languages] for row in rows["n"]], float)
    return ContextTrees(languages, rows["order"].to_numpy(), rows["run"].to_numpy(), counts)


def identify(docs: DataFrame, trees: ContextTrees, text: str = "text",
             output: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with the language that codes each whole text shortest, and a score.

    The score is the share of that language when every language weighs 2 to the power of
    minus its bits per eight bytes.  Texts that are null or have no letter get ``und``
    and 0.  Of languages with equal code lengths the first by name wins.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    model = spark.sparkContext.broadcast(trees)
    docs = docs.drop(output, score)
    schema = T.StructType([*docs.schema.fields, T.StructField(output, T.StringType()),
                           T.StructField(score, T.DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_tables()
        trees = model.value
        for batch in batches:
            names, scores = [], []
            for _, data, offsets in text_slices(batch.column(text)):
                bits = trees.code_lengths(data, offsets)
                best = bits.argmin(axis=1)
                per_byte = (bits - bits.min(axis=1, keepdims=True)) \
                    / np.maximum(np.diff(offsets), 1)[:, None]
                share = 1 / np.exp2(-8 * per_byte).sum(axis=1)
                letters = np.append(0, np.cumsum(_LETTERS[data]))[offsets]
                for row in np.flatnonzero(np.diff(letters) == 0):
                    raw = data[offsets[row]:offsets[row + 1]].tobytes().decode()
                    if not any(map(str.isalpha, raw)):
                        best[row] = -1
                names += [trees.languages[i] if i >= 0 else UNKNOWN for i in best]
                scores += np.where(best >= 0, share, 0.0).tolist()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                schema.names)
    return docs.mapInArrow(predict, schema)
