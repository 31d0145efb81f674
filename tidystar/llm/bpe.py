"""Byte-level BPE as a lazily determinised transducer, and its streaming decoder.

The merges of a vocabulary are compiled into a non-deterministic transducer over bytes.  One
of its states is a node in the trie of tokens plus the token before it; a token may follow
another only if merging would keep the border between them.  For every prefix of a word
exactly one path ends at a token border, and it is the encoding of that prefix.  The subset
construction runs on demand: a deterministic state is the set of paths still open with the
tokens they do not yet agree on, and a step emits the tokens on which all open paths agree.
"""

from __future__ import annotations

import base64
import codecs
import os
from collections.abc import Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidystar.llm.pieces import PieceEncoder, id_lists
from tidystar.llm.workers import kept_tables, prepare_workers

#: Determinised states kept per worker; reaching it empties the table, results stay the same.
STATE_LIMIT = 100_000
_ROOT = 0


def parse_ranks(payload: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: base64 token, space, rank on each line."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in payload.splitlines() if line)}


class Transducer:
    """Deterministic transducer from the bytes of one word to token ids, built on demand."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._halves = {}
        self._joined = {}
        for token, rank in ranks.items():
            if len(token) > 1:
                parts = self._last_two_parts(token)
                if parts:
                    pair = ranks[parts[0]], ranks[parts[1]]
                    self._halves[rank] = pair
                    self._joined[pair] = rank
        self._children: list[dict[int, int]] = [{}]
        self._token_at: list[int | None] = [None]
        for token, rank in ranks.items():
            if len(token) > 1 and rank not in self._halves:
                continue  # merging never builds this token
            node = _ROOT
            for byte in token:
                step = self._children[node].get(byte)
                if step is None:
                    step = self._children[node][byte] = len(self._children)
                    self._children.append({})
                    self._token_at.append(None)
                node = step
            self._token_at[node] = rank
        self._borders: dict[tuple[int, int], bool] = {}
        self._reset()

    def _last_two_parts(self, token: bytes) -> list[bytes] | None:
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            found = [(self._ranks.get(a + b), i)
                     for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self._ranks]
            if not found:
                return None
            _, i = min(found)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts if all(p in self._ranks for p in parts) else None

    def _reset(self) -> None:
        start = (((), None, _ROOT),)
        self._ids = {start: 0}
        self._paths = [start]
        # By state * 256 + byte: the next state * 256 and the tokens that the step emits.
        self._steps: dict[int, tuple[int, tuple[int, ...]]] = {}

    def _border_holds(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives back exactly these two tokens.

        Undo the merges from the last to the first.  The two parts that touch at the border
        at any moment must not have been due to merge before the next merge of either.
        """
        key = left, right
        if (known := self._borders.get(key)) is not None:
            return known
        left_until = right_until = float("inf")
        holds = True
        while True:
            joined = self._joined.get((left, right))
            # Equal ranks merge from the left, so a tie with the right part still breaks it.
            if joined is not None and joined < left_until and joined <= right_until:
                holds = False
                break
            age_left = left if left in self._halves else -1
            age_right = right if right in self._halves else -1
            if age_left == age_right == -1:
                break
            if age_left > age_right:
                left_until, left = left, self._halves[left][1]
            else:
                right_until, right = right, self._halves[right][0]
        if len(self._borders) > 4 * STATE_LIMIT:
            self._borders.clear()
        self._borders[key] = holds
        return holds

    def _determinise(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        children, token_at, borders = self._children, self._token_at, self._borders
        paths = []
        for pending, last, node in self._paths[state]:
            node = children[node].get(byte)
            if node is None:
                continue
            if children[node]:
                paths.append((pending, last, node))
            token = token_at[node]
            if token is not None:
                holds = last is None or borders.get((last, token))
                if holds is None:
                    holds = self._border_holds(last, token)
                if holds:
                    paths.append(((*pending, token), token, _ROOT))
        agreed = ()
        if paths[0][0] and paths[-1][0]:
            agreed = os.path.commonprefix([pending for pending, _, _ in paths])
            paths = [(pending[len(agreed):], last, node) for pending, last, node in paths]
        # Open tokens differ in length, so their trie nodes differ and give an order.
        paths.sort(key=itemgetter(2))
        key = tuple(paths)
        target = self._ids.setdefault(key, len(self._paths))
        if target == len(self._paths):
            self._paths.append(key)
        step = self._steps[state << 8 | byte] = target << 8, agreed
        return step

    def encode(self, word: bytes) -> list[int]:
        """Token ids of one word, read left to right once."""
        if len(self._paths) > STATE_LIMIT:
            self._reset()
        tokens: list[int] = []
        state, known = 0, self._steps.get
        for byte in word:
            state, emitted = known(state | byte) or self._determinise(state >> 8, byte)
            if emitted:
                tokens += emitted
        if word:
            # The path at a token border leads to the root, which sorts first.
            tokens += self._paths[state >> 8][0][0]
        return tokens


class StreamingDecoder:
    """Text from token ids as they arrive; a character split over tokens waits for its end."""

    def __init__(self, tokens: dict[int, bytes], errors: str = "replace"):
        self._tokens = tokens
        self._utf8 = codecs.getincrementaldecoder("utf-8")(errors)

    def feed(self, ids: Iterable[int]) -> str:
        """The characters completed by these ids."""
        return self._utf8.decode(b"".join(map(self._tokens.__getitem__, ids)))

    def finish(self) -> str:
        """What remains at the end of the stream, and a fresh start."""
        rest = self._utf8.decode(b"", True)
        self._utf8.reset()
        return rest


def _coders(payload: bytes) -> tuple[PieceEncoder, StreamingDecoder]:
    """This worker's encoder and decoder for a rank file."""
    def make() -> tuple[PieceEncoder, StreamingDecoder]:
        ranks = parse_ranks(payload)
        transducer = Transducer(ranks)
        return (PieceEncoder(lambda words: [transducer.encode(w.encode()) for w in words]),
                StreamingDecoder({i: token for token, i in ranks.items()}))
    return kept_tables(("ranks", hash(payload)), make)


def _ids(batch: pa.RecordBatch, text: str, payload: bytes) -> pa.Array:
    return id_lists(list(_coders(payload)[0].encode(batch.column(text))))


def _texts(ids: pa.Array, payload: bytes) -> pa.Array:
    _, decoder = _coders(payload)
    values, borders = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
    return pa.array([decoder.feed(values[a:b].tolist()) + decoder.finish()
                     for a, b in zip(borders, borders[1:])], pa.string())


def _with_columns(df: DataFrame, rank_file: str, columns: dict[str, T.DataType], make) -> DataFrame:
    """``df`` with more columns, computed from each Arrow batch by ``make(batch, rank file)``."""
    prepare_workers(df.sparkSession)
    with open(rank_file, "rb") as file:
        ranks = df.sparkSession.sparkContext.broadcast(file.read())
    df = df.drop(*columns)
    schema = T.StructType([*df.schema.fields, *[T.StructField(*item) for item in columns.items()]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                yield pa.RecordBatch.from_arrays([*part.columns, *make(part, ranks.value)],
                                                 schema.names)
    return df.mapInArrow(run, schema)


def encode(docs: DataFrame, rank_file: str, text: str = "text",
           output: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text as ``output`` (array of int).

    Null and empty texts have no ids.  The vocabulary (a fixed file) is broadcast.
    """
    return _with_columns(docs, rank_file, {output: T.ArrayType(T.IntegerType())},
                         lambda batch, payload: [_ids(batch, text, payload)])


def decode(docs: DataFrame, rank_file: str, ids: str = "token_ids",
           output: str = "decoded") -> DataFrame:
    """``docs`` with the text that each id list stands for; a null list gives empty text."""
    return _with_columns(docs, rank_file, {output: T.StringType()},
                         lambda batch, payload: [_texts(batch.column(ids), payload)])


def round_trip(docs: DataFrame, rank_file: str, text: str = "text", ids: str = "token_ids",
               output: str = "decoded") -> DataFrame:
    """``docs`` with the token ids of each text and the text they stand for.

    The same as ``decode(encode(docs))`` in one Python worker a task instead of two.
    """
    def make(batch: pa.RecordBatch, payload: bytes) -> list[pa.Array]:
        encoded = _ids(batch, text, payload)
        return [encoded, _texts(encoded, payload)]
    return _with_columns(docs, rank_file,
                         {ids: T.ArrayType(T.IntegerType()), output: T.StringType()}, make)


def round_trip_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Per document: token count and SHA-256 of the decimal ids and of the decoded bytes."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return round_trip(rows, rank_file).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256)
        .alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
