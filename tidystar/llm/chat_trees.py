"""Conversations as training sequences that hold shared beginnings once.

Conversations with the same first turns form a prefix tree.  Its turns are written depth-first:
each once, as tokens, with the position it has in its conversations and the stretches of the
sequence that it may attend to, which are the turns before it.  A third of all conversations may
begin alike, so trees are cut into sequences of bounded length; each holds complete conversations.

The turns of all conversations are ordered by hashes first, without their texts.  Texts then move
once, to the task that writes their sequence; tasks read them one at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidystar.llm.chat_format import read_turn, turn_parts, unescape
from tidystar.llm.pieces import SPLIT_PATTERN
from tidystar.llm.workers import prepare_workers
from tidystar.session import materialize

#: Characters of the conversations in one sequence; a longer conversation has one of its own.
SEQUENCE_CHARS = 1_000_000
#: Turns by which conversations are sorted; those alike so far keep their order by id.
SORTED_TURNS = 32

TURN_SCHEMA = ("sequence string, start long, position long, token_ids array<int>, "
               "loss_start long, loss_end long, attends array<struct<start:long,end:long>>, "
               "conv_id long")
_ARROW_TYPES = [pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.int64(), pa.int64(),
                pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])),
                pa.int64()]
_NAMES = ["sequence", "start", "position", "token_ids", "loss_start", "loss_end", "attends",
          "conv_id"]
_ROWS = 200


def _encoding(ranks: str):
    import base64

    import tiktoken
    with open(ranks, "rb") as file:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=table,
                             special_tokens={})


def _cut_sequences(limit: int):
    """Tasks' work: a sequence name and a place in it for sorted conversations."""
    def cut(frames):
        name, first, held, place = "", None, 0, 0
        for frame in frames:
            names, places = [], []
            for task, conv_id, start, chars in zip(frame["task"], frame["conv_id"], frame["first"],
                                                   frame["chars"]):
                if start != first or held + chars > limit:
                    name, first, held, place = f"{task}-{conv_id}", start, 0, 0
                held, place = held + chars, place + 1
                names.append(name)
                places.append(place)
            yield pd.DataFrame({"conv_id": frame["conv_id"], "sequence": names, "place": places})
    return cut


def _sequences(turns: DataFrame, limit: int) -> DataFrame:
    """(conv_id, sequence, place) from the hash and length of every turn."""
    beginning = Window.partitionBy("conv_id").orderBy("turn", "hash")
    paths = (turns.withColumn("k", F.row_number().over(beginning)).filter(F.col("k") <= SORTED_TURNS)
             .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("k", "hash"))).alias("p"))
             .select("conv_id", F.col("p.hash").alias("path")))
    sizes = turns.groupBy("conv_id").agg(F.sum("chars").alias("chars"))
    ordered = (paths.join(sizes, "conv_id").repartitionByRange("path", "conv_id")
               .sortWithinPartitions("path", "conv_id"))
    return materialize(
        ordered.select(F.spark_partition_id().alias("task"), "conv_id",
                       F.element_at("path", 1).alias("first"), "chars")
        .mapInPandas(_cut_sequences(limit), "conv_id long, sequence string, place long"),
        "chat-sequences")


class _Turn:
    """A written turn on the way from the root of a tree to the turn written last."""

    def __init__(self, digest: bytes, start: int, size: int, before: _Turn | None):
        self.digest = digest
        self.end = start + size
        self.length = (before.length if before else 0) + size
        self.stretches = list(before.stretches) if before else []      # up to and with this turn
        if self.stretches and self.stretches[-1][1] == start:
            self.stretches[-1] = (self.stretches[-1][0], self.end)
        else:
            self.stretches.append((start, self.end))


def _write_turns(ranks: str):
    """Tasks' work: the rows of :func:`pack` from turns sorted by sequence, place and turn."""
    def conversations(batches) -> Iterator[tuple]:
        for batch in batches:
            columns = [batch[name].to_pylist() for name in ("sequence", "conv_id", "role", "text")]
            yield from zip(*columns)

    def record(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(_ARROW_TYPES)],
            names=_NAMES)

    def attended(turn: _Turn | None) -> list[dict]:
        return [{"start": a, "end": b} for a, b in turn.stretches] if turn else []

    def write(batches):
        encode = _encoding(ranks).encode_ordinary
        rows: list[tuple] = []
        branch: list[_Turn] = []
        sequence, conv_id, depth, start = None, None, 0, 0

        def finish() -> None:
            if depth:
                last = branch[depth - 1]
                rows.append((sequence, start, last.length, [], None, None, attended(last), conv_id))

        for name, conv, role, text in conversations(batches):
            if conv != conv_id or name != sequence:
                finish()
                if name != sequence:
                    branch, start = [], 0
                sequence, conv_id, depth = name, conv, 0
            digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
            if depth == len(branch) or branch[depth].digest != digest:
                del branch[depth:]
                before = branch[-1] if branch else None
                mark, body, close = (encode(part) for part in turn_parts(role, text))
                loss = (start + len(mark), start + len(mark) + len(body))
                rows.append((name, start, before.length if before else 0, mark + body + close,
                             *(loss if role == "assistant" else (None, None)), attended(before),
                             None))
                branch.append(_Turn(digest, start, len(rows[-1][3]), before))
                start = branch[-1].end
            depth += 1
            if len(rows) >= _ROWS:
                yield record(rows)
                rows.clear()
        finish()
        if rows:
            yield record(rows)
    return write


def pack(conversations: DataFrame, ranks: str, sequence_chars: int = SEQUENCE_CHARS) -> DataFrame:
    """The turns of the prefix trees of ``conversations``, and where each conversation ends.

    Reads ``conv_id`` (rows with null belong to no conversation and are left out), ``turn``,
    ``role`` and ``text`` (null: empty); other columns are ignored.  Turns with one number follow
    each other by a hash, and repeated rows are turns of their own.  ``ranks`` is a byte-level
    BPE rank file.

    Rows of turns: ``sequence`` and ``start`` say where the ``token_ids`` lie, ``position`` is the
    position id of the first of them, ``loss_start`` to ``loss_end`` is the text of an assistant,
    and ``attends`` lists the earlier stretches of the sequence that the turn may attend to.  A
    row without tokens follows the last turn of each ``conv_id``; its ``attends`` are the
    stretches that make up the conversation.  Rows of a sequence lie in one partition, in order.
    """
    prepare_workers(conversations.sparkSession)
    rows = conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("hash", F.xxhash64("role", "text"))
    turns = materialize(rows.select("conv_id", "turn", "hash", (F.length("text") + 50).alias("chars")),
                        "chat-turns")
    sequences = _sequences(turns, sequence_chars)
    return (rows.join(sequences, "conv_id").repartition("sequence")
            .sortWithinPartitions("sequence", "place", "turn", "hash")
            .select("sequence", "conv_id", "role", "text")
            .mapInArrow(_write_turns(ranks), TURN_SCHEMA))


class _Reading:
    """Digests of a conversation up to one turn."""

    def __init__(self, before: _Reading | None = None):
        self.turns = before.turns if before else 0
        self.chars = before.chars if before else 0
        self.loss_chars = before.loss_chars if before else 0
        self.all_text = before.all_text.copy() if before else hashlib.sha256()
        self.loss_text = before.loss_text.copy() if before else hashlib.sha256()


def _read_row(reading: _Reading, row: dict, encoding) -> None:
    """Add the turn in ``row`` to a reading."""
    tokens, start = row["token_ids"], row["start"]
    formatted = encoding.decode_bytes(tokens).decode()
    role, text = read_turn(formatted)
    reading.turns += 1
    reading.chars += len(formatted)
    reading.all_text.update(f"{role}\n{text}\n".encode())
    if row["loss_start"] is not None:
        learned = unescape(encoding.decode_bytes(
            tokens[row["loss_start"] - start:row["loss_end"] - start]).decode())
        reading.loss_chars += len(learned)
        reading.loss_text.update(learned.encode())


def _read_conversations(ranks: str):
    """Tasks' work: the rows of :func:`conversation_digests`."""
    def read(batches):
        encoding = _encoding(ranks)
        sequence, readings = None, {}    # of the current branch, by the end of their last turn
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["sequence"] != sequence:
                    sequence, readings = row["sequence"], {}
                before = row["attends"][-1]["end"] if row["attends"] else 0
                if row["conv_id"] is not None:
                    reading = readings[before]
                    found.append((row["conv_id"], reading.turns, reading.all_text.hexdigest(),
                                  reading.loss_chars, reading.loss_text.hexdigest(), reading.chars))
                    continue
                while readings and next(reversed(readings)) > before:
                    readings.popitem()
                readings[row["start"] + len(row["token_ids"])] = _Reading(readings.get(before))
                _read_row(readings[row["start"] + len(row["token_ids"])], row, encoding)
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column) for column in zip(*found)],
                    names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                           "formatted_chars"])
    return read


def conversation_digests(packed: DataFrame, ranks: str) -> DataFrame:
    """What the sequences of :func:`pack` say about every conversation.

    Tokens are decoded and the template is taken apart.  Returns, per conversation, its number of
    turns, digests of all roles and texts and of the texts under the loss mask, the length of the
    latter and that of the formatted conversation.  A turn shared by many conversations is read
    once.  Sequences must arrive as ``pack`` returns them.
    """
    return packed.mapInArrow(_read_conversations(ranks),
                             "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                             "loss_sha256 string, formatted_chars long")
