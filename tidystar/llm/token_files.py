"""Token ids in binary files with direct access to every token.

A file holds the ids of consecutive documents as directly addressable codes.  An id is split
into 8-bit chunks, lowest first.  Level k holds the k-th chunk of every id that has one, with
a bitmap that marks the ids continuing on the next level and a directory of the marks before
each block of 512.  The place of a token on the next level is the number of marks before it,
so any token is read without decoding others.

Tasks write files under unique names and return a manifest; only files named in the stored
manifest count, so a repeated or lost task leaves nothing wrong behind.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidystar.llm.pieces import PieceEncoder
from tidystar.llm.workers import kept_tables, prepare_workers
from tidystar.session import materialize, scratch_path

MAGIC = b"TSTK1\n\0\0"
BLOCK = 512
#: A task starts a new file after this many tokens; a longer document has a file of its own.
FILE_TOKENS = 4_000_000
_READ_TOKENS = 1 << 20

MANIFEST = "path string, first_doc_id long, part int, number int, n_docs long, n_tokens long"


def _pack(values: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(chunks, packed marks, marks before each block) of every level."""
    levels = []
    while True:
        chunks = (values & 255).astype(np.uint8)
        values = values >> 8
        more = values > 0
        blocks = np.add.reduceat(more, np.arange(0, len(more), BLOCK), dtype=np.uint32) \
            if len(more) else np.zeros(0, np.uint32)
        levels.append((chunks, np.packbits(more), (np.cumsum(blocks) - blocks).astype("<u4")))
        if not more.any():
            return levels
        values = values[more]


def write_token_file(filesystem: pafs.FileSystem, path: str, doc_ids: list[int | None],
                     documents: list[np.ndarray]) -> None:
    """Write the ids (not negative) of documents, in this order, as one file."""
    sizes = np.array([len(x) for x in documents], "<i8")
    values = np.concatenate(documents).astype(np.uint32) if documents else np.zeros(0, np.uint32)
    sections = [np.array([x or 0 for x in doc_ids], "<i8"),
                np.packbits([x is None for x in doc_ids]), np.cumsum(sizes) - sizes]
    for level in _pack(values):
        sections += level
    payload = [x.tobytes() for x in sections]
    header = json.dumps({"docs": len(doc_ids), "tokens": len(values),
                         "sections": [len(x) for x in payload]}).encode()
    with filesystem.open_output_stream(path) as file:
        file.write(MAGIC + struct.pack("<q", len(header)) + header)
        for part in payload:
            file.write(part)


class TokenFile:
    """Reads documents, ranges or single tokens of one file without loading the rest."""

    def __init__(self, filesystem: pafs.FileSystem, path: str):
        self._file = filesystem.open_input_file(path)
        magic, size = struct.unpack("<8sq", self._file.read_at(16, 0))
        if magic != MAGIC:
            raise ValueError(f"not a token file: {path}")
        header = json.loads(self._file.read_at(size, 16))
        self.n_docs, self.n_tokens = header["docs"], header["tokens"]
        self._at = (16 + size + np.cumsum([0, *header["sections"]])).tolist()
        self._levels = (len(self._at) - 4) // 3
        ids = self._read(0, np.dtype("<i8"), 0, self.n_docs).tolist()
        absent = np.unpackbits(self._read(1, np.dtype("u1"), 0, (self.n_docs + 7) // 8))
        self.doc_ids = [None if gone else x for x, gone in zip(ids, absent)]
        self.starts = np.append(self._read(2, np.dtype("<i8"), 0, self.n_docs), self.n_tokens)

    def _read(self, section: int, kind: np.dtype, start: int, stop: int) -> np.ndarray:
        raw = self._file.read_at((stop - start) * kind.itemsize,
                                 self._at[section] + start * kind.itemsize)
        return np.frombuffer(raw, kind)

    def _marks(self, level: int, start: int, stop: int) -> np.ndarray:
        packed = self._read(4 + 3 * level, np.dtype("u1"), start // 8, (stop + 7) // 8)
        return np.unpackbits(packed)[start % 8:start % 8 + stop - start].astype(bool)

    def _rank(self, level: int, position: int) -> int:
        """Marks before a position: one directory entry and part of one block."""
        block = position // BLOCK
        if position % BLOCK == 0 and position:
            block -= 1
        before = int(self._read(5 + 3 * level, np.dtype("<u4"), block, block + 1)[0])
        return before + int(self._marks(level, block * BLOCK, position).sum())

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """The ids at positions ``start`` to ``stop`` (exclusive) of the file."""
        values = np.zeros(max(0, stop - start), np.uint32)
        where = np.arange(len(values))
        for level in range(self._levels):
            if not len(where):
                break
            chunks = self._read(3 + 3 * level, np.dtype("u1"), start, stop).astype(np.uint32)
            values[where] |= chunks << np.uint32(8 * level)
            if level + 1 < self._levels:
                marks = self._marks(level, start, stop)
                start = self._rank(level, start)
                where = where[marks]
                stop = start + len(where)
        return values

    def close(self) -> None:
        self._file.close()


def _encoder(definition: str) -> PieceEncoder:
    """This worker's encoder for a tokenizer definition."""
    def make() -> PieceEncoder:
        import os
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        return PieceEncoder(lambda words: [
            x.ids for x in tokenizer.encode_batch_fast(words, add_special_tokens=False)])
    return kept_tables(("tokenizer", hash(definition)), make)


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the ids of every whole text, in ascending ``doc_id`` order, to token files.

    ``tokenizer_file`` defines a byte-level BPE for the tokenizers library.  Each document
    ends with ``end_id``; null and empty texts hold only that.  Null document ids come first.
    ``folder`` must be visible to all executors.  Returns the manifest, one row per file.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        part = TaskContext.get().partitionId()
        filesystem, root = pafs.FileSystem.from_uri(folder)
        filesystem.create_dir(root, recursive=True)
        end = np.array([end_id], np.int32)
        ids, documents, held, number = [], [], 0, 0

        def flush() -> pa.RecordBatch:
            name = f"tokens-{part:06d}-{number:04d}-{uuid.uuid4().hex}.bin"
            write_token_file(filesystem, f"{root}/{name}", ids, documents)
            return pa.RecordBatch.from_pylist([{
                "path": f"{folder}/{name}", "first_doc_id": ids[0], "part": part,
                "number": number, "n_docs": len(ids), "n_tokens": held}],
                pa.schema([("path", pa.string()), ("first_doc_id", pa.int64()),
                           ("part", pa.int32()), ("number", pa.int32()),
                           ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))
        for batch in batches:
            encoded = _encoder(definition.value).encode(batch.column("text"))
            for key, tokens in zip(batch.column("doc_id").to_pylist(), encoded):
                if ids and held + len(tokens) >= FILE_TOKENS:
                    yield flush()
                    ids, documents, held, number = [], [], 0, number + 1
                ids.append(key)
                documents.append(np.concatenate([tokens, end]))
                held += len(tokens) + 1
        if ids:
            yield flush()
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return materialize(ordered.mapInArrow(write, MANIFEST), "token-manifest")


def read_documents(manifest: DataFrame) -> DataFrame:
    """Read the files of a manifest back: one row per document with where it starts in the
    whole sequence, its token count and the CRC-32 of its ids as little-endian integers."""
    spark = manifest.sparkSession
    prepare_workers(spark)
    order = Window.orderBy(F.asc_nulls_first("first_doc_id"), "part", "number")
    # One row per file, each of about FILE_TOKENS tokens, passes through this window.
    placed = manifest.withColumn("start", F.sum("n_tokens").over(order) - F.col("n_tokens"))
    files = max(manifest.count(), 1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                filesystem, path = pafs.FileSystem.from_uri(row["path"])
                file = TokenFile(filesystem, path)
                checks = []
                loaded, low, high = None, 0, 0
                for a, b in zip(file.starts[:-1].tolist(), file.starts[1:].tolist()):
                    check = 0
                    while a < b:
                        if not low <= a < high:
                            low, high = a, min(a + _READ_TOKENS, file.n_tokens)
                            loaded = file.tokens(low, high)
                        stop = min(b, high)
                        check = zlib.crc32(loaded[a - low:stop - low].astype("<u4"), check)
                        a = stop
                    checks.append(check)
                file.close()
                yield pa.RecordBatch.from_arrays([
                    pa.array(file.doc_ids, pa.int64()), pa.array(file.starts[:-1] + row["start"]),
                    pa.array(np.diff(file.starts)), pa.array(checks, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])
    return placed.select("path", "start").repartition(files, "path").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write the tokens of ``docs`` to files under the checkpoint folder and read them back."""
    folder = scratch_path(docs.sparkSession, "token-files")
    return read_documents(write_tokens(docs, tokenizer_file, folder))
