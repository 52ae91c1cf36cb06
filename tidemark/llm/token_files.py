"""Files of token ids: writing a corpus in order, and reading it back.

A file holds compressed blocks of ids (see ``id_coder``), an index, and the place of the index::

    "TID2", vocabulary (u32)
    blocks, one after the other
    index, compressed: number of blocks and of documents (u64 each); for each block its ids, bytes and the
        checksum of its ids (u32 each); for each document its number of ids (u64); the documents' ids as JSON
    offset (u64), length (u32) and checksum (u32) of the index, "TID2"

All numbers are little-endian.  A document's ids may lie in several blocks, but in one file.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_work_dir
from .id_coder import BLOCK, decode_blocks, encode_blocks
from .pieces import PieceEncoder, Pieces, Remembered, byte_level_bytes, byte_tokenizer, loaded, without_collector
from .staging import staged
from .warc_zip import file_system
from .words import runs

MARK = b"TID2"
TAIL = "<QII4s"
#: A file is closed once it has this many ids.
FILE_IDS = 1 << 26
#: So many blocks are held at a time.
SIDE_BY_SIDE = 1
#: Texts are encoded in runs of about this many bytes.
RUN_BYTES = 16 << 20
FILES = "path string, part int, place int, ids bigint"


class TextEncoder:
    """Ids of texts by a byte-level tokenizer file, with strings of special tokens as these tokens."""

    def __init__(self, tokenizer: str):
        tokens = byte_level_bytes(tokenizer)
        self.vocabulary, encode = max(tokens) + 1, PieceEncoder(byte_tokenizer(tokenizer, special=True), tokens)
        self.ids = Remembered(lambda words: pa.RecordBatch.from_arrays([encode(words)[0]], ["ids"]))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and the offsets of each."""
        pieces = Pieces(texts)
        with without_collector():
            return pieces.joined(self.ids(pieces.words).column("ids"))


class IdWriter:
    """Writes documents' ids to an open binary stream."""

    def __init__(self, out, vocabulary: int):
        self.out, self.vocabulary, self.at = out, vocabulary, 8
        self.blocks: list[tuple[int, int, int]] = []
        self.names: list = []
        self.sizes: list[int] = []
        self.waiting: list[np.ndarray] = []
        self.held = self.total = 0
        out.write(MARK + struct.pack("<I", vocabulary))

    def add(self, names: list, ids: np.ndarray, offsets: np.ndarray) -> None:
        self.names += names
        self.sizes += np.diff(offsets).tolist()
        self.waiting.append(ids)
        self.held += len(ids)
        self.total += len(ids)
        if self.held >= BLOCK * SIDE_BY_SIDE:
            self._write(self.held // BLOCK * BLOCK)

    def _write(self, count: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.empty(0, np.int32)
        self.waiting, self.held = [ids[count:].copy()], len(ids) - count
        for first in range(0, count, BLOCK * SIDE_BY_SIDE):
            last = min(count, first + BLOCK * SIDE_BY_SIDE)
            blocks = [ids[k:min(k + BLOCK, last)] for k in range(first, last, BLOCK)]
            for block, data in zip(blocks, encode_blocks(blocks, self.vocabulary)):
                self.out.write(data)
                self.blocks.append((len(block), len(data), zlib.crc32(block.astype("<u4"))))
                self.at += len(data)

    def close(self) -> None:
        self._write(self.held)
        index = zlib.compress(struct.pack("<QQ", len(self.blocks), len(self.names)) + np.array(self.blocks, "<u4").tobytes()
                              + np.array(self.sizes, "<u8").tobytes() + json.dumps(self.names).encode())
        self.out.write(index + struct.pack(TAIL, self.at, len(index), zlib.crc32(index), MARK))


def read_ids(file) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Documents of an open file, some at a time: their names, all their ids, and the offsets of each."""

    def part(at: int, n: int) -> bytes:
        file.seek(at)
        return file.read(n)

    size = file.size()
    if size < 8 + struct.calcsize(TAIL):
        raise ValueError("not a file of token ids, or cut short")
    mark, vocabulary = struct.unpack("<4sI", part(0, 8))
    at, length, checksum, end = struct.unpack(TAIL, part(size - struct.calcsize(TAIL), struct.calcsize(TAIL)))
    if mark != MARK or end != MARK:
        raise ValueError("not a file of token ids, or cut short")
    index = part(at, length)
    if zlib.crc32(index) != checksum:
        raise ValueError("the index is damaged")
    index = zlib.decompress(index)
    count, documents = struct.unpack_from("<QQ", index)
    blocks = np.frombuffer(index, "<u4", 3 * count, 16).reshape(-1, 3).astype(np.int64)
    sizes = np.frombuffer(index, "<u8", documents, 16 + 12 * count).astype(np.int64)
    names = json.loads(index[16 + 12 * count + 8 * documents:])
    ends, done, place, held = np.cumsum(sizes), 0, 8, np.empty(0, np.int32)
    for first in range(0, max(1, count), SIDE_BY_SIDE):
        some = blocks[first:first + SIDE_BY_SIDE]
        data = part(place, int(some[:, 1].sum()))
        place += len(data)
        borders = np.concatenate([[0], np.cumsum(some[:, 1])])
        found = decode_blocks([data[a:b] for a, b in zip(borders, borders[1:])], some[:, 0].tolist(), vocabulary)
        if any(zlib.crc32(block.astype("<u4")) != check for block, check in zip(found, some[:, 2])):
            raise ValueError("a block is damaged")
        held = np.concatenate([held, *found])
        before = int(ends[done - 1]) if done else 0
        last = int(np.searchsorted(ends, before + len(held), "right"))
        if last > done:
            offsets = np.concatenate([[0], ends[done:last] - before])
            yield names[done:last], held[:offsets[-1]], offsets
            held, done = held[offsets[-1]:], last


def write_token_files(documents: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text", end: int = 0,
                      folder: str | None = None) -> DataFrame:
    """Encode texts with a byte-level tokenizer file and write their ids, in ascending order of ``id``.

    Each document ends with the id ``end``; a null or empty text has that id alone.  Strings of special tokens
    become these tokens.  Documents with a null id come first, those with equal ids in order of their texts.
    Returns one row per file: its ``path``, its ``ids``, and how many ids are in the files before it (``first``).
    Each attempt of a task writes files of its own; only those of finished tasks are returned.
    """
    folder = folder or new_work_dir(documents.sparkSession, "token-ids")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = loaded(TextEncoder, tokenizer)
        store, root = file_system(folder)
        store.create_dir(root, recursive=True)
        part, place, writer, name = TaskContext.get().partitionId(), 0, None, ""

        def closed() -> pa.RecordBatch:
            writer.close()
            writer.out.close()
            return pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([part], pa.int32()),
                                               pa.array([place], pa.int32()), pa.array([writer.total])], ["path", "part", "place", "ids"])

        for batch in batches:
            for run in runs(batch, "text", RUN_BYTES):
                if writer is None:
                    name = f"{uuid.uuid4().hex}.ids"
                    writer = IdWriter(store.open_output_stream(f"{root}/{name}"), encode.vocabulary)
                ids, offsets = encode(run.column("text").fill_null(""))
                ids = np.insert(ids, offsets[1:], end)
                writer.add(run.column("id").to_pylist(), ids, offsets + np.arange(len(offsets)))
                if writer.total >= FILE_IDS:
                    yield closed()
                    place, writer = place + 1, None
        if writer is not None:
            yield closed()

    rows = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    files = staged(rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(write, FILES), "token-files")
    # Running sums over the parts, then over the files of each part.
    parts = files.groupBy("part").agg(F.sum("ids").alias("all")).select(
        "part", (F.sum("all").over(Window.orderBy("part")) - F.col("all")).alias("before"))
    within = F.sum("ids").over(Window.partitionBy("part").orderBy("place")) - F.col("ids")
    return files.join(parts, "part").select("path", "ids", (F.col("before") + within).alias("first"))


def read_token_files(files: DataFrame, id_type: str = "bigint") -> DataFrame:
    """All documents of the files (``path``, ``first``): ``id``, ``start`` (how many ids come before) and ``ids`` (u32 each)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("first").to_pylist()):
                store, name = file_system(path)
                with store.open_input_file(name) as file:
                    for names, ids, offsets in read_ids(file):
                        data = pa.py_buffer(ids.astype("<u4"))
                        body = pa.Array.from_buffers(pa.binary(), len(names), [None, pa.py_buffer((offsets * 4).astype(np.int32)), data])
                        yield pa.RecordBatch.from_arrays([pa.array(names, kind), pa.array(start + offsets[:-1]), body], ["id", "start", "ids"])
                        start += len(ids)

    schema = f"id {id_type}, start bigint, ids binary"
    kind = pa.int64() if id_type == "bigint" else pa.string()
    slices = files.sparkSession.sparkContext.defaultParallelism
    return files.select("path", "first").repartition(slices).mapInArrow(read, schema)
