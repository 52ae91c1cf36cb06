"""Vectorised splitting and hashing of the texts in an Arrow batch.

Texts are read as one byte buffer plus offsets, so that no Python object is
made per word.  All hashes are 64-bit and depend on the content alone, never
on the process, the batch or the partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Everything in ASCII but digits and small letters (texts are lower-cased first).
NOT_ALPHANUMERIC = bytes(b for b in range(0x80) if not (0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A))
#: Texts are worked on in runs of about this many bytes.
RUN_BYTES = 8 << 20
BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values(separators: bytes, lower: bool = False, same_digits: bool = False) -> np.ndarray:
    """One random 64-bit value for each byte; 0 marks separators.

    ``lower`` gives A-Z the values of a-z, ``same_digits`` one value to all digits.
    """
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    if lower:
        values[0x41:0x5B] = values[0x61:0x7B]
    if same_digits:
        values[0x30:0x3A] = values[0x30]
    gone = [b for b in separators if not (lower and 0x41 <= b <= 0x5A)]
    values[gone] = 0
    return values


class SegmentHash:
    """Order-dependent hashes of consecutive segments of an array of 64-bit values."""

    PIECE = 1 << 18

    def __init__(self):
        self._grow(self.PIECE)

    def _grow(self, n: int) -> None:
        power = np.full(n, BASE, np.uint64)
        inverse = np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
        power[0] = inverse[0] = 1
        self.power = np.multiply.accumulate(power)
        self.inverse = np.multiply.accumulate(inverse)

    def __call__(self, codes: np.ndarray, starts: np.ndarray,
                 values: np.ndarray | None = None) -> np.ndarray:
        """Hash ``codes[starts[i]:starts[i + 1]]`` for each i; zeros count as absent at the end."""
        out = np.empty(len(starts), np.uint64)
        first = 0
        while first < len(starts):
            begin = starts[first]
            last = max(first + 1, int(np.searchsorted(starts, begin + self.PIECE)) - 1)
            end = starts[last] if last < len(starts) else len(codes)
            if end - begin > len(self.power):
                self._grow(int(end - begin))
            part = codes[begin:end] if values is None else values[codes[begin:end]]
            at = starts[first:last] - begin
            out[first:last] = np.add.reduceat(part * self.power[: end - begin], at) * self.inverse[at]
            first = last
        return mix(out)


def runs(batch: pa.RecordBatch, column: str, size: int = RUN_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of about ``size`` bytes of text, and under 65,536 rows.

    A longer text is a run of its own.
    """
    return cut_rows(batch, text_bytes(batch.column(column))[1], size)


def cut_rows(batch: pa.RecordBatch, offsets: np.ndarray, size: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch where its rows, which begin at the given offsets, reach ``size``, and under 65,536 rows."""
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, first + (1 << 16) - 1)
        yield batch.slice(first, last - first)
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of bytes, and the offsets of each (null: empty)."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)
    ends = ends[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    found = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return found[ends[0]: ends[-1]], ends - ends[0]


def split(data: np.ndarray, offsets: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (in bytes) of the words: runs of bytes with a value, within one text."""
    inside = (values != 0)[data]
    edge = offsets[:-1][offsets[:-1] < offsets[1:]]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    before[edge] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[edge[edge > 0] - 1] = False
    return starts, np.flatnonzero(inside & ~after) + 1


class Words:
    """The words of a run of texts: hashes, byte positions and the text each belongs to."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, values: np.ndarray, hasher: SegmentHash):
        self.starts, self.ends = split(data, offsets, values)
        self.hashes = hasher(data, self.starts, values)
        self.bounds = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.bounds)
        self.text = np.repeat(np.arange(len(self.counts)), self.counts)


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every n consecutive words of one text, and the index of their first words."""
    if len(words.hashes) < n:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    count = len(words.hashes) - n + 1
    found = np.zeros(count, np.uint64)
    for k in range(n):
        found = mix(found + words.hashes[k: k + count])
    at = np.flatnonzero(words.text[:count] == words.text[n - 1:])
    return found[at], at


def count_in(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the sorted positions lie in each text."""
    return np.diff(np.searchsorted(positions, offsets))


def map_texts(frame: DataFrame, measure: Callable[[], Callable], fields: str, size: int = RUN_BYTES) -> DataFrame:
    """Replace the column ``text`` by columns that are computed from it, a run of texts at a time.

    ``measure()`` is called once per task and returns a function of (bytes, offsets) that gives one
    Arrow array for each of ``fields`` (a DDL string).
    """
    kept = [c for c in frame.columns if c != "text"]
    new = StructType.fromDDL(fields)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = measure()
        for batch in batches:
            for run in runs(batch, "text", size):
                arrays = function(*text_bytes(run.column("text")))
                yield pa.RecordBatch.from_arrays([*(run.column(c) for c in kept), *arrays], names)

    names = [*kept, *new.names]
    return frame.mapInArrow(work, StructType([*frame.select(*kept).schema, *new]))
