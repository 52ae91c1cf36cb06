"""Passages that several documents share, found by content-defined chunks.

A gear hash rolls over the bytes of a text.  A chunk ends after white space, or after any character of a
script that is written without spaces, where the hash has certain bits clear, so that ends depend on the
last bytes alone: text inserted elsewhere shifts chunks without changing them.  Chunks with equal digests in different documents are repeats, and
consecutive repeated chunks make up a passage.  The document with the smallest id keeps it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import staged
from .words import WHITE_SPACE, SegmentHash, byte_values, map_texts, mix

#: The gear hash covers this many bytes; a chunk is at least as long.
WINDOW = 16
#: One in so many words ends a chunk.
WORDS_PER_CHUNK = 4
#: First code points inside and after the scripts written without spaces (Thai to Burmese, Khmer, kana, Chinese).
UNSPACED = np.array([0x0E00, 0x10A0, 0x1780, 0x1800, 0x3040, 0x3100, 0x3400, 0xA000, 0xF900, 0xFB00, 0x20000, 0x32400])


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte, the sum of the values of the last WINDOW bytes, each shifted left by its distance."""
    hashes = mix(np.arange(256, dtype=np.uint64) + np.uint64(99)).astype(np.uint32)[data]
    reach = 1
    while reach < WINDOW:
        older = hashes[:-reach] << np.uint32(reach)
        hashes[reach:] += older
        reach *= 2
    return hashes


def unspaced_characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last bytes of the characters of scripts written without spaces."""
    first = np.flatnonzero(data >= 0xE0)
    four = data[first] >= 0xF0
    point = data[first].astype(np.int64) & np.where(four, 0x07, 0x0F)
    for k in (1, 2):
        point = (point << 6) | (data[first + k] & 0x3F)
    point[four] = (point[four] << 6) | (data[first[four] + 3] & 0x3F)
    chosen = np.searchsorted(UNSPACED, point, "right") % 2 == 1
    return first[chosen], (first + np.where(four, 3, 2))[chosen]


def chunk_measures():
    hasher, values, is_space = SegmentHash(), byte_values(b""), byte_values(WHITE_SPACE) == 0

    def measure(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        space = is_space[data]
        first, last = unspaced_characters(data)
        breaks = space.copy()
        breaks[last] = True
        # A word ends before white space, such a character or the end of the text; each such character is a word.
        stop = np.ones(len(data) + 1, bool)
        stop[:-1] = space
        stop[first] = stop[offsets] = True
        words = np.flatnonzero((stop[1:] | breaks) & ~space)
        hashes = gear_hashes(data)
        # The lowest bits see few bytes; these four bits see at least 12.
        ends = np.flatnonzero(breaks & (((hashes >> np.uint32(12)) % np.uint32(WORDS_PER_CHUNK)) == 0)) + 1
        ends = ends[np.diff(ends, prepend=-WINDOW) >= WINDOW]
        text = np.searchsorted(offsets, ends, "left") - 1
        ends = ends[ends - offsets[text] >= WINDOW]
        starts = np.union1d(offsets[:-1][offsets[:-1] < offsets[1:]], ends[ends < len(data)])
        stops = np.append(starts[1:], len(data))
        text = np.searchsorted(offsets, starts, "right") - 1
        wide = np.flatnonzero((data & 0xC0) == 0x80)
        at = [x - np.searchsorted(wide, x) for x in (starts, stops, offsets[:-1])]
        columns = [hasher(data, starts, values).view(np.int64), (at[0] - at[2][text]).astype(np.int32),
                   (at[1] - at[2][text]).astype(np.int32),
                   (np.searchsorted(words, stops) - np.searchsorted(words, starts)).astype(np.int32)]
        bounds = np.searchsorted(text, np.arange(len(offsets))).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(
            [pa.array(c) for c in columns], ["digest", "start", "end", "words"]))]

    return measure


def repeated_passages(documents: DataFrame, id: str = "doc_id", text: str = "text", least_words: int = 20) -> DataFrame:
    """Passages of at least ``least_words`` words that stand in documents with different ids.

    One row per document and passage: ``id``, ``start`` and ``end`` (code points, end exclusive; up to a chunk
    short at both ends), ``n_words``, ``first_id`` (the smallest id with a part of it) and ``removable``
    (an earlier document has all parts of the passage; a passage ends where that changes, so the first copy of
    every part stays).  Each character of a script without spaces counts as a word.  Documents without repeats give
    no row, nor do null and empty texts.  Rows with one id count as one document; each row without an id is a document
    of its own, after those with ids.  Chunks are told apart by 64-bit digests.
    """
    unnamed = F.when(F.col(id).isNull(), F.xxhash64(text, F.monotonically_increasing_id()))
    # Different texts with one id number their chunks apart, so that no passage runs from one into the other.
    first = F.shiftleft(F.hash(text).cast("bigint"), 32)
    rows = documents.select(F.col(id).alias("id"), unnamed.alias("unnamed"), first.alias("first"), F.col(text).alias("text"))
    chunks = staged(map_texts(rows, chunk_measures, "chunks array<struct<digest: bigint, start: int, end: int, words: int>>"),
                    "chunks").select("id", "unnamed", "first", F.posexplode("chunks").alias("number", "chunk")).withColumn(
                        "number", F.col("first") + F.col("number"))
    shared = (chunks.groupBy("chunk.digest").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"),
                                                 F.min("unnamed").alias("first_unnamed"), F.max("unnamed").alias("last_unnamed"))
              .filter("first_id != last_id OR first_unnamed != last_unnamed OR (first_id IS NOT NULL AND first_unnamed IS NOT NULL)")
              .select("digest", "first_id", "first_unnamed"))
    earlier = F.coalesce(F.col("first_id") < F.col("id"),
                         F.col("first_id").isNotNull() | (F.col("first_unnamed") < F.col("unnamed")))
    document = ["id", "unnamed", "removable"]
    found = (chunks.select("id", "unnamed", "number", "chunk.*").join(shared, "digest").withColumn("removable", earlier)
             .groupBy(*document)
             .agg(F.array_sort(F.collect_set(F.struct("number", "start", "end", "words", "first_id"))).alias("found")))
    runs = found.select(*document, F.posexplode("found").alias("place", "chunk")).groupBy(
        *document, (F.col("chunk.number") - F.col("place")).alias("run"))
    return (runs.agg(F.min("chunk.start").alias("start"), F.max("chunk.end").alias("end"),
                     F.sum("chunk.words").alias("n_words"), F.min("chunk.first_id").alias("first_id"))
            .filter(F.col("n_words") >= least_words)
            .select(F.col("id").alias(id), "start", "end", "n_words", "first_id", "removable"))
