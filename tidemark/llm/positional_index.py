"""Positional inverted index over documents, searched for passages of a benchmark.

The index is split by documents: each row holds the words of a few thousand documents with the places
where they stand.  A search takes the rarest word of each passage, intersects its places with those of
the other words after shifting them by their distance in the passage, and stops as soon as none is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .staging import staged
from .words import NOT_ALPHANUMERIC, SegmentHash, Words, byte_values, runs, text_bytes

#: Places left free between documents, so that no match reaches into the next one.
GAP = 64
#: Words of passages that are searched for at a time.
QUERY_WORDS = 1_000_000


def positional_index(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the index of all documents: word hashes, their places, and the length of each document."""
    rows = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    schema = StructType([*rows.select(F.array("id").alias("ids")).schema, *StructType.fromDDL("lengths array<bigint>, words binary, counts binary, places binary")])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, values = SegmentHash(), byte_values(NOT_ALPHANUMERIC, lower=True)
        for batch in batches:
            for run in runs(batch, "text"):
                words = Words(*text_bytes(run.column("text")), values, hasher)
                places = np.arange(len(words.hashes)) + words.text * GAP
                codes, found = pd.factorize(words.hashes)
                rank = np.empty(len(found), np.int64)
                rank[np.argsort(found)] = np.arange(len(found))
                codes = rank[codes]
                order = np.argsort((codes.astype(np.uint64) << np.uint64(32)) | places.astype(np.uint64))
                counts = np.bincount(codes, minlength=len(found))
                steps = np.diff(places[order], prepend=0)
                first = np.cumsum(counts) - counts
                steps[first] = places[order][first]
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, run.num_rows], pa.int32()), run.column("id")),
                     pa.array([words.counts]), *(pa.array([x.tobytes()]) for x in (
                         np.sort(found), counts.astype(np.int32), steps.astype(np.int32)))], schema.names)

    index = staged(rows.mapInArrow(build, schema), "positional-index")
    return index.withColumn("part", F.concat_ws(":", "_metadata.file_name", "_metadata.row_index"))


class Passages:
    """Windows of consecutive words of benchmark items; an item with fewer words is one window."""

    def __init__(self, items: pa.Table, window: int):
        words = Words(*text_bytes(items["text"].combine_chunks()), byte_values(NOT_ALPHANUMERIC, lower=True), SegmentHash())
        self.width = np.minimum(words.counts, window)
        number = np.where(words.counts > 0, words.counts - self.width + 1, 0)
        self.item = np.repeat(np.arange(len(number)), number)
        start = np.arange(len(self.item)) - np.repeat(np.cumsum(number) - number, number) + words.bounds[:-1][self.item]
        self.length = self.width[self.item]
        at = np.minimum(start[:, None] + np.arange(window), max(len(words.hashes) - 1, 0))
        self.words = words.hashes[at] if len(words.hashes) else np.empty((0, window), np.uint64)


def search(index: DataFrame, items: pa.Table, window: int, reach: int) -> DataFrame:
    """Documents that hold windows of the items: ``part``, ``number`` in it, ``hits`` (word numbers),
    ``items`` found word for word and ``near`` items, whose window's words stand within ``reach`` words."""
    passages = Passages(items, window)
    names = items["id"].combine_chunks()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, lengths, *parts = (batch.column(c)[row] for c in ("part", "lengths", "words", "counts", "places"))
                known, counts, steps = (np.frombuffer(x.as_buffer(), t) for x, t in zip(parts, (np.uint64, np.int32, np.int32)))
                found = matches(passages, known, counts, steps, reach)
                lengths = lengths.values.to_numpy()
                begin = np.cumsum(lengths) - lengths + np.arange(len(lengths)) * GAP
                yield hits_by_document(part.as_py(), found, begin, names)

    return index.select("part", "lengths", "words", "counts", "places").mapInArrow(
        find, "part string, number int, hits array<int>, items array<string>, near array<string>")


def matches(passages: Passages, known: np.ndarray, counts: np.ndarray, steps: np.ndarray, reach: int) -> list:
    """(item, length, places of exact matches, places of near matches) for each window that is found."""
    if not len(known) or not len(passages.words):
        return []
    at = np.minimum(np.searchsorted(known, passages.words), len(known) - 1)
    within = np.arange(passages.words.shape[1]) < passages.length[:, None]
    there = ((known[at] == passages.words) | ~within).all(axis=1)
    first, read, found = np.cumsum(counts, dtype=np.int64) - counts, {}, []
    for w in np.flatnonzero(there):
        size = passages.length[w]
        order = np.argsort(counts[at[w, :size]], kind="stable")
        near = exact = None
        for k in order:
            word = at[w, k]
            if word not in read:
                read[word] = np.cumsum(steps[first[word]: first[word] + counts[word]], dtype=np.int64)
            places = read[word]
            if near is None:
                near, exact = places, places - k
                continue
            after = np.searchsorted(places, near)
            distance = np.minimum(np.abs(places[np.minimum(after, len(places) - 1)] - near),
                                  np.abs(places[np.maximum(after - 1, 0)] - near))
            near = near[distance <= reach]
            if not len(near):
                exact = near
                break
            if len(exact):
                spot = np.minimum(np.searchsorted(places, exact + k), len(places) - 1)
                exact = exact[places[spot] == exact + k]
        if len(near):
            found.append((passages.item[w], size, exact, near))
    return found


def hits_by_document(part: str, found: list, begin: np.ndarray, names: pa.Array) -> pa.RecordBatch:
    hits: dict[int, list] = {}
    for item, size, exact, near in found:
        for place, kind in [*((p, 1) for p in exact), *((p, 2) for p in near)]:
            number = int(np.searchsorted(begin, place, "right")) - 1
            spans, items, close = hits.setdefault(number, (set(), set(), set()))
            if kind == 1:
                spans.update(range(int(place - begin[number]), int(place - begin[number] + size)))
                items.add(names[item].as_py())
            else:
                close.add(names[item].as_py())
    numbers = sorted(hits)
    return pa.RecordBatch.from_arrays(
        [pa.array([part] * len(numbers), pa.string()), pa.array(numbers, pa.int32()),
         *(pa.array([sorted(hits[n][k]) for n in numbers], pa.list_(t))
           for k, t in enumerate((pa.int32(), pa.string(), pa.string())))],
        ["part", "number", "hits", "items", "near"])


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text",
                   item: str = "item_id", item_text: str = "text", window: int = 10, reach: int = 20) -> DataFrame:
    """Search all documents for all windows of the benchmark; one result row for each input row.

    Returns ``id``, ``n_words``, ``hits`` (numbers of the words inside a found window), ``items`` (their
    ids as text, sorted) and ``near`` (items found word for word or with the words of a window close together).
    Words are runs of digits, letters and non-ASCII characters in lower case.  Null and empty texts
    have no words and no hits.  The benchmark is searched in blocks of bounded size.
    """
    index = positional_index(documents, id, text)
    items = benchmark.select(F.col(item).cast("string").alias("id"), F.col(item_text).alias("text")).distinct()
    found = None
    for block in blocks(items):
        one = search(index, block, window, reach)
        found = one if found is None else found.unionAll(one)
    rows = index.select("part", F.posexplode(F.arrays_zip("ids", "lengths")).alias("number", "row")).select(
        "part", "number", F.col("row.ids").alias(id), F.col("row.lengths").alias("n_words"))
    found = staged(found.groupBy("part", "number").agg(*(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("hits", "items", "near"))), "hits")
    return rows.join(found, ["part", "number"], "left").select(id, "n_words", *(
        F.coalesce(c, F.array().cast(t)).alias(c)
        for c, t in (("hits", "array<int>"), ("items", "array<string>"), ("near", "array<string>"))))


def blocks(items: DataFrame) -> Iterator[pa.Table]:
    """The items in tables of about QUERY_WORDS words; at least one table."""
    held, size = [], 0
    for row in items.toLocalIterator():
        held.append(row)
        size += len(row["text"] or "") // 6
        if size > QUERY_WORDS:
            yield as_table(held)
            held, size = [], 0
    yield as_table(held)


def as_table(rows: list) -> pa.Table:
    return pa.table({c: pa.array([r[c] for r in rows], pa.string()) for c in ("id", "text")})
