"""Quality rules: repetition and symbol counts, and removal of lines that many documents share.

A line that stands in many documents of one host is boilerplate (a licence
note, a menu, a cookie notice).  Lines are hashed after normalisation, the
documents that hold each are counted per host, lines above the limits are
removed, and a document that keeps too little of itself is rejected.

Copies of one document must not make its own lines look like boilerplate.
Near copies therefore count as one document.  Each text carries a few sketches,
each made of several min-hashes of its three-word windows: near copies have at
least one sketch in common, while texts that share only some lines have none.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import content_key, staged
from .words import WHITE_SPACE, SegmentHash, Words, byte_values, count_in, map_texts, mix, shingles

SYMBOLS = b"#*$%&|<>"
#: Sketches of each text, and min-hashes in each: texts that share 95% of their windows differ in all
#: sketches once in 6,000 cases, texts that share half of them agree in one once in 30.
SKETCHES, MIN_HASHES = 8, 8
MEASURES = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
    n_repeat_words bigint, sketches array<bigint>, lines array<struct<line: bigint, number: int, words: int>>"""


@dataclass(frozen=True)
class LineLimits:
    """When a line is boilerplate and when a document is rejected.

    ``documents``: distinct documents of one host that may share a line; near copies are one document.
    ``line_words``: shorter lines are never removed.
    ``share_left``, ``words_left``: a document that keeps less is depleted.
    ``min_words``, ``max_repeated``: least words of a document, and the largest share of its words
    that may stand in repeated three-word windows.
    """

    documents: int = 10
    line_words: int = 3
    share_left: float = 0.3
    words_left: int = 20
    min_words: int = 50
    max_repeated: float = 0.5


def line_measures():
    """Word, symbol, line and repetition counts of each text, its gist and its hashed lines."""
    hasher = SegmentHash()
    plain, folded = byte_values(WHITE_SPACE), byte_values(WHITE_SPACE, lower=True, same_digits=True)
    by_line = byte_values(b"\n")
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))

    def measure(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        n = len(offsets) - 1
        words = Words(data, offsets, plain, hasher)
        lengths = np.bincount(words.text, words.ends - words.starts, n).astype(np.int64)
        letters = lengths - count_in(np.flatnonzero((data & 0xC0) == 0x80), offsets)

        lines = Words(data, offsets, by_line, hasher)
        first = np.searchsorted(words.starts, lines.starts)
        in_line = np.searchsorted(words.starts, lines.ends) - first
        filled = in_line > 0
        text = lines.text[filled]
        seen = repeated(lines.hashes[filled], text, "first")

        keys, at = shingles(words, 3)
        again = at[repeated(keys, words.text[at], False)]
        covered = np.zeros(len(words.hashes), bool)
        for k in range(3):
            covered[again + k] = True

        known = hasher(data, words.starts, folded)
        words.hashes = known
        sketched = sketches(*shingles(words, 3), words)
        # A line is hashed by its words, so white space and case don't matter.
        normal = hasher(known, first[filled])
        breaks = np.flatnonzero(data == 0x0A)
        number = np.searchsorted(breaks, lines.starts) - np.searchsorted(breaks, offsets[:-1])[lines.text]
        listed = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(text, np.arange(n + 1)).astype(np.int32)),
            pa.StructArray.from_arrays(
                [pa.array(normal.view(np.int64)), pa.array(number[filled].astype(np.int32)),
                 pa.array(in_line[filled].astype(np.int32))], ["line", "number", "words"]))
        counts = [words.counts, letters, count_in(np.flatnonzero(is_symbol[data]), offsets),
                  np.bincount(text[seen], minlength=n), np.bincount(words.text[covered], minlength=n)]
        return [*(pa.array(x.astype(np.int64)) for x in counts), sketched, listed]

    return measure


def sketches(windows: np.ndarray, at: np.ndarray, words: Words) -> pa.Array:
    """The sketches of each text; none for a text without windows."""
    bounds = np.searchsorted(at, words.bounds)
    some = np.diff(bounds) > 0
    found = np.zeros((int(some.sum()), SKETCHES), np.uint64)
    if len(found):
        factors = mix(np.arange(1, SKETCHES * MIN_HASHES + 1, dtype=np.uint64)) | np.uint64(1)
        for k, factor in enumerate(factors):
            sketch = found[:, k % SKETCHES]
            sketch[:] = mix(sketch + np.minimum.reduceat(windows * factor, bounds[:-1][some]) + np.uint64(k))
    ends = np.concatenate([[0], np.cumsum(some) * SKETCHES]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(found.reshape(-1).view(np.int64)))


def repeated(hashes: np.ndarray, text: np.ndarray, keep) -> np.ndarray:
    """Which hashes occur again in the same text (``keep`` as in pandas' ``duplicated``)."""
    return pd.Series(mix(hashes + mix(text.astype(np.uint64)))).duplicated(keep=keep).to_numpy()


def near_copies(measured: DataFrame) -> DataFrame:
    """For each text (``digest``) that shares a sketch with another one: the ``original`` it counts as."""
    texts = measured.select("digest", F.explode("sketches").alias("sketch"))
    firsts = (texts.groupBy("sketch").agg(F.min("digest").alias("first"), F.max("digest").alias("last"))
              .filter("first != last").select("sketch", "first"))
    return texts.join(firsts, "sketch").groupBy("digest").agg(F.min("first").alias("original"))


def shared_lines(measured: DataFrame, limits: LineLimits) -> DataFrame:
    """Slots (hashes of host and line) of the lines above the limits."""
    counted = measured.join(near_copies(measured), "digest", "left").withColumn(
        "digest", F.coalesce("original", "digest"))
    return (line_rows(counted).filter(F.col("words") >= limits.line_words).select("slot", "digest").distinct()
            .groupBy("slot").agg(F.count("*").alias("documents")).filter(F.col("documents") > limits.documents)
            .select("slot"))


def line_rows(measured: DataFrame) -> DataFrame:
    return (measured.select("key", "host", "digest", F.inline("lines"))
            .select("key", "digest", "number", "words", F.xxhash64("host", "line").alias("slot")))


def quality_rules(documents: DataFrame, id: str = "doc_id", host: str = "source", text: str = "text",
                  limits: LineLimits = LineLimits()) -> DataFrame:
    """Judge every document; one result row for each input row.

    Returns ``id``, ``key`` (the row's content hash, see :func:`content_key`), the counts, ``base_failed``,
    ``removed_lines`` (their numbers, from 0), ``removed_words`` and ``kept``.
    A null or empty text has no words and is rejected; a null host is a host of its own;
    repeated rows get equal results; an empty table gives an empty result.  Other columns aren't read.
    """
    rows = documents.select(F.col(id).alias("id"), content_key(id, host, text).alias("key"),
                            content_key(host).alias("host"), F.xxhash64(text).alias("digest"),
                            F.col(text).alias("text"))
    measured = staged(map_texts(rows, line_measures, MEASURES), "line-rules")
    removed = (line_rows(measured).join(shared_lines(measured, limits), "slot")
               .groupBy("key").agg(F.collect_set(F.struct("number", "words")).alias("removed")))
    total = F.aggregate("removed", F.lit(0).cast("bigint"), lambda s, x: s + x["words"])
    left = F.col("n_words") - F.col("removed_words")
    judged = (measured.join(removed, "key", "left")
              .withColumn("removed_words", F.coalesce(total, F.lit(0).cast("bigint")))
              .withColumn("base_failed", (F.col("n_words") < limits.min_words)
                          | (F.col("n_repeat_words") > limits.max_repeated * F.col("n_words"))))
    depleted = (F.col("removed_words") > 0) & (
        (left < limits.words_left) | (left < limits.share_left * F.col("n_words")))
    return judged.select(
        F.col("id").alias(id), "key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", F.coalesce(F.array_sort("removed.number"), F.array().cast("array<int>")).alias("removed_lines"),
        "removed_words", (~F.col("base_failed") & ~depleted).alias("kept"))


def apply_quality_rules(documents: DataFrame, id: str = "doc_id", host: str = "source", text: str = "text",
                        limits: LineLimits = LineLimits()) -> DataFrame:
    """The documents that :func:`quality_rules` keeps, without the lines it removes; columns as before."""
    judged = quality_rules(documents, id, host, text, limits)
    acted = (judged.filter(~F.col("kept") | (F.size("removed_lines") > 0))
             .select(F.col("key").alias("_key"), F.col("kept").alias("_kept"), F.col("removed_lines").alias("_lines"))
             .dropDuplicates(["_key"]))
    lines = F.filter(F.split(text, "\n", -1), lambda _, i: ~F.array_contains("_lines", i))
    return (documents.withColumn("_key", content_key(id, host, text)).join(acted, "_key", "left")
            .filter(F.coalesce("_kept", F.lit(True)))
            .withColumn(text, F.when(F.size("_lines") > 0, F.array_join(lines, "\n")).otherwise(F.col(text)))
            .select(*documents.columns))
