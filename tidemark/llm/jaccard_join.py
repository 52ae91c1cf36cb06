"""Join of documents whose word shingles overlap, with adaptive multi-match prefixes.

Two sets of n and m shingles with a Jaccard similarity of t or more have at least
t / (1 + t) * (n + m) shingles in common.  With all shingles in one global order, rare ones first,
they then share a shingle within the first ``n - t * n + 1`` of each set, and ``l`` of them when both
prefixes are longer by ``l - 1``.  A document whose prefix holds frequent shingles would meet many
candidates, so its prefix is lengthened and more shared shingles are asked for.

Groups of near copies are not expanded into pairs.  Documents with equal sets are joined first.  Sets
that share prefix shingles are gathered in groups, large groups are cut into blocks, and every two
blocks meet in one cell.  Prefixes are compared first: only sets that share enough of theirs with another set of
the cell are compared in full, in one step that returns only as many links as connect them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from .staging import staged
from .words import WHITE_SPACE, SegmentHash, Words, byte_values, map_texts, mix, runs, shingles, text_bytes

#: The most frequent shingles, which come last in the global order.  Others come first, by hash.
#: The list steers the cost alone: every order gives the same links.
FREQUENT = 1 << 18
#: A prefix is lengthened by a shingle for every so many that it has, as each may meet others by chance,
CHANCE = 4
#: and by one, two or three when its frequent shingles stand in so many texts together.
COSTS = np.array([100, 1000, 10_000])
#: Sets of a group that are compared with one another, or with as many others, in one step.
BLOCK = 512
#: Texts are unpacked and hashed in runs of about this many bytes.
UNPACKED = 1 << 20


class ShingleSets:
    """The distinct shingles of each text; a text with fewer words is one shingle."""

    def __init__(self, size: int):
        self.size, self.hasher = size, SegmentHash()
        self.values = byte_values(WHITE_SPACE, lower=True)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shingle hashes, in no order, and the number of the text of each."""
        words = Words(data, offsets, self.values, self.hasher)
        found, at = shingles(words, self.size)
        text = words.text[at]
        short = np.flatnonzero((words.counts > 0) & (words.counts < self.size))
        if len(short):
            whole = np.zeros(len(short), np.uint64)
            for k in range(self.size - 1):
                there = words.counts[short] > k
                whole[there] = mix(whole[there] + words.hashes[words.bounds[short[there]] + k])
            found, text = np.concatenate([found, mix(whole + np.uint64(1))]), np.concatenate([text, short])
        new = ~pd.Series(mix(found + mix(text.astype(np.uint64)))).duplicated().to_numpy()
        return found[new], text[new]


def frequent_shingles(texts: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that recur in many texts, sorted, and about how many texts hold them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = ShingleSets(size)
        for batch in batches:
            for run in runs(batch, "text"):
                codes, found = pd.factorize(sets(*text_bytes(run.column("text")))[0])
                times = np.bincount(codes, minlength=len(found))
                often = times > 2
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[often].view(np.int64)), pa.array(times[often])], ["shingle", "n"])

    rows = (texts.select("text").mapInArrow(count, "shingle bigint, n bigint")
            .groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(FREQUENT).toArrow())
    found = rows["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(found)
    return found[order], rows["n"].to_numpy()[order]


def prefixes(texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """For each text: ``n`` shingles, ``set_id`` (a hash of the set; null if empty), ``matches`` (shared
    shingles to ask for) and the ``prefix``: its first shingles in the global order."""
    known, times = frequent_shingles(texts, size)

    def measures():
        sets = ShingleSets(size)

        def measure(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
            found, text = sets(data, offsets)
            count = len(offsets) - 1
            frequency = np.zeros(len(found), np.int64)
            if len(known):
                at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                frequency = np.where(known[at] == found, times[at], 0)
            # Text, magnitude of the frequency and hash in one number, which sorts fastest.
            scale = np.log2(frequency + 1).astype(np.uint64)
            order = np.argsort((text.astype(np.uint64) << np.uint64(48)) | (scale << np.uint64(42))
                               | (found >> np.uint64(22)))
            found, frequency, text = found[order], frequency[order], text[order]
            n = np.bincount(text, minlength=count)
            whole = np.zeros(count, np.uint64)
            full = n > 0
            first = np.concatenate([[0], np.cumsum(n)])
            if full.any():
                whole[full] = mix(np.add.reduceat(mix(found + np.uint64(7)), first[:-1][full]) + n[full].astype(np.uint64))
            position = np.arange(len(found)) - first[text]
            least = np.ceil(similarity * n - 1e-9).astype(np.int64)
            spare = n - least
            cost = np.bincount(text, frequency * (position <= spare[text]), count)
            matches = np.clip(1 + spare // CHANCE + np.searchsorted(COSTS, cost, "right"), 1, np.maximum(least, 1))
            chosen = position < (spare + matches)[text]
            ends = np.searchsorted(text[chosen], np.arange(count + 1)).astype(np.int32)
            prefix = pa.ListArray.from_arrays(pa.array(ends), pa.array(found[chosen].view(np.int64)))
            return [pa.array(n.astype(np.int64)), pa.array(whole.view(np.int64), mask=~full),
                    pa.array(matches.astype(np.int32)), prefix]

        return measure

    return map_texts(texts, measures, "n bigint, set_id bigint, matches int, prefix array<bigint>")


def packed(texts: DataFrame) -> DataFrame:
    """Compress the column ``text``: whole texts are most of what the join shuffles."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = pa.array([zlib.compress(text.as_buffer(), 1) for text in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("row"), bodies], ["row", "text"])

    return texts.filter("text IS NOT NULL").select("row", "text").mapInArrow(pack, "row bigint, text binary")


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each ``cell`` with more than one row, as one batch; the rows come sorted by cell."""

    def some() -> Iterator[pa.Table]:
        held = None
        for batch in batches:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            cell = held["cell"].to_numpy()
            last = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0
            if last:
                yield held.slice(0, last)
                held = held.slice(last)
        if held is not None and held.num_rows:
            yield held

    for table in some():
        cell = table["cell"].to_numpy()
        starts = np.flatnonzero(np.diff(cell, prepend=cell[0] - 1))
        for begin, end in zip(starts, [*starts[1:], len(cell)]):
            if end - begin > 1:
                yield table.slice(begin, end - begin).combine_chunks().to_batches()[0]


def met_in_cells(rows: DataFrame) -> DataFrame:
    """The sets (``set_id``, ``cell``) that share as many prefix ``shingles`` with another set of their cell as similar
    sets do: the smaller of both ``matches``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for one in whole_cells(batches):
            lists, matches = one.column("shingles"), one.column("matches").to_numpy()
            of = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
            shared = shared_shingles(lists.flatten().to_numpy(), of, len(lists))
            np.fill_diagonal(shared, 0)
            near = pa.array((shared >= np.minimum(matches[:, None], matches)).any(axis=1))
            yield one.select(["set_id", "cell"]).filter(near)

    return rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "set_id bigint, cell bigint")


def linked_in_cells(rows: DataFrame, size: int, similarity: float) -> DataFrame:
    """Links (a, b) that connect, within each ``cell``, all sets (``set_id``, packed ``text``) that similar pairs connect.

    All sets of a cell are compared in full with matrix products; a cell gives fewer links than it has sets.
    """
    percent = round(similarity * 100)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = ShingleSets(size)
        for one in whole_cells(batches):
            ids, label = one.column("set_id").to_numpy(), components(*shingles_of(one, sets), percent)
            moved = np.flatnonzero(label != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[label[moved]])], ["a", "b"])

    def shingles_of(one: pa.RecordBatch, sets: ShingleSets) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All shingles of a cell, the number of the set of each, and how many each set has."""
        found, of, bodies, held, before = [], [], [], 0, 0
        for k in range(one.num_rows):
            bodies.append(zlib.decompress(one.column("text")[k].as_buffer()))
            held += len(bodies[-1])
            if held >= UNPACKED or k == one.num_rows - 1:
                shingle, text = sets(*text_bytes(pa.array(bodies, pa.binary())))
                found.append(shingle)
                of.append((text + before).astype(np.int32))
                bodies, held, before = [], 0, k + 1
        of = np.concatenate(of)
        return np.concatenate(found), of, np.bincount(of, minlength=one.num_rows)

    return rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a bigint, b bigint")


def shared_shingles(shingle: np.ndarray, of: np.ndarray, count: int) -> np.ndarray:
    """How many shingles every two of ``count`` sets share; ``of`` is the number of the set of each."""
    codes, known = pd.factorize(shingle)
    often = np.bincount(codes, minlength=len(known)) > 1
    column = (np.cumsum(often) - 1)[codes]
    both, shared = often[codes], np.zeros((count, count), np.float32)
    columns = int(often.sum())
    for begin in range(0, columns, 4096):
        part = both & (column >= begin) & (column < begin + 4096)
        held = np.zeros((count, min(4096, columns - begin)), np.float32)
        held[of[part], column[part] - begin] = 1
        shared += held @ held.T
    return shared


def components(shingle: np.ndarray, of: np.ndarray, n: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the first one that similar pairs connect it with."""
    shared = shared_shingles(shingle, of, len(n))
    similar = 100 * shared >= percent * (n[:, None] + n - shared)
    np.fill_diagonal(similar, True)
    label = np.arange(len(n))
    while True:
        new = np.where(similar, label, len(n)).min(axis=1)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def similar_documents(documents: DataFrame, id: str = "doc_id", text: str = "text", size: int = 5,
                      similarity: float = 0.8) -> DataFrame:
    """Components of documents linked by the Jaccard similarity of their ``size``-word shingles.

    Words are lower-cased (A-Z).  Returns, for each input row, ``id``, ``n_shingles`` and
    ``component_id``, the smallest id that can be reached over links.  A document without words
    (null, empty, blank) is linked with nothing.  Rows with equal texts are in one component.
    Sets are told apart by 64-bit hashes.
    """
    texts = documents.select(F.col(id).alias("id"), F.xxhash64(id, text).alias("row"), F.col(text).alias("text"))
    rows = staged(prefixes(texts, size, similarity), "prefixes")
    sets = (rows.filter("n > 0").groupBy("set_id")
            .agg(F.first("n").alias("n"), F.first("matches").alias("matches"), F.first("prefix").alias("prefix"),
                 F.min("row").alias("row")))
    postings = sets.select("set_id", F.posexplode("prefix").alias("position", "shingle"))
    # Counted over all texts: partial results merge copies without a shuffle of whole prefixes.
    shared = (rows.select("set_id", F.explode("prefix").alias("shingle")).groupBy("shingle")
              .agg(F.min("set_id").alias("one"), F.max("set_id").alias("other")).filter("one < other").select("shingle"))
    # Shingles before the first shared one are in no other set.  A similar set is at least ``similarity``
    # times as large, so it asks for no fewer matches than the filter does.
    met = staged(postings.join(shared, "shingle").groupBy("set_id").agg(
        F.collect_list(F.struct("shingle", "position")).alias("met"), F.min("position").alias("start"))
        .join(sets.select("set_id", "n", "matches", "row"), "set_id")
        .withColumn("most", F.col("n") - F.col("start"))
        .filter(F.size("met") >= F.floor(spare("n", similarity) * similarity / CHANCE)), "shared-shingles")
    origin, prefix = met.select("set_id", "row"), met.select("set_id", "matches", F.col("met.shingle").alias("shingles"))
    met = met.select("set_id", "n", "matches", "most", F.inline("met"))

    # Sets that share a shingle have its leader in common, the most original of all sets with it.  A set leaves its
    # smallest groups while they hold less than half of the shingles that a similar set shares with it: what
    # two similar sets leave is then less than they share, and at least one group keeps both.
    original = F.struct((F.col("most") / F.col("n")).alias("share"), F.col("set_id"))
    leaders = met.groupBy("shingle").agg(F.max(original)["set_id"].alias("leader"))
    asked = F.greatest(F.lit(1), F.floor(spare("n", similarity) * similarity / CHANCE))

    def upto(i: Column) -> Column:
        return F.aggregate(F.slice("groups", 1, i + 1), F.lit(0).cast("bigint"), lambda s, g: s + g["votes"])

    groups = (met.join(leaders, "shingle").groupBy("set_id", "leader").agg(F.count("*").alias("votes"), F.first(asked).alias("asked"))
              .groupBy("set_id").agg(F.collect_list(F.struct("votes", "leader", "asked")).alias("groups"))
              .select("set_id", F.array_sort("groups").alias("groups"))
              .select("set_id", F.explode(F.filter("groups", lambda g, i: 2 * upto(i) >= g["asked"])).alias("group"))
              .select("set_id", "group.leader"))
    groups = staged(groups, "groups")
    blocks = groups.groupBy("leader").agg(F.count("*").alias("sets")).filter("sets > 1").select(
        "leader", F.ceil(F.col("sets") / BLOCK).cast("int").alias("blocks"))
    # Every two blocks of a group meet in one cell.
    cells = (groups.join(blocks, "leader").withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("set_id", F.xxhash64("leader", F.least("block", "other"), F.greatest("block", "other")).alias("cell")))
    # Texts are most of what is shuffled: they move once to learn their cells, and once to meet there.  One text of each
    # set goes on; grouping by the key of the join as well needs no further shuffle.
    placed = met_in_cells(cells.join(prefix, "set_id")).groupBy("set_id").agg(F.collect_list("cell").alias("cells")).join(origin, "set_id")
    bodies = (packed(texts).join(placed, "row").groupBy("row", "set_id")
              .agg(F.first("text").alias("text"), F.first("cells").alias("cells"))
              .select("set_id", "text", F.explode("cells").alias("cell")))
    links = staged(linked_in_cells(bodies, size, similarity), "links")
    labels = connected_components(links).withColumnRenamed("node", "set_id")
    placed = rows.select("id", "n", "set_id").join(labels, "set_id", "left").withColumn(
        "label", F.coalesce("label", "set_id"))
    least = placed.filter("n > 0").groupBy("label").agg(F.min("id").alias("least"))
    return placed.join(least, "label", "left").select(
        F.col("id").alias(id), F.col("n").alias("n_shingles"), F.coalesce("least", "id").alias("component_id"))


def spare(n: str, similarity: float) -> Column:
    """How many of n shingles a similar document may lack."""
    return F.col(n) - F.ceil(similarity * F.col(n) - 1e-9)
