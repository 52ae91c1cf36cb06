"""Which tokens of two tokenizers stand for the same bytes of a text.

Both tokenizers cut a text's bytes.  Where a token of each ends at the same byte, a group ends; the tokens
between two such places stand for the same bytes.  The two tokens that end a group are linked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .pieces import PieceEncoder, Pieces, Remembered, byte_level_bytes, byte_tokenizer, loaded, without_collector
from .staging import staged
from .words import cut_rows, runs

#: Counts of this many of the most frequent links travel with the tasks; all others are joined.
FREQUENT_LINKS = 1 << 18
#: So many pieces are aligned at a time.
PIECES_AT_ONCE = 1 << 15
#: Texts are aligned in runs of about this many bytes.
RUN_BYTES = 4 << 20
#: A text's links are stored in parts of so many, as Spark hands on thousands of rows at a time, however long they are.
LINKS_IN_PART = 1 << 8
#: So many links are looked up at a time.
LINKS_AT_ONCE = 1 << 19


def common_ends(a_sizes: Sequence[int], b_sizes: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of a and those of b that end where a token of the other side ends; sizes are in bytes."""
    a, b = np.cumsum(a_sizes, dtype=np.int64), np.cumsum(b_sizes, dtype=np.int64)
    in_a, in_b = np.zeros((2, max(a.max(initial=0), b.max(initial=0)) + 1), bool)
    in_a[a] = in_b[b] = True
    return np.flatnonzero(in_b[a]), np.flatnonzero(in_a[b])


def align(a: Sequence[int], b: Sequence[int], a_sizes: Sequence[int], b_sizes: Sequence[int]) -> list[tuple]:
    """Groups (ids of a, ids of b) between the places where tokens of both end; sizes are in bytes.

    Ids after the last common end are left out; there are none if both cover the same bytes.
    """
    groups, i, j = [], 0, 0
    for x, y in zip(*(ends.tolist() for ends in common_ends(a_sizes, b_sizes))):
        groups.append((a[i:x + 1], b[j:y + 1]))
        i, j = x + 1, y + 1
    return groups


def piece_bytes(model) -> dict[int, bytes]:
    """The bytes of every id of a SentencePiece model: its text, a space for each word mark, or one byte."""
    found = {}
    for id in range(model.get_piece_size()):
        piece = model.id_to_piece(id)
        found[id] = bytes([int(piece[3:5], 16)]) if model.is_byte(id) else piece.replace("▁", " ").encode()
    return found


def joined(values: pa.Array, ends: np.ndarray, separator: str) -> pa.Array:
    """Strings joined up to each of the ends, which begin with 0."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values), separator)


class Side:
    """A tokenizer: the ids of pieces, how many bytes each id has, and the ids as text."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], tokens: dict[int, bytes]):
        self.encode = PieceEncoder(encode, tokens)
        self.size = pc.binary_length(self.encode.bytes).to_numpy()
        self.shown = pa.array(range(len(self.size)), pa.int32()).cast(pa.string())


class AlignedPieces:
    """Aligns the different pieces of a run of texts, each put after one space."""

    def __init__(self, byte_level: str, sentence_pieces: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=sentence_pieces)
        self.a = Side(byte_tokenizer(byte_level, special=False), byte_level_bytes(byte_level))
        # The model adds the space that a piece begins with.
        self.b = Side(lambda pieces: model.encode([piece[1:] for piece in pieces], num_threads=1), piece_bytes(model))
        self.pieces = Remembered(lambda words: pa.concat_batches(
            [self._aligned(words[first:first + PIECES_AT_ONCE]) for first in range(0, max(1, len(words)), PIECES_AT_ONCE)]))

    def _aligned(self, words: pa.StringArray) -> pa.RecordBatch:
        """For each piece: whether both give it back, its tokens of A and of B, its groups, and its linked ids."""
        (a, whole), (b, also) = self.a.encode(words), self.b.encode(words)
        whole = whole & also
        sizes = [pc.list_value_length(side).to_numpy() for side in (a, b)]
        # Only pieces that both give back are aligned, so that all tokens of both cover the same bytes.
        a, b = (side.flatten().to_numpy()[np.repeat(whole, n)] for side, n in zip((a, b), sizes))
        in_a, in_b = common_ends(self.a.size[a], self.b.size[b])
        shown = [joined(side.shown.take(pa.array(ids)), np.append(0, last + 1), ",") for side, ids, last in ((self.a, a, in_a), (self.b, b, in_b))]
        borders = np.append(0, np.cumsum(pc.binary_length(words).to_numpy() * whole, dtype=np.int64))
        ends = np.searchsorted(np.cumsum(self.a.size[a], dtype=np.int64)[in_a], borders, "right")
        links = pa.array(a[in_a].astype(np.int64) << 32 | b[in_b])
        return pa.RecordBatch.from_arrays(
            [pa.array(whole), *map(pa.array, sizes), joined(pc.binary_join_element_wise(*shown, "|"), ends, ";"),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), links)], ["whole", "n_a", "n_b", "groups", "links"])

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        """For each text its tokens of A and of B, groups, and linked ids (both in one number)."""
        full = pc.greater(pc.binary_length(texts), 0)
        pieces = Pieces(pc.if_else(full, pc.binary_join_element_wise("", texts, " "), ""))
        with without_collector():
            found = self.pieces(pieces.words)
        # Texts that one of the tokenizers doesn't give back count as empty.
        kept = pieces.sums(~found.column("whole").to_numpy(zero_copy_only=False)) == 0
        ids, ends = pieces.joined(found.column("links"))
        n = np.diff(ends)
        groups = joined(found.column("groups").take(pieces.codes), pieces.bounds, ";")
        if not kept.all():
            ids, n, groups = ids[np.repeat(kept, n)], n * kept, pc.if_else(pa.array(kept), groups, "")
        return [*(pa.array(pieces.sums(found.column(side).to_numpy()) * kept) for side in ("n_a", "n_b")), groups,
                pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n)), pa.int32()), pa.array(ids))]


def in_parts(lists: pa.ListArray) -> pa.ListArray:
    """Lists as lists of parts of LINKS_IN_PART values; an empty list has one empty part."""
    ends = lists.offsets.to_numpy().astype(np.int64)
    parts = np.maximum(1, -(-np.diff(ends) // LINKS_IN_PART))
    borders = np.append(0, np.cumsum(parts))
    starts = np.repeat(ends[:-1] - borders[:-1] * LINKS_IN_PART, parts) + np.arange(borders[-1]) * LINKS_IN_PART
    inner = pa.ListArray.from_arrays(pa.array(np.append(starts, ends[-1]), pa.int32()), lists.values)
    return pa.ListArray.from_arrays(pa.array(borders, pa.int32()), inner)


def align_tokenizers(documents: DataFrame, byte_level: str, sentence_pieces: str, id: str = "doc_id", text: str = "text",
                     groups: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """Align the tokens of a byte-level tokenizer file (A) and a SentencePiece model (B) in every text.

    Returns for each input row ``id``, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links that are the
    most frequent ones of their B id over all texts, ties included), ``count_sum`` (how often the linked ids are
    linked over all texts, summed over links) and ``groups``: the ids of each group, as ``a1,a2|b1;a3|b2,b3``, or what
    the given function makes of them.  Both encode the text after one space.  Texts that are null, empty or not given
    back byte for byte by both tokenizers have no tokens.  Rows with equal ids or texts are counted each by itself.
    """

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligned = loaded(AlignedPieces, byte_level, sentence_pieces)
        for batch in batches:
            for run in runs(batch, "text", RUN_BYTES):
                *columns, links = aligned(run.column("text").fill_null(""))
                n = pc.list_value_length(links).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([run.column("id"), *columns, n, in_parts(links)], ["id", "n_a", "n_b", "groups", "n_links", "links"])

    source = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    key = source.schema["id"].dataType.simpleString()
    rows = staged(source.mapInArrow(tokens, f"id {key}, n_a bigint, n_b bigint, groups string, n_links bigint, links array<array<bigint>>")
                  .withColumns({"groups": groups(F.col("groups")), "row": F.monotonically_increasing_id()}), "aligned-texts")
    parts = rows.select("row", F.explode("links").alias("links"))
    counts = link_counts(parts)
    # At most FREQUENT_LINKS rows.
    top = counts.orderBy(F.desc("n"), "link").limit(FREQUENT_LINKS).toArrow().sort_by("link")
    known, times, best = (top[c].to_numpy() for c in ("link", "n", "best"))

    def count_known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(cut_rows(x, link_ends(x), LINKS_AT_ONCE) for x in batches):
            ids, ends = batch.column("links").flatten().to_numpy(), link_ends(batch)
            at = np.minimum(np.searchsorted(known, ids), max(0, len(known) - 1))
            there = known[at] == ids if len(known) else np.zeros(len(ids), bool)

            def total(values: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[ends])

            others = np.concatenate([[0], np.cumsum(total(~there))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(total(best[at] & there)), pa.array(total(times[at] * there)),
                 pa.ListArray.from_arrays(pa.array(others), pa.array(ids[~there]))], ["row", "n_best", "count_sum", "rare"])

    sums = parts.mapInArrow(count_known, "row bigint, n_best bigint, count_sum bigint, rare array<bigint>")
    sums = staged(sums, "link-sums")
    rare = (sums.select("row", F.explode("rare").alias("link")).join(counts, "link")
            .select("row", F.col("best").cast("bigint").alias("n_best"), F.col("n").alias("count_sum")))
    sums = sums.select("row", "n_best", "count_sum").union(rare).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.select("row", "id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "groups").join(sums, "row").select(
        F.col("id").alias(id), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")


def link_ends(batch: pa.RecordBatch) -> np.ndarray:
    """Where the links of each row end among those of the batch, after a first 0."""
    return np.append(0, np.cumsum(pc.list_value_length(batch.column("links")).to_numpy(), dtype=np.int64))


def link_counts(rows: DataFrame) -> DataFrame:
    """How often each two ids are linked in all ``links``: ``link`` (a * 2^32 + b), ``n``, and whether no other id is
    linked with this b more often (``best``)."""
    counts = staged(rows.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n")), "linked-ids")
    counts = counts.withColumn("b", F.col("link") % (1 << 32))
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return staged(counts.join(most, "b").select("link", "n", (F.col("n") == F.col("most")).alias("best")), "link-counts")
