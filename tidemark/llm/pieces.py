"""Token ids of texts from the ids of their distinct pieces.

No tokenizer used here merges bytes across the start of a word that one space sets off from the word
before it.  Texts are cut there, and each distinct piece is encoded once for a whole run of texts.
"""

from __future__ import annotations

import gc
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .words import text_bytes

#: Bytes that may follow the space at a cut: visible ASCII, and first bytes of characters that are never white space.
STARTS = np.zeros(256, bool)
STARTS[0x21:0x7F] = STARTS[0xC3:0xF5] = True
STARTS[[0xE1, 0xE2, 0xE3]] = False
#: Different pieces are encoded in rows of about this many bytes.
ROW_BYTES = 1 << 12
#: What was found for earlier pieces is kept up to so many bytes.
KEPT_BYTES = 48 << 20


@contextmanager
def without_collector() -> Iterator[None]:
    """Pause Python's search for unused cycles: among millions of small lists of ids it takes a third of all time and finds none."""
    active = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if active:
            gc.enable()


class Pieces:
    """The pieces of a run of texts: different ones (``words``), the number of each piece (``codes``), and where texts begin."""

    def __init__(self, texts: pa.Array):
        data, offsets = text_bytes(texts)
        space = np.flatnonzero(data[:-1] == 0x20)
        space = space[STARTS[data[space + 1]] & (data[space - 1] > 0x20)]
        cut = np.zeros(len(data) + 1, bool)
        cut[space] = True
        cut[offsets[1:] - 1] = False  # a last space stays with its word
        cut[offsets] = True
        starts = np.flatnonzero(cut).astype(np.int32)
        every = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
        found = every.dictionary_encode()
        self.words: pa.StringArray = found.dictionary
        self.codes: pa.Array = found.indices
        self.bounds = np.searchsorted(starts, offsets)

    @property
    def distinct(self) -> list[str]:
        return self.words.to_pylist()

    def sums(self, values: np.ndarray) -> np.ndarray:
        """For each text, the sum of what its pieces have."""
        total = np.concatenate([[0], np.cumsum(values[self.codes.to_numpy()], dtype=np.int64)])
        return np.diff(total[self.bounds])

    def joined(self, lists: list | pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """For each text, the lists of its pieces end to end: all values, and the offsets of each text."""
        if not isinstance(lists, pa.ListArray):
            lists = pa.array(lists, pa.list_(pa.int64()))
        found = lists.take(self.codes)
        return found.flatten().to_numpy(), found.offsets.to_numpy()[self.bounds].astype(np.int64)


class Remembered:
    """Finds something for different pieces, with ``find``, and only for those that it doesn't remember from earlier runs."""

    def __init__(self, find: Callable[[pa.StringArray], pa.RecordBatch]):
        self.find, self.words = find, pa.array([], pa.string())
        self.found = find(self.words)

    def __call__(self, words: pa.StringArray) -> pa.RecordBatch:
        """One row for each piece."""
        at = pc.index_in(words, value_set=self.words)
        new = words.filter(pc.is_null(at))
        fresh = self.find(new)
        found = pa.concat_batches([self.found, fresh])
        at = at.fill_null(-1).to_numpy().copy()
        at[at < 0] = len(self.words) + np.arange(len(new))
        self.words, self.found = pa.concat_arrays([self.words, new]), found
        if self.words.nbytes + found.nbytes > KEPT_BYTES:
            self.words, self.found = new, fresh
        if self.words.nbytes + self.found.nbytes > KEPT_BYTES:
            self.words, self.found = new[:0], fresh[:0]
        return found.take(pa.array(at))


def loaded(make: Callable, *paths: str):
    """What ``make`` reads from files; later tasks of this process get the same object while the files stay as they are."""
    return _loaded(make, paths, tuple((os.stat(path).st_mtime_ns, os.stat(path).st_size) for path in paths))


@lru_cache(maxsize=1)
def _loaded(make: Callable, paths: tuple[str, ...], changed: tuple):
    return make(*paths)


class PieceEncoder:
    """Encodes different pieces in rows, as each call of a tokenizer and each list it returns take time.

    ``encode`` turns strings into lists of ids, ``tokens`` has the bytes of every id.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], tokens: dict[int, bytes]):
        self.encode = encode
        self.bytes = pa.array([tokens.get(id, b"") for id in range(max(tokens, default=-1) + 1)], pa.binary())

    def __call__(self, words: pa.StringArray) -> tuple[pa.ListArray, np.ndarray]:
        """The ids of each piece, and whether they give it back byte for byte."""
        data, offsets = text_bytes(words)
        if not len(data):
            return pa.array([[]] * len(words), pa.list_(pa.int32())), np.ones(len(words), bool)
        # A row goes on where a text could have been cut.
        first = offsets[:-1]
        follows = (data[first] == 0x20) & STARTS[data[np.minimum(first + 1, len(data) - 1)]] & (np.diff(offsets) > 1)
        follows &= data[first - 1] > 0x20
        follows[np.flatnonzero(np.diff(first // ROW_BYTES, prepend=-1))] = False
        rows = np.flatnonzero(~follows)
        ids, sizes, whole = self._encoded(data, offsets, rows)
        if not whole.all():
            # Pieces of rows that are not given back are encoded one by one.
            alone = np.repeat(~whole, np.diff(rows, append=len(words)))
            rows = np.flatnonzero(~follows | alone | np.concatenate([[False], alone[:-1]]))
            ids, sizes, whole = self._encoded(data, offsets, rows)
        ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)), np.repeat(whole, np.diff(rows, append=len(words)))

    def _encoded(self, data: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids, how many each piece has, and for each row whether its ids give it back and end where its pieces end."""
        borders = np.append(offsets[rows], offsets[-1])
        texts = pa.StringArray.from_buffers(len(rows), pa.py_buffer(borders.astype(np.int32)), pa.py_buffer(data))
        found = self.encode(texts.to_pylist())
        count = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.int32, int(count.sum()))
        back, ends = text_bytes(self.bytes.take(pa.array(ids)))
        marks = ends[np.concatenate([[0], np.cumsum(count)])]
        given = pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(marks.astype(np.int32)), pa.py_buffer(back)])
        whole = pc.equal(given, texts.cast(pa.binary())).to_numpy(zero_copy_only=False)
        # Where each id ends in the data; ids that don't give a row back stay within it.
        ends = np.clip(ends[1:] + np.repeat(borders[:-1] - marks[:-1], count), np.repeat(borders[:-1] + 1, count), np.repeat(borders[1:], count))
        ended = np.zeros(len(data) + 1, bool)
        ended[ends] = True
        whole &= np.logical_and.reduceat(ended[offsets[1:]], rows)
        return ids, np.diff(np.searchsorted(ends, offsets, "right")), whole


def byte_tokenizer(path: str, special: bool) -> Callable[[list[str]], list[list[int]]]:
    """Encoder of a byte-level tokenizer file; ``special``: whether strings of special tokens become those tokens."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = not special
    return lambda texts: [found.ids for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def byte_level_bytes(path: str) -> dict[int, bytes]:
    """The bytes of every id of a byte-level vocabulary, which writes each byte as one visible character."""
    from tokenizers import Tokenizer

    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    value = {chr(b): b for b in shown}
    value |= {chr(0x100 + k): b for k, b in enumerate(b for b in range(256) if b not in set(shown))}
    return {id: bytes(value[c] for c in token) if all(c in value for c in token) else token.encode()
            for token, id in Tokenizer.from_file(path).get_vocab().items()}
