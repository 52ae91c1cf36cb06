"""Compression of blocks of token ids by mixed predictions and a range coder.

Three models predict each id: how often each id comes in the block (order 0), what mostly comes after the id
before (order 1), and after the two ids before (order 2).  Their predictions are mixed by how often each
is right, and the mixed distribution drives the range coder.  A block begins with what its models know, so
blocks can be read on their own.  It is cut into rows that are worked on side by side, one id of each per
step; all steps use the same small tables.  All arithmetic that both sides must share is exact.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable

import numpy as np

#: Ids in a block.
BLOCK = 1 << 20
#: Ids in a row, about.
ROW = 512
#: Steps for which intervals are worked out at a time, so that they stay in the processor's cache.
STEPS = 16
#: Shares of order 0 add up to 2^18, or more for many different ids; weights of the three models to WEIGHTS.
SHARE_BITS, WEIGHTS = 18, 1 << 10
LARGEST_VOCABULARY = 1 << 20
#: Weights of orders 1 and 2 are multiples of this.
LEVEL = WEIGHTS // 16
#: Contexts of order 2 share at most so many places.
CONTEXTS = 1 << 16
#: Odd factors that spread contexts of order 2.
MIX = (40503, 9176 * 2 + 1)
#: A guess is kept if it saves more bits than it takes to write down.
GUESS_BITS = 24
LOW = np.uint64(0xFFFFFFFF)
WORD = np.uint64(32)


def _planes(values: np.ndarray) -> bytes:
    """Numbers with all their lowest bytes first, then the next ones, which compresses well."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _numbers(data: bytes, at: int, count: int) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, 4 * count, at).reshape(4, count)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


class Models:
    """The mixed prediction for the next ids of a block, which are numbered by their order among its different ids.

    ``guesses`` holds for order 1 and order 2 what each context predicts, times WEIGHTS, plus the weight of that.
    """

    def __init__(self, shares: np.ndarray, guesses: list[np.ndarray]):
        self.shares, self.guesses = shares, guesses
        self.bits = int(shares.sum()).bit_length() - 1
        self.begin = np.concatenate([[0], np.cumsum(shares)])

    def look(self, one: np.ndarray, two: np.ndarray) -> None:
        """Find what orders 1 and 2 predict after the ids ``two``, ``one``, and the weights of all models."""
        first, second = self.guesses[0].take(one), self.guesses[1].take(place(one, two, len(self.guesses[1])))
        self.one, self.two = first // WEIGHTS, second // WEIGHTS
        second &= WEIGHTS - 1
        first &= WEIGHTS - 1
        first *= WEIGHTS - second
        first //= WEIGHTS
        self.rest = WEIGHTS - first - second
        self.mass_one, self.mass_two = first << self.bits, second << self.bits

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of the ids' intervals within all shares times all weights."""
        start, width = self.begin.take(ids) * self.rest, self.shares.take(ids) * self.rest
        for guess, mass in ((self.one, self.mass_one), (self.two, self.mass_two)):
            start += (guess < ids) * mass
            width += (guess == ids) * mass
        return start, width

    def prepare_search(self) -> None:
        self.holder = np.repeat(np.arange(len(self.shares), dtype=np.int32), self.shares)

    def find(self, target: np.ndarray) -> np.ndarray:
        """The ids whose intervals hold the targets."""
        swap = (self.one > self.two) * (self.mass_two - self.mass_one)
        for guess, mass in ((np.minimum(self.one, self.two), self.mass_one + swap),
                            (np.maximum(self.one, self.two), self.mass_two - swap)):
            # Take the extra width of the guessed id out, so that only shares are left.
            end = self.begin.take(guess + 1) * self.rest
            target = np.minimum(target, np.maximum(target - mass, end - 1))
        return self.holder.take((target / self.rest).astype(np.int64)).astype(np.int64)  # exact: both are far below 2^53


def place(one: np.ndarray, two: np.ndarray, places: int) -> np.ndarray:
    """The place of a context of order 2; ``places`` is a power of two."""
    return (one * MIX[0] + two * MIX[1]) & (places - 1)


def _shares(counts: np.ndarray) -> np.ndarray:
    """Shares by frequency, at least one for every id."""
    total = 1 << max(SHARE_BITS, len(counts).bit_length() + 1)
    shares = 1 + counts * (total - len(counts)) // counts.sum()
    shares[counts.argmax()] += total - shares.sum()
    return shares


def _guesses(context: np.ndarray, places: int, ids: np.ndarray, count: int, chance: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """What mostly follows each context and its weight, where that pays; ``chance`` gives the lower orders' chances of ids at some positions."""
    kind = np.uint32 if places * count < 1 << 32 else np.uint64
    pairs = np.sort(context.astype(kind) * kind(count) + ids.astype(kind))
    first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
    often = np.diff(first, append=len(pairs))
    pairs, often = pairs[first[often > 2]].astype(np.int64), often[often > 2]
    pairs = pairs[np.argsort(often, kind="stable")]
    guess = np.zeros(places, np.int64)
    guess[pairs // count] = pairs % count  # the most frequent one comes last
    hit = np.flatnonzero(guess.take(context) == ids)
    at = context.take(hit)
    seen, hits = np.bincount(context, minlength=places), np.bincount(at, minlength=places)
    before = np.bincount(at, chance(hit), places) / np.maximum(hits, 1)
    before = np.clip(before, 1e-9, 1 - 1e-9)
    level = np.clip(np.rint((hits / np.maximum(seen, 1) - before) / (1 - before) * (WEIGHTS // LEVEL)), 0, WEIGHTS // LEVEL - 1)
    weight = level * LEVEL / WEIGHTS
    saved = hits * np.log2(weight / before + 1 - weight) + (seen - hits) * np.log2(1 - weight)
    weight[saved < GUESS_BITS] = 0
    return (guess * WEIGHTS + (weight * WEIGHTS).astype(np.int64)) * (weight > 0)


def _rows(size: int) -> tuple[int, int, int]:
    """How many rows a block has, the ids of each, and how many rows have one more."""
    rows = max(1, size // ROW)
    return rows, size // rows, size % rows


def _encode(ids: np.ndarray, vocabulary: int) -> bytes:
    if not len(ids):
        return b""
    if ids.max() >= vocabulary or ids.min() < 0:
        raise ValueError("an id lies outside the vocabulary")
    counts = np.bincount(ids)
    known = np.flatnonzero(counts)
    number = np.zeros(len(counts), np.int64)
    number[known] = np.arange(len(known))
    rows, length, longer = _rows(len(ids))
    starts = np.arange(rows) * length + np.minimum(np.arange(rows), longer)
    # One column for each row; the last line is full only up to the longer rows.
    steps = length + (longer > 0)
    lines = np.zeros((steps + 2, rows), np.int64)
    for t in range(steps):
        lines[t + 2] = number.take(ids.take(starts + t, mode="clip"))
    table, one, two = lines[2:], lines[1:-1], lines[:-2]
    shares = _shares(counts[known])
    share = shares / shares.sum()
    flat, before = table.ravel(), one.ravel()
    places = min(CONTEXTS, 1 << max(0, len(ids).bit_length() - 4))
    first = _guesses(before, len(known), flat, len(known), lambda at: share.take(flat.take(at)))

    def mixed(at: np.ndarray) -> np.ndarray:
        found, id = first.take(before.take(at)), flat.take(at)
        weight = found % WEIGHTS / WEIGHTS
        return share.take(id) * (1 - weight) + (found // WEIGHTS == id) * weight

    guesses = [first, _guesses(place(before, two.ravel(), places), places, flat, len(known), mixed)]
    head = struct.pack("<I", len(known)) + _planes(np.diff(known, prepend=0)) + _planes(shares)
    for found in guesses:
        head += (found % WEIGHTS // LEVEL).astype(np.uint8).tobytes() + _planes(found[found > 0] // WEIGHTS)
    head = zlib.compress(head)
    models = Models(shares, guesses)
    bits = np.uint64(models.bits + WEIGHTS.bit_length() - 1)
    low, size = np.zeros(rows, np.uint64), np.full(rows, 0xFFFFFFFFFFFFFFFF, np.uint64)
    words, ends, moved = np.zeros((rows, steps + 2), np.uint32), np.zeros(rows, np.int64), []
    for t in range(steps):
        if t % STEPS == 0:
            models.look(one[t:t + STEPS], two[t:t + STEPS])
            start, width = (x.view(np.uint64) for x in models.interval(table[t:t + STEPS]))
        active = rows if t < length else longer
        unit = size[:active] >> bits
        low[:active] += unit * start[t % STEPS, :active]
        size[:active] = unit * width[t % STEPS, :active]
        full = np.flatnonzero(size[:active] <= LOW)
        if len(full):
            at, left = low[full], _cut(low[full], size[full])
            words[full, ends[full]] = at >> WORD
            ends[full] += 1
            moved.append(full * words.shape[1] + ends[full] + 1)
            low[full], size[full] = at << WORD, left << WORD
    words[np.arange(rows), ends], words[np.arange(rows), ends + 1] = low >> WORD, low & LOW
    # Words stand in the order in which they are needed.
    body = np.concatenate([words[:, :2].ravel(), words.ravel()[np.concatenate([np.empty(0, np.int64), *moved])]])
    return struct.pack("<I", len(head)) + head + body.astype("<u4").tobytes()


def _cut(low: np.ndarray, size: np.ndarray) -> np.ndarray:
    """End ranges at the border of the upper word, so that no carry can follow."""
    return np.where((low ^ (low + size)) > LOW, (~low + np.uint64(1)) & LOW, size)


def _models(data: bytes, count: int) -> tuple[np.ndarray, Models]:
    """The different ids of a block, and its models."""
    known, = struct.unpack_from("<I", data)
    ids, shares = np.cumsum(_numbers(data, 4, known)), _numbers(data, 4 + 4 * known, known)
    at, guesses = 4 + 8 * known, []
    for places in (known, min(CONTEXTS, 1 << max(0, count.bit_length() - 4))):
        found = np.frombuffer(data, np.uint8, places, at).astype(np.int64) * LEVEL
        there = np.flatnonzero(found)
        found[there] += _numbers(data, at + places, len(there)) * WEIGHTS
        at += places + 4 * len(there)
        guesses.append(found)
    return ids, Models(shares, guesses)


def _decode(data: bytes, count: int, vocabulary: int) -> np.ndarray:
    if not count:
        return np.empty(0, np.int32)
    try:
        head, = struct.unpack_from("<I", data)
        known, models = _models(zlib.decompress(data[4:4 + head]), count)
    except (struct.error, zlib.error) as error:
        raise ValueError("a block is damaged") from error
    models.prepare_search()
    rows, length, longer = _rows(count)
    words = np.frombuffer(data, "<u4", offset=4 + head).astype(np.uint64)
    done = 2 * rows
    if len(words) < done or known[-1] >= vocabulary:
        raise ValueError("a block is damaged")
    code = (words[:done:2] << WORD) | words[1:done:2]
    low, size = np.zeros(rows, np.uint64), np.full(rows, 0xFFFFFFFFFFFFFFFF, np.uint64)
    table = np.zeros((length + (longer > 0), rows), np.int64)
    one = two = np.zeros(rows, np.int64)
    bits = np.uint64(models.bits + WEIGHTS.bit_length() - 1)
    last = np.uint64((1 << int(bits)) - 1)
    for t in range(len(table)):
        if t == length:
            code, low, size, one, two = (x[:longer] for x in (code, low, size, one, two))
        models.look(one, two)
        unit = size >> bits
        now = models.find(np.minimum((code - low) // unit, last).view(np.int64))
        start, width = models.interval(now)
        low += unit * start.view(np.uint64)
        size = unit * width.view(np.uint64)
        full = np.flatnonzero(size <= LOW)
        if len(full):
            if done + len(full) > len(words):
                raise ValueError("a block is damaged")
            at, left = low[full], _cut(low[full], size[full])
            code[full] = (code[full] << WORD) | words[done:done + len(full)]
            done += len(full)
            low[full], size[full] = at << WORD, left << WORD
        table[t, :len(now)] = now
        one, two = now, one
    ids = known.astype(np.int32).take(table.T)
    if not longer:
        return ids.ravel()
    return np.concatenate([ids[:longer].ravel(), ids[longer:, :length].ravel()])


def encode_blocks(blocks: list[np.ndarray], vocabulary: int) -> list[bytes]:
    """Compress blocks of ids, each by itself."""
    if vocabulary > LARGEST_VOCABULARY:
        raise ValueError(f"a vocabulary of {vocabulary} ids is too large")
    return [_encode(block, vocabulary) for block in blocks]


def decode_blocks(blocks: list[bytes], sizes: list[int], vocabulary: int) -> list[np.ndarray]:
    """The ids of compressed blocks, given how many each has."""
    return [_decode(data, count, vocabulary) for data, count in zip(blocks, sizes)]
