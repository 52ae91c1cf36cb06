"""Main text of web pages: a bidirectional LSTM labels every block of a page.

A page is cut into blocks, the pieces of text between tags that break lines.  Each block is a vector of its
tag path (names, classes and ids, hashed), of its words (hashed) and of a few counts.  The network reads the
blocks of a page in both directions, so that each is judged by what surrounds it.
"""

from __future__ import annotations

import functools
import html
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .layouts import MAIN, made_up_pages
from .words import NOT_ALPHANUMERIC, SegmentHash, Words, byte_values

#: A comment or tag.  Only right after "=" does a quote open a value, which may hold ">".
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][A-Za-z0-9:-]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|))*+)>|<[!?][^>]*>", re.S)
#: The slash of an element that closes itself, not the end of an attribute without quotes.
CLOSED = re.compile(r"(?:^|[\s\"'])/$")
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements without text of the page: everything up to their end tag is skipped.
SKIPPED = frozenset("script style noscript template title textarea select svg iframe object".split())
END_TAGS = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.I) for name in SKIPPED}
PATH_DIMS, WORD_DIMS, COUNTS, HIDDEN = 48, 16, 4, 16
SIZE = PATH_DIMS + WORD_DIMS + COUNTS


def tags(page: str) -> Iterator[tuple[re.Match, int]]:
    """Each tag or comment, and where the page goes on: after a skipped element, whose content isn't read as tags."""
    at = 0
    while tag := TOKEN.search(page, at):
        at, name = tag.end(), (tag[2] or "").lower()
        if name in SKIPPED and not tag[1] and not CLOSED.search(tag[3]):
            end = END_TAGS[name].search(page, at)
            at = end.end() if end else len(page)
        yield tag, at


def page_blocks(page: str) -> list[tuple[tuple[str, ...], str, int]]:
    """(tag path, text, characters inside links) of each block with text, in page order."""
    blocks, path, pieces, links, at = [], [], [], 0, 0

    def close() -> None:
        nonlocal links
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append((tuple(name for names in path for name in names), text, links))
        pieces.clear()
        links = 0

    for tag, after in tags(page):
        if tag.start() > at:
            piece = page[at:tag.start()]
            pieces.append(html.unescape(piece) if "&" in piece else piece)
            links += len(piece) if any(names[0] == "a" for names in path[-4:]) else 0
        at = after
        ends, name, rest = tag[1], (tag[2] or "").lower(), tag[3]
        if not name or (name in SKIPPED and not ends):
            continue
        if name not in INLINE:
            close()
        elif name == "br":
            pieces.append(" ")
        if ends:
            for k in range(len(path) - 1, -1, -1):
                if path[k][0] == name:
                    del path[k:]
                    break
        elif name not in VOID and not CLOSED.search(rest):
            if name in ("p", "li", "tr", "td", "th", "dt", "dd", "option"):  # a new one ends an open one
                for k in range(len(path) - 1, -1, -1):
                    if path[k][0] == name:
                        del path[k:]
                        break
                    if path[k][0] not in INLINE:
                        break
            found = " ".join(filter(None, (x for m in NAMES.finditer(rest) for x in m.groups()))) if "=" in rest else ""
            path.append((name, *re.findall(r"[a-z]+|\*main", found.lower())))
    if at < len(page):
        pieces.append(html.unescape(page[at:]))
    close()
    return blocks


class BlockVectors:
    """Vectors of the blocks of many pages at once."""

    def __init__(self):
        self.hasher, self.values, self.known = SegmentHash(), byte_values(NOT_ALPHANUMERIC, lower=True), {}

    def path(self, names: tuple[str, ...]) -> np.ndarray:
        if names not in self.known:
            if len(self.known) > 50_000:
                self.known.clear()
            vector = np.zeros(PATH_DIMS, np.float32)
            for name in set(names):
                code = zlib.crc32(name.encode())
                for k in (0, 8, 16):
                    vector[(code >> k) % PATH_DIMS] += 1 if (code >> (k + 7)) & 1 else -1
            self.known[names] = vector
        return self.known[names]

    def __call__(self, blocks: list) -> np.ndarray:
        texts = [text.encode() for _, text, _ in blocks]
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        words = Words(np.frombuffer(b"".join(texts), np.uint8), offsets, self.values, self.hasher)
        place = (words.hashes % np.uint64(WORD_DIMS)).astype(np.int64)
        sign = 1.0 - 2.0 * (words.hashes >> np.uint64(63))
        hashed = np.bincount(words.text * WORD_DIMS + place, sign, len(blocks) * WORD_DIMS).reshape(-1, WORD_DIMS)
        hashed /= np.maximum(2 * np.linalg.norm(hashed, axis=1, keepdims=True), 1)
        size = np.maximum(np.diff(offsets), 1)
        counts = np.stack([np.log1p(np.minimum(words.counts, 300)) / 4, np.minimum(1, [b[2] for b in blocks] / size), words.counts / size * 4,
                           np.ones(len(blocks))], 1)
        return np.concatenate([[self.path(b[0]) for b in blocks], hashed, counts], 1).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Direction:
    """An LSTM over a batch of sequences (pages, blocks, SIZE), forwards in time."""

    def __init__(self, random: np.random.Generator):
        scale = (SIZE + HIDDEN) ** -0.5
        self.weights = [random.normal(0, scale, (SIZE, 4 * HIDDEN)).astype(np.float32),
                        random.normal(0, scale, (HIDDEN, 4 * HIDDEN)).astype(np.float32), np.zeros(4 * HIDDEN, np.float32)]

    def forward(self, x: np.ndarray, keep: list | None = None) -> np.ndarray:
        inner, recurrent, bias = self.weights
        driven = x @ inner + bias
        h = c = np.zeros((len(x), HIDDEN), np.float32)
        out = np.empty((*x.shape[:2], HIDDEN), np.float32)
        for t in range(x.shape[1]):
            gates = driven[:, t] + h @ recurrent
            i, f, o = (sigmoid(gates[:, k * HIDDEN:(k + 1) * HIDDEN] + (k == 1)) for k in range(3))
            g = np.tanh(gates[:, 3 * HIDDEN:])
            before, c = c, f * c + i * g
            if keep is not None:
                keep.append((h, before, c, i, f, o, g))
            h = o * np.tanh(c)
            out[:, t] = h
        return out

    def backward(self, x: np.ndarray, kept: list, slope: np.ndarray) -> list[np.ndarray]:
        _, recurrent, _ = self.weights
        sums = [np.zeros_like(w) for w in self.weights]
        dh = dc = np.zeros((len(x), HIDDEN), np.float32)
        for t in range(x.shape[1] - 1, -1, -1):
            h, before, c, i, f, o, g = kept[t]
            dh = dh + slope[:, t]
            squashed = np.tanh(c)
            dc = dc + dh * o * (1 - squashed ** 2)
            gates = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g ** 2)], 1)
            for total, part in zip(sums, (x[:, t].T @ gates, h.T @ gates, gates.sum(0))):
                total += part
            dh, dc = gates @ recurrent.T, dc * f
        return sums


class Labeller:
    """Both directions and one output for each block: above 0 is main text."""

    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)
        self.ahead, self.back = Direction(random), Direction(random)
        self.out = [random.normal(0, 0.2, 2 * HIDDEN).astype(np.float32), np.zeros((), np.float32)]

    def batches(self, pages: list[np.ndarray], cells: int) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
        """Pages of about one length together, padded at the end; ``cells`` blocks at a time, but whole pages."""
        order = sorted(range(len(pages)), key=lambda p: len(pages[p]))
        while order:
            longest, chosen = 0, []
            while order and (not chosen or max(longest, len(pages[order[0]])) * (len(chosen) + 1) <= cells):
                chosen.append(order.pop(0))
                longest = len(pages[chosen[-1]])
            x = np.zeros((len(chosen), longest, SIZE), np.float32)
            for row, p in enumerate(chosen):
                x[row, :len(pages[p])] = pages[p]
            yield chosen, x, np.array([len(pages[p]) for p in chosen])

    @staticmethod
    def turned(x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Each page's blocks in reverse order, the padding still at the end."""
        at = lengths[:, None] - 1 - np.arange(x.shape[1])
        return np.take_along_axis(x, np.where(at < 0, np.arange(x.shape[1]), at)[:, :, None], 1)

    def logits(self, x: np.ndarray, lengths: np.ndarray, keep: tuple[list, list] | None = None):
        one, two = keep or (None, None)
        states = np.concatenate([self.ahead.forward(x, one), self.turned(self.back.forward(self.turned(x, lengths), two), lengths)], 2)
        return states @ self.out[0] + self.out[1], states

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        found: list = [None] * len(pages)
        for chosen, x, lengths in self.batches(pages, 20_000):
            for p, row, n in zip(chosen, self.logits(x, lengths)[0], lengths):
                found[p] = row[:n] > 0
        return found

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], rounds: int = 12, rate: float = 0.01) -> None:
        """Gradient descent (Adam) through time over the labelled pages."""
        weights = [*self.ahead.weights, *self.back.weights, *self.out]
        first, second = [[np.zeros_like(w) for w in weights] for _ in range(2)]
        random, step = np.random.default_rng(1), 0
        for _ in range(rounds):
            batches = list(self.batches(pages, 1500))
            for b in random.permutation(len(batches)):
                chosen, x, lengths = batches[b]
                there = np.arange(x.shape[1]) < lengths[:, None]
                y = np.zeros(there.shape, np.float32)
                y[there] = np.concatenate([labels[p] for p in chosen])
                keep: tuple[list, list] = ([], [])
                logits, states = self.logits(x, lengths, keep)
                error = ((sigmoid(logits) - y) * there / there.sum()).astype(np.float32)
                slope = error[:, :, None] * self.out[0]
                slopes = [*self.ahead.backward(x, keep[0], slope[:, :, :HIDDEN]),
                          *self.back.backward(self.turned(x, lengths), keep[1], self.turned(slope[:, :, HIDDEN:], lengths)),
                          (states * error[:, :, None]).sum((0, 1)), error.sum()]
                step += 1
                for k, s in enumerate(slopes):
                    first[k] = 0.9 * first[k] + 0.1 * s
                    second[k] = 0.999 * second[k] + 0.001 * s ** 2
                    weights[k] -= rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)


@functools.lru_cache(maxsize=2)
def fitted(pages: int = 1200) -> Labeller:
    """A labeller fitted to made-up pages; the same at each call."""
    vectors, examples, labels = BlockVectors(), [], []
    for page in made_up_pages(pages):
        blocks = page_blocks(page)
        labels.append(np.array([MAIN in path for path, _, _ in blocks], np.float32))
        examples.append(vectors([(tuple(n for n in path if n != MAIN), text, links) for path, text, links in blocks]))
    model = Labeller()
    model.fit(examples, labels)
    return model


def extract_text(pages: DataFrame, id: str = "page_id", url: str = "url", page: str = "html",
                 batch_pages: int = 256) -> DataFrame:
    """The main text of every page: ``id``, ``url``, ``text``; one row for each input row.

    Character references are decoded, white space in a block becomes one space, and blocks are joined by an
    empty line.  The text is empty for null, empty or textless pages and for pages without main text.
    """
    model = fitted()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = BlockVectors()
        for batch in batches:
            for first in range(0, batch.num_rows, batch_pages):
                part = batch.slice(first, batch_pages)
                blocks = [page_blocks(x or "") for x in part.column(page).to_pylist()]
                every = [b for page in blocks for b in page]
                bounds = np.cumsum([len(b) for b in blocks])[:-1]
                chosen = model.label(np.split(vectors(every), bounds)) if every else [()] * len(blocks)
                texts = ["\n\n".join(b[1] for b, keep in zip(page, kept) if keep) for page, kept in zip(blocks, chosen)]
                yield pa.RecordBatch.from_arrays([part.column(id), part.column(url), pa.array(texts, pa.string())], [id, url, "text"])

    return pages.select(id, url, page).mapInArrow(extract, pages.select(id, url, F.lit("").alias("text")).schema)
