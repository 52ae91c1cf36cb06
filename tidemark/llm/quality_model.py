"""Quality classifier: random-indexing word vectors, pooled per document, and a small network.

Every word has a fixed sparse random vector.  A word's own vector is the sum of those of its
neighbours over the whole corpus, so words used alike get vectors alike.  A document is the mean of its
word vectors.  A two-layer network, fitted to labelled documents, turns it into a probability, and a
temperature fitted to labelled documents that the network has not seen calibrates it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .staging import staged
from .words import NOT_ALPHANUMERIC, SegmentHash, byte_values, map_texts, mix, runs, split, text_bytes

#: Words share vectors by hash; each neighbour adds to this many of the dimensions.
VECTORS, DIMENSIONS, MARKS, REACH = 1 << 14, 32, 2, 2
#: Labelled documents that the network is fitted to, at most.
SAMPLE_ROWS = 20_000
AGAIN = 0


class Tokens:
    """Words and runs of punctuation in the order of the text, as numbers of their vectors.

    A token that repeats the one before it is replaced by the token AGAIN.
    """

    def __init__(self):
        letters = bytes(b for b in NOT_ALPHANUMERIC if not 0x41 <= b <= 0x5A)
        self.hasher, self.words = SegmentHash(), byte_values(letters)
        self.signs = byte_values(bytes([*range(0x21), *(b for b in range(0x21, 0x100) if b not in letters)]))

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts = [(split(data, offsets, v)[0], v) for v in (self.words, self.signs)]
        starts = np.concatenate([s for s, _ in parts])
        order = np.argsort(starts, kind="stable")
        hashes = np.concatenate([self.hasher(data, s, v) for s, v in parts])[order]
        token = 1 + (hashes % np.uint64(VECTORS - 1)).astype(np.int64)
        text = np.searchsorted(offsets, starts[order], "right") - 1
        again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])) + 1
        token[again] = AGAIN
        return token, text


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Vectors of all words of the corpus, of length 1; a word that never occurs has zeros."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, sums = Tokens(), np.zeros(VECTORS * DIMENSIONS)
        marks = [mix(np.arange(VECTORS, dtype=np.uint64) + np.uint64(VECTORS * k)) for k in range(1, MARKS + 1)]
        for batch in batches:
            for run in runs(batch, "text"):
                token, text = tokens(*text_bytes(run.column("text")))
                for step in range(1, REACH + 1):
                    near = text[step:] == text[:-step]
                    left, right = token[:-step][near], token[step:][near]
                    for mark in marks:
                        place, sign = (mark % np.uint64(DIMENSIONS)).astype(np.int64), 1.0 - 2.0 * (mark >> np.uint64(63))
                        for own, other in ((left, right), (right, left)):
                            sums += np.bincount(own * DIMENSIONS + place[other], sign[other], len(sums))
        table = sums.reshape(VECTORS, DIMENSIONS)
        used = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, table[used].T)], names)

    names = ["word", *(f"d{k}" for k in range(DIMENSIONS))]
    schema = ", ".join(["word bigint", *(f"{n} double" for n in names[1:])])
    rows = texts.select("text").mapInArrow(gather, schema).groupBy("word").agg(*(F.sum(n).alias(n) for n in names[1:])).toArrow()
    vectors = np.zeros((VECTORS, DIMENSIONS), np.float32)
    vectors[rows["word"].to_numpy()] = np.stack([rows[n].to_numpy() for n in names[1:]], 1) if rows.num_rows else 0
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def document_vectors(documents: DataFrame) -> DataFrame:
    """Replace ``text`` by ``vector``, the mean of its word vectors; zeros if it has no words."""
    vectors = word_vectors(documents)

    def measures():
        tokens = Tokens()

        def measure(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
            token, text = tokens(data, offsets)
            count = np.bincount(text, minlength=len(offsets) - 1)
            pooled = np.zeros((len(count), DIMENSIONS), np.float32)
            if len(token):
                first = (np.cumsum(count) - count)[count > 0]
                pooled[count > 0] = np.add.reduceat(vectors[token], first) / count[count > 0, None]
            ends = pa.array(np.arange(len(count) + 1, dtype=np.int32) * DIMENSIONS)
            return [pa.ListArray.from_arrays(ends, pa.array(pooled.ravel()))]

        return measure

    return map_texts(documents, measures, "vector array<float>", size=1 << 21)


@dataclass
class Network:
    """Two layers over standardised vectors; ``temperature`` divides the last one's output."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        return np.tanh((x - self.mean) / self.scale @ a + b) @ c + d

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, steps: int = 400, rate: float = 0.02,
                decay: float = 1e-4, seed: int = 0) -> Network:
    """Fit to four fifths of the rows by gradient descent (Adam), and the temperature to the rest.

    With no rows, or one label only, the probability is the share of label 1 (no rows: 0.5) for every text.
    """
    random = np.random.default_rng(seed)
    if len(np.unique(y)) < 2:
        share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
        return Network(np.zeros(DIMENSIONS), np.ones(DIMENSIONS), [
            np.zeros((DIMENSIONS, 1)), np.zeros(1), np.zeros(1), np.log(share / (1 - share))])
    apart = random.random(len(y)) < 0.2
    net = Network(x.mean(0), x.std(0) + 1e-6, [
        random.normal(0, DIMENSIONS ** -0.5, (DIMENSIONS, hidden)), np.zeros(hidden),
        random.normal(0, hidden ** -0.5, hidden), np.zeros(())])
    train, target = x[~apart], y[~apart]
    inputs = (train - net.mean) / net.scale
    first, second = [[np.zeros_like(w) for w in net.layers] for _ in range(2)]
    for step in range(1, steps + 1):
        a, b, c, d = net.layers
        middle = np.tanh(inputs @ a + b)
        error = (1 / (1 + np.exp(-np.clip(middle @ c + d, -30, 30))) - target) / len(target)
        back = np.outer(error, c) * (1 - middle ** 2)
        slopes = [inputs.T @ back + decay * a, back.sum(0), middle.T @ error + decay * c, error.sum()]
        for k, slope in enumerate(slopes):
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.999 * second[k] + 0.001 * slope ** 2
            net.layers[k] = net.layers[k] - rate * (first[k] / (1 - 0.9 ** step)) / (
                np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    if apart.any():
        logits, sign = net.logits(x[apart]), 2 * y[apart] - 1
        choices = np.geomspace(0.25, 8, 61)
        net.temperature = float(choices[np.argmin([np.logaddexp(0, -sign * logits / t).mean() for t in choices])])
    return net


def score_quality(documents: DataFrame, labels: DataFrame, train: Column, id: str = "doc_id", text: str = "text",
                  label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Probability of label 1 for every document: ``id`` and ``score``, one row for each input row.

    ``train`` is a condition on ``id``: only labels of such documents are used, and of those at most
    ``sample_rows``, taken by a hash of the id.  Word vectors come from all texts.  Null and empty texts have a zero
    vector and a score too.  Null labels aren't used.
    """
    rows = staged(document_vectors(documents.select(F.col(id), F.col(text).alias("text"))), "document-vectors")
    known = (labels.filter(F.col(label).isNotNull()).select(id, F.col(label).cast("double").alias("label"))
             .filter(train).join(rows, id).select(id, "label", "vector").orderBy(F.xxhash64(id), id, "label").limit(sample_rows).toArrow())
    vectors = known["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, DIMENSIONS)
    network = fit_network(vectors.astype(float), known["label"].to_numpy())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, DIMENSIONS)
            yield pa.RecordBatch.from_arrays([batch.column(id), pa.array(network.probability(x.astype(float)))], [id, "score"])

    return rows.select(id, "vector").mapInArrow(score, rows.select(id).withColumn("score", F.lit(0.0)).schema)
