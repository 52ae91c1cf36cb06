"""Whitening of embeddings along their main components, found without ever building the covariance matrix.

Jacobi-Davidson: a small subspace holds the best vectors so far.  For each wanted component that
is not exact yet, a correction is sought by MINRES in the space across from all found ones, and
joins the subspace.  All that touches the data is the product of the centred covariance with a few vectors,
which is one distributed pass; the driver holds a few vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import staged

#: Largest residual of a component, as a share of the largest eigenvalue: what sums in double precision can reach.
PRECISION = 1e-14
#: MINRES steps for one correction; each is a pass over the data.
INNER_STEPS = 4
#: The subspace starts again from its best vectors when it has this many for each component.
SUBSPACE = 10
#: Entries are rounded down to whole numbers of this part of 1.
GRID = 256


def minres(apply: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions x of ``apply(x) = right``, for symmetric systems side by side, one in each column."""

    def over(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros(np.broadcast(a, b).shape), where=b > 0)

    norm = np.linalg.norm(right, axis=0)
    before, v, x = np.zeros_like(right), over(right, norm), np.zeros_like(right)
    older, old = np.zeros_like(right), np.zeros_like(right)
    beta, rest = np.zeros(len(norm)), norm
    cos0 = cos1 = np.ones(len(norm))
    sin0 = sin1 = np.zeros(len(norm))
    for _ in range(steps):
        product = apply(v)
        alpha = (v * product).sum(0)
        after = product - alpha * v - beta * before
        next_beta = np.linalg.norm(after, axis=0)
        delta = cos1 * alpha - cos0 * sin1 * beta
        length = np.hypot(delta, next_beta)
        new = over(v - sin0 * beta * older - (sin1 * alpha + cos0 * cos1 * beta) * old, length)
        cos0, cos1, sin0, sin1 = cos1, over(delta, length), sin1, over(next_beta, length)
        x = x + cos1 * rest * new
        rest = -sin1 * rest
        older, old, before, v, beta = old, new, v, over(after, next_beta), next_beta
    return x


def largest_components(product: Callable[[np.ndarray], np.ndarray], size: int, count: int,
                       precision: float = PRECISION) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric positive matrix, falling, and their unit vectors (in columns).

    ``product`` multiplies the matrix with the columns of an array.  Vectors whose residual is small
    enough are locked: they leave the search, and all later ones stay at right angles to them.
    """
    count = min(count, size)

    def across(vectors: np.ndarray, *others: np.ndarray) -> np.ndarray:
        for _ in range(2):
            for other in others:
                vectors = vectors - other @ (other.T @ vectors)
        return vectors

    found, values = np.zeros((size, 0)), np.zeros(0)
    space = np.linalg.qr(np.random.default_rng(0).standard_normal((size, min(size, 2 * count))))[0]
    image = product(space)
    while True:
        inner = space.T @ image
        theta, turn = np.linalg.eigh((inner + inner.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        scale = max(theta[0], values.max(initial=0))
        residual = across(image - space * theta, found)
        exact = np.linalg.norm(residual, axis=0) <= precision * scale
        # A subspace that fills the whole space holds the exact vectors.
        exact |= space.shape[1] + found.shape[1] >= size
        lock = int(np.argmin(np.append(exact[:count - len(values)], False)))
        found, values = np.hstack([found, space[:, :lock]]), np.append(values, theta[:lock])
        space, image, residual, theta = space[:, lock:], image[:, lock:], residual[:, lock:], theta[lock:]
        wanted = count - len(values)
        if not wanted:
            order = np.argsort(-values)
            return values[order], found[:, order]
        if space.shape[1] > SUBSPACE * count:
            space, image = space[:, :2 * count], image[:, :2 * count]
        targets, shift = space[:, :wanted], theta[:wanted]

        def projected(vectors: np.ndarray) -> np.ndarray:
            vectors = across(vectors, found)
            return vectors - targets * (targets * vectors).sum(0)

        # Directions that are exact already need no correction.
        open_ = np.linalg.norm(residual[:, :wanted], axis=0) > precision * scale
        step = minres(lambda v: projected(product(projected(v)) - shift * projected(v)), -projected(residual[:, :wanted]), INNER_STEPS)
        step = across(step[:, open_] if open_.any() else step, found, space)
        new, strength, _ = np.linalg.svd(step, full_matrices=False)
        new = across(new[:, strength > 1e-12 * max(strength[0], 1e-300)], found, space)
        new = np.linalg.qr(new)[0]
        space, image = np.hstack([space, new]), np.hstack([image, product(new)])


def matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def totals(vectors: DataFrame, size: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``measure`` (an array of fixed shape) over blocks of the vectors in column ``x``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(matrix(batch.column("x"), size)) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            value = pa.array(total.reshape(-1).astype(float))
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(value)], pa.int32()), value)], ["value"])

    # Tasks send one row each to one sum, which holds one row at a time.
    return vectors.select("x").mapInArrow(add, "value array<double>").select(
        Summarizer.sum(array_to_vector("value"))).first()[0].toArray()


def whiten(embeddings: DataFrame, id: str = "vec_id", vector: str = "embedding", components: int = 4) -> DataFrame:
    """Project embeddings on their main components, each scaled to variance 1.

    Entries are put on a grid of 1/256.  The components are those of the covariance over distinct vectors.
    Returns for each row and component: ``id``, ``component`` (from 1, by falling variance), ``n`` (distinct vectors),
    ``deviation`` (squared distance from the mean on the grid, times n squared; null beyond 64 bits),
    ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error`` (how far the
    covariance of all whitened values is from the identity at most).

    Rows whose vector is null or holds a null, infinite or undefined entry are left out; missing last entries of
    shorter vectors count as 0.  Directions without variance are no components, so equal vectors give no rows.
    """
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = embeddings.filter(F.col(vector).isNotNull() & usable).select(
        F.col(id).alias("id"), F.transform(vector, lambda c: F.floor(c.cast("double") * GRID)).alias("x"))
    size = rows.agg(F.max(F.size("x"))).first()[0] or 0
    key = rows.schema["id"].dataType.simpleString()
    schema = (f"id {key}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    nothing = embeddings.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id)
    if not size:
        return nothing
    rows = staged(rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("bigint"), F.lit(size) - F.size("x")))), "vectors")
    fit = staged(rows.select("x").distinct(), "distinct-vectors")
    # In two parts, which stay exact as floating-point numbers.
    high, low, ones = totals(fit, size, lambda x: np.stack([(x >> 20).sum(0), (x & 0xFFFFF).sum(0), np.full(size, len(x))])
                             ).astype(np.int64).reshape(3, size)
    n, sums = int(ones[0]), (high << 20) + low
    mean = sums / n

    def covariance(vectors: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ vectors)

        return totals(fit, size, part).reshape(vectors.shape) / n

    trace = totals(fit, size, lambda x: ((x - mean) ** 2).sum(0)).sum() / n
    values, vectors = largest_components(covariance, size, components)
    real = values > 1e-12 * trace
    if not real.any():
        return nothing
    values, vectors = values[real], vectors[:, real]
    scaled, count = vectors / np.sqrt(values), len(values)

    def moments(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ scaled
        return np.vstack([white.T @ white, white.sum(0)])

    moment = totals(fit, size, moments).reshape(count + 1, count) / n
    error = float(np.abs(moment[:-1] - np.outer(moment[-1], moment[-1]) - np.eye(count)).max())
    names = [part.split()[0] for part in schema.split(", ")]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), size)
            from_mean = n * x - sums
            # Whole numbers wrap around at 64 bits, which leaves results that fit exact.
            deviation = (from_mean * from_mean).sum(1)
            beyond = (np.square(n * x.astype(float) - sums)).sum(1) >= 2.0 ** 63
            row = np.repeat(np.arange(len(x)), count)
            constant = [pa.array(np.tile(v, len(x))) for v in (np.arange(1, count + 1, dtype=np.int32), values / trace)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), constant[0], pa.array(np.full(len(row), n)),
                 pa.array(deviation[row], mask=beyond[row]), pa.array(((x - mean) @ scaled).reshape(-1)), constant[1],
                 pa.array(np.full(len(row), error))], names)

    return rows.mapInArrow(project, schema).withColumnRenamed("id", id)
