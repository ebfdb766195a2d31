"""Whitening of embeddings: their leading principal components, scaled to unit variance.

The components are found by the Jacobi-Davidson method.  The covariance is
never formed: it is only multiplied with a few vectors at a time, and each
such product is one pass over the vectors on the cluster.  The driver holds
nothing but vectors of the embeddings' length.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.llm.storage import stored

STEPS = 3              # MINRES steps for each correction
GUARD = 8              # further components sought along, as close variances else slow the search down
LARGEST_BASIS = 60     # search directions kept before the search restarts from the best half
BLOCK_BYTES = 4 << 20  # vectors stored side by side, as one matrix
PRECISION = 2.0 ** -48  # of a residual, relative to the total variance


def whole_number_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, x) for each usable row, every entry c of x being floor(256 * c).

    Vectors that are null or hold null or non-finite entries are left out,
    and so are those whose length isn't the usual one of the table.
    """
    entries = F.col(vector_col).cast("array<double>")
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))  # false for NaN, too
    rows = vectors.select(F.col(id_col).alias("id"), entries.alias("v")).where(usable & (F.size("v") > 0))
    usual = rows.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("v") == (usual["length"] if usual else 0)).select(
        "id", F.transform("v", lambda c: F.floor(c * 256).cast("long")).alias("x"))


def matrix_of(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass
class Covariance:
    """The covariance of vectors stored as matrices, as an operator; ``sums`` are those of each dimension."""

    blocks: DataFrame
    n: int
    sums: list[int]
    trace: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def times(self, vectors: np.ndarray) -> np.ndarray:
        """The covariance times each column of ``vectors``, in one pass over the blocks."""
        mean, (d, k) = self.mean, vectors.shape
        names = [f"c{i}" for i in range(k)]

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((d, k))
            for batch in batches:
                for block in batch.column(0):
                    centred = np.frombuffer(block.as_buffer(), np.int64).reshape(-1, d) - mean
                    total += centred.T @ (centred @ vectors)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(d)), *map(pa.array, total.T)], ["dimension", *names])

        sums = (self.blocks.mapInArrow(partial, "dimension long, " + ", ".join(f"{c} double" for c in names))
                .groupBy("dimension").agg(*[F.sum(c).alias(c) for c in names]).collect())  # one row a dimension
        product = np.empty((d, k))
        for row in sums:
            product[row["dimension"]] = [row[c] for c in names]
        return product / self.n


def covariance(distinct: DataFrame) -> Covariance | None:
    """The covariance of the vectors ``x``, each counted once; None without any."""
    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix_of(batch.column(0))
                step = max(1, BLOCK_BYTES // (8 * x.shape[1]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[i:i + step].tobytes() for i in range(0, len(x), step)])], ["block"])

    # Sums of squares and sums are exact whole numbers, so the total variance doesn't suffer from cancellation.
    blocks = stored(distinct.select("x").mapInArrow(to_blocks, "block binary"), "vector-blocks")
    length = distinct.select(F.size("x")).first()
    if length is None:
        return None
    d = length[0]

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column(0):
                x = np.frombuffer(block.as_buffer(), np.int64).reshape(-1, d)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(d)), pa.array(np.full(d, len(x))), pa.array(x.sum(axis=0)),
                     pa.array((x * x).sum(axis=0))], ["dimension", "n", "s", "q"])

    exact = blocks.mapInArrow(totals, "dimension long, n long, s long, q long").groupBy("dimension").agg(
        F.sum("n").alias("n"), *[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("s", "q")]).orderBy("dimension")
    rows = exact.collect()  # one row a dimension
    n, sums = rows[0]["n"], [int(r["s"]) for r in rows]
    return Covariance(blocks, n, sums, sum(n * int(r["q"]) - s * s for r, s in zip(rows, sums)) / (n * n))


def minres(rhs: np.ndarray, operator: Callable[[np.ndarray, np.ndarray], np.ndarray],
           steps: int) -> Generator[np.ndarray, np.ndarray, np.ndarray]:
    """Solve a symmetric system in a few steps; yields each vector to multiply and is sent the product.

    ``operator(v, product)`` turns the covariance times v into the system's matrix times v.
    """
    x, w, w_before, v_before = (np.zeros_like(rhs) for _ in range(4))
    beta = eta = np.linalg.norm(rhs)
    v, cos, cos_before, sin, sin_before = rhs / beta, 1.0, 1.0, 0.0, 0.0
    for _ in range(steps):
        image = operator(v, (yield v))
        alpha = v @ image
        image = image - alpha * v - beta * v_before
        beta_next = np.linalg.norm(image)
        delta = cos * alpha - cos_before * sin * beta
        length = np.hypot(delta, beta_next)
        if length == 0:
            break
        w, w_before = (v - sin_before * beta * w_before - (sin * alpha + cos_before * cos * beta) * w) / length, w
        cos_before, cos, sin_before, sin = cos, delta / length, sin, beta_next / length
        x, eta = x + cos * eta * w, -sin * eta
        if beta_next <= 1e-14 * abs(alpha):
            break
        v_before, v, beta = v, image / beta_next, beta_next
    return x


def solved_together(systems: list[Generator], times: Callable[[np.ndarray], np.ndarray]) -> list[np.ndarray]:
    """Run several solvers step by step, so that one pass multiplies the vectors of all of them."""
    solutions: list = [None] * len(systems)
    asked = {i: next(s) for i, s in enumerate(systems)}
    while asked:
        products = times(np.column_stack(list(asked.values())))
        asked_next = {}
        for column, i in enumerate(asked):
            try:
                asked_next[i] = systems[i].send(products[:, column])
            except StopIteration as end:
                solutions[i] = end.value
        asked = asked_next
    return solutions


def orthonormal_to(basis: np.ndarray, vectors: list[np.ndarray]) -> np.ndarray:
    """Orthonormal directions that ``vectors`` add to ``basis``; vectors that add none are left out."""
    found = basis
    for v in vectors:
        v = v / (np.linalg.norm(v) or 1.0)
        for _ in range(3):  # repeated, as one projection leaves rounding errors behind
            v = v - found @ (found.T @ v)
            norm = np.linalg.norm(v)
            if norm < 1e-10:
                break
            v = v / norm
        else:
            found = np.column_stack([found, v])
    return found[:, basis.shape[1]:]


def leading_components(times: Callable[[np.ndarray], np.ndarray], d: int, count: int,
                       tolerance: float) -> np.ndarray:
    """Unit eigenvectors (columns) of the ``count`` largest eigenvalues of a symmetric d x d operator.

    The best vectors of the search space (Rayleigh-Ritz) are improved by
    solving their correction equations, projected away from what is known.
    A vector whose residual is within ``tolerance`` is locked: later ones
    are sought orthogonal to it.
    """
    random = np.random.default_rng(11)
    locked = np.empty((d, 0))
    basis = orthonormal_to(locked, list(random.standard_normal((min(count + GUARD, d), d))))
    images = times(basis)
    while True:
        inner = basis.T @ images
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        basis, images, values = basis @ turn[:, ::-1], images @ turn[:, ::-1], values[::-1]
        residuals = images - basis * values
        residuals -= locked @ (locked.T @ residuals)
        known = locked.shape[1]
        complete = known + basis.shape[1] == d  # the search space is the whole space
        open_pairs = np.flatnonzero(np.linalg.norm(residuals, axis=0) > (np.inf if complete else tolerance))
        done = min(open_pairs[0] if len(open_pairs) else len(values), count - known)
        locked = np.column_stack([locked, basis[:, :done]])
        basis, images, values, residuals = (a[..., done:] for a in (basis, images, values, residuals))
        missing = count - locked.shape[1]
        if not missing:
            return locked
        systems = []
        for i in range(min(missing + GUARD, len(values))):
            if np.linalg.norm(residuals[:, i]) > tolerance:
                known_here = np.column_stack([locked, basis[:, i]])

                def operator(v, product, known=known_here, value=values[i]):
                    image = product - value * v
                    return image - known @ (known.T @ image)

                systems.append(minres(-operator(residuals[:, i] * 0, residuals[:, i]), operator, STEPS))
        corrections = solved_together(systems, times)
        if basis.shape[1] > LARGEST_BASIS:
            keep = max(LARGEST_BASIS // 2, missing + GUARD)
            basis, images = basis[:, :keep], images[:, :keep]
        everything = np.column_stack([locked, basis])
        new = orthonormal_to(everything, corrections)
        if not new.shape[1]:  # nothing left to correct in these directions: look elsewhere
            new = orthonormal_to(everything, [random.standard_normal(d)])
        basis, images = np.column_stack([basis, new]), np.column_stack([images, times(new)])


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", count: int = 4) -> DataFrame:
    """One row for each usable vector and leading component: its whitened coordinate.

    Each entry c counts as x = floor(256 * c).  Mean and covariance are those
    of the distinct vectors, so copies weigh nothing.  Returns id_col,
    component (from 1, by falling variance), n (distinct vectors), deviation
    (the squared distance from the mean times n squared, exact; null where it
    exceeds a long), whitened (coordinate over standard deviation), explained
    (the component's share of the variance) and identity_error (how far the
    whitened covariance is from the identity at most).

    Vectors that are null, empty, of unusual length or hold null or
    non-finite entries give no rows, and neither do components without
    variance, so equal vectors alone or an empty table give none at all.
    Repeated ids give their rows each.
    """
    rows = whole_number_vectors(vectors, id_col, vector_col)
    fit = covariance(rows.select("x").distinct())
    schema = (f"{id_col} long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if fit is None or fit.trace == 0:
        return vectors.sparkSession.createDataFrame([], schema)
    d, n, trace, mean, sums = len(fit.sums), fit.n, fit.trace, fit.mean, fit.sums
    axes = leading_components(fit.times, d, min(count, d), PRECISION * trace)
    inner = axes.T @ fit.times(axes)
    variances = np.diag(inner)
    real = variances > d * np.finfo(float).eps * trace
    axes, inner, variances = axes[:, real], inner[np.ix_(real, real)], variances[real]
    scale = np.sqrt(variances)
    error = float(np.abs(inner / np.outer(scale, scale) - np.eye(len(scale))).max())
    k, most = len(scale), np.iinfo(np.int64).max
    fields = ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"]

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix_of(batch.column(1))
            if d * (n * (float(np.abs(x).max()) + np.abs(mean).max())) ** 2 < most / 2:
                deviation = ((n * x - np.array(sums)) ** 2).sum(axis=1).tolist()
            else:  # whole numbers beyond 64 bits
                exact = [sum((n * e - s) ** 2 for e, s in zip(row, sums)) for row in x.tolist()]
                deviation = [e if e <= most else None for e in exact]
            whitened = ((x - mean) @ axes) / scale
            each = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), n)), pa.array(deviation, pa.int64()).take(pa.array(each)),
                pa.array(whitened.ravel()), pa.array(np.tile(variances / trace, len(x))),
                pa.array(np.full(len(each), error))], fields)

    return rows.select(F.col("id").cast("long"), "x").mapInArrow(
        coordinates, schema.replace(f"{id_col} ", "id ", 1)).withColumnRenamed("id", id_col)
