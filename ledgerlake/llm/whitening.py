"""Whitening of embeddings: independent components of unit variance, strongest first."""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlake.llm.storage import stored_table

#: Residuals of this size, against the largest variance, are rounding errors.
ROUNDING = 256 * np.finfo(float).eps
INNER_STEPS = 4
ROUNDS = 200
#: A pass over the rows costs much the same for one vector as for many, so blocks are wide:
#: vectors to start with and to keep, for each component wanted.
START, KEPT = 4, 6


class Whitening(NamedTuple):
    """What ``whiten`` needs: one row of ``components`` and one of ``variances`` for each component."""
    n: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def usable_vectors(rows: DataFrame, vec_col: str = "embedding") -> DataFrame:
    """Rows whose vector is neither null nor empty and holds neither null nor non-finite entries."""
    odd = F.exists(vec_col, lambda entry: entry.isNull() | F.isnan(entry) | (F.abs(entry) == float("inf")))
    return rows.where(F.col(vec_col).isNotNull() & (F.size(vec_col) > 0) & ~odd)


def fit_whitening(rows: DataFrame, vec_col: str = "embedding", n_components: int = 8, seed: int = 0) -> Whitening | None:
    """The ``n_components`` directions along which the vectors vary most, to double precision.

    Null vectors and those with null or non-finite entries are left out, and so are
    vectors of another length than most.  Directions without variance are not returned, so there may be fewer
    components.  Without any vector the result is None.  Repeated rows count as often as they occur.

    Eigenvectors of the covariance are found by the Jacobi-Davidson method without ever building that
    matrix.  Each step multiplies it by a few vectors at once in one pass over the rows, which
    are centred first.  Only such vectors and their products reach the driver.
    """
    usable = usable_vectors(rows, vec_col).select(F.col(vec_col).cast("array<double>").alias("v"))
    lengths = usable.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).head(1)
    if not lengths:
        return None
    size, n = lengths[0]
    vectors = stored_table(usable.where(F.size("v") == size), "whitening")
    mean = _summed(vectors, lambda batch: batch.sum(axis=0), size) / n
    total = _summed(vectors, lambda batch: np.array([np.square(batch - mean).sum()]), 1)[0] / n

    def product(block: np.ndarray) -> np.ndarray:
        def part(batch: np.ndarray) -> np.ndarray:
            centred = batch - mean
            return (centred.T @ (centred @ block)).ravel()
        return _summed(vectors, part, block.size).reshape(block.shape) / n

    variances, components = leading_eigenpairs(product, size, min(n_components, size), seed)
    varied = variances > size * ROUNDING * max(variances[0], np.finfo(float).tiny)
    return Whitening(n, mean, components[varied], variances[varied], float(total))


def whiten(rows: DataFrame, model: Whitening, vec_col: str = "embedding", out_col: str = "whitened") -> DataFrame:
    """``rows`` with each vector's centred projections on the components, divided by their deviation.

    Vectors that ``fit_whitening`` leaves out get null.
    """
    scaled = model.components.T / np.sqrt(model.variances)
    mean = model.mean

    @F.pandas_udf("array<double>")
    def projected(vectors: pd.Series) -> pd.Series:
        fits = [v is not None and len(v) == len(mean) and bool(np.isfinite(np.asarray(v, float)).all()) for v in vectors]
        chosen = [v for v, fit in zip(vectors, fits) if fit]
        white = iter((np.array(chosen, float).reshape(-1, len(mean)) - mean) @ scaled)
        return pd.Series([next(white) if fit else None for fit in fits], dtype=object)

    return rows.withColumn(out_col, projected(F.col(vec_col).cast("array<double>")))


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """``part`` of all rows, summed up over batches, tasks and then in Spark."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += part(batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1))
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(total)], ["i", "x"])

    sums = vectors.mapInArrow(partial, "i int, x double").groupBy("i").agg(F.sum("x").alias("x")).toPandas()
    return sums.sort_values("i")["x"].to_numpy()


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int,
                       seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and unit eigenvectors (as rows) of a symmetric matrix.

    ``product`` multiplies the matrix, which has no negative eigenvalues, by a block of columns.

    Each round takes the best vectors of the subspace searched so far (Rayleigh-Ritz).
    Those whose residuals are mere rounding errors are locked.  For each of the others, MINRES solves a correction equation on
    what is orthogonal to it and to the locked ones, roughly, and the corrections widen the subspace.
    """
    locked, values = np.zeros((size, 0)), []
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, min(size, START * wanted))))[0]
    images = product(basis)
    for _ in range(ROUNDS):
        ritz_values, turn = np.linalg.eigh((basis.T @ images + images.T @ basis) / 2)
        ritz_values, turn = ritz_values[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        residuals = images - basis * ritz_values
        largest = max([*values, ritz_values[0]])
        done = 0
        while len(values) < wanted and done < len(ritz_values) and np.linalg.norm(residuals[:, done]) <= ROUNDING * largest:
            values.append(ritz_values[done])
            done += 1
        locked = np.hstack([locked, basis[:, :done]])
        if len(values) == wanted:
            order = np.argsort(values)[::-1]
            return np.array(values)[order], locked.T[order]
        kept = slice(done, done + KEPT * wanted)
        basis, images, residuals, ritz_values = basis[:, kept], images[:, kept], residuals[:, kept], ritz_values[kept]
        open_pairs = range(min(2 * wanted - len(values), basis.shape[1]))
        corrections = _solve_together(product, [
            (np.column_stack([locked, basis[:, i]]), ritz_values[i], residuals[:, i]) for i in open_pairs])
        new = _orthonormal(corrections, np.hstack([locked, basis]))
        basis, images = np.hstack([basis, new]), np.hstack([images, product(new)])
    raise ArithmeticError(f"no convergence: residuals of {np.linalg.norm(residuals, axis=0)}")


def _solve_together(product: Callable, equations: list[tuple[np.ndarray, float, np.ndarray]]) -> list[np.ndarray]:
    """Solve (A - value) x = -residual, each orthogonal to its own columns; they share each pass over the rows."""
    solvers = [_minres(-(residual - fixed @ (fixed.T @ residual))) for fixed, _, residual in equations]
    asked = {i: next(solver) for i, solver in enumerate(solvers)}
    found: dict[int, np.ndarray] = {}
    while asked:
        images = product(np.column_stack(list(asked.values())))
        for (i, vector), image in zip(list(asked.items()), images.T):
            fixed, value, _ = equations[i]
            image = image - value * vector
            try:
                asked[i] = solvers[i].send(image - fixed @ (fixed.T @ image))
            except StopIteration as end:
                found[i] = end.value
                del asked[i]
    return [found[i] for i in sorted(found)]


def _minres(target: np.ndarray) -> Generator[np.ndarray, np.ndarray, np.ndarray]:
    """Minimal residual iteration for a symmetric system; yields vectors to multiply and returns the solution."""
    x = np.zeros_like(target)
    left = size = np.linalg.norm(target)
    before, vector = np.zeros_like(target), target / max(size, np.finfo(float).tiny)
    older = old = np.zeros_like(target)
    beta, cosines, sines = 0.0, (1.0, 1.0), (0.0, 0.0)
    for _ in range(INNER_STEPS):
        image = yield vector
        alpha = vector @ image
        image = image - alpha * vector - beta * before
        beta_next = np.linalg.norm(image)
        delta = cosines[1] * alpha - cosines[0] * sines[1] * beta
        rho = np.hypot(delta, beta_next)
        if rho == 0:
            break
        direction = (vector - sines[0] * beta * older - (sines[1] * alpha + cosines[0] * cosines[1] * beta) * old) / rho
        cosines, sines = (cosines[1], delta / rho), (sines[1], beta_next / rho)
        x = x + cosines[1] * left * direction
        left = -sines[1] * left
        if abs(left) <= 0.01 * size or beta_next == 0:
            break
        before, vector, beta, older, old = vector, image / beta_next, beta_next, old, direction
    return x


def _orthonormal(vectors: list[np.ndarray], fixed: np.ndarray) -> np.ndarray:
    """What ``vectors`` add to the columns of ``fixed``, as unit columns; those that add nothing are left out."""
    found = fixed
    for vector in vectors:
        size = np.linalg.norm(vector)
        for _ in range(3):
            vector = vector / max(np.linalg.norm(vector), np.finfo(float).tiny)
            vector = vector - found @ (found.T @ vector)
        if size > 0 and np.linalg.norm(vector) > 0.5:
            found = np.column_stack([found, vector / np.linalg.norm(vector)])
    return found[:, fixed.shape[1]:]
