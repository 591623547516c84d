"""Whitening of embeddings by Chebyshev-filtered subspace iteration.

The covariance matrix is never built. Every pass over the vectors multiplies it with a thin block:
each task adds up Xc'(Xc Q) over its centred rows. A Chebyshev polynomial of the covariance, made of
such passes, damps the unwanted part of the spectrum; QR and a Rayleigh-Ritz step then turn the block
into eigenvectors. This repeats until the residuals are at rounding level, and once more with fresh
random directions beside the found ones, which would bring up any direction missed so far.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.vectors import as_matrix, on_grid, packed, summed

#: Multiplications with the covariance in one filter.
DEGREE = 12
#: Residual of an eigenvector, as a part of the largest eigenvalue, from which on it counts as found.
TOLERANCE = 1e-13
#: Eigenvalues below this part of the largest are rounding errors of zero.
ZERO = 1e-12
MOST_CYCLES = 60


@dataclass(frozen=True)
class Centre:
    """The exact mean of n whole-number vectors: ``whole`` + ``rest`` / ``n``."""

    n: int
    whole: np.ndarray
    rest: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.rest / self.n

    def deviation(self, x: np.ndarray) -> pa.Array:
        """Sum over the dimensions of (n * x - S)**2, S being the vectors' sum; null beyond 64 bits."""
        far = self.n * (x - self.whole) - self.rest
        fits = (far.astype(np.float64) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
        return pa.array((far**2).sum(axis=1), pa.int64(), mask=~fits)


@dataclass(frozen=True)
class Whitening:
    """Principal components of the distinct vectors, numbered by falling variance."""

    centre: Centre
    components: np.ndarray  # one unit eigenvector per column
    variances: np.ndarray
    total_variance: float
    identity_error: float  # largest entry of the whitened vectors' covariance minus the identity

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centre.centred(x) @ self.components / np.sqrt(self.variances)


def _centre(blocks: DataFrame) -> Centre | None:
    """Centre of all packed vectors; None without any."""
    sums = summed(blocks, lambda x: np.column_stack([x.sum(axis=0), np.full(x.shape[1], len(x))]), 2, "long")
    if not len(sums):
        return None
    total, n = sums[:, 0], int(sums[0, 1])
    whole = np.rint(total / n).astype(np.int64)
    return Centre(n, whole, total - n * whole)


def _spectrum_bounds(multiply: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int) -> tuple[float, float]:
    """Bounds around all eigenvalues from a few Lanczos steps, widened by the last step's residual."""
    basis, diagonal, beside = [start / np.linalg.norm(start)], [], []
    for _ in range(steps):
        w = multiply(basis[-1][:, None])[:, 0]
        diagonal.append(float(w @ basis[-1]))
        held = np.column_stack(basis)
        w -= held @ (held.T @ w)
        w -= held @ (held.T @ w)
        beside.append(float(np.linalg.norm(w)))
        if beside[-1] <= ZERO * abs(diagonal[0]):
            break
        basis.append(w / beside[-1])
    found = np.linalg.eigvalsh(np.diag(diagonal) + np.diag(beside[: len(diagonal) - 1], 1) + np.diag(beside[: len(diagonal) - 1], -1))
    return max(0.0, found[0] - beside[-1]), found[-1] + beside[-1]


def _filtered(multiply: Callable[[np.ndarray], np.ndarray], block: np.ndarray, low: float, cut: float, high: float) -> np.ndarray:
    """The scaled Chebyshev polynomial that is small on [low, cut] and grows towards ``high``, applied to ``block``."""
    half, middle = (cut - low) / 2, (cut + low) / 2
    scale = half / (high - middle)
    last, now, step = block, (multiply(block) - middle * block) * (scale / half), scale
    for _ in range(DEGREE - 1):
        following = 1 / (2 / scale - step)
        last, now = now, (multiply(now) - middle * now) * (2 * following / half) - step * following * last
        step = following
    return now


def leading_eigenvectors(multiply: Callable[[np.ndarray], np.ndarray], length: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors (columns) of a symmetric
    positive matrix of ``length`` rows that is known only by ``multiply``."""
    rng = np.random.default_rng(0)
    wanted, width = min(wanted, length), min(length, 2 * wanted)

    def rotated(block: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        basis, _ = np.linalg.qr(block)
        image = multiply(basis)
        inner = basis.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        vectors = basis @ turn
        off = np.linalg.norm(image @ turn - vectors * values, axis=0)[:wanted].max()
        return values, vectors, off / max(values[0], np.finfo(float).tiny)

    if width == length:  # the block holds every direction: nothing to filter
        values, vectors, _ = rotated(np.eye(length))
        return values[:wanted], vectors[:, :wanted]
    low, high = _spectrum_bounds(multiply, rng.standard_normal(length), min(length, DEGREE))
    if high <= 0:
        return np.zeros(0), np.zeros((length, 0))
    values, vectors, off = rotated(rng.standard_normal((length, width)))
    certified = False
    for _ in range(MOST_CYCLES):
        found = off <= TOLERANCE
        if found and certified:
            return values[:wanted], vectors[:, :wanted]
        if found:
            vectors = np.column_stack([vectors[:, :wanted], rng.standard_normal((length, width - wanted))])
        certified, before = found, values[:wanted]
        cut = min(max(values[-1], low + 1e-3 * (high - low)), 0.999 * high)
        values, vectors, off = rotated(_filtered(multiply, vectors, low, cut, high))
        certified = certified and bool(np.allclose(values[:wanted], before, rtol=0, atol=1e-10 * values[0]))
    raise ArithmeticError(f"no {wanted} eigenvectors after {MOST_CYCLES} cycles; residual {off:.1e}")


def fit(grid: DataFrame, components: int = 16) -> Whitening | None:
    """Whitening of the distinct vectors ``x`` (whole numbers) of ``grid``; None for an empty table.

    Directions without variance are no components, so there may be fewer than ``components``.
    """
    blocks = packed(grid.select("x").distinct(), "distinct-vectors")
    centre = _centre(blocks)
    if centre is None:
        return None
    length = len(centre.whole)

    def multiply(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            rows = centre.centred(x)
            return rows.T @ (rows @ block)

        return summed(blocks, part, block.shape[1]) / centre.n

    variances, vectors = leading_eigenvectors(multiply, length, components)
    total = float(summed(blocks, lambda x: (centre.centred(x) ** 2).sum(axis=0)[:, None], 1).sum()) / centre.n
    real = variances > ZERO * total
    model = Whitening(centre, vectors[:, real], variances[real], total, 0.0)
    if not real.any():
        return model

    def spread(x: np.ndarray) -> np.ndarray:
        rows = model.whitened(x)
        return rows.T @ rows

    off = summed(blocks, spread, int(real.sum())) / centre.n - np.eye(int(real.sum()))
    return Whitening(centre, model.components, model.variances, total, float(np.abs(off).max()))


def whiten(grid: DataFrame, model: Whitening | None) -> DataFrame:
    """One row per row of ``grid`` (``vec_id``, ``x``) and component; columns as in ``embedding_components``.

    Repeated rows stay repeated. An empty table, or one whose vectors are all equal, gives no rows.
    """
    names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    fields = f"vec_id {grid.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = 0 if model is None else len(model.variances)
            if not count or not len(batch):
                continue
            x = as_matrix(batch["x"])
            each = pa.array(np.repeat(np.arange(len(x)), count))
            held = [
                batch["vec_id"].take(each),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), model.centre.n)),
                model.centre.deviation(x).take(each),
                pa.array(model.whitened(x).ravel()),
                pa.array(np.tile(model.variances / model.total_variance, len(x))),
                pa.array(np.full(len(each), model.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(held, names)

    return grid.mapInArrow(project, fields)


def embedding_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 16 leading whitened components of every embedding.

    Entries are put on a grid of 1/64. Beside each ``whitened`` value stand the number ``n`` of distinct
    vectors fitted, the vector's exact squared distance ``deviation`` from their mean (times n squared),
    the part of all variance that the component ``explained``, and the fit's ``identity_error``.
    """
    grid = on_grid(spark.read.parquet(f"{base_dir}/embeddings.parquet"), "embedding", 64, 1_000_000)
    return whiten(grid, fit(grid))
