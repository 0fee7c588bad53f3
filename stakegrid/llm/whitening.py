"""Whitening of embeddings along their strongest directions, found by contour integration.

Vectors are put on a grid of whole numbers.  The covariance of the distinct ones is summed on the
executors; it is as large as the square of the dimensions, whatever the number of rows.  Its
largest eigenvalues lie in an interval.  A contour integral around the interval, by quadrature
over a few complex shifts, is a projector onto their eigenvectors: each shift takes one linear
solve.  Rayleigh-Ritz steps in the projected space extract the components.  The signs of the
pivots of a shifted factorisation count the eigenvalues above any point, which sets the
interval and shows that none was missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakegrid.llm.text import map_batches
from stakegrid.llm.vectors import finite_vectors, matrix
from stakegrid.session import materialize

GRID = 64
ORIGIN = 1_000_000
COMPONENTS = 16
CONTOUR_POINTS = 8
PROJECTIONS = 40
# Grid points beyond this could not be summed exactly.
LARGEST = float(1 << 30)


def eigenvalues_above(symmetric: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of the shifted matrix (Sylvester's law)."""
    rest, above = symmetric - shift * np.eye(len(symmetric)), 0
    while rest.any():
        sizes = np.abs(rest)
        strongest = int(np.argmax(np.diag(sizes)))
        row, column = np.unravel_index(int(np.argmax(sizes)), sizes.shape)
        # A small diagonal would blow up the rest, so two rows then go together; they have one sign each.
        pivot = [strongest] if sizes[strongest, strongest] >= 0.64 * sizes[row, column] else [row, column]
        block = rest[np.ix_(pivot, pivot)]
        above += len(pivot) == 2 or block[0, 0] > 0
        left = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(left, pivot)]
        rest = rest[np.ix_(left, left)] - side @ np.linalg.solve(block, side.T)
    return int(above)


def lower_end(symmetric: np.ndarray, count: int) -> float:
    """A point below which all but the ``count`` largest eigenvalues lie, or all that are not positive.

    Where equal eigenvalues make that impossible, a few more lie above it.
    """
    low, high = 1e-12 * np.trace(symmetric), 1.01 * np.trace(symmetric)
    if eigenvalues_above(symmetric, low) <= count:
        return low
    while high - low > 1e-13 * high:
        middle = (low + high) / 2
        above = eigenvalues_above(symmetric, middle)
        if above == count:
            return middle
        low, high = (middle, high) if above > count else (low, middle)
    return low


def eigenpairs_between(symmetric: np.ndarray, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
    """All eigenvalues between two points, falling, and their unit eigenvectors as columns."""
    size = len(symmetric)
    wanted = eigenvalues_above(symmetric, low) - eigenvalues_above(symmetric, high)
    centre, radius = (low + high) / 2, (high - low) / 2
    points, weights = np.polynomial.legendre.leggauss(CONTOUR_POINTS)
    turns = radius * np.exp(0.5j * np.pi * (1 - points))
    shifted = [np.linalg.inv((centre + turn) * np.eye(size) - symmetric) for turn in turns]
    columns = 2 * wanted + 8
    while True:
        columns = min(columns, size)
        basis, last = np.random.default_rng(0).standard_normal((size, columns)), np.inf
        for _ in range(PROJECTIONS):
            projected = sum(weight / 2 * (turn * (solve @ basis)).real for turn, weight, solve in zip(turns, weights, shifted))
            orthogonal = np.linalg.qr(projected)[0]
            values, mix = np.linalg.eigh(orthogonal.T @ symmetric @ orthogonal)
            basis = orthogonal @ mix
            inside = np.flatnonzero((values > low) & (values <= high))[::-1]
            error = np.abs(symmetric @ basis[:, inside] - basis[:, inside] * values[inside]).max(initial=0)
            # Each projection shrinks the error until only rounding is left.
            if len(inside) == wanted and error <= 1e-12 * high and error >= last / 2:
                return values[inside], basis[:, inside]
            last = error
        if columns == size:
            # The whole space was searched, so only rounding is left.
            return values[inside], basis[:, inside]
        columns *= 2


class Whitening(NamedTuple):
    """A fitted transformation; ``components`` has a row for each direction, the strongest first."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float


def _summed(points: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``measure`` over blocks of all rows.  Spark adds the tasks' results, number by number."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [measure(matrix(batch["point"])).ravel() for batch in batches if len(batch)]
        if parts:
            yield pa.RecordBatch.from_pydict({"sums": pa.array([np.sum(parts, axis=0)])})

    added = points.mapInArrow(add, f"sums array<{kind}>").select(F.posexplode("sums").alias("place", "sum"))
    return added.groupBy("place").agg(F.sum("sum").alias("sum")).toArrow().sort_by("place")["sum"].to_numpy()


def _centred(points: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """``count`` times the distance from the mean, in whole numbers."""
    return points * count - sums


def grid_points(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``point``, the vector in whole steps of the grid.  Unusable vectors are left out."""
    usable = finite_vectors(vectors.select("vec_id", "embedding"), limit=LARGEST)
    return usable.select("vec_id", F.transform("embedding", lambda x: F.floor(x * GRID) + ORIGIN).alias("point"))


def fit_whitening(points: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit to each distinct ``point`` once; None where all rows are alike or there are none."""
    distinct = materialize(points.select("point").distinct(), "distinct-points")
    totals = _summed(distinct, lambda own: np.append(own.sum(axis=0), len(own)), "long")
    if not len(totals) or totals[-1] < 2:
        return None
    count, sums = int(totals[-1]), totals[:-1]

    def products(own: np.ndarray) -> np.ndarray:
        away = _centred(own, count, sums) / count
        return away.T @ away / count

    covariance = _summed(distinct, products, "double").reshape(len(sums), len(sums))
    covariance = (covariance + covariance.T) / 2
    trace = np.trace(covariance)
    values, vectors = eigenpairs_between(covariance, lower_end(covariance, components), 1.01 * trace)
    values, vectors = values[:components], vectors[:, :components]
    fitted = Whitening(count, sums, vectors.T, values, values / trace, 0.0)
    centre = _summed(distinct, lambda own: whiten(own, fitted).sum(axis=0), "double") / count

    def spread(own: np.ndarray) -> np.ndarray:
        away = whiten(own, fitted) - centre
        return away.T @ away / count

    error = np.abs(_summed(distinct, spread, "double") - np.eye(len(values)).ravel()).max()
    return fitted._replace(identity_error=float(error))


def whiten(points: np.ndarray, fitted: Whitening) -> np.ndarray:
    """Points in the fitted components, each with variance one."""
    return _centred(points, fitted.count, fitted.sums) / fitted.count @ fitted.components.T / np.sqrt(fitted.eigenvalues)


def whitened_rows(points: DataFrame, fitted: Whitening | None) -> DataFrame:
    """Per row its ``whitened`` components and ``deviation``, the squared distance from the mean times the squared
    number of distinct points.  That is exact, and null where it exceeds 64 bits.  Repeated rows all return.
    """
    def start():
        def convert(batch: pa.RecordBatch) -> dict:
            own = matrix(batch["point"])
            away = _centred(own, fitted.count, fitted.sums)
            too_large = (away.astype(float) ** 2).sum(axis=1) >= float(1 << 63)
            return {"vec_id": batch["vec_id"], "deviation": pa.array((away ** 2).sum(axis=1), mask=too_large),
                    "whitened": whiten(own, fitted).tolist()}
        return convert

    schema = "vec_id long, deviation long, whitened array<double>"
    return map_batches(points if fitted else points.where("false"), start, schema)
