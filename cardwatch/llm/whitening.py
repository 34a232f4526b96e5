"""Whitening of embeddings by the leading eigenvectors of their covariance.

The eigenvectors come from contour integration: solves with the covariance shifted by complex
numbers around an interval project onto the eigenvectors whose eigenvalues lie inside it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import written

_POINTS = 8
_PER_INTERVAL = 12
_SHIFT = 1_000_000
_LARGEST = float(1 << 40)


def whole_numbers(vectors: DataFrame, levels: int = 64) -> DataFrame:
    """(vec_id, x): each component c as floor(``levels`` * c) + 1,000,000.

    Rows whose vector is null or holds a null or non-finite component are left out, and so are
    those with a component of 2^40 or more either way, which whole numbers cannot carry. Shorter
    vectors are filled with zeros."""
    usable = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < _LARGEST) & ~F.isnan(c))
    kept = vectors.where(F.col("embedding").isNotNull() & usable)
    width = kept.agg(F.max(F.size("embedding"))).first()[0] or 0
    # Spark may work this out for rows before it drops them, so every component needs a value.
    number = lambda c: F.when(F.abs(c) < _LARGEST, F.floor(c.cast("double") * levels) + _SHIFT)
    x = F.transform("embedding", number)
    filling = F.array_repeat(F.lit(_SHIFT).cast("long"), F.lit(width) - F.size("embedding"))
    return kept.select("vec_id", F.concat(x, filling).alias("x"))


def mean_vector(vectors: DataFrame, column: str) -> tuple[int, list[int | float]]:
    """Number of rows and the sum of each component, in order."""
    n = vectors.count()
    parts = vectors.select(F.posexplode(column).alias("place", "value")).groupBy("place")
    sums = parts.agg(F.sum("value").alias("total")).orderBy("place").collect()
    return n, [r.total for r in sums]


def covariance(vectors: DataFrame, column: str, n: int, sums: list[int | float]) -> np.ndarray:
    """Covariance of the vectors with divisor ``n``, centred before multiplying.

    Each task adds up its own products. Their rows are added up in Spark, and the result has width
    squared numbers, whatever the number of vectors."""
    if not sums:
        return np.zeros((0, 0))
    width, mean = len(sums), np.array([s / n for s in sums])

    def products(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for frame in filter(len, frames):
            centred = np.stack(frame[column].to_list()) - mean
            total += centred.T @ centred
        yield pd.DataFrame({"row": np.arange(width), "products": list(total)})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": rows["row"].iloc[:1], "products": [np.sum(rows["products"].to_list(), axis=0)]})

    kind = "row int, products array<double>"
    found = vectors.select(column).mapInPandas(products, kind).groupBy("row").applyInPandas(add, kind).toPandas()
    total = np.array(found.sort_values("row")["products"].to_list()) / n
    return (total + total.T) / 2


def count_above(matrix: np.ndarray, bound: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``bound``.

    By the law of inertia they are as many as the positive pivots of elimination on the matrix less
    ``bound``. Rows and columns are swapped so that large pivots come first; where none on the
    diagonal is large enough, a pair of rows is eliminated at once and has one pivot of each sign."""
    left = matrix - bound * np.eye(len(matrix))
    positive = 0
    while len(left):
        size = np.abs(left)
        best = int(size.diagonal().argmax())
        i, j = np.unravel_index(size.argmax(), size.shape)
        if size[best, best] >= 0.64 * size[i, j]:
            block = [best]
            positive += left[best, best] > 0
        else:
            block = [i, j]
            positive += 1
        rest = np.delete(np.arange(len(left)), block)
        across = left[np.ix_(rest, block)]
        left = left[np.ix_(rest, rest)] - across @ np.linalg.solve(left[np.ix_(block, block)], across.T)
    return int(positive)


def intervals(matrix: np.ndarray, wanted: int, floor: float) -> list[tuple[float, float, int]]:
    """Intervals (low, high, eigenvalues inside) from the top down that hold the ``wanted`` largest.

    An interval is halved until it holds few eigenvalues or is as narrow as rounding allows.
    Eigenvalues below ``floor`` are left out."""
    top = float(np.abs(matrix).sum(axis=1).max(initial=0)) * 1.01
    if top <= floor:
        return []
    found, open_intervals, covered = [], [(floor, top, count_above(matrix, floor), 0)], 0
    while open_intervals and covered < wanted:
        low, high, above_low, above_high = open_intervals.pop()
        inside = above_low - above_high
        if inside == 0:
            continue
        if inside <= _PER_INTERVAL and high < 4 * low or high - low < 1e-10 * top:
            found.append((low, high, inside))
            covered += inside
            continue
        middle = np.sqrt(low * high) if high > 4 * low else (low + high) / 2
        above = count_above(matrix, middle)
        open_intervals += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, inside: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``inside`` eigenvalues between the bounds, and their unit eigenvectors as columns.

    A circle through the bounds is integrated with Gauss-Legendre points: the sum of the shifted
    solves keeps what belongs to eigenvalues inside and fades the rest. Rayleigh-Ritz on the
    filtered vectors gives the pairs, and the filter is applied again until they are exact. A
    missing pair means that the filtered vectors were too few, so there are more in the next try."""
    size, scale = len(matrix), np.abs(matrix).max()
    nodes, weights = np.polynomial.legendre.leggauss(_POINTS)
    turn = np.exp(1j * np.pi * (1 + nodes) / 2)
    centre, radius = (low + high) / 2, (high - low) / 2
    columns = inside + max(4, inside // 2)
    while True:
        columns = min(columns, size)
        vectors, settled = np.random.default_rng(0).standard_normal((size, columns)), False
        for _ in range(40):
            filtered = np.zeros((size, columns))
            for z, weight in zip(turn, weights):
                solved = np.linalg.solve((centre + radius * z) * np.eye(size) - matrix, vectors)
                filtered += weight / 2 * (radius * z * solved).real
            basis, _ = np.linalg.qr(filtered)
            values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
            vectors = basis @ inner
            error = np.linalg.norm(matrix @ vectors - vectors * values, axis=0)
            exact = error <= 1e-13 * size * scale
            chosen = exact & (values > low - 1e-12 * scale) & (values <= high + 1e-12 * scale)
            if settled and chosen.sum() == inside:
                return values[chosen], vectors[:, chosen]
            settled = chosen.sum() == inside  # one more pass removes the last rounding errors
        if columns == size:
            raise ArithmeticError(f"{chosen.sum()} of {inside} eigenvalues found between {low} and {high}")
        columns *= 2


def leading_components(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their eigenvectors as columns.

    Fewer come back where the rest are 0 up to rounding: such directions cannot be whitened."""
    floor = 1e-10 * max(float(np.trace(matrix)), 0.0)
    found = [eigenpairs_between(matrix, *part) for part in intervals(matrix, wanted, floor)]
    if not found:
        return np.zeros(0), np.zeros((len(matrix), 0))
    values, vectors = np.concatenate([v for v, _ in found]), np.hstack([w for _, w in found])
    order = np.argsort(-values, kind="stable")[:wanted]
    # Pairs of neighbouring intervals are each exact, but only nearly at right angles.
    vectors, _ = np.linalg.qr(vectors[:, order])
    return values[order], vectors


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """One row per vector and component: vec_id, component, n, deviation, whitened, explained and
    identity_error.

    ``vectors`` holds vec_id and x, whole numbers. Components are numbered from 1 by falling
    variance; ``whitened`` has variance 1 along each, and ``explained`` is its share of all
    variance. ``deviation`` is the exact squared distance to the mean times n squared, null where it
    exceeds a long. ``identity_error`` is how far the covariance of the whitened rows is from the
    identity, measured on them.

    Every row takes part, repeated ones as often as they occur. Directions without variance have no
    component, so equal vectors, a single one or an empty table give no rows."""
    n, sums = mean_vector(vectors, "x")
    matrix = covariance(vectors, "x", n, sums)
    values, directions = leading_components(matrix, components)
    mean = np.array([s / max(n, 1) for s in sums])
    projection = directions / np.sqrt(values)
    totals = np.array(sums, dtype=np.int64)

    def project(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in filter(len, frames):
            x = np.stack(frame["x"].to_list())
            yield pd.DataFrame({
                "vec_id": frame["vec_id"], "deviation": squared_distances(n * x - totals),
                "whitened": list((x - mean) @ projection),
            })

    kind = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, deviation long, whitened array<double>"
    rows = written(vectors.mapInPandas(project, kind), "whitening")
    spread = covariance(rows, "whitened", *mean_vector(rows, "whitened"))
    error = float(np.abs(spread - np.eye(len(spread))).max(initial=0))
    shares = F.array(*[F.lit(float(v / np.trace(matrix))) for v in values]).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def squared_distances(gaps: np.ndarray) -> pd.Series:
    """The exact sum of squares of each row of whole numbers, null where it exceeds a long."""
    found = pd.Series(np.square(gaps).sum(axis=1), dtype="Int64")
    for row in np.flatnonzero(np.square(gaps, dtype=np.float64).sum(axis=1) >= 1 << 62):
        exact = sum(int(g) ** 2 for g in gaps[row])
        found[row] = exact if exact < 1 << 63 else pd.NA
    return found
