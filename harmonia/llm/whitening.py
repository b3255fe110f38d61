"""Whiten embeddings: project them on their strongest components, each with variance one.

Vectors become fixed-point numbers, so that their sums are exact, and their covariance is summed
from centred vectors in one pass. Its strongest eigenvectors are found by contour integration
(FEAST): a numerical integral of ``(zI - V)^-1`` around an interval of eigenvalues projects
random vectors onto the eigenvectors of that interval, and Rayleigh-Ritz extracts these. The
number of eigenvalues in an interval is known beforehand from the signs of a factorisation of
the shifted matrix, so none is missed.

Spark sums over the vectors; only matrices of size x size numbers reach the driver. Vectors
take no part if they are null, hold null or non-finite components or such beyond 2^30, or have
another length than most. Components without variance are left out, so equal vectors and empty
tables give no component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE, SHIFT = 1024, 100_000
LARGEST = 2.0**30
CHUNK = 2**20
NODES = 8
SPARE = 8  # further directions per interval, for eigenvalues just outside it


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors with the sums ``sums``; one row of ``directions`` per component, divided by
    the square root of its eigenvalue; ``explained`` holds their shares of all variance."""

    size: int
    n: int
    sums: tuple[int, ...]
    directions: np.ndarray
    explained: np.ndarray


def fixed_point(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and whole-number vectors of (id, vector) batches, a bounded part at a time."""
    rows = max(1, CHUNK // max(size, 1))
    for whole in batches:
        for start in range(0, whole.num_rows, rows):
            ids, vectors = whole.slice(start, rows).columns
            same = np.asarray(vectors.value_lengths().fill_null(-1)) == size
            flat = vectors.filter(pa.array(same)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            own = flat.reshape(-1, size)
            fits = (np.abs(own) < LARGEST).all(1)
            yield ids.filter(pa.array(same)).filter(pa.array(fits)), np.floor(own[fits] * SCALE).astype(np.int64) + SHIFT


def deviations(x: np.ndarray, n: int, sums: tuple[int, ...]) -> np.ndarray:
    """n * x - sums, exactly; as Python integers where 64 bits could overflow."""
    wide = n * (int(np.abs(x).max(initial=0)) + 1) >= 2**62
    return x.astype(object) * n - np.array(sums, object) if wide else x * n - np.array(sums, np.int64)


def component_sums(vectors: DataFrame, size: int) -> tuple[int, tuple[int, ...]]:
    """The number of vectors and the exact sum of each component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, x in fixed_point(batches, size):
            yield pa.RecordBatch.from_arrays([np.arange(size + 1), np.append(x.sum(0), len(x))], ["place", "value"])

    parts = vectors.mapInArrow(run, "place long, value long").groupBy("place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    found = {r.place: int(r.value) for r in parts.collect()}
    return found.get(size, 0), tuple(found.get(i, 0) for i in range(size))


def mean_products(vectors: DataFrame, size: int, n: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The covariance of what ``centred`` makes of the vectors: its mean must be zero."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for _, x in fixed_point(batches, size):
            y = centred(x)
            total = total + y.T @ y
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([np.arange(total.size), total.ravel()], ["place", "value"])

    parts = vectors.mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value")).orderBy("place").collect()
    side = round(len(parts) ** 0.5)
    return np.array([r[1] for r in parts]).reshape(side, side) / n


def count_above(v: np.ndarray, bound: float) -> int:
    """How many eigenvalues of ``v`` exceed ``bound``: the positive pivots of a symmetric
    elimination of ``v - bound``. Pivots are single numbers or, where the diagonal is small,
    two rows at once, which always have one eigenvalue of each sign."""
    a, positive = v - bound * np.eye(len(v)), 0
    while (size := np.abs(a)).any():
        on = int(size.diagonal().argmax())
        i, j = np.unravel_index(size.argmax(), a.shape)
        if size[on, on] >= 0.64 * size[i, j]:
            positive += int(a[on, on] > 0)
            a = a - np.outer(a[:, on], a[on] / a[on, on])
            a[on] = a[:, on] = 0
        else:
            positive += 1
            a = a - a[:, [i, j]] @ np.linalg.solve(a[[[i], [j]], [i, j]], a[[i, j]])
            a[[i, j]] = a[:, [i, j]] = 0
    return positive


def interval_pairs(v: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues of ``v`` between two bounds, with their eigenvectors as columns."""
    place, weight = np.polynomial.legendre.leggauss(NODES)
    turn = np.exp(0.5j * np.pi * (1 + place)) * (high - low) / 2
    shifted = [(low + high) / 2 * np.eye(len(v)) + t * np.eye(len(v)) - v for t in turn]
    space = np.random.default_rng(1).standard_normal((len(v), min(len(v), count + SPARE)))
    settled = False
    for _ in range(100):
        inside = sum(w * (t * np.linalg.solve(s, space)).real for w, t, s in zip(weight, turn, shifted)) / 2
        basis = np.linalg.qr(inside)[0]
        values, ritz = np.linalg.eigh(basis.T @ v @ basis)
        space = basis @ ritz
        own = (values > low) & (values <= high)
        off = np.abs(v @ space[:, own] - space[:, own] * values[own]).max(initial=0)
        if own.sum() == count and off < 1e-13 * np.abs(v).sum(1).max():
            if settled:
                return values[own], space[:, own]
            settled = True  # one more round takes the last digits
    raise ArithmeticError(f"{count} eigenvalues lie between {low} and {high}, {own.sum()} were found")


def strongest_components(v: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix, falling, with their eigenvectors as rows."""
    top = float(np.abs(v).sum(1).max(initial=0)) * 1.01
    if not top:
        return np.empty(0), np.empty((0, len(v)))

    def clear(bound: float) -> float:
        """A bound near this one that no eigenvalue touches."""
        while count_above(v, bound - 1e-11 * top) != count_above(v, bound + 1e-11 * top):
            bound += 3e-11 * top
        return bound

    def pairs(low: float, high: float, above: int) -> list[tuple[float, np.ndarray]]:
        """Eigenpairs from ``high`` down to ``low`` as long as more are wanted."""
        count = count_above(v, low) - above
        if not count or above >= wanted:
            return []
        if high > 4 * low or (count > SPARE // 2 and high - low > 1e-9 * top):
            middle = clear((low * high) ** 0.5)  # by ratio, so that small eigenvalues are not near a bound
            return pairs(middle, high, above) + pairs(low, middle, count_above(v, middle))
        values, vectors = interval_pairs(v, low, high, count)
        return sorted(zip(values, vectors.T), key=lambda p: -p[0])

    found = pairs(clear(1e-12 * top), top, 0)[:wanted]
    return np.array([e for e, _ in found]), np.array([u for _, u in found]).reshape(-1, len(v))


def fit_whitening(vectors: DataFrame, components: int = 8, vector: str = "embedding") -> Whitening:
    """Learn the strongest components from all vectors."""
    own = vectors.select(F.lit(0).alias("id"), vector)
    lengths = own.where(F.size(vector) > 0).groupBy(F.size(vector).alias("size")).count()
    common = lengths.orderBy(F.desc("count"), "size").first()
    size = common["size"] if common else 0
    n, sums = component_sums(own, size) if size else (0, ())
    if not n:
        return Whitening(size, 0, sums, np.empty((0, size)), np.empty(0))
    v = mean_products(own, size, n, lambda x: (deviations(x, n, sums) / n).astype(float))
    values, directions = strongest_components((v + v.T) / 2, components)
    return Whitening(size, n, sums, directions / np.sqrt(values)[:, None], values / np.trace(v))


def identity_error(vectors: DataFrame, fit: Whitening, vector: str = "embedding") -> float:
    """How far the covariance of the whitened vectors is from the identity, at most."""
    if not len(fit.directions):
        return 0.0
    own = vectors.select(F.lit(0).alias("id"), vector)
    whitened = lambda x: (deviations(x, fit.n, fit.sums) / fit.n).astype(float) @ fit.directions.T
    return float(np.abs(mean_products(own, fit.size, fit.n, whitened) - np.eye(len(fit.directions))).max())


def whiten(vectors: DataFrame, fit: Whitening, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(key, deviation, whitened): every vector on the components of ``fit``, strongest first.

    ``deviation`` is the sum of (n * x - sum of x)^2 over the vector's fixed-point numbers x,
    null where it does not fit 64 bits.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in fixed_point(batches, fit.size):
            y = deviations(x, fit.n, fit.sums)
            if fit.size * int(np.abs(y).max(initial=0)) ** 2 >= 2**63:
                squares = [s if s < 2**63 else None for s in (y.astype(object) ** 2).sum(1)]
            else:
                squares = (y**2).sum(1).tolist()
            on = (y / fit.n).astype(float) @ fit.directions.T
            yield pa.RecordBatch.from_arrays([ids, pa.array(squares, pa.int64()), pa.array(list(on), pa.list_(pa.float64()))], [key, "deviation", "whitened"])

    own = vectors.select(key, vector)
    if not len(fit.directions):
        own = own.where("false")
    return own.mapInArrow(run, f"`{key}` {own.schema[key].dataType.simpleString()}, deviation long, whitened array<double>")
