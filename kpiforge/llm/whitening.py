"""Whiten embeddings along their leading principal components, found by slicing the covariance's spectrum.

Spark sums up the covariance, whose size depends on the length of a vector only. By Sylvester's law of inertia, the
factors L D L^T of the covariance less a shift have as many positive pivots as there are eigenvalues above the shift.
Such counts isolate each leading eigenvalue in an interval of its own, Rayleigh quotient iteration finds it with cubic
convergence, and a count on either side of the result certifies its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPONENTS = 32
#: Vector entries are compared on a grid of this many steps a unit, moved up by OFFSET.
STEPS, OFFSET = 64, 1_000_000
#: Rows are multiplied this many at a time.
ROWS = 8192
#: Eigenvalues closer than this share of the largest count as equal.
TOLERANCE = 1e-11
#: Pivots of both sizes grow least with this ratio (Bunch and Kaufman).
PIVOT_RATIO = (1 + 17 ** 0.5) / 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix lie above ``shift``: the positive pivots of its LDL^T factors."""
    a = matrix - shift * np.eye(len(matrix))
    tiny = np.finfo(float).eps * max(np.abs(a).max(initial=0.0), np.finfo(float).tiny)
    positive = 0
    while len(a):
        off = np.abs(a[1:, 0])
        far = int(off.argmax()) + 1 if len(off) else 0
        largest = off[far - 1] if far else 0.0
        size = 1
        if abs(a[0, 0]) < PIVOT_RATIO * largest:
            row = np.abs(a[far])
            row[far] = 0
            if abs(a[0, 0]) * row.max() < PIVOT_RATIO * largest ** 2:
                swap = 0 if abs(a[far, far]) >= PIVOT_RATIO * row.max() else 1
                size += swap
                if far != swap:
                    a[[swap, far]] = a[[far, swap]]
                    a[:, [swap, far]] = a[:, [far, swap]]
        if size == 1:
            pivot = a[0, 0] if abs(a[0, 0]) > tiny else -tiny
            positive += pivot > 0
            a = a[1:, 1:] - np.outer(a[1:, 0], a[0, 1:] / pivot)
        else:  # a 2 x 2 pivot has one eigenvalue of each sign
            positive += 1
            a = a[2:, 2:] - a[2:, :2] @ np.linalg.solve(a[:2, :2], a[:2, 2:])
    return positive


def _isolate(matrix: np.ndarray, wanted: int, closest: float) -> list[tuple[float, float, int]]:
    """Intervals (low, high, eigenvalues inside), falling, that hold the ``wanted`` largest eigenvalues."""
    radius = np.abs(matrix).sum(1).max()
    waiting, found = [(-radius * 1.001 - closest, radius * 1.001 + closest, len(matrix), 0)], []
    while waiting:
        low, high, down_to, above = waiting.pop()  # the counts above low and above high
        if down_to == above or above >= wanted:
            continue
        if down_to - above == 1 or high - low < closest:
            found.append((low, high, down_to - above))
            continue
        middle = (low + high) / 2
        inner = count_above(matrix, middle)
        waiting += [(low, middle, down_to, inner), (middle, high, inner, above)]
    return found


def _solve(matrix: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    shifted = matrix - shift * np.eye(len(matrix))
    try:
        return np.linalg.solve(shifted, right)
    except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
        return np.linalg.solve(shifted + np.finfo(float).eps * np.abs(matrix).max() * np.eye(len(matrix)), right)


def leading_eigenpairs(matrix: np.ndarray, wanted: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues above 0 of a covariance, falling, and their unit eigenvectors as columns.

    Equal eigenvalues share an interval; their eigenvectors are some orthogonal basis of the common space. Eigenvalues
    that are 0 but for rounding are left out, as nothing varies along them.
    """
    size = len(matrix)
    closest = TOLERANCE * float(np.trace(matrix)) if size else 0.0
    values, vectors = [], np.empty((size, 0))
    if closest <= 0:
        return np.empty(0), vectors
    start = np.random.default_rng(0)
    for low, high, together in _isolate(matrix, min(wanted, size), closest):
        if high <= closest:
            break
        while True:
            basis = start.standard_normal((size, together))
            shift = (low + high) / 2
            for _ in range(3):
                basis = _solve(matrix, shift, basis)
                basis = np.linalg.qr(basis - vectors @ (vectors.T @ basis))[0]
            if together > 1:
                break
            for _ in range(8):  # the error is cubed each time
                value = float(basis[:, 0] @ matrix @ basis[:, 0])
                if np.linalg.norm(matrix @ basis - value * basis) <= 4 * np.finfo(float).eps * size * np.abs(matrix).max():
                    break
                basis = _solve(matrix, value, basis)
                basis /= np.linalg.norm(basis)
            value = float(basis[:, 0] @ matrix @ basis[:, 0])
            number, near = len(values), closest / 4
            if count_above(matrix, value + near) <= number < count_above(matrix, value - near):
                break
            middle = (low + high) / 2  # the iteration left for a neighbour: halve the interval and start again
            if high - low < closest:
                break
            low, high = (middle, high) if count_above(matrix, middle) > number else (low, middle)
        for vector in basis.T:
            values.append(float(vector @ matrix @ vector))
        vectors = np.hstack([vectors, basis])
    values = np.array(values[:wanted])
    kept = values > closest
    return values[kept], vectors[:, :wanted][:, kept]


def usable_vectors(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """``rows`` whose vector has no NULL, NaN or infinite entry, with ``column`` as doubles.

    Where lengths differ, vectors of the commonest length stay (of several such, the longest).
    """
    whole = F.col(column).isNotNull() & F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = rows.where(whole).withColumn(column, F.col(column).cast("array<double>"))
    length = rows.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size(column) == (length[0] if length else 0))


def _points(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.floor(STEPS * flat.reshape(len(vectors), -1)) + OFFSET


def _pairs(vectors: DataFrame, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all vectors of the products of every two entries, with a 1 put before each; ``change`` comes first.

    Each task sends one row per pair of entries, and Spark adds these up.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                points = change(_points(batch.column(0).slice(at, ROWS)))
                points = np.hstack([np.ones((len(points), 1)), points])
                total = total + points.T @ points
        if np.ndim(total):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])],
                                             ["i", "j", "value"])

    cells = vectors.mapInArrow(run, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value"))
    table = cells.toArrow()
    i, j, value = (table.column(c).to_numpy() for c in ("i", "j", "value"))
    out = np.zeros((i.max() + 1,) * 2 if len(i) else (1, 1))
    out[i, j] = out[j, i] = value
    return out


def _covariance(pairs: np.ndarray) -> np.ndarray:
    """From the pairs of points that were centred but for a small rest."""
    rest = pairs[0, 1:] / max(pairs[0, 0], 1)
    return pairs[1:, 1:] / max(pairs[0, 0], 1) - np.outer(rest, rest)


def whiten(rows: DataFrame, key: str = "vec_id", column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """(key, component, n, deviation, whitened, explained, identity_error) for each usable vector and leading component.

    Entries c count as floor(64 c) + 1,000,000. ``whitened`` has mean 0 and variance 1 in every component and no two
    components are correlated; ``identity_error`` is the largest departure from that, measured over all vectors.
    ``explained`` is the component's share of all variance. ``deviation`` is n^2 times the squared distance from the
    mean, exact, and NULL where it exceeds 64 bits. Repeated rows count as often as they come. There are fewer
    components where the vectors vary in fewer directions, and no rows where they do not vary. Other columns are ignored.
    """
    kept = usable_vectors(rows.select(key, column), column)
    vectors = kept.select(column)
    dimension = kept.select(F.size(column)).first()
    sums = vectors.select(F.posexplode(column)).groupBy("pos").agg(
        F.count("*").alias("n"), F.sum(F.floor(STEPS * F.col("col")).cast("decimal(20,0)")).alias("total")).collect()
    n = sums[0]["n"] if sums else 0
    total = [0] * (dimension[0] if dimension else 0)
    for pos, _, steps in sums:
        total[pos] = int(steps) + n * OFFSET
    middle = [round(s / n) for s in map(int, total)] if n else []
    rest = np.array([s - n * m for s, m in zip(total, middle)], object)  # the mean is middle + rest / n, exactly
    centre = np.array(middle, float)
    mean = rest.astype(float) / max(n, 1)

    covariance = _covariance(_pairs(vectors, lambda x: x - centre)) if n else np.zeros((0, 0))
    values, directions = leading_eigenpairs(covariance, components)
    scaled = directions / np.sqrt(values)

    def project(points: np.ndarray) -> np.ndarray:
        return (points - centre - mean) @ scaled

    error = float(np.abs(_covariance(_pairs(vectors, project)) - np.eye(len(values))).max()) if len(values) else 0.0
    explained = values / max(np.trace(covariance), np.finfo(float).tiny)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch) if len(values) else 0, ROWS):
                part = batch.slice(at, ROWS)
                points = _points(part.column(1))
                whitened = project(points)
                deviation = _deviations(points - centre, n, rest).repeat(len(values))
                each = len(part) * len(values)
                keys = part.column(0).take(pa.array(np.arange(len(part)).repeat(len(values))))
                yield pa.RecordBatch.from_arrays([
                    keys, pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(part))),
                    pa.array(np.full(each, n)), pa.array(deviation.tolist(), pa.int64()), pa.array(whitened.ravel()),
                    pa.array(np.tile(explained, len(part))), pa.array(np.full(each, error))],
                    [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = kept.schema[key].dataType.simpleString()
    return kept.select(key, column).mapInArrow(run, f"`{key}` {kind}, component int, n long, deviation long, "
                                                    "whitened double, explained double, identity_error double")


def _deviations(points: np.ndarray, n: int, rest: np.ndarray) -> np.ndarray:
    """Sum of (n x - S)^2 for each row of points x less their centre; None beyond 64 bits."""
    bound = float(np.abs(points).max(initial=0.0) + 1) ** 2 * float(n) ** 2 * points.shape[1]
    if bound < 2 ** 62:
        return ((n * points.astype(np.int64) - rest.astype(np.int64)) ** 2).sum(1).astype(object)
    exact = [sum((n * int(x) - int(r)) ** 2 for x, r in zip(row, rest)) for row in points]
    return np.array([e if e < 2 ** 63 else None for e in exact], object)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``embeddings`` table along its 32 leading components."""
    return whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
