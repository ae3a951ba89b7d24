"""Whitening of vectors along the leading components of their covariance.

Three passes over the vectors: their sums, the covariance of the centred
vectors, and the whitened vectors' own covariance, which shows how good the
result is. Each task returns one small matrix, and the driver receives as many
numbers as a covariance has entries, however many vectors there are.

The components are found by slicing the spectrum. The signs of the pivots of an
LDLᵀ factorisation of the covariance minus a shift tell how many eigenvalues lie
above that shift (``Spectrum.above``). Intervals are halved until one holds the
k-th largest eigenvalue alone; Rayleigh quotient iteration then converges on it
within a few steps, and two more counts, just below and above the value found,
prove that it is the k-th.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

EPSILON = np.finfo(float).eps
#: Vectors that are multiplied at once.
BLOCK_ROWS = 4096
#: Components with less than this share of the whole variance are rounding.
LEAST_SHARE = 1e-12


class Spectrum:
    """The eigenvalues of a symmetric matrix, counted from the largest."""

    def __init__(self, matrix: np.ndarray):
        self.matrix, self.norm = matrix, float(np.abs(matrix).sum(axis=1).max())
        self.counts: dict[float, int] = {}

    def above(self, shift: float) -> int:
        """How many eigenvalues are larger than ``shift``.

        The largest entry of what is left is the next pivot. Off the diagonal it
        brings its two rows along, a block with one eigenvalue on each side.
        """
        if shift not in self.counts:
            rest, above = self.matrix - shift * np.eye(len(self.matrix)), 0
            while rest.size and (size := np.abs(rest)).max() > EPSILON * self.norm:
                i = int(size.diagonal().argmax())
                pivot = [i] if 2 * size[i, i] >= size.max() else list(np.unravel_index(size.argmax(), size.shape))
                above += len(pivot) == 2 or rest[i, i] > 0
                side = np.delete(rest[:, pivot], pivot, axis=0)
                core = np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
                rest = np.delete(np.delete(rest, pivot, axis=0), pivot, axis=1) - side @ core
            self.counts[shift] = above
        return self.counts[shift]

    def interval(self, k: int, width: float) -> tuple[float, float]:
        """Bounds that no other eigenvalue than the k-th lies between, or that
        are ``width`` apart at most."""
        while True:
            low = max(x for x, above in self.counts.items() if above >= k)
            high = min(x for x, above in self.counts.items() if above < k)
            if high - low <= width or (self.counts[low], self.counts[high]) == (k, k - 1):
                return low, high
            self.above((low + high) / 2)

    def refine(self, value: float, found: np.ndarray) -> tuple[float, np.ndarray]:
        """The eigenvalue that iteration from ``value`` leads to, and its vector,
        at right angles to the columns of ``found``."""
        unit = np.eye(len(self.matrix))
        vector = np.random.default_rng(found.shape[1]).standard_normal(len(unit))
        for step in range(20):
            try:
                vector = np.linalg.solve(self.matrix - value * unit, vector)
            except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
                vector = np.linalg.solve(self.matrix - (value + EPSILON * self.norm) * unit, vector)
            for _ in range(2):
                vector = vector / np.linalg.norm(vector)
                vector = vector - found @ (found.T @ vector)
            vector = vector / np.linalg.norm(vector)
            image = self.matrix @ vector
            quotient = float(vector @ image)
            if np.linalg.norm(image - quotient * vector) <= 4 * EPSILON * self.norm:
                break
            if step:  # the first two steps only turn the vector to this end of the spectrum
                value = quotient
        return quotient, vector

    def leading(self, most: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``most`` largest eigenvalues, falling, and their unit vectors as
        columns. Those that are zero but for rounding are left out."""
        least, close = LEAST_SHARE * float(np.trace(self.matrix)), 1e-12 * self.norm
        self.above(2 * self.norm)
        values, vectors = [], np.zeros((len(self.matrix), 0))
        for k in range(1, min(most, self.above(least)) + 1):
            while True:
                low, high = self.interval(k, close)
                value, vector = self.refine((low + high) / 2, vectors)
                if self.above(value - close) >= k > self.above(value + close):
                    break
                if high - low <= close:
                    raise ArithmeticError(f"eigenvalue {k} could not be told from its neighbours")
                self.above((low + high) / 2)  # drawn to a neighbour: start closer
            values.append(value)
            vectors = np.column_stack([vectors, vector])
        return np.array(values), vectors


@dataclass
class Whitener:
    """A fitted whitening: ``scaled`` has a column for each component, its unit
    vector over the root of its eigenvalue."""

    n: int
    sums: list[int]
    scaled: np.ndarray
    explained: list[float]

    def apply(self, whole: np.ndarray) -> np.ndarray:
        return (whole - np.array([x / self.n for x in self.sums])) @ self.scaled

    def deviations(self, whole: np.ndarray) -> list[int | None]:
        """For each vector, the sum of (n * x - sum of all x) squared over its
        dimensions, exactly; None where that exceeds 64 bits."""
        apart = self.n * whole.astype(object) - np.array(self.sums, object) if self._large(whole) else self.n * whole - np.array(self.sums)
        return [x if x < 1 << 63 else None for x in (apart * apart).sum(axis=1).tolist()]

    def _large(self, whole: np.ndarray) -> bool:
        reach = np.abs(self.n * whole.astype(float) - np.array(self.sums, float)).max(initial=0)
        return reach * reach * max(1, whole.shape[1]) >= 2.0**62 or self.n * float(np.abs(whole).max(initial=0)) >= 2.0**62


def whole_numbers(vectors: pa.Array, scale: int, shift: int) -> np.ndarray:
    """floor(scale * c) + shift of each entry c, a row for each vector."""
    width = len(vectors[0]) if len(vectors) else 0
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    if len(entries) != width * len(vectors):
        raise ValueError("vectors must all have the same number of entries")
    return np.floor(scale * entries).astype(np.int64).reshape(len(vectors), width) + shift


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & F.coalesce(F.forall(vector, finite), F.lit(False))


def _added_up(vectors: DataFrame, part, kind: str) -> dict[tuple[int, int], float]:
    """The sums over all tasks of the matrices that ``part`` makes of blocks of vectors."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                found = part(batch.column(0)[start : start + BLOCK_ROWS])
                if total is not None and total.shape != found.shape:
                    raise ValueError("vectors must all have the same number of entries")
                total = found if total is None else total + found
        if total is not None:
            i, j = np.indices(total.shape).reshape(2, -1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total.ravel())], ["i", "j", "value"])

    sums = vectors.mapInArrow(task, f"i int, j int, value {kind}").groupBy("i", "j").agg(F.sum("value").alias("value"))
    return {(x.i, x.j): x.value for x in sums.collect()}


def _matrix(entries: dict[tuple[int, int], float]) -> np.ndarray:
    out = np.zeros([1 + max(x) for x in zip(*entries)])
    for at, value in entries.items():
        out[at] = value
    return out


def fit(vectors: DataFrame, most: int, scale: int, shift: int) -> Whitener | None:
    """Fits a whitening on all of ``vectors``, one column of usable vectors;
    None without any."""
    rows = lambda x: whole_numbers(x, scale, shift)
    sums = _added_up(vectors, lambda x: np.concatenate([[len(x)], rows(x).sum(axis=0)])[None], "long")
    if not sums:
        return None
    n, *sums = (sums[0, j] for j in range(len(sums)))
    mean = np.array([x / n for x in sums])

    def products(x: pa.Array) -> np.ndarray:
        centred = rows(x) - mean
        return centred.T @ centred

    covariance = _matrix(_added_up(vectors, products, "double")) / n
    values, components = Spectrum((covariance + covariance.T) / 2).leading(most)
    return Whitener(n, sums, components / np.sqrt(values), (values / np.trace(covariance)).tolist())


def identity_error(vectors: DataFrame, fitted: Whitener, scale: int, shift: int) -> float:
    """The largest entry, without its sign, of the whitened vectors' covariance
    minus the identity, measured over all vectors."""

    def moments(x: pa.Array) -> np.ndarray:
        white = fitted.apply(whole_numbers(x, scale, shift))
        return np.vstack([white.sum(axis=0), white.T @ white])

    total = _matrix(_added_up(vectors, moments, "double")) / fitted.n
    return float(np.abs(total[1:] - np.outer(total[0], total[0]) - np.eye(total.shape[1])).max())


_WHITE = StructType([StructField("deviation", LongType()), StructField("whitened", ArrayType(DoubleType()))])


def whiten(vectors: DataFrame, column: str = "embedding", most: int = 32, scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """The rows of ``vectors`` whose ``column`` holds a usable vector, with a struct ``white``.

    Each entry c counts as floor(scale * c) + shift. ``white`` has ``deviation``
    and ``whitened`` (see ``Whitener``), and for all rows alike ``n``,
    ``explained`` (each component's share of the variance) and
    ``identity_error``. There are at most ``most`` components, and fewer if the
    vectors vary in fewer directions: none for a single vector or equal ones.
    Rows without a vector or with missing or non-finite entries are left out;
    vectors of different lengths raise an error. Repeated rows count each time.
    """
    some = vectors.where(usable(F.col(column)))
    values = some.select(column)
    fitted = fit(values, most, scale, shift)
    few = fitted is None or not fitted.explained
    error = 0.0 if few else identity_error(values, fitted, scale, shift)

    @arrow_udf(_WHITE)
    def white(x: pa.Array) -> pa.Array:
        rows = whole_numbers(x, scale, shift)
        found = fitted.apply(rows)
        offsets = pa.array(np.arange(len(rows) + 1) * found.shape[1], pa.int32())
        return pa.StructArray.from_arrays(
            [pa.array(fitted.deviations(rows), pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))], ["deviation", "whitened"]
        )

    own = white(F.col(column)) if fitted else F.lit(None).cast(_WHITE)
    shared = [F.lit(fitted.n if fitted else 0).cast("long").alias("n"), F.lit(fitted.explained if fitted else []).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error")]
    found = some.select(*[F.col(f"`{x}`") for x in vectors.columns if x != "white"], own.alias("white"))
    return found.withColumn("white", F.struct("white.deviation", "white.whitened", *shared))
