"""Whitens embeddings: their leading principal components, scaled to variance one and free of correlation.

The covariance is summed by the tasks, and only this one square matrix reaches
the driver. There, the number of eigenvalues above a shift is read off the
signs in an LDL' factorisation of the shifted matrix. Bisection by these
counts isolates each leading eigenvalue, Rayleigh quotient iteration finds its
vector in a few steps, and the counts on both sides certify its number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import stage

STEPS = 256  # a unit is cut into this many whole steps


@dataclass(frozen=True)
class Whitening:
    """`vectors` has a column for each component; `sums` are exact, modulo 2^64."""

    n: int
    sums: np.ndarray
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    def project(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) @ self.vectors / np.sqrt(self.values)

    def deviations(self, x: np.ndarray) -> np.ma.MaskedArray:
        """Sum of (n * x - sum)^2 over the dimensions of every row; masked where it needs more than 64 bits."""
        exact = ((np.int64(self.n) * x - self.sums) ** 2).sum(axis=1)  # wraps, and is right again if the result fits
        size = ((self.n * (x - self.mean)) ** 2).sum(axis=1)
        return np.ma.array(exact, mask=size > 2.0**63 * (1 - 1e-9))


def steps(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(numbers of the usable rows, their entries in whole steps). A row with a null or non-finite entry isn't usable."""
    entries = vectors.flatten()
    lengths = np.where(vectors.is_null().to_numpy(zero_copy_only=False), 0, vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    values = entries.cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(vectors)), lengths)
    usable = ~vectors.is_null().to_numpy(zero_copy_only=False)
    usable[row[~np.isfinite(values)]] = False
    out = np.zeros((len(vectors), width), np.int64)
    ok = usable[row]
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[row[ok], place[ok]] = np.floor(np.clip(values[ok], -(2.0**54), 2.0**54) * STEPS)
    return np.flatnonzero(usable), out[usable]


def _packed(x: np.ndarray) -> list[bytes]:
    """Each row as bytes, two for an entry if all fit, else eight: equal rows have equal bytes."""
    small = (np.abs(x) < 2**15).all(axis=1)
    narrow = x.astype(np.int16)
    return [(narrow if s else x)[i].tobytes() for i, s in enumerate(small.tolist())]


def _unpacked(rows: pa.Array, width: int) -> np.ndarray:
    rows = rows.to_pylist()
    parts = [np.frombuffer(b"".join(r for r in rows if len(r) == size * width), kind).reshape(-1, width) for size, kind in ((2, np.int16), (8, np.int64))]
    return np.concatenate(parts, dtype=np.int64)


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed `shift`: the positive signs in D of its LDL' factorisation.

    Pivots are single entries or blocks of two by two, whichever keeps the
    factors small; a block always holds one eigenvalue of each sign.
    """
    a = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(a) > 1:
        below = np.abs(a[1:, 0])
        r = int(below.argmax()) + 1
        largest, block = below[r - 1], 1
        if abs(a[0, 0]) < 0.64 * largest:
            others = np.abs(a[r])
            others[r] = 0
            if abs(a[0, 0]) * others.max() < 0.64 * largest**2:
                block = 1 if abs(a[r, r]) >= 0.64 * others.max() else 2
                order = np.arange(len(a))
                order[[block - 1, r]] = r, block - 1
                a = a[np.ix_(order, order)]
        if block == 1:
            above += a[0, 0] > 0
            a = a[1:, 1:] - np.outer(a[1:, 0], a[1:, 0] / a[0, 0]) if a[0, 0] else a[1:, 1:]
        else:
            above += 1
            a = a[2:, 2:] - a[2:, :2] @ np.linalg.solve(a[:2, :2], a[:2, 2:])
    return int(above + (len(a) == 1 and a[0, 0] > 0))


def _approach(matrix: np.ndarray, shift: float) -> tuple[float, np.ndarray]:
    """The eigenvalue that Rayleigh quotient iteration reaches from `shift`, with its unit vector."""
    size = np.abs(matrix).max()
    vector = np.random.default_rng(1).standard_normal(len(matrix))
    for step in range(30):
        vector /= np.abs(vector).max()  # first, so that the squares don't overflow
        vector /= np.linalg.norm(vector)
        if step > 2:  # the first steps keep the shift, so that the start doesn't matter
            shift = float(vector @ matrix @ vector)
            if np.linalg.norm(matrix @ vector - shift * vector) <= 4e-16 * len(matrix) * size:
                break
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            vector = np.linalg.solve(matrix - (shift + 1e-15 * size) * np.eye(len(matrix)), vector)
    return shift, vector


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k greatest eigenvalues of a covariance, falling, with unit vectors as columns. Those that are zero but for rounding are left out."""
    noise = 1e-14 * len(matrix) * max(np.trace(matrix), 0.0)
    top = float(np.abs(matrix).sum(axis=1).max(initial=0)) * 1.01
    values, vectors = [], np.zeros((len(matrix), 0))
    for number in range(1, min(k, eigenvalues_above(matrix, noise) if top else 0) + 1):
        low, high = noise, top  # the eigenvalue with this number lies between them
        while True:
            middle = (low + high) / 2
            if eigenvalues_above(matrix, middle) >= number:
                low = middle
            else:
                high = middle
            alone = eigenvalues_above(matrix, low) - eigenvalues_above(matrix, high) == 1
            close = high - low <= 4 * noise  # equal eigenvalues can't be isolated: any of their vectors will do
            if alone or close:
                # pairs found before are moved to zero, out of the way of equal eigenvalues
                value, vector = _approach(matrix - (vectors * values) @ vectors.T, (low + high) / 2)
                if close or (low <= value <= high and eigenvalues_above(matrix, value - noise) >= number > eigenvalues_above(matrix, value + noise)):
                    break
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def fit(rows: DataFrame, vector: str = "embedding", components: int = 4) -> tuple[Whitening, float]:
    """The whitening of a table, and its error: how far the covariance of the whitened vectors is from the identity.

    Entries are taken in whole steps of 1/256, and equal vectors count once.
    Vectors that are null or hold a null or non-finite entry are left out. A
    shorter vector is read as if it ended in zeros, and entries beyond 2^54
    count as 2^54. There are fewer components if the vectors span fewer
    dimensions, and none for an empty table or one of equal vectors.
    """
    spark = rows.sparkSession
    width = max(0, rows.agg(F.max(F.size(vector))).first()[0] or 0)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"x": pa.array(_packed(steps(batch.column(0), width)[1]), pa.binary())})

    distinct = stage(spark, rows.select(vector).mapInArrow(pack, "x binary").distinct(), "distinct-vectors")
    n = distinct.count()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _unpacked(batch.column(0), width)
            # in two halves, which can't overflow
            yield pa.RecordBatch.from_pydict({"place": np.arange(width), "high": (x >> 32).sum(axis=0), "low": (x & 0xFFFFFFFF).sum(axis=0)})

    totals = distinct.mapInArrow(add, "place long, high long, low long").groupBy("place").agg(F.sum("high"), F.sum("low"))
    sums = [0] * width
    for place, high, low in totals.toLocalIterator():
        sums[place] = (high << 32) + low
    mean = np.array([s / n for s in sums])
    upper = np.triu_indices(width)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = _unpacked(batch.column(0), width) - mean
            total += x.T @ x
        yield pa.RecordBatch.from_pydict({"i": upper[0], "j": upper[1], "product": total[upper]})

    covariance = np.zeros((width, width))
    if n:
        for i, j, product in distinct.mapInArrow(multiply, "i long, j long, product double").groupBy("i", "j").agg(F.sum("product")).toLocalIterator():
            covariance[i, j] = covariance[j, i] = product / n
    values, vectors = leading_eigenpairs(covariance, components)
    wrapped = np.array([s & (1 << 64) - 1 for s in sums], np.uint64).view(np.int64)
    model = Whitening(n, wrapped, mean, values, vectors, float(np.trace(covariance)))
    return model, _identity_error(distinct, model, width)


def _identity_error(distinct: DataFrame, model: Whitening, width: int) -> float:
    """The largest entry of the whitened vectors' covariance minus the identity, measured on the vectors."""
    count = len(model.values)
    if not count:
        return 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = model.project(_unpacked(batch.column(0), width))
            yield pa.RecordBatch.from_pydict({f"y{i}": y[:, i] for i in range(count)})

    pairs = list(combinations_with_replacement(range(count), 2))
    whitened = distinct.mapInArrow(project, ", ".join(f"y{i} double" for i in range(count)))
    found = whitened.agg(*[F.covar_pop(f"y{i}", f"y{j}") for i, j in pairs]).first()
    return max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs))


def whiten(rows: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """The usable rows with `deviation` and `whitened` (one entry for each component); columns of these names are replaced.

    `deviation` is the squared distance from the mean in units of 1/n steps, and null if it needs more than 64 bits.
    """

    def project(vectors: pa.Array) -> pa.Array:
        usable, x = steps(vectors, len(model.mean))
        place = np.full(len(vectors), len(usable))
        place[usable] = np.arange(len(usable))
        deviations = pa.array(model.deviations(x).filled(0), mask=np.ma.getmaskarray(model.deviations(x)))
        whitened = pa.array(list(model.project(x)), pa.list_(pa.float64()))
        found = pa.StructArray.from_arrays([deviations, whitened], ["deviation", "whitened"])
        return found.take(pa.array(place, mask=place == len(usable)))

    kept = [c for c in rows.columns if c not in ("deviation", "whitened")]
    # not deterministic: else the null filter would run it a second time
    found = F.arrow_udf(project, "deviation long, whitened array<double>").asNondeterministic()(F.col(vector))
    return rows.select(*kept, found.alias("_whitened")).where("_whitened is not null").select(*kept, "_whitened.*")
