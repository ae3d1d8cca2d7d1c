"""Embedding whitening by Chebyshev-filtered subspace iteration.

The leading eigenvectors of the vectors' covariance V are found without forming
it. A pass over the table multiplies V with a thin matrix Q: each task centres
its vectors, multiplies them with Q and the result with their transpose, and the
products are added up. A Chebyshev polynomial of V, applied by its three-term
recurrence, damps the unwanted part of the spectrum. QR and Rayleigh-Ritz then
give eigenvectors, and their residuals certify them or start another round.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regforge.sources.tables import stored, table_path

#: Columns of Q beyond the wanted ones: the further the damped spectrum lies below, the faster it vanishes.
GUARD = 24
#: Degree of the polynomial, and rounds at most.
DEGREE, ROUNDS = 6, 60
#: Residuals are certified below this share of the largest eigenvalue; they are then refined while they shrink.
CERTIFIED = 1e-10
#: Products that the driver adds up itself.
FEW = 64
#: Vectors in a row of the packed table, about.
_BLOCK = 8192


@dataclass
class Mean:
    """The mean of whole-number vectors: a whole part, whose difference is exact, and the rest."""

    whole: np.ndarray
    rest: np.ndarray

    def away(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole).astype(np.float64) - self.rest


@dataclass
class Vectors:
    """Whole-number vectors in packed blocks, with exact sums over all of them."""

    blocks: DataFrame
    n: int
    sums: np.ndarray
    squares: int

    @property
    def trace(self) -> float:
        """The sum of all variances, from whole numbers."""
        return (self.n * self.squares - sum(int(s) ** 2 for s in self.sums)) / self.n**2

    @property
    def mean(self) -> Mean:
        whole = self.sums // self.n
        return Mean(whole, (self.sums - whole * self.n) / self.n)

    def total(self, product: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum of a product of the centred vectors over all blocks."""
        centre = self.mean

        def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from _added(product(centre.away(x)) for _, x in _unpacked(batches))

        def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from _added(np.frombuffer(v.as_buffer()) for batch in batches for v in batch.column(0))

        parts = self.blocks.mapInArrow(multiply, "product binary")
        if self.blocks.rdd.getNumPartitions() > FEW:
            parts = parts.repartition(FEW).mapInArrow(add, "product binary")
        return np.sum([np.frombuffer(r[0]) for r in parts.collect()], axis=0)

    def covariance_times(self, q: np.ndarray) -> np.ndarray:
        return self.total(lambda x: x.T @ (x @ q)).reshape(q.shape) / self.n


def _added(products: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = None
    for product in products:
        total = product.ravel() if total is None else total + product.ravel()
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["product"])


def _unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, np.ndarray]]:
    for batch in batches:
        for ids, width, data in zip(*batch.columns):
            yield ids, np.frombuffer(data.as_buffer(), dtype=np.int64).reshape(-1, width.as_py())


def packed(rows: DataFrame, scale: int, id_col: str, vector: str) -> Vectors | None:
    """floor(``scale`` * c) of every usable vector; None if there is none."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < float("inf")))
    usable = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(finite)
    width = usable.agg(F.max(F.size("vector"))).first()[0]
    if not width:
        return None

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _BLOCK):
                ids, vectors = batch.slice(start, _BLOCK).columns
                lengths = np.diff(vectors.offsets.to_numpy())
                x = np.zeros((len(ids), width))
                x[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
                x = np.floor(scale * x).astype(np.int64)
                row = [[ids.to_pylist()], [width], [x.tobytes()], [x.sum(axis=0).tolist()], [int((x * x).sum())]]
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, _PACKED)], names=["ids", "width", "data", "sums", "squares"])

    blocks = usable.mapInArrow(pack, "ids array<long>, width int, data binary, sums array<long>, squares long").transform(stored)
    sums = [F.sum(F.element_at("sums", i + 1).cast("decimal(38,0)")) for i in range(width)]
    n, squares, *sums = blocks.agg(F.sum(F.size("ids")), F.sum(F.col("squares").cast("decimal(38,0)")), *sums).first()
    return Vectors(blocks.select("ids", "width", "data"), n, np.array([int(s) for s in sums]), int(squares))


_PACKED = (pa.list_(pa.int64()), pa.int32(), pa.binary(), pa.list_(pa.int64()), pa.int64())


def _ritz(q: np.ndarray, vq: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Falling eigenvalues of V within the span of ``q``, their vectors, and V times these."""
    values, turn = np.linalg.eigh((q.T @ vq + vq.T @ q) / 2)
    return values[::-1], q @ turn[:, ::-1], vq @ turn[:, ::-1]


def _filtered(times: Callable, q: np.ndarray, low: float, cut: float, top: float) -> np.ndarray:
    """A Chebyshev polynomial of V times ``q``: small between ``low`` and ``cut``, 1 at ``top``."""
    half, middle = max((cut - low) / 2, 1e-9 * top), (cut + low) / 2
    first = sigma = half / (top - middle)
    before, now = q, (times(q) - middle * q) * (sigma / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - sigma)
        before, now = now, (times(now) - middle * now) * (2 * following / half) - sigma * following * before
        sigma = following
    return now


def leading_eigenvectors(times: Callable[[np.ndarray], np.ndarray], width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a covariance and their unit vectors, certified by their residuals.

    ``times`` multiplies the covariance with a matrix. Each vector's largest entry is positive.
    """
    size = min(width, wanted + GUARD)
    q = np.linalg.qr(np.random.default_rng(17).normal(size=(width, size)))[0]
    vq = times(q)
    # What a first step adds to the span shows where the spectrum begins.
    more = np.linalg.qr(np.concatenate([q, vq], axis=1))[0][:, size:][:, : width - size]
    values, vectors, vq = _ritz(np.concatenate([q, more], axis=1), np.concatenate([vq, times(more)], axis=1) if more.size else vq)
    low = max(0.0, values[-1] - np.linalg.norm(vq[:, -1] - values[-1] * vectors[:, -1]))
    values, vectors, last = values[:size], vectors[:, :size], np.inf
    for _ in range(ROUNDS):
        if values[0] <= 0:
            break
        q = np.linalg.qr(_filtered(times, vectors, low, values[-1], values[0]) if size < width else vectors)[0]
        values, vectors, vq = _ritz(q, times(q))
        residual = np.linalg.norm(vq - vectors * values, axis=0)[:wanted].max() / values[0]
        if residual <= CERTIFIED and residual >= last / 2 or residual <= width * np.finfo(float).eps:
            break
        last = residual
    else:
        raise ArithmeticError(f"eigenvectors are not certified: residual {residual}")
    vectors = vectors[:, :wanted]
    return values[:wanted], vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])])


def whiten(rows: DataFrame, components: int = 8, scale: int = 1024, id_col: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Every vector in the leading principal components, each scaled to variance 1.

    Entries count as floor(``scale`` * c). Gives a row for each vector and
    component (from 1, by falling variance): ``vec_id``, ``component``, ``n``
    (vectors in all), ``deviation`` (squared distance from the mean, times
    n squared, exact), ``whitened``, ``explained`` (share of the variance) and
    ``identity_error``, how far the results' covariance is from the identity.

    Null vectors and those with a null or non-finite entry are left out;
    shorter ones count as ending in zeros. Repeated rows and null ids stay. A component
    without variance, as of equal vectors, has null ``whitened``. A table without usable vectors gives no rows.
    """
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    vectors = packed(rows, scale, id_col, vector)
    if vectors is None:
        return rows.sparkSession.createDataFrame([], schema)
    n, sums, width, trace = vectors.n, vectors.sums, len(vectors.sums), vectors.trace
    values, axes = leading_eigenvectors(vectors.covariance_times, width, min(components, width))
    varies = values > 1e-12 * max(trace, 1e-300)
    turn = np.where(varies, axes / np.sqrt(np.where(varies, values, 1.0)), 0.0)

    def moments(x: np.ndarray) -> np.ndarray:
        w = x @ turn
        return np.concatenate([w.sum(axis=0)[None], w.T @ w])

    mean, *products = vectors.total(moments).reshape(-1, len(values)) / n
    error = float(np.abs(np.array(products) - np.outer(mean, mean) - np.diag(varies.astype(float))).max())
    explained = values / trace if trace else np.zeros(len(values))
    centre = vectors.mean

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for ids, x in _unpacked(batches):
            whitened = pa.array((centre.away(x) @ turn).ravel(), mask=np.tile(~varies, len(x)))
            repeated = pa.array(np.repeat(np.arange(len(x)), k))
            columns = [
                ids.values.take(repeated), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(len(x) * k, n)),
                _deviations(x, n, sums).take(repeated), whitened, pa.array(np.tile(explained, len(x))), pa.array(np.full(len(x) * k, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.blocks.mapInArrow(project, schema)


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    apart = n * x - sums
    if x.shape[1] * float(np.abs(apart).max(initial=0)) ** 2 < 2.0**62:
        return pa.array((apart * apart).sum(axis=1)).cast(pa.decimal128(38, 0))
    return pa.array([Decimal(int(d)) for d in (apart.astype(object) ** 2).sum(axis=1)], pa.decimal128(38, 0))


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings in their eight leading components; a deviation that exceeds 64 bits is null."""
    rows = whiten(spark.read.parquet(table_path(sf_dir, "embeddings")))
    return rows.withColumn("deviation", F.col("deviation").try_cast("long"))
