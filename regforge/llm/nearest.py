"""Exact top-k search by inner product, with the pages of an M-tree.

Inner products become distances by one more component: every vector x gets
sqrt(M - |x|^2), where M is the largest squared length, and a query gets 0.
Then |q - x|^2 = |q|^2 + M - 2 q.x, so the nearest vectors have the highest
products, and the triangle inequality holds.

The tree has two levels of routing vectors. The upper ones deal the vectors out
to pages of bounded size; the lower ones split a page into leaves. Pages and
leaves know their covering radius, and entries the distance to their parent. A
query first searches its own page, which gives a bound for all others. There,
the leaves are searched in order of their lowest possible distance, and those
that cannot hold a better vector are not read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regforge.sources.tables import stored, table_path

#: Vectors in a page and in a leaf, about; queries that are searched together.
PAGE, LEAF, BLOCK = 4096, 256, 4096
#: Shares that the pages are dealt out to, at most. Each gets one copy of all queries, however many pages there are.
SHARES = 128
#: Upper routing vectors: at most so many, taken from the rows with the smallest hashes.
ROUTES = 256
#: Above this, products are added up as integers, as floating point would round them.
_EXACT = 2.0**53
#: Below every score, and its negative is still an integer of 64 bits.
_LOWEST = -(1 << 62)
_HIT = "query_id long, vec_id long, score long"
_SLACK = 1e-6


def scaled(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component; null if the vector has a null or non-finite one."""
    whole = F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return F.when(finite, whole)


def _lift(x: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with the component that makes distances of products."""
    x = x.astype(np.float64)
    return np.concatenate([x, np.sqrt(np.maximum(0.0, longest - (x * x).sum(axis=1)))[:, None]], axis=1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    if a.shape[1] * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) < _EXACT:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


class Leaves:
    """A page: its vectors, dealt out to leaves around routing vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float):
        lifted = _lift(vectors, longest)
        centres = lifted[:: max(1, len(ids) * LEAF // PAGE)][: PAGE // LEAF]
        away = _distances(lifted, centres)
        leaf = away.argmin(axis=1)
        # Smaller ids first, so that a stable sort by score settles ties.
        self.entries = [np.flatnonzero(leaf == i)[np.argsort(ids[leaf == i], kind="stable")] for i in range(len(centres))]
        self.ids, self.vectors, self.centres, self.parent = ids, vectors, centres, away.min(axis=1)
        self.radius = np.array([self.parent[e].max(initial=0.0) for e in self.entries])

    def search(self, names: np.ndarray, queries: np.ndarray, worst: np.ndarray, k: int, longest: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(query, vector, score) of what can be among each query's ``k`` best; ``worst`` is the score to reach."""
        lifted = np.concatenate([queries.astype(np.float64), np.zeros((len(queries), 1))], axis=1)
        length = (lifted * lifted).sum(axis=1) + longest
        away = _distances(lifted, self.centres)
        order = np.argsort(away - self.radius, axis=1)
        worst, best = worst.copy(), np.full((len(queries), k), _LOWEST)
        for turn in range(len(self.centres)):
            limit = np.sqrt(np.maximum(0.0, length - 2.0 * worst)) * (1 + _SLACK) + _SLACK
            for leaf in np.unique(order[:, turn]):
                entries = self.entries[leaf]
                mine = np.flatnonzero((order[:, turn] == leaf) & (away[:, leaf] - self.radius[leaf] <= limit))
                if not len(mine) or not len(entries):
                    continue
                # |d(query, parent) - d(entry, parent)| is a lower bound of d(query, entry).
                near = away[mine, leaf]
                entries = entries[(self.parent[entries] >= (near - limit[mine]).min()) & (self.parent[entries] <= (near + limit[mine]).max())]
                if not len(entries):
                    continue
                scores = _products(queries[mine], self.vectors[entries])
                itself = names[mine][:, None] == self.ids[entries]
                good = (scores >= worst[mine][:, None]) & ~itself
                scores = np.where(good, scores, _LOWEST)
                top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                at = np.take_along_axis(good, top, axis=1)
                yield np.repeat(names[mine], at.sum(axis=1)), self.ids[entries][top[at]], np.take_along_axis(scores, top, axis=1)[at]
                merged = np.concatenate([best[mine], np.take_along_axis(scores, top, axis=1)], axis=1)
                best[mine] = -np.sort(-merged, axis=1)[:, :k]
                worst[mine] = np.maximum(worst[mine], best[mine, -1])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    out = np.zeros((len(column), width), dtype=np.int64)
    lengths = np.diff(column.offsets.to_numpy())
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _numbers(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), dtype=np.int64)


def _packed(x: np.ndarray) -> bytes:
    """Vectors in the narrowest integers that hold them, after the number of bytes of one."""
    kind = np.promote_types(np.min_scalar_type(int(x.min(initial=0))), np.min_scalar_type(-int(x.max(initial=0)) - 1))
    return bytes([kind.itemsize]) + x.astype(kind).tobytes()


def _unpacked(value: pa.Scalar, width: int) -> np.ndarray:
    data = value.as_buffer()
    return np.frombuffer(data, dtype=f"i{data[0]}", offset=1).reshape(-1, width).astype(np.int64)


def _hits(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    columns = [np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
    return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["query_id", "vec_id", "score"])


def build(vectors: DataFrame, width: int, longest: float) -> DataFrame:
    """Pages of the tree: their number, centre, covering radius, ids and vectors.

    ``vectors`` has ``vec_id``, ``vector`` and ``asks``, which tells the queries.
    """
    enough = min(ROUTES, -(-vectors.count() // PAGE))
    routes = [r["vector"] for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(enough).select("vector").collect()]
    centres = _lift(_matrix(pa.array(routes, pa.list_(pa.int64())), width), longest)

    @F.arrow_udf("int")
    def route(column: pa.Array) -> pa.Array:
        return pa.array(_distances(_lift(_matrix(column, width), longest), centres).argmin(axis=1).astype(np.int32))

    routed = vectors.withColumn("route", route("vector")).transform(stored)
    # At most ROUTES rows. A route with many vectors, equal ones too, has many pages.
    sizes = routed.groupBy("route").agg(F.ceil(F.count(F.lit(1)) / PAGE).alias("pages"))
    first = F.sum("pages").over(Window.orderBy("route").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.withColumn("first", F.coalesce(first, F.lit(0)))
    paged = routed.join(F.broadcast(sizes), "route").withColumn("page", F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("pages")))

    def pack(rows: pa.Table) -> pa.Table:
        x = _matrix(rows["vector"].combine_chunks(), width)
        lifted = _lift(x, longest)
        centre = lifted.mean(axis=0)
        radius = float(_distances(lifted, centre[None])[:, 0].max())
        ids, asking = rows["vec_id"].to_numpy(), np.flatnonzero(rows["asks"].to_numpy(zero_copy_only=False))
        # Equal rows are in the same page, and one of them asks for all.
        _, once = np.unique(np.column_stack([ids[asking], x[asking]]), axis=0, return_index=True)
        asks = np.zeros(len(ids), dtype=np.int64)
        asks[asking[once]] = 1
        row = [rows["page"][0].as_py(), centre.tobytes(), radius, ids.tobytes(), _packed(x), asks.tobytes()]
        return pa.table([[v] for v in row], names=["page", "centre", "radius", "ids", "vectors", "asks"])

    return paged.groupBy("page").applyInArrow(pack, "page long, centre binary, radius double, ids binary, vectors binary, asks binary").transform(stored)


def top_k(rows: DataFrame, asks: Column, k: int = 20, scale: int = 64, id_col: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner product for every row where ``asks`` is true.

    Components count as floor(``scale`` * x). Gives ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score``; ties go to the smaller id. A row isn't its own
    result, nor are others with its id. Null ids, null vectors and vectors with
    a null or non-finite component take no part. Missing components of shorter
    vectors count as 0. Repeated rows are results as often as they occur,
    but ask once.
    """
    vectors = rows.select(F.col(id_col).cast("long").alias("vec_id"), scaled(F.col(vector), scale).alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks"))
    vectors = vectors.where("vec_id is not null and vector is not null")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    width, longest = vectors.agg(F.max(F.size("vector")), F.max(square)).first()
    if width is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pages = build(vectors, width, longest)
    def own(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query's best in its own page."""
        for batch in batches:
            for ids, packed, asking in zip(*(batch[c] for c in ("ids", "vectors", "asks"))):
                ids, x, asking = _numbers(ids), _unpacked(packed, width), _numbers(asking) > 0
                if asking.any():
                    yield _hits(list(Leaves(ids, x, longest).search(ids[asking], x[asking], np.full(asking.sum(), _LOWEST), k, longest)))

    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    # Queries of a page are searched together. Their number of hits so far is k at most.
    first = pages.select("ids", "vectors", "asks").mapInArrow(own, _HIT).withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).drop("rank").transform(stored)
    worst = first.groupBy("query_id").agg(F.when(F.count(F.lit(1)) == k, F.min("score")).alias("worst"))

    def askers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The queries and the page that each is in."""
        for batch in batches:
            for page, ids, packed, asks in zip(*(batch[c] for c in ("page", "ids", "vectors", "asks"))):
                asking = _numbers(asks) > 0
                x = _unpacked(packed, width)[asking]
                vector = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * width), pa.array(x.reshape(-1)))
                yield pa.RecordBatch.from_arrays([pa.array(_numbers(ids)[asking]), vector, pa.array(np.full(len(x), page.as_py()))], names=["query_id", "vector", "home"])

    queries = pages.select("page", "ids", "vectors", "asks").mapInArrow(askers, "query_id long, vector array<long>, home long")
    queries = queries.join(worst, "query_id", "left").transform(stored)
    last = pages.agg(F.max("page")).first()[0]
    # Neighbouring pages mostly lie around the same routing vector, so their queries need the same pages.
    block = F.floor(F.col("home") * -(-queries.count() // BLOCK) / (last + 1))

    def bundle(rows: pa.Table) -> pa.Table:
        x = _matrix(rows["vector"].combine_chunks(), width)
        worst = rows["worst"].fill_null(_LOWEST).to_numpy()
        row = [rows["home"].to_numpy().tobytes(), rows["query_id"].to_numpy().tobytes(), _packed(x), worst.astype(np.int64).tobytes()]
        return pa.table([[v] for v in row], names=["homes", "names", "queries", "worst"])

    blocks = queries.groupBy(block.alias("block")).applyInArrow(bundle, "homes binary, names binary, queries binary, worst binary").transform(stored)
    shares = min(last + 1, SHARES)
    everywhere = blocks.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    shared = pages.drop("asks").withColumn("share", F.col("page") % shares)

    def others(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What the other pages have to offer, unless they are too far away."""
        last, leaves = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                names, worst = _numbers(batch["names"][row]), _numbers(batch["worst"][row])
                x, page = _unpacked(batch["queries"][row], width), batch["page"][row].as_py()
                centre = np.frombuffer(batch["centre"][row].as_buffer())
                lifted = np.concatenate([x.astype(np.float64), np.zeros((len(x), 1))], axis=1)
                limit = np.sqrt(np.maximum(0.0, (lifted * lifted).sum(axis=1) + longest - 2.0 * worst)) * (1 + _SLACK) + _SLACK
                near = _distances(lifted, centre[None])[:, 0] - batch["radius"][row].as_py() <= limit
                near &= _numbers(batch["homes"][row]) != page
                if not near.any():
                    continue
                if last != page:
                    last, leaves = page, Leaves(_numbers(batch["ids"][row]), _unpacked(batch["vectors"][row], width), longest)
                yield _hits(list(leaves.search(names[near], x[near], worst[near], k, longest)))

    # The copies are far larger than the stored queries, by whose size Spark would broadcast them. A merge join
    # also meets one page after the other, each with all queries.
    rest = shared.join(everywhere.hint("merge"), "share").mapInArrow(others, _HIT)
    ranked = first.union(rest).withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth one."""
    return top_k(spark.read.parquet(table_path(sf_dir, "embeddings")), F.col("vec_id") % 20 == 0)
