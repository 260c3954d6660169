"""Approximate nearest neighbours with learned partitions.

On a bounded sample, the graph of nearest neighbours is cut into balanced
partitions with few edges between them, and a small classifier learns from a
vector in which partitions its neighbours lie. Every vector is then stored in
its most probable partition; a query searches its most probable ones, as many
as the sample needed for the wanted recall, and ranks their vectors by exact
distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that one task compares with a block of queries.
BLOCK = 20_000
_CHUNK = 256


@dataclass(frozen=True)
class Router:
    """A one-layer network from vectors to partition probabilities, and the probability mass to search."""

    centre: np.ndarray
    hidden: np.ndarray
    shift: np.ndarray
    out: np.ndarray
    bias: np.ndarray
    mass: float

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        """The partitions' probabilities for each vector."""
        x = np.maximum((vectors - self.centre) @ self.hidden + self.shift, 0) @ self.out + self.bias
        x = np.exp(x - x.max(axis=1, keepdims=True))
        return x / x.sum(axis=1, keepdims=True)


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest other rows of each row, by brute force in blocks."""
    norms, found = (vectors**2).sum(axis=1), np.zeros((len(vectors), k), np.int64)
    for lo in range(0, len(vectors), _CHUNK):
        rows = np.arange(lo, min(lo + _CHUNK, len(vectors)))
        d = norms - 2 * vectors[rows] @ vectors.T
        d[np.arange(len(rows)), rows] = np.inf
        found[rows] = np.argpartition(d, k - 1, axis=1)[:, :k]
    return found


def balanced_partitions(graph: np.ndarray, vectors: np.ndarray, parts: int, slack: float = 1.1, turns: int = 20) -> np.ndarray:
    """Cut a neighbour graph into ``parts`` of nearly equal size with few edges between them.

    Starts from halving the vectors along their widest direction again and
    again, then moves vertices to the part that holds most of their
    neighbours, best gains first, while that part has room.
    """
    part = np.zeros(len(vectors), np.int64)
    stack, label = [(np.arange(len(vectors)), parts)], 0
    while stack:
        rows, n = stack.pop()
        if n == 1 or len(rows) < 2:
            part[rows] = label
            label += 1
            continue
        held = vectors[rows] - vectors[rows].mean(axis=0)
        axis = np.linalg.eigh(held.T @ held)[1][:, -1]
        order, cut = np.argsort(held @ axis, kind="stable"), len(rows) * (n // 2) // n
        stack += [(rows[order[:cut]], n // 2), (rows[order[cut:]], n - n // 2)]
    source, target = np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()
    room = int(np.ceil(slack * len(vectors) / parts))
    for _ in range(turns):
        held = np.zeros((len(vectors), parts))
        np.add.at(held, (source, part[target]), 1)
        np.add.at(held, (target, part[source]), 1)
        best = held.argmax(axis=1)
        gain = held[np.arange(len(held)), best] - held[np.arange(len(held)), part]
        sizes, moved = np.bincount(part, minlength=parts), 0
        for v in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            if sizes[best[v]] < room:
                sizes[best[v]] += 1
                sizes[part[v]] -= 1
                part[v] = best[v]
                moved += 1
        if moved < len(vectors) // 500:
            break
    return part


def train_router(vectors: np.ndarray, parts: int = 16, k: int = 10, recall: float = 0.95, width: int = 128, epochs: int = 30) -> Router:
    """Partition the sample's neighbour graph and learn to predict where neighbours lie.

    A quarter of the sample isn't trained on; on it, the least mass of probability is
    found whose partitions hold ``recall`` of the true neighbours.
    """
    random, (n, dim) = np.random.default_rng(3), vectors.shape
    centre = vectors.mean(axis=0) if n else np.zeros(dim)
    if n < 40 * parts:  # too few to cut: one partition, searched whole
        return Router(centre, np.zeros((dim, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1), 1.0)
    graph = neighbour_graph(vectors, k)
    part = balanced_partitions(graph, vectors, parts)
    wanted = np.zeros((n, parts))
    np.add.at(wanted, (np.repeat(np.arange(n), k), part[graph].ravel()), 1 / k)
    x, scale = vectors - centre, 1 / max(float(vectors.std()), 1e-12)
    order = random.permutation(n)
    held, order = order[: n // 4], order[n // 4 :]
    layers = [random.normal(0, (2 / dim) ** 0.5, (dim, width)) * scale, np.zeros(width), random.normal(0, 0.05, (width, parts)), np.zeros(parts)]
    first, second, step = [np.zeros_like(a) for a in layers], [np.zeros_like(a) for a in layers], 0
    rates = [0.002 * scale, 0.002, 0.002, 0.002]
    for _ in range(epochs):
        random.shuffle(order)
        for lo in range(0, len(order), 128):
            rows, step = order[lo : lo + 128], step + 1
            h = np.maximum(x[rows] @ layers[0] + layers[1], 0)
            y = h @ layers[2] + layers[3]
            y = np.exp(y - y.max(axis=1, keepdims=True))
            error = (y / y.sum(axis=1, keepdims=True) - wanted[rows]) / len(rows)
            back = (error @ layers[2].T) * (h > 0)
            for i, g in enumerate((x[rows].T @ back, back.sum(axis=0), h.T @ error, error.sum(axis=0))):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                layers[i] -= rates[i] * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-12)
    router = Router(centre, *layers, 1.0)
    # Vectors are stored where the classifier puts them, so recall is measured on that.
    p = router.probabilities(vectors)
    stored = p.argmax(axis=1)
    ranks = np.argsort(np.argsort(-p[held], axis=1, kind="stable"), axis=1)
    before = np.cumsum(-np.sort(-p[held], axis=1), axis=1) - -np.sort(-p[held], axis=1)
    needed = np.take_along_axis(before, np.take_along_axis(ranks, stored[graph[held]], axis=1), axis=1)
    return Router(centre, *layers, float(np.quantile(needed, recall)) + 1e-9)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) as doubles, without NULL, zero or non-finite vectors or rows without an id."""
    x = F.col("embedding").cast("array<double>")
    return (
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("vector"))
        .filter("vec_id is not null and vector is not null")
        .filter(F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("vector", lambda v: v != 0))
    )


def fit(vectors: DataFrame, sample: int = 8192, parts: int = 16) -> Router:
    """Train on at most ``sample`` usable vectors, taken in the order of a hash of their ids."""
    rows = usable_vectors(vectors).orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vector").collect()
    size = len(rows[0][0]) if rows else 1
    return train_router(np.array([r[0] for r in rows if len(r[0]) == size], np.float64).reshape(-1, size), parts)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = pa.concat_arrays(flat.chunks) if isinstance(flat, pa.ChunkedArray) else flat
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _closest(q: np.ndarray, q_ids: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest rows of ``x`` for each query, ties to the smaller id: places of query and row, and distance.

    A fast product finds them up to its rounding error. All rows within that
    error of the k-th are measured exactly, however many tie.
    """
    norms, own = (x**2).sum(axis=1), (q**2).sum(axis=1)
    rough = norms - 2 * q @ x.T
    rough[ids == q_ids[:, None]] = np.inf
    last = np.partition(rough, k - 1, axis=1)[:, k - 1] if k < len(x) else np.full(len(q), np.inf)
    error = 8 * (x.shape[1] + 4) * np.finfo(np.float64).eps * (norms.max() + own)
    row, near = np.nonzero((rough <= (last + error)[:, None]) & (rough < np.inf))
    exact = np.zeros(len(row))
    for lo in range(0, len(row), BLOCK):
        part = slice(lo, lo + BLOCK)
        exact[part] = np.sqrt(((x[near[part]] - q[row[part]]) ** 2).sum(axis=1))
    order = np.lexsort((ids[near], exact, row))
    row, near, exact = row[order], near[order], exact[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], near[first], exact[first]


def nearest(queries: DataFrame, vectors: DataFrame, router: Router, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors found for each query: query_id, rank (from 1), vec_id, score (Euclidean distance).

    Both tables have vec_id and embedding. A query's own id is no result; ties
    go to the smaller id, and rows alike in id and vector count once. Unusable
    vectors, and those of another length than the router's, take no part.
    """
    dim = len(router.centre)
    stored = usable_vectors(vectors).filter(F.size("vector") == dim)
    # Of equal vectors only the smallest ids can be among the k nearest.
    same = Window.partitionBy("vector").orderBy("vec_id")
    stored = stored.distinct().withColumn("_n", F.row_number().over(same)).filter(F.col("_n") <= k + 1).drop("_n")

    def route(all_: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                if not len(b):
                    continue
                p = router.probabilities(_matrix(b.column(1)))
                order = np.argsort(-p, axis=1, kind="stable")
                sorted_ = np.take_along_axis(p, order, axis=1)
                chosen = (np.cumsum(sorted_, axis=1) - sorted_ <= router.mass) if all_ else np.arange(p.shape[1])[None, :] == np.zeros((len(p), 1))
                row, place = np.nonzero(chosen)
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(pa.array(row)) for c in b.columns), pa.array(order[row, place].astype(np.int32))], names=["vec_id", "vector", "part"]
                )

        return run

    schema = "vec_id long, vector array<double>, part int"
    stored = stored.mapInArrow(route(False), schema)
    sizes = {r["part"]: r["n"] for r in stored.groupBy("part").agg(F.count("*").alias("n")).collect()}
    blocks = F.element_at(F.create_map(*(F.lit(x) for p, n in {**{-1: 1}, **sizes}.items() for x in (p, -(-n // BLOCK)))), F.col("part"))
    asked = usable_vectors(queries).filter(F.size("vector") == dim).distinct().mapInArrow(route(True), schema)
    asked = asked.filter(blocks.isNotNull()).withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
    stored = stored.withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks).cast("int"))

    def search(ask: pa.Table, held: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if ask.num_rows and held.num_rows:
            q, x, q_ids, ids = _matrix(ask["vector"]), _matrix(held["vector"]), ask["vec_id"].to_numpy(), held["vec_id"].to_numpy()
            most = k + len(ids) - len(np.unique(ids))  # an id with several vectors counts once in the end
            for lo in range(0, len(q), _CHUNK):
                row, near, score = _closest(q[lo : lo + _CHUNK], q_ids[lo : lo + _CHUNK], x, ids, most)
                found.append((q_ids[lo + row], ids[near], score))
        columns = [np.concatenate([f[i] for f in found]) if found else np.zeros(0, t) for i, t in enumerate((np.int64, np.int64, np.float64))]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    hits = asked.groupBy("part", "block").cogroup(stored.groupBy("part", "block")).applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    hits = hits.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    return hits.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
