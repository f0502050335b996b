"""Nearest neighbours by inner product, through vantage-point trees over shards of the vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astroflux.llm.vectors import search_blocks, usable

LEAF = 128
#: So many pairs of a query and a vector are scored at once.
PAIRS = 512


def _lifted(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """One more component makes all vectors equally long: the largest inner product is then the smallest distance."""
    squares = np.einsum("ij,ij->i", vectors, vectors)
    top = float(squares.max(initial=0.0))
    return np.column_stack([vectors, np.sqrt(np.maximum(top - squares, 0.0))]), top


def build_tree(vectors: np.ndarray) -> dict[str, np.ndarray]:
    """A vantage-point tree over the rows of a matrix.

    order: the rows, so that a node is a range of it, its vantage point first, then the near half,
    then the far half. bounds: for each vantage point's place, the largest distance in the near half
    and the smallest in the far half.
    """
    points, _ = _lifted(vectors)
    order = np.arange(len(points))
    bounds = np.zeros((len(points), 2))
    nodes = [(0, len(points))]
    while nodes:
        low, high = nodes.pop()
        if high - low <= LEAF:
            continue
        centre = points[order[low:high]].mean(axis=0)
        far = low + int(np.argmax(((points[order[low:high]] - centre) ** 2).sum(axis=1)))
        order[[low, far]] = order[[far, low]]
        distances = np.sqrt(((points[order[low + 1 : high]] - points[order[low]]) ** 2).sum(axis=1))
        sort = np.argsort(distances, kind="stable")
        order[low + 1 : high] = order[low + 1 : high][sort]
        half = (high - low - 1) // 2
        bounds[low] = distances[sort[half - 1]], distances[sort[half]]
        middle = low + 1 + half
        nodes += [(low + 1, middle), (middle, high)]
    return {"order": order, "bounds": bounds.ravel()}


def search_tree(shard: dict, ids: np.ndarray, queries: np.ndarray, k: int, relax: float = 1.0):
    """The k nearest of one shard for each query: (query positions, vector positions, scores).

    Each query first goes down to the leaf it lies in, which shows how good its results are at least.
    All queries then pass through the tree together, so a node is visited once, by those that can
    still find something there.
    """
    vectors, order, edges = shard["vectors"], shard["order"], shard["bounds"].reshape(-1, 2)
    squares = np.einsum("ij,ij->i", vectors, vectors)
    top = squares.max(initial=0.0)
    slack = 1e-9 * (1.0 + top)
    lengths = np.einsum("ij,ij->i", queries, queries)
    # matrix products round differently from place to place: they choose candidates, which are then scored alike
    rounding = 1e-9 * np.sqrt(lengths * top)
    scores = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), -1)
    least = np.full(len(queries), -np.inf)
    names = np.append(shard["ids"], np.iinfo(np.int64).max)

    def products(active: np.ndarray, rows: np.ndarray) -> np.ndarray:
        got = queries[active] @ vectors[rows].T
        got[ids[active][:, None] == names[rows]] = -np.inf
        return got

    def estimate(active: np.ndarray, rows: np.ndarray) -> None:
        if len(rows) >= k:
            least[active] = np.partition(products(active, rows), -k, axis=1)[:, -k] - rounding[active]

    def offer(active: np.ndarray, rows: np.ndarray) -> None:
        got = products(active, rows)
        of, at = np.nonzero((got >= (least - rounding)[active][:, None]) & (got > -np.inf))
        if not len(of):
            return
        of, at = active[of], rows[at]
        exact = [np.einsum("ij,ij->i", queries[of[i : i + PAIRS]], vectors[at[i : i + PAIRS]]) for i in range(0, len(of), PAIRS)]
        # a row for each of these queries: its list, then its candidates
        changed, first, row, count = np.unique(of, return_index=True, return_inverse=True, return_counts=True)
        more = row, np.arange(len(of)) - first[row]
        width = len(changed), count.max()
        new_scores, new_rows = np.full(width, -np.inf), np.full(width, -1)
        new_scores[more], new_rows[more] = np.concatenate(exact), at
        all_scores, all_rows = np.hstack([scores[changed], new_scores]), np.hstack([found[changed], new_rows])
        keep = np.lexsort((names[all_rows], -all_scores), axis=-1)[:, :k]
        scores[changed], found[changed] = np.take_along_axis(all_scores, keep, 1), np.take_along_axis(all_rows, keep, 1)
        least[changed] = np.maximum(least[changed], scores[changed, -1])

    def reach(active: np.ndarray) -> np.ndarray:
        """The distance within which a vector would still enter each query's list."""
        with np.errstate(invalid="ignore"):
            return np.sqrt(np.maximum(lengths[active] + top - 2 * least[active], 0.0))

    def visit(low: int, high: int, active: np.ndarray, down: bool) -> None:
        if not len(active):
            return
        if high - low <= LEAF:
            (estimate if down else offer)(active, order[low:high])
            return
        inner = queries[active] @ vectors[order[low]]
        distance = np.sqrt(np.maximum(lengths[active] + top - 2 * inner, 0.0))
        near_edge, far_edge = edges[low]
        middle = low + 1 + (high - low - 1) // 2
        inside = distance <= (near_edge + far_edge) / 2
        if down:
            visit(low + 1, middle, active[inside], down)
            visit(middle, high, active[~inside], down)
            return
        offer(active, order[low : low + 1])
        visit(low + 1, middle, active[inside | (relax * (distance - near_edge) <= reach(active) + slack)], down)
        visit(middle, high, active[~inside | (relax * (far_edge - distance) <= reach(active) + slack)], down)

    for down in (True, False):
        visit(0, len(order), np.arange(len(queries)), down)
    of, place = np.nonzero(found >= 0)
    return of, found[of, place], scores[of, place]


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, relax: float = 1.0, shard_rows: int = 8192, block_rows: int = 1024
) -> DataFrame:
    """The k vectors with the largest inner product for each query: query_id, rank, vec_id, score.

    vectors, queries: an id and an array column each, by position. A branch of a shard's tree is left
    out when relax times the distance to it exceeds the distance of the kth vector found so far: 1
    searches exactly, larger factors skip more and may miss some. Scores are inner products in double
    precision; ties go to the smaller id. Vectors that are null, empty or zero, or hold a null or
    non-finite component, take no part, neither do null ids. A repeated candidate row counts each
    time; a repeated query id is searched once, with its smallest vector. A query's own id is never
    among its results. Empty tables give an empty result.
    """

    def clean(rows: DataFrame) -> DataFrame:
        key, value = rows.columns[:2]
        rows = rows.select(F.col(key).cast("long").alias("id"), F.col(value).cast("array<double>").alias("vector"))
        return rows.where(F.col("id").isNotNull() & usable(F.col("vector"), allow_zero=False))

    def search(shard, ids, block, k):
        return search_tree(shard, ids, block, k, relax)

    once = clean(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    return search_blocks(clean(vectors), once, build_tree, search, k, shard_rows, block_rows, "double")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth embedding."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)
