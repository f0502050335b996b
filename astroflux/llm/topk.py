"""Exact top-k search by inner product, with the threshold algorithm over lists sorted by dimension."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astroflux.llm.vectors import search_blocks, usable


def build_lists(vectors: np.ndarray) -> dict[str, np.ndarray]:
    """For each dimension, the rows from the smallest to the largest component."""
    return {"lists": np.argsort(vectors, axis=0, kind="stable").T.astype(np.int32).ravel()}


def search_lists(shard: dict, ids: np.ndarray, queries: np.ndarray, k: int, step: int = 32):
    """The k best of one shard for each query: (query positions, vector positions, scores).

    Reads all lists side by side, from the end that the query's component favours. A vector not seen
    yet scores at most what the components reached so far would give together; once that is below the
    kth score, no other vector can enter.
    """
    vectors, names = shard["vectors"], shard["ids"]
    lists = shard["lists"].reshape(queries.shape[1], -1)
    n = len(vectors)
    out = []
    for i, query in enumerate(queries):
        down, up = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        seen = names == ids[i]
        rows, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for depth in range(0, n, step):
            end = min(depth + step, n)
            if len(down) + len(up):
                fresh = np.zeros(n, bool)
                fresh[lists[down, n - end : n - depth]] = True
                fresh[lists[up, depth:end]] = True
            else:
                fresh = np.ones(n, bool)
            fresh = np.flatnonzero(fresh & ~seen)
            seen[fresh] = True
            rows = np.append(rows, fresh)
            scores = np.append(scores, vectors[fresh] @ query)
            keep = np.lexsort((names[rows], -scores))[:k]
            rows, scores = rows[keep], scores[keep]
            bound = query[down] @ vectors[lists[down, n - end], down] + query[up] @ vectors[lists[up, end - 1], up]
            if len(rows) == k and bound < scores[-1] or seen.all():
                break
        out.append((np.full(len(rows), i), rows, scores))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int, shard_rows: int = 8192, block_rows: int = 256) -> DataFrame:
    """The k vectors with the highest integer inner product for each query: query_id, rank, vec_id, score.

    vectors, queries: an id and an array of whole numbers each, by position; inner products must fit
    a long. Exact; ties go to the smaller id. Null vectors, empty ones, those with a null component
    and rows without id take no part; zero vectors do. A repeated candidate row counts each time; a
    repeated query id is searched once, with its smallest vector. A query's own id is never among its
    results. Empty tables give an empty result.
    """

    def clean(rows: DataFrame) -> DataFrame:
        key, value = rows.columns[:2]
        rows = rows.select(F.col(key).cast("long").alias("id"), F.col(value).cast("array<long>").alias("vector"))
        return rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull()))

    once = clean(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    return search_blocks(clean(vectors), once, build_lists, search_lists, k, shard_rows, block_rows, "long")


def top_scaled_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 highest integer inner products of every hundredth embedding, components scaled by 1024 and floored."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(usable(F.col("embedding")))
    vectors = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    return top_inner_products(vectors, vectors.where("vec_id % 100 = 0"), k=10)
