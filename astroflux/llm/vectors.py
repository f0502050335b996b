"""Vectors in shards and queries in blocks: the ground shared by the vector searches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from astroflux.llm.storage import stored

#: Shards are searched in at most so many places side by side.
PLACES = 256
#: About so many blocks of queries are held by a task at once.
HELD_BLOCKS = 512

Search = Callable[[dict, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vector: Column, allow_zero: bool = True) -> Column:
    """True for vectors with components, all of them finite numbers (and not all zero, unless allowed)."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    good = vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, number)
    return F.coalesce(good if allow_zero else good & F.exists(vector, lambda x: x != 0), F.lit(False))


def _packed(name: str, rows: int, build: Callable[[np.ndarray], dict[str, np.ndarray]]) -> Callable:
    """Packs (id, vector) rows of one task into rows of at most so many vectors: ids, matrix, and what build adds."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def flush(dims: int) -> pa.RecordBatch:
            ids, vectors = (np.concatenate(x) for x in zip(*waiting.pop(dims), strict=True))
            parts = {"ids": ids, "vectors": vectors} | build(vectors)
            return pa.RecordBatch.from_pydict({"dims": pa.array([dims], pa.int32())} | {f"{name}_{k}": pa.array([v.tobytes()], pa.binary()) for k, v in parts.items()})

        for batch in batches:
            vectors = batch.column(1)
            lengths = np.diff(vectors.offsets.to_numpy())
            values = vectors.flatten().to_numpy(zero_copy_only=False)
            starts = np.cumsum(lengths) - lengths
            for dims in np.unique(lengths):
                at = np.flatnonzero(lengths == dims)
                matrix = values[starts[at][:, None] + np.arange(dims)]
                ids = batch.column(0).to_numpy(zero_copy_only=False)[at]
                while len(ids):
                    room = rows - sum(len(x) for x, _ in waiting.get(int(dims), []))
                    waiting.setdefault(int(dims), []).append((ids[:room], matrix[:room]))
                    ids, matrix = ids[room:], matrix[room:]
                    if sum(len(x) for x, _ in waiting[int(dims)]) == rows:
                        yield flush(int(dims))
        for dims in list(waiting):
            yield flush(dims)

    return pack


def search_blocks(
    vectors: DataFrame,
    queries: DataFrame,
    build: Callable[[np.ndarray], dict[str, np.ndarray]],
    search: Search,
    k: int,
    shard_rows: int,
    block_rows: int,
    score_type: str,
) -> DataFrame:
    """The k best candidates of every query: query_id, rank, vec_id, score.

    vectors and queries: two columns each, a long id and an array of components (long or double,
    all usable). Every task packs the vectors it reads into shards and indexes them by build; each
    block of queries then meets each shard, and search returns the best of one shard for one block
    as (query positions, vector positions, scores). Rows with a query's own id are no candidates for
    it. Vectors meet queries of their own length only. A hot id or vector spreads over shards like
    any other row.
    """
    kind = np.int64 if score_type == "long" else np.float64
    parts = {"ids": np.int64, "vectors": kind} | {key: value.dtype for key, value in build(np.zeros((2, 1), kind)).items()}

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                cell = lambda name, kind, i=i: np.frombuffer(batch.column(name)[i].as_buffer(), kind)
                dims = batch.column("dims")[i].as_py()
                shard = {key: cell(f"shard_{key}", kind) for key, kind in parts.items()}
                shard["vectors"] = shard["vectors"].reshape(-1, dims)
                ids = cell("block_ids", np.int64)
                of, at, scores = search(shard, ids, cell("block_vectors", kind).reshape(-1, dims), k)
                yield pa.RecordBatch.from_pydict({"query_id": ids[of], "vec_id": shard["ids"][at], "score": scores.astype(kind)})

    shard_schema = "dims int, " + ", ".join(f"shard_{key} binary" for key in parts)
    shards = stored(vectors.mapInArrow(_packed("shard", shard_rows, build), shard_schema), "vector-shards")
    blocks = queries.mapInArrow(_packed("block", block_rows, lambda _: {}), "dims int, block_ids binary, block_vectors binary")
    blocks = stored(blocks, "query-blocks").withColumnRenamed("dims", "block_dims")
    # Every block meets every shard. Blocks are copied to each place, so there are at most PLACES; a task holds the blocks
    # of one part while it reads the shards, so large query sets are parted. The copies are too many to be broadcast.
    places = min(max(1, shards.count()), PLACES)
    parts_of_blocks = max(1, -(-blocks.count() // HELD_BLOCKS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    shards = shards.withColumn("place", F.pmod(F.xxhash64("shard_ids"), F.lit(places)).cast("int")).withColumn("part", every(parts_of_blocks))
    blocks = blocks.withColumn("part", F.pmod(F.xxhash64("block_ids"), F.lit(parts_of_blocks)).cast("int")).withColumn("place", every(places))
    found = (
        shards.join(blocks.hint("merge"), ["place", "part"])
        .where("dims = block_dims")
        .mapInArrow(meet, f"query_id long, vec_id long, score {score_type}")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
