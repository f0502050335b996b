"""Finding documents with the same text, by recipes of chunks.

Every text is cut where its own bytes say so, which cuts equal texts alike. A text's recipe lists the
identifiers of its chunks in order, and texts are equal if their recipes are. Identifiers are hashes, which
are verified: every chunk travels once from each batch of rows that holds it, and chunks that share an
identifier are compared byte by byte. Long texts never travel whole, nor do copies within a batch.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astroflux.llm.storage import stored
from astroflux.llm.words import byte_blocks

#: Fewest and most bytes of a chunk, and one place in how many is a cut.
SHORTEST, LONGEST, ONE_IN = 1 << 10, 1 << 16, 1 << 11
#: Bytes of a chunk that decide whether it ends there.
_SEEN = 8
_UPPER = np.zeros(256, np.uint8)
_UPPER[65:91] = 32


def cuts(data: np.ndarray, bounds: np.ndarray) -> Iterator[list[int]]:
    """For each of some texts the places where its chunks begin and end; an empty text is one empty chunk."""
    places: list[int] = []
    if len(data) >= _SEEN:
        seen = np.ndarray(len(data) - _SEEN + 1, "<u8", np.ascontiguousarray(data), strides=(1,))
        marks = seen * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - ONE_IN.bit_length() + 1)
        places = (np.flatnonzero(marks == 0) + _SEEN).tolist()
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        found = [start]
        while end - found[-1] > SHORTEST:
            next_ = bisect_left(places, found[-1] + SHORTEST)
            found.append(min(places[next_] if next_ < len(places) else end, found[-1] + LONGEST, end))
        if found[-1] < end or start == end:
            found.append(end)
        yield found


def _texts(column: pa.Array) -> Iterator[tuple[memoryview, list[int]]]:
    """The bytes around each text, A-Z lower-cased, and its cuts among them."""
    for _, data, bounds in byte_blocks(column):
        data = data + _UPPER[data]
        view = memoryview(data)
        for found in cuts(data, bounds):
            yield view, found


def _identifier(chunk: memoryview, width: int) -> bytes:
    return hashlib.blake2b(chunk, digest_size=width).digest()


def _verified(texts: DataFrame, width: int) -> bool:
    """Whether no two different chunks share an identifier of so many bytes."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {view[a:b].tobytes() for view, places in _texts(batch.column(0)) for a, b in zip(places[:-1], places[1:], strict=True)}
            content = list(found)
            yield pa.RecordBatch.from_pydict({"id": pa.array([_identifier(x, width) for x in content], pa.binary()), "content": pa.array(content, pa.binary())})

    # Dealt by identifier, then told apart by content, so that nothing is dealt twice.
    distinct = texts.mapInArrow(chunks, "id binary, content binary").repartition("id").distinct()
    return distinct.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").isEmpty()


def exact_groups(documents: DataFrame, key: str = "doc_id", text: str = "text", width: int = 8) -> DataFrame:
    """Groups of rows whose texts are equal once A-Z are lower-cased: key, keep_id, group_size, kept, text_sha256.

    Of a group the row with the largest key stays (kept), whose key is keep_id; of repeated rows exactly one
    stays, and a null key stays only if there is no other. A null text counts as an empty one. text_sha256 is
    that of the lower-cased text in UTF-8. width: bytes of a chunk's identifier; should two chunks share
    one, it is doubled and all texts are read again. An empty table gives an empty one; other columns
    do not matter.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    while not _verified(rows.select("text"), width):
        width *= 2

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            recipes, sums = [], []
            for view, places in _texts(batch.column(1)):
                recipes.append(b"".join([_identifier(view[a:b], width) for a, b in zip(places[:-1], places[1:], strict=True)]))
                sums.append(hashlib.sha256(view[places[0] : places[-1]]).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(recipes, pa.binary()), pa.array(sums, pa.string())], names=["key", "recipe", "text_sha256"])

    recipes = rows.mapInArrow(read, f"key {kind}, recipe binary, text_sha256 string")
    recipes = stored(recipes.withColumn("row", F.monotonically_increasing_id()), "recipes")
    groups = recipes.groupBy("recipe").agg(F.max(F.struct("key", "row")).alias("last"), F.count("*").alias("group_size"))
    groups = stored(groups.where("group_size > 1"), "equal-texts")
    found = recipes.join(groups, "recipe", "left")
    return found.select(
        F.col("key").alias(key),
        F.when(F.col("last").isNull(), F.col("key")).otherwise(F.col("last.key")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("last.row") == F.col("row"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of those with the same text."""
    return exact_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
