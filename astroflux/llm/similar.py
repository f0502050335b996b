"""Joining documents whose sets of word n-grams are alike, with signatures that no alike pair can miss.

Two sets of Jaccard similarity t or more differ in few elements for their size. So the sets of one band of
sizes are cut along a fixed division of all possible elements into groups of two parts. Alike sets differ in
fewer elements than there are groups times two; in some group they differ in one element at most, and then
one of its parts is the same in both. A set's signatures are, for each group, each way to leave out one part:
alike sets share one, and only sets that share one are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from astroflux.llm.graph import components
from astroflux.llm.storage import discard, stored
from astroflux.llm.words import mix, run_hashes, text_blocks

#: A list of texts is sent to all executors only if it has no more rows than this.
SENT_ROWS = 1_000_000
#: Rows whose signatures or sets leave a task together.
SIGNED_ROWS = 256
#: Bytes of text whose words are hashed at once; working memory is some fifty times that.
SET_BYTES = 1 << 18
#: Signatures are shuffled in so many turns (a power of two), so that only a part of them is on disk at once.
TURNS = 2
#: One in so many elements is looked at first, which tells most sets that are unlike all others.
FIRST_LOOK = 3
#: Numbers of 64 bits in a set's parities.
_PARITIES = 8
_BANDS = [1]
while _BANDS[-1] < 1 << 31:
    _BANDS.append(_BANDS[-1] + max(1, _BANDS[-1] // 2))


@cache
def _division(band: int, percent: int) -> tuple[int, int]:
    """Groups for the sets of a band, and how many of them may have an empty part without need to sign it."""
    small = _BANDS[band + 1] - 1
    differ = (100 - percent) * (small + small * 100 // percent) // (100 + percent)
    needed = differ // 2 + 1
    spare = 2 + needed // 7
    return needed + spare, spare


def signatures(elements: np.ndarray, percent: int) -> np.ndarray:
    """The signatures of a set of hashes; two sets of at least percent similarity share one."""
    size = len(elements)
    if not size:
        return np.zeros(0, np.uint64)
    out = []
    # A set meets smaller ones in their bands, which begin at percent of its own size.
    low = np.searchsorted(_BANDS, -(-size * percent // 100), side="right") - 1
    for band in range(int(low), int(np.searchsorted(_BANDS, size, side="right"))):
        groups, spare = _division(band, percent)
        part = ((elements >> np.uint64(32)) * np.uint64(2 * groups) >> np.uint64(32)).astype(np.int64)
        filled = np.bincount(part, minlength=2 * groups) > 0
        sums = np.zeros(2 * groups, np.uint64)
        np.add.at(sums, part, elements)
        signed = mix(sums + np.arange(2 * groups, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(band))
        empty = groups - np.count_nonzero(filled.reshape(-1, 2).all(axis=1))
        out.append(signed if empty > spare else signed[filled])
    return np.concatenate(out)


def _sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The hashes of each text's distinct runs of so many words, sorted; of all its words if it has fewer."""
    for block in text_blocks(texts, fold_case=True, size=SET_BYTES):
        count = max(0, len(block.codes) - words + 1)
        runs = run_hashes(block.codes, np.arange(count), np.arange(count) + words)
        for low, high in zip(block.words[:-1].tolist(), block.words[1:].tolist(), strict=True):
            if high - low >= words:
                found = np.sort(runs[low : high - words + 1])
                yield found[np.append(True, found[1:] != found[:-1])]
            else:
                yield run_hashes(block.codes, np.array([low]), np.array([high])) if high > low else np.zeros(0, np.uint64)


def _set_key(elements: np.ndarray) -> int | None:
    return int(mix(elements).sum(dtype=np.uint64).astype(np.int64)) if len(elements) else None


def _parities(elements: np.ndarray) -> np.ndarray:
    """For each of some hundred classes of elements, whether a set holds an odd number of them.

    Each element that only one of two sets has changes one bit, so the sets differ in at least as many
    elements as these bits do.
    """
    odd = np.bincount((elements & np.uint64(64 * _PARITIES - 1)).astype(np.int64), minlength=64 * _PARITIES) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _few(rows: DataFrame) -> DataFrame:
    """Rows to join with, sent to all executors if they are not too many."""
    return F.broadcast(rows) if rows.count() <= SENT_ROWS else rows


def _own_elements(sets: DataFrame, one_in: int = 1) -> DataFrame:
    """The elements that one set alone has, cut to 32 bits: node, mark. Only one in so many elements is looked at.

    Elements that are the same in 32 bits count as one, so a set may have more of its own. A set may be given repeatedly.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in (batch.slice(at, SIGNED_ROWS) for batch in batches for at in range(0, len(batch), SIGNED_ROWS)):
            elements = [np.frombuffer(x.as_buffer(), np.uint64) for x in some.column(1)]
            marks = np.concatenate(elements) >> np.uint64(32)
            taken = marks % np.uint64(one_in) == 0
            nodes = np.repeat(some.column(0).to_numpy(), [len(x) for x in elements])
            yield pa.RecordBatch.from_pydict({"node": nodes[taken], "mark": marks[taken].astype(np.uint32).view(np.int32)})

    marks = sets.select("node", "elements").mapInArrow(spread, "node long, mark int")
    return marks.groupBy("mark").agg(F.min("node").alias("node"), F.max("node").alias("last")).where("node = last").select("node", "mark")


def _differences(sets: DataFrame) -> DataFrame:
    """What tells in how many elements two of the sets differ at least: node, size, own, odd.

    own: how many elements no other set has. odd: the parities of the other elements, which any two sets
    differ in on top of that.
    """

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, odd = [], []
            for elements, marks in zip(batch.column(2), batch.column(3), strict=True):
                elements = np.frombuffer(elements.as_buffer(), np.uint64)
                marks = np.asarray(marks.values if marks.is_valid else [], np.int32).view(np.uint32)
                common = elements[~np.isin((elements >> np.uint64(32)).astype(np.uint32), marks)]
                own.append(len(elements) - len(common))
                odd.append(_parities(common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(own, pa.int64()), pa.array(odd, pa.list_(pa.int64()))], names=["node", "size", "own", "odd"])

    own = _own_elements(sets).groupBy("node").agg(F.collect_list("mark").alias("marks"))
    return sets.join(own, "node", "left").select("node", "size", "elements", "marks").mapInArrow(tell, "node long, size long, own long, odd array<long>")


def _may_be_alike(percent: int) -> Column:
    """Whether two sets with these sizes and differences can be at least percent alike."""
    differ = F.col("own") + F.col("other_own") + sum(F.bit_count(F.col("odd")[i].bitwiseXOR(F.col("other_odd")[i])) for i in range(_PARITIES))
    close = 100 * F.least("size", "other_size") >= percent * F.greatest("size", "other_size")
    return close & ((100 + percent) * differ <= (100 - percent) * (F.col("size") + F.col("other_size")))


def _alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose sets are at least percent alike."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]))
                shared = np.count_nonzero(both[1:] == both[:-1])
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    near = pairs.join(sets.toDF("a", "size_a", "set_a"), "a").join(sets.toDF("b", "size_b", "set_b"), "b")
    near = near.where(100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b"))
    return near.select("a", "b", "set_a", "set_b").mapInArrow(compare, "a long, b long")


def similar_groups(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar sets: key, n_shingles, component_id.

    A document's set holds its distinct runs of so many words (A-Z folded), or all its words as one
    run if it has fewer. Documents link when the sets' Jaccard similarity is at least percent / 100;
    component_id is the smallest id that links lead to, the own one included. Every row gets a result.
    Null texts and texts without words have an empty set and link with nothing. Equal sets are
    compared once, whatever the number of their documents. Rows without id may link others but give
    no component_id.
    """
    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def together(ids: pa.Array) -> pa.RecordBatch:
            ends = np.cumsum([0, *map(len, signed)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(signed).view(np.int64)))
            return pa.RecordBatch.from_arrays([ids, pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), lists], names=["id", "node", "size", "signatures"])

        for batch in batches:
            keys, sizes, signed, seen, done = [], [], [], set(), 0
            for elements in _sets(batch.column(1), words):
                keys.append(_set_key(elements))
                sizes.append(len(elements))
                signed.append(np.zeros(0, np.uint64) if keys[-1] in seen else signatures(elements, percent))
                seen.add(keys[-1])
                if len(keys) == SIGNED_ROWS:
                    yield together(batch.column(0).slice(done, len(keys)))
                    done += len(keys)
                    keys, sizes, signed = [], [], []
            if keys:
                yield together(batch.column(0).slice(done))

    signed = stored(rows.mapInArrow(sign, "id long, node long, size long, signatures array<long>"), "signatures")
    same = Window.partitionBy("signature")
    several = F.min("node").over(same) < F.max("node").over(same)
    every = []
    for turn in range(TURNS):
        some = signed.select("node", F.explode("signatures").alias("signature")).where(F.col("signature").bitwiseAND(TURNS - 1) == turn)
        every.append(stored(some.withColumn("several", several).where("several").select("signature", "node").distinct(), "shared-signatures"))
    shared = reduce(DataFrame.union, every)

    signed_rows, signed = signed, stored(signed.select("id", "node", "size"), "sizes")

    # The sets of those that share a signature, from one document each.
    discard(signed_rows)
    wanted = signed.join(shared.select("node").distinct(), "node", "semi").groupBy("node").agg(F.min("id").alias("id"))
    candidates = stored(wanted, "candidates")
    wanted = _few(candidates)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in (batch.slice(at, SIGNED_ROWS) for batch in batches for at in range(0, len(batch), SIGNED_ROWS)):
            nodes = some.column(0).to_pylist()
            found = [(n, len(x), x.tobytes()) for n, x in zip(nodes, _sets(some.column(1), words), strict=True) if _set_key(x) == n]
            yield pa.RecordBatch.from_pydict(dict(zip(("node", "size", "elements"), map(list, zip(*found, strict=True)), strict=True)) if found else {"node": pa.array([], pa.int64()), "size": pa.array([], pa.int64()), "elements": pa.array([], pa.binary())})

    texts = rows.join(wanted, rows["id"].eqNullSafe(wanted["id"])).select("node", "text")
    sets = stored(texts.mapInArrow(gather, "node long, size long, elements binary"), "sets")
    discard(candidates)

    # A set with too many elements that no other has is unlike all others, so it needs no comparison.
    own = _own_elements(sets, FIRST_LOOK).groupBy("node").agg(F.count("*").alias("own"))
    near = sets.select("node", "size").distinct().join(own, "node", "left").where(100 * F.coalesce("own", F.lit(0)) <= (100 - percent) * F.col("size"))
    near = stored(near.select("node"), "near")
    compared = stored(sets.join(_few(near), "node", "semi").dropDuplicates(["node"]), "sets")
    discard(sets, near)
    sets = compared
    known = stored(_differences(sets).where(100 * F.col("own") <= (100 - percent) * F.col("size")), "differences")
    shared = stored(shared.join(_few(known.select("node")), "node", "semi"), "near-signatures")
    discard(*every)
    other_known = known.toDF("b", "other_size", "other_own", "other_odd")

    # First the ends of each signature's nodes against the others; then whatever these links leave apart.
    ends = shared.groupBy("signature").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    first = shared.join(ends, "signature").select("node", F.explode(F.array("low", "high")).alias("end")).where("node != end")
    first = first.select(F.least("node", "end").alias("a"), F.greatest("node", "end").alias("b")).distinct()
    first = first.join(known.withColumnRenamed("node", "a"), "a").join(other_known, "b").where(_may_be_alike(percent))
    first = stored(first.select("a", "b"), "pairs")
    links = stored(_alike(first, sets, percent), "links")
    roots = components(links)
    placed = shared.join(roots, "node", "left").select("signature", "node", F.coalesce("root", "node").alias("root"))
    apart = placed.groupBy("signature").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x < y").select("signature")
    placed = stored(placed.join(apart, "signature", "semi").join(known, "node"), "apart")
    discard(shared)
    other = placed.select("signature", *(F.col(x).alias(y) for x, y in zip(("node", "root", "size", "own", "odd"), ("b", "other_root", "other_size", "other_own", "other_odd"), strict=True)))
    pairs = placed.withColumnRenamed("node", "a").join(other, "signature").where("a < b AND root != other_root").where(_may_be_alike(percent)).select("a", "b").distinct()
    more = stored(_alike(pairs.join(first, ["a", "b"], "anti"), sets, percent), "links")
    discard(placed, first, sets, known)
    if more.count():
        roots = components(roots.union(more))

    groups = signed.select("id", "node", "size").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = groups.where("root IS NOT NULL").groupBy("root").agg(F.min("id").alias("least"))
    return groups.join(least, "root", "left").select(F.col("id").alias(key), F.col("size").alias("n_shingles"), F.coalesce("least", "id").alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word runs are at least 85 % alike."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), words=4, percent=85)
