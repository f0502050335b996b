"""Removing long passages that an earlier document already holds.

Seed and extend. The seeds are winnowed anchors: of all runs of ANCHOR words in a window the one with the
smallest hash, so that equal windows always share their anchor. Around every anchor the windows that chose
it form one stretch of text. Stretches are matched on their anchor first; one whose whole surroundings
equal those of an earlier document is a repeat from end to end. Only where surroundings differ is the match
extended word by word to both sides, by comparing the windows around the anchor. Touching repeated windows
join into maximal repeats. All matching is grouping by hashes, never pairing the members of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from astroflux.llm.storage import stored
from astroflux.llm.words import TextBlock, mix, run_hashes, text_blocks

WINDOW = 50


def anchors(codes: np.ndarray, ends: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The stretches of some texts: first window, last window, anchor place and anchor hash.

    codes: a hash for each word; ends: for each text, where its words end among them. Windows are
    numbered by their first word, and every window lies in one stretch.
    """
    size = window // 2
    runs = len(codes) - size + 1
    count = len(codes) - window + 1
    empty = np.zeros(0, np.int64)
    if count <= 0:
        return empty, empty, empty, empty.astype(np.uint64)
    at = np.arange(runs)
    hashes = run_hashes(codes, at, at + size)
    # Sliding minimum by doubling; the place rides in the low bits of a second array so that ties take the first run.
    span = window - size + 1
    best, place, width = hashes, at, 1
    while width < span:
        step = min(width, span - width)
        other, n = best[step:], len(best) - step
        later = other < best[:n]
        best, place, width = np.where(later, other, best[:n]), np.where(later, place[step:], place[:n]), width + step
    owner = np.searchsorted(ends, at[:count], side="right")
    whole = at[:count] + window <= ends[owner]
    windows = at[:count][whole]
    if not len(windows):
        return empty, empty, empty, empty.astype(np.uint64)
    chosen, owner = place[windows], owner[windows]
    new = np.append(True, (chosen[1:] != chosen[:-1]) | (owner[1:] != owner[:-1]))
    first = windows[new]
    last = windows[np.append(np.flatnonzero(new)[1:] - 1, len(windows) - 1)]
    return first, last, chosen[new], hashes[chosen[new]]


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _text_key(block: TextBlock) -> np.ndarray:
    """A hash of each text's words, to tell apart rows that share an id."""
    return _signed(run_hashes(block.codes, block.words[:-1], block.words[1:]))


def _known_repeats(ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Marks stretches that equal one of a smaller id among those at hand."""
    order = np.lexsort((ids, keys))
    new = np.append(True, keys[order][1:] != keys[order][:-1])[: len(ids)]
    least = ids[order][new][np.cumsum(new) - 1]
    known = np.empty(len(ids), bool)
    known[order] = ids[order] > least
    return known


def _earliest(rows: DataFrame, *same: str) -> DataFrame:
    return rows.withColumn("earliest", F.min("id").over(Window.partitionBy(*same)))


def repeated_windows(rows: DataFrame, window: int = WINDOW) -> DataFrame:
    """Ranges of windows whose words also start in a document with a smaller id: id, text_key, first, last.

    rows: id (long) and text. Range ends are word numbers, both included.
    """

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).to_numpy(zero_copy_only=False)
            parts = []
            for block in text_blocks(batch.column(1)):
                first, last, place, anchor = anchors(block.codes, block.words[1:], window)
                text = np.searchsorted(block.words, first, side="right") - 1
                around = mix(run_hashes(block.codes, first, last + window) + (place - first).astype(np.uint64))
                begin = block.words[text]
                parts.append((names[block.first + text], _text_key(block)[text], _signed(anchor), _signed(around), first - begin, last - begin))
            if not parts:
                continue
            ids, keys, anchor, around, first, last = (np.concatenate(x) for x in zip(*parts, strict=True))
            # A passage that many documents share leaves this task once; its other copies are settled here.
            known = _known_repeats(ids, anchor ^ around)
            anchor[known] = _signed(mix((ids[known] ^ keys[known] ^ first[known]).astype(np.uint64)))
            yield pa.RecordBatch.from_pydict(
                {"id": ids, "text_key": keys, "anchor": anchor, "around": around, "first": first.astype(np.int32), "last": last.astype(np.int32), "known": known}
            )

    schema = "id long, text_key long, anchor long, around long, first int, last int, known boolean"
    same_anchor = Window.partitionBy("anchor")
    found = _earliest(rows.mapInArrow(stretches, schema).repartition("anchor"), "anchor", "around")
    found = found.withColumn("differ", F.min("around").over(same_anchor) != F.max("around").over(same_anchor))
    repeated = (F.col("earliest") < F.col("id")) | F.col("known")
    found = stored(found.select("*", repeated.alias("repeated")).where("repeated OR differ"), "stretches")
    whole = found.where("repeated").select("id", "text_key", "first", "last")

    # What is left differs somewhere around its anchor from all earlier stretches: compare window by window.
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("id").to_numpy(zero_copy_only=False)
            open_ = batch.column("open")
            starts, open_ = open_.offsets.to_numpy() - open_.offsets[0].as_py(), open_.flatten()
            wanted, anchor, first, last = (open_.field(x).to_numpy() for x in ("text_key", "anchor", "first", "last"))
            for block in text_blocks(batch.column("text")):
                low, high = starts[block.first], starts[block.first + len(block)]
                text = np.repeat(np.arange(len(block)), np.diff(starts[block.first : block.first + len(block) + 1]))
                keys = _text_key(block)
                mine = np.flatnonzero(wanted[low:high] == keys[text])
                text, own = text[mine], mine + low
                sizes = last[own] - first[own] + 1
                at = np.repeat(first[own] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                text = np.repeat(text, sizes)
                begin = at + block.words[text]
                words = run_hashes(block.codes, begin, begin + window)
                yield pa.RecordBatch.from_pydict(
                    {"id": names[block.first + text], "text_key": keys[text], "anchor": np.repeat(anchor[own], sizes), "words": _signed(words), "at": at.astype(np.int32)}
                )

    open_ = found.where("NOT repeated").groupBy("id").agg(F.collect_set(F.struct("text_key", "anchor", "first", "last")).alias("open"))
    windows = rows.join(open_, "id").select("id", "text", "open").mapInArrow(extend, "id long, text_key long, anchor long, words long, at int")
    single = _earliest(windows, "anchor", "words").where("earliest < id")
    return whole.unionByName(single.select("id", "text_key", F.col("at").alias("first"), F.col("at").alias("last")))


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Cuts every passage of at least window words that a document with a smaller id also holds.

    Returns all rows and columns, the text without its repeated words and the white space before
    them, and n_words and n_removed (replacing columns of those names). A word goes when some window
    of that many consecutive words around it also occurs in a document with a smaller id; this is
    judged on the texts as given, so the document with the smallest id keeps the passage. Repeats
    within one document stay. Null texts stay null and have no words; rows without id come after all
    others and do not repeat one another, nor do rows that share an id. Other columns pass through
    unchanged, whatever their names; an empty table gives an empty one.
    """
    rest = documents.drop("n_words", "n_removed")
    kept = rest.columns
    name = F.coalesce(F.col(key).cast("long"), F.lit(2**63 - 1))
    rows = rest.select(name.alias("id"), F.col(text).cast("string").alias("text"))
    ranges = repeated_windows(rows, window).groupBy("id").agg(F.collect_set(F.struct("text_key", "first", "last")).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ranges = batch.column(kept.index(text)), batch.column(len(kept))
            out, counts, removed = [], [], []
            for block in text_blocks(texts):
                n = np.diff(block.words)
                gone = np.zeros(len(block.codes) + 1, np.int32)
                mine = ranges.slice(block.first, len(block))
                if mine.null_count < len(block):
                    text_of = np.repeat(np.arange(len(block)), np.asarray(pc.fill_null(pc.list_value_length(mine), 0)))
                    items = mine.flatten()
                    own = items.field("text_key").to_numpy() == _text_key(block)[text_of]
                    begin = block.words[text_of[own]]
                    np.add.at(gone, begin + items.field("first").to_numpy()[own], 1)
                    np.add.at(gone, begin + items.field("last").to_numpy()[own] + window, -1)
                gone = np.cumsum(gone[:-1]) > 0
                keep = np.ones(len(block.data), bool)
                if gone.any():
                    heads = block.words[:-1][n > 0]
                    before = np.append(0, block.ends[:-1])
                    before[heads] = block.bounds[:-1][n > 0]
                    marks = np.zeros(len(block.data) + 1, np.int32)
                    np.add.at(marks, before[gone], 1)
                    np.add.at(marks, block.ends[gone], -1)
                    keep = np.cumsum(marks[:-1]) == 0
                places = np.append(0, np.cumsum(keep))[block.bounds].astype(np.int32)
                out.append(pa.Array.from_buffers(pa.string(), len(block), [None, pa.py_buffer(places), pa.py_buffer(block.data[keep])]))
                counts.append(n)
                removed.append(np.diff(np.append(0, np.cumsum(gone))[block.words]))
            new = pc.if_else(texts.is_null(), pa.scalar(None, pa.string()), pa.chunked_array(out, pa.string()).combine_chunks())
            columns = [new if x == text else batch.column(i) for i, x in enumerate(kept)]
            numbers = [pa.array(np.concatenate(x or [np.zeros(0)]).astype(np.int64)) for x in (counts, removed)]
            yield pa.RecordBatch.from_arrays([*columns, *numbers], names=[*kept, "n_words", "n_removed"])

    # The columns travel by place, so that none of their names can clash with those of the join.
    places = [f"column_{i}" for i in range(len(kept))]
    joined = rest.select(name.alias("id"), "*").toDF("id", *places).join(ranges, "id", "left").select(*places, "ranges")
    return joined.mapInArrow(cut, rest.selectExpr("*", "0L AS n_words", "0L AS n_removed").schema)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words or more that an earlier one holds."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(documents).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
