"""Scoring texts with a probabilistic suffix tree, beside a plain word-frequency baseline.

A text is read as its lower-case words (A-Z folded) with one blank between them and an end mark, byte by
byte. The tree keeps a context of up to DEPTH preceding bytes when it is frequent and when what follows
it differs from what follows its own longest kept suffix. The next byte is predicted from the longest kept
suffix of what precedes it, smoothed by the shorter ones.

The tree grows with the corpus, so it is a stored table. Contexts that end in the same NEAR bytes, and all that
is asked about them, meet in one task; the few shorter ones are known to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from astroflux.llm.storage import stored
from astroflux.llm.words import TextBlock, text_blocks

DEPTH = 6
NEAR = 3
#: A context seen only once says nothing about what follows it as a rule.
LEAST = 2
#: Nats that a context must save over all its occurrences, for each byte that can follow it.
GAIN = 1.0
#: Words of at least this share of all tokens are looked up in memory, at most 1 / FREQUENT of them.
FREQUENT = 5e-7
#: The same for runs of bytes, by their share of all positions.
FREQUENT_RUNS = 1e-7
#: Bytes of text scored at once; working memory is some hundred times that.
SCORED_BYTES = 1 << 18
_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[65:91] += np.uint64(32)
_END, _BLANK = 10, 32
_MEMO_BITS = 20
_HASH = np.uint64(0x9E3779B97F4A7C15)


def _grams(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts as read with the DEPTH bytes before it, the latest lowest; and where each text begins."""
    empty = np.flatnonzero(np.diff(block.words) == 0)
    starts, ends = (np.insert(x, block.words[empty], 0) for x in (block.starts, block.ends))
    lasts = np.cumsum(np.maximum(np.diff(block.words), 1)) - 1
    sizes = ends - starts + 1
    after = np.cumsum(sizes)
    symbols = np.append(_FOLD[block.data], np.uint64(0))[np.repeat(starts - after + sizes, sizes) + np.arange(after[-1])]
    symbols[after - 1] = _BLANK
    symbols[after[lasts] - 1] = _END
    begins = np.append(0, after[lasts][:-1])
    grams = symbols.copy()
    for back in range(1, DEPTH + 1):
        grams[back:] |= symbols[:-back] << np.uint64(8 * back)
    for at in range(DEPTH):
        heads = begins[begins + at < np.append(begins[1:], after[-1])] + at
        grams[heads] &= np.uint64((1 << (8 * (at + 1))) - 1)
        grams[heads] |= np.uint64(_END << (8 * (at + 1)))
    return grams, begins


def _scored_blocks(texts: pa.Array) -> Iterator[tuple[TextBlock, np.ndarray, np.ndarray]]:
    """The texts to score, a few at a time, with their grams."""
    for block in text_blocks(texts, fold_case=True, size=SCORED_BYTES):
        yield block, *_grams(block)


class _Tally:
    """Counts of keys, added up as they come."""

    def __init__(self, most: int = 1 << 21) -> None:
        self.keys, self.counts, self.size, self.most = [], [], 0, most

    def add(self, keys: np.ndarray) -> None:
        keys = np.sort(keys)
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
        self.keys.append(keys[first])
        self.counts.append(np.diff(np.append(first, len(keys))))
        self.size += len(first)
        if self.size > self.most:
            self.merge()

    def merge(self) -> None:
        keys, counts = np.concatenate(self.keys), np.concatenate(self.counts)
        self.keys, self.counts = [], []
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        self.keys, self.counts = [keys[first]], [np.add.reduceat(counts, first)]
        self.size = len(first)

    def full(self) -> bool:
        return self.size > self.most // 2 and len(self.keys) == 1

    def rows(self, kind: int) -> pa.RecordBatch:
        self.merge()
        keys, counts = self.keys.pop(), self.counts.pop()
        self.size = 0
        return pa.RecordBatch.from_pydict({"kind": np.full(len(keys), kind, np.int32), "key": keys.view(np.int64), "n": counts})


_WORDS, _BYTES = 0, 1


def count_corpus(texts: DataFrame) -> DataFrame:
    """How often each word and each run of DEPTH + 1 bytes occurs in a column of texts: kind, key (a hash or the packed bytes), n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies = {_WORDS: _Tally(), _BYTES: _Tally()}
        for batch in batches:
            for block in text_blocks(batch.column(0), fold_case=True):
                tallies[_WORDS].add(block.codes)
                tallies[_BYTES].add(_grams(block)[0])
                for kind, tally in tallies.items():
                    if tally.full():
                        yield tally.rows(kind)
        for kind, tally in tallies.items():
            if tally.size:
                yield tally.rows(kind)

    return texts.mapInArrow(count, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def _mask(depth: int) -> np.uint64:
    """The bits of a byte and so many before it."""
    return np.uint64((1 << (8 * (depth + 1))) - 1)


class Level(NamedTuple):
    """Contexts of one length: sorted runs of a context and the byte after it, with counts; sorted contexts, with their total and number of followers."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    followers: np.ndarray


def _level(grams: np.ndarray, counts: np.ndarray) -> Level:
    """The level of some runs in any order; counts of equal ones are added up."""
    if not len(grams):
        return Level(grams, counts, grams, counts, counts)
    order = np.argsort(grams)
    grams, counts = grams[order], counts[order]
    first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    grams, counts = grams[first], np.add.reduceat(counts, first)
    contexts = grams >> np.uint64(8)
    first = np.flatnonzero(np.append(True, contexts[1:] != contexts[:-1]))
    return Level(grams, counts, contexts[first], np.add.reduceat(counts, first), np.diff(np.append(first, len(grams))))


def _telling(level: Level, shorter: Level, depth: int, least: int, gain: float) -> np.ndarray:
    """Which runs of a level belong to contexts that are kept. shorter: all runs with one byte less of context."""
    if not len(level.grams):
        return np.zeros(0, bool)
    own = level.grams & _mask(depth - 1)
    expected = shorter.counts[_find(shorter.grams, own)[0]] / shorter.totals[_find(shorter.contexts, own >> np.uint64(8))[0]]
    begins = np.cumsum(level.followers) - level.followers
    saved = np.add.reduceat(level.counts * np.log(level.counts / np.repeat(level.totals, level.followers) / expected), begins)
    return np.repeat((level.totals >= least) & (saved > gain * level.followers), level.followers)


def _log_probability(levels: list[Level], grams: np.ndarray) -> np.ndarray:
    """log10 of the probability of each last byte after the others; a context unseen leaves it to the shorter ones."""
    if not len(levels[0].grams):
        return np.full(len(grams), -np.inf)
    chance = np.full(len(grams), 1 / 256)
    for depth, level in enumerate(levels):
        if not len(level.grams):
            continue
        own = grams & _mask(depth)
        at, there = _find(level.contexts, own >> np.uint64(8))
        place, seen = _find(level.grams, own)
        weight = level.followers[at]
        count = np.where(seen, level.counts[place], 0)
        chance = np.where(there, (count + weight * chance) / (level.totals[at] + weight), chance)
    return np.log10(chance)


def _find(among: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each value in a sorted array that is not empty, and whether it is there."""
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return at, among[at] == values


def _together(runs: DataFrame) -> DataFrame:
    """The rows with, in front, the last NEAR bytes of each gram's context; rows alike in these stand together in one task."""
    place = F.shiftright("gram", 8).bitwiseAND((1 << (8 * NEAR)) - 1).alias("place")
    return runs.select(place, "*").repartition("place").sortWithinPartitions("place")


def _places(batches: Iterator[pa.RecordBatch], size: int = 1 << 19) -> Iterator[list[np.ndarray]]:
    """The columns of about so many rows at a time, without the place; no place is cut."""
    held, rows, due = [], 0, size
    for batch in batches:
        held.append([x.to_numpy() for x in batch.columns])
        rows += len(batch)
        if rows >= due:
            columns = [np.concatenate(x) for x in zip(*held, strict=True)]
            cut = int(np.searchsorted(columns[0], columns[0][-1]))
            if cut:
                yield [x[:cut] for x in columns[1:]]
            held, rows = [[x[cut:] for x in columns]], rows - cut
            due = max(size, 2 * rows)
    if rows:
        yield [np.concatenate(x) for x in zip(*held, strict=True)][1:]


class SuffixTree(NamedTuple):
    """The levels of contexts shorter than NEAR bytes, and a stored table of the runs of all longer contexts: depth, gram, n."""

    short: list[Level]
    long: DataFrame

    def log_probability(self, grams: DataFrame) -> DataFrame:
        """gram, chance: for each packed run in a column of them, log10 of the probability of its last byte after the others."""
        short = self.short

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for depth, gram, n in _places(batches):
                gram = gram.view(np.uint64)
                asked = gram[depth < 0]
                if len(asked):
                    levels = short + [_level(gram[depth == d], n[depth == d]) for d in range(NEAR, DEPTH + 1)]
                    yield pa.RecordBatch.from_pydict({"gram": asked.view(np.int64), "chance": _log_probability(levels, asked)})

        asked = grams.toDF("gram").select(F.lit(-1).alias("depth"), "gram", F.lit(0).cast("long").alias("n"))
        return _together(self.long.union(asked)).mapInArrow(look_up, "gram long, chance double")


def grow_tree(counts: DataFrame, least: int = LEAST, gain: float = GAIN) -> SuffixTree:
    """The suffix tree of a counted corpus: contexts seen at least so often that save more than gain for each follower."""
    grams = counts.where(F.col("kind") == _BYTES).select(F.col("key").alias("gram"), "n")
    table = grams.groupBy(F.col("gram").bitwiseAND(int(_mask(NEAR - 1)))).agg(F.sum("n")).toArrow()
    runs, sums = table.column(0).to_numpy().view(np.uint64), table.column(1).to_numpy()
    levels = [_level(runs & _mask(depth), sums) for depth in range(NEAR)]
    short, last = levels[:1], levels[-1]
    for depth in range(1, NEAR):
        kept = _telling(levels[depth], levels[depth - 1], depth, least, gain)
        short.append(_level(levels[depth].grams[kept], levels[depth].counts[kept]))

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for gram, n in _places(batches):
            shorter = last
            for depth in range(NEAR, DEPTH + 1):
                level = _level(gram.view(np.uint64) & _mask(depth), n)
                kept = _telling(level, shorter, depth, least, gain)
                yield pa.RecordBatch.from_pydict({"depth": np.full(np.count_nonzero(kept), depth, np.int32), "gram": level.grams[kept].view(np.int64), "n": level.counts[kept]})
                shorter = level

    return SuffixTree(short, stored(_together(grams).mapInArrow(grow, "depth int, gram long, n long"), "suffix-tree"))


class _Memo:
    """Values of sorted keys, NaN for others; those looked up lately are at the place their key hashes to."""

    def __init__(self, known: np.ndarray, values: np.ndarray) -> None:
        self.known, self.found = known, values
        self.keys = np.full(1 << _MEMO_BITS, np.uint64(2**64 - 1))
        self.values = np.zeros(1 << _MEMO_BITS)

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        place = ((grams * _HASH) >> np.uint64(64 - _MEMO_BITS)).astype(np.int64)
        out = self.values[place]
        missing = np.flatnonzero(self.keys[place] != grams)
        if len(missing):
            distinct, which = np.unique(grams[missing], return_inverse=True)
            found = np.full(len(distinct), np.nan)
            if len(self.known):
                at, there = _find(self.known, distinct)
                found[there] = self.found[at[there]]
            out[missing] = found[which]
            place = ((distinct * _HASH) >> np.uint64(64 - _MEMO_BITS)).astype(np.int64)
            self.keys[place], self.values[place] = distinct, found
        return out


def score_texts(documents: DataFrame, counts: DataFrame, tree: SuffixTree, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores every text: key, n_tokens, n_known, train_tokens, base_score, score.

    counts: a counted corpus (from count_corpus), tree: its suffix tree. Tokens are the words and one
    end mark; n_known of them occur in the corpus, which has train_tokens. base_score: log10 of the
    product of their smoothed frequencies. score: log10 of the tree's probability of the text. Null
    texts are empty; repeated rows are scored each. Frequent words and runs of bytes are looked up in
    memory, all others by a join.
    """
    spark = documents.sparkSession
    words = counts.where(F.col("kind") == _WORDS).select(F.col("key").alias("word"), F.col("n").alias("count"))
    texts_seen = counts.where((F.col("kind") == _BYTES) & (F.col("key").bitwiseAND(255) == _END)).agg(F.sum("n")).first()[0] or 0
    total, kinds = words.agg(F.sum("count"), F.count("*")).first()
    total, kinds = (total or 0) + texts_seen, kinds + (texts_seen > 0)
    often = words.where(F.col("count") >= max(1.0, FREQUENT * total)).toArrow()
    codes, sums = often.column(0).to_numpy().view(np.uint64), often.column(1).to_numpy()
    order = np.argsort(codes)
    runs = counts.where(F.col("kind") == _BYTES)
    size = runs.agg(F.sum("n")).first()[0] or 0
    table = tree.log_probability(runs.where(F.col("n") >= FREQUENT_RUNS * size).select("key")).toArrow()
    grams, chances = table.column(0).to_numpy().view(np.uint64), table.column(1).to_numpy()
    by_gram = np.argsort(grams)
    shared = spark.sparkContext.broadcast((codes[order], np.log10(sums[order] + 0.5), grams[by_gram], chances[by_gram]))
    end_score = float(np.log10(texts_seen + 0.5))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, logs, *chances = shared.value
        memo = _Memo(*chances)
        for batch in batches:
            for block, grams, begins in _scored_blocks(batch.column(2)):
                scores = memo(grams)
                others = np.isnan(scores)
                runs = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(others))[np.append(begins, len(grams))], pa.int32()), pa.array(grams[others].view(np.int64)))
                scores[others] = 0
                known = np.zeros(len(block.codes), bool)
                log = np.zeros(len(block.codes))
                if len(codes):
                    at, known = _find(codes, block.codes)
                    log = np.where(known, logs[at], 0.0)
                upto, logs_upto = np.append(0, np.cumsum(known)), np.append(0.0, np.cumsum(log))
                rest = pa.ListArray.from_arrays(pa.array((np.arange(len(upto)) - upto)[block.words], pa.int32()), pa.array(block.codes[~known].view(np.int64)))
                some = batch.slice(block.first, len(block))
                yield pa.RecordBatch.from_pydict(
                    {
                        "row": some.column(0), "key": some.column(1), "n_tokens": np.diff(block.words) + 1, "often": np.diff(upto[block.words]),
                        "base": np.diff(logs_upto[block.words]) + end_score, "score": np.add.reduceat(scores, begins), "rest": rest, "runs": runs,
                    }
                )

    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"row long, key {kind}, n_tokens long, often long, base double, score double, rest array<long>, runs array<long>"
    scored = stored(rows.mapInArrow(score, schema), "scored-texts")
    rare = scored.select("row", F.explode("rest").alias("word")).join(words, "word", "left")
    rare = rare.groupBy("row").agg(F.count("count").alias("known"), F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("logs"))
    runs = scored.select("row", F.explode("runs").alias("gram"))
    chances = stored(tree.log_probability(runs.select("gram").distinct()), "run-chances")
    runs = runs.join(chances, "gram").groupBy("row").agg(F.sum("chance").alias("chance"))
    base = F.col("base") + F.coalesce("logs", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(total + 0.5 * (kinds + 1)))
    known = F.col("often") + F.coalesce("known", F.lit(0)) + F.lit(int(texts_seen > 0))
    return scored.drop("rest", "runs").join(rare, "row", "left").join(runs, "row", "left").select(
        F.col("key").alias(key), "n_tokens", known.alias("n_known"), F.lit(int(total)).cast("long").alias("train_tokens"), base.alias("base_score"),
        (F.col("score") + F.coalesce("chance", F.lit(0.0))).alias("score"),
    )


def _fold(parts: int) -> Column:
    """Which of so many parts a document falls into, by its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a suffix tree and under word frequencies, learned from four fifths of them."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    counts = stored(count_corpus(documents.where(_fold(5) != 1).select("text")), "corpus-counts")
    scores = score_texts(documents, counts, grow_tree(counts))
    return scores.select("doc_id", (_fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
