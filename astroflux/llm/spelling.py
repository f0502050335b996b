"""Grouping spelling variants: words one edit apart, found on a trie of the whole vocabulary.

The trie is a table of nodes, each a beginning of some word. A frontier of states walks down it level by
level: a state is a place in a word (the part read so far), a node that spells that part with one edit, and
whether words end at either. States without an edit need no rows, as the trie itself holds them. Words that
begin alike share their states. A state whose node and part are both whole words makes these two neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from astroflux.llm.storage import discard, stored
from astroflux.llm.words import _word_powers, mix

#: Letters of a word, once A-Z are lower-cased.
LETTER = "[a-zÀ-ÿ]"
#: Levels of the trie. Longer words, which are rare, are compared by what is left when a letter is taken out.
DEPTH = 20
_DISTINCT = 300_000


def count_words(texts: DataFrame, text: str = "text", shortest: int = 7) -> DataFrame:
    """Every word of at least so many letters and its occurrences in all texts: word, n.

    A word is a run of A-Z, a-z and U+00C0 to U+00FF; only A-Z are lower-cased. Null texts have none.
    Each task adds up its own counts first, so a frequent word is sent once for many texts.
    """
    words = re.compile(f"{LETTER}{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        out = lambda: pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})
        for batch in batches:
            for value in batch.column(0):
                if value.is_valid:
                    counts.update(words.findall(value.as_buffer().to_pybytes().lower().decode()))
                if len(counts) > _DISTINCT:
                    yield out()
                    counts.clear()
        yield out()

    found = texts.select(F.col(text).cast("string")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _nodes(words: DataFrame) -> DataFrame:
    """The trie: parent, letter, node, ends (whether a word ends there) and level."""
    parts = words.select("word", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("level"))
    parts = parts.select("level", F.col("word").substr(F.lit(1), F.col("level")).alias("node"), (F.length("word") == F.col("level")).alias("ends"))
    nodes = parts.groupBy("level", "node").agg(F.max("ends").alias("ends"))
    return nodes.select("level", F.expr("left(node, level - 1)").alias("parent"), F.expr("right(node, 1)").alias("letter"), "node", "ends")


def _side(nodes: DataFrame, level: Column, prefix: str) -> DataFrame:
    return nodes.where(level).select(*[F.col(c).alias(f"{prefix}_{c}") for c in ("parent", "letter", "node", "ends")])


def _walked(words: DataFrame, depth: int) -> DataFrame:
    """Pairs (a, b) of words of at most depth letters that are one edit apart, each pair once."""
    nodes = stored(_nodes(words), "trie", by="level")
    level = F.col("level")
    # At first only a letter more before the whole word is possible.
    frontiers = [nodes.where(level == 1).select(F.lit("").alias("a"), F.col("node").alias("b"), F.lit(False).alias("both"))]
    state = [F.col("a_node").alias("a"), F.col("b_node").alias("b"), (F.col("a_ends") & F.col("b_ends")).alias("both")]
    for at in range(1, (nodes.agg(F.max("level")).first()[0] or 0) + 1):
        a = _side(nodes, level == at, "a")
        # One letter stands for another, or b has a letter more than a.
        replaced = a.join(_side(nodes, level == at, "b"), F.expr("a_parent = b_parent AND a_letter < b_letter")).select(state)
        longer = a.join(_side(nodes, level == at + 1, "b"), F.expr("a_node = b_parent")).select(state)
        # A letter put before its like and one put after it give the same word; the second is met as a new state.
        onward = frontiers[-1].join(a, F.expr("a = a_parent AND b != a_node"))
        onward = onward.join(_side(nodes, level.isin(at, at + 1), "b"), F.expr("b = b_parent AND a_letter = b_letter")).select(state)
        frontiers.append(stored(replaced.union(longer).union(onward), "frontier"))
    discard(nodes)
    found = [x.where("both").select("a", "b") for x in frontiers[1:]]
    return reduce(DataFrame.union, found, words.sparkSession.createDataFrame([], "a string, b string"))


def _long_pairs(words: DataFrame, depth: int) -> DataFrame:
    """Pairs (a, b) of words one edit apart of which one at least has more than depth letters.

    Such words are alike once a letter is taken out of one or both. What is left is told apart by a hash,
    computed for all places of a word at once, and the pairs found are compared letter by letter.
    """

    def take_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, word in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                codes = mix(np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64))
                up, down = _word_powers.upto(len(codes) + 1)
                sums = np.append(np.uint64(0), np.cumsum(codes * up[: len(codes)]))
                rests = np.unique(np.append(sums[:-1] + (sums[-1] - sums[1:]) * down[1], sums[-1]))
                yield pa.RecordBatch.from_pydict({"key": np.full(len(rests), key), "rest": rests.view(np.int64)})

    some = words.where(F.length("word") >= depth).select(F.xxhash64("word").alias("key"), "word")
    rests = stored(some.mapInArrow(take_out, "key long, rest long"), "shortened-words")
    pairs = rests.toDF("a_key", "rest").join(rests.toDF("b_key", "rest"), "rest").where("a_key < b_key").select("a_key", "b_key").distinct()
    pairs = pairs.join(some.toDF("a_key", "a"), "a_key").join(some.toDF("b_key", "b"), "b_key")
    return pairs.where((F.greatest(F.length("a"), F.length("b")) > depth) & (F.levenshtein("a", "b", 1) == 1)).select("a", "b")


def neighbours(words: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Every pair of words that differ by one inserted, deleted or replaced letter, in both orders: word, near.

    words: a column word of distinct words; null and empty ones have no neighbours.
    """
    words = words.select("word").where("word != ''")
    pairs = _walked(words.where(F.length("word") <= depth), depth).union(_long_pairs(words, depth)).toDF("word", "near")
    return pairs.union(pairs.select("near", "word"))


def group_variants(counts: DataFrame, ratio: int = 10, depth: int = DEPTH) -> DataFrame:
    """Leads every word to the spelling that it is a variant of: word, form, root, n, n_near, form_n.

    counts: distinct words and their occurrences n. n_near counts the words one edit away. form is the most
    frequent of them (ties: the first in code-point order), if it occurs at least ratio times as often as
    the word itself, and form_n its occurrences; root is where forms lead in the end, the word itself if it
    has none. An empty table gives an empty one; columns other than word and n do not matter.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could lead in a circle")
    counts = stored(counts.select("word", "n"), "word-counts")
    near = neighbours(counts, depth).join(counts.toDF("near", "near_n"), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    follows = -F.col("best.less") >= ratio * F.col("n")
    found = counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(follows, F.col("best.near")).alias("form"), F.when(follows, -F.col("best.less")).alias("form_n")
    )
    found = stored(found, "forms")
    roots = stored(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
    while True:
        # Each turn doubles the steps that a root is away.
        further = roots.toDF("root", "next")
        jumped = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        discard(roots)
        roots = jumped.select("word", "root")
        if jumped.where("moved").isEmpty():
            return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
        roots = stored(roots, "roots")
        discard(jumped)
