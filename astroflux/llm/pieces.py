"""SentencePiece encoding and decoding with a unigram model.

The pieces stand in a double-array trie over their UTF-8 bytes. The best segmentation of a text is the one
whose pieces have the highest sum of log scores; characters that no piece covers become byte pieces.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astroflux.llm.packing import Encoder
from astroflux.llm.words import text_blocks

BLANK = "▁"
#: Words of up to so many bytes are segmented together.
_SHORT = 48
#: Bytes of a UTF-8 character by its first byte.
_WIDTHS = np.array([1] * 0xC0 + [2] * 0x20 + [3] * 0x10 + [4] * 0x10)
#: How much less than the rarest piece a character without a piece scores.
_UNKNOWN = 10.0


class Pieces(NamedTuple):
    """A vocabulary: the text of each id, its log score (None if it never matches text), and the id of each byte."""

    texts: list[str]
    scores: list[float | None]
    bytes: list[int]


def read_pieces(model: str) -> Pieces:
    """The vocabulary of a SentencePiece model file with byte fallback.

    Unigram models store log probabilities. Models built by merging store each piece's rank instead,
    0, -1, -2 and so on; by Zipf's law their log scores are taken as minus the logarithm of the rank.
    """
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_file=model)
    ids = range(processor.get_piece_size())
    plain = [i for i in ids if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i) or processor.is_unused(i))]
    stored = {i: processor.get_score(i) for i in plain}
    if all(score <= 0 and score == int(score) for score in stored.values()):
        stored = {i: -math.log(1.0 - score) for i, score in stored.items()}
    texts = [processor.id_to_piece(i) for i in ids]
    places = {text: i for i, text in enumerate(texts)}
    return Pieces(texts, [stored.get(i) for i in ids], [places[f"<0x{b:02X}>"] for b in range(256)])


class Trie(NamedTuple):
    """A double array: the child of node n by byte b is base[n] + b + 1 if its check is n; value: the piece ending there, or -1."""

    base: list[int]
    check: list[int]
    value: list[int]


def build_trie(words: list[tuple[bytes, int]]) -> Trie:
    """A double-array trie of (bytes, value) pairs."""
    words = sorted(words)
    base, check, value = [0], [-2], [-1]

    def grow(size: int) -> None:
        more = size - len(base)
        if more > 0:
            base.extend([0] * more)
            check.extend([-1] * more)
            value.extend([-1] * more)

    free = 257
    nodes = [(0, 0, len(words), 0)]
    while nodes:
        node, low, high, depth = nodes.pop()
        if low < high and len(words[low][0]) == depth:
            value[node] = words[low][1]
            low += 1
        children, at = [], low
        while at < high:
            byte, start = words[at][0][depth], at
            while at < high and words[at][0][depth] == byte:
                at += 1
            children.append((byte + 1, start, at))
        if not children:
            continue
        while free < len(check) and check[free] != -1:
            free += 1
        # One child fits into the first gap; several are only tried near the end, where gaps are wide.
        place = max(free - children[0][0], len(check) - 1024 if len(children) > 1 else 0, 0)
        while True:
            grow(place + 258)
            if all(check[place + c] == -1 for c, _, _ in children):
                break
            place += 1
        base[node] = place
        for code, start, end in children:
            check[place + code] = node
            nodes.append((place + code, start, end, depth + 1))
    return Trie(base, check, value)


def piece_trie(pieces: Pieces) -> Trie:
    """The trie of all pieces that match text, with blanks in place of their marks."""
    return build_trie([(t.replace(BLANK, " ").encode(), i) for i, (t, s) in enumerate(zip(pieces.texts, pieces.scores, strict=True)) if s is not None])


class Segmenter:
    """Encodes and decodes texts."""

    def __init__(self, pieces: Pieces, trie: Trie) -> None:
        self.pieces, self.trie = pieces, trie
        self.floor = min((x for x in pieces.scores if x is not None), default=0.0) - _UNKNOWN
        self.arrays = tuple(np.array(x, np.int64) for x in trie)
        self.scores = np.array([0.0 if x is None else x for x in pieces.scores])
        self.byte_ids = np.array(pieces.bytes)
        numbers = {i: bytes([b]) for b, i in enumerate(pieces.bytes)}
        #: What each id stands for in a text.
        self.plain = [numbers.get(i) or text.replace(BLANK, " ").encode() for i, text in enumerate(pieces.texts)]
        matched = (text for text, score in zip(pieces.texts, pieces.scores, strict=True) if score is not None)
        #: White space that a piece may hold after a letter. Around other white space, words can be encoded one by one.
        self.inner = {x for text in matched for x in re.findall(f"(?<=[^{BLANK}\\t-\\r])[{BLANK}\\t-\\r]", text)}

    def best(self, text: str) -> tuple[int, ...]:
        """The ids of the segmentation with the highest score; of equal ones, the first found from the left."""
        data, (base, check, value), scores = text.encode(), self.trie, self.pieces.scores
        size = len(data)
        reached: list[float | None] = [None] * (size + 1)
        back: list[tuple[int, int]] = [(0, -1)] * (size + 1)
        reached[0] = 0.0
        at = 0
        while at < size:
            here, node, lead = reached[at], 0, data[at]
            width = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
            single = False
            for end in range(at, size):
                child = base[node] + data[end] + 1
                if child >= len(check) or check[child] != node:
                    break
                node = child
                piece = value[node]
                if piece >= 0:
                    single |= end + 1 == at + width
                    score = here + scores[piece]
                    if reached[end + 1] is None or score > reached[end + 1]:
                        reached[end + 1], back[end + 1] = score, (at, piece)
            if not single and (reached[at + width] is None or here + self.floor > reached[at + width]):
                reached[at + width], back[at + width] = here + self.floor, (at, -1)
            at += width
        out: list[int] = []
        while size:
            start, piece = back[size]
            out.extend([piece] if piece >= 0 else [self.pieces.bytes[b] for b in reversed(data[start:size])])
            size = start
        return tuple(reversed(out))

    def best_of_each(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What `best` gives for some words, all taken one step at a time: the ids of one after another, and how many each has."""
        base, check, value = self.arrays
        sizes = ends - starts
        longest = int(sizes.max(initial=0))
        letters = data[np.minimum(starts[:, None] + np.arange(longest), len(data) - 1)].astype(np.int64)
        reached = np.full((len(sizes), longest + 4), -np.inf)
        reached[:, 0] = 0
        # Where the best piece that ends at a place begins, and which it is; first, each byte for itself.
        begin = np.tile(np.arange(-1, longest + 3), (len(sizes), 1))
        piece = np.zeros(begin.shape, np.int64)
        piece[:, 1 : longest + 1] = self.byte_ids[letters]
        for at in range(longest):
            rows = np.flatnonzero((sizes > at) & (reached[:, at] > -np.inf))
            width = _WIDTHS[letters[rows, at]]
            alone = np.zeros(len(sizes), bool)
            some, node = rows, np.zeros(len(rows), np.int64)
            for end in range(at, longest):
                child = base[node] + letters[some, end] + 1
                there = (sizes[some] > end) & (check[np.minimum(child, len(check) - 1)] == node) & (child < len(check))
                some, node = some[there], child[there]
                if not len(some):
                    break
                hit = value[node] >= 0
                own, found = some[hit], value[node[hit]]
                alone[own] |= _WIDTHS[letters[own, at]] == end + 1 - at
                score = reached[own, at] + self.scores[found]
                better = score > reached[own, end + 1]
                own = own[better]
                reached[own, end + 1], begin[own, end + 1], piece[own, end + 1] = score[better], at, found[better]
            bare = ~alone[rows] & (reached[rows, at] + self.floor > reached[rows, at + width])
            own, to = rows[bare], at + width[bare]
            reached[own, to], begin[own, to] = reached[own, at] + self.floor, to - 1
            piece[own, to] = self.byte_ids[letters[own, to - 1]]
        place, steps = sizes.copy(), []
        every = np.arange(len(sizes))
        while (place > 0).any():
            steps.append(np.where(place > 0, piece[every, place], -1))
            place = np.where(place > 0, begin[every, place], 0)
        found = np.stack(steps[::-1], axis=1) if steps else np.zeros((len(sizes), 0), np.int64)
        return found[found >= 0], (found >= 0).sum(axis=1)

    def encode(self, text: str) -> list[int]:
        """The ids of a text; blanks are marked, one more before the text."""
        return list(self.best(" " + text)) if text else []

    def decode(self, ids: list[int]) -> str:
        """The text of ids; broken characters among byte pieces become U+FFFD."""
        return b"".join([self.plain[i] for i in ids]).decode("utf-8", "replace").removeprefix(" ")


class _WordEncoder(Encoder):
    """Piece ids of whole columns of texts, each distinct word encoded once."""

    def __init__(self, segmenter: Segmenter, most: int = 400_000) -> None:
        self.segmenter = segmenter
        self.encode = lambda text: list(segmenter.best(text))
        self.whole = [x.replace(BLANK, " ").encode() for x in segmenter.inner]
        self.most = most
        self.forget()

    def words(self, raw: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths, data = ends - starts, np.frombuffer(raw, np.uint8)
        # Words of like length together, some thousands at a time.
        order = np.argsort(lengths, kind="stable")
        short = np.count_nonzero(lengths <= _SHORT)
        parts = [self.segmenter.best_of_each(data, starts[x], ends[x]) for x in np.split(order[:short], range(8192, short, 8192))]
        for i in order[short:].tolist():
            ids = self.encode(raw[starts[i] : ends[i]].decode())
            parts.append((np.array(ids), np.array([len(ids)])))
        ids, sizes = (np.concatenate(x) for x in zip(*parts, strict=True))
        # Back into the order of the words.
        begins, place = np.cumsum(sizes) - sizes, np.argsort(order)
        sizes, begins = sizes[place], begins[place]
        return ids[np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(len(ids))], sizes


def encode_texts(documents: DataFrame, pieces: Pieces, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The piece ids of every text and whether decoding them gives the text back: key, ids, n_pieces, restored.

    Null and empty texts have no pieces; a null counts as an empty text. Repeated rows are encoded each;
    an empty table gives an empty one, and other columns do not matter.
    """
    trie = piece_trie(pieces)
    shared = documents.sparkSession.sparkContext.broadcast((pieces, trie))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(*shared.value)
        encoder = _WordEncoder(segmenter)
        plain = np.frombuffer(b"".join(segmenter.plain), np.uint8)
        widths = np.array([len(x) for x in segmenter.plain])
        places = np.cumsum(widths) - widths
        for batch in batches:
            # A blank goes before every text that is not empty.
            texts = batch.column(1).cast(pa.large_string()).fill_null("")
            texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())))
            for block in text_blocks(texts):
                ids, ends = encoder.texts(block, 0)
                ids = np.delete(ids, ends[1:] - 1)  # the closing ids
                ends = ends - np.arange(len(ends))
                sizes = widths[ids]
                totals = np.append(0, np.cumsum(sizes))
                decoded = plain[np.repeat(places[ids] - totals[:-1], sizes) + np.arange(totals[-1])].tobytes()
                raw, reached = block.data.tobytes(), totals[ends]
                spans = zip(reached[:-1].tolist(), reached[1:].tolist(), block.bounds[:-1].tolist(), block.bounds[1:].tolist(), strict=True)
                restored = [decoded[a:b] == raw[c:d] for a, b, c, d in spans]
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.astype(np.int32)))
                arrays = [batch.column(0).slice(block.first, len(block)), lists, pa.array(np.diff(ends)), pa.array(restored, pa.bool_())]
                yield pa.RecordBatch.from_arrays(arrays, names=["key", "ids", "n_pieces", "restored"])

    rows = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(encode, f"key {kind}, ids array<int>, n_pieces long, restored boolean").withColumnRenamed("key", key)


def document_pieces(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """The piece ids of every document. model: by default piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    pieces = read_pieces(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), pieces)
