"""Packing tokenized documents into training sequences of one length.

Documents are dealt at random into groups. Within a group, full sequences are cut off long documents
first; what remains of them is packed first-fit decreasing, with a tournament tree that finds the first
sequence with enough room. Pieces of the emptiest sequences then fill the gaps of the others, so that a
group leaves one sequence partly filled.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astroflux.llm.words import _BYTE_CODE, TextBlock, _byte_powers, run_hashes, text_blocks

LENGTH = 2048
#: White space beyond ASCII, as UTF-8: it may join the white space beside it in one token.
_WIDE_SPACE = [b"\xc2\x85", b"\xc2\xa0", b"\xe1\x9a\x80", b"\xe2\x80", b"\xe2\x81\x9f", b"\xe3\x80\x80"]
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The tokens of a byte-level vocabulary as bytes; such files write each byte as a printable character."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    return {bytes(shown[c] for c in token): i for token, i in vocabulary.items() if all(c in shown for c in token)}


class Encoder:
    """Token ids of whole columns of texts; each distinct word is encoded once.

    A token never reaches from a word into the white space after it, so a word together with the white
    space before it always gives the same ids.
    """

    def __init__(self, model: dict, specials: dict[str, int], most: int = 400_000) -> None:
        import tiktoken

        ranks = byte_ranks({token: i for token, i in model["vocab"].items() if token not in specials})
        encoding = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=specials)
        self.encode = partial(encoding.encode, allowed_special="all")
        #: Texts around these bytes are encoded whole.
        self.whole = [*_WIDE_SPACE, *(x.encode() for x in specials)]
        self.most = most
        self.forget()

    def forget(self) -> None:
        self.places: dict[int, int] = {}
        self.ids, self.used = np.zeros(1 << 20, np.uint32), 0
        self.starts, self.sizes = np.zeros(self.most * 2, np.int64), np.zeros(self.most * 2, np.int64)

    def words(self, raw: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some words among the bytes of a block, one word after another, and how many each has."""
        found = [self.encode(raw[a:b].decode()) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found))

    def texts(self, block: TextBlock, closing: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block's texts, each text closed by one more id, and where each text begins among them, and the end."""
        raw = block.data.tobytes()
        if any(x in raw for x in self.whole):
            lists = [self.encode(raw[a:b].decode()) + [closing] for a, b in zip(block.bounds[:-1], block.bounds[1:], strict=True)]
            return np.array([i for x in lists for i in x], np.uint32), np.cumsum([0, *map(len, lists)])
        ends = np.insert(block.ends, block.words[1:], block.bounds[1:])
        starts = np.empty_like(ends)
        heads = block.words[:-1] + np.arange(len(block))
        starts[1:] = ends[:-1]
        starts[heads] = block.bounds[:-1]
        codes = run_hashes(_BYTE_CODE[block.data], starts, ends, _byte_powers) ^ (ends - starts).astype(np.uint64)
        order = np.argsort(codes)
        new = np.append(True, codes[order][1:] != codes[order][:-1])
        distinct, which = order[new], np.empty(len(codes), np.int64)
        which[order] = np.cumsum(new) - 1
        if len(self.places) + len(distinct) > self.most:
            self.forget()
            if len(distinct) > self.most:
                self.starts, self.sizes = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
        names = codes[distinct].tolist()
        unknown = [i for i, code in enumerate(names) if code not in self.places]
        if unknown:
            ids, sizes = self.words(raw, starts[distinct[unknown]], ends[distinct[unknown]])
            first, last = len(self.places), len(self.places) + len(unknown)
            self.places.update(zip([names[i] for i in unknown], range(first, last), strict=True))
            if self.used + len(ids) > len(self.ids):
                self.ids = np.append(self.ids, np.zeros(len(self.ids) + len(ids), np.uint32))
            self.ids[self.used : self.used + len(ids)] = ids
            self.starts[first:last], self.sizes[first:last] = self.used + np.cumsum(sizes) - sizes, sizes
            self.used += len(ids)
        places = np.array([self.places[code] for code in names], np.int64)[which]
        sizes, begins = self.sizes[places], self.starts[places]
        tails = block.words[1:] + np.arange(len(block))
        sizes[tails] += 1  # room for the closing id
        totals = np.append(0, np.cumsum(sizes))
        out = self.ids[np.minimum(np.repeat(begins - totals[:-1], sizes) + np.arange(totals[-1]), len(self.ids) - 1)]
        out[totals[tails + 1] - 1] = closing
        return out, np.append(0, totals[tails + 1])


def first_fit(sizes: np.ndarray, length: int) -> np.ndarray:
    """The bin of each size, given in falling order: the first bin of this length that still has room.

    A tournament tree over the bins keeps the largest room below each node.
    """
    leaves = 1 << max(0, int(len(sizes) - 1).bit_length())
    room = [length] * (2 * leaves)
    bins = np.empty(len(sizes), np.int64)
    for i, size in enumerate(sizes.tolist()):
        node = 1
        while node < leaves:
            node *= 2
            node += room[node] < size
        bins[i] = node - leaves
        room[node] -= size
        while node > 1:
            node //= 2
            best = max(room[2 * node], room[2 * node + 1])
            if room[node] == best:
                break
            room[node] = best
    return bins


def pack(tokens: np.ndarray, length: int = LENGTH) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) of one group; tokens: the length of each document."""
    pieces, sequence = [], 0
    for document in np.flatnonzero(tokens >= length).tolist():
        for start in range(0, int(tokens[document]) - length + 1, length):
            pieces.append((document, start, length, sequence, 0))
            sequence += 1
    rest = tokens % length
    order = np.argsort(-rest, kind="stable")
    order = order[rest[order] > 0]
    bins: dict[int, list[list[int]]] = {}
    for document, k in zip(order.tolist(), first_fit(rest[order], length).tolist(), strict=True):
        bins.setdefault(k, []).append([document, int(tokens[document] - rest[document]), int(rest[document])])
    filled = sorted(bins.values(), key=lambda x: -sum(p[2] for p in x))
    gaps = [length - sum(p[2] for p in x) for x in filled]
    into, last = 0, len(filled) - 1
    while into < last:
        if not gaps[into]:
            into += 1
        elif not filled[last]:
            last -= 1
        else:
            piece = filled[last][-1]
            size = min(gaps[into], piece[2])
            filled[into].append([piece[0], piece[1] + piece[2] - size, size])
            gaps[into] -= size
            gaps[last] += size
            piece[2] -= size
            if not piece[2]:
                filled[last].pop()
    for group in filled:
        offset = 0
        for document, start, size in group:
            pieces.append((document, start, size, sequence, offset))
            offset += size
        sequence += bool(group)
    return pieces


def pack_documents(documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", length: int = LENGTH, closing: int = 1, group_bytes: int = 16 << 20) -> DataFrame:
    """The pieces of all documents: key, start, length, ids, doc_tokens, sequence_id and offset.

    ids: the tokens of the piece, as little-endian unsigned 32-bit numbers. tokenizer: a byte-level
    tokenizer file that the session can open; its special tokens count as such in texts too. Each document is its token ids and then the closing id.
    Rows are dealt at random, always alike for the same input. A group is about group_bytes of text,
    so a task holds one group at a time; a longer document ends its group. A sequence holds no gaps
    between its pieces; of each group one sequence at most is not full. Null and empty texts are the
    closing id alone; repeated rows are packed each; an empty table gives no pieces.
    """
    with open(tokenizer, encoding="utf-8") as file:
        settings = json.load(file)
    model, specials = settings["model"], {x["content"]: x["id"] for x in settings["added_tokens"]}
    shared = documents.sparkSession.sparkContext.broadcast((model["vocab"], specials))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        keys, ids, bounds, size, group = [], [], [np.zeros(1, np.int64)], 0, 0

        def flush() -> pa.RecordBatch:
            all_ids, ends = np.concatenate(ids), np.concatenate(bounds)
            tokens = np.diff(ends)
            document, start, sizes, sequence, offset = (np.array(x, np.int64) for x in zip(*pack(tokens, length), strict=True))
            begin = ends[document] + start
            dealt = all_ids[np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())].astype("<u4")
            places = np.append(0, np.cumsum(sizes * 4)).astype(np.int32)
            lists = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(places), pa.py_buffer(dealt)])
            names = pa.chunked_array(keys).combine_chunks().take(pa.array(document))
            numbers = [start, sizes, tokens[document], sequence + (np.int64(group) << 24), offset]
            return pa.RecordBatch.from_arrays([names, lists, *map(pa.array, numbers)], names=["key", "ids", "start", "length", "doc_tokens", "sequence", "offset"])

        for batch in batches:
            encoder = encoder or Encoder({"vocab": shared.value[0]}, shared.value[1])
            for block in text_blocks(batch.column(1)):
                got, ends = encoder.texts(block, closing)
                keys.append(batch.column(0).slice(block.first, len(block)))
                ids.append(got)
                bounds.append(ends[1:] + bounds[-1][-1])
                size += len(block.data)
                if size >= group_bytes:
                    yield flush()
                    keys, ids, bounds, size, group = [], [], [np.zeros(1, np.int64)], 0, group + 1
        if keys:
            yield flush()

    rows = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"), F.rand(2048).alias("lot"))
    rows = rows.repartition("lot").sortWithinPartitions("lot").select("key", "text")
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, ids binary, start long, length long, doc_tokens long, sequence long, offset long"
    packed = rows.mapInArrow(deal, schema)
    return packed.select(
        F.col("key").alias(key), "start", "length", "ids", "doc_tokens",
        (F.shiftleft(F.spark_partition_id().cast("long"), 40) + F.col("sequence")).alias("sequence_id"), "offset",
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum in place of each piece's ids.

    tokenizer: by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = pack_documents(documents, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
