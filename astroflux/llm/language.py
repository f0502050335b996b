"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are bound into one vector, the
product of their vectors rotated by 2, 1 and 0 places; a text is the sum of the vectors of all its
triples, and a language the sum of its texts. A text has the language whose vector points most nearly
the same way.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from astroflux.llm.words import byte_blocks

DIMENSIONS = 1024
UNKNOWN = "und"
_BLOCK = 1 << 20
#: Most counts, texts times distinct triples, that are held at once.
_COUNTS = 1 << 23


class Profiles(NamedTuple):
    """Languages, and for each a vector of length one."""

    languages: list[str]
    vectors: np.ndarray


@cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, dtype=np.int32)
    for point in range(0x110000):
        char = chr(point)
        if unicodedata.category(char)[0] == "L":
            table[point] = ord(char.lower()[0])
    return table


@cache
def _letter_vector(letter: int) -> np.ndarray:
    return np.random.default_rng(letter).integers(0, 2, DIMENSIONS).astype(np.int8) * 2 - 1


def _text_vectors(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row for each text: the sum of the vectors of its letter triples; between words stands one blank."""
    texts = len(bounds) - 1
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "surrogatepass"), np.uint32)
    begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[bounds]
    letters = np.insert(_letters()[points], begins, 0)
    owner = np.repeat(np.arange(texts + 1), np.diff(np.append(begins, len(points))) + 1)
    keep = letters != 0
    keep[1:] |= letters[:-1] != 0
    keep[0] = True
    letters, owner = np.append(letters[keep], 0), owner[keep]
    alphabet, ranks = _ranked(letters)
    middle = np.flatnonzero(letters[:-1])
    size = len(alphabet)
    triples = (ranks[middle - 1] * size + ranks[middle]) * size + ranks[middle + 1]
    distinct, ranks = _ranked(triples)
    if texts > 1 and texts * len(distinct) > _COUNTS:
        half = bounds[texts // 2]
        parts = (data[:half], bounds[: texts // 2 + 1]), (data[half:], bounds[texts // 2 :] - half)
        return np.concatenate([_text_vectors(*part) for part in parts])
    counts = np.bincount(owner[middle] * len(distinct) + ranks, minlength=texts * len(distinct)).reshape(texts, -1)
    base = np.stack([_letter_vector(int(x)) for x in alphabet]).astype(np.float32)
    before, twice = np.roll(base, 1, axis=1), np.roll(base, 2, axis=1)
    out = np.zeros((texts, DIMENSIONS), np.float32)
    for at in range(0, len(distinct), 4096):
        some = distinct[at : at + 4096]
        first, second, third = some // size // size, some // size % size, some % size
        bound = twice[first] * before[second] * base[third]
        out += counts[:, at : at + 4096].astype(np.float32) @ bound
    return out


def _ranked(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and each value's rank among them."""
    if values.size and int(values.max()) < 1 << 22:
        there = np.bincount(values) > 0
        return np.flatnonzero(there), (np.cumsum(there) - 1)[values]
    return np.unique(values, return_inverse=True)


def learn_profiles(texts: DataFrame, text: str = "text", language: str = "lang") -> Profiles:
    """Profiles of all languages named in a table of labelled texts; rows without a text or language teach nothing.

    Each task adds up its own texts, so that only one vector for each task and language is shuffled.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), dtype=object)
            for first, data, bounds in byte_blocks(batch.column(0), _BLOCK):
                vectors = _text_vectors(data, bounds)
                own = names[first : first + len(vectors)]
                for name in set(own):
                    sums[name] = sums.get(name, 0) + vectors[own == name].astype(np.float64).sum(axis=0)
        for name, vector in sums.items():
            yield pa.RecordBatch.from_pydict({"language": [name] * DIMENSIONS, "place": np.arange(DIMENSIONS, dtype=np.int32), "value": vector})

    labelled = texts.select(F.col(text).cast("string"), F.col(language).cast("string").alias("language"))
    labelled = labelled.where(F.col(text).isNotNull() & F.col("language").isNotNull())
    sums = labelled.mapInArrow(bundle, "language string, place int, value double").groupBy("language", "place").agg(F.sum("value"))
    found: dict[str, np.ndarray] = {}
    for name, place, value in sums.collect():
        found.setdefault(name, np.zeros(DIMENSIONS))[place] = value
    found = {name: vector for name, vector in sorted(found.items()) if vector.any()}
    vectors = np.stack(list(found.values())) if found else np.zeros((0, DIMENSIONS))
    return Profiles(list(found), vectors / np.linalg.norm(vectors, axis=1, keepdims=True))


def identify_language(texts: DataFrame, profiles: Profiles, text: str = "text", prediction: str = "lang_pred", score: str = "score", lettered: str = "has_letter") -> DataFrame:
    """Adds the language whose profile is nearest, its cosine, from 0 to 1, and whether the text holds a letter.

    Columns of those names are replaced.

    Texts that are null or hold no letter, and all texts if there are no profiles, get `und` and 0.
    Equally near languages: the first by name.
    """
    rest = texts.drop(prediction, score, lettered)
    kept = rest.columns

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, letters = [], [], []
            for _, data, bounds in byte_blocks(batch.column(kept.index(text)), _BLOCK):
                vectors = _text_vectors(data, bounds).astype(np.float64)
                lengths = np.linalg.norm(vectors, axis=1)
                letters += (lengths > 0).tolist()
                if not profiles.languages:
                    lengths[:] = 0
                cosines = vectors @ profiles.vectors.T / np.maximum(lengths, 1)[:, None] if profiles.languages else np.zeros((len(vectors), 1))
                names += [profiles.languages[k] if n else UNKNOWN for k, n in zip(cosines.argmax(axis=1), lengths, strict=True)]
                scores.append(np.where(lengths > 0, np.clip(cosines.max(axis=1), 0, 1), 0.0))
            arrays = [*batch.columns, pa.array(names, pa.string()), pa.array(np.concatenate(scores or [np.zeros(0)])), pa.array(letters, pa.bool_())]
            yield pa.RecordBatch.from_arrays(arrays, names=[*kept, prediction, score, lettered])

    return rest.mapInArrow(predict, rest.selectExpr("*", f"'' AS `{prediction}`", f"0D AS `{score}`", f"true AS `{lettered}`").schema)


def _fold(parts: int) -> Column:
    """Which of so many parts a document falls into, by its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    profiles = learn_profiles(documents.where(_fold(3) != 1))
    found = identify_language(documents.select("doc_id", "text"), profiles)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")
