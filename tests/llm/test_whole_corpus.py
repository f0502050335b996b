"""Exact duplicates, spelling variants and whitening against brute force, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from astroflux.llm import exact, spelling, whitening

FOLD = {i: i + 32 for i in range(65, 91)}


@pytest.mark.parametrize("width", [1, 8])
def test_exact_groups_match_brute_force(spark, width):
    # Made-up texts: copies, copies but for case, a text with one letter changed far inside, nulls, and one beyond a block.
    rng = random.Random(4)
    long = "".join(rng.choices("abc dEf\n", k=150_000))
    texts = [long, long.upper(), long[:90_000] + "#" + long[90_001:], "É", "é", "A b", "a B", "", None, "x" * 3_000_000, "X" * 3_000_000, "x" * 2_999_999]
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(5, "A b", "again"), (None, "a b", None), (None, "alone", None), (None, "alone", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, recipe string").repartition(3)
    groups: dict[str, list] = {}
    for i, text, _ in rows:
        groups.setdefault((text or "").translate(FOLD), []).append(i)
    name = lambda i: -1 if i is None else i
    want = []
    for text, ids in groups.items():
        keep = max(ids, key=name)
        kept = [i == keep and ids.index(keep) == at for at, i in enumerate(ids)]
        want += [(name(i), name(keep), len(ids), k, hashlib.sha256(text.encode()).hexdigest()) for i, k in zip(ids, kept, strict=True)]
    # Identifiers of one byte are shared by different chunks, which must be noticed.
    got = exact.exact_groups(frame, width=width).collect()
    assert sorted((name(r[0]), name(r[1]), *r[2:]) for r in got) == sorted(want)
    assert exact.exact_groups(frame.limit(0)).count() == 0


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(counts: dict[str, int]) -> dict[str, tuple]:
    around = {w: [] for w in counts}
    for a, b in combinations(counts, 2):
        if near(a, b):
            around[a].append(b)
            around[b].append(a)
    best = {w: min(x, key=lambda v: (-counts[v], v)) for w, x in around.items() if x}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), n, len(around[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_spelling_variants_match_brute_force(spark):
    rng = random.Random(6)
    words = {"".join(rng.choices("abé", k=rng.randrange(1, 8))) for _ in range(150)}
    words |= {"a" * n for n in (19, 20, 21, 22, 40)} | {"a" * 20 + "b", "b" + "a" * 20, "a" * 39 + "b", "a" * 9 + "b" + "a" * 10}
    counts = {w: 10 ** rng.randrange(4) * rng.randrange(1, 4) for w in sorted(words)}
    frame = spark.createDataFrame([(w, n, 1) for w, n in counts.items()], "word string, n long, near int")
    got = spelling.group_variants(frame, depth=6).collect()
    assert len(got) == len(counts) and {r[0]: tuple(r[1:]) for r in got} == variants(counts)
    assert spelling.group_variants(frame.limit(0)).count() == 0


def test_words_are_counted_over_whole_texts(spark):
    texts = [("Ärger ÄRGER übermut ÜberMut, übermut!",), ("x" * 7 + " " + "y" * 6,), (None,), ("",), ("z1" * 9 + "-" + "xxxxxxx",), ("漢" * 900_000 + "xxxxxxx",)]
    got = spelling.count_words(spark.createDataFrame(texts, "text string").repartition(2)).collect()
    # Only A-Z are lower-cased.
    assert {r.word: r.n for r in got if r.word[0] != "Ü"} == {"xxxxxxx": 3, "übermut": 2}


def test_whitening_matches_double_precision(spark):
    rng = np.random.default_rng(1)
    matrix = (rng.normal(size=(300, 10)) @ rng.normal(size=(10, 10)) * 50).astype(int) + 7
    matrix[:, 9] = 3 * matrix[:, 0]  # a direction without variance
    odd = [(900, None), (901, []), (902, [None] * 10), (903, [1] * 9)]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)] + odd, "id long, v array<long>")
    rows = whitening.whiten(frame, "id", "v", most=20).collect()
    centred = matrix - matrix.mean(axis=0)
    values, units = np.linalg.eigh(centred.T @ centred / 300)
    values, units = values[:0:-1], units[:, :0:-1]
    assert len(rows) == 300 * 9 and max(r.identity_error for r in rows) < 1e-9
    want = np.abs(centred @ units / np.sqrt(values))
    assert all(abs(abs(r.whitened) - want[r.id, r.component - 1]) < 1e-8 for r in rows)
    assert all(abs(r.explained - values[r.component - 1] / values.sum()) < 1e-12 and r.n == 300 for r in rows)
    exact_ = ((300 * matrix - matrix.sum(axis=0)) ** 2).sum(axis=1)
    assert all(int(r.deviation) == exact_[r.id] for r in rows)
    assert whitening.whiten(frame.limit(0), "id", "v").count() == 0
    assert whitening.whiten(frame.where("id = 5"), "id", "v").count() == 0


def test_whitening_of_equal_variances_and_large_entries(spark):
    # Two directions with the same variance, and entries whose squares no machine number holds.
    rows = [(i, [10**12 * x, 10**12 * y, 5]) for i, (x, y) in enumerate([(1, 0), (-1, 0), (0, 1), (0, -1)])]
    got = whitening.whiten(spark.createDataFrame(rows, "id long, v array<long>"), "id", "v").collect()
    assert len(got) == 8 and all(r.explained == 0.5 and r.identity_error < 1e-12 and int(r.deviation) == 16 * 10**24 for r in got)


def test_roots_are_exact():
    # (x - 7) (x - 7) (x - 2) x
    assert [round(float(r), 12) for r in whitening.largest_roots([0, -98, 77, -16, 1], 4)] == [7, 7, 2]
    matrix = np.array([[2, 1, 0], [1, 2, 0], [0, 0, 5]], object)
    assert whitening.characteristic_modulo(matrix, 101).tolist() == [(-15) % 101, 23, (-9) % 101, 1]
    assert abs((whitening.largest_roots([2, -4, 1], 1)[0] - 2) ** 2 - 2) < Fraction(1, 1 << 80)
