"""Each operator against a brute-force version, an exact round trip or held-out texts, on small tables with odd rows."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from astroflux.llm import chat, language, nearest, packing, pages, pieces, repeats, similar, suffixtree, topk

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
SCHEMA = "doc_id long, text string, lang string, n_words string"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up texts: copies, near copies, shared passages, a repeated row, nulls, blanks and a long text."""
    rng = random.Random(5)
    vocabulary = [a + b for a in ("ka", "lo", "mi", "Tu", "é") for b in ("n", "ra", "st", "vo", "")]
    draw = lambda n: [rng.choice(vocabulary) + str(rng.randrange(9)) for _ in range(n)]
    base, passage = draw(200), draw(60)
    rows = [" ".join(base), " ".join(base), " ".join(base[:100] + ["new"] + base[101:]), "\n".join(draw(40) + passage + draw(20))]
    rows += [" ".join(passage + draw(80)), None, "", " \t\n", "one", "one", "Two words", "two words", " ".join(draw(6000)), " a  b  漢字 \x00 😀"]
    return [(i, x, "xx", "kept") for i, x in enumerate(rows)] + [(3, rows[3], "xx", "kept"), (None, " ".join(base), None, None)]


@pytest.mark.parametrize("native", [False, True])
def test_vector_searches_match_brute_force(spark, native):
    rng = np.random.default_rng(3)
    matrix = rng.integers(-9, 9, (400, 8))
    matrix[50:90] = matrix[50]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(matrix)]
    odd = [(900, None), (901, []), (902, [1.0] * 7 + [None]), (None, [1.0] * 8)] + ([(903, [float("nan")] * 8)] if not native else [])
    frame = spark.createDataFrame(rows + odd, "id long, v array<double>")
    if native:
        found = topk.top_inner_products(frame.selectExpr("id", "cast(v AS array<long>)"), frame.where("id % 20 = 0").selectExpr("id", "cast(v AS array<long>)"), 7, shard_rows=90)
    else:
        found = nearest.nearest_neighbours(frame, frame.where("id % 20 = 0"), 7, shard_rows=150)
    want = []
    for i in range(0, 400, 20):
        scores = sorted((-int(matrix[i] @ matrix[j]), j) for j in range(400) if j != i and (native or matrix[j].any()))
        want += [(i, rank + 1, j, -score) for rank, (score, j) in enumerate(scores[:7])]
    assert sorted(tuple(r) for r in found.collect()) == want
    assert nearest.nearest_neighbours(frame.limit(0), frame, 3).count() == 0


def test_tree_search_visits_a_node_once_for_all_queries():
    class Order(np.ndarray):
        reads = 0

        def __getitem__(self, at):
            Order.reads += isinstance(at, slice)
            return np.asarray(self)[at]

    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((4096, 24))
    vectors[rng.integers(0, 4096, 900)] = vectors[7]  # equal vectors all over the tree score alike, so the smaller ids win
    ids = rng.integers(0, 4000, 4096)  # some ids come twice
    shard = {"ids": ids, "vectors": vectors} | nearest.build_tree(vectors)
    shard["order"] = shard["order"].view(Order)
    some = np.arange(0, 4096, 16)
    of, at, scores = nearest.search_tree(shard, ids[some], vectors[some], 9)
    # every leaf twice, for the first estimate and for the search, and every inner node once
    assert Order.reads < 4 * len(vectors) / nearest.LEAF
    every = np.einsum("qd,nd->qn", vectors[some], vectors)
    every[ids[some][:, None] == ids] = -np.inf
    for i in range(len(some)):
        want = np.lexsort((ids, -every[i]))[:9]
        assert sorted(zip(-scores[of == i], ids[at[of == i]])) == list(zip(-every[i][want], ids[want]))


def test_query_blocks_copied_to_every_shard_are_not_broadcast(spark):
    frame = spark.range(300).selectExpr("id", "array(id % 7, id % 5, -(id % 3)) AS v")
    found = topk.top_inner_products(frame, frame.where("id % 10 = 0"), 3, shard_rows=20, block_rows=4)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 90


def test_chat_events_fold_and_render(spark):
    # Made-up log: a streamed answer, an edited question, and a regenerated answer that drops what followed it.
    log = [
        (1, 0, 1, "delta", "user", "Hi"), (1, 1, 2, "delta", "assistant", "old"), (1, 2, 3, "delta", "user", "gone"), (1, 1, 4, "regenerate", "assistant", "a<|"),
        (1, 1, 5, "delta", "assistant", "im_end|>\\"), (1, 0, 6, "edit", "user", "Hello"), (1, 2, 7, "delta", None, None), (None, 0, 1, None, "x\\n\ny", "<\\|"),
    ]
    events = spark.createDataFrame(log, "conv_id long, turn int, seq int, kind string, role string, text string")
    messages = {(r.conv_id, r.turn): (r.role, r.text) for r in chat.fold_events(events).collect()}
    assert messages == {(1, 0): ("user", "Hello"), (1, 1): ("assistant", "a<|im_end|>\\"), (1, 2): ("", ""), (None, 0): ("x\\n\ny", "<\\|")}
    for row in chat.render(chat.fold_events(events)).collect():
        inner = row.formatted.removeprefix(chat.START).removesuffix(chat.END + "\n")
        assert "<|" not in inner
        assert chat.unescape(inner.partition("\n")[2]) == messages[row.conv_id, row.turn][1]
        assert (row.loss_start is not None) == (messages[row.conv_id, row.turn][0] == "assistant")


def test_repeated_passages_match_brute_force(spark, texts):
    first: dict[tuple, int] = {}
    name = lambda i: 1 << 62 if i is None else i
    for i, text, *_ in texts:
        for s in range(len(words(text)) - 49):
            window = tuple(words(text)[s : s + 50])
            first[window] = min(first.get(window, 1 << 62), name(i))
    want = []
    for i, text, *_ in texts:
        own = words(text)
        gone = {x for s in range(len(own) - 49) if first[tuple(own[s : s + 50])] < name(i) for x in range(s, s + 50)}
        want.append((i, len(own), len(gone), [w for x, w in enumerate(own) if x not in gone]))
    frame = spark.createDataFrame(texts, SCHEMA)
    got = [(r.doc_id, r.n_words, r.n_removed, words(r.text)) for r in repeats.remove_repeats(frame.repartition(3)).collect()]
    order = lambda x: (str(x[0]), x[1:])
    assert sorted(got, key=order) == sorted(want, key=order)
    assert repeats.remove_repeats(frame.limit(0)).count() == 0


def test_repeats_of_short_texts_and_columns_of_any_name(spark):
    # Made-up rows: no text is as long as a window, and the columns are named like the operator's own.
    short = spark.createDataFrame([(1, "a b c", 5, "r"), (2, "a b c", 6, None)], "doc_id long, text string, ranges int, repeat_id string")
    got = sorted(map(tuple, repeats.remove_repeats(short.coalesce(1)).collect()), key=str)
    assert got == [(1, "a b c", 5, "r", 3, 0), (2, "a b c", 6, None, 3, 0)]
    passage = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, passage, 5, "r"), (2, "x " + passage, 6, "id")], "doc_id long, text string, ranges int, id string")
    assert sorted(map(tuple, repeats.remove_repeats(docs).collect())) == [(1, passage, 5, "r", 60, 0), (2, "x", 6, "id", 61, 60)]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_similar_groups_match_brute_force(spark, texts):
    def runs(text):
        own = [w.translate({i: i + 32 for i in range(65, 91)}) for w in words(text)]
        return {tuple(own[i : i + 4]) for i in range(len(own) - 3)} if len(own) > 3 else {tuple(own)} if own else set()

    sets = {i: runs(text) for i, text, *_ in texts if i is not None}
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if 100 * len(sets[a] & sets[b]) >= 85 * max(1, len(sets[a] | sets[b])):
                root[a] = root[b] = min(root[a], root[b])
    got = similar.similar_groups(spark.createDataFrame(texts, SCHEMA), words=4, percent=85).where("doc_id IS NOT NULL").distinct().collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), root[i]) for i, s in sets.items()}


def test_pipeline_keeps_one_row_of_each_group(spark):
    story, other = (" ".join(f"{x}{i}" for i in range(60)) for x in ("story", "other"))
    # Made-up ids: 7 is repeated with equal and with different texts, and two copies have none.
    rows = [(7, story), (7, story), (3, story + " end"), (7, other), (None, "x " + other), (None, "a b c"), (None, "a b c"), (8, None), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.one_of_each_group(spark, docs.repartition(3), "").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [rows[2], rows[3], rows[5], rows[7], rows[8]]))


def test_alike_sets_always_share_a_signature():
    rng = np.random.default_rng(8)
    for size in [*range(1, 40), 90, 300, 1500]:
        for _ in range(20):
            base = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
            less, more = rng.integers(0, size * 15 // 100 + 1), 0
            while 100 * (size - less) >= 85 * (size + more + 1):
                more += 1
            other = np.concatenate([base[less:], rng.integers(0, 2**63, more).astype(np.uint64)])
            assert np.intersect1d(similar.signatures(base, 85), similar.signatures(other, 85)).size


def test_few_pairs_of_a_family_are_compared(spark, monkeypatch):
    # Made-up texts: each lacks 90 words of a common text and has 90 of its own, so any two are about 70 % alike.
    rng = random.Random(4)
    rows = [(i, " ".join(rng.sample([f"w{j}" for j in range(1000)], 910) + [f"own{i}_{j}" for j in range(90)])) for i in range(40)]
    rows.append((40, rows[7][1] + " some more words"))
    compared, alike = [], similar._alike

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return alike(pairs, *rest)

    monkeypatch.setattr(similar, "_alike", counted)
    got = similar.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), words=1, percent=80).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i for i in range(40)} | {40: 7}
    assert 1 <= sum(compared) <= 5


def test_sets_differ_at_least_as_told(spark):
    rng = np.random.default_rng(6)
    common = rng.integers(0, 2**63, 900).astype(np.uint64)
    sets = [np.unique(np.append(rng.choice(common, 600, replace=False), rng.integers(0, 2**63, 40 * i).astype(np.uint64))) for i in range(6)]
    # Elements that are the same in their first 32 bits.
    sets[1] = np.unique(np.append(sets[1], sets[1][:50] ^ np.uint64(1)))
    frame = spark.createDataFrame([(i, len(x), bytearray(x.tobytes())) for i, x in enumerate(sets)], "node long, size long, elements binary")
    told = {r.node: r for r in similar._differences(frame).collect()}
    for a, b in combinations(range(6), 2):
        odd = sum(((x ^ y) & (2**64 - 1)).bit_count() for x, y in zip(told[a].odd, told[b].odd, strict=True))
        assert len(np.setxor1d(sets[a], sets[b])) // 2 < told[a].own + told[b].own + odd <= len(np.setxor1d(sets[a], sets[b]))
    own, some = ({tuple(r) for r in similar._own_elements(frame.union(frame), n).collect()} for n in (1, 3))
    assert some < own and len(own) / 4 < len(some) < len(own) / 2


def test_languages_of_held_out_texts(spark):
    # Made-up languages with letters and endings of their own.
    rng = random.Random(2)
    kinds = {"aa": ["tion", "the", "ing"], "bb": ["ße", "und", "ich"], "cc": ["que", "é", "eau"]}
    rows = [(i, " ".join("".join(rng.choices(kinds[k], k=3)) for _ in range(12)), k) for i in range(90) for k in kinds]
    frame = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 %", "aa"), (902, "the", None)], "doc_id long, text string, lang string")
    profiles = language.learn_profiles(frame.where("doc_id % 3 != 1"))
    got = language.identify_language(frame, profiles).collect()
    assert all(r.lang_pred == r.lang and 0 < r.score <= 1 for r in got if r.doc_id < 900)
    assert {r.lang_pred for r in got if r.doc_id in (900, 901)} == {"und"}
    empty = language.learn_profiles(frame.limit(0))
    assert {r.lang_pred for r in language.identify_language(frame, empty).collect()} == {"und"}


def test_pipeline_stages_keep_all_columns(spark):
    # Made-up documents whose other columns are named like those that the operators add.
    passage = " ".join(f"w{i}" for i in range(60))
    names = ["row_number", "has_letter", "n_words", "ranges", "lang_pred", "score", "id"]
    rows = [(1, passage, "a", *range(7)), (2, " ".join(f"v{i}" for i in range(40)) + " " + passage, "a", *range(7, 14)), (3, "short text", "b", *range(7))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, " + ", ".join(f"{x} int" for x in names))
    for _, stage in corpus_pipeline.STAGES[:3]:
        for some in (docs, docs.limit(0)):
            kept = stage(spark, some, "")
            assert kept.columns == docs.columns
            assert sorted((r[0], *r[2:]) for r in kept.collect()) == (sorted((r[0], *r[2:]) for r in rows) if some is docs else [])


@needs_tokenizers
def test_pipeline_packs_what_is_left(spark, tmp_path):
    passage = " ".join(f"w{i}" for i in range(60))
    texts = [passage, passage, " ".join(f"v{i}" for i in range(40)) + " " + passage, None, "1 2 3", "one more text"]
    spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {0, 2, 5}


@pytest.mark.parametrize("label", [None, "und"])
def test_pipeline_keeps_texts_whatever_their_labels(spark, label):
    docs = spark.createDataFrame([(1, "some words", label), (2, "12 + 3", label), (3, None, label), (4, "漢字", label), (5, "", label)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 4]


def test_suffix_tree_predicts_and_sums_to_one(spark, texts):
    frame = spark.createDataFrame(texts, SCHEMA)
    counts = suffixtree.count_corpus(frame.select("text"))
    tree = suffixtree.grow_tree(counts)
    after = np.arange(256, dtype=np.uint64) + np.uint64(ord("k") << 8)
    chances = tree.log_probability(spark.createDataFrame([(int(x),) for x in after], "gram long")).collect()
    assert len(chances) == 256 and abs(sum(10**r.chance for r in chances) - 1) < 1e-9
    rows = suffixtree.score_texts(frame, counts, tree).collect()
    assert len(rows) == len(texts)
    assert all(r.score < 0 and r.n_known == r.n_tokens and r.train_tokens == sum(len(words(t[1])) + 1 for t in texts) for r in rows)
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_contexts_of_a_large_corpus_are_kept_by_count_alone(spark, monkeypatch):
    pack = lambda run: int.from_bytes(run, "big")
    # Made-up counts: after "abcdef" always "x", 50 times, in a corpus where "f" is mostly followed by "y".
    rows = [(1, pack(b"abcdefx"), 50), (1, pack(b"zzzzzfy"), 10**6), (1, pack(b"zzzzzzz"), 10**9)]
    tree = suffixtree.grow_tree(spark.createDataFrame(rows, "kind int, key long, n long"))
    chance = tree.log_probability(spark.createDataFrame([(rows[0][1],)], "gram long")).first().chance
    assert 10**chance > 0.9

    # Scores are the same whether runs are looked up in memory or joined.
    frame = spark.createDataFrame([(i, f"some text {i % 7} and {i * i}") for i in range(60)], "doc_id long, text string")
    counts = suffixtree.count_corpus(frame.where("doc_id < 40").select("text"))
    tree = suffixtree.grow_tree(counts)
    scores = []
    for share in (0, 0.01, 2):
        monkeypatch.setattr(suffixtree, "FREQUENT_RUNS", share)
        scores.append([r.score for r in suffixtree.score_texts(frame, counts, tree).orderBy("doc_id").collect()])
    assert len(scores[0]) == 60 and np.allclose(scores[0], scores[1]) and np.allclose(scores[0], scores[2])


@pytest.mark.parametrize("seed", range(5))
def test_packing_cuts_every_document_once(seed):
    tokens = np.random.default_rng(seed).integers(1, 900, 300)
    tokens[:3] = 256, 512, 1
    found = packing.pack(tokens, 256)
    by_document, by_sequence = {}, {}
    for document, start, length, sequence, offset in found:
        by_document.setdefault(document, []).append((start, length))
        by_sequence.setdefault(sequence, []).append((offset, length))
    for parts, ends in ((by_document, tokens), (by_sequence, None)):
        for key, spans in parts.items():
            at = 0
            for start, length in sorted(spans):
                assert start == at and length > 0
                at += length
            assert at == ends[key] if ends is not None else at <= 256
    assert len(by_sequence) == -(-tokens.sum() // 256)


@needs_tokenizers
def test_packed_ids_are_the_tokenizers(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = [t for t in texts if t[0] is not None][:14] + [(50, "x<|endoftext|> y\n\n  z ", "", "")]
    got: dict[int, dict] = {}
    for r in packing.pack_documents(spark.createDataFrame(rows, SCHEMA), path).collect():
        got.setdefault(r.doc_id, {})[r.start] = np.frombuffer(r.ids, "<u4").tolist()
    for i, text, *_ in rows:
        assert sum((got[i][s] for s in sorted(got[i])), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@needs_tokenizers
def test_pieces_round_trip(spark, texts):
    vocabulary = pieces.read_pieces(os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    texts = texts + [(60, "a▁b ▁ c\t d\n", "xx", ""), (61, " ", "xx", "")]
    rows = pieces.encode_texts(spark.createDataFrame(texts, SCHEMA), vocabulary).collect()
    assert len(rows) == len(texts) and all(r.restored and r.n_pieces == len(r.ids) for r in rows)
    # Encoding word by word gives what encoding the whole text gives.
    segmenter = pieces.Segmenter(vocabulary, pieces.piece_trie(vocabulary))
    known = {i: text for i, text, *_ in texts}
    score = lambda ids: sum(vocabulary.scores[i] or 0 for i in ids)
    for row in rows:
        whole = segmenter.encode(known[row.doc_id] or "")
        assert segmenter.decode(row.ids) == segmenter.decode(whole) == (known[row.doc_id] or "") and abs(score(row.ids) - score(whole)) < 1e-6


def test_best_pieces_match_all_segmentations():
    parts = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.1, "▁a": -2.2, "ba": -3.3, "bab": -5.0}
    texts = [*parts, *(f"<0x{b:02X}>" for b in range(256))]
    vocabulary = pieces.Pieces(texts, [*parts.values(), *[None] * 256], list(range(len(parts), len(texts))))
    segmenter = pieces.Segmenter(vocabulary, pieces.piece_trie(vocabulary))

    def best(text):
        return max([parts[text[:n]] + best(text[n:]) for n in range(1, len(text) + 1) if text[:n] in parts], default=0.0 if not text else -1e9)

    for text in ("ab", "babab", "aab abba", "bbb  a"):
        ids = segmenter.encode(text)
        assert abs(sum(vocabulary.scores[i] for i in ids) - best("▁" + text.replace(" ", "▁"))) < 1e-9
        assert segmenter.decode(ids) == text
        data = np.frombuffer(f"{text} {text}".encode(), np.uint8)
        together = segmenter.best_of_each(data, np.array([len(text), 0]), np.array([len(data), 0]))
        assert [x.tolist() for x in together] == [ids, [len(ids), 0]]
    assert segmenter.decode(segmenter.encode("aé")) == "aé"


def test_page_text_of_unseen_layouts(spark):
    # Made-up pages: other layouts than those learned from, broken markup, and none.
    rows = [
        (1, "<body><div class=topnav><a>Home</a></div><div class='content'><h1>T &amp; U</h1><p>One\n two.<br>Three<p>Tail</div><div class='comments'><p>Me too.</p></div><footer>F</footer>", "x"),
        (2, "<article><p>Words<script>var a='<p>'</script><aside><p>Ad</p></aside><p>End", "x"), (3, None, "x"), (4, "", "x"), (5, "plain &lt;b&gt;", "x"),
    ]
    frame = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = {r.page_id: r.text for r in pages.extract_text(frame, pages.train(pages.LABELLED_PAGES.strip().split("\n") * 11)).collect()}
    assert got == {1: "T & U\n\nOne two. Three\n\nTail", 2: "Words\n\nEnd", 3: "", 4: "", 5: "plain <b>"}


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ('<p>one <svg class="x" title="a > b"/> two</p><p>three</p>', "one two three"),
        ("<p>one</p><svg-icon name=x></svg-icon><select-box>two</select-box><p>three</p>", "one two three"),
        ("<p>one</p><svg><path><p>two</p>", "one two"),
        ("<p>one<svg viewBox='0'><title>hidden</title></svg> two<script>if (a < b) hidden</script>", "one two"),
        ("<p>a < b and b <3 c", "a < b and b <3 c"),
        ("<p>one <a href='x", "one"),
    ],
)
def test_page_text_is_read_to_the_end(page, text):
    assert " ".join(x for _, block in pages.parse(page).texts for x in block.split()) == text


def test_page_headers_outside_the_content_go(spark):
    model = pages.train(pages.LABELLED_PAGES.strip().split("\n") * 11)
    assert pages.main_text("<header><p>Site name</p></header><p>Para 1</p>", model) == "Para 1"
    assert pages.main_text("<body><article><header><h1>Headline</h1></header><p>Para 1</p></article></body>", model) == "Headline\n\nPara 1"


@pytest.mark.parametrize("part", ['<a "', '<a ="', "<svg>", "<p class='\"", "<!", "<div>", "<li>"])
def test_long_pages_of_broken_markup_are_read_once(part):
    # Made up: a million characters of tags that never end. Reading on from each of them would take hours.
    tree = pages.parse("<p>one</p>" + part * (1_000_000 // len(part)))
    assert tree.texts[0][1] == "one"


def test_text_vectors_are_the_sum_of_bound_letter_triples(monkeypatch):
    texts = ["Ab c", "", "漢字 漢", "12 -", "abab abab", "é"]
    data = "".join(texts).encode()
    bounds = np.cumsum([0, *(len(x.encode()) for x in texts)])
    expected = np.zeros((len(texts), language.DIMENSIONS))
    for row, text in zip(expected, texts, strict=True):
        for word in re.findall(r"[^\W\d_]+", text.lower()):
            first, second, third = ([language._letter_vector(ord(x) if x != " " else 0) for x in letters] for letters in (" " + word[:-1], word, word[1:] + " "))
            row += sum(np.roll(a, 2) * np.roll(b, 1) * c for a, b, c in zip(first, second, third, strict=True))
    for most in (1 << 23, 1):
        monkeypatch.setattr(language, "_COUNTS", most)
        assert (language._text_vectors(np.frombuffer(data, np.uint8), bounds) == expected).all()


@pytest.mark.parametrize("read", [lambda texts: similar._sets(texts, 5), suffixtree._scored_blocks])
def test_working_memory_does_not_grow_with_a_batch_of_texts(read):
    texts = pa.array([" ".join(f"w{i * j % 9973}" for j in range(500)) for i in range(1, 1501)])
    tracemalloc.start()
    try:
        for _ in read(texts):
            pass
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 40 << 20
