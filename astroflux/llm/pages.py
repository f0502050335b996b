"""Main text of web pages, with a graphical model over the tree of elements.

Every element is content or not. What an element looks like speaks for one or the other, and so does the
state of its parent. Messages pass from the leaves to the root and back, which gives each element its
probability of being content. Both kinds of evidence are learned from labelled pages.
"""

from __future__ import annotations

import html as references
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled pages, made up to teach the usual parts of a page. Elements marked `main` are content with all they hold,
#: those marked `rest` are not.
LABELLED_PAGES = """
<html><head rest><title>a - b</title></head><body rest><header rest><h1>Site name</h1><p>Our slogan</p></header><nav rest><ul><li><a>Home</a></li><li><a>News</a></li></ul></nav><article main><header main><h1>A headline</h1></header><p>First words of a story, and some more of them.</p><p>Short.</p><ul><li>An item of a list</li></ul><blockquote>A quote from someone.</blockquote></article><footer rest><p>All rights reserved</p></footer></body></html>
<html><body rest><div class="menu" rest><a>Home</a><a>About</a></div><div class="content" main><h2>Title</h2><p>Text of the page with <a>a link</a> in it.</p><pre>code here</pre><table><tr><td>A cell</td><td>12</td></tr></table><div class="share" rest><a>Share</a></div></div><div class="sidebar" rest><h3>Related</h3><p>Another story you may like</p></div><div class="comments" rest><h3>Comments</h3><p>I liked this very much, thank you for it.</p></div></body></html>
<html><body rest><div class="cookie-notice" rest><p>We use cookies to make this site better.</p><button>Accept</button></div><main main><section><h1>Title</h1><p>A long paragraph of text, as in a story.</p><p>More.</p><aside rest><p>Read also this one</p></aside><form rest><label>Your mail</label><input></form></section></main><div id="comments" rest><article class="comment" rest><p>First comment by a reader of the page.</p></article></div><div class="footer" rest><p>Imprint and contact</p></div></body></html>
<html><body rest><div id="header" rest><p>Name</p></div><div class="ad" rest><p>Buy this thing now, it is cheap.</p></div><div id="main" main><div class="post" main><div class="post-body"><p>The text of a post goes on for a while.</p><p>End.</p></div></div><div class="ads" rest><p>Sponsored words about a thing</p></div><div class="comments" rest><li><p>A reader says something about it.</p></li></div></div><div class="banner" rest><p>Sale</p></div><div role="navigation" class="nav" rest><a>Next</a></div></body></html>
<html><body rest><div class="popup newsletter" rest><p>Subscribe to our letter</p></div><div class="wrapper"><div class="article-text" main><h1>Title</h1><p>Words of the article, some of them <b>bold</b>.</p><figure><figcaption>What a picture shows</figcaption></figure></div><div class="widget" rest><p>Popular today</p></div><div class="disqus" rest><p>Nice one, I will come back.</p></div></div><div class="alert notice" rest><p>This site will be down tonight.</p></div></body></html>
<html><body main><h1>A plain page</h1><p>Only its text stands here.</p></body></html>
<html><body rest><div class="top-bar topnav navbar breadcrumb" rest><a>Home</a></div><div class="story entry" main><p>A story in some words.</p><div class="related promo" rest><p>More stories</p></div><div class="advert sponsor" rest><p>Buy it</p></div><div class="social" rest><a>Follow</a></div><div class="replies reviews" rest><p>So true</p></div></div><aside rest><p>Most read</p></aside><form rest><p>Sign in</p></form><dialog class="consent gdpr" rest><p>We value your privacy</p></dialog></body></html>
"""
#: Log odds from which a feature says something about its element.
TELLING = 2.0
#: What follows an element's name. A quote counts only after an equals sign, and only if it is closed; so a tag always ends at a '>' or with the page.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
#: Comments, elements whose text is not shown, tags and declarations. What is not closed goes on to the end of the page, so no part is read twice.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|iframe|textarea)(?=[\s/>])[^>]*+>.*?(?:</\1\s*+>|\Z)"
    rf"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)({_ATTRIBUTES})(?:>|\Z)|<[!?][^>]*+(?:>|\Z)",
    re.S | re.I,
)
#: Elements whose text is not shown if they are closed; one without an end is a tag like others, so it hides nothing.
_HIDDEN = {tag: re.compile(rf"</{tag}\s*+>", re.I) for tag in ("svg", "select")}
#: Elements whose name says what they hold, unlike that of a div or a paragraph.
_SECTIONS = set("address article aside body dialog footer form head header main menu nav section".split())
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]{2,}")
_SPACE = re.compile(r"\s+")
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_INLINE = set("a abbr b bdi bdo big cite code data dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_CLOSES_P = set("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
_CLOSED_BY_OWN = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "option": {"select"}}


class Tree(NamedTuple):
    """Elements in page order. texts: (element, text) of each block; label: True, False or None as marked."""

    parents: list[int]
    features: list[tuple[str, ...]]
    labels: list[bool | None]
    texts: list[tuple[int, str]]


def parse(page: str) -> Tree:
    """The elements of a page, apart from those inside a line, and its blocks of text. Broken markup is read as far as it goes."""
    parents, features, labels, texts = [-1], [("root",)], [None], []
    stack, line = [("", 0)], []
    opened: Counter[str] = Counter()
    unclosed: set[str] = set()

    def close(depth: int) -> None:
        opened.subtract(tag for tag, _ in stack[depth:])
        del stack[depth:]

    def flush() -> None:
        text = _SPACE.sub(" ", references.unescape("".join(line))).strip()
        line.clear()
        if text:
            texts.append((stack[-1][1], text))

    at = 0
    while match := _TOKEN.search(page, at):
        line.append(page[at : match.start()])
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag or tag in _INLINE:
            continue
        if tag in _HIDDEN and not match[2] and tag not in unclosed:
            if match[4].endswith("/"):
                continue
            if end := _HIDDEN[tag].search(page, at):
                at = end.end()
                continue
            unclosed.add(tag)
        if tag == "br":
            line.append(" ")
            continue
        flush()
        if match[2]:
            if opened[tag]:
                close(next(depth for depth in range(len(stack) - 1, 0, -1) if stack[depth][0] == tag))
            continue
        if tag in _CLOSES_P and stack[-1][0] == "p":
            close(len(stack) - 1)
        elif tag in _CLOSED_BY_OWN and opened[tag]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] in _CLOSED_BY_OWN[tag]:
                    break
                if stack[depth][0] == tag:
                    close(depth)
                    break
        if tag in _VOID:
            continue
        above = stack[-1][0]
        words = [tag, f"{above if above not in ('', 'html') else 'body'}>{tag}"] if tag in _SECTIONS else []
        if match[4]:
            for names in _NAMES.findall(match[4]):
                words += ["." + x for x in _WORD.findall("".join(names).lower())]
        parents.append(stack[-1][1])
        features.append(tuple(dict.fromkeys(words)))
        labels.append(True if re.search(r"\smain\s*$", match[4]) else False if re.search(r"\srest\s*$", match[4]) else None)
        stack.append((tag, len(parents) - 1))
        opened[tag] += 1
    line.append(page[at:])
    flush()
    return Tree(parents, features, labels, texts)


class Model(NamedTuple):
    """Log odds of content for each telling feature; chances of (parent state, own state) for elements without and with such."""

    odds: dict[str, float]
    pairs: np.ndarray


def _states(tree: Tree) -> list[bool]:
    states: list[bool] = []
    for parent, label in zip(tree.parents, tree.labels, strict=True):
        states.append(label if label is not None else parent >= 0 and states[parent])
    return states


def _labels(tree: Tree) -> list[bool | None]:
    """The marks of a page; elements that stand beside marked content, or beside what holds it, are not content."""
    holders = set()
    for node, label in enumerate(tree.labels):
        while label and (node := tree.parents[node]) >= 0 and node not in holders:
            holders.add(node)
    states = _states(tree)
    beside = [parent in holders and not state and node not in holders for node, (parent, state) in enumerate(zip(tree.parents, states, strict=True))]
    return [False if label is None and x else label for label, x in zip(tree.labels, beside, strict=True)]


def train(pages: Iterable[str]) -> Model:
    """Learns from pages whose elements are marked `main` or `rest`.

    Elements without a mark are like their parent. Unless they stand beside the content, their looks teach nothing, as a paragraph in a menu
    looks like one in an article; only the bond between parent and child is learned from them.
    """
    counts, sums, pairs = defaultdict(lambda: [0, 0]), [1, 1], np.full((2, 2, 2), 0.5)
    for tree in map(parse, pages):
        states = _states(tree)
        for parent, names, label, state in zip(tree.parents, tree.features, _labels(tree), states, strict=True):
            if parent >= 0:
                pairs[int(label is not None), int(states[parent]), int(state)] += 1
            if label is not None:
                sums[state] += 1
                for name in names:
                    counts[name][state] += 1
    odds = {name: math.log((yes + 0.05) / sums[1]) - math.log((no + 0.05) / sums[0]) for name, (no, yes) in counts.items()}
    return Model({name: odd for name, odd in odds.items() if abs(odd) > TELLING}, pairs / pairs.sum(axis=2, keepdims=True))


def marginals(tree: Tree, model: Model) -> list[float]:
    """Each element's probability of being content, by sum-product messages up the tree and down again."""
    size = len(tree.parents)
    odds = model.odds
    pairs = [[x for row in kind for x in row] for kind in model.pairs.tolist()]
    bonds = [pairs[any(x in odds for x in names)] for names in tree.features]
    own = [math.exp(max(-30.0, min(30.0, sum([odds.get(x, 0.0) for x in names])))) for names in tree.features]
    own[0] *= 1.5  # A page is content unless something speaks against it.
    up = [1.0] * size
    belief = own[:]
    for node in range(size - 1, 0, -1):
        odd, (p00, p01, p10, p11) = belief[node], bonds[node]
        up[node] = (p10 + p11 * odd) / (p00 + p01 * odd)
        parent = tree.parents[node]
        belief[parent] = min(max(belief[parent] * up[node], 1e-250), 1e250)
    full = belief[:]
    for node in range(1, size):
        rest, (p00, p01, p10, p11) = full[tree.parents[node]] / up[node], bonds[node]
        full[node] = min(max(belief[node] * (p01 + p11 * rest) / (p00 + p10 * rest), 1e-250), 1e250)
    return [x / (1 + x) for x in full]


def main_text(page: str | None, model: Model) -> str:
    """The blocks of text in elements that are at least as likely content as not, with a blank line between them."""
    tree = parse(page or "")
    chances = marginals(tree, model)
    return "\n\n".join(text for element, text in tree.texts if chances[element] >= 0.5)


def extract_text(pages: DataFrame, model: Model, html: str = "html", text: str = "text") -> DataFrame:
    """Adds the main text of every page; a column of that name is replaced.

    Character references are decoded and white space inside a block becomes one space. Null and empty
    pages, and pages without content, give an empty text. Repeated rows are treated each alike.
    """
    rest = pages.drop(text)
    kept = rest.columns

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py(), model) for x in batch.column(kept.index(html))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*kept, text])

    return rest.mapInArrow(extract, rest.selectExpr("*", f"'' AS `{text}`").schema)


def label_articles(pages: DataFrame, most: int, html: str = "html", longest: int = 200_000) -> list[str]:
    """At most so many different pages with one article element, that element marked as their content; the same ones each time.

    Pages of more than `longest` characters are not taken, which bounds what reaches the driver.
    """
    single = pages.where((F.length(html) <= longest) & (F.regexp_count(html, F.lit("<article\\b")) == 1))
    single = single.select(F.xxhash64(html).alias("page_hash"), F.col(html).alias("page"))
    chosen = single.select("page_hash").distinct().orderBy("page_hash").limit(most)
    rows = single.join(F.broadcast(chosen), "page_hash").groupBy("page_hash").agg(F.min("page").alias("page")).orderBy("page_hash").collect()
    return [re.sub(r"<article\b([^>]*)>", r"<article\1 main>", row["page"]) for row in rows]


def page_texts(spark: SparkSession, data_dir: str, sample: int = 200) -> DataFrame:
    """The main text of every page.

    The model learns from the made-up labelled pages, which show the parts that pages can have, and from
    a sample of the pages themselves, of those whose own markup names the article.
    """
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    made_up = LABELLED_PAGES.strip().split("\n")
    labelled = made_up * (1 + sample // (4 * len(made_up))) + label_articles(pages, sample)
    return extract_text(pages, train(labelled)).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
