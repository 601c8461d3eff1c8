"""Extraction of a web page's main text by boosted trees over its elements.

Each block element is described by its own and its subtree's text, its links,
markup, depth, neighbours and attribute words.  Boosted trees score it as main
text, as a part around it, or as mere scaffold.  A pass over the tree then picks
the best labels that agree with each other: nothing below a menu is main text,
and what lies within main text is main text or an insert, such as an advert.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfare.llm.boosting import BoostedTrees, fit_trees
from tripfare.llm.layouts import BOILERPLATE, CONTENT, LABEL, SCAFFOLD, labelled_pages
from tripfare.llm.words import text_slices

#: Elements that start a block of text.
BLOCKS = (
    "html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tr pre blockquote figure figcaption "
    "nav header footer aside form fieldset details summary address center hgroup dialog menu search"
).split()
#: Elements whose text is never shown as text of the page.
SILENT = "title script style noscript template svg textarea select button iframe object canvas audio video".split()
#: Silent elements that hold no markup: only their own end tag ends them.
RAW = ("title", "script", "style", "textarea")
#: Elements that separate words but start no block.
SPACES = "br td th hr img input wbr option label".split()
#: Elements that a start tag ends if it is open below the nearest of the boundaries.
CLOSES = {"li": ("ul", "ol", "menu"), "tr": ("table",), "dt": ("dl",), "dd": ("dl",)}
_BLOCKS, _SILENT, _SPACES = frozenset(BLOCKS), frozenset(SILENT), frozenset(SPACES)
_NAME = re.compile(r"[a-z]+(?:-[a-z]+)*")
_NAMED = re.compile(r"""(?:^|[\s"'/])(class|id|role|%s)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""" % LABEL, re.I)
#: A comment, a tag with its quoted attributes, or any other declaration.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"'<]|"[^"<]*"|'[^'<]*')*+|[^>]*)>|<[!?/][^>]*>""", re.S)


class _Tree:
    """Block elements in page order, and the text blocks with the element that holds them.

    Only pages to learn from are ``labelled``; elsewhere the mark has no meaning.
    """

    def __init__(self, html: str, labelled: bool = True):
        self.labelled = labelled
        self.tags, self.parents, self.names, self.labels = ["root"], [-1], [()], [SCAFFOLD]
        self.own, self.linked = [0], [0]
        self.open, self.texts, self.buffer = [0], [], []
        # No tag ends after the last ">", so none is looked for there: pages full of unclosed tags stay quick.
        self.link, self.last, at = False, html.rfind(">") + 1, 0
        while found := _MARKUP.search(html, at, self.last):
            if found.start() > at:
                self.add(html[at : found.start()])
            at = found.end()
            end, tag, attributes = found.groups()
            if not tag:
                if found[0].startswith("<!--") and not found[0].endswith("-->"):
                    at = len(html)  # a comment without an end
                continue
            tag = tag.lower()
            if end:
                self.end(tag)
            elif tag in _BLOCKS:
                self.start(tag, attributes)
            elif tag in _SPACES:
                self.buffer.append(" ")
            elif tag == "a":
                self.link = True
            elif tag in _SILENT and not attributes.endswith("/"):
                at = self.skip(html, at, tag)
        self.add(html[at:])
        self.end_block()

    def skip(self, html: str, at: int, silent: str) -> int:
        """Where the silent element ends: after its end tag, or else where an element around it ends."""
        if silent in RAW:
            close = _ends(silent).search(html, at)
            return close.end() if close else len(html)
        around, inside = {self.tags[i] for i in self.open}, []
        while found := _MARKUP.search(html, at, self.last):
            at = found.end()
            end, tag, attributes = found.groups()
            tag = (tag or "").lower()
            if end and tag == silent:
                return at
            if end and tag in inside:
                while inside.pop() != tag:
                    pass
            elif end and tag in around:
                return found.start()
            elif not end and tag in RAW and not attributes.endswith("/"):
                at = self.skip(html, at, tag)
            elif not end and (tag in _BLOCKS or tag == "foreignobject"):
                # A drawing has no blocks of text, so one that starts there ends it.
                if silent == "svg" and tag in _BLOCKS and "foreignobject" not in inside:
                    return found.start()
                inside.append(tag)
        return len(html)

    def add(self, text: str) -> None:
        if text:
            self.buffer.append(text)
            if self.link:
                self.linked[self.open[-1]] += len(text)

    def end_block(self) -> None:
        if self.buffer:
            text = " ".join(unescape("".join(self.buffer)).split())
            self.buffer.clear()
            if text:
                self.texts.append((self.open[-1], text))
                self.own[self.open[-1]] += len(text)

    def start(self, tag: str, attributes: str) -> None:
        self.end_block()
        if self.tags[self.open[-1]] == "p":
            self.open.pop()
        elif tag in CLOSES:
            for at in range(len(self.open) - 1, 0, -1):
                name = self.tags[self.open[at]]
                if name in CLOSES[tag]:
                    break
                if name == tag or {name, tag} == {"dt", "dd"}:
                    del self.open[at:]
                    break
        above, names = self.open[-1], ()
        label = self.labels[above]
        for key, value in _NAMED.findall(attributes) if attributes else ():
            if key.lower() == LABEL:
                label = int(value.strip("\"'")) if self.labelled else label
            else:
                names += tuple(_NAME.findall(value.lower()))
        self.open.append(len(self.tags))
        self.tags.append(tag)
        self.parents.append(above)
        self.names.append(names)
        self.labels.append(label)
        self.own.append(0)
        self.linked.append(0)

    def end(self, tag: str) -> None:
        if tag == "a":
            self.link = False
        elif tag in _SPACES:
            self.buffer.append(" ")
        elif tag in _BLOCKS:
            for at in range(len(self.open) - 1, 0, -1):
                if self.tags[self.open[at]] == tag:
                    self.end_block()
                    self.link = False
                    del self.open[at:]
                    break


@lru_cache(maxsize=None)
def _ends(tag: str) -> re.Pattern:
    """The end tag of an element without markup."""
    return re.compile(rf"</{tag}\b[^>]*>", re.I)


_TAG_NUMBER = {t: i for i, t in enumerate(["root", *BLOCKS])}
NUMBERS = 14


def _features(tree: _Tree, vocabulary: dict[str, int]) -> np.ndarray:
    """One row per element: sizes and places, its element, its names and those above it."""
    n = len(tree.tags)
    parent = np.array(tree.parents)
    text, links, size = np.array(tree.own, float), np.array(tree.linked, float), np.ones(n)
    depth, index, brothers = [0] * n, [0] * n, [0] * n
    for i in range(1, n):
        up = tree.parents[i]
        depth[i], index[i] = depth[up] + 1, brothers[up]
        brothers[up] += 1
    whole, linked, count = text.tolist(), links.tolist(), size.tolist()
    for i in range(n - 1, 0, -1):
        up = tree.parents[i]
        whole[up] += whole[i]
        linked[up] += linked[i]
        count[up] += count[i]
    whole, linked, count, family = map(np.array, (whole, linked, count, brothers))
    total, up = max(whole[0], 1), np.maximum(parent, 0)
    out = np.zeros((n, NUMBERS + 2 * len(_TAG_NUMBER) + 2 * len(vocabulary)), np.float32)
    out[:, :NUMBERS] = np.stack(
        [
            text, whole, whole / total, linked / np.maximum(whole, 1), whole / count, count, depth, index, family[up],
            np.array(index) / np.maximum(family[up], 1), whole / np.maximum(whole[up], 1), linked[up] / np.maximum(whole[up], 1), family, np.log1p(whole[up]),
        ],
        1,
    )
    own = NUMBERS + np.array([_TAG_NUMBER[t] for t in tree.tags])
    out[np.arange(n), own] = 1
    words = NUMBERS + 2 * len(_TAG_NUMBER)
    for i, names in enumerate(tree.names):
        for name in names:
            for part in {name, *name.split("-")}:
                if part in vocabulary:
                    out[i, words + vocabulary[part]] = 1
    # What stands anywhere above counts apart from what the element is itself.
    tags, named = slice(NUMBERS, NUMBERS + len(_TAG_NUMBER)), slice(words, words + len(vocabulary))
    for i in range(1, n):
        up = tree.parents[i]
        out[i, tags.stop : words] = np.maximum(out[up, tags.stop : words], out[up, tags])
        out[i, named.stop :] = np.maximum(out[up, named.stop :], out[up, named])
    return out


@lru_cache(maxsize=1)
def train_main_text_model() -> tuple[BoostedTrees, dict[str, int]]:
    """Fit the trees on labelled layouts; every call gives the same model."""
    trees = [_Tree(page) for page in labelled_pages()]
    words = sorted({p for t in trees for names in t.names for n in names for p in (n, *n.split("-"))})
    vocabulary = {w: i for i, w in enumerate(words)}
    x = np.concatenate([_features(t, vocabulary) for t in trees])
    return fit_trees(x, NUMBERS, np.concatenate([t.labels for t in trees]), 3), vocabulary


#: How much better an insert within main text must score than more main text.
INSERT = 1.5


def consistent_labels(parents: list[int], scores: np.ndarray) -> list[int]:
    """The labels with the highest summed score under which no element contradicts those above it."""
    best = scores.tolist()
    for i in range(len(parents) - 1, 0, -1):
        s, c, b = best[i]
        up = best[parents[i]]
        up[SCAFFOLD] += max(s, c, b)
        up[CONTENT] += max(c, b - INSERT)
        up[BOILERPLATE] += b
    labels = [SCAFFOLD] * len(parents)
    for i in range(1, len(parents)):
        s, c, b = best[i]
        above = labels[parents[i]]
        if above == BOILERPLATE or b > (c + INSERT if above == CONTENT else max(s, c)):
            labels[i] = BOILERPLATE
        else:
            labels[i] = CONTENT if above == CONTENT or c >= s else SCAFFOLD
    return labels


def page_texts(pages: list[str | None], model: tuple[BoostedTrees, dict[str, int]]) -> list[str]:
    """The main text of each page, its blocks joined by line feeds."""
    trees, (boosted, vocabulary) = [_Tree(p or "", labelled=False) for p in pages], model
    if not trees:
        return []
    scores = boosted.scores(np.concatenate([_features(t, vocabulary) for t in trees]))
    scores -= np.log(np.exp(scores - scores.max(1, keepdims=True)).sum(1, keepdims=True)) + scores.max(1, keepdims=True)
    out, begin = [], 0
    for tree in trees:
        labels = consistent_labels(tree.parents, scores[begin : begin + len(tree.tags)])
        begin += len(tree.tags)
        out.append("\n".join(text for at, text in tree.texts if labels[at] == CONTENT))
    return out


def extract_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Replace column ``html`` by the page's main text and its ``n_chars``.

    Character references are decoded, white space within a block becomes one
    space, and blocks follow one another in page order.  Null, empty and
    text-less pages give an empty text.  Other columns pass through, except
    ones named as the results.
    """
    others = [c for c in pages.columns if c not in (html, text, "n_chars")]
    shared = pages.sparkSession.sparkContext.broadcast(train_main_text_model())

    def extract(batches):
        for batch in text_slices(batches, "html", 1 << 20):
            texts = page_texts(batch.column(0).to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], [*others, text, "n_chars"]
            )

    schema = pages.select(*[F.col(f"`{c}`") for c in others], F.lit("").alias(text), F.lit(0).cast("long").alias("n_chars")).schema
    return pages.select(F.col(html).alias("html"), *[F.col(f"`{c}`") for c in others]).mapInArrow(extract, schema)


def main_text_of_pages(spark, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html"))
