"""Main text of web pages from flat text blocks.

A page is cut into blocks of text. Each block gets its word count and link density, those of its
neighbours, and whether its markup names it as part of the article or of the page's furniture. A
decision tree trained on a small labelled table decides which blocks are the article.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casefile.llm.tables import read

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd "
                   "label mark q rp rt ruby s samp small span strike strong sub sup td th time tt "
                   "u var wbr".split())
UNSEEN = frozenset("head title script style noscript template iframe object svg canvas".split())
IN_HEAD = frozenset("base link meta noscript script style template title".split())
FURNITURE = frozenset("nav header footer aside button select textarea dialog".split())
ARTICLE = frozenset(("article", "main"))

# Words in class, id and role attributes that name page furniture.
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter "
    "notice popup promo promoted promotion recommended related search share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split())
# Those that tell a reader's comment or a teaser from the article, where it is an article element.
CARD_WORDS = frozenset("ad advert advertisement card comment comments promo promoted recommended "
                       "related sponsored teaser".split())
# Words before them say what a page has or lacks, as in has-sidebar.
MODIFIER = re.compile(r"\b(?:has|no|with|without)[-_][\w-]+")
# A tag that the end of a cut page leaves open.
CUT_TAG = re.compile(r"<[A-Za-z/!][^<>]*\Z")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after",
            "furniture", "article")
# Labelled blocks: the features in order (links is the share of words inside links), then 1 for
# article text.
LABELLED_BLOCKS = np.array([
    [1, 1.0, 0, 0.0, 1, 1.0, 1, 0, 0], [2, 1.0, 1, 1.0, 9, 0.0, 1, 0, 0],
    [9, 0.0, 2, 1.0, 8, 0.0, 1, 0, 0], [40, 0.0, 60, 0.0, 12, 0.1, 1, 0, 0],
    [12, 0.1, 80, 0.0, 0, 0.0, 1, 0, 0], [25, 0.2, 30, 0.0, 25, 0.2, 1, 0, 0],
    [70, 0.0, 6, 0.0, 45, 0.0, 1, 0, 0], [3, 0.0, 20, 0.0, 2, 0.5, 1, 0, 0],
    [60, 0.0, 7, 0.0, 55, 0.0, 1, 0, 0], [45, 0.1, 60, 0.0, 3, 1.0, 1, 0, 0],
    [25, 0.0, 45, 0.1, 70, 0.0, 1, 0, 0], [90, 0.2, 0, 0.0, 0, 0.0, 1, 0, 0],
    [7, 0.0, 2, 1.0, 60, 0.0, 1, 0, 0], [4, 0.0, 50, 0.0, 40, 0.1, 1, 0, 0],
    [8, 0.0, 9, 0.0, 35, 0.0, 0, 1, 1], [1, 0.0, 8, 0.0, 50, 0.0, 0, 1, 1],
    [50, 0.0, 1, 0.0, 2, 0.0, 0, 1, 1], [2, 0.0, 50, 0.0, 12, 0.1, 0, 1, 1],
    [30, 0.3, 40, 0.0, 20, 0.0, 0, 1, 1], [5, 1.0, 40, 0.0, 30, 0.0, 0, 1, 1],
    [120, 0.0, 30, 0.0, 0, 0.0, 0, 1, 1], [1, 0.0, 0, 0.0, 0, 0.0, 0, 1, 1],
    [60, 0.0, 7, 0.0, 55, 0.0, 0, 0, 1], [45, 0.1, 60, 0.0, 3, 1.0, 0, 0, 1],
    [25, 0.0, 45, 0.1, 70, 0.0, 0, 0, 1], [90, 0.2, 0, 0.0, 0, 0.0, 0, 0, 1],
    [7, 0.0, 2, 1.0, 60, 0.0, 0, 0, 1], [4, 0.0, 50, 0.0, 40, 0.1, 0, 0, 1],
    [38, 0.05, 2, 0.0, 19, 0.0, 0, 0, 1], [19, 0.0, 38, 0.0, 2, 0.0, 0, 0, 1],
    [14, 0.0, 20, 0.0, 0, 0.0, 0, 0, 1], [22, 0.15, 16, 0.0, 2, 1.0, 0, 0, 1],
    [2, 0.0, 0, 0.0, 38, 0.05, 0, 0, 1], [2, 0.0, 19, 0.0, 24, 0.0, 0, 0, 1],
    [3, 1.0, 2, 1.0, 4, 1.0, 0, 0, 0], [2, 1.0, 3, 1.0, 7, 0.0, 0, 0, 0],
    [15, 0.9, 10, 0.8, 12, 1.0, 0, 0, 0], [30, 0.8, 50, 0.0, 3, 1.0, 0, 0, 0],
    [4, 0.0, 3, 1.0, 2, 1.0, 0, 0, 0], [6, 0.2, 4, 0.0, 0, 0.0, 0, 0, 0],
    [5, 0.0, 90, 0.0, 3, 1.0, 0, 0, 0], [3, 0.0, 5, 0.0, 4, 0.5, 0, 0, 0]])
# Blocks like those that are dropped outside, but inside an article element, belong to it: links and
# neighbours decide only where the markup does not.
OUTSIDE = LABELLED_BLOCKS[(LABELLED_BLOCKS[:, -3:] == 0).all(1)]
LABELLED_BLOCKS = np.vstack([LABELLED_BLOCKS, OUTSIDE + [0, 0, 0, 0, 0, 0, 0, 1, 1]])


def train_tree(table: np.ndarray) -> tuple | int:
    """Decision tree of a labelled table (label last) by Gini impurity, grown until leaves are pure:
    (feature, threshold, at most, above), or a label."""
    x, y = table[:, :-1], table[:, -1].astype(int)
    best = (np.inf, 0, 0.0)
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            below = x[:, feature] <= threshold
            impurity = sum(len(s) * s.mean() * (1 - s.mean()) for s in (y[below], y[~below]))
            best = min(best, (round(impurity, 9), feature, float(threshold)))
    if y.min() == y.max() or best[0] == np.inf:
        return int(y.mean() >= 0.5)
    below = x[:, best[1]] <= best[2]
    return best[1], best[2], train_tree(table[below]), train_tree(table[~below])


def classify(tree: tuple | int, features: tuple) -> int:
    while isinstance(tree, tuple):
        tree = tree[2] if features[tree[0]] <= tree[1] else tree[3]
    return tree


class BlockParser(HTMLParser):
    """Cuts a page into blocks: (text, words, words in links, enclosing kinds from inside out)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple] = []
        self.open: list[tuple[str, str | int]] = []  # tag and what it begins: see _kind
        self.named = 0
        self.pieces: list[str] = []
        self.linked = 0

    def _kind(self, tag: str, attributes: list) -> str | int:
        """What an element begins; a number of its own if it may be furniture or wrap the page, as
        forms do and elements named like furniture."""
        if tag in UNSEEN:
            return "unseen"
        names = " ".join(v for k, v in attributes if k in ("class", "id", "role") and v)
        said = {w.lower() for w in NAME_PART.findall(MODIFIER.sub("", names))} if names else set()
        if tag in ARTICLE and not said & CARD_WORDS:
            return "article"
        inside = self._place() == "article"
        if tag in FURNITURE and not (inside and tag == "header"):
            return "furniture"
        if tag == "form" or tag not in ("html", "body") and FURNITURE_WORDS & said or tag in ARTICLE:
            self.named += 1
            return self.named
        if any(k == "hidden" for k, _ in attributes):
            return "furniture"
        return "link" if tag == "a" else ""

    def _place(self) -> str | int:
        """The innermost enclosing kind, links aside."""
        return next((kind for _, kind in reversed(self.open) if kind and kind != "link"), "")

    def flush(self) -> None:
        words = "".join(self.pieces).split()
        if words:
            self.blocks.append((" ".join(words), len(words), self.linked, [
                kind for _, kind in reversed(self.open) if kind and kind != "link"]))
        self.pieces, self.linked = [], 0

    def _end_head(self) -> None:
        """Anything that cannot stand in a head ends one that is still open."""
        if self.open and self.open[-1][0] == "head":
            self.open.pop()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag not in INLINE:
            self.flush()
        elif tag in ("br", "td", "th"):
            self.pieces.append(" ")
        if tag not in VOID:
            kind = self._kind(tag, attrs)
            if (kind == "furniture" or isinstance(kind, int)) and tag in INLINE:
                self.flush()
            self.open.append((tag, kind))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        ends = [] if at is None else self.open[at:]
        if tag not in INLINE or any(
                kind == "furniture" or isinstance(kind, int) for _, kind in ends):
            self.flush()
        if at is not None and (tag not in INLINE or all(t in INLINE for t, _ in ends)):
            del self.open[at:]

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if self._place() != "unseen":
            self.pieces.append(data)
            if any(kind == "link" for _, kind in self.open):
                self.linked += len(data.split())


def wrappers(blocks: list[tuple]) -> set[int]:
    """Elements that may be furniture but hold most of the unlinked words of the article elements,
    or of a page without any: they wrap the article."""
    articles = [b for b in blocks if "article" in b[3] and "furniture" not in b[3]]
    held: Counter = Counter()
    for _, words, linked, kinds in articles or blocks:
        held.update({kind: max(0, words - linked) for kind in {"", *kinds}})
    return {kind for kind, n in held.items() if isinstance(kind, int) and 2 * n > held[""]}


def place_of(kinds: list, around: set[int]) -> str:
    """Whether a block with these enclosing kinds is furniture, part of an article or neither."""
    if any(kind == "furniture" or isinstance(kind, int) and kind not in around for kind in kinds):
        return "furniture"
    return "article" if "article" in kinds else ""


def main_text(page: str | None, tree: tuple | int) -> str:
    """The article's blocks in page order, one per line."""
    parser = BlockParser()
    parser.feed(CUT_TAG.sub("", page or ""))
    parser.close()
    parser.flush()
    blocks = parser.blocks
    sizes = [(0, 0.0), *[(words, min(1.0, linked / words)) for _, words, linked, _ in blocks],
             (0, 0.0)]
    around = wrappers(blocks)
    places = [place_of(kinds, around) for *_, kinds in blocks]
    return "\n".join(
        block[0] for i, (block, place) in enumerate(zip(blocks, places)) if classify(tree, (
            *sizes[i + 1], *sizes[i], *sizes[i + 2],
            int(place == "furniture"), int(place == "article"))))


def extract_text(page: Column) -> Column:
    """Main text of every page; null and empty pages give an empty text, repeated pages the same."""
    tree = train_tree(LABELLED_BLOCKS)

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pages.map(lambda p: main_text(p, tree))

    return extracted(page)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read(spark, data_dir, "pages")
    return pages.select("page_id", "url", extract_text(F.coalesce("html", F.lit(""))).alias(
        "text")).withColumn("n_chars", F.char_length("text").cast("long"))
