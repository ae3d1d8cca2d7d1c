"""Main text of web pages: the maximum-scoring run of words and tags.

A page is a sequence of words and tags. Words of an article score positive and
tags negative; how much is learnt from pages that mark their article with an
``article`` or ``main`` element. The contiguous run with the highest sum is the
content, and one pass over the page finds it. On top of that, elements that by
their name, role or class hold menus, adverts, comments and the like are left
out wherever they stand, unless they wrap the article itself.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regforge.sources.tables import table_path

#: Elements whose text is never shown, or is no prose.
_SILENT = "script|style|noscript|template|svg|iframe|object|select|textarea|button|canvas|head"
#: Elements that hold no main text wherever they stand; ``header`` only outside an article.
_ASIDE = {"nav", "footer", "aside", "form", "dialog", "menu"}
#: ARIA roles of such elements.
_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alertdialog", "menu", "menubar"}
#: Words in a class or id that name such elements.
_NAMES = set(
    "ad ads advert adverts advertisement sponsored promo promotion banner breadcrumb breadcrumbs menu nav navbar navigation "
    "sidebar footer header masthead comment comments disqus respond reply replies cookie cookies consent gdpr notice popup modal newsletter "
    "subscribe subscription signup login share sharing social related recommended pagination pager widget toolbar skip".split()
)
#: Those of them that also name parts of an article, such as its own header; they count outside articles only.
_LOOSE = {"header", "masthead", "banner", "notice", "promo", "promotion"}
#: Words that show such an element to be part of an article.
_PARTS = {"article", "entry", "post", "section", "content", "story", "chapter"}
#: Elements that stand within a line of text; all others end a block.
_INLINE = set("math mrow mi mn mo ms mtext msup msub msubsup mfrac msqrt mroot semantics a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_ARTICLE = {"article", "main"}
#: A form or an element with a telling name that holds this share of the words wraps the page's text.
_WRAPS = 0.75

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)"
    rf"|<(?P<silent>{_SILENT})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</(?P=silent)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(?P<end2>/?)(?P<tag2>[a-z][^\s/>]*)[^>]*>"
    r"|<[!?/][^>]*>"
    r"|(?P<text>[^<]+|<)",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_WORD = re.compile(r"[a-z]+", re.I)

Weights = dict[str, float]
#: A word and a tag of a kind that the labelled pages lack.
UNSEEN: Weights = {"": 1.0, "<": -0.3}


class Page:
    """A page's tokens. Tags are named ``<p``, and text ``p`` after the block that it is in."""

    def __init__(self, source: str):
        self.kinds: list[str] = []
        self.texts: list[str | None] = []
        #: For an opening tag, where its element ends, if it is closed.
        self.ends: dict[int, int] = {}
        self.opened: list[tuple[int, bool, bool]] = []
        stacks: dict[str, list[int]] = defaultdict(list)
        block = [""]
        for m in _TOKEN.finditer(source):
            text = m["text"]
            if text is not None:
                self._add(block[-1], text)
                continue
            tag = (m["tag"] or m["tag2"] or "").lower()
            if not tag:
                continue
            if m["end"] or m["end2"]:
                if stacks[tag]:
                    self.ends[stacks[tag].pop()] = len(self.kinds)
                if len(block) > 1 and tag == block[-1].split(".")[0]:
                    block.pop()
                self._add("<" + tag, None)
                continue
            names = _names(m["attributes"] or "")
            telling = names & _NAMES if tag not in _ARTICLE and tag not in ("body", "html") else set()
            loose = bool(telling) and telling <= _LOOSE
            marked = bool(telling) and not (loose and names & _PARTS)
            self.opened.append((len(self.kinds), tag in _ASIDE or marked and not loose, tag == "header" or marked and loose))
            if tag not in _EMPTY:
                stacks[tag].append(len(self.kinds))
                if tag not in _INLINE:
                    if tag == "p" and block[-1] == "p":
                        block.pop()
                    block.append(tag + ".aside" * marked)
            self._add("<" + tag, None)
        self.articles = [(i, self.ends.get(i, len(self.kinds))) for i, *_ in self.opened if self.kinds[i][1:] in _ARTICLE]

    def _add(self, kind: str, text: str | None) -> None:
        self.kinds.append(kind)
        self.texts.append(text)

    def aside(self) -> np.ndarray:
        """Which tokens stand in menus, adverts, comments and the like."""
        out = np.zeros(len(self.kinds), dtype=bool)
        wrappers = []
        for i, aside, loose in self.opened:
            if (aside or loose and not any(a < i < b for a, b in self.articles)) and i in self.ends:
                if self.kinds[i][1:] in (_ASIDE | {"header"}) - {"form"}:
                    out[i : self.ends[i] + 1] = True
                else:
                    wrappers.append((i, self.ends[i]))
        if not wrappers:
            return out
        words = np.array([len(t.split()) if t else 0 for t in self.texts])
        # Comments and teasers can be articles too, but the page's own is the longest.
        articles = [(words[a:b][~out[a:b]].sum(), -a) for a, b in self.articles if not out[a]]
        longest = -max(articles)[1] if articles else -1
        for i, end in sorted(wrappers, key=lambda x: x[1] - x[0]):
            left = np.where(out, 0, words)
            if not (i < longest < end or not articles and 0 < _WRAPS * left.sum() <= left[i:end].sum()):
                out[i : end + 1] = True
        return out

    def scores(self, weights: Weights) -> np.ndarray:
        other = {True: weights["<"], False: weights[""]}
        return np.array([weights.get(k, other[t is None]) * (1 if t is None else t.count(" ") + 1 if t.strip() else 0) for k, t in zip(self.kinds, self.texts)])


def _names(attributes: str) -> set[str]:
    """Words of the class and id; a telling role counts as the word nav."""
    found: set[str] = set()
    for name, *value in _ATTRIBUTE.findall(attributes):
        value = "".join(value)
        if name.lower() == "role":
            found |= {"nav"} if value.strip().lower() in _ROLES else set()
        else:
            found |= {w.lower() for w in _WORD.findall(re.sub(r"([a-z])([A-Z])", r"\1 \2", value))}
    return found


def best_run(scores: np.ndarray) -> tuple[int, int]:
    """First and last + 1 position of the contiguous run with the highest sum; the first and longest of equals."""
    total = np.concatenate([[0.0], np.cumsum(scores)])
    lowest = np.minimum.accumulate(total)
    stop = int(np.argmax(total - lowest))
    stop += int(np.flatnonzero((total - lowest)[stop:] >= (total - lowest)[stop] - 1e-9)[-1]) if stop else 0
    start = int(np.flatnonzero(total[: stop + 1] <= lowest[stop] + 1e-9)[0])
    return start, stop


def main_text(source: str | None, weights: Weights) -> str:
    """The main text of a page, one line for each block."""
    page = Page(source or "")
    aside = page.aside()
    scores = np.where(aside, np.minimum(page.scores(weights), 0), page.scores(weights))
    start, stop = best_run(scores)
    blocks: list[list[str]] = [[]]
    for i in range(start, stop):
        text = page.texts[i]
        if text is None:
            if page.kinds[i] == "<br":
                blocks[-1].append(" ")
            elif page.kinds[i][1:] not in _INLINE:
                blocks.append([])
        elif not aside[i]:
            blocks[-1].append(text)
    lines = (" ".join(html.unescape("".join(b)).split()) for b in blocks if b)
    return "\n".join(line for line in lines if line)


def learn(pages: DataFrame, sample: int, column: str = "html") -> Weights:
    """Log odds that a word in each kind of block, and each tag, belongs to the article.

    Counts those of about ``sample`` pages that mark their article. What stands in
    menus and the like is left out of them anyway, so it doesn't count. Kinds
    that these pages lack take the weights ``""`` (a word) and ``"<"`` (a tag).
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[bool, Counter] = {True: Counter(), False: Counter()}
        for batch in batches:
            for source in batch.column(0).to_pylist():
                page = Page(source or "")
                inside = np.zeros(len(page.kinds), dtype=bool)
                for a, b in page.articles:
                    inside[a : b + 1] = True
                if not inside.any():
                    continue
                for kind, text, there, aside in zip(page.kinds, page.texts, inside.tolist(), page.aside().tolist()):
                    if not aside:
                        counts[there][kind] += 1 if text is None else len(text.split())
        rows = [(k, counts[True][k], counts[False][k]) for k in {*counts[True], *counts[False]}]
        yield pa.RecordBatch.from_pylist([{"kind": k, "inside": i, "outside": o} for k, i, o in rows], schema=pa.schema([("kind", pa.string()), ("inside", pa.int64()), ("outside", pa.int64())]))

    marked = pages.select(F.col(column)).where(F.col(column).rlike(rf"(?i)<({'|'.join(sorted(_ARTICLE))})[\s/>]"))
    share = min(1.0, sample / max(1, marked.count()))
    counts = marked.sample(share, seed=5).mapInArrow(count, "kind string, inside long, outside long").groupBy("kind").agg(F.sum("inside"), F.sum("outside")).collect()
    weights = dict(UNSEEN)
    for kind, inside, outside in counts:
        odds = float(np.clip(np.log((inside + 1) / (outside + 1)), -3, 3))
        # A tag inside an article is a small cost, so that tables and lists hold together.
        weights[kind] = min(odds, -0.1) if kind.startswith("<") else odds
    return weights


def extracted(page: Column, weights: Weights) -> Column:
    """The main text of each page source; empty for null."""

    @F.arrow_udf("string")
    def extract(sources: pa.Array) -> pa.Array:
        return pa.array([main_text(source.as_py(), weights) for source in sources], pa.string())

    return extract(page)


def extract_pages(pages: DataFrame, sample: int = 2000, column: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of every page; a column of that name is replaced.

    A null or empty page and one without words give an empty text. Whole pages
    are read, however long. An empty table stays empty. The weights come from about ``sample`` pages
    that mark their article.
    """
    return pages.withColumn(text, extracted(F.col(column), learn(pages, sample, column)))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article text of every page and its length."""
    pages = extract_pages(spark.read.parquet(table_path(sf_dir, "pages")))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
