"""Main text of web pages, found by the tag paths that hold long, punctuated text."""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, functions as F

#: Elements that are never part of an article, with all they hold.
LEFT_OUT = {"head", "script", "style", "noscript", "template", "nav", "footer", "aside", "form", "button", "select",
            "textarea", "iframe", "object", "svg", "dialog", "menu"}
#: Words in a class, id or role that mark menus, adverts, notices, comments and the like.
MARKS = {"ad", "ads", "advert", "advertisement", "advertising", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs",
         "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "dialog", "disqus",
         "footer", "gdpr", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination",
         "popup", "promo", "promotion", "related", "replies", "respond", "search", "share", "sharing", "sidebar", "social",
         "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: Those of them for what readers write, which can be longer than the article.
REPLIES = {"comment", "comments", "disqus", "replies", "respond"}
#: Elements that begin a new block of text.
BLOCKS = {"address", "article", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
          "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "li", "main", "ol", "p", "pre",
          "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that a following one of the same group ends, within the nearest holder.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}}
HOLDERS = {"ul", "ol", "dl", "table", "div", "article", "section", "main", "body", "aside", "nav", "footer", "header"}
PUNCTUATION = re.compile(r"[.,;:!?…。，；：！？、]")


class Marked:
    """An element that its class, id or role may mark as no part of the article, and what it holds.

    It is ``named`` if a whole name consists of marks, as in "cookie-notice" but not "has-sidebar".
    """

    def __init__(self, names: list[list[str]]):
        self.named = any(MARKS.issuperset(parts) for parts in names)
        self.replies = any(not REPLIES.isdisjoint(parts) for parts in names)
        self.articles = self.mains = self.chars = self.unnamed_chars = 0

    def holds_content(self, articles: int, chars_elsewhere: int) -> bool:
        """Whether the element is a frame around the article, whatever it is called."""
        if self.mains:
            return True
        most, only = self.chars > chars_elsewhere, self.articles == articles
        if self.replies:
            return not self.named and most and only
        return most and (self.articles > 0 or not self.named) or only and articles > 0 and not self.named


class Blocks(HTMLParser):
    """Collects a page's blocks of text, each with its path of block elements from the root."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # Element, its name in paths, whether it or one around it is left out, and those that may be.
        self.open: list[tuple[str, str, bool, tuple[Marked, ...]]] = []
        self.blocks: list[tuple[tuple[str, ...], str, tuple[Marked, ...]]] = []
        self.articles = 0
        self.text: list[str] = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        known = tag in BLOCKS or tag in LEFT_OUT or any(name == tag for name, *_ in self.open)
        hidden, names = self._hidden(attrs), self._marks(attrs)
        if tag in VOID or not known and not hidden and not names:
            if tag in ("br", "td", "th"):
                self.text.append(" ")
            elif tag == "hr":
                self._end_block()
            return
        self._end_block()
        self._end_implied(tag)
        inside = self.open[-1][2] if self.open else False
        header = tag == "header" and not any(name in ("article", "main") for name, *_ in self.open)
        marks = self.open[-1][3] if self.open else ()
        if names and tag not in ("html", "body", "article", "main"):
            marks = *marks, Marked(names)
        if tag in ("article", "main") and not inside and not hidden:
            self.articles += 1
            for mark in marks:
                mark.articles += 1
                mark.mains += tag == "main"
        step = f"{tag}.{dict(attrs).get('class') or ''}" if tag in HOLDERS else tag
        self.open.append((tag, step, inside or header or hidden and tag not in ("html", "body") or tag in LEFT_OUT, marks))

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self._end_block()
                del self.open[i:]
                return
            if tag in ("p", "li") and self.open[i][0] in HOLDERS:
                return

    def handle_data(self, data: str) -> None:
        if not self.open or not self.open[-1][2]:
            self.text.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Read ``<![...>``, which pages can't hold, as a comment up to the next end of a tag."""
        return self.rawdata.find(">", i) + 1 or -1

    def finish(self, html: str) -> list[tuple[tuple[str, ...], str]]:
        self.feed(html)
        self.close()
        self._end_block()
        unnamed_chars = 0  # those in no element that is named by marks
        for _, text, marks in self.blocks:
            unnamed = 0 if any(mark.named for mark in marks) else len(text)
            unnamed_chars += unnamed
            for mark in marks:
                mark.chars += len(text)
                mark.unnamed_chars += unnamed
        dropped = {mark for mark in {mark for _, _, marks in self.blocks for mark in marks}
                   if not mark.holds_content(self.articles, unnamed_chars - mark.unnamed_chars)}
        return [(path, text) for path, text, marks in self.blocks if dropped.isdisjoint(marks)]

    def _end_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            # The root comes first, since text may lie outside all elements.
            self.blocks.append((("", *(step for _, step, *_ in self.open)), text, self.open[-1][3] if self.open else ()))
        self.text = []

    def _end_implied(self, tag: str) -> None:
        """End an open paragraph or list item that this element cannot lie in."""
        ended = SIBLINGS.get(tag, set()) | {"p"}
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in ended:
                del self.open[i:]
            elif self.open[i][0] in HOLDERS:
                return

    @staticmethod
    def _hidden(attrs: list) -> bool:
        named = {name: (value or "").lower() for name, value in attrs}
        return "hidden" in named or "display:none" in named.get("style", "").replace(" ", "")

    @staticmethod
    def _marks(attrs: list) -> list[list[str]]:
        """The words of each class, id and role that has a mark among them."""
        names = " ".join((value or "").lower() for name, value in attrs if name in ("class", "id", "role")).split()
        return [parts for name in names if not MARKS.isdisjoint(parts := re.findall("[a-z]+", name))]


def main_text(html: str | None) -> str:
    """The blocks of a page's article, each with single blanks, joined by two line ends.

    Text length and punctuation are summed for each path of block elements and divided by
    its number of blocks.  Both ratios are smoothed over neighbouring paths, multiplied and
    compared with their spread: paths above it hold content.  The elements that hold them are
    the article, whose headings, lists and short paragraphs belong to the text as well.
    """
    blocks = Blocks().finish(html or "")
    if not blocks:
        return ""
    sums: dict[tuple, list[int]] = defaultdict(lambda: [0, 0, 0])
    for path, text in blocks:
        for i, value in enumerate((len(text), len(PUNCTUATION.findall(text)), 1)):
            sums[path][i] += value
    paths = list(sums)
    lengths = _smoothed([chars / n for chars, _, n in sums.values()])
    signs = _smoothed([(1 + marks) / n for _, marks, n in sums.values()])
    fused = [a * b for a, b in zip(lengths, signs)]
    mean = sum(fused) / len(fused)
    spread = (sum((score - mean) ** 2 for score in fused) / len(fused)) ** 0.5
    holders = {_holder(path) for path, score in zip(paths, fused) if score >= min(spread, max(fused))}
    named = {holder for holder in holders if holder[-1].split(".")[0] in ("article", "main")}
    return "\n\n".join(text for path, text in blocks
                       if any(path[:len(holder)] == holder for holder in named or holders))


def _smoothed(values: list[float]) -> list[float]:
    """Weighted means of each value (2) and its neighbours (1 each, at most the value's own size)."""
    padded = [values[0], *values, values[-1]]
    return [(min(a, b) + 2 * b + min(b, c)) / 4 for a, b, c in zip(padded, padded[1:], padded[2:])]


def _holder(path: tuple[str, ...]) -> tuple[str, ...]:
    """The article or main element around a path, or else the nearest division or the body."""
    tags = [step.split(".")[0] for step in path]
    for name in ("article", "main"):
        if name in tags:
            return path[:tags.index(name) + 1]
    return path[:max((i for i, tag in enumerate(tags) if tag in ("div", "body")), default=0) + 1] 


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """Every page's id and url with ``text``, its main text, and ``n_chars``, its code points.

    A null or empty page, and one without text outside menus, adverts and the like, has an
    empty text.  Repeated rows come back as often as they went in.
    """

    @F.pandas_udf("string")
    def texts(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    found = pages.select(id_col, url_col, texts(F.col(html_col)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
