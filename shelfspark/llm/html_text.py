"""Main text of HTML pages by line-block distribution."""

from __future__ import annotations

import html
import itertools
import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(r"""<!--.*?(?:-->|$)|<(/?)([A-Za-z][\w:-]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>|<[!?][^>]*>""", re.S)

#: Elements whose text is never part of an article; of the first kind, the content isn't markup either.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math", "object"}
ASIDE = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog", "fieldset", "label"}
#: Elements without content, and those that start a new block of text.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCK = {
    "address", "article", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "figcaption", "figure",
    "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "li", "main", "ol", "p", "pre", "section", "summary", "table",
    "tbody", "tfoot", "thead", "tr", "ul",
} | ASIDE
#: Names in an element's class, id or role that mark it as no part of the article. Only whole names count, with common
#: additions: "site-footer" and "ad-box" do, "has-sidebar" and "comments-open" don't.
_MARKS = (
    "ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent|notice|alert|popup|modal|overlay|side-?bar|"
    "navigation|nav|navbar|menu|breadcrumbs?|comments?|discussion|disqus|replies|respond|share|sharing|social|related|"
    "recommended|newsletter|subscribe|signup|paywall|pagination|pager|footer|header|masthead|toolbar|widget|search|"
    "contentinfo|complementary"
)
MARKED = re.compile(
    "(?:(?:site|page|main|top|bottom|left|right|global|primary|secondary|sticky|post|article)[-_])?"
    f"(?:{_MARKS})(?:[-_]?(?:{_MARKS}|box|bar|container|wrapper|wrap|section|block|list|area|links?|[0-9]+))*", re.I
)
NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements that may be left open, with the start tags that end them beside the end of what they lie in.
LEFT_OPEN = {"p": BLOCK, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}}
LISTS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

#: Of several stretches of text far apart, those count that have this share of the longest one's text.
LEAST_SHARE = 1 / 3


@dataclass
class Line:
    """A block of text: its characters outside links, its article element (0: none), and the blank lines before it."""

    text: str
    own: int
    article: int
    blank: int


def _is_marked(attributes: str) -> bool:
    names = " ".join("".join(found) for found in NAMES.findall(attributes)).split()
    return any(map(MARKED.fullmatch, names))


class LeftOut:
    """An element that is being left out, and how many of its kind, or lists around such items, are open."""

    def __init__(self, name: str):
        self.name, self.depth = name, 1

    def ended_by(self, name: str, closes: bool) -> tuple[bool, bool]:
        """Whether a tag ends the element, and whether that is all it does."""
        if self.name not in LEFT_OPEN:
            self.depth += (name == self.name) * (-1 if closes else 1)
            return self.depth == 0, True
        if name in LISTS.get(self.name, ()):
            self.depth += -1 if closes else 1
            return self.depth == 0, False
        own_end = closes and name == self.name
        outside = name in BLOCK if self.name == "p" else not closes and name in LEFT_OPEN[self.name]
        return self.depth == 1 and (own_end or outside), own_end


def text_lines(page: str) -> list[Line]:
    """The page's blocks of text in order, stripped of markup.

    Blocks that can't belong to the article, such as menus, adverts and comments, are left out. Blank lines are the most
    that follow each other before a block. Markup and what is left out add none, as they also stand in the middle of articles.
    """
    lines: list[Line] = []
    parts: list[str] = []
    own, linked, heading = 0, False, False
    blank = 0
    dropped: LeftOut | None = None
    articles, inside, at = 0, [], 0

    def close_block() -> None:
        nonlocal blank, own
        content = " ".join(html.unescape("".join(parts)).split())
        if content:
            lines.append(Line(content, own, inside[-1] if inside else 0, blank))
            blank = 0
        own = 0
        parts.clear()

    while True:
        tag = TAG.search(page, at)
        text = page[at : tag.start() if tag else len(page)]
        if not dropped:
            parts.append(text)
            if heading or not linked:
                own += len(text.strip())
            if text.isspace():
                blank = max(blank, text.count("\n") - 1)
        if tag is None:
            break
        at = tag.end()
        if tag[2] is None:
            continue
        name, closes = tag[2].lower(), bool(tag[1])
        if not closes and name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else at if name in ("title", "textarea") else len(page)
            continue
        if dropped:
            ended, used_up = dropped.ended_by(name, closes)
            if not ended:
                continue
            dropped = None
            if used_up:
                continue
        if name == "a":
            linked = not closes
        elif name in HEADINGS:
            heading = not closes
        if not closes and name not in VOID and (name in ASIDE or name not in ("html", "body", "main") and _is_marked(tag[3])):
            close_block()
            dropped = LeftOut(name)
        elif name in ("article", "main"):
            close_block()
            if not closes:
                articles += 1
                inside.append(articles)
            elif inside:
                inside.pop()
        elif name in BLOCK:
            close_block()
        elif name in ("br", "td", "th"):
            parts.append(" ")
    close_block()
    return lines


def stretches(weights: list[int], window: int) -> list[tuple[int, int]]:
    """Where text surges and dives: the first line of each stretch and the one after its last.

    The text of every `window` neighbouring lines is summed up. A stretch surges at a line with text that follows a window
    without any, and dives after the last line with text before the next such window.
    """
    sums = [0, *itertools.accumulate(weights)]
    n, found, surge = len(weights), [], None
    for at, weight in enumerate(weights):
        if weight and surge is None:
            surge = at
        if weight and sums[min(at + 1 + window, n)] == sums[at + 1]:
            found.append((surge, at + 1))
            surge = None
    return found


def main_text(page: str, window: int = 4) -> str:
    """The text of the article: the lines between the surge and the dive of text, joined by empty lines.

    A line weighs as much as the characters it has. In a page that marks article elements, only lines of the one with the
    longest text weigh anything. In others, blank lines and lines of nothing but links don't, unless there is nothing else; so
    menus before and after the article lie outside. Of several stretches, those with at least a third of the longest one's
    text are kept.
    """
    lines = text_lines(page)
    marked: dict[int, int] = {}
    for line in lines:
        marked[line.article] = marked.get(line.article, 0) + len(line.text)
    marked.pop(0, None)
    if marked:
        article = max(marked, key=marked.get)
        texts = [line.text for line in lines if line.article == article]
        weights = [len(text) for text in texts]
    else:
        linked_only = not any(line.own for line in lines)
        texts, weights = [], []
        for line in lines:
            texts += [""] * line.blank + [line.text]
            weights += [0] * line.blank + [len(line.text) if linked_only else line.own]
    found = stretches(weights, window)
    sizes = [sum(weights[start:end]) for start, end in found]
    kept = [texts[start:end] for (start, end), size in zip(found, sizes) if size >= LEAST_SHARE * max(sizes)]
    return "\n\n".join(text for part in kept for text in part if text)


def extract_text(pages: DataFrame, page: str = "html", text: str = "text") -> DataFrame:
    """Add the column `text`: the main text of every whole page, empty for null pages and pages without one.

    A column that is already called so is replaced.
    """

    @F.pandas_udf("string")
    def extract(batch: pd.Series) -> pd.Series:
        return pd.Series([main_text(x) if x else "" for x in batch], dtype=object)

    return pages.withColumn(text, extract(F.col(page)))
