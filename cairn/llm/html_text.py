"""Main text of web pages by composite text density.

Every element gets the number of characters per tag in its subtree, lowered
where many of them are link text. The element whose children's densities add
up to the most lies in the article. Other parts belong to it when they are at
least as dense as the thinnest element around that one, and so do the headings
and short blocks between them.
"""

from __future__ import annotations

import html
import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm import text

_TAG = re.compile(r"""<(?:(!--)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>|[!?/][^>]*+>)""")
_NAMES = re.compile(r"""(?:^|\s)(class|id|role|style|hidden|aria-hidden)\s*(?:=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)

#: Elements whose content is not markup: everything up to their end tag is dropped.
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp", "noframes"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_BLOCK = {"address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup",
          "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td",
          "tfoot", "th", "thead", "tr", "ul"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: An opening tag ends these open elements, unless one of the second set encloses it more closely.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
         "option": ({"option"}, {"select"})}
_ENDS_P = ({"p"}, {"td", "th", "table", "button", "article", "section", "div", "li", "blockquote"})

#: Elements that are never part of an article.
_NOISE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "svg", "canvas", "object", "audio",
          "video", "head", "datalist"}
#: Words in class names, ids and roles that mark the same things.
_NOISE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs",
                "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer",
                "header", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pager",
                "pagination", "popup", "promo", "related", "reply", "replies", "search", "share", "sharing", "sidebar",
                "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: Words that say where a marked thing stands or how it is built. With any other word beside the mark, as in
#: menu-planning, the name may as well tell what a section is about.
_LAYOUT_WORDS = {"area", "article", "articles", "bar", "block", "body", "bottom", "box", "btn", "button", "buttons", "card",
                 "container", "content", "count", "entry", "footer", "form", "global", "group", "header", "icon", "icons", "inner",
                 "item", "items", "left", "link", "links", "list", "main", "media", "meta", "mobile", "outer", "page", "panel",
                 "post", "posts", "primary", "right", "row", "secondary", "section", "site", "slot", "text", "thread", "title",
                 "top", "unit", "user", "wrap", "wrapper"}
#: What follows these in a class name is a property of the element, not what it is.
_STATE_WORDS = {"has", "is", "no", "with", "without"}
#: Letters that make a block running text.
_PARAGRAPH = 80
#: A section of an article has few links, and at least this share of the article's letters per tag.
_SECTION_DENSITY, _SECTION_LINKS = 0.4, 0.25


def _is_noise(tag: str, attributes: str, in_article: bool) -> bool | None:
    """Whether an element is marked as noise; None if only a word in the name of an article's section says so."""
    if tag in _NOISE or tag == "header" and not in_article:
        return True
    if tag in ("html", "body", "article", "main") or not attributes:
        return False
    doubtful = False
    for name, value in _NAMES.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True
        if name == "style":
            if re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
                return True
            continue
        for one in value.split():
            words = [word for word in re.split(r"[^a-z]+", one) if len(word) > 1]
            named = next((k for k, word in enumerate(words) if word in _STATE_WORDS), len(words))  # page-with-sidebar is a page
            if _NOISE_WORDS.intersection(words[:named]) and not (in_article and "header" in words):
                if not in_article or _NOISE_WORDS.union(_LAYOUT_WORDS).issuperset(words[:named]):
                    return True
                doubtful = True
    return None if doubtful else False


class _Page:
    """Elements in page order with their text; ``end`` is one past an element's last descendant."""

    def __init__(self, source: str):
        self.tags, self.parents, self.ends, self.noise = ["#root"], [0], [0], [False]
        self.texts: list[tuple[int, int, str]] = []  # (element, block, text)
        self._doubtful: list[tuple[int, int]] = []  # (element, article around it)
        self._block, self._open = 0, [0]
        self._depths: dict[str, list[int]] = {}  # where open elements of a tag stand in _open
        self._open_blocks: list[int] = []  # where open block elements stand there
        at, size = 0, len(source)
        last = source.rfind(">")
        while at < size:
            found = _TAG.search(source, at) if at <= last else None
            self._text(source[at:found.start() if found else size])
            if not found:
                break
            at = found.end()
            comment, closing, tag, attributes = found.groups()
            if comment:
                stop = source.find("-->", found.start() + 2)
                at = size if stop < 0 else stop + 3
            elif tag:
                tag = tag.lower()
                if closing:
                    self._close(tag)
                elif tag in _RAW:
                    stop = re.compile(rf"</{tag}\b[^>]*>", re.I).search(source, at)
                    at = stop.end() if stop else size
                else:
                    self._start(tag, attributes)
        while self._open:
            self.ends[self._open.pop()] = len(self.tags)
        self.linked = [False] * len(self.tags)
        for i in range(1, len(self.tags)):
            self.linked[i] = self.linked[self.parents[i]] or self.tags[i] == "a"
        if self._doubtful:
            self._settle_doubts()
        self._spread_noise()

    def _settle_doubts(self) -> None:
        """A section with a name like menu-planning is noise only if its density or links say so, too."""
        n = len(self.tags)
        plain, links = [0] * n, [0] * n
        for i, _, value in self.texts:
            (links if self.linked[i] else plain)[i] += len("".join(value.split()))
        for i in range(n - 1, 0, -1):
            plain[self.parents[i]] += plain[i]
            links[self.parents[i]] += links[i]
        for i, article in self._doubtful:
            density, usual = (plain[k] / (self.ends[k] - k) for k in (i, article))
            self.noise[i] = density < _SECTION_DENSITY * usual or links[i] > _SECTION_LINKS * (plain[i] + links[i])

    def _spread_noise(self) -> None:
        """All below an element marked as noise is noise, unless the element is a wrapper around the article.

        The article is the text under the fewest marks: comments inside a
        page-wide form have the form's mark and their own.
        """
        n, tags, parents = len(self.tags), self.tags, self.parents
        marks, aside, story = [0] * n, [False] * n, [0] * n  # story: the article or main element around each
        for i in range(1, n):
            up = parents[i]
            marks[i] = marks[up] + self.noise[i]
            aside[i] = aside[up] or tags[i] in _NOISE and tags[i] != "form"
            story[i] = i if tags[i] in ("article", "main") else story[up]
        if any(self.noise):
            plain, titled, told, paragraphs = [0] * n, [tag == "h1" for tag in tags], [n] * n, {}
            for i, block, value in self.texts:
                size = 0 if self.linked[i] else len("".join(value.split()))
                if size:
                    plain[i] += size * (not aside[i])
                    if story[i]:
                        told[story[i]] = marks[story[i]]
                    length, least = paragraphs.get(block, (0, n))
                    paragraphs[block] = length + size, min(least, marks[i])
            for i in range(n - 1, 0, -1):
                up = parents[i]
                plain[up] += plain[i]
                titled[up] |= titled[i]
                told[up] = min(told[up], told[i])
            text_marks = min((m for length, m in paragraphs.values() if length >= _PARAGRAPH), default=n)
            for i in range(1, n):
                if self.noise[i]:
                    encloses_story = story[i] != i and told[i] == told[0] < n
                    encloses_most = 2 * plain[i] > plain[0] and (tags[i] == "form" or titled[i] or marks[i] <= text_marks)
                    self.noise[i] = not (encloses_story or encloses_most)
        for i in range(1, n):
            self.noise[i] |= self.noise[parents[i]]

    def _text(self, value: str) -> None:
        if value:
            self.texts.append((self._open[-1], self._block, html.unescape(value)))

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.texts.append((self._open[-1], self._block, " "))
        if tag in _BLOCK:
            self._block += 1
            self._end_open(*_ENDS.get(tag, _ENDS_P))
        elif tag in _ENDS:
            self._end_open(*_ENDS[tag])
        parent = self._open[-1]
        article = self._nearest(("article", "main"))
        noise = _is_noise(tag, attributes, article > 0)
        if noise is None:
            self._doubtful.append((len(self.tags), self._open[article]))
        self.tags.append(tag)
        self.parents.append(parent)
        self.ends.append(len(self.tags))
        self.noise.append(bool(noise))
        if tag not in _VOID:
            self._depths.setdefault(tag, []).append(len(self._open))
            if tag in _BLOCK:
                self._open_blocks.append(len(self._open))
            self._open.append(len(self.tags) - 1)

    def _nearest(self, tags) -> int:
        """Where the innermost open element of ``tags`` stands in ``_open``, 0 if there is none."""
        return max((self._depths[tag][-1] for tag in tags if self._depths.get(tag)), default=0)

    def _end_open(self, ended: set[str], fence: set[str]) -> None:
        closed = self._nearest(fence)
        while (depth := self._nearest(ended)) > closed:
            self._pop(depth)
            if len(ended) == 1:
                return

    def _pop(self, depth: int) -> None:
        for i in self._open[depth:]:
            self.ends[i] = len(self.tags)
            self._depths[self.tags[i]].pop()
        while self._open_blocks and self._open_blocks[-1] >= depth:
            self._open_blocks.pop()
        del self._open[depth:]

    def _close(self, tag: str) -> None:
        if tag in _BLOCK:
            self._block += 1
        depth = self._nearest((tag,))
        # A stray inline end tag does not close the block around it.
        if depth and (tag in _BLOCK or not self._open_blocks or self._open_blocks[-1] < depth):
            self._pop(depth)


def _densities(page: _Page) -> list[float]:
    """Characters per tag of every element's subtree, adjusted for link text."""
    n = len(page.tags)
    chars, link_chars, tags, link_tags = [0] * n, [0] * n, [0] * n, [0] * n
    for i, _, value in page.texts:
        if not page.noise[i]:
            size = len("".join(value.split()))
            chars[i] += size
            link_chars[i] += size * page.linked[i]
    for i in range(n - 1, 0, -1):
        up = page.parents[i]
        if not page.noise[i]:
            chars[up] += chars[i]
            link_chars[up] += link_chars[i]
            tags[up] += tags[i] + 1
            link_tags[up] += link_tags[i] + page.linked[i]
    share = link_chars[0] / max(chars[0], 1)
    out = []
    for c, lc, t, lt in zip(chars, link_chars, tags, link_tags):
        base = math.log(c / max(c - lc, 1) * lc + share * c + math.e)
        ratio = c / max(lc, 1) * max(t, 1) / max(lt, 1)
        out.append(c / max(t, 1) * math.log(ratio) / max(math.log(base), 0.1) if c and ratio > 1 and base > 1
                   else c / max(t, 1) * (ratio > 1))
    return out


def _article_blocks(page: _Page) -> set[int]:
    """The blocks of text that make up the article."""
    density, n = _densities(page), len(page.tags)
    sums = [0.0] * n
    for i in range(1, n):
        if not page.noise[i] and page.tags[i] not in ("#root", "html", "body"):
            sums[page.parents[i]] += density[i]
    best = max(range(n), key=lambda i: (sums[i], -i))
    body = next((i for i in range(n) if page.tags[i] == "body"), 0)
    path, at = [], best
    while at and at != body:
        path.append(at)
        at = page.parents[at]
    root = next((i for i in reversed(path) if page.tags[i] in ("article", "main")), None)
    if root is None and not path:
        root = best
    if root is not None:
        return {block for i, block, _ in page.texts if root <= i < page.ends[root] and not page.noise[i]}

    least, around = min(density[i] for i in (*path, body)), {0, body, *path[1:]}
    dense, holders, nearest = [False] * n, {page.parents[best]}, [0] * n  # nearest: the block element around each
    for i in range(1, n):
        nearest[i] = i if page.tags[i] in _BLOCK else nearest[page.parents[i]]
        dense[i] = dense[page.parents[i]] or i == best
        if not dense[i] and i not in around and not page.noise[i] and page.tags[i] in _BLOCK and density[i] >= max(least, 1):
            dense[i] = True
            holders.add(page.parents[i])
    # Per block in page order: letters, letters in links, and whether it is dense, a heading, or a paragraph beside dense parts.
    found: dict[int, list] = {}
    for i, block, value in page.texts:
        size = len("".join(value.split()))
        if size:
            one = found.setdefault(block, [0, 0, False, False, False])
            if not page.noise[i]:
                one[0] += size
                one[1] += size * page.linked[i]
                one[2] |= dense[i]
                one[3] |= page.tags[nearest[i]] in _HEADINGS
                one[4] |= page.tags[nearest[i]] == "p" and page.parents[nearest[i]] in holders
    order = list(found)
    plain = [2 * found[b][1] < found[b][0] for b in order]
    kept = [k for k, b in enumerate(order) if found[b][2]]
    if not kept:
        return set(order)
    first, last = kept[0], kept[-1]
    for k in range(first - 1, -1, -1):  # the headline, with what stands between it and the text
        if not plain[k]:
            break
        if found[order[k]][3]:
            first = k
    return {b for k, b in enumerate(order) if found[b][2] or plain[k] and (first <= k <= last or found[b][4])}


def main_text(source: str) -> str:
    """The article of one page: blocks in page order, an empty line between them."""
    page = _Page(source)
    chosen = _article_blocks(page)
    blocks: dict[int, list[str]] = {}
    for i, block, value in page.texts:
        if block in chosen and not page.noise[i]:
            blocks.setdefault(block, []).append(value)
    found = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n\n".join(b for b in found if b)


_PAGE = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])


def extract(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, url, text and n_chars, its length.

    Null or empty html gives an empty text; a page without markup is its own
    text; repeated rows are extracted each; other columns are ignored.
    """
    def texts(rows):
        for batch in rows:
            found = [main_text(h) for h in batch.column("html").to_pylist()]
            yield text.batch({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": found,
                              "n_chars": [len(t) for t in found]}, _PAGE)

    needed = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                          F.coalesce("html", F.lit("")).alias("html"))
    return needed.mapInArrow(texts, "page_id long, url string, text string, n_chars long")
