"""Main text of web pages by tag-path ratios.

Every text block of a page belongs to the path of block-level tags from the
root to it. Characters outside links and punctuation are counted per path;
their means, fused, tell paths of running text from those of menus and labels.

Tags, roles, classes and ids can name an element as surroundings (a menu,
sidebar, advert, form, comments and so on). Such a name counts only where the
element doesn't hold most of the running text, so a wrapper called
"has-sidebar" or a form around the whole page hides nothing. Text in
surroundings scores 0.

All other text is pooled over the region its path lies in (its article or main
element, else its parent), and regions below a share of the best score are
dropped. On a page without article or main, the innermost element around all
running text takes their place, and all text in it stays, however short.

The time taken grows in proportion to the page, also where tags, quotes or
elements are never closed.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

THRESHOLD = 0.2

_MARKUP = re.compile(r"<!--|<(/?)([a-zA-Z][\w:-]*+)|<[!?/]")
_QUOTE_OR_END = re.compile(r"[\"'>]")
_BRACKET = re.compile(r"[<>]")
# Elements whose content is no text of the page. Markup in the first ones is plain text, the others can hold their like.
_RAW = frozenset("script style noscript iframe title textarea".split())
_NESTING = frozenset("template svg object canvas math select".split())
_TAGS = {tag: re.compile(rf"<(/?){tag}\b", re.I) for tag in _NESTING}
_CLOSING = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in _RAW}
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_WORD = re.compile(r"[a-z]+")
_PUNCTUATION = re.compile(r"[.,;:!?。，、！？؟]")

# Elements that flow inside a block of text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark picture q rp rt ruby s samp small source span strike "
    "strong sub sup time tt u var wbr".split()
)
# A head's closing tag may be left out; all that it can hold is known by its own tags.
_VOID = frozenset("area base br col embed head hr img input link meta param source track wbr".split())
# Elements and names that mark text around the article.
_AROUND = frozenset("nav header footer aside form button dialog menu".split())
_AROUND_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer form header login masthead menu modal nav navbar navigation newsletter notice notices notification pagination "
    "popup promo promotion related replies respond search share sharing sidebar signup social sponsor sponsored subscribe teaser toolbar widget".split()
)
# Elements that can hold an article, and those that are only a part of one.
_CONTAINERS = frozenset("html body div section".split())
_PARTS = frozenset("blockquote dd details dl dt figure li ol p pre table tbody tfoot thead tr ul".split())
_COMMENTS = frozenset("comment comments disqus replies respond".split())
# Paths whose ratio reaches this share of the page's typical one hold running text.
_RUNNING = 0.5
# Shares of the running text from which on an element's name doesn't count. The next one is for pages on which the last left none.
_MOST = (0.5, 0.1)
# An open element of the key ends when one of its tags begins.
_ENDED_BY = {
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "tbody", "tfoot"]),
    "td": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
    "th": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
    "option": frozenset(["option"]),
}


def _surroundings(tag: str, attributes: str) -> frozenset[str]:
    """The names by which an element may be no part of the article."""
    if tag in _AROUND:
        return frozenset([tag])
    if tag in ("html", "body", "article", "main") or "=" not in attributes:
        return frozenset()
    return _AROUND_NAMES.intersection(w for m in _NAMES.findall(attributes) for w in _WORD.findall("".join(m).lower()))


class _Scanner:
    """Finds a page's markup in one pass from start to end."""

    def __init__(self, page: str):
        self.page, self.unclosed, self.first = page, set(), (0, -1)

    def tag_end(self, at: int) -> int:
        """The end of the tag whose attributes begin at ``at``; 0 if it has none. Calls must go forward."""
        if not self.first[0] <= at <= self.first[1]:
            m = _QUOTE_OR_END.search(self.page, at)
            self.first = at, m.start() if m else len(self.page)
        mark, passed = self.first[1], []
        while mark < len(self.page) and mark not in self.unclosed:
            if self.page[mark] == ">":
                return mark + 1
            passed.append(mark)
            closing = self.page.find(self.page[mark], mark + 1)
            m = _QUOTE_OR_END.search(self.page, closing + 1) if closing >= 0 else None
            mark = m.start() if m else len(self.page)
        self.unclosed.update(passed)
        return 0

    def markup(self, at: int) -> tuple[int, int, bool, str, str] | None:
        """The next markup: start, end, whether it closes an element, tag (empty for comments and the like) and attributes."""
        while m := _MARKUP.search(self.page, at):
            if m[2] and (end := self.tag_end(m.end())):
                return m.start(), end, bool(m[1]), m[2].lower(), self.page[m.end() : end - 1]
            if m[2] and not m[1]:
                bracket = _BRACKET.search(self.page, m.end())
                if bracket and bracket[0] == "<":  # no tag, but text with a "<"
                    at = m.end()
                    continue
                return m.start(), bracket.end() if bracket else len(self.page), False, "", ""
            closing = "-->" if m[0] == "<!--" else ">"
            end = self.page.find(closing, m.end())
            return m.start(), end + len(closing) if end >= 0 else len(self.page), False, "", ""
        return None


class _Unseen:
    """Where the elements of a page end whose content is no text of it."""

    def __init__(self, page: str):
        self.page, self.ends, self.unclosed = page, {}, set()

    def end(self, tag: str, start: int, after: int) -> int:
        """The end of the element that opens at ``start``. Without a closing tag code and titles end at the next markup, others at once."""
        if tag in _RAW:
            closing = None if tag in self.unclosed else _CLOSING[tag].search(self.page, after)
            if closing:
                return closing.end()
            self.unclosed.add(tag)
        else:
            if tag not in self.ends:
                self.ends[tag] = self._pairs(tag)
            if start in self.ends[tag]:
                return self.ends[tag][start]
        if tag not in ("script", "style", "title"):
            return after
        following = self.page.find("<", after)
        return following if following >= 0 else len(self.page)

    def _pairs(self, tag: str) -> dict[int, int]:
        opened, ends, at, scanner = [], {}, 0, _Scanner(self.page)
        while m := _TAGS[tag].search(self.page, at):
            at = scanner.tag_end(m.end()) or m.end()
            if self.page[at - 1] != ">":
                continue
            if not m[1]:
                if not _is_empty(tag, self.page[m.end() : at - 1]):
                    opened.append(m.start())
            elif opened:
                ends[opened.pop()] = at
        return ends


def _is_empty(tag: str, opening: str) -> bool:
    """Whether an opening tag closes itself, which only drawings and formulas can."""
    return tag in ("svg", "math") and opening.endswith("/")


@dataclass
class _Block:
    """A piece of text without block-level tags in it."""

    element: int
    text: str
    plain: int  # characters outside links
    stops: int


@dataclass
class _Tree:
    """A page's block-level elements, numbered in page order from the root, 0, and its blocks of text."""

    tag: list[str] = field(default_factory=lambda: [""])
    parent: list[int] = field(default_factory=lambda: [0])
    path: list[int] = field(default_factory=lambda: [0])  # equal for elements with equal tags from the root on
    names: list[frozenset[str]] = field(default_factory=lambda: [frozenset()])
    blocks_before: list[int] = field(default_factory=lambda: [0])
    region: list[int] = field(default_factory=lambda: [0])  # per path: the path over which its text is pooled
    in_article: list[bool] = field(default_factory=lambda: [False])  # per path
    blocks: list[_Block] = field(default_factory=list)
    _paths: dict[tuple[int, str], int] = field(default_factory=dict)

    def add(self, tag: str, parent: int, names: frozenset[str]) -> int:
        above = self.path[parent]
        path = self._paths.setdefault((above, tag), len(self.region))
        if path == len(self.region):
            article = tag in ("article", "main")
            self.region.append(self.region[above] if self.in_article[above] else path if article else above)
            self.in_article.append(self.in_article[above] or article)
        self.tag.append(tag)
        self.parent.append(parent)
        self.path.append(path)
        self.names.append(names)
        self.blocks_before.append(len(self.blocks))
        return len(self.tag) - 1

    def sums(self, values: dict[int, int]) -> list[int]:
        """Per element, the sum of the values of all elements in it, itself included."""
        held = [values.get(e, 0) for e in range(len(self.tag))]
        for e in range(len(held) - 1, 0, -1):
            held[self.parent[e]] += held[e]
        return held


def _parsed(page: str) -> _Tree:
    """The page's elements and blocks of text, but for scripts, drawings and the like."""
    tree, stack, places = _Tree(), [0], defaultdict(list)  # places: where the open elements of a tag are in the stack
    text: list[str] = []
    at, linked, in_link, scanner, unseen = 0, 0, False, _Scanner(page), _Unseen(page)

    def close_block() -> None:
        nonlocal linked
        if text and (clean := " ".join(html.unescape("".join(text)).split())):
            tree.blocks.append(_Block(stack[-1], clean, max(len(clean) - linked, 0), len(_PUNCTUATION.findall(clean))))
        text.clear()
        linked = 0

    def close(depth: int) -> None:
        while len(stack) > depth:
            places[tree.tag[stack.pop()]].pop()

    while found := scanner.markup(at):
        start, end, closing, tag, attributes = found
        if start > at:
            text.append(page[at:start])
            linked += (start - at) * in_link
        at = end
        if not tag:
            continue
        if tag in _RAW or tag in _NESTING:
            if not closing and not _is_empty(tag, attributes):
                at = unseen.end(tag, start, at)
            continue
        if tag == "a":
            in_link = not closing
        names = frozenset() if closing else _surroundings(tag, attributes)
        if tag in _INLINE and not names and not places[tag]:
            continue
        if tag == "br":
            text.append(" ")
            continue
        close_block()
        if closing:
            place = places[tag][-1] if places[tag] else 0
            if tag == "p":
                inside = place == len(stack) - 1
            else:
                inside = tag not in _ENDED_BY or all(not places[t] or places[t][-1] < place for t in ("article", "main", "body"))
            if place and inside:
                close(place)
        elif tag not in _VOID:
            last = tree.tag[stack[-1]]
            if last == "p" or tag in _ENDED_BY.get(last, ()):
                close(len(stack) - 1)
                if tag in _ENDED_BY.get(tree.tag[stack[-1]], ()):
                    close(len(stack) - 1)
            if not attributes.endswith("/"):
                places[tag].append(len(stack))
                stack.append(tree.add(tag, stack[-1], names))
    text.append(page[at:])
    linked += (len(page) - at) * in_link
    close_block()
    return tree


def _running(tree: _Tree) -> list[bool]:
    """For each block, whether the ratios of its path are those of running text."""
    count: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0])
    for b in tree.blocks:
        path = count[tree.path[b.element]]
        path[0] += 1
        path[1] += b.plain
        path[2] += b.stops
    ratio = {path: (plain * stops) ** 0.5 / n for path, (n, plain, stops) in count.items()}
    typical = sum(b.plain * ratio[tree.path[b.element]] for b in tree.blocks) / max(sum(b.plain for b in tree.blocks), 1)
    return [ratio[tree.path[b.element]] >= max(_RUNNING * typical, 1e-9) for b in tree.blocks]


def _hidden(tree: _Tree, running: list[bool]) -> list[bool]:
    """For each element, whether it lies in the article's surroundings."""
    weights: dict[int, int] = defaultdict(int)
    for b, runs in zip(tree.blocks, running, strict=True):
        weights[b.element] += b.plain * runs
    held = tree.sums(weights)
    headings = tree.sums({e: 1 for e, tag in enumerate(tree.tag) if tag == "h1"})
    articles = {e: 1 for e, tag in enumerate(tree.tag) if tag in ("article", "main") and (held[e] or headings[e])}
    with_article, named = tree.sums(articles), [False] * len(held)
    for e in range(1, len(held)):
        named[e] = named[tree.parent[e]] or bool(tree.names[e])
    elsewhere = any(not named[e] for e in articles)
    hidden = [False] * len(held)
    for most in _MOST:
        at, text_before, heading_before = 0, False, False
        for e in range(1, len(held)):
            for i in range(at, tree.blocks_before[e]):
                text_before |= running[i] and not hidden[tree.blocks[i].element]
            at = tree.blocks_before[e]
            hidden[e] = hidden[tree.parent[e]]
            if tree.names[e] and not hidden[e]:
                # Comments can be longer than the article, but come after it.
                after = text_before and (heading_before or not _COMMENTS.isdisjoint(tree.names[e]))
                hidden[e] = after or held[e] < max(most * held[0], 1) or (elsewhere and not with_article[e])
            heading_before |= tree.tag[e] in ("article", "main", "h1") and not hidden[e]
        if not held[0] or any(runs and not hidden[b.element] for b, runs in zip(tree.blocks, running, strict=True)):
            break
    return hidden


def _around_running_text(tree: _Tree, blocks: list[_Block]) -> list[bool]:
    """For each element, whether it lies in the innermost one that holds all these blocks."""
    inner: dict[int, int] = defaultdict(int)
    for b in blocks:
        inner[b.element if tree.tag[b.element] in _CONTAINERS else tree.parent[b.element]] += 1
    root = max(e for e, n in enumerate(tree.sums(inner)) if n == len(blocks))
    while tree.tag[root] in _PARTS:
        root = tree.parent[root]
    inside = [False] * len(tree.tag)
    for e in range(len(inside)):
        inside[e] = e == root or inside[tree.parent[e]]
    return inside


def main_text(page: str | None, threshold: float = THRESHOLD) -> str:
    """The article of a page as one line of text; empty for a NULL page or one without text."""
    tree = _parsed(page or "")
    running = _running(tree)
    hidden = _hidden(tree, running)
    shown = [(b, runs) for b, runs in zip(tree.blocks, running, strict=True) if not hidden[b.element]]
    pooled: dict[int, list[int]] = defaultdict(lambda: [0, 1])
    for b, _ in shown:
        region = pooled[tree.region[tree.path[b.element]]]
        region[0] += len(b.text)
        region[1] += b.stops
    score = {region: (length * stops) ** 0.5 for region, (length, stops) in pooled.items()}
    least = threshold * max(score.values(), default=0)
    inside = [False] * len(tree.tag)
    if shown and not any(tree.in_article[tree.path[b.element]] for b, _ in shown):
        inside = _around_running_text(tree, [b for b, runs in shown if runs] or [b for b, _ in shown])

    def stays(b: _Block) -> bool:
        fused = 0.0 if hidden[b.element] else score[tree.region[tree.path[b.element]]]
        return fused >= least and (fused > 0 or threshold <= 0) or (inside[b.element] and not hidden[b.element])

    return " ".join(b.text for b in tree.blocks if stays(b))


def with_main_text(pages: DataFrame, html_column: str = "html", column: str = "text") -> DataFrame:
    """Every row of ``pages`` with its main text added (replacing a column of that name)."""
    rest = pages.drop(column)
    at = rest.columns.index(html_column)
    schema = T.StructType([*rest.schema.fields, T.StructField(column, T.StringType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = pa.array([main_text(x.as_py()) for x in b.column(at)], pa.string())
            yield pa.RecordBatch.from_arrays([*b.columns, texts], names=[*b.schema.names, column])

    return rest.mapInArrow(run, schema)
