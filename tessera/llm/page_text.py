"""Main text of web pages, found by wrappers that are learned for each host.

Pages of one host come from few templates.  Their streams of tags and texts are
aligned one after the other into a wrapper, a regular expression without
alternatives: an element that some pages lack becomes optional, one that comes
several times in a row of siblings becomes a repeated group, and a text that
differs between pages becomes a slot.  The wrapper then tells which element
holds the article, which text is part of the template, and which lists are menus.

Wrappers are small and can be merged in any order, so each task sends one for
each of its hosts, however many pages a host has.  Pages themselves are shuffled
only if the rules of all hosts are too large to send to every task.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.sinks import materialize

#: Elements of all wrappers that a task holds before it passes them on.
HELD_ELEMENTS = 200_000
#: Groups in which the wrappers of one host are merged first.
FIRST_MERGES = 64
#: Characters of all rules together that are sent to every task.
SENT_RULES = 32 << 20
#: Pages of a host that must agree on a text before it counts as template.
AGREEING_PAGES = 3
#: A repeated group with more than this share of its text in links is a menu.
LINK_SHARE = 0.6

#: Elements whose content is not parsed as markup.
RAW = {"iframe", "noembed", "noframes", "script", "style", "textarea", "title", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that do not end a block of text.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "nobr", "q", "rb", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
    "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Elements that an opening tag ends if they are still open, and where the search for them stops.
ENDS = {
    "li": ({"li"}, {"ol", "ul", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
PARAGRAPH_STOPS = {"table", "td", "th", "button", "object", "caption"}
#: Never part of an article, wherever they stand.
CHROME = {"aside", "footer", "head", "nav", "noscript", "template"}
#: Not part of the text inside an article.
CONTROLS = {"button", "canvas", "dialog", "form", "menu", "object", "select", "svg", "audio", "video"}
#: Words in class names, ids and roles of elements that surround an article.
CHROME_WORDS = {
    "ad", "ads", "advert", "advertisement", "advertising", "adverts", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "login", "menu", "modal", "nav",
    "navbar", "navigation", "newsletter", "notice", "pager", "pagination", "popup", "promo", "promoted", "promotion", "related",
    "respond", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PROSE = HEADINGS | {"p", "li", "dd", "td", "pre", "blockquote"}

_TOKEN = re.compile(
    r"""<!--.*?(?:--!?>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|<[/!?][^>]*(?:>|\Z)""",
    re.S,
)
_NAMED = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _is_chrome(label: str) -> bool:
    tag, *names = label.split(" ")
    if tag in ("html", "body"):
        return False
    names = [n for n in names if not n.lower().startswith(("has-", "is-", "no-", "with-"))]
    return tag in CHROME or any(w.lower() in CHROME_WORDS for n in names for w in _WORD.findall(n))


class _Labels(dict):
    """Whether an element with this label surrounds articles, worked out once."""

    def __missing__(self, label: str) -> bool:
        if len(self) > 100_000:
            self.clear()
        self[label] = found = _is_chrome(label)
        return found


_CHROME_LABELS = _Labels()


def tokens(html: str) -> Iterator[tuple[str, str, str]]:
    """The page as ("open", tag, label), ("close", tag, "") and ("text", text, "").
    Every element is closed, missing end tags are put in, stray ones left out.
    A label is the tag with its class names, id and role, without digits."""
    at, end, opened, depth = 0, len(html), [], Counter()

    def closed(down_to: int) -> Iterator[tuple[str, str, str]]:
        while len(opened) > down_to:
            depth[opened[-1]] -= 1
            yield "close", opened.pop(), ""

    while at < end:
        found = _TOKEN.search(html, at)
        text = html[at : found.start() if found else end]
        if text:
            yield "text", unescape(text) if "&" in text else text, ""
        if not found:
            break
        at = found.end()
        slash, tag, rest = found.group(1, 2, 3) if found.group(2) else found.group(4, 5, 6)
        if not tag or html[at - 1] != ">":
            continue
        tag = tag.lower()
        if slash:
            for i in range(len(opened) - 1 if depth[tag] else -1, -1, -1):
                if opened[i] == tag:
                    yield from closed(i)
                    break
                if tag in INLINE and opened[i] not in INLINE:
                    break
            continue
        if tag in RAW:
            stop = re.compile(rf"</{tag}(?![^\s/>])[^>]*(?:>|\Z)", re.I).search(html, at)
            at = stop.end() if stop else end
            continue
        ends, stops = ENDS.get(tag, (None, None))
        if ends is None and tag not in INLINE:
            ends, stops = {"p"}, PARAGRAPH_STOPS
        if ends and any(depth[t] for t in ends):
            for i in range(len(opened) - 1, -1, -1):
                if opened[i] in ends:
                    yield from closed(i)
                    break
                if opened[i] in stops:
                    break
        label = tag
        if rest and "=" in rest:
            names = " ".join(a or b or c for _, a, b, c in _NAMED.findall(rest)).split()
            label = " ".join([tag, *(re.sub(r"\d+", "", n) for n in names)])
        yield "open", tag, label
        if tag in VOID:
            yield "close", tag, ""
        else:
            opened.append(tag)
            depth[tag] += 1
    yield from closed(0)


class Wrapper:
    """What the pages of a host have in common.

    Each element is a list: the place of the one around it, its label, pages
    that have it, how often it comes in all, characters of its own text, and the
    checksum of that text, which is -1 if there is none and -2 if it differs."""

    PARENT, LABEL, PAGES, TIMES, CHARS, TEXT = range(6)

    def __init__(self, elements: list[list] | None = None):
        self.elements = elements or [[-1, "", 0, 0, 0, -1]]
        self.places = {(e[0], e[1]): i for i, e in enumerate(self.elements)}

    def _place(self, parent: int, label: str) -> int:
        place = self.places.get((parent, label))
        if place is None:
            place = self.places[parent, label] = len(self.elements)
            self.elements.append([parent, label, 0, 0, 0, -1])
        return place

    def align(self, html: str) -> None:
        """Extend the wrapper so that it covers this page as well."""
        elements, inside, seen = self.elements, [0], {0}
        elements[0][self.TIMES] += 1
        for kind, value, label in tokens(html):
            if kind == "open":
                place = self._place(inside[-1], label)
                inside.append(place)
                seen.add(place)
                elements[place][self.TIMES] += 1
            elif kind == "close":
                inside.pop()
            elif text := " ".join(value.split()):
                e, sum_ = elements[inside[-1]], crc32(text.encode())
                e[self.CHARS] += len(text)
                e[self.TEXT] = sum_ if e[self.TEXT] in (-1, sum_) else -2
        for place in seen:
            elements[place][self.PAGES] += 1

    def merge(self, other: Wrapper) -> None:
        """Extend the wrapper by all that ``other`` covers."""
        moved = [0] * len(other.elements)
        for i, (parent, label, pages, times, chars, text) in enumerate(other.elements):
            moved[i] = place = self._place(moved[parent], label) if i else 0
            e = self.elements[place]
            e[self.PAGES] += pages
            e[self.TIMES] += times
            e[self.CHARS] += chars
            if text != -1:
                e[self.TEXT] = text if e[self.TEXT] in (-1, text) else -2

    def expression(self) -> str:
        """The wrapper in writing: # is a slot, "..." a text of the template, ? an
        optional element and + a repeated group."""
        inner = [""] * len(self.elements)
        for i in range(len(self.elements) - 1, 0, -1):
            parent, label, pages, times, _, text = self.elements[i]
            around = self.elements[parent]
            own = {-1: "", -2: "#"}.get(text, '"..."')
            marks = ("+" if times > around[self.TIMES] else "") + ("?" if pages < around[self.PAGES] else "")
            inner[parent] = f"<{label}>{own}{inner[i]}</>{marks}{inner[parent]}"
        return inner[0]

    def rule(self) -> dict:
        """Which element holds the article, and what to leave out inside it:
        ``drop`` has (place of the one around it, label, whether to leave it out)
        of those elements and all around them."""
        n = len(self.elements)
        total, linked, chrome = [e[self.CHARS] for e in self.elements], [0] * n, [False] * n
        tags = [e[self.LABEL].split(" ")[0] for e in self.elements]
        for i in range(1, n):
            chrome[i] = chrome[self.elements[i][self.PARENT]] or _CHROME_LABELS[self.elements[i][self.LABEL]]
        for i in range(n - 1, 0, -1):
            if tags[i] == "a":
                linked[i] = total[i]
            parent = self.elements[i][self.PARENT]
            total[parent] += total[i]
            linked[parent] += linked[i]
        held = {t: sum(total[i] for i in range(n) if tags[i] == t and not chrome[i]) for t in ("article", "main")}
        root = "article" if held["article"] and 2 * held["article"] >= held["main"] else "main" if held["main"] else "body"
        drop = set()
        varied = 2 * sum(e[self.CHARS] for e in self.elements if e[self.TEXT] == -2) > total[0]
        for i, (parent, _, pages, times, chars, text) in enumerate(self.elements):
            if i and root == "body" and tags[i] in ("ol", "ul", "dl", "div", "p") and linked[i] > LINK_SHARE * total[i]:
                drop.add(i)
            kept = HEADINGS if root == "body" else PROSE | INLINE
            if text >= 0 and varied and pages >= AGREEING_PAGES and pages == self.elements[0][self.PAGES] and tags[i] not in kept:
                drop.add(i)
        needed = set()
        for i in drop:
            while i > 0 and i not in needed:
                needed.add(i)
                i = self.elements[i][self.PARENT]
        order = {0: 0} | {i: k + 1 for k, i in enumerate(sorted(needed))}
        return {"root": root, "drop": [[order[self.elements[i][0]], self.elements[i][1], i in drop] for i in sorted(needed)]}


def article_text(html: str, rule: dict) -> str:
    """The blocks of the article, one to a line."""
    places = {(parent, label): (i + 1, drop) for i, (parent, label, drop) in enumerate(rule["drop"])}
    root, blocks, block = rule["root"], [], []
    # For each open element: its place among those to leave out, whether it is left out, whether it is in the article.
    inside = [(0, False, False)]

    def flush() -> None:
        if text := " ".join("".join(block).split()):
            blocks.append(text)
        block.clear()

    for kind, value, label in tokens(html):
        place, out, within = inside[-1]
        if kind == "text":
            if within and not out:
                block.append(value)
            continue
        if value not in INLINE:
            flush()
        elif value == "br":
            block.append(" ")
        if kind == "close":
            inside.pop()
            continue
        place, drop = places.get((place, label), (-1, False))
        starts = value == root
        out = out or drop or _CHROME_LABELS[label] or (within and value in CONTROLS) or (root == "body" and value == "header")
        inside.append((place, out, within or starts))
    flush()
    return "\n".join(blocks)


def _extract(html: str, rule: dict | None) -> str:
    if rule is None:
        alone = Wrapper()
        alone.align(html)
        rule = alone.rule()
    lower = html.lower()
    for root in dict.fromkeys([rule["root"], "article", "main", "body"]):
        if f"<{root}" in lower:
            return article_text(html, rule if root == rule["root"] else {"root": root, "drop": []})
    return article_text(f"<body>{html}", {"root": "body", "drop": []})


def _host(url: str = "url"):
    """The host of a web address in lower case, NULL if it has none."""
    return F.nullif(F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def wrappers(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(``host``, ``wrapper``): the wrapper of each host's pages as JSON."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Wrapper] = {}

        def passed_on() -> pa.RecordBatch:
            rows = [list(held), [json.dumps(w.elements) for w in held.values()]]
            return pa.RecordBatch.from_arrays([pa.array(r, pa.string()) for r in rows], ["host", "wrapper"])

        for batch in batches:
            for host, page in zip(*batch.columns):
                held.setdefault(host.as_py(), Wrapper()).align(page.as_py())
            if sum(len(w.elements) for w in held.values()) > HELD_ELEMENTS:
                yield passed_on()
                held.clear()
        yield passed_on()

    def merge(table: pa.Table) -> pa.Table:
        whole = Wrapper()
        for part in table.column("wrapper"):
            whole.merge(Wrapper(json.loads(part.as_py())))
        return pa.table({"host": table.column("host")[:1].cast(pa.string()), "wrapper": [json.dumps(whole.elements)]})

    hosted = pages.select(_host(url).alias("host"), F.col(html).alias("html")).where("host IS NOT NULL AND html IS NOT NULL")
    parts = hosted.mapInArrow(align, "host string, wrapper string").withColumn("part", F.spark_partition_id() % FIRST_MERGES)
    merged = parts.groupBy("host", "part").applyInArrow(merge, "host string, wrapper string")
    return merged.groupBy("host").applyInArrow(merge, "host string, wrapper string")


def main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` with ``text``, the article of each page: its blocks in page order,
    joined by line breaks, with white space inside a block made one space.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts,
    comments and text of the template are left out.  A page without a host, and
    one that is alone on its host, has a rule of its own.  NULL and empty pages
    have an empty text; cut-off and broken markup is read as far as it goes; long
    pages are read whole.  Repeated rows each keep their row.  Other columns are
    kept, but for one that is called ``text``, which is replaced."""

    def rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [json.dumps(Wrapper(json.loads(w.as_py())).rule()) for w in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], ["host", "rule"])

    ruled = materialize(wrappers(pages, url, html).mapInArrow(rules, "host string, rule string"))
    size = ruled.agg(F.sum(F.length("host") + F.length("rule"))).first()[0] or 0
    kept = [c for c in pages.columns if c != "text"]
    # The page's own columns go in one, so that none can be taken for another.
    source = pages.select(F.struct(*kept).alias("page"), _host(url).alias("host"))
    joined = source.join(F.broadcast(ruled) if size <= SENT_RULES else ruled, "host", "left")

    @F.pandas_udf("string")
    def extracted(html_, rule_):
        known: dict[str | None, dict | None] = {None: None}
        return html_.combine(rule_, lambda h, r: _extract(h, known.setdefault(r, r and json.loads(r))) if h else "")

    return joined.select("page.*", extracted(F.col("page")[html], F.col("rule")).alias("text"))
