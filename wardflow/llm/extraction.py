"""Main text of web pages by wrappers inferred for each host.

Tags tell most of what is beside the article: menus, headers, footers, sidebars, adverts,
forms, comments. They do not tell a notice in neutral markup that a site puts into every
article. Such text shows only between pages: it is the same, at the same place, on all.

So each page becomes a stream of block elements and texts. Streams of one host come from few
templates and are aligned one after the other into one union-free regular expression, the
host's wrapper: what follows itself becomes a repeated group, what only some pages have an
optional group, and texts that differ become a slot. Text that stays constant is part of the
template. A page's main text is what its tags place in the article, without what the wrapper
reads as template.

Only text that at least ``CONSTANT`` per cent of a host's different pages share can be
constant; it is counted over all of them, and hosts with fewer than ``LEAST_PAGES`` have none.
Headings are never template. If constant text makes up a quarter of an article or more, the pages
are copies of each other, and the article stays whole. A stream that less than one in a hundred
pages of its host have is no template of its own. On a page that the wrapper does not accept,
the host's constant texts are left out wherever they stand.

Defined results: a NULL or empty page has an empty text; a NULL URL belongs to the host '';
pages without an article or main element are read whole but for the parts named above; an
article's title counts even if it stands in a header of the article; a form around a whole
article is no form; an element that is never closed ends with the one around it; repeated
rows give a result each."""

from __future__ import annotations

import hashlib
import html as entities
import json
import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.llm.tables import read_input, staged

LEAST_PAGES, CONSTANT = 8, 80
TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|svg)\b.*?(?:</\1\s*>|$)|<[/!?a-zA-Z][^>]*(?:>|$)", re.S | re.I)
TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9-]*)")
#: Elements that never hold main text, and words in class, id or role that say the same of others.
ASIDE_TAGS = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "iframe", "object"}
ASIDE_WORDS = re.compile(
    r"""\b(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])(ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|header|masthead|footer|sidebar|"""
    r"""complementary|contentinfo|navigation|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|social|share|related|comments?|respond|replies)(?![a-z])""", re.I)
#: Elements that stand within a line of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q", "s", "samp", "small",
          "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements without content, and those whose end tag may be left out.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
OPEN_ENDED = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


@dataclass(slots=True)
class Element:
    name: str
    parent: Element | None
    aside: bool = False
    header: bool = False  # aside, but a title in it counts if the header belongs to an article
    bodies: frozenset = frozenset()  # which of article and main it is or stands in
    heading: bool = False
    covered: bool = False
    in_header: bool = False


@dataclass(slots=True)
class Outline:
    """A page's stream of kinds, with its blocks of text: where in the stream, the text, and whether it is a heading."""
    kinds: list[str] = field(default_factory=list)
    texts: list[tuple[int, str, bool]] = field(default_factory=list)


class PageReader:
    """Keeps the open elements of a page while its tags go by."""

    def __init__(self):
        root = Element("", None)
        self.open, self.elements, self.names = [root], [root], Counter()
        self.stream: list = []  # names of tags, and lists of (text, element) for blocks
        self.line: list[tuple[str, Element]] = []

    def text(self, text: str) -> None:
        self.line.append((text, self.open[-1]))

    def end_block(self) -> None:
        if self.line:
            self.stream.append(self.line)
            self.line = []

    def close(self, name: str, within_block: bool) -> None:
        """Close the innermost open element of this name; ``within_block``: unless a block lies between."""
        if not self.names[name]:
            return
        at = len(self.open) - 1
        while self.open[at].name != name:
            if within_block and self.open[at].name not in INLINE and self.open[at].name not in OPEN_ENDED:
                return
            at -= 1
        self.names.subtract(x.name for x in self.open[at:])
        del self.open[at:]

    def start(self, name: str, tag: str) -> None:
        if name not in INLINE:
            self.end_block()
            self.close("p", True)
            if name in OPEN_ENDED:
                self.close(name, True)
            self.stream.append(name)
        if name in VOID:
            if name == "br":
                self.text(" ")
            return
        parent = self.open[-1]
        word = None if name in ("html", "body") else ASIDE_WORDS.search(tag)
        aside = name in ASIDE_TAGS or word is not None
        if name in INLINE and not aside and parent.name not in INLINE:
            return  # tells nothing about its text
        if name in ("h1", "article", "main") and self.names["form"]:
            for outer in self.open:
                outer.aside &= outer.name != "form"
        bodies = parent.bodies | {name} if name in ("article", "main") else parent.bodies
        header = name == "header" or (word is not None and word[1].lower() == "header")
        element = Element(name, parent, aside, aside and header, bodies, parent.heading or name in HEADINGS)
        self.open.append(element)
        self.elements.append(element)
        self.names[name] += 1

    def end(self, name: str) -> None:
        if name not in INLINE:
            self.end_block()
            if name not in OPEN_ENDED:
                self.stream.append("/" + name)
        self.close(name, name in INLINE or name in OPEN_ENDED)

    def mark(self, body: str | None, only_inside: bool) -> None:
        """Find out which elements are covered by something beside the article."""
        for x in self.elements[1:]:
            counts = x.aside and not (only_inside and body not in x.parent.bodies)
            title = x.header and body is not None and body in x.parent.bodies
            x.covered = x.parent.covered or (counts and not title)
            x.in_header = x.parent.in_header or (counts and title)

    def outline(self) -> Outline:
        self.end_block()
        body = None
        self.mark("article", False)
        bodies = [x for x in self.elements if x.name in ("article", "main")]
        if bodies:  # the article, or the main element if all articles are beside something else
            free = [x for x in bodies if not x.covered]
            body = min(x.name for x in free or bodies)
            self.mark(body, not free)
        out = Outline()
        for item in self.stream:
            if isinstance(item, str):
                out.kinds.append(item)
                continue
            main = [(text, x) for text, x in item if (body is None or body in x.bodies) and not x.covered and (x.heading or not x.in_header)]
            line = " ".join(entities.unescape("".join(text for text, _ in main)).split())
            if line:
                out.texts.append((len(out.kinds), line, main[0][1].heading))
            if line or any(text.strip() for text, _ in item):
                out.kinds.append("T")
        return out


def page_outline(page: str) -> Outline:
    reader, at = PageReader(), 0
    for found in TOKEN.finditer(page):
        if at < found.start():
            reader.text(page[at:found.start()])
        at = found.end()
        if (tag := TAG.match(found[0])) and not found[1]:
            if tag[1]:
                reader.end(tag[2].lower())
            else:
                reader.start(tag[2].lower(), found[0])
    if at < len(page):
        reader.text(page[at:])
    return reader.outline()


def with_texts(outline: Outline) -> list[str]:
    """The stream, with main texts other than headings by a hash that begins with '='."""
    kinds = list(outline.kinds)
    for at, text, heading in outline.texts:
        if not heading:
            kinds[at] = "=" + hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).hexdigest()
    return kinds


def folded(items: list) -> list:
    """Adjacent equal runs become one repeated group: ('+', items)."""
    size = 1
    while size <= min(12, len(items) // 2):
        at, out = 0, []
        while at < len(items):
            run, times = items[at:at + size], 1
            while len(run) == size and items[at + times * size:at + (times + 1) * size] == run:
                times += 1
            if times > 1:
                out.append(run[0] if size == 1 and run[0][0] == "+" else ("+", tuple(run)))
                at += times * size
            else:
                out.append(items[at])
                at += 1
        items, size = out, size + 1
    return items


def is_text(item) -> bool:
    return isinstance(item, str) and item[0] in "T="


def ungrouped(items, optional: bool = False) -> Iterator[tuple[object, bool]]:
    """The items without their optional groups, and whether each was in one."""
    for x in items:
        if x[0] == "?":
            yield from ungrouped(x[1], True)
        else:
            yield x, optional


def aligned(wrapper: list, page: list) -> list:
    """The wrapper, made to match the page too: texts that differ become slots, and groups that one of them lacks optional."""
    out = []
    flat = list(ungrouped(wrapper))
    for what, a, b, c, d in SequenceMatcher(None, [x for x, _ in flat], page, autojunk=False).get_opcodes():
        same = what == "equal"
        if same or (b - a == d - c and all(is_text(x) and is_text(y) for (x, _), y in zip(flat[a:b], page[c:d]))):
            out += [("?", (x if same else "T",)) if optional else x if same else "T" for x, optional in flat[a:b]]
            continue
        for group in ([("?", (x,)) if optional else x for x, optional in flat[a:b]], page[c:d]):
            if group:
                out.append(("?", tuple(group)))
    return out


class Wrapper:
    """A union-free regular expression over kinds, as the places in it that may follow each other.

    Reading takes one step for each kind of the page, whatever the expression, and never goes back."""

    def __init__(self, items: list):
        self.kinds: list[str] = []
        self.after: list[set[int]] = []
        self.optional, self.first, self.last = self._sequence(items)

    def _sequence(self, items) -> tuple[bool, set[int], set[int]]:
        optional, first, last = True, set(), set()
        for item in items:
            if isinstance(item, str):
                self.kinds.append(item)
                self.after.append(set())
                o, f, e = False, {len(self.kinds) - 1}, {len(self.kinds) - 1}
            else:
                o, f, e = self._sequence(item[1])
                if item[0] == "+":
                    for x in e:
                        self.after[x] |= f
                o = o or item[0] == "?"
            for x in last:
                self.after[x] |= f
            first = first | f if optional else first
            last = last | e if o else e
            optional = optional and o
        return optional, first, last

    def constants(self, kinds: list[str]) -> set[int] | None:
        """Which of a page's kinds are constant text of the template; None if the page does not match."""
        steps, now = [], self.first
        for kind in kinds:
            found = {x for x in now if self.kinds[x] == kind or (self.kinds[x] == "T" and kind[0] == "=")}
            if not found:
                return None
            steps.append(found)
            now = set().union(*[self.after[x] for x in found])
        if not kinds:
            return set() if self.optional else None
        out, alive = set(), steps[-1] & self.last
        if not alive:
            return None
        for at in range(len(steps) - 1, -1, -1):
            if any(self.kinds[x][0] == "=" for x in alive):
                out.add(at)
            if at:
                alive = {x for x in steps[at - 1] if self.after[x] & alive}
        return out


def infer_wrapper(shapes: list[list]) -> list:
    """The wrapper of these folded streams, most common first."""
    wrapper = list(shapes[0])
    for shape in shapes[1:]:
        wrapper = aligned(wrapper, shape)
    return wrapper


def main_text(page: str | None, wrapper: Wrapper | None, known: Collection[str] = ()) -> tuple[str, bool]:
    """The main text, and whether the wrapper matched; ``known`` has the host's constant texts for pages that it does not."""
    outline = page_outline(page or "")
    kinds = with_texts(outline)
    constant = wrapper.constants(kinds) if wrapper else None
    matched = constant is not None
    if not matched and known:
        constant = {at for at, kind in enumerate(kinds) if kind in known}
    if constant:
        left_out = sum(len(text) for at, text, _ in outline.texts if at in constant)
        if 4 * left_out >= sum(len(text) for _, text, _ in outline.texts):
            return "\n".join(text for _, text, _ in outline.texts), matched
    return "\n".join(text for at, text, _ in outline.texts if not constant or at not in constant), matched


def _tuples(items):
    return [x if isinstance(x, str) else (x[0], tuple(_tuples(x[1]))) for x in items]


@F.arrow_udf(T.StringType())
def stream_shape(kinds: pa.Array, constant: pa.Array) -> pa.Array:
    """The folded stream as JSON; texts that are not constant on the host are slots."""
    out = []
    for stream, known in zip(kinds.to_pylist(), constant.to_pylist()):
        known = set(known or ())
        out.append(json.dumps(folded([x if x[0] != "=" or x in known else "T" for x in stream])))
    return pa.array(out, pa.string())


def host_wrappers(hosted: DataFrame) -> DataFrame:
    """of (a host), wrapper (as JSON) and constant (its constant texts) from the columns host and html; hosts may lack either."""
    def outlines(batches):
        for batch in batches:
            streams = [with_texts(page_outline(page)) for page in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(streams, pa.list_(pa.string()))], names=["host", "kinds"])

    # Copies of a page say nothing about its template, so each different stream of a host counts once.
    pages = staged(hosted.filter("html is not null").select("host", "html").mapInArrow(outlines, "host string, kinds array<string>").distinct(), "page-streams")
    sizes = pages.groupBy(F.col("host").alias("sized")).agg(F.count("*").alias("pages"))
    texts = pages.select("host", F.explode(F.array_distinct(F.filter("kinds", lambda x: x.startswith("=")))).alias("text")).groupBy("host", "text").count()
    common = texts.filter(F.col("count") * 100 >= LEAST_PAGES * CONSTANT).join(sizes, F.col("host") == F.col("sized")).filter(
        (F.col("pages") >= LEAST_PAGES) & (F.col("count") * 100 >= F.col("pages") * CONSTANT))
    constant = staged(common.groupBy(F.col("host").alias("of")).agg(F.collect_list("text").alias("constant")), "constant-texts")
    shapes = pages.join(constant, F.col("host") == F.col("of"), "left").select("host", stream_shape("kinds", "constant").alias("shape")).groupBy("host", "shape").count()
    templates = shapes.join(sizes, F.col("host") == F.col("sized")).filter(F.col("count") * 100 >= F.col("pages"))  # at most 100 a host

    def infer(table: pa.Table) -> pa.Table:
        rows = table.sort_by([("count", "descending"), ("shape", "ascending")])
        wrapper = infer_wrapper([_tuples(json.loads(x)) for x in rows["shape"].to_pylist()])
        return pa.table({"of": rows["host"][:1], "wrapper": pa.array([json.dumps(wrapper)])})

    wrappers = templates.select("host", "shape", "count").groupBy("host").applyInArrow(infer, "of string, wrapper string")
    return staged(wrappers.join(constant, "of", "full"), "wrappers")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per page (page_id, url, html): page_id, url, text and whether its host's wrapper matched."""
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))

    def read(batches):
        known: dict[str, Wrapper | None] = {None: None}
        for batch in batches:
            texts = []
            for page, wrapper, constant in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4))):
                if wrapper not in known:
                    if len(known) > 2_000:
                        known = {None: None}
                    known[wrapper] = Wrapper(_tuples(json.loads(wrapper)))
                texts.append(main_text(page, known[wrapper], constant or ()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([x for x, _ in texts], pa.string()), pa.array([x for _, x in texts], pa.bool_())],
                                             names=["page_id", "url", "text", "matched"])

    joined = hosted.join(host_wrappers(hosted), F.col("host") == F.col("of"), "left").select("page_id", "url", "html", "wrapper", "constant")
    return joined.mapInArrow(read, "page_id long, url string, text string, matched boolean")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_input(spark, root, "pages")).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"), "matched")
