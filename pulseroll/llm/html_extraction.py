"""Main text of web pages, by deducing each site's template.

Tokens are tags and runs of text. Those that occur equally often in every page of a site,
such as the parts of its frame, share an occurrence vector and form an equivalence class.
Classes that occur in nearly all pages are valid and make up the site's template. What a
page has between template tokens are slots. Slots of frame elements (menus, footers,
adverts, forms) are dropped by the elements that enclose them, the others hold the text.
Text that is itself part of the template is dropped too, except inside an article.

Occurrence vectors are never gathered: each is summed up as a random projection, which
adds up over pages, so a site of any size is a plain grouped sum.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseroll.llm.tables import stored

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>?|</?[a-zA-Z](?:"[^"]*"|'[^']*'|[^>"'])*>?""", re.S)
NAME = re.compile(r"</?([a-zA-Z][^\s/>]*)")
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)

#: Elements whose content is code or is not shown as text.
RAW = ("script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math", "object", "select", "canvas")
#: Elements that frame a page.
FRAME = frozenset({"nav", "header", "footer", "aside", "form", "button", "menu", "dialog", "head", *RAW})
#: Words that name a part of the frame in class, id or role; the second kind may as well name
#: what a part of the text is about, and tells a frame only beside another word of a layout.
FRAME_WORD = re.compile(r"""ads?|advert\w*|sponsor\w*|promo\w*|banner\w*|nav\w*|menu\w*|masthead|foot(?:er)?|sidebar\w*|aside|cookies?|consent|
    popup|modal|newsletter|subscribe|sharing|breadcrumbs?|pagination|pager|widget\w*|login|signup|complementary|contentinfo""", re.X)
TOPIC_WORD = re.compile(r"header|notices?|share|social|related|recommend\w*|search")
LAYOUT_WORD = re.compile(r"""\d+|area|articles?|bar|block|bottom|box|buttons?|container|content|global|google|icons?|inner|items?|left|links?|
    list|main|outer|page|posts?|primary|right|secondary|section|site|slot|stories|text|top|unit|wrap(?:per)?""", re.X)
COMMENT_WORD = re.compile(r"(?:^|[\s_-])(?:comments?|replies|disqus|respond)(?=$|[\s_-])", re.I)
HARD, SOFT = 1, 2
#: Elements that are never part of the frame, whatever they are called.
KEPT = frozenset("html body main h1 h2 h3 h4 h5 h6 figcaption".split())
#: Elements that stand inside a line; every other tag ends a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when one of the same list or table begins, and what bounds the list.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}
LISTS = frozenset({"ul", "ol", "menu", "dl", "table", "article", "main"})


def page_tokens(html: str) -> Iterator[tuple[int, int, str, str]]:
    """Start, end, element name and template token of each tag. A template token is the tag
    without values that change from page to page. Raw elements are skipped whole."""
    at = 0
    while match := TOKEN.search(html, at):
        at, tag = match.end(), match[0]
        if not (found := NAME.match(tag)):
            yield match.start(), at, "", ""
            continue
        name = found[1].lower()
        if tag[1] == "/":
            yield match.start(), at, name, f"</{name}>"
            continue
        marks = " ".join(sorted(" ".join(filter(None, m)) for m in MARKS.findall(tag)))
        if name in RAW and not tag.endswith("/>"):
            closed = re.compile(rf"</{name}\b[^>]*>?", re.I).search(html, at)
            at = closed.end() if closed else len(html)
            yield match.start(), at, "", ""
            continue
        yield match.start(), at, name, f"<{name} {marks}>"


@dataclass(slots=True)
class Element:
    """An element with the characters of text in it, and those of them outside menus, footers and comments."""

    name: str
    token: str
    up: Element | None
    kind: int = 0
    hard: bool = False
    soft: bool = False
    size: int = 0
    free: int = 0
    wraps: bool = False
    frame: bool = False
    inside: bool = False


@lru_cache(1 << 16)
def names_frame(marks: str) -> bool:
    """Whether one of the names in class, id or role consists of words for parts of a layout
    and tells a part of the frame."""
    for name in marks.lower().replace("side-bar", "sidebar").split():
        words = [w for w in re.split("[_-]+", name) if w]
        frame = [bool(FRAME_WORD.fullmatch(w)) for w in words]
        topic = [len(words) > 1 and bool(TOPIC_WORD.fullmatch(w)) for w in words]
        if any(frame + topic) and all(f or t or LAYOUT_WORD.fullmatch(w) for f, t, w in zip(frame, topic, words)):
            return True
    return False


def frame_kind(name: str, marks: str, up: Element) -> int:
    """HARD for an element that frames the page whatever it holds, SOFT for one that may also
    be a wrapper around the text, 0 for others."""
    if name in KEPT or name == "header" and up.inside:
        return 0
    if name in FRAME and name != "form" or COMMENT_WORD.search(marks):
        return HARD
    return SOFT if name == "form" or name != "article" and names_frame(marks) else 0


def parse_page(html: str) -> tuple[list[Element], list[tuple[Element, str | None]]]:
    """The elements of a page, the page itself first, and its runs of text with the element
    around each; None stands for the end of a block. Elements left open end as in browsers,
    but only its own end tag closes an article or main element."""
    root = Element("", "", None)
    elements, runs, stack, opened, at = [root], [], [root], Counter(), 0

    def add(text: str) -> None:
        if text:
            runs.append((stack[-1], text))
            size = len(text.strip())
            stack[-1].size += size
            stack[-1].free += 0 if stack[-1].hard else size

    def close(names: tuple[str, ...], stop: Callable[[str], bool]) -> None:
        if not any(opened[n] for n in names):
            return
        for k in range(len(stack) - 1, 0, -1):
            if stack[k].name in names:
                opened.subtract(e.name for e in stack[k:])
                del stack[k:]
                return
            if stop(stack[k].name):
                return

    for start, end, name, token in page_tokens(html):
        add(html[at:start])
        at = end
        if not name:
            continue
        if name == "br":
            add(" ")
            continue
        block = name not in INLINE
        if block:
            runs.append((stack[-1], None))
        if token[1] == "/":
            close((name,), lambda n: n in ("article", "main") or not block and n not in INLINE)
            continue
        if block:
            close(("p",), lambda n: n not in INLINE)
        if name in SIBLINGS:
            close(SIBLINGS[name], LISTS.__contains__)
        if name in VOID:
            continue
        up = stack[-1]
        kind = frame_kind(name, token.partition(" ")[2][:-1], up)
        element = Element(name, token, up, kind, up.hard or kind == HARD, up.soft or kind == SOFT,
                          inside=up.inside or name in ("article", "main"))
        elements.append(element)
        stack.append(element)
        opened[name] += 1
    add(html[at:])
    for e in reversed(elements[1:]):
        e.up.size += e.size
        e.up.free += e.free
    return elements, runs


def mark_frames(elements: list[Element]) -> None:
    """Tell which elements belong to the frame. What encloses the page's article doesn't, nor,
    on a page without one, a wrapper around most of the text."""
    root = elements[0]
    articles = [e for e in elements if e.name in ("article", "main") and e.size and e.kind != HARD
                and (not e.hard or 2 * e.size > root.size)]
    around = max(articles, key=lambda e: (not e.hard, not e.soft, e.size), default=None)
    while around:
        around.wraps, around = True, around.up
    for e in elements[1:]:
        wrapper = e.wraps or not articles and e.kind == SOFT and 2 * e.free > root.free
        e.frame = e.up.frame or e.kind > 0 and not wrapper


def text_bounds(elements: list[Element], template: frozenset[str]) -> list[Element]:
    """The elements that hold all of the page's text: its articles, its main element if that
    has more than one article, or the page. Articles that the site's other pages
    don't have count only if they hold most of the text."""
    articles = [e for e in elements if e.name == "article" and e.size and not e.frame]
    main = max((e for e in elements if e.name == "main" and e.size and not e.frame), key=lambda e: e.size, default=None)
    if main:
        return articles if len(articles) == 1 and 2 * articles[0].size > main.free else [main]
    usual = any(t.startswith("<article ") for t in template)
    outer = sum(e.size for e in articles if not e.up.inside)
    return articles if articles and (usual or 2 * outer > elements[0].free) else elements[:1]


def text_token(run: str) -> str:
    """Template token of a run of text, white space made single; empty if it has no text."""
    plain = " ".join(run.split())
    return "#" + blake2b(plain.encode("utf-8", "replace"), digest_size=8).hexdigest() if plain else ""


def main_text(html: str, template: frozenset[str]) -> str:
    """Text of the slots that no frame element encloses, within the page's article or main
    element if it has one. On other pages text of the template is left out, unless
    nothing else is there."""
    elements, runs = parse_page(html)
    mark_frames(elements)
    bounds = {id(e) for e in text_bounds(elements, template)}
    for e in elements:
        e.inside = id(e) in bounds or e.up is not None and e.up.inside
    kept = [(e, run) for e, run in runs if run is None or e.inside and not e.frame]
    if id(elements[0]) in bounds and any(t[0] == "#" for t in template):
        own = [(e, run) for e, run in kept if run is None or text_token(run) not in template]
        kept = own if any(run and run.strip() for _, run in own) else kept
    blocks, line = [], []
    for _, run in [*kept, (elements[0], None)]:
        if run is None:
            if text := " ".join(unescape("".join(line)).split()):
                blocks.append(text)
            line.clear()
        else:
            line.append(run)
    return "\n".join(blocks)


def page_uses(html: str) -> Counter:
    """How often each template token occurs in a page, in order of first occurrence."""
    uses, at = Counter(), 0
    for start, end, _, token in page_tokens(html):
        uses[text_token(html[at:start])] += 1
        uses[token] += 1
        at = end
    uses[text_token(html[at:])] += 1
    del uses[""]
    return uses


def deduce_templates(pages: DataFrame, *, site: str, html: str = "html", least_share: float = 0.9,
                     least_pages: int = 4) -> DataFrame:
    """For each site its template: tokens of valid equivalence classes.

    Tokens with equal projections of their occurrence vectors share a class, in the order
    of their mean place. A class is valid if it occurs in at least ``least_share`` of the
    site's pages. Pages that repeat count once. Text is part of a template only on sites of
    at least ``least_pages`` pages, since fewer don't tell it from what the pages are about.
    """
    @F.pandas_udf("array<struct<token: string, uses: bigint, place: bigint>>")
    def occurrences(texts: pd.Series) -> pd.Series:
        found = []
        for text in texts:
            found.append([{"token": t, "uses": n, "place": i} for i, (t, n) in enumerate(page_uses(text or "").items())])
        return pd.Series(found)

    page = [F.col(site).alias("site"), F.xxhash64(html).alias("page")]
    rows = (pages.select(*page, occurrences(F.col(html)).alias("tokens")).dropDuplicates(["site", "page"])
            .select("site", "page", F.explode("tokens").alias("t")))
    project = F.pmod(F.xxhash64("page"), F.lit(1 << 31)) * F.col("t.uses")
    tokens = rows.groupBy("site", "t.token").agg(F.count("*").alias("pages"), F.sum(project.cast("decimal(38,0)")).alias("vector"),
                                                 F.avg("t.place").alias("place"))
    sizes = pages.select(*page).distinct().groupBy("site").agg(F.count("*").alias("all"))
    return (tokens.join(sizes, "site").where(F.col("pages") >= least_share * F.col("all"))
            .where((F.col("all") >= least_pages) | ~F.col("token").startswith("#"))
            .groupBy("site", "vector").agg(F.array_sort(F.collect_list(F.struct("place", "token"))).alias("members"))
            .groupBy("site").agg(F.flatten(F.collect_list("members.token")).alias("template")))


def extract_text(pages: DataFrame, *, html: str = "html", url: str = "url", text: str = "text",
                 broadcast_tokens: int = 2_000_000) -> DataFrame:
    """The pages with a column ``text``: one line for each block, white space made single.

    Null and empty pages have empty text. Pages without a host share one template; a page
    that repeats gets equal text each time. An existing column of the new name is replaced.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    templates = deduce_templates(pages.select(host.alias("__site"), F.col(html).alias("html")), site="__site")

    @F.pandas_udf("string")
    def extract(texts: pd.Series, known: pd.Series) -> pd.Series:
        return pd.Series([main_text(t or "", frozenset(k if k is not None else ())) for t, k in zip(texts, known)], dtype=object)

    telling = F.filter("template", lambda t: t.rlike("^(<article |#)"))
    known = stored(templates.select(F.col("site").alias("__site"), telling.alias("__template")), "templates")
    tokens = known.agg(F.sum(F.size("__template") + 1)).first()[0] or 0
    known = F.broadcast(known) if tokens <= broadcast_tokens else known
    return (pages.withColumn("__site", host).join(known, "__site", "left")
            .withColumn(text, extract(F.col(html), F.col("__template"))).drop("__site", "__template"))
