"""Main text of web pages, by their content elements, or else by wrappers inferred from the pages that share a host.

Pages that name their main text by an article or main element, or a class for it, are taken at their word: all text
in there stays but for parts marked as menus, notices and the like, also text that every page repeats. Wrappers decide for the others.

A wrapper is the common form of a host's pages: a sequence of text blocks, some optional, some
repeated, each a fixed text or a slot that differs between pages. Pages are aligned one after
another within each task; the tasks' wrappers are then aligned in turn.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.llm.storage import stored

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea)\b[^>]*(?<!/)>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[/!?a-z][^>]*>"
    r"|([^<]+|<)", re.S | re.I)
# Tags inside a line of text; all others begin and end blocks.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt "
                   "ruby s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base col embed hr input link meta param source track".split())
# Elements whose text isn't part of the page's text.
HIDDEN = frozenset("script style textarea noscript template svg iframe title select option button".split())
# An opening tag on the left ends open elements on the right, up to the nearest container.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("td", "th", "tr"), "td": ("td", "th"), "th": ("td", "th")}
CONTAINERS = frozenset("ul ol dl table article section main body div nav aside".split())
IN_HEAD = frozenset("title style script noscript template".split())
# Elements, and words in the names of classes, ids and roles, that mark text beside the main text.
BESIDE = frozenset("nav footer header aside menu dialog head".split())
BESIDE_WORD = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe"
    r"|sidebar|widgets?|menu|nav\w*|breadcrumbs?|pagination|footer|header|masthead|comments?|replies|respond|discussion"
    r"|share|sharing|social|related|recommend\w*|login|search")
# Words that may stand beside those in a name. Others change its meaning, as in "has-sidebar" or "category-search".
PLACE_WORDS = frozenset("area article articles bar block body bottom box button buttons container content entry form global group "
                        "icons inner left links list main message page post posts primary right secondary section site "
                        "text top wrap wrapper".split())
CONTENT_NAMES = frozenset("article main post-content entry-content".split())
LONGEST_GROUP = 6


def text_blocks(page: str | None) -> list[tuple[str, str, int]]:
    """(place, text, characters inside links) of every block with text; a place is the path of open elements.

    Hidden elements are left out. One without an end tag ends with its parent, and hides only the text before
    the first block inside it: the blocks were meant to follow it.
    """
    blocks, path, text, linked, in_link = [], [], [], 0, False
    # Of each open hidden element: depth, number of blocks before it, and the unfinished line that it stands in.
    hidden: list[tuple[int, int, list[str], int]] = []

    def close() -> None:
        nonlocal linked
        if text:
            if joined := " ".join(html.unescape("".join(text)).split()):
                if path and path[-1].partition(".")[0] == "head":  # text ends a head that was left open
                    path.pop()
                blocks.append(("/".join(path), joined, min(linked, len(joined))))
            text.clear()
            linked = 0

    def leave(depth: int, ended: bool = False) -> None:
        """Close all elements from ``depth`` on; ``ended`` if the one there has an end tag."""
        nonlocal linked
        first = len(hidden)
        while first and hidden[first - 1][0] >= depth:
            first -= 1
        left = hidden[first:]
        del hidden[first:], path[depth:]
        if not left:
            return
        at, before, line, in_line = left[0]
        inside = blocks[before:]
        del blocks[before:]
        if ended and at == depth:
            if line:
                blocks.pop()
                text[:], linked = line, in_line
            return
        depths: list[int] = []
        for i, (place, *rest) in enumerate(inside, before):
            while len(depths) < len(left) and left[len(depths)][1] <= i:
                depths.append(left[len(depths)][0])
            steps = place.split("/")
            if len(steps) > depths[-1] + 1:
                blocks.append(("/".join(x for j, x in enumerate(steps) if j not in depths), *rest))

    for _, slash, tag, attributes, words in TOKEN.findall(page or ""):
        if words:
            text.append(words)
            linked += len(words) if in_link else 0
            continue
        tag = tag.lower()
        if not tag or tag in INLINE:
            if tag == "a":
                in_link = not slash
            elif tag == "br":
                text.append(" ")
            continue
        if tag in HIDDEN and (tag not in path if slash else attributes.endswith("/")):
            continue
        line, in_line, before = text[:], linked, len(blocks)
        close()
        if tag in EMPTY:
            continue
        names = [p.partition(".")[0] for p in path]
        if "head" in names and not slash and (tag == "body" or names[-1] == "head" and tag not in IN_HEAD):
            leave(names.index("head"))
            del names[len(path):]
        if slash:
            if tag in names:
                leave(len(names) - 1 - names[::-1].index(tag), ended=True)
            continue
        if tag in HIDDEN:
            if tag in names and tag not in ("svg", "template"):  # others can't hold their like
                leave(len(names) - 1 - names[::-1].index(tag))
            hidden.append((len(path), len(blocks), line if len(blocks) > before else [], in_line))
            path.append(tag)
            continue
        if names and names[-1] == "p":
            path.pop()
            names.pop()
        if tag in ENDS:
            for i in range(len(names) - 1, -1, -1):
                if names[i] in CONTAINERS:
                    break
                if names[i] in ENDS[tag]:
                    leave(i)
                    break
        path.append(_place(tag, attributes))
    close()
    leave(0)
    return blocks


def _place(tag: str, attributes: str) -> str:
    """The tag with its classes, id and role, without digits, which often number elements."""
    if not attributes or "=" not in attributes:
        return tag
    marks = re.findall(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", attributes, re.I)
    words = re.sub(r"[\d/]+", "", " ".join("".join(m) for m in marks).lower()).split()
    return ".".join([tag, *words])


def _marked(names: list[str], but: str = "") -> bool:
    """Whether one of ``names`` as a whole stands for text beside the main text; the word ``but`` doesn't count."""
    for name in names:
        words = [w for w in re.split(r"[-_]+", name) if w and w != but]
        marks = [w for w in words if BESIDE_WORD.fullmatch(w)]
        if marks and all(w in marks or w in PLACE_WORDS for w in words):
            return True
    return False


@lru_cache(100_000)
def standing(place: str) -> int:
    """How the elements around a block speak for main text.

    3: inside a content element (article, main or a class named so). 2: elsewhere in the body. 1: in a form, or in a
    content element below a class for comments, notices and the like; such text counts if there is no other.
    0: beside the main text. Classes of html, body and the content element describe the page, so they aren't asked.
    """
    elements = [e.split(".") for e in place.split("/")]
    top = max((i + 1 for i, e in enumerate(elements) if e[0] in ("html", "body")), default=0)
    elements = elements[top:]
    content = next((i for i, e in enumerate(elements) if e[0] in ("article", "main") or CONTENT_NAMES.intersection(e[1:])), None)
    around, inside = (elements, []) if content is None else (elements[:content], elements[content + 1:])
    # An article's header holds its title.
    but = "header" if inside and re.fullmatch("h[1-6]", inside[-1][0]) else ""
    if any(e[0] in BESIDE for e in around) or any(e[0] in BESIDE and e[0] != but or _marked(e[1:], but) for e in inside):
        return 0
    below_mark = any(_marked(e[1:]) for e in around)
    if content is None:
        return 0 if below_mark else 1 if any(e[0] == "form" for e in around) else 2
    return 1 if below_mark or any(e[0] == "form" for e in inside) else 3


# A part of a wrapper: places, fixed text's hash or None, optional, repeated, characters, characters inside links,
# and the hashes of up to ENOUGH_PAGES different main texts of the pages that have it.
Part = list
ENOUGH_PAGES = 3


def _hash(text: str) -> int:
    data = text.encode("utf-8", "replace")
    return len(data) << 32 | crc32(data)


def page_parts(blocks: list[tuple[str, str, int]]) -> list[Part]:
    """The page as a wrapper of its own: neighbouring equal groups of places become one repeated part."""
    places, parts, i = [b[0] for b in blocks], [], 0
    best = max(map(standing, places), default=0)
    page = _hash("\n".join(b[1] for b in blocks if standing(b[0]) == best))
    while i < len(places):
        size = next((n for n in range(1, LONGEST_GROUP + 1) if places[i:i + n] == places[i + n:i + 2 * n] != []), 0)
        end = i + max(1, size)
        while size and places[end:end + size] == places[i:i + size]:
            end += size
        group = blocks[i:end]
        parts.append([places[i:i + max(1, size)], None if size else _hash(blocks[i][1]),
                      False, bool(size), sum(len(b[1]) for b in group), sum(b[2] for b in group), [page]])
        i = end
    return parts


def _merged(a: Part, b: Part) -> Part:
    return [a[0], a[1] if a[1] == b[1] else None, a[2] or b[2], a[3] or b[3], a[4] + b[4], a[5] + b[5],
            sorted({*a[6], *b[6]})[:ENOUGH_PAGES]]


def align(a: list[Part], b: list[Part]) -> list[Part]:
    """The wrapper that describes all pages of both: unmatched parts are optional, differing texts slots."""
    left, right = [tuple(p[0]) for p in a], [tuple(p[0]) for p in b]
    if left == right:
        return [_merged(x, y) for x, y in zip(a, b)]
    out: list[Part] = []
    for kind, i, j, k, m in SequenceMatcher(None, left, right, autojunk=False).get_opcodes():
        if kind == "equal":
            out += [_merged(x, y) for x, y in zip(a[i:j], b[k:m])]
        else:
            out += [[p[0], p[1], True, *p[3:]] for p in [*a[i:j], *b[k:m]]]
    # The same optional part again right after itself is a repetition.
    folded = out[:1]
    for part in out[1:]:
        if part[0] == folded[-1][0] and (part[2] or folded[-1][2]):
            folded[-1] = [*_merged(folded[-1], part)[:1], None, folded[-1][2] and part[2], True,
                          *_merged(folded[-1], part)[4:]]
        else:
            folded.append(part)
    return folded


def fixed_places(wrapper: list[Part]) -> list[str]:
    """The places of a wrapper that are no slots: mostly links, or the same text on ENOUGH_PAGES different pages."""
    slots = {place for places, text, _, _, size, linked, pages in wrapper for place in places
             if 2 * linked < size and (text is None or len(pages) < ENOUGH_PAGES)}
    return sorted({place for part in wrapper for place in part[0]} - slots)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host``, ``pages``, ``wrapper`` (JSON) for each host of ``pages`` (``host``, ``html``)."""
    def of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, tuple[int, list[Part]]] = {}
        for rows in batches:
            for host, page in zip(rows["host"], rows["html"]):
                if parts := page_parts(text_blocks(page)):
                    n, wrapper = found.get(host, (0, None))
                    found[host] = n + 1, align(wrapper, parts) if wrapper else parts
            if len(found) > 10_000:
                yield _rows(found)
                found = {}
        yield _rows(found)

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["pages", "wrapper"], ascending=False)
        wrapper: list[Part] = []
        for text in rows["wrapper"]:
            wrapper = align(wrapper, json.loads(text)) if wrapper else json.loads(text)
        return _rows({rows["host"].iloc[0]: (int(rows["pages"].sum()), wrapper)})

    form = "host string, pages long, wrapper string"
    parts = pages.select("host", "html").mapInPandas(of_task, form)
    # Tasks' wrappers meet in groups first, so that a host on every task isn't merged by one alone.
    some = parts.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(64))).applyInPandas(merge, form)
    return some.groupBy("host").applyInPandas(merge, form)


def _rows(found: dict[str, tuple[int, list[Part]]]) -> pd.DataFrame:
    return pd.DataFrame([(h, n, json.dumps(w)) for h, (n, w) in found.items()], columns=["host", "pages", "wrapper"])


def main_text(page: str | None, fixed: frozenset[str]) -> str:
    """The page's main text, one block a line.

    If the page has text in content elements, that is its main text, else the slots of its host's wrapper,
    which are all places but the ``fixed`` ones. Each page is judged by itself, as a host may use several templates.
    """
    found: dict[int, list[str]] = {}
    for place, text, _ in text_blocks(page):
        if (level := standing(place)) == 3 or level and place not in fixed:
            found.setdefault(level, []).append(text)
    return "\n".join(found[max(found)]) if found else ""


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", out_col: str = "main_text") -> DataFrame:
    """``pages`` with the main text of each page.

    White space inside a block is one space, blocks are lines. Pages without a main text, and
    null ones, get an empty string. Pages with a null url count as one host. Rows are kept as they are.
    """
    cols = [F.col(f"`{c}`") for c in pages.columns]
    host = F.coalesce(F.lower(F.regexp_extract(F.col(f"`{url_col}`"), r"^\s*[A-Za-z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.struct(*cols).alias("row"), host.alias("host"), F.col(f"`{html_col}`").alias("html"))

    def fixed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found in batches:
            yield pd.DataFrame({"host2": found["host"], "fixed": [
                json.dumps(fixed_places(json.loads(w))) for w in found["wrapper"]]})

    known = stored(infer_wrappers(rows).mapInPandas(fixed, "host2 string, fixed string"), "wrappers")

    def read(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        parsed: dict[str | None, frozenset[str]] = {None: frozenset()}
        for texts, known_fixed in batches:
            for w in set(known_fixed) - parsed.keys():
                parsed[w] = frozenset(json.loads(w))
            yield pd.Series([main_text(t, parsed[w]) for t, w in zip(texts, known_fixed)], dtype=object)

    read.__annotations__ = {"batches": Iterator[tuple[pd.Series, pd.Series]], "return": Iterator[pd.Series]}
    text = F.pandas_udf(read, "string")("html", "fixed")
    joined = rows.join(known, F.col("host") == F.col("host2"), "left").select("row", text.alias("text"))
    return joined.select(*[F.col("row")[c].alias(c) for c in pages.columns if c != out_col], F.col("text").alias(out_col))
