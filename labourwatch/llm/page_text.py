"""Main text of web pages, with containers agreed on per host.

Every page scores its containers: the text they hold outside links, menus, adverts and
other boilerplate, less the links and boilerplate. Each page votes, with that score, for the path of its best container;
paths are generalised (tag and class words, without numbers), so that pages of one
template agree. Spark adds the votes per host, and every page is then extracted again from
the container on its host's winning path, or from its own best one if it has no such path.

Words of a class or id that mark boilerplate also occur in the names of wrappers. An element
so named is kept if it holds the main element, or if more text stands directly under that name
than outside all such names. The text of a container leaves out boilerplate inside it. Character references are decoded,
white space inside a block becomes one space, blocks are joined by one space in page order.
Null, empty and text-free pages give an empty text. Pages without a host vote together.
Repeated rows give equal rows. Unclosed and stray tags are tolerated: an end tag closes
everything opened since its start tag, or nothing if there is none.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourwatch.llm.shared import stored, table

#: Comments and declarations; elements whose content is no text; tags.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|object|select|textarea|title)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_NAME = re.compile(r"[a-z]+")
#: Says what a page has or lacks beside the element, as in has-sidebar.
_BESIDE = re.compile(r"(?<![a-z])(?:has|no|with|without)[-_][a-z]+")

#: Tags that stand inside a line of text; all others start a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold a page's main text.
CONTAINERS = frozenset("article main section div td body".split())
#: Elements, roles and words of class or id that mark boilerplate.
BOILERPLATE_TAGS = frozenset("nav footer aside form button dialog menu head".split())
BOILERPLATE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form menu".split())
BOILERPLATE_WORDS = frozenset("""
ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation menu breadcrumb breadcrumbs
header masthead footer sidebar aside related widget cookie cookies consent gdpr notice notices popup modal newsletter subscribe signup login
share sharing social comment comments disqus reply replies form search
""".split())
#: Those of them that mark what readers wrote, which is often longer than the main text.
READER_WORDS = frozenset("comment comments disqus reply replies".split())


class Block(NamedTuple):
    """A text block: the paths of the containers around it, how many of its characters are links, whether it is boilerplate."""

    text: str
    paths: tuple[str, ...]
    linked: int
    hidden: bool


def _is_boilerplate(tag: str, attributes: dict[str, str], inside_article: bool) -> bool:
    return tag in BOILERPLATE_TAGS or tag == "header" and not inside_article or attributes.get("role", "").lower() in BOILERPLATE_ROLES


def _boilerplate_words(tag: str, attributes: dict[str, str], inside_article: bool) -> frozenset[str]:
    """Words for boilerplate in class or id; the header of an article is its headline."""
    if tag in ("body", "html", "main", "article") or not attributes:
        return frozenset()
    words = BOILERPLATE_WORDS.intersection(_NAME.findall(_BESIDE.sub(" ", f"{attributes.get('class', '')} {attributes.get('id', '')}".lower())))
    return words - {"header"} if inside_article else words


def _is_marked(path: str) -> bool:
    return path.rpartition("/")[2].partition(".")[0] in ("article", "main")


def _wrappers(found: list[tuple[Block, tuple[int, ...]]], kept: set[int], readers: set[int]) -> set[int]:
    """Add to kept the named elements around most of the text.

    Text in an article or main element counts ten times, that of readers a tenth.
    """
    under: dict[tuple[int, ...], float] = defaultdict(float)
    for block, named in found:
        if not block.hidden:
            under[() if kept.issuperset(named) else named] += (len(block.text) - block.linked) * (
                10 if any(map(_is_marked, block.paths)) else 1) * (1 if readers.isdisjoint(named) else 0.1)
    most = max(under, key=under.get, default=())
    return kept.union(most) if under[most] > under[()] else kept


def blocks(html: str) -> list[Block]:
    """The text blocks of a page, without those of its readers."""
    found, stack, run = [], [], []
    at, hidden, linked, elements, in_links = 0, 0, False, 0, 0
    kept: set[int] = set()
    readers: set[int] = set()

    def close() -> None:
        nonlocal in_links
        text = " ".join(unescape("".join(run)).split())
        if text:
            found.append((Block(text, tuple(path for _, path, _, _ in stack if path), min(in_links, len(text)), bool(hidden)),
                          tuple(named for _, _, _, named in stack if named)))
        run.clear()
        in_links = 0

    for tag in _MARKUP.finditer(html):
        if tag.start() > at:
            run.append(html[at:tag.start()])
            if linked:
                in_links += len(" ".join(unescape(run[-1]).split()))
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name or name in INLINE and name != "a":
            continue
        if name == "a":
            linked = not tag[2]
            continue
        close()
        if name in VOID:
            continue
        if tag[2]:
            if any(name == opened for opened, _, _, _ in stack):
                while True:
                    opened, _, off, _ = stack.pop()
                    hidden -= off
                    if opened == name:
                        break
            continue
        if name == "p":
            if stack and stack[-1][0] == "p":
                hidden -= stack.pop()[2]
        attributes = {key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(tag[4])} if tag[4] else {}
        inside_article = any(opened in ("article", "main") for opened, _, _, _ in stack)
        off = _is_boilerplate(name, attributes, inside_article)
        elements += 1
        marks = _boilerplate_words(name, attributes, inside_article)
        named = elements if marks else 0
        if not READER_WORDS.isdisjoint(marks):
            readers.add(named)
        if name == "main":
            kept.update(around for _, _, _, around in stack if around)
        path = None
        if name in CONTAINERS:
            words = sorted(set(_NAME.findall(attributes.get("class", "").lower())))
            path = "/".join([*[path for _, path, _, _ in stack if path][-1:], ".".join([name, *words])])
        stack.append((name, path, off, named))
        hidden += off
    run.append(html[at:])
    close()
    kept = _wrappers(found, kept, readers)
    # What readers wrote goes with the main text, so it doesn't tell the frame of a page from its text.
    return [block._replace(hidden=block.hidden or not kept.issuperset(named)) for block, named in found
            if kept.issuperset(readers.intersection(named))]


def scores(found: list[Block]) -> dict[str, float]:
    """Score per container path: characters of text that it holds, less those of links and boilerplate.

    So text beside the largest container counts for the one around both, while the frame of a page
    counts against it. An article or main element is worth twice its text, whatever else it holds.
    """
    out: dict[str, float] = defaultdict(float)
    for text, paths, linked, hidden in found:
        for path in paths:
            if not _is_marked(path):
                out[path] += -len(text) if hidden else len(text) - 2 * linked
            elif not hidden:
                out[path] += 2 * (len(text) - linked)
    return out


def best(found: dict[str, float]) -> str | None:
    """The path with the highest score, the innermost of equals."""
    return max(found, key=lambda path: (found[path], path), default=None)


def _votes(frames):
    for frame in frames:
        votes: dict[tuple[str, str], float] = defaultdict(float)
        for host, html in zip(frame["host"], frame["html"]):
            found = scores(blocks(html))
            path = best(found)
            if path is not None and found[path] > 0:
                votes[host, path] += found[path]
        yield pd.DataFrame([(*key, value) for key, value in votes.items()], columns=["host", "path", "votes"])


def extract(html: str, path: str | None) -> str:
    """The text of the containers on a path, or of the page's best container if there is none."""
    every = blocks(html)
    found = [block for block in every if not block.hidden]
    if not any(path in block.paths for block in found):
        path = best(scores(every))
    return " ".join(block.text for block in found if path is None or path in block.paths)


def _extracted(html: pd.Series, path: pd.Series) -> pd.Series:
    return pd.Series([extract(page, way) for page, way in zip(html, path)], dtype=object)


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text for every row of pages (page_id, url, html)."""
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    votes = rows.select("host", "html").mapInPandas(_votes, "host string, path string, votes double")
    winners = stored(
        votes.groupBy("host", "path").agg(F.sum("votes").alias("votes"))
        .groupBy("host").agg(F.max(F.struct("votes", "path"))["path"].alias("path")), "host-paths")
    return rows.join(winners, "host", "left").select("page_id", "url", F.pandas_udf(_extracted, "string")("html", "path").alias("text"))


def extracted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return main_text(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
