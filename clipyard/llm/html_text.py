"""Main text of web pages, found with a wrapper per host.

Pages of one host come from few templates. Their element and text tokens are
aligned one page after another into a union-free expression: what only some
pages have becomes optional, what comes again becomes a repeated group, and
text that differs becomes a slot. Where the host's articles stand is read off
that wrapper, and every page is cut by it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Container, Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.session import checkpointed

c = F.col

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|title|textarea|noscript|template|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']+|\"[^\"]*\"|'[^']*')*+)>|</?[a-z!?][^>]*>|[^<]+|<", re.S | re.I)
NAMES = re.compile(r"\b(class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
# Words in names; parts with digits are made up by machines.
WORDS = re.compile(r"(?<![a-z0-9])[a-z]+(?![a-z0-9])")
# Elements without content, and elements inside a line of text.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s",
          "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "img", "wbr"}
# A new element of these kinds ends an open one of its own kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Blocks that hold nothing but text.
TEXT_TAGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that never hold the article, and words in a class, id or role that say the same.
ASIDE_TAGS = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog", "svg", "canvas", "object"}
ASIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
               "consent", "cookie", "cookies", "disqus", "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup",
               "promo", "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
# Those among them that are topics as well: as the id of an article's part they may come from its heading.
TOPIC_WORDS = {"banner", "consent", "cookie", "cookies", "header", "menu", "navigation", "notice", "promo", "related", "share", "sharing", "social", "widget"}
# Words that mean reader comments only where the wrapper has a list.
REPLY_WORDS = {"discussion", "feedback", "reactions", "replies", "responses", "talkback"}
# Classes of adverts inside a line of text.
INLINE_ADVERT = re.compile(r"\bclass\s*=\s*(?:\"|'|(?=\w))(?:[^\"'>]*[\s_-])?(?:ads?|adverts?|advertisement|sponsored)(?![a-z0-9])", re.I)
ARTICLE_WORDS = {"article", "articlebody", "main"}
# Deeper elements count as part of the one around them, except articles and what looks aside: as many of those follow.
DEPTH = 40
# Most hosts whose places are sent to every executor.
BROADCAST_HOSTS = 50_000


@lru_cache(10_000)
def label(tag: str, attributes: str) -> str:
    """Name of an element in the wrapper: its tag and the words of its class, id (after ``#``) and role.

    Paragraphs and headings have no id here, as it names their topic, and keep
    a class such as ``share-price`` whole unless all of it looks aside.
    """
    words = []
    for kind, *values in NAMES.findall(attributes):
        for name in "".join(values).lower().split():
            found = WORDS.findall(name)
            if kind.lower() == "id":
                found = [] if tag in TEXT_TAGS else ["#" + x for x in found]
            elif tag in TEXT_TAGS and not ASIDE_WORDS.issuperset(found):
                found = ["-".join(found)]
            words += found
    return ".".join([tag, *dict.fromkeys(words)])


@lru_cache(100_000)
def parts_of(name: str) -> tuple[str, frozenset[str]]:
    """Tag and words of a label."""
    tag, *words = name.split(".")
    return tag, frozenset(x.lstrip("#") for x in words)


@lru_cache(100_000)
def is_aside(name: str, in_article: bool) -> bool:
    """Whether an element looks as if it held other things than the article. An article's own header holds its title."""
    tag, words = parts_of(name)
    if tag in ("html", "body"):
        return False
    if in_article or tag in ("article", "main") or words & {"article", "entry", "post"}:
        return tag in ASIDE_TAGS - {"header"} or bool(words & (ASIDE_WORDS - {"header"}))
    return tag in ASIDE_TAGS or bool(words & ASIDE_WORDS)


@lru_cache(100_000)
def is_article(name: str) -> bool:
    tag, words = parts_of(name)
    return tag in ("article", "main") or bool(words & ARTICLE_WORDS)


def page_texts(html: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """Texts of a page with the labels of the blocks around them; a line break between blocks comes as a space.

    Open elements are closed as browsers do: by their own end, by that of an
    element around them, or by a following block where a paragraph is open.
    """
    tags, outer, path = [], [], ()
    for token in TOKEN.finditer(html):
        tag = (token["tag"] or "").lower()
        if not tag:
            text = token[0]
            if token["raw"]:
                yield path, " "
            elif text[0] != "<" or text == "<":
                yield path, unescape(text)
            continue
        if tag in INLINE:
            # An advert in a line counts as an element, and so does what it holds of its own kind.
            if tag in VOID or tag not in tags and (token["end"] or not INLINE_ADVERT.search(token["attributes"])):
                continue
        else:
            yield path, " "
        if token["end"]:
            if tag in tags:
                at = len(tags) - 1 - tags[::-1].index(tag)
                path = path[:outer[at]]
                del tags[at:], outer[at:]
        elif tag not in VOID:
            while tags and tag not in INLINE and (tags[-1] == "p" or tags[-1] in CLOSES.get(tag, ())):
                tags.pop()
                path = path[:outer.pop()]
            tags.append(tag)
            outer.append(len(path))
            name = label(tag, token["attributes"])
            if len(path) < DEPTH or len(path) < 2 * DEPTH and name != path[-1] and (is_article(name) or is_aside(name, False)):
                path += (name,)


def wrapper_of(html: str) -> dict:
    """The wrapper of a single page.

    Nodes: ``text`` (None: a slot), ``size`` of it, ``digest`` of all of it on a
    page (None: pages differ), ``pages`` that have it, ``optional``, ``groups`` of
    children, and ``around``, the pages that find the article inside an element
    that looks aside, less those that do not.
    """
    top = _node()
    at, open_nodes = (), [top]
    for path, text in page_texts(html):
        same = next((i for i, (a, b) in enumerate(zip(at, path)) if a != b), min(len(at), len(path)))
        del open_nodes[same + 1:]
        for name in path[same:]:
            node = _node()
            open_nodes.append(_append(open_nodes[-1]["groups"], name, node))
        at = path
        if text.strip():
            _append(open_nodes[-1]["groups"], "#", _node(text.strip()))
    _find_frames(top, False)
    return top


def _find_frames(part: dict, in_article: bool) -> None:
    """Note for each element of a page that looks aside whether it is a frame around the article, as in ``has-sidebar``.

    It is one if nearly all text stands inside, or most of it and an article
    element. What stands beside an article element is none.
    """
    size, asides, articles, nodes = 0, [], [], [part]
    while nodes:
        for group in nodes.pop()["groups"]:
            for name, child in group["of"].items():
                if name == "#":
                    size += child["size"]
                elif is_aside(name, in_article):
                    asides.append((name, child))
                else:
                    (articles if is_article(name) else nodes).append(child)
    articles = [x for x in articles if _holds(x)[0]]
    for article in articles:
        _find_frames(article, True)
    for name, child in asides:
        inside, has_article = (0, False) if articles else _holds(child)
        tag, words = parts_of(name)
        more_words = tag == "form" or bool(words - ASIDE_WORDS)
        frame = (has_article or more_words) and inside > (1 if has_article and more_words else 9) * size
        child["around"] += 1 if frame else -1
        if frame:
            _find_frames(child, in_article)


def _holds(node: dict) -> tuple[int, bool]:
    """Size of all text in an element of a page, and whether it has an article element that does not look aside."""
    size, has_article, nodes = 0, False, [node]
    while nodes:
        for group in nodes.pop()["groups"]:
            for name, child in group["of"].items():
                size += child["size"]
                has_article |= is_article(name) and not is_aside(name, False)
                nodes.append(child)
    return size, has_article


def _node(text: str | None = None) -> dict:
    digest = text and _digest(text)
    # A long text is named by its beginning and its digest.
    return {"text": text if len(text or "") <= 40 else f"{text[:40]}…{digest}", "size": len(text or ""), "digest": digest, "pages": 1, "optional": False, "around": 0, "groups": []}


def _digest(text: str) -> str:
    return blake2b(text.encode(), digest_size=8).hexdigest()


def _find(groups: list, name: str) -> int | None:
    return next((i for i, group in enumerate(groups) if name in group["of"]), None)


def _append(groups: list, name: str, node: dict) -> dict:
    """Add an element of the same page behind its siblings. One that was there before makes all since then a repeated group."""
    at = _find(groups, name)
    if at is None:
        groups.append({"repeated": False, "of": {name: node}})
        return node
    _join(groups, at, len(groups) - 1)
    same = groups[at]["of"][name]
    digest = node["digest"] and _digest(same["digest"] + node["digest"])
    _merge(same, node).update(digest=digest, pages=1)
    return same


def _join(groups: list, first: int, last: int) -> None:
    """Make neighbouring groups one repeated group, whose members are optional if there are several."""
    members = {name: node for group in groups[first:last + 1] for name, node in group["of"].items()}
    for node in members.values():
        node["optional"] |= len(members) > 1
    groups[first:last + 1] = [{"repeated": True, "of": members}]


def _merge(a: dict, b: dict) -> dict:
    """Align node ``b`` with ``a`` and resolve their mismatches in ``a``."""
    a["text"] = a["text"] if a["text"] == b["text"] else None
    a["digest"] = a["digest"] if a["digest"] == b["digest"] else None
    a["size"] += b["size"]
    a["pages"] += b["pages"]
    a["around"] += b["around"]
    a["optional"] |= b["optional"]
    groups, at, seen = a["groups"], -1, set()
    for group in b["groups"]:
        for name, node in group["of"].items():
            place = _find(groups, name)
            if place is None:
                node["optional"] = True
                at += 1
                groups.insert(at, {"repeated": group["repeated"], "of": {name: node}})
            else:
                if place < at:
                    _join(groups, place, at)
                groups[place]["repeated"] |= group["repeated"]
                _merge(groups[place]["of"][name], node)
                at = place
            seen.add(name)
    for group in groups:
        for name, node in group["of"].items():
            node["optional"] |= name not in seen
    return a


def expression(node: dict) -> str:
    """A wrapper written as a regular expression over elements, ``#`` for a text slot."""
    def write(name: str, child: dict) -> str:
        inner = ("#" if child["text"] is None else repr(child["text"][:41])) if name == "#" else f"<{name}>{expression(child)}</>"
        return f"({inner})?" if child["optional"] else inner

    parts = ["".join(write(*x) for x in group["of"].items()) for group in node["groups"]]
    return "".join(f"({x})+" if group["repeated"] else x for x, group in zip(parts, node["groups"]))


def article_places(wrapper: dict) -> list[str]:
    """Where a host's articles stand, best place first, as paths of labels.

    Elements marked as article or main part come first. For pages without one,
    the way from the top follows the child that holds all of the changing text,
    as long as there is one and it is no block of text itself. Text changes
    unless most pages have the same; where none does, all places count.
    """
    marked, way, pages = [], [], wrapper["pages"]

    def search(node: dict, path: list[str]) -> None:
        for name, child in _children(node):
            if is_article(name):
                marked.append(">".join([*path, name]))
            else:
                search(child, [*path, name])

    search(wrapper, [])
    node = wrapper
    while True:
        sizes = {name: _slot_size(child, pages) for name, child in _children(node)}
        best = max(sizes, key=sizes.get, default=None)
        child = dict(_children(node)).get(best)
        if not sizes.get(best) or sizes[best] < _slot_size(node, pages) or _own_size(child, pages) > 0.5 * sizes[best]:
            return [*marked, ">".join(way)]
        node = child
        way.append(best)


def misnamed_elements(node: dict, path: tuple[str, ...] = (), in_article: bool = False) -> list[str]:
    """Elements of a host whose names tell the wrong thing by its wrapper, as paths of labels.

    They look aside but hold the article or a part of it, or the other way round.
    """
    found = []
    for group in node["groups"]:
        for name, child in group["of"].items():
            if name == "#":
                continue
            own, beside = (*path, name), stands_beside(name, child, node, in_article)
            found += [">".join(own)] * (beside != is_aside(name, in_article))
            if not beside:
                found += misnamed_elements(child, own, in_article or is_article(name))
    return found


def stands_beside(name: str, node: dict, outer: dict, in_article: bool) -> bool:
    """Whether an element of a wrapper holds other things than the article; its name is a hint, and the wrapper decides.

    What looks aside is none if it is a frame around the article on most pages.
    Nor is a part of the article whose id is a topic, if at most a quarter of the
    articles have it: what belongs to the template comes again. Elements named
    after replies hold reader comments if the wrapper has a repeated group of
    elements there.
    """
    tag, words = parts_of(name)
    if not is_aside(name, in_article):
        return bool(words & REPLY_WORDS) and any(
            group["repeated"] and any(x != "#" and parts_of(x)[0] not in TEXT_TAGS for x in group["of"]) for group in node["groups"])
    named = {x for x in name.split(".")[1:] if x.lstrip("#") in ASIDE_WORDS}
    topic = in_article and tag not in ASIDE_TAGS and named <= {"#" + x for x in TOPIC_WORDS}
    return node["around"] <= 0 and not (topic and 4 * node["pages"] <= outer["pages"])


def _children(node: dict, in_article: bool = False) -> list[tuple[str, dict]]:
    return [(name, x) for group in node["groups"] for name, x in group["of"].items()
            if name != "#" and not stands_beside(name, x, node, in_article)]


def _own_size(node: dict, pages: int) -> int:
    return sum(x["size"] for group in node["groups"] for name, x in group["of"].items()
               if name == "#" and (x["digest"] is None or 2 * x["pages"] <= pages))


def _slot_size(node: dict, pages: int) -> int:
    return _own_size(node, pages) + sum(_slot_size(x, pages) for _, x in _children(node))


def main_text(html: str | None, places: list[str] | None, misnamed: Container[str] = ()) -> str:
    """Text of the article: blocks in page order with single spaces; empty if there is none.

    ``places`` are those of the page's host. All of its marked articles count;
    a page without them gives the text at the host's usual place, and one
    without that all of its text, always less what stands beside an article.
    ``misnamed`` are the host's elements whose names tell the wrong thing.
    """
    *marked, usual = [tuple(x.split(">")) if x else () for x in places or [""]]
    marked, known, texts = set(marked), {}, ([], [], [])
    for path, text in page_texts(html or ""):
        if path not in known:
            inside = next((i for i in range(len(path)) if path[:i + 1] in marked), len(path))
            beside = any(is_aside(x, i > inside) != (">".join(path[:i + 1]) in misnamed) for i, x in enumerate(path))
            known[path] = (not beside and inside < len(path), not beside and path[:len(usual)] == usual, not beside)
        for kept, own in zip(known[path], texts):
            own.append(text if kept else " ")
    return next((x for x in (" ".join("".join(own).split()) for own in texts) if x), "")


def host_places(pages: DataFrame) -> DataFrame:
    """Infer each host's wrapper from all its pages; returns ``host``, ``places``, ``misnamed`` and the ``wrapper`` as an expression.

    Wrappers are merged inside every scan task first, then in levels over the
    cluster, each task taking about 32 of a host for up to 32,768 scan tasks.
    """
    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, dict] = {}
        for batch in batches:
            for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
                one = wrapper_of(html or "")
                wrappers[host] = _merge(wrappers[host], one) if host in wrappers else one
            if len(wrappers) > 5000:
                yield _wrapper_rows(wrappers)
                wrappers = {}
        yield _wrapper_rows(wrappers)

    def merge(table: pa.Table) -> pa.Table:
        if table.num_rows == 1:
            return table
        first, *others = map(json.loads, table["wrapper"].to_pylist())
        for other in others:
            first = _merge(first, other)
        return pa.table({"host": table["host"][:1], "part": table["part"][:1], "wrapper": [json.dumps(first)]})

    some = pages.select("host", "html").mapInArrow(infer, "host string, wrapper string").select("host", F.xxhash64("wrapper").alias("part"), "wrapper")
    for parts in (32 * 32, 32):
        some = some.withColumn("part", F.pmod("part", F.lit(parts))).groupBy("host", "part").applyInArrow(merge, some.schema)

    def finish(table: pa.Table) -> pa.Table:
        done = json.loads(merge(table)["wrapper"][0].as_py())
        return pa.table({"host": table["host"][:1], "places": [article_places(done)], "misnamed": pa.array([misnamed_elements(done)], pa.list_(pa.string())),
                         "wrapper": [expression(done)]})

    return some.groupBy("host").applyInArrow(finish, "host string, places array<string>, misnamed array<string>, wrapper string")


def _wrapper_rows(wrappers: dict[str, dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"host": pa.array(wrappers, pa.string()), "wrapper": pa.array(map(json.dumps, wrappers.values()), pa.string())})


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored and
    repeated rows kept. Pages without a readable host share one wrapper; a NULL
    page has an empty text.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    places = checkpointed(host_places(pages).select("host", "places", "misnamed"))
    # The places of a host take some hundred bytes; over the limit both sides are shuffled instead.
    if places.count() <= BROADCAST_HOSTS:
        places = F.broadcast(places)

    @F.arrow_udf("string")
    def text_of(html: pa.Array, found: pa.Array, misnamed: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py(), y.as_py(), z.as_py()) for x, y, z in zip(html, found, misnamed)], pa.string())

    texts = pages.join(places, "host").select("page_id", "url", text_of("html", "places", "misnamed").alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of all web pages."""
    return extract_main_text(spark.read.parquet(f"{root}/pages.parquet"))
