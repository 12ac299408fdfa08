"""Main text of web pages, through templates inferred for each host.

Pages of a host are mostly made from one template.  ``infer`` recovers it as a
regular expression without alternatives.  It aligns the markup of one page after
another with the template so far: neighbours that repeat become a repeated
group, markup that only some pages have becomes an optional group, and text
that differs becomes a slot.  Templates of parts of a host are aligned in the
same way, so no task needs all pages of one.

``extract`` then reads each page through its host's template.  Blocks that the
template holds as fixed text belong to the site, its slots to the pages.  Tags and
names label what the slots hold: menus, headers, footers, sidebars, notices,
adverts, forms and comments are left out, and where a page has an article element
only that counts.  An article's own header stays, as it holds the headline.  A
template with more fixed text than slots comes from pages that are copies of
each other; its fixed text is theirs and stays.

Defined results: a null or empty page has an empty text; pages without a host
share a template; repeated rows are extracted each; an empty table gives an
empty result.
"""

from __future__ import annotations

import html as markup
import json
import re
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from os.path import commonprefix

import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versedex.llm.tables import carried, keep

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|title|iframe)\b.*?(?:</\1\s*>|\Z)"
    # Quotes hold a value only behind an equals sign; elsewhere they are ordinary characters.
    r"|<[!?][^>]*>|<(/?)([a-z][a-z0-9:-]*)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*'|[^\s>]*+))*+)>", re.S | re.I)
_NAMES = re.compile(r"(?<![\w:-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span"
              " strike strong sub sup time tt u var wbr".split())
#: Elements that end when another of their kind, or for p any block, begins.
_CLOSED = set("li dt dd tr td th option p".split())
#: Elements, and words in class, id or role, that mark what is not the article.
_ASIDE_TAGS = set("head nav header footer aside form button select dialog menu".split())
_ASIDE_WORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie"
    " cookies footer header menu modal nav navbar navigation newsletter notice popup promo promotion related search"
    " share sharing sidebar social sponsor sponsored subscribe widget".split())
#: Elements whose ids are often made from a heading's words.
_TITLED = set("h1 h2 h3 h4 h5 h6".split()) | _INLINE
#: Elements that may hold something else inside an article.
_HOLDERS = set("div section ul ol table".split())
_MAIN = set("article main".split())
#: Names of article elements that lead to other articles.
_TEASERS = {"teaser", "teasers"}
#: Pages on which a text must be the same to count as part of the template.
_CONSTANT = 5
_DEPTH = 40
#: A template's node: label, "1", "?" or "+", hash of its text if always the same, children.
Node = list


def _label(tag: str, attributes: str, around: list[str]) -> str:
    """Inside an article, parts of a name count only for elements that may hold something else."""
    inside = any(label[-1] == "*" for label in around)
    words = set()
    for kind, a, b, c in _NAMES.findall(attributes) if attributes else ():
        slug = kind.lower() == "id"
        if slug and tag in _TITLED:
            continue
        whole = inside and (tag not in _HOLDERS or slug and tag == "section")
        for name in (a or b or c).lower().split():
            words.update((name,) if whole else (name, *re.split(r"[-_]+", name)))
    if tag in _MAIN:
        aside = inside and words & (_ASIDE_WORDS | _TEASERS)
    elif tag == "header" and "article*" in around:
        aside = words & (_ASIDE_WORDS - {"header"})
    else:
        aside = tag in _ASIDE_TAGS or tag not in ("html", "body") and words & _ASIDE_WORDS
    if aside:
        return f"{tag}!"
    return f"{tag}*" if tag in _MAIN or "main" in words else tag


def read(page: str) -> Iterator[tuple[tuple[str, ...], int, str, tuple[int, ...]]]:
    """Every text of a page: labels of the elements around it, its block, itself, and where those elements begin.

    Labels end in ``!`` for what is not the article and in ``*`` for what holds it."""
    around: list[str] = []
    places: list[int] = []
    tags: list[str] = []
    block, at = 0, 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            yield tuple(around), block, page[at:token.start()], tuple(places)
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            yield tuple(around), block, " ", tuple(places)
        if tag not in _INLINE:
            block += 1
        if token[2]:
            if tag in tags:
                last = len(tags) - 1 - tags[::-1].index(tag)
                del tags[last:], around[last:], places[last:]
        elif tag not in _VOID:
            ended = tag if tag in _CLOSED else "p"
            if tag not in _INLINE and ended in tags:
                last = len(tags) - 1 - tags[::-1].index(ended)
                if all(t in _INLINE for t in tags[last + 1:]):
                    del tags[last:], around[last:], places[last:]
            tags.append(tag)
            around.append(_label(tag, token[4], around))
            places.append(token.start())
    if at < len(page):
        yield tuple(around), block, page[at:], tuple(places)


def _kind(node: Node) -> str:
    return node[0] or "".join(f"({_kind(child)})" for child in node[3])


def _join(a: Node, b: Node, times: str | None = None) -> Node:
    """One node that covers two with the same label."""
    both = times or max(a[1], b[1], key="1?+".index)
    return [a[0], both, a[2] if a[2] == b[2] else None, align(a[3], b[3])]


def fold(nodes: list[Node]) -> list[Node]:
    """Turn neighbours that repeat, alone or in groups of up to three, into repeated groups."""
    out: list[Node] = []
    for node in nodes:
        out.append(node)
        for size in (1, 2, 3):
            last = out[-size:]
            kinds = [_kind(n) for n in last]
            if size > 1 and len(out) > size and not out[-size - 1][0] and [_kind(n) for n in out[-size - 1][3]] == kinds:
                group = out[-size - 1]
                out[-size - 1:] = [[*group[:3], [_join(a, b) for a, b in zip(group[3], last, strict=True)]]]
                break
            before = out[-2 * size:-size]
            if len(before) == size and [_kind(n) for n in before] == kinds:
                if size == 1:
                    out[-2:] = [_join(before[0], last[0], "+")]
                else:
                    out[-2 * size:] = [["", "+", None, [_join(a, b) for a, b in zip(before, last, strict=True)]]]
                break
    return out


def align(a: list[Node], b: list[Node]) -> list[Node]:
    """The template of two lists of nodes: what only one of them has becomes optional."""
    kinds = [[_kind(n) for n in nodes] for nodes in (a, b)]
    if kinds[0] == kinds[1]:
        return [_join(x, y) for x, y in zip(a, b, strict=True)]
    out: list[Node] = []
    for same, i, j, k, m in SequenceMatcher(None, *kinds, autojunk=False).get_opcodes():
        if same == "equal":
            out += [_join(x, y) for x, y in zip(a[i:j], b[k:m], strict=True)]
        else:
            out += [[n[0], "+" if n[1] == "+" else "?", *n[2:]] for n in (*a[i:j], *b[k:m])]
    return fold(out)


def template(page: str) -> list[Node]:
    """The template of a single page."""
    root: list[Node] = []
    open_: list[Node] = []
    before: tuple[int, ...] = ()
    for path, _, text, places in read(page):
        if not text.strip():
            continue
        path, places = path[:_DEPTH], places[:_DEPTH]
        same = len(commonprefix([before, places]))
        before = places
        del open_[same:]
        for label in path[same:]:
            node = [label, "1", None, []]
            (open_[-1][3] if open_ else root).append(node)
            open_.append(node)
        (open_[-1][3] if open_ else root).append(["#", "1", xxhash.xxh64_hexdigest(" ".join(text.split())), []])

    def folded(nodes: list[Node]) -> list[Node]:
        return fold([[*n[:3], folded(n[3])] for n in nodes])

    return folded(root)


def infer(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``host``, ``template`` (as JSON) and the number of ``pages`` it was inferred from."""
    schema = "host string, template string, pages long, part long"

    def merged(rows: Iterable[tuple[str, list[Node], int]], part: int) -> pd.DataFrame:
        known: dict[str, tuple[list[Node], int]] = {}
        for host, nodes, count in rows:
            before = known.get(host)
            known[host] = (align(before[0], nodes), before[1] + count) if before else (nodes, count)
        return pd.DataFrame([(h, json.dumps(t), n, part) for h, (t, n) in known.items()],
                            columns=["host", "template", "pages", "part"])

    def by_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        yield merged(((h, template(p), 1) for rows in batches for h, p in zip(rows["host"], rows["html"], strict=True)),
                     part)

    def across(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("part")
        return merged(zip(rows["host"], map(json.loads, rows["template"]), rows["pages"], strict=True),
                      int(rows["part"].iloc[0]) // 64)

    found = pages.select(_host(url).alias("host"), F.coalesce(html, F.lit("")).alias("html")).mapInPandas(by_task, schema)
    found = found.groupBy("host", F.expr("part div 64")).applyInPandas(across, schema)
    return found.groupBy("host").applyInPandas(across, schema).drop("part")


def _host(url: str) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^(?:[^:/?#]+:)?//([^/?#]*)", 1))


@lru_cache(maxsize=256)
def _constants(wrapper: str, pages: int) -> frozenset[tuple[tuple[str, ...], str]]:
    """Texts of a template that are the same on all of its pages, with their paths; none if they outnumber the slots."""
    found = set()
    slots = 0
    waiting = [((), True, json.loads(wrapper))] if pages >= _CONSTANT else []
    while waiting:
        path, always, nodes = waiting.pop()
        for label, times, text, children in nodes:
            on_all = always and times == "1"
            if label == "#" and on_all and text:
                found.add((path, text))
            elif label == "#":
                slots += 1
            if label[-1:] != "!":
                waiting.append(((*path, label) if label else path, on_all, children))
    return frozenset(found if len(found) <= slots else ())


def main_text(page: str | None, wrapper: str, pages: int) -> str:
    """The blocks of a page's article, with an empty line between them."""
    texts = [t for t in read(page or "") if not any(label[-1] == "!" for label in t[0])]
    inner = [t for t in texts if any(label[-1] == "*" for label in t[0])] or texts
    fixed = _constants(wrapper, pages)
    blocks: dict[int, list[str]] = {}
    own = set()  # blocks with text that is not the template's
    for path, block, text, _ in inner:
        blocks.setdefault(block, []).append(text)
        if text.strip() and (path[:_DEPTH], xxhash.xxh64_hexdigest(" ".join(text.split()))) not in fixed:
            own.add(block)
    blocks = {block: parts for block, parts in blocks.items() if block in own or not own}
    joined = (" ".join(markup.unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n\n".join(filter(None, joined))


def extract(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Add the column ``text`` with each page's main text."""
    templates = keep(infer(pages, url, html), "templates")

    @F.pandas_udf("string")
    def text_of(page: pd.Series, wrapper: pd.Series, count: pd.Series) -> pd.Series:
        return pd.Series([main_text(*row) for row in zip(page, wrapper, count, strict=True)], dtype=object)

    rows = pages.select(carried(pages, "text"), F.col(f"`{html}`").alias("html"), _host(url).alias("of_host"))
    return rows.join(templates, F.col("of_host") == F.col("host"), "left").select(
        "row.*", text_of("html", "template", "pages").alias("text"))
