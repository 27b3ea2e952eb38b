"""Main text of web pages by wrapper induction.

Every page is parsed and its tree aligned with those of a few reference pages of
its host by simple tree matching. A text that stands in matching nodes of nearly
all of the host's articles is template; slots whose text varies are content. The
pages are then read without the template and without the parts that HTML marks
as something else than the article: menus, headers, footers, sidebars, notices,
adverts, forms, scripts and reader comments.
"""

from __future__ import annotations

import functools
import html as html_lib
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikelake.llm.corpus import text_of, written

REFERENCES = 2
"""Pages of a host that all its pages are aligned with."""

TEMPLATE_SHARE = 0.8
"""A text is template if it stands in this share of a host's different articles."""

LEAST_ARTICLES = 3
"""Fewer different articles don't tell what is constant."""

ALIGNED = 40
"""Lists of children up to this length are aligned in one table; longer ones are divided first, at the best place."""

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attrs>(?:=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>\"'][^\s>]*+)|[^>=]++|=)*+)>", re.S
)
MARK = re.compile(r"(?<![\w-])(?:class|id|role|itemprop)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title noscript template iframe svg".split())
INLINE = set(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
P_BOUNDS = set("table td th caption button object".split())
"""Elements inside which a new block doesn't close a paragraph opened outside."""

LISTS = {"ul", "ol"}

OTHER_TAGS = RAW | set("head nav aside footer button select dialog menu".split())
COMMENTS = set("comment comments respond replies disqus".split())
OTHER_MARKS = COMMENTS | set(
    "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion banner nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar aside footer cookie cookies consent notice alert popup modal overlay newsletter subscribe "
    "subscription signup login sharing social related recommended widget pagination pager toolbar complementary contentinfo search share".split()
)
"""Names that mark an element as no part of the article."""

PLACES = set(
    "area bar block bottom box btn buttons center column container content fixed form group inner item left link links list main message "
    "page panel post primary right row secondary section site slot sticky thread top unit wrap wrapper".split()
)
"""Words that only say where or how an element stands: site-footer is a footer, share-price is no share button."""


class Node:
    __slots__ = ("tag", "names", "children", "path", "strings", "text", "likeness", "size", "holds_article", "holds_most", "shared", "nodes")

    def __init__(self, tag: str, names: frozenset[str], path: int):
        self.tag, self.names, self.path = tag, names, path
        self.children: list[Node | str] = []
        self.strings: list[str] = []
        self.text = ""
        """The text of the block that the node opens, inline elements included; none for an inline element."""
        self.likeness = 0
        """Equal for trees with the same elements and texts."""
        self.size = 0
        """Characters of text in the tree below."""
        self.holds_article = self.holds_most = False
        self.shared = False
        """Whether the tree holds a text that the page it is aligned with has somewhere."""

    @property
    def inner(self) -> list[Node]:
        return [c for c in self.children if isinstance(c, Node)]


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - 2**63


@functools.lru_cache(maxsize=100_000)
def _path(parent: int, tag: str) -> int:
    """The path of an element: the tags from the root down to it."""
    return _hash(f"{parent}/{tag}")


@functools.lru_cache(maxsize=10_000)
def _names(attrs: str) -> frozenset[str]:
    """What class, id and role say the element is: names of OTHER_MARKS, alone or with words of PLACES, and article marks."""
    found = set()
    for value in MARK.findall(attrs):
        for name in value.strip("\"'").lower().split():
            words = [w for w in re.split(r"[^a-z]+", name) if len(w) > 1]
            what = [w for w in words if w not in PLACES]
            if what and all(w in OTHER_MARKS or w == "header" for w in what):
                found.update(what)
            elif "".join(words) == "articlebody" or name == "main":
                found.add("".join(words))
    return frozenset(found)


def parse(page: str | None) -> Node:
    """The page as a tree; tags left open end with their parent."""
    page = page or ""
    root = Node("", frozenset(), 0)
    nodes, stack, blocks, at = [root], [root], [root], 0
    opened: defaultdict[str, int] = defaultdict(int)  # elements of each tag on the stack

    def add(text: str) -> None:
        stack[-1].children.append(text)
        blocks[-1].strings.append(text)

    def close(depth: int) -> None:
        for node in reversed(stack[depth:]):
            opened[node.tag] -= 1
            if node is blocks[-1]:
                blocks.pop()
        del stack[depth:]

    def nearest(tag: str, bounds: set[str] | tuple = ()) -> int:
        """Depth of the innermost open element with the tag, unless a bound lies further in; else 0."""
        if opened[tag]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    return i
                if stack[i].tag in bounds:
                    break
        return 0

    while (token := TOKEN.search(page, at)) is not None:
        if token.start() > at:
            add(html_lib.unescape(page[at : token.start()]))
        at, tag = token.end(), (token["tag"] or "").lower()
        if not tag:
            continue
        if token["end"]:
            if depth := nearest(tag):
                close(depth)
            continue
        if tag == "li":
            depth = nearest("li", LISTS)
        else:
            depth = 0 if tag in INLINE or tag == "br" else nearest("p", P_BOUNDS)
        if depth:
            close(depth)
        node = Node(tag, _names(token["attrs"]), _path(stack[-1].path, tag))
        nodes.append(node)
        stack[-1].children.append(node)
        if tag not in INLINE:
            blocks[-1].strings.append(" ")
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}\\b[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not token["attrs"].endswith("/"):
            stack.append(node)
            opened[tag] += 1
            if tag not in INLINE:
                blocks.append(node)
    add(html_lib.unescape(page[at:]))
    for node in reversed(nodes):  # inner nodes first
        if node.strings:
            node.text = " ".join("".join(node.strings).split())
            node.strings = []
        node.size = len(node.text)
        node.holds_article = _is_article(node)
        below = []
        for child in node.children:
            if isinstance(child, Node):
                below.append(child.likeness)
                node.size += child.size
                node.holds_article |= child.holds_article
        node.likeness = hash((node.tag, node.text, *below))
    for node in nodes:
        node.holds_most = 2 * node.size > root.size
    root.nodes = nodes
    return root


def _is_article(node: Node) -> bool:
    return (node.tag == "article" and not node.names & COMMENTS) or "articlebody" in node.names


# ------------------------------------------------------------ tree matching


def _anchors(a: list[Node], b: list[Node]) -> list[tuple[int, int]]:
    """Pairs of children alike that occur once on either side, as many as keep their order."""
    once = [{n.likeness: i for i, n in enumerate(side) if times[n.likeness] == 1} for side in (a, b) for times in [Counter(n.likeness for n in side)]]
    pairs = [(i, once[1][key]) for key, i in once[0].items() if key in once[1]]
    ends: list[int] = []
    best: list[int] = []  # the pair that ends the best run of each length
    before: list[int] = []
    for k, (_, j) in enumerate(pairs):
        at = bisect_left(ends, j)
        before.append(best[at - 1] if at else -1)
        ends[at : at + 1], best[at : at + 1] = [j], [k]
    kept, k = [], best[-1] if best else -1
    while k >= 0:
        kept.append(pairs[k])
        k = before[k]
    return kept[::-1]


def _in_common(a: list[Node], b: list[Node]) -> np.ndarray:
    """How much all of a can have in common with the first k nodes of b, for every k from 0."""
    tags, texts, holders = defaultdict(list), defaultdict(list), defaultdict(list)
    for j, y in enumerate(b):
        tags[y.tag].append(j)
        texts[y.text].append(j)
        for key in {c.likeness for c in y.inner}:
            holders[key].append(j)
    tags, texts, holders = ({key: np.array(at) for key, at in places.items()} for places in (tags, texts, holders))
    best = np.zeros(len(b) + 1, dtype=np.int64)
    for x in a:
        if x.tag not in tags:
            continue
        alike = np.ones(len(b), dtype=np.int64)
        for at in (texts.get(x.text), *map(holders.get, {c.likeness for c in x.inner})):
            if at is not None:
                alike[at] += 1
        gain = np.zeros_like(alike)
        gain[tags[x.tag]] = alike[tags[x.tag]]
        best[1:] = np.maximum.accumulate(np.maximum(best[1:], best[:-1] + gain))
    return best


def _aligned(a: list[Node], b: list[Node]) -> Iterator[tuple[Node, Node]]:
    """The order-preserving match of two lists of nodes whose trees have the most in common."""
    if len(a) > 1 and len(a) * len(b) > ALIGNED**2:
        half = len(a) // 2
        cut = int((_in_common(a[:half], b) + _in_common(a[half:][::-1], b[::-1])[::-1]).argmax())
        yield from _aligned(a[:half], b[:cut])
        yield from _aligned(a[half:], b[cut:])
        return
    below = [[frozenset(c.likeness for c in n.inner) for n in side] for side in (a, b)]
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    gain = [[0 if x.tag != y.tag else 1 + (x.text == y.text) + len(below[0][i] & below[1][j]) for j, y in enumerate(b)] for i, x in enumerate(a)]
    for i in range(len(a)):
        for j in range(len(b)):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + gain[i][j])
    i, j = len(a), len(b)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            yield a[i], b[j]


def _matched(a: list[Node], b: list[Node]) -> Iterator[tuple[Node, Node]]:
    """Matches the children of two nodes: equal ones from both ends and anchors first, then what differs between them.

    Children without any text that the other page has can't tell what is
    constant and are passed over.
    """
    start, ends = 0, (len(a), len(b))
    while start < min(ends) and a[start].likeness == b[start].likeness:
        start += 1
    while min(ends) > start and a[ends[0] - 1].likeness == b[ends[1] - 1].likeness:
        ends = ends[0] - 1, ends[1] - 1
    yield from zip(a[:start], b[:start], strict=True)
    yield from zip(a[ends[0] :], b[ends[1] :], strict=True)
    a, b = [n for n in a[start : ends[0]] if n.shared], b[start : ends[1]]
    i = j = 0
    for x, y in [*_anchors(a, b), (len(a), len(b))]:
        if x > i and y > j:
            yield from _aligned(a[i:x], b[j:y])
        if x < len(a):
            yield a[x], b[y]
        i, j = x + 1, y + 1


def _key(node: Node) -> int:
    return _hash(f"{node.path}\n{node.text}")


def constants(page: Node, reference: Node) -> set[int]:
    """Keys of the texts that both pages have in matching nodes."""
    texts = {n.text for n in reference.nodes if n.text}
    for node in reversed(page.nodes):
        node.shared = node.text in texts or any(isinstance(c, Node) and c.shared for c in node.children)
    found, stack = set(), [(page, reference)]
    while stack:
        a, b = stack.pop()
        if a.text and a.text == b.text and a.tag not in INLINE:
            found.add(_key(a))
        stack += _matched(a.inner, b.inner)
    return found


# ---------------------------------------------------------------- main text


def _is_other(node: Node, in_article: bool) -> bool:
    """Whether the element is marked as no part of the article.

    Some pages stand in one form as a whole, or in a wrapper named after its
    sidebar, so an element that holds most of the page's text is taken by its
    tag only.
    """
    if node.tag in ("html", "body", "main"):
        return False
    if node.tag == "form":
        return not (node.holds_article or node.holds_most)
    if node.tag in OTHER_TAGS or node.names & COMMENTS:
        return True
    if not in_article and node.holds_most:
        return False
    return bool(node.names & OTHER_MARKS) or (not in_article and (node.tag == "header" or "header" in node.names))


def _outermost(root: Node, wanted, closed) -> list[Node]:
    """The outermost wanted elements that hold text, not looking into closed ones."""
    found, stack = [], [root]
    while stack:
        node = stack.pop()
        if wanted(node) and _read(node, frozenset(), True):
            found.append(node)
        elif not closed(node):
            stack += reversed(node.inner)
    return found


def _read(top: Node, constant: frozenset[int], in_article: bool) -> str:
    parts: list[str] = []
    stack: list[Node | str] = [top]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            parts.append(item)
        elif item is not top and _is_other(item, in_article):
            parts.append(" ")
        elif constant and item.text and item.tag not in INLINE and _key(item) in constant:
            parts.append(" ")
            stack += [n for n in reversed(item.inner) if n.tag not in INLINE]
        else:
            edge = [] if item.tag in INLINE else [" "]
            stack += [*edge, *reversed(item.children), *edge]
    return " ".join("".join(parts).split())


def main_text(root: Node, constant: frozenset[int] = frozenset()) -> str:
    """The article's text, blocks joined by one space.

    The article is what article elements hold, or else main elements, or else the
    page. An article inside an element that is marked as something else counts
    only if there is none outside such elements.
    """
    never = lambda n: n.tag in OTHER_TAGS or bool(n.names & COMMENTS)
    tops = _outermost(root, _is_article, lambda n: _is_other(n, False)) or _outermost(root, _is_article, never)
    tops = tops or _outermost(root, lambda n: n.tag == "main" or "main" in n.names, never)
    return " ".join(t for t in (_read(top, constant, top is not root) for top in tops or [root]) if t)


# -------------------------------------------------------------------- Spark


@functools.lru_cache(maxsize=512)
def _reference(page: str) -> tuple[Node, str]:
    root = parse(page)
    return root, main_text(root)


def learned(page: str, references: list[str]) -> tuple[int, list[int]]:
    """The page's article as a hash, and the texts it shares with references that have another article."""
    root = parse(page)
    article = main_text(root)
    others = [tree for tree, other in map(_reference, references) if other != article]
    return _hash(article) if article else 0, sorted(set().union(*(constants(root, o) for o in others)))


def templates(rows: DataFrame) -> DataFrame:
    """host and template, the keys of its constant texts, from all pages of the host.

    `rows` has host, page_id, url and html. Pages without text don't count, and
    pages with the same article count once.
    """
    full = rows.where("html != ''")
    order = [F.xxhash64("page_id", "url", F.lit(i)) for i in range(REFERENCES)]
    drawn = written(full.groupBy("host").agg(*(F.min(o).alias(f"least_{i}") for i, o in enumerate(order))), "drawn-pages")
    hits = [F.when(o == F.col(f"least_{i}"), F.col("html")).alias(f"html_{i}") for i, o in enumerate(order)]
    sample = full.join(drawn, "host").select("host", *hits).where(F.coalesce(*(f"html_{i}" for i in range(REFERENCES))).isNotNull())
    references = written(sample.groupBy("host").agg(F.array(*(F.max(f"html_{i}") for i in range(REFERENCES))).alias("pages")), "references")

    @F.pandas_udf("article long, keys array<long>")
    def learn(htmls: pd.Series, pages: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([learned(h, list(p)) for h, p in zip(htmls, pages, strict=True)], columns=["article", "keys"])

    texts = full.join(references, "host").select("host", learn("html", "pages").alias("l")).where("l.article != 0")
    # The page itself is counted under the key null, so that one count serves both.
    seen = texts.select("host", "l.article", F.explode(F.concat(F.array(F.lit(None).cast("long")), "l.keys")).alias("key")).distinct()
    counts = written(seen.groupBy("host", "key").agg(F.count("*").alias("articles")), "constant-texts")
    hosts = counts.where(f"key is null and articles >= {LEAST_ARTICLES}").select("host", F.col("articles").alias("all"))
    constant = counts.where("key is not null").join(hosts, "host").where(F.col("articles") >= TEMPLATE_SHARE * F.col("all"))
    return written(constant.groupBy("host").agg(F.collect_list("key").alias("template")), "templates")


def extract(pages: DataFrame) -> DataFrame:
    """Adds text: the main text of each page's whole html, empty if there is none.

    The host comes from url; pages without one share a template. A null html
    counts as empty; repeated rows are each read; no pages give no rows. A
    column of pages named text is replaced, others stay as they are. Pages may
    be of any length and depth.
    """
    names = [c for c in pages.columns if c != "text"]
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    rows = pages.select(F.struct(*names).alias("page"), host.alias("host"))
    known = templates(rows.select("host", "page.page_id", "page.url", text_of("page.html").alias("html")))

    @F.pandas_udf("string")
    def read(htmls: pd.Series, constants: pd.Series) -> pd.Series:
        return pd.Series([main_text(parse(h), frozenset(() if c is None else c)) for h, c in zip(htmls, constants, strict=True)], dtype=object)

    return rows.join(known, "host", "left").select("page.*", read("page.html", "template").alias("text"))
