"""Extract the main text of web pages with wrappers learned from each host's pages.

Pages of one host come from a few templates. Each page's tree is reduced to its
skeleton, in which repeated siblings are one. The skeletons of a host are aligned
with its most frequent one by simple tree matching; nodes whose text is the same on
several different pages and on all that have them are template, the others are slots
that pages fill. Copies of a page count once.

A page's text is what fills the slots of its article or main element, or of its body
if it has neither. Menus, forms, adverts, comments and the like are also left out by
their tags and class names, which helps where a host has few pages to learn from.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.frames import stored
from staylens.llm.html_tree import BLOCKS, RAW, Node, parse

#: Tags that never hold main text; page headers may stand inside an article.
NOT_TEXT = RAW | frozenset("head nav footer aside form button select dialog menu".split())
#: Whole names of a class, id or role that mark parts beside the main text.
BESIDE = re.compile(
    r"(?:site-|page-|main-|top-)?"
    r"(?:nav(?:bar|igation)?|menu|breadcrumbs?|sidebar|complementary|contentinfo|footer|"
    r"ads?|adverts?|advertisement|adsbygoogle|sponsor(?:ed)?|promo(?:tion)?|banner|"
    r"cookies?|consent|gdpr|notices?|notification|alert|popup|modal|overlay|newsletter|"
    r"subscri(?:be|ption)|paywall|comments?|replies|respond|disqus|share|sharing|social|"
    r"related|recommended|pagination|pager|toolbar|login|search|skip-link)"
    r"(?:-(?:area|bar|banner|block|box|button|container|form|inner|item|links?|list|section|slot|unit|widget|wrapper))?"
)
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
#: Different pages that must show a text before it is template; two may be versions of one page.
LEAST_PAGES = 3
SLOTS = "array<struct<skeleton:string,template:array<int>>>"


def _beside(node: Node, in_article: bool) -> bool:
    return (
        node.hidden
        or node.tag in NOT_TEXT
        or (node.tag == "header" and not in_article)
        or (node.tag not in ("html", "body") and any(map(BESIDE.fullmatch, node.words.split())))
        or (node.tag not in HEADINGS and bool(BESIDE.fullmatch(node.name)))  # headings are linked to by id
    )


class Skeleton:
    """A page's tree with repeated siblings merged; nodes are numbered from the top."""

    def __init__(self, root: Node):
        self.texts: list[str] = []
        self.number: dict[int, int] = {}
        self.form = self._reduce("", [root])

    def _reduce(self, label: str, nodes: list[Node]) -> str:
        own = len(self.texts)
        self.texts.append(" ".join(n.own_text() for n in nodes).strip())
        groups: dict[str, list[Node]] = {}
        for node in nodes:
            self.number[id(node)] = own
            for child in node.nodes():
                if child.tag not in RAW:
                    groups.setdefault(child.label, []).append(child)
        inner = [self._reduce(name, group) for name, group in groups.items()]
        return f"{label.replace('(', '').replace(')', '')}({''.join(inner)})"


def read_form(form: str) -> list[tuple[str, list[int]]]:
    """Label and children of every node of a skeleton's written form, from the top."""
    nodes: list[tuple[str, list[int]]] = []
    open_: list[int] = []
    for label, close in re.findall(r"([^()]*)\(|(\))", form):
        if close:
            open_.pop()
            continue
        if open_:
            nodes[open_[-1]][1].append(len(nodes))
        open_.append(len(nodes))
        nodes.append((label, []))
    return nodes


def simple_tree_matching(one: list, other: list, a: int = 0, b: int = 0) -> tuple[int, dict[int, int]]:
    """Largest set of node pairs with equal labels that keeps parents and order."""
    if one[a][0] != other[b][0]:
        return 0, {}
    left, right = one[a][1], other[b][1]
    row: list[tuple[int, dict[int, int]]] = [(0, {})] * (len(right) + 1)
    for x in left:
        new = [(0, {})]
        for k, y in enumerate(right):
            best = max(row[k + 1], new[k], key=lambda found: found[0])
            size, pairs = simple_tree_matching(one, other, x, y)
            if size and row[k][0] + size > best[0]:
                best = row[k][0] + size, row[k][1] | pairs
            new.append(best)
        row = new
    return row[-1][0] + 1, row[-1][1] | {a: b}


def induce_wrapper(texts: pd.DataFrame) -> pd.DataFrame:
    """Template nodes of each skeleton of a host.

    Takes rows (host, skeleton, node, low, high, pages, different): the least and
    greatest digest of a node's text over the pages with that skeleton, their number,
    and a bit for each of 64 parts that pages are dealt to by their main text.
    """
    pages = texts.groupby("skeleton").pages.max().sort_index().sort_values(ascending=False, kind="stable")
    reference = read_form(pages.index[0])
    seen: dict[int, set[int]] = {}
    different: dict[int, int] = {}
    matched = {}
    for skeleton, rows in texts.groupby("skeleton"):
        _, pairs = simple_tree_matching(read_form(skeleton), reference)
        matched[skeleton] = pairs
        for node, low, high, bits in zip(rows.node, rows.low, rows.high, rows.different, strict=True):
            if node in pairs:
                seen.setdefault(pairs[node], set()).update((low, high))
                different[pairs[node]] = different.get(pairs[node], 0) | bits & (2**64 - 1)
    template = {
        node
        for node, digests in seen.items()
        if len(digests) == 1 and different[node].bit_count() >= LEAST_PAGES
    }
    slots = [
        {"skeleton": s, "template": sorted(a for a, b in matched[s].items() if b in template)}
        for s in pages.index
    ]
    return pd.DataFrame({"host": [texts.host[0]], "wrapper": [slots]})


def page_text(page: str | None, wrapper: dict[str, frozenset[int]]) -> str:
    """The page's main text, one line per block."""
    root = parse(page or "")
    regions: list[Node] = []

    def find(node: Node) -> None:
        for child in node.nodes():
            if child.tag in ("article", "main") and not _beside(child, True):
                regions.append(child)
            elif not _beside(child, False):
                find(child)

    find(root)
    dropped: frozenset[int] = frozenset()
    number: dict[int, int] = {}
    if wrapper:
        skeleton = Skeleton(root)
        number, dropped = skeleton.number, wrapper.get(skeleton.form, dropped)
    pieces: list[str] = []

    def read(node: Node) -> None:
        block = node.tag in BLOCKS
        pieces.append("\0" if block else " " if node.tag == "br" else "")
        for child in node.children:
            if isinstance(child, Node):
                if not _beside(child, bool(regions)):
                    read(child)
            elif number.get(id(node)) not in dropped:
                pieces.append(child.replace("\0", " "))
        pieces.append("\0" if block else "")

    for region in regions or [root]:
        read(region)
    blocks = (" ".join(block.split()) for block in "".join(pieces).split("\0"))
    return "\n".join(block for block in blocks if block)


def _node_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for host, page in zip(batch.host, batch.html, strict=True):
            skeleton = Skeleton(parse(page))
            part = zlib.crc32(page_text(page, {}).encode("utf-8", "replace")) % 64
            rows += [(host, skeleton.form, k, x, part) for k, x in enumerate(skeleton.texts) if x]
        yield pd.DataFrame(rows, columns=["host", "skeleton", "node", "text", "part"])


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """One row per host with the template nodes of its pages' skeletons, from (host, html)."""
    texts = pages.where("html is not null").mapInPandas(
        _node_texts, "host string, skeleton string, node int, text string, part int"
    )
    digest = F.xxhash64("text")
    summary = texts.groupBy("host", "skeleton", "node").agg(
        F.min(digest).alias("low"),
        F.max(digest).alias("high"),
        F.count("*").alias("pages"),
        F.bit_or(F.expr("shiftleft(1L, part)")).alias("different"),
    )
    return summary.groupBy("host").applyInPandas(induce_wrapper, f"host string, wrapper {SLOTS}")


def main_text(pages: DataFrame) -> DataFrame:
    """Per page (page_id, url, html): its main text and the text's length.

    A null or empty page has an empty text. Pages with a null url are taken for
    one host. Repeated pages each get their row.
    """
    host = F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1)
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    wrappers = stored(learn_wrappers(pages), "wrappers")

    def extract(html: pd.Series, wrapper: pd.Series) -> pd.Series:
        texts = []
        for page, slots in zip(html, wrapper, strict=True):
            nodes = {s["skeleton"]: frozenset(s["template"]) for s in slots} if slots is not None else {}
            texts.append(page_text(page, nodes))
        return pd.Series(texts, dtype=object)

    text = F.pandas_udf(extract, "string")("html", "wrapper")
    return (
        pages.join(wrappers, "host", "left")
        .select("page_id", "url", text.alias("text"))
        .withColumn("n_chars", F.char_length("text").cast("long"))
    )
