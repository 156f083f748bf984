"""HTML as a small tree of labelled nodes, forgiving of missing and stray tags."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

_TAG = re.compile(
    r"<!--.*?(?:-->|$)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*)(?:>|$)", re.S
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|style)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Their text is no markup.
RAW = frozenset("script style title textarea noscript template iframe svg xmp".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
#: An element that the start of one of the others ends.
_ENDED_BY = {
    "p": BLOCKS - {"html", "body"},
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "tbody", "tfoot"]),
    "td": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
    "th": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
    "option": frozenset(["option", "optgroup"]),
}
#: A start tag looks for an element to end no further out than these.
_WALLS = frozenset("table ul ol dl article section main div body td th blockquote".split())


#: Elements further in are set beside one another, as browsers do; no text is lost.
DEEPEST = 200


@dataclass(slots=True)
class Node:
    """An element: its tag, the words of its class and role, its id, and what it holds."""

    tag: str
    words: str = ""
    name: str = ""
    hidden: bool = False
    children: list = field(default_factory=list)

    @property
    def label(self) -> str:
        return f"{self.tag}.{self.words}" if self.words else self.tag

    def own_text(self) -> str:
        return " ".join(x.strip() for x in self.children if isinstance(x, str))

    def nodes(self) -> list[Node]:
        return [x for x in self.children if isinstance(x, Node)]


def _element(tag: str, attributes: str) -> Node:
    node = Node(tag)
    if attributes:
        words = []
        for name, value in _ATTRIBUTE.findall(attributes):
            name, value = name.lower(), value.strip("\"'")
            if name in ("class", "role"):
                words += value.lower().split()
            elif name == "id":
                node.name = value.lower().strip()
            elif name == "hidden" or "display:none" in value.replace(" ", "").lower():
                node.hidden = True
        node.words = " ".join(words)
    return node


def parse(text: str) -> Node:
    """The tree of a page. Character references in its texts are decoded."""
    root = Node("")
    open_, at = [root], 0
    while match := _TAG.search(text, at):
        if match.start() > at:
            open_[-1].children.append(html.unescape(text[at : match.start()]))
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if match[1]:
            depth = next((k for k in range(len(open_) - 1, 0, -1) if open_[k].tag == tag), 0)
            if depth:
                del open_[depth:]
            continue
        for k in range(len(open_) - 1, 0, -1):
            if tag in _ENDED_BY.get(open_[k].tag, ()):
                del open_[k:]
                break
            if open_[k].tag in _WALLS:
                break
        node = _element(tag, match[3])
        open_[-1].children.append(node)
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}\\b[^>]*>?", re.I).search(text, at)
            node.children.append(text[at : end.start() if end else len(text)])
            at = end.end() if end else len(text)
        elif tag not in VOID and len(open_) < DEEPEST:
            open_.append(node)
    if at < len(text):
        open_[-1].children.append(html.unescape(text[at:]))
    return root
