"""Parsing of HTML into a simplified DOM tree of block elements with text blocks as leaves."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

TEXT = "#text"
# Elements nested deeper than this still end a text block, but do not get their own node.
MAX_DEPTH = 100

# HTML tag names, grouped by how they are handled.
_PROSE_TAGS = frozenset("p h2 h3 h4 h5 h6 pre blockquote".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BLOCK_TAGS = frozenset(
    "address article caption center dd details div dl dt fieldset figcaption figure hgroup legend li main ol "
    "section summary table tbody td tfoot th thead tr ul".split()
).union(_PROSE_TAGS, _HEADING_TAGS, _BOILERPLATE_TAGS)
_NON_RENDERED_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object select svg template video".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr "
    "masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)

# Unterminated markup matches up to the end of the page instead of backtracking. That keeps scanning linear,
# whereas the standard library's parser can take minutes on a page with unclosed quotes.
_QUOTED = r""""[^"]*+"?|'[^']*+'?"""
_TAG = rf"<(?P<ends>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:{_QUOTED})?)*+)>?"
_MARKUP = re.compile(rf"{_TAG}|<!--.*?(?:-->|\Z)|<[!?][^>]*+>?", re.DOTALL)
_ATTRIBUTE = re.compile(rf"([^\s=/]++)(?:\s*+=\s*+({_QUOTED}|\S*+))?")
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Node:
    """A block element, or a text block (tag ``TEXT``) with ``link_chars`` characters of link text.

    Nodes from different pages can match only if they have the same ``label``. ``is_furniture`` is true when the
    markup identifies the element as boilerplate, such as a menu, advert or comment.
    """

    tag: str
    label: str
    parent: "Node | None" = None
    is_furniture: bool = False
    text: str = ""
    link_chars: int = 0
    children: list["Node"] = field(default_factory=list)

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack += node.children[::-1]

    def lineage(self) -> Iterator["Node"]:
        """Yield this node and its ancestors, nearest first."""
        node = self
        while node:
            yield node
            node = node.parent


def parse(html: str) -> Node:
    """Parse a page into a tree of the elements with visible text. Malformed HTML is repaired roughly as in browsers."""
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        tag = (markup["tag"] or "").lower()
        position = markup.end()
        if markup["ends"]:
            builder.end_tag(tag)
        elif tag in _RAW_TEXT_END_PATTERNS and not markup["attributes"].endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
        elif tag:
            builder.start_tag(tag, markup["attributes"])
    builder.add_text(html[position:])
    return builder.finish()


def remove_boilerplate_nodes(page: Node) -> Node:
    """Remove nodes flagged as boilerplate in place, except false positives that wrap the main content."""
    n_chars = _count_non_link_chars(page)
    content_markers = [node for node in page.walk() if node.tag in ("h1", "main")]
    content_ancestors = {
        ancestor for node in content_markers for ancestor in node.lineage()
    }

    def should_keep(node: Node) -> bool:
        if not node.is_furniture:
            return True
        if node.tag == "header" and any(
            ancestor.tag in ("article", "main") for ancestor in node.lineage()
        ):
            node.children = [
                child for child in node.children if child in content_ancestors
            ]
            return True
        return (
            node in content_ancestors
            and node.tag != "header"
            and 2 * _count_non_link_chars(node) > n_chars
        )

    for node in page.walk():
        node.children = [child for child in node.children if should_keep(child)]
    for node in reversed(list(page.walk())):
        node.children = [
            child for child in node.children if child.text or child.children
        ]
    return page


class _TreeBuilder:
    def __init__(self):
        self._node = Node("body", "body")
        self._open: list[str] = []
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._after_break = False
        self._unseen, self._unseen_depth = "", 0

    def start_tag(self, tag: str, attributes: str) -> None:
        if self._unseen_depth:
            self._unseen_depth += tag == self._unseen
        elif tag in _BLOCK_TAGS:
            self._end_text()
            while self._open and (
                self._open[-1] in ("p", *_IMPLICITLY_CLOSED_BY.get(tag, ()))
                or self._open[-1] in _HEADING_TAGS
            ):
                self._end_element()
            self._begin_element(tag, _parse_attributes(attributes))
        elif tag in _NON_RENDERED_TAGS or (
            tag == "span" and _is_hidden(_parse_attributes(attributes))
        ):
            self._unseen, self._unseen_depth = tag, int(not attributes.endswith("/"))
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "hr" or (tag == "br" and self._after_break):
            self._end_text()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True

    def end_tag(self, tag: str) -> None:
        if self._unseen_depth:
            self._unseen_depth -= tag == self._unseen
        elif tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            self._end_text()
            self._in_link = False
            if self._n_open[tag]:
                while self._end_element() != tag:
                    continue

    def add_text(self, raw_text: str) -> None:
        if not self._unseen_depth:
            text = (
                unescape(_OVERLONG_CHAR_REF.sub("\ufffd", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._pieces.append(text)
            self._after_break = self._after_break and text.isspace()
            self._link_chars += len(text.strip()) if self._in_link else 0

    def finish(self) -> Node:
        self._end_text()
        while self._open:
            self._end_element()
        return self._node

    def _begin_element(self, tag: str, attributes: dict[str, str]) -> None:
        self._open.append(tag)
        self._n_open[tag] += 1
        if len(self._open) <= MAX_DEPTH:
            names = (
                " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
                if attributes
                else ""
            )
            tokens = [token.lower() for token in _NAME_PARTS.findall(names)]
            is_boilerplate = (
                tag in _BOILERPLATE_TAGS
                or not _BOILERPLATE_NAMES.isdisjoint(tokens)
                or _is_hidden(attributes)
            )
            label = ".".join(["p" if tag in _PROSE_TAGS else tag, *tokens[:2]])
            self._node = Node(
                "main" if attributes.get("role") == "main" else tag,
                label,
                self._node,
                is_boilerplate,
            )

    def _end_element(self) -> str:
        if len(self._open) <= MAX_DEPTH:
            closed_node, self._node = self._node, self._node.parent
            if closed_node.children:
                self._node.children.append(closed_node)
        self._n_open[self._open[-1]] -= 1
        return self._open.pop()

    def _end_text(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._node.children.append(
                    Node(
                        TEXT,
                        TEXT,
                        self._node,
                        False,
                        text,
                        min(self._link_chars, len(text)),
                    )
                )
            self._pieces, self._link_chars = [], 0


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _INVISIBLE_STYLE.search(attributes.get("style", ""))
    )


def _count_non_link_chars(node: Node) -> int:
    return sum(
        len(descendant.text) - descendant.link_chars for descendant in node.walk()
    )
