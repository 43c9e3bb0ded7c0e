"""Wrapper induction: identify the slots of a site's template that contain the article.

Text that appears in the same slot on most pages is constant and treated as boilerplate. Menus, adverts and comments
can vary too, so the content is the variable text in and around the slot that has the most of it outside links and
bylined records, excluding any widgets that the template embeds in it.
"""

import re
from collections import Counter
from collections.abc import Iterator, Set
from typing import NamedTuple

import xxhash

from shelfcast.llm.dom import TEXT, Node
from shelfcast.llm.tree_matching import Slot, build_template

# A text is constant if it appears in its slot in at least this fraction of the articles that fill the slot.
CONSTANT_SHARE = 0.7
# Among variable paragraphs, text can recur by chance or through copying, so require at least this many articles.
MIN_STORIES_AMID_CONTENT = 8
MAX_LINK_SHARE = 0.5
# A sibling of the article body under the same headline is included if it has this fraction of the body's text.
MIN_PART_SHARE = 0.3
MAX_SIGNATURE_CHARS = 60
MIN_STORY_CHARS = 300
_RECORD_WEIGHT = 0.1
_CONTAINER_TAGS = ("article", "body", "div", "main", "section", "td")
_COUNT_BESIDE_WORD = re.compile(r"(?<=[^\W\d] )\d+|\d+(?= [^\W\d])")


class TextObservation(NamedTuple):
    """An occurrence of a text in a slot of an article, as hashes that are stable across a site.

    The ``text`` hash includes the slot. If ``needs_many`` is set, the slot requires ``MIN_STORIES_AMID_CONTENT``
    articles even if none of its texts varies.
    """

    slot: int
    text: int
    story: int
    needs_many: bool


class Wrapper:
    """A template induced from pages of one site. With a single page, only markup and text mass are used.

    If the site has more pages, ``site_constants`` holds the hashes of the texts found to be constant by
    aggregating ``collect_observations`` over all of them.
    """

    def __init__(self, pages: list[Node], site_constants: Set[int] | None = None):
        self._story_of: dict[Node, int] = {}
        self._slot_of: dict[Node, Slot] = {}
        self._template_text: set[Node] = set()
        self._record_text: set[Node] = set()
        self._boxes: set[Slot] = set()
        self._mass: Counter[Node] = Counter()
        self._mean_mass: dict[Slot, float] = {}
        for page in pages:
            self._story_of |= dict.fromkeys(page.walk(), _hash_article(page))
        template = build_template(pages)
        self._constant_text = self._constant_blocks(template, pages, site_constants)
        self._classify(template, in_record=False)

    def content(self, page: Node) -> list[str]:
        """Extract the article's text blocks from one of the pages. Trailing bylined records are dropped as comments."""
        variable_blocks = [
            node
            for node in page.walk()
            if node.text and node not in self._template_text
        ]
        headlines = [node for node in variable_blocks if node.parent.tag == "h1"]
        headline_ancestors = {
            ancestor
            for headline in headlines
            for ancestor in list(headline.lineage())[2:4]
        } - {page}

        def content_score(node: Node) -> tuple[float, float]:
            """Score a node by its slot's mean text mass, tripled within article or main and again near a headline."""
            is_in_article = any(
                ancestor.tag in ("article", "main") for ancestor in node.lineage()
            )
            is_near_headline = (
                node in headline_ancestors or node.parent in headline_ancestors
            )
            return (
                self._usual_mass(node) * 3 ** (is_in_article + is_near_headline),
                self._mass[node],
            )

        if not variable_blocks:
            return []
        body = max(
            (node for node in page.walk() if node in self._mass), key=content_score
        )
        widget_slots = self._boxes - {self._slot_of[node] for node in body.lineage()}
        article_nodes = {
            node
            for part in self._article_around(body, headline_ancestors)
            for node in part.walk()
        }
        article_nodes -= {
            node
            for root in article_nodes
            if self._slot_of[root] in widget_slots
            for node in root.walk()
        }
        blocks = [node for node in variable_blocks if node in article_nodes]
        if article_nodes.isdisjoint(headlines):
            preceding = set(variable_blocks[: variable_blocks.index(blocks[0])])
            blocks = [headline for headline in headlines if headline in preceding][
                -1:
            ] + blocks
        prose_indices = [
            i
            for i, block in enumerate(blocks)
            if block not in self._record_text and block.parent.tag != "h1"
        ]
        return [
            block.text
            for block in blocks[: prose_indices[-1] + 1 if prose_indices else None]
        ]

    def _usual_mass(self, node: Node) -> float:
        return self._mean_mass.get(self._slot_of[node], 0.0)

    def _article_around(self, body: Node, headline_ancestors: set[Node]) -> list[Node]:
        """Return the enclosing ``article`` element or, if there is none, the body and the siblings that continue it."""
        if article := next(
            (node for node in body.lineage() if node.tag == "article"), None
        ):
            return [article]
        if not body.parent or any(child.tag == "h1" for child in body.children):
            return [body]
        siblings = body.parent.children
        shares_headline = (
            body not in headline_ancestors and body.parent in headline_ancestors
        )

        def is_continuation(sibling: Node) -> bool:
            has_same_label = sibling.label == body.label and body.label not in (
                "div",
                "td",
            )
            is_significant = sibling.tag == "h1" or self._usual_mass(
                sibling
            ) >= MIN_PART_SHARE * self._usual_mass(body)
            return (
                self._slot_of[sibling] is self._slot_of[body]
                or has_same_label
                or (is_significant and shares_headline)
            )

        indices = [i for i, sibling in enumerate(siblings) if is_continuation(sibling)]
        span = siblings[indices[0] : indices[-1] + 1]
        return [
            node
            for node in span
            if is_continuation(node)
            or node.label == body.label
            or node.tag not in _CONTAINER_TAGS
        ]

    def _classify(self, slot: Slot, in_record: bool) -> None:
        """Mark boilerplate text, and add all other text to the text mass of its nearest container."""
        in_record = in_record or _has_byline_records(slot)
        for child in slot.children:
            self._classify(child, in_record)
        self._slot_of |= dict.fromkeys(slot.nodes, slot)
        if slot.label == TEXT:
            is_menu = _is_menu(slot.nodes)
            weight = _RECORD_WEIGHT if in_record else 1
            self._record_text.update(slot.nodes if in_record else ())
            for node in slot.nodes:
                if is_menu or node in self._constant_text:
                    self._template_text.add(node)
                else:
                    self._mass[_find_container(node)] += weight * (
                        len(node.text) - node.link_chars
                    )
        elif slot.nodes[0].tag in _CONTAINER_TAGS:
            n_parents = len({node.parent or node for node in slot.nodes})
            self._mean_mass[slot] = (
                sum(self._mass[node] for node in slot.nodes) / n_parents
            )
            if slot.nodes[0].parent and self._is_box(slot):
                self._boxes.add(slot)

    def _is_box(self, slot: Slot) -> bool:
        """Check whether a container is a widget: it starts with a fixed caption ("3 comments") or rotates a few texts."""
        block_lists = {
            self._story_of[node]: [block for block in node.walk() if block.text]
            for node in slot.nodes
        }.values()
        caption_counts = Counter(
            _COUNT_BESIDE_WORD.sub("", blocks[0].text) for blocks in block_lists
        )
        article_counts = Counter(
            text for blocks in block_lists for text in {block.text for block in blocks}
        )
        n_rotating = sum(
            all(article_counts[block.text] > 1 for block in blocks)
            for blocks in block_lists
        )
        has_headline = any(
            block.parent.tag == "h1" for blocks in block_lists for block in blocks
        )
        return not has_headline and max(*caption_counts.values(), n_rotating) >= max(
            3, CONSTANT_SHARE * len(block_lists)
        )

    def _constant_blocks(
        self, template: Slot, pages: list[Node], site_constants: Set[int] | None
    ) -> set[Node]:
        """Return the blocks with constant text, using the site-wide counts if available.

        Slots that share a path can only be distinguished by alignment, so they are also counted locally.
        """
        slots, constant = [
            (slot, path) for slot, path, _ in _iter_text_slots(template)
        ], set()
        if site_constants is not None:
            path_counts = Counter(path for _, path in slots)
            slots = [(slot, path) for slot, path in slots if path_counts[path] > 1]
        if site_constants:
            constant = {
                block
                for page in pages
                for block, _, text_hash, _ in _iter_block_observations(page)
                if text_hash in site_constants
            }
        for slot, _ in slots:
            constant_texts = self._fixed_texts(slot.nodes)
            constant.update(
                block for block in slot.nodes if block.text in constant_texts
            )
        return constant

    def _fixed_texts(self, blocks: list[Node]) -> set[str]:
        """Return the texts in one slot that are constant across these pages."""
        article_counts = Counter(
            text
            for _, text in {(self._story_of[block], block.text) for block in blocks}
        )
        n_articles = len({self._story_of[block] for block in blocks})
        constant = {
            text
            for text, n in article_counts.items()
            if n >= max(2, CONSTANT_SHARE * n_articles)
        }
        is_in_content = (
            len(constant) < len(article_counts)
            or _find_container(blocks[0]).tag == "article"
        )
        return (
            set()
            if is_in_content and n_articles < MIN_STORIES_AMID_CONTENT
            else constant
        )


def collect_observations(page: Node) -> set[TextObservation]:
    """Return a page's contribution to the site-wide counts, computed independently of other pages."""
    article_hash = _hash_article(page)
    return {
        TextObservation(slot_hash, text_hash, article_hash, needs_many)
        for _, slot_hash, text_hash, needs_many in _iter_block_observations(page)
    }


def _iter_block_observations(page: Node) -> Iterator[tuple[Node, int, int, bool]]:
    """Yield each block with its observation's ``slot``, ``text`` and ``needs_many``, once for each of its two paths."""
    for slot, path, exact_path in _iter_text_slots(Slot.of(page)):
        is_in_article = _find_container(slot.nodes[0]).tag == "article"
        for slot_hash in {path, exact_path}:
            for block in slot.nodes:
                yield block, slot_hash, _stable_hash(
                    f"{slot_hash} {block.text}"
                ), is_in_article or slot_hash != path


def _iter_text_slots(
    slot: Slot, path: int = 0, exact_path: int = 0
) -> Iterator[tuple[Slot, int, int]]:
    """Yield the text slots under ``slot``, each with two path hashes.

    The first uses only labels, so optional elements do not affect it. The exact path distinguishes siblings with
    the same label by their rank and, for bare ``div`` elements, by the preceding label.
    """
    if slot.label == TEXT:
        yield slot, path, exact_path
        return
    label_counts = Counter(child.label for child in slot.children)
    ranks = {}
    prev_label = ""
    for child in slot.children:
        segment = label = child.label
        ranks[label] = ranks.get(label, 0) + 1
        if label_counts[label] > 1:
            segment += f" {ranks[label]}/{label_counts[label]}"
        if label == "div":
            segment += f" {prev_label}"
        else:
            prev_label = label
        yield from _iter_text_slots(
            child,
            _stable_hash(f"{path} {label}"),
            _stable_hash(f"{exact_path} {segment}"),
        )


def _stable_hash(text: str) -> int:
    """Return a hash that fits in a ``bigint`` and is deterministic across processes."""
    return xxhash.xxh3_64_intdigest(text.encode()) - 2**63


def _is_menu(blocks: list[Node]) -> bool:
    """Check whether the blocks in one slot are mostly link text and are not headlines."""
    is_mostly_links = sum(block.link_chars for block in blocks) > MAX_LINK_SHARE * sum(
        len(block.text) for block in blocks
    )
    return is_mostly_links and blocks[0].parent.tag != "h1"


def _hash_article(page: Node) -> int:
    """Hash the text in the headline's container, falling back to the whole page, so that duplicates count once."""
    headline = next((node for node in page.walk() if node.tag == "h1"), page)
    text = "\n".join(node.text for node in _find_container(headline).walk())
    return _stable_hash(
        text
        if len(text) >= MIN_STORY_CHARS
        else "\n".join(node.text for node in page.walk())
    )


def _has_byline_records(slot: Slot) -> bool:
    """Check whether the slot repeats on a page and each item starts with a short line that is not a heading or prose."""
    if len(slot.children) < 2 or slot.nodes[0].tag not in ("article", "div", "li"):
        return False
    byline = slot.children[0]
    is_repeated = len({node.parent for node in slot.nodes}) < len(slot.nodes)
    is_plain = byline.label != "p" and all(
        child.nodes[0].tag in (TEXT, "div", "p") for child in slot.children[:2]
    )
    lines = (descendant.text for node in byline.nodes for descendant in node.walk())
    return (
        is_repeated
        and is_plain
        and all(len(line) <= MAX_SIGNATURE_CHARS for line in lines)
    )


def _find_container(block: Node) -> Node:
    """Return the nearest enclosing element that groups paragraphs, skipping paragraphs and lists themselves."""
    return next(node for node in block.lineage() if node.tag in _CONTAINER_TAGS)
