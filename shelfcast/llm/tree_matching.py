"""Align the DOM trees of several pages into one template.

Each page is aligned with the template so far by simple tree matching (Yang, Software: Practice and Experience 1991),
and unmatched nodes are inserted, as in partial tree alignment (Zhai and Liu, WWW 2005).
"""

from dataclasses import dataclass, field

from shelfcast.llm.dom import Node

# Siblings with the same structure share a slot if adjacent or not bare divs, and always above this many siblings.
_MAX_SEPARATE_SIBLINGS = 32


@dataclass(eq=False)
class Slot:
    """A template node and the page nodes aligned to it. Repeated items, such as paragraphs, share one slot."""

    label: str
    nodes: list[Node]
    children: list["Slot"]
    shape: int

    @classmethod
    def of(cls, node: Node) -> "Slot":
        """Build the template of a single page."""
        children, last_by_shape = [], {}
        for child in map(cls.of, node.children):
            match = last_by_shape.get(child.shape)
            if match and (
                match is children[-1]
                or child.label != "div"
                or len(children) > _MAX_SEPARATE_SIBLINGS
            ):
                match.absorb(child, Alignment())
            else:
                children.append(child)
                last_by_shape[child.shape] = child
        return cls(node.label, [node], children, _structure_hash(node.label, children))

    def absorb(self, other: "Slot", alignment: "Alignment") -> None:
        """Merge a matching slot into this one, inserting its unmatched children."""
        self.nodes += other.nodes
        pairs = alignment.children(self, other)
        for existing, incoming in pairs:
            if existing and incoming:
                existing.absorb(incoming, alignment)
        self.children = [existing or incoming for existing, incoming in pairs]
        self.shape = _structure_hash(self.label, self.children)


@dataclass
class Alignment:
    """Simple tree matching, with scores memoised by pair of structure hashes."""

    _scores: dict[tuple[int, int], int] = field(default_factory=dict)

    def score(self, first: Slot, second: Slot) -> int:
        """Return the size of the maximum matching of equally labelled slots that preserves ancestry and order."""
        if first.label != second.label:
            return 0
        if (first.shape, second.shape) not in self._scores:
            self._scores[first.shape, second.shape] = (
                1 + self._table(first.children, second.children)[0][0]
            )
        return self._scores[first.shape, second.shape]

    def children(
        self, first: Slot, second: Slot
    ) -> list[tuple[Slot | None, Slot | None]]:
        """Return the children of both slots as aligned pairs, in order. Unmatched children are paired with None."""
        left, right = first.children, second.children
        if first.shape == second.shape:
            return list(zip(left, right))
        table, pairs, i, j = self._table(left, right), [], 0, 0
        while i < len(left) and j < len(right):
            pair_score = self.score(left[i], right[j])
            matched = pair_score > 0 and table[i][j] == pair_score + table[i + 1][j + 1]
            advance_left = matched or table[i][j] == table[i + 1][j]
            advance_right = matched or not advance_left
            pairs.append(
                (left[i] if advance_left else None, right[j] if advance_right else None)
            )
            i, j = i + advance_left, j + advance_right
        return [
            *pairs,
            *((slot, None) for slot in left[i:]),
            *((None, slot) for slot in right[j:]),
        ]

    def _table(self, left: list[Slot], right: list[Slot]) -> list[list[int]]:
        """Build the dynamic programming table: ``[i][j]`` is the best score of ``left[i:]`` against ``right[j:]``."""
        table = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
        for i in reversed(range(len(left))):
            for j in reversed(range(len(right))):
                table[i][j] = max(
                    table[i + 1][j],
                    table[i][j + 1],
                    table[i + 1][j + 1] + self.score(left[i], right[j]),
                )
        return table


def build_template(pages: list[Node]) -> Slot:
    """Build one template from all the pages by merging their matching slots."""
    template = Slot.of(pages[0])
    alignment = Alignment()
    for page in pages[1:]:
        template.absorb(Slot.of(page), alignment)
    return template


def _structure_hash(label: str, children: list[Slot]) -> int:
    return hash((label, *(child.shape for child in children)))
