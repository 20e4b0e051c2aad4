"""A compressed trie over byte strings that keeps the smallest value of each."""

from __future__ import annotations

from collections.abc import Iterator


def _shared(edge: bytes, text: bytes, at: int) -> int:
    """Length of the longest beginning of ``edge`` that ``text`` continues with at ``at``."""
    low, high = 0, len(edge)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(edge[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


class TextTrie:
    """Texts that begin alike share their edges; equal texts end at one node.

    A node is a list of its edge, its children by their first byte, and its value.
    """

    def __init__(self) -> None:
        self.root: list = [b"", {}, None]
        self.size = 0

    def add(self, text: bytes, value: tuple) -> None:
        """Insert a text; of several values for equal texts the smallest stays."""
        node, at = self.root, 0
        while at < len(text):
            child = node[1].get(text[at])
            if child is None:
                node[1][text[at]] = child = [text[at:], {}, None]
                self.size += len(child[0]) + 1
            elif not text.startswith(child[0], at):
                cut = _shared(child[0], text, at)
                upper = [child[0][:cut], {child[0][cut]: child}, None]
                node[1][text[at]], child[0], child = upper, child[0][cut:], upper
            node, at = child, at + len(child[0])
        node[2] = value if node[2] is None else min(node[2], value)

    def __iter__(self) -> Iterator[tuple[bytes, tuple]]:
        """Every different text with its value."""
        pending = [(self.root, b"")]
        while pending:
            node, before = pending.pop()
            text = before + node[0]
            if node[2] is not None:
                yield text, node[2]
            pending += [(child, text) for child in node[1].values()]
