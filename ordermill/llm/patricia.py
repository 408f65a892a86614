"""A compressed radix trie over byte strings that stores a row count and the minimum-rank row for each key."""

from collections.abc import Iterator
from typing import Any

import numpy as np


class Node:
    """A trie node whose incoming edge holds the bytes ``label``. It is terminal if ``copies`` is positive."""

    __slots__ = ("label", "children", "copies", "rank", "row")

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, Node] = {}
        self.copies = 0
        self.rank = self.row = None


class PatriciaTrie:
    def __init__(self):
        self._root = Node(b"")

    def insert(self, key: bytes, rank: Any, row: Any, copies: int = 1) -> bool:
        """Add ``copies`` to the key's count and keep the row with the smallest ``rank``. Return True for a new key."""
        node = self._node_for(key)
        is_new = not node.copies
        if is_new or rank < node.rank:
            node.rank, node.row = rank, row
        node.copies += copies
        return is_new

    def terminals(self) -> Iterator[tuple[bytes, Node]]:
        stack = [(b"", self._root)]
        while stack:
            prefix, node = stack.pop()
            key = prefix + node.label
            if node.copies:
                yield key, node
            stack.extend((key, child) for child in node.children.values())

    def _node_for(self, key: bytes) -> Node:
        node, depth = self._root, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = Node(key[depth:])
            elif not key.startswith(child.label, depth):
                child = _split_edge(
                    child, _common_prefix_length(child.label, key[depth:])
                )
            node.children[key[depth]] = child
            node, depth = child, depth + len(child.label)
        return node


def _split_edge(node: Node, length: int) -> Node:
    """Split the node's incoming edge after ``length`` bytes and return the new parent node."""
    parent = Node(node.label[:length])
    node.label = node.label[length:]
    parent.children[node.label[0]] = node
    return parent


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    mismatches = np.frombuffer(left, np.uint8, length) != np.frombuffer(
        right, np.uint8, length
    )
    return int(mismatches.argmax()) if mismatches.any() else length
