"""An adaptive radix tree over byte strings (Leis, Kemper and Neumann, 2013).

Nodes grow into larger layouts as children are added: sorted lists of 4 and 16, an index into 48 slots,
and a direct table of 256. Path compression omits nodes where no key branches or ends.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from typing import Any

SMALL, MEDIUM, LARGE, BYTE_VALUES = 4, 16, 48, 256


class SortedChildren:
    """Node4/Node16 layout: up to `capacity` children, with a parallel array of sorted key bytes."""

    __slots__ = ("capacity", "labels", "nodes")

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.labels = bytearray()
        self.nodes = []

    def get(self, byte: int) -> "Node | None":
        index = self.labels.find(byte)
        return self.nodes[index] if index >= 0 else None

    def put(self, byte: int, node: "Node") -> "Children":
        """Insert or replace a child. Return this layout, or a larger one if it had to grow."""
        index = bisect_left(self.labels, byte)
        exists = byte in self.labels
        if len(self.nodes) == self.capacity and not exists:
            larger_layout = (
                SortedChildren(MEDIUM) if self.capacity == SMALL else IndexedChildren()
            )
            return _populate_children(larger_layout, self.items()).put(byte, node)
        self.labels[index : index + exists], self.nodes[index : index + exists] = [
            byte
        ], [node]
        return self

    def items(self) -> Iterable[tuple[int, "Node"]]:
        return zip(self.labels, self.nodes)


class IndexedChildren:
    """Node48 layout: up to 48 children, looked up through a byte-to-slot index. Slot 0 means no child."""

    __slots__ = ("places", "nodes")

    def __init__(self):
        self.places = bytearray(BYTE_VALUES)
        self.nodes = [None]

    def get(self, byte: int) -> "Node | None":
        return self.nodes[self.places[byte]]

    def put(self, byte: int, node: "Node") -> "Children":
        if not self.places[byte]:
            if len(self.nodes) > LARGE:
                return _populate_children(DirectChildren(), self.items()).put(
                    byte, node
                )
            self.places[byte] = len(self.nodes)
            self.nodes.append(None)
        self.nodes[self.places[byte]] = node
        return self

    def items(self) -> Iterable[tuple[int, "Node"]]:
        return (
            (byte, self.nodes[slot]) for byte, slot in enumerate(self.places) if slot
        )


class DirectChildren:
    """Node256 layout: one child slot per byte value."""

    __slots__ = ("nodes",)

    def __init__(self):
        self.nodes = [None] * BYTE_VALUES

    def get(self, byte: int) -> "Node | None":
        return self.nodes[byte]

    def put(self, byte: int, node: "Node") -> "Children":
        self.nodes[byte] = node
        return self

    def items(self) -> Iterable[tuple[int, "Node"]]:
        return ((byte, node) for byte, node in enumerate(self.nodes) if node)


Children = SortedChildren | IndexedChildren | DirectChildren


class Node:
    """The node for prefix `key[:depth]`. `key` and `first` are the key and value of its first inserted entry."""

    __slots__ = ("key", "depth", "first", "children", "ends")

    def __init__(self, key: bytes, depth: int, first: Any):
        self.key = key
        self.depth = depth
        self.first = first
        self.children: Children = SortedChildren(SMALL)
        self.ends: list = []

    def adopt(self, child: "Node") -> "Node":
        self.children = self.children.put(child.key[self.depth], child)
        return child


class RadixTree:
    """A radix tree that stores multiple values per key. A key may be empty or a prefix of another key."""

    def __init__(self):
        self.root: Node | None = None

    def insert(self, key: bytes, value: Any) -> None:
        node = self.root = self.root or Node(key, 0, value)
        while node.depth < len(key):
            child = node.children.get(key[node.depth])
            if child is None:
                child = node.adopt(Node(key, len(key), value))
            elif (
                prefix_length := _find_first_mismatch(
                    key, child.key, node.depth, child.depth
                )
            ) < child.depth:
                split_node = Node(child.key, prefix_length, child.first)
                split_node.adopt(child)
                child = node.adopt(split_node)
            node = child
        node.ends.append(value)

    def edges(self) -> Iterator[tuple[Node | None, Node]]:
        """Yield (parent, node) for every node, in pre-order."""
        stack = [(None, self.root)] if self.root else []
        while stack:
            parent, node = stack.pop()
            yield parent, node
            stack += [(node, child) for _, child in node.children.items()]


def _populate_children(layout: Children, items: Iterable[tuple[int, Node]]) -> Children:
    for byte, node in items:
        layout = layout.put(byte, node)
    return layout


def _find_first_mismatch(key: bytes, other: bytes, start: int, stop: int) -> int:
    """Return the first index in [start, stop) where `key` ends or differs from `other`, or `stop` if there is none."""
    stop = min(stop, len(key))
    diff_bits = int.from_bytes(key[start:stop]) ^ int.from_bytes(other[start:stop])
    return stop - (diff_bits.bit_length() + 7) // 8
