"""An adaptive radix tree over byte strings.

A node holds the bytes that all keys below it share, and its children by their
next byte, in one of four layouts that it outgrows as children are added.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import Any


class Sorted:
    """Up to ``room`` children beside their bytes, in order."""

    __slots__ = ("room", "bytes", "nodes")

    def __init__(self, room: int = 4):
        self.room, self.bytes, self.nodes = room, bytearray(), []

    def get(self, byte: int) -> Node | None:
        i = self.bytes.find(byte)
        return self.nodes[i] if i >= 0 else None

    def put(self, byte: int, node: Node) -> Layout:
        """The layout that holds the new child as well."""
        if len(self.nodes) == self.room:
            larger = Sorted(16) if self.room == 4 else Indexed()
            for b, n in zip(self.bytes, self.nodes):
                larger.put(b, n)
            return larger.put(byte, node)
        i = bisect_left(self.bytes, byte)
        self.bytes.insert(i, byte)
        self.nodes.insert(i, node)
        return self

    def __iter__(self) -> Iterator[Node]:
        return iter(self.nodes)


class Indexed:
    """Up to 48 children, and for each byte the place of its child."""

    __slots__ = ("places", "nodes")

    def __init__(self):
        self.places, self.nodes = bytearray(256), []

    def get(self, byte: int) -> Node | None:
        place = self.places[byte]
        return self.nodes[place - 1] if place else None

    def put(self, byte: int, node: Node) -> Layout:
        if len(self.nodes) == 48:
            larger = Direct()
            for b, place in enumerate(self.places):
                if place:
                    larger.put(b, self.nodes[place - 1])
            return larger.put(byte, node)
        self.nodes.append(node)
        self.places[byte] = len(self.nodes)
        return self

    def __iter__(self) -> Iterator[Node]:
        return (self.nodes[place - 1] for place in self.places if place)


class Direct:
    """A place for the child of every byte."""

    __slots__ = ("nodes",)

    def __init__(self):
        self.nodes: list[Node | None] = [None] * 256

    def get(self, byte: int) -> Node | None:
        return self.nodes[byte]

    def put(self, byte: int, node: Node) -> Layout:
        self.nodes[byte] = node
        return self

    def __iter__(self) -> Iterator[Node]:
        return (n for n in self.nodes if n is not None)


Layout = Sorted | Indexed | Direct


class Node:
    """``path``: the bytes after the parent's that all keys below share. ``value``
    belongs to the key that ends here, if any."""

    __slots__ = ("path", "value", "children")

    def __init__(self, path: bytes = b"", value: Any = None, children: Layout | None = None):
        self.path, self.value, self.children = path, value, children

    def insert(self, key: bytes, value: Any) -> None:
        """Add a key below this node, or replace its value."""
        node, at = self, 0
        while True:
            path = node.path
            if not key.startswith(path, at):
                # The key leaves the path midway: what follows there moves down.
                n = next((i for i, b in enumerate(path) if at + i == len(key) or key[at + i] != b), len(path))
                below = Node(path[n + 1:], node.value, node.children)
                node.path, node.value, node.children = path[:n], None, Sorted().put(path[n], below)
                path = node.path
            at += len(path)
            if at == len(key):
                node.value = value
                return
            child = node.children.get(key[at]) if node.children else None
            if child is None:
                node.children = (node.children or Sorted()).put(key[at], Node(key[at + 1:], value))
                return
            node, at = child, at + 1

    def bottom_up(self) -> Iterator[tuple[Node, int, int]]:
        """(node, depth of its parent's end, depth of its own end), in bytes, every
        node after all nodes below it. The root's parent ends at -1."""
        waiting, order = [(self, -1, len(self.path))], []
        while waiting:
            node, start, end = entry = waiting.pop()
            order.append(entry)
            waiting.extend((child, end, end + 1 + len(child.path)) for child in node.children or ())
        return reversed(order)
