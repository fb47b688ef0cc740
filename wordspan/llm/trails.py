"""Minimum-cost paths through a sequence of steps, with ties broken by the lexicographic order of their symbols.

Each path stores its symbols in a ``Trail``, a persistent linked list whose nodes hold one symbol and point to their
parent. Competing paths share their common prefix, so extending a path copies nothing. Each node also stores its
ancestors at distances 1, 2, 4 and so on (binary lifting), and the rolling hash of its full sequence. Two trails are
compared by binary searching those hashes for the longest common prefix, which is then verified against the nodes.
"""

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

_HASH_BASE = 1_000_003
_HASH_MODULUS = (1 << 61) - 1


class Trail:
    """A persistent sequence of symbols: either empty, or ``parent`` followed by ``symbol``."""

    __slots__ = ("symbol", "length", "hash", "ancestors")

    def __init__(self, parent: "Trail | None" = None, symbol: int = 0):
        self.symbol = symbol
        self.length = parent.length + 1 if parent else 0
        self.hash = (
            (parent.hash * _HASH_BASE + symbol + 1) % _HASH_MODULUS if parent else 0
        )
        self.ancestors = [parent] if parent else []
        for level in range(self.length.bit_length() - 1):
            self.ancestors.append(self.ancestors[level].ancestors[level])

    def prefix(self, length: int) -> "Trail":
        """Return the trail of the first ``length`` symbols."""
        node = self
        while node.length > length:
            node = node.ancestors[(node.length - length).bit_length() - 1]
        return node

    def common_length(self, other: "Trail") -> int:
        """Return the length of the longest common prefix."""
        node = self.prefix(other.length)
        other = other.prefix(self.length)
        if node.hash != other.hash:
            for level in reversed(range(len(node.ancestors))):
                if (
                    level < len(node.ancestors)
                    and node.ancestors[level].hash != other.ancestors[level].hash
                ):
                    node = node.ancestors[level]
                    other = other.ancestors[level]
            node = node.ancestors[0]
            other = other.ancestors[0]
        # Equal hashes may be a collision. Only a shared node proves that the remaining prefixes are equal.
        prefix_length = node.length
        while node is not other and node.length:
            if node.symbol != other.symbol:
                prefix_length = node.length - 1
            node = node.ancestors[0]
            other = other.ancestors[0]
        return prefix_length

    def __lt__(self, other: "Trail") -> bool:
        prefix_length = self.common_length(other)
        if prefix_length in (self.length, other.length):
            return self.length < other.length
        return (
            self.prefix(prefix_length + 1).symbol
            < other.prefix(prefix_length + 1).symbol
        )

    def __bytes__(self) -> bytes:
        symbols, node = bytearray(self.length), self
        while node.length:
            symbols[node.length - 1], node = node.symbol, node.ancestors[0]
        return bytes(symbols)


class Transition(NamedTuple):
    """An edge from ``state`` to ``target`` that adds ``cost`` to a path and appends ``symbols`` to its trail."""

    state: str
    target: str
    cost: int
    symbols: bytes


class Path(NamedTuple):
    """A path, ordered by cost and then by trail."""

    cost: int
    trail: Trail


def find_min_cost_paths(
    start: str, steps: Iterable[Iterable[Transition]]
) -> dict[str, Path]:
    """Return the minimum-cost path to each state that is reachable by taking one transition per step.

    Among equal-cost paths to the same state, no trail may be a proper prefix of another.
    """
    best_paths = {start: Path(0, Trail())}
    for transitions in steps:
        next_paths: dict[str, Path] = {}
        for state, target, cost, symbols in transitions:
            if state in best_paths and (
                target not in next_paths
                or best_paths[state].cost + cost <= next_paths[target].cost
            ):
                candidate = Path(
                    best_paths[state].cost + cost,
                    reduce(Trail, symbols, best_paths[state].trail),
                )
                next_paths[target] = min(next_paths.get(target, candidate), candidate)
        best_paths = next_paths
    return best_paths
