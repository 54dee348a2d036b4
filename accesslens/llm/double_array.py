"""A byte-level double-array trie (Aoe, 1989) with lookups vectorized over start offsets."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

_ALPHABET_SIZE = 256
_NONE = -1


@dataclass
class DoubleArrayTrie:
    """Trie in which byte b transitions from node s to t = base[s] + b if check[t] == s.

    `value` stores each key's value at its terminal node.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, values: Mapping[bytes, int]) -> "DoubleArrayTrie":
        """Build a trie from non-empty keys, using first-fit slot allocation for child nodes."""
        occupied = bytearray(b"\1" * _ALPHABET_SIZE)
        base, check, value = {}, {}, {}
        stack = [(0, 0, sorted(values))]
        # Search offsets for single-child and multi-child nodes. Earlier slots are too densely used.
        search_from = {False: _ALPHABET_SIZE, True: _ALPHABET_SIZE}
        while stack:
            node, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                value[node], keys = values[keys[0]], keys[1:]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            is_branching = len(children) > 1
            base[node] = _find_free_base(
                occupied, list(children), search_from[is_branching]
            )
            search_from[is_branching] = base[node] + min(children)
            for byte, group in children.items():
                child = base[node] + byte
                occupied[child], check[child] = 1, node
                stack.append((child, depth + 1, group))
        size = len(occupied) + _ALPHABET_SIZE
        return cls(
            _to_dense_array(base, size, 0),
            _to_dense_array(check, size, _NONE),
            _to_dense_array(value, size, _NONE),
        )

    def matches(self, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start offsets and values of the keys found in `data`, for lengths 1, 2, ...

        `data` must end with a sentinel byte that occurs in no key.
        """
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        depth = 0
        while len(starts):
            children = self.base[nodes] + data[starts + depth]
            has_transition = self.check[children] == nodes
            starts = starts[has_transition]
            nodes = children[has_transition]
            depth = depth + 1
            values = self.value[nodes]
            yield starts[values != _NONE], values[values != _NONE]


def _find_free_base(occupied: bytearray, symbols: list[int], slot: int) -> int:
    while True:
        if len(occupied) < slot + 2 * _ALPHABET_SIZE:
            occupied.extend(bytes(len(occupied) + 2 * _ALPHABET_SIZE))
        base = slot - symbols[0]
        if not any(occupied[base + symbol] for symbol in symbols):
            return base
        slot = occupied.find(0, slot + 1)


def _to_dense_array(entries: dict[int, int], size: int, default: int) -> np.ndarray:
    array = np.full(size, default, np.int32)
    array[list(entries)] = list(entries.values())
    return array
