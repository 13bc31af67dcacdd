"""A double-array trie (Aoe, 1989) with vectorised lookup across all positions of a text."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

_BYTE_VALUES = 256


@dataclass(frozen=True)
class DoubleArrayTrie:
    """Byte trie rooted at node 0. Node `n` has child `c = base[n] + b` for byte `b` if `check[c] == n`.

    `value[n]` is the value of the key ending at node `n`, or -1 if no key ends there.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, entries: Mapping[bytes, int]) -> "DoubleArrayTrie":
        """Build the trie, using first-fit slot allocation for each node's children."""
        base, check, value = {}, {}, {}
        occupied = bytearray(b"\1")
        search_start = 0
        stack = [(0, 0, sorted(entries))]
        while stack:
            node, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                value[node] = entries[keys.pop(0)]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            occupied.extend(
                bytes(max(0, occupied.rfind(1) + 3 * _BYTE_VALUES - len(occupied)))
            )
            min_byte = min(children)
            slot = occupied.find(
                0, max(min_byte, search_start if len(children) > 1 else 0)
            )
            while any(occupied[slot - min_byte + byte] for byte in children):
                slot = occupied.find(0, slot + 1)
            # Leave free slots well before this one to single-child nodes, which fit anywhere.
            search_start = max(search_start, slot - _BYTE_VALUES)
            base[node] = slot - min_byte
            for byte, group in children.items():
                child = base[node] + byte
                occupied[child], check[child] = 1, node
                stack.append((child, depth + 1, group))

        def to_dense_array(sparse: dict[int, int], default: int) -> np.ndarray:
            array = np.full(len(occupied) + _BYTE_VALUES, default, np.int32)
            array[list(sparse)] = list(sparse.values())
            return array

        return cls(
            to_dense_array(base, 0),
            to_dense_array(check, -1),
            to_dense_array(value, -1),
        )

    def occurrences(
        self, data: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield `(length, starts, values)` of the keys found in `data`, for each key length from 1.

        A key that starts at position `p` must end at or before `limits[p]`.
        """
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        length = 0
        while len(starts):
            children = self.base[nodes] + data[starts + length]
            has_child = self.check[children] == nodes
            starts = starts[has_child]
            nodes = children[has_child]
            length = length + 1
            values = self.value[nodes]
            yield length, starts[values >= 0], values[values >= 0]
            in_bounds = starts + length < limits[starts]
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
