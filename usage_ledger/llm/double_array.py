"""A double-array trie over bytes (Aoe, 1989), with vectorized matching from every position of a text."""

from collections.abc import Mapping
from itertools import groupby

import numpy as np

_FANOUT = 256


class DoubleArrayTrie:
    """A trie in which node ``n`` has a child for byte ``b`` if ``check[base[n] + b] == n``. The root is node 0."""

    def __init__(self, values: Mapping[bytes, int]):
        base = [0] * _FANOUT
        check = [-1] * _FANOUT
        value = [-1] * _FANOUT
        # Reserve the first slots so that no base offset is negative.
        used = bytearray([1] * _FANOUT)
        first_free = used_end = _FANOUT
        stack = [(0, 0, sorted(values))]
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
            for array, fill_value in ((base, 0), (check, -1), (value, -1), (used, 0)):
                array.extend([fill_value] * (used_end + _FANOUT - len(array)))
            # A single child fits any free slot. For multiple children, search near the end, where more slots are free.
            first_free, min_byte = used.find(0, first_free), min(children)
            slot = (
                first_free
                if len(children) == 1
                else used.find(0, max(first_free, used_end - _FANOUT))
            )
            while any(used[slot - min_byte + byte] for byte in children):
                slot = used.find(0, slot + 1)
            base[node] = slot - min_byte
            for byte, group in children.items():
                child = base[node] + byte
                used[child], check[child], used_end = 1, node, max(used_end, child + 1)
                stack.append((child, depth + 1, group))
        padding = [-1] * _FANOUT
        self.base, self.check, self.value = (
            np.array(a[:used_end] + padding, np.int32) for a in (base, check, value)
        )

    def matches(
        self, data: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (start, end, value) for every key in ``data`` with ``end <= limits[start]``, shortest keys first."""
        starts = ends = np.arange(len(data), dtype=np.int32)
        nodes = np.zeros(len(data), np.int32)
        results = [(starts[:0], ends[:0], nodes[:0])]
        while len(starts):
            children = self.base[nodes] + data[ends]
            has_child = self.check[children] == nodes
            starts = starts[has_child]
            ends = ends[has_child] + 1
            nodes = children[has_child]
            values = self.value[nodes]
            is_key = values >= 0
            results.append((starts[is_key], ends[is_key], values[is_key]))
            can_extend = ends < limits[starts]
            starts = starts[can_extend]
            ends = ends[can_extend]
            nodes = nodes[can_extend]
        return tuple(np.concatenate(column) for column in zip(*results, strict=True))
