"""Deep-shallow sorting of suffixes.

Multikey quicksort, with eight bytes as one character, orders the suffixes to a
shallow depth. Those that still agree there share long prefixes; each such group
goes into a blind trie, which compares a suffix with only one other in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes of the shallow stage, and the size from which a group is cut by quicksort.
SHALLOW, SMALL = 64, 12


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    unequal = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (unequal.bit_length() + 7) // 8


class BlindTrie:
    """A trie whose inner nodes keep only the depth at which suffixes part, and the byte there (-1 at an end)."""

    def __init__(self, suffixes: list[bytes]):
        self.suffixes = suffixes
        self.root: tuple[int, dict] | list[int] | None = None

    def insert(self, new: int) -> None:
        if self.root is None:
            self.root = [new]
            return
        suffix, node = self.suffixes[new], self.root
        while isinstance(node, tuple):  # blindly down to any leaf that the branching bytes allow
            node = node[1].get(_byte(suffix, node[0])) or next(iter(node[1].values()))
        other = self.suffixes[node[0]]
        depth = common_prefix(suffix, other)
        if depth == len(suffix) == len(other):
            node.append(new)
            return
        above, node = None, self.root
        while isinstance(node, tuple) and node[0] < depth:
            above, node = node, node[1][_byte(suffix, node[0])]
        if isinstance(node, tuple) and node[0] == depth:
            node[1][_byte(suffix, depth)] = [new]
            return
        parted = (depth, {_byte(other, depth): node, _byte(suffix, depth): [new]})
        if above is None:
            self.root = parted
        else:
            above[1][_byte(suffix, above[0])] = parted

    def ordered(self) -> Iterator[int]:
        waiting = [self.root] if self.root is not None else []
        while waiting:
            node = waiting.pop()
            if isinstance(node, tuple):
                waiting += [node[1][byte] for byte in sorted(node[1], reverse=True)]
            else:
                yield from node


def _byte(suffix: bytes, depth: int) -> int:
    return suffix[depth] if depth < len(suffix) else -1


def sort_suffixes(suffixes: list[bytes]) -> np.ndarray:
    """The order of the suffixes, as their numbers."""
    padded = b"".join(suffix[:SHALLOW].ljust(SHALLOW, b"\0") for suffix in suffixes)
    chars = np.frombuffer(padded, ">u8").reshape(len(suffixes), -1).astype(np.uint64)
    order: list[int] = []
    waiting = [(np.arange(len(suffixes)), 0)]
    while waiting:
        group, depth = waiting.pop()
        if len(group) <= SMALL or depth == chars.shape[1]:
            trie = BlindTrie(suffixes)
            for number in group.tolist():
                trie.insert(number)
            order += trie.ordered()
            continue
        own = chars[group, depth]
        pivot = own[len(own) // 2]
        waiting.append((group[own > pivot], depth))
        waiting.append((group[own == pivot], depth + 1))
        waiting.append((group[own < pivot], depth))
    return np.array(order, np.int64)


def shared_prefixes(suffixes: list[bytes], order: np.ndarray) -> np.ndarray:
    """How many bytes each suffix shares with the one before it in the order; 0 for the first."""
    shared = [common_prefix(suffixes[a], suffixes[b]) for a, b in zip(order[:-1].tolist(), order[1:].tolist(), strict=True)]
    return np.array([0, *shared], np.int64)
