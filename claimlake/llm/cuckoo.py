"""A cuckoo filter over 64-bit keys that supports deletion and grows by layers."""

from __future__ import annotations

import numpy as np

from claimlake.llm.text_hash import mix

_SLOTS = 4
_KICKS = 200


class CuckooFilter:
    """Answers "surely absent" or "maybe present"; every added key is found until it is removed.

    Each layer is a table of buckets with four 16-bit fingerprints. A key may
    lie in two buckets, and either follows from the other and the fingerprint,
    so full buckets can push entries on. Keys that find no room open a larger
    layer. Remove only keys that were added.
    """

    def __init__(self, layers: list[np.ndarray] | None = None):
        self.layers = layers or []

    @staticmethod
    def from_bytes(data: bytes | None) -> CuckooFilter:
        """Read what ``to_bytes`` wrote; nothing gives an empty filter."""
        layers, at = [], 0
        while data and at < len(data):
            buckets = int.from_bytes(data[at : at + 8], "little")
            end = at + 8 + buckets * _SLOTS * 2
            layers.append(np.frombuffer(data[at + 8 : end], np.uint16).reshape(buckets, _SLOTS).copy())
            at = end
        return CuckooFilter(layers)

    def to_bytes(self) -> bytes:
        """The layers, each after its number of buckets."""
        return b"".join(len(t).to_bytes(8, "little") + t.tobytes() for t in self.layers)

    @staticmethod
    def _places(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprints (never 0) and the two buckets of each key."""
        h = mix(keys.astype(np.uint64), 3)
        prints = (h >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
        first = (h & np.uint64(buckets - 1)).astype(np.int64)
        return prints, first, first ^ CuckooFilter._jump(prints, buckets)

    @staticmethod
    def _jump(prints: np.ndarray, buckets: int) -> np.ndarray:
        return (mix(prints.astype(np.uint64), 5) & np.uint64(buckets - 1)).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """For each key, whether it may have been added."""
        found = np.zeros(len(keys), bool)
        for table in self.layers:
            prints, a, b = self._places(keys, len(table))
            found |= ((table[a] == prints[:, None]) | (table[b] == prints[:, None])).any(axis=1)
        return found

    def add(self, keys: np.ndarray) -> None:
        """Add distinct keys."""
        left = keys.astype(np.uint64)
        if self.layers:
            left = self._fill(self.layers[-1], left)
        while len(left):
            need = max(len(left), 2 * len(self.layers[-1]) * _SLOTS if self.layers else 64)
            self.layers.append(np.zeros((1 << int(np.ceil(np.log2(need / (_SLOTS * 0.8)))), _SLOTS), np.uint16))
            left = self._fill(self.layers[-1], left)

    def _fill(self, table: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Place the keys; returns those without room."""
        prints, a, b = self._places(keys, len(table))
        open_ = np.arange(len(keys))
        for turn in range(4 * _SLOTS):  # one key a bucket and turn, for all buckets at once
            at = (a if turn % 2 == 0 else b)[open_]
            chosen, first = np.unique(at, return_index=True)
            slot = (table[chosen] == 0).argmax(axis=1)
            free = table[chosen, slot] == 0
            table[chosen[free], slot[free]] = prints[open_[first[free]]]
            open_ = np.delete(open_, first[free])
            if not len(open_):
                return keys[:0]
        lost, random = [], np.random.default_rng(len(keys))
        for i in open_:
            trail, held, at = [], prints[i], int(b[i])
            for _ in range(_KICKS):
                empty = np.flatnonzero(table[at] == 0)
                if len(empty):
                    table[at, empty[0]] = held
                    break
                slot = int(random.integers(_SLOTS))
                trail.append((at, slot, table[at, slot]))
                table[at, slot], held = held, table[at, slot]
                at ^= int(self._jump(np.array([held]), len(table))[0])
            else:
                for at, slot, old in reversed(trail):  # undo, so that no other key is lost
                    table[at, slot] = old
                lost.append(i)
        return keys[lost]

    def remove(self, keys: np.ndarray) -> None:
        """Remove keys that were added.

        An entry that matches in several layers may be another key's in any of
        them. Such a key stays "maybe present", so that no other one is lost.
        """
        places = [self._places(keys, len(table)) for table in self.layers]
        found = [((t[a] == prints[:, None]) | (t[b] == prints[:, None])).any(axis=1) for t, (prints, a, b) in zip(self.layers, places, strict=True)]
        sure = np.sum(found, axis=0) == 1
        for table, (prints, a, b), here in zip(self.layers, places, found, strict=True):
            for i in np.flatnonzero(here & sure):
                at = a[i] if (table[a[i]] == prints[i]).any() else b[i]
                table[at, (table[at] == prints[i]).argmax()] = 0
