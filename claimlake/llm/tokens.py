"""Token ids of whole text columns, encoding each distinct word once per Python worker.

The tokenizer must drop white space and treat the words between it apart, as
word-level BPE does; then a text's ids are its words' ids in a row.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from claimlake.llm.text_hash import text_slices, words

#: Words kept by a worker before it starts anew, which bounds its memory.
MOST_WORDS = 2_000_000
_JOINED = 64
_APART = "\x00"


class WordEncoder:
    """Encodes texts through a cache from word hashes to token ids."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.apart = self.tokenizer.encode(_APART, add_special_tokens=False).ids
        self.clear()

    def clear(self) -> None:
        """Forget all words."""
        self.known = np.zeros(0, np.uint64)  # sorted
        self.first = np.zeros(0, np.int64)  # of each known word's ids in ``ids``
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, new: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
        """Ids of the new words in a row, and how many each has."""
        if len(self.apart) != 1 or any(_APART in w for w in new):
            each = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            return each, np.array([len(e) for e in each], np.int64)
        groups = [f" {_APART} ".join(new[i : i + _JOINED]) + f" {_APART}" for i in range(0, len(new), _JOINED)]
        joined = [e.ids for e in self.tokenizer.encode_batch_fast(groups, add_special_tokens=False)]
        ids = np.array([x for e in joined for x in e], np.uint32)
        ends = np.flatnonzero(ids == self.apart[0])
        return [np.delete(ids, ends)], np.diff(ends, prepend=-1) - 1

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        parts, counts = self._encode(texts)
        first = len(self.ids) + np.cumsum(counts) - counts
        self.ids = np.concatenate([self.ids, *parts])
        place = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, place, hashes)
        self.first, self.count = np.insert(self.first, place, first), np.insert(self.count, place, counts)

    def encode(self, column: pa.Array, end_id: int) -> Iterator[np.ndarray]:
        """The ids of each text in turn, ended by ``end_id``; a NULL text counts as empty."""
        for _, _, data, offsets in text_slices(column):
            raw = data.tobytes()
            hashes, at, starts, ends = words(data, offsets, lower=b"<|" not in raw, split_stops=True)
            if len(self.known) > MOST_WORDS:
                self.clear()
            distinct, seen, back = np.unique(hashes, return_index=True, return_inverse=True)
            place = np.searchsorted(self.known, distinct)
            new = np.ones(len(distinct), bool)
            inside = place < len(self.known)
            new[inside] = self.known[place[inside]] != distinct[inside]
            if new.any():
                fresh = seen[new]
                self._learn(distinct[new], [raw[a:b].decode() for a, b in zip(starts[fresh], ends[fresh], strict=True)])
                place = np.searchsorted(self.known, distinct)
            first, count = self.first[place][back], self.count[place][back]
            total = np.append(0, np.cumsum(count))
            ids = self.ids[np.arange(total[-1]) + np.repeat(first - total[:-1], count)]
            for a, b in zip(total[at[:-1]], total[at[1:]], strict=True):
                yield np.append(ids[a:b], np.uint32(end_id))


_encoders: dict[int, WordEncoder] = {}


def encoder(definition: str) -> WordEncoder:
    """This worker's encoder for a tokenizer definition (the text of its JSON file)."""
    key = hash(definition)
    if key not in _encoders:
        # A task has one core; each thread of the tokenizer's own would keep memory of its own as well.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _encoders.clear()
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]
