"""Passages that repeat a few words over and over, found in whole texts and cut to one repetition.

A run is a stretch of at least six words that repeats its first ``period``
words four times or more, and that goes on as far as it can. With words as
letters, runs are found by matching a text against itself:

1. The text's suffixes are sorted by doubling. Each round groups the blocks of
   1, 2, 4, ... words, so equal blocks are a range of the suffix array.
2. Blocks at every half of their length ask a wavelet tree over that range for
   the next place where they occur. A run of period p holds such a block of p
   to 2p words, and its next place is exactly p words later.
3. Each such distance is a candidate period, which is followed in both
   directions to the ends of the run.

Texts share the work: many are searched at once, with words kept apart by text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlake.llm.text_hash import mix, text_slices, words

FEWEST_WORDS, FEWEST_REPEATS = 6, 4
RUN = "struct<start: bigint, length: bigint, period: bigint>"


def sorted_suffixes(names: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]]:
    """The suffix array of ``names``, and for each block length the repeated blocks with their range in it.

    Each round sorts only suffixes that are still tied by the words after
    those compared so far. Blocks are taken at every half of their length, if
    their first word comes again within it.
    """
    n = len(names)
    suffixes = np.argsort(names, kind="stable")
    again = np.full(n, n)  # how far on each word comes again
    same = np.flatnonzero(names[suffixes[1:]] == names[suffixes[:-1]])
    again[suffixes[same]] = suffixes[same + 1] - suffixes[same]
    rank = np.empty(n + 1, np.int64)  # slot of the first suffix with the same beginning
    rank[n] = -1
    slots, keys = np.arange(n), names[suffixes]
    size, blocks = 1, []
    while len(slots):
        begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        counts = np.diff(np.append(begins, len(slots)))
        first = np.repeat(slots[begins], counts)
        tied = np.repeat(counts > 1, counts)
        rank[suffixes[slots]] = first
        slots, first, many = slots[tied], first[tied], np.repeat(counts, counts)[tied]
        at = suffixes[slots]
        asked = (at % max(size // 2, 1) == 0) & (again[at] <= size)
        blocks.append((size, at[asked], first[asked], (first + many)[asked]))
        keys = first * (n + 1) + rank[np.minimum(at + size, n)] + 1
        order = np.argsort(keys, kind="stable")
        suffixes[slots], keys = at[order], keys[order]
        size *= 2
    return suffixes, blocks


def _wavelet_levels(values: np.ndarray) -> Iterator[tuple[int, np.ndarray, int]]:
    """From the highest bit down: the bit, how many values before each slot have it, and how many lack it at all.

    Between levels, values without the bit move before those with it.
    """
    for bit in reversed(range(int(values.max(initial=0)).bit_length())):
        has = (values >> bit & 1).astype(bool)
        ones = np.zeros(len(values) + 1, np.int32)
        np.cumsum(has, out=ones[1:])
        yield bit, ones, len(values) - int(ones[-1])
        values = np.concatenate([values[~has], values[has]])


def next_values(values: np.ndarray, low: np.ndarray, high: np.ndarray, above: np.ndarray) -> np.ndarray:
    """For each query the smallest of ``values[low:high]`` that is greater than ``above``, or -1.

    Goes down the wavelet tree twice: to count the values up to ``above``, and
    to pick the one that follows them.
    """
    a, b, up_to = low.copy(), high.copy(), np.zeros(len(low), np.int64)
    for bit, ones, zeros in _wavelet_levels(values):
        one_a, one_b = ones[a], ones[b]
        right = (above + 1 >> bit & 1).astype(bool)
        up_to += np.where(right, (b - one_b) - (a - one_a), 0)
        a, b = np.where(right, zeros + one_a, a - one_a), np.where(right, zeros + one_b, b - one_b)
    beyond = above + 1 > values.max(initial=0)
    found = np.full(len(low), -1)
    asked = np.flatnonzero((up_to < high - low) & ~beyond)
    a, b, skip, value = low[asked], high[asked], up_to[asked], np.zeros(len(asked), np.int64)
    for bit, ones, zeros in _wavelet_levels(values):
        one_a, one_b = ones[a], ones[b]
        without = (b - one_b) - (a - one_a)
        right = skip >= without
        skip = np.where(right, skip - without, skip)
        value |= right.astype(np.int64) << bit
        a, b = np.where(right, zeros + one_a, a - one_a), np.where(right, zeros + one_b, b - one_b)
    found[asked] = value
    return found


def candidate_periods(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``names`` inside every run, and its period there; not every pair belongs to a run."""
    suffixes, blocks = sorted_suffixes(names)
    size = np.concatenate([np.full(len(at), size) for size, at, _, _ in blocks] or [np.zeros(0, np.int64)])
    at, low, high = (np.concatenate([b[k] for b in blocks] or [np.zeros(0, np.int64)]) for k in (1, 2, 3))
    period = next_values(suffixes.astype(np.int32), low, high, at) - at
    near = (period > 0) & (period <= size) & (2 * period > size)
    return at[near], period[near]


def runs_of(names: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """All runs of the texts that lie in ``names`` between ``offsets``: rows of text, start, length and period.

    No word of one text may have the name of a word of another.
    """
    at, period = candidate_periods(names)
    text = np.searchsorted(offsets, at, side="right") - 1
    order = np.lexsort((at, period, text))
    at, period, text = at[order], period[order], text[order]
    cuts = np.flatnonzero((text[1:] != text[:-1]) | (period[1:] != period[:-1])) + 1
    found = [np.zeros((0, 4), np.int64)]
    for i, j in pairwise([0, *cuts, len(at)] if len(at) else []):
        p, first, end = int(period[i]), offsets[text[i]], offsets[text[i] + 1]
        word = names[first:end]
        breaks = np.concatenate([[-1], np.flatnonzero(word[p:] != word[:-p]), [len(word) - p]])
        stretch = np.unique(np.searchsorted(breaks, at[i:j] - first))
        start, length = breaks[stretch - 1] + 1, breaks[stretch] - breaks[stretch - 1] - 1 + p
        long = length >= max(FEWEST_WORDS, FEWEST_REPEATS * p)
        rows = [np.full(int(long.sum()), text[i]), start[long], length[long], np.full(int(long.sum()), p)]
        found.append(np.stack(rows, axis=1))
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _collapsed(text: bytes, runs: np.ndarray) -> str:
    """The text's words joined by single spaces, without those that a run repeats."""
    parts = text.split()
    if len(runs):
        kept = np.ones(len(parts), bool)
        for _, start, length, period in runs:
            kept[start + period : start + length] = False
        parts = [parts[i] for i in np.flatnonzero(kept)]
    return b" ".join(parts).decode()


def repeated_runs(text: Column | str) -> Column:
    """A struct of ``runs`` and ``collapsed`` for every whole text.

    ``runs`` lists each run's start (a word's number from 0), length and
    period in words, by start and then period. ``collapsed`` is the text's
    words joined by one space, where every run keeps its first period only.
    Words are what lies between ASCII white space, and case counts. NULL and
    empty texts have no runs and an empty ``collapsed``.
    """

    @F.arrow_udf(f"struct<runs: array<{RUN}>, collapsed: string>")
    def search(texts: pa.Array) -> pa.Array:
        tables, totals, collapsed = [np.zeros((0, 4), np.int64)], [np.zeros(1, np.int64)], []
        for first, end, data, offsets in text_slices(texts):
            hashes, at, _, _ = words(data, offsets, lower=False)
            apart = mix(np.arange(end - first, dtype=np.uint64), seed=1)
            names = mix(hashes + np.repeat(apart, np.diff(at))).view(np.int64)
            runs = runs_of(names, at)
            each = np.searchsorted(runs[:, 0], np.arange(end - first + 1))
            tables.append(runs)
            totals.append(np.diff(each))
            raw = data.tobytes()
            collapsed += [
                _collapsed(raw[offsets[i] : offsets[i + 1]], runs[each[i] : each[i + 1]]) for i in range(end - first)
            ]
        table = np.concatenate(tables)
        fields = [pa.array(table[:, k]) for k in (1, 2, 3)]
        rows = pa.StructArray.from_arrays(fields, names=["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(totals)), pa.int32()), rows)
        return pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.string())], names=["runs", "collapsed"])

    return search(text)
