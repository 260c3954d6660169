"""Packing tokenised documents into fixed windows by non-negative least squares.

Long documents are cut into full windows and a remainder. The remainders'
lengths form a histogram; every combination of up to three length classes that
fills a window is a recipe, and non-negative least squares finds how often to
use each recipe so that their sum matches the histogram. The counts are
rounded down to what the histogram holds, pieces are dealt to the recipes by
their rank in their class, and pieces left over are packed greedily (longest
first, into the fullest window with room).

Only the histogram (one number per length class) reaches the driver.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlake.llm.tokens import encoder
from claimlake.sources.catalog import ensure_checkpoint_dir

WINDOW = 4096
#: Length classes of a window: a piece counts as its length rounded up to a multiple of a 256th window.
CLASSES = 256
#: Left-over pieces packed together by one task.
BLOCK = 8192
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def tokenised_pieces(documents: DataFrame, tokenizer: str, end_id: int, window: int = WINDOW) -> DataFrame:
    """Cut each text's token ids, ended by ``end_id``, into pieces of at most ``window`` ids.

    ``tokenizer`` is the text of a tokenizer's JSON file. A NULL or empty text
    is the end id alone. Returns per piece: doc_id, start (ids of the document
    before it), length, ids_crc32 (over little-endian 32-bit ids) and
    doc_tokens. Rows with equal or NULL doc_id are documents of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        for b in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for i, ids in enumerate(words.encode(b.column(1), end_id)):
                ids = ids.astype("<u4", copy=False)
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    rows.append((i, start, len(piece), zlib.crc32(piece), len(ids)))
            if rows:
                row, *rest = (np.array(x, np.int64) for x in zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).take(pa.array(row)), *map(pa.array, rest)],
                    names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
                )
            del b
            pa.default_memory_pool().release_unused()
        # Workers outlive their tasks, so what one has learned would lie in memory beside all later work.
        words.clear()

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)


def recipes(classes: int, held: np.ndarray) -> np.ndarray:
    """All ways to fill a window with one to three length classes that occur: rows of classes, 0 for none."""
    found = []
    for a in range(1, classes + 1):
        b = np.arange(0, a + 1)
        c = classes - a - b
        ok = (c >= 0) & (c <= b)
        found.append(np.stack([np.full(ok.sum(), a), b[ok], c[ok]], axis=1))
    all_ = np.concatenate(found)
    return all_[((held[all_] > 0) | (all_ == 0)).all(axis=1)]


def solve_counts(histogram: np.ndarray, ways: np.ndarray, steps: int = 3000) -> np.ndarray:
    """How often to use each recipe, in whole numbers that the histogram can supply.

    Minimises the squared difference between the classes used and the
    histogram over non-negative counts (accelerated projected gradient steps),
    then rounds down and adds single uses while every class still has pieces.
    ``histogram[0]`` is ignored.
    """
    if not len(ways):
        return np.zeros(0, np.int64)
    size, scale = len(histogram), max(float(histogram[1:].max()), 1.0)
    target, used = histogram / scale, np.zeros(size)

    def supply(x: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(ways[:, j], x, size) for j in range(3))
        total[0] = 0
        return total

    def pull(r: np.ndarray) -> np.ndarray:
        return r[ways].sum(axis=1)

    v = np.ones(len(ways))
    for _ in range(30):  # the largest eigenvalue gives the step length
        v = pull(supply(v))
        bound = float(np.linalg.norm(v))
        v /= bound
    x = y = np.zeros(len(ways))
    momentum = 1.0
    for _ in range(steps):
        used = supply(y) - target
        used[0] = 0
        new = np.maximum(y - pull(used) / (bound * 1.01), 0)
        following = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        y = new + (momentum - 1) / following * (new - x)
        x, momentum = new, following
    # Scale the recipes of any class asked for too often, then round.
    counts = np.floor(x * scale)
    asked = supply(counts)
    share = np.minimum(1, np.divide(histogram, asked, out=np.ones(size), where=asked > 0))
    share[0] = 1
    counts = np.floor(counts * share[ways].min(axis=1) + 1e-9).astype(np.int64)
    free = histogram.astype(np.int64) - supply(counts).astype(np.int64)
    for i in np.argsort(-x, kind="stable"):
        need = np.bincount(ways[i][ways[i] > 0], minlength=size)
        where = need > 0
        more = int((free[where] // need[where]).min())
        counts[i] += more
        free -= more * need
    return counts


def _deal(counts: np.ndarray, ways: np.ndarray, size: int) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per class: the first rank of each run of pieces, that run's first sequence, and its slot."""
    base = np.cumsum(counts) - counts
    table = {}
    for k in range(1, size):
        recipe, slot = np.nonzero(ways == k)
        recipe, slot = recipe[counts[recipe] > 0], slot[counts[recipe] > 0]
        ends = np.cumsum(counts[recipe])
        table[k] = (np.append(ends - counts[recipe], ends[-1] if len(ends) else 0), base[recipe], slot)
    return table


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Give every piece a sequence and an offset there; sequences hold at most ``window`` tokens without gaps.

    ``pieces`` has ``length`` from 1 to ``window`` and any other columns but
    ``sequence_id`` and ``offset``, which are replaced. Equal pieces are packed
    each for itself; an empty table stays empty.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    own = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    unit = -(-window // CLASSES)
    size = -(-window // unit) + 1
    # The checkpoint fixes the running number, which later steps rely on.
    held = pieces.select(*own, F.monotonically_increasing_id().alias("_piece")).checkpoint()
    held = held.withColumn("_class", F.ceil(F.col("length") / unit).cast("int")).withColumn(
        "_part", F.shiftright("_piece", 33)
    )
    short = held.filter(F.col("length") < window)
    parts = short.groupBy("_class", "_part").agg(F.count("*").alias("_n"))
    histogram = np.zeros(size, np.int64)
    for row in parts.groupBy("_class").agg(F.sum("_n").alias("n")).collect():
        histogram[row["_class"]] = row["n"]
    ways = recipes(size - 1, histogram)
    counts = solve_counts(histogram, ways)
    table = _deal(counts, ways, size)
    planned = int(counts.sum())

    before = parts.select("_class", "_part", (F.sum("_n").over(Window.partitionBy("_class").orderBy("_part")) - F.col("_n")).alias("_before"))
    ranked = short.join(before, ["_class", "_part"]).withColumn(
        "_rank", F.col("_before") + F.row_number().over(Window.partitionBy("_class", "_part").orderBy("_piece")) - 1
    )

    @F.pandas_udf("sequence long, slot int")
    def place(k: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, slot = np.full(len(k), -1, np.int64), np.zeros(len(k), np.int32)
        kinds, ranks = k.to_numpy(), rank.to_numpy()
        for c in np.unique(kinds):
            firsts, sequences, slots = table[int(c)]
            at = np.flatnonzero((kinds == c) & (ranks < firsts[-1]))
            run = np.searchsorted(firsts[:-1], ranks[at], side="right") - 1
            sequence[at], slot[at] = sequences[run] + ranks[at] - firsts[run], slots[run]
        return pd.DataFrame({"sequence": sequence, "slot": slot})

    dealt = ranked.withColumn("_at", place("_class", "_rank")).checkpoint()
    together = Window.partitionBy("sequence_id").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    matched = (
        dealt.filter("_at.sequence >= 0")
        .select(*own, F.col("_at.sequence").alias("sequence_id"), F.col("_at.slot").alias("_slot"))
        .withColumn("offset", F.coalesce(F.sum("length").over(together), F.lit(0)))
        .select(*own, "sequence_id", "offset")
    )
    full = held.filter(F.col("length") == window).select(
        *own, (F.col("_piece") + (1 << 61)).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    blocks = -(-int(histogram.sum() - sum(t[0][-1] for t in table.values())) // BLOCK)
    left = dealt.filter("_at.sequence < 0").select(*own, F.pmod(F.xxhash64("_piece"), F.lit(max(blocks, 1))).alias("_block"))
    names = [*own, "sequence_id", "offset"]

    def fit(block: pa.Table) -> pa.Table:
        sequences, offsets = best_fit(block["length"].to_numpy(), window)
        first = planned + (block["_block"][0].as_py() << 20)
        return pa.table([*(block[c] for c in own), pa.array(sequences + first), pa.array(offsets)], names=names)

    greedy = left.groupBy("_block").applyInArrow(fit, matched.schema)
    return matched.unionByName(full).unionByName(greedy)


def best_fit(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Longest first, each into the fullest sequence with room: sequence and offset of each piece."""
    sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[tuple[int, int]] = []  # sorted: free tokens, sequence
    opened = 0
    for i in np.argsort(-lengths, kind="stable"):
        n = int(lengths[i])
        at = bisect_left(room, (n, -1))
        if at < len(room):
            free, s = room.pop(at)
        else:
            free, s, opened = window, opened, opened + 1
        sequences[i], offsets[i] = s, window - free
        if free > n:
            insort(room, (free - n, s))
    return sequences, offsets
