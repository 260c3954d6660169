"""Groups of near copies: an exact similarity join over word shingles with several global token orders.

Two sets whose Jaccard similarity reaches the threshold must share a token
among the first few of either set, under any fixed order of all tokens. The
join finds candidates under one order that puts rare tokens first, keeps those
that pass under further orders too, and verifies the rest on the whole sets.

Documents with equal sets are one node from the start. Inside a token's group
each node at first meets one node only; all other pairs are formed only between
nodes that these links have not joined, so a large group of copies costs few
candidates a member and no link between groups is missed. Outlines of the sets,
of fixed size, keep pairs that cannot be similar enough from being formed.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlake.llm.text_hash import mix, text_slices, words
from claimlake.operators.graph import connected_components
from claimlake.sources.catalog import ensure_checkpoint_dir, work_root

SHINGLE = 5
PERCENT = 80
#: Counters behind the rare-first order; more make it finer, any number keeps the join exact.
ORDER_BITS = 20
_BLOCKS = 64
_WANTED_BITS = 1 << 23
#: Times that the nodes of a group meet only one of them before the pairs still apart are formed.
HUB_TURNS = 2
#: Words of 64 bits in a set's outline.
_OUTLINE = 16
NO_ID = -(1 << 63)
_FACTORS = np.random.default_rng(41).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array, size: int = SHINGLE) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    Words are runs without ASCII white space, A-Z in lower case. A text with
    fewer than ``size`` words has its whole word sequence as one shingle; one
    without words (or NULL) has none.
    """
    for _, _, data, offsets in text_slices(column):
        hashes, at, _, _ = words(data, offsets, lower=True)
        runs = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
        for k in range(size):
            runs += hashes[k : k + len(runs)] * _FACTORS[k]
        runs = mix(runs, size)
        for a, b in zip(at[:-1], at[1:], strict=True):
            if b - a >= size:
                yield np.unique(runs[a : b - size + 1])
            elif b > a:
                yield mix((hashes[a:b] * _FACTORS[: b - a]).sum(keepdims=True), int(b - a))
            else:
                yield hashes[:0]


def _bucket(tokens: np.ndarray) -> np.ndarray:
    return (tokens & np.uint64((1 << ORDER_BITS) - 1)).astype(np.int64)


def _bitmap(rows: DataFrame, key: Column) -> np.ndarray:
    """A bitmap of fixed size over the keys of the rows given; other keys may seem to be in it."""
    key = key.bitwiseAND(F.lit(_WANTED_BITS - 1)) + 1  # bitmaps count from 1
    wanted = np.zeros(_WANTED_BITS // 8, np.uint8)
    parts = rows.select(F.bitmap_bucket_number(key).alias("part"), F.bitmap_bit_position(key).alias("bit"))
    for row in parts.groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).toLocalIterator():
        held = np.frombuffer(row["bits"], np.uint8)
        wanted[(row["part"] - 1) * len(held) :][: len(held)] = held
    return wanted


def prefix(tokens: np.ndarray, common: np.ndarray, order: int, percent: int = PERCENT) -> np.ndarray:
    """The first tokens of a set under one of the orders, in order, as many as a similar set must share one of."""
    n = len(tokens)
    length = n - -(-percent * n // 100) + 1 if n else 0
    ranks = (common[_bucket(tokens)].astype(np.uint64) << np.uint64(56)) | (mix(tokens, order) >> np.uint64(8))
    chosen = np.argpartition(ranks, length - 1)[:length] if length < n else np.arange(n)
    return tokens[chosen[np.argsort(ranks[chosen])]]


def outline(tokens: np.ndarray) -> np.ndarray:
    """A bit for each of 1024 shares of all tokens: whether the set has an odd number of them.

    Each token that only one of two sets has turns one bit, so outlines never
    differ in more bits than the sets do in tokens.
    """
    odd = np.bincount((tokens >> np.uint64(54)).astype(np.int64), minlength=64 * _OUTLINE) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _node(tokens: np.ndarray) -> int:
    """A set's 64-bit identity."""
    return int(mix(mix(tokens, 97).sum(keepdims=True) + np.uint64(len(tokens)), 98).view(np.int64)[0])


class _Join:
    """One run of the join; tables it reads again lie in a folder of their own."""

    def __init__(self, documents: DataFrame, percent: int, size: int):
        self.spark, self.percent, self.size = documents.sparkSession, percent, size
        ensure_checkpoint_dir(self.spark)
        self.folder = f"{work_root(self.spark)}/near-copies-{uuid.uuid4().hex}"
        self.texts = documents.select(
            F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.col("text").cast("string").alias("text")
        )
        self.common = np.zeros(1 << ORDER_BITS, np.uint8)

    def _table(self, name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def prints(self) -> DataFrame:
        """Per document: id, n_shingles and node (NULL for an empty set). Also sets the rare-first order.

        The same scan counts how common each bucket of tokens is. Tasks count
        into a table of fixed size, whose blocks are summed in two steps; only
        the final table, on a logarithmic scale of one byte, reaches the driver.
        """
        size, per_block = self.size, (1 << ORDER_BITS) // _BLOCKS

        def packed(counts: np.ndarray) -> bytes:
            at = np.flatnonzero(counts)
            gaps = np.diff(at, prepend=0)
            return zlib.compress(np.concatenate([gaps, np.minimum(counts[at], 0xFFFFFFFF)]).astype("<u4").tobytes(), 1)

        def unpacked(held: bytes) -> tuple[np.ndarray, np.ndarray]:
            gaps, n = np.frombuffer(zlib.decompress(held), "<u4").reshape(2, -1)
            return np.cumsum(gaps, dtype=np.int64), n

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names, counts, none = ["id", "n_shingles", "node", "block", "part", "counts"], np.zeros(1 << ORDER_BITS, np.int64), pa.nulls
            for b in batches:
                sets = list(shingle_sets(b.column(1), size))
                for i in range(0, len(sets), 1000):
                    counts += np.bincount(_bucket(np.concatenate([*sets[i : i + 1000]])), minlength=len(counts))
                n, nodes = [len(s) for s in sets], [_node(s) if len(s) else None for s in sets]
                arrays = [b.column(0), pa.array(n, pa.int64()), pa.array(nodes, pa.int64()), none(len(n), pa.int32()), none(len(n), pa.int32()), none(len(n), pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, names=names)
            if counts.any():
                part, blocks = int(mix(counts[:1024].astype(np.uint64)).sum() % np.uint64(32)), range(_BLOCKS)
                arrays = [*(none(_BLOCKS, pa.int64()) for _ in range(3)), pa.array(blocks, pa.int32()), pa.array([part] * _BLOCKS, pa.int32())]
                yield pa.RecordBatch.from_arrays([*arrays, pa.array([packed(c) for c in counts.reshape(_BLOCKS, -1)])], names=names)

        def add(group: pa.Table) -> pa.Table:
            total = np.zeros(per_block, np.int64)
            for held in group["counts"]:
                at, n = unpacked(held.as_py())
                total[at] += n
            return pa.table([group["block"][:1], pa.array([0], pa.int32()), pa.array([packed(total)])], names=["block", "part", "counts"])

        schema = "block int, part int, counts binary"
        found = self._table("prints", self.texts.mapInArrow(run, f"id long, n_shingles long, node long, {schema}"))
        summed = found.filter("block is not null").select("block", "part", "counts")
        for keys in (["block", "part"], ["block"]):
            summed = summed.groupBy(*keys).applyInArrow(add, schema)
        for row in summed.toLocalIterator():
            at, n = unpacked(bytes(row["counts"]))
            self.common[row["block"] * per_block + at] = np.minimum(255, 8 * np.log2(1.0 + n)).astype(np.uint8)
        return found.filter("block is null").select("id", "n_shingles", "node")

    def _scan(self, wanted: DataFrame, schema: str, row) -> DataFrame:
        """``row(node, set)`` of each wanted (id, node).

        A bitmap tells the scan which documents are wanted, so that texts
        needn't be moved; a few others may come along.
        """
        size, bits = self.size, _bitmap(wanted, F.col("id").bitwiseXOR(F.col("node")))
        kinds = pa.schema([(c.split()[0], {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "longs": pa.list_(pa.int64()), "ints": pa.list_(pa.int32())}[c.split()[1]]) for c in schema.split(", ")])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = set()
            for b in batches:
                rows = []
                for s, id_ in zip(shingle_sets(b.column(1), size), b.column(0).to_pylist(), strict=True):
                    node = _node(s) if len(s) else 0
                    bit = (node ^ id_) & (_WANTED_BITS - 1)
                    if len(s) and node not in seen and bits[bit >> 3] >> (bit & 7) & 1:
                        seen.add(node)
                        rows.append((node, len(s), *row(s)))
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(kinds)], schema=kinds)

        return self.texts.mapInArrow(run, schema.replace("longs", "array<long>").replace("ints", "array<int>"))

    def firsts_of(self, reps: DataFrame) -> DataFrame:
        """Each node's size and its first tokens under the first order."""
        common, percent = self.common, self.percent
        return self._scan(reps, "node long, n long, firsts longs", lambda s: (prefix(s, common, 1, percent).view(np.int64),))

    def sets_of(self, reps: DataFrame) -> DataFrame:
        """The whole sets, with their outlines and their first tokens under two more orders."""
        common, percent = self.common, self.percent

        def row(s: np.ndarray) -> tuple:
            return (*((prefix(s, common, k, percent) >> np.uint64(32)).astype(np.uint32).view(np.int32) for k in (2, 3)), outline(s), s.tobytes())

        return self._table("sets", self._scan(reps, "node long, n long, second ints, third ints, outline longs, tokens binary", row))

    def links(self, pairs: DataFrame, sets: DataFrame, name: str) -> DataFrame:
        """Those of the pairs (a, b) of nodes that are similar enough."""
        percent = self.percent

        def both(of: DataFrame, *columns: str) -> DataFrame:
            """The pairs with these columns of both sets; a bitmap keeps most other sets from being moved."""
            bits, held = _bitmap(of.select(F.explode(F.array("a", "b")).alias("node")), F.col("node")), sets.select("node", *columns)

            def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for b in batches:
                    bit = b.column(0).to_numpy() & (_WANTED_BITS - 1)
                    yield b.filter(pa.array((bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)))

            held = held.mapInArrow(wanted, held.schema)
            for side in ("a", "b"):
                of = of.join(held.select(F.col("node").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns)), side)
            return of

        shared = least_shared(F.col("n_a"), F.col("n_b"), percent)

        def overlap(order: str) -> Column:
            """Whether the sets share a token early enough under an order for the similarity to be reached."""
            a, b = (F.slice(f"{order}_{x}", F.lit(1), (F.col(f"n_{x}") - shared + 1).cast("int")) for x in ("a", "b"))
            return F.arrays_overlap(a, b)

        possible = (shared <= F.col("n_a")) & (shared <= F.col("n_b")) & outlines_allow("a", "b", percent)
        pairs = self._table(f"{name}-pairs", pairs.distinct())
        passed = both(pairs, "n", "outline", "second", "third").filter(F.when(possible, overlap("second") & overlap("third")).otherwise(False))
        passed = self._table(f"{name}-passed", passed.select("a", "b").distinct())

        def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                keep = []
                for x, y in zip(b.column(2), b.column(3), strict=True):
                    x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                    place = np.searchsorted(y, x)
                    place[place == len(y)] = 0
                    common = int((y[place] == x).sum())
                    keep.append(100 * common >= percent * (len(x) + len(y) - common))
                yield b.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

        whole = both(passed, "tokens").select("a", "b", "tokens_a", "tokens_b")
        return self._table(f"{name}-links", whole.mapInArrow(verify, "a long, b long"))


def least_shared(n: Column, other_n: Column, percent: int) -> Column:
    """How many tokens two sets of these sizes must share at least to be similar enough."""
    return F.ceil((n + other_n) * percent / F.lit(100.0 + percent) - 1e-9)


def outlines_allow(a: str, b: str, percent: int) -> Column:
    """Whether the outlines differ in no more bits than similar sets of these sizes (columns outline_a, n_a and so on) can."""
    differing = sum(F.bit_count(F.col(f"outline_{a}")[i].bitwiseXOR(F.col(f"outline_{b}")[i])) for i in range(_OUTLINE))
    n_a, n_b = F.col(f"n_{a}"), F.col(f"n_{b}")
    return differing <= n_a + n_b - 2 * least_shared(n_a, n_b, percent)


def _labels(join: _Join, prints: DataFrame) -> DataFrame:
    """The component (label) of every node that is linked with another."""
    percent = join.percent
    reps = join._table("reps", prints.filter("node is not null").groupBy("node").agg(F.min("id").alias("id")))
    members = join.firsts_of(reps).select("node", "n", F.posexplode("firsts").alias("at", "token"))
    # Similar sets are similar in size, so a set must be so to the next smaller or larger one that has the token.
    # Enough tokens must follow this one for the set to be similar to the smallest of these.
    by_size, n = Window.partitionBy("token").orderBy("n"), F.col("n")
    members = members.withColumns({"smaller": F.lag("n").over(by_size), "larger": F.lead("n").over(by_size), "smallest": F.first("n").over(by_size)})
    members = members.filter((F.col("smaller") * 100 >= n * percent) | (n * 100 >= F.col("larger") * percent))
    members = members.filter(n - F.col("at") >= least_shared(n, F.greatest("smallest", n * percent / 100), percent))
    members = members.drop("smaller", "larger", "smallest").withColumn("label", F.col("node"))
    links, labels, sets = None, None, None
    for turn in range(HUB_TURNS + 1):
        # Only groups whose nodes are not all joined yet go on. All choose their first node by one order at first, so that copies
        # mostly meet the same one; what is still apart then meets a different one in each group.
        turned, group = F.xxhash64(*(["token"] if turn else []), F.lit(turn)), Window.partitionBy("token")
        members = members.withColumns(
            {"hub": F.min(F.col("node").bitwiseXOR(turned)).over(group), "low": F.min("label").over(group), "high": F.max("label").over(group)}
        )
        members = members.filter("low != high").withColumn("hub", F.col("hub").bitwiseXOR(turned)).drop("high")
        members = join._table(f"members-{turn}", members)
        if sets is None:
            sets = join.sets_of(reps.join(members.select("node").distinct(), "node"))
        if turn < HUB_TURNS:
            pairs = members.filter("node != hub")
            if labels is not None:
                hubs = labels.select(F.col("node").alias("hub"), F.col("label").alias("hub_label"))
                pairs = pairs.join(hubs, "hub", "left").filter(F.col("label") != F.coalesce("hub_label", "hub"))
            pairs = pairs.select(F.least("hub", "node").alias("a"), F.greatest("hub", "node").alias("b"))
        else:
            pairs = _pairs_apart(members.join(sets.select("node", "outline"), "node"), percent)
        found = join.links(pairs, sets, f"turn-{turn}")
        links = found if links is None else links.unionByName(found)
        joined = connected_components(links.select(F.explode(F.array("a", "b")).alias("id")), links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
        labels = joined.select(F.col("id").alias("node"), F.col("component").alias("label"))
        members = members.select("token", "node", "n", "at").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    return labels


def _pairs_apart(members: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes in a token's group that have different labels and may be similar, as far as sizes, places and outlines tell."""
    columns = ["node", "n", "at", "label", "outline"]
    x = members.filter("label != low").select("token", *(F.col(c).alias(f"{c}_x") for c in columns))
    y = members.select("token", "low", *(F.col(c).alias(f"{c}_y") for c in columns))
    least = least_shared(F.col("n_x"), F.col("n_y"), percent)
    # The token can be the first that both share only if enough tokens follow it in both.
    possible = (F.col("n_x") - F.col("at_x") >= least) & (F.col("n_y") - F.col("at_y") >= least)
    once = (F.col("label_y") == F.col("low")) | (F.col("node_y") > F.col("node_x"))
    pairs = x.join(y, "token").filter((F.col("label_x") != F.col("label_y")) & once & possible & outlines_allow("x", "y", percent))
    return pairs.select(F.least("node_x", "node_y").alias("a"), F.greatest("node_x", "node_y").alias("b"))


def near_copy_groups(documents: DataFrame, percent: int = PERCENT, size: int = SHINGLE) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, n_shingles and component_id.

    Documents are linked when their sets of ``size``-word shingles have a
    Jaccard similarity of at least ``percent`` hundredths; component_id is the
    smallest doc_id reachable by links, itself included. An empty set links
    with nothing. Rows without an id take part and name no component; rows
    with equal ids are compared by their own texts. Sets are told apart by 64-bit
    hashes.
    """
    join = _Join(documents, percent, size)
    prints = join.prints()
    labels = _labels(join, prints)
    real = F.nullif("id", F.lit(NO_ID))
    smallest = prints.filter("node is not null").groupBy("node").agg(F.min(real).alias("own"))
    named = smallest.join(labels.withColumnRenamed("label", "component"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    by_component = named.groupBy("component").agg(F.min("own").alias("component_id"))
    named = named.join(by_component, "component").select("node", "component_id")
    return prints.join(named, "node", "left").select(
        real.cast(T.LongType()).alias("doc_id"), "n_shingles", F.coalesce("component_id", real).alias("component_id")
    )


def _with_node(documents: DataFrame, size: int) -> DataFrame:
    """``documents`` with the columns _id and _node (NULL for a text without words)."""
    rows = documents.withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)))
    at = rows.columns.index("text")
    schema = T.StructType([*rows.schema.fields, T.StructField("_node", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            nodes = [_node(s) if len(s) else None for s in shingle_sets(b.column(at), size)]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(nodes, pa.int64())], names=schema.names)

    return rows.mapInArrow(run, schema)


def without_near_copies(documents: DataFrame, percent: int = PERCENT, size: int = SHINGLE) -> DataFrame:
    """``documents`` with exactly one row of each group of near copies: the one with the smallest doc_id.

    A row without an id stays only if none in its group has one. Each row is
    judged by its own text, also where ids repeat. Rows without words stay.
    """
    join = _Join(documents, percent, size)
    prints = join.prints()
    labels = _labels(join, prints)
    filled, key = prints.filter("node is not null"), ["_id", "_node"]
    firsts = filled.groupBy("node").agg(F.min(F.struct((F.col("id") == NO_ID).alias("no_id"), "id")).alias("first"))
    firsts = firsts.join(labels, "node", "left").groupBy(F.coalesce("label", "node")).agg(F.min(F.struct("first", "node")).alias("kept"))
    kept = join._table("kept", firsts.select(F.col("kept.first.id").alias("_id"), F.col("kept.node").alias("_node")))
    rows = filled.groupBy(F.col("id").alias("_id"), F.col("node").alias("_node")).agg(F.count("*").alias("_rows"))
    dropped = join._table("dropped", rows.join(kept, key, "left_anti").select(key))
    repeated = join._table("repeated", rows.filter("_rows > 1").join(kept, key, "left_semi").select(key))
    marked = _with_node(documents, size)
    rest = marked.join(dropped, key, "left_anti")
    if not repeated.isEmpty():
        rest = rest.join(repeated, key, "left_anti").unionByName(marked.join(repeated, key, "left_semi").dropDuplicates(key))
    return rest.select(*documents.columns)
