"""Reversible removal of lines that many documents repeat.

A ``LineIndex`` counts, for every long line, the documents that hold it. The
counts are exact and kept in tables; sharded cuckoo filters in front of them
tell which lines of a new batch cannot be known yet, so that only the others
are looked up. Documents can be deleted again, which lowers the counts and
takes lines that no document holds out of the filters.

A line's key is the line without white space at either end, with A-Z in lower
case. Only keys of at least ``min_chars`` code points are indexed.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlake.llm.cuckoo import CuckooFilter
from claimlake.sources.catalog import work_root

MIN_CHARS, MIN_DOCS = 40, 5
KEY = ["key_a", "key_b"]
#: Rows without an id count as one document, before all others.
NO_ID = -(1 << 63)
_STRIPPED = b" \t\n\x0b\x0c\r"


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """The 128-bit hash of a line's key, or None for a short line."""
    key = line.strip(_STRIPPED).lower()
    if len(key) < min_chars or len(key.decode()) < min_chars:
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


def _id(column: str = "doc_id") -> Column:
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_ID))


def holders(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The distinct (key_a, key_b, doc_id) of all long lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            row, keys = [], []
            for i, text in enumerate(b.column(1)):
                raw = (text.as_py() or "").encode()
                found = {k for line in raw.split(b"\n") if len(line) >= min_chars and (k := line_key(line, min_chars))}
                keys += sorted(found)
                row += [i] * len(found)
            halves = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)
            ids = b.column(0).take(pa.array(row, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(halves[:, 0]), pa.array(halves[:, 1]), ids], names=[*KEY, "doc_id"])

    rows = documents.select(_id().alias("doc_id"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "key_a long, key_b long, doc_id long").distinct()


class LineIndex:
    """Exact reference counts of lines in tables below ``folder``, behind cuckoo filters.

    Every change writes new tables and then switches to them, so a change that
    fails leaves the index as it was. ``shards`` is the number of filters.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, shards: int = 64, min_chars: int = MIN_CHARS):
        self.spark, self.shards, self.min_chars = spark, shards, min_chars
        self.folder = folder or f"{work_root(spark)}/line-index-{uuid.uuid4().hex}"
        self.version = 0

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{self.version}/{name}")

    def _commit(self, **tables: DataFrame) -> None:
        for name, table in tables.items():
            table.write.parquet(f"{self.folder}/{self.version + 1}/{name}")
        self.version += 1

    @property
    def counts(self) -> DataFrame:
        """Per line key: refs (documents that hold it) and keeper (the largest of their ids)."""
        return self._read("counts")

    def _shard(self) -> Column:
        return F.pmod("key_a", F.lit(self.shards)).cast("int")

    def _changed_filters(self, keys: DataFrame, added: bool) -> DataFrame:
        """The filters after adding or removing distinct keys."""

        def change(new: pa.Table, old: pa.Table) -> pa.Table:
            held = CuckooFilter.from_bytes(old["filter"][0].as_py() if old.num_rows else None)
            shard = (old if old.num_rows else new)["shard"][0]
            (held.add if added else held.remove)(new["key_b"].to_numpy())
            return pa.table([pa.array([shard.as_py()], pa.int32()), pa.array([held.to_bytes()])], names=["shard", "filter"])

        schema = "shard int, filter binary"
        old = self._read("filters") if self.version else self.spark.createDataFrame([], schema)
        by = keys.select(self._shard().alias("shard"), "key_b").groupBy("shard")
        return by.cogroup(old.groupBy("shard")).applyInArrow(change, schema)

    def _maybe_known(self, keys: DataFrame) -> DataFrame:
        """The distinct keys that the filters cannot rule out."""

        def probe(new: pa.Table, old: pa.Table) -> pa.Table:
            held = CuckooFilter.from_bytes(old["filter"][0].as_py() if old.num_rows else None)
            found = held.contains(new["key_b"].to_numpy())
            return new.select(KEY).filter(pa.array(found))

        by = keys.select(*KEY, self._shard().alias("shard")).groupBy("shard")
        return by.cogroup(self._read("filters").groupBy("shard")).applyInArrow(probe, "key_a long, key_b long")

    def insert(self, documents: DataFrame) -> LineIndex:
        """Count the lines of ``documents`` (columns doc_id and text); an id and line counted before stay as they are."""
        new = holders(documents, self.min_chars)
        batch = f"{self.folder}/{self.version + 1}/batch"
        new.write.parquet(batch)
        new = self.spark.read.parquet(batch)
        totals = F.count("*").alias("refs"), F.max("doc_id").alias("keeper")
        if not self.version:
            counts = new.groupBy(*KEY).agg(*totals)
            counts.write.parquet(f"{self.folder}/1/counts")
            added = self.spark.read.parquet(f"{self.folder}/1/counts")
            self._commit(holders=new, filters=self._changed_filters(added, added=True))
            return self
        keys = new.groupBy(*KEY).agg(*totals)
        known = self._maybe_known(keys).join(self.counts.select(*KEY), KEY).checkpoint()
        fresh = keys.join(known, KEY, "left_anti")
        again = new.join(known, KEY).join(self._read("holders"), [*KEY, "doc_id"], "left_anti")
        more = again.groupBy(*KEY).agg(F.count("*").alias("more"), F.max("doc_id").alias("latest"))
        counts = self.counts.join(more, KEY, "left").select(
            *KEY, (F.col("refs") + F.coalesce("more", F.lit(0))).alias("refs"), F.greatest("keeper", "latest").alias("keeper")
        )
        self._commit(
            counts=counts.unionByName(fresh),
            holders=self._read("holders").unionByName(again).unionByName(new.join(known, KEY, "left_anti")),
            filters=self._changed_filters(fresh, added=True),
        )
        return self

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """Forget the documents whose id is in the column doc_id; unknown ids change nothing."""
        gone = doc_ids.select(_id().alias("doc_id")).distinct()
        held = self._read("holders")
        touched = held.join(gone, "doc_id").select(*KEY).distinct().checkpoint()
        rest = held.join(gone, "doc_id", "left_anti")
        counts = rest.join(touched, KEY).groupBy(*KEY).agg(F.count("*").alias("refs"), F.max("doc_id").alias("keeper"))
        self._commit(
            counts=self.counts.join(touched, KEY, "left_anti").unionByName(counts),
            holders=rest,
            filters=self._changed_filters(touched.join(counts, KEY, "left_anti"), added=False),
        )
        return self

    def without_repeated(self, documents: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
        """``documents`` without the lines that ``min_docs`` indexed documents hold, but in the largest id that has them.

        The documents must be in the index. Returns their columns with the new
        text (NULL becomes empty), and n_lines and n_dropped, which replace
        columns of those names. Rows that share an id lose the same lines.
        """
        repeated = self.counts.filter(F.col("refs") >= min_docs)
        drops = (
            self._read("holders")
            .join(repeated, KEY)
            .filter(F.col("doc_id") != F.col("keeper"))
            .groupBy(F.col("doc_id").alias("_doc"))
            .agg(F.collect_list(F.struct(*KEY)).alias("_keys"))
        )
        rest = documents.drop("n_lines", "n_dropped")
        names, at = rest.columns, rest.columns.index("text")
        joined = rest.join(drops, _id() == F.col("_doc"), "left").select(*(rest[c] for c in names), "_keys")
        schema = T.StructType([*rest.schema.fields, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
        min_chars = self.min_chars

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                texts, lines, dropped = [], [], []
                for text, keys in zip(b.column(at), b.column(len(names)), strict=True):
                    raw = text.as_py() or ""
                    total, n = raw.count("\n") + 1, 0
                    if keys.is_valid:
                        pairs = np.array([(k["key_a"], k["key_b"]) for k in keys.as_py()], np.int64)
                        unwanted = {p.tobytes() for p in pairs}
                        kept = [x for x in raw.encode().split(b"\n") if len(x) < min_chars or line_key(x, min_chars) not in unwanted]
                        n, raw = total - len(kept), b"\n".join(kept).decode()
                    texts.append(raw)
                    lines.append(total)
                    dropped.append(n)
                columns = list(b.columns[: len(names)])
                columns[at] = pa.array(texts, b.schema.field(at).type)
                yield pa.RecordBatch.from_arrays([*columns, pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())], names=schema.names)

        return joined.mapInArrow(run, schema)
