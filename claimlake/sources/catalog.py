"""Catalog tables of the lakehouse: namespaces, writes with schema evolution, teardown.

Tables are Parquet directories registered in the session catalog, one
namespace per layer (``<prefix>_bronze``, ``<prefix>_silver``,
``<prefix>_gold``), each with an explicit location under the lakehouse root.
Parquet has no transaction log, so an overwrite is not atomic; silver and gold
can always be rebuilt from bronze.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LAYERS = ("bronze", "silver", "gold")
# Table property recording how many hash buckets a bucketed table uses, so a
# later merge maps keys to the same buckets whatever the session settings.
BUCKETS_PROPERTY = "claimlake.hash_buckets"
# Schema property that tells a lakehouse's own schemas from others of the same name.
OWNER_PROPERTY = "claimlake.lakehouse"


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints: the session's ``spark.checkpoint.dir``.

    Only a local-mode session without that setting gets a private folder of
    its own; on a cluster the setting is required, since a machine-local
    folder is not visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="claimlake-")
        spark.sparkContext.setCheckpointDir(root)
    return str(root).rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: point it at the shared work root if unset."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_root(spark) + "/rdd-checkpoints")


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Overwrite only the partitions of ``table`` that ``df`` has rows for (by column position).

    Dynamic partition overwrite is a session setting for catalog inserts, so
    it is switched on for this write only and restored afterwards.
    """
    spark = df.sparkSession
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        df.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, previous)
    spark.catalog.refreshTable(table)


def _typed_null(dtype) -> F.Column:
    return F.lit(None).cast(dtype)


class Lakehouse:
    """A set of layer namespaces and their folders.

    ``Lakehouse.named(spark, name)`` opens the lakehouse of that name, whose
    tables every session with the same catalog finds again under fixed names.
    ``Lakehouse.create(spark, label)`` makes a fresh, uniquely named lakehouse
    under the work root, so concurrent or repeated jobs never collide and a
    fresh run never sees a stale table or checkpoint.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    @classmethod
    def create(cls, spark: SparkSession, label: str = "lake", root: str | None = None) -> Lakehouse:
        run = uuid.uuid4().hex[:12]
        clean = _identifier(label)
        base = root or work_root(spark)
        return cls(spark, f"{base}/claimlake-{clean}-{run}", f"{clean}_{run}")

    @classmethod
    def named(cls, spark: SparkSession, name: str, root: str | None = None) -> Lakehouse:
        """The lakehouse called ``name``: where the catalog has its schemas, else in a new folder.

        A schema of that name that no lakehouse made is left alone with an error.
        """
        lake = cls.create(spark, name, root)
        lake.prefix = _identifier(name)
        for layer in LAYERS:
            schema = lake.namespace(layer)
            if spark.catalog.databaseExists(schema):
                described = dict(r[:2] for r in spark.sql(f"DESCRIBE SCHEMA EXTENDED {schema}").collect())
                if OWNER_PROPERTY not in (described.get("Properties") or ""):
                    raise ValueError(f"schema {schema} exists and belongs to no lakehouse")
                lake.root = described["Location"].rstrip("/").rsplit("/", 1)[0]
        return lake

    # -- naming ---------------------------------------------------------
    def namespace(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    def table(self, layer: str, name: str) -> str:
        return f"{self.namespace(layer)}.{name}"

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def location(self, *parts: str) -> str:
        """A folder under the lakehouse root for landing or exports."""
        return "/".join([self.root, *parts])

    def checkpoint(self, name: str) -> str:
        """A stream's checkpoint folder; it lies in the bronze schema's folder and is dropped with it."""
        return self.path("bronze", f"_checkpoints/{name}")

    # -- namespaces -----------------------------------------------------
    def create_schema(self, layer: str) -> str:
        ns = self.namespace(layer)
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {ns} LOCATION '{self.root}/{layer}' "
            f"WITH DBPROPERTIES ('{OWNER_PROPERTY}' = '{self.prefix}')"
        )
        return ns

    def create_layers(self) -> None:
        for layer in LAYERS:
            self.create_schema(layer)

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(self.table(layer, name))

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.table(layer, name))

    # -- writes ---------------------------------------------------------
    def _save(self, df: DataFrame, layer: str, name: str, mode: str, partition_by: Iterable[str] = ()) -> None:
        self.create_schema(layer)
        writer = df.write.format("parquet").mode(mode).option("path", self.path(layer, name))
        parts = list(partition_by)
        if parts:
            writer = writer.partitionBy(*parts)
        writer.saveAsTable(self.table(layer, name))

    def replace(self, df: DataFrame, layer: str, name: str, partition_by: Iterable[str] = ()) -> DataFrame:
        """Replace a table's rows and schema with ``df``."""
        self._save(df, layer, name, "overwrite", partition_by)
        self.spark.catalog.refreshTable(self.table(layer, name))
        return self.read(layer, name)

    def overwrite(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Replace a table's rows, keeping columns an earlier load had (they read NULL).

        New columns in ``df`` are added after the existing ones.
        """
        if self.exists(layer, name):
            old = self.read(layer, name).schema
            _reject_type_changes(old, df.schema)
            kept = {f.name for f in df.schema.fields}
            cols = [F.col(f.name) if f.name in kept else _typed_null(f.dataType).alias(f.name) for f in old.fields]
            old_names = {f.name for f in old.fields}
            cols += [F.col(f.name) for f in df.schema.fields if f.name not in old_names]
            df = df.select(*cols)
        return self.replace(df, layer, name)

    def append(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Append rows by column name, creating the table if needed.

        Columns new in ``df`` are added to the table first, so older rows read
        NULL; columns ``df`` lacks are written as NULL. A column whose type
        would change is rejected.
        """
        full = self.table(layer, name)
        if not self.exists(layer, name):
            self._save(df, layer, name, "overwrite")
            return self.read(layer, name)
        old = self.read(layer, name).schema
        _reject_type_changes(old, df.schema)
        old_names = {f.name for f in old.fields}
        new_fields = [f for f in df.schema.fields if f.name not in old_names]
        if new_fields:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new_fields)
            self.spark.sql(f"ALTER TABLE {full} ADD COLUMNS ({cols})")
            self.spark.catalog.refreshTable(full)
        target = self.read(layer, name).schema
        have = {f.name for f in df.schema.fields}
        aligned = df.select(
            *[F.col(f.name) if f.name in have else _typed_null(f.dataType).alias(f.name) for f in target.fields]
        )
        # Positional insert in the table's own column order; works for
        # partitioned tables too (partition columns come last).
        aligned.write.insertInto(full)
        self.spark.catalog.refreshTable(full)
        return self.read(layer, name)

    def create_view(self, layer: str, name: str, table: str) -> DataFrame:
        """Create or replace a view of all rows of a table in the same layer."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.table(layer, name)} AS SELECT * FROM {self.table(layer, table)}")
        return self.read(layer, name)

    def create_if_absent(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Create the table as a snapshot of ``df`` only when it does not exist yet."""
        if not self.exists(layer, name):
            self._save(df, layer, name, "errorifexists")
        return self.read(layer, name)

    def bucket_count(self, layer: str, name: str, requested: int | None = None) -> int:
        """Hash buckets of a bucketed table: as recorded on it, else ``requested``, else the shuffle partitions."""
        if self.exists(layer, name):
            rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.table(layer, name)}").collect()
            props = {r[0]: r[1] for r in rows}
            if BUCKETS_PROPERTY in props:
                return int(props[BUCKETS_PROPERTY])
        return requested or int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def record_buckets(self, layer: str, name: str, buckets: int) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.table(layer, name)} SET TBLPROPERTIES ('{BUCKETS_PROPERTY}' = '{buckets}')"
        )

    def upsert(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        keys: list[str],
        buckets: int | None = None,
        combine=None,
    ) -> DataFrame:
        """Insert or replace rows by ``keys``; only the hash buckets ``df`` touches are rewritten.

        The table is partitioned by a hash bucket of the keys; the bucket
        count (``buckets``, default the shuffle-partition count, so writes are
        as parallel as the data needs) is recorded on the table and reused by
        every later upsert. By default an
        incoming row replaces the stored row with the same keys; ``combine``
        (a function of the stacked old and new rows) can merge them instead.
        The merged buckets are checkpointed before they overwrite the
        partitions they were read from. Re-applying the same rows is a no-op,
        so a replayed micro-batch does no harm.
        """
        bucket = "__bucket"
        n = self.bucket_count(layer, name, buckets)
        key_hash = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(n))
        incoming = df.withColumn(bucket, key_hash)
        if not self.exists(layer, name):
            first = combine(incoming) if combine else incoming
            self._save(first.repartition(F.col(bucket)), layer, name, "overwrite", [bucket])
            self.record_buckets(layer, name, n)
            return self.read(layer, name).drop(bucket)
        full = self.table(layer, name)
        current = self.read(layer, name)
        touched = incoming.select(bucket).distinct()
        # ``touched`` has at most ``buckets`` rows: a bounded broadcast.
        affected = current.join(F.broadcast(touched), bucket, "left_semi")
        if combine:
            merged = combine(affected.unionByName(incoming.select(*current.columns)))
        else:
            cond = None
            for k in keys:
                c = F.col(k).eqNullSafe(F.col(f"__new_{k}"))
                cond = c if cond is None else cond & c
            new_keys = incoming.select(*[F.col(k).alias(f"__new_{k}") for k in keys])
            merged = affected.join(new_keys, cond, "left_anti").unionByName(incoming.select(*current.columns))
        ensure_checkpoint_dir(self.spark)
        merged = merged.select(*current.columns).repartition(F.col(bucket)).checkpoint(eager=True)
        overwrite_partitions(merged, full)
        return self.read(layer, name).drop(bucket)

    # -- teardown -------------------------------------------------------
    def drop_tables(self, names: Iterable[str]) -> None:
        """Drop fully qualified tables, ignoring missing ones."""
        for n in names:
            self.spark.sql(f"DROP TABLE IF EXISTS {n}")

    def drop_views(self, names: Iterable[str]) -> None:
        for n in names:
            self.spark.sql(f"DROP VIEW IF EXISTS {n}")

    def teardown(self) -> list[str]:
        """Drop the views and tables of the three layers, then the schemas; returns the names dropped.

        Dropping a schema also deletes its folder, with the tables' files and
        the stream checkpoints. Layers that don't exist are passed over. What
        is written next goes to a new folder, so it starts from nothing, also
        through another ``Lakehouse`` of the same name.
        """
        dropped = []
        for layer in reversed(LAYERS):
            ns = self.namespace(layer)
            if not self.spark.catalog.databaseExists(ns):
                continue
            tables = [t for t in self.spark.catalog.listTables(ns) if not t.isTemporary]
            views = [f"{ns}.{t.name}" for t in tables if t.tableType == "VIEW"]
            stored = [f"{ns}.{t.name}" for t in tables if t.tableType != "VIEW"]
            self.drop_views(views)
            self.drop_tables(stored)
            self.spark.sql(f"DROP SCHEMA IF EXISTS {ns} CASCADE")
            dropped += views + stored
        self.root = f"{self.root.rsplit('-', 1)[0]}-{uuid.uuid4().hex[:12]}"
        return dropped


def _identifier(label: str) -> str:
    return "".join(ch if ch.isascii() and ch.isalnum() else "_" for ch in label.lower())


def _reject_type_changes(old: StructType, new: StructType) -> None:
    old_types = {f.name: f.dataType for f in old.fields}
    for f in new.fields:
        if f.name in old_types and old_types[f.name] != f.dataType:
            raise ValueError(
                f"column {f.name} would change type from {old_types[f.name].simpleString()} "
                f"to {f.dataType.simpleString()}"
            )
