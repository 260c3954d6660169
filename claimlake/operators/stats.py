"""Exact order statistics per group that stay balanced under skew.

A per-group exact percentile (``percentile_disc``) or an ordered window puts
each group in one task; a group holding a large share of the rows then becomes
one giant task. ``nearest_rank_quantiles`` instead range-partitions the
(group, value) counts, so a hot group is spread over many partitions, ranks
values inside each (partition, group) slice and adds the counts of the
earlier slices of the same group (a small table) to get global ranks.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlake.sources.catalog import ensure_checkpoint_dir


def _pname(p) -> str:
    return str(p).replace(".", "_")


def nearest_rank_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float | str],
    names: Sequence[str] | None = None,
    partitions: int | None = None,
    count_col: str | None = None,
) -> DataFrame:
    """Exact nearest-rank quantiles of ``value_col`` per group.

    With ``count_col``, each row stands for so many rows of its value.

    The p-quantile of n values is the smallest value with at least
    ceil(p * n) values at or below it; ``p * n`` is computed in exact decimal
    arithmetic. NULL values are ignored; NULL group keys form a group. Returns
    one row per group with ``n`` (non-NULL values) and one column per
    probability (named by ``names`` or ``q_<p>``).
    """
    g = list(group_cols)
    names = list(names) if names else [f"q_{_pname(p)}" for p in probs]
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = F.col(count_col) if count_col else F.lit(1)
    vals = df.select(*g, F.col(value_col).alias("__v"), rows.alias("__c")).filter(F.col("__v").isNotNull())
    counts = vals.groupBy(*g, "__v").agg(F.sum("__c").alias("__c"))
    ranged = counts.repartitionByRange(n_parts, *[F.col(c).asc_nulls_first() for c in g], F.col("__v")).withColumn(
        "__pid", F.spark_partition_id()
    )
    # Read twice below; the checkpoint keeps every row in its slice.
    ensure_checkpoint_dir(spark)
    ranged = ranged.checkpoint()
    slice_w = Window.partitionBy("__pid", *g).orderBy("__v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranged.withColumn("__cum", F.sum("__c").over(slice_w))
    slices = ranked.groupBy("__pid", *g).agg(F.sum("__c").alias("__tot"))
    group_w = Window.partitionBy(*g).orderBy("__pid")
    offsets = slices.withColumns(
        {
            "__off": F.coalesce(
                F.sum("__tot").over(group_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ),
            "__n": F.sum("__tot").over(Window.partitionBy(*g)),
        }
    ).drop("__tot")
    cond = F.col("__pid") == F.col("__o_pid")
    o = offsets.select(
        F.col("__pid").alias("__o_pid"), *[F.col(c).alias(f"__o_{c}") for c in g], "__off", "__n"
    )
    for c in g:
        cond = cond & F.col(c).eqNullSafe(F.col(f"__o_{c}"))
    glob = ranked.join(o, cond, "inner").withColumns(
        {"__hi": F.col("__cum") + F.col("__off"), "__lo": F.col("__cum") + F.col("__off") - F.col("__c")}
    )
    aggs = [F.max("__n").alias("n")]
    for p, name in zip(probs, names):
        k = F.ceil(F.col("__n").cast("decimal(20,0)") * F.lit(Decimal(str(p))))
        hit = (F.col("__lo") < k) & (F.col("__hi") >= k)
        aggs.append(F.min(F.when(hit, F.col("__v"))).alias(name))
    return glob.groupBy(*g).agg(*aggs)
