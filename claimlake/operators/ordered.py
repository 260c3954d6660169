"""Previous-row values within a group, balanced under skew.

``lag`` over ``Window.partitionBy(group)`` puts a whole group in one task.
``lag_in_order`` range-partitions the rows on (group, order) instead, so a hot
group spreads over many slices, and takes ``lag`` within each slice. The first
row of a group in a slice gets its values from a small table of the groups'
last rows in earlier slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlake.sources.catalog import ensure_checkpoint_dir


def lag_in_order(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    prefix: str = "prev_",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``prefix + v`` for each value column: its value on the previous row of the group.

    Rows are ordered by ``order_cols`` (ascending, NULLs first) within each
    group; the first row of a group gets NULL. Group keys must not be NULL.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    g, o = list(group_cols), list(order_cols)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(o)]).alias("order")
    values = F.struct(*value_cols).alias("values")
    rows = df.repartitionByRange(n, *g, *o).withColumn("__slice", F.spark_partition_id()).checkpoint()
    here = Window.partitionBy("__slice", *g).orderBy(*o)
    lagged = rows.withColumn("__previous", F.lag(values).over(here))
    last = rows.groupBy("__slice", *g).agg(F.max(F.struct(order, values)).alias("__last"))
    earlier = F.lag("__last.values").over(Window.partitionBy(*g).orderBy("__slice"))
    # Only groups that cross a slice's border have rows here: fewer than there are slices.
    carried = last.select("__slice", *g, earlier.alias("__carried")).filter("__carried is not null")
    previous = F.coalesce("__previous", "__carried")
    return lagged.join(carried, ["__slice", *g], "left").select(
        *df.columns, *[previous[v].alias(prefix + v) for v in value_cols]
    )
