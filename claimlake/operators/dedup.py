"""Deterministic deduplication: keep one row per key, chosen by an ordering.

``dropDuplicates`` keeps an arbitrary survivor, which makes silver tables
depend on partitioning. ``keep_first`` instead keeps the first row of each key
under an explicit ordering. It is planned as ``row_number() = 1``, which Spark
turns into a partial per-partition group limit before the shuffle, so a hot
key is reduced map-side to one row per partition before it is exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asc(c: str | Column) -> Column:
    """Ascending, NULLs last."""
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_last()


def desc(c: str | Column) -> Column:
    """Descending, NULLs last."""
    return (F.col(c) if isinstance(c, str) else c).desc_nulls_last()


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column] | None = None,
) -> DataFrame:
    """Keep one row per ``keys``: the first under ``order_by``.

    ``order_by`` items are column names (ascending, NULLs last) or sort
    expressions made with :func:`asc` / :func:`desc`. When omitted, the
    non-key columns in schema order are used, ascending with NULLs last, so
    the survivor is fully determined. NULL keys form one group.
    """
    keys = list(keys)
    if order_by is None:
        order_by = [c for c in df.columns if c not in keys]
    order = [asc(o) if isinstance(o, str) else o for o in order_by]
    if not order:
        return df.dropDuplicates(keys)
    rn = "__keep_first_rn"
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)
