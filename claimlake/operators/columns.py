"""Column-level reshaping: trimming, struct flattening and presence filters."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from claimlake.functions.cleansing import trim_spaces


def trim_string_columns(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Trim spaces from every top-level string column, or from the named ones.

    Strings nested in arrays or structs are left alone. All columns are
    rewritten in one projection.
    """
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    cols = list(cols)
    if not cols:
        return df
    return df.withColumns({c: trim_spaces(F.col(c)) for c in cols})


def flatten_struct(df: DataFrame, col: str, fields: Sequence[str], drop: bool = True) -> DataFrame:
    """Lift the listed fields of a struct column to top-level columns."""
    out = df.withColumns({f: F.col(col).getField(f) for f in fields})
    return out.drop(col) if drop else out


def filter_non_empty(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose value is NULL or the empty string; a blank ' ' stays."""
    c = F.col(col)
    return df.filter(c.isNotNull() & (c != F.lit("")))


def filter_any_present(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows in which at least one listed column is not NULL ('' counts)."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNotNull()
    return df.filter(cond)


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace NULL with a per-column default via ``coalesce``; unlike ``fillna``, NaN stays NaN."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def preview(df: DataFrame, n: int = 20, order_by: Sequence | None = None) -> DataFrame:
    """The first ``n`` rows under ``order_by`` (a per-partition top-k), or any ``n`` rows."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
