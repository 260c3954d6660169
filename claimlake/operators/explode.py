"""Splitting delimited lists and exploding arrays."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.cleansing import trim_spaces


def split_tokens(c: str | Column, sep: str = ";", trim_tokens: bool = False) -> Column:
    """Split a delimited list, keeping empty tokens; NULL stays NULL.

    ``sep`` is a literal separator. With ``trim_tokens`` every token is
    stripped of leading and trailing spaces.
    """
    c = F.col(c) if isinstance(c, str) else c
    parts = F.split(c, re.escape(sep), -1)
    if trim_tokens:
        parts = F.transform(parts, lambda t: trim_spaces(t))
    return parts


def explode_delimited(
    df: DataFrame,
    cols: Sequence[str],
    sep: str = ";",
    outer: bool = False,
    trim_tokens: bool = False,
) -> DataFrame:
    """Split several list columns and emit the per-row product of their tokens.

    A NULL list removes the row, unless ``outer``, in which case it gives one
    row with NULL in that column. The empty string gives one '' token.
    """
    gen = F.explode_outer if outer else F.explode
    out = df
    for c in cols:
        out = out.withColumn(c, gen(split_tokens(c, sep, trim_tokens)))
    return out
