"""Reusable DataFrame operators.

Each operator is a function from DataFrame(s) to a DataFrame built only from
Spark's declarative API, so Catalyst can push filters, prune columns and pick
the join and aggregation strategy.
"""

from claimlake.operators.columns import (
    fill_defaults,
    filter_any_present,
    filter_non_empty,
    flatten_struct,
    preview,
    trim_string_columns,
)
from claimlake.operators.dedup import asc, desc, keep_first
from claimlake.operators.explode import explode_delimited, split_tokens

__all__ = [
    "asc",
    "desc",
    "explode_delimited",
    "fill_defaults",
    "filter_any_present",
    "filter_non_empty",
    "flatten_struct",
    "keep_first",
    "preview",
    "split_tokens",
    "trim_string_columns",
]
