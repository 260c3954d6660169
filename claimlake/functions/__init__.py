"""Column expressions: the cleaning rules of the claims lakehouse.

Every function takes and returns a :class:`pyspark.sql.Column`, so the same
rule runs inside whole-stage codegen in batch jobs and in streaming queries.
"""

from claimlake.functions.cleansing import (
    amount_or_zero,
    blank_or_null,
    claim_month,
    iso_utc_timestamp,
    letters_or_na,
    parse_amount,
    strict_date,
    trim_spaces,
    utc_date,
)

__all__ = [
    "amount_or_zero",
    "blank_or_null",
    "claim_month",
    "iso_utc_timestamp",
    "letters_or_na",
    "parse_amount",
    "strict_date",
    "trim_spaces",
    "utc_date",
]
