"""Raw feed tables stored as Parquet, one file or folder per table.

The raw tables hold the feeds exactly as the loading jobs receive them:

* ``member_roster``      member roster, every field text
* ``provider_directory`` nested provider documents
* ``diagnosis_catalog``  diagnosis code list
* ``claim_submissions``  batch claims file, every field text
* ``claim_feed``         claims stream lines with delivery metadata
* ``claim_audits``       investigators' audit outcomes
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "member_roster",
    "provider_directory",
    "diagnosis_catalog",
    "claim_submissions",
    "claim_feed",
    "claim_audits",
)


def raw_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir``; only the columns a plan uses are scanned."""
    return spark.read.parquet(raw_path(data_dir, name))
