"""The latest version of every claim, and merging new loads into it.

Batch loads may carry corrections: a ClaimID sent again with a later
IngestTimeStamp and a new status or amount. The latest-claims table keeps one
row per trimmed ClaimID: the version with the latest timestamp (NULL is older
than any), ties broken by Status, Amount and then the remaining columns.

The table is partitioned by a hash bucket of ClaimID, and a merge rewrites
only the buckets a load touches (dynamic partition overwrite), so merging a
small load into a large table does not rewrite the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.cleansing import trim_spaces
from claimlake.operators.dedup import asc, desc, keep_first
from claimlake.plans import bronze
from claimlake.plans.bronze import BATCH_CLAIM_COLUMNS
from claimlake.sources.catalog import Lakehouse, ensure_checkpoint_dir, overwrite_partitions

BUCKET = "claim_bucket"


TIE_BREAKERS = ["MemberID", "ProviderID", "ClaimDate", "ServiceDate", "ICD10Codes", "CPTCodes",
                "SubmissionChannel", "Notes"]


def latest_order(columns: list[str] | None = None) -> list:
    """Latest IngestTimeStamp first (NULL oldest), then Status, Amount and the other columns."""
    kept = [c for c in TIE_BREAKERS if columns is None or c in columns]
    return [desc("IngestTimeStamp"), asc("Status"), asc("Amount"), *[asc(c) for c in kept]]


def latest_claims(claims: DataFrame, drop: tuple[str, ...] = ()) -> DataFrame:
    """One row per trimmed ClaimID: its latest version; other values as loaded.

    Columns in ``drop`` are left out of the result and of the tie-break:
    versions that tie on every kept column carry the same kept values, so
    the result is unchanged while a long text column such as Notes is never
    shuffled or sorted.
    """
    columns = [c for c in BATCH_CLAIM_COLUMNS if c not in drop]
    keyed = claims.select(*columns).withColumn("ClaimID", trim_spaces("ClaimID"))
    return keep_first(keyed, ["ClaimID"], latest_order(columns))


def report_claims(claims: DataFrame) -> DataFrame:
    """Latest claims with MemberID and ProviderID trimmed (case kept): the input of the reports.

    Notes is not used by any report, so it is dropped before the dedup.
    """
    return latest_claims(claims, drop=("Notes",)).withColumns(
        {"MemberID": trim_spaces("MemberID"), "ProviderID": trim_spaces("ProviderID")}
    )


def report_claims_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_claims(bronze.bronze_claims(spark, data_dir))


def merge_claims(lake: Lakehouse, load: DataFrame, buckets: int | None = None, name: str = "claims_latest") -> DataFrame:
    """Merge a cleaned claims load into the latest-claims table; returns the table.

    Matched claims are replaced only by a newer version, new claims are
    inserted, and merging the same load again changes nothing. Only the hash
    buckets the load touches are read and rewritten. The merged buckets are
    checkpointed to the shared work folder before they overwrite the
    partitions they were read from.
    """
    spark = lake.spark
    n = lake.bucket_count("silver", name, buckets)
    incoming = latest_claims(load).withColumn(BUCKET, F.pmod(F.xxhash64("ClaimID"), F.lit(n)))
    if not lake.exists("silver", name):
        # One writer per bucket: each bucket folder gets one file, not one per task.
        table = lake.replace(incoming.repartition(F.col(BUCKET)), "silver", name, partition_by=[BUCKET])
        lake.record_buckets("silver", name, n)
        return table
    current = lake.read("silver", name)
    touched = incoming.select(BUCKET).distinct()
    # At most ``buckets`` rows: a bounded broadcast for the partition filter.
    affected = current.join(F.broadcast(touched), BUCKET, "left_semi")
    merged = keep_first(
        affected.unionByName(incoming.select(*current.columns)), ["ClaimID"], latest_order()
    ).select(*current.columns)
    ensure_checkpoint_dir(spark)
    merged = merged.repartition(F.col(BUCKET)).checkpoint(eager=True)
    overwrite_partitions(merged, lake.table("silver", name))
    return lake.read("silver", name)


def upsert_latest_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the batch claims file into an empty latest-claims table and read it back."""
    lake = Lakehouse.create(spark, "upsert")
    table = merge_claims(lake, bronze.bronze_claims(spark, data_dir))
    return table.select(*BATCH_CLAIM_COLUMNS)


# ---------------------------------------------------------- reference SQL
LATEST_CLAIMS_SQL = f"""
SELECT * FROM (SELECT trim(ClaimID, ' ') AS ClaimID, * EXCLUDE (ClaimID) FROM ({bronze.BRONZE_CLAIMS_SQL}))
QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY IngestTimeStamp DESC NULLS LAST,
  Status ASC NULLS LAST, Amount ASC NULLS LAST, MemberID ASC NULLS LAST, ProviderID ASC NULLS LAST,
  ClaimDate ASC NULLS LAST, ServiceDate ASC NULLS LAST, ICD10Codes ASC NULLS LAST, CPTCodes ASC NULLS LAST,
  SubmissionChannel ASC NULLS LAST, Notes ASC NULLS LAST) = 1
"""

REPORT_CLAIMS_SQL = f"""
SELECT ClaimID, trim(MemberID, ' ') AS MemberID, trim(ProviderID, ' ') AS ProviderID,
       * EXCLUDE (ClaimID, MemberID, ProviderID)
FROM ({LATEST_CLAIMS_SQL})
"""
