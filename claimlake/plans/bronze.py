"""Bronze layer: land the raw feeds as tables, with the documented light cleaning.

* members, providers and diagnosis codes land unchanged (full refresh);
* batch claims are read as text; dates, status, amount and ingest time are
  cleaned and the load is appended (a reload appends its rows again);
* streamed claims get the same cleaning plus a load date (see
  :mod:`claimlake.streaming.claim_stream`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.cleansing import (
    amount_or_zero,
    iso_utc_timestamp,
    letters_or_na,
    strict_date,
)
from claimlake.sources.catalog import Lakehouse
from claimlake.sources.files import scan_csv_inferred, scan_csv_strings, scan_json_multiline
from claimlake.sources.raw import read_raw

CLAIM_CORE = ["ClaimID", "MemberID", "ProviderID", "ClaimDate", "Status", "Amount", "ICD10Codes", "CPTCodes"]
BATCH_CLAIM_COLUMNS = [
    "ClaimID", "MemberID", "ProviderID", "ClaimDate", "ServiceDate", "Status", "Amount",
    "ICD10Codes", "CPTCodes", "SubmissionChannel", "Notes", "IngestTimeStamp",
]
STREAM_PAYLOAD_DDL = (
    "ClaimID string, MemberID string, ProviderID string, ClaimDate string, "
    "Status string, Amount double, ICD10Codes string, CPTCodes string"
)
PROVIDER_COLUMNS = ["ProviderID", "TIN", "Name", "IsActive", "Specialties", "Locations"]


# ---------------------------------------------------------------- transforms
def clean_claims_batch(raw: DataFrame) -> DataFrame:
    """Clean a text-typed batch claims load; other columns pass through unchanged."""
    return raw.withColumns(
        {
            "ClaimDate": strict_date("ClaimDate"),
            "ServiceDate": strict_date("ServiceDate"),
            "Status": letters_or_na("Status"),
            "Amount": amount_or_zero("Amount"),
            "IngestTimeStamp": iso_utc_timestamp("IngestTimeStamp"),
        }
    )


def clean_claims_stream(df: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Clean streamed claim lines and stamp ``UpdateDate``; stateless, so it runs per micro-batch."""
    load_date = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    return df.select(*CLAIM_CORE).withColumns(
        {
            "ClaimDate": strict_date("ClaimDate"),
            "Status": letters_or_na("Status"),
            "Amount": F.coalesce(F.col("Amount"), F.lit(0.0)),
            "UpdateDate": load_date,
        }
    )


def members_as_loaded(raw: DataFrame) -> DataFrame:
    """Member roster with the types a headered CSV load infers: EnrollDate is a date."""
    return raw.withColumn("EnrollDate", strict_date("EnrollDate"))


def providers_as_loaded(raw: DataFrame) -> DataFrame:
    """Provider documents in their canonical column order, extra fields kept after."""
    extra = [c for c in raw.columns if c not in PROVIDER_COLUMNS]
    return raw.select(*PROVIDER_COLUMNS, *extra)


# ------------------------------------------------- bronze from raw tables
def bronze_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze batch claims after one load of the raw claims file."""
    return clean_claims_batch(read_raw(spark, data_dir, "claim_submissions"))


def bronze_claims_stream(spark: SparkSession, data_dir: str, as_of: dt.date | str = "2024-12-31") -> DataFrame:
    """The bronze stream table after every delivered line was ingested once."""
    return clean_claims_stream(read_raw(spark, data_dir, "claim_feed"), as_of)


def bronze_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return members_as_loaded(read_raw(spark, data_dir, "member_roster"))


def bronze_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    return providers_as_loaded(read_raw(spark, data_dir, "provider_directory"))


def bronze_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "diagnosis_catalog")


# ------------------------------------------------------------ file loaders
def load_members(lake: Lakehouse, csv_path: str) -> DataFrame:
    """Full refresh of ``bronze.members`` from a headered CSV, keeping earlier columns."""
    df = scan_csv_inferred(lake.spark, csv_path)
    lake.create_schema("bronze")
    return lake.overwrite(df, "bronze", "members")


def load_diagnosis(lake: Lakehouse, csv_path: str) -> DataFrame:
    """Full refresh of ``bronze.diagnosis`` from a headered CSV."""
    df = scan_csv_inferred(lake.spark, csv_path)
    return lake.overwrite(df, "bronze", "diagnosis")


def load_providers(lake: Lakehouse, json_path: str) -> DataFrame:
    """Write the provider directory's documents to the bronze folder and register the table.

    The table is re-registered over the folder on every run, so a rerun's
    readers always see the refreshed rows.
    """
    df = providers_as_loaded(scan_json_multiline(lake.spark, json_path))
    return lake.overwrite(df, "bronze", "providers")


def load_claims_batch(lake: Lakehouse, csv_path: str) -> DataFrame:
    """Read a claims CSV as text, clean it and append it to ``bronze.claims``."""
    raw = scan_csv_strings(lake.spark, csv_path)
    return lake.append(clean_claims_batch(raw), "bronze", "claims")


# ---------------------------------------------------------- reference SQL
# DuckDB statements stating the same cleaning over the raw tables; tests
# compare the Spark plans with them.
BRONZE_CLAIMS_SQL = r"""
SELECT ClaimID, MemberID, ProviderID,
  CASE WHEN regexp_full_match(ClaimDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(ClaimDate, '%Y-%m-%d') AS DATE) END AS ClaimDate,
  CASE WHEN regexp_full_match(ServiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(ServiceDate, '%Y-%m-%d') AS DATE) END AS ServiceDate,
  CASE WHEN regexp_full_match(Status, '[A-Za-z]+') THEN Status ELSE 'N/A' END AS Status,
  coalesce(CASE WHEN regexp_full_match(Amount, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN TRY_CAST(trim(Amount, ' ') AS DOUBLE) END, 0.0) AS Amount,
  ICD10Codes, CPTCodes, SubmissionChannel, Notes,
  CASE WHEN regexp_full_match(IngestTimeStamp,
         '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?')
       THEN timezone('UTC', try_strptime(replace(replace(IngestTimeStamp, 'T', ' '), 'Z', ''),
                         ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f'])) END AS IngestTimeStamp
FROM claim_submissions
"""

BRONZE_STREAM_SQL = r"""
SELECT ClaimID, MemberID, ProviderID,
  CASE WHEN regexp_full_match(ClaimDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(ClaimDate, '%Y-%m-%d') AS DATE) END AS ClaimDate,
  CASE WHEN regexp_full_match(Status, '[A-Za-z]+') THEN Status ELSE 'N/A' END AS Status,
  coalesce(Amount, 0.0) AS Amount, ICD10Codes, CPTCodes
FROM claim_feed
"""

INGEST_CLAIMS_BATCH_SQL = BRONZE_CLAIMS_SQL

INGEST_DIAGNOSIS_SQL = "SELECT Code, Description FROM diagnosis_catalog"

INGEST_MEMBERS_SQL = """
SELECT MemberID, Name, DateOfBirth, Gender, PlanType, State,
       CAST(EnrollDate AS DATE) AS EnrollDate, Email
FROM member_roster
"""

INGEST_PROVIDERS_SQL = "SELECT ProviderID, TIN, Name, IsActive, Specialties, Locations FROM provider_directory"
