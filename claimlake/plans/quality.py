"""Data-quality jobs: parse audits, quarantine, orphan references and conflicts.

These surface what the cleaning rules had to replace or what the reference
tables cannot resolve, so data stewards can fix the sources. Every check is
one pass of conditional aggregates or an anti-join; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.cleansing import (
    blank_or_null,
    iso_utc_timestamp,
    letters_or_na,
    parse_amount,
    strict_date,
    trim_spaces,
)
from claimlake.operators.columns import trim_string_columns
from claimlake.plans import bronze, silver
from claimlake.plans.bronze import BATCH_CLAIM_COLUMNS
from claimlake.sources.catalog import Lakehouse, ensure_checkpoint_dir
from claimlake.sources.raw import read_raw

AUDITED_COLUMNS = ["ClaimDate", "ServiceDate", "Status", "Amount", "IngestTimeStamp"]


# ----------------------------------------------------------- parse audit
def parse_audit(raw: DataFrame) -> DataFrame:
    """Per cleaned column: rows, NULL inputs, values cleaning replaced, and accepted values."""
    rejected = {
        "ClaimDate": strict_date("ClaimDate").isNull(),
        "ServiceDate": strict_date("ServiceDate").isNull(),
        "Status": letters_or_na("Status") != F.col("Status"),
        "Amount": parse_amount("Amount").isNull(),
        "IngestTimeStamp": iso_utc_timestamp("IngestTimeStamp").isNull(),
    }
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in AUDITED_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        aggs.append(F.count_if(F.col(c).isNotNull() & rejected[c]).alias(f"{c}__rejected"))
    wide = raw.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__null`, `{c}__rejected`" for c in AUDITED_COLUMNS)
    long = wide.selectExpr("rows", f"stack({len(AUDITED_COLUMNS)}, {stack}) AS (column_name, null_in, rejected)")
    return long.select(
        "column_name", "rows", "null_in", "rejected",
        (F.col("rows") - F.col("null_in") - F.col("rejected")).alias("accepted"),
    )


def claims_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and replaced values per cleaned column of the batch claims file."""
    return parse_audit(read_raw(spark, data_dir, "claim_submissions"))


# ------------------------------------------------------------ quarantine
def with_reasons(raw: DataFrame) -> DataFrame:
    """Each raw claim row with the sorted list of reasons it is invalid."""
    reasons = F.array_sort(
        F.array_compact(
            F.array(
                F.when(blank_or_null("MemberID"), F.lit("missing_member")),
                F.when(blank_or_null("ProviderID"), F.lit("missing_provider")),
                F.when(strict_date("ClaimDate").isNull(), F.lit("bad_claim_date")),
                F.when(parse_amount("Amount").isNull(), F.lit("bad_amount")),
                F.when(blank_or_null("ICD10Codes", ";"), F.lit("missing_diagnosis")),
                F.when(blank_or_null("CPTCodes", ";"), F.lit("missing_procedure")),
            )
        )
    )
    return raw.withColumn("reasons", reasons).withColumn("is_valid", F.size("reasons") == 0)


def quarantine(lake: Lakehouse, raw: DataFrame) -> DataFrame:
    """Write valid rows to bronze claims and invalid ones, with reasons, to a quarantine table.

    The split is computed once and checkpointed, so both writes see the same
    rows and no row is dropped silently. Returns one row per input row.
    """
    ensure_checkpoint_dir(lake.spark)
    flagged = with_reasons(raw).checkpoint(eager=True)
    valid = flagged.filter("is_valid").select(*raw.columns)
    lake.append(bronze.clean_claims_batch(valid), "bronze", "claims")
    lake.replace(flagged.filter(~F.col("is_valid")), "bronze", "claims_quarantine")
    return flagged.select("ClaimID", "is_valid", "reasons")


def quarantine_invalid_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split batch claims into valid rows and a quarantine of invalid rows with reasons."""
    lake = Lakehouse.create(spark, "quarantine")
    return quarantine(lake, read_raw(spark, data_dir, "claim_submissions"))


# ------------------------------------------------------ orphan references
def orphans(lines: DataFrame, members: DataFrame, providers: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """Lines whose member, provider or diagnosis has no exact match (NULL never matches)."""
    def missing(kind: str, col: str, dim: DataFrame, key: str) -> DataFrame:
        d = dim.select(F.col(key).alias(col)).filter(F.col(col).isNotNull())
        return lines.select("ClaimID", "ICD10Codes", col).join(d, col, "left_anti").select(
            "ClaimID", "ICD10Codes", F.lit(kind).alias("ref_kind"), F.col(col).alias("ref_value")
        )

    return (
        missing("member", "MemberID", members, "MemberID")
        .unionByName(missing("provider", "ProviderID", providers, "ProviderID"))
        .unionByName(
            lines.select("ClaimID", "ICD10Codes")
            .join(diagnosis.select(F.col("Code").alias("ICD10Codes")), "ICD10Codes", "left_anti")
            .select("ClaimID", "ICD10Codes", F.lit("diagnosis").alias("ref_kind"),
                    F.col("ICD10Codes").alias("ref_value"))
        )
    )


def orphan_claim_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim lines whose member, provider or diagnosis code is not in the cleaned references."""
    return orphans(
        silver.silver_claim_lines(spark, data_dir),
        silver.silver_members(spark, data_dir),
        silver.silver_providers(spark, data_dir),
        silver.silver_diagnosis(spark, data_dir),
    )


# --------------------------------------------------- reference conflicts
def description_conflicts(diagnosis: DataFrame) -> DataFrame:
    t = trim_string_columns(diagnosis.select("Code", "Description"))
    return (
        t.groupBy("Code")
        .agg(
            F.count_distinct("Description").alias("n_descriptions"),
            F.array_sort(F.collect_set("Description")).alias("descriptions"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .filter(F.col("n_descriptions") > 1)
    )


def diagnosis_description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis codes whose source rows give conflicting descriptions."""
    return description_conflicts(read_raw(spark, data_dir, "diagnosis_catalog"))


def member_record_conflicts(roster: DataFrame) -> DataFrame:
    t = trim_string_columns(roster).filter(F.col("MemberID").isNotNull())
    row = F.struct(*[F.col(c) for c in t.columns])
    return (
        t.groupBy("MemberID")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(row).alias("n_distinct"),
            F.array_sort(F.collect_set("Name")).alias("names"),
        )
        .filter(F.col("n_distinct") > 1)
    )


def duplicate_member_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member ids that occur in several differing roster records."""
    return member_record_conflicts(read_raw(spark, data_dir, "member_roster"))


# ------------------------------------------------------- resubmissions
def resubmissions(claims: DataFrame) -> DataFrame:
    """Claims with several distinct versions: first and latest status and amount.

    Versions are ordered by IngestTimeStamp (NULL oldest), then Status,
    Amount and the other columns; first and last come from one aggregation
    with ``min_by`` / ``max_by`` on that ordering, combined map-side.
    """
    c = claims.select(*BATCH_CLAIM_COLUMNS).withColumn("ClaimID", trim_spaces("ClaimID")).distinct()
    others = [x for x in BATCH_CLAIM_COLUMNS if x not in ("ClaimID", "IngestTimeStamp", "Status", "Amount")]
    key_parts = [F.col("IngestTimeStamp").isNotNull(), F.col("IngestTimeStamp")]
    for x in ["Status", "Amount", *others]:
        key_parts += [F.col(x).isNull(), F.col(x)]
    key = F.struct(*key_parts)
    payload = F.struct("Status", "Amount")
    agg = c.groupBy("ClaimID").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by(payload, key).alias("first"),
        F.max_by(payload, key).alias("last"),
    )
    return agg.filter(F.col("versions") > 1).select(
        "ClaimID", "versions",
        F.col("first.Status").alias("first_status"), F.col("first.Amount").alias("first_amount"),
        F.col("last.Status").alias("last_status"), F.col("last.Amount").alias("last_amount"),
        (F.col("last.Amount") - F.col("first.Amount")).alias("amount_change"),
    )


def claim_resubmission_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims submitted in several versions, with their first and latest status and amount."""
    return resubmissions(bronze.bronze_claims(spark, data_dir))


# -------------------------------------------------------- cross source
def cross_source(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Claims present in both the batch file and the stream, compared side by side."""
    def side(df: DataFrame) -> DataFrame:
        return df.select(trim_spaces("ClaimID").alias("ClaimID"), trim_spaces("MemberID").alias("MemberID"),
                         "Amount").filter(F.col("ClaimID").isNotNull())

    b, s = side(batch), side(stream)
    bagg = b.groupBy("ClaimID").agg(F.count(F.lit(1)).alias("batch_rows"), F.min("Amount").alias("batch_min_amount"))
    sagg = s.groupBy("ClaimID").agg(F.count(F.lit(1)).alias("stream_rows"),
                                    F.min("Amount").alias("stream_min_amount"))
    shared = (
        b.select("ClaimID", "MemberID").filter(F.col("MemberID").isNotNull()).distinct()
        .join(s.select("ClaimID", "MemberID").distinct(), ["ClaimID", "MemberID"], "inner")
        .select("ClaimID").distinct().withColumn("same_member", F.lit(True))
    )
    return (
        bagg.join(sagg, "ClaimID", "inner")
        .join(shared, "ClaimID", "left")
        .select("ClaimID", "batch_rows", "stream_rows", "batch_min_amount", "stream_min_amount",
                F.coalesce("same_member", F.lit(False)).alias("same_member"))
    )


def cross_source_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims that arrived both in the batch file and in the claims stream."""
    return cross_source(bronze.bronze_claims(spark, data_dir), bronze.bronze_claims_stream(spark, data_dir))


# ---------------------------------------------------------- reference SQL
_AMOUNT_RE = r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *"
_DATE_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TS_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?"


def _bad_date(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match({c}, '{_DATE_RE}') "
            f"THEN try_strptime({c}, '%Y-%m-%d') END) IS NULL")


CLAIMS_PARSE_AUDIT_SQL = f"""
WITH r AS (
  SELECT
    count(*) AS rows,
    count(*) FILTER (WHERE ClaimDate IS NULL) AS cd_n,
    count(*) FILTER (WHERE ClaimDate IS NOT NULL AND {_bad_date('ClaimDate')}) AS cd_r,
    count(*) FILTER (WHERE ServiceDate IS NULL) AS sd_n,
    count(*) FILTER (WHERE ServiceDate IS NOT NULL AND {_bad_date('ServiceDate')}) AS sd_r,
    count(*) FILTER (WHERE Status IS NULL) AS st_n,
    count(*) FILTER (WHERE Status IS NOT NULL AND NOT regexp_full_match(Status, '[A-Za-z]+')) AS st_r,
    count(*) FILTER (WHERE Amount IS NULL) AS am_n,
    count(*) FILTER (WHERE Amount IS NOT NULL AND NOT (regexp_full_match(Amount, '{_AMOUNT_RE}')
                     AND TRY_CAST(trim(Amount, ' ') AS DOUBLE) IS NOT NULL)) AS am_r,
    count(*) FILTER (WHERE IngestTimeStamp IS NULL) AS ts_n,
    count(*) FILTER (WHERE IngestTimeStamp IS NOT NULL AND (CASE WHEN regexp_full_match(IngestTimeStamp, '{_TS_RE}')
       THEN try_strptime(replace(replace(IngestTimeStamp, 'T', ' '), 'Z', ''),
                         ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']) END) IS NULL) AS ts_r
  FROM claim_submissions),
u AS (
  SELECT 'ClaimDate' AS column_name, rows, cd_n AS null_in, cd_r AS rejected FROM r UNION ALL
  SELECT 'ServiceDate', rows, sd_n, sd_r FROM r UNION ALL
  SELECT 'Status', rows, st_n, st_r FROM r UNION ALL
  SELECT 'Amount', rows, am_n, am_r FROM r UNION ALL
  SELECT 'IngestTimeStamp', rows, ts_n, ts_r FROM r)
SELECT column_name, CAST(rows AS BIGINT) AS rows, CAST(null_in AS BIGINT) AS null_in,
       CAST(rejected AS BIGINT) AS rejected, CAST(rows - null_in - rejected AS BIGINT) AS accepted
FROM u
"""

QUARANTINE_INVALID_CLAIMS_SQL = f"""
SELECT ClaimID, len(reasons) = 0 AS is_valid, reasons FROM (
  SELECT ClaimID, list_sort(list_filter([
    CASE WHEN MemberID IS NULL OR regexp_full_match(MemberID, ' *') THEN 'missing_member' END,
    CASE WHEN ProviderID IS NULL OR regexp_full_match(ProviderID, ' *') THEN 'missing_provider' END,
    CASE WHEN {_bad_date('ClaimDate')} THEN 'bad_claim_date' END,
    CASE WHEN Amount IS NULL OR NOT (regexp_full_match(Amount, '{_AMOUNT_RE}')
              AND TRY_CAST(trim(Amount, ' ') AS DOUBLE) IS NOT NULL) THEN 'bad_amount' END,
    CASE WHEN ICD10Codes IS NULL OR regexp_full_match(ICD10Codes, '[ ;]*') THEN 'missing_diagnosis' END,
    CASE WHEN CPTCodes IS NULL OR regexp_full_match(CPTCodes, '[ ;]*') THEN 'missing_procedure' END
  ], lambda x: x IS NOT NULL)) AS reasons
  FROM claim_submissions)
"""

ORPHAN_CLAIM_REFERENCES_SQL = f"""
WITH l AS ({silver.CLAIM_LINES_SQL}), m AS ({silver.CLEAN_MEMBERS_SQL}), p AS ({silver.CLEAN_PROVIDERS_SQL}),
d AS ({silver.CLEAN_DIAGNOSIS_SQL})
SELECT ClaimID, ICD10Codes, 'member' AS ref_kind, MemberID AS ref_value FROM l
  WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.MemberID = l.MemberID)
UNION ALL
SELECT ClaimID, ICD10Codes, 'provider', ProviderID FROM l
  WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.ProviderID = l.ProviderID)
UNION ALL
SELECT ClaimID, ICD10Codes, 'diagnosis', ICD10Codes FROM l
  WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.Code = l.ICD10Codes)
"""

DIAGNOSIS_DESCRIPTION_CONFLICTS_SQL = """
WITH t AS (SELECT trim(Code, ' ') AS Code, trim(Description, ' ') AS Description FROM diagnosis_catalog)
SELECT Code, CAST(count(DISTINCT Description) AS BIGINT) AS n_descriptions,
       list_sort(list_distinct(list(Description))) AS descriptions, CAST(count(*) AS BIGINT) AS n_rows
FROM t GROUP BY Code HAVING count(DISTINCT Description) > 1
"""

DUPLICATE_MEMBER_RECORDS_SQL = """
WITH t AS (SELECT trim(MemberID, ' ') AS MemberID, trim(Name, ' ') AS Name, trim(DateOfBirth, ' ') AS DateOfBirth,
                  trim(Gender, ' ') AS Gender, trim(PlanType, ' ') AS PlanType, trim(State, ' ') AS State,
                  trim(EnrollDate, ' ') AS EnrollDate, trim(Email, ' ') AS Email FROM member_roster)
SELECT MemberID, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (Name, DateOfBirth, Gender, PlanType, State, EnrollDate, Email)) AS BIGINT) AS n_distinct,
       list_sort(list_distinct(list(Name))) AS names
FROM t WHERE MemberID IS NOT NULL GROUP BY MemberID
HAVING count(DISTINCT (Name, DateOfBirth, Gender, PlanType, State, EnrollDate, Email)) > 1
"""

CLAIM_RESUBMISSION_CHANGES_SQL = f"""
WITH c AS (SELECT DISTINCT trim(ClaimID, ' ') AS ClaimID, * EXCLUDE (ClaimID) FROM ({bronze.BRONZE_CLAIMS_SQL})),
o AS (SELECT *, row_number() OVER w AS rk, count(*) OVER (PARTITION BY ClaimID) AS versions FROM c
      WINDOW w AS (PARTITION BY ClaimID ORDER BY IngestTimeStamp ASC NULLS FIRST, Status ASC NULLS LAST,
        Amount ASC NULLS LAST, MemberID ASC NULLS LAST, ProviderID ASC NULLS LAST, ClaimDate ASC NULLS LAST,
        ServiceDate ASC NULLS LAST, ICD10Codes ASC NULLS LAST, CPTCodes ASC NULLS LAST,
        SubmissionChannel ASC NULLS LAST, Notes ASC NULLS LAST))
SELECT f.ClaimID, CAST(f.versions AS BIGINT) AS versions, f.Status AS first_status, f.Amount AS first_amount,
       l.Status AS last_status, l.Amount AS last_amount, l.Amount - f.Amount AS amount_change
FROM o f JOIN o l ON f.ClaimID = l.ClaimID AND f.rk = 1 AND l.rk = l.versions
WHERE f.versions > 1
"""

CROSS_SOURCE_CLAIMS_SQL = f"""
WITH b AS (SELECT trim(ClaimID, ' ') AS ClaimID, trim(MemberID, ' ') AS MemberID, Amount
           FROM ({bronze.BRONZE_CLAIMS_SQL}) WHERE ClaimID IS NOT NULL),
s AS (SELECT trim(ClaimID, ' ') AS ClaimID, trim(MemberID, ' ') AS MemberID, Amount
      FROM ({bronze.BRONZE_STREAM_SQL}) WHERE ClaimID IS NOT NULL),
ba AS (SELECT ClaimID, count(*) AS batch_rows, min(Amount) AS batch_min_amount FROM b GROUP BY ClaimID),
sa AS (SELECT ClaimID, count(*) AS stream_rows, min(Amount) AS stream_min_amount FROM s GROUP BY ClaimID)
SELECT ba.ClaimID, CAST(batch_rows AS BIGINT) AS batch_rows, CAST(stream_rows AS BIGINT) AS stream_rows,
       batch_min_amount, stream_min_amount,
       EXISTS (SELECT 1 FROM b JOIN s ON b.ClaimID = s.ClaimID AND b.MemberID = s.MemberID
               WHERE b.ClaimID = ba.ClaimID) AS same_member
FROM ba JOIN sa ON ba.ClaimID = sa.ClaimID
"""
