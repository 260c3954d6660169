"""Gold layer: fraud flags per claim line, member compliance and provider KPIs.

``grain="line"`` (the default) counts every (claim, diagnosis) line, so a
claim with k diagnoses is counted and summed k times and, unless high value,
is flagged as a same-day duplicate of itself. ``grain="claim"`` counts each
claim once: same-day duplicates must be different claims and a claim's
amount is its smallest line amount.

Plans aggregate before looking up names (dimension keys are unique after
silver), and the same-day count is an aggregate joined back on a null-safe
key rather than a window, so a member holding a large share of lines is
pre-aggregated map-side and the join can be split by adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.operators.columns import fill_defaults
from claimlake.operators.rules import flag_first_match
from claimlake.plans import silver

HIGH_VALUE = "High Value Claim"
SAME_DAY = "Duplicate Claim Same Day"
NORMAL = "Normal"
FRAUD_COLUMNS = [
    "ClaimID", "MemberID", "MemberName", "ProviderID", "ProviderName", "ICD10Codes",
    "DiagnosisDescription", "Amount", "ClaimDate", "FraudFlag",
]


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def same_day_counts(lines: DataFrame, grain: str = "line") -> DataFrame:
    """Lines (or distinct claims) per (MemberID, ClaimDate); NULL is a value in both."""
    n = F.count(F.lit(1)) if grain == "line" else F.count_distinct("ClaimID")
    return lines.groupBy("MemberID", "ClaimDate").agg(n.alias("SameDayLines"))


def fraud_detection(
    lines: DataFrame,
    members: DataFrame,
    providers: DataFrame,
    diagnosis: DataFrame,
    threshold: float = 10000,
    grain: str = "line",
) -> DataFrame:
    """Every claim line with member, provider and diagnosis names and a fraud flag."""
    counted = _null_safe_join(lines, same_day_counts(lines, grain), ["MemberID", "ClaimDate"])
    m = members.select("MemberID", F.col("Name").alias("MemberName"))
    p = providers.select("ProviderID", F.col("Name").alias("ProviderName"))
    d = diagnosis.select(F.col("Code").alias("ICD10Codes"), F.col("Description").alias("DiagnosisDescription"))
    joined = counted.join(m, "MemberID", "left").join(p, "ProviderID", "left").join(d, "ICD10Codes", "left")
    flag = flag_first_match(
        [
            (F.col("Amount") > F.lit(threshold), HIGH_VALUE),
            (F.col("SameDayLines") > 1, SAME_DAY),
        ],
        NORMAL,
    )
    flagged = joined.withColumn("FraudFlag", flag)
    filled = fill_defaults(
        flagged,
        {"MemberName": "N/A", "ProviderName": "N/A", "ICD10Codes": "N/A", "DiagnosisDescription": "N/A",
         "Amount": 0.0},
    )
    return filled.select(*FRAUD_COLUMNS)


def compliance(lines: DataFrame, members: DataFrame, grain: str = "line") -> DataFrame:
    """Per member found in the lines: count, total and mean amount."""
    if grain == "line":
        agg = lines.groupBy("MemberID").agg(
            F.count(F.lit(1)).alias("ClaimCount"),
            F.sum("Amount").alias("TotalAmount"),
            F.avg("Amount").alias("AvgClaimAmount"),
        )
    else:
        per_claim = lines.groupBy("MemberID", "ClaimID").agg(F.min("Amount").alias("Amount"))
        agg = per_claim.groupBy("MemberID").agg(
            F.count(F.lit(1)).alias("ClaimCount"), F.sum("Amount").alias("TotalAmount")
        ).withColumn("AvgClaimAmount", F.col("TotalAmount") / F.col("ClaimCount"))
    m = members.select("MemberID", F.col("Name").alias("MemberName"))
    return agg.join(m, "MemberID", "left").select(
        "MemberID", "MemberName", "ClaimCount", "TotalAmount", "AvgClaimAmount"
    )


def provider_kpis(lines: DataFrame, providers: DataFrame, grain: str = "line") -> DataFrame:
    """Per provider found in the lines: count, mean and total amount, distinct members."""
    if grain == "line":
        agg = lines.groupBy("ProviderID").agg(
            F.count(F.lit(1)).alias("TotalClaims"),
            F.avg("Amount").alias("AvgClaim"),
            F.sum("Amount").alias("TotalRevenue"),
            F.count_distinct("MemberID").alias("UniqueMembers"),
        )
    else:
        per_claim = lines.groupBy("ProviderID", "ClaimID").agg(F.min("Amount").alias("Amount"))
        claims = per_claim.groupBy("ProviderID").agg(
            F.count(F.lit(1)).alias("TotalClaims"), F.sum("Amount").alias("TotalRevenue")
        )
        members = lines.groupBy("ProviderID").agg(F.count_distinct("MemberID").alias("UniqueMembers"))
        agg = _null_safe_join(claims, members, ["ProviderID"]).withColumn(
            "AvgClaim", F.col("TotalRevenue") / F.col("TotalClaims")
        )
    p = providers.select("ProviderID", F.col("Name").alias("ProviderName"))
    return agg.join(p, "ProviderID", "left").select(
        "ProviderID", "ProviderName", "TotalClaims", "AvgClaim", "TotalRevenue", "UniqueMembers"
    )


# -------------------------------------------------- gold from raw tables
def _inputs(spark: SparkSession, data_dir: str):
    return (
        silver.silver_claim_lines(spark, data_dir),
        silver.silver_members(spark, data_dir),
        silver.silver_providers(spark, data_dir),
        silver.silver_diagnosis(spark, data_dir),
    )


def fraud_detection_from_raw(spark: SparkSession, data_dir: str, grain: str = "line") -> DataFrame:
    lines, members, providers, diagnosis = _inputs(spark, data_dir)
    return fraud_detection(lines, members, providers, diagnosis, grain=grain)


def compliance_from_raw(spark: SparkSession, data_dir: str, grain: str = "line") -> DataFrame:
    return compliance(silver.silver_claim_lines(spark, data_dir), silver.silver_members(spark, data_dir), grain)


def provider_kpis_from_raw(spark: SparkSession, data_dir: str, grain: str = "line") -> DataFrame:
    return provider_kpis(
        silver.silver_claim_lines(spark, data_dir), silver.silver_providers(spark, data_dir), grain
    )


# ---------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables stating what each gold report holds.
# Silver keys are unique, so each name is a look-up in a map from key to name.
_LAYERS = f"""
lines AS ({silver.CLAIM_LINES_SQL}),
member_names AS (SELECT MemberID, Name AS MemberName FROM ({silver.CLEAN_MEMBERS_SQL}) WHERE MemberID IS NOT NULL),
provider_names AS (SELECT ProviderID, Name AS ProviderName FROM ({silver.CLEAN_PROVIDERS_SQL}) WHERE ProviderID IS NOT NULL),
code_texts AS (SELECT Code AS ICD10Codes, Description FROM ({silver.CLEAN_DIAGNOSIS_SQL}) WHERE Code IS NOT NULL)
"""


def _fraud_sql(counted: str) -> str:
    """``counted`` is what a member must have more than one of on a day."""
    return f"""
WITH {_LAYERS},
busy_days AS (SELECT MemberID AS who, ClaimDate AS day FROM lines GROUP BY ALL HAVING count({counted}) > 1),
named AS (FROM lines LEFT JOIN member_names USING (MemberID) LEFT JOIN provider_names USING (ProviderID)
          LEFT JOIN code_texts USING (ICD10Codes))
SELECT ClaimID, MemberID, ifnull(MemberName, 'N/A') AS MemberName, ProviderID,
       ifnull(ProviderName, 'N/A') AS ProviderName, ifnull(ICD10Codes, 'N/A') AS ICD10Codes,
       ifnull(Description, 'N/A') AS DiagnosisDescription, ifnull(Amount, 0) AS Amount, ClaimDate,
       if(ifnull(Amount, 0) > 10000, '{HIGH_VALUE}',
          if(EXISTS (FROM busy_days WHERE who IS NOT DISTINCT FROM MemberID AND day IS NOT DISTINCT FROM ClaimDate),
             '{SAME_DAY}', '{NORMAL}')) AS FraudFlag
FROM named
"""


FRAUD_DETECTION_SQL = _fraud_sql("*")
FRAUD_DETECTION_CLAIM_GRAIN_SQL = _fraud_sql("DISTINCT ClaimID")


def _report_sql(key: str, names: str, columns: str, source: str = "lines") -> str:
    """Totals per key of ``source``, then the key's name."""
    return f"""
WITH {_LAYERS},
claims AS (SELECT MemberID, ProviderID, ClaimID, Amount FROM lines),
member_claims AS (SELECT MemberID, ClaimID, min(Amount) AS Amount FROM lines GROUP BY ALL),
provider_claims AS (SELECT ProviderID, ClaimID, min(Amount) AS Amount, list(DISTINCT MemberID) AS seen FROM lines GROUP BY ALL),
totals AS (SELECT {key}, count(*)::BIGINT AS n, sum(Amount) AS total, {columns} FROM {source} GROUP BY {key})
FROM totals LEFT JOIN {names} USING ({key})
"""


def _compliance_sql(source: str, mean: str) -> str:
    inner = _report_sql("MemberID", "member_names", f"{mean} AS mean", source)
    return f"SELECT MemberID, MemberName, n AS ClaimCount, total AS TotalAmount, mean AS AvgClaimAmount FROM ({inner})"


def _kpis_sql(source: str, mean: str, members: str) -> str:
    inner = _report_sql("ProviderID", "provider_names", f"{mean} AS mean, {members}::BIGINT AS members", source)
    return (
        "SELECT ProviderID, ProviderName, n AS TotalClaims, mean AS AvgClaim, total AS TotalRevenue, "
        f"members AS UniqueMembers FROM ({inner})"
    )


MEMBER_COMPLIANCE_SQL = _compliance_sql("claims", "avg(Amount)")
MEMBER_COMPLIANCE_CLAIM_GRAIN_SQL = _compliance_sql("member_claims", "sum(Amount) / count(*)")
PROVIDER_KPIS_SQL = _kpis_sql("claims", "avg(Amount)", "count(DISTINCT MemberID)")
PROVIDER_KPIS_CLAIM_GRAIN_SQL = _kpis_sql(
    "provider_claims", "sum(Amount) / count(*)", "len(list_distinct(flatten(list(seen))))"
)
