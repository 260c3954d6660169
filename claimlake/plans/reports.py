"""Analytic reports over the latest version of every claim.

Each report has a pure transform (DataFrames in, DataFrame out) and an entry
point of ``(spark, data_dir)`` that reads the raw tables and builds the plan.
All inputs are the whole tables; aggregates are map-side combined before any
shuffle, range conditions are turned into equi-joins on bucketed keys, and
scalars (grand totals) are planned as scalar subqueries, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlake.functions.cleansing import claim_month, strict_date, trim_spaces, utc_date
from claimlake.operators.dedup import asc, desc, keep_first
from claimlake.operators.ordered import lag_in_order
from claimlake.operators.stats import nearest_rank_quantiles
from claimlake.plans import gold, silver
from claimlake.plans.claims import REPORT_CLAIMS_SQL as _RC
from claimlake.plans.claims import report_claims_from_raw
from claimlake.sources.catalog import ensure_checkpoint_dir
from claimlake.sources.raw import read_raw

STATUS_COLUMNS = [
    ("paid", "paid"), ("denied", "denied"), ("pending", "pending"), ("approved", "approved"),
    ("in_review", "in review"), ("rejected", "rejected"),
]
AGE_BANDS = [(0, 17, "0-17"), (18, 34, "18-34"), (35, 49, "35-49"), (50, 64, "50-64")]


def _tokens(c: str) -> F.Column:
    """Distinct trimmed, non-empty tokens of a ';'-list (case kept)."""
    parts = F.transform(F.split(F.col(c), ";", -1), lambda t: F.trim(t))
    return F.array_distinct(F.filter(parts, lambda t: t != F.lit("")))


# ---------------------------------------------------------------- monthly
def monthly_member_claims(claims: DataFrame) -> DataFrame:
    return (
        claims.filter(F.col("MemberID").isNotNull() & F.col("ClaimDate").isNotNull())
        .groupBy("MemberID", claim_month("ClaimDate").alias("ClaimMonth"))
        .agg(F.count(F.lit(1)).alias("claims"), F.sum("Amount").alias("total_amount"))
    )


def member_monthly_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member and claim month: number of claims and total claimed amount."""
    return monthly_member_claims(report_claims_from_raw(spark, data_dir))


def monthly_revenue_growth(claims: DataFrame) -> DataFrame:
    """Revenue per provider and month with the previous calendar month's revenue.

    The previous month is found by an equi-join on (provider, month - 1) of the
    monthly aggregate, so a gap month yields NULL and no per-provider window
    over all claims is needed.
    """
    monthly = (
        claims.filter(F.col("ProviderID").isNotNull() & F.col("ClaimDate").isNotNull())
        .groupBy("ProviderID", F.trunc("ClaimDate", "month").alias("m"))
        .agg(F.sum("Amount").alias("revenue"))
    )
    prev = monthly.select("ProviderID", F.add_months("m", 1).alias("m"), F.col("revenue").alias("prev_revenue"))
    out = monthly.join(prev, ["ProviderID", "m"], "left")
    growth = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
        (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue"),
    )
    return out.select(
        "ProviderID", claim_month("m").alias("ClaimMonth"), "revenue", "prev_revenue", growth.alias("growth")
    )


def provider_monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider and month: revenue and its change from the previous calendar month."""
    return monthly_revenue_growth(report_claims_from_raw(spark, data_dir))


# ------------------------------------------------------- member timelines
def claim_gaps(claims: DataFrame) -> DataFrame:
    """Per claim, the member's previous claim (by date, then id) and the days since it.

    Uses :func:`lag_in_order`, which spreads a member with very many claims
    over several tasks instead of one window partition.
    """
    c = claims.filter(F.col("MemberID").isNotNull() & F.col("ClaimDate").isNotNull()).select(
        "ClaimID", "MemberID", "ClaimDate"
    )
    lagged = lag_in_order(c, ["MemberID"], ["ClaimDate", "ClaimID"], ["ClaimID", "ClaimDate"])
    return lagged.select(
        "ClaimID", "MemberID", "ClaimDate",
        F.col("prev_ClaimID").alias("prev_claim_id"),
        F.datediff("ClaimDate", "prev_ClaimDate").alias("days_since_prev"),
    )


def member_claim_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each claim, the days since the same member's previous claim."""
    return claim_gaps(report_claims_from_raw(spark, data_dir))


def rolling_30d(claims: DataFrame, days: int = 30) -> DataFrame:
    """Per claim, the member's claim count and amount over the ``days`` ending on its date.

    Claims are first reduced to one row per (member, day), combined
    map-side; a range window of ``days`` days over those daily rows gives
    each day's trailing totals, which are joined back to the claims. The
    window's groups hold at most one row per distinct date, so even a member
    with a large share of all claims stays a small group.
    """
    c = claims.filter(F.col("MemberID").isNotNull() & F.col("ClaimDate").isNotNull())
    daily = c.groupBy("MemberID", "ClaimDate").agg(F.count(F.lit(1)).alias("n"), F.sum("Amount").alias("amt"))
    w = (
        Window.partitionBy("MemberID")
        .orderBy(F.unix_date("ClaimDate"))
        .rangeBetween(-(days - 1), 0)
    )
    windows = daily.select(
        "MemberID", "ClaimDate",
        F.sum("n").over(w).alias("claims_30d"),
        F.sum("amt").over(w).alias("amount_30d"),
    )
    return c.select("ClaimID", "MemberID", "ClaimDate").join(windows, ["MemberID", "ClaimDate"], "inner").select(
        "ClaimID", "MemberID", "ClaimDate", "claims_30d", "amount_30d"
    )


def member_rolling_30d_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each claim, the member's claim count and amount over the 30 days ending on its date."""
    return rolling_30d(report_claims_from_raw(spark, data_dir))


# --------------------------------------------------------- code frequency
def coded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim lines with trimmed tokens, the empty diagnosis left out."""
    lines = silver.silver_claim_lines(spark, data_dir, trim_tokens=True)
    return lines.filter(F.col("ICD10Codes") != F.lit(""))


def code_frequency(lines: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """Claims, members and amount per diagnosis code.

    Claim lines are unique per (ClaimID, code), so counting lines counts
    distinct claims; only the member count needs a distinct aggregate.
    """
    agg = lines.groupBy("ICD10Codes").agg(
        F.count(F.lit(1)).alias("n_claims"),
        F.count_distinct("MemberID").alias("n_members"),
        F.sum("Amount").alias("total_amount"),
    )
    d = diagnosis.select(F.col("Code").alias("ICD10Codes"), F.col("Description").alias("description"))
    return agg.join(d, "ICD10Codes", "left").select(
        "ICD10Codes", "description", "n_claims", "n_members", "total_amount"
    )


def diagnosis_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per diagnosis code: claims, members and amount involved, with its description."""
    return code_frequency(coded_lines(spark, data_dir), silver.silver_diagnosis(spark, data_dir))


def procedure_counts(claims: DataFrame) -> DataFrame:
    return (
        claims.select("Amount", F.explode(_tokens("CPTCodes")).alias("CPTCode"))
        .groupBy("CPTCode")
        .agg(F.count(F.lit(1)).alias("n_claims"), F.sum("Amount").alias("total_amount"))
    )


def procedure_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per procedure code: number of claims and their total amount."""
    return procedure_counts(report_claims_from_raw(spark, data_dir))


def code_cooccurrence(claims: DataFrame) -> DataFrame:
    """Claims per (diagnosis, procedure) pair and its support among coded claims."""
    coded = claims.select(_tokens("ICD10Codes").alias("dx"), _tokens("CPTCodes").alias("px")).filter(
        (F.size("dx") > 0) & (F.size("px") > 0)
    )
    total = coded.select(F.count(F.lit(1))).scalar()
    pairs = coded.select(F.explode("dx").alias("ICD10Code"), "px").select(
        "ICD10Code", F.explode("px").alias("CPTCode")
    )
    return (
        pairs.groupBy("ICD10Code", "CPTCode")
        .agg(F.count(F.lit(1)).alias("n_claims"))
        .withColumn("support", F.col("n_claims") / total)
    )


def diagnosis_procedure_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each diagnosis code and procedure code appear on the same claim."""
    return code_cooccurrence(report_claims_from_raw(spark, data_dir))


# ------------------------------------------------------------- dimensions
def revenue_by_specialty(claims: DataFrame, providers: DataFrame) -> DataFrame:
    specs = (
        silver.provider_specialties(providers)
        .select("ProviderID", F.lower(trim_spaces("Specialty")).alias("specialty"))
        .distinct()
    )
    joined = claims.select("ClaimID", "ProviderID", "Amount").join(specs, "ProviderID", "left")
    return joined.groupBy("specialty").agg(
        F.count(F.lit(1)).alias("n_claims"),
        F.sum("Amount").alias("total_amount"),
        F.count_distinct("ProviderID").alias("n_providers"),
    )


def specialty_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims and revenue per provider specialty (trimmed, lower-cased)."""
    return revenue_by_specialty(report_claims_from_raw(spark, data_dir), silver.silver_providers(spark, data_dir))


def claims_by_state(claims: DataFrame, members: DataFrame) -> DataFrame:
    m = members.select("MemberID", "State")
    return (
        claims.select("MemberID", "Amount")
        .join(m, "MemberID", "left")
        .groupBy("State")
        .agg(
            F.count(F.lit(1)).alias("n_claims"),
            F.sum("Amount").alias("total_amount"),
            F.count_distinct("MemberID").alias("n_members"),
        )
    )


def state_claim_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims, amount and members per member home state."""
    return claims_by_state(report_claims_from_raw(spark, data_dir), silver.silver_members(spark, data_dir))


def status_mix(claims: DataFrame) -> DataFrame:
    s = F.lower(trim_spaces("Status"))
    known = [F.count_if(s == F.lit(v)).alias(name) for name, v in STATUS_COLUMNS]
    out = (
        claims.filter(F.col("ClaimDate").isNotNull())
        .groupBy(claim_month("ClaimDate").alias("ClaimMonth"))
        .agg(*known, F.count(F.lit(1)).alias("total"))
    )
    other = F.col("total")
    for name, _ in STATUS_COLUMNS:
        other = other - F.col(name)
    return out.select("ClaimMonth", *[name for name, _ in STATUS_COLUMNS], other.alias("other"), "total")


def status_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts of claims by normalised status, one column per status."""
    return status_mix(report_claims_from_raw(spark, data_dir))


def channel_status(claims: DataFrame) -> DataFrame:
    """Counts and amounts by (channel, status), channel subtotals and a grand total (ROLLUP)."""
    return (
        claims.rollup("SubmissionChannel", "Status")
        .agg(
            (F.grouping("SubmissionChannel") + F.grouping("Status")).cast("int").alias("level"),
            F.count(F.lit(1)).alias("n_claims"),
            F.sum("Amount").alias("total_amount"),
        )
        .select("level", "SubmissionChannel", "Status", "n_claims", "total_amount")
    )


def channel_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim counts and amounts by channel and status with subtotals and a grand total."""
    return channel_status(report_claims_from_raw(spark, data_dir))


def processing_lag(claims: DataFrame) -> DataFrame:
    """Per claim month: claims and nearest-rank median / p90 of submit and ingest lags.

    Claims are counted once per month and pair of lags; both lags' quantiles
    come from this small table.
    """
    ensure_checkpoint_dir(claims.sparkSession)
    c = claims.filter(F.col("ClaimDate").isNotNull()).groupBy(
        claim_month("ClaimDate").alias("ClaimMonth"),
        F.datediff("ClaimDate", "ServiceDate").alias("submit_lag"),
        F.datediff(utc_date("IngestTimeStamp"), "ClaimDate").alias("ingest_lag"),
    ).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    months = c.groupBy("ClaimMonth").agg(F.sum("n").alias("n_claims"))
    sub, ing = (
        nearest_rank_quantiles(c, ["ClaimMonth"], lag, ["0.5", "0.9"], [f"median_{lag}", f"p90_{lag}"], count_col="n").drop("n")
        for lag in ("submit_lag", "ingest_lag")
    )
    return (
        months.join(sub, "ClaimMonth", "left")
        .join(ing, "ClaimMonth", "left")
        .select(
            "ClaimMonth", "n_claims",
            F.col("median_submit_lag").cast("int").alias("median_submit_lag"),
            F.col("p90_submit_lag").cast("int").alias("p90_submit_lag"),
            F.col("median_ingest_lag").cast("int").alias("median_ingest_lag"),
            F.col("p90_ingest_lag").cast("int").alias("p90_ingest_lag"),
        )
    )


def claim_processing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per claim month: typical and slow delays from service to claim and claim to ingestion."""
    return processing_lag(report_claims_from_raw(spark, data_dir))


def claims_of_inactive_providers(claims: DataFrame, providers: DataFrame) -> DataFrame:
    p = providers.filter(F.col("IsActive") == F.lit(False)).select(
        "ProviderID", F.col("Name").alias("ProviderName")
    )
    return claims.join(p, "ProviderID", "inner").select(
        "ClaimID", "ProviderID", "ProviderName", "ClaimDate", "Status", "Amount"
    )


def inactive_provider_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims billed under providers marked inactive in the directory."""
    return claims_of_inactive_providers(
        report_claims_from_raw(spark, data_dir), silver.silver_providers(spark, data_dir)
    )


def near_duplicates(claims: DataFrame, max_days: int = 3) -> DataFrame:
    """Pairs of distinct claims with equal member, provider and amount at most ``max_days`` apart.

    Dates are cut into buckets of ``max_days + 1`` days; each claim is matched
    against its own and the next bucket, so the join is an equi-join on
    (member, provider, amount, bucket) and only nearby claims are ever paired.
    """
    width = max_days + 1
    c = claims.filter(
        F.col("MemberID").isNotNull() & F.col("ProviderID").isNotNull() & F.col("ClaimDate").isNotNull()
    ).select("ClaimID", "MemberID", "ProviderID", "Amount", "ClaimDate",
             F.floor(F.unix_date("ClaimDate") / width).alias("bucket"))
    a = c.select(
        F.col("ClaimID").alias("claim_a"), "MemberID", "ProviderID", "Amount",
        F.col("ClaimDate").alias("date_a"), "bucket",
    )
    b = c.select(
        F.col("ClaimID").alias("claim_b"), "MemberID", "ProviderID", "Amount",
        F.col("ClaimDate").alias("date_b"),
        F.explode(F.array(F.col("bucket") - 1, F.col("bucket"), F.col("bucket") + 1)).alias("bucket"),
    )
    days = F.abs(F.datediff("date_a", "date_b"))
    pairs = a.join(b, ["MemberID", "ProviderID", "Amount", "bucket"], "inner").filter(
        (F.col("claim_a") < F.col("claim_b")) & (days <= max_days)
    )
    # b is offered to its own and both neighbouring buckets and a sits in
    # exactly one, so every pair is met exactly once.
    return pairs.select(
        "claim_a", "claim_b", "MemberID", "ProviderID", "Amount", days.cast("int").alias("days_apart")
    )


def near_duplicate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of distinct claims by the same member at the same provider, same amount, within 3 days."""
    return near_duplicates(report_claims_from_raw(spark, data_dir))


def completed_years(birth: F.Column, on: F.Column) -> F.Column:
    """Whole years completed from ``birth`` to ``on``."""
    before_birthday = (F.month(on) < F.month(birth)) | (
        (F.month(on) == F.month(birth)) & (F.dayofmonth(on) < F.dayofmonth(birth))
    )
    return F.year(on) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)


def age_bands(claims: DataFrame, members: DataFrame) -> DataFrame:
    m = members.select("MemberID", strict_date("DateOfBirth").alias("dob"), F.lit(True).alias("known"))
    j = claims.select("MemberID", "ClaimDate", "Amount").join(m, "MemberID", "left")
    age = completed_years(F.col("dob"), F.col("ClaimDate"))
    band = F.when(F.col("known").isNull() | F.col("dob").isNull() | F.col("ClaimDate").isNull() | (age < 0),
                  F.lit("unknown"))
    for lo, hi, label in AGE_BANDS:
        band = band.when(age <= hi, F.lit(label))
    band = band.otherwise(F.lit("65+"))
    return j.groupBy(band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("n_claims"),
        F.sum("Amount").alias("total_amount"),
        F.count_distinct("MemberID").alias("n_members"),
    )


def age_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims, amount and members by the member's age band at the claim date."""
    return age_bands(report_claims_from_raw(spark, data_dir), silver.silver_members(spark, data_dir))


def provider_breadth(claims: DataFrame) -> DataFrame:
    c = claims.filter(F.col("MemberID").isNotNull())
    per_member = c.groupBy("MemberID").agg(
        F.count(F.lit(1)).alias("n_claims"), F.count_distinct("ProviderID").alias("n_providers")
    )
    pairs = (
        c.filter(F.col("ProviderID").isNotNull())
        .groupBy("MemberID", "ProviderID")
        .agg(F.count(F.lit(1)).alias("k"))
    )
    top = keep_first(pairs, ["MemberID"], [desc("k"), asc("ProviderID")]).select(
        "MemberID", F.col("ProviderID").alias("top_provider"), "k"
    )
    return per_member.join(top, "MemberID", "left").select(
        "MemberID", "n_claims", "n_providers", "top_provider",
        F.coalesce(F.col("k") / F.col("n_claims"), F.lit(0.0)).alias("top_share"),
    )


def member_provider_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member: how many providers they use and the share of the top one."""
    return provider_breadth(report_claims_from_raw(spark, data_dir))


def provider_outliers(claims: DataFrame, min_claims: int = 20, z: float = 3.0) -> DataFrame:
    per = (
        claims.filter(F.col("ProviderID").isNotNull())
        .groupBy("ProviderID")
        .agg(F.count(F.lit(1)).alias("n_claims"), F.avg("Amount").alias("mean_amount"))
        .filter(F.col("n_claims") >= min_claims)
    )
    m = per.select(F.avg("mean_amount")).scalar()
    s = per.select(F.stddev_samp("mean_amount")).scalar()
    zc = F.when(s.isNotNull() & (s != 0), (F.col("mean_amount") - m) / s)
    return per.select("ProviderID", "n_claims", "mean_amount", zc.alias("z_score")).withColumn(
        "is_outlier", F.abs("z_score") > z
    )


def provider_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers whose mean claim amount is far from that of other providers."""
    return provider_outliers(report_claims_from_raw(spark, data_dir))


def amount_quantiles(claims: DataFrame) -> DataFrame:
    c = claims.filter(F.col("ProviderID").isNotNull())
    q = nearest_rank_quantiles(c, ["ProviderID"], "Amount", ["0.5", "0.9"], ["median_amount", "p90_amount"])
    return q.select("ProviderID", F.col("n").alias("n_claims"), "median_amount", "p90_amount")


def provider_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of claim amount per provider."""
    return amount_quantiles(report_claims_from_raw(spark, data_dir))


def diagnosis_outliers(lines: DataFrame, min_lines: int = 30, z: float = 3.0) -> DataFrame:
    stats = (
        lines.groupBy("ICD10Codes")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("Amount").alias("code_mean"),
            F.stddev_samp("Amount").alias("code_stddev"),
        )
        .filter((F.col("n") >= min_lines) & (F.col("code_stddev") > 0))
        .drop("n")
    )
    zc = (F.col("Amount") - F.col("code_mean")) / F.col("code_stddev")
    return (
        lines.select("ClaimID", "ICD10Codes", "Amount")
        .join(stats, "ICD10Codes", "inner")
        .withColumn("z_score", zc)
        .filter(F.col("z_score") > z)
        .select("ClaimID", "ICD10Codes", "Amount", "code_mean", "code_stddev", "z_score")
    )


def diagnosis_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim lines whose amount is unusually high for their diagnosis code."""
    return diagnosis_outliers(coded_lines(spark, data_dir))


def cohort_activity(members: DataFrame, claims: DataFrame) -> DataFrame:
    per_member = claims.filter(F.col("MemberID").isNotNull()).groupBy("MemberID").agg(
        F.count(F.lit(1)).alias("k")
    )
    m = members.filter(F.col("MemberID").isNotNull()).select(
        "MemberID", claim_month("EnrollDate").alias("cohort")
    )
    j = m.join(per_member, "MemberID", "left")
    return j.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(F.col("k") > 0).alias("active_members"),
        F.coalesce(F.sum("k"), F.lit(0)).cast("bigint").alias("claims"),
    ).withColumn("claims_per_member", F.col("claims") / F.col("members"))


def enrollment_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per enrollment month: members, members who claimed, and claims per member."""
    return cohort_activity(silver.silver_members(spark, data_dir), report_claims_from_raw(spark, data_dir))


def top_k(df: DataFrame, order: list, k: int = 20) -> DataFrame:
    """The first ``k`` rows under ``order`` with their 1-based rank.

    Planned as a per-partition top-k merged on the driver side of the plan
    (TakeOrderedAndProject); the rank is numbered over those ``k`` rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_members_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty members with the largest total claimed amount."""
    comp = gold.compliance_from_raw(spark, data_dir)
    return top_k(comp, [desc("TotalAmount"), asc("MemberID")])


def top_providers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty providers with the largest total claimed revenue."""
    kpis = gold.provider_kpis_from_raw(spark, data_dir)
    return top_k(kpis, [desc("TotalRevenue"), asc("ProviderID")])


def latest_audits(audits: DataFrame) -> DataFrame:
    """Each audited claim's latest audit (greatest AuditedAt)."""
    return keep_first(audits, ["ClaimID"], [desc("AuditedAt"), asc("Outcome"), asc("AuditorCode")])


def audit_outcomes(claims: DataFrame, audits: DataFrame) -> DataFrame:
    a = latest_audits(audits).select("ClaimID", "Outcome")
    j = claims.select("ClaimID", "ProviderID").join(a, "ClaimID", "inner")
    o = F.col("Outcome")
    out = j.groupBy("ProviderID").agg(
        F.count(F.lit(1)).alias("audited"),
        F.count_if(o == "confirmed_fraud").alias("confirmed"),
        F.count_if(o == "no_issue").alias("no_issue"),
        F.count_if(o == "inconclusive").alias("inconclusive"),
    )
    decided = F.col("confirmed") + F.col("no_issue")
    return out.withColumn("fraud_rate", F.when(decided > 0, F.col("confirmed") / decided))


def provider_audit_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider: audited claims and the share confirmed as fraud."""
    return audit_outcomes(report_claims_from_raw(spark, data_dir), read_raw(spark, data_dir, "claim_audits"))


def same_day_claim_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every claim line with the number of lines its member has on the same claim date."""
    lines = silver.silver_claim_lines(spark, data_dir)
    counted = gold._null_safe_join(lines, gold.same_day_counts(lines), ["MemberID", "ClaimDate"])
    return counted.select("ClaimID", "ICD10Codes", "MemberID", "ClaimDate", "SameDayLines")


def repeat_procedures(claims: DataFrame, max_days: int = 7) -> DataFrame:
    """Pairs of distinct claims of one member billing the same procedure within ``max_days``.

    Each claim's distinct trimmed procedure tokens are exploded; dates are cut
    into buckets of ``max_days + 1`` days and each claim is matched against
    its own and the neighbouring buckets, so the join is an equi-join on
    (member, procedure, bucket) and only nearby claims are ever paired.
    """
    width = max_days + 1
    c = claims.filter(F.col("MemberID").isNotNull() & F.col("ClaimDate").isNotNull()).select(
        "ClaimID", "MemberID", "ProviderID", "ClaimDate", F.explode(_tokens("CPTCodes")).alias("CPTCode")
    ).withColumn("bucket", F.floor(F.unix_date("ClaimDate") / width))
    a = c.select(F.col("ClaimID").alias("claim_a"), "MemberID", "CPTCode", "bucket",
                 F.col("ClaimDate").alias("date_a"), F.col("ProviderID").alias("provider_a"))
    b = c.select(
        F.col("ClaimID").alias("claim_b"), "MemberID", "CPTCode",
        F.explode(F.array(F.col("bucket") - 1, F.col("bucket"), F.col("bucket") + 1)).alias("bucket"),
        F.col("ClaimDate").alias("date_b"), F.col("ProviderID").alias("provider_b"),
    )
    days = F.abs(F.datediff("date_a", "date_b"))
    return (
        a.join(b, ["MemberID", "CPTCode", "bucket"])
        .filter((F.col("claim_a") < F.col("claim_b")) & (days <= max_days))
        .select(
            "claim_a", "claim_b", "MemberID", "CPTCode", days.cast("int").alias("days_apart"),
            F.coalesce(F.col("provider_a") == F.col("provider_b"), F.lit(False)).alias("same_provider"),
        )
    )


def repeat_procedure_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims repeating a procedure for the same member within seven days (duplicate billing)."""
    return repeat_procedures(report_claims_from_raw(spark, data_dir))


DENIED = ("denied", "rejected")


def denial_trend(claims: DataFrame) -> DataFrame:
    """Per provider and month: claims, denied or rejected share, and change from the previous month."""
    s = F.lower(trim_spaces("Status"))
    monthly = (
        claims.filter(F.col("ProviderID").isNotNull() & F.col("ClaimDate").isNotNull())
        .groupBy("ProviderID", F.trunc("ClaimDate", "month").alias("m"))
        .agg(F.count(F.lit(1)).alias("n_claims"), F.count_if(s.isin(*DENIED)).alias("n_denied"))
        .withColumn("denial_rate", F.col("n_denied") / F.col("n_claims"))
    )
    prev = monthly.select("ProviderID", F.add_months("m", 1).alias("m"), F.col("denial_rate").alias("prev_rate"))
    return monthly.join(prev, ["ProviderID", "m"], "left").select(
        "ProviderID", claim_month("m").alias("ClaimMonth"), "n_claims", "n_denied", "denial_rate",
        "prev_rate", (F.col("denial_rate") - F.col("prev_rate")).alias("rate_change"),
    )


def provider_denial_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider and month: share of denied or rejected claims and its change month over month."""
    return denial_trend(report_claims_from_raw(spark, data_dir))


def provider_switching(claims: DataFrame, days: int = 30) -> DataFrame:
    """Per member: claims, distinct providers, and moves to a different provider within ``days``.

    Claims with a member, provider and date are ordered by date then claim
    id; a switch is a claim whose provider differs from the previous claim's
    and that comes at most ``days`` after it. The previous claim comes from
    :func:`lag_in_order`, so a member with very many claims is not one task.
    """
    c = claims.filter(
        F.col("MemberID").isNotNull() & F.col("ProviderID").isNotNull() & F.col("ClaimDate").isNotNull()
    ).select("ClaimID", "MemberID", "ProviderID", "ClaimDate")
    lagged = lag_in_order(c, ["MemberID"], ["ClaimDate", "ClaimID"], ["ProviderID", "ClaimDate"])
    switch = (F.col("ProviderID") != F.col("prev_ProviderID")) & (
        F.datediff("ClaimDate", "prev_ClaimDate") <= days
    )
    return lagged.groupBy("MemberID").agg(
        F.count(F.lit(1)).alias("n_claims"),
        F.count_distinct("ProviderID").alias("n_providers"),
        F.count_if(F.coalesce(switch, F.lit(False))).alias("switches_30d"),
    )


def member_provider_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member: how often consecutive claims move to another provider within thirty days."""
    return provider_switching(report_claims_from_raw(spark, data_dir))


def weekend_share(claims: DataFrame, min_claims: int = 20, z: float = 3.0) -> DataFrame:
    """Per provider and quarter: claims, weekend claims and share, flagged against the quarter.

    A claim is a weekend claim when its ClaimDate is a Saturday or Sunday.
    The quarter's share is taken over all dated claims with a provider; a
    provider-quarter with at least ``min_claims`` claims is flagged when its
    share exceeds the quarter's by more than ``z`` binomial standard errors.
    The per-quarter shares are a small aggregate joined back by quarter.
    """
    c = claims.filter(F.col("ProviderID").isNotNull() & F.col("ClaimDate").isNotNull()).select(
        "ProviderID",
        F.format_string("%d-Q%d", F.year("ClaimDate"), F.quarter("ClaimDate")).alias("quarter"),
        F.dayofweek("ClaimDate").isin(1, 7).alias("weekend"),
    )
    per = c.groupBy("ProviderID", "quarter").agg(
        F.count(F.lit(1)).alias("n_claims"), F.count_if("weekend").alias("weekend_claims")
    )
    overall = c.groupBy("quarter").agg(F.avg(F.col("weekend").cast("double")).alias("quarter_share"))
    share = F.col("weekend_claims") / F.col("n_claims")
    se = F.sqrt(F.col("quarter_share") * (F.lit(1.0) - F.col("quarter_share")) / F.col("n_claims"))
    return per.join(overall, "quarter").select(
        "ProviderID", "quarter", "n_claims", "weekend_claims", share.alias("weekend_share"), "quarter_share",
        ((F.col("n_claims") >= min_claims) & (share - F.col("quarter_share") > F.lit(z) * se)).alias("unusual"),
    )


def provider_weekend_claim_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider and quarter: share of claims dated on weekends, flagged against all claims of the quarter."""
    return weekend_share(report_claims_from_raw(spark, data_dir))


# ---------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables stating what each report holds.
_LINES_TRIMMED = f"(SELECT * FROM ({silver.CLAIM_LINES_TRIMMED_TOKENS_SQL}) WHERE ICD10Codes <> '')"


def _tok_sql(c: str) -> str:
    return f"list_distinct(list_filter(list_transform(string_split({c}, ';'), lambda t: trim(t, ' ')), lambda t: t <> ''))"


MEMBER_MONTHLY_CLAIMS_SQL = f"""
SELECT MemberID, strftime(ClaimDate, '%Y-%m') AS ClaimMonth, CAST(count(*) AS BIGINT) AS claims,
       sum(Amount) AS total_amount
FROM ({_RC}) WHERE MemberID IS NOT NULL AND ClaimDate IS NOT NULL GROUP BY ALL
"""

PROVIDER_MONTHLY_REVENUE_GROWTH_SQL = f"""
WITH m AS (SELECT ProviderID, date_trunc('month', ClaimDate) AS m, sum(Amount) AS revenue
           FROM ({_RC}) WHERE ProviderID IS NOT NULL AND ClaimDate IS NOT NULL GROUP BY ALL)
SELECT a.ProviderID, strftime(a.m, '%Y-%m') AS ClaimMonth, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue <> 0 THEN (a.revenue - b.revenue) / b.revenue END AS growth
FROM m a LEFT JOIN m b ON a.ProviderID = b.ProviderID AND b.m = a.m - INTERVAL 1 MONTH
"""

MEMBER_CLAIM_GAPS_SQL = f"""
SELECT ClaimID, MemberID, ClaimDate,
       lag(ClaimID) OVER w AS prev_claim_id,
       CAST(ClaimDate - lag(ClaimDate) OVER w AS INTEGER) AS days_since_prev
FROM ({_RC}) WHERE MemberID IS NOT NULL AND ClaimDate IS NOT NULL
WINDOW w AS (PARTITION BY MemberID ORDER BY ClaimDate, ClaimID)
"""

MEMBER_ROLLING_30D_AMOUNT_SQL = f"""
WITH c AS (SELECT * FROM ({_RC}) WHERE MemberID IS NOT NULL AND ClaimDate IS NOT NULL)
SELECT a.ClaimID, a.MemberID, a.ClaimDate, CAST(count(*) AS BIGINT) AS claims_30d, sum(b.Amount) AS amount_30d
FROM c a JOIN c b ON a.MemberID = b.MemberID AND b.ClaimDate BETWEEN a.ClaimDate - 29 AND a.ClaimDate
GROUP BY a.ClaimID, a.MemberID, a.ClaimDate
"""

DIAGNOSIS_FREQUENCY_SQL = f"""
WITH l AS {_LINES_TRIMMED}, d AS ({silver.CLEAN_DIAGNOSIS_SQL})
SELECT l.ICD10Codes, any_value(d.Description) AS description,
       CAST(count(DISTINCT l.ClaimID) AS BIGINT) AS n_claims, CAST(count(DISTINCT l.MemberID) AS BIGINT) AS n_members,
       sum(l.Amount) AS total_amount
FROM l LEFT JOIN d ON l.ICD10Codes = d.Code GROUP BY l.ICD10Codes
"""

PROCEDURE_FREQUENCY_SQL = f"""
WITH t AS (SELECT Amount, unnest({_tok_sql('CPTCodes')}) AS CPTCode FROM ({_RC}))
SELECT CPTCode, CAST(count(*) AS BIGINT) AS n_claims, sum(Amount) AS total_amount FROM t GROUP BY CPTCode
"""

DIAGNOSIS_PROCEDURE_COOCCURRENCE_SQL = f"""
WITH c AS (SELECT {_tok_sql('ICD10Codes')} AS dx, {_tok_sql('CPTCodes')} AS px FROM ({_RC})),
k AS (SELECT * FROM c WHERE len(dx) > 0 AND len(px) > 0),
p AS (SELECT unnest(dx) AS ICD10Code, px FROM k),
q AS (SELECT ICD10Code, unnest(px) AS CPTCode FROM p)
SELECT ICD10Code, CPTCode, CAST(count(*) AS BIGINT) AS n_claims, count(*) / (SELECT count(*) FROM k) AS support
FROM q GROUP BY ALL
"""

SPECIALTY_REVENUE_SQL = f"""
WITH s AS (SELECT DISTINCT ProviderID, lower(trim(Specialty, ' ')) AS specialty
           FROM ({silver.PROVIDER_SPECIALTIES_SQL})),
j AS (SELECT c.ClaimID, c.ProviderID, c.Amount, s.specialty FROM ({_RC}) c LEFT JOIN s ON c.ProviderID = s.ProviderID)
SELECT specialty, CAST(count(*) AS BIGINT) AS n_claims, sum(Amount) AS total_amount,
       CAST(count(DISTINCT ProviderID) AS BIGINT) AS n_providers
FROM j GROUP BY specialty
"""

STATE_CLAIM_SUMMARY_SQL = f"""
SELECT m.State, CAST(count(*) AS BIGINT) AS n_claims, sum(c.Amount) AS total_amount,
       CAST(count(DISTINCT c.MemberID) AS BIGINT) AS n_members
FROM ({_RC}) c LEFT JOIN ({silver.CLEAN_MEMBERS_SQL}) m ON c.MemberID = m.MemberID GROUP BY m.State
"""

STATUS_MIX_BY_MONTH_SQL = f"""
WITH c AS (SELECT strftime(ClaimDate, '%Y-%m') AS ClaimMonth, lower(trim(Status, ' ')) AS s
           FROM ({_RC}) WHERE ClaimDate IS NOT NULL)
SELECT ClaimMonth,
  CAST(count(*) FILTER (WHERE s = 'paid') AS BIGINT) AS paid,
  CAST(count(*) FILTER (WHERE s = 'denied') AS BIGINT) AS denied,
  CAST(count(*) FILTER (WHERE s = 'pending') AS BIGINT) AS pending,
  CAST(count(*) FILTER (WHERE s = 'approved') AS BIGINT) AS approved,
  CAST(count(*) FILTER (WHERE s = 'in review') AS BIGINT) AS in_review,
  CAST(count(*) FILTER (WHERE s = 'rejected') AS BIGINT) AS rejected,
  CAST(count(*) FILTER (WHERE s IS NULL OR s NOT IN ('paid','denied','pending','approved','in review','rejected'))
       AS BIGINT) AS other,
  CAST(count(*) AS BIGINT) AS total
FROM c GROUP BY ClaimMonth
"""

CHANNEL_STATUS_ROLLUP_SQL = f"""
SELECT CAST(grouping(SubmissionChannel) + grouping(Status) AS INTEGER) AS level, SubmissionChannel, Status,
       CAST(count(*) AS BIGINT) AS n_claims, sum(Amount) AS total_amount
FROM ({_RC}) GROUP BY ROLLUP (SubmissionChannel, Status)
"""


CLAIM_PROCESSING_LAG_SQL = f"""
WITH c AS (SELECT strftime(ClaimDate, '%Y-%m') AS ClaimMonth,
                  CAST(ClaimDate - ServiceDate AS INTEGER) AS submit_lag,
                  CAST(CAST(timezone('UTC', IngestTimeStamp) AS DATE) - ClaimDate AS INTEGER) AS ingest_lag
           FROM ({_RC}) WHERE ClaimDate IS NOT NULL),
r AS (SELECT ClaimMonth, CAST(count(*) AS BIGINT) AS n_claims FROM c GROUP BY ClaimMonth),
s AS (SELECT ClaimMonth, v, row_number() OVER (PARTITION BY ClaimMonth ORDER BY v) AS rk,
             count(*) OVER (PARTITION BY ClaimMonth) AS n
      FROM (SELECT ClaimMonth, submit_lag AS v FROM c WHERE submit_lag IS NOT NULL)),
i AS (SELECT ClaimMonth, v, row_number() OVER (PARTITION BY ClaimMonth ORDER BY v) AS rk,
             count(*) OVER (PARTITION BY ClaimMonth) AS n
      FROM (SELECT ClaimMonth, ingest_lag AS v FROM c WHERE ingest_lag IS NOT NULL))
SELECT r.ClaimMonth, r.n_claims,
  (SELECT CAST(v AS INTEGER) FROM s WHERE s.ClaimMonth = r.ClaimMonth AND rk = CAST(ceil(n * 0.5) AS BIGINT))
    AS median_submit_lag,
  (SELECT CAST(v AS INTEGER) FROM s WHERE s.ClaimMonth = r.ClaimMonth AND rk = CAST(ceil(n * 0.9) AS BIGINT))
    AS p90_submit_lag,
  (SELECT CAST(v AS INTEGER) FROM i WHERE i.ClaimMonth = r.ClaimMonth AND rk = CAST(ceil(n * 0.5) AS BIGINT))
    AS median_ingest_lag,
  (SELECT CAST(v AS INTEGER) FROM i WHERE i.ClaimMonth = r.ClaimMonth AND rk = CAST(ceil(n * 0.9) AS BIGINT))
    AS p90_ingest_lag
FROM r
"""

INACTIVE_PROVIDER_CLAIMS_SQL = f"""
SELECT c.ClaimID, c.ProviderID, p.Name AS ProviderName, c.ClaimDate, c.Status, c.Amount
FROM ({_RC}) c JOIN ({silver.CLEAN_PROVIDERS_SQL}) p ON c.ProviderID = p.ProviderID WHERE p.IsActive = false
"""

NEAR_DUPLICATE_CLAIMS_SQL = f"""
WITH c AS (SELECT * FROM ({_RC}) WHERE MemberID IS NOT NULL AND ProviderID IS NOT NULL AND ClaimDate IS NOT NULL)
SELECT a.ClaimID AS claim_a, b.ClaimID AS claim_b, a.MemberID, a.ProviderID, a.Amount,
       CAST(abs(a.ClaimDate - b.ClaimDate) AS INTEGER) AS days_apart
FROM c a JOIN c b ON a.MemberID = b.MemberID AND a.ProviderID = b.ProviderID AND a.Amount = b.Amount
  AND a.ClaimID < b.ClaimID AND abs(a.ClaimDate - b.ClaimDate) <= 3
"""

AGE_BAND_SUMMARY_SQL = f"""
WITH m AS (SELECT MemberID,
             CASE WHEN regexp_full_match(DateOfBirth, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                  THEN CAST(try_strptime(DateOfBirth, '%Y-%m-%d') AS DATE) END AS dob
           FROM ({silver.CLEAN_MEMBERS_SQL})),
j AS (SELECT c.MemberID, c.Amount, c.ClaimDate, m.dob, m.MemberID AS known,
        year(c.ClaimDate) - year(m.dob)
          - CASE WHEN month(c.ClaimDate) < month(m.dob)
                   OR (month(c.ClaimDate) = month(m.dob) AND day(c.ClaimDate) < day(m.dob)) THEN 1 ELSE 0 END AS age
      FROM ({_RC}) c LEFT JOIN m ON c.MemberID = m.MemberID)
SELECT CASE WHEN known IS NULL OR dob IS NULL OR ClaimDate IS NULL OR age < 0 THEN 'unknown'
            WHEN age <= 17 THEN '0-17' WHEN age <= 34 THEN '18-34' WHEN age <= 49 THEN '35-49'
            WHEN age <= 64 THEN '50-64' ELSE '65+' END AS age_band,
       CAST(count(*) AS BIGINT) AS n_claims, sum(Amount) AS total_amount,
       CAST(count(DISTINCT MemberID) AS BIGINT) AS n_members
FROM j GROUP BY 1
"""

MEMBER_PROVIDER_BREADTH_SQL = f"""
WITH c AS (SELECT * FROM ({_RC}) WHERE MemberID IS NOT NULL),
a AS (SELECT MemberID, count(*) AS n_claims, count(DISTINCT ProviderID) AS n_providers FROM c GROUP BY MemberID),
k AS (SELECT MemberID, ProviderID, count(*) AS k FROM c WHERE ProviderID IS NOT NULL GROUP BY ALL),
t AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY MemberID ORDER BY k DESC, ProviderID) = 1)
SELECT a.MemberID, CAST(a.n_claims AS BIGINT) AS n_claims, CAST(a.n_providers AS BIGINT) AS n_providers,
       t.ProviderID AS top_provider, coalesce(t.k / a.n_claims, 0.0) AS top_share
FROM a LEFT JOIN t ON a.MemberID = t.MemberID
"""

PROVIDER_AMOUNT_OUTLIERS_SQL = f"""
WITH p AS (SELECT ProviderID, count(*) AS n_claims, avg(Amount) AS mean_amount FROM ({_RC})
           WHERE ProviderID IS NOT NULL GROUP BY ProviderID HAVING count(*) >= 20),
s AS (SELECT avg(mean_amount) AS m, stddev_samp(mean_amount) AS sd FROM p)
SELECT ProviderID, CAST(n_claims AS BIGINT) AS n_claims, mean_amount,
       CASE WHEN sd <> 0 THEN (mean_amount - m) / sd END AS z_score,
       abs(CASE WHEN sd <> 0 THEN (mean_amount - m) / sd END) > 3 AS is_outlier
FROM p, s
"""

PROVIDER_AMOUNT_QUANTILES_SQL = f"""
WITH r AS (SELECT ProviderID, Amount, row_number() OVER (PARTITION BY ProviderID ORDER BY Amount) AS rk,
                  count(*) OVER (PARTITION BY ProviderID) AS n
           FROM ({_RC}) WHERE ProviderID IS NOT NULL)
SELECT ProviderID, CAST(any_value(n) AS BIGINT) AS n_claims,
       max(Amount) FILTER (WHERE rk = CAST(ceil(n * 0.5) AS BIGINT)) AS median_amount,
       max(Amount) FILTER (WHERE rk = CAST(ceil(n * 0.9) AS BIGINT)) AS p90_amount
FROM r GROUP BY ProviderID
"""

DIAGNOSIS_AMOUNT_OUTLIERS_SQL = f"""
WITH l AS {_LINES_TRIMMED},
s AS (SELECT ICD10Codes, avg(Amount) AS code_mean, stddev_samp(Amount) AS code_stddev FROM l
      GROUP BY ICD10Codes HAVING count(*) >= 30 AND stddev_samp(Amount) > 0)
SELECT l.ClaimID, l.ICD10Codes, l.Amount, s.code_mean, s.code_stddev,
       (l.Amount - s.code_mean) / s.code_stddev AS z_score
FROM l JOIN s ON l.ICD10Codes = s.ICD10Codes WHERE (l.Amount - s.code_mean) / s.code_stddev > 3
"""

ENROLLMENT_COHORT_ACTIVITY_SQL = f"""
WITH m AS (SELECT MemberID, strftime(EnrollDate, '%Y-%m') AS cohort FROM ({silver.CLEAN_MEMBERS_SQL})
           WHERE MemberID IS NOT NULL),
k AS (SELECT MemberID, count(*) AS k FROM ({_RC}) WHERE MemberID IS NOT NULL GROUP BY MemberID)
SELECT cohort, CAST(count(*) AS BIGINT) AS members, CAST(count(*) FILTER (WHERE k > 0) AS BIGINT) AS active_members,
       CAST(coalesce(sum(k), 0) AS BIGINT) AS claims, coalesce(sum(k), 0) / count(*) AS claims_per_member
FROM m LEFT JOIN k ON m.MemberID = k.MemberID GROUP BY cohort
"""

TOP_MEMBERS_BY_AMOUNT_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY TotalAmount DESC, MemberID ASC NULLS LAST) AS INTEGER) AS rank
FROM ({gold.MEMBER_COMPLIANCE_SQL}) ORDER BY TotalAmount DESC, MemberID ASC NULLS LAST LIMIT 20
"""

TOP_PROVIDERS_BY_REVENUE_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY TotalRevenue DESC, ProviderID ASC NULLS LAST) AS INTEGER) AS rank
FROM ({gold.PROVIDER_KPIS_SQL}) ORDER BY TotalRevenue DESC, ProviderID ASC NULLS LAST LIMIT 20
"""

PROVIDER_AUDIT_OUTCOMES_SQL = f"""
WITH a AS (SELECT ClaimID, Outcome FROM claim_audits
           QUALIFY row_number() OVER (PARTITION BY ClaimID ORDER BY AuditedAt DESC) = 1),
j AS (SELECT c.ProviderID, a.Outcome FROM ({_RC}) c JOIN a ON c.ClaimID = a.ClaimID),
g AS (SELECT ProviderID, count(*) AS audited, count(*) FILTER (WHERE Outcome = 'confirmed_fraud') AS confirmed,
             count(*) FILTER (WHERE Outcome = 'no_issue') AS no_issue,
             count(*) FILTER (WHERE Outcome = 'inconclusive') AS inconclusive FROM j GROUP BY ProviderID)
SELECT ProviderID, CAST(audited AS BIGINT) AS audited, CAST(confirmed AS BIGINT) AS confirmed,
       CAST(no_issue AS BIGINT) AS no_issue, CAST(inconclusive AS BIGINT) AS inconclusive,
       CASE WHEN confirmed + no_issue > 0 THEN confirmed / (confirmed + no_issue) END AS fraud_rate
FROM g
"""

SAME_DAY_CLAIM_COUNTS_SQL = f"""
SELECT ClaimID, ICD10Codes, MemberID, ClaimDate,
       CAST(count(*) OVER (PARTITION BY MemberID, ClaimDate) AS BIGINT) AS SameDayLines
FROM ({silver.CLAIM_LINES_SQL})
"""


REPEAT_PROCEDURE_CLAIMS_SQL = f"""
WITH c AS (SELECT ClaimID, MemberID, ProviderID, ClaimDate, unnest({_tok_sql('CPTCodes')}) AS CPTCode
           FROM ({_RC}) WHERE MemberID IS NOT NULL AND ClaimDate IS NOT NULL)
SELECT a.ClaimID AS claim_a, b.ClaimID AS claim_b, a.MemberID, a.CPTCode,
       CAST(abs(a.ClaimDate - b.ClaimDate) AS INTEGER) AS days_apart,
       coalesce(a.ProviderID = b.ProviderID, false) AS same_provider
FROM c a JOIN c b ON a.MemberID = b.MemberID AND a.CPTCode = b.CPTCode AND a.ClaimID < b.ClaimID
  AND abs(a.ClaimDate - b.ClaimDate) <= 7
"""

PROVIDER_DENIAL_RATE_TREND_SQL = f"""
WITH m AS (SELECT ProviderID, date_trunc('month', ClaimDate) AS m, count(*) AS n_claims,
                  count(*) FILTER (WHERE lower(trim(Status, ' ')) IN ('denied', 'rejected')) AS n_denied
           FROM ({_RC}) WHERE ProviderID IS NOT NULL AND ClaimDate IS NOT NULL GROUP BY ALL)
SELECT a.ProviderID, strftime(a.m, '%Y-%m') AS ClaimMonth, CAST(a.n_claims AS BIGINT) AS n_claims,
       CAST(a.n_denied AS BIGINT) AS n_denied, a.n_denied / a.n_claims AS denial_rate,
       b.n_denied / b.n_claims AS prev_rate, a.n_denied / a.n_claims - b.n_denied / b.n_claims AS rate_change
FROM m a LEFT JOIN m b ON a.ProviderID = b.ProviderID AND b.m = a.m - INTERVAL 1 MONTH
"""

MEMBER_PROVIDER_SWITCHING_SQL = f"""
WITH c AS (SELECT ClaimID, MemberID, ProviderID, ClaimDate FROM ({_RC})
           WHERE MemberID IS NOT NULL AND ProviderID IS NOT NULL AND ClaimDate IS NOT NULL),
l AS (SELECT *, lag(ProviderID) OVER w AS prev_p, lag(ClaimDate) OVER w AS prev_d FROM c
      WINDOW w AS (PARTITION BY MemberID ORDER BY ClaimDate, ClaimID))
SELECT MemberID, CAST(count(*) AS BIGINT) AS n_claims, CAST(count(DISTINCT ProviderID) AS BIGINT) AS n_providers,
       CAST(count(*) FILTER (WHERE ProviderID <> prev_p AND ClaimDate - prev_d <= 30) AS BIGINT) AS switches_30d
FROM l GROUP BY MemberID
"""

PROVIDER_WEEKEND_CLAIM_SHARE_SQL = f"""
WITH c AS (SELECT ProviderID, printf('%d-Q%d', year(ClaimDate), quarter(ClaimDate)) AS quarter,
                  dayofweek(ClaimDate) IN (0, 6) AS weekend
           FROM ({_RC}) WHERE ProviderID IS NOT NULL AND ClaimDate IS NOT NULL),
p AS (SELECT ProviderID, quarter, count(*) AS n_claims, count(*) FILTER (WHERE weekend) AS weekend_claims
      FROM c GROUP BY ALL),
q AS (SELECT quarter, avg(CAST(weekend AS DOUBLE)) AS quarter_share FROM c GROUP BY quarter)
SELECT p.ProviderID, p.quarter, CAST(p.n_claims AS BIGINT) AS n_claims, CAST(p.weekend_claims AS BIGINT) AS weekend_claims,
       p.weekend_claims / p.n_claims AS weekend_share, q.quarter_share,
       p.n_claims >= 20 AND p.weekend_claims / p.n_claims - q.quarter_share
         > 3 * sqrt(q.quarter_share * (1 - q.quarter_share) / p.n_claims) AS unusual
FROM p JOIN q ON p.quarter = q.quarter
"""
