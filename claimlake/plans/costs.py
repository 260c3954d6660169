"""Cost reports: episodes of care, claims still to come, cost per enrolled member, case mix, and how gold totals arise.

Every report reads the latest version of each claim. Claims of a busy member
or provider are summed up before they are joined or ordered: what is ordered
is a member's days of care, of which even the busiest has a few thousand.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlake.functions.cleansing import claim_month, trim_spaces, utc_date
from claimlake.plans import bronze, gold, silver
from claimlake.plans.claims import LATEST_CLAIMS_SQL, REPORT_CLAIMS_SQL, latest_claims, report_claims_from_raw


def _quarter_name(day: Column) -> Column:
    return F.format_string("%d-Q%d", F.year(day), F.quarter(day))


# ---------------------------------------------------------------- episodes
def care_episodes(claims: DataFrame, max_gap: int = 30) -> DataFrame:
    """Each member's claims in episodes, which end when more than ``max_gap`` days pass without care.

    A claim's day of care is its ServiceDate, or else its ClaimDate.
    """
    cared = claims.select("MemberID", F.coalesce("ServiceDate", "ClaimDate").alias("day"), "ProviderID", "Amount").dropna(subset=["MemberID", "day"])
    in_order = Window.partitionBy("MemberID").orderBy("day")
    starts = F.coalesce(F.datediff("day", F.lag("day").over(in_order)) > max_gap, F.lit(True))
    days = cared.select("MemberID", "day").distinct().withColumn("starts", starts.cast("int"))
    numbered = days.select("MemberID", "day", F.sum("starts").over(in_order).cast("int").alias("episode"))
    return cared.join(numbered, ["MemberID", "day"]).groupBy("MemberID", "episode").agg(
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.count("*").alias("n_claims"),
        F.count_distinct("ProviderID").alias("n_providers"),
        F.sum("Amount").alias("total_amount"),
    )


def member_care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each member's claims into episodes of care separated by more than thirty days without care."""
    return care_episodes(report_claims_from_raw(spark, data_dir))


# -------------------------------------------------------- claims to come
QUARTERS = 12


def incurred_estimate(bronze_claims: DataFrame, as_of: dt.date | str = "2024-12-31") -> DataFrame:
    """What the care of each of the last twelve quarters will cost once all its claims are in (chain ladder).

    Claims are added up by the age of their service quarter and by how many
    quarters later they were first reported. From one lag to the next, all
    quarters old enough to show both give a growth factor; a quarter's amount
    so far is multiplied by the factors of the lags it has still to come.
    ``as_of`` is the last day of a quarter; what was reported later is unknown.
    """
    end = F.lit(str(as_of)).cast("date")

    def quarter(day: Column) -> Column:
        return F.year(day) * 4 + F.quarter(day)

    reported = bronze_claims.groupBy(trim_spaces("ClaimID").alias("ClaimID")).agg(utc_date(F.min("IngestTimeStamp")).alias("reported"))
    latest = latest_claims(bronze_claims, drop=("Notes",)).select("ClaimID", "ServiceDate", "Amount")
    age, lag = quarter(end) - quarter(F.col("ServiceDate")), quarter(F.col("reported")) - quarter(F.col("ServiceDate"))
    # At most one row per age and lag from here on.
    cells = (
        latest.join(reported.filter(F.col("reported") <= end), "ClaimID")
        .select(age.alias("age"), F.greatest(lag, F.lit(0)).alias("lag"), "Amount")
        .filter(F.col("age").between(0, QUARTERS - 1))
        .groupBy("age", "lag")
        .agg(F.sum("Amount").alias("amount"))
    )
    steps = cells.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(QUARTERS - 2)))).filter("age > step")
    until, before = (F.sum(F.when(F.col("lag") <= F.col("step") + more, F.col("amount")).otherwise(0.0)) for more in (1, 0))
    factors = steps.groupBy("step").agg(until.alias("until"), before.alias("before")).select(
        "step", F.when(F.col("before") != 0, F.col("until") / F.col("before")).otherwise(1.0).alias("factor")
    )
    quarters = bronze_claims.sparkSession.range(QUARTERS).select(F.col("id").cast("int").alias("age"))
    to_come = quarters.withColumn("step", F.explode_outer(F.when(F.col("age") < QUARTERS - 1, F.sequence("age", F.lit(QUARTERS - 2)))))
    growth = to_come.join(factors, "step", "left").groupBy("age").agg(F.product(F.coalesce("factor", F.lit(1.0))).alias("growth"))
    so_far = cells.groupBy("age").agg(F.sum("amount").alias("reported_amount"))
    amount = F.coalesce("reported_amount", F.lit(0.0))
    return growth.join(so_far, "age", "left").select(
        _quarter_name(F.add_months(end, -3 * F.col("age"))).alias("service_quarter"),
        amount.alias("reported_amount"),
        (amount * F.col("growth")).alias("expected_amount"),
    )


def claims_incurred_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate what the care of each quarter will finally cost, including claims not yet reported."""
    return incurred_estimate(bronze.bronze_claims(spark, data_dir))


# ------------------------------------------------------ cost per member
def member_month_cost(claims: DataFrame, members: DataFrame, first_month: str = "2022-01", last_month: str = "2024-12") -> DataFrame:
    """Per month and plan: members enrolled so far, and the claims and amount of that month.

    Enrolments are counted per month and summed up over time, so no member is
    repeated for each month. A claim counts once its member is enrolled.
    """
    first, last = (F.to_date(F.lit(f"{month}-01")) for month in (first_month, last_month))
    enrolled = members.dropna(subset=["MemberID", "EnrollDate"]).select(
        "MemberID", "PlanType", F.greatest(F.trunc("EnrollDate", "month"), first).alias("since")
    )
    joined = enrolled.groupBy("PlanType", "since").agg(F.count("*").alias("joined")).filter(F.col("since") <= last)
    months = joined.groupBy("PlanType").agg(F.min("since").alias("since")).select(
        "PlanType", F.explode(F.sequence("since", last, F.expr("interval 1 month"))).alias("month")
    )
    plan = F.col("m.PlanType").eqNullSafe(F.col("j.PlanType"))
    counted = months.alias("m").join(joined.alias("j"), plan & (F.col("m.month") == F.col("j.since")), "left").select("m.*", "joined")
    so_far = F.sum("joined").over(Window.partitionBy("PlanType").orderBy("month"))
    month = F.trunc("ClaimDate", "month")
    costs = (
        claims.filter(month.between(first, last))
        .groupBy("MemberID", month.alias("claimed"))
        .agg(F.count("*").alias("claims"), F.sum("Amount").alias("amount"))
        .join(enrolled, "MemberID")
        .filter("claimed >= since")
        .groupBy("PlanType", "claimed")
        .agg(F.sum("claims").alias("claims"), F.sum("amount").alias("amount"))
    )
    members_then = counted.select("PlanType", "month", so_far.alias("members")).alias("m")
    plan = F.col("m.PlanType").eqNullSafe(F.col("c.PlanType"))
    total = F.coalesce("c.amount", F.lit(0.0))
    return members_then.join(costs.alias("c"), plan & (F.col("m.month") == F.col("c.claimed")), "left").select(
        claim_month("m.month").alias("Month"),
        "m.PlanType",
        "members",
        F.coalesce("c.claims", F.lit(0)).alias("claims"),
        total.alias("total_amount"),
        (total / F.col("members")).alias("cost_per_member"),
    )


def plan_member_month_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plan type and month: enrolled members, their claims and the claimed amount per enrolled member."""
    return member_month_cost(report_claims_from_raw(spark, data_dir), silver.silver_members(spark, data_dir))


# --------------------------------------------------------------- case mix
def case_mix_index(claims: DataFrame) -> DataFrame:
    """Each provider's amount against the average cost, over all providers, of claims with the same main diagnoses.

    The main diagnosis is a claim's first code; codes count by their first
    three characters, and claims without a code are a group of their own.
    """
    codes = F.filter(F.transform(F.split("ICD10Codes", ";", -1), trim_spaces), lambda code: code != "")
    group = F.coalesce(F.upper(F.substring(F.get(codes, F.lit(0)), 1, 3)), F.lit(""))
    cells = claims.groupBy("ProviderID", group.alias("group")).agg(F.count("*").alias("n"), F.sum("Amount").alias("amount"))
    means = cells.groupBy("group").agg((F.sum("amount") / F.sum("n")).alias("mean"))
    providers = cells.join(means, "group").groupBy("ProviderID").agg(
        F.sum("n").alias("n_claims"), F.sum("amount").alias("actual_amount"), F.sum(F.col("n") * F.col("mean")).alias("expected_amount")
    )
    return providers.withColumn("cost_index", F.when(F.col("expected_amount") > 0, F.col("actual_amount") / F.col("expected_amount")))


def provider_case_mix_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider: claimed amount against what its claims would cost at the average for their diagnoses."""
    return case_mix_index(report_claims_from_raw(spark, data_dir))


# --------------------------------------------------------- reconciliation
def reconciled_amounts(claims: DataFrame, fraud_rows: DataFrame) -> DataFrame:
    """By claim month, why the fraud report's total differs from that of the claims.

    A claim is ``missing`` from the report, ``repeated`` in it, there once with
    an ``outdated`` amount, or ``equal``.
    """
    rows = fraud_rows.groupBy("ClaimID").agg(F.count("*").alias("rows"), F.sum("Amount").alias("reported"))
    outcome = (
        F.when(F.col("rows").isNull(), "missing")
        .when(F.col("rows") > 1, "repeated")
        .when(F.col("reported") != F.col("Amount"), "outdated")
        .otherwise("equal")
    )
    return claims.join(rows, "ClaimID", "left").groupBy(claim_month("ClaimDate").alias("ClaimMonth"), outcome.alias("outcome")).agg(
        F.count("*").alias("n_claims"),
        F.sum("Amount").alias("claim_amount"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("gold_rows"),
        F.coalesce(F.sum("reported"), F.lit(0.0)).alias("gold_amount"),
    )


def gold_amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account for the difference between the claimed total in the gold reports and that of the claims themselves."""
    claims = latest_claims(bronze.bronze_claims(spark, data_dir), drop=("Notes",))
    return reconciled_amounts(claims, gold.fraud_detection_from_raw(spark, data_dir))


# ---------------------------------------------------------- weekend peers
def peer_weekend_share(claims: DataFrame, specialties: DataFrame, min_claims: int = 20, z: float = 3.0) -> DataFrame:
    """Weekend share of each provider and quarter against the other providers of its specialty.

    A share is high if it exceeds the peers' by more than ``z`` binomial
    standard errors. Providers without a specialty are each other's peers.
    """
    dated = claims.dropna(subset=["ProviderID", "ClaimDate"])
    own = dated.groupBy("ProviderID", _quarter_name(F.col("ClaimDate")).alias("quarter")).agg(
        F.count("*").alias("n_claims"), F.count_if(F.dayofweek("ClaimDate").isin(1, 7)).alias("weekend_claims")
    )
    known = specialties.select("ProviderID", F.lower(trim_spaces("Specialty")).alias("specialty")).filter("specialty <> ''").distinct()
    rows = own.join(known, "ProviderID", "left")
    all_of = rows.groupBy(F.col("specialty").alias("s"), F.col("quarter").alias("q")).agg(
        F.sum("n_claims").alias("all_claims"), F.sum("weekend_claims").alias("all_weekend")
    )
    peers = F.col("all_claims") - F.col("n_claims")
    share = F.col("weekend_claims") / F.col("n_claims")
    peer_share = F.when(peers > 0, (F.col("all_weekend") - F.col("weekend_claims")) / peers)
    margin = z * F.sqrt(peer_share * (1 - peer_share) / F.col("n_claims"))
    return rows.join(all_of, F.col("specialty").eqNullSafe(F.col("s")) & (F.col("quarter") == F.col("q"))).select(
        "ProviderID", "specialty", "quarter", "n_claims", "weekend_claims", share.alias("weekend_share"), peer_share.alias("peer_share"),
        F.coalesce((F.col("n_claims") >= min_claims) & (share - peer_share > margin), F.lit(False)).alias("is_high"),
    )


def specialty_peer_weekend_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider, specialty and quarter: the share of claims dated on weekends, compared with peers."""
    specialties = silver.provider_specialties(silver.silver_providers(spark, data_dir))
    return peer_weekend_share(report_claims_from_raw(spark, data_dir), specialties)


# ---------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables stating what each report holds.
MEMBER_CARE_EPISODES_SQL = f"""
WITH c AS (SELECT MemberID, coalesce(ServiceDate, ClaimDate) AS day, ProviderID, Amount, ClaimID
           FROM ({REPORT_CLAIMS_SQL}) WHERE MemberID IS NOT NULL AND coalesce(ServiceDate, ClaimDate) IS NOT NULL),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY MemberID ORDER BY day, ClaimID) AS gap FROM c),
numbered AS (SELECT *, sum(CASE WHEN gap <= 30 THEN 0 ELSE 1 END) OVER (PARTITION BY MemberID ORDER BY day, ClaimID) AS episode FROM gaps)
SELECT MemberID, episode::INTEGER AS episode, min(day) AS first_date, max(day) AS last_date, count(*)::BIGINT AS n_claims,
       count(DISTINCT ProviderID)::BIGINT AS n_providers, sum(Amount) AS total_amount
FROM numbered GROUP BY ALL
"""

CLAIMS_INCURRED_ESTIMATE_SQL = f"""
WITH first_rows AS (SELECT trim(ClaimID, ' ') AS ClaimID, CAST(min(IngestTimeStamp) AS DATE) AS reported
                    FROM ({bronze.BRONZE_CLAIMS_SQL}) GROUP BY ALL),
c AS (SELECT 2024 * 4 + 4 - year(ServiceDate) * 4 - quarter(ServiceDate) AS age, Amount,
             greatest(0, (year(reported) - year(ServiceDate)) * 4 + quarter(reported) - quarter(ServiceDate)) AS lag
      FROM ({LATEST_CLAIMS_SQL}) JOIN first_rows USING (ClaimID)
      WHERE reported <= DATE '2024-12-31' AND ServiceDate BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'),
cumulative AS (SELECT a.age, k.lag, coalesce((SELECT sum(Amount) FROM c WHERE c.age = a.age AND c.lag <= k.lag), 0.0) AS total
               FROM range(12) a(age), range(12) k(lag)),
factors AS (SELECT now.lag, CASE WHEN sum(now.total) = 0 THEN 1.0 ELSE sum(later.total) / sum(now.total) END AS factor
            FROM cumulative now JOIN cumulative later ON later.age = now.age AND later.lag = now.lag + 1
            WHERE now.age > now.lag GROUP BY now.lag)
SELECT printf('%d-Q%d', 2024 - age // 4, 4 - age % 4) AS service_quarter, total AS reported_amount,
       total * coalesce((SELECT product(factor) FROM factors WHERE factors.lag >= age), 1.0) AS expected_amount
FROM cumulative WHERE lag = age
"""

PLAN_MEMBER_MONTH_COST_SQL = f"""
WITH m AS (SELECT MemberID, PlanType, strftime(EnrollDate, '%Y-%m') AS since FROM ({silver.CLEAN_MEMBERS_SQL})
           WHERE MemberID IS NOT NULL AND EnrollDate IS NOT NULL),
months AS (SELECT strftime(month, '%Y-%m') AS Month FROM range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(month)),
c AS (SELECT MemberID, strftime(ClaimDate, '%Y-%m') AS Month, Amount FROM ({REPORT_CLAIMS_SQL}))
SELECT months.Month, PlanType, count(DISTINCT m.MemberID)::BIGINT AS members, count(c.MemberID)::BIGINT AS claims,
       coalesce(sum(Amount), 0.0) AS total_amount, coalesce(sum(Amount), 0.0) / count(DISTINCT m.MemberID) AS cost_per_member
FROM months JOIN m ON since <= months.Month LEFT JOIN c ON c.MemberID = m.MemberID AND c.Month = months.Month
GROUP BY ALL
"""

PROVIDER_CASE_MIX_INDEX_SQL = f"""
WITH c AS (SELECT ProviderID, Amount, upper(left(list_filter(
               list_transform(string_split(ICD10Codes, ';'), lambda t: trim(t, ' ')), lambda t: t <> '')[1], 3)) AS grp
           FROM ({REPORT_CLAIMS_SQL})),
e AS (SELECT *, avg(Amount) OVER (PARTITION BY grp) AS mean FROM c)
SELECT ProviderID, count(*)::BIGINT AS n_claims, sum(Amount) AS actual_amount, sum(mean) AS expected_amount,
       CASE WHEN sum(mean) > 0 THEN sum(Amount) / sum(mean) END AS cost_index
FROM e GROUP BY ProviderID
"""

GOLD_AMOUNT_RECONCILIATION_SQL = f"""
WITH g AS (SELECT ClaimID, count(*) AS n, sum(Amount) AS total FROM ({gold.FRAUD_DETECTION_SQL}) GROUP BY ALL),
c AS (SELECT ClaimID, strftime(ClaimDate, '%Y-%m') AS ClaimMonth, Amount FROM ({LATEST_CLAIMS_SQL}))
SELECT ClaimMonth, CASE WHEN n IS NULL THEN 'missing' WHEN n > 1 THEN 'repeated' WHEN total <> Amount THEN 'outdated' ELSE 'equal' END AS outcome,
       count(*)::BIGINT AS n_claims, sum(Amount) AS claim_amount, coalesce(sum(n), 0)::BIGINT AS gold_rows, coalesce(sum(total), 0.0) AS gold_amount
FROM c LEFT JOIN g USING (ClaimID) GROUP BY ALL
"""

SPECIALTY_PEER_WEEKEND_SHARE_SQL = f"""
WITH s AS (SELECT DISTINCT ProviderID, lower(trim(Specialty, ' ')) AS specialty FROM ({silver.PROVIDER_SPECIALTIES_SQL})
           WHERE trim(Specialty, ' ') <> ''),
c AS (SELECT ProviderID, specialty, printf('%d-Q%d', year(ClaimDate), quarter(ClaimDate)) AS quarter, dayofweek(ClaimDate) IN (0, 6) AS weekend
      FROM ({REPORT_CLAIMS_SQL}) LEFT JOIN s USING (ProviderID) WHERE ProviderID IS NOT NULL AND ClaimDate IS NOT NULL),
p AS (SELECT ProviderID, specialty, quarter, count(*) AS n, count(*) FILTER (WHERE weekend) AS w FROM c GROUP BY ALL),
o AS (SELECT a.*, (SELECT sum(b.w) / sum(b.n) FROM p b WHERE b.specialty IS NOT DISTINCT FROM a.specialty
                   AND b.quarter = a.quarter AND b.ProviderID <> a.ProviderID) AS peer_share FROM p a)
SELECT ProviderID, specialty, quarter, n::BIGINT AS n_claims, w::BIGINT AS weekend_claims, w / n AS weekend_share, peer_share,
       coalesce(n >= 20 AND w / n - peer_share > 3 * sqrt(peer_share * (1 - peer_share) / n), false) AS is_high
FROM o
"""
