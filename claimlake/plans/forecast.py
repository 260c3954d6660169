"""Forecast of the members whose care will cost most next year.

The model learns from the year before ``cutoff``: what was known of every
member a year earlier, and who then became costly. It is applied to what is
known at the cutoff, so no later claim has a part in any score.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.cleansing import strict_date
from claimlake.operators.stats import nearest_rank_quantiles
from claimlake.plans import silver
from claimlake.plans.claims import report_claims_from_raw
from claimlake.plans.fraud_model import fit_cached
from claimlake.sources.catalog import ensure_checkpoint_dir

FEATURES = ["year_amount", "older_amount", "year_claims", "older_claims", "largest_claim", "providers", "since_last", "age", "enrolled_days"]


def member_features(claims: DataFrame, members: DataFrame, cutoff: Column) -> DataFrame:
    """One row per member with :data:`FEATURES`, from claims dated before ``cutoff`` only."""
    recent = F.col("ClaimDate") >= F.add_months(cutoff, -12)
    amount = F.greatest("Amount", F.lit(0.0))
    past = claims.filter(F.col("ClaimDate") < cutoff).groupBy("MemberID").agg(
        F.log1p(F.sum(F.when(recent, amount).otherwise(0.0))).alias("year_amount"),
        F.log1p(F.sum(F.when(recent, 0.0).otherwise(amount))).alias("older_amount"),
        F.log1p(F.count_if(recent)).alias("year_claims"),
        F.log1p(F.count_if(~recent)).alias("older_claims"),
        F.log1p(F.max(amount)).alias("largest_claim"),
        F.log1p(F.count_distinct("ProviderID")).alias("providers"),
        F.log1p(F.datediff(cutoff, F.max("ClaimDate"))).alias("since_last"),
    )
    born, enrolled = strict_date("DateOfBirth"), F.col("EnrollDate")
    about = members.select(
        "MemberID",
        (F.datediff(cutoff, born) / 36525.0).alias("age"),
        (F.greatest(F.datediff(cutoff, enrolled), F.lit(0)) / 3652.5).alias("enrolled_days"),
    )
    never = F.log1p(F.lit(3653.0))  # as if the last claim was ten years ago
    rows = about.join(past, "MemberID", "left").withColumn("since_last", F.coalesce("since_last", never))
    return rows.select("MemberID", *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in FEATURES])


def costly_members(claims: DataFrame, members: DataFrame, start: Column) -> DataFrame:
    """MemberID and label: 1 if the member's cost in the year from ``start`` on is above 0 and in the highest tenth."""
    cost = claims.filter((F.col("ClaimDate") >= start) & (F.col("ClaimDate") < F.add_months(start, 12))).groupBy("MemberID").agg(F.sum("Amount").alias("cost"))
    costs = members.select("MemberID").join(cost, "MemberID", "left").select("MemberID", F.coalesce("cost", F.lit(0.0)).alias("cost")).checkpoint()
    # Fewer than a tenth cost more than the first tenth's least member: the same rank as from below, with signs turned.
    tenth = nearest_rank_quantiles(costs.select(F.lit(0).alias("all"), (-F.col("cost")).alias("saved")), ["all"], "saved", ["0.1"], ["least"])
    least = tenth.select(F.max("least")).scalar()
    return costs.select("MemberID", ((F.col("cost") > 0) & (-F.col("cost") <= least)).cast("int").alias("label"))


def high_cost_forecast(claims: DataFrame, members: DataFrame, cutoff: dt.date | str = "2024-01-01") -> DataFrame:
    """MemberID, label (costly in the year from ``cutoff`` on) and risk_score, the chance of it seen from before."""
    spark = claims.sparkSession
    ensure_checkpoint_dir(spark)
    # Features and labels of both years read the same few columns, so these are computed once.
    claims = claims.select("MemberID", "ProviderID", "ClaimDate", "Amount").checkpoint()
    members = members.filter(F.col("MemberID").isNotNull()).select("MemberID", "DateOfBirth", "EnrollDate").checkpoint()
    end = F.lit(str(cutoff)).cast("date")
    start = F.add_months(end, -12)
    known = member_features(claims, members, start).join(costly_members(claims, members, start), "MemberID").checkpoint()
    now = member_features(claims, members, end)
    labels = costly_members(claims, members, end)
    if known.select("label").distinct().count() < 2:  # nothing to tell apart yet: all are as likely
        return labels.select("MemberID", "label", F.lit(0.5).alias("risk_score"))
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(regParam=0.01)]
    model = fit_cached(Pipeline(stages=stages), known)
    scored = model.transform(now).select("MemberID", vector_to_array("probability")[1].alias("risk_score"))
    return labels.join(scored, "MemberID")


def member_high_cost_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which members will be among the costliest tenth next year."""
    return high_cost_forecast(report_claims_from_raw(spark, data_dir), silver.silver_members(spark, data_dir))
