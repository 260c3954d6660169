"""Jobs that use their claims several times compute them once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimlake.plans import forecast, networks

N = 400


@pytest.fixture
def counted_claims(spark):
    """Made-up claims, and the number of rows computed so far."""
    seen = spark.sparkContext.accumulator(0)

    def count(member: str) -> str:
        seen.add(1)
        return member

    claims = spark.range(0, N, 1, 4).select(
        F.format_string("C%05d", "id").alias("ClaimID"),
        F.udf(count, "string").asNondeterministic()(F.format_string("M%03d", F.col("id") % 40)).alias("MemberID"),
        F.format_string("P%02d", F.col("id") % 7).alias("ProviderID"),
        F.date_add(F.lit("2022-01-01").cast("date"), (F.col("id") * 5 % 1000).cast("int")).alias("ClaimDate"),
        F.lit("2022-01-01").cast("date").alias("ServiceDate"),
        F.lit("Paid").alias("Status"),
        (F.col("id") * 37 % 1000).cast("double").alias("Amount"),
        F.lit("A10;B20").alias("ICD10Codes"), F.lit("100").alias("CPTCodes"), F.lit("EDI").alias("SubmissionChannel"),
        F.lit("2024-12-31").cast("timestamp").alias("IngestTimeStamp"),
    )
    return claims, seen


def test_similar_pairs_compute_claims_once_without_a_row_per_hash(counted_claims):
    claims, seen = counted_claims
    pairs = networks.similar_pairs(claims, threshold=0.9)
    assert {(r.provider_a, r.provider_b) for r in pairs.collect()} == {(f"P0{a}", f"P0{b}") for a in range(7) for b in range(a + 1, 7)}
    assert seen.value == N


def test_forecast_computes_claims_once(spark, counted_claims):
    claims, seen = counted_claims
    members = spark.range(40).select(
        F.format_string("M%03d", "id").alias("MemberID"), F.lit("1980-01-01").alias("DateOfBirth"), F.lit("2020-01-01").cast("date").alias("EnrollDate")
    )
    assert forecast.high_cost_forecast(claims, members).count() == 40
    assert seen.value == N
