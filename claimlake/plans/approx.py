"""Approximate aggregates that stay cheap for the largest groups.

HyperLogLog distinct counts and Greenwald-Khanna percentiles keep a sketch of
bounded size per group and merge partial sketches map-side, so a provider
billed on a large share of claims costs little memory, and a small one less.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.plans.claims import report_claims_from_raw
from claimlake.plans.reports import coded_lines


def members_per_provider(claims: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact claim count and HyperLogLog distinct-member estimate per provider, with relative deviation ``rsd``.

    A sketch starts as a list of the few members seen and takes its full size
    only for providers with thousands, so many small providers need little
    memory and shuffle.
    """
    registers = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)
    # Sketches pass over '' but not over its hash; NULL is left out.
    member = F.when(F.col("MemberID").isNotNull(), F.xxhash64("MemberID"))
    return (
        claims.filter(F.col("ProviderID").isNotNull())
        .groupBy("ProviderID")
        .agg(
            F.count(F.lit(1)).alias("n_claims"),
            F.hll_sketch_estimate(F.hll_sketch_agg(member, registers)).alias("approx_members"),
        )
    )


def approx_members_per_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct members per provider."""
    return members_per_provider(report_claims_from_raw(spark, data_dir))


def amount_quantiles_by_code(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per diagnosis code: exact line count and approximate median / p90 (rank error <= n / accuracy)."""
    q = F.percentile_approx("Amount", [0.5, 0.9], accuracy)
    return (
        lines.groupBy("ICD10Codes")
        .agg(F.count(F.lit(1)).alias("n_lines"), q.alias("q"))
        .select("ICD10Codes", "n_lines", F.col("q")[0].alias("approx_median"), F.col("q")[1].alias("approx_p90"))
    )


def approx_amount_quantiles_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of line amount per diagnosis code."""
    return amount_quantiles_by_code(coded_lines(spark, data_dir))


def heavy_hitters(claims: DataFrame, share: float = 0.01) -> DataFrame:
    """Providers with at least ``share`` of all claims, from one pass over the claims.

    Counts are combined map-side into one row per provider; the total N is
    taken from that small aggregate as a scalar subquery, so the claims are
    scanned once. The counts are exact, which is within any error bound.
    """
    counts = claims.groupBy("ProviderID").agg(F.count(F.lit(1)).alias("est_claims"))
    total = counts.select(F.sum("est_claims")).scalar()
    return counts.filter(F.col("ProviderID").isNotNull() & (F.col("est_claims") >= total * F.lit(share)))


def approx_heavy_provider_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers accounting for at least one percent of claims."""
    return heavy_hitters(report_claims_from_raw(spark, data_dir))
