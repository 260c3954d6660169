"""Physical plans stay JVM-side, join by keys, and keep exact results under skew."""

from __future__ import annotations

import random

import pytest

from claimlake.operators.stats import nearest_rank_quantiles
from claimlake.plans import approx, gold, lakehouse, quality, reports, silver

LAZY_QUERIES = {
    "claim_lines": silver.silver_claim_lines,
    "claim_lines_with_stream": lakehouse.claim_lines_with_stream,
    "provider_unified": lambda s, d: silver.provider_unified(silver.silver_providers(s, d)),
    "fraud_detection": gold.fraud_detection_from_raw,
    "fraud_detection_claim_grain": lakehouse.fraud_detection_claim_grain,
    "compliance": gold.compliance_from_raw,
    "provider_kpis": gold.provider_kpis_from_raw,
    "member_rolling_30d_amount": reports.member_rolling_30d_amount,
    "near_duplicate_claims": reports.near_duplicate_claims,
    "repeat_procedure_claims": reports.repeat_procedure_claims,
    "provider_amount_quantiles": reports.provider_amount_quantiles,
    "claim_processing_lag": reports.claim_processing_lag,
    "diagnosis_procedure_cooccurrence": reports.diagnosis_procedure_cooccurrence,
    "provider_monthly_revenue_growth": reports.provider_monthly_revenue_growth,
    "orphan_claim_references": quality.orphan_claim_references,
    "claim_resubmission_changes": quality.claim_resubmission_changes,
    "approx_heavy_provider_hitters": approx.approx_heavy_provider_hitters,
}
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"]


@pytest.mark.parametrize("name", sorted(LAZY_QUERIES))
def test_plan_is_jvm_side_and_key_joined(spark, small_dir, name):
    df = LAZY_QUERIES[name](spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_claim_scan_reads_only_needed_columns(spark, small_dir):
    df = gold.compliance_from_raw(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line and "claim_submissions" in line]
    assert scan, plan
    assert all("Notes" not in line and "SubmissionChannel" not in line for line in scan)


def _nearest_rank(values, p):
    ordered = sorted(values)
    n = len(ordered)
    from decimal import ROUND_CEILING, Decimal

    k = int((Decimal(str(p)) * n).to_integral_value(rounding=ROUND_CEILING))
    return ordered[max(k, 1) - 1]


def test_nearest_rank_quantiles_with_a_hot_group(spark):
    rng = random.Random(5)
    # Made-up values: one group holds a third of the rows, others are small; NULL values are skipped.
    rows = [("hot", float(rng.randint(0, 500))) for _ in range(3000)]
    rows += [(f"g{i % 300}", float(rng.randint(-50, 50))) for i in range(6000)]
    rows += [("hot", None), (None, 3.0), (None, 1.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {
        r["g"]: (r["n"], r["q_0_5"], r["q_0_9"], r["q_0_99"])
        for r in nearest_rank_quantiles(df, ["g"], "v", ["0.5", "0.9", "0.99"], partitions=16).collect()
    }
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    expected = {
        g: (len(vs), _nearest_rank(vs, 0.5), _nearest_rank(vs, 0.9), _nearest_rank(vs, 0.99))
        for g, vs in groups.items()
    }
    assert got == expected


def test_dedup_limits_each_key_before_the_shuffle(spark, small_dir):
    plan = silver.silver_claim_lines(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    lines = plan.split("\n")
    partial = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line]
    exchange = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(ClaimID" in line]
    assert partial and exchange and min(exchange) < max(partial)


def test_fraud_report_shuffles_claim_lines_once(spark, small_dir):
    df = gold.fraud_detection_from_raw(spark, small_dir)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in final


def test_raw_scan_adds_no_shuffle(spark):
    from claimlake.sources.catalog import Lakehouse
    from claimlake.sources.raw import read_raw

    folder = Lakehouse.create(spark, "raw_split").location("raw")
    spark.range(10_000).selectExpr("cast(id as string) AS ClaimID").coalesce(1).write.parquet(f"{folder}/one.parquet")
    assert "Exchange" not in read_raw(spark, folder, "one")._jdf.queryExecution().executedPlan().toString()
