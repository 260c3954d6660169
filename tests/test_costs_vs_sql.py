"""Cost reports agree with their DuckDB statements on the odd tables, and with a case worked by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from claimlake.plans import costs
from tests.compare import assert_same_rows

CASES = {
    "member_care_episodes": (costs.member_care_episodes, costs.MEMBER_CARE_EPISODES_SQL),
    "claims_incurred_estimate": (costs.claims_incurred_estimate, costs.CLAIMS_INCURRED_ESTIMATE_SQL),
    "plan_member_month_cost": (costs.plan_member_month_cost, costs.PLAN_MEMBER_MONTH_COST_SQL),
    "provider_case_mix_index": (costs.provider_case_mix_index, costs.PROVIDER_CASE_MIX_INDEX_SQL),
    "gold_amount_reconciliation": (costs.gold_amount_reconciliation, costs.GOLD_AMOUNT_RECONCILIATION_SQL),
    "specialty_peer_weekend_share": (costs.specialty_peer_weekend_share, costs.SPECIALTY_PEER_WEEKEND_SHARE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd_dir, duck_odd, name):
    report, sql = CASES[name]
    assert_same_rows(report(spark, odd_dir), duck_odd, sql)


def test_chain_ladder_by_hand(spark):
    """Made-up claims: the third quarter grew by half after its first report, so the fourth is expected to."""
    claims = spark.sql("""
        SELECT ClaimID, 'M' MemberID, 'P' ProviderID, CAST(care AS date) ClaimDate, CAST(care AS date) ServiceDate, 'Paid' Status, Amount,
               'A' ICD10Codes, 'B' CPTCodes, 'Fax' SubmissionChannel, '' Notes, to_timestamp(seen) IngestTimeStamp
        FROM VALUES ('1', '2024-07-01', 100.0D, '2024-07-09'), ('2', '2024-08-01', 50.0D, '2024-10-02'), ('3', '2024-10-01', 200.0D, '2024-10-05'),
                    ('4', '2024-10-01', 999.0D, '2025-02-01'), ('5', '2024-10-01', 999.0D, NULL) t(ClaimID, care, Amount, seen)""")
    got = {r.service_quarter: (r.reported_amount, r.expected_amount) for r in costs.incurred_estimate(claims).collect()}
    assert len(got) == 12
    assert {q: v for q, v in got.items() if v != (0.0, 0.0)} == {"2024-Q3": (150.0, 150.0), "2024-Q4": (200.0, 300.0)}


def test_episodes_by_hand(spark):
    """Made-up care: thirty days apart is one episode, thirty-one are two; two claims of a day count twice."""
    days = ["2024-01-01", "2024-01-31", "2024-01-31", "2024-03-02"]
    claims = spark.createDataFrame([("M", d, None, "P", 2.0) for d in days] + [("N", None, None, "P", 1.0)], "MemberID string, d string, c string, ProviderID string, Amount double")
    claims = claims.selectExpr("MemberID", "CAST(c AS date) ServiceDate", "CAST(d AS date) ClaimDate", "ProviderID", "Amount")
    got = sorted(tuple(r) for r in costs.care_episodes(claims).collect())
    day = dt.date.fromisoformat
    assert got == [("M", 1, day(days[0]), day(days[1]), 3, 1, 6.0), ("M", 2, day(days[3]), day(days[3]), 1, 1, 2.0)]
