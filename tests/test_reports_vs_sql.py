"""Report plans agree with their DuckDB statements on the odd tables."""

from __future__ import annotations

import pytest

from claimlake.plans import claims, reports
from tests.compare import assert_same_rows

CASES = {
    "latest_claims": (
        lambda s, d: claims.latest_claims(claims.bronze.bronze_claims(s, d)),
        claims.LATEST_CLAIMS_SQL,
    ),
    "member_monthly_claims": (reports.member_monthly_claims, reports.MEMBER_MONTHLY_CLAIMS_SQL),
    "provider_monthly_revenue_growth": (
        reports.provider_monthly_revenue_growth,
        reports.PROVIDER_MONTHLY_REVENUE_GROWTH_SQL,
    ),
    "member_claim_gaps": (reports.member_claim_gaps, reports.MEMBER_CLAIM_GAPS_SQL),
    "member_rolling_30d_amount": (reports.member_rolling_30d_amount, reports.MEMBER_ROLLING_30D_AMOUNT_SQL),
    "diagnosis_frequency": (reports.diagnosis_frequency, reports.DIAGNOSIS_FREQUENCY_SQL),
    "procedure_frequency": (reports.procedure_frequency, reports.PROCEDURE_FREQUENCY_SQL),
    "diagnosis_procedure_cooccurrence": (
        reports.diagnosis_procedure_cooccurrence,
        reports.DIAGNOSIS_PROCEDURE_COOCCURRENCE_SQL,
    ),
    "specialty_revenue": (reports.specialty_revenue, reports.SPECIALTY_REVENUE_SQL),
    "state_claim_summary": (reports.state_claim_summary, reports.STATE_CLAIM_SUMMARY_SQL),
    "status_mix_by_month": (reports.status_mix_by_month, reports.STATUS_MIX_BY_MONTH_SQL),
    "channel_status_rollup": (reports.channel_status_rollup, reports.CHANNEL_STATUS_ROLLUP_SQL),
    "claim_processing_lag": (reports.claim_processing_lag, reports.CLAIM_PROCESSING_LAG_SQL),
    "inactive_provider_claims": (reports.inactive_provider_claims, reports.INACTIVE_PROVIDER_CLAIMS_SQL),
    "near_duplicate_claims": (reports.near_duplicate_claims, reports.NEAR_DUPLICATE_CLAIMS_SQL),
    "age_band_summary": (reports.age_band_summary, reports.AGE_BAND_SUMMARY_SQL),
    "member_provider_breadth": (reports.member_provider_breadth, reports.MEMBER_PROVIDER_BREADTH_SQL),
    "provider_amount_outliers": (reports.provider_amount_outliers, reports.PROVIDER_AMOUNT_OUTLIERS_SQL),
    "provider_amount_quantiles": (reports.provider_amount_quantiles, reports.PROVIDER_AMOUNT_QUANTILES_SQL),
    "diagnosis_amount_outliers": (reports.diagnosis_amount_outliers, reports.DIAGNOSIS_AMOUNT_OUTLIERS_SQL),
    "enrollment_cohort_activity": (
        reports.enrollment_cohort_activity,
        reports.ENROLLMENT_COHORT_ACTIVITY_SQL,
    ),
    "top_members_by_amount": (reports.top_members_by_amount, reports.TOP_MEMBERS_BY_AMOUNT_SQL),
    "top_providers_by_revenue": (reports.top_providers_by_revenue, reports.TOP_PROVIDERS_BY_REVENUE_SQL),
    "provider_audit_outcomes": (reports.provider_audit_outcomes, reports.PROVIDER_AUDIT_OUTCOMES_SQL),
    "same_day_claim_counts": (reports.same_day_claim_counts, reports.SAME_DAY_CLAIM_COUNTS_SQL),
    "repeat_procedure_claims": (reports.repeat_procedure_claims, reports.REPEAT_PROCEDURE_CLAIMS_SQL),
    "provider_denial_rate_trend": (reports.provider_denial_rate_trend, reports.PROVIDER_DENIAL_RATE_TREND_SQL),
    "member_provider_switching": (reports.member_provider_switching, reports.MEMBER_PROVIDER_SWITCHING_SQL),
    "provider_weekend_claim_share": (
        reports.provider_weekend_claim_share,
        reports.PROVIDER_WEEKEND_CLAIM_SHARE_SQL,
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd_dir, duck_odd, name):
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, odd_dir), duck_odd, sql)


def test_top_members_are_ordered(spark, odd_dir):
    rows = reports.top_members_by_amount(spark, odd_dir).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    totals = [r["TotalAmount"] for r in rows]
    assert totals == sorted(totals, reverse=True)
