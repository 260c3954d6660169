"""Bronze, silver and gold plans agree with their DuckDB statements."""

from __future__ import annotations

import pytest

from claimlake.plans import bronze, gold, silver
from tests.compare import assert_same_rows

CASES = {
    "bronze_claims": (bronze.bronze_claims, bronze.BRONZE_CLAIMS_SQL),
    "clean_members": (silver.silver_members, silver.CLEAN_MEMBERS_SQL),
    "clean_providers": (silver.silver_providers, silver.CLEAN_PROVIDERS_SQL),
    "clean_diagnosis": (silver.silver_diagnosis, silver.CLEAN_DIAGNOSIS_SQL),
    "provider_specialties": (
        lambda s, d: silver.provider_specialties(silver.silver_providers(s, d)),
        silver.PROVIDER_SPECIALTIES_SQL,
    ),
    "provider_locations": (
        lambda s, d: silver.provider_locations(silver.silver_providers(s, d)),
        silver.PROVIDER_LOCATIONS_SQL,
    ),
    "provider_names": (
        lambda s, d: silver.provider_names(silver.silver_providers(s, d)),
        silver.PROVIDER_NAMES_SQL,
    ),
    "provider_names_whole_word": (
        lambda s, d: silver.provider_names(silver.silver_providers(s, d), whole_word=True),
        silver.PROVIDER_NAMES_WHOLE_WORD_SQL,
    ),
    "provider_unified": (
        lambda s, d: silver.provider_unified(silver.silver_providers(s, d)),
        silver.PROVIDER_UNIFIED_SQL,
    ),
    "claim_lines": (silver.silver_claim_lines, silver.CLAIM_LINES_SQL),
    "claim_lines_keep_uncoded": (
        lambda s, d: silver.silver_claim_lines(s, d, keep_uncoded=True),
        silver.CLAIM_LINES_KEEP_UNCODED_SQL,
    ),
    "claim_lines_trimmed_tokens": (
        lambda s, d: silver.silver_claim_lines(s, d, trim_tokens=True),
        silver.CLAIM_LINES_TRIMMED_TOKENS_SQL,
    ),
    "claim_lines_with_stream": (silver.silver_claim_lines_with_stream, silver.CLAIM_LINES_WITH_STREAM_SQL),
    "fraud_detection": (gold.fraud_detection_from_raw, gold.FRAUD_DETECTION_SQL),
    "fraud_detection_claim_grain": (
        lambda s, d: gold.fraud_detection_from_raw(s, d, grain="claim"),
        gold.FRAUD_DETECTION_CLAIM_GRAIN_SQL,
    ),
    "member_compliance": (gold.compliance_from_raw, gold.MEMBER_COMPLIANCE_SQL),
    "member_compliance_claim_grain": (
        lambda s, d: gold.compliance_from_raw(s, d, grain="claim"),
        gold.MEMBER_COMPLIANCE_CLAIM_GRAIN_SQL,
    ),
    "provider_kpis": (gold.provider_kpis_from_raw, gold.PROVIDER_KPIS_SQL),
    "provider_kpis_claim_grain": (
        lambda s, d: gold.provider_kpis_from_raw(s, d, grain="claim"),
        gold.PROVIDER_KPIS_CLAIM_GRAIN_SQL,
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd_dir, duck_odd, name):
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, odd_dir), duck_odd, sql)


@pytest.mark.parametrize("name", ["claim_lines", "fraud_detection", "provider_kpis", "member_compliance"])
def test_small_tables(spark, small_dir, duck_small, name):
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, small_dir), duck_small, sql)
