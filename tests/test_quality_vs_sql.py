"""Data-quality plans agree with their DuckDB statements on the odd tables."""

from __future__ import annotations

import pytest

from claimlake.plans import quality
from tests.compare import assert_same_rows

CASES = {
    "claims_parse_audit": (quality.claims_parse_audit, quality.CLAIMS_PARSE_AUDIT_SQL),
    "quarantine_invalid_claims": (quality.quarantine_invalid_claims, quality.QUARANTINE_INVALID_CLAIMS_SQL),
    "orphan_claim_references": (quality.orphan_claim_references, quality.ORPHAN_CLAIM_REFERENCES_SQL),
    "diagnosis_description_conflicts": (
        quality.diagnosis_description_conflicts,
        quality.DIAGNOSIS_DESCRIPTION_CONFLICTS_SQL,
    ),
    "duplicate_member_records": (quality.duplicate_member_records, quality.DUPLICATE_MEMBER_RECORDS_SQL),
    "claim_resubmission_changes": (quality.claim_resubmission_changes, quality.CLAIM_RESUBMISSION_CHANGES_SQL),
    "cross_source_claims": (quality.cross_source_claims, quality.CROSS_SOURCE_CLAIMS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd_dir, duck_odd, name):
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, odd_dir), duck_odd, sql)


def test_quarantine_keeps_every_row(spark, odd_dir):
    from claimlake.sources.catalog import Lakehouse
    from claimlake.sources.raw import read_raw

    raw = read_raw(spark, odd_dir, "claim_submissions")
    lake = Lakehouse.create(spark, "quarantine_test")
    out = quality.quarantine(lake, raw)
    valid = lake.read("bronze", "claims").count()
    held = lake.read("bronze", "claims_quarantine").count()
    assert valid + held == raw.count() == out.count()
    assert held == out.filter("NOT is_valid").count()
