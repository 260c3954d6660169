"""A named lakehouse is found again by name, replaces its reports on each load, and leaves nothing after a teardown."""

from __future__ import annotations

import os
import uuid

import pytest

from claimlake.plans import bronze, gold, lakehouse, silver
from claimlake.sources.catalog import Lakehouse
from claimlake.sources.raw import read_raw


@pytest.fixture()
def name(spark):
    chosen = f"named_{uuid.uuid4().hex[:8]}"
    yield chosen
    lakehouse.drop_lakehouse(Lakehouse.named(spark, chosen))


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_schemas_of_others_are_left_alone(spark, name):
    spark.sql(f"CREATE SCHEMA {name}_gold")
    with pytest.raises(ValueError, match="belongs to no lakehouse"):
        Lakehouse.named(spark, name)
    spark.sql(f"DROP SCHEMA {name}_gold")


def test_reports_after_each_load_equal_a_build_from_all_loads(spark, odd_dir, name):
    lake = Lakehouse.named(spark, name)
    members, providers, diagnosis = (
        load(spark, odd_dir) for load in (bronze.bronze_members, bronze.bronze_providers, bronze.bronze_diagnosis)
    )
    lakehouse.load_reference_tables(lake, members, providers, diagnosis)
    claims = read_raw(spark, odd_dir, "claim_submissions")
    early = claims.filter("IngestTimeStamp < '2023'")
    for load, so_far in ((early, early), (claims.exceptAll(early), claims)):
        lakehouse.refresh_reports(lake, load)
        lines = silver.claim_lines(bronze.clean_claims_batch(so_far))
        expected = gold.compliance(lines, silver.clean_members(members)).select("MemberID", "ClaimCount")
        assert rows(lake.read("gold", "compliance").select("MemberID", "ClaimCount")) == rows(expected)


def test_silver_jobs_write_to_the_callers_lakehouse(spark, odd_dir, name):
    lake = Lakehouse.named(spark, name)
    for _ in range(2):  # the second run replaces the first
        written = lakehouse.clean_diagnosis_silver(spark, odd_dir, lake)
        assert rows(Lakehouse.named(spark, name).read("silver", "diagnosis")) == rows(written)


def test_line_breaks_in_notes_stay_in_their_row(spark, name, tmp_path):
    # Made-up claims whose notes hold line breaks, quotes and commas.
    header = "ClaimID,MemberID,ProviderID,ClaimDate,ServiceDate,Status,Amount,ICD10Codes,CPTCodes,SubmissionChannel,Notes,IngestTimeStamp"
    (tmp_path / "claims.csv").write_text(
        f'{header}\nC1,M1,P1,2024-01-01,,Paid,5,A00.1,,Fax,"first\nsecond, ""third""\n",2024-01-02 00:00:00\nC2,M2,P2,,,,,,,,,\n'
    )
    table = bronze.load_claims_batch(Lakehouse.named(spark, name), str(tmp_path / "claims.csv"))
    assert rows(table.select("ClaimID", "Notes", "Amount")) == [("C1", 'first\nsecond, "third"\n', 5.0), ("C2", None, 0.0)]
