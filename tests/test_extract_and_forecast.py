"""Extracts give no identifiers away; forecasts don't look ahead."""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import functions as F

from claimlake.plans import extracts, forecast, silver
from claimlake.plans.claims import report_claims_from_raw


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_tokens_are_hmacs(spark):
    texts = ["C1", "", "é", None, "x" * 200]
    for secret in ("short", "longer than one block " * 5):
        df = spark.createDataFrame([(t,) for t in texts], "id string").coalesce(1)
        got = [r[0] for r in df.select(extracts.keyed_token("id", secret)).collect()]
        assert got == [t if t is None else hmac.new(secret.encode(), t.encode(), hashlib.sha256).hexdigest() for t in texts]


def test_extract_by_hand(spark):
    # Made-up members and claims: a birthday, a very old member, a bad birth date, an unknown member.
    members = spark.createDataFrame(
        [("M1", "1980-03-02", "TX"), ("M2", "1900-01-01", "CA"), ("M3", "02/03/1980", None)], "MemberID string, DateOfBirth string, State string"
    )
    claims = spark.sql("""
        SELECT ClaimID, MemberID, 'P' ProviderID, CAST(day AS date) ClaimDate, 'Paid' Status, 1.0D Amount, 'A' ICD10Codes, 'B' CPTCodes, 'secret' Notes
        FROM VALUES ('1', 'M1', '2024-03-01'), ('2', 'M1', '2024-03-02'), ('3', 'M2', '2024-01-01'), ('4', 'M3', '2024-01-01'),
                    ('5', 'M9', '2024-01-01'), ('6', NULL, NULL), ('7', 'M1', '1970-01-01') t(ClaimID, MemberID, day)""")
    out = extracts.without_identifiers(claims, members, "k")
    assert out.columns[2:] == ["ProviderID", "claim_year", "age", "State", "Status", "Amount", "ICD10Codes", "CPTCodes"]
    expected = [(2024, 43, "TX"), (2024, 44, "TX"), (2024, 90, "CA"), (2024, None, None), (2024, None, None), (None, None, None), (1970, None, "TX")]
    assert rows(out.select("claim_year", "age", "State")) == sorted(expected, key=repr)
    assert out.select("claim_token").distinct().count() == 7
    assert out.select("member_token").distinct().count() == 5


def test_extract_repeats_only_with_its_secret(spark, odd_dir):
    tokens = [extracts.deidentified_claims_extract(spark, odd_dir, s).select("claim_token") for s in ("a", "a", None)]
    assert tokens[0].exceptAll(tokens[1]).isEmpty()
    assert tokens[0].join(tokens[2], "claim_token").isEmpty()


def test_later_claims_change_no_score(spark, odd_dir):
    claims, members = report_claims_from_raw(spark, odd_dir), silver.silver_members(spark, odd_dir)
    late = F.col("ClaimDate") >= "2024-01-01"
    changed = claims.withColumn("Amount", F.when(late, F.col("Amount") * -7).otherwise(F.col("Amount")))
    scores = [
        {r.MemberID: round(r.risk_score, 9) for r in forecast.high_cost_forecast(c, members).collect()}
        for c in (claims, changed, claims.filter(~late | F.col("ClaimDate").isNull()))
    ]
    assert scores[0] == scores[1] == scores[2]
    assert len(set(scores[0].values())) > 100


def test_labels_mark_the_costliest_tenth(spark):
    # Made-up costs: ties at the border, so that more than a tenth may share a label.
    costs = [0.0] * 20 + [5.0] * 5 + [9.0, 9.0, 7.0, 7.0, 7.0]
    members = spark.createDataFrame([(f"M{i}",) for i in range(len(costs))], "MemberID string")
    claims = spark.createDataFrame([(f"M{i}", c) for i, c in enumerate(costs) if c], "MemberID string, Amount double").withColumn("ClaimDate", F.lit("2024-05-05").cast("date"))
    got = {r.MemberID: r.label for r in forecast.costly_members(claims, members, F.lit("2024-01-01").cast("date")).collect()}
    assert got == {f"M{i}": int(c > 0 and sum(x > c for x in costs) < len(costs) / 10) for i, c in enumerate(costs)}
