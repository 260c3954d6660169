"""CSV quoting and code pairs, on rows made up for these tests."""

from __future__ import annotations

from claimlake.plans.lakehouse import claim_code_pairs


def test_claim_code_pairs(spark, tmp_path, small_dir):
    raw = spark.read.parquet(f"{small_dir}/claim_submissions.parquet").limit(1)
    rows = [("C1 ", "A; B", "1;2"), ("C2", None, "1"), ("C3", "", "9"), ("C3", "", "9")]
    fields = raw.schema.fields
    values = [tuple(dict(ClaimID=a, ICD10Codes=b, CPTCodes=c).get(f.name) for f in fields) for a, b, c in rows]
    spark.createDataFrame(values, raw.schema).write.parquet(f"{tmp_path}/claim_submissions.parquet")
    found = sorted(tuple(r) for r in claim_code_pairs(spark, str(tmp_path)).collect())
    assert found == [("C1", " B", "1"), ("C1", " B", "2"), ("C1", "A", "1"), ("C1", "A", "2"), ("C3", "", "9"), ("C3", "", "9")]
