"""Cross-checks between layers that must hold on any input."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimlake.plans import bronze, gold, silver


def test_fraud_rows_equal_claim_lines_and_totals_agree(spark, odd_dir):
    lines = silver.silver_claim_lines(spark, odd_dir)
    members = silver.silver_members(spark, odd_dir)
    providers = silver.silver_providers(spark, odd_dir)
    diagnosis = silver.silver_diagnosis(spark, odd_dir)
    n_lines, line_sum = lines.agg(F.count(F.lit(1)), F.sum("Amount")).first()
    fraud = gold.fraud_detection(lines, members, providers, diagnosis)
    assert fraud.count() == n_lines
    comp = gold.compliance(lines, members).agg(F.sum("ClaimCount"), F.sum("TotalAmount")).first()
    kpis = gold.provider_kpis(lines, providers).agg(F.sum("TotalClaims"), F.sum("TotalRevenue")).first()
    assert comp[0] == kpis[0] == n_lines
    assert math.isclose(comp[1], line_sum, rel_tol=1e-9) and math.isclose(kpis[1], line_sum, rel_tol=1e-9)


well_typed = st.lists(
    st.tuples(
        st.dates(min_value=dt.date(2020, 1, 1), max_value=dt.date(2026, 12, 31)),
        st.sampled_from(["Paid", "Denied", "pending", "In Review", " Paid", None]),
        st.one_of(st.none(), st.integers(-100000, 2000000).map(lambda c: c / 100)),
    ),
    min_size=1,
    max_size=20,
)


@settings(max_examples=10, deadline=None)
@given(rows=well_typed)
def test_batch_and_stream_cleaning_agree(spark, rows):
    text = [(f"C{i}", d.isoformat(), s, None if a is None else repr(a)) for i, (d, s, a) in enumerate(rows)]
    typed = [(f"C{i}", d.isoformat(), s, a) for i, (d, s, a) in enumerate(rows)]
    batch = bronze.clean_claims_batch(
        spark.createDataFrame(text, "ClaimID string, ClaimDate string, Status string, Amount string")
        .withColumns({c: F.lit(None).cast("string") for c in
                      ["MemberID", "ProviderID", "ServiceDate", "ICD10Codes", "CPTCodes", "IngestTimeStamp"]})
    ).select("ClaimID", "ClaimDate", "Status", "Amount")
    stream = bronze.clean_claims_stream(
        spark.createDataFrame(typed, "ClaimID string, ClaimDate string, Status string, Amount double")
        .withColumns({c: F.lit(None).cast("string") for c in ["MemberID", "ProviderID", "ICD10Codes", "CPTCodes"]}),
        as_of="2025-01-01",
    ).select("ClaimID", "ClaimDate", "Status", "Amount")
    assert sorted(map(tuple, batch.collect())) == sorted(map(tuple, stream.collect()))
