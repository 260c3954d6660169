"""A hand-sized case whose results were worked out by hand.

All rows are made up for the test. Claim C1 is loaded twice, C5 has an
unknown member and provider, a padded diagnosis separator and an unparsable
date, C4 an unparsable amount, C6 and C7 a missing code list.
"""

from __future__ import annotations

import pytest

from claimlake.plans import bronze, gold, silver

CLAIMS = [
    ("C1", "M1", "P1", "2024-01-01", "2023-12-31", "Paid", "100", "A10.1;A20.2", "2;1", "Online", None, "2024-01-02 10:00:00"),
    ("C1", "M1", "P1", "2024-01-01", "2023-12-31", "Paid", "100", "A10.1;A20.2", "2;1", "Online", None, "2024-01-02 10:00:00"),
    ("C2", "M2", "P1", "2024-01-02", "2024-01-01", "In Review", "10000", "A10.1", "1", "EDI", None, "2024-01-03 10:00:00"),
    ("C3", "M2", "P2", "2024-01-03", "2024-01-02", "Paid", "10000.25", "A20.2", "1", "EDI", None, "2024-01-04 10:00:00"),
    ("C4", "M2", "P2", "2024-01-03", "2024-01-02", "Denied", "n/a", "A20.2", "1", "EDI", None, "2024-01-04 10:00:00"),
    ("C5", "M9", "P9", "unknown", None, "Paid", "50", "A10.1; A20.2", "1", "Paper", None, None),
    ("C6", "M1", "P1", "2024-01-05", None, "Paid", "70", None, "1", "Online", None, None),
    ("C7", "M1", "P1", "2024-01-06", None, "Paid", "80", "A10.1", None, "Online", None, None),
]
CLAIM_DDL = ", ".join(f"{c} string" for c in bronze.BATCH_CLAIM_COLUMNS)
MEMBER_DDL = "MemberID string, Name string, DateOfBirth string, Gender string, PlanType string, State string, EnrollDate string, Email string"
MEMBERS = [
    ("M1", " Ann ", None, None, None, None, None, None),
    (" M1", "Anne", None, None, None, None, None, None),
    ("M2", "Bo", None, None, None, None, None, None),
]
DIAGNOSIS = [("A10.1", "alpha"), ("A10.1", "beta"), ("A20.2", "gamma")]
PROVIDER_DDL = (
    "ProviderID string, TIN string, Name string, IsActive boolean, Specialties array<string>, "
    "Locations array<struct<Address:string,City:string,State:string>>"
)
PROVIDERS = [
    ("P1", "T1", "Cole, Reed and Hernandez", True, ["Cardiology", "", None],
     [("1 Main St", "City1", "S1"), (None, None, None)]),
    ("P2", "T2", "Anderson", False, [], None),
]


@pytest.fixture(scope="module")
def golden(spark):
    claims = bronze.clean_claims_batch(spark.createDataFrame(CLAIMS, CLAIM_DDL))
    members = silver.clean_members(bronze.members_as_loaded(spark.createDataFrame(MEMBERS, MEMBER_DDL)))
    diagnosis = silver.clean_diagnosis(spark.createDataFrame(DIAGNOSIS, "Code string, Description string"))
    providers = silver.clean_providers(spark.createDataFrame(PROVIDERS, PROVIDER_DDL))
    lines = silver.claim_lines(claims)
    return claims, lines, members, providers, diagnosis


def test_claim_lines(golden):
    _, lines, *_ = golden
    got = sorted((r["ClaimID"], r["ICD10Codes"], r["CPTCodes"], r["Status"], r["Amount"]) for r in lines.collect())
    assert got == [
        ("C1", "A10.1", "1", "Paid", 100.0),
        ("C1", "A20.2", "1", "Paid", 100.0),
        ("C2", "A10.1", "1", "N/A", 10000.0),
        ("C3", "A20.2", "1", "Paid", 10000.25),
        ("C4", "A20.2", "1", "Denied", 0.0),
        ("C5", " A20.2", "1", "Paid", 50.0),
        ("C5", "A10.1", "1", "Paid", 50.0),
    ]


def test_fraud_flags(golden):
    _, lines, members, providers, diagnosis = golden
    rows = gold.fraud_detection(lines, members, providers, diagnosis).collect()
    got = {(r["ClaimID"], r["ICD10Codes"]): (r["MemberName"], r["ProviderName"], r["DiagnosisDescription"],
                                             r["FraudFlag"]) for r in rows}
    dup, normal, high = "Duplicate Claim Same Day", "Normal", "High Value Claim"
    assert got == {
        ("C1", "A10.1"): ("Ann", "Cole, Reed and Hernandez", "alpha", dup),
        ("C1", "A20.2"): ("Ann", "Cole, Reed and Hernandez", "gamma", dup),
        ("C2", "A10.1"): ("Bo", "Cole, Reed and Hernandez", "alpha", normal),
        ("C3", "A20.2"): ("Bo", "Anderson", "gamma", high),
        ("C4", "A20.2"): ("Bo", "Anderson", "gamma", dup),
        ("C5", " A20.2"): ("N/A", "N/A", "N/A", dup),
        ("C5", "A10.1"): ("N/A", "N/A", "alpha", dup),
    }


def test_claim_grain_flags(golden):
    _, lines, members, providers, diagnosis = golden
    rows = gold.fraud_detection(lines, members, providers, diagnosis, grain="claim").collect()
    flags = {(r["ClaimID"], r["ICD10Codes"]): r["FraudFlag"] for r in rows}
    assert flags[("C1", "A10.1")] == "Normal"
    assert flags[("C4", "A20.2")] == "Duplicate Claim Same Day"
    assert flags[("C5", "A10.1")] == "Normal"


def test_compliance(golden):
    _, lines, members, *_ = golden
    got = {r["MemberID"]: (r["MemberName"], r["ClaimCount"], r["TotalAmount"], r["AvgClaimAmount"])
           for r in gold.compliance(lines, members).collect()}
    assert got == {
        "M2": ("Bo", 3, 20000.25, pytest.approx(6666.75)),
        "M1": ("Ann", 2, 200.0, 100.0),
        "M9": (None, 2, 100.0, 50.0),
    }


def test_provider_kpis(golden):
    _, lines, _, providers, _ = golden
    got = {r["ProviderID"]: (r["ProviderName"], r["TotalClaims"], r["AvgClaim"], r["TotalRevenue"], r["UniqueMembers"])
           for r in gold.provider_kpis(lines, providers).collect()}
    assert got == {
        "P1": ("Cole, Reed and Hernandez", 3, 3400.0, 10200.0, 2),
        "P2": ("Anderson", 2, 5000.125, 10000.25, 1),
        "P9": (None, 2, 50.0, 100.0, 1),
    }


def test_provider_flattening(golden):
    *_, providers, _ = golden
    names = sorted(r["Name"] for r in silver.provider_names(providers).collect())
    assert names == sorted(["Cole", "Reed", "Hern", "ez", "Anderson"])
    whole = sorted(r["Name"] for r in silver.provider_names(providers, whole_word=True).collect())
    assert whole == sorted(["Cole", "Reed", "Hernandez", "Anderson"])
    assert [r["Specialty"] for r in silver.provider_specialties(providers).collect()] == ["Cardiology"]
    assert silver.provider_locations(providers).count() == 1
    unified = silver.provider_unified(providers)
    assert unified.filter("ProviderID = 'P1'").count() == 4 * 2 * 3
    assert unified.filter("ProviderID = 'P2'").count() == 1
    assert unified.count() == 25


def test_reload_leaves_lines_unchanged(spark, golden):
    claims, lines, *_ = golden
    twice = silver.claim_lines(claims.unionByName(claims))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, lines.collect()))
