"""Table lifecycle and stream control on small made-up inputs in a fresh folder."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimlake.sources.catalog import Lakehouse


@pytest.fixture()
def lake(spark):
    return Lakehouse.create(spark, "table_tests")


def test_append_adds_columns_and_rejects_type_changes(spark, lake):
    first = spark.createDataFrame([("a", 1)], "k string, n int")
    lake.append(first, "bronze", "t")
    second = spark.createDataFrame([("b", 2, "x")], "k string, n int, extra string")
    out = sorted(tuple(r) for r in lake.append(second, "bronze", "t").collect())
    assert out == [("a", 1, None), ("b", 2, "x")]
    with pytest.raises(ValueError):
        lake.append(spark.createDataFrame([("c", "3")], "k string, n string"), "bronze", "t")


def test_overwrite_keeps_earlier_columns(spark, lake):
    lake.overwrite(spark.createDataFrame([("a", "old")], "k string, gone string"), "bronze", "m")
    out = lake.overwrite(spark.createDataFrame([("b", 1)], "k string, added int"), "bronze", "m")
    assert out.columns == ["k", "gone", "added"]
    assert [tuple(r) for r in out.collect()] == [("b", None, 1)]


def test_create_if_absent_keeps_first_snapshot(spark, lake):
    first = spark.createDataFrame([("A1", "x"), ("B1", "y")], "Code string, Description string")
    lake.create_if_absent(first, "bronze", "snap")
    again = lake.create_if_absent(first.filter(~F.col("Code").startswith("A")), "bronze", "snap")
    assert sorted(tuple(r) for r in again.collect()) == [("A1", "x"), ("B1", "y")]


def test_teardown_drops_only_own_tables(spark, lake):
    other = Lakehouse.create(spark, "other_tests")
    lake.append(spark.createDataFrame([(1,)], "x int"), "gold", "g")
    other.append(spark.createDataFrame([(1,)], "x int"), "gold", "g")
    assert lake.teardown() == [lake.table("gold", "g")]
    assert other.exists("gold", "g")


def test_merge_claims_is_order_independent_and_idempotent(spark, odd_dir):
    from claimlake.plans import bronze, claims

    raw = bronze.bronze_claims(spark, odd_dir)
    part = F.pmod(F.xxhash64(*[F.col(c) for c in raw.columns]), F.lit(3))
    loads = [raw.filter(part == i) for i in range(3)]
    expected = sorted(map(tuple, claims.latest_claims(raw).collect()), key=repr)

    def merged(order, partitions):
        lake = Lakehouse.create(spark, "merge_order")
        previous = spark.conf.get("spark.sql.shuffle.partitions")
        try:
            table = None
            for i, load in enumerate(order):
                spark.conf.set("spark.sql.shuffle.partitions", str(partitions[i % len(partitions)]))
                table = claims.merge_claims(lake, load)
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", previous)
        return sorted(map(tuple, table.select(*bronze.BATCH_CLAIM_COLUMNS).collect()), key=repr)

    assert merged(loads, [8]) == expected
    assert merged(list(reversed(loads)), [5, 8, 3]) == expected
    assert merged([raw], [8]) == expected
    assert merged(loads + [loads[1]], [8]) == expected


def test_export_by_month_folders_and_rewrite(spark, lake):
    import datetime as dt
    import os

    from claimlake.plans.lakehouse import export_by_month

    # Made-up rows: two months and one undated row.
    df = spark.createDataFrame(
        [("C1", dt.date(2024, 1, 5)), ("C2", dt.date(2024, 1, 20)), ("C3", dt.date(2024, 2, 1)), ("C4", None)],
        "ClaimID string, ClaimDate date",
    )
    path = lake.location("export")
    first = sorted(map(tuple, export_by_month(df, path).collect()), key=repr)
    again = sorted(map(tuple, export_by_month(df, path).collect()), key=repr)
    assert first == again
    assert sorted((r[0], r[2]) for r in first) == [
        ("C1", "2024-01"), ("C2", "2024-01"), ("C3", "2024-02"), ("C4", None)
    ]
    folders = sorted(f for f in os.listdir(path) if f.startswith("ClaimMonth="))
    assert folders == ["ClaimMonth=2024-01", "ClaimMonth=2024-02", "ClaimMonth=__HIVE_DEFAULT_PARTITION__"]


# Made-up claims stream lines: claim, member, date, amount.
DELIVERIES = {
    1: [("C1", "M1", "2024-01-05", 10.0)],
    2: [("C2", "M1", "2024-01-05", 20.0), ("C3", "M2", "2024-01-06", 5.0)],
    3: [("C3", "M2", "2024-01-06", 7.0), ("C4", "M3", "2024-01-07", 20000.0)],
}


def _deliver(spark, landing, number):
    rows = [(*r, number) for r in DELIVERIES[number]]
    ddl = "ClaimID string, MemberID string, ClaimDate string, Amount double, delivery_id long"
    spark.createDataFrame(rows, ddl).coalesce(1).write.json(f"{landing}/{number}")


def test_a_member_without_lines_left_leaves_compliance(spark, lake):
    from claimlake.plans import lakehouse

    # Made-up claims; the second load moves the only claim of M2 to M1.
    names = ["ClaimID", "MemberID", "ProviderID", "ClaimDate", "ServiceDate", "Amount", "Status", "ICD10Codes",
             "CPTCodes", "ClaimType", "SubmissionChannel", "Notes", "IngestTimeStamp"]

    def load(member, status):
        row = ("C1", member, "P1", "2024-01-05", "2024-01-04", "10.0", status, "A1", "1", "x", "y", "z", "2024-01-05T00:00:00Z")
        return spark.createDataFrame([row], ", ".join(f"{n} string" for n in names))

    members = spark.createDataFrame([("M1", "One"), ("M2", "Two")], "MemberID string, Name string")
    lakehouse.start_compliance(lake, load("M2", "paid"), members, buckets=64)
    rows = lakehouse.refresh_compliance(lake, load("M1", "paid")).collect()
    assert [(r.MemberID, r.ClaimCount) for r in rows] == [("M1", 1)]
