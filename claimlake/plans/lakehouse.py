"""Lakehouse jobs that write tables: silver and gold publishing and the full run.

``run_lakehouse`` loads the five raw feeds from files into bronze, builds
every silver table from the bronze tables and the three gold reports from
the silver tables, layer by layer. Each layer reads the tables the previous
layer wrote, so lineage is cut at every table and a lost executor only
recomputes the current layer. A rerun without teardown appends the claims
file again to bronze, while silver and gold stay identical because claim
lines are deduplicated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.cleansing import claim_month, trim_spaces
from claimlake.operators.columns import preview
from claimlake.operators.dedup import keep_first
from claimlake.operators.explode import explode_delimited
from claimlake.plans import bronze, gold, silver
from claimlake.sources.catalog import Lakehouse, ensure_checkpoint_dir, overwrite_partitions

SILVER_TABLES = [
    "members", "providers", "provider_specialties", "provider_locations", "provider_names",
    "provider_unified", "diagnosis", "claim_lines",
]
GOLD_TABLES = ["fraud_detection", "compliance", "provider_kpis"]
BRONZE_TABLES = ["members", "providers", "diagnosis", "claims", "claims_stream"]


@dataclass(frozen=True)
class RawFiles:
    """Where the raw feeds land: four files and the claims stream landing folder."""

    members_csv: str
    providers_json: str
    diagnosis_csv: str
    claims_csv: str
    stream_dir: str


# ------------------------------------------------------------- publishing
def publish(spark: SparkSession, df: DataFrame, layer: str, table: str, lake: Lakehouse | None = None) -> DataFrame:
    """Replace ``layer.table`` in the given lakehouse, or in a new one, with ``df`` and return the table as stored."""
    lake = lake or Lakehouse.create(spark, f"{layer}_{table}")
    lake.create_schema(layer)
    return lake.replace(df, layer, table)


def clean_members_silver(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Trim member text fields and keep one row per member id; writes silver.members."""
    return publish(spark, silver.silver_members(spark, data_dir), "silver", "members", lake)


def clean_providers_silver(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Trim provider fields, one row per provider id (inactive kept); writes silver.providers."""
    return publish(spark, silver.silver_providers(spark, data_dir), "silver", "providers", lake)


def clean_diagnosis_silver(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Trim codes and descriptions, one description per code; writes silver.diagnosis."""
    return publish(spark, silver.silver_diagnosis(spark, data_dir), "silver", "diagnosis", lake)


def provider_specialties_silver(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """One row per non-empty specialty element; writes silver.provider_specialties."""
    df = silver.provider_specialties(silver.silver_providers(spark, data_dir))
    return publish(spark, df, "silver", "provider_specialties", lake)


def provider_locations_silver(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """One row per location with any field present; writes silver.provider_locations."""
    df = silver.provider_locations(silver.silver_providers(spark, data_dir))
    return publish(spark, df, "silver", "provider_locations", lake)


def provider_names_silver(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """One row per part of a compound provider name; writes silver.provider_names."""
    df = silver.provider_names(silver.silver_providers(spark, data_dir))
    return publish(spark, df, "silver", "provider_names", lake)


def provider_names_whole_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider name parts, splitting on 'and' only as a whole word."""
    return silver.provider_names(silver.silver_providers(spark, data_dir), whole_word=True)


def provider_unified_silver(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Per provider, name parts x locations x specialties; writes silver.provider_unified."""
    df = silver.provider_unified(silver.silver_providers(spark, data_dir))
    return publish(spark, df, "silver", "provider_unified", lake)


def claim_lines_silver(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Bronze batch claims as one row per (claim, diagnosis); writes silver.claim_lines."""
    return publish(spark, silver.silver_claim_lines(spark, data_dir), "silver", "claim_lines", lake)


def claim_lines_keep_uncoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim lines that keep claims lacking a diagnosis or procedure list."""
    return silver.silver_claim_lines(spark, data_dir, keep_uncoded=True)


def claim_lines_trimmed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim lines with trimmed diagnosis and procedure tokens."""
    return silver.silver_claim_lines(spark, data_dir, trim_tokens=True)


def claim_lines_with_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim lines of batch and streamed claims together."""
    return silver.silver_claim_lines_with_stream(spark, data_dir)


def fraud_detection_gold(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Every claim line flagged high value, same-day duplicate or normal; writes gold.fraud_detection."""
    return publish(spark, gold.fraud_detection_from_raw(spark, data_dir), "gold", "fraud_detection", lake)


def member_compliance_gold(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Per member: line count, total and mean amount; writes gold.compliance."""
    return publish(spark, gold.compliance_from_raw(spark, data_dir), "gold", "compliance", lake)


def provider_kpis_gold(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Per provider: line count, mean and total amount, distinct members; writes gold.provider_kpis."""
    return publish(spark, gold.provider_kpis_from_raw(spark, data_dir), "gold", "provider_kpis", lake)


def fraud_detection_claim_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud flags where same-day duplicates must be different claims."""
    return gold.fraud_detection_from_raw(spark, data_dir, grain="claim")


def member_compliance_claim_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member compliance counting each claim once."""
    return gold.compliance_from_raw(spark, data_dir, grain="claim")


def provider_kpis_claim_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider KPIs counting each claim once."""
    return gold.provider_kpis_from_raw(spark, data_dir, grain="claim")


# ---------------------------------------------------------------- row ids
def with_row_ids(df: DataFrame) -> DataFrame:
    """Add ``row_id``: a unique, non-NULL 64-bit id (not consecutive, not stable across runs)."""
    return df.withColumn("row_id", F.monotonically_increasing_id())


def provider_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned provider row with a unique 64-bit row id."""
    return with_row_ids(silver.silver_providers(spark, data_dir))


# ---------------------------------------------------------- export by month
def export_by_month(df: DataFrame, path: str, max_records_per_file: int = 5_000_000) -> DataFrame:
    """Write rows to ``path`` partitioned by ClaimMonth (``yyyy-MM``; NULL dates get their own folder).

    Rows are dealt out by month and then evened out by measured size: small
    months share a task and get one file each, large ones get as many files
    as they need. The folder is replaced on every write, so rewriting gives
    the same rows.
    """
    out = df.withColumn("ClaimMonth", claim_month("ClaimDate"))
    (
        out.hint("rebalance", "ClaimMonth")
        .write.mode("overwrite")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("ClaimMonth")
        .parquet(path)
    )
    back = df.sparkSession.read.schema(out.schema).parquet(path)
    return back.select(*out.columns)


def fraud_export_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fraud detection table to a folder partitioned by claim month and read it back."""
    lake = Lakehouse.create(spark, "fraud_export")
    return export_by_month(gold.fraud_detection_from_raw(spark, data_dir), lake.location("fraud_by_month"))


# ------------------------------------------------------------ full run
def build_silver(lake: Lakehouse) -> None:
    """Build every silver table from the bronze tables."""
    lake.create_schema("silver")
    lake.overwrite(silver.clean_members(lake.read("bronze", "members")), "silver", "members")
    providers = lake.overwrite(silver.clean_providers(lake.read("bronze", "providers")), "silver", "providers")
    lake.overwrite(silver.provider_specialties(providers), "silver", "provider_specialties")
    lake.overwrite(silver.provider_locations(providers), "silver", "provider_locations")
    lake.overwrite(silver.provider_names(providers), "silver", "provider_names")
    lake.overwrite(silver.provider_unified(providers), "silver", "provider_unified")
    lake.overwrite(silver.clean_diagnosis(lake.read("bronze", "diagnosis")), "silver", "diagnosis")
    lake.overwrite(silver.claim_lines(lake.read("bronze", "claims")), "silver", "claim_lines")


def build_gold(lake: Lakehouse, threshold: float = 10000) -> None:
    """Build the three gold reports from the silver tables."""
    lake.create_schema("gold")
    lines = lake.read("silver", "claim_lines")
    members = lake.read("silver", "members")
    providers = lake.read("silver", "providers")
    diagnosis = lake.read("silver", "diagnosis")
    lake.replace(gold.fraud_detection(lines, members, providers, diagnosis, threshold), "gold", "fraud_detection")
    lake.replace(gold.compliance(lines, members), "gold", "compliance")
    lake.replace(gold.provider_kpis(lines, providers), "gold", "provider_kpis")


def table_counts(lake: Lakehouse) -> DataFrame:
    """One row per lakehouse table with its row count, computed from the stored tables."""
    names = [("bronze", t) for t in BRONZE_TABLES] + [("silver", t) for t in SILVER_TABLES] + [
        ("gold", t) for t in GOLD_TABLES
    ]
    parts = [
        lake.read(layer, t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(f"{layer}_{t}").alias("table_name"), "row_count"
        )
        for layer, t in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_lakehouse(
    spark: SparkSession,
    files: RawFiles,
    as_of: dt.date | str | None = None,
    lake: Lakehouse | None = None,
) -> DataFrame:
    """Run bronze, silver and gold in order and report each table's row count."""
    from claimlake.streaming.claim_stream import ingest_claim_stream

    lake = lake or Lakehouse.create(spark, "lakehouse")
    lake.create_layers()
    bronze.load_members(lake, files.members_csv)
    bronze.load_providers(lake, files.providers_json)
    bronze.load_diagnosis(lake, files.diagnosis_csv)
    bronze.load_claims_batch(lake, files.claims_csv)
    ingest_claim_stream(lake, files.stream_dir, as_of=as_of)
    build_silver(lake)
    build_gold(lake)
    return table_counts(lake)


# ------------------------------------------------- reports load by load
def load_reference_tables(lake: Lakehouse, members: DataFrame, providers: DataFrame, diagnosis: DataFrame) -> None:
    """Full refresh of the bronze and silver members, providers and diagnoses."""
    cleaners = [
        ("members", members, silver.clean_members),
        ("providers", providers, silver.clean_providers),
        ("diagnosis", diagnosis, silver.clean_diagnosis),
    ]
    for name, rows, clean in cleaners:
        lake.replace(clean(lake.replace(rows, "bronze", name)), "silver", name)


def refresh_reports(lake: Lakehouse, claims: DataFrame) -> DataFrame:
    """Append a raw claims load and replace the claim lines and gold reports; returns ``report_totals``."""
    stored = lake.append(bronze.clean_claims_batch(claims), "bronze", "claims")
    lake.replace(silver.claim_lines(stored), "silver", "claim_lines")
    build_gold(lake)
    return report_totals(lake)


def report_totals(lake: Lakehouse) -> DataFrame:
    """Rows and total amount of each gold report, read back by name."""
    amounts = {"fraud_detection": "Amount", "compliance": "TotalAmount", "provider_kpis": "TotalRevenue"}
    totals = [
        lake.read("gold", name).agg(
            F.lit(f"gold_{name}").alias("table_name"), F.count("*").alias("row_count"), F.sum(amount).alias("total_amount")
        )
        for name, amount in amounts.items()
    ]
    return reduce(DataFrame.unionByName, totals)


def reports_over_loads(lake: Lakehouse, loads: Iterable[DataFrame]) -> DataFrame:
    """Refresh the reports after each claims load; ``gold.report_history`` keeps their totals by number of the load."""
    for number, claims in enumerate(loads, 1):
        totals = refresh_reports(lake, claims).select(F.lit(number).alias("load"), "table_name", "row_count", "total_amount")
        lake.append(totals, "gold", "report_history")
    return lake.read("gold", "report_history")


def preview_reports(lake: Lakehouse, n: int = 20) -> DataFrame:
    """The ``n`` rows with the largest amounts of each gold report, read back by name."""
    columns = {
        "fraud_detection": ("ClaimID", "FraudFlag", "Amount"),
        "compliance": ("MemberID", "MemberName", "TotalAmount"),
        "provider_kpis": ("ProviderID", "ProviderName", "TotalRevenue"),
    }
    tops = [
        preview(
            lake.read("gold", name).select(
                F.lit(f"gold_{name}").alias("table_name"), F.col(key).alias("id"), F.col(label).alias("label"), F.col(amount).alias("amount")
            ),
            n,
            [F.desc("amount"), "id", "label"],
        )
        for name, (key, label, amount) in columns.items()
    ]
    return reduce(DataFrame.unionByName, tops)


def gold_report_preview(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Build the gold reports and show the twenty largest rows of each."""
    lake = lake or Lakehouse.create(spark, "preview")
    load_reference_tables(
        lake, bronze.bronze_members(spark, data_dir), bronze.bronze_providers(spark, data_dir), bronze.bronze_diagnosis(spark, data_dir)
    )
    lake.replace(silver.silver_claim_lines(spark, data_dir), "silver", "claim_lines")
    build_gold(lake)
    return preview_reports(lake)


# ------------------------------------------------- teardown and rebuild
REPORT_VIEWS = {"vw_compliance": "compliance", "vw_provider_kpis": "provider_kpis"}


def drop_lakehouse(lake: Lakehouse) -> list[str]:
    """Stop the streams that write to a lakehouse, then drop all it holds; fine if it holds little or nothing."""
    from claimlake.streaming.claim_stream import stop_ingest

    stop_ingest(lake)
    return lake.teardown()


def rebuild_lakehouse(spark: SparkSession, files: RawFiles, name: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Build the lakehouse ``name`` with its report views, tear it down, and build it again from the same files.

    One row per table and view: its rows before the teardown, whether it was
    gone after it, and its rows now. Whatever the name held before is dropped
    first.
    """
    drop_lakehouse(Lakehouse.named(spark, name))
    lake = Lakehouse.named(spark, name)
    run_lakehouse(spark, files, as_of, lake)
    first = table_counts(lake)
    for view, table in REPORT_VIEWS.items():
        rows = lake.create_view("gold", view, table).agg(F.lit(view).alias("table_name"), F.count("*").alias("row_count"))
        first = first.unionByName(rows)
    counted = first.collect()  # a row per table
    drop_lakehouse(lake)
    left = {r.table_name for r in counted if _readable(lake, r.table_name)}
    run_lakehouse(spark, files, as_of, Lakehouse.named(spark, name))
    again = {r.table_name: r.row_count for r in table_counts(Lakehouse.named(spark, name)).collect()}
    rows = [
        (r.table_name, "view" if r.table_name in REPORT_VIEWS else "table", r.row_count, r.table_name not in left, again.get(r.table_name))
        for r in counted
    ]
    return spark.createDataFrame(rows, "name string, kind string, rows_first long, dropped boolean, rows_again long")


def _readable(lake: Lakehouse, name: str) -> bool:
    """Whether ``layer_table``, or a report view, can still be read by name."""
    layer, table = ("gold", name) if name in REPORT_VIEWS else name.split("_", 1)
    return lake.exists(layer, table)


# ------------------------------------------------ incremental compliance
def merge_claim_lines(lake: Lakehouse, claims: DataFrame) -> DataFrame:
    """Merge the lines of a claims load into ``silver.claim_lines_merged``; it equals the lines of all loads so far."""
    keys = ["ClaimID", "ICD10Codes"]
    return lake.upsert(
        silver.claim_lines(claims), "silver", "claim_lines_merged", keys,
        combine=lambda rows: keep_first(rows, [*keys, "__bucket"], silver.LINE_ORDER),
    )


def refresh_compliance(lake: Lakehouse, new_claims: DataFrame) -> DataFrame:
    """Append a claims load and refresh only the compliance rows of members it touches.

    A member is touched when a claim line of the load belongs to it, or when
    it owned, before the load, a (claim, diagnosis) line the load also
    carries: a correction can move such a line to another member. Their rows
    are recomputed from the merged claim lines, and only the hash buckets
    holding them are rewritten; a bucket without members left is dropped.
    """
    spark = lake.spark
    ensure_checkpoint_dir(spark)
    cleaned = bronze.clean_claims_batch(new_claims)
    new_lines = silver.claim_lines(cleaned)
    keys = new_lines.select(F.col("ClaimID").alias("__claim"), F.col("ICD10Codes").alias("__code"))
    same_line = F.col("ClaimID").eqNullSafe(F.col("__claim")) & F.col("ICD10Codes").eqNullSafe(F.col("__code"))
    old_owners = lake.read("silver", "claim_lines_merged").join(keys, same_line, "left_semi").select("MemberID")
    touched = new_lines.select("MemberID").unionByName(old_owners).distinct().checkpoint(eager=True)
    lake.append(cleaned, "bronze", "claims")
    all_lines = merge_claim_lines(lake, cleaned)
    bucket = F.pmod(F.xxhash64("MemberID"), F.lit(lake.bucket_count("gold", "compliance")))
    touched_ids = touched.select(F.col("MemberID").alias("__touched_id"))
    is_touched = F.col("MemberID").eqNullSafe(F.col("__touched_id"))
    lines = all_lines.join(touched_ids, is_touched, "left_semi")
    fresh = gold.compliance(lines, lake.read("silver", "members")).withColumn("member_bucket", bucket)
    current = lake.read("gold", "compliance")
    touched_buckets = touched.select(bucket.alias("member_bucket")).distinct()
    kept = current.join(touched_buckets, "member_bucket", "left_semi").join(touched_ids, is_touched, "left_anti")
    merged = kept.unionByName(fresh).select(*current.columns).repartition("member_bucket").checkpoint(eager=True)
    table = lake.table("gold", "compliance")
    overwrite_partitions(merged, table)
    # At most as many rows as there are buckets.
    for row in touched_buckets.join(merged, "member_bucket", "left_anti").collect():
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (member_bucket = {row['member_bucket']})")
    spark.catalog.refreshTable(table)
    return lake.read("gold", "compliance").drop("member_bucket")


def start_compliance(
    lake: Lakehouse, first_claims: DataFrame, members: DataFrame, buckets: int | None = None
) -> DataFrame:
    """First full build of bronze claims, merged claim lines, silver members and the bucketed compliance table."""
    cleaned = bronze.clean_claims_batch(first_claims)
    lake.append(cleaned, "bronze", "claims")
    lake.create_schema("silver")
    lake.overwrite(members, "silver", "members")
    lines = merge_claim_lines(lake, cleaned)
    n = lake.bucket_count("gold", "compliance", buckets)
    comp = gold.compliance(lines, lake.read("silver", "members")).withColumn(
        "member_bucket", F.pmod(F.xxhash64("MemberID"), F.lit(n))
    )
    lake.create_schema("gold")
    table = lake.replace(comp.repartition("member_bucket"), "gold", "compliance", partition_by=["member_bucket"])
    lake.record_buckets("gold", "compliance", n)
    return table.drop("member_bucket")


# ---------------------------------------------------------- reference SQL
FRAUD_EXPORT_BY_MONTH_SQL = f"""
SELECT *, strftime(ClaimDate, '%Y-%m') AS ClaimMonth FROM ({gold.FRAUD_DETECTION_SQL})
"""

GOLD_REPORT_PREVIEW_SQL = f"""
(SELECT 'gold_fraud_detection' AS table_name, ClaimID AS id, FraudFlag AS label, Amount AS amount
 FROM ({gold.FRAUD_DETECTION_SQL}) ORDER BY amount DESC, id, label LIMIT 20)
UNION ALL (SELECT 'gold_compliance', MemberID, MemberName, TotalAmount
 FROM ({gold.MEMBER_COMPLIANCE_SQL}) ORDER BY 4 DESC, 2 NULLS FIRST LIMIT 20)
UNION ALL (SELECT 'gold_provider_kpis', ProviderID, ProviderName, TotalRevenue
 FROM ({gold.PROVIDER_KPIS_SQL}) ORDER BY 4 DESC, 2 NULLS FIRST LIMIT 20)
"""


def claim_code_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a diagnosis and a procedure code of each batch claim; empty tokens stay, a NULL list gives none."""
    codes = [trim_spaces(F.col(c)).alias(c) for c in ("ClaimID", "ICD10Codes", "CPTCodes")]
    pairs = explode_delimited(bronze.bronze_claims(spark, data_dir).select(*codes), ["ICD10Codes", "CPTCodes"])
    return pairs.withColumnsRenamed({"ICD10Codes": "ICD10Code", "CPTCodes": "CPTCode"})
