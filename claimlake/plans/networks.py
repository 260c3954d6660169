"""Entity resolution and provider networks.

* members: roster records that describe the same person are grouped into one
  person id (shared id, or the same normalised name and birth date);
* providers: pairs whose member sets overlap strongly are found with MinHash
  locality-sensitive hashing and confirmed with exact set overlap.

Groups are linked as stars (every record to its group's smallest id), never
as all pairs within a group, and components are found by iterative joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.cleansing import trim_spaces
from claimlake.operators.graph import connected_components
from claimlake.plans.claims import report_claims_from_raw
from claimlake.sources.catalog import ensure_checkpoint_dir
from claimlake.sources.raw import read_raw


def normalised_name(c: F.Column) -> F.Column:
    """Lower case, outer white space removed, inner runs of white space made one space."""
    return F.lower(F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), r"\s+", " "))


def resolve_members(roster: DataFrame) -> DataFrame:
    """One row per trimmed MemberID with its person id and the size of its group."""
    recs = roster.filter(F.col("MemberID").isNotNull()).select(
        trim_spaces("MemberID").alias("id"),
        normalised_name(F.col("Name")).alias("name"),
        F.col("DateOfBirth").alias("dob"),
    )
    nodes = recs.select("id").distinct()
    keyed = recs.filter(F.col("name").isNotNull() & F.col("dob").isNotNull())
    hubs = keyed.groupBy("name", "dob").agg(F.min("id").alias("hub"))
    edges = keyed.join(hubs, ["name", "dob"]).select(F.col("id").alias("src"), F.col("hub").alias("dst"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("id").alias("MemberID"), F.col("component").alias("person_id"), "group_size"
    )


def member_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group roster records that describe the same person into one person id."""
    return resolve_members(read_raw(spark, data_dir, "member_roster"))


# ------------------------------------------------------ similar providers
def provider_member_sets(claims: DataFrame, min_members: int = 5) -> DataFrame:
    """Distinct (ProviderID, MemberID) of providers with at least ``min_members`` members."""
    ensure_checkpoint_dir(claims.sparkSession)
    pm = claims.filter(F.col("ProviderID").isNotNull() & F.col("MemberID").isNotNull()).select(
        "ProviderID", "MemberID"
    ).distinct().checkpoint()
    big = pm.groupBy("ProviderID").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_members)
    return pm.join(big, "ProviderID").select("ProviderID", "MemberID", "n")


def band_buckets(pm: DataFrame, bands: int, rows: int) -> DataFrame:
    """ProviderID, band and bucket: a hash of the band's ``rows`` MinHash values; one pass over the members."""
    least = [F.min(F.xxhash64("MemberID", F.lit(h))).alias(f"h{h}") for h in range(bands * rows)]
    buckets = [
        F.struct(F.lit(b).alias("band"), F.xxhash64(*[f"h{b * rows + r}" for r in range(rows)]).alias("bucket")) for b in range(bands)
    ]
    return pm.groupBy("ProviderID").agg(*least).select("ProviderID", F.inline(F.array(*buckets)))


def similar_pairs(
    claims: DataFrame,
    threshold: float = 0.5,
    bands: int = 40,
    rows: int = 3,
    min_members: int = 5,
) -> DataFrame:
    """Provider pairs whose member-set Jaccard similarity is at least ``threshold``.

    MinHash signatures (``bands * rows`` hash functions, each a seeded
    xxhash64 of the member id, minimised per provider with a map-side
    combined aggregate) are cut into bands; providers sharing a band's hash
    become candidates. With 40 bands of 3 rows a pair of similarity 0.6 is
    a candidate with probability above 0.9999. Candidates are then confirmed
    with their exact overlap, so ``est_jaccard`` is the true similarity.
    The member sets are checkpointed, as signatures and overlaps both read them.
    """
    pm = provider_member_sets(claims, min_members).checkpoint()
    band_keys = band_buckets(pm, bands, rows)
    a = band_keys.select(F.col("ProviderID").alias("provider_a"), "band", "bucket")
    b = band_keys.select(F.col("ProviderID").alias("provider_b"), "band", "bucket")
    candidates = (
        a.join(b, ["band", "bucket"]).filter(F.col("provider_a") < F.col("provider_b"))
        .select("provider_a", "provider_b").distinct()
    )
    sizes = pm.select("ProviderID", "n").distinct()
    shared = (
        candidates.join(pm.select(F.col("ProviderID").alias("provider_a"), "MemberID"), "provider_a")
        .join(pm.select(F.col("ProviderID").alias("provider_b"), "MemberID"), ["provider_b", "MemberID"])
        .groupBy("provider_a", "provider_b")
        .agg(F.count(F.lit(1)).alias("inter"))
    )
    scored = (
        shared.join(sizes.select(F.col("ProviderID").alias("provider_a"), F.col("n").alias("na")), "provider_a")
        .join(sizes.select(F.col("ProviderID").alias("provider_b"), F.col("n").alias("nb")), "provider_b")
        .withColumn("est_jaccard", F.col("inter") / (F.col("na") + F.col("nb") - F.col("inter")))
    )
    return scored.filter(F.col("est_jaccard") >= threshold).select("provider_a", "provider_b", "est_jaccard")


def approx_similar_provider_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider pairs whose member sets overlap strongly (MinHash LSH, exact confirmation)."""
    return similar_pairs(report_claims_from_raw(spark, data_dir))


