"""Networks of providers that members form: groups that share members, and hubs that members move to.

Both start from who went where. Neither builds all pairs of a member's
providers: shared members are counted only where two providers could still be
joined, and moves only link a claim to the one before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlake.operators.graph import connected_components
from claimlake.operators.ordered import lag_in_order
from claimlake.plans.claims import report_claims_from_raw
from claimlake.sources.catalog import ensure_checkpoint_dir


# --------------------------------------------------------- shared members
def shared_member_groups(claims: DataFrame, min_shared: int = 3) -> DataFrame:
    """Providers in groups, where a link needs ``min_shared`` distinct members with claims at both.

    1. Every provider is compared with the largest provider of each of its
       members. That is one row per visit and joins nearly all providers that
       belong together.
    2. Members whose providers are all in one group by now are done. For the
       others, a provider is compared with whole groups: it can have a link
       into a group only if it shares enough members with all of it. Of each
       provider's members, the ``min_shared - 1`` that occur in most groups
       need not be looked at to find these groups, since a link needs one
       more; so the busiest members give no pairs.
    3. Only inside such groups are shared members counted provider by provider.

    Returns ProviderID, component_id (the smallest ProviderID of the group)
    and component_size. NULL ids are left out.
    """
    ensure_checkpoint_dir(claims.sparkSession)
    visits = claims.select(F.col("ProviderID").alias("id"), F.col("MemberID").alias("member")).dropna().distinct().checkpoint()
    sizes = visits.groupBy("id").agg(F.count("*").alias("members"))
    # A provider with fewer members has no link.
    able = visits.join(sizes.filter(F.col("members") >= min_shared), "id")
    largest = able.groupBy("member").agg(F.max(F.struct("members", "id")).alias("top")).select("member", F.col("top.id").alias("dst"))
    links = _linked(able.join(largest, "member").filter("id <> dst").select(F.col("id").alias("src"), "dst"), ["src", "dst"], min_shared)
    groups = connected_components(sizes, links)

    placed = able.join(groups, "id").select("id", "member", F.col("component").alias("group"))
    in_groups = placed.select("member", "group").distinct()
    spread = in_groups.groupBy("member").agg(F.count("*").alias("groups")).filter("groups > 1")
    placed = placed.join(spread, "member").checkpoint()
    in_groups = placed.select("member", F.col("group").alias("other")).distinct()
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("groups"), "member"))
    busiest = placed.withColumn("place", place).filter(F.col("place") < min_shared)  # cut off before the shuffle
    looked_at = placed.join(busiest, ["id", "member"], "left_anti")
    # A link is found from the group with the greater name, so each is looked for once.
    possible = looked_at.join(in_groups, "member").filter("other < group").select("id", "other").distinct()
    shared = placed.join(possible, "id").join(in_groups, ["member", "other"]).select("id", "other", "group", "member")
    close = _linked(shared, ["id", "other", "group"], min_shared)
    there = placed.select("member", F.col("group").alias("other"), F.col("id").alias("other_id"))
    pairs = shared.join(close, ["id", "other", "group"]).join(there, ["member", "other"])
    late = _linked(pairs, ["id", "other_id", "group", "other"], min_shared)
    merged = connected_components(
        groups.select(F.col("component").alias("id")), late.select(F.col("group").alias("src"), F.col("other").alias("dst"))
    ).select(F.col("id").alias("component"), F.col("component").alias("component_id"))
    final = groups.join(merged, "component").select(F.col("id").alias("ProviderID"), "component_id")
    return final.join(final.groupBy("component_id").agg(F.count("*").alias("component_size")), "component_id").select(
        "ProviderID", "component_id", "component_size"
    )


def _linked(rows: DataFrame, keys: list[str], min_shared: int) -> DataFrame:
    """The keys that occur with at least ``min_shared`` members; no member comes twice for a key."""
    return rows.groupBy(*keys).agg(F.count("*").alias("n")).filter(F.col("n") >= min_shared).drop("n")


def provider_shared_member_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group providers into networks linked by three members or more that they share."""
    return shared_member_groups(report_claims_from_raw(spark, data_dir))


# -------------------------------------------------------------- referrals
def provider_moves(claims: DataFrame) -> DataFrame:
    """``src``, ``dst`` and ``moves``: how often a member's next claim was at another provider."""
    dated = claims.select("MemberID", "ProviderID", "ClaimDate", "ClaimID").dropna(subset=["MemberID", "ProviderID", "ClaimDate"])
    ordered = lag_in_order(dated, ["MemberID"], ["ClaimDate", "ClaimID"], ["ProviderID"])
    moved = ordered.filter("prev_ProviderID <> ProviderID")
    return moved.groupBy(F.col("prev_ProviderID").alias("src"), F.col("ProviderID").alias("dst")).agg(F.count("*").alias("moves"))


def referral_rank(claims: DataFrame, follow: float = 0.85, precision: float = 5e-4, steps: int = 5) -> DataFrame:
    """Providers by the chance to be at them when following members' moves for long.

    Someone who follows a random move from provider to provider, and starts
    anew at any provider with chance ``1 - follow`` or where no move leads on,
    is found at each provider with its score. Scores are summed up over ever
    longer chains of moves until the chains left out could add less than
    ``precision`` of any score; ``steps`` links are added between checkpoints.
    Starting anew is the same for all providers, so it only scales the sums.
    """
    ensure_checkpoint_dir(claims.sparkSession)
    moves = provider_moves(claims).checkpoint()
    outward = moves.groupBy("src").agg(F.sum("moves").alias("moves_out"))
    inward = moves.groupBy("dst").agg(F.sum("moves").alias("moves_in"))
    shares = moves.join(outward, "src").select("src", "dst", (follow * F.col("moves") / F.col("moves_out")).alias("share")).checkpoint()
    seen = claims.dropna(subset=["MemberID", "ProviderID", "ClaimDate"]).select(F.col("ProviderID").alias("id")).distinct()
    scores = seen.select("id", F.lit(1.0).alias("total"), F.lit(1.0).alias("latest")).checkpoint()
    while True:
        for _ in range(steps):
            passed = shares.join(scores, F.col("src") == F.col("id")).select(
                F.col("dst").alias("id"), F.lit(0.0).alias("total"), (F.col("share") * F.col("latest")).alias("latest")
            )
            summed = scores.withColumn("latest", F.lit(0.0)).unionByName(passed).groupBy("id").agg(F.sum("total").alias("total"), F.sum("latest").alias("latest"))
            scores = summed.withColumn("total", F.col("total") + F.col("latest"))
        scores = scores.checkpoint()
        # Each longer chain adds about ``follow`` times what the last one did.
        open_share = scores.agg(F.max(F.col("latest") / F.col("total"))).first()[0]
        if open_share is None or open_share * follow / (1 - follow) < precision:
            break
    whole = scores.select(F.sum("total")).scalar()
    out = scores.join(inward, F.col("id") == F.col("dst"), "left").join(outward, F.col("id") == F.col("src"), "left")
    return out.select(
        F.col("id").alias("ProviderID"),
        F.coalesce("moves_in", F.lit(0)).alias("moves_in"),
        F.coalesce("moves_out", F.lit(0)).alias("moves_out"),
        (F.col("total") / whole).alias("score"),
    )


def provider_referral_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank providers by how strongly members flow to them from other providers."""
    return referral_rank(report_claims_from_raw(spark, data_dir))
