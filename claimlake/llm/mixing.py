"""Temperature mixing of sources, with DataFrame functions only.

A source's weight is its share of all tokens raised to an exponent between 0
(all sources equal) and 1 (as they are), and normalised. The exponent is found
by bisection so that the mix reaches a target entropy or no source repeats more
often than allowed. A source then gets ``weight * budget`` tokens: whole passes
over its documents, each in a new random order, and a part of a last pass. All
passes are laid evenly over the blocks of the mix, so that every block has the
target weights.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.sources.catalog import ensure_checkpoint_dir

#: Exponents tried at once; a pass narrows the bracket to a part of this many.
_PARTS, _PASSES = 32, 6
#: Documents of a source that one window sorts, on average at most.
_CELL = 10_000
KEY = ["_id", "_text", "_source"]


@dataclass(frozen=True)
class Mix:
    """What a mix aims at: an entropy in nats if given, else at most ``max_repeats`` passes over any source.

    ``budget`` is the mix's number of tokens; without it, the least with which
    no source loses a document. ``block_tokens`` is the size of a block.
    """

    max_repeats: float = 2.0
    entropy: float | None = None
    budget: int | None = None
    block_tokens: int = 1_000_000
    seed: int = 1


def word_count(text: Column) -> Column:
    """Words of a text, as the measure of its tokens; at least 1, so that every document has a place."""
    return F.greatest(F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)), F.lit(1)).cast("long")


def _measure(shares: DataFrame, low: float, high: float, mix: Mix, total: int) -> list[tuple[float, float]]:
    """For exponents from ``low`` to ``high``: entropy, or the passes over the most repeated source."""
    steps = F.array(*(F.lit(low + (high - low) * i / _PARTS) for i in range(_PARTS + 1)))
    powers = shares.select("_share", F.explode(steps).alias("a")).withColumn("p", F.pow("_share", "a"))
    z = F.sum("p")
    if mix.entropy is not None:
        found = F.log(z) - F.sum(F.col("p") * F.col("a") * F.log("_share")) / z
    else:
        size = F.lit(float(mix.budget)) / total if mix.budget else z * F.max(F.col("_share") / F.col("p"))
        found = F.max(F.col("p") / F.col("_share")) / z * size
    return [(r["a"], r["m"]) for r in powers.groupBy("a").agg(found.alias("m")).orderBy("a").collect()]


def exponent(shares: DataFrame, mix: Mix, total: int) -> float:
    """The largest exponent (the mildest change) that reaches the entropy, or the least within the repeat limit.

    Both measures fall as the exponent grows. Where even 0 has too little
    entropy the result is 0; where even 1 repeats too much it is 1.
    """
    low, high = 0.0, 1.0
    for _ in range(_PASSES):
        target = mix.entropy if mix.entropy is not None else mix.max_repeats
        measured = _measure(shares, low, high, mix, total)
        above = [a for a, m in measured if m > target]
        if not above:
            return high if mix.entropy is None and low == high else low
        if len(above) == len(measured):
            return high
        low, high = above[-1], next(a for a, m in measured if a > above[-1])
    return low if mix.entropy is not None else high


def is_taken(epoch: Column, passes: Column, position: Column) -> Column:
    """Whether a document at a position (0 to 1) of its source's passes is in the mix.

    A full first pass takes every document; only later ones end where rounding may have begun them.
    """
    return F.when(epoch == 0, (passes > 1 - 1e-12) | (position < 1)).otherwise(position < 1 - 1e-9)


def plan_mix(documents: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """Where each document goes in the mix: one row per document and pass that takes it.

    Uses the columns doc_id, text and source (NULL is a source of its own).
    Rows alike in all three go together. Returns _id, _text (the text's hash),
    _source, tokens, epoch (from 0), block (from 0) and place (the order inside
    a block, from 1). An empty table gives an empty plan.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    rows = (
        documents.select(
            F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text"), F.col("source").alias("_source"), word_count(F.col("text")).alias("tokens")
        )
        .groupBy(*KEY)
        .agg(F.sum("tokens").alias("tokens"))
        .checkpoint()
    )
    totals = rows.groupBy("_source").agg(F.sum("tokens").alias("_tokens"), F.count("*").alias("_rows")).checkpoint()
    all_ = totals.agg(F.sum("_tokens").alias("tokens"), F.max("_rows").alias("most")).first()
    total, cells = all_["tokens"] or 1, -(-(all_["most"] or 1) // _CELL)
    shares = totals.withColumn("_share", F.col("_tokens") / total)
    a = exponent(shares, mix, total)
    weight = F.pow("_share", F.lit(a))
    sums = shares.agg(F.sum(weight).alias("z"), F.max(F.col("_share") / weight).alias("most")).first()
    budget = mix.budget or total * (sums["z"] or 1) * (sums["most"] or 1)
    passes = shares.select("_source", "_tokens", (weight / (sums["z"] or 1) * budget / F.col("_tokens")).alias("_passes"))

    rank = F.xxhash64(F.lit(mix.seed), "epoch", "_id", "_text")
    in_pass = ["_source", "epoch", "_cell"]
    copies = (
        rows.join(passes, rows["_source"].eqNullSafe(passes["_source"]))
        .drop(passes["_source"])
        # a pass that rounding alone would begin is left out
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("_passes") - 1e-6).cast("int") - 1, F.lit(0)))))
        .withColumn("_rank", rank)
        .withColumn("_cell", F.pmod(F.shiftright("_rank", 20), F.lit(cells)))
    )
    # A running sum over a whole pass, in two steps, so that no task sorts a large source.
    by_cell = copies.groupBy(*in_pass).agg(F.sum("tokens").alias("_in_cell"))
    earlier = Window.partitionBy("_source", "epoch").orderBy("_cell")
    by_cell = by_cell.select(F.col("_source").alias("_s"), F.col("epoch").alias("_e"), F.col("_cell").alias("_c"), (F.sum("_in_cell").over(earlier) - F.col("_in_cell")).alias("_before"))
    within = Window.partitionBy(*in_pass).orderBy("_rank", "_id", "_text").rowsBetween(Window.unboundedPreceding, -1)
    blocks = max(1, round(budget / mix.block_tokens))
    position = (F.col("epoch") + (F.col("_before") + F.coalesce(F.sum("tokens").over(within), F.lit(0))) / F.col("_tokens")) / F.col("_passes")
    return (
        copies.join(by_cell, copies["_source"].eqNullSafe(by_cell["_s"]) & (copies["epoch"] == by_cell["_e"]) & (copies["_cell"] == by_cell["_c"]))
        .withColumn("_position", position)
        .filter(is_taken(F.col("epoch"), F.col("_passes"), F.col("_position")))
        .withColumn("block", F.least(F.floor(F.col("_position") * blocks), F.lit(blocks - 1)).cast("long"))
        .withColumn("place", F.row_number().over(Window.partitionBy("block").orderBy("_rank", "_id", "_text", "epoch")))
        .select(*KEY, "tokens", "epoch", "block", "place")
    )


def mixed(documents: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """``documents`` in the target weights: each row as often as the plan takes it, with its own columns."""
    plan = plan_mix(documents, mix).select(*(F.col(c).alias(f"_plan{c}") for c in KEY))
    same = (
        documents["doc_id"].eqNullSafe(plan["_plan_id"])
        & (F.xxhash64(documents["text"]) == plan["_plan_text"])
        & documents["source"].eqNullSafe(plan["_plan_source"])
    )
    return documents.join(plan, same).select(*(documents[c] for c in documents.columns))
