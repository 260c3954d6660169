"""How document filters interact: what each removes, alone and after others, in every order.

Five filters are audited. A document fails

* ``A`` with fewer than 50 words,
* ``B`` if fewer than 65% of its words are distinct,
* ``C`` if more than 5% of its characters are capital letters A-Z,
* ``D`` if it holds one of the signs ``#$%&*|``,
* ``E`` if a document with a smaller id has the same text.

Copies are found by joining the documents to themselves. All failures are then
gathered per document as bits, and since five bits have 32 combinations at
most, every order of the filters is worked out from one small table of counts.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"
BIT = {name: 1 << i for i, name in enumerate(FILTERS)}
#: A text with at least this share of all documents is spread over many tasks; there are at most 1 / share such texts.
LARGE_SHARE = 0.001


def _failed(column: Column | bool, name: str) -> Column:
    return F.when(column, BIT[name]).otherwise(0)


def text_failures(rows: DataFrame) -> DataFrame:
    """``rows`` (with _text) plus _failed: the bits of the filters that look at one text alone."""
    words = F.regexp_extract_all("_text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    counted = rows.withColumns(
        {
            "_words": F.size(words),
            "_distinct": F.size(F.array_distinct(words)),
            "_capitals": F.length(F.regexp_replace("_text", "[^A-Z]+", "")),
        }
    )
    return counted.withColumn(
        "_failed",
        _failed(F.col("_words") < 50, "A")
        + _failed(100 * F.col("_distinct") < 65 * F.col("_words"), "B")
        + _failed(100 * F.col("_capitals") > 5 * F.length("_text"), "C")
        + _failed(F.col("_text").rlike("[#$%&*|]"), "D"),
    )


def later_copies(rows: DataFrame) -> DataFrame:
    """The _id and _hash of the rows (_id, _hash, _text) whose text a smaller id has too.

    A left semi join of the rows with themselves, on hash, exact text and
    smaller id. Copies of a very common text are first joined within parts of
    their own; the first ones of all parts are then joined once more. So no
    task gets all copies of a text.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = rows.groupBy("_hash").agg(F.count("*").alias("_copies"))
    total = counts.agg(F.sum("_copies").alias("_rows"))
    common = counts.join(F.broadcast(total), F.col("_copies") >= LARGE_SHARE * F.col("_rows")).select("_hash", F.lit(True).alias("_common"))
    # Fewer than 1 / LARGE_SHARE hashes are common, however many documents there are.
    marked = rows.join(F.broadcast(common), "_hash", "left").withColumn(
        "_part", F.when(F.col("_common"), F.pmod(F.xxhash64("_id"), F.lit(parts))).otherwise(F.lit(0))
    )

    def joined(rows: DataFrame, how: str, *keys: str) -> DataFrame:
        rows = rows.select("_id", "_hash", "_text", "_part")
        same = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in ("_hash", "_text", *keys)]
        return rows.alias("a").join(rows.alias("b"), [*same, F.col("b._id") < F.col("a._id")], how)

    first_of_parts = joined(marked.filter("_common"), "left_anti", "_part")
    return joined(marked, "left_semi", "_part").unionByName(joined(first_of_parts, "left_semi")).select("_id", "_hash")


def failures(documents: DataFrame) -> DataFrame:
    """One row per document: _id, part (its source) and _failed, the bits of all filters it fails.

    NULL texts count as empty and NULL sources as ''. Rows with equal id and
    text count as ``_rows`` documents of the largest of their sources; rows
    without an id are copies of none.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(
        F.col("doc_id").alias("_id"), F.xxhash64(text).alias("_hash"), F.coalesce("source", F.lit("")).alias("part"), text.alias("_text")
    )
    alone = text_failures(rows).select("_id", "_hash", "part", "_failed", F.lit(1).alias("_rows"))
    copies = later_copies(rows.drop("part")).select(
        "_id", "_hash", F.lit(None).cast("string").alias("part"), F.lit(BIT["E"]).alias("_failed"), F.lit(0).alias("_rows")
    )
    return alone.unionByName(copies).groupBy("_id", "_hash").agg(
        F.max("part").alias("part"), F.bit_or("_failed").alias("_failed"), F.sum("_rows").alias("_rows")
    )


def audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per source (``part``), order of the five filters and step in it: what the step's filter removes.

    ``documents`` has doc_id, text and source; ``labels`` doc_id, quality and
    toxic. Counts, each of documents of the source:

    * kept: left after this step; removed: taken out by it
    * redundant: fail its filter, but an earlier step removed them
    * unique_fails: fail its filter and no other
    * good_lost, toxic_lost: removed and labelled as good or as toxic
    * shapley: removed by this filter, added up over all 120 orders

    Without documents there are no rows.
    """
    known = labels.groupBy(F.col("doc_id").alias("_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("_good"), F.max((F.col("toxic") == 1).cast("int")).alias("_toxic")
    )
    combinations = (
        failures(documents)
        .join(known, "_id", "left")
        .groupBy("part", "_failed")
        .agg(
            F.sum("_rows").alias("n"),
            F.coalesce(F.sum(F.col("_rows") * F.col("_good")), F.lit(0)).alias("good"),
            F.coalesce(F.sum(F.col("_rows") * F.col("_toxic")), F.lit(0)).alias("toxic"),
        )
    )
    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    steps = combinations.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))

    def bits(letters: Column) -> Column:
        return sum((_failed(letters.contains(name), name) for name in FILTERS), F.lit(0))

    order, failed = F.col("filter_order"), F.col("_failed")
    own = bits(order.substr(F.col("step"), F.lit(1)))
    before = bits(order.substr(F.lit(1), F.col("step") - 1))
    fails, still_in = failed.bitwiseAND(own) != 0, failed.bitwiseAND(before) == 0

    def total(condition: Column, value: Column | str = "n") -> Column:
        return F.sum(F.when(condition, F.col(value) if isinstance(value, str) else value).otherwise(0)).cast("long")

    return steps.groupBy("part", "filter_order", "step").agg(
        total(~fails & still_in).alias("kept"),
        total(fails & still_in).alias("removed"),
        total(fails & ~still_in).alias("redundant"),
        total(failed == own).alias("unique_fails"),
        total(fails & still_in, "good").alias("good_lost"),
        total(fails & still_in, "toxic").alias("toxic_lost"),
        # Of the orders, each filter that a document fails comes first among them in an equal share.
        total(fails, F.col("n") * 120 / F.bit_count(failed)).alias("shapley"),
    )
