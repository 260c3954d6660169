"""Document fingerprints from closed syncmers, with DataFrame functions only.

A k-mer here is a run of five words. Its inner substrings are its four runs of
two words; the k-mer is a closed syncmer if the one with the smallest hash is
the first or the last. That depends on the k-mer alone, so an edit moves only
the anchors it touches. A fingerprint holds all anchors of a text at their
positions; two texts are compared by the anchors that match in order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Stands for a NULL id inside the joins.
NO_ID = -(1 << 63)
_DIGITS = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def anchors(text: Column) -> Column:
    """The hash of each closed syncmer of a text (NULL: empty) in order; NULL where a k-mer is none.

    The k-mer at position i starts at word i, so positions survive for matching.
    """

    def chosen(inner: Column) -> Column:
        def at(x: Column, i: Column) -> Column:
            second, third, last = F.get(inner, i + 1), F.get(inner, i + 2), F.get(inner, i + 3)
            return F.when(F.least(x, last) <= F.least(second, third), F.xxhash64(x, third, last)).otherwise(F.lit(None).cast("long"))

        return F.transform(F.slice(inner, F.lit(1), F.greatest(F.size(inner) - 3, F.lit(0))), at)

    words = F.split(F.coalesce(text, F.lit("")), r"\s+")
    pairs = _let(words, lambda w: F.transform(F.slice(w, F.lit(2), F.size(w)), lambda x, i: F.xxhash64(F.get(w, i), x)))
    return _let(pairs, chosen)


def fingerprint(text: Column) -> Column:
    """All anchors of a text in order: per k-mer eight hexadecimal digits, or "-" where it is no anchor.

    So the n-th item starts at the n-th word. A text without an anchor (under
    five words, for one) has the hash of the whole text instead.
    """

    def digits(h: Column) -> Column:
        return F.lpad(F.hex(F.shiftrightunsigned(h, 32)), _DIGITS, "0")

    def joined(found: Column) -> Column:
        items = F.array_join(F.transform(found, lambda h: F.coalesce(digits(h), F.lit("-"))), "")
        return F.when(F.exists(found, lambda h: h.isNotNull()), items).otherwise(digits(F.xxhash64(text)))

    return _let(anchors(text), joined)


def _numbered(found: Column) -> Column:
    """The anchors with their repeats told apart: the second "x" becomes "x:1", the third "x:2"."""

    def counted(ordered: Column) -> Column:
        def is_first(x: Column, i: Column) -> Column:
            return F.when((i == 0) | (F.get(ordered, i - 1)["x"] != x["x"]), i)

        def group(starts: Column) -> Callable[[Column, Column], Column]:
            def of(start: Column, k: Column) -> Column:
                same = F.slice(ordered, start + 1, F.coalesce(F.get(starts, k + 1), F.size(ordered)) - start)
                return F.transform(same, lambda e, n: F.struct(e["i"].alias("i"), F.when(n == 0, e["x"]).otherwise(F.concat_ws(":", e["x"], n)).alias("x")))

            return of

        return _let(F.array_compact(F.transform(ordered, is_first)), lambda starts: F.flatten(F.transform(starts, group(starts))))

    ordered = F.sort_array(F.transform(found, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
    numbered = F.transform(F.sort_array(_let(ordered, counted)), lambda e: e["x"])
    return F.when(F.size(F.array_distinct(found)) == F.size(found), found).otherwise(numbered)


def _longest_chain(ours: Column, theirs: Column) -> Column:
    """Length of the longest common subsequence of two orders of the same distinct items."""

    def placed(items: Column) -> Column:
        return F.sort_array(F.transform(items, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))

    def runs(places: Column) -> Column:
        """Where stretches that both orders share begin: ``i`` in ours, ``at`` in theirs."""
        begins = F.transform(places, lambda p, i: F.when((i == 0) | (F.get(places, i - 1)["at"] != p["at"] - 1), p))
        return F.array_compact(begins)

    def add(chains: Column, run: Column) -> Column:
        """``chains`` holds, by growing end and length, the longest chain up to each end worth going on from."""
        before = F.filter(chains, lambda c: c["at"] < run["at"])

        def extended(held: Column) -> Column:
            length = F.coalesce(F.get(held, F.size(held) - 1)["length"], F.lit(0)) + run["length"]
            return _let(
                length,
                lambda n: F.concat(
                    held, F.array(F.struct(run["at"].alias("at"), n.alias("length"))), F.filter(chains, lambda c: (c["at"] > run["at"]) & (c["length"] > n))
                ),
            )

        return _let(before, extended)

    def longest(begins: Column) -> Column:
        sized = F.transform(
            begins, lambda r, k: F.struct(r["at"].alias("at"), (F.coalesce(F.get(begins, k + 1)["i"], F.size(ours)) - r["i"]).alias("length"))
        )
        none = F.array().cast("array<struct<at:int,length:int>>")
        return F.aggregate(sized, none, add, lambda chains: F.coalesce(F.get(chains, F.size(chains) - 1)["length"], F.lit(0)))

    def both(x: Column) -> Column:
        return _let(placed(theirs), lambda y: F.sort_array(F.transform(x, lambda e, k: F.struct(e["i"].alias("i"), F.get(y, k)["i"].alias("at")))))

    general = _let(_let(placed(ours), both), lambda places: _let(runs(places), longest))
    return F.when(ours == theirs, F.size(ours)).otherwise(general)


def likeness(a: Column, b: Column) -> Column:
    """Share of the anchors of two texts that match in order, from their fingerprints (0 to 1).

    The n-th occurrence of an anchor in one text can match the n-th in the
    other; of these matches the longest chain in the order of both texts counts.
    """

    def items(print_: Column) -> Column:
        return _let(F.regexp_extract_all(print_, F.lit(f"([^-]{{{_DIGITS}}})")), _numbered)

    def of(x: Column, y: Column) -> Column:
        chain = _let(F.array_intersect(x, y), lambda ours: _let(F.array_intersect(y, x), lambda theirs: _longest_chain(ours, theirs)))
        return _let(chain, lambda n: n / (F.size(x) + F.size(y) - n))

    return _let(items(a), lambda x: _let(items(b), lambda y: of(x, y)))


def slice_starts(keys: DataFrame) -> list[tuple[int, int]]:
    """The smallest (down, text_hash) of each slice of neighbouring documents, in order.

    There are as many slices of about equal size as the session has shuffle
    partitions, or fewer; only their first keys reach the driver.
    """
    parts = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = keys.distinct().repartitionByRange(parts, "down", "text_hash")
    firsts = dealt.groupBy(F.spark_partition_id().alias("part")).agg(F.min(F.struct("down", "text_hash")).alias("first"))
    return sorted((r["first"]["down"], r["first"]["text_hash"]) for r in firsts.collect())


def spliced_with_next(documents: DataFrame) -> DataFrame:
    """Each document, its fingerprint, and the same for a text spliced from it and the next document.

    The spliced text keeps the first half; the last ``floor(n_chars / 2)`` code
    points give way to the first as many (or all) of the next document's, by
    descending doc_id (NULL last, ties by a hash of the text; after the last
    comes the first). It shows how fingerprints follow an edit of known size.
    Rows alike in doc_id and text are one document and get equal results; NULL
    text counts as empty. Returns doc_id, n_chars, edited_text, fingerprint,
    edited_fingerprint and next_fingerprint.

    Texts move once: each goes to the slice that its key falls in, and the
    first of a slice also visits the slice before.
    """
    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select(F.bitwise_not("id").alias("down"), F.xxhash64("text").alias("text_hash"), "text")
    starts = slice_starts(rows.select("down", "text_hash"))
    count = max(len(starts), 1)
    known = F.array(*(F.struct(F.lit(a).cast("long").alias("down"), F.lit(b).cast("long").alias("text_hash")) for a, b in starts or [(0, 0)]))
    key = F.struct("down", "text_hash")
    own = F.size(F.filter(known, lambda start: start <= key)) - 1
    home, visit = F.struct(own.alias("slice"), F.lit(False).alias("guest")), F.struct(F.pmod(own - 1, F.lit(count)).alias("slice"), F.lit(True).alias("guest"))
    placed = rows.withColumn("_place", F.explode(F.when(F.array_contains(known, key), F.array(home, visit)).otherwise(F.array(home))))
    placed = placed.select("_place.slice", "_place.guest", "down", "text_hash", "text").repartitionById(count, F.col("slice"))

    same = ["guest", "down", "text_hash"]
    order = Window.partitionBy("slice").orderBy(*same)
    half = F.floor(F.col("n_chars") / 2).cast("int")
    ahead = (
        # Sorted before the fingerprints are made, so that the sort needn't carry them.
        placed.sortWithinPartitions("slice", *same)
        .withColumns({"n_chars": F.length("text"), "fingerprint": fingerprint(F.col("text")), "_key": F.struct(*same)})
        .withColumns({f"_next_{c}": F.lead(c).over(order) for c in ("_key", "text", "fingerprint")})
        .withColumn("_next", F.when(F.col("_next__key") != F.col("_key"), F.struct(F.substring(F.col("_next_text"), F.lit(1), half).alias("piece"), F.col("_next_fingerprint").alias("fingerprint"))))
        .drop("_next_text", "_next_fingerprint", "_next__key", "_key")
        # Of repeated rows only the last is followed by another document.
        .withColumn("_next", F.max("_next").over(Window.partitionBy("slice", *same)))
        .filter("not guest")
    )
    return ahead.select(
        F.nullif(F.bitwise_not("down"), F.lit(NO_ID)).alias("doc_id"),
        F.col("n_chars").cast("long").alias("n_chars"),
        F.concat(F.substring(F.col("text"), F.lit(1), F.col("n_chars") - half), F.col("_next.piece")).alias("edited_text"),
        "fingerprint",
        F.col("_next.fingerprint").alias("next_fingerprint"),
    ).withColumn("edited_fingerprint", fingerprint(F.col("edited_text")))
