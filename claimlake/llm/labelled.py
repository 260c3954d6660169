"""Labelled documents for the classifiers: the held-out split, all texts to learn from, and a bounded sample of them."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS, HELD_OUT_FOLD = 3, 1
#: Up to so many labels (some 50 MB) go to every task instead of being joined by a shuffle of all texts.
SENT_LABELS = 1_000_000


def held_out(doc_id: Column) -> Column:
    """True for documents kept for evaluation (a third, by the CRC-32 of the id's text); false for a NULL id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def _sure_labels(labels: DataFrame, label: str) -> DataFrame:
    """``_id``, ``_label`` and ``_order`` (a hash of the id) of documents outside the held-out third with one clear label."""
    return (
        labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("_label"))
        .filter(F.col("_label").isin(0, 1) & ~held_out(F.col("_id")))
        .groupBy("_id")
        .agg(F.min("_label").alias("_label"), F.max("_label").alias("_most"))
        .filter("_label = _most")
        .select("_id", "_label", F.xxhash64("_id").alias("_order"))
    )


def training_texts(documents: DataFrame, labels: DataFrame, label: str, share_rows: int = 4000) -> DataFrame:
    """Every labelled text outside the held-out third, whole, as rows of ``text, label, lang``.

    The rows are dealt over partitions of about ``share_rows`` by a hash of
    their id. Documents without a label or labelled both ways are left out.
    """
    sure = _sure_labels(labels, label)
    labelled = sure.count()
    shares = max(-(-labelled // share_rows), 1)
    lang = F.col("lang") if "lang" in documents.columns else F.lit(None)
    rows = (
        documents.filter(~held_out(F.col("doc_id")) & F.col("text").isNotNull())
        .select(F.col("doc_id").alias("_id"), F.col("text").alias("_text"), lang.cast("string").alias("_lang"))
        # Sent to the texts if they are few, so that texts without a label stay where they are.
        .join(F.broadcast(sure) if labelled <= SENT_LABELS else sure, "_id")
        .repartition(shares, "_order")
        .sortWithinPartitions("_order", "_id", F.xxhash64("_text"))
    )
    return rows.select(F.col("_text").alias("text"), F.col("_label").alias("label"), F.col("_lang").alias("lang"))


def training_sample(
    documents: DataFrame, labels: DataFrame, label: str, max_rows: int, max_chars: int
) -> pa.Table:
    """Up to ``max_rows`` labelled texts outside the held-out third, as an Arrow table of ``text, label, lang``.

    Rows are taken in the order of a hash of their id, half of them from
    either label as far as they reach; texts over ``max_chars`` characters are
    not learned from. Documents without a label or labelled both ways are left
    out. The two bounds keep the sample small enough for one machine whatever
    the size of the corpus; scoring covers every document.
    """
    sure = _sure_labels(labels, label)
    each = [sure.filter(F.col("_label") == value).orderBy("_order", "_id").limit(max_rows // 2) for value in (0, 1)]
    lang = F.col("lang") if "lang" in documents.columns else F.lit(None)
    rows = (
        documents.select(F.col("doc_id").alias("_id"), F.col("text").alias("_text"), lang.cast("string").alias("_lang"))
        .filter(F.length("_text") <= max_chars)
        # No more rows than the sample may have, so the texts themselves stay where they are.
        .join(F.broadcast(each[0].unionByName(each[1])), "_id")
        .orderBy("_order", "_id", F.xxhash64("_text"))
        .limit(max_rows)
    )
    return rows.select(F.col("_text").alias("text"), F.col("_label").alias("label"), F.col("_lang").alias("lang")).toArrow()
