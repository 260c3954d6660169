"""The operators applied to the tables of a data folder, each with its production settings.

Every function takes a session and the folder and reads whole tables:
``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``pages`` (page_id, url, html), ``embeddings`` (vec_id,
embedding) and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.llm import byte_bpe, filter_audit, lines, mixing, near_copies, neighbours, packing, pages, quality, roles, syncmers, toxicity
from claimlake.llm.labelled import held_out

#: The end-of-document id, and the tokenizer file in the folder TOKENIZER_DIR.
END_ID, TOKENIZER_FILE = 2, "word_bpe_49k.json"
#: The ranks of the byte-level vocabulary, in the same folder.
RANK_FILE = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_definition(folder: str | None = None) -> str:
    """The tokenizer's JSON text, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def repaired_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every turn of the conversations in its cheapest legal chat, rendered for training."""
    return roles.repaired_turns(_table(spark, data_dir, "conversations"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors.filter(F.col("vec_id") % 100 == 0), vectors, neighbours.fit(vectors))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' tokens in windows of 4096."""
    documents = _table(spark, data_dir, "documents")
    return packing.pack(packing.tokenised_pieces(documents, tokenizer_definition(), END_ID))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels outside the held-out third."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = toxicity.fit(documents, _table(spark, data_dir, "labels"))
    return toxicity.with_toxicity(documents, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"),
        "toxic_in_lang",
    )


def near_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_copies.near_copy_groups(_table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document after lines that five documents or more hold were taken out of all but one."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    index = lines.LineIndex(spark).insert(documents)
    return index.without_repeated(documents).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document goes in a mix that repeats no source more than twice."""
    plan = mixing.plan_mix(_table(spark, data_dir, "documents"))
    return plan.select(F.col("_id").alias("doc_id"), F.col("_source").alias("source"), "tokens", "epoch", "block", "place")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels outside the held-out third."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit(documents, _table(spark, data_dir, "labels"))
    return quality.with_quality(documents, model, "score").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return pages.with_main_text(_table(spark, data_dir, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how alike they stay after half of a text is replaced."""
    return syncmers.spliced_with_next(_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_chars",
        F.sha2("edited_text", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        syncmers.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        syncmers.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def byte_rank_file(folder: str | None = None) -> bytes:
    """The byte-level vocabulary's rank file, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def byte_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the text decoded from them."""
    ranks = byte_rank_file()
    encoded = _table(spark, data_dir, "documents").select("doc_id", byte_bpe.token_ids("text", ranks).alias("ids"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decoded_text("ids", ranks), 256).alias("decoded_sha256"),
    )


def filter_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from every source, in each order in which they can run."""
    return filter_audit.audit(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
