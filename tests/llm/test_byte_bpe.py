"""Byte-level ids equal those of the tiktoken library and of plain merging, and decode to the same bytes."""

from __future__ import annotations

import random
import struct

import pytest
import tiktoken
from pyspark.sql import functions as F

from claimlake.llm import byte_bpe
from claimlake.llm.queries import byte_rank_file


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return byte_rank_file()


@pytest.fixture(scope="module")
def library(ranks):
    table = byte_bpe.read_ranks(ranks)
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=table, special_tokens={})


def odd_texts() -> list[str | None]:
    """Invented texts: runs, mixed scripts, control characters, white space and very long pieces."""
    pick = random.Random(5)
    parts = ["a", "e", "th", "ing", "'s", "'S", " ", "  ", "\n", "\r\n\t", "é", "漢字", "😀", "ا", "100", "-=", "\x00", " ", "<|endoftext|>"]
    texts = ["".join(pick.choices(parts, k=pick.randrange(50))) for _ in range(3000)]
    return [*texts, "", None, "a" * 30_000, " " * 30_001 + "x", "ab" * 20_000, "the quick brown fox " * 60_000]


def test_ids_equal_the_library_and_decode_back(spark, ranks, library):
    rows = [(i, t) for i, t in enumerate(odd_texts())]
    ids = spark.createDataFrame(rows, "id int, text string").select("id", byte_bpe.token_ids("text", ranks).alias("ids"))
    got = {r.id: r for r in ids.select("id", "ids", byte_bpe.decoded_text("ids", ranks).alias("back")).collect()}
    for i, text in rows:
        expected = library.encode_ordinary(text or "")
        assert bytes(got[i].ids) == struct.pack(f"<{len(expected)}I", *expected)
        assert got[i].back == (text or "")


def test_both_splits_cut_alike(ranks):
    """Every character, in places where its class decides the cuts."""
    encoder, _ = byte_bpe.machines(ranks)
    for code in [*range(0xD800), *range(0xE000, 0x110000, 7)]:
        text = f"a{chr(code)}a1{chr(code)}1!{chr(code)}!{chr(code)} {chr(code)}{chr(code)}x"
        if not encoder.needs_slow_split(text):
            assert encoder.fast_split.findall(text) == encoder.split.findall(text)


def test_pieces_of_any_bytes_equal_plain_merging(ranks):
    encoder, _ = byte_bpe.machines(ranks)
    pick, tokens = random.Random(6), list(encoder.ranks)
    for _ in range(2000):
        piece = b"".join(pick.choices(tokens, k=pick.randrange(1, 5)))
        assert encoder.encode_piece(piece) == byte_bpe.merge(piece, encoder.ranks)


def test_full_memory_changes_no_ids(ranks, monkeypatch):
    texts = [t for t in odd_texts()[:300] if t]
    roomy = byte_bpe.Encoder(byte_bpe.read_ranks(ranks))
    expected = [roomy.encode(t) for t in texts]
    monkeypatch.setattr(byte_bpe, "MOST_STATES", 10)
    monkeypatch.setattr(byte_bpe, "MOST_PIECES", 10)
    encoder = byte_bpe.Encoder(byte_bpe.read_ranks(ranks))
    assert [encoder.encode(t) for t in texts] == expected
    assert len(encoder.states) == 10


def test_decoding_resumes_inside_characters(ranks):
    """Ids that cut a character complete it later; bytes that are no text and unknown ids are replaced."""
    encoder, decoder = byte_bpe.machines(ranks)
    single = [encoder.ranks[bytes((b,))] for b in "é😀".encode()]
    assert decoder.decode(struct.pack("<6I", *single)) == "é😀"
    assert decoder.decode(struct.pack("<3I", *single[:3])) == "é�"
    assert decoder.decode(struct.pack("<2I", single[0], encoder.ranks[b"a"])) == "�a"
    assert decoder.decode(struct.pack("<1I", 4_000_000_000)) == "�"


def test_empty_table(spark, ranks):
    empty = spark.createDataFrame([], "text string").select(byte_bpe.token_ids(F.col("text"), ranks).alias("text"))
    assert empty.count() == 0 and empty.dtypes == [("text", "binary")]
