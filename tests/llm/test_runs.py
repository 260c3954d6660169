"""Runs of repeated words equal those found by trying every period at every place."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from claimlake.llm.runs import repeated_runs


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Each stretch that keeps some period to its ends, if no smaller period does."""
    n, found = len(words), []
    for p in range(1, n // 4 + 1):
        i = 0
        while i < n - p:
            j = i
            while j < n - p and words[j] == words[j + p]:
                j += 1
            length = j - i + p
            if length >= max(6, 4 * p) and not any(
                all(words[k] == words[k + q] for k in range(i, i + length - q)) for q in range(1, p)
            ):
                found.append((i, length, p))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def search(spark, texts: list[str | None]) -> list[tuple[list, str]]:
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = rows.select("i", repeated_runs("text").alias("f")).orderBy("i").collect()
    return [([tuple(run) for run in r.f.runs], r.f.collapsed) for r in found]


def test_equals_trying_every_period(spark):
    pick = random.Random(11)
    texts: list[str | None] = ["", None, " \n ", "one", "Ha ha " * 9]
    for _ in range(1500):  # invented words that often repeat
        words: list[str] = []
        while len(words) < pick.randrange(70):
            unit = pick.choices("ab c é 漢 dd".split(), k=pick.randrange(1, 9))
            words += (unit * 7)[: pick.randrange(1, 50)]
        texts.append(pick.choice([" ", "\n", "\t  "]).join(words))
    for text, (runs, collapsed) in zip(texts, search(spark, texts), strict=True):
        words = (text or "").split()
        assert runs == all_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_very_long_texts(spark):
    """One word for ever, a long period, and a text without runs, all longer than what is searched at once."""
    long = " ".join(f"w{i}" for i in range(60_000))
    texts = ["x " * 400_000, f"{long} " * 4, f"{long} " * 3 + "end"]
    runs = [found for found, _ in search(spark, texts)]
    assert runs == [[(0, 400_000, 1)], [(0, 240_000, 60_000)], []]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "text string").select(repeated_runs(F.col("text")).alias("found"))
    assert empty.select("found.*").columns == ["runs", "collapsed"] and empty.count() == 0
