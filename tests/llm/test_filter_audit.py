"""The filter audit equals running every order of the filters document by document."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest

from claimlake.llm import filter_audit

DOCUMENTS = "doc_id long, text string, source string, part int"
LABELS = "doc_id long, quality int, toxic int"


def failed_filters(rows: list[tuple], i: int) -> str:
    doc_id, text = rows[i][0], rows[i][1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    fails = "A" * (len(words) < 50) + "B" * (100 * len(set(words)) < 65 * len(words))
    fails += "C" * (100 * len(re.findall("[A-Z]", text)) > 5 * len(text)) + "D" * bool(re.search("[#$%&*|]", text))
    copied = doc_id is not None and any(r[0] is not None and r[0] < doc_id and (r[1] or "") == text for r in rows)
    return fails + "E" * copied


def run_all_orders(rows: list[tuple], labels: list[tuple]) -> dict[tuple, tuple]:
    fails = [failed_filters(rows, i) for i in range(len(rows))]
    good, toxic = ({r[0] for r in labels if r[k] == 1} for k in (1, 2))
    out, by_filter = {}, Counter()
    for part in {r[2] or "" for r in rows}:
        for order in map("".join, permutations("ABCDE")):
            left = [i for i, r in enumerate(rows) if (r[2] or "") == part]
            for step, name in enumerate(order, 1):
                removed = [i for i in left if name in fails[i]]
                mine = [i for i, r in enumerate(rows) if (r[2] or "") == part and name in fails[i]]
                left = [i for i in left if i not in removed]
                by_filter[part, name] += len(removed)
                out[part, order, step] = (
                    len(left), len(removed), len(mine) - len(removed), sum(fails[i] == name for i in mine),
                    sum(rows[i][0] in good for i in removed), sum(rows[i][0] in toxic for i in removed),
                )
    return {(p, o, s): (*v, by_filter[p, o[s - 1]]) for (p, o, s), v in out.items()}


def made_up_rows() -> list[tuple]:
    """Invented texts that fail every mix of filters, with copies, one very common text and NULLs."""
    long = " ".join(f"word{i}" for i in range(60))
    texts = [long, long + " #1", "SHOUTED WORDS " * 40, "same " * 80, "short", "", None, "A$", long + " end", "\t\n " + long]
    rows = [(7 * i % 101, texts[i % len(texts)], ("web", "books", None)[i % 3], i) for i in range(101)]
    rows += [(200 + i, "common text", "web", i) for i in range(80)]
    return rows + [(None, "common text", "web", 0), (None, "without an id", "books", 0)]


def as_dict(df) -> dict[tuple, tuple]:
    return {tuple(r)[:3]: tuple(r)[3:] for r in df.collect()}


@pytest.mark.parametrize("large_share", [0.001, 0.2, 2.0])
def test_equals_every_order_run_in_turn(spark, monkeypatch, large_share):
    monkeypatch.setattr(filter_audit, "LARGE_SHARE", large_share)
    rows = made_up_rows()
    labels = [(i, i % 2, (i + 1) % 3 == 0) for i in range(0, 300, 3)] + [(None, 1, 1), (3, None, None)]
    labels = [(i, q, None if t is None else int(t)) for i, q, t in labels]
    got = as_dict(filter_audit.audit(spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(labels, LABELS)))
    assert got == run_all_orders(rows, [r for r in labels if r[0] is not None])


def test_rows_with_equal_id_and_text_both_count(spark):
    rows = [(1, "twice", "a", 0), (1, "twice", "a", 0), (2, "twice", "a", 0)]
    got = as_dict(filter_audit.audit(spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame([], LABELS)))
    assert got["a", "EABCD", 1][:2] == (2, 1)


def test_no_documents_give_no_rows(spark):
    empty = filter_audit.audit(spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], LABELS))
    assert empty.columns[:3] == ["part", "filter_order", "step"] and empty.count() == 0
