"""Approximate aggregates, networks and models checked against brute force."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from claimlake.operators.graph import connected_components
from claimlake.plans import approx, networks
from claimlake.plans.claims import report_claims_from_raw
from claimlake.plans.reports import coded_lines
from claimlake.sources.raw import read_raw


def test_connected_components_small_graph(spark):
    nodes = spark.createDataFrame([(x,) for x in "abcdefg"], "id string")
    edges = spark.createDataFrame([("a", "b"), ("c", "b"), ("d", "e"), ("e", "f"), ("f", "d")], "src string, dst string")
    got = {r["id"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "f": "d", "g": "g"}


def test_connected_components_long_chain(spark):
    n = 200
    nodes = spark.range(n).select(F.format_string("n%05d", "id").alias("id"))
    edges = spark.range(n - 1).select(
        F.format_string("n%05d", "id").alias("src"), F.format_string("n%05d", F.col("id") + 1).alias("dst")
    )
    comps = {r["component"] for r in connected_components(nodes, edges).collect()}
    assert comps == {"n00000"}


def _union_find(pairs, items):
    parent = {x: x for x in items}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in items}


def test_member_entity_resolution_matches_union_find(spark, odd_dir):
    import re

    rows = read_raw(spark, odd_dir, "member_roster").collect()
    ids, groups = set(), defaultdict(list)
    for r in rows:
        if r["MemberID"] is None:
            continue
        mid = r["MemberID"].strip(" ")
        ids.add(mid)
        if r["Name"] is not None and r["DateOfBirth"] is not None:
            name = re.sub(r"[ \t\n\x0b\f\r]+", " ", r["Name"].strip(" \t\n\x0b\f\r")).lower()
            groups[(name, r["DateOfBirth"])].append(mid)
    pairs = [(g[0], x) for g in groups.values() for x in g[1:]]
    expected = _union_find(pairs, ids)
    sizes = defaultdict(int)
    for v in expected.values():
        sizes[v] += 1
    got = {r["MemberID"]: (r["person_id"], r["group_size"]) for r in networks.member_entity_resolution(spark, odd_dir).collect()}
    assert got == {k: (v, sizes[v]) for k, v in expected.items()}


def test_similar_pairs_recall_and_precision(spark, odd_dir):
    claims = report_claims_from_raw(spark, odd_dir)
    sets = defaultdict(set)
    for r in claims.select("ProviderID", "MemberID").collect():
        if r[0] is not None and r[1] is not None:
            sets[r[0]].add(r[1])
    big = sorted(p for p, s in sets.items() if len(s) >= 5)
    truth = {}
    for i, a in enumerate(big):
        for b in big[i + 1:]:
            inter = len(sets[a] & sets[b])
            truth[(a, b)] = inter / (len(sets[a]) + len(sets[b]) - inter)
    got = {(r[0], r[1]): r[2] for r in networks.approx_similar_provider_pairs(spark, odd_dir).collect()}
    for pair, j in truth.items():
        if j >= 0.6:
            assert pair in got
    for pair, est in got.items():
        assert truth[pair] >= 0.4
        assert abs(est - truth[pair]) <= 0.1


def test_similar_pairs_on_made_up_overlaps(spark):
    # Made-up claims: P1 and P2 share 9 of 10 members, P3 is disjoint.
    rows = [("P1", f"M{i}") for i in range(10)] + [("P2", f"M{i}") for i in range(1, 11)]
    rows += [("P3", f"X{i}") for i in range(10)]
    claims = spark.createDataFrame(rows, "ProviderID string, MemberID string")
    got = [tuple(r) for r in networks.similar_pairs(claims).collect()]
    assert len(got) == 1 and got[0][:2] == ("P1", "P2")
    assert math.isclose(got[0][2], 9 / 11)


def test_approx_quantiles_rank_bounds(spark, odd_dir):
    lines = coded_lines(spark, odd_dir)
    amounts = defaultdict(list)
    for r in lines.select("ICD10Codes", "Amount").collect():
        amounts[r[0]].append(r[1])
    for r in approx.approx_amount_quantiles_by_diagnosis(spark, odd_dir).collect():
        vals = amounts[r["ICD10Codes"]]
        n = len(vals)
        assert r["n_lines"] == n
        for p, v in ((0.5, r["approx_median"]), (0.9, r["approx_p90"])):
            assert v in vals
            at_or_below = sum(1 for x in vals if x <= v)
            below = sum(1 for x in vals if x < v)
            assert at_or_below >= p * n - 0.01 * n
            assert below <= p * n + 0.01 * n


def test_small_providers_keep_a_list_of_members_not_a_full_sketch(spark):
    rows = [(f"P{p}", f"M{p}-{m}") for p in range(40) for m in range(99)] * 2 + [(f"P{p}", m) for p in range(40) for m in ("", None)]
    got = approx.members_per_provider(spark.createDataFrame(rows, "ProviderID string, MemberID string")).collect()
    assert {(r.n_claims, r.approx_members) for r in got} == {(200, 100)}  # registers would let some members collide


def test_approx_members_error(spark, odd_dir):
    claims = report_claims_from_raw(spark, odd_dir)
    exact = {
        r[0]: (r[1], r[2])
        for r in claims.filter("ProviderID IS NOT NULL").groupBy("ProviderID")
        .agg(F.count(F.lit(1)), F.count_distinct("MemberID")).collect()
    }
    got = approx.approx_members_per_provider(spark, odd_dir).collect()
    assert len(got) == len(exact)
    close = 0
    for r in got:
        n, c = exact[r["ProviderID"]]
        assert r["n_claims"] == n
        assert abs(r["approx_members"] - c) <= 0.15 * c + 1
        close += abs(r["approx_members"] - c) <= 0.05 * c
    assert close >= 0.95 * len(got)


def test_heavy_hitters_bounds(spark, odd_dir):
    claims = report_claims_from_raw(spark, odd_dir)
    counts = {r[0]: r[1] for r in claims.groupBy("ProviderID").count().collect()}
    total = sum(counts.values())
    got = {r[0]: r[1] for r in approx.approx_heavy_provider_hitters(spark, odd_dir).collect()}
    for p, c in counts.items():
        if p is not None and c >= 0.01 * total:
            assert p in got
    for p, est in got.items():
        assert counts[p] >= 0.009 * total
        assert abs(est - counts[p]) <= 0.001 * total


def test_lag_in_order_across_partitions(spark):
    from claimlake.operators.ordered import lag_in_order

    # Made-up rows: one hot group spread over many partitions, plus small groups.
    rows = [("hot", i, f"v{i}") for i in range(500)] + [(f"g{k}", i, f"w{k}_{i}") for k in range(20) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, o int, v string")
    got = {(r["g"], r["o"]): r["prev_v"] for r in lag_in_order(df, ["g"], ["o"], ["v"], partitions=16).coalesce(3).collect()}
    expected = {}
    for g, o, v in rows:
        expected[(g, o)] = None if o == 0 else (f"v{o - 1}" if g == "hot" else f"w{g[1:]}_{o - 1}")
    assert got == expected
    windowed = {(r["g"], r["o"]): r["prev_v"] for r in lag_in_order(df, ["g"], ["o"], ["v"]).collect()}
    assert windowed == expected


def test_provider_row_ids_unique(spark, odd_dir):
    from claimlake.plans import lakehouse, silver

    out = lakehouse.provider_row_ids(spark, odd_dir)
    rows = out.collect()
    ids = [r["row_id"] for r in rows]
    assert None not in ids and len(set(ids)) == len(ids)
    assert len(rows) == silver.silver_providers(spark, odd_dir).count()
