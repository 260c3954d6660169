"""Provider networks equal brute force: all pairs of providers, and the ranking's linear equations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from claimlake.plans import care_networks
from claimlake.plans.claims import report_claims_from_raw

CLAIMS = "ClaimID string, MemberID string, ProviderID string, ClaimDate date"


def made_up_visits(seed: int) -> list[tuple]:
    """Invented claims: small circles of providers, members who go everywhere, and NULLs."""
    import datetime as dt

    pick, rows = random.Random(seed), []
    for i in range(900):
        circle = pick.randrange(12)
        member = f"busy{pick.randrange(4)}" if pick.random() < 0.3 else f"m{circle}-{pick.randrange(9)}"
        provider = f"p{pick.randrange(60)}" if pick.random() < 0.15 or "busy" in member else f"p{circle * 5 + pick.randrange(5)}"
        rows.append((f"C{i:04}", member, provider, dt.date(2024, 1, 1) + dt.timedelta(pick.randrange(90))))
    return rows + [("X1", None, "p1", dt.date(2024, 1, 1)), ("X2", "m1", None, None), ("X3", "alone", "p-alone", dt.date(2024, 1, 1))]


def all_pairs_groups(rows: list[tuple], min_shared: int) -> dict[str, tuple[str, int]]:
    members = defaultdict(set)
    for _, member, provider, _ in rows:
        if member is not None and provider is not None:
            members[provider].add(member)
    group = {p: {p} for p in members}
    for a, b in combinations(members, 2):
        if len(members[a] & members[b]) >= min_shared and group[a] is not group[b]:
            group[a] |= group[b]
            for p in group[b]:
                group[p] = group[a]
    return {p: (min(g), len(g)) for p, g in group.items()}


def claims_of(spark, source, odd_dir):
    return report_claims_from_raw(spark, odd_dir) if source == "tables" else spark.createDataFrame(made_up_visits(source), CLAIMS)


@pytest.mark.parametrize(("source", "min_shared"), [(1, 3), (2, 2), (3, 4), ("tables", 3)])
def test_groups_equal_comparing_all_pairs(spark, odd_dir, source, min_shared):
    claims = claims_of(spark, source, odd_dir)
    rows = [tuple(r) for r in claims.select("ClaimID", "MemberID", "ProviderID", "ClaimDate").collect()]
    got = {r.ProviderID: (r.component_id, r.component_size) for r in care_networks.shared_member_groups(claims, min_shared).collect()}
    assert got == all_pairs_groups(rows, min_shared)


@pytest.mark.parametrize("source", [1, "tables"])
def test_ranks_solve_their_equations(spark, odd_dir, source):
    claims = claims_of(spark, source, odd_dir)
    rows = [tuple(r) for r in claims.select("MemberID", "ClaimDate", "ClaimID", "ProviderID").collect()]
    rows = sorted(r for r in rows if None not in (r[0], r[1], r[3]))
    moves = Counter((a[3], b[3]) for a, b in zip(rows, rows[1:], strict=False) if a[0] == b[0] and a[3] != b[3])
    ids = sorted({r[3] for r in rows})
    place = {p: i for i, p in enumerate(ids)}
    out = Counter()
    for (a, _), n in moves.items():
        out[a] += n
    n = len(ids)
    matrix = np.full((n, n), 0.0)
    for (a, b), k in moves.items():
        matrix[place[b], place[a]] = k / out[a]
    matrix[:, [place[p] for p in ids if not out[p]]] = 1 / n
    expected = np.linalg.solve(np.eye(n) - 0.85 * matrix, np.full(n, 0.15 / n))
    got = {r.ProviderID: r for r in care_networks.referral_rank(claims).collect()}
    assert sorted(got) == ids
    assert sum(r.score for r in got.values()) == pytest.approx(1)
    for p in ids:
        assert got[p].score == pytest.approx(expected[place[p]], rel=1e-3)
        assert (got[p].moves_in, got[p].moves_out) == (sum(k for (_, b), k in moves.items() if b == p), out[p])


def test_no_claims_give_no_providers(spark):
    none = spark.createDataFrame([], CLAIMS)
    assert care_networks.shared_member_groups(none).count() == 0
    assert care_networks.referral_rank(none).count() == 0
