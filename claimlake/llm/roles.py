"""Minimum-cost repair of chat turns, and their rendering for training.

A legal chat may begin with one system message; then user and assistant take
turns, and either may come last. Dynamic programming over that automaton finds
the cheapest repair: joining a turn to the message before it, giving it another
role, or putting an empty message before it.

A conversation may be longer than one task should hold. Turns are dealt to
slices in order; a slice that holds only a part of a conversation is summed up
by its cheapest costs between any two states, and these small tables, put in a
row, give each part the state it begins in and the costs of what follows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.sources.catalog import ensure_checkpoint_dir

ROLES = ("system", "user", "assistant")
#: Other names for the roles; anything else is unknown and free to take the role that fits best.
NAMES = {"system": 0, "developer": 0, "user": 1, "human": 1, "assistant": 2, "ai": 2, "bot": 2, "model": 2}
_UNKNOWN, _START = 3, 3
_FOLLOWS = {_START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
MERGE, INSERT, RELABEL, LABEL_UNKNOWN = 2, 3, 4, 1
_NEVER = 1 << 40
OPEN, CLOSE, JOIN = "<|{}|>\n", "<|end|>\n", "\n\n"


def _steps() -> tuple[np.ndarray, dict[tuple[int, int], tuple[int, ...] | None]]:
    """Cost by (role, state, next state), and what stands between two states: roles to insert, or None to merge."""
    cost, between = np.full((4, 4, 3), _NEVER, np.int64), {}
    for state in range(4):
        for q in range(3):
            if q == state:
                price, between[state, q] = MERGE, None
            elif q in _FOLLOWS[state]:
                price, between[state, q] = 0, ()
            else:
                via = [m for m in _FOLLOWS[state] if q in _FOLLOWS[m]]
                if not via:
                    continue
                price, between[state, q] = INSERT, (via[0],)
            for role in range(4):
                cost[role, state, q] = price + (0 if role == q else LABEL_UNKNOWN if role == _UNKNOWN else RELABEL)
    return cost, between


_COST, _BETWEEN = _steps()
#: A chat that ends on its system message gets an empty user message.
_AT_END = (INSERT, 0, 0, _NEVER)


def summary(roles: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Cheapest cost from any state to any state over these turns, and the order of the exits' paths.

    Of equally cheap paths the one with the smallest states counts; ``order``
    tells which exit's path is smaller, so that ties fall alike however a
    conversation is cut.
    """
    costs, orders = np.full((4, 4), _NEVER, np.int64), np.zeros((4, 4), np.int64)
    for entry in range(4):
        cost, order = [_NEVER] * 4, [0, 1, 2, 3]
        cost[entry] = 0
        for role in roles:
            new = [min((cost[p] + int(_COST[role, p, q]), order[p]) for p in range(4)) if q < 3 else (_NEVER, 9) for q in range(4)]
            ranked = sorted(range(4), key=lambda q: (new[q][1], q))
            cost, order = [min(c, _NEVER) for c, _ in new], [ranked.index(q) for q in range(4)]
        costs[entry], orders[entry] = cost, order
    return costs, orders


def repair(roles: list[int], entry: int = _START, after: tuple[int, ...] = _AT_END) -> list[int]:
    """The role that each turn gets; ``after`` has the cost of what follows by the state reached."""
    to_go = [list(after)]
    for role in reversed(roles):
        last = to_go[-1]
        to_go.append([min(int(_COST[role, p, q]) + last[q] for q in range(3)) for p in range(4)])
    to_go.reverse()
    state, out = entry, []
    for i, role in enumerate(roles):
        state = next(q for q in range(3) if _COST[role, state, q] + to_go[i + 1][q] == to_go[i][state])
        out.append(state)
    return out


def _class(role: str | None) -> int:
    return NAMES.get((role or "").strip().lower(), _UNKNOWN)


def _summaries(part: pa.Table) -> pa.Table:
    """One row for a slice's part of a conversation."""
    part = part.sort_by("place")
    costs, orders = summary([_class(r) for r in part["role"].to_pylist()])
    return pa.table(
        [part["conv_id"][:1], part["slice"][:1], pa.array([part.num_rows]), pa.array([costs.ravel().tolist()]), pa.array([orders.ravel().tolist()])],
        names=["conv_id", "slice", "turns", "costs", "orders"],
    )


def _chained(parts: pa.Table) -> pa.Table:
    """For each part of a conversation: turns before it, the state it begins in, and the costs of what follows."""
    parts = parts.sort_by("slice")
    costs = [np.array(c).reshape(4, 4) for c in parts["costs"].to_pylist()]
    orders = [np.array(c).reshape(4, 4) for c in parts["orders"].to_pylist()]
    after = [np.array(_AT_END)]
    for c in reversed(costs[1:]):
        after.append(np.minimum((c + after[-1]).min(axis=1), _NEVER))
    after.reverse()
    entries = [_START]
    for c, o, a in zip(costs[:-1], orders[:-1], after[:-1], strict=True):
        total = c[entries[-1]] + a
        exits = np.flatnonzero(total == total.min())
        entries.append(int(exits[o[entries[-1]][exits].argmin()]))
    turns = np.array(parts["turns"].to_pylist())
    return pa.table(
        [parts["conv_id"], parts["slice"], pa.array(np.cumsum(turns) - turns), pa.array(np.array(entries, np.int64)),
         pa.array([a.tolist() for a in after]), pa.array([i == len(costs) - 1 for i in range(len(costs))])],
        names=["conv_id", "slice", "before", "entry", "after", "last"],
    )


def _render(roles: list[int], texts: list[str], entry: int, last: bool) -> tuple[list[str], list[list[str]], list[str]]:
    """For each turn: how it joins the chat, the roles put before it, and its piece of the rendered chat."""
    state, how, inserted, pieces = entry, [], [], []
    for role, text in zip(roles, texts, strict=True):
        between = _BETWEEN[state, role]
        new = [ROLES[m] for m in between or ()]
        how.append("merged" if between is None else "new")
        inserted.append(new)
        begin = "" if state == _START else CLOSE
        pieces.append(JOIN + text if between is None else begin + "".join(OPEN.format(r) + CLOSE for r in new) + OPEN.format(ROLES[role]) + text)
        state = role
    if last and pieces:
        pieces[-1] += CLOSE + (OPEN.format("user") + CLOSE if state == 0 else "")
    return how, inserted, pieces


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """Every turn with its place in the cheapest legal chat.

    ``conversations`` has conv_id, turn, role and text; rows without a conv_id
    are one conversation. Turns are ordered by turn (NULL first), then role and
    text; rows alike in all four are one turn, sent twice. Returns conv_id,
    position (from 1), turn, role, new_role, joined ("new" message or "merged"
    with the one before), inserted (roles of empty messages put before it) and
    rendered: a conversation's pieces in order make its training text.
    """
    ensure_checkpoint_dir(conversations.sparkSession)
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text")
    ).distinct()
    order = ["conv_id", "turn", "role", "_text"]
    turns = turns.withColumn("_text", F.xxhash64("text"))
    turns = turns.repartitionByRange(*order).sortWithinPartitions(*order)
    # The checkpoint fixes the slices and the running number that orders the turns.
    turns = turns.select("conv_id", "turn", "role", "text", F.spark_partition_id().alias("slice"), F.monotonically_increasing_id().alias("place")).checkpoint()

    # At most one conversation goes on from a slice to the next, so this is as small as the number of slices.
    cut = turns.groupBy("conv_id").agg(F.min("slice").alias("a"), F.max("slice").alias("b")).filter("a != b").select(F.col("conv_id").alias("_cut"))
    parts = turns.join(F.broadcast(cut), F.col("conv_id").eqNullSafe(F.col("_cut"))).select("conv_id", "slice", "role", "place")
    parts = parts.groupBy("conv_id", "slice").applyInArrow(_summaries, "conv_id long, slice int, turns long, costs array<long>, orders array<long>")
    known = parts.groupBy("conv_id").applyInArrow(_chained, "conv_id long, slice int, before long, entry long, after array<long>, last boolean")
    known = known.select(*(F.col(c).alias(f"_{c}") for c in known.columns))
    joined = turns.join(F.broadcast(known), F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col("slice") == F.col("_slice")), "left")
    schema = "conv_id long, position long, turn long, role string, new_role string, joined string, inserted array<string>, rendered string"

    def chats(slice_: pa.Table) -> pa.Table:
        slice_ = slice_.sort_by("place")
        ids, roles, texts = slice_["conv_id"].to_pylist(), [_class(r) for r in slice_["role"].to_pylist()], slice_["text"].to_pylist()
        out: tuple[list, ...] = ([], [], [], [], [])
        lo = 0
        while lo < len(ids):
            hi = lo + 1
            while hi < len(ids) and ids[hi] == ids[lo]:
                hi += 1
            before, entry, after, last = (slice_[c][lo].as_py() for c in ("_before", "_entry", "_after", "_last"))
            if before is None:
                before, entry, after, last = 0, _START, _AT_END, True
            new = repair(roles[lo:hi], entry, tuple(after))
            how, inserted, pieces = _render(new, [t or "" for t in texts[lo:hi]], entry, last)
            for held, more in zip(out, (range(before + 1, before + 1 + hi - lo), [ROLES[q] for q in new], how, inserted, pieces), strict=True):
                held.extend(more)
            lo = hi
        position, new_role, joined_, inserted_, rendered = out
        return pa.table(
            [slice_["conv_id"], pa.array(position, pa.int64()), slice_["turn"], slice_["role"], pa.array(new_role, pa.string()), pa.array(joined_, pa.string()),
             pa.array(inserted_, pa.list_(pa.string())), pa.array(rendered, pa.string())],
            names=["conv_id", "position", "turn", "role", "new_role", "joined", "inserted", "rendered"],
        )

    columns = ["conv_id", "turn", "role", "text", "slice", "place", "_before", "_entry", "_after", "_last"]
    return joined.select(*columns).groupBy("slice").applyInArrow(chats, schema)
