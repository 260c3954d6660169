"""Byte-level BPE: token ids of whole texts, and texts back from ids.

A token may follow another only if merging their joined bytes gives these two
tokens again, and a sequence in which every token may follow the one before it
is the encoding. That rule is a transducer which guesses where tokens end. Its
states are determinised when a text first reaches them: a state holds every
guess still open, and a token is emitted as soon as all guesses agree on it,
which takes no more than a few tokens of lookahead.

Decoding follows a second machine, whose states are the bytes of an unfinished
UTF-8 character, so ids can be decoded as they arrive.
"""

from __future__ import annotations

import base64
import codecs
import gc
import re
import struct
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How the vocabulary's texts are cut before merging; no token crosses a cut.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same cuts for Python's own, faster module, in texts whose characters both modules class alike.
FAST_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"
_CLASSES = {r"\p{L}": r"[^\W\d_]", r"\p{N}": r"\d", r"\s": r"\s"}
#: Bounds of a worker's memory: states it keeps, pieces it remembers, and the longest of these. Others are found anew.
MOST_STATES, MOST_PIECES, LONGEST_PIECE = 200_000, 1_000_000, 64
_LONG_TEXT = 1 << 20


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """The tokens' bytes and ranks from a rank file's content: a base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


def merge(data: bytes, ranks: dict[bytes, int], most: int = 1) -> list[int]:
    """Plain BPE: join the neighbours of lowest rank, leftmost first, down to ``most`` parts or until none can be joined."""
    parts = [data[i : i + 1] for i in range(len(data))]
    while len(parts) > most:
        joined = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:], strict=False)]
        at = min(range(len(joined)), key=joined.__getitem__)
        if joined[at] == len(ranks):
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return [ranks[p] for p in parts]


def classed_apart() -> list[str]:
    """The characters up to U+FFFF that only one of the two modules takes for a letter, a number or white space."""
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    apart = [set(regex.findall(ours, characters)) ^ set(re.findall(fast, characters)) for ours, fast in _CLASSES.items()]
    return sorted(set.union(*apart))


class _State(dict):
    """From a byte to the tokens it settles and the next state, both found when first asked for.

    ``guesses`` holds, for each place where a last token may have ended (first
    places first), the tokens not yet emitted, the last token and the node of
    the bytes after it.
    """

    __slots__ = ("encoder", "guesses", "kept")

    def __init__(self, encoder: Encoder, guesses: tuple, kept: bool):
        self.encoder, self.guesses, self.kept = encoder, guesses, kept

    def __missing__(self, byte: int) -> tuple[tuple[int, ...], _State]:
        found = self.encoder.step(self.guesses, byte)
        if found[1].kept:
            self[byte] = found
        return found


class Encoder:
    """Encodes texts with the merges that ``ranks`` implies."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        # The tokens' tree: the node a byte leads to from another (0 is the root), and each node's own token.
        self.child: dict[tuple[int, int], int] = {}
        self.token_at: dict[int, int] = {}
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                node = self.child.setdefault((node, byte), len(self.child) + 1)
            self.token_at[node] = rank
        self.histories: dict[int, tuple] = {}
        self.split, self.fast_split = regex.compile(SPLIT), re.compile(FAST_SPLIT)
        self.needs_slow_split = re.compile(f"[{''.join(map(re.escape, classed_apart()))}\U00010000-\U0010ffff]").search
        self.states: dict[tuple, _State] = {}
        self.pieces = _Pieces(self)
        self.start = self.state((((), None, 0),))

    def state(self, guesses: tuple) -> _State:
        held = self.states.get(guesses)
        if held is None:
            held = _State(self, guesses, kept=len(self.states) < MOST_STATES)
            if held.kept:
                self.states[guesses] = held
        return held

    def history(self, token: int) -> tuple[list[tuple[bytes, int]], list[tuple[bytes, int]]]:
        """What stood at the token's first and at its last byte, latest first, each with the rank that made it."""
        if token not in self.histories:
            data = self.bytes_of[token]
            if len(data) == 1:
                self.histories[token] = [(data, -1)], [(data, -1)]
            else:
                left, right = merge(data, self.ranks, most=2)
                self.histories[token] = (
                    [(data, token), *self.history(left)[0]],
                    [(data, token), *self.history(right)[1]],
                )
        return self.histories[token]

    def may_follow(self, last: int | None, token: int) -> bool:
        """Whether the two tokens, side by side, are the encoding of their joined bytes.

        They are if, at no time while the two were made, the parts that then
        met at their border would have been joined first.
        """
        if last is None:
            return True
        befores, afters = self.history(last)[1], self.history(token)[0]
        i = j = 0
        before_joins = after_joins = len(self.ranks)  # when each part is joined with its other neighbour
        while True:
            (before, before_rank), (after, after_rank) = befores[i], afters[j]
            rank = self.ranks.get(before + after)
            if rank is not None and rank < before_joins and rank <= after_joins:
                return False
            if before_rank > after_rank:
                before_joins, i = before_rank, i + 1
            elif after_rank >= 0:
                after_joins, j = after_rank, j + 1
            else:
                return True

    def step(self, guesses: tuple, byte: int) -> tuple[tuple[int, ...], _State]:
        """Read one byte in every guess; tokens on which all of them agree are settled."""
        after = []
        for tokens, last, node in guesses:
            node = self.child.get((node, byte))
            if node:
                after.append((tokens, last, node))
                token = self.token_at.get(node)
                if token is not None and self.may_follow(last, token):
                    after.append(((*tokens, token), token, 0))
        if not after[0][0]:
            return (), self.state(tuple(after))
        settled = commonprefix([tokens for tokens, _, _ in after])
        n = len(settled)
        return settled, self.state(tuple((tokens[n:], last, node) for tokens, last, node in after))

    def last_step(self, guesses: tuple, byte: int) -> tuple[int, ...]:
        """The tokens left when a piece ends with this byte: only one guess can end with it."""
        for tokens, last, node in guesses:
            token = self.token_at.get(self.child.get((node, byte)))
            if token is not None and self.may_follow(last, token):
                return *tokens, token
        raise ValueError("the vocabulary lacks a single byte")

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of a text, not empty, that the split pattern leaves whole."""
        ids, state = [], self.start
        for byte in piece[:-1]:
            settled, state = state[byte]
            if settled:
                ids += settled
        ids += self.last_step(state.guesses, piece[-1])
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if len(self.pieces) > MOST_PIECES:
            self.pieces.clear()
        split = self.split if self.needs_slow_split(text) else self.fast_split
        pieces = split.findall(text) if len(text) < _LONG_TEXT else (m[0] for m in split.finditer(text))
        return b"".join(map(self.pieces.__getitem__, pieces))


class _Pieces(dict):
    """The encoded ids of the pieces met so far; long pieces are encoded anew each time."""

    def __init__(self, encoder: Encoder):
        self.encoder = encoder

    def __missing__(self, piece: str) -> bytes:
        found = self.encoder.encode_piece(piece.encode())
        ids = struct.pack(f"<{len(found)}I", *found)
        if len(piece) <= LONGEST_PIECE:
            self[piece] = ids
        return ids


class Decoder(dict):
    """From an id to the text it completes and the machine's next state; ``held`` is an unfinished character.

    Bytes that are no UTF-8, and ids without a token, become U+FFFD.
    """

    def __init__(self, bytes_of: dict[int, bytes], held: bytes = b"", states: dict[bytes, Decoder] | None = None):
        self.bytes_of, self.held = bytes_of, held
        self.states = {} if states is None else states
        self.states[held] = self

    def __missing__(self, token: int) -> tuple[str, Decoder]:
        data = self.held + self.bytes_of.get(token, b"\xff")
        text, used = codecs.utf_8_decode(data, "replace", False)
        rest = data[used:]
        self[token] = found = text, self.states.get(rest) or Decoder(self.bytes_of, rest, self.states)
        return found

    def decode(self, ids: bytes) -> str:
        """The text of little-endian unsigned 32-bit ids."""
        parts, state = [], self
        for token in np.frombuffer(ids, "<u4").tolist():
            text, state = state[token]
            parts.append(text)
        parts.append(state.held.decode("utf-8", "replace"))
        return "".join(parts)


_machines: dict[int, tuple[Encoder, Decoder]] = {}


def machines(rank_file: bytes) -> tuple[Encoder, Decoder]:
    """This worker's encoder and decoder for a rank file's content."""
    key = hash(rank_file)
    if key not in _machines:
        encoder = Encoder(read_ranks(rank_file))
        _machines.clear()
        _machines[key] = encoder, Decoder(encoder.bytes_of)
    return _machines[key]


def token_ids(text: Column | str, rank_file: bytes) -> Column:
    """The ids of whole texts, four bytes each (little-endian, unsigned), without special tokens.

    Equal texts have equal ids. An empty text has none, and so has NULL.
    """

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encoder, _ = machines(rank_file)
        gc.disable()  # it would look through all states again and again, and they are never garbage
        try:
            return pa.array([encoder.encode(t.as_py() or "") for t in texts], pa.binary())
        finally:
            gc.enable()

    return encode(text)


def decoded_text(ids: Column | str, rank_file: bytes) -> Column:
    """The texts of ids as ``token_ids`` gives them; NULL becomes empty."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        _, decoder = machines(rank_file)
        return pa.array([decoder.decode(r.as_py() or b"") for r in rows], pa.string())

    return decode(ids)
