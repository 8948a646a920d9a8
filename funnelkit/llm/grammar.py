"""Cheapest repairs of role sequences, computed on a shared grammar.

A conversation is a string with one mark per message: its role and fault.
Repairing it is a walk through four states (nothing yet, after a system,
user or assistant message) with a price per edit. What a stretch of messages
does to such a walk fits into a 4 x 4 min-plus matrix: for each pair of
states the least cost, and the edits that reach it.

Conversations repeat the same stretches over and over. Re-Pair finds them:
the most frequent pair of neighbouring symbols becomes a new symbol, again
and again. Each new symbol's matrix is the product of the two it stands for,
computed once and then used by all conversations.

The edits are kept as ropes, pairs of shorter ropes, and are only written
out for the result. To break ties between equal costs, edits are compared as
text; since every stretch ends with the edit of a message, no edit string
from a state is the beginning of another, so a matrix only needs to keep the
order of its strings, not the strings.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import inf

#: Marks of sound messages by role (x: any other role), of truncated ones, and
#: of messages that have to go.
SOUND = "suax"
TRUNCATED = "SUAX"
BLANK, DUPLICATE = "-", "="
MARKS = SOUND + TRUNCATED + BLANK + DUPLICATE

STATES = range(4)
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES
#: Where a message of a role may stand, and the state after it.
KEEPS = {
    ("s", START): AFTER_SYSTEM,
    ("u", START): AFTER_USER,
    ("u", AFTER_SYSTEM): AFTER_USER,
    ("u", AFTER_ASSISTANT): AFTER_USER,
    ("a", AFTER_USER): AFTER_ASSISTANT,
}
#: The state after a user or assistant message, whichever may stand here.
NEXT = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
#: Inserts that complete a conversation from each state.
MISSING = (0, 2, 1, 0)

REROLE_COST, DELETE_COST, TRUNCATED_COST, INSERT_COST = 1, 2, 5, 5

Rope = str | tuple


@dataclass(frozen=True)
class Transfer:
    """For each start (row) and end (column): cost, the place of its edits in
    the order of the row's edit strings, and the edits."""

    cost: tuple[tuple[float, ...], ...]
    order: tuple[tuple[int, ...], ...]
    edits: tuple[tuple[Rope, ...], ...]


def _ranked(keys: list) -> tuple[int, ...]:
    ranks = {key: rank for rank, key in enumerate(sorted(k for k in keys if k is not None))}
    return tuple(ranks.get(key, -1) for key in keys)


def message_transfer(mark: str) -> Transfer:
    """Edits of one message, with any inserts before it."""
    role, extra = mark.lower(), TRUNCATED_COST if mark in TRUNCATED else 0
    costs, edits = [], []
    for start in STATES:
        best: dict[int, tuple[float, str]] = {}
        state = start
        for inserts in range(3):
            options = [("D", state, DELETE_COST)]
            if mark not in (BLANK, DUPLICATE):
                options.append(("R", NEXT[state], REROLE_COST + extra))
                if (role, state) in KEEPS:
                    options.append(("K", KEEPS[role, state], extra))
            for letter, end, cost in options:
                found = (inserts * INSERT_COST + cost, "I" * inserts + letter)
                best[end] = min(best.get(end, (inf, "")), found)
            state = NEXT[state]
        costs.append(tuple(best.get(end, (inf, ""))[0] for end in STATES))
        edits.append(tuple(best.get(end, (inf, ""))[1] for end in STATES))
    return Transfer(tuple(costs), tuple(_ranked([e or None for e in row]) for row in edits), tuple(edits))


def _row_after(cost, order, edits, step: Transfer) -> tuple[tuple, tuple, tuple]:
    """One row of a matrix product: what ``step`` makes of a row."""
    costs, keys, ropes = [], [], []
    for end in STATES:
        least, through = min((cost[k] + step.cost[k][end], order[k], k) for k in STATES)[::2]
        reached = least < inf
        costs.append(least)
        keys.append((order[through], step.order[through][end]) if reached else None)
        ropes.append((edits[through], step.edits[through][end]) if reached else "")
    return tuple(costs), _ranked(keys), tuple(ropes)


def product(first: Transfer, second: Transfer) -> Transfer:
    """The transfer of one stretch followed by another."""
    rows = [_row_after(first.cost[i], first.order[i], first.edits[i], second) for i in STATES]
    return Transfer(*(tuple(part) for part in zip(*rows)))


def written(rope: Rope) -> str:
    """A rope's edits as text, without recursion."""
    parts, open_ropes = [], [rope]
    while open_ropes:
        rope = open_ropes.pop()
        if isinstance(rope, str):
            parts.append(rope)
        else:
            open_ropes += (rope[1], rope[0])
    return "".join(parts)


class Grammar:
    """Re-Pair rules over marks, each with its transfer.

    A rule is (pair, symbol); rules apply in their order, each to the text
    that the earlier ones leave.
    """

    #: New symbols come from Unicode's private use area.
    FIRST_SYMBOL = 0xE000

    def __init__(self) -> None:
        self.rules: list[tuple[str, str]] = []
        self.transfers = {mark: message_transfer(mark) for mark in MARKS}

    def add(self, pair: str) -> None:
        symbol = chr(self.FIRST_SYMBOL + len(self.rules))
        self.rules.append((pair, symbol))
        self.transfers[symbol] = product(self.transfers[pair[0]], self.transfers[pair[1]])

    def compressed(self, marks: str) -> str:
        for pair, symbol in self.rules:
            marks = marks.replace(pair, symbol)
        return marks

    def pair_counts(self, lines: Iterable[tuple[str, int]]) -> Counter[str]:
        """How often each pair of neighbours is left, lines counted n times."""
        counts: Counter[str] = Counter()
        for marks, n in lines:
            left = self.compressed(marks)
            for pair in map("".join, zip(left, left[1:])):
                counts[pair] += n
        return counts

    def cheapest(self, marks: str) -> tuple[int, str]:
        """Least cost of a repair and its edits, ties going to the least text."""
        row = (0.0, inf, inf, inf), (0, -1, -1, -1), ("", "", "", "")
        for symbol in self.compressed(marks):
            row = _row_after(*row, self.transfers[symbol])
        cost, order, edits = row
        total, _, end = min((cost[i] + INSERT_COST * MISSING[i], order[i], i) for i in STATES)
        return int(total), written(edits[end]) + "I" * MISSING[end]


def disjoint(pairs: Iterable[str]) -> Iterator[str]:
    """Pairs, in order, that share no symbol with an earlier one: replacing
    one leaves the number of the others as it was."""
    used: set[str] = set()
    for pair in pairs:
        if used.isdisjoint(pair):
            used.update(pair)
            yield pair
