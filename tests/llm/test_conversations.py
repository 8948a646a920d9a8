"""Repairs of conversations against a search through all edits."""

from __future__ import annotations

import heapq
import random
from hashlib import sha256

import pytest

from funnelkit.llm import conversations
from funnelkit.llm.grammar import MARKS, Grammar, disjoint

LEGAL = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def cheapest_by_search(marks: str) -> tuple[int, str]:
    """All edits in the order of cost, then text, until one is complete."""
    open_walks = [(0, "", 0, "")]
    while True:
        cost, edits, at, last = heapq.heappop(open_walks)
        if at == len(marks) and last in ("", "a"):
            return cost, edits
        for role in "ua":
            if (last, role) in LEGAL and not edits.endswith("III"):
                heapq.heappush(open_walks, (cost + 5, edits + "I", at, role))
        if at == len(marks):
            continue
        mark = marks[at]
        heapq.heappush(open_walks, (cost + 2, edits + "D", at + 1, last))
        if mark in "-=":
            continue
        extra = 5 if mark.isupper() else 0
        for edit, role, price in (("K", mark.lower(), 0), ("R", "u", 1), ("R", "a", 1)):
            if (last, role) in LEGAL:
                heapq.heappush(open_walks, (cost + extra + price, edits + edit, at + 1, role))


@pytest.mark.parametrize("seed", range(3))
def test_grammar_finds_the_cheapest_least_edits(seed):
    draw = random.Random(seed)
    lines = ["".join(draw.choices(MARKS, k=draw.randrange(9))) for _ in range(150)] + ["suauaua", "uuuu", "aaaa"]
    grammar = Grammar()
    for _ in range(5):
        for pair in list(disjoint(p for p, _ in grammar.pair_counts((m, 1) for m in lines).most_common(20))):
            grammar.add(pair)
    assert any(len(grammar.compressed(m)) < len(m) for m in lines)
    assert [grammar.cheapest(m) for m in lines] == [cheapest_by_search(m) for m in lines]


# Chat turns made up for the test.
ROWS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello."),
    (2, 0, "user", "One?"), (2, 1, "user", "Two?"), (2, 3, "assistant", "Cut of"), (2, 4, "assistant", "Fine."),
    (3, 5, "user", "Again."), (3, 5, "user", "Again."), (3, 6, "user", "Again."), (3, 7, "assistant", " \t\n"),
    (4, None, None, None), (4, None, "tool", "Result."), (4, 2, "", "Empty role."),
    (None, 1, "user", "Nobody's."), (None, 2, "assistant", "Answer.\n"),
]


def chats(spark, rows):
    return spark.createDataFrame([(*r, "x", -1) for r in rows], "conv_id long, turn long, role string, text string, audit string, place int")


def test_faults_edits_and_repaired_text(spark):
    rows = chats(spark, ROWS)
    ids = chats(spark, [(9, 0, "user", "All of it was lost."), (1, 0, "", "")])
    plans = conversations.planned(rows, ids)
    found = {r[0]: tuple(r)[1:] for r in plans.collect()}
    assert found == {
        # gaps, blank, duplicate, truncated, illegal, cost, audit
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (1, 0, 0, 1, 2, 4, "DKDK"),
        3: (0, 1, 2, 0, 2, 8, "DDDD"),
        4: (0, 1, 0, 0, 2, 4, "DRR"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
        9: (0, 0, 0, 0, 0, 0, ""),
    }
    lines = conversations.repaired(rows, plans).collect()
    texts = {i: [f"{r.role}:{r.text}" for r in sorted((r for r in lines if r.conv_id == i), key=lambda r: r.place)] for i in found}
    assert texts[2] == ["user:Two?", "assistant:Fine."] and texts[3] == texts[9] == []
    assert {t.split(":")[0] for t in texts[4]} == {"user", "assistant"} and len(texts[4]) == 2
    last = {r.conv_id: r.checksum for r in sorted(lines, key=lambda r: r.place)}
    assert all(last[i] == sha256("\n".join(t).encode()).hexdigest() for i, t in texts.items() if t)
    alone = conversations.planned(chats(spark, [(5, 0, "user", "No pair of marks.")])).first()
    assert (alone.cost, alone.audit) == (2, "D")
    empty = rows.limit(0)
    assert conversations.planned(empty).count() == conversations.repaired(empty, plans.limit(0)).count() == 0


def test_a_conversation_of_thousands_of_messages(spark):
    n = 5001
    rows = [(7, i, "assistant" if i % 2 else "user", f"{i}.") for i in range(n)] + [(7, 2, "user", "2.")] * 2500
    plan = conversations.planned(chats(spark, rows)).first()
    # The copies of turn 2 go, and so does the last question without an answer.
    assert (plan.duplicate, plan.gaps, plan.cost) == (2500, 0, 5002)
    assert plan.audit == "KKK" + "D" * 2500 + "K" * (n - 4) + "D"
    assert conversations.repaired(chats(spark, rows), conversations.planned(chats(spark, rows))).count() == n - 1
