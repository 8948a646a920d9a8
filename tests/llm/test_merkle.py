"""Proofs of a manifest against a tree built level by level."""

from __future__ import annotations

from hashlib import sha256

import pytest

from funnelkit.llm import merkle


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each node what stands beside its path."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(beside, at):
            first = i - i % 8
            path.append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + 8])))
        at = [i // 8 for i in at]
        nodes = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], beside


def expected(rows: list[tuple]) -> list[tuple]:
    """Rows are (id, group, text, received text)."""
    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    members = [sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0], leaf(r[0], r[2]))) for g in groups]
    trees = [tree([leaf(r[0], r[2]) for r in m]) for m in members]
    root, above = tree([t[0] for t in trees])
    found = []
    for (subroot, paths), upper, own in zip(trees, above, members):
        for row, path in zip(own, paths):
            steps, node = path + upper, leaf(row[0], row[3])
            for before, after in steps:
                node = digest(before, node, after)
            proof = digest(*[part for step in steps for part in step])
            found.append((row[0], leaf(row[0], row[2]), subroot, root, proof, node, node == root))
    return found


CASES = {
    "one": [(1, "en", "only", "only")],
    "odd": [(i, g, t, t) for i, g, t in [(2, None, None), (None, "é", ""), (2, None, None), (5, "z", "ü" * 9), (5, "z", "b")]],
    "runs": [(i, f"g{i % 11}", f"t{i}", f"t{i}" if i % 3 else "other") for i in range(300)],
    # Two full leaf partitions and one more leaf, beside a small group.
    "blocks": [(i, "big" if i % 50 else "small", f"t{i}", f"t{i}" if i % 7 else None) for i in range(2 * 4096 * 50 // 49 + 2)],
}


@pytest.mark.parametrize("case", CASES)
def test_proofs(spark, case):
    rows = [(*r, "x") for r in CASES[case]]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, received string, root string")
    found = merkle.audited(docs, ["doc_id", "text"], received={"text": "received"})
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected(CASES[case])))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert merkle.audited(docs, ["doc_id", "text"]).count() == 0
