"""The rule ensemble: how rules are read and how well held-out texts are told."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from funnelkit.llm import ruleensemble
from funnelkit.llm.ruleensemble import RuleEnsemble, learned, scored, statistics, tree_paths

PRINTED_TREE = """DecisionTreeClassificationModel: uid=x, depth=2, numNodes=5, numClasses=2, numFeatures=2
  If (feature 0 <= 0.5)
   If (feature 1 <= 2.0E-4)
    Predict: 0.0
   Else (feature 1 > 2.0E-4)
    Predict: 1.0
  Else (feature 0 > 0.5)
   If (feature 0 <= 0.75)
    Predict: 1.0
   Else (feature 0 > 0.75)
    Predict: 0.0
"""


def test_paths_of_a_tree():
    assert tree_paths(PRINTED_TREE, ["a", "b"]) == [
        (("a", False, 0.5),),
        (("a", False, 0.5), ("b", False, 0.0002)),
        (("a", False, 0.5), ("b", True, 0.0002)),
        (("a", True, 0.5),),
        (("a", False, 0.75), ("a", True, 0.5)),
        (("a", True, 0.75),),
    ]


def made_up_texts(n: int) -> list[tuple[int, str, int]]:
    """Plain sentences (label 1) and symbol-ridden or shouted ones (label 0)."""
    draw = random.Random(3)
    rows = []
    for i in range(n):
        words = ["".join(draw.choices("abcdefghij", k=draw.randrange(2, 9))) for _ in range(draw.randrange(5, 200))]
        good = i % 3 > 0
        if not good:
            words = [w + "###" for w in words] if i % 2 else [w.upper() + "!!" for w in words]
        rows.append((i, " ".join(words) + ".", int(good)))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    rows = made_up_texts(400)
    odd = [(1000, None), (1001, ""), (1002, "é" * 300_000), (5, rows[5][1]), (None, "no id")]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows] + [(*r, 0.1) for r in odd], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(1000, None), (1001, 7)], "doc_id long, quality int")
    found = scored(docs, labels, F.col("doc_id") % 4 == 2).collect()
    assert len(found) == 405 and all(0 <= r.score <= 1 for r in found)
    assert [r.held_out for r in found if r.id is None] == [True]
    truth = {i: q for i, _, q in rows}
    held = [r for r in found if r.held_out and r.id in truth]
    assert len(held) == 100 and sum((r.score >= 0.7) == truth[r.id] for r in held) >= 98


def test_scores_without_both_labels(spark):
    text = F.lit("some words.")
    measured = spark.range(4).select(*[v.alias(k) for k, v in statistics(text).items()], F.lit(1).alias("mark"))
    assert learned(measured, "mark").rules == () and measured.select(learned(measured, "mark").score()).first()[0] > 0.7
    assert measured.select(learned(measured.limit(0), "mark").score()).first()[0] == 0.5


def test_score_adds_the_weights_of_the_rules_that_hold(spark):
    rule = (("digits", True, 0.5), ("n_words", False, 1.0))
    ensemble = RuleEnsemble(0.0, ((rule, 1000.0), ((("n_words", True, 1.0),), -1000.0)))
    rows = spark.createDataFrame([("123",), ("a b",), ("a",)], "text string")
    measured = rows.select(*[v.alias(k) for k, v in ruleensemble.statistics(F.col("text")).items()])
    assert [r[0] for r in measured.select(ensemble.score()).collect()] == [1.0, 0.0, 0.5]
