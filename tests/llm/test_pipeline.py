"""The whole corpus pipeline over a small corpus made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_what_each_stage_decides_takes_effect(spark, tmp_path):
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefghilmnoprstu", k=draw.randrange(3, 9))) for _ in range(4000)]

    def text(n: int = 120) -> str:
        return " ".join(draw.choices(words, k=n)) + "."

    item, twin = text(40), text()
    texts = {i: text() for i in range(20)}
    texts |= {20: twin, 21: twin + " more", 22: text(60) + " " + item + " " + text(60), 23: "too short", 24: None}
    texts[25] = text() + " password=hunter2hunter2x " + text()
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.id for p in pieces} == {*range(20), 20, 25}
    assert all(sum(p.length for p in pieces if p.id == i) == next(p.doc_tokens for p in pieces if p.id == i) for i in range(20))
