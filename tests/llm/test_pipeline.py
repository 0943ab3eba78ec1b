"""The corpus pipeline on small made-up tables with null and repeated ids."""

from __future__ import annotations

import random

import corpus_pipeline

INSULTS = ["vilefool", "grubworm", "oafishly"]  # made-up insults


def _text(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abdeiklmorst", k=5)) for _ in range(n))


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(9)
    leak = _text(rng, 12)
    texts: list[tuple[int | None, str | None]] = [
        (i, _text(rng, 60) + (" " + " ".join(INSULTS * 2) if i % 4 == 0 else "")) for i in range(300)
    ]
    clean = [(None, _text(rng, 50)), (None, _text(rng, 50)), (901, _text(rng, 50)), (901, _text(rng, 50))]
    copied = _text(rng, 80)
    bad = [(None, _text(rng, 60) + " " + " ".join(INSULTS * 2)), (None, f"{_text(rng, 9)} {leak} {_text(rng, 9)}")]
    rows = texts + clean * 2 + bad + [(i, copied) for i in (950, 951, 952)] + [(960, None), (961, "")]
    docs = spark.createDataFrame([(i, t, "xx", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.selectExpr("*", "'clash' copies")
    docs.selectExpr("*", "'clash' copy").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 4 == 0) for i in range(300)], "doc_id long, toxic boolean").selectExpr(
        "doc_id", "cast(toxic as int) toxic"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q", leak)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.columns == [*docs.columns, "copy"]
    found = [(r.doc_id, r.text, r.copy) for r in mixed.collect()]
    assert len(found) == len(set(found))
    kept = {(i, t) for i, t, _ in found if t}
    # One and a half times the words are wanted, so every document is taken at least once.
    assert kept == {(i, t) for i, t in texts if i % 4} | set(clean) | {(950, copied)}
