"""Texts scored in parts have the scores of texts scored at once, and the lookup tables leave no files."""

from __future__ import annotations

from pathlib import Path

from lakeward.llm import quality


def large_files(spark) -> set[str]:
    """Files of several megabytes that wait to be sent to Python workers."""
    return {p.name for p in Path(spark.sparkContext._temp_dir).rglob("*") if p.is_file() and p.stat().st_size > 1 << 23}


def test_parts_change_no_score_and_leave_no_files(spark, monkeypatch):
    # Made-up texts of 3,000 different words; every tenth is a copy.
    texts = [" ".join(f"w{(i * i + k * k) % 3000}" for k in range(60)) for i in range(400)]
    docs = spark.createDataFrame([(t,) for t in [*texts, *texts[::10], "", None]], "text string")
    table, unknown, _ = quality.kneser_ney(quality.count_pairs(docs.limit(200)))
    monkeypatch.setattr(quality, "_FREQUENT", 1000)
    values = quality.ValueTable(table)
    before = large_files(spark)
    at_once = {tuple(r) for r in quality.surprises(docs, values, unknown).collect()}
    monkeypatch.setattr(quality, "_PART_CHARS", 1000)
    in_parts = quality.surprises(docs, values, unknown).collect()
    assert len(in_parts) == len(set(texts))
    assert {tuple(r) for r in in_parts} == at_once
    assert large_files(spark) == before
