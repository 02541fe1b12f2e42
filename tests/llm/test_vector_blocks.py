"""Vectors in many blocks: every link is found, and blocks are not copied for every pair."""

from __future__ import annotations

import numpy as np

from lakeward.llm import near_vectors


def test_vectors_in_many_blocks_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 16)
    rng = np.random.default_rng(8)
    v = rng.normal(size=(300, 6)).astype(np.float32)
    v[200:] = v[:100] + rng.normal(scale=0.02, size=(100, 6))
    got = near_vectors.near_vectors(spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<float>"))
    unit = v.astype(float) / np.linalg.norm(v.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert {r.vec_id: r.n_links for r in got.collect()} == dict(enumerate(links))


def test_a_block_travels_once_for_a_square_of_pairs(spark):
    pairs = spark.range(60).selectExpr("id AS a", "explode(sequence(id, 59L)) AS b")
    copies = near_vectors.in_squares(pairs, 10).groupBy("block").count().collect()
    assert len(copies) == 60
    assert max(r["count"] for r in copies) <= 6
