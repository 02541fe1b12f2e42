"""The training-data operators on small rows, odd ones included, against plain restatements."""

from __future__ import annotations

import json
import math
import os
import random
import uuid
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from lakeward.llm import languages, licences, mixing, near_vectors, nearest, quality, queries, sharding, shingle_join, tokens, warc_bundles
from lakeward.llm.words import word_count

DOCS = "doc_id long, text string, lang string, source string, n_chars long, component string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: near copies, exact copies, odd white space, NULL in every column."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(4000)]
    base = [rng.choice(words) for _ in range(300)]
    rows = []
    for i in range(12):
        text = list(base)
        for at in rng.sample(range(300), i // 3):
            text[at] = f"edit{i}x{at}"
        rows.append((i, " ".join(text), "en", "a", 1, "x"))
    rows += [(20 + i, " ".join(rng.choice(words) for _ in range(rng.randint(1, 400))), "de", "b", 1, None) for i in range(25)]
    rows += [(50, None, None, None, None, None), (51, "", "en", "a", 0, "x"), (52, " \t\n\x0b ", "en", "a", 5, "x"), (53, "One Two", "en", None, 7, "x")]
    rows += [(54, "one\ttwo", "en", "c", 7, "x"), (None, "one two", "en", "c", 7, "x"), (55, "w1 " * 30_000, "en", "c", 90_000, "x"), (55, "w1 " * 30_000, "en", "c", 90_000, "x")]
    return spark.createDataFrame(rows, DOCS)


def _groups(pairs, nodes):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_match_all_pairs(spark, docs, size, percent):
    sets = {}
    for r in docs.where("doc_id IS NOT NULL").collect():
        w = (r.text or "").encode().lower().split()
        sets[r.doc_id] = {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    label = _groups(links, sets)
    got = shingle_join.similar_documents(docs, size=size, percent=percent).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {i: (len(s), label[i]) for i, s in sets.items()}
    assert len(links) > 20


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_share_a_first_shingle(percent):
    rng = np.random.default_rng(5)
    ranks = rng.integers(0, 4, 1 << 22).astype(np.uint8)
    for _ in range(300):
        n = int(rng.integers(1, 400))
        union = np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64) * np.uint64(2))
        gone = rng.permutation(len(union))[: len(union) * (100 - percent) // 100]
        cut = rng.integers(0, len(gone) + 1)
        a, b = np.delete(union, gone[:cut]), np.delete(union, gone[cut:])
        assert set(shingle_join.rarest(a, percent, ranks)) & set(shingle_join.rarest(b, percent, ranks))


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 6))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(np.vstack([base, base[:10] * 3 + 0.1, base[:1].repeat(30, 0)]))]
    odd = [(900, None), (901, []), (902, [0.0] * 6), (903, [1.0, None]), (904, [float("nan")] * 6), (905, [float("inf"), 1.0])]
    got = {r.vec_id: r for r in near_vectors.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    np.fill_diagonal(near, False)
    label = _groups([tuple(p) for p in np.argwhere(near).tolist()], range(len(rows)))
    assert {i: (got[i].n_links, got[i].component_id) for i in label} == {i: (int(near[i].sum()), label[i]) for i in label}
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _ in odd)


@pytest.mark.parametrize(("lengths", "probes"), [("equal", 32), ("few long ones", 32), ("spread", 64)])
def test_nearest_finds_most_true_neighbours(spark, data_dir, lengths, probes):
    table = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
    rows = table.select("vec_id", "embedding").toPandas()
    x, ids = np.stack(rows["embedding"]).astype(float), rows["vec_id"].to_numpy()
    rng = np.random.default_rng(3)
    if lengths != "equal":
        x *= (rng.lognormal(0, 1, len(x)) if lengths == "spread" else np.where(rng.random(len(x)) < 0.002, 100, 1))[:, None]
        rows["embedding"] = x.tolist()
        table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(8)
    got = nearest.nearest(table, table.where("vec_id % 20 = 0"), probes=probes, seeds=64).toPandas()
    found = got.groupby("query_id")["vec_id"].agg(set)
    hits = total = 0
    for i in np.flatnonzero(ids % 20 == 0):
        scores = x @ x[i]
        scores[i] = -np.inf
        hits += len(set(ids[np.lexsort((ids, -scores))[:20]]) & found[ids[i]])
        total += 20
    assert hits / total >= 0.9


def test_nearest_of_few_vectors_returns_all(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 6)] + [(7, None), (8, [0.0, 0.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest.nearest(table, table.where("vec_id = 2")).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in got] == [(1, 5, 11.0), (2, 4, 9.0), (3, 3, 7.0), (4, 1, 3.0)]


def test_shards_are_gapless_and_grow_into_the_new_one(spark, docs):
    got = sharding.assign_shards(docs, "doc_id", sharding.shard_tree(8), sharding.shard_tree(9)).collect()
    assert len(got) == docs.count()
    for s in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == s)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, 8) for r in got)


def test_added_shards_take_rows_only_into_themselves(spark):
    trees = [sharding.shard_tree(3)]
    for _ in range(9):
        trees.append(sharding.with_new_shard(trees[-1]))
    keys = spark.range(3000)
    placed = keys.select(*[sharding.shard_of(F.col("id"), t).alias(f"t{i}") for i, t in enumerate(trees)]).collect()
    for i in range(9):
        moved = [r[i + 1] for r in placed if r[i] != r[i + 1]]
        assert set(moved) == {3 + i}
        assert abs(len(moved) / 3000 - 1 / (4 + i)) < 0.04


def test_shards_follow_their_weights(spark):
    tree = sharding.Node("root", (sharding.Node("a", shard=0, own_weight=3.0), sharding.Node("b", shard=1)))
    share = spark.range(20_000).selectExpr("id").where(sharding.shard_of(F.col("id"), tree) == 0).count() / 20_000
    assert abs(share - 0.75) < 0.02


def test_mix_meets_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, "word " * rng.randint(0, 40), None, rng.choice(["a", "b", "c", "d", None]), None, None) for i in range(2000)] + [(9999, None, None, "only-null", None, None)]
    got = mixing.mix(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == len(rows)
    total = sum(r.size for r in got)
    for s in {r.source for r in got}:
        own = [r for r in got if r.source == s]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 40
        assert own[0].target <= 2 * own[0].source_size + 1e-6
    assert sum({r.source: r.target for r in got}.values()) == pytest.approx(1.5 * total)
    assert all(0 <= r.taken <= 2 * r.size for r in got)


def test_languages_of_held_out_texts(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = languages.fit_languages(table.where("doc_id % 3 != 1"), texts_per_language=80)
    held = [r for r in table.where("doc_id % 3 = 1").collect()]
    assert sum(model.predict(r.text)[0] == r.lang for r in held) / len(held) > 0.95
    assert [model.predict(t) for t in (None, "", "12 !?", "\n", "² ½ Ⅷ _")] == [("und", 0.0)] * 5


def test_quality_keeps_trusted_text_and_finds_junk(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    table = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = quality.fit_quality(table, queries.trusted_documents(spark, folder).where("doc_id % 2 = 0"))
    judged = model.judge(table).join(labels, "doc_id").where("doc_id % 2 = 1").select("quality", "kept").collect()
    share = lambda q: np.mean([r.kept for r in judged if r.quality == q])
    assert share(1) > 0.97
    assert share(0) < 0.5


def test_scoring_once_judges_alike(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    table, trusted = spark.read.parquet(f"{folder}/documents.parquet"), queries.trusted_documents(spark, f"{data_dir}/sf0.01")
    rows = lambda df: sorted(tuple(r) for r in df.select("doc_id", "words", "kept", F.round("perplexity", 6)).collect())
    assert rows(quality.judge_quality(table, trusted)) == rows(quality.fit_quality(table, trusted).judge(table))


def test_warc_round_trip(spark):
    rows = [(3, "http://a.example/x", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u", None), (4, "u", ""), (5, "u", "x\r\n\r\ny" * 9000), (6, "u", "<p>é</p>")]
    path = warc_bundles.archive_folder(spark, f"test-{uuid.uuid4().hex}")
    warc_bundles.write_bundles(spark.createDataFrame(rows, "page_id long, url string, html string"), path, frame_bytes=1000, bundle_bytes=500)
    index = warc_bundles.read_records(spark, path)
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in index.collect()}
    assert got == {1: ("response", None, 9), 3: ("revisit", 1, 9), 6: ("revisit", 1, 9), 2: ("response", None, 0), 4: ("revisit", 2, 0), 5: ("response", None, 54000)}
    assert {r.page_id: r.html for r in warc_bundles.read_payloads(spark, index, path).collect()} == {1: "<p>é</p>", 2: "", 5: rows[4][2]}


def test_licences_are_inherited_from_the_nearest_directory(spark):
    rows = [
        ("p/LICENSE", "Licensed under the Apache License,\nVersion 2.0"), ("p/a.c", "int x;"), ("p/q/COPYING", "Released under the MIT License."),
        ("p/q/r/b.c", None), ("p/q/c.c", "// Licensed under CC BY-NC 4.0.\nint y;"), ("d.c", "the licence of nothing"), (None, "Released under the MIT License."),
    ]
    got = {r.path: (r.licence, r.licence_from) for r in licences.file_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {
        "p/LICENSE": ("Apache-2.0", "p/LICENSE"), "p/a.c": ("Apache-2.0", "p"), "p/q/COPYING": ("MIT", "p/q/COPYING"),
        "p/q/r/b.c": ("MIT", "p/q"), "p/q/c.c": ("CC-BY-NC-4.0", "p/q/c.c"), "d.c": (None, None), None: (None, None),
    }


def test_rows_that_repeat_a_path_keep_their_licence(spark):
    rows = [("a.c", "Released under the MIT License"), ("a.c", "Licensed under the Apache License, Version 2.0"), ("a.c", None), ("b.c", "")]
    got = licences.file_licences(spark.createDataFrame(rows, "path string, text string")).collect()
    assert sorted((r.path, r.licence or "", r.licence_from) for r in got) == [("a.c", "MIT", "a.c")] * 3 + [("b.c", "", None)]


def test_scores_are_cosines_of_weighted_words(spark):
    known = licences._Templates([("x", "red red green blue"), ("y", "green stone")], 0.8)
    words = ["red", "blue", "red", "red", "sky", "green", "sky"]
    weight = {w: (1 + math.log(words.count(w))) * known.idf.get(w, known.unseen) for w in words}
    length = math.sqrt(sum(x * x for x in weight.values()))
    expected = {name: sum(x * t.get(w, 0.0) for w, x in weight.items()) / length for (name, _), t in known.weights.items()}
    best = spark.createDataFrame([(words,)], "words array<string>").select(licences._best_match(F.col("words"), known).alias("best")).first().best
    assert best.licence == max(expected, key=expected.get) == "x"
    assert best.score == pytest.approx(expected["x"])


def test_encoder_agrees_with_the_tokenizers_library():
    with open(queries.vocabulary_path(), encoding="utf-8") as f:
        definition = f.read()
    encoder, whole = tokens.PieceEncoder(definition), Tokenizer.from_str(definition)
    names = tokens.token_names(json.loads(definition))
    rng = random.Random(3)
    letters = "aAbéÉñßİΣσς '’sl19½²µ×_-!<|>\t\n\x1f\x00\xa0 日本ع́ﬁ"
    texts = ["", "it's", "a" * 5000] + ["".join(rng.choice(letters) for _ in range(rng.randint(1, 14))) + rng.choice(["", "<|endoftext|>", "qx"]) for _ in range(3000)]
    for text in texts:
        ids = whole.encode(text, add_special_tokens=False).ids
        packed = encoder.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == ids
        assert tokens.decode_ids(packed, names) == whole.decode(ids, skip_special_tokens=False)


def test_word_count(spark):
    rows = [(None, 0), ("", 0), (" ", 0), ("a", 1), (" a", 1), ("a ", 1), (" a\t\nb\x0b", 2), ("a\xa0b", 1)]
    df = spark.createDataFrame(rows, "text string, n long")
    assert df.where(word_count(df.text) != df.n).count() == 0


def test_empty_tables_give_no_rows(spark, docs):
    none = docs.limit(0)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    empty = spark.createDataFrame([], "path string, text string")
    model = languages.fit_languages(none)
    assert model.predict("text") == ("und", 0.0)
    results = [
        shingle_join.similar_documents(none), mixing.mix(none), near_vectors.near_vectors(vectors), nearest.nearest(vectors, vectors),
        sharding.assign_shards(none, "doc_id", sharding.shard_tree(8)), licences.file_licences(empty),
        quality.fit_quality(none, none).judge(none),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_near_duplicate_stage_treats_every_row_as_a_document(spark, tmp_path):
    # Made-up texts.
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcd")
    rows = [(5, a), (5, a), (5, b), (3, a), (None, c), (None, c), (None, d), (7, d), (8, "e " * 9)]
    spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], DOCS.rsplit(",", 1)[0]).write.parquet(f"{tmp_path}/docs")
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.read.parquet(f"{tmp_path}/docs"), "")
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(3, a), (5, b), (None, c), (7, d), (8, "e " * 9)])


def test_mix_stage_counts_rows_without_or_with_repeated_ids_once(spark):
    rows = [(i % 50 if i % 3 else None, f"word{i % 200} " * (1 + i % 7), "en", "abc"[i % 3], 1) for i in range(600)]
    table = spark.createDataFrame(rows, DOCS.rsplit(",", 1)[0])
    expected = Counter()
    for r in mixing.mix(table).collect():
        expected[r.doc_id, r.source, r.size] += r.copies
    got = Counter((r.doc_id, r.source, len(r.text.split())) for r in corpus_pipeline.mix_sources(spark, table, "").collect())
    assert got == +expected
    assert any(i is None for i, _, _ in got)


def test_languages_are_learnt_from_different_texts(spark):
    # Made-up texts: one copied often, beside others of its language.
    rows = [("aaa bbb", "xx")] * 300 + [(f"ccc ddd {'ccc ' * i}", "xx") for i in range(20)] + [(f"eee fff {'fff ' * i}", "yy") for i in range(20)]
    seen = []
    plane = languages._plane
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(languages, "_plane", lambda data, positive: (seen.append(data.groupBy("lang").count().collect()), plane(data, positive))[1])
        languages.fit_languages(spark.createDataFrame(rows, "text string, lang string"), texts_per_language=21)
    assert {r.lang: r["count"] for r in seen[0]} == {"xx": 21, "yy": 20}


def test_quality_model_keeps_every_word_and_pair(spark):
    # Made-up texts of 3,000 different words.
    texts = [" ".join(f"w{(i * 7 + k) % 3000}" for k in range(60)) for i in range(600)]
    table, unknown, _ = quality.kneser_ney(quality.count_pairs(spark.createDataFrame([(t,) for t in texts], "text string")))
    values = {r.key % 2**64: r.value / 65536 for r in table.collect()}
    words = {int(w) for t in texts for w in quality.marked_words(t)}
    pairs = {int(p) for t in texts for p in quality.pair_keys(quality.marked_words(t))}
    assert len(words) == 3002
    assert set(values) == words | pairs


def test_quality_limit_is_the_quantile_of_the_language(spark):
    rng = np.random.default_rng(3)
    rows = [("en", 100, float(x)) for x in rng.normal(8, 0.2, 4000)] + [("fr", 100, float(x)) for x in rng.normal(9, 0.2, 20)]
    spread = (4.0 / 100 + quality.LONG_TEXT_SPREAD**2) ** 0.5
    limits = {r.lang: r for r in quality.language_limits(spark.createDataFrame(rows, "lang string, words long, mean double"), 4.0).collect()}
    means = [m for lang, _, m in rows if lang == "en"]
    assert np.mean([m <= limits["en"].centre + limits["en"].limit * spread for m in means]) == pytest.approx(0.995, abs=0.001)
    assert limits["fr"].limit == pytest.approx(limits["en"].limit, abs=0.3)


def test_licence_files_and_file_headers_are_recognised(spark):
    gnu = """/*
 * Made-up tool.
 *
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 */
int x;
"""
    holder = "Copyright (c) 2020, Some Body and Others\n\n"  # made up
    rows = [(f"{name}/LICENSE", holder + text, name) for name, text in licences.TEXTS.items()]
    rows += [("t/LICENSE", "MIT License\n\n" + holder, "MIT"), ("g/a.c", gnu, "GPL-2.0")]
    rows += [("b/a.c", "/* " + licences.TEXTS["BSD-3-Clause"].replace("\n", "\n * ") + "*/\n\nint x;", "BSD-3-Clause")]
    rows += [("n/a.txt", "He had a license to drive, and permission was granted.", None), ("MIT/src/a.c", "int x;", "MIT")]
    files = spark.createDataFrame([r[:2] for r in rows], "path string, text string")
    got = {r.path: r.licence for r in licences.file_licences(files).collect()}
    assert got == {path: name for path, _, name in rows}
