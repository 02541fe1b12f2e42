"""Duplicate-customer clusters against a brute-force union-find."""

from __future__ import annotations

import re

from lakeward.operators.components import connected_components
from lakeward.operators.identity import duplicate_clusters

EMAIL = re.compile(r"^[^@\s]+@[^@\s]+\.[^@\s]+$")


def brute_force(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_email = {}
    for cid, email in rows:
        if cid is None or email is None:
            continue
        e = email.strip(" ").lower()
        if not EMAIL.match(e):
            continue
        parent.setdefault(cid, cid)
        by_email.setdefault(e, []).append(cid)
    for ids in by_email.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for cid in parent:
        groups.setdefault(find(cid), set()).add(cid)
    return {cid: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for cid in g}


def _clusters(df):
    return {r.customer_id: (r.cluster_id, r.cluster_size) for r in duplicate_clusters(df).collect()}


def test_chains_and_hot_email(spark):
    # Made-up addresses: 1-2 share a, 2-3 share b (a chain), 4 alone,
    # 5..24 all share one hot address, 30 has an unusable one.
    rows = [(1, "a@x.io"), (2, " A@x.io "), (2, "b@x.io"), (3, "b@x.io"), (4, "c@x.io"), (30, "bad address"), (None, "a@x.io")]
    rows += [(i, "hot@x.io") for i in range(5, 25)]
    df = spark.createDataFrame(rows, "customer_id bigint, email string")
    assert _clusters(df) == brute_force(rows)


def test_matches_brute_force_on_landed_customers(spark, sf001):
    df = spark.read.parquet(f"{sf001}/bronze_customers.parquet")
    rows = [(r.customer_id, r.email) for r in df.select("customer_id", "email").collect()]
    assert _clusters(df) == brute_force(rows)


def test_long_chain_is_one_cluster(spark):
    # Made-up addresses: each customer shares one with the next.
    rows = [(i, f"m{j}@x.io") for i in range(1000) for j in (i, i + 1)]
    df = spark.createDataFrame(rows, "customer_id bigint, email string")
    assert _clusters(df) == {i: (0, 1000) for i in range(1000)}


def test_size_estimate_stays_small_over_the_rounds(spark):
    links = spark.range(200).selectExpr("id AS a", "id + 1 AS b")
    size = connected_components(links, "a", "b")._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert size < 1 << 40
