"""Exact k-means in whole numbers, by equal-average equal-variance search.

A vector and a centroid are at least as far apart as their component means, and
as their means and deviations together, tell.  Centroids stand in the order of
their means.  Each vector starts at the one nearest to its own mean and scans
outwards; a centroid whose mean is too far off ends the scan on that side, and
one whose deviation is too far off is passed over.  The rest is measured in
whole numbers, so results do not depend on how the vectors are dealt.

Tasks return one sum per centroid and round; only the centroids pass through
the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.llm.words import lean
from lakeward.sources.interim import stored

CENTROIDS = 40
ROUNDS = 5
WIDTH = 64
SCALE = 256
_LARGEST = 1 << 18  # so that distances of whole vectors fit into 64 bits
_ROWS = 1 << 14


def whole_numbers(vectors: pd.Series, width: int) -> np.ndarray:
    """``floor(SCALE * x)`` of every component."""
    x = np.empty((len(vectors), width))
    for i, v in enumerate(vectors):
        x[i] = v
    return np.floor(np.clip(x, -_LARGEST, _LARGEST) * SCALE).astype(np.int64)


def nearest_centroids(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every row of ``x`` and its squared distance; of equally near ones the first."""
    width = x.shape[1]
    mean, spread = x.mean(axis=1), x.std(axis=1)
    order = np.argsort(centroids.mean(axis=1), kind="stable")
    means, spreads = centroids.mean(axis=1)[order], centroids.std(axis=1)[order]
    best, far = np.full(len(x), len(centroids)), np.full(len(x), np.iinfo(np.int64).max)
    start = np.searchsorted(means, mean)

    def measure(rows: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Compare ``rows`` with the centroids at ``places``; which of them may find nearer ones farther out."""
        # Rounding must not reject an equally near centroid.
        reach = far[rows] * (1 + 1e-9) + 1e-6
        apart = width * (mean[rows] - means[places]) ** 2
        inside = apart <= reach
        close = inside & (apart + width * (spread[rows] - spreads[places]) ** 2 <= reach)
        i, c = rows[close], order[places[close]]
        distance = ((x[i] - centroids[c]) ** 2).sum(axis=1)
        nearer = (distance < far[i]) | (distance == far[i]) & (c < best[i])
        best[i[nearer]], far[i[nearer]] = c[nearer], distance[nearer]
        return rows[inside]

    up = down = np.arange(len(x))
    for step in range(len(centroids)):
        up = up[start[up] + step < len(centroids)]
        up = measure(up, start[up] + step)
        down = down[start[down] - 1 - step >= 0]
        down = measure(down, start[down] - 1 - step)
    return best, far


def _in_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in lean(batches):
        for at in range(0, len(batch), _ROWS):
            yield batch.iloc[at : at + _ROWS]


def _moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round; those without vectors stay."""
    count, width = centroids.shape

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = np.zeros((count, width), np.int64), np.zeros(count, np.int64)
        for part in _in_parts(batches):
            x = whole_numbers(part["v"], width)
            own = nearest_centroids(x, centroids)[0]
            for c in np.unique(own):
                total[c] += x[own == c].sum(axis=0)
            n += np.bincount(own, minlength=count)
        cells = pd.DataFrame({"cluster": np.repeat(np.arange(count), width), "at": np.tile(np.arange(width), count), "total": total.ravel()})
        yield cells.assign(n=n[cells["cluster"]])[n[cells["cluster"]] > 0]

    sums = rows.select("v").mapInPandas(add, "cluster int, at int, total long, n long")
    moved = centroids.copy()
    for r in sums.groupBy("cluster", "at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        moved[r["cluster"], r["at"]] = r["total"] // r["n"]
    return moved


def cluster_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", count: int = CENTROIDS, rounds: int = ROUNDS,
    width: int = WIDTH, seed: int = 2,
) -> tuple[DataFrame, DataFrame]:
    """``(key, cluster, distance)`` per vector, and ``(cluster, centroid)`` with the final centroids.

    Components become whole numbers, ``floor(256 * x)``.  Vectors that are
    NULL, hold NULL or non-finite components or have another number of
    components than ``width`` are left out.  The first centroids are the
    vectors whose keys have the smallest SHA-256 hashes after ``seed:``; rows
    without a key come last, and fewer vectors make fewer centroids.  Repeated
    rows count as often as they occur.  Components beyond ``2 ** 18``
    count as that.  An empty table gives no rows.
    """
    good = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v")).where(
        f"size(v) = {width} AND forall(v, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    )
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = good.orderBy(order.asc_nulls_last(), "v").limit(count).toPandas()
    centroids = whole_numbers(first["v"], width)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(good, centroids)

    @F.pandas_udf("cluster int, distance long")
    def assign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in lean(batches):
            cluster, distance = nearest_centroids(whole_numbers(batch, width), centroids)
            yield pd.DataFrame({"cluster": cluster, "distance": distance})

    found = good.select(F.col("id").alias(key), assign("v").alias("at")).select(key, "at.*")
    final = [(i, c.tolist()) for i, c in enumerate(centroids)]
    return found, vectors.sparkSession.createDataFrame(final, "cluster int, centroid array<long>")


def with_inertia(found: DataFrame, centroids: DataFrame) -> DataFrame:
    """Clustered vectors with the distances summed over their cluster and over all, and a digest of their centroid."""
    found = stored(found)
    sums = found.groupBy("cluster").agg(F.expr("try_sum(distance)").alias("cluster_inertia"))
    sums = sums.join(centroids, "cluster").selectExpr(
        "cluster", "cluster_inertia", "try_sum(cluster_inertia) OVER () AS inertia", "sha2(array_join(cast(centroid AS array<string>), ','), 256) AS centroid_sha256"
    )
    return found.join(F.broadcast(sums), "cluster").select(*found.columns, "cluster_inertia", "inertia", "centroid_sha256")
