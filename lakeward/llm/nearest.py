"""Nearest neighbours by inner product with cross-polytope hashing.

Vectors are scaled and lifted by one dimension onto the unit sphere, so that
larger inner products mean smaller distances.  A table applies three rounds of
random signs and a fast Hadamard transform, and files a vector under the
signed axis nearest to it.  Queries look into their nearest several axes in
every table.  All vectors found there are ranked by their exact inner product.

Vectors of similar length form a band with a scale and buckets of its own.
Under one scale for all, a few long vectors would press the others together.
A query leaves out the bands whose longest vector cannot reach the scores that
it already has from the seed vectors.

Buckets are split into parts of bounded size on both sides, so equal or very
similar vectors do not gather in one task.  A fixed number of seed vectors is
compared with every query as well, which makes small tables exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.config import ensure_checkpoint_dir
from lakeward.llm.near_vectors import stack, usable

TABLES = 6
PROBES = 32
SEEDS = 1024
PART = 4096
BAND = 2**0.5  # how much longer than another a vector of the same band may be
_LENGTHS = (1e-150, 1e150)  # lengths beyond these count as these


def hadamard(x: np.ndarray) -> np.ndarray:
    """The orthonormal Hadamard transform of each row; the width is a power of two."""
    half, width = 1, x.shape[1]
    while half < width:
        y = x.reshape(len(x), -1, 2, half)
        x = np.stack((y[:, :, 0] + y[:, :, 1], y[:, :, 0] - y[:, :, 1]), axis=2).reshape(len(x), width)
        half *= 2
    return x / np.sqrt(width)


class CrossPolytope:
    """Signed-axis hashes of vectors with inner products preserved up to scale."""

    def __init__(self, width: int, tables: int, seed: int = 1):
        self.width = width
        self.padded = 1 << width.bit_length()
        self.signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 3, self.padded))

    def _turned(self, x: np.ndarray) -> Iterator[np.ndarray]:
        for signs in self.signs:
            y = x
            for s in signs:
                y = hadamard(y * s)
            yield np.hstack((y, -y))

    def buckets(self, v: np.ndarray, scale: np.ndarray) -> np.ndarray:
        """The bucket of each stored vector, a column per table; ``scale`` is the longest length of its band."""
        x = np.zeros((len(v), self.padded))
        x[:, : self.width] = v / scale[:, None]
        x[:, self.width] = np.sqrt(np.maximum(0, 1 - (x * x).sum(axis=1)))
        return np.stack([y.argmax(axis=1) for y in self._turned(x)], axis=1)

    def probes(self, v: np.ndarray, count: int) -> np.ndarray:
        """The nearest buckets of each query: row, table, probe."""
        x = np.zeros((len(v), self.padded))
        x[:, : self.width] = v / np.linalg.norm(v, axis=1, keepdims=True)
        count = min(count, 2 * self.padded)
        return np.stack([np.argpartition(-y, count - 1, axis=1)[:, :count] for y in self._turned(x)], axis=1)


def _best(queries: pd.DataFrame, ids: np.ndarray, data: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best of ``data`` for each query but itself, ties to the smaller id."""
    order = np.argsort(ids, kind="stable")
    ids, data = ids[order], data[order]
    scores = stack(queries["v"], data.shape[1]) @ data.T
    scores[queries["id"].to_numpy()[:, None] == ids] = -np.inf
    best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    out = pd.DataFrame({
        "query_id": np.repeat(queries["id"].to_numpy(), best.shape[1]),
        "vec_id": ids[best].ravel(),
        "score": np.take_along_axis(scores, best, axis=1).ravel(),
    })
    return out[out["score"] > -np.inf]


def _lengths(v: np.ndarray) -> np.ndarray:
    return np.clip(np.linalg.norm(v, axis=1), *_LENGTHS)


def _bands(vectors: DataFrame) -> tuple[int | None, np.ndarray]:
    """The width of ``vectors(v)``, and the longest length of each band in ascending order.

    Lengths are doubles, so there are never more than some thousand bands.
    """
    squares = F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    length = F.least(F.greatest(F.sqrt(squares), F.lit(_LENGTHS[0])), F.lit(_LENGTHS[1]))
    width, longest = vectors.agg(F.max(F.size("v")), F.max(length)).first()
    if width is None:
        return None, np.array([])
    band = F.floor(F.log(F.lit(longest) / length) / log(BAND))
    return width, np.sort([r.top for r in vectors.groupBy(band.alias("band")).agg(F.max(length).alias("top")).collect()])


_FOUND = "query_id long, vec_id long, score double"


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    key: str = "vec_id",
    vector: str = "embedding",
    tables: int = TABLES,
    probes: int = PROBES,
    seeds: int = SEEDS,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest rows found for each query.

    ``score`` is the inner product of the original vectors in double
    precision; ranks start at 1, and ties go to the smaller key.  A query is
    never its own neighbour.  Vectors that are NULL, empty, zero or hold NULL
    or non-finite components, and rows without a key, take no part.  Shorter
    vectors count as filled up with zeros.  Repeated keys are found once, with
    their best score.

    Where lengths vary in all directions, the best rows are long ones at wide
    angles.  More ``probes`` find them: with lengths spread log-normally, 64
    find what 32 do among equal lengths.
    """
    ensure_checkpoint_dir(vectors.sparkSession)

    def usable_rows(df: DataFrame) -> DataFrame:
        return df.select(F.col(key).alias("id"), F.col(vector).alias("v")).where("id IS NOT NULL").where(usable("v"))

    base, asked = usable_rows(vectors), usable_rows(queries)
    width, tops = _bands(base)
    if width is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    lsh = CrossPolytope(width, tables)
    seed_rows = base.orderBy(F.xxhash64("id"), "id").limit(seeds).toPandas()
    seed_ids, seed_data = seed_rows["id"].to_numpy(), stack(seed_rows["v"], width)
    once = np.unique(seed_ids, return_index=True)[1]
    table_buckets = 2 * lsh.padded
    band_buckets = tables * table_buckets

    def against_seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _best(batch, seed_ids, seed_data, k)

    def filed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            v = stack(batch["v"], width)
            # Sums may differ in their last digits from those that set the bands.
            band = np.minimum(np.searchsorted(tops * (1 + 1e-9), _lengths(v)), len(tops) - 1)
            at = lsh.buckets(v, tops[band]) + np.arange(tables) * table_buckets + band[:, None] * band_buckets
            yield pd.DataFrame({"bucket": list(at), "id": batch["id"], "v": batch["v"]})

    def reachable(batch: pd.DataFrame, v: np.ndarray) -> np.ndarray:
        """Whether a band can hold one of the ``k`` best of a query: row, band."""
        scores = v @ seed_data[once].T
        scores[batch["id"].to_numpy()[:, None] == seed_ids[once]] = -np.inf
        if scores.shape[1] < k:
            return np.ones((len(v), len(tops)), bool)
        known = np.partition(scores, -k, axis=1)[:, -k]
        return _lengths(v)[:, None] * tops * (1 + 1e-9) >= known[:, None]

    def looked_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            v = stack(batch["v"], width)
            at = (lsh.probes(v, probes) + np.arange(tables)[:, None] * table_buckets).reshape(len(v), -1)
            row, band = np.nonzero(reachable(batch, v))
            yield pd.DataFrame({
                "bucket": list(at[row] + band[:, None] * band_buckets),
                "id": batch["id"].to_numpy()[row], "v": batch["v"].to_numpy()[row],
            })

    def placed(df: DataFrame, how) -> DataFrame:
        rows = df.mapInPandas(how, "bucket array<long>, id long, v array<double>")
        return rows.select(F.explode("bucket").alias("bucket"), "id", "v")

    stored, lookups = placed(base, filed), placed(asked, looked_up)
    # At most one row per bucket; their number depends on the width and the bands alone.
    sizes = lambda df, name: df.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / PART).cast("int").alias(name))
    parts = F.broadcast(sizes(stored, "s").join(sizes(lookups, "q"), "bucket").checkpoint())
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    stored = stored.join(parts, "bucket").select("bucket", own("s").alias("sp"), every("q").alias("qp"), "id", "v")
    lookups = lookups.join(parts, "bucket").select("bucket", every("s").alias("sp"), own("q").alias("qp"), "id", "v")

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _best(right, left["id"].to_numpy(), stack(left["v"], width), k)

    place = ["bucket", "sp", "qp"]
    found = stored.groupBy(*place).cogroup(lookups.groupBy(*place)).applyInPandas(compare, _FOUND)
    return (
        found.unionByName(asked.mapInPandas(against_seeds, _FOUND))
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .selectExpr("query_id", "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank", "vec_id", "score")
        .where(F.col("rank") <= k)
    )
