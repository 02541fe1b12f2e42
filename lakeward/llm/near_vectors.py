"""Near-duplicate embeddings by an epsilon grid order join.

Vectors of length 1 whose cosine is at least ``c`` lie within ``sqrt(2 - 2c)``
of each other.  They are projected on their leading principal dimensions, put
in the order of grid cells of that width, and cut into blocks of equal size.
The sequence is then joined with itself: pairs of intervals are split again
and again, and a pair is dropped once the boxes around its projections are
farther apart than the cell width.  Only pairs of blocks that may hold links
are compared in full, in double precision.  A task takes many such pairs from a
square of the table of pairs, so that a block travels once for all of them.

Tasks return link counts and one edge per linked vector, never all pairs, so a
large group of near copies stays small on its way to the component search.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from lakeward.config import ensure_checkpoint_dir
from lakeward.llm.local_links import least_labels
from lakeward.operators.components import connected_components

COSINE = 0.95
GRID_DIMENSIONS = 4
BLOCK = 2048
_FAN = 3  # an interval splits into 2 ** _FAN parts
_PART = 512
_HELD = 1 << 26  # bytes of vectors that a task compares at a time
_SIDE = 6  # a table of pairs has so many squares a side, or more where they would hold more bytes


def usable(vector: str) -> str:
    """SQL: the vector has a length, and only finite components."""
    return (
        f"{vector} IS NOT NULL AND forall({vector}, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
        f" AND exists({vector}, x -> x <> 0)"
    )


def stack(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows of doubles, shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def _unit(vectors: pd.Series, width: int) -> np.ndarray:
    return _scaled(stack(vectors, width))


def _scaled(x: np.ndarray) -> np.ndarray:
    x /= np.abs(x).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def principal_axes(rows: DataFrame, width: int, count: int) -> np.ndarray:
    """The leading directions of ``rows(v)``, from sums of products over all rows."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            x = _unit(batch["v"], width)
            total += x.T @ x
        yield pd.DataFrame({"cell": np.arange(width * width), "value": total.ravel()})

    sums = rows.select("v").mapInPandas(products, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    table = np.zeros(width * width)
    for r in sums.collect():
        table[r.cell] = r.value
    return np.linalg.eigh(table.reshape(width, width))[1][:, ::-1][:, :count]


def _in_grid_order(rows: DataFrame, width: int, reach: float) -> DataFrame:
    """``(row, id, v, p0, p1, ...)``: rows numbered along the grid cells, with their projections."""
    axes = principal_axes(rows, width, min(GRID_DIMENSIONS, width))
    names = [f"p{i}" for i in range(axes.shape[1])]

    @F.pandas_udf(", ".join(f"{n} double" for n in names))
    def project(vectors: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(_unit(vectors, width) @ axes, columns=names)

    placed = rows.select("id", "v", project("v").alias("p")).select("id", "v", "p.*")
    order = [F.floor(F.col(n) / reach) for n in names] + [F.col(n) for n in names] + [F.col("id")]
    # The number's upper bits are the partition, its lower 33 the place within.
    placed = (
        placed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()).checkpoint()
    )
    starts = (
        placed.groupBy(F.expr("at >> 33").alias("part")).agg(F.count(F.lit(1)).alias("n"))
        .selectExpr("part", "sum(n) OVER (ORDER BY part) - n AS start")
    )
    return placed.join(starts, F.expr("at >> 33 = part")).selectExpr("start + (at & 8589934591) AS row", "id", "v", *names)


def _near_blocks(boxes: DataFrame, dims: int, reach: float) -> DataFrame:
    """Pairs ``(a, b)`` of blocks that may hold links, by splitting pairs of intervals."""
    last = boxes.agg(F.max("block")).first()[0] or 0
    shift = -(-max(1, last.bit_length()) // _FAN) * _FAN
    pairs = boxes.sparkSession.range(1).selectExpr("0L AS a", "0L AS b")
    gap = " + ".join(f"pow(greatest(x.lo{i} - y.hi{i}, y.lo{i} - x.hi{i}, 0), 2)" for i in range(dims))
    while shift > 0:
        shift -= _FAN
        level = boxes.groupBy(F.expr(f"block >> {shift}").alias("part")).agg(
            *[F.min(f"lo{i}").alias(f"lo{i}") for i in range(dims)], *[F.max(f"hi{i}").alias(f"hi{i}") for i in range(dims)]
        )
        parts = (1 << _FAN) - 1
        split = pairs.selectExpr(f"explode(sequence(a << {_FAN}, (a << {_FAN}) + {parts})) AS a", "b").selectExpr(
            "a", f"explode(sequence(b << {_FAN}, (b << {_FAN}) + {parts})) AS b"
        ).where("a <= b")
        pairs = (
            split.join(level.alias("x"), F.expr("a = x.part"))
            .join(level.alias("y"), F.expr("b = y.part"))
            .where(F.expr(f"{gap} <= {reach * reach * (1 + 1e-9)!r}"))
            .select("a", "b")
            .checkpoint()
        )
    return pairs


def in_squares(pairs: DataFrame, side: int) -> DataFrame:
    """``(i, j, block, others)``: the blocks that each square of ``pairs(a, b)`` needs, and with which others it compares them."""
    squares = pairs.selectExpr(f"a div {side} AS i", f"b div {side} AS j", "a", "b")
    needed = squares.selectExpr("i", "j", "a AS block", "b AS other").unionByName(squares.selectExpr("i", "j", "b AS block", "NULL AS other"))
    return needed.groupBy("i", "j", "block").agg(F.collect_list("other").alias("others"))


def _links(x: np.ndarray, y: np.ndarray, same: bool, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``(p[i], q[i])`` of linked rows of two blocks, or of one block with itself."""
    a, b = [], []
    for i in range(0, len(x), _PART):
        for j in range(i if same else 0, len(y), _PART):
            p, q = np.nonzero(x[i : i + _PART] @ y[j : j + _PART].T >= cosine)
            p, q = p + i, q + j
            if same:
                p, q = p[p < q], q[p < q]
            a.append(p)
            b.append(q)
    return np.concatenate(a), np.concatenate(b)


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """``(key, n_links, component_id, kept)``, one row per vector.

    ``n_links`` counts the other rows with a cosine of at least ``cosine``,
    ``component_id`` is the smallest key reachable by links, and ``kept`` marks
    the row that stands for its component.  Vectors that are NULL, empty, zero
    or hold NULL or non-finite components link with nothing.  Shorter vectors
    count as filled up with zeros.  Repeated rows are vectors of their own and
    link with each other.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("v"))
    good = rows.where(usable("v"))
    alone = rows.where(f"NOT coalesce({usable('v')}, false)").selectExpr("id", "0L AS n_links", "id AS component_id")
    width = good.agg(F.max(F.size("v"))).first()[0]
    if width is None:
        return _named(alone, key)
    reach = sqrt(max(0.0, 2 - 2 * cosine))
    ordered = _in_grid_order(good, width, reach)
    dims = min(GRID_DIMENSIONS, width)

    kind = np.float32 if isinstance(vectors.schema[vector].dataType.elementType, FloatType) else np.float64

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("row")
        data = stack(block["v"], width).astype(kind).tobytes()
        out = {"block": block["row"].iloc[0] // BLOCK, "first": block["row"].iloc[0], "data": data}
        for i in range(dims):
            out |= {f"lo{i}": block[f"p{i}"].min(), f"hi{i}": block[f"p{i}"].max()}
        return pd.DataFrame([out])

    schema = "block long, first long, data binary, " + ", ".join(f"lo{i} double, hi{i} double" for i in range(dims))
    ordered = ordered.checkpoint()
    blocks = ordered.groupBy(F.expr(f"row div {BLOCK}")).applyInPandas(pack, schema).checkpoint()
    pairs = _near_blocks(blocks.drop("data", "first"), dims, reach)

    def compare(square: pd.DataFrame) -> pd.DataFrame:
        held, start, rows = {}, {}, np.empty(0, np.int64)
        for r in square.itertuples():
            held[r.block], start[r.block] = _scaled(np.frombuffer(r.data, kind).reshape(-1, width).astype(np.float64)), len(rows)
            rows = np.append(rows, r.first + np.arange(len(held[r.block])))
        n, a, b = np.zeros(len(rows), np.int64), [], []
        for r in square.itertuples():
            for other in r.others:
                x, y = held[r.block], held[other]
                p, q = _links(x, y, r.block == other, cosine)
                here, there = start[r.block], start[other]
                n[here : here + len(x)] += np.bincount(p, minlength=len(x))
                n[there : there + len(y)] += np.bincount(q, minlength=len(y))
                # One link per vector says as much about components as all of them.
                at = np.append(here + np.arange(len(x)), there + np.arange(len(y)))
                to = least_labels(p, q + (0 if r.block == other else len(x)), len(at))
                moved = np.flatnonzero(to != np.arange(len(at)))
                a.append(at[moved])
                b.append(at[to[moved]])
        found = np.flatnonzero(n)
        return pd.DataFrame({"row": rows[found], "n": n[found], "to": rows[least_labels(np.concatenate(a), np.concatenate(b), len(rows))[found]]})

    side = max(1, min(_HELD // (16 * BLOCK * width), -(-blocks.count() // _SIDE)))
    links = (
        in_squares(pairs, side).join(blocks.select("block", "first", "data"), "block")
        .groupBy("i", "j")
        .applyInPandas(compare, "row long, n long, to long")
        .checkpoint()
    )
    counts = links.groupBy("row").agg(F.sum("n").alias("n_links"))
    groups = connected_components(links, "row", "to").withColumnRenamed("node", "row")
    members = ordered.select("row", "id").join(groups, "row", "left").join(counts, "row", "left").checkpoint()
    least = members.where("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("least_id"))
    linked = members.join(least, "component", "left").selectExpr(
        "id", "coalesce(n_links, 0L) AS n_links", "if(component IS NULL, id, least_id) AS component_id"
    )
    return _named(linked.unionByName(alone), key)


def _named(rows: DataFrame, key: str) -> DataFrame:
    return rows.select(F.col("id").alias(key), "n_links", "component_id", F.expr("id <=> component_id").alias("kept"))
