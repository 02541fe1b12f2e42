"""Shard assignment by a hierarchical weighted hash tree.

Shards sit in racks and racks in regions.  A row descends the tree: at every
level each child draws ``-ln(u) / weight`` with ``u`` hashed from the key and
the child's name, and the smallest draw wins.  A child is chosen in proportion
to its weight, and a draw depends on nothing but the key and that child.  So
when a subtree's weight grows, rows move only into that subtree, and rows in
the others stay where they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.config import ensure_checkpoint_dir


@dataclass(frozen=True)
class Node:
    """A region, rack or shard.  Shards carry a number and a weight of their own."""

    name: str
    children: tuple[Node, ...] = ()
    shard: int = -1
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def shard_tree(shards: int, per_rack: int = 2, racks_per_region: int = 2) -> Node:
    """A tree of equal shards, filled rack by rack and region by region.

    Trees of different sizes may differ in the weights of several subtrees.
    To add a shard to a tree in use, take ``with_new_shard``.
    """
    racks = [
        Node(f"rack-{r}", tuple(Node(f"shard-{s}", shard=s) for s in range(r * per_rack, min(shards, (r + 1) * per_rack))))
        for r in range(-(-shards // per_rack))
    ]
    regions = [
        Node(f"region-{g}", tuple(racks[g * racks_per_region : (g + 1) * racks_per_region]))
        for g in range(-(-len(racks) // racks_per_region))
    ]
    return Node("root", tuple(regions))


def with_new_shard(tree: Node, weight: float = 1.0) -> Node:
    """``tree`` with one more shard, which takes rows only into itself.

    The shard opens a region of its own, so no other subtree changes its weight.
    """
    number = max(_numbers(tree)) + 1
    shard = Node(f"shard-{number}", shard=number, own_weight=weight)
    region = Node(f"region-{len(tree.children)}", (Node(f"rack-of-{shard.name}", (shard,)),))
    return Node(tree.name, (*tree.children, region))


def _numbers(tree: Node) -> list[int]:
    return [n for c in tree.children for n in _numbers(c)] if tree.children else [tree.shard]


def _draw(key: Column, node: Node) -> Column:
    # 53 hashed bits, moved off zero: a double strictly between 0 and 1.
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(node.name)), 11)
    return -F.log((bits.cast("double") + 0.5) / float(1 << 53)) / F.lit(float(node.weight))


def shard_of(key: Column, tree: Node) -> Column:
    """The shard number that ``key`` descends to.  NULL keys share one shard."""
    if not tree.children:
        return F.lit(tree.shard)
    live = [c for c in tree.children if c.weight > 0]
    if len(live) == 1:
        return shard_of(key, live[0])
    best = F.array_min(F.array(*[F.struct(_draw(key, c).alias("draw"), F.lit(i).alias("child")) for i, c in enumerate(live)]))
    chosen = best["child"]
    out = F.when(chosen == 0, shard_of(key, live[0]))
    for i, child in enumerate(live[1:], 1):
        out = out.when(chosen == i, shard_of(key, child))
    return out


def assign_shards(rows: DataFrame, key: str, tree: Node, grown: Node | None = None) -> DataFrame:
    """``rows`` with ``shard``, ``slot`` and ``grown_shard``.

    ``slot`` numbers the rows of a shard from 0 without gaps.  ``grown_shard``
    is the shard under the tree ``grown`` (NULL without one).  Repeated rows
    get slots of their own.  Columns of these three names are replaced.

    Rows are numbered within each part of a checkpointed scan, and the parts'
    counts give every part its first slot, so no task holds a whole shard.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    kept = [c for c in rows.columns if c not in ("shard", "slot", "grown_shard")]
    part, inside, first = "_shard_part", "_shard_inside", "_shard_first"
    placed = rows.select(
        *kept,
        shard_of(F.col(key), tree).cast("int").alias("shard"),
        (shard_of(F.col(key), grown) if grown else F.lit(None)).cast("int").alias("grown_shard"),
        F.spark_partition_id().alias(part),
    ).checkpoint()
    counts = placed.groupBy("shard", part).agg(F.count(F.lit(1)).alias("n"))
    starts = counts.selectExpr(
        "shard", part, f"sum(n) OVER (PARTITION BY shard ORDER BY {part}) - n AS {first}"
    )
    numbered = placed.selectExpr(
        "*", f"row_number() OVER (PARTITION BY shard, {part} ORDER BY `{key}`) - 1 AS {inside}"
    )
    return numbered.join(starts, ["shard", part]).select(
        *kept, "shard", (F.col(first) + F.col(inside)).cast("long").alias("slot"), "grown_shard"
    )
