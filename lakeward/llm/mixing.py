"""Mix sources to target sizes by entropy balancing.

Every source gets a target number of words.  Among all document rates between
0 and ``most`` copies that meet the targets, the balanced ones stay closest,
in relative entropy, to taking every document alike.  The solution is an
exponential tilt by document length, ``rate / (most - rate) = exp(tilt *
length)``, with one tilt per source.  Newton steps on the convex dual find the
tilts; each step is one aggregate over the table of distinct lengths.  Rates
are then rounded into whole copies: a document's hash decides whether it gets
the extra copy, and the cut between yes and no is placed where the source's
words meet its target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.llm.words import word_count
from lakeward.sources.interim import stored

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST = 2
_STEP = 10  # bits of the hash order that one refinement settles


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """``sizes(source, source_size)`` with each source's ``target``.

    Sources in code point order, NULL last, take the weights in turn and share
    ``share`` times all words.  No target exceeds ``most`` times its source's
    words; what is above goes to the others by weight.  Sorting by the size a
    source can take per unit of weight turns that resharing into running sums.
    The table has one row per source, and these windows run over it whole.
    """
    w = F.element_at(F.array(*[F.lit(float(x)) for x in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    ranked = sizes.selectExpr("*", "row_number() OVER (ORDER BY source ASC NULLS LAST) - 1 AS place").withColumn("w", w)
    ordered = ranked.selectExpr(
        "*",
        f"source_size * {most}D AS cap",
        "row_number() OVER (ORDER BY source_size / w, place) AS turn",
        f"{share}D * sum(source_size) OVER () AS budget",
    )
    levels = ordered.selectExpr(
        "*",
        "(budget - (sum(cap) OVER (ORDER BY turn) - cap)) / (sum(w) OVER () - (sum(w) OVER (ORDER BY turn) - w)) AS level",
    )
    return levels.selectExpr(
        "source", "source_size", "w", "cap", "min_by(level, if(cap > level * w, turn, NULL)) OVER () AS level"
    ).selectExpr("source", "source_size", "coalesce(least(cap, level * w), cap) AS target")


def _tilts(lengths: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """The tilt of every source whose target lies strictly between 0 and ``most`` times its size."""
    shape = lengths.where("size > 0").groupBy("source_key").agg(
        F.min("size").alias("least_size"), F.max("size").alias("most_size"), F.expr("sum(n * size * size) / sum(n * size)").alias("usual_size")
    )
    state = stored(
        targets.join(shape, "source_key")
        .where(f"target > 0 AND target < source_size * {most} * (1 - 1e-9)")
        .selectExpr("source_key", "target", f"ln(target / (source_size * {most} - target)) AS odds", "least_size", "most_size", "usual_size")
        .selectExpr(
            "source_key", "target",
            "least(odds / least_size, odds / most_size) AS low", "greatest(odds / least_size, odds / most_size) AS high",
            "odds / usual_size AS tilt",
        )
    )
    while True:
        share = "1 / (1 + exp(-tilt * size))"
        sums = (
            lengths.where("size > 0")
            .join(state.select("source_key", "tilt"), "source_key")
            .selectExpr("source_key", "n * size AS words", "size", f"{share} AS share")
            .groupBy("source_key")
            .agg(
                (F.sum(F.expr("words * share")) * most).alias("taken"),
                (F.sum(F.expr("words * size * share * (1 - share)")) * most).alias("slope"),
            )
        )
        state = stored(
            state.join(sums, "source_key")
            .selectExpr(
                "source_key", "target", "taken", "tilt AS old", "tilt - (taken - target) / nullif(slope, 0) AS newton",
                "if(taken > target, low, tilt) AS low", "if(taken > target, tilt, high) AS high",
            )
            .selectExpr(
                "source_key", "target", "low", "high", "abs(taken - target) / target AS off",
                "if(newton > low AND newton < high, newton, (low + high) / 2) AS tilt", "old",
            )
        )
        open_ = state.where("off > 1e-4 AND high - low > 1e-12 * abs(high)").limit(1).count()
        if not open_:
            # Rounded, so that the order in which sums were added cannot show.
            return state.selectExpr("source_key", "round(old, 10) AS tilt")


def _cuts(docs: DataFrame, need: DataFrame) -> DataFrame:
    """Per source, the place in hash order up to which documents get their extra copy."""
    cut = need.selectExpr("source_key", "need", "0L AS cut", "0D AS inside")
    for bits in (2 * _STEP, _STEP, 0):
        bins = (
            docs.join(cut.select("source_key", "cut"), "source_key")
            .where(F.expr(f"order >> {bits + _STEP} = cut"))
            .groupBy("source_key", F.expr(f"order >> {bits}").alias("bin"))
            .agg(F.sum("size").alias("words"))
            .selectExpr("*", "sum(words) OVER (PARTITION BY source_key ORDER BY bin) AS upto")
        )
        found = (
            bins.join(cut.select("source_key", "need"), "source_key")
            .groupBy("source_key")
            .agg(
                F.expr("min_by(struct(bin, upto - words AS before, words), bin) FILTER (WHERE upto >= need)").alias("hit"),
                F.sum("words").alias("all"),
            )
        )
        cut = stored(
            cut.join(found, "source_key", "left")
            .selectExpr(
                "source_key",
                "need - coalesce(hit.before, all, 0) AS need",
                f"coalesce(hit.bin, (cut << {_STEP}) + {(1 << _STEP) - 1}) AS cut",
                "coalesce(hit.words, 0) AS inside",
            )
        )
    # The last bin goes in whole if that comes closer to the target.
    return cut.selectExpr("source_key", "if(need * 2 >= inside, cut, cut - 1) AS cut")


def _measured(docs: DataFrame, *columns: str) -> DataFrame:
    return docs.select(
        *columns,
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"),
        word_count(F.col("text")).alias("size"),
        # A number from 0 to 1 that reruns repeat.
        ((F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) + 0.5) / float(1 << 53)).alias("u"),
    )


def _rated(measured: DataFrame, rates: DataFrame, most: int) -> DataFrame:
    """``measured`` with the copies that are certain, and the place in the order for one more."""
    return (
        measured.join(rates, "source_key")
        .withColumn(
            "rate",
            F.expr(
                f"CASE WHEN size = 0 OR target = 0 THEN 0D WHEN tilt IS NULL THEN {most}D"
                f" ELSE {most} / (1 + exp(-tilt * size)) END"
            ),
        )
        .selectExpr("*", "floor(rate) AS base", "u / nullif(rate - floor(rate), 0) AS late")
        # A document is early in the order if its hash is small for its rate.
        .selectExpr(
            "*",
            f"CASE WHEN late IS NOT NULL THEN least(cast(late / (1 + late) * {1 << 3 * _STEP} AS long), {(1 << 3 * _STEP) - 1}) END AS order",
        )
        .drop("u", "tilt", "rate", "late")
    )


_COPIES = "cast(base + if(coalesce(order <= cut, false), 1, 0) AS long) AS copies"


def _settle(docs: DataFrame, weights, share: float, most: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The rates and the cuts, a row per source each, and the rated documents without their texts."""
    rows = stored(_measured(docs, "doc_id", "source"))
    lengths = stored(rows.groupBy("source_key", "size").agg(F.count(F.lit(1)).alias("n"), F.first("source").alias("source")))
    sizes = lengths.groupBy("source_key").agg(F.first("source").alias("source"), F.expr("sum(n * size)").alias("source_size"))
    targets = stored(
        source_targets(sizes.select("source", "source_size"), weights, share, most).selectExpr(
            "coalesce('=' || source, '') AS source_key", "source_size", "target"
        )
    )
    rates = stored(targets.join(_tilts(lengths, targets, most), "source_key", "left"))
    rated = stored(_rated(rows, rates, most))
    need = rated.groupBy("source_key").agg(F.expr("cast(max(target) - sum(base * size) AS double)").alias("need"))
    cuts = _cuts(rated.where("order IS NOT NULL").select("source_key", "size", "order"), stored(need))
    return rates, cuts, rated


def mix(docs: DataFrame, weights=WEIGHTS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """One row per document: how often the mix takes it.

    Returns ``doc_id, source, size, source_size, target, copies, taken``.
    NULL text has no words and is never taken, and neither is a text without
    words.  Rows alike in every column get the same number of copies.  A NULL
    source is a source of its own.  An empty table gives no rows.
    """
    _, cuts, rated = _settle(docs, weights, share, most)
    return (
        rated.join(cuts, "source_key", "left")
        .selectExpr("*", _COPIES)
        .select("doc_id", "source", "size", "source_size", "target", "copies", F.expr("copies * size").alias("taken"))
    )


def mixed_rows(docs: DataFrame, weights=WEIGHTS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """The rows of ``docs``, each as often as ``mix`` takes it.

    Every row carries its own count, so rows without a key and rows that
    repeat one are taken like any other.
    """
    rates, cuts, _ = _settle(docs, weights, share, most)
    # One row per source; texts are not shuffled for it.
    sources = F.broadcast(cuts)
    return (
        _rated(_measured(docs, *docs.columns), F.broadcast(rates), most)
        .join(sources, "source_key", "left")
        .selectExpr(*docs.columns, _COPIES)
        .where("copies > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .select(*docs.columns)
    )
