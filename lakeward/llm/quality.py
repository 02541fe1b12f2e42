"""Text quality by the perplexity of an n-gram model of trusted text.

The model is an interpolated, modified Kneser-Ney bigram model over 64-bit
hashes of words.  Its counts are tables that grow with the trusted text.  The
surprise of a text is a sum of one value per word and one per pair of words;
what the model has not seen adds nothing to a constant.  So one table of
values serves all texts.  Tasks hold the values of the most frequent words and
pairs, a bounded number, and a filter of fixed size that tells most unseen ones
from the rest.  Only what is left goes to the shards of the table.  A document
is rejected when its perplexity lies above a high quantile of trusted documents
of its language that the counts have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lakeward.llm.shingle_join import possibly_in
from lakeward.llm.words import give_back_memory, small_batches, word_hashes
from lakeward.sources.interim import stored, stored_until_dropped

# Share of trusted documents, per language, that the limit lets pass.
QUANTILE = 0.995
# How far the means of long documents of one language differ, in nats per word.
LONG_TEXT_SPREAD = 0.08
# One trusted document in so many sets the limits instead of being counted.
HELD_OUT = 4
_START, _END = 0, 1
_WORDS = 1 << 18  # words that a task holds at a time, unless one text has more
_SHARD_CHARS = 1 << 25
_SHARD_KEYS = 1 << 20
_PARTS = 4  # texts are scored in so many parts at most, one after another
_PART_CHARS = 1 << 27
_FREQUENT = 1 << 19  # words and pairs whose values every task holds
_FREQUENT_WORDS = 1 << 16  # words whose counts every task holds while pairs are valued
_SLOTS = 1 << 27  # bits of the filter for words and pairs seen
_UNIT = 1 << 16  # values are whole numbers of this part of a nat, so sums do not depend on their order


def marked_words(text: str | None) -> np.ndarray:
    """The hashes of a text's words between a start and an end mark; nothing for a text without words."""
    words = word_hashes(text)
    return np.concatenate([[_START], words, [_END]]).astype(np.uint64) if len(words) else words


def _hash_on(seed: np.ndarray | np.uint64, x: np.ndarray) -> np.ndarray:
    """One step of Spark's ``xxhash64`` over a column of longs."""
    p1, p2, p3, p4, p5 = map(np.uint64, (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
    turn = lambda v, n: (v << np.uint64(n)) | (v >> np.uint64(64 - n))
    h = (seed + p5 + np.uint64(8)) ^ (turn(x * p2, 31) * p1)
    h = turn(h, 27) * p1 + p4
    h = (h ^ (h >> np.uint64(33))) * p2
    h = (h ^ (h >> np.uint64(29))) * p3
    return h ^ (h >> np.uint64(32))


def pair_keys(words: np.ndarray) -> np.ndarray:
    """Spark's ``xxhash64(before, word)`` of every two neighbours."""
    return _hash_on(_hash_on(np.uint64(42), words[:-1]), words[1:])


def _text_key(text: Column) -> list[Column]:
    """Equal texts have equal scores, so scores are found by text."""
    return [F.xxhash64(text).alias("_a"), F.hash(text).alias("_b")]


def _groups(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[np.ndarray]]]:
    """Rows that have words, without their texts, and their marked words: about ``_WORDS`` words at a time."""
    rows, held, size = [], [], 0
    for batch in batches:
        own, at = batch.drop(columns="text"), []
        for i, text in enumerate(batch["text"]):
            words = marked_words(text)
            if len(words):
                at.append(i)
                held.append(words)
                size += len(words)
            if size >= _WORDS or len(held) == 1 << 16:
                yield pd.concat([*rows, own.iloc[at]]), held
                rows, at, held, size = [], [], [], 0
        rows.append(own.iloc[at])
        give_back_memory()
    if held:
        yield pd.concat(rows), held
        give_back_memory()


def count_pairs(texts: DataFrame) -> DataFrame:
    """``(before, word, n)`` of ``texts(text)``: how often each two words follow each other."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, held in _groups(batches):
            before, word = np.concatenate([w[:-1] for w in held]), np.concatenate([w[1:] for w in held])
            _, first, n = np.unique(np.concatenate([pair_keys(w) for w in held]), return_index=True, return_counts=True)
            yield pd.DataFrame({"before": before[first].view(np.int64), "word": word[first].view(np.int64), "n": n})

    parts = texts.select("text").mapInPandas(count, "before long, word long, n long")
    return parts.groupBy("before", "word").agg(F.sum("n").alias("n"))


def _discount(counts: DataFrame, n: str) -> Column:
    """What modified Kneser-Ney smoothing takes off a count."""
    n1, n2, n3, n4 = (x or 0 for x in counts.agg(*[F.count_if(F.col(n) == k) for k in (1, 2, 3, 4)]).first())
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    cut = [
        max(0.1 * k, min(0.9 * k, k - (k + 1) * y * b / a)) if a else 0.5 * k
        for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))
    ]
    return F.when(F.col(n) == 1, cut[0]).when(F.col(n) == 2, cut[1]).otherwise(cut[2])


def _frequent(df: DataFrame, n: str, count: int) -> Column:
    """Whether a row is among those of the highest values of ``n`` that together are at most ``count``."""
    least, total = None, 0
    for r in df.groupBy(n).agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc(n)).toLocalIterator():
        total += r["rows"]
        if total > count:
            break
        least = r[n]
    return F.lit(False) if least is None else F.col(n) >= least


def kneser_ney(pairs: DataFrame) -> tuple[DataFrame, float, float]:
    """``(key, value, n)`` of the words and pairs seen, the surprise of an unknown word, and the variance of surprises.

    The surprise of a word after another, in nats, is that of an unknown word
    plus the values of both words and of their pair.  Pairs of frequent words,
    which are most, meet the counts of their words without a shuffle.
    """
    pairs, drop_pairs = stored_until_dropped(pairs)
    discount = _discount(pairs, "n")
    contexts, drop_contexts = stored_until_dropped(pairs.groupBy("before").agg(F.sum("n").alias("total"), (F.sum(discount) / F.sum("n")).alias("freed")))
    endings, drop_endings = stored_until_dropped(pairs.groupBy("word").agg(F.count(F.lit(1)).alias("contexts")))
    cut = _discount(endings, "contexts")
    words, total, spare = endings.agg(F.count(F.lit(1)), F.sum("contexts"), F.sum(cut)).first()
    unknown = spare / total / (words + 1) if words else 1.0
    lower = endings.select("word", "contexts", ((F.col("contexts") - cut) / F.lit(float(total or 1)) + unknown).alias("lower"))
    near = pairs.join(F.broadcast(contexts.where(_frequent(contexts, "total", _FREQUENT_WORDS))), "before", "left").join(
        F.broadcast(lower.where(_frequent(lower, "contexts", _FREQUENT_WORDS)).drop("contexts")), "word", "left"
    )
    rare = near.where("total IS NULL OR lower IS NULL").select("before", "word", "n").join(contexts, "before").join(lower.drop("contexts"), "word")
    seen = Observation()
    known = (
        near.where("total IS NOT NULL AND lower IS NOT NULL").unionByName(rare)
        .select(
            F.xxhash64("before", "word").alias("key"), "n",
            ((F.col("n") - discount) / F.col("total")).alias("high"), (F.col("freed") * F.col("lower")).alias("low"),
        )
        .select("key", "n", F.log(F.col("low") / (F.col("high") + F.col("low"))).alias("value"), (-F.log(F.col("high") + F.col("low"))).alias("s"))
        .observe(seen, *[F.expr(f"sum({x})").alias(name) for name, x in (("n", "n"), ("s", "n * s"), ("square", "n * s * s"))])
    )
    single = (
        contexts.select(F.col("before").alias("key"), (-F.log("freed")).alias("value"), F.col("total").alias("n"))
        .unionByName(lower.select(F.col("word").alias("key"), (log(unknown) - F.log("lower")).alias("value"), F.col("contexts").alias("n")))
        .groupBy("key").agg(F.sum("value").alias("value"), F.max("n").alias("n"))
    )
    table = single.unionByName(known.select("key", "value", "n"))
    table = stored(table.select("key", F.round(F.col("value") * _UNIT).cast("int").alias("value"), "n"))
    for drop in (drop_pairs, drop_contexts, drop_endings):
        drop()
    if not words:
        return table, 0.0, 1.0
    n, s, square = (seen.get[x] for x in ("n", "s", "square"))
    return table, -log(unknown), max(square / n - (s / n) ** 2, 1e-6)


class ValueTable:
    """The values of words and pairs, ready to be looked up: the frequent ones, a filter, and the table itself."""

    def __init__(self, table: DataFrame):
        self.table = table
        self.size = table.count()
        often = _frequent(table, "n", _FREQUENT)
        frequent = table.where(often).select("key", "value").toArrow()
        self.rare = table.where(~often)
        key = frequent["key"].to_numpy().view(np.uint64)
        order = np.argsort(key)
        # A last key that no word has keeps every search inside.
        self.key = np.append(key[order], np.uint64(2**64 - 1))
        self.value = np.append(frequent["value"].to_numpy()[order], np.int32(0))
        self.seen = np.zeros(_SLOTS // 8, np.uint8)
        slot = F.col("key").bitwiseAND(_SLOTS - 1)
        parts = table.groupBy(F.shiftright(slot, 15).alias("part")).agg(F.bitmap_construct_agg(slot.bitwiseAND(32767)).alias("bits"))
        for r in stored(parts).toLocalIterator():
            self.seen[r.part << 12 : (r.part + 1) << 12] = np.frombuffer(r.bits, np.uint8)
        give_back_memory()


def surprises(texts: DataFrame, values: ValueTable, unknown: float) -> DataFrame:
    """``(_a, _b, words, mean)``: the mean surprise of each different text of ``texts(text)`` that has words.

    The rare words and pairs of texts take more room than the texts.  So texts
    are scored in a few parts, and each part's shuffle is removed before the next.
    """
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = max(4, ceil(log(max(1, chars / _SHARD_CHARS, values.size / _SHARD_KEYS), 2)))
    parts = min(_PARTS, max(1, ceil(chars / _PART_CHARS)))
    base = round(unknown * _UNIT)
    # Sent once for all parts.  With a function, Spark would send and keep it anew for each.
    sent = texts.sparkSession.sparkContext.broadcast((values.key, values.value, values.seen))

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequent, frequent_value, seen = sent.value
        for rows, held in _groups(batches):
            keys = np.concatenate([x for w in held for x in (w, pair_keys(w))])
            order = np.argsort(keys)
            keys, doc = keys[order], np.repeat(np.arange(len(held), dtype=np.uint16), [2 * len(w) - 1 for w in held])[order]
            at = np.searchsorted(frequent, keys)
            here = frequent[at] == keys
            a, b = rows["_a"].to_numpy(), rows["_b"].to_numpy()
            size = np.array([len(w) - 1 for w in held], np.int64)
            # Whole numbers below 2**53: these sums are exact.
            total = np.bincount(doc[here], frequent_value[at[here]], len(held)).astype(np.int64) + size * base
            slot = (keys & np.uint64(_SLOTS - 1)).astype(np.int64)
            open_ = ~here & ((seen[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1)
            keys, doc = keys[open_], doc[open_]
            shard = (keys >> np.uint64(64 - bits)).astype(np.int64)
            first = np.flatnonzero(np.diff(shard, prepend=-1))
            out = [{"shard": int(a[0]) % (1 << bits), "a": a.tobytes(), "b": b.tobytes(), "size": size.tobytes(), "total": total.tobytes(), "keys": b"", "doc": b""}]
            for lo, hi in zip(first, np.append(first[1:], len(keys)), strict=True):
                own, place = np.unique(doc[lo:hi], return_inverse=True)
                out.append({
                    "shard": shard[lo], "a": a[own].tobytes(), "b": b[own].tobytes(), "size": b"", "total": b"",
                    "keys": keys[lo:hi].tobytes(), "doc": place.astype(np.uint16).tobytes(),
                })
            yield pd.DataFrame(out)

    def answer(asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        key = known["key"].to_numpy().view(np.uint64)
        order = np.argsort(key)
        key, value = np.append(key[order], np.uint64(2**64 - 1)), np.append(known["value"].to_numpy()[order], 0)
        out = [pd.DataFrame({"_a": [], "_b": [], "size": [], "total": []}, dtype=np.int64)]
        for r in asked.itertuples():
            a, b = np.frombuffer(r.a, np.int64), np.frombuffer(r.b, np.int32)
            if r.size:
                size, total = np.frombuffer(r.size, np.int64), np.frombuffer(r.total, np.int64)
            else:
                want = np.frombuffer(r.keys, np.uint64)
                at = np.searchsorted(key, want)
                each = np.where(key[at] == want, value[at], 0)
                size, total = np.zeros(len(a), np.int64), np.bincount(np.frombuffer(r.doc, np.uint16), each, len(a)).astype(np.int64)
            use = (total != 0) | (size != 0)
            out.append(pd.DataFrame({"_a": a, "_b": b, "size": size, "total": total})[use])
        give_back_memory()
        return pd.concat(out)

    keyed = texts.where("text IS NOT NULL").select("text", *_text_key(F.col("text")))
    known = values.rare.select("key", "value", F.shiftrightunsigned("key", 64 - bits).cast("int").alias("shard"))

    def score(part: DataFrame) -> DataFrame:
        asked = part.mapInPandas(ask, "shard int, a binary, b binary, size binary, total binary, keys binary, doc binary")
        sums = asked.groupBy("shard").cogroup(known.groupBy("shard")).applyInPandas(answer, "_a long, _b int, size long, total long")
        # Copies of a text add as much to both sums.
        return sums.groupBy("_a", "_b").agg(
            (F.max("size") - 1).alias("words"), (F.sum("total") / F.sum("size") / _UNIT).alias("mean")
        )

    try:
        return reduce(DataFrame.unionByName, [stored(score(keyed.where(F.pmod("_b", F.lit(parts)) == k))) for k in range(parts)])
    finally:
        sent.destroy()


@dataclass
class QualityModel:
    """Values of words and pairs, the surprise of an unknown word, its variance, and the limits of each language."""

    values: ValueTable
    unknown: float
    variance: float
    limits: DataFrame

    def judge(self, docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
        """``docs`` with ``words``, ``perplexity``, ``perplexity_limit`` and ``kept``.

        Texts without words (NULL and empty ones too) are rejected: they have
        no perplexity.  A language without trusted text has no limit and keeps
        all its texts.  Columns of these four names are replaced.
        """
        return self.judge_scored(docs, surprises(docs.select(F.col(text).alias("text")), self.values, self.unknown), text, lang)

    def judge_scored(self, docs: DataFrame, scores: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
        """``judge`` with the ``surprises`` of all texts of ``docs`` already known."""
        own = [c for c in docs.columns if c not in ("words", "perplexity", "perplexity_limit", "kept")]
        found = scores.withColumnRenamed("words", "_words")
        limits = self.limits.toDF("_lang", "_centre", "_limit")
        joined = (
            docs.select(*own, *_text_key(F.col(text)))
            .join(found, ["_a", "_b"], "left")
            .join(F.broadcast(limits), F.col(lang).eqNullSafe(F.col("_lang")), "left")
        )
        limit = F.expr(f"_centre + _limit * sqrt({self.variance} / nullif(_words, 0) + {LONG_TEXT_SPREAD**2})")
        return joined.select(
            *own,
            F.coalesce("_words", F.lit(0)).cast("long").alias("words"),
            F.exp("mean").alias("perplexity"),
            F.exp(limit).alias("perplexity_limit"),
            (F.col("mean").isNotNull() & F.coalesce(F.col("mean") <= limit, F.lit(True))).alias("kept"),
        )


def language_limits(unseen: DataFrame, variance: float, quantile: float = QUANTILE) -> DataFrame:
    """``(lang, centre, limit)`` from ``unseen(lang, words, mean)``: the limit in standard deviations above the centre.

    The quantile of a language's own texts is its limit.  A language with too
    few texts to have such a quantile takes that of all languages together.
    """
    centre = unseen.groupBy("lang").agg(F.expr("percentile_approx(mean, 0.5, 10000)").alias("centre"))
    away = (
        unseen.join(F.broadcast(centre.withColumnRenamed("lang", "of")), F.col("lang").eqNullSafe(F.col("of")))
        .select("lang", "centre", F.expr(f"(mean - centre) / sqrt({variance} / words + {LONG_TEXT_SPREAD**2})").alias("away"))
    )
    away = stored(away)
    top = F.expr(f"percentile_approx(away, {quantile}, 10000)")
    together = away.agg(top).first()[0]
    own = F.when(F.count(F.lit(1)) * (1 - quantile) >= 1 - 1e-9, top).otherwise(F.lit(together).cast("double"))
    return stored(away.groupBy("lang", "centre").agg(own.alias("limit")))


def _fit(
    docs: DataFrame, trusted: DataFrame, key: str, text: str, lang: str, quantile: float, score_all: bool
) -> tuple[QualityModel, DataFrame]:
    """The model, and the surprises of all texts of ``docs`` or only of those that set the limits."""
    small_batches(docs.sparkSession)
    # Labels grow with the corpus, so they are never broadcast.
    ids = trusted.select(F.col(key).alias("id")).where("id IS NOT NULL").distinct()
    rows = docs.where(F.col(text).isNotNull() & F.col(key).isNotNull()).select(
        F.col(key).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text"), *_text_key(F.col(text))
    )
    likely = possibly_in(ids)  # so that other texts are not shuffled
    good = lambda df: likely(df).join(ids.hint("merge"), "id", "left_semi")
    held_out = F.pmod("_a", F.lit(HELD_OUT)) == 0
    table, unknown, variance = kneser_ney(count_pairs(good(rows.where(~held_out))))
    held = good(rows.where(held_out))
    values = ValueTable(table)
    scores = surprises(docs.select(F.col(text).alias("text")) if score_all else held.select("text"), values, unknown)
    unseen = stored(held.select("lang", "_a", "_b").join(scores, ["_a", "_b"]).select("lang", "words", "mean"))
    return QualityModel(values, unknown, variance, language_limits(unseen, variance, quantile)), scores


def fit_quality(
    docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
    quantile: float = QUANTILE,
) -> QualityModel:
    """Fit on the documents of ``docs`` whose ``key`` is in ``trusted``.

    Most trusted documents are counted; one in ``HELD_OUT``, by the hash of
    its text, sets the limits.  Copies of a text share a side.
    """
    return _fit(docs, trusted, key, text, lang, quantile, score_all=False)[0]


def judge_quality(
    docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
    quantile: float = QUANTILE,
) -> DataFrame:
    """``fit_quality(docs, trusted).judge(docs)``, with every text scored once for both."""
    model, scores = _fit(docs, trusted, key, text, lang, quantile, score_all=True)
    return model.judge_scored(docs, scores, text, lang)
