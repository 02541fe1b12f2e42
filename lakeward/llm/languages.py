"""Language identification: the family first, then the language within it.

Texts become the square-rooted shares of their hashed letter trigrams.  A
one-versus-rest linear model picks the language family; within a family, a
linear support vector machine for each pair of languages votes.  The models
are fitted with Spark ML on a bounded number of labelled texts per language
and applied to whole texts of any length.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
import regex
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.llm.words import lean, small_batches

UNKNOWN = "und"
FEATURES = 1 << 12
# Texts per language that the models learn from.
TEXTS_PER_LANGUAGE = 600
PIECE = 1 << 20
_VECTORS = 100  # vectors that a task holds at a time: three megabytes
# Closely related languages, by ISO 639-1 code.  Others form families of their own.
FAMILIES = {
    "germanic": ("de", "en", "nl", "sv", "da", "no"),
    "romance": ("es", "fr", "it", "pt", "ro", "ca"),
    "slavic": ("pl", "cs", "sk", "ru", "uk", "bg"),
}

# ASCII characters other than letters become spaces.
_LETTERS = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in range(256))
# A Unicode letter; numbers such as ² and Ⅷ are none.
_HAS_LETTER = regex.compile(r"\p{L}")


def has_letter(text: str | None) -> bool:
    return bool(text) and _HAS_LETTER.search(text) is not None


def trigram_features(text: str | None) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams: a vector of length 1, or of zeros."""
    counts = np.zeros(FEATURES)
    text = text or ""
    for at in range(0, len(text), PIECE):
        data = b" " + text[at : at + PIECE].lower().encode("utf-8", "replace").translate(_LETTERS) + b" "
        b = np.frombuffer(data, np.uint8).astype(np.uint32)
        code = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
        # Runs of spaces say nothing about the language.
        code = code[(b[1:-1] != 32) | (b[:-2] != 32) & (b[2:] != 32)]
        counts += np.bincount((code * np.uint32(2654435761)) >> np.uint32(20), minlength=FEATURES)
    return np.sqrt(counts / max(1.0, counts.sum()))


@dataclass
class LanguageModel:
    """Linear models: one per family, and one per pair of languages in a family."""

    families: dict[str, list[str]]
    family_planes: dict[str, tuple[np.ndarray, float]] = field(default_factory=dict)
    pair_planes: dict[tuple[str, str], tuple[np.ndarray, float]] = field(default_factory=dict)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a score from 0 to 1; ``und`` and 0 for text without letters."""
        if not has_letter(text) or not self.families:
            return UNKNOWN, 0.0
        x = trigram_features(text)
        sure = lambda plane: 1.0 / (1.0 + np.exp(-4.0 * np.clip(x @ plane[0] + plane[1], -20, 20)))
        family, score = next(iter(self.families)), 1.0
        if self.family_planes:
            each = {f: sure(p) for f, p in self.family_planes.items()}
            family = max(each, key=each.get)
            score = each[family]
        members = self.families[family]
        votes, belief = dict.fromkeys(members, 0), dict.fromkeys(members, 1.0)
        for (a, b), plane in self.pair_planes.items():
            if a in votes and b in votes:
                p = sure(plane)
                votes[a if p >= 0.5 else b] += 1
                belief[a] = min(belief[a], p)
                belief[b] = min(belief[b], 1 - p)
        lang = max(members, key=lambda m: (votes[m], belief[m]))
        return lang, float(score * belief[lang])


def _plane(data: DataFrame, positive: Column) -> tuple[np.ndarray, float]:
    labelled = data.select("features", F.when(positive, 1.0).otherwise(0.0).alias("label"))
    fitted = LinearSVC(maxIter=15, regParam=1e-3, standardization=False).fit(labelled)
    return fitted.coefficients.toArray(), float(fitted.intercept)


def fit_languages(
    examples: DataFrame,
    text: str = "text",
    lang: str = "lang",
    families: Mapping[str, tuple[str, ...]] = FAMILIES,
    texts_per_language: int = TEXTS_PER_LANGUAGE,
) -> LanguageModel:
    """Fit on at most ``texts_per_language`` different texts of every language.

    The texts are those with the smallest hashes, so a rerun takes the same
    ones, and copies of a text count once.  Rows with NULL in either column or without letters are passed over.
    Without any example the model answers ``und``; with one language it
    answers that one.
    """

    small_batches(examples.sparkSession)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in lean(batches):
            for at in range(0, len(batch), _VECTORS):
                rows = batch.iloc[at : at + _VECTORS]
                yield pd.DataFrame({"lang": rows["lang"], "features": [trigram_features(t) for t in rows["text"]]})

    usable = examples.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(text).alias("order")
    )
    first = (
        usable.select("lang", "order")
        .distinct()
        .selectExpr("lang", "order", "row_number() OVER (PARTITION BY lang ORDER BY order) AS place")
        .where(F.col("place") <= texts_per_language)
        .select("lang", "order")
    )
    chosen = usable.join(F.broadcast(first), ["lang", "order"]).groupBy("lang", "order").agg(F.min("text").alias("text"))
    vectors = chosen.select("lang", "text").mapInPandas(features, "lang string, features array<double>")
    data = vectors.select("lang", array_to_vector("features").alias("features")).repartition(4, "lang").cache()
    try:
        present = sorted(r.lang for r in data.select("lang").distinct().collect())
        home = {m: f for f, ms in families.items() for m in ms}
        model = LanguageModel({})
        for m in present:
            model.families.setdefault(home.get(m, m), []).append(m)
        if len(model.families) > 1:
            first, *others = model.families
            for f in others:
                model.family_planes[f] = _plane(data, F.col("lang").isin(model.families[f]))
            if len(others) == 1:
                normal, offset = model.family_planes[others[0]]
                model.family_planes[first] = -normal, -offset
            else:
                model.family_planes[first] = _plane(data, F.col("lang").isin(model.families[first]))
        for members in model.families.values():
            for a, b in combinations(members, 2):
                model.pair_planes[a, b] = _plane(data.where(F.col("lang").isin(a, b)), F.col("lang") == a)
        return model
    finally:
        data.unpersist()


def language_of(text: Column, model: LanguageModel) -> Column:
    """``struct(lang, score)`` of a text column."""

    @F.pandas_udf("lang string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in lean(texts):
            yield pd.DataFrame([model.predict(t) for t in batch], columns=["lang", "score"])

    # Spark would run a deterministic function again for every filter on its result.
    return predict.asNondeterministic()(text)
