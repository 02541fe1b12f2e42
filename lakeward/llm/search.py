"""Ranked lexical search: the best documents for each item of a bounded set.

Documents are packed into inverted blocks: for each term that an item asks for,
the documents of the block that hold it, and how often.  Inside a block every
item gives each document a presence mask, one bit per term, and documents with
the same mask form a group.  A mask's highest possible score is known from its
terms, so masks are taken from the highest down, and the rest is skipped once
none of it can enter the item's list.  Lists go on from block to block within a
task, and the lists of all tasks are merged at the end.

Scores are whole numbers, so results do not depend on how documents are dealt.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeward.llm.words import lean, small_batches, word_runs
from lakeward.sources.interim import stored

TOP = 10
ITEM_TERMS = 1 << 18  # terms of the items that one pass over the documents answers
_BLOCK = 1 << 15  # documents in a block, or fewer that hold so many terms:
_HELD = 1 << 22
_UNIT = 1_000_000_000
# ASCII letters in lower case and digits stay; the rest of ASCII parts terms.
_TERM_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))


def terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text, in lists of bounded length."""
    yield from word_runs((text or "").encode("utf-8", "replace").translate(_TERM_BYTES))


def _index(vocabulary: dict[bytes, int]):
    """Rows of a block: its documents with their lengths, and per term the documents that hold it."""

    def block(ids: list, lengths: list[int], doc: list[np.ndarray], term: list[np.ndarray]) -> pd.DataFrame:
        t, d = np.concatenate(term), np.concatenate(doc)
        pair, tf = np.unique(t.astype(np.int64) << 32 | d, return_counts=True)
        own, missing = zip(*ids, strict=True)
        return pd.DataFrame({
            "n_docs": [len(ids)], "n_terms": [sum(lengths)], "ids": [np.array(own, np.int64).tobytes()],
            "missing": [np.array(missing, bool).tobytes()], "lengths": [np.array(lengths, np.int64).tobytes()],
            "pairs": [pair.tobytes()], "tf": [tf.astype(np.int32).tobytes()],
        })

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, lengths, doc, term, held = [], [], [], [], 0
        for batch in lean(batches):
            for *i, text in zip(batch["id"], batch["missing"], batch["text"], strict=True):
                n = 0
                for words in terms(text):
                    found = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int32, len(words))
                    found = found[found >= 0]
                    term.append(found)
                    doc.append(np.full(len(found), len(ids), np.int32))
                    n += len(words)
                    held += len(found)
                if n:
                    ids.append(i)
                    lengths.append(n)
                if len(ids) >= _BLOCK or held >= _HELD:
                    yield block(ids, lengths, doc, term)
                    ids, lengths, doc, term, held = [], [], [], [], 0
        if ids:
            yield block(ids, lengths, doc, term)

    return run


def presence_masks(size: int, postings: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """A group number per document, equal for equal masks, and the mask of each group as a row of bits."""
    group = np.zeros(size, np.int64)
    for at in range(0, len(postings), 63):
        mask = np.zeros(size, np.int64)
        for bit, docs in enumerate(postings[at : at + 63]):
            mask[docs] |= 1 << bit
        seen, part = np.unique(mask, return_inverse=True)
        group = np.unique(group * len(seen) + part, return_inverse=True)[1] if at else part
    first = np.zeros(group.max() + 1, np.int64)
    first[group] = np.arange(size)
    bits = np.zeros((len(first), len(postings)), bool)
    for k, docs in enumerate(postings):
        at = np.searchsorted(docs, first)
        bits[:, k] = docs[np.minimum(at, len(docs) - 1)] == first if len(docs) else False
    return group, bits


class _Best:
    """The best documents found for an item so far."""

    def __init__(self, top: int):
        self.top, self.score, self.id, self.missing = top, np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)

    def floor(self) -> int:
        """The least score that can still enter."""
        return int(self.score[-1]) if len(self.score) == self.top else 1

    def add(self, score: np.ndarray, ids: np.ndarray, missing: np.ndarray) -> None:
        score, ids, missing = np.append(self.score, score), np.append(self.id, ids), np.append(self.missing, missing)
        order = np.lexsort((ids, missing, -score))
        order = order[score[order] > 0][: self.top]
        self.score, self.id, self.missing = score[order], ids[order], missing[order]


def search_block(best: _Best, postings: list[np.ndarray], scores: list[np.ndarray], ids: np.ndarray, missing: np.ndarray) -> None:
    """Bring ``best`` up to date with a block: per term of the item, its documents and what the term gives each of them."""
    group, bits = presence_masks(len(ids), postings)
    most = bits @ np.array([s.max(initial=0) for s in scores], np.int64)
    order = np.argsort(-most, kind="stable")
    members = np.argsort(group, kind="stable")
    ends = np.cumsum(np.bincount(group, minlength=len(order)))
    starts = ends - np.bincount(group, minlength=len(order))
    at, take = 0, 8
    while at < len(order) and most[order[at]] >= best.floor():
        masks = order[at : at + take]
        masks = masks[most[masks] >= best.floor()]
        docs = np.sort(np.concatenate([members[starts[g] : ends[g]] for g in masks]))
        total = np.zeros(len(docs), np.int64)
        for holding, each in zip(postings, scores, strict=True):
            if len(holding):
                place = np.minimum(np.searchsorted(holding, docs), len(holding) - 1)
                total += np.where(holding[place] == docs, each[place], 0)
        best.add(total, ids[docs], missing[docs])
        at, take = at + take, take * 2


def _search(items: list[np.ndarray], weights: np.ndarray, n: int, length: int, top: int):
    """The best documents of a task's blocks for each item, given as its terms."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [_Best(top) for _ in items]
        for batch in batches:
            for r in batch.itertuples():
                ids, missing, lengths = np.frombuffer(r.ids, np.int64), np.frombuffer(r.missing, bool), np.frombuffer(r.lengths, np.int64)
                pairs, tf = np.frombuffer(r.pairs, np.int64), np.frombuffer(r.tf, np.int32).astype(np.int64)
                doc, term = pairs & 0xFFFFFFFF, pairs >> 32
                cuts = np.searchsorted(term, np.arange(len(weights) + 1))
                m = 10 + 90 * lengths * n // length
                given = weights[term] * (_UNIT * tf // (1000 * tf + 8 * m[doc]))
                for own, found in zip(items, best, strict=True):
                    held = [(doc[cuts[t] : cuts[t + 1]], given[cuts[t] : cuts[t + 1]]) for t in own if cuts[t] < cuts[t + 1]]
                    if held:
                        search_block(found, *map(list, zip(*held, strict=True)), ids, missing)
        for k, b in enumerate(best):
            if len(b.id):
                yield pd.DataFrame({"item": k, "id": pd.arrays.IntegerArray(b.id, b.missing), "score": b.score})

    return run


def _answer(docs: DataFrame, items: list[list[bytes]], top: int) -> DataFrame:
    """``(item, id, score)`` with the best documents of every task, for the items of one pass."""
    vocabulary = {t: i for i, t in enumerate(sorted({t for own in items for t in own}))}
    schema = "n_docs long, n_terms long, ids binary, missing binary, lengths binary, pairs binary, tf binary"
    index = stored(docs.mapInPandas(_index(vocabulary), schema))
    n, length = (x or 0 for x in index.agg(F.sum("n_docs"), F.sum("n_terms")).first())

    def holding(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for pairs in batch["pairs"]:
                count += np.bincount(np.frombuffer(pairs, np.int64) >> 32, minlength=len(count))
        used = np.flatnonzero(count)
        yield pd.DataFrame({"term": used, "df": count[used]})

    df = np.zeros(len(vocabulary), np.int64)
    for r in index.select("pairs").mapInPandas(holding, "term int, df long").groupBy("term").agg(F.sum("df").alias("df")).collect():
        df[r.term] = r.df
    weights = np.array([int(1000 * log((2 * n + 2) / (2 * int(x) + 1))) for x in df], np.int64)
    asked = [np.array([vocabulary[t] for t in own], np.int64) for own in items]
    return index.mapInPandas(_search(asked, weights, n, max(length, 1), top), "item int, id long, score long")


def search(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text",
    top: int = TOP,
) -> DataFrame:
    """``(item_key, rank, key, score)``: the ``top`` documents with the highest scores above 0 for each item.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII,
    with A-Z lower-cased.  Rare terms weigh more, and a term's repeats in a
    document count less and less, the longer the document the less.  Equal
    scores go by ``key``, rows without one last.

    ``items`` is a stated set of queries: it passes through the driver, in
    parts of about ``ITEM_TERMS`` terms, each answered by one pass over
    ``docs``.  Rows that share an item's key are one item, with the terms of
    all.  NULL and empty texts have no terms: such items have no rows, and
    such documents are never found or counted.  Documents that repeat a key
    are ranked each on its own.
    """
    small_batches(docs.sparkSession)
    own = F.col(key).cast("long")
    rows = docs.where(F.col(text).isNotNull()).select(F.coalesce(own, F.lit(0)).alias("id"), own.isNull().alias("missing"), F.col(text).alias("text"))
    asked = items.select(F.col(item_key).alias("key"), F.col(item_text).alias("text"))
    kind = asked.schema["key"].dataType.simpleString()
    found = []

    def answer(part: dict) -> None:
        names = docs.sparkSession.createDataFrame(list(enumerate(part)), f"item int, name {kind}")
        found.append(_answer(rows, [sorted(t) for t in part.values()], top).join(F.broadcast(names), "item").select("name", "id", "score"))

    part, size = {}, 0
    for r in asked.orderBy("key").toLocalIterator():
        own = part.get(r.key)
        if own is None and size >= ITEM_TERMS:
            answer(part)
            part, size = {}, 0
        own = part.setdefault(r.key, set())
        before = len(own)
        own.update(t for words in terms(r.text) for t in words)
        size += len(own) - before
    answer(part)
    together = found[0]
    for more in found[1:]:
        together = together.unionByName(more)
    place = F.row_number().over(Window.partitionBy("name").orderBy(F.desc("score"), F.asc_nulls_last("id")))
    return (
        together.withColumn("rank", place)
        .where(F.col("rank") <= top)
        .select(F.col("name").alias(item_key), "rank", F.col("id").alias(key), "score")
    )
