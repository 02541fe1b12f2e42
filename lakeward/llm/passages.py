"""Remove passages that occur earlier in the corpus, by seed and extend.

1. Seeds are runs of ``SEED`` words.  Of the seeds inside every window of
   ``length`` words, the one with the smallest hash is its anchor.  Equal windows
   thus have equal anchors, and a text has one anchor for every few words.
2. Anchors are joined across documents.  Each is extended to the left and the
   right as far as the windows go that chose it.  Where these words are equal,
   so are all the windows, and all but the first occurrence are repeats.
3. Where an anchor occurs among different words, the repeats end somewhere
   within reach.  Only there, single windows are compared.

Repeats that touch make one passage.  Hashes of 64 bits stand for words.

Each task compares its own documents first and sends one row for equal
stretches, so a passage that very many documents share stays small.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.llm.shingle_join import may_be_in
from lakeward.llm.words import give_back_memory, lean, small_batches, word_hashes, word_runs
from lakeward.sources.interim import stored

LENGTH = 20
SEED = 8
_WORDS = 1 << 20  # words that a task compares at a time, unless one text has more
_BASE = 0x9E3779B97F4A7C15
_ROW = "id long, missing boolean, h int, at int, size int"


class Runs:
    """Hashes of any run of words in constant time, from sums over the words' powers."""

    def __init__(self, words: np.ndarray):
        n = len(words)
        self._sum = np.zeros(n + 1, np.uint64)
        np.cumsum(words * np.cumprod(np.full(n, _BASE, np.uint64)), out=self._sum[1:])
        self._back = np.cumprod(np.full(n + 1, pow(_BASE, -1, 1 << 64), np.uint64))

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = (self._sum[end] - self._sum[start]) * self._back[start]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(29))


def anchored(runs: Runs, doc: np.ndarray, length: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each anchor, and where the windows that chose it start and end.

    ``doc`` tells the document of every word; no window crosses documents.
    """
    windows = np.arange(max(0, len(doc) - length + 1))
    windows = windows[doc[windows] == doc[windows + length - 1]]
    if not len(windows):
        return np.empty(0, np.uint64), windows, windows
    seeds = np.arange(len(doc) - seed + 1)
    hashes = runs.hash(seeds, seeds + seed)
    least, chosen = hashes[windows], windows
    for k in range(1, length - seed + 1):
        other = hashes[windows + k]
        smaller = other < least
        least, chosen = np.where(smaller, other, least), np.where(smaller, windows + k, chosen)
    new = np.flatnonzero(np.concatenate([[True], (np.diff(chosen) != 0) | (np.diff(windows) != 1)]))
    last = np.append(new[1:], len(windows)) - 1
    return least[new], windows[new], windows[last] + length


def joined_spans(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans in order of their starts, with those that touch or overlap made one."""
    if not len(start):
        return start, end
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(np.concatenate([[True], start[1:] > reach[:-1]]))
    return start[new], reach[np.append(new[1:], len(start)) - 1]


def _sent(rows: list[tuple], sizes: np.ndarray, key: np.ndarray, seed: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[pd.DataFrame]:
    """The first of equal stretches among the documents ``rows``, and the repeats already known.

    Rows of equal id and text are one document.
    """
    ids, missing, h = (np.array(x) for x in zip(*rows, strict=True))
    offset = np.cumsum(sizes) - sizes
    doc = np.searchsorted(offset + sizes, start, side="right")
    at = start - offset[doc]
    order = np.lexsort((h[doc], at, ids[doc], missing[doc], key))
    key, seed, doc, at, size = key[order], seed[order], doc[order], at[order], (end - start)[order]
    head = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    first = np.repeat(head, np.diff(np.append(head, len(key))))
    same = (ids[doc] == ids[doc[first]]) & (missing[doc] == missing[doc[first]]) & (at == at[first]) & (h[doc] == h[doc[first]])
    frame = lambda d, at, size, **more: pd.DataFrame({"id": ids[d], "missing": missing[d], "h": h[d], "at": at, "size": size, **more})
    yield frame(doc[head], at[head], size[head], key=key[head].view(np.int64), seed=seed[head].view(np.int64), known=False)
    # One place between documents keeps their spans apart.
    place = offset + np.arange(len(rows))
    a, b = joined_spans((place[doc] + at)[~same], (place[doc] + at + size)[~same])
    if len(a):
        d = np.searchsorted(place, a, side="right") - 1
        yield frame(d, a - place[d], b - a, key=a * 2654435761 + h[d], seed=-1, known=True)


def _in_groups(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list[tuple], list[np.ndarray], list]]:
    """Rows, their word hashes and their spans, about ``_WORDS`` words at a time."""
    rows, words, spans, size = [], [], [], 0
    for batch in batches:
        for r in batch.itertuples():
            own = word_hashes(r.text, exact=True)
            if len(own):
                rows.append((r.id, r.missing, r.h))
                words.append(own)
                spans.append(getattr(r, "spans", None))
                size += len(own)
            if size >= _WORDS:
                yield rows, words, spans
                rows, words, spans, size = [], [], [], 0
                give_back_memory()
    if rows:
        yield rows, words, spans


def _anchors(length: int, seed: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, words, _ in _in_groups(batches):
            sizes = np.array([len(w) for w in words])
            runs = Runs(np.concatenate(words))
            anchors, start, end = anchored(runs, np.repeat(np.arange(len(rows)), sizes), length, seed)
            if len(anchors):
                yield from _sent(rows, sizes, runs.hash(start, end), anchors, start, end)

    return run


def _windows(length: int):
    """The single windows inside ``spans`` of each document."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, words, spans in _in_groups(batches):
            sizes = np.array([len(w) for w in words])
            runs = Runs(np.concatenate(words))
            start = np.unique(np.concatenate([
                np.arange(s["at"], s["at"] + s["size"] - length + 1) + offset
                for own, offset in zip(spans, np.cumsum(sizes) - sizes, strict=True) for s in own
            ]))
            key = runs.hash(start, start + length)
            yield from _sent(rows, sizes, key, np.zeros_like(key), start, start + length)

    return run


def _judged(found: DataFrame) -> DataFrame:
    """``found`` with ``again``: whether an equal stretch starts earlier."""
    own = "struct(missing, id, at, h)"
    return stored(found.withColumn("again", F.expr(f"known OR {own} > min({own}) OVER (PARTITION BY key, seed)")).drop("key", "known"))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH, seed: int = SEED) -> DataFrame:
    """``(key, text, n_words, n_removed, repeats)``: every document without the passages that occur earlier.

    A window of ``length`` words is a repeat if the same words also start
    earlier: in a document with a smaller key, or further up in the same one.
    All words of repeats go; the others are joined by single spaces.
    ``repeats`` lists the passages removed as ``(at, size)``, in words of the
    original text.  Words are runs of characters other than ASCII white space
    and must be equal in every character.

    NULL texts and texts without words come back empty.  Rows without a key
    stand after all others.  Of rows that share a key, those with equal texts
    are one document that occurs several times; different ones take turns by
    the place of their windows.  Other columns are not read.
    """
    small_batches(docs.sparkSession)
    own = F.col(key).cast("long")
    texts = docs.select(F.coalesce(own, F.lit(0)).alias("id"), own.isNull().alias("missing"), F.hash(text).alias("h"), F.col(text).alias("text"))
    document = ["id", "missing", "h"]
    gathered = lambda spans: spans.groupBy(document).agg(F.collect_list(F.struct("at", "size")).alias("spans"))
    sent = f"{_ROW}, key long, seed long, known boolean"

    anchors = _judged(texts.mapInPandas(_anchors(length, seed), sent))
    first = anchors.where("NOT again")
    shared = first.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    unclear = stored(gathered(first.join(shared, "seed", "left_semi")))
    open_texts = texts.where(may_be_in(unclear.select("id"))).join(unclear, document)
    windows = _judged(open_texts.mapInPandas(_windows(length), sent))

    repeats = stored(gathered(anchors.where("again").unionByName(windows.where("again"))))
    concerned = may_be_in(repeats.select("id"))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in lean(batches):
            out = []
            for r in batch.itertuples():
                spans = r.spans if r.spans is not None else []
                start, end = joined_spans(np.array([s["at"] for s in spans], int), np.array([s["at"] + s["size"] for s in spans], int))
                n, kept = 0, []
                for words in word_runs((r.text or "").encode("utf-8", "replace")):
                    if len(start):
                        place = np.arange(n, n + len(words))
                        inside = np.searchsorted(start, place, side="right") - 1
                        kept += compress(words, (inside < 0) | (place >= end[inside]))
                    else:
                        kept += words
                    n += len(words)
                passages = [{"at": int(a), "size": int(b - a)} for a, b in zip(start, end, strict=True)]
                out.append((r.id, r.missing, b" ".join(kept).decode(), n, int((end - start).sum()), passages))
            yield pd.DataFrame(out, columns=["id", "missing", "text", "n_words", "n_removed", "repeats"])

    spans = "array<struct<at int, size int>>"
    changed = texts.where(concerned).join(repeats, document, "left")
    same = texts.where(~concerned).withColumn("spans", F.lit(None).cast(spans))
    done = changed.select(*same.columns).unionByName(same).mapInPandas(
        remove, f"id long, missing boolean, text string, n_words long, n_removed long, repeats {spans}"
    )
    return done.select(F.when(~F.col("missing"), F.col("id")).alias(key), F.col("text").alias(text), "n_words", "n_removed", "repeats")
