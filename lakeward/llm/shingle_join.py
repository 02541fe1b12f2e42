"""Groups of documents with similar word shingles, by an exact set join.

A document is the set of its runs of ``size`` words.  Two documents link when
their sets' intersection is at least ``percent`` hundredths of their union.

1. Shingles are put in one order for all documents: those of a single set first,
   then rare ones.  Linked sets share one of their first few shingles, so each
   task lists its documents under these only.  A passage that other documents
   quote stands late and brings none of them together.  Within a list, documents stand in order of
   set size, and where the next one is too large to link, the list is cut.
2. Documents that meet in a list form candidate groups.  Most documents meet
   nobody and drop out here.  In a large corpus few shingles are rare enough to
   keep documents with a common passage apart.  So large groups are split again:
   a sketch of a few bits per word gives a least number of shingles in which two
   sets differ, and only documents that may still be linked stay together.
3. Inside a group, an index of shingles, again ordered by set size, gives the
   overlaps.  Whole stretches of sets that are too small or too large are
   skipped.  For a set that is very similar to one already answered, the
   overlaps are derived from that answer: only the shingles in which the two
   differ are looked up.

Equal sets are listed once per task, and lists are merged per batch before the
shuffle, so frequent copies cost little.  Pairs are never written out: tasks
return one edge per linked document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import compress, decompress

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from lakeward.llm.local_links import least_labels
from lakeward.llm.words import give_back_memory, lean, shingle_set, small_batches, word_hashes
from lakeward.operators.components import connected_components
from lakeward.sources.interim import stored

SIZE = 5
PERCENT = 80
BLOCK = 1000
LARGE = 100  # groups of more documents are split by sketches before their texts are compared
_SKETCHES = 4000  # sketches of one group and size in a block
ROWS = 2500  # documents whose sets a task holds at a time
_TEXTS = 500  # documents whose texts it holds
_COUNTED = 1 << 18  # shingles whose marks it counts at a time
_SLOTS = 1 << 23  # a filter of one megabyte, whatever the corpus
_RANKS = 22  # shingles are ranked by these leading bits: a table of four megabytes
_MARKS = 27  # whether a shingle is in several sets is told by so many of its last bits: a table of 16 megabytes
_PIECE = 1 << 16  # bytes of that table in a row


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _RANKS)).astype(np.int64)


def _mark(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64((1 << _MARKS) - 1)).astype(np.int64)


def _set_bits(bits: np.ndarray, at: np.ndarray) -> None:
    """Set the bits at the sorted places ``at``, the highest bit of a byte first."""
    if len(at):
        first = np.flatnonzero(np.diff(at >> 3, prepend=-1))
        bits[at[first] >> 3] |= np.bitwise_or.reduceat(np.uint8(128) >> (at & 7).astype(np.uint8), first)


def _few_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in lean(batches):
        for at in range(0, len(batch), _TEXTS):
            yield batch.iloc[at : at + _TEXTS].reset_index(drop=True)


def _measure(size: int):
    """Per document its set size and digest; per task, how often shingles recur in different sets, and which do.

    Shingles found once in ``ROWS`` documents are not counted, so the table tells widespread
    shingles from rare ones however many documents there are.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slots = np.zeros(1 << _RANKS, np.int32)
        one, several = np.zeros((2, 1 << _MARKS - 3), np.uint8)  # a bit per mark: in a set, in several

        def count(sets: list[np.ndarray]) -> None:
            shingles = np.concatenate(sets)
            shingles.sort()
            np.add.at(slots, _slot(shingles[1:][shingles[1:] == shingles[:-1]]), 1)
            for k in range(0, len(shingles), _COUNTED):
                at, n = np.unique(_mark(shingles[k : k + _COUNTED]), return_counts=True)
                again = (n > 1) | ((one[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1)
                _set_bits(several, at[again])
                _set_bits(one, at)

        different: dict[bytes | None, np.ndarray] = {}
        rows = 0
        for batch in _few_rows(batches):
            sets = [shingle_set(word_hashes(t), size) for t in batch["text"]]
            digests = [xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            yield pd.DataFrame({"id": batch["id"].astype("Int64"), "n": [len(s) for s in sets], "digest": digests, "slot": -1, "marks": None})
            different.update(zip(digests, sets, strict=True))
            rows += len(batch)
            if rows >= ROWS:
                count(list(different.values()))
                different, rows = {}, 0
        if different:
            count(list(different.values()))
        used = np.flatnonzero(slots)
        yield pd.DataFrame({"id": pd.array([None] * len(used), "Int64"), "n": slots[used], "digest": None, "slot": used, "marks": None})
        for k in range(0, len(one), _PIECE) if one.any() else ():
            packed = compress(one[k : k + _PIECE].tobytes() + several[k : k + _PIECE].tobytes(), 3)
            yield pd.DataFrame({"id": pd.array([None], "Int64"), "n": [k // _PIECE], "digest": None, "slot": -2, "marks": [packed]})
        give_back_memory()

    return run


def _shared(measured: DataFrame) -> np.ndarray:
    """The marks of shingles that several sets have, as bits."""

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        one, several = np.zeros(_PIECE, np.uint8), np.zeros(_PIECE, np.uint8)
        for data in rows["marks"]:
            both = np.frombuffer(decompress(data), np.uint8)
            several |= both[_PIECE:] | (one & both[:_PIECE])
            one |= both[:_PIECE]
        return pd.DataFrame({"n": rows["n"].iloc[:1], "bits": [several.tobytes()]})

    bits = np.zeros(1 << _MARKS - 3, np.uint8)
    for r in measured.where("slot = -2").select("n", "marks").groupBy("n").applyInPandas(merge, "n long, bits binary").toLocalIterator():
        bits[r.n * _PIECE : (r.n + 1) * _PIECE] = np.frombuffer(r.bits, np.uint8)
    give_back_memory()
    return bits


def _ranks(measured: DataFrame) -> np.ndarray:
    """Per slot, a rank from 0 to 255 that grows with the logarithm of its count."""
    counts = measured.where("slot >= 0").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    ranks = np.zeros(1 << _RANKS, np.uint8)
    ranks[counts["slot"].to_numpy()] = np.minimum(4 * np.log2(1 + counts["n"].to_numpy()), 255)
    return ranks


def rarest(hashes: np.ndarray, percent: int, ranks: np.ndarray, shared: np.ndarray | None = None) -> np.ndarray:
    """The first shingles of a set; any two linked sets have one of these in common."""
    needed = len(hashes) - -(-len(hashes) * percent // 100) + 1
    order = ranks[_slot(hashes)].astype(np.int32)
    if shared is not None:
        at = _mark(hashes)
        order += 256 * ((shared[at >> 3].astype(np.int32) >> (7 - (at & 7))) & 1)
    return hashes[np.lexsort((hashes, order))[:needed]]


def _lists(size: int, percent: int, ranks: np.ndarray, shared: np.ndarray):
    """List entries ``(list, low, high, id)``, merged per batch, and edges ``(id, to)`` found on the way."""

    def merged(names: list[np.ndarray], sizes: list[np.ndarray], ids: list[np.ndarray]) -> Iterator[pd.DataFrame]:
        name, n, doc = np.concatenate(names).view(np.int64), np.concatenate(sizes), np.concatenate(ids)
        order = np.lexsort((n, name))
        name, n, doc = name[order], n[order], doc[order]
        starts = np.concatenate([[True], (name[1:] != name[:-1]) | (100 * n[:-1] < percent * n[1:])])
        first = np.flatnonzero(starts)
        last = np.append(first[1:], len(name)) - 1
        head = first[np.cumsum(starts) - 1]
        yield pd.DataFrame({"list": name[first], "low": n[first], "high": n[last], "id": doc[first], "to": None}).astype({"to": "Int64"})
        met = np.unique(np.stack([doc[~starts], doc[head[~starts]]]), axis=1)
        if met.size:
            yield pd.DataFrame({"list": met[0], "low": -1, "high": -1, "id": met[0], "to": met[1]}).astype({"to": "Int64"})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[bytes] = set()
        names, sizes, ids, rows = [], [], [], 0
        for batch in _few_rows(batches):
            for i, t in zip(batch["id"], batch["text"], strict=True):
                s = shingle_set(word_hashes(t), size)
                digest = xxh3_128_digest(s.tobytes())
                if not len(s) or digest in seen:
                    continue
                seen.add(digest)
                names.append(rarest(s, percent, ranks, shared))
                sizes.append(np.full(len(names[-1]), len(s)))
                ids.append(np.full(len(names[-1]), i))
            rows += len(batch)
            if names and rows >= ROWS:
                yield from merged(names, sizes, ids)
                names, sizes, ids, rows = [], [], [], 0
        if names:
            yield from merged(names, sizes, ids)

    return run


def _id_slot() -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(_SLOTS)).cast("int")


def _slot_filter(ids: DataFrame) -> Callable[[pd.Series], pd.Series]:
    """Tells of the ``_id_slot`` of rows whether they may be in ``ids``."""
    bits = np.zeros(_SLOTS, bool)
    bits[ids.select(_id_slot().alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True
    packed = np.packbits(bits)
    del bits
    give_back_memory()

    def hit(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy()
        return pd.Series((packed[at >> 3] >> (7 - (at & 7))) & 1 == 1, index=slots.index)

    return hit


def may_be_in(ids: DataFrame) -> Column:
    """A condition on ``id`` that holds for all of ``ids``, and for few others while these are few."""
    held = _slot_filter(ids)

    @F.pandas_udf("boolean")
    def hit(slots: pd.Series) -> pd.Series:
        return held(slots)

    return hit(_id_slot())


def possibly_in(ids: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A filter that keeps all rows whose id is in ``ids``, and few others while these are few."""
    held = may_be_in(ids)
    return lambda df: df.where(held)


def sketch(hashes: np.ndarray) -> bytes:
    """One bit per slot: whether it holds an odd number of the set's shingles.  There is a slot per shingle, or more."""
    slots = max(256, 1 << len(hashes).bit_length())
    return np.packbits(np.bincount((hashes & np.uint64(slots - 1)).astype(np.int64), minlength=slots) % 2 == 1).tobytes()


def maybe_linked(sketches: list[bytes], sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``(a[i], b[i])`` of sets that may be linked by their ``sketches``: all linked ones, and few others.

    A shingle that only one of two sets has changes one bit, so sets differ in
    at least as many shingles as their sketches do in bits.
    """
    by_size = np.argsort(sizes, kind="stable")
    n = np.asarray(sizes)[by_size].astype(np.int64)
    width = min(map(len, sketches))
    bits = np.empty((len(n), width), np.uint8)
    for row, i in enumerate(by_size):
        # The halves of a longer sketch add up to the sketch of half as many slots.
        bits[row] = np.bitwise_xor.reduce(np.frombuffer(sketches[i], np.uint8).reshape(-1, width))
    bits = bits.view(np.uint64)
    a, b = [], []
    for x, stop in enumerate(np.searchsorted(n, 100 * n // percent, side="right")):
        apart = np.bitwise_count(bits[x + 1 : stop] ^ bits[x]).sum(axis=1, dtype=np.int64)
        hit = np.flatnonzero((100 + percent) * apart <= (100 - percent) * (n[x] + n[x + 1 : stop])) + x + 1
        a.append(np.full(len(hit), x))
        b.append(hit)
    return by_size[np.concatenate(a)], by_size[np.concatenate(b)]


def _split_large(groups: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``groups(node, component)`` with large groups split into documents that may be linked.

    Linked sets are of one size class or of two neighbouring ones.  Sketches
    are dealt into blocks by class, and only blocks that may hold links meet.
    """
    count = groups.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    large = stored(groups.join(count.where(f"n > {LARGE}"), "component", "left_semi").select(F.col("node").alias("id"), "component"))
    if large.isEmpty():
        return groups
    step = float(np.log(100 / percent)) * (1 + 1e-9) if percent < 100 else 1.0

    held = _slot_filter(large.select("id"))

    # A filter of its own before this function would need a second Python worker for every task.
    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _few_rows(batches):
            batch = batch[held(batch["slot"])]
            sets = [shingle_set(word_hashes(t), size) for t in batch["text"]]
            rows = pd.DataFrame({"id": batch["id"], "n": [len(s) for s in sets], "bits": [sketch(s) for s in sets]})
            yield rows[rows["n"] > 0]

    drawn = texts.withColumn("slot", _id_slot()).mapInPandas(draw, "id long, n long, bits binary").join(large, "id")
    drawn = stored(drawn.withColumn("class", F.floor(F.log("n") / step).cast("int")))
    blocks = stored(drawn.groupBy("component", "class").agg(F.ceil(F.count(F.lit(1)) / _SKETCHES).cast("int").alias("blocks")))
    placed = drawn.join(blocks, ["component", "class"]).withColumn("own", F.expr("cast(pmod(xxhash64(id), blocks) AS int)"))
    near = lambda by: blocks.select("component", (F.col("class") + by).alias("class"), F.col("blocks").alias("others"))
    every = "explode(sequence(0, others - 1)) AS other"
    columns = ["component", "id", "n", "bits"]
    alone = "explode(if(blocks = 1, array(0), filter(sequence(0, blocks - 1), x -> x != own))) AS other"
    within = placed.selectExpr(*columns, "class", "own", alone).selectExpr(
        *columns, "class", "false AS up", "least(own, other) AS a", "greatest(own, other) AS b"
    )
    below = placed.join(near(-1), ["component", "class"]).selectExpr(*columns, "class", "own", every).selectExpr(
        *columns, "class", "true AS up", "own AS a", "other AS b"
    )
    above = placed.join(near(1), ["component", "class"]).selectExpr(*columns, "class - 1 AS class", "own", every).selectExpr(
        *columns, "class", "true AS up", "other AS a", "own AS b"
    )

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = maybe_linked(list(rows["bits"]), rows["n"].to_numpy(), percent)
        ids = rows["id"].to_numpy()
        return pd.DataFrame({"id": ids, "to": ids[least_labels(a, b, len(ids))]}).query("id != to")

    met = within.unionByName(below).unionByName(above).groupBy("component", "class", "up", "a", "b").applyInPandas(meet, "id long, to long")
    small = groups.join(count.where(f"n <= {LARGE}"), "component", "left_semi").select("node", "component")
    return stored(small.unionByName(connected_components(met, "id", "to")))


def linked_sets(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs ``(a[i], b[i])`` of linked sets, by set relations over a local index."""
    size = np.array([len(s) for s in sets])
    by_size = np.argsort(size, kind="stable")
    n = size[by_size]
    inverse = np.unique(np.concatenate([sets[i] for i in by_size]), return_inverse=True)[1].astype(np.int32)
    owner = np.repeat(np.arange(len(sets), dtype=np.int32), n)
    postings = owner[np.argsort(inverse, kind="stable")]  # per token, in order of set size
    bounds = np.concatenate([[0], np.cumsum(np.bincount(inverse))])
    start = np.concatenate([[0], np.cumsum(n)])

    def count(of: np.ndarray) -> np.ndarray:
        lists = [postings[bounds[t] : bounds[t + 1]] for t in of[bounds[of + 1] - bounds[of] > 1]]
        return np.bincount(np.concatenate(lists), minlength=len(sets)) if lists else np.zeros(len(sets), np.int64)

    a, b = [], []
    model = np.full(len(sets), -1)
    answers: dict[int, np.ndarray] = {}
    for x in range(len(sets)):
        own = inverse[start[x] : start[x + 1]]
        if model[x] >= 0:
            other = inverse[start[model[x]] : start[model[x] + 1]]
            gained, lost = np.setdiff1d(own, other, assume_unique=True), np.setdiff1d(other, own, assume_unique=True)
            overlap = answers[model[x]] + count(gained) - count(lost)
        else:
            overlap = count(own)
        # Sets before x have been compared; those beyond this size cannot link.
        stop = np.searchsorted(n, 100 * n[x] // percent, side="right")
        reach = slice(x + 1, stop)
        # Shingles that only one set holds are left out of the counts; they overlap with nothing else.
        hit = np.flatnonzero(100 * overlap[reach] >= percent * (n[x] + n[reach] - overlap[reach])) + x + 1
        a.append(np.full(len(hit), x))
        b.append(hit)
        if model[x] < 0:
            fresh = hit[model[hit] < 0]
            if len(fresh):
                model[fresh] = x
                answers[x] = overlap
    return by_size[np.concatenate(a)], by_size[np.concatenate(b)]


def similar_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SIZE, percent: int = PERCENT
) -> DataFrame:
    """``(key, n_shingles, component_id)``: one row per document.

    ``component_id`` is the smallest key reachable by links, the document's
    own if it has none.  Words are runs of characters other than ASCII white
    space, with A-Z lower-cased; a text of fewer than ``size`` words is one
    shingle.  NULL texts and texts without words have empty sets and link with
    nothing.  Rows that repeat a key are one document in links; rows without
    a key link with nothing.  Other columns are not read.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    measured = texts.mapInPandas(_measure(size), "id long, n long, digest binary, slot int, marks binary")
    measured = stored(measured)
    sets = measured.where("slot = -1").drop("marks")
    known = texts.where("id IS NOT NULL AND text IS NOT NULL")
    listed = known.mapInPandas(_lists(size, percent, _ranks(measured), _shared(measured)), "list long, low long, high long, id long, to long")
    before = "max(struct(high, id)) OVER (PARTITION BY list ORDER BY low, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    met = (
        listed.selectExpr("id", "to", "low", f"{before} AS before")
        .selectExpr("id", f"coalesce(to, if(low >= 0 AND 100 * before.high >= {percent} * low, before.id, NULL)) AS to")
        .where("to IS NOT NULL AND to != id")
        .distinct()
    )
    same = sets.where("digest IS NOT NULL AND id IS NOT NULL").select("id", "digest")
    first = same.groupBy("digest").agg(F.min("id").alias("to"), F.count(F.lit(1)).alias("copies"))
    first = stored(first)
    # Of equal sets only the first is compared; the others link to it.
    groups = (
        connected_components(met, "id", "to")
        .join(same, F.col("node") == F.col("id"))
        .join(first, "digest")
        .select(F.col("to").alias("node"), "component")
        .distinct()
    )
    groups = _split_large(stored(groups), known, size, percent)
    # A large group is dealt into blocks, and every two blocks meet in one task.
    counts = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    dealt = (
        groups.join(counts, "component")
        .selectExpr("node AS id", "component", "blocks", "cast(pmod(xxhash64(node), blocks) AS int) AS own")
        .selectExpr("id", "component", "own", "explode(if(blocks = 1, array(0), filter(sequence(0, blocks - 1), x -> x != own))) AS other")
        .selectExpr("id", "component", "least(own, other) AS a", "greatest(own, other) AS b")
    )

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = linked_sets([shingle_set(word_hashes(t), size) for t in rows["text"]], percent)
        if len(rows) >= BLOCK // 2:  # smaller groups leave little behind
            give_back_memory()
        ids = rows["id"].to_numpy()
        return pd.DataFrame({"id": ids, "to": ids[least_labels(a, b, len(ids))]})

    links = possibly_in(groups.select(F.col("node").alias("id")))(known).join(dealt, "id").groupBy("component", "a", "b").applyInPandas(join, "id long, to long")
    links = links.unionByName(same.join(first.where("copies > 1"), "digest").select("id", "to"))
    components = connected_components(links, "id", "to")
    return (
        sets.join(components, F.col("id") == F.col("node"), "left")
        .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
    )
