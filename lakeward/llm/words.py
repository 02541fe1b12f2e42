"""Words and word shingles of whole texts.

A word is a run of characters other than space and U+0009 to U+000D.  Texts
are handled in runs of words, so a very long text needs little more memory
than itself.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
BREAK = r"[\x20\x09-\x0D]+"
RUN = 1 << 18
_MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def small_batches(spark: SparkSession) -> None:
    """Send texts to Python 500 at a time, unless the session sets its own number.

    Spark's 10,000 suit numbers; of whole texts, both sides would hold several
    copies of a batch of tens of megabytes.
    """
    if spark.conf.get(BATCH_ROWS, None) is None:
        spark.conf.set(BATCH_ROWS, "500")


def give_back_memory() -> None:
    """Return freed memory to the system.

    Python workers outlive their tasks, so what they keep would add up from job to job.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def lean[T](batches: Iterator[T]) -> Iterator[T]:
    """``batches``, with the memory that each one leaves free given back."""
    for batch in batches:
        yield batch
        give_back_memory()


def word_count(text: Column) -> Column:
    """Number of words; NULL text has none."""
    parts = F.split(text, BREAK)
    outer = F.when(F.element_at(parts, 1) == "", 1).otherwise(0) + F.when(F.element_at(parts, -1) == "", 1).otherwise(0)
    return F.when(text.isNull() | (F.size(parts) < 2) & (outer > 0), 0).otherwise(F.size(parts) - outer).cast("long")


def word_runs(data: bytes) -> Iterator[list[bytes]]:
    """The words of ``data``, in lists of at most ``RUN``."""
    while data:
        words = data.split(None, RUN)
        data = words.pop() if len(words) > RUN else b""
        if words:
            yield words


def word_hashes(text: str | None, exact: bool = False) -> np.ndarray:
    """A 64-bit hash per word, in text order; A-Z lower-cased unless ``exact``."""
    data = (text or "").encode("utf-8", "replace")
    data = data if exact else data.lower()
    runs = [np.fromiter(map(xxh3_64_intdigest, w), np.uint64, len(w)) for w in word_runs(data)]
    return np.concatenate(runs) if runs else np.empty(0, np.uint64)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; fewer words make one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    mixed = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        mixed = (mixed ^ words[k : k + len(mixed)]) * _MIX[k % 3]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)
