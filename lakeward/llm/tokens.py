"""Encode and decode whole texts with a byte-pair vocabulary, piece by piece.

A merge can only make a token of the vocabulary.  So where two neighbouring
characters occur side by side in no token, no merge crosses, and the word can
be cut there with certainty.  White space and special tokens are cuts as well.
The pieces are encoded on their own, remembered, and put together again, which
keeps memory bounded for texts of any length.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from lakeward.llm.words import lean, small_batches

# What the vocabulary file's split pattern takes as white space (Unicode White_Space).
SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORDS = re.compile(f"[^{SPACE}]+")
REMEMBERED = 150_000  # words, and as many parts of words
RUN = 1 << 18
ROWS = 256


def token_names(spec: dict) -> list[str]:
    """The name of every id; ids without a token have an empty one."""
    names = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return [names.get(i, "") for i in range(max(names) + 1)]


class PieceEncoder(dict):
    """Ids of the words seen, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str):
        super().__init__()
        spec = json.loads(definition)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        if model["type"] != "BPE" or not model.get("end_of_word_suffix") or [s["type"] for s in split] != ["Split", "ByteLevel"]:
            raise ValueError("needs a byte-pair vocabulary with a word-end mark and a split pattern")
        whole = Tokenizer.from_str(definition)
        self.normalize = whole.normalizer.normalize_str
        self.split = whole.pre_tokenizer.pre_tokenize_str
        end = model["end_of_word_suffix"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.last = BPE(vocab=model["vocab"], merges=merges, end_of_word_suffix=end)
        self.inner = BPE(vocab=model["vocab"], merges=merges)
        bare = [t.removesuffix(end) for t in model["vocab"]]
        self.joined = {t[i : i + 2] for t in bare for i in range(len(t) - 1)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(re.search(f"[{SPACE}]", t) for t in self.special):
            raise ValueError("a special token with white space inside cannot be found word by word")
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        # Western European words need only lower-casing, the split pattern and a table of characters.
        self.parts = regex.compile(split[0]["pattern"]["Regex"]).findall
        self.western = {c: self.split(chr(c))[0][0] for c in range(33, 256) if chr(c).isprintable()}
        self.tokens: dict[str, bytes] = {}

    def _fragments(self, token: str) -> list[str]:
        cuts = [i for i in range(1, len(token)) if token[i - 1 : i + 1] not in self.joined]
        return [token[i:j] for i, j in zip([0, *cuts], [*cuts, len(token)], strict=True)] if cuts else [token]

    def _token(self, token: str) -> bytes:
        """The ids of one part of a word, cut where no merge can cross."""
        packed = self.tokens.get(token)
        if packed is None:
            *inner, last = self._fragments(token)
            ids = [t.id for piece in inner for t in self.inner.tokenize(piece)]
            packed = array("I", ids + [t.id for t in self.last.tokenize(last)]).tobytes()
            if len(token) <= 64 and len(self.tokens) < REMEMBERED:
                self.tokens[token] = packed
        return packed

    def __missing__(self, word: str) -> bytes:
        packed = b""
        for part in self.specials.split(word) if self.specials and "<" in word else (word,):
            if part in self.special:
                packed += array("I", [self.special[part]]).tobytes()
            elif part and max(part) <= "\xff" and part.isprintable():
                parts = self.parts(part.lower())
                packed += b"".join([self._token(p if p.isascii() else p.translate(self.western)) for p in parts])
            elif part:
                packed += b"".join([self._token(p) for p, _ in self.split(self.normalize(part))])
        # Frequent words turn up early, so what comes first is what is worth keeping.
        if len(word) <= 64 and len(self) < REMEMBERED:
            self[word] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        if len(text) < RUN:
            return b"".join(map(self.__getitem__, _WORDS.findall(text)))
        return b"".join(self[m[0]] for m in _WORDS.finditer(text))


def decode_ids(ids: bytes | None, names: list[str]) -> str:
    """Token names with a space between: the text of a vocabulary that defines no decoder."""
    return " ".join([names[i] for i in np.frombuffer(ids or b"", "<u4").tolist()])


@lru_cache(maxsize=2)
def _encoder(name: str) -> PieceEncoder:
    with open(SparkFiles.get(name), encoding="utf-8") as f:
        return PieceEncoder(f.read())


@lru_cache(maxsize=2)
def _names(name: str) -> list[str]:
    with open(SparkFiles.get(name), encoding="utf-8") as f:
        spec = json.load(f)
    if spec.get("decoder"):
        raise ValueError("needs a vocabulary without a decoder")
    return token_names(spec)


class TextTokenizer:
    """Column functions over one vocabulary file, which Spark sends to the executors."""

    def __init__(self, spark: SparkSession, path: str):
        small_batches(spark)
        spark.sparkContext.addFile(path)
        self.name = path.rstrip("/").rpartition("/")[2]

    def encode(self, text: Column) -> Column:
        """Token ids packed as little-endian unsigned 32-bit integers; NULL text has none."""
        name = self.name

        @F.pandas_udf("binary")
        def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in lean(texts):
                yield batch.map(_encoder(name).encode)

        return encode(text)

    def decode(self, ids: Column) -> Column:
        """The text of packed token ids; NULL ids give an empty text."""
        name = self.name

        @F.pandas_udf("string")
        def decode(packed: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in lean(packed):
                names = _names(name)
                yield batch.map(lambda ids: decode_ids(ids, names))

        return decode(ids)

    def round_trip(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """``(key, ids, decoded)``: packed token ids and the text they decode to, a few rows at a time."""
        name = self.name

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            encoder, names = _encoder(name), _names(name)
            for batch in lean(batches):
                for at in range(0, len(batch), ROWS):
                    rows = batch.iloc[at : at + ROWS]
                    ids = [encoder.encode(t) for t in rows["text"]]
                    yield pd.DataFrame({"key": rows["key"], "ids": ids, "decoded": [decode_ids(i, names) for i in ids]})

        kind = docs.schema[key].dataType.simpleString()
        rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        return rows.mapInPandas(run, f"key {kind}, ids binary, decoded string").withColumnRenamed("key", key)
