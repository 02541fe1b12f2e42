"""From raw documents to token ids, in stages that each work on what the last one kept.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame; ``run``
writes each result to the cluster's shared folder and reads it back for the
next stage.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.config import ensure_checkpoint_dir
from lakeward.llm import languages, mixing, quality, queries, shingle_join, tokens
from lakeward.sources.interim import stored

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language, and label the others with the language found."""
    docs = docs.select(*COLUMNS)
    model = languages.fit_languages(docs)
    found = docs.withColumn("found", languages.language_of(F.col("text"), model)).where(F.col("found.lang") != languages.UNKNOWN)
    return found.withColumn("lang", F.col("found.lang")).select(*COLUMNS)


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose perplexity is above the limit of their language."""
    docs = docs.select(*COLUMNS)
    return quality.judge_quality(docs, queries.trusted_documents(spark, folder)).where("kept").select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share at least 0.8 of their five-word shingles, keep the one with the smallest id.

    Every row is a document of its own, also without an id or with a repeated
    one: of equal rows one stays, and different texts under one id all stay.
    Rows are numbered once and stored with their numbers, which would change
    with the way the table is split among tasks.
    """
    rows = stored(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row")))
    groups = shingle_join.similar_documents(rows, key="row").join(rows.select("row", "doc_id"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes near its share of words."""
    return mixing.mixed_rows(docs.select(*COLUMNS))


def encode_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, packed as little-endian unsigned 32-bit integers."""
    tokenizer = tokens.TextTokenizer(spark, queries.vocabulary_path())
    return docs.select("doc_id", "lang", "source", tokenizer.encode(F.col("text")).alias("ids"))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("tokens", encode_text),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``."""
    root = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{n}")
        docs = spark.read.parquet(f"{root}/{n}")
    return docs
