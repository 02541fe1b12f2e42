"""The operators applied to whole tables, as functions of ``(spark, folder)``.

``folder`` holds the tables as ``<name>.parquet``.  Each function returns one
row per document, page or vector (or per result of a search).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm import (
    centroids, languages, licences, mixing, near_vectors, nearest, passages, quality, search, sharding, shingle_join, tokens, warc_bundles,
)

VOCABULARY = "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to WARC bundles and read back: type, digest and place of every record."""
    path = warc_bundles.archive_folder(spark, f"warc-{uuid.uuid4().hex}")
    warc_bundles.write_bundles(_table(spark, folder, "pages"), path)
    return warc_bundles.read_records(spark, path)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings linked by a cosine of at least 0.95, with their components."""
    return near_vectors.near_vectors(_table(spark, folder, "embeddings"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents dealt into eight shards by key, and where a ninth would put them."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    tree = sharding.shard_tree(8)
    return sharding.assign_shards(rows, "doc_id", tree, sharding.with_new_shard(tree))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    return mixing.mix(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by models that never saw a third of them."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = languages.fit_languages(docs.where(~F.coalesce(held_out, F.lit(False))))
    return docs.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), languages.language_of(F.col("text"), model).alias("p")
    ).select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = _table(spark, folder, "embeddings")
    return nearest.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by at least 0.9 of their three-word shingles."""
    return shingle_join.similar_documents(_table(spark, folder, "documents"), size=3, percent=90)


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, and digests of its token ids and of the text they decode to."""
    tokenizer = tokens.TextTokenizer(spark, vocabulary_path())
    return tokenizer.round_trip(_table(spark, folder, "documents")).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of documents that people labelled good and not toxic."""
    return _table(spark, folder, "labels").where("quality = 1 AND coalesce(toxic, 0) = 0").select("doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The perplexity of every document, its limit, and whether the document is kept."""
    docs = _table(spark, folder, "documents").select("doc_id", "lang", "text")
    return quality.judge_quality(docs, trusted_documents(spark, folder)).drop("text")


def licensed_files(files: DataFrame) -> DataFrame:
    """The licence of each of ``files(path, text, doc_id)``, with its document."""
    found = licences.file_licences(files)
    return found.withColumn("doc_id", F.regexp_extract("path", r"(\d+)[^/]*$", 1).cast("long"))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by their words."""
    return search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings in 40 clusters, with their distances and how tight each cluster is."""
    return centroids.with_inertia(*centroids.cluster_vectors(_table(spark, folder, "embeddings")))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of every document, and a digest of what is left without passages that occur earlier."""
    left = passages.without_repeats(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
