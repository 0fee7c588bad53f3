"""Jobs of ``(spark, folder)`` over the tables ``documents``, ``labels``, ``pages`` and ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakegrid.llm import (
    bpe, decontamination, hilbert_shards, html_text, mixing, ngram_join, permutation_index, quality_gam, quality_rules,
    secrets, token_files, whitening,
)
from stakegrid.llm import hard_negatives as negatives
from stakegrid.session import work_dir

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SHARDS = 40
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
NEIGHBOURS = 20


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    """The word BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and fingerprint both."""
    return bpe.round_trip_digests(_table(spark, folder, "documents"), tokenizer_path())


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files in id order and check what reads back."""
    path = work_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), tokenizer_path(), END_ID, path)
    return token_files.document_checksums(token_files.read_token_files(spark, path))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by the limits and the trees learned from the labels."""
    docs = _table(spark, folder, "documents")
    return quality_rules.judge_documents(docs, quality_rules.learn_rules(docs, _table(spark, folder, "labels")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with the additive model learned from the labels."""
    docs = _table(spark, folder, "documents")
    return quality_gam.score_quality(docs, quality_gam.learn_quality(docs, _table(spark, folder, "labels")))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find the secrets of every document by pattern and by learned format."""
    docs = _table(spark, folder, "documents")
    return secrets.span_report(secrets.scan_documents(docs, secrets.learn_formats(docs)))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page."""
    return html_text.extract_text(_table(spark, folder, "pages"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Store all documents along a Hilbert curve over language, source and length, in 40 equal shards."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", *SHARD_DIMENSIONS)
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return hilbert_shards.shard_in_curve_order(docs, SHARD_DIMENSIONS, "doc_id", SHARDS).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = _table(spark, folder, "embeddings")
    return permutation_index.nearest(vectors, F.col("vec_id") % 20 == 0, NEIGHBOURS)


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Fit how often each document should appear for the languages to reach their target weights."""
    docs = _table(spark, folder, "documents")
    return mixing.document_rates(docs, mixing.fit_mix(docs))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that share 85 % of their four-word sequences."""
    return ngram_join.similar_groups(_table(spark, folder, "documents"), words=4, percent=85)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find the documents that repeat ten words in a row of a benchmark item."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_tests(docs, _table(spark, folder, "benchmark"), keep=["doc_id"])
    items = F.array_sort(F.transform(decontamination.found_items(), lambda item: item.cast("string")))
    hit = found.select("doc_id", F.col("matches")[0]["n_words"].alias("n_words"),
                       decontamination.covered_words().alias("n_hit"), items.alias("items"))
    return hit.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                      F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                      (F.col("n_hit") > 0).alias("contaminated"))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Mine hard negatives for every vector whose id is divisible by 50.

    Every seventh id counts with the next of the ten labels.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = _table(spark, folder, "embeddings").withColumn("label", label)
    return negatives.mine_hard_negatives(rows, F.col("vec_id") % 50 == 0)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten all vectors along their 16 strongest directions."""
    points = whitening.grid_points(_table(spark, folder, "embeddings"))
    fitted = whitening.fit_whitening(points)
    rows = whitening.whitened_rows(points, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.array(*map(F.lit, fitted.explained.tolist() if fitted else [])).cast("array<double>")
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.count if fitted else 0).cast("long").alias("n"),
                       "deviation", "whitened", F.get(explained, F.col("place")).alias("explained"),
                       F.lit(fitted.identity_error if fitted else 0.0).alias("identity_error"))
