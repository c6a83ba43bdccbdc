"""The corpus operations applied to whole tables of a folder, one function ``(spark, data_dir)`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.llm import exact_duplicates, license_notices, mixing, near_duplicates, packing, quality, similar_vectors, source_divergence, token_files, toxicity, url_filter
from salesops.llm.labelled import fold
from salesops.sources.tables import table_path

TOKENIZER = "byte_bpe_50k.json"
ALLOWED = ("org/", "com/fr/")
BLOCKED = ("example.org/es/", "example.org/en/1", "com/de/")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens: where each piece goes and its ids' checksum."""
    pieces = packing.token_pieces(_table(spark, data_dir, "documents"), tokenizer_path())
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def mixed_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    plan = mixing.plan_mix(_table(spark, data_dir, "documents"))
    return plan.withColumn("taken", F.col("size") * F.col("copies")).select(
        "doc_id", "size", "source_size", "target", "taken", "moments"
    )


def exact_duplicate_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, which of its exact copies stays."""
    return exact_duplicates.mark_exact_duplicates(_table(spark, data_dir, "documents"))


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token files and read back: position, length and checksum of each one's ids."""
    files = token_files.write_token_files(_table(spark, data_dir, "documents"), tokenizer_path())
    return token_files.read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page is allowed or blocked by its address."""
    return url_filter.judge_addresses(_table(spark, data_dir, "pages"), ALLOWED, BLOCKED)


def _judged(scored: DataFrame, score: str, least: float) -> DataFrame:
    return scored.select(
        "doc_id", (fold("doc_id") == 0).alias("held_out"), F.col(score).alias("score"), (F.col(score) >= least).cast("int").alias("predicted")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of each document; 1 from a probability of 0.3 up, so that few good texts are lost."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    return _judged(quality.score_quality(docs, labels), "quality", 0.3)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of each document; 1 from a probability of a half up."""
    docs, labels = _table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "labels")
    return _judged(toxicity.score_toxicity(docs, labels), "toxicity", 0.5)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"))


def similar_vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's number of near duplicates, its group and whether it stays."""
    return similar_vectors.audited_similar_vectors(_table(spark, data_dir, "embeddings"))


def source_term_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and by which terms each stands out."""
    return source_divergence.source_divergence(_table(spark, data_dir, "documents"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that each document names, in exact phrases and in notices with a few edits."""
    found = license_notices.find_notices(_table(spark, data_dir, "documents"))
    exact, close = F.col("phrases.label"), F.col("notices.label")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    best = F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.score"), F.lit(0.0)))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        joined(exact).alias("base_labels"), joined(F.concat(exact, close)).alias("labels"), best.alias("score"), "notices",
    )
