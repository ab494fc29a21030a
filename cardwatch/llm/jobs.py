"""Text jobs over a folder of tables; each takes (spark, tables_dir) and returns one row per document."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import (
    contamination,
    languages,
    lexical_search,
    mixing,
    near_duplicates,
    quality,
    secret_scan,
    set_join,
    surrogates,
    texts,
    token_counts,
    toxicity,
)

#: Tokens that fit into one training sequence.
SEQUENCE_TOKENS = 2_048
#: Shares of the sources in a mix, repeating over the sources in order.
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]


def documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet").select(*columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures of each document and whether the quality rules keep it. Documents of
    under 50 words, or with over half their words in repeated phrases, fail outright."""
    measured = quality.measured(documents(spark, tables_dir, "doc_id", "text")).withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    )
    rules = {name: ~F.col("base_failed") & rule for name, rule in quality.default_rules().items()}
    judged = quality.cascade(measured, rules, "doc_id")
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("broken").isNull()).drop("text")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    docs = documents(spark, tables_dir, "doc_id", "source", "text")
    sized = docs.select("doc_id", "source", texts.n_words(F.col("text")).alias("n_words"))
    mixed = mixing.mix(sized, F.col("n_words"), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts by form, a digest of their places, and all spans."""
    found = secret_scan.scan(documents(spark, tables_dir, "doc_id", "text"))
    counts = [
        F.size(F.filter("forms", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
        for kind in ("assign", "access", "hex")
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(secret_scan.listed(F.col("forms")), 256).alias("base_sha256"),
        secret_scan.listed(F.col("secrets")).alias("spans"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, by dictionaries made from those that aren't held out."""
    docs = documents(spark, tables_dir, "doc_id", "text", "lang")
    learned = languages.fit(docs.where(~texts.held_out(F.col("doc_id"))))
    return docs.select(
        "doc_id",
        texts.held_out(F.col("doc_id")).alias("held_out"),
        languages.language(F.col("text"), learned).alias("found"),
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed one training sequence."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = documents(spark, tables_dir, "doc_id", "text").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_count(F.col("text"), tokenizer).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-equal documents: 85 % of three-word shingles in common. The first of each is kept."""
    found = near_duplicates.near_duplicates(documents(spark, tables_dir, "doc_id", "text"), width=3, percent=85)
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def overlapping_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that are the same but for a tenth: 90 % of three-word shingles in common."""
    return set_join.linked_documents(documents(spark, tables_dir, "doc_id", "text"), width=3, percent=90)


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that are nearest to each benchmark item by the rare words they share."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return lexical_search.search(documents(spark, tables_dir, "doc_id", "text"), benchmark)


def surrogate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents with personal data replaced by surrogates. The key comes from the
    setting `cardwatch.surrogate.key`, so that only its holder can tie them to originals."""
    secret = spark.conf.get("cardwatch.surrogate.key", "unkeyed")
    return surrogates.with_surrogates(documents(spark, tables_dir, "doc_id", "text"), secret)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, also with a fifth of their words changed."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return contamination.leaks(documents(spark, tables_dir, "doc_id", "text"), benchmark)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is, by a machine fitted on labelled documents that aren't held out."""
    docs = documents(spark, tables_dir, "doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic").where("toxic in (0, 1)")
    table, bias = toxicity.fit(docs.where(~texts.held_out(F.col("doc_id"))).join(labels, "doc_id"))
    scored = docs.select(
        "doc_id", texts.held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity(F.col("text"), table, bias).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
