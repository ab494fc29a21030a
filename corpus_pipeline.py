"""The text corpus from raw documents to a training mix, one written stage after another.

Each stage takes (spark, docs, tables_dir) and works on all that the one before it
kept. They return the columns of `documents`; the last adds `copies`, how often the
mix repeats a document. Ids can be missing or repeated, so the first stage also
writes a key for each row, by which the next two tell rows apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import contamination, jobs, languages, mixing, near_duplicates, secret_scan, texts
from cardwatch.storage import new_work_dir

ROW = "_row"
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_a_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is clear, with `lang` as found, and a key for each row."""
    found = docs.withColumn("_found", languages.language(F.col("text"), languages.fit(docs)))
    return found.where("_found.accepted").withColumn("lang", F.col("_found.lang")).drop("_found").withColumn(ROW, F.monotonically_increasing_id())


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group: the one with the smallest id, or without an id if none has one."""
    groups = near_duplicates.near_duplicates(docs, key=ROW).join(docs.select(ROW, "doc_id"), ROW)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select(f"first.{ROW}")
    return docs.join(kept, ROW, "left_semi").select(*docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, without the key for each row."""
    leaks = contamination.leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), key=ROW)
    return docs.join(leaks.select(ROW).distinct(), ROW, "left_anti").drop(ROW)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets in their texts blotted out."""
    clean = secret_scan.scan(docs).withColumn("text", secret_scan.redacted(F.col("text"), F.col("secrets")))
    return clean.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"])).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the mix takes, with how often."""
    mixed = mixing.mix(docs, texts.n_words(F.col("text")), jobs.SOURCE_WEIGHTS)
    return mixed.where("copies > 0").select(*docs.columns, "copies")


STAGES: list[tuple[str, Stage]] = [
    ("language", in_a_known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark items", without_benchmark_items),
    ("secrets", without_secrets),
    ("mix", mixed_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each is written to the shared folder and read again."""
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
