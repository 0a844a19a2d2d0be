"""Cleaning of a document table for language-model training, stage by stage.

Each stage takes the documents that the one before it kept and returns what it
keeps, with the same columns; the last one returns their encoded texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admart.llm import decontamination, jaccard_join, pieces, secrets, toxicity
from admart.llm.text import unused
from admart.sources.tables import table_path, warehouse_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.5 for toxicity; the network learns from the labels table."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    model = toxicity.fit_on(docs, labels)
    (score,) = unused(docs, "_toxicity")
    return toxicity.with_scores(docs, model, score=score).where(F.col(score) < 0.5).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest doc_id; all empty documents stay."""
    row, same = unused(docs, "_row", "_key")
    rows = docs.withColumn(row, F.struct(F.col("doc_id"), F.xxhash64("text").alias("h")))
    groups = jaccard_join.near_duplicates(rows, row)
    first = groups.where((F.col(row).eqNullSafe(F.col("component_id"))) & (F.col("n_shingles") > 0)).select(F.xxhash64(row).alias(same)).distinct()
    has_words = F.coalesce(F.col("text").rlike("[^\\x20\\x09-\\x0D]"), F.lit(False))
    kept = rows.where(has_words).withColumn(same, F.xxhash64(row)).join(first, same, "left_semi").dropDuplicates([same])
    return kept.select(*docs.columns).union(docs.where(~has_words))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark item in them."""
    (row,) = unused(docs, "_row")
    rows = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    leaks = decontamination.find_leaks(rows, spark.read.parquet(table_path(sf_dir, "benchmark")), row)
    return rows.join(leaks.select(row).distinct(), row, "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with keys, tokens and passwords masked."""
    return secrets.mask_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's key and source with its piece ids and the runners-up of its segmentation."""
    return pieces.encode(docs.select("doc_id", "lang", "source", "text"), pieces.default_model()).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_leaks),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; what each keeps is written to the shared folder and read again."""
    folder = warehouse_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
