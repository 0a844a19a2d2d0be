"""Queries over the text tables: each reads its table under ``root`` and runs one operator on all of it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admart.llm import (
    class_model,
    decontamination,
    fill_in_middle,
    jaccard_join,
    manifest,
    near_vectors,
    pieces,
    secrets,
    sharding,
    token_files,
    toxicity,
    url_filter,
    warc,
)
from admart.sources.tables import table_path, warehouse_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents, with their score and place."""
    return decontamination.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels of four fifths of them.

    Documents whose key has a CRC-32 divisible by 5 are held out: their labels
    are not read, so they show how well the score does on new texts.
    """
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.fit_on(docs, _table(spark, root, "labels").where(~held_out))
    return toxicity.with_scores(docs.select("doc_id", "text"), model, score="score").select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return jaccard_join.near_duplicates(_table(spark, root, "documents"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Keys, tokens and passwords in documents."""
    return secrets.find_secrets(_table(spark, root, "documents"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page may be used, by a short list of blocked and allowed sites."""
    rules = spark.sql(
        "SELECT * FROM VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), "
        "('block', 'example.com', '/de/'), ('allow', 'org', '/fr/') AS rules(verdict, host, path)"
    )
    return url_filter.judge(_table(spark, root, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt into 24 shards at random, with row counts at most one apart.

    Sizes and checksums are those of the texts as they lie in their shards.
    """
    text = F.coalesce("text", F.lit(""))
    return sharding.shuffle_into_shards(_table(spark, root, "documents").select("doc_id", "text"), 24).select(
        "doc_id", (F.octet_length(text).cast("long") + 8).alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The four best segmentations of every document, and whether decoding gives the text back."""
    model = pieces.default_model()
    encoded = pieces.encode(_table(spark, root, "documents").select("doc_id", "text"), model)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return pieces.decode(encoded, model).select("doc_id", F.size("ids").alias("n_ids"), "score", "others", "ids", same.alias("same_text"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """What the archives of all pages hold, read back through their index."""
    pages, folder = _table(spark, root, "pages"), warehouse_dir(spark, "archives")
    index = warc.build_index(warc.write(pages, folder), folder)
    number = lambda c: F.regexp_extract(c, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")
    return warc.look_up(pages, index, folder).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )


def document_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Place, number and checksum of every document's token ids, as the token files hold them."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        tokenizer = file.read()
    folder, size = warehouse_dir(spark, "tokens"), token_files.id_bytes(tokenizer)
    places = token_files.write(_table(spark, root, "documents"), folder, tokenizer, end_id=2)
    found = token_files.look_up(places, token_files.build_index(places, folder), folder, size, checksums=True)
    return found.select("doc_id", "start", "n_tokens", "ids_crc32")


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings within each label."""
    return near_vectors.near_duplicate_vectors(_table(spark, root, "embeddings"))


def document_middles(spark: SparkSession, root: str) -> DataFrame:
    """Every document cut between lines and rearranged, with checksums of the result and of the text rebuilt from it."""
    found = fill_in_middle.rearrange(_table(spark, root, "documents"))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(fill_in_middle.restored(), 256).alias("restored_sha256"),
    )


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """The log probability of every document under a class model and under word frequencies alone.

    Documents whose key has a CRC-32 of 2 modulo 7 are held out of training.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    found = class_model.score_texts(_table(spark, root, "documents").select("doc_id", "text", (~held_out).alias("trained")), "trained")
    return found.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The hash tree of all documents by language, and whether each row still leads to its root.

    One row in seven is checked with a wrong character count, which has to show.
    """
    docs = _table(spark, root, "documents")
    leaf = lambda n_chars: manifest.row_hash("doc_id", "source", "lang", n_chars, "text")
    altered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.lit(False))
    hashed = docs.select("doc_id", "lang", leaf("n_chars").alias("leaf"), F.when(altered, leaf(F.col("n_chars").cast("long") + 1)).alias("altered"))
    found = manifest.with_proofs(hashed).withColumn("folded_root", manifest.folded(F.coalesce("altered", "leaf")))
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(manifest.siblings(), 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
