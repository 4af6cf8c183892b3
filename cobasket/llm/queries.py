"""The corpus operators applied to a folder of tables, each with its results in digest form.

Every function takes the session and the folder that holds ``documents``, ``labels`` and
``embeddings`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.llm import (
    bpe,
    embedding_dedup,
    lexical_search,
    line_dedup,
    lm_scoring,
    mixing,
    quality_classifier,
    quality_rules,
    secret_scan,
    sharding,
    simhash,
    toxicity,
)
from cobasket.llm.common import held_out
from cobasket.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
RANKS = "byte_bpe_50k.tiktoken"
SHARDS = 16


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, by a model trained on the labelled ones."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    scored = toxicity.score_toxicity(docs, read_table(spark, folder, "labels", ["doc_id", "toxic"]))
    return scored.select("doc_id", "held_out", "score", "predicted")


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once lines that several documents share are dropped."""
    docs = line_dedup.drop_shared_lines(read_table(spark, folder, "documents", ["doc_id", "text"]))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each document in 16 shards of nearly equal bytes."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "source", "lang"])
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    return sharding.shard_documents(docs.withColumn("text_crc32", crc), shards=SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents", ["doc_id", "text"]))
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of all sources."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents", ["doc_id", "text", "source"]))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules measure in each document, and their verdict."""
    judged = quality_rules.apply_rules(read_table(spark, folder, "documents", ["doc_id", "text"]))
    return judged.drop("text", "broken_rule")


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each embedding."""
    return embedding_dedup.link_embeddings(read_table(spark, folder, "embeddings", ["vec_id", "embedding", "label"]))


def target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document resembles those labelled good and not toxic."""
    good = read_table(spark, folder, "labels").where("quality = 1 and toxic = 0").where(~held_out())
    scored = lm_scoring.score_documents(read_table(spark, folder, "documents", ["doc_id", "text"]), good)
    return scored.withColumn("held_out", held_out()).drop("text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is, by a model trained on the labelled ones."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    scored = quality_classifier.score_quality(docs, read_table(spark, folder, "labels", ["doc_id", "quality"]))
    return scored.drop("statistics")


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's tokens and of the text that they give back."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return _digests(bpe.encode_documents(read_table(spark, folder, "documents", ["doc_id", "text"]), path))


def _digests(encoded: DataFrame) -> DataFrame:
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that share most with each benchmark item."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return lexical_search.rank_documents(docs, read_table(spark, folder, "benchmark", ["item_id", "text"]))


def secret_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many secrets of each form a document holds, and where they and random strings are."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS)
    docs = secret_scan.scan_documents(read_table(spark, folder, "documents", ["doc_id", "text"]), path)
    secrets = F.col("secrets")

    def count(kind: str) -> Column:
        return F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    by_form = listed(F.filter(secrets, lambda s: s["kind"] != "random"))
    return docs.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(by_form.cast("binary"), 256).alias("base_sha256"),
        listed(secrets).alias("spans"),
    )
