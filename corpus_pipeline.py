"""Turns a table of documents into training tokens, stage by stage.

Toxic documents go, lines that many documents share go, one document of each group of near
duplicates stays, the sources are mixed to target weights, and the texts are encoded and decoded. Every stage
takes (spark, docs, folder), where ``folder`` holds the tables that models learn from, and works on
all that the one before has kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.llm import bpe, line_dedup, mixing, simhash, toxicity
from cobasket.llm.queries import VOCABULARY
from cobasket.runtime import stage
from cobasket.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the toxicity model scores below a half."""
    model = toxicity.train(docs, read_table(spark, folder, "labels", ["doc_id", "toxic"]))
    scored = docs.withColumn("__score", toxicity.toxicity_score(docs, model))
    return scored.where("__score < 0.5").drop("__score")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that many documents share; n_chars follows the text. Documents of such lines alone end up empty."""
    kept = line_dedup.drop_shared_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
    return kept.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or sample documents so that the sources have their target shares."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace each text by its packed token ids and ``decoded``, the text that they give back.

    TOKENIZER_DIR names the folder of the vocabulary.
    """
    encoded = bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long")).drop("text")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token encoding and decoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``, each written before the next one starts."""
    docs = read_table(spark, folder, "documents")
    for _, step in STAGES[:-1]:
        docs = stage(step(spark, docs, folder), "corpus")
    return STAGES[-1][1](spark, docs, folder)
