"""Prepare a corpus for training: language identification, line dedup, near-dedup, secret masking, packing.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder) with the rows that the step before it
kept, and all but the last return a table with the columns of ``documents``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.language import UNKNOWN, identify_languages, learn_languages
from tessera.llm.line_dedup import drop_repeated_lines
from tessera.llm.packing import pack_documents
from tessera.llm.secrets import mask_secrets
from tessera.llm.simhash import drop_near_duplicates
from tessera.session import scratch_path
from tessera.sources.tables import read_table


def _measured(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of ``documents``, with the length of the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are text in some language, told by the corpus' own labels where it has any; those without any
    letters, null and empty ones among them, go."""
    found = identify_languages(docs, learn_languages(docs))
    return found.where((F.col("lang_pred") != UNKNOWN) | F.col("has_letters")).select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document, without the lines that 10 or more documents share."""
    return _measured(drop_repeated_lines(docs, min_docs=10), docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: 3-word shingles, fingerprints at most 2 bits apart."""
    return drop_near_duplicates(docs, shingle=3, radius=2)


def hide_credentials(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document, with secrets masked."""
    return _measured(mask_secrets(docs), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line dedup", drop_boilerplate),
    ("near-dedup", keep_one_of_each),
    ("secret masking", hide_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``. What a stage returns is written to the session's shared
    checkpoint folder and read again, so a lost executor costs no more than the running stage."""
    out = scratch_path(spark, f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
