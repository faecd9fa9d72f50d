"""Prepare a training corpus: from raw documents to the tokens of clean, distinct ones.

Each stage takes (spark, docs, folder) and works on all documents that the stages before it
kept. Every stage but the last returns the columns of the documents table.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlake.llm import bpe, contamination, language, near_duplicates, personal_data
from beatlake.llm.tables import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text, and those whose most likely language is less likely than not."""
    judged = language.with_language(docs, language.fit_language_model(docs), predicted="predicted_language", score="language_score")
    return judged.where((F.col("predicted_language") != language.UNDETERMINED) & (F.col("language_score") >= 0.5)).select(*docs.columns)


def with_key(docs: DataFrame) -> DataFrame:
    """Add `document_key`: the id, or for documents without one a number from 2^62 on that their text gives."""
    from_text = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    return docs.withColumn("document_key", F.coalesce(F.col("doc_id").cast("bigint"), from_text))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-copies, once.

    One without an id stays only if no near-copy has an id, and once for each group.
    """
    keyed = with_key(docs)
    kept = near_duplicates.near_duplicates(keyed, "document_key").where("kept").select("document_key").distinct()
    return keyed.join(kept, "document_key", "left_semi").dropDuplicates(["document_key"]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items, with or without an id."""
    keyed = with_key(docs)
    judged = contamination.contaminated_documents(keyed, spark.read.parquet(f"{folder}/benchmark.parquet"), key="document_key")
    return keyed.join(stored(judged.where("contaminated").select("document_key").distinct()), "document_key", "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    clean = personal_data.with_personal_data(docs, personal_data.fit_field(docs), spans="personal_data", redacted="text")
    return clean.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, their number, and the text that they decode to."""
    coded = bpe.with_tokens(docs.select("doc_id", "text", "lang", "source"), Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return coded.select("doc_id", "lang", "source", F.size("token_ids").cast("bigint").alias("n_tokens"), "token_ids", "decoded_text")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("contamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each one's result is stored for the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
