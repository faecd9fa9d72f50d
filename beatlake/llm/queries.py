"""Queries that apply the corpus operators to whole tables of a folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlake.llm import archives, bpe, contamination, language, near_duplicates, neighbours, personal_data, quality, repeated_bytes, similar_passages, url_rules
from beatlake.llm.tables import new_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's tokens, and the digest of what they decode to."""
    vocabulary = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = bpe.with_tokens(_table(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, by a model that has not seen the quarter of them marked as held out."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language.fit_language_model(documents.where(~held_out))
    return language.with_language(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of each document (toxic, poor, good) and whether it is more likely good than not."""
    labels = _table(spark, folder, "labels")
    grade = F.when(F.col("toxic") == 1, quality.TOXIC).when(F.col("quality") == 0, quality.POOR).when(F.col("quality") == 1, quality.GOOD)
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    graded = quality.with_grades(documents, quality.fit_grades(documents, labels.withColumn("grade", grade)))
    tail = F.col("tail_probabilities")
    return graded.select("doc_id", "expected_grade", tail[0].alias("p_not_toxic"), tail[1].alias("p_good"), (tail[1] >= 0.5).alias("kept"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-copies of each document, and the one of each group to keep."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat benchmark passages, and the items that they come from."""
    found = contamination.contaminated_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts and digest of pattern matches, and all spans."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.with_personal_data(documents, personal_data.fit_field(documents))
    base = F.filter("personal_data", lambda s: s["pattern"])

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("personal_data")).alias("spans"))


#: Rules that judge pages before any mined one.
PAGE_RULES = [
    url_rules.Rule("org", "/", url_rules.ALLOW),
    url_rules.Rule("example.org", "/es/", url_rules.BLOCK),
    url_rules.Rule("example.org", "/en/1", url_rules.BLOCK),
    url_rules.Rule("com", "/fr/", url_rules.ALLOW),
    url_rules.Rule("com", "/de/", url_rules.BLOCK),
]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by given rules or by what these teach about other URLs."""
    judged = url_rules.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), PAGE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, among all others."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def unrepeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document that repeat earlier ones, and the digest of the rest."""
    left = repeated_bytes.without_repeated_bytes(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of fifty words or more that are similar to an earlier one, with the document that holds that."""
    return similar_passages.similar_passages(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What web archives of all pages hold of each: size and digest of its payload, and the page that stores it if that is another."""
    index = archives.write_archives(_table(spark, folder, "pages"), new_folder(spark))
    records = archives.read_records(index)
    return records.select(F.col("id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("bigint").alias("refers_to"))
