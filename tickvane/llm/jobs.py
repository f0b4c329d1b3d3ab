"""Jobs over a folder of tables, each a thin layer over one operator of this subpackage.

Every job takes ``(spark, tables_dir)``, reads whole tables and returns one row per row of
its table unless it says otherwise. Digests stand for texts that would be too large to list.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvane.llm import warc
from tickvane.llm.contamination import contaminated
from tickvane.llm.language import predict_language, train_language_model
from tickvane.llm.mixing import mix_sources
from tickvane.llm.near_texts import near_texts
from tickvane.llm.near_vectors import near_vectors
from tickvane.llm.repeated_bytes import repeated_bytes
from tickvane.llm.repeated_words import repeated_words
from tickvane.llm.secret_scan import secret_spans
from tickvane.llm.token_counts import token_steps
from tickvane.session import new_output_dir, read_table


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings linked at a cosine of 0.95, to keep one vector of each group."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"), cosine=0.95)


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents linked at a shingle similarity of 0.75, to keep one of each group."""
    return near_texts(read_table(spark, tables_dir, "documents"), shingle_words=5, percent=75)


def repeated_byte_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without 100-byte strings that occur earlier."""
    found = repeated_bytes(read_table(spark, tables_dir, "documents"), length=100)
    return found.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_word_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without 13-word sequences that an earlier one has."""
    found = repeated_words(read_table(spark, tables_dir, "documents"), window=13)
    return found.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: numbers by kind, all spans, and a digest of those found by pattern."""
    documents = read_table(spark, tables_dir, "documents")
    found = documents.select("doc_id", secret_spans(F.col("text")).alias("found"))

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    by_pattern = F.filter("found", lambda s: s["kind"] != "novel")
    return found.select(
        "doc_id",
        *map(number, ["assign", "access", "hex"]),
        F.sha2(joined(by_pattern), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each document and benchmark item that it holds, verbatim or paraphrased."""
    return contaminated(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; the rest is held out."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_language_model(documents.where(~held_out))
    found = documents.select(
        "doc_id", held_out.alias("held_out"), predict_language(F.col("text"), model).alias("found")
    )
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents in random order, repeated or dropped so that all sources weigh the same."""
    return mix_sources(read_table(spark, tables_dir, "documents"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages as WARC files, reads them back, and reports each record."""
    path = new_output_dir(spark, "archive")
    warc.write_archive(read_table(spark, tables_dir, "pages"), path)
    return (
        warc.read_archive(spark, path)
        .where("is_last")
        .select(
            F.col("record_id").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
        )
    )


def document_tokens(
    spark: SparkSession, tables_dir: str, tokenizers: str | None = None, limit: int = 2048
) -> DataFrame:
    """Tokens of each document, and whether they exceed a model's limit.

    ``tokenizers`` is a folder that all executors have; TOKENIZER_DIR names it by default.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_steps(read_table(spark, tables_dir, "documents"), path).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
