"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps; its result
is written as Parquet in the session's shared checkpoint folder and read again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvane.llm.contamination import without_items
from tickvane.llm.language import keep_identified, train_language_model
from tickvane.llm.mixing import mix_sources
from tickvane.llm.near_texts import near_texts
from tickvane.llm.secret_scan import redact_secrets
from tickvane.llm.storage import stored
from tickvane.session import read_table


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents whose language can't be told: without letters, or too unlike any."""
    return keep_identified(docs, train_language_model(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    copies = near_texts(docs).where("not kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    return without_items(docs, read_table(spark, tables_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces secrets in the texts; all documents stay."""
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or drops documents so that all sources weigh the same, in random order."""
    return mix_sources(docs)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark items", drop_benchmark_items),
    ("secrets", hide_secrets),
    ("mixture", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
