"""Prepare a document table for training: filter, deduplicate, decontaminate and tokenise it.

Each stage reads what the one before it wrote, so a failed run can be followed up from its last
whole stage, and returns documents with their columns unchanged; the last adds the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvrelay.config import written_copy
from pvrelay.llm import byte_bpe, decontamination, language_id, ngram_join, toxicity


def _keyed(docs: DataFrame) -> DataFrame:
    """Texts under a key of their own: filters judge by text alone, whatever ids the rows have."""
    return docs.select(F.md5("text").alias("key"), "text")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` less those whose text has its key among ``rejected``; a null text has a null key."""
    gone = written_copy(rejected.select(F.col("key").alias("gone")).distinct(), "pipeline")
    return docs.join(gone, F.md5("text").eqNullSafe(F.col("gone")), "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter or unlike every known language."""
    model = language_id.fit_language_model(docs)
    found = language_id.identify_languages(_keyed(docs), model, id_col="key")
    return _without(docs, found.filter("rejected"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model trained on the labelled ones finds toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.fit_toxicity_model(docs, labels)
    scored = toxicity.score_toxicity(_keyed(docs), model, id_col="key")
    return _without(docs, scored.filter("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-equal texts: the one with the smallest doc_id.

    Among rows that share this doc_id one stays; a null doc_id counts as larger than any other.
    """
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row"))
    rows = written_copy(rows, "pipeline")
    place = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("doc_id"), "row")
    groups = ngram_join.link_documents(
        rows.select(place.alias("place"), "doc.text"), id_col="place", shingle_words=5, percent=80
    )
    gone = written_copy(groups.filter("place <> component_id").select("place.row"), "pipeline")
    return rows.join(gone, "row", "left_anti").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontamination.find_contamination(_keyed(docs), benchmark, id_col="key")
    return _without(docs, found.filter("n_hit > 0"))


def encode_and_check(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's token ids, and whether they decode to exactly its text."""
    path = byte_bpe.default_tokenizer_path()
    coded = byte_bpe.decode_tokens(byte_bpe.encode_texts(docs, path), path)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return coded.withColumn("round_trip", same).drop("decoded")


STAGES = [
    ("language identification", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("tokenisation", encode_and_check),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written_copy(stage(spark, docs, sf_dir), "pipeline")
    return docs
