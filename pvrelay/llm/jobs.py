"""Corpus jobs: each takes (spark, tables_dir) and returns its whole result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pvrelay.llm import (
    byte_bpe,
    context_mixing,
    decontamination,
    html_text,
    infilling,
    language_id,
    ngram_join,
    sharding,
    token_counts,
    toxicity,
    vector_search,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Stable fold of a document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that benchmark passages of ten words or more cover."""
    found = decontamination.find_contamination(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact token counts, with the longest prefix that fits a context of 1,024 tokens."""
    counted = token_counts.count_tokens(
        _table(spark, tables_dir, "documents"), byte_bpe.default_tokenizer_path(), budget=1024
    )
    return counted.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"), "budget_chars"
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return vector_search.nearest_by_inner_product(_table(spark, tables_dir, "embeddings"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of 24, and the one it has once there are 25."""
    placed = sharding.assign_shards(_table(spark, tables_dir, "documents"), shards=24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out to measure it."""
    docs = _table(spark, tables_dir, "documents")
    model = toxicity.fit_toxicity_model(docs, _table(spark, tables_dir, "labels").filter(_fold(5) != 0))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of the labels is held out to measure it."""
    docs = _table(spark, tables_dir, "documents")
    model = language_id.fit_language_model(docs.filter(_fold(4) != 2))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "rejected")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every archived page."""
    text = html_text.extract_main_text(_table(spark, tables_dir, "pages"))
    return text.withColumn("n_chars", F.length("text").cast("long"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    path = byte_bpe.default_tokenizer_path()
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = byte_bpe.decode_tokens(byte_bpe.encode_texts(docs, path).drop("text"), path)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by near-equal sets of three-word shingles (Jaccard 0.9 or more)."""
    docs = _table(spark, tables_dir, "documents")
    return ngram_join.link_documents(docs, shingle_words=3, percent=90)


def infilling_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, and the text that it restores to."""
    docs = _table(spark, tables_dir, "documents")
    made = infilling.restore_texts(infilling.make_examples(docs, seed=7))
    return made.select(
        "doc_id",
        F.col("n_lines").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("example", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"),
    )


def document_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability under a model of nine tenths of them."""
    docs = _table(spark, tables_dir, "documents")
    scored = context_mixing.score_texts(docs, train=_fold(10) != 0)
    return scored.select("doc_id", (_fold(10) == 0).alias("held_out"), *scored.columns[1:])
