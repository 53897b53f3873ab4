"""A bounded sample of labelled texts to train on, chosen by hashes before any text is moved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def text_hash(text: str | Column = "text") -> Column:
    """The hash by which texts are chosen; copies of a text share it."""
    return F.xxhash64(text)


def training_texts(docs: DataFrame, labelled: DataFrame, per_label: int, text_col: str = "text") -> DataFrame:
    """At most ``per_label`` distinct texts of each label, those with the smallest hash: label, hash, text.

    ``labelled`` (hash, label) tells the labels of texts by :func:`text_hash`.  Only hashes are
    shuffled to choose from; the chosen ones, whose number is bounded, are broadcast, and each task
    hands on one copy of the texts it finds.  Copies count once, so they cannot crowd out others.
    """
    by_hash = Window.partitionBy("label").orderBy("hash")
    chosen = (
        labelled.select("hash", "label")
        .distinct()
        .withColumn("place", F.row_number().over(by_hash))
        .filter(F.col("place") <= per_label)
        .drop("place")
    )
    texts = docs.select(F.col(text_col).alias("text"), text_hash(text_col).alias("hash")).filter("text IS NOT NULL")
    found = texts.join(F.broadcast(chosen), "hash")
    return found.groupBy("label", "hash").agg(F.min("text").alias("text"))
