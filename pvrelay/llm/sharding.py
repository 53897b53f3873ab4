"""Shards by jump consistent hashing, in DataFrame expressions alone.

A key jumps from shard to shard as shards are appended one by one: with b + 1 shards in place, its
next jump is to shard floor((b + 1) / r) for a random r in (0, 1].  Its shard is where it stands
before it would jump past the last one.  No ring or table is stored, and one more shard takes from
each other shard only what it must.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvrelay.config import written_copy

# A key of n shards jumps about ln(n) times; more than this many jumps never happen in practice.
_MOST_JUMPS = 128


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards - 1``, of a stable key.

    Each jump's random number is a hash of the key and the jump's number, since ANSI arithmetic
    has no wrapping multiplication.  A null key has a shard of its own like any other key.
    """

    def jump(state: Column, step: Column) -> Column:
        share = (F.shiftrightunsigned(F.xxhash64(key, step), 33) + 1) / F.lit(float(1 << 31))
        target = F.floor((state["next"] + 1) / share)
        return F.when(
            state["next"] < shards,
            F.struct(state["next"].alias("shard"), target.alias("next")),
        ).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    steps = F.sequence(F.lit(1), F.lit(min(shards, _MOST_JUMPS)))
    return F.aggregate(steps, start, jump, lambda s: s["shard"]).cast("int")


def assign_shards(
    df: DataFrame,
    shards: int,
    key_col: str = "doc_id",
    text_col: str = "text",
    rows_per_block: int = 1 << 20,
) -> DataFrame:
    """Per row: ``key, size, text_crc32, shard, slot, grown_shard``.

    ``size`` is the text's UTF-8 length plus 8 bytes; ``slot`` numbers a shard's rows from 0
    without gaps; ``grown_shard`` is the shard once there is one more.  A null text has no bytes
    (size 8, checksum 0).  Rows with equal or null keys share a shard and have slots of their own.
    Other columns are ignored; an empty table gives an empty result.

    Slots need no shard in one task: rows are numbered within blocks of the slim written table,
    and only the blocks' counts are summed up per shard.
    """
    key = F.col(key_col)
    slim = df.select(
        key.alias("key"),
        (F.coalesce(F.octet_length(text_col), F.lit(0)) + 8).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col(text_col).cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
        jump_shard(key, shards).alias("shard"),
        jump_shard(key, shards + 1).alias("grown_shard"),
        F.monotonically_increasing_id().alias("row"),
    )
    slim = written_copy(slim, "sharding").withColumn("block", F.floor(F.col("row") / rows_per_block))
    counts = slim.groupBy("shard", "block").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    in_block = Window.partitionBy("shard", "block").orderBy("row")
    return (
        slim.withColumn("place", F.row_number().over(in_block) - 1)
        .join(offsets, ["shard", "block"])
        .select(
            F.col("key").alias(key_col),
            "size",
            "text_crc32",
            "shard",
            (F.col("offset") + F.col("place")).cast("long").alias("slot"),
            "grown_shard",
        )
    )
