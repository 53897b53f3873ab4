"""Streaming monitors: running outcome counts and the live command table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvrelay.operators.compaction import latest_per_key
from pvrelay.sources import command_topic, versioned
from pvrelay.streaming.translate import stream_outcomes


def outcome_counts(registrations: DataFrame) -> DataFrame:
    """Running records per (src_partition, outcome); per-alarm state and counts are both kept in
    the checkpoint.  Use with output mode ``complete`` or ``update``."""
    return (
        stream_outcomes(registrations)
        .groupBy("src_partition", "outcome")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def latest_commands(command_log: DataFrame) -> DataFrame:
    """Per key, the record with the greatest (offset, partition) seen so far, value possibly NULL.

    A streaming aggregate: the state store keeps one row per key, and a record arriving after a
    later one for the same key does not replace it.  Use with output mode ``update``.
    """
    latest = F.max_by(
        F.struct("value", "partition", "offset"), F.struct("offset", "partition")
    )
    return command_log.groupBy("key").agg(latest.alias("l")).select(
        "key", "l.value", "l.partition", "l.offset"
    )


LIVE_SCHEMA = "key string, value string, partition int, offset bigint"


def live_changes_sink(root: str):
    """Sink for update-mode batches of :func:`latest_commands`: append each batch's changed keys.

    A micro-batch writes only the keys it changed, deletes included (NULL value), to
    ``<root>/changes/batch=<id>``; a retried batch overwrites its own folder.  The cost of a
    batch is the size of its change, not of the table.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.select("key", "value", "partition", "offset").write.mode("overwrite").parquet(
            command_topic.batch_folder(f"{root}/changes", batch_id)
        )

    return sink


def read_live_table(spark, root: str) -> DataFrame:
    """The maintained live table: per key its latest change, keys whose latest is a delete
    removed.  Starts from the newest snapshot, if any, and applies the changes after it."""
    changes = spark.read.schema(LIVE_SCHEMA + ", batch long").parquet(f"{root}/changes")
    snapshots = versioned.committed_versions(spark, f"{root}/snapshots")
    if snapshots:
        base = versioned.read_latest(spark, f"{root}/snapshots", LIVE_SCHEMA)
        changes = changes.filter(F.col("batch") > snapshots[-1]).drop("batch").unionByName(base)
    else:
        changes = changes.drop("batch")
    latest = latest_per_key(changes, ["key"], ["offset", "partition"], ["value"])
    return latest.filter(F.col("value").isNotNull()).select("key", "value", "partition", "offset")


def snapshot_live_table(spark, root: str, upto_batch: int) -> None:
    """Fold all changes up to ``upto_batch`` into a snapshot, so reads stay short."""
    changes = spark.read.schema(LIVE_SCHEMA + ", batch long").parquet(f"{root}/changes")
    upto = changes.filter(F.col("batch") <= upto_batch).drop("batch")
    latest = latest_per_key(upto, ["key"], ["offset", "partition"], ["value"])
    versioned.write_version(
        latest.filter(F.col("value").isNotNull()).select("key", "value", "partition", "offset"),
        f"{root}/snapshots",
        upto_batch,
    )
