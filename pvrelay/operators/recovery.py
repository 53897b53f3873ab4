"""After an outage: where the command topic went wrong, what mends it, and what state it still holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvrelay.config import DEFAULT_MICROS_PER_BLOCK, DEFAULT_OFFSETS_PER_BLOCK
from pvrelay.functions import (
    alarm_from_value,
    channel_from_key,
    channel_of,
    command_key,
    command_value,
    is_epics,
)
from pvrelay.operators.compaction import compact_command_log, latest_per_key
from pvrelay.operators.scan import offset_block, scan_before, time_block

LOG_ORDER = ["src_timestamp", "src_partition", "src_offset"]


def _numbered(log: DataFrame, order: list[str], block: Column) -> DataFrame:
    """``log`` with ``position``: the place of each row among the rows of its key, from 1."""
    counted = scan_before(
        log.withColumn("_one", F.lit(1).cast("long")), ["key"], order, block, "_one", "_before", how="sum"
    )
    position = (F.coalesce("_before", F.lit(0)) + 1).cast("long")
    return counted.withColumn("position", position).drop("_one", "_before")


def compare_command_sequences(
    expected: DataFrame,
    archived: DataFrame,
    offsets_per_block: int = DEFAULT_OFFSETS_PER_BLOCK,
    micros_per_block: int = DEFAULT_MICROS_PER_BLOCK,
) -> DataFrame:
    """Keys whose archived commands differ from the expected ones, at the first place they do.

    ``expected`` holds commands with their source positions, ``archived`` a command log with one row
    per record.  Both are numbered within each key and joined place by place, so even the whole
    history of one busy key is spread over many tasks.  Both are read more than once.

    Columns: key, position, divergence (``missing``: the archived commands have ended, ``extra``: the
    expected ones have, ``different``), expected_value, src_partition, src_offset, archived_value,
    archived_partition, archived_offset, expected_count, archived_count.
    """
    wanted = _numbered(expected.select("key", "value", *LOG_ORDER), LOG_ORDER, time_block("src_timestamp", micros_per_block))
    found = _numbered(archived.select("key", "value", "offset", "partition"), ["offset", "partition"],
                      offset_block("offset", offsets_per_block))
    sides = wanted.select(
        "key", "position", F.col("value").alias("expected_value"), "src_partition", "src_offset"
    ).join(
        found.select("key", "position", F.col("value").alias("archived_value"),
                     F.col("partition").alias("archived_partition"), F.col("offset").alias("archived_offset")),
        ["key", "position"],
        "full_outer",
    )
    divergence = (
        F.when(F.col("archived_offset").isNull(), "missing")
        .when(F.col("src_offset").isNull(), "extra")
        .when(~F.col("expected_value").eqNullSafe(F.col("archived_value")), "different")
    )
    place = ["position", "divergence", "expected_value", "src_partition", "src_offset",
             "archived_value", "archived_partition", "archived_offset"]
    first = F.min_by(F.struct(*place), F.when(F.col("divergence").isNotNull(), F.col("position")))
    return (
        sides.withColumn("divergence", divergence)
        .groupBy("key")
        .agg(first.alias("first"), F.count("src_offset").alias("expected_count"),
             F.count("archived_offset").alias("archived_count"))
        .filter(F.col("first").isNotNull())
        .select("key", "first.*", "expected_count", "archived_count")
    )


def needed_commands(registrations: DataFrame) -> DataFrame:
    """The live commands that the current EPICS registrations ask for: key, value, source position.

    Of several alarms with one channel, the one registered last (in log order) holds it.
    """
    slim = registrations.filter(F.col("alarm").isNotNull()).select(
        "alarm", *LOG_ORDER, is_epics().alias("epics"), channel_of().alias("channel")
    )
    current = latest_per_key(slim, ["alarm"], ["src_offset", "src_partition"], ["epics", "channel", "src_timestamp"])
    held = latest_per_key(current.filter("epics"), ["channel"], LOG_ORDER, ["alarm"])
    return held.select(
        command_key("channel").alias("key"), command_value("alarm", F.lit(False)).alias("value"), *LOG_ORDER
    )


def repair_commands(registrations: DataFrame, command_log: DataFrame) -> DataFrame:
    """The commands that make the live keys of ``command_log`` those that registrations need.

    Columns: key, value (NULL unsubscribes), reason (``missing``, ``stale`` or ``orphaned``) and the
    source position of the registration behind it.  Keys of any other form belong to other writers
    and stay.  Appended to the log, the commands leave nothing to repair.
    """
    live = compact_command_log(command_log).filter(channel_from_key().isNotNull())
    both = needed_commands(registrations).join(
        live.select("key", F.col("value").alias("live_value")), "key", "full_outer"
    )
    reason = (
        F.when(F.col("value").isNull(), "orphaned")
        .when(F.col("live_value").isNull(), "missing")
        .when(F.col("value") != F.col("live_value"), "stale")
    )
    return both.withColumn("reason", reason).filter(F.col("reason").isNotNull()).drop("live_value")


def channels_from_commands(command_log: DataFrame) -> DataFrame:
    """Each alarm's last channel (alarm, pv) as its subscribe commands tell it.

    The inverse of the translation's formatting: names are cut out of the text as they were put in.
    Deletes change nothing, since a deleted alarm keeps its channel; commands of any other form come
    from other writers and are skipped.
    """
    read = command_log.select(
        alarm_from_value().alias("alarm"), channel_from_key().alias("pv"), "offset", "partition"
    ).filter(F.col("alarm").isNotNull() & F.col("pv").isNotNull())
    return latest_per_key(read, ["alarm"], ["offset", "partition"], ["pv"]).select("alarm", "pv")
