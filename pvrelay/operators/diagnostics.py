"""Audits of the registration archive and the command log.

Each answers one operational question (is the archive clean, where are the gaps, which channels
collide, which deletes hit another alarm's subscription) with aggregates and the blocked scans of
:mod:`pvrelay.operators.scan`; none sorts a whole key or partition in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pvrelay.config import DEFAULT_MICROS_PER_BLOCK, DEFAULT_OFFSETS_PER_BLOCK
from pvrelay.functions import channel_of, command_key, command_value, is_epics, is_tombstone
from pvrelay.functions.json_text import string_member
from pvrelay.operators.compaction import compact_command_log, latest_per_key
from pvrelay.operators.scan import offset_block, scan_before, time_block
from pvrelay.operators.translate import RECORD_ORDER, outcome_of, resolve

LOG_ORDER = ["src_timestamp", "src_partition", "src_offset"]


# Most duplicate record keys broadcast to every task (two numbers each, ~64 MB at most).
MAX_BROADCAST_KEYS = 2_000_000


def archive_duplicates(
    registrations: DataFrame, materialize=None, max_broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Records stored more than once: src_partition, src_offset, copies, conflicting.

    Two exact passes.  A slim count per (src_partition, src_offset) reads two columns and finds
    the records stored more than once.  Only their rows, picked by a semi-join, are then grouped
    by every column: copies that agree collapse into one variant, so a record conflicts when it
    has two or more.  Grouping compares NULLs as equal and lists, structs and bytes element by
    element.  The duplicate keys are counted first; up to ``max_broadcast_keys`` of them are
    broadcast, so rows stored once never cross the network, and beyond that the semi-join is a
    shuffle join.  ``materialize`` (for example a written copy) keeps the keys from being
    computed twice.
    """
    keys = ["src_partition", "src_offset"]
    copies = (
        registrations.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )
    if materialize is not None:
        copies = materialize(copies)
    dup_keys = copies.select(*keys)
    if copies.count() <= max_broadcast_keys:
        dup_keys = F.broadcast(dup_keys)
    repeated = registrations.join(dup_keys, keys, "left_semi")
    variants = (
        repeated.groupBy(*registrations.columns)
        .agg(F.lit(1).alias("one"))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("variants"))
    )
    return copies.join(variants, keys).select(
        *keys,
        F.col("copies").cast("long").alias("copies"),
        (F.col("variants") > 1).alias("conflicting"),
    )


def blocking_null_keys(registrations: DataFrame) -> DataFrame:
    """Distinct tombstones and EPICS upserts without an alarm name: they stop the translation."""
    return (
        registrations.filter(F.col("alarm").isNull() & (is_tombstone() | is_epics()))
        .select(
            "src_partition",
            "src_offset",
            "src_timestamp",
            F.when(is_tombstone(), F.lit("tombstone")).otherwise(F.lit("epics")).alias("kind"),
        )
        .dropDuplicates(["src_partition", "src_offset"])
    )


def partition_offsets(registrations: DataFrame) -> DataFrame:
    """Per input partition: offset range, distinct records, gaps and time range."""
    per_record = registrations.groupBy("src_partition", "src_offset").agg(
        F.min("src_timestamp").alias("ts")
    )
    return (
        per_record.groupBy("src_partition")
        .agg(
            F.min("src_offset").alias("first_offset"),
            F.max("src_offset").alias("last_offset"),
            F.count(F.lit(1)).alias("records"),
            F.min("ts").alias("first_timestamp"),
            F.max("ts").alias("last_timestamp"),
        )
        .select(
            "src_partition",
            "first_offset",
            "last_offset",
            "records",
            (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("gaps"),
            "first_timestamp",
            "last_timestamp",
        )
    )


def timestamp_inversions(
    registrations: DataFrame, offsets_per_block: int = DEFAULT_OFFSETS_PER_BLOCK
) -> DataFrame:
    """Records created earlier than some earlier-offset record of their partition.

    lag_us is the greatest earlier create time minus the record's own, in microseconds.  The
    running maximum is a blocked scan, so a partition is never sorted in one task.
    """
    rows = registrations.select(
        "src_partition", "src_offset", "src_timestamp", F.unix_micros("src_timestamp").alias("us")
    )
    scanned = scan_before(
        rows,
        keys=["src_partition"],
        order=["src_offset"],
        block=offset_block("src_offset", offsets_per_block),
        value="us",
        out="max_before",
        how="max",
        drop_copies=True,
    )
    return scanned.filter(F.col("max_before") > F.col("us")).select(
        "src_partition",
        "src_offset",
        "src_timestamp",
        (F.col("max_before") - F.col("us")).alias("lag_us"),
    )


def channel_changes(
    registrations: DataFrame, offsets_per_block: int = DEFAULT_OFFSETS_PER_BLOCK
) -> DataFrame:
    """EPICS upserts that move an alarm to another channel than its previous EPICS upsert's."""
    epics = (
        registrations.filter(is_epics() & F.col("alarm").isNotNull())
        .select("alarm", "src_partition", "src_offset", channel_of().alias("channel"))
    )
    scanned = scan_before(
        epics,
        keys=["alarm"],
        order=RECORD_ORDER,
        block=offset_block("src_offset", offsets_per_block),
        value="channel",
        out="old_channel",
        how="last",
        drop_copies=True,
    )
    return scanned.filter(
        F.col("old_channel").isNotNull() & (F.col("old_channel") != F.col("channel"))
    ).select(
        "alarm", "src_partition", "src_offset", "old_channel", F.col("channel").alias("new_channel")
    )


def current_epics_channels(registrations: DataFrame) -> DataFrame:
    """alarm, channel of every alarm whose current registration is an EPICS upsert.

    Only the source of each alarm's last record travels through the aggregate, not the whole
    registration.
    """
    slim = registrations.filter(F.col("alarm").isNotNull()).select(
        "alarm",
        "src_offset",
        "src_partition",
        is_epics().alias("epics"),
        channel_of().alias("channel"),
    )
    latest = latest_per_key(slim, ["alarm"], ["src_offset", "src_partition"], ["epics", "channel"])
    return latest.filter(F.col("epics")).select("alarm", "channel")


def channel_collisions(registrations: DataFrame) -> DataFrame:
    """Channels held by two or more current EPICS alarms: channel, alarms (sorted), n_alarms.

    The alarm list is the answer itself; it is as long as the number of sharing alarms.
    """
    return (
        current_epics_channels(registrations)
        .groupBy("channel")
        .agg(
            F.sort_array(F.collect_list("alarm")).alias("alarms"),
            F.count(F.lit(1)).alias("n_alarms"),
        )
        .filter(F.col("n_alarms") >= 2)
    )


def dense_rank_desc(df: DataFrame, col: str, out: str) -> DataFrame:
    """Dense rank of ``col``, descending, without moving all rows to one task.

    Only the distinct values are ranked in one task.  Their number is bounded: ``k`` distinct
    counts summing to at most ``N`` rows means ``k`` <= sqrt(2N), so for counts of records the
    ranked table stays small and is safe to broadcast.
    """
    values = df.select(col).distinct()
    ranked = values.withColumn(out, F.dense_rank().over(Window.orderBy(F.col(col).desc())))
    return df.join(F.broadcast(ranked), col)


def channel_churn(command_log: DataFrame) -> DataFrame:
    """Subscribes, unsubscribes, offset range and busyness rank per command key."""
    records = command_log.groupBy("key", "partition", "offset").agg(
        F.max(F.col("value").isNull().cast("int")).alias("is_delete")
    )
    per_key = records.groupBy("key").agg(
        F.sum(1 - F.col("is_delete")).cast("long").alias("subscribes"),
        F.sum("is_delete").cast("long").alias("unsubscribes"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
    total = per_key.withColumn("_total", F.col("subscribes") + F.col("unsubscribes"))
    return dense_rank_desc(total, "_total", "rank").select(
        "key",
        "subscribes",
        "unsubscribes",
        "first_offset",
        "last_offset",
        F.col("rank").cast("int").alias("rank"),
    )


def foreign_unsubscribes(
    registrations: DataFrame,
    offsets_per_block: int = DEFAULT_OFFSETS_PER_BLOCK,
    micros_per_block: int = DEFAULT_MICROS_PER_BLOCK,
    materialize=None,
) -> DataFrame:
    """Unsubscribes whose key was last subscribed (in log order) by a different alarm.

    Columns: src_partition, src_offset, key, deleting_alarm, owner_alarm.  Commands of a shared
    channel are scanned in log order in time blocks, so a widely shared channel is not sorted in
    one task.  The scan reads the commands twice (block summaries and rows); ``materialize``
    (DataFrame -> DataFrame), for example a written copy, computes them once.
    """
    rekeyed = resolve(registrations, offsets_per_block=offsets_per_block).filter(
        F.col("channel").isNotNull()
    )
    cmds = rekeyed.select(
        command_key("channel").alias("key"),
        "alarm",
        (F.col("kind") == "tombstone").alias("is_delete"),
        *LOG_ORDER,
    ).withColumn("subscriber", F.when(~F.col("is_delete"), F.col("alarm")))
    if materialize is not None:
        cmds = materialize(cmds)
    scanned = scan_before(
        cmds,
        keys=["key"],
        order=LOG_ORDER,
        block=time_block("src_timestamp", micros_per_block),
        value="subscriber",
        out="owner_alarm",
        how="last",
    )
    return scanned.filter(
        F.col("is_delete")
        & F.col("owner_alarm").isNotNull()
        & (F.col("owner_alarm") != F.col("alarm"))
    ).select(
        "src_partition",
        "src_offset",
        "key",
        F.col("alarm").alias("deleting_alarm"),
        "owner_alarm",
    )


def live_channels_after_translation(
    registrations: DataFrame, offsets_per_block: int = DEFAULT_OFFSETS_PER_BLOCK
) -> DataFrame:
    """The live keys after translating the changelog and compacting the commands by log order.

    Columns: key, value, channel, alarm.  The input is never compacted first: compacting
    "register, delete" leaves a lone delete that translates to nothing.
    """
    cmds = (
        resolve(registrations, offsets_per_block=offsets_per_block)
        .filter(F.col("channel").isNotNull())
        .select(
            command_key("channel").alias("key"),
            command_value("alarm", F.col("kind") == "tombstone").alias("value"),
            "channel",
            "alarm",
            *LOG_ORDER,
        )
    )
    latest = latest_per_key(cmds, ["key"], LOG_ORDER, ["value", "channel", "alarm"])
    return latest.filter(F.col("value").isNotNull()).select("key", "value", "channel", "alarm")


def orphaned_subscriptions(
    registrations: DataFrame, offsets_per_block: int = DEFAULT_OFFSETS_PER_BLOCK
) -> DataFrame:
    """Live channels after translation that no current EPICS registration needs: channel, alarm."""
    live = live_channels_after_translation(registrations, offsets_per_block)
    needed = current_epics_channels(registrations).select("channel").distinct()
    return live.join(needed, "channel", "left_anti").select("channel", "alarm")


def live_channels_in_log(command_log: DataFrame, key_topic: str = "alarm-activations") -> DataFrame:
    """Channels named by the live keys of a command log; keys that are not such JSON are skipped."""
    live = compact_command_log(command_log)
    named = live.filter(string_member("key", "topic") == key_topic)
    return named.select(string_member("key", "channel").alias("channel")).dropna().distinct()


def channel_reconciliation(command_log: DataFrame, registrations: DataFrame) -> DataFrame:
    """Channels live in the command log but not required ('extra') or required but not live
    ('missing').  Required: channels of alarms whose last record is an EPICS upsert."""
    live = live_channels_in_log(command_log).withColumn("live", F.lit(True))
    required = (
        current_epics_channels(registrations)
        .select("channel")
        .distinct()
        .withColumn("required", F.lit(True))
    )
    both = live.join(required, "channel", "full_outer")
    return both.filter(F.col("live").isNull() | F.col("required").isNull()).select(
        "channel",
        F.when(F.col("required"), F.lit("missing")).otherwise(F.lit("extra")).alias("status"),
    )


def tombstone_flags(registrations: DataFrame) -> DataFrame:
    """src_partition, src_offset, is_tombstone for every input row."""
    return registrations.select("src_partition", "src_offset", is_tombstone().alias("is_tombstone"))


def channel_projection(registrations: DataFrame) -> DataFrame:
    """src_partition, src_offset, channel (NULL unless an EPICS upsert) for every input row."""
    return registrations.select("src_partition", "src_offset", channel_of().alias("channel"))



def live_command_drift(
    command_log: DataFrame,
    registrations: DataFrame,
    offsets_per_block: int = DEFAULT_OFFSETS_PER_BLOCK,
) -> DataFrame:
    """Keys whose live value in the archived command topic differs from a fresh translation.

    Columns: key, archived_value, translated_value, status: 'missing' (live after translating the
    registrations, absent from the compacted archive), 'extra' (live in the archive only) or
    'stale' (live in both, with different values).  Keys compare exactly.
    """
    archived = compact_command_log(command_log).select(
        "key", F.col("value").alias("archived_value")
    )
    translated = live_channels_after_translation(registrations, offsets_per_block).select(
        "key", F.col("value").alias("translated_value")
    )
    both = archived.join(translated, "key", "full_outer")
    status = (
        F.when(F.col("archived_value").isNull(), F.lit("missing"))
        .when(F.col("translated_value").isNull(), F.lit("extra"))
        .when(F.col("archived_value") != F.col("translated_value"), F.lit("stale"))
    )
    return both.withColumn("status", status).filter(F.col("status").isNotNull())


def alarm_activity(
    registrations: DataFrame, offsets_per_block: int = DEFAULT_OFFSETS_PER_BLOCK
) -> DataFrame:
    """Per named alarm: how its records translated, how often it changed channel, offset range.

    Columns: alarm, src_partition, records, subscribes, unsubscribes, unmatched, ignored,
    channel_changes, channels (distinct EPICS channels), first_offset, last_offset.  Distinct
    records only; a tombstone or EPICS upsert without an alarm name raises.  One blocked scan
    resolves every record and its previous EPICS channel; one aggregate per alarm does the rest.
    """
    resolved = resolve(
        registrations,
        include_ignored=True,
        offsets_per_block=offsets_per_block,
        keep_previous=True,
    )
    named = resolved.filter(F.col("alarm").isNotNull()).withColumn("outcome", outcome_of())
    epics = F.col("kind") == "epics"
    changed = epics & F.col("previous_channel").isNotNull() & (
        F.col("previous_channel") != F.col("channel")
    )

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    return named.groupBy("alarm").agg(
        F.min("src_partition").alias("src_partition"),
        F.count(F.lit(1)).alias("records"),
        n(F.col("outcome") == "subscribe").alias("subscribes"),
        n(F.col("outcome") == "unsubscribe").alias("unsubscribes"),
        n(F.col("outcome") == "unmatched").alias("unmatched"),
        n(F.col("outcome") == "ignored").alias("ignored"),
        n(changed).alias("channel_changes"),
        F.count_distinct(F.when(epics, F.col("channel"))).alias("channels"),
        F.min("src_offset").alias("first_offset"),
        F.max("src_offset").alias("last_offset"),
    )


def subscription_spans(
    registrations: DataFrame,
    offsets_per_block: int = DEFAULT_OFFSETS_PER_BLOCK,
    micros_per_block: int = DEFAULT_MICROS_PER_BLOCK,
    materialize=None,
) -> DataFrame:
    """How long each subscription lasted: every subscribe command with the next command on its key.

    Columns: key, alarm, src_partition, src_offset, subscribed_at (the subscribe's create time),
    ended_at (create time of the next command on the key in log order, NULL while still live),
    ended_by ('unsubscribe', 'resubscribe' or NULL).  The next command is found with a blocked
    scan over the commands in reverse log order, so a busy channel is never sorted in one task.
    """
    cmds = (
        resolve(registrations, offsets_per_block=offsets_per_block)
        .filter(F.col("channel").isNotNull())
        .select(
            command_key("channel").alias("key"),
            "alarm",
            (F.col("kind") == "tombstone").alias("is_delete"),
            *LOG_ORDER,
        )
    )
    if materialize is not None:
        cmds = materialize(cmds)
    # Reverse log order: "before" in this order is "after" in log order.
    reverse = cmds.select(
        "*",
        (-F.unix_micros("src_timestamp")).alias("_rt"),
        (-F.col("src_partition")).alias("_rp"),
        (-F.col("src_offset")).alias("_ro"),
        F.struct(
            F.col("src_timestamp").alias("at"), F.col("is_delete").alias("delete")
        ).alias("_this"),
    )
    scanned = scan_before(
        reverse,
        keys=["key"],
        order=["_rt", "_rp", "_ro"],
        block=F.floor(F.col("_rt") / F.lit(micros_per_block)).cast("long"),
        value="_this",
        out="_next",
        how="last",
    )
    return scanned.filter(~F.col("is_delete")).select(
        "key",
        "alarm",
        "src_partition",
        "src_offset",
        F.col("src_timestamp").alias("subscribed_at"),
        F.col("_next.at").alias("ended_at"),
        F.when(F.col("_next").isNull(), F.lit(None).cast("string"))
        .when(F.col("_next.delete"), F.lit("unsubscribe"))
        .otherwise(F.lit("resubscribe"))
        .alias("ended_by"),
    )


def source_transitions(
    registrations: DataFrame, offsets_per_block: int = DEFAULT_OFFSETS_PER_BLOCK
) -> DataFrame:
    """Records where an alarm's source changes from its previous record.

    A record's source state is (kind, channel): kind is ``registration.source.kind`` (NULL for a
    NULL source) or 'tombstone' for a delete; channel is the EPICS channel ('null' for a NULL pv)
    or NULL.  One row per distinct record of a named alarm whose state differs from the alarm's
    previous record in offset order: alarm, src_partition, src_offset, old_kind, old_channel,
    new_kind, new_channel.  An alarm's first record gives no row.  Moves from EPICS to another
    kind are the ones that leave their channel subscribed.
    """
    kind = F.when(is_tombstone(), F.lit("tombstone")).otherwise(F.col("registration.source.kind"))
    rows = registrations.filter(F.col("alarm").isNotNull()).select(
        "alarm",
        "src_partition",
        "src_offset",
        F.struct(kind.alias("kind"), channel_of().alias("channel")).alias("state"),
    )
    scanned = scan_before(
        rows,
        keys=["alarm"],
        order=RECORD_ORDER,
        block=offset_block("src_offset", offsets_per_block),
        value="state",
        out="previous",
        how="last",
        drop_copies=True,
    )
    same = F.col("previous.kind").eqNullSafe(F.col("state.kind")) & F.col(
        "previous.channel"
    ).eqNullSafe(F.col("state.channel"))
    return scanned.filter(F.col("previous").isNotNull() & ~same).select(
        "alarm",
        "src_partition",
        "src_offset",
        F.col("previous.kind").alias("old_kind"),
        F.col("previous.channel").alias("old_channel"),
        F.col("state.kind").alias("new_kind"),
        F.col("state.channel").alias("new_channel"),
    )
