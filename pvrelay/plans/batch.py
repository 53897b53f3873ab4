"""Batch jobs over a folder of tables stored as ``<name>.parquet``.

Every public function takes ``(spark, tables_dir)`` (plus optional parameters) and returns a
DataFrame over the whole tables; the work grows with them.  Jobs that keep state between runs
(:func:`translate_resume`, :func:`merge_channel_state`, :func:`merge_live_channels`) also write
versioned tables below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvrelay import schemas
from pvrelay.config import DEFAULT_OFFSETS_PER_BLOCK, scratch_dir, ship_package, written_copy
from pvrelay.functions import (
    DEFAULT_KEY_TOPIC,
    DEFAULT_MASK,
    channel_of,
    command_key,
    command_value,
    is_epics,
    is_tombstone,
    processing_timestamp,
    provenance_headers,
)
from pvrelay.functions.json_text import is_valid_json, needs_json_check
from pvrelay.operators import compaction, diagnostics, translate
from pvrelay.sources import command_topic, versioned
from pvrelay.sources.tables import (
    read_channel_state,
    read_command_log,
    read_registrations,
)

# ---------------------------------------------------------------- filters and projections


def tombstone_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deletes versus upserts, for every changelog row: src_partition, src_offset, is_tombstone."""
    return diagnostics.tombstone_flags(read_registrations(spark, tables_dir))


def source_type_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changelog rows that are EPICS upserts, all columns unchanged."""
    return read_registrations(spark, tables_dir).filter(is_epics())


def channel_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The channel each changelog row would use as command key (NULL unless EPICS)."""
    return diagnostics.channel_projection(read_registrations(spark, tables_dir))


def command_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct EPICS channel with its command key text."""
    regs = read_registrations(spark, tables_dir)
    channels = regs.filter(is_epics()).select(channel_of().alias("channel")).distinct()
    return channels.select("channel", command_key("channel").alias("key"))


def command_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Command value text of each distinct named record: NULL for a delete."""
    regs = read_registrations(spark, tables_dir).filter(F.col("alarm").isNotNull())
    return (
        regs.select(
            "alarm",
            "src_partition",
            "src_offset",
            command_value("alarm", is_tombstone()).alias("value"),
        )
        .dropDuplicates(["src_partition", "src_offset"])
    )


# ---------------------------------------------------------------- translation


def rekey_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-keyed changelog before JSON formatting.

    Columns: channel, alarm, is_delete, src_partition, src_offset.
    """
    return translate.rekey_by_channel(read_registrations(spark, tables_dir)).drop("src_timestamp")


def resolve_tombstones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched deletes with the channel of the alarm's latest earlier EPICS upsert."""
    return translate.resolve_tombstones(read_registrations(spark, tables_dir))


def latest_registration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each alarm's latest EPICS upsert: alarm, pv, src_offset."""
    return translate.latest_registration(read_registrations(spark, tables_dir))


def registrations_to_commands(
    spark: SparkSession,
    tables_dir: str,
    user: str | None = None,
    producer: str | None = None,
    host: str | None = None,
    out_path: str | None = None,
    key_topic: str = DEFAULT_KEY_TOPIC,
    mask: str = DEFAULT_MASK,
    offsets_per_block: int = DEFAULT_OFFSETS_PER_BLOCK,
) -> DataFrame:
    """The flagship: the whole registration changelog translated into the channel-command log.

    The commands are written as a table keyed by command key, in log order within each key, to
    ``out_path`` (a fresh folder below the checkpoint folder by default), and read back.  Columns:
    key, value, src_partition, src_offset, src_timestamp, timestamp, headers.  ``key_topic`` and
    ``mask`` fill the two fixed fields of the command JSON.
    """
    cmds = translate.translate(
        read_registrations(spark, tables_dir),
        user=user,
        producer=producer,
        host=host,
        key_topic=key_topic,
        mask=mask,
        offsets_per_block=offsets_per_block,
    )
    out_path = out_path or scratch_dir(spark, "commands")
    command_topic.write_command_folder(cmds, out_path)
    return command_topic.read_commands(spark, out_path).select(
        "key", "value", "src_partition", "src_offset", "src_timestamp", "timestamp", "headers"
    )


def processing_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processing time stamped on each command: src_partition, src_offset, timestamp."""
    rekeyed = translate.rekey_by_channel(read_registrations(spark, tables_dir))
    return rekeyed.select("src_partition", "src_offset", processing_timestamp().alias("timestamp"))


def command_headers(
    spark: SparkSession,
    tables_dir: str,
    user: str | None = None,
    producer: str | None = None,
    host: str | None = None,
) -> DataFrame:
    """Provenance headers on each command, deletes included: src_partition, src_offset, headers."""
    rekeyed = translate.rekey_by_channel(read_registrations(spark, tables_dir))
    return rekeyed.select(
        "src_partition", "src_offset", provenance_headers(user, producer, host).alias("headers")
    )


def translation_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct input record with its outcome and command."""
    return translate.translation_trace(read_registrations(spark, tables_dir))


def outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per (src_partition, outcome)."""
    return translate.outcome_counts(read_registrations(spark, tables_dir))


def unsafe_json_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commands whose key or value is not valid JSON because a name was inserted unescaped."""
    ship_package(spark)
    rekeyed = translate.rekey_by_channel(read_registrations(spark, tables_dir))
    suspects = rekeyed.filter(
        needs_json_check("channel") | (~F.col("is_delete") & needs_json_check("alarm"))
    )
    checked = translate.format_commands(suspects).select(
        "src_partition",
        "src_offset",
        "key",
        "value",
        (~is_valid_json("key")).alias("bad_key"),
        (~is_valid_json("value")).alias("bad_value"),
    )
    return checked.filter(F.col("bad_key") | F.col("bad_value"))


# ---------------------------------------------------------------- compaction and live tables


def current_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each alarm's current registration; alarms whose last record is a delete are absent."""
    return compaction.current_registrations(read_registrations(spark, tables_dir))


def compact_command_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live subscriptions of the archived command log: last value per key, deletes dropped."""
    return compaction.compact_command_log(read_command_log(spark, tables_dir))


def compact_command_log_keep_tombstones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last value per key of the command log, deleted keys kept with a NULL value."""
    return compaction.compact_command_log(read_command_log(spark, tables_dir), keep_tombstones=True)


def live_channels_after_translation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channels the connector ends up monitoring after translation and compaction."""
    return diagnostics.live_channels_after_translation(read_registrations(spark, tables_dir))


def _offset_midpoint(log: DataFrame) -> int:
    """Middle of the offset range of a log (one aggregate row on the driver)."""
    lo, hi = log.agg(F.min("offset"), F.max("offset")).first()
    return 0 if lo is None else (lo + hi + 1) // 2


def merge_live_channels(
    spark: SparkSession, tables_dir: str, cut: int | None = None
) -> DataFrame:
    """Live table of the log before offset ``cut``, updated by key with the slice from ``cut``.

    The live table is kept as versions below the checkpoint folder: the compaction of the prefix
    is version 0 and the merge writes version 1, which replaces it atomically.
    """
    log = read_command_log(spark, tables_dir)
    if cut is None:
        cut = _offset_midpoint(log)
    before = compaction.compact_command_log(log.filter(F.col("offset") < cut))
    after = log.filter(F.col("offset") >= cut)
    root = scratch_dir(spark, "live_channels")
    versioned.write_version(before, root, 0)
    live = versioned.read_latest(spark, root, _LIVE_SCHEMA)
    versioned.write_version(compaction.merge_live(live, after), root, 1)
    return versioned.read_latest(spark, root, _LIVE_SCHEMA)


_LIVE_SCHEMA = "key string, value string, partition int, offset bigint"


def _saved_state(
    spark: SparkSession, tables_dir: str, state_root: str, run: int | None
) -> tuple[DataFrame, int]:
    """The state that run number ``run`` starts from, and the run's number.

    That is the newest version below ``state_root`` written by an earlier run, or the
    ``channel_state`` table if there is none.  A repeated run starts where its first attempt did.
    """
    if run is None:
        versions = versioned.committed_versions(spark, state_root)
        run = versions[-1] + 1 if versions else 0
    saved = versioned.read_latest(spark, state_root, schemas.CHANNEL_STATE, before=run)
    return (read_channel_state(spark, tables_dir) if saved is None else saved), run


def merge_channel_state(
    spark: SparkSession, tables_dir: str, state_root: str | None = None, run: int | None = None
) -> DataFrame:
    """Saved per-alarm state upserted with the changelog's last EPICS upsert per alarm.

    Continues from the newest state at ``state_root`` (a fresh folder below the checkpoint folder
    by default), or from ``channel_state`` on the first run, and writes the next version.  Pass
    the same ``run`` number to repeat a failed run.
    """
    state_root = state_root or scratch_dir(spark, "channel_state")
    state, run = _saved_state(spark, tables_dir, state_root, run)
    merged = translate.merge_channel_state(state, read_registrations(spark, tables_dir))
    path = versioned.write_version(merged, state_root, run)
    return spark.read.schema(schemas.CHANNEL_STATE).parquet(path)


def translate_resume(
    spark: SparkSession,
    tables_dir: str,
    state_root: str | None = None,
    offsets_per_block: int = DEFAULT_OFFSETS_PER_BLOCK,
    run: int | None = None,
) -> DataFrame:
    """Translate a changelog slice starting from saved per-alarm state.

    A delete with no earlier EPICS upsert in the slice finds the channel saved by an earlier run:
    the newest state at ``state_root``, or ``channel_state`` on the first run.  The commands are
    written below the checkpoint folder before the next state is, so a run that fails leaves the
    state as it was; pass the same ``run`` number to repeat it.
    Returns key, value, src_partition, src_offset, src_timestamp.
    """
    state_root = state_root or scratch_dir(spark, "channel_state")
    regs = read_registrations(spark, tables_dir)
    state, run = _saved_state(spark, tables_dir, state_root, run)
    cmds = written_copy(
        translate.commands(regs, seed_state=state, offsets_per_block=offsets_per_block),
        "translate_resume",
    )
    versioned.write_version(translate.merge_channel_state(state, regs), state_root, run)
    return cmds


def write_command_topic(
    spark: SparkSession, tables_dir: str, out_path: str | None = None
) -> DataFrame:
    """Write the translated commands as a folder-backed command topic and read them back.

    A batch written again replaces its earlier attempt.  Returns key, value, headers, src_offset,
    seq (position within the key in written order).
    """
    cmds = translate.translate(read_registrations(spark, tables_dir))
    out_path = out_path or scratch_dir(spark, "command_topic")
    command_topic.write_command_folder(cmds, out_path, batch_id=0)
    back = command_topic.read_command_folder(spark, out_path)
    return back.select("key", "value", "headers", "src_offset", "seq")


# ---------------------------------------------------------------- replays


def command_log_replay(
    spark: SparkSession, tables_dir: str, start: int | None = None, end: int | None = None
) -> DataFrame:
    """The command topic from ``start`` (inclusive) to ``end`` (exclusive), in offset order."""
    log = read_command_log(spark, tables_dir)
    if start is not None:
        log = log.filter(F.col("offset") >= start)
    if end is not None:
        log = log.filter(F.col("offset") < end)
    return (
        log.select("partition", "offset", "key", "value")
        .dropDuplicates(["partition", "offset"])
        .orderBy("partition", "offset")
    )


# ---------------------------------------------------------------- audits


def channel_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channels held by two or more current EPICS alarms; deleting one unsubscribes all."""
    return diagnostics.channel_collisions(read_registrations(spark, tables_dir))


def channel_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EPICS upserts that move an alarm to another channel, leaving the old one subscribed."""
    return diagnostics.channel_changes(read_registrations(spark, tables_dir))


def foreign_unsubscribes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unsubscribes that remove a channel whose latest subscription came from another alarm.

    The translated commands are written once below the checkpoint folder and scanned from there.
    """
    return diagnostics.foreign_unsubscribes(
        read_registrations(spark, tables_dir),
        materialize=lambda cmds: written_copy(cmds, "foreign_unsubscribes"),
    )


def orphaned_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channels live after translation that no current EPICS registration needs."""
    return diagnostics.orphaned_subscriptions(read_registrations(spark, tables_dir))


def channel_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channels the archived command topic keeps live against those registrations require."""
    return diagnostics.channel_reconciliation(
        read_command_log(spark, tables_dir), read_registrations(spark, tables_dir)
    )


def channel_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribes, unsubscribes, offset range and busyness rank of every command key."""
    return diagnostics.channel_churn(read_command_log(spark, tables_dir))


def partition_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per input partition: offset range, distinct records, gaps and create-time range."""
    return diagnostics.partition_offsets(read_registrations(spark, tables_dir))


def archive_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records stored more than once in the archive, with whether the copies agree."""
    return diagnostics.archive_duplicates(
        read_registrations(spark, tables_dir),
        materialize=lambda keys: written_copy(keys, "archive_duplicates"),
    )


def blocking_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tombstones and EPICS upserts without an alarm name, which stop the translation."""
    return diagnostics.blocking_null_keys(read_registrations(spark, tables_dir))


def timestamp_inversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records created earlier than some earlier-offset record of their partition."""
    return diagnostics.timestamp_inversions(read_registrations(spark, tables_dir))


def live_command_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose live value in the archived command topic differs from a fresh translation."""
    return diagnostics.live_command_drift(
        read_command_log(spark, tables_dir), read_registrations(spark, tables_dir)
    )


def alarm_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per alarm: translation outcomes, channel changes, distinct channels and offset range."""
    return diagnostics.alarm_activity(read_registrations(spark, tables_dir))


def subscription_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every subscribe command with when and how it ended (next command on its key)."""
    return diagnostics.subscription_spans(
        read_registrations(spark, tables_dir),
        materialize=lambda cmds: written_copy(cmds, "subscription_spans"),
    )


def source_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records where an alarm's source kind or EPICS channel changes from its previous record."""
    return diagnostics.source_transitions(read_registrations(spark, tables_dir))
