"""Translation of a registration changelog into channel commands (batch).

Semantics, per alarm in offset order:

* An EPICS upsert (E) with channel ``p`` emits ``key(p) -> value(alarm)`` and becomes the alarm's
  remembered channel.
* A tombstone (T) emits ``key(p) -> NULL`` for the alarm's remembered channel ``p``; with nothing
  remembered it emits nothing.  The remembered channel is never deleted, so a repeated delete
  repeats the unsubscribe.
* Any other upsert emits nothing and changes nothing.  Changing an alarm's channel subscribes the
  new one and does not unsubscribe the old one.

In Spark terms a tombstone is resolved by a backward as-of lookup of the alarm's latest earlier
EPICS upsert, computed with the blocked scan of :mod:`pvrelay.operators.scan`.  Other upserts are
dropped before the shuffle, and only the few columns a command needs are read: the large
free-text fields of a registration never leave the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvrelay.config import DEFAULT_OFFSETS_PER_BLOCK
from pvrelay.functions import (
    DEFAULT_KEY_TOPIC,
    DEFAULT_MASK,
    channel_of,
    checked_alarm,
    command_key,
    command_value,
    is_epics,
    is_tombstone,
    processing_timestamp,
    provenance_headers,
)
from pvrelay.operators.scan import offset_block, scan_before

RECORD_ORDER = ["src_offset", "src_partition"]


def classify(registrations: DataFrame) -> DataFrame:
    """Slim view of the changelog: one row per input row with its kind and own channel.

    Columns: alarm, src_partition, src_offset, src_timestamp, kind ('epics', 'tombstone' or
    'other'), channel (the E's channel, 'null' text for a NULL pv; NULL for other kinds).
    A tombstone or EPICS upsert without an alarm name raises.
    """
    return registrations.select(
        checked_alarm().alias("alarm"),
        "src_partition",
        "src_offset",
        "src_timestamp",
        F.when(is_tombstone(), F.lit("tombstone"))
        .when(is_epics(), F.lit("epics"))
        .otherwise(F.lit("other"))
        .alias("kind"),
        channel_of().alias("channel"),
    )


def slim_registrations(registrations: DataFrame) -> DataFrame:
    """The changelog reduced to what translation reads: alarm, position, and the registration
    cut down to its source (NULL stays NULL, so deletes stay deletes).

    Use it before writing a derived changelog (a decoded topic, say) that is translated next.
    """
    reg = F.col("registration")
    return registrations.select(
        "alarm",
        F.when(reg.isNotNull(), F.struct(reg["source"].alias("source"))).alias("registration"),
        "src_partition",
        "src_offset",
        "src_timestamp",
    )


def resolve(
    registrations: DataFrame,
    seed_state: DataFrame | None = None,
    include_ignored: bool = False,
    offsets_per_block: int = DEFAULT_OFFSETS_PER_BLOCK,
    keep_previous: bool = False,
) -> DataFrame:
    """One row per distinct record with the channel its command uses.

    Columns: alarm, src_partition, src_offset, src_timestamp, kind, channel.  For E rows
    ``channel`` is their own channel; for T rows it is the channel of the alarm's latest earlier E
    (or of ``seed_state``), NULL when unmatched.  Other upserts are dropped before the shuffle
    unless ``include_ignored``.  ``seed_state`` has columns alarm, pv: each alarm's channel before
    the first record of this changelog.  ``keep_previous`` adds previous_channel: the channel of
    the alarm's latest EPICS upsert strictly before each row.
    """
    rows = registrations
    if not include_ignored:
        rows = rows.filter(is_tombstone() | is_epics())
    rows = classify(rows)
    seed = None
    if seed_state is not None:
        seed = seed_state.select("alarm", F.coalesce("pv", F.lit("null")).alias("channel"))
    scanned = scan_before(
        rows,
        keys=["alarm"],
        order=RECORD_ORDER,
        block=offset_block("src_offset", offsets_per_block),
        value="channel",
        out="_earlier_channel",
        how="last",
        seed=seed,
        drop_copies=True,
    )
    resolved = F.when(F.col("kind") == "tombstone", F.col("_earlier_channel")).otherwise(
        F.col("channel")
    )
    out = scanned.withColumn("channel", resolved)
    if keep_previous:
        return out.withColumnRenamed("_earlier_channel", "previous_channel")
    return out.drop("_earlier_channel")


def rekey_by_channel(
    registrations: DataFrame,
    seed_state: DataFrame | None = None,
    offsets_per_block: int = DEFAULT_OFFSETS_PER_BLOCK,
) -> DataFrame:
    """Zero or one output per record, keyed by channel: channel, alarm, is_delete, position."""
    return (
        resolve(registrations, seed_state, offsets_per_block=offsets_per_block)
        .filter(F.col("channel").isNotNull())
        .select(
            "channel",
            "alarm",
            (F.col("kind") == "tombstone").alias("is_delete"),
            "src_partition",
            "src_offset",
            "src_timestamp",
        )
    )


def format_commands(
    rekeyed: DataFrame, key_topic: str = DEFAULT_KEY_TOPIC, mask: str = DEFAULT_MASK
) -> DataFrame:
    """Command text from re-keyed rows: adds key and value."""
    return rekeyed.withColumn("key", command_key("channel", key_topic)).withColumn(
        "value", command_value("alarm", "is_delete", mask)
    )


def translate(
    registrations: DataFrame,
    user: str | None = None,
    producer: str | None = None,
    host: str | None = None,
    key_topic: str = DEFAULT_KEY_TOPIC,
    mask: str = DEFAULT_MASK,
    seed_state: DataFrame | None = None,
    offsets_per_block: int = DEFAULT_OFFSETS_PER_BLOCK,
) -> DataFrame:
    """The command log of a registration changelog.

    Columns: key, value (NULL = unsubscribe), src_partition, src_offset, src_timestamp,
    timestamp (processing time, ms), headers (user, producer, host).  Input timestamps and
    headers never reach the output.
    """
    rekeyed = rekey_by_channel(registrations, seed_state, offsets_per_block)
    return format_commands(rekeyed, key_topic, mask).select(
        "key",
        "value",
        "src_partition",
        "src_offset",
        "src_timestamp",
        processing_timestamp().alias("timestamp"),
        provenance_headers(user, producer, host).alias("headers"),
    )


def commands(
    registrations: DataFrame,
    seed_state: DataFrame | None = None,
    key_topic: str = DEFAULT_KEY_TOPIC,
    mask: str = DEFAULT_MASK,
    offsets_per_block: int = DEFAULT_OFFSETS_PER_BLOCK,
) -> DataFrame:
    """Commands without provenance: key, value, src_partition, src_offset, src_timestamp."""
    rekeyed = rekey_by_channel(registrations, seed_state, offsets_per_block)
    return format_commands(rekeyed, key_topic, mask).select(
        "key", "value", "src_partition", "src_offset", "src_timestamp"
    )


def outcome_of(kind: str = "kind", channel: str = "channel"):
    """subscribe / unsubscribe / unmatched / ignored, from a resolved row."""
    k, c = F.col(kind), F.col(channel)
    return (
        F.when(k == "epics", F.lit("subscribe"))
        .when((k == "tombstone") & c.isNotNull(), F.lit("unsubscribe"))
        .when(k == "tombstone", F.lit("unmatched"))
        .otherwise(F.lit("ignored"))
    )


def translation_trace(
    registrations: DataFrame, offsets_per_block: int = DEFAULT_OFFSETS_PER_BLOCK
) -> DataFrame:
    """Every distinct input record with its outcome and the command it produced, if any.

    Columns: src_partition, src_offset, alarm, outcome, key, value.
    """
    resolved = resolve(registrations, include_ignored=True, offsets_per_block=offsets_per_block)
    outcome = outcome_of()
    emits = outcome.isin("subscribe", "unsubscribe")
    return resolved.select(
        "src_partition",
        "src_offset",
        "alarm",
        outcome.alias("outcome"),
        F.when(emits, command_key("channel")).alias("key"),
        F.when(outcome == "subscribe", command_value("alarm", F.lit(False))).alias("value"),
    )


def outcome_counts(
    registrations: DataFrame, offsets_per_block: int = DEFAULT_OFFSETS_PER_BLOCK
) -> DataFrame:
    """Records per (src_partition, outcome)."""
    return (
        translation_trace(registrations, offsets_per_block)
        .groupBy("src_partition", "outcome")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def resolve_tombstones(
    registrations: DataFrame, offsets_per_block: int = DEFAULT_OFFSETS_PER_BLOCK
) -> DataFrame:
    """Matched deletes and the channel they unsubscribe: alarm, src_partition, src_offset, channel.
    """
    return (
        resolve(registrations, offsets_per_block=offsets_per_block)
        .filter((F.col("kind") == "tombstone") & F.col("channel").isNotNull())
        .select("alarm", "src_partition", "src_offset", "channel")
    )


def latest_registration(registrations: DataFrame) -> DataFrame:
    """Each alarm's most recent EPICS upsert: alarm, pv (raw, may be NULL), src_offset.

    This is the state that resolves later deletes.  A partial aggregate per task keeps one
    candidate per alarm before the shuffle, so a hot alarm costs one row per task.
    """
    latest = F.max_by(F.struct("src_offset", F.col("registration.source.pv").alias("pv")),
                      F.col("src_offset"))
    return (
        registrations.filter(is_epics() & F.col("alarm").isNotNull())
        .groupBy("alarm")
        .agg(latest.alias("e"))
        .select("alarm", "e.pv", "e.src_offset")
    )


def merge_channel_state(state: DataFrame, registrations: DataFrame) -> DataFrame:
    """Upsert saved per-alarm state (alarm, pv) with each alarm's last E in a new slice.

    An E without an alarm name raises; tombstones and other upserts never change a row.
    """
    checked = registrations.filter(is_epics()).withColumn("alarm", checked_alarm())
    latest = latest_registration(checked).select("alarm", F.col("pv").alias("new_pv"),
                                                  F.lit(True).alias("seen"))
    merged = state.select("alarm", "pv").join(latest, "alarm", "full_outer")
    return merged.select(
        "alarm", F.when(F.col("seen"), F.col("new_pv")).otherwise(F.col("pv")).alias("pv")
    )
