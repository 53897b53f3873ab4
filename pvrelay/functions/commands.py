"""Classification of registration records and formatting of channel commands.

A registration record is one of three things:

* a tombstone (T): the whole value is NULL.  A struct whose fields are all NULL is not one.
* an EPICS upsert (E): a value whose ``source.kind`` is exactly ``EPICSSource``.
* anything else: other source kinds, a NULL source or a NULL kind.  These change nothing.

Commands are JSON text assembled by concatenation, not by a JSON writer: names are inserted
verbatim, unescaped, so the bytes match what downstream consumers already key on.
"""

from __future__ import annotations

import getpass
import socket

from pyspark.sql import Column
from pyspark.sql import functions as F

from pvrelay import APP_NAME

EPICS_KIND = "EPICSSource"

# Defaults of the two configurable JSON fields of a command.
DEFAULT_KEY_TOPIC = "alarm-activations"
DEFAULT_MASK = "a"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_tombstone(registration: str | Column = "registration") -> Column:
    """True when the record's whole value is NULL (a delete).

    Equivalent to ``registration IS NULL``; stated as "NULL, hence not an EPICS upsert" because
    that reads the small ``source.kind`` leaf.  Parquet nested-column pruning then reads only
    that leaf, where a test on the bare struct alone would read every field of it, multi-KB free
    text included.
    """
    reg = _col(registration)
    return reg.isNull() & ~is_epics(reg)


def is_epics(registration: str | Column = "registration") -> Column:
    """True for an upsert whose source kind is exactly ``EPICSSource``; never NULL."""
    reg = _col(registration)
    return F.coalesce(reg.isNotNull() & (reg["source"]["kind"] == F.lit(EPICS_KIND)), F.lit(False))


def channel_of(registration: str | Column = "registration") -> Column:
    """Channel of an EPICS upsert; a NULL pv prints as the text ``null``.  NULL otherwise."""
    reg = _col(registration)
    return F.when(is_epics(reg), F.coalesce(reg["source"]["pv"], F.lit("null")))


def checked_alarm(
    alarm: str | Column = "alarm", registration: str | Column = "registration"
) -> Column:
    """The alarm name, raising for a tombstone or EPICS upsert that has no name.

    Such a record cannot be keyed in per-alarm state, so the translation stops on it instead of
    silently dropping a delete.  Other upserts without a name are harmless and pass through.
    """
    a, reg = _col(alarm), _col(registration)
    blocking = a.isNull() & (is_tombstone(reg) | is_epics(reg))
    return F.when(
        blocking,
        F.raise_error(F.lit("registration record without alarm name (tombstone or EPICS upsert)")),
    ).otherwise(a)


def command_key(channel: str | Column, key_topic: str = DEFAULT_KEY_TOPIC) -> Column:
    """``{"topic":"<key_topic>","channel":"<channel>"}`` with no spaces, channel verbatim."""
    return F.concat(
        F.lit('{"topic":"' + key_topic + '","channel":"'), _col(channel), F.lit('"}')
    )


def command_value(
    alarm: str | Column, is_delete: str | Column, mask: str = DEFAULT_MASK
) -> Column:
    """``{"mask":"<mask>","outkey":"<alarm>"}``, or NULL for a delete."""
    return F.when(
        ~_col(is_delete),
        F.concat(F.lit('{"mask":"' + mask + '","outkey":"'), _col(alarm), F.lit('"}')),
    )


def _text_between(text: Column, before: str, after: str) -> Column:
    """What stands between ``before`` and ``after``, verbatim; NULL if ``text`` has another form."""
    fixed = len(before) + len(after)
    fits = text.startswith(before) & text.endswith(after) & (F.length(text) >= fixed)
    return F.when(fits, F.substring(text, F.lit(len(before) + 1), F.length(text) - fixed))


def channel_from_key(key: str | Column = "key", key_topic: str = DEFAULT_KEY_TOPIC) -> Column:
    """The channel that :func:`command_key` made ``key`` of; NULL for keys of any other form.

    Names were inserted unescaped, so they are cut out as text: a JSON parser would fail on a
    quote and change a backslash.
    """
    return _text_between(_col(key), '{"topic":"' + key_topic + '","channel":"', '"}')


def alarm_from_value(value: str | Column = "value", mask: str = DEFAULT_MASK) -> Column:
    """The alarm that :func:`command_value` made ``value`` of; NULL for deletes and other forms."""
    return _text_between(_col(value), '{"mask":"' + mask + '","outkey":"', '"}')


def processing_timestamp() -> Column:
    """Wall-clock processing time at millisecond precision.

    Spark fixes ``current_timestamp()`` once per query or micro-batch, so commands of one batch
    share it.  It is rounded up to the millisecond, so the stamp never precedes the run.
    """
    micros = F.unix_micros(F.current_timestamp())
    return F.timestamp_micros(micros + (1000 - micros % 1000) % 1000)


def default_user() -> str:
    """The operating-system user running the job, or 'unknown'."""
    try:
        return getpass.getuser()
    except Exception:
        return "unknown"


def default_host() -> str:
    """This machine's host name, or 'unknown' if it cannot be found."""
    try:
        return socket.gethostname() or "unknown"
    except Exception:
        return "unknown"


def provenance_headers(
    user: str | None = None, producer: str | None = None, host: str | None = None
) -> Column:
    """The three command headers, in order: user, producer, host, as UTF-8 bytes.

    Resolved once on the driver and folded into a literal, so the same headers go on every
    command of a run, deletes included.
    """
    user = default_user() if user is None else user
    producer = APP_NAME if producer is None else producer
    host = default_host() if host is None else host
    return F.array(
        *[
            F.struct(F.lit(name).alias("key"), F.encode(F.lit(v), "UTF-8").alias("value"))
            for name, v in (("user", user), ("producer", producer), ("host", host))
        ]
    )
