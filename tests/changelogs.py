"""Small hand-built changelogs and a sequential model of the translation to check against.

Notation: ("E", alarm, pv) is an EPICS upsert, ("O", alarm) an upsert of another source kind,
("T", alarm) a tombstone.  Records get partition 0 and offsets 0, 1, 2, ... in list order, with
increasing timestamps.
"""

from __future__ import annotations

import datetime as dt

from pvrelay import schemas

BASE = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
KEY = '{{"topic":"alarm-activations","channel":"{}"}}'
VALUE = '{{"mask":"a","outkey":"{}"}}'


def registration(kind: str, pv: str | None = None):
    """A typical registration (action "base", location ["INJ"], screen "/") with the given source."""
    return ((kind, pv), "base", ["INJ"], "/")


def rows(events, partition: int = 0, start: int = 0, step_s: int = 1):
    out = []
    for i, ev in enumerate(events):
        kind, alarm = ev[0], ev[1]
        if kind == "E":
            reg = registration("EPICSSource", ev[2])
        elif kind == "O":
            reg = registration("OtherSource")
        elif kind == "N":  # an upsert whose source is NULL
            reg = (None, "base", ["INJ"], "/")
        elif kind == "Z":  # a value whose fields are all NULL: an upsert, not a delete
            reg = (None, None, None, None)
        else:
            reg = None
        ts = BASE + dt.timedelta(seconds=step_s * (start + i))
        # Made-up producer headers on the input, which must never reach the output.
        headers = [("user", b"someone"), ("producer", b"some-editor"), ("host", b"ws-1")]
        out.append((alarm, reg, partition, start + i, ts, headers))
    return out


def frame(spark, data):
    return spark.createDataFrame(data, schemas.REGISTRATIONS)


def model(records):
    """Sequential translation of records (alarm, kind, pv, partition, offset) in processing order.

    Returns the commands (key, value, partition, offset) in emission order.
    """
    store: dict[str, str | None] = {}
    out = []
    for alarm, kind, pv, part, off in records:
        if kind == "T":
            if alarm in store:
                ch = "null" if store[alarm] is None else store[alarm]
                out.append((KEY.format(ch), None, part, off))
        elif kind == "E":
            ch = "null" if pv is None else pv
            out.append((KEY.format(ch), VALUE.format(alarm), part, off))
            store[alarm] = pv
    return out


def sub(pv, alarm):
    return (KEY.format(pv), VALUE.format(alarm))


def unsub(pv):
    return (KEY.format(pv), None)
