"""Log-order jobs on random histories whose create times disagree with offsets."""

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pvrelay.operators import diagnostics

from tests.changelogs import KEY, VALUE, frame, rows

event = st.one_of(
    st.tuples(st.just("E"), st.sampled_from(["a", "b", "c"]), st.sampled_from(["p", "q"])),
    st.tuples(st.just("T"), st.sampled_from(["a", "b", "c"])),
)


def build(history, seed):
    """Rows with alarm a and c in partition 0 and b in partition 1, offsets rising, create times
    shuffled so that log order (time, partition, offset) differs from offset order."""
    rnd = random.Random(seed)
    part_of = {"a": 0, "b": 1, "c": 0}
    next_off = {0: 0, 1: 0}
    data, recs = [], []
    for ev in history:
        p = part_of[ev[1]]
        off = next_off[p]
        next_off[p] += 1
        (r,) = rows([ev], partition=p, start=off)
        ts = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(
            minutes=rnd.randint(0, 600))
        data.append(r[:4] + (ts,) + r[5:])
        recs.append((ev, p, off, ts))
    return data, recs


def model_commands(recs):
    """Commands per alarm in offset order: (key, value, alarm, is_delete, ts, partition, offset)."""
    store, out = {}, []
    for ev, p, off, ts in sorted(recs, key=lambda r: (r[1], r[2])):
        kind, alarm = ev[0], ev[1]
        if kind == "E":
            store[alarm] = ev[2]
            out.append((KEY.format(ev[2]), VALUE.format(alarm), alarm, False, ts, p, off))
        elif alarm in store:
            out.append((KEY.format(store[alarm]), None, alarm, True, ts, p, off))
    return sorted(out, key=lambda c: (c[4], c[5], c[6]))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(history=st.lists(event, min_size=1, max_size=25), seed=st.integers(0, 10_000))
def test_live_channels_and_foreign_unsubscribes(spark, history, seed):
    data, recs = build(history, seed)
    cmds = model_commands(recs)
    live, owner, foreign = {}, {}, set()
    for key, value, alarm, is_delete, ts, p, off in cmds:
        live[key] = (value, alarm)
        if is_delete:
            if key in owner and owner[key] != alarm:
                foreign.add((p, off, key, alarm, owner[key]))
        else:
            owner[key] = alarm
    expected_live = sorted((k, v, k.split('"channel":"')[1][:-2], a)
                           for k, (v, a) in live.items() if v is not None)
    regs = frame(spark, data)
    got_live = sorted(tuple(r) for r in diagnostics.live_channels_after_translation(
        regs, offsets_per_block=2).collect())
    assert got_live == expected_live
    got_foreign = {tuple(r) for r in diagnostics.foreign_unsubscribes(
        regs, offsets_per_block=2, micros_per_block=30 * 60_000_000).collect()}
    assert got_foreign == foreign
