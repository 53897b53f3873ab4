"""Exact translation semantics on hand-built changelogs."""

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from pvrelay.operators import translate
from pvrelay.operators.diagnostics import live_channels_after_translation

from tests.changelogs import frame, model, rows, sub, unsub


def commands(spark, events, **kw):
    df = translate.translate(frame(spark, rows(events)), user="u", producer="p", host="h", **kw)
    got = df.orderBy("src_offset").collect()
    return [(r.key, r.value) for r in got]


def test_regular_message_golden_bytes(spark):
    assert commands(spark, [("E", "alarm1", "channel1")]) == [
        ('{"topic":"alarm-activations","channel":"channel1"}', '{"mask":"a","outkey":"alarm1"}')
    ]


def test_matched_tombstone_has_null_value(spark):
    out = commands(spark, [("E", "alarm1", "channel1"), ("T", "alarm1")])
    assert out == [sub("channel1", "alarm1"), unsub("channel1")]


def test_unmatched_tombstone_emits_nothing(spark):
    assert commands(spark, [("T", "alarm1")]) == []


EDGE_CASES = [
    ("other source only", [("O", "a"), ("T", "a")], [], []),
    ("tombstone first", [("T", "a"), ("E", "a", "p")], [sub("p", "a")], [sub("p", "a")]),
    (
        "register again",
        [("E", "a", "p"), ("T", "a"), ("E", "a", "p")],
        [sub("p", "a"), unsub("p"), sub("p", "a")],
        [sub("p", "a")],
    ),
    (
        "independent alarms",
        [("E", "a", "p"), ("E", "b", "q"), ("T", "a")],
        [sub("p", "a"), sub("q", "b"), unsub("p")],
        [sub("q", "b")],
    ),
    (
        "as-of, not final, channel",
        [("E", "a", "p"), ("T", "a"), ("E", "a", "q")],
        [sub("p", "a"), unsub("p"), sub("q", "a")],
        [sub("q", "a")],
    ),
    (
        "repeated delete",
        [("E", "a", "p"), ("T", "a"), ("T", "a")],
        [sub("p", "a"), unsub("p"), unsub("p")],
        [],
    ),
    (
        "channel changed",
        [("E", "a", "p"), ("E", "a", "q"), ("T", "a")],
        [sub("p", "a"), sub("q", "a"), unsub("q")],
        [sub("p", "a")],
    ),
    ("source changed", [("E", "a", "p"), ("O", "a")], [sub("p", "a")], [sub("p", "a")]),
    ("source changed then deleted", [("E", "a", "p"), ("O", "a"), ("T", "a")],
     [sub("p", "a"), unsub("p")], []),
    ("shared channel", [("E", "a", "p"), ("E", "b", "p")], [sub("p", "a"), sub("p", "b")],
     [sub("p", "b")]),
    (
        "one sharer deleted",
        [("E", "a", "p"), ("E", "b", "p"), ("T", "a")],
        [sub("p", "a"), sub("p", "b"), unsub("p")],
        [],
    ),
    ("duplicate registration", [("E", "a", "p"), ("E", "a", "p")],
     [sub("p", "a"), sub("p", "a")], [sub("p", "a")]),
    ('unescaped quote', [("E", "a", 'p"x')], [sub('p"x', "a")], [sub('p"x', "a")]),
    (
        "null channel",
        [("E", "a", "p"), ("E", "a", None), ("T", "a")],
        [sub("p", "a"), sub("null", "a"), unsub("null")],
        [sub("p", "a")],
    ),
    ("null source is not EPICS", [("N", "a"), ("T", "a")], [], []),
    ("all-null value is an upsert", [("E", "a", "p"), ("Z", "a"), ("T", "a")],
     [sub("p", "a"), unsub("p")], []),
    ("case and trailing space are different alarms",
     [("E", "a", "p"), ("T", "A"), ("T", "a ")], [sub("p", "a")], [sub("p", "a")]),
]


def test_input_headers_and_timestamps_do_not_reach_output(spark):
    df = translate.translate(frame(spark, rows([("E", "a", "p"), ("T", "a")])),
                             user="u", producer="p", host="h")
    for r in df.collect():
        assert [(h.key, bytes(h.value)) for h in r.headers] == [
            ("user", b"u"), ("producer", b"p"), ("host", b"h")]
        assert r.timestamp.year >= 2026 and r.timestamp != r.src_timestamp


@pytest.mark.parametrize("kind", ["E", "T"])
def test_epics_or_tombstone_without_alarm_raises(spark, kind):
    events = [("E", None, "p")] if kind == "E" else [("T", None)]
    with pytest.raises(PySparkException):
        commands(spark, events)


def test_other_upsert_without_alarm_is_ignored(spark):
    assert commands(spark, [("O", None), ("E", "a", "p")]) == [sub("p", "a")]


def test_copies_of_a_record_count_once(spark):
    data = rows([("E", "a", "p"), ("T", "a")])
    out = translate.translate(frame(spark, data + data)).collect()
    assert len(out) == 2


def test_plan_has_no_python_and_reads_only_slim_columns(spark, tmp_path):
    path = str(tmp_path / "regs")
    frame(spark, rows([("E", "a", "p"), ("T", "a")])).write.parquet(path)
    df = translate.translate(spark.read.parquet(path))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "action" not in plan.split("ReadSchema:")[1].split("\n")[0]


# Random histories: a few alarms and channels, every kind, several input partitions.
event = st.one_of(
    st.tuples(st.just("E"), st.sampled_from(["a", "b", "c"]), st.sampled_from(["p", "q", None])),
    st.tuples(st.just("T"), st.sampled_from(["a", "b", "c"])),
    st.tuples(st.just("O"), st.sampled_from(["a", "b", "c"])),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(history=st.lists(event, min_size=1, max_size=30), block=st.integers(1, 8),
       seed=st.integers(0, 10_000))
def test_matches_sequential_model(spark, history, block, seed):
    # Each alarm lives in its own input partition, offsets rise within a partition.
    part_of = {"a": 0, "b": 1, "c": 0}
    data = []
    next_off = {0: 0, 1: 100}
    records = []
    for ev in history:
        p = part_of[ev[1]]
        off = next_off[p]
        next_off[p] += random.Random(seed + off).randint(1, 3)
        data.extend(rows([ev], partition=p, start=off))
        records.append((ev[1], ev[0], ev[2] if ev[0] == "E" else None, p, off))
    random.Random(seed).shuffle(data)
    df = translate.commands(frame(spark, data), offsets_per_block=block)
    def order(c):
        return (c[2], c[3])

    got = sorted(((r.key, r.value, r.src_partition, r.src_offset) for r in df.collect()), key=order)
    assert got == sorted(model(records), key=order)
