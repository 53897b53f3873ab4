"""Jobs for the time after an outage, against their SQL and small histories."""

import pytest
from pvrelay.operators import recovery, scan, translate
from pvrelay.sources.tables import read_table

from tests.changelogs import frame, rows, sub, unsub


LOG = "key string, value string, partition int, offset bigint"


@pytest.mark.parametrize("hot_rows", [0, 1 << 60])
def test_first_divergence_of_each_kind(spark, monkeypatch, hot_rows):
    monkeypatch.setattr(scan, "HOT_ROWS", hot_rows)
    busy = 300
    events = [("E", f"a{k}", f"p{k}") for k in range(4)] + [("E", "busy", "hot")] * busy
    expected = translate.commands(frame(spark, rows(events)))
    log = [sub("p0", "a0"), unsub("p1"), sub("p2", "a2"), sub("p2", "a2")]  # p3 is missing
    log += [sub("hot", "busy")] * 200 + [unsub("hot")] + [sub("hot", "busy")] * (busy - 201)
    archived = spark.createDataFrame([(k, v, 0, i) for i, (k, v) in enumerate(log)], LOG)
    found = recovery.compare_command_sequences(expected, archived, offsets_per_block=16, micros_per_block=10_000_000)
    got = {r.key: (r.position, r.divergence, r.expected_count, r.archived_count) for r in found.collect()}
    assert got == {
        unsub("p1")[0]: (1, "different", 1, 1),
        unsub("p2")[0]: (2, "extra", 1, 2),
        unsub("p3")[0]: (1, "missing", 1, 0),
        unsub("hot")[0]: (201, "different", busy, busy),
    }
