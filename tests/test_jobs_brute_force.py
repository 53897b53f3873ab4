"""Jobs without a SQL statement of their result, checked against brute-force Python versions."""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from pvrelay.plans import batch, codec

from tests.changelogs import frame, rows
from tests.conftest import data_dir
from tests.helpers import duck


def _strict_json(text):
    if text is None:
        return True
    try:
        json.loads(text, parse_constant=lambda t: (_ for _ in ()).throw(ValueError(t)))
        return True
    except ValueError:
        return False


def _commands_by_sql(d):
    from pvrelay.plans.expected_sql import TRANSLATED_COMMANDS

    return duck(d).execute(TRANSLATED_COMMANDS).fetchall()


def test_unsafe_json_commands_against_parsing_every_command(spark):
    d = data_dir("sf0.01")
    expected = set()
    for key, value, part, off, _ in _commands_by_sql(d):
        bad_key, bad_value = not _strict_json(key), not _strict_json(value)
        if bad_key or bad_value:
            expected.add((part, off, key, value, bad_key, bad_value))
    got = {tuple(r) for r in batch.unsafe_json_commands(spark, d).collect()}
    assert got == expected
    assert expected  # the generated names include quotes and backslashes


def test_unsafe_json_on_hand_built_names(spark, tmp_path):
    # Names made up for the test: a quote that still yields valid JSON, one that does not, a
    # backslash, a valid escape and a control character.
    events = [("E", "a", 'x","y":"z'), ("E", "b", 'bad"'), ("E", "c", "back\\slash"),
              ("E", "d", "ok\\n"), ("E", "e\x01", "fine"), ("T", "b")]
    path = str(tmp_path / "t")
    frame(spark, rows(events)).write.parquet(f"{path}/alarm_registrations.parquet")
    got = sorted((r.src_offset, r.bad_key, r.bad_value)
                 for r in batch.unsafe_json_commands(spark, path).collect())
    assert got == [(1, True, False), (2, True, False), (4, False, True), (5, True, False)]


def test_changelog_replay_bounds_and_keys(spark):
    d = data_dir("odd")
    raw = pq.read_table(f"{d}/registration_records.parquet").to_pylist()
    first = {}
    for r in raw:
        first.setdefault(r["partition"], []).append(r["offset"])
    p0 = sorted(first[0])
    lo, hi = p0[10], p0[50] + 1  # a bound inside a gap still selects the offsets in range
    bounds = {0: (lo - 1, hi), 1: ("earliest", "latest")}
    got = {(r.partition, r.offset): (r.key, bytes(r.value) if r.value is not None else None)
           for r in codec.changelog_replay(spark, d, bounds).collect()}
    expected = {
        (r["partition"], r["offset"]): (
            None if r["key"] is None else r["key"].decode("utf-8", errors="replace"),
            r["value"],
        )
        for r in raw
        if (r["partition"] == 0 and lo - 1 <= r["offset"] < hi) or r["partition"] == 1
    }
    assert got == expected
    everything = codec.changelog_replay(spark, d).count()
    assert everything == len(raw)


def test_command_log_replay_range_and_order(spark):
    d = data_dir("odd")
    log = pq.read_table(f"{d}/command_log.parquet").to_pylist()
    offs = sorted({r["offset"] for r in log})
    start, end = offs[100], offs[400]
    got = [tuple(r) for r in batch.command_log_replay(spark, d, start, end).collect()]
    expected = sorted({(r["partition"], r["offset"], r["key"], r["value"])
                       for r in log if start <= r["offset"] < end}, key=lambda x: (x[0], x[1]))
    assert got == expected


def test_processing_timestamp_within_the_run(spark):
    d = data_dir("sf0.001")
    before = dt.datetime.now(dt.timezone.utc)
    rows_ = batch.processing_timestamps(spark, d).collect()
    after = dt.datetime.now(dt.timezone.utc)
    assert len(rows_) == len(_commands_by_sql(d))
    for r in rows_:
        ts = r.timestamp.replace(tzinfo=dt.timezone.utc) if r.timestamp.tzinfo is None else r.timestamp
        assert before <= ts <= after
        assert ts.microsecond % 1000 == 0


def test_provenance_headers_on_every_command(spark):
    d = data_dir("sf0.001")
    got = batch.command_headers(spark, d, user="ops", producer="relay", host="ws-7").collect()
    assert len(got) == len(_commands_by_sql(d))
    for r in got:
        assert [(h.key, bytes(h.value)) for h in r.headers] == [
            ("user", b"ops"), ("producer", b"relay"), ("host", b"ws-7")]


def test_write_command_topic_sequence(spark):
    d = data_dir("sf0.01")
    got = batch.write_command_topic(spark, d).collect()
    cmds = _commands_by_sql(d)
    assert len(got) == len(cmds)
    ts = {off: t for _, _, p, off, t in cmds}
    per_key = {}
    for r in got:
        per_key.setdefault(r.key, []).append((r.seq, ts[r.src_offset], r.src_offset))
        assert len(r.headers) == 3
    for key, items in per_key.items():
        items.sort()
        assert [s for s, _, _ in items] == list(range(1, len(items) + 1))
        assert [(t, o) for _, t, o in items] == sorted((t, o) for _, t, o in items)


def test_encode_job_writes_rejects(spark, tmp_path):
    d = data_dir("sf0.001")
    rejects = str(tmp_path / "rejects")
    encoded = codec.encode_registrations(spark, d, rejects_path=rejects).count()
    n_rejects = spark.read.parquet(rejects).count()
    assert encoded + n_rejects == spark.read.parquet(f"{d}/alarm_registrations.parquet").count()
    assert n_rejects > 0


@pytest.mark.parametrize("job", [codec.records_to_commands])
def test_records_to_commands_equals_translating_decoded_rows(spark, job):
    from pvrelay.operators import translate

    d = data_dir("sf0.01")
    decoded = codec.decode_registrations(spark, d)
    expected = sorted((r.src_partition, r.src_offset, r.key, r.value)
                      for r in translate.commands(decoded).collect())
    got = sorted((r.src_partition, r.src_offset, r.key, r.value) for r in job(spark, d).collect())
    assert got == expected and got


def test_flagship_key_topic_and_mask(spark):
    d = data_dir("sf0.001")
    got = batch.registrations_to_commands(spark, d, key_topic="t2", mask="v").collect()
    assert got
    for r in got:
        assert r.key.startswith('{"topic":"t2","channel":"')
        assert r.value is None or r.value.startswith('{"mask":"v","outkey":"')
