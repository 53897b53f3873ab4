"""Key-merges of live and state tables: laws over cuts and versioned, atomic replacement."""

import pytest

from pvrelay import schemas
from pvrelay.operators import translate
from pvrelay.plans import batch
from pvrelay.sources.tables import read_registrations

from tests.changelogs import frame, rows
from tests.conftest import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_saved_state_carries_over_between_runs(spark, tmp_path):
    """Three slices through one state folder, the second one repeated, equal one translation."""
    events = [("E", "a", "p"), ("E", "b", "q"), ("T", "a"), ("T", "c"), ("E", "a", "r"), ("T", "b"),
              ("T", "a"), ("E", "c", None), ("T", "b"), ("T", "c")]
    data = rows(events)
    root, got = str(tmp_path / "state"), []
    for run, (low, high) in enumerate([(0, 2), (2, 5), (5, 10)]):
        tables = tmp_path / f"slice{run}"
        frame(spark, data[low:high]).write.parquet(str(tables / "alarm_registrations.parquet"))
        spark.createDataFrame([("c", "old")], schemas.CHANNEL_STATE).write.parquet(
            str(tables / "channel_state.parquet"))
        attempts = [_rows(batch.translate_resume(spark, str(tables), root, run=run))
                    for _ in range(2 if run == 1 else 1)]
        assert attempts[0] == attempts[-1]
        got += attempts[-1]
    saved = spark.createDataFrame([("c", "old")], schemas.CHANNEL_STATE)
    assert sorted(got, key=repr) == _rows(translate.commands(frame(spark, data), seed_state=saved))


def test_resume_across_two_runs_equals_one_run(spark):
    """Translating a log in two slices, the second seeded with the state after the first,
    gives the commands of translating it whole."""
    events = [("E", "a", "p"), ("E", "b", "q"), ("T", "a"), ("E", "a", "r"), ("T", "b"),
              ("O", "a"), ("T", "a"), ("E", "c", None), ("T", "c")]
    whole = frame(spark, rows(events))
    expected = _rows(translate.commands(whole))
    for cut in range(len(events) + 1):
        first = frame(spark, rows(events)[:cut])
        second = frame(spark, rows(events)[cut:])
        empty = spark.createDataFrame([], schemas.CHANNEL_STATE)
        state = translate.merge_channel_state(empty, first)
        got = translate.commands(first).unionByName(translate.commands(second, seed_state=state))
        assert _rows(got) == expected, cut


def test_merge_channel_state_rejects_unnamed_epics(spark):
    from pyspark.errors import PySparkException

    empty = spark.createDataFrame([], schemas.CHANNEL_STATE)
    with pytest.raises(PySparkException):
        translate.merge_channel_state(empty, read_registrations(spark, data_dir("odd"))).collect()
