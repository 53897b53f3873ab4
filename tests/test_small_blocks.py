"""Blocked scans with tiny blocks on the generated tables: many carries, same results."""

import pytest

from pvrelay.operators import diagnostics, scan, translate
from pvrelay.plans import expected_sql as sql
from pvrelay.sources.tables import read_registrations

from tests.conftest import data_dir
from tests.helpers import assert_same


def _commands(regs):
    return translate.commands(regs, offsets_per_block=16)


CASES = [
    (_commands, sql.TRANSLATED_COMMANDS),
    (lambda r: translate.translation_trace(r, offsets_per_block=16), sql.TRANSLATION_TRACE),
    (lambda r: diagnostics.channel_changes(r, offsets_per_block=16), sql.CHANNEL_CHANGES),
    (lambda r: diagnostics.timestamp_inversions(r, offsets_per_block=16), sql.TIMESTAMP_INVERSIONS),
    (
        lambda r: diagnostics.foreign_unsubscribes(
            r, offsets_per_block=16, micros_per_block=60_000_000
        ),
        sql.FOREIGN_UNSUBSCRIBES,
    ),
    (
        lambda r: diagnostics.live_channels_after_translation(r, offsets_per_block=16),
        sql.LIVE_CHANNELS_AFTER_TRANSLATION,
    ),
    (
        lambda r: diagnostics.subscription_spans(
            r, offsets_per_block=16, micros_per_block=60_000_000
        ),
        sql.SUBSCRIPTION_SPANS,
    ),
]


@pytest.mark.parametrize("hot_rows", [0, 100])
@pytest.mark.parametrize("job,query", CASES, ids=[
    "commands", "trace", "channel_changes", "timestamp_inversions", "foreign_unsubscribes",
    "live_after_translation", "subscription_spans"])
def test_tiny_blocks_match_sql(spark, monkeypatch, job, query, hot_rows):
    monkeypatch.setattr(scan, "HOT_ROWS", hot_rows)
    d = data_dir("sf0.01")
    assert_same(job(read_registrations(spark, d)), d, query)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_archive_duplicates_without_broadcast(spark, scale):
    """The shuffle-join path used when duplicate keys are too many to broadcast."""
    d = data_dir(scale)
    job = diagnostics.archive_duplicates(read_registrations(spark, d), max_broadcast_keys=0)
    assert_same(job, d, sql.ARCHIVE_DUPLICATES)
