"""Every batch job against its expected-result SQL, on generated tables and on the dirty copy."""

import pytest

from pvrelay.plans import batch
from pvrelay.plans import expected_sql as sql

from tests.conftest import data_dir
from tests.helpers import assert_same

CASES = [
    (batch.tombstone_filter, sql.TOMBSTONE_FLAGS),
    (batch.source_type_filter, sql.EPICS_UPSERTS),
    (batch.channel_projection, sql.CHANNEL_PER_ROW),
    (batch.command_keys, sql.COMMAND_KEYS),
    (batch.command_values, sql.COMMAND_VALUES),
    (batch.rekey_by_channel, sql.REKEYED_BY_CHANNEL),
    (batch.resolve_tombstones, sql.RESOLVED_TOMBSTONES),
    (batch.latest_registration, sql.LATEST_EPICS_REGISTRATION),
    (batch.translation_trace, sql.TRANSLATION_TRACE),
    (batch.outcome_counts, sql.OUTCOME_COUNTS),
    (batch.current_registrations, sql.CURRENT_REGISTRATIONS),
    (batch.compact_command_log, sql.COMPACTED_COMMAND_LOG),
    (batch.compact_command_log_keep_tombstones, sql.COMPACTED_COMMAND_LOG_WITH_TOMBSTONES),
    (batch.merge_live_channels, sql.COMPACTED_COMMAND_LOG),
    (batch.live_channels_after_translation, sql.LIVE_CHANNELS_AFTER_TRANSLATION),
    (batch.channel_collisions, sql.CHANNEL_COLLISIONS),
    (batch.channel_changes, sql.CHANNEL_CHANGES),
    (batch.foreign_unsubscribes, sql.FOREIGN_UNSUBSCRIBES),
    (batch.orphaned_subscriptions, sql.ORPHANED_SUBSCRIPTIONS),
    (batch.channel_reconciliation, sql.CHANNEL_RECONCILIATION),
    (batch.channel_churn, sql.CHANNEL_CHURN),
    (batch.command_log_replay, sql.COMMAND_LOG_REPLAY),
    (batch.partition_offsets, sql.PARTITION_OFFSETS),
    (batch.archive_duplicates, sql.ARCHIVE_DUPLICATES),
    (batch.blocking_null_keys, sql.BLOCKING_NULL_KEYS),
    (batch.timestamp_inversions, sql.TIMESTAMP_INVERSIONS),
    (batch.merge_channel_state, sql.MERGED_CHANNEL_STATE),
    (batch.translate_resume, sql.RESUMED_COMMANDS),
    (batch.live_command_drift, sql.LIVE_COMMAND_DRIFT),
    (batch.alarm_activity, sql.ALARM_ACTIVITY),
    (batch.subscription_spans, sql.SUBSCRIPTION_SPANS),
    (batch.source_transitions, sql.SOURCE_TRANSITIONS),
]


def _translation_cmds(spark, d):
    return batch.registrations_to_commands(spark, d).select(
        "key", "value", "src_partition", "src_offset", "src_timestamp"
    )


CASES.append((_translation_cmds, sql.TRANSLATED_COMMANDS))


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, query):
    d = data_dir("sf0.01")
    assert_same(job(spark, d), d, query)


# The dirty copy holds tombstones and EPICS upserts without an alarm name, which stop the
# translation; the jobs that never translate must still match there.
ODD_CASES = [
    (batch.tombstone_filter, sql.TOMBSTONE_FLAGS),
    (batch.source_type_filter, sql.EPICS_UPSERTS),
    (batch.channel_projection, sql.CHANNEL_PER_ROW),
    (batch.command_keys, sql.COMMAND_KEYS),
    (batch.command_values, sql.COMMAND_VALUES),
    (batch.latest_registration, sql.LATEST_EPICS_REGISTRATION),
    (batch.current_registrations, sql.CURRENT_REGISTRATIONS),
    (batch.compact_command_log, sql.COMPACTED_COMMAND_LOG),
    (batch.compact_command_log_keep_tombstones, sql.COMPACTED_COMMAND_LOG_WITH_TOMBSTONES),
    (batch.merge_live_channels, sql.COMPACTED_COMMAND_LOG),
    (batch.channel_collisions, sql.CHANNEL_COLLISIONS),
    (batch.channel_changes, sql.CHANNEL_CHANGES),
    (batch.channel_churn, sql.CHANNEL_CHURN),
    (batch.command_log_replay, sql.COMMAND_LOG_REPLAY),
    (batch.partition_offsets, sql.PARTITION_OFFSETS),
    (batch.archive_duplicates, sql.ARCHIVE_DUPLICATES),
    (batch.blocking_null_keys, sql.BLOCKING_NULL_KEYS),
    (batch.timestamp_inversions, sql.TIMESTAMP_INVERSIONS),
    (batch.source_transitions, sql.SOURCE_TRANSITIONS),
]


@pytest.mark.parametrize("job,query", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_matches_sql_on_dirty_tables(spark, job, query):
    d = data_dir("odd")
    assert_same(job(spark, d), d, query)
