"""Expected-result SQL (DuckDB dialect) stating what the batch jobs return.

Each constant runs over views named after the tables (alarm_registrations, command_log,
channel_state, ...) and spells out a job's result the slow, obvious way: one window per whole
key.  Tests compare the jobs with these statements.
"""

# Distinct records of the changelog with their kind and own channel.
_RECORDS = """
records AS (
  SELECT DISTINCT ON (src_partition, src_offset)
    alarm, src_partition, src_offset, src_timestamp,
    CASE WHEN registration IS NULL THEN 'tombstone'
         WHEN registration.source.kind = 'EPICSSource' THEN 'epics'
         ELSE 'other' END AS kind,
    CASE WHEN registration IS NOT NULL AND registration.source.kind = 'EPICSSource'
         THEN coalesce(registration.source.pv, 'null') END AS channel
  FROM alarm_registrations
)"""

# Each record with the channel its command uses: own channel for an EPICS upsert, the latest
# earlier EPICS channel of the alarm for a delete.
_RESOLVED = (
    "WITH"
    + _RECORDS
    + """,
resolved AS (
  SELECT *,
    CASE WHEN kind = 'epics' THEN channel
         WHEN kind = 'tombstone' THEN last_value(channel IGNORE NULLS) OVER (
           PARTITION BY alarm ORDER BY src_offset
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS cmd_channel
  FROM records WHERE kind <> 'other'
),
commands AS (
  SELECT '{"topic":"alarm-activations","channel":"' || cmd_channel || '"}' AS key,
         CASE WHEN kind = 'epics' THEN '{"mask":"a","outkey":"' || alarm || '"}' END AS value,
         cmd_channel AS channel, alarm, kind = 'tombstone' AS is_delete,
         src_partition, src_offset, src_timestamp
  FROM resolved WHERE cmd_channel IS NOT NULL
)"""
)

TRANSLATED_COMMANDS = (
    _RESOLVED + "\nSELECT key, value, src_partition, src_offset, src_timestamp FROM commands"
)

REKEYED_BY_CHANNEL = (
    _RESOLVED
    + "\nSELECT channel, alarm, is_delete, src_partition, src_offset FROM commands"
)

RESOLVED_TOMBSTONES = (
    _RESOLVED
    + "\nSELECT alarm, src_partition, src_offset, channel FROM commands WHERE is_delete"
)

TRANSLATION_TRACE = (
    "WITH"
    + _RECORDS
    + """,
ordered AS (
  SELECT *, last_value(channel IGNORE NULLS) OVER (
      PARTITION BY alarm ORDER BY src_offset
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM records
),
traced AS (
  SELECT src_partition, src_offset, alarm,
    CASE WHEN kind = 'epics' THEN 'subscribe'
         WHEN kind = 'tombstone' AND earlier IS NOT NULL THEN 'unsubscribe'
         WHEN kind = 'tombstone' THEN 'unmatched'
         ELSE 'ignored' END AS outcome,
    CASE WHEN kind = 'epics' THEN channel WHEN kind = 'tombstone' THEN earlier END AS ch
  FROM ordered
)
SELECT src_partition, src_offset, alarm, outcome,
  CASE WHEN outcome IN ('subscribe', 'unsubscribe')
       THEN '{"topic":"alarm-activations","channel":"' || ch || '"}' END AS key,
  CASE WHEN outcome = 'subscribe' THEN '{"mask":"a","outkey":"' || alarm || '"}' END AS value
FROM traced"""
)

OUTCOME_COUNTS = (
    "WITH t AS ("
    + TRANSLATION_TRACE
    + ")\nSELECT src_partition, outcome, count(*) AS records FROM t GROUP BY ALL"
)

TOMBSTONE_FLAGS = """
SELECT src_partition, src_offset, registration IS NULL AS is_tombstone FROM alarm_registrations"""

EPICS_UPSERTS = """
SELECT * FROM alarm_registrations
WHERE registration IS NOT NULL AND registration.source.kind = 'EPICSSource'"""

CHANGELOG_ROWS = "SELECT * FROM alarm_registrations"

CHANNEL_PER_ROW = """
SELECT src_partition, src_offset,
  CASE WHEN registration IS NOT NULL AND registration.source.kind = 'EPICSSource'
       THEN coalesce(registration.source.pv, 'null') END AS channel
FROM alarm_registrations"""

COMMAND_KEYS = (
    "WITH"
    + _RECORDS
    + """
SELECT DISTINCT channel, '{"topic":"alarm-activations","channel":"' || channel || '"}' AS key
FROM records WHERE kind = 'epics'"""
)

COMMAND_VALUES = (
    "WITH"
    + _RECORDS
    + """
SELECT alarm, src_partition, src_offset,
  CASE WHEN kind <> 'tombstone' THEN '{"mask":"a","outkey":"' || alarm || '"}' END AS value
FROM records WHERE alarm IS NOT NULL"""
)

LATEST_EPICS_REGISTRATION = """
SELECT alarm, pv, src_offset FROM (
  SELECT alarm, registration.source.pv AS pv, src_offset,
    row_number() OVER (PARTITION BY alarm ORDER BY src_offset DESC) AS n
  FROM alarm_registrations
  WHERE alarm IS NOT NULL AND registration IS NOT NULL
    AND registration.source.kind = 'EPICSSource')
WHERE n = 1"""

LATEST_EPICS_CHANNEL_STATE = "SELECT alarm, pv FROM (" + LATEST_EPICS_REGISTRATION + ")"

CURRENT_REGISTRATIONS = """
SELECT alarm, registration, src_partition, src_offset FROM (
  SELECT *, row_number() OVER (PARTITION BY alarm ORDER BY src_offset DESC) AS n
  FROM alarm_registrations WHERE alarm IS NOT NULL)
WHERE n = 1 AND registration IS NOT NULL"""

COMPACTED_COMMAND_LOG_WITH_TOMBSTONES = """
SELECT key, value, partition, "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, partition DESC) AS n
  FROM command_log)
WHERE n = 1"""

COMPACTED_COMMAND_LOG = (
    "SELECT * FROM (" + COMPACTED_COMMAND_LOG_WITH_TOMBSTONES + ") WHERE value IS NOT NULL"
)

LIVE_CHANNELS_AFTER_TRANSLATION = (
    _RESOLVED
    + """
SELECT key, value, channel, alarm FROM (
  SELECT *, row_number() OVER (
      PARTITION BY key ORDER BY src_timestamp DESC, src_partition DESC, src_offset DESC) AS n
  FROM commands)
WHERE n = 1 AND value IS NOT NULL"""
)

_CURRENT_EPICS_CHANNELS = """
current_epics AS (
  SELECT alarm, coalesce(registration.source.pv, 'null') AS channel FROM (
    SELECT *, row_number() OVER (PARTITION BY alarm ORDER BY src_offset DESC) AS n
    FROM alarm_registrations WHERE alarm IS NOT NULL)
  WHERE n = 1 AND registration IS NOT NULL AND registration.source.kind = 'EPICSSource'
)"""

CHANNEL_COLLISIONS = (
    "WITH"
    + _CURRENT_EPICS_CHANNELS
    + """
SELECT channel, list_sort(list(alarm)) AS alarms, count(*) AS n_alarms
FROM current_epics GROUP BY channel HAVING count(*) >= 2"""
)

CHANNEL_CHANGES = (
    "WITH"
    + _RECORDS
    + """
SELECT alarm, src_partition, src_offset, old_channel, channel AS new_channel FROM (
  SELECT *, lag(channel) OVER (PARTITION BY alarm ORDER BY src_offset) AS old_channel
  FROM records WHERE kind = 'epics' AND alarm IS NOT NULL)
WHERE old_channel IS NOT NULL AND old_channel <> channel"""
)

FOREIGN_UNSUBSCRIBES = (
    _RESOLVED
    + """
SELECT src_partition, src_offset, key, alarm AS deleting_alarm, owner_alarm FROM (
  SELECT *, last_value(CASE WHEN NOT is_delete THEN alarm END IGNORE NULLS) OVER (
      PARTITION BY key ORDER BY src_timestamp, src_partition, src_offset
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS owner_alarm
  FROM commands)
WHERE is_delete AND owner_alarm IS NOT NULL AND owner_alarm <> alarm"""
)

ORPHANED_SUBSCRIPTIONS = (
    "WITH live AS ("
    + LIVE_CHANNELS_AFTER_TRANSLATION
    + "),"
    + _CURRENT_EPICS_CHANNELS
    + """
SELECT channel, alarm FROM live
WHERE channel NOT IN (SELECT channel FROM current_epics)"""
)

CHANNEL_RECONCILIATION = (
    "WITH live_keys AS ("
    + COMPACTED_COMMAND_LOG
    + """),
live AS (
  SELECT DISTINCT json_extract_string(key, '$.channel') AS channel FROM live_keys
  WHERE json_valid(key) AND json_extract_string(key, '$.topic') = 'alarm-activations'
    AND json_extract_string(key, '$.channel') IS NOT NULL
),"""
    + _CURRENT_EPICS_CHANNELS
    + """,
required AS (SELECT DISTINCT channel FROM current_epics)
SELECT channel, 'missing' AS status FROM required WHERE channel NOT IN (SELECT channel FROM live)
UNION ALL
SELECT channel, 'extra' AS status FROM live WHERE channel NOT IN (SELECT channel FROM required)"""
)

CHANNEL_CHURN = """
WITH records AS (SELECT DISTINCT ON (partition, "offset") * FROM command_log),
per_key AS (
  SELECT key, count(value) AS subscribes, count(*) - count(value) AS unsubscribes,
         min("offset") AS first_offset, max("offset") AS last_offset
  FROM records GROUP BY key)
SELECT *, CAST(dense_rank() OVER (ORDER BY subscribes + unsubscribes DESC) AS INTEGER) AS rank
FROM per_key"""

COMMAND_LOG_REPLAY = """
SELECT DISTINCT ON (partition, "offset") partition, "offset", key, value
FROM command_log ORDER BY partition, "offset\""""

PARTITION_OFFSETS = """
WITH records AS (SELECT DISTINCT ON (src_partition, src_offset) * FROM alarm_registrations)
SELECT src_partition, min(src_offset) AS first_offset, max(src_offset) AS last_offset,
  count(*) AS records, max(src_offset) - min(src_offset) + 1 - count(*) AS gaps,
  min(src_timestamp) AS first_timestamp, max(src_timestamp) AS last_timestamp
FROM records GROUP BY src_partition"""

ARCHIVE_DUPLICATES = """
WITH variants AS (SELECT *, count(*) AS n FROM alarm_registrations GROUP BY ALL)
SELECT src_partition, src_offset, sum(n)::BIGINT AS copies, count(*) > 1 AS conflicting
FROM variants GROUP BY src_partition, src_offset HAVING sum(n) > 1"""

BLOCKING_NULL_KEYS = """
SELECT DISTINCT ON (src_partition, src_offset) src_partition, src_offset, src_timestamp,
  CASE WHEN registration IS NULL THEN 'tombstone' ELSE 'epics' END AS kind
FROM alarm_registrations
WHERE alarm IS NULL
  AND (registration IS NULL OR registration.source.kind = 'EPICSSource')"""

TIMESTAMP_INVERSIONS = """
WITH records AS (SELECT DISTINCT ON (src_partition, src_offset) * FROM alarm_registrations),
scanned AS (
  SELECT src_partition, src_offset, src_timestamp, max(src_timestamp) OVER (
      PARTITION BY src_partition ORDER BY src_offset
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM records)
SELECT src_partition, src_offset, src_timestamp,
  epoch_us(max_before) - epoch_us(src_timestamp) AS lag_us
FROM scanned WHERE max_before > src_timestamp"""

MERGED_CHANNEL_STATE = (
    "WITH latest AS ("
    + LATEST_EPICS_REGISTRATION
    + """)
SELECT coalesce(l.alarm, s.alarm) AS alarm,
  CASE WHEN l.alarm IS NOT NULL THEN l.pv ELSE s.pv END AS pv
FROM channel_state s FULL OUTER JOIN latest l ON s.alarm = l.alarm"""
)

# Translation seeded with saved state: each saved channel acts as an EPICS upsert placed before
# every record of its alarm.
RESUMED_COMMANDS = (
    "WITH"
    + _RECORDS
    + """,
seeded AS (
  SELECT alarm, src_partition, src_offset, src_timestamp, kind, channel, 1 AS real FROM records
  WHERE kind <> 'other'
  UNION ALL
  SELECT alarm, NULL, NULL, NULL, 'epics', coalesce(pv, 'null'), 0 FROM channel_state
),
resolved AS (
  SELECT *,
    CASE WHEN kind = 'epics' THEN channel
         ELSE last_value(channel IGNORE NULLS) OVER (
           PARTITION BY alarm ORDER BY real, src_offset
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS cmd_channel
  FROM seeded
)
SELECT '{"topic":"alarm-activations","channel":"' || cmd_channel || '"}' AS key,
  CASE WHEN kind = 'epics' THEN '{"mask":"a","outkey":"' || alarm || '"}' END AS value,
  src_partition, src_offset, src_timestamp
FROM resolved WHERE real = 1 AND cmd_channel IS NOT NULL"""
)

LIVE_COMMAND_DRIFT = (
    "WITH archived AS ("
    + COMPACTED_COMMAND_LOG
    + "), translated AS ("
    + LIVE_CHANNELS_AFTER_TRANSLATION
    + """)
SELECT coalesce(a.key, t.key) AS key, a.value AS archived_value, t.value AS translated_value,
  CASE WHEN a.key IS NULL THEN 'missing' WHEN t.key IS NULL THEN 'extra' ELSE 'stale' END AS status
FROM archived a FULL OUTER JOIN translated t ON a.key = t.key
WHERE a.key IS NULL OR t.key IS NULL OR a.value <> t.value"""
)

ALARM_ACTIVITY = (
    "WITH t AS ("
    + TRANSLATION_TRACE
    + "), c AS ("
    + CHANNEL_CHANGES
    + ")"
    + """, r AS (SELECT DISTINCT ON (src_partition, src_offset) * FROM alarm_registrations)
SELECT t.alarm, min(t.src_partition) AS src_partition, count(*) AS records,
  count(*) FILTER (WHERE outcome = 'subscribe') AS subscribes,
  count(*) FILTER (WHERE outcome = 'unsubscribe') AS unsubscribes,
  count(*) FILTER (WHERE outcome = 'unmatched') AS unmatched,
  count(*) FILTER (WHERE outcome = 'ignored') AS ignored,
  coalesce((SELECT count(*) FROM c WHERE c.alarm = t.alarm), 0) AS channel_changes,
  coalesce((SELECT count(DISTINCT coalesce(r.registration.source.pv, 'null')) FROM r
            WHERE r.alarm = t.alarm AND r.registration IS NOT NULL
              AND r.registration.source.kind = 'EPICSSource'), 0) AS channels,
  min(t.src_offset) AS first_offset, max(t.src_offset) AS last_offset
FROM t WHERE t.alarm IS NOT NULL GROUP BY t.alarm"""
)

SUBSCRIPTION_SPANS = (
    _RESOLVED
    + """,
spans AS (
  SELECT *,
    lead(src_timestamp) OVER w AS ended_at,
    lead(is_delete) OVER w AS next_is_delete
  FROM commands
  WINDOW w AS (PARTITION BY key ORDER BY src_timestamp, src_partition, src_offset)
)
SELECT key, alarm, src_partition, src_offset, src_timestamp AS subscribed_at, ended_at,
  CASE WHEN next_is_delete IS NULL THEN NULL
       WHEN next_is_delete THEN 'unsubscribe' ELSE 'resubscribe' END AS ended_by
FROM spans WHERE NOT is_delete"""
)

SOURCE_TRANSITIONS = """
WITH records AS (
  SELECT DISTINCT ON (src_partition, src_offset)
    alarm, src_partition, src_offset,
    CASE WHEN registration IS NULL THEN 'tombstone' ELSE registration.source.kind END AS kind,
    CASE WHEN registration IS NOT NULL AND registration.source.kind = 'EPICSSource'
         THEN coalesce(registration.source.pv, 'null') END AS channel
  FROM alarm_registrations WHERE alarm IS NOT NULL
),
ordered AS (
  SELECT *, lag(kind) OVER w AS old_kind, lag(channel) OVER w AS old_channel,
    row_number() OVER w AS n
  FROM records WINDOW w AS (PARTITION BY alarm ORDER BY src_offset, src_partition)
)
SELECT alarm, src_partition, src_offset, old_kind, old_channel, kind AS new_kind,
  channel AS new_channel
FROM ordered
WHERE n > 1 AND (old_kind IS DISTINCT FROM kind OR old_channel IS DISTINCT FROM channel)"""
