"""Expected-result SQL (DuckDB dialect) of the jobs in :mod:`pvrelay.plans.recovery`."""

from pvrelay.plans.expected_sql import TRANSLATED_COMMANDS

DIVERGED_KEYS = (
    "WITH translated AS ("
    + TRANSLATED_COMMANDS.replace("alarm_registrations", "service_registrations")
    + """),
expected AS (
  SELECT *, row_number() OVER (
    PARTITION BY key ORDER BY src_timestamp, src_partition, src_offset) AS position
  FROM translated),
archived AS (
  SELECT key, value, partition, "offset", row_number() OVER (
    PARTITION BY key ORDER BY "offset", partition) AS position
  FROM (SELECT DISTINCT ON (partition, "offset") * FROM service_commands)),
sides AS (
  SELECT coalesce(e.key, a.key) AS key, coalesce(e.position, a.position) AS position,
    CASE WHEN a.key IS NULL THEN 'missing' WHEN e.key IS NULL THEN 'extra'
         WHEN e.value IS DISTINCT FROM a.value THEN 'different' END AS divergence,
    e.value AS expected_value, src_partition, src_offset,
    a.value AS archived_value, a.partition AS archived_partition, a."offset" AS archived_offset
  FROM expected e FULL JOIN archived a ON e.key = a.key AND e.position = a.position),
counted AS (
  SELECT *, count(src_offset) OVER (PARTITION BY key) AS expected_count,
    count(archived_offset) OVER (PARTITION BY key) AS archived_count
  FROM sides)
SELECT DISTINCT ON (key) * FROM counted WHERE divergence IS NOT NULL ORDER BY key, position"""
)

REPAIR_COMMANDS = """
WITH current AS (
  SELECT DISTINCT ON (alarm) * FROM service_registrations WHERE alarm IS NOT NULL
  ORDER BY alarm, src_offset DESC, src_partition DESC),
held AS (
  SELECT DISTINCT ON (channel) alarm, channel
  FROM (SELECT *, coalesce(registration.source.pv, 'null') AS channel FROM current
        WHERE registration IS NOT NULL AND registration.source.kind = 'EPICSSource')
  ORDER BY channel, src_timestamp DESC, src_partition DESC, src_offset DESC),
needed AS (
  SELECT '{"topic":"alarm-activations","channel":"' || channel || '"}' AS key,
         '{"mask":"a","outkey":"' || alarm || '"}' AS value FROM held),
latest AS (
  SELECT DISTINCT ON (key) key, value FROM service_commands ORDER BY key, "offset" DESC, partition DESC),
live AS (
  SELECT * FROM latest WHERE value IS NOT NULL AND length(key) >= 42
    AND starts_with(key, '{"topic":"alarm-activations","channel":"') AND suffix(key, '"}'))
SELECT coalesce(n.key, l.key) AS key, n.value,
  CASE WHEN n.key IS NULL THEN 'orphaned' WHEN l.key IS NULL THEN 'missing' ELSE 'stale' END AS reason
FROM needed n FULL JOIN live l ON n.key = l.key WHERE n.value IS DISTINCT FROM l.value"""

REBUILT_CHANNEL_STATE = r"""
SELECT DISTINCT ON (alarm) alarm, pv FROM (
  SELECT regexp_extract(value, '^\{"mask":"a","outkey":"(.*)"\}$', 1, 's') AS alarm,
         regexp_extract(key, '^\{"topic":"alarm-activations","channel":"(.*)"\}$', 1, 's') AS pv,
         "offset", partition
  FROM command_log
  WHERE regexp_full_match(value, '\{"mask":"a","outkey":".*"\}', 's')
    AND regexp_full_match(key, '\{"topic":"alarm-activations","channel":".*"\}', 's'))
ORDER BY alarm, "offset" DESC, partition DESC"""
