"""Declared schemas of every table and stream the jobs read or write.  Nothing is inferred."""

from pyspark.sql import types as T

HEADERS = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
)

SOURCE = T.StructType([T.StructField("kind", T.StringType()), T.StructField("pv", T.StringType())])

REGISTRATION = T.StructType(
    [
        T.StructField("source", SOURCE),
        T.StructField("action", T.StringType()),
        T.StructField("location", T.ArrayType(T.StringType())),
        T.StructField("screencommand", T.StringType()),
    ]
)

# Decoded registration changelog: key = alarm, NULL registration = delete.
REGISTRATIONS = T.StructType(
    [
        T.StructField("alarm", T.StringType()),
        T.StructField("registration", REGISTRATION),
        T.StructField("src_partition", T.IntegerType()),
        T.StructField("src_offset", T.LongType()),
        T.StructField("src_timestamp", T.TimestampType()),
        T.StructField("src_headers", HEADERS),
    ]
)

# Raw records as a Kafka source delivers them.
RECORDS = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField("headers", HEADERS),
    ]
)

# Per-alarm state: the last EPICS channel of each alarm.
CHANNEL_STATE = T.StructType(
    [T.StructField("alarm", T.StringType()), T.StructField("pv", T.StringType())]
)

# Archived channel-command topic.
COMMAND_LOG = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("headers", HEADERS),
    ]
)

SCHEMA_VERSIONS = T.StructType(
    [
        T.StructField("schema_id", T.IntegerType()),
        T.StructField("subject", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("schema", T.StringType()),
        T.StructField("registered_at", T.TimestampType()),
    ]
)

TABLES = {
    "alarm_registrations": REGISTRATIONS,
    "registration_records": RECORDS,
    "channel_state": CHANNEL_STATE,
    "command_log": COMMAND_LOG,
    "schema_versions": SCHEMA_VERSIONS,
    "damaged_records": RECORDS,
    "service_registrations": REGISTRATIONS,
    "service_commands": COMMAND_LOG,
}
