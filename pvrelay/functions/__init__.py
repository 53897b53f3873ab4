"""Column expressions shared by batch and streaming jobs; all run inside the JVM."""

from pvrelay.functions.commands import (
    DEFAULT_KEY_TOPIC,
    DEFAULT_MASK,
    EPICS_KIND,
    alarm_from_value,
    channel_from_key,
    channel_of,
    command_key,
    command_value,
    is_epics,
    is_tombstone,
    checked_alarm,
    processing_timestamp,
    provenance_headers,
)
