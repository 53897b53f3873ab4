"""The registry-framed Avro codec: fixed bytes, round trips, corrupt frames, validation."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from pvrelay import schemas

from tests.conftest import data_dir
from tests.helpers import norm

# A minimal writer schema for registrations: an EPICS and a non-EPICS source branch, three fields.
STANDIN = {
    "type": "record", "name": "Alarm", "fields": [
        {"name": "source", "type": [
            {"type": "record", "name": "OtherSource", "fields": []},
            {"type": "record", "name": "EPICSSource", "fields": [{"name": "pv", "type": "string"}]}]},
        {"name": "action", "type": "string"},
        {"name": "location", "type": {"type": "array", "items": "string"}},
        {"name": "screencommand", "type": "string"}]}

EPICS_BODY = bytes.fromhex("02106368616e6e656c3108626173650206494e4a00022f")
OTHER_BODY = bytes.fromhex("0008626173650206494e4a00022f")
FRAME = bytes.fromhex("0000000001")
TS = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def registry(spark, schema=STANDIN):
    return spark.createDataFrame(
        [(1, "alarm-registrations-value", 1, json.dumps(schema), TS),
         (3, "alarm-registrations-key", 1, '"string"', TS)],
        schemas.SCHEMA_VERSIONS,
    )


def records(spark, values, keys=None):
    keys = keys or [b"alarm1"] * len(values)
    data = [(k, v, "alarm-registrations", 0, i, TS, 0, None) for i, (k, v) in enumerate(zip(keys, values))]
    return spark.createDataFrame(data, schemas.RECORDS)


# Deliberately corrupted values, made up for the test.
CORRUPT = {
    "empty": b"",
    "wrong first byte": bytes.fromhex("0100000001") + EPICS_BODY,
    "unknown schema id": bytes.fromhex("0000000063") + EPICS_BODY,
    "key schema id": bytes.fromhex("0000000003") + EPICS_BODY,
    "truncated body": FRAME + bytes.fromhex("02106368"),
    "bytes left over": FRAME + EPICS_BODY + b"\x00",
    "short frame": bytes.fromhex("000000"),
}


def test_generated_topic_decodes(spark):
    from pvrelay.plans import codec

    d = data_dir("sf0.01")
    df = codec.decode_registrations(spark, d)
    assert df.count() == spark.read.parquet(f"{d}/registration_records.parquet").count()
    kinds = {r.k for r in df.select(F.col("registration.source.kind").alias("k")).distinct().collect()}
    assert {"EPICSSource", "OtherSource", "CalcSource"} <= kinds
