"""Kafka options and the Kafka-shaped command frame (no broker needed)."""

import datetime as dt
import json
from pvrelay.sources.tables import kafka_replay_options, kafka_stream_options


def test_stream_options_read_from_earliest_with_headers():
    opts = kafka_stream_options("b:9092", "alarm-registrations", max_offsets_per_trigger=1000)
    assert opts["subscribe"] == "alarm-registrations"
    assert opts["startingOffsets"] == "earliest"
    assert opts["includeHeaders"] == "true"
    assert opts["maxOffsetsPerTrigger"] == "1000"


def test_replay_options_bound_each_partition():
    opts = kafka_replay_options("b:9092", "t", {0: ("earliest", 10), 3: (5, "latest")})
    assert json.loads(opts["assign"]) == {"t": [0, 3]}
    assert json.loads(opts["startingOffsets"]) == {"t": {"0": -2, "3": 5}}
    assert json.loads(opts["endingOffsets"]) == {"t": {"0": 10, "3": -1}}
    assert "subscribe" not in opts
    whole = kafka_replay_options("b:9092", "t")
    assert (whole["startingOffsets"], whole["endingOffsets"]) == ("earliest", "latest")
