"""Command keys are read as strict JSON, and only string members name a channel."""

from pvrelay.operators.diagnostics import live_channels_in_log

CHANNELS = {
    '{"topic":"alarm-activations","channel":"plain"}': "plain",
    ' { "channel" : "sp\\u0061ced " , "topic" : "alarm-activations" } ': "spaced ",
    '{"topic":"alarm-activations","channel":"5"}': "5",
    '{"topic":"alarm-activations","channel":5}': None,
    '{"topic":"alarm-activations","channel":true}': None,
    '{"topic":"alarm-activations","channel":null}': None,
    '{"topic":"alarm-activations","channel":{"name":"x"}}': None,
    "{'topic':'alarm-activations','channel':'single quotes'}": None,
    '{"topic":"alarm-activations","channel":"trailing"} text': None,
    '{"topic":"alarm-activations","channel":"trailing"}]': None,
    '{"topic":"alarm-activations","channel":"trailing"},1': None,
    '{"topic":"alarm-activations","channel":"trailing"},"end"': None,
    '{"topic":"alarm-activations","channel":"quote"d"}': None,
    '{"topic":"another","channel":"other topic"}': None,
    '["alarm-activations"]': None,
    "": None,
}


def test_only_string_members_of_whole_objects_are_channels(spark):
    log = spark.createDataFrame(
        [(k, "v", 0, i) for i, k in enumerate(CHANNELS)], "key string, value string, partition int, offset bigint")
    assert {r.channel for r in live_channels_in_log(log).collect()} == {c for c in CHANNELS.values() if c}
