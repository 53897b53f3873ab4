"""Jobs over the raw registration topic: replay, validate, decode, encode and translate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvrelay.config import scratch_dir, written_copy
from pvrelay.operators import translate
from pvrelay.sources import avro, command_topic
from pvrelay.sources.tables import (
    kafka_replay_options,
    read_records,
    read_registrations,
    read_schema_versions,
)


def changelog_replay(
    spark: SparkSession,
    tables_dir: str,
    bounds: dict[int, tuple[int | str, int | str]] | None = None,
    bootstrap_servers: str | None = None,
    topic: str = "alarm-registrations",
) -> DataFrame:
    """Records between offsets per partition, as a console consumer prints them.

    ``bounds`` maps a partition to (start inclusive, end exclusive); ``'earliest'`` and
    ``'latest'`` (the defaults) mean the partition's first offset and one past its last.  A
    partition missing from a non-empty ``bounds`` is not read.  Columns: partition, offset, key
    (UTF-8, invalid bytes as U+FFFD), value (bytes unchanged), timestamp.  With
    ``bootstrap_servers`` the live topic is read instead of the archived table, with the bounds
    pushed to the Kafka source.
    """
    if bootstrap_servers:
        opts = kafka_replay_options(bootstrap_servers, topic, bounds)
        records = spark.read.format("kafka").options(**opts).load()
        bounds = None
    else:
        records = read_records(spark, tables_dir)
    if bounds:
        cond = F.lit(False)
        for part, (start, end) in bounds.items():
            c = F.col("partition") == part
            if start not in (None, "earliest"):
                c = c & (F.col("offset") >= int(start))
            if end not in (None, "latest"):
                c = c & (F.col("offset") < int(end))
            cond = cond | c
        records = records.filter(cond)
    return records.select(
        "partition",
        "offset",
        avro.alarm_from_key("key").alias("key"),
        "value",
        "timestamp",
    )


def validate_record_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw record: frame status, whether the key is missing, whether it blocks translation."""
    return avro.validate_frames(
        read_records(spark, tables_dir), read_schema_versions(spark, tables_dir)
    )


def decode_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records decoded into typed registration rows with their registered writer schemas."""
    return avro.decode_records(
        read_records(spark, tables_dir), read_schema_versions(spark, tables_dir)
    )


def encode_registrations(
    spark: SparkSession, tables_dir: str, rejects_path: str | None = None
) -> DataFrame:
    """Typed registrations encoded as framed Avro records under schema id 1.

    Rows the schema cannot represent are written to a reject table (``rejects_path``, which must
    not exist yet, or a fresh folder below the checkpoint folder) instead of the result.
    """
    records, rejects = avro.encode_registrations(
        read_registrations(spark, tables_dir), read_schema_versions(spark, tables_dir)
    )
    rejects.write.mode("errorifexists").parquet(
        rejects_path or scratch_dir(spark, "encode_rejects")
    )
    return records


def records_to_commands(
    spark: SparkSession, tables_dir: str, out_path: str | None = None
) -> DataFrame:
    """Decode the raw registration topic, translate it, and write the commands keyed by command
    key in log order.  Returns key, value, src_partition, src_offset, src_timestamp."""
    regs = avro.decode_records(
        read_records(spark, tables_dir), read_schema_versions(spark, tables_dir)
    )
    # The translation reads its input twice (block summaries and rows); decode once, slimly.
    regs = written_copy(translate.slim_registrations(regs), "records_to_commands_decoded")
    cmds = translate.commands(regs)
    out_path = out_path or scratch_dir(spark, "records_to_commands")
    command_topic.write_command_folder(cmds, out_path)
    return command_topic.read_commands(spark, out_path).select(
        "key", "value", "src_partition", "src_offset", "src_timestamp"
    )
