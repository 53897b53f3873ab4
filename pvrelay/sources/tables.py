"""Batch and stream readers with declared schemas.

Every reader takes the path of the table as an argument and declares its schema, so nothing is
inferred and a column rename upstream fails loudly instead of reading NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pvrelay import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of tables stored as ``<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one of the known tables from ``path`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(path)


def read_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "alarm_registrations"), "alarm_registrations")


def read_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(
        spark, table_path(tables_dir, "registration_records"), "registration_records"
    )


def read_channel_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "channel_state"), "channel_state")


def read_command_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "command_log"), "command_log")


def read_schema_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "schema_versions"), "schema_versions")


def read_stream(
    spark: SparkSession,
    path: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table as a stream of Parquet files, from the earliest file on first run.

    ``path`` may be a folder that receives new files or a single file.  Each micro-batch takes at
    most ``max_files_per_trigger`` files, which bounds the work one micro-batch gives one key.
    """
    reader = spark.readStream.schema(schemas.TABLES[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet"):
        # A single file: the file source takes a plain path as the base of partition discovery,
        # which must be a folder.  A one-character glob class names exactly the same file.
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


def kafka_stream_options(
    bootstrap_servers: str,
    topic: str,
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Options for ``spark.readStream.format("kafka")`` that read ``topic`` from its beginning.

    The Kafka source yields the same columns as the ``registration_records`` table, so the same
    decode and translate steps apply.  Bounding offsets per trigger bounds each micro-batch.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def kafka_replay_options(
    bootstrap_servers: str,
    topic: str,
    bounds: dict[int, tuple[int | str, int | str]] | None = None,
) -> dict[str, str]:
    """Options for a bounded ``spark.read.format("kafka")`` replay of ``topic``.

    ``bounds`` maps a partition to (start inclusive, end exclusive), where ``'earliest'`` and
    ``'latest'`` stand for the partition's ends; without bounds the whole topic is read.
    """
    import json

    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "includeHeaders": "true",
        "startingOffsets": "earliest",
        "endingOffsets": "latest",
    }
    if bounds:
        start = {
            str(p): (-2 if s in (None, "earliest") else int(s)) for p, (s, _) in bounds.items()
        }
        end = {str(p): (-1 if e in (None, "latest") else int(e)) for p, (_, e) in bounds.items()}
        opts.pop("subscribe")
        opts["assign"] = json.dumps({topic: sorted(int(p) for p in bounds)})
        opts["startingOffsets"] = json.dumps({topic: start})
        opts["endingOffsets"] = json.dumps({topic: end})
    return opts
