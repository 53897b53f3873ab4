"""pvrelay: turn a keyed changelog of alarm registrations into channel commands with Spark.

An alarm registration names an alarm (the record key) and, for alarms backed by a
control-system channel, the channel (process variable, "PV") to monitor.  A NULL value is a
delete.  The jobs in this package re-key that changelog by channel and emit the subscribe and
unsubscribe commands a channel-monitoring connector consumes, in batch and in Structured
Streaming, plus the audits, compactions and codecs around that translation.

Layout:
    functions/  column expressions (classification, command text, headers, JSON checks)
    sources/    table and stream readers, the Avro wire codec, the command-topic sink
    operators/  DataFrame -> DataFrame operators (translation, compaction, diagnostics)
    plans/      whole jobs over a folder of tables, each taking (spark, tables_dir)
    streaming/  Structured Streaming translation, monitors and the service entry point
"""

__version__ = "0.1.0"

APP_NAME = "pvrelay"
