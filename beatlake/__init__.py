"""beatlake: a Spark-native lakehouse for music-streaming event topics.

Raw broker deliveries (one JSON event per record) are parsed and split into
bronze rows and dead letters, refined into pseudonymized silver rows with an
identity vault, and folded into gold dimensions and 5-minute facts.  Run-log
markers drive incremental batch jobs; Structured Streaming drives ingest and
the live sliding-window KPIs.  Every operator is a DataFrame -> DataFrame
function; jobs compose them and write partitioned Parquet tables.
"""

__version__ = "0.1.0"
