"""Topic sources.

In production a topic is read from the broker (``format("kafka")``), whose
rows carry ``partition``, ``offset``, ``timestamp`` and ``value``.  The same
columns stored as Parquet (a landed copy of the topic) can be read in batch or
as a file stream, so every job works on either.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlake.functions.payload import ENVELOPE_SCHEMA, Topic

_ENVELOPE_COLUMNS = ("partition", "offset", "timestamp", "value")


def table_path(folder: str, name: str) -> str:
    """Path of a stored table ``name`` inside a table folder."""
    return os.path.join(folder, f"{name}.parquet")


def read_topic(spark: SparkSession, folder: str, topic: Topic) -> DataFrame:
    """All deliveries of a landed topic, repeats included."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(table_path(folder, topic.table))


def topic_stream(
    spark: SparkSession,
    folder: str,
    topic: Topic,
    *,
    source_format: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A topic as a stream of envelopes, from its earliest position.

    ``source_format="kafka"`` subscribes to the broker topic named
    ``topic.name`` (pass ``kafka.bootstrap.servers`` and e.g.
    ``maxOffsetsPerTrigger`` in ``options``).  Otherwise the landed envelope
    file of ``folder`` whose name is the topic's table is streamed, or the files in the
    folder of that name; pass ``maxFilesPerTrigger`` to throttle.
    """
    opts = dict(options or {})
    if source_format == "kafka":
        reader = spark.readStream.format("kafka").option("subscribe", topic.name)
        reader = reader.option("startingOffsets", "earliest").options(**opts)
        stream = reader.load()
    else:
        reader = spark.readStream.format(source_format).schema(ENVELOPE_SCHEMA)
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, topic.table))
        if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
            stream = reader.options(**opts).load(path.toString())
        else:
            stream = reader.option("pathGlobFilter", path.getName()).options(**opts).load(folder)
    return stream.select(*[F.col(c) for c in _ENVELOPE_COLUMNS])
