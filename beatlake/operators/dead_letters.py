"""Why deliveries were rejected: the first cause that applies, and the fields at fault."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatlake.functions.payload import PARSE_OPTIONS, Topic, is_one_json_value, nested_in, value_text

BAD_FIELD = "bad_field"


def cause(text: Column) -> Column:
    """First reason that applies to the text of a rejected delivery."""
    return (
        F.when(text.isNull(), "missing")
        .when(~F.is_valid_utf8(text), "not_utf8")
        .when(text.rlike(r"\A[ \t\r\n]*\z"), "blank")
        .when(~is_one_json_value(text), "malformed")
        .when(~text.rlike(r"\A[ \t\r\n]*\{"), "not_object")
        .otherwise(BAD_FIELD)
    )


def misfits(text: Column, topic: Topic) -> Column:
    """Names of the declared fields whose value is given but doesn't fit the declared type."""
    given = F.from_json(text, "map<string,string>", PARSE_OPTIONS)
    typed = F.from_json(text, topic.schema, PARSE_OPTIONS)

    def misfit(name: str, kind: T.DataType) -> Column:
        value = typed.getField(name)
        wrong = nested_in(text, typed, [name]) if isinstance(kind, T.StringType) else value.isNull()
        if isinstance(kind, T.DoubleType):
            wrong = wrong | (F.abs(value) == float("inf"))
        return F.when(given.getItem(name).isNotNull() & wrong, F.lit(name))

    return F.array_compact(F.array(*[misfit(name, kind) for name, kind in topic.fields]))


def causes_by_hour(classified: dict[Topic, DataFrame]) -> DataFrame:
    """Per topic, UTC hour of arrival, cause and field: rejected deliveries and distinct records.

    A delivery with several fields at fault counts once for each of them. Deliveries are first
    counted per record, so an hour full of rejected ones is combined before it is shuffled.
    """
    parts = []
    for topic, deliveries in classified.items():
        text = value_text(F.col("value"))
        dead = deliveries.where(~F.col("_valid")).withColumn("cause", cause(text))
        fields = F.when(F.col("cause") == BAD_FIELD, misfits(text, topic))
        parts.append(dead.select(
            F.lit(topic.name).alias("topic"), F.window("ingested_at", "1 hour").start.alias("hour_start"), "cause",
            "kafka_partition", "kafka_offset", F.explode_outer(fields).alias("field"),
        ))
    keys = ["topic", "hour_start", "cause", "field"]
    records = reduce(DataFrame.unionByName, parts).groupBy(*keys, "kafka_partition", "kafka_offset").agg(F.count(F.lit(1)).alias("n"))
    return records.groupBy(*keys).agg(F.sum("n").alias("dead_letters"), F.count(F.lit(1)).alias("distinct_records"))
