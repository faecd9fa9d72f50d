"""Declared event payloads and the rule that decides whether a delivery is valid.

A delivery is valid when its value is UTF-8 text holding one JSON object whose
present fields fit the declared types.  Parsing uses ``from_json`` in
PERMISSIVE mode with a corrupt-record column, so it runs JVM-side inside
whole-stage code generation and never leaves the executor.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

# Broker envelope columns as a topic source delivers them.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Broker identity and arrival time as stored in bronze.
BROKER_COLUMNS = ("kafka_partition", "kafka_offset", "ingested_at")

_L, _I, _S, _D, _B = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(), T.BooleanType()

# Fields every event carries, in declared order (``auth`` is absent from logins).
_SHARED_HEAD = (("ts", _L), ("sessionId", _L))
_SHARED_TAIL = (
    ("level", _S),
    ("itemInSession", _I),
    ("city", _S),
    ("zip", _S),
    ("state", _S),
    ("userAgent", _S),
    ("lon", _D),
    ("lat", _D),
    ("userId", _L),
    ("lastName", _S),
    ("firstName", _S),
    ("gender", _S),
    ("registration", _L),
)
_SONG = (("artist", _S), ("song", _S), ("duration", _D))


@dataclass(frozen=True)
class Topic:
    """One event topic: its event name, envelope table and declared payload.

    ``leading`` fields come before the broker columns in bronze and
    ``trailing`` ones after them (page-view fields were added to a table that
    already held listen columns, so they follow the broker columns).
    """

    name: str
    table: str
    leading: tuple[tuple[str, T.DataType], ...]
    trailing: tuple[tuple[str, T.DataType], ...] = ()

    @property
    def fields(self) -> tuple[tuple[str, T.DataType], ...]:
        return self.leading + self.trailing

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t) for n, t in self.fields])

    @property
    def bronze_columns(self) -> list[str]:
        return [n for n, _ in self.leading] + list(BROKER_COLUMNS) + [n for n, _ in self.trailing]

    def has(self, field: str) -> bool:
        return any(n == field for n, _ in self.fields)


LISTENS = Topic(
    "listen_events",
    "listen_topic",
    _SHARED_HEAD + (("auth", _S),) + _SHARED_TAIL + _SONG,
)
PAGE_VIEWS = Topic(
    "page_view_events",
    "page_view_topic",
    _SHARED_HEAD + (("auth", _S),) + _SHARED_TAIL + _SONG,
    (("page", _S), ("method", _S), ("status", _I)),
)
LOGINS = Topic("auth_events", "auth_topic", _SHARED_HEAD + _SHARED_TAIL + (("success", _B),))
STATUS_CHANGES = Topic("status_change_events", "status_change_topic", _SHARED_HEAD + _SHARED_TAIL + (("auth", _S),))

CONSUMED = (LISTENS, PAGE_VIEWS)
ALL_TOPICS = (PAGE_VIEWS, LISTENS, LOGINS, STATUS_CHANGES)
BY_NAME = {t.name: t for t in ALL_TOPICS}

# Options that make from_json strict about numbers: quoted "NaN"/"Infinity"
# are text, not numbers, so they make a numeric field ill-typed.
PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
}


def value_text(value: Column) -> Column:
    """The raw value bytes as text, without validating the encoding."""
    return value.cast("string")


def parse_alone(text: Column, fields: list[T.StructField]) -> Column:
    """Parse JSON text as the only element of an array inside a larger object.

    The parser stops at the end of the first object it reads, so text after it
    would go unnoticed; inside the array, such text is malformed.
    """
    schema = T.StructType([
        T.StructField("objects", T.ArrayType(T.StructType(fields))),
        T.StructField("end", T.IntegerType()),
        T.StructField(CORRUPT, T.StringType()),
    ])
    return F.from_json(F.concat(F.lit('{"objects":['), text, F.lit('],"end":1}')), schema, PARSE_OPTIONS)


def is_one_json_value(text: Column) -> Column:
    """Whether text is exactly one value of standard JSON.

    The parser ignores what follows the first value, so the text is read once as the only
    element of an array and once as a member of an object: text that closes one of
    them early breaks the other.
    """
    elements = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", PARSE_OPTIONS)
    member = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), "map<string,string>", PARSE_OPTIONS)
    return (F.coalesce(F.size(elements), F.lit(-1)) == 1) & member.isNotNull()


def any_of(conditions: list[Column]) -> Column:
    """Whether one of the conditions holds; null counts as not."""
    return reduce(or_, [F.coalesce(condition, F.lit(False)) for condition in conditions], F.lit(False))


def once(value: Column) -> Column:
    """The same value as the output of a one-element ``explode``.

    A generator output cannot be inlined into later filters and fields, so the value is computed once a row.
    """
    return F.explode(F.array(value))


def with_quoted_numbers(text: Column, names: list[str]) -> Column:
    """JSON text in which the numbers of these text fields stand in quotes.

    The parser rewrites a bare number that it reads as text (``1.50`` becomes ``1.5``);
    in quotes it keeps every digit. Integers come out unchanged either way.
    """
    key = rf'"({"|".join(names)})"\s*:\s*'
    rewritten = rf"{key}-?[0-9]+[.eE]"
    number = rf"{key}(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}}])"
    return F.when(text.rlike(rewritten), F.regexp_replace(text, number, '"$1":"$2"')).otherwise(text)


def nested_in(text: Column, payload: Column, names: list[str]) -> Column:
    """Whether any of these text fields holds an object or array instead of a scalar.

    The parser turns both into text. Only text with a bracket besides its first brace can nest anything, and only
    where a field's text looks nested too is the value parsed again with its types, so ordinary events are parsed once.
    """
    brackets = text.contains("[") | (F.substring_index(text, "{", 2) != text)
    looks_nested = any_of([payload.getField(n).rlike(r"^\s*[\[{]") for n in names])
    kinds = [F.schema_of_variant(F.try_variant_get(F.try_parse_json(text), f"$.{n}", "variant")) for n in names]
    return F.when(brackets, F.when(looks_nested, any_of([kind.rlike("^(OBJECT|ARRAY)") for kind in kinds])).otherwise(F.lit(False))).otherwise(F.lit(False))


def single_object(text: Column, parsed: Column) -> Column:
    """The one object that ``parse_alone`` found in valid UTF-8 text, else null.

    Only text with a ``]`` can close the array around it early, so only such text is parsed again.
    """
    objects = parsed.getField("objects")
    alone = F.when(text.contains("]"), is_one_json_value(text)).otherwise(F.lit(True))
    whole = F.is_valid_utf8(text) & parsed.getField(CORRUPT).isNull() & (parsed.getField("end") == 1) & (F.size(objects) == 1)
    return F.when(whole & alone, F.get(objects, F.lit(0)))


def fits(text: Column, payload: Column, fields: list[T.StructField]) -> Column:
    """Whether text fields hold scalars and numbers are finite (``1e999`` is out of range)."""
    of = {kind: [f.name for f in fields if isinstance(f.dataType, kind)] for kind in (T.StringType, T.DoubleType)}
    endless = any_of([F.abs(payload.getField(n)) == float("inf") for n in of[T.DoubleType]])
    return ~endless & ~nested_in(text, payload, of[T.StringType])


def raw_text(value: Column) -> Column:
    """Value decoded as UTF-8 with invalid bytes replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(value.cast("string"))


def classify(envelope: DataFrame, topic: Topic, extra: tuple[tuple[str, T.DataType], ...] = ()) -> DataFrame:
    """Attach the parsed payload and a validity flag to each delivery.

    Output columns: kafka_partition, kafka_offset, ingested_at, value,
    ``_payload`` (struct) and ``_valid`` (boolean).  The parsed text, the object
    in it and the payload are each computed once a row, although the validity
    test and every payload field refer to them.
    """
    text = value_text(F.col("value"))
    fields = [T.StructField(n, t) for n, t in topic.fields + extra]
    parsed = parse_alone(with_quoted_numbers(text, [f.name for f in fields if isinstance(f.dataType, T.StringType)]), fields)
    broker = [F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("ingested_at"), F.col("value")]
    delivered = envelope.select(*broker, once(parsed).alias("_parsed"))
    kept = ["kafka_partition", "kafka_offset", "ingested_at", "value"]
    found = delivered.select(*kept, once(single_object(text, F.col("_parsed"))).alias("_object"))
    judged = found.select(*kept, once(F.when(fits(text, F.col("_object"), fields), F.col("_object"))).alias("_payload"))
    return judged.withColumn("_valid", F.col("_payload").isNotNull())
