"""Parse JSON messages using a topic's schema. Supports both streaming and batch DataFrames."""

import secrets
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    isnotnull,
    lit,
    make_valid_utf8,
    regexp_replace,
    struct,
    substr,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tidevault.functions.parsing import parse_as_type
from tidevault.functions.text import null_if_empty
from tidevault.operators.frames import schema_of, with_column_once
from tidevault.sources.broker import MESSAGE_ID_COLUMNS, MESSAGE_SCHEMA

RESCUED_DATA = "_rescued_data"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
# A random field name, so that messages cannot spoof it.
_SENTINEL = secrets.token_hex(8)
# Reading a JSON value as a string loses whether it was quoted and turns 1.10 into 1.1, so numbers
# and booleans are first prefixed with the sentinel and quoted. The pattern matches them in order,
# skips over string literals and stops matching altogether at the first invalid JSON token.
_UNQUOTED_VALUE_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[\s{}\[\]:,]++|null)*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|true|false)(?=\s*+[,}\]])"
)


def parse_messages(messages: DataFrame, schema: StructType) -> DataFrame:
    """Parse each message's value against the schema.

    Adds the following columns:

    * ``raw_json``: the value as a string.
    * ``well_formed``: whether the value is exactly one JSON object in valid UTF-8.
    * ``payload``: a struct of the schema's fields. Missing and mistyped fields are null, as are all
      fields of a malformed value. Names are case-sensitive; duplicate keys use the last value.
    * ``mistyped``: the names of fields with a type mismatch, sorted alphabetically and
      comma-separated; null if there are none.
    """
    parsed_df = with_json_object(messages, schema.names).withColumn(
        "payload", build_typed_payload(schema)
    )
    mistyped = find_type_mismatches(schema, col("payload")).alias("mistyped")
    return parsed_df.select(
        *messages.columns, "raw_json", "well_formed", "payload", mistyped
    )


def flatten(messages: DataFrame, schema: StructType) -> DataFrame:
    """Flatten each message into one typed row, without dropping any.

    ``RESCUED_DATA`` holds the full text of a value that is malformed or has a mistyped field.
    It is null for tombstones and blank values.
    """
    is_corrupt = ~col("well_formed") | isnotnull("mistyped")
    return parse_messages(messages, schema).select(
        *MESSAGE_ID_COLUMNS,
        "kafka_timestamp",
        decode_utf8("msg_key").alias("msg_key"),
        "raw_json",
        "payload.*",
        when(is_corrupt & col("raw_json").rlike(r"\S"), col("raw_json")).alias(
            RESCUED_DATA
        ),
    )


def flatten_schema(schema: StructType) -> StructType:
    """Return the output schema of ``flatten`` for a payload schema."""
    envelope_fields = [
        MESSAGE_SCHEMA[name] for name in (*MESSAGE_ID_COLUMNS, "kafka_timestamp")
    ]
    string_fields = schema_of(msg_key=StringType(), raw_json=StringType()).fields
    rescued_field = StructField(RESCUED_DATA, StringType())
    return StructType(
        [*envelope_fields, *string_fields, *schema.toNullable(), rescued_field]
    )


def decode_utf8(column_name: str) -> Column:
    """Decode a binary column as UTF-8, using the replacement character for invalid bytes."""
    return make_valid_utf8(col(column_name).cast("string"))


def build_typed_payload(schema: StructType) -> Column:
    """Build a typed struct of the schema's fields from the output of ``with_json_object``."""
    raw_object = col("_object")
    return struct(
        [
            _cast_json_value(raw_object[field.name], field.dataType).alias(field.name)
            for field in schema
        ]
    )


def find_type_mismatches(schema: StructType, payload: Column) -> Column:
    """Return the fields ``build_typed_payload`` failed to cast, comma-separated; null if none."""
    field_names = sorted(
        field.name for field in schema if not isinstance(field.dataType, StringType)
    )
    mismatches = [
        when(col("_object")[name].isNotNull() & payload[name].isNull(), name)
        for name in field_names
    ]
    return null_if_empty(concat_ws(",", *mismatches))


def with_json_object(messages: DataFrame, field_names: Iterable[str]) -> DataFrame:
    """Add ``raw_json`` and ``well_formed``, and extract the given fields as raw strings.

    ``from_json`` ignores anything after the first value, so the text is wrapped in a two-element
    array. It is exactly one JSON value if parsing succeeds and the second element is the sentinel.
    """
    raw_json = col("raw_json")
    outer = col("_outer")
    tagged_json = regexp_replace(
        raw_json, _UNQUOTED_VALUE_PATTERN, f'$1"{_SENTINEL}$2"'
    )
    wrapped_json = concat(
        lit(f'{{"{_SENTINEL}":['), tagged_json, lit(f',{{"{_SENTINEL}":""}}]}}')
    )
    element_schema = schema_of(**dict.fromkeys([*field_names, _SENTINEL], StringType()))
    outer_schema = schema_of(
        **{_SENTINEL: ArrayType(element_schema)}, error=StringType()
    )
    payload_element, sentinel_element = (
        get(outer[_SENTINEL], index) for index in (0, 1)
    )
    is_utf8 = raw_json == col("msg_value").cast("string")
    is_valid_json = (
        is_utf8 & outer["error"].isNull() & sentinel_element[_SENTINEL].isNotNull()
    )
    decoded_df = messages.withColumn("raw_json", decode_utf8("msg_value"))
    parsed_df = with_column_once(
        decoded_df,
        "_outer",
        from_json(wrapped_json, outer_schema, _STRICT_JSON_OPTIONS),
    )
    unwrapped_df = parsed_df.withColumn("_object", when(is_valid_json, payload_element))
    return unwrapped_df.withColumn("well_formed", isnotnull("_object"))


def _cast_json_value(raw_value: Column, data_type: DataType) -> Column:
    """Cast a JSON value. Numbers and booleans must be unquoted, and dates and timestamps quoted."""
    if isinstance(data_type, DateType | TimestampType):
        return parse_as_type(raw_value, data_type)
    unquoted_value = when(
        raw_value.startswith(_SENTINEL), substr(raw_value, lit(len(_SENTINEL) + 1))
    )
    if isinstance(data_type, NumericType | BooleanType):
        return parse_as_type(unquoted_value, data_type)
    nested_json = when(
        raw_value.contains(_SENTINEL),
        regexp_replace(raw_value, f'"{_SENTINEL}([^"]*)"', "$1"),
    )
    text = coalesce(unquoted_value, nested_json, raw_value)
    return (
        text
        if isinstance(data_type, StringType)
        else try_parse_json(text).try_cast(data_type)
    )
