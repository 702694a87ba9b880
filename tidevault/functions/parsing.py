"""Strict parsers from strings to typed values.

Spark's casts are lenient: they trim whitespace, and accept ``2025`` as a date and ``"17"`` as a
number. To surface producer errors, each parser validates the format first and returns null for
malformed input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    length,
    lit,
    locate,
    overlay,
    regexp_extract_all,
    replace,
    substring,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampType,
)

from tidevault.functions.text import null_if_empty

_DATE = r"\d{4}-\d{2}-\d{2}"
_DATE_LENGTH = len("yyyy-MM-dd")
_DATE_MINUTE = _DATE + r"T\d{2}:\d{2}"
_MINUTE_LENGTH = len("yyyy-MM-ddTHH:mm")
_SECOND = r":\d{2}"
_FRACTION = r"(?:\.\d{1,6})?"
_ZONE = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"
_INTEGER = r"[+-]?\d+"
_NUMBER = _INTEGER + r"(?:\.\d+)?(?:[eE][+-]?\d+)?"
# One RFC 4180 field. Possessive quantifiers prevent backtracking on long fields.
_CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'


def parse_as_type(text: Column, data_type: DataType) -> Column:
    """Parse a string column as ``data_type``. Timestamps must be ISO 8601 and default to UTC."""
    match data_type:
        case StringType():
            return text
        case TimestampType():
            is_valid = _matches_pattern(
                text, f"{_DATE_MINUTE}(?:{_SECOND}{_FRACTION})?{_ZONE}?"
            )
            return when(is_valid, _normalize_timestamp_text(text)).try_cast(data_type)
        case DateType():
            pattern = _DATE
        case IntegralType():
            pattern = _INTEGER
        case NumericType():
            pattern = _NUMBER
        case BooleanType():
            pattern = "true|false"
        case _:
            raise TypeError(f"{data_type.simpleString()} cannot be read from text")
    return when(_matches_pattern(text, pattern), text).try_cast(data_type)


def parse_whole_second_timestamp(text: Column) -> Column:
    """Parse a string in the exact format ``yyyy-MM-ddTHH:mm:ss`` as a UTC timestamp."""
    is_valid = _matches_pattern(text, _DATE_MINUTE + _SECOND)
    return when(is_valid, concat(text, lit("Z"))).try_cast("timestamp")


def split_csv_fields(line: Column, num_fields: int) -> Column:
    """Split an RFC 4180 record into fields, preserving their quotes.

    Returns null unless the record has exactly ``num_fields`` fields.
    """
    record_pattern = f"{_CSV_FIELD}(?:,{_CSV_FIELD}){{{num_fields - 1}}}"
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_CSV_FIELD}),"), 1)
    return when(_matches_pattern(line, record_pattern), fields)


def csv_value(field: Column) -> Column:
    """Unquote and unescape a CSV field, returning null if it is empty."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return null_if_empty(when(field.startswith('"'), unquoted).otherwise(field))


def _normalize_timestamp_text(text: Column) -> Column:
    """Add missing seconds, and default the zone to UTC so the session time zone is not used."""
    has_zone = (
        text.endswith("Z") | text.contains("+") | (locate("-", text, _DATE_LENGTH) > 0)
    )
    has_seconds = substring(text, _MINUTE_LENGTH + 1, 1) == ":"
    padded = overlay(text, lit(":00"), _MINUTE_LENGTH + 1, 0)
    return concat_ws(
        "", when(has_seconds, text).otherwise(padded), when(~has_zone, "Z")
    )


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")
