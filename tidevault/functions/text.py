"""Normalization of manually entered strings, and number formatting."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    contains,
    format_string,
    length,
    lit,
    nullif,
    regexp_replace,
    substring_index,
    translate,
    trim,
    upper,
    when,
)

UNKNOWN = "UNKNOWN"
MIN_PHONE_DIGITS = 7


def quoted(name: str) -> str:
    """Quote and escape a name for use as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def null_if_empty(text: Column | str) -> Column:
    return nullif(text, lit(""))


def normalize_code(code: Column | str) -> Column:
    """Trim and uppercase a status, type or currency code, returning null if it is blank."""
    return null_if_empty(upper(trim(code)))


def unknown_if_null(label: Column | str) -> Column:
    return coalesce(label, lit(UNKNOWN))


def normalize_id(identifier: Column | str) -> Column:
    """Trim an identifier and uppercase its ASCII letters."""
    return translate(trim(identifier), ascii_lowercase, ascii_uppercase)


def clean_email(email: Column | str) -> Column:
    """Trim an email address and lowercase its ASCII letters.

    Placeholder values without an ``@`` become null.
    """
    normalized = translate(trim(email), ascii_uppercase, ascii_lowercase)
    return when(contains(email, lit("@")), normalized)


def clean_phone(phone: Column | str) -> Column:
    """Strip non-digits from a phone number, returning null if too few digits remain."""
    digits = regexp_replace(phone, "[^0-9]+", "")
    return when(length(digits) >= MIN_PHONE_DIGITS, digits)


def number_text(number: Column) -> Column:
    """Format a double as Python does: ``0.05``, ``14000000.0``, ``1.2e-05``, ``1e+16``.

    Spark switches to scientific notation sooner and formats it differently, so this keeps
    Spark's digits and changes only the notation.
    """
    text = number.cast("string")
    exponent = substring_index(text, "E", -1).try_cast("int")
    mantissa = regexp_replace(substring_index(text, "E", 1), r"\.0$", "")
    fixed_point = text.try_cast("decimal(38, 21)").cast("string")
    return (
        when(~text.contains("E"), text)
        .when(
            exponent.between(-4, 15), regexp_replace(fixed_point, r"(\.\d+?)0*$", "$1")
        )
        .otherwise(concat(mantissa, format_string("e%+03d", exponent)))
    )
