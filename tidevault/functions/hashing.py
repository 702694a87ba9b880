"""Hash keys and hashdiffs for change detection."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    isnull,
    lit,
    lower,
    md5,
    octet_length,
    sha2,
    unhex,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    StructField,
    StructType,
    TimestampType,
)

from tidevault.functions.times import to_utc_timestamp_ntz

# Delimiter for the parts of a composite key or hashdiff. Changing it invalidates stored hashes.
SEPARATOR = "||"


def to_canonical_string(field: StructField) -> Column:
    """Cast a column to a string for hashing. Timestamps use UTC in any session time zone."""
    if isinstance(field.dataType, TimestampType):
        return to_utc_timestamp_ntz(field.name).cast("string")
    return F.col(field.name).cast("string")


def to_canonical_strings(schema: StructType, columns: Iterable[str]) -> list[Column]:
    return [to_canonical_string(schema[name]) for name in columns]


def comparable_text(field: StructField) -> Column:
    """Cast a column to strings that are equal if and only if the original values are.

    This lets columns of different types share one shuffle.
    """
    value = F.col(field.name)
    if isinstance(field.dataType, TimestampType):
        value = unix_micros(value)
    elif isinstance(field.dataType, DoubleType | FloatType):
        value = when(value == 0, F.abs(value)).otherwise(value)
    return value.cast("string")


def concat_delimited(columns: Iterable[Column | str]) -> Column:
    """Concatenate string columns with ``SEPARATOR``, skipping nulls and their separators."""
    return concat_ws(SEPARATOR, *columns)


def hash_delimited(columns: Iterable[Column | str]) -> Column:
    """Return the conventional Data Vault hash: the MD5 of ``concat_delimited``.

    ``(a, null)`` collides with ``(null, a)``, and values containing the separator can collide too.
    """
    return md5(concat_delimited(columns))


def concat_length_prefixed(columns: Iterable[Column | str]) -> Column:
    """Concatenate string columns unambiguously, using length prefixes and a null marker."""
    parts = [concat(octet_length(col).cast("string"), lit(":"), col) for col in columns]
    return concat(*[coalesce(part, lit("-")) for part in parts])


def hash_length_prefixed(columns: Iterable[Column | str]) -> Column:
    """Return the SHA-256 of ``concat_length_prefixed`` as 64 hex digits."""
    return sha2(concat_length_prefixed(columns), 256)


def pack_hashes(df: DataFrame, *hash_columns: str) -> DataFrame:
    """Convert hex hashes to binary. They don't compress in a shuffle, so this halves their size."""
    return df.withColumns({name: unhex(name) for name in hash_columns})


def unpack_hashes(df: DataFrame, *hash_columns: str) -> DataFrame:
    """Convert binary hashes from ``pack_hashes`` back to lowercase hex."""
    return df.withColumns({name: lower(F.hex(name)) for name in hash_columns})


def pack_text(text: Column) -> tuple[Column, Column]:
    """Convert a string to ``(binary value, is_hex)``, decoding it as hex when that is lossless.

    Two strings are equal if and only if both returned columns are.
    """
    is_hex = lower(F.hex(unhex(text))).eqNullSafe(text)
    return when(is_hex, unhex(text)).otherwise(text.cast("binary")), is_hex


def fingerprint(columns: Sequence[str], seed: int) -> Column:
    """Return a fast 64-bit hash for comparing rows within a query. Null positions affect it."""
    return xxhash64(lit(seed), *columns, *map(isnull, columns))
