"""Column expressions and row filters shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_replace,
    shiftrightunsigned,
    split,
    transform,
    xxhash64,
)

from tidevault.operators.frames import materialize_with_count
from tidevault.operators.joins import broadcast_if_small


def empty_if_null(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def readable(text: Column | str) -> Column:
    """Sanitize text so Python can decode it: null becomes empty, invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(empty_if_null(text))


def split_on_whitespace(text: Column | str) -> Column:
    """Split text into non-empty tokens on ASCII whitespace. Null yields an empty array."""
    return array_remove(
        split(regexp_replace(empty_if_null(text), r"[\x09-\x0D]", " "), " "), ""
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]


def uniform(seed: int, *cols: Column | str) -> Column:
    """Hash the seed and columns to a number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *cols), 11) / float(1 << 53)


def exclude_doc_ids(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in ``rejected``. Documents with a null id are kept."""
    ids, count = materialize_with_count(rejected.select("doc_id"))
    return docs.join(
        broadcast_if_small(ids, count), docs["doc_id"] == ids["doc_id"], "left_anti"
    )
