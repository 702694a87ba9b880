"""Column expressions for parsing URLs. Missing components are empty strings, never null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    trim,
)

from tidevault.llm.columns import empty_if_null

# Captures host, port, path and query. Unlike ``parse_url``, this accepts malformed URLs.
_URL_PATTERN = (
    r"^(?:(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#]*?)(:\d*)?(?=[/?#]|\z))?"
    r"([^?#]*)\??([^#]*)"
)


def host(url: Column | str) -> Column:
    return lower(_extract_url_part(url, 1))


def path_and_query(url: Column | str) -> Column:
    """Return the path (``/`` if empty) and the sorted query parameters, without the fragment."""
    query = array_join(sort_array(split(_extract_url_part(url, 4), "&")), "&")
    path = coalesce(nullif(_extract_url_part(url, 3), lit("")), lit("/"))
    return concat_ws("?", path, nullif(query, lit("")))


def surt_key(url: Column | str) -> Column:
    """Canonicalize a URL to the SURT sort key used by web archives, e.g. ``com,example)/a?x=1``."""
    host_labels = split(regexp_replace(host(url), r"^www\d*\.", ""), r"\.")
    port = regexp_replace(_extract_url_part(url, 2), "^:(80|443)?$", "")
    return concat(
        array_join(reverse(host_labels), ","),
        port,
        lit(")"),
        lower(path_and_query(url)),
    )


def _extract_url_part(url: Column | str, group_index: int) -> Column:
    return regexp_extract(trim(empty_if_null(url)), _URL_PATTERN, group_index)
