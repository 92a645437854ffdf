"""URL parsing and canonicalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    substring_index,
    when,
)

from revlake.functions.text import ascii_lower

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Matches tracking query parameters and empty ones.
_TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_\w*|gclid|fbclid|msclkid|)(=|$)"


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, from the first ``://`` to ``/``, ``?``, ``#`` or the end; ``''`` if absent."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the path, up to ``?``, ``#`` or the end; ``''`` if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """Normalize a URL so that equivalent URLs compare equal. Return null if it has no host.

    Removes the scheme, credentials, a leading ``www.``, the host's trailing dot, ports 80 and 443, repeated and
    trailing slashes, tracking parameters and the fragment. The remaining query parameters are sorted.
    """
    host = regexp_replace(
        substring_index(extract_host(url), "@", -1), r"^www\.|\.?(:80|:443)?$", ""
    )
    path = array_join(array_remove(split(extract_path(url), "/"), ""), "/")
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda parameter: ~parameter.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    query = array_join(sort_array(parameters), "&")
    return when(
        host != "", rtrim(concat(host, lit("/"), path, lit("?"), query), lit("?"))
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group_index)
