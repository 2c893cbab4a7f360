"""Column expressions for parsing and canonicalizing URLs."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Query parameters used only for visitor tracking.
_TRACKING_PARAM_PATTERN = "(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the text between the first ``://`` and the path, lower-casing A-Z. Empty if null or missing ``://``."""
    return _ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: Column) -> Column:
    """Extract the path, without the query or fragment. Empty if the URL is null or missing ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form.

    The scheme and host are lower-cased, an empty path becomes ``/``, and query parameters are sorted. The
    default port, tracking parameters and fragment are removed. Nulls and strings without a scheme are unchanged.
    """
    pattern = r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)([^?#]*)\??([^#]*)"
    origin, path, query = (F.regexp_extract(url, pattern, group) for group in (1, 2, 3))
    normalized_origin = F.regexp_replace(
        _ascii_lower(origin), "^(?:(http://.*):80|(https://.*):443)$", "$1$2"
    )
    query_params = F.sort_array(
        F.filter(
            F.split(query, "&"),
            lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
        )
    )
    base_url = F.concat(
        normalized_origin, F.coalesce(F.nullif(path, F.lit("")), F.lit("/"))
    )
    canonical = F.concat_ws(
        "?", base_url, F.nullif(F.array_join(query_params, "&"), F.lit(""))
    )
    return F.when(origin != "", canonical).otherwise(url)
