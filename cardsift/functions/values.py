"""SQL expression helpers for literals, numeric values and dates."""

from __future__ import annotations

from collections.abc import Iterable

SECONDS_PER_DAY = 86_400
# 9999-12-31 23:59:59 UTC, the upper bound of the supported date range.
LAST_UNIX_TIME = 253_402_300_799


def double(value: float | None) -> str:
    """Format a value as a SQL double literal without losing precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def text(value: str) -> str:
    """Format a value as an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def texts(values: Iterable[str]) -> str:
    """Format values as comma-separated string literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(text, values))


def evaluate_once(value: str) -> str:
    """Wrap an expensive expression in a single-row generator so that it is evaluated only once.

    Spark inlines an expression into every filter on its result, but not through a generator.
    """
    return f"explode(array({value}))"


def is_finite(value: str) -> str:
    """Check that a number is not null, NaN or infinite. Spark orders NaN above infinity."""
    return f"({value} IS NOT NULL AND abs(double({value})) < double('inf'))"


def all_finite(values: Iterable[str]) -> str:
    """Check whether all values are finite."""
    return "(" + (" AND ".join(map(is_finite, values)) or "true") + ")"


def finite_or_null(value: str) -> str:
    """Cast a number to double, replacing non-finite values with null so that aggregates skip them."""
    return f"if({is_finite(value)}, double({value}), NULL)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator``, or 0 if the denominator is 0."""
    return f"if(({denominator}) = 0, 0D, double({numerator}) / ({denominator}))"


def format_percent(count: str, total: str) -> str:
    """Format ``count / total`` as a percentage such as ``7.0%``. Decimal arithmetic gives exact half-up rounding."""
    tenths = f"((CAST({count} AS decimal(20)) * 2000 + {total}) div (CAST({total} AS decimal(20)) * 2))"
    return f"concat({tenths} div 10, '.', {tenths} % 10, '%')"


def utc_day(unix_time: str = "unix_time") -> str:
    """Convert epoch seconds to a UTC date, or null outside the years 1970 to 9999."""
    return (
        f"if({unix_time} BETWEEN 0 AND {LAST_UNIX_TIME}, "
        f"date_from_unix_date(int({unix_time} div {SECONDS_PER_DAY})), NULL)"
    )


def utc_month(unix_time: str = "unix_time") -> str:
    """Convert epoch seconds to the first day of the UTC month, or null outside the years 1970 to 9999."""
    return f"trunc({utc_day(unix_time)}, 'month')"
