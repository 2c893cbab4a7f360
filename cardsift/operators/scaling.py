"""Standard scaling using the mean and population standard deviation of each numeric column's finite values.

MLlib's ``StandardScaler`` isn't used because it divides by the sample standard deviation, maps a
constant column to 0 even for unseen values, and can't skip missing values per column.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions.values import double, finite_or_null, text, utc_day, utc_month
from cardsift.schema import NUMERICS


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and scale. Both are None for a feature with no finite values."""

    means: Mapping[str, float | None]
    scales: Mapping[str, float | None]

    @classmethod
    def from_records(cls, records: Iterable[Mapping[str, Any]]) -> Scaler:
        """Create a scaler from records with ``feature``, ``mean`` and ``scale``."""
        rows = list(records)
        return cls(
            {row["feature"]: row["mean"] for row in rows},
            {row["feature"]: row["scale"] for row in rows},
        )

    @classmethod
    def identity(cls) -> Scaler:
        """Create a scaler that leaves values unchanged."""
        return cls(dict.fromkeys(NUMERICS, 0.0), dict.fromkeys(NUMERICS, 1.0))

    def to_records(self) -> list[dict[str, Any]]:
        """Convert the scaler to records with ``feature``, ``mean`` and ``scale``."""
        return [
            {"feature": name, "mean": self.means[name], "scale": self.scales[name]}
            for name in NUMERICS
        ]

    def standardized(self, name: str) -> str:
        """Return a SQL expression for a numeric column's z-score, which is null for non-finite values."""
        return f"({finite_or_null(name)} - {double(self.means[name])}) / {double(self.scales[name])}"


def compute_scaler_statistics(df: DataFrame, *totals: str) -> DataFrame:
    """Return ``feature``, ``n_values``, ``mean`` and ``scale`` per numeric column of a batch or streaming DataFrame.

    Additional aggregates in ``totals`` are computed in the same pass and returned as the leading columns.
    """
    return _moments_to_scaler(_compute_moments(df, totals=totals))


def fit_scaler(df: DataFrame) -> Scaler:
    """Fit the scaler in one pass."""
    return Scaler.from_records(compute_scaler_statistics(df).collect())


def standardize(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Replace each numeric feature in the DataFrame with its z-score."""
    return df.selectExpr(
        *(
            (
                f"{scaler.standardized(name)} AS {name}"
                if name in NUMERICS
                else f"`{name}`"
            )
            for name in df.columns
        )
    )


def fit_daily_scalers(transactions: DataFrame) -> DataFrame:
    """Fit a scaler for each ``txn_day`` present, using all data up to and including that day.

    The input is scanned once. Each day's moments are then merged into the cumulative moments (Chan,
    Golub and LeVeque, 1983), using windows with one row per calendar day.
    """
    dated = transactions.selectExpr(f"{utc_day()} AS txn_day", *NUMERICS).filter(
        "txn_day IS NOT NULL"
    )
    cumulative_window = (
        "OVER (PARTITION BY feature ORDER BY txn_day ROWS UNBOUNDED PRECEDING)"
    )
    lag_window = "OVER (PARTITION BY feature ORDER BY txn_day)"
    correction_term = f"pow(mean - lag(total_mean) {lag_window}, 2) * n_values * try_divide(total - n_values, total)"
    cumulative_moments = (
        _compute_moments(dated, ["txn_day"])
        # Sum offsets from the first day's mean to preserve precision when values are large relative to their spread.
        .selectExpr(
            "*",
            f"first(mean, true) {cumulative_window} AS origin",
            f"sum(n_values) {cumulative_window} AS total",
        )
        .selectExpr(
            "*",
            f"origin + try_divide(sum((mean - origin) * n_values) {cumulative_window}, total) AS total_mean",
        )
        .selectExpr(
            "*",
            f"variance * n_values + coalesce({correction_term}, 0) AS added_squares",
        )
        .selectExpr(
            "txn_day",
            "feature",
            "total AS n_values",
            "total_mean AS mean",
            f"try_divide(sum(added_squares) {cumulative_window}, total) AS variance",
            f"min(low) {cumulative_window} AS low",
            f"max(high) {cumulative_window} AS high",
        )
    )
    return _moments_to_scaler(cumulative_moments)


def compute_monthly_drift(transactions: DataFrame, scaler: Scaler) -> DataFrame:
    """Compute the monthly z-score mean and standard deviation per numeric feature (near 0 and 1 without drift)."""
    dated = transactions.selectExpr(f"{utc_month()} AS month_start", *NUMERICS).filter(
        "month_start IS NOT NULL"
    )
    return _compute_moments(standardize(dated, scaler), ["month_start"]).selectExpr(
        "month_start",
        "feature",
        "n_values",
        "mean AS z_mean",
        "if(low = high, 0D, sqrt(variance)) AS z_deviation",
    )


def _compute_moments(
    df: DataFrame, group_cols: Sequence[str] = (), totals: Sequence[str] = ()
) -> DataFrame:
    """Aggregate all numeric features in one pass, then unpivot to one row per group and feature."""
    numeric_cols = [name for name in NUMERICS if name in df.columns]
    summary_exprs = ", ".join(
        f"named_struct('feature', {text(name)}, 'n_values', count({name}), "
        f"'mean', if(min({name}) = max({name}), min({name}), avg({name})), "
        f"'variance', var_pop({name}), 'low', min({name}), 'high', max({name}))"
        for name in numeric_cols
    )
    finite_df = df.withColumns(
        {name: F.expr(finite_or_null(name)) for name in numeric_cols}
    )
    aggregated = finite_df.groupBy(*group_cols).agg(
        *map(F.expr, (*totals, f"array({summary_exprs}) AS summaries"))
    )
    return aggregated.selectExpr("*", "inline(summaries)").drop("summaries")


def _moments_to_scaler(moments: DataFrame) -> DataFrame:
    # Detect constant columns by min = max, since rounding error can leave their variance slightly above 0.
    return moments.selectExpr(
        "* EXCEPT (variance, low, high)", "if(low = high, 1D, sqrt(variance)) AS scale"
    )
