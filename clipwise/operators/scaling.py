"""Standardise numeric columns with a fitted mean and population standard deviation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class Scaler:
    """Per-column means and scales. MLlib's scaler is unsuitable: it uses the sample stddev and rejects nulls."""

    means: dict[str, float]
    scales: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Fit all ``columns`` in one pass. Constant columns get scale 1; all-null columns get scale 1 and mean 0."""
        # Detect constant columns by min and max, since their stddev can come out as 1e-17 instead of 0.
        moments = (
            expr(f"array(avg({c}), IF(min({c}) < max({c}), stddev_pop({c}), NULL))")
            for c in columns
        )
        stats = dict(zip(columns, df.agg(*moments).first(), strict=True))
        return cls(
            means={column: mean or 0.0 for column, (mean, _) in stats.items()},
            scales={column: stddev or 1.0 for column, (_, stddev) in stats.items()},
        )

    def scaled(self, column: str) -> Column:
        return expr(f"({column} - {self.means[column]!r}D) / {self.scales[column]!r}D")
