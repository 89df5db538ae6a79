"""Output column names for demand statistics in query results."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CATEGORY_COLUMNS = ("feature", "category", "n_rows")
ASCENDING_QUANTILES = ("5pct", "25pct", "median", "75pct", "95pct")

# The 5th and 95th percentiles are not exact in floating point, so they are rounded for output.
DECIMALS = 6

STATISTIC_NAMES = {
    "5pct": "p5",
    "25pct": "p25",
    "50pct": "p50",
    "75pct": "p75",
    "95pct": "p95",
    "median": "median_demand",
    "min": "min_demand",
    "max": "max_demand",
    "range": "demand_range",
}


def statistic_columns(
    statistics: Sequence[str], decimals: int | None = None
) -> list[Column]:
    """Return the ``statistics`` columns aliased to their output names, optionally rounded."""
    return [
        (F.col(name) if decimals is None else F.round(name, decimals)).alias(
            STATISTIC_NAMES[name]
        )
        for name in statistics
    ]
