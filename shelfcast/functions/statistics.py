"""Exact order statistics, computed as aggregates over a ranked histogram.

A ranked histogram has one row per group and ``value``. ``n`` is the value's frequency, ``n_upto``
is the inclusive cumulative count within the group, and ``n_total`` is the group's total count.

Supported statistics are ``median``, ``<percent>pct``, ``min``, ``max`` and ``range``.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MEDIAN_STATISTICS = ("median",)
SPREAD_STATISTICS = ("median", "25pct", "75pct", "range")
QUANTILE_STATISTICS = ("median", "5pct", "25pct", "75pct", "95pct")

_EXTREMES = ("min", "max", "range")


def percent_of(statistic: str) -> int | None:
    """Parse ``statistic`` as a percentile. Return None for ``min``, ``max`` and ``range``."""
    if statistic in _EXTREMES:
        return None
    if statistic == "median":
        return 50
    if not re.fullmatch(r"([0-9]{1,2}|100)pct", statistic):
        raise ValueError(
            f"Unknown statistic {statistic!r}: use median, min, max, range or 0pct to 100pct."
        )
    return int(statistic.removesuffix("pct"))


def order_statistic(statistic: str, count_col: str = "n") -> Column:
    """Build the aggregate expression for ``statistic`` using the frequencies in ``count_col``.

    Quantile q is linearly interpolated at position (count - 1) * q of the sorted values. The
    result is null if there are no values.
    """
    percent = percent_of(statistic)
    if percent is None:
        min_sql = f"min(if({count_col} > 0, value, null))"
        max_sql = f"max(if({count_col} > 0, value, null))"
        # Compute the range in the value's original type, falling back to double on overflow.
        exact_range_sql = f"double(try_subtract({max_sql}, {min_sql}))"
        range_sql = (
            f"coalesce({exact_range_sql}, double({max_sql}) - double({min_sql}))"
        )
        return F.expr({"min": min_sql, "max": max_sql, "range": range_sql}[statistic])
    # Scale positions by 100 so the two adjacent values can be found with integer arithmetic.
    position = f"if({count_col}_total > 0, ({count_col}_total - 1) * {percent}, null)"
    lower = f"double(min(if({count_col}_upto * 100 > {position}, value, null)))"
    upper = f"double(min(if(({count_col}_upto - 1) * 100 >= {position}, value, null)))"
    return F.expr(f"{lower} + ({upper} - {lower}) * (max({position} % 100) / 100)")


def is_required_for_statistics(statistics: Sequence[str]) -> Column:
    """Build a predicate for histogram rows with the min, max or a rank used by ``statistics``."""
    percents = {0, 100, *map(percent_of, statistics)} - {None}
    conditions = [
        f"(n_total - 1) * {percent} BETWEEN (n_upto - n - 1) * 100 AND n_upto * 100"
        for percent in sorted(percents)
    ]
    return F.expr(" OR ".join(conditions))


def deviation_from_median(count_col: str = "n") -> Column:
    """Build the aggregate for the sum of absolute deviations of integer values from their median.

    This equals the sum of the upper half of the values minus the sum of the lower half, so the
    median itself does not need to be computed.
    """
    half_count = f"({count_col}_total div 2)"
    upper_count = f"least({count_col}, greatest({count_col}_upto - ({count_col}_total - {half_count}), 0))"
    lower_count = f"least({count_col}, greatest({half_count} - ({count_col}_upto - {count_col}), 0))"
    return F.expr(
        f"sum(cast(value AS decimal(20, 0)) * ({upper_count} - {lower_count}))"
    )
