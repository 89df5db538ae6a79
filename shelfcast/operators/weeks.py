"""Train/holdout splits by sales week, and point-in-time encoding using only earlier weeks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.statistics import order_statistic
from shelfcast.operators.histograms import (
    CATEGORY_KEYS,
    aggregate_categories,
    aggregate_ranked,
    has_high_cardinality,
    filter_labelled,
)
from shelfcast.operators.lookup import CategoryTable, Lookup, attach
from shelfcast.operators.reshape import union_all
from shelfcast.schema import DEMAND, ID_COLUMNS, WEEK
from shelfcast.scratch import materialize

HELD_OUT = "held_out"

# More count columns than this would make the rows too wide for Spark's code generation.
_WEEKS_PER_PASS = 13


def filter_dated(history: DataFrame) -> DataFrame:
    """Return the rows that have both a week and a demand."""
    return filter_labelled(history, DEMAND).filter(F.col(WEEK).isNotNull())


def list_weeks(df: DataFrame) -> list[int]:
    """Collect the distinct weeks in order. The result is bounded by date range, not row count."""
    weeks = df.select(WEEK).filter(F.col(WEEK).isNotNull()).distinct()
    return sorted(week for (week,) in weeks.collect())


def mark_latest_week(history: DataFrame) -> DataFrame:
    """Return the dated rows with a ``HELD_OUT`` flag that is true for the latest week."""
    df = filter_dated(history)
    latest_week = df.agg(F.max(WEEK)).first()[0]
    return df.withColumn(HELD_OUT, F.col(WEEK) >= F.lit(latest_week))


def split_latest_week(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the dated rows into a training set (earlier weeks) and a holdout set (latest week)."""
    df = mark_latest_week(history)
    return df.filter(~F.col(HELD_OUT)).drop(HELD_OUT), df.filter(HELD_OUT).drop(
        HELD_OUT
    )


def period_medians(
    df: DataFrame,
    features: Sequence[str],
    periods: Mapping[str, Column],
    *,
    many_values: bool,
    overall: bool = False,
) -> DataFrame:
    """Compute ``n_<period>`` and ``median_<period>`` per feature and category of labelled rows.

    Each period is a row predicate, and periods may overlap. Each adds a count column to the same
    histogram, so all periods share one scan and one sort without duplicating rows.
    """
    counts = {f"n_{name}": F.count_if(condition) for name, condition in periods.items()}
    histogram = aggregate_categories(
        df,
        features,
        [count.alias(name) for name, count in counts.items()],
        [F.col(DEMAND).alias("value")],
        overall=overall,
    )
    aggregates = [F.sum(name).alias(name) for name in counts]
    aggregates += [
        order_statistic("median", f"n_{p}").alias(f"median_{p}") for p in periods
    ]
    table = aggregate_ranked(
        histogram, CATEGORY_KEYS, aggregates, counts, many_values=many_values
    )
    return table.select("feature", "category", *table.columns[2:])


def past_medians(history: DataFrame, features: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """Compute the ``median`` demand per feature, category and week over all *earlier* weeks."""
    df = filter_dated(history)
    many_values = has_high_cardinality(df, DEMAND)

    def compute_medians_before(weeks: Sequence[int]) -> DataFrame:
        periods = {str(i): F.col(WEEK) < week for i, week in enumerate(weeks)}
        prior_rows = df.filter(F.col(WEEK) < weeks[-1])
        wide = period_medians(
            prior_rows, features, periods, many_values=many_values, overall=True
        )
        pairs = ", ".join(f"{week}L, median_{i}" for i, week in enumerate(weeks))
        return wide.selectExpr(
            *CATEGORY_KEYS, f"stack({len(weeks)}, {pairs}) AS ({WEEK}, median)"
        )

    # No weeks means no dated rows, so any placeholder week produces the empty result.
    weeks = list_weeks(history) or [0]
    week_batches = [
        weeks[i : i + _WEEKS_PER_PASS] for i in range(0, len(weeks), _WEEKS_PER_PASS)
    ]
    return union_all(map(compute_medians_before, week_batches)).filter(
        "median IS NOT NULL"
    )


def encode_point_in_time(
    history: DataFrame, features: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Add a point-in-time ``<id>_median`` to every row, using only earlier weeks.

    Ids unseen in earlier weeks fall back to the median of all earlier rows. Rows with a null week
    or no earlier history get nulls.
    """
    medians = materialize(past_medians(history, features), "past-medians")
    overall = medians.filter("category IS NULL").select(
        WEEK, F.col("median").alias("_overall")
    )
    encoded = CategoryTable(medians, features, [WEEK]).attach(
        history, {"median": F.col("median")}
    )
    encoded = attach(encoded, [Lookup.measure(overall, [WEEK])])
    filled_cols = {
        f"{key}_median": F.coalesce(f"{key}_median", "_overall") for key in features
    }
    return encoded.withColumns(filled_cols).drop("_overall")
