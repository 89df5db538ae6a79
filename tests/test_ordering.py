import pytest
from pyspark.sql import functions as F

from shelfcast.operators.ordering import SLICE, number_rows, running_totals
from tests.support import assert_same_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("large_data_plans")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have a null key."""
    key = F.when(F.col("id") % 2 == 1, F.col("id") % 31)
    return spark.range(4000).select(
        key.alias("key"), "id", (F.col("id") % 5).alias("n")
    )


def test_rows_are_numbered_in_order_without_gaps(spark):
    df = spark.range(3000).select((F.col("id") * -7).alias("key")).repartition(5)
    assert collect_sorted_rows(number_rows(df, ["key"], "no")) == [
        (i, (2999 - i) * -7) for i in range(3000)
    ]


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_numbering_handles_fewer_rows_than_partitions(spark, n_rows):
    numbered_df = number_rows(spark.range(n_rows), ["id"], "no")
    assert collect_sorted_rows(numbered_df) == [(i, i) for i in range(n_rows)]


def test_sliced_running_totals_match_window_function(skewed):
    sliced_df, window_df = (
        running_totals(skewed, ["key"], "id", ["n"], large_groups=large_groups).drop(
            SLICE
        )
        for large_groups in (True, False)
    )
    assert_same_rows(sliced_df, window_df)


def test_hot_key_is_distributed_across_slices(skewed):
    sliced_df = running_totals(skewed, ["key"], "id", ["n"], large_groups=True)
    assert (
        max(n_rows for _, n_rows in sliced_df.groupBy(SLICE).count().collect()) < 1000
    )
