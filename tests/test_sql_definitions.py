"""Test that queries return the same results as their SQL definitions run in DuckDB."""

import pyarrow as pa
import pytest
from shelfcast.queries import encodings
from shelfcast.queries.catalog import all_queries, sql_definition
from tests import odd_tables
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    configured,
    run_queries,
    run_sql,
)

QUERIES_WITH_SQL = [query for query in all_queries().values() if sql_definition(query)]
QUERIES_REQUIRING_EARLIER_WEEKS = (
    encodings.encoding_holdout_error,
    encodings.quantile_band_coverage,
    encodings.encoding_drift,
    encodings.encode_from_past_weeks,
)

# Maps each scenario to its data directory fixture name and Spark config overrides.
SCENARIOS = {
    "sample tables": ("small_dir", {}),
    "odd tables, other time zone": (
        "odd_dir",
        {"spark.sql.session.timeZone": "America/Denver"},
    ),
    "odd tables, large-data plans": ("odd_dir", LARGE_DATA_CONF),
    "empty tables": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def scenario(request, spark):
    fixture_name, spark_conf = SCENARIOS[request.param]
    folder = request.getfixturevalue(fixture_name)
    with configured(spark, spark_conf):
        return folder, run_queries(spark, folder, QUERIES_WITH_SQL)


@pytest.mark.parametrize("n_weeks", [1, 30])
def test_queries_match_sql_for_single_and_multiple_weeks(spark, tmp_path, n_weeks):
    history = odd_tables.build()["demand_history"]
    weeks = pa.array([i % n_weeks for i in range(len(history))], pa.int32())
    folder = odd_tables.write(
        tmp_path, {"demand_history": history.set_column(1, "semana", weeks)}
    )
    for query, future in run_queries(
        spark, folder, QUERIES_REQUIRING_EARLIER_WEEKS
    ).items():
        assert_same_rows(future.result(), run_sql(folder, sql_definition(query)))
