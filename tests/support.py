"""Shared test helpers and single-machine reference implementations."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from fractions import Fraction
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfcast import settings
from shelfcast.state.commits import Manifest, ManifestLog

# Low thresholds force every operator to use the plan it would choose at cluster scale.
LARGE_DATA_CONF = {
    settings.BROADCAST_BYTES.key: 0,
    settings.VALUES_PER_TASK.key: 0,
    settings.BRANCH_ROWS.key: 150,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


class Stopped(Exception):
    """Raised to simulate a crash."""


@contextmanager
def stop_before_commit(table: str, number: int) -> Iterator[None]:
    """Simulate a crash before committing version ``number`` to a path ending in ``table``."""
    original_commit = ManifestLog.commit

    def commit_or_raise(log: ManifestLog, manifest: Manifest) -> None:
        if log.root.endswith(table) and manifest.version == number:
            raise Stopped
        original_commit(log, manifest)

    with mock.patch.object(ManifestLog, "commit", commit_or_raise):
        yield


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with the final physical plan of each query in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_recent_executions() -> list:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        latest = status_store.executionsList(
            max(status_store.executionsCount() - 100, 0), 100
        )
        return [latest.apply(index) for index in range(latest.size())]

    last_execution_id = max(
        (execution.executionId() for execution in get_recent_executions()), default=-1
    )
    explain_conf = {
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.maxMetadataStringLength": 2000,
    }
    with configured(spark, explain_conf):
        yield plans
    new_executions = [
        execution
        for execution in get_recent_executions()
        if execution.executionId() > last_execution_id
    ]
    descriptions = [execution.physicalPlanDescription() for execution in new_executions]
    plans += [
        description.split("== Initial Plan ==")[0] for description in descriptions
    ]


def find_plan_nodes(plans: Iterable[str], pattern: str) -> list[str]:
    """Return the lines of ``plans`` that contain a match for the regex ``pattern``."""
    return [
        line for plan in plans for line in plan.splitlines() if re.search(pattern, line)
    ]


@contextmanager
def configured(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_queries(
    spark: SparkSession, data_dir: str, queries: Iterable[Callable]
) -> dict[Callable, Future]:
    """Return a future for each query, holding its Arrow table or its exception.

    The queries run concurrently because a single small job leaves most cores idle.
    """

    def run_query(query: Callable) -> pa.Table:
        return query(spark, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {query: pool.submit(run_query, query) for query in queries}


def run_sql(data_dir: str, sql: str, **tables: pa.Table) -> pa.Table:
    """Run ``sql`` in DuckDB over the Parquet files in ``data_dir`` and the given Arrow tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order.

    Only float and list columns are compared with a tolerance.
    """
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    expected = expected.cast(
        pa.schema([(field.name, field.type) for field in actual.schema])
    )
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    fields_floats_last = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_values, expected_values = (
            actual[field.name].to_pylist(),
            expected[field.name].to_pylist(),
        )
        if pa.types.is_floating(field.type) or pa.types.is_list(field.type):
            assert [v is None for v in actual_values] == [
                v is None for v in expected_values
            ], field.name
            actual_values, expected_values = np.array(
                actual_values, dtype=float
            ), np.array(expected_values, dtype=float)
            np.testing.assert_allclose(
                actual_values,
                expected_values,
                rtol=1e-10,
                atol=1e-9,
                err_msg=field.name,
            )
        else:
            assert actual_values == expected_values, field.name


def collect_sorted_rows(df: DataFrame, *sort_cols: str) -> list[tuple]:
    return [tuple(row) for row in df.orderBy(*(sort_cols or df.columns)).collect()]


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def unpack_archive(
    lines: pa.Table, output_dir: Path, line_ending: str = "\n"
) -> list[Path]:
    """Write the files of a line archive to ``output_dir`` and return their sorted paths."""
    lines_by_path = {}
    for line in lines.sort_by("line_no").to_pylist():
        lines_by_path.setdefault(output_dir / line["file_name"], []).append(
            line["line_text"] + line_ending
        )
    output_dir.mkdir(exist_ok=True)
    for path, file_lines in lines_by_path.items():
        path.parent.mkdir(exist_ok=True)
        path.write_bytes("".join(file_lines).encode())
    return sorted(lines_by_path)


def brute_force_tree(
    features: np.ndarray,
    labels: list[int],
    min_leaf: int = 10,
    max_depth: int | None = None,
) -> dict[str, tuple]:
    """Fit a reference regression tree by exhaustive split search, with gains as exact fractions.

    Return ``(feature, threshold, n_rows, mean, gain)`` keyed by node path, where ``gain`` is the
    reduction in the sum of squared errors.
    """
    nodes = {}
    pending = [("T", list(range(len(labels))))]
    columns = features.T.tolist()
    while pending:
        path, rows = pending.pop()
        n = len(rows)
        label_sum = sum(labels[i] for i in rows)
        candidates = []
        for feature, column in enumerate(columns if len(path) - 1 != max_depth else ()):
            sorted_rows = sorted(rows, key=column.__getitem__)
            left_sum = 0
            for k, (row, next_row) in enumerate(
                zip(sorted_rows, sorted_rows[1:]), start=1
            ):
                left_sum += labels[row]
                if column[row] < column[next_row] and min_leaf <= k <= n - min_leaf:
                    gain = Fraction(
                        (left_sum * n - label_sum * k) ** 2, k * (n - k) * n
                    )
                    candidates.append(
                        (feature, (column[row] + column[next_row]) / 2, gain)
                    )
        best_gain = max((gain for _, _, gain in candidates), default=0)
        if best_gain <= 1e-6:
            nodes[path] = (None, None, n, label_sum / n, 0)
            continue
        feature, threshold, gain = min(
            c for c in candidates if best_gain - c[2] <= best_gain / 10**9
        )
        nodes[path] = (feature, threshold, n, label_sum / n, gain)
        pending.append(
            (path + "L", [i for i in rows if columns[feature][i] <= threshold])
        )
        pending.append(
            (path + "R", [i for i in rows if columns[feature][i] > threshold])
        )
    return nodes


def route_rows_to_nodes(nodes: list[dict], features: pa.Table) -> dict[str, np.ndarray]:
    """Return the row indices of ``features`` that reach each node of a tree, keyed by node path."""
    rows_by_node = {"T": np.arange(len(features))}
    for node in sorted(nodes, key=lambda node: len(node["node_path"])):
        path = node["node_path"]
        rows = rows_by_node[node["node_path"]]
        if node["split_feature"] is not None:
            left_mask = (
                features[node["split_feature"]].to_numpy()[rows] <= node["threshold"]
            )
            rows_by_node[path + "L"], rows_by_node[path + "R"] = (
                rows[left_mask],
                rows[~left_mask],
            )
    return rows_by_node


def predict_with_tree(nodes: list[dict], features: pa.Table) -> np.ndarray:
    """Return a single tree's prediction (the leaf mean) for each row of ``features``."""
    predictions = np.full(len(features), np.nan)
    rows_by_node = route_rows_to_nodes(nodes, features.combine_chunks())
    for node in nodes:
        if node["split_feature"] is None:
            predictions[rows_by_node[node["node_path"]]] = node["mean_demand"]
    return predictions
