"""Tests for the exact tree, whose upper levels stay exact without a per-level training data join."""

import numpy as np
import pyarrow as pa
import pytest
from shelfcast.models.branches import NODE_SCHEMA, predict_branch
from shelfcast.schema import DEMAND, ID_COLUMNS
from shelfcast.settings import BRANCH_ROWS, BROADCAST_BYTES


@pytest.fixture(scope="module")
def history(spark):
    rng = np.random.default_rng(0)
    ids = {
        key: rng.integers(0, cardinality, 700)
        for key, cardinality in zip(ID_COLUMNS, (4, 3, 9, 60, 12))
    }
    demand = rng.poisson(1 + ids["cliente_id"] % 7 * ids["producto_id"]) - 2
    columns = {
        key: pa.array(values, mask=rng.random(700) < 0.02)
        for key, values in ids.items()
    }
    return spark.createDataFrame(
        pa.table({"id": range(700), **columns, DEMAND: demand})
    )


def test_predict_branch_starts_at_subtree_root_regardless_of_node_order():
    nodes = [
        {"node_path": "TLRR", "mean": 3.0},
        {"node_path": "TLL", "mean": 1.0},
        {"node_path": "TL", "feature": 1, "threshold": 0.5},
        {"node_path": "TLRL", "mean": 2.0},
        {"node_path": "TLR", "feature": 0, "threshold": -1.0},
    ]
    features = pa.table({"x": [9.0, -1.0, 0.0], "y": [0.5, 1.0, 1.0]})
    predictions = predict_branch(
        features, pa.Table.from_pylist(nodes, NODE_SCHEMA), ["x", "y"]
    )
    assert predictions["prediction"].to_pylist() == [1.0, 2.0, 3.0]
