import pytest

from shelfcast.llm.recall import audit_recall

POINT_SCHEMA = "id long, space long, vector array<double>, crowded boolean, component long, n_points long"


@pytest.mark.parametrize(("last_component", "expected"), [(2, 1.0), (3, 0.5)])
def test_cross_component_edge_counts_as_missed(spark, last_component, expected):
    vectors = [1.0, 0.0], [1.0, 0.01], [0.0, 1.0], [0.01, 1.0]
    components = 0, 0, 2, last_component
    rows = [(i, 0, vectors[i], False, components[i], 1) for i in range(4)]
    assert (
        audit_recall(spark.createDataFrame(rows, POINT_SCHEMA), 0.98, 1, 256, 0)
        == expected
    )
