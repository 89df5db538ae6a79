import math

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm.crowds import count_dense_cluster_links
from shelfcast.llm.nn_descent import (
    NNDescentConfig,
    LowRecallError,
    find_near_duplicate_vectors,
)
from tests.llm.support import find_connected_components, create_test_df
from tests.support import configured, collect_sorted_rows

EMBEDDING_SCHEMA = pa.schema(
    [
        ("vec_id", pa.int64()),
        ("embedding", pa.list_(pa.float64())),
        ("label", pa.int32()),
    ]
)


def brute_force_deduplicate(vectors, labels):
    normalized = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    normalized /= np.linalg.norm(normalized, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    components = find_connected_components(
        range(len(normalized)), zip(*adjacency.nonzero())
    )
    return [
        (i, adjacency[i].sum(), components[i], components[i] == i)
        for i in range(len(normalized))
    ]


def test_matches_brute_force_on_clusters_chains_duplicates_and_edge_cases(spark):
    rng = np.random.default_rng(0)
    scattered = rng.normal(size=(500, 16))
    dense_cluster = scattered[0] + 0.1 * rng.normal(size=(150, 16))
    pairs = scattered[1:41] + 0.1 * rng.normal(size=(40, 16))
    chain = scattered[50] + np.cumsum(0.1 * rng.normal(size=(20, 16)), axis=0)
    vectors = np.vstack(
        [
            scattered,
            dense_cluster,
            pairs,
            chain,
            dense_cluster[[0] * 30],
            1e-200 * pairs[:1],
        ]
    )
    labels = np.arange(len(vectors)) % 7 == 0
    expected = brute_force_deduplicate(vectors, labels)

    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.astype(int).tolist()))
    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    edge_cases = [
        (1000 + i, vector, 0) for i, vector in enumerate([*invalid_vectors, [1.0, 2.0]])
    ]
    edge_cases += [(2000, rows[0][1], None), (2001, rows[0][1], None)]
    df = create_test_df(
        spark, [(None, rows[1][1], 0), *rows, rows[-1], *edge_cases], EMBEDDING_SCHEMA
    )
    result = find_near_duplicate_vectors(df, NNDescentConfig(leaf_size=24))
    singletons = [(i, 0, i, True) for i, _, _ in edge_cases]
    assert collect_sorted_rows(result.groups) == [
        (None, 0, None, True),
        *expected,
        expected[-1],
        *singletons,
    ]
    assert result.recall == 1


def test_dense_clusters_keep_exact_counts_and_connectivity_with_bounded_edges(spark):
    rng, axes = np.random.default_rng(1), np.eye(16)
    # Each dense cluster fills its neighbour lists with its own members, so no list connects the two.
    first_cluster = axes[0] + 0.002 * rng.normal(size=(500, 16))
    second_cluster = axes[0] + 0.2 * axes[1] + 0.002 * rng.normal(size=(200, 16))
    loose_cluster = axes[2] + 0.03 * rng.normal(size=(300, 16))
    vectors = np.vstack(
        [
            first_cluster,
            second_cluster,
            loose_cluster,
            first_cluster[:5],
            rng.normal(size=(100, 16)),
        ]
    )
    vectors = rng.permutation(vectors)
    df = create_test_df(
        spark,
        [(i, vector, 0) for i, vector in enumerate(vectors.tolist())],
        EMBEDDING_SCHEMA,
    )
    with configured(spark, {"spark.shelfcast.vectorsPerBlock": 64}):
        result = find_near_duplicate_vectors(df)
    assert collect_sorted_rows(result.groups) == brute_force_deduplicate(
        vectors, np.zeros(len(vectors))
    )
    assert result.links.count() <= NNDescentConfig().max_neighbours * len(vectors)


def generate_cluster_with_pairs(rng, n_points, n_pairs, spread):
    """Generate a cluster around the first axis, plus near duplicates of some of its points.

    Each of the first ``n_pairs`` points gets a neighbour with a cosine similarity of 0.981.
    """
    cluster = np.eye(128)[0] + spread * rng.normal(size=(n_points, 128))
    cluster /= np.linalg.norm(cluster, axis=1, keepdims=True)
    anchors = cluster[:n_pairs]
    orthogonal = rng.normal(size=(n_pairs, 128))
    orthogonal -= (orthogonal * anchors).sum(axis=1, keepdims=True) * anchors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return np.vstack([cluster, 0.981 * anchors + math.sqrt(1 - 0.981**2) * orthogonal])


def create_single_label_df(spark, vectors):
    return create_test_df(
        spark,
        [(i, vector, 0) for i, vector in enumerate(vectors.tolist())],
        EMBEDDING_SCHEMA,
    )


@pytest.mark.parametrize(("spread", "per_block"), [(0.02, 1024), (0.03, 64)])
def test_finds_pairs_in_large_cluster_below_similarity_threshold(
    spark, spread, per_block
):
    vectors = generate_cluster_with_pairs(np.random.default_rng(2), 5000, 200, spread)
    # min_recall=0 disables retries, so the first attempt must find the pairs.
    with configured(spark, {"spark.shelfcast.vectorsPerBlock": per_block}):
        result = find_near_duplicate_vectors(
            create_single_label_df(spark, vectors), NNDescentConfig(min_recall=0)
        )
    assert collect_sorted_rows(result.groups) == brute_force_deduplicate(
        vectors, np.zeros(len(vectors))
    )


def test_counts_dense_cluster_links_without_pairwise_comparison(spark):
    vector_expr = "array(1D, id / 1e7) AS vector"
    members = spark.range(100_000).selectExpr(
        "0L AS group", "id", "2L AS copies", vector_expr
    )
    counts = (
        count_dense_cluster_links(members, 0.98)
        .groupBy("n_points", "n_vectors")
        .count()
    )
    assert collect_sorted_rows(counts) == [(99_999, 199_998, 100_000)]


def test_failed_recall_audit_raises(spark):
    with pytest.raises(LowRecallError):
        unreachable_recall_config = NNDescentConfig(min_recall=1.1, max_attempts=1)
        find_near_duplicate_vectors(
            create_test_df(spark, [], EMBEDDING_SCHEMA), unreachable_recall_config
        )


@pytest.mark.parametrize(("n_copies", "audit_points"), [(120, 1024), (0, 1)])
def test_audit_detects_missed_pairs_despite_dense_cluster_or_sample_without_edges(
    spark, n_copies, audit_points
):
    rng = np.random.default_rng(3)
    near_duplicates = np.eye(128)[1] + 1e-6 * rng.normal(size=(n_copies, 128))
    vectors = np.vstack(
        [generate_cluster_with_pairs(rng, 2000, 60, 1.0), near_duplicates]
    )
    # A single set of hyperplanes separates many of the pairs.
    low_recall_config = NNDescentConfig(
        seed_miss=0.9, max_attempts=1, audit_points=audit_points
    )
    with pytest.raises(LowRecallError):
        find_near_duplicate_vectors(
            create_single_label_df(spark, vectors), low_recall_config
        )


def test_empty_input_returns_no_groups(spark):
    assert (
        find_near_duplicate_vectors(
            create_test_df(spark, [], EMBEDDING_SCHEMA)
        ).groups.collect()
        == []
    )
