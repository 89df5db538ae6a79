import numpy as np

from shelfcast.llm.leaves import SPLIT_MISS_PROBABILITY, refine_leaves
from tests.llm.test_nn_descent import (
    generate_cluster_with_pairs,
    create_single_label_df,
)
from tests.support import configured


def run_refine_leaves(spark, vectors):
    points_df = create_single_label_df(spark, vectors).selectExpr(
        "vec_id AS id", "embedding AS vector"
    )
    leaf_df = spark.range(len(vectors)).selectExpr("7L AS group", "id")
    with configured(spark, {"spark.shelfcast.vectorsPerBlock": 64}):
        return refine_leaves(leaf_df, points_df, 0.98, 32, [0]).toPandas()


def test_leaf_split_reduces_candidate_pairs_and_preserves_similar_pairs(spark):
    members = run_refine_leaves(
        spark, generate_cluster_with_pairs(np.random.default_rng(0), 3000, 1000, 0.04)
    )
    assert (members.groupby("group").size() ** 2).sum() < 4000**2 / 4
    groups = members.groupby("id")["group"].agg(set)
    assert len(groups) == 4000
    assert (
        sum(groups[i].isdisjoint(groups[3000 + i]) for i in range(1000))
        <= SPLIT_MISS_PROBABILITY * 1000
    )


def test_only_core_members_skip_pairwise_comparison(spark):
    rng = np.random.default_rng(1)
    core = np.eye(128)[0] + 0.001 * rng.normal(size=(1000, 128))
    members = run_refine_leaves(
        spark, np.vstack([core, generate_cluster_with_pairs(rng, 100, 0, 0.014)])
    )
    skipped_ids = members["id"][~members["fresh"]]
    assert (len(members), len(skipped_ids)) == (1100, 1000 - 32)
    assert skipped_ids.max() < 1000
