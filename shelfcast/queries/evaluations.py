"""Queries that evaluate models and hyperparameters on holdout weeks."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.forecaster import FOREST, TREE
from shelfcast.plans import studies
from shelfcast.sources.tables import read_history


def tree_holdout_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each row of the latest week with a tree fitted on the earlier weeks."""
    return studies.holdout_forecast(read_history(spark, sf_dir), TREE)


def forest_holdout_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each row of the latest week with a forest fitted on the earlier weeks."""
    return studies.holdout_forecast(read_history(spark, sf_dir), FOREST)


def model_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the three model recipes with the mean and median baselines on the latest week."""
    return studies.compare_models(read_history(spark, sf_dir))


def exact_tree_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the exact, unlimited-depth tree with the cheaper binned tree on the latest week."""
    return studies.compare_trees(read_history(spark, sf_dir))


def fallback_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare fallback strategies for the quantile tree on rows with a null or unseen id."""
    return studies.compare_fallbacks(read_history(spark, sf_dir))


def rolling_week_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest the weekly forecast over the history, refitting the tree for each week."""
    return studies.rolling_backtest(read_history(spark, sf_dir))


def leaf_size_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the tree on the latest week for five minimum leaf sizes."""
    return studies.search_leaf_size(read_history(spark, sf_dir))


def jitter_strength_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the forest with different levels of jitter on its training features."""
    return studies.search_noise(read_history(spark, sf_dir))


def forest_size_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the forest on the latest week as the number of trees increases."""
    return studies.forest_size_curve(read_history(spark, sf_dir))


def id_feature_ablation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how dropping each id feature, or adding the week, affects the tree's error."""
    return studies.ablate_features(read_history(spark, sf_dir))
