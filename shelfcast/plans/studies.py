"""Model evaluation and hyperparameter search on holdout weeks.

The encoding is part of the model, so it is always fitted on the training weeks only. Variants share
one encoding and, where possible, one materialized training set, and are fitted concurrently.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.statistics import QUANTILE_STATISTICS
from shelfcast.models.exact_tree import EXACT_TREE
from shelfcast.models.forecaster import FOREST, TREE, Forecaster, Recipe
from shelfcast.models.inspection import tree_votes
from shelfcast.models.learners import (
    FEATURES,
    PREDICTION,
    Forest,
    Tree,
    encode_labelled_rows,
    uses_binned_forest,
    aggregate_examples,
    build_weighted_examples,
)
from shelfcast.operators.encoding import (
    LOW_TAIL_FALLBACK,
    MATCHED_FALLBACK,
    NO_FALLBACK,
    QuantileTargetEncoder,
    QuantileTargetEncoderModel,
)
from shelfcast.operators.reshape import aggregate_to_rows, union_all
from shelfcast.operators.weeks import filter_dated, list_weeks, split_latest_week
from shelfcast.schema import CLIENT, DEMAND, ID_COLUMNS, ROW_ID, WEEK
from shelfcast.scratch import materialize

# Tree fitting alternates between Spark jobs and short idle periods, so a few fits overlap well.
_CONCURRENT_FITS = 4

_BACKTEST_SCHEMA = f"{WEEK} int, n_train bigint, n_holdout bigint, baseline_mae double, mae double, rmse double"


def holdout_forecast(history: DataFrame, recipe: Recipe) -> DataFrame:
    """Return the actual and predicted demand for each row of the latest week."""
    training, holdout = _split_train_holdout(history)
    scored = recipe.fit(training).transform(holdout)
    return scored.select(ROW_ID, DEMAND, PREDICTION).toDF(ROW_ID, "actual", "predicted")


def compare_models(history: DataFrame) -> DataFrame:
    """Evaluate the mean and median baselines, two trees and the forest on the latest week."""
    training, holdout = _split_train_holdout(history)
    recipes = {
        "forest": FOREST,
        "quantile_tree": Recipe(QUANTILE_STATISTICS, Tree()),
        "tree": TREE,
    }
    encoding = QuantileTargetEncoder(statistics=(*QUANTILE_STATISTICS, "range")).fit(
        training
    )
    models = _fit_variants(
        history.sparkSession,
        lambda name: _drop_encoder_stage(recipes[name].fit_with(encoding, training)),
        recipes,
    )
    scored, prediction_cols = _score_variants(encoding.transform(holdout), models)
    prediction_cols["mean"] = F.lit(training.agg(F.avg(DEMAND)).first()[0])
    prediction_cols["median"] = F.lit(encoding.overall("median"))
    report = [
        {
            "model_name": name,
            "n_holdout": F.count("*"),
            **_error_metrics(prediction_cols[name]),
        }
        for name in sorted(prediction_cols)
    ]
    return aggregate_to_rows(scored, _mark_best(report))


def compare_trees(history: DataFrame) -> DataFrame:
    """Evaluate the binned, depth-limited tree and the exact tree on the same features."""
    training, holdout = _split_train_holdout(history)
    exact_model = EXACT_TREE.fit(training)
    scored = {
        "binned": TREE.fit_with(exact_model.encoding, training).transform(holdout),
        "exact": exact_model.predict(holdout, [ROW_ID, DEMAND]),
    }
    metrics = _error_metrics_with_baseline(F.col(PREDICTION), exact_model.encoding)
    return union_all(
        aggregate_to_rows(df, [{"tree_kind": kind} | metrics])
        for kind, df in scored.items()
    )


def compare_fallbacks(history: DataFrame) -> DataFrame:
    """Evaluate the quantile tree with each fallback on holdout rows with a null or unseen id."""
    training, holdout = _split_train_holdout(history)
    encoding = QuantileTargetEncoder(
        statistics=QUANTILE_STATISTICS, fallback=NO_FALLBACK
    ).fit(training)
    needs_fallback = F.greatest(*[F.isnull(f"{key}_median") for key in ID_COLUMNS])
    cold_start_rows = (
        encoding.transform(holdout).filter(needs_fallback).select(*holdout.columns)
    )

    def evaluate_fallback(fallback: str) -> DataFrame:
        forecaster = Recipe(QUANTILE_STATISTICS, Tree(), fallback).fit_with(
            encoding, training
        )
        metrics = _error_metrics_with_baseline(F.col(PREDICTION), encoding)
        return aggregate_to_rows(
            forecaster.transform(cold_start_rows), [{"fallback": fallback} | metrics]
        )

    return union_all(
        _fit_variants(
            history.sparkSession,
            evaluate_fallback,
            (MATCHED_FALLBACK, LOW_TAIL_FALLBACK),
        ).values()
    )


def rolling_backtest(history: DataFrame, recipe: Recipe = TREE) -> DataFrame:
    """Run an expanding-window backtest, refitting the model for each week after the first."""
    clustered = _cluster_by_ids(filter_dated(history))

    def evaluate_week(week: int) -> DataFrame:
        forecaster = recipe.fit(clustered.filter(F.col(WEEK) < week))
        scored = forecaster.transform(clustered.filter(F.col(WEEK) == week))
        fold_metadata = {
            WEEK: week,
            "n_train": F.lit(forecaster.encoding.n_rows).cast("bigint"),
        }
        metrics = _error_metrics_with_baseline(F.col(PREDICTION), forecaster.encoding)
        return aggregate_to_rows(scored, [fold_metadata | metrics])

    results = _fit_variants(
        history.sparkSession, evaluate_week, list_weeks(clustered)[1:]
    )
    if not results:
        return history.sparkSession.createDataFrame([], _BACKTEST_SCHEMA)
    return union_all(results.values())


def search_leaf_size(
    history: DataFrame, sizes: Sequence[int] = (5, 10, 20, 50, 100)
) -> DataFrame:
    """Evaluate the tree for each minimum leaf size. Ties for best go to the largest size."""
    training, holdout = _split_train_holdout(history)
    encoding = QuantileTargetEncoder(statistics=TREE.statistics).fit(training)
    features = encoding.getOutputCols()
    sizes = sorted(sizes, reverse=True)
    examples = build_weighted_examples(training, encoding)
    if uses_binned_forest(Tree(), examples, features, encoding.n_rows):
        models = Tree().fit_leaf_sizes(examples, features, encoding.n_rows, sizes)
    else:
        examples = materialize(examples, "examples")
        models = _fit_variants(
            history.sparkSession,
            lambda size: Tree(min_leaf=size).fit(examples, features, encoding.n_rows),
            sizes,
        )
    scored, prediction_cols = _score_variants(encoding.transform(holdout), models)
    return aggregate_to_rows(
        scored, _mark_best(_build_variant_report("min_leaf", prediction_cols, encoding))
    )


def ablate_features(history: DataFrame) -> DataFrame:
    """Evaluate a tree with all five medians, with each one dropped, and with the week added."""
    training, holdout = _split_train_holdout(history)
    encoding = QuantileTargetEncoder().fit(training)
    median_cols = dict(zip(ID_COLUMNS, encoding.getOutputCols()))
    feature_sets = {
        "all": list(median_cols.values()),
        f"with_{WEEK}": [*median_cols.values(), WEEK],
    }
    for excluded_key in median_cols:
        feature_sets[f"without_{excluded_key}"] = [
            median_cols[key] for key in median_cols if key != excluded_key
        ]
    # Many ids share a median, so aggregating after encoding yields far fewer examples.
    examples = aggregate_examples(
        encoding.transform(training), [*median_cols.values(), WEEK], DEMAND
    )
    models = _fit_variants(
        history.sparkSession,
        lambda name: Tree().fit(examples, feature_sets[name], encoding.n_rows),
        feature_sets,
    )
    scored, prediction_cols = _score_variants(encoding.transform(holdout), models)
    return aggregate_to_rows(
        scored, _build_variant_report("feature_set", prediction_cols, encoding)
    )


def search_noise(
    history: DataFrame, noise_percents: Sequence[int] = (0, 15, 30)
) -> DataFrame:
    """Evaluate the forest for each level of noise applied to its training features."""
    training, holdout = _split_train_holdout(history)
    encoding = QuantileTargetEncoder(statistics=FOREST.statistics).fit(training)
    features = encoding.getOutputCols()
    n_rows = encoding.n_rows
    encoded = materialize(
        encode_labelled_rows(training, encoding, [ROW_ID]), "examples"
    )
    models = {}
    # Fit sequentially: a single forest already saturates the cluster.
    for percent in noise_percents:
        forest = Forest(noise=percent / 100)
        examples = forest.blurred(encoded, features, [ROW_ID], n_rows)
        models[percent] = forest.fit(examples, features, n_rows)
    scored, prediction_cols = _score_variants(encoding.transform(holdout), models)
    return aggregate_to_rows(
        scored, _build_variant_report("noise_percent", prediction_cols, encoding)
    )


def forest_size_curve(
    history: DataFrame, sizes: Sequence[int] = (1, 5, 10, 25, 50)
) -> DataFrame:
    """Fit one forest and evaluate its first n trees for each n in ``sizes``."""
    training, holdout = _split_train_holdout(history)
    forecaster = replace(FOREST, learner=Forest(n_trees=max(sizes))).fit(training)
    scored = tree_votes(forecaster, holdout)
    median = forecaster.encoding.overall("median")
    prediction_cols = {}
    # Add the votes and their mean as columns so they are evaluated once per row, not per reference.
    for size in sizes:
        votes_col = f"votes_{size}"
        output_col = f"{PREDICTION}_{size}"
        mean = F.try_divide(
            F.aggregate(votes_col, F.lit(0.0), lambda acc, x: acc + x),
            F.size(votes_col),
        )
        scored = scored.withColumn(
            votes_col, F.array_compact(F.slice("votes", 1, size))
        )
        scored = scored.withColumn(output_col, F.coalesce(mean, F.lit(median)))
        prediction_cols[size] = F.col(output_col)
    return aggregate_to_rows(
        scored, _build_variant_report("n_trees", prediction_cols, forecaster.encoding)
    )


def _split_train_holdout(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split off the latest week as the holdout set and repartition it across all cores.

    The history is usually stored by week, so otherwise only a few tasks would score the holdout.
    """
    training, holdout = split_latest_week(history)
    return training, holdout.repartition(
        history.sparkSession.sparkContext.defaultParallelism
    )


def _cluster_by_ids(df: DataFrame) -> DataFrame:
    """Materialize the columns needed for training, range-partitioned and sorted by ids.

    Later counts by id then benefit from map-side aggregation instead of shuffling all rows again.
    """
    training_cols = dict.fromkeys((CLIENT, *ID_COLUMNS, ROW_ID, WEEK, DEMAND))
    sort_cols = [
        name for name in training_cols if name != ROW_ID or ROW_ID in df.columns
    ]
    clustered = (
        df.select(*sort_cols)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    return materialize(clustered, "clustered")


def _fit_variants(spark: SparkSession, fit: Callable, variants: Iterable) -> dict:
    """Run ``fit`` on each variant as concurrent Spark jobs and return the results by variant."""
    with ThreadPoolExecutor(_CONCURRENT_FITS) as executor:
        futures = {
            variant: executor.submit(inheritable_thread_target(spark)(fit), variant)
            for variant in variants
        }
        return {variant: future.result() for variant, future in futures.items()}


def _drop_encoder_stage(forecaster: Forecaster) -> PipelineModel:
    return PipelineModel(forecaster.model.stages[1:])


def _score_variants(encoded: DataFrame, models: Mapping) -> tuple[DataFrame, dict]:
    """Add a prediction column per model; return the DataFrame and the columns keyed by variant."""
    prediction_cols, assembled_cols = {}, None
    for variant, model in models.items():
        assembler, *stages = model.stages
        if assembler.getInputCols() != assembled_cols:
            encoded = assembler.transform(encoded.drop(FEATURES))
            assembled_cols = assembler.getInputCols()
        output_col = f"{PREDICTION}_{len(prediction_cols)}"
        encoded = (
            PipelineModel(stages)
            .transform(encoded)
            .withColumnRenamed(PREDICTION, output_col)
        )
        prediction_cols[variant] = F.col(output_col)
    return encoded.drop(FEATURES), prediction_cols


def _error_metrics(prediction: Column) -> dict[str, Column]:
    error = F.col(DEMAND) - prediction
    return {"mae": F.avg(F.abs(error)), "rmse": F.sqrt(F.avg(error * error))}


def _error_metrics_with_baseline(
    prediction: Column, encoding: QuantileTargetEncoderModel
) -> dict[str, Column]:
    baseline = _error_metrics(F.lit(encoding.overall("median")))
    return {
        "n_holdout": F.count("*"),
        "baseline_mae": baseline["mae"],
        **_error_metrics(prediction),
    }


def _build_variant_report(
    param_name: str, prediction_cols: Mapping, encoding: QuantileTargetEncoderModel
) -> list[dict]:
    return [
        {param_name: variant, **_error_metrics_with_baseline(prediction, encoding)}
        for variant, prediction in prediction_cols.items()
    ]


def _mark_best(report: Sequence[dict]) -> list[dict]:
    """Add an ``is_best`` flag that is true only for the first row with the lowest ``rmse``."""
    rmse_values = F.array(*[row["rmse"] for row in report])
    best_position = F.array_position(rmse_values, F.array_min(rmse_values))
    return [
        row | {"is_best": best_position == position}
        for position, row in enumerate(report, start=1)
    ]
