"""MLlib tree learners and their training data preparation.

MLlib limits both the candidate thresholds per feature and the tree depth, so model size is bounded
regardless of the size of the history. ``exact_tree`` has neither limit.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Model, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.noise import DEFAULT_STRENGTH, add_jitter
from shelfcast.models.binned_forest import (
    ROW_HASH,
    BinnedExamples,
    BinnedTree,
    mllib_thresholds,
    tree_multipliers,
    trees_per_pass,
)
from shelfcast.operators.encoding import QuantileTargetEncoderModel
from shelfcast.operators.histograms import filter_labelled
from shelfcast.scratch import cached, materialize
from shelfcast.settings import CACHED_FIT_ROWS

LABEL = "label"
WEIGHT = "weight"
FEATURES = "features"
PREDICTION = "prediction"

# Each task has a fixed histogram cost per level plus a per-row cost. The two balance at
# sqrt(n_rows / _BALANCED_ROWS) tasks. Above _MAX_ROWS_PER_TASK, a task's cache grows to gigabytes.
_BALANCED_ROWS = 12_000
_MAX_ROWS_PER_TASK = 2_000_000


def make_assembler(features: Sequence[str]) -> VectorAssembler:
    """Create an assembler that combines ``features``, in order, into the feature vector column."""
    return VectorAssembler(inputCols=list(features), outputCol=FEATURES)


def aggregate_examples(
    df: DataFrame, group_cols: Sequence[str], target: str
) -> DataFrame:
    """Aggregate labelled rows into a weight (row count), mean label and key hash per group."""
    grouped = filter_labelled(df, target).groupBy(*group_cols)
    grouped = materialize(
        grouped.agg(F.count("*").alias(WEIGHT), F.avg(target).alias(LABEL)), "pools"
    )
    return grouped.withColumn(ROW_HASH, F.xxhash64(*group_cols))


def build_weighted_examples(
    history: DataFrame, encoding: QuantileTargetEncoderModel
) -> DataFrame:
    """Build one encoded example per id combination, with its row count and mean label.

    Rows with the same ids have the same features and always reach the same leaf. Their count and
    mean are sufficient statistics under squared error, so pre-aggregating is lossless. It also
    reduces skew from high-volume clients before the join.
    """
    aggregated = aggregate_examples(
        history, encoding.getInputCols(), encoding.getLabelCol()
    )
    return encoding.transform(aggregated).drop(*encoding.getInputCols())


def encode_labelled_rows(
    history: DataFrame, encoding: QuantileTargetEncoderModel, row_key: Sequence[str]
) -> DataFrame:
    """Return the key, noise-free encoded features and label of each labelled row."""
    target = encoding.getLabelCol()
    labelled = filter_labelled(history, target).select(
        *row_key, *encoding.getInputCols(), target
    )
    label = F.col(target).cast("double").alias(LABEL)
    return encoding.transform(labelled).select(
        *row_key, *encoding.getOutputCols(), label
    )


@dataclass(frozen=True)
class Tree:
    """A squared-error regression tree that considers all features at every split.

    Above ``CACHED_FIT_ROWS`` rows, it is trained by ``binned_forest`` with the same parameters.
    """

    min_leaf: int = 10
    max_depth: int = 10
    max_bins: int = 128
    seed: int = 0

    def examples(
        self,
        history: DataFrame,
        encoding: QuantileTargetEncoderModel,
        row_key: Sequence[str],
    ) -> DataFrame:
        return build_weighted_examples(history, encoding)

    def fit(
        self, examples: DataFrame, features: Sequence[str], n_rows: int
    ) -> PipelineModel:
        """Fit on weighted ``examples`` aggregated from ``n_rows`` rows."""
        if uses_binned_forest(self, examples, features, n_rows):
            regressor = self._grow(self._binned(examples, features, n_rows), n_rows)
            return PipelineModel([make_assembler(features), regressor])
        examples = examples.drop(ROW_HASH)
        # MLlib picks its thresholds from a sample. A deterministic row order makes that sample
        # independent of the history's storage layout.
        row_hash = F.xxhash64(*examples.columns)
        ordered = _repartition_examples(
            examples, [row_hash], n_rows
        ).sortWithinPartitions(row_hash)
        assembler = make_assembler(features)
        return PipelineModel(
            [assembler, self._regressor(n_rows).fit(assembler.transform(ordered))]
        )

    def fit_leaf_sizes(
        self,
        examples: DataFrame,
        features: Sequence[str],
        n_rows: int,
        leaf_sizes: Sequence[int],
    ) -> dict[int, PipelineModel]:
        """Fit one tree per minimum leaf size in shared passes over the data, without caching."""
        binned = self._binned(examples, features, n_rows)
        trees = [BinnedTree(size) for size in leaf_sizes]
        models = {}
        binned.grow(trees, self.max_depth)
        for size, tree in zip(leaf_sizes, trees):
            estimator = Tree(size, self.max_depth, self.max_bins, self.seed)._regressor(
                n_rows
            )
            regressor = binned.as_model(DecisionTreeRegressionModel, estimator, [tree])
            models[size] = PipelineModel([make_assembler(features), regressor])
        return models

    def _binned(
        self, examples: DataFrame, features: Sequence[str], n_rows: int
    ) -> BinnedExamples:
        hash_cols = [ROW_HASH] if ROW_HASH in examples.columns else examples.columns
        hashed = examples.withColumn(ROW_HASH, F.xxhash64(F.lit(self.seed), *hash_cols))
        return BinnedExamples(hashed, features, n_rows, self.max_bins, LABEL, WEIGHT)

    def _grow(self, binned: BinnedExamples, n_rows: int) -> Model:
        trees = [BinnedTree(self.min_leaf)]
        binned.grow(trees, self.max_depth)
        return binned.as_model(
            DecisionTreeRegressionModel, self._regressor(n_rows), trees
        )

    def _regressor(self, n_rows: int) -> DecisionTreeRegressor:
        return DecisionTreeRegressor(**self._tree_settings(n_rows))

    def _tree_settings(self, n_rows: int) -> dict:
        # min_leaf counts source rows, not aggregated examples, so express it as a weight fraction.
        # A half-row tolerance keeps floating-point error from rejecting a leaf of exactly min_leaf.
        can_split = n_rows >= 2 * self.min_leaf
        return {
            "weightCol": WEIGHT,
            "minWeightFractionPerNode": (
                (self.min_leaf - 0.5) / n_rows if can_split else 0.0
            ),
            "maxDepth": self.max_depth if can_split else 0,
            "maxBins": self.max_bins,
            "seed": self.seed,
        }


@dataclass(frozen=True)
class BoostedTrees(Tree):
    """Gradient-boosted shallow trees, each fitted to the residuals of the previous ones.

    Above ``CACHED_FIT_ROWS`` rows, they are trained by ``binned_forest`` using MLlib's thresholds.
    """

    max_depth: int = 4
    n_trees: int = 20
    step_size: float = 0.2

    def _binned(
        self, examples: DataFrame, features: Sequence[str], n_rows: int
    ) -> BinnedExamples:
        examples = materialize(examples.drop(ROW_HASH), "examples")
        examples = examples.withColumn(ROW_HASH, F.xxhash64(*examples.columns))
        row_order = _repartition_examples(
            examples.select(ROW_HASH), [ROW_HASH], n_rows
        ).sortWithinPartitions(ROW_HASH)
        thresholds = mllib_thresholds(
            examples, row_order, features, WEIGHT, self.max_bins, self.seed
        )
        return BinnedExamples(
            examples, features, n_rows, self.max_bins, LABEL, WEIGHT, thresholds
        )

    def _grow(self, binned: BinnedExamples, n_rows: int) -> Model:
        weights = [1.0] + [self.step_size] * (self.n_trees - 1)
        trees = [BinnedTree(self.min_leaf) for _ in weights]
        binned.boost(trees, self.max_depth, weights)
        return binned.as_model(
            GBTRegressionModel, self._regressor(n_rows), trees, weights
        )

    def _regressor(self, n_rows: int) -> GBTRegressor:
        params = self._tree_settings(n_rows)
        return GBTRegressor(maxIter=self.n_trees, stepSize=self.step_size, **params)


@dataclass(frozen=True)
class Forest:
    """A random forest of bootstrapped trees, fitted on features with multiplicative noise.

    A row's own demand contributes to its encoding, so the noise guards against target leakage.
    Trees with an empty bootstrap sample are excluded from the average. Above ``CACHED_FIT_ROWS``
    rows, ``binned_forest`` trains the trees with the same parameters but its own bootstrap samples.
    """

    n_trees: int = 50
    min_leaf: int = 10
    max_depth: int = 8
    max_bins: int = 64
    noise: float = DEFAULT_STRENGTH
    seed: int = 0

    def examples(
        self,
        history: DataFrame,
        encoding: QuantileTargetEncoderModel,
        row_key: Sequence[str],
    ) -> DataFrame:
        """Build one example per labelled row, since noise and bootstrap sampling apply per row."""
        encoded = encode_labelled_rows(history, encoding, row_key)
        return self.blurred(encoded, encoding.getOutputCols(), row_key, encoding.n_rows)

    def blurred(
        self,
        df: DataFrame,
        features: Sequence[str],
        row_key: Sequence[str],
        n_rows: int,
    ) -> DataFrame:
        """Build jittered examples from the ``n_rows`` rows returned by ``encode_labelled_rows``."""
        noisy_cols = {
            name: add_jitter(name, row_key, self.noise, self.seed) for name in features
        }
        if uses_binned_forest(self, df, features, n_rows):
            row_hash = F.xxhash64(F.lit(f"{self.seed}:bootstrap"), *row_key)
            return df.withColumns(noisy_cols).select(
                *features, LABEL, row_hash.alias(ROW_HASH)
            )

        # Bootstrap sampling depends on row order, so a deterministic order lets a lost partition be
        # recomputed with the same sample. Sorting by approximate magnitude also makes adjacent rows
        # follow the same decision paths, which roughly halves training time.
        magnitudes = [F.floor(8 * F.log1p(F.abs(name))) for name in reversed(features)]
        return (
            _repartition_examples(df, row_key, n_rows)
            .withColumns(noisy_cols)
            .sortWithinPartitions(*magnitudes, *row_key)
            .select(*features, LABEL)
        )

    def fit(
        self, examples: DataFrame, features: Sequence[str], n_rows: int
    ) -> PipelineModel:
        """Fit on ``n_rows`` unaggregated ``examples``."""
        regressor = RandomForestRegressor(
            numTrees=self.n_trees,
            featureSubsetStrategy="all",
            minInstancesPerNode=self.min_leaf,
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            seed=self.seed,
        )
        assembler = make_assembler(features)
        if uses_binned_forest(self, examples, features, n_rows):
            binned = BinnedExamples(examples, features, n_rows, self.max_bins, LABEL)
            multipliers = tree_multipliers(self.n_trees, self.seed)
            trees = [
                BinnedTree(self.min_leaf, multiplier) for multiplier in multipliers
            ]
            binned.grow(trees, self.max_depth)
            weights = [1.0] * self.n_trees
            forest = binned.as_model(
                RandomForestRegressionModel, regressor, trees, weights
            )
            label_stats = binned.label_summary()
            return PipelineModel(
                [assembler, forest, _make_empty_tree_correction(forest, *label_stats)]
            )
        # MLlib scans its input several times, so cache the examples to avoid repeating the sort.
        with cached(examples):
            forest = regressor.fit(assembler.transform(examples))
            label_stats = examples.agg(F.min(LABEL), F.avg(LABEL), F.max(LABEL)).first()
            return PipelineModel(
                [assembler, forest, _make_empty_tree_correction(forest, *label_stats)]
            )


def uses_binned_forest(
    learner: Tree | Forest, df: DataFrame, features: Sequence[str], n_rows: int
) -> bool:
    """Return whether ``learner`` is trained by ``binned_forest`` for ``n_rows`` input rows."""
    is_large = n_rows > CACHED_FIT_ROWS.of(df.sparkSession)
    return (
        is_large
        and trees_per_pass(len(features), learner.max_depth, learner.max_bins) > 0
    )


def _make_empty_tree_correction(
    forest: Model, min_label: float, mean_label: float, max_label: float
) -> SQLTransformer:
    """Create a stage that excludes empty trees, which predict 0, from MLlib's forest average.

    Predictions are clipped to the label range. If every tree is empty, ``mean_label`` is predicted.
    """
    trees = forest.trees
    n_nonempty = sum(
        tree._java_obj.rootNode().impurityStats().count() > 0 for tree in trees
    )
    rescaled_sql = f"coalesce(try_divide({len(trees)}D, {n_nonempty}) * {PREDICTION}, {mean_label!r}D)"
    # Clip so that rounding error cannot push a prediction outside the label range.
    clipped_sql = f"least(greatest({rescaled_sql}, {min_label!r}D), {max_label!r}D)"
    return SQLTransformer(
        statement=f"SELECT * EXCEPT ({PREDICTION}), {clipped_sql} AS {PREDICTION} FROM __THIS__"
    )


def _repartition_examples(
    examples: DataFrame, partition_cols: Sequence[str | Column], n_rows: int
) -> DataFrame:
    """Repartition the examples evenly, since each tree level waits for its slowest task.

    MLlib's threshold and bootstrap sampling depend on partitioning, so the partition count is
    derived only from the source row count ``n_rows``, never from the cluster size.
    """
    n_partitions = 2 ** max(math.ceil(math.log(n_rows / _BALANCED_ROWS, 4)), 0)
    return examples.repartition(
        max(n_partitions, math.ceil(n_rows / _MAX_ROWS_PER_TASK)), *partition_cols
    )
