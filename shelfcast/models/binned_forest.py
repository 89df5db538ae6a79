"""Fitting binned, depth-limited trees on more rows than MLlib can keep in memory.

MLlib caches every row, for a forest with some 300 bytes, and slows down many times once these
spill. Here a row is written once, as its bins, its label and its weight or a hash from which its
draws follow. Each level is one scan and one aggregation by node, feature and bin. The driver sees
only those sums, whose number is bounded by the settings. The outcome is an ordinary MLlib model.
"""

import json
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shelfcast.models.bin_counts import MAX_BINS, count_bins, summarize_labels, to_bins
from shelfcast.models.blocks import BLOCK_ROWS, Blocks, iter_blocks
from shelfcast.models.branches import MIN_IMPURITY_DECREASE, TIE_TOLERANCE
from shelfcast.scratch import scratch_path

ROW_HASH = "row_hash"

# The most sums that a task or the driver holds in a pass. Further trees wait for the next one.
_CELLS_PER_PASS = 2**22

# So many sums of all tasks together go straight to the driver, which saves a pass its shuffle.
_MAX_UNSHUFFLED_CELLS = 2**20

# As in MLlib, candidate thresholds are quantiles of about so many rows. All rows choose among them.
_THRESHOLD_SAMPLE_ROWS = 10_000

_MLLIB_REGRESSION_PACKAGE = "org.apache.spark.ml.regression"
_SAVED_NODE_SCHEMA = """struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint,
    gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>
>"""


def trees_per_pass(n_features: int, max_depth: int, n_bins: int) -> int:
    """How many trees can grow together. None can if they are very deep or finely binned."""
    n_cells = n_features * n_bins * 2 ** max(max_depth - 2, 0)
    return _CELLS_PER_PASS // n_cells if n_bins <= MAX_BINS else 0


def tree_multipliers(n_trees: int, seed: int) -> np.ndarray:
    """For each tree, the number by which ``bin_counts.draws`` turns hashes into its draws."""
    return np.random.PCG64(seed % 2**64).random_raw(n_trees) | np.uint64(1)


class BinnedTree:
    """A growing tree, bootstrapped if it has a ``multiplier``. For ``levels`` see ``bin_counts``.

    Sums are complex: the weight is the real part, and the weighted sum of labels the imaginary one.
    """

    def __init__(self, min_leaf: int, multiplier: np.uint64 | None = None):
        self.min_leaf = min_leaf
        self.multiplier = multiplier
        self.levels = []
        self._falls = []
        self._totals = []

    def split_level(
        self, parents: np.ndarray | None, counted: np.ndarray
    ) -> np.ndarray:
        """Add a level and return its sums by node, feature and bin.

        ``parents`` are those of the level above, and ``counted`` those of its smaller sides.
        """
        sums = counted
        if self.levels:
            swapped = self.levels[-1][1][:, None, None]
            larger = parents - counted
            sums = np.concatenate(
                np.where(swapped, [counted, larger], [larger, counted])
            )
        else:
            self._totals.append(sums[:, 0].sum(axis=1))
        totals = self._totals[-1]
        left = sums.cumsum(axis=2).reshape(len(sums), -1)
        right = totals[:, None] - left
        n_left = left.real.clip(min=1)
        n_right = right.real.clip(min=1)
        gap = left.imag / n_left - right.imag / n_right
        falls = gap * gap * n_left * n_right / (n_left + n_right)
        falls[np.minimum(left.real, right.real) < self.min_leaf] = 0
        fall = falls.max(axis=1)
        cuts = (falls >= fall[:, None] * (1 - TIE_TOLERANCE)).argmax(axis=1)
        cuts[fall <= MIN_IMPURITY_DECREASE] = -1
        left = np.where(cuts < 0, totals, left[np.arange(len(sums)), cuts])
        self.levels.append((cuts, 2 * left.real < totals.real))
        self._falls.append(fall)
        self._totals.append(np.hstack([left, totals - left]))
        return sums

    def means(self, depth: int) -> np.ndarray:
        """The mean label of each node that lies below ``depth`` levels."""
        totals = self._totals[depth]
        return totals.imag / totals.real.clip(min=1)

    def nodes(
        self, thresholds: dict[int, tuple[int, float]], max_depth: int
    ) -> list[tuple]:
        """The nodes in MLlib's saved form, given the feature and the threshold of each cut.

        Neither predictions nor importances need a node's variance, so it is left as NaN.
        """

        def below(depth: int, place: int, number: int) -> list[tuple]:
            sums = complex(self._totals[depth][place])
            n, total = sums.real, sums.imag
            own = (number, total / max(n, 1), math.nan, [n, total, math.nan], int(n))
            if depth == max_depth or self.levels[depth][0][place] < 0:
                return [(*own, -1.0, -1, -1, (-1, [], -1))]
            feature, threshold = thresholds[self.levels[depth][0][place]]
            lefts = below(depth + 1, place, number + 1)
            rights = below(depth + 1, place + 2**depth, number + 1 + len(lefts))
            gain = self._falls[depth][place] / n
            split = (feature, [threshold], -1)
            return [(*own, gain, lefts[0][0], rights[0][0], split), *lefts, *rights]

        return below(0, 0, 0)


class BinnedExamples:
    """Examples that have a ``ROW_HASH`` and stand for ``n_rows`` rows, written as their bins.

    With a ``weight`` column they serve plain and boosted trees, and without one bootstrapped trees.
    Weighted examples need no hash if their ``thresholds`` are given.
    """

    def __init__(
        self,
        examples: DataFrame,
        features: Sequence[str],
        n_rows: int,
        n_bins: int,
        label: str,
        weight: str | None = None,
        thresholds: Sequence[np.ndarray] | None = None,
    ):
        thresholds = thresholds or _hash_sampled_thresholds(
            examples, features, n_rows, n_bins, weight
        )
        self.thresholds = thresholds
        self._n_bins = max(n_bins, *[len(own) + 1 for own in thresholds])

        rows = examples.select(*features, label, weight or ROW_HASH)
        names = ["bins", *rows.columns[-2:]]
        # Bins and hashes hardly shrink, and every level would pay for unpacking them.
        self.blocks = Blocks.write(
            rows,
            lambda part: (
                to_bins(own, thresholds, names) for own in iter_blocks(part, BLOCK_ROWS)
            ),
            compression="none",
        )

    def label_summary(self) -> tuple[float, float, float]:
        """The least, the mean and the greatest label of the examples."""
        parts = self.blocks.scan(
            summarize_labels, "low double, high double, total double, n long"
        )
        summary = parts.agg(F.min("low"), F.sum("total") / F.sum("n"), F.max("high"))
        with self.blocks.one_by_one():
            return tuple(summary.first())

    def grow(
        self, trees: Sequence[BinnedTree], max_depth: int, earlier: Sequence[tuple] = ()
    ) -> None:
        """Grow ``trees`` on all examples, as many as fit in the same passes. See ``count_bins``."""
        per_pass = max(trees_per_pass(len(self.thresholds), max_depth, self._n_bins), 1)
        for first in range(0, len(trees), per_pass):
            group = trees[first : first + per_pass]
            sums = [None] * len(group)
            for depth in range(max(max_depth, 1)):
                counted = self._count(group, 2 ** max(depth - 1, 0), earlier)
                sums = list(map(BinnedTree.split_level, group, sums, counted))

    def boost(
        self, trees: Sequence[BinnedTree], max_depth: int, weights: Sequence[float]
    ) -> None:
        """Grow each of ``trees`` on the errors that the weighted sum of those before it leaves.

        Every pass works the errors out anew, so the examples are never written again.
        """
        earlier = []
        for tree, weight in zip(trees, weights):
            self.grow([tree], max_depth, earlier)
            earlier.append((weight * tree.means(max_depth), tree.levels[:max_depth]))

    def _count(
        self, trees: Sequence[BinnedTree], n_splits: int, earlier: Sequence[tuple]
    ) -> np.ndarray:
        shape = (len(trees), len(self.thresholds), n_splits, self._n_bins)
        splits = [(tree.multiplier, tree.levels) for tree in trees]
        counts = self.blocks.scan(
            lambda part: count_bins(part, splits, shape, earlier),
            "cell long, n double, labels double",
        )
        if math.prod(shape) * self.blocks.max_tasks > _MAX_UNSHUFFLED_CELLS:
            counts = counts.groupBy("cell").agg(F.sum("n"), F.sum("labels"))
        with self.blocks.one_by_one():
            cells, n, labels = map(np.array, counts.toArrow().columns)
        sums = np.zeros(shape, dtype=complex)
        np.add.at(sums.reshape(-1), cells, n + 1j * labels)
        return sums.swapaxes(1, 2)

    def as_model(
        self,
        kind: type[Model],
        regressor: Estimator,
        trees: Sequence[BinnedTree],
        weights: Sequence[float] = (),
    ) -> Model:
        """Grown trees as a model with the settings of ``regressor``; an ensemble has ``weights``.

        MLlib takes finished trees in its saved form only.
        """
        spark = self.blocks.table.sparkSession
        path = scratch_path(spark, "regressor")
        thresholds = {
            feature * self._n_bins + last_bin: (feature, threshold)
            for feature, own in enumerate(self.thresholds)
            for last_bin, threshold in enumerate(own)
        }
        metadata = {
            "class": f"{_MLLIB_REGRESSION_PACKAGE}.DecisionTreeRegressionModel",
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": regressor.uid,
            "paramMap": {"impurity": "variance"},
            "defaultParamMap": {},
            "numFeatures": len(self.thresholds),
            "numTrees": len(trees),
        }

        def table(rows: list[tuple], schema: str) -> DataFrame:
            records = pa.array(rows, to_arrow_type(StructType.fromDDL(schema)))
            return spark.createDataFrame(pa.Table.from_struct_array(records))

        nodes = [tree.nodes(thresholds, regressor.getMaxDepth()) for tree in trees]
        if weights:
            members = [
                (no, json.dumps(metadata), weight) for no, weight in enumerate(weights)
            ]
            members = table(members, "treeID int, metadata string, weights double")
            members.write.parquet(f"{path}/treesMetadata")
            numbered = [(no, node) for no, own in enumerate(nodes) for node in own]
            table(numbered, f"treeID int, nodeData {_SAVED_NODE_SCHEMA}").write.parquet(
                f"{path}/data"
            )
        else:
            table(nodes[0], _SAVED_NODE_SCHEMA).write.parquet(f"{path}/data")
        settings = {
            param.name: value for param, value in regressor.extractParamMap().items()
        }
        metadata |= {
            "class": f"{_MLLIB_REGRESSION_PACKAGE}.{kind.__name__}",
            "paramMap": settings,
        }
        table([(json.dumps(metadata),)], "value string").write.text(f"{path}/metadata")
        return kind.load(path)


def mllib_thresholds(
    examples: DataFrame,
    order: DataFrame,
    features: Sequence[str],
    weight: str,
    n_bins: int,
    seed: int,
) -> list[np.ndarray]:
    """The thresholds that MLlib would try, so that a model does not depend on how it is grown.

    Only equal ``examples`` share a ``ROW_HASH``. MLlib samples by position, so ``order`` holds
    these hashes in the partitions and the order in which it would be given the examples. Where
    it would make more than ``MAX_BINS`` bins, a feature gets ``n_bins`` even ones.
    """
    spark = examples.sparkSession
    n_examples, n_rows = examples.agg(F.count("*"), F.sum(weight)).first()
    n_bins = min(n_bins, n_examples)
    share = min(max(_THRESHOLD_SAMPLE_ROWS, n_bins**2) / n_examples, 1.0)
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    drawn = order._jdf.javaRDD().sample(False, share, sample_seed)
    drawn = DataFrame(
        spark._jsparkSession.createDataFrame(drawn, order._jdf.schema()), spark
    )
    sample = examples.join(
        F.broadcast(drawn.groupBy(ROW_HASH).count()), ROW_HASH
    ).distinct()
    sample = sample.select(*features, F.col(weight) * F.col("count"))
    *values, weights = map(np.array, sample.toArrow().columns)

    def cuts_of(own: np.ndarray) -> np.ndarray:
        # Whatever the sample lacks of its expected weight counts as zeros.
        own, n = own[own != 0], weights[own != 0]
        if (lacking := share * n_rows - n.sum()) > 1e-9:
            own, n = np.append(own, 0), np.append(n, lacking)
        cuts = _equal_weight_thresholds(own, n, n_bins, share * n_rows)
        return (
            cuts if len(cuts) < MAX_BINS else _equal_weight_thresholds(own, n, n_bins)
        )

    return list(map(cuts_of, values))


def _hash_sampled_thresholds(
    examples: DataFrame,
    features: Sequence[str],
    n_rows: int,
    n_bins: int,
    weight: str | None,
) -> list[np.ndarray]:
    one_in = F.lit(max(n_rows // max(_THRESHOLD_SAMPLE_ROWS, n_bins**2), 1))
    n = F.col(weight) if weight else F.lit(1)
    sample = examples.where(F.pmod(ROW_HASH, one_in) < n).groupBy(*features)
    *values, weights = map(
        np.array, sample.agg(F.sum(F.greatest(n, one_in))).toArrow().columns
    )
    return [_equal_weight_thresholds(own, weights, n_bins) for own in values]


def _equal_weight_thresholds(
    values: np.ndarray, weights: np.ndarray, n_bins: int, total: float | None = None
) -> np.ndarray:
    """Midpoints between ``values`` that make at most ``n_bins`` bins of about equal weight.

    If the bins are to share a given ``total``, any weight beyond it makes further bins.
    """
    values, places = np.unique(values, return_inverse=True)
    middles = (values[:-1] + values[1:]) / 2
    if len(middles) < n_bins:
        return middles
    upto = np.bincount(places, weights).cumsum().tolist()
    cuts = []
    for middle, before, after in zip(middles, upto, upto[1:]):
        if (before + after) / 2 > (len(cuts) + 1) * (total or upto[-1]) / n_bins:
            cuts.append(middle)
    return np.array(cuts)
