"""Measure the recall of a near-duplicate vector search against brute-force ground truth.

Recall is macro-averaged over points that have neighbors, and stratified by whether a point is in a
dense cluster (``crowded``), so the many edges in dense clusters cannot mask missed pairs elsewhere.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.vectors import gather_matrix, unit_vectors

# Memory limits: probe vector components per pass, and cosine similarities a task holds at once.
_VALUES_PER_PASS = 1 << 20
_COSINES_PER_BATCH = 1 << 22


def audit_recall(
    points: DataFrame,
    threshold: float,
    initial_sample_size: int,
    min_matched: int,
    seed: int,
) -> float:
    """Return the lower of the mean recalls for points inside and outside dense clusters.

    ``points`` is a materialized table with ``id``, ``space``, ``vector`` and the search results:
    ``crowded``, ``component`` and the neighbor count ``n_points``. A point's recall is the fraction
    of its true neighbors that were found, or zero if any of them is in a different component.

    Each stratum's sample starts with ``initial_sample_size`` points and grows until ``min_matched``
    of them have a true neighbor or the stratum is exhausted.
    """
    hashed = points.withColumn("draw", F.xxhash64("id", F.lit(seed)))
    strata = (
        points.groupBy("crowded").agg(F.count("*"), F.max(F.size("vector"))).collect()
    )
    min_recall = 1.0
    for crowded, n_remaining, dim in strata:
        stratum = unsampled = hashed.filter(F.col("crowded") == crowded)
        recalls, n_next = [], initial_sample_size
        while n_remaining > 0 and len(recalls) < min_matched:
            probes = unsampled.orderBy("draw").limit(n_next).toArrow()
            recalls.extend(_compute_probe_recalls(points, probes, threshold))
            unsampled = stratum.filter(F.col("draw") > probes["draw"][-1].as_py())
            n_remaining = n_remaining - n_next
            n_next = min(4 * n_next, _VALUES_PER_PASS // dim + 1)
        if recalls:
            min_recall = min(min_recall, float(np.mean(recalls)))
    return min_recall


def _compute_probe_recalls(
    points: DataFrame, probes: pa.Table, threshold: float
) -> np.ndarray:
    """Return the recall of each probe that has at least one true neighbor in ``points``."""
    columns = "id", "space", "component"
    probe_ids, probe_spaces, probe_components = (
        probes[name].to_numpy() for name in columns
    )
    probe_vectors = unit_vectors(probes["vector"].combine_chunks())

    def count_neighbors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_true, n_cross_component = np.zeros((2, len(probe_ids)), np.int64)
        for batch in filter(len, batches):
            ids, spaces, components = (batch[name].to_numpy() for name in columns)
            vectors = unit_vectors(batch["vector"])
            for space in np.intersect1d(spaces, probe_spaces):
                probe_rows, right = (
                    np.flatnonzero(arr == space) for arr in (probe_spaces, spaces)
                )
                candidates = gather_matrix(*vectors, right).T
                step = _COSINES_PER_BATCH // len(right) + 1
                for left in np.split(probe_rows, range(step, len(probe_rows), step)):
                    is_match = (
                        gather_matrix(*probe_vectors, left) @ candidates >= threshold
                    )
                    is_match &= probe_ids[left, None] != ids[right]
                    cross_component = is_match & (
                        probe_components[left, None] != components[right]
                    )
                    n_true[left] += is_match.sum(axis=1)
                    n_cross_component[left] += cross_component.sum(axis=1)
        (matched,) = n_true.nonzero()
        yield pa.record_batch(
            {
                "probe": matched,
                "n_true": n_true[matched],
                "n_apart": n_cross_component[matched],
            }
        )

    schema = "probe long, n_true long, n_apart long"
    counts = points.select(*columns, "vector").mapInArrow(count_neighbors, schema)
    totals = counts.groupBy("probe").sum("n_true", "n_apart").toArrow()
    probe_idx, n_true, n_cross_component = (
        column.to_numpy() for column in totals.columns
    )
    n_found = probes["n_points"].to_numpy()[probe_idx]
    return np.where(n_cross_component > 0, 0.0, np.minimum(n_found / n_true, 1.0))
