"""Row numbers and running totals that avoid processing a large group in a single task.

Both range-partition the input into slices, compute results within each slice, and then add an
offset from the preceding slices. Range boundaries are sampled and may change on recomputation, so
the slices are materialized once and all later steps read that table.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.lookup import join_null_safe
from shelfcast.scratch import materialize

SLICE = "_slice"

# monotonically_increasing_id() stores the row counter in these low bits and the partition id above.
_COUNTER_BITS = 33


def number_rows(df: DataFrame, order_by: Sequence[str], id_col: str) -> DataFrame:
    """Prepend ``id_col`` with consecutive zero-based row numbers, ordered by ``order_by``."""
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sliced = materialize(
        ordered.withColumn(id_col, F.monotonically_increasing_id()), "numbered"
    )
    slice_id = F.shiftright(id_col, _COUNTER_BITS).cast("int")
    local_index = F.col(id_col) % (1 << _COUNTER_BITS)

    # Collects at most one row per shuffle partition.
    sizes = dict(sliced.groupBy(slice_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    slice_offset = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        slice_id
    ]
    return sliced.select((slice_offset + local_index).alias(id_col), *df.columns)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    sum_cols: Sequence[str],
    *,
    large_groups: bool,
) -> DataFrame:
    """Compute running totals of ``sum_cols`` per group of ``keys``, by ascending ``order_by``.

    Adds ``<col>_upto`` (cumulative sum including the current row), ``<col>_total`` (group total),
    ``next_<order_by>`` (null in the group's last row) and ``SLICE``, which splits a group into
    ranges that each fit in one task. Null keys form their own groups.

    With ``large_groups``, groups may be arbitrarily large. Otherwise a plain window is used, and
    the caller must ensure that every group fits in one task.
    """
    if not large_groups:
        return _accumulate(df, keys, order_by, sum_cols, lead=order_by).withColumn(
            SLICE, F.lit(0)
        )

    partitioned = df.repartitionByRange(*keys, order_by)
    sliced = materialize(
        partitioned.withColumn(SLICE, F.spark_partition_id()), "sliced"
    )
    local_totals = _accumulate(
        sliced, [*keys, SLICE], order_by, sum_cols, lead=order_by
    )

    # Safe to broadcast: only the first and last group of a slice can span slices, so this table
    # has at most two rows per shuffle partition.
    offsets = F.broadcast(_cross_slice_totals(sliced, keys, order_by, sum_cols))
    adjusted_cols = {f"next_{order_by}": F.coalesce(f"next_{order_by}", "_next")}
    for name in sum_cols:
        adjusted_cols[f"{name}_upto"] = F.expr(
            f"{name}_upto + coalesce(_{name}_before, 0)"
        )
        adjusted_cols[f"{name}_total"] = F.coalesce(f"_{name}_total", f"{name}_total")
    joined = join_null_safe(local_totals, offsets, [*keys, SLICE], "left")
    return joined.withColumns(adjusted_cols).select(*local_totals.columns)


def _accumulate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    sum_cols: Sequence[str],
    lead: str,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        *[F.sum(name).over(running_window).alias(f"{name}_upto") for name in sum_cols],
        *[F.sum(name).over(full_window).alias(f"{name}_total") for name in sum_cols],
        F.lead(lead).over(window).alias(f"next_{lead}"),
    )


def _cross_slice_totals(
    sliced: DataFrame, keys: Sequence[str], order_by: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Return offsets, group totals and the next sort value per slice of each multi-slice group."""
    subtotals = sliced.groupBy(*keys, SLICE).agg(
        F.min(order_by).alias(order_by),
        F.lit(1).alias("_pieces"),
        *[F.sum(name).alias(name) for name in sum_cols],
    )
    subtotals = _accumulate(
        subtotals, keys, SLICE, ["_pieces", *sum_cols], lead=order_by
    )
    return subtotals.filter("_pieces_total > 1").select(
        *keys,
        SLICE,
        F.col(f"next_{order_by}").alias("_next"),
        *[F.expr(f"{name}_upto - {name} AS _{name}_before") for name in sum_cols],
        *[F.expr(f"{name}_total AS _{name}_total") for name in sum_cols],
    )
