"""Ranks and running totals over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.sources.scratch import checkpoint_df

# A slice holds at most 2 ** 16 consecutive rows.
SLICE_BITS = 16


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add ``<col>_so_far`` (inclusive running sum) and ``<col>_total`` for each of ``sum_cols``, grouped by ``by``.

    A window over the group would sort all of it in one task. Instead, a distributed sort splits the rows into
    small slices that are summed independently, and a table with one row per group and slice supplies the
    offsets. The slices are checkpointed because the sort samples its partition boundaries, which would change
    on recomputation. ``order_by`` must have no ties within a group.
    """
    slice_id = F.shiftright(F.monotonically_increasing_id(), SLICE_BITS).alias(
        "_number"
    )
    sliced_df = checkpoint_df(
        df.orderBy(*by, *order_by).withColumn("_slice", F.struct(*by, slice_id))
    )

    group_window = Window.partitionBy(*(f"_slice.{name}" for name in by)).orderBy(
        "_slice._number"
    )
    preceding = group_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        sliced_df.groupBy("_slice")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            "_slice",
            *(
                F.coalesce(F.sum(name).over(preceding), F.lit(0)).alias(
                    f"{name}_so_far"
                )
                for name in sum_cols
            ),
            *(F.sum(name).over(unbounded).alias(f"{name}_total") for name in sum_cols),
        )
    )

    slice_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        f"{name}_so_far": F.col(f"{name}_so_far") + F.sum(name).over(slice_window)
        for name in sum_cols
    }
    return sliced_df.join(offsets_df, "_slice").withColumns(running_sums).drop("_slice")


def add_global_row_number(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based global row number as ``place``. ``order_by`` must have no ties."""
    numbered_df = running_totals(
        df.withColumn("_row", F.lit(1)), [], order_by, ["_row"]
    )
    return numbered_df.select(*df.columns, F.col("_row_so_far").alias("place"))


def get_top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with a leading rank column, ``place``. Each task emits only its local top ``n``."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )
