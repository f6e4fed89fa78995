"""Exact order statistics per group, without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.operators.ordered import (
    ScanAggregate,
    group_sum,
    scan_in_order,
    sum_before,
)


def value_ranks(
    rows: DataFrame,
    by: Sequence[str],
    value: Column,
    weight: Column | int = 1,
    **aggs: ScanAggregate,
) -> DataFrame:
    """Return one row per group and distinct non-null ``value``, with counts weighted by ``weight``.

    ``n_equal`` counts the rows with that value, ``n_below`` counts those with a lower value, and
    ``n_values`` is the group total. Aggregate the result with ``value_at`` or ``quantile``.
    """
    counts_df = (
        rows.filter(value.isNotNull())
        .groupBy(*by, value.alias("value"))
        .agg(F.sum(F.lit(weight)).alias("n_equal"))
    )
    n_equal = F.col("n_equal")
    return scan_in_order(
        counts_df,
        by,
        ["value"],
        n_below=sum_before(n_equal),
        n_values=group_sum(n_equal),
        **aggs,
    )


def value_at(index: Column) -> Column:
    """Aggregate ``value_ranks`` to the value at zero-based ``index`` in sorted order."""
    return F.max(F.when(F.col("n_below") <= index, F.col("value")))


def count_up_to(index: Column) -> Column:
    """Aggregate ``value_ranks`` to the number of values no greater than the one at ``index``."""
    return F.sum(F.when(F.col("n_below") <= index, F.col("n_equal")))


def quantile(share: float) -> Column:
    """Aggregate ``value_ranks`` to the ``share`` quantile, using linear interpolation."""
    position = (F.col("n_values") - 1) * share
    lower = value_at(F.floor(position)).cast("double")
    upper = value_at(F.ceil(position)).cast("double")
    fraction = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )
