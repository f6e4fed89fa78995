"""Skew-tolerant row numbers, lags and running totals within groups of any size.

A plain window sends each group to a single task, which fails when one site or endpoint holds a
third of the table. Here the rows are first range-partitioned by (group, order) into evenly sized
partitions (slices). The window runs within each partition, and the results for a group that spans
partitions are combined using one summary row per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from coppice.runtime import checkpoint

ROW_IDENTITY = ("_content", "_copy")

_SLICE = "_slice"
_PIECE = "_piece"
_CARRY = "_carry"


@dataclass(frozen=True)
class ScanAggregate:
    """Definition of one output column of ``scan_in_order``.

    ``over`` is the window function. It is applied to ``value`` within a partition, and to the
    per-partition ``summary`` across partitions. ``combine`` merges the two results.
    """

    value: Column
    summary: Callable[[Column, Column], Column]
    over: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _earlier(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _whole(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def sum_before(value: Column) -> ScanAggregate:
    """Sum ``value`` over the group's preceding rows; 0 for the first row."""
    return ScanAggregate(
        value,
        summary=lambda value, _: F.sum(value),
        over=lambda value, window: F.sum(value).over(_earlier(window)),
        combine=lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry),
    )


def group_sum(value: Column) -> ScanAggregate:
    """Sum ``value`` over all rows in the group."""
    return ScanAggregate(
        value,
        summary=lambda value, _: F.sum(value),
        over=lambda value, window: F.sum(value).over(_whole(window)),
        combine=lambda local, carry: F.coalesce(carry, local),
    )


def row_index() -> ScanAggregate:
    """Return the row's zero-based index within its group."""
    return sum_before(F.lit(1))


def group_size() -> ScanAggregate:
    return group_sum(F.lit(1))


def max_before(value: Column) -> ScanAggregate:
    """Return the maximum ``value`` over the group's preceding rows; null for the first row."""
    return ScanAggregate(
        value,
        summary=lambda value, _: F.max(value),
        over=lambda value, window: F.max(value).over(_earlier(window)),
        combine=F.greatest,
    )


def previous(value: Column) -> ScanAggregate:
    """Lag ``value`` by one row; null for the group's first row."""
    return ScanAggregate(
        F.struct(value.alias("value")),
        summary=F.max_by,
        over=lambda value, window: F.lag(value).over(window),
        combine=lambda local, carry: F.coalesce(local, carry)["value"],
    )


def _compute_slice_carries(
    partitioned_df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    aggs: Mapping[str, ScanAggregate],
) -> DataFrame:
    """For groups that span partitions, compute each partition's carry from the other partitions."""
    summary_df = partitioned_df.groupBy(_SLICE, *by).agg(
        *[
            agg.summary(agg.value, F.struct(*order_by)).alias(name)
            for name, agg in aggs.items()
        ]
    )
    group_window = Window.partitionBy(*by).orderBy(_SLICE)
    carry = F.struct(
        *[agg.over(F.col(name), group_window).alias(name) for name, agg in aggs.items()]
    )
    spans_partitions = F.count("*").over(_whole(group_window)) > 1
    return summary_df.select(
        F.struct(_SLICE, *by).alias(_PIECE),
        F.when(spans_partitions, carry).alias(_CARRY),
    ).dropna()


def scan_in_order(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[str], **aggs: ScanAggregate
) -> DataFrame:
    """Add one column per aggregate, scanning each group in ascending ``order_by`` order.

    ``order_by`` must be unique within a group. The range partitions are checkpointed because their
    boundaries are sampled, and the window and the summaries must see the same partitioning.
    """
    partitioned_df = checkpoint(
        rows.repartitionByRange(*by, *order_by).withColumn(
            _SLICE, F.spark_partition_id()
        )
    )
    n_partitions = partitioned_df.rdd.getNumPartitions()
    local_window = Window.partitionBy(_SLICE, *by).orderBy(*order_by)
    local_cols = {name: agg.over(agg.value, local_window) for name, agg in aggs.items()}
    if n_partitions <= 1:
        scanned_df, carry_cols = partitioned_df.withColumns(local_cols), dict.fromkeys(
            aggs, F.lit(None)
        )
    else:
        # Only a partition's first and last groups can span partitions, so the broadcast has at
        # most two rows per partition.
        carries_df = F.broadcast(
            _compute_slice_carries(partitioned_df, by, order_by, aggs)
        )
        # Repartition by ID to get one task per partition; hashing would put several in one task.
        scanned_df = (
            partitioned_df.repartitionById(n_partitions, _SLICE)
            .withColumns({**local_cols, _PIECE: F.struct(_SLICE, *by)})
            .join(carries_df, _PIECE, "left")
        )
        carry_cols = {name: F.col(_CARRY)[name] for name in aggs}
    return scanned_df.withColumns(
        {name: agg.combine(F.col(name), carry_cols[name]) for name, agg in aggs.items()}
    ).drop(_SLICE, _PIECE, _CARRY)


def with_row_identity(rows: DataFrame) -> DataFrame:
    """Add the ``ROW_IDENTITY`` columns: a content hash and an index among duplicate rows.

    The same rows get the same identities regardless of row order, for any column types.
    """
    microsecond_format = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    json_options = dict.fromkeys(
        ["timestampFormat", "timestampNTZFormat"], microsecond_format
    )
    row_hash = F.md5(F.to_json(F.struct("*"), json_options | {"timeZone": "UTC"}))
    hashed_df = rows.withColumns(
        {"_content": row_hash, "_place": F.monotonically_increasing_id()}
    )
    numbered_df = scan_in_order(
        checkpoint(hashed_df), ["_content"], ["_place"], _copy=row_index()
    )
    return numbered_df.drop("_place")


def take_first_n_per_group(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``row_no``.

    Spark applies a small rank limit before the shuffle, so even a skewed group shuffles only ``n``
    rows from each task.
    """
    row_no = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return rows.withColumn("row_no", row_no).filter(F.col("row_no") <= n)
