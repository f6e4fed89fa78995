"""Join helpers that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from coppice.functions.values import any_of, is_sampled
from coppice.runtime import create_local_dataframe

ROWS_PER_SALT = 1_000
PROBE_SHARE = 0.01
MAX_HOT_KEYS = 100_000
MAX_BROADCAST_KEYS = 1_000_000
KEYS_PER_TASK = 250_000
MAX_KEY_RANGES = 16
BANDS_PER_DOUBLING = 16

_KEY = "_key_hash"
_SALT = "_salt"
_SALTS = "_salts"


def broadcast_if_small(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow, materialised DataFrame if it is within the row limit."""
    n_rows = df.count() if n_rows is None else n_rows
    return F.broadcast(df) if n_rows <= MAX_BROADCAST_KEYS else df


def _find_hot_keys(rows: DataFrame, key: Column, row_hash: Column) -> list[dict]:
    """Return each hot key and the number of salts it needs, estimated from a sample of the rows.

    If there are too many hot keys to broadcast, the number of rows per salt is increased, so the
    least frequent keys no longer need salting.
    """
    counts_df = (
        rows.filter(is_sampled(row_hash, PROBE_SHARE)).groupBy(key.alias(_KEY)).count()
    )
    samples_per_salt = ROWS_PER_SALT * PROBE_SHARE
    while True:
        salts_df = counts_df.select(
            _KEY, F.ceil(F.col("count") / samples_per_salt).alias(_SALTS)
        )
        hot_keys = salts_df.filter(F.col(_SALTS) > 1).take(MAX_HOT_KEYS + 1)
        if len(hot_keys) <= MAX_HOT_KEYS:
            return [row.asDict() for row in hot_keys]
        samples_per_salt = counts_df.agg(F.sum("count")).first()[0] / MAX_HOT_KEYS


def salted_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    row_id: Sequence[str],
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table of any size with one or a few rows per join key.

    Each hot key's rows are salted by ``row_id`` across as many tasks as needed, and only that key's
    lookup rows are replicated to them. ``how`` is inner, left, left_semi or left_anti.

    Hot keys are detected in ``rows``. If that is expensive to compute, pass ``probe``, a plain scan
    with the same key and id columns. This affects only how work is distributed, never the result.
    """
    key = F.xxhash64(*on)
    row_hash = F.xxhash64(*row_id)
    hot_keys = _find_hot_keys(rows if probe is None else probe, key, row_hash)
    if not hot_keys:
        return rows.join(lookup_df, list(on), how)
    hot_keys_df = create_local_dataframe(
        rows.sparkSession, hot_keys, f"{_KEY} bigint, {_SALTS} bigint"
    )

    def with_salt_counts(df: DataFrame, key_hash: Column) -> DataFrame:
        joined_df = df.withColumn(_KEY, key_hash).join(
            F.broadcast(hot_keys_df), _KEY, "left"
        )
        return joined_df.fillna(1, _SALTS).drop(_KEY)

    # Cast the join keys to matching types so both sides produce the same hash.
    lookup_key = F.xxhash64(*[F.col(name).cast(dict(rows.dtypes)[name]) for name in on])
    all_salts = F.explode(F.sequence(F.lit(0), F.col(_SALTS) - 1))
    salted_df = with_salt_counts(rows, key).withColumn(
        _SALT, F.pmod(row_hash, F.col(_SALTS))
    )
    replicated_df = with_salt_counts(lookup_df, lookup_key).withColumn(_SALT, all_salts)
    return salted_df.join(replicated_df, [*on, _SALT], how).drop(_SALT, _SALTS)


def _compute_key_ranges(batch_df: DataFrame, key: str) -> tuple[list[tuple], int]:
    """Return a few tight ranges covering the batch's keys, and its count of rows with a key.

    Numeric keys are bucketed by log distance from the median, so an outlier gets its own range
    instead of widening another.
    """
    bucket = F.lit(0.0)
    if isinstance(batch_df.schema[key].dataType, NumericType):
        median = batch_df.agg(
            F.percentile_approx(F.col(key).cast("double"), 0.5, 100)
        ).scalar()
        distance = F.col(key) - median
        bucket = F.signum(distance) * F.floor(
            BANDS_PER_DOUBLING * F.log2(F.abs(distance) + 1)
        )
    grouped = (
        batch_df.dropna(subset=key).select(key, bucket.alias("_band")).groupBy("_band")
    )
    buckets = sorted(
        row[1:] for row in grouped.agg(F.min(key), F.max(key), F.count("*")).collect()
    )
    widest_gaps = sorted(
        range(1, len(buckets)), key=lambda i: buckets[i - 1][1] - buckets[i][0]
    )
    bounds = pairwise(sorted({0, *widest_gaps[: MAX_KEY_RANGES - 1], len(buckets)}))
    ranges = [(buckets[start][0], buckets[stop - 1][1]) for start, stop in bounds]
    return ranges, sum(n_rows for *_, n_rows in buckets)


def build_key_prefilter(batch_df: DataFrame, key: str) -> Callable[..., DataFrame]:
    """Return a function that prefilters a large table by a batch's keys before any shuffle.

    Range predicates on the keys enable file skipping. If the batch is small enough, a broadcast
    semi join also removes the remaining unmatched rows.

    With ``exactly=True``, the semi join is applied for larger batches too. The table is then
    repartitioned according to the key count and streamed through a shuffle hash join, without
    being sorted or buffered.
    """
    ranges, n_rows = _compute_key_ranges(batch_df, key)
    in_range = any_of(
        [F.lit(False), *(F.col(key).between(*bounds) for bounds in ranges)]
    )

    def prefilter(df: DataFrame, *, exactly: bool = False) -> DataFrame:
        filtered_df = df.filter(in_range)
        keys_df = batch_df.select(F.col(key).alias("_wanted"))
        if n_rows <= MAX_BROADCAST_KEYS:
            keys_df = F.broadcast(keys_df)
        elif exactly:
            parallelism = batch_df.sparkSession.sparkContext.defaultParallelism
            n_partitions = max(parallelism, math.ceil(n_rows / KEYS_PER_TASK))
            filtered_df = filtered_df.repartition(n_partitions, key)
            keys_df = (
                keys_df.distinct()
                .repartition(n_partitions, "_wanted")
                .hint("shuffle_hash")
            )
        else:
            return filtered_df
        return filtered_df.join(keys_df, F.col(key) == F.col("_wanted"), "left_semi")

    return prefilter
