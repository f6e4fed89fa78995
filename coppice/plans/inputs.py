"""Monitor scoring inputs: volume, value ranges and drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions.values import all_finite, finite_or_null, build_struct
from coppice.operators.quantiles import count_up_to, value_at, value_ranks
from coppice.operators.reshape import unpivot_finite_values
from coppice.runtime import checkpoint
from coppice.sources.catalog import MEASURE_COLUMNS, load

DRIFT_BINS = 10
QUANTILE_SKETCH_ACCURACY = 1_000
DISTINCT_SKETCH_BITS = 15


def _bin_shares(cumulative_counts: Column, n_values: Column) -> Column:
    """Return each bin's proportion, with additive smoothing of 0.5 to avoid empty bins."""
    upper = F.array_append(cumulative_counts, n_values)
    lower = F.array_prepend(cumulative_counts, F.lit(0).cast("bigint"))
    return F.zip_with(
        upper, lower, lambda a, b: (a - b + 0.5) / (n_values + 0.5 * DRIFT_BINS)
    )


def compute_feature_drift(
    baseline: DataFrame, current: DataFrame, by: list[str]
) -> DataFrame:
    """Compute the population stability index (PSI) for each group and feature of ``current``.

    Both inputs come from ``unpivot_finite_values``. The bins are the baseline's exact deciles.
    """
    value = F.col("value")
    edge_indexes = [
        F.expr(f"({edge} * n_values - 1) div {DRIFT_BINS}")
        for edge in range(1, DRIFT_BINS)
    ]
    bins = (
        value_ranks(baseline, ["feature"], value)
        .groupBy("feature")
        .agg(
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
            F.array(*map(value_at, edge_indexes)).alias("edges"),
            F.array(*map(count_up_to, edge_indexes)).alias("up_to_edges"),
            F.sum("n_equal").alias("n_values"),
        )
        .withColumn("expected", _bin_shares(F.col("up_to_edges"), F.col("n_values")))
    )
    # Safe to broadcast: one row per feature, regardless of the baseline size.
    bins = F.broadcast(checkpoint(bins.drop("up_to_edges", "n_values")))
    cumulative_counts = [
        F.count_if(value <= F.col("edges")[i]) for i in range(len(edge_indexes))
    ]
    observed = (
        current.join(bins, "feature")
        .groupBy(*by, "feature")
        .agg(
            F.count("*").alias("n_values"),
            F.count_if(~value.between(F.col("lowest"), F.col("highest"))).alias(
                "n_outside"
            ),
            F.array(*cumulative_counts).alias("up_to_edges"),
        )
    )
    shares = _bin_shares(F.col("up_to_edges"), F.col("n_values"))
    terms = F.zip_with(shares, "expected", lambda p, q: (p - q) * F.log(p / q))
    psi = F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)
    return observed.join(bins.select("feature", "expected"), "feature").select(
        *by, "feature", "n_values", "n_outside", psi.alias("psi")
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily per-feature drift of the scoring inputs relative to the training data."""
    specimens = load(spark, data_dir, "specimens", distinct=True)
    measurements = load(spark, data_dir, "measurements", distinct=True).withColumn(
        "received_date", F.to_date("received_at")
    )
    return compute_feature_drift(
        unpivot_finite_values(specimens, [], MEASURE_COLUMNS),
        unpivot_finite_values(measurements, ["received_date"], MEASURE_COLUMNS),
        ["received_date"],
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range and approximate quantiles per site and feature.

    Useful for detecting incorrect units and faulty instruments.
    """
    percentiles = (5, 50, 95)

    def summarize_feature(feature: str) -> Column:
        value = finite_or_null(F.col(feature))
        quantiles = F.percentile_approx(
            value, [p / 100 for p in percentiles], QUANTILE_SKETCH_ACCURACY
        )
        return build_struct(
            feature=feature,
            n_values=F.count(value),
            min_value=F.min(value),
            max_value=F.max(value),
            **{
                f"p{percentile:02d}": quantiles[i]
                for i, percentile in enumerate(percentiles)
            },
        )

    return (
        load(spark, data_dir, "measurements", spread=True)
        .groupBy("site_id")
        .agg(F.array(*map(summarize_feature, MEASURE_COLUMNS)).alias("features"))
        .select("site_id", F.inline("features"))
        .filter(F.col("n_values") > 0)
    )


def approx_distinct_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of measurements, sites and feature vectors, per day and overall.

    The table is scanned once; the overall row merges the daily HyperLogLog sketches.
    """
    distinct_keys = {
        "n_measurements": F.col("measurement_id"),
        "n_sites": F.col("site_id"),
        "n_vectors": F.when(all_finite(MEASURE_COLUMNS), F.xxhash64(*MEASURE_COLUMNS)),
    }
    sketches = [
        F.hll_sketch_agg(key, DISTINCT_SKETCH_BITS).alias(name)
        for name, key in distinct_keys.items()
    ]
    daily = checkpoint(
        load(spark, data_dir, "measurements")
        .groupBy(F.to_date("received_at").alias("day"))
        .agg(F.count("*").alias("n_rows"), *sketches)
        .select(F.col("day").cast("string").alias("period"), "n_rows", *distinct_keys)
    )
    overall = daily.agg(
        F.lit("all"),
        F.zeroifnull(F.sum("n_rows")),
        *[F.hll_union_agg(name) for name in distinct_keys],
    )
    return daily.union(overall).withColumns(
        {name: F.hll_sketch_estimate(name) for name in distinct_keys}
    )


JOBS = (feature_drift, approx_feature_quantiles, approx_distinct_inputs)
