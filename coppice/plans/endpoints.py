"""Endpoint reports: model history, health and prediction quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coppice.functions import wire
from coppice.functions.run_fields import param
from coppice.functions.times import milliseconds_between
from coppice.operators import batches
from coppice.operators.labels import confirmed_labels
from coppice.operators.metrics import pair_counts, summary_metrics
from coppice.operators.ordered import previous, scan_in_order, sum_before
from coppice.operators.quantiles import quantile, value_ranks
from coppice.plans.call_logs import (
    BATCH_KEY,
    load_classified_calls,
    load_numbered_measurements,
    with_request_metadata,
)
from coppice.runtime import checkpoint, map_concurrently
from coppice.sources.catalog import MEASURE_COLUMNS, load
from coppice.sources.models import ModelLimits, ModelRegistry

MIN_OUTAGE_CALLS = 3
COLD_START_IDLE_MS = 30 * 60 * 1000
BATCH_SIZE_BANDS = (10, 100, 1000)
LATENCY_SKETCH_ACCURACY = 2_000


def _load_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    replies = load(spark, data_dir, "replies").drop("body")
    return with_request_metadata(
        replies.distinct(), load(spark, data_dir, "requests"), replies
    )


def _load_request_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "requests").drop("payload").distinct()


def _timed_out() -> Column:
    return F.col("transport_error") == "timeout"


def endpoint_model_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each endpoint's models with their dataset version, active period and traffic."""
    registry = ModelRegistry(spark, data_dir)
    traffic = (
        registry.with_active_model(_load_request_metadata(spark, data_dir))
        .groupBy("model_id")
        .agg(F.count("*").alias("n_requests"), F.sum("n_rows").alias("n_rows"))
    )
    versions = (
        load(spark, data_dir, "runs")
        .join(registry.models, "run_id", "left_semi")
        .select("run_id", param("dataset_version").alias("dataset_version"))
    )
    return (
        registry.periods()
        .join(versions, "run_id", "left")
        .join(traffic, "model_id", "left")
        .select(
            "model_id",
            "endpoint_name",
            "run_id",
            "dataset_version",
            "active_from",
            "active_to",
            F.zeroifnull("n_requests").alias("n_requests"),
            F.zeroifnull("n_rows").alias("n_rows"),
        )
    )


def endpoint_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls by outcome per endpoint and day. A 2xx with an invalid body is a failure."""
    transport_failed = F.col("transport_error").isNotNull()
    succeeded = F.col("cause").isNull()
    return (
        load_classified_calls(spark, data_dir)
        .groupBy("endpoint", F.to_date("called_at").alias("call_date"))
        .agg(
            F.count("*").alias("n_calls"),
            F.count_if(transport_failed).alias("n_transport_failed"),
            F.count_if(~transport_failed & ~wire.is_http_success()).alias(
                "n_http_failed"
            ),
            F.count_if(wire.is_http_success() & ~succeeded).alias("n_bad_body"),
            F.count_if(succeeded).alias("n_ok"),
            F.sum(F.when(succeeded, F.col("n_predictions")).otherwise(0)).alias(
                "rows_scored"
            ),
            F.avg(F.when(succeeded, F.col("latency_ms"))).alias("mean_latency_ms"),
        )
    )


def endpoint_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which an endpoint failed at least three consecutive calls.

    Uses a running count of preceding healthy calls as a gaps-and-islands key: each group holds
    one streak of failures followed by the call that ended it.
    """
    is_down = F.col("transport_error").isNotNull() | (F.zeroifnull("status") >= 500)
    calls = _load_calls(spark, data_dir).select(
        "endpoint", "called_at", "reply_id", BATCH_KEY, is_down.alias("down")
    )
    down = F.col("down")
    called_at = F.col("called_at")
    streaks = scan_in_order(
        calls,
        ["endpoint"],
        ["called_at", "reply_id"],
        stretch=sum_before((~down).cast("int")),
    )
    aggregations = {
        "started_at": F.min(called_at),
        "ended_at": F.max(F.when(down, called_at)),
        "n_calls": F.count_if(down),
        "n_requests": F.count_distinct(F.when(down, F.col(BATCH_KEY))),
        "recovered_at": F.max(F.when(~down, called_at)),
    }
    return (
        streaks.groupBy("endpoint", "stretch")
        .agg(
            F.min_by("reply_id", F.struct("called_at", "reply_id")).alias(
                "first_reply_id"
            ),
            *[expr.alias(name) for name, expr in aggregations.items()],
        )
        .filter(F.col("n_calls") >= MIN_OUTAGE_CALLS)
        .select("first_reply_id", "endpoint", *aggregations)
    )


def cold_start_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare failures and median latency of cold calls (after an idle period) and warm calls."""
    calls = scan_in_order(
        _load_calls(spark, data_dir).drop(BATCH_KEY, "n_rows"),
        ["endpoint"],
        ["called_at", "reply_id"],
        previous_call=previous(F.col("called_at")),
    )
    idle_ms = milliseconds_between(F.col("previous_call"), F.col("called_at"))
    is_cold = idle_ms.isNull() | (idle_ms >= COLD_START_IDLE_MS)
    group_keys = ["endpoint", "is_cold"]
    by_latency = checkpoint(
        calls.groupBy("endpoint", is_cold.alias("is_cold"), "latency_ms").agg(
            F.count("*").alias("n_calls"),
            F.count_if(F.col("status") == 503).alias("n_unavailable"),
            F.count_if(_timed_out()).alias("n_timeouts"),
        )
    )
    counts = [
        F.sum(name).alias(name) for name in ("n_calls", "n_unavailable", "n_timeouts")
    ]
    medians = (
        value_ranks(
            by_latency, group_keys, F.col("latency_ms"), weight=F.col("n_calls")
        )
        .groupBy(*group_keys)
        .agg(quantile(0.5).alias("median_latency_ms"))
    )
    return (
        by_latency.groupBy(*group_keys).agg(*counts).join(medians, group_keys, "left")
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles by endpoint and batch size, to pick sizes that avoid timeouts."""
    bands = [
        F.when(F.col("n_rows") >= size, size) for size in reversed(BATCH_SIZE_BANDS)
    ]
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        F.col("latency_ms").cast("double"),
        [p / 100 for p in percentiles],
        LATENCY_SKETCH_ACCURACY,
    )
    return (
        _load_calls(spark, data_dir)
        .dropna(subset=["latency_ms", "n_rows"])
        .groupBy("endpoint", F.coalesce(*bands, F.lit(0)).alias("size_from"))
        .agg(
            F.count("*").alias("n_calls"),
            F.count_if(_timed_out()).alias("n_timeouts"),
            F.max("latency_ms").alias("max_ms"),
            *[
                quantiles[i].alias(f"p{percentile}_ms")
                for i, percentile in enumerate(percentiles)
            ],
        )
    )


def _get_served_rows(
    numbered_measurements: DataFrame, replies: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return measurements that have a prediction in the latest reply, with their request columns.

    Requests are joined to replies at one row per request, before the fan-out to measurements.
    """
    latest_replies = batches.last_answers(replies, BATCH_KEY, labels_only=True).join(
        requests, BATCH_KEY, "left"
    )
    served = batches.join_predictions(
        numbered_measurements, latest_replies.drop("fault"), BATCH_KEY
    )
    return served.dropna(subset=["prediction"])


def served_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each endpoint's served predictions against labels confirmed later."""
    endpoint = wire.normalize_endpoint_name(F.col("endpoint_name")).alias("endpoint")
    served = _get_served_rows(
        load_numbered_measurements(spark, data_dir),
        load(spark, data_dir, "replies"),
        load(spark, data_dir, "requests").select(BATCH_KEY, endpoint).distinct(),
    ).fillna({"endpoint": ""})
    labels = confirmed_labels(load(spark, data_dir, "confirmations"))
    pairs = pair_counts(
        served.join(labels, "measurement_id"), "species", by=["endpoint"]
    )
    scores = summary_metrics(pairs, ["endpoint"])
    return scores.select(
        "endpoint", "n_rows", "accuracy", "precision_weighted", "f1_weighted"
    )


def served_stored_parity(
    spark: SparkSession, data_dir: str, limits: ModelLimits = ModelLimits()
) -> DataFrame:
    """Rescore served rows with the model active at request time and count each label pair."""
    registry = ModelRegistry(spark, data_dir, limits)
    served = _get_served_rows(
        load_numbered_measurements(spark, data_dir, *MEASURE_COLUMNS),
        load(spark, data_dir, "replies"),
        registry.with_active_model(_load_request_metadata(spark, data_dir)).select(
            BATCH_KEY, "model_id"
        ),
    )
    rescored = registry.with_served_prediction(
        served.dropna(subset=["model_id"]).withColumnRenamed(
            "prediction", "served_label"
        )
    )
    # Unscorable rows count as 0; a filter on the label itself would score every row twice.
    return (
        rescored.groupBy(
            "model_id", "served_label", F.col("prediction").alias("stored_label")
        )
        .agg(F.count("prediction").alias("n_rows"))
        .filter(F.col("n_rows") > 0)
        .withColumn("agrees", F.col("served_label") == F.col("stored_label"))
    )


def _count_served_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``(call_date, label, n_served)`` from each request's latest reply, if it is valid."""
    latest_replies = batches.last_answers(
        load(spark, data_dir, "replies"),
        BATCH_KEY,
        labels_only=True,
        keep=["called_at"],
    )
    batch_sizes = (
        load(spark, data_dir, "requests").select(BATCH_KEY, "n_rows").distinct()
    )
    valid_replies = latest_replies.join(batch_sizes, BATCH_KEY).filter(
        F.array_size("predictions") == F.col("n_rows")
    )
    labels = valid_replies.select(F.to_date("called_at"), F.explode("predictions"))
    served = labels.toDF("call_date", "label").dropna()
    return served.groupBy("call_date", "label").agg(F.count("*").alias("n_served"))


def prediction_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily prediction and training class distributions, without needing confirmed labels.

    ``mix_distance`` is the share of the day's labels that would have to change to match training
    (the total variation distance).
    """
    labelled = load(
        spark, data_dir, "specimens", F.col("species").isNotNull(), distinct=True
    )
    training_counts = labelled.groupBy("species").count().toDF("label", "n_training")
    served_counts, training_counts = map_concurrently(
        spark, checkpoint, [_count_served_labels(spark, data_dir), training_counts]
    )
    # There are few distinct dates, so it is safe to attach the full list to every class.
    days = served_counts.agg(F.collect_set("call_date")).scalar()
    training_share = (
        F.col("n_training") / training_counts.agg(F.sum("n_training")).scalar()
    )
    expected = training_counts.withColumns(
        {"training_share": training_share, "days": days}
    ).withColumn("call_date", F.explode("days"))
    day_window = Window.partitionBy("call_date")
    distance = (
        F.sum(F.abs(F.col("served_share") - F.col("training_share"))).over(day_window)
        / 2
    )
    base_columns = ["call_date", "label", "n_served", "n_training"]
    return (
        served_counts.join(expected, ["call_date", "label"], "full")
        .fillna(0)
        .withColumn(
            "served_share", F.col("n_served") / F.sum("n_served").over(day_window)
        )
        .select(*base_columns, "served_share", "training_share")
        .withColumn("mix_distance", F.least(distance, F.lit(1.0)))
    )


JOBS = (
    endpoint_model_history,
    endpoint_health_daily,
    endpoint_outages,
    cold_start_impact,
    approx_latency_percentiles,
    served_quality,
    served_stored_parity,
    prediction_mix_drift,
)
