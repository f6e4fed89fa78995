"""Jobs over endpoint call logs: request validation, failure classification and scored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions import wire
from coppice.functions.times import plus_milliseconds
from coppice.functions.values import first_matching_case, build_struct
from coppice.operators import batches
from coppice.operators.batches import OK
from coppice.operators.joins import salted_lookup_join
from coppice.operators.reshape import with_computed_columns
from coppice.runtime import checkpoint, scratch_folder
from coppice.serving.protocol import RetryPolicy
from coppice.sources.catalog import MEASURES, load
from coppice.sources.models import ModelRegistry
from coppice.sources.tables import write_and_read

BATCH_KEY = "request_id"


def with_request_metadata(
    replies: DataFrame, requests: DataFrame, raw_replies: DataFrame | None = None
) -> DataFrame:
    """Add the request's ``n_rows`` and ``endpoint`` ('' if missing) to deduplicated replies.

    If ``replies`` is a derived DataFrame, pass its source table as ``raw_replies``.
    """
    endpoint = wire.normalize_endpoint_name(F.col("endpoint_name")).alias("endpoint")
    lookup = requests.select(BATCH_KEY, endpoint, "n_rows").distinct()
    joined = salted_lookup_join(
        replies, lookup, [BATCH_KEY], row_id=["reply_id"], probe=raw_replies
    )
    return joined.fillna({"endpoint": ""})


def load_classified_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated replies with request metadata, ``n_predictions`` and failure ``cause``.

    Response bodies are decoded up front, so they are shuffled only if a downstream job uses them.
    """
    decoded = batches.with_decoded_response(
        load(spark, data_dir, "replies", spread=True)
    )
    counted = decoded.withColumn("n_predictions", F.array_size("predictions")).drop(
        "predictions"
    )
    calls = with_request_metadata(
        counted.dropDuplicates(["reply_id"]),
        load(spark, data_dir, "requests"),
        load(spark, data_dir, "replies"),
    )
    return calls.withColumn(
        "cause", batches.call_error(F.col("n_predictions"), F.col("n_rows"))
    )


def load_numbered_measurements(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load requested measurements with ``columns`` and their row number within the request."""
    df = load(
        spark, data_dir, "measurements", F.col(BATCH_KEY).isNotNull(), distinct=True
    )
    return batches.number_batch_rows(
        df.select("measurement_id", BATCH_KEY, *columns), BATCH_KEY, "measurement_id"
    )


def row_arity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each request declares its columns and every row has one value per column."""
    return batches.check_shapes(
        load(spark, data_dir, "requests", spread=True), BATCH_KEY
    ).distinct()


def request_signature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request against the signature of the model active at request time."""
    registry = ModelRegistry(spark, data_dir)
    requests = registry.with_active_model(
        load(spark, data_dir, "requests", spread=True)
    )
    request = F.col("request")
    signature = F.col("signature")
    check_result = first_matching_case(
        {
            "no_model": signature.isNull(),
            "unreadable": request.isNull(),
            "wrong_names": F.sort_array(request["columns"]) != F.sort_array(signature),
            "wrong_order": request["columns"] != signature,
            "ragged_rows": F.size(batches.ragged_rows(request)) > 0,
            "wrong_types": ~request["numeric"],
            "null_values": wire.has_null_cell(request["rows"]),
        },
        otherwise=OK,
    )
    decoded = requests.withColumn("request", wire.decode_payload(F.col("payload")))
    return decoded.select(
        BATCH_KEY, "model_id", check_result.alias("verdict")
    ).distinct()


def response_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the predictions in each 2xx reply, or report why its body is invalid."""
    successful_replies = load(spark, data_dir, "replies", spread=True).filter(
        wire.is_http_success()
    )
    decoded = batches.with_decoded_response(successful_replies).select(
        "reply_id",
        BATCH_KEY,
        F.coalesce("fault", F.lit(OK)).alias("outcome"),
        F.array_size("predictions").alias("n_predictions"),
        "predictions",
    )
    return decoded.distinct()


def report_failures(calls: DataFrame, output: str) -> DataFrame:
    """Write failed calls to ``output/calls`` and their counts by ``cause`` to ``output/totals``."""
    failed = calls.dropna(subset=["cause"]).select(
        "reply_id", BATCH_KEY, "cause", "status", "transport_error", "body"
    )
    stored = write_and_read(failed, f"{output}/calls")
    stored.groupBy("cause").agg(F.count("*").alias("n_calls")).write.parquet(
        f"{output}/totals"
    )
    return stored


def failure_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each failed call by its transport error, HTTP status or response body."""
    failed = report_failures(
        load_classified_calls(spark, data_dir), scratch_folder(spark, "failures")
    )
    return failed.select("reply_id", BATCH_KEY, "cause")


def prediction_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join requested measurements to the latest reply's predictions when the counts match."""
    latest_replies = checkpoint(
        batches.last_answers(load(spark, data_dir, "replies"), BATCH_KEY)
    )
    measurements = load_numbered_measurements(spark, data_dir)
    scored = batches.attach_predictions(
        measurements, latest_replies, BATCH_KEY, "measurement_id"
    )
    return scored.select(
        "measurement_id",
        BATCH_KEY,
        F.col("row_no").cast("int"),
        "outcome",
        "prediction",
    )


def rebuild_scored_rows(
    requests: DataFrame, replies: DataFrame, output: str
) -> DataFrame:
    """Explode deduplicated ``requests`` with a valid latest reply into ``output/scored``.

    All other requests are written intact to ``output/quarantine`` with their first failed check.
    """
    joined = requests.join(batches.last_answers(replies, BATCH_KEY), BATCH_KEY, "left")
    request = F.col("request")
    predictions = F.col("predictions")
    first_failure = F.coalesce(
        batches.shape_error(request),
        F.when(F.col("fault").isNull() & predictions.isNull(), "no_reply"),
        batches.call_error(F.size(predictions), F.size(request["rows"])),
    )
    is_valid = F.col("failed_check").isNull()
    validated = checkpoint(
        with_computed_columns(joined, request=wire.decode_payload(F.col("payload")))
        .withColumn("failed_check", first_failure)
        .withColumn("payload", F.when(~is_valid, F.col("payload")))
    )
    rejected = validated.filter(~is_valid).select(*requests.columns, "failed_check")
    rejected.write.parquet(f"{output}/quarantine")

    zipped = F.arrays_zip(request["rows"].alias("cells"), predictions)
    rows = validated.filter(is_valid).select(
        BATCH_KEY, "request.columns", F.posexplode(zipped).alias("row_no", "row")
    )
    measures = [
        F.get("row.cells", (F.array_position("columns", name) - 1).cast("int")).alias(
            column
        )
        for name, column in MEASURES.items()
    ]
    prediction = F.col("row.predictions").alias("prediction")
    return write_and_read(
        rows.select(BATCH_KEY, "row_no", *measures, prediction), f"{output}/scored"
    )


def logged_call_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the scored table from the logs only, pairing each payload row with its prediction."""
    requests = load(spark, data_dir, "requests", distinct=True, spread=True)
    replies = load(spark, data_dir, "replies")
    return rebuild_scored_rows(requests, replies, scratch_folder(spark, "logged-calls"))


def retry_plan(
    spark: SparkSession, data_dir: str, retry: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Return the next action and attempt time for each request without a 2xx reply."""
    attempt = build_struct(
        reply_id=F.col("reply_id"),
        transient=wire.is_transient(),
        called_at=F.col("called_at"),
        latency_ms=F.zeroifnull("latency_ms"),
    )
    history = (
        load(spark, data_dir, "replies")
        .select(
            BATCH_KEY,
            attempt.alias("attempt"),
            wire.is_http_success().alias("answered"),
        )
        .distinct()
        .groupBy(BATCH_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.max("attempt").alias("last"),
            F.bool_or("answered").alias("answered"),
        )
    )
    attempts = F.col("attempts")
    last_call = F.col("last")
    action = first_matching_case(
        {
            "send": last_call.isNull(),
            "fix": ~last_call["transient"],
            "give_up": attempts >= retry.max_attempts,
        },
        otherwise="retry",
    )
    backoff_ms = (retry.wait_after(attempts) * 1000).cast("bigint")
    next_at = F.when(action == "send", F.col("created_at")).when(
        action == "retry",
        plus_milliseconds(last_call["called_at"], last_call["latency_ms"] + backoff_ms),
    )
    requests = (
        load(spark, data_dir, "requests").select(BATCH_KEY, "created_at").distinct()
    )
    return (
        requests.join(history, BATCH_KEY, "left")
        .fillna({"attempts": 0, "answered": False})
        .filter(~F.col("answered"))
        .select(BATCH_KEY, attempts, action.alias("action"), next_at.alias("next_at"))
    )


JOBS = (
    row_arity_check,
    request_signature_check,
    response_decode,
    failure_classify,
    prediction_attach,
    logged_call_results,
    retry_plan,
)
