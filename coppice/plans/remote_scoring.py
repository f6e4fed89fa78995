"""Jobs that score data against a remote model endpoint.

Each job takes its endpoint as an argument. The ``(spark, data_dir)`` entry points pass a stub, so
they exercise the full path from payload to validated response without network access.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions import wire
from coppice.operators import batches, prediction
from coppice.operators.batches import OK
from coppice.operators.ordered import ROW_IDENTITY, with_row_identity
from coppice.operators.remote import (
    ATTEMPT_FIELDS,
    ROWS_PER_CALL,
    endpoint_errors,
    require_no_failure,
    score_remotely,
    send_payloads,
)
from coppice.operators.reshape import with_computed_columns
from coppice.plans import trainer
from coppice.plans.call_logs import BATCH_KEY, load_numbered_measurements
from coppice.plans.training import CATALOGUE_RUN, SPECIMEN_ROLES
from coppice.runtime import checkpoint, scratch_folder
from coppice.serving import stand_ins
from coppice.serving.protocol import (
    EndpointCapacity,
    Endpoint,
    RetryPolicy,
    with_circuit_breaker,
)
from coppice.sources import files
from coppice.sources.catalog import (
    MEASURE_COLUMNS,
    MEASURES,
    load,
    table_path,
    load_trainable_specimens,
)
from coppice.sources.tables import Table, write_and_read
from coppice.sources.tracking import RunStore

# Approximate rows per commit in long jobs, which limits the work lost to an interruption.
ROWS_PER_COMMIT = 10_000_000

# Models with non-label predictions: output column -> (endpoint, prediction type).
TYPED_MODELS = {
    "class_id": (stand_ins.petal_class_ids, "bigint"),
    "probabilities": (stand_ins.petal_probabilities, "array<double>"),
    "taxon": (stand_ins.petal_taxa, "struct<label: string, taxon_id: bigint>"),
}


def _split_into_chunks(
    rows: DataFrame, key: Column, n_rows: int, rows_per_chunk: int
) -> list[DataFrame]:
    """Hash-partition materialized rows into chunks to read, send and commit independently."""
    n_chunks = math.ceil(n_rows / rows_per_chunk)
    if n_chunks <= 1:
        return [rows] * n_chunks
    chunked = rows.withColumn("_wave", F.pmod(F.xxhash64(key), F.lit(n_chunks)))
    path = f"{scratch_folder(rows.sparkSession, 'waves')}/rows"
    staged = write_and_read(
        chunked.hint("rebalance", "_wave"), path, partition_by="_wave"
    )
    return [
        staged.filter(F.col("_wave") == chunk_id).drop("_wave")
        for chunk_id in range(n_chunks)
    ]


def request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch each site's measurements, ordered by id, into payloads of at most 1,000 rows."""
    columns = {**MEASURES, "MeasuredAt": "measured_at"}
    rows = load(spark, data_dir, "measurements", distinct=True).select(
        "site_id", "measurement_id", *columns.values()
    )
    numbered = batches.number_batch_rows(rows, "site_id", "measurement_id")
    payloads = batches.pack_batches(
        numbered, "site_id", "measurement_id", columns, ROWS_PER_CALL
    )
    return payloads.select(
        "site_id",
        F.col("part_no").alias("batch_no"),
        F.size("ids").alias("n_rows"),
        "ids",
        "payload",
    )


def score_table(
    spark: SparkSession,
    source: str,
    output: str,
    endpoint: Endpoint,
    columns: Mapping[str, str] | None = None,
    *,
    prediction_type: str | None = None,
    concurrent_calls: int | None = None,
) -> DataFrame:
    """Write a copy of a Parquet table with a ``prediction`` column, or raise the endpoint error.

    Every task calls the endpoint; set ``concurrent_calls`` to cap the number of tasks.
    """
    rows = spark.read.parquet(source)
    if concurrent_calls is not None:
        rows = rows.coalesce(concurrent_calls)
    scored = score_remotely(rows, endpoint, columns, prediction_type=prediction_type)
    with endpoint_errors():
        return write_and_read(scored, output)


def remote_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every measurement, including duplicates, against the endpoint."""
    source = table_path(data_dir, "measurements")
    output = f"{scratch_folder(spark, 'remote')}/scored"
    scored = score_table(spark, source, output, stand_ins.petal_rule, MEASURES)
    return scored.select("measurement_id", "site_id", *MEASURE_COLUMNS, "prediction")


def remote_score_typed(
    spark: SparkSession,
    data_dir: str,
    models: Mapping[str, tuple[Endpoint, str]] = TYPED_MODELS,
) -> DataFrame:
    """Score distinct measurements with typed outputs: a class id, probability array and struct."""
    work_dir = scratch_folder(spark, "typed")
    rows = load(spark, data_dir, "measurements", distinct=True, spread=True).select(
        "measurement_id", "site_id", *MEASURE_COLUMNS
    )
    for name, (endpoint, dtype) in models.items():
        rows = score_remotely(
            rows, endpoint, MEASURES, prediction_col=name, prediction_type=dtype
        )
    with endpoint_errors():
        return write_and_read(rows.drop(*MEASURE_COLUMNS), f"{work_dir}/scored")


def _reserve_output(
    rows: DataFrame, output: str, request: Mapping[str, object]
) -> None:
    """Store a fingerprint of the input and request in ``output``; raise if it has a different one."""
    spark = rows.sparkSession
    marker_path = f"{output}/_input.json"
    n_rows, digest = rows.agg(
        F.count("*"), F.bit_xor(F.xxhash64(*ROW_IDENTITY))
    ).first()
    fingerprint = json.dumps(
        {"rows": n_rows, "digest": digest, "schema": rows.dtypes, **request}
    )
    if not files.exists(spark, marker_path):
        files.write_text(spark, marker_path, fingerprint)
    elif files.read_text(spark, marker_path) != fingerprint:
        raise ValueError(
            f"'{output}' holds the scores of another input; choose a new folder."
        )


def score_within_capacity(
    rows: DataFrame,
    output: str,
    endpoint: Endpoint,
    columns: Mapping[str, str] | None = None,
    capacity: EndpointCapacity = EndpointCapacity(),
    retry: RetryPolicy = RetryPolicy(),
    *,
    prediction_type: str | None = None,
    rows_per_commit: int = ROWS_PER_COMMIT,
) -> DataFrame:
    """Score a large table against a hosted endpoint within its concurrency and rate limits.

    Regardless of cluster size, at most ``capacity.concurrent_calls`` tasks call at a time, and the
    rate limit is split between them. Only scored rows are committed. If calls fail permanently,
    the job commits the successful rows and raises the underlying error. A rerun on the same input
    sends only the unscored rows; a different input needs a different ``output``.
    """
    columns = columns or {name: name for name in rows.columns}

    def score_chunk(df: DataFrame) -> DataFrame:
        return score_remotely(
            df.repartition(capacity.concurrent_calls),
            with_circuit_breaker(capacity.pace(endpoint)),
            columns,
            retry=retry,
            prediction_type=prediction_type,
            failure_col="_failure",
        )

    id_cols = list(ROW_IDENTITY)
    rows = with_row_identity(rows)
    table = Table(
        rows.sparkSession, output, score_chunk(rows).drop("_failure").schema.toDDL()
    )
    _reserve_output(
        rows, output, {"columns": columns, "prediction_type": prediction_type}
    )
    pending = checkpoint(rows.join(table.read().select(id_cols), id_cols, "left_anti"))
    for chunk in _split_into_chunks(
        pending, F.struct(id_cols), pending.count(), rows_per_commit
    ):
        results = checkpoint(score_chunk(chunk))
        table.append(results.filter(F.col("_failure").isNull()))
        require_no_failure(results.select("_failure"), "rows")
    return table.read().drop(*id_cols)


def score_requests(
    requests: DataFrame, reply_log_path: str, endpoint: Endpoint
) -> DataFrame:
    """Validate distinct prepared requests locally and send each valid one once, unmodified."""
    decoded = with_computed_columns(
        requests, request=wire.decode_payload(F.col("payload"))
    )
    endpoint_name = F.col("endpoint_name")
    validation_error = F.coalesce(
        batches.shape_error(F.col("request")),
        F.when(wire.is_blank(endpoint_name), "no_endpoint"),
    )
    validated = checkpoint(
        decoded.select(
            BATCH_KEY,
            validation_error.alias("outcome"),
            wire.normalize_endpoint_name(endpoint_name).alias("endpoint"),
            F.array_size("request.rows").alias("batch_rows"),
            "payload",
        )
    )
    valid_requests = validated.filter(F.col("outcome").isNull()).drop("outcome")
    replies = write_and_read(send_payloads(valid_requests, endpoint), reply_log_path)
    call_error = batches.call_error(F.size("predictions"), F.col("batch_rows"))
    results = batches.with_decoded_response(replies).select(
        BATCH_KEY,
        F.coalesce(call_error, F.lit(OK)).alias("outcome"),
        F.when(call_error.isNull(), F.col("predictions")).alias("predictions"),
    )
    rejected = validated.select(BATCH_KEY, "outcome").dropna()
    return results.unionByName(rejected, allowMissingColumns=True)


def remote_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predictions or the failure reason for each prepared request."""
    requests = load(spark, data_dir, "requests", distinct=True, spread=True)
    reply_log_path = f"{scratch_folder(spark, 'requests')}/replies"
    return score_requests(requests, reply_log_path, stand_ins.strict_petal_rule)


def _build_payloads(numbered: DataFrame, rows_per_payload: int | None) -> DataFrame:
    return batches.pack_batches(
        numbered, BATCH_KEY, "measurement_id", MEASURES, rows_per_payload
    )


def _get_final_attempts(attempt_log: DataFrame) -> DataFrame:
    """Return each call's final attempt, with ``fault`` set unless it has one prediction per id."""
    calls = batches.with_decoded_response(attempt_log.filter("is_last"))
    return calls.withColumn(
        "fault", batches.call_error(F.size("predictions"), F.size("ids"))
    )


def _get_successful_calls(attempt_log: Table) -> DataFrame:
    return _get_final_attempts(attempt_log.read()).filter(F.col("fault").isNull())


def _explode_calls(calls: DataFrame, *columns: Column) -> DataFrame:
    """Explode ``_get_final_attempts`` output to one row per id; failed calls get null predictions."""
    predictions = F.when(F.col("fault").isNull(), F.col("predictions")).otherwise(
        F.array()
    )
    pairs = F.inline(F.arrays_zip("ids", predictions)).alias(
        "measurement_id", "prediction"
    )
    return calls.select(BATCH_KEY, *columns, pairs)


def _with_earlier_predictions(numbered: DataFrame, replies: DataFrame) -> DataFrame:
    """Add an ``answered`` flag and the ``prediction`` from the first valid reply to each batch.

    Replies to a normal-sized batch are co-partitioned with its numbered rows and decoded only in
    that task. Skewed batches, with very many rows or replies, are distributed across all tasks.
    """

    def join_replies(
        rows: DataFrame, batch_replies: DataFrame, spread: bool
    ) -> DataFrame:
        first_reply_per_size = (
            batches.with_decoded_response(batch_replies, labels_only=True)
            .groupBy(BATCH_KEY, F.array_size("predictions"))
            .agg(F.min_by("predictions", "reply_id").alias("predictions"))
            .select(BATCH_KEY, "predictions")
        )
        return batches.join_predictions(
            rows, first_reply_per_size, BATCH_KEY, "left", spread=spread
        )

    replies = replies.filter(wire.is_http_success())
    has_many_rows = batches.in_large_batch(numbered, BATCH_KEY, "measurement_id")
    is_large = has_many_rows | batches.in_large_batch(replies, BATCH_KEY, "reply_id")
    large_joined = join_replies(
        numbered.filter(is_large), replies.filter(is_large), spread=True
    )
    replies_by_batch = replies.filter(~is_large).repartition(BATCH_KEY)
    return join_replies(
        numbered.filter(~is_large), replies_by_batch, spread=False
    ).unionByName(large_joined)


def resume_scoring(
    numbered: DataFrame,
    earlier_replies: DataFrame,
    output_dir: str,
    endpoint: Endpoint,
    *,
    rows_per_commit: int = ROWS_PER_COMMIT,
    rows_per_payload: int | None = None,
) -> DataFrame:
    """Score ``load_numbered_measurements`` output, sending only batches with no valid reply yet.

    A batch's ``origin`` is ``kept`` if an earlier reply is valid, and ``sent`` otherwise. New
    replies are logged under ``output_dir``, so a rerun does not resend their batches. If a call
    fails, the job raises the underlying error before writing the scored table. Each batch is sent
    as one payload, or in parts of ``rows_per_payload`` rows if the endpoint limits payload size.
    """
    spark = numbered.sparkSession
    log = Table(
        spark,
        f"{output_dir}/replies",
        f"{BATCH_KEY} bigint, ids array<bigint>, {ATTEMPT_FIELDS}",
    )
    scored_table = Table(
        spark,
        f"{output_dir}/scored",
        f"measurement_id bigint, {BATCH_KEY} bigint, origin string, prediction string",
    )

    rows = checkpoint(_with_earlier_predictions(numbered, earlier_replies))

    payload_keys = [BATCH_KEY, "ids"]
    payloads = checkpoint(
        _build_payloads(rows.filter(~F.col("answered")), rows_per_payload)
    )
    pending = payloads.join(_get_successful_calls(log), payload_keys, "left_anti")
    n_pending = pending.agg(F.zeroifnull(F.sum(F.size("ids")))).first()[0]
    for chunk in _split_into_chunks(
        pending, F.struct(*payload_keys), n_pending, rows_per_commit
    ):
        commit_token = uuid.uuid4().hex
        log.append(send_payloads(chunk, with_circuit_breaker(endpoint)), commit_token)
        failure = F.when(
            F.col("fault").isNotNull(), batches.call_error_message(F.size("ids"))
        )
        require_no_failure(
            _get_final_attempts(log.read_commit(commit_token)).select(failure), "calls"
        )

    first_predictions = F.min_by("predictions", "called_at").alias("predictions")
    calls = (
        _get_successful_calls(log)
        .groupBy(*payload_keys, "fault")
        .agg(first_predictions)
    )
    sent = _explode_calls(
        calls.join(payloads, payload_keys, "left_semi"), F.lit("sent").alias("origin")
    )
    reused = rows.filter("answered").withColumn("origin", F.lit("kept"))
    scored_table.replace(reused.select(sent.columns).union(sent))
    return scored_table.read()


def remote_score_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every requested measurement, reusing valid logged replies where available."""
    return resume_scoring(
        load_numbered_measurements(spark, data_dir, *MEASURE_COLUMNS),
        load(spark, data_dir, "replies", spread=True),
        scratch_folder(spark, "resume"),
        stand_ins.petal_rule,
    )


def score_with_retries(
    numbered: DataFrame,
    attempt_log_path: str,
    endpoint: Endpoint,
    retry: RetryPolicy = RetryPolicy(),
    rows_per_payload: int | None = None,
) -> DataFrame:
    """Score ``load_numbered_measurements`` output by batch, retrying transient failures.

    Every attempt is written to ``attempt_log_path``. Rows of a failed batch are returned with null
    predictions. Each batch is sent as one payload, or in parts of ``rows_per_payload`` rows if the
    endpoint limits payload size. A split batch reports the highest attempt count among its parts
    and fails if any part fails.
    """
    payloads = _build_payloads(numbered, rows_per_payload)
    calls = _get_final_attempts(
        write_and_read(send_payloads(payloads, endpoint, retry), attempt_log_path)
    )
    if rows_per_payload is not None:
        max_exprs = [
            F.max(name).alias(name) for name in ("attempt", "fault", "part_no")
        ]
        part_numbers = F.explode(F.sequence(F.lit(0), "part_no"))
        batch_status = (
            calls.groupBy(BATCH_KEY).agg(*max_exprs).withColumn("part_no", part_numbers)
        )
        calls = calls.drop("attempt", "fault").join(
            batch_status, [BATCH_KEY, "part_no"]
        )
    outcome = F.when(F.col("fault").isNull(), OK).otherwise("gave_up").alias("outcome")
    rows = _explode_calls(calls, F.col("attempt").alias("attempts"), outcome)
    return rows.select("measurement_id", BATCH_KEY, "attempts", "outcome", "prediction")


def remote_score_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every requested measurement against a throttled endpoint, with up to four attempts."""
    return score_with_retries(
        load_numbered_measurements(spark, data_dir, *MEASURE_COLUMNS),
        f"{scratch_folder(spark, 'retries')}/attempts",
        stand_ins.throttled(stand_ins.petal_rule),
        RetryPolicy(max_attempts=4, first_wait_seconds=0.01),
    )


def serve_and_score(
    store: RunStore, run_id: str, endpoint_name: str, rows: DataFrame, output: str
) -> DataFrame:
    """Serve a run's stored model through the scoring protocol and score ``rows`` against it.

    Scored rows are written to ``output/scored`` and rows that violate the model signature to
    ``output/unscorable``. Only then is the run registered as the endpoint's validated model.
    """
    forest = store.load_model(run_id)
    bad_columns = prediction.conform_to_signature(rows, forest.signature, MEASURES)[
        "bad_columns"
    ]
    rows = checkpoint(rows.withColumn("bad_columns", bad_columns))
    is_scorable = F.size("bad_columns") == 0
    rows.filter(~is_scorable).write.parquet(f"{output}/unscorable")

    columns = {name: MEASURES.get(name, name) for name in forest.signature}
    valid_rows = rows.filter(is_scorable).drop("bad_columns")
    with endpoint_errors():
        scored = write_and_read(
            score_remotely(valid_rows, stand_ins.make_forest_endpoint(forest), columns),
            f"{output}/scored",
        )
    run = store.finished_runs().filter(F.col("run_id") == run_id)
    store.record_endpoints(
        run.select(
            F.lit(endpoint_name).alias("endpoint_name"),
            "run_id",
            "params.dataset_version",
        )
    )
    return scored


def train_serve_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, serve and score end to end, comparing with predictions from the in-memory model."""
    work_dir = scratch_folder(spark, "train-serve")
    store = RunStore(spark, f"{work_dir}/store")
    run = trainer.train(
        load_trainable_specimens(spark, data_dir), SPECIMEN_ROLES, store, CATALOGUE_RUN
    )
    rows = load(spark, data_dir, "measurements", distinct=True, spread=True).select(
        "measurement_id", "site_id", *MEASURE_COLUMNS
    )
    scored = serve_and_score(store, run.run_id, "stand-in", rows, work_dir)
    comparison = prediction.with_prediction(
        scored, run.evaluation.forest, MEASURES, "direct"
    )
    matches_direct = (
        F.col("prediction").eqNullSafe(F.col("direct")).alias("same_as_direct")
    )
    return comparison.select("measurement_id", "site_id", "prediction", matches_direct)


JOBS = (
    request_batches,
    remote_score,
    remote_score_typed,
    remote_score_requests,
    remote_score_resume,
    remote_score_with_retries,
    train_serve_score,
)
