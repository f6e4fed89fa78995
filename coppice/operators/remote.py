"""Call an endpoint from Spark tasks. Python only sends requests; Spark validates the responses.

Calls have at-least-once semantics: Spark repeats them when a task is retried, and on every action
on the result. Materialize the result before using it more than once.
"""

from __future__ import annotations

import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from coppice.functions import wire
from coppice.functions.times import utc_now
from coppice.functions.values import column
from coppice.operators.batches import (
    call_error,
    call_error_message,
    with_decoded_response,
)
from coppice.operators.validation import require_new_column
from coppice.serving.protocol import (
    NO_RETRY,
    Call,
    Endpoint,
    EndpointError,
    RetryPolicy,
)

ROWS_PER_CALL = 1_000

# Schema of the attempt log. ``is_last`` marks the final attempt for a payload.
ATTEMPT_FIELDS = """attempt int, is_last boolean, called_at timestamp_ntz, latency_ms bigint,
    status int, body string, transport_error string"""

_FAILURE_MESSAGE = "Scoring failed"


class _PayloadSender:
    """Sends the payloads of one Arrow batch and retries transient failures.

    Pending payloads share one backoff per retry round, so a task does not sleep per payload.
    """

    def __init__(self, endpoint: Endpoint, retry: RetryPolicy):
        if not callable(endpoint):
            raise EndpointError("No endpoint is set.")
        self.endpoint = endpoint
        self.retry = retry
        self.log_schema = to_arrow_schema(StructType.fromDDL(ATTEMPT_FIELDS))

    def attempts(self, pending: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        call_cols = [name for name in pending.schema.names if name in Call._fields]
        for attempt in range(1, self.retry.max_attempts + 1):
            calls = [
                Call(attempt=attempt, **row)
                for row in pending.select(call_cols).to_pylist()
            ]
            log = pa.RecordBatch.from_pylist(
                list(map(self._logged, calls)), self.log_schema
            )
            passthrough = pending.drop_columns(["payload"])
            yield pa.record_batch(
                passthrough.columns + log.columns,
                passthrough.schema.names + log.schema.names,
            )
            pending = pending.filter(
                [not is_last for is_last in log["is_last"].to_pylist()]
            )
            if not len(pending):
                return
            time.sleep(self.retry.wait_after(attempt))

    def _logged(self, call: Call) -> dict:
        called_at = utc_now()
        start_time = time.monotonic()
        response = self.endpoint(call)
        return {
            "attempt": call.attempt,
            "is_last": call.attempt == self.retry.max_attempts
            or not response.is_transient,
            "called_at": called_at,
            "latency_ms": int((time.monotonic() - start_time) * 1000),
            **response._asdict(),
        }


def _with_attempt_fields(fields: list[StructField]) -> StructType:
    return StructType(fields + StructType.fromDDL(ATTEMPT_FIELDS).fields)


def send_payloads(
    calls_df: DataFrame, endpoint: Endpoint, retry: RetryPolicy = NO_RETRY
) -> DataFrame:
    """Send each row's ``payload`` unchanged, and return one row per attempt.

    The result has the other input columns and the ``ATTEMPT_FIELDS``. An ``endpoint`` column, if
    present, is forwarded with the call.
    """
    sender = _PayloadSender(endpoint, retry)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from sender.attempts(batch)

    return calls_df.mapInArrow(
        send, _with_attempt_fields(calls_df.drop("payload").schema.fields)
    )


def _send_rows(
    rows: DataFrame,
    columns: Mapping[str, str],
    rows_per_call: int,
    sender: _PayloadSender,
) -> DataFrame:
    """Batch and send rows within each partition. Every attempt keeps its ``rows`` as an array."""
    prefix, suffix = wire.payload_envelope(columns)
    names = rows.columns

    def batch_and_send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = [field.with_name(name) for field, name in zip(batch.schema, names)]
            for start in range(0, len(batch), rows_per_call):
                *values, json_rows = batch.slice(start, rows_per_call).columns
                chunk = pa.StructArray.from_arrays(values, fields=fields)
                json_list = pa.ListArray.from_arrays(
                    [0, len(chunk)], json_rows.cast(pa.string())
                )
                call = {
                    "rows": pa.ListArray.from_arrays([0, len(chunk)], chunk),
                    "batch_rows": [len(chunk)],
                    "payload": [
                        prefix + pc.binary_join(json_list, ",")[0].as_py() + suffix
                    ],
                }
                yield from sender.attempts(pa.record_batch(call))

    # Spark converts flat columns to Arrow faster than a struct, and nesting in Arrow is zero-copy.
    encoded_df = rows.select(
        *[column(name).alias(f"_{i}") for i, name in enumerate(names)],
        wire.row_to_json(rows.schema, columns.values()).alias("json"),
    )
    batch_fields = [
        StructField("rows", ArrayType(rows.schema)),
        StructField("batch_rows", LongType()),
    ]
    return encoded_df.mapInArrow(batch_and_send, _with_attempt_fields(batch_fields))


def score_remotely(
    rows: DataFrame,
    endpoint: Endpoint,
    columns: Mapping[str, str] | None = None,
    *,
    rows_per_call: int = ROWS_PER_CALL,
    retry: RetryPolicy = NO_RETRY,
    prediction_col: str = "prediction",
    prediction_type: DataType | str | None = None,
    failure_col: str | None = None,
) -> DataFrame:
    """Append the endpoint's prediction to every row, without a shuffle.

    ``columns`` maps request field names to table columns; by default all columns are sent.
    Predictions are parsed as ``prediction_type``, or returned as strings if it is not set. A call
    that does not return one valid prediction per row fails the job with its error message. If
    ``failure_col`` is set, the message is written to that column for the call's rows instead.
    """
    if not isinstance(rows, DataFrame):
        raise TypeError(f"Expected a Spark DataFrame, not {type(rows).__name__}.")
    columns = {name: name for name in rows.columns} if columns is None else columns
    missing = [name for name in columns.values() if name not in rows.columns]
    if missing or not columns:
        raise EndpointError(f"There are no such columns to send: {missing}.")
    if rows_per_call < 1:
        raise ValueError("A call must hold at least one row.")
    for name in filter(None, (prediction_col, failure_col)):
        require_new_column(rows, name)
    if isinstance(prediction_type, str):
        prediction_type = DataType.fromDDL(prediction_type)

    attempts_df = _send_rows(
        rows, columns, rows_per_call, _PayloadSender(endpoint, retry)
    )
    calls_df = with_decoded_response(
        attempts_df.where("is_last"), prediction_type=prediction_type
    ).withColumn("fault", call_error(F.size("predictions"), F.col("batch_rows")))
    is_success = F.col("fault").isNull()
    message = call_error_message(F.col("batch_rows"))
    on_failure = (
        F.array()
        if failure_col
        else F.raise_error(F.concat(F.lit(f"{_FAILURE_MESSAGE}: "), message))
    )
    predictions = F.when(is_success, F.col("predictions")).otherwise(on_failure)
    exploded_df = calls_df.withColumn("failure", F.when(~is_success, message)).select(
        "failure", F.inline(F.arrays_zip("rows", predictions)).alias("row", "answer")
    )
    failure = [F.col("failure").alias(failure_col)] if failure_col else []
    return exploded_df.select("row.*", F.col("answer").alias(prediction_col), *failure)


def require_no_failure(messages_df: DataFrame, row_description: str) -> None:
    """Raise if a single-column DataFrame contains any non-null ``call_error_message``.

    ``row_description`` is the plural noun used for its rows in the exception message.
    """
    n_failed, example = (
        messages_df.toDF("message").agg(F.count("message"), F.max("message")).first()
    )
    if n_failed:
        raise EndpointError(
            f"{_FAILURE_MESSAGE} for {n_failed:,} {row_description}, for example: {example}"
        )


@contextmanager
def endpoint_errors() -> Iterator[None]:
    """Re-raise a scoring failure inside a Spark action as an ``EndpointError``."""
    try:
        yield
    except SparkRuntimeException as error:
        message = (error.getMessageParameters() or {}).get("errorMessage", "")
        if message.startswith(_FAILURE_MESSAGE):
            raise EndpointError(message) from None
        raise
