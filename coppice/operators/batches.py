"""Batch rows into scoring requests and join the returned predictions back to those rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from coppice.functions import wire
from coppice.functions.values import first_matching_case, is_sampled
from coppice.operators.joins import PROBE_SHARE, salted_lookup_join
from coppice.operators.ordered import group_size, row_index, scan_in_order
from coppice.runtime import checkpoint
from coppice.serving.protocol import EndpointError

OK = "ok"

LARGE_BATCH_ROWS = 10_000
LARGE_BATCHES_PER_TASK = 20


def in_large_batch(df: DataFrame, batch_col: str, id_col: str) -> Column:
    """Return whether a row's batch is too large for a single task, estimated from a sample.

    Only the largest batches are flagged, since any other is a small fraction of a task's input.
    Sampling affects only how work is partitioned, never the results.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = df.filter(is_sampled(F.xxhash64(batch_col, id_col), PROBE_SHARE))
    largest_batches = (
        sample.groupBy(F.col(batch_col).alias("batch"))
        .count()
        .filter(F.col("count") > LARGE_BATCH_ROWS * PROBE_SHARE)
        .orderBy(F.desc("count"), "batch")
        .take(n_partitions * LARGE_BATCHES_PER_TASK)
    )
    return F.coalesce(
        F.col(batch_col).isin([row.batch for row in largest_batches]), F.lit(False)
    )


def number_batch_rows(df: DataFrame, batch_col: str, id_col: str) -> DataFrame:
    """Add ``row_no`` (zero-based, in id order) and ``batch_rows``, dropping rows with a null batch.

    Large batches are numbered in slices, which takes two shuffles. The rest take one shuffle and
    remain partitioned by batch.
    """
    batched = checkpoint(df.filter(F.col(batch_col).isNotNull()))
    is_large = in_large_batch(batched, batch_col, id_col)
    large_batch_rows = scan_in_order(
        batched.filter(is_large),
        [batch_col],
        [id_col],
        row_no=row_index(),
        batch_rows=group_size(),
    )
    ordered_window = Window.partitionBy(batch_col).orderBy(id_col)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbering_cols = {
        "row_no": F.row_number().over(ordered_window).cast("bigint") - 1,
        "batch_rows": F.count("*").over(unbounded_window),
    }
    return (
        batched.filter(~is_large)
        .withColumns(numbering_cols)
        .unionByName(large_batch_rows)
    )


def pack_batches(
    numbered: DataFrame,
    batch_col: str,
    id_col: str,
    columns: Mapping[str, str],
    max_rows: int | None = None,
) -> DataFrame:
    """Build one payload per batch, or per chunk of up to ``max_rows`` rows if given.

    ``columns`` maps payload field names to table columns. ``ids`` lists each payload's row ids.
    """
    entry = F.struct(
        "row_no",
        F.col(id_col).alias("id"),
        wire.row_to_json(numbered.schema, columns.values()).alias("json"),
    )
    part_no = F.expr("0L" if max_rows is None else f"row_no div {int(max_rows)}")
    parts = (
        numbered.withColumn("part_no", part_no)
        .groupBy(batch_col, "part_no")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    return parts.select(
        batch_col,
        "part_no",
        F.col("entries.id").alias("ids"),
        wire.encode_payload(columns, F.col("entries.json")).alias("payload"),
    )


def ragged_rows(request: Column) -> Column:
    """Return the indices of decoded payload rows whose length differs from the column count."""
    n_columns = F.size(request["columns"])
    return F.array_compact(
        F.transform(request["rows"], lambda row, i: F.when(F.size(row) != n_columns, i))
    )


def shape_error(request: Column) -> Column:
    """Return the validation error for a decoded payload, or null if it is valid."""
    return first_matching_case(
        {
            "unreadable": request.isNull(),
            "no_columns": F.size(request["columns"]) == 0,
            "ragged_rows": F.size(ragged_rows(request)) > 0,
        }
    )


def check_shapes(requests: DataFrame, batch_col: str) -> DataFrame:
    """Validate each ``payload`` and report its verdict, column count and ragged rows."""
    request = F.col("request")
    return requests.withColumn("request", wire.decode_payload(F.col("payload"))).select(
        batch_col,
        F.coalesce(shape_error(request), F.lit(OK)).alias("verdict"),
        F.array_size(request["columns"]).alias("n_columns"),
        F.array_size(ragged_rows(request)).alias("bad_rows"),
        F.get(ragged_rows(request), 0).alias("first_bad_row"),
    )


def require_valid_shapes(requests: DataFrame, batch_col: str) -> None:
    """Raise ``EndpointError`` if any batch fails ``check_shapes``, even on a single row."""
    invalid_batches = check_shapes(requests, batch_col).filter(F.col("verdict") != OK)
    failure = invalid_batches.orderBy(batch_col).first()
    if failure:
        row_detail = (
            ""
            if failure.first_bad_row is None
            else f", first at row {failure.first_bad_row}"
        )
        raise EndpointError(
            f"Batch {failure[batch_col]} is refused: {failure.verdict}{row_detail}."
        )


def with_decoded_response(
    responses: DataFrame,
    labels_only: bool = False,
    prediction_type: DataType | None = None,
) -> DataFrame:
    """Add ``fault`` and ``predictions`` to logged calls; exactly one of the two is null."""
    body = wire.decode_body(F.col("body"), labels_only, prediction_type)
    decoded = responses.withColumn("_body", F.when(wire.is_http_success(), body))
    return decoded.withColumns(
        {
            "fault": F.coalesce(wire.delivery_error(), F.col("_body.fault")),
            "predictions": F.col("_body.predictions"),
        }
    ).drop("_body")


def call_error(n_predictions: Column, n_rows: Column) -> Column:
    """Return ``fault`` if set, else any count mismatch. A null ``n_rows`` skips the count check."""
    return F.coalesce(F.col("fault"), F.when(n_predictions != n_rows, "count_mismatch"))


def call_error_message(n_rows: Column) -> Column:
    """Build a human-readable message for a call of ``n_rows`` rows that has a ``call_error``."""
    causes = F.create_map(
        *[F.lit(text) for pair in wire.LIKELY_CAUSES.items() for text in pair]
    )
    count_message = F.format_string(
        "%d rows sent, %d predictions received", n_rows, F.size("predictions")
    )
    return F.concat_ws(
        "; ",
        F.format_string("%s, probably because %s", "fault", causes[F.col("fault")]),
        F.when(F.col("fault") == "count_mismatch", count_message),
        F.concat(F.lit("status "), "status"),
        F.concat(F.lit("text "), F.nullif("body", F.lit(""))),
    )


def last_answers(
    responses: DataFrame,
    batch_col: str,
    labels_only: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return ``fault``, ``predictions`` and ``keep`` columns for each batch's highest ``reply_id``."""
    latest_struct = F.max_by(
        F.struct("status", "body", "transport_error", *keep), "reply_id"
    )
    latest = (
        responses.groupBy(batch_col)
        .agg(latest_struct.alias("last"))
        .select(batch_col, "last.*")
    )
    return with_decoded_response(latest, labels_only).select(
        batch_col, "fault", "predictions", *keep
    )


def _join_exploded_predictions(
    numbered: DataFrame, answers: DataFrame, batch_col: str, how: str
) -> DataFrame:
    exploded = answers.select(
        *answers.drop("predictions").columns,
        F.array_size("predictions").alias("batch_rows"),
        F.posexplode_outer("predictions").alias("row_no", "prediction"),
        F.lit(True).alias("answered"),
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode and could trigger a broadcast.
    return numbered.join(
        exploded.hint("merge"), [batch_col, "batch_rows", "row_no"], how
    )


def _join_prediction_arrays(
    numbered: DataFrame, answers: DataFrame, batch_col: str, how: str
) -> DataFrame:
    prediction_arrays = answers.withColumnRenamed(batch_col, "_batch").hint("merge")
    # Comparing the sizes directly would make them a second join key and add a shuffle.
    size_diff = F.array_size("predictions") - F.col("batch_rows")
    joined = numbered.join(
        prediction_arrays, (F.col(batch_col) == F.col("_batch")) & (size_diff == 0), how
    )
    prediction_cols = {
        "prediction": F.get("predictions", F.col("row_no").cast("int")),
        "answered": F.when(F.col("_batch").isNotNull(), True),
    }
    return joined.withColumns(prediction_cols).drop("_batch", "predictions")


def join_predictions(
    numbered: DataFrame,
    answers: DataFrame,
    batch_col: str,
    how: str = "inner",
    *,
    spread: bool = True,
) -> DataFrame:
    """Join each batch's ``predictions`` to its rows by position and add an ``answered`` flag.

    An array whose length differs from the batch size matches no rows. With ``spread``, the join key
    is unique per row, so a large batch is distributed across all tasks. Otherwise the key is the
    batch alone, and an input already partitioned by batch is not reshuffled. Other columns of
    ``answers`` are passed through.
    """
    join_fn = _join_exploded_predictions if spread else _join_prediction_arrays
    joined = join_fn(numbered, answers, batch_col, how)
    return joined.withColumn("answered", F.col("answered").isNotNull())


def attach_predictions(
    numbered: DataFrame, answers: DataFrame, batch_col: str, id_col: str
) -> DataFrame:
    """Add the batch's ``outcome`` to every row, and the row's ``prediction`` if the outcome is ok."""
    failure_flags = answers.select(
        batch_col, F.col("fault").isNotNull().alias("failed")
    )
    flagged_rows = salted_lookup_join(
        numbered, failure_flags, [batch_col], row_id=[id_col]
    )
    outcome = first_matching_case(
        {
            "no_reply": F.col("failed").isNull(),
            "failed": F.col("failed"),
            OK: F.col("answered"),
        },
        otherwise="count_mismatch",
    )
    joined = join_predictions(flagged_rows, answers.drop("fault"), batch_col, "left")
    return joined.withColumn("outcome", outcome).drop("failed", "answered")


def require_predictions_attached(scored_rows: DataFrame, batch_col: str) -> None:
    """Raise ``EndpointError`` unless ``attach_predictions`` matched a prediction to every row."""
    failure = scored_rows.filter(F.col("outcome") != OK).orderBy(batch_col).first()
    if failure:
        raise EndpointError(
            f"Batch {failure[batch_col]} of {failure.batch_rows} rows is not scored: {failure.outcome}."
        )
