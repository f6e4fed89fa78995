"""Streaming monitors for scoring traffic: input quality, failure rates and unanswered requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions import wire
from coppice.functions.times import milliseconds_between
from coppice.functions.values import any_infinite, any_missing
from coppice.operators.joins import salted_lookup_join, build_key_prefilter
from coppice.plans.call_logs import BATCH_KEY, with_request_metadata
from coppice.runtime import checkpoint, scratch_folder
from coppice.serving.protocol import TIMEOUT_SECONDS
from coppice.sources.catalog import MEASURE_COLUMNS, load
from coppice.sources.tables import KeyedTable, Table, add_up, keep_latest
from coppice.streaming.job import NUM_DELIVERIES, MergingJob, replay

LATE_THRESHOLD_MS = 60 * 60 * 1000
WINDOW_LENGTH = "1 hour"
WINDOW_STEP = "15 minutes"


def deduplicate_stream(
    stream_df: DataFrame, id_col: str, forget_after: str | None = None
) -> DataFrame:
    """Deduplicate a stream, however late duplicates arrive. The query must run in update mode.

    A row is new if it was first and last seen in the same micro-batch. Unlike streaming
    ``dropDuplicates``, this aggregation collapses duplicates map-side, before the shuffle.

    If redelivery is limited to a known period, ``forget_after`` (such as "7 days") bounds the
    state with a watermark instead. The watermark uses arrival time, so late rows are not dropped.
    """
    timestamped_df = stream_df.withColumn("_arrived_at", F.current_timestamp())
    if forget_after is not None:
        watermarked_df = timestamped_df.withWatermark("_arrived_at", forget_after)
        return watermarked_df.dropDuplicatesWithinWatermark([id_col]).drop(
            "_arrived_at"
        )
    is_new = (F.min("_arrived_at") == F.max("_arrived_at")).alias("_is_new")
    return (
        timestamped_df.groupBy(stream_df.columns)
        .agg(is_new)
        .filter("_is_new")
        .drop("_is_new")
    )


class InputQuality(MergingJob):
    """Incrementally aggregate data quality counts per site and day."""

    reads = ("measurements",)
    output_mode = "update"
    key = ("site_id", "measured_date")
    flags = ("n_missing", "n_infinite", "n_late")

    def __init__(
        self, spark: SparkSession, work_dir: str, forget_after: str | None = None
    ):
        super().__init__(spark, work_dir)
        self.forget_after = forget_after
        counts_ddl = ", ".join(
            f"{name} bigint" for name in ("n_delivered", "n_rows", *self.flags)
        )
        schema = f"site_id bigint, measured_date date, {counts_ddl}"
        self.counts = KeyedTable(spark, f"{work_dir}/counts", schema, self.key, add_up)

    def transform(self, measurements: DataFrame) -> DataFrame:
        delay_ms = milliseconds_between(F.col("measured_at"), F.col("received_at"))
        flagged_df = measurements.select(
            "measurement_id",
            "site_id",
            F.to_date(F.coalesce("measured_at", "received_at")).alias("measured_date"),
            any_missing(MEASURE_COLUMNS).alias("n_missing"),
            any_infinite(MEASURE_COLUMNS).alias("n_infinite"),
            (delay_ms > LATE_THRESHOLD_MS).alias("n_late"),
        )
        deduped_df = deduplicate_stream(
            flagged_df, "measurement_id", self.forget_after
        ).select(*self.key, F.lit(True).alias("n_rows"), *self.flags)
        delivered_df = flagged_df.select(*self.key, F.lit(True).alias("n_delivered"))
        return deduped_df.unionByName(delivered_df, allowMissingColumns=True)

    def merge(self, batch_df: DataFrame, token: str) -> None:
        counts = [
            F.count_if(name).alias(name)
            for name in batch_df.columns
            if name not in self.key
        ]
        self.counts.upsert(batch_df.groupBy(*self.key).agg(*counts), token)

    def result(self) -> DataFrame:
        n_duplicates = (F.col("n_delivered") - F.col("n_rows")).alias("n_repeats")
        return self.counts.read().select(*self.key, "n_rows", n_duplicates, *self.flags)


def stream_input_quality(
    spark: SparkSession, data_dir: str, deliveries: int | None = NUM_DELIVERIES
) -> DataFrame:
    """Count duplicate, incomplete, infinite-valued and late rows per site and measurement date."""
    job = InputQuality(spark, scratch_folder(spark, "stream-quality"))
    return replay(job, data_dir, deliveries)


class FailureWindows(MergingJob):
    """Count calls per endpoint and sliding window. Late replies update their event-time windows."""

    reads = ("replies",)
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        requests: DataFrame,
        forget_after: str | None = None,
    ):
        super().__init__(spark, work_dir)
        self.requests = requests
        self.forget_after = forget_after
        schema = """endpoint string, window_start timestamp_ntz, n_calls bigint, n_failed bigint,
            n_throttled bigint"""
        key_cols = ["endpoint", "window_start"]
        self.totals = KeyedTable(spark, f"{work_dir}/totals", schema, key_cols, add_up)

    def transform(self, replies: DataFrame) -> DataFrame:
        calls_df = replies.select(
            "reply_id",
            BATCH_KEY,
            "called_at",
            (~wire.is_http_success()).alias("failed"),
            (F.col("status") == 429).alias("throttled"),
        )
        return deduplicate_stream(calls_df, "reply_id", self.forget_after)

    def merge(self, batch_df: DataFrame, token: str) -> None:
        calls_df = with_request_metadata(
            batch_df, build_key_prefilter(batch_df, BATCH_KEY)(self.requests)
        )
        counts_df = calls_df.groupBy(
            "endpoint", F.window("called_at", WINDOW_LENGTH, WINDOW_STEP)
        ).agg(
            F.count("*").alias("n_calls"),
            F.count_if("failed").alias("n_failed"),
            F.count_if("throttled").alias("n_throttled"),
        )
        self.totals.upsert(
            counts_df.withColumn("window_start", F.col("window.start")), token
        )

    def result(self) -> DataFrame:
        return self.totals.read().withColumn(
            "failure_rate", F.col("n_failed") / F.col("n_calls")
        )


def stream_failure_windows(
    spark: SparkSession, data_dir: str, deliveries: int | None = NUM_DELIVERIES
) -> DataFrame:
    """Count failed and throttled calls per endpoint in one-hour windows sliding by 15 minutes."""
    requests = load(spark, data_dir, "requests")
    job = FailureWindows(spark, scratch_folder(spark, "stream-failures"), requests)
    return replay(job, data_dir, deliveries)


class ReplyMatching(MergingJob):
    """Join the request and reply streams, regardless of which side arrives first.

    Without a watermark, Spark's stream-stream join would keep both streams in state indefinitely
    and send all replies for a request to one task. This job matches a reply as soon as its request
    is available. Only replies that precede their request are buffered in ``early``, and they are
    removed once it arrives.
    """

    reads = ("requests", "replies")

    def __init__(self, spark: SparkSession, work_dir: str):
        super().__init__(spark, work_dir)
        lowest_reply_id_first = F.bitwise_not("reply_id")
        self.matches = KeyedTable(
            spark,
            f"{work_dir}/matches",
            f"{BATCH_KEY} bigint, created_at timestamp_ntz, reply_id bigint, wait_ms bigint",
            [BATCH_KEY],
            keep_latest(lowest_reply_id_first),
        )
        self.early = Table(
            spark,
            f"{work_dir}/early",
            f"{BATCH_KEY} bigint, reply_id bigint, called_at timestamp_ntz, latency_ms bigint",
        )

    def transform(self, requests: DataFrame, replies: DataFrame) -> DataFrame:
        successful_df = replies.filter(wire.is_http_success()).select(
            self.early.read().columns
        )
        return requests.select(BATCH_KEY, "created_at").unionByName(
            successful_df, allowMissingColumns=True
        )

    def merge(self, batch_df: DataFrame, token: str) -> None:
        prefilter = build_key_prefilter(batch_df, BATCH_KEY)
        is_reply = F.col("reply_id").isNotNull()
        new_requests = batch_df.filter(~is_reply).select(BATCH_KEY, "created_at")
        stored_requests = prefilter(self.matches.log.read()).select(
            new_requests.columns
        )
        buffered_replies = prefilter(self.early.read())
        replies = (
            batch_df.filter(is_reply)
            .select(*buffered_replies.columns, F.lit(True).alias("is_new"))
            .union(buffered_replies.withColumn("is_new", F.lit(False)))
            .groupBy(buffered_replies.columns)
            .agg(F.every("is_new").alias("is_new"))
        )
        requests = new_requests.union(stored_requests).distinct()
        joined_df = checkpoint(
            salted_lookup_join(replies, requests, [BATCH_KEY], row_id=["reply_id"])
        )

        call_delay_ms = milliseconds_between(F.col("created_at"), F.col("called_at"))
        wait_ms = call_delay_ms + F.zeroifnull("latency_ms")
        on_time_df = joined_df.filter(
            wait_ms.between(0, TIMEOUT_SECONDS * 1000)
        ).select(
            *new_requests.columns,
            "reply_id",
            F.floor(wait_ms).cast("bigint").alias("wait_ms"),
        )
        updates_df = on_time_df.unionByName(new_requests, allowMissingColumns=True)
        unmatched_df = joined_df.filter(F.col("created_at").isNull() & F.col("is_new"))
        self.matches.upsert(updates_df, token)
        # Remove buffered replies only after the upsert, so a retry after a crash still finds them.
        self.early.remove(new_requests.select(BATCH_KEY).distinct(), prefilter)
        self.early.append(unmatched_df, token)
        self.early.compact(lambda df: df.orderBy(BATCH_KEY))

    def result(self) -> DataFrame:
        in_time = F.col("reply_id").isNotNull().alias("in_time")
        return self.matches.read().select(BATCH_KEY, in_time, "reply_id", "wait_ms")


def stream_reply_match(
    spark: SparkSession, data_dir: str, deliveries: int | None = NUM_DELIVERIES
) -> DataFrame:
    """Report whether each request received a successful reply within 60 seconds of creation."""
    job = ReplyMatching(spark, scratch_folder(spark, "stream-match"))
    return replay(job, data_dir, deliveries)


JOBS = (stream_input_quality, stream_failure_windows, stream_reply_match)
