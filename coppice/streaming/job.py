"""Base classes for checkpointed streaming jobs, and helpers to replay stored tables as streams."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from coppice.runtime import checkpoint, map_concurrently, scratch_folder
from coppice.sources import files
from coppice.sources.catalog import SCHEMAS, load, table_path

MAX_BYTES_PER_BATCH = 32 << 30
NUM_DELIVERIES = 3


def open_stream(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Stream Parquet files from ``path`` using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).parquet(
        path, recursiveFileLookup=True
    )


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which a query copies at startup."""
    prefix = "spark.sql.streaming.stateStore"
    defaults = {
        f"{prefix}.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        f"{prefix}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{prefix}.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables under one directory.

    Restarting with the same directory resumes from the checkpoint.
    """

    reads: tuple[str, ...]

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.folder = job_dir

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer, given one input stream per table in ``reads``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of its last completed micro-batch."""

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start the query with the given trigger. By default, process available data and stop."""
        writer = self.writer(*streams).trigger(**(trigger or {"availableNow": True}))
        with _state_defaults(self.spark):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")


class MergingJob(StreamJob):
    """A job that merges each micro-batch into tables.

    Every write uses the batch's idempotency token, so a batch replayed after a crash skips the
    writes it has already committed.
    """

    output_mode = "append"

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply stream-level transformations, such as stateful operators."""
        (stream,) = streams
        return stream

    def prepare(self, batch: DataFrame) -> DataFrame:
        """Transform a single micro-batch before it is checkpointed and passed to ``merge``."""
        return batch

    @abstractmethod
    def merge(self, batch: DataFrame, token: str) -> None:
        """Merge one micro-batch of the transformed stream into the output tables."""

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # Stateful operators must run to completion once, even if every write is skipped.
            self.merge(checkpoint(self.prepare(batch)), f"batch{batch_id}")

        stream = self.transform(*streams)
        return stream.writeStream.outputMode(self.output_mode).foreachBatch(
            process_batch
        )


def replay(
    job: StreamJob, data_dir: str, deliveries: int | None = NUM_DELIVERIES
) -> DataFrame:
    """Backfill a job from its source tables and return the result.

    Rows are copied to an input directory in ``deliveries`` chunks, restarting from the checkpoint
    for each. If ``deliveries`` is None, they are streamed in place to avoid copying large tables.
    """
    spark = job.spark
    if deliveries is None:
        # The braces make each path a glob, which unlike a plain path can also match a single file.
        patterns = {
            table: table_path(data_dir, "{" + table + "}") for table in job.reads
        }
        streams = [
            open_stream(spark, pattern, table) for table, pattern in patterns.items()
        ]
        job.start(*streams).awaitTermination()
    else:
        _deliver_in_parts(job, data_dir, deliveries)
    return job.result()


def _deliver_in_parts(job: StreamJob, data_dir: str, deliveries: int) -> None:
    """Replay all rows unchanged and in arbitrary order, restarting the job for each chunk."""
    spark = job.spark
    work_dir = scratch_folder(spark, "replay")

    def stage_table(table: str) -> None:
        df = load(spark, data_dir, table, spread=True)
        chunked_df = df.withColumn(
            "delivery", F.monotonically_increasing_id() % deliveries
        )
        chunked_df.write.parquet(f"{work_dir}/staged/{table}", partitionBy="delivery")
        files.make_folder(spark, f"{work_dir}/inbox/{table}")

    map_concurrently(spark, stage_table, job.reads)
    streams = [
        open_stream(spark, f"{work_dir}/inbox/{table}", table) for table in job.reads
    ]
    for delivery in range(deliveries):
        for table in job.reads:
            staged_path = f"{work_dir}/staged/{table}/delivery={delivery}"
            if files.exists(spark, staged_path):
                files.move(spark, staged_path, f"{work_dir}/inbox/{table}/{delivery}")
        job.start(*streams).awaitTermination()
