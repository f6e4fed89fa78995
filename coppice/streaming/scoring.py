"""Score measurements as they arrive, using a stored forest or a remote endpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from coppice.functions.values import all_finite
from coppice.operators.batches import OK
from coppice.operators.forest import Forest
from coppice.operators.joins import build_key_prefilter
from coppice.operators.prediction import with_prediction
from coppice.operators.remote import score_remotely
from coppice.runtime import scratch_folder
from coppice.serving import stand_ins
from coppice.serving.protocol import Endpoint
from coppice.sources import files
from coppice.sources.catalog import MEASURE_COLUMNS, MEASURES
from coppice.sources.models import ModelRegistry
from coppice.sources.tables import Table
from coppice.streaming.job import NUM_DELIVERIES, MergingJob, StreamJob, replay


class StoredModelScoring(StreamJob):
    """Appends each incoming row with its prediction. The job is stateless and needs no shuffle."""

    reads = ("measurements",)
    schema = """measurement_id bigint, site_id bigint, received_at timestamp_ntz, model_id bigint,
        prediction string"""

    def __init__(
        self, spark: SparkSession, job_dir: str, model_id: int, forest: Forest
    ):
        super().__init__(spark, job_dir)
        self.model_id = model_id
        self.forest = forest
        self.output = f"{job_dir}/scored"
        files.make_folder(spark, self.output)

    def writer(self, measurements: DataFrame) -> DataStreamWriter:
        model_id = F.lit(self.model_id).cast("bigint").alias("model_id")
        scored_df = with_prediction(measurements, self.forest, MEASURES).select(
            "measurement_id", "site_id", "received_at", model_id, "prediction"
        )
        return scored_df.writeStream.format("parquet").option("path", self.output)

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.output)


def stream_score(
    spark: SparkSession, data_dir: str, deliveries: int | None = NUM_DELIVERIES
) -> DataFrame:
    """Score every incoming measurement, including duplicates, with the latest stored model."""
    model_id, forest = ModelRegistry(spark, data_dir).newest()
    job = StoredModelScoring(
        spark, scratch_folder(spark, "stream-score"), model_id, forest
    )
    return replay(job, data_dir, deliveries)


class RemoteScoring(MergingJob):
    """Stores one scored row per measurement, skipping endpoint calls for those already stored."""

    reads = ("measurements",)

    def __init__(self, spark: SparkSession, job_dir: str, endpoint: Endpoint):
        super().__init__(spark, job_dir)
        self.endpoint = endpoint
        schema = (
            "measurement_id bigint, site_id bigint, outcome string, prediction string"
        )
        self.scored = Table(spark, f"{job_dir}/scored", schema)

    def prepare(self, batch: DataFrame) -> DataFrame:
        key = "measurement_id"
        existing_df = build_key_prefilter(batch, key)(self.scored.read())
        deduplicated_df = batch.select(key, "site_id", *MEASURE_COLUMNS).dropDuplicates(
            [key]
        )
        return deduplicated_df.join(existing_df, key, "left_anti")

    def merge(self, batch: DataFrame, token: str) -> None:
        is_scorable = all_finite(MEASURE_COLUMNS)
        scored_df = score_remotely(batch.filter(is_scorable), self.endpoint, MEASURES)
        output_df = scored_df.unionByName(
            batch.filter(~is_scorable), allowMissingColumns=True
        )
        outcome = F.when(is_scorable, OK).otherwise("unscorable")
        self.scored.append(output_df.withColumn("outcome", outcome), token)
        self.scored.compact(lambda df: df.orderBy("measurement_id"))

    def result(self) -> DataFrame:
        return self.scored.read()


def stream_remote_score(
    spark: SparkSession, data_dir: str, deliveries: int | None = NUM_DELIVERIES
) -> DataFrame:
    """Score each distinct incoming measurement via an endpoint, without resending duplicates."""
    job = RemoteScoring(
        spark, scratch_folder(spark, "stream-remote"), stand_ins.petal_rule
    )
    return replay(job, data_dir, deliveries)


JOBS = (stream_score, stream_remote_score)
