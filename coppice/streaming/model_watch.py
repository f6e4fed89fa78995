"""Streaming model monitoring: track the best runs and maintain a live confusion matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions import run_fields
from coppice.functions.values import build_struct
from coppice.operators.forest import Forest
from coppice.operators.joins import build_key_prefilter
from coppice.operators.labels import RECENCY_COLUMNS, label_changes
from coppice.operators.prediction import with_prediction
from coppice.runtime import scratch_folder
from coppice.sources.catalog import MEASURE_COLUMNS, MEASURES, SCHEMAS, load
from coppice.sources.models import ModelRegistry
from coppice.sources.tables import KeyedTable, add_up, keep_latest
from coppice.streaming.job import NUM_DELIVERIES, MergingJob, replay


class BestRuns(MergingJob):
    """Tracks the best run per experiment and dataset version, writing only updated aggregates."""

    reads = ("runs",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        schema = """experiment string, dataset_version string, n_runs bigint, best_run_id string,
            test_f1_weighted double, model_path string"""
        key = ["experiment", "dataset_version"]
        self.leaders = KeyedTable(spark, f"{job_dir}/leaders", schema, key)

    def transform(self, runs: DataFrame) -> DataFrame:
        best_run = run_fields.best_run()
        return (
            runs.filter(run_fields.is_rankable())
            .groupBy(
                "experiment",
                run_fields.param("dataset_version").alias("dataset_version"),
            )
            .agg(
                F.count("*").alias("n_runs"),
                best_run["run_id"].alias("best_run_id"),
                best_run["f1"].alias("test_f1_weighted"),
                best_run["model_path"].alias("model_path"),
            )
        )

    def merge(self, batch: DataFrame, token: str) -> None:
        self.leaders.upsert(batch, token)

    def result(self) -> DataFrame:
        return self.leaders.read()


def stream_best_run(
    spark: SparkSession, data_dir: str, deliveries: int | None = NUM_DELIVERIES
) -> DataFrame:
    """Return the run with the highest test F1 for each experiment and dataset version."""
    job = BestRuns(spark, scratch_folder(spark, "stream-best-run"))
    return replay(job, data_dir, deliveries)


class LiveConfusion(MergingJob):
    """Incrementally updates a confusion matrix as labels are confirmed, corrected and retracted.

    Each batch first stores its label changes. Each change then decrements the old label's cell
    and increments the new label's cell, so the counts never need a full recomputation.
    """

    reads = ("confirmations",)

    def __init__(
        self, spark: SparkSession, job_dir: str, measurements: DataFrame, forest: Forest
    ):
        super().__init__(spark, job_dir)
        self.measurements = measurements.select("measurement_id", *MEASURE_COLUMNS)
        self.forest = forest
        self.labels = KeyedTable(
            spark,
            f"{job_dir}/labels",
            f"{SCHEMAS['confirmations']}, previous_species string, prediction string",
            ["measurement_id"],
            keep_latest(*RECENCY_COLUMNS),
        )
        self.counts = KeyedTable(
            spark,
            f"{job_dir}/counts",
            "species string, prediction string, n_rows bigint",
            ["species", "prediction"],
            add_up,
        )

    def merge(self, batch: DataFrame, token: str) -> None:
        key = "measurement_id"
        prefilter = build_key_prefilter(batch, key)
        changes = label_changes(batch, prefilter(self.labels.read()))
        joined_df = changes.join(
            prefilter(self.measurements, exactly=True).dropDuplicates([key]), key
        )
        self.labels.upsert(with_prediction(joined_df, self.forest, MEASURES), token)

        deltas = F.array(
            build_struct(species=F.col("previous_species"), n_rows=-1),
            build_struct(species=F.col("species"), n_rows=1),
        )
        deltas_df = (
            self.labels.log.read_commit(token)
            .select("prediction", F.inline(deltas))
            .dropna()
        )
        self.counts.upsert(add_up(deltas_df, self.counts.key), token)

    def result(self) -> DataFrame:
        return self.counts.read().filter(F.col("n_rows") > 0)


def stream_live_confusion(
    spark: SparkSession, data_dir: str, deliveries: int | None = NUM_DELIVERIES
) -> DataFrame:
    """Return confusion counts for the latest model's predictions against the current labels."""
    _, forest = ModelRegistry(spark, data_dir).newest()
    measurements = load(spark, data_dir, "measurements")
    job = LiveConfusion(
        spark, scratch_folder(spark, "stream-confusion"), measurements, forest
    )
    return replay(job, data_dir, deliveries)


JOBS = (stream_best_run, stream_live_confusion)
