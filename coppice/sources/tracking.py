"""Tracking storage for experiments, run records, evaluation reports and serving endpoints."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions.run_fields import is_finished
from coppice.functions.times import timestamp_literal, utc_now
from coppice.operators.forest import Forest
from coppice.operators.metrics import confusion_arrays, nested_report
from coppice.operators.split import TEST
from coppice.runtime import checkpoint, create_local_dataframe, map_concurrently
from coppice.sources import files
from coppice.sources.catalog import SCHEMAS
from coppice.sources.models import ModelLimits, load_model
from coppice.sources.tables import COMMIT, KeyedTable, Table

_SCORE_FIELDS = "precision: double, recall: double, f1: double, support: bigint"
_REPORT_SCHEMA = f"""run_id string, classes array<struct<label: string, {_SCORE_FIELDS}>>, accuracy double,
    macro_avg struct<{_SCORE_FIELDS}>, weighted_avg struct<{_SCORE_FIELDS}>, shard int"""
_CONFUSION_SCHEMA = (
    "run_id string, labels array<string>, matrix array<array<bigint>>, shard int"
)
_ENDPOINTS_SCHEMA = (
    "endpoint_name string, run_id string, dataset_version string, validated_on date"
)


class RunStore:
    """Append-only experiment and run tables, plus the endpoint registry, under one root path."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.experiments = Table(spark, f"{root}/experiments", SCHEMAS["experiments"])
        self.runs = Table(spark, f"{root}/runs", SCHEMAS["runs"])
        self.endpoints = KeyedTable(
            spark, f"{root}/endpoints", _ENDPOINTS_SCHEMA, ["endpoint_name"]
        )

    def registry(self) -> DataFrame:
        """Return one row per experiment, keeping the earliest of any concurrent registrations."""
        entry = F.min_by(
            F.struct("experiment_id", "artifact_location", "created_at"), COMMIT
        )
        earliest_df = (
            self.experiments.history().groupBy("experiment").agg(entry.alias("entry"))
        )
        return earliest_df.select("experiment", "entry.*")

    def register(
        self, names_df: DataFrame, artifact_location: str | None = None
    ) -> None:
        """Register new ``experiment`` names, leaving existing experiments unchanged.

        IDs are hashes of the names, so no central counter is needed and concurrent jobs generate
        the same IDs. In the unlikely event of a collision, the names are rehashed with a new salt.
        """
        existing_df = self.experiments.read()
        requested_df = names_df.select("experiment").distinct()
        missing_df = checkpoint(
            requested_df.join(existing_df, "experiment", "left_anti")
        )
        if missing_df.isEmpty():
            return
        for attempt in itertools.count():
            new_id = F.shiftrightunsigned(F.xxhash64("experiment", F.lit(attempt)), 1)
            new_df = missing_df.withColumns(
                {
                    "experiment_id": new_id,
                    "artifact_location": F.lit(artifact_location).cast("string"),
                    "created_at": timestamp_literal(utc_now()),
                }
            )
            ids = new_df.select("experiment_id").union(
                existing_df.select("experiment_id").distinct()
            )
            if ids.groupBy("experiment_id").count().filter("count > 1").isEmpty():
                self.experiments.append(new_df)
                return

    def experiment(self, name: str, artifact_location: str | None = None) -> Experiment:
        """Get or create an experiment by name. An existing one keeps its artifact location."""
        entries = self.experiments.history().filter(F.col("experiment") == name)
        entry = entries.orderBy(COMMIT).first()
        if entry is None:
            names_df = create_local_dataframe(
                self.spark, [{"experiment": name}], "experiment string"
            )
            self.register(names_df, artifact_location)
        location = entry.artifact_location if entry else artifact_location
        artifact_root = files.absolute_path(
            self.spark, location or f"{self.root}/artifacts"
        )
        return Experiment(self, name, artifact_root)

    def append_runs(self, records: DataFrame) -> None:
        """Append records whose ``run_id`` is not already in the table.

        Files are clustered by experiment, so reads of one experiment can skip unrelated files.
        """
        new_df = records.join(self.runs.read().select("run_id"), "run_id", "left_anti")
        self.runs.append(
            new_df.hint("rebalance", "experiment").sortWithinPartitions("experiment")
        )

    def finished_runs(self, experiment: str | None = None) -> DataFrame:
        runs = self.runs.read().filter(is_finished())
        return (
            runs
            if experiment is None
            else runs.filter(F.col("experiment") == experiment)
        )

    def load_model(self, run_id: str, limits: ModelLimits = ModelLimits()) -> Forest:
        run = (
            self.finished_runs()
            .filter(F.col("run_id") == run_id)
            .select("model_path")
            .first()
        )
        if run is None:
            raise LookupError(f"There is no finished run {run_id!r}.")
        if run.model_path is None:
            raise FileNotFoundError(f"Run {run_id!r} stored no model.")
        return load_model(self.spark, run.model_path, limits)

    def record_endpoints(self, endpoints_df: DataFrame) -> None:
        """Upsert the ``run_id`` and ``dataset_version`` each endpoint serves as of today (UTC)."""
        self.endpoints.upsert(
            endpoints_df.withColumn("validated_on", F.lit(utc_now().date()))
        )


@dataclass(frozen=True)
class Experiment:
    store: RunStore
    name: str
    artifact_root: str


class EvaluationStore:
    """Test reports (JSON Lines) and confusion matrices (Parquet), one record per run.

    Partitioning by run would create millions of small files. Runs are instead hash-partitioned
    by ID into ``shards`` directories, so fetching one run reads only its shard.
    """

    def __init__(self, spark: SparkSession, path: str, shards: int = 8):
        self.spark = spark
        self.shards = shards
        self.reports = Table(spark, f"{path}/report", _REPORT_SCHEMA, "shard", "json")
        self.confusions = Table(spark, f"{path}/confusion", _CONFUSION_SCHEMA, "shard")

    def _shard(self, run_id: Column) -> Column:
        return F.pmod(F.hash(run_id), F.lit(self.shards))

    def add(self, pair_counts: DataFrame) -> None:
        """Store evaluations of new runs from label/prediction counts by ``run_id`` and ``split``."""

        def append_new_runs(task: tuple[Table, DataFrame]) -> None:
            table, records = task
            new_df = records.join(table.read().select("run_id"), "run_id", "left_anti")
            table.append(new_df.withColumn("shard", self._shard(F.col("run_id"))))

        reports = nested_report(pair_counts.filter(F.col("split") == TEST), ["run_id"])
        matrices = confusion_arrays(pair_counts, ["run_id"])
        map_concurrently(
            self.spark,
            append_new_runs,
            [(self.reports, reports), (self.confusions, matrices)],
        )

    def fetch(self, run_id: str) -> tuple[dict | None, dict | None]:
        """Return a run's report and confusion matrix, with None for either if it is missing."""
        run_filter = (F.col("shard") == self._shard(F.lit(run_id))) & (
            F.col("run_id") == run_id
        )
        rows = [
            table.read().filter(run_filter).drop("shard").first()
            for table in (self.reports, self.confusions)
        ]
        report, confusion_matrix = (row and row.asDict(recursive=True) for row in rows)
        return report, confusion_matrix
