"""Validate training files on arrival and keep the latest accepted upload of each file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.operators.csv_checks import VALID, validate_files, extract_named_columns
from coppice.operators.joins import salted_lookup_join
from coppice.plans.uploads import FILE_COLUMNS
from coppice.runtime import run_concurrently, scratch_folder
from coppice.sources.catalog import (
    FILE_ID_COLUMN,
    FILE_TARGET_COLUMN,
    MEASURE_COLUMNS,
    MEASURE_FIELDS,
    MEASURES,
    SCHEMAS,
)
from coppice.sources.tables import KeyedTable, Table, keep_latest
from coppice.streaming.job import NUM_DELIVERIES, MergingJob, replay

FILE_KEYS = ["dataset_version", "file_name"]


class UploadIngest(MergingJob):
    """Stores accepted uploads in ``rows`` and tracks each file's latest upload in ``current``.

    Rows are written before ``current`` references them, so an upload replaces its predecessor
    atomically. Superseded rows are filtered out on read and permanently dropped on compaction.
    """

    reads = ("csv_files",)

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.rows = Table(
            spark,
            f"{job_dir}/rows",
            f"""file_id bigint, row_no bigint, dataset_version string, file_name string,
            id_text string, {MEASURE_FIELDS}, species string""",
        )
        self.current = KeyedTable(
            spark,
            f"{job_dir}/current",
            "dataset_version string, file_name string, uploaded_at timestamp_ntz, file_id bigint",
            FILE_KEYS,
            keep_latest("uploaded_at", "file_id"),
        )
        error_fields = "part_no int, verdict string, offenders array<string>"
        self.quarantine = Table(
            spark, f"{job_dir}/quarantine", f"{SCHEMAS['csv_files']}, {error_fields}"
        )

    def prepare(self, batch: DataFrame) -> DataFrame:
        validated_df = validate_files(
            batch, "file_id", FILE_ID_COLUMN, FILE_TARGET_COLUMN, list(MEASURES)
        )
        return validated_df.withColumn(
            "content", F.when(F.col("verdict") != VALID, F.col("content"))
        )

    def merge(self, batch: DataFrame, token: str) -> None:
        is_valid = F.col("verdict") == VALID
        valid_df = extract_named_columns(
            batch.filter(is_valid), ["file_id", *FILE_KEYS], FILE_COLUMNS
        ).withColumns({name: F.col(name).cast("double") for name in MEASURE_COLUMNS})
        run_concurrently(
            self.spark,
            lambda: self.quarantine.append(batch.filter(~is_valid), token),
            lambda: self.rows.append(valid_df, token),
        )
        self.current.upsert(batch.filter(is_valid & (F.col("part_no") == 0)), token)
        self.rows.compact(self._still_current)

    def _still_current(self, df: DataFrame) -> DataFrame:
        current_df = self.current.read()
        return salted_lookup_join(
            df, current_df, ["file_id"], "left_semi", row_id=["file_id", "row_no"]
        )

    def result(self) -> DataFrame:
        return self._still_current(self.rows.read())


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, deliveries: int | None = NUM_DELIVERIES
) -> DataFrame:
    """Return the rows of each file's latest accepted upload, ignoring rejected uploads."""
    job = UploadIngest(spark, scratch_folder(spark, "stream-ingest"))
    return replay(job, data_dir, deliveries)


JOBS = (stream_csv_ingest,)
