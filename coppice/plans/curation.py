"""Dataset curation jobs: publish cleaned releases and merge confirmed labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions.values import (
    any_infinite,
    any_missing,
    first_matching_case,
    build_struct,
)
from coppice.operators.joins import salted_lookup_join, build_key_prefilter
from coppice.operators.labels import RECENCY_COLUMNS, label_changes
from coppice.runtime import checkpoint, scratch_folder
from coppice.sources.catalog import (
    FILE_ID_COLUMN,
    FILE_TARGET_COLUMN,
    MEASURE_COLUMNS,
    MEASURE_FIELDS,
    MEASURES,
    SCHEMAS,
    load,
)
from coppice.sources.csv_folder import CSV_DIALECT
from coppice.sources.tables import KeyedTable, Table, keep_latest

RELEASE_SUFFIX = "-clean"
REASONS_LEFT_OUT = ("repeated", "no_species", "missing_measure", "infinite_measure")

_RELEASE_COLUMNS = {
    FILE_ID_COLUMN: "specimen_id",
    **MEASURES,
    FILE_TARGET_COLUMN: "species",
}


def _safe_folder_name(version: Column) -> Column:
    """Return the version if it is filesystem-safe, otherwise sanitize it and append its hash."""
    sanitized = F.left(F.regexp_replace(version, "[^A-Za-z0-9.-]+", "_"), F.lit(100))
    return F.when(version.rlike(r"\A[a-z0-9.-]{1,100}\z"), version).otherwise(
        F.concat_ws("_", sanitized, F.md5(version))
    )


def _with_rejection_reason(specimens: DataFrame) -> DataFrame:
    """Tag each distinct row with a ``reason`` and count its duplicates in one additional row."""
    reason = first_matching_case(
        {
            "no_species": F.col("species").isNull(),
            "missing_measure": any_missing(MEASURE_COLUMNS),
            "infinite_measure": any_infinite(MEASURE_COLUMNS),
        },
        otherwise="kept",
    )
    reason_counts = F.array(
        build_struct(reason=reason, n_rows=1),
        build_struct(reason="repeated", n_rows=F.col("count") - 1),
    )
    return (
        specimens.groupBy(specimens.columns)
        .count()
        .select(*specimens.columns, F.inline(reason_counts))
        .filter(F.col("n_rows") > 0)
        .withColumn(
            "released_version", F.concat("dataset_version", F.lit(RELEASE_SUFFIX))
        )
        .withColumn("release", _safe_folder_name(F.col("released_version")))
    )


class DatasetRelease:
    """Training files partitioned by released version, with a quarantine table for rejected rows."""

    def __init__(self, spark: SparkSession, path: str):
        csv_schema = ", ".join(f"{name} string" for name in _RELEASE_COLUMNS)
        self.files = Table(
            spark,
            f"{path}/files",
            f"{csv_schema}, release string",
            partition_by="release",
            file_format="csv",
            options=CSV_DIALECT | {"multiLine": "true", "lineSep": "\n"},
        )
        self.quarantine = Table(
            spark,
            f"{path}/quarantine",
            f"{SCHEMAS['specimens']}, reason string, n_rows bigint",
        )

    def publish(self, specimens: DataFrame) -> DataFrame:
        """Overwrite the release with valid specimens as is and return reconciliation counts."""
        classified = checkpoint(_with_rejection_reason(specimens))
        is_valid = F.col("reason") == "kept"
        output_cols = [
            F.col(column).alias(name) for name, column in _RELEASE_COLUMNS.items()
        ]
        self.quarantine.replace(classified.filter(~is_valid))
        self.files.replace(classified.filter(is_valid).select(*output_cols, "release"))

        def count_rejected(reason: str) -> Column:
            return F.zeroifnull(
                F.sum(F.when(F.col("reason") == reason, F.col("n_rows")))
            )

        summary = classified.groupBy(
            "dataset_version", "released_version", "release"
        ).agg(
            F.sum("n_rows").alias("n_input"),
            *[
                count_rejected(reason).alias(f"n_{reason}")
                for reason in REASONS_LEFT_OUT
            ],
            F.count_distinct(F.when(is_valid, F.col("species"))).alias("class_count"),
        )
        written_counts = self.files.read().groupBy("release").count()
        return summary.join(written_counts, "release", "left").select(
            *summary.drop("release", "class_count").columns,
            F.zeroifnull("count").alias("n_kept"),
            "class_count",
            (F.col("class_count") >= 2).alias("trainable"),
        )


def dataset_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a cleaned copy of each dataset version and return kept and rejected row counts."""
    release = DatasetRelease(spark, scratch_folder(spark, "release"))
    return release.publish(load(spark, data_dir, "specimens"))


class LabelledMeasurements:
    """Measurements with their current confirmed label.

    Merges are idempotent and order-independent. A withdrawal is stored as a tombstone (a row with
    a null label), which prevents an older confirmation from restoring the label.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"""measurement_id bigint, {MEASURE_FIELDS}, species string,
            confirmation_id bigint, confirmed_at timestamp_ntz"""
        self.table = KeyedTable(
            spark,
            f"{path}/labelled",
            schema,
            ["measurement_id"],
            keep_latest(*RECENCY_COLUMNS),
        )
        self.quarantine = KeyedTable(
            spark, f"{path}/quarantine", SCHEMAS["confirmations"], ["confirmation_id"]
        )

    def merge(self, confirmations: DataFrame, measurements: DataFrame) -> None:
        """Upsert labels and withdrawals, quarantining those with no matching measurement."""
        join_key = "measurement_id"
        prefilter = build_key_prefilter(confirmations, join_key)
        confirmed = prefilter(
            measurements.select(join_key, *MEASURE_COLUMNS), exactly=True
        )
        lookup = checkpoint(confirmed.dropDuplicates([join_key]))
        unmatched = salted_lookup_join(
            confirmations.distinct(),
            lookup,
            [join_key],
            "left_anti",
            row_id=["confirmation_id"],
        )
        self.quarantine.upsert(unmatched)
        changes = label_changes(confirmations, prefilter(self.table.read()))
        self.table.upsert(changes.join(lookup, join_key))

    def read(self) -> DataFrame:
        return self.table.read().filter(F.col("species").isNotNull())


def confirmed_label_merge(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Merge confirmations in hash-based batches (not time order); return labelled measurements."""
    labelled = LabelledMeasurements(spark, scratch_folder(spark, "labels"))
    confirmations = load(spark, data_dir, "confirmations")
    measurements = load(spark, data_dir, "measurements")
    batch_no = F.pmod(F.xxhash64("confirmation_id"), F.lit(batches))
    for batch in range(batches):
        labelled.merge(confirmations.filter(batch_no == batch), measurements)
    return labelled.read()


JOBS = (dataset_release, confirmed_label_merge)
