"""Jobs for uploaded training files: parsing, schema inference, validation and change detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions import csv_text
from coppice.functions.values import build_struct
from coppice.operators import csv_checks
from coppice.operators.csv_checks import (
    RECORDS_PER_PART,
    VALID,
    feature_positions,
    validate_files,
    extract_named_columns,
    parse_files,
)
from coppice.operators.ordered import previous, scan_in_order
from coppice.runtime import checkpoint, scratch_folder
from coppice.sources.catalog import (
    FILE_ID_COLUMN,
    FILE_TARGET_COLUMN,
    MEASURE_COLUMNS,
    MEASURES,
    load,
)
from coppice.sources.csv_folder import read_files, write_files
from coppice.sources.tables import write_and_read

# Number of subfolders to shard uploads across, so that tasks can list them in parallel.
UPLOAD_SHARDS = 256

# Maps training file headers to column names in the typed tables.
FILE_COLUMNS = {FILE_ID_COLUMN: "id_text", **MEASURES, FILE_TARGET_COLUMN: "species"}


def restore_uploads(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Write each upload to ``folder`` as ``<shard>/<file_id>.csv`` and return the file names."""
    uploads = load(spark, data_dir, "csv_files", spread=True)
    shard = F.pmod(F.xxhash64("file_id"), F.lit(UPLOAD_SHARDS))
    files = uploads.withColumn("name", F.format_string("%03d/%d.csv", shard, "file_id"))
    write_files(files, folder)
    return files.select("name")


def scan_csv_folder(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Load a folder of training files into ``output/rows``, matching columns by header name.

    Malformed files produce no rows and are written in full to ``output/quarantine``, in parts if large.
    """
    is_malformed = F.col("header").isNull()
    # Input is roughly balanced across tasks, so output files are well sized without repartitioning.
    contents = read_files(spark, folder, long_above=csv_checks.LONG_FILE_BYTES)
    parsed = parse_files(contents, "name", F.col("is_long")).drop("is_long")
    parts = checkpoint(
        parsed.withColumn("content", F.when(is_malformed, F.col("content")))
    )
    parts.filter(is_malformed).select("name", "part_no", "content").write.parquet(
        f"{output}/quarantine"
    )
    typed = extract_named_columns(parts, ["name"], FILE_COLUMNS).select(
        "name",
        "row_no",
        csv_text.as_integer(F.col("id_text")).alias("id"),
        *[csv_text.as_number(F.col(name)).alias(name) for name in MEASURE_COLUMNS],
        csv_text.as_text(F.col("species")).alias("species"),
    )
    return write_and_read(typed, f"{output}/rows")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed rows from all parseable uploads. Missing or invalid values become null."""
    work_dir = scratch_folder(spark, "csv-scan")
    restore_uploads(spark, data_dir, f"{work_dir}/uploads")
    rows = scan_csv_folder(spark, f"{work_dir}/uploads", work_dir)
    file_id = F.regexp_extract("name", r"/(.*)\.csv", 1).cast("bigint").alias("file_id")
    return rows.select(file_id, *rows.columns[1:])


def csv_schema_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type and missing value count for each column of each upload."""
    parsed = parse_files(load(spark, data_dir, "csv_files", spread=True), "file_id")
    cells = parsed.withColumn("cells", F.explode_outer("rows")).select(
        "file_id", "part_no", "cells", F.posexplode("header").alias("at", "column_name")
    )
    cell = F.get("cells", "at")
    is_data_row = F.col("cells").isNotNull()
    inferred_type = F.when(
        F.bool_or(is_data_row), csv_text.inferred_type(cell)
    ).otherwise("string")
    return (
        cells.filter(is_data_row | (F.col("part_no") == 0))
        .groupBy("file_id", (F.col("at") + 1).alias("column_no"), "column_name")
        .agg(
            F.count_if(is_data_row & csv_text.is_missing(cell)).alias("n_missing"),
            inferred_type.alias("inferred_type"),
        )
    )


def _load_validated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    uploads = load(spark, data_dir, "csv_files", spread=True)
    return validate_files(uploads, "file_id", FILE_ID_COLUMN, FILE_TARGET_COLUMN)


def csv_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's validation result: the first failed rule and the offending columns."""
    files = _load_validated_uploads(spark, data_dir).filter(F.col("part_no") == 0)
    return files.select("file_id", "verdict", "offenders", "n_rows")


def feature_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project valid uploads to an id, a feature vector in header order and a string label."""
    valid_df = (
        _load_validated_uploads(spark, data_dir)
        .filter(F.col("verdict") == VALID)
        .withColumn("positions", feature_positions(FILE_ID_COLUMN, FILE_TARGET_COLUMN))
        .withColumn(
            "feature_names", F.transform("positions", lambda pos: F.get("header", pos))
        )
    )
    rows = extract_named_columns(
        valid_df,
        ["file_id", "feature_names", "positions"],
        {FILE_ID_COLUMN: "id_text", FILE_TARGET_COLUMN: "label"},
    )
    features = F.transform("positions", lambda pos: F.get("cells", pos).cast("double"))
    return rows.select(
        "file_id",
        "row_no",
        "id_text",
        "feature_names",
        features.alias("features"),
        "label",
    )


def dataset_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count added and removed lines for each upload that replaced one of the same name and version.

    Runs on a dataset version are not comparable if its files changed. Each line counts as +1 in
    the new file and -1 in the old one, so the diff can be computed as a distributed sum.
    """
    uploads = load(spark, data_dir, "csv_files")
    replacements = scan_in_order(
        uploads.drop("content"),
        ["dataset_version", "file_name"],
        ["uploaded_at", "file_id"],
        previous_file_id=previous(F.col("file_id")),
    )
    replacements = checkpoint(
        replacements.dropna(subset=["previous_file_id"]).drop("uploaded_at")
    )
    file_pair = F.array(
        build_struct(file_id=F.col("file_id"), sign=1),
        build_struct(file_id=F.col("previous_file_id"), sign=-1),
    )
    blocks = csv_text.split_line_blocks(F.col("content"), RECORDS_PER_PART)
    line, net_count = F.col("line"), F.col("surplus")
    diff_counts = (
        replacements.select(F.col("file_id").alias("new_file_id"), F.inline(file_pair))
        .join(uploads.select("file_id", "content"), "file_id")
        .select(
            "new_file_id", "sign", F.posexplode_outer(blocks).alias("block_no", "block")
        )
        .repartition("new_file_id", "block_no")
        .withColumn("line", F.explode_outer(csv_text.split_lines(F.col("block"))))
        .groupBy("new_file_id", "line")
        .agg(F.sum(F.when(line.isNotNull(), F.col("sign"))).alias("surplus"))
        .groupBy(F.col("new_file_id").alias("file_id"))
        .agg(
            F.sum(F.greatest(net_count, F.lit(0))).alias("lines_added"),
            F.sum(F.greatest(-net_count, F.lit(0))).alias("lines_removed"),
        )
    )
    has_changes = F.col("lines_added") + F.col("lines_removed") > 0
    return replacements.join(diff_counts, "file_id").withColumn("changed", has_changes)


JOBS = (
    csv_scan,
    csv_schema_infer,
    csv_validate,
    feature_projection,
    dataset_change_audit,
)
