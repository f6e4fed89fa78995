"""Validate and train on CSV datasets with any number of columns.

An invalid dataset is rejected entirely; rows are never dropped or repaired.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from coppice.functions import csv_text
from coppice.functions.values import deduplicate_names, first_matching_case, is_finite
from coppice.operators.csv_checks import feature_positions, build_validation_error
from coppice.operators.fitting import ColumnRoles
from coppice.operators.joins import broadcast_if_small
from coppice.operators.split import with_class_quotas, class_sizes, is_splittable
from coppice.plans import trainer
from coppice.plans.trainer import Run, RunSettings
from coppice.runtime import (
    checkpoint,
    checkpoint_and_count,
    collect_bounded,
    create_local_dataframe,
    map_concurrently,
    scratch_folder,
)
from coppice.sources.catalog import FILE_ID_COLUMN, FILE_TARGET_COLUMN, load
from coppice.sources.csv_folder import write_files
from coppice.sources.csv_table import ROW_POSITION_COLUMNS, CsvTables
from coppice.sources.tracking import RunStore

TRAINED = "trained"


def _profile_columns(rows: DataFrame) -> DataFrame:
    """Return a map from column index to column statistics for each table."""
    cell = F.col("cell")
    stats = F.struct(
        F.count_if(~csv_text.is_missing(cell)).alias("n_present"),
        F.every(csv_text.is_number(cell)).alias("numeric"),
        F.every(is_finite(csv_text.as_number(cell))).alias("finite"),
    )
    cells = rows.select("table", F.posexplode("cells").alias("at", "cell"))
    column_stats = cells.groupBy("table", "at").agg(stats.alias("facts"))
    stats_by_index = F.map_from_entries(F.collect_list(F.struct("at", "facts")))
    return column_stats.groupBy("table").agg(stats_by_index.alias("facts"))


def validate_tables(
    tables: CsvTables, id_col: str, target_col: str, test_size: float
) -> DataFrame:
    """Validate all tables together and return one result row per table.

    ``outcome`` is the first failed rule, or ``TRAINED`` if all pass, and ``offenders`` lists the
    columns that fail it. ``features`` and ``target`` are indices into ``header``.
    """
    header = F.col("header")
    shapes, n_tables = checkpoint_and_count(
        tables.shapes().withColumns(
            {
                "features": feature_positions(id_col, target_col),
                "target": csv_text.find_column_index(header, target_col),
            }
        )
    )
    targets = broadcast_if_small(shapes.select("table", "target"), n_tables)
    labels = (
        tables.rows()
        .join(targets, "table")
        .withColumn("label", F.get("cells", "target"))
    )
    class_quotas = with_class_quotas(
        class_sizes(labels, "label", ["table"]), test_size, ["table"]
    )
    split_stats = class_quotas.groupBy("table").agg(
        F.count("*").alias("n_classes"), is_splittable().alias("splittable")
    )

    def find_invalid_columns(
        indices: Column | str, stat: str, expected: Column | bool
    ) -> Column:
        invalid_indices = F.filter(
            indices, lambda idx: ~F.col("facts")[idx][stat].eqNullSafe(expected)
        )
        return F.transform(invalid_indices, lambda idx: F.get(header, idx))

    all_indices = F.transform(header, lambda _, idx: idx)
    violations = {
        "missing_columns": F.array_except(F.lit(sorted([id_col, target_col])), header),
        "missing_values": find_invalid_columns(
            all_indices, "n_present", F.col("n_rows")
        ),
        "non_numeric": find_invalid_columns("features", "numeric", True),
    }
    rules = {
        "malformed": F.col("malformed").isNotNull(),
        "headers_differ": F.col("headers_differ"),
        "missing_columns": F.size(violations["missing_columns"]) > 0,
        "no_rows": F.col("n_rows") == 0,
        "missing_values": F.size(violations["missing_values"]) > 0,
        "one_class": F.col("n_classes") < 2,
        "no_features": F.size("features") == 0,
        "non_numeric": F.size(violations["non_numeric"]) > 0,
        "cannot_split": ~F.col("splittable"),
        "infinite_values": F.size(find_invalid_columns("features", "finite", True)) > 0,
    }
    violation_cases = [
        F.when(F.col("outcome") == rule, cols) for rule, cols in violations.items()
    ]
    return (
        shapes.join(_profile_columns(tables.rows()), "table", "left")
        .join(split_stats, "table", "left")
        .withColumn("outcome", first_matching_case(rules, TRAINED))
        .withColumn("offenders", F.coalesce(*violation_cases, F.array()))
        .select(
            "table", "outcome", "offenders", "malformed", "header", "features", "target"
        )
    )


def _train_table(
    tables: CsvTables, validation: Row, store: RunStore, settings: RunSettings
) -> Run:
    """Train on one validated table.

    Duplicate feature names are numbered in the model signature from the second occurrence on.
    """
    feature_cols = [f"feature_{idx}" for idx in validation.features]
    feature_exprs = [F.get("cells", idx).cast("double") for idx in validation.features]
    table_rows = tables.rows().filter(F.col("table") == validation.table)
    rows = table_rows.select(
        *ROW_POSITION_COLUMNS, F.get("cells", validation.target), *feature_exprs
    )
    signature = deduplicate_names(
        (validation.header[idx] for idx in validation.features), fold=str
    )
    roles = ColumnRoles(
        ROW_POSITION_COLUMNS, "label", dict(zip(signature, feature_cols))
    )
    return trainer.train(
        rows.toDF(*ROW_POSITION_COLUMNS, "label", *feature_cols), roles, store, settings
    )


def train_on_csv(
    path: str,
    id_col: str,
    target_col: str,
    store: RunStore,
    settings: RunSettings = RunSettings(),
) -> Run:
    """Run training on the CSV file at ``path``, or on all files under it as one table.

    Every column except the first id and first target column is a feature. If validation fails,
    raise an error naming the failed rule and invalid columns, without creating a run or model.
    """
    tables = CsvTables.read(store.spark, path, F.lit("whole"))
    validation = validate_tables(tables, id_col, target_col, settings.test_size).first()
    if validation is None:
        raise FileNotFoundError(f"There is no file at '{path}'.")
    if validation.outcome != TRAINED:
        error_details = (
            [validation.malformed] if validation.malformed else validation.offenders
        )
        raise build_validation_error(validation.outcome, error_details, f"'{path}'")
    return _train_table(tables, validation, store, settings)


def _safe_file_name(name: str, unique_suffix: Column) -> Column:
    """Build a portable file name by sanitizing and truncating ``name`` and appending a suffix."""
    return F.concat_ws(
        ".", F.left(F.regexp_replace(name, r"[^\w.]", "_"), F.lit(100)), unique_suffix
    )


def train_strictly(
    spark: SparkSession, data_dir: str, max_datasets: int = 10_000
) -> DataFrame:
    """Train on each CSV dataset and report its sizes and test metrics, or the rule it failed."""
    scratch_dir = scratch_folder(spark, "train-strictly")
    store = RunStore(spark, f"{scratch_dir}/store")
    dataset_files = load(spark, data_dir, "dataset_files", spread=True).withColumn(
        "table", _safe_file_name("dataset_version", F.md5("dataset_version"))
    )
    relative_path = F.concat_ws(
        "/", "table", _safe_file_name("file_name", F.col("dataset_file_id"))
    )
    write_files(
        dataset_files.withColumn("name", relative_path), f"{scratch_dir}/datasets"
    )

    tables = CsvTables.read(
        spark, f"{scratch_dir}/datasets", F.substring_index("name", "/", 1)
    )
    versions = dataset_files.select("table", "dataset_version").distinct()
    settings = RunSettings()
    outcomes = validate_tables(
        tables, FILE_ID_COLUMN, FILE_TARGET_COLUMN, settings.test_size
    )
    validation_results = checkpoint(outcomes.join(versions, "table"))

    def train_dataset(dataset: Row) -> dict:
        run_settings = replace(settings, dataset_version=dataset.dataset_version)
        summary = _train_table(tables, dataset, store, run_settings).evaluation.summary
        features = [dataset.header[idx] for idx in dataset.features]
        return {
            "dataset_version": dataset.dataset_version,
            "feature_columns": features,
            **summary,
        }

    valid_datasets = validation_results.filter(F.col("outcome") == TRAINED)
    datasets = collect_bounded(
        valid_datasets, max_datasets, "datasets to train (max_datasets)"
    )
    results = create_local_dataframe(
        spark,
        map_concurrently(spark, train_dataset, datasets),
        """dataset_version string, feature_columns array<string>, class_count bigint,
        train_rows bigint, test_rows bigint, test_accuracy double, test_f1_weighted double""",
    )
    validation_report = validation_results.select(
        "dataset_version", "outcome", "offenders"
    )
    return validation_report.join(results, "dataset_version", "left")


JOBS = (train_strictly,)
