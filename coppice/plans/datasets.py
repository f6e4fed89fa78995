"""Pre-training validation, profiling and train/test split jobs for labelled dataset versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coppice.operators.ordered import take_first_n_per_group, group_sum
from coppice.operators.quantiles import quantile, value_ranks
from coppice.operators.reshape import unpivot_finite_values
from coppice.operators.split import (
    validate_test_size,
    with_class_quotas,
    class_sizes,
    is_splittable,
    with_split,
)
from coppice.operators.validation import (
    feature_columns,
    missing_value_profile,
    validation_report,
)
from coppice.runtime import checkpoint, scratch_folder
from coppice.sources.catalog import MEASURE_COLUMNS, load, table_path
from coppice.sources.tables import write_and_read

ID = "specimen_id"
TARGET = "species"
VERSION = "dataset_version"


def _load_raw_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load specimens with their on-disk schema, for jobs that report on that schema."""
    return spark.read.parquet(table_path(data_dir, "specimens"))


def _load_labelled_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "specimens", distinct=True).filter(
        F.col(TARGET).isNotNull()
    )


def validate_dataset(
    spark: SparkSession, data_dir: str, id_col: str = ID, target_col: str = TARGET
) -> DataFrame:
    """Evaluate the six pre-training validation rules for each dataset version."""
    return validation_report(
        _load_raw_specimens(spark, data_dir), id_col, target_col, [VERSION]
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and NaNs per column and dataset version."""
    return missing_value_profile(load(spark, data_dir, "specimens"), [VERSION])


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts, feature columns and sorted class labels of each dataset version."""
    specimens = _load_raw_specimens(spark, data_dir)
    features = F.lit(feature_columns(specimens, ID, TARGET, VERSION)).cast(
        "array<string>"
    )
    return (
        specimens.groupBy(VERSION, ID, TARGET)
        .count()
        .groupBy(VERSION)
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_ids"),
            features.alias("feature_columns"),
            F.sort_array(F.collect_set(TARGET)).alias("labels"),
        )
        .withColumn("class_count", F.size("labels").cast("bigint"))
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's sorted index, row count and proportion per dataset version."""
    labelled = load(spark, data_dir, "specimens").filter(F.col(TARGET).isNotNull())
    version_window = Window.partitionBy(VERSION)
    return class_sizes(labelled, TARGET, [VERSION]).select(
        VERSION,
        F.col("label").alias(TARGET),
        (F.row_number().over(version_window.orderBy("label")) - 1).alias("label_index"),
        "n_rows",
        (F.col("n_rows") / F.sum("n_rows").over(version_window)).alias("share"),
    )


def head_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` rows of each dataset version, ordered by ID."""
    preview = take_first_n_per_group(
        load(spark, data_dir, "specimens"), [VERSION], [ID], count
    )
    return preview.select(VERSION, "row_no", ID, *MEASURE_COLUMNS, TARGET)


def feature_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, mean, standard deviation and exact quartiles per feature and class."""
    group_cols = [TARGET, "feature"]
    values = unpivot_finite_values(
        _load_labelled_specimens(spark, data_dir), [TARGET], MEASURE_COLUMNS
    )
    value, weight = F.col("value"), F.col("n_equal")
    ranked = value_ranks(values, group_cols, value, total=group_sum(value * weight))
    mean = F.col("total") / F.col("n_values")
    sum_squares = F.when(
        F.min(value) < F.max(value), F.sum(weight * (value - mean) ** 2)
    ).otherwise(0)
    return ranked.groupBy(*group_cols).agg(
        F.sum(weight).alias("n_values"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.max(mean).alias("mean_value"),
        F.sqrt(F.try_divide(sum_squares, F.sum(weight) - 1)).alias("stddev_value"),
        *[quantile(quartile / 4).alias(f"q{quartile}") for quartile in (1, 2, 3)],
    )


def split_table(
    df: DataFrame,
    id_col: str,
    target_col: str,
    output: str,
    test_size: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Write a stratified train/test split to ``output/sides``.

    Single-row classes cannot appear in both splits and are listed in ``output/single_row_classes``.
    """
    validate_test_size(test_size)
    df = checkpoint(df)
    single_row_classes = class_sizes(df, target_col).filter(F.col("n_rows") == 1)
    single_row_classes.select("label").write.parquet(f"{output}/single_row_classes")
    splits = with_split(df, [id_col], target_col, test_size, seed)
    return write_and_read(splits, f"{output}/sides", partition_by="split")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled specimens to train or test using a deterministic, stratified 80/20 split."""
    splits = split_table(
        _load_labelled_specimens(spark, data_dir),
        ID,
        TARGET,
        scratch_folder(spark, "split"),
    )
    return splits.select(ID, TARGET, "split")


def split_summary(
    spark: SparkSession, data_dir: str, test_size: float = 0.2
) -> DataFrame:
    """Return each dataset version's expected split sizes and whether it can be stratified."""
    sizes = class_sizes(_load_labelled_specimens(spark, data_dir), TARGET, [VERSION])
    sizes_by_label = F.sort_array(
        F.collect_list(F.struct("label", "n_train", "n_test"))
    )
    return (
        with_class_quotas(sizes, test_size, [VERSION])
        .groupBy(VERSION)
        .agg(
            F.sum("n_train").alias("train_rows"),
            F.sum("n_test").alias("test_rows"),
            F.count("*").alias("class_count"),
            sizes_by_label["label"].alias("labels"),
            sizes_by_label["n_train"].alias("train_by_class"),
            sizes_by_label["n_test"].alias("test_by_class"),
            is_splittable().alias("splittable"),
        )
    )


JOBS = (
    validate_dataset,
    null_profile,
    dataset_summary,
    class_distribution,
    head_rows,
    feature_distribution,
    stratified_split,
    split_summary,
)
