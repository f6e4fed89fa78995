"""Pre-training validation rules and missing-value profiling for labelled datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

from coppice.functions.values import column, names_where, build_struct

# Validation rules in evaluation order, mapped to the exception type and message raised on failure.
RULES = {
    "required_columns": (ValueError, "Required columns are absent"),
    "not_empty": (ValueError, "The table has no rows"),
    "no_missing": (ValueError, "Columns hold missing values"),
    "two_classes": (ValueError, "The target has fewer than two classes"),
    "has_features": (ValueError, "The table has no feature column"),
    "numeric_features": (TypeError, "Feature columns are not numeric"),
}


def build_rule_error(
    rule: str, invalid_cols: Sequence[str], context: str = ""
) -> Exception:
    error_type, message = RULES[rule]
    return error_type(
        message + (f": {list(invalid_cols)}" if invalid_cols else "") + context + "."
    )


def require_new_column(df: DataFrame, name: str) -> None:
    """Raise if the column exists (case-insensitive), since Spark would silently overwrite it."""
    if name.lower() in map(str.lower, df.columns):
        raise ValueError(f"The input already has a column {name!r}.")


def feature_columns(df: DataFrame, *excluded: str) -> list[str]:
    """Return the column names not in ``excluded`` (case-sensitive), in schema order."""
    return [name for name in df.columns if name not in excluded]


def project_features(df: DataFrame, id_col: str, target_col: str) -> DataFrame:
    """Select the ID, the features in schema order, and the target cast to string."""
    features = map(column, feature_columns(df, id_col, target_col))
    return df.select(column(id_col), *features, column(target_col).cast("string"))


def _is_nan(field: StructField) -> Column:
    is_float = isinstance(field.dataType, (FloatType, DoubleType))
    return F.isnan(column(field.name)) if is_float else F.lit(False)


def missing_value_profile(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count nulls and NaNs per column and group in a single pass."""
    counts = [
        build_struct(
            column_name=field.name,
            n_rows=F.count("*"),
            n_null=F.count_if(column(field.name).isNull()),
            n_nan=F.count_if(_is_nan(field)),
        )
        for field in df.schema
        if field.name not in group_cols
    ]
    profile = df.groupBy(*group_cols).agg(F.array(*counts).alias("columns"))
    return profile.select(*group_cols, F.inline("columns")).withColumn(
        "has_missing", F.col("n_null") + F.col("n_nan") > 0
    )


def _compute_validation_stats(
    df: DataFrame, target_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return each group's non-empty flag, class count and columns with missing values."""
    label = F.lit(None).cast("string")
    if target_col in df.columns:
        label = F.when(~_is_nan(df.schema[target_col]), column(target_col))
    missing_flags = [
        F.bool_or(column(field.name).isNull() | _is_nan(field)) for field in df.schema
    ]
    per_class = df.groupBy(*group_cols, label.alias("_label")).agg(
        F.array(*missing_flags).cast("array<boolean>").alias("_gaps")
    )
    missing_by_column = {
        name: F.bool_or(F.col("_gaps")[i]) for i, name in enumerate(df.columns)
    }
    return per_class.groupBy(*group_cols).agg(
        (F.count("*") > 0).alias("has_rows"),
        F.count("_label").alias("class_count"),
        names_where(missing_by_column).alias("incomplete"),
    )


def validation_report(
    df: DataFrame, id_col: str, target_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one validation result per rule and group, including the offending columns."""
    features = feature_columns(df, id_col, target_col, *group_cols)
    missing_cols = sorted({id_col, target_col} - set(df.columns))
    non_numeric_cols = [
        name
        for name in features
        if not isinstance(df.schema[name].dataType, NumericType)
    ]
    checks = {
        "required_columns": (not missing_cols, missing_cols),
        "not_empty": (F.col("has_rows"), []),
        "no_missing": (F.size("incomplete") == 0, F.col("incomplete")),
        "two_classes": (F.col("class_count") >= 2, []),
        "has_features": (bool(features), []),
        "numeric_features": (not non_numeric_cols, non_numeric_cols),
    }
    results = F.array(
        *[
            build_struct(
                rule_no=rule_no,
                rule_name=rule,
                passed=passed,
                offenders=F.lit(invalid_cols).cast("array<string>"),
            )
            for rule_no, (rule, (passed, invalid_cols)) in enumerate(checks.items(), 1)
        ]
    )
    first_failed = F.array_position(results["passed"], False).alias("first_failed")
    return (
        _compute_validation_stats(df, target_col, group_cols)
        .select(*group_cols, F.inline(results), first_failed)
        .withColumn("first_failure", F.col("rule_no") == F.col("first_failed"))
        .drop("first_failed")
    )


def validate(
    df: DataFrame, id_col: str, target_col: str, group_cols: Sequence[str] = ()
) -> None:
    """Raise an error for the first failed validation rule, listing the offending columns."""
    missing_cols = sorted({id_col, target_col} - set(df.columns))
    if missing_cols:
        raise build_rule_error("required_columns", missing_cols)
    if group_cols and df.isEmpty():
        raise build_rule_error("not_empty", [])
    report = validation_report(df, id_col, target_col, group_cols)
    failure = report.filter("first_failure").orderBy("rule_no", *group_cols).first()
    if failure:
        context = "".join(f" in {name} {failure[name]!r}" for name in group_cols)
        raise build_rule_error(failure.rule_name, failure.offenders, context)
