"""Score tables with a forest. Only the feature columns leave the JVM, and no row is shuffled.

``columns`` maps feature names in the model signature to table columns, where the two differ.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from coppice.functions.values import (
    column,
    finite_or_null,
    is_finite,
    names_where,
    build_struct,
)
from coppice.operators.forest import Forest, argmax_class
from coppice.operators.validation import require_new_column

ColumnMap = Mapping[str, str] | None

# Above this many feature-bin combinations (cells), few rows are likely to share a cell.
MAX_CELLS = 2_000_000


def signature_inputs(
    rows: DataFrame, signature: Sequence[str], columns: ColumnMap = None
) -> list[Column]:
    """Return the signature columns in order, as doubles. Raise if any is missing or non-numeric."""
    names = [(columns or {}).get(name, name) for name in signature]
    missing = [name for name in names if name not in rows.columns]
    if missing:
        raise ValueError(
            f"The table lacks columns of the model's signature: {missing}."
        )
    non_numeric = [
        name
        for name in names
        if not isinstance(rows.schema[name].dataType, NumericType)
    ]
    if non_numeric:
        raise TypeError(f"The model's signature needs numbers in: {non_numeric}.")
    return [column(name).cast("double") for name in names]


def conform_to_signature(
    rows: DataFrame, signature: Sequence[str], columns: ColumnMap = None
) -> Column:
    """Build ``struct<features, bad_columns>`` with the row's values in signature order.

    If any value is null or non-finite, ``features`` is null and ``bad_columns`` lists their names.
    """
    inputs = signature_inputs(rows, signature, columns)
    invalid_cols = names_where(
        {name: ~is_finite(value) for name, value in zip(signature, inputs)}
    )
    return build_struct(
        features=F.when(F.size(invalid_cols) == 0, F.array(*inputs)),
        bad_columns=invalid_cols,
    )


def _to_feature_matrix(features: Sequence[pa.Array]) -> np.ndarray:
    return np.column_stack(
        [feature.to_numpy(zero_copy_only=False) for feature in features]
    )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _predict_labels(forest: Forest, values: np.ndarray) -> np.ndarray:
    is_scorable = np.isfinite(values).all(axis=1)
    labels = np.full(len(is_scorable), None, dtype=object)
    labels[is_scorable] = forest.predict(values[is_scorable])
    return labels


def predicted_label(forest: Forest, inputs: Sequence[Column]) -> Column:
    """Predict the label from ``signature_inputs``; null if any input is not finite."""

    @F.arrow_udf("string")
    def forest_label(*features: pa.Array) -> pa.Array:
        return pa.array(
            _predict_labels(forest, _to_feature_matrix(features)), pa.string()
        )

    return forest_label(*inputs)


def with_prediction(
    rows: DataFrame,
    forest: Forest,
    columns: ColumnMap = None,
    prediction_col: str = "prediction",
) -> DataFrame:
    """Append the predicted label to every row of a batch or streaming DataFrame."""
    require_new_column(rows, prediction_col)
    inputs = signature_inputs(rows, forest.signature, columns)
    return rows.withColumn(prediction_col, predicted_label(forest, inputs))


def prediction_counts(
    rows: DataFrame, forest: Forest, columns: ColumnMap = None, **by: Column
) -> DataFrame:
    """Return ``n_rows`` for each ``prediction`` within the groups defined by ``by``.

    When features are binned at the forest's split thresholds, rows with the same bins take the
    same path through every tree. Unless there are more than ``MAX_CELLS`` bin combinations, rows
    are pre-aggregated and each combination is scored once per group.
    """
    inputs = signature_inputs(rows, forest.signature, columns)
    thresholds = forest.thresholds()
    value_cols, bin_cols = (
        [f"_{prefix}_{i}" for i in range(len(inputs))] for prefix in ("value", "bin")
    )
    # Adding zero normalizes -0.0 to 0.0; Bucketizer would otherwise place it below 0.0.
    counts_df = rows.select(
        *[key.alias(name) for name, key in by.items()],
        *[
            finite_or_null(value + 0.0).alias(name)
            for name, value in zip(value_cols, inputs)
        ],
        F.lit(1).alias("n_rows"),
    )
    n_rows = F.sum("n_rows").alias("n_rows")
    if math.prod(len(cutoffs) + 1 for cutoffs in thresholds) <= MAX_CELLS:
        # Bucketizer needs at least two bins, so every feature is also split at zero.
        bin_edges = [
            {-math.inf, 0.0, *np.nextafter(cutoffs, math.inf), math.inf}
            for cutoffs in thresholds
        ]
        bucketizer = Bucketizer(
            splitsArray=list(map(sorted, bin_edges)),
            inputCols=value_cols,
            outputCols=bin_cols,
        )
        min_values = [F.min(name).alias(name) for name in value_cols]
        counts_df = (
            bucketizer.transform(counts_df)
            .groupBy(*by, *bin_cols)
            .agg(n_rows, *min_values)
        )
    scored_df = with_prediction(
        counts_df, forest, dict(zip(forest.signature, value_cols))
    )
    return scored_df.groupBy(*by, "prediction").agg(n_rows)


def with_routed_prediction(
    rows: DataFrame,
    forests: Mapping[int, Forest],
    model_col: str,
    columns: ColumnMap = None,
) -> DataFrame:
    """Append ``prediction`` using the forest whose ID is in ``model_col``; null if none matches."""
    require_new_column(rows, "prediction")
    feature_names = sorted(
        {name for forest in forests.values() for name in forest.signature}
    )

    @F.arrow_udf("string")
    def routed_label(model_ids: pa.Array, *features: pa.Array) -> pa.Array:
        features_by_name = dict(zip(feature_names, features))
        labels = np.full(len(model_ids), None, dtype=object)
        for model_id, forest in forests.items():
            indices = pc.indices_nonzero(pc.equal(model_ids, model_id))
            if len(indices):
                values = _to_feature_matrix(
                    [features_by_name[name].take(indices) for name in forest.signature]
                )
                labels[indices.to_numpy()] = _predict_labels(forest, values)
        return pa.array(labels, pa.string())

    inputs = signature_inputs(rows, feature_names, columns)
    return rows.withColumn("prediction", routed_label(column(model_col), *inputs))


def class_shares(forest: Forest, inputs: Sequence[Column], decimals: int) -> Column:
    """Return an array of rounded class probabilities for finite ``signature_inputs``."""

    @F.arrow_udf("array<double>")
    def rounded_probabilities(*features: pa.Array) -> pa.Array:
        return _to_list_array(
            forest.probabilities(_to_feature_matrix(features)).round(decimals)
        )

    return rounded_probabilities(*inputs)


def _with_scores(
    rows: DataFrame, forest: Forest, columns: ColumnMap, score_udf: Callable
) -> DataFrame:
    """Filter to rows with finite features and append the struct fields from ``score_udf``."""
    require_new_column(rows, "prediction")
    inputs = signature_inputs(rows, forest.signature, columns)
    for value in inputs:
        rows = rows.filter(is_finite(value))
    return (
        rows.withColumn("_scores", score_udf(*inputs))
        .select("*", "_scores.*")
        .drop("_scores")
    )


def with_probabilities(
    rows: DataFrame, forest: Forest, columns: ColumnMap = None
) -> DataFrame:
    """Return scorable rows with ``prediction``, ``confidence`` and per-class ``probabilities``."""

    @F.arrow_udf("prediction string, confidence double, probabilities array<double>")
    def forest_probabilities(*features: pa.Array) -> pa.Array:
        probabilities = forest.probabilities(_to_feature_matrix(features))
        fields = {
            "prediction": pa.array(forest.classes).take(argmax_class(probabilities)),
            "confidence": pa.array(probabilities.max(axis=1)),
            "probabilities": _to_list_array(probabilities),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return _with_scores(rows, forest, columns, forest_probabilities)


def with_explanation(
    rows: DataFrame, forest: Forest, columns: ColumnMap = None
) -> DataFrame:
    """Return scorable rows with ``prediction``, ``base`` and per-feature ``contributions``.

    The base value and the contributions sum to the predicted class's probability.
    """

    @F.arrow_udf("prediction string, base double, contributions array<double>")
    def forest_explanation(*features: pa.Array) -> pa.Array:
        class_indices, base, contributions = forest.explain(
            _to_feature_matrix(features)
        )
        fields = {
            "prediction": pa.array(forest.classes).take(class_indices),
            "base": pa.array(base),
            "contributions": _to_list_array(contributions),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return _with_scores(rows, forest, columns, forest_explanation)


def accuracy_by_tree_count(
    rows: DataFrame, forest: Forest, target_col: str, columns: ColumnMap = None
) -> DataFrame:
    """Compute the accuracy of the first ``k`` trees for every ``k``. Features must be finite.

    Each batch traverses each tree once and emits one row of counts per ``k``.
    """

    def count_staged_predictions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, *features = batch.columns
            true_classes = (
                pc.index_in(labels, pa.array(forest.classes)).fill_null(-1).to_numpy()
            )
            staged_classes = forest.staged_classes(_to_feature_matrix(features))
            yield pa.record_batch(
                {
                    "n_trees": np.arange(1, len(staged_classes) + 1, dtype=np.int32),
                    "n_rows": np.full(len(staged_classes), len(batch)),
                    "n_correct": (staged_classes == true_classes).sum(axis=1),
                    "n_differs": (staged_classes != staged_classes[-1]).sum(axis=1),
                }
            )

    input_df = rows.select(
        column(target_col), *signature_inputs(rows, forest.signature, columns)
    )
    counts_df = input_df.toDF(
        *[f"_{i}" for i in range(len(input_df.columns))]
    ).mapInArrow(
        count_staged_predictions,
        "n_trees int, n_rows bigint, n_correct bigint, n_differs bigint",
    )
    return counts_df.groupBy("n_trees").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_correct").alias("n_correct"),
        F.try_divide(F.sum("n_correct"), F.sum("n_rows")).alias("accuracy"),
        F.sum("n_differs").alias("n_differs"),
    )
