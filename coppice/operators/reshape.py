"""Row-wise reshaping that needs no shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.functions.values import column, is_finite, build_struct


def with_computed_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    With ``withColumn``, the optimizer inlines an expression into every downstream filter and
    lambda that references it. A generator acts as an optimization barrier.
    """
    return rows.select("*", F.inline(F.array(build_struct(**columns))))


def unpivot_finite_values(
    rows: DataFrame, id_cols: Sequence[str], feature_cols: Sequence[str]
) -> DataFrame:
    """Unpivot the feature columns into ``(feature, value)`` rows, keeping only finite values."""
    long_df = rows.unpivot(
        list(id_cols), [column(name) for name in feature_cols], "feature", "value"
    )
    return long_df.filter(is_finite(F.col("value")))
