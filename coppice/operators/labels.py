"""Resolve ground-truth labels from late, out-of-order, corrected or withdrawn confirmations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A measurement's label comes from its latest confirmation, ordered by these columns.
RECENCY_COLUMNS = ("confirmed_at", "confirmation_id")


def get_latest_confirmations(df: DataFrame) -> DataFrame:
    """Return the latest confirmation per measurement. A null ``species`` marks a withdrawal."""
    latest = F.max(F.struct(*RECENCY_COLUMNS, "species")).alias("latest")
    return df.groupBy("measurement_id").agg(latest).select("measurement_id", "latest.*")


def confirmed_labels(confirmations_df: DataFrame) -> DataFrame:
    """Return ``(measurement_id, species)`` for measurements that currently have a label."""
    latest_df = get_latest_confirmations(confirmations_df)
    return latest_df.filter(F.col("species").isNotNull()).select(
        "measurement_id", "species"
    )


def label_changes(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return incoming confirmations that are new or supersede stored ones.

    The stored label is added as ``previous_species``. ``stored_df`` must retain withdrawals as
    tombstones, or a late-arriving older confirmation would restore a withdrawn label.
    """
    current_df = stored_df.select(
        "measurement_id",
        F.struct(*RECENCY_COLUMNS).alias("standing"),
        F.col("species").alias("previous_species"),
    )
    joined_df = get_latest_confirmations(incoming_df).join(
        current_df, "measurement_id", "left"
    )
    is_newer = F.col("standing").isNull() | (
        F.struct(*RECENCY_COLUMNS) > F.col("standing")
    )
    return joined_df.filter(is_newer).drop("standing")
