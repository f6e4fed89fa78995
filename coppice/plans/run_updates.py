"""Merge the parameters, tags and metrics that are logged to a run after it was recorded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions.values import first_matching_case, build_struct
from coppice.operators.joins import salted_lookup_join, build_key_prefilter
from coppice.runtime import checkpoint, scratch_folder
from coppice.sources.catalog import SCHEMAS, load
from coppice.sources.tables import KeyedTable

# Entry kind -> (map column, value field).
ENTRY_KINDS = {
    "param": ("params", "text_value"),
    "tag": ("tags", "text_value"),
    "metric": ("metrics", "number_value"),
}
ENTRY_KEYS = ["run_id", "kind", "entry_name"]
_VALUES = ["text_value", "number_value"]
_ORIGINS_TYPE = "map<string, struct<logged_at: timestamp_ntz, update_id: bigint>>"


def _has_value() -> Column:
    is_metric = F.col("kind") == "metric"
    return F.when(is_metric, F.isnotnull("number_value")).otherwise(
        F.isnotnull("text_value")
    )


def _origin_key() -> Column:
    return F.concat_ws(":", "kind", "entry_name")


def _explode_entries(runs: DataFrame) -> DataFrame:
    """Explode runs to one row per non-null entry. ``origin`` is its source update, if any."""

    def build_entry_array(kind: str) -> Column:
        map_col, value_field = ENTRY_KINDS[kind]

        def to_entry(pair: Column) -> Column:
            values = dict.fromkeys(_VALUES) | {value_field: pair["value"]}
            return build_struct(kind=kind, entry_name=pair["key"], **values)

        return F.coalesce(F.transform(F.map_entries(map_col), to_entry), F.array())

    entries = runs.select(
        "run_id", "origins", F.inline(F.concat(*map(build_entry_array, ENTRY_KINDS)))
    )
    origin = F.col("origins")[_origin_key()].alias("origin")
    return entries.filter(_has_value()).select(*ENTRY_KEYS, origin, *_VALUES)


def _updates_to_entries(updates: DataFrame) -> DataFrame:
    """Convert valid updates to the schema returned by ``_explode_entries``."""
    is_metric = F.col("kind") == "metric"
    return updates.filter(F.col("kind").isin(*ENTRY_KINDS) & _has_value()).select(
        *ENTRY_KEYS,
        F.struct("logged_at", "update_id").alias("origin"),
        F.when(~is_metric, F.col("text_value")).alias("text_value"),
        F.when(is_metric, F.col("number_value")).alias("number_value"),
    )


def _resolve_conflicts(entries: DataFrame) -> DataFrame:
    """Keep the earliest value of each parameter and the latest value of each tag or metric.

    A run's original value sorts before any update.
    """
    candidate = F.struct("origin", *_VALUES)
    resolved = F.when(F.col("kind") == "param", F.min(candidate)).otherwise(
        F.max(candidate)
    )
    return (
        entries.groupBy(*ENTRY_KEYS)
        .agg(resolved.alias("winner"))
        .select(*ENTRY_KEYS, "winner.*")
    )


def _entries_to_maps(entries: DataFrame) -> DataFrame:
    def collect_map(condition: Column, key: Column, value_col: str) -> Column:
        return F.map_from_entries(
            F.collect_list(F.when(condition, F.struct(key, value_col)))
        )

    maps = [
        collect_map(F.col("kind") == kind, F.col("entry_name"), value_field).alias(
            map_col
        )
        for kind, (map_col, value_field) in ENTRY_KINDS.items()
    ]
    origins = collect_map(F.col("origin").isNotNull(), _origin_key(), "origin").alias(
        "origins"
    )
    return entries.groupBy("run_id").agg(*maps, origins)


def _get_rejected_updates(updates: DataFrame, resolved: DataFrame) -> DataFrame:
    """Return updates that are invalid or would change a parameter, with a rejection ``reason``."""
    current_values = resolved.select(
        *ENTRY_KEYS, F.struct("text_value").alias("standing")
    )
    text_differs = F.col("text_value") != F.col("standing.text_value")
    reason = first_matching_case(
        {
            "unknown_kind": ~F.col("kind").isin(*ENTRY_KINDS),
            "no_value": ~_has_value(),
            "unknown_run": F.col("standing").isNull(),
            "parameter_change": (F.col("kind") == "param") & text_differs,
        }
    )
    joined = salted_lookup_join(
        updates.distinct(), current_values, ENTRY_KEYS, row_id=["update_id"]
    )
    return joined.withColumn("reason", reason).dropna(subset=["reason"])


class UpdatableRuns:
    """A table with one row per run that supports idempotent, out-of-order updates.

    The ``origins`` column tracks which update set each entry, so late-arriving and duplicate
    updates are ordered correctly.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark,
            f"{path}/runs",
            f"{SCHEMAS['runs']}, origins {_ORIGINS_TYPE}",
            ["run_id"],
        )
        self.quarantine = KeyedTable(
            spark,
            f"{path}/quarantine",
            f"{SCHEMAS['run_updates']}, reason string",
            ["update_id"],
        )

    def add_runs(self, runs: DataFrame) -> None:
        self.table.upsert(runs.withColumn("origins", F.lit(None).cast(_ORIGINS_TYPE)))

    def merge(self, updates: DataFrame) -> None:
        """Upsert the runs affected by ``updates`` and quarantine rejected updates."""
        incoming = checkpoint(_resolve_conflicts(_updates_to_entries(updates)))
        candidate_runs = build_key_prefilter(incoming, "run_id")(self.table.read())
        affected_runs = checkpoint(
            candidate_runs.join(incoming.select("run_id").distinct(), "run_id")
        )
        matched = salted_lookup_join(
            incoming,
            affected_runs.select("run_id"),
            ["run_id"],
            "left_semi",
            row_id=ENTRY_KEYS,
        )
        resolved = checkpoint(
            _resolve_conflicts(_explode_entries(affected_runs).unionByName(matched))
        )
        self.quarantine.upsert(_get_rejected_updates(updates, resolved))
        maps = _entries_to_maps(resolved)
        self.table.upsert(
            affected_runs.drop(*maps.drop("run_id").columns).join(maps, "run_id")
        )

    def entries(self) -> DataFrame:
        return _explode_entries(self.table.read()).select(
            *ENTRY_KEYS, *_VALUES, "origin.update_id"
        )


def run_update_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge updates and return all run entries. Tags and metrics are mutable; parameters are not."""
    runs = UpdatableRuns(spark, scratch_folder(spark, "run-updates"))
    runs.add_runs(load(spark, data_dir, "runs"))
    runs.merge(load(spark, data_dir, "run_updates"))
    return runs.entries()


JOBS = (run_update_merge,)
