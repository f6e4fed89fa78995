"""Rebuild a model using only its run record."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from coppice.functions.run_fields import metric, param, tag
from coppice.functions.values import all_finite
from coppice.operators.fitting import ColumnRoles, ForestSettings
from coppice.plans import trainer
from coppice.plans.trainer import Run, RunSettings
from coppice.runtime import create_local_dataframe, map_concurrently, scratch_folder
from coppice.sources.catalog import MEASURES, load
from coppice.sources.models import ModelLimits, ModelRegistry, load_model
from coppice.sources.tables import Table, write_and_read
from coppice.sources.tracking import RunStore


def _is_feature_list(text: str) -> bool:
    try:
        names = json.loads(text)
    except ValueError:
        return False
    all_known = isinstance(names, list) and all(
        name in list(MEASURES) for name in names
    )
    return all_known and 0 < len(names) == len(set(names))


def _is_proper_fraction(text: str) -> bool:
    return bool(re.fullmatch(r"[0-9]*\.[0-9]+", text)) and 0 < float(text) < 1


# Parameters required for a rebuild, mapped to their validators.
_PARAM_VALIDATORS: dict[str, Callable[[str], object]] = {
    "dataset_version": lambda text: True,
    "feature_columns": _is_feature_list,
    "test_size": _is_proper_fraction,
    "random_state": re.compile("[0-9]+").fullmatch,
    "n_estimators": re.compile("0*[1-9][0-9]*").fullmatch,
    "max_depth": re.compile("0*[1-9][0-9]*").fullmatch,
}


def find_invalid_parameters(params: Mapping[str, str | None] | None) -> list[str]:
    """Return the names of required rebuild parameters that are missing or invalid."""
    values = {name: (params or {}).get(name) for name in _PARAM_VALIDATORS}
    return [
        name
        for name, text in values.items()
        if text is None or not _PARAM_VALIDATORS[name](text)
    ]


def _materialize_versions(
    specimens: DataFrame, records: Iterable[Row]
) -> Callable[[str], DataFrame]:
    """Write the dataset versions referenced by ``records`` and return a function that reads one.

    A run scans its rows many times, so each version gets a Parquet partition shared by its runs.
    Partitions are numbered because not every version name is a valid directory name.
    """
    spark = specimens.sparkSession
    versions = sorted({record.params["dataset_version"] for record in records})
    version_numbers = {version: number for number, version in enumerate(versions)}
    version_lookup = create_local_dataframe(
        spark,
        [
            {"dataset_version": version, "version_no": number}
            for version, number in version_numbers.items()
        ],
        "dataset_version string, version_no int",
    )
    selected_specimens = specimens.filter(F.col("dataset_version").isin(versions))
    materialized = write_and_read(
        selected_specimens.join(F.broadcast(version_lookup), "dataset_version"),
        f"{scratch_folder(spark, 'versions')}/specimens",
        partition_by="version_no",
    )

    def read_version(version: str) -> DataFrame:
        return materialized.filter(
            F.col("version_no") == version_numbers[version]
        ).select(specimens.columns)

    return read_version


def _rebuild(
    record: Row, read_version: Callable[[str], DataFrame], store: RunStore
) -> Run | None:
    params = record.params
    features = {name: MEASURES[name] for name in json.loads(params["feature_columns"])}
    settings = RunSettings(
        experiment=record.experiment,
        dataset_version=params["dataset_version"],
        purpose="rebuild",
        source_run_id=record.run_id,
        test_size=float(params["test_size"]),
        forest=ForestSettings(
            n_estimators=int(params["n_estimators"]),
            max_depth=int(params["max_depth"]),
            random_state=int(params["random_state"]) % 2**63,
        ),
    )
    labelled = read_version(settings.dataset_version).dropna(subset="species")
    valid_specimens = labelled.filter(all_finite(features.values()))
    n_rows = valid_specimens.count()
    if math.ceil(settings.test_size * n_rows) == n_rows:
        return None
    roles = ColumnRoles(["specimen_id"], "species", features)
    return trainer.train_stored(valid_specimens, roles, store, settings)


def rebuild_run(
    run_id: str, runs: DataFrame, specimens: DataFrame, store: RunStore
) -> Run | None:
    """Reproduce one of ``runs`` on deduplicated ``specimens``, as a new run in the same experiment.

    Returns None if the recorded dataset version has too few rows to populate both splits.
    """
    record = runs.filter(F.col("run_id") == run_id).first()
    if record is None:
        raise LookupError(f"There is no run {run_id!r}.")
    if invalid_params := find_invalid_parameters(record.params):
        raise ValueError(
            f"Run {run_id!r} cannot be rebuilt because of its parameters {invalid_params}."
        )
    return _rebuild(record, _materialize_versions(specimens, [record]), store)


def rebuild_models(
    registry: ModelRegistry, runs: DataFrame, specimens: DataFrame, store: RunStore
) -> DataFrame:
    """Rebuild every stored model and summarize each from its new run record and reloaded forest.

    Invalid records are written to ``unusable_records`` in the store, with the missing or invalid
    parameters listed in ``faults``.
    """
    spark = store.spark
    model_runs = registry.models.join(
        runs.select("run_id", "experiment", "params"), "run_id", "left"
    )
    records = registry.listed(model_runs)
    read_version = _materialize_versions(
        specimens,
        (record for record in records if not find_invalid_parameters(record.params)),
    )

    def rebuild_if_valid(record: Row) -> dict:
        invalid_params = find_invalid_parameters(record.params)
        result = {
            "model_id": record.model_id,
            "source_run_id": record.run_id,
            "faults": invalid_params,
        }
        if not invalid_params and (run := _rebuild(record, read_version, store)):
            forest = load_model(spark, run.model_path, registry.limits)
            result.update(
                run_id=run.run_id, signature=forest.signature, n_trees=len(forest.trees)
            )
        return result

    base_schema = "model_id bigint, source_run_id string, faults array<string>"
    results = create_local_dataframe(
        spark,
        map_concurrently(spark, rebuild_if_valid, records),
        f"{base_schema}, run_id string, signature array<string>, n_trees int",
    )
    is_usable = F.size("faults") == 0
    Table(spark, f"{store.root}/unusable_records", base_schema).replace(
        results.filter(~is_usable)
    )
    return results.join(store.finished_runs(), "run_id", "left").select(
        "model_id",
        "source_run_id",
        is_usable.alias("usable"),
        "signature",
        "n_trees",
        *[
            param(name).cast("bigint").alias(name)
            for name in ("train_rows", "test_rows")
        ],
        metric("test_f1_weighted").alias("test_f1_weighted"),
        tag("python_version").alias("python_version"),
    )


def retrain_from_record(
    spark: SparkSession, data_dir: str, limits: ModelLimits = ModelLimits()
) -> DataFrame:
    """Retrain every stored model from its run record, if the recorded parameters are valid."""
    return rebuild_models(
        ModelRegistry(spark, data_dir, limits),
        load(spark, data_dir, "runs"),
        load(spark, data_dir, "specimens", distinct=True),
        RunStore(spark, scratch_folder(spark, "rebuild")),
    )


JOBS = (retrain_from_record,)
