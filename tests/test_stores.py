"""Stored results must survive interruptions and reruns without duplicates or data loss."""

from __future__ import annotations

import csv
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from coppice.operators import joins
from coppice.plans import (
    bookkeeping,
    call_logs,
    curation,
    curation_sql,
    run_updates,
    stored_models,
)
from coppice.plans.evaluation import count_run_label_pairs
from coppice.plans.run_updates_sql import RUN_UPDATE_MERGE_SQL
from coppice.plans.shared_sql import PARSED_REPLIES, MEASURE_LIST, PAYLOADS, TRAINABLE
from coppice.runtime import checkpoint
from coppice.sources import tables
from coppice.sources.catalog import MEASURE_COLUMNS, MEASURES, SCHEMAS, load
from coppice.sources.models import ModelRegistry
from coppice.sources.tracking import EvaluationStore, RunStore
from tests.helpers import assert_same_rows, query_duckdb, records, session_settings


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_writes_are_idempotent_and_atomic(spark, tmp_path):
    table = tables.Table(spark, str(tmp_path), "id bigint")
    assert ids(table.read()) == []
    table.append(spark.range(2), "first")
    table.append(spark.range(2), "first")
    with pytest.raises(Exception, match="lost"):
        table.append(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) id"),
            "second",
        )
    assert ids(table.read()) == [0, 1]
    table.append(spark.range(2, 3), "second")
    snapshot = table.read()
    table.replace(table.read().filter("id > 0"))
    assert (ids(snapshot), ids(table.read())) == ([0, 1, 2], [1, 2])


def test_compaction_preserves_totals_and_idempotency_tokens(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_AFTER_COMMITS", 2)
    totals = tables.KeyedTable(
        spark, str(tmp_path), "id bigint, n bigint", ["id"], tables.add_up
    )
    for batch_id in (1, 2, 3, 4, 1):
        totals.upsert(
            spark.range(batch_id).selectExpr("id", "1L n"), f"batch{batch_id}"
        )
    assert dict(totals.read().collect()) == {0: 4, 1: 3, 2: 2, 3: 1}
    assert len(totals.log.folders()) == 2


def test_compaction_and_deletes_do_not_rewrite_older_commits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_AFTER_COMMITS", 2)
    table = tables.Table(spark, str(tmp_path), "id bigint")
    table.append(spark.range(10, 50_000))
    (large_commit_dir,) = table.folders()
    for batch_id in range(4):
        table.append(spark.range(batch_id, batch_id + 1))
        table.compact(lambda df: df)
    table.remove(spark.range(2), narrow=lambda df: df)
    assert table.folders()[:-1] == [large_commit_dir]
    assert ids(table.read().filter("id < 11")) == [2, 3, 10]


def test_failed_calls_are_counted_by_cause(spark, awkward_dir, tmp_path):
    failed = call_logs.report_failures(
        call_logs.load_classified_calls(spark, awkward_dir), str(tmp_path)
    )
    totals = dict(spark.read.parquet(str(tmp_path / "totals")).collect())
    assert len(totals) > 5 and totals == Counter(row.cause for row in failed.collect())


def test_requests_without_scored_rows_are_quarantined_intact(
    spark, awkward_dir, tmp_path
):
    requests = load(spark, awkward_dir, "requests", distinct=True)
    replies = load(spark, awkward_dir, "replies")
    scored = call_logs.rebuild_scored_rows(requests, replies, str(tmp_path))
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    expected_sql = f"""
        WITH {PAYLOADS}, {PARSED_REPLIES},
        good AS (
            SELECT request_id FROM payloads JOIN last_answers USING (request_id)
            WHERE well_formed AND len(names) > 0 AND true NOT IN is_ragged
              AND len(predictions) = len(lines))
        SELECT DISTINCT * FROM requests ANTI JOIN good USING (request_id)"""
    assert_same_rows(
        quarantine.drop("failed_check"), query_duckdb(awkward_dir, expected_sql)
    )
    assert {"unreadable", "no_reply"} < {
        row.failed_check for row in quarantine.collect()
    }
    assert scored.join(quarantine, "request_id").isEmpty()


def test_release_writes_each_valid_row_once_as_plain_csv(spark, awkward_dir, tmp_path):
    release = curation.DatasetRelease(spark, str(tmp_path))
    specimens = load(spark, awkward_dir, "specimens")
    first_result = records(release.publish(specimens))
    assert_same_rows(release.publish(specimens), first_result)

    released = []
    for path in max((tmp_path / "files").iterdir()).glob("release=*/*.csv"):
        with open(path, newline="", encoding="utf-8") as file:
            header, *lines = csv.reader(file)
        assert header == ["Id", *MEASURES, "Species"]
        released += [
            (int(row_id), *map(float, values), label)
            for row_id, *values, label in lines
        ]
    trainable_sql = (
        f"WITH {TRAINABLE} SELECT specimen_id, {MEASURE_LIST}, species FROM trainable"
    )
    assert sorted(released) == sorted(
        tuple(row.values()) for row in query_duckdb(awkward_dir, trainable_sql)
    )
    n_quarantined = release.quarantine.read().agg(F.sum("n_rows")).first()[0]
    assert len(released) + n_quarantined == specimens.count()


def test_label_merge_is_idempotent_and_order_independent(spark, awkward_dir, tmp_path):
    labelled = curation.LabelledMeasurements(spark, str(tmp_path))
    confirmations = load(spark, awkward_dir, "confirmations")
    is_recent = F.to_date("confirmed_at") > "2025-03-12"
    for batch in (
        confirmations.filter(is_recent),
        confirmations.filter(~is_recent),
        confirmations,
    ):
        labelled.merge(batch, load(spark, awkward_dir, "measurements"))
    assert_same_rows(
        labelled.read(),
        query_duckdb(awkward_dir, curation_sql.CONFIRMED_LABEL_MERGE_SQL),
    )
    unmatched_sql = "SELECT DISTINCT * FROM confirmations ANTI JOIN measurements USING (measurement_id)"
    assert_same_rows(
        labelled.quarantine.read(), query_duckdb(awkward_dir, unmatched_sql)
    )


def test_large_merge_checkpoints_only_confirmed_measurements_in_small_partitions(
    spark, tmp_path, monkeypatch, capsys
):
    checkpoints = []

    def explain_and_checkpoint(df):
        df.explain()
        checkpoints.append(checkpoint(df))
        return checkpoints[-1]

    monkeypatch.setattr(curation, "checkpoint", explain_and_checkpoint)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 10)
    monkeypatch.setattr(joins, "KEYS_PER_TASK", 20, raising=False)
    measurements = spark.range(4_000).selectExpr(
        "id div 2 measurement_id",
        *[f"double(id div 2) {name}" for name in MEASURE_COLUMNS],
    )
    confirmations = spark.range(300).selectExpr(
        "id confirmation_id",
        "id * 10 measurement_id",
        "'a' species",
        "timestamp_ntz '2025-03-01' confirmed_at",
    )
    labelled = curation.LabelledMeasurements(spark, str(tmp_path))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        labelled.merge(confirmations, measurements)

    plan = capsys.readouterr().out
    assert "Sort" not in plan and "first(" not in plan.split("ShuffledHashJoin")[1]
    assert checkpoints[0].rdd.getNumPartitions() == 15
    actual = labelled.read().select("measurement_id", "petal_width_cm").collect()
    assert sorted(actual) == [(key, float(key)) for key in range(0, 2_000, 10)]
    assert labelled.quarantine.read().count() == 100


def test_every_experiment_is_registered_with_unique_id(spark, data_dir):
    registry = bookkeeping.experiment_get_or_create(spark, data_dir)
    expected_sql = """
        SELECT experiment, experiment_id, artifact_location, experiment_id IS NULL AS is_new,
               count(run_id) AS n_runs
        FROM experiments FULL JOIN runs USING (experiment) GROUP BY ALL"""
    existing_id = F.when(~F.col("is_new"), F.col("experiment_id"))
    assert_same_rows(
        registry.withColumn("experiment_id", existing_id),
        query_duckdb(data_dir, expected_sql),
    )
    assert registry.agg(F.count_distinct("experiment_id") == F.count("*")).first()[0]


def test_registration_is_idempotent_and_avoids_id_collisions(spark, tmp_path):
    names = spark.createDataFrame([("a",), ("a",), ("A",)], "experiment string")
    store, other_store = (
        RunStore(spark, str(tmp_path / name)) for name in ("one", "other")
    )
    store.register(names)
    entries = records(store.experiments.read())
    store.register(names, "elsewhere")
    assert_same_rows(store.experiments.read(), entries)

    colliding_row = (
        entries[0]["experiment_id"],
        "squatter",
        None,
        datetime(2025, 1, 1),
    )
    other_store.experiments.append(
        spark.createDataFrame([colliding_row], SCHEMAS["experiments"])
    )
    other_store.register(names)
    assert len({row.experiment_id for row in other_store.registry().collect()}) == 3


def test_run_logging_preserves_metadata_and_adds_no_duplicates(
    spark, awkward_dir, tmp_path
):
    store = RunStore(spark, str(tmp_path))
    runs = load(spark, awkward_dir, "runs")
    pair_counts = count_run_label_pairs(spark, awkward_dir)
    bookkeeping.log_evaluated_runs(store, pair_counts.filter("run_id < 'r2'"), runs)
    bookkeeping.log_evaluated_runs(store, pair_counts, runs)
    logged = store.runs.read().collect()
    assert sorted(run.run_id for run in logged) == sorted(
        {row.run_id for row in pair_counts.collect()}
    )
    originals = {run.run_id: run for run in runs.collect()}
    for run in logged:
        if original := originals.get(run.run_id):
            assert run.tags == original.tags
            assert run.params.items() >= (original.params or {}).items()


def test_out_of_order_updates_merge_into_one_row_per_run(spark, awkward_dir, tmp_path):
    runs, updates = (load(spark, awkward_dir, name) for name in ("runs", "run_updates"))
    store = run_updates.UpdatableRuns(spark, str(tmp_path))
    store.add_runs(runs)
    for batch in (updates.filter(F.to_date("logged_at") > "2025-03-09"), updates):
        store.merge(batch)
    assert_same_rows(store.entries(), query_duckdb(awkward_dir, RUN_UPDATE_MERGE_SQL))
    assert store.table.read().count() == runs.count()
    assert_same_rows(
        store.table.read().drop("origins").join(updates, "run_id", "left_anti"),
        runs.join(updates, "run_id", "left_anti"),
    )
    reasons = {row.reason for row in store.quarantine.read().collect()}
    assert reasons == {"unknown_kind", "no_value", "unknown_run", "parameter_change"}


def test_exported_evaluations_are_deduplicated_and_fetched_by_run_id(
    spark, awkward_dir, tmp_path
):
    store = EvaluationStore(spark, str(tmp_path))
    pair_counts = count_run_label_pairs(spark, awkward_dir)
    store.add(pair_counts.filter("run_id < 'r2'"))
    store.add(pair_counts)
    assert (
        store.confusions.read().count()
        == pair_counts.select("run_id").distinct().count()
    )
    assert store.reports.read().groupBy("run_id").count().filter("count > 1").isEmpty()
    report, confusion = store.fetch("../up")
    assert list(report) == [
        "run_id",
        "classes",
        "accuracy",
        "macro_avg",
        "weighted_avg",
    ]
    assert len(confusion["matrix"]) == len(confusion["labels"])
    assert store.fetch("no such run") == (None, None)


def test_select_runs_to_serve_is_idempotent(spark, sample_dir, tmp_path):
    store = RunStore(spark, str(tmp_path))
    registry = ModelRegistry(spark, sample_dir)
    for _ in range(2):
        selected = bookkeeping.select_runs_to_serve(
            store, registry, load(spark, sample_dir, "runs")
        )
    assert_same_rows(
        store.endpoints.read().dropna().select("endpoint_name", "run_id"),
        selected.selectExpr("endpoint_name", "chosen_run_id run_id"),
    )


def test_single_date_backfill_overwrites_only_that_partition(
    spark, awkward_dir, tmp_path
):
    def get_files_by_date(df) -> dict:
        return dict(df.groupBy("request_date").agg(F.max("file")).collect())

    def backfill(day=None):
        scored = stored_models.backfill_predictions(
            spark, awkward_dir, str(tmp_path), day
        )
        return scored.withColumn("file", F.input_file_name())

    day = datetime(2025, 3, 10).date()
    before, after = backfill(), backfill(day)
    assert_same_rows(after.drop("file"), before.drop("file"))
    assert dict(
        get_files_by_date(after).items() - get_files_by_date(before).items()
    ).keys() == {day}
