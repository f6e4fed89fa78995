"""Streaming output must not depend on micro-batch boundaries or on when the query crashes."""

from __future__ import annotations

import shutil

import pytest
from pyspark.errors import StreamingQueryException

from coppice.jobs import available_jobs
from coppice.operators.joins import build_key_prefilter
from coppice.plans.shared_sql import ALL_FINITE, IS_HTTP_SUCCESS, CSV_VALIDATION_RESULTS
from coppice.serving import stand_ins
from coppice.sources import tables
from coppice.sources.catalog import MEASURE_COLUMNS
from coppice.sources.models import ModelRegistry
from coppice.streaming.ingest import UploadIngest
from coppice.streaming.job import StreamJob, open_stream, replay
from coppice.streaming.scoring import RemoteScoring, StoredModelScoring
from coppice.streaming.traffic import InputQuality, ReplyMatching
from coppice.streaming.traffic_sql import (
    STREAM_INPUT_QUALITY_SQL,
    STREAM_REPLY_MATCH_SQL,
)
from tests.helpers import (
    CallRecorder,
    assert_same_rows,
    query_duckdb,
    get_payload_rows,
    get_reference_sql,
)

STREAMING_JOBS = [name for name in available_jobs() if name.startswith("stream_")]
STREAMING_JOBS.remove("stream_score")


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_crash_after_any_write_causes_no_loss_or_duplicates(
    spark, awkward_dir, monkeypatch, name
):
    original_append = tables.Table.append
    original_start = StreamJob.start
    crashed_paths = set()

    def append_then_crash(table, df, token=""):
        original_append(table, df, token)
        if token == "batch1" and table.path not in crashed_paths:
            crashed_paths.add(table.path)
            raise InterruptedError("simulated crash")

    def run_with_restarts(job, *streams):
        while True:
            try:
                query = original_start(job, *streams)
                query.awaitTermination()
                return query
            except StreamingQueryException as exc:
                assert "simulated crash" in str(exc)

    monkeypatch.setattr(tables, "COMPACT_AFTER_COMMITS", 1)
    monkeypatch.setattr(tables.Table, "append", append_then_crash)
    monkeypatch.setattr(StreamJob, "start", run_with_restarts)
    job = available_jobs()[name]
    assert_same_rows(
        job(spark, awkward_dir), query_duckdb(awkward_dir, get_reference_sql(job))
    )
    assert crashed_paths


def test_tables_can_be_streamed_in_place(spark, awkward_dir, tmp_path, monkeypatch):
    replies = spark.read.parquet(f"{awkward_dir}/replies.parquet")
    replies.repartition(3).write.parquet(str(tmp_path / "replies.parquet"))
    shutil.copy(f"{awkward_dir}/requests.parquet", tmp_path)
    monkeypatch.setattr("coppice.streaming.job.MAX_BYTES_PER_BATCH", 1)
    job = ReplyMatching(spark, str(tmp_path / "job"))
    result = replay(job, str(tmp_path), deliveries=None)
    assert_same_rows(result, query_duckdb(awkward_dir, STREAM_REPLY_MATCH_SQL))
    assert len(job.matches.log.folders()) == 3


@pytest.mark.parametrize("name", [*STREAMING_JOBS, "stream_score"])
def test_streaming_in_place_matches_reference_sql(spark, awkward_dir, name):
    job = available_jobs()[name]
    assert_same_rows(
        job(spark, awkward_dir, deliveries=None),
        query_duckdb(awkward_dir, get_reference_sql(job)),
    )


def test_early_reply_is_buffered_only_until_its_request_arrives(
    spark, awkward_dir, tmp_path
):
    job = ReplyMatching(spark, str(tmp_path))
    replay(job, awkward_dir)
    unmatched_sql = f"""
        SELECT DISTINCT request_id, reply_id, called_at, latency_ms
        FROM replies ANTI JOIN requests USING (request_id) WHERE {IS_HTTP_SUCCESS}"""
    assert_same_rows(job.early.read(), query_duckdb(awkward_dir, unmatched_sql))


def test_prefiltered_row_count_stays_bounded_as_table_grows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_AFTER_COMMITS", 3)
    monkeypatch.setattr("coppice.operators.joins.MAX_BROADCAST_KEYS", 0)
    job = RemoteScoring(spark, str(tmp_path), stand_ins.petal_rule)
    columns = [
        "id measurement_id",
        "1L site_id",
        *[f"1D {name}" for name in MEASURE_COLUMNS],
    ]
    for batch_id in range(8):
        ids_with_duplicate = spark.range(batch_id * 500, (batch_id + 1) * 500).union(
            spark.range(1)
        )
        batch = ids_with_duplicate.selectExpr(*columns)
        assert build_key_prefilter(batch, "measurement_id")(
            job.result()
        ).count() == min(batch_id, 1)
        job.merge(job.prepare(batch), f"batch{batch_id}")
        assert len(job.scored.folders()) <= 3
    assert job.result().count() == 4_000


def test_rejected_uploads_are_quarantined_intact_with_reason(
    spark, awkward_dir, tmp_path
):
    job = UploadIngest(spark, str(tmp_path))
    replay(job, awkward_dir, deliveries=None)
    quarantine = job.quarantine.read()
    rejected_sql = f"""
        WITH {CSV_VALIDATION_RESULTS}
        SELECT file_id, content, nullif(verdict, 'valid') AS verdict
        FROM verdicts ANTI JOIN fit_files USING (file_id)"""
    actual = quarantine.replace(["other_columns", "infinite_values"], None, "verdict")
    assert_same_rows(
        actual.select("file_id", "content", "verdict"),
        query_duckdb(awkward_dir, rejected_sql),
    )


def test_bounded_state_still_counts_rows_that_are_years_late(
    spark, awkward_dir, tmp_path
):
    job = InputQuality(spark, str(tmp_path), forget_after="1 hour")
    assert_same_rows(
        replay(job, awkward_dir), query_duckdb(awkward_dir, STREAM_INPUT_QUALITY_SQL)
    )


def test_redelivered_rows_are_not_resent_to_endpoint(spark, awkward_dir, tmp_path):
    endpoint = CallRecorder(tmp_path, stand_ins.strict_petal_rule)
    replay(
        RemoteScoring(spark, str(tmp_path / "job"), endpoint), awkward_dir, deliveries=5
    )
    scorable = query_duckdb(
        awkward_dir, f"SELECT DISTINCT * FROM measurements WHERE {ALL_FINITE}"
    )
    assert sum(len(get_payload_rows(call)) for call in endpoint.calls) == len(scorable)


def test_replayed_batch_does_not_duplicate_scored_rows(spark, awkward_dir, tmp_path):
    measurements = spark.read.parquet(f"{awkward_dir}/measurements.parquet")
    measurements.write.parquet(str(tmp_path / "inbox"))
    stream = open_stream(spark, str(tmp_path / "inbox"), "measurements")
    model_id, forest = ModelRegistry(spark, awkward_dir).newest()
    job = StoredModelScoring(spark, str(tmp_path / "job"), model_id, forest)
    job.start(stream).awaitTermination()
    for commit in (tmp_path / "job" / "checkpoint" / "commits").iterdir():
        commit.unlink()
    job.start(stream).awaitTermination()
    assert job.result().count() == measurements.count()

    with pytest.raises(ValueError, match="signature"):
        job.start(stream.drop("petal_width_cm"))


def test_streaming_job_leaves_session_config_unchanged(spark, awkward_dir):
    original_conf = spark.conf.getAll
    available_jobs()["stream_best_run"](spark, awkward_dir)
    assert spark.conf.getAll == original_conf and not spark.streams.active
