"""Tests for endpoint calls from Spark tasks. No test opens a connection or uses a real token."""

from __future__ import annotations

import json
import pickle
import time
from datetime import datetime
from http.client import IncompleteRead, RemoteDisconnected
from types import SimpleNamespace

import pytest
from pyspark import TaskContext, cloudpickle
from pyspark.sql import functions as F

from coppice.operators.batches import in_large_batch
from coppice.operators.forest import Forest, Node
from coppice.operators.remote import endpoint_errors, score_remotely, send_payloads
from coppice.plans import remote_scoring, remote_scoring_sql
from coppice.plans.call_logs import load_numbered_measurements
from coppice.serving import stand_ins
from coppice.serving.https import ENV_VARS, HttpsEndpoint, connect_securely
from coppice.serving.protocol import (
    Call,
    EndpointCapacity,
    EndpointError,
    Reply,
    RetryPolicy,
)
from coppice.sources.catalog import MEASURE_COLUMNS, load
from tests.helpers import (
    CallRecorder,
    assert_same_rows,
    query_duckdb,
    largest_task_share,
    get_payload_rows,
    write_tables,
)

# Dummy value for tests, not a real credential.
TOKEN = "made-up-token"


def make_predictions_reply(*predictions) -> Reply:
    return Reply(200, json.dumps({"predictions": predictions}))


def echo_first_cell(call: Call) -> Reply:
    return make_predictions_reply(*(row[0] for row in get_payload_rows(call)))._replace(
        status=201
    )


def make_stubbed_endpoint(handler, **overrides) -> HttpsEndpoint:
    """Build a real client whose connections pass each POST to ``handler`` instead of a socket."""

    class StubConnection:
        def __init__(self, server, timeout):
            self.server, self.timeout = server, timeout

        def request(self, method, route, data, headers):
            self.post = SimpleNamespace(
                via=self, method=method, route=route, data=data, **headers
            )

        def getresponse(self):
            status, body = handler(self.post)
            return SimpleNamespace(status=status, read=body.encode)

        def close(self):
            pass

    settings = {"host": "host.invalid", "name": "model", "token": TOKEN} | overrides
    return HttpsEndpoint(**settings, connect=StubConnection)


def test_client_posts_payload_over_https_with_bearer_token():
    posts = []
    endpoint = make_stubbed_endpoint(
        lambda post: posts.append(post) or (200, "{}"),
        host=" http://host.invalid/ ",
        name="/a b/",
    )
    assert endpoint(Call("[1]")) == Reply(200, "{}")
    endpoint(Call("[1]", endpoint="x/../y"))
    assert [post.via.server + post.route for post in posts] == [
        "host.invalid/serving-endpoints/a%20b/invocations",
        "host.invalid/serving-endpoints/x%2F..%2Fy/invocations",
    ]
    assert (posts[0].method, posts[0].data, posts[0].via.timeout) == (
        "POST",
        b"[1]",
        60,
    )
    assert posts[0].Authorization == f"Bearer {TOKEN}"
    assert getattr(posts[0], "Content-Type") == "application/json"


def test_connection_is_reused_until_disconnect_and_never_pickled():
    connections = []

    def disconnect_on_third_request(post):
        connections.append(post.via)
        if len(connections) == 3:
            raise RemoteDisconnected
        return 200, "{}"

    endpoint = make_stubbed_endpoint(disconnect_on_third_request)
    assert {endpoint(Call("{}")) for _ in range(4)} == {Reply(200, "{}")}
    assert [connections.index(connection) for connection in connections] == [
        0,
        0,
        0,
        3,
        3,
    ]
    assert pickle.loads(cloudpickle.dumps(endpoint))._idle == []


def test_connections_use_tls_and_respect_proxy_env_vars(monkeypatch):
    monkeypatch.setenv("https_proxy", "http://proxy.invalid:3128")
    monkeypatch.setenv("no_proxy", "near.invalid")
    proxied, direct = (
        connect_securely(server, 5) for server in ("far.invalid", "near.invalid")
    )
    assert (proxied.host, proxied.port) == ("proxy.invalid", 3128)
    assert (direct.host, direct.port) == ("near.invalid", 443)


@pytest.mark.parametrize(
    ("raised", "reported"),
    [
        (TimeoutError(), "timeout"),
        (ConnectionRefusedError(), "connection"),
        (IncompleteRead(b""), "IncompleteRead"),
    ],
)
def test_client_reports_transport_errors(raised, reported):
    def fail(_):
        raise raised

    assert make_stubbed_endpoint(fail)(Call("{}")) == Reply(transport_error=reported)


def test_token_is_not_leaked_in_repr_replies_or_errors():
    endpoint = make_stubbed_endpoint(
        lambda post: (401, f"refused: {post.Authorization}")
    )
    assert TOKEN not in repr(endpoint) + endpoint(Call("{}")).body
    with pytest.raises(EndpointError) as exc_info:
        HttpsEndpoint("host.invalid", "model", f"{TOKEN}\nmore")
    assert TOKEN not in str(exc_info.value)


def test_error_lists_missing_settings(monkeypatch):
    monkeypatch.setenv(ENV_VARS["host"], " ")
    monkeypatch.setenv(ENV_VARS["token"], TOKEN)
    with pytest.raises(
        EndpointError, match=r"missing: host \(COPPICE_ENDPOINT_HOST\)\.$"
    ):
        HttpsEndpoint.from_environment(name="model")


@pytest.mark.parametrize(
    ("names", "data", "status"),
    [
        (["X"], [[1], [3.5]], 200),
        (["X"], [], 200),
        (["x"], [[1]], 400),
        (["X"], [[1, 2]], 400),
        (["X"], [[None]], 400),
        (["X"], [[True]], 400),
    ],
)
def test_forest_endpoint_enforces_model_signature(names, data, status):
    endpoint = stand_ins.make_forest_endpoint(
        Forest(("X",), ("only",), ((Node((1,)),),))
    )
    reply = endpoint(
        Call(json.dumps({"dataframe_split": {"columns": names, "data": data}}))
    )
    assert reply.status == status
    assert status != 200 or json.loads(reply.body) == {
        "predictions": ["only"] * len(data)
    }


def test_scoring_limits_batch_size_and_aligns_predictions_with_rows(spark, tmp_path):
    df = spark.range(0, 25, numPartitions=1).selectExpr(
        "id * 100000000000000001 `a.b`", "if(id < 3, null, id) n", "map('k', id) other"
    )
    endpoint = CallRecorder(tmp_path, echo_first_cell)
    scored = score_remotely(df, endpoint, {"Sent": "a.b"}, rows_per_call=10)
    assert_same_rows(scored, df.withColumn("prediction", F.col("`a.b`").cast("string")))
    assert sorted(len(get_payload_rows(call)) for call in endpoint.calls) == [5, 10, 10]
    for call in endpoint.calls:
        assert json.loads(call.payload)["dataframe_split"]["columns"] == ["Sent"]
        assert call.timeout == 60


def test_empty_input_makes_no_calls(spark, tmp_path):
    endpoint = CallRecorder(tmp_path, echo_first_cell)
    assert score_remotely(spark.range(9).filter("id < 0"), endpoint).collect() == []
    assert endpoint.calls == []


@pytest.mark.parametrize(
    ("reply", "cause"),
    [
        (Reply(transport_error="timeout"), "timeout"),
        (
            Reply(401, "who are you"),
            "unauthenticated, .*token is wrong.*401.*who are you",
        ),
        (Reply(503, ""), "unavailable"),
        (Reply(304, '{"predictions":["a","b"]}'), "http_other"),
        (Reply(200, "<html>"), "invalid_json"),
        (Reply(200, "{}"), "missing_predictions"),
        (Reply(200, '{"predictions":"a"}'), "not_a_list"),
        (
            Reply(200, '{"predictions":["a"]}'),
            "count_mismatch.*2 rows sent, 1 predictions",
        ),
    ],
)
def test_bad_reply_fails_job_with_cause_and_no_retry(spark, tmp_path, reply, cause):
    endpoint = CallRecorder(tmp_path, lambda _: reply)
    with pytest.raises(EndpointError, match=cause), endpoint_errors():
        score_remotely(spark.range(0, 2, numPartitions=1), endpoint).collect()
    assert len(endpoint.calls) == 1


@pytest.mark.parametrize(
    ("kind", "answer", "misfits"),
    [
        ("bigint", 2**63 - 1, [2**63, 1.5, "1", True, [1]]),
        ("tinyint", -128, [128]),
        ("string", "1", [1, {}]),
        ("boolean", False, [0, "true"]),
        ("array<double>", [0.1 + 0.2, None, 1e-300], [0.5, ["NaN"], [[1]]]),
        ("map<string, double>", {"a": 0.25}, [{"a": "b"}, []]),
        (
            "struct<a: long, b: string>",
            {"a": 2**53 + 1, "b": None},
            [{"a": 1}, {"A": 1, "b": ""}],
        ),
    ],
)
def test_prediction_types_are_preserved_and_mismatches_flagged(
    spark, kind, answer, misfits
):
    predictions = [answer, None, *misfits]
    scored = score_remotely(
        spark.range(0, len(predictions), numPartitions=1),
        lambda call: make_predictions_reply(predictions[get_payload_rows(call)[0][0]]),
        rows_per_call=1,
        prediction_type=kind,
        failure_col="failure",
    )
    valid, null, *invalid = (
        row.asDict(recursive=True) for row in scored.drop("id").collect()
    )
    assert [valid, null] == [
        {"prediction": value, "failure": None} for value in (answer, None)
    ]
    assert [row["failure"].split(",")[0] for row in invalid] == ["wrong_type"] * len(
        misfits
    )


def test_untyped_predictions_preserve_number_formatting(spark):
    literals = [
        "0.0001",
        "0.12345678901234567890123",
        "1e400",
        "-0",
        '{"1":[2.50,"3.50"]}',
    ]
    reply = Reply(200, f'{{"took": 1, "predictions": [{" , ".join(literals)}]}}')
    scored = score_remotely(spark.range(0, 5, numPartitions=1), lambda _: reply)
    assert [row.prediction for row in scored.collect()] == literals


def test_scoring_respects_concurrency_limit(spark, tmp_path):
    def echo_partition_id(call: Call) -> Reply:
        return make_predictions_reply(
            *[TaskContext.get().partitionId()] * len(get_payload_rows(call))
        )

    input_path = str(tmp_path / "in")
    output_path = str(tmp_path / "out")
    spark.range(0, 40, numPartitions=4).write.parquet(input_path)
    scored = remote_scoring.score_table(
        spark,
        input_path,
        output_path,
        echo_partition_id,
        prediction_type="int",
        concurrent_calls=2,
    )
    assert {row.prediction for row in scored.collect()} == {0, 1}


def test_failed_scoring_job_writes_no_output(spark, tmp_path):
    input_path = str(tmp_path / "in")
    output_path = tmp_path / "out"
    spark.range(3).write.parquet(input_path)
    with pytest.raises(EndpointError, match="forbidden"):
        remote_scoring.score_table(
            spark, input_path, str(output_path), lambda _: Reply(403, "")
        )
    assert not list(output_path.glob("*.parquet"))


def test_invalid_arguments_fail_before_any_job_runs(spark):
    with pytest.raises(TypeError):
        score_remotely([[1.0]], echo_first_cell)
    with pytest.raises(EndpointError, match="No endpoint"):
        score_remotely(spark.range(1), None)
    with pytest.raises(EndpointError, match="no such columns"):
        score_remotely(spark.range(1), echo_first_cell, {})
    with pytest.raises(ValueError, match="already has"):
        score_remotely(spark.range(1), echo_first_cell, prediction_col="id")


def test_retries_only_transient_failures_with_exponential_backoff(spark):
    statuses = [200, 400, 401, 403, 404, 429, 500, 503]
    calls = spark.createDataFrame(
        [(s, str(s)) for s in statuses], "wanted int, payload string"
    )
    retry = RetryPolicy(max_attempts=3, first_wait_seconds=0.2)
    log = send_payloads(
        calls, lambda call: Reply(int(call.payload), ""), retry
    ).collect()
    attempts = {row.wanted: row.attempt for row in log if row.is_last}
    assert attempts == {200: 1, 400: 1, 401: 1, 403: 1, 404: 1, 429: 3, 500: 3, 503: 3}
    first, second, third = sorted(row.called_at for row in log if row.status == 429)
    assert (second - first).total_seconds() >= 0.2 and (
        third - second
    ).total_seconds() >= 0.4


def test_prepared_requests_are_sent_unmodified_at_most_once(
    spark, awkward_dir, tmp_path
):
    requests = load(spark, awkward_dir, "requests", distinct=True)
    endpoint = CallRecorder(tmp_path, stand_ins.strict_petal_rule)
    log_path = str(tmp_path / "log")
    outcomes = remote_scoring.score_requests(requests, log_path, endpoint)
    sent = (
        outcomes.filter("outcome IN ('ok', 'bad_request')")
        .join(requests, "request_id")
        .collect()
    )
    assert sorted(call.payload for call in endpoint.calls) == sorted(
        row.payload for row in sent
    )
    assert spark.read.parquet(log_path).dropna(
        subset=["status", "body"]
    ).count() == len(sent)


def test_resume_raises_until_complete_and_sends_only_pending_batches(
    spark, awkward_dir, tmp_path
):
    measurements = load_numbered_measurements(spark, awkward_dir, *MEASURE_COLUMNS)
    replies = load(spark, awkward_dir, "replies")
    expected = query_duckdb(awkward_dir, remote_scoring_sql.REMOTE_SCORE_RESUME_SQL)

    def run_job(endpoint, **options):
        job_dir = str(tmp_path / "job")
        return remote_scoring.resume_scoring(
            measurements, replies, job_dir, endpoint, **options
        )

    def has_odd_row_count(call: Call) -> bool:
        return len(get_payload_rows(call)) % 2 == 1

    def fail_odd_sized_batches(call: Call) -> Reply:
        return Reply(503, "") if has_odd_row_count(call) else stand_ins.petal_rule(call)

    pending_ids = {row["request_id"] for row in expected if row["origin"] == "sent"}
    with pytest.raises(
        EndpointError, match=f"{len(pending_ids)} calls.*unauthenticated"
    ):
        run_job(lambda _: Reply(401, ""))
    failing = CallRecorder(tmp_path, fail_odd_sized_batches)
    with pytest.raises(EndpointError, match="unavailable"):
        run_job(failing)
    assert (
        len(failing.calls) == len(pending_ids)
        and not (tmp_path / "job" / "scored").exists()
    )

    healthy = CallRecorder(tmp_path, stand_ins.petal_rule)
    for _ in range(2):
        assert_same_rows(run_job(healthy, rows_per_commit=60), expected)
        assert len(healthy.calls) == sum(map(has_odd_row_count, failing.calls)) > 0


def test_resume_with_chunked_payloads_returns_same_rows(spark, awkward_dir, tmp_path):
    scored = remote_scoring.resume_scoring(
        load_numbered_measurements(spark, awkward_dir, *MEASURE_COLUMNS),
        load(spark, awkward_dir, "replies"),
        str(tmp_path),
        stand_ins.petal_rule,
        rows_per_payload=2,
    )
    assert_same_rows(
        scored, query_duckdb(awkward_dir, remote_scoring_sql.REMOTE_SCORE_RESUME_SQL)
    )


def test_resume_distributes_skewed_batches_without_changing_results(spark, tmp_path):
    day = datetime(2025, 1, 1)
    batch_sizes = {1: 20_000, 2: 20_000, 3: 2, 4: 3, 5: 2, 6: 1, None: 2}
    batch_ids = [batch for batch, size in batch_sizes.items() for _ in range(size)]
    rows = [
        (-i, 1, batch, day, day, None, 1.0, i % 5, 1.0)
        for i, batch in enumerate(batch_ids)
    ]
    # These invalid reply bodies are synthetic test data.
    invalid_bodies = [
        None,
        "",
        '{"predictions": ["a",',
        make_predictions_reply().body,
        make_predictions_reply(*"abcde").body,
    ]
    bodies = [
        *[(batch, body) for batch in (1, 2, 4, 5) for body in invalid_bodies],
        (1, make_predictions_reply(*map(str, range(20_000))).body),
        *[(3, make_predictions_reply(str(i), None).body) for i in range(20_000)],
        *[
            (batch, make_predictions_reply(first, 7, "z").body)
            for batch in (4, 9, None)
            for first in "yx"
        ],
    ]
    replies = [
        (i, batch, day, 1, 200, body, None) for i, (batch, body) in enumerate(bodies)
    ]
    data_dir = write_tables(
        tmp_path, measurements=rows + rows[::3], replies=replies[::-1] * 2
    )

    measurements = load_numbered_measurements(spark, data_dir)
    for df, id_col, expected in [
        (measurements, "measurement_id", {1, 2}),
        (load(spark, data_dir, "replies"), "reply_id", {3}),
    ]:
        large_batches = df.filter(in_large_batch(df, "request_id", id_col))
        assert {
            row.request_id for row in large_batches.select("request_id").collect()
        } == expected
    assert (
        largest_task_share(measurements.filter("request_id = 1 AND row_no >= 0")) < 0.7
    )
    assert_same_rows(
        remote_scoring.remote_score_resume(spark, data_dir),
        query_duckdb(data_dir, remote_scoring_sql.REMOTE_SCORE_RESUME_SQL),
    )


@pytest.mark.parametrize(
    ("n_rows", "rows_per_payload", "outcome", "n_calls"),
    [
        (100_004, None, (4, "gave_up", None), 4),
        (14, 5, (4, "gave_up", None), 6),
        (12, 5, (3, "ok", "alvora"), 5),
    ],
)
def test_batch_has_single_outcome_regardless_of_size(
    spark, tmp_path, n_rows, rows_per_payload, outcome, n_calls
):
    key_exprs = ["id measurement_id", "id row_no", "7L request_id"]
    batch = spark.range(n_rows).selectExpr(
        *key_exprs, *[f"1D {name}" for name in MEASURE_COLUMNS]
    )
    endpoint = stand_ins.throttled(stand_ins.petal_rule)
    log_path = str(tmp_path / "log")
    retry = RetryPolicy(first_wait_seconds=0)
    scored = remote_scoring.score_with_retries(
        batch, log_path, endpoint, retry, rows_per_payload
    )
    (summary,) = scored.groupBy("attempts", "outcome", "prediction").count().collect()
    assert (*summary, spark.read.parquet(log_path).count()) == (
        *outcome,
        n_rows,
        n_calls,
    )


def test_scoring_respects_rate_limit(spark, tmp_path):
    rows = remote_scoring.score_within_capacity(
        spark.range(7_000),
        str(tmp_path),
        lambda call: make_predictions_reply(
            *[time.time()] * len(get_payload_rows(call))
        ),
        capacity=EndpointCapacity(1, calls_per_second=5),
        prediction_type="double",
        rows_per_commit=4_000,
    ).collect()
    assert sorted(row.id for row in rows) == list(range(7_000))
    call_times = sorted({row.prediction for row in rows})
    assert (
        min(later - earlier for earlier, later in zip(call_times, call_times[1:])) > 0.1
    )


def test_rate_limited_job_stops_on_401_and_resumes_pending_rows_of_same_input(
    spark, tmp_path
):
    df = spark.range(3_000).selectExpr("id % 1400 AS id")

    def run_job(endpoint, df=df):
        output_path = str(tmp_path / "out")
        capacity = EndpointCapacity(1, calls_per_second=1_000)
        return remote_scoring.score_within_capacity(
            df, output_path, endpoint, capacity=capacity
        )

    received_calls = []

    def expire_after_first_call(call: Call) -> Reply:
        received_calls.append(call)
        return (
            echo_first_cell(call) if len(received_calls) == 1 else Reply(401, "expired")
        )

    failing = CallRecorder(tmp_path, expire_after_first_call)
    healthy = CallRecorder(tmp_path, echo_first_cell)
    with pytest.raises(EndpointError, match="2,000 rows.*unauthenticated.*expired"):
        run_job(failing)
    assert len(failing.calls) == 2
    for _ in range(2):
        assert_same_rows(
            run_job(healthy), df.withColumn("prediction", F.col("id").cast("string"))
        )
        assert sum(len(get_payload_rows(call)) for call in healthy.calls) == 2_000
    with pytest.raises(ValueError, match="another input"):
        run_job(healthy, spark.range(3_000))
