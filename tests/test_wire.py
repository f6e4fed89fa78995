"""Tests for the wire format against Python's json module. Malformed inputs are synthetic."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from coppice.functions import wire
from coppice.operators import batches
from coppice.plans.remote_scoring import request_batches
from coppice.runtime import create_local_dataframe
from coppice.serving.protocol import EndpointError
from coppice.sources.catalog import MEASURE_COLUMNS, MEASURES
from tests.awkward_tables import EDGE_CASE_BODIES, EDGE_CASE_PAYLOADS
from tests.helpers import query_duckdb, records

INVALID = object()


def parse_strict_json(text: str | None):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID


def generate_single_edits(text: str) -> list[str]:
    insertions = [
        "",
        " ",
        ",",
        "0",
        "-",
        ".",
        "e",
        '"',
        "[",
        "]",
        "{",
        "}",
        ":",
        "\\",
        "\n",
        "\f",
    ]
    return [
        text[:pos] + insertion + text[pos + n_removed :]
        for pos in range(len(text) + 1)
        for insertion in insertions
        for n_removed in (0, 1)
    ]


def decoded(spark, texts, decode) -> list[dict]:
    df = create_local_dataframe(
        spark, [{"text": text} for text in set(texts)], "text string"
    )
    return records(df.repartition(4).withColumn("decoded", decode(F.col("text"))))


def test_decode_payload_matches_python_json_on_mutated_input(spark):
    payload = '{"dataframe_split":{"columns":["a","\\u00e9"],"data":[[1.25,null],[-20,3e2],[]]}}'
    for row in decoded(
        spark, generate_single_edits(payload) + EDGE_CASE_PAYLOADS, wire.decode_payload
    ):
        expected = None
        match parse_strict_json(row["text"]):
            case {
                "dataframe_split": {"columns": list(names), "data": list(data)}
            } if all(isinstance(name, str) for name in names) and all(
                isinstance(values, list) for values in data
            ):
                numeric_rows = [
                    [x if type(x) in (int, float) else None for x in values]
                    for values in data
                ]
                expected = {
                    "columns": names,
                    "rows": numeric_rows,
                    "numeric": numeric_rows == data,
                }
        assert row["decoded"] == expected, row["text"]


@pytest.mark.parametrize("labels_only", [False, True])
def test_decode_body_matches_python_json_on_mutated_input(spark, labels_only):
    def format_prediction(element):
        if element is None or isinstance(element, str):
            return element
        return None if labels_only else json.dumps(element, separators=(",", ":"))

    bodies = [
        '{"predictions":["a\\n",null,""]}',
        '{"x":1,"predictions":[{"z":[],"b":true},7]}',
    ]
    texts = [
        text for body in bodies for text in generate_single_edits(body)
    ] + EDGE_CASE_BODIES
    for row in decoded(spark, texts, lambda body: wire.decode_body(body, labels_only)):
        match parse_strict_json(row["text"]):
            case {"predictions": list(elements)}:
                expected = None, list(map(format_prediction, elements))
            case {"predictions": _}:
                expected = "not_a_list", None
            case other:
                expected = (
                    "invalid_json" if other is INVALID else "missing_predictions"
                ), None
        assert tuple(row["decoded"].values()) == expected, row["text"]


def test_serializes_mixed_type_rows_to_json(spark):
    row = {
        "x": 0.1 + 0.2,
        "nan": math.nan,
        "n": 2**63 - 1,
        "none": None,
        "a.b (c)": '"]\n',
        "flag": True,
        "money": Decimal("1.50"),
        "day": date(2025, 3, 9),
        "moment": datetime(2025, 3, 9, 2, 30, 0, 999_999),
    }
    df = create_local_dataframe(
        spark,
        [row],
        """x double, nan double, n bigint, none bigint, `a.b (c)` string, flag boolean,
        money decimal(5, 2), day date, moment timestamp_ntz""",
    )
    payload = wire.encode_payload(row, F.array(wire.row_to_json(df.schema, row)))
    iso_date = "2025-03-09T00:00:00.000"
    iso_timestamp = "2025-03-09T02:30:00.999"
    data = [
        [0.1 + 0.2, None, 2**63 - 1, None, '"]\n', True, 1.5, iso_date, iso_timestamp]
    ]
    assert parse_strict_json(df.select(payload).first()[0]) == {
        "dataframe_split": {"columns": list(row), "data": data}
    }


@pytest.mark.parametrize("folder", ["larger_dir", "awkward_dir"])
def test_request_batches_contain_all_rows_in_order_per_site(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows_by_site = defaultdict(list)
    for row in query_duckdb(
        data_dir, "SELECT DISTINCT * FROM measurements ORDER BY measurement_id"
    ):
        values = [row[name] for name in MEASURE_COLUMNS]
        json_values = [
            x if x is not None and math.isfinite(x) else None for x in values
        ]
        iso_timestamp = row["measured_at"] and row["measured_at"].isoformat(
            timespec="milliseconds"
        )
        rows_by_site[row["site_id"]].append(
            (row["measurement_id"], [*json_values, iso_timestamp])
        )

    actual_batches = request_batches(spark, data_dir).collect()
    assert len(actual_batches) == sum(
        math.ceil(len(rows) / 1000) for rows in rows_by_site.values()
    )
    assert len({(batch.site_id, batch.batch_no) for batch in actual_batches}) == len(
        actual_batches
    )
    for batch in actual_batches:
        ids, data = map(
            list, zip(*rows_by_site[batch.site_id][batch.batch_no * 1000 :][:1000])
        )
        assert (batch.n_rows, batch.ids) == (len(ids), ids)
        assert parse_strict_json(batch.payload) == {
            "dataframe_split": {"columns": [*MEASURES, "MeasuredAt"], "data": data}
        }


def test_require_valid_shapes_rejects_batch_with_short_row(spark):
    payloads = [
        json.dumps({"dataframe_split": {"columns": ["a", "b"], "data": data}})
        for data in ([[1, None]], [[1, 2], [3]])
    ]
    requests_df = spark.createDataFrame(
        enumerate(payloads), "batch int, payload string"
    )
    batches.require_valid_shapes(requests_df.filter("batch = 0"), "batch")
    with pytest.raises(
        EndpointError, match="Batch 1 is refused: ragged_rows, first at row 1"
    ):
        batches.require_valid_shapes(requests_df, "batch")


def test_require_predictions_attached_raises_on_missing_response_or_count_mismatch(
    spark,
):
    df = spark.createDataFrame(
        [(i, i // 2) for i in range(6)], "id bigint, batch bigint"
    )
    responses_df = spark.createDataFrame(
        [(0, None, ["a", "b"]), (1, None, ["a"])],
        "batch bigint, fault string, predictions array<string>",
    )
    numbered_df = batches.number_batch_rows(df, "batch", "id")
    attached_df = batches.attach_predictions(numbered_df, responses_df, "batch", "id")
    batches.require_predictions_attached(attached_df.filter("batch = 0"), "batch")
    for batch, outcome in {1: "count_mismatch", 2: "no_reply"}.items():
        with pytest.raises(EndpointError, match=outcome):
            batches.require_predictions_attached(
                attached_df.filter(F.col("batch") == batch), "batch"
            )


def decode_responses(spark, type_ddl: str, json_predictions: list[str]) -> list[dict]:
    bodies = [
        {"body": f'{{"predictions": [{prediction}, null]}}'}
        for prediction in json_predictions
    ]
    decoded_col = wire.decode_body(
        F.col("body"), prediction_type=DataType.fromDDL(type_ddl)
    )
    return records(
        create_local_dataframe(spark, bodies, "body string").select(
            F.inline(F.array(decoded_col))
        )
    )


@pytest.mark.parametrize(
    ("kind", "answer"),
    [
        ("bigint", 2**53 + 1),
        ("array<double>", [0.1 + 0.2, None, 1e-300]),
        ("struct<`a.b`: string, c: array<boolean>>", {"a.b": '"]}', "c": [True]}),
    ],
)
def test_typical_typed_response_skips_per_value_validation(
    spark, monkeypatch, kind, answer
):
    monkeypatch.setattr(
        wire, "strict_json", lambda text: F.raise_error(text).cast("variant")
    )
    expected = {"fault": None, "predictions": [answer, None]}
    assert decode_responses(spark, kind, [json.dumps(answer)]) == [expected]


@pytest.mark.parametrize(
    "kind",
    [
        "tinyint",
        "int",
        "bigint",
        "double",
        "boolean",
        "array<double>",
        "struct<a: int, b: string>",
    ],
)
def test_regex_fast_path_matches_per_value_validation(spark, monkeypatch, kind):
    json_predictions = [
        *("9" * digits for digits in (2, 3, 9, 10, 18, 19, 40, 41, 1_100)),
        *"0 -0 -0.0 01 1. 1.0 1e2 1e400 1e-400 NaN true tru [] [1,] [[1]] [1,null] {}".split(),
        *[
            '"1"',
            '{"a":1}',
            '{"a":1,"b":"x"}',
            '{"b":"x","a":1}',
            '{"a":1,"a":2}',
            '{"a":1,"b":2}',
        ],
        *[
            '{ "a" : null , "b" : null }',
            '{"a":1,"b":"x","c":1}',
            '1], "predictions": [1',
        ],
    ]
    fast_path_results = decode_responses(spark, kind, json_predictions)
    monkeypatch.setattr(wire, "_is_exactly", lambda *_: F.lit(False))
    assert fast_path_results == decode_responses(spark, kind, json_predictions)
