from __future__ import annotations

import math

import pytest

from coppice.operators.validation import project_features, validate, validation_report

SCHEMA = "Id int, `x (c.m.)` double, Species string"


@pytest.mark.parametrize(
    ("schema", "rows", "error", "message"),
    [
        ("id int, x double", [], ValueError, r"absent: \['Id', 'Species'\]"),
        (SCHEMA, [], ValueError, "no rows"),
        (
            SCHEMA,
            [(None, math.nan, "a")],
            ValueError,
            r"missing values: \['Id', 'x \(c.m.\)'\]",
        ),
        ("Id int, Species string", [(1, "a"), (2, "a")], ValueError, "two classes"),
        ("Id int, Species string", [(1, "a"), (2, "A")], ValueError, "no feature"),
        (
            "z boolean, Id int, n decimal(3, 1), a string, Species int",
            [(True, 1, None, "1", 10), (False, 2, None, "2", 2)],
            ValueError,
            r"missing values: \['n'\]",
        ),
        (
            "z boolean, Id int, n tinyint, a string, Species int",
            [(True, 1, 1, "1", 10), (False, 2, 2, "2", 2)],
            TypeError,
            r"not numeric: \['z', 'a'\]",
        ),
    ],
)
def test_validate_raises_on_first_failed_rule(spark, schema, rows, error, message):
    with pytest.raises(error, match=message):
        validate(spark.createDataFrame(rows, schema), "Id", "Species")


def test_validate_allows_duplicate_ids_infinities_and_empty_labels(spark):
    validate(
        spark.createDataFrame([(1, math.inf, ""), (1, 0.0, "NA")], SCHEMA),
        "Id",
        "Species",
    )


def test_validation_error_identifies_invalid_group(spark):
    rows = [(1, 1.0, "a", "fit"), (2, 1.0, "b", "fit"), (3, 1.0, "a", "unfit")]
    df = spark.createDataFrame(rows, f"{SCHEMA}, version string")
    with pytest.raises(ValueError, match="two classes in version 'unfit'"):
        validate(df, "Id", "Species", ["version"])


def test_validation_report_has_one_result_per_rule(spark):
    df = spark.createDataFrame([(1, None)], "key int, note string")
    report = validation_report(df, "key", "kind").orderBy("rule_no").collect()
    assert [(row.passed, row.offenders, row.first_failure) for row in report] == [
        (False, ["kind"], True),
        (True, [], False),
        (False, ["note"], False),
        (False, [], False),
        (True, [], False),
        (False, ["note"], False),
    ]


def test_project_features_preserves_order_and_casts_target_to_string(spark):
    schema = "Species int, `b.c` double, Id int, a double"
    df = spark.createDataFrame([(10, 2.0, 7, 1.0)], schema)
    projected = project_features(df, "Id", "Species").first().asDict()
    assert list(projected.items()) == [
        ("Id", 7),
        ("b.c", 2.0),
        ("a", 1.0),
        ("Species", "10"),
    ]
