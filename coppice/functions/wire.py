"""Column expressions to encode and decode scoring requests and validate responses.

A request is ``{"dataframe_split": {"columns": [...], "data": [[...], ...]}}`` and a valid response
is ``{"predictions": [...]}`` with one element per row.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from coppice.functions.values import (
    all_of,
    bind,
    column,
    finite_or_null,
    first_matching_case,
    build_struct,
)

# Error categories for recognized HTTP status codes and transport errors.
HTTP_CAUSES = {
    400: "bad_request",
    401: "unauthenticated",
    403: "forbidden",
    404: "not_found",
    429: "rate_limited",
    500: "server_error",
    503: "unavailable",
}
TRANSPORT_CAUSES = ("timeout", "connection")

# The most likely root cause of each error category.
LIKELY_CAUSES = {
    "timeout": "the endpoint is starting up or the batch is too large",
    "connection": "the host name is wrong or cannot be reached from the executors",
    "transport_other": "the exchange was broken off, perhaps by a proxy",
    "bad_request": "the columns, their order or their types break the model's signature",
    "unauthenticated": "the token is wrong or has expired",
    "forbidden": "the token's owner may not query this endpoint",
    "not_found": "the host has no endpoint of that name",
    "rate_limited": "the calls come faster than the endpoint accepts them",
    "server_error": "the model failed on these rows; see the endpoint's log",
    "unavailable": "the endpoint is starting up, being updated or overloaded",
    "http_other": "the address leads to something other than a model",
    "invalid_json": "a proxy or login page answered, or the reply was cut short",
    "missing_predictions": "the model answers in another format",
    "not_a_list": "the model does not answer with one prediction per row",
    "wrong_type": "the model's predictions are not of the type that was asked for",
    "count_mismatch": "the model drops, adds or aggregates rows",
}

# Permanent errors: every subsequent request would fail the same way.
LASTING_STATUSES = (401, 403, 404)

# Transient errors: retrying the same request may succeed.
TRANSIENT_STATUSES = (429, 500, 503)
TRANSIENT_ERRORS = ("timeout", "connection")

_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_ISO_TIMES = {
    "timeZone": "UTC",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    "dateFormat": "yyyy-MM-dd'T00:00:00.000'",
}

# Patterns for whitespace, strings and numbers as defined by the JSON standard.
_GAP = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"

# Digit limits within which any number can be parsed into its target type.
_SHORT_NUMBER = r"-?+(?:0|[1-9]\d{0,39}+)(?:\.\d{1,40}+)?+(?:[eE][+-]?+\d{1,3}+)?+"
_SAFE_DIGITS = {"tinyint": 2, "smallint": 4, "int": 9, "bigint": 18}


def normalize_endpoint_name(raw_name: Column) -> Column:
    """Trim surrounding whitespace, then surrounding slashes, from a user-entered endpoint name."""
    return F.btrim(F.btrim(raw_name, F.lit(_WHITE_SPACE)), F.lit("/"))


def is_blank(text: Column) -> Column:
    return text.isNull() | (F.btrim(text, F.lit(_WHITE_SPACE)) == "")


def _cell_to_json(field: StructField) -> Column:
    value = column(field.name)
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return F.coalesce(
            finite_or_null(value.cast("double")).cast("string"), F.lit("null")
        )
    return F.regexp_extract(
        F.to_json(F.array(value), _ISO_TIMES), r"(?s)\A\[(.*)\]\z", 1
    )


def row_to_json(schema: StructType, columns: Iterable[str]) -> Column:
    """Serialize a row as a JSON array.

    Numbers keep full precision, timestamps use ISO 8601, and NaN and infinities become null.
    """
    cells = [_cell_to_json(schema[name]) for name in columns]
    return F.concat(F.lit("["), F.concat_ws(",", *cells), F.lit("]"))


def payload_envelope(column_names: Iterable[str]) -> tuple[str, str]:
    """Return the JSON prefix and suffix that wrap a payload's comma-separated rows."""
    return (
        '{"dataframe_split":{"columns":' + json.dumps(list(column_names)) + ',"data":[',
        "]}}",
    )


def encode_payload(column_names: Iterable[str], rows: Column) -> Column:
    """Build a request payload from an array of ``row_to_json`` strings."""
    prefix, suffix = payload_envelope(column_names)
    return F.concat(F.lit(prefix), F.array_join(rows, ","), F.lit(suffix))


def _token_sequence_pattern(*patterns: str) -> str:
    """Build a regex for a sequence of JSON tokens with optional whitespace around each."""
    return _GAP.join(["", *patterns, ""])


def _list_pattern(item: str) -> str:
    return rf"\[(?:{_token_sequence_pattern(item)}(?:,{_token_sequence_pattern(item)})*+)?+{_GAP}\]"


def _is_exactly(text: Column, *patterns: str) -> Column:
    return text.rlike(rf"\A{_token_sequence_pattern(*patterns)}\z")


def parse_string_array(text: Column) -> Column:
    """Parse a JSON array of strings, returning null for any other input."""
    return F.when(
        _is_exactly(text, _list_pattern(_STRING)), F.from_json(text, "array<string>")
    )


def strict_json(text: Column) -> Column:
    """Parse text as a variant, returning null unless it is exactly one JSON value.

    Spark stops parsing after the first value and ignores trailing content. To detect this, the
    text is parsed inside an array, followed by its own hash as a sentinel. The sentinel is the
    second element only if there is no trailing content.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )
    return bind(
        wrapped,
        lambda pair: F.when(
            F.try_variant_get(pair, "$[1]", "string") == sentinel,
            F.try_variant_get(pair, "$[0]", "variant"),
        ),
    )


def _has_null(values: Column) -> Column:
    return F.exists(values, lambda value: value.isNull())


def has_null_cell(rows: Column) -> Column:
    return F.exists(rows, _has_null)


def _is_number(element: Column) -> Column:
    return F.schema_of_variant(element).rlike(r"\A(?:BIGINT|DOUBLE|DECIMAL)")


def _number_or_null(element: Column) -> Column:
    return F.when(_is_number(element), element.cast("double"))


def _text_or_null(element: Column) -> Column:
    return F.when(F.schema_of_variant(element) == "STRING", element.cast("string"))


def _decode_variant_payload(request: Column) -> Column:
    """Decode any JSON value cell by cell. This is the slow path of ``decode_payload``."""
    raw_columns = F.try_variant_get(
        request, "$.dataframe_split.columns", "array<variant>"
    )
    raw_rows = F.try_variant_get(
        request, "$.dataframe_split.data", "array<array<variant>>"
    )
    columns = F.transform(raw_columns, _text_or_null)
    return F.when(
        ~_has_null(columns) & ~_has_null(raw_rows),
        build_struct(
            columns=columns,
            rows=F.transform(raw_rows, lambda row: F.transform(row, _number_or_null)),
            numeric=F.forall(
                F.flatten(raw_rows), lambda x: F.is_variant_null(x) | _is_number(x)
            ),
        ),
    )


def decode_payload(payload: Column) -> Column:
    """Parse a payload into ``struct<columns, rows, numeric>``, or null if it is malformed.

    ``rows`` contains doubles, with null for every cell that is not a JSON number. ``numeric`` is
    true if all cells are numbers or JSON nulls. Nearly all payloads are numeric, so a regex detects
    that case and parses it with a fixed schema, which is much cheaper than using a variant.
    """
    data_pattern = _list_pattern(_list_pattern(f"(?:{_NUMBER}|null)"))
    table_patterns = (
        '"columns"',
        ":",
        _list_pattern(_STRING),
        ",",
        '"data"',
        ":",
        data_pattern,
    )
    use_fast_path = _is_exactly(
        payload, r"\{", '"dataframe_split"', ":", r"\{", *table_patterns, r"\}", r"\}"
    )
    schema = (
        "dataframe_split struct<columns: array<string>, data: array<array<double>>>"
    )
    fast_result = bind(
        F.from_json(payload, schema)["dataframe_split"],
        lambda parsed: build_struct(
            columns=parsed["columns"], rows=parsed["data"], numeric=True
        ),
    )
    return F.when(use_fast_path, fast_result).otherwise(
        bind(strict_json(payload), _decode_variant_payload)
    )


def _extract_raw_predictions(body: Column) -> Column:
    """Extract predictions from a valid response body as strings, preserving number formatting.

    Spark would reformat numbers, so they are quoted before parsing and wrapped in markers derived
    from the body's hash.
    """

    def extract_with_marker(marker: Column) -> Column:
        start_marker = F.concat(F.lit("<"), marker)
        end_marker = F.concat(marker, F.lit(">"))
        quote = F.lit('"')
        next_number_pattern = F.lit(rf'\G((?:{_STRING}|[^"\d-]++)*+)({_NUMBER})')
        replacement = F.concat(
            F.lit("$1"), quote, start_marker, F.lit("$2"), end_marker, quote
        )
        quoted_body = F.regexp_replace(body, next_number_pattern, replacement)
        markers = [
            F.concat(quote, start_marker),
            F.concat(end_marker, quote),
            start_marker,
            end_marker,
        ]
        marked_predictions = F.from_json(quoted_body, "predictions array<string>")[
            "predictions"
        ]
        return F.transform(
            marked_predictions, lambda text: reduce(F.replace, markers, text)
        )

    return bind(F.format_string("#%x#", F.xxhash64(body)), extract_with_marker)


def _conforms_to_type(value: Column, kind: DataType) -> Column:
    """Check whether a variant is null or can be read as ``kind`` without data loss or coercion."""

    def try_cast(type_name: str) -> Column:
        return F.try_variant_get(value, "$", type_name)

    match kind:
        case ArrayType():
            conforms = F.forall(
                try_cast("array<variant>"),
                lambda item: _conforms_to_type(item, kind.elementType),
            )
        case MapType(keyType=StringType()):
            items = F.map_values(try_cast("map<string, variant>"))
            conforms = F.forall(
                items, lambda item: _conforms_to_type(item, kind.valueType)
            )
        case StructType():

            def matches_schema(field_map: Column) -> Column:
                field_checks = [
                    _conforms_to_type(field_map[field.name], field.dataType)
                    for field in kind
                ]
                return all_of([F.size(field_map) == len(kind), *field_checks])

            conforms = bind(try_cast("map<string, variant>"), matches_schema)
        case IntegralType():
            is_integer = F.schema_of_variant(value) == "BIGINT"
            conforms = is_integer & try_cast(kind.simpleString()).isNotNull()
        case DoubleType():
            conforms = _is_number(value)
        case StringType() | BooleanType():
            conforms = F.schema_of_variant(value) == kind.simpleString().upper()
        case _:
            raise TypeError(f"JSON has no values of type {kind.simpleString()}.")
    return F.coalesce(F.is_variant_null(value) | conforms, F.lit(False))


def _typed_value_pattern(kind: DataType) -> str:
    """Build a regex for JSON values that are null or guaranteed to conform to ``kind``.

    Cases a regex cannot decide are left to ``_conforms_to_type``: integers near their type's
    limits, reordered struct fields, and maps, which may have duplicate keys.
    """
    match kind:
        case ArrayType():
            pattern = _list_pattern(_typed_value_pattern(kind.elementType))
        case StructType():
            field_patterns = [
                _token_sequence_pattern(
                    re.escape(json.dumps(field.name)),
                    ":",
                    _typed_value_pattern(field.dataType),
                )
                for field in kind
            ]
            pattern = r"\{" + ",".join(field_patterns) + r"\}"
        case IntegralType():
            pattern = rf"-?+(?:0|[1-9]\d{{0,{_SAFE_DIGITS[kind.simpleString()] - 1}}}+)"
        case DoubleType():
            pattern = _SHORT_NUMBER
        case StringType():
            pattern = _STRING
        case BooleanType():
            pattern = "true|false"
        case _:
            return "null"
    return f"(?:{pattern}|null)"


def decode_body(
    body: Column, labels_only: bool = False, prediction_type: DataType | None = None
) -> Column:
    """Parse a response body into ``struct<fault, predictions>``, where exactly one field is null.

    Non-string predictions are returned as compact JSON, or as null if ``labels_only`` is set. If
    ``prediction_type`` is given, predictions are parsed as that type and a mismatch sets ``fault``.

    Responses that pass a regex check are parsed directly into the target type. The rest fall back
    to value-by-value validation, which is many times more expensive.
    """
    element_type = StringType() if prediction_type is None else prediction_type
    typed_predictions = F.from_json(
        body, StructType().add("predictions", ArrayType(element_type))
    )["predictions"]

    def validate_response(response: Column) -> Column:
        elements = F.try_variant_get(response, "$.predictions", "array<variant>")
        fault_conditions = {
            "invalid_json": response.isNull(),
            "missing_predictions": F.isnull(
                F.variant_get(response, "$.predictions", "variant")
            ),
            "not_a_list": elements.isNull(),
        }
        if prediction_type is not None:
            fault_conditions["wrong_type"] = ~F.forall(
                elements, lambda item: _conforms_to_type(item, prediction_type)
            )
            predictions = typed_predictions
        elif labels_only:
            predictions = F.transform(elements, _text_or_null)
        else:
            predictions = _extract_raw_predictions(body)
        return bind(
            first_matching_case(fault_conditions),
            lambda fault: build_struct(
                fault=fault, predictions=F.when(fault.isNull(), predictions)
            ),
        )

    use_fast_path = _is_exactly(
        body,
        r"\{",
        '"predictions"',
        ":",
        _list_pattern(_typed_value_pattern(element_type)),
        r"\}",
    )
    fast_result = bind(
        typed_predictions,
        lambda parsed: F.when(
            parsed.isNotNull(), build_struct(fault=None, predictions=parsed)
        ),
    )
    return F.coalesce(
        F.when(use_fast_path, fast_result), bind(strict_json(body), validate_response)
    )


def is_http_success() -> Column:
    """Check whether the ``status`` and ``transport_error`` columns indicate a 2xx response."""
    is_success = F.col("transport_error").isNull() & F.col("status").between(200, 299)
    return F.coalesce(is_success, F.lit(False))


def is_transient() -> Column:
    error = F.col("transport_error")
    has_transient_status = F.col("status").isin(*TRANSIENT_STATUSES)
    return F.coalesce(error.isin(*TRANSIENT_ERRORS), has_transient_status, F.lit(False))


def delivery_error() -> Column:
    """Return a request's transport or HTTP error category, or null for a 2xx response."""
    error = F.col("transport_error")
    status = F.col("status")
    return first_matching_case(
        {
            **{cause: error == cause for cause in TRANSPORT_CAUSES},
            "transport_other": error.isNotNull(),
            **{cause: status == code for code, cause in HTTP_CAUSES.items()},
            "http_other": ~is_http_success(),
        }
    )
