"""Validate and parse CSV files stored one per row, in a ``content`` column with a unique ``key``.

A file is accepted or rejected as a whole. Normal-sized files are validated within their own row,
with no shuffle. Large files are split into parts that are profiled in parallel, and the statistics
are aggregated per file and joined back to every part. Results therefore have one row per part,
and the row with ``part_no`` 0 represents the file.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.functions import csv_text
from coppice.functions.values import bind, first_matching_case, is_finite, build_struct
from coppice.operators.reshape import with_computed_columns
from coppice.operators.validation import build_rule_error

VALID = "valid"
LONG_FILE_BYTES = 1 << 20
RECORDS_PER_PART = 10_000

# Maps a verdict to the corresponding validation rule, where one exists.
_BROKEN_RULE = {
    "missing_columns": "required_columns",
    "no_rows": "not_empty",
    "missing_values": "no_missing",
    "one_class": "two_classes",
    "no_features": "has_features",
    "non_numeric": "numeric_features",
}


class _FileStatistic(NamedTuple):
    """A per-part expression over ``header`` and ``rows``, and its file-level aggregation."""

    of_part: Column
    merge: Callable[[str], Column]


def _with_cells(parts_df: DataFrame) -> DataFrame:
    def split_header_and_rows(records: Column) -> Column:
        header = F.coalesce(F.get(records, 0), F.array())
        return build_struct(
            header=header, rows=F.slice(records, 2, F.array_size(records))
        )

    parsed_csv = bind(
        csv_text.records(F.concat("_heading", "content")), split_header_and_rows
    )
    return parts_df.select("*", F.inline(F.array(parsed_csv))).drop("_heading")


def _profile_files(
    df: DataFrame,
    key: str,
    stats: Mapping[str, _FileStatistic],
    is_long: Column | None = None,
) -> DataFrame:
    """Return one row per part, with its ``header``, ``rows`` and the file-level statistics."""
    content = F.col("content")
    part_stats = {name: stat.of_part for name, stat in stats.items()}
    if is_long is None:
        is_long = F.zeroifnull(F.octet_length(content)) > LONG_FILE_BYTES
    unsplit_df = df.filter(~is_long).withColumns(
        {"part_no": F.lit(0), "_heading": F.lit("")}
    )

    part_cols = F.posexplode(csv_text.parts(content, RECORDS_PER_PART)).alias(
        "part_no", "content"
    )
    parts_df = (
        with_computed_columns(
            df.filter(is_long), _heading=csv_text.extract_header_text(content)
        )
        .select(*df.drop("content").columns, "_heading", part_cols)
        .withColumn(
            "_heading", F.when(F.col("part_no") > 0, F.col("_heading")).otherwise("")
        )
        .repartition(key, "part_no")
    )
    file_stats_df = (
        _with_cells(parts_df)
        .withColumns(part_stats)
        .groupBy(key)
        .agg(
            F.max("part_no").alias("part_no"),
            *[s.merge(n).alias(n) for n, s in stats.items()],
        )
        .withColumn("part_no", F.explode(F.sequence(F.lit(0), "part_no")))
    )
    # Without the hint Spark may broadcast the parts, which collects them into a single task again.
    joined_df = parts_df.join(file_stats_df.hint("shuffle_hash"), [key, "part_no"])
    return with_computed_columns(_with_cells(unsplit_df), **part_stats).unionByName(
        _with_cells(joined_df)
    )


def _malformed() -> _FileStatistic:
    has_extra_cells = F.exists("rows", lambda cells: F.size(cells) > F.size("header"))
    return _FileStatistic(F.col("rows").isNull() | has_extra_cells, F.bool_or)


def parse_files(df: DataFrame, key: str, is_long: Column | None = None) -> DataFrame:
    """Parse each file into ``header`` and ``rows`` columns.

    Both are null if the file was not found, has an unterminated quote, or has a row longer than
    its header. ``is_long`` selects the files to split into parts; without it, identifying them
    requires a second scan of all file contents.
    """
    parts_df = _profile_files(df, key, {"_malformed": _malformed()}, is_long)
    parsed_cols = {
        name: F.when(~F.col("_malformed"), F.col(name)) for name in ("header", "rows")
    }
    return parts_df.withColumns(parsed_cols).drop("_malformed")


def feature_positions(id_name: str, target_name: str) -> Column:
    """Return the header indices of all columns except the first id and the first target."""
    reserved = [
        csv_text.find_column_index(F.col("header"), name)
        for name in (id_name, target_name)
    ]
    return F.array_except(F.transform("header", lambda _, i: i), F.array(*reserved))


def _invalid_columns_statistic(
    fault: Callable[[Column], Column], positions: Column
) -> _FileStatistic:
    """Build a statistic listing the ``positions`` where any cell satisfies ``fault``."""
    return _FileStatistic(
        F.filter(
            positions, lambda i: F.exists("rows", lambda cells: fault(F.get(cells, i)))
        ),
        lambda name: F.sort_array(F.array_distinct(F.flatten(F.collect_set(name)))),
    )


def validate_files(
    df: DataFrame,
    key: str,
    id_name: str,
    target_name: str,
    signature: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``header`` and ``rows``, plus the file-level ``verdict``, ``offenders`` and ``n_rows``.

    The verdict is the first validation rule the file fails. If ``signature`` is given, the file
    must also have exactly those features, in any order and with only finite values, so that it can
    be combined with other files.
    """
    header = F.col("header")
    feature_indices = feature_positions(id_name, target_name)
    labels = bind(
        csv_text.find_column_index(header, target_name),
        lambda i: F.transform("rows", lambda cells: F.get(cells, i)),
    )
    stats = {
        "_malformed": _malformed(),
        "_n_rows": _FileStatistic(F.array_size("rows").cast("bigint"), F.sum),
        "_first_label": _FileStatistic(F.array_min(labels), F.min),
        "_last_label": _FileStatistic(F.array_max(labels), F.max),
        "_gaps": _invalid_columns_statistic(
            csv_text.is_missing, F.transform(header, lambda _, i: i)
        ),
        "_texts": _invalid_columns_statistic(
            lambda cell: ~csv_text.is_number(cell), feature_indices
        ),
    }

    def get_column_names(positions_col: str) -> Column:
        return F.transform(positions_col, lambda i: F.get(header, i))

    missing_cols = F.array_except(F.lit(sorted([id_name, target_name])), header)
    offenders = {
        "missing_columns": missing_cols,
        "missing_values": get_column_names("_gaps"),
        "non_numeric": get_column_names("_texts"),
    }
    rules = {
        "not_found": F.col("content").isNull(),
        "malformed": F.col("_malformed"),
        "missing_columns": F.size(missing_cols) > 0,
        "no_rows": F.col("_n_rows") == 0,
        "missing_values": F.size("_gaps") > 0,
        "one_class": F.col("_first_label") == F.col("_last_label"),
        "no_features": F.size(feature_indices) == 0,
        "non_numeric": F.size("_texts") > 0,
    }
    if signature is not None:
        stats["_infinities"] = _invalid_columns_statistic(
            lambda x: ~is_finite(x.try_cast("double")), feature_indices
        )
        expected_cols = F.lit([id_name, target_name, *signature])
        rules["other_columns"] = F.sort_array(header) != F.sort_array(expected_cols)
        rules["infinite_values"] = F.size("_infinities") > 0
        offenders["infinite_values"] = get_column_names("_infinities")

    validated_df = with_computed_columns(
        _profile_files(df, key, stats), verdict=first_matching_case(rules, VALID)
    )
    cases = [
        F.when(F.col("verdict") == verdict, names)
        for verdict, names in offenders.items()
    ]
    return validated_df.withColumns(
        {
            "offenders": F.coalesce(*cases, F.array()),
            "n_rows": F.when(~F.col("_malformed"), F.col("_n_rows")),
        }
    ).drop(*stats)


def build_validation_error(
    verdict: str, offenders: Sequence[str], subject: str
) -> Exception:
    """Build the error for a rejected file or dataset, with its verdict and offending columns."""
    if verdict == "not_found":
        return FileNotFoundError(f"{subject} was not found.")
    message = f"{subject} is rejected as {verdict}"
    if verdict in _BROKEN_RULE:
        return build_rule_error(_BROKEN_RULE[verdict], offenders, f", so {message}")
    return ValueError(f"{message}: {list(offenders)}." if offenders else f"{message}.")


def require_valid_files(validated_df: DataFrame, key: str) -> None:
    """Raise an error for the first invalid file in the output of ``validate_files``."""
    rejected_df = validated_df.filter(F.col("verdict") != VALID).select(
        key, "verdict", "offenders"
    )
    if first := rejected_df.orderBy(key).first():
        raise build_validation_error(first.verdict, first.offenders, repr(first[key]))


def _first_row_no() -> Column:
    """Return the file row number of a part's first data row. The header is record 0 of part 0."""
    return F.greatest(F.col("part_no").cast("bigint") * RECORDS_PER_PART, F.lit(1))


def with_examples(
    validated_df: DataFrame, target_name: str, signature: Sequence[str]
) -> DataFrame:
    """Add ``examples`` to valid files: each row's ``row_no``, ``label`` and feature ``values``."""
    positions = [
        csv_text.find_column_index(F.col("header"), name)
        for name in (target_name, *signature)
    ]

    def build_examples(indices: Column) -> Column:
        def build_example(cells: Column, row_index: Column) -> Column:
            label, *values = (F.get(cells, indices[i]) for i in range(len(positions)))
            features = F.array(*values).cast("array<double>")
            return build_struct(
                row_no=_first_row_no() + row_index, label=label, values=features
            )

        return F.transform("rows", build_example)

    is_valid = F.col("verdict") == VALID
    return validated_df.withColumn(
        "examples", F.when(is_valid, bind(F.array(*positions), build_examples))
    )


def extract_named_columns(
    parsed_df: DataFrame, keep: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Explode files into data rows, numbered from 1 per file, and extract the named columns.

    ``columns`` maps header names to output columns. Columns missing from a file are null.
    """
    positions = F.array(
        *[csv_text.find_column_index(F.col("header"), name) for name in columns]
    )
    rows_df = parsed_df.withColumn("_at", positions).select(
        *keep, "_at", "part_no", F.posexplode("rows").alias("_index", "cells")
    )
    cols = [
        F.get("cells", F.col("_at")[i]).alias(name)
        for i, name in enumerate(columns.values())
    ]
    return rows_df.select(
        *keep, (_first_row_no() + F.col("_index")).alias("row_no"), *cols, "cells"
    )
