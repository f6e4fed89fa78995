"""Strict reader for tables stored as CSV files of any size with a common header."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions import csv_text
from coppice.functions.values import deduplicate_names, first_matching_case
from coppice.operators.reshape import with_computed_columns
from coppice.runtime import scratch_folder
from coppice.sources.csv_folder import PART_BYTES, read_parts
from coppice.sources.tables import write_and_read

# Composite key of a row: file name, byte offset of the part, and row index within the part.
ROW_POSITION_COLUMNS = ("name", "start", "row_no")

_CONVERSIONS = {
    "bigint": csv_text.as_integer,
    "double": csv_text.as_number,
    "boolean": lambda cell: cell.cast("boolean"),
    "string": csv_text.as_text,
}


@dataclass(frozen=True)
class CsvTables:
    """One or more multi-file CSV tables, parsed once and stored partitioned by ``table``."""

    parts: DataFrame

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        path: str,
        table_expr: Column,
        part_bytes: int = PART_BYTES,
    ) -> CsvTables:
        """Parse CSV files. ``table_expr`` maps each file's ``name`` to a non-empty table name."""
        is_first_part = F.col("start") == 0
        parsed_df = with_computed_columns(
            read_parts(spark, path, part_bytes),
            records=csv_text.records(F.col("content")),
        )
        data_rows = F.slice(
            "records", 1 + is_first_part.cast("int"), F.array_size("records")
        )
        parts_df = parsed_df.select(
            "name",
            "start",
            F.when(is_first_part, F.coalesce(F.get("records", 0), F.array())).alias(
                "header"
            ),
            data_rows.alias("rows"),
            F.array_size(data_rows).alias("n_rows"),
            F.array_max(F.transform("records", lambda cells: F.size(cells))).alias(
                "widest"
            ),
            table_expr.alias("table"),
        )
        return cls(
            write_and_read(parts_df, f"{scratch_folder(spark, 'csv')}/parts", "table")
        )

    def shapes(self) -> DataFrame:
        """Summarize each table as ``(table, malformed, headers_differ, header, n_rows)``.

        ``malformed`` holds the parse error message, or null if there is none.
        """
        parse_error = first_matching_case(
            {
                "a quote never closes": F.bool_or(F.col("n_rows").isNull()),
                "a row has more cells than the header": F.max("widest")
                > F.size(F.max("header")),
            }
        )
        file_stats_df = self.parts.groupBy("table", "name").agg(
            F.concat(parse_error, F.format_string(" in '%s'", "name")).alias(
                "malformed"
            ),
            F.max("header").alias("header"),
            F.sum("n_rows").alias("n_rows"),
        )
        return file_stats_df.groupBy("table").agg(
            F.min("malformed").alias("malformed"),
            (F.min("header") != F.max("header")).alias("headers_differ"),
            F.max("header").alias("header"),
            F.sum("n_rows").alias("n_rows"),
        )

    def rows(self) -> DataFrame:
        """Return ``table``, ``ROW_POSITION_COLUMNS`` and the ``cells`` array for each data row."""
        exploded_rows = F.posexplode("rows").alias("row_no", "cells")
        return self.parts.select("table", "name", "start", exploded_rows)


def read_csv_table(
    spark: SparkSession, path: str, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Read a CSV file, or all files under a folder, into a single typed DataFrame.

    The schema is inferred from all cells, and common missing-value markers become null. Short rows
    are padded with nulls, and duplicate column names get a numeric suffix. Rows with more cells
    than the header, unclosed quotes and mismatched headers raise ``ValueError``.
    """
    tables = CsvTables.read(spark, path, F.lit("whole"), part_bytes)
    shape = tables.shapes().first()
    if shape is None:
        raise FileNotFoundError(f"There is no file at '{path}'.")
    if shape.malformed or shape.headers_differ:
        raise ValueError(
            f"'{path}' is no CSV table: {shape.malformed or 'the headers differ'}."
        )

    df = tables.rows()
    cells = [F.get("cells", index) for index in range(len(shape.header))]
    (dtypes,) = df.agg(F.array(*map(csv_text.inferred_type, cells))).first()
    columns = zip(deduplicate_names(shape.header), dtypes, cells)
    return df.select(
        *[_CONVERSIONS[dtype](cell).alias(name) for name, dtype, cell in columns]
    )
