"""Parse CSV content stored in a string column.

Spark's CSV reader expects the same header in every file and does not report rows with extra cells
or unclosed quotes. Uploads vary by file and must be validated for exactly those errors, so they
are parsed with regular expressions instead. All patterns are possessive, so they run in linear
time and constant stack space on files of any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coppice.functions.values import bind

# Strings treated as missing values. These match the default NA values in pandas.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_BYTE_ORDER_MARK = "\ufeff"
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_CELL_PREFIX = rf'(?:"{_QUOTED_CONTENT}"|(?!"))'
_CELL = rf"{_CELL_PREFIX}(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"{_CELL}(?:,{_CELL})*+"
_NEXT_RECORD = rf"(?:\r?\n)*+(?!\z){_RECORD}(?:\r?\n|\z)"

_INTEGER = r"\A *+[+-]?\d++ *+\z"
_NUMBER = r"(?i)\A *+[+-]?(?:(?:\d++\.?+\d*+|\.\d++)(?:e[+-]?\d++)?|inf(?:inity)?) *+\z"
_BOOLEAN = r"(?i)\A(?:true|false)\z"


def _normalize_content(content: Column) -> Column:
    """Strip the byte-order mark (BOM) and append a trailing newline."""
    start = F.when(content.startswith(_BYTE_ORDER_MARK), 2).otherwise(1)
    return F.concat(F.substr(content, start), F.lit("\n"))


def _remove_empty(strings: Column) -> Column:
    return F.array_remove(strings, "")


def split_lines(text: Column) -> Column:
    """Split text into non-empty physical lines on LF or CRLF, ignoring CSV quoting."""
    return _remove_empty(F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n"))


def split_line_blocks(content: Column, lines_per_block: int) -> Column:
    """Strip the BOM and split content into blocks of up to ``lines_per_block`` physical lines."""
    pattern = rf"\G((?:[^\n]*+\n){{1,{lines_per_block}}}+)"
    return F.regexp_extract_all(_normalize_content(content), F.lit(pattern))


def _unquote_cell(cell: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_CONTENT})"(.*)'
    unescaped = F.replace(F.regexp_extract(cell, pattern, 1), F.lit('""'), F.lit('"'))
    trailing = F.regexp_extract(cell, pattern, 2)
    return F.when(cell.startswith('"'), F.concat(unescaped, trailing)).otherwise(cell)


def _split_quoted_cells(line: Column) -> Column:
    pattern = F.lit(rf"\G({_CELL_PREFIX}[^,]*+),")
    return F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(",")), pattern), _unquote_cell
    )


def _has_balanced_quotes(normalized_content: Column) -> Column:
    return normalized_content.rlike(rf"\A(?:{_RECORD}\r?\n)*+\z")


def has_unclosed_quote(content: Column) -> Column:
    """Check whether the content ends inside a quoted cell."""
    return content.contains('"') & ~_has_balanced_quotes(_normalize_content(content))


def has_records(content: Column) -> Column:
    return ~content.rlike(rf"\A{_BYTE_ORDER_MARK}?+(?:\r?\n)*+\z")


def records(content: Column) -> Column:
    """A file's header and rows as lists of cells; null if it is null or a quote never closes."""

    def parse_records(text: Column) -> Column:
        unquoted_records = F.transform(
            split_lines(text), lambda line: F.split(line, ",")
        )
        logical_lines = F.regexp_extract_all(text, F.lit(rf"\G({_RECORD})\r?\n"))
        quoted_records = F.transform(_remove_empty(logical_lines), _split_quoted_cells)
        return F.when(~text.contains('"'), unquoted_records).when(
            _has_balanced_quotes(text), quoted_records
        )

    return bind(_normalize_content(content), parse_records)


def extract_header_text(content: Column) -> Column:
    """Return the raw content up to the end of the header record."""
    return F.regexp_extract(content, rf"\A{_BYTE_ORDER_MARK}?+{_NEXT_RECORD}", 0)


def parts(content: Column, records_per_chunk: int) -> Column:
    """Split content every ``records_per_chunk`` records. Any unparsed tail is the last chunk."""
    chunk_pattern = (
        rf"(?:\A{_BYTE_ORDER_MARK})?+(?:{_NEXT_RECORD}){{1,{records_per_chunk}}}+"
    )
    return F.regexp_extract_all(content, F.lit(rf"(?s)\G({chunk_pattern}|.++)"))


def find_column_index(header: Column, name: str) -> Column:
    """Return the zero-based index of the first column called ``name``, or -1 if not found."""
    return (F.array_position(header, name) - 1).cast("int")


def is_missing(cell: Column) -> Column:
    return cell.isNull() | F.array_contains(F.lit(list(MISSING_TOKENS)), cell)


def is_integer(cell: Column) -> Column:
    return as_integer(cell).isNotNull()


def is_number(cell: Column) -> Column:
    return cell.rlike(_NUMBER)


def is_boolean(cell: Column) -> Column:
    return cell.isNotNull() & cell.rlike(_BOOLEAN)


def as_integer(cell: Column) -> Column:
    return F.when(cell.rlike(_INTEGER), cell.try_cast("bigint"))


def as_number(cell: Column) -> Column:
    """Cast the cell to double. The regex rejects Java-specific literals such as ``1d``."""
    return F.when(is_number(cell), cell.try_cast("double"))


def as_text(cell: Column) -> Column:
    return F.when(~is_missing(cell), cell)


def inferred_type(cell: Column) -> Column:
    """Aggregate: infer the narrowest type that fits every cell, or string if there are none.

    A missing value widens an integer column to double and a boolean column to string.
    """
    return (
        F.when(F.every(is_integer(cell)), "bigint")
        .when(F.every(is_number(cell) | is_missing(cell)), "double")
        .when(F.every(is_boolean(cell)), "boolean")
        .otherwise("string")
    )
