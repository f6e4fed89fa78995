"""Tests for CSV parsing, file validation and readers. Malformed inputs are synthetic."""

from __future__ import annotations

import itertools
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from coppice.functions import csv_text
from coppice.operators import csv_checks
from coppice.operators.csv_checks import validate_files, require_valid_files
from coppice.plans import uploads
from coppice.runtime import create_local_dataframe
from coppice.sources import csv_folder
from coppice.sources.csv_folder import read_files, read_parts, write_files
from coppice.sources.csv_table import read_csv_table
from coppice.streaming import ingest
from tests.helpers import (
    assert_same_rows,
    query_duckdb,
    largest_task_share,
    get_reference_sql,
)


def parse_csv_by_character(text: str) -> list[list[str]] | None:
    text += "\n"
    records = []
    fields = []
    field = ""
    state = "start"
    pos = 0
    line_start = 0
    while pos < len(text):
        character, step = text[pos], 1
        if state == "quoted":
            if text.startswith('""', pos):
                field, step = field + '"', 2
            elif character == '"':
                state = "plain"
            else:
                field += character
        elif state == "start" and character == '"':
            state = "quoted"
        elif character == ",":
            fields = [*fields, field]
            field = ""
            state = "start"
        elif text.startswith(("\n", "\r\n"), pos):
            step = 1 if character == "\n" else 2
            if pos > line_start:
                records.append([*fields, field])
            fields = []
            field = ""
            state = "start"
            line_start = pos + step
        else:
            field, state = field + character, "plain"
        pos += step
    return None if state == "quoted" else records


def make_files_df(spark, *contents):
    rows = [
        {"name": index, "content": content} for index, content in enumerate(contents)
    ]
    return create_local_dataframe(spark, rows, "name int, content string").repartition(
        4
    )


def test_parser_matches_reference_on_all_short_inputs(spark):
    texts = [
        "".join(t)
        for size in range(7)
        for t in itertools.product('a,"\r\n', repeat=size)
    ]
    content = F.col("content")
    parts = csv_text.parts(content, 2)
    parsed_df = make_files_df(spark, *texts).select(
        content,
        csv_text.records(content),
        parts,
        F.flatten(F.transform(parts, csv_text.records)),
    )
    for text, records, text_parts, records_from_parts in parsed_df.collect():
        assert records == records_from_parts == parse_csv_by_character(text), repr(text)
        assert "".join(text_parts) == text


def test_large_files_and_fields_are_not_truncated(spark):
    long_field = 'x""\n,' * 200_000
    long_file = "Id,x,Species\n" + '1,2,"a"\n' * 100_000 + f'2,3,"{long_field}"'
    validated_df = validate_files(
        make_files_df(spark, long_file), "name", "Id", "Species"
    )
    df = csv_checks.extract_named_columns(
        validated_df, ["verdict", "n_rows"], {"Species": "label"}
    )
    last_df = df.where("length(label) > 1").select(
        "verdict", "n_rows", "row_no", F.length("label")
    )
    assert [tuple(row) for row in last_df.collect()] == [
        ("valid", 100_001, 100_001, 800_000)
    ]
    assert largest_task_share(df) < 0.6


@pytest.mark.parametrize("job", uploads.JOBS + ingest.JOBS)
def test_splitting_files_preserves_results(spark, awkward_dir, monkeypatch, job):
    monkeypatch.setattr(csv_checks, "LONG_FILE_BYTES", 0)
    monkeypatch.setattr(csv_checks, "RECORDS_PER_PART", 2)
    monkeypatch.setattr(uploads, "RECORDS_PER_PART", 2)
    assert_same_rows(
        job(spark, awkward_dir), query_duckdb(awkward_dir, get_reference_sql(job))
    )


def test_as_number_accepts_only_standard_numeric_formats(spark):
    valid = {" 5 ": 5.0, "+.5": 0.5, "5.": 5.0, "-1E3": -1000.0, "-iNf": float("-inf")}
    invalid = dict.fromkeys(
        ["", ".", "1d", "1f", "0x1p3", "5,1", "nan", "1\n", "\t1", "1e", "True"]
    )
    fields_df = make_files_df(spark, *valid, *invalid)
    parsed_df = fields_df.select("content", csv_text.as_number(F.col("content")))
    assert dict(parsed_df.collect()) == valid | invalid


@pytest.mark.parametrize(
    ("content", "error", "message"),
    [
        (None, FileNotFoundError, "not found"),
        ("Id,x,Species\n1,2,a,3", ValueError, "malformed"),
        ("id,x\n1,2", ValueError, r"absent: \['Id', 'Species'\]"),
        ("Id,x,Species", ValueError, "no rows"),
        ("Id,x,Species\n1,,a\n2,one,a", ValueError, r"missing values: \['x'\]"),
        ("Id,x,Species\n1,one,a\n2,2,a", ValueError, "two classes"),
        ("Id,Species\n1,a\n2,b", ValueError, "no feature"),
        ("Id,x,Species\n1,True,a\n2,False,b", TypeError, r"not numeric: \['x'\]"),
    ],
)
def test_require_valid_files_raises_on_first_failed_check(
    spark, content, error, message
):
    files_df = make_files_df(spark, "Id,x,Species\n1,1,10\n1,inf,2", content)
    validated_df = validate_files(files_df, "name", "Id", "Species")
    require_valid_files(validated_df.where("name = 0"), "name")
    with pytest.raises(error, match=message):
        require_valid_files(validated_df, "name")


def test_file_round_trip_preserves_content(spark, tmp_path):
    contents = {
        "a b+%41.csv": 'x\r\n"\xe9\n',
        "\xf1.csv": "y",
        "empty.csv": "",
        "lost.csv": None,
    }
    contents |= dict.fromkeys(
        ["UP.CSV", "_x.csv", ".hidden", "_v1/deep/notes.txt"], "z"
    )
    folder = tmp_path / "up loads"
    write_files(
        spark.createDataFrame(contents.items(), "name string, content string"),
        str(folder),
    )
    for marker in ("_SUCCESS", ".a.csv.crc"):
        (folder / marker).touch()
    del contents["lost.csv"]
    assert dict(read_files(spark, str(folder)).collect()) == contents


@pytest.mark.parametrize("part_bytes", [1, 7])
def test_files_are_split_on_record_boundaries(spark, tmp_path, part_bytes):
    rng = random.Random(part_bytes)
    texts = [
        "".join(rng.choices('a,,""\n\n\n\r', k=rng.randrange(30))) for _ in range(300)
    ]
    for index, text in enumerate(texts):
        (tmp_path / str(index)).write_bytes(text.encode())
    parts_df = read_parts(spark, str(tmp_path), part_bytes)
    parsed = sorted(
        parts_df.withColumn("content", csv_text.records(F.col("content"))).collect()
    )
    assert len(parsed) > 1.2 * len(texts)
    for index, text in enumerate(texts):
        file_parts = [part.content for part in parsed if part.name == str(index)]
        records = None if None in file_parts else sum(file_parts, [])
        assert records == parse_csv_by_character(text), repr(text)
        assert not records or file_parts[0][0] == records[0]


def test_scan_quarantines_entire_malformed_file(spark, tmp_path):
    (tmp_path / "in" / "v1").mkdir(parents=True)
    (tmp_path / "in" / "v1" / "good.csv").write_text("Species,Id\na,1\nNA,x")
    (tmp_path / "in" / "bad.csv").write_text("Id\n1\n2,3")
    df = uploads.scan_csv_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert sorted(
        map(tuple, df.select("name", "row_no", "id", "species").collect())
    ) == [
        ("v1/good.csv", 1, 1, "a"),
        ("v1/good.csv", 2, None, None),
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert dict(quarantine_df.select("name", "content").collect()) == {
        "bad.csv": "Id\n1\n2,3"
    }


def test_scan_reads_each_file_once_regardless_of_size(spark, tmp_path, monkeypatch):
    read_count = spark.sparkContext.accumulator(0)
    original_read = csv_folder._lines_starting_in

    def counting_read(*args):
        read_count.add(1)
        return original_read(*args)

    monkeypatch.setattr(csv_folder, "_lines_starting_in", counting_read)
    monkeypatch.setattr(csv_checks, "LONG_FILE_BYTES", 6)
    folder = tmp_path / "in"
    folder.mkdir()
    assert uploads.scan_csv_folder(
        spark, str(folder), str(tmp_path / "nothing")
    ).isEmpty()
    texts = {"empty": "", "short": "Id\n1\n1", "long": "Id\n2\nNA", "bad": "Id\n3\n4,5"}
    for name, text in texts.items():
        (folder / name).write_text(text)
    df = uploads.scan_csv_folder(spark, str(folder), str(tmp_path / "out"))
    actual = sorted(map(tuple, df.select("name", "row_no", "id").collect()))
    assert actual == [
        ("long", 1, 2),
        ("long", 2, None),
        ("short", 1, 1),
        ("short", 2, 1),
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert list(map(tuple, quarantine_df.collect())) == [("bad", 0, texts["bad"])]
    assert read_count.value == len(texts)


@pytest.mark.parametrize("read", [read_files, read_csv_table])
def test_missing_path_raises(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read(spark, str(tmp_path / "nowhere"))


def test_read_csv_table_matches_pandas_values_and_types(spark, tmp_path):
    path = tmp_path / "table.csv"
    path.write_text(
        "Id,with gap,length (c.m.),flag,day,java,quoted\n"
        '1,NA,inf,True,2024-01-01,1d,"x""y, z"\n'
        "2,3,-1.5e2,false,2024-01-02,2, padded \n"
        "3,4,NaN,TRUE,2024-01-03,3\n"
    )
    df = read_csv_table(spark, str(path))
    expected = pd.read_csv(path)
    expected["quoted"] = expected["quoted"].where(expected["quoted"].notna(), None)
    pd.testing.assert_frame_equal(df.orderBy("Id").toPandas(), expected)


@pytest.mark.parametrize(
    ("name", "text", "message"),
    [
        ("b.csv", "Id,x,Species\n2,2.0,b,9\n", "more cells than the header in 'b.csv'"),
        ("b.csv", "Id,x,Species\n2,2.0,b,,9\n", "more cells than the header"),
        ("b.csv", "Id,x,Species\n2,2.0,b,\n", "more cells than the header"),
        ("b.csv", 'Id,x,Species\n2,2.0,"b\n3,3.0,c\n', "quote never closes"),
        ("b.csv", "x,Id,Species\n2.0,2,b\n", "headers differ"),
        ("_B.CSV", "", "headers differ"),
    ],
)
def test_read_csv_table_raises_if_any_file_is_invalid(
    spark, tmp_path, name, text, message
):
    (tmp_path / "a.csv").write_text("Id,x,Species\n1,1.0,a\n")
    (tmp_path / name).write_text(text)
    with pytest.raises(ValueError, match=message):
        read_csv_table(spark, str(tmp_path))
