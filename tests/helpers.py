"""Write small tables, query them with DuckDB, and compare results ignoring row order."""

from __future__ import annotations

import importlib.util
import json
import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coppice.jobs import Job
from coppice.serving.protocol import Call, Endpoint, Reply
from coppice.sources.catalog import SCHEMAS, table_path


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_path(str(output_dir), name)
        )
    return str(output_dir)


def query_duckdb(
    data_dir: str, sql: str, tables: Iterable[str] = tuple(SCHEMAS)
) -> list[dict]:
    with duckdb.connect() as connection:
        for name in tables:
            path = table_path(data_dir, name)
            if Path(path).exists():
                connection.sql(f"CREATE VIEW {name} AS FROM '{path}'")
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def get_reference_sql(job: Job) -> str | None:
    """Return a job's reference query from its sibling ``_sql`` module, or None if it has none."""
    module = f"{job.__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), f"{job.__name__.upper()}_SQL", None)


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@contextmanager
def session_settings(spark: SparkSession, settings: dict) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def records(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def _sort_key(value) -> str:
    if isinstance(value, float):
        return f"{value + 0.0:.6g}"
    if isinstance(value, dict):
        floats_last = sorted(value.values(), key=lambda item: isinstance(item, float))
        return _sort_key(floats_last)
    if isinstance(value, list):
        return "|".join(map(_sort_key, value))
    return repr(value)


def _same(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(one, dict) and isinstance(other, dict):
        return list(one) == list(other) and _same(
            list(one.values()), list(other.values())
        )
    if isinstance(one, list) and isinstance(other, list):
        return len(one) == len(other) and all(map(_same, one, other))
    return type(one) is type(other) and one == other


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that the rows are equal as multisets, with the same columns in the same order."""
    actual, expected = (
        sorted(records(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _same(
            actual_row, expected_row
        ), f"\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected)


def get_payload_rows(call: Call) -> list[list]:
    return json.loads(call.payload)["dataframe_split"]["data"]


class CallRecorder:
    """Wrap an endpoint and record its calls on disk, since they run in other processes."""

    def __init__(self, base_dir: Path, endpoint: Endpoint):
        self.folder = base_dir / f"calls-{uuid.uuid4().hex}"
        self.folder.mkdir()
        self.endpoint = endpoint

    def __call__(self, call: Call) -> Reply:
        pq.write_table(
            pa.Table.from_pylist([call._asdict()]), self.folder / uuid.uuid4().hex
        )
        return self.endpoint(call)

    @property
    def calls(self) -> list[Call]:
        return [
            Call(**pq.read_table(path).to_pylist()[0]) for path in self.folder.iterdir()
        ]
