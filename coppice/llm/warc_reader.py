"""Read WARC archives and assemble their records into one nested row per capture.

The records of one fetch may appear in any order and in different files. They are linked by
``WARC-Concurrent-To``, which crawlers set on the request, the response or both.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coppice.llm.tables import pick
from coppice.llm.warc_format import (
    CAPTURE_TYPES,
    payload_digest,
    read_stream,
    split_block,
)
from coppice.operators.joins import salted_lookup_join
from coppice.runtime import checkpoint, scratch_folder
from coppice.sources import files

BATCH_BYTES = 8 << 20
BATCH_RECORDS = 8_192

RECORD_FIELDS = {
    "record_id": "string",
    "record_type": "string",
    "concurrent_to": "array<string>",
    "headers": "map<string, string>",
    "http_head": "string",
    "payload": "binary",
    "payload_bytes": "bigint",
    "payload_digest": "string",
}


def _iter_file_records(uri: str, bodies: bool) -> Iterator[dict]:
    filesystem, path = files.resolve_uri_in_task(uri)
    with filesystem.open_input_stream(path) as file:
        for record_index, (headers, block) in enumerate(
            read_stream(io.BufferedReader(file), uri)
        ):
            http_head, payload = split_block(headers, block)
            record_type = headers.pop("warc-type", None)
            yield {
                "record_id": headers.pop("warc-record-id", f"<{uri}#{record_index}>"),
                "record_type": record_type,
                "concurrent_to": headers.pop("warc-concurrent-to", "").split(),
                "headers": headers,
                "http_head": http_head,
                "payload": (
                    payload if bodies or record_type not in CAPTURE_TYPES else None
                ),
                "payload_bytes": len(payload),
                "payload_digest": payload_digest(payload),
            }


def read_records(spark: SparkSession, path: str, *, bodies: bool = True) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at a path into one ``RECORD_FIELDS`` row per record.

    Files are streamed, so they may be of any size. Payload size and base32 SHA-1 are computed, not
    copied from headers. If ``bodies`` is false, capture payloads are omitted but their size and
    digest are kept. Missing ids are generated from the file URI and record index. A malformed file
    raises an error.
    """
    files.require_exists(spark, path, "WARC archives")
    spark_schema = StructType.fromDDL(", ".join(map(" ".join, RECORD_FIELDS.items())))
    arrow_schema = to_arrow_schema(spark_schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
            for record in _iter_file_records(uri, bodies):
                buffer.append(record)
                n_bytes += record["payload_bytes"]
                if n_bytes >= BATCH_BYTES or len(buffer) >= BATCH_RECORDS:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    warc_files = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    return warc_files.select("_metadata.file_path").mapInArrow(
        read_partition, spark_schema
    )


def _is_capture() -> Column:
    return F.col("record_type").isin(*CAPTURE_TYPES)


def _resolve_related_records(records: DataFrame) -> DataFrame:
    """Return ``(record_id, capture_id)`` for request and metadata records linked to a capture.

    Runs a breadth-first search from the captures, so metadata that references only the request
    still resolves to the response. Ties between equidistant captures go to the lowest id.
    """
    references = records.select(
        "record_id", F.explode("concurrent_to").alias("neighbour")
    )
    edges = references.union(references.select("neighbour", "record_id"))
    frontier = records.where(_is_capture()).selectExpr(
        "record_id", "record_id AS capture_id"
    )
    resolved = frontier.limit(0)
    while True:
        edges = checkpoint(
            salted_lookup_join(
                edges, frontier, ["record_id"], "left_anti", row_id=["neighbour"]
            )
        )
        if not edges.count():
            return resolved
        neighbours = frontier.withColumnRenamed("record_id", "neighbour")
        candidates = salted_lookup_join(
            edges, neighbours, ["neighbour"], "inner", row_id=["record_id"]
        )
        min_capture_id = F.min("capture_id").alias("capture_id")
        frontier = checkpoint(candidates.groupBy("record_id").agg(min_capture_id))
        if not frontier.count():
            return resolved
        resolved = resolved.union(frontier)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return ``(capture_id, target_uri, captured_at, response, requests, metadata)`` per capture.

    A capture is a response, revisit or resource record, with arrays of its concurrent request and
    metadata records sorted by id. ``records`` is scanned more than once, so it should be
    materialized. Other record types do not describe a fetch and are dropped.

    An orphaned request or metadata record gets its own row, with a null ``response``. Records are
    deduplicated by id, and those with a null id or type are dropped. Other columns are ignored, and
    empty input produces empty output.
    """
    records = pick(records, **RECORD_FIELDS).dropna(subset="record_id")
    records = records.where(
        _is_capture() | F.col("record_type").isin("request", "metadata")
    )
    linked_records = records.dropDuplicates(["record_id"]).join(
        _resolve_related_records(records), "record_id", "left"
    )
    record_struct = F.struct(
        *[name for name in RECORD_FIELDS if name != "concurrent_to"]
    )

    def compare_by_id(left: Column, right: Column) -> Column:
        return F.when(left["record_id"] < right["record_id"], -1).otherwise(1)

    def collect_sorted(condition: Column) -> Column:
        return F.array_sort(
            F.collect_list(F.when(condition, record_struct)), compare_by_id
        )

    captures = linked_records.groupBy(
        F.coalesce("capture_id", "record_id").alias("capture_id")
    ).agg(
        F.get(collect_sorted(_is_capture()), 0).alias("response"),
        collect_sorted(F.col("record_type") == "request").alias("requests"),
        collect_sorted(F.col("record_type") == "metadata").alias("metadata"),
    )
    headers = F.coalesce("response", F.get("requests", 0), F.get("metadata", 0))[
        "headers"
    ]
    return captures.select(
        "capture_id",
        F.btrim(headers["warc-target-uri"], F.lit("<>")).alias("target_uri"),
        F.try_to_timestamp(headers["warc-date"]).alias("captured_at"),
        "response",
        "requests",
        "metadata",
    )


def read_captures(spark: SparkSession, path: str, *, bodies: bool = True) -> DataFrame:
    """Read captures from the archives at a path, decompressing and parsing each archive once."""
    staging_path = f"{scratch_folder(spark, 'warc')}/records"
    records = read_records(spark, path, bodies=bodies)
    records.write.parquet(staging_path)
    return assemble_captures(spark.read.schema(records.schema).parquet(staging_path))


def metadata_field(name: str) -> Column:
    """Extract the first value of a field from a capture's ``metadata`` records, or null."""
    pattern = F.lit(rf"(?im)^\Q{name}\E:[ \t]*([^\r\n]*)")
    values = F.transform(
        "metadata",
        lambda record: F.regexp_extract_all(record["payload"].cast("string"), pattern),
    )
    return F.get(F.flatten(values), 0)


def with_original(captures: DataFrame, *fields: Column | str) -> DataFrame:
    """Add ``original``, a struct of the given fields of the capture that a revisit refers to."""
    originals = captures.select(
        F.col("capture_id").alias("refers_to_id"), F.struct(*fields).alias("original")
    )
    keyed_captures = captures.withColumn(
        "refers_to_id", F.col("response.headers")["warc-refers-to"]
    )
    resolved = salted_lookup_join(
        keyed_captures, originals, ["refers_to_id"], row_id=["capture_id"]
    )
    return resolved.drop("refers_to_id")
