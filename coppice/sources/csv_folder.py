"""Read and write folders of CSV files as raw text, with one row per file or per file split.

Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``, and list
all files in a single process. Per-file validation must not miss any file, so this module lists and
reads them directly in tasks.
"""

from __future__ import annotations

import io
import math
import re
import uuid
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coppice.functions import csv_text
from coppice.runtime import checkpoint
from coppice.sources import files

PART_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
TASK_BYTES = 64 << 20

# Standard CSV quoting, preserving leading and trailing whitespace in cells.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Non-data files left by writers: commit markers, checksums and temporary files.
_BOOKKEEPING = re.compile(
    r"(^|/)(_SUCCESS$|_COMMITTED$|_temporary/|\.[^/]*\.(crc|unfinished)$)"
)

# File systems where partially written files are visible to readers.
_WRITTEN_IN_PLACE = ("local", "hdfs")


def write_files(contents_df: DataFrame, folder: str) -> None:
    """Write each ``(name, content)`` row as a file, byte for byte, skipping null content.

    Each write is atomic, so a failed or duplicate task attempt leaves no partial output file.
    """
    files.make_folder(contents_df.sparkSession, folder)
    uri = files.full_uri(contents_df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = files.resolve_uri_in_task(uri)
        make_folder = cache(filesystem.create_dir)
        temp_path = f"{root}/.{uuid.uuid4().hex}.unfinished"
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"]):
                path = f"{root}/{name}"
                write_path = (
                    temp_path if filesystem.type_name in _WRITTEN_IN_PLACE else path
                )
                with filesystem.open_output_stream(
                    write_path, compression=None
                ) as file:
                    file.write(content.as_buffer())
                if write_path != path:
                    make_folder(path.rpartition("/")[0])
                    filesystem.move(write_path, path)
            yield batch.select(["name"])

    non_null_df = contents_df.select("name", "content").filter(
        F.col("content").isNotNull()
    )
    non_null_df.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()


def _repartition_by_key(
    rows: DataFrame, *key: str, tasks: int | None = None
) -> DataFrame:
    """Repartition by ``key`` into ``tasks`` partitions (default: the shuffle partition count).

    The explicit count stops AQE from coalescing the small partitions.
    """
    tasks = tasks or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, *key)


def _list_files(spark: SparkSession, uri: str) -> DataFrame:
    """List ``(name, path, n_bytes)`` for a file or folder tree, scanning subfolders in parallel."""
    schema = pa.schema(
        {"name": pa.string(), "path": pa.string(), "n_bytes": pa.int64()}
    )

    def to_batch(entries: list[fs.FileInfo], root: str) -> pa.RecordBatch:
        rows = [
            {"name": name, "path": entry.path, "n_bytes": entry.size}
            for entry in entries
            if not _BOOKKEEPING.search(
                name := entry.path[len(root) + 1 :] or entry.base_name
            )
        ]
        return pa.RecordBatch.from_pylist(rows, schema)

    def list_top_level(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = files.resolve_uri_in_task(uri)
        info = filesystem.get_file_info(root)
        yield to_batch(
            [info] if info.is_file else filesystem.get_file_info(fs.FileSelector(root)),
            root,
        )

    def list_subfolders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = files.resolve_uri_in_task(uri)
        for batch in batches:
            yield batch.drop_null()
            for folder in batch["path"].filter(batch["n_bytes"].is_null()).to_pylist():
                entries = filesystem.get_file_info(
                    fs.FileSelector(folder, recursive=True)
                )
                yield to_batch(entries, root).drop_null()

    schema_ddl = "name string, path string, n_bytes bigint"
    top_level_df = spark.range(1, numPartitions=1).mapInArrow(
        list_top_level, schema_ddl
    )
    return _repartition_by_key(top_level_df, "name").mapInArrow(
        list_subfolders, schema_ddl
    )


def _lines_starting_in(file: pa.NativeFile, start: int, stop: int) -> bytes:
    if start == 0 and stop >= file.size():
        with file:
            return file.read()
    with io.BufferedReader(file) as stream:
        if start:
            stream.seek(start - 1)
            stream.readline()
        data = stream.read(max(stop - stream.tell(), 0))
        return data if data.endswith(b"\n") or not data else data + stream.readline()


def _with_content(
    ranges_df: DataFrame, uri: str, tasks: int | None = None
) -> DataFrame:
    """Add a ``content`` column with the lines of ``path`` that begin in bytes ``[start, stop)``."""

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, _ = files.resolve_uri_in_task(uri)
        for batch in batches:
            buffer, n_bytes = [], 0
            for n_read, row in enumerate(batch.to_pylist(), 1):
                file = filesystem.open_input_file(row["path"])
                buffer.append(_lines_starting_in(file, row["start"], row["stop"]))
                n_bytes += len(buffer[-1])
                if n_bytes >= BATCH_BYTES or n_read == len(batch):
                    content = pa.array(buffer, pa.binary())
                    yield batch[n_read - len(buffer) : n_read].append_column(
                        "content", content
                    )
                    buffer, n_bytes = [], 0

    schema = f"{ranges_df.schema.toDDL()}, content binary"
    df = _repartition_by_key(ranges_df, "name", "start", tasks=tasks).mapInArrow(
        read_ranges, schema
    )
    return df.withColumn("content", F.col("content").cast("string"))


def read_files(
    spark: SparkSession, folder: str, long_above: int | None = None
) -> DataFrame:
    """Read every data file under a folder, including hidden ones, as a ``(name, content)`` row.

    If ``long_above`` is set, the task count is derived from the listed file sizes, and an
    ``is_long`` column flags files larger than that many bytes. Filtering on it prunes the other
    files without opening them.
    """
    files.require_exists(spark, folder, "folder of CSV files")
    uri = files.full_uri(spark, folder)
    ranges_df = _list_files(spark, uri).selectExpr(
        "name", "path", "0L AS start", "n_bytes AS stop"
    )
    if long_above is None:
        return _with_content(ranges_df, uri).select("name", "content")

    listing_df = checkpoint(ranges_df)
    size = F.col("stop")
    size_filters = {False: size <= long_above, True: size > long_above}
    totals = listing_df.agg(
        *[F.sum(F.when(cond, size)) for cond in size_filters.values()]
    ).first()

    def read_size_group(is_long: bool, n_bytes: int | None) -> DataFrame:
        cores = spark.sparkContext.defaultParallelism
        tasks = 1 if n_bytes is None else max(cores, math.ceil(n_bytes / TASK_BYTES))
        contents_df = _with_content(
            listing_df.filter(size_filters[is_long]), uri, tasks
        )
        return contents_df.select("name", "content", F.lit(is_long).alias("is_long"))

    small_files_df, large_files_df = map(read_size_group, size_filters, totals)
    return small_files_df.union(large_files_df)


def _content_with_bom_guard() -> Column:
    """Prepend a newline to non-initial parts so their first character is never read as a BOM."""
    return F.concat(F.when(F.col("start") > 0, "\n").otherwise(""), "content")


def _align_chunks_to_records(chunks_df: DataFrame, uri: str) -> DataFrame:
    """Merge each chunk that starts in a quoted cell or before the header into the previous chunk.

    Each chunk is parsed twice, assuming it starts outside and then inside quotes. This shows
    whether it preserves, toggles or resets the quote state, so the actual state at each boundary
    can be derived from these transitions without the text.
    """
    transitions_df = _with_content(chunks_df, uri).select(
        *chunks_df.columns,
        csv_text.has_unclosed_quote(_content_with_bom_guard()).alias("from_outside"),
        csv_text.has_unclosed_quote(F.concat(F.lit('" '), "content")).alias(
            "from_inside"
        ),
        csv_text.has_records(F.col("content")).alias("has_records"),
    )
    file_window = Window.partitionBy("name").orderBy("start")
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    toggle_parity = F.count_if(from_outside & ~from_inside).over(file_window) % 2 == 1
    reset_state = F.when(from_outside == from_inside, from_outside != F.col("flipped"))
    base_state = F.coalesce(
        F.last(reset_state, ignorenulls=True).over(file_window), F.lit(False)
    )
    is_part_start = ~F.lag("is_open").over(file_window) & F.bool_or("has_records").over(
        preceding
    )
    # An unclosed quote is detectable in the chunk where it opens, so skip the remaining chunks.
    stop = F.when(
        F.max_by("is_open", "start"), F.min(F.when(F.col("is_open"), F.col("stop")))
    )
    return (
        transitions_df.withColumn("flipped", toggle_parity)
        .withColumn("is_open", base_state != F.col("flipped"))
        .withColumn("part_no", F.count_if(is_part_start).over(file_window))
        .groupBy("name", "path", "part_no")
        .agg(F.min("start").alias("start"), stop.otherwise(F.max("stop")).alias("stop"))
        .drop("part_no")
    )


def read_parts(
    spark: SparkSession, path: str, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Read a CSV file or folder as ``(name, start, content)`` parts split on record boundaries.

    Each part is roughly ``part_bytes`` in size, even when quoted cells contain line breaks. The
    part at offset 0 contains the header.
    """
    files.require_exists(spark, path, "CSV data")
    uri = files.full_uri(spark, path)
    last_byte = F.greatest(F.col("n_bytes") - 1, F.lit(0))
    start_offsets = F.explode(F.sequence(F.lit(0), last_byte, F.lit(part_bytes)))
    chunks_df = checkpoint(_list_files(spark, uri)).withColumn("start", start_offsets)
    chunks_df = chunks_df.withColumn("stop", F.col("start") + part_bytes)
    is_large = F.col("n_bytes") > part_bytes
    small_df, large_df = (
        chunks_df.filter(cond).drop("n_bytes") for cond in (~is_large, is_large)
    )
    parts_df = _with_content(
        small_df.unionByName(_align_chunks_to_records(large_df, uri)), uri
    )
    return parts_df.select("name", "start", _content_with_bom_guard().alias("content"))
