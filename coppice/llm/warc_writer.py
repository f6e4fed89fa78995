"""Write web pages as WARC transactions: a request, a response or revisit, and metadata."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.llm.tables import pick
from coppice.llm.warc_format import compress_record, payload_digest
from coppice.operators.joins import salted_lookup_join
from coppice.runtime import checkpoint
from coppice.sources import files

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "page-id"

# Estimated bytes per original, excluding its URL. Small lookups are broadcast to avoid shuffling payloads.
ORIGINAL_BYTES = 128
MAX_BROADCAST_BYTES = 64 << 20


def _encode_target_uri(url: str | None) -> str:
    return quote(url, safe=punctuation) if url else "about:blank"


def _record_id(
    record_type: str, page_id: int | None, url: str | None, digest: str
) -> str:
    """Build a deterministic id, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, json.dumps([record_type, page_id, url, digest])).urn}>"


def _build_page_records(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
    date: str,
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` for a page's request, response or revisit, and metadata records."""
    digest = payload_digest(payload)
    target_uri = _encode_target_uri(url)

    def build_headers(record_type: str, content_type: str) -> dict[str, str]:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": _record_id(record_type, page_id, url, digest),
            "WARC-Date": date,
            "WARC-Target-URI": target_uri,
            "Content-Type": content_type,
        }

    capture_headers = build_headers("response", "application/http; msgtype=response")
    capture_headers["WARC-Payload-Digest"] = f"sha1:{digest}"
    concurrent_to = {"WARC-Concurrent-To": capture_headers["WARC-Record-ID"]}
    response = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if original in (None, {"page_id": page_id, "url": url}):
        response += payload
    else:
        capture_headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id("response", **original, digest=digest),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }

    host, _, path = target_uri.partition("#")[0].partition("://")[2].partition("/")
    request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    fields = "" if page_id is None else f"{PAGE_ID_FIELD}: {page_id}\r\n"
    yield build_headers(
        "request", "application/http; msgtype=request"
    ) | concurrent_to, request.encode()
    yield capture_headers, response
    yield build_headers(
        "metadata", "application/warc-fields"
    ) | concurrent_to, fields.encode()


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original``, the first page by id and URL in each group of duplicate payloads."""
    hashed_pages = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
    page = F.struct("page_id", "url").alias("page")
    first_page = F.min(F.struct(F.col("page_id").isNull(), page))["page"].alias(
        "original"
    )
    groups = hashed_pages.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    duplicate_groups = (
        groups.agg(first_page, F.count("*").alias("n_pages"))
        .filter("n_pages > 1")
        .drop("n_pages")
    )
    originals = checkpoint(duplicate_groups)
    row_bytes = ORIGINAL_BYTES + F.zeroifnull(F.octet_length("original.url"))
    if originals.agg(F.zeroifnull(F.sum(row_bytes))).first()[0] <= MAX_BROADCAST_BYTES:
        return hashed_pages.join(F.broadcast(originals), "content", "left").drop(
            "content"
        )
    return salted_lookup_join(
        hashed_pages, originals, ["content"], row_id=["page_id", "url"]
    ).drop("content")


def write_pages(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression_level: int = 3,
) -> None:
    """Write ``(page_id, url, html)`` rows to a new directory, as one ``.warc.gz`` file per task.

    The payload is the UTF-8 encoded HTML. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the lowest id is written as a response and the rest as revisits
    (null ids last, ties broken by URL). The metadata record holds the page id. Files are renamed
    into place once complete, so failed or retried tasks leave no partial or duplicate archives.

    Null HTML becomes an empty payload, a null or empty URL becomes ``about:blank``, and pages are
    never truncated. Duplicate rows produce records with the same ids, which readers deduplicate.
    Other columns are ignored, and empty input produces an empty directory.
    """
    spark = pages.sparkSession
    if files.exists(spark, output_dir):
        raise FileExistsError(f"'{output_dir}' exists already.")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    uri = files.full_uri(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        if (first_row := next(rows, None)) is None:
            return
        filesystem, root = files.resolve_uri_in_task(uri)
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            for page in chain([first_row], rows):
                for headers, block in _build_page_records(**page, date=date):
                    file.write(compress_record(headers, block, compression_level))
        file_name = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
        filesystem.move(temp_path, f"{root}/{file_name}")
        yield pa.record_batch({"name": [file_name]})

    payloads = pick(pages, page_id="bigint", url="string", html="string").select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    pages_with_originals = _with_originals(payloads, min_revisit_bytes)
    files.make_folder(spark, output_dir)
    pages_with_originals.mapInArrow(write_partition, "name string").write.format(
        "noop"
    ).mode("append").save()
