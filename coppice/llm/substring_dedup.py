"""Deduplicate substrings across documents, using difference-cover anchors to find candidates.

A difference cover modulo a period is a set of residues whose differences give every residue. For
any two positions, some common offset smaller than the period therefore maps both to cover
positions. So two equal windows of ``w`` words contain an equal *anchor* of ``w - period + 1`` words
at the same offset, starting on a cover position in both documents.

Only anchors are hashed and shuffled for the whole corpus. Anchors shared between documents are
expanded to the windows that contain them, and a window is a duplicate if it also occurs in an
earlier document.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from coppice.llm.tables import select_texts
from coppice.llm.texts import as_bytes, slices, iter_word_batches

# Minimal difference covers, keyed by period.
COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
}

# An anchor hash collision only adds candidate windows. Duplicates are confirmed by a 64-bit window
# hash plus a checksum.
ANCHOR_BITS = 48
WINDOW_CHECK_BITS = 32

TEXT_BYTES_PER_BUCKET = 16 << 20
TEXT_BYTES_PER_PACK = 8 << 20
MAX_TASKS = 100_000
PACKS = "bucket int, settled boolean, records binary"
ID_MIXER = 0x61C8864680B583EB

# Maps each record's doc_id, and the min and max doc_id with the same hash, to a boolean mask.
DuplicatePredicate = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _hash_words(text: bytes) -> np.ndarray:
    words = chain.from_iterable(iter_word_batches(text))
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64).view(np.int64)


def _generate_hash_coefficients(n_words: int, seed: int) -> np.ndarray:
    odd_coefficients = [
        xxh3_64_intdigest(i.to_bytes(8), seed) | 1 for i in range(n_words)
    ]
    return np.array(odd_coefficients, np.uint64).view(np.int64)


def _hash_windows(
    word_hashes: np.ndarray, coefficients: np.ndarray, starts=slice(None)
) -> np.ndarray:
    """Compute multilinear hashes, modulo 2**64, of the word windows that begin at ``starts``."""
    if len(word_hashes) < len(coefficients):
        return np.empty(0, np.int64)
    return (
        np.lib.stride_tricks.sliding_window_view(word_hashes, len(coefficients))[starts]
        @ coefficients
    )


def _fast_isin(hashes: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Equivalent to ``np.isin``, but much faster on short arrays. ``targets`` must be non-empty."""
    targets = np.sort(targets)
    return targets.take(np.searchsorted(targets, hashes), mode="clip") == hashes


def _coverage_mask(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Flag positions below ``size`` in any ``[start, start + length)``. Starts may be negative."""
    start_counts = np.bincount(starts.clip(0, size), minlength=size + 1)
    end_counts = np.bincount((starts + length).clip(0, size), minlength=size + 1)
    return np.cumsum(start_counts - end_counts)[:size] > 0


@dataclass
class _Windows:
    """Hashes a text's anchors and windows and removes duplicates, for a given window length."""

    n_words: int

    def __post_init__(self) -> None:
        # A longer period gives fewer anchors, but makes them short enough to match by chance.
        self.period = max(period for period in COVERS if 2 * period - 1 <= self.n_words)
        self.in_cover = np.isin(np.arange(self.period), COVERS[self.period])
        self.anchor = _generate_hash_coefficients(
            self.n_words - self.period + 1, seed=0
        )
        self.window, self.check = (
            _generate_hash_coefficients(self.n_words, seed) for seed in (1, 2)
        )

    def _anchors(self, word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.arange(len(word_hashes) - len(self.anchor) + 1)
        starts = starts[self.in_cover[starts % self.period]]
        return starts, _hash_windows(word_hashes, self.anchor, starts) & (
            2**ANCHOR_BITS - 1
        )

    def anchor_hashes(self, text: bytes) -> np.ndarray:
        return self._anchors(_hash_words(text))[1][:, None]

    def around(self, text: bytes, shared_anchors: np.ndarray) -> np.ndarray:
        """Return a ``(hash, checksum)`` row for each window that contains a shared anchor."""
        word_hashes = _hash_words(text)
        anchor_starts, anchors = self._anchors(word_hashes)
        min_starts = (
            anchor_starts[_fast_isin(anchors, shared_anchors)] - self.period + 1
        )
        is_start = _coverage_mask(
            min_starts, self.period, max(len(word_hashes) - self.n_words + 1, 0)
        )
        checksums = _hash_windows(word_hashes, self.check, is_start) & (
            2**WINDOW_CHECK_BITS - 1
        )
        return np.column_stack(
            [_hash_windows(word_hashes, self.window, is_start), checksums]
        )

    def cut(self, text: bytes, duplicate_hashes: np.ndarray) -> tuple[bytes, int, int]:
        """Remove duplicate windows and return ``(text, original word count, words removed)``."""
        text_bytes = np.frombuffer(text, np.uint8)
        in_word = (text_bytes != 0x20) & ((text_bytes < 0x09) | (text_bytes > 0x0D))
        word_starts = np.flatnonzero(np.diff(in_word, prepend=False))[::2]
        if not len(duplicate_hashes) or len(word_starts) < self.n_words:
            return text, len(word_starts), 0
        is_duplicate = _fast_isin(
            _hash_windows(_hash_words(text), self.window), duplicate_hashes
        )
        is_removed = _coverage_mask(
            np.flatnonzero(is_duplicate), self.n_words, len(word_starts)
        )
        byte_lengths = np.diff(word_starts, prepend=0, append=len(text))
        deduped_bytes = text_bytes[
            np.repeat(np.append(True, ~is_removed), byte_lengths)
        ]
        return deduped_bytes.tobytes(), len(word_starts), int(is_removed.sum())


def _iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over ``(text, hashes)`` rows, or ``(text,)`` if there is no ``hashes`` column."""
    if "hashes" not in batch.schema.names:
        return zip(as_bytes(batch["text"]))
    ends = np.cumsum(batch["hashes"].value_lengths().fill_null(0).to_numpy())
    return zip(
        as_bytes(batch["text"]),
        np.split(batch["hashes"].flatten().to_numpy(), ends[:-1]),
    )


def _flag_duplicates(
    records: np.ndarray, verdict: DuplicatePredicate
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort ``(doc_id, *hash)`` records by document, group them by hash and flag duplicates.

    Returns the sorted records, the mask from the ``verdict`` predicate, and a mask of the first and
    last record in each group.
    """
    records = records[np.argsort(records[:, 0], kind="stable")]
    hashes = np.ascontiguousarray(records[:, 1:])
    hash_type = pa.int64() if hashes.shape[1] == 1 else pa.binary(8 * hashes.shape[1])
    hash_keys = pa.Array.from_buffers(
        hash_type, len(hashes), [None, pa.py_buffer(hashes)]
    )
    group_ids = hash_keys.dictionary_encode().indices.to_numpy()
    idx = np.arange(len(records))
    first = np.full_like(idx, len(idx))
    last = np.zeros_like(idx)
    np.minimum.at(first, group_ids, idx)
    np.maximum.at(last, group_ids, idx)
    first = first[group_ids]
    last = last[group_ids]
    doc_ids = records[:, 0]
    return (
        records,
        verdict(doc_ids, doc_ids[first], doc_ids[last]),
        (idx == first) | (idx == last),
    )


def _pack_records(
    records: np.ndarray, buckets: np.ndarray, settled: bool
) -> pa.RecordBatch:
    """Serialize records into one row per bucket, which greatly reduces the shuffle size.

    Bytes are grouped by their offset within a record, so that unused bytes compress well.
    """
    order = np.argsort(buckets, kind="stable")
    bucket_ids, starts = np.unique(buckets[order], return_index=True)
    parts = np.split(np.ascontiguousarray(records[order]).view(np.uint8), starts)[1:]
    return pa.record_batch(
        {
            "bucket": pa.array(bucket_ids, pa.int32()),
            "settled": np.full(len(bucket_ids), settled),
            "records": pa.array([part.T.tobytes() for part in parts], pa.binary()),
        }
    )


def _unpack_records(packed: pa.Table, n_longs: int) -> np.ndarray:
    parts = (
        np.frombuffer(blob, np.uint8) for blob in [b"", *packed["records"].to_pylist()]
    )
    byte_planes = np.hstack([part.reshape(8 * n_longs, -1) for part in parts])
    return np.ascontiguousarray(byte_planes.T).view(np.int64)


def _find_shared_hashes(
    docs: DataFrame,
    hash_fn: Callable,
    hash_width: int,
    verdict: DuplicatePredicate,
    n_buckets: int,
) -> DataFrame:
    """Return ``(key, hashes)`` per document, with the first int64 of each hash ``verdict`` flags.

    ``hash_fn`` returns a row's hashes, each ``hash_width`` int64 values wide. A batch sends only
    its first and last record for a hash to that hash's bucket. The rest are resolved map-side and
    partitioned by document, so a very frequent passage does not cause skew.
    """

    def pack_by_document(records: np.ndarray) -> pa.RecordBatch:
        return _pack_records(
            records, (records[:, 0] * ID_MIXER >> 32) % n_buckets, settled=True
        )

    def map_to_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        valid_batches = (batch.filter(batch["doc_id"].is_valid()) for batch in batches)
        for batch in slices(valid_batches, TEXT_BYTES_PER_PACK):
            hashes = [hash_fn(*row) for row in _iter_rows(batch)]
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), [len(h) for h in hashes])
            records = np.column_stack([doc_ids, np.concatenate(hashes)])
            records, is_duplicate, is_endpoint = _flag_duplicates(records, verdict)
            endpoints = records[is_endpoint]
            resolved = records[is_duplicate & ~is_endpoint]
            yield _pack_records(endpoints, endpoints[:, 1] % n_buckets, settled=False)
            yield pack_by_document(resolved)

    def reduce_bucket(packed: pa.Table) -> pa.Table:
        settled = packed["settled"].to_numpy()
        records, is_duplicate, _ = _flag_duplicates(
            _unpack_records(packed.filter(~settled), 1 + hash_width), verdict
        )
        duplicates = np.vstack(
            [
                records[is_duplicate],
                _unpack_records(packed.filter(settled), 1 + hash_width),
            ]
        )[:, :2]
        return pa.table(pack_by_document(duplicates))

    def collect_doc_hashes(packed: pa.Table) -> pa.Table:
        duplicates = pa.table(list(_unpack_records(packed, 2).T), ["key", "hashes"])
        hash_lists = duplicates.group_by("key", use_threads=False).aggregate(
            [("hashes", "list")]
        )
        return hash_lists.rename_columns(duplicates.column_names)

    def group_by_bucket(packed: DataFrame) -> GroupedData:
        return packed.repartitionById(min(n_buckets, MAX_TASKS), "bucket").groupBy(
            "bucket"
        )

    # A record's bucket depends on its batch, so sort to keep batches deterministic on task retry.
    sorted_docs = docs.sortWithinPartitions("key", "text")
    duplicates = group_by_bucket(
        sorted_docs.mapInArrow(map_to_buckets, PACKS)
    ).applyInArrow(reduce_bucket, PACKS)
    return group_by_bucket(duplicates).applyInArrow(
        collect_doc_hashes, "key bigint, hashes array<bigint>"
    )


def _in_multiple_documents(
    doc_id: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    return first < last


def _in_earlier_document(
    doc_id: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    return first < doc_id


def remove_repeated_passages(docs: DataFrame, *, window_words: int = 13) -> DataFrame:
    """Return ``(doc_id, text, n_words, n_removed)`` for every row, with duplicate passages removed.

    Words are delimited by ASCII whitespace and compared exactly. A word and its trailing whitespace
    are removed if the word is in a window of ``window_words`` consecutive words that also occurs in
    a document with a smaller id. Windows come from the original input and are compared by a 96-bit
    hash.

    Null text is treated as empty, and texts are never truncated. Rows with the same id are all
    preserved and are not deduplicated against each other. Rows with a null id lose no words and
    cause no removals elsewhere. Other columns are ignored, and empty input gives empty output.
    """
    if window_words < 1:
        raise ValueError("A window needs a word at least.")
    windows = _Windows(window_words)
    # A non-null join key lets both joins below reuse a single shuffle of the texts.
    texts = select_texts(docs).withColumn(
        "key", F.coalesce("doc_id", F.xxhash64("text"))
    )
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(math.ceil(n_bytes / TEXT_BYTES_PER_BUCKET), n_cores)

    anchors = _find_shared_hashes(
        texts, windows.anchor_hashes, 1, _in_multiple_documents, n_buckets
    )
    candidates = texts.join(anchors, "key")
    duplicates = _find_shared_hashes(
        candidates, windows.around, 2, _in_earlier_document, n_buckets
    )

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            deduped, n_words, n_removed = zip(
                *(windows.cut(*row) for row in _iter_rows(batch))
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": pa.array(deduped, pa.string()),
                    "n_words": pa.array(n_words),
                    "n_removed": pa.array(n_removed),
                }
            )

    return texts.join(duplicates, "key", "left").mapInArrow(
        deduplicate_batches,
        "doc_id bigint, text string, n_words bigint, n_removed bigint",
    )
