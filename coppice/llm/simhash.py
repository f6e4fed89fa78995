"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Split 64 bits into ``d + k`` blocks. Fingerprints that differ in at most ``d`` bits match exactly on
``k`` blocks, so joining on every combination of ``k`` blocks makes each close pair a candidate,
which is then verified by Hamming distance. Fingerprints are deduplicated first, oversized buckets
are split recursively in the same way, and each bucket emits a spanning forest instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from coppice.llm.components import EDGE_SCHEMA, connected_components, build_star_edges
from coppice.llm.hamming import FINGERPRINT_BITS, block_masks, to_signed_long
from coppice.llm.tables import (
    ROW_KEY,
    transform_preserving_columns,
    row_key,
    select_texts,
)
from coppice.llm.texts import as_bytes, slices, iter_word_batches
from coppice.operators.joins import broadcast_if_small, salted_lookup_join
from coppice.runtime import checkpoint, checkpoint_and_count

SEED = 42
BUCKET_ROWS = 2_048
MAX_TABLES = 256
MAX_PENDING_EDGES = 1 << 19


def _bit_counts(shingles: Iterable[bytes]) -> tuple[np.ndarray, int]:
    """Return the number of shingle hashes with each bit set, and the total number of hashes."""
    hashes = np.frombuffer(
        b"".join(map(xxh64_digest, shingles, repeat(SEED))), np.uint8
    )
    bits = np.unpackbits(hashes).reshape(-1, FINGERPRINT_BITS)
    return bits.sum(axis=0, dtype=np.int32), len(bits)


def _simhash(text: bytes, shingle_words: int) -> int:
    votes, n_shingles, words = np.zeros(FINGERPRINT_BITS, np.int64), 0, []
    for word_batch in iter_word_batches(text.lower()):
        words += word_batch
        shifted = (words[i:] for i in range(shingle_words))
        counts, n_new = _bit_counts(map(b" ".join, zip(*shifted)))
        votes, n_shingles, words = votes + counts, n_shingles + n_new, words[n_new:]
    if words and not n_shingles:
        votes, n_shingles = _bit_counts([b" ".join(words)])
    return int.from_bytes(np.packbits(2 * votes > n_shingles).tobytes(), signed=True)


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            fingerprints = [
                _simhash(text, shingle_words) for text in as_bytes(batch["text"])
            ]
            yield batch.select(["key"]).append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    keyed = select_texts(docs).select(row_key().alias("key"), "text")
    return keyed.mapInArrow(hash_batches, f"key {ROW_KEY}, fingerprint bigint")


def table_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return each table's join key mask, wide enough that unrelated fingerprints rarely collide."""
    masks = []
    for n_blocks in range(max_distance + 1, FINGERPRINT_BITS + 1):
        block_subsets = combinations(block_masks(n_blocks), n_blocks - max_distance)
        wider_masks = [sum(blocks) for blocks in block_subsets]
        if len(wider_masks) > MAX_TABLES:
            break
        masks = wider_masks
        if 2 ** min(mask.bit_count() for mask in masks) >= n_fingerprints:
            break
    return [to_signed_long(mask) for mask in masks]


def _assign_buckets(df: DataFrame, masks: Column) -> DataFrame:
    """Assign each fingerprint to one bucket per mask, keyed by parent bucket and masked bits."""
    exploded = df.select("bucket", "fingerprint", F.explode(masks).alias("mask"))
    bucket = F.xxhash64(
        "bucket", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    return exploded.select(bucket.alias("bucket"), "fingerprint")


def _round_robin_masks(bits: Column, n_blocks: int) -> Column:
    """Distribute the set bits round-robin across ``n_blocks`` masks."""
    single_bit_masks = F.lit([to_signed_long(1 << i) for i in range(FINGERPRINT_BITS)])
    set_bits = F.filter(single_bit_masks, lambda bit: bits.bitwiseAND(bit) != 0)

    def build_mask(block_index: Column) -> Column:
        block_bits = F.filter(set_bits, lambda _, i: i % n_blocks == block_index)
        return F.aggregate(
            block_bits, F.lit(0).cast("bigint"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return F.transform(F.lit(list(range(n_blocks))), build_mask)


def _build_bounded_buckets(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return ``(bucket, fingerprint)`` such that every close pair shares a size-bounded bucket."""
    distinct, n_distinct = checkpoint_and_count(
        fingerprints.select("fingerprint").distinct()
    )
    masks = F.lit(table_masks(n_distinct, max_distance)).cast("array<bigint>")
    bucketed = _assign_buckets(distinct.withColumn("bucket", F.lit(0)), masks)

    varying_bits = (
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying")
    )
    should_split = (F.col("n_rows") > bucket_rows) & (
        F.bit_count("varying") > max_distance
    )
    finalized = []
    while True:
        bucket_stats = bucketed.groupBy("bucket").agg(
            F.count("*").alias("n_rows"), varying_bits
        )
        split_masks = _round_robin_masks(F.col("varying"), max_distance + 1).alias(
            "masks"
        )
        oversized, n_oversized = checkpoint_and_count(
            bucket_stats.filter(should_split).select("bucket", split_masks)
        )
        if not n_oversized:
            return reduce(DataFrame.union, finalized, bucketed)
        oversized = broadcast_if_small(oversized, n_oversized)
        finalized.append(bucketed.join(oversized, "bucket", "left_anti"))
        bucketed = checkpoint(
            _assign_buckets(bucketed.join(oversized, "bucket"), F.col("masks"))
        )


def _find_close_pairs(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Self-join rows sorted by bucket and yield the pairs within ``max_distance`` bits."""
    indices = np.arange(len(buckets))
    n_following = np.searchsorted(buckets, buckets, side="right") - indices - 1
    for offset in range(1, n_following.max() + 1):
        indices = indices[n_following[indices] >= offset]
        diff_bits = (fingerprints[indices] ^ fingerprints[indices + offset]).view(
            np.uint64
        )
        matched = indices[np.bitwise_count(diff_bits) <= max_distance]
        yield np.stack([fingerprints[matched], fingerprints[matched + offset]])


def _build_bucket_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    carryover = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [carryover, [batch["bucket"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        pending, n_pending = [], 0
        for pairs in _find_close_pairs(*rows, max_distance):
            pending.append(pairs)
            n_pending += pairs.shape[1]
            if n_pending > MAX_PENDING_EDGES:
                yield build_star_edges(*np.hstack(pending))
                pending, n_pending = [], 0
        if pending:
            yield build_star_edges(*np.hstack(pending))
        # Carry over the last bucket, since it may continue in the next batch.
        carryover = rows[:, rows[0] == rows[0, -1]]


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return ``(key, fingerprint, root)`` per row; ``root`` is its component's minimum fingerprint."""
    if shingle_words < 1 or not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"Shingles need a word at least, and the distance is 0 to {FINGERPRINT_BITS - 1}."
        )
    fingerprints = checkpoint(_compute_fingerprints(docs, shingle_words))
    buckets = _build_bounded_buckets(fingerprints, max_distance, bucket_rows)
    # Sort by a total order so that a retried task emits exactly the same forest.
    edges = (
        buckets.repartition("bucket")
        .sortWithinPartitions("bucket", "fingerprint")
        .mapInArrow(
            partial(_build_bucket_edges, max_distance=max_distance), EDGE_SCHEMA
        )
    )
    roots = connected_components(edges).toDF("fingerprint", "root")
    with_roots = salted_lookup_join(
        fingerprints, roots, ["fingerprint"], row_id=["key"]
    )
    return with_roots.withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row.

    Text is split on ASCII whitespace, with A to Z lowercased. A fingerprint bit is set if it is set
    in over half the shingles' XXH64 hashes; a text shorter than a shingle forms a single shingle.
    Fingerprints within ``max_distance`` bits are connected, and ``component_id`` is the minimum id
    in the component. ``bucket_rows`` limits the fingerprints compared at once and does not affect
    results.

    Null and blank texts get fingerprint 0 and are grouped like any other. Long texts are not
    truncated. Duplicate rows and ids are preserved. ``component_id`` is null only if all ids in the
    component are null. Other columns are ignored, and empty input returns no rows.
    """
    components = checkpoint(
        _assign_components(docs, shingle_words, max_distance, bucket_rows)
    )
    component_ids = components.groupBy("root").agg(
        F.min("key.doc_id").alias("component_id")
    )
    with_component_ids = salted_lookup_join(
        components, component_ids, ["root"], row_id=["key"]
    )
    return with_component_ids.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Keep one row per group from ``near_duplicate_groups``, preserving all columns.

    The row with the minimum id is kept (nulls last), with ties broken by a hash of the text. Rows
    with the same id and text hash are duplicates regardless of other columns, and only one is kept.
    """
    components = _assign_components(docs, shingle_words, max_distance, bucket_rows)
    min_key = F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"]
    canonical_keys = components.groupBy("root").agg(min_key.alias("key"))

    def deduplicate(df: DataFrame) -> DataFrame:
        distinct = df.withColumn("key", row_key()).dropDuplicates(["key"])
        return distinct.join(canonical_keys, "key")

    return transform_preserving_columns(docs, deduplicate)
