"""Detect benchmark contamination in a corpus using sliding-window SimHash, in pure Spark SQL.

1. Each item is assigned a window size based on its length. The corpus is split into overlapping
   windows of every size in use with a quarter-window stride, and each item with a stride of 1. An
   exact copy of an item at any offset thus contains a corpus window equal to one of the item's.
2. A window's fingerprint is the bitwise majority of its word hashes.
3. Fingerprints within ``radius`` bits differ by at most ``radius // n_blocks`` bits in some block.
   One side's blocks are expanded with all such bit flips, so a join on blocks finds every pair.
4. Each hit gives a candidate start position. The item-length passage at that position is verified
   against the item using the exact weighted Jaccard similarity of their shingles.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.functions.values import build_struct
from coppice.llm.hamming import (
    FINGERPRINT_BITS,
    block_masks,
    bit_flip_masks,
    to_signed_long,
)
from coppice.llm.tables import transform_preserving_columns, pick, row_key, select_texts
from coppice.operators.joins import broadcast_if_small, salted_lookup_join
from coppice.runtime import checkpoint, checkpoint_and_count

# Sizes are odd to avoid tied votes. Items longer than the largest size match on any window.
WINDOW_SIZES = (1, 3, 5, 7, 9, 11, 15, 19, 23, 31, 39, 47, 63)
WINDOW_STRIDES = {size: size // 4 + 1 for size in WINDOW_SIZES}

# A block mask and the bits to flip within that block.
Variant = tuple[int, int]


@dataclass(frozen=True)
class MatchSettings:
    """Match thresholds and index layout settings.

    ``n_blocks`` and ``index_rows`` do not affect results. An index larger than ``index_rows`` rows
    uses a compact layout. If still too large, it is broadcast in shards, with one corpus scan each.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 7
    n_blocks: int = 4
    index_rows: int = 2_000_000

    def __post_init__(self) -> None:
        counts = self.shingle_words, self.n_blocks, self.index_rows
        if min(counts) < 1 or self.radius < 0 or self.n_blocks > FINGERPRINT_BITS:
            raise ValueError(f"Invalid match settings: {self}.")


def _words(text_col: str) -> Column:
    return F.array_remove(F.split(F.lower(text_col), r"[^\p{L}\p{M}\p{N}]+"), "")


def _shingles(words_col: str, length: int) -> Column:
    """Return the distinct shingles of ``length`` words. Shorter input forms a single shingle."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words_col) - length + 1, F.lit(1)))
    shingles = F.transform(
        starts, lambda start: F.array_join(F.slice(words_col, start, length), " ")
    )
    return F.array_distinct(shingles)


def _with_majority_fingerprint(
    df: DataFrame, vote_exprs: list[str], keep_cols: list[str]
) -> DataFrame:
    """Select ``keep_cols`` and ``fingerprint``, the bitwise majority of ``vote_exprs``.

    Expects 2**k - 1 bigint SQL expressions. Layers of full adders count the votes for all 64 bits
    in parallel, at five operations per vote. The count's most significant bit is the majority.
    """
    digits = [vote_exprs] + [[] for _ in range(len(vote_exprs).bit_length() - 1)]
    while not digits[-1]:
        adder_outputs = [[] for _ in digits]
        for position, terms in enumerate(digits):
            while len(terms) >= 3:
                a, b, c, *terms = terms
                adder_outputs[position].append(f"{a} ^ {b} ^ {c}")
                adder_outputs[position + 1].append(f"({a} & {b}) | (({a} ^ {b}) & {c})")
            adder_outputs[position] += terms
        digits = [
            [f"digit_{position}_{i}" for i in range(len(terms))]
            for position, terms in enumerate(adder_outputs)
        ]
        layer = [
            f"{term} AS {name}"
            for pair in zip(adder_outputs, digits)
            for term, name in zip(*pair)
        ]
        df = df.selectExpr(*keep_cols, *layer)
    return df.selectExpr(*keep_cols, f"{digits[-1][0]} AS fingerprint")


def _window_fingerprints(df: DataFrame, stride: Column, max_size: int) -> DataFrame:
    """Explode ``hashes`` into windows of ``size`` words, adding ``start`` and ``fingerprint``."""
    last_start = F.size("hashes") - F.col("size")
    starts = F.when(last_start >= 0, F.sequence(F.lit(0), last_start, stride))
    windows = df.withColumn("start", F.explode(starts)).withColumn(
        "votes", F.slice("hashes", F.col("start") + 1, "size")
    )
    # Pad shorter windows with alternating all-ones and all-zeros votes, which cancel out.
    n_votes = 2 ** max_size.bit_length() - 1
    vote_exprs = [f"coalesce(get(votes, {i}), {-(i % 2)}L)" for i in range(n_votes)]
    return _with_majority_fingerprint(
        windows, vote_exprs, [*df.drop("hashes").columns, "start"]
    )


def _with_word_hashes(df: DataFrame) -> DataFrame:
    return df.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))


def _with_block_keys(windows: DataFrame, variants: list[Variant]) -> DataFrame:
    """Return one row per window and fingerprint variant, with a ``block`` join key."""
    variants_sql = ", ".join(
        f"struct({to_signed_long(mask)}L AS mask, {to_signed_long(flips)}L AS flips)"
        for mask, flips in variants
    )
    exploded = windows.selectExpr("*", f"inline(array({variants_sql}))")
    block_expr = "xxhash64(mask, size, (fingerprint ^ flips) & mask) AS block"
    return exploded.selectExpr(*windows.columns, block_expr)


def _plan_index_layout(
    n_windows: int, settings: MatchSettings
) -> tuple[list[Variant], list[Variant], int]:
    """Return the item-side variants, the corpus-side variants and the number of index shards.

    Flipping bits on either side finds the same pairs. Flipping on the item side makes the corpus
    scan cheap; flipping on the corpus side keeps the index small and the number of scans low.
    """
    masks = block_masks(settings.n_blocks)
    max_flips = settings.radius // settings.n_blocks
    exact = [(mask, 0) for mask in masks]
    flipped = [
        (mask, flips) for mask in masks for flips in bit_flip_masks(mask, max_flips)
    ]
    if n_windows * len(flipped) <= settings.index_rows:
        return flipped, exact, 1
    return exact, flipped, math.ceil(n_windows * len(exact) / settings.index_rows)


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Return ``(item, item_id, words)`` for items with words; ``item`` is a hash of ``words``."""
    items = pick(benchmark, item_id="bigint", text="string")
    tokenized = items.select("item_id", _words("text").alias("words")).filter(
        F.size("words") > 0
    )
    return tokenized.distinct().withColumn("item", F.xxhash64("words"))


def _item_windows(unique_items: DataFrame, max_size: int) -> DataFrame:
    windows = _window_fingerprints(_with_word_hashes(unique_items), F.lit(1), max_size)
    return windows.select(
        "item",
        F.size("words").alias("item_words"),
        F.col("start").alias("offset"),
        "size",
        "fingerprint",
    )


def _window_size(n_words: Column) -> Column:
    """Return the largest size for which any ``n_words`` passage contains a full corpus window."""
    eligible_sizes = [
        F.when(n_words >= size + stride - 1, size)
        for size, stride in WINDOW_STRIDES.items()
    ]
    return F.greatest(*eligible_sizes)


def _corpus_windows(docs: DataFrame, sizes: list[int]) -> DataFrame:
    tokenized = select_texts(docs).select(
        row_key().alias("key"), _words("text").alias("words")
    )
    window_configs = F.array(
        *[build_struct(size=size, stride=WINDOW_STRIDES[size]) for size in sizes]
    )
    exploded = _with_word_hashes(tokenized).select("*", F.inline(window_configs))
    return _window_fingerprints(exploded, F.col("stride"), max(sizes))


def _find_candidates(
    docs: DataFrame, unique_items: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return ``(key, item, start_word, passage, distance)`` for window matches within the radius."""
    unique_items = unique_items.withColumn("size", _window_size(F.size("words")))
    counts_by_size = unique_items.groupBy("size").agg(
        F.sum(F.size("words") - F.col("size") + 1)
    )
    window_counts = dict(counts_by_size.collect()) or {1: 1}
    item_variants, corpus_variants, n_shards = _plan_index_layout(
        sum(window_counts.values()), settings
    )

    item_windows = _item_windows(unique_items, max(window_counts))
    probes = _with_block_keys(
        _corpus_windows(docs, sorted(window_counts)), corpus_variants
    )
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint")))
    aligned_start = F.col("start") - F.col("offset")
    start = F.greatest(aligned_start, F.lit(0))
    passage = F.slice("words", start + 1, F.col("item_words") + aligned_start - start)

    def search_shard(shard: int) -> DataFrame:
        shard_windows = item_windows.filter(
            F.pmod(F.xxhash64("item", "offset"), n_shards) == shard
        )
        index = (
            _with_block_keys(shard_windows, item_variants)
            .withColumnRenamed("fingerprint", "item_fingerprint")
            .drop("size")
        )
        hits = probes.join(F.broadcast(index), "block").filter(
            distance <= settings.radius
        )
        by_position = hits.groupBy(
            "key", "item", start.alias("start_word"), passage.alias("passage")
        )
        return checkpoint(by_position.agg(F.min(distance).alias("distance")))

    return reduce(DataFrame.union, map(search_shard, range(n_shards)))


def _weighted_shingles(unique_items: DataFrame, shingle_words: int) -> DataFrame:
    """Group each item's shingles by weight, which is 1 / n for a shingle that occurs in n items."""
    item_shingles = unique_items.select(
        "item", F.explode(_shingles("words", shingle_words)).alias("shingle")
    )
    weights = item_shingles.groupBy("shingle").agg((1 / F.count("*")).alias("weight"))
    weighted = salted_lookup_join(
        item_shingles, weights, ["shingle"], row_id=["item", "shingle"]
    )
    grouped = weighted.groupBy("item", "weight").agg(
        F.collect_list("shingle").alias("shingles")
    )
    by_weight = F.sort_array(F.collect_list(F.struct("weight", "shingles")))
    return grouped.groupBy("item").agg(by_weight.alias("by_weight"))


def _weighted_jaccard(by_weight: Column, shingles: Column) -> Column:
    """Compute weighted Jaccard similarity to an item. Shingles not in the item have weight 1."""

    def accumulate(acc: Column, group: Column) -> Column:
        n_shared = F.size(F.array_intersect(group["shingles"], shingles))
        return build_struct(
            both=acc["both"] + group["weight"] * n_shared,
            either=acc["either"]
            - n_shared
            + group["weight"] * F.size(group["shingles"]),
        )

    initial = build_struct(both=0.0, either=F.size(shingles).cast("double"))
    similarity = F.aggregate(
        by_weight, initial, accumulate, lambda acc: acc["both"] / acc["either"]
    )
    return F.round(similarity, 9)


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings
) -> DataFrame:
    items = checkpoint(_prepare_benchmark_items(benchmark))
    unique_items = items.select("item", "words").distinct()
    candidates = _find_candidates(docs, unique_items, settings)
    weights = _weighted_shingles(unique_items, settings.shingle_words)
    scored = (
        salted_lookup_join(candidates, weights, ["item"], row_id=["key", "start_word"])
        .withColumn("shingles", _shingles("passage", settings.shingle_words))
        .withColumn(
            "similarity", _weighted_jaccard(F.col("by_weight"), F.col("shingles"))
        )
    )
    match = F.struct(
        "start_word", F.size("passage").alias("n_words"), "distance", "similarity"
    )
    best_match = F.min_by(
        match, F.struct(-F.col("similarity"), "start_word", "distance")
    ).alias("best")
    verified = scored.groupBy("key", "item").agg(best_match)
    verified = verified.filter(F.col("best.similarity") >= settings.min_similarity)
    with_item_ids = salted_lookup_join(
        verified, items, ["item"], "inner", row_id=["key"], probe=candidates
    )
    return with_item_ids.select("key", "item_id", "best.*")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Find the benchmark items that occur in each document.

    Returns ``(doc_id, item_id, start_word, n_words, distance, similarity)`` per document and item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are lowercased alphanumeric
    sequences, indexed from 0. Verbatim copies are always found. An edited copy is found if one of
    its windows is within the Hamming radius and the passage meets the similarity threshold. If an
    item occurs repeatedly in a document, the most similar occurrence is returned, earliest on ties.

    Texts and items that are null or have no words never match, and long ones are not truncated.
    An item shorter than a shingle must match verbatim. Duplicate rows count once; rows with a null
    or duplicate id are each matched on their own text. Other columns are ignored, and an empty
    corpus or benchmark returns no rows.
    """
    matches = _find_matches(docs, benchmark, settings)
    return matches.select("key.doc_id", *matches.drop("key").columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all columns."""
    contaminated = _find_matches(docs, benchmark, settings).select("key").distinct()
    keys = broadcast_if_small(*checkpoint_and_count(contaminated))
    return transform_preserving_columns(
        docs, lambda df: df.withColumn("key", row_key()).join(keys, "key", "left_anti")
    )
