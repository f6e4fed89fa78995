"""Tests for benchmark decontamination. All benchmark items are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from coppice.llm import decontamination, queries
from coppice.llm.decontamination import (
    MatchSettings,
    drop_contaminated,
    find_contamination,
)
from coppice.llm.hamming import block_masks, bit_flip_masks, to_signed_long
from coppice.llm.tables import load
from tests.llm import brute_force
from tests.llm.corpus import (
    BENCHMARK,
    make_edge_case_docs,
    has_native_plan,
    generate_text,
    table,
    with_clashing_columns,
)


def test_window_fingerprint_is_bitwise_majority_of_word_hashes(spark):
    words = generate_text(70, seed=1).split()
    sizes = list(decontamination.WINDOW_SIZES)
    windows_df = decontamination._corpus_windows(
        table(spark, [(1, " ".join(words))]), sizes
    )
    assert has_native_plan(windows_df)
    assert sorted(windows_df.select("size", "start", "fingerprint").collect()) == [
        (size, start, to_signed_long(brute_force.majority(words[start : start + size])))
        for size, stride in decontamination.WINDOW_STRIDES.items()
        for start in range(0, len(words) - size + 1, stride)
    ]


@pytest.mark.parametrize(("radius", "n_blocks"), [(0, 1), (3, 4), (7, 4), (8, 3)])
def test_index_covers_all_fingerprints_within_hamming_radius(radius, n_blocks):
    variants = {
        mask: bit_flip_masks(mask, radius // n_blocks) for mask in block_masks(n_blocks)
    }
    rng = random.Random(0)
    for _ in range(500):
        diff_bits = sum(1 << bit for bit in rng.sample(range(64), radius))
        assert any(diff_bits & mask in flips for mask, flips in variants.items())


@pytest.mark.parametrize(
    ("n_windows", "expected"),
    [(29_000, (68, 4, 1)), (500_000, (4, 68, 1)), (500_001, (4, 68, 2))],
)
def test_index_switches_to_compact_layout_before_sharding(n_windows, expected):
    item_variants, corpus_variants, n_shards = decontamination._plan_index_layout(
        n_windows, MatchSettings()
    )
    assert (len(item_variants), len(corpus_variants), n_shards) == expected


def test_finds_items_of_any_length_at_any_offset(spark):
    items = {
        length: generate_text(length, seed=length) for length in [*range(1, 85), 400]
    }
    docs = [
        (
            100 * length + offset,
            f"{'filler ' * offset}«{text.upper().replace(' ', ', ')}»",
        )
        for length, text in items.items()
        for offset in range(17)
    ]
    matches_df = find_contamination(
        table(spark, docs), table(spark, items.items(), BENCHMARK)
    )
    expected = [
        (doc_id, doc_id // 100, doc_id % 100, doc_id // 100, 0, 1.0)
        for doc_id, _ in docs
    ]
    assert sorted(matches_df.collect()) == expected


@pytest.mark.parametrize("index_rows", [MatchSettings.index_rows, 150])
def test_reports_exact_similarity_for_small_edits_and_ignores_partial_overlap(
    spark, index_rows
):
    template = generate_text(50, seed=1)
    items = [
        (item_id, f"{template} {generate_text(8, seed=item_id)}")
        for item_id in (2, 3, 4)
    ]
    items.append((5, generate_text(90, seed=5)))
    words = items[-1][1].split()
    padding = generate_text(20, seed=6)
    edited = [
        " ".join([padding, *words[:i], "edit", *words[i + 1 :], padding])
        for i in range(90)
    ]
    clean = [
        f"{template} {generate_text(30, seed=9)}",
        " ".join(words[:60]),
        " ".join(reversed(words)),
    ]
    docs = list(enumerate([*edited, items[0][1].rpartition(" ")[0], *clean]))

    settings = MatchSettings(index_rows=index_rows)
    matches_df = find_contamination(
        table(spark, docs), table(spark, items, BENCHMARK), settings
    )
    similarities = {
        (row.doc_id, row.item_id): row.similarity for row in matches_df.collect()
    }
    assert similarities == pytest.approx(brute_force.contamination(docs, items))
    assert similarities.keys() == {*((doc_id, 5) for doc_id in range(90)), (90, 2)}


def test_benchmark_leaks_match_brute_force_on_sample_data(spark, sample_dir):
    docs, items = (
        load(spark, sample_dir, name).select(F.col(id_col), "text").collect()
        for name, id_col in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    actual = queries.benchmark_leaks(spark, sample_dir).collect()
    expected = brute_force.contamination(docs, items)
    assert expected and {row[:2]: row.similarity for row in actual} == pytest.approx(
        expected
    )


def test_checks_edge_case_rows_independently(spark):
    leaked_text = generate_text(40, seed=1)
    items = [
        (1, leaked_text),
        (1, leaked_text),
        (None, leaked_text),
        (2, None),
        (3, " ?! "),
    ]
    docs_df = with_clashing_columns(table(spark, make_edge_case_docs()))
    benchmark_df = with_clashing_columns(table(spark, items, BENCHMARK))
    actual = Counter(
        row[:3] for row in find_contamination(docs_df, benchmark_df).collect()
    )
    positions = [(10, 0), (11, 0), (11, 30_000), (None, 0)]
    assert actual == Counter(
        (doc_id, item_id, start) for doc_id, start in positions for item_id in (1, None)
    )

    clean_df = drop_contaminated(docs_df, benchmark_df)
    expected = [
        doc
        for doc in make_edge_case_docs()
        if leaked_text not in (doc[1] or "").lower()
    ]
    assert clean_df.columns == docs_df.columns
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(expected)


def test_empty_benchmark_returns_no_matches(spark):
    assert find_contamination(
        table(spark, [(1, "text")]), table(spark, [], BENCHMARK)
    ).isEmpty()
