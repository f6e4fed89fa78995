from __future__ import annotations

import random
from collections import Counter

import pytest

from coppice.llm import substring_dedup
from coppice.llm.substring_dedup import COVERS, remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpus import generate_text, table, with_clashing_columns


def assert_matches_brute_force(spark, docs, window: int) -> None:
    rows = remove_repeated_passages(table(spark, docs), window_words=window).collect()
    expected = zip(docs, brute_force.kept_words(docs, window))
    actual = Counter((row.doc_id, *row.text.split()) for row in rows)
    assert actual == Counter((doc_id, *words) for (doc_id, _), words in expected)
    assert 0 < sum(row.n_removed for row in rows) < sum(row.n_words for row in rows)


@pytest.mark.parametrize("period", COVERS)
def test_difference_cover_generates_all_residues(period):
    cover = COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [1, 6, 13, 50])
def test_finds_window_length_passage_at_all_offset_pairs(spark, window):
    period = substring_dedup._Windows(window).period
    docs = []
    for pair_index in range(period**2):
        for length in (window, window - 1):
            passage = generate_text(length, seed=-len(docs) - 10_000)
            for offset in divmod(pair_index, period):
                docs.append(
                    (len(docs), f"{generate_text(offset, seed=len(docs))} {passage}")
                )
    assert_matches_brute_force(spark, docs, window)


def test_two_word_vocabulary_matches_brute_force_across_batches(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "TEXT_BYTES_PER_PACK", 500)
    monkeypatch.setattr(substring_dedup, "TEXT_BYTES_PER_BUCKET", 1_000)
    monkeypatch.setattr(substring_dedup, "MAX_TASKS", 5)
    rng = random.Random(0)
    texts = (
        " ".join(rng.choices("ab", [5, 1], k=rng.randrange(60))) for _ in range(300)
    )
    assert_matches_brute_force(
        spark, [(rng.randrange(-99, 99), text) for text in texts], 13
    )


def test_preserves_whitespace_and_repeats_within_a_document(spark):
    docs = [(1, "a b c\n\na b c"), (2, " x\ta  b\nc y\r\n\r\nz ")]
    result_df = remove_repeated_passages(
        with_clashing_columns(table(spark, docs)), window_words=3
    )
    assert sorted(result_df.collect()) == [
        (1, "a b c\n\na b c", 6, 0),
        (2, " x\ty\r\n\r\nz ", 6, 3),
    ]
