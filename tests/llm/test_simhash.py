from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from coppice.llm import simhash, texts
from coppice.llm.components import EDGE_SCHEMA, connected_components
from coppice.llm.hamming import to_signed_long
from tests.helpers import session_settings
from tests.llm import brute_force
from tests.llm.corpus import (
    make_edge_case_docs,
    generate_text,
    collect_row_counts,
    table,
    with_clashing_columns,
)

SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}


def make_near_duplicates(count: int) -> list[tuple]:
    rng = random.Random(0)
    words = generate_text(150, seed=0).split()
    edits = ((rng.randrange(150), f"edit{i}") for i in range(count))
    return list(
        enumerate(
            " ".join([*words[:pos], new_word, *words[pos + 1 :]])
            for pos, new_word in edits
        )
    )


@pytest.mark.parametrize("shingle_words", [1, 4])
def test_chunked_simhash_matches_full_text_simhash(monkeypatch, shingle_words):
    monkeypatch.setattr(texts, "RUN_BYTES", 5)
    for text in [
        "",
        "A b",
        "a  b\tc",
        "a b c d",
        "x x x x x y",
        generate_text(50, seed=1),
    ]:
        expected = to_signed_long(brute_force.simhash(text, shingle_words))
        assert simhash._simhash(text.encode(), shingle_words) == expected


@pytest.mark.parametrize("n_fingerprints", [0, 10**5, 10**9, 10**12])
@pytest.mark.parametrize("max_distance", [0, 3, 4, 9])
def test_at_least_one_table_mask_excludes_all_differing_bits(
    n_fingerprints, max_distance
):
    masks = simhash.table_masks(n_fingerprints, max_distance)
    rng = random.Random(1)
    for _ in range(300):
        diff_bits = sum(1 << bit for bit in rng.sample(range(64), max_distance))
        assert any(mask & diff_bits == 0 for mask in masks)


def test_splits_oversized_buckets_without_losing_close_pairs(spark):
    fingerprints = sorted(
        {
            to_signed_long(brute_force.simhash(text))
            for _, text in make_near_duplicates(150)
        }
    )
    buckets_df = simhash._build_bounded_buckets(
        table(spark, zip(fingerprints), "fingerprint bigint"), 4, 40
    )
    buckets = [
        row[1]
        for row in buckets_df.groupBy("bucket")
        .agg(F.collect_set("fingerprint"))
        .collect()
    ]
    assert len(fingerprints) > 100 and max(map(len, buckets)) <= 40
    candidate_pairs = {
        pair for bucket in buckets for pair in combinations(sorted(bucket), 2)
    }
    close_pairs = {
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    }
    assert close_pairs <= candidate_pairs


def test_near_duplicate_groups_match_brute_force(spark):
    docs = make_near_duplicates(120)
    with session_settings(spark, SMALL_ARROW_BATCH_CONF):
        groups_df = simhash.near_duplicate_groups(
            table(spark, docs), max_distance=2, bucket_rows=40
        )
        actual = dict(groups_df.drop("fingerprint").collect())
    expected = {
        doc_id: group_id
        for doc_id, _, group_id in brute_force.simhash_groups(docs, 4, 2)
    }
    assert actual == expected and 1 < len(set(expected.values())) < 100


def test_connected_components_handles_path_and_star_graphs(spark):
    path = np.random.default_rng(0).permutation(300).tolist()
    edges = [
        *zip(path, path[1:]),
        *((5_000, leaf) for leaf in range(1_000, 1_400)),
        (7_000, 7_000),
    ]
    with session_settings(spark, SMALL_ARROW_BATCH_CONF):
        roots = collect_row_counts(
            connected_components(table(spark, edges, EDGE_SCHEMA))
        )
    star = [(node, 1_000) for node in [*range(1_001, 1_400), 5_000]]
    assert roots == Counter([*((node, 0) for node in range(1, 300)), *star])


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = make_edge_case_docs()
    docs_df = with_clashing_columns(table(spark, docs))
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns

    indexed_groups = brute_force.simhash_groups(
        [(i, text) for i, (_, text) in enumerate(docs)]
    )
    group_by_doc = {docs[i]: group_id for i, _, group_id in indexed_groups}
    canonical_ids = {
        doc: group_id
        for doc, (*_, group_id) in zip(docs, brute_force.simhash_groups(docs))
    }
    deduped_docs = [tuple(row[:2]) for row in deduped_df.collect()]
    assert sorted(map(group_by_doc.get, deduped_docs)) == sorted(
        set(group_by_doc.values())
    )
    assert all(canonical_ids[doc] == doc[0] for doc in deduped_docs)


def test_deduplication_shuffles_text_only_once(spark, capsys):
    docs_df = spark.range(9).selectExpr("id doc_id", "string(id % 3) text")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        simhash.drop_near_duplicates(docs_df).explain("formatted")
    assert (
        len(re.findall(r"Exchange\nInput .*(text|first)#", capsys.readouterr().out))
        == 1
    )


def test_rejects_invalid_max_distance(spark):
    with pytest.raises(ValueError, match="distance"):
        simhash.near_duplicate_groups(table(spark, []), max_distance=64)
