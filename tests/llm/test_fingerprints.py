from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from coppice.llm.fingerprints import (
    update_fingerprint,
    compare_versions,
    fingerprint,
    fingerprint_documents,
    likeness,
)
from tests.llm.brute_force import paragraph_fingerprint as by_brute_force
from tests.llm.corpus import (
    make_edge_case_docs,
    generate_text,
    collect_row_counts,
    table,
    with_clashing_columns,
)

PAIRS = "one string, other string"


@pytest.mark.parametrize("docs", [make_edge_case_docs(), []], ids=["awkward", "empty"])
def test_fingerprint_is_sum_of_paragraph_vectors(spark, docs):
    result_df = fingerprint_documents(with_clashing_columns(table(spark, docs)))
    assert collect_row_counts(result_df) == Counter(
        (doc_id, by_brute_force(text)) for doc_id, text in docs
    )


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(spark):
    equal = [("a\nb\nb", "b\r\n\r\na\nb\n"), (None, "\n")]
    different = [("a\nb", "a\nb\nb"), ("a\nb", "ab"), ("a\n" * 65_536, ""), ("a", "A")]
    pairs_df = table(spark, equal + different, PAIRS)
    assert collect_row_counts(
        pairs_df.filter(fingerprint("one") == fingerprint("other"))
    ) == Counter(equal)


def test_update_fingerprint_applies_inserts_and_deletes_incrementally(spark):
    stored_df = table(
        spark, [(by_brute_force("a\nb\nb\nc"),), (None,)], "stored binary"
    )
    updated = update_fingerprint("stored", deleted=F.lit("b\nc"), inserted=F.lit("d"))
    restored = update_fingerprint(updated, deleted=F.lit("d"), inserted=F.lit("c\nb"))
    null_row, text_row = stored_df.orderBy("stored").select(updated, restored).collect()
    assert text_row == (by_brute_force("d\nb\na"), by_brute_force("a\nb\nb\nc"))
    assert null_row[1] == by_brute_force("")


def test_likeness_estimates_paragraph_jaccard_similarity(spark):
    lines = generate_text(40_000, seed=1).split()
    shifts = [0, 2_000, 10_000, 20_000]
    pairs = [
        ("\n".join(lines[:20_000]), "\n".join(lines[shift : shift + 20_000]))
        for shift in shifts
    ]
    similarities = [(20_000 - shift) / (20_000 + shift) for shift in shifts]
    expected = dict(zip(pairs, similarities)) | {(None, ""): 1, ("a", None): 0}
    similarity_col = likeness(fingerprint("one"), fingerprint("other"))
    comparison_df = table(spark, expected, PAIRS).select(
        "*", compare_versions("one", "other"), fingerprint("other"), similarity_col
    )
    for old_text, new_text, comparison, recomputed, estimate in comparison_df.collect():
        assert (comparison.after, comparison.likeness) == (recomputed, estimate)
        assert estimate == pytest.approx(expected[old_text, new_text], abs=0.15)
        assert (estimate == 1) == (expected[old_text, new_text] == 1)
