"""Tests for the toxicity classifier. All insults are synthetic words."""

from __future__ import annotations

import random
import shutil
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from coppice.llm import queries, toxicity
from coppice.llm.subword_bag import train
from coppice.llm.tables import load
from coppice.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    INSULTS,
    LABELS,
    make_edge_case_docs,
    make_labelled_docs,
    generate_text,
    table,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    docs, labels = make_labelled_docs()
    edge_case_labels = [
        (None, 1),
        (1_000, None),
        (1_001, 7),
        (99, 1),
        *labels[:5],
        (0, 0),
        (1, 0),
    ]
    return fit_toxicity(
        with_clashing_columns(table(spark, docs + make_edge_case_docs())),
        with_clashing_columns(table(spark, labels + edge_case_labels, LABELS)),
    )


def test_predicts_held_out_labels_without_leakage(spark, larger_dir, tmp_path):
    scores = {
        row.doc_id: row for row in queries.toxicity_scores(spark, larger_dir).collect()
    }
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    labels = load(spark, larger_dir, "labels").collect()
    held_out = [
        (toxic, scores[doc_id].predicted)
        for doc_id, toxic in labels
        if scores[doc_id].held_out
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [predicted == label for toxic, predicted in held_out if toxic == label]
            )
            >= 0.8
        )

    shutil.copy(f"{larger_dir}/documents.parquet", tmp_path)
    flipped_labels = [
        {"doc_id": doc_id, "toxic": toxic ^ scores[doc_id].held_out}
        for doc_id, toxic in labels
    ]
    random.Random(0).shuffle(flipped_labels)
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    rescored_rows = queries.toxicity_scores(spark, str(tmp_path)).collect()
    assert {row.doc_id: row for row in rescored_rows} == scores


def test_detects_misspellings_not_seen_in_training(model):
    variants = [
        f"{word[:-1]}zz {word.upper()}! x{word[1:]} {word}ish" for word in INSULTS
    ]
    texts = [
        f"{generate_text(60, seed=i)} {variant}" for i, variant in enumerate(variants)
    ]
    assert model.probabilities(pa.array(texts)).min() > 0.5
    assert (
        model.probabilities(
            pa.array([generate_text(60, seed=i) for i in range(50)])
        ).max()
        < 0.5
    )


def test_scoring_does_not_truncate_long_text(model):
    clean_text = generate_text(100_000, seed=1)
    scores = model.probabilities(
        pa.array([clean_text, f"{clean_text} {' '.join(INSULTS * 2_000)}"])
    )
    assert scores[0] < 0.5 < scores[1]


def test_scores_all_edge_case_rows_and_drops_only_toxic_rows(spark, model):
    toxic_docs = [(10, " ".join(INSULTS * 2)), (None, " ".join(INSULTS * 2))]
    docs_df = with_clashing_columns(table(spark, make_edge_case_docs() + toxic_docs))
    scores = score_toxicity(docs_df, model).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in make_edge_case_docs() + toxic_docs
    )
    assert len({row.score for row in scores if row.doc_id in (0, 1, 2)}) == 1
    clean_df = drop_toxic(docs_df, model)
    assert clean_df.columns == docs_df.columns
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(
        make_edge_case_docs()
    )
    assert score_toxicity(table(spark, []), model).isEmpty()


def test_training_sample_respects_row_and_byte_limits_without_truncation(spark):
    docs, labels = make_labelled_docs()
    input_dfs = table(spark, docs * 2), table(spark, labels, LABELS)
    row_limited = toxicity._sample_training_texts(
        *input_dfs, max_rows=9, max_bytes=10**6
    ).toArrow()
    byte_limited = toxicity._sample_training_texts(
        *input_dfs, max_rows=99, max_bytes=4_000
    ).toArrow()
    assert Counter(row_limited["toxic"].to_pylist()) == {0: 9, 1: 9}
    assert (
        4_000
        < sum(len(text.encode()) for text in byte_limited["text"].to_pylist())
        <= 8_000
    )
    assert set(byte_limited["text"].to_pylist()) <= {text for _, text in docs}


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.25), ([(1, 0)], 1 / 6), ([(1, 1)], 0.5)]
)
def test_score_is_constant_when_training_class_is_missing(spark, labels, score):
    docs_df = table(spark, [(1, "some text"), (2, None)])
    scores = score_toxicity(
        docs_df, fit_toxicity(docs_df, table(spark, labels, LABELS))
    ).collect()
    assert [row.score for row in scores] == pytest.approx([score, score])


@pytest.mark.parametrize("texts", [["", " "], ["a", "!"]])
def test_training_handles_texts_with_few_subwords(texts):
    scores = train(pa.array(texts), np.array([0, 1])).probabilities(
        pa.array([*texts, "new"])
    )
    assert ((scores >= 0) & (scores <= 1)).all()
