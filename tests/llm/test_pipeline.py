"""Tests for the corpus pipeline. The insults, benchmark item and password are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from coppice.llm.tables import COLUMNS, load
from tests.llm import brute_force
from tests.llm.corpus import (
    INSULTS,
    make_edge_case_docs,
    make_labelled_docs,
    generate_text,
    collect_row_counts,
    with_clashing_columns,
    write_corpus,
)

SHARED_PASSAGE = generate_text(30, seed=20)
SEEDED_DOCUMENTS = {
    20: generate_text(400, seed=21),
    21: generate_text(400, seed=21).title() + " more",
    22: f"{generate_text(40, seed=22)} {' '.join(INSULTS * 2)}",
    23: f"{generate_text(40, seed=23)} {SHARED_PASSAGE} {generate_text(40, seed=24)}",
    24: f"{generate_text(40, seed=25)} password=madeup123 end",
}


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory) -> str:
    docs, labels = make_labelled_docs()
    docs += [*make_edge_case_docs(), *SEEDED_DOCUMENTS.items()]
    data_dir = tmp_path_factory.mktemp("planted")
    return write_corpus(data_dir, docs, labels=labels, benchmark=[(1, SHARED_PASSAGE)])


def test_each_stage_processes_previous_stage_output(spark, planted_dir, tmp_path):
    encoded_df = corpus_pipeline.run(spark, planted_dir, str(tmp_path))
    stage_dfs = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(dict(df.dtypes) == COLUMNS["documents"] for df in stage_dfs)
    raw, non_toxic, deduped, decontaminated, redacted = (
        collect_row_counts(df.select("doc_id", "text"))
        for df in (load(spark, planted_dir, "documents"), *stage_dfs)
    )

    def get_ids(rows: Counter) -> set:
        return {doc_id for doc_id, _ in rows}

    assert get_ids(raw - non_toxic) == {
        22,
        *(doc_id for doc_id, toxic in make_labelled_docs()[1] if toxic),
    }
    groups = brute_force.simhash_groups([*enumerate(text for _, text in non_toxic)])
    assert deduped.total() == len({group_id for *_, group_id in groups})
    assert 20 in get_ids(deduped) and 21 not in get_ids(deduped)
    assert get_ids(deduped - decontaminated) == {23}
    redacted_text = SEEDED_DOCUMENTS[24].replace("password=madeup123", "[REDACTED]")
    assert (list(decontaminated - redacted), list(redacted - decontaminated)) == (
        [(24, SEEDED_DOCUMENTS[24])],
        [(24, redacted_text)],
    )
    assert stage_dfs[-1].filter("n_chars <> length(text)").isEmpty()

    actual = [
        (
            row.doc_id,
            row.n_tokens,
            brute_force.sha256(" ".join(map(str, row.token_ids))),
            row[-1],
        )
        for row in encoded_df.collect()
    ]
    assert Counter(actual) == Counter(
        brute_force.bpe_round_trip(list(redacted.elements()))
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_clashing_columns(
    spark, planted_dir, tmp_path, name, stage
):
    docs_df = load(spark, write_corpus(tmp_path, make_edge_case_docs()), "documents")
    result_df = stage(spark, with_clashing_columns(docs_df), planted_dir)
    if name == "bpe":
        assert collect_row_counts(result_df.select("doc_id")) == collect_row_counts(
            docs_df.select("doc_id")
        )
    elif name == "near_duplicates":
        assert (
            Counter()
            < collect_row_counts(result_df)
            < collect_row_counts(docs_df.distinct())
        )
    else:
        assert collect_row_counts(result_df) == collect_row_counts(docs_df)


def test_empty_input_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()
