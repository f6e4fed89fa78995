"""Compare token counts and BPE output with the tokenizers library."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pyarrow as pa
import pytest

from coppice.llm import bpe, texts
from coppice.llm.bpe_trie import MergeTable, trie_branches
from coppice.llm.queries import COUNTING_TOKENIZER, ENCODING_TOKENIZER
from coppice.llm.token_counts import count_tokens
from coppice.llm.tokenizer_files import tokenizer_path
from tests.llm.brute_force import library_ids, library_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    collect_row_counts,
    table,
    with_clashing_columns,
)

TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\xa0",
    "\u3000",
    "'",
    "'s",
    "'ll",
    "l",
    "the",
    "Aaaa",
    "İ",
    "7",
    "2024",
    ".",
    "!?",
    "<",
    "|",
    "<|endoftext|>",
    "<|startoftext|>",
    "é",
    "e\u0301",
    "語",
    "한",
    "\U0001f337",
]


def make_random_documents(count: int, fragment_limit: int) -> list[tuple]:
    rng = random.Random(count)
    return [
        (i, "".join(rng.choices(TEXT_FRAGMENTS, k=i % fragment_limit)))
        for i in range(count)
    ]


@pytest.mark.parametrize(("chunk", "overlap"), [(32_768, 256), (40, 40), (30, 18)])
def test_token_counts_are_independent_of_chunk_boundaries(spark, chunk, overlap):
    docs = make_random_documents(500, 150)
    rows = count_tokens(
        with_clashing_columns(table(spark, docs)),
        tokenizer_path(COUNTING_TOKENIZER),
        chunk_chars=chunk,
        overlap_chars=overlap,
    ).collect()
    expected = map(len, library_ids(library_tokenizer(COUNTING_TOKENIZER), docs))
    assert [row.n_tokens for row in sorted(rows)] == list(expected)
    assert (max(row.n_chunks for row in rows) > 2) == (chunk < 100)


def test_overlap_increases_only_for_documents_with_misaligned_chunks(spark):
    text = generate_text(2_000, seed=1)
    docs = [
        (1, text),
        (1, text),
        (None, f"{text} {'a' * 300} {text}"),
        (3, " " * 3_000),
    ]
    counts_df = count_tokens(
        table(spark, docs),
        tokenizer_path(COUNTING_TOKENIZER),
        chunk_chars=100,
        overlap_chars=50,
    )
    expected = map(len, library_ids(library_tokenizer(COUNTING_TOKENIZER), docs))
    actual = collect_row_counts(counts_df.select("doc_id", "n_tokens", "n_chunks"))
    assert actual == Counter(zip([1, 1, None, 3], expected, [140, 140, 70, 1]))


def test_count_tokens_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="not supported"):
        count_tokens(table(spark, []), tokenizer_path(ENCODING_TOKENIZER))


def test_trie_has_one_node_per_distinct_prefix():
    branches = list(trie_branches(["tea", "to", "ten", "t", "tea", "inn"]))
    assert branches == [("inn", 0), ("t", 0), ("tea", 1), ("ten", 2), ("to", 1)]


def apply_merges_sequentially(word: str, merges: list[tuple]) -> list[int]:
    for left, right, merged in merges:
        word = word.replace(chr(left) + chr(right), chr(merged))
    return list(map(ord, word))


@pytest.mark.parametrize("seed", range(20))
def test_trie_encoding_matches_sequential_merges(seed):
    rng, pairs = random.Random(seed), {}
    while len(pairs) < 12:
        pairs.setdefault(tuple(rng.choices(range(2 + len(pairs)), k=2)), 2 + len(pairs))
    merges = [(*pair, merged) for pair, merged in pairs.items()]
    words = [
        "".join(word)
        for size in range(11)
        for word in itertools.product("\0\1", repeat=size)
    ]
    assert MergeTable(merges, 14).encode(words) == {
        w: apply_merges_sequentially(w, merges) for w in words
    }


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="after both its parts"):
        MergeTable([(2, 0, 3), (0, 1, 2)], 4)


@pytest.mark.parametrize("memo_bytes", [0, texts.MEMO_BYTES])
@pytest.mark.parametrize("name", [ENCODING_TOKENIZER, COUNTING_TOKENIZER])
def test_encode_and_decode_match_tokenizers_library(monkeypatch, name, memo_bytes):
    monkeypatch.setattr(texts, "MEMO_BYTES", memo_bytes)
    codec = bpe.BpeCodec(tokenizer_path(name))
    tokenizer = library_tokenizer(name)
    long_words = ["a" * 20_001, generate_text(5_000, seed=1).replace(" ", "")]
    for docs in (
        make_random_documents(300, 60),
        make_random_documents(400, 9),
        [*enumerate(EDGE_CASE_TEXTS[1:] + long_words)],
    ):
        expected = library_ids(tokenizer, docs)
        token_ids = codec.encode(pa.array(["skipped", *(text for _, text in docs)])[1:])
        assert token_ids.to_pylist() == expected
        assert codec.decode(token_ids).to_pylist() == tokenizer.decode_batch(
            expected, False
        )


def test_byte_level_encoding_round_trips(spark):
    path = tokenizer_path(COUNTING_TOKENIZER)
    docs = [*enumerate(EDGE_CASE_TEXTS), (None, "a")] * 2
    encoded_df = bpe.encode(with_clashing_columns(table(spark, docs)), path)
    decoded_df = bpe.decode(with_clashing_columns(encoded_df), path)
    assert collect_row_counts(decoded_df) == Counter(
        (doc_id, text or "") for doc_id, text in docs
    )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    tokenizer = library_tokenizer(COUNTING_TOKENIZER)
    truncated_ids = tokenizer.encode("a\U0001f337").ids[:-1]
    rows = [(1, [None, -1, *truncated_ids, 10**6]), (2, None), (3, [])]
    encoded_df = table(spark, rows, "doc_id bigint, token_ids array<int>").coalesce(1)
    decoded_df = bpe.decode(encoded_df, tokenizer_path(COUNTING_TOKENIZER))
    assert dict(decoded_df.collect()) == {
        1: tokenizer.decode(truncated_ids),
        2: "",
        3: "",
    }
