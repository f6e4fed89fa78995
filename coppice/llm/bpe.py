"""Encode a corpus to BPE token ids and decode token ids back to text.

Each task splits its texts into words and encodes each distinct word once using a trie (see
``bpe_trie``). The ``tokenizers`` library is used only for normalization and pre-tokenization, so
that Unicode handling matches the original tokenizer. Merging and decoding are implemented here.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coppice.llm.bpe_trie import MergeTable
from coppice.llm.tables import pick, select_texts
from coppice.llm.texts import WordCache, slice_bounds, slices, split_at_spaces
from coppice.llm.tokenizer_files import (
    BYTE_LEVEL_FAMILY,
    END_OF_WORD_FAMILY,
    read_tokenizer,
)
from coppice.runtime import broadcast_object

TRIE_BYTES = 1 << 18
IDS = pa.list_(pa.int32())


def _build_symbol_to_byte_map() -> dict[int, int]:
    """Map byte-level symbols from U+0100 onward to the non-printable bytes they represent.

    Printable bytes represent themselves and need no entry.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    non_printable = (byte for byte in range(256) if byte not in printable)
    return dict(enumerate(non_printable, 0x100))


class BpeCodec:
    """BPE encoder and decoder for Arrow arrays that matches the given tokenizer file."""

    def __init__(self, tokenizer_file: str):
        spec = read_tokenizer(tokenizer_file, BYTE_LEVEL_FAMILY, END_OF_WORD_FAMILY)
        model, decoder = spec["model"], spec["decoder"]
        vocabulary = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        symbols = [token for token in vocabulary if len(token) == 1]
        if len(symbols) != 256 or decoder and decoder["type"] != "ByteLevel":
            raise ValueError(
                f"'{tokenizer_file}' needs all 256 bytes and a plain decoder."
            )

        n_tokens = max((vocabulary | special_tokens).values()) + 1
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self._table = MergeTable(merges, n_tokens)
        self._inner = {ord(symbol): vocabulary[symbol] for symbol in symbols}
        self._final = {
            symbol: chr(vocabulary[symbol + word_suffix]) for symbol in symbols
        }
        self._specials = special_tokens
        special_patterns = sorted(map(re.escape, special_tokens), key=len, reverse=True)
        self._special_pattern = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        self._preparation = json.dumps(
            spec
            | {"added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}}
        )
        self._memo = WordCache(IDS)

        # Without a decoder, ``tokenizers`` joins the raw token strings with spaces.
        self._separator = b"" if decoder else b" "
        symbol_to_byte = _build_symbol_to_byte_map()
        bytes_by_id = [None] * n_tokens
        for token, token_id in vocabulary.items():
            token_bytes = (
                token.translate(symbol_to_byte).encode("latin-1")
                if decoder
                else token.encode()
            )
            bytes_by_id[token_id] = token_bytes
        for token, token_id in special_tokens.items():
            bytes_by_id[token_id] = token.encode()
        self._spellings = pa.array(bytes_by_id, pa.binary())

    @cached_property
    def _split(self) -> Callable[[str], list[tuple]]:
        tokenizer = Tokenizer.from_str(self._preparation)
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        if tokenizer.normalizer is None:
            return pre_tokenize
        normalize = tokenizer.normalizer.normalize_str
        return lambda text: pre_tokenize(normalize(text))

    def _words(self, segment: str) -> list[str]:
        """Split a segment into words as strings of symbol ids. A special token is one symbol."""
        words = []
        for index, part in enumerate(self._special_pattern.split(segment)):
            if index % 2:
                words.append(chr(self._specials[part]))
                continue
            for word, _ in self._split(part):
                words.append(word[:-1].translate(self._inner) + self._final[word[-1]])
        return words

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        # Sort to maximize prefix sharing within each size-limited trie.
        sort_indices = pc.sort_indices(segments)
        sorted_segments = segments.take(sort_indices)
        chunks = []
        for bounds in slice_bounds(sorted_segments, TRIE_BYTES):
            segment_words = [
                self._words(segment) for segment in sorted_segments[bounds].to_pylist()
            ]
            encodings = self._table.encode(
                word for words in segment_words for word in words
            )
            ids = [
                [token for word in words for token in encodings[word]]
                for words in segment_words
            ]
            chunks.append(pa.array(ids, IDS))
        return (
            pa.chunked_array(chunks, IDS)
            .combine_chunks()
            .take(np.argsort(sort_indices))
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        segments, offsets = split_at_spaces(texts)
        ids = self._memo.results(segments, self._encode_segments)
        return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode ids to text. Like ``tokenizers``, skip unknown ids and replace invalid UTF-8."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_mask = (flat_ids < 0) | (flat_ids >= len(self._spellings))
        token_bytes = self._spellings.take(pa.array(flat_ids, mask=unknown_mask))
        offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        if token_bytes.null_count:
            null_indices = np.flatnonzero(token_bytes.is_null())
            token_bytes = token_bytes.drop_null()
            offsets = offsets - np.searchsorted(null_indices, offsets)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes), self._separator
        )
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()]
            )


def _broadcast_codec(df: DataFrame, tokenizer_file: str) -> Broadcast:
    """Broadcast the codec so that each worker reuses it, and its word cache, across tasks."""
    return broadcast_object(df.sparkSession, BpeCodec(tokenizer_file))


def encode(
    docs_df: DataFrame, tokenizer_file: str, *, with_decoded: bool = False
) -> DataFrame:
    """Encode each row to ``(doc_id, token_ids)``, adding ``decoded`` if ``with_decoded`` is set.

    Token ids match the ``tokenizers`` library. No tokens are added around the text, and special
    token strings within the text are encoded as those tokens.

    Null text is treated as empty and produces no token ids. Text is never truncated. Rows are
    encoded independently, so null document ids and duplicate rows are preserved. Other columns are
    ignored, and empty input produces empty output.
    """
    codec = _broadcast_codec(docs_df, tokenizer_file)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = {
                "doc_id": batch["doc_id"],
                "token_ids": codec.value.encode(batch["text"]),
            }
            if with_decoded:
                columns["decoded"] = codec.value.decode(columns["token_ids"])
            yield pa.record_batch(columns)

    schema = "doc_id bigint, token_ids array<int>"
    return select_texts(docs_df).mapInArrow(
        encode_batches, f"{schema}, decoded string" if with_decoded else schema
    )


def decode(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each ``(doc_id, token_ids)`` row to ``(doc_id, text)``, including special tokens.

    Null and unknown token ids are skipped, and a null array decodes to an empty string. Null
    document ids and duplicate rows are preserved. Other columns are ignored, and empty input
    produces empty output.
    """
    codec = _broadcast_codec(encoded_df, tokenizer_file)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = codec.value.decode(batch["token_ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    tokens_df = pick(encoded_df, doc_id="bigint", token_ids="array<int>")
    filled_df = tokens_df.withColumn("token_ids", F.coalesce("token_ids", F.array()))
    return filled_df.mapInArrow(decode_batches, "doc_id bigint, text string")
