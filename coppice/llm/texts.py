"""Helpers for processing Arrow batches of text inside a task, in bounded memory."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
RUN_BYTES = 1 << 20
MEMO_BYTES = 24 << 20

_ASCII_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def slice_bounds(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices covering about ``max_bytes`` of text each. A single text is never split.

    Unused Arrow memory is released after each slice; otherwise the worker would hold it until exit.
    """
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
    for start, stop in pairwise([0, *split_points.tolist(), len(texts)]):
        if start < stop:
            yield slice(start, stop)
            pa.default_memory_pool().release_unused()


def slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most roughly ``max_bytes`` of ``text``."""
    for batch in batches:
        for bounds in slice_bounds(batch["text"], max_bytes):
            yield batch[bounds]


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def iter_word_batches(text: bytes) -> Iterator[list[bytes]]:
    """Split text on ASCII whitespace and yield the words in batches of bounded size."""
    start = 0
    while start < len(text):
        next_space = _ASCII_SPACE.search(text, start + RUN_BYTES)
        stop = next_space.start() if next_space else len(text)
        yield text[start:stop].split()
        start = stop


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end UTF-8 text with trailing whitespace."""
    table = np.zeros((256, 256), bool)
    for encoded in (
        chr(code).encode() for code in range(0x3001) if chr(code).isspace()
    ):
        table[encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]] = True
    return table


def split_at_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before every space that follows a non-whitespace character.

    Returns the flattened segments as a zero-copy view of the texts, and their list offsets: the
    index of each text's first segment, followed by the total segment count.
    """
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    text_bytes = np.frombuffer(data, np.uint8)
    space_idx = (
        np.flatnonzero(text_bytes[offsets[0] : offsets[-1]] == ord(" ")) + offsets[0]
    )
    prev_bytes = (text_bytes.take(space_idx - lag, mode="clip") for lag in (2, 1))
    is_boundary = np.zeros(offsets[-1] - offsets[0] + 1, bool)
    is_boundary[
        space_idx[~_build_whitespace_suffix_table()[*prev_bytes]] - offsets[0]
    ] = True
    is_boundary[offsets - offsets[0]] = True
    boundaries = np.flatnonzero(is_boundary) + offsets[0]
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data
    )
    return segments, np.searchsorted(boundaries, offsets)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values[start:stop]`` for each pair of adjacent offsets, which must span all values."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


class WordCache:
    """Caches the per-word results of an expensive function, up to a fixed memory limit.

    Entries are never evicted, as the words seen first tend to be the most frequent.
    """

    def __init__(self, result_type: pa.DataType):
        self._words = pa.array([], pa.large_string())
        self._results = pa.array([], result_type)

    def results(
        self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return a result for each word, calling ``compute`` on the distinct uncached words."""
        encoded = words.cast(pa.large_string()).dictionary_encode()
        dict_idx = pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(dict_idx >= 0)
        result_idx = np.full(len(encoded.dictionary), -1)
        result_idx[dict_idx[cache_hits]] = cache_hits

        new_words = encoded.dictionary.filter(result_idx < 0)
        result_idx[result_idx < 0] = len(self._words) + np.arange(len(new_words))
        results = pa.concat_arrays([self._results, compute(new_words)])
        if self._words.nbytes + new_words.nbytes + results.nbytes <= MEMO_BYTES:
            self._words, self._results = (
                pa.concat_arrays([self._words, new_words]),
                results,
            )
        return results.take(result_idx).take(encoded.indices)
