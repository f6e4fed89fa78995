"""Byte-pair encode a batch of words in a single traversal of their prefix trie.

Dropping the last token of an encoding leaves the encoding of the remaining prefix. Each trie node
therefore stores only the last token id of its prefix, which is computed from its symbol and its
ancestors. A word's tokens are recovered by backtracking along its path.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

MAX_CACHED_PAIRS = 1 << 18
NO_TOKEN = -1


def trie_branches(words: Iterable[str]) -> Iterator[tuple[str, int]]:
    """Yield each distinct word and the depth at which it branches, in depth-first trie order.

    In sorted order, a word shares a prefix of that length with the previous word and adds one
    branch for its suffix, so only the current path needs to be stored.
    """
    previous_word = ""
    for word in sorted(set(words)):
        depth = 0
        for symbol, previous_symbol in zip(word, previous_word):
            if symbol != previous_symbol:
                break
            depth += 1
        yield word, depth
        previous_word = word


class MergeTable:
    """A BPE model. Input words are strings whose code points are symbol ids."""

    def __init__(self, merges: list[tuple[int, int, int]], n_tokens: int):
        """Build the table from ``merges``, a list of ``(left, right, merged)`` ids in rank order."""
        self._n_tokens = n_tokens
        self._merges = {(left, right): merged for left, right, merged in merges}
        self._rank = [-1] * n_tokens
        for rank, (_, _, merged) in enumerate(merges):
            self._rank[merged] = rank
        self._right_part = [NO_TOKEN] * n_tokens
        self._width = [1] * n_tokens
        for rank, (left, right, merged) in enumerate(merges):
            if (
                self._rank[merged] != rank
                or max(self._rank[left], self._rank[right]) >= rank
            ):
                raise ValueError(
                    "Each token must be made by one merge, after both its parts."
                )
            self._right_part[merged] = right
            self._width[merged] = self._width[left] + self._width[right]
        self._grown: dict[int, int] = {}

    def _grow(self, left_token: int, token: int) -> int:
        """Return what ``token`` merges into after a prefix ending in ``left_token``, or ``NO_TOKEN``.

        As the prefix is encoded, its last token moves up the right spine of the merge tree of
        ``left_token``. The result comes from the first of those tokens that merges with ``token``
        before another merge consumes it.
        """
        best_merged, rank_limit = NO_TOKEN, math.inf
        while left_token != NO_TOKEN:
            merged = self._merges.get((left_token, token))
            if merged is not None and self._rank[merged] < rank_limit:
                best_merged = merged
            left_token, rank_limit = (
                self._right_part[left_token],
                self._rank[left_token],
            )
        return best_merged

    def encode(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Return a mapping from each distinct word to its token ids."""
        widths = self._width
        merge_cache = self._grown
        n_tokens = self._n_tokens
        encodings = {}
        last_tokens: list[int] = []
        for word, depth in trie_branches(words):
            if len(merge_cache) > MAX_CACHED_PAIRS:
                merge_cache.clear()
            del last_tokens[depth:]
            for index, token in enumerate(map(ord, word[depth:]), depth):
                while index >= widths[token]:
                    pair_key = last_tokens[index - widths[token]] * n_tokens + token
                    merged = merge_cache.get(pair_key)
                    if merged is None:
                        merged = merge_cache[pair_key] = self._grow(
                            *divmod(pair_key, n_tokens)
                        )
                    if merged == NO_TOKEN:
                        break
                    token = merged
                last_tokens.append(token)

            tokens, index = [], len(word) - 1
            while index >= 0:
                tokens.append(last_tokens[index])
                index -= widths[last_tokens[index]]
            encodings[word] = tokens[::-1]
        return encodings
