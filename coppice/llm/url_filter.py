"""Allow or block URLs by glob rules, all matched at once by a bit-parallel automaton.

Every position in every pattern is one bit of a long state vector. Reading a character shifts the
vector by one and keeps the bits that accept the character (Shift-And); a bit followed by ``*`` also
has a self-loop. Each batch of URLs is vectorized as a matrix of 64-bit words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.llm.tables import pick
from coppice.runtime import broadcast_object

VERDICTS = ("block", "allow")
STATE_WORDS = 1 << 18
MAX_AUTOMATON_BYTES = 256 << 20

_TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for ``host/path``, matching the host, its subdomains and a path prefix.

    ``?`` matches one character and ``*`` zero or more. Host wildcards cannot match past the host.
    """

    verdict: str
    pattern: str

    def __post_init__(self) -> None:
        if self.verdict not in VERDICTS or "/" not in self.pattern:
            raise ValueError(
                f"A rule is 'allow' or 'block' and a 'host/path', not {self}."
            )

    def globs(self) -> list[str]:
        host, path = self.pattern.split("/", 1)
        base_glob = f"{host.translate(_TO_LOWER)}/{path}*"
        return [base_glob, f"*.{base_glob}"]


class GlobAutomaton:
    """Finds the first rule that matches a canonical URL (host and path)."""

    def __init__(self, rules: Sequence[UrlRule], max_bytes: int = MAX_AUTOMATON_BYTES):
        globs = [
            (rule_index, glob)
            for rule_index, rule in enumerate(rules)
            for glob in rule.globs()
        ]
        alphabet = sorted({"/"}.union(*(glob for _, glob in globs)) - {"*", "?"})
        n_words = sum(len(glob) - glob.count("*") + 1 for _, glob in globs) // 64 + 1
        if 2 * 8 * n_words * (len(alphabet) + 1) > max_bytes:
            raise ValueError(
                f"The rules need masks of more than max_bytes={max_bytes:,}."
            )

        # One mask row per character in the alphabet, plus a final row for all other characters.
        self._letters = np.array([ord(char) for char in alphabet])
        self._enter, self._stay = np.zeros((2, len(alphabet) + 1, n_words), np.uint64)
        self._initial, self._final = np.zeros((2, n_words), np.uint64)
        self._rule_of_bit = np.full(64 * n_words, -1, np.int32)
        char_to_row = {char: row for row, char in enumerate(alphabet)}
        bit = 0
        for rule_index, glob in globs:
            bit = self._add(glob, bit, char_to_row)
            self._rule_of_bit[bit - 1] = rule_index

    def _add(self, glob: str, bit: int, char_to_row: dict[str, int]) -> int:
        """Compile a glob into the masks starting at ``bit``, and return the next free bit."""

        def set_bit(masks: np.ndarray, rows=...) -> None:
            masks[rows, bit // 64] |= np.uint64(1 << bit % 64)

        wildcard_rows = np.arange(len(self._enter)) != char_to_row["/"]
        set_bit(self._initial)
        for char in glob:
            if char == "*":
                set_bit(self._stay, wildcard_rows)
                continue
            bit += 1
            set_bit(self._enter, wildcard_rows if char == "?" else char_to_row[char])
            wildcard_rows |= char == "/"
        set_bit(self._final)
        return bit + 1

    def _run(self, urls: list[str]) -> np.ndarray:
        """Return each URL's final state. Expects longest URLs first, so active rows form a prefix."""
        code_points = np.frombuffer("".join(urls).encode("utf-32-le"), np.uint32)
        mask_rows = np.searchsorted(self._letters, code_points)
        mask_rows[self._letters.take(mask_rows, mode="clip") != code_points] = len(
            self._letters
        )
        lengths = np.array([len(url) for url in urls])
        offsets = np.cumsum(lengths) - lengths
        states = np.tile(self._initial, (len(urls), 1))
        for position, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            state = states[:n_active]
            current_rows = mask_rows[offsets[:n_active] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state[:] = (shifted & self._enter[current_rows]) | (
                state & self._stay[current_rows]
            )
        return states

    def first_fits(self, urls: list[str]) -> np.ndarray:
        """Return the index of the first matching rule for each URL, or -1 if none matches."""
        longest_first = np.argsort([-len(url) for url in urls])
        batch_size = max(STATE_WORDS // len(self._final), 1)
        rule_indices = np.full(len(urls), -1)
        for start in range(0, len(urls), batch_size):
            url_indices = longest_first[start : start + batch_size]
            accepted = self._run([urls[i] for i in url_indices]) & self._final
            matched = np.flatnonzero(accepted.any(axis=1))
            first_word = (accepted[matched] != 0).argmax(axis=1)
            bits = accepted[matched, first_word]
            lowest_set_bit = np.bitwise_count(~bits & (bits - 1))
            rule_indices[url_indices[matched]] = self._rule_of_bit[
                64 * first_word + lowest_set_bit
            ]
        return rule_indices


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    *,
    default: str = "allow",
    max_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict)`` for each ``(page_id, url)`` input row.

    The host runs from the first ``://`` up to ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    The path continues up to ``?`` or ``#``. The longest matching rule applies; ties prefer block
    rules, then lexicographic order. If no rule matches, ``rule`` is null and the verdict is
    ``default``. The rule masks are broadcast; raises ``ValueError`` if they exceed ``max_bytes``.

    A null URL or one without ``://`` has an empty host and path, and URLs are never truncated. Rows
    are classified independently, so null ids and duplicates are preserved. Other columns are
    ignored, and empty input produces empty output.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict is 'allow' or 'block', not '{default}'.")
    sorted_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.pattern),
            VERDICTS.index(rule.verdict),
            rule.pattern,
        ),
    )
    verdict_lookup = pa.record_batch(
        {
            "rule": pa.array(
                [None, *(rule.pattern for rule in sorted_rules)], pa.string()
            ),
            "verdict": [default, *(rule.verdict for rule in sorted_rules)],
        }
    )
    rules_broadcast = broadcast_object(
        pages.sparkSession, (GlobAutomaton(sorted_rules, max_bytes), verdict_lookup)
    )

    def classify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        automaton, verdict_lookup = rules_broadcast.value
        for batch in batches:
            urls = map(
                str.__add__, batch["host"].to_pylist(), batch["path"].to_pylist()
            )
            verdicts = verdict_lookup.take(automaton.first_fits(list(urls)) + 1)
            names = batch.schema.names + verdicts.schema.names
            yield pa.record_batch(batch.columns + verdicts.columns, names)

    host, path = (
        F.regexp_extract("url", "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    urls = pick(pages, page_id="bigint", url="string").fillna("", "url")
    canonical_urls = urls.select(
        "page_id",
        F.translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
    )
    return canonical_urls.mapInArrow(
        classify_partition,
        "page_id bigint, host string, path string, rule string, verdict string",
    )
