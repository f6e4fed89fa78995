"""Find and redact credentials using regular expressions and a trigram index, in pure Spark SQL.

Each rule's pattern runs only on the candidate documents returned by the index. A rule with no
required trigrams, such as a sequence of hexadecimal digits, falls back to a full scan.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.functions.values import bind, build_struct
from coppice.llm import trigrams
from coppice.llm.tables import transform_preserving_columns, select_texts
from coppice.operators.joins import broadcast_if_small
from coppice.runtime import checkpoint_and_count

SCAN_BLOCK_SIZE = 256
PAGE_CHARS = 256

# Number of rule bitmaps that count as one narrow row in the broadcast size check.
BITMAPS_PER_ROW = 8


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule. ``pattern`` is a Java regex that must not match the empty string.

    Matches are leftmost and non-overlapping. Those whose capture ``group`` has fewer than
    ``min_length`` characters are then dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Password and token assignments, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of some widely used credentials.
FORMAT_RULES = (
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{24,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule(
        "private_key",
        # Allow backslashes, since the key's newlines are escaped in JSON and string literals.
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s\\]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def _prefix_scan(values: Column, step: Callable[[Column, Column], Column]) -> Column:
    """Compute an exclusive prefix scan of a non-empty bigint array using ``step``, starting at 0.

    Appending copies the array, so the scan runs across blocks first and then within each block.
    """
    zero = F.lit(0).cast("bigint")

    def exclusive_scan(items: Column, initial: Column) -> Column:
        prefixes = F.aggregate(
            items,
            F.array(initial),
            lambda acc, item: F.array_append(acc, step(F.element_at(acc, -1), item)),
        )
        return F.slice(prefixes, 1, F.size(items))

    def split_into_blocks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(items), F.lit(SCAN_BLOCK_SIZE))
        return F.transform(starts, lambda start: F.slice(items, start, SCAN_BLOCK_SIZE))

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, zero, step))
        return F.flatten(
            F.zip_with(blocks, exclusive_scan(totals, zero), exclusive_scan)
        )

    return bind(bind(values, split_into_blocks), scan_blocks)


def _extract_matches(rule: SecretRule, is_candidate: Column) -> Column:
    """Extract a rule's matches, capture groups and preceding gaps from ``text``; null if none."""
    pattern = F.lit(rule.pattern)
    occurrences = F.arrays_zip(
        F.split("text", rule.pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("match"),
        F.regexp_extract_all("text", pattern, rule.group).alias("tested"),
    )
    details = build_struct(
        kind=rule.kind, min_length=rule.min_length, found=occurrences
    )
    return F.when(is_candidate & F.rlike("text", pattern), details)


def _matches_to_spans(matches: Column, rank: Column) -> Column:
    """Convert a rule's matches to spans. Spark exposes no match offsets, so lengths are summed."""
    segments = F.filter(matches["found"], lambda segment: segment["match"].isNotNull())
    lengths = F.transform(
        segments, lambda segment: F.length(segment["gap"]) + F.length(segment["match"])
    )

    def build_span(segment: Column, offset: Column) -> Column:
        start = offset + F.length(segment["gap"])
        end = start + F.length(segment["match"])
        span = build_struct(start=start, rank=rank, end=end, kind=matches["kind"])
        return F.when(F.length(segment["tested"]) >= matches["min_length"], span)

    return F.array_compact(
        F.zip_with(segments, _prefix_scan(lengths, lambda a, b: a + b), build_span)
    )


def _with_spans(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    if not rules:
        raise ValueError("Give at least one rule.")
    queries = {rule: trigrams.trigram_query(rule.pattern) for rule in rules}
    index_queries = {
        rule: query for rule, query in queries.items() if query != trigrams.MATCH_ALL
    }
    is_candidate = dict.fromkeys(rules, F.lit(True))
    if index_queries:
        if index is None:
            query_trigrams = set().union(
                *map(trigrams.trigrams_of, index_queries.values())
            )
            index = trigrams.trigram_index(docs, sorted(query_trigrams))
        candidates, n_blocks = checkpoint_and_count(
            trigrams.search(index, list(index_queries.values()))
        )
        blocks = broadcast_if_small(
            candidates, n_blocks * math.ceil(len(index_queries) / BITMAPS_PER_ROW)
        )
        docs = docs.withColumn("block", trigrams.posting_block()).join(
            blocks, "block", "left"
        )
        for i, rule in enumerate(index_queries):
            bitmap = F.zeroifnull(F.col("candidates")[i])
            is_candidate[rule] = bitmap.bitwiseAND(trigrams.posting_bit()) != 0

    matches = F.array_compact(
        F.array(*[_extract_matches(rule, is_candidate[rule]) for rule in rules])
    )
    sorted_spans = F.sort_array(F.flatten(F.transform(matches, _matches_to_spans)))
    spans = F.transform(
        sorted_spans,
        lambda span: build_struct(
            kind=span["kind"], start=span["start"], end=span["end"]
        ),
    )
    return docs.withColumn("spans", spans)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return ``(doc_id, spans)`` for every row, with one ``(kind, start, end)`` per full match.

    Offsets are zero-based in code points, and ``end`` is exclusive. Spans from different rules may
    overlap; they are sorted by start, then by rule order. ``index`` is an optional precomputed
    ``trigram_index``, which must cover these documents and the trigrams of all the rules. If it is
    omitted, an index is built.

    Null and empty texts have no spans, and long texts are not truncated. Duplicate rows and rows
    with a null or duplicate id each get the spans of their own text. Other columns are ignored,
    and empty input returns no rows.
    """
    return _with_spans(select_texts(docs), rules, index).select("doc_id", "spans")


def _redact_spans(placeholder: str) -> Column:
    """Replace each range of ``text`` covered by ``spans``, which must be non-empty."""
    ends = F.col("spans.end")

    def redact(pages: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_page = F.floor(start / PAGE_CHARS)
            last_page = F.floor(end / PAGE_CHARS)
            page_text = F.array_join(
                F.slice(pages, first_page + 1, last_page - first_page + 1), ""
            )
            return F.substr(page_text, start % PAGE_CHARS + 1, end - start)

        def redact_segment(span: Column, prev_max_end: Column) -> Column:
            segment = F.concat(
                slice_text(prev_max_end, span["start"]), F.lit(placeholder)
            )
            return F.when(span["start"] >= prev_max_end, segment)

        segments = F.zip_with(
            "spans", _prefix_scan(ends, lambda a, b: F.greatest(a, b)), redact_segment
        )
        return F.concat(
            F.array_join(segments, ""), slice_text(F.array_max(ends), F.length("text"))
        )

    # Substring extraction scans from the start of the string, so split long texts into pages first.
    return bind(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PAGE_CHARS}}}+"), 0), redact
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Redact the secrets that ``find_secrets`` detects in ``text``, keeping all rows and columns.

    Overlapping spans are merged into one placeholder. Null texts and texts without secrets are
    unchanged.
    """
    redacted = F.when(F.size("spans") > 0, _redact_spans(placeholder)).otherwise(
        F.col("text")
    )
    return transform_preserving_columns(
        docs, lambda df: _with_spans(df, rules, None).withColumn("text", redacted)
    )
