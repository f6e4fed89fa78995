"""Build a trigram index over a corpus and extract the trigrams a regex requires in order to match.

Texts and patterns are lowercased, and only ASCII trigrams are queried. The index may therefore
return false positives, but never false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _constants as regex_ops
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EXPANSIONS = 32
DOCS_PER_BLOCK = 64

# Syntax that differs between Java, which runs the patterns, and Python, which parses them here:
# class intersections, nested classes, some escapes, and the flags for comments and Unicode case.
_DIALECT_SPECIFIC_SYNTAX = re.compile(
    r"&&|\[(?:\\.|[^\]\\])*\[|\\(?:[v0]|\d{3}|b\{)|\(\?[a-zA-Z-]*[xuU]"
)
_REPEATS = (regex_ops.MAX_REPEAT, regex_ops.MIN_REPEAT, regex_ops.POSSESSIVE_REPEAT)
_ZERO_WIDTH = (regex_ops.AT, regex_ops.ASSERT, regex_ops.ASSERT_NOT)
_WILDCARD_NODE = (regex_ops.ANY, None)


@dataclass(frozen=True)
class AllOf:
    parts: frozenset[Query]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset[Query]


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def _all_of(parts: Iterable[Query]) -> Query:
    parts = frozenset(parts) - {MATCH_ALL}
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(parts: Iterable[Query]) -> Query:
    parts = frozenset(parts)
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)


def _literals_query(literals: set[str]) -> Query:
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in literals
    )


def _flatten_nodes(nodes: Iterable[tuple]) -> Iterator[tuple]:
    """Flatten groups and repeats into a sequence that matches a superset of the original."""
    for op, value in nodes:
        if op is regex_ops.SUBPATTERN:
            yield from _flatten_nodes(value[-1])
        elif op in _REPEATS:
            min_repeats, max_repeats, body = value
            required = min(min_repeats, 3)
            yield from _flatten_nodes([*body] * required)
            if max_repeats == required + 1:
                yield regex_ops.BRANCH, (None, [[], body])
            elif max_repeats > required:
                yield _WILDCARD_NODE
        elif op not in _ZERO_WIDTH:
            yield op, value


def _cross_concat(heads: set[str] | None, tails: set[str] | None) -> set[str] | None:
    if heads is None or tails is None or len(heads) * len(tails) > MAX_EXPANSIONS:
        return None
    return {head + tail for head in heads for tail in tails}


def _spellings(node: tuple) -> set[str] | None:
    """Expand a node into the literals it matches, or None if they are not a small ASCII set."""
    op, value = node
    if op is regex_ops.LITERAL:
        return _spellings((regex_ops.RANGE, (value, value)))
    if op is regex_ops.RANGE and value[1] < 128:
        return {chr(code).lower() for code in range(value[0], value[1] + 1)}
    if op is regex_ops.IN:
        alternatives = [_spellings(member) for member in value]
    elif op is regex_ops.BRANCH:
        alternatives = [
            reduce(_cross_concat, map(_spellings, _flatten_nodes(nodes)), {""})
            for nodes in value[1]
        ]
    else:
        return None
    return None if None in alternatives else set().union(*alternatives)


def _sequence_query(nodes: Iterable[tuple]) -> Query:
    """Split a sequence into segments with few literal expansions and AND their queries."""
    required, segment_literals = [], {""}
    for node in _flatten_nodes(nodes):
        node_literals = _spellings(node)
        if extended := _cross_concat(segment_literals, node_literals):
            segment_literals = extended
            continue
        required.append(_literals_query(segment_literals))
        segment_literals = node_literals or {""}
        if node_literals is None and node[0] is regex_ops.BRANCH:
            required.append(_any_of(map(_sequence_query, node[1][1])))
    return _all_of([*required, _literals_query(segment_literals)])


def trigram_query(pattern: str) -> Query:
    """Return a trigram query that every match satisfies, falling back to ``MATCH_ALL``."""
    if _DIALECT_SPECIFIC_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _sequence_query(regex_parser.parse(pattern))
    except re.error:
        return MATCH_ALL


def trigrams_of(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_of, query.parts))
    )


def posting_block() -> Column:
    """Return the posting block number for a row's ``doc_id``. A null id is treated as 0."""
    return F.shiftright(
        F.zeroifnull("doc_id").cast("bigint"), DOCS_PER_BLOCK.bit_length() - 1
    )


def posting_bit() -> Column:
    return F.expr(f"shiftleft(1L, int(pmod(zeroifnull(doc_id), {DOCS_PER_BLOCK})))")


def trigram_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build a ``(trigram, block, postings)`` index, with a bitmap of matching doc ids per block.

    Indexes the given trigrams, or all of them by default so the index can be stored for future
    rules. Posting lists are split into one row per block, so common trigrams do not cause skew.
    """
    lowercased = docs.select("doc_id", F.lower("text").cast("binary").alias("content"))
    last_start = F.length("content") - 2
    starts = F.explode(F.when(last_start >= 1, F.sequence(F.lit(1), last_start)))
    trigram = F.substring("content", "start", 3).cast("string")
    doc_trigrams = lowercased.withColumn("start", starts).select(
        "doc_id", trigram.alias("trigram")
    )
    should_index = (
        F.is_valid_utf8("trigram")
        if trigrams is None
        else F.col("trigram").isin(*trigrams)
    )
    grouped = doc_trigrams.filter(should_index).groupBy(
        "trigram", posting_block().alias("block")
    )
    return grouped.agg(F.bit_or(posting_bit()).alias("postings"))


def _query_to_sql(query: Query) -> str:
    """Compile a query to a bitwise SQL expression over the bitmaps in the ``lists`` map column."""
    if isinstance(query, str):
        return f"coalesce(lists[string(X'{query.encode().hex()}')], 0L)"
    operator = " & " if isinstance(query, AllOf) else " | "
    return f"({operator.join(sorted(map(_query_to_sql, query.parts))) or '-1L'})"


def search(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return ``(block, candidates)`` with one bitmap per query, for blocks with any candidate."""
    postings = index.filter(
        F.col("trigram").isin(*sorted(trigrams_of(AnyOf(frozenset(queries)))))
    )
    postings_map = F.map_from_entries(
        F.collect_list(F.struct("trigram", "postings"))
    ).alias("lists")
    candidates_sql = f"array({', '.join(map(_query_to_sql, queries))}) AS candidates"
    blocks = (
        postings.groupBy("block").agg(postings_map).selectExpr("block", candidates_sql)
    )
    return blocks.filter(F.exists("candidates", lambda bitmap: bitmap != 0))
