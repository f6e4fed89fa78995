"""Tests for secret scanning and redaction. All credentials are fake and grant no access."""

from __future__ import annotations

import json
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coppice.llm import trigrams
from coppice.llm.secret_scan import (
    BASE_RULES,
    DEFAULT_RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from coppice.llm.trigrams import MATCH_ALL, AllOf, trigram_query, trigrams_of
from tests.llm import brute_force
from tests.llm.corpus import (
    make_edge_case_docs,
    has_native_plan,
    table,
    with_clashing_columns,
)

ACCESS_KEY = "AKIA" + "MADEUP00" * 2
HEX_KEY = "0123456789abcdef" * 2
SECRETS_BY_FORMAT = {
    "github": "ghp_" + "X" * 36,
    "slack": "xoxb-" + "made-up-000",
    "google": "AIza" + "X" * 35,
    "stripe": "sk_live_" + "X" * 24,
    "jwt": ".".join(["eyJ" + "X" * 8] * 3),
    "private_key": "{0}BEGIN {1}{0}\nMADEUP\n{0}END {1}{0}".format(
        "-----", "RSA PRIVATE KEY"
    ),
}
PATTERNS = [
    *(rule.pattern for rule in DEFAULT_RULES),
    "ab(cd|e)?fg+h{2,5}(ij){4}k",
    "(abc.*def|x[yz]{2}w+)$",
    "é(abc|)[^a]de[f-h]\\bi?",
    "a(?!xyz)bc(d(e|f)*g)+?",
]


def holds(query, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        holds(part, text) for part in query.parts
    )


@pytest.mark.parametrize("pattern", PATTERNS)
@settings(max_examples=30, deadline=None, database=None, derandomize=True)
@given(data=st.data())
def test_regex_matches_satisfy_trigram_query(pattern, data):
    assert holds(
        trigram_query(pattern), data.draw(st.from_regex(re.compile(pattern, re.ASCII)))
    )


def test_trigram_query_contains_required_trigrams():
    query = trigram_query("(?i)api_?key=")
    assert trigrams_of(query) == {
        "api",
        "pik",
        "ike",
        "pi_",
        "i_k",
        "_ke",
        "key",
        "ey=",
    }
    assert holds(query, "API_KEY=") and not holds(query, "api key=")


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{24,}", "abc|d", "(abc)*", r"\p{L}abc", "[a-z&&[^b]]abc", "(?iu)secret"],
)
def test_pattern_without_required_trigrams_falls_back_to_full_scan(pattern):
    assert trigram_query(pattern) == MATCH_ALL


def test_index_search_returns_only_documents_with_query_trigrams(spark):
    docs_df = table(
        spark, [(-1, "é TOKEN"), (63, "tok ken"), (64, "ken oke tok"), (65, "to")]
    )
    blocks_df = trigrams.search(
        trigrams.trigram_index(docs_df), [trigram_query("token")]
    )
    assert dict(blocks_df.collect()) == {-1: [-(2**63)], 1: [1]}


def test_indexed_rules_skip_documents_missing_from_prebuilt_index(spark):
    docs_df = table(spark, [(doc_id, f"{ACCESS_KEY} {HEX_KEY}") for doc_id in (1, 2)])
    secrets_df = find_secrets(
        docs_df, index=trigrams.trigram_index(docs_df.filter("doc_id = 1"))
    )
    kinds = dict(secrets_df.select("doc_id", "spans.kind").collect())
    assert kinds == {1: ["access", "hex"], 2: ["hex"]}


def test_spans_match_python_regex_on_random_input(spark):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "=",
        ": ",
        " ",
        '"',
        "abc",
        "\U0001f337",
        "\n",
    ]
    fragments += ["AKIA", ACCESS_KEY, HEX_KEY[:23], "to\N{KELVIN SIGN}en", "secret=x"]
    rng = random.Random(0)
    docs = [(i % 150, "".join(rng.choices(fragments, k=i % 40))) for i in range(400)]
    docs.append((None, f"\U0001f337 token={HEX_KEY} " * 3_000))
    secrets_df = find_secrets(table(spark, docs), BASE_RULES)
    assert has_native_plan(secrets_df)
    expected = Counter((doc_id, *brute_force.base_spans(text)) for doc_id, text in docs)
    assert Counter((row.doc_id, *row.spans) for row in secrets_df.collect()) == expected


def test_known_secret_formats_are_matched_in_full(spark):
    secrets_df = find_secrets(
        table(spark, enumerate(f"é {text} é" for text in SECRETS_BY_FORMAT.values()))
    )
    spans = [row.spans for row in sorted(secrets_df.collect())]
    assert spans == [
        [(kind, 2, 2 + len(text))] for kind, text in SECRETS_BY_FORMAT.items()
    ]


def test_redacts_private_key_in_json_string(spark):
    docs_df = table(spark, [(1, json.dumps({"key": SECRETS_BY_FORMAT["private_key"]}))])
    assert json.loads(redact_secrets(docs_df).first().text) == {"key": "[REDACTED]"}


def test_java_specific_regex_escapes_do_not_cause_missed_matches(spark):
    rules = [SecretRule("group", r"(a)\101bc"), SecretRule("grapheme", r"key\b{g}=1")]
    secrets_df = find_secrets(table(spark, [(1, "aa01bc key=1")]), rules)
    assert secrets_df.first().spans == [("group", 0, 6), ("grapheme", 7, 12)]


def test_spans_with_same_start_follow_rule_order(spark):
    rules = [SecretRule("z", r"\d{4}"), SecretRule("a", r"\d{3}")]
    secrets_df = find_secrets(table(spark, [(1, "1234")]), rules)
    assert secrets_df.first().spans == [("z", 0, 4), ("a", 0, 3)]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    replacements = {
        f'\U0001f337 token = "{HEX_KEY}/{HEX_KEY}"\n{ACCESS_KEY}': '\U0001f337 #"\n#',
        f"{HEX_KEY} é " * 600: "# é " * 600,
    }
    docs_df = with_clashing_columns(
        table(spark, [*make_edge_case_docs(), *((10, old) for old in replacements)])
    )
    redacted_df = redact_secrets(docs_df, placeholder="#")
    expected = [*make_edge_case_docs(), *((10, new) for new in replacements.values())]
    assert redacted_df.columns == docs_df.columns
    assert Counter(row[:2] for row in redacted_df.collect()) == Counter(expected)
