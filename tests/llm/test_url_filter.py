from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from coppice.llm import url_filter
from coppice.llm.url_filter import GlobAutomaton, UrlRule, classify_urls
from tests.llm.corpus import collect_row_counts, table, with_clashing_columns

URL_SCHEMA = "page_id bigint, url string"


def as_regex(rule: UrlRule) -> re.Pattern:
    def translate_glob(glob: str, wildcard: str) -> str:
        return re.escape(glob).replace(r"\*", f"{wildcard}*").replace(r"\?", wildcard)

    host, path = rule.pattern.split("/", 1)
    return re.compile(
        rf"(?s)([^/]*\.)?{translate_glob(host, '[^/]')}/{translate_glob(path, '.')}"
    )


def test_glob_automaton_matches_regex_for_large_rule_set(monkeypatch):
    monkeypatch.setattr(url_filter, "STATE_WORDS", 10_000)
    rng = random.Random(0)

    def generate_string(alphabet: str, min_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randrange(min_length, 7)))

    rules = [
        UrlRule(
            "block", f"{generate_string('abé.*?', 3)}/{generate_string('abé/*?', 3)}"
        )
        for _ in range(300)
    ]
    urls = [
        "",
        *(
            f"{generate_string('abé.z', 0)}/{generate_string('abé/\U0001f337', 0)}"
            for _ in range(2_000)
        ),
    ]
    patterns = list(enumerate(map(as_regex, rules)))
    expected = [
        next((i for i, pattern in patterns if pattern.match(url)), -1) for url in urls
    ]
    assert GlobAutomaton(rules).first_fits(urls).tolist() == expected
    assert len(set(expected)) > 30 and -1 in expected


def test_longest_rule_takes_precedence_and_ties_prefer_block(spark):
    rules = [
        UrlRule("allow", "a.tes?/"),
        UrlRule("block", "A.TEST/"),
        UrlRule("allow", "*/*.html"),
    ]
    pages = [(1, "http://a.test/")] * 2 + [(None, "x://b.A.test/c/d.html"), (3, None)]
    classified_df = classify_urls(
        with_clashing_columns(table(spark, pages, URL_SCHEMA)), rules, default="block"
    )
    assert collect_row_counts(classified_df) == Counter(
        {
            (1, "a.test", "/", "A.TEST/", "block"): 2,
            (None, "b.a.test", "/c/d.html", "*/*.html", "allow"): 1,
            (3, "", "", None, "block"): 1,
        }
    )


def test_uses_default_action_when_rules_are_empty(spark):
    assert classify_urls(table(spark, [(1, "http://a/")], URL_SCHEMA), []).first()[
        3:
    ] == (None, "allow")


def test_rejects_invalid_rules_and_oversized_rule_sets():
    with pytest.raises(ValueError, match="host/path"):
        UrlRule("block", "example.com")
    with pytest.raises(ValueError, match="max_bytes"):
        GlobAutomaton([UrlRule("block", "example.com/")], max_bytes=100)
