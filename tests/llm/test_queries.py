"""Compare each report with brute-force and SQL references on sample, edge-case and empty data."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from coppice.llm import queries
from coppice.llm.tables import COLUMNS
from coppice.sources.catalog import table_path
from tests.helpers import assert_same_rows, query_duckdb, get_reference_sql
from tests.llm import brute_force
from tests.llm.corpus import make_edge_case_docs, generate_text, write_corpus

PAGE_REPORTS = ["url_verdicts", "archive_round_trip"]
REPORTS = [
    *PAGE_REPORTS,
    "secret_spans",
    "document_token_counts",
    "bpe_round_trip",
    "simhash_groups",
    "repeated_passages",
]

URLS = [
    None,
    "",
    "example.net/en/",
    "://net/",
    "http://net",
    "http://NET/?x",
    "http://planet/",
    "HTTP://Www.Example.NET/en/1#a?b",
    "http://example.net/EN/",
    "http://notexample.net/en/",
    "ftp://example.com:21/de/",
    "http://a.org/fr",
    "http://a.org/fr/://b.net/",
    "http://é.ÑET/\n",
    "http://x.com?.net/",
    "http://x.com/a.net/",
    "http://example.com/de/" + "long/" * 2_000,
]
PAYLOADS = [
    None,
    "",
    "<p>é</p>",
    "\r\n\r\nWARC/1.1\r\n\r\n",
    "<p>é</p>",
    generate_text(100_000, seed=1),
]


@pytest.fixture(scope="module")
def folders(sample_dir, tmp_path_factory) -> dict[str, str]:
    pages = [(5 - i, url, PAYLOADS[i % len(PAYLOADS)]) for i, url in enumerate(URLS)]
    return {
        "sample": sample_dir,
        "awkward": write_corpus(
            tmp_path_factory.mktemp("awkward"), make_edge_case_docs(), pages=pages
        ),
        "blank": write_corpus(
            tmp_path_factory.mktemp("blank"),
            [(1, None), (None, "")],
            pages=[(1, None, None)],
        ),
        "empty": write_corpus(tmp_path_factory.mktemp("empty"), []),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future per selected case. Cases run concurrently, as one small job leaves cores idle."""

    def run_report(name: str, tables: str) -> list:
        return getattr(queries, name)(spark, folders[tables]).collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_report, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "blank", "empty"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_brute_force_and_reference_sql(results, folders, name, tables):
    source, columns = (
        ("pages", None) if name in PAGE_REPORTS else ("documents", ["doc_id", "text"])
    )
    rows = pq.read_table(
        table_path(folders[tables], source), columns=columns
    ).to_pylist()
    expected = getattr(brute_force, name)([tuple(row.values()) for row in rows])
    n_columns = len(expected[0]) if expected else 0
    actual = results[name, tables].result()
    assert Counter(row[:n_columns] for row in actual) == Counter(expected)
    if sql := get_reference_sql(getattr(queries, name)):
        assert_same_rows(
            [row.asDict() for row in actual],
            query_duckdb(folders[tables], sql, COLUMNS),
        )
