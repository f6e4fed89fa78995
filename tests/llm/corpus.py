"""Synthetic test data and DataFrame helpers for the corpus tests."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coppice.llm.tables import COLUMNS
from coppice.runtime import create_local_dataframe
from coppice.sources.catalog import table_path

DOCS = "doc_id bigint, text string"
PAGES = "page_id bigint, url string, html string"
BENCHMARK = "item_id bigint, text string"
LABELS = "doc_id bigint, toxic int"

# The operators' internal column names, case variants of their input columns, and a duplicate name.
CLASHING_NAMES = (
    "key",
    "block",
    "bucket",
    "fingerprint",
    "root",
    "spans",
    "score",
    "hashes",
    "words",
    "start",
    "n_bytes",
    "n_tokens",
    "token_ids",
    "host",
    "rule",
    "payload",
    "content",
    "candidates",
    "length_before",
    "_0",
    "_kept_0",
    "TEXT",
    "Doc_Id",
    "URL",
    "a.b",
    "key",
)

INSULTS = ["quaxwhych", "jowquexy", "chyxwhaj", "wuxjycque"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünïcödé İSTANBUL ΟΔΟΣ e\u0301 \u0301 \U0001f337 日本語のテキスト \ufeff\x00\x1f",
    "no\xa0 break\u2028 and\u3000 wide \x85 spaces\x1c  \n\n it's they'LL 12345 \u180e ",
    "<|endoftext|> a  <|endoftext|>b<|startoftext|> <|ENDOFTEXT|> <|endoftext|",
]


def generate_text(n_words: int, seed: int) -> str:
    """Generate random words. Texts with different seeds have almost no overlap."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéñ"
    ]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


def make_edge_case_docs() -> list[tuple]:
    """Build documents with unusual or long texts, duplicate rows and IDs, and null or extreme IDs."""
    shared_text = generate_text(40, seed=1)
    long_text = generate_text(30_000, seed=2)
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (10, shared_text),
        (10, shared_text),
        (10, generate_text(30, seed=3)),
        (11, f"{long_text}\n{shared_text}"),
        (11, shared_text.upper()),
        (None, shared_text),
        (None, generate_text(20, seed=4)),
        (None, None),
        (-(2**63), generate_text(25, seed=5)),
        (2**63 - 1, f"{generate_text(25, seed=5)} tail"),
    ]


def make_labelled_docs() -> tuple[list[tuple], list[tuple]]:
    """Build documents and toxicity labels. Every fourth document contains synthetic insults."""
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(1_000, 1_200)]
    rng = random.Random(0)
    docs = [
        (
            doc_id,
            " ".join([generate_text(60, seed=doc_id), *rng.sample(INSULTS, 3 * toxic)]),
        )
        for doc_id, toxic in labels
    ]
    return docs, labels


def table(spark: SparkSession, rows, schema: str = DOCS) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return create_local_dataframe(
        spark, [dict(zip(columns, row)) for row in rows], schema
    ).repartition(3)


def write_corpus(data_dir: Path, docs, *, pages=(), labels=(), benchmark=()) -> str:
    """Write the corpus as Parquet and return its directory. ``docs`` holds ``(doc_id, text)`` pairs."""
    documents = [
        (doc_id, text, None, "test", text and len(text) or None)
        for doc_id, text in docs
    ]
    tables = {
        "documents": documents,
        "pages": pages,
        "labels": labels,
        "benchmark": benchmark,
    }
    for name, rows in tables.items():
        schema = to_arrow_schema(
            StructType.fromDDL(",".join(map(" ".join, COLUMNS[name].items())))
        )
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_path(str(data_dir), name)
        )
    return str(data_dir)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit(i).alias(name) for i, name in enumerate(CLASHING_NAMES)]
    )


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def has_native_plan(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
