"""Corpus table schemas, and helpers to select operator inputs from DataFrames with extra columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.sources import files
from coppice.sources.catalog import SMALL_BYTES_PER_CORE, table_path

COLUMNS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "labels": {"doc_id": "bigint", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
}

ROW_KEY = "struct<doc_id: bigint, text_hash: bigint>"


def pick(rows: DataFrame, **dtypes: str) -> DataFrame:
    """Select and cast the named columns, even if the input has duplicate or ambiguous names."""
    positional_df = rows.toDF(*[f"_{i}" for i in range(len(rows.columns))])
    projection = [
        F.col(f"_{rows.columns.index(name)}").cast(dtype).alias(name)
        for name, dtype in dtypes.items()
    ]
    return positional_df.select(*projection)


def load(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read a table. With ``spread``, repartition it if it is too small to use all cores as read."""
    path = table_path(data_dir, name)
    df = pick(spark.read.parquet(path), **COLUMNS[name])
    n_cores = spark.sparkContext.defaultParallelism
    if spread and files.size_in_bytes(spark, path) < n_cores * SMALL_BYTES_PER_CORE:
        return df.repartition(n_cores)
    return df


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)`` from a corpus, replacing null text with an empty string."""
    return pick(docs, doc_id="bigint", text="string").fillna("", "text")


def row_key() -> Column:
    """Build a composite key that only exact duplicates share, even with null or non-unique ids."""
    return F.struct("doc_id", F.xxhash64(F.coalesce("text", F.lit("")))).cast(ROW_KEY)


def transform_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that may add temporary columns, and return only the original columns.

    ``transform`` receives ``doc_id`` and ``text`` by name. Other columns are temporarily renamed to
    avoid collisions.
    """
    aliases = [f"_kept_{i}" for i in range(len(docs.columns))]
    for name in ("doc_id", "text"):
        aliases[docs.columns.index(name)] = name
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)
