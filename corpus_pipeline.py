"""Turn raw documents into token ids for training: filter, deduplicate, clean and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last return the ``documents`` schema
and drop any extra columns. Nulls in ``lang``, ``source`` and ``n_chars`` pass through, null text is
treated as empty, text is never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.llm import bpe, decontamination, queries, secret_scan, simhash, toxicity
from coppice.llm.tables import COLUMNS, load, pick
from coppice.llm.tokenizer_files import tokenizer_path
from coppice.runtime import build_session, scratch_folder


def _documents(docs: DataFrame) -> DataFrame:
    return pick(docs, **COLUMNS["documents"])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a model trained on the labelled documents. Only the text is scored."""
    return toxicity.drop_toxic(
        _documents(docs), queries.train_toxicity_model(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each group of near or exact duplicates."""
    return simhash.drop_near_duplicates(
        _documents(docs), shingle_words=4, max_distance=4
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, based only on each row's text."""
    return decontamination.drop_contaminated(
        _documents(docs), load(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and adjust ``n_chars`` by the change in text length. No rows are dropped."""
    with_length_df = _documents(docs).withColumn("length_before", F.length("text"))
    length_delta = F.zeroifnull(F.length("text") - F.col("length_before"))
    redacted_df = secret_scan.redact_secrets(with_length_df)
    return redacted_df.withColumn("n_chars", F.col("n_chars") + length_delta).drop(
        "length_before"
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and SHA-256 digest of the decoded text."""
    encoded_df = bpe.encode(
        docs, tokenizer_path(queries.ENCODING_TOKENIZER), with_decoded=True
    )
    return encoded_df.select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, materializing each output as Parquet for the next stage.

    Outputs are written to ``work_dir``, which defaults to a shared, session-scoped directory.
    """
    work_dir = work_dir or scratch_folder(spark, "corpus")
    docs = load(spark, sf_dir, "documents", spread=True)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(
            f"{work_dir}/{name}", compression="zstd"
        )
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new folder, which gets one table per stage")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data, args.output)


if __name__ == "__main__":
    main()
