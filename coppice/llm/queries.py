"""Per-row reports that run each corpus operator on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.llm import (
    bpe,
    decontamination,
    secret_scan,
    simhash,
    substring_dedup,
    token_counts,
    toxicity,
    url_filter,
    warc_reader,
    warc_writer,
)
from coppice.llm.subword_bag import SubwordBag
from coppice.llm.tables import load
from coppice.llm.tokenizer_files import tokenizer_path
from coppice.llm.url_filter import UrlRule
from coppice.runtime import checkpoint, scratch_folder

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 1024

URL_RULES = (
    UrlRule("block", "net/"),
    UrlRule("allow", "example.net/en/"),
    UrlRule("block", "example.com/de/"),
    UrlRule("allow", "org/fr/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to the longest matching URL rule."""
    return url_filter.classify_urls(load(spark, data_dir, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents that contain a benchmark item, with the item id and match position."""
    docs = load(spark, data_dir, "documents", spread=True)
    return decontamination.find_contamination(docs, load(spark, data_dir, "benchmark"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets in every document."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(parts, ",")

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.find_secrets(
        load(spark, data_dir, "documents", spread=True)
    ).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length."""
    docs = load(spark, data_dir, "documents", spread=True)
    counts = token_counts.count_tokens(docs, tokenizer_path(COUNTING_TOKENIZER))
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads and report the captures read back."""
    archive_dir = f"{scratch_folder(spark, 'archives')}/pages"
    warc_writer.write_pages(load(spark, data_dir, "pages", spread=True), archive_dir)
    page_id = (
        warc_reader.metadata_field(warc_writer.PAGE_ID_FIELD)
        .cast("bigint")
        .alias("page_id")
    )
    captures = checkpoint(
        warc_reader.read_captures(spark, archive_dir, bodies=False).select(
            "capture_id",
            page_id,
            "target_uri",
            "response",
            F.size("requests").alias("n_requests"),
        )
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    resolved = warc_reader.with_original(
        captures, "page_id", *[f"response.{name}" for name in payload_cols]
    )
    return resolved.select(
        "page_id",
        *[
            F.coalesce(f"original.{name}", f"response.{name}").alias(name)
            for name in payload_cols
        ],
        "response.record_type",
        F.col("original.page_id").alias("refers_to"),
        "target_uri",
        "n_requests",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning hashes of its token ids and decoded text."""
    docs = load(spark, data_dir, "documents", spread=True)
    serialized_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return bpe.encode(
        docs, tokenizer_path(ENCODING_TOKENIZER), with_decoded=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> SubwordBag:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    labels = load(spark, data_dir, "labels").filter(~toxicity.is_held_out())
    return toxicity.fit_toxicity(load(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    docs = load(spark, data_dir, "documents", spread=True)
    return toxicity.score_toxicity(docs, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        toxicity.is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        load(spark, data_dir, "documents", spread=True)
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document duplicates from earlier ones and hash the remaining text."""
    deduplicated = substring_dedup.remove_repeated_passages(
        load(spark, data_dir, "documents", spread=True)
    )
    # The pattern skips single spaces, which are by far the most common separator and need no change.
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )
