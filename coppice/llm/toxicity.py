"""Train a toxicity classifier on labelled documents, and use it to score or filter a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coppice.llm.subword_bag import BagSettings, SubwordBag, train
from coppice.llm.tables import transform_preserving_columns, pick, row_key, select_texts
from coppice.runtime import broadcast_object, checkpoint

N_FOLDS = 5
THRESHOLD = 0.5


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return a predicate matching the fifth of all ids that is held out for evaluation."""
    return F.crc32(F.col(id_col).cast("string")) % N_FOLDS == 0


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample distinct labelled texts by hash. Only keys and lengths are shuffled to select them."""
    valid_labels = pick(labels, doc_id="bigint", toxic="int").filter(
        F.col("toxic").isin(0, 1)
    )
    keyed_texts = select_texts(docs).withColumn("key", row_key())
    text_sizes = keyed_texts.select("key.*", F.octet_length("text").alias("n_bytes"))
    candidates = checkpoint(
        text_sizes.filter(F.col("n_bytes") <= max_bytes)
        .join(valid_labels, "doc_id")
        .groupBy("text_hash", "n_bytes")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )
    ordered = candidates.orderBy("text_hash", "n_bytes")
    clean, toxic = (
        ordered.filter(F.col("toxic") == label).limit(max_rows) for label in (0, 1)
    )
    cumulative_bytes = F.sum("n_bytes").over(
        Window.partitionBy("toxic").orderBy("text_hash", "n_bytes")
    )
    sampled_keys = (
        clean.union(toxic)
        .withColumn("so_far", cumulative_bytes)
        .filter(F.col("so_far") <= max_bytes)
        .select(F.struct("doc_id", "text_hash").alias("key"), "toxic")
    )
    return (
        keyed_texts.join(F.broadcast(sampled_keys), "key")
        .select("text", "toxic")
        .distinct()
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: BagSettings = BagSettings(),
    *,
    rows_per_class: int = 4_000,
    bytes_per_class: int = 12 << 20,
) -> SubwordBag:
    """Train a classifier on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    The model is fitted in a single task on a sample of untruncated texts, with each class capped at
    ``rows_per_class`` rows and ``bytes_per_class`` total bytes. Text is the only feature.

    Null labels, null ids and labels without a matching document are skipped, and null text is
    treated as empty. Texts are deduplicated, and labelled toxic if any duplicate is. If either
    class has no examples, every text gets the same score, which is below 0.5 unless all examples
    are toxic.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if training_batches := list(batches):
            texts, targets = pa.concat_batches(training_batches).columns
            training_batches.clear()
            model = train(texts, targets.to_numpy(), settings)
            yield pa.record_batch({"model": [cloudpickle.dumps(model)]})

    sample = _sample_training_texts(docs, labels, rows_per_class, bytes_per_class)
    single_partition = sample.repartition(1).sortWithinPartitions("text")
    if model_rows := single_partition.mapInArrow(
        fit_partition, "model binary"
    ).collect():
        return cloudpickle.loads(model_rows[0].model)
    return train(pa.array([], pa.string()), np.empty(0, int), settings)


def _score(spark: SparkSession, model: SubwordBag) -> Column:
    broadcast_model = broadcast_object(spark, model)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.probabilities(texts))

    # Mark the UDF nondeterministic so Spark evaluates it once, however many expressions use it.
    return toxicity.asNondeterministic()(F.coalesce("text", F.lit("")))


def score_toxicity(docs: DataFrame, model: SubwordBag) -> DataFrame:
    """Return ``(doc_id, score)`` per row, with the predicted probability that the text is toxic.

    Null and empty texts are scored as having no words, and texts are never truncated. Rows are
    scored independently, so null ids and duplicate rows are preserved. Other columns are ignored,
    and empty input gives empty output.
    """
    return select_texts(docs).select(
        "doc_id", _score(docs.sparkSession, model).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: SubwordBag, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that ``score_toxicity`` scores below ``threshold``, preserving all columns."""
    is_clean = _score(docs.sparkSession, model) < threshold
    return transform_preserving_columns(docs, lambda df: df.filter(is_clean))
