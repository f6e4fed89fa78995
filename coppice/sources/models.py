"""Forest model storage in the two registry tables and in per-run artifact directories.

A model directory contains ``trees`` (Parquet, one row per tree), ``example`` (Parquet) and
``signature.json``. The signature is written last, so a directory without it is incomplete.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from coppice.functions import wire
from coppice.functions.values import deduplicate_names
from coppice.operators.forest import Forest, Node, Tree
from coppice.operators.joins import broadcast_if_small
from coppice.operators.prediction import signature_inputs, with_routed_prediction
from coppice.runtime import checkpoint, collect_bounded, create_local_dataframe
from coppice.sources import files
from coppice.sources.catalog import MEASURES, load

_TREES_SCHEMA = """tree_no int, nodes array<struct<feature: int, threshold: double, left_node: int,
    right_node: int, counts: array<bigint>>>"""


def _deserialize_trees(records: Iterable[dict]) -> tuple[Tree, ...]:
    return tuple(
        tuple(
            Node(**node | {"counts": tuple(node["counts"])}) for node in tree["nodes"]
        )
        for tree in sorted(records, key=lambda tree: tree["tree_no"])
    )


@dataclass(frozen=True)
class ModelLimits:
    """Limits on how much model data a single process may load into memory.

    ``node_counts`` caps the number of class count entries across all forests loaded together.
    Multi-model jobs load in batches within this limit, so only an oversized model is rejected.
    """

    models: int = 100_000
    node_counts: int = 20_000_000

    def admit(self, node_counts: int, description: str) -> None:
        if node_counts > self.node_counts:
            limit_message = f"ModelLimits allows {self.node_counts:,}"
            raise ValueError(
                f"{description} holds {node_counts:,} class counts; {limit_message}."
            )


def _node_counts() -> Column:
    return F.zeroifnull(F.sum(F.size(F.flatten("nodes.counts")))).alias("node_counts")


class ModelRegistry:
    """Read access to the ``models`` and ``model_trees`` tables in a data directory."""

    def __init__(
        self, spark: SparkSession, data_dir: str, limits: ModelLimits = ModelLimits()
    ):
        self.models = load(spark, data_dir, "models")
        self.trees = load(spark, data_dir, "model_trees")
        self.limits = limits

    def listed(self, models: DataFrame) -> list[Row]:
        """Collect a DataFrame with at most one row per model, enforcing the model limit."""
        return collect_bounded(models, self.limits.models, "models (ModelLimits)")

    def _load(self, models: list[Row]) -> dict[int, Forest]:
        trees = self.trees.filter(
            F.col("model_id").isin([model.model_id for model in models])
        )
        trees_by_model = defaultdict(list)
        for tree in trees.toArrow().to_pylist():
            trees_by_model[tree["model_id"]].append(tree)
        return {
            model.model_id: Forest(
                tuple(model.signature),
                tuple(model.classes),
                _deserialize_trees(trees_by_model[model.model_id]),
            )
            for model in models
        }

    def forest_groups(
        self, models: DataFrame | None = None
    ) -> Iterator[dict[int, Forest]]:
        """Yield the given models (default: all) in batches small enough to send to executors."""
        model_rows = self.listed(self.models if models is None else models)
        trees = self.trees.filter(
            F.col("model_id").isin([model.model_id for model in model_rows])
        )
        sizes = dict(trees.groupBy("model_id").agg(_node_counts()).collect())
        batch, batch_node_counts = [], 0
        for model in model_rows:
            size = sizes.get(model.model_id, 0)
            self.limits.admit(size, f"Model {model.model_id}")
            if batch_node_counts + size > self.limits.node_counts:
                yield self._load(batch)
                batch, batch_node_counts = [], 0
            batch.append(model)
            batch_node_counts += size
        yield self._load(batch)

    def newest(self) -> tuple[int, Forest]:
        """Return the ID and forest of the model with the highest ID."""
        (forests,) = self.forest_groups(
            self.models.orderBy(F.desc("model_id")).limit(1)
        )
        if not forests:
            raise LookupError("The registry holds no model.")
        return forests.popitem()

    def _through_groups(
        self,
        df: DataFrame,
        models: DataFrame | None,
        score_fn: Callable[[DataFrame, dict[int, Forest]], DataFrame],
    ) -> DataFrame:
        """Apply ``score_fn`` per model batch, checkpointing so earlier batches can be released."""
        for batch_index, forests in enumerate(self.forest_groups(models)):
            df = score_fn(checkpoint(df) if batch_index else df, forests)
        return df

    def with_each_answer(
        self,
        df: DataFrame,
        predict_fn: Callable[[Forest, list[Column]], Column],
        output_type: str,
        models: DataFrame | None = None,
    ) -> DataFrame:
        """Add ``answers``, a map from model ID to ``predict_fn``'s output for a row's measures."""

        def add_model_outputs(df: DataFrame, forests: dict[int, Forest]) -> DataFrame:
            output_maps = [
                F.create_map(
                    F.lit(model_id).cast("bigint"),
                    predict_fn(
                        forest, signature_inputs(df, forest.signature, MEASURES)
                    ),
                )
                for model_id, forest in forests.items()
            ]
            return df.withColumn("answers", F.map_concat("answers", *output_maps))

        empty_map = F.create_map().cast(f"map<bigint, {output_type}>")
        return self._through_groups(
            df.withColumn("answers", empty_map), models, add_model_outputs
        )

    def with_served_prediction(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` from the published model matching a row's ``model_id``, if any."""

        def fill_predictions(df: DataFrame, forests: dict[int, Forest]) -> DataFrame:
            df = df.withColumnRenamed("prediction", "_earlier")
            scored_df = with_routed_prediction(df, forests, "model_id", MEASURES)
            merged_df = scored_df.withColumn(
                "prediction", F.coalesce("_earlier", "prediction")
            )
            return merged_df.drop("_earlier")

        unscored_df = df.withColumn("prediction", F.lit(None).cast("string"))
        return self._through_groups(unscored_df, self.periods(), fill_predictions)

    def periods(self) -> DataFrame:
        """Return each published model with its active interval and the model it replaced."""
        window = Window.partitionBy("endpoint_name").orderBy("published_at", "model_id")
        return self.models.dropna(subset=["endpoint_name", "published_at"]).withColumns(
            {
                "active_from": F.col("published_at"),
                "active_to": F.lead("published_at").over(window),
                "previous_model_id": F.lag("model_id").over(window),
            }
        )

    def with_active_model(self, requests: DataFrame) -> DataFrame:
        """Add the ``model_id`` and ``signature`` active on the endpoint at request time."""
        periods = self.periods().select(
            F.col("endpoint_name").alias("served_at"),
            "active_from",
            "active_to",
            "model_id",
            "signature",
        )
        # Requests may be heavily skewed toward one endpoint, so avoid shuffling on that key.
        periods = broadcast_if_small(periods, self.models.count())
        created_at = F.col("created_at")
        active_to = F.col("active_to")
        is_active = (
            (wire.normalize_endpoint_name(F.col("endpoint_name")) == F.col("served_at"))
            & (F.col("active_from") <= created_at)
            & (active_to.isNull() | (created_at < active_to))
        )
        joined_df = requests.join(periods, is_active, "left")
        return joined_df.drop("served_at", "active_from", "active_to")


def run_folder(root: str, run_id: str) -> str:
    """Return a run's artifact directory. The ID is URL-encoded to prevent path traversal."""
    return f"{root}/run-{quote(run_id, safe='')}"


def model_folder(root: str, run_id: str) -> str:
    return f"{run_folder(root, run_id)}/model"


def save_model(
    spark: SparkSession, path: str, forest: Forest, example: DataFrame | None = None
) -> None:
    """Write a forest, its signature and optional example input rows to a new directory."""
    trees = [
        {"tree_no": tree_no, "nodes": [node._asdict() for node in tree]}
        for tree_no, tree in enumerate(forest.trees)
    ]
    create_local_dataframe(spark, trees, _TREES_SCHEMA).coalesce(1).write.parquet(
        f"{path}/trees"
    )
    signature = {
        "inputs": [{"name": name, "type": "double"} for name in forest.signature],
        "output": {"type": "string", "classes": forest.classes},
    }
    if example is not None:
        # Parquet writes reject names differing only in case, so the signature keeps the originals.
        example.toDF(*deduplicate_names(example.columns)).write.parquet(
            f"{path}/example"
        )
        signature["example_columns"] = example.columns
    files.write_text(spark, f"{path}/signature.json", json.dumps(signature, indent=2))


def load_signature(spark: SparkSession, path: str) -> dict:
    files.require_exists(spark, f"{path}/signature.json", "stored model")
    return json.loads(files.read_text(spark, f"{path}/signature.json"))


def load_example(spark: SparkSession, path: str) -> DataFrame:
    column_names = load_signature(spark, path)["example_columns"]
    return spark.read.parquet(f"{path}/example").toDF(*column_names)


def load_model(
    spark: SparkSession, path: str, limits: ModelLimits = ModelLimits()
) -> Forest:
    """Load a forest from a self-contained model directory, enforcing ``limits``."""
    signature = load_signature(spark, path)
    trees = spark.read.schema(_TREES_SCHEMA).parquet(f"{path}/trees").coalesce(1)
    limits.admit(
        trees.agg(_node_counts()).first().node_counts, f"The model at '{path}'"
    )
    input_names = tuple(entry["name"] for entry in signature["inputs"])
    return Forest(
        input_names,
        tuple(signature["output"]["classes"]),
        _deserialize_trees(trees.toArrow().to_pylist()),
    )
