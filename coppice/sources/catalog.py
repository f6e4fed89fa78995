"""Schemas, deduplication keys and loaders for the project's input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions.values import all_finite
from coppice.sources import files

# Maps each measure's name in files, payloads and model signatures to its table column.
MEASURES = {
    "SepalLengthCm": "sepal_length_cm",
    "SepalWidthCm": "sepal_width_cm",
    "PetalLengthCm": "petal_length_cm",
    "PetalWidthCm": "petal_width_cm",
}
MEASURE_COLUMNS = tuple(MEASURES.values())
MEASURE_FIELDS = ", ".join(f"{column} double" for column in MEASURE_COLUMNS)

# The ID and target columns of a training file.
FILE_ID_COLUMN = "Id"
FILE_TARGET_COLUMN = "Species"

SCHEMAS = {
    "csv_files": """file_id bigint, dataset_version string, file_name string,
        uploaded_at timestamp_ntz, content string""",
    "dataset_files": """dataset_file_id bigint, dataset_version string, file_name string,
        content string""",
    "specimens": f"specimen_id bigint, {MEASURE_FIELDS}, species string, dataset_version string",
    "measurements": f"""measurement_id bigint, site_id bigint, request_id bigint,
        measured_at timestamp_ntz, received_at timestamp_ntz, {MEASURE_FIELDS}""",
    "requests": """request_id bigint, endpoint_name string, created_at timestamp_ntz,
        n_rows bigint, payload string""",
    "replies": """reply_id bigint, request_id bigint, called_at timestamp_ntz, latency_ms bigint,
        status int, body string, transport_error string""",
    "confirmations": """confirmation_id bigint, measurement_id bigint, species string,
        confirmed_at timestamp_ntz""",
    "runs": """run_id string, experiment string, run_name string, status string,
        started_at timestamp_ntz, ended_at timestamp_ntz, model_path string,
        params map<string, string>, tags map<string, string>, metrics map<string, double>""",
    "run_updates": """update_id bigint, run_id string, logged_at timestamp_ntz, kind string,
        entry_name string, text_value string, number_value double""",
    "run_predictions": """run_id string, specimen_id bigint, split string, species string,
        prediction string""",
    "experiments": """experiment_id bigint, experiment string, artifact_location string,
        created_at timestamp_ntz""",
    "models": """model_id bigint, run_id string, signature array<string>, classes array<string>,
        endpoint_name string, published_at timestamp_ntz""",
    "model_trees": """tree_id bigint, model_id bigint, tree_no int, nodes array<struct<
        feature: int, threshold: double, left_node: int, right_node: int,
        counts: array<bigint>>>""",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Rows that match on this ID and all string columns are duplicates from at-least-once delivery.
ROW_IDS = {
    "specimens": "specimen_id",
    "measurements": "measurement_id",
    "requests": "request_id",
    "replies": "reply_id",
    "confirmations": "confirmation_id",
    "run_updates": "update_id",
    "run_predictions": "specimen_id",
}

SMALL_BYTES_PER_CORE = 4 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load(
    spark: SparkSession,
    data_dir: str,
    name: str,
    where: Column | None = None,
    *,
    distinct: bool = False,
    spread: bool = False,
) -> DataFrame:
    """Read a table with its declared schema, optionally filtered by ``where``.

    ``distinct`` deduplicates the rows. ``spread`` is for jobs with expensive per-row work: it
    repartitions a table that is too small to use all cores, while larger tables keep their
    existing partitioning.
    """
    path = table_path(data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    if where is not None:
        df = df.filter(where)
    if distinct:
        # Duplicates share their strings too. As keys these can be hashed; as values they force a sort.
        string_columns = [column for column, dtype in df.dtypes if dtype == "string"]
        df = df.dropDuplicates([ROW_IDS[name], *string_columns])
    cores = spark.sparkContext.defaultParallelism
    if spread and files.size_in_bytes(spark, path) < cores * SMALL_BYTES_PER_CORE:
        df = df.repartition(cores)
    return df


def load_trainable_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated specimens that have a label and four finite measures."""
    is_trainable = F.col("species").isNotNull() & all_finite(MEASURE_COLUMNS)
    return load(spark, data_dir, "specimens", is_trainable, distinct=True, spread=True)
