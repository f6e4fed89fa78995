"""Session-level helpers: shared scratch space, reliable checkpoints and concurrent jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coppice.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 6


def build_session(app_name: str = "coppice", **settings: str) -> SparkSession:
    """Get or create a SparkSession with the project defaults. The launcher sets the master."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | settings)
        .getOrCreate()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="coppice-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary folder in shared storage that is deleted when the application exits."""
    return files.make_temp_folder(
        spark, get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and return the result with its row count."""
    checkpointed_df = checkpoint(rows)
    return checkpointed_df, checkpointed_df.count()


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising ``ValueError`` if there are more than ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"Found more than {limit:,} {description}.")
    return collected


def create_local_dataframe(
    spark: SparkSession, records: list[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame from in-memory records, using Arrow to avoid Python tasks."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


class _PickledByValue:
    """Unpickles as the value it wraps, even where that value's classes cannot be imported."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package by value. The caller must bound its size.

    A plain broadcast pickles the class by reference, so executors would have to import it.
    """
    return spark.sparkContext.broadcast(_PickledByValue(value))


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark job per item concurrently to avoid idle cores between stages."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    return map_concurrently(spark, lambda job: job(), jobs)
