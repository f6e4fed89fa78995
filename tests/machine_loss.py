"""Run jobs while repeatedly simulating the loss of the worker that holds their shuffle files."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, wait

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

INITIAL_PAUSE_SECONDS = 0.4
# Back off between failures so that every job eventually finishes, even on a slow machine.
PAUSE_BACKOFF_FACTOR = 1.1


def _simulate_shuffle_loss(spark: SparkSession) -> None:
    context = spark.sparkContext._jsc.sc()
    host = context.env().blockManager().blockManagerId().host()
    context.dagScheduler().workerRemoved("worker", host, "lost for a test")


def run_with_and_without_failures(
    spark: SparkSession, jobs: Mapping[str, Job], data_dir: str
) -> dict[str, tuple[Future, Future]]:
    """Return futures for each job's rows from a baseline run and a run with stage retries."""

    def collect_row_counts(job: Job) -> Counter:
        return Counter(map(repr, job(spark, data_dir).collect()))

    with ThreadPoolExecutor(4) as pool:
        baseline_runs = [pool.submit(collect_row_counts, job) for job in jobs.values()]
        wait(baseline_runs)
        runs_with_failures = [
            pool.submit(collect_row_counts, job) for job in jobs.values()
        ]
        pause = INITIAL_PAUSE_SECONDS
        while wait(runs_with_failures, pause).not_done:
            _simulate_shuffle_loss(spark)
            pause *= PAUSE_BACKOFF_FACTOR
    return dict(zip(jobs, zip(baseline_runs, runs_with_failures)))
