"""Result tables that support append, overwrite and upsert without deleting files.

Each write goes to a new ``commit=...`` subdirectory and becomes visible once its marker exists.
Partial writes are therefore never read, and existing files are immutable. A commit may supersede
all commits from a given number onward, which is how overwrites and compaction are implemented.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coppice.runtime import create_local_dataframe
from coppice.sources import files

COMMIT = "commit"
MARKER = "_COMMITTED"
COMPACT_AFTER_COMMITS = 24


def write_and_read(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a plain Parquet table to a new directory and read it back."""
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class _Commit(NamedTuple):
    number: int
    replaces_from: float
    token: str
    path: str


@dataclass
class Table:
    """A table stored as a directory of commits.

    A write may include an idempotency ``token``, such as a micro-batch ID. Later writes with the
    same token are skipped, so replaying after a crash is safe.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: str | None = None
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def append(self, rows: DataFrame, token: str = "") -> None:
        self._write(rows, None, token)

    def replace(self, rows: DataFrame, token: str = "") -> None:
        """Overwrite the table with ``rows``, which may be derived from its current contents."""
        self._write(rows, 0, token)

    def compact(self, fold: Callable[[DataFrame], DataFrame]) -> None:
        """Compact recent commits into one using ``fold`` once the commit threshold is exceeded.

        Compaction starts at the first commit no larger than all later ones combined, falling back
        to the last two. This keeps write amplification logarithmic as the table grows.
        """
        active_commits = self._live()
        if len(active_commits) <= COMPACT_AFTER_COMMITS:
            return
        sizes = [
            files.size_in_bytes(self.spark, commit.path) for commit in active_commits
        ]
        candidate_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        self._rewrite(active_commits[next(candidate_indices, -2) :], fold)

    def remove(self, keys: DataFrame, narrow: Callable[[DataFrame], DataFrame]) -> None:
        """Delete rows matching ``keys``, rewriting only from the first affected commit onward.

        ``narrow`` is a prefilter that may exclude rows that cannot match.
        """
        matched_df = narrow(self.history()).join(keys, keys.columns, "left_semi")
        min_commit = matched_df.agg(F.min(COMMIT)).first()[0]
        if min_commit is not None:
            to_rewrite = [
                c for c in self._live() if c.number >= int(min_commit.split("-")[0])
            ]
            self._rewrite(
                to_rewrite, lambda rows: rows.join(keys, keys.columns, "left_anti")
            )

    def folders(self) -> list[str]:
        """Return the active commit directories, oldest first."""
        return [commit.path for commit in self._live()]

    def read(self) -> DataFrame:
        return self.history().drop(COMMIT)

    def history(self) -> DataFrame:
        """Read the table with a ``commit`` column that sorts in write order."""
        return self._load(self.folders())

    def read_commit(self, token: str) -> DataFrame:
        """Read the rows written with the given idempotency token."""
        return self._load([c.path for c in self._commits() if c.token == token]).drop(
            COMMIT
        )

    def read_newest_partitions(self) -> DataFrame:
        """Read each partition from its latest commit, treating appends as partition overwrites."""
        latest_paths = {
            path.rsplit("/", 1)[1]: path
            for commit_dir in self.folders()
            for path in files.glob(self.spark, f"{commit_dir}/{self.partition_by}=*")
        }
        return self._load(list(latest_paths.values())).drop(COMMIT)

    def _commits(self) -> list[_Commit]:
        commits = []
        for marker in files.glob(self.spark, f"{self.path}/{COMMIT}=*/{MARKER}"):
            commit_dir = marker.removesuffix(f"/{MARKER}")
            number, mode, _, token = commit_dir.rsplit(f"/{COMMIT}=", 1)[1].split(
                "-", 3
            )
            replaces_from = (
                math.inf if mode == "append" else int(mode.removeprefix("replace") or 0)
            )
            commits.append(_Commit(int(number), replaces_from, token, commit_dir))
        return commits

    def _live(self) -> list[_Commit]:
        active = []
        for commit in self._commits():
            active = [
                *(prior for prior in active if prior.number < commit.replaces_from),
                commit,
            ]
        return active

    def _rewrite(
        self, commits: list[_Commit], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        self._write(
            transform(self._load([c.path for c in commits])), commits[0].number, ""
        )

    def _write(self, rows: DataFrame, replaces_from: int | None, token: str) -> None:
        commits = self._commits()
        if token and any(commit.token == token for commit in commits):
            return
        number = commits[-1].number + 1 if commits else 0
        mode = "append" if replaces_from is None else f"replace{replaces_from or ''}"
        commit_dir = (
            f"{self.path}/{COMMIT}={number:010d}-{mode}-{uuid.uuid4().hex[:12]}-{token}"
        )
        rows.select(*self._columns()).write.save(
            commit_dir, self.file_format, partitionBy=self.partition_by, **self.options
        )
        files.write_text(self.spark, f"{commit_dir}/{MARKER}", "")

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _load(self, paths: list[str]) -> DataFrame:
        schema = f"{self.schema}, {COMMIT} string"
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        rows = self.spark.read.load(
            paths, self.file_format, schema, basePath=self.path, **self.options
        )
        return rows.select(*self._columns(), COMMIT)


Merge = Callable[[DataFrame, Sequence[str]], DataFrame]


def keep_latest(*order_by: str | Column) -> Merge:
    """Build a merge keeping each key's highest row by ``order_by``, then by latest commit."""

    def merge(history: DataFrame, key: Sequence[str]) -> DataFrame:
        value_columns = [name for name in history.columns if name not in (*key, COMMIT)]
        latest_row = F.max_by(F.struct(*value_columns), F.struct(*order_by, COMMIT))
        return (
            history.groupBy(*key)
            .agg(latest_row.alias("winner"))
            .select(*key, "winner.*")
        )

    return merge


def add_up(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sum the value columns per key, treating each row as a delta."""
    value_columns = [name for name in history.columns if name not in (*key, COMMIT)]
    return history.groupBy(*key).agg(
        *[F.sum(name).alias(name) for name in value_columns]
    )


class KeyedTable:
    """A merge-on-read table with one row per key. Concurrent writers are not supported.

    An upsert writes only the incoming rows, so its cost scales with the change, not the table.
    Reads combine each key's rows with ``merge``, and recent commits are compacted periodically.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        merge: Merge | None = None,
    ):
        self.log = Table(spark, path, schema)
        self.key = list(key)
        self.merge = merge or keep_latest()

    def upsert(self, rows: DataFrame, token: str = "") -> None:
        self.log.append(rows, token)
        # Sort by key so that reads filtered on the key can skip most files.
        self.log.compact(
            lambda history: self.merge(history, self.key).orderBy(self.key)
        )

    def read(self) -> DataFrame:
        return self.merge(self.log.history(), self.key)
