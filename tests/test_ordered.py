"""Test ordered scans, exact quantiles and salted joins against reference implementations."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from coppice.operators import ordered
from coppice.operators.joins import salted_lookup_join, build_key_prefilter
from coppice.operators.quantiles import count_up_to, quantile, value_at, value_ranks
from tests.helpers import assert_same_rows, largest_task_share, session_settings

ROW_COUNT = 120_000


@pytest.mark.parametrize("slices", [1, 3, 17])
def test_ordered_scan_matches_sequential_scan_for_any_partition_count(spark, slices):
    rng = random.Random(slices)
    groups = ["hot"] * 6 + [None, None, "a", "b", "c"]
    values = [None, -5, 0, 3, 8]
    rows = [
        (rng.choice(groups), position, rng.choice(values)) for position in range(200)
    ]
    rows.append(("alone", 200, 1))

    expected, seen = [], defaultdict(list)
    for group, position, value in rows:
        preceding_values = [v for v in seen[group] if v is not None]
        group_values = [v for g, _, v in rows if g == group]
        expected.append(
            {
                "group": group,
                "at": position,
                "value": value,
                "index": len(seen[group]),
                "size": len(group_values),
                "before": sum(preceding_values),
                "total": sum(v for v in group_values if v is not None),
                "highest": max(preceding_values, default=None),
                "previous": seen[group][-1] if seen[group] else None,
            }
        )
        seen[group].append(value)

    rng.shuffle(rows)
    value = F.col("value")
    with session_settings(spark, {"spark.sql.shuffle.partitions": slices}):
        result_df = ordered.scan_in_order(
            spark.createDataFrame(rows, "group string, at int, value bigint"),
            ["group"],
            ["at"],
            index=ordered.row_index(),
            size=ordered.group_size(),
            before=ordered.sum_before(value),
            total=ordered.group_sum(value),
            highest=ordered.max_before(value),
            previous=ordered.previous(value),
        )
        assert_same_rows(result_df, expected)


def test_ordered_scan_distributes_single_group_across_tasks(spark):
    df = spark.range(ROW_COUNT).withColumn("group", F.lit("only"))
    indexed_df = ordered.scan_in_order(df, ["group"], ["id"], index=ordered.row_index())
    matching_df = indexed_df.filter(F.col("index") == F.col("id"))
    assert matching_df.count() == ROW_COUNT
    assert largest_task_share(matching_df) < 0.4


def test_ordered_scan_handles_empty_input(spark):
    df = spark.createDataFrame([], "group string, at int")
    assert ordered.scan_in_order(
        df, ["group"], ["at"], index=ordered.row_index()
    ).isEmpty()


def test_quantiles_match_numpy(spark):
    rng = random.Random(3)
    samples = {
        "one": [2.5],
        "two": [1.0, 2.0],
        "tied": [1.0] * 40 + [2.0] * 3,
        "spread": [rng.gauss(0, 1) for _ in range(101)],
    }
    rows = [
        (name, value) for name, values in samples.items() for value in [*values, None]
    ]
    ranks_df = value_ranks(
        spark.createDataFrame(rows, "name string, x double"), ["name"], F.col("x")
    )
    probabilities = [0.0, 0.1, 0.5, 0.75, 1.0]
    summary_df = ranks_df.groupBy("name").agg(
        F.array(*map(quantile, probabilities)),
        value_at(F.lit(0)),
        count_up_to(F.lit(0)),
    )
    for name, quantiles, min_value, min_count in summary_df.collect():
        assert quantiles == pytest.approx(np.quantile(samples[name], probabilities))
        assert (min_value, min_count) == (
            min(samples[name]),
            samples[name].count(min_value),
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    join_key = F.expr(
        "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN -1 WHEN 2 THEN NULL ELSE id END"
    )
    df = spark.range(ROW_COUNT).withColumn("key", join_key)
    lookup_df = spark.range(500).select(
        F.col("id").cast("int").alias("key"), F.col("id").alias("fact")
    )
    salted_df = salted_lookup_join(df, lookup_df, ["key"], how, row_id=["id"])
    unsalted_df = df.join(lookup_df, "key", how)
    assert salted_df.columns == unsalted_df.columns
    assert (
        salted_df.exceptAll(unsalted_df).isEmpty()
        and unsalted_df.exceptAll(salted_df).isEmpty()
    )


def test_salted_join_distributes_hot_key_across_tasks(spark):
    df = spark.range(ROW_COUNT).withColumn("key", F.expr("if(id % 10 = 0, id, 7)"))
    lookup_df = spark.range(ROW_COUNT).withColumnRenamed("id", "key")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert largest_task_share(df.join(lookup_df, "key")) > 0.9
        assert (
            largest_task_share(
                salted_lookup_join(df, lookup_df, ["key"], "inner", row_id=["id"])
            )
            < 0.45
        )


def test_salted_join_distributes_every_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("coppice.operators.joins.ROWS_PER_SALT", 20)
    monkeypatch.setattr("coppice.operators.joins.PROBE_SHARE", 0.5)
    df = spark.range(ROW_COUNT).selectExpr("id", "id % 400 key")
    lookup_df = spark.range(400).toDF("key")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        key_partitions_df = salted_lookup_join(
            df, lookup_df, ["key"], row_id=["id"]
        ).select("key", F.spark_partition_id())
        assert (
            key_partitions_df.distinct()
            .groupBy("key")
            .count()
            .filter("count > 1")
            .count()
            == 400
        )


def test_prefilter_uses_keys_for_small_batches_and_ranges_for_large_batches(
    spark, monkeypatch
):
    def get_filtered_ids(batch_df) -> set[int]:
        return {
            row.id
            for row in build_key_prefilter(batch_df, "id")(
                spark.range(100_000)
            ).collect()
        }

    assert get_filtered_ids(spark.range(0)) == set()
    assert get_filtered_ids(spark.range(3, 7, 3)) == {3, 6}
    monkeypatch.setattr("coppice.operators.joins.MAX_BROADCAST_KEYS", 1)
    filtered_ids = get_filtered_ids(
        spark.range(90_000, 91_000, 2).union(spark.range(5, 6))
    )
    assert {5, *range(90_000, 91_000, 2)} <= filtered_ids <= {5, *range(90_000, 91_000)}
