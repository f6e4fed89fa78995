from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from coppice.operators import split
from coppice.plans.datasets import split_table, stratified_split
from tests.helpers import assert_same_rows, query_duckdb


def compute_training_quotas(sizes: dict[str, int], test_size: float) -> dict[str, int]:
    total = sum(sizes.values())
    n_train = total - math.ceil(test_size * total)
    quotas = {label: size * n_train // total for label, size in sizes.items()}
    labels_by_remainder = sorted(
        sizes, key=lambda label: (-(sizes[label] * n_train % total), label)
    )
    for label in labels_by_remainder[: n_train - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def make_labelled_df(spark, sizes: dict[str, int]):
    rows = enumerate(Counter(sizes).elements())
    return spark.createDataFrame(rows, "id bigint, `the.label` string")


CLASS_SIZES = {"big": 1_200, "mid": 37, "b": 2, "a": 2, "lone": 1, "": 1}


def test_stratified_split_matches_class_quotas_exactly(spark, data_dir):
    specimens = query_duckdb(
        data_dir, "SELECT DISTINCT * FROM specimens WHERE species IS NOT NULL"
    )
    split_rows = stratified_split(spark, data_dir).collect()
    assert Counter((row.specimen_id, row.species) for row in split_rows) == Counter(
        (row["specimen_id"], row["species"]) for row in specimens
    )
    expected = compute_training_quotas(Counter(row.species for row in split_rows), 0.2)
    assert Counter(
        row.species for row in split_rows if row.split == "train"
    ) == +Counter(expected)


@pytest.mark.parametrize("test_size", [0.0001, 0.07, 0.9999])
def test_split_matches_full_sort_of_each_class(spark, test_size):
    df = make_labelled_df(spark, CLASS_SIZES).withColumn(
        "draw", F.xxhash64(F.lit(42), "id")
    )
    remaining_quotas = compute_training_quotas(CLASS_SIZES, test_size)
    expected = {}
    for row_id, label, _ in sorted(df.collect(), key=lambda row: row.draw):
        expected[row_id] = "train" if remaining_quotas[label] > 0 else "test"
        remaining_quotas[label] -= 1
    split_df = split.with_split(df, ["id"], "the.label", test_size)
    assert dict(split_df.select("id", "split").collect()) == expected


def test_split_depends_on_seed_not_on_partitioning(spark, monkeypatch):
    df = make_labelled_df(spark, CLASS_SIZES)
    split_df = split.with_split(df, ["id"], "the.label")
    test_ids = {row.id for row in split_df.filter("split = 'test'").collect()}
    assert 0.35 < sum(row_id < 600 for row_id in test_ids) / len(test_ids) < 0.65

    reseeded_test_df = split.with_split(df, ["id"], "the.label", seed=43).filter(
        "split = 'test'"
    )
    assert (
        len(test_ids & {row.id for row in reseeded_test_df.collect()})
        < len(test_ids) / 2
    )

    monkeypatch.setattr(split, "MAX_BROADCAST_CLASSES", 1)
    repartitioned_df = df.orderBy(F.desc("id")).repartition(7)
    assert_same_rows(split.with_split(repartitioned_df, ["id"], "the.label"), split_df)


def test_training_set_can_be_split_again_with_same_seed(spark):
    split_df = split.with_split(
        make_labelled_df(spark, {"a": 500, "b": 500}), ["id"], "the.label", 0.5
    )
    resplit_df = split.with_split(
        split_df.filter("split = 'train'").drop("split"), ["id"], "the.label"
    )
    assert dict(resplit_df.groupBy("split").count().collect()) == {
        "train": 400,
        "test": 100,
    }


def test_quotas_are_exact_when_products_exceed_64_bits(spark):
    sizes = {"a": 3 * 10**12 + 1, "b": 2 * 10**12 + 3, "c": 7}
    class_counts = spark.createDataFrame(sizes.items(), "label string, n_rows bigint")
    quotas = split.with_class_quotas(class_counts, 0.2)
    assert dict(quotas.select("label", "n_train").collect()) == compute_training_quotas(
        sizes, 0.2
    )


def test_fold_sizes_differ_by_at_most_one_in_every_class(spark):
    fold_rows = split.with_folds(
        make_labelled_df(spark, CLASS_SIZES), ["id"], "the.label"
    ).collect()
    counts = Counter((label, fold) for _, label, fold in fold_rows)
    for label, size in CLASS_SIZES.items():
        fold_sizes = [counts[label, fold] for fold in range(5)]
        assert sum(fold_sizes) == size and max(fold_sizes) - min(fold_sizes) <= 1


@pytest.mark.parametrize("test_size", [0, 1, -0.2, 20, math.nan])
def test_rejects_out_of_range_test_size(spark, test_size):
    with pytest.raises(ValueError, match="between 0 and 1"):
        split.with_split(
            make_labelled_df(spark, CLASS_SIZES), ["id"], "the.label", test_size
        )


@pytest.mark.parametrize(
    ("sizes", "message"),
    [({"a": 9, "b": 1}, "'b' has only one row"), ({"a": 2, "b": 2}, "fewer rows than")],
)
def test_strict_split_requires_every_class_in_train_and_test(spark, sizes, message):
    with pytest.raises(ValueError, match=message):
        split.require_splittable(make_labelled_df(spark, sizes), "the.label", 0.2)


def test_split_table_writes_splits_and_reports_single_row_classes(spark, tmp_path):
    df = make_labelled_df(spark, CLASS_SIZES).withColumn("x", F.lit(1.5))
    split_table(df, "id", "the.label", str(tmp_path))
    test_df = spark.read.parquet(str(tmp_path / "sides" / "split=test"))
    assert (test_df.count(), test_df.columns) == (249, ["id", "the.label", "x"])
    single_row_classes = spark.read.parquet(
        str(tmp_path / "single_row_classes")
    ).collect()
    assert {row.label for row in single_row_classes} == {"lone", ""}
