"""Seeded, stratified train/test splits and folds with exact sizes for every class.

A hash of the ID and the seed gives each class a random order that does not depend on how the rows
are stored. Splitting then means finding the row at a given rank in that order. A histogram of the
hash's leading bits narrows the rank down to one bucket of about ``sqrt(n)`` rows, and only that
bucket is sorted. Every other row is assigned by comparing its hash with the cutoff, so the table
itself is never shuffled and no class has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coppice.functions.values import column
from coppice.operators.joins import salted_lookup_join
from coppice.operators.validation import require_new_column
from coppice.runtime import checkpoint

TRAIN, TEST = "train", "test"
MAX_BROADCAST_CLASSES = 100_000


def validate_test_size(test_size: float) -> None:
    if not 0 < test_size < 1:
        raise ValueError(
            f"The test size must lie strictly between 0 and 1, not {test_size}."
        )


def class_sizes(rows: DataFrame, target_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(label, n_rows)`` for each class in each group."""
    return rows.groupBy(*by, column(target_col).alias("label")).agg(
        F.count("*").alias("n_rows")
    )


def with_class_quotas(
    sizes_df: DataFrame, test_size: float, by: Sequence[str] = ()
) -> DataFrame:
    """Add each class's ``n_train`` and ``n_test`` to its ``class_sizes`` row.

    A group's test set has ``ceil(test_size * n)`` rows. Training rows are allocated by the largest
    remainder method: each class gets the floor of its proportional share, and the remaining rows
    go to the largest remainders, with ties going to the smaller label. Products use decimals to
    avoid 64-bit overflow.
    """
    validate_test_size(test_size)
    group_window = Window.partitionBy(*by)
    allocation_df = (
        sizes_df.withColumn("_all", F.sum("n_rows").over(group_window))
        .withColumn("_places", F.col("_all") - F.ceil(F.col("_all") * test_size))
        .withColumn(
            "_product", F.col("n_rows").cast("decimal(19, 0)") * F.col("_places")
        )
        .withColumn("_whole", F.expr("_product div _all"))
    )
    remainder_rank = F.row_number().over(
        group_window.orderBy(F.expr("_product % _all").desc(), "label")
    )
    n_unallocated = F.col("_places") - F.sum("_whole").over(group_window)
    n_train = F.col("_whole") + (remainder_rank <= n_unallocated).cast("int")
    return allocation_df.select(*sizes_df.columns, n_train.alias("n_train")).withColumn(
        "n_test", F.col("n_rows") - F.col("n_train")
    )


def is_splittable() -> Column:
    """Aggregate ``with_class_quotas`` output to check whether a stratified split is possible.

    Every class needs at least two rows, and each split at least as many rows as there are classes.
    """
    return (F.min("n_rows") > 1) & (
        F.least(F.sum("n_train"), F.sum("n_test")) >= F.count("*")
    )


def require_splittable(rows: DataFrame, target_col: str, test_size: float) -> None:
    """Raise if any class cannot be represented in both the train and test sets."""
    quotas_df = with_class_quotas(class_sizes(rows, target_col), test_size)
    splittable, smallest = quotas_df.agg(
        is_splittable(), F.min(F.struct("n_rows", "label"))
    ).first()
    if smallest and smallest.n_rows == 1:
        raise ValueError(
            f"Class {smallest.label!r} has only one row and cannot be split."
        )
    if not splittable:
        raise ValueError(
            "A side of the split would have fewer rows than there are classes."
        )


def _locate_ranks(hashed_df: DataFrame) -> DataFrame:
    """Return ``_targets`` per class: the hash bucket and offset of each of its ``_ranks``."""
    n_before = F.sum("count").over(
        Window.partitionBy("_class").orderBy("_slot")
    ) - F.col("count")
    return (
        hashed_df.groupBy("_class", "_ranks", "_slot")
        .count()
        .withColumn("before", n_before)
        .withColumn("rank", F.explode("_ranks"))
        .withColumn("offset", F.col("rank") - F.col("before"))
        .filter(F.col("offset").between(0, F.col("count") - 1))
        .groupBy("_class")
        .agg(F.collect_list(F.struct("_slot", "offset")).alias("_targets"))
    )


def _get_cutoffs_at_targets(hashed_df: DataFrame) -> DataFrame:
    """Return ``_cuts`` per class: the sort keys of the rows at its ``_targets``."""
    offset = (
        F.row_number().over(Window.partitionBy("_class", "_slot").orderBy("_draw")) - 1
    )
    return (
        hashed_df.filter(F.array_contains("_targets._slot", F.col("_slot")))
        .withColumn("_place", F.struct("_slot", offset.cast("bigint").alias("offset")))
        .filter(F.array_contains("_targets", F.col("_place")))
        .groupBy("_class")
        .agg(F.collect_list("_draw").alias("_cuts"))
    )


def _with_cutoffs(
    rows: DataFrame,
    id_cols: Sequence[str],
    target_col: str,
    by: Sequence[str],
    seed: int,
    ranks_df: DataFrame,
) -> DataFrame:
    """Add the row's random sort key (``_draw``) and its class's cutoff keys (``_cuts``).

    ``ranks_df`` is the ``class_sizes`` output plus a ``ranks`` array of zero-based cutoff ranks.
    """
    classes_df = checkpoint(
        ranks_df.select(F.struct(*by, "label").alias("_class"), "n_rows", "ranks")
    )
    class_count, max_class_size = (
        classes_df.coalesce(1).agg(F.count("*"), F.max("n_rows")).first()
    )
    bucket_bits = max(1, (max_class_size or 0).bit_length() // 2)

    ids = [column(name) for name in id_cols]
    id_hash = F.xxhash64(F.lit(seed), *ids)
    hashed_df = rows.withColumns(
        {
            "_class": F.struct(*by, column(target_col).alias("label")),
            "_draw": F.struct(id_hash.alias("_hash"), *ids),
            "_slot": F.shiftright(id_hash, 64 - bucket_bits),
        }
    )

    def join_on_class(lookup_df: DataFrame, how: str) -> DataFrame:
        if class_count <= MAX_BROADCAST_CLASSES:
            return hashed_df.join(F.broadcast(lookup_df), "_class", how)
        return salted_lookup_join(
            hashed_df, lookup_df, ["_class"], how, row_id=["_draw"]
        )

    targets_df = _locate_ranks(
        join_on_class(classes_df.selectExpr("_class", "ranks AS _ranks"), "inner")
    )
    cutoffs_df = checkpoint(_get_cutoffs_at_targets(join_on_class(targets_df, "inner")))
    return join_on_class(cutoffs_df, "left").select(
        *map(column, rows.columns), "_draw", "_cuts"
    )


def with_split(
    rows: DataFrame,
    id_cols: Sequence[str],
    target_col: str,
    test_size: float = 0.2,
    seed: int = 42,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``split`` (train or test), exactly matching each group's ``with_class_quotas`` counts.

    ``id_cols`` must be unique. ``rows`` is scanned several times, so it should be materialized.
    """
    require_new_column(rows, "split")
    quotas_df = with_class_quotas(class_sizes(rows, target_col, by), test_size, by)
    ranks_df = quotas_df.withColumn("ranks", F.array("n_train"))
    keyed_df = _with_cutoffs(rows, id_cols, target_col, by, seed, ranks_df)
    # Avoid a lambda here: this runs on every scan of a split, and a lambda would prevent codegen.
    split = F.when(F.get("_cuts", 0) <= F.col("_draw"), TEST).otherwise(TRAIN)
    return keyed_df.withColumn("split", split).drop("_draw", "_cuts")


def with_folds(
    rows: DataFrame,
    id_cols: Sequence[str],
    target_col: str,
    n_folds: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Add a zero-based ``fold`` column so that each class's fold sizes differ by at most one."""
    if n_folds < 2:
        raise ValueError("Cross-validation needs at least two folds.")
    require_new_column(rows, "fold")
    ranks = [F.expr(f"n_rows * {i} div {n_folds}") for i in range(1, n_folds)]
    ranks_df = class_sizes(rows, target_col).withColumn("ranks", F.array(*ranks))
    keyed_df = _with_cutoffs(rows, id_cols, target_col, (), seed, ranks_df)
    base_fold = F.zeroifnull(
        F.array_size(F.filter("_cuts", lambda cutoff: cutoff <= F.col("_draw")))
    )
    # Offset the folds per class so that rare classes do not all end up in the same fold.
    offset = F.pmod(F.xxhash64(F.lit(seed), column(target_col)), F.lit(n_folds))
    fold = ((base_fold + offset) % n_folds).cast("int")
    return keyed_df.withColumn("fold", fold).drop("_draw", "_cuts")
