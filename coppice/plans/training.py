"""Training jobs for uploaded files, the catalogue, dataset versions and feature vectors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import replace
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.functions.run_fields import metric, param
from coppice.functions.times import utc_now
from coppice.functions.values import (
    any_infinite,
    any_missing,
    column,
    first_matching_case,
    is_finite,
)
from coppice.operators.csv_checks import VALID, validate_files, with_examples
from coppice.operators.exact_tree import grow_exact_tree
from coppice.operators.fitting import (
    ColumnRoles,
    fit_forest,
    build_training_set,
    prepare_training_sets,
)
from coppice.operators.forest import heap_order
from coppice.operators.metrics import METRICS, SPLIT_METRICS, SPLIT_SIZES
from coppice.operators.prediction import with_prediction
from coppice.operators.split import (
    TEST,
    TRAIN,
    with_class_quotas,
    is_splittable,
    with_split,
)
from coppice.plans import trainer
from coppice.plans.trainer import Run, RunSettings
from coppice.plans.uploads import restore_uploads
from coppice.runtime import (
    checkpoint,
    collect_bounded,
    create_local_dataframe,
    map_concurrently,
    run_concurrently,
    scratch_folder,
)
from coppice.sources import models
from coppice.sources.catalog import (
    FILE_ID_COLUMN,
    FILE_TARGET_COLUMN,
    MEASURE_COLUMNS,
    MEASURES,
    load,
    load_trainable_specimens,
)
from coppice.sources.csv_folder import read_files
from coppice.sources.tables import Table, write_and_read
from coppice.sources.tracking import Experiment, RunStore

SPECIMEN_ROLES = ColumnRoles(["specimen_id"], "species", MEASURES)
CATALOGUE_RUN = RunSettings(dataset_version="catalogue")
MAX_CONCURRENT_VERSIONS = 32


def train_from_folder(
    folder: str,
    store: RunStore,
    settings: RunSettings = RunSettings(),
    *,
    id_col: str = FILE_ID_COLUMN,
    target_col: str = FILE_TARGET_COLUMN,
    features: Sequence[str] = tuple(MEASURES),
    manifest: DataFrame | None = None,
) -> tuple[Run, DataFrame]:
    """Train on the union of a folder's valid files; return the run and per-file validation results.

    A valid file passes all rules and has exactly the given features, all finite. The results and
    any offending columns are written to ``file_verdicts`` in the store. If a ``manifest`` of file
    names is given, the results also include expected files that are missing from the folder.
    """
    spark = store.spark
    parts = validate_files(
        read_files(spark, folder), "name", id_col, target_col, features
    )
    typed = with_examples(parts, target_col, features)
    validated = checkpoint(typed.drop("content", "header", "rows"))
    results = validated.filter(F.col("part_no") == 0).select(
        "name", "verdict", "offenders"
    )
    if manifest is not None:
        missing_files = manifest.join(results, "name", "left_anti")
        results = results.union(
            missing_files.select("name", F.lit("not_found"), F.array())
        )
    results_table = Table(spark, f"{store.root}/file_verdicts", results.schema.toDDL())

    source_cols = {name: f"feature_{i}" for i, name in enumerate(features)}
    values = [
        F.get("values", i).alias(source)
        for i, source in enumerate(source_cols.values())
    ]
    rows = validated.select("name", F.inline("examples")).select(
        "name", "row_no", *values, "label"
    )
    roles = ColumnRoles(["name", "row_no"], "label", source_cols)
    _, run = run_concurrently(
        spark,
        lambda: results_table.replace(results),
        lambda: trainer.train_stored(rows, roles, store, settings),
    )
    return run, results_table.read()


def train_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all valid uploads and return the recorded row count and metrics for each split."""
    work_dir = scratch_folder(spark, "train-from-csv")
    store = RunStore(spark, f"{work_dir}/store")
    settings = RunSettings(dataset_version="uploads")
    manifest = restore_uploads(spark, data_dir, f"{work_dir}/uploads")
    run, file_results = train_from_folder(
        f"{work_dir}/uploads", store, settings, manifest=manifest
    )
    is_valid = F.col("verdict") == VALID
    n_accepted, n_rejected = file_results.agg(
        F.count_if(is_valid), F.count_if(~is_valid)
    ).first()
    split_summaries = [
        F.struct(
            F.lit(split).alias("split"),
            param(f"{split}_rows").cast("bigint").alias("n_rows"),
            param("class_count").cast("bigint").alias("class_count"),
            F.lit(n_accepted).cast("bigint").alias("files_accepted"),
            F.lit(n_rejected).cast("bigint").alias("files_rejected"),
            *[metric(f"{split}_{name}").alias(name) for name in METRICS],
        )
        for split in (TRAIN, TEST)
    ]
    run_df = store.finished_runs().filter(F.col("run_id") == run.run_id)
    return run_df.select(F.inline(F.array(*split_summaries)))


def train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full training pipeline on the catalogue and return the eight recorded metrics."""
    store = RunStore(spark, scratch_folder(spark, "train"))
    trainer.train(
        load_trainable_specimens(spark, data_dir), SPECIMEN_ROLES, store, CATALOGUE_RUN
    )
    metrics_df = store.finished_runs().select(
        *[metric(name).alias(name) for name in SPLIT_METRICS]
    )
    return metrics_df.unpivot([], list(SPLIT_METRICS), "metric", "value")


def _validate_versions(
    rows: DataFrame, roles: ColumnRoles, version_col: str, test_size: float
) -> DataFrame:
    """Return the first validation failure for each version, or ``trained`` if it is valid."""
    features = list(roles.features.values())
    class_stats = rows.groupBy(
        version_col, column(roles.target_col).alias("label")
    ).agg(
        F.count("*").alias("n_rows"),
        F.bool_or(any_missing(features)).alias("has_missing"),
        F.bool_or(any_infinite(features)).alias("has_infinite"),
    )
    outcome = first_matching_case(
        {
            "missing_values": F.bool_or(F.col("label").isNull() | F.col("has_missing")),
            "one_class": F.count("label") < 2,
            "cannot_split": ~is_splittable(),
            "infinite_values": F.bool_or("has_infinite"),
        },
        otherwise="trained",
    )
    return (
        with_class_quotas(class_stats, test_size, [version_col])
        .groupBy(version_col)
        .agg(
            outcome.alias("outcome"),
            F.sum("n_rows").alias("n_rows"),
            F.count("label").alias("class_count"),
        )
    )


def _train_version_batch(
    df: DataFrame,
    roles: ColumnRoles,
    experiment: Experiment,
    configs: Mapping[int, RunSettings],
) -> list[Run]:
    """Execute one run per ``version_no``. All steps except fitting and writing are batched."""
    spark, started_at = df.sparkSession, utc_now()
    forest_settings = next(iter(configs.values())).forest
    df = df.filter(F.col("version_no").isin(*configs))
    get_training_set = prepare_training_sets(
        df, roles, forest_settings, F.col("version_no")
    )
    forests = map_concurrently(
        spark, lambda i: get_training_set(i).fit(forest_settings), configs
    )
    evaluations = trainer.evaluate_groups(
        df, roles, dict(zip(configs, forests)), "version_no"
    )

    def record_version_run(i: int) -> Run:
        return trainer.record_run(evaluations[i], experiment, configs[i], started_at)

    return map_concurrently(spark, record_version_run, configs)


def train_versions(
    rows: DataFrame,
    roles: ColumnRoles,
    version_col: str,
    store: RunStore,
    settings: RunSettings = RunSettings(),
    max_versions: int = 10_000,
) -> DataFrame:
    """Train one model per version. Invalid versions are reported and skipped entirely.

    Versions are validated, split, binned and evaluated together, and partitioned on disk so each
    fit reads only its own data. ``max_versions`` guards against a high-cardinality version column.
    """
    spark = store.spark
    rows = checkpoint(rows)
    outcomes = checkpoint(
        _validate_versions(rows, roles, version_col, settings.test_size)
    )
    valid_df = outcomes.filter(F.col("outcome") == "trained").orderBy(
        F.desc("n_rows"), version_col
    )
    version_rows = collect_bounded(
        valid_df, max_versions, "versions to train (max_versions)"
    )
    versions = [row[version_col] for row in version_rows]

    version_no = (
        F.array_position(F.lit(versions).cast("array<string>"), F.col(version_col)) - 1
    )
    split_df = with_split(
        rows.withColumn("version_no", version_no).filter(F.col("version_no") >= 0),
        roles.id_cols,
        roles.target_col,
        settings.test_size,
        settings.forest.random_state,
        by=["version_no"],
    )
    staged_df = write_and_read(
        split_df, f"{scratch_folder(spark, 'versions')}/sides", "version_no"
    )
    experiment = settings.experiment_in(store)

    summaries = []
    for batch in batched(enumerate(versions), MAX_CONCURRENT_VERSIONS):
        configs = {i: replace(settings, dataset_version=name) for i, name in batch}
        runs = _train_version_batch(staged_df, roles, experiment, configs)
        summaries += [run.evaluation.summary for run in runs]
    results = create_local_dataframe(
        spark,
        [{version_col: name, **summary} for name, summary in zip(versions, summaries)],
        f"""{version_col} string, train_rows bigint, test_rows bigint, test_accuracy double,
        test_f1_weighted double""",
    )
    return outcomes.join(results, version_col, "left")


def train_each_dataset_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on each dataset version and return its test metrics or its rejection reason."""
    specimens = load(spark, data_dir, "specimens", distinct=True)
    store = RunStore(spark, scratch_folder(spark, "train-versions"))
    return train_versions(specimens, SPECIMEN_ROLES, "dataset_version", store)


def train_on_vectors(
    rows: DataFrame,
    id_col: str,
    target_col: str,
    vector_col: str,
    width: int,
    store: RunStore,
    settings: RunSettings = RunSettings(),
) -> Run:
    """Train on an array column containing ``width`` features.

    Rows lacking a label or exactly ``width`` finite values go to the store's ``quarantine`` table.
    """
    vector = column(vector_col)
    target = column(target_col)
    reason = first_matching_case(
        {
            "no_label": target.isNull(),
            "wrong_width": ~F.array_size(vector).eqNullSafe(width),
            "not_finite": ~F.forall(vector, is_finite),
        }
    )
    validated_df = rows.withColumn("reason", reason)
    quarantine = Table(
        store.spark, f"{store.root}/quarantine", validated_df.schema.toDDL()
    )
    quarantine.replace(validated_df.dropna(subset=["reason"]))

    feature_names = [f"{vector_col}_{i}" for i in range(width)]
    features = [F.get(vector, i).alias(name) for i, name in enumerate(feature_names)]
    valid_df = rows.filter(reason.isNull()).select(
        column(id_col), target.cast("string"), *features
    )
    roles = ColumnRoles([id_col], target_col, {name: name for name in feature_names})
    return trainer.train(valid_df, roles, store, settings)


def train_wide_table(spark: SparkSession, data_dir: str, width: int = 64) -> DataFrame:
    """Train on and score the embeddings. Only the test split reveals that they carry no signal."""
    store = RunStore(spark, scratch_folder(spark, "train-wide"))
    settings = RunSettings(experiment="embeddings", dataset_version="embeddings")
    embeddings = load(spark, data_dir, "embeddings")
    run = train_on_vectors(
        embeddings, "vec_id", "label", "embedding", width, store, settings
    )
    return run.evaluation.scored.select("vec_id", "label", "split", "prediction")


def _interrupt_after_store(step: str) -> None:
    if step == "stored":
        raise InterruptedError("Stopped on purpose before the run was recorded.")


def train_rerun_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery by interrupting the second of three runs. Only the other two are recorded."""
    store = RunStore(spark, scratch_folder(spark, "train-rerun"))
    specimens = load_trainable_specimens(spark, data_dir)

    def run_training(run_name: str, **options) -> Run:
        settings = replace(CATALOGUE_RUN, run_name=run_name)
        return trainer.train(specimens, SPECIMEN_ROLES, store, settings, **options)

    first_run = run_training("first")
    with suppress(InterruptedError):
        run_training("second", progress=_interrupt_after_store)
    third_run = run_training("third")

    def check_reload(run: Run) -> dict:
        fitted = run.evaluation.forest
        reloaded = store.load_model(run.run_id)
        test_df = run.evaluation.side(TEST)
        mismatches = trainer.count_disagreements(
            test_df, SPECIMEN_ROLES, fitted, reloaded
        )
        return {"run_id": run.run_id, "model_reloads": mismatches == 0}

    reload_checks = create_local_dataframe(
        spark,
        map_concurrently(spark, check_reload, [first_run, third_run]),
        "run_id string, model_reloads boolean",
    )
    return (
        store.finished_runs(CATALOGUE_RUN.experiment)
        .join(reload_checks, "run_id", "left")
        .select(
            "run_name",
            "run_id",
            *[param(name).cast("bigint").alias(name) for name in SPLIT_SIZES],
            metric("test_f1_weighted").alias("test_f1_weighted"),
            "model_reloads",
        )
    )


def model_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a forest with its signature and input example, then reload and score the example."""
    specimens = checkpoint(load_trainable_specimens(spark, data_dir))
    fitted = fit_forest(specimens, SPECIMEN_ROLES)
    path = models.model_folder(
        scratch_folder(spark, "model-save"), trainer.new_run_id()
    )
    models.save_model(
        spark, path, fitted, trainer.build_input_example(specimens, SPECIMEN_ROLES)
    )

    reloaded = models.load_model(spark, path)
    signature = models.load_signature(spark, path)
    mismatches = trainer.count_disagreements(
        specimens, SPECIMEN_ROLES, fitted, reloaded
    )
    return with_prediction(models.load_example(spark, path), reloaded).select(
        "specimen_id",
        *[F.col(name).alias(source) for name, source in MEASURES.items()],
        F.lit([entry["name"] for entry in signature["inputs"]]).alias("input_names"),
        F.lit([entry["type"] for entry in signature["inputs"]]).alias("input_types"),
        F.lit(signature["output"]["type"]).alias("output_type"),
        F.lit(signature["output"]["classes"]).alias("classes"),
        "prediction",
        F.lit(mismatches).cast("bigint").alias("reload_mismatches"),
    )


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a forest on the full catalogue and return its nodes for inspection or export."""
    dataset = build_training_set(
        checkpoint(load_trainable_specimens(spark, data_dir)), SPECIMEN_ROLES
    )
    nodes = [
        {
            "tree_no": tree_no,
            "node_no": node_no,
            "feature": None if node.is_leaf else MEASURE_COLUMNS[node.feature],
            "threshold": node.threshold,
            "shares": [count / sum(node.counts) for count in node.counts],
            "train_rows": dataset.n_rows,
            "class_count": len(dataset.classes),
        }
        for tree_no, tree in enumerate(dataset.fit().trees)
        for node_no, node in heap_order(tree)
    ]
    return create_local_dataframe(
        spark,
        nodes,
        """tree_no int, node_no int, feature string, threshold double, shares array<double>,
        train_rows bigint, class_count bigint""",
    )


def predict_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the train split and return every trainable specimen with its split and prediction."""
    specimens = checkpoint(load_trainable_specimens(spark, data_dir))
    split_df = trainer.split_rows(specimens, SPECIMEN_ROLES, CATALOGUE_RUN)
    forest = fit_forest(trainer.get_train_split(split_df), SPECIMEN_ROLES)
    return with_prediction(split_df, forest, MEASURES)


def gini_tree_grow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exact decision tree of depth 4 on the full catalogue as an interpretable baseline."""
    return grow_exact_tree(
        load_trainable_specimens(spark, data_dir), "species", MEASURE_COLUMNS
    )


JOBS = (
    train_from_csv,
    train_evaluate,
    train_each_dataset_version,
    train_wide_table,
    train_rerun_after_stop,
    model_save,
    forest_fit,
    predict_append,
    gini_tree_grow,
)
