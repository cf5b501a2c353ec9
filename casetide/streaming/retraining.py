"""Retrain as new batches arrive, and promote a new model only if it outperforms the serving model."""

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casetide.columns import LABEL
from casetide.functions.statistics import rmse
from casetide.models.registry import ModelRegistry
from casetide.operators.ordering import TrainHoldoutSplit
from casetide.operators.panel import build_features
from casetide.operators.windows import series_window
from casetide.plans import stored_panel, tables
from casetide.plans.training import fit_forest
from casetide.runtime import (
    run_in_parallel,
    materialize,
    resolve_output_folder,
    create_small_dataframe,
)
from casetide.sources.inputs import Inputs, Locations
from casetide.sources.store import TableStore
from casetide.streaming import sink
from casetide.streaming.source import split_batch_into_chunks, read_stream

REGISTRY_DIR = "models"

# Holdout window for comparing models, short enough that new data reaches training within three weeks.
HOLDOUT_DAYS = 14

_VERSION_SCHEMA = {
    "version": "int",
    "deliveries": "int",
    "last_day": "string",
    "train_rows": "bigint",
    "holdout_rows": "bigint",
    "rmse": "double",
    "serving_rmse": "double",
    "promoted": "boolean",
}


def split_latest_days(
    panel: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> TrainHoldoutSplit:
    """Hold out the latest ``holdout_days`` days with feature rows, capped at half of all days.

    The training set contains every row whose label date precedes the holdout period.
    """
    features = materialize(
        build_features(
            panel.withColumn("label_day", F.lead("day").over(series_window()))
        )
    )
    day = F.unix_date("day")
    label_day = F.unix_date("label_day")
    latest_days = (
        features.select(day.alias("day"))
        .distinct()
        .orderBy(F.desc("day"))
        .take(2 * holdout_days)
    )
    cutoff = latest_days[(len(latest_days) - 1) // 2].day if latest_days else 0
    features = features.filter((label_day < cutoff) | (day >= cutoff)).drop("label_day")
    row_counts = features.agg(
        F.count_if(day < cutoff), F.count_if(day >= cutoff)
    ).first()
    return TrainHoldoutSplit(features, day < cutoff, *row_counts)


def train_and_evaluate_challenger(
    registry: ModelRegistry,
    panel: DataFrame,
    batch_count: int,
    forest: RandomForestRegressor | None = None,
) -> None:
    """Train a challenger and compare it with the serving model on a holdout of the latest days.

    The challenger is always registered, and is promoted if its RMSE is lower or no model is serving.
    ``batch_count`` is the number of batches merged into ``panel``. Training is skipped if a version
    is already registered for that count.
    """
    if any(record["deliveries"] == batch_count for record in registry.versions):
        return
    split = split_latest_days(panel)
    challenger, serving_model = run_in_parallel(
        panel.sparkSession, [lambda: fit_forest(split, forest), registry.load_serving]
    )
    predictions = challenger.predict(split.holdout, "challenger")
    if serving_model:
        predictions = serving_model.predict(predictions, "serving")
    metrics = predictions.agg(
        F.max("day").cast("string").alias("last_day"),
        rmse(LABEL, "challenger").alias("rmse"),
        (rmse(LABEL, "serving") if serving_model else F.lit(None)).alias(
            "serving_rmse"
        ),
    ).first()
    registry.register(
        challenger,
        promote=serving_model is None or metrics.rmse < metrics.serving_rmse,
        deliveries=batch_count,
        train_rows=split.train_rows,
        holdout_rows=split.holdout_rows,
        **metrics.asDict(),
    )


def start_retraining(
    exports: DataFrame,
    station_files: DataFrame,
    indicators: DataFrame,
    folder: str,
    forest: RandomForestRegressor | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch of files into the panel in ``folder``, then train and evaluate a challenger."""
    files = exports.withColumn("is_export", F.lit(True)).unionByName(
        station_files.withColumn("is_export", F.lit(False)), allowMissingColumns=True
    )

    def merge_and_retrain(store: TableStore, batch: DataFrame) -> None:
        batch = materialize(batch)
        is_export = F.col("is_export")
        stored_panel.merge_panel(
            store,
            split_batch_into_chunks(batch.filter(is_export), quoted=True),
            split_batch_into_chunks(batch.filter(~is_export), quoted=False),
            indicators,
        )
        _retrain_from_store(store, sink.get_stored_batch_count(store) + 1, forest)

    return sink.start(files, folder, merge_and_retrain, trigger_interval)


def continuous_retraining(
    spark: SparkSession,
    data: Locations,
    output_dir: str | None = None,
    forest: RandomForestRegressor | None = None,
    batches: int = 2,
) -> DataFrame:
    """Train on the archive, retrain after each micro-batch, and return all model versions.

    ``rmse`` and ``serving_rmse`` are the errors of a version and of the model serving at the time,
    on the same holdout. ``serving`` flags the current serving version, which can be rolled back
    through ``ModelRegistry``.
    """
    inputs = Inputs(spark, data)
    folder = f"{resolve_output_folder(spark, output_dir, 'stream')}/retraining_stream"
    store = TableStore(spark, folder)
    if stored_panel.PANEL_TABLE not in store:
        stored_panel.seed_panel(store, inputs)
        store.commit()
    _, exports, station_files = run_in_parallel(
        spark,
        [
            lambda: _retrain_from_store(store, 0, forest),
            lambda: read_stream(inputs, "notification_files", folder, batches=batches),
            lambda: read_stream(inputs, "weather_files", folder, batches=batches),
        ],
    )
    query = start_retraining(
        exports, station_files, tables.indicators(inputs), folder, forest
    )
    sink.await_termination(query)

    registry = ModelRegistry(spark, f"{folder}/{REGISTRY_DIR}")
    versions = create_small_dataframe(
        spark,
        [[record[name] for name in _VERSION_SCHEMA] for record in registry.versions],
        ", ".join(f"{name} {data_type}" for name, data_type in _VERSION_SCHEMA.items()),
    )
    return versions.withColumns(
        {
            "last_day": F.col("last_day").cast("date"),
            "serving": F.col("version") == registry.serving_version,
        }
    )


def _retrain_from_store(
    store: TableStore, batch_count: int, forest: RandomForestRegressor | None
) -> None:
    registry = ModelRegistry(store.spark, f"{store.folder}/{REGISTRY_DIR}")
    panel = store.read_in_series(stored_panel.PANEL_TABLE).drop("inserted")
    train_and_evaluate_challenger(registry, panel, batch_count, forest)
