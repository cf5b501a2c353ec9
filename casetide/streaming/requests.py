"""Score forecast requests as they arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casetide.functions.parsing import is_blank
from casetide.models.forecaster import Forecaster
from casetide.models.scoring import score_forecast_requests
from casetide.plans import tables
from casetide.plans.training import MODEL_DIR, serving_model
from casetide.runtime import (
    run_in_parallel,
    materialize,
    resolve_output_folder,
    create_small_dataframe,
)
from casetide.sources.inputs import SCHEMAS, Inputs, Locations
from casetide.sources.store import TableStore
from casetide.streaming import sink
from casetide.streaming.source import read_stream

ANSWERS_TABLE = "answers"
AWAITING_UPLOAD_TABLE = "awaiting_upload"

# Request IDs are sequential, so each micro-batch touches only a few of these partitions.
_REQUEST_PARTITION_EXPR = "request_id div 1000000"


def start_scoring(
    requests: DataFrame,
    forecaster: Forecaster,
    indicators: DataFrame,
    folder: str,
    interval: str | None = None,
    uploads: Inputs | None = None,
) -> StreamingQuery:
    """Store a forecast or a rejection for each request that has no result yet.

    If ``uploads`` is given, each micro-batch rescans the uploads folder. A request whose upload
    has not arrived is deferred and retried with every subsequent micro-batch.
    """
    return sink.start(
        requests,
        folder,
        partial(_score_batch, forecaster, indicators, uploads),
        interval,
    )


def stream_score_requests(
    spark: SparkSession,
    data: Locations,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each request exactly once with the saved model, even if the log contains duplicates.

    Without ``model_dir``, the first run trains a model on the archive and later runs reuse it.
    Requests still awaiting an upload get a provisional 'missing_history' result that is not stored.
    """
    inputs = Inputs(spark, data)
    folder = f"{resolve_output_folder(spark, output_dir, 'stream')}/requests_stream"
    if not model_dir and ANSWERS_TABLE in TableStore(spark, folder):
        model_dir = f"{folder}/{MODEL_DIR}"
    forecaster, indicators, requests = run_in_parallel(
        spark,
        [
            lambda: serving_model(inputs, model_dir, folder),
            lambda: materialize(tables.indicators(inputs)),
            lambda: read_stream(inputs, "forecast_requests", folder),
        ],
    )
    uploads = inputs if inputs.has("request_uploads") else None
    sink.await_termination(
        start_scoring(requests, forecaster, indicators, folder, uploads=uploads)
    )

    store = TableStore(spark, folder)
    if AWAITING_UPLOAD_TABLE not in store:
        return store.read(ANSWERS_TABLE)
    # A new upload alone does not trigger a micro-batch, so retry pending requests explicitly.
    empty_batch = create_small_dataframe(spark, [], SCHEMAS["forecast_requests"])
    _score_batch(forecaster, indicators, uploads, store, empty_batch)
    store.commit()
    provisional = score_forecast_requests(
        forecaster, _read_pending_requests(store), indicators
    ).drop("counts")
    return store.read(ANSWERS_TABLE).unionByName(provisional)


def _score_batch(
    forecaster: Forecaster,
    indicators: DataFrame,
    uploads: Inputs | None,
    store: TableStore,
    batch: DataFrame,
) -> None:
    if uploads:
        batch = _defer_pending_requests(uploads, store, batch)
    results = score_forecast_requests(forecaster, batch, indicators).drop("counts")
    if ANSWERS_TABLE in store:
        # Filter to this batch's request IDs first to avoid shuffling the stored results.
        request_ids = batch.select("request_id").distinct()
        existing = store.read(ANSWERS_TABLE, near=batch).join(
            request_ids, "request_id", "left_semi"
        )
        results = results.join(existing, "request_id", "left_anti")
    store.upsert(ANSWERS_TABLE, results, ["request_id"], _REQUEST_PARTITION_EXPR)


def _defer_pending_requests(
    uploads: Inputs, store: TableStore, batch: DataFrame
) -> DataFrame:
    """Return the new and deferred requests that are ready to score; store the rest as pending."""
    requests = batch.withColumn("waited", F.lit(False))
    if AWAITING_UPLOAD_TABLE in store:
        requests = requests.unionByName(
            _read_pending_requests(store).withColumn("waited", F.lit(True))
        )
    is_pending = ~is_blank(F.col("csv_name")) & F.col("csv_text").isNull()
    requests_with_uploads = uploads.with_uploads(requests, only_named=True)
    requests = materialize(requests_with_uploads.withColumn("waits", is_pending))
    updates = requests.filter(F.col("waits") != F.col("waited")).dropDuplicates(
        ["request_id"]
    )
    store.upsert(AWAITING_UPLOAD_TABLE, updates.drop("waited"), ["request_id"])
    return requests.filter(~F.col("waits")).drop("waits", "waited")


def _read_pending_requests(store: TableStore) -> DataFrame:
    return store.read(AWAITING_UPLOAD_TABLE).filter("waits").drop("waits")
