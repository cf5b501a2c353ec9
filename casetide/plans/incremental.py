"""Incremental jobs that update stored tables without a full rebuild.

Rerun a job with the same ``output_dir`` to resume an interrupted run or to ingest new files. The
archive is read only by the first run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.columns import KEY_COLUMNS, LABEL, LAG_FEATURES, MEASURES, mean_name
from casetide.functions.calendar import month_start
from casetide.plans import stored_panel, tables
from casetide.runtime import materialize, resolve_output_folder
from casetide.sources.filesystem import Journal
from casetide.sources.inputs import Inputs, Locations
from casetide.sources.store import TableStore


def merge_late_case_counts(
    spark: SparkSession, data: Locations, output_dir: str | None = None
) -> DataFrame:
    """Merge cases from delivered exports into the stored daily counts, with no lateness cutoff.

    Each file is counted exactly once. ``cases_before`` is the count from the archive and
    ``cases_added`` is the count from all deliveries so far.
    """
    inputs = Inputs(spark, data)
    store = TableStore(
        spark, f"{resolve_output_folder(spark, output_dir, 'merge')}/count_store"
    )
    if stored_panel.COUNTS_TABLE not in store:
        stored_panel.seed_counts(store, inputs)
        store.commit()
    stored_panel.merge_counts(store, inputs.notification_files())
    store.commit()

    cases_before = F.col("cases") - F.col("cases_added")
    action = (
        F.when(cases_before == 0, "inserted")
        .when(F.col("cases_added") == 0, "unchanged")
        .otherwise("updated")
    )
    return store.read(stored_panel.COUNTS_TABLE).select(
        *KEY_COLUMNS,
        cases_before.alias("cases_before"),
        "cases_added",
        "cases",
        action.alias("action"),
    )


def upsert_weather_readings(
    spark: SparkSession, data: Locations, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered days, stations and corrections into the stored weather readings.

    ``action`` records the effect of the latest delivery for a day: 'inserted', 'updated' or
    'confirmed'. It is 'untouched' for days with no delivery.
    """
    inputs = Inputs(spark, data)
    store = TableStore(
        spark, f"{resolve_output_folder(spark, output_dir, 'upsert')}/weather_store"
    )
    if stored_panel.READINGS_TABLE not in store:
        stored_panel.seed_readings(store, inputs)
        store.commit()
    stored_panel.merge_readings(store, inputs.weather_files())
    store.commit()
    return store.read(stored_panel.READINGS_TABLE).select(
        *KEY_COLUMNS, *MEASURES, "action"
    )


def refresh_panel(
    spark: SparkSession, data: Locations, output_dir: str | None = None
) -> DataFrame:
    """Update the stored panel with late-arriving cases and new or corrected weather readings.

    Only municipalities that appear in new files are recomputed. ``inserted`` flags rows that were
    not in the panel built from the archive.
    """
    inputs = Inputs(spark, data)
    store = TableStore(
        spark, f"{resolve_output_folder(spark, output_dir, 'refresh')}/panel_store"
    )
    if stored_panel.PANEL_TABLE not in store:
        stored_panel.seed_panel(store, inputs)
        store.commit()
    stored_panel.merge_panel(
        store,
        inputs.notification_files(),
        inputs.weather_files(),
        tables.indicators(inputs),
    )
    store.commit()
    return store.read(stored_panel.PANEL_TABLE)


def backfill_training_features(
    spark: SparkSession,
    data: Locations,
    output_dir: str | None = None,
    redo: Sequence[str] = (),
) -> DataFrame:
    """Backfill the feature table, partitioned by month, and return a manifest of its partitions.

    Pending months are written oldest first, and each is checkpointed on completion. A restart skips
    completed months and overwrites a partially written one; if none are pending, no input is read.
    ``redo`` lists completed months (``yyyy-MM``) to reprocess.
    """
    folder = resolve_output_folder(spark, output_dir, "backfill")
    table_path = f"{folder}/features"
    journal = Journal(spark, f"{folder}/finished_months")
    completed_months = set(journal.latest.get("months", [])) - set(redo)
    if completed_months and not redo and journal.latest.get("open") == 0:
        return _build_manifest(spark.read.parquet(table_path))

    # Means, lags and labels cross month boundaries, so compute them once over the full series.
    month_key_col = F.date_format("month", "yyyy-MM")
    features_df = materialize(
        tables.features(Inputs(spark, data))
        .withColumn("month", month_start("day"))
        .filter(~month_key_col.isin(list(completed_months)))
        .hint("rebalance", "month")
        .sortWithinPartitions("month")
    )
    pending_months = sorted(
        features_df.select(month_key_col, "month").distinct().collect()
    )
    journal.append({"months": sorted(completed_months), "open": len(pending_months)})
    for num_written, (month_key, month) in enumerate(pending_months, start=1):
        writer = features_df.filter(F.col("month") == month).write.partitionBy("month")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            table_path, mode="overwrite"
        )
        completed_months.add(month_key)
        journal.append(
            {
                "months": sorted(completed_months),
                "open": len(pending_months) - num_written,
            }
        )
    return _build_manifest(
        spark.read.schema(features_df.schema).parquet(table_path)
        if completed_months
        else features_df
    )


def _build_manifest(features_df: DataFrame) -> DataFrame:
    return features_df.groupBy("month").agg(
        F.count("*").alias("feature_rows"),
        F.count_distinct("municipality").alias("municipalities"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum(LABEL).alias("label_sum"),
        F.sum(sum(map(F.col, LAG_FEATURES))).alias("lag_sum"),
        F.sum(mean_name("rain_mm", 10)).alias("rain_sum"),
    )
