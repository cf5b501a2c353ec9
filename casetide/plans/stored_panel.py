"""Incrementally merge delivered files into the stored counts, readings and panel tables.

Each file is recorded in a ledger in the same commit as its data, so merges are idempotent: processed
files are skipped, and uncommitted files are reprocessed on retry. Exports are keyed by file name.
Station files are keyed by name and arrival time, since stations resend under the same name.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.columns import KEY_COLUMNS, MEASURES, quoted
from casetide.operators.deliveries import (
    count_cases_in_exports,
    parse_station_files,
    get_rejected_lines,
    deduplicate_station_lines,
)
from casetide.operators.joins import null_safe_join
from casetide.operators.panel import join_indicators, join_counts
from casetide.operators.weather import PRECEDENCE_COLUMNS, compute_filled_means
from casetide.plans import tables
from casetide.runtime import run_in_parallel, materialize
from casetide.sources.inputs import Inputs
from casetide.sources.store import (
    BY_MONTH,
    BY_MUNICIPALITY,
    MUNICIPALITY_DIVISIONS,
    TableStore,
)
from casetide.sources.weather_files import measure_value

COUNTS_TABLE = "counts"
READINGS_TABLE = "readings"
PANEL_TABLE = "panel"
APPLIED_EXPORTS_TABLE = "applied_notification_files"
APPLIED_STATION_FILES_TABLE = "applied_weather_files"

_DAYS_PER_TASK = 1_000_000

_LEDGER_KEYS = {
    APPLIED_EXPORTS_TABLE: ["file_name"],
    APPLIED_STATION_FILES_TABLE: ["file_name", "received_at"],
}


def seed_counts(
    store: TableStore, inputs: Inputs, partitioning: str = BY_MONTH
) -> DataFrame:
    """Seed the counts table from the archive. ``cases_added`` tracks ``cases`` from deliveries."""
    counts = tables.counts(inputs).withColumn("cases_added", F.lit(0).cast("bigint"))
    return store.upsert(COUNTS_TABLE, counts, KEY_COLUMNS, partitioning)


def seed_readings(
    store: TableStore, inputs: Inputs, partitioning: str = BY_MONTH
) -> DataFrame:
    """Seed readings from the archive with a null ``delivery``, so any delivery takes precedence."""
    null_delivery = F.lit(None).cast(
        "struct<received_at timestamp_ntz, file_name string, line_no bigint>"
    )
    readings = tables.readings(inputs).withColumns(
        {"action": F.lit("untouched"), "delivery": null_delivery}
    )
    return store.upsert(READINGS_TABLE, readings, KEY_COLUMNS, partitioning)


def seed_panel(store: TableStore, inputs: Inputs) -> None:
    """Seed counts, readings and panel from the archive, partitioned to colocate each time series."""
    readings, counts, indicators = run_in_parallel(
        store.spark,
        [
            lambda: seed_readings(store, inputs, BY_MUNICIPALITY),
            lambda: seed_counts(store, inputs, BY_MUNICIPALITY),
            lambda: tables.indicators(inputs),
        ],
    )
    tasks_per_bucket = max(
        1, math.ceil(readings.count() / (MUNICIPALITY_DIVISIONS * _DAYS_PER_TASK))
    )
    daily_df, indicators = (
        df.repartition(tasks_per_bucket * MUNICIPALITY_DIVISIONS, "municipality")
        for df in (_join_readings_and_counts(readings, counts), indicators)
    )
    panel = _build_panel(daily_df, indicators).withColumn("inserted", F.lit(False))
    store.upsert(PANEL_TABLE, panel, KEY_COLUMNS, BY_MUNICIPALITY, divided=True)


def merge_counts(store: TableStore, files: DataFrame) -> DataFrame:
    """Add cases from unprocessed exports to the stored counts and return the changed rows."""
    files = _filter_unprocessed_files(store, APPLIED_EXPORTS_TABLE, files)
    incoming, rejects = count_cases_in_exports(files)
    existing = null_safe_join(
        store.read(COUNTS_TABLE, near=incoming), incoming, KEY_COLUMNS, "left_semi"
    )
    totals = (
        existing.unionByName(incoming.withColumn("cases_added", F.col("cases")))
        .groupBy(*KEY_COLUMNS)
        .agg(F.sum("cases").alias("cases"), F.sum("cases_added").alias("cases_added"))
    )
    return _upsert_with_ledger(
        store, COUNTS_TABLE, totals, APPLIED_EXPORTS_TABLE, files, rejects
    )


def merge_readings(store: TableStore, files: DataFrame) -> DataFrame:
    """Upsert readings from unprocessed station files and return the changed rows.

    An older delivery never overwrites a newer one, so processing order does not matter.
    """
    files = _filter_unprocessed_files(store, APPLIED_STATION_FILES_TABLE, files)
    lines = parse_station_files(files)
    incoming = deduplicate_station_lines(lines).select(
        *KEY_COLUMNS,
        *map(measure_value, MEASURES),
        F.struct(*PRECEDENCE_COLUMNS).alias("delivery"),
    )
    values = F.struct(*MEASURES)
    existing = (
        store.read(READINGS_TABLE, near=lines)
        .join(lines.select(*KEY_COLUMNS).distinct(), list(KEY_COLUMNS), "left_semi")
        .select(
            *KEY_COLUMNS,
            values.alias("old_values"),
            F.col("delivery").alias("old_delivery"),
        )
    )
    action = (
        F.when(F.col("old_values").isNull(), "inserted")
        .when(values == F.col("old_values"), "confirmed")
        .otherwise("updated")
    )
    changes = (
        incoming.join(existing, list(KEY_COLUMNS), "left")
        .filter(
            F.col("old_delivery").isNull() | (F.col("old_delivery") < F.col("delivery"))
        )
        .select(*KEY_COLUMNS, *MEASURES, action.alias("action"), "delivery")
    )
    rejected_files = (
        get_rejected_lines(lines)
        .filter(F.isnull("line_no"))
        .select("file_name", "reason")
    )
    return _upsert_with_ledger(
        store,
        READINGS_TABLE,
        changes,
        APPLIED_STATION_FILES_TABLE,
        files,
        rejected_files,
    )


def merge_panel(
    store: TableStore,
    exports: DataFrame,
    station_files: DataFrame,
    indicators: DataFrame,
) -> None:
    """Merge notification exports and station files, then update the stored panel.

    Backward and forward fills are unbounded, so each affected municipality's series is recomputed in
    full. Only changed rows are written. Changes are detected by joining a 64-bit hash of each stored
    row to its reading, which avoids shuffling the wide panel rows.
    """
    counts, readings = run_in_parallel(
        store.spark,
        [
            lambda: merge_counts(store, exports),
            lambda: merge_readings(store, station_files),
        ],
    )
    affected_keys = materialize(
        counts.select("municipality").union(readings.select("municipality")).distinct()
    )

    def read_affected_rows(table: str) -> DataFrame:
        return store.read(table, near=affected_keys).join(
            affected_keys, "municipality", "left_semi"
        )

    panel = store.read(PANEL_TABLE, near=affected_keys)
    row_hash = F.xxhash64(*map(quoted, panel.drop(*KEY_COLUMNS, "inserted").columns))
    stored_hashes = panel.select(
        *KEY_COLUMNS, F.struct(row_hash.alias("digest"), "inserted").alias("_stored")
    )
    # Force a sort-merge join: Spark underestimates the hashes' size and would broadcast millions.
    daily_df = _join_readings_and_counts(
        read_affected_rows(READINGS_TABLE), read_affected_rows(COUNTS_TABLE)
    ).join(
        stored_hashes.join(affected_keys, "municipality").hint("merge"),
        list(KEY_COLUMNS),
        "left",
    )
    changes = (
        _build_panel(daily_df, indicators, keep=["_stored"])
        .filter(~row_hash.eqNullSafe(F.col("_stored.digest")))
        .withColumn("inserted", F.coalesce("_stored.inserted", F.lit(True)))
        .drop("_stored")
    )
    store.upsert(PANEL_TABLE, changes, KEY_COLUMNS)


def _join_readings_and_counts(readings: DataFrame, counts: DataFrame) -> DataFrame:
    return join_counts(
        readings.select(*KEY_COLUMNS, *MEASURES), counts.select(*KEY_COLUMNS, "cases")
    )


def _build_panel(
    daily_df: DataFrame, indicators: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    return join_indicators(compute_filled_means(daily_df, keep), indicators)


def _filter_unprocessed_files(
    store: TableStore, ledger: str, files: DataFrame
) -> DataFrame:
    if ledger not in store:
        return files
    return null_safe_join(files, store.read(ledger), _LEDGER_KEYS[ledger], "left_anti")


def _upsert_with_ledger(
    store: TableStore,
    table: str,
    changes: DataFrame,
    ledger: str,
    files: DataFrame,
    rejects: DataFrame,
) -> DataFrame:
    """Upsert ``changes`` and record ``files`` in the ledger, with a reason for each rejected file."""
    entries = (
        files.select(_LEDGER_KEYS[ledger]).distinct().join(rejects, "file_name", "left")
    )
    upserted, _ = run_in_parallel(
        store.spark,
        [
            lambda: store.upsert(table, changes, KEY_COLUMNS),
            lambda: store.upsert(ledger, entries, _LEDGER_KEYS[ledger]),
        ],
    )
    return upserted
