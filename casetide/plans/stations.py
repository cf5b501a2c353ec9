"""Weather station jobs: detect sensor faults, impute missing readings and sync station files."""

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from casetide.columns import KEY_COLUMNS, MEAN_WINDOWS, MEASURES, mean_names
from casetide.functions.codes import key_from_filename
from casetide.operators.deliveries import (
    parse_station_files,
    get_rejected_lines,
    deduplicate_station_lines,
)
from casetide.operators.indicators import deduplicate_indicators
from casetide.operators.joins import get_latest_per_key
from casetide.operators.ordering import TIME_ORDER, split_by_order
from casetide.operators.panel import build_features, join_indicators, join_counts
from casetide.operators.weather import clean_readings, compute_filled_means
from casetide.operators.windows import (
    fill_backward_then_forward,
    series_window,
    add_trailing_means,
)
from casetide.plans import tables
from casetide.plans.evaluation import evaluate_by_municipality
from casetide.plans.panel_stages import REJECTED_WEATHER
from casetide.runtime import materialize, resolve_output_folder, compute_task_count
from casetide.sources.inputs import Inputs, Locations
from casetide.sources.stages import write_rejects
from casetide.sources.store import BY_MUNICIPALITY, TableStore
from casetide.sources.weather_files import measure_value

# Physically plausible (min, max) bounds for each measure, inclusive.
PLAUSIBLE_RANGES = {
    "rain_mm": (0, 500),
    "temp_c": (-30, 50),
    "humidity_pct": (0, 100),
    "wind_ms": (0, 60),
}

SYNCED_READINGS_TABLE = "readings"
SYNCED_STATIONS_TABLE = "stations"

_RUN_KEYS = ("municipality", "measure", "run")

# A daily row takes 25 bytes in a shuffle, but 2,000 in the task that sorts and groups it into runs.
_DAYS_PER_TASK = 200_000


def weather_sensor_faults(
    spark: SparkSession, data: Locations, stuck_after: int = 7
) -> DataFrame:
    """Find implausible or stuck runs of identical values in the archive and historical readings.

    Nulls and missing days do not end a run. A run of at least ``stuck_after`` values is stuck, unless
    it is zero rainfall. ``spoiled_rows`` counts the rows whose longest trailing window overlaps it.
    """
    inputs = Inputs(spark, data)
    readings = _repartition_by_row_count(_get_all_years_readings(inputs), inputs)
    position_cols = {
        "row": F.row_number().over(series_window()),
        "rows": F.count("*").over(Window.partitionBy("municipality")),
    }
    row = F.col("row")
    affected_end = F.least(F.col("row") + max(MEAN_WINDOWS), "rows")
    previous_end = F.greatest(
        row, F.when(~F.col("starts_run"), F.lag(affected_end).over(_sensor_window()))
    )
    runs = (
        _assign_run_ids(readings.withColumns(position_cols))
        .withColumn("newly_spoiled", affected_end - previous_end)
        .groupBy(*_RUN_KEYS)
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.min("value").alias("value"),
            F.count("*").alias("readings"),
            F.sum("newly_spoiled").alias("spoiled_rows"),
        )
    )
    date_cols = ("first_day", "last_day")
    fault = _sensor_fault(stuck_after).alias("fault")
    return runs.select(
        "municipality",
        "measure",
        *date_cols,
        fault,
        "value",
        "readings",
        "spoiled_rows",
    ).dropna(subset="fault")


def means_without_sensor_faults(
    spark: SparkSession, data: Locations, stuck_after: int = 7
) -> DataFrame:
    """Compute trailing means across all years, excluding faulty sensor values.

    Values flagged by ``weather_sensor_faults`` are set to null and their rows are kept. ``blanked``
    counts the values nulled on each day. Averaging and filling match ``weather_trailing_means``.
    """
    inputs = Inputs(spark, data)
    readings = materialize(_get_all_years_readings(inputs))
    daily_faults = (
        _assign_run_ids(_repartition_by_row_count(readings, inputs))
        .withColumn("readings", F.count("*").over(Window.partitionBy(*_RUN_KEYS)))
        .filter(_sensor_fault(stuck_after).isNotNull())
        .groupBy(*KEY_COLUMNS)
        .agg(F.collect_list("measure").alias("faulty"))
    )
    faulty_measures = F.coalesce("faulty", F.array())
    masked_cols = (
        F.when(~F.array_contains(faulty_measures, name), F.col(name)).alias(name)
        for name in MEASURES
    )
    masked_readings = readings.join(daily_faults, list(KEY_COLUMNS), "left").select(
        *KEY_COLUMNS, *masked_cols, F.size(faulty_measures).alias("blanked")
    )
    means = fill_backward_then_forward(
        add_trailing_means(masked_readings, MEASURES), mean_names(MEASURES)
    )
    return means.select(*KEY_COLUMNS, *mean_names(MEASURES), "blanked")


def impute_regional_weather(spark: SparkSession, data: Locations) -> DataFrame:
    """Impute weather for every municipality on each day that any station in its state reported.

    Missing measures are filled with the state's daily median; ``imputed`` counts the filled values.
    Case counts are joined in, since the panel otherwise drops cases that have no weather reading.
    """
    inputs = Inputs(spark, data)
    state_lookup = deduplicate_indicators(
        inputs.municipal_indicators().select("codigo_ibge", "uf")
    ).dropna()
    readings = materialize(tables.readings(inputs).join(state_lookup, "municipality"))
    # Salt the join key so that a single task does not produce all of a state's rows.
    num_salt_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    median_aggs = F.struct(*(F.median(name).alias(name) for name in MEASURES))
    daily_state_medians = (
        readings.groupBy("uf", "day")
        .agg(F.count("*").alias("stations"), median_aggs.alias("typical"))
        .withColumn(
            "share", F.explode(F.sequence(F.lit(0), F.lit(num_salt_buckets - 1)))
        )
    )
    daily_weather = (
        state_lookup.withColumn(
            "share", F.pmod(F.hash("municipality"), F.lit(num_salt_buckets))
        )
        .join(daily_state_medians, ["uf", "share"])
        .join(
            readings.drop("uf").withColumn("has_reading", F.lit(True)),
            list(KEY_COLUMNS),
            "left",
        )
        .fillna(False, "has_reading")
    )
    medians = F.col("typical")
    imputed_count = sum(
        (F.isnull(name) & medians[name].isNotNull()).cast("int") for name in MEASURES
    )
    return join_counts(daily_weather, tables.counts(inputs)).select(
        *KEY_COLUMNS,
        "uf",
        "stations",
        "has_reading",
        *(F.coalesce(name, medians[name]).alias(name) for name in MEASURES),
        imputed_count.alias("imputed"),
        "cases",
    )


def forecast_without_station(
    spark: SparkSession, data: Locations, forest: RandomForestRegressor | None = None
) -> DataFrame:
    """Evaluate forecasts for municipalities without a station, using imputed state-level weather.

    Trains one random forest on the earliest 80% of the days from ``impute_regional_weather``, and
    reports each municipality's holdout errors alongside the naive baseline's. ``has_station``
    indicates whether the municipality has any readings of its own.
    """
    daily_weather = materialize(impute_regional_weather(spark, data))
    means = compute_filled_means(daily_weather.select(*KEY_COLUMNS, *MEASURES, "cases"))
    panel = join_indicators(means, tables.indicators(Inputs(spark, data)))
    split = split_by_order(materialize(build_features(panel)), TIME_ORDER)
    station_flags = daily_weather.groupBy("municipality").agg(
        F.bool_or("has_reading").alias("has_station")
    )
    return station_flags.join(evaluate_by_municipality(split, forest), "municipality")


def sync_weather_folder(
    spark: SparkSession, data: Locations, output_dir: str | None = None
) -> DataFrame:
    """Incrementally sync stored readings with the station files, which may be overwritten or deleted.

    Parses files and reports rejects only for stations that changed since the last run. ``action``
    is each row's change type in this run: 'inserted', 'updated', 'deleted' or 'unchanged'. Each run
    commits atomically, so an interrupted run is safe to retry.
    """
    folder = resolve_output_folder(spark, output_dir, "sync")
    store = TableStore(spark, f"{folder}/synced_weather")
    run_id = store.progress.get("runs", 0) + 1
    files = Inputs(spark, data).weather_files()
    files = files.withColumn("municipality", key_from_filename(F.col("file_name")))
    changed_stations = store.upsert(
        SYNCED_STATIONS_TABLE, _find_changed_stations(store, files), ["municipality"]
    )

    lines = parse_station_files(
        files.join(changed_stations, "municipality", "left_semi")
    )
    write_rejects(
        get_rejected_lines(lines), f"{folder}/{REJECTED_WEATHER}/run={run_id}"
    )
    incoming = deduplicate_station_lines(lines).select(
        *KEY_COLUMNS, F.struct(*map(measure_value, MEASURES)).alias("new")
    )
    existing = incoming.limit(0).withColumnRenamed("new", "old")
    is_active = F.col("action") != "deleted"
    is_current_run = F.col("run") == run_id
    if SYNCED_READINGS_TABLE in store:
        stored = store.read(SYNCED_READINGS_TABLE, near=changed_stations).join(
            changed_stations, "municipality", "semi"
        )
        existing = stored.filter(is_active).select(
            *KEY_COLUMNS, F.struct(*MEASURES).alias("old")
        )
    action = F.when(F.isnull("old"), "inserted").when(F.isnull("new"), "deleted")
    changes = (
        incoming.join(existing, list(KEY_COLUMNS), "full")
        .filter(~F.col("new").eqNullSafe(F.col("old")))
        .withColumns({"action": action.otherwise("updated"), "run": F.lit(run_id)})
        .select(*KEY_COLUMNS, "new.*", "action", "run")
    )
    store.upsert(SYNCED_READINGS_TABLE, changes, KEY_COLUMNS, BY_MUNICIPALITY)
    store.commit(runs=run_id)

    run_action = (
        F.when(is_current_run, F.col("action")).otherwise("unchanged").alias("action")
    )
    return (
        store.read(SYNCED_READINGS_TABLE)
        .filter(is_active | is_current_run)
        .select(*KEY_COLUMNS, *MEASURES, run_action)
    )


def _get_all_years_readings(inputs: Inputs) -> DataFrame:
    """Union the historical and archive readings, preferring the archive on duplicate keys."""
    historical, current = (
        clean_readings(raw_readings).withColumn("rank", F.lit(priority))
        for priority, raw_readings in enumerate(
            [inputs.weather_history(), inputs.weather_readings()]
        )
    )
    return get_latest_per_key(historical.union(current), KEY_COLUMNS, ["rank"]).drop(
        "rank"
    )


def _repartition_by_row_count(readings: DataFrame, inputs: Inputs) -> DataFrame:
    """Size partitions by row count, since AQE uses shuffle bytes and would make them too large."""
    row_count = sum(
        inputs.table(name).count() for name in ("weather_history", "weather_readings")
    )
    return readings.repartition(
        compute_task_count(inputs.spark, row_count, _DAYS_PER_TASK), "municipality"
    )


def _sensor_window() -> WindowSpec:
    return series_window(["municipality", "measure"])


def _assign_run_ids(readings: DataFrame) -> DataFrame:
    """Unpivot to non-null ``measure``/``value`` rows and number each ``run`` of identical values."""
    measure_map = F.map_from_arrays(F.lit(list(MEASURES)), F.array(*MEASURES))
    return (
        readings.select("*", F.explode(measure_map).alias("measure", "value"))
        .drop(*MEASURES)
        .dropna(subset="value")
        .withColumn(
            "starts_run",
            ~F.col("value").eqNullSafe(F.lag("value").over(_sensor_window())),
        )
        .withColumn("run", F.count_if("starts_run").over(_sensor_window()))
    )


def _sensor_fault(stuck_after: int) -> Column:
    """Classify a run of ``readings`` identical values as 'implausible' or 'stuck'; null if valid."""
    measure, value = F.col("measure"), F.col("value")
    is_plausible = F.coalesce(
        *(
            F.when(measure == name, value.between(*bounds))
            for name, bounds in PLAUSIBLE_RANGES.items()
        )
    )
    is_stuck = (F.col("readings") >= stuck_after) & ~(
        (measure == "rain_mm") & (value == 0)
    )
    return F.when(~is_plausible, "implausible").when(is_stuck, "stuck")


def _find_changed_stations(store: TableStore, files: DataFrame) -> DataFrame:
    """Return the municipalities whose file ``digest`` changed; it is null if no files remain."""
    chunk_hash = F.xxhash64("file_name", "received_at", "line_offset", "content")
    digests = files.groupBy("municipality").agg(F.bit_xor(chunk_hash).alias("digest"))
    if SYNCED_STATIONS_TABLE not in store:
        return digests
    stored_digests = store.read(SYNCED_STATIONS_TABLE).withColumnRenamed(
        "digest", "known"
    )
    joined = digests.join(stored_digests, "municipality", "full")
    return joined.filter(~F.col("digest").eqNullSafe(F.col("known"))).drop("known")
