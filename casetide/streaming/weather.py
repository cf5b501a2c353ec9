"""Incrementally update tables from streams of weather lines and files, which may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casetide.columns import KEY_COLUMNS, MEASURES
from casetide.operators.anchors import anchor_day, history_means, latest_history
from casetide.operators.counts import drop_undated, filter_with_municipality
from casetide.operators.deliveries import parse_station_files, get_rejected_lines
from casetide.operators.weather import (
    PRECEDENCE_COLUMNS,
    kept,
    parse_readings,
    deduplicate_daily_lines,
    latest_valid_line,
)
from casetide.runtime import run_in_parallel, materialize, resolve_output_folder
from casetide.sources.inputs import Inputs, Locations
from casetide.sources.store import BY_MONTH, BY_MUNICIPALITY, TableStore
from casetide.sources.weather_files import measure_value
from casetide.streaming import sink
from casetide.streaming.cases import RAW_KEY_COLUMNS
from casetide.streaming.source import split_batch_into_chunks, read_stream

READINGS_TABLE = "readings"
REJECTS_TABLE = "rejected_weather"
CURRENT_MEANS_TABLE = "current_means"
READINGS_WITH_CASES_TABLE = "readings_with_cases"

_LINE_COLUMNS = (*KEY_COLUMNS, *PRECEDENCE_COLUMNS, *MEASURES)


def start_file_upserts(
    files: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert the highest-precedence reading per key, and write rejected lines to a separate table."""

    def upsert_readings(store: TableStore, batch: DataFrame) -> None:
        lines = parse_station_files(split_batch_into_chunks(batch, quoted=False))
        wide_lines = lines.select(
            *KEY_COLUMNS, *PRECEDENCE_COLUMNS, "fault", *map(measure_value, MEASURES)
        )
        daily_readings = kept(deduplicate_daily_lines(wide_lines))
        if READINGS_TABLE in store:
            batch_keys = lines.select(*KEY_COLUMNS).distinct()
            existing = store.read(READINGS_TABLE, near=lines).join(
                batch_keys, list(KEY_COLUMNS), "left_semi"
            )
            daily_readings = (
                daily_readings.unionByName(existing)
                .groupBy(*KEY_COLUMNS)
                .agg(
                    F.max(F.struct(*PRECEDENCE_COLUMNS, *MEASURES)).alias("winner"),
                    F.sum("versions").alias("versions"),
                )
                .select(*KEY_COLUMNS, "winner.*", "versions")
            )
        run_in_parallel(
            store.spark,
            [
                lambda: store.upsert(
                    READINGS_TABLE, daily_readings, KEY_COLUMNS, BY_MONTH
                ),
                lambda: store.upsert(
                    REJECTS_TABLE, get_rejected_lines(lines), ["file_name", "line_no"]
                ),
            ],
        )

    return sink.start(files, folder, upsert_readings, trigger_interval)


def start_current_means(
    lines: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Recompute the means for the municipalities in each micro-batch.

    Each stored row holds the deduplicated readings for its latest ten days. An older day can never
    re-enter that window, so state stays bounded however long the stream runs.
    """

    def upsert_means(store: TableStore, batch: DataFrame) -> None:
        candidates = batch
        if CURRENT_MEANS_TABLE in store:
            batch = materialize(batch)
            batch_keys = batch.select("municipality").distinct()
            existing = store.read(CURRENT_MEANS_TABLE, near=batch).join(
                batch_keys, "municipality", "left_semi"
            )
            candidates = batch.unionByName(
                existing.select("municipality", F.inline("history")),
                allowMissingColumns=True,
            )
        means = latest_history(
            kept(deduplicate_daily_lines(candidates)).select(*_LINE_COLUMNS)
        ).withColumns(
            {
                "anchor_day": anchor_day(),
                "oldest_day": F.array_min("history.day"),
                "days_used": F.size("history"),
                **history_means(),
            }
        )
        store.upsert(CURRENT_MEANS_TABLE, means, ["municipality"], BY_MUNICIPALITY)

    return sink.start(
        parse_readings(lines).select(*_LINE_COLUMNS, "fault"),
        folder,
        upsert_means,
        trigger_interval,
    )


def start_weather_case_join(
    lines: DataFrame,
    notifications: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert the reading and case count for a municipality and day whenever either stream updates it.

    A stream-stream join would need a watermark and could not retract a superseded reading. Instead,
    both streams are unioned into one aggregation, which holds case counts in state and emits a row
    only once the matching reading has arrived.
    """
    cases = filter_with_municipality(drop_undated(notifications)).select(
        *KEY_COLUMNS, F.lit(True).alias("is_case")
    )
    joined = (
        parse_readings(lines)
        .select(*_LINE_COLUMNS, "fault")
        .unionByName(cases, allowMissingColumns=True)
        .groupBy(*KEY_COLUMNS)
        .agg(latest_valid_line().alias("reading"), F.count("is_case").alias("cases"))
        .filter(F.col("reading").isNotNull())
        .select(*KEY_COLUMNS, *[f"reading.{measure}" for measure in MEASURES], "cases")
    )
    return sink.start(
        joined,
        folder,
        sink.make_upsert_handler(READINGS_WITH_CASES_TABLE, KEY_COLUMNS),
        trigger_interval,
    )


def stream_weather_file_upserts(
    spark: SparkSession, data: Locations, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest reading per municipality and day as weather files arrive.

    ``versions`` counts the valid lines seen for the day. A late-arriving older file never
    overwrites a newer reading.
    """
    folder = (
        f"{resolve_output_folder(spark, output_dir, 'stream')}/weather_files_stream"
    )
    query = start_file_upserts(
        read_stream(Inputs(spark, data), "weather_files", folder), folder
    )
    readings = sink.read_when_caught_up(spark, query, folder, READINGS_TABLE)
    return readings.select(
        *KEY_COLUMNS, *MEASURES, "file_name", "received_at", "versions"
    )


def stream_current_weather_means(
    spark: SparkSession, data: Locations, output_dir: str | None = None
) -> DataFrame:
    """Maintain each municipality's rolling means over its latest 7 and 10 readings for scoring."""
    folder = (
        f"{resolve_output_folder(spark, output_dir, 'stream')}/current_means_stream"
    )
    lines = read_stream(Inputs(spark, data), "weather_readings", folder)
    query = start_current_means(lines, folder)
    return sink.read_when_caught_up(spark, query, folder, CURRENT_MEANS_TABLE).drop(
        "history"
    )


def stream_weather_case_join(
    spark: SparkSession, data: Locations, output_dir: str | None = None
) -> DataFrame:
    """Join daily readings with case counts, regardless of the lag between the two streams."""
    inputs = Inputs(spark, data)
    folder = (
        f"{resolve_output_folder(spark, output_dir, 'stream')}/weather_cases_stream"
    )
    lines, notifications = run_in_parallel(
        spark,
        [
            lambda: read_stream(inputs, "weather_readings", folder),
            lambda: read_stream(inputs, "notifications", folder, RAW_KEY_COLUMNS),
        ],
    )
    query = start_weather_case_join(lines, notifications, folder)
    return sink.read_when_caught_up(spark, query, folder, READINGS_WITH_CASES_TABLE)
