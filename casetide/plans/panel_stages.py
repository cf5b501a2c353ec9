"""Build the counts, weather and panel stages from the archive or from delivered files."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import DataFrame

from casetide.columns import KEY_COLUMNS, MEASURES
from casetide.operators.deliveries import (
    count_cases_in_exports,
    compute_means_by_measure,
    pivot_measures,
    parse_station_files,
    get_rejected_lines,
    deduplicate_station_lines,
)
from casetide.operators.panel import join_indicators, join_counts
from casetide.operators.weather import (
    compute_filled_means,
    kept,
    summarize_line_counts,
    parse_readings,
    deduplicate_daily_lines,
)
from casetide.plans import tables
from casetide.runtime import run_in_parallel, materialize
from casetide.sources.inputs import Inputs
from casetide.sources.stages import write_rejects, write_report, write_stage

COUNTS_STAGE = "daily_counts"
WEATHER_STAGE = "weather_means"
PANEL_STAGE = "panel"
LINE_REPORT_FILE = "weather_lines.json"
REJECTED_EXPORTS = "rejected_notification_files"
REJECTED_WEATHER = "rejected_weather"


@dataclass(frozen=True)
class Stage:
    """A table in the panel pipeline. ``report`` writes a report of rejected input to a folder."""

    name: str
    table: DataFrame
    report: Callable[[str], None] = lambda folder: None

    def stored(self) -> Self:
        return replace(self, table=materialize(self.table))

    def write(self, folder: str) -> DataFrame:
        """Write the table as CSV alongside its report, then read it back and return it."""
        write_csv = partial(write_stage, self.table, f"{folder}/{self.name}")
        return run_in_parallel(
            self.table.sparkSession, [write_csv, partial(self.report, folder)]
        )[0]


def archived_counts(inputs: Inputs) -> Stage:
    return Stage(COUNTS_STAGE, tables.counts(inputs))


def archived_weather(inputs: Inputs) -> Stage:
    daily_lines = materialize(
        deduplicate_daily_lines(parse_readings(inputs.weather_readings()))
    )
    return Stage(
        WEATHER_STAGE,
        compute_filled_means(kept(daily_lines).select(*KEY_COLUMNS, *MEASURES)),
        lambda folder: write_report(
            inputs.spark,
            f"{folder}/{LINE_REPORT_FILE}",
            summarize_line_counts(daily_lines),
        ),
    )


def delivered_counts(inputs: Inputs) -> Stage:
    counts, rejects = count_cases_in_exports(inputs.notification_files())
    return Stage(
        COUNTS_STAGE, counts, partial(_report_rejects, rejects, REJECTED_EXPORTS)
    )


def delivered_weather(inputs: Inputs) -> Stage:
    return build_means_from_station_files(inputs)[1]


def build_means_from_station_files(inputs: Inputs) -> tuple[DataFrame, Stage]:
    """Return the station-file means in long format and the weather stage in wide format."""
    lines = parse_station_files(inputs.weather_files())
    means = materialize(compute_means_by_measure(deduplicate_station_lines(lines)))
    report = partial(_report_rejects, get_rejected_lines(lines), REJECTED_WEATHER)
    return means, Stage(WEATHER_STAGE, pivot_measures(means), report)


def any_counts(inputs: Inputs) -> Stage:
    """Build the counts stage from the archive, or from delivered files if there is no archive."""
    build_stage = (
        delivered_counts if inputs.only_delivered("notifications") else archived_counts
    )
    return build_stage(inputs)


def any_weather(inputs: Inputs) -> Stage:
    """Build the weather stage from the archive, or from delivered files if there is no archive."""
    build_stage = (
        delivered_weather
        if inputs.only_delivered("weather_readings")
        else archived_weather
    )
    return build_stage(inputs)


def panel(
    inputs: Inputs,
    folder: str,
    weather: Callable[[Inputs], Stage] = any_weather,
    counts: Callable[[Inputs], Stage] = any_counts,
) -> DataFrame:
    """Write all three stages, then read the panel back and return it.

    The join reads the materialized, typed tables because multi-line CSV is not splittable. This
    also avoids waiting for the other stages' CSV writes.
    """
    weather_stage, counts_stage, indicators = run_in_parallel(
        inputs.spark,
        [
            lambda: weather(inputs).stored(),
            lambda: counts(inputs).stored(),
            lambda: tables.indicators(inputs),
        ],
    )
    panel_stage = Stage(
        PANEL_STAGE,
        join_indicators(
            join_counts(weather_stage.table, counts_stage.table), indicators
        ),
    )
    write_tasks = [
        partial(stage.write, folder)
        for stage in (panel_stage, weather_stage, counts_stage)
    ]
    return run_in_parallel(inputs.spark, write_tasks)[0]


def _report_rejects(rejects: DataFrame, name: str, folder: str) -> None:
    write_rejects(rejects, f"{folder}/{name}")
