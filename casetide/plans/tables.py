"""Intermediate tables shared across jobs.

They are built from the archive tables, falling back to delivered files for sources with no archive.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.columns import KEY_COLUMNS, MEASURES
from casetide.operators.cleaning import fill_missing
from casetide.operators.counts import daily_counts
from casetide.operators.deliveries import parse_station_files, deduplicate_station_lines
from casetide.operators.indicators import parse_numeric_indicators
from casetide.operators.ordering import (
    MUNICIPALITY_ORDER,
    TrainHoldoutSplit,
    split_by_order,
)
from casetide.operators.panel import (
    build_features,
    join_indicators,
    join_counts,
    conform_measure_columns,
)
from casetide.operators.weather import clean_readings, compute_filled_means
from casetide.runtime import materialize
from casetide.sources.inputs import Inputs
from casetide.sources.notification_files import read_notifications
from casetide.sources.stages import read_panel
from casetide.sources.weather_files import measure_value


def counts(inputs: Inputs) -> DataFrame:
    if inputs.only_delivered("notifications"):
        return daily_counts(read_notifications(inputs.notification_files()))
    return daily_counts(inputs.notifications())


def readings(inputs: Inputs) -> DataFrame:
    if inputs.only_delivered("weather_readings"):
        lines = parse_station_files(inputs.weather_files())
        return deduplicate_station_lines(lines).select(
            *KEY_COLUMNS, *map(measure_value, inputs.measures)
        )
    missing_cols = {
        name: F.lit(None).cast("double")
        for name in inputs.measures
        if name not in MEASURES
    }
    archived = clean_readings(inputs.weather_readings()).withColumns(missing_cols)
    return archived.select(*KEY_COLUMNS, *inputs.measures)


def indicators(inputs: Inputs) -> DataFrame:
    return parse_numeric_indicators(inputs.municipal_indicators())


def readings_with_cases(inputs: Inputs, counted: DataFrame | None = None) -> DataFrame:
    """Join readings with daily case counts. Pass ``counted`` to reuse already materialized counts.

    Aggregation leaves both sides partitioned by the join key, so the join needs no extra shuffle.
    """
    return join_counts(readings(inputs), counts(inputs) if counted is None else counted)


def cases_by_panel_day(inputs: Inputs) -> DataFrame:
    daily_df = panel(inputs) if inputs.panel_dir else readings_with_cases(inputs)
    return daily_df.select(*KEY_COLUMNS, "cases")


def panel(inputs: Inputs) -> DataFrame:
    if inputs.panel_dir:
        return conform_measure_columns(
            read_panel(inputs.spark, inputs.panel_dir), inputs.measures
        )
    return build_panel_from_days(readings_with_cases(inputs), inputs)


def build_panel_from_days(days: DataFrame, inputs: Inputs) -> DataFrame:
    """Build the panel from daily readings and case counts.

    The trailing means, indicator join and downstream lags share one extra shuffle by municipality.
    """
    return join_indicators(compute_filled_means(days), indicators(inputs))


def features(inputs: Inputs) -> DataFrame:
    return build_features(panel(inputs))


def features_without_indicators(inputs: Inputs) -> DataFrame:
    return build_features(
        fill_missing(compute_filled_means(readings_with_cases(inputs)))
    )


def split_features(
    inputs: Inputs, order_by: Sequence[str] = MUNICIPALITY_ORDER
) -> TrainHoldoutSplit:
    return split_by_order(materialize(features(inputs)), order_by)
