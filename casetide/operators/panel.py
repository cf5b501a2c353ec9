"""Build the panel (one row per municipality and day with weather data) and derive its features."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.columns import (
    CALENDAR_FEATURES,
    KEY_COLUMNS,
    LABEL,
    LAGS,
    lag_name,
    lead_name,
    mean_names,
    get_required_measures,
    quoted,
)
from casetide.functions.calendar import calendar_features
from casetide.operators.cleaning import fill_missing
from casetide.operators.windows import add_future_targets, add_lags

log = logging.getLogger(__name__)


def join_counts(weather_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Left join ``cases`` to weather, defaulting to 0. Cases on days without weather are dropped."""
    joined_df = weather_df.join(counts_df, list(KEY_COLUMNS), "left")
    return joined_df.withColumn("cases", F.coalesce("cases", F.lit(0)))


def outer_join_counts(readings_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Full outer join on municipality and day; ``has_reading`` flags rows with weather data."""
    joined_df = readings_df.withColumn("has_reading", F.lit(True)).join(
        counts_df, list(KEY_COLUMNS), "full"
    )
    return joined_df.fillna({"has_reading": False, "cases": 0})


def join_indicators(daily_df: DataFrame, indicators_df: DataFrame) -> DataFrame:
    """Join municipality indicators to daily means and cases, filling missing values with 0."""
    mean_columns = [
        name for name in daily_df.columns if name not in (*KEY_COLUMNS, "cases")
    ]
    indicator_columns = [
        name for name in indicators_df.columns if name != "municipality"
    ]
    joined_df = daily_df.join(indicators_df, "municipality", "left")
    return fill_missing(
        joined_df.select(*KEY_COLUMNS, *mean_columns, "cases", *indicator_columns)
    )


def conform_measure_columns(panel_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Keep only the mean columns for ``measures``, filling those of missing measures with 0."""
    present = get_required_measures(panel_df.columns)
    if missing := [measure for measure in measures if measure not in present]:
        log.warning("the panel lacks the measures %s; it has %s", missing, present)
    other_columns = panel_df.drop(*KEY_COLUMNS, *mean_names(present)).columns
    defaults = dict.fromkeys(mean_names(missing), F.lit(0.0))
    return panel_df.withColumns(defaults).select(
        *KEY_COLUMNS, *mean_names(measures), *map(quoted, other_columns)
    )


def build_features(
    panel_df: DataFrame, lags: Sequence[int] = LAGS, horizon: int = 1
) -> DataFrame:
    """Build the feature table: keys, other panel columns, lags, calendar features and labels.

    Rows missing any lag or the first label are dropped; later labels may be null. A row's own
    count is not a feature, because it is not yet complete on the day of the forecast.
    """
    passthrough_columns = [
        quoted(name) for name in panel_df.columns if name not in (*KEY_COLUMNS, "cases")
    ]
    lag_columns = [lag_name(lag) for lag in lags]
    label_columns = [lead_name(step) for step in range(1, horizon + 1)]
    return (
        add_future_targets(add_lags(panel_df, lags), horizon)
        .dropna(subset=[*lag_columns, LABEL])
        .withColumns(calendar_features("day"))
        .select(
            *KEY_COLUMNS,
            *passthrough_columns,
            *lag_columns,
            *CALENDAR_FEATURES,
            *label_columns,
        )
    )


def get_feature_names(features_df: DataFrame) -> list[str]:
    """Return the model input columns, which lie between the keys and the first label."""
    columns_before_label = features_df.columns[: features_df.columns.index(LABEL)]
    return [name for name in columns_before_label if name not in KEY_COLUMNS]
