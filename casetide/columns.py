"""Column names shared by data preparation, training and scoring."""

from collections.abc import Sequence

KEY_COLUMNS = ("municipality", "day")

# Weather variables in the archive. Raw input files may contain any others.
MEASURES = ("rain_mm", "temp_c", "humidity_pct", "wind_ms")

# Trailing window sizes for the weather means and lag offsets for the case counts, in rows.
MEAN_WINDOWS = (7, 10)
LAGS = (2, 4, 7)

# Month, weekday, and the cyclical (sine/cosine) encoding of the month.
CALENDAR_FEATURES = ("mes", "dia_da_semana", "sin_mes", "cos_mes")


def quoted(name: str) -> str:
    """Quote a column name so Spark treats it literally, even if it contains dots or backticks."""
    return "`{}`".format(name.replace("`", "``"))


def mean_name(measure: str, window_size: int) -> str:
    return f"{measure}_media_movel_{window_size}d"


def lag_name(offset: int) -> str:
    return f"cases_lag_{offset}"


def lead_name(offset: int) -> str:
    return f"cases_lead_{offset}"


LAG_FEATURES = tuple(lag_name(offset) for offset in LAGS)
LABEL = lead_name(1)

# Naive baseline: the most recent case count available as a feature.
NAIVE_FORECAST = lag_name(min(LAGS))


def mean_names(
    measures: Sequence[str] = MEASURES, window_sizes: Sequence[int] = MEAN_WINDOWS
) -> list[str]:
    return [mean_name(measure, size) for measure in measures for size in window_sizes]


def get_required_measures(features: Sequence[str]) -> list[str]:
    """Return the weather measures needed to compute the rolling means in ``features``."""
    suffix = mean_name("", MEAN_WINDOWS[0])
    return [name.removesuffix(suffix) for name in features if name.endswith(suffix)]


def group_features_by_source(features: Sequence[str]) -> dict[str, list[str]]:
    """Group feature names by data source."""
    weather_features = mean_names(get_required_measures(features))
    derived_features = {*weather_features, *LAG_FEATURES, *CALENDAR_FEATURES}
    return {
        "weather": [name for name in features if name in weather_features],
        "indicators": [name for name in features if name not in derived_features],
        "lags": [name for name in features if name in LAG_FEATURES],
        "calendar": [name for name in features if name in CALENDAR_FEATURES],
    }
