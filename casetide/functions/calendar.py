"""Calendar features and date truncation, all independent of the session time zone."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from casetide.columns import CALENDAR_FEATURES


def cyclical_encoding(value: Column, period: int) -> tuple[Column, Column]:
    """Encode a periodic value as sine and cosine, so the ends of the cycle are adjacent."""
    angle = value * math.tau / period
    return F.sin(angle), F.cos(angle)


def calendar_features(day: Column | str) -> dict[str, Column]:
    """Return month (1-12), weekday (Monday is 0) and month sine/cosine, keyed by feature name."""
    month = F.month(day)
    feature_exprs = (month, F.weekday(day), *cyclical_encoding(month, 12))
    return dict(zip(CALENDAR_FEATURES, feature_exprs, strict=True))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")
