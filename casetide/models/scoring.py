"""Score forecast requests with a trained model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.models.forecaster import Forecaster
from casetide.operators.anchors import anchor_features
from casetide.operators.requests import is_accepted, parse_requests

RESPONSE_COLUMNS = (
    "municipality",
    "forecast_day",
    "prediction",
    "attributes_found",
    "reject_reason",
)


def score_forecast_requests(
    forecaster: Forecaster,
    requests_df: DataFrame,
    indicators_df: DataFrame,
    with_features: bool = False,
) -> DataFrame:
    """Return request_id, submitted_at, typed ``counts`` and ``RESPONSE_COLUMNS`` for each request.

    An upload must contain the measures that the model was trained on. Rejected requests go through
    the same pipeline with zero-filled features, so the log is read and parsed only once.
    """
    features_df = request_features(requests_df, indicators_df, forecaster.measures)
    return score_request_features(forecaster, features_df, with_features)


def request_features(
    requests_df: DataFrame, indicators_df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Validate each request and build its features. This step of scoring needs no model."""
    passthrough_columns = [
        "request_id",
        "submitted_at",
        "municipality",
        "counts",
        "reject_reason",
    ]
    return anchor_features(
        parse_requests(requests_df, measures),
        indicators_df,
        passthrough_columns,
        measures,
    )


def score_request_features(
    forecaster: Forecaster, features_df: DataFrame, with_features: bool = False
) -> DataFrame:
    """Score the output of ``request_features`` and return one response per request."""
    scored_df = forecaster.predict(features_df.fillna(0), "prediction").withColumn(
        "forecast_day", F.date_add("anchor_day", 1)
    )
    accepted_only_columns = ("forecast_day", "prediction", "attributes_found")
    feature_columns = forecaster.features if with_features else ()
    return scored_df.withColumns(
        {name: F.when(is_accepted(), F.col(name)) for name in accepted_only_columns}
    ).select(
        "request_id", "submitted_at", "counts", *RESPONSE_COLUMNS, *feature_columns
    )
