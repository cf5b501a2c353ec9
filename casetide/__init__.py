"""Forecast daily disease cases per municipality on Apache Spark.

Jobs are defined in ``casetide.plans`` and ``casetide.streaming``. They are composed from the column
expressions in ``functions``, the readers and writers in ``sources``, the DataFrame transforms in
``operators`` and the estimators in ``models``.
"""

from casetide.plans.preparation import build_panel
from casetide.plans.requests import build_scoring_features, score_requests
from casetide.plans.training import prepare_and_train, train_forecaster

__all__ = [
    "build_panel",
    "build_scoring_features",
    "prepare_and_train",
    "score_requests",
    "train_forecaster",
]
