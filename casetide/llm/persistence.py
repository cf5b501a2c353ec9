"""Save and load fitted classifiers as JSON, so that later crawls are scored by the same model."""

from dataclasses import fields, is_dataclass
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from casetide.llm.quality import QualityModel
from casetide.llm.toxicity import ToxicityModel
from casetide.sources.filesystem import Journal

Classifier = QualityModel | ToxicityModel

_CLASSIFIER_TYPES = {cls.__name__: cls for cls in (QualityModel, ToxicityModel)}


def save_classifier(spark: SparkSession, classifier: Classifier, folder: str) -> None:
    """Atomically save ``classifier`` as a new version in ``folder``, keeping earlier versions."""
    Journal(spark, folder).append(
        {"kind": type(classifier).__name__, "model": _serialize(classifier)}
    )


def load_classifier(spark: SparkSession, folder: str) -> Classifier:
    """Load the latest classifier in ``folder``. It reproduces the saved model's scores exactly."""
    if (
        not (saved := Journal(spark, folder).latest)
        or saved.get("kind") not in _CLASSIFIER_TYPES
    ):
        raise FileNotFoundError(f"no classifier in {folder}")
    return _deserialize(_CLASSIFIER_TYPES[saved["kind"]], saved["model"])


def _serialize(value: Any) -> Any:
    if is_dataclass(value):
        return {
            field.name: _serialize(getattr(value, field.name))
            for field in fields(value)
        }
    if isinstance(value, np.ndarray):
        return {
            "dtype": value.dtype.name,
            "shape": value.shape,
            "values": value.ravel().tolist(),
        }
    return value


def _deserialize(cls: type, payload: Any) -> Any:
    if is_dataclass(cls):
        return cls(
            *(_deserialize(field.type, payload[field.name]) for field in fields(cls))
        )
    if cls is np.ndarray:
        return np.array(payload["values"], payload["dtype"]).reshape(payload["shape"])
    return payload
