"""Score document quality with kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. Each partition
computes a partial sum of the normal equations, so the fit uses all labelled rows and collects only
one fixed-size matrix. Isotonic regression then calibrates the ridge scores into probabilities.
It is fitted on leave-one-out scores, which reflect the error on unseen documents.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.llm.corpus import binary_labels, select_keyed_texts
from casetide.llm.execution import map_batches, map_slices, store
from casetide.llm.text_statistics import STATISTICS, text_statistics
from casetide.operators.joins import null_safe_join

_ROWS_PER_TASK = 20_000
_CALIBRATION_STEP = 1 / 256

# Bound z-scores so that a statistic with low training variance cannot dominate the kernel distance.
_MIN_SCALE = 0.02
_MAX_DEVIATIONS = 4.0


@dataclass(frozen=True)
class FourierMap:
    """Features whose inner products approximate a Gaussian kernel on standardised statistics."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls,
        mean: np.ndarray,
        scale: np.ndarray,
        features: int,
        bandwidth: float,
        seed: int,
    ) -> Self:
        shape = (len(mean), features // 2)
        return cls(
            mean, scale, np.random.default_rng(seed).normal(0, 1 / bandwidth, shape)
        )

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = np.clip(
            (statistics - self.mean) / self.scale, -_MAX_DEVIATIONS, _MAX_DEVIATIONS
        )
        angles = z_scores @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """A fitted, calibrated quality classifier.

    ``prior`` is the positive rate in training; ``calibration`` holds (score, probability) pairs.
    """

    fourier: FourierMap
    prior: float
    weights: np.ndarray
    calibration: np.ndarray
    training_rows: int

    def score(self, statistics: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``text_hash`` and ``score`` (probability of good quality) per row."""

        def score_batch(batch):
            ridge_score = (
                self.prior + self.fourier(_to_feature_matrix(batch)) @ self.weights
            )
            score = np.interp(ridge_score, *self.calibration.T).round(9)
            return {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "score": score,
            }

        ddl = "doc_id bigint, text_hash bigint, score double"
        return map_batches(statistics, lambda batches: map(score_batch, batches), ddl)


def compute_document_statistics(documents: DataFrame) -> DataFrame:
    """Materialise ``doc_id``, ``text_hash`` and ``statistics`` for fitting and scoring.

    Returns one row per input row, including null and duplicate ids. Texts of any length are read in
    full; the statistics of a null or empty text are 0.
    """

    def compute_statistics(batch):
        statistics = [
            text_statistics(text)
            for text in batch["text"].cast(pa.binary()).to_pylist()
        ]
        return {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "statistics": statistics,
        }

    ddl = "doc_id bigint, text_hash bigint, statistics array<double>"
    return store(map_slices(select_keyed_texts(documents), compute_statistics, ddl))


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    features: int = 256,
    bandwidth: float = 6.0,
    ridge: float = 0.01,
    seed: int = 42,
) -> QualityModel:
    """Fit on all ``compute_document_statistics`` rows whose ``doc_id`` has a ``label`` of 0 or 1.

    Null ids and other label values are ignored, and multiple labels for a document are averaged.
    With only one class, every score is that class; with no labelled rows, every score is 0.5.
    """
    labelled = null_safe_join(
        statistics, binary_labels(labels, label), ["doc_id"], "inner"
    )
    train_df = store(labelled.select("statistics", "label"))
    stat_columns = [F.col("statistics")[index] for index in range(len(STATISTICS))]
    count, prior, mean, scale = train_df.agg(
        F.count("*"),
        F.coalesce(F.avg("label"), F.lit(0.5)),
        F.array(*(F.coalesce(F.avg(column), F.lit(0.0)) for column in stat_columns)),
        F.array(
            *(
                F.greatest(F.stddev_pop(column), F.lit(_MIN_SCALE))
                for column in stat_columns
            )
        ),
    ).first()
    fourier = FourierMap.draw(
        np.array(mean), np.array(scale), features, bandwidth, seed
    )
    num_features = 2 * (features // 2)
    if not count:
        return QualityModel(
            fourier, prior, np.zeros(num_features), np.array([[prior, prior]]), 0
        )

    train_df = train_df.coalesce(1 + count // _ROWS_PER_TASK)
    equations = _compute_normal_equations(train_df, fourier, prior).reshape(
        num_features, num_features + 1
    )
    # Avoid LU: OpenBLAS's threaded LU can deadlock in a process that has forked, as PySpark's has.
    inverse = np.linalg.pinv(
        equations[:, :-1] + ridge * np.eye(num_features), hermitian=True
    )
    weights = inverse @ equations[:, -1]

    def score_leave_one_out(batch):
        design_matrix = fourier(_to_feature_matrix(batch))
        labels = batch["label"].to_numpy()
        leverage = ((design_matrix @ inverse) * design_matrix).sum(axis=1)
        residual = (labels - prior - design_matrix @ weights) / (1 - leverage)
        return {"score": np.clip(labels - residual, -1, 2), "label": labels}

    bins = (
        map_batches(
            train_df,
            lambda batches: map(score_leave_one_out, batches),
            "score double, label double",
        )
        .groupBy(F.floor(F.col("score") / _CALIBRATION_STEP).alias("bin"))
        .agg(F.avg("score"), F.avg("label"), F.count("*"))
        .drop("bin")
    )
    return QualityModel(
        fourier, prior, weights, isotonic_fit(sorted(bins.collect())), count
    )


def isotonic_fit(points: list[tuple[float, float, int]]) -> np.ndarray:
    """Fit a non-decreasing curve to sorted (x, y, weight) points by pooling adjacent violators."""
    pools = []
    for _, mean, weight in points:
        size = 1
        while pools and pools[-1][0] > mean:
            prev_mean, prev_weight, prev_size = pools.pop()
            mean = (mean * weight + prev_mean * prev_weight) / (weight + prev_weight)
            weight = weight + prev_weight
            size = size + prev_size
        pools.append((mean, weight, size))
    means, _, sizes = zip(*pools)
    return np.column_stack([[x for x, _, _ in points], np.repeat(means, sizes)])


def _compute_normal_equations(
    train_df: DataFrame, fourier: FourierMap, prior: float
) -> np.ndarray:
    """Return the flattened matrix Z'[Z, y - prior], summed within and then across partitions."""

    def sum_partition(batches):
        total = None
        for batch in batches:
            design_matrix = fourier(_to_feature_matrix(batch))
            batch_sum = design_matrix.T @ np.column_stack(
                [design_matrix, batch["label"].to_numpy() - prior]
            )
            total = batch_sum if total is None else total + batch_sum
        if total is not None:
            yield {"cell": np.arange(total.size), "value": total.ravel()}

    partial_sums = map_batches(train_df, sum_partition, "cell bigint, value double")
    cells = partial_sums.groupBy("cell").agg(F.sum("value").alias("value"))
    return cells.toArrow().sort_by("cell")["value"].to_numpy()


def _to_feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))
