"""Regularized linear and Poisson regressions, fitted globally or per municipality."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casetide.columns import LABEL, NAIVE_FORECAST
from casetide.models.forecaster import Forecaster, TrainingSet
from casetide.operators.ordering import HOLDOUT_SHARE
from casetide.operators.scaling import Scaler


def fit_ridge(training: TrainingSet, penalty: float) -> Forecaster:
    """Minimize the mean squared error plus ``penalty`` times the sum of squared weights."""
    # MLlib divides the penalty by the label's standard deviation, so multiply to compensate.
    label_stddev = training.rows.agg(F.stddev_pop(training.label)).first()[0] or 0.0
    estimator = LinearRegression(
        solver="normal", standardization=False, regParam=penalty * label_stddev
    )
    return training.fit(estimator, training.scaler.varying)


@dataclass(frozen=True)
class PoissonFit:
    intercept: float
    coefficients: dict[str, float]
    iterations: int
    converged: bool


def fit_poisson(
    df: DataFrame, features: Sequence[str], penalty: float, max_iterations: int = 100
) -> PoissonFit | None:
    """Minimize the mean Poisson loss plus ``penalty`` times the sum of squared coefficients.

    Returns None if no label is positive, since the optimal intercept is then negative infinity.
    """
    moments = Scaler.fit(df, [*features, LABEL]).moments
    label_moments = moments[LABEL]
    if label_moments.mean <= 0:
        return None
    coefficients = dict.fromkeys(features, 0.0)
    varying_features = [name for name in features if not moments[name].constant]
    if label_moments.constant or not varying_features:
        return PoissonFit(math.log(label_moments.mean), coefficients, 0, True)

    # Each IRLS iteration divides the loss by the sum of the fitted counts, not by the number of
    # rows. At the optimum that sum equals the sum of the labels.
    model = GeneralizedLinearRegression(
        family="poisson",
        labelCol=LABEL,
        regParam=2 * penalty / label_moments.mean,
        maxIter=max_iterations,
        tol=1e-6,
    ).fit(
        df.select(array_to_vector(F.array(*varying_features)).alias("features"), LABEL)
    )
    coefficients.update(zip(varying_features, model.coefficients.toArray().tolist()))
    iterations = model.summary.numIterations
    return PoissonFit(
        model.intercept, coefficients, iterations, iterations < max_iterations
    )


def fit_local_ridges(
    df: DataFrame, features: Sequence[str], min_rows: int, penalty: float
) -> DataFrame:
    """Fit and evaluate one ridge regression per municipality with at least ``min_rows`` rows.

    Each minimizes the sum of squared errors plus ``penalty`` times the sum of squared weights over
    the municipality's earlier days, and is evaluated on the rest with negative predictions clipped
    to 0. A task holds one municipality at a time, which has at most one row per calendar day.
    """
    schema = StructType.fromDDL(
        "municipality string, train_rows bigint, holdout_rows bigint, rmse double, "
        "baseline_rmse double, intercept double, weights array<double>"
    )
    arrow_schema = to_arrow_schema(schema)

    # Closures are pickled by value, so executors do not need this package installed.
    def fit_municipality(group: pa.Table) -> pa.Table:
        if group.num_rows < min_rows:
            return arrow_schema.empty_table()
        group = group.sort_by("day")
        holdout_size = math.ceil(group.num_rows * HOLDOUT_SHARE)
        matrix = np.column_stack(
            [group[name] for name in (*features, NAIVE_FORECAST, LABEL)]
        )
        train, test = np.split(matrix.astype(float), [-holdout_size])
        x, y = train[:, :-2], train[:, -1]
        centred = x - x.mean(axis=0)
        gram = centred.T @ centred + penalty * np.eye(len(features))
        weights = np.linalg.solve(gram, centred.T @ (y - y.mean()))
        intercept = y.mean() - x.mean(axis=0) @ weights
        predictions = np.maximum(test[:, :-2] @ weights + intercept, 0)
        result = {
            "municipality": group["municipality"][0].as_py(),
            "train_rows": len(train),
            "holdout_rows": holdout_size,
            "rmse": np.sqrt(np.mean((predictions - test[:, -1]) ** 2)),
            "baseline_rmse": np.sqrt(np.mean((test[:, -2] - test[:, -1]) ** 2)),
            "intercept": intercept,
            "weights": weights,
        }
        return pa.Table.from_pylist([result], arrow_schema)

    required_columns = dict.fromkeys(
        ["municipality", "day", *features, NAIVE_FORECAST, LABEL]
    )
    results_df = (
        df.select(*required_columns)
        .groupBy("municipality")
        .applyInArrow(fit_municipality, schema)
    )
    return results_df.withColumn(
        "weights", F.map_from_arrays(F.lit(list(features)), "weights")
    )
