"""Simple forecasters that serve as baselines and interpretable alternatives to the forest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.columns import LAG_FEATURES, mean_names
from casetide.models.linear import fit_local_ridges, fit_poisson
from casetide.models.smoothing import fit_exponential_smoothing
from casetide.operators.ordering import split_by_order
from casetide.operators.panel import get_feature_names
from casetide.operators.scaling import Scaler
from casetide.plans import tables
from casetide.runtime import materialize, resolve_output_folder, create_small_dataframe
from casetide.sources.inputs import Inputs, Locations
from casetide.sources.stages import write_report, write_table


def exponential_smoothing_forecast(spark: SparkSession, data: Locations) -> DataFrame:
    """Forecast each municipality from its case counts alone, using its best smoothing factor."""
    return fit_exponential_smoothing(tables.cases_by_panel_day(Inputs(spark, data)))


def poisson_case_regression(
    spark: SparkSession,
    data: Locations,
    output_dir: str | None = None,
    penalty: float = 0.005,
) -> DataFrame:
    """Fit a log-link Poisson regression of the next count on weather, recent cases and seasonality.

    Weather means are standardized and lag features are log1p-transformed. The convergence status
    and iteration count are written to ``convergence.json``.
    """
    features_df = materialize(tables.features_without_indicators(Inputs(spark, data)))
    train_df = split_by_order(features_df).train
    feature_cols = [*mean_names(), *LAG_FEATURES, "sin_mes", "cos_mes"]
    scaled_df = Scaler.fit(train_df, mean_names()).transform(train_df)
    transformed_df = scaled_df.withColumns({lag: F.log1p(lag) for lag in LAG_FEATURES})
    model = fit_poisson(transformed_df, feature_cols, penalty)

    convergence = {"converged": False, "iterations": 0}
    coefficients = {}
    if model:
        convergence = {"converged": model.converged, "iterations": model.iterations}
        coefficients = model.coefficients | {"intercept": model.intercept}
    write_report(
        spark,
        f"{resolve_output_folder(spark, output_dir, 'poisson')}/convergence.json",
        convergence,
    )
    return create_small_dataframe(
        spark, coefficients.items(), "term string, coefficient double"
    )


def per_municipality_forecasters(
    spark: SparkSession,
    data: Locations,
    output_dir: str | None = None,
    min_rows: int = 50,
    penalty: float = 1.0,
) -> DataFrame:
    """Fit a ridge regression per municipality and evaluate it on that municipality's latest days.

    Each model's intercept and weights, keyed by feature name, are saved in ``local_models``.
    """
    features_df = tables.features_without_indicators(Inputs(spark, data))
    models_df = fit_local_ridges(
        features_df, get_feature_names(features_df), min_rows, penalty
    )
    folder = resolve_output_folder(spark, output_dir, "local")
    return write_table(models_df, f"{folder}/local_models").drop("intercept", "weights")
