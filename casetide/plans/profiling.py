"""Profile the features and their correlation with cases, to help choose windows and lags."""

from itertools import combinations

from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.columns import LABEL
from casetide.functions.statistics import pearson
from casetide.models.forecaster import feature_vector
from casetide.operators.panel import get_feature_names
from casetide.operators.scaling import Scaler
from casetide.operators.weather import get_measure_columns
from casetide.operators.windows import day_range_window, with_day_number
from casetide.plans import tables
from casetide.runtime import create_small_dataframe
from casetide.sources.inputs import Inputs, Locations

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def weather_case_lag_correlation(
    spark: SparkSession, data: Locations, weeks: int = 8
) -> DataFrame:
    """Correlate each measure with the case count 0 to ``weeks`` weeks later, per municipality.

    A pair of days is included only if the later day also has a reading.
    """
    lags = range(0, 7 * weeks + 1, 7)
    daily_df = tables.readings_with_cases(Inputs(spark, data))
    measures = get_measure_columns(daily_df)
    cases_by_lag = F.array(
        *[F.max("cases").over(day_range_window(lag, lag)) for lag in lags]
    )
    later_cases = F.col("later_cases")
    correlation_exprs = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(F.when(later_cases.isNotNull(), F.col(measure))).alias("pairs"),
            pearson(F.col(measure), later_cases).alias("correlation"),
        )
        for measure in measures
    ]
    return (
        with_day_number(daily_df)
        .withColumn("later", cases_by_lag)
        .select(
            "municipality",
            *measures,
            F.posexplode("later").alias("week", "later_cases")
        )
        .groupBy("municipality", (F.col("week") * 7).alias("lag_days"))
        .agg(F.array(*correlation_exprs).alias("results"))
        .select("municipality", "lag_days", F.inline_outer("results"))
        .select("municipality", "measure", "lag_days", "pairs", "correlation")
    )


def feature_correlations(spark: SparkSession, data: Locations) -> DataFrame:
    """Compute pairwise correlations among all features and the label on the training set.

    The correlation is null if either column is constant.
    """
    train_df = tables.split_features(Inputs(spark, data)).train
    columns = [*get_feature_names(train_df), LABEL]
    scaler = Scaler.fit(train_df, columns)
    non_constant_cols = scaler.varying
    correlations = {}
    if len(non_constant_cols) > 1:
        # Standardize first, because MLlib treats any variance below 1e-12 as zero.
        vectors = train_df.select(
            feature_vector(scaler, non_constant_cols).alias("variables")
        )
        corr_matrix = Correlation.corr(vectors, "variables").first()[0].toArray()
        correlations = {
            (non_constant_cols[i], non_constant_cols[j]): float(corr_matrix[i, j])
            for i, j in combinations(range(len(non_constant_cols)), 2)
        }
    return create_small_dataframe(
        spark,
        [(*pair, correlations.get(pair)) for pair in combinations(columns, 2)],
        "first_column string, second_column string, correlation double",
    )


def approx_feature_quantiles(
    spark: SparkSession, data: Locations, accuracy: int = 2500
) -> DataFrame:
    """Estimate percentiles of every feature and the label in a single pass.

    Each estimate is an actual column value, with a relative rank error of at most ``1 / accuracy``.
    """
    features_df = tables.features(Inputs(spark, data))
    columns = [*get_feature_names(features_df), LABEL]
    probabilities = [percent / 100 for percent in PERCENTILES]
    exploded_percentiles = F.explode(
        F.map_from_arrays(F.lit(list(PERCENTILES)), "estimates")
    )
    return (
        features_df.select(
            F.posexplode(F.array(*columns).cast("array<double>")).alias("index", "x")
        )
        .groupBy("index")
        .agg(
            F.count("*").alias("row_count"),
            F.percentile_approx("x", probabilities, accuracy).alias("estimates"),
        )
        .select("*", exploded_percentiles.alias("percent", "value"))
        .select(
            F.get(F.lit(columns), "index").alias("variable"),
            "percent",
            "row_count",
            "value",
        )
    )
