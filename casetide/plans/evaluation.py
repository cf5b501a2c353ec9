"""Evaluate the forecaster with naive baselines, backtests, tuning and model comparisons."""

from datetime import date, timedelta
from functools import partial, reduce
from itertools import product

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.columns import (
    KEY_COLUMNS,
    LABEL,
    LAG_FEATURES,
    NAIVE_FORECAST,
    group_features_by_source,
    lag_name,
)
from casetide.functions.statistics import r2, rmse
from casetide.models.forecaster import (
    Forecaster,
    TrainingSet,
    build_gbt_regressor,
    fit_per_training_set,
    fit_concurrently,
    random_forest,
)
from casetide.models.linear import fit_ridge
from casetide.operators.ordering import (
    MUNICIPALITY_ORDER,
    TIME_ORDER,
    TrainHoldoutSplit,
    split_by_order,
    rank_correlation,
)
from casetide.operators.panel import build_features, get_feature_names
from casetide.operators.windows import series_window
from casetide.plans import tables
from casetide.plans.training import METRICS_FILE, fit_forest
from casetide.runtime import (
    run_in_parallel,
    materialize,
    resolve_output_folder,
    create_small_dataframe,
)
from casetide.sources.inputs import Inputs, Locations
from casetide.sources.stages import write_report, write_table

DEPTHS = (4, 7, 10)
LEAF_SIZES = (1, 20)
BEST_PARAMS_FILE = "chosen_settings.json"


def baseline_holdout_metrics(
    spark: SparkSession, data: Locations, panel_dir: str | None = None
) -> DataFrame:
    """Evaluate naive forecasts on the municipality and time holdouts as model baselines."""
    daily_cases_df = tables.cases_by_panel_day(Inputs(spark, data, panel_dir))
    features_df = materialize(
        build_features(daily_cases_df).select(*KEY_COLUMNS, *LAG_FEATURES, LABEL)
    )

    def evaluate_baselines(ordering: str, order_by: tuple[str, ...]) -> DataFrame:
        split = split_by_order(features_df, order_by)
        baselines = {
            "lag_2": F.col(lag_name(2)),
            "lag_7": F.col(lag_name(7)),
            "lag_mean": sum(map(F.col, LAG_FEATURES)) / len(LAG_FEATURES),
            "train_mean": F.lit(split.train.agg(F.avg(LABEL)).first()[0]).cast(
                "double"
            ),
        }
        return (
            split.holdout.withColumns(baselines)
            .agg(
                F.count("*").alias("holdout_rows"),
                *[_regression_metrics(LABEL, name) for name in baselines],
            )
            .unpivot("holdout_rows", list(baselines), "baseline", "errors")
            .select(
                F.lit(ordering).alias("ordering"),
                "baseline",
                "holdout_rows",
                "errors.*",
            )
        )

    orderings = {"municipality": MUNICIPALITY_ORDER, "time": TIME_ORDER}
    results = run_in_parallel(
        spark, [partial(evaluate_baselines, *entry) for entry in orderings.items()]
    )
    return reduce(DataFrame.unionByName, results)


def chronological_holdout_errors(
    spark: SparkSession,
    data: Locations,
    forest: RandomForestRegressor | None = None,
    panel_dir: str | None = None,
) -> DataFrame:
    """Compare the forest with the naive baseline per municipality on a chronological holdout."""
    split = tables.split_features(Inputs(spark, data, panel_dir), TIME_ORDER)
    return evaluate_by_municipality(split, forest)


def evaluate_by_municipality(
    split: TrainHoldoutSplit, forest: RandomForestRegressor | None
) -> DataFrame:
    """Fit on the training set and compute forest and baseline holdout metrics per municipality."""
    return (
        fit_forest(split, forest)
        .predict(split.holdout)
        .groupBy("municipality")
        .agg(
            F.count("*").alias("holdout_rows"),
            F.sum(LABEL).alias("actual_cases"),
            rmse(LABEL, NAIVE_FORECAST).alias("baseline_rmse"),
            F.sum("predicted").alias("predicted_cases"),
            rmse(LABEL, "predicted").alias("rmse"),
            r2(LABEL, "predicted").alias("r2"),
        )
    )


def rolling_origin_backtest(
    spark: SparkSession,
    data: Locations,
    output_dir: str | None = None,
    folds: int = 3,
    fold_days: int = 28,
    forest: RandomForestRegressor | None = None,
    panel_dir: str | None = None,
) -> DataFrame:
    """Backtest the last ``folds`` periods of ``fold_days`` days, training each on earlier days.

    A fold trains only on rows whose label date precedes its test period. A fold without such
    rows is skipped. RMSE and R2 per fold are reported in ``metrics.json``.
    """
    panel_df = tables.panel(Inputs(spark, data, panel_dir))
    features_df = materialize(
        build_features(
            panel_df.withColumn("label_day", F.lead("day").over(series_window()))
        )
    )
    feature_names = get_feature_names(features_df.drop("label_day"))
    last_day = features_df.agg(F.max("day")).first()[0]

    def get_test_period(fold: int) -> tuple[date, date]:
        end = last_day - timedelta(fold_days * (folds - fold))
        return end - timedelta(fold_days - 1), end

    def build_training_set(fold: int) -> tuple[int, TrainingSet]:
        return fold, TrainingSet(
            features_df.filter(F.col("label_day") < get_test_period(fold)[0]),
            feature_names,
        )

    def predict_fold(fold: int, forecaster: Forecaster) -> DataFrame:
        return forecaster.predict(
            features_df.filter(F.col("day").between(*get_test_period(fold)))
        ).select(
            *KEY_COLUMNS,
            F.lit(fold),
            F.lit(training_sets[fold].size),
            LABEL,
            "predicted",
        )

    prepared_folds = run_in_parallel(
        spark,
        [partial(build_training_set, fold + 1) for fold in range(folds) if last_day],
    )
    training_sets = {
        fold: training_set for fold, training_set in prepared_folds if training_set.size
    }
    forecasters = fit_per_training_set(
        spark, list(training_sets.values()), forest or random_forest()
    )
    empty_df = create_small_dataframe(
        spark,
        [],
        "municipality string, day date, fold int, train_rows bigint, actual bigint, "
        "predicted double",
    )
    predictions_df = reduce(
        DataFrame.union, map(predict_fold, training_sets, forecasters), empty_df
    )
    folder = resolve_output_folder(spark, output_dir, "backtest")
    results_df = write_table(predictions_df, f"{folder}/backtest")
    fold_metrics = sorted(
        results_df.groupBy("fold")
        .agg(_regression_metrics("actual", "predicted"))
        .collect()
    )
    write_report(
        spark,
        f"{folder}/{METRICS_FILE}",
        {f"fold {fold}": metrics.asDict() for fold, metrics in fold_metrics},
    )
    return results_df


def tune_forest(
    spark: SparkSession,
    data: Locations,
    output_dir: str | None = None,
    forest: RandomForestRegressor | None = None,
    panel_dir: str | None = None,
) -> DataFrame:
    """Grid search depth and leaf size on the latest fifth of the training set, and save the best.

    The holdout is never used. Ties are broken in favour of the simplest forest.
    """
    train_df = tables.split_features(Inputs(spark, data, panel_dir), TIME_ORDER).train
    split, forest = split_by_order(train_df, TIME_ORDER), forest or random_forest()
    training_set = TrainingSet(split.train, get_feature_names(split.rows))

    def evaluate_trial(
        max_depth: int, min_leaf_rows: int, forecaster: Forecaster
    ) -> dict:
        predictions_df = forecaster.predict(split.rows).withColumns(
            {
                "fit_label": F.when(split.is_train, F.col(LABEL)),
                "validation_label": F.when(~split.is_train, F.col(LABEL)),
            }
        )
        metrics_df = predictions_df.agg(
            F.count("fit_label").alias("fit_rows"),
            F.count("validation_label").alias("validation_rows"),
            rmse("validation_label", NAIVE_FORECAST).alias("baseline_rmse"),
            rmse("fit_label", "predicted").alias("fit_rmse"),
            rmse("validation_label", "predicted").alias("validation_rmse"),
        )
        return {
            "max_depth": max_depth,
            "min_leaf_rows": min_leaf_rows,
        } | metrics_df.first().asDict()

    param_grid = list(product(DEPTHS, LEAF_SIZES))
    forecasters = training_set.fit_forests(
        [
            forest.copy().setParams(maxDepth=depth, minInstancesPerNode=leaf_size)
            for depth, leaf_size in param_grid
        ]
    )
    trials = run_in_parallel(
        spark,
        [
            partial(evaluate_trial, *params, forecaster)
            for params, forecaster in zip(param_grid, forecasters)
        ],
    )
    best_trial = min(
        trials,
        key=lambda t: (t["validation_rmse"], t["max_depth"], -t["min_leaf_rows"]),
    )
    write_report(
        spark,
        f"{resolve_output_folder(spark, output_dir, 'tune')}/{BEST_PARAMS_FILE}",
        best_trial,
    )
    return create_small_dataframe(
        spark,
        [(*trial.values(), trial is best_trial) for trial in trials],
        "max_depth int, min_leaf_rows int, fit_rows bigint, validation_rows bigint, "
        "baseline_rmse double, fit_rmse double, validation_rmse double, chosen boolean",
    )


def feature_group_ablation(
    spark: SparkSession,
    data: Locations,
    forest: RandomForestRegressor | None = None,
    panel_dir: str | None = None,
) -> DataFrame:
    """Retrain without each feature group to measure its contribution on a chronological holdout."""
    split = tables.split_features(Inputs(spark, data, panel_dir), TIME_ORDER)
    feature_names = get_feature_names(split.rows)
    variants = {"all": feature_names} | {
        f"no_{group}": [name for name in feature_names if name not in excluded]
        for group, excluded in group_features_by_source(feature_names).items()
    }
    training_set, forest = (
        TrainingSet(split.train, feature_names),
        forest or random_forest(),
    )

    def predict_holdout(variant: str) -> DataFrame:
        variant_df = training_set.fit(forest, variants[variant]).predict(split.holdout)
        return materialize(
            variant_df.select(LABEL, F.lit(variant).alias("variant"), "predicted")
        )

    fit_jobs = [partial(predict_holdout, variant) for variant in variants]
    with training_set.sharing_bins():
        predictions_df = reduce(DataFrame.union, fit_concurrently(spark, fit_jobs))
    metrics, correlations = run_in_parallel(
        spark,
        [
            lambda: dict(
                predictions_df.groupBy("variant")
                .agg(_regression_metrics(LABEL, "predicted"))
                .collect()
            ),
            lambda: dict(
                rank_correlation(
                    predictions_df, "variant", "predicted", LABEL
                ).collect()
            ),
        ],
    )
    split_sizes = (split.train_rows, split.holdout_rows)
    rmse_change = {name: metrics[name].rmse - metrics["all"].rmse for name in variants}
    return create_small_dataframe(
        spark,
        [
            (
                name,
                len(variant_features),
                *split_sizes,
                *metrics[name],
                correlations[name],
                rmse_change[name],
            )
            for name, variant_features in variants.items()
        ],
        "variant string, features int, train_rows bigint, holdout_rows bigint, rmse double, "
        "r2 double, rank_correlation double, rmse_change double",
    )


def compare_model_families(
    spark: SparkSession,
    data: Locations,
    output_dir: str | None = None,
    penalty: float = 0.01,
    forest: RandomForestRegressor | None = None,
    panel_dir: str | None = None,
) -> DataFrame:
    """Compare ridge regression, a random forest and boosted trees on one chronological holdout.

    Each model's RMSE and R2 are reported in ``metrics.json``.
    """
    split = tables.split_features(Inputs(spark, data, panel_dir), TIME_ORDER)
    training_set = TrainingSet(split.train, get_feature_names(split.rows))
    families = {
        "linear": partial(fit_ridge, training_set, penalty),
        "forest": partial(training_set.fit, forest or random_forest()),
        "boosted": partial(training_set.fit, build_gbt_regressor()),
    }
    with training_set.sharing_bins():
        forecasters = fit_concurrently(spark, families.values())
    predictions_df = split.holdout
    for family, forecaster in zip(families, forecasters):
        predictions_df = forecaster.predict(predictions_df, family)

    folder = resolve_output_folder(spark, output_dir, "families")
    results_df = write_table(
        predictions_df.select(*KEY_COLUMNS, F.col(LABEL).alias("actual"), *families),
        f"{folder}/comparison",
    )
    metrics = results_df.agg(
        *[_regression_metrics("actual", family) for family in families]
    ).first()
    write_report(spark, f"{folder}/{METRICS_FILE}", metrics.asDict(recursive=True))
    return results_df


def _regression_metrics(actual: str, predicted: str) -> Column:
    """Aggregate ``rmse`` and ``r2`` into a struct named after the prediction column."""
    metrics = F.struct(
        rmse(actual, predicted).alias("rmse"), r2(actual, predicted).alias("r2")
    )
    return metrics.alias(predicted)
