"""Test physical plans for scalability: shuffles, scans, predicate pushdown and skew handling."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from casetide.operators.joins import null_safe_join
from casetide.plans import panel_stages, tables
from casetide.plans.reporting import nowcast_recent_counts
from casetide.sources import inputs
from tests.support import get_query_plan

FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "SinglePartition",
)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(inputs, "_MIN_SPLIT_BYTES", 0)
    monkeypatch.setattr(inputs, "_LOPSIDED_UP_TO_BYTES", 0)


def test_features_shuffle_once_per_source_and_once_by_series(
    spark, tiny_data, as_if_large
):
    features_df = tables.features(inputs.Inputs(spark, tiny_data))
    assert get_query_plan(features_df).count("Exchange") == 4
    assert "struct<dt_notific:string,id_municip:string>" in get_query_plan(
        features_df, "formatted"
    )


def test_panel_stages_scan_parquet_instead_of_csv(spark, tiny_data, tmp_path):
    with patch.object(
        panel_stages, "write_stage", wraps=panel_stages.write_stage
    ) as write_spy:
        panel_stages.panel(inputs.Inputs(spark, tiny_data), str(tmp_path))
    plans = [get_query_plan(call.args[0]) for call in write_spy.call_args_list]
    assert len(plans) == 3
    assert all(
        "FileScan parquet" in plan and "FileScan csv" not in plan for plan in plans
    )


def test_filters_are_pushed_down_to_scan(spark, tiny_data):
    def get_pushed_filters(df) -> str:
        return " ".join(
            re.findall(r"PushedFilters: .*", get_query_plan(df, "formatted"))
        )

    assert "GreaterThanOrEqual(received_at" in get_pushed_filters(
        nowcast_recent_counts(spark, tiny_data)
    )
    split = tables.split_features(inputs.Inputs(spark, tiny_data))
    assert "LessThan(municipality" in get_pushed_filters(split.train)


def test_skew_join_optimization_applies_when_joining_to_aggregate(
    spark, configure, as_if_large
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(100_000).selectExpr("id", "if(id % 3 = 0, id, 0) AS key")
    totals_df = spark.range(1000).groupBy(F.col("id").alias("key")).count()
    nullable_key = {"key": F.nullif("key", F.lit(-1))}
    joined_df = null_safe_join(
        skewed_df.withColumns(nullable_key), totals_df, ["key"], "left"
    )
    assert len(joined_df.collect()) == 100_000
    assert "skew=true" in get_query_plan(joined_df)
