"""Test that jobs that both train and forecast parse the archive only once."""

from contextlib import contextmanager
from threading import Event
from unittest.mock import patch

import pytest

from casetide.models.forecaster import random_forest
from casetide.models.persistence import load_model
from casetide.plans import requests, tables, training
from casetide.runtime import materialize
from tests.support import collect_sorted_rows


@pytest.fixture
def parse(spark):
    with patch.object(
        tables, "readings_with_cases", wraps=tables.readings_with_cases
    ) as spy:
        yield spy


@contextmanager
def training_that_waits_for(module, step: str, forecaster):
    """Patch ``module.serving_model`` to block until ``step`` starts, then return ``forecaster``."""
    step_started = Event()
    original_step = getattr(module, step)

    def signal_and_run_step(*args):
        step_started.set()
        return original_step(*args)

    def wait_and_return_model(*args):
        assert step_started.wait(60), f"{step} waits for the training"
        return forecaster

    with (
        patch.object(module, step, signal_and_run_step),
        patch.object(module, "serving_model", wait_and_return_model),
    ):
        yield


def test_requests_are_parsed_concurrently_with_training(spark, tiny_data, model_dir):
    with training_that_waits_for(
        requests, "request_features", load_model(spark, model_dir)
    ):
        scored_rows = collect_sorted_rows(requests.score_requests(spark, tiny_data))
    assert scored_rows == collect_sorted_rows(
        requests.score_requests(spark, tiny_data, model_dir=model_dir)
    )


def test_monitoring_aggregates_notifications_once(spark, tiny_data):
    with (
        patch.object(
            training, "random_forest", return_value=random_forest(1, max_depth=1)
        ),
        patch.object(tables, "counts", wraps=tables.counts) as counts_spy,
    ):
        assert requests.monitor_request_accuracy(spark, tiny_data).collect()
    assert counts_spy.call_count == 1


def test_materialized_panel_is_read_once_for_summary_and_training(spark, tiny_data):
    panel_df = materialize(tables.panel(training.Inputs(spark, tiny_data)))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = panel_df.mapInArrow(count_rows, panel_df.schema)
    stump = random_forest(1, max_depth=1)
    with patch.object(training.panel_stages, "panel", return_value=instrumented_df):
        summary = training.prepare_and_train(spark, tiny_data, forest=stump).first()
    assert rows_read.value == summary.panel_rows == panel_df.count()
