"""Test that batched random forest inference exactly matches MLlib's row-by-row predictions."""

from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from casetide.columns import KEY_COLUMNS
from casetide.models.persistence import load_model
from casetide.plans import tables
from casetide.runtime import materialize
from casetide.sources.inputs import Inputs
from tests.support import get_query_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def loaded(spark, model_dir):
    return load_model(spark, model_dir)


@pytest.fixture(scope="module")
def rows(spark, tiny_data):
    return materialize(tables.features(Inputs(spark, tiny_data)))


def test_loaded_model_batch_predictions_match_mllib(loaded, rows):
    non_finite_features = dict(
        zip(loaded.features, (F.lit(float(text)) for text in ("nan", "inf", "-inf")))
    )
    rows = rows.union(rows.withColumns(non_finite_features))
    batched_df, mllib_df = (
        forecaster.predict(rows) for forecaster in (loaded, replace(loaded, trees=None))
    )
    assert "ArrowEvalPython" in get_query_plan(batched_df)
    assert collect_sorted_rows(
        batched_df, *KEY_COLUMNS, "predicted"
    ) == collect_sorted_rows(mllib_df, *KEY_COLUMNS, "predicted")


def test_predict_rejects_null_feature(loaded, rows):
    with pytest.raises(Exception, match="features must not be null"):
        loaded.predict(rows.withColumn(loaded.features[0], F.lit(None))).collect()


def test_arrow_udf_is_created_once_across_predict_calls(spark, model_dir, rows):
    forecaster = load_model(spark, model_dir)
    with patch.object(F, "arrow_udf", wraps=F.arrow_udf) as udf_spy:
        first, second = (
            collect_sorted_rows(forecaster.predict(rows)) for _ in range(2)
        )
    assert first == second and udf_spy.call_count == 1
