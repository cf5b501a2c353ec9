"""Test that trailing means match a sliding window average without using the costly aggregate."""

from pyspark.sql import functions as F

from casetide.columns import MEAN_WINDOWS, mean_name
from casetide.operators.windows import series_window, add_trailing_means
from tests.support import get_query_plan, collect_sorted_rows


def test_trailing_means_exactly_match_sliding_window_average(spark):
    df = spark.range(600).selectExpr(
        "nullif(string(id div 200), '0') AS municipality",
        "date_add(DATE '2024-01-01', int(id % 200)) AS day",
        "if(id % 40 < 12, null, hash(id) / 7e3) AS rain",
        "nullif(id % 5, 0) AS wind",
    )
    window_averages = {
        mean_name(measure, size): F.avg(measure).over(
            series_window().rowsBetween(-size, -1)
        )
        for measure in ("rain", "wind")
        for size in MEAN_WINDOWS
    }
    means_df = add_trailing_means(df, ["rain", "wind"])
    assert "avg(" not in get_query_plan(means_df)
    assert collect_sorted_rows(means_df) == collect_sorted_rows(
        df.withColumns(window_averages)
    )
