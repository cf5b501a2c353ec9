import numpy as np
import pytest

from casetide.llm.mixing import plan_mix, assign_schedules_round_robin, apply_mix_plan
from casetide.llm.queries import CURRICULUM, source_mix
from casetide.runtime import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import as_pandas, get_query_plan, collect_sorted_rows


def make_schedules(spark, **weights):
    return create_small_dataframe(
        spark, weights.items(), "source string, schedule array<double>"
    )


def make_docs_by_source(spark, **doc_counts):
    """Create the given number of ten-word documents for each source."""
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return documents(
        spark, [(n, "w\n" * 10, source) for n, source in enumerate(sources)]
    )


def test_assigns_schedules_round_robin_in_code_point_order_with_nulls_last(spark):
    rows = [(0, "", source) for source in ("é", None, "b", "Z", "b", "🙂", "Ａ")]
    schedule_by_source = dict(
        assign_schedules_round_robin(documents(spark, rows), [[5], [2], [1]]).collect()
    )
    assert schedule_by_source == {
        "Z": [5],
        "b": [2],
        "é": [1],
        "Ａ": [5],
        "🙂": [2],
        None: [1],
    }


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    # With a 1,500-word budget, a is capped immediately and b only after a's excess is redistributed.
    docs_df = make_docs_by_source(spark, a=5, b=25, c=69, unscheduled=1)
    plan_df = plan_mix(docs_df, make_schedules(spark, a=[5], b=[1, 3], c=[0, 2, None]))
    totals_df = plan_df.groupBy("source", "source_size", "target").sum("taken")
    assert collect_sorted_rows(totals_df) == [
        ("a", 50, 100, 100),
        ("b", 250, 500, 500),
        ("c", 690, pytest.approx(900), 900),
        ("unscheduled", 10, 0, 0),
    ]


def test_positions_follow_schedule_inverse_cdf_and_last_copy_is_truncated(spark):
    docs_df = make_docs_by_source(spark, rising=100, late=100, flat=100)
    schedules_df = make_schedules(spark, rising=[0, 2], late=[0, 0, 4], flat=[1])
    mix_df = apply_mix_plan(docs_df, plan_mix(docs_df, schedules_df, budget=1.204))
    assert "rangepartitioning(position" in get_query_plan(mix_df)
    mix_pdf = as_pandas(mix_df.select("position", "epoch", "text", "row.source"))
    assert mix_pdf["position"].is_monotonic_increasing

    cdf_by_source = {
        "rising": lambda t: t**2,
        "late": lambda t: (2 * t - 1) ** 2,
        "flat": lambda t: t,
    }
    for source, source_pdf in mix_pdf.groupby("source"):
        word_counts = source_pdf["text"].str.split().str.len().to_numpy()
        assert list(word_counts) == [10] * 120 + [4]
        assert list(source_pdf["epoch"]) == [0] * 100 + [1] * 21
        midpoint_fractions = (np.cumsum(word_counts) - word_counts / 2) / 1204
        assert cdf_by_source[source](
            source_pdf["position"].to_numpy()
        ) == pytest.approx(midpoint_fractions)


def test_plan_for_edge_case_rows_is_independent_of_partitioning(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    schedules_df = assign_schedules_round_robin(docs_df, CURRICULUM)
    plan_df = plan_mix(docs_df, schedules_df)
    actual = collect_sorted_rows(plan_df, "doc_id", "repeats", "size", "taken")
    assert [row[:3] for row in actual] == [
        *[
            (None, 1, 0),
            (None, 1, 80),
            (900, 1, 0),
            (901, 1, 0),
            (902, 1, 0),
            (903, 1, 1),
        ],
        *[(904, 1, 5), (905, 1, 60_000), (906, 2, 80), (907, 1, 80), (907, 1, 80)],
    ]
    assert sum(repeats * taken for _, repeats, _, taken in actual) == 60_406 * 1.5
    assert collect_sorted_rows(
        plan_mix(docs_df.repartition(5), schedules_df)
    ) == collect_sorted_rows(plan_df)


def test_empty_input_returns_empty_mix(spark):
    empty_df = documents(spark, [])
    plan_df = plan_mix(empty_df, assign_schedules_round_robin(empty_df, CURRICULUM))
    assert (
        collect_sorted_rows(plan_df)
        == collect_sorted_rows(apply_mix_plan(empty_df, plan_df))
        == []
    )


def test_query_meets_source_targets_without_python_udfs(spark, sample_data):
    result_df = source_mix(spark, sample_data)
    assert "Python" not in get_query_plan(result_df) and "Arrow" not in get_query_plan(
        result_df
    )
    mix_pdf = as_pandas(result_df)
    totals_pdf = mix_pdf.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "first"}
    )
    assert (mix_pdf["taken"] <= 2 * mix_pdf["size"]).all()
    assert (totals_pdf["taken"] - totals_pdf["target"]).abs().max() <= 0.5
    assert totals_pdf["target"].sum() == pytest.approx(1.5 * mix_pdf["size"].sum())
    weights = np.resize([5, 2, 1], len(totals_pdf))
    target_per_weight = (totals_pdf["target"] / weights).max()
    assert np.allclose(
        totals_pdf["target"],
        np.minimum(target_per_weight * weights, 2 * totals_pdf["size"]),
    )
