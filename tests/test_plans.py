"""Physical plan checks that guard against query performance regressions on a cluster."""

import re

import pytest

from fitmill.operators import joins
from fitmill.sources.card_files import screen_card_files
from fitmill.sources.tables import read_table
from tests.compare import find_query


@pytest.fixture
def plan_of(spark, awkward_dir):
    def get_plan(name):
        return (
            find_query(name)(spark, awkward_dir)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    return get_plan


@pytest.mark.parametrize(
    "name",
    [
        "card_scan_strict",
        "trip_scan_positional",
        "trip_scan_labeled",
        "pickup_time_parsing",
        "trip_distances",
        "card_scale_zscore",
        "card_class_weights",
        "card_stratified_split",
        "logreg_score",
        "tree_score_unlabeled",
    ],
)
def test_reading_scaling_splitting_and_scoring_avoid_shuffles_and_python_udfs(
    plan_of, name
):
    assert not re.search(r"\bExchange|Python|Arrow|Cartesian|NestedLoop", plan_of(name))


@pytest.mark.parametrize(
    "name", ["trip_scan_labeled", "trip_ingest_counts", "card_scan_strict"]
)
def test_each_line_is_split_only_once(plan_of, name):
    assert plan_of(name).count("split(") == 1


def test_evaluation_prunes_columns_and_pushes_down_label_filter(plan_of):
    plan = plan_of("fraud_positive_metrics")
    assert "ReadSchema: struct<txn_id:bigint,class:int>" in plan
    assert "PushedFilters: [In(class" in plan


@pytest.mark.parametrize("name", ["fraud_auc_exact", "fraud_roc_curve"])
def test_margin_windows_are_partitioned_by_slice(plan_of, configure, name):
    configure("maxMetadataStringLength", 1000)
    plan = plan_of(name)
    assert "rangepartitioning" not in plan and "fraud_scores" in plan
    windows = re.findall(r"windowspecdefinition\((.*?), specifiedwindowframe", plan)
    margin_windows = [window for window in windows if "margin" in window]
    assert margin_windows and all("slice_no" in window for window in margin_windows)


@pytest.mark.parametrize(
    "name", ["logreg_score", "card_scale_unit_std", "card_scale_zscore"]
)
def test_card_filter_uses_whole_stage_codegen(plan_of, configure, name):
    configure("adaptive.enabled", False)
    filter_prefixes = re.findall(r"(\S+) Filter ", plan_of(name))
    assert filter_prefixes and all(
        prefix.startswith("*(") for prefix in filter_prefixes
    )


def test_card_file_validation_sorts_only_header_candidates(
    spark, awkward_dir, monkeypatch
):
    plans, original_stage = [], joins.stage

    def stage_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_stage(df)

    monkeypatch.setattr(joins, "stage", stage_spy)
    screen_card_files(read_table(spark, awkward_dir, "card_lines"))
    header_plan, bad_lines_plan = plans
    assert (
        re.search(r"line_no\S* <= Subquery", header_plan)
        and "SortAggregate" not in bad_lines_plan
    )


def test_top_alerts_apply_window_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", plan_of("fraud_top_alerts")
    )


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("card_scan_strict", "true"),
        ("trip_scan_labeled", "distance_km > 1"),
        ("trip_ingest_counts", "true"),
        ("logreg_score", "margin > 0"),
        ("tree_score_unlabeled", "y_pred > 600"),
    ],
)
def test_generated_methods_stay_within_jit_size_limit(
    spark, awkward_dir, configure, capsys, name, condition
):
    """The JVM does not JIT-compile methods over 8000 bytes, so they run many times slower."""
    configure("adaptive.enabled", False)
    find_query(name)(spark, awkward_dir).where(condition).explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
    assert sizes and all(0 < int(size) <= 8000 for size in sizes)
