"""Compare each report with an independent SQL query and check its physical plan."""

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F

from rxveil.operators import joins
from rxveil.plans.index import reports
from rxveil.plans.sql import load_statements
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_same_table,
    get_physical_plan,
    run_sql,
    get_sample_data_dir,
    session_settings,
)

REPORTS_DOC_PATH = Path(__file__).parents[1] / "docs" / "reports.md"
STATEMENTS = load_statements()
UNSCALABLE_PLAN_PATTERNS = {
    "cross join": "CartesianProduct|BroadcastNestedLoopJoin",
    "Python on table rows": r"EvalPython|In(Arrow|Pandas) (?!join_lines)",
    "window over all rows": r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC))",
}


class ReportResult(NamedTuple):
    table: pa.Table
    plans: list[str]


def run_selected_reports(request, spark, data_dir):
    """Concurrently run the reports for all selected tests that use the requesting fixture.

    For ``on_awkward``, capture the physical plan of every write, checkpoint and collect.
    """
    plans, sc = defaultdict(list), spark.sparkContext

    def capture_plan(action, get_df=lambda df: df):
        def wrapper(self, *args, **kwargs):
            plans[sc.getLocalProperty("report")].append(get_physical_plan(get_df(self)))
            return action(self, *args, **kwargs)

        return wrapper

    def run_report(name):
        sc.setLocalProperty("report", name)
        return ReportResult(reports()[name](spark, data_dir).toArrow(), plans[name])

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    report_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    dataframe_cls = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        if request.fixturename == "on_awkward":
            for action in ("checkpoint", "collect", "toArrow"):
                patch.setattr(
                    dataframe_cls, action, capture_plan(getattr(dataframe_cls, action))
                )
            patch.setattr(
                DataFrameWriter,
                "save",
                capture_plan(DataFrameWriter.save, lambda writer: writer._df),
            )
        return {name: pool.submit(run_report, name) for name in report_names}


@pytest.fixture(scope="module")
def on_sample(request, spark):
    return run_selected_reports(request, spark, get_sample_data_dir("sf0.001"))


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_dir):
    with session_settings(
        spark, CLUSTER_LIKE_SETTINGS
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "SAMPLE_FRACTION", 1.0)
        return run_selected_reports(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    return run_selected_reports(request, spark, empty_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_sample_data(name, on_sample):
    expected = run_sql(get_sample_data_dir("sf0.001"), STATEMENTS[name])
    assert_same_table(on_sample[name].result().table, expected)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_cases_and_skewed_data(name, on_awkward, awkward_dir):
    expected = run_sql(awkward_dir, STATEMENTS[name])
    assert expected.num_rows > 0
    assert_same_table(on_awkward[name].result().table, expected)


@pytest.mark.parametrize(
    "name", ["pbm_spend_by_plan", "rx_spend_by_age_group", "executive_metrics"]
)
def test_claims_are_scanned_once_and_aggregated_before_joins(name, on_awkward):
    (plan,) = on_awkward[name].result().plans
    plan_above_scan, _ = re.split(r"FileScan parquet \[[^\]]*paid_amount", plan)
    assert re.findall("Join|Aggregate", plan_above_scan)[-1] == "Aggregate"


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("active_members_by_plan", "EqualTo(status,Active)"),
        ("claim_amount_outliers", "EqualTo(claim_status,Paid)"),
        ("unmatched_reversals", "In(claim_status, [Paid,Reversed])"),
    ],
)
def test_status_filters_are_pushed_down(name, pushed, on_awkward):
    assert any(pushed in plan for plan in on_awkward[name].result().plans)


@pytest.mark.parametrize("name", reports())
def test_columns_match_documentation(name, on_empty):
    (documented_columns,) = re.findall(
        rf"(?s)### `{name}`\n.*?Columns: ([^#]*)", REPORTS_DOC_PATH.read_text()
    )
    assert (
        re.findall(r"\w+", documented_columns)
        == on_empty[name].result().table.column_names
    )


def test_plan_check_detects_each_unscalable_pattern(spark):
    df = spark.range(3)
    unscalable_df = df.crossJoin(df.toDF("other")).select(
        F.rank().over(Window.orderBy("id")), F.udf(str, useArrow=False)("other")
    )
    plan = get_physical_plan(unscalable_df)
    assert all(
        re.search(pattern, plan) for pattern in UNSCALABLE_PLAN_PATTERNS.values()
    )
