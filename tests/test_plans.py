"""The report plan stays on Spark's own operators."""

from leadroi.plans.pipeline import Pipeline
from leadroi.settings import CORRECTED, ORIGINAL, Settings
from leadroi.sources.tables import read_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf_or_cartesian_product(spark, data_dir):
    for mode in (ORIGINAL, CORRECTED):
        p = Pipeline(read_tables(spark, f"{data_dir}/sf0.001"), Settings(mode=mode))
        plan = _plan(p.channel_roi_report())
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, bad


def test_scans_read_only_needed_columns(spark, data_dir):
    p = Pipeline(read_tables(spark, f"{data_dir}/sf0.001"), Settings())
    plan = _plan(p.google_daily_cost)
    assert "ReadSchema: struct<customerId:string,segmentsDate:date,campaignAdvertisingChannelType" in plan


def test_report_reads_one_month_of_cost_inputs(spark, data_dir):
    p = Pipeline(read_tables(spark, f"{data_dir}/sf0.001"), Settings())
    plan = _plan(p.channel_roi_report())
    assert "GreaterThanOrEqual(segmentsDate,2022-06-01)" in plan
    assert "GreaterThanOrEqual(date_start,2022-06-01)" in plan
    assert "EqualTo(start_month,6)" in plan
    assert "GreaterThanOrEqual(dateHourMinute,202206)" in plan


def test_winners_and_last_touch_use_aggregates_not_windows(spark, data_dir):
    p = Pipeline(read_tables(spark, f"{data_dir}/sf0.001"), Settings())
    plan = _plan(p.channel_roi_report())
    assert "Window " not in plan and "WindowGroupLimit" not in plan
    touch = _plan(p.last_touch)
    assert "HashAggregate" in touch and "SortAggregate" not in touch


def test_as_of_windows_split_each_visitor_by_time(spark, data_dir):
    p = Pipeline(read_tables(spark, f"{data_dir}/sf0.001"), Settings(mode=CORRECTED))
    plan = p.attributed_conversions_asof._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    assert any("_b" in line.split("], [")[1] for line in windows if "], [" in line)
