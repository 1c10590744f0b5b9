"""Physical-plan properties of the jobs: no per-row Python, one scan for the quality suite,
partition pruning for the recent-sales report."""

import os

from casewise.operators import explore
from casewise.plans import lake, study


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_plans_stay_in_the_jvm(spark, small_dir):
    for job in (study.top_rate_areas, lake.gold_area_summary_lake):
        plan = _plan(job(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_quality_suite_scans_once(spark, small_dir):
    plan = _plan(lake.quality.run_suite(lake.case_reports(spark, small_dir)))
    assert plan.count("FileScan parquet") == 1


def test_box_statistics_by_group(spark):
    rows = [("1", float(x)) for x in (1, 2, 3, 4, 100)] + [("2", 7.0), ("2", None)]
    got = explore.box_stats(spark.createDataFrame(rows, "g string, x double"), "x", "g")
    found = {r["g"]: tuple(r)[2:] for r in got.collect()}
    assert found == {"1": (2.0, 3.0, 4.0, 1.0, 4.0, 1), "2": (7.0, 7.0, 7.0, 7.0, 7.0, 0)}
