"""Physical plan shape: pushdown, broadcast, no cartesian products, no row-at-a-time Python."""

import pytest

from reelflow.plans import applicants, cells, daily_jobs, video_log


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cell_scan_pushes_filters_and_prunes_columns(spark, tiny):
    text = plan(cells.cell_range_scan(spark, tiny))
    assert "PushedFilters: [IsNotNull(row_key), IsNotNull(family), IsNotNull(qualifier), GreaterThanOrEqual(row_key" in text
    assert "ReadSchema: struct<row_key:string,family:string,qualifier:string,cell_value:binary,cell_ts:timestamp>" in text


def test_day_filter_reaches_the_scan(spark, tiny):
    text = plan(daily_jobs.log_for_day(spark, tiny, "2026-10-12").select("event_uid"))
    assert "PushedFilters: [IsNotNull(log_day), EqualTo(log_day,2026-10-12)]" in text
    assert "ReadSchema: struct<event_uid:string,log_day:string>" in text


def test_lookup_broadcasts_after_size_check(spark, tiny):
    assert "BroadcastHashJoin" in plan(daily_jobs.video_stat_lookup_job(spark, tiny, "2026-10-12"))


@pytest.mark.parametrize("job", [
                                 video_log.video_area_join,
                                 video_log.daily_video_report, daily_jobs.hot_key_join_job,
                                 daily_jobs.salted_join_job, applicants.correlation_job])
def test_no_cartesian_product_or_row_python(spark, tiny, job):
    text = plan(job(spark, tiny))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text
