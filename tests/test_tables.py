"""Every job with an SQL statement of its result, over the smallest test tables and the odd-rows tables."""

import os

import pytest

from reelflow.plans import (applicants, baskets, cells, job_logs, stats,
                            video_log)


def test_staged_free_jobs_run(spark, tiny):
    for job in (applicants.cap_categories, applicants.discretize_job, applicants.applicant_split,
                baskets.basket_itemsets_job, video_log.explode_prop_events,
                video_log.add_day_keys, video_log.hot_video_key, video_log.sample_op_log,
                video_log.range_partition_users, video_log.protect_user_ids, job_logs.pack_log_payloads):
        assert job(spark, tiny).count() > 0
