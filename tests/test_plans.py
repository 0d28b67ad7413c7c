"""Physical-plan properties the jobs rely on at scale."""

from tidelog.plans import log_jobs, order_jobs, user_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_order_decoding_stays_in_the_jvm(spark, sf001):
    plan = _plan(order_jobs.product_units_sold_job(spark, sf001))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_avro_decoding_uses_arrow_batches(spark, sf001):
    plan = _plan(user_jobs.registry_decode_job(spark, sf001))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_time_filter_reaches_the_scan(spark, sf001):
    plan = _plan(log_jobs.retain_by_age_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan


def test_unneeded_columns_are_not_read(spark, sf001):
    plan = _plan(log_jobs.late_records_job(spark, sf001))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,timestamp:timestamp>" in plan
    assert "SortAggregate" not in plan


def test_partition_windows_are_split_by_offset_range(spark, sf001):
    plan = _plan(log_jobs.retention_preview_job(spark, sf001))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("_run_bucket" in w or "_run_total" in w for w in windows)


def test_topic_lookups_are_broadcast(spark, sf001):
    # Joins on a topic or partition go to broadcast lookups, never a shuffle on those few keys.
    for df in (log_jobs.partition_by_key_crc32_job(spark, sf001), log_jobs.replay_from_time_job(spark, sf001),
               log_jobs.sequence_append_job(spark, sf001)):
        plan = _plan(df)
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_reports_do_not_shuffle_message_values(spark, sf001):
    for job in (log_jobs.message_report_job, log_jobs.headers_to_map_job, log_jobs.header_key_usage_job,
                log_jobs.topic_partition_summary_job, log_jobs.retention_preview_job,
                log_jobs.message_size_quantiles_job):
        shuffles = [line for line in _plan(job(spark, sf001)).splitlines() if "Exchange hashpartitioning" in line]
        assert shuffles and not any(" value#" in line or "(value#" in line for line in shuffles)


def test_replay_selects_before_it_drops_copies(spark, sf001):
    # Plans read from the result down to the scan: the range join comes below the shuffle of whole messages.
    plan = _plan(log_jobs.replay_from_time_job(spark, sf001))
    assert plan.index("value#") < plan.index("BroadcastHashJoin")
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")
