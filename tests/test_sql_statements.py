"""Each job against SQL over the same tables that states its result."""

import pytest

from tests.compare import assert_same, duck, rows_of
from tidelog.plans import delivery_jobs, log_jobs, log_sql, order_jobs, order_sql, position_jobs, position_sql

CASES = {
    "compact_latest": (log_jobs.compact_latest_job, log_sql.LAST_RECORD_PER_KEY_SQL),
    "compaction_ratio": (log_jobs.compaction_ratio_job, log_sql.COMPACTION_RATIO_SQL),
    "retain_by_age": (log_jobs.retain_by_age_job, log_sql.RECORDS_NEWER_THAN_A_DAY_SQL),
    "retain_by_bytes": (log_jobs.retain_by_bytes_job, log_sql.NEWEST_WITHIN_BYTES_SQL),
    "retention_preview": (log_jobs.retention_preview_job, log_sql.RETENTION_PREVIEW_SQL),
    "log_retention_job": (log_jobs.log_retention_job, log_sql.RETAINED_RECORDS_SQL),
    "log_compaction_job": (log_jobs.log_compaction_job, log_sql.COMPACTED_TOPICS_SQL),
    "compacted_table_merge": (log_jobs.compacted_table_merge_job, log_sql.LAST_RECORD_PER_KEY_SQL),
    "archive_dedupe": (log_jobs.archive_dedupe_job, log_sql.DISTINCT_RECORDS_SQL),
    "topic_subscribe": (log_jobs.topic_subscribe_job, log_sql.SUBSCRIBED_RECORDS_SQL),
    "redelivery_report": (log_jobs.redelivery_report_job, log_sql.REDELIVERED_VALUES_SQL),
    "offset_gap_report": (log_jobs.offset_gap_report_job, log_sql.OFFSET_GAPS_SQL),
    "late_records": (log_jobs.late_records_job, log_sql.LATE_RECORDS_SQL),
    "topic_partition_summary": (log_jobs.topic_partition_summary_job, log_sql.PARTITION_SUMMARY_SQL),
    "partition_balance": (log_jobs.partition_balance_job, log_sql.PARTITION_BALANCE_SQL),
    "hot_keys_top": (log_jobs.hot_keys_top_job, log_sql.TOP_KEYS_SQL),
    "header_key_usage": (log_jobs.header_key_usage_job, log_sql.HEADER_KEYS_SQL),
    "replay": (log_jobs.replay_job, log_sql.REPLAY_RANGE_SQL),
    "replay_from_time": (log_jobs.replay_from_time_job, log_sql.REPLAY_FROM_TIME_SQL),
    "sequence_append": (log_jobs.sequence_append_job, log_sql.SEQUENCE_APPEND_SQL),
    "partition_keyless": (log_jobs.partition_keyless_job, log_sql.KEYLESS_SPREAD_SQL),
    "topic_throughput_batch": (log_jobs.topic_throughput_job, log_sql.THROUGHPUT_PER_MINUTE_SQL),
    "topic_publish": (log_jobs.topic_publish_job, log_sql.PUBLISHED_COPY_SQL),
    "current_positions": (position_jobs.current_positions_job, position_sql.CURRENT_POSITIONS_SQL),
    "positions_merge": (position_jobs.positions_merge_job, position_sql.CURRENT_POSITIONS_SQL),
    "consumer_lag": (position_jobs.consumer_lag_job, position_sql.CONSUMER_LAG_SQL),
    "consumer_time_lag": (position_jobs.consumer_time_lag_job, position_sql.CONSUMER_TIME_LAG_SQL),
    "resume_from_positions": (position_jobs.resume_from_positions_job, position_sql.UNREAD_RECORDS_SQL),
    "commit_positions": (position_jobs.commit_positions_job, position_sql.COMMITTED_AFTER_READ_SQL),
    "positions_reset_to_time": (position_jobs.positions_reset_to_time_job, position_sql.RESET_TO_TIME_SQL),
    "order_assemble": (order_jobs.order_assemble_job, order_sql.ASSEMBLED_ORDERS_SQL),
    "delivery_audit_job": (delivery_jobs.delivery_audit_job, delivery_jobs.DELIVERY_AUDIT_SQL),
    "producer_retry_dedupe": (delivery_jobs.producer_retry_dedupe_job, delivery_jobs.RECORDS_WITHOUT_RETRIES_SQL),
    "schema_evolution_timeline": (delivery_jobs.schema_evolution_timeline_job, delivery_jobs.SCHEMA_TIMELINE_SQL),
    "consumer_group_rebalance_gaps": (delivery_jobs.consumer_group_rebalance_gaps_job, delivery_jobs.REBALANCE_GAPS_SQL),
    "group_lag_overview": (position_jobs.group_lag_overview_job, position_sql.GROUP_LAG_OVERVIEW_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(rows_of(job(spark, sf001)), duck(sf001, sql), name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd, name):
    job, sql = CASES[name]
    assert_same(rows_of(job(spark, odd)), duck(odd, sql), name)
