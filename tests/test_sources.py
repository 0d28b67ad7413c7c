"""Sources and sinks: topic options, archive publishing, file logs, fail modes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidelog.operators import orders, users
from tidelog.schemas import ENVELOPE
from tidelog.sources import topics

T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def test_kafka_read_options():
    opts = topics.kafka_read_options("broker:9092", ["orders", "users"])
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "orders,users",
                    "startingOffsets": "earliest", "includeHeaders": "true", "failOnDataLoss": "true"}


def test_publish_appends_after_existing_offsets(spark, tmp_path):
    # Made-up records for two partitions of a test topic.
    rows = [(b"k", b"v%d" % i, "t", i % 2, 100 + i, T0, 1, None) for i in range(5)]
    env = spark.createDataFrame(rows, ENVELOPE)
    path = str(tmp_path / "archive")
    first = topics.publish_to_archive(env, path)
    assert sorted((r.partition, r.offset, r.timestampType) for r in first.collect()) == \
        [(0, 0, 0), (0, 1, 0), (0, 2, 0), (1, 0, 0), (1, 1, 0)]
    second = topics.publish_to_archive(env, path)
    assert sorted((r.partition, r.offset) for r in second.collect()) == [(0, 3), (0, 4), (0, 5), (1, 2), (1, 3)]
    assert spark.read.parquet(path).count() == 10


def test_fail_modes_abort(spark):
    rows = [(None, b"not json", "t", 0, 1, T0, 0, None)]
    recs = spark.createDataFrame(rows, ENVELOPE)
    assert orders.order_json_decode(recs).first().rejected
    with pytest.raises(Exception, match="undecodable order"):
        orders.order_json_decode(recs, on_error="fail").collect()
    with pytest.raises(Exception, match="undecodable frame"):
        users.registry_decode(recs, spark.createDataFrame([(1, '{"type":"record","name":"U","fields":[]}')], "schema_id int, schema_json string"),
                              "fail").collect()


def test_report_stream_resumes_without_repeats(spark, tmp_path):
    from tidelog.streaming import jobs
    # Made-up archive files arriving in two runs; the second repeats a record.
    src, ckpt, out = str(tmp_path / "src"), str(tmp_path / "ckpt"), str(tmp_path / "out")
    first = [(b"k", b"v", "orders", 1, 6, T0, 0, [("h", b"x")]), (None, b"v", "orders", 0, 4, T0, 0, None)]
    second = [(b"k", b"v", "orders", 1, 6, T0, 0, [("h", b"x")]), (None, b"w", "orders", 0, 5, T0, 0, [])]
    spark.createDataFrame(first, ENVELOPE).write.mode("append").parquet(src)
    jobs.report_stream(spark, src, ckpt, out)
    spark.createDataFrame(second, ENVELOPE).write.mode("append").parquet(src)
    jobs.report_stream(spark, src, ckpt, out)
    got = sorted((r.report, r.header_text) for r in jobs.read_output(spark, out, ["report", "header_text"]).collect())
    assert got == [("orders[0]@4", "[]"), ("orders[0]@5", "[]"), ("orders[1]@6", '[h="x"]')]
