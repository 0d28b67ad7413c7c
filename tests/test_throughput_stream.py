"""The throughput stream counts each record once and shuffles no messages."""

from datetime import datetime, timezone

from tidelog.schemas import ENVELOPE
from tidelog.streaming import jobs


def test_copies_are_dropped_without_their_messages(spark, tmp_path, monkeypatch):
    # Made-up records of one minute; the second run repeats one and brings a new one.
    source, checkpoint, out = (str(tmp_path / n) for n in ("source", "checkpoint", "out"))
    at = datetime(2025, 3, 1, 10, 0, 30, tzinfo=timezone.utc)
    first = [(b"key", b"value", "t", 0, 1, at, 0, [("h", b"x")]), (None, None, "t", 0, 2, at, 0, None)]
    later = [first[0], (None, b"late", "t", 1, 1, at, 0, [])]
    compared, unique_records = [], jobs.unique_records
    monkeypatch.setattr(jobs, "unique_records", lambda stream: compared.append(stream.columns) or unique_records(stream))
    for rows in (first, later):
        spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(source)
        jobs.throughput_stream(spark, source, checkpoint, out)
    assert [tuple(r) for r in jobs.throughput_table(spark, out).select("topic", "records", "bytes").collect()] == [("t", 3, 12)]
    assert all(not {"key", "value", "headers"} & set(columns) for columns in compared) and len(compared) == 2
