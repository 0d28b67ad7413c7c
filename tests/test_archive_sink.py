"""The archive sink's table, partitioned by topic and day."""

import glob

from pyspark.sql import functions as F

from tidelog.schemas import ENVELOPE
from tidelog.streaming.jobs import archive_sink_stream, read_output


def test_a_batch_writes_one_file_for_each_topic_and_day(spark, tmp_path):
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    made_up = {
        "topic": F.concat(F.lit("t"), F.col("id") % 2), "offset": F.col("id"), "partition": F.lit(0),
        "timestamp": F.timestamp_seconds(F.col("id") % 10 * 86400), "timestampType": F.lit(0),
        "value": F.encode(F.col("id").cast("string"), "UTF-8")}
    rows = spark.range(2000).select(*[made_up.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in ENVELOPE])
    rows.coalesce(1).write.parquet(source)
    archive_sink_stream(spark, source, str(tmp_path / "checkpoint"), out)
    assert len(glob.glob(f"{out}/batch_id=0/by_topic=*/by_day=*/*.parquet")) == 10
    assert read_output(spark, out, ["offset"]).distinct().count() == read_output(spark, out, ["offset"]).count() == 2000
