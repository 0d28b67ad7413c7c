"""Consumer groups go on where their last run stopped."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tidelog.plans import order_jobs, user_jobs
from tidelog.schemas import RECORD_ID

JOBS = {"users": (user_jobs.user_consume_job, "user_log", "profile-cache", {"mode": "quarantine"}),
        "orders": (order_jobs.order_topic_consume_job, "order_log", "billing", {})}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_each_record_is_read_once(spark, sf001, tmp_path, name):
    job, log, group, options = JOBS[name]
    data, saved = tmp_path / "data", str(tmp_path / "commits")
    data.mkdir()
    for table in os.listdir(sf001):
        if os.path.isfile(os.path.join(sf001, table)):
            shutil.copyfile(os.path.join(sf001, table), data / table)  # contents only: the source may be read-only
    options = options | {"commits_path": saved}
    first = job(spark, str(data), **options).count()
    assert first > 0 and job(spark, str(data), **options).count() == 0
    rows = spark.read.parquet(f"{sf001}/{log}.parquet").where(F.col("topic") == name)
    last = {r["partition"]: r["top"] for r in rows.groupBy("partition").agg(F.max("offset").alias("top")).collect()}
    positions = {(r["topic"], r["partition"]): r["next_offset"] for r in
                 spark.read.parquet(saved).where(F.col("group_id") == group).orderBy("committed_at").collect()}
    # A caught-up partition keeps its position, and deletions at its end count as read.
    assert all(positions[name, p] == top + 1 for p, top in last.items())
    new = rows.where("value is not null").limit(1).withColumn("offset", F.lit(10 ** 9).cast("long"))
    tombstone = new.withColumns({"offset": F.lit(10 ** 9 + 1).cast("long"), "value": F.lit(None).cast("binary")})
    grown = spark.read.parquet(f"{sf001}/{log}.parquet").unionByName(new).unionByName(tombstone)
    grown.write.parquet(str(data / "grown.parquet"))
    (data / f"{log}.parquet").rename(data / "before.parquet")
    (data / "grown.parquet").rename(data / f"{log}.parquet")
    offsets = {r["offset"] for r in job(spark, str(data), **options).select(*RECORD_ID).collect()}
    assert offsets == ({10 ** 9} if name == "users" else {10 ** 9, 10 ** 9 + 1})
    assert job(spark, str(data), **options).count() == 0


def test_undecodable_frames_stop_the_job_by_default(spark, sf001):
    with pytest.raises(Exception, match="undecodable frame"):
        user_jobs.user_consume_job(spark, sf001)
