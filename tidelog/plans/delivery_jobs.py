"""Jobs over what producers sent, how consumers took turns, and which schemas were used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..functions.registry import frame_schema_id
from ..operators import deliveries
from ..operators.running import running, time_bucket
from ..schemas import RECORD_ID
from ..session import apply_defaults, new_work_dir
from ..sources.tables import load, write_and_read, write_table

DELIVERY_AUDIT_SQL = """
WITH s AS (SELECT DISTINCT * FROM order_sends WHERE producer_id IS NOT NULL AND sequence IS NOT NULL),
r AS (SELECT DISTINCT topic, "partition", "offset", true AS held FROM order_log),
a AS (SELECT producer_id, sequence, count(*) AS attempts,
             count(DISTINCT CASE WHEN held THEN (topic, "partition", "offset") END) AS copies, bool_or(error IS NULL) AS acknowledged
      FROM s LEFT JOIN r USING (topic, "partition", "offset") GROUP BY ALL)
SELECT *, CASE WHEN copies > 1 THEN 'duplicated' WHEN copies = 1 AND acknowledged THEN 'delivered' WHEN copies = 1 THEN 'unconfirmed'
               WHEN acknowledged THEN 'lost' ELSE 'failed' END AS status FROM a
"""

RECORDS_WITHOUT_RETRIES_SQL = """
WITH r AS (SELECT DISTINCT * FROM order_log),
s AS (SELECT topic, "partition", "offset", arg_min((producer_id, sequence), send_id) AS m FROM order_sends GROUP BY ALL),
j AS (SELECT r.*, m[1] AS producer_id, m[2] AS sequence FROM r LEFT JOIN s USING (topic, "partition", "offset")),
n AS (SELECT *, row_number() OVER (PARTITION BY producer_id, sequence ORDER BY topic, "partition", "offset") AS n FROM j)
SELECT * EXCLUDE (n) FROM n WHERE n = 1 OR producer_id IS NULL OR sequence IS NULL
"""

SCHEMA_TIMELINE_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", substr(hex(value), 1, 10) AS frame FROM user_log),
u AS (SELECT s.schema_id, count(frame) AS records, min((r."timestamp", topic, "partition", "offset")) FILTER (frame IS NOT NULL) AS a,
             max((r."timestamp", topic, "partition", "offset")) FILTER (frame IS NOT NULL) AS b
      FROM schema_registry s LEFT JOIN r ON frame = printf('00%08X', s.schema_id) GROUP BY ALL)
SELECT subject, version, schema_id, records, a[1] AS first_time, a[2] AS first_topic, a[3] AS first_partition, a[4] AS first_offset,
       b[1] AS last_time, b[2] AS last_topic, b[3] AS last_partition, b[4] AS last_offset
FROM schema_registry JOIN u USING (schema_id)
"""

REBALANCE_GAPS_SQL = """
WITH c AS (SELECT DISTINCT * FROM consumer_commits),
n AS (SELECT group_id, topic, "partition", committed_at AS gap_start, member_id AS from_member,
             lead(committed_at) OVER w AS gap_end, lead(member_id) OVER w AS to_member
      FROM c WINDOW w AS (PARTITION BY group_id, topic, "partition"
                          ORDER BY committed_at, next_offset NULLS FIRST, member_id NULLS FIRST)),
g AS (SELECT * FROM n WHERE gap_start != gap_end AND from_member != to_member),
r AS (SELECT topic, "partition", "offset", any_value("timestamp") AS t
      FROM (SELECT * FROM order_log UNION ALL SELECT * FROM user_log) GROUP BY ALL)
SELECT g.group_id, g.topic, g."partition", gap_start, gap_end, from_member, to_member, count(t) AS arrived
FROM g LEFT JOIN r ON r.topic = g.topic AND r."partition" = g."partition" AND t >= gap_start AND t < gap_end GROUP BY ALL
"""


def delivery_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every sent message against the archive; lost and failed ones are also written to a report."""
    apply_defaults(spark)
    work = new_work_dir(spark, "delivery-audit")
    audit = deliveries.delivery_audit(load(spark, data_dir, "order_sends"), load(spark, data_dir, "order_log"))
    audit = write_and_read(audit, f"{work}/messages")
    write_table(audit.where(F.col("status").isin("lost", "failed")), f"{work}/undelivered")
    return audit


def producer_retry_dedupe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order archive without the records that retries wrote again."""
    apply_defaults(spark)
    kept = deliveries.without_retries(load(spark, data_dir, "order_log"), load(spark, data_dir, "order_sends"))
    return write_and_read(kept, new_work_dir(spark, "orders-without-retries"))


def schema_evolution_timeline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last record written with each registered schema; only frame ids and positions are shuffled."""
    apply_defaults(spark)
    rows = load(spark, data_dir, "user_log").select(*RECORD_ID, "timestamp", frame_schema_id(F.col("value")).alias("schema_id"))
    at = F.struct("timestamp", *RECORD_ID)
    used = rows.where("schema_id is not null").distinct().groupBy("schema_id").agg(
        F.count("*").alias("records"), F.min(at).alias("a"), F.max(at).alias("b"))
    ends = [F.col(f"{s}.{c}").alias(f"{name}_{'time' if c == 'timestamp' else c}")
            for s, name in (("a", "first"), ("b", "last")) for c in ("timestamp", *RECORD_ID)]
    return load(spark, data_dir, "schema_registry").join(used, "schema_id", "left").select(
        "subject", "version", "schema_id", F.coalesce("records", F.lit(0)).alias("records"), *ends)


def consumer_group_rebalance_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time between a member's last commit of a partition and another member's
    next, with the records that arrived meanwhile.

    Arrivals are differences of one running count per partition, so no record
    is joined with the gaps that it lies in.
    """
    apply_defaults(spark)
    place, gap = ["topic", "partition"], ["group_id", "gap_start", "gap_end", "from_member", "to_member"]
    turns = Window.partitionBy("group_id", *place).orderBy("committed_at", "next_offset", "member_id")
    gaps = load(spark, data_dir, "consumer_commits").distinct().select(
        "group_id", *place, F.col("committed_at").alias("gap_start"), F.lead("committed_at").over(turns).alias("gap_end"),
        F.col("member_id").alias("from_member"), F.lead("member_id").over(turns).alias("to_member")) \
        .where("gap_start != gap_end and from_member != to_member")
    ends = gaps.select(*place, F.struct(*gap).alias("gap"), F.explode(F.array(
        F.struct(F.col("gap_start").alias("timestamp"), F.lit(-1).alias("sign")),
        F.struct(F.col("gap_end").alias("timestamp"), F.lit(1).alias("sign")))).alias("e")) \
        .select(*place, "gap", "e.timestamp", "e.sign", F.lit(0).alias("arrival"))
    logs = load(spark, data_dir, "order_log").select(*RECORD_ID, "timestamp").unionByName(
        load(spark, data_dir, "user_log").select(*RECORD_ID, "timestamp")).distinct()
    events = ends.unionByName(logs.select(*place, "timestamp", F.lit(1).alias("arrival")), allowMissingColumns=True)
    # At one time, ends of gaps come before arrivals: a gap holds its start but not its end.
    counted = running(events, place, time_bucket(), ["timestamp", "arrival"], F.col("arrival"), "sum", "before")
    return counted.where("gap is not null").groupBy(*place, "gap").agg(F.sum(F.col("sign") * F.col("before")).alias("arrived")) \
        .select("gap.group_id", *place, *[f"gap.{c}" for c in gap[1:]], F.col("arrived").cast("long").alias("arrived"))
