"""SQL (DuckDB dialect) stating what the position jobs return."""

_POSITIONS = """
c AS (SELECT DISTINCT group_id, topic, "partition", next_offset, committed_at FROM consumer_commits),
pos AS (SELECT group_id, topic, "partition", next_offset, committed_at FROM (
          SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                       ORDER BY committed_at DESC, next_offset DESC NULLS LAST) AS rn FROM c)
        WHERE rn = 1)
"""

CURRENT_POSITIONS_SQL = f"WITH {_POSITIONS} SELECT * FROM pos"

CONSUMER_LAG_SQL = f"""
WITH {_POSITIONS},
r AS (SELECT DISTINCT * FROM order_log UNION SELECT DISTINCT * FROM user_log),
gt AS (SELECT DISTINCT group_id, topic FROM consumer_commits),
gp AS (SELECT gt.group_id, gt.topic, unnest(range(t.partitions)) AS "partition"
       FROM gt JOIN topic_configs t USING (topic)),
b AS (SELECT gp.*, pos.next_offset FROM gp LEFT JOIN pos USING (group_id, topic, "partition")),
e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM r GROUP BY ALL)
SELECT b.group_id, b.topic, b."partition", b.next_offset, e.end_offset,
       (SELECT count(*) FROM r WHERE r.topic = b.topic AND r."partition" = b."partition"
          AND (b.next_offset IS NULL OR r."offset" >= b.next_offset)) AS lag
FROM b LEFT JOIN e USING (topic, "partition")
"""

CONSUMER_TIME_LAG_SQL = f"""
WITH {_POSITIONS},
r AS (SELECT DISTINCT * FROM order_log UNION SELECT DISTINCT * FROM user_log),
p AS (SELECT pos.* FROM pos WHERE (topic, "partition") IN (SELECT DISTINCT topic, "partition" FROM r)),
o AS (SELECT p.group_id, p.topic, p."partition",
             (SELECT min(r."timestamp") FROM r WHERE r.topic = p.topic AND r."partition" = p."partition"
                AND (p.next_offset IS NULL OR r."offset" >= p.next_offset)) AS oldest_unread FROM p)
SELECT group_id, topic, "partition", oldest_unread,
       floor((epoch_us(TIMESTAMPTZ '2025-03-31 00:00:00+00') - epoch_us(oldest_unread)) / 1000000)::BIGINT
         AS lag_seconds
FROM o
"""

UNREAD_RECORDS_SQL = f"""
WITH {_POSITIONS},
r AS (SELECT DISTINCT * FROM order_log),
gt AS (SELECT DISTINCT group_id, topic FROM consumer_commits)
SELECT gt.group_id, r.topic, r."partition", r."offset"
FROM r JOIN gt USING (topic)
LEFT JOIN pos ON pos.group_id = gt.group_id AND pos.topic = r.topic AND pos."partition" = r."partition"
WHERE pos.next_offset IS NULL OR r."offset" >= pos.next_offset
"""

COMMITTED_AFTER_READ_SQL = """
WITH r AS (SELECT DISTINCT * FROM order_log WHERE topic IN ('orders', 'orders-backfill')
             AND "timestamp" < TIMESTAMPTZ '2025-03-15 00:00:00+00'),
p AS (SELECT topic, unnest(range(partitions)) AS "partition" FROM topic_configs
      WHERE topic IN ('orders', 'orders-backfill')),
m AS (SELECT topic, "partition", max("offset") + 1 AS next_offset FROM r GROUP BY ALL)
SELECT 'billing' AS group_id, p.topic, p."partition", m.next_offset FROM p LEFT JOIN m USING (topic, "partition")
"""

RESET_TO_TIME_SQL = """
WITH r AS (SELECT DISTINCT * FROM order_log WHERE topic = 'orders'),
p AS (SELECT topic, unnest(range(partitions)) AS "partition" FROM topic_configs WHERE topic = 'orders'),
s AS (SELECT topic, "partition", min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2025-03-10 00:00:00+00')
             AS start, max("offset") + 1 AS "end" FROM r GROUP BY ALL)
SELECT 'billing' AS group_id, p.topic, p."partition", coalesce(s.start, s."end") AS next_offset
FROM p LEFT JOIN s USING (topic, "partition")
"""

GROUP_LAG_OVERVIEW_SQL = f"""
WITH lag AS ({CONSUMER_LAG_SQL})
SELECT group_id, topic, count(*) AS partitions, count(*) FILTER (WHERE next_offset IS NULL) AS unset,
       sum(lag) AS total_lag, arg_max("partition", (lag, -"partition")) AS worst_partition, max(lag) AS worst_lag
FROM lag GROUP BY ALL
"""
