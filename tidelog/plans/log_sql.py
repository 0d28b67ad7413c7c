"""SQL (DuckDB dialect, tables as views under their names) stating
what the archive jobs return. Tests run it next to the Spark jobs."""

# Records: an archive row per (topic, partition, offset); copies are equal rows.
_ORDER_RECORDS = "r AS (SELECT DISTINCT * FROM order_log)"
_USER_RECORDS = "r AS (SELECT DISTINCT * FROM user_log)"
_BOTH_RECORDS = "r AS (SELECT DISTINCT * FROM order_log UNION SELECT DISTINCT * FROM user_log)"
_COLS = 'key, value, topic, "partition", "offset", "timestamp", timestampType, headers'
_SIZE = "coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0)"

LAST_RECORD_PER_KEY_SQL = f"""
WITH {_USER_RECORDS},
l AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn
      FROM r WHERE key IS NOT NULL)
SELECT {_COLS} FROM l WHERE rn = 1 AND value IS NOT NULL
"""

COMPACTION_RATIO_SQL = f"""
WITH {_USER_RECORDS},
l AS (SELECT topic, "partition", key, value,
             row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn
      FROM r WHERE key IS NOT NULL),
k AS (SELECT topic, "partition", count(*) FILTER (WHERE value IS NOT NULL) AS kept,
             count(*) FILTER (WHERE value IS NULL) AS deletes FROM l WHERE rn = 1 GROUP BY ALL),
t AS (SELECT topic, "partition", count(*) AS records, count(*) FILTER (WHERE key IS NULL) AS null_keys
      FROM r GROUP BY ALL)
SELECT t.topic, t."partition", records, coalesce(kept, 0) AS kept, coalesce(kept, 0) / records AS ratio,
       null_keys, coalesce(deletes, 0) AS deletes
FROM t LEFT JOIN k USING (topic, "partition")
"""

RECORDS_NEWER_THAN_A_DAY_SQL = f"""
WITH {_ORDER_RECORDS}
SELECT {_COLS} FROM r
WHERE "timestamp" >= TIMESTAMPTZ '2025-03-31 00:00:00+00' - INTERVAL 86400000 MILLISECOND
"""

NEWEST_WITHIN_BYTES_SQL = f"""
WITH {_ORDER_RECORDS},
s AS (SELECT *, {_SIZE} AS size FROM r),
w AS (SELECT *, sum(size) OVER (PARTITION BY topic, "partition" ORDER BY "offset" DESC
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM s)
SELECT {_COLS}, size FROM w WHERE run <= 200000
"""

_RETENTION = f"""
{_BOTH_RECORDS},
c AS (SELECT topic, list_contains(list_transform(string_split(cleanup_policy, ','), lambda x: trim(x)), 'delete') AS del,
             retention_ms, retention_bytes FROM topic_configs),
j AS (SELECT r.*, coalesce(c.del, false) AS del, c.retention_ms, c.retention_bytes,
             NOT coalesce(c.del, false) OR c.retention_ms = -1
             OR r."timestamp" >= TIMESTAMPTZ '2025-03-31 00:00:00+00' - to_milliseconds(c.retention_ms) AS time_ok
      FROM r LEFT JOIN c USING (topic)),
s AS (SELECT *, sum(CASE WHEN time_ok THEN {_SIZE} ELSE 0 END)
                  OVER (PARTITION BY topic, "partition" ORDER BY "offset" DESC
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS newest FROM j),
m AS (SELECT *, time_ok AND (NOT del OR retention_bytes = -1 OR newest <= retention_bytes) AS kept FROM s)
"""

RETAINED_RECORDS_SQL = f"""
WITH {_RETENTION}
SELECT {_COLS} FROM m WHERE kept
"""

RETENTION_PREVIEW_SQL = f"""
WITH {_RETENTION}
SELECT topic, "partition", count(*) AS records, count(*) FILTER (WHERE NOT kept) AS deleted,
       sum({_SIZE}) AS bytes, coalesce(sum({_SIZE}) FILTER (WHERE NOT kept), 0) AS deleted_bytes,
       min("offset") FILTER (WHERE kept) AS first_kept_offset
FROM m GROUP BY ALL
"""

COMPACTED_TOPICS_SQL = f"""
WITH {_BOTH_RECORDS},
c AS (SELECT topic FROM topic_configs
      WHERE list_contains(list_transform(string_split(cleanup_policy, ','), lambda x: trim(x)), 'compact')),
l AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn
      FROM r WHERE key IS NOT NULL AND topic IN (SELECT topic FROM c))
SELECT {_COLS} FROM l WHERE rn = 1 AND value IS NOT NULL
"""

DISTINCT_RECORDS_SQL = f"""
WITH {_BOTH_RECORDS} SELECT {_COLS} FROM r
"""

SUBSCRIBED_RECORDS_SQL = f"""
WITH {_BOTH_RECORDS} SELECT {_COLS} FROM r WHERE topic IN ('orders', 'users')
"""

REDELIVERED_VALUES_SQL = f"""
WITH {_ORDER_RECORDS}
SELECT topic, value, count(*) AS copies,
       arg_min("partition", ("partition", "offset")) AS first_partition,
       arg_min("offset", ("partition", "offset")) AS first_offset,
       arg_max("partition", ("partition", "offset")) AS last_partition,
       arg_max("offset", ("partition", "offset")) AS last_offset,
       count(DISTINCT "partition") AS partitions
FROM r WHERE value IS NOT NULL GROUP BY topic, value HAVING count(*) >= 2
"""

OFFSET_GAPS_SQL = f"""
WITH {_BOTH_RECORDS},
o AS (SELECT DISTINCT topic, "partition", "offset" FROM r),
p AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM o)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM p WHERE "offset" > prev + 1
"""

LATE_RECORDS_SQL = f"""
WITH {_ORDER_RECORDS},
p AS (SELECT topic, "partition", "offset", "timestamp",
             max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM r)
SELECT topic, "partition", "offset", "timestamp",
       floor((epoch_us(prev) - epoch_us("timestamp")) / 1000)::BIGINT AS behind_ms
FROM p WHERE "timestamp" < prev
"""

PARTITION_SUMMARY_SQL = f"""
WITH {_BOTH_RECORDS}
SELECT topic, "partition", count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset,
       min("timestamp") AS first_time, max("timestamp") AS last_time, sum({_SIZE}) AS bytes,
       count(*) FILTER (WHERE key IS NULL) AS null_keys, count(*) FILTER (WHERE value IS NULL) AS null_values
FROM r GROUP BY ALL
"""

PARTITION_BALANCE_SQL = f"""
WITH {_ORDER_RECORDS},
p AS (SELECT c.topic, unnest(range(c.partitions)) AS "partition", c.partitions FROM topic_configs c
      WHERE c.topic IN (SELECT DISTINCT topic FROM r)),
n AS (SELECT topic, "partition", count(*) AS n FROM r GROUP BY ALL),
j AS (SELECT p.topic, p."partition", p.partitions, coalesce(n.n, 0) AS records
      FROM p LEFT JOIN n ON p.topic = n.topic AND p."partition" = n."partition")
SELECT topic, "partition", records, records / sum(records) OVER (PARTITION BY topic) AS share,
       records / (sum(records) OVER (PARTITION BY topic) / partitions) AS skew
FROM j
"""

TOP_KEYS_SQL = f"""
WITH {_ORDER_RECORDS},
t AS (SELECT topic, count(*) AS total FROM r GROUP BY topic),
k AS (SELECT topic, key, count(*) AS records FROM r WHERE key IS NOT NULL GROUP BY ALL),
rk AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, key ASC) AS rank FROM k)
SELECT rk.topic, rank, key, records, records / total AS share FROM rk JOIN t USING (topic) WHERE rank <= 20
"""

HEADER_KEYS_SQL = f"""
WITH {_BOTH_RECORDS},
e AS (SELECT topic, "partition", "offset", unnest(headers) AS h FROM r),
pr AS (SELECT topic, "partition", "offset", h.key AS header_key, count(*) AS n,
              count(*) FILTER (WHERE h.value IS NULL) AS nulls FROM e GROUP BY ALL)
SELECT topic, header_key, count(*) AS records, sum(n) AS occurrences, count(*) FILTER (WHERE n > 1) AS repeated,
       sum(nulls) AS null_values
FROM pr GROUP BY ALL
"""

REPLAY_RANGE_SQL = f"""
WITH {_ORDER_RECORDS},
o AS (SELECT * FROM r WHERE topic = 'orders'),
s AS (SELECT topic, "partition", min("offset") + 100 AS start FROM o GROUP BY ALL),
x AS (SELECT o.* FROM o JOIN s USING (topic, "partition") WHERE "offset" >= start AND "offset" < start + 1000)
SELECT {_COLS}, row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS seq FROM x
"""

REPLAY_FROM_TIME_SQL = f"""
WITH {_ORDER_RECORDS},
o AS (SELECT * FROM r WHERE topic = 'orders'),
s AS (SELECT topic, "partition", min("offset") AS start FROM o
      WHERE "timestamp" >= TIMESTAMPTZ '2025-03-20 00:00:00+00' GROUP BY ALL)
SELECT topic, "partition", "offset", "timestamp", value FROM o JOIN s USING (topic, "partition")
WHERE "offset" >= start
"""

SEQUENCE_APPEND_SQL = f"""
WITH {_ORDER_RECORDS},
e AS (SELECT topic, "partition", max("offset") AS mx FROM r
      WHERE "timestamp" < TIMESTAMPTZ '2025-03-20 00:00:00+00' GROUP BY ALL),
n AS (SELECT topic, "partition", "offset" AS old_offset,
             row_number() OVER (PARTITION BY topic, "partition" ORDER BY "timestamp", "offset") AS k
      FROM r WHERE "timestamp" >= TIMESTAMPTZ '2025-03-20 00:00:00+00')
SELECT n.topic, n."partition", old_offset, coalesce(mx + 1, 0) + k - 1 AS "offset"
FROM n LEFT JOIN e USING (topic, "partition")
"""

KEYLESS_SPREAD_SQL = f"""
WITH {_ORDER_RECORDS},
n AS (SELECT topic, "partition", "offset",
             row_number() OVER (ORDER BY "timestamp", topic, "partition", "offset") - 1 AS row_id
      FROM r WHERE key IS NULL)
SELECT topic, "partition", "offset", row_id, (row_id % 6)::INTEGER AS target FROM n
"""

THROUGHPUT_PER_MINUTE_SQL = f"""
WITH {_BOTH_RECORDS}
SELECT topic, make_timestamptz(epoch_us("timestamp") - epoch_us("timestamp") % 60000000) AS minute,
       count(*) AS records, sum({_SIZE}) AS bytes
FROM r GROUP BY ALL
"""

PUBLISHED_COPY_SQL = f"""
WITH {_ORDER_RECORDS}
SELECT key, value, 'orders-copy' AS topic, "partition",
       row_number() OVER (PARTITION BY "partition" ORDER BY "offset") - 1 AS "offset",
       "timestamp", 0 AS timestampType, headers
FROM r WHERE topic = 'orders'
"""
