"""tidelog: message-log data work on Spark.

Operators shape, encode, key, partition, replay, compact and expire message-log
records (topic archives, JSON-lines file logs, consumer commit logs) using the
DataFrame API, so the same code serves batch archives and Structured Streaming.
"""

__all__ = ["schemas", "session"]
