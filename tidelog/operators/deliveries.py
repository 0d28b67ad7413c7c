"""What became of the messages that producers sent, and their retries."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..schemas import ENVELOPE_COLUMNS, RECORD_ID

MESSAGE = ["producer_id", "sequence"]


def delivery_audit(sends: DataFrame, positions: DataFrame) -> DataFrame:
    """One row per message (producer_id, sequence) that producers tried to send.

    `positions` are the (topic, partition, offset) that the archive holds.
    copies counts the distinct positions of a message's attempts found there;
    status says what that and the acknowledgements mean. Attempts without a
    producer or sequence are left out.
    """
    attempts = sends.where(F.col("producer_id").isNotNull() & F.col("sequence").isNotNull()) \
        .select("send_id", *MESSAGE, *RECORD_ID, F.col("error").isNull().alias("_ok")).distinct()
    held = positions.select(*RECORD_ID).distinct().withColumn("_held", F.lit(True))
    found = attempts.join(held, RECORD_ID, "left")
    place = F.when(F.col("_held"), F.struct(*RECORD_ID))
    audit = found.groupBy(*MESSAGE).agg(F.count("*").alias("attempts"), F.size(F.collect_set(place)).cast("long").alias("copies"),
                                        F.max("_ok").alias("acknowledged"))
    ok, copies = F.col("acknowledged"), F.col("copies")
    return audit.withColumn("status", F.when(copies > 1, "duplicated").when(copies == 1, F.when(ok, "delivered").otherwise("unconfirmed"))
                            .otherwise(F.when(ok, "lost").otherwise("failed")))


def without_retries(archive: DataFrame, sends: DataFrame) -> DataFrame:
    """The archive's records, each message of a producer once, with producer_id and sequence.

    A record belongs to the attempt (smallest send_id) that names its
    position. Of the records of one message the smallest (topic, partition,
    offset) stays; records of unknown messages all stay. Which records stay is
    settled on positions alone, before any value is moved.
    """
    named = sends.where(F.col("partition").isNotNull() & F.col("offset").isNotNull()) \
        .groupBy(*RECORD_ID).agg(F.min(F.struct("send_id", *MESSAGE)).alias("_by")).select(*RECORD_ID, "_by.producer_id", "_by.sequence")
    known = named.where(F.col("producer_id").isNotNull() & F.col("sequence").isNotNull())
    held = archive.select(*RECORD_ID).distinct().join(known, RECORD_ID)
    first = held.groupBy(*MESSAGE).agg(F.min(F.struct(*RECORD_ID)).alias("_first"))
    retries = held.join(first, MESSAGE).where(F.struct(*RECORD_ID) != F.col("_first")).select(*RECORD_ID)
    return archive.select(*ENVELOPE_COLUMNS).join(retries, RECORD_ID, "left_anti").distinct() \
        .join(named, RECORD_ID, "left").select(*ENVELOPE_COLUMNS, *MESSAGE)
