"""Properties: codec round trips, idempotence, completeness, partition independence."""

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tests.compare import rows_of
from tidelog.functions.registry import decode_with_schema, encode_user_body
from tidelog.operators import log_ops, positions
from tidelog.schemas import ENVELOPE_COLUMNS, USER_AVRO_FIELDS
from tidelog.sources.tables import load, load_records

texts = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)
longs = st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(texts, longs, texts), min_size=1, max_size=30))
def test_avro_round_trip(spark, users):
    # Generated users, made up for the property.
    df = spark.createDataFrame(users, "name string, favorite_number long, favorite_color string")
    enc = df.select(encode_user_body(F.col("name"), F.col("favorite_number"), F.col("favorite_color")).alias("b"))
    dec = decode_with_schema(enc, F.col("b"), USER_AVRO_FIELDS)
    got = sorted((r.name, r.favorite_number, r.favorite_color) for r in dec.where("valid").collect())
    assert got == sorted(users) and dec.count() == len(users)


def test_compaction_is_idempotent(spark, sf001):
    once = log_ops.compact_latest(load_records(spark, sf001, "user_log"))
    twice = log_ops.compact_latest(once)
    assert rows_of(once) == rows_of(twice)


def test_unread_plus_read_is_the_log(spark, sf001):
    recs = load_records(spark, sf001, "order_log", columns=["offset"])
    commits = load(spark, sf001, "consumer_commits")
    unread = positions.resume_from_positions(recs, commits)
    pos = positions.current_positions(commits).select("group_id", "topic", "partition", "next_offset")
    read = recs.join(positions.group_topics(commits), "topic").join(pos, ["group_id", "topic", "partition"]) \
        .where(F.col("offset") < F.col("next_offset")).select("group_id", "topic", "partition", "offset")
    everything = recs.join(positions.group_topics(commits), "topic").select("group_id", "topic", "partition", "offset")
    assert unread.join(read, ["group_id", "topic", "partition", "offset"], "inner").count() == 0
    assert rows_of(unread.unionByName(read)) == rows_of(everything)


def test_results_do_not_depend_on_input_partitioning(spark, sf001):
    recs = load_records(spark, sf001, "order_log")
    shuffled = recs.repartition(13, F.rand(3)).select(*ENVELOPE_COLUMNS)
    for op in (lambda r: log_ops.retain_by_bytes(r, 200_000),
               lambda r: log_ops.offset_gap_report(r),
               lambda r: log_ops.late_records(r),
               lambda r: log_ops.compact_latest(r)):
        assert rows_of(op(recs)) == rows_of(op(shuffled))


def test_sequence_offsets_are_dense(spark, sf001):
    recs = load_records(spark, sf001, "order_log", columns=["timestamp"])
    cut = F.timestamp_micros(F.lit(log_ops.to_micros("2025-03-20T00:00:00Z")))
    out = log_ops.sequence_append(recs.where(F.col("timestamp") < cut), recs.where(F.col("timestamp") >= cut))
    per = out.groupBy("topic", "partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"),
                                                 F.count(F.lit(1)).alias("n"), F.countDistinct("offset").alias("d"))
    assert per.where((F.col("hi") - F.col("lo") + 1 != F.col("n")) | (F.col("n") != F.col("d"))).count() == 0
