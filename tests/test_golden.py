"""Small worked examples with known answers.

Three Avro users and three orders serve as examples with known encodings,
totals and positions; the other rows are made up for the tests.
"""

import datetime as dt
import json

from pyspark.sql import functions as F

from tidelog.functions.order_json import decode_order_values, items_total
from tidelog.functions.registry import decode_frames, frame
from tidelog.functions.hashing import crc32_partition
from tidelog.operators import log_ops, orders, positions, users
from tidelog.schemas import ENVELOPE

USER_SCHEMA = ('{"type":"record","name":"User","fields":[{"name":"name","type":"string"},'
               '{"name":"favorite_number","type":"long"},{"name":"favorite_color","type":"string"}]}')
REGISTRY = "schema_id int, subject string, version int, schema_json string"
T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
HEADER = [("Course", b"Kafka")]


def _users(spark):
    bodies = ["08416C65786E0A626C61636B", "08616C65781808626C7565", "08616C65786E0A626C61636B"]
    rows = [(b"53", bytes.fromhex("0000000001" + b), "users", 0, 32 + i, T0 + dt.timedelta(seconds=i), 0, HEADER)
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, ENVELOPE)


def test_users_decode_commit_and_compact(spark):
    recs = _users(spark)
    dec = decode_frames(recs, spark.createDataFrame([(1, "users-value", 1, USER_SCHEMA)], REGISTRY)).orderBy("offset").collect()
    assert [(r.name, r.favorite_number, r.favorite_color, r.reason) for r in dec] == [
        ("Alex", 55, "black", None), ("alex", 12, "blue", None), ("alex", 55, "black", None)]
    assert spark.range(1).select(crc32_partition(F.lit(b"53"), 3)).first()[0] == 0
    parts = spark.createDataFrame([("users", p) for p in range(3)], "topic string, partition int")
    pos = {r.partition: r.next_offset for r in positions.commit_positions(recs, parts, "1").collect()}
    assert pos == {0: 35, 1: None, 2: None}
    assert [r.offset for r in log_ops.compact_latest(recs).collect()] == [34]


def test_user_bodies_encode(spark):
    rows = [(1, "Alex", 55, "black"), (2, "alex", 12, "blue"), (3, "Иван", -1, "")]
    df = spark.createDataFrame(rows, "entry_id long, name string, favorite_number long, favorite_color string")
    enc = users.registry_encode(users.avro_encode(df), 1).orderBy("entry_id").collect()
    assert [bytes(r.framed).hex().upper() for r in enc] == [
        "000000000108416C65786E0A626C61636B", "000000000108616C65781808626C7565", "000000000110D098D0B2D0B0D0BD0100"]
    assert spark.range(1).select(F.hex(frame(1, F.unhex(F.lit("00"))))).first()[0] == "000000000100"


ORDERS = [("0001", "00001", [("535", 1, 300.0), ("125", 2, 100.0)], 500.0),
          ("0002", "00002", [("035", 7, 100.0), ("525", 1, 500.0)], 1200.0),
          ("0003", "00003", [("035", 10, 100.0), ("525", 2, 500.0)], 2000.0)]


def _order_json(o):
    return json.dumps({"order_id": o[0], "user_id": o[1], "items": [
        {"product_id": p, "quantity": q, "price": int(pr)} for p, q, pr in o[2]], "total_price": int(o[3])})


def test_orders_totals_units_and_partitions(spark):
    rows = [(o[0].encode(), _order_json(o).encode(), "orders", 0, i, T0, 0, None) for i, o in enumerate(ORDERS)]
    dec = orders.decoded_orders(spark.createDataFrame(rows, ENVELOPE))
    totals = [r.t for r in dec.orderBy("order_id").select(items_total(F.col("items")).alias("t")).collect()]
    assert totals == [500.0, 1200.0, 2000.0]
    units = {r.product_id: r.units for r in orders.product_units_sold(dec).collect()}
    assert units == {"035": 17, "125": 2, "525": 3, "535": 1}
    parts = [r.p for r in spark.createDataFrame([(o[0],) for o in ORDERS], "id string")
             .select(crc32_partition(F.encode("id", "UTF-8"), 3).alias("p")).collect()]
    assert parts == [1, 1, 2]


def test_keyless_copies_are_distinct_records(spark):
    value = _order_json(ORDERS[0]).encode()
    hdr = [("myTestHeader", b"header values are binary")]
    rows = [(None, value, "orders", p, o, T0, 0, hdr) for p, o in ((1, 6), (1, 7), (0, 4), (0, 5))]
    recs = spark.createDataFrame(rows, ENVELOPE)
    parts = spark.createDataFrame([("orders", 0), ("orders", 1)], "topic string, partition int")
    pos = {r.partition: r.next_offset for r in positions.commit_positions(recs, parts, "g").collect()}
    assert pos == {0: 6, 1: 8}
    assert orders.decoded_orders(recs).count() == 4
    rep = {r.report for r in recs.select(F.format_string("%s[%d]@%d", "topic", "partition", "offset").alias("report")).collect()}
    assert rep == {"orders[1]@6", "orders[1]@7", "orders[0]@4", "orders[0]@5"}


def test_irregular_orders(spark):
    pretty = json.dumps(json.loads(_order_json(ORDERS[0])), indent=2).encode()
    camel = b'{"orderId":"0001","userId":"00001","items":[{"productId":"535","quantity":1,"price":300},' \
            b'{"productId":"125","quantity":2,"price":100}],"totalPrice":400}'
    df = spark.createDataFrame([(pretty,), (camel,)], "value binary")
    a, b = decode_order_values(df).collect()
    assert (a.order_id, a.user_id, a.total_price, a.reason) == ("0001", "00001", 500.0, None)
    assert (b.order_id, b.user_id, b.total_price, b.reason) == ("", "", 0.0, None)
    t = df.transform(decode_order_values).select(items_total(F.col("items")).alias("c"), "total_price").collect()[1]
    assert t.c == 500.0 and abs(t.total_price - t.c) > 0.005


def test_strict_user_documents(spark):
    docs = [(1, "{}"), (2, '{"name":"a"}'), (3, '{"name":"a","favorite_number":1}'),
            (4, '{"name":null,"favorite_number":1,"favorite_color":"x"}'),
            (5, '{"name":"a","favorite_number":"55","favorite_color":"x"}')]
    out = users.user_json_decode_strict(spark.createDataFrame(docs, "doc_id long, body string"))
    got = {r.doc_id: (r.name, r.error) for r in out.collect()}
    assert got == {1: (None, "no value specified for name"), 2: (None, "no value specified for favorite_number"),
                   3: (None, "no value specified for favorite_color"), 4: ("", None),
                   5: (None, "wrong type for favorite_number")}


def test_bad_frames_and_writer_schemas(spark):
    reordered = ('{"type":"record","name":"User","fields":[{"name":"favorite_color","type":"string"},'
                 '{"name":"name","type":"string"},{"name":"favorite_number","type":"long"}]}')
    small = ('{"type":"record","name":"User","fields":[{"name":"name","type":"string"},'
             '{"name":"favorite_number","type":"int"},{"name":"favorite_color","type":"string"}]}')
    legacy = '{"type":"record","name":"User","fields":[{"name":"name","type":"string"},{"name":"favorite_number","type":"long"}]}'
    schemas = spark.createDataFrame([(1, "users-value", 1, USER_SCHEMA), (2, "users-value", 2, reordered),
                                     (6, "users-value", 4, small), (7, "users-legacy-value", 1, legacy)], REGISTRY)
    vals = ["0000", "0100000001", "0000000063", "000000000108416C6578", "000000000108416C65786E0A626C61636B00",
            "00000000010841FF65786E0A626C61636B", "00000000020A626C61636B08416C65786E",
            "000000000608416C6578FE010A626C61636B", "000000000708416C65786E"]
    df = spark.createDataFrame([(bytes.fromhex(v),) for v in vals], "value binary")
    got = [(r.reason, r.name, r.favorite_number, r.favorite_color) for r in decode_frames(df, schemas).collect()]
    assert got == [("short frame", None, None, None), ("bad magic byte", None, None, None),
                   ("unknown schema id", None, None, None), ("bad body", None, None, None),
                   ("bad body", None, None, None), ("bad body", None, None, None),
                   (None, "Alex", 55, "black"), (None, "Alex", 127, "black"),
                   ("incompatible schema", None, None, None)]


def test_header_edge_cases(spark):
    from tidelog.operators.envelopes import header_text, headers_to_map
    rows = [(None,), ([],), ([("a", b"1"), ("b", None), ("a", b"2")],), ([("k", b"\xff")],)]
    df = spark.createDataFrame(rows, "headers array<struct<key:string,value:binary>>")
    got = [(r.m, r.t) for r in df.select(headers_to_map(F.col("headers")).alias("m"),
                                         header_text(F.col("headers")).alias("t")).collect()]
    assert got == [(None, "[]"), (None, "[]"), ({"b": None, "a": "2"}, '[a="1" b="" a="2"]'),
                   ({"k": "�"}, '[k="�"]')]


def test_log_edge_cases(spark):
    rows = [(b"k", None, "t", 0, 10, T0, 0, None), (b"k", b"v", "t", 0, 7, T0, 0, None),
            (None, b"x", "t", 0, 12, T0, 0, None), (b"j", b"y", "t", 0, 3, T0 - dt.timedelta(days=1), 0, None)]
    recs = spark.createDataFrame(rows, ENVELOPE)
    assert log_ops.compact_latest(recs).count() == 1
    gaps = [(r.gap_start, r.gap_end, r.missing) for r in log_ops.offset_gap_report(recs).orderBy("gap_start").collect()]
    assert gaps == [(4, 6, 3), (8, 9, 2), (11, 11, 1)]
    kept = sorted(r.offset for r in log_ops.retain_by_age(recs, T0, 86_400_000).collect())
    assert kept == [3, 7, 10, 12]
    kept = sorted(r.offset for r in log_ops.retain_by_bytes(recs, 3).collect())
    assert kept == [10, 12]
