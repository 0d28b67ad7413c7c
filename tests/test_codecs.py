"""Codecs and record rules against independent plain-Python models."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import models
from tests.compare import norm
from tidelog.functions.avro import avro_string, zigzag_varint
from tidelog.functions.order_json import decode_order_values
from tidelog.plans import log_jobs, order_jobs, user_jobs
from tidelog.sources.tables import load_records


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf001(request, data_root):
    """Both the regular tables and the ones with nulls and repeated keys."""
    return os.path.join(data_root, request.param)


def _table(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_order_decode_matches_model(spark, data_root, which):
    d = os.path.join(data_root, which) if which != "odd" else os.path.join(os.path.dirname(data_root.rstrip("/")), "odd") \
        if not os.path.isdir(os.path.join(data_root, "odd")) else os.path.join(data_root, "odd")
    got = {(r.topic, r.partition, r.offset): (r.reason, norm((r.order_id, r.user_id, r.items, r.total_price)))
           for r in decode_order_values(load_records(spark, d, "order_log")).collect()}
    seen = set()
    for row in _table(d, "order_log"):
        rid = (row["topic"], row["partition"], row["offset"])
        if rid in seen:
            continue
        seen.add(rid)
        reason, order = models.decode_order(row["value"])
        g_reason, g_order = got[rid]
        assert g_reason == reason, (rid, row["value"][:200] if row["value"] else None, g_reason, reason)
        if order is not None:
            assert g_order == norm(order), (rid, g_order, order)
    assert len(seen) == len(got)


def test_order_decode_edge_cases(spark):
    # Made-up messages covering the decoding rules.
    cases = [b'{"order_id":"1","ORDER_ID":"2"}', b'{"Order_Id":"7","items":null}', b'{"order_id":"1"} x',
             b'{"order_id":"1"}{"a":1}', b'  {"items":[null,{"quantity":3}]}  ', b'{"items":[{"quantity":3.0}]}',
             b'{"items":[{"quantity":1e2}]}', b'{"items":[{"quantity":99999999999999999999}]}',
             b'{"total_price":"5"}', b'{"order_id":5}', b'[]', b'null', b'"x"', b'', b'{', b'{"a":NaN}',
             b'{"order_id":"a","order_id":"b"}', b'{"items":[1]}', b'{"items":{}}', b'{"total_price":true}']
    df = spark.createDataFrame([(c,) for c in cases], "value binary")
    got = [(r.reason, norm((r.order_id, r.user_id, r.items, r.total_price)))
           for r in decode_order_values(df).collect()]
    want = []
    for c in cases:
        reason, order = models.decode_order(c)
        want.append((reason, norm(order) if order else (None, None, None, None)))
    assert got == want


def test_typed_ingest_matches_model(spark, sf001):
    got = {r.entry_id: (r.name, r.favorite_number, r.favorite_color, r.reason)
           for r in user_jobs.typed_ingest_job(spark, sf001).collect()}
    for row in _table(sf001, "user_entries"):
        assert got[row["entry_id"]] == models.typed_entry(row["name"], row["favorite_number"],
                                                          row["favorite_color"]), row


def test_strict_user_json_matches_model(spark, sf001):
    got = {r.doc_id: (r.name, r.favorite_number, r.favorite_color, r.error)
           for r in user_jobs.user_json_decode_strict_job(spark, sf001).collect()}
    for row in _table(sf001, "user_documents"):
        assert got[row["doc_id"]] == models.strict_user(row["body"]), row


def test_key_hashes_match_models(spark, sf001):
    cfg = {r["topic"]: r["partitions"] for r in _table(sf001, "topic_configs")}
    keys = {(r["topic"], r["partition"], r["offset"]): r["key"] for r in _table(sf001, "order_log")}
    for r in log_jobs.partition_by_key_crc32_job(spark, sf001).collect():
        k = keys[(r.topic, r.partition, r.offset)]
        assert r.target == models.crc32_partition(k, cfg[r.topic])
        assert r.matches == (r.target == r.partition)
    for r in log_jobs.partition_by_key_murmur2_job(spark, sf001).collect():
        k = keys[(r.topic, r.partition, r.offset)]
        assert r.target == models.murmur2_partition(k, cfg[r.topic])


def test_murmur2_odd_lengths(spark):
    from tidelog.functions.hashing import murmur2
    keys = [b"", b"a", b"ab", b"abc", b"abcd", b"abcde", bytes(range(256)), "ключ".encode()]
    df = spark.createDataFrame([(k,) for k in keys], "k binary")
    got = [r.h for r in df.select(murmur2(F.col("k")).alias("h")).collect()]
    assert got == [models.murmur2(k) for k in keys]


def test_crc32_example(spark):
    from tidelog.functions.hashing import crc32_partition
    assert spark.range(1).select(crc32_partition(F.encode(F.lit("00042"), "UTF-8"), 12)).first()[0] == 9


def test_varint_examples(spark):
    vals = [0, -1, 1, 55, 64, -65, 2 ** 63 - 1, -(2 ** 63)]
    want = ["00", "01", "02", "6E", "8001", "8101", "FEFFFFFFFFFFFFFFFF01", "FFFFFFFFFFFFFFFFFF01"]
    df = spark.createDataFrame([(v,) for v in vals], "n long")
    assert [r[0] for r in df.select(F.hex(zigzag_varint(F.col("n")))).collect()] == want
    rec = F.concat(avro_string(F.lit("Иван")), zigzag_varint(F.lit(-1)), avro_string(F.lit("")))
    assert spark.range(1).select(F.hex(rec)).first()[0] == "10D098D0B2D0B0D0BD0100"
    rec = F.concat(avro_string(F.lit("Vera")), zigzag_varint(F.lit(55)), avro_string(F.lit("teal")))
    assert spark.range(1).select(F.hex(rec)).first()[0] == "08566572616E087465616C"


def _java_avro(spark):
    j = spark._jvm
    return j, j.org.apache.avro


def _java_encode(spark, schema_json, rows):
    j, avro = _java_avro(spark)
    schema = avro.Schema.Parser().parse(schema_json)
    writer = avro.generic.GenericDatumWriter(schema)
    out = []
    for name, num, color in rows:
        rec = avro.generic.GenericData.Record(schema)
        rec.put("name", name)
        rec.put("favorite_number", j.java.lang.Long(num))
        rec.put("favorite_color", color)
        buf = j.java.io.ByteArrayOutputStream()
        enc = avro.io.EncoderFactory.get().binaryEncoder(buf, None)
        writer.write(rec, enc)
        enc.flush()
        out.append(bytes(buf.toByteArray()))
    return out


USER_SCHEMA = ('{"type":"record","name":"User","fields":[{"name":"name","type":"string"},'
               '{"name":"favorite_number","type":"long"},{"name":"favorite_color","type":"string"}]}')


def test_avro_encode_matches_java_library(spark, sf001):
    valid = user_jobs._valid(spark, sf001).orderBy("entry_id").collect()
    bodies = {r.entry_id: bytes(r.body) for r in user_jobs.avro_encode_job(spark, sf001).collect()}
    java = _java_encode(spark, USER_SCHEMA, [(r.name, r.favorite_number, r.favorite_color) for r in valid])
    assert [bodies[r.entry_id] for r in valid] == java
    framed = {r.entry_id: bytes(r.framed) for r in user_jobs.registry_encode_job(spark, sf001).collect()}
    assert all(framed[e] == bytes.fromhex("0000000001") + b for e, b in bodies.items())


def test_registry_decode_matches_java_library(spark, sf001):
    j, avro = _java_avro(spark)
    reader = avro.Schema.Parser().parse(USER_SCHEMA)
    writers = {r["schema_id"]: r["schema_json"] for r in _table(sf001, "schema_registry")}
    got = {(r.topic, r.partition, r.offset): (r.name, r.favorite_number, r.favorite_color, r.reason)
           for r in user_jobs.registry_decode_job(spark, sf001).collect()}
    checked = 0
    for row in _table(sf001, "user_log"):
        v = row["value"]
        rid = (row["topic"], row["partition"], row["offset"])
        if v is None or len(v) < 5 or v[0] != 0:
            continue
        sid = int.from_bytes(v[1:5], "big")
        if sid not in writers:
            assert got[rid][3] == "unknown schema id"
            continue
        writer = avro.Schema.Parser().parse(writers[sid])
        body = v[5:]
        try:
            dec = avro.io.DecoderFactory.get().binaryDecoder(bytearray(body), None)
            rec = avro.generic.GenericDatumReader(writer, reader).read(None, dec)
            complete = dec.isEnd()
            value = (str(rec.get("name")), int(rec.get("favorite_number")), str(rec.get("favorite_color")))
        except Exception:
            value, complete = None, False
        if value is not None and complete and any("\ufffd" in x for x in (value[0], value[2])):
            # The Java reader replaces invalid UTF-8; here such a body is rejected.
            assert got[rid][3] == "bad body", (rid, got[rid])
        elif value is not None and complete:
            assert got[rid][:3] == value, (rid, got[rid], value)
            assert got[rid][3] is None
        else:
            assert got[rid][3] in ("bad body", "incompatible schema"), (rid, got[rid])
        checked += 1
    assert checked > 100


def test_order_encode_round_trip(spark, sf001):
    js = order_jobs.order_json_encode_job(spark, sf001)
    dec = order_jobs._decoded(spark, sf001)
    back = js.select("topic", "partition", "offset", F.col("json").alias("value"))
    again = decode_order_values(back).select("topic", "partition", "offset", "order_id", "user_id", "items",
                                              "total_price")
    assert sorted(map(norm, again.collect())) == sorted(
        map(norm, dec.select("topic", "partition", "offset", "order_id", "user_id", "items",
                             "total_price").collect()))
