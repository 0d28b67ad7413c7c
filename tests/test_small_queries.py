"""Queries over users, schemas and partitions, and merges of late batches. All rows are made up."""

import datetime as dt
import json

from tidelog.operators import log_ops, partitioning, users
from tidelog.schemas import ENVELOPE

T0 = dt.datetime(2025, 3, 1)


def record(key, value, partition, offset, topic="users"):
    return key, value, topic, partition, offset, T0 + dt.timedelta(seconds=offset), 0, None


def test_user_json_has_sorted_keys(spark):
    rows = spark.createDataFrame([(1, 'Zoë "Z"', -5, "sea\ngreen"), (2, "", 2 ** 63 - 1, "")],
                                 "entry_id long, name string, favorite_number long, favorite_color string")
    got = {r["entry_id"]: r["json"] for r in users.user_json_encode(rows).collect()}
    assert got[1] == '{"favorite_color":"sea\\ngreen","favorite_number":-5,"name":"Zoë \\"Z\\""}'
    assert json.loads(got[2]) == {"favorite_color": "", "favorite_number": 2 ** 63 - 1, "name": ""}


SCHEMAS = [(1, "users-value", 1, [("name", "string"), ("favorite_number", "int"), ("favorite_color", "string"), ("email", "string")]),
           (2, "users-value", 2, [("favorite_number", "string"), ("name", "string")]), (9, "other", 1, [])]


def registry(spark):
    return spark.createDataFrame([(i, s, v, json.dumps({"type": "record", "name": "R", "fields": [{"name": n, "type": t} for n, t in f]}))
                                  for i, s, v, f in SCHEMAS], "schema_id int, subject string, version int, schema_json string")


def test_schemas_say_what_keeps_them_from_being_read(spark):
    got = {r["schema_id"]: (r["readable"], r["missing"], r["mistyped"]) for r in users.schema_resolution_check(registry(spark)).collect()}
    assert got == {1: (True, [], []), 2: (False, ["favorite_color"], ["favorite_number"]),
                   9: (False, ["name", "favorite_number", "favorite_color"], [])}


def test_records_are_counted_by_schema(spark):
    values = [b"\0\0\0\0\1x", b"\0\0\0\0\1", b"\0\0\0\0\7y", b"\1\0\0\0\1", b"", None]
    rows = spark.createDataFrame([record(b"k", v, 0, i) for i, v in enumerate(values)], ENVELOPE)
    got = {r["schema_id"]: (r["subject"], r["version"], r["records"]) for r in users.schema_version_usage(rows, registry(spark)).collect()}
    assert got == {1: ("users-value", 1, 2), 7: (None, None, 1), None: (None, None, 2)}


def test_records_in_wrong_partitions(spark):
    configs = spark.createDataFrame([("users", 3)], "topic string, partitions int")
    rows = spark.createDataFrame([record(b"53", b"", 0, 1), record(b"53", b"", 2, 2), record(None, b"", 1, 3)], ENVELOPE)
    assert [(r["partition"], r["offset"], r["expected"]) for r in partitioning.partition_audit(rows, configs).collect()] == [(2, 2, 0)]


def test_older_batches_do_not_bring_deleted_keys_back(spark):
    make = lambda *rows: spark.createDataFrame(list(rows), ENVELOPE)
    table = log_ops.merge_compacted(make(record(b"a", b"1", 0, 1)), make(record(b"a", None, 0, 5), record(b"b", b"2", 0, 6)))
    table = log_ops.merge_compacted(table, make(record(b"a", b"old", 0, 3), record(b"b", b"3", 0, 7)))
    assert [(bytes(r["key"]), bytes(r["value"])) for r in log_ops.current_state(table).collect()] == [(b"b", b"3")]
