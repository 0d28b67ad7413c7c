"""Stock, notifications, moved topics and erased users against plain Python, on whole tables with and without odd rows."""

import collections
import datetime as dt
import json
import os
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import models
from tidelog.operators import allocation, positions, profiles, repartitioning
from tidelog.plans import fulfilment_jobs, migration_jobs, position_jobs
from tidelog.schemas import ENVELOPE, ENVELOPE_COLUMNS, ORDER
from tidelog.sources.tables import load, load_records

T0 = dt.datetime(2025, 3, 1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    """Folder, order records, user records, decoded orders (None if they don't decode) and decoded profiles, by record id."""
    folder = os.path.join(data_root, request.param)
    rows = {name: pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist() for name in ("order_log", "user_log", "schema_registry")}
    orders, users = ({(r["topic"], r["partition"], r["offset"]): r for r in rows[name]} for name in ("order_log", "user_log"))
    writers = {r["schema_id"]: r["schema_json"] for r in rows["schema_registry"]}
    decoded = {place: models.decode_order(r["value"])[1] for place, r in orders.items()}
    states = {place: "deleted" if r["value"] is None else models.decode_frame(r["value"], writers)[1] for place, r in users.items()}
    return folder, orders, users, decoded, states


def _rows(df):
    return sorted((tuple(bytes(x) if isinstance(x, bytearray) else x for x in r) for r in df.collect()), key=repr)


def _served(orders, decoded):
    seen = set()
    for place in sorted((p for p, o in decoded.items() if o and o[0]), key=lambda p: (orders[p]["timestamp"], *p)):
        if decoded[place][0] not in seen:
            seen.add(decoded[place][0])
            yield place


def test_no_unit_is_promised_twice(spark, tables):
    folder, orders, _, decoded, _ = tables
    stock = {r["product_id"]: max(r["quantity"] or 0, 0) for r in pq.read_table(os.path.join(folder, "stock.parquet")).to_pylist()}
    want = []
    for place in _served(orders, decoded):
        order_id, user_id, items, _ = decoded[place]
        ordered = reserved = 0
        for product, quantity, _ in items:
            got = min(max(quantity, 0), stock.get(product, 0))
            ordered, reserved = ordered + max(quantity, 0), reserved + got
            stock[product] = stock.get(product, 0) - got
        status = "completed" if ordered == reserved else "partial" if reserved else "rejected"
        want.append((order_id, user_id, ordered, reserved, status))
    assert _rows(fulfilment_jobs.order_allocation_job(spark, folder)) == sorted(want, key=repr)


def test_profiles_are_those_of_the_time_of_the_order(spark, tables):
    folder, orders, users, decoded, states = tables
    changes = collections.defaultdict(list)
    for place, r in users.items():
        if place[0] == "users" and r["key"] is not None and states[place]:
            changes[r["key"]].append((r["timestamp"], *place[1:]))
    want = []
    for place, order in decoded.items():
        if order:
            then = max((c for c in changes[order[1].encode()] if c[0] <= orders[place]["timestamp"]), default=None)
            state = states["users", *then[1:]] if then else "deleted"
            want.append((*place, *order[:2], *((None,) * 5 if state == "deleted" else (*state, *then[1:]))))
    assert _rows(fulfilment_jobs.order_notification_job(spark, folder)) == sorted(want, key=repr)


def test_every_state_of_a_profile_has_its_time(spark, tables):
    folder, _, users, _, states = tables
    logs = collections.defaultdict(list)
    for place in sorted(users):
        if users[place]["key"] is not None and states[place]:
            logs[place[0], place[1], users[place]["key"]].append((place[2], users[place]["timestamp"].replace(tzinfo=None), states[place]))
    want = []
    for log, changes in logs.items():
        turns = [c for before, c in zip([(0, 0, "deleted"), *changes], changes) if before[2] != c[2]]
        want += [(*log, *c[:2], *following[:2], *c[2]) for c, following in zip(turns, [*turns[1:], (None, None)]) if c[2] != "deleted"]
    assert _rows(migration_jobs.user_profile_history_job(spark, folder)) == sorted(want, key=repr)


def test_erased_users_leave_no_record(spark, tables):
    folder, orders, users, decoded, _ = tables
    last = {}
    for place in sorted(users):
        if place[0] == "users" and users[place]["key"] is not None:
            last[place[1], users[place]["key"]] = users[place]["value"] is not None
    erased = {key for _, key in last} - {key for (_, key), kept in last.items() if kept}
    want = {p for p, r in users.items() if r["key"] not in erased} | {
        p for p, r in orders.items() if r["key"] not in erased and not (decoded[p] and decoded[p][1] and decoded[p][1].encode() in erased)}
    kept = migration_jobs.user_erasure_job(spark, folder)
    found = kept.select("topic", "partition", "offset").collect()
    assert erased and len(found) == len(want) and {tuple(r) for r in found} == want
    assert profiles.erased_keys(kept.where("topic = 'users'")).count() == 0  # so a second run drops nothing


def test_widened_topics_keep_order_and_readers(spark, tables):
    folder, orders, *_ = tables
    new = collections.defaultdict(list)
    for _, partition, offset in sorted(p for p in orders if p[0] == "orders"):
        key = orders["orders", partition, offset]["key"]
        new[(partition + offset if key is None else zlib.crc32(key)) % 24].append((offset, partition))
    moved = migration_jobs.topic_repartition_job(spark, folder)
    got = {(r["partition"], r["offset"]): (r["source_offset"], r["source_partition"]) for r in moved.collect()}
    assert got == {(p, n): place for p, places in new.items() for n, place in enumerate(sorted(places))}
    current = positions.current_positions(load(spark, folder, "consumer_commits").where("topic = 'orders'"))
    saved = {(r["group_id"], r["partition"]): r["next_offset"] for r in current.collect()}
    placed = repartitioning.moved_positions(moved, current, "orders-wide", 24).collect()
    assert len(placed) == 24 * len({g for g, _ in saved})
    for r in placed:
        unread = [n for n, (offset, source) in enumerate(sorted(new[r["partition"]])) if offset >= (saved.get((r["group_id"], source)) or 0)]
        assert r["next_offset"] == (unread[0] if unread else len(new[r["partition"]]))


def test_groups_resume_where_they_stopped(spark, tables, tmp_path):
    folder, orders, users, *_ = tables
    commits, configs = load(spark, folder, "consumer_commits"), load(spark, folder, "topic_configs")
    records = load_records(spark, folder, "order_log", "user_log", columns=["offset"])
    saved = {tuple(r)[:3]: r["next_offset"] for r in positions.current_positions(commits).collect()}
    offsets = collections.defaultdict(list)
    for topic, partition, offset in [*orders, *users]:
        offsets[topic, partition].append(offset)
    read = lambda seen, run: {tuple(r)[1:4]: tuple(r)[4:] for r in position_jobs.read_as_groups(seen, commits, configs, str(tmp_path), run).collect()}
    first = read(records.where("offset % 100 < 50"), 1)
    assert read(records.where("offset % 100 < 50"), 1) == first  # a repeated run starts where the first did
    second, third = read(records, 2), read(records, 3)
    assert first.keys() == second.keys() == third.keys() and len(first) > len(saved) / 2
    for (group, topic, partition), (start, n, after) in first.items():
        unread = [o for o in offsets[topic, partition] if o % 100 < 50 and o >= (saved.get((group, topic, partition)) or 0)]
        assert (start, n, after) == (saved.get((group, topic, partition)), len(unread), max(unread) + 1 if unread else start)
        rest = [o for o in offsets[topic, partition] if o >= (after or 0)]
        assert second[group, topic, partition][:2] == (after, len(rest)) and third[group, topic, partition][1] == 0


def test_repaired_dead_letters_decode_strictly(spark, tables):
    folder, orders, _, decoded, _ = tables
    got = fulfilment_jobs.dead_letter_retry_job(spark, folder).collect()
    assert {tuple(r)[:3] for r in got} == {p for p, o in decoded.items() if o is None and orders[p]["value"] is not None}
    assert any(r["repaired"] for r in got) and not all(r["repaired"] for r in got)
    again = collections.defaultdict(list)
    for r in sorted(got):
        if r["repaired"]:
            again[tuple(r)[:2]].append(r["offset"])
    for partition, found in again.items():
        end = max(p[2] for p in orders if p[:2] == partition) + 1
        assert found == list(range(end, end + len(found)))


def test_numbers_in_texts(spark):
    # Made-up orders: only whole JSON numbers of the right type count.
    good, bad = ["3", "-0", "9223372036854775807"], ["3.0", " 3", "", "03", "x", "9223372036854775808", "1e2"]
    order = lambda quantity, price: json.dumps({"order_id": "1", "items": [{"product_id": "7", "quantity": quantity, "price": price}], "total_price": "1.5e1"})
    values = [order(q, "2.5") for q in good + bad] + [order(1, p) for p in ("1e-3", "NaN", "+1", ".5")]
    rows = [(None, v.encode(), "orders-dlq", 0, i, T0, 0, [("own", b"x")] + [("added", b"y")] * 4) for i, v in enumerate(values)]
    got = fulfilment_jobs.retry_dead_letters(spark.createDataFrame(rows, ENVELOPE)).orderBy("offset").collect()
    assert [r["repaired"] for r in got] == [True] * 3 + [False] * 7 + [True, False, False, False]
    assert [r["items"][0]["quantity"] for r in got[:3]] == [3, 0, 2 ** 63 - 1] and got[0]["total_price"] == 15.0
    assert all([h["key"] for h in r["headers"]] == ["own"] for r in got)


def test_a_hot_product_is_shared_out_in_many_tasks(spark, tmp_path, monkeypatch):
    # Made-up orders that arrive at one moment and all want one product.
    rows = [(f"{i:03d}", "1", T0, "orders", 0, i, [("hot", i % 4 - 1, 1.0), ("none", 5, 1.0)]) for i in range(300)]
    schema = f"order_id string, user_id string, timestamp timestamp, topic string, partition int, offset long, items {ORDER['items'].dataType.simpleString()}"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "orders"))
    by_range = allocation.running_by_range
    monkeypatch.setattr(allocation, "running_by_range", lambda *a, **b: by_range(*a, **b, per_range=20))
    stock = spark.createDataFrame([("hot", 100), ("none", None), ("other", -3)], "product_id string, quantity long")
    reserved = allocation.reserve_stock(spark.read.parquet(str(tmp_path / "orders")), stock)
    left, want = 100, {}
    for i in range(300):
        if i % 4 > 1:
            want[f"{i:03d}"] = min(i % 4 - 1, left)
            left -= want[f"{i:03d}"]
    assert {r["order_id"]: r["reserved"] for r in reserved.collect()} == want and left == 0
    rest = {r["product_id"]: r["quantity"] for r in allocation.stock_left(stock, reserved).collect()}
    assert rest == {"hot": 0, "none": None, "other": -3}


def test_published_records_can_be_subscribed(spark, tmp_path, tables):
    from tidelog.plans.order_jobs import dead_letter_envelopes
    dead_letter_envelopes(spark, tables[0], str(tmp_path / "archive"))
    rows = spark.read.schema(ENVELOPE).parquet(str(tmp_path / "archive")).select(*ENVELOPE_COLUMNS).orderBy("offset").collect()
    assert [r["offset"] for r in rows] == list(range(len(rows))) and all(r["timestamp"] and r["topic"] == "orders-dlq" for r in rows)
    assert spark.read.parquet(str(tmp_path / "archive")).where(F.col("source_offset").isNull()).count() == 0
