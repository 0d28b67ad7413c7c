"""Order queries against brute-force Python over the decoded-order model."""

import collections
import os

import pyarrow.parquet as pq
import pytest

from tests import models
from tests.compare import norm
from tidelog.plans import order_jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf001(request, data_root):
    """Both the regular tables and the ones with nulls and repeated keys."""
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def model(sf001):
    rows = pq.read_table(os.path.join(sf001, "order_log.parquet")).to_pylist()
    recs = {}
    for r in rows:
        recs.setdefault((r["topic"], r["partition"], r["offset"]), r)
    decoded = {}
    for rid, r in recs.items():
        reason, order = models.decode_order(r["value"])
        if reason is None:
            decoded[rid] = (order, r["timestamp"].replace(tzinfo=None))
    stock = {r["product_id"]: r["quantity"] for r in pq.read_table(os.path.join(sf001, "stock.parquet")).to_pylist()}
    return recs, decoded, stock


def _total(items):
    t = 0.0
    for _, q, p in items:
        t += p * q
    return t


def _counted(decoded):
    best = {}
    out = []
    for rid in sorted(decoded):
        order, ts = decoded[rid]
        if order[0] == "":
            out.append((rid, order, ts))
        elif order[0] not in best:
            best[order[0]] = (rid, order, ts)
    return out + list(best.values())


def _close(a, b):
    return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))


def test_order_total_and_mismatch(spark, sf001, model):
    _, decoded, _ = model
    got = {(r.topic, r.partition, r.offset): r for r in order_jobs.order_total_job(spark, sf001).collect()}
    assert set(got) == set(decoded)
    for rid, (order, _) in decoded.items():
        g = got[rid]
        assert g.computed_total == _total(order[2]) and g.stated_total == order[3]
        assert g.mismatch == (abs(order[3] - _total(order[2])) > 0.005)
    mism = {(r.topic, r.partition, r.offset) for r in order_jobs.order_total_mismatch_job(spark, sf001).collect()}
    assert mism == {rid for rid, g in got.items() if g.mismatch}


def test_order_dedupe(spark, sf001, model):
    _, decoded, _ = model
    first, copies = {}, collections.Counter()
    for rid, (order, ts) in decoded.items():
        if order[0] == "":
            continue
        copies[order[0]] += 1
        if order[0] not in first or (ts, rid) < first[order[0]][0]:
            first[order[0]] = ((ts, rid), order)
    got = {r.order_id: r for r in order_jobs.order_dedupe_job(spark, sf001).collect()}
    assert set(got) == set(first)
    for oid, ((ts, rid), order) in first.items():
        g = got[oid]
        assert (g.topic, g.partition, g.offset) == rid and g.copies == copies[oid]
        assert norm((g.user_id, g.items, g.total_price)) == norm(order[1:])


def test_product_units_and_user_summary(spark, sf001, model):
    _, decoded, _ = model
    counted = _counted(decoded)
    units, revenue, orders = collections.Counter(), collections.defaultdict(float), collections.Counter()
    users = {}
    for rid, order, ts in counted:
        for pid in {i[0] for i in order[2]}:
            orders[pid] += 1
        for pid, q, p in order[2]:
            units[pid] += q
            revenue[pid] += p * q
        u = users.setdefault(order[1], [0, 0, 0.0, ts, ts])
        u[0] += 1
        u[1] += sum(q for _, q, _ in order[2])
        u[2] += _total(order[2])
        u[3], u[4] = min(u[3], ts), max(u[4], ts)
    got = {r.product_id: r for r in order_jobs.product_units_sold_job(spark, sf001).collect()}
    assert set(got) == set(units)
    for pid, g in got.items():
        assert g.units == units[pid] and g.orders == orders[pid] and _close(g.revenue, revenue[pid])
    got = {r.user_id: r for r in order_jobs.user_order_summary_job(spark, sf001).collect()}
    assert set(got) == set(users)
    for uid, (n, q, spend, first, last) in users.items():
        g = got[uid]
        assert (g.orders, g.units, g.first_seen, g.last_seen) == (n, q, first, last) and _close(g.spend, spend)


def _levels(stock, ordered):
    out = {}
    for pid in set(stock) | set(ordered):
        opening = stock.get(pid)
        o = ordered.get(pid, 0)
        out[pid] = (opening, o, None if opening is None else opening - o)
    return out


def test_stock_levels_and_shortfall(spark, sf001, model):
    _, decoded, stock = model
    ordered = collections.Counter()
    for order, _ in decoded.values():
        for pid, q, _ in order[2]:
            ordered[pid] += q
    want = _levels(stock, ordered)
    got = {r.product_id: (r.opening, r.ordered, r.remaining) for r in order_jobs.stock_levels_job(spark, sf001).collect()}
    assert got == want
    short = {r.product_id: (r.opening, r.ordered, r.shortfall) for r in order_jobs.stock_shortfall_job(spark, sf001).collect()}
    assert short == {p: (o, n, None if o is None else n - o) for p, (o, n, rem) in want.items()
                     if (rem is not None and rem < 0) or (o is None and n > 0)}


def test_order_processing_counts_each_order_once(spark, sf001, model):
    _, decoded, stock = model
    ordered = collections.Counter()
    for rid, order, _ in _counted({k: v for k, v in decoded.items() if v[0][0] != ""}):
        for pid, q, _ in order[2]:
            ordered[pid] += q
    got = {r.product_id: (r.opening, r.ordered, r.remaining) for r in order_jobs.order_processing_job(spark, sf001).collect()}
    assert got == _levels(stock, ordered)


def test_items_and_fanout(spark, sf001, model):
    _, decoded, _ = model
    items = {(r.topic, r.partition, r.offset, r.item_no): (r.order_id, r.user_id, r.product_id, r.quantity, r.price)
             for r in order_jobs.order_items_table_job(spark, sf001).collect()}
    want = {}
    for rid, (order, _) in decoded.items():
        for i, (pid, q, p) in enumerate(order[2], 1):
            want[(*rid, i)] = (order[0], order[1], pid, q, p)
    assert items == want
    fan = sorted((r.source_topic, r.source_partition, r.source_offset, r.topic, r.event, bytes(r.key))
                 for r in order_jobs.order_fanout_job(spark, sf001).collect())
    assert fan == sorted((*rid, t, e, order[0].encode()) for rid, (order, _) in decoded.items() if order[0]
                         for t, e in (("inventory-events", "items_ordered"), ("order-notifications", "completed")))


def test_decode_quarantine_and_dead_letters(spark, sf001, model):
    recs, decoded, _ = model
    got = {(r.topic, r.partition, r.offset): r.reason for r in order_jobs.bad_order_quarantine_job(spark, sf001).collect()}
    want = {rid: models.decode_order(r["value"])[0] for rid, r in recs.items() if rid not in decoded}
    assert got == want
    dl = {(r.source_topic, r.source_partition, r.source_offset): r for r in
          order_jobs.dead_letter_envelopes_job(spark, sf001).collect()}
    assert set(dl) == {rid for rid, reason in want.items() if reason != "tombstone"}
    for rid, r in dl.items():
        src = recs[rid]
        tail = [(h.key, bytes(h.value).decode()) for h in r.headers[-4:]]
        assert tail == [("error", want[rid]), ("source-topic", rid[0]), ("source-partition", str(rid[1])),
                        ("source-offset", str(rid[2]))]
        assert len(r.headers) == len(src["headers"] or []) + 4 and bytes(r.value) == src["value"]


def test_file_log_produce_and_append_read_back(spark, sf001, model):
    _, decoded, _ = model
    back = sorted(map(norm, order_jobs.jsonl_append_job(spark, sf001).collect()), key=repr)
    assert back == sorted((norm(o) for o, _ in decoded.values()), key=repr)
    produced = order_jobs.order_file_produce_job(spark, sf001)
    assert sorted(map(norm, produced.collect()), key=repr) == \
        sorted(map(norm, order_jobs.order_assemble_job(spark, sf001).collect()), key=repr)


def test_revenue_by_day(spark, sf001, model):
    _, decoded, _ = model
    want = {}
    for rid, order, ts in _counted(decoded):
        d = want.setdefault(ts.date(), [0, 0, 0.0])
        d[0] += 1
        d[1] += sum(q for _, q, _ in order[2])
        d[2] += _total(order[2])
    got = {r.day: r for r in order_jobs.revenue_by_day_job(spark, sf001).collect()}
    assert set(got) == set(want)
    for day, (n, u, rev) in want.items():
        assert (got[day].orders, got[day].units) == (n, u) and _close(got[day].revenue, rev)
