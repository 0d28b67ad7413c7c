"""User, header and envelope queries against brute-force Python."""

import collections
import json
import math
import os
import zlib

import pyarrow.parquet as pq
import pytest

from tests import models
from tidelog.plans import log_jobs, order_jobs, user_jobs


def _rows(d, name):
    return pq.read_table(os.path.join(d, f"{name}.parquet")).to_pylist()


def _records(d, name):
    out = {}
    for r in _rows(d, name):
        out.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf001(request, data_root):
    """Both the regular tables and the ones with nulls and repeated keys."""
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def writers(sf001):
    return {r["schema_id"]: r["schema_json"] for r in _rows(sf001, "schema_registry")}


def test_registry_decode_and_quarantine(spark, sf001, writers):
    recs = _records(sf001, "user_log")
    want = {rid: models.decode_frame(r["value"], writers) for rid, r in recs.items() if r["value"] is not None}
    got = {(r.topic, r.partition, r.offset): (r.schema_id, None if r.reason else (r.name, r.favorite_number,
                                                                                     r.favorite_color), r.reason)
           for r in user_jobs.registry_decode_job(spark, sf001).collect()}
    assert got == want
    bad = {(r.topic, r.partition, r.offset): (bytes(r.raw), r.reason)
           for r in user_jobs.bad_frame_quarantine_job(spark, sf001).collect()}
    assert bad == {rid: (recs[rid]["value"], w[2]) for rid, w in want.items() if w[2]}
    resolved = {(r.topic, r.partition, r.offset): (r.schema_id, r.valid)
                for r in user_jobs.avro_resolve_job(spark, sf001).collect()}
    assert resolved == {rid: (w[0], w[2] is None) for rid, w in want.items()
                        if w[2] not in ("short frame", "bad magic byte", "unknown schema id")}
    base = {(r.topic, r.partition, r.offset): (r.valid, r.name, r.favorite_number, r.favorite_color)
            for r in user_jobs.avro_decode_job(spark, sf001).collect()}
    exp = {}
    for rid, r in recs.items():
        v = r["value"]
        if v is not None and len(v) >= 5 and v[0] == 0 and int.from_bytes(v[1:5], "big") == 1:
            vals = models.avro_fields(v[5:], models.READER)
            exp[rid] = (True, *[vals[n] for n, _ in models.READER]) if vals else (False, None, None, None)
    assert base == exp


def test_current_profile(spark, sf001, writers):
    recs = _records(sf001, "user_log")
    last = {}
    for rid, r in recs.items():
        if r["key"] is None:
            continue
        k = (r["topic"], r["partition"], r["key"])
        if k not in last or rid[2] > last[k][2]:
            last[k] = rid
    want = {}
    for (topic, _, key), rid in last.items():
        v = recs[rid]["value"]
        if v is None:
            continue
        sid, vals, reason = models.decode_frame(v, writers)
        want[(topic, key.decode("utf-8", errors="replace"), rid[2])] = (vals, reason)
    got = {(r.topic, r.user_id, r.offset): (None if r.reason else (r.name, r.favorite_number, r.favorite_color),
                                            r.reason)
           for r in user_jobs.user_current_profile_job(spark, sf001).collect()}
    assert got == want


def test_users_avro_to_json(spark, sf001, writers):
    recs = _records(sf001, "user_log")
    got = {(r.source_topic, r.partition, r.source_offset): (bytes(r.key) if r.key is not None else None,
                                                            r.topic, bytes(r.value).decode())
           for r in user_jobs.users_avro_to_json_job(spark, sf001).collect()}
    n = 0
    for rid, r in recs.items():
        if r["value"] is None:
            continue
        _, vals, reason = models.decode_frame(r["value"], writers)
        if reason:
            assert rid not in got
            continue
        key, topic, text = got[rid]
        assert key == r["key"] and topic == "users-json"
        assert list(json.loads(text).keys()) == ["favorite_color", "favorite_number", "name"]
        assert json.loads(text) == {"name": vals[0], "favorite_number": vals[1], "favorite_color": vals[2]}
        n += 1
    assert n == len(got)


def test_user_produce_job(spark, sf001):
    cfg = {r["topic"]: r["partitions"] for r in _rows(sf001, "topic_configs")}
    entries = {}
    for r in _rows(sf001, "user_entries"):
        entries.setdefault(r["entry_id"], r)
    valid = []
    for e in entries.values():
        name, num, color, reason = models.typed_entry(e["name"], e["favorite_number"], e["favorite_color"])
        if reason is None:
            valid.append((e["entered_at"], e["entry_id"], name, num, color))
    top = collections.defaultdict(lambda: -1)
    for r in _records(sf001, "user_log").values():
        if r["topic"] == "users":
            top[r["partition"]] = max(top[r["partition"]], r["offset"])
    nxt = {}
    want = {}
    for at, eid, name, num, color in sorted(valid):
        key = str(eid).encode()
        p = zlib.crc32(key) % cfg["users"]
        off = nxt.get(p, top[p] + 1)
        nxt[p] = off + 1
        want[("users", p, off)] = (key, (name, num, color))
    got = {}
    for r in user_jobs.user_produce_job(spark, sf001).collect():
        sid, vals, reason = models.decode_frame(bytes(r.value), {1: json.dumps({"fields": [
            {"name": n, "type": t} for n, t in models.READER]})})
        assert reason is None and r.timestampType == 0 and [(h.key, bytes(h.value)) for h in r.headers] == \
            [("source", b"signup-form")]
        got[(r.topic, r.partition, r.offset)] = (bytes(r.key), vals)
    assert got == want


def test_user_consume_job(spark, sf001, writers):
    commits = [c for c in _rows(sf001, "consumer_commits") if c["group_id"] == "profile-cache"]
    pos = {}
    for c in sorted(commits, key=lambda c: (c["committed_at"], -1 if c["next_offset"] is None else c["next_offset"])):
        pos[(c["topic"], c["partition"])] = c["next_offset"]
    want = {}
    for rid, r in _records(sf001, "user_log").items():
        if rid[0] != "users" or r["value"] is None:
            continue
        p = pos.get(rid[:2])
        if p is not None and rid[2] < p:
            continue
        _, vals, reason = models.decode_frame(r["value"], writers)
        want[rid] = (f"{rid[0]}[{rid[1]}]@{rid[2]}", vals, models.header_map(r["headers"]))
    got = {(r.topic, r.partition, r.offset): (r.report, None if r.name is None and r.favorite_number is None else
                                              (r.name, r.favorite_number, r.favorite_color), r.headers_map)
           for r in user_jobs.user_consume_quarantine_job(spark, sf001).collect()}
    assert got == want


def test_headers_and_reports(spark, sf001):
    recs = _records(sf001, "order_log")
    got = {(r.topic, r.partition, r.offset): r.headers_map for r in log_jobs.headers_to_map_job(spark, sf001).collect()}
    assert got == {rid: models.header_map(r["headers"]) for rid, r in recs.items()}
    rep = {(r.topic, r.partition, r.offset): (r.report, r.header_text)
           for r in log_jobs.message_report_job(spark, sf001).collect()}
    assert rep == {rid: (f"{rid[0]}[{rid[1]}]@{rid[2]}", models.header_text(r["headers"])) for rid, r in recs.items()}


def test_envelope_build(spark, sf001):
    recs = _records(sf001, "order_log")
    got = {(r.source_topic, r.source_partition, r.source_offset): r for r in
           log_jobs.envelope_build_job(spark, sf001).collect()}
    want = {rid: models.decode_order(r["value"])[1] for rid, r in recs.items()
            if models.decode_order(r["value"])[0] is None}
    assert set(got) == set(want)
    for rid, g in got.items():
        assert bytes(g.value) == recs[rid]["value"] and g.topic == "orders-v2"
        assert g.key == (want[rid][0].encode() if want[rid][0] else None)
        assert [(h.key, bytes(h.value)) for h in g.headers] == [("source", b"rebuild")]


def test_topic_bridge(spark, sf001):
    lines = sorted(_rows(sf001, "order_lines"), key=lambda r: (r["file_name"], r["line_no"]))
    seq, want, nxt = 0, {}, collections.Counter()
    for r in lines:
        text = r["line"][1:] if r["line"].startswith("﻿") else r["line"]
        text = text[:-1] if text.endswith("\r") else text
        if text == "":
            continue
        reason, order = models.decode_order(text.encode())
        if reason:
            continue
        key = order[0].encode() if order[0] else None
        p = zlib.crc32(key) % 6 if key is not None else seq % 6
        seq += 1
        want[(r["file_name"], r["line_no"])] = (key, text.encode(), p, nxt[p])
        nxt[p] += 1
    got = {(r.source_file, r.source_line): (None if r.key is None else bytes(r.key), bytes(r.value), r.partition,
                                            r.offset) for r in order_jobs.jsonl_to_topic_bridge_job(spark, sf001).collect()}
    assert got == want


def test_order_topic_produce_and_consume(spark, sf001):
    got = order_jobs.order_topic_produce_job(spark, sf001).collect()
    assembled = {r.order_id: r for r in order_jobs.order_assemble_job(spark, sf001).collect()}
    per_part = collections.defaultdict(list)
    for r in got:
        assert zlib.crc32(bytes(r.key)) % 12 == r.partition and bytes(r.key).decode() == r.order_id
        assert (r.user_id, r.items, r.total_price) == tuple(assembled[r.order_id])[1:]
        per_part[r.partition].append((int(r.order_id), r.offset))
    for p, xs in per_part.items():
        assert [o for _, o in sorted(xs)] == list(range(len(xs)))
    assert len(got) == len(assembled)
    cons = order_jobs.order_topic_consume_job(spark, sf001).collect()
    commits = [c for c in _rows(sf001, "consumer_commits") if c["group_id"] == "billing"]
    pos = {}
    for c in sorted(commits, key=lambda c: (c["committed_at"], -1 if c["next_offset"] is None else c["next_offset"])):
        pos[(c["topic"], c["partition"])] = c["next_offset"]
    want = {}
    for rid, r in _records(sf001, "order_log").items():
        p = pos.get(rid[:2])
        if rid[0] in ("orders", "orders-backfill") and (p is None or rid[2] >= p):
            reason, _ = models.decode_order(r["value"])
            want[rid] = None if reason is None else "undecodable"
    assert {(r.topic, r.partition, r.offset): r.error for r in cons} == want


def test_sketch_bounds(spark, sf001):
    both = {**_records(sf001, "order_log"), **_records(sf001, "user_log")}
    keys, sizes = collections.defaultdict(set), collections.defaultdict(list)
    for rid, r in both.items():
        if r["key"] is not None:
            keys[rid[:2]].add(r["key"])
        if r["value"] is not None:
            sizes[rid[0]].append(len(r["value"]))
    for r in log_jobs.distinct_keys_approx_job(spark, sf001).collect():
        exact = len(keys[(r.topic, r.partition)])
        assert abs(r.distinct_keys - exact) <= 0.05 * exact
    for r in log_jobs.message_size_quantiles_job(spark, sf001).collect():
        s = sorted(sizes[r.topic])
        n = len(s)
        assert r.records == n and r.max_size == s[-1]
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            lo = sum(1 for x in s if x < v)
            hi = sum(1 for x in s if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
    orders = _records(sf001, "order_log")
    totals, counts = collections.Counter(), collections.Counter()
    for rid, r in orders.items():
        totals[rid[0]] += 1
        if r["key"] is not None:
            counts[(rid[0], r["key"])] += 1
    got = {(r.topic, bytes(r.key)): r.records for r in log_jobs.hot_keys_approx_job(spark, sf001).collect()}
    for (t, k), c in counts.items():
        if c >= 0.01 * totals[t]:
            assert (t, k) in got
        if c < 0.005 * totals[t]:
            assert (t, k) not in got
    for (t, k), est in got.items():
        assert abs(est - counts[(t, k)]) <= 0.005 * totals[t]
    assert not math.isnan(sum(totals.values()))
