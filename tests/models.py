"""Plain-Python models of the record rules, used as independent checks."""

from __future__ import annotations

import json
import re
import zlib

INT64 = (-(2 ** 63), 2 ** 63 - 1)
_ORDER_KEYS = ("order_id", "user_id", "items", "total_price")
_ITEM_KEYS = ("product_id", "quantity", "price")


class Reject(Exception):
    pass


def _no_constants(_):
    raise ValueError("not JSON")


def _loads(text: str):
    return json.loads(text, object_pairs_hook=lambda pairs: ("obj", pairs), parse_constant=_no_constants)


def _pick(pairs, names):
    """Case-insensitive field matching: an exact-case key wins, else the
    last case-insensitive match; a repeated key keeps its last value."""
    out = {}
    for n in names:
        exact = [v for k, v in pairs if k == n]
        folded = [v for k, v in pairs if k.lower() == n]
        if exact:
            out[n] = exact[-1]
        elif folded:
            out[n] = folded[-1]
    return out


def _string(v):
    if v is None:
        return ""
    if not isinstance(v, str):
        raise Reject("wrong type")
    return v


def _number(v):
    if v is None:
        return 0.0
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        raise Reject("wrong type")
    return float(v)


def _integer(v):
    if v is None:
        return 0
    if isinstance(v, bool) or not isinstance(v, int) or not INT64[0] <= v <= INT64[1]:
        raise Reject("wrong type")
    return v


def decode_order(value: bytes | None):
    """(reason, order) for an order message, reason None when decoded."""
    if value is None:
        return "tombstone", None
    try:
        doc = _loads(value.decode("utf-8", errors="replace"))
    except ValueError:
        return "not json", None
    if not (isinstance(doc, tuple) and doc[0] == "obj"):
        return "not an object", None
    f = _pick(doc[1], _ORDER_KEYS)
    try:
        items_v = f.get("items")
        items = []
        if items_v is not None:
            if not isinstance(items_v, list):
                raise Reject("wrong type")
            for it in items_v:
                if it is None:
                    items.append(("", 0, 0.0))
                    continue
                if not (isinstance(it, tuple) and it[0] == "obj"):
                    raise Reject("wrong type")
                g = _pick(it[1], _ITEM_KEYS)
                items.append((_string(g.get("product_id")), _integer(g.get("quantity")), _number(g.get("price"))))
        order = (_string(f.get("order_id")), _string(f.get("user_id")), tuple(items), _number(f.get("total_price")))
    except Reject as e:
        return str(e), None
    return None, order


_SPACE = re.compile("[\t\n\x0b\f\r \x85\xa0  -     　]")


def typed_entry(name, number, color):
    """(name, number, color, reason) for one form entry."""
    n, s, c = ((x or "").strip(" \t") for x in (name, number, color))
    if not n or _SPACE.search(n):
        return None, None, None, "reading name failed"
    if not re.fullmatch(r"[+-]?[0-9]+", s) or not INT64[0] <= int(s) <= INT64[1]:
        return None, None, None, "reading favorite number failed"
    if not c or _SPACE.search(c):
        return None, None, None, "reading favorite color failed"
    return n, int(s), c, None


def strict_user(body: str):
    """(name, number, color, error) for one JSON user document."""
    try:
        doc = _loads(body)
    except ValueError:
        return None, None, None, "not a JSON object"
    if not (isinstance(doc, tuple) and doc[0] == "obj"):
        return None, None, None, "not a JSON object"
    fields = {}
    for k, v in doc[1]:
        fields[k] = v
    out = []
    for k, kind in (("name", str), ("favorite_number", int), ("favorite_color", str)):
        if k not in fields:
            return None, None, None, f"no value specified for {k}"
        v = fields[k]
        if v is None:
            out.append("" if kind is str else 0)
            continue
        if kind is str and not isinstance(v, str):
            return None, None, None, f"wrong type for {k}"
        if kind is int and (isinstance(v, bool) or not isinstance(v, int) or not INT64[0] <= v <= INT64[1]):
            return None, None, None, f"wrong type for {k}"
        out.append(v)
    return (*out, None)


def crc32_partition(key: bytes, n: int) -> int:
    return zlib.crc32(key) % n


def murmur2(data: bytes) -> int:
    """32-bit MurmurHash2 with the seed of the Java client's partitioner."""
    m, r = 0x5BD1E995, 24
    length = len(data)
    h = (0x9747B28C ^ length) & 0xFFFFFFFF
    for i in range(length // 4):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (k * m) & 0xFFFFFFFF
        k ^= k >> r
        k = (k * m) & 0xFFFFFFFF
        h = (h * m) & 0xFFFFFFFF
        h ^= k
    rest = length % 4
    tail = length & ~3
    if rest == 3:
        h ^= data[tail + 2] << 16
    if rest >= 2:
        h ^= data[tail + 1] << 8
    if rest >= 1:
        h ^= data[tail]
        h = (h * m) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * m) & 0xFFFFFFFF
    h ^= h >> 15
    return h


def murmur2_partition(key: bytes, n: int) -> int:
    return (murmur2(key) & 0x7FFFFFFF) % n


def _varint(buf, pos, limit):
    shift, acc = 0, 0
    for i in range(limit):
        if pos >= len(buf):
            return None, pos
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        shift += 7
        if b < 0x80:
            return (acc >> 1) ^ -(acc & 1), pos
    return None, pos


def avro_fields(body: bytes, fields):
    """Values of a flat Avro record body, or None when the body is bad."""
    pos, out = 0, {}
    for name, typ in fields:
        if typ in ("long", "int"):
            v, pos = _varint(body, pos, 10 if typ == "long" else 5)
            if v is None:
                return None
            out[name] = v
        elif typ == "string":
            n, pos = _varint(body, pos, 10)
            if n is None or n < 0 or pos + n > len(body):
                return None
            try:
                out[name] = body[pos:pos + n].decode("utf-8")
            except UnicodeDecodeError:
                return None
            pos += n
        elif typ == "double":
            if pos + 8 > len(body):
                return None
            pos += 8
        else:
            return None
    return out if pos == len(body) else None


READER = [("name", "string"), ("favorite_number", "long"), ("favorite_color", "string")]


def decode_frame(value: bytes, writers: dict):
    """(schema_id, (name, number, color) or None, reason) of a framed value."""
    if len(value) < 5:
        return None, None, "short frame"
    if value[0] != 0:
        return None, None, "bad magic byte"
    sid = int.from_bytes(value[1:5], "big")
    if sid not in writers:
        return sid, None, "unknown schema id"
    fields = [(f["name"], f["type"]) for f in json.loads(writers[sid])["fields"]]
    vals = avro_fields(value[5:], fields)
    if vals is None:
        return sid, None, "bad body"
    types = dict(fields)
    for n, t in READER:
        if n not in types or not (types[n] == t or (t == "long" and types[n] == "int")):
            return sid, None, "incompatible schema"
    return sid, tuple(vals[n] for n, _ in READER), None


def header_map(headers):
    if not headers:
        return None
    out = {}
    for h in headers:
        if h["key"] is None:
            continue
        out.pop(h["key"], None)
        out[h["key"]] = None if h["value"] is None else h["value"].decode("utf-8", errors="replace")
    return out


def header_text(headers):
    parts = [f'{h["key"] or ""}="{"" if h["value"] is None else h["value"].decode("utf-8", errors="replace")}"'
             for h in (headers or [])]
    return "[" + " ".join(parts) + "]"
