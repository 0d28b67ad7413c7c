"""Schema-registry framing: 0x00, a 4-byte big-endian schema id, then an Avro body.

Writer schemas come from a registry table (schema_id, subject, version,
schema_json), which is joined to the records on the id in their frame. Each
Python worker compiles a schema once.
"""

from __future__ import annotations

import pandas as pd

from pyspark.sql import Column, DataFrame, functions as F

from ..operators.joins import broadcast_if_small
from ..schemas import USER_AVRO_FIELDS
from ..session import ship_package
from .avro import BadBody, encode_record, parse_record_schema, read_record, resolve_fields
from .bytes import be_uint32


def frame_body(value: Column) -> Column:
    """The Avro body after the 5 frame bytes."""
    return F.substring(value, 6, F.greatest(F.octet_length(value) - 5, F.lit(0)))


def frame_schema_id(value: Column) -> Column:
    """Schema id of a well-formed frame (>= 5 bytes, first byte 0x00), else null."""
    ok = (F.octet_length(value) >= 5) & (F.hex(F.substring(value, 1, 1)) == "00")
    u = be_uint32(value, 2)
    # A signed big-endian int, as frame readers read it; no overflowing cast.
    return F.when(ok, F.when(u >= 2 ** 31, u - 2 ** 32).otherwise(u).cast("int"))


def frame(schema_id: Column | int, body: Column) -> Column:
    """0x00, the schema id as 4 big-endian bytes, then the body."""
    sid = schema_id if isinstance(schema_id, Column) else F.lit(schema_id)
    return F.concat(F.unhex(F.concat(F.lit("00"), F.lpad(F.hex(sid.cast("long")), 8, "0"))), body)


def pick_schema_id(registry: DataFrame, subject: str, fields=USER_AVRO_FIELDS) -> int:
    """Id of the subject's latest version whose fields are exactly `fields`."""
    for version in registry.where(F.col("subject") == subject).orderBy(F.desc("version")).toLocalIterator():
        if parse_record_schema(version["schema_json"]) == list(fields):
            return version["schema_id"]
    raise ValueError(f"no schema of subject {subject} with fields {fields}")


def encode_user_body(name: Column, number: Column, color: Column) -> Column:
    """Avro body of the User record (name, favorite_number, favorite_color)."""
    return encode_record([(name, "string"), (number, "long"), (color, "string")])


_SPARK_TYPES = {"long": "bigint", "int": "int", "string": "string", "bytes": "binary",
                "boolean": "boolean", "double": "double", "float": "float"}
_PANDAS_TYPES = {"long": "Int64", "int": "Int64", "string": object, "bytes": object,
                 "boolean": "boolean", "double": "Float64", "float": "Float64"}


def _reader_ddl(reader) -> str:
    return ", ".join(f"{n} {_SPARK_TYPES[t]}" for n, t in reader)


def _compile(schema_json: str, reader):
    """Writer fields and reader name -> writer name; None for what cannot be read."""
    fields = parse_record_schema(schema_json)
    if fields is None:
        return None, None
    mapping, missing, mistyped = resolve_fields(fields, reader)
    return fields, None if missing or mistyped else {r: fields[i][0] for r, i in mapping.items()}


def frame_decoder(reader=USER_AVRO_FIELDS):
    """Arrow-batched decoder of framed values with their writer schemas:
    returns a struct column of the reader fields and reason."""
    names = [n for n, _ in reader]
    plans = {}

    def body(value: bytes, schema_json: str) -> tuple[str | None, dict | None]:
        if schema_json not in plans:
            plans[schema_json] = _compile(schema_json, reader)
        fields, mapping = plans[schema_json]
        if fields is None:
            return "incompatible schema", None
        try:
            decoded = read_record(value[5:], fields)
        except BadBody:
            return "bad body", None
        if mapping is None:
            return "incompatible schema", None
        return None, {r: decoded[w] for r, w in mapping.items()}

    @F.pandas_udf(f"{_reader_ddl(reader)}, reason string")
    def decode(values: pd.Series, schemas: pd.Series) -> pd.DataFrame:
        reasons, cols = [], {n: [] for n in names}
        for v, schema_json in zip(values, schemas):
            reason, rec = None, None
            if v is not None:
                if len(v) < 5:
                    reason = "short frame"
                elif v[0] != 0:
                    reason = "bad magic byte"
                elif schema_json is None:
                    reason = "unknown schema id"
                else:
                    reason, rec = body(v, schema_json)
            reasons.append(reason)
            for n in names:
                cols[n].append(None if rec is None else rec[n])
        out = {n: pd.array(cols[n], dtype=_PANDAS_TYPES[t]) if _PANDAS_TYPES[t] is not object
               else pd.Series(cols[n], dtype=object) for n, t in reader}
        out["reason"] = pd.Series(reasons, dtype=object)
        return pd.DataFrame(out)

    return decode


def decode_frames(df: DataFrame, registry: DataFrame, value_col: str = "value",
                  reader=USER_AVRO_FIELDS) -> DataFrame:
    """Decode registry-framed values into the reader record's fields.

    Adds `schema_id`, one column per reader field and `reason`: 'short
    frame', 'bad magic byte', 'unknown schema id', 'bad body' or
    'incompatible schema' (checked in that order), null when decoded. Reader
    fields follow the reader schema: matched by name, extra writer fields
    dropped, int widened to long; a missing reader field is incompatible.
    """
    ship_package(df.sparkSession)
    out_cols = ["schema_id"] + [n for n, _ in reader] + ["reason"]
    keep = [c for c in df.columns if c not in out_cols]
    schemas = registry.select("schema_id", F.col("schema_json").alias("_rg_schema"))
    df = df.select(*keep, frame_schema_id(F.col(value_col)).alias("schema_id")).join(broadcast_if_small(schemas), "schema_id", "left") \
        .withColumn("_rg_dec", frame_decoder(reader)(F.col(value_col), F.col("_rg_schema")))
    return df.select(*keep, "schema_id", *[F.col("_rg_dec")[c].alias(c) for c in out_cols[1:]])


def decode_with_schema(df: DataFrame, body: Column, fields) -> DataFrame:
    """Decode a body column with one fixed writer schema; adds one column per
    field and `valid` (false, with null fields, when the body is bad)."""
    ship_package(df.sparkSession)
    names = [n for n, _ in fields]
    ddl = f"valid boolean, {_reader_ddl(fields)}"

    @F.pandas_udf(ddl)
    def decode(bodies: pd.Series) -> pd.DataFrame:
        valid, cols = [], {n: [] for n in names}
        for b in bodies:
            rec = None
            if b is not None:
                try:
                    rec = read_record(b, fields)
                except BadBody:
                    rec = None
            valid.append(rec is not None)
            for n in names:
                cols[n].append(None if rec is None else rec[n])
        out = {"valid": pd.array(valid, dtype="boolean")}
        for n, t in fields:
            out[n] = pd.array(cols[n], dtype=_PANDAS_TYPES[t]) if _PANDAS_TYPES[t] is not object \
                else pd.Series(cols[n], dtype=object)
        return pd.DataFrame(out)

    keep = [c for c in df.columns if c not in names + ["valid"]]
    df = df.withColumn("_av_dec", decode(body))
    return df.select(*keep, *[F.col("_av_dec")[c].alias(c) for c in names + ["valid"]])
