"""User operators: typed form input, JSON and Avro encodings, registry frames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.order_json import evaluate_once, single_json_value
from ..functions.registry import decode_frames, decode_with_schema, encode_user_body, frame, frame_body, frame_schema_id
from ..schemas import RECORD_ID, USER_AVRO_FIELDS, USER_FIELDS

# White space that ends a token when reading form input: ASCII white space
# and the Unicode space separators.
_SPACE_CLASS = "[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"


def _trim_form(c: Column) -> Column:
    return F.btrim(F.coalesce(c, F.lit("")), F.lit(" \t"))


def _token_ok(c: Column) -> Column:
    return (F.length(c) > 0) & ~c.rlike(_SPACE_CLASS)


def typed_ingest(entries: DataFrame) -> DataFrame:
    """Typed users from text form input, one row per entry_id.

    Each field is trimmed of spaces and tabs; name and colour must be one
    non-empty token, the number an optional sign and ASCII digits within 64
    bits. The first failing field, in that order, gives the reason; rejected
    rows carry null typed fields.
    """
    # Entries sharing an entry_id are exact copies: a hash distinct keeps one.
    e = entries.distinct()
    name, num, color = (_trim_form(F.col(c)) for c in USER_FIELDS)
    number = F.when(num.rlike(r"^[+-]?[0-9]+\z"), num.try_cast("long"))
    df = e.select("entry_id", "entered_at", name.alias("_n"), num.alias("_s"), color.alias("_c"),
                  number.alias("_v"))
    reason = (F.when(~_token_ok(F.col("_n")), F.lit("reading name failed"))
              .when(F.col("_v").isNull(), F.lit("reading favorite number failed"))
              .when(~_token_ok(F.col("_c")), F.lit("reading favorite color failed")))
    df = df.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return df.select("entry_id", "entered_at", F.when(ok, F.col("_n")).alias("name"),
                     F.when(ok, F.col("_v")).cast("long").alias("favorite_number"),
                     F.when(ok, F.col("_c")).alias("favorite_color"), "reason")


def valid_users(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("reason").isNull())


def avro_encode(users: DataFrame) -> DataFrame:
    """Avro body of each user, fields in schema order."""
    return users.select("entry_id", encode_user_body(F.col("name"), F.col("favorite_number"),
                                                     F.col("favorite_color")).alias("body"))


def registry_encode(bodies: DataFrame, schema_id: int) -> DataFrame:
    """Frame each body with the magic byte and the 4-byte schema id."""
    return bodies.select("entry_id", frame(schema_id, F.col("body")).alias("framed"))


def user_json_encode(users: DataFrame) -> DataFrame:
    """JSON object with keys favorite_color, favorite_number, name (sorted)."""
    return users.select("entry_id", F.to_json(F.struct("favorite_color", "favorite_number", "name")).alias("json"))


def user_json_decode_strict(docs: DataFrame) -> DataFrame:
    """Strict JSON user decoding: exactly one JSON object; keys match exactly
    (the last of repeated keys counts); name, favorite_number and
    favorite_color are checked in that order. An absent key fails with 'no
    value specified for <key>', a wrong type with 'wrong type for <key>'; a
    null value is accepted as '' or 0."""
    df = docs.withColumn("_obj", F.try_variant_get(single_json_value(F.col("body")), "$", "map<string,variant>"))
    obj = F.col("_obj")

    def val(k):
        return F.try_element_at(obj, F.lit(k))

    def isnull(v):
        return F.is_variant_null(v)

    def type_ok(k, want):
        v = val(k)
        return isnull(v) | (F.schema_of_variant(v) == want)

    reason = F.when(obj.isNull(), F.lit("not a JSON object"))
    for k, want in (("name", "STRING"), ("favorite_number", "BIGINT"), ("favorite_color", "STRING")):
        reason = reason.when(~F.map_contains_key(obj, F.lit(k)), F.lit(f"no value specified for {k}")) \
            .when(~type_ok(k, want), F.lit(f"wrong type for {k}"))
    df = df.withColumn("error", reason)
    ok = F.col("error").isNull()

    def s(k):
        return F.when(ok, F.coalesce(F.try_variant_get(val(k), "$", "string"), F.lit("")))

    out = df.select("doc_id", s("name").alias("name"),
                    F.when(ok, F.coalesce(F.try_variant_get(val("favorite_number"), "$", "bigint"),
                                          F.lit(0).cast("long"))).alias("favorite_number"),
                    s("favorite_color").alias("favorite_color"), "error")
    return evaluate_once(out, [*USER_FIELDS, "error"])


def avro_decode(records: DataFrame, schema_id: int = 1) -> DataFrame:
    """Decode frames carrying `schema_id` with the base User schema."""
    framed = records.where(frame_schema_id(F.col("value")) == schema_id)
    df = decode_with_schema(framed, frame_body(F.col("value")), USER_AVRO_FIELDS)
    return df.select(*RECORD_ID, *USER_FIELDS, "valid")


def registry_decode(records: DataFrame, registry: DataFrame, mode: str = "reject") -> DataFrame:
    """Decode framed values with their writer schema into the User reader.

    mode 'reject' returns failures with a reason; mode 'fail' aborts the job
    at the first undecodable frame.
    """
    df = decode_frames(records.where(F.col("value").isNotNull()), registry)
    if mode == "fail":
        df = df.withColumn("reason", F.when(F.col("reason").isNotNull(), F.raise_error(
            F.concat(F.lit("undecodable frame at "), F.col("topic"), F.lit("["), F.col("partition").cast("string"),
                     F.lit("]@"), F.col("offset").cast("string"), F.lit(": "), F.col("reason")))).cast("string"))
    elif mode != "reject":
        raise ValueError("mode must be 'reject' or 'fail'")
    return df


def avro_resolve(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Framed records with a registered schema id, resolved into the User
    reader; resolution failures and bad bodies give valid false."""
    df = decode_frames(records.where(frame_schema_id(F.col("value")).isNotNull()), registry)
    known = F.coalesce("reason", F.lit("")) != "unknown schema id"
    return df.where(known).select(*RECORD_ID, "schema_id", *USER_FIELDS, F.col("reason").isNull().alias("valid"))


def schema_resolution_check(registry: DataFrame, reader=USER_AVRO_FIELDS) -> DataFrame:
    """Per registered schema: can its data be read as the reader record?
    Missing reader fields and fields of an incompatible type are listed in
    reader order; writer `int` is accepted for `long`."""
    fields = F.from_json("schema_json", "struct<fields:array<struct<name:string,type:string>>>")["fields"]
    df = registry.select("schema_id", "subject", "version", fields.alias("_f"))
    missing, mistyped = [], []
    for name, typ in reader:
        wt = F.try_element_at(F.filter(F.coalesce("_f", F.array().cast(
            "array<struct<name:string,type:string>>")), lambda f: f["name"] == name), F.lit(-1))["type"]
        allowed = [typ] + (["int"] if typ == "long" else [])
        missing.append(F.when(wt.isNull(), F.lit(name)))
        mistyped.append(F.when(wt.isNotNull() & ~wt.isin(*allowed), F.lit(name)))
    miss = F.filter(F.array(*missing), lambda x: x.isNotNull())
    mis = F.filter(F.array(*mistyped), lambda x: x.isNotNull())
    return df.select("schema_id", "subject", "version", ((F.size(miss) == 0) & (F.size(mis) == 0)).alias("readable"),
                     miss.alias("missing"), mis.alias("mistyped"))


def schema_version_usage(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Records per topic by frame schema id with its subject and version;
    values that are not frames count under a null schema id."""
    df = records.where(F.col("value").isNotNull()).withColumn("schema_id", frame_schema_id(F.col("value")))
    agg = df.groupBy("topic", "schema_id").agg(F.count(F.lit(1)).alias("records"),
                                                F.min("timestamp").alias("first_time"),
                                                F.max("timestamp").alias("last_time"))
    reg = registry.select("schema_id", "subject", "version")
    return agg.join(reg, "schema_id", "left").select("topic", "schema_id", "subject", "version", "records",
                                                     "first_time", "last_time")
