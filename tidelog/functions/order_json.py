"""JSON order messages: decoding with message-decoder semantics, and encoding.

Decoding runs in the JVM on Spark's variant type. A value decodes when it is
exactly one JSON object (surrounding white space allowed) whose present
fields carry the order types: ids are strings, quantity is an integer
literal within 64 bits, price and total are numbers, items is an array of
objects. Key names match ignoring case (an exact-case key is preferred when
several case variants are present); unknown keys are ignored; a repeated
key keeps its last value. Missing or null fields take the zero values '',
0 and 0.0 and an empty item list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..schemas import ORDER_FIELDS

# Appended after the text so that trailing garbage or a second value makes
# the wrapped array unparsable or longer than two elements.
_SENTINEL = "~end-of-message~9d2f41~"

_NUMERIC = ("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")


def _is_single(arr: Column) -> Column:
    return (arr.isNotNull() & (F.size(arr) == 2)
            & (F.try_variant_get(F.try_element_at(arr, F.lit(2)), "$", "string") == F.lit(_SENTINEL)))


def single_json_value(text: Column) -> Column:
    """The parsed value of a text that is exactly one JSON value (white
    space around it allowed), else null. A JSON null gives a variant null."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit('\n,"' + _SENTINEL + '"]')))
    return _let(F.try_variant_get(wrapped, "$", "array<variant>"),
                lambda arr: F.when(_is_single(arr), F.try_element_at(arr, F.lit(1))))


def _vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_null(v: Column) -> Column:
    return v.isNull() | F.is_variant_null(v)


def _number_in_text(v: Column) -> Column:
    """The number that a string value holds, if it holds exactly one JSON number; else the value itself."""
    text = F.try_variant_get(v, "$", "string")
    return F.when((_vtype(v) == "STRING") & text.rlike(r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"), F.try_parse_json(text)) \
        .otherwise(v)


def _string_ok(v: Column) -> Column:
    return _is_null(v) | (_vtype(v) == "STRING")


def _number_ok(v: Column) -> Column:
    t = _vtype(v)
    return _is_null(v) | t.isin(*_NUMERIC) | t.startswith("DECIMAL")


def _integer_ok(v: Column) -> Column:
    return _is_null(v) | (_vtype(v) == "BIGINT")


def _as_string(v: Column) -> Column:
    return F.coalesce(F.try_variant_get(v, "$", "string"), F.lit(""))


def _as_double(v: Column) -> Column:
    # Going through the literal's text keeps correctly rounded doubles.
    return F.coalesce(F.try_variant_get(v, "$", "string").cast("double"), F.lit(0.0))


def _as_long(v: Column) -> Column:
    return F.coalesce(F.try_variant_get(v, "$", "bigint"), F.lit(0).cast("long"))


_TOP = "struct<order_id:variant,user_id:variant,items:variant,total_price:variant>"
_ITEMS = "array<struct<product_id:variant,quantity:variant,price:variant>>"


def _fallback(v: Column, name: str, case_insensitive: bool) -> Column:
    """Value of a key that is not present in exact case: its last case
    variant in key order (only looked up when the exact key is absent)."""
    if not case_insensitive:
        return F.lit(None).cast("variant")
    obj = F.try_variant_get(v, "$", "map<string,variant>")
    folded = F.filter(F.map_entries(obj), lambda e: F.lower(e["key"]) == F.lit(name))
    return F.try_element_at(folded, F.lit(-1))["value"]


def _let(value: Column, fn) -> Column:
    """Bind an expression once for use several times inside `fn`."""
    return F.element_at(F.transform(F.array(value), fn), 1)


def _item(e: Column, st: Column, case_insensitive: bool, text_numbers: bool) -> Column:
    def fld(name):
        found = F.coalesce(st[name], _fallback(e, name, case_insensitive))
        return _number_in_text(found) if text_numbers and name != "product_id" else found
    return F.struct(F.is_variant_null(e).alias("is_null"), st.isNotNull().alias("is_obj"),
                    fld("product_id").alias("pid"), fld("quantity").alias("qty"), fld("price").alias("price"))


def _decode_doc(doc: Column, case_insensitive: bool, text_numbers: bool) -> Column:
    """struct<status, order_id, user_id, items, total_price> of a parsed
    JSON value (status null when decoded)."""
    empty_items = F.array().cast("array<struct<product_id:string,quantity:bigint,price:double>>")

    def with_top(top):
        def with_fields(f):
            def with_items(parts):
                items_f = F.zip_with(parts["elems"], parts["structs"],
                                     lambda e, st: _item(e, st, case_insensitive, text_numbers))
                items_ok = (_is_null(f["items"])
                            | (parts["elems"].isNotNull()
                               & F.forall(items_f, lambda x: x["is_null"] | (
                                   x["is_obj"] & _string_ok(x["pid"]) & _integer_ok(x["qty"])
                                   & _number_ok(x["price"])))))
                ok = (_string_ok(f["order_id"]) & _string_ok(f["user_id"]) & _number_ok(f["total_price"])
                      & items_ok)
                items = F.coalesce(F.transform(items_f, lambda x: F.struct(
                    _as_string(x["pid"]).alias("product_id"), _as_long(x["qty"]).alias("quantity"),
                    _as_double(x["price"]).alias("price"))), empty_items)
                return F.when(~ok, F.struct(F.lit("wrong type").alias("status"),
                                            *[F.lit(None).alias(n) for n in ORDER_FIELDS])) \
                    .otherwise(F.struct(F.lit(None).cast("string").alias("status"),
                                        _as_string(f["order_id"]).alias("order_id"),
                                        _as_string(f["user_id"]).alias("user_id"), items.alias("items"),
                                        _as_double(f["total_price"]).alias("total_price")))
            return _let(F.struct(F.try_variant_get(f["items"], "$", "array<variant>").alias("elems"),
                                 F.try_variant_get(f["items"], "$", _ITEMS).alias("structs")), with_items)
        found = {n: F.coalesce(top[n], _fallback(doc, n, case_insensitive)) for n in ORDER_FIELDS}
        if text_numbers:
            found["total_price"] = _number_in_text(found["total_price"])
        fields = F.struct(*[c.alias(n) for n, c in found.items()])
        return _let(fields, with_fields)
    return _let(F.try_variant_get(doc, "$", _TOP), lambda top: F.when(top.isNull(), F.struct(
        F.lit("not an object").alias("status"), *[F.lit(None).alias(n) for n in ORDER_FIELDS]))
        .otherwise(with_top(top)))


_RESULT = ("struct<status:string,order_id:string,user_id:string,"
           "items:array<struct<product_id:string,quantity:bigint,price:double>>,total_price:double>")


def parse_order_columns(df: DataFrame, text: Column, case_insensitive: bool = True,
                        prefix: str = "_oj", text_numbers: bool = False) -> DataFrame:
    """Add decoded order columns plus `<prefix>_status` to `df`.

    status is one of: None (decoded), 'not json', 'not an object',
    'wrong type'. Order columns are null unless decoded. Exact-case keys are
    read with one struct cast per object; other case variants are only
    searched for when a key is absent. The whole decode is one expression
    with let-bound intermediates, evaluated once per row. With `text_numbers`,
    quantity, price and total_price may also be numbers written as strings.
    """
    res = _decoder(df.sparkSession, case_insensitive, text_numbers)
    keep = [c for c in df.columns if c not in (*ORDER_FIELDS, f"{prefix}_status")]
    return df.withColumn(_TEXT, text).select(*keep, F.inline(F.array(res.alias("r")))) \
        .withColumnRenamed("status", f"{prefix}_status")


_TEXT = "_oj_text"
_DECODERS: dict = {}


def _decoder(spark, case_insensitive: bool, text_numbers: bool) -> Column:
    """The decoding expression over column `_oj_text`, built once per Spark
    context (building it takes thousands of calls into the JVM)."""
    key = (id(spark.sparkContext), case_insensitive, text_numbers)
    if key not in _DECODERS:
        _DECODERS[key] = _build_decoder(F.col(_TEXT), case_insensitive, text_numbers)
    return _DECODERS[key]


def _build_decoder(text: Column, case_insensitive: bool, text_numbers: bool) -> Column:
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit('\n,"' + _SENTINEL + '"]')))

    def on_arr(arr):
        is_json = _is_single(arr)
        return F.when(~F.coalesce(is_json, F.lit(False)), F.struct(
            F.lit("not json").alias("status"), *[F.lit(None).alias(n) for n in ORDER_FIELDS]).cast(_RESULT)) \
            .otherwise(_decode_doc(F.try_element_at(arr, F.lit(1)), case_insensitive, text_numbers).cast(_RESULT))

    return _let(F.try_variant_get(wrapped, "$", "array<variant>"), on_arr)


def evaluate_once(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pass `cols` through a generator so they are computed once per row.

    Later filters on these columns cannot be pushed below a generator, so
    the optimizer never copies the expressions that define them into a
    filter condition (which would evaluate a decoder several times).
    """
    keep = [c for c in df.columns if c not in cols]
    return df.select(*keep, F.inline(F.array(F.struct(*[F.col(c) for c in cols]))))


def decode_order_values(df: DataFrame, value_col: str = "value", case_insensitive: bool = True,
                        text_numbers: bool = False) -> DataFrame:
    """Decode a binary column of JSON orders.

    Adds order_id, user_id, items, total_price (null unless decoded) and
    `reason`: 'tombstone' for a null value, 'not json', 'not an object',
    'wrong type', or null when decoded.
    """
    value = F.col(value_col)
    out = parse_order_columns(df, value.cast("string"), case_insensitive, text_numbers=text_numbers)
    return out.withColumn("reason", F.when(value.isNull(), F.lit("tombstone")).otherwise(F.col("_oj_status"))) \
        .drop("_oj_status")


def order_struct(prefix: str = "") -> Column:
    """The four order fields as one struct in declaration order."""
    return F.struct(*[F.col(prefix + f).alias(f) for f in ORDER_FIELDS])


def encode_order_json(order: Column) -> Column:
    """Order struct -> UTF-8 JSON bytes, keys in declaration order, no white space."""
    return F.encode(F.to_json(order, {"ignoreNullFields": "false"}), "UTF-8")


def items_total(items: Column) -> Column:
    """Sum of price * quantity over items, added left to right from 0.0."""
    return F.aggregate(F.coalesce(items, F.array().cast("array<struct<product_id:string,quantity:bigint,price:double>>")),
                       F.lit(0.0).cast("double"),
                       lambda acc, x: acc + x["price"] * x["quantity"].cast("double"))
