"""Order operators: assemble, decode, total, deduplicate, stock and events."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.order_json import decode_order_values, encode_order_json, items_total, order_struct
from ..schemas import ORDER_FIELDS, RECORD_ID

ORDER_COLUMNS = ORDER_FIELDS


def _padded(col, width: int):
    """Decimal text padded with zeros to at least `width` digits (never
    truncated); null stays null."""
    return F.when(col.isNotNull(), F.format_string(f"%0{width}d", col))


def order_assemble(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Nested orders from order and line tables.

    order_id = o_orderkey padded to at least 4 digits, user_id = o_custkey
    padded to 5, items = every line of the order (repeated lines kept) with
    product_id = l_partkey padded to 3, quantity = l_quantity, price =
    l_extendedprice / l_quantity, sorted by every field; orders without
    lines get an empty list. total_price sums price * quantity in item order.
    Lines are grouped per order (one shuffle, partial collect per task) and
    then joined to orders on the order key.
    """
    items = lines.select(
        "l_orderkey",
        F.struct(_padded(F.col("l_partkey"), 3).alias("product_id"),
                 F.col("l_quantity").try_cast("long").alias("quantity"),
                 F.try_divide(F.col("l_extendedprice"), F.col("l_quantity")).cast("double").alias("price"))
        .alias("item"))
    grouped = items.groupBy("l_orderkey").agg(F.sort_array(F.collect_list("item")).alias("items"))
    out = orders.select("o_orderkey", "o_custkey").join(
        grouped, orders["o_orderkey"] == grouped["l_orderkey"], "left")
    items_col = F.coalesce(F.col("items"), F.array().cast(
        "array<struct<product_id:string,quantity:bigint,price:double>>"))
    return out.select(
        _padded(F.col("o_orderkey"), 4).alias("order_id"),
        _padded(F.col("o_custkey"), 5).alias("user_id"),
        items_col.alias("items"),
        items_total(items_col).alias("total_price"))


def order_json_decode(records: DataFrame, on_error: str = "reject") -> DataFrame:
    """One row per record with a value: decoded order fields and rejected
    false, or null fields and rejected true. Tombstones give no row.

    on_error 'reject' (the default of topic readers) keeps undecodable
    messages as rejected rows; 'fail' aborts the job at the first one.
    """
    dec = decode_order_values(records.where(F.col("value").isNotNull()))
    rejected = F.col("reason").isNotNull()
    if on_error == "fail":
        rejected = F.when(rejected, F.raise_error(F.concat(
            F.lit("undecodable order at "), F.col("topic"), F.lit("["), F.col("partition").cast("string"),
            F.lit("]@"), F.col("offset").cast("string"), F.lit(": "), F.col("reason"))).cast("boolean")) \
            .otherwise(F.lit(False))
    elif on_error != "reject":
        raise ValueError("on_error must be 'reject' or 'fail'")
    return dec.select(*RECORD_ID, *ORDER_COLUMNS, rejected.alias("rejected"))


def decoded_orders(records: DataFrame, keep=("timestamp",)) -> DataFrame:
    """Records whose value decodes, with the order fields and `keep` columns."""
    dec = decode_order_values(records.where(F.col("value").isNotNull()))
    return dec.where(F.col("reason").isNull()).select(*RECORD_ID, *keep, *ORDER_COLUMNS)


def order_rejects(records: DataFrame) -> DataFrame:
    """Records that cannot be decoded (tombstones included), raw value and reason."""
    dec = decode_order_values(records)
    return dec.where(F.col("reason").isNotNull()).select(*RECORD_ID, F.col("value").alias("raw"), "reason")


def order_json_encode(decoded: DataFrame) -> DataFrame:
    """UTF-8 JSON of each decoded order, keys in declaration order."""
    return decoded.select(*RECORD_ID, encode_order_json(order_struct()).alias("json"))


def order_total(decoded: DataFrame) -> DataFrame:
    """Stated vs computed totals and a mismatch flag (difference > 0.005)."""
    computed = items_total(F.col("items"))
    return decoded.select(
        *RECORD_ID, "order_id", F.coalesce("total_price", F.lit(0.0)).alias("stated_total"),
        computed.alias("computed_total")).withColumn(
        "mismatch", F.abs(F.col("stated_total") - F.col("computed_total")) > 0.005)


def order_total_mismatch(decoded: DataFrame) -> DataFrame:
    """Decoded orders whose stated total differs from the item sum by > 0.005."""
    t = order_total(decoded).where("mismatch")
    return t.select(*RECORD_ID, "order_id", "stated_total", "computed_total",
                    (F.col("stated_total") - F.col("computed_total")).alias("difference"))


def order_dedupe(decoded: DataFrame) -> DataFrame:
    """One row per non-empty order_id: its earliest record by (timestamp,
    topic, partition, offset), with the number of decoded copies."""
    first = F.min_by(F.struct("topic", "partition", "offset", "user_id", "items", "total_price"),
                     F.struct("timestamp", "topic", "partition", "offset"))
    agg = decoded.where(F.col("order_id") != "").groupBy("order_id").agg(
        first.alias("r"), F.count(F.lit(1)).alias("copies"))
    return agg.select("order_id", "r.topic", "r.partition", "r.offset", "r.user_id", "r.items",
                      "r.total_price", "copies")


def counted_orders(decoded: DataFrame) -> DataFrame:
    """Undo redelivery: one record per non-empty order_id (lowest topic,
    partition, offset); orders with an empty id are each counted.

    One aggregate: an empty id groups by its own record id, so the decoded
    input is read once.
    """
    cols = [c for c in decoded.columns if c != "order_id"]
    empty = F.col("order_id") == ""
    group = [F.col("order_id")] + [F.when(empty, F.col(c)).alias(f"_g_{c}") for c in RECORD_ID]
    firsts = decoded.groupBy(*group).agg(F.min_by(F.struct(*cols), F.struct(*RECORD_ID)).alias("r"))
    return firsts.select("order_id", "r.*")


def order_items(decoded: DataFrame) -> DataFrame:
    """One row per item of each decoded record, with its 1-based position."""
    ex = decoded.select(*RECORD_ID, "order_id", "user_id", F.posexplode("items").alias("pos", "it"))
    return ex.select(*RECORD_ID, (F.col("pos") + 1).cast("int").alias("item_no"), "order_id", "user_id",
                     F.col("it.product_id").alias("product_id"), F.col("it.quantity").alias("quantity"),
                     F.col("it.price").alias("price"))


def product_units_sold(decoded: DataFrame) -> DataFrame:
    """Units, revenue and number of counted orders per product."""
    items = order_items(counted_orders(decoded))
    per_order = items.groupBy("product_id", *RECORD_ID).agg(
        F.sum("quantity").alias("u"), F.sum(F.col("price") * F.col("quantity")).alias("r"))
    return per_order.groupBy("product_id").agg(
        F.sum("u").cast("long").alias("units"), F.sum("r").alias("revenue"),
        F.count(F.lit(1)).alias("orders"))


def user_order_summary(decoded: DataFrame) -> DataFrame:
    """Per user_id: counted orders, item units, spend and first/last seen."""
    c = counted_orders(decoded)
    units = F.aggregate(F.col("items"), F.lit(0).cast("long"), lambda a, x: a + x["quantity"])
    return c.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(units).cast("long").alias("units"),
        F.sum(items_total(F.col("items"))).alias("spend"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))


def ordered_units(decoded: DataFrame) -> DataFrame:
    """Ordered quantity per product over the given decoded records."""
    return decoded.select(F.explode("items").alias("it")).groupBy(F.col("it.product_id").alias("product_id")) \
        .agg(F.sum("it.quantity").cast("long").alias("ordered"))


def stock_levels(ordered: DataFrame, stock: DataFrame) -> DataFrame:
    """Opening stock minus ordered units per product (exact text ids).

    One row per product in stock or ordered; opening is null when unknown or
    absent, and then remaining is null too.
    """
    s = stock.select("product_id", F.col("quantity").alias("opening"))
    df = s.join(ordered, "product_id", "full_outer")
    return df.select("product_id", "opening", F.coalesce("ordered", F.lit(0)).cast("long").alias("ordered"),
                     (F.col("opening") - F.coalesce("ordered", F.lit(0))).alias("remaining"))


def stock_shortfall(levels: DataFrame) -> DataFrame:
    """Products ordered beyond their opening stock, or ordered but unstocked."""
    return levels.where((F.col("remaining") < 0) | (F.col("opening").isNull() & (F.col("ordered") > 0))) \
        .select("product_id", "opening", "ordered", (F.col("ordered") - F.col("opening")).alias("shortfall"))


# Routed events: (target topic, event name) for each processed order.
FANOUT_ROUTES = [("inventory-events", "items_ordered"), ("order-notifications", "completed")]


def order_fanout(decoded: DataFrame, routes=FANOUT_ROUTES) -> DataFrame:
    """Two events per decoded order with a non-empty id, keyed by order_id:
    one per route, carrying the source position. A single explode, so both
    event streams come out of one pass for one sink."""
    r = F.array(*[F.struct(F.lit(t).alias("topic"), F.lit(e).alias("event")) for t, e in routes])
    ex = decoded.where(F.col("order_id") != "").select(
        F.col("topic").alias("source_topic"), F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"), "order_id", F.explode(r).alias("route"))
    return ex.select("source_topic", "source_partition", "source_offset", F.col("route.topic").alias("topic"),
                     F.col("route.event").alias("event"), F.encode("order_id", "UTF-8").alias("key"))


def revenue_by_day(decoded: DataFrame) -> DataFrame:
    """Per UTC day of record time: orders (once per order id), item units and
    revenue (sum of price * quantity)."""
    c = counted_orders(decoded)
    day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / F.lit(86_400_000_000)).cast("int"))
    units = F.aggregate(F.col("items"), F.lit(0).cast("long"), lambda a, x: a + x["quantity"])
    return c.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(units).cast("long").alias("units"),
        F.sum(items_total(F.col("items"))).alias("revenue"))
