"""Reserving a limited stock for orders in the order of their arrival."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..schemas import RECORD_ID
from .joins import broadcast_if_small
from .running import running_by_range

# Orders are served in this order.
SERVED = ["timestamp", *RECORD_ID]


def first_arrivals(decoded: DataFrame) -> DataFrame:
    """Each order id once, with the record that arrived first; orders without an id are left out."""
    cols = [*SERVED, "user_id", "items"]
    return decoded.where(F.col("order_id") != "").groupBy("order_id").agg(
        F.min_by(F.struct(*cols), F.struct(*SERVED)).alias("r")).select("order_id", "r.*")


def wanted(quantity: Column) -> Column:
    return F.greatest(quantity, F.lit(0))


def reserve_stock(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Units reserved per order item: order_id, the columns of SERVED, pos, product_id, quantity, reserved.

    `orders` is a written table of first_arrivals. An item gets its quantity
    or, if less, what earlier items left. These took all they asked for until
    nothing was left, so what is left follows from the sum of their
    quantities, and a hot product can be shared out in many tasks. Items that
    ask for nothing or whose product has no stock give no row.
    """
    items = orders.select("order_id", *SERVED, F.posexplode("items").alias("pos", "item")).select(
        "order_id", *SERVED, "pos", "item.product_id", wanted(F.col("item.quantity")).alias("quantity")).where("quantity > 0")
    held = stock.where("quantity > 0").select("product_id", F.col("quantity").alias("_stock"))
    asked = items.join(broadcast_if_small(held), "product_id")
    # No single item can take more than all there is; this also keeps the sums small.
    shared = running_by_range(asked, ["product_id"], [*SERVED, "pos"], F.least("quantity", "_stock"), "sum", "_before", inclusive=False)
    left = F.greatest(F.col("_stock") - F.col("_before"), F.lit(0))
    return shared.withColumn("reserved", F.least("quantity", left)).drop("_stock", "_before")


def allocation_status(orders: DataFrame, reserved: DataFrame) -> DataFrame:
    """Per order the units ordered and reserved, and whether it is completed, partial or rejected."""
    got = reserved.groupBy("order_id").agg(F.sum("reserved").alias("reserved"))
    ordered = F.aggregate("items", F.lit(0).cast("long"), lambda a, i: a + wanted(i["quantity"]))
    found = orders.withColumn("ordered", ordered).join(got, "order_id", "left").withColumn("reserved", F.coalesce("reserved", F.lit(0)))
    status = F.when(F.col("reserved") == F.col("ordered"), "completed").when(F.col("reserved") == 0, "rejected").otherwise("partial")
    return found.select("order_id", "user_id", *SERVED, "ordered", "reserved", status.alias("status"))


def stock_left(stock: DataFrame, reserved: DataFrame) -> DataFrame:
    """Stock per product after the reservations; unknown stock stays unknown."""
    taken = reserved.groupBy("product_id").agg(F.sum("reserved").alias("taken"))
    return stock.join(taken, "product_id", "left").select("product_id", (F.col("quantity") - F.coalesce("taken", F.lit(0))).alias("quantity"))
