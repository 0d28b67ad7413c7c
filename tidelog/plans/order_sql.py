"""SQL (DuckDB dialect) stating what order jobs built from the
order tables return."""

ASSEMBLED_ORDERS_SQL = """
WITH it AS (SELECT l_orderkey,
                   list({'product_id': CASE WHEN l_partkey IS NOT NULL THEN format('{:03d}', l_partkey) END, 'quantity': l_quantity::BIGINT,
                         'price': l_extendedprice / l_quantity}
                        ORDER BY format('{:03d}', l_partkey) NULLS FIRST, l_quantity::BIGINT NULLS FIRST,
                                 l_extendedprice / l_quantity NULLS FIRST) AS items
            FROM lineitem GROUP BY l_orderkey),
o AS (SELECT format('{:04d}', o_orderkey) AS order_id,
             CASE WHEN o_custkey IS NOT NULL THEN format('{:05d}', o_custkey) END AS user_id,
             coalesce(it.items, []) AS items
      FROM orders LEFT JOIN it ON it.l_orderkey = orders.o_orderkey)
SELECT order_id, user_id, items,
       list_reduce(list_prepend(0.0, list_transform(items, lambda x: x.price * x.quantity)), lambda a, b: a + b)
         AS total_price
FROM o
"""
