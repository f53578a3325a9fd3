"""What customers buy together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from joinery.model import one_per_key
from joinery.operators.ranges import number_rows, running_total
from joinery.session import checkpoint

PRODUCTS_PER_BLOCK = 500
# So many of the best-selling products are sent to every task.
BEST_SELLERS = 10_000


def products_bought_together(lines: DataFrame, min_orders: int = 5, block: int = PRODUCTS_PER_BLOCK) -> DataFrame:
    """Pairs of products that at least ``min_orders`` orders hold together, and how much more often than chance.

    An order holds a product if it has a line of it with a positive quantity.
    Returns product_a < product_b, orders_together, orders_a, orders_b and
    lift = orders_together x all orders / (orders_a x orders_b).

    A pair is no more frequent than its rarer product, so products of fewer than
    ``min_orders`` orders go first. An order of many products is cut into
    blocks of ``block``, and every pair of blocks is paired on its own, so neither a large
    order nor a product that is in most orders is one task.
    """
    held = checkpoint(lines.filter("quantity > 0").select("order_id", "product_id").distinct())
    all_orders = held.select("order_id").distinct().count()
    orders = held.groupBy("product_id").agg(F.count("*").alias("orders")).filter(F.col("orders") >= min_orders)
    orders = checkpoint(orders)
    common = held.join(orders.select("product_id"), "product_id", "left_semi")

    place = F.row_number().over(Window.partitionBy("order_id").orderBy("product_id")) - 1
    placed = common.withColumn("block", F.floor(place / block)).withColumn("last", F.max("block").over(Window.partitionBy("order_id")))
    # Blocks follow the order of ids, so the lower product of a pair lies in the same or an earlier block.
    lower = placed.select("order_id", F.col("product_id").alias("product_a"), F.col("block").alias("a"),
                          F.explode(F.sequence("block", "last")).alias("b"))
    upper = placed.select("order_id", F.col("product_id").alias("product_b"), F.explode(F.sequence(F.lit(0).cast("long"), "block")).alias("a"),
                          F.col("block").alias("b"))
    pairs = (lower.join(upper, ["order_id", "a", "b"]).filter("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")).filter(F.col("orders_together") >= min_orders))
    for side in ("a", "b"):
        pairs = pairs.join(orders.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    lift = F.col("orders_together") * F.lit(float(all_orders)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


# DuckDB statement of the same result, used to test it.
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT order_id, product_id FROM order_details WHERE quantity > 0),
n AS (SELECT product_id, COUNT(*) AS n FROM h GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together,
       ANY_VALUE(na.n) AS orders_a, ANY_VALUE(nb.n) AS orders_b,
       COUNT(*) * (SELECT COUNT(DISTINCT order_id) FROM h) / (ANY_VALUE(na.n) * ANY_VALUE(nb.n)::DOUBLE) AS lift
FROM h a JOIN h b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN n na ON na.product_id = a.product_id JOIN n nb ON nb.product_id = b.product_id
GROUP BY 1, 2 HAVING COUNT(*) >= 5
"""


def recommend_products(customers: DataFrame, products: DataFrame, orders: DataFrame, lines: DataFrame, cutoff: dt.date,
                       count: int = 10) -> DataFrame:
    """The ``count`` products most often ordered before ``cutoff`` that each customer hasn't ordered yet.

    Returns customer_id, rank from 1 and product_id, fewer rows where fewer such
    products exist. An order holds a product if it has a line of it with a
    positive quantity; orders without a date don't count; equally frequent products rank by id.

    Products are ranked once for all. A customer's n-th new product lies n places
    down that ranking, plus one for every ordered product above it. An
    ordered product lies above it if fewer than n new ones precede it, so counts of ordered
    products by the number of new ones before them give all places, and
    no customer meets the whole catalogue.
    """
    dated = orders.filter(F.col("order_date") < F.lit(cutoff)).select(F.col("id").alias("order_id"), "customer_id")
    held = one_per_key(lines.filter("quantity > 0").select("order_id", "product_id"), "order_id", "order_id", "product_id")
    # Both sides are distinct, so each joined row is another order of the product by the customer.
    held = held.join(one_per_key(dated, "order_id", "order_id", "customer_id"), "order_id")
    pairs = checkpoint(held.groupBy("customer_id", "product_id").agg(F.count("*").alias("orders")))
    popular = pairs.groupBy("product_id").agg(F.sum("orders").alias("orders"))
    ranking = (products.select(F.col("id").alias("product_id")).distinct().join(popular, "product_id", "left")
               .select("product_id", (-F.coalesce("orders", F.lit(0))).alias("order")))
    ranking = checkpoint(number_rows(ranking, ["order", "product_id"], "place").select("product_id", "place"))

    ordered = pairs.select("customer_id", "product_id").join(ranking, "product_id").withColumn("one", F.lit(1))
    ordered = running_total(ordered, "customer_id", "place", "one", "ordered_before")
    new_before = F.col("place") - 1 - F.col("ordered_before")
    above = (ordered.filter(new_before < count).groupBy("customer_id")
             .agg(*[F.count_if(new_before < n).alias(f"above{n}") for n in range(1, count + 1)]))
    places = F.array(*[F.lit(n) + F.coalesce(f"above{n}", F.lit(0)) for n in range(1, count + 1)])
    wanted = (customers.select(F.col("id").alias("customer_id")).distinct().join(above, "customer_id", "left")
              .select("customer_id", F.posexplode(places).alias("rank", "place")))
    # Nearly all customers want the same few products, which a shuffle would send to a few tasks.
    best = F.col("place") <= BEST_SELLERS
    found = (wanted.filter(best).join(F.broadcast(ranking.filter(best)), "place")
             .unionByName(wanted.filter(~best).join(ranking.filter(~best), "place")))
    return found.select("customer_id", (F.col("rank") + 1).alias("rank"), "product_id")


# DuckDB statement of the ten recommendations for orders before October 2025, used to test them.
RECOMMEND_PRODUCTS_SQL = """
WITH h AS (SELECT DISTINCT o.customer_id, o.id AS order_id, l.product_id FROM order_details l JOIN shop_orders o ON o.id = l.order_id
           WHERE l.quantity > 0 AND o.order_date < DATE '2025-10-01'),
p AS (SELECT p.id AS product_id, COUNT(DISTINCT h.order_id) AS n FROM products p LEFT JOIN h ON h.product_id = p.id GROUP BY 1),
c AS (SELECT DISTINCT id AS customer_id FROM customers)
SELECT customer_id, CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY n DESC, product_id) AS INTEGER) AS rank, product_id
FROM c CROSS JOIN p WHERE (customer_id, product_id) NOT IN (SELECT customer_id, product_id FROM h WHERE customer_id IS NOT NULL)
QUALIFY rank <= 10
"""
