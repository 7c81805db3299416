"""Products that are typically bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.sources.tables import Shop


def bought_together(shop: Shop, partners: int = 10) -> DataFrame:
    """Per product, the ``partners`` others that share its orders most typically.

    The score is the number of shared orders over the geometric mean of both
    products' orders, so a best-seller, which is in many orders anyway, does
    not crowd out the rest.  Returns ``(product_id, rank, other_id,
    shared_orders, score)``; equal scores go by the lower ``other_id``.

    Each pair is counted once, smaller id first, and summed before it is
    shuffled.  The rank limit also applies before the shuffle by product, so
    a product with very many partners sends few of them on.
    """
    baskets = shop.order_items.select("order_id", "product_id").distinct()
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = (baskets.withColumnRenamed("product_id", "a").join(baskets.withColumnRenamed("product_id", "b"), "order_id")
             .where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_orders")))
    scored = (pairs.join(orders.select(F.col("product_id").alias("a"), F.col("n").alias("n_a")), "a")
              .join(orders.select(F.col("product_id").alias("b"), F.col("n").alias("n_b")), "b")
              .withColumn("score", F.round(F.col("shared_orders") / F.sqrt(F.col("n_a") * F.col("n_b")), 12)))
    both = scored.select("shared_orders", "score", F.inline(F.array(
        F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_id")),
        F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_id")))))
    best = Window.partitionBy("product_id").orderBy(F.desc("score"), "other_id")
    return (both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= partners)
            .select("product_id", "rank", "other_id", "shared_orders", "score"))


BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT order_id, product_id FROM shop_order_items),
orders AS (SELECT product_id, COUNT(*) AS n FROM baskets GROUP BY 1),
pairs AS (SELECT x.product_id, y.product_id AS other_id, COUNT(*) AS shared_orders
          FROM baskets x JOIN baskets y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2),
scored AS (SELECT p.*, ROUND(shared_orders / SQRT(a.n * b.n), 12) AS score
           FROM pairs p JOIN orders a ON a.product_id = p.product_id JOIN orders b ON b.product_id = other_id)
SELECT product_id, CAST(ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY score DESC, other_id) AS INTEGER) AS rank,
       other_id, shared_orders, score
FROM scored QUALIFY rank <= 10
"""
