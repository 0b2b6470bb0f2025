"""Product recommendations and product groups based on repeated co-purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.components import connected_components
from marketlake.operators.cooccurrence import Cooccurrence, find_cooccurrence
from marketlake.operators.joins import join_dimension_size_aware
from marketlake.silver.shop import Shop

MIN_SHARED_BASKETS = 2


def _find_copurchases(shop: Shop, min_shared: int) -> Cooccurrence:
    return find_cooccurrence(
        shop.lines.select("order_id", "product_id").toDF("basket", "item"), min_shared
    )


def recommend_products(
    shop: Shop, top_n: int = 5, min_shared: int = MIN_SHARED_BASKETS
) -> DataFrame:
    """Return the ``top_n`` co-purchased products for each product, ranked by shared basket count and then by id.

    ``confidence`` is the share of the product's baskets that also contain the suggested product.
    """
    copurchases = _find_copurchases(shop, min_shared)
    recommendations = copurchases.best_partners(top_n).join(
        copurchases.basket_counts, "item"
    )
    return recommendations.select(
        F.col("item").alias("product_id"),
        F.col("rank").cast("bigint").alias("rang"),
        F.col("partner").alias("suggested_product_id"),
        F.col("shared").alias("orders_together"),
        (F.col("shared") / F.col("baskets")).alias("confidence"),
    )


def find_copurchase_groups(
    shop: Shop, min_shared: int = MIN_SHARED_BASKETS
) -> DataFrame:
    """Find the connected components of the co-purchase graph, using each one's lowest product id as its group id."""
    components = connected_components(
        _find_copurchases(shop, min_shared).spanning_links(), "item_a", "item_b"
    )
    component_sizes = components.groupBy("component").agg(
        F.count("*").alias("group_size")
    )
    return join_dimension_size_aware(components, component_sizes, "component").select(
        F.col("node").alias("product_id"),
        F.col("component").alias("group_id"),
        "group_size",
    )
