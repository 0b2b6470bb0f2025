"""Fact tables for the marketing reports."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.dates import month_start
from marketlake.functions.exact import wide
from marketlake.functions.orders import PURCHASED_AT, is_delivered
from marketlake.operators.joins import crowded_keys, join_children, join_dimension
from marketlake.silver.shop import CATEGORY, Shop
from marketlake.silver.totals import (
    aggregate_order_lines,
    payment_totals,
    aggregate_reviews,
)
from marketlake.sources.scratch import materialize

# Order and line columns required by the mart's reports.
_ORDER_ATTRIBUTE_COLUMNS = (
    PURCHASED_AT,
    "is_late",
    "customer_unique_id",
    "customer_state",
)
_REVIEW_COUNT_COLUMNS = (
    "review_count",
    "identified_count",
    "scored_count",
    "identified_scored_count",
)
_ORDER_FACT_COLUMNS = (
    *_ORDER_ATTRIBUTE_COLUMNS,
    "payment_count",
    *_REVIEW_COUNT_COLUMNS,
    "score_sum",
    "net_promoters",
)
_LINE_TOTAL_COLUMNS = ("line_count", "price_cents")


def build_wide_table(shop: Shop) -> DataFrame:
    """Build a table with one row per delivered order and combination of its lines, payments and reviews.

    Orders with no lines, payments or reviews are kept, with nulls in the corresponding columns.
    """
    orders = shop.with_customer(shop.delivered_orders).select(
        "order_id",
        "customer_id",
        "customer_unique_id",
        "customer_state",
        PURCHASED_AT,
        "is_late",
    )
    lines = join_dimension(
        shop.with_category(shop.lines), shop.sellers, "seller_id"
    ).select(
        "order_id",
        "order_item_id",
        "product_id",
        "product_category_name",
        CATEGORY,
        "seller_id",
        "seller_state",
        "price",
        "freight_value",
    )
    payments = shop.payments.select(
        "order_id", "payment_sequential", "payment_type", "payment_value"
    )
    reviews = shop.reviews.select("order_id", "review_id", "review_score")
    skewed_keys = crowded_keys([shop.lines, payments, reviews], "order_id")
    return join_children(orders, [lines, payments, reviews], "order_id", skewed_keys)


def build_order_sales(shop: Shop, orders: DataFrame | None = None) -> DataFrame:
    """Join line totals to ``orders`` (delivered orders by default). Totals are null for orders without lines."""
    orders = shop.delivered_orders if orders is None else orders
    return orders.join(
        aggregate_order_lines(shop.lines, "order_id"), "order_id", "left"
    )


def build_category_sales(shop: Shop, lines: DataFrame | None = None) -> DataFrame:
    """Aggregate ``lines`` (all of the shop's lines by default) by delivered order and English category.

    The category is null for uncategorized lines and for orders without lines. Each order has at most
    one row per category, regardless of its line count.
    """
    totals = aggregate_order_lines(
        shop.with_category(shop.lines if lines is None else lines), "order_id", CATEGORY
    )
    return shop.delivered_orders.join(totals, "order_id", "left")


def with_reviews(sales: DataFrame, shop: Shop, how: str = "left") -> DataFrame:
    """Join order-level review totals to each row."""
    return sales.join(aggregate_reviews(shop.reviews), "order_id", how)


def _with_payments_and_reviews(sales: DataFrame, shop: Shop) -> DataFrame:
    return with_reviews(
        sales.join(payment_totals(shop.payments), "order_id", "left"), shop
    )


def _with_fanout_weights(totals: DataFrame) -> DataFrame:
    """Add order totals weighted by the wide table's join fan-out, without building the table.

    An order with L lines, P payments and R reviews has L * P * R wide-table rows. Each line occurs
    P * R times and each review L * P times, so multiplying gives the same sums as the join at
    O(L + P + R) cost.
    """
    line_count, payment_count, review_count = (
        F.coalesce(name, F.lit(1))
        for name in ("line_count", "payment_count", "review_count")
    )
    line_fanout = payment_count * review_count
    review_fanout = line_count * payment_count
    return totals.withColumns(
        {
            "wide_rows": line_count * line_fanout,
            "wide_price_cents": wide("price_cents") * line_fanout,
            "wide_scored": F.col("scored_count") * review_fanout,
            "wide_identified_scored": F.col("identified_scored_count") * review_fanout,
            "wide_score_sum": wide("score_sum") * review_fanout,
            "wide_net_promoters": F.col("net_promoters") * review_fanout,
        }
    )


def build_weighted_orders(shop: Shop) -> DataFrame:
    """Compute wide-table totals per order."""
    return _with_fanout_weights(
        _with_payments_and_reviews(build_order_sales(shop), shop)
    )


def build_weighted_categories(shop: Shop) -> DataFrame:
    """Compute wide-table totals per order and category."""
    return _with_fanout_weights(
        _with_payments_and_reviews(build_category_sales(shop), shop)
    )


def build_weighted_customers(shop: Shop) -> DataFrame:
    """Compute wide-table totals per customer record, including its person key and address."""
    orders = build_weighted_orders(shop)
    return shop.per_customer(
        orders,
        *(
            F.sum(name).alias(name)
            for name in orders.columns
            if name.startswith("wide_")
        ),
    )


class SharedFacts(NamedTuple):
    """Weighted order and category facts with customer attributes, plus category baskets."""

    orders: DataFrame
    categories: DataFrame
    baskets: DataFrame


def order_facts(shop: Shop, orders: DataFrame, *extra_cols: Column) -> DataFrame:
    """Build one row per order id in ``orders`` or the lines, with customer attributes, totals and ``extra_cols``.

    ``is_known`` is null when there is no matching customer.
    """
    sales = aggregate_order_lines(shop.with_category(shop.lines), "order_id", CATEGORY)
    baskets = sales.groupBy("order_id").agg(
        F.collect_list(F.struct(CATEGORY, *_LINE_TOTAL_COLUMNS)).alias("by_category"),
        *(F.sum(name).alias(name) for name in _LINE_TOTAL_COLUMNS),
    )
    passthrough_cols = [is_delivered().alias("is_delivered"), *extra_cols]
    projected_orders = orders.select(
        "order_id", "customer_id", PURCHASED_AT, "is_late", *passthrough_cols
    )
    orders_with_customers = join_dimension(
        projected_orders,
        shop.customers.withColumn("is_known", F.lit(True)),
        "customer_id",
    )
    # Baskets count regardless of order status, so the full outer join keeps those with no match in ``orders``.
    joined = _with_payments_and_reviews(orders_with_customers, shop).join(
        baskets, "order_id", "full"
    )
    fact_cols = (
        "by_category",
        *_LINE_TOTAL_COLUMNS,
        *_ORDER_FACT_COLUMNS,
        "is_known",
        "paid_cents",
    )
    return joined.select(
        "order_id", *orders.select(*passthrough_cols).columns, *fact_cols
    )


def build_shared_facts(shop: Shop) -> SharedFacts:
    """Build facts for a multi-report job, running the joins once and materializing one row per order."""
    required_cols = (
        "is_delivered",
        "by_category",
        *_LINE_TOTAL_COLUMNS,
        *_ORDER_FACT_COLUMNS,
    )
    return derive_shared_facts(
        materialize(
            order_facts(shop, shop.delivered_orders).select(*required_cols),
            "order-facts",
        )
    )


def derive_shared_facts(materialized_facts: DataFrame) -> SharedFacts:
    """Derive ``SharedFacts`` from the materialized output of ``order_facts``."""
    orders = materialized_facts.filter("is_delivered")
    return SharedFacts(
        orders=_with_fanout_weights(orders),
        categories=_with_fanout_weights(
            orders.select(*_ORDER_FACT_COLUMNS, F.inline_outer("by_category"))
        ),
        baskets=materialized_facts.select(
            F.sort_array(F.array_compact(f"by_category.{CATEGORY}")).alias("categories")
        ),
    )


def order_summary(
    materialized_facts: DataFrame, *extra_aggregations: Column
) -> DataFrame:
    """Aggregate materialized ``order_facts`` by state, lateness and month, with any ``extra_aggregations``.

    Rows where ``is_delivered`` is true can replace ``SharedFacts.orders`` in reports on any of these dimensions.
    """
    orders = _with_fanout_weights(materialized_facts)
    keys = (
        "is_delivered",
        "is_known",
        "customer_state",
        "is_late",
        month_start(PURCHASED_AT).alias("month"),
    )
    return orders.groupBy(*keys).agg(
        *_weight_aggregates(orders, "identified_count", "scored_count", "score_sum"),
        *extra_aggregations,
    )


def category_summary(categories: DataFrame) -> DataFrame:
    """Aggregate ``SharedFacts.categories`` by category, state and calendar month, for reports on any of these."""
    keys = (CATEGORY, "customer_state", F.month(PURCHASED_AT).alias("month"))
    return categories.groupBy(*keys).agg(*_weight_aggregates(categories))


def _weight_aggregates(weighted_facts: DataFrame, *extra_cols: str) -> list[Column]:
    """Return sums of the weights and ``extra_cols``, plus the earliest purchase timestamp so reports can derive the month."""
    sum_cols = (
        *(name for name in weighted_facts.columns if name.startswith("wide_")),
        *extra_cols,
    )
    return [
        F.min(PURCHASED_AT).alias(PURCHASED_AT),
        *(F.sum(name).alias(name) for name in sum_cols),
    ]
