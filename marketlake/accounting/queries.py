"""Accounting reports, computed from a lake or a folder of Parquet exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.accounting import bridge, cash, losses, payments, revenue, tax
from marketlake.silver.shop import Shop
from marketlake.sources.tables import load_exports


def revenue_lines_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Return line-level revenue detail, with each order line classified as recognised, in transit or excluded."""
    return revenue.segmented_lines(Shop.open(spark, folder))


def revenue_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue totals by segment: recognised, in transit, or lost to cancellation."""
    return revenue.by_segment(Shop.open(spark, folder))


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return recognised product revenue and freight by purchase month."""
    shop = Shop.open(spark, folder)
    return revenue.by_month(revenue.monthly_totals(shop.lines, shop.delivered_orders))


def monthly_revenue_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean monthly recognised revenue and the number of months with sales."""
    shop = Shop.open(spark, folder)
    return revenue.monthly_summary(
        revenue.monthly_totals(shop.lines, shop.delivered_orders)
    )


def revenue_update_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly revenue movements between segments caused by order updates, to explain restatements."""
    exports = load_exports(spark, folder)
    return bridge.build_revenue_bridge(Shop(exports), exports["order_updates"])


def revenue_by_seller_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, line count, mean price and revenue share by seller state."""
    return revenue.by_seller_state(Shop.open(spark, folder))


def top_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all sellers by recognised revenue."""
    shop = Shop.open(spark, folder)
    return revenue.rank_sellers(revenue.recognised_lines(shop), shop.sellers)


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, line count, mean price and revenue share by product category."""
    return revenue.by_category(Shop.open(spark, folder))


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign ABC classes to products by share of recognised revenue, to prioritise inventory."""
    shop = Shop.open(spark, folder)
    return revenue.classify_products_abc(revenue.recognised_lines(shop), shop.products)


def vat_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the VAT included in recognised revenue, by month, seller state and customer state."""
    return tax.vat_by_route(Shop.open(spark, folder))


def vat_by_rates_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """Return VAT at the rates effective at purchase time, retaining sales with no matching rate."""
    return tax.vat_by_rates_in_force(
        Shop.open(spark, folder), load_exports(spark, folder)["tax_rates"]
    )


def order_abandonment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly share of canceled and unavailable orders, the last stage reached, and the amount paid."""
    return losses.lost_orders_by_month(Shop.open(spark, folder))


def payment_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total, count, mean and share of payments by payment type."""
    return payments.by_type(Shop.open(spark, folder))


def installments_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean installment count by payment type, which determines cash flow timing."""
    return payments.installments(Shop.open(spark, folder))


def installment_cash_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Return installment amounts due and the outstanding customer balance by month."""
    return cash.build_installment_schedule(Shop.open(spark, folder))


def payments_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate payments to one row per order so they can be joined without double counting."""
    return payments.aggregate_by_order(Shop.open(spark, folder))


def basket_by_payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean amount paid per order, overall and by payment type combination."""
    return payments.average_basket_by_payment_mix(Shop.open(spark, folder))


def payments_by_customer_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return amount paid, order count, mean basket value and payment share by customer state."""
    return payments.by_customer_state(
        payments.customer_state_totals(Shop.open(spark, folder))
    )


def payments_by_customer_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return amount paid and order count by customer region."""
    return payments.by_customer_region(
        payments.customer_state_totals(Shop.open(spark, folder))
    )


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each order's cost against its payments to find unpaid, underpaid and overpaid orders."""
    return payments.reconcile(Shop.open(spark, folder))
