"""Payment reports and reconciliation. An order's basket value is the sum of its payments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.exact import amount, cents, exact_mean, mean_amount, percent
from marketlake.functions.geography import region_of
from marketlake.functions.orders import is_revenue_eligible
from marketlake.operators.frames import sum_by
from marketlake.operators.summaries import total_of
from marketlake.silver.shop import Shop
from marketlake.silver.totals import compute_order_costs, payment_totals

RECONCILIATION_TOLERANCE_CENTS = 1


def payment_aggregates(count_col: str = "*") -> list[Column]:
    """Return aggregate expressions for the count of ``count_col``, the non-null amount count and total cents paid."""
    return [
        F.count(count_col).alias("row_count"),
        F.count("paid_cents").alias("valued_count"),
        F.sum("paid_cents").alias("paid_cents"),
    ]


def _aggregate_payments(
    df: DataFrame, *keys: str, further: Sequence[Column] = ()
) -> DataFrame:
    return df.groupBy(*keys).agg(*payment_aggregates(), *further)


def _payment_share() -> Column:
    return percent("paid_cents", total_of("paid_cents")).alias("pourcentage_valeur")


def totals_by_payment_type(shop: Shop) -> DataFrame:
    """Aggregate payments by type. The result can be reused as ``totals`` in ``by_type`` and ``installments``."""
    payments = shop.payments.withColumn("paid_cents", cents("payment_value"))
    return _aggregate_payments(
        payments,
        "payment_type",
        further=[exact_mean("payment_installments").alias("parcelles_moyennes")],
    )


def by_type(shop: Shop, totals: DataFrame | None = None) -> DataFrame:
    """Return the total, count, mean and share of payments by payment type, without filtering on orders."""
    totals = totals_by_payment_type(shop) if totals is None else totals
    return totals.select(
        "payment_type",
        amount("paid_cents").alias("valeur_totale"),
        F.col("row_count").alias("nb_transactions"),
        mean_amount("paid_cents", "valued_count").alias("valeur_moyenne"),
        _payment_share(),
    ).orderBy(F.desc("valeur_totale"), "payment_type")


def installments(shop: Shop, totals: DataFrame | None = None) -> DataFrame:
    """Return the mean installment count per payment, by payment type."""
    totals = totals_by_payment_type(shop) if totals is None else totals
    report = totals.select(
        "payment_type",
        "parcelles_moyennes",
        F.col("row_count").alias("nb_transactions"),
    )
    return report.orderBy(F.desc("nb_transactions"), "payment_type")


def aggregate_by_order(shop: Shop) -> DataFrame:
    """Aggregate payments to one row per order id with total paid, maximum installment count and payment types."""
    return payment_totals(shop.payments).select(
        "order_id",
        amount("paid_cents").alias("valeur_totale_payee"),
        F.col("max_installments").alias("max_parcelles"),
        F.col("payment_types").alias("types_paiement"),
    )


def average_basket_by_payment_mix(shop: Shop) -> DataFrame:
    """Return mean basket value by payment type combination and overall, excluding cancelled and unavailable orders."""
    eligible_orders = shop.table("shop_orders", is_revenue_eligible())
    order_payments = payment_totals(shop.payments).join(
        eligible_orders.select("order_id"), "order_id"
    )
    return (
        _aggregate_payments(order_payments, "payment_types")
        .select(
            F.col("payment_types").alias("types_paiement"),
            F.col("row_count").alias("nb_commandes"),
            mean_amount("paid_cents", "valued_count").alias("panier_moyen"),
            mean_amount(total_of("paid_cents"), total_of("valued_count")).alias(
                "panier_moyen_global"
            ),
        )
        .orderBy(F.desc("nb_commandes"), "types_paiement")
    )


def customer_state_totals(shop: Shop) -> DataFrame:
    """Aggregate paid orders of any status by customer state. ``is_known`` is null for unmatched customers."""
    order_payments = payment_totals(shop.payments).join(shop.orders, "order_id")
    customer_states = shop.customers.select(
        "customer_id", "customer_state", F.lit(True).alias("is_known")
    )
    customer_totals = _aggregate_payments(order_payments, "customer_id").join(
        customer_states, "customer_id", "left"
    )
    return sum_by(customer_totals.drop("customer_id"), "customer_state", "is_known")


def order_state_totals(summary: DataFrame) -> DataFrame:
    """Roll up a finer-grained order summary to the same result as ``customer_state_totals``.

    ``summary`` must contain the ``payment_aggregates`` columns for its paid orders.
    """
    keys = ("customer_state", "is_known")
    paid_summary = summary.filter(F.col("row_count") > 0)
    return sum_by(
        paid_summary.select(*keys, "row_count", "valued_count", "paid_cents"), *keys
    )


def by_customer_state(totals: DataFrame) -> DataFrame:
    """Build the state report from ``customer_state_totals``. The share denominator includes unmatched customers."""
    return (
        totals.select(
            "customer_state",
            "is_known",
            amount("paid_cents").alias("valeur_totale"),
            F.col("row_count").alias("nb_commandes"),
            mean_amount("paid_cents", "valued_count").alias("panier_moyen"),
            _payment_share(),
        )
        .filter("is_known")
        .drop("is_known")
        .orderBy(F.desc("valeur_totale"), "customer_state")
    )


def by_customer_region(totals: DataFrame) -> DataFrame:
    """Roll up ``customer_state_totals`` by region. Invalid and missing states are grouped under a null region."""
    return (
        totals.filter("is_known")
        .groupBy(region_of("customer_state").alias("region"))
        .agg(
            amount(F.sum("paid_cents")).alias("valeur_totale"),
            F.sum("row_count").alias("nb_commandes"),
        )
        .orderBy(F.desc("valeur_totale"), "region")
    )


def reconcile(
    shop: Shop, tolerance_cents: int = RECONCILIATION_TOLERANCE_CENTS
) -> DataFrame:
    """Return each order's cost, amount paid, difference and reconciliation status."""
    difference_cents = F.col("paid_cents") - F.col("cost_cents")
    status = (
        F.when(F.col("cost_cents").isNull(), "no_lines")
        .when(F.col("paid_cents").isNull(), "no_payment")
        .when(F.abs(difference_cents) <= tolerance_cents, "matched")
        .when(difference_cents > 0, "overpaid")
        .otherwise("underpaid")
    )
    order_payments = payment_totals(shop.payments).select(
        "order_id", F.zeroifnull("paid_cents").alias("paid_cents")
    )
    return (
        shop.orders.join(compute_order_costs(shop.lines), "order_id", "left")
        .join(order_payments, "order_id", "left")
        .select(
            "order_id",
            amount("cost_cents").alias("order_total"),
            amount("paid_cents").alias("paid_total"),
            amount(difference_cents).alias("difference"),
            status.alias("status"),
        )
    )
