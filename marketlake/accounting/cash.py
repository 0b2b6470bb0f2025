"""Cash collection schedule for sales that may be paid in monthly installments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.dates import month_label, month_start
from marketlake.functions.exact import amount, cents, integer_divide
from marketlake.functions.orders import PURCHASED_AT, is_revenue_eligible
from marketlake.operators.joins import join_dimension
from marketlake.silver.shop import Shop


def _installment_plans(shop: Shop) -> DataFrame:
    """Sum total cents (``sold``) and per-installment cents (``each``) by purchase month and installment count."""
    orders = shop.table(
        "shop_orders", is_revenue_eligible() & F.col(PURCHASED_AT).isNotNull()
    )
    payments = shop.payments.filter(F.col("payment_value").isNotNull())
    installment_count = F.greatest("payment_installments", F.lit(1))
    payment_cents = cents("payment_value")
    return (
        join_dimension(payments, orders, "order_id", how="inner")
        .withColumn("installments", installment_count)
        .groupBy(month_start(PURCHASED_AT).alias("bought_in"), "installments")
        .agg(
            F.sum(payment_cents).alias("sold"),
            F.sum(integer_divide(payment_cents, "installments")).alias("each"),
        )
    )


def build_installment_schedule(shop: Shop) -> DataFrame:
    """Compute the amount sold, installments due and closing outstanding balance for each month.

    Excludes cancelled and unavailable orders and those without a purchase timestamp. The first installment is
    due in the purchase month and includes the rounding remainder. A payment without installments is due immediately.
    Plans are aggregated before being exploded into months to avoid fanning out individual payment rows.
    """
    installment_index = F.col("number")
    sold_cents = F.col("sold")
    installment_cents = F.col("each")
    due_cents = F.when(
        installment_index == 0,
        sold_cents - installment_cents * (F.col("installments") - 1),
    ).otherwise(installment_cents)
    monthly_totals = (
        _installment_plans(shop)
        .withColumn(
            "number", F.explode(F.sequence(F.lit(0), F.col("installments") - 1))
        )
        .groupBy(F.add_months("bought_in", installment_index).alias("due_in"))
        .agg(
            F.sum(F.when(installment_index == 0, sold_cents).otherwise(0)).alias(
                "sold"
            ),
            F.sum(due_cents).alias("due"),
        )
    )
    return monthly_totals.select(
        month_label("due_in").alias("month"),
        amount("sold").alias("amount_sold"),
        amount("due").alias("amount_due"),
        amount(F.sum(sold_cents - F.col("due")).over(Window.orderBy("due_in"))).alias(
            "outstanding"
        ),
    )
