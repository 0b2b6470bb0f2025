"""Reconcile totals in the stored gold marts against the stored silver tables.

Totals diverge when silver is upserted or rebuilt without refreshing the marts, or when files go missing.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.exact import wide
from marketlake.marketing.facts import build_weighted_orders
from marketlake.operators.frames import aggregate_into_rows, union_all
from marketlake.quality.checks import verdict
from marketlake.quality.scorecard import QualityError
from marketlake.silver.cleaning import SILVER_SCHEMAS
from marketlake.silver.shop import Shop
from marketlake.sources.lake import Lake

RECONCILIATION = "gold_reconciliation"


class ReconciliationRule(NamedTuple):
    """A gold dataset column and the silver ``measure`` that its sum must match."""

    mart: str
    dataset: str
    column: str
    measure: str


RECONCILIATION_RULES = (
    ReconciliationRule("account", "revenue_delivered", "price", "recognised_revenue"),
    ReconciliationRule(
        "account", "monthly_revenue", "ca_produits", "recognised_revenue"
    ),
    ReconciliationRule(
        "account", "revenue_by_category", "valeur_totale", "line_revenue"
    ),
    ReconciliationRule("account", "payment_breakdown", "valeur_totale", "amount_paid"),
    ReconciliationRule(
        "account", "installments_by_type", "nb_transactions", "payments"
    ),
    ReconciliationRule(
        "logistique", "delivery_delays", "delivery_delay_days", "delivery_days"
    ),
    ReconciliationRule("logistique", "freight_costs", "total_freight_cost", "freight"),
    ReconciliationRule("marketing", "satisfaction_globale", "nombre_avis", "reviews"),
    ReconciliationRule(
        "marketing", "retard_satisfaction", "nombre_commandes", "wide_rows"
    ),
    ReconciliationRule("marketing", "geo_clients", "nombre_commandes", "wide_rows"),
    ReconciliationRule(
        "marketing", "evolution_mensuelle", "nombre_commandes", "wide_rows"
    ),
)


def _decimal_sum(value: Column) -> Column:
    return F.zeroifnull(F.sum(value.cast("decimal(38,2)")))


def _compute_totals(df: DataFrame, **measures: Column) -> DataFrame:
    totals = (
        {"measure": F.lit(name), "silver_total": _decimal_sum(value)}
        for name, value in measures.items()
    )
    return aggregate_into_rows(df, totals)


def _compute_silver_totals(shop: Shop) -> DataFrame:
    delivered_order_totals = _compute_totals(
        build_weighted_orders(shop),
        recognised_revenue=wide("price_cents") / 100,
        delivery_days=F.col("actual_delivery_days"),
        reviews=F.col("identified_count"),
        wide_rows=F.col("wide_rows"),
    )
    line_totals = _compute_totals(
        shop.lines, line_revenue=F.col("price"), freight=F.col("freight_value")
    )
    payment_totals = _compute_totals(
        shop.payments, amount_paid=F.col("payment_value"), payments=F.lit(1)
    )
    return union_all([delivered_order_totals, line_totals, payment_totals])


def reconcile_marts(lake: Lake, marts: Sequence[str]) -> DataFrame:
    """Write and return ``gold_total``, ``silver_total`` and ``status`` for the marts' ``RECONCILIATION_RULES``."""

    def compute_gold_total(rule: ReconciliationRule) -> DataFrame:
        layer = lake.gold(rule.mart)
        layer.require([rule.dataset])
        labels = (F.lit(label).alias(name) for name, label in rule._asdict().items())
        return layer.read(rule.dataset).agg(
            *labels, _decimal_sum(F.col(rule.column)).alias("gold_total")
        )

    lake.silver.require(SILVER_SCHEMAS)
    gold_totals = union_all(
        compute_gold_total(rule) for rule in RECONCILIATION_RULES if rule.mart in marts
    )
    totals = gold_totals.join(_compute_silver_totals(Shop.from_silver(lake)), "measure")
    status = verdict(F.col("gold_total") == F.col("silver_total")).alias("status")
    return lake.reports.write(
        RECONCILIATION, totals.select(*gold_totals.columns, "silver_total", status)
    )


def require_reconciled(results: DataFrame) -> None:
    """Raise ``QualityError`` listing the marts to rebuild if any total does not match."""
    stale_marts = {
        row.mart for row in results.filter(F.col("status") == "failed").collect()
    }
    if stale_marts:
        raise QualityError(
            f"marts that do not add up to silver: {', '.join(sorted(stale_marts))}"
        )
