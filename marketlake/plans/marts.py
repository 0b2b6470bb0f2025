"""Gold mart definitions: the input tables and output datasets of each mart."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.accounting import payments, revenue
from marketlake.baskets import categories as baskets
from marketlake.functions.orders import PURCHASED_AT, SEGMENT_STATUSES
from marketlake.logistics import delivery, freight
from marketlake.marketing import categories, customers, facts, sales, satisfaction
from marketlake.operators.summaries import to_single_partition
from marketlake.plans.facts import LINE_FACTS, ORDER_FACTS
from marketlake.silver.shop import Shop
from marketlake.sources.scratch import materialize
from marketlake.sources.tables import Tables
from marketlake.threads import run_concurrently

ORDER_SUMMARY = "order-summary"
PAYMENT_TOTALS = "payment-totals"
SELLER_TOTALS = "seller-totals"


class DataSet(NamedTuple):
    """A gold table and the column that is summed for its control total.

    A detailed dataset has one row per line, order or seller. Within a mart, same-named columns must share a type.
    """

    name: str
    rows: DataFrame
    control_column: str
    is_detailed: bool = False


class Mart(NamedTuple):
    """A mart's silver and fact table dependencies, and the function that derives its datasets from them.

    The function also receives the fact tables of other marts in the same build, so it can avoid redundant joins.
    """

    needs: tuple[str, ...]
    facts: tuple[str, ...]
    datasets: Callable[[Shop, Tables], list[DataSet]]


def _filter_delivered_lines(joined: Tables) -> DataFrame:
    return joined[LINE_FACTS].filter(F.col("segment") == "delivered")


def with_shared_totals(
    shop: Shop, joined: Tables, marts: Collection[str], keep: Collection[str] = ()
) -> Tables:
    """Return the fact tables plus materialized aggregates, each shared by several datasets not in ``keep``."""
    totals = {}
    if ORDER_FACTS in joined:
        agg_exprs = (
            *payments.payment_aggregates("payment_count"),
            *delivery.outcome_aggregates(),
        )
        totals[ORDER_SUMMARY] = facts.order_summary(joined[ORDER_FACTS], *agg_exprs)
    if {"account", "logistique"} <= set(marts):
        totals[SELLER_TOTALS] = delivery.seller_totals(
            _filter_delivered_lines(joined), shop.sellers
        )
    if "account" in marts and {"payment_breakdown", "installments_by_type"}.isdisjoint(
        keep
    ):
        totals[PAYMENT_TOTALS] = payments.totals_by_payment_type(shop)
    write_tasks = (partial(materialize, df, name) for name, df in totals.items())
    return {
        **joined,
        **dict(
            zip(
                totals,
                run_concurrently(shop.lines.sparkSession, *write_tasks),
                strict=True,
            )
        ),
    }


def _build_accounting_datasets(shop: Shop, joined: Tables) -> list[DataSet]:
    # Five datasets share one join of lines to orders, and two share one join of payments to customers.
    lines_df = joined[LINE_FACTS].select(
        "segment", *shop.lines.columns, "customer_id", PURCHASED_AT
    )
    if ORDER_SUMMARY in joined:
        state_totals_df = payments.order_state_totals(
            to_single_partition(joined[ORDER_SUMMARY])
        )
    else:
        state_totals_df = payments.customer_state_totals(shop)
    payments_by_state_df = to_single_partition(
        materialize(state_totals_df, "paid-by-state")
    )
    payments_by_type_df = (
        to_single_partition(joined[PAYMENT_TOTALS])
        if PAYMENT_TOTALS in joined
        else None
    )
    # Most orders are delivered, so materialize the remaining lines in one scan for the other two segments.
    undelivered_df = materialize(
        lines_df.filter(F.col("segment") != "delivered"), "undelivered-lines"
    )
    sources = dict.fromkeys(SEGMENT_STATUSES, undelivered_df) | {"delivered": lines_df}
    segment_lines = {
        segment: df.filter(F.col("segment") == segment).drop("segment")
        for segment, df in sources.items()
    }
    top_sellers_df = revenue.rank_sellers(
        segment_lines["delivered"], shop.sellers, joined.get(SELLER_TOTALS)
    )
    return [
        *(
            DataSet(f"revenue_{segment}", df, "price", is_detailed=True)
            for segment, df in segment_lines.items()
        ),
        DataSet(
            "monthly_revenue",
            revenue.by_month(revenue.monthly_line_totals(segment_lines["delivered"])),
            "ca_total",
        ),
        DataSet(
            "payment_breakdown",
            payments.by_type(shop, payments_by_type_df),
            "valeur_totale",
        ),
        DataSet(
            "installments_by_type",
            payments.installments(shop, payments_by_type_df),
            "nb_transactions",
        ),
        DataSet(
            "payments_by_customer_state",
            payments.by_customer_state(payments_by_state_df),
            "valeur_totale",
        ),
        DataSet(
            "payments_by_customer_region",
            payments.by_customer_region(payments_by_state_df),
            "valeur_totale",
        ),
        DataSet(
            "revenue_by_seller_state", revenue.by_seller_state(shop), "valeur_totale"
        ),
        DataSet("top_sellers", top_sellers_df, "ca_genere", is_detailed=True),
        DataSet("revenue_by_category", revenue.by_category(shop), "valeur_totale"),
    ]


def _build_logistics_datasets(shop: Shop, joined: Tables) -> list[DataSet]:
    delivered_df = (
        joined[ORDER_FACTS].filter("is_delivered") if ORDER_FACTS in joined else None
    )
    if ORDER_SUMMARY in joined:
        by_state_df = delivery.orders_by_state(
            to_single_partition(joined[ORDER_SUMMARY].filter("is_delivered"))
        )
    else:
        by_state_df = delivery.by_customer_state(shop)
    if LINE_FACTS in joined:
        by_seller_df = delivery.lines_by_seller(
            _filter_delivered_lines(joined), shop.sellers, joined.get(SELLER_TOTALS)
        )
    else:
        by_seller_df = delivery.by_seller(shop)
    return [
        DataSet(
            "delivery_delays",
            delivery.delivery_times(shop, delivered_df),
            "delivery_delay_days",
            is_detailed=True,
        ),
        DataSet("performance_by_state", by_state_df, "late_orders"),
        DataSet(
            "freight_costs",
            freight.aggregate_by_order(shop),
            "total_freight_cost",
            is_detailed=True,
        ),
        DataSet(
            "seller_performance", by_seller_df, "total_freight_value", is_detailed=True
        ),
    ]


def _build_marketing_datasets(_shop: Shop, joined: Tables) -> list[DataSet]:
    shared_facts = facts.derive_shared_facts(joined[ORDER_FACTS])
    # Every dataset except product affinity is derived from these three summaries.
    order_summary_df = joined.get(ORDER_SUMMARY)
    if order_summary_df is None:
        order_summary_df = materialize(
            facts.order_summary(joined[ORDER_FACTS]), ORDER_SUMMARY
        )
    category_summary_df = materialize(
        facts.category_summary(shared_facts.categories), "category-summary"
    )
    persons_df = to_single_partition(
        materialize(customers.person_summary(shared_facts.orders), "person-summary")
    )
    order_totals_df = to_single_partition(order_summary_df.filter("is_delivered"))
    category_totals_df = to_single_partition(category_summary_df)
    return [
        DataSet(
            "satisfaction_globale",
            satisfaction.aggregate_overall(order_totals_df),
            "nombre_avis",
        ),
        DataSet(
            "retard_satisfaction",
            satisfaction.aggregate_by_lateness(order_totals_df),
            "nombre_commandes",
        ),
        DataSet(
            "top_categories", sales.by_category(category_totals_df), "nombre_commandes"
        ),
        DataSet(
            "geo_clients", sales.aggregate_by_state(order_totals_df), "nombre_commandes"
        ),
        DataSet(
            "evolution_mensuelle",
            sales.aggregate_by_month(order_totals_df),
            "nombre_commandes",
        ),
        DataSet(
            "fidelite_clients",
            customers.compute_loyalty(shared_facts.orders, persons_df),
            "nombre_clients",
        ),
        DataSet(
            "acquisition_mensuelle",
            customers.compute_monthly_acquisition(shared_facts.orders, persons_df),
            "nouveaux_clients",
        ),
        DataSet(
            "nps_par_categorie", satisfaction.compute_nps(category_totals_df), "nb_avis"
        ),
        # Seasonality sorts three times, so on a single partition one task would hold all three sort buffers at once.
        DataSet(
            "saisonnalite_categories",
            categories.compute_seasonality(category_summary_df),
            "nb_commandes",
        ),
        DataSet(
            "penetration_geo_categorie",
            categories.compute_penetration(category_totals_df),
            "nb_commandes",
        ),
        DataSet(
            "affinite_produit",
            baskets.compute_affinity(shared_facts.baskets),
            "achetes_ensemble",
        ),
    ]


_SALES_TABLES = ("shop_orders", "customers", "order_items")
_CATALOGUE_TABLES = ("products", "category_translation")

# Datasets that do not read the orders table, so order updates never change them.
UNAFFECTED_BY_ORDERS = (
    "payment_breakdown",
    "installments_by_type",
    "revenue_by_seller_state",
    "revenue_by_category",
    "freight_costs",
    "affinite_produit",
)

# Mart definitions, keyed by their folder name in the gold layer.
MARTS = {
    "account": Mart(
        (*_SALES_TABLES, *_CATALOGUE_TABLES, "order_payments", "sellers"),
        (LINE_FACTS,),
        _build_accounting_datasets,
    ),
    "logistique": Mart((*_SALES_TABLES, "sellers"), (), _build_logistics_datasets),
    "marketing": Mart(
        (*_SALES_TABLES, *_CATALOGUE_TABLES, "order_payments", "order_reviews"),
        (ORDER_FACTS,),
        _build_marketing_datasets,
    ),
}
