"""Value-added tax on recognised revenue, modelled on Brazil's state tax on goods (ICMS).

Prices and freight are tax-inclusive. The total rate on a consumer sale is the internal rate of the
customer's state. For interstate sales, the seller's state receives the interstate rate and the
customer's state the remainder. The report is a management estimate: it does not account for product
exemptions or sellers under a simplified tax regime.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.dates import month_label
from marketlake.functions.exact import amount, rounded_divide, wide
from marketlake.functions.geography import normalize_state
from marketlake.functions.orders import PURCHASED_AT
from marketlake.operators.joins import join_dimension, join_dimension_size_aware
from marketlake.silver.shop import Shop
from marketlake.silver.totals import aggregate_order_lines

ROUTE_COLUMNS = ("seller_state", "customer_state")

# South and Southeast states, excluding Espírito Santo. Sales from these to any unlisted state use the reduced rate.
REDUCED_RATE_ORIGINS = ("MG", "PR", "RJ", "RS", "SC", "SP")


@dataclass(frozen=True)
class TaxRates:
    """Tax rates in basis points. Each state sets its own internal rate, so pass the rates in effect."""

    internal: int = 1800
    internal_by_state: Mapping[str, int] = field(default_factory=dict)
    interstate: int = 1200
    reduced_interstate: int = 700

    def total_rate(self, destination: Column) -> Column:
        """Return the total tax rate for a sale to the ``destination`` state."""
        state_overrides = (
            F.when(destination == state, rate)
            for state, rate in self.internal_by_state.items()
        )
        return F.coalesce(*state_overrides, F.lit(self.internal))

    def origin_rate(self, origin: Column, destination: Column) -> Column:
        """Return the portion of the total rate owed to the seller's state, or null if either state is unknown."""
        is_reduced = origin.isin(*REDUCED_RATE_ORIGINS) & ~destination.isin(
            *REDUCED_RATE_ORIGINS
        )
        interstate_rate = F.when(is_reduced, self.reduced_interstate).otherwise(
            self.interstate
        )
        total = self.total_rate(destination)
        return F.when(origin == destination, total).when(
            origin != destination, F.least(interstate_rate, total)
        )


STANDARD_RATES = TaxRates()


def vat_by_route(shop: Shop, rates: TaxRates = STANDARD_RATES) -> DataFrame:
    """Compute VAT by purchase month, seller state and customer state, rounding once per output row.

    Sales without two valid states are labelled ``undetermined``: their tax is accrued but not allocated
    to a state, so ``gross_amount`` always reconciles to recognised prices plus freight.
    """
    origin, destination = map(F.col, ROUTE_COLUMNS)
    sales = aggregate_order_lines(_lines_with_route(shop), "month", *ROUTE_COLUMNS)
    return _calculate_vat(
        sales, rates.total_rate(destination), rates.origin_rate(origin, destination)
    )


def vat_by_rates_in_force(shop: Shop, rate_history: DataFrame) -> DataFrame:
    """Compute ``vat_by_route`` using effective-dated rates, with a row for each ``rate_id`` applied in a month.

    A rate is effective from its ``valid_from`` until the route's next rate starts; ties go to the highest
    ``rate_id`` (the last entered). Sales with no route, purchase time or effective rate are retained with null tax.
    Each route has few rates, so they are collected into an array to avoid a range join and row fan-out.
    """
    rate = F.struct("valid_from", "rate_id", "rate_bp", "seller_state_bp")
    rates_by_route = rate_history.groupBy(*ROUTE_COLUMNS).agg(
        F.collect_list(rate).alias("history")
    )
    effective_rate = F.array_max(
        F.filter("history", lambda entry: entry["valid_from"] <= F.col(PURCHASED_AT))
    )
    lines = join_dimension_size_aware(
        _lines_with_route(shop), rates_by_route, *ROUTE_COLUMNS
    ).withColumn("rate", effective_rate)
    sales = aggregate_order_lines(lines, "month", *ROUTE_COLUMNS, "rate")
    return _calculate_vat(
        sales, F.col("rate.rate_bp"), F.col("rate.seller_state_bp"), "rate.rate_id"
    )


def _lines_with_route(shop: Shop) -> DataFrame:
    orders = shop.with_customer(shop.delivered_orders).select(
        "order_id",
        PURCHASED_AT,
        month_label(PURCHASED_AT).alias("month"),
        normalize_state("customer_state").alias("customer_state"),
    )
    sellers = shop.sellers.select(
        "seller_id", normalize_state("seller_state").alias("seller_state")
    )
    return join_dimension(
        join_dimension(shop.lines, sellers, "seller_id"),
        orders,
        "order_id",
        how="inner",
    )


def _calculate_vat(
    sales: DataFrame, total_rate: Column, origin_rate: Column, *extra_cols: str
) -> DataFrame:
    origin, destination = map(F.col, ROUTE_COLUMNS)
    gross_cents = F.zeroifnull("price_cents") + F.col("freight_cents")
    vat, origin_vat = (
        rounded_divide(wide(gross_cents) * rate, F.lit(10_000))
        for rate in (total_rate, origin_rate)
    )
    operation = F.when(origin == destination, "intrastate").when(
        origin != destination, "interstate"
    )
    return sales.withColumns({"vat_cents": vat, "origin_cents": origin_vat}).select(
        "month",
        *ROUTE_COLUMNS,
        operation.otherwise("undetermined").alias("operation"),
        "line_count",
        amount(gross_cents).alias("gross_amount"),
        (total_rate / 100).alias("vat_rate_pct"),
        amount("vat_cents").alias("vat_amount"),
        amount("origin_cents").alias("vat_origin_state"),
        amount(F.col("vat_cents") - F.col("origin_cents")).alias(
            "vat_destination_state"
        ),
        amount(gross_cents - F.col("vat_cents")).alias("net_amount"),
        *extra_cols,
    )
