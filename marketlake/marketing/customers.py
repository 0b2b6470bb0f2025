"""Customer loyalty, acquisition and value reports.

The shop creates a new ``customer_id`` for almost every order, so repeat purchases are only visible per
person (``customer_unique_id``). Person-level reports exclude orders where that key is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from marketlake.functions.dates import month_label, month_start
from marketlake.functions.exact import amount, mean_amount, percent
from marketlake.functions.labels import bucketize
from marketlake.functions.orders import PURCHASED_AT
from marketlake.marketing import facts
from marketlake.operators.frames import sum_by, with_placeholder_rows
from marketlake.operators.summaries import count_frequencies, total_of
from marketlake.silver.shop import Shop

PERSON_KEY = "customer_unique_id"

# Purchase counts at which the next loyalty segment starts, and the published segment labels.
LOYALTY_CUTS = (2, 4)
LOYALTY_SEGMENTS = ("Un achat", "2-3 achats", "4+ achats")


def _group_by_person(df: DataFrame) -> GroupedData:
    return df.filter(F.col(PERSON_KEY).isNotNull()).groupBy(PERSON_KEY)


def _compute_order_count_distribution(
    buyers: GroupedData, order_count: Column, **dimensions: Column
) -> DataFrame:
    totals = buyers.agg(
        order_count.alias("nombre_commandes"),
        *(expr.alias(name) for name, expr in dimensions.items()),
    )
    return count_frequencies(totals, "nombre_commandes", "nombre_clients", *dimensions)


def _first_purchase_month() -> Column:
    return month_label(F.min(PURCHASED_AT))


def _loyalty_segment() -> Column:
    return bucketize("nombre_commandes", LOYALTY_CUTS, LOYALTY_SEGMENTS)


def compute_loyalty_by_customer_id(shop: Shop) -> DataFrame:
    """Count customer records by their number of delivered orders."""
    return _compute_order_count_distribution(
        shop.delivered_orders.groupBy("customer_id"), F.count("*")
    )


def person_summary(weighted_facts: DataFrame) -> DataFrame:
    """Compute loyalty by first purchase month, reusable as ``summary`` in ``compute_loyalty`` and ``compute_monthly_acquisition``."""
    return _compute_order_count_distribution(
        _group_by_person(weighted_facts),
        F.sum("wide_rows"),
        mois_acquisition=_first_purchase_month(),
    )


def compute_loyalty(
    weighted_facts: DataFrame, summary: DataFrame | None = None
) -> DataFrame:
    """Count persons by their number of wide-table rows."""
    if summary is None:
        return _compute_order_count_distribution(
            _group_by_person(weighted_facts), F.sum("wide_rows")
        )
    return sum_by(summary.drop("mois_acquisition"), "nombre_commandes").orderBy(
        "nombre_commandes"
    )


def compute_loyalty_safe(shop: Shop) -> DataFrame:
    """Count persons by their number of delivered orders, and add the loyalty segment."""
    order_counts = shop.per_customer(
        shop.delivered_orders, F.count("*").alias("orders")
    )
    return _compute_order_count_distribution(
        _group_by_person(order_counts), F.sum("orders")
    ).withColumn("segment", _loyalty_segment())


def aggregate_loyalty_segments(distribution: DataFrame) -> DataFrame:
    """Aggregate a loyalty distribution into the three segments, including empty ones."""
    segmented = with_placeholder_rows(
        distribution.withColumn("segment", _loyalty_segment()),
        "segment",
        LOYALTY_SEGMENTS,
    )
    return (
        segmented.groupBy("segment")
        .agg(F.zeroifnull(F.sum("nombre_clients")).alias("nombre_clients"))
        .withColumn(
            "pourcentage",
            percent("nombre_clients", total_of("nombre_clients"), digits=1),
        )
    )


def get_first_purchases(shop: Shop) -> DataFrame:
    """Return the person and earliest purchase timestamp for each customer record with a delivered order."""
    return shop.per_customer(
        shop.delivered_orders, F.min(PURCHASED_AT).alias(PURCHASED_AT)
    )


def compute_monthly_acquisition(
    purchases: DataFrame, summary: DataFrame | None = None
) -> DataFrame:
    """Count new persons by first purchase month, with a centred three-month moving average and monthly change.

    Months without new persons are skipped. Persons without a purchase timestamp get a row outside the time series.
    """
    month = F.col("mois_acquisition")
    new_customers = F.col("nouveaux_clients")
    window = Window.partitionBy(month.isNull()).orderBy(month)
    prev_count = F.lag(new_customers).over(window)
    next_count = F.lead(new_customers).over(window)
    if summary is None:
        summary = _group_by_person(purchases).agg(
            _first_purchase_month().alias("mois_acquisition"),
            F.lit(1).alias("nombre_clients"),
        )
    return (
        summary.groupBy(month)
        .agg(F.sum("nombre_clients").alias("nouveaux_clients"))
        .withColumns(
            {
                "moyenne_mobile": (prev_count + new_customers + next_count) / 3,
                "variation_pct": (new_customers - prev_count) * 100 / prev_count,
            }
        )
        .orderBy(month)
    )


def aggregate_by_person(shop: Shop, orders: DataFrame | None = None) -> DataFrame:
    """Aggregate order count, total price in cents, and first and last purchase per person. Defaults to delivered orders."""
    aggregations = [
        F.sum("order_count").alias("order_count"),
        F.zeroifnull(F.sum("price_cents")).alias("price_cents"),
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
    ]
    sales = facts.build_order_sales(shop, orders).withColumns(
        {
            "order_count": F.lit(1),
            "first_purchase": F.col(PURCHASED_AT),
            "last_purchase": F.col(PURCHASED_AT),
        }
    )
    return _group_by_person(shop.per_customer(sales, *aggregations)).agg(*aggregations)


def compute_customer_value(shop: Shop) -> DataFrame:
    """Compute revenue excluding freight, order count and average order value per person."""
    return aggregate_by_person(shop).select(
        PERSON_KEY,
        amount("price_cents").alias("revenue_total"),
        "order_count",
        mean_amount("price_cents", "order_count").alias("avg_order_value"),
    )


def compute_cohort_metrics(shop: Shop) -> DataFrame:
    """Compute cohort size, repeat customers, total revenue and lifetime value by first purchase month."""
    cohort_size = F.count("*")
    repeat_customers = F.count_if(F.col("order_count") > 1)
    revenue = F.sum("price_cents")
    return (
        aggregate_by_person(shop)
        .groupBy(month_label("first_purchase").alias("mois_acquisition"))
        .agg(
            cohort_size.alias("cohort_size"),
            repeat_customers.alias("repeat_customers"),
            percent(repeat_customers, cohort_size).alias("retention_pct"),
            amount(revenue).alias("revenue_total"),
            mean_amount(revenue, cohort_size).alias("lifetime_value"),
        )
        .orderBy("mois_acquisition")
    )


def compute_cohort_retention(shop: Shop) -> DataFrame:
    """Compute the count and share of active persons by monthly cohort and months since first purchase.

    Every cohort has a row for each month up to the latest purchase month overall, including inactive months.
    Each person's purchase months are collected into a set, whose size is bounded by the number of months in the data.
    """
    orders = shop.with_customer(shop.delivered_orders.dropna(subset=[PURCHASED_AT]))
    months_since = (
        F.months_between("month", "first_month").cast("int").alias("months_since")
    )
    buyers_by_month = F.map_from_entries(F.collect_list(F.struct("month", "count")))
    by_cohort = (
        _group_by_person(orders)
        .agg(F.collect_set(month_start(PURCHASED_AT)).alias("months"))
        .select(
            F.array_min("months").alias("first_month"),
            F.explode("months").alias("month"),
        )
        .groupBy("first_month", "month")
        .count()
        .groupBy("first_month")
        .agg(buyers_by_month.alias("buyers"), F.max("month").alias("last"))
    )
    last_month = F.max("last").over(Window.partitionBy())
    month_range = F.sequence(
        "first_month", last_month, F.make_ym_interval(months=F.lit(1))
    )
    active_customers, cohort_size = (
        F.zeroifnull(F.col("buyers")[F.col(month_col)])
        for month_col in ("month", "first_month")
    )
    return (
        by_cohort.withColumn("months", month_range)
        .withColumn("month", F.explode("months"))
        .select(
            month_label("first_month").alias("mois_acquisition"),
            months_since,
            active_customers.alias("active_customers"),
            percent(active_customers, cohort_size).alias("active_pct"),
        )
    )
