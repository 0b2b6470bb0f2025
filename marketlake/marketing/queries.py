"""Marketing reports, computed from a lake or a folder of Parquet exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.marketing import (
    campaigns,
    categories,
    channels,
    customers,
    diagnosis,
    facts,
    kpi,
    sales,
    satisfaction,
)
from marketlake.silver.shop import Shop
from marketlake.sources.tables import load_exports


def marketing_fact_base(spark: SparkSession, folder: str) -> DataFrame:
    """Build the denormalised wide table of delivered orders for ad hoc analysis."""
    return facts.build_wide_table(Shop.open(spark, folder))


def marketing_kpi_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build a summary table of the mart's twenty headline KPIs."""
    return kpi.build_kpi_table(Shop.open(spark, folder))


def satisfaction_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean review score and review count for delivered orders."""
    shop = Shop.open(spark, folder)
    return satisfaction.aggregate_overall(
        facts.with_reviews(shop.delivered_orders, shop, how="inner")
    )


def satisfaction_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Report the monthly review rate and flag statistically significant drops in mean score."""
    return satisfaction.compute_monthly_alerts(Shop.open(spark, folder))


def lateness_vs_satisfaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compare review scores for late and on-time deliveries, weighted by wide-table rows."""
    return satisfaction.aggregate_by_lateness(
        facts.build_weighted_orders(Shop.open(spark, folder))
    )


def lateness_vs_satisfaction_safe(spark: SparkSession, folder: str) -> DataFrame:
    """Compare review scores for late and on-time deliveries, counting each order once."""
    shop = Shop.open(spark, folder)
    return satisfaction.aggregate_by_lateness_safe(
        facts.with_reviews(shop.delivered_orders, shop)
    )


def nps_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an NPS proxy for each category with enough reviews, weighted by wide-table rows."""
    return satisfaction.compute_nps(
        facts.build_weighted_categories(Shop.open(spark, folder))
    )


def nps_by_category_safe(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an NPS proxy for each category with enough reviews, counting each review once per category."""
    shop = Shop.open(spark, folder)
    return satisfaction.compute_nps_safe(
        facts.with_reviews(facts.build_category_sales(shop), shop)
    )


def nps_best_and_worst(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten categories by NPS proxy to promote, and the bottom ten to investigate."""
    return satisfaction.get_nps_extremes(nps_by_category(spark, folder))


def category_score_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each category's deviation from the overall rating into delivery and product effects."""
    return satisfaction.compute_score_drivers(Shop.open(spark, folder))


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Rank categories by revenue, with volume and mean score, weighted by wide-table rows."""
    return sales.by_category(facts.build_weighted_categories(Shop.open(spark, folder)))


def top_categories_safe(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue, distinct orders and rating by category, without join fan-out."""
    shop = Shop.open(spark, folder)
    return sales.aggregate_by_category_safe(
        facts.with_reviews(facts.build_category_sales(shop), shop)
    )


def standardised_category_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate comparable revenue, orders and rating by category, using reviewed orders without price outliers."""
    return sales.aggregate_by_category_standardised(Shop.open(spark, folder))


def customer_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Rank customer states by revenue, with volume and mean score, weighted by wide-table rows."""
    return sales.aggregate_by_state(
        facts.build_weighted_customers(Shop.open(spark, folder))
    )


def customer_geography_safe(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue, orders and rating by customer state and city, without join fan-out."""
    return sales.aggregate_by_location_safe(Shop.open(spark, folder))


def monthly_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate volume, revenue and mean score by month, weighted by wide-table rows."""
    return sales.aggregate_by_month(
        facts.build_weighted_orders(Shop.open(spark, folder))
    )


def monthly_evolution_safe(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders, revenue and mean score by month, without join fan-out."""
    shop = Shop.open(spark, folder)
    return sales.aggregate_by_month_safe(
        facts.with_reviews(facts.build_order_sales(shop), shop)
    )


def category_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute volume by category and calendar month for inventory planning, weighted by wide-table rows."""
    return categories.compute_seasonality(
        facts.build_weighted_categories(Shop.open(spark, folder))
    )


def category_seasonality_safe(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct orders by category and calendar month for inventory planning."""
    return categories.compute_seasonality_safe(
        facts.build_category_sales(Shop.open(spark, folder))
    )


def geo_category_penetration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each category's share of volume per customer state, weighted by wide-table rows."""
    shop = Shop.open(spark, folder)
    return categories.compute_penetration(
        shop.with_customer(facts.build_weighted_categories(shop))
    )


def geo_category_penetration_safe(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of orders containing each category, per customer state."""
    return categories.compute_penetration_safe(Shop.open(spark, folder))


def regional_category_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Identify states where a category underperforms its national share, as candidates for a test campaign."""
    return categories.compute_regional_gaps(Shop.open(spark, folder))


def top_categories_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten categories in each of the eight highest-revenue states, for regional campaigns."""
    shop = Shop.open(spark, folder)
    return categories.get_top_categories_per_state(
        shop.with_customer(facts.build_weighted_categories(shop))
    )


def approx_price_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each category's median price and outlier thresholds from a histogram, to avoid sorting all lines."""
    return categories.compute_price_percentiles(Shop.open(spark, folder))


def loyalty_by_customer_id(spark: SparkSession, folder: str) -> DataFrame:
    """Count customer records by their number of delivered orders."""
    return customers.compute_loyalty_by_customer_id(Shop.open(spark, folder))


def loyalty_by_person(spark: SparkSession, folder: str) -> DataFrame:
    """Count unique customers by their number of wide-table rows."""
    return customers.compute_loyalty(
        facts.build_weighted_customers(Shop.open(spark, folder))
    )


def loyalty_by_person_safe(spark: SparkSession, folder: str) -> DataFrame:
    """Count unique customers by their number of delivered orders, to measure actual repeat purchases."""
    return customers.compute_loyalty_safe(Shop.open(spark, folder))


def loyalty_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segment unique customers into one-time, occasional and loyal buyers by wide-table row count."""
    return customers.aggregate_loyalty_segments(loyalty_by_person(spark, folder))


def monthly_acquisition(spark: SparkSession, folder: str) -> DataFrame:
    """Count new customers by month, with the trend and month-over-month change."""
    return customers.compute_monthly_acquisition(
        customers.get_first_purchases(Shop.open(spark, folder))
    )


def customer_value_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue, order count and average order value per unique customer."""
    return customers.compute_customer_value(Shop.open(spark, folder))


def cohort_retention_value(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention and customer value for each monthly acquisition cohort."""
    return customers.compute_cohort_metrics(Shop.open(spark, folder))


def cohort_monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count each monthly acquisition cohort's active customers in subsequent months, to track retention."""
    return customers.compute_cohort_retention(Shop.open(spark, folder))


def campaign_audiences(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each unique customer to the newcomer, reactivation, loyalty or VIP audience."""
    return campaigns.assign_audiences(Shop.open(spark, folder))


def state_market_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Classify states by volume and satisfaction as targets for growth, improvement or advertising."""
    return campaigns.classify_states(Shop.open(spark, folder))


def channel_acquisition_value(spark: SparkSession, folder: str) -> DataFrame:
    """Compute acquisition cost, lifetime value and return on spend by channel and month, for budget allocation."""
    exports = load_exports(spark, folder)
    return channels.compute_acquisition_metrics(
        Shop.open(spark, folder),
        exports["customer_channels"],
        exports["marketing_spend"],
    )


def satisfaction_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Assign score bands to states and months, and show whether volume fell or grew when a monthly score dropped."""
    shop = Shop.open(spark, folder)
    return diagnosis.compute_satisfaction_trends(
        sales.aggregate_by_state_and_by_month(
            shop.with_customer(facts.build_weighted_orders(shop))
        )
    )


def category_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Classify categories by demand and rating, to separate top performers from poorly rated best sellers."""
    return diagnosis.classify_categories(top_categories(spark, folder))


def review_complaint_words(spark: SparkSession, folder: str) -> DataFrame:
    """Find words overrepresented in each category's bad reviews, to help explain low scores."""
    return diagnosis.compute_complaint_word_lift(Shop.open(spark, folder))
