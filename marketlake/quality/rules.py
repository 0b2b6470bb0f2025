"""Data quality rules for the source tables. Rules only report violations and never modify data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.addresses import is_standard_zip
from marketlake.functions.exact import percent
from marketlake.functions.geography import STATES, is_inside_country
from marketlake.functions.labels import is_true
from marketlake.functions.orders import (
    APPROVED_AT,
    DELIVERED_AT,
    LONG_DELIVERY_DAYS,
    ORDER_STATUSES,
    PURCHASED_AT,
)
from marketlake.functions.parsing import parse_review_score
from marketlake.operators.frames import union_all
from marketlake.operators.profiling import count_duplicate_keys, count_orphans
from marketlake.quality.checks import (
    STRICT,
    TOLERANT,
    Check,
    run_checks,
    verdict,
    with_check_status,
)
from marketlake.silver.enrichment import volume_cm3
from marketlake.silver.shop import CATEGORY, Shop
from marketlake.silver.totals import SCORE_RANGE, aggregate_reviews
from marketlake.sources.tables import Tables

# Accepted values. The upper limits for price, freight and weight are exclusive.
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card")
PRICE_LIMIT = 10_000
FREIGHT_LIMIT = 500
WEIGHT_LIMIT_G = 150_000

ANOMALY_LIMIT_PCT = 5

# Uniqueness constraints as (table, column). The last entry allows at most one review per order.
UNIQUE_KEYS = (
    ("shop_orders", "order_id"),
    ("customers", "customer_id"),
    ("products", "product_id"),
    ("sellers", "seller_id"),
    ("category_translation", "product_category_name"),
    ("order_reviews", "review_id"),
    ("order_reviews", "order_id"),
)

# Child table, parent table, join key, and the threshold for the percentage of child rows with a matching parent.
FOREIGN_KEYS = (
    ("order_items", "shop_orders", "order_id", TOLERANT),
    ("order_items", "products", "product_id", TOLERANT),
    ("order_items", "sellers", "seller_id", TOLERANT),
    ("shop_orders", "customers", "customer_id", STRICT),
    ("order_payments", "shop_orders", "order_id", STRICT),
)


def is_price_out_of_range() -> Column:
    """Return whether a line's price is out of range, or null if the price is null."""
    return (F.col("price") <= 0) | (F.col("price") >= PRICE_LIMIT)


def is_freight_out_of_range() -> Column:
    """Return whether a line's freight is out of range, or null if the freight is null."""
    return (F.col("freight_value") < 0) | (F.col("freight_value") >= FREIGHT_LIMIT)


def check_key_uniqueness(bronze: Tables) -> DataFrame:
    """Count duplicates of each unique key, distinguishing exact duplicates from conflicting rows."""
    duplicate_counts = union_all(
        count_duplicate_keys(bronze[table], key).select(
            F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), "*"
        )
        for table, key in UNIQUE_KEYS
    )
    return duplicate_counts.withColumn("status", verdict(F.col("surplus_rows") == 0))


def build_code_checks() -> dict[str, list[Check]]:
    """Build validity checks for raw statuses, payment types, states and zip codes. Nulls are invalid."""

    def build_accepted_values_check(
        column: str, accepted_values: tuple[str, ...]
    ) -> Check:
        return Check(column, ~is_true(F.col(column).isin(*accepted_values)))

    def build_address_checks(prefix: str) -> list[Check]:
        zip_col = f"{prefix}_zip_code_prefix"
        return [
            Check(zip_col, ~is_true(is_standard_zip(zip_col))),
            build_accepted_values_check(f"{prefix}_state", STATES),
        ]

    return {
        "shop_orders": [build_accepted_values_check("order_status", ORDER_STATUSES)],
        "order_payments": [build_accepted_values_check("payment_type", PAYMENT_TYPES)],
        "customers": build_address_checks("customer"),
        "sellers": build_address_checks("seller"),
        "geolocation": build_address_checks("geolocation"),
    }


def run_code_checks(bronze: Tables) -> DataFrame:
    """Run the checks from ``build_code_checks`` and return their counts and statuses."""
    return with_check_status(run_checks(bronze, build_code_checks())).withColumnRenamed(
        "check_name", "column_name"
    )


def build_range_checks() -> dict[str, list[Check]]:
    """Build range checks for amounts, weights, scores, coordinates and date order. Nulls are skipped."""

    def build_check(
        name: str, is_bad: Column, min_valid_pct: float = TOLERANT
    ) -> Check:
        return Check(name, is_bad, skip_unknown=True, min_valid_pct=min_valid_pct)

    weight = F.col("product_weight_g")
    score = F.col("review_score")
    is_bad_score = F.when(
        score.isNotNull(), ~is_true(parse_review_score(score).between(*SCORE_RANGE))
    )
    return {
        "order_items": [
            build_check("price", is_price_out_of_range()),
            build_check("freight_value", is_freight_out_of_range()),
        ],
        "order_payments": [build_check("payment_value", F.col("payment_value") <= 0)],
        "products": [
            build_check("product_weight_g", (weight <= 0) | (weight >= WEIGHT_LIMIT_G))
        ],
        "order_reviews": [build_check("review_score", is_bad_score, STRICT)],
        "geolocation": [build_check("coordinates", _is_outside_country())],
        "shop_orders": [
            build_check(
                "purchase_before_delivery", F.col(PURCHASED_AT) >= F.col(DELIVERED_AT)
            )
        ],
    }


def run_range_checks(bronze: Tables) -> DataFrame:
    """Run the checks from ``build_range_checks`` and return their counts and statuses."""
    return with_check_status(
        run_checks(bronze, build_range_checks())
    ).withColumnRenamed("check_name", "rule_name")


def _is_outside_country() -> Column:
    lat = F.col("geolocation_lat")
    lng = F.col("geolocation_lng")
    return F.when(lat.isNotNull() & lng.isNotNull(), ~is_inside_country(lat, lng))


def check_referential_integrity(
    bronze: Tables, child_table: str | None = None
) -> DataFrame:
    """Check each foreign key for orphan rows, optionally restricted to one child table."""
    counts = union_all(
        count_orphans(bronze[child], bronze[parent], key).select(
            F.lit(child).alias("child_table"),
            F.lit(parent).alias("parent_table"),
            "*",
            F.lit(min_valid_pct).alias("min_valid_pct"),
        )
        for child, parent, key, min_valid_pct in FOREIGN_KEYS
        if child_table in (None, child)
    )
    return with_check_status(counts)


def check_value_consistency(shop: Shop) -> DataFrame:
    """Count the invalid dates, prices, payments and scores that remain after cleaning."""
    purchased_at = F.col(PURCHASED_AT)
    payment_value = F.col("payment_value")
    checks = {
        "shop_orders": [
            Check("delivered_before_purchase", F.col(DELIVERED_AT) < purchased_at),
            Check("approved_before_purchase", F.col(APPROVED_AT) < purchased_at),
        ],
        "order_items": [Check("price_not_positive", F.col("price") <= 0)],
        "order_payments": [
            Check("payment_negative", payment_value < 0),
            Check(
                "zero_voucher",
                (F.col("payment_type") == "voucher") & (payment_value == 0),
            ),
        ],
        "order_reviews": [
            Check("score_out_of_range", ~F.col("review_score").between(*SCORE_RANGE))
        ],
    }
    return run_checks({table: shop.table(table) for table in checks}, checks).select(
        "check_name", "n_rows", "n_bad"
    )


def check_anomaly_rates(shop: Shop, limit_pct: float = ANOMALY_LIMIT_PCT) -> DataFrame:
    """Compute rates of long deliveries, missing reviews and missing product dimensions, alerting above ``limit_pct``.

    The missing review rate must stay strictly below the limit, so it also alerts when equal to it.
    """
    tables = {
        "shop_orders": shop.delivered_orders.join(
            aggregate_reviews(shop.reviews), "order_id", "left"
        ),
        "products": shop.products,
    }
    checks = {
        "shop_orders": [
            Check("long_delivery", F.col("actual_delivery_days") > LONG_DELIVERY_DAYS),
            Check("missing_review", F.col("review_count").isNull()),
        ],
        "products": [
            Check(
                "missing_dimensions",
                F.col("product_weight_g").isNull() | volume_cm3().isNull(),
            )
        ],
    }
    n_flagged = F.col("n_bad")
    n_rows = F.col("n_rows")
    at_limit = (
        (n_flagged > 0)
        & (n_flagged * 100 == n_rows * limit_pct)
        & (F.col("check_name") == "missing_review")
    )
    return run_checks(tables, checks).select(
        "table_name",
        F.col("check_name").alias("anomaly"),
        n_rows,
        n_flagged.alias("n_flagged"),
        percent(n_flagged, n_rows).alias("flagged_pct"),
        ((n_flagged * 100 > n_rows * limit_pct) | at_limit).alias("alert"),
    )


def find_invalid_line_sequences(bronze: Tables) -> DataFrame:
    """Find orders whose line numbers do not run from 1 to n without gaps or duplicates."""
    n_lines = F.col("line_count")
    is_sequential = (
        (F.col("distinct_numbers") == n_lines)
        & (F.col("min_number") == 1)
        & (F.col("max_number") == n_lines)
    )
    return (
        bronze["order_items"]
        .filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("order_item_id").alias("distinct_numbers"),
            F.min("order_item_id").alias("min_number"),
            F.max("order_item_id").alias("max_number"),
        )
        .filter(~is_true(is_sequential))
    )


def check_translation_coverage(shop: Shop) -> DataFrame:
    """Label each category in the products or translations table as ``translated``, ``missing`` or ``unused``."""
    counts = shop.products.groupBy("product_category_name").agg(
        F.count("*").alias("product_count")
    )
    status = F.when(F.col(CATEGORY).isNull(), "missing").when(
        F.col("product_count").isNull(), "unused"
    )
    return counts.join(shop.translations, "product_category_name", "full").select(
        "product_category_name",
        CATEGORY,
        F.zeroifnull("product_count").alias("product_count"),
        status.otherwise("translated").alias("status"),
    )
