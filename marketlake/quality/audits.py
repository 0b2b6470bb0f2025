"""Source table audits: nulls, duplicates, key cardinality, column profiles and order distributions."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from typing import TextIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.exact import percent
from marketlake.functions.orders import revenue_segment
from marketlake.operators.census import count_duplicates_by_table, profile_tables
from marketlake.operators.frames import (
    aggregate_into_rows,
    union_all,
    with_placeholder_rows,
)
from marketlake.operators.profiling import (
    describe_numeric_columns,
    describe_non_numeric_columns,
    count_nulls,
)
from marketlake.operators.summaries import count_frequencies, total_of
from marketlake.quality.checks import verdict
from marketlake.silver.cleaning import with_integer_score
from marketlake.silver.shop import Shop
from marketlake.silver.totals import payment_totals
from marketlake.sources.catalog import SOURCE_TABLES
from marketlake.sources.tables import Tables

# Exclusive upper limit on each column's null percentage. A limit of 0 means no nulls are allowed.
NULL_PCT_LIMITS = {
    ("shop_orders", "order_id"): 0,
    ("shop_orders", "order_purchase_timestamp"): 0,
    ("customers", "customer_id"): 0,
    ("products", "product_id"): 0,
    ("order_items", "price"): 0,
    ("order_reviews", "review_score"): 5,
    ("products", "product_weight_g"): 20,
}

# Join key columns by table.
JOIN_KEYS = {
    "shop_orders": ("order_id", "customer_id"),
    "customers": ("customer_id",),
    "order_items": ("order_id", "product_id", "seller_id"),
    "order_payments": ("order_id",),
    "order_reviews": ("order_id",),
    "products": ("product_id",),
    "sellers": ("seller_id",),
}
IDENTIFIERS = JOIN_KEYS | {"customers": ("customer_id", "customer_unique_id")}

NUMERIC_TABLES = (
    "order_items",
    "order_payments",
    "products",
    "geolocation",
    "order_reviews",
)

# A HyperLogLog sketch of 2**14 buckets has a standard error of 0.8%.
SKETCH_LOG2_BUCKETS = 14


def union_table_reports(
    tables: Iterable[str], build_report: Callable[[str], DataFrame]
) -> DataFrame:
    """Union the per-table reports into one DataFrame, with ``table_name`` as the first column."""
    return union_all(
        build_report(table).select(F.lit(table).alias("table_name"), "*")
        for table in tables
    )


def with_null_check_status(counts: DataFrame) -> DataFrame:
    """Add ``null_pct`` to the null counts, and a ``status`` for columns that have a null limit."""
    limit = F.coalesce(
        *(
            F.when(
                (F.col("table_name") == table) & (F.col("column_name") == column), pct
            )
            for (table, column), pct in NULL_PCT_LIMITS.items()
        )
    )
    null_count = F.col("null_count")
    row_count = F.col("row_count")
    status = F.when(
        limit.isNotNull(),
        verdict((null_count == 0) | (null_count * 100 < limit * row_count)),
    )
    return counts.withColumns(
        {"null_pct": percent(null_count, row_count), "status": status}
    )


def completeness(bronze: Tables) -> DataFrame:
    """Count nulls per column and check them against the limits. Shuffles only one row of counts per task."""
    return with_null_check_status(
        union_table_reports(SOURCE_TABLES, lambda table: count_nulls(bronze[table]))
    )


def profile_source_tables(bronze: Tables, count_distinct: bool = True) -> DataFrame:
    """Profile the nine source tables."""
    return profile_tables(
        {table: bronze[table] for table in SOURCE_TABLES}, count_distinct
    )


def count_duplicate_rows(bronze: Tables) -> DataFrame:
    """Count the total rows and exact duplicates in each table."""
    return count_duplicates_by_table(profile_source_tables(bronze))


def profile_null_patterns(bronze: Tables) -> DataFrame:
    """Return each combination of null columns with its row count and percentage of the table."""
    return (
        profile_source_tables(bronze, count_distinct=False)
        .withColumn(
            "row_pct", percent("row_count", total_of("row_count", "table_name"))
        )
        .filter(F.size("null_columns") > 0)
        .select(
            "table_name",
            F.array_join("null_columns", ",").alias("null_columns"),
            "row_count",
            "row_pct",
        )
    )


def compute_key_cardinality(bronze: Tables) -> DataFrame:
    """Compute the exact distinct count of each join key. All keys share one shuffle."""
    keys = [
        (table, column) for table, columns in JOIN_KEYS.items() for column in columns
    ]
    values = union_all(
        bronze[table].select(
            F.lit(key_index).alias("key"), F.col(column).alias("value")
        )
        for key_index, (table, column) in enumerate(keys)
    )
    counts = (
        with_placeholder_rows(values.distinct(), "key", range(len(keys)))
        .groupBy("key")
        .agg(F.count("value").alias("n"))
    )
    tables, columns = (
        F.lit(list(names))[F.col("key")] for names in zip(*keys, strict=True)
    )
    return counts.select(
        tables.alias("table_name"),
        columns.alias("key_column"),
        F.col("n").alias("distinct_count"),
    )


def estimate_key_cardinality(bronze: Tables) -> DataFrame:
    """Return the non-null count and approximate distinct count of each identifier. Only sketches are shuffled."""

    def build_aggregates(column: str) -> dict[str, Column]:
        # The sketch ignores empty strings, so hash the values first to make sure they are counted.
        hashes = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return {
            "key_column": F.lit(column),
            "value_count": F.count(column),
            "approx_distinct": F.hll_sketch_estimate(
                F.hll_sketch_agg(hashes, SKETCH_LOG2_BUCKETS)
            ),
        }

    return union_table_reports(
        IDENTIFIERS,
        lambda table: aggregate_into_rows(
            bronze[table], map(build_aggregates, IDENTIFIERS[table])
        ),
    )


def build_numeric_profile(bronze: Tables) -> DataFrame:
    """Compute the count, mean, standard deviation and range of every numeric column, including review scores."""

    def describe(table: str) -> DataFrame:
        return describe_numeric_columns(
            with_integer_score(bronze[table])
            if table == "order_reviews"
            else bronze[table]
        )

    return union_table_reports(NUMERIC_TABLES, describe)


def build_text_profile(bronze: Tables) -> DataFrame:
    """Report the type, count, range and badly formatted values of every string and timestamp column."""
    return union_table_reports(
        SOURCE_TABLES, lambda table: describe_non_numeric_columns(bronze[table])
    )


def show_tables(
    tables: Tables, names: Iterable[str], out: TextIO, num_rows: int = 5
) -> None:
    """Print each table's schema and first rows."""
    with redirect_stdout(out):
        for name in names:
            print(name)
            tables[name].printSchema()
            tables[name].show(num_rows)


def count_orders_by_status(shop: Shop) -> DataFrame:
    """Count orders by status and label each status with its revenue segment."""
    counts = count_frequencies(shop.orders, "order_status", "order_count")
    return counts.select(
        "order_status", revenue_segment().alias("segment"), "order_count"
    )


def profile_payments_per_order(shop: Shop) -> DataFrame:
    """Count order IDs by their number of payments."""
    counts = payment_totals(shop.payments).select(
        F.col("payment_count").alias("nb_payments")
    )
    return count_frequencies(counts, "nb_payments", "order_count")


def get_most_split_order_payments(shop: Shop) -> DataFrame:
    """Return the payments of the order with the most payments, in sequence. Break ties by lowest order ID."""
    orders = payment_totals(shop.payments).filter(F.col("order_id").isNotNull())
    top_order = (
        orders.orderBy(F.desc("payment_count"), "order_id").limit(1).select("order_id")
    )
    payments = shop.payments.filter(F.col("order_id") == top_order.scalar())
    # The secondary sort key lets Spark spread a heavily skewed sequence number across partitions.
    return payments.orderBy(
        F.asc_nulls_last("payment_sequential"), F.spark_partition_id()
    )


def profile_sellers_per_order(shop: Shop) -> DataFrame:
    """Count order IDs by their number of distinct sellers."""
    counts = shop.lines.groupBy("order_id").agg(
        F.count_distinct("seller_id").alias("nb_sellers")
    )
    return count_frequencies(counts, "nb_sellers", "order_count")
