"""Audit and data quality reports, computed from a lake or a folder of Parquet exports."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from marketlake.quality import audits, gate, rules, scorecard
from marketlake.silver.shop import Shop
from marketlake.sources.lake import Lake
from marketlake.sources.tables import load_exports


def audit_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls in every source column and check critical columns against their completeness thresholds."""
    return audits.completeness(load_exports(spark, folder))


def audit_null_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Report which columns are null together, to distinguish a broken export from an optional field."""
    return audits.profile_null_patterns(load_exports(spark, folder))


def audit_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count the exact duplicate rows in each source table."""
    return audits.count_duplicate_rows(load_exports(spark, folder))


def audit_key_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct values of each join key per table, to compare both sides before a join."""
    return audits.compute_key_cardinality(load_exports(spark, folder))


def approx_key_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cardinality of each identifier. Cheap enough for a daily audit of very large tables."""
    return audits.estimate_key_cardinality(load_exports(spark, folder))


def profile_numeric_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute statistics for every numeric source column, and print table schemas and first rows to stderr."""
    bronze = load_exports(spark, folder)
    audits.show_tables(bronze, audits.NUMERIC_TABLES, sys.stderr)
    return audits.build_numeric_profile(bronze)


def profile_text_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every string and timestamp column to show the period covered and any unexpected or padded values."""
    return audits.build_text_profile(load_exports(spark, folder))


def audit_incoherent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count the invalid dates, prices, payments and scores that reach the marts."""
    return rules.check_value_consistency(Shop.open(spark, folder))


def order_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders by status, revealing statuses that are not mapped to a revenue segment."""
    return audits.count_orders_by_status(Shop.open(spark, folder))


def payments_per_order_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders by their number of payments."""
    return audits.profile_payments_per_order(Shop.open(spark, folder))


def most_split_order_payments(spark: SparkSession, folder: str) -> DataFrame:
    """List the payments of the order with the most payments, to verify that the outlier is genuine."""
    return audits.get_most_split_order_payments(Shop.open(spark, folder))


def sellers_per_order_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders by their number of distinct sellers."""
    return audits.profile_sellers_per_order(Shop.open(spark, folder))


def quality_key_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the declared keys are unique and each order has at most one review."""
    return rules.check_key_uniqueness(load_exports(spark, folder))


def quality_code_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Check that statuses, payment types, states and zip codes are valid."""
    return rules.run_code_checks(load_exports(spark, folder))


def quality_range_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Check that amounts, weights, scores, coordinates and dates are within their expected ranges."""
    return rules.run_range_checks(load_exports(spark, folder)).drop("table_name")


def quality_referential_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the foreign keys of order lines, orders and payments reference existing rows."""
    return rules.check_referential_integrity(load_exports(spark, folder))


def quality_anomaly_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Flag excessive rates of long deliveries, missing reviews and missing product dimensions."""
    return rules.check_anomaly_rates(Shop.open(spark, folder)).drop("table_name")


def quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Report the status of every quality rule, to decide whether a batch can be published."""
    return scorecard.build_scorecard(load_exports(spark, folder))


def item_sequence_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders with gaps or duplicates in their line numbers, a sign of missing or duplicated lines."""
    return rules.find_invalid_line_sequences(load_exports(spark, folder))


def translation_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report which categories lack an English translation (and so drop out of reports), and unused translations."""
    return rules.check_translation_coverage(Shop.open(spark, folder))


def order_lines_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Split order lines into accepted and quarantined tables in a temporary lake, and return totals per verdict."""
    return gate.apply_line_quality_gate(
        load_exports(spark, folder), Lake.temporary(spark)
    )
