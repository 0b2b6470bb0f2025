"""Scalability tests for scans, shuffles and skew handling on large tables."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlake.accounting.queries import monthly_revenue, payment_reconciliation
from marketlake.marketing import categories, facts, sales
from marketlake.operators.duplicates import count_copies, explode_copies
from marketlake.operators.joins import (
    crowded_keys,
    join_children,
    join_dimension,
    join_dimension_size_aware,
)
from marketlake.operators.ordered import top_n_per_key
from marketlake.quality.queries import audit_null_patterns, quality_scorecard
from marketlake.silver.shop import Shop
from marketlake.sources.scratch import materialize
from tests.support import (
    NO_COALESCE_SETTINGS,
    physical_plan,
    collect_sorted_rows,
    session_settings,
    tables,
)

ROW_COUNT = 60_000

# Simulate large tables: disable automatic broadcast joins and lower the AQE size thresholds to a few kilobytes.
LARGE_SCALE_SETTINGS = NO_COALESCE_SETTINGS | {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000).cast("string")
    return spark.range(ROW_COUNT, numPartitions=16).select(
        key.alias("key"), F.md5(F.col("id").cast("string")).alias("text")
    )


def largest_task_share(df):
    sizes = [
        row[1]
        for row in df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("text"))
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_monthly_revenue_uses_column_pruning_and_predicate_pushdown(
    spark, sample_folder
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(monthly_revenue(spark, sample_folder))
    assert (
        "ReadSchema: struct<order_id:string,product_id:string,price:double,freight_value:double>"
        in plan
    )
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(order_status,delivered\)", plan)


def test_joins_on_order_id_shuffle_each_table_once(spark, sample_folder):
    assert (
        physical_plan(payment_reconciliation(spark, sample_folder)).count("Exchange")
        == 3
    )
    assert (
        physical_plan(
            facts.build_weighted_orders(Shop.open(spark, sample_folder))
        ).count("Exchange")
        == 4
    )


def test_dimension_join_splits_hot_key_unlike_plain_join(skewed):
    dimension_df = skewed.groupBy("key").count()
    assert largest_task_share(skewed.join(dimension_df, "key")) > 1 / 3
    assert (
        largest_task_share(join_dimension(skewed, dimension_df, "key", how="inner"))
        < 0.1
    )


def test_size_aware_dimension_join_avoids_shuffle_by_key(spark, skewed):
    df = materialize(skewed.withColumn("key", F.lit("only")), "rows")
    dimension_df = df.groupBy("key").count()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        assert "hashpartitioning(coalesce(key" in physical_plan(
            join_dimension(df, dimension_df, "key")
        )
        assert "hashpartitioning" not in physical_plan(
            join_dimension_size_aware(df, dimension_df, "key")
        )


def test_small_micro_batch_filters_orders_with_semi_join_before_shuffle(
    spark, sample_folder, tmp_path
):
    shop = Shop.open(spark, sample_folder)
    input_dir = str(tmp_path / "arrivals")
    plans = []
    shop.lines.limit(20).coalesce(1).write.parquet(input_dir)
    writer = (
        spark.readStream.schema(shop.lines.schema)
        .parquet(input_dir)
        .writeStream.trigger(availableNow=True)
    )
    writer = writer.foreachBatch(
        lambda batch_df, _: plans.append(
            physical_plan(shop.delivered_orders_for(batch_df))
        )
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        writer.option(
            "checkpointLocation", str(tmp_path / "progress")
        ).start().awaitTermination()
    pre_shuffle_plan = plans[0].partition("Exchange")[2]
    assert (
        re.search("BroadcastHashJoin .*LeftSemi", pre_shuffle_plan)
        and "SortMergeJoin" not in pre_shuffle_plan
    )


def test_join_children_spreads_hot_key_across_tasks(skewed):
    parent_df = skewed.select("key").distinct()
    assert (
        largest_task_share(
            join_children(
                parent_df, [skewed], "key", crowded_keys([skewed], "key", 500)
            )
        )
        < 0.1
    )


def test_join_children_spreads_high_fan_out_key_even_when_broadcast(spark):
    parent_df = spark.range(1, numPartitions=1).select(F.col("id").alias("key"))
    child_dfs = [
        spark.range(300).select(
            F.floor(F.col("id") / 300).alias("key"), F.col("id").alias(n)
        )
        for n in "ab"
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10g"}):
        joined_df = join_children(
            parent_df, child_dfs, "key", crowded_keys(child_dfs, "key", 500)
        )
        assert (
            largest_task_share(joined_df.withColumn("text", F.col("a") + F.col("b")))
            < 0.15
        )


def test_join_children_spreads_duplicates_from_single_partition_across_tasks(
    spark, skewed
):
    child_df = skewed.withColumn("text", F.col("key")).coalesce(1)
    joined_df = join_children(
        child_df.select("key").distinct(),
        [child_df],
        "key",
        crowded_keys([child_df], "key", 500),
    )
    assert largest_task_share(joined_df) < 0.1
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(child_df)


def test_lines_are_aggregated_by_product_and_price_before_join(spark):
    lines = [("hit", 5.0)] * 1000 + [
        ("other", float(price)) for price in range(1, 1001)
    ]
    shop = Shop(
        tables(
            spark,
            order_items=[
                {"order_id": "o", "product_id": product, "price": price}
                for product, price in lines
            ],
            products=[
                {"product_id": product, "product_category_name": "redes"}
                for product in ("hit", "other")
            ],
        )
    )
    assert collect_sorted_rows(
        categories.price_counts(shop).filter("product_id = 'hit'")
    ) == [("hit", 5.0, 1000, "redes")]
    assert collect_sorted_rows(categories.compute_price_percentiles(shop)) == [
        ("redes", 2000, 5.0, 800.0, 980.0)
    ]


def test_null_pattern_audit_shuffles_only_counts(spark, sample_folder):
    assert "xxhash64" not in physical_plan(audit_null_patterns(spark, sample_folder))


def test_scorecard_scans_each_table_once_for_row_checks_and_once_for_key_checks(
    spark, sample_folder
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        scans = Counter(
            re.findall(
                r"/(\w+)\.parquet",
                physical_plan(quality_scorecard(spark, sample_folder)),
            )
        )
    anomaly_check_tables = ("shop_orders", "order_reviews", "products")
    assert len(scans) == 9 and all(
        count <= 2 + (table in anomaly_check_tables) for table, count in scans.items()
    )


@pytest.mark.parametrize("merges_partitions", ["false", "true"])
def test_explode_copies_spreads_duplicates_across_tasks(
    spark, skewed, merges_partitions
):
    counts_df = count_copies(skewed.withColumn("text", F.col("key")))
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": merges_partitions,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
    }
    with session_settings(spark, settings):
        assert largest_task_share(explode_copies(counts_df, copies_per_chunk=500)) < 0.1


def test_top_n_per_key_applies_limit_before_shuffle(skewed):
    pre_shuffle_plan = physical_plan(top_n_per_key(skewed, "key", 5, "text")).partition(
        "Exchange"
    )[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_weighted_orders_aggregate_trillion_row_join_without_materializing_it(spark):
    num_rows = 10_000
    shop = Shop(
        tables(
            spark,
            shop_orders=[
                {"order_id": "o", "customer_id": "c", "order_status": "delivered"}
            ],
            order_items=[{"order_id": "o", "product_id": "p", "price": 0.5}] * num_rows,
            order_payments=[{"order_id": "o"}] * num_rows,
            order_reviews=[{"order_id": "o", "review_score": "4"}] * num_rows,
        )
    )
    assert collect_sorted_rows(
        sales.aggregate_by_month(facts.build_weighted_orders(shop))
    ) == [(None, num_rows**3, num_rows**3 / 2, 4.0)]
