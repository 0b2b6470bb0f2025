"""Co-occurrence and frequent itemsets over English category names. Baskets come from ``build_category_baskets``."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.cooccurrence import explode_pairs
from marketlake.operators.summaries import equal_width_histogram, rank_by
from marketlake.sources.scratch import materialize

NAME_SEPARATOR = " + "
MIN_BUNDLE_SUPPORT = Fraction(1, 1000)
MIN_BUNDLE_BASKETS = 5


def _count_category_sets(baskets: DataFrame) -> DataFrame:
    """Count the baskets for each distinct set of ``categories``."""
    return baskets.groupBy("categories").count()


def _count_category_pairs(category_sets: DataFrame) -> DataFrame:
    pairs = explode_pairs(
        category_sets.filter(F.size("categories") > 1),
        "categories",
        "categorie_1",
        "categorie_2",
    )
    return pairs.groupBy("categorie_1", "categorie_2").agg(
        F.sum("count").alias("achetes_ensemble")
    )


def compute_affinity(baskets: DataFrame) -> DataFrame:
    """Count the baskets containing each category pair, sorted by descending count.

    To avoid a self-join on order lines, identical baskets are aggregated first and only distinct
    category sets are exploded into pairs. The fixed list of translations keeps each set small.
    """
    return _count_category_pairs(_count_category_sets(baskets)).orderBy(
        F.desc("achetes_ensemble"), "categorie_1", "categorie_2"
    )


def cross_sell_rules(
    baskets: DataFrame, min_baskets: int = MIN_BUNDLE_BASKETS
) -> DataFrame:
    """Build association rules in both directions for every pair of co-occurring categories.

    ``confidence`` is the share of baskets with the antecedent that also contain the consequent. ``lift`` divides
    it by the consequent's support, so independent categories score 1 regardless of popularity.
    ``has_enough_baskets`` flags rules supported by at least ``min_baskets`` baskets.
    """
    category_sets = materialize(_count_category_sets(baskets), "category-mixes")
    category_counts = (
        category_sets.select(F.explode("categories").alias("name"), "count")
        .groupBy("name")
        .sum("count")
    )
    directed_pairs = F.stack(
        F.lit(2), "categorie_1", "categorie_2", "categorie_2", "categorie_1"
    )
    confidence = F.col("basket_count") / F.col("with_first")
    return (
        _count_category_pairs(category_sets)
        .select(
            directed_pairs.alias("category", "suggested_category"),
            F.col("achetes_ensemble").alias("basket_count"),
        )
        .join(category_counts.toDF("category", "with_first"), "category")
        .join(
            category_counts.toDF("suggested_category", "with_second"),
            "suggested_category",
        )
        .select(
            "category",
            "suggested_category",
            "basket_count",
            confidence.alias("confidence"),
            (
                confidence
                * category_sets.agg(F.sum("count")).scalar()
                / F.col("with_second")
            ).alias("lift"),
            (F.col("basket_count") >= min_baskets).alias("has_enough_baskets"),
        )
    )


def affinity_histogram(pairs: DataFrame, bins: int = 30, top_n: int = 15) -> DataFrame:
    """Build an equal-width histogram of ``compute_affinity`` counts, with the mean of the ``top_n`` highest counts."""
    cooccurrence_count = F.col("achetes_ensemble")
    ranked_pairs = pairs.withColumn(
        "rank", rank_by(cooccurrence_count, F.struct("categorie_1", "categorie_2"))
    )
    top_mean = F.avg(F.when(F.col("rank") <= top_n, cooccurrence_count)).alias(
        f"top{top_n}_mean"
    )
    return equal_width_histogram(
        ranked_pairs, "achetes_ensemble", bins, top_mean
    ).select(
        "bin",
        "lower_edge",
        "upper_edge",
        F.col("count").alias("pair_count"),
        f"top{top_n}_mean",
    )


def find_frequent_bundles(
    baskets: DataFrame,
    min_support: Fraction = MIN_BUNDLE_SUPPORT,
    min_baskets: int = MIN_BUNDLE_BASKETS,
) -> DataFrame:
    """Find frequent itemsets of two or more categories that meet both ``min_support`` and ``min_baskets``."""
    baskets = materialize(baskets.select("categories"), "baskets")
    is_multi_category = F.size("categories") > 1
    total_count, multi_category_count = baskets.agg(
        F.count("*"), F.count_if(is_multi_category)
    ).first()
    min_count = max(math.ceil(min_support * total_count), min_baskets, 1)

    if multi_category_count < min_count:
        itemsets = baskets.select(
            F.col("categories").alias("items"), F.lit(0).cast("bigint").alias("freq")
        ).limit(0)
    else:
        # Only multi-category baskets can contain a bundle. Subtract 0.5 so float error cannot shift the threshold.
        fp_growth = FPGrowth(
            itemsCol="categories", minSupport=(min_count - 0.5) / multi_category_count
        )
        itemsets = fp_growth.fit(baskets.filter(is_multi_category)).freqItemsets
    return itemsets.filter(F.size("items") > 1).select(
        F.array_join(F.sort_array("items"), NAME_SEPARATOR).alias("bundle"),
        F.size("items").alias("bundle_size"),
        F.col("freq").alias("basket_count"),
        F.try_divide("freq", F.lit(total_count)).alias("support"),
    )
