"""Diagnostic reports on the marts: satisfaction trends, category performance and review text analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.exact import cents
from marketlake.functions.labels import is_true
from marketlake.marketing.satisfaction import MIN_REVIEWS_FOR_NPS, score_level
from marketlake.operators.joins import join_dimension
from marketlake.operators.summaries import total_of
from marketlake.silver.shop import CATEGORY, Shop
from marketlake.silver.totals import (
    MAX_DETRACTOR_SCORE,
    SCORE_RANGE,
    build_category_baskets,
)
from marketlake.sources.scratch import materialize

IN_DEMAND_RANK = 15
WELL_RATED_SCORE = 4

# Sentinel token appended to every review to count the total. Real tokens are never empty, so it cannot collide.
_ANY_WORD = ""


def compute_satisfaction_trends(states_and_months: DataFrame) -> DataFrame:
    """Bucket the scores from ``aggregate_by_state_and_by_month`` and compare each month with the previous available one.

    A lower score suggests a product or service problem if volume also fell, and growth strain if volume rose.
    """
    window = Window.partitionBy(F.isnull("mois")).orderBy("mois")
    volume_change = F.when(
        F.isnotnull("mois"),
        F.col("nombre_commandes") - F.lag("nombre_commandes").over(window),
    )
    score_decreased = is_true(
        F.col("note_moyenne") < F.lag("note_moyenne").over(window)
    )
    diagnosis = (
        F.when(volume_change == 0, "flat")
        .when(
            volume_change < 0,
            F.when(score_decreased, "product_or_service_problem").otherwise("decline"),
        )
        .when(
            volume_change > 0,
            F.when(score_decreased, "growth_strain").otherwise("growth"),
        )
    )
    label_cols = {"niveau": score_level("note_moyenne"), "diagnosis": diagnosis}
    return states_and_months.drop("chiffre_affaires").withColumns(label_cols)


def classify_categories(
    ranked_categories: DataFrame,
    in_demand_rank: int = IN_DEMAND_RANK,
    well_rated_score: float = WELL_RATED_SCORE,
) -> DataFrame:
    """Classify revenue-ranked categories by demand and rating, and add their revenue share."""
    is_in_demand = F.col("rang") <= in_demand_rank
    score = F.col("note_moyenne")
    position = (
        F.when(
            score >= well_rated_score,
            F.when(is_in_demand, "top_performer").otherwise("niche"),
        )
        .when(
            score < well_rated_score,
            F.when(is_in_demand, "demanded_low_rated").otherwise("weak"),
        )
        .otherwise("unrated")
    )
    share = F.try_divide(
        cents("chiffre_affaires") * 100.0, total_of(cents("chiffre_affaires"))
    )
    return ranked_categories.withColumns(
        {"revenue_share_pct": share, "position": position}
    )


def compute_complaint_word_lift(
    shop: Shop, min_reviews: int = MIN_REVIEWS_FOR_NPS
) -> DataFrame:
    """Compute ``lift`` for each word in a category's negative reviews: its negative review rate over the category's.

    A review counts once per order category and distinct word. Words are partially aggregated before the
    shuffle and only counts are joined to the category totals, so hot orders or words do not cause skew.
    """
    comment = F.lower(
        F.concat_ws(" ", "review_comment_title", "review_comment_message")
    )
    reviews = shop.reviews.filter(
        F.col("review_score").between(*SCORE_RANGE) & comment.rlike(r"[\p{L}\p{M}]")
    ).select(
        "order_id",
        (F.col("review_score") <= MAX_DETRACTOR_SCORE).alias("is_bad"),
        F.array_distinct(
            F.regexp_extract_all(comment, F.lit(r"[\p{L}\p{M}]+"), 0)
        ).alias("words"),
    )
    counts = (
        join_dimension(reviews, build_category_baskets(shop), "order_id", how="inner")
        .withColumn(CATEGORY, F.explode("categories"))
        .withColumn("word", F.explode(F.array_append("words", _ANY_WORD)))
        .groupBy(CATEGORY, "word")
        .agg(
            F.count("*").alias("review_count"), F.count_if("is_bad").alias("bad_count")
        )
    )
    counts = materialize(counts.filter(F.col("bad_count") > 0), "word-counts")
    negative_rate = F.col("bad_count") / F.col("review_count")
    category_baselines = counts.filter(F.col("word") == _ANY_WORD).select(
        CATEGORY, negative_rate.alias("usual_share")
    )
    # Safe to broadcast: the number of categories is bounded by the fixed translation list.
    word_counts = counts.filter(F.col("word") != _ANY_WORD).join(
        F.broadcast(category_baselines), CATEGORY
    )
    return word_counts.select(
        *counts.columns,
        (negative_rate / F.col("usual_share")).alias("lift"),
        (F.col("review_count") >= min_reviews).alias("has_enough_reviews"),
    )
