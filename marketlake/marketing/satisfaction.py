"""Review score metrics: overall, by month, by delivery status, and as an NPS proxy by category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import ColumnOrName
from marketlake.functions.dates import month_label
from marketlake.functions.exact import percent, ratio, wide
from marketlake.functions.labels import bucketize, is_true
from marketlake.functions.orders import DELIVERED_AT, PURCHASED_AT
from marketlake.operators.frames import sum_by
from marketlake.operators.summaries import rank_by, total_of
from marketlake.silver.shop import CATEGORY, Shop
from marketlake.silver.totals import SCORE_RANGE, build_category_baskets

# Labels used in published reports, with their bucket boundaries.
LATE, PUNCTUAL = "En retard", "Dans les délais"
SCORE_CUTS = (3, 4)
SCORE_LEVELS = ("Problèmes", "Moyen", "Bon")
NPS_CUTS = (0, 50)
NPS_LEVELS = ("Critique", "Bon", "Excellent")

MIN_REVIEWS_FOR_NPS = 50

BASELINE_MONTHS = 6
ALERT_STANDARD_ERRORS = 3


def score_level(mean_score: ColumnOrName) -> Column:
    """Map a mean review score to its bucket label."""
    return bucketize(mean_score, SCORE_CUTS, SCORE_LEVELS)


def _delivery_status() -> Column:
    return (
        F.when(F.col("is_late") == 1, LATE)
        .otherwise(PUNCTUAL)
        .alias("statut_livraison")
    )


def score_for_status(status: str) -> Column:
    """Return the mean score for the lateness report row matching ``status``, and null otherwise."""
    return F.when(F.col("statut_livraison") == status, F.col("note_moyenne"))


def aggregate_overall(reviewed_orders: DataFrame) -> DataFrame:
    """Return one row with the mean review score, the count of reviews with an ID, and the score label."""
    return reviewed_orders.agg(
        ratio(F.sum("score_sum"), F.sum("scored_count")).alias("note_moyenne"),
        F.zeroifnull(F.sum("identified_count")).alias("nombre_avis"),
    ).withColumn("niveau", score_level("note_moyenne"))


def _aggregate_valid_scores(shop: Shop) -> DataFrame:
    """Compute the count, sum and sum of squares of in-range review scores per order."""
    score = F.col("review_score")
    return (
        shop.reviews.filter(score.between(*SCORE_RANGE))
        .groupBy("order_id")
        .agg(
            F.count("*").alias("scored"),
            F.sum(score).alias("score_sum"),
            F.sum(score * score).alias("square_sum"),
        )
    )


def _aggregate_monthly_scores(shop: Shop) -> DataFrame:
    """Count delivered orders and those with a valid score, and sum their score statistics, by purchase month."""
    score_stats = _aggregate_valid_scores(shop)
    orders = shop.delivered_orders.dropna(subset=[PURCHASED_AT]).join(
        score_stats, "order_id", "left"
    )
    count_cols = (
        F.lit(1).alias("order_count"),
        F.isnotnull("scored").cast("int").alias("reviewed"),
    )
    return sum_by(
        orders.select(
            month_label(PURCHASED_AT).alias("mois"),
            *count_cols,
            *score_stats.columns[1:],
        ),
        "mois",
    )


def compute_monthly_alerts(
    shop: Shop,
    baseline_months: int = BASELINE_MONTHS,
    z_threshold: float = ALERT_STANDARD_ERRORS,
) -> DataFrame:
    """Compute the monthly review rate and mean score, and flag score drops against a trailing baseline.

    ``z_score`` measures the change in standard errors, so a month with few reviews needs a larger
    drop to trigger an ``alert``. It is null if the baseline is missing or has no variance.
    """
    baseline_window = Window.orderBy("mois").rowsBetween(-baseline_months, -1)
    count, total, sum_squares = (
        F.sum(name).over(baseline_window)
        for name in ("scored", "score_sum", "square_sum")
    )
    variance = F.try_divide(
        (wide(count) * sum_squares - wide(total) * total).cast("double"),
        count * (count - 1.0),
    )
    mean = F.col("score_sum") / F.col("scored")
    baseline = total / count
    z_score = F.try_divide(
        mean - baseline, F.sqrt(variance * (1 / F.col("scored") + 1 / count))
    )
    return (
        _aggregate_monthly_scores(shop)
        .select(
            "mois",
            "order_count",
            percent("reviewed", "order_count").alias("reviewed_pct"),
            mean.alias("avg_rating"),
            baseline.alias("baseline_rating"),
            z_score.alias("z_score"),
        )
        .withColumn("alert", is_true(F.col("z_score") < -z_threshold))
    )


def aggregate_by_lateness(weighted_df: DataFrame) -> DataFrame:
    """Aggregate mean score and wide-table row count by delivery status, with the on-time minus late score gap."""
    return (
        weighted_df.groupBy(_delivery_status())
        .agg(
            ratio(F.sum("wide_score_sum"), F.sum("wide_scored")).alias("note_moyenne"),
            F.sum("wide_rows").alias("nombre_commandes"),
        )
        .withColumn(
            "ecart_ponctualite",
            F.round(
                total_of(score_for_status(PUNCTUAL)) - total_of(score_for_status(LATE)),
                2,
            ),
        )
        .orderBy("note_moyenne", "statut_livraison")
    )


def aggregate_by_lateness_safe(reviewed_orders: DataFrame) -> DataFrame:
    """Aggregate mean order score and order count by delivery status. Orders without a date count as on time."""
    return reviewed_orders.groupBy(_delivery_status()).agg(
        F.avg("order_score").alias("note_moyenne"),
        F.count("*").alias("nombre_commandes"),
        F.count_if(F.col(DELIVERED_AT).isNull()).alias("n_no_delivery_date"),
    )


def compute_score_drivers(shop: Shop) -> DataFrame:
    """Decompose the gap between each category's mean score and the mean across all categories.

    ``delivery_effect`` is the category's excess late-delivery rate times the overall score penalty
    for lateness. ``product_effect`` is the remainder of ``rating_gap``.
    """
    is_late = F.col("is_late")
    reviewed_orders = shop.delivered_orders.join(
        _aggregate_valid_scores(shop), "order_id"
    ).join(build_category_baskets(shop), "order_id")
    score_stats = reviewed_orders.select(
        F.explode("categories").alias(CATEGORY),
        "scored",
        "score_sum",
        (F.col("scored") * is_late).alias("late_scored"),
        (F.col("score_sum") * is_late).alias("late_sum"),
    )
    score_count, score_sum, late_count, late_sum = map(
        total_of, score_stats.columns[1:]
    )
    late_penalty = F.try_divide(late_sum, late_count) - F.try_divide(
        score_sum - late_sum, score_count - late_count
    )
    mean = F.col("score_sum") / F.col("scored")
    excess_late_rate = F.col("late_scored") / F.col("scored") - late_count / score_count
    return (
        sum_by(score_stats, CATEGORY)
        .select(
            CATEGORY,
            F.col("scored").alias("review_count"),
            mean.alias("avg_rating"),
            percent("late_scored", "scored").alias("late_pct"),
            (mean - score_sum / score_count).alias("rating_gap"),
            (excess_late_rate * F.zeroifnull(late_penalty)).alias("delivery_effect"),
        )
        .withColumn("product_effect", F.col("rating_gap") - F.col("delivery_effect"))
    )


def _compute_nps(
    df: DataFrame,
    min_reviews: int,
    *,
    counted: str,
    scored: str,
    score_sum: str,
    net: str,
) -> DataFrame:
    return (
        df.filter(F.col(CATEGORY).isNotNull())
        .groupBy(CATEGORY)
        .agg(
            F.sum(counted).alias("nb_avis"),
            ratio(F.sum(score_sum), F.sum(scored)).alias("note_moyenne"),
            percent(F.sum(net), F.sum(counted), digits=1).alias("nps_score"),
        )
        .filter(F.col("nb_avis") >= min_reviews)
    )


def compute_nps(
    weighted_df: DataFrame, min_reviews: int = MIN_REVIEWS_FOR_NPS
) -> DataFrame:
    """Compute category NPS (% promoters minus % detractors) over wide-table rows with a score and a review ID."""
    nps_df = _compute_nps(
        weighted_df,
        min_reviews,
        counted="wide_identified_scored",
        scored="wide_scored",
        score_sum="wide_score_sum",
        net="wide_net_promoters",
    )
    return nps_df.withColumn("niveau", bucketize("nps_score", NPS_CUTS, NPS_LEVELS))


def compute_nps_safe(
    reviewed_categories: DataFrame, min_reviews: int = MIN_REVIEWS_FOR_NPS
) -> DataFrame:
    """Compute NPS (% promoters minus % detractors), counting each scored review once per category in its order."""
    return _compute_nps(
        reviewed_categories,
        min_reviews,
        counted="scored_count",
        scored="scored_count",
        score_sum="score_sum",
        net="net_promoters",
    )


def get_nps_extremes(nps_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` best and ``top_n`` worst categories by NPS, breaking ties by category name."""
    score = F.col("nps_score")
    return (
        nps_df.withColumns(
            {"best": rank_by(score, CATEGORY), "worst": rank_by(-score, CATEGORY)}
        )
        .unpivot([CATEGORY, "nb_avis", "nps_score"], ["best", "worst"], "side", "rang")
        .filter(F.col("rang") <= top_n)
        .select("side", "rang", CATEGORY, "nb_avis", "nps_score")
        .orderBy("side", "rang")
    )
