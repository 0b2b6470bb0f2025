"""Logistic regression for order outcomes, with target encoding and holdout evaluation."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.frames import sum_by
from marketlake.operators.joins import join_dimension
from marketlake.sources.scratch import materialize

FOLDS = 5
# Smooth target encodings with this many pseudo-orders at the base rate, so rare values shrink towards 0.
PRIOR_ORDERS = 20
RIDGE_PENALTY = 0.001
ROC_STEPS = 10_000

_NON_FEATURE_COLUMNS = ("order_id", "outcome", "fold")


def predict_outcome(
    order_parts: DataFrame,
    is_training: Column,
    features: Mapping[str, Column],
    categoricals: Mapping[str, Column],
) -> DataFrame:
    """Fit on the training orders and return ``order_id``, ``outcome`` and ``probability`` for the rest.

    ``order_parts`` has one row per part of an order (e.g. per seller), with the order's binary ``outcome``
    where known. ``features`` are numeric or boolean, with nulls imputed as 0. ``categoricals``, such as
    the seller, are target encoded, so the feature vector stays small regardless of their cardinality.
    Parts are aggregated per order using the max of each feature and the max and mean of each encoding.
    """
    fold = F.when(is_training, F.pmod(F.xxhash64("order_id"), F.lit(FOLDS)).cast("int"))
    string_cols = {name: column.cast("string") for name, column in categoricals.items()}
    part_features = order_parts.withColumns(
        {"fold": fold, **features, **string_cols}
    ).select(*_NON_FEATURE_COLUMNS, *features, *categoricals)
    agg_exprs = [*map(F.max, [*features, *categoricals]), *map(F.avg, categoricals)]
    feature_array = F.array(*(F.zeroifnull(expr.cast("double")) for expr in agg_exprs))
    encoded_df = _with_target_encoding(
        materialize(part_features, "order-parts"), categoricals
    )
    orders = materialize(
        encoded_df.groupBy(*_NON_FEATURE_COLUMNS).agg(feature_array.alias("inputs")),
        "model-inputs",
    )

    dataset = orders.withColumn("features", array_to_vector("inputs"))
    in_training = F.col("fold").isNotNull()
    train_count, positive_count = (
        orders.filter(in_training)
        .agg(F.count("*"), F.count_if(F.col("outcome") == 1))
        .first()
    )
    if not 0 < positive_count < train_count:
        base_rate = (positive_count + 1) / (train_count + 2)
        return orders.filter(~in_training).select(
            "order_id", "outcome", F.lit(base_rate).alias("probability")
        )
    model = LogisticRegression(
        labelCol="outcome", regParam=RIDGE_PENALTY, tol=1e-4
    ).fit(dataset.filter(in_training))
    probability = vector_to_array("probability")[1].alias("probability")
    return model.transform(dataset.filter(~in_training)).select(
        "order_id", "outcome", probability
    )


def _with_target_encoding(
    order_parts: DataFrame, categoricals: Collection[str]
) -> DataFrame:
    """Replace each categorical column with its target encoding, defaulting to 0 for null or unseen values."""
    encodings = _compute_target_encodings(order_parts, categoricals)
    encoded_value = F.coalesce(F.get("without_fold", "fold"), "all_folds", F.lit(0.0))
    encoded_df = order_parts
    for col_name in categoricals:
        lookup_df = (
            encodings.filter(F.col("trait") == col_name)
            .drop("trait")
            .withColumnRenamed("value", col_name)
        )
        encoded_df = (
            join_dimension(encoded_df, lookup_df, col_name)
            .withColumn(col_name, encoded_value)
            .select(*order_parts.columns)
        )
    return encoded_df


def _compute_target_encodings(
    order_parts: DataFrame, categoricals: Collection[str]
) -> DataFrame:
    """Compute the smoothed deviation from the training base rate for each ``trait`` and ``value``.

    ``all_folds`` uses every training order; ``without_fold`` holds the out-of-fold encoding for each fold.
    Training orders must use the latter to avoid target leakage, which would make the model overfit
    to rare sellers and products.
    """
    train_df = order_parts.filter(F.col("fold").isNotNull())
    base_rate = train_df.agg(F.zeroifnull(F.avg("outcome"))).first()[0]

    def compute_encoding(condition: Column) -> Column:
        excess_positives = (
            F.count_if(condition & (F.col("outcome") == 1))
            - F.count_if(condition) * base_rate
        )
        return excess_positives / (F.count_if(condition) + PRIOR_ORDERS)

    out_of_fold = F.array(
        *(compute_encoding(F.col("fold") != fold) for fold in range(FOLDS))
    )
    unpivoted_df = (
        train_df.unpivot(
            list(_NON_FEATURE_COLUMNS), list(categoricals), "trait", "value"
        )
        .dropna(subset=["value"])
        .distinct()
    )
    agg_exprs = (
        out_of_fold.alias("without_fold"),
        compute_encoding(F.lit(True)).alias("all_folds"),
    )
    return materialize(
        unpivoted_df.groupBy("trait", "value").agg(*agg_exprs), "track-records"
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row of evaluation metrics for predictions with known outcomes. Undefined metrics are null.

    ROC AUC is approximated from order counts in ``ROC_STEPS`` probability bins.
    """
    binned_df = predictions.select(
        F.floor(F.col("probability") * ROC_STEPS).alias("step"),
        F.lit(1).alias("orders"),
        "outcome",
        "probability",
        ((F.col("probability") - F.col("outcome")) ** 2).alias("squared_error"),
    )
    negatives = F.col("orders") - F.col("outcome")
    order_count = F.sum("orders")
    negatives_below = F.sum(negatives).over(Window.orderBy("step")) - negatives / 2
    total_pairs = F.sum("outcome").cast("double") * F.sum(negatives)
    return (
        sum_by(binned_df, "step")
        .withColumn("right_pairs", F.col("outcome") * negatives_below)
        .agg(
            F.zeroifnull(order_count).alias("held_out_orders"),
            (F.sum("outcome") / order_count).alias("outcome_share"),
            (F.sum("probability") / order_count).alias("mean_probability"),
            (F.sum("squared_error") / order_count).alias("brier_score"),
            F.try_divide(F.sum("right_pairs"), total_pairs).alias("area_under_roc"),
        )
    )
