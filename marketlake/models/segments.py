"""K-means clustering of sellers by sales volume and mean price."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.accounting.revenue import recognised_lines
from marketlake.silver.shop import Shop
from marketlake.silver.totals import aggregate_order_lines
from marketlake.sources.scratch import materialize

_FEATURE_COLUMNS = ("nb_items_vendus", "prix_moyen")


def seller_segments(shop: Shop, num_segments: int = 4, seed: int = 1) -> DataFrame:
    """Return each known seller's line count, mean price and k-means ``segment``.

    Only delivered lines with a positive price count. Both features are log-transformed and standardised.
    Segments are numbered by ascending centroid volume, so the last one contains the highest-volume sellers.
    """
    sales = aggregate_order_lines(
        recognised_lines(shop).filter(F.col("price") > 0), "seller_id"
    ).join(shop.sellers, "seller_id")
    mean_price = F.col("price_cents") / (F.col("line_count") * 100)
    sellers = materialize(
        sales.select("seller_id", "line_count", mean_price).toDF(
            "seller_id", *_FEATURE_COLUMNS
        ),
        "sellers",
    )

    feature_stats = sellers.agg(
        *(
            F.struct(F.avg(F.log(feature)), F.stddev_pop(F.log(feature)))
            for feature in _FEATURE_COLUMNS
        )
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return sellers.withColumn("segment", F.lit(0))

    def standardise_log(feature: str, mean: float, stddev: float) -> Column:
        return (F.log(feature) - mean) / stddev if stddev else F.lit(0.0)

    feature_array = F.array(
        *(
            standardise_log(feature, *stats)
            for feature, stats in zip(_FEATURE_COLUMNS, feature_stats, strict=True)
        )
    )
    dataset = sellers.withColumn("features", array_to_vector(feature_array))
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005).fit(dataset)

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(dataset).select(
        *sellers.columns, segment_ids[F.col("prediction")].alias("segment")
    )
