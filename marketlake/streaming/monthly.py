"""Monthly revenue and satisfaction reports, updated incrementally without reprocessing earlier data."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marketlake.accounting import revenue
from marketlake.functions.dates import month_label
from marketlake.functions.exact import ratio
from marketlake.marketing.satisfaction import score_level
from marketlake.operators.frames import sum_by
from marketlake.silver.cleaning import CLEANING_SPECS
from marketlake.silver.shop import Shop
from marketlake.sources import storage
from marketlake.sources.catalog import BIGINT, DOUBLE, TEXT, build_schema
from marketlake.sources.lake import Lake
from marketlake.streaming import runner

LIVE_MART = "live"


@dataclass(frozen=True)
class IncrementalReport:
    """A published table derived from additive monthly aggregates.

    ``totals`` takes a micro-batch (the cleaned ``columns`` of the ``source`` table) and the delivered
    orders, and returns the sums with the month as the first column. ``present`` converts the running
    totals across all batches into the published rows.
    """

    name: str
    source: str
    columns: tuple[str, ...]
    schema: StructType
    totals: Callable[[DataFrame, DataFrame], DataFrame]
    present: Callable[[DataFrame], DataFrame]

    def start(
        self,
        stream: DataFrame,
        load_shop: Callable[[], Shop],
        lake: Lake,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start updating the report. A row counts, however late, if its order is delivered by processing time.

        Orders are reloaded for each micro-batch, so other jobs may update them between batches.
        """
        state = lake.stream_state(self.name)
        mart = lake.gold(LIVE_MART)

        def update_report(batch: DataFrame, batch_id: int) -> None:
            # Alternate between two state tables so the previous totals are intact if a batch is retried.
            current_table, previous_table = (
                f"totals_{i % 2}" for i in (batch_id, batch_id - 1)
            )
            totals = self.totals(batch, load_shop().delivered_orders_for(batch))
            if batch_id > 0:
                totals = sum_by(
                    totals.unionByName(state.read(previous_table, totals.schema)),
                    totals.columns[0],
                )
            mart.write(self.name, self.present(state.write(current_table, totals)))

        if not storage.exists(lake.spark, mart.path(self.name)):
            storage.mark_complete(lake.spark, mart.path(self.name))
        # Projections inside foreachBatch are not pushed down to the scan, so prune columns on the stream.
        return runner.start(
            CLEANING_SPECS[self.source].apply(stream).select(*self.columns),
            update_report,
            state,
            interval,
        )

    def read(self, lake: Lake) -> DataFrame:
        """Read the latest published version of the report."""
        return lake.gold(LIVE_MART).read(self.name, self.schema)


def _format_revenue_report(totals: DataFrame) -> DataFrame:
    return totals.select(
        "month", F.col("line_count").alias("nb_items"), *revenue.turnover_columns()
    )


def _aggregate_review_scores(
    reviews: DataFrame, delivered_orders: DataFrame
) -> DataFrame:
    answered_reviews = reviews.dropna(
        subset=["review_score", "review_answer_timestamp"]
    )
    order_scores = answered_reviews.groupBy(
        "order_id", month_label("review_answer_timestamp").alias("mois")
    ).agg(F.count("*").alias("nb_avis"), F.sum("review_score").alias("score_sum"))
    return sum_by(
        order_scores.join(delivered_orders.select("order_id"), "order_id").drop(
            "order_id"
        ),
        "mois",
    )


def _format_satisfaction_report(totals: DataFrame) -> DataFrame:
    mean_score = ratio("score_sum", "nb_avis")
    return totals.select(
        "mois",
        "nb_avis",
        mean_score.alias("note_moyenne"),
        score_level(mean_score).alias("niveau"),
    )


# Recognised revenue by month of purchase, from a stream of order lines.
MONTHLY_REVENUE = IncrementalReport(
    name="monthly_revenue",
    source="order_items",
    columns=("order_id", "price", "freight_value"),
    schema=build_schema(
        month=TEXT,
        nb_items=BIGINT,
        ca_produits=DOUBLE,
        total_frais_livraison=DOUBLE,
        ca_total=DOUBLE,
    ),
    totals=revenue.monthly_totals,
    present=_format_revenue_report,
)

# Mean review score by answer month, from a stream of reviews.
MONTHLY_SATISFACTION = IncrementalReport(
    name="monthly_satisfaction",
    source="order_reviews",
    columns=("order_id", "review_score", "review_answer_timestamp"),
    schema=build_schema(mois=TEXT, nb_avis=BIGINT, note_moyenne=DOUBLE, niveau=TEXT),
    totals=_aggregate_review_scores,
    present=_format_satisfaction_report,
)
