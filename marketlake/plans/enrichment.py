"""Write the enriched orders, lines, products and addresses to a separate layer alongside silver."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.exact import amount, cents
from marketlake.operators.frames import aggregate_into_rows, union_all
from marketlake.silver import addresses, enrichment
from marketlake.silver.shop import CATEGORY, Shop
from marketlake.sources.lake import Lake
from marketlake.sources.scratch import scratch_scope
from marketlake.sources.tables import Tables
from marketlake.threads import run_concurrently


def build_enrichments(bronze: Tables, shop: Shop, lake: Lake) -> DataFrame:
    """Overwrite the four enriched datasets and return their ``control_totals``. No other layer is modified.

    Missing-value flags and zip code centroids come from ``bronze``, since cleaning removes the data they rely on.
    """
    builders = {
        "orders_enriched": lambda: enrichment.enrich_orders(shop),
        "order_items_enriched": lambda: enrichment.enrich_lines(bronze),
        "products_enriched": lambda: enrichment.enrich_products(bronze),
        "addresses_enriched": lambda: addresses.with_coordinates(
            addresses.standardise_addresses(shop), bronze["geolocation"]
        ),
    }

    def build_dataset(dataset: str) -> DataFrame:
        return control_totals(
            dataset, lake.enriched.write(dataset, builders[dataset]())
        )

    with scratch_scope(lake.spark), lake.enriched.rebuilding():
        return union_all(
            run_concurrently(
                lake.spark, *(partial(build_dataset, dataset) for dataset in builders)
            )
        )


def control_totals(dataset: str, df: DataFrame) -> DataFrame:
    """Count rows, true flags, and non-null categories and zip codes, and sum ``order_total`` and ``point_count``."""
    totals: dict[str, Column] = {
        name: F.count_if(name) for name, dtype in df.dtypes if dtype == "boolean"
    }
    totals |= {name: F.count(name) for name in (CATEGORY, addresses.ZIP)}
    totals |= {
        name: amount(F.sum(cents(name))) for name in ("order_total", "point_count")
    }
    row_exprs = (
        {
            "dataset": F.lit(dataset),
            "column_name": F.lit(name),
            "row_count": F.count("*"),
            "control_total": F.zeroifnull(total.cast("double")),
        }
        for name, total in totals.items()
        if name in df.columns
    )
    return aggregate_into_rows(df, row_exprs)
