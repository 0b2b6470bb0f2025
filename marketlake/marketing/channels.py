"""Customer acquisition cost and lifetime value by marketing channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.dates import month_label
from marketlake.functions.exact import amount, cents, mean_amount, ratio
from marketlake.marketing.customers import PERSON_KEY, aggregate_by_person
from marketlake.operators.frames import sum_by, union_all
from marketlake.silver.shop import Shop


def compute_acquisition_metrics(
    shop: Shop, channels: DataFrame, expenses: DataFrame
) -> DataFrame:
    """Compute new persons, spend, revenue to date and their ratios by acquisition month and channel.

    A null month or channel forms its own group, so every person, order and expense is counted once.
    Persons and expenses are unioned and then aggregated, which avoids a join on nullable keys.
    """
    persons = aggregate_by_person(shop).join(
        channels.dropDuplicates([PERSON_KEY]), PERSON_KEY, "left"
    )
    spend_cents = F.zeroifnull(cents("amount"))
    dfs = [
        persons.select(
            month_label("first_purchase"), "channel", F.lit(1), F.lit(0), "price_cents"
        ),
        expenses.distinct().select(
            month_label("spent_on"), "channel", F.lit(0), spend_cents, F.lit(0)
        ),
    ]
    columns = ("mois_acquisition", "channel", "nouveaux_clients", "spent", "earned")
    return sum_by(union_all(df.toDF(*columns) for df in dfs), *columns[:2]).select(
        *columns[:3],
        amount("spent").alias("spend_total"),
        amount("earned").alias("revenue_total"),
        mean_amount("spent", "nouveaux_clients").alias("acquisition_cost"),
        mean_amount("earned", "nouveaux_clients").alias("lifetime_value"),
        F.when(F.col("spent") > 0, ratio("earned", "spent")).alias("return_on_spend"),
    )
