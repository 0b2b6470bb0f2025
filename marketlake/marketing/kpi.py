"""Headline marketing KPIs, each aggregated from one of the mart's reports."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.baskets import categories as baskets
from marketlake.marketing import customers, sales, satisfaction
from marketlake.marketing.facts import SharedFacts, build_shared_facts
from marketlake.operators.frames import aggregate_into_rows, union_all
from marketlake.silver.shop import CATEGORY, Shop


class Indicator(NamedTuple):
    """A KPI caption with a numeric value, a name or both, each an aggregate expression over a report."""

    caption: str
    number: Column | None = None
    name: Column | None = None


class Section(NamedTuple):
    """KPIs computed from one report, grouped under a heading."""

    heading: str
    report: DataFrame
    indicators: list[Indicator]


def _build_satisfaction_sections(shared_facts: SharedFacts) -> Iterator[Section]:
    yield Section(
        "Satisfaction",
        satisfaction.aggregate_overall(shared_facts.orders),
        [
            Indicator("Note moyenne", F.max("note_moyenne")),
            Indicator("Nombre d'avis", F.max("nombre_avis")),
        ],
    )
    yield Section(
        "Satisfaction",
        satisfaction.aggregate_by_lateness(shared_facts.orders),
        [
            Indicator(
                "Note des livraisons dans les délais",
                F.max(satisfaction.score_for_status(satisfaction.PUNCTUAL)),
            ),
            Indicator(
                "Note des livraisons en retard",
                F.max(satisfaction.score_for_status(satisfaction.LATE)),
            ),
        ],
    )


def _build_sales_sections(shared_facts: SharedFacts) -> Iterator[Section]:
    revenue = F.sum(F.col("chiffre_affaires").cast("decimal(38,2)")).cast("double")
    volume = F.sum("nombre_commandes")
    yield Section(
        "Chiffre d'affaires",
        sales.by_category(shared_facts.categories),
        [
            Indicator("Chiffre d'affaires total", revenue),
            Indicator("Nombre de commandes", F.zeroifnull(volume)),
            Indicator("Première catégorie", name=F.min_by(CATEGORY, "rang")),
            Indicator("Panier moyen", revenue / volume),
        ],
    )
    yield Section(
        "Géographie",
        sales.aggregate_by_state(shared_facts.orders),
        [
            Indicator("Premier État", name=F.min_by("customer_state", "rang")),
            Indicator(
                "Chiffre d'affaires du premier État",
                F.min_by("chiffre_affaires", "rang"),
            ),
        ],
    )


def _build_customer_sections(
    shop: Shop, shared_facts: SharedFacts
) -> Iterator[Section]:
    unique_customers = F.sum("nombre_clients")
    repeat_customers = F.zeroifnull(
        F.sum(F.when(F.col("nombre_commandes") > 1, F.col("nombre_clients")))
    )
    yield Section(
        "Clients", shop.customers, [Indicator("Nombre de fiches clients", F.count("*"))]
    )
    yield Section(
        "Clients",
        customers.compute_loyalty(shared_facts.orders),
        [
            Indicator(
                "Clients à achat unique",
                F.zeroifnull(unique_customers) - repeat_customers,
            ),
            Indicator(
                "Part de clients récurrents (%)",
                repeat_customers * 100 / unique_customers,
            ),
            Indicator("Clients récurrents", repeat_customers),
        ],
    )
    yield Section(
        "Acquisition",
        customers.compute_monthly_acquisition(shared_facts.orders).filter(
            F.col("mois_acquisition").isNotNull()
        ),
        [
            Indicator(
                "Nouveaux clients du dernier mois",
                F.max_by("nouveaux_clients", "mois_acquisition"),
            ),
            Indicator("Nouveaux clients par mois", F.floor(F.avg("nouveaux_clients"))),
        ],
    )


def _build_category_sections(shared_facts: SharedFacts) -> Iterator[Section]:
    critical, excellent = satisfaction.NPS_CUTS
    yield Section(
        "NPS",
        satisfaction.compute_nps(shared_facts.categories),
        [
            Indicator("NPS moyen", F.avg("nps_score")),
            Indicator(
                f"Catégories au-dessus de {excellent}",
                F.count_if(F.col("nps_score") > excellent),
            ),
            Indicator(
                f"Catégories en dessous de {critical}",
                F.count_if(F.col("nps_score") < critical),
            ),
        ],
    )
    pair_label = F.concat_ws(baskets.NAME_SEPARATOR, "categorie_1", "categorie_2")
    top_pair = F.min_by(
        pair_label, F.struct(-F.col("achetes_ensemble"), "categorie_1", "categorie_2")
    )
    yield Section(
        "Affinités",
        baskets.compute_affinity(shared_facts.baskets),
        [Indicator("Paire la plus achetée", F.max("achetes_ensemble"), top_pair)],
    )


def build_kpi_table(shop: Shop) -> DataFrame:
    """Build the twenty KPIs, ordered by ``position``, with any numeric value in ``valeur`` and any name in ``libelle``."""
    shared_facts = build_shared_facts(shop)
    sections = [
        *_build_satisfaction_sections(shared_facts),
        *_build_sales_sections(shared_facts),
        *_build_customer_sections(shop, shared_facts),
        *_build_category_sections(shared_facts),
    ]
    positions = count(1)

    def build_row(heading: str, indicator: Indicator) -> dict[str, Column]:
        return {
            "position": F.lit(next(positions)),
            "categorie": F.lit(heading),
            "indicateur": F.lit(indicator.caption),
            "valeur": F.lit(indicator.number).cast("double"),
            "libelle": F.lit(indicator.name).cast("string"),
        }

    return union_all(
        aggregate_into_rows(
            report, (build_row(heading, indicator) for indicator in indicators)
        )
        for heading, report, indicators in sections
    ).orderBy("position")
