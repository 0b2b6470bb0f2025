"""Declarative row-level checks that produce violation counts and a status in one pass per table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.exact import percent
from marketlake.operators.frames import aggregate_into_rows, union_all
from marketlake.sources.tables import Tables

# Valid-row percentage that a check with violations must exceed to pass. At 100, any violation fails the check.
TOLERANT, STRICT = 99, 100


@dataclass(frozen=True, eq=False)
class Check:
    """A row-level check, defined by a predicate that matches invalid rows.

    Rows where ``is_bad`` is null count as valid, or are excluded from the counts if ``skip_unknown`` is set.
    """

    name: str
    is_bad: Column
    skip_unknown: bool = False
    min_valid_pct: float = TOLERANT


def verdict(is_ok: Column) -> Column:
    """Return ``ok`` where the condition is true and ``failed`` otherwise."""
    return F.when(is_ok, "ok").otherwise("failed")


def run_checks(
    tables: Tables, checks_by_table: Mapping[str, Iterable[Check]]
) -> DataFrame:
    """Return one row per check: ``table_name``, ``check_name``, ``n_rows``, ``n_bad`` and ``min_valid_pct``."""

    def build_aggregates(table: str, check: Check) -> dict[str, Column]:
        return {
            "table_name": F.lit(table),
            "check_name": F.lit(check.name),
            "n_rows": F.count(check.is_bad if check.skip_unknown else "*"),
            "n_bad": F.count_if(check.is_bad),
            "min_valid_pct": F.lit(check.min_valid_pct),
        }

    return union_all(
        aggregate_into_rows(
            tables[table], (build_aggregates(table, check) for check in checks)
        )
        for table, checks in checks_by_table.items()
    )


def with_check_status(counts: DataFrame) -> DataFrame:
    """Add ``pct_valid`` and ``status`` to the check counts and drop ``min_valid_pct``."""
    n_rows = F.col("n_rows")
    n_valid = F.col("n_rows") - F.col("n_bad")
    is_ok = (n_valid == n_rows) | (n_valid * 100 > n_rows * F.col("min_valid_pct"))
    return counts.withColumns(
        {"pct_valid": percent(n_valid, n_rows), "status": verdict(is_ok)}
    ).drop("min_valid_pct")
