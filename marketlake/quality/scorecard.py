"""A scorecard of all data quality results, which a scheduler can use to decide whether to publish."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.exact import percent
from marketlake.operators.frames import aggregate_into_rows, union_all
from marketlake.quality import audits, rules
from marketlake.quality.checks import (
    STRICT,
    Check,
    run_checks,
    verdict,
    with_check_status,
)
from marketlake.silver.shop import Shop
from marketlake.sources.lake import Lake
from marketlake.sources.tables import Tables

SCORECARD = "quality_scorecard"


class QualityError(RuntimeError):
    """Raised when one or more data quality rules fail."""


def _run_row_checks(bronze: Tables) -> DataFrame:
    """Run completeness, validity and range checks in one pass per table. Checks are named ``dimension.rule``."""
    checks = defaultdict(list)
    for (table, column), limit in audits.NULL_PCT_LIMITS.items():
        checks[table].append(
            Check(f"completeness.{column}", F.isnull(column), min_valid_pct=100 - limit)
        )
    for dimension, checks_by_table in (
        ("validity", rules.build_code_checks()),
        ("range", rules.build_range_checks()),
    ):
        for table, table_checks in checks_by_table.items():
            checks[table] += [
                replace(check, name=f"{dimension}.{check.name}")
                for check in table_checks
            ]
    return run_checks(bronze, checks)


def _run_key_checks(bronze: Tables) -> DataFrame:
    """Run uniqueness and integrity checks from one aggregation of key counts. Same schema as ``_run_row_checks``."""
    keys = defaultdict(set)
    for table, key in [
        *rules.UNIQUE_KEYS,
        *((name, key) for *tables, key, _ in rules.FOREIGN_KEYS for name in tables),
    ]:
        keys[table].add(key)
    key_values = union_all(
        bronze[table]
        .unpivot([], sorted(columns), "key", "value")
        .withColumn("table", F.lit(table))
        for table, columns in keys.items()
    )
    counts = key_values.groupBy("key", "value").agg(
        *(F.count_if(F.col("table") == table).alias(table) for table in keys)
    )

    def build_aggregates(
        table: str, name: str, in_scope: Column, n_bad: Column, min_valid_pct: float
    ) -> dict[str, Column]:
        return {
            "table_name": F.lit(table),
            "check_name": F.lit(name),
            "n_rows": F.zeroifnull(F.sum(F.when(in_scope, F.col(table)))),
            "n_bad": F.zeroifnull(F.sum(F.when(in_scope, n_bad))),
            "min_valid_pct": F.lit(min_valid_pct),
        }

    aggregates = []
    for table, key in rules.UNIQUE_KEYS:
        is_present = (F.col("key") == key) & F.isnotnull("value") & (F.col(table) > 0)
        aggregates.append(
            build_aggregates(
                table, f"uniqueness.{key}", is_present, F.col(table) - 1, STRICT
            )
        )
    for child, parent, key, min_valid_pct in rules.FOREIGN_KEYS:
        n_orphans = F.when(F.isnull("value") | (F.col(parent) == 0), F.col(child))
        aggregates.append(
            build_aggregates(
                child,
                f"integrity.{parent}",
                F.col("key") == key,
                n_orphans,
                min_valid_pct,
            )
        )
    return aggregate_into_rows(counts, aggregates)


def build_scorecard(bronze: Tables) -> DataFrame:
    """Return one row per rule with its ``dimension``, table, name, checked and invalid row counts, and ``status``."""
    check_results = with_check_status(
        _run_row_checks(bronze).unionByName(_run_key_checks(bronze))
    ).select(
        F.substring_index("check_name", ".", 1).alias("dimension"),
        "table_name",
        F.substring_index("check_name", ".", -1).alias("rule_name"),
        "n_rows",
        "n_bad",
        "status",
    )
    anomalies = rules.check_anomaly_rates(Shop(bronze)).select(
        F.lit("anomaly"),
        "table_name",
        "anomaly",
        "n_rows",
        "n_flagged",
        verdict(~F.col("alert")),
    )
    return check_results.union(anomalies).withColumn(
        "pct_valid", percent(F.col("n_rows") - F.col("n_bad"), "n_rows")
    )


def write_scorecard(bronze: Tables, lake: Lake) -> DataFrame:
    """Overwrite the lake's scorecard and return the stored table."""
    return lake.reports.write(SCORECARD, build_scorecard(bronze))


def require_quality(scorecard: DataFrame) -> None:
    """Raise ``QualityError`` listing the scorecard's failed rules, if there are any."""
    failed_rules = scorecard.filter(F.col("status") == "failed").collect()
    if failed_rules:
        names = sorted(
            f"{row.dimension} of {row.table_name}.{row.rule_name}"
            for row in failed_rules
        )
        raise QualityError(f"broken quality rules: {', '.join(names)}")
