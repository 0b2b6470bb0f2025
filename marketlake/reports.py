"""Report registry. A report is a public function in a ``queries`` module: (session, folder) -> DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Report = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "plans",
    "silver",
    "quality",
    "accounting",
    "logistics",
    "marketing",
    "baskets",
    "streaming",
    "models",
)


def get_area_reports(area: str) -> dict[str, Report]:
    """Return the reports for one of the ``AREAS``, keyed by name."""
    module = import_module(f"marketlake.{area}.queries")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_reports() -> dict[str, Report]:
    """Return the reports for all areas, keyed by name."""
    return {
        name: report
        for area in AREAS
        for name, report in get_area_reports(area).items()
    }
