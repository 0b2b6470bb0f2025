"""Reference DuckDB SQL queries that the tests use to validate report output.

Each query is named after its report and stored in the ``sql`` directory of the report's package. The queries
favour clarity over scalability: they build the wide table, self-join baskets and sort globally.
A query may reference another by name. Files with a leading underscore define shared CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_specifications() -> dict[str, str]:
    """Return self-contained SQL by report name. The queries read views named after the exported tables."""
    sql_files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    sql_by_name = {
        path.stem.lstrip("_"): path.read_text(encoding="utf-8") for path in sql_files
    }

    def resolve_ctes(name: str) -> list[str]:
        dependencies = (
            ref
            for ref in _TABLE_REFERENCE_PATTERN.findall(sql_by_name[name])
            if ref in sql_by_name
        )
        return list(
            dict.fromkeys(
                [*(cte for ref in dependencies for cte in resolve_ctes(ref)), name]
            )
        )

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]})" for cte in resolve_ctes(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {
        path.stem: build_query(path.stem)
        for path in sql_files
        if not path.stem.startswith("_")
    }
