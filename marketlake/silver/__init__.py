"""Silver layer: cleaned tables, plus the enrichments and per-order totals shared by the marts."""
