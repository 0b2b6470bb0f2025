"""Data profiling audits, validation rules, and a quality gate that rejects invalid order lines."""
