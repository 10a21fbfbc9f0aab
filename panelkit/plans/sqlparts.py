"""Fragments shared by the DuckDB reference statements of the jobs."""

# The decimal-literal pattern of panelkit.functions.text, as a SQL string literal.
DECIMAL_RE = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"


def num(expr: str) -> str:
    """SQL for ``expr`` as a double when it is a decimal literal, else NULL."""
    return f"CASE WHEN regexp_matches({expr}, {DECIMAL_RE}) THEN CAST({expr} AS DOUBLE) END"
