"""Query plans: feature tables, data checks, score evaluations and model workflows.

Some plans ship a DuckDB statement (``<name>.sql`` beside the module) stating
what they return over tables registered under their own names; tests compare
the Spark result with it.
"""

from __future__ import annotations

from importlib import resources


def sql_statement(name: str) -> str:
    """Text of the DuckDB statement ``<name>.sql`` shipped beside the plans."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def sql_statement_names() -> list[str]:
    """Names of all shipped DuckDB statements."""
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
