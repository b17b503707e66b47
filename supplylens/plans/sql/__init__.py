"""Reference SQL (DuckDB dialect) that states what the queries return, for testing them."""

from __future__ import annotations


def oracle_queries() -> dict[str, str]:
    """SQL per query name, over the raw feeds registered as views under their own names."""
    from supplylens.plans.sql.flows import FLOW_SQL
    from supplylens.plans.sql.reference import REFERENCE_SQL

    return {**REFERENCE_SQL, **FLOW_SQL}
