"""Quoting helpers for building Spark SQL expression text from column names."""

from __future__ import annotations


def ident(col: str) -> str:
    """A column name quoted as a SQL identifier."""
    return "`" + col.replace("`", "``") + "`"


def literal(text: str) -> str:
    """A Python string as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
