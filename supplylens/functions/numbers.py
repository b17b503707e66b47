"""Lenient number parsing for quantities and money that arrive as text.

Feeds hold values such as ``12abc``, ``1,200``, ``$9``, ``.5``, ``1e3`` and
``''``. The rule is the one a permissive SQL cast applies: read the leading
number (after leading spaces: sign, digits, point, exponent); text with no
leading number, and ``''``, is 0; NULL stays NULL. Values are typed as
``decimal(18,4)``; a value too large for that type is NULL.

Each parser is one Spark SQL expression over a column name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from supplylens.functions.sqlexpr import ident, literal

MONEY = "decimal(18,4)"
EXACT = "decimal(38,18)"  # for values that are rounded later, so that they are rounded once

LEADING_NUMBER = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"


def leading_number_sql(text_sql: str, kind: str = MONEY) -> str:
    """SQL text of the leading number of the SQL expression ``text_sql``."""
    token = f"regexp_extract({text_sql}, {literal(LEADING_NUMBER)}, 1)"
    return f"CASE WHEN ({text_sql}) IS NOT NULL THEN try_cast(CASE WHEN {token} = '' THEN '0' ELSE {token} END AS {kind}) END"


def starts_with_digit_sql(text_sql: str) -> str:
    return f"coalesce(({text_sql}) RLIKE '^[0-9]', false)"


def leading_number(col: str) -> Column:
    """The leading number of a text value as ``decimal(18,4)``; junk is 0, NULL is NULL."""
    return F.expr(leading_number_sql(ident(col)))


def leading_number_or_zero(col: str) -> Column:
    """As :func:`leading_number`, but NULL also gives 0 (blank stock counts as none)."""
    return F.expr(f"coalesce({leading_number_sql(ident(col))}, CAST(0 AS {MONEY}))")


def starts_with_digit(col: str) -> Column:
    """True when the first character is a digit; ``-5``, ``.5``, ``''`` and NULL are not."""
    return F.expr(starts_with_digit_sql(ident(col)))


def guarded_number(col: str, fallback: str | int) -> Column:
    """The leading number of ``col`` when it starts with a digit, else of ``fallback``.

    ``fallback`` is the name of a column holding raw text, or a constant.
    """
    c = ident(col)
    other = f"CAST({fallback} AS {MONEY})" if isinstance(fallback, (int, float)) else leading_number_sql(
        ident(fallback))
    return F.expr(f"CASE WHEN {starts_with_digit_sql(c)} THEN {leading_number_sql(c)} ELSE {other} END")


def clean_amount(col: str, sentinel: str = "unknown", scale: int = 2) -> Column:
    """Replace every ``sentinel`` substring by ``0``, read the number, round to ``scale`` places."""
    replaced = f"replace({ident(col)}, {literal(sentinel)}, '0')"
    return F.expr(f"try_cast(round({leading_number_sql(replaced, EXACT)}, {int(scale)}) AS {MONEY})")
