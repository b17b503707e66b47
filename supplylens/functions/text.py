"""Label clean-up expressions: literal, case-sensitive replacements and re-casing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def replace_text(col: Column | str, search: str, replacement: str = "") -> Column:
    """Replace every occurrence of ``search`` (case-sensitive substring)."""
    return F.replace(_col(col), F.lit(search), F.lit(replacement))


def remove_spaces(col: Column | str) -> Column:
    """Remove every space character (only ``' '``; tabs stay)."""
    return replace_text(col, " ", "")


def canonical_label(col: Column | str, label: str) -> Column:
    """Restore ``label``'s spelling when the value equals it ignoring case; else keep the value.

    No trimming: ``' delivered'`` is left as it is.
    """
    c = _col(col)
    return F.when(F.lower(c) == label.lower(), F.lit(label)).otherwise(c)


def repair_key_prefix(col: Column | str, prefix: str = "SKU-", variant: str = "sku") -> Column:
    """Unless a key starts with ``prefix``, replace every ``variant`` substring by ``prefix``.

    Replacement is literal, so ``sku-1`` becomes ``SKU--1`` and ``SKU1`` is untouched.
    """
    c = _col(col)
    return F.when(c.startswith(prefix), c).otherwise(replace_text(c, variant, prefix))


def present(col: Column | str) -> Column:
    """True when the raw value is neither NULL nor ``''``."""
    c = _col(col)
    return c.isNotNull() & (c != "")
