"""Date and timestamp parsing for feeds that deliver dates as free text.

Both parsers are single Spark SQL expressions: a regex guard decides whether
a value has an accepted shape, and a ``try_`` function turns it into a typed
value, so impossible dates (``2024-02-30``) become NULL instead of raising
under ANSI mode. Everything stays inside whole-stage codegen, and building
the expression costs one call into the JVM however many columns use it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from supplylens.functions.sqlexpr import ident, literal

# Accepted date shapes, each with the pattern that reads it. Days always have two digits.
ACCEPTED_DATES = (
    (r"\d\d/\d\d/\d{4}", "MM/dd/yyyy"),
    (r"\d/\d\d/\d{4}", "M/dd/yyyy"),
    (r"\d{4}/\d\d/\d\d", "yyyy/MM/dd"),
    (r"\d{4}-\d\d-\d\d", "yyyy-MM-dd"),
)

# ISO date-time: date, optional time (HH:MM, optional :SS and fraction),
# optional Z or +HH:MM / -HH:MM offset. Between date and time there may be
# spaces or 'T'; spaces may surround the offset.
ISO_DATETIME = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[\sT]*([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.[0-9]+)?)?"
    r"\s*(?:([Zz])|([+-])([0-9]{2}):([0-9]{2}))?)?\s*$"
)
# The date and whatever separates it from the time.
DATE_TIME_SEPARATOR = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[\sT]*"
# A fraction of a second at the end of the wall-clock text.
SECOND_FRACTION = r"[.][0-9]+$"


def whole(shape: str) -> str:
    """A regex for texts that are ``shape`` from the first to the very last character."""
    return rf"\A{shape}\z"


def parse_date_sql(col: str) -> str:
    """SQL text of :func:`parse_date`."""
    text = ident(col)
    tries = [f"try_to_date(CASE WHEN {text} RLIKE {literal(whole(shape))} THEN {text} END, '{pattern}')"
             for shape, pattern in ACCEPTED_DATES]
    return f"coalesce({', '.join(tries)})"


def parse_date(col: str) -> Column:
    """Text in one of the four accepted shapes as a ``DateType``; else NULL.

    Accepted: ``MM/DD/YYYY``, ``M/DD/YYYY``, ``YYYY/MM/DD`` and ``YYYY-MM-DD``,
    digits only and always with a two-digit day. One-digit days, padded
    values, values with a time part and impossible dates all give NULL.
    """
    return F.expr(parse_date_sql(col))


def parse_timestamp_sql(col: str) -> str:
    """SQL text of :func:`parse_timestamp`.

    One regex checks the shape. Once it matches, an offset can only be the
    last six characters (``+HH:MM``) and ``Z`` only the last one, so both are
    read by position; the remaining wall-clock text, with its date-time
    separator normalised to one space and any fraction of a second cut off,
    is cast to ``TIMESTAMP_NTZ`` before the offset is subtracted. The value
    stays zoneless throughout (``date_trunc`` would turn it into a
    session-zone timestamp).
    """
    c = ident(col)
    text = f"rtrim({c})"
    has_offset = f"(substring({text}, -6, 1) IN ('+', '-') AND substring({text}, -3, 1) = ':')"
    off_hours = f"CAST(substring({text}, -5, 2) AS INT)"
    off_minutes = f"CAST(substring({text}, -2, 2) AS INT)"
    sign = f"(CASE WHEN substring({text}, -6, 1) = '-' THEN -1 ELSE 1 END)"
    wall = (f"rtrim(CASE WHEN {has_offset} THEN substring({text}, 1, length({text}) - 6)"
            f" WHEN upper(substring({text}, -1, 1)) = 'Z' THEN substring({text}, 1, length({text}) - 1)"
            f" ELSE {text} END)")
    normalised = (f"regexp_replace(regexp_replace({wall}, {literal(DATE_TIME_SEPARATOR)}, '$1 '),"
                  f" {literal(SECOND_FRACTION)}, '')")
    local = f"try_cast({normalised} AS TIMESTAMP_NTZ)"
    return (
        f"CASE WHEN {c} RLIKE {literal(ISO_DATETIME)} THEN"
        f" CASE WHEN NOT {has_offset} THEN {local}"
        f" WHEN {off_hours} <= 14 AND {off_minutes} <= 59"
        f" THEN timestampadd(MINUTE, -({sign} * ({off_hours} * 60 + {off_minutes})), {local}) END END"
    )


def parse_timestamp(col: str) -> Column:
    """ISO date-time text as a zoneless timestamp in UTC, whole seconds; else NULL.

    An offset (``+02:00``) or ``Z`` is applied, so the result is the UTC wall
    clock; fractions of a second are dropped; a missing time means midnight.
    Slash dates, time-only text, bare years and words give NULL. The result
    does not depend on the session time zone.
    """
    return F.expr(parse_timestamp_sql(col))


def parse_timestamp_date(col: str) -> Column:
    """The UTC calendar day of an ISO date-time (see :func:`parse_timestamp`)."""
    return F.expr(f"to_date({parse_timestamp_sql(col)})")
