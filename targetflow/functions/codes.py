"""Period codes and text comparisons as built-in column expressions.

Codes are plain strings and compare by code point, so the two-digit padding of
the period number matters: ``2025P09 < 2025P10`` only because of the zero.
All helpers return JVM-side expressions, so they stay inside whole-stage code
generation and can be pushed through the optimizer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fiscal period code, e.g. 2026P07: four-digit year, 'P', period 01 to 13.
PERIOD_CODE_PATTERN = r"^[0-9]{4}P(0[1-9]|1[0-3])\z"
# Period of a price row: 'P' and period 01 to 13.
PERIOD_PATTERN = r"^P(0[1-9]|1[0-3])\z"
# Period of a customer share row: 'P', period 01 to 13, 'Y', two-digit year, e.g. P05Y26.
SHARE_PERIOD_PATTERN = r"^P(0[1-9]|1[0-3])Y[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fiscal_code(year: Column | str, value: Column | str) -> Column:
    """``YYYYPnn`` for a fiscal year and period number; NULL if either is NULL."""
    year, value = _col(year), _col(value)
    return F.when(year.isNotNull() & value.isNotNull(),
                  F.format_string("%dP%02d", year, value))


def planning_code(year: Column | str, value: Column | str) -> Column:
    """The code of the period before: period 1 rolls back to period 13 of the year before.

    A NULL year or period, or a period number below 1, gives NULL.
    """
    year, value = _col(year), _col(value)
    return (F.when(value > 1, fiscal_code(year, value - 1))
            .when(value == 1, fiscal_code(year - 1, F.lit(13))))


def is_period_code(code: Column | str, pattern: str = PERIOD_CODE_PATTERN) -> Column:
    """True when the text is a well-formed code (no spaces or extra characters); False for NULL."""
    return F.coalesce(_col(code).rlike(pattern), F.lit(False))


def share_period_code(period: Column | str, year: Column | str) -> Column:
    """The share table's period code: period, 'Y' and the year's last two digits (P05, 2026 -> P05Y26)."""
    return F.concat(_col(period), F.lit("Y"), F.substring(_col(year).cast("string"), -2, 2))


def lower_is(c: Column | str, text: str) -> Column:
    """Case-insensitive equality, as used for product types, statuses, actions and modules."""
    return F.lower(_col(c)) == F.lit(text.lower())


def lower_in(c: Column | str, texts: list[str] | tuple[str, ...]) -> Column:
    return F.lower(_col(c)).isin([t.lower() for t in texts])
