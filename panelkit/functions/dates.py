"""Date expressions for monthly panels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month names, January first, as the labour statistics
# workbook captions its columns.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_floor(c) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(_col(c)), "month")


def parse_date_strict(c, what: str = "date") -> Column:
    """Parse ``YYYY-MM-DD`` text (a time may follow) as a date.

    Null text stays null; any other text fails, bare numbers included.
    """
    c = _col(c)
    parsed = F.when(c.rlike(r"^\s*\d{4}-\d{1,2}-\d{1,2}([ T].*)?$"), F.try_to_date(c))
    return F.when(c.isNull(), F.lit(None).cast("date")).when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"not a {what}: "), c))).otherwise(parsed)


def month_from_abbreviation(c) -> Column:
    """Month number (1-12) of an English three-letter month name, else null."""
    mapping = F.create_map(*[x for i, name in enumerate(MONTH_ABBREVIATIONS)
                             for x in (F.lit(name), F.lit(i + 1))])
    return mapping[_col(c)]


def months_since(c, origin) -> Column:
    """Whole calendar months from ``origin`` to ``c``: year and month arithmetic only."""
    c, origin = _col(c), _col(origin)
    return ((F.year(c) - F.year(origin)) * 12 + (F.month(c) - F.month(origin))).cast("int")


def month_text(c) -> Column:
    """The month number as text without padding, '1' to '12'."""
    return F.month(_col(c)).cast("string")
