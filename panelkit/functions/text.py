"""Text and number cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction. Codes such as
# 'N', '(X)', '-', '250,000+' or '(NA)' do not match; '-666666666' does.
DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal(c) -> Column:
    """True when the text is a decimal literal, false otherwise (null text -> false)."""
    return F.coalesce(_col(c).rlike(DECIMAL_LITERAL), F.lit(False))


def decimal_number(c) -> Column:
    """The text as a double when it is a decimal literal, else null.

    Guarding with the pattern first keeps 'NaN', 'Infinity' and '1d', which a
    plain cast would accept, out of the averages.
    """
    c = _col(c)
    return F.when(c.rlike(DECIMAL_LITERAL), c.try_cast("double"))


def written_number(c) -> Column:
    """As ``decimal_number``, with an exponent allowed, as Spark writes large doubles (3.1E7)."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_LITERAL[:-1] + r"([eE][+-]?[0-9]+)?$"), c.try_cast("double"))


def trim_ws(c) -> Column:
    """Remove leading and trailing white space, including tabs and line breaks."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def first_line_label(c) -> Column:
    """The text before the first line break, trimmed."""
    return trim_ws(F.substring_index(_col(c), "\n", 1))


def relabel_containing(c, needle: str, label: str) -> Column:
    """Replace a label that contains ``needle`` (case-sensitive) by ``label``; nulls stay."""
    c = _col(c)
    return F.when(F.instr(c, needle) > 0, F.lit(label)).otherwise(c)


def last_token(c, sep: str = ",") -> Column:
    """The text after the last separator (all of it when there is none), trimmed."""
    return trim_ws(F.substring_index(_col(c), sep, -1))


def zero_pad(c, width: int = 2) -> Column:
    """Left-pad a code with zeros to ``width`` characters, never shortening it."""
    c = _col(c)
    return F.lpad(c, F.greatest(F.length(c), F.lit(width)), "0")


def safe_ratio(num, den) -> Column:
    """num / den, null when either is null or the divisor is zero."""
    return F.try_divide(_col(num), _col(den))
