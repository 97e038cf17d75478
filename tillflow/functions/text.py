"""Text forms used for storage, lookups and variant detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_text(col: str | Column) -> Column:
    """An integer column as decimal text: a minus sign when negative, no leading zeros."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("bigint").cast("string")


def number_of_text(col: str | Column) -> Column:
    """The integer that ``decimal_text`` writes as this text; null for any other text, as one with leading zeros."""
    c = F.col(col) if isinstance(col, str) else col
    number = c.try_cast("bigint")
    return F.when(number.cast("string") == c, number)


def escape_quotes(col: str | Column) -> Column:
    """Double every apostrophe, as a SQL string literal needs."""
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(c, F.lit("'"), F.lit("''"))


def sql_literal(col: str | Column) -> Column:
    """A string column as a quoted SQL literal, NULL for null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.concat(F.lit("'"), escape_quotes(c), F.lit("'")), F.lit("NULL"))


def trimmed(col: str | Column) -> Column:
    """Remove surrounding Unicode white space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def normal_form(col: str | Column) -> Column:
    """Remove surrounding Unicode white space and upper-case the rest; accents are kept."""
    return F.upper(trimmed(col))


def padded(col: str | Column) -> Column:
    """True when a value starts or ends with Unicode white space."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(r"(?U)^\s|\s$")
