"""Which raw lines a build accepts, and why the others are set aside."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow import schema as S


def price_missing(col: str = S.PRIX_NET) -> Column:
    """A price is missing when null or NaN."""
    c = F.col(col)
    return c.isNull() | F.isnan(c)


def _problems(max_text: int | None) -> list[tuple[str, Column]]:
    items: list[tuple[str, Column]] = []
    for c in S.SALE_COLUMNS:
        items.append((c, price_missing(c) if c == S.PRIX_NET else F.col(c).isNull()))
    if max_text is not None:
        for c in S.TEXT_COLUMNS:
            items.append((f"{c}_TOO_LONG", F.char_length(F.col(c)) > F.lit(max_text)))
    return items


def accepted(max_text: int | None = None) -> Column:
    """True for a line that strict normalisation uses: all six sale columns present, price not NaN.

    With ``max_text``, labels and family names longer than that many characters are also refused.
    """
    cond = None
    for _, bad in _problems(max_text):
        ok = F.coalesce(~bad, F.lit(True))
        cond = ok if cond is None else cond & ok
    return cond


def rejection_reason(max_text: int | None = None) -> Column:
    """The offending columns of a line in column order, comma separated; null when accepted."""
    parts = [F.when(F.coalesce(bad, F.lit(False)), F.lit(name)) for name, bad in _problems(max_text)]
    joined = F.concat_ws(",", *parts)
    return F.when(joined == "", F.lit(None)).otherwise(joined)


def present(*cols: str) -> Column:
    """True when every named column is non-null, and a price column also not NaN."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (~price_missing(c) if c == S.PRIX_NET else F.col(c).isNotNull())
    return cond
