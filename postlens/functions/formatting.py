"""Number formatting for forecast cards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_text(col: Column | str) -> Column:
    """Truncate toward zero and group thousands with commas: 1234.9 -> '1,234'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.format_number(c.cast("long"), 0)


def percent_text(col: Column | str) -> Column:
    """Rate times 100 with two decimals (half-even on the exact binary value), then '%'.

    ``format_number`` groups thousands, which a percentage must not show.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.regexp_replace(F.format_number(c * F.lit(100.0), 2), ",", ""), F.lit("%"))
