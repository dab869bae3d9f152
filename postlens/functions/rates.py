"""Rate normalisation: rates delivered as percentages are rescaled once."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rates above this value are taken to be percentages and divided by 100.
PERCENT_THRESHOLD = 2.0

RATE_COLUMNS = ("engagement_rate", "toxicity_score")


def nan_to_null(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def normalize_rate(col: Column | str) -> Column:
    """NaN -> null; a value above 2 divided by 100; anything else unchanged.

    Not idempotent by design: apply exactly once, and never clamp (250 gives 2.5).
    """
    c = nan_to_null(col)
    return F.when(c > F.lit(PERCENT_THRESHOLD), c / F.lit(100.0)).otherwise(c)
