"""Missing-value tokens and the 'Unknown' marker."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that exports use for "no value" (the common CSV reader
# defaults); matched exactly, without trimming, case as written.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"]

# Marker written in place of a missing text value.
UNKNOWN = "Unknown"


def is_missing(col: Column | str, tokens: list[str] | None = None) -> Column:
    """True when the value is null or exactly one of the missing tokens."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | c.isin(tokens or MISSING_TOKENS)


def fill_unknown(col: Column | str, tokens: list[str] | None = None) -> Column:
    """Replace a missing value with 'Unknown', keeping every other value as is."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(is_missing(c, tokens), F.lit(UNKNOWN)).otherwise(c)
