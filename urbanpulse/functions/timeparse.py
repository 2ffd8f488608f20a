"""Strict parsing of open-time text into UTC instants.

Accepted: ``YYYY-MM-DD``, optionally followed by ``T`` or one space and
``HH:MM:SS``, optionally with ``.`` and 1-9 fraction digits, optionally
followed by ``Z`` or a ``+HH:MM`` / ``-HH:MM`` offset. A missing zone means
UTC; date only means midnight UTC. Fractions keep microseconds and drop
further digits. Anything else (US dates, bare times, surrounding spaces,
impossible dates) gives null.

The text is validated by one regular expression and rewritten into a single
canonical form, so one ``try_to_timestamp`` call with one pattern does the
conversion inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_TEXT_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})?)?\z"
)

_CANONICAL_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def parse_timestamp_text(col: Column | str) -> Column:
    """UTC timestamp of a supported date-time text, else null."""
    c = F.col(col) if isinstance(col, str) else col
    p = TIMESTAMP_TEXT_PATTERN
    ok = c.rlike(TIMESTAMP_TEXT_PATTERN)
    date_part = F.regexp_extract(c, p, 1)
    time_part = F.regexp_extract(c, p, 2)
    frac_part = F.regexp_extract(c, p, 3)
    zone_part = F.regexp_extract(c, p, 4)
    canonical = F.concat(
        date_part,
        F.lit("T"),
        F.when(time_part == "", F.lit("00:00:00")).otherwise(time_part),
        F.lit("."),
        F.rpad(frac_part, 6, "0"),
        F.when((zone_part == "") | (zone_part == "Z"), F.lit("+00:00")).otherwise(zone_part),
    )
    return F.when(ok, F.try_to_timestamp(canonical, F.lit(_CANONICAL_FORMAT)))
