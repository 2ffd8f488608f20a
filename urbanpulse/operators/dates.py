"""Open-time parsing and calendar parts of parsed requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanpulse.functions.calendar import iso_week, iso_year, monday_of
from urbanpulse.functions.timeparse import parse_timestamp_text


def parse_open_timestamps(df: DataFrame, source: str = "opened_date",
                          target: str = "opened_ts") -> DataFrame:
    """Adds the UTC open instant and drops rows whose text does not parse."""
    return df.withColumn(target, parse_timestamp_text(source)).filter(F.col(target).isNotNull())


def calendar_parts(df: DataFrame, ts: str = "opened_ts") -> DataFrame:
    """ISO year and week, calendar year and month, weekday (Monday 0), week start."""
    d = F.to_date(F.col(ts))
    return df.withColumns({
        "year": iso_year(d),
        "week": iso_week(d),
        "cal_year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "dayofweek": F.weekday(d).cast("int"),
        "week_start": monday_of(d),
    })
