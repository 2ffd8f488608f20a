"""Stored hourly weather responses reduced to weekly features.

Each ISO week may have been fetched several times; the latest good (HTTP 200)
fetch stands for the week. Its JSON body is parsed once with ``from_json`` and
reduced with array higher-order functions, so no row is exploded.

The weekly weather table has one row per ISO (year, week): its size is
bounded by the calendar (at most 53 rows a year), not by the request volume,
which is what makes broadcasting it to the weekly-volume join safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOURLY_SCHEMA = "hourly array<struct<temp: double, rain: struct<`1h`: double>>>"

OK_STATUS = 200


def chosen_fetches(payloads: DataFrame) -> DataFrame:
    """Per (year, week): fetch counts and the chosen fetch (latest good one).

    Ties on ``fetched_at`` go to the larger ``fetch_id``; repeated identical
    rows count once because counts are distinct on ``fetch_id``.
    """
    ok = F.col("status") == OK_STATUS
    order_key = F.struct("fetched_at", "fetch_id")
    chosen = F.max_by(F.struct("fetch_id", "payload"), F.when(ok, order_key))
    return (payloads.groupBy("year", "week")
            .agg(F.count_distinct("fetch_id").alias("n_fetches"),
                 F.count_distinct(F.when(ok, F.col("fetch_id"))).alias("n_ok"),
                 chosen.alias("chosen"))
            .withColumn("chosen", F.when(F.col("n_ok") > 0, F.col("chosen")))
            .select("year", "week", "n_fetches", "n_ok",
                    F.col("chosen.fetch_id").alias("fetch_id"),
                    F.col("chosen.payload").alias("payload")))


def _parse(chosen: DataFrame) -> DataFrame:
    body = F.col("payload")
    hourly = F.from_json(body, HOURLY_SCHEMA).getField("hourly")
    return (chosen
            .withColumn("is_json", F.try_parse_json(body).isNotNull())
            .withColumn("hourly", F.when(F.col("is_json"), hourly)))


def weekly_weather(payloads: DataFrame) -> DataFrame:
    """Mean temperature and total rain per ISO week; 0.0 where unusable."""
    parsed = _parse(chosen_fetches(payloads))
    temps = F.filter(F.transform("hourly", lambda h: h["temp"]), lambda t: t.isNotNull())
    temp_sum = F.aggregate(temps, F.lit(0.0), lambda acc, t: acc + t)
    rain = F.aggregate("hourly", F.lit(0.0),
                       lambda acc, h: acc + F.coalesce(h["rain"]["1h"], F.lit(0.0)))
    usable = F.col("hourly").isNotNull() & (F.size("hourly") > 0)
    return parsed.select(
        "year", "week", "fetch_id",
        F.when(usable & (F.size(temps) > 0), temp_sum / F.size(temps)).otherwise(0.0).alias("temp_c"),
        F.when(usable, rain).otherwise(0.0).alias("rain_mm"),
    )


def weather_payload_audit(payloads: DataFrame) -> DataFrame:
    """Outcome of the stored weather per week: ok, empty, malformed or failed."""
    parsed = _parse(chosen_fetches(payloads))
    has_hours = F.col("hourly").isNotNull() & (F.size("hourly") > 0)
    outcome = (F.when(F.col("n_ok") == 0, "failed")
               .when(~F.col("is_json"), "malformed")
               .when(~has_hours, "empty")
               .otherwise("ok"))
    return parsed.select(
        "year", "week", "n_fetches", "n_ok", outcome.alias("outcome"),
        F.when(outcome == "ok", F.size("hourly")).otherwise(0).cast("int").alias("n_hours"),
    )


def attach_weather(weekly: DataFrame, weather: DataFrame | None) -> DataFrame:
    """Adds ``rain_mm`` and ``temp_c`` by ISO (year, week); 0.0 on a miss.

    With no weather source both are 0.0 everywhere.
    """
    if weather is None:
        return weekly.withColumns({"rain_mm": F.lit(0.0), "temp_c": F.lit(0.0)})
    w = weather.select("year", "week", "rain_mm", "temp_c")
    return (weekly.join(F.broadcast(w), ["year", "week"], "left")
            .withColumns({"rain_mm": F.coalesce("rain_mm", F.lit(0.0)),
                          "temp_c": F.coalesce("temp_c", F.lit(0.0))}))


def weeks_without_weather(features: DataFrame, audit: DataFrame) -> DataFrame:
    """Feature weeks whose weather was zero-filled, with the audit outcome."""
    weeks = (features.groupBy("year", "week", "week_start")
             .agg(F.count(F.lit(1)).alias("n_rows")))
    a = audit.select("year", "week", "outcome")
    return (weeks.join(F.broadcast(a), ["year", "week"], "left")
            .withColumn("outcome", F.coalesce("outcome", F.lit("absent")))
            .filter(F.col("outcome") != "ok")
            .select("year", "week", "week_start", "outcome", "n_rows"))
