"""Report tables: rankings, heat points and week-over-recent-mean alerts.

Table-wide anchors (the latest week) are scalar subqueries, evaluated once
and used as literals; no operator here gathers the feature rows into one task.
The category x neighbourhood grid is built by exploding the (bounded) set of
categories over the distinct neighbourhoods, never by a cross join.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The placeholder centre of the report heat map.
CENTRE_LAT = 49.246
CENTRE_LON = -123.116

# Report text, which must read exactly as the published report does:
# direction markers (U+1F53A up, U+1F53B down), the message template, the two
# hints and the line shown when nothing alerts.
MARKER_UP = "\U0001F53A"
MARKER_DOWN = "\U0001F53B"
MESSAGE_TEMPLATE = "{marker} {category} {pct}% em {neighbourhood} vs 4 semanas: {hint}"
HINT_DRY = "clima seco?"
HINT_DEFAULT = "atenção!"
HINT_DRY_CATEGORY = "graffiti"
NO_ALERTS_MESSAGE = "ℹ️ Nenhuma variação significativa detectada nas últimas semanas."


def neighbourhood_totals(features: DataFrame) -> DataFrame:
    return features.groupBy("neighbourhood").agg(F.sum("volume").alias("request_count"))


def top_neighbourhoods(features: DataFrame, k: int = 10) -> DataFrame:
    """The k neighbourhoods with the largest all-time volume; rank is 0-based."""
    order = [F.col("request_count").desc(), F.col("neighbourhood").asc()]
    top = neighbourhood_totals(features).orderBy(*order).limit(k)
    # At most k rows remain, so this ranking window spans a tiny table.
    return top.select(
        (F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("rank"),
        "neighbourhood", "request_count")


def heat_points(top: DataFrame, centre_lat: float = CENTRE_LAT,
                centre_lon: float = CENTRE_LON) -> DataFrame:
    """Placeholder points 0.01 degree apart along the diagonal through the centre."""
    offset = F.lit(0.01) * (F.col("rank") - 5)
    return top.select("rank", "neighbourhood",
                      (F.lit(centre_lat) + offset).alias("lat"),
                      (F.lit(centre_lon) + offset).alias("lon"),
                      F.col("request_count").alias("weight"))


def heat_points_by_centroid(top: DataFrame, areas: DataFrame) -> DataFrame:
    """Top neighbourhoods at their area centroids (null when the name has no area)."""
    a = areas.select(F.col("name").alias("neighbourhood"),
                     F.col("centroid_lat").alias("lat"), F.col("centroid_lon").alias("lon"))
    # ``top`` has at most k rows, so it is the side that is broadcast.
    matched = a.join(F.broadcast(top.select("neighbourhood")), "neighbourhood", "left_semi")
    return (top.join(matched, "neighbourhood", "left")
            .select("rank", "neighbourhood", "lat", "lon", F.col("request_count").alias("weight")))


def latest_week(features: DataFrame):
    """Scalar subquery: the greatest week_start of the table."""
    return features.select(F.max("week_start")).scalar()


def trailing_period_rows(features: DataFrame, span_weeks: int = 4) -> DataFrame:
    """Rows of the latest week and the ``span_weeks`` weeks before it."""
    last = latest_week(features)
    return (features.filter(F.col("week_start") >= F.date_sub(last, 7 * span_weeks))
            .select("week_start", "category", "neighbourhood", "volume",
                    (F.col("week_start") == last).alias("is_latest")))


def category_grid(neighbourhoods: DataFrame, rows: DataFrame) -> DataFrame:
    """Every category that occurs in ``rows`` paired with every row of ``neighbourhoods``.

    The categories are a scalar subquery: one small array, known when the query runs.
    """
    categories = rows.select(F.collect_set("category")).scalar()
    return (neighbourhoods.withColumn("categories", categories)
            .select(*neighbourhoods.columns, F.explode("categories").alias("category")))


def observed_change(trailing: DataFrame, window_days: int = 28) -> DataFrame:
    """Latest volume against the mean of the trailing weeks, per pair with any volume.

    ``prev`` includes the latest week itself; ``cur`` is 0 for pairs absent from it.
    """
    last = trailing.select(F.max("week_start")).scalar()
    current = F.coalesce(F.sum(F.when(F.col("is_latest"), F.col("volume"))), F.lit(0)).cast("long")
    stats = (trailing.filter((F.col("week_start") >= F.date_sub(last, window_days))
                             & F.col("category").isNotNull() & F.col("neighbourhood").isNotNull())
             .groupBy("category", "neighbourhood")
             .agg(current.alias("cur"), F.avg("volume").alias("prev")))
    return stats.withColumn("delta", F.when(F.col("prev") > 0, (F.col("cur") - F.col("prev")) / F.col("prev") * 100))


def recent_change(trailing: DataFrame, window_days: int = 28) -> DataFrame:
    """``observed_change`` for every pair of a category and a neighbourhood of the latest week.

    Pairs without volume in the trailing weeks have a ``cur`` of 0 and no mean.
    """
    at_latest = trailing.filter("is_latest")
    grid = category_grid(at_latest.select("neighbourhood").distinct(), at_latest)
    return (grid.join(observed_change(trailing, window_days), ["category", "neighbourhood"], "left")
            .select("category", "neighbourhood", F.coalesce("cur", F.lit(0)).cast("long").alias("cur"),
                    "prev", "delta"))


def change_alerts(recent: DataFrame, min_change: float = 20, min_cur: int = 10) -> DataFrame:
    """Pairs whose latest week moved more than min_change % with more than min_cur requests.

    An alert needs requests in the latest week, so ``observed_change`` suffices as input.
    """
    d = F.col("delta")
    return (recent.filter(d.isNotNull() & ~F.isnan(d) & (F.abs(d) > min_change)
                          & (F.col("cur") > min_cur))
            .withColumn("direction", F.when(d > 0, "up").otherwise("down")))


def signed_whole_percent(delta) -> F.Column:
    """Delta rounded half to even to a whole number, with a sign: 22.5 -> '+22'."""
    return F.format_string("%+d", F.bround(delta, 0).cast("long"))


def alert_messages(alerts: DataFrame, template: str = MESSAGE_TEMPLATE,
                   hint_dry: str = HINT_DRY, hint_default: str = HINT_DEFAULT,
                   no_alerts: str = NO_ALERTS_MESSAGE) -> DataFrame:
    """One report line per alert, or the single no-change line when there is none."""
    marker = F.when(F.col("direction") == "up", F.lit(MARKER_UP)).otherwise(F.lit(MARKER_DOWN))
    hint = (F.when(F.lower("category") == HINT_DRY_CATEGORY, F.lit(hint_dry))
            .otherwise(F.lit(hint_default)))
    parts = {"marker": marker, "category": F.col("category"),
             "pct": signed_whole_percent(F.col("delta")),
             "neighbourhood": F.col("neighbourhood"), "hint": hint}
    message = _render(template, parts)
    lines = alerts.select("category", "neighbourhood", "delta", "direction",
                          message.alias("message"))
    n_alerts = alerts.select(F.count(F.lit(1))).scalar()
    spark = alerts.sparkSession
    fallback = (spark.range(1)
                .select(F.lit(None).cast("string").alias("category"),
                        F.lit(None).cast("string").alias("neighbourhood"),
                        F.lit(None).cast("double").alias("delta"),
                        F.lit(None).cast("string").alias("direction"),
                        F.lit(no_alerts).alias("message"))
                .filter(n_alerts == 0))
    return lines.unionByName(fallback)


def _render(template: str, parts: dict) -> F.Column:
    """Fill ``{name}`` slots of a template with columns, as one concat."""
    pieces = []
    for literal, field, _, _ in string.Formatter().parse(template):
        if literal:
            pieces.append(F.lit(literal))
        if field is not None:
            pieces.append(parts[field])
    return F.concat(*pieces)


def report_table(top: DataFrame, heat: DataFrame, messages: DataFrame) -> DataFrame:
    """The three report sections stacked into one publishable table."""
    none_s = F.lit(None).cast("string")
    none_d = F.lit(None).cast("double")
    top_rows = top.select(F.lit("top").alias("section"), F.col("rank").alias("position"),
                          "neighbourhood", none_s.alias("category"),
                          F.col("request_count").cast("double").alias("value"),
                          none_d.alias("lat"), none_d.alias("lon"), none_s.alias("message"))
    heat_rows = heat.select(F.lit("heat").alias("section"), F.col("rank").alias("position"),
                            "neighbourhood", none_s.alias("category"),
                            F.col("weight").cast("double").alias("value"), "lat", "lon",
                            none_s.alias("message"))
    alert_rows = messages.select(F.lit("alert").alias("section"),
                                 F.lit(None).cast("int").alias("position"), "neighbourhood",
                                 "category", F.col("delta").alias("value"), none_d.alias("lat"),
                                 none_d.alias("lon"), "message")
    return top_rows.unionByName(heat_rows).unionByName(alert_rows)
