"""Questions about the stored network: stops, segments, route versions and modes.

Every function takes whole tables and answers for all rows at once. Route
versions overlap in time, so a segment is matched to route versions by an
interval join whose equality keys are ``route_id`` and ``direction``; the
number of candidates per segment is the number of versions of one route, which
stays small however large the tables grow. Date filters run before the joins
so they reach the Parquet scans.

A ``date`` of ``None`` switches the date tests off. The date tests are lower
bounds only: a version that has ended still matches a later date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions import point, point_wkt, route_mode
from transitlake.operators.ordered import position_in_group

ROUTE_KEY = ("route_id", "direction", "date_begin", "date_end")
SEGMENT_KEY = (*ROUTE_KEY, "stop_index")
DEPARTURE_KEY = (*ROUTE_KEY, "hours", "minutes", "stop_id", "day_type", "extra_departure")


def _date(value) -> Column | None:
    if value is None:
        return None
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def route_modes(routes: DataFrame) -> DataFrame:
    """Each route version's transport mode from its type code."""
    return routes.select(*ROUTE_KEY, route_mode("type").alias("mode"))


def route_types(routes: DataFrame) -> DataFrame:
    """One (route key, type) per route version; copies of a version collapse."""
    return routes.select(*ROUTE_KEY, "type").dropDuplicates(list(ROUTE_KEY))


def stop_segments(stops: DataFrame, segments: DataFrame, date=None) -> DataFrame:
    """Segments at each stored stop that had begun by ``date`` (end dates not tested)."""
    d = _date(date)
    seg = segments.select("stop_id", *SEGMENT_KEY)
    if d is not None:
        seg = seg.filter(F.col("date_begin") <= d)
    return seg.join(stops.select("stop_id").distinct(), "stop_id", "left_semi")


def route_segments(routes: DataFrame, segments: DataFrame) -> DataFrame:
    """Per route version, the segments of the same route and direction whose period overlaps it."""
    r = routes.select(*ROUTE_KEY).distinct()
    s = segments.select(
        "route_id",
        "direction",
        F.col("date_begin").alias("segment_date_begin"),
        F.col("date_end").alias("segment_date_end"),
        "stop_index",
        "stop_id",
    )
    overlap = (F.col("date_begin") <= F.col("segment_date_end")) & (F.col("date_end") >= F.col("segment_date_begin"))
    return r.join(s, ["route_id", "direction"]).filter(overlap)


def segment_route(segments: DataFrame, routes: DataFrame, date=None, carry: tuple[str, ...] = ()) -> DataFrame:
    """At most one route version per segment: overlapping it, begun by ``date``, the latest.

    The latest is the greatest ``date_begin``, then ``date_end``. A segment
    without a candidate gives no row. ``carry`` names further segment columns
    to keep. The choice is a grouped ``max`` of a struct, so it is reduced on
    the map side; the join and the grouping share the partitioning on
    ``route_id`` and ``direction``.
    """
    d = _date(date)
    r = routes.select(
        "route_id",
        "direction",
        F.col("date_begin").alias("route_date_begin"),
        F.col("date_end").alias("route_date_end"),
        "type",
    )
    if d is not None:
        r = r.filter(F.col("route_date_begin") <= d)
    s = segments.select(*SEGMENT_KEY, *carry)
    overlap = (F.col("route_date_begin") <= F.col("date_end")) & (F.col("route_date_end") >= F.col("date_begin"))
    joined = s.join(r, ["route_id", "direction"]).filter(overlap)
    best = joined.groupBy(*SEGMENT_KEY, *carry).agg(
        F.max(F.struct("route_date_begin", "route_date_end", "type")).alias("_r")
    )
    return best.select(*SEGMENT_KEY, *carry, "_r.route_date_begin", "_r.route_date_end", "_r.type")


def stop_modes(stops: DataFrame, segments: DataFrame, routes: DataFrame, date=None) -> DataFrame:
    """Distinct transport modes serving each stored stop as of ``date``."""
    at_stops = stop_segments(stops, segments, date)
    chosen = segment_route(at_stops, routes, date, carry=("stop_id",))
    return chosen.select("stop_id", route_mode("type").alias("mode")).distinct()


def _valid_on(date) -> Column:
    d = _date(date)
    return (F.col("date_begin") <= d) & (F.col("date_end") >= d)


def departures_with_mode(departures: DataFrame, routes: DataFrame, date, cols: list[str]) -> DataFrame:
    """Departures valid on ``date`` with the mode of their own route version (null without one).

    The route side is one row per version; the join is a left join on the four
    key columns, broadcast by the adaptive planner when the routes are small.
    """
    valid = departures.filter(_valid_on(date)).select(*cols)
    modes = route_modes(route_types(routes))
    return valid.join(modes, list(ROUTE_KEY), "left")


def minute_of_day() -> Column:
    return (
        F.col("hours") * 60 + F.col("minutes") + F.when(F.col("is_next_day"), F.lit(1440)).otherwise(F.lit(0))
    ).cast("int")


def stop_timetable(departures: DataFrame, routes: DataFrame, date) -> DataFrame:
    """Every stop's departures on ``date``, with mode, numbered in time order per (stop, day type)."""
    cols = ["stop_id", "day_type", *ROUTE_KEY, "hours", "minutes", "is_next_day", "extra_departure"]
    x = departures_with_mode(departures, routes, date, cols).withColumn("minute_of_day", minute_of_day())
    order = ["minute_of_day", "route_id", "direction", "extra_departure", "date_begin", "date_end"]
    x = position_in_group(x, ["stop_id", "day_type"], order, "seq")
    return x.select(
        "stop_id",
        "day_type",
        "seq",
        "route_id",
        "direction",
        "minute_of_day",
        "extra_departure",
        "mode",
        "date_begin",
        "date_end",
    )


def departures_per_mode_and_day_type(departures: DataFrame, routes: DataFrame, date) -> DataFrame:
    """Departures valid on ``date`` counted by mode and day type, with distinct stops and routes."""
    x = departures_with_mode(departures, routes, date, ["stop_id", "day_type", *ROUTE_KEY])
    return x.groupBy("mode", "day_type").agg(
        F.count(F.lit(1)).alias("departures"),
        F.count_distinct("stop_id").alias("stops"),
        F.count_distinct("route_id").alias("routes"),
    )


def active_network(routes: DataFrame, segments: DataFrame, departures: DataFrame, date) -> DataFrame:
    """Route versions in force on ``date`` with mode, segment, stop and departure counts.

    Segments and departures are counted per route version first (partial
    aggregation on the map side), so the hot route's departures become one
    row before anything is joined.
    """
    active = routes.filter(_valid_on(date)).select(*ROUTE_KEY, route_mode("type").alias("mode"))
    keys = active.select(*ROUTE_KEY).distinct()
    seg = (
        segments.join(keys, list(ROUTE_KEY), "left_semi")
        .groupBy(*ROUTE_KEY)
        .agg(F.count(F.lit(1)).alias("segments"), F.count_distinct("stop_id").alias("stops"))
    )
    dep = (
        departures.select(*ROUTE_KEY)
        .join(keys, list(ROUTE_KEY), "left_semi")
        .groupBy(*ROUTE_KEY)
        .agg(F.count(F.lit(1)).alias("departures"))
    )
    out = active.join(seg, list(ROUTE_KEY), "left").join(dep, list(ROUTE_KEY), "left")
    return out.select(
        *ROUTE_KEY,
        "mode",
        F.coalesce("segments", F.lit(0)).cast("bigint").alias("segments"),
        F.coalesce("stops", F.lit(0)).cast("bigint").alias("stops"),
        F.coalesce("departures", F.lit(0)).cast("bigint").alias("departures"),
    )


def find_departures(
    departures: DataFrame,
    stop_id: str | None = None,
    route_id: str | None = None,
    direction: str | None = None,
    day_type: str | None = None,
    stop_role: int | None = None,
) -> DataFrame:
    """Departures equal to every given parameter; the conditions reach the Parquet scan."""
    cond = F.lit(True)
    for name, value in (
        ("stop_id", stop_id),
        ("route_id", route_id),
        ("direction", direction),
        ("day_type", day_type),
        ("stop_role", stop_role),
    ):
        if value is not None:
            cond = cond & (F.col(name) == F.lit(value))
    return departures.filter(cond)


def stop_points(stops: DataFrame, terminals: DataFrame) -> DataFrame:
    """A WGS84 point and its WKT for every stored stop and terminal."""

    def one(df: DataFrame, kind: str, id_col: str) -> DataFrame:
        p = point("lon", "lat")
        return df.select(F.lit(kind).alias("kind"), F.col(id_col).alias("id"), p.alias("point")).withColumn(
            "wkt", point_wkt("point")
        )

    return one(stops, "stop", "stop_id").unionByName(one(terminals, "terminal", "terminal_id"))


#: Declared references between stored tables: (child table, column, parent table, parent column).
LINKS = (
    ("stop", "terminal_id", "terminals", "terminal_id"),
    ("route", "originstop_id", "stops", "stop_id"),
    ("route", "destinationstop_id", "stops", "stop_id"),
    ("route_segment", "stop_id", "stops", "stop_id"),
    ("departure", "stop_id", "stops", "stop_id"),
)
STOP_AREA_LINK = ("stop", "stop_area_id", "stop_areas", "stop_area_id")

CHILD_TABLES = {"stop": "stops", "route": "routes", "route_segment": "route_segments", "departure": "departures"}


def find_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Per declared link, the non-null reference values without a parent and how many rows carry them.

    ``tables`` maps stored table names (``stops``, ``terminals``, ...) to
    DataFrames; the stop area link is checked only when ``stop_areas`` is
    given. Child rows are counted per value before the anti join, so a hot
    value is one row by the time it is shuffled.
    """
    links = list(LINKS) + ([STOP_AREA_LINK] if "stop_areas" in tables else [])
    parts = []
    for child, column, parent, parent_col in links:
        counts = (
            tables[CHILD_TABLES[child]]
            .filter(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        parents = tables[parent].select(F.col(parent_col).alias("value"))
        orphans = counts.join(parents, "value", "left_anti")
        parts.append(orphans.select(F.lit(f"{child}.{column}").alias("link"), "value", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def departure_hour() -> Column:
    """Hour of the departure counted from the start of the service day (24 and later after midnight)."""
    return (F.col("hours") + F.when(F.col("is_next_day"), F.lit(24)).otherwise(F.lit(0))).cast("int")


def stop_departures_per_hour(departures: DataFrame, date) -> DataFrame:
    """Departures valid on ``date`` per stop, day type and hour, with the distinct routes serving them.

    A plain grouped count: every task reduces its rows to one per group before
    the shuffle, so a busy stop or the hot route costs one row per task.
    """
    valid = departures.filter(_valid_on(date)).select("stop_id", "day_type", "route_id", departure_hour().alias("hour"))
    return valid.groupBy("stop_id", "day_type", "hour").agg(
        F.count(F.lit(1)).alias("departures"), F.count_distinct("route_id").alias("routes")
    )


def route_origins(routes: DataFrame) -> DataFrame:
    """One origin stop per route version (copies of a version collapse)."""
    return routes.select(*ROUTE_KEY, F.col("originstop_id").alias("stop_id")).dropDuplicates(list(ROUTE_KEY))


def route_headways(departures: DataFrame, routes: DataFrame, date) -> DataFrame:
    """Gaps between consecutive departures at each route version's first stop on ``date``.

    Departures valid on the date are kept where they leave the origin stop of
    their own route version; within each (route version, day type) they are
    ordered by minute of the service day, and ``headway`` is the number of
    minutes since the previous one (null for the first). The window groups by
    route version, day type and one stop, whose key leaves at most two
    departures (regular and extra) per minute of the day, so no group grows
    with the table. The origins are one row per route version and are joined
    like any small dimension (broadcast by the adaptive planner when small).
    """
    cols = ["stop_id", "day_type", *ROUTE_KEY, "hours", "minutes", "is_next_day", "extra_departure"]
    valid = departures.filter(_valid_on(date)).select(*cols)
    at_origin = valid.join(route_origins(routes), [*ROUTE_KEY, "stop_id"], "left_semi")
    x = at_origin.withColumn("minute_of_day", minute_of_day())
    w = Window.partitionBy(*ROUTE_KEY, "day_type").orderBy("minute_of_day", "extra_departure")
    gap = (F.col("minute_of_day") - F.lag("minute_of_day").over(w)).cast("int")
    return x.select(*ROUTE_KEY, "day_type", "stop_id", "minute_of_day", "extra_departure", gap.alias("headway"))


def stops_without_service(stops: DataFrame, departures: DataFrame, date) -> DataFrame:
    """Stored stops that no departure valid on ``date`` serves.

    The served stop ids are made distinct (partially, on the map side) before
    the anti join, so the shuffle carries one row per stop and task.
    """
    served = departures.filter(_valid_on(date)).select("stop_id").distinct()
    return stops.select("stop_id", "name_fi", "terminal_id").join(served, "stop_id", "left_anti")
