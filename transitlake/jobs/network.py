"""Jobs answering questions about the stored network.

Each job takes the folder that holds the stored tables and a date (by default
``NETWORK_DATE``) and returns a lazy DataFrame over whole tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from transitlake.functions.sql import stop_modes_sql
from transitlake.operators import network as N
from transitlake.sources.tables import read_table

#: The default date of the date-dependent network questions.
NETWORK_DATE = dt.date(2025, 6, 1)


def route_mode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stored route version with its transport mode."""
    return N.route_modes(read_table(spark, sf_dir, "routes"))


def stop_route_segments_on_date(spark: SparkSession, sf_dir: str, date=NETWORK_DATE) -> DataFrame:
    """Segments at each stored stop that had begun by the date."""
    return N.stop_segments(read_table(spark, sf_dir, "stops"), read_table(spark, sf_dir, "route_segments"), date)


def route_route_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per route version, the overlapping segments of the same route and direction."""
    return N.route_segments(read_table(spark, sf_dir, "routes"), read_table(spark, sf_dir, "route_segments"))


def segment_route_on_date(spark: SparkSession, sf_dir: str, date=NETWORK_DATE) -> DataFrame:
    """The latest overlapping route version, begun by the date, of each stored segment."""
    return N.segment_route(read_table(spark, sf_dir, "route_segments"), read_table(spark, sf_dir, "routes"), date)


def stop_modes_on_date(spark: SparkSession, sf_dir: str, date=NETWORK_DATE) -> DataFrame:
    """Distinct transport modes serving each stored stop as of the date."""
    return N.stop_modes(
        read_table(spark, sf_dir, "stops"),
        read_table(spark, sf_dir, "route_segments"),
        read_table(spark, sf_dir, "routes"),
        date,
    )


def find_orphan_references(spark: SparkSession, sf_dir: str) -> DataFrame:
    """References between stored tables that name no stored parent, with row counts."""
    tables = {t: read_table(spark, sf_dir, t) for t in ("stops", "terminals", "routes", "route_segments", "departures")}
    return N.find_orphans(tables)


def stop_timetable(spark: SparkSession, sf_dir: str, date=NETWORK_DATE) -> DataFrame:
    """Every stop's departures valid on the date, with mode, in time order."""
    return N.stop_timetable(read_table(spark, sf_dir, "departures"), read_table(spark, sf_dir, "routes"), date)


def departures_per_mode_and_day_type(spark: SparkSession, sf_dir: str, date=NETWORK_DATE) -> DataFrame:
    """Departures valid on the date counted by mode and day type."""
    return N.departures_per_mode_and_day_type(
        read_table(spark, sf_dir, "departures"), read_table(spark, sf_dir, "routes"), date
    )


def active_network_on_date(spark: SparkSession, sf_dir: str, date=NETWORK_DATE) -> DataFrame:
    """Route versions in force on the date with their mode, segments, stops and departures."""
    return N.active_network(
        read_table(spark, sf_dir, "routes"),
        read_table(spark, sf_dir, "route_segments"),
        read_table(spark, sf_dir, "departures"),
        date,
    )


def stop_departures_per_hour(spark: SparkSession, sf_dir: str, date=NETWORK_DATE) -> DataFrame:
    """Departures valid on the date per stop, day type and hour of the service day."""
    return N.stop_departures_per_hour(read_table(spark, sf_dir, "departures"), date)


def route_headways(spark: SparkSession, sf_dir: str, date=NETWORK_DATE) -> DataFrame:
    """Minutes between consecutive departures at each route version's first stop on the date."""
    return N.route_headways(read_table(spark, sf_dir, "departures"), read_table(spark, sf_dir, "routes"), date)


def stops_without_service(spark: SparkSession, sf_dir: str, date=NETWORK_DATE) -> DataFrame:
    """Stored stops that no departure valid on the date serves."""
    return N.stops_without_service(read_table(spark, sf_dir, "stops"), read_table(spark, sf_dir, "departures"), date)


def find_departures(
    spark: SparkSession,
    sf_dir: str,
    stop_id=None,
    route_id="1500",
    direction="1",
    day_type=None,
    stop_role=None,
) -> DataFrame:
    """Stored departures matching the given stop, route, direction, day type and stop role."""
    return N.find_departures(read_table(spark, sf_dir, "departures"), stop_id, route_id, direction, day_type, stop_role)


def stop_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A WGS84 point and its WKT for every stored stop and terminal."""
    return N.stop_points(read_table(spark, sf_dir, "stops"), read_table(spark, sf_dir, "terminals"))


def sql_transit_functions(spark: SparkSession, sf_dir: str, date=NETWORK_DATE) -> DataFrame:
    """stop_modes called from SQL for every stored stop, after registering the five SQL functions."""
    tables = {name: read_table(spark, sf_dir, name) for name in ("stops", "route_segments", "routes")}
    return stop_modes_sql(spark, tables, date)


# Reference SQL (DuckDB dialect) stating each result over the stored tables,
# with the default date; tests compare the jobs with it.

MODE_CASE_SQL = (
    "CASE {c} WHEN '02' THEN 'TRAM' WHEN '06' THEN 'SUBWAY' WHEN '07' THEN 'FERRY' "
    "WHEN '12' THEN 'RAIL' WHEN '13' THEN 'RAIL' WHEN '40' THEN 'L_RAIL' ELSE 'BUS' END"
)

ROUTE_MODE_SQL = f"""
SELECT route_id, direction, date_begin, date_end, {MODE_CASE_SQL.format(c="type")} AS mode
FROM routes
"""

STOP_ROUTE_SEGMENTS_ON_DATE_SQL = """
SELECT s.stop_id, s.route_id, s.direction, s.date_begin, s.date_end, s.stop_index
FROM route_segments s
WHERE s.date_begin <= DATE '{date}' AND s.stop_id IN (SELECT stop_id FROM stops)
"""

ROUTE_ROUTE_SEGMENTS_SQL = """
SELECT r.route_id, r.direction, r.date_begin, r.date_end,
       s.date_begin AS segment_date_begin, s.date_end AS segment_date_end, s.stop_index, s.stop_id
FROM (SELECT DISTINCT route_id, direction, date_begin, date_end FROM routes) r
JOIN route_segments s
  ON s.route_id = r.route_id AND s.direction = r.direction
 AND r.date_begin <= s.date_end AND r.date_end >= s.date_begin
"""

SEGMENT_ROUTE_ON_DATE_SQL = """
SELECT route_id, direction, date_begin, date_end, stop_index, route_date_begin, route_date_end, type
FROM (
  SELECT s.route_id, s.direction, s.date_begin, s.date_end, s.stop_index,
         r.date_begin AS route_date_begin, r.date_end AS route_date_end, r.type,
         row_number() OVER (PARTITION BY s.route_id, s.direction, s.date_begin, s.date_end, s.stop_index
                            ORDER BY r.date_begin DESC, r.date_end DESC, r.type DESC NULLS LAST) AS rn
  FROM route_segments s
  JOIN routes r
    ON r.route_id = s.route_id AND r.direction = s.direction
   AND r.date_begin <= s.date_end AND r.date_end >= s.date_begin
   AND r.date_begin <= DATE '{date}'
)
WHERE rn = 1
"""

STOP_MODES_ON_DATE_SQL = f"""
SELECT DISTINCT stop_id, {MODE_CASE_SQL.format(c="type")} AS mode
FROM (
  SELECT s.stop_id, r.type,
         row_number() OVER (PARTITION BY s.route_id, s.direction, s.date_begin, s.date_end, s.stop_index
                            ORDER BY r.date_begin DESC, r.date_end DESC) AS rn
  FROM route_segments s
  JOIN routes r
    ON r.route_id = s.route_id AND r.direction = s.direction
   AND r.date_begin <= s.date_end AND r.date_end >= s.date_begin
   AND r.date_begin <= DATE '{{date}}'
  WHERE s.date_begin <= DATE '{{date}}' AND s.stop_id IN (SELECT stop_id FROM stops)
)
WHERE rn = 1
"""

FIND_ORPHAN_REFERENCES_SQL = """
SELECT 'stop.terminal_id' AS link, terminal_id AS value, count(*) AS rows FROM stops
WHERE terminal_id IS NOT NULL AND terminal_id NOT IN (SELECT terminal_id FROM terminals WHERE terminal_id IS NOT NULL)
GROUP BY terminal_id
UNION ALL
SELECT 'route.originstop_id', originstop_id, count(*) FROM routes
WHERE originstop_id IS NOT NULL AND originstop_id NOT IN (SELECT stop_id FROM stops)
GROUP BY originstop_id
UNION ALL
SELECT 'route.destinationstop_id', destinationstop_id, count(*) FROM routes
WHERE destinationstop_id IS NOT NULL AND destinationstop_id NOT IN (SELECT stop_id FROM stops)
GROUP BY destinationstop_id
UNION ALL
SELECT 'route_segment.stop_id', stop_id, count(*) FROM route_segments
WHERE stop_id IS NOT NULL AND stop_id NOT IN (SELECT stop_id FROM stops)
GROUP BY stop_id
UNION ALL
SELECT 'departure.stop_id', stop_id, count(*) FROM departures
WHERE stop_id IS NOT NULL AND stop_id NOT IN (SELECT stop_id FROM stops)
GROUP BY stop_id
"""

_VALID_DEPARTURES_SQL = f"""
SELECT d.*, {MODE_CASE_SQL.format(c="r.type")} AS route_mode_or_bus, r.route_id IS NOT NULL AS has_route
FROM departures d
LEFT JOIN (SELECT DISTINCT route_id, direction, date_begin, date_end, type FROM routes) r
  ON r.route_id = d.route_id AND r.direction = d.direction
 AND r.date_begin = d.date_begin AND r.date_end = d.date_end
WHERE d.date_begin <= DATE '{{date}}' AND d.date_end >= DATE '{{date}}'
"""

STOP_TIMETABLE_SQL = f"""
WITH v AS ({_VALID_DEPARTURES_SQL}),
m AS (
  SELECT *, CAST(hours * 60 + minutes + CASE WHEN is_next_day THEN 1440 ELSE 0 END AS INTEGER) AS minute_of_day,
         CASE WHEN has_route THEN route_mode_or_bus END AS mode
  FROM v
)
SELECT stop_id, day_type,
       CAST(row_number() OVER (PARTITION BY stop_id, day_type
            ORDER BY minute_of_day, route_id, direction, extra_departure, date_begin, date_end) AS INTEGER) AS seq,
       route_id, direction, minute_of_day, extra_departure, mode, date_begin, date_end
FROM m
"""

DEPARTURES_PER_MODE_AND_DAY_TYPE_SQL = f"""
WITH v AS ({_VALID_DEPARTURES_SQL})
SELECT CASE WHEN has_route THEN route_mode_or_bus END AS mode, day_type,
       count(*) AS departures, count(DISTINCT stop_id) AS stops, count(DISTINCT route_id) AS routes
FROM v
GROUP BY 1, 2
"""

ACTIVE_NETWORK_ON_DATE_SQL = f"""
SELECT r.route_id, r.direction, r.date_begin, r.date_end, {MODE_CASE_SQL.format(c="r.type")} AS mode,
  (SELECT count(*) FROM route_segments s WHERE s.route_id = r.route_id AND s.direction = r.direction
     AND s.date_begin = r.date_begin AND s.date_end = r.date_end) AS segments,
  (SELECT count(DISTINCT s.stop_id) FROM route_segments s WHERE s.route_id = r.route_id AND s.direction = r.direction
     AND s.date_begin = r.date_begin AND s.date_end = r.date_end) AS stops,
  (SELECT count(*) FROM departures d WHERE d.route_id = r.route_id AND d.direction = r.direction
     AND d.date_begin = r.date_begin AND d.date_end = r.date_end) AS departures
FROM routes r
WHERE r.date_begin <= DATE '{{date}}' AND r.date_end >= DATE '{{date}}'
"""

FIND_DEPARTURES_SQL = """
SELECT * FROM departures WHERE route_id = '1500' AND direction = '1'
"""

STOP_POINTS_SQL = """
SELECT 'stop' AS kind, stop_id AS id,
       CASE WHEN lon IS NOT NULL AND lat IS NOT NULL
            THEN {'lon': CAST(lon AS DOUBLE), 'lat': CAST(lat AS DOUBLE)} END AS point,
       CASE WHEN lon IS NOT NULL AND lat IS NOT NULL
            THEN printf('POINT(%.6f %.6f)', CAST(lon AS DOUBLE), CAST(lat AS DOUBLE)) END AS wkt
FROM stops
UNION ALL
SELECT 'terminal', terminal_id,
       CASE WHEN lon IS NOT NULL AND lat IS NOT NULL
            THEN {'lon': CAST(lon AS DOUBLE), 'lat': CAST(lat AS DOUBLE)} END,
       CASE WHEN lon IS NOT NULL AND lat IS NOT NULL
            THEN printf('POINT(%.6f %.6f)', CAST(lon AS DOUBLE), CAST(lat AS DOUBLE)) END
FROM terminals
"""


STOP_DEPARTURES_PER_HOUR_SQL = """
SELECT stop_id, day_type, CAST(hours + CASE WHEN is_next_day THEN 24 ELSE 0 END AS INTEGER) AS hour,
       count(*) AS departures, count(DISTINCT route_id) AS routes
FROM departures
WHERE date_begin <= DATE '{date}' AND date_end >= DATE '{date}'
GROUP BY 1, 2, 3
"""

ROUTE_HEADWAYS_SQL = """
WITH o AS (SELECT DISTINCT route_id, direction, date_begin, date_end, originstop_id FROM routes),
d AS (
  SELECT d.route_id, d.direction, d.date_begin, d.date_end, d.day_type, d.stop_id, d.extra_departure,
         CAST(d.hours * 60 + d.minutes + CASE WHEN d.is_next_day THEN 1440 ELSE 0 END AS INTEGER) AS minute_of_day
  FROM departures d
  WHERE d.date_begin <= DATE '{date}' AND d.date_end >= DATE '{date}'
    AND EXISTS (SELECT 1 FROM o WHERE o.route_id = d.route_id AND o.direction = d.direction
                AND o.date_begin = d.date_begin AND o.date_end = d.date_end AND o.originstop_id = d.stop_id)
)
SELECT route_id, direction, date_begin, date_end, day_type, stop_id, minute_of_day, extra_departure,
       CAST(minute_of_day - lag(minute_of_day) OVER (PARTITION BY route_id, direction, date_begin, date_end, day_type
                                                    ORDER BY minute_of_day, extra_departure) AS INTEGER) AS headway
FROM d
"""

STOPS_WITHOUT_SERVICE_SQL = """
SELECT s.stop_id, s.name_fi, s.terminal_id
FROM stops s
WHERE NOT EXISTS (SELECT 1 FROM departures d WHERE d.stop_id = s.stop_id
                  AND d.date_begin <= DATE '{date}' AND d.date_end >= DATE '{date}')
"""

def network_sql(date=NETWORK_DATE) -> dict[str, str]:
    """The reference SQL of every network job, with ``date`` filled in."""
    d = date.isoformat()
    return {
        "route_mode": ROUTE_MODE_SQL,
        "stop_route_segments_on_date": STOP_ROUTE_SEGMENTS_ON_DATE_SQL.format(date=d),
        "route_route_segments": ROUTE_ROUTE_SEGMENTS_SQL,
        "segment_route_on_date": SEGMENT_ROUTE_ON_DATE_SQL.format(date=d),
        "stop_modes_on_date": STOP_MODES_ON_DATE_SQL.format(date=d),
        "sql_transit_functions": STOP_MODES_ON_DATE_SQL.format(date=d),
        "find_orphan_references": FIND_ORPHAN_REFERENCES_SQL,
        "stop_timetable": STOP_TIMETABLE_SQL.format(date=d),
        "departures_per_mode_and_day_type": DEPARTURES_PER_MODE_AND_DAY_TYPE_SQL.format(date=d),
        "active_network_on_date": ACTIVE_NETWORK_ON_DATE_SQL.format(date=d),
        "find_departures": FIND_DEPARTURES_SQL,
        "stop_points": STOP_POINTS_SQL,
        "stop_departures_per_hour": STOP_DEPARTURES_PER_HOUR_SQL.format(date=d),
        "route_headways": ROUTE_HEADWAYS_SQL.format(date=d),
        "stops_without_service": STOPS_WITHOUT_SERVICE_SQL.format(date=d),
    }
