"""The network questions as SQL functions over whole tables.

``register_transit_functions`` defines five temporary SQL functions on the
session, over the tables registered as the views ``stops``,
``route_segments`` and ``routes``:

* ``route_mode(type)``: the transport mode of a route type code;
* ``stop_route_segments(stop_id, date)``: the segments at a stop begun by the date;
* ``route_route_segments(route_id, direction, date_begin, date_end)``: the
  segments of the same route and direction overlapping a route version;
* ``route_segment_route(route_id, direction, date_begin, date_end, date)``:
  the latest overlapping route version begun by the date;
* ``stop_modes(stop_id, date)``: the distinct modes serving a stop.

The table functions are called per row with ``LATERAL``; Catalyst
decorrelates them into joins and aggregations over the whole tables, so a
call for every stop runs as one distributed plan, not one lookup per stop.
A null date switches the date tests off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlake.functions import DEFAULT_MODE, MODE_BY_TYPE

VIEWS = ("stops", "route_segments", "routes")


def _mode_case(column: str = "type") -> str:
    whens = " ".join(f"WHEN '{code}' THEN '{mode}'" for code, mode in MODE_BY_TYPE.items())
    return f"CASE {column} {whens} ELSE '{DEFAULT_MODE}' END"


ROUTE_MODE = f"""
CREATE OR REPLACE TEMPORARY FUNCTION route_mode(type STRING) RETURNS STRING
RETURN {_mode_case()}
"""

STOP_ROUTE_SEGMENTS = """
CREATE OR REPLACE TEMPORARY FUNCTION stop_route_segments(p_stop_id STRING, p_date DATE)
RETURNS TABLE (stop_id STRING, route_id STRING, direction STRING, date_begin DATE, date_end DATE, stop_index INT)
RETURN
  SELECT stop_id, route_id, direction, date_begin, date_end, stop_index
  FROM route_segments
  WHERE stop_id = p_stop_id AND (p_date IS NULL OR date_begin <= p_date)
"""

ROUTE_ROUTE_SEGMENTS = """
CREATE OR REPLACE TEMPORARY FUNCTION route_route_segments(
  p_route_id STRING, p_direction STRING, p_date_begin DATE, p_date_end DATE)
RETURNS TABLE (route_id STRING, direction STRING, segment_date_begin DATE, segment_date_end DATE,
               stop_index INT, stop_id STRING)
RETURN
  SELECT route_id, direction, date_begin, date_end, stop_index, stop_id
  FROM route_segments
  WHERE route_id = p_route_id AND direction = p_direction
    AND p_date_begin <= date_end AND p_date_end >= date_begin
"""

ROUTE_SEGMENT_ROUTE = """
CREATE OR REPLACE TEMPORARY FUNCTION route_segment_route(
  p_route_id STRING, p_direction STRING, p_date_begin DATE, p_date_end DATE, p_date DATE)
RETURNS TABLE (route_id STRING, direction STRING, date_begin DATE, date_end DATE, type STRING)
RETURN
  SELECT p_route_id, p_direction, best.b, best.e, best.t
  FROM (
    SELECT max(struct(date_begin AS b, date_end AS e, type AS t)) AS best
    FROM routes
    WHERE route_id = p_route_id AND direction = p_direction
      AND date_begin <= p_date_end AND date_end >= p_date_begin
      AND (p_date IS NULL OR date_begin <= p_date)
  )
  WHERE best IS NOT NULL
"""

# The mode expression is written out here: a scalar SQL function called inside
# a table function that runs per row under LATERAL is not expanded by Spark.
STOP_MODES = f"""
CREATE OR REPLACE TEMPORARY FUNCTION stop_modes(p_stop_id STRING, p_date DATE)
RETURNS TABLE (stop_id STRING, mode STRING)
RETURN
  SELECT DISTINCT p_stop_id, {_mode_case("best.t")}
  FROM (
    SELECT max(struct(r.date_begin AS b, r.date_end AS e, r.type AS t)) AS best
    FROM route_segments s
    JOIN routes r
      ON r.route_id = s.route_id AND r.direction = s.direction
     AND r.date_begin <= s.date_end AND r.date_end >= s.date_begin
    WHERE s.stop_id = p_stop_id
      AND (p_date IS NULL OR s.date_begin <= p_date)
      AND (p_date IS NULL OR r.date_begin <= p_date)
    GROUP BY s.route_id, s.direction, s.date_begin, s.date_end, s.stop_index
  )
"""

FUNCTIONS = (ROUTE_MODE, STOP_ROUTE_SEGMENTS, ROUTE_ROUTE_SEGMENTS, ROUTE_SEGMENT_ROUTE, STOP_MODES)

#: Stop modes of every stored stop through the SQL functions.
ALL_STOP_MODES = """
SELECT m.stop_id, m.mode
FROM stops s, LATERAL stop_modes(s.stop_id, {date}) m
"""


def register_transit_functions(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Register the tables as views and define the five SQL functions on them."""
    for name in VIEWS:
        tables[name].createOrReplaceTempView(name)
    for statement in FUNCTIONS:
        spark.sql(statement)


def stop_modes_sql(spark: SparkSession, tables: dict[str, DataFrame], date) -> DataFrame:
    """``stop_modes`` called from SQL for every stored stop."""
    register_transit_functions(spark, tables)
    literal = "CAST(NULL AS DATE)" if date is None else f"DATE'{date.isoformat()}'"
    return spark.sql(ALL_STOP_MODES.format(date=literal))
