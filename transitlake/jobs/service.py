"""Jobs on the service that the stored timetable offers: over time, by day, and as seen from the stops."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from transitlake.jobs.imports import import_exception_days_calendar, import_replacement_days_calendar, import_route_geometry
from transitlake.jobs.network import MODE_CASE_SQL, NETWORK_DATE
from transitlake.operators import access, fleet, journeys, timetable
from transitlake.plans.store import new_run_folder
from transitlake.sinks.gtfs import export_gtfs
from transitlake.sources.tables import read_table

#: The date whose timetable is compared with that of NETWORK_DATE.
NEXT_TIMETABLE_DATE = dt.date(2025, 8, 18)
#: First and last day of the service summary.
SERVICE_DAYS = (dt.date(2025, 6, 1), dt.date(2025, 6, 30))
#: When travellers set out, in minutes after midnight.
START_MINUTE = 8 * 60
#: Fields of the feed's agency file. Set them to those of the publishing agency.
AGENCY = {
    "agency_id": "transit",
    "agency_name": "Transit agency",
    "agency_url": "https://example.org",
    "agency_timezone": "Europe/Helsinki",
}


def route_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which version of each route applied from when to when."""
    return timetable.route_history(read_table(spark, sf_dir, "routes"))


def timetable_changes(spark: SparkSession, sf_dir: str, old_date=NETWORK_DATE, new_date=NEXT_TIMETABLE_DATE) -> DataFrame:
    """Departure times that stops gained or lost between two dates."""
    return timetable.timetable_changes(read_table(spark, sf_dir, "departures"), old_date, new_date)


def scheduled_service_by_day(
    spark: SparkSession, sf_dir: str, first=SERVICE_DAYS[0], last=SERVICE_DAYS[1], as_of=None, now=None
) -> DataFrame:
    """Departures that run on each day per route, by the exception and replacement calendars of all archives."""
    exceptions = import_exception_days_calendar(spark, sf_dir, None, as_of, now)
    replacements = import_replacement_days_calendar(spark, sf_dir, None, as_of, now)
    return timetable.service_by_day(read_table(spark, sf_dir, "departures"), exceptions, replacements, first, last)


def minutes_to_each_mode(spark: SparkSession, sf_dir: str, date=NETWORK_DATE) -> DataFrame:
    """The shortest ride from every served stop to a stop of each transport mode."""
    return access.minutes_to_each_mode(read_table(spark, sf_dir, "route_segments"), read_table(spark, sf_dir, "routes"), date)


def stop_distance_to_route_line(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far each stop lies from the imported line of its route version."""
    lines = import_route_geometry(spark, sf_dir)
    return access.stop_offsets(read_table(spark, sf_dir, "route_segments"), read_table(spark, sf_dir, "stops"), lines)


def peak_vehicles_per_operator(spark: SparkSession, sf_dir: str, date=NETWORK_DATE) -> DataFrame:
    """How many vehicles each operator has on the road at its busiest minute of each day type."""
    return fleet.peak_vehicles(read_table(spark, sf_dir, "departures"), read_table(spark, sf_dir, "route_segments"), date)


def walking_transfers(spark: SparkSession, sf_dir: str, max_m: float = 300) -> DataFrame:
    """Pairs of stops within walking distance of each other."""
    return access.walking_transfers(read_table(spark, sf_dir, "stops"), max_m)


def travel_times_from_terminals(spark: SparkSession, sf_dir: str, date=NETWORK_DATE, start_minute: int = START_MINUTE) -> DataFrame:
    """How early a traveller from each terminal can be at every stop, changes included."""
    tables = [read_table(spark, sf_dir, name) for name in ("departures", "route_segments", "stops")]
    return journeys.earliest_arrivals(*tables, date, start_minute)


def export_gtfs_feed(spark: SparkSession, sf_dir: str, folder: str | None = None, agency: dict[str, str] = AGENCY) -> DataFrame:
    """Publish the stored timetable as a GTFS feed and return its stop times."""
    tables = [read_table(spark, sf_dir, name) for name in ("departures", "routes", "stops")]
    return export_gtfs(*tables, folder or new_run_folder(spark, "gtfs"), agency)


# Reference SQL (DuckDB dialect) stating results over the stored tables; tests compare the jobs with it.

#: Picks the version of every single day, then joins runs of days.
ROUTE_HISTORY_SQL = f"""
WITH days AS (
  SELECT DISTINCT route_id, direction, date_begin, date_end, type,
         CAST(unnest(generate_series(date_begin, date_end, INTERVAL 1 DAY)) AS DATE) AS day
  FROM routes
),
chosen AS (
  SELECT * FROM days
  QUALIFY row_number() OVER (PARTITION BY route_id, direction, day ORDER BY date_begin DESC, date_end DESC) = 1
),
runs AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY route_id, direction, date_begin, date_end ORDER BY day) AS INTEGER) AS run
  FROM chosen
)
SELECT route_id, direction, min(day) AS valid_from, max(day) AS valid_to, date_begin, date_end,
       {MODE_CASE_SQL.format(c="any_value(type)")} AS mode
FROM runs
GROUP BY route_id, direction, date_begin, date_end, run
"""

_TIMES_SQL = """
SELECT DISTINCT stop_id, route_id, direction, day_type,
       CAST(hours * 60 + minutes + CASE WHEN is_next_day THEN 1440 ELSE 0 END AS INTEGER) AS minute_of_day, extra_departure
FROM departures WHERE DATE '{date}' BETWEEN date_begin AND date_end
"""

TIMETABLE_CHANGES_SQL = f"""
WITH old AS ({_TIMES_SQL.format(date=NETWORK_DATE)}), new AS ({_TIMES_SQL.format(date=NEXT_TIMETABLE_DATE)})
SELECT *, 'added' AS change FROM (SELECT * FROM new EXCEPT SELECT * FROM old)
UNION ALL
SELECT *, 'removed' FROM (SELECT * FROM old EXCEPT SELECT * FROM new)
"""

#: Counts the trips under way in every single minute.
PEAK_VEHICLES_SQL = f"""
WITH stops AS (
  SELECT DISTINCT ON (route_id, direction, date_begin, date_end, stop_index) *,
         min(stop_index) OVER (PARTITION BY route_id, direction, date_begin, date_end) AS first_index
  FROM route_segments
),
rides AS (
  SELECT route_id, direction, date_begin, date_end, any_value(stop_id) FILTER (WHERE stop_index = first_index) AS stop_id,
         coalesce(sum(greatest(duration, 0)) FILTER (WHERE stop_index > first_index), 0) AS ride
  FROM stops GROUP BY ALL
),
trips AS (
  SELECT operator_id, day_type, hours * 60 + minutes + CASE WHEN is_next_day THEN 1440 ELSE 0 END AS begins, ride
  FROM departures JOIN rides USING (route_id, direction, date_begin, date_end, stop_id)
  WHERE DATE '{NETWORK_DATE}' BETWEEN date_begin AND date_end
),
minutes AS (SELECT operator_id, day_type, unnest(generate_series(begins, CAST(begins + ride AS BIGINT))) AS minute FROM trips),
busy AS (SELECT operator_id, day_type, minute, count(*) AS n FROM minutes GROUP BY ALL)
SELECT t.operator_id, t.day_type, t.trips, b.n AS peak_vehicles, CAST(b.minute AS INTEGER) AS peak_minute
FROM (SELECT operator_id, day_type, count(*) AS trips FROM trips GROUP BY ALL) t
JOIN busy b ON b.operator_id IS NOT DISTINCT FROM t.operator_id AND b.day_type = t.day_type
QUALIFY row_number() OVER (PARTITION BY t.operator_id, t.day_type ORDER BY b.n DESC, b.minute) = 1
"""

SERVICE_SQL = {
    "route_history": ROUTE_HISTORY_SQL,
    "timetable_changes": TIMETABLE_CHANGES_SQL,
    "peak_vehicles_per_operator": PEAK_VEHICLES_SQL,
}
