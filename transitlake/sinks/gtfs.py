"""Publishing the stored timetable as a GTFS feed, the exchange format of journey planners.

Each file of the feed is a folder of CSV parts with headers, such as
``stop_times.txt/part-*.csv``, so that a large timetable is written in
parallel. Departures that name a missing stop or route version are left out
and listed with the reason in ``left_out``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions import route_mode
from transitlake.operators.network import ROUTE_KEY, route_types
from transitlake.operators.timetable import WEEKDAYS
from transitlake.plans.store import materialize

TRIP = (*ROUTE_KEY, "day_type", "departure_id", "extra_departure")
#: GTFS route_type of each transport mode.
ROUTE_TYPES = {"TRAM": 0, "L_RAIL": 0, "SUBWAY": 1, "RAIL": 2, "BUS": 3, "FERRY": 4}
#: Calendar columns in the order of WEEKDAYS.
CALENDAR_DAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")


def named(*parts: str) -> Column:
    """One text that names exactly one combination of values; encoding keeps the separator out of them."""
    return F.concat_ws(":", *[F.url_encode(F.col(p).cast("string")) for p in parts])


def clock(hours: str, minutes: str, next_day: str) -> Column:
    """HH:MM:SS of the service day; the hours go on past 24 after midnight."""
    return F.format_string("%02d:%02d:00", F.col(hours) + F.when(F.col(next_day), 24).otherwise(0), F.col(minutes))


def trip_rows(departures: DataFrame, routes: DataFrame, stops: DataFrame) -> DataFrame:
    """Departures with their times, their version's ``mode`` and the reason they can't be exported (or null)."""
    versions = route_types(routes).select(*ROUTE_KEY, route_mode("type").alias("mode"))
    known = stops.select("stop_id").distinct().withColumn("has_stop", F.lit(True))
    rows = departures.select(
        *TRIP,
        "stop_id",
        clock("arrival_hours", "arrival_minutes", "arrival_is_next_day").alias("arrival_time"),
        clock("hours", "minutes", "is_next_day").alias("departure_time"),
    )
    reason = F.when(F.col("has_stop").isNull(), "unknown stop").when(F.col("mode").isNull(), "unknown route version")
    joined = rows.join(versions, list(ROUTE_KEY), "left").join(known, "stop_id", "left")
    return joined.withColumn("reason", reason).drop("has_stop")


def stop_times(exported: DataFrame) -> DataFrame:
    """Exported departures numbered within their trip in time order."""
    in_order = Window.partitionBy(*TRIP).orderBy("departure_time", "arrival_time", "stop_id")
    return exported.select(
        named(*TRIP).alias("trip_id"),
        *TRIP,
        F.row_number().over(in_order).alias("stop_sequence"),
        "stop_id",
        "arrival_time",
        "departure_time",
        "mode",
    )


def export_gtfs(departures: DataFrame, routes: DataFrame, stops: DataFrame, folder: str, agency: dict[str, str]) -> DataFrame:
    """Write the feed to ``folder``, which must not hold one yet, and return its stop times with their trip's columns.

    ``agency`` has the fields of ``agency.txt``. A GTFS route has one type, so
    a route whose versions differ in mode becomes one GTFS route per mode.
    """
    rows = materialize(trip_rows(departures, routes, stops))
    times = stop_times(rows.where("reason IS NULL"))
    trips = rows.where("reason IS NULL").select(*TRIP, "mode").distinct()
    services = trips.select("day_type", "date_begin", "date_end").distinct()
    service_id, line_id = named("day_type", "date_begin", "date_end"), named("route_id", "mode")
    types = F.create_map(*[F.lit(x) for pair in ROUTE_TYPES.items() for x in pair])
    files = {
        "agency": departures.sparkSession.createDataFrame([tuple(agency.values())], list(agency)),
        "stops": stops.dropDuplicates(["stop_id"]).select(
            "stop_id", F.coalesce("name_fi", "stop_id").alias("stop_name"), F.col("lat").alias("stop_lat"), F.col("lon").alias("stop_lon")
        ),
        "routes": trips.select("route_id", "mode").distinct().select(
            line_id.alias("route_id"),
            F.lit(agency["agency_id"]).alias("agency_id"),
            F.col("route_id").alias("route_short_name"),
            types[F.col("mode")].alias("route_type"),
        ),
        "trips": trips.select(
            line_id.alias("route_id"),
            service_id.alias("service_id"),
            named(*TRIP).alias("trip_id"),
            F.when(F.col("direction") == "2", 1).otherwise(0).alias("direction_id"),
        ),
        "stop_times": times.select("trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence"),
        "calendar": services.select(
            service_id.alias("service_id"),
            *[(F.col("day_type") == day).cast("int").alias(name) for day, name in zip(WEEKDAYS, CALENDAR_DAYS)],
            F.date_format("date_begin", "yyyyMMdd").alias("start_date"),
            F.date_format("date_end", "yyyyMMdd").alias("end_date"),
        ),
    }
    for name, rows_of_file in files.items():
        write_csv(rows_of_file, f"{folder}/{name}.txt")
    write_csv(rows.where("reason IS NOT NULL"), f"{folder}/left_out")
    return times.drop("mode")


def write_csv(rows: DataFrame, path: str) -> None:
    """CSV as other tools read it: quotes inside a value are doubled, and its outer blanks stay."""
    rows.write.csv(path, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
