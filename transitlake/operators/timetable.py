"""Timetables over time: version history, changes between dates and the service of each calendar day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions import route_mode
from transitlake.operators.network import ROUTE_KEY, minute_of_day, route_types

#: Day types of the ordinary week, Monday first.
WEEKDAYS = ("Ma", "Ti", "Ke", "To", "Pe", "La", "Su")


def route_history(routes: DataFrame) -> DataFrame:
    """Which version of each route and direction applied from when to when, without overlaps.

    On a date the covering version with the latest ``date_begin``, then
    ``date_end``, applies. The dates at which versions begin or have just ended
    cut a route's time into pieces within which the choice can't change; pieces
    that touch and have the same version are then joined. A route has few
    versions, however many routes there are, so the join on the route stays small.
    """
    route = ["route_id", "direction"]
    versions = route_types(routes).where("date_begin <= date_end")
    in_order = Window.partitionBy(*route).orderBy("valid_from")
    cuts = versions.select(*route, F.explode(F.array("date_begin", F.date_add("date_end", 1))).alias("valid_from"))
    pieces = cuts.distinct().withColumn("valid_to", F.date_sub(F.lead("valid_from").over(in_order), 1))
    covering = pieces.join(versions, route).where("valid_from BETWEEN date_begin AND date_end")
    chosen = covering.groupBy(*route, "valid_from", "valid_to").agg(
        F.max(F.struct("date_begin", "date_end", "type")).alias("version")
    )
    continues = (F.lag("version").over(in_order) == F.col("version")) & (
        F.date_add(F.lag("valid_to").over(in_order), 1) == F.col("valid_from")
    )
    begins = F.when(continues, 0).otherwise(1)
    spans = chosen.withColumn("begins", begins).withColumn("span", F.sum("begins").over(in_order))
    joined = spans.groupBy(*route, "span").agg(
        F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"), F.first("version").alias("version")
    )
    return joined.select(
        *route, "valid_from", "valid_to", "version.date_begin", "version.date_end", route_mode("version.type").alias("mode")
    )


def timetable_changes(departures: DataFrame, old_date, new_date) -> DataFrame:
    """Departure times that a stop has on only one of two dates: ``added`` or ``removed``.

    A time carried by several route versions counts once, so one that moved to
    another version is no change. Both timetables come from one scan and one
    grouping.
    """
    time = ["stop_id", "route_id", "direction", "day_type", "minute_of_day", "extra_departure"]

    def valid(date) -> Column:
        return F.lit(date).cast("date").between(F.col("date_begin"), F.col("date_end"))

    times = departures.where(valid(old_date) | valid(new_date)).withColumn("minute_of_day", minute_of_day())
    sides = times.groupBy(*time).agg(F.max(valid(old_date)).alias("old"), F.max(valid(new_date)).alias("new"))
    return sides.where("old <> new").select(*time, F.when(F.col("new"), "added").otherwise("removed").alias("change"))


def clock_minute(text: str, unbounded: int) -> Column:
    """Minute of the day of an HHMM text; anything but four digits is ``unbounded``."""
    minute = F.substring(text, 1, 2).try_cast("int") * 60 + F.substring(text, 3, 2).try_cast("int")
    return F.when(F.col(text).rlike(r"\A[0-9]{4}\z"), minute).otherwise(F.lit(unbounded))


def running_day_types(exceptions: DataFrame, replacements: DataFrame, first, last) -> DataFrame:
    """The day types that run on each date from ``first`` to ``last``, and at which minutes.

    Output: ``service_date``, ``day_type``, ``regular`` (the date has the day type),
    ``replaced`` and ``replacing`` (spans of minutes in which another day type
    takes its place, or it takes that of another).
    """
    days = exceptions.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("service_date")
    )
    weekday = F.element_at(F.array(*map(F.lit, WEEKDAYS)), F.weekday("service_date") + 1)
    other = F.when(F.coalesce(F.col("exclusive"), F.lit(0)) != 1, F.col("day_type"))
    exceptional = exceptions.select(
        F.col("date_in_effect").alias("service_date"), F.array_compact(F.array("exception_day_type", other)).alias("exceptional")
    )
    types = days.join(exceptional, "service_date", "left").select(
        "service_date", F.coalesce("exceptional", F.array(weekday)).alias("types")
    )
    acting = replacements.select(
        F.col("date_in_effect").alias("service_date"),
        "day_type",
        "replacing_day_type",
        F.struct(clock_minute("time_begin", -1).alias("begin"), clock_minute("time_end", 1 << 30).alias("end")).alias("span"),
    )
    acting = acting.join(types, "service_date").where(F.array_contains("types", F.col("day_type")))
    none = F.lit(None).cast("struct<begin: int, end: int>")
    rules = (
        types.select("service_date", F.explode("types").alias("day_type"), F.lit(True).alias("regular"), none.alias("out"), none.alias("in"))
        .unionByName(acting.select("service_date", "day_type", F.lit(False).alias("regular"), F.col("span").alias("out"), none.alias("in")))
        .unionByName(
            acting.select(
                "service_date",
                F.col("replacing_day_type").alias("day_type"),
                F.lit(False).alias("regular"),
                none.alias("out"),
                F.col("span").alias("in"),
            )
        )
    )
    return rules.groupBy("service_date", "day_type").agg(
        F.max("regular").alias("regular"), F.collect_set("out").alias("replaced"), F.collect_set("in").alias("replacing")
    )


def service_by_day(departures: DataFrame, exceptions: DataFrame, replacements: DataFrame, first, last) -> DataFrame:
    """Departures that run on each date per route and direction, with their first and last minute.

    Departures are counted per validity, day type and minute before they meet
    the dates. The calendar side is broadcast: it has one row per asked date
    and day type, whatever the size of the timetable.
    """
    service = ["route_id", "direction", "day_type", "date_begin", "date_end"]
    asked = departures.where((F.col("date_begin") <= F.lit(last).cast("date")) & (F.col("date_end") >= F.lit(first).cast("date")))
    counted = asked.groupBy(*service, minute_of_day().alias("minute")).agg(F.count(F.lit(1)).alias("departures"))

    def within(spans: str) -> Column:
        return F.exists(spans, lambda span: F.col("minute").between(span["begin"], span["end"]))

    calendar = F.broadcast(running_day_types(exceptions, replacements, first, last))
    runs = within("replacing") | (F.col("regular") & ~within("replaced"))
    running = counted.join(calendar, "day_type").where(F.col("service_date").between(F.col("date_begin"), F.col("date_end")) & runs)
    return running.groupBy("service_date", "route_id", "direction").agg(
        F.sum("departures").alias("departures"), F.min("minute").alias("first_minute"), F.max("minute").alias("last_minute")
    )
