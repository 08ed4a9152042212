"""Earliest arrivals by timetable, with any number of changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.operators.network import ROUTE_KEY, minute_of_day
from transitlake.operators.timetable import WEEKDAYS
from transitlake.plans.store import materialize


def place_of(terminal: str, stop: str) -> Column:
    """Stops of one terminal are one place, any other stop is a place of its own."""
    return F.coalesce(F.concat(F.lit("terminal "), terminal), F.concat(F.lit("stop "), stop))


def ride_lines(segments: DataFrame, terminals: DataFrame, day: Column) -> DataFrame:
    """Every stretch of a route version that can be ridden without a break, with its ``calls`` in order.

    A call has its stop, place and the minutes since the stretch began. A missing or
    negative duration begins a new stretch.
    """
    valid = segments.where(day.between(F.col("date_begin"), F.col("date_end"))).dropDuplicates([*ROUTE_KEY, "stop_index"])
    along = Window.partitionBy(*ROUTE_KEY).orderBy("stop_index")
    ridden = F.coalesce(F.col("duration") >= 0, F.lit(False))
    calls = valid.join(terminals, "stop_id", "left").select(
        *ROUTE_KEY,
        F.sum(F.when(ridden, 0).otherwise(1)).over(along).alias("part"),
        F.struct(
            "stop_index",
            "stop_id",
            place_of("terminal_id", "stop_id").alias("place"),
            F.sum(F.when(ridden, F.col("duration")).otherwise(0)).over(along).alias("elapsed"),
        ).alias("call"),
    )
    lines = calls.groupBy(*ROUTE_KEY, "part").agg(F.sort_array(F.collect_list("call")).alias("calls"))
    return materialize(lines.withColumn("line", F.monotonically_increasing_id()))


def boardings(departures: DataFrame, lines: DataFrame, day: Column) -> DataFrame:
    """Where and when each line can be boarded: its ``place``, position ``at`` and the sorted ``minutes`` of departure.

    A departure is boarded at its version's first call at the stop. A stop has at
    most one entry in ``minutes`` for each minute of the service day.
    """
    calls = lines.select(*ROUTE_KEY, "line", F.size("calls").alias("size"), F.posexplode("calls").alias("at", "call"))
    first = calls.groupBy(*ROUTE_KEY, F.col("call.stop_id").alias("stop_id")).agg(
        F.min_by(F.struct("line", "at", "size", "call.place", "call.elapsed"), "call.stop_index").alias("first")
    )
    weekday = F.element_at(F.array(*map(F.lit, WEEKDAYS)), F.weekday(day) + 1)
    running = departures.where(day.between(F.col("date_begin"), F.col("date_end")) & (F.col("day_type") == weekday))
    minutes = running.groupBy(*ROUTE_KEY, "stop_id").agg(F.sort_array(F.collect_set(minute_of_day())).alias("minutes"))
    served = minutes.join(first, [*ROUTE_KEY, "stop_id"]).where("first.at < first.size - 1")
    return materialize(served.select("first.place", "first.line", "first.at", "first.elapsed", "minutes"))


def earliest_arrivals(departures: DataFrame, segments: DataFrame, stops: DataFrame, date, start_minute: int) -> DataFrame:
    """The earliest arrival at every stop that can be reached from each terminal from ``start_minute`` on.

    Each pass rides once from the places whose arrival got earlier in the pass
    before, so there are as many passes as rides on the longest journey. On a line
    only the next departure from each place counts, and of those only the ones that
    run ahead of all boarded further up; each call of a line is then reached by one
    of them. So a pass makes one row for each call passed, not one for each pair of calls.
    """
    day = F.lit(date).cast("date")
    terminals = stops.groupBy("stop_id").agg(F.min("terminal_id").alias("terminal_id"))
    lines = ride_lines(segments, terminals, day)
    boarded = boardings(departures, lines, day)
    calls = lines.select("line", "calls")

    up_the_line = Window.partitionBy("origin", "line").orderBy("at")
    start = terminals.where("terminal_id IS NOT NULL").select(F.col("terminal_id").alias("origin")).distinct()
    best = start.select("origin", place_of("origin", "origin").alias("place"), F.lit(start_minute).cast("long").alias("minute"), F.lit(0).alias("ride"))
    best, ride = materialize(best), 0
    while not (fresh := best.where(F.col("ride") == ride)).isEmpty():
        ride += 1
        departure = F.array_min(F.filter("minutes", lambda minute: minute >= F.col("minute")))
        taken = fresh.join(boarded, "place").select("origin", "line", "at", (departure - F.col("elapsed")).alias("begun"))
        earlier = F.min("begun").over(up_the_line.rowsBetween(Window.unboundedPreceding, -1))
        taken = taken.where("begun IS NOT NULL").withColumn("earlier", earlier).where("earlier IS NULL OR begun < earlier")
        taken = taken.withColumn("until", F.lead("at").over(up_the_line)).join(calls, "line")
        until = F.coalesce("until", F.size("calls") - 1)
        passed = taken.select("origin", "begun", F.explode(F.slice("calls", F.col("at") + 2, until - F.col("at"))).alias("call"))
        reached = passed.groupBy("origin", F.col("call.place").alias("place")).agg(F.min(F.col("begun") + F.col("call.elapsed")).alias("minute"))
        # of equal arrivals that of the fewest rides stays, so only earlier ones are fresh
        states = best.unionByName(reached.withColumn("ride", F.lit(ride))).groupBy("origin", "place")
        best = materialize(states.agg(F.min(F.struct("minute", "ride")).alias("first")).select("origin", "place", "first.*"))

    known = segments.select("stop_id").union(stops.select("stop_id")).distinct().join(terminals, "stop_id", "left")
    places = known.select("stop_id", place_of("terminal_id", "stop_id").alias("place"))
    return best.join(places, "place").select(F.col("origin").alias("terminal_id"), "stop_id", F.col("minute").cast("int").alias("arrival_minute"))
