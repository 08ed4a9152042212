"""Vehicles on the road at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.operators.network import ROUTE_KEY, minute_of_day


def trips_on(departures: DataFrame, segments: DataFrame, date) -> DataFrame:
    """Departures from the first stop of their route version on ``date``, with the first and last minute of the ride.

    A missing or negative duration counts as no time.
    """
    day = F.lit(date).cast("date")
    minutes = F.greatest(F.coalesce("duration", F.lit(0)), F.lit(0))
    stops = segments.where(day.between(F.col("date_begin"), F.col("date_end"))).dropDuplicates([*ROUTE_KEY, "stop_index"])
    rides = stops.groupBy(*ROUTE_KEY).agg(
        F.min(F.struct("stop_index", "stop_id", minutes.alias("minutes"))).alias("first"), F.sum(minutes).alias("minutes")
    )
    rides = rides.select(*ROUTE_KEY, F.col("first.stop_id").alias("stop_id"), (F.col("minutes") - F.col("first.minutes")).alias("ride"))
    valid = departures.where(day.between(F.col("date_begin"), F.col("date_end")))
    trips = valid.select(*ROUTE_KEY, "stop_id", "operator_id", "day_type", minute_of_day().alias("begins"))
    return trips.join(rides, [*ROUTE_KEY, "stop_id"]).withColumn("ends", (F.col("begins") + F.col("ride")).cast("int"))


def peak_vehicles(departures: DataFrame, segments: DataFrame, date) -> DataFrame:
    """Trips of each operator and day type, the most under way in one minute, and the earliest such minute.

    Trips are counted by the minutes in which they begin and end before anything
    is put in order, so a window has one row for each minute of a day at most,
    however many trips an operator runs.
    """
    group = ["operator_id", "day_type"]
    counted = trips_on(departures, segments, date).groupBy(*group, "begins", "ends").count()
    begin = F.struct(F.col("begins").alias("minute"), F.col("count").alias("change"), F.col("count").alias("trips"))
    end = F.struct((F.col("ends") + 1).alias("minute"), (-F.col("count")).alias("change"), F.lit(0).cast("long").alias("trips"))
    changes = counted.select(*group, F.explode(F.array(begin, end)).alias("at")).groupBy(*group, "at.minute")
    changes = changes.agg(F.sum("at.change").alias("change"), F.sum("at.trips").alias("trips"))
    under_way = F.sum("change").over(Window.partitionBy(*group).orderBy("minute"))
    busiest = F.max(F.struct("under_way", (-F.col("minute")).alias("earliest")))
    found = changes.withColumn("under_way", under_way).groupBy(*group).agg(F.sum("trips").alias("trips"), busiest.alias("peak"))
    return found.select(*group, "trips", F.col("peak.under_way").alias("peak_vehicles"), (-F.col("peak.earliest")).alias("peak_minute"))
