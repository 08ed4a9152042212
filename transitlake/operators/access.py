"""How well stops are connected: shortest rides to each transport mode, distance to the route's line, walks between stops."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions import DEFAULT_MODE, MODE_BY_TYPE, route_mode
from transitlake.operators.network import ROUTE_KEY, route_types
from transitlake.plans.store import materialize

MODES = sorted({*MODE_BY_TYPE.values(), DEFAULT_MODE})


def minutes_to_each_mode(segments: DataFrame, routes: DataFrame, date) -> DataFrame:
    """Least minutes of riding from each served stop to a stop of each mode; changing takes no time.

    Every pass carries the best minutes known at a route version's later stops
    back to its earlier ones with one running minimum, so the passes needed
    are the number of rides with changes between them, not the number of stops
    passed. The table between passes has one row per stop and one column per
    mode. A missing or negative duration cuts the version there.
    """
    day = F.lit(date).cast("date")
    along = Window.partitionBy(*ROUTE_KEY).orderBy("stop_index")
    valid = segments.where(day.between(F.col("date_begin"), F.col("date_end"))).dropDuplicates([*ROUTE_KEY, "stop_index"])
    ridden = F.coalesce(F.col("duration") >= 0, F.lit(False))
    mode = route_types(routes).select(*ROUTE_KEY, route_mode("type").alias("mode"))
    rides = valid.join(mode, list(ROUTE_KEY), "left").select(
        *ROUTE_KEY,
        "stop_index",
        "stop_id",
        "mode",
        F.sum(F.when(ridden, 0).otherwise(1)).over(along).alias("part"),
        F.sum(F.when(ridden, F.col("duration")).otherwise(0)).over(along).alias("elapsed"),
    )
    rides = materialize(rides)
    best = rides.groupBy("stop_id").agg(*[F.min(F.when(F.col("mode") == m, F.lit(0).cast("long"))).alias(m) for m in MODES])
    ahead = Window.partitionBy(*ROUTE_KEY, "part").orderBy("stop_index").rowsBetween(0, Window.unboundedFollowing)
    known = None
    while True:
        best = materialize(best)
        state = best.agg(*[f(m) for m in MODES for f in (F.count, F.sum)]).first()
        if state == known:
            break
        known = state
        carried = rides.join(best, "stop_id").select(
            "stop_id", *[(F.min(F.col(m) + F.col("elapsed")).over(ahead) - F.col("elapsed")).alias(m) for m in MODES]
        )
        best = carried.groupBy("stop_id").agg(*[F.min(m).alias(m) for m in MODES])
    return best.unpivot("stop_id", MODES, "mode", "minutes").where("minutes IS NOT NULL").withColumn("minutes", F.col("minutes").cast("int"))


def degree_metres(lat: Column) -> tuple[Column, Column]:
    """Metres of one degree of longitude and of latitude on the WGS84 ellipsoid."""
    angle = F.radians(lat)
    lon_metres = 111412.84 * F.cos(angle) - 93.5 * F.cos(3 * angle) + 0.118 * F.cos(5 * angle)
    lat_metres = 111132.954 - 559.822 * F.cos(2 * angle) + 1.175 * F.cos(4 * angle)
    return lon_metres, lat_metres


def distance_to_line(lon: Column, lat: Column, line: Column) -> Column:
    """Metres from a point to a line of (lon, lat) points, straight between them.

    The nearest place on each piece is found in a plane scaled for the middle
    latitude of point and piece; its distance is then measured at the middle
    latitude of the two places. A last piece from the end to itself makes a
    line of one point that point.
    """

    def scaled(piece: Column) -> Column:
        a, b = piece["a"], piece["b"]
        sx, sy = degree_metres((lat + (a["lat"] + b["lat"]) / 2) / 2)
        steps = (b["lon"] - a["lon"]).alias("lon_step"), (b["lat"] - a["lat"]).alias("lat_step")
        return F.struct(a["lon"].alias("lon"), a["lat"].alias("lat"), *steps, sx.alias("sx"), sy.alias("sy"))

    def nearest(piece: Column) -> Column:
        sx, sy = piece["sx"], piece["sy"]
        dx, dy = piece["lon_step"] * sx, piece["lat_step"] * sy
        length = dx * dx + dy * dy
        share = ((lon - piece["lon"]) * sx * dx + (lat - piece["lat"]) * sy * dy) / F.when(length > 0, length)
        share = F.coalesce(F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)), F.lit(0.0))
        return F.struct(*[piece[c] for c in ("lon", "lat", "lon_step", "lat_step")], share.alias("share"))

    def place(piece: Column) -> Column:
        return F.struct(*[(piece[c] + piece["share"] * piece[f"{c}_step"]).alias(c) for c in ("lon", "lat")])

    def metres(near: Column) -> Column:
        mx, my = degree_metres((lat + near["lat"]) / 2)
        return F.hypot((lon - near["lon"]) * mx, (lat - near["lat"]) * my)

    # one pass for each step, so that what later steps use several times is worked out once
    pieces = F.arrays_zip(line.alias("a"), F.concat(F.slice(line, F.lit(2), F.size(line)), F.slice(line, -1, 1)).alias("b"))
    for step in (scaled, nearest, place, metres):
        pieces = F.transform(pieces, step)
    return F.array_min(pieces)


def stop_offsets(segments: DataFrame, stops: DataFrame, lines: DataFrame) -> DataFrame:
    """Distance of every stop on a route version from the version's line, in metres.

    ``lines`` has one ``geom`` per route version. It is joined last, so each
    line is shuffled once, not once per stop.
    """
    places = stops.select("stop_id", F.col("lon").cast("double").alias("lon"), F.col("lat").cast("double").alias("lat"))
    placed = segments.select(*ROUTE_KEY, "stop_index", "stop_id").join(places.dropDuplicates(["stop_id"]), "stop_id")
    offset = distance_to_line(F.col("lon"), F.col("lat"), F.col("geom"))
    return placed.join(lines.select(*ROUTE_KEY, "geom"), list(ROUTE_KEY)).select(
        *ROUTE_KEY, "stop_index", "stop_id", offset.alias("offset_m")
    )


#: Half axes of the WGS84 ellipsoid in metres.
EQUATOR, POLE = 6378137.0, 6356752.314245
#: A cube of space and half of the 26 around it: of two neighbours, one has the other in its half.
HALF_AROUND = [(0, 0, 0), *(step for step in itertools.product((-1, 0, 1), repeat=3) if step > (0, 0, 0))]


def walking_transfers(stops: DataFrame, max_m: float) -> DataFrame:
    """Ordered pairs of different stops at most ``max_m`` metres apart, with their distance.

    Stops are placed in space, where cubes with an edge of ``max_m`` keep a stop
    and all within reach of it in neighbouring cubes, anywhere on earth. Only
    stops of neighbouring cubes are compared, each pair once. Stops without a
    position have no pairs.
    """
    lon, lat = F.radians(F.col("lon").cast("double")), F.radians(F.col("lat").cast("double"))
    across = EQUATOR**2 / F.sqrt((EQUATOR * F.cos(lat)) ** 2 + (POLE * F.sin(lat)) ** 2)
    up = across * (POLE / EQUATOR) ** 2 * F.sin(lat)
    axes = {"x": across * F.cos(lat) * F.cos(lon), "y": across * F.cos(lat) * F.sin(lon), "z": up}
    placed = stops.dropDuplicates(["stop_id"]).select("stop_id", *[place.alias(axis) for axis, place in axes.items()]).where("x + y + z IS NOT NULL")
    edge = max(float(max_m), 1.0)
    cubes = {axis: F.floor(F.col(axis) / edge) for axis in axes}
    own = placed.select(F.struct("stop_id", *axes).alias("a"), *[cube.alias(f"c{axis}") for axis, cube in cubes.items()])
    steps = F.array(*[F.struct(*[F.lit(step).alias(axis) for axis, step in zip(axes, around)], F.lit(around == (0, 0, 0)).alias("same")) for around in HALF_AROUND])
    others = placed.select(F.struct("stop_id", *axes).alias("b"), *[cube.alias(f"o{axis}") for axis, cube in cubes.items()], F.explode(steps).alias("step"))
    others = others.select("b", "step.same", *[(F.col(f"o{axis}") + F.col(f"step.{axis}")).alias(f"c{axis}") for axis in axes])
    chord = F.sqrt(sum(((F.col(f"a.{axis}") - F.col(f"b.{axis}")) ** 2 for axis in axes), F.lit(0.0)))
    distance = 2 * EQUATOR * F.asin(F.least(chord / (2 * EQUATOR), F.lit(1.0)))
    near = own.join(others, [f"c{axis}" for axis in axes]).where(~F.col("same") | (F.col("a.stop_id") < F.col("b.stop_id")))
    near = near.withColumn("distance_m", distance).where(F.col("distance_m") <= max_m)
    ways = F.array(*[F.struct(F.col(f"{s}.stop_id").alias("from_stop_id"), F.col(f"{t}.stop_id").alias("to_stop_id")) for s, t in ("ab", "ba")])
    return near.select(F.explode(ways).alias("way"), "distance_m").select("way.*", "distance_m")
