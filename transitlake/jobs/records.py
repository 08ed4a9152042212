"""Jobs that expose each step of turning export lines into typed records.

They read ``export_lines`` of the input folder and return one DataFrame per
step, so every step of the import can be inspected (and tested) on whole
archives: blank-line removal, running width, stitching, fixed-width decoding,
defaults, numeric/date/flag parsing, validation, key deduplication, removal
keys, geometry runs, renumbering, reprojection and route lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake import layouts as L
from transitlake.functions import date8, decimal_prefix, flag, int_prefix
from transitlake.functions.reproject import reproject_points
from transitlake.jobs.network import NETWORK_DATE
from transitlake.operators import decode as D
from transitlake.operators import repair as R
from transitlake.plans import records as P
from transitlake.sources.catalog import route_members
from transitlake.sources.tables import decode_lines, export_lines, read_table

# Reference SQL of the line-level steps. Lines are ISO-8859-1 bytes, so a
# character is one byte: the hex form of a line is read two digits at a time.
# Whitespace is space, tab, CR, LF, VT, FF and no-break space (hex 20 09 0D 0A 0B 0C A0).
_KEPT_LINES_SQL = """
kept AS (
  SELECT archive, member, ord,
         CASE WHEN right(hex(line), 2) = '0D' THEN left(hex(line), length(hex(line)) - 2)
              ELSE hex(line) END AS h
  FROM export_lines
  WHERE NOT regexp_full_match(hex(line), '(20|09|0D|0A|0B|0C|A0)*')
)"""

DROP_BLANK_LINES_SQL = f"""
WITH {_KEPT_LINES_SQL}
SELECT archive, member, ord,
       array_to_string(list_transform(range(0, length(h) // 2),
           lambda i: chr(('0x' || substr(h, 2 * i + 1, 2))::INTEGER)), '') AS text
FROM kept
"""

RUNNING_RECORD_WIDTH_SQL = f"""
WITH {_KEPT_LINES_SQL}
SELECT archive, member, ord,
       CAST(length(h) // 2 AS INTEGER) AS length,
       CAST(max(length(h) // 2) OVER (PARTITION BY archive, member ORDER BY ord
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS width
FROM kept
"""

# The member catalog: file name (without .dat) and the table it feeds.
ROUTE_ARCHIVE_MEMBERS_SQL = """
WITH catalog(name, table_name) AS (VALUES
  ('pysakki', 'stop'), ('terminaali', 'terminal'), ('pysakkialue', 'stop_area'),
  ('linjannimet2', 'line'), ('linja3', 'route'), ('reitti', 'route_segment'),
  ('aikat', 'departure'), ('linteks', 'note'), ('reittimuoto', 'geometry'),
  ('kalusto', 'equipment'), ('epvkal', 'exception_days_calendar'),
  ('eritpv', 'exception_days'), ('kpvkal', 'replacement_days_calendar')
),
members AS (
  SELECT archive, member, count(*) AS lines FROM export_lines GROUP BY archive, member
)
SELECT m.archive, m.member, c.table_name,
       CASE WHEN m.member = c.name || '.dat' THEN 'data' ELSE 'tombstone' END AS kind,
       m.lines
FROM members m
JOIN catalog c ON m.member = c.name || '.dat' OR m.member = c.name || '_removed.dat'
"""

# Stored routes that start no later than four days after {date}; a null start drops the row.
FILTER_FUTURE_ROWS_SQL = """
SELECT * FROM routes WHERE date_begin <= DATE '{date}' + INTERVAL 4 DAY
"""

RECORDS_SQL = {
    "drop_blank_lines": DROP_BLANK_LINES_SQL,
    "running_record_width": RUNNING_RECORD_WIDTH_SQL,
    "route_archive_members": ROUTE_ARCHIVE_MEMBERS_SQL,
    "filter_future_rows": FILTER_FUTURE_ROWS_SQL.format(date=NETWORK_DATE.isoformat()),
}


def is_good() -> Column:
    """Records that came out whole or were rejoined."""
    return F.col("status").isin(*R.GOOD_STATUSES)


def _lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return export_lines(spark, sf_dir)


def _records(spark: SparkSession, sf_dir: str, members: Sequence[str], checkpoint: bool = True) -> DataFrame:
    return P.member_records(_lines(spark, sf_dir), members, checkpoint=checkpoint)


def _departure_records(spark: SparkSession, sf_dir: str, removed: bool = True) -> DataFrame:
    members = [L.DEPARTURE.data_member] + ([L.DEPARTURE.removed_member] if removed else [])
    return _records(spark, sf_dir, members)


def drop_blank_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export lines decoded as ISO-8859-1, without empty and whitespace-only lines."""
    return R.drop_blank_lines(decode_lines(_lines(spark, sf_dir)))


def running_record_width(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each kept line with its length and its file's longest line so far."""
    kept = R.drop_blank_lines(decode_lines(_lines(spark, sf_dir)))
    return R.running_width(kept).select("archive", "member", "ord", "length", "width")


def stitch_broken_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records rejoined from lines split by embedded line breaks, with their status."""
    return R.repair_lines(decode_lines(_lines(spark, sf_dir)))


def decode_fixed_width(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Departure records sliced into trimmed text fields (no defaults)."""
    recs = _departure_records(spark, sf_dir).filter(is_good())
    return D.decode_fixed_width(recs, L.DEPARTURE, ["archive", "member", "first_ord"])


def fill_blank_defaults(spark: SparkSession, sf_dir: str) -> DataFrame:
    """extra_departure of every departure record, 'N' when blank."""
    recs = _departure_records(spark, sf_dir).filter(is_good())
    decoded = D.fill_defaults(D.decode_fixed_width(recs, L.DEPARTURE, ["archive", "member", "first_ord"]), L.DEPARTURE)
    return decoded.select("archive", "member", "first_ord", "extra_departure")


def _field_rows(decoded: DataFrame, fields: Sequence[str], value, out_type: str) -> DataFrame:
    """One row per (record, field) with non-null text: raw, parsed value and error flag."""
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("field"),
                F.col(name).alias("raw"),
                value(name, F.col(name)).cast(out_type).alias("value"),
            )
            for name in fields
        ]
    )
    x = decoded.select("archive", "member", "first_ord", F.explode(entries).alias("e"))
    x = x.filter(F.col("e.raw").isNotNull())
    return x.select(
        "archive",
        "member",
        "first_ord",
        "e.field",
        "e.raw",
        "e.value",
        F.col("e.value").isNull().alias("error"),
    )


def parse_numeric_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Integer fields of departures and the decimal coordinates of stops, by their leading number."""
    meta = ["archive", "member", "first_ord"]
    dep = _records(spark, sf_dir, [L.DEPARTURE.data_member]).filter(is_good())
    stop = _records(spark, sf_dir, [L.STOP.data_member]).filter(is_good())
    ints = [f.name for f in L.DEPARTURE.named if f.type == L.INTEGER]
    a = _field_rows(
        D.decode_fixed_width(dep, L.DEPARTURE, meta), ints, lambda _, c: int_prefix(c), "decimal(18,6)"
    )
    b = _field_rows(
        D.decode_fixed_width(stop, L.STOP, meta), ["lat", "lon"], lambda _, c: decimal_prefix(c, 18, 6), "decimal(18,6)"
    )
    return a.unionByName(b)


def parse_date_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """date_begin, date_end and date_modified of departure records read as exactly yyyyMMdd."""
    recs = _departure_records(spark, sf_dir).filter(is_good())
    decoded = D.decode_fixed_width(recs, L.DEPARTURE, ["archive", "member", "first_ord"])
    return _field_rows(decoded, ["date_begin", "date_end", "date_modified"], lambda _, c: date8(c), "date")


def parse_coded_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The three departure flags as booleans and the direction code checked against '1' and '2'."""
    recs = _departure_records(spark, sf_dir).filter(is_good())
    decoded = D.decode_fixed_width(recs, L.DEPARTURE, ["archive", "member", "first_ord"])

    def value(name: str, c: Column) -> Column:
        if name == "direction":
            return F.when(c.isin(*L.DIRECTION), c)
        return flag(c).cast("string")

    return _field_rows(decoded, ["is_next_day", "is_accessible", "arrival_is_next_day", "direction"], value, "string")


def validate_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rejected departure records with every reason found."""
    recs = _records(spark, sf_dir, [L.DEPARTURE.data_member])
    typed = D.typed_records(recs, L.DEPARTURE)
    return D.rejected(typed).select("archive", "first_ord", "reasons")


def dedupe_records_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first good departure record per archive and typed key, in file order."""
    recs = _records(spark, sf_dir, [L.DEPARTURE.data_member])
    good = D.good(D.typed_records(recs, L.DEPARTURE))
    first = D.dedupe_by_key(good.select("archive", "first_ord", *L.DEPARTURE.key), L.DEPARTURE.key)
    return first.select("archive", "first_ord", *L.DEPARTURE.key)


def key_text(layout: L.Layout) -> Column:
    """The typed key rendered as text joined by '|' (dates yyyy-MM-dd, integers unpadded)."""
    return F.concat_ws("|", *[F.col(k).cast("string") for k in layout.key])


def tombstone_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct typed keys of every removal file, per archive and table."""
    recs = _records(spark, sf_dir, [lay.removed_member for lay in L.LAYOUTS])
    parts = []
    for lay in L.LAYOUTS:
        keys = P.tombstone_keys(recs, lay)
        parts.append(keys.select("archive", F.lit(lay.table).alias("table_name"), key_text(lay).alias("key_text")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def _geometry_records(spark: SparkSession, sf_dir: str, removed: bool = False) -> DataFrame:
    members = [L.GEOMETRY.data_member] + ([L.GEOMETRY.removed_member] if removed else [])
    return _records(spark, sf_dir, members)


def label_key_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs of consecutive geometry records sharing a route version key (as text)."""
    recs = _geometry_records(spark, sf_dir).filter(is_good())
    decoded = D.decode_fixed_width(recs, L.GEOMETRY, ["archive", "member", "first_ord"])
    runs = R.label_runs(decoded, L.GEOMETRY.key, ("archive", "member"), "first_ord")
    return runs.select("archive", "first_ord", "run_id", "run_position")


def renumber_shape_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Geometry records whose stored index is overwritten by their position in their run."""
    recs = _geometry_records(spark, sf_dir).filter(is_good())
    return R.renumber_points(recs).select("archive", "first_ord", "point_index", "text")


def reproject_shape_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid geometry points of data and removal files converted to WGS84 lon/lat."""
    recs = _geometry_records(spark, sf_dir, removed=True)
    good = D.good(D.typed_records(recs, L.GEOMETRY))
    return reproject_points(good, "x", "y", "lon", "lat").select("archive", "member", "first_ord", "lon", "lat")


def _points(spark: SparkSession, sf_dir: str) -> DataFrame:
    return P.geometry_points(_geometry_records(spark, sf_dir))


def route_lines_from_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One line per archive and route version: its last run of points, ordered by position."""
    lines = P.lines_from_runs(_points(spark, sf_dir))
    return lines.select("archive", *L.GEOMETRY.key, "geom", "points")


def route_lines_from_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One line per archive and route version from all its points, ordered by the stored index."""
    recs = _geometry_records(spark, sf_dir)
    good = D.good(D.typed_records(recs, L.GEOMETRY))
    pts = reproject_points(good, "x", "y", "lon", "lat")
    keys = L.GEOMETRY.key
    grouped = pts.groupBy("archive", *keys).agg(
        F.sort_array(F.collect_list(F.struct("index", "first_ord", "lon", "lat"))).alias("_pts")
    )
    return grouped.select(
        "archive",
        *keys,
        F.transform("_pts", lambda p: F.struct(p["lon"].alias("lon"), p["lat"].alias("lat"))).alias("geom"),
        F.size("_pts").cast("int").alias("points"),
        F.lit(0).alias("outliers"),
        F.lit(0.0).alias("min_likelihood"),
    )


def shape_run_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route versions whose points are split over several runs in one archive."""
    pts = _points(spark, sf_dir)
    keys = L.GEOMETRY.key
    per_run = pts.groupBy("archive", *keys, "run_id").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_run.groupBy("archive", *keys).agg(
        F.count(F.lit(1)).cast("int").alias("runs"),
        F.max(F.struct("run_id", "n")).alias("_w"),
        F.sum("n").alias("_total"),
    )
    return per_key.filter(F.col("runs") >= 2).select(
        "archive",
        *keys,
        "runs",
        F.col("_w.run_id").alias("winning_run"),
        (F.col("_total") - F.col("_w.n")).cast("bigint").alias("points_discarded"),
    )


def route_archive_members(spark: SparkSession, sf_dir: str, include=None, exclude=()) -> DataFrame:
    """Archive members tagged with their table and kind, unknown members dropped, selection applied."""
    return route_members(_lines(spark, sf_dir), include, exclude)


def _all_layout_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    members = [m for lay in L.LAYOUTS for m in (lay.data_member, lay.removed_member)]
    return _records(spark, sf_dir, members)


def typed_all_layouts(records: DataFrame) -> DataFrame:
    """Reasons of every data and removal record of the 13 layouts (removals: key columns only).

    Geometry data records are renumbered first, as the import does, so their
    index is the position in the run.
    """
    parts = []
    for lay in L.LAYOUTS:
        data = records.filter(F.col("member") == lay.data_member)
        if lay is L.GEOMETRY:
            good = R.renumber_points(data.filter(is_good())).drop("point_index")
            data = good.unionByName(data.filter(~is_good()))
        parts.append(D.typed_records(data, lay).select("archive", "member", "first_ord", "reasons"))
        tombs = D.typed_records(records.filter(F.col("member") == lay.removed_member), lay, key_only=True)
        parts.append(tombs.select("archive", "member", "first_ord", "reasons"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reject_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rejected records counted per archive, member and reason across all layouts."""
    reasons = typed_all_layouts(_all_layout_records(spark, sf_dir))
    exploded = reasons.select("archive", "member", F.explode("reasons").alias("reason"))
    return exploded.groupBy("archive", "member", "reason").agg(F.count(F.lit(1)).alias("records"))


def held_back_future_rows(spark: SparkSession, sf_dir: str, as_of=NETWORK_DATE) -> DataFrame:
    """Good data records dated after as_of + 4 days (or undated), counted per archive and member."""
    dated = [lay for lay in L.LAYOUTS if lay.future_column is not None]
    recs = _records(spark, sf_dir, [lay.data_member for lay in dated])
    parts = []
    for lay in dated:
        good = D.good(D.typed_records(recs.filter(F.col("member") == lay.data_member), lay))
        held = good.filter(~D.passes_future_filter(lay, as_of))
        parts.append(held.select("archive", "member", F.col(lay.future_column).alias("tested")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("archive", "member").agg(
        F.count(F.lit(1)).alias("records"), F.min("tested").alias("earliest")
    )


def filter_future_rows(spark: SparkSession, sf_dir: str, as_of=NETWORK_DATE) -> DataFrame:
    """Stored routes that start no later than as_of + 4 days."""
    return D.filter_future_rows(read_table(spark, sf_dir, "routes"), L.ROUTE, as_of)
