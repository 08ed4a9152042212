"""Record layouts of the fixed-width export files.

Every member of an export archive is a fixed-width text file. Character 1 of a
line is a record-type marker and is skipped; the fields follow without
separators. One layout serves the data file ``<name>.dat`` and its removal file
``<name>_removed.dat``. Layouts are declared once and yield the typed Spark
schema, the key, the distribution column and the date column that the
future-row filter tests.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

STRING = "string"
INTEGER = "integer"
DECIMAL = "decimal"
DATE = "date"
BOOLEAN = "boolean"

#: Spark type of each declared field type. Decimals are stored with six places.
SPARK_TYPES = {
    STRING: T.StringType(),
    INTEGER: T.IntegerType(),
    DECIMAL: T.DecimalType(9, 6),
    DATE: T.DateType(),
    BOOLEAN: T.BooleanType(),
}

POINT_TYPE = T.StructType(
    [T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())]
)
LINE_TYPE = T.ArrayType(POINT_TYPE)


@dataclass(frozen=True)
class Field:
    """One fixed-width field. A field without a name is filler."""

    length: int
    name: str | None = None
    type: str = STRING
    key: bool = False
    not_null: bool = False
    default: str | None = None
    domain: tuple[str, ...] | None = None


def _f(length, name=None, type=STRING, *flags, default=None, domain=None):
    return Field(
        length,
        name,
        type,
        key="key" in flags,
        not_null="not_null" in flags,
        default=default,
        domain=domain,
    )


DIRECTION = ("1", "2")


@dataclass(frozen=True)
class Layout:
    """A table's line layout plus the facts the import needs about it."""

    table: str
    file_stem: str
    fields: tuple[Field, ...]
    distribution: str | None = None
    stored_name: str | None = None
    has_point: bool = False
    future_exempt: bool = False
    primary: tuple[str, ...] = field(default=())

    @property
    def width(self) -> int:
        return 1 + sum(f.length for f in self.fields)

    @property
    def data_member(self) -> str:
        return f"{self.file_stem}.dat"

    @property
    def removed_member(self) -> str:
        return f"{self.file_stem}_removed.dat"

    @property
    def named(self) -> list[Field]:
        return [f for f in self.fields if f.name]

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.named]

    def field(self, name: str) -> Field:
        for f in self.named:
            if f.name == name:
                return f
        raise KeyError(name)

    @property
    def key(self) -> list[str]:
        """Key columns: the declared key list, else the fields flagged as key."""
        if self.primary:
            return list(self.primary)
        return [f.name for f in self.named if f.key]

    @property
    def required(self) -> list[str]:
        """Columns that must not be null: declared not-null plus every key column."""
        keys = set(self.key)
        return [f.name for f in self.named if f.not_null or f.name in keys]

    @property
    def future_column(self) -> str | None:
        """The first date column whose name does not end in ``end``."""
        if self.future_exempt:
            return None
        for f in self.named:
            if f.type == DATE and not f.name.endswith("end"):
                return f.name
        return None

    def positions(self) -> list[tuple[Field, int]]:
        """(field, 1-based start position) for named fields; position 1 is skipped."""
        out, pos = [], 2
        for f in self.fields:
            if f.name:
                out.append((f, pos))
            pos += f.length
        return out

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, SPARK_TYPES[f.type]) for f in self.named])


# The thirteen layouts of the export format, fields in file order as
# (length, name, type, flags). Filler fields have no name.
STOP = Layout(
    "stop",
    "pysakki",
    (
        _f(7, "stop_id", STRING, "key", "not_null"),
        _f(7),
        _f(7),
        _f(8, "lat", DECIMAL, "not_null"),
        _f(8, "lon", DECIMAL, "not_null"),
        _f(20, "name_fi"),
        _f(20, "name_se"),
        _f(20, "address_fi"),
        _f(20, "address_se"),
        _f(3, "platform"),
        _f(7),
        _f(7),
        _f(20),
        _f(20),
        _f(2),
        _f(6, "short_id"),
        _f(8),
        _f(8),
        _f(1),
        _f(1),
        _f(15, "heading"),
        _f(3, "stop_radius", INTEGER),
        _f(7, "terminal_id"),
        _f(6, "stop_area_id"),
        _f(1, "poster_count", INTEGER),
        _f(1, "driveby_timetable", INTEGER),
        _f(2, "stop_type"),
        _f(20, "distribution_area"),
        _f(3, "distribution_order", INTEGER),
        _f(2, "stop_zone"),
        _f(2, "stop_tariff"),
    ),
    distribution="stop_id",
    stored_name="stops",
    has_point=True,
)

TERMINAL = Layout(
    "terminal",
    "terminaali",
    (
        _f(7, "terminal_id", STRING, "key"),
        _f(40, "name_fi"),
        _f(40, "name_se"),
        _f(14),
        _f(9, "lat", DECIMAL),
        _f(9, "lon", DECIMAL),
    ),
    distribution="terminal_id",
    stored_name="terminals",
    has_point=True,
)

STOP_AREA = Layout(
    "stop_area",
    "pysakkialue",
    (
        _f(6, "stop_area_id", STRING, "key", "not_null"),
        _f(40, "name_fi"),
        _f(40, "name_se"),
        _f(14),
        _f(9, "lat", DECIMAL),
        _f(9, "lon", DECIMAL),
    ),
    distribution="stop_area_id",
    has_point=True,
)

LINE = Layout(
    "line",
    "linjannimet2",
    (
        _f(6, "line_id", STRING, "key", "not_null"),
        _f(60, "name_fi"),
        _f(60, "name_se"),
        _f(30, "origin_fi"),
        _f(30, "origin_se"),
        _f(30, "destination_fi"),
        _f(30, "destination_se"),
        _f(8, "date_begin", DATE, "key", "not_null"),
        _f(8, "date_end", DATE, "key", "not_null"),
    ),
    distribution="line_id",
    primary=("line_id", "date_begin", "date_end"),
)

ROUTE = Layout(
    "route",
    "linja3",
    (
        _f(6, "route_id", STRING, "key", "not_null"),
        _f(8, "date_begin", DATE, "key", "not_null"),
        _f(8, "date_end", DATE, "key", "not_null"),
        _f(1, "direction", STRING, "key", "not_null", domain=DIRECTION),
        _f(60, "name_fi"),
        _f(60, "name_se"),
        _f(2, "type"),
        _f(20, "origin_fi"),
        _f(20, "origin_se"),
        _f(7, "originstop_id", STRING, "not_null"),
        _f(5, "route_length", INTEGER),
        _f(20, "destination_fi"),
        _f(20, "destination_se"),
        _f(7, "destinationstop_id", STRING, "not_null"),
        _f(20),
        _f(20),
        _f(6),
        _f(8, "date_modified", DATE),
    ),
    distribution="route_id",
    stored_name="routes",
    primary=("route_id", "direction", "date_begin", "date_end"),
)

ROUTE_SEGMENT = Layout(
    "route_segment",
    "reitti",
    (
        _f(7, "stop_id", STRING, "not_null"),
        _f(7, "next_stop_id"),
        _f(6, "route_id", STRING, "key", "not_null"),
        _f(1, "direction", STRING, "key", "not_null", domain=DIRECTION),
        _f(8, "date_begin", DATE, "key", "not_null"),
        _f(8, "date_end", DATE, "key", "not_null"),
        _f(20),
        _f(3, "duration", INTEGER),
        _f(3, "stop_index", INTEGER, "key", "not_null"),
        _f(6, "distance_from_previous", INTEGER),
        _f(6, "distance_from_start", INTEGER),
        _f(1, "pickup_dropoff_type", INTEGER),
        _f(2),
        _f(20, "destination_fi"),
        _f(20, "destination_se"),
        _f(20, "via_fi"),
        _f(20, "via_se"),
        _f(1, "timing_stop_type", INTEGER, "not_null"),
        _f(8, "date_modified", DATE),
    ),
    distribution="stop_id",
    stored_name="route_segments",
    primary=("route_id", "direction", "date_begin", "date_end", "stop_index"),
)

DEPARTURE_KEY = (
    "route_id",
    "direction",
    "date_begin",
    "date_end",
    "hours",
    "minutes",
    "stop_id",
    "day_type",
    "extra_departure",
)

DEPARTURE = Layout(
    "departure",
    "aikat",
    (
        _f(7, "stop_id", STRING, "key", "not_null"),
        _f(6, "route_id", STRING, "key", "not_null"),
        _f(1, "direction", STRING, "key", "not_null", domain=DIRECTION),
        _f(2, "day_type", STRING, "key", "not_null"),
        _f(4, "departure_id", INTEGER, "not_null"),
        _f(1, "is_next_day", BOOLEAN, "not_null"),
        _f(2, "hours", INTEGER, "key", "not_null"),
        _f(2, "minutes", INTEGER, "key", "not_null"),
        _f(1, "is_accessible", BOOLEAN, "not_null"),
        _f(8, "date_begin", DATE, "key", "not_null"),
        _f(8, "date_end", DATE, "key", "not_null"),
        _f(1, "stop_role", INTEGER, "not_null"),
        _f(1, "vehicle"),
        _f(4, "note"),
        _f(1, "arrival_is_next_day", BOOLEAN, "not_null"),
        _f(2, "arrival_hours", INTEGER, "not_null"),
        _f(2, "arrival_minutes", INTEGER, "not_null"),
        _f(2, "extra_departure", STRING, "key", default="N"),
        _f(2, "terminal_time", INTEGER),
        _f(2, "recovery_time", INTEGER),
        _f(2, "equipment_type"),
        _f(2, "equipment_required", INTEGER),
        _f(12, "bid_target_id"),
        _f(6, "operator_id"),
        _f(20, "available_operators"),
        _f(1, "trunk_color_required", INTEGER),
        _f(8, "date_modified", DATE),
        _f(10, "train_number"),
    ),
    distribution="route_id",
    stored_name="departures",
    primary=DEPARTURE_KEY,
)

NOTE = Layout(
    "note",
    "linteks",
    (
        _f(6, "line_id", STRING, "key", "not_null"),
        _f(8),
        _f(8),
        _f(4, "note_id", INTEGER, "key", "not_null"),
        _f(6, "note_type", STRING, "key", "not_null"),
        _f(200, "note_text", STRING, "not_null"),
        _f(8, "date_begin", DATE),
        _f(8, "date_end", DATE),
    ),
    primary=("line_id", "note_id", "note_type"),
)

GEOMETRY = Layout(
    "geometry",
    "reittimuoto",
    (
        _f(6, "route_id", STRING, "key", "not_null"),
        _f(1, "direction", STRING, "key", "not_null", domain=DIRECTION),
        _f(8, "date_begin", DATE, "key", "not_null"),
        _f(8, "date_end", DATE, "key", "not_null"),
        _f(7, "stop_id", STRING, "not_null"),
        _f(1, "node_type", STRING, "not_null"),
        _f(4, "index", INTEGER, "not_null"),
        _f(7, "y", INTEGER, "not_null"),
        _f(7, "x", INTEGER, "not_null"),
    ),
    distribution="route_id",
    future_exempt=True,
    primary=("route_id", "direction", "date_begin", "date_end"),
)

EQUIPMENT = Layout(
    "equipment",
    "kalusto",
    (
        _f(1, "class"),
        _f(7, "registry_nr", STRING, "key", "not_null"),
        _f(5, "vehicle_id", STRING, "not_null"),
        _f(2, "age"),
        _f(10, "type"),
        _f(1, "multi_axle", INTEGER),
        _f(20, "exterior_color"),
        _f(6, "operator_id"),
        _f(2, "emission_class"),
        _f(30, "emission_desc"),
    ),
    distribution="registry_nr",
)

EXCEPTION_DAYS_CALENDAR = Layout(
    "exception_days_calendar",
    "epvkal",
    (
        _f(8, "date_in_effect", DATE, "key", "not_null"),
        _f(2, "exception_day_type", STRING, "not_null"),
        _f(2, "day_type", STRING, "not_null"),
        _f(1, "exclusive", INTEGER),
    ),
    distribution="date_in_effect",
)

EXCEPTION_DAYS = Layout(
    "exception_days",
    "eritpv",
    (
        _f(2, "exception_day_type", STRING, "key", "not_null"),
        _f(50, "description"),
    ),
    distribution="exception_day_type",
)

REPLACEMENT_DAYS_CALENDAR = Layout(
    "replacement_days_calendar",
    "kpvkal",
    (
        _f(8, "date_in_effect", DATE, "key", "not_null"),
        _f(2, "replacing_day_type", STRING, "not_null"),
        _f(2, "scope", STRING, "key"),
        _f(2, "day_type", STRING, "not_null"),
        _f(4, "time_begin"),
        _f(4, "time_end"),
    ),
    distribution="date_in_effect",
    primary=("date_in_effect", "scope"),
)

#: All layouts in catalog order.
LAYOUTS: tuple[Layout, ...] = (
    STOP,
    TERMINAL,
    STOP_AREA,
    LINE,
    ROUTE,
    ROUTE_SEGMENT,
    DEPARTURE,
    NOTE,
    GEOMETRY,
    EQUIPMENT,
    EXCEPTION_DAYS_CALENDAR,
    EXCEPTION_DAYS,
    REPLACEMENT_DAYS_CALENDAR,
)

BY_TABLE = {layout.table: layout for layout in LAYOUTS}


def layout(table: str) -> Layout:
    return BY_TABLE[table]


def stored_schema(lay: Layout) -> T.StructType:
    """Schema of the stored table: typed fields, a point where it applies, date_imported."""
    fields = list(lay.schema().fields)
    if lay.table == "geometry":
        fields = [f for f in fields if f.name in lay.key] + [T.StructField("geom", LINE_TYPE)]
    elif lay.has_point:
        fields.append(T.StructField("point", POINT_TYPE))
    fields.append(T.StructField("date_imported", T.TimestampType()))
    return T.StructType(fields)
