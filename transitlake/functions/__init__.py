"""Column expressions shared by the jobs.

Everything here builds native Spark expressions, so it runs inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters trimmed from both ends of a field and counted as blank:
#: space, tab, LF, VT, FF, CR and no-break space.
WHITESPACE = " \t\n\u000b\f\r "
BLANK_PATTERN = "^[ \\t\\n\\x0B\\f\\r\\u00A0]*\\z"

#: Leading integer: optional sign, then digits ('12ab' reads 12, '1.9' reads 1).
INT_PREFIX = "^[+-]?[0-9]+"
#: Leading decimal number with an optional fraction ('60,1' reads 60, '6e1' reads 6).
DECIMAL_PREFIX = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)"

#: Transport mode by route type code; any other code, or none, is BUS.
MODE_BY_TYPE = {
    "02": "TRAM",
    "06": "SUBWAY",
    "07": "FERRY",
    "12": "RAIL",
    "13": "RAIL",
    "40": "L_RAIL",
}
DEFAULT_MODE = "BUS"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_one_cr(text: str | Column) -> Column:
    """Remove a single CR at the end of the text, if present."""
    t = col(text)
    return F.when(t.endswith("\r"), t.substr(F.lit(1), F.length(t) - 1)).otherwise(t)


def decode_latin1(binary: str | Column) -> Column:
    """Decode ISO-8859-1 bytes (one character per byte) and drop one trailing CR."""
    return strip_one_cr(F.decode(col(binary), "ISO-8859-1"))


def is_blank(text: str | Column) -> Column:
    """True for empty and whitespace-only text."""
    return col(text).rlike(BLANK_PATTERN)


def trim_field(text: str | Column) -> Column:
    """Trim the whitespace set at both ends; a blank result is null."""
    return F.nullif(F.btrim(col(text), F.lit(WHITESPACE)), F.lit(""))


def int_prefix(text: str | Column) -> Column:
    """Integer read from the leading sign and digits; null when there are none or it overflows."""
    digits = F.regexp_extract(col(text), INT_PREFIX, 0)
    return F.when(digits != "", digits.try_cast("int"))


def decimal_prefix(text: str | Column, precision: int = 9, scale: int = 6) -> Column:
    """Decimal read from the leading number, rounded to ``scale`` places."""
    number = F.regexp_extract(col(text), DECIMAL_PREFIX, 0)
    return F.when(number != "", number.try_cast(f"decimal({precision},{scale})"))


def date8(text: str | Column) -> Column:
    """Date from exactly eight characters yyyyMMdd naming a real day, else null."""
    t = col(text)
    return F.when(F.length(t) == 8, F.try_to_date(t, "yyyyMMdd"))


def flag(text: str | Column) -> Column:
    """'1' is true, '0' false, anything else null."""
    t = col(text)
    return F.when(t == "1", F.lit(True)).when(t == "0", F.lit(False))


def route_mode(type_code: str | Column) -> Column:
    """Transport mode of a route type code; unknown and null codes are BUS."""
    t = col(type_code)
    expr = None
    for code, mode in MODE_BY_TYPE.items():
        expr = (F.when(t == code, mode)) if expr is None else expr.when(t == code, mode)
    return expr.otherwise(DEFAULT_MODE)


def point(lon: str | Column, lat: str | Column) -> Column:
    """WGS84 point as (lon, lat) doubles; null unless both are present."""
    lo, la = col(lon).cast("double"), col(lat).cast("double")
    return F.when(lo.isNotNull() & la.isNotNull(), F.struct(lo.alias("lon"), la.alias("lat")))


def point_wkt(p: str | Column) -> Column:
    """'POINT(lon lat)' with six decimals, null for a null point."""
    pc = col(p)
    return F.when(
        pc.isNotNull(),
        F.format_string("POINT(%.6f %.6f)", pc["lon"], pc["lat"]),
    )
