"""Fields of one whole record of each layout, written out with the values that a reader sees in it."""

from __future__ import annotations

import pytest

from transitlake.functions.reproject import reproject_points
from transitlake.layouts import LAYOUTS, layout
from transitlake.operators.decode import decode_fixed_width

#: A record of each table as an export holds it, and its fields. All names and numbers are made up for the test.
RECORDS = {
    "stop": (
        "11063586              60.3372024.84700Kivin kuusimäki 12 VMotorget 48 SjöuddenRantaranta            "
        "                                                                             H9803                  "
        "                0172000000      3                          A   ",
        {
            "stop_id": "1063586",
            "lat": "60.33720",
            "lon": "24.84700",
            "name_fi": "Kivin kuusimäki 12 V",
            "name_se": "Motorget 48 Sjöudden",
            "address_fi": "Rantaranta",
            "short_id": "H9803",
            "stop_radius": "017",
            "terminal_id": "2000000",
            "poster_count": "3",
            "stop_zone": "A",
            "stop_tariff": None,
        },
    ),
    "terminal": (
        "12000000Metsäkylä 70 terminaali                 Strandbacken 100                                    "
        "  60.34029424.617721",
        {
            "terminal_id": "2000000",
            "name_fi": "Metsäkylä 70 terminaali",
            "name_se": "Strandbacken 100",
            "lat": "60.340294",
            "lon": "24.617721",
        },
    ),
    "stop_area": (
        "1100000Saaripuisto Mäntykuja                   Ekåsen                                               "
        " 60.34524225.255881",
        {
            "stop_area_id": "100000",
            "name_fi": "Saaripuisto Mäntykuja",
            "name_se": "Ekåsen",
            "lat": "60.345242",
            "lon": "25.255881",
        },
    ),
    "line": (
        "11980  Salon rantaranta Mäkila - Vuoritie                          Lövudden 79 - Bergheden          "
        "                           Mäntylahti                                                  Kuusipolku   "
        "                                               2024112020261231",
        {
            "line_id": "1980",
            "name_fi": "Salon rantaranta Mäkila - Vuoritie",
            "name_se": "Lövudden 79 - Bergheden",
            "origin_fi": "Mäntylahti",
            "origin_se": None,
            "destination_fi": "Kuusipolku",
            "date_begin": "20241120",
            "date_end": "20261231",
        },
    ),
    "route": (
        "11980  20231010202402231Vuoritie - Koivutie 117                                     Lundgatan - Moås"
        "en                                          99Vuoritie            Lundgatan           104924326580Ko"
        "ivutie 117        Moåsen              1024142                                              20250609",
        {
            "route_id": "1980",
            "date_begin": "20231010",
            "date_end": "20240223",
            "direction": "1",
            "name_fi": "Vuoritie - Koivutie 117",
            "name_se": "Lundgatan - Moåsen",
            "type": "99",
            "origin_fi": "Vuoritie",
            "origin_se": "Lundgatan",
            "originstop_id": "1049243",
            "route_length": "26580",
            "destination_fi": "Koivutie 117",
            "destination_se": "Moåsen",
            "destinationstop_id": "1024142",
            "date_modified": "20250609",
        },
    ),
    "route_segment": (
        "1102414210241421980  22023101020240223                    0000010000000000000  Vuoritie            L"
        "undgatan           Kaislatie                               220250528",
        {
            "stop_id": "1024142",
            "next_stop_id": "1024142",
            "route_id": "1980",
            "direction": "2",
            "date_begin": "20231010",
            "date_end": "20240223",
            "duration": "000",
            "stop_index": "001",
            "distance_from_previous": "000000",
            "distance_from_start": "000000",
            "destination_fi": "Vuoritie",
            "destination_se": "Lundgatan",
            "via_fi": "Kaislatie",
            "via_se": None,
            "timing_stop_type": "2",
            "date_modified": "20250528",
        },
    ),
    "departure": (
        "110773101980  2Ke013401548020231010202402230     01546N 1220A 01K005977317850030                    "
        "  020250528          ",
        {
            "stop_id": "1077310",
            "route_id": "1980",
            "direction": "2",
            "day_type": "Ke",
            "departure_id": "0134",
            "is_next_day": "0",
            "hours": "15",
            "minutes": "48",
            "is_accessible": "0",
            "date_begin": "20231010",
            "date_end": "20240223",
            "stop_role": "0",
            "arrival_is_next_day": "0",
            "arrival_hours": "15",
            "arrival_minutes": "46",
            "extra_departure": "N",
            "terminal_time": "12",
            "recovery_time": "20",
            "date_modified": "20250528",
            "train_number": None,
        },
    ),
    "note": (
        "11980                  1631L     Huom. hirvilahti mäntykenttä hirvinummi linnakaari 14 kumpukylä lah"
        "tilahti linnan niemiranta 111 mäntyla vuoriaukio salorinne 117 laaksokenttä laakson hakaportti 53 vu"
        "orila kumpuportti metsänummi 16 s2024112120261231",
        {
            "line_id": "1980",
            "note_id": "1631",
            "note_type": "L",
            "date_begin": "20241121",
            "date_end": "20261231",
        },
    ),
    "geometry": (
        "11980  120231010202402231049243P000166795582567480",
        {
            "route_id": "1980",
            "direction": "1",
            "date_begin": "20231010",
            "date_end": "20240223",
            "stop_id": "1049243",
            "node_type": "P",
            "index": "0001",
            "y": "6679558",
            "x": "2567480",
        },
    ),
    "equipment": (
        "1A30000000000004Täyssähkö 0sininen             0017  04Euro VI                       ",
        {
            "class": "A",
            "registry_nr": "3000000",
            "vehicle_id": "00000",
            "age": "04",
            "type": "Täyssähkö",
            "multi_axle": "0",
            "exterior_color": "sininen",
            "operator_id": "0017",
            "emission_class": "04",
            "emission_desc": "Euro VI",
        },
    ),
    "exception_days_calendar": (
        "120250420E1Ke1",
        {
            "date_in_effect": "20250420",
            "exception_day_type": "E1",
            "day_type": "Ke",
            "exclusive": "1",
        },
    ),
    "exception_days": (
        "1E1Juhlapyhä, liikenne kuten sunnuntaina             ",
        {
            "exception_day_type": "E1",
            "description": "Juhlapyhä, liikenne kuten sunnuntaina",
        },
    ),
    "replacement_days_calendar": (
        "120260829Ke02La04302359",
        {
            "date_in_effect": "20260829",
            "replacing_day_type": "Ke",
            "scope": "02",
            "day_type": "La",
            "time_begin": "0430",
            "time_end": "2359",
        },
    ),
}


@pytest.mark.parametrize("table", [lay.table for lay in LAYOUTS])
def test_fields_stand_where_the_format_puts_them(spark, table):
    text, expected = RECORDS[table]
    assert len(text) == layout(table).width
    row = decode_fixed_width(spark.createDataFrame([(text,)], "text string"), layout(table), []).first().asDict()
    assert {name: row[name] for name in expected} == expected


def test_a_known_grid_point_has_its_known_place(spark):
    place = reproject_points(spark.createDataFrame([(2552400, 6673600)], "x int, y int"), "x", "y", "lon", "lat").first()
    assert (round(place.lon, 6), round(place.lat, 6)) == (24.940740, 60.170673)
