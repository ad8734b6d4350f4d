"""Travel cleaning, dimensions and code-file parsing on hand-built inputs.

All codes, places and numbers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from starloom.plans import travel
from starloom.sources import codebooks
from starloom.sources.schemas import AIRPORTS, DEMOGRAPHICS, TEMPERATURE


def _lines(spark, lines):
    return spark.createDataFrame([(i + 1, s) for i, s in enumerate(lines)], "line_no int, line string")


def test_port_codes_doubled_quote_and_repeats(spark):
    lines = ["'POM'='PORTLAND, ME'", "'INT'='INT''L FALLS, MN'   ", "'NYC'='NEW YORK, NY'",
             "'POM'='PORTLAND, MAINE'", "'Xy1'='MIXED CASE'", "not a code line"]
    got = {r.code: (r.ordinal, r.label) for r in
           codebooks.parse_port_codes(_lines(spark, lines)).collect()}
    assert got == {"POM": (1, "PORTLAND, MAINE"), "INT": (2, "INT'L FALLS, MN"),
                   "NYC": (3, "NEW YORK, NY"), "Xy1": (5, "MIXED CASE")}


def test_field_descriptions_skip_multiline(spark):
    lines = ["/* CICID - record number */", "/* I94CIT & I94RES - country - of birth */",
             "/* I94VISA - visa codes:", "   1 = Business", "*/"]
    got = [(r.code, r.description) for r in
           codebooks.parse_field_descriptions(_lines(spark, lines)).orderBy("line_no").collect()]
    assert got == [("CICID", "record number"), ("I94CIT & I94RES", "country - of birth")]


def test_value_formats_blocks(spark):
    lines = ["libname x 'y' ;", "value i94cntyl", "\t101  =  'ONE  '", "   102 = 'TWO' ;",
             "value $i94prtl", "\t'AB '\t=\t'PORT A   '\r", "\t'CD'\t=\t'PORT C'", ";",
             "   103 = 'OUTSIDE'"]
    got = [tuple(r) for r in codebooks.parse_value_formats(_lines(spark, lines))
           .orderBy("ordinal").collect()]
    assert got == [("i94cntyl", 3, "101", "ONE"), ("i94cntyl", 4, "102", "TWO"),
                   ("i94prtl", 6, "AB", "PORT A"), ("i94prtl", 7, "CD", "PORT C")]


def _demographics(spark, rows):
    base = dict(Median_Age="30", Number_of_Veterans=None, Foreign_born=None,
                Average_Household_Size=None)
    return spark.createDataFrame([{**base, **r} for r in rows], DEMOGRAPHICS)


def test_state_totals_count_each_city_once(spark):
    rows = [dict(City="A", State="S", State_Code="SS", Male_Population="100",
                 Female_Population="100", Total_Population="200", Race="Asian", Count="29"),
            dict(City="A", State="S", State_Code="SS", Male_Population="100",
                 Female_Population="100", Total_Population="200", Race="White", Count="150"),
            dict(City="Z", State="Q", State_Code="QQ", Male_Population="0",
                 Female_Population="0", Total_Population="0", Race="White", Count="0")]
    wide = travel.city_demographics_wide(_demographics(spark, rows))
    assert wide.count() == 2
    states = {r.State_code: r for r in travel.dim_state_demographics(wide).collect()}
    a = states["SS"]
    assert a.Total_Population == 200 and a.Asian == 29 and a.Asian_Ratio == 0.15
    assert a.American_Indian_and_Alaska_Native == 0
    assert states["QQ"].White_Ratio is None


def test_airports_filter_and_elevation(spark):
    base = dict(name="n", continent="NA", municipality="m", gps_code=None, iata_code=None,
                local_code="L", coordinates="0, 0")
    rows = [dict(ident="1", type="heliport", elevation_ft="5", iso_country="US", iso_region="US-CA"),
            dict(ident="2", type="small_airport", elevation_ft="5", iso_country="CA",
                 iso_region="CA-ON"),
            dict(ident="3", type="small_airport", elevation_ft="n/a", iso_country="US",
                 iso_region="US-U-A")]
    got = travel.dim_airports(spark.createDataFrame([{**base, **r} for r in rows], AIRPORTS)).collect()
    assert [(r.ident, r.elevation_ft, r.iso_region) for r in got] == [("3", None, "U-")]


def test_clean_temperature_takes_earliest_valid(spark):
    rows = [("1850-01-01", None, "1", "Ada", "United States", "1N", "1W"),
            ("1850-02-01", "NaN", "1", "Ada", "United States", "1N", "1W"),
            ("1850-03-01", "5.0", "1", "Ada", "United States", "1N", "1W"),
            ("1850-04-01", "6.0", "1", "Ada", "United States", "1N", "1W"),
            ("1850-01-01", "9.0", "1", "Ada", "Elsewhere", "1N", "1W")]
    got = travel.clean_temperature(spark.createDataFrame(rows, TEMPERATURE)).collect()
    assert [(r.dt, r.AverageTemperature, r.Country) for r in got] == [
        ("1850-03-01", "5.0", "United States")]


def test_arrival_partitions_pad(spark):
    df = spark.createDataFrame([(dt.date(2016, 4, 1),), (None,)], "arrival_date date")
    got = [tuple(r) for r in travel.arrival_partitions(df).collect()]
    assert got == [(dt.date(2016, 4, 1), "2016", "04", "01"), (None, None, None, None)]
