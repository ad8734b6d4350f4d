"""The travel star: arrivals fact with state, airport and temperature dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import days_to_date, not_sentinel, region_suffix, split_date
from ..operators.dedupe import earliest_per_key
from ..operators.joins import allowlist, join_first_containing, semi_join_all

# The five race groups of the demographics file, as spelled there, with the
# column each becomes in the wide city table and in the state dimension.
RACES = [
    ("American Indian and Alaska Native", "american_indian_and_alaska_native",
     "American_Indian_and_Alaska_Native"),
    ("Asian", "asian", "Asian"),
    ("Black or African-American", "black_or_african_american", "Black_or_African_American"),
    ("Hispanic or Latino", "hispanic_or_latino", "Hispanic_or_Latino"),
    ("White", "white", "White"),
]

CITY_ATTRIBUTES = ["City", "State", "Median_Age", "Male_Population", "Female_Population",
                   "Total_Population", "Number_of_Veterans", "Foreign_born",
                   "Average_Household_Size", "State_Code"]

# Airport sizes that make up the airport dimension.
AIRPORT_TYPES = ["large_airport", "medium_airport", "small_airport"]

ARRIVAL_COLUMNS = ["cic_id", "cod_port", "cod_state", "visapost", "matflag", "dtaddto",
                   "gender", "airline", "admnum", "fltno", "visatype", "cod_visa", "cod_mode",
                   "cod_country_origin", "cod_country_cit", "year", "month", "birth_year", "age",
                   "counter", "arrival_date", "departure_date"]
PARTITION_COLUMNS = ["arrival_year", "arrival_month", "arrival_day"]

TEMPERATURE_COLUMNS = ["dt", "AverageTemperature", "AverageTemperatureUncertainty", "City",
                       "Country", "Latitude", "Longitude"]


def _int(c: str) -> Column:
    """Text or double to an integer, truncating; bad or NULL input gives NULL."""
    return F.col(c).try_cast(T.IntegerType())


def city_demographics_wide(raw: DataFrame) -> DataFrame:
    """One row per city with a count column per race (0 when absent).

    The race values are given, so the pivot needs no extra pass to discover
    them and the output schema is fixed.
    """
    wide = (raw.withColumn("_count", _int("Count"))
            .groupBy(*CITY_ATTRIBUTES)
            .pivot("Race", [race for race, _, _ in RACES])
            .agg(F.sum("_count")))
    return wide.select(*CITY_ATTRIBUTES, *[
        F.coalesce(F.col(f"`{race}`"), F.lit(0)).cast(T.IntegerType()).alias(name)
        for race, name, _ in RACES])


def _share(part: str, total: str) -> Column:
    """part / total rounded half-up to two places, exactly (decimal arithmetic)."""
    ratio = F.try_divide(F.col(part).cast(T.DecimalType(20, 0)),
                         F.nullif(F.col(total), F.lit(0)).cast(T.DecimalType(20, 0)))
    return F.round(ratio, 2).cast(T.DoubleType())


def dim_state_demographics(wide: DataFrame) -> DataFrame:
    """Population totals and two-place shares per state code and state name.

    Built from one row per city, so a city's population counts once and not
    once per race row.
    """
    race_names = {wide_name: state_name for _, wide_name, state_name in RACES}
    totals = wide.groupBy(F.col("State_Code").alias("State_code"), "State").agg(
        F.sum(_int("Total_Population")).alias("Total_Population"),
        F.sum(_int("Male_Population")).alias("Male_Population"),
        F.sum(_int("Female_Population")).alias("Female_Population"),
        *[F.sum(name).alias(out) for name, out in race_names.items()])
    parts = ["Male_Population", "Female_Population", *race_names.values()]
    return totals.select(
        "State_code", "State",
        *[F.col(c).cast(T.LongType()).alias(c)
          for c in ["Total_Population", "Male_Population", "Female_Population",
                    *race_names.values()]],
        *[_share(p, "Total_Population").alias(f"{p}_Ratio") for p in parts])


def dim_airports(raw: DataFrame) -> DataFrame:
    """US airports of the three sizes, with a two-letter region and float elevation."""
    return (raw.where((F.col("iso_country") == "US") & F.col("type").isin(AIRPORT_TYPES))
            .select("ident", "type", "name",
                    F.col("elevation_ft").try_cast(T.FloatType()).alias("elevation_ft"),
                    "continent", "iso_country",
                    region_suffix("iso_region").alias("iso_region"),
                    "municipality", "gps_code", "iata_code", "local_code", "coordinates"))


def clean_arrivals(raw: DataFrame, port_codes: DataFrame) -> DataFrame:
    """Arrivals at listed ports, renamed, cast to integers and dated.

    The port list is lookup data of fixed size; the semi-join against its
    distinct codes lets adaptive execution broadcast it, and nothing is
    collected to the Spark driver.
    """
    listed = allowlist(raw, "i94port", port_codes)
    return listed.select(
        F.col("cicid").try_cast(T.LongType()).alias("cic_id"),
        F.col("i94port").alias("cod_port"),
        F.col("i94addr").alias("cod_state"),
        "visapost", "matflag", "dtaddto", "gender", "airline", "admnum", "fltno", "visatype",
        _int("i94visa").alias("cod_visa"),
        _int("i94mode").alias("cod_mode"),
        _int("i94res").alias("cod_country_origin"),
        _int("i94cit").alias("cod_country_cit"),
        _int("i94yr").alias("year"),
        _int("i94mon").alias("month"),
        _int("biryear").alias("birth_year"),
        _int("i94bir").alias("age"),
        _int("count").alias("counter"),
        days_to_date("arrdate").alias("arrival_date"),
        days_to_date("depdate").alias("departure_date"))


def arrival_partitions(arrivals: DataFrame) -> DataFrame:
    """Adds zero-padded ``arrival_year``, ``arrival_month``, ``arrival_day`` text."""
    return split_date(arrivals, "arrival_date", "arrival")


def clean_temperature(raw: DataFrame) -> DataFrame:
    """US readings with a value, one per city: the earliest, nothing averaged.

    Ties on the date go to the smallest remaining text fields, so the choice
    does not depend on input order.
    """
    valid = raw.where((F.col("Country") == "United States")
                      & not_sentinel("AverageTemperature", "NaN"))
    earliest = earliest_per_key(
        valid, ["City", "Country"],
        ["dt", "AverageTemperature", "AverageTemperatureUncertainty", "Latitude", "Longitude"],
        ["dt", "AverageTemperature", "AverageTemperatureUncertainty", "Latitude", "Longitude"])
    return earliest.select(*TEMPERATURE_COLUMNS)


def dim_temperature(cleaned: DataFrame, port_codes: DataFrame) -> DataFrame:
    """Each city's reading with the first port whose label contains the city.

    Cities without such a port are dropped; several cities may share a port.
    """
    return join_first_containing(cleaned, "City", port_codes, "cod_port", how="inner").select(
        *TEMPERATURE_COLUMNS, "cod_port")


def fact_arrivals(partitioned: DataFrame, states: DataFrame, airports: DataFrame,
                  temperature: DataFrame) -> DataFrame:
    """Arrivals whose state and port exist in all three dimensions.

    Only distinct dimension keys take part, so a repeated key never
    multiplies an arrival and NULL never matches.  No row cap.
    """
    return semi_join_all(partitioned, [
        (states, "cod_state", "State_code"),
        (airports, "cod_port", "local_code"),
        (temperature, "cod_port", "cod_port"),
    ])


def admission_overstays(arrivals: DataFrame) -> DataFrame:
    """Travellers who left after their last day of admission, per country of citizenship.

    ``dtaddto`` names that day as mmddyyyy; arrivals without a real date there
    are left out.
    """
    until = F.when(F.col("dtaddto").rlike(r"\A[0-9]{8}\z"),
                   F.try_to_timestamp("dtaddto", F.lit("MMddyyyy"))).cast("date")
    over = F.col("departure_date") > F.col("_until")
    return (arrivals.select("cod_country_cit", "departure_date", until.alias("_until"))
            .where(F.col("_until").isNotNull()).groupBy("cod_country_cit").agg(
        F.count(F.lit(1)).alias("admitted"),
        F.count_if(over).alias("overstays"),
        F.count_if(F.col("departure_date").isNull()).alias("no_departure"),
        F.max(F.when(over, F.date_diff("departure_date", "_until"))).alias("max_days_over")))


def arrivals_by_airport(fact: DataFrame, airports: DataFrame) -> DataFrame:
    """Arrivals beside every airport that carries the port's code.

    Airports that share a code each show all of its arrivals.
    """
    per_port = fact.groupBy("cod_port").agg(F.count(F.lit(1)).alias("arrivals"))
    return airports.join(per_port, F.col("local_code") == F.col("cod_port")).select(
        "ident", "name", "type", "municipality", "elevation_ft", "cod_port", "arrivals")


def decode_labels(arrivals: DataFrame, formats: DataFrame, visa_labels: dict[int, str],
                  other_state: str = "99") -> DataFrame:
    """Adds country, port, mode, state and visa labels to arrivals.

    ``formats`` are the rows of the label file's value blocks; a code listed
    twice in one block keeps its later label.  The lookups are bounded by
    the label file, not by the arrivals, so each is broadcast.  A missing or
    unlisted state takes the label of the ``other_state`` code.
    """
    lookup = formats.groupBy("format", "code").agg(F.max_by("label", "ordinal").alias("label"))

    def attach(df: DataFrame, fmt: str, key: Column, out: str) -> DataFrame:
        table = F.broadcast(lookup.where(F.col("format") == fmt)
                            .select(F.col("code").alias(f"_{out}_code"),
                                    F.col("label").alias(out)))
        return df.join(table, key == F.col(f"_{out}_code"), "left").drop(f"_{out}_code")

    out = arrivals.select("cic_id", "cod_port", "cod_state", "cod_country_origin",
                          "cod_country_cit", "cod_mode", "cod_visa")
    out = attach(out, "i94cntyl", F.col("cod_country_origin").cast("string"), "origin_country")
    out = attach(out, "i94cntyl", F.col("cod_country_cit").cast("string"), "citizen_country")
    out = attach(out, "i94prtl", F.col("cod_port"), "port_label")
    out = attach(out, "i94model", F.col("cod_mode").cast("string"), "mode_label")
    out = attach(out, "i94addrl", F.col("cod_state"), "_state_listed")
    out = attach(out, "i94addrl",
                 F.when(F.col("_state_listed").isNull(), F.lit(other_state)), "_state_other")
    visa = F.create_map(*[x for k, v in sorted(visa_labels.items()) for x in (F.lit(k), F.lit(v))])
    return out.select(
        "cic_id", "cod_port", "cod_state", "origin_country", "citizen_country", "port_label",
        "mode_label", F.coalesce("_state_listed", "_state_other").alias("state_label"),
        F.try_element_at(visa, F.col("cod_visa")).alias("visa_label"))
