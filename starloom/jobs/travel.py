"""Travel star jobs over a folder of raw tables.

Inputs: ``arrivals``, ``port_code_lines``, ``label_file_lines``,
``city_demographics``, ``airports`` and ``temperature_readings``.  Each job
takes ``(spark, tables_dir)``; the SQL constants state the same results in
DuckDB SQL over the raw tables for the test-suite.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import quality
from ..operators.joins import orphan_codes
from ..operators.sketches import approx_distinct
from ..operators.sinks import read_back, write_overwrite
from ..plans import travel
from ..session import checkpoint_root, scratch_path
from ..sources import codebooks
from ..sources.tables import Tables


def _q(pattern: str) -> str:
    """A regular expression as a SQL string literal body."""
    return pattern.replace("'", "''")


PORT_CODES_SQL = f"""
SELECT CAST(min(line_no) AS INTEGER) AS ordinal, code, arg_max(label, line_no) AS label
FROM (SELECT line_no,
             regexp_extract(line, '{_q(codebooks.PORT_LINE)}', 1) AS code,
             replace(regexp_extract(line, '{_q(codebooks.PORT_LINE)}', 2), '''''', '''') AS label
      FROM port_code_lines WHERE regexp_matches(line, '{_q(codebooks.PORT_LINE)}'))
GROUP BY code"""

FIELD_DESCRIPTIONS_SQL = f"""
SELECT CAST(line_no AS INTEGER) AS line_no,
       trim(regexp_extract(l, '{_q(codebooks.FIELD_COMMENT)}', 1)) AS code,
       trim(regexp_extract(l, '{_q(codebooks.FIELD_COMMENT)}', 2)) AS description
FROM (SELECT line_no, replace(line, chr(13), '') AS l FROM label_file_lines)
WHERE regexp_matches(l, '{_q(codebooks.FIELD_COMMENT)}')"""

VALUE_FORMATS_SQL = f"""
WITH clean AS (SELECT line_no, replace(line, chr(13), '') AS l FROM label_file_lines),
starts AS (SELECT line_no AS s, regexp_extract(l, '{_q(codebooks.VALUE_BLOCK)}', 1) AS fmt
           FROM clean WHERE regexp_matches(l, '{_q(codebooks.VALUE_BLOCK)}')),
ends AS (SELECT line_no AS e FROM clean
         WHERE contains(regexp_replace(l, '{_q(codebooks.QUOTED_TEXT)}', '', 'g'), ';')),
blocks AS (SELECT s, fmt, (SELECT min(e) FROM ends WHERE e >= s) AS e FROM starts),
entries AS (
  SELECT line_no,
         trim(coalesce(nullif(regexp_extract(l, '{_q(codebooks.VALUE_ENTRY)}', 1), ''),
                       regexp_extract(l, '{_q(codebooks.VALUE_ENTRY)}', 2)), ' ' || chr(9)) AS code,
         rtrim(regexp_extract(l, '{_q(codebooks.VALUE_ENTRY)}', 3)) AS label
  FROM clean WHERE regexp_matches(l, '{_q(codebooks.VALUE_ENTRY)}'))
SELECT b.fmt AS format, CAST(x.line_no AS INTEGER) AS ordinal, x.code, x.label
FROM entries x JOIN blocks b ON x.line_no >= b.s AND (b.e IS NULL OR x.line_no <= b.e)"""

CITY_WIDE_SQL = """
SELECT City, State, Median_Age, Male_Population, Female_Population, Total_Population,
       Number_of_Veterans, Foreign_born, Average_Household_Size, State_Code,
  CAST(coalesce(sum(CASE WHEN Race = 'American Indian and Alaska Native'
                    THEN TRY_CAST(Count AS INTEGER) END), 0) AS INTEGER)
    AS american_indian_and_alaska_native,
  CAST(coalesce(sum(CASE WHEN Race = 'Asian' THEN TRY_CAST(Count AS INTEGER) END), 0) AS INTEGER)
    AS asian,
  CAST(coalesce(sum(CASE WHEN Race = 'Black or African-American'
                    THEN TRY_CAST(Count AS INTEGER) END), 0) AS INTEGER) AS black_or_african_american,
  CAST(coalesce(sum(CASE WHEN Race = 'Hispanic or Latino'
                    THEN TRY_CAST(Count AS INTEGER) END), 0) AS INTEGER) AS hispanic_or_latino,
  CAST(coalesce(sum(CASE WHEN Race = 'White' THEN TRY_CAST(Count AS INTEGER) END), 0) AS INTEGER)
    AS white
FROM city_demographics
GROUP BY City, State, Median_Age, Male_Population, Female_Population, Total_Population,
         Number_of_Veterans, Foreign_born, Average_Household_Size, State_Code"""


def _ratio_sql(part: str) -> str:
    # Exact half-up rounding of part/total to two places in integer arithmetic.
    return (f"CASE WHEN Total_Population IS NULL OR Total_Population = 0 OR {part} IS NULL "
            f"THEN NULL ELSE CAST((200 * {part} + Total_Population) // (2 * Total_Population) "
            f"AS DOUBLE) / 100 END AS {part}_Ratio")


STATE_DEMOGRAPHICS_SQL = f"""
WITH wide AS ({CITY_WIDE_SQL}),
totals AS (
  SELECT State_Code AS State_code, State,
         CAST(sum(TRY_CAST(Total_Population AS INTEGER)) AS BIGINT) AS Total_Population,
         CAST(sum(TRY_CAST(Male_Population AS INTEGER)) AS BIGINT) AS Male_Population,
         CAST(sum(TRY_CAST(Female_Population AS INTEGER)) AS BIGINT) AS Female_Population,
         CAST(sum(american_indian_and_alaska_native) AS BIGINT) AS American_Indian_and_Alaska_Native,
         CAST(sum(asian) AS BIGINT) AS Asian,
         CAST(sum(black_or_african_american) AS BIGINT) AS Black_or_African_American,
         CAST(sum(hispanic_or_latino) AS BIGINT) AS Hispanic_or_Latino,
         CAST(sum(white) AS BIGINT) AS White
  FROM wide GROUP BY State_Code, State)
SELECT *, {_ratio_sql('Male_Population')}, {_ratio_sql('Female_Population')},
       {_ratio_sql('American_Indian_and_Alaska_Native')}, {_ratio_sql('Asian')},
       {_ratio_sql('Black_or_African_American')}, {_ratio_sql('Hispanic_or_Latino')},
       {_ratio_sql('White')}
FROM totals"""

AIRPORTS_SQL = """
SELECT ident, type, name, TRY_CAST(elevation_ft AS FLOAT) AS elevation_ft, continent,
       iso_country, substring(iso_region, 4, 2) AS iso_region, municipality, gps_code,
       iata_code, local_code, coordinates
FROM airports
WHERE iso_country = 'US' AND type IN ('large_airport', 'medium_airport', 'small_airport')"""

CLEAN_ARRIVALS_SQL = f"""
SELECT TRY_CAST(trunc(cicid) AS BIGINT) AS cic_id, i94port AS cod_port, i94addr AS cod_state,
       visapost, matflag, dtaddto, gender, airline, admnum, fltno, visatype,
       TRY_CAST(trunc(i94visa) AS INTEGER) AS cod_visa,
       TRY_CAST(trunc(i94mode) AS INTEGER) AS cod_mode,
       TRY_CAST(trunc(i94res) AS INTEGER) AS cod_country_origin,
       TRY_CAST(trunc(i94cit) AS INTEGER) AS cod_country_cit,
       TRY_CAST(trunc(i94yr) AS INTEGER) AS year,
       TRY_CAST(trunc(i94mon) AS INTEGER) AS month,
       TRY_CAST(trunc(biryear) AS INTEGER) AS birth_year,
       TRY_CAST(trunc(i94bir) AS INTEGER) AS age,
       TRY_CAST(trunc(count) AS INTEGER) AS counter,
       CAST(DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) AS DATE) AS arrival_date,
       CAST(DATE '1960-01-01' + TRY_CAST(trunc(depdate) AS INTEGER) AS DATE) AS departure_date
FROM arrivals WHERE i94port IN (SELECT code FROM ({PORT_CODES_SQL}))"""

ARRIVAL_PARTITIONS_SQL = f"""
SELECT *, strftime(arrival_date, '%Y') AS arrival_year, strftime(arrival_date, '%m') AS arrival_month,
       strftime(arrival_date, '%d') AS arrival_day
FROM ({CLEAN_ARRIVALS_SQL})"""

CLEAN_TEMPERATURE_SQL = """
SELECT dt, AverageTemperature, AverageTemperatureUncertainty, City, Country, Latitude, Longitude
FROM (SELECT *, row_number() OVER (PARTITION BY City, Country ORDER BY dt, AverageTemperature,
             AverageTemperatureUncertainty, Latitude, Longitude) AS rn
      FROM temperature_readings
      WHERE Country = 'United States' AND AverageTemperature IS NOT NULL
        AND AverageTemperature <> 'NaN')
WHERE rn = 1"""

DIM_TEMPERATURE_SQL = f"""
WITH t AS ({CLEAN_TEMPERATURE_SQL}), codes AS ({PORT_CODES_SQL})
SELECT t.*, arg_min(c.code, c.ordinal) AS cod_port
FROM t JOIN codes c ON contains(lower(c.label), lower(t.City))
GROUP BY ALL"""

FACT_ARRIVALS_SQL = f"""
WITH a AS ({ARRIVAL_PARTITIONS_SQL}),
s AS ({STATE_DEMOGRAPHICS_SQL}),
ap AS ({AIRPORTS_SQL}),
t AS ({DIM_TEMPERATURE_SQL})
SELECT * FROM a
WHERE cod_state IN (SELECT State_code FROM s)
  AND cod_port IN (SELECT local_code FROM ap)
  AND cod_port IN (SELECT cod_port FROM t)"""

ARRIVALS_BY_STATE_MONTH_SQL = f"""
SELECT cod_state, arrival_year, arrival_month, count(*) AS arrivals,
       CAST(sum(counter) AS BIGINT) AS travellers
FROM ({FACT_ARRIVALS_SQL}) GROUP BY ALL"""

ARRIVALS_BY_PORT_TEMPERATURE_SQL = f"""
WITH f AS ({FACT_ARRIVALS_SQL}), t AS ({DIM_TEMPERATURE_SQL}),
n AS (SELECT cod_port, count(*) AS c FROM f GROUP BY cod_port)
SELECT t.cod_port, t.City, coalesce(n.c, 0) AS arrivals,
       TRY_CAST(t.AverageTemperature AS DOUBLE) AS avg_temperature
FROM t LEFT JOIN n ON n.cod_port = t.cod_port"""

ARRIVALS_BY_STATE_DEMOGRAPHICS_SQL = f"""
WITH f AS ({FACT_ARRIVALS_SQL}), s AS ({STATE_DEMOGRAPHICS_SQL}),
pop AS (SELECT State_code, CAST(sum(Total_Population) AS BIGINT) AS total_population
        FROM s GROUP BY State_code),
n AS (SELECT cod_state, count(*) AS c FROM f GROUP BY cod_state)
SELECT p.State_code, coalesce(n.c, 0) AS arrivals, p.total_population,
       CASE WHEN p.total_population IS NULL OR p.total_population = 0 THEN NULL
            ELSE 1000.0 * coalesce(n.c, 0) / p.total_population END AS per_thousand
FROM pop p LEFT JOIN n ON n.cod_state = p.State_code"""

VISA_MODE_MIX_SQL = f"""
SELECT cod_visa, cod_mode, count(*) AS arrivals,
       count(*) / sum(count(*)) OVER (PARTITION BY cod_visa) AS share
FROM ({CLEAN_ARRIVALS_SQL}) GROUP BY cod_visa, cod_mode"""

LENGTH_OF_STAY_SQL = f"""
SELECT cod_country_cit, count(*) AS stays, avg(stay) AS avg_stay_days,
       CAST(max(stay) AS INTEGER) AS max_stay_days
FROM (SELECT cod_country_cit, departure_date - arrival_date AS stay
      FROM ({CLEAN_ARRIVALS_SQL})
      WHERE arrival_date IS NOT NULL AND departure_date IS NOT NULL
        AND departure_date >= arrival_date)
GROUP BY cod_country_cit"""

ORPHAN_KEYS_SQL = f"""
WITH c AS ({CLEAN_ARRIVALS_SQL}), s AS ({STATE_DEMOGRAPHICS_SQL}), ap AS ({AIRPORTS_SQL}),
t AS ({DIM_TEMPERATURE_SQL})
SELECT 'state' AS check_name, cod_state AS code, count(*) AS arrivals FROM c
WHERE cod_state IS NULL OR cod_state NOT IN (SELECT State_code FROM s WHERE State_code IS NOT NULL)
GROUP BY cod_state
UNION ALL
SELECT 'airport', cod_port, count(*) FROM c
WHERE cod_port IS NULL OR cod_port NOT IN (SELECT local_code FROM ap WHERE local_code IS NOT NULL)
GROUP BY cod_port
UNION ALL
SELECT 'temperature', cod_port, count(*) FROM c
WHERE cod_port IS NULL OR cod_port NOT IN (SELECT cod_port FROM t WHERE cod_port IS NOT NULL)
GROUP BY cod_port"""


def _orphan_count_sql(stage: str, rel: str, fk: str, check: str, dim: str, pk: str) -> str:
    return (f"SELECT '{stage}' AS stage, '{check}' AS check_name, count(*) AS orphans, "
            f"count(*) = 0 AS passed FROM (SELECT DISTINCT {fk} FROM {rel} WHERE {fk} IS NULL OR "
            f"{fk} NOT IN (SELECT {pk} FROM {dim} WHERE {pk} IS NOT NULL))")


FACT_REFERENCE_CHECK_SQL = f"""
WITH a AS ({ARRIVAL_PARTITIONS_SQL}), f AS ({FACT_ARRIVALS_SQL}), s AS ({STATE_DEMOGRAPHICS_SQL}),
ap AS ({AIRPORTS_SQL}), t AS ({DIM_TEMPERATURE_SQL})
""" + "\nUNION ALL\n".join(
    _orphan_count_sql(stage, rel, fk, check, dim, pk)
    for stage, rel in [("before", "a"), ("after", "f")]
    for check, fk, dim, pk in [("state", "cod_state", "s", "State_code"),
                               ("airport", "cod_port", "ap", "local_code"),
                               ("temperature", "cod_port", "t", "cod_port")])

ADMISSION_OVERSTAYS_SQL = f"""
WITH a AS (SELECT cod_country_cit, departure_date, CAST(CASE WHEN regexp_full_match(dtaddto, '[0-9]{{8}}')
                  THEN try_strptime(dtaddto, '%m%d%Y') END AS DATE) AS until
           FROM ({CLEAN_ARRIVALS_SQL}))
SELECT cod_country_cit, count(*) AS admitted,
       count(*) FILTER (WHERE departure_date > until) AS overstays,
       count(*) FILTER (WHERE departure_date IS NULL) AS no_departure,
       CAST(max(departure_date - until) FILTER (WHERE departure_date > until) AS INTEGER)
           AS max_days_over
FROM a WHERE until IS NOT NULL GROUP BY 1"""

ARRIVALS_BY_AIRPORT_SQL = f"""
SELECT ident, name, type, municipality, elevation_ft, cod_port, arrivals
FROM ({AIRPORTS_SQL}) JOIN (SELECT cod_port, count(*) AS arrivals FROM ({FACT_ARRIVALS_SQL})
                            GROUP BY 1) ON local_code = cod_port"""

_DECODE_JOIN = """
LEFT JOIN (SELECT code, arg_max(label, ordinal) AS label FROM v WHERE format = '{fmt}'
           GROUP BY code) {alias} ON {alias}.code = {expr}"""

DECODE_ARRIVAL_LABELS_SQL = f"""
WITH c AS ({CLEAN_ARRIVALS_SQL}), v AS ({VALUE_FORMATS_SQL}),
other AS (SELECT arg_max(label, ordinal) AS label FROM v WHERE format = 'i94addrl' AND code = '99')
SELECT c.cic_id, c.cod_port, c.cod_state, o.label AS origin_country,
       ci.label AS citizen_country, p.label AS port_label, m.label AS mode_label,
       coalesce(s.label, (SELECT label FROM other)) AS state_label,
       CASE c.cod_visa WHEN 1 THEN 'Business' WHEN 2 THEN 'Pleasure' WHEN 3 THEN 'Student' END
         AS visa_label
FROM c""" + "".join(_DECODE_JOIN.format(fmt=fmt, alias=alias, expr=expr) for fmt, alias, expr in [
    ("i94cntyl", "o", "CAST(c.cod_country_origin AS VARCHAR)"),
    ("i94cntyl", "ci", "CAST(c.cod_country_cit AS VARCHAR)"),
    ("i94prtl", "p", "c.cod_port"),
    ("i94model", "m", "CAST(c.cod_mode AS VARCHAR)"),
    ("i94addrl", "s", "c.cod_state")])

# Visa groups are listed in a comment of the label file rather than in a
# value block, so their labels are given here: code -> label.
VISA_LABELS = {1: "Business", 2: "Pleasure", 3: "Student"}


# --- building blocks ------------------------------------------------------

def port_codes(t: Tables) -> DataFrame:
    return codebooks.parse_port_codes(t.port_code_lines)


def clean(t: Tables) -> DataFrame:
    return travel.clean_arrivals(t.arrivals, port_codes(t))


def state_dim(t: Tables) -> DataFrame:
    return travel.dim_state_demographics(travel.city_demographics_wide(t.city_demographics))


def temperature_dim(t: Tables) -> DataFrame:
    return travel.dim_temperature(travel.clean_temperature(t.temperature_readings), port_codes(t))


def unwritten_fact(t: Tables) -> DataFrame:
    return travel.fact_arrivals(travel.arrival_partitions(clean(t)), state_dim(t),
                                travel.dim_airports(t.airports), temperature_dim(t))


PARTITIONED_ARRIVALS = T.StructType([
    T.StructField("cic_id", T.LongType()), T.StructField("cod_port", T.StringType()),
    T.StructField("cod_state", T.StringType()), T.StructField("visapost", T.StringType()),
    T.StructField("matflag", T.StringType()), T.StructField("dtaddto", T.StringType()),
    T.StructField("gender", T.StringType()), T.StructField("airline", T.StringType()),
    T.StructField("admnum", T.DoubleType()), T.StructField("fltno", T.StringType()),
    T.StructField("visatype", T.StringType()), T.StructField("cod_visa", T.IntegerType()),
    T.StructField("cod_mode", T.IntegerType()),
    T.StructField("cod_country_origin", T.IntegerType()),
    T.StructField("cod_country_cit", T.IntegerType()), T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()), T.StructField("birth_year", T.IntegerType()),
    T.StructField("age", T.IntegerType()), T.StructField("counter", T.IntegerType()),
    T.StructField("arrival_date", T.DateType()), T.StructField("departure_date", T.DateType()),
    T.StructField("arrival_year", T.StringType()), T.StructField("arrival_month", T.StringType()),
    T.StructField("arrival_day", T.StringType()),
])


@dataclass
class TravelStar:
    """Paths of a written travel star."""

    fact_arrivals: str
    dim_state_demographics: str
    dim_airports: str
    dim_temperature: str

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        return {
            "fact_arrivals": read_back(spark, self.fact_arrivals, PARTITIONED_ARRIVALS),
            "dim_state_demographics": read_back(spark, self.dim_state_demographics),
            "dim_airports": read_back(spark, self.dim_airports),
            "dim_temperature": read_back(spark, self.dim_temperature),
        }


def write_travel_dimensions(t: Tables, out_dir: str) -> TravelStar:
    """Writes the three dimensions of a star whose fact may follow."""
    star = TravelStar(f"{out_dir}/fact_arrivals", f"{out_dir}/dim_state_demographics",
                      f"{out_dir}/dim_airports", f"{out_dir}/dim_temperature")
    write_overwrite(state_dim(t), star.dim_state_demographics)
    write_overwrite(travel.dim_airports(t.airports), star.dim_airports)
    write_overwrite(temperature_dim(t), star.dim_temperature)
    return star


def write_travel_star(t: Tables, out_dir: str) -> TravelStar:
    """Builds the three dimensions and the fact and writes them under ``out_dir``.

    The dimensions are written first and the fact is filtered against the
    written dimensions, so each dimension is computed once.
    """
    spark = t.spark
    star = write_travel_dimensions(t, out_dir)
    fact = travel.fact_arrivals(travel.arrival_partitions(clean(t)),
                                read_back(spark, star.dim_state_demographics),
                                read_back(spark, star.dim_airports),
                                read_back(spark, star.dim_temperature))
    write_overwrite(fact, star.fact_arrivals, travel.PARTITION_COLUMNS)
    return star


# --- jobs -------------------------------------------------------------------

def parse_port_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The port code list as an ordered code-to-label lookup."""
    return port_codes(Tables(spark, tables_dir))


def parse_field_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field names and descriptions from the label file's one-line comments."""
    return codebooks.parse_field_descriptions(Tables(spark, tables_dir).label_file_lines)


def parse_value_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup rows of the label file's value blocks."""
    return codebooks.parse_value_formats(Tables(spark, tables_dir).label_file_lines)


def city_demographics_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City demographics with one column per race."""
    return travel.city_demographics_wide(Tables(spark, tables_dir).city_demographics)


def dim_state_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State population totals and shares."""
    return state_dim(Tables(spark, tables_dir))


def dim_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """US airport dimension."""
    return travel.dim_airports(Tables(spark, tables_dir).airports)


def clean_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals at listed ports, typed and dated."""
    return clean(Tables(spark, tables_dir))


def arrival_partitions(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       day: dt.date | None = None) -> DataFrame:
    """Cleaned arrivals written partitioned by arrival day, read back.

    With ``day``, only that day's partition is replaced.
    """
    t = Tables(spark, tables_dir)
    path = out_dir or scratch_path(spark, "arrival_partitions")
    rows = travel.arrival_partitions(clean(t))
    if day is None:
        write_overwrite(rows, path, travel.PARTITION_COLUMNS)
    else:
        parts = zip(travel.PARTITION_COLUMNS, day.isoformat().split("-"))
        write_overwrite(rows.where(F.col("arrival_date") == F.lit(day)).drop(*travel.PARTITION_COLUMNS),
                        "/".join([path.rstrip("/"), *(f"{c}={v}" for c, v in parts)]))
    return read_back(spark, path, PARTITIONED_ARRIVALS)


def clean_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest valid US reading per city."""
    return travel.clean_temperature(Tables(spark, tables_dir).temperature_readings)


def dim_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """US city readings with the first port whose label contains the city."""
    return temperature_dim(Tables(spark, tables_dir))


def fact_arrivals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The arrival fact, written partitioned by day and read back."""
    star = write_travel_star(Tables(spark, tables_dir),
                             out_dir or scratch_path(spark, "travel_star"))
    return star.tables(spark)["fact_arrivals"]


def arrivals_by_state_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals and travellers per destination state and month."""
    fact = unwritten_fact(Tables(spark, tables_dir))
    return fact.groupBy("cod_state", "arrival_year", "arrival_month").agg(
        F.count(F.lit(1)).alias("arrivals"), F.sum("counter").cast("bigint").alias("travellers"))


def arrivals_by_port_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals per port beside the temperature reading of each city using it."""
    t = Tables(spark, tables_dir)
    temp = temperature_dim(t)
    per_port = unwritten_fact(t).groupBy("cod_port").agg(F.count(F.lit(1)).alias("arrivals"))
    return (temp.join(per_port, "cod_port", "left")
            .select("cod_port", "City", F.coalesce("arrivals", F.lit(0)).alias("arrivals"),
                    F.col("AverageTemperature").try_cast("double").alias("avg_temperature")))


def arrivals_by_state_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals per state relative to its population."""
    t = Tables(spark, tables_dir)
    pop = state_dim(t).groupBy("State_code").agg(
        F.sum("Total_Population").cast("bigint").alias("total_population"))
    per_state = unwritten_fact(t).groupBy(F.col("cod_state").alias("State_code")).agg(
        F.count(F.lit(1)).alias("arrivals"))
    joined = pop.join(per_state, "State_code", "left").withColumn(
        "arrivals", F.coalesce("arrivals", F.lit(0)))
    return joined.select(
        "State_code", "arrivals", "total_population",
        F.try_divide(F.col("arrivals") * 1000.0,
                     F.nullif(F.col("total_population"), F.lit(0))).alias("per_thousand"))


def visa_mode_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each travel mode within each visa group."""
    counts = clean(Tables(spark, tables_dir)).groupBy("cod_visa", "cod_mode").agg(
        F.count(F.lit(1)).alias("arrivals"))
    # The window runs over the aggregated groups (visa x mode), not over arrivals.
    visa_total = F.sum("arrivals").over(Window.partitionBy("cod_visa"))
    return counts.select("cod_visa", "cod_mode", "arrivals",
                         (F.col("arrivals") / visa_total).alias("share"))


def length_of_stay_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stay statistics per country of citizenship."""
    c = clean(Tables(spark, tables_dir))
    stays = c.where(F.col("departure_date") >= F.col("arrival_date")).select(
        "cod_country_cit", F.datediff("departure_date", "arrival_date").alias("stay"))
    return stays.groupBy("cod_country_cit").agg(
        F.count(F.lit(1)).alias("stays"), F.avg("stay").alias("avg_stay_days"),
        F.max("stay").cast("int").alias("max_stay_days"))


def approx_distinct_travellers_per_port(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct admission numbers per port (mergeable HLL sketch)."""
    return clean(Tables(spark, tables_dir)).groupBy("cod_port").agg(
        # The sketch hashes integers, text or bytes; a double's text is exact.
        approx_distinct(F.col("admnum").cast("string")).alias("travellers"))


def dimension_checks(relation: DataFrame, state: DataFrame, airports: DataFrame,
            temperature: DataFrame):
    return [("state", relation, "cod_state", state, "State_code"),
            ("airport", relation, "cod_port", airports, "local_code"),
            ("temperature", relation, "cod_port", temperature, "cod_port")]


def arrivals_per_code(t: Tables) -> DataFrame:
    """Cleaned arrivals per state and port, counted once for all checks of their codes."""
    checkpoint_root(t.spark)
    return clean(t).groupBy("cod_state", "cod_port").agg(F.count(F.lit(1)).alias("arrivals")).checkpoint()


def orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct arrival codes missing from each dimension, with arrival counts."""
    t = Tables(spark, tables_dir)
    c = arrivals_per_code(t)
    parts = [orphan_codes(rel, fk, dim, pk, weight="arrivals").select(
                 F.lit(name).alias("check_name"), "code", "arrivals")
             for name, rel, fk, dim, pk in dimension_checks(c, state_dim(t),
                                                   travel.dim_airports(t.airports),
                                                   temperature_dim(t))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fact_reference_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan code counts per dimension, before and after the fact filter."""
    t = Tables(spark, tables_dir)
    state, airports, temperature = state_dim(t), travel.dim_airports(t.airports), temperature_dim(t)
    before = arrivals_per_code(t)
    after = travel.fact_arrivals(before, state, airports, temperature)
    reports = [quality.check_references(dimension_checks(rel, state, airports, temperature))
               .select(F.lit(stage).alias("stage"), "check_name", "orphans", "passed")
               for stage, rel in [("before", before), ("after", after)]]
    return reports[0].unionByName(reports[1])


def decode_arrival_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned arrivals with country, port, mode, state and visa labels."""
    t = Tables(spark, tables_dir)
    formats = codebooks.parse_value_formats(t.label_file_lines)
    return travel.decode_labels(clean(t), formats, VISA_LABELS)


def data_dictionary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Column, type, nullability and description of the written travel star."""
    t = Tables(spark, tables_dir)
    star = write_travel_star(t, out_dir or scratch_path(spark, "travel_star"))
    descriptions = codebooks.parse_field_descriptions(t.label_file_lines)
    return quality.data_dictionary(spark, star.tables(spark), descriptions)


def admission_overstays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Travellers who stayed longer than admitted, per country of citizenship."""
    return travel.admission_overstays(clean(Tables(spark, tables_dir)))


def arrivals_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals of the fact beside the airports that carry the port's code."""
    t = Tables(spark, tables_dir)
    return travel.arrivals_by_airport(unwritten_fact(t), travel.dim_airports(t.airports))
