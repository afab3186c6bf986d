"""The travel model: arrivals, temperatures, demographics, airports and the
code lists that label them.

Arrivals keep their source types (codes and SAS dates stay DOUBLE); the CSV
sources, held as text, are typed here.  Ids on the temperature, demographic
and airport facts are unique per row but otherwise open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.ids import strict_int
from starloom.operators.codebook import code_labels
from starloom.operators.keys import unique_id
from starloom.operators.relational import select_rename
from starloom.schemas import DEMOGRAPHIC_FIELDS
from starloom.sources.tables import read_table

IMMIGRATION_COLUMNS = [
    ("cic_id", "cicid"), ("year", "i94yr"), ("month", "i94mon"), ("cit", "i94cit"), ("res", "i94res"),
    ("port", "i94port"), ("arr_date", "arrdate"), ("mode", "i94mode"), ("address", "i94addr"),
    ("dep_date", "depdate"), ("age", "i94bir"), ("visa", "i94visa"), ("total", "count"),
    ("entdepd", "entdepd"), ("matflag", "matflag"), ("birth_year", "biryear"), ("dtaddto", "dtaddto"),
    ("gender", "gender"), ("airline", "airline"), ("admnum", "admnum"), ("fltno", "fltno"),
    ("visatype", "visatype"),
]
PERSONAL_COLUMNS = ["cic_id", "year", "month", "address", "age", "birth_year", "gender"]
AIRLINE_COLUMNS = ["cic_id", "port", "airline", "visa", "visatype", "dep_date"]
DEMOGRAPHIC_COLUMNS = [
    ("city", "City", "string"), ("state", "State", "string"), ("median_age", "Median Age", "double"),
    ("male_population", "Male Population", "bigint"), ("female_population", "Female Population", "bigint"),
    ("total_population", "Total Population", "bigint"), ("number_of_veterans", "Number of Veterans", "bigint"),
    ("foreign_born", "Foreign-born", "bigint"), ("avg_house_hold_size", "Average Household Size", "double"),
    ("state_code", "State Code", "string"), ("race", "Race", "string"), ("total", "Count", "bigint"),
]
POPULATION_COLUMNS = ["id", "city", "state", "male_population", "female_population", "number_of_veterans",
                      "foreign_born", "race"]
CITY_STATISTICS_COLUMNS = ["id", "city", "state", "state_code", "total_population", "avg_house_hold_size"]
AIRPORT_TEXT_COLUMNS = ["ident", "type", "name", "continent", "iso_country", "iso_region", "municipality",
                        "gps_code", "iata_code", "local_code", "coordinates"]

# Format names of the four code lists in the label text.
COUNTRY_FORMAT = "i94cntyl"
PORT_FORMAT = "$i94prtl"
STATE_FORMAT = "i94addrl"
MODE_FORMAT = "i94model"

# Visa classes of i94visa; the label text lists them only inside a comment.
VISA_CLASSES = [(1, "Business"), (2, "Pleasure"), (3, "Student")]


def strict_long(text) -> Column:
    """BIGINT of an integer text; NULL for anything else."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def parse_double(text) -> Column:
    """DOUBLE of a numeric text; NULL when it does not parse."""
    t = F.col(text) if isinstance(text, str) else text
    return t.try_cast("double")


def visa_class(code) -> Column:
    """Name of an i94visa code, NULL for others."""
    c = F.col(code) if isinstance(code, str) else code
    out = F.lit(None).cast("string")
    for number, label in reversed(VISA_CLASSES):
        out = F.when(c == number, F.lit(label)).otherwise(out)
    return out


# ---------------------------------------------------------------- arrivals

def fact_immigration(arrivals: DataFrame) -> DataFrame:
    """22 arrivals columns kept and renamed; no filter, cast or de-duplication."""
    return select_rename(arrivals, IMMIGRATION_COLUMNS)


def dim_personal(immigration: DataFrame) -> DataFrame:
    """Distinct personal attributes of each arrival."""
    return immigration.select(*PERSONAL_COLUMNS).distinct()


def dim_airline(immigration: DataFrame) -> DataFrame:
    """Distinct travel attributes of each arrival (one row per arrival)."""
    return immigration.select(*AIRLINE_COLUMNS).distinct()


# ---------------------------------------------------------------- temperatures

def fact_temperature(temperatures: DataFrame) -> DataFrame:
    """Monthly city readings typed and renamed, with a row id."""
    typed = temperatures.select(
        F.try_to_date("dt", "yyyy-MM-dd").alias("dt"),
        parse_double("AverageTemperature").alias("avg_temperature"),
        parse_double("AverageTemperatureUncertainty").alias("avg_uncertainty"),
        F.col("City").alias("city"), F.col("Country").alias("country"),
        F.col("Latitude").alias("latitude"), F.col("Longitude").alias("longitude"))
    return unique_id(typed, "id")


# ---------------------------------------------------------------- demographics

def demographic_fields(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Data lines of the semicolon-separated city file split into the 12
    header fields as text (empty field is NULL); line 0, the header, skipped."""
    parts = F.split(F.col("line"), ";", -1)
    fields = [F.when(F.try_element_at(parts, F.lit(i + 1)) != "", F.try_element_at(parts, F.lit(i + 1))).alias(name)
              for i, name in enumerate(DEMOGRAPHIC_FIELDS)]
    keep = [F.col("line_no")] if keep_line else []
    return lines.where(F.col("line_no") != 0).select(*keep, *fields)


def _typed(col: str, kind: str) -> Column:
    if kind == "bigint":
        return strict_long(F.col(f"`{col}`"))
    if kind == "double":
        return parse_double(F.col(f"`{col}`"))
    return F.col(f"`{col}`")


def fact_demographic(lines: DataFrame) -> DataFrame:
    """The city file parsed into typed, renamed columns with a row id."""
    fields = demographic_fields(lines)
    typed = fields.select([_typed(src, kind).alias(name) for name, src, kind in DEMOGRAPHIC_COLUMNS])
    return unique_id(typed, "id").select("id", *[n for n, _, _ in DEMOGRAPHIC_COLUMNS])


def dim_population(demographic: DataFrame) -> DataFrame:
    """Population counts of each demographics row, sharing its id."""
    return demographic.select(*POPULATION_COLUMNS)


def dim_city_statistics(demographic: DataFrame) -> DataFrame:
    """Population total and household size of each demographics row."""
    return demographic.select(*CITY_STATISTICS_COLUMNS)


# ---------------------------------------------------------------- airports

def fact_airport(airports: DataFrame) -> DataFrame:
    """Every airport column with elevation typed as INT, plus a row id."""
    cols = [F.col(c) for c in AIRPORT_TEXT_COLUMNS]
    cols.insert(3, strict_int("elevation_ft").alias("elevation_ft"))
    return unique_id(airports.select(*cols), "id")


# ---------------------------------------------------------------- code lists

def _code_table(labels: DataFrame, fmt: str, name: str) -> DataFrame:
    return labels.where(F.col("format") == fmt).select("code", F.col("label").alias(name))


def dim_country(labels: DataFrame) -> DataFrame:
    return _code_table(labels, COUNTRY_FORMAT, "country")


def dim_port(labels: DataFrame) -> DataFrame:
    return _code_table(labels, PORT_FORMAT, "airport")


def dim_state(labels: DataFrame) -> DataFrame:
    return _code_table(labels, STATE_FORMAT, "state")


def dim_mode(labels: DataFrame) -> DataFrame:
    return _code_table(labels, MODE_FORMAT, "mode")


# ---------------------------------------------------------------- runners over a table root

def _read(spark, root, name):
    return read_table(spark, root, name)


def _labels(spark, root):
    return code_labels(_read(spark, root, "code_list_text"))


def run_fact_immigration(spark, root):
    return fact_immigration(_read(spark, root, "arrivals"))


def run_dim_personal(spark, root):
    return dim_personal(fact_immigration(_read(spark, root, "arrivals")))


def run_dim_airline(spark, root):
    return dim_airline(fact_immigration(_read(spark, root, "arrivals")))


def run_fact_temperature(spark, root):
    return fact_temperature(_read(spark, root, "city_temperatures"))


def run_fact_demographic(spark, root):
    return fact_demographic(_read(spark, root, "demographic_csv"))


def run_dim_population(spark, root):
    return dim_population(fact_demographic(_read(spark, root, "demographic_csv")))


def run_dim_city_statistics(spark, root):
    return dim_city_statistics(fact_demographic(_read(spark, root, "demographic_csv")))


def run_fact_airport(spark, root):
    return fact_airport(_read(spark, root, "airport_codes"))


def run_code_labels(spark, root):
    return _labels(spark, root)


def run_dim_country(spark, root):
    return dim_country(_labels(spark, root))


def run_dim_port(spark, root):
    return dim_port(_labels(spark, root))


def run_dim_state(spark, root):
    return dim_state(_labels(spark, root))


def run_dim_mode(spark, root):
    return dim_mode(_labels(spark, root))


# ---------------------------------------------------------------- equivalent SQL (DuckDB dialect)

FACT_IMMIGRATION_SQL = "SELECT " + ", ".join(f"{src} AS {dst}" for dst, src in IMMIGRATION_COLUMNS) + " FROM arrivals"

DIM_PERSONAL_SQL = ("SELECT DISTINCT cicid AS cic_id, i94yr AS year, i94mon AS month, i94addr AS address, "
                    "i94bir AS age, biryear AS birth_year, gender FROM arrivals")

DIM_AIRLINE_SQL = ("SELECT DISTINCT cicid AS cic_id, i94port AS port, airline, i94visa AS visa, visatype, "
                   "depdate AS dep_date FROM arrivals")

_BIGINT = "CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"

# Code-list pairs by an independent route: the whole text with comments cut
# out, blocks matched up to the first unquoted ';', then one pair per line.
CODE_LABELS_SQL = r"""
WITH doc AS (SELECT string_agg(regexp_replace(line, '\r$', ''), chr(10) ORDER BY line_no) AS txt FROM code_list_text),
nc AS (SELECT regexp_replace(txt, '/\*.*?\*/', '', 'gs') AS txt FROM doc),
b AS (SELECT regexp_extract_all(txt, '(?im)^[ \t]*value[ \t]+[^\s;]+(?:[^;'']|''[^'']*'')*;') AS blocks FROM nc),
nb AS (SELECT i AS bi, blocks[i] AS blk FROM b, generate_series(1, len(blocks)) AS g(i)),
ls AS (SELECT bi, regexp_extract(blk, '(?i)value\s+(\S+)', 1) AS format,
              string_split(regexp_replace(blk, '(?i)^\s*value\s+\S+', ''), chr(10)) AS s FROM nb),
l AS (SELECT bi, format, j AS pos, s[j] AS ln FROM ls, generate_series(1, len(s)) AS g(j)),
p AS (SELECT bi, format, pos, regexp_extract(ln, '^\s*(''[^'']*''|[^='']+?)\s*=\s*''((?:[^'']|'''')*)''', 1) AS rc,
             regexp_extract(ln, '^\s*(''[^'']*''|[^='']+?)\s*=\s*''((?:[^'']|'''')*)''', 2) AS rl,
             regexp_matches(ln, '^\s*(''[^'']*''|[^='']+?)\s*=\s*''((?:[^'']|'''')*)''') AS ok FROM l),
c AS (SELECT format, regexp_replace(rc, '^[ \t'']+|[ \t'']+$', '', 'g') AS code,
             trim(replace(rl, '''''', ''''), ' ') AS label, bi, pos FROM p WHERE ok)
SELECT format, code, label FROM (
  SELECT *, row_number() OVER (PARTITION BY format, code ORDER BY bi DESC, pos DESC) AS rn FROM c) WHERE rn = 1
"""

DIM_COUNTRY_SQL = f"SELECT code, label AS country FROM ({CODE_LABELS_SQL}) WHERE format = 'i94cntyl'"
DIM_PORT_SQL = f"SELECT code, label AS airport FROM ({CODE_LABELS_SQL}) WHERE format = '$i94prtl'"
DIM_STATE_SQL = f"SELECT code, label AS state FROM ({CODE_LABELS_SQL}) WHERE format = 'i94addrl'"
DIM_MODE_SQL = f"SELECT code, label AS mode FROM ({CODE_LABELS_SQL}) WHERE format = 'i94model'"

# The facts with open ids, without their id column.
FACT_TEMPERATURE_ROWS_SQL = """
SELECT TRY_CAST(dt AS DATE) AS dt, TRY_CAST(AverageTemperature AS DOUBLE) AS avg_temperature,
       TRY_CAST(AverageTemperatureUncertainty AS DOUBLE) AS avg_uncertainty, City AS city, Country AS country,
       Latitude AS latitude, Longitude AS longitude FROM city_temperatures
"""

FACT_DEMOGRAPHIC_ROWS_SQL = "SELECT " + ", ".join(
    (f"nullif(string_split(line, ';')[{i + 1}], '') AS {name}" if kind == "string" else
     f"TRY_CAST(nullif(string_split(line, ';')[{i + 1}], '') AS DOUBLE) AS {name}" if kind == "double" else
     _BIGINT.format(x=f"nullif(string_split(line, ';')[{i + 1}], '')") + f" AS {name}")
    for i, (name, _, kind) in enumerate(DEMOGRAPHIC_COLUMNS)) + " FROM demographic_csv WHERE line_no <> 0"

FACT_AIRPORT_ROWS_SQL = ("SELECT ident, type, name, CASE WHEN regexp_full_match(elevation_ft, '[+-]?[0-9]+') "
                         "THEN TRY_CAST(elevation_ft AS INTEGER) END AS elevation_ft, continent, iso_country, "
                         "iso_region, municipality, gps_code, iata_code, local_code, coordinates FROM airport_codes")
