"""Reports on the travel data: arrivals by port, country and state, stay
lengths, overstays, climate normals and trends, demographics, airports, and
checks of the model's keys.

Arrival reports aggregate first and label afterwards, so code lists are
joined to one row per code rather than one per arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.ids import double_code_text, strict_int
from starloom.functions.timeparts import sas_date
from starloom.operators.codebook import code_labels, decode
from starloom.operators.quality import check_cardinality
from starloom.operators.relational import dedupe_rows, distinct_records
from starloom.plans.travel import (COUNTRY_FORMAT, DIM_COUNTRY_SQL, DIM_MODE_SQL, DIM_PORT_SQL, DIM_STATE_SQL,
                                   MODE_FORMAT, PORT_FORMAT, STATE_FORMAT, demographic_fields,
                                   dim_airline, dim_country, dim_mode, dim_personal, dim_port, dim_state,
                                   fact_immigration, parse_double, strict_long, visa_class)
from starloom.schemas import ARRIVAL_FIELDS
from starloom.operators.keys import first_per_key
from starloom.sources.sinks import store_and_read
from starloom.sources.tables import read_table


def _whole(c: str) -> Column:
    """INT of a whole DOUBLE; NULL for NULL or NaN."""
    col = F.col(c)
    return F.when(col.isNotNull() & ~F.isnan(col), F.floor(col).cast("int"))


def arrivals_by_port_month(arrivals: DataFrame, labels: DataFrame) -> DataFrame:
    """Monthly arrivals per port with the port name."""
    counts = distinct_records(arrivals, ARRIVAL_FIELDS, "i94port", "i94mon").groupBy(
        F.col("i94port").alias("port"), _whole("i94mon").alias("month")).agg(F.count(F.lit(1)).alias("arrivals"))
    named = decode(counts, F.col("port"), dim_port(labels), "port_name")
    return named.select("port", "month", "port_name", "arrivals")


def arrivals_by_country_visa(arrivals: DataFrame, labels: DataFrame) -> DataFrame:
    """Arrivals per country of citizenship and visa class."""
    counts = distinct_records(arrivals, ARRIVAL_FIELDS, "i94cit", "i94visa").groupBy(
        _whole("i94cit").alias("country_code"), visa_class("i94visa").alias("visa_class")) \
        .agg(F.count(F.lit(1)).alias("arrivals"))
    named = decode(counts, F.col("country_code").cast("string"), dim_country(labels), "country")
    return named.select("country_code", "country", "visa_class", "arrivals")


def stay_length_by_visa(arrivals: DataFrame) -> DataFrame:
    """Stay lengths per visatype: count, negatives, mean, lower median, max.

    The exact median comes from counts per (visatype, stay) and a running
    sum over that small table, so no visatype's stays are ever collected.
    """
    rows = distinct_records(arrivals, ARRIVAL_FIELDS, "visatype", "arrdate", "depdate").where(
        F.col("arrdate").isNotNull() & ~F.isnan("arrdate") & F.col("depdate").isNotNull() & ~F.isnan("depdate"))
    stays = rows.select("visatype", (F.col("depdate") - F.col("arrdate")).alias("stay"))
    per_value = stays.groupBy("visatype", "stay").agg(F.count(F.lit(1)).alias("_n"))
    summary = per_value.groupBy("visatype").agg(
        F.sum("_n").cast("bigint").alias("arrivals"),
        F.coalesce(F.sum(F.when(F.col("stay") < 0, F.col("_n"))), F.lit(0)).cast("bigint").alias("negative_stays"),
        (F.sum(F.when(F.col("stay") >= 0, F.col("stay") * F.col("_n")))
         / F.sum(F.when(F.col("stay") >= 0, F.col("_n")))).alias("avg_stay"),
        F.sum(F.when(F.col("stay") >= 0, F.col("_n"))).alias("_valid"),
        F.max("stay").alias("max_stay"))
    valid = per_value.where(F.col("stay") >= 0)
    running = Window.partitionBy("visatype").orderBy("stay").rowsBetween(Window.unboundedPreceding, 0)
    cum = valid.withColumn("_cum", F.sum("_n").over(running))
    target = summary.select(F.col("visatype").alias("_vt"), F.ceil(F.col("_valid") / 2).alias("_pos"))
    median = (cum.join(target, cum["visatype"].eqNullSafe(target["_vt"]))
              .where(F.col("_cum") >= F.col("_pos")).groupBy(F.col("visatype").alias("_mv"))
              .agg(F.min("stay").alias("median_stay")))
    out = summary.join(median, summary["visatype"].eqNullSafe(median["_mv"]), "left")
    return out.select("visatype", "arrivals", "negative_stays", F.col("avg_stay").cast("double"),
                      F.col("median_stay").cast("double"), F.col("max_stay").cast("double"))


def overstay_candidates(arrivals: DataFrame) -> DataFrame:
    """Visitors who left after the date they were admitted until."""
    rows = distinct_records(arrivals, ARRIVAL_FIELDS, "cicid", "visatype", "arrdate", "depdate", "dtaddto")
    until = F.when(F.col("dtaddto").rlike("^[0-9]{8}$"), F.try_to_date("dtaddto", "MMddyyyy"))
    dated = rows.select(F.col("cicid").alias("cic_id"), "visatype", sas_date("arrdate").alias("arrival_date"),
                        sas_date("depdate").alias("departure_date"), until.alias("admitted_until"))
    late = dated.where(F.col("admitted_until").isNotNull() & F.col("departure_date").isNotNull()
                       & (F.col("departure_date") > F.col("admitted_until")))
    return late.withColumn("days_over", F.datediff("departure_date", "admitted_until").cast("int"))


LOCATION = ["City", "Country", "Latitude", "Longitude"]


def _readings(temperatures: DataFrame) -> DataFrame:
    rows = dedupe_rows(temperatures)
    return rows.select(*LOCATION, F.try_to_date("dt", "yyyy-MM-dd").alias("_dt"),
                       parse_double("AverageTemperature").alias("_t")).where(F.col("_t").isNotNull())


def _location_out() -> list[Column]:
    return [F.col("City").alias("city"), F.col("Country").alias("country"),
            F.col("Latitude").alias("latitude"), F.col("Longitude").alias("longitude")]


def city_monthly_normals(temperatures: DataFrame, first_year: int = 1961, last_year: int = 1990) -> DataFrame:
    """Mean temperature of each location and calendar month over a period."""
    r = _readings(temperatures).where(F.year("_dt").between(first_year, last_year))
    out = r.groupBy(*LOCATION, F.month("_dt").alias("month")).agg(
        F.avg("_t").alias("mean_temperature"), F.count(F.lit(1)).alias("readings"))
    return out.select(*_location_out(), "month", "mean_temperature", "readings")


def city_warming_trend(temperatures: DataFrame, first_year: int = 1900, last_year: int = 2012,
                       min_years: int = 10) -> DataFrame:
    """Least-squares trend of complete yearly means, in degrees per century."""
    r = _readings(temperatures).where(F.year("_dt").between(first_year, last_year))
    monthly = r.groupBy(*LOCATION, F.year("_dt").alias("_y"), F.month("_dt").alias("_m")).agg(F.avg("_t").alias("_v"))
    yearly = monthly.groupBy(*LOCATION, "_y").agg(F.count(F.lit(1)).alias("_months"), F.avg("_v").alias("_mean")) \
        .where(F.col("_months") == 12)
    trend = yearly.groupBy(*LOCATION).agg(F.count(F.lit(1)).cast("int").alias("years_used"),
                                          (F.regr_slope("_mean", "_y") * 100).alias("slope_per_century"))
    return trend.where(F.col("years_used") >= min_years).select(*_location_out(), "years_used", "slope_per_century")


def state_demographic_summary(lines: DataFrame) -> DataFrame:
    """Per state: cities, population, veterans and foreign-born residents,
    each city counted once (its first line) despite its per-race lines."""
    f = demographic_fields(lines, keep_line=True).select(
        "line_no", F.col("City").alias("city"), F.col("State").alias("state"),
        F.col("`State Code`").alias("state_code"),
        strict_long(F.col("`Total Population`")).alias("pop"),
        strict_long(F.col("`Number of Veterans`")).alias("vet"),
        strict_long(F.col("`Foreign-born`")).alias("fb"))
    cities = first_per_key(f, ["city", "state_code"], ["line_no"], ["pop", "vet", "fb"])
    states = first_per_key(f, ["state_code"], ["line_no"], ["state"])
    sums = cities.groupBy("state_code").agg(
        F.count(F.lit(1)).alias("cities"), F.sum("pop").cast("bigint").alias("total_population"),
        F.sum("vet").cast("bigint").alias("veterans"), F.sum("fb").cast("bigint").alias("foreign_born"))
    out = sums.join(states, sums["state_code"].eqNullSafe(states["state_code"])).select(
        sums["state_code"], "state", "cities", "total_population", "veterans", "foreign_born")
    share = F.when(F.col("total_population") != 0, F.col("foreign_born") / F.col("total_population"))
    return out.withColumn("foreign_born_share", share.cast("double"))


def arrivals_by_destination_state(arrivals: DataFrame, labels: DataFrame, demographics: DataFrame) -> DataFrame:
    """Arrivals per destination state against its resident population."""
    counts = distinct_records(arrivals, ARRIVAL_FIELDS, "i94addr").groupBy(F.col("i94addr").alias("state_code")) \
        .agg(F.count(F.lit(1)).alias("arrivals"))
    named = decode(counts, F.col("state_code"), dim_state(labels), "state_name")
    pop = state_demographic_summary(demographics).select(F.col("state_code").alias("_sc"),
                                                          F.col("total_population").alias("population"))
    joined = named.join(pop, named["state_code"] == pop["_sc"], "left")
    rate = F.when(F.col("population") != 0, F.col("arrivals") * 100000 / F.col("population"))
    return joined.select("state_code", "state_name", "arrivals", "population",
                         rate.cast("double").alias("arrivals_per_100k"))


def us_airport_summary(airports: DataFrame, country: str = "US") -> DataFrame:
    """Landing sites in one country by region and type."""
    rows = airports.where(F.col("iso_country") == country)
    return rows.groupBy("iso_region", "type").agg(
        F.count(F.lit(1)).alias("airports"), F.count("iata_code").alias("with_iata"),
        F.avg(strict_int("elevation_ft")).alias("avg_elevation_ft"),
        F.countDistinct("municipality").alias("municipalities"))


def arrivals_decoded(arrivals: DataFrame, labels: DataFrame) -> DataFrame:
    """Arrivals with calendar dates and names for every coded column."""
    base = arrivals.select("cicid", "arrdate", "depdate", "i94mode", "i94cit", "i94res", "i94port", "i94addr",
                           "i94visa")
    out = decode(base, double_code_text("i94mode"), dim_mode(labels), "mode_name")
    out = decode(out, double_code_text("i94cit"), dim_country(labels), "citizenship")
    out = decode(out, double_code_text("i94res"), dim_country(labels), "residence")
    out = decode(out, F.col("i94port"), dim_port(labels), "port_name")
    out = decode(out, F.col("i94addr"), dim_state(labels), "state_name", default="other")
    return out.select(F.col("cicid").alias("cic_id"), sas_date("arrdate").alias("arrival_date"),
                      sas_date("depdate").alias("departure_date"), "mode_name", "citizenship", "residence",
                      "port_name", "state_name", visa_class("i94visa").alias("visa_class"))


def visitors_present_by_state(arrivals: DataFrame) -> DataFrame:
    """Per destination state and day: visitors present, and those never seen to leave.

    Each stay adds to the count on its first day and takes off after its last,
    so only one row per state and day of change is summed up, and days without a
    change are filled in from the one before.
    """
    stays = arrivals.distinct().select(F.col("i94addr").alias("state_code"), sas_date("arrdate").alias("first"),
                                       sas_date("depdate").alias("last")).where("first IS NOT NULL")
    bounds = stays.agg(F.max("first")).first()
    end = F.lit(bounds[0]).cast("date")
    here = F.col("last").isNotNull()
    moves = stays.where("last IS NULL OR last >= first").select("state_code", F.explode(F.array(
        F.struct(F.col("first").alias("day"), here.cast("int").alias("present"),
                 (~here).cast("int").alias("undeparted")),
        F.struct(F.date_add("last", 1).alias("day"), F.lit(-1).alias("present"),
                 F.lit(0).alias("undeparted")))).alias("move")) \
        .select("state_code", "move.*").where(F.col("day") <= end) \
        .groupBy("state_code", "day").agg(F.sum("present").alias("present"), F.sum("undeparted").alias("undeparted"))
    order = Window.partitionBy("state_code").orderBy("day")
    spans = moves.select("state_code", F.sum("present").over(order).alias("present"),
                         F.sum("undeparted").over(order).alias("undeparted"), F.col("day").alias("first"),
                         F.coalesce(F.date_sub(F.lead("day").over(order), 1), end).alias("last"))
    return spans.where("present + undeparted > 0") \
        .select("state_code", F.explode(F.sequence("first", "last")).alias("day"), "present", "undeparted")


def arrival_code_orphans(arrivals: DataFrame, labels: DataFrame) -> DataFrame:
    """Per coded column: rows with a code, and rows and codes no list defines.

    All columns' codes are counted in one pass before they meet the code lists.
    """
    coded = {"i94cit": (COUNTRY_FORMAT, double_code_text("i94cit")),
             "i94res": (COUNTRY_FORMAT, double_code_text("i94res")),
             "i94port": (PORT_FORMAT, F.col("i94port")), "i94addr": (STATE_FORMAT, F.col("i94addr")),
             "i94mode": (MODE_FORMAT, double_code_text("i94mode"))}
    codes = F.array(*[F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("format"), code.alias("code"))
                      for name, (kind, code) in coded.items()])
    counts = arrivals.select(F.inline(codes)).where("code IS NOT NULL").groupBy("column_name", "format", "code") \
        .agg(F.count("*").alias("rows"))
    checked = counts.join(labels.select("format", "code", F.lit(True).alias("listed")), ["format", "code"], "left")
    orphan = F.col("listed").isNull()

    def total(name: str, rows: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("column_name") == name, rows)), F.lit(0))

    return checked.agg(F.array(*[
        F.struct(F.lit(name).alias("column_name"), total(name, F.col("rows")).alias("checked_rows"),
                 total(name, F.when(orphan, F.col("rows"))).alias("orphan_rows"),
                 total(name, orphan.cast("long")).alias("orphan_codes")) for name in coded]).alias("columns")) \
        .select(F.inline("columns"))


def travel_cardinality_check(arrivals: DataFrame, labels: DataFrame) -> DataFrame:
    """Check the 1:1 and 1:n relationships claimed between travel tables."""
    fact = fact_immigration(arrivals)
    relations = [
        ("immigration_personal", "1:1", fact, F.col("cic_id"), dim_personal(fact), F.col("cic_id")),
        ("immigration_airline", "1:1", fact, F.col("cic_id"), dim_airline(fact), F.col("cic_id")),
        ("mode_immigration", "1:n", dim_mode(labels), F.col("code"), fact, double_code_text("mode")),
        ("country_immigration", "1:n", dim_country(labels), F.col("code"), fact, double_code_text("cit")),
        ("port_immigration", "1:n", dim_port(labels), F.col("code"), fact, F.col("port")),
    ]
    parts = [check_cardinality(left, lk, right, rk, expected).select(F.lit(name).alias("relation"), "*")
             for name, expected, left, lk, right, rk in relations]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- runners over a table root

def _read(spark, root, name):
    return read_table(spark, root, name)


def _labels(spark, root, reused: bool = False):
    """The parsed code list; when several lookups read it, it is stored, so
    that it is parsed once and Spark knows that it is small enough to send to
    every task."""
    labels = code_labels(_read(spark, root, "code_list_text"))
    return store_and_read(labels, "code-labels") if reused else labels


def run_visitors_present_by_state(spark, root):
    return visitors_present_by_state(_read(spark, root, "arrivals"))


def run_arrivals_by_port_month(spark, root):
    return arrivals_by_port_month(_read(spark, root, "arrivals"), _labels(spark, root))


def run_arrivals_by_country_visa(spark, root):
    return arrivals_by_country_visa(_read(spark, root, "arrivals"), _labels(spark, root))


def run_stay_length_by_visa(spark, root):
    return stay_length_by_visa(_read(spark, root, "arrivals"))


def run_overstay_candidates(spark, root):
    return overstay_candidates(_read(spark, root, "arrivals"))


def run_city_monthly_normals(spark, root):
    return city_monthly_normals(_read(spark, root, "city_temperatures"))


def run_city_warming_trend(spark, root):
    return city_warming_trend(_read(spark, root, "city_temperatures"))


def run_state_demographic_summary(spark, root):
    return state_demographic_summary(_read(spark, root, "demographic_csv"))


def run_arrivals_by_destination_state(spark, root):
    return arrivals_by_destination_state(_read(spark, root, "arrivals"), _labels(spark, root),
                                         _read(spark, root, "demographic_csv"))


def run_us_airport_summary(spark, root):
    return us_airport_summary(_read(spark, root, "airport_codes"))


def run_arrivals_decoded(spark, root):
    return arrivals_decoded(_read(spark, root, "arrivals"), _labels(spark, root, reused=True))


def run_arrival_code_orphans(spark, root):
    return arrival_code_orphans(_read(spark, root, "arrivals"), _labels(spark, root, reused=True))


def run_travel_cardinality_check(spark, root):
    return travel_cardinality_check(_read(spark, root, "arrivals"), _labels(spark, root, reused=True))


# ---------------------------------------------------------------- equivalent SQL (DuckDB dialect)


_WHOLE = "CASE WHEN {x} IS NOT NULL AND NOT isnan({x}) THEN CAST(floor({x}) AS INTEGER) END"
_CODE_TEXT = "CASE WHEN {x} IS NOT NULL AND NOT isnan({x}) THEN CAST(CAST(floor({x}) AS BIGINT) AS VARCHAR) END"
_VISA = "CASE i94visa WHEN 1 THEN 'Business' WHEN 2 THEN 'Pleasure' WHEN 3 THEN 'Student' END"
_SAS = "CASE WHEN {x} IS NOT NULL AND NOT isnan({x}) THEN DATE '1960-01-01' + CAST(floor({x}) AS INTEGER) END"
_BIG = "CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"

ARRIVALS_BY_PORT_MONTH_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM arrivals),
c AS (SELECT i94port AS port, {_WHOLE.format(x='i94mon')} AS month, count(*) AS arrivals FROM d GROUP BY ALL)
SELECT port, month, p.airport AS port_name, CAST(arrivals AS BIGINT) AS arrivals
FROM c LEFT JOIN ({DIM_PORT_SQL}) p ON c.port = p.code
"""

ARRIVALS_BY_COUNTRY_VISA_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM arrivals),
c AS (SELECT {_WHOLE.format(x='i94cit')} AS country_code, {_VISA} AS visa_class, count(*) AS arrivals
      FROM d GROUP BY ALL)
SELECT country_code, k.country, visa_class, CAST(arrivals AS BIGINT) AS arrivals
FROM c LEFT JOIN ({DIM_COUNTRY_SQL}) k ON CAST(c.country_code AS VARCHAR) = k.code
"""

STAY_LENGTH_BY_VISA_SQL = """
WITH d AS (SELECT DISTINCT * FROM arrivals),
s AS (SELECT visatype, depdate - arrdate AS stay FROM d
      WHERE arrdate IS NOT NULL AND NOT isnan(arrdate) AND depdate IS NOT NULL AND NOT isnan(depdate)),
v AS (SELECT visatype, stay, row_number() OVER (PARTITION BY visatype ORDER BY stay) AS rn,
             count(*) OVER (PARTITION BY visatype) AS n FROM s WHERE stay >= 0),
m AS (SELECT visatype, stay AS median_stay FROM v WHERE rn = CAST(ceil(n / 2.0) AS BIGINT)),
a AS (SELECT visatype, count(*) AS arrivals, count(*) FILTER (WHERE stay < 0) AS negative_stays,
             avg(stay) FILTER (WHERE stay >= 0) AS avg_stay, max(stay) AS max_stay FROM s GROUP BY visatype)
SELECT a.visatype, CAST(arrivals AS BIGINT) AS arrivals, CAST(negative_stays AS BIGINT) AS negative_stays,
       CAST(avg_stay AS DOUBLE) AS avg_stay, CAST(median_stay AS DOUBLE) AS median_stay,
       CAST(max_stay AS DOUBLE) AS max_stay
FROM a LEFT JOIN m ON a.visatype IS NOT DISTINCT FROM m.visatype
"""

OVERSTAY_CANDIDATES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM arrivals),
x AS (SELECT cicid AS cic_id, visatype, {_SAS.format(x='arrdate')} AS arrival_date,
             {_SAS.format(x='depdate')} AS departure_date,
             CASE WHEN regexp_full_match(dtaddto, '[0-9]{{8}}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END
               AS admitted_until FROM d)
SELECT *, CAST(departure_date - admitted_until AS INTEGER) AS days_over FROM x
WHERE admitted_until IS NOT NULL AND departure_date IS NOT NULL AND departure_date > admitted_until
"""

_READINGS = """r AS (SELECT City, Country, Latitude, Longitude, TRY_CAST(dt AS DATE) AS d,
  TRY_CAST(AverageTemperature AS DOUBLE) AS t FROM (SELECT DISTINCT * FROM city_temperatures))"""

CITY_MONTHLY_NORMALS_SQL = f"""
WITH {_READINGS}
SELECT City AS city, Country AS country, Latitude AS latitude, Longitude AS longitude,
       CAST(month(d) AS INTEGER) AS month, avg(t) AS mean_temperature, CAST(count(*) AS BIGINT) AS readings
FROM r WHERE t IS NOT NULL AND year(d) BETWEEN 1961 AND 1990 GROUP BY ALL
"""

CITY_WARMING_TREND_SQL = f"""
WITH {_READINGS},
m AS (SELECT City, Country, Latitude, Longitude, year(d) AS y, month(d) AS mo, avg(t) AS v FROM r
      WHERE t IS NOT NULL AND year(d) BETWEEN 1900 AND 2012 GROUP BY ALL),
yy AS (SELECT City, Country, Latitude, Longitude, y, avg(v) AS mean FROM m GROUP BY ALL HAVING count(*) = 12)
SELECT City AS city, Country AS country, Latitude AS latitude, Longitude AS longitude,
       CAST(count(*) AS INTEGER) AS years_used, regr_slope(mean, y) * 100 AS slope_per_century
FROM yy GROUP BY ALL HAVING count(*) >= 10
"""

_STATE_SUMMARY = f"""
f AS (SELECT line_no, string_split(line, ';') AS p FROM demographic_csv WHERE line_no <> 0),
g AS (SELECT line_no, nullif(p[1], '') AS city, nullif(p[2], '') AS state, nullif(p[10], '') AS state_code,
             {_BIG.format(x="nullif(p[6], '')")} AS pop, {_BIG.format(x="nullif(p[7], '')")} AS vet,
             {_BIG.format(x="nullif(p[8], '')")} AS fb FROM f),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city, state_code ORDER BY line_no) AS rn FROM g)
      WHERE rn = 1),
st AS (SELECT state_code, state FROM (SELECT *, row_number() OVER (PARTITION BY state_code ORDER BY line_no) AS rn
       FROM g) WHERE rn = 1),
a AS (SELECT state_code, count(*) AS cities, CAST(sum(pop) AS BIGINT) AS total_population,
             CAST(sum(vet) AS BIGINT) AS veterans, CAST(sum(fb) AS BIGINT) AS foreign_born FROM c GROUP BY state_code),
summary AS (SELECT a.state_code, st.state, CAST(cities AS BIGINT) AS cities, total_population, veterans,
       foreign_born, CASE WHEN total_population <> 0 THEN foreign_born / total_population END AS foreign_born_share
       FROM a JOIN st ON a.state_code IS NOT DISTINCT FROM st.state_code)"""

STATE_DEMOGRAPHIC_SUMMARY_SQL = f"WITH {_STATE_SUMMARY} SELECT * FROM summary"

ARRIVALS_BY_DESTINATION_STATE_SQL = f"""
WITH {_STATE_SUMMARY},
ac AS (SELECT i94addr AS state_code, count(*) AS arrivals FROM (SELECT DISTINCT * FROM arrivals) GROUP BY ALL)
SELECT ac.state_code, k.state AS state_name, CAST(arrivals AS BIGINT) AS arrivals, s.total_population AS population,
       CASE WHEN s.total_population <> 0 THEN arrivals * 100000.0 / s.total_population END AS arrivals_per_100k
FROM ac LEFT JOIN ({DIM_STATE_SQL}) k ON ac.state_code = k.code LEFT JOIN summary s ON ac.state_code = s.state_code
"""

US_AIRPORT_SUMMARY_SQL = """
SELECT iso_region, type, CAST(count(*) AS BIGINT) AS airports, CAST(count(iata_code) AS BIGINT) AS with_iata,
       avg(CASE WHEN regexp_full_match(elevation_ft, '[+-]?[0-9]+') THEN TRY_CAST(elevation_ft AS INTEGER) END)
         AS avg_elevation_ft,
       CAST(count(DISTINCT municipality) AS BIGINT) AS municipalities
FROM airport_codes WHERE iso_country = 'US' GROUP BY ALL
"""

ARRIVALS_DECODED_SQL = f"""
SELECT cicid AS cic_id, {_SAS.format(x='arrdate')} AS arrival_date, {_SAS.format(x='depdate')} AS departure_date,
       mo.mode AS mode_name, ci.country AS citizenship, re.country AS residence, po.airport AS port_name,
       CASE WHEN i94addr IS NULL THEN NULL ELSE coalesce(sta.state, 'other') END AS state_name,
       {_VISA} AS visa_class
FROM arrivals a
LEFT JOIN ({DIM_MODE_SQL}) mo ON {_CODE_TEXT.format(x='a.i94mode')} = mo.code
LEFT JOIN ({DIM_COUNTRY_SQL}) ci ON {_CODE_TEXT.format(x='a.i94cit')} = ci.code
LEFT JOIN ({DIM_COUNTRY_SQL}) re ON {_CODE_TEXT.format(x='a.i94res')} = re.code
LEFT JOIN ({DIM_PORT_SQL}) po ON a.i94port = po.code
LEFT JOIN ({DIM_STATE_SQL}) sta ON a.i94addr = sta.code
"""


def _orphans_sql(name: str, key: str, dim_sql: str) -> str:
    return (f"SELECT '{name}' AS column_name, CAST(count(k) AS BIGINT) AS checked_rows, "
            f"CAST(count(k) FILTER (WHERE d.code IS NULL) AS BIGINT) AS orphan_rows, "
            f"CAST(count(DISTINCT CASE WHEN d.code IS NULL THEN k END) AS BIGINT) AS orphan_codes "
            f"FROM (SELECT {key} AS k FROM arrivals) a LEFT JOIN (SELECT DISTINCT code FROM ({dim_sql})) d "
            f"ON a.k = d.code")


ARRIVAL_CODE_ORPHANS_SQL = " UNION ALL ".join([
    _orphans_sql("i94cit", _CODE_TEXT.format(x="i94cit"), DIM_COUNTRY_SQL),
    _orphans_sql("i94res", _CODE_TEXT.format(x="i94res"), DIM_COUNTRY_SQL),
    _orphans_sql("i94port", "i94port", DIM_PORT_SQL),
    _orphans_sql("i94addr", "i94addr", DIM_STATE_SQL),
    _orphans_sql("i94mode", _CODE_TEXT.format(x="i94mode"), DIM_MODE_SQL),
])


def _side_sql(select_key: str, source: str) -> str:
    return (f"(SELECT count(*) AS keys, max(n) AS mx FROM (SELECT k, count(*) AS n FROM "
            f"(SELECT {select_key} AS k FROM {source}) WHERE k IS NOT NULL GROUP BY k))")


def _relation_sql(name: str, expected: str, left: tuple[str, str], right: tuple[str, str]) -> str:
    holds = "coalesce(l.mx <= 1, true) AND coalesce(r.mx <= 1, true)" if expected == "1:1" \
        else "coalesce(l.mx <= 1, true)"
    return (f"SELECT '{name}' AS relation, '{expected}' AS expected, CAST(l.keys AS BIGINT) AS left_keys, "
            f"CAST(r.keys AS BIGINT) AS right_keys, CAST(l.mx AS BIGINT) AS max_left_per_key, "
            f"CAST(r.mx AS BIGINT) AS max_right_per_key, {holds} AS holds "
            f"FROM {_side_sql(*left)} l, {_side_sql(*right)} r")


_PERSONAL = ("(SELECT DISTINCT cicid, i94yr, i94mon, i94addr, i94bir, biryear, gender FROM arrivals)")
_AIRLINE = ("(SELECT DISTINCT cicid, i94port, airline, i94visa, visatype, depdate FROM arrivals)")

TRAVEL_CARDINALITY_CHECK_SQL = " UNION ALL ".join([
    _relation_sql("immigration_personal", "1:1", ("cicid", "arrivals"), ("cicid", _PERSONAL)),
    _relation_sql("immigration_airline", "1:1", ("cicid", "arrivals"), ("cicid", _AIRLINE)),
    _relation_sql("mode_immigration", "1:n", ("code", f"({DIM_MODE_SQL})"),
                  (_CODE_TEXT.format(x="i94mode"), "arrivals")),
    _relation_sql("country_immigration", "1:n", ("code", f"({DIM_COUNTRY_SQL})"),
                  (_CODE_TEXT.format(x="i94cit"), "arrivals")),
    _relation_sql("port_immigration", "1:n", ("code", f"({DIM_PORT_SQL})"), ("i94port", "arrivals")),
])


# ---------------------------------------------------------------- added reports

def port_weekday_arrivals(arrivals: DataFrame, labels: DataFrame) -> DataFrame:
    """Arrivals per port and weekday of arrival (1 Monday .. 7 Sunday), with
    the port name, from de-duplicated arrivals with an arrival date."""
    rows = distinct_records(arrivals, ARRIVAL_FIELDS, "i94port", "arrdate").where(F.col("arrdate").isNotNull() & ~F.isnan("arrdate"))
    counts = rows.groupBy(F.col("i94port").alias("port"), (F.weekday(sas_date("arrdate")) + 1).alias("weekday")) \
        .agg(F.count(F.lit(1)).alias("arrivals"))
    return decode(counts, F.col("port"), dim_port(labels), "port_name").select("port", "port_name", "weekday",
                                                                                 "arrivals")


def run_port_weekday_arrivals(spark, root):
    return port_weekday_arrivals(_read(spark, root, "arrivals"), _labels(spark, root))


PORT_WEEKDAY_ARRIVALS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM arrivals WHERE arrdate IS NOT NULL AND NOT isnan(arrdate)),
c AS (SELECT i94port AS port, CAST(isodow({_SAS.format(x='arrdate')}) AS INTEGER) AS weekday, count(*) AS arrivals
      FROM d GROUP BY ALL)
SELECT port, p.airport AS port_name, weekday, CAST(arrivals AS BIGINT) AS arrivals
FROM c LEFT JOIN ({DIM_PORT_SQL}) p ON c.port = p.code
"""
