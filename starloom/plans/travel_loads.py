"""The travel model load and its audits.

The load writes twelve Parquet tables, which replace those of earlier loads, and
derives the population and city-statistics tables from the stored
demographic rows, so their ids agree with it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.codebook import code_labels
from starloom.operators.quality import count_audit, null_profile, reconcile_counts, schema_audit
from starloom.plans import travel
from starloom.plans.travel import (DIM_AIRLINE_SQL, DIM_COUNTRY_SQL, DIM_MODE_SQL, DIM_PERSONAL_SQL, DIM_PORT_SQL,
                                   DIM_STATE_SQL)
from starloom.schemas import TableSpec
from starloom.session import scratch_path
from starloom.sources.readers import scan_csv, scan_lines, scan_parquet
from starloom.sources.sinks import table_ddl, write_concurrently
from starloom.sources.tables import read_table
from starloom.sources.tablestore import Snapshot, StoredTable, TableStore

TRAVEL_TABLES = ["immigration", "personal", "airline", "temperature", "demographic", "population",
                 "city_statistics", "airport", "country", "port", "state", "mode"]


def travel_manifest(spark: SparkSession, out: str) -> dict[str, str]:
    """Where the twelve tables lie that the last load published."""
    tables = TableStore(spark, out).snapshot().tables
    return {name: f"{out.rstrip('/')}/{name}/{tables[name].folders()[0]}" for name in TRAVEL_TABLES}


def load_travel_model(spark: SparkSession, arrivals: DataFrame, temperatures: DataFrame,
                      demographic_lines: DataFrame, airports: DataFrame, code_text: DataFrame,
                      out: str, parallel_writes: int = 4) -> DataFrame:
    """Run the five source stages and write the twelve tables; returns
    ``(table_name, row_count)`` counted on what was written.

    Independent tables are written by concurrent Spark jobs; the tables
    derived from the arrivals and demographic facts are built from their
    stored copies in a second round.  The parsed code list feeds four tables,
    so it is kept in memory for the duration of the load.

    Every load writes new files and publishes its twelve tables together at the
    end; until then readers have those of the load before.
    """
    store = TableStore(spark, out)
    before, written = store.snapshot(), {}

    def write(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write tables concurrently; returns them as stored."""
        folders = write_concurrently({name: (lambda df=df, name=name: store.write(name, df, None)[""])
                                      for name, df in tables.items()}, parallel_writes)
        written.update({name: StoredTable(tables[name].schema.json(), None, {"": [(folder, 0)]})
                        for name, folder in folders.items()})
        return {name: spark.read.parquet(f"{store.root}/{name}/{folder}") for name, folder in folders.items()}

    labels = code_labels(code_text).persist()
    try:
        first = {
            "immigration": travel.fact_immigration(arrivals),
            "temperature": travel.fact_temperature(temperatures),
            "demographic": travel.fact_demographic(demographic_lines),
            "airport": travel.fact_airport(airports),
            "country": travel.dim_country(labels), "port": travel.dim_port(labels),
            "state": travel.dim_state(labels), "mode": travel.dim_mode(labels),
        }
        stored = write(first)
    finally:
        labels.unpersist()
    write({
        "personal": travel.dim_personal(stored["immigration"]),
        "airline": travel.dim_airline(stored["immigration"]),
        "population": travel.dim_population(stored["demographic"]),
        "city_statistics": travel.dim_city_statistics(stored["demographic"]),
    })
    store.publish(Snapshot(written, number=before.number))
    return count_audit(spark, travel_manifest(spark, out))


def audit_travel_output(spark: SparkSession, out: str) -> DataFrame:
    """Columns, types and row counts of the twelve stored tables; a missing
    table raises."""
    paths = travel_manifest(spark, out)
    schema = schema_audit(spark, paths)
    counts = count_audit(spark, paths).withColumnRenamed("row_count", "table_rows")
    return schema.join(counts, "table_name").select("table_name", "column_name", "position", "data_type",
                                                    "table_rows")


def reconcile_travel_counts(spark: SparkSession, arrivals: DataFrame, temperatures: DataFrame,
                            demographic_lines: DataFrame, airports: DataFrame, out: str) -> DataFrame:
    """Source rows against loaded rows for the four fact tables."""
    paths = travel_manifest(spark, out)
    pairs = {
        "immigration": (arrivals, spark.read.parquet(paths["immigration"])),
        "temperature": (temperatures, spark.read.parquet(paths["temperature"])),
        "demographic": (demographic_lines.where(F.col("line_no") != 0), spark.read.parquet(paths["demographic"])),
        "airport": (airports, spark.read.parquet(paths["airport"])),
    }
    return reconcile_counts(pairs)


def fill_report(spark: SparkSession, out: str) -> DataFrame:
    """Per column of every stored table: its rows, and those with a value."""
    parts = []
    for name, path in travel_manifest(spark, out).items():
        profile = null_profile(spark.read.parquet(path))
        parts.append(profile.select(F.lit(name).alias("table_name"), "column_name", F.col("rows").alias("row_count"),
                                    (F.col("rows") - F.col("missing")).alias("filled")))
    return reduce(DataFrame.unionByName, parts)


def load_travel_files(spark: SparkSession, files: str, out: str) -> DataFrame:
    """Load the travel model from delivered files and report how well each column is filled.

    ``files`` holds ``arrivals`` (Parquet), ``city_temperatures`` and
    ``airport_codes`` (CSV with a header), ``demographics.csv`` (separated by
    semicolons) and ``code_list.txt``.  Empty fields are missing values.
    """
    load_travel_model(spark, scan_parquet(spark, f"{files}/arrivals"), scan_csv(spark, f"{files}/city_temperatures"),
                      scan_lines(spark, f"{files}/demographics.csv"), scan_csv(spark, f"{files}/airport_codes"),
                      scan_lines(spark, f"{files}/code_list.txt"), out)
    return fill_report(spark, out)


def append_arrivals(spark: SparkSession, delivery: DataFrame, out: str, month: str) -> dict[str, int]:
    """Append one month's arrivals to the fact and its two dimensions below ``out``.

    Every row joins the fact; the dimensions take the distinct rows they don't
    hold yet.  The fact is written last: a month it holds is complete and adds
    nothing again, one that was cut short is written anew.  Returns the rows
    added to each table.
    """
    fact = travel.fact_immigration(delivery)
    tables = {"personal": travel.dim_personal(fact), "airline": travel.dim_airline(fact), "immigration": fact}
    stored = {}
    for name, rows in tables.items():  # an empty write lets a table be read before its first month
        path, columns = f"{out}/{name}", table_ddl(TableSpec(name, rows.schema))
        rows.limit(0).withColumn("delivery", F.lit(month)).write.mode("append").partitionBy("delivery").parquet(path)
        stored[name] = spark.read.schema(f"{columns}, delivery string").parquet(path)
    if not stored["immigration"].where(F.col("delivery") == month).isEmpty():
        return dict.fromkeys(tables, 0)
    for name, rows in tables.items():
        if name != "immigration":
            rows = rows.subtract(stored[name].where(F.col("delivery") != month).drop("delivery"))
        rows.write.mode("overwrite").parquet(f"{out}/{name}/delivery={month}")
    return {name: spark.read.parquet(f"{out}/{name}/delivery={month}").count() for name in tables}


def append_monthly(spark: SparkSession, arrivals: DataFrame, out: str) -> DataFrame:
    """Deliver the arrivals month by month, in order; report what each added."""
    months = arrivals.select("i94yr", "i94mon").distinct().orderBy("i94yr", "i94mon").collect()
    report = []
    for year, month in months:
        delivery = arrivals.where((F.col("i94yr") == year) & (F.col("i94mon") == month))
        added = append_arrivals(spark, delivery, out, f"{year:g}-{month:g}")
        report.append((year, month, added["immigration"], added["personal"], added["airline"]))
    return spark.createDataFrame(report, "year double, month double, immigration_rows long, personal_rows long, "
                                         "airline_rows long")


# ---------------------------------------------------------------- runners over a table root

def _sources(spark, root):
    return dict(arrivals=read_table(spark, root, "arrivals"),
                temperatures=read_table(spark, root, "city_temperatures"),
                demographic_lines=read_table(spark, root, "demographic_csv"),
                airports=read_table(spark, root, "airport_codes"))


def _loaded(spark, root) -> str:
    out = scratch_path(spark, "travel-model")
    load_travel_model(spark, code_text=read_table(spark, root, "code_list_text"), out=out, **_sources(spark, root))
    return out


def run_travel_model_load(spark, root):
    out = scratch_path(spark, "travel-model")
    return load_travel_model(spark, code_text=read_table(spark, root, "code_list_text"), out=out,
                             **_sources(spark, root))


def run_travel_monthly_append(spark, root):
    return append_monthly(spark, read_table(spark, root, "arrivals"), scratch_path(spark, "monthly-arrivals"))


def run_travel_output_audit(spark, root):
    return audit_travel_output(spark, _loaded(spark, root))


def run_load_count_reconcile(spark, root):
    out = _loaded(spark, root)
    return reconcile_travel_counts(spark, out=out, **_sources(spark, root))


# ---------------------------------------------------------------- equivalent SQL (DuckDB dialect)

def _count(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"


_DEMOGRAPHIC_ROWS = "SELECT * FROM demographic_csv WHERE line_no <> 0"

TRAVEL_MODEL_LOAD_SQL = " UNION ALL ".join([
    _count("immigration", "SELECT * FROM arrivals"), _count("personal", DIM_PERSONAL_SQL),
    _count("airline", DIM_AIRLINE_SQL), _count("temperature", "SELECT * FROM city_temperatures"),
    _count("demographic", _DEMOGRAPHIC_ROWS), _count("population", _DEMOGRAPHIC_ROWS),
    _count("city_statistics", _DEMOGRAPHIC_ROWS), _count("airport", "SELECT * FROM airport_codes"),
    _count("country", DIM_COUNTRY_SQL), _count("port", DIM_PORT_SQL), _count("state", DIM_STATE_SQL),
    _count("mode", DIM_MODE_SQL)])

LOAD_COUNT_RECONCILE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS source_rows, CAST(count(*) AS BIGINT) AS "
    f"loaded_rows, true AS matches FROM ({sql})"
    for name, sql in [("immigration", "SELECT * FROM arrivals"), ("temperature", "SELECT * FROM city_temperatures"),
                      ("demographic", _DEMOGRAPHIC_ROWS), ("airport", "SELECT * FROM airport_codes")])

# The declared columns of the twelve stored tables, in order.
TRAVEL_TABLE_COLUMNS = {
    "immigration": "cic_id double, year double, month double, cit double, res double, port string, "
                   "arr_date double, mode double, address string, dep_date double, age double, visa double, "
                   "total double, entdepd string, matflag string, birth_year double, dtaddto string, "
                   "gender string, airline string, admnum double, fltno string, visatype string",
    "personal": "cic_id double, year double, month double, address string, age double, birth_year double, "
                "gender string",
    "airline": "cic_id double, port string, airline string, visa double, visatype string, dep_date double",
    "temperature": "dt date, avg_temperature double, avg_uncertainty double, city string, country string, "
                   "latitude string, longitude string, id bigint",
    "demographic": "id bigint, city string, state string, median_age double, male_population bigint, "
                   "female_population bigint, total_population bigint, number_of_veterans bigint, "
                   "foreign_born bigint, avg_house_hold_size double, state_code string, race string, total bigint",
    "population": "id bigint, city string, state string, male_population bigint, female_population bigint, "
                  "number_of_veterans bigint, foreign_born bigint, race string",
    "city_statistics": "id bigint, city string, state string, state_code string, total_population bigint, "
                       "avg_house_hold_size double",
    "airport": "ident string, type string, name string, elevation_ft int, continent string, iso_country string, "
               "iso_region string, municipality string, gps_code string, iata_code string, local_code string, "
               "coordinates string, id bigint",
    "country": "code string, country string",
    "port": "code string, airport string",
    "state": "code string, state string",
    "mode": "code string, mode string",
}

_SPEC_ROWS = ", ".join(
    f"('{table}', '{col.split()[0]}', {i + 1}, '{col.split()[1]}')"
    for table, ddl in TRAVEL_TABLE_COLUMNS.items() for i, col in enumerate(c.strip() for c in ddl.split(",")))

TRAVEL_OUTPUT_AUDIT_SQL = f"""
WITH spec(table_name, column_name, position, data_type) AS (VALUES {_SPEC_ROWS}),
counts AS ({TRAVEL_MODEL_LOAD_SQL})
SELECT spec.table_name, spec.column_name, CAST(spec.position AS INTEGER) AS position, spec.data_type,
       counts.row_count AS table_rows
FROM spec JOIN counts ON spec.table_name = counts.table_name
"""
