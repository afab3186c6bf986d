"""Profiles of the raw sources: missing values, repeated rows, rule
violations, late records and approximate cardinalities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.timeparts import from_epoch_ms, utc_date
from starloom.operators.quality import (check_constraints, drop_sparse_columns, duplicate_report,
                                        duplicate_summary, is_missing, null_profile)
from starloom.plans.staging import EVENT_REQUIRED
from starloom.plans.travel import demographic_fields
from starloom.schemas import ARRIVAL_FIELDS, DEMOGRAPHIC_FIELDS, LOG_FIELDS, LOG_SCHEMA, TableSpec
from starloom.sources.tables import read_table

RAW_TABLES = ["listen_log", "song_catalog", "event_csv", "arrivals", "city_temperatures", "airport_codes",
              "demographic_csv", "code_list_text"]

# Declared rules of the events staging table.
EVENTS_STAGING_SPEC = TableSpec(name="staging_events", schema=LOG_SCHEMA, not_null=tuple(EVENT_REQUIRED),
                                max_length={"gender": 1})
EVENT_ALLOWED_VALUES = {
    "level": ["free", "paid"],
    "method": ["GET", "PUT"],
    "auth": ["Logged In", "Logged Out", "Guest", "Cancelled"],
}


def null_profile_arrivals(arrivals: DataFrame) -> DataFrame:
    return null_profile(arrivals).drop("position")


def log_constraint_check(log: DataFrame) -> DataFrame:
    """Violations of the events staging rules, one row per (rule, column)."""
    return check_constraints(log.select(*LOG_FIELDS), EVENTS_STAGING_SPEC, allowed=EVENT_ALLOWED_VALUES,
                             integer_text=["userId"])


def late_record_report(log: DataFrame) -> DataFrame:
    """Per log file: records, missing times, late records and how late."""
    file_date = F.to_date(F.regexp_extract("file_path", r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
    rows = log.select("file_path", "ts", file_date.alias("file_date"))
    ts_day = utc_date("ts")
    late = F.col("ts").isNotNull() & (ts_day < F.col("file_date"))
    out = rows.groupBy("file_path", "file_date").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("ts").isNull()).alias("no_ts"),
        F.count_if(late).alias("late_records"),
        F.coalesce(F.max(F.when(late, F.datediff("file_date", ts_day))), F.lit(0)).cast("int").alias("max_days_late"),
        F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    return out.select("file_path", "file_date", "records", "no_ts", "late_records", "max_days_late",
                      from_epoch_ms("_first").alias("first_ts"), from_epoch_ms("_last").alias("last_ts"))


def travel_input_profile(arrivals: DataFrame, temperatures: DataFrame, airports: DataFrame,
                         demographic_lines: DataFrame) -> DataFrame:
    """Missing values per column and repeated rows per travel source."""
    sources = {"arrivals": arrivals, "city_temperatures": temperatures, "airport_codes": airports,
               "demographic_csv": demographic_fields(demographic_lines)}
    parts = []
    for name, df in sources.items():
        prof = null_profile(df, extra=duplicate_summary(df).select("duplicate_rows"))
        parts.append(prof.select(F.lit(name).alias("source"), "column_name", "missing", "rows", "duplicate_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_column_cardinality(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per column: rows, values neither NULL nor NaN, and an HyperLogLog++
    estimate of their distinct count (relative standard deviation ``rsd``).

    Each row is spread into one (column, 64-bit value hash) pair per column
    and grouped by column, so every column gets its own sketch; the sketches
    are combined map-side and only they are shuffled.
    """
    cols = df.columns
    pairs = F.explode(F.array(*[
        F.struct(F.lit(i).alias("_i"), F.when(~is_missing(df, c), F.xxhash64(F.col(f"`{c}`"))).alias("_h"))
        for i, c in enumerate(cols)])).alias("_p")
    per_column = df.select(pairs).groupBy(F.col("_p._i").alias("_i")).agg(
        F.count(F.lit(1)).alias("rows"), F.count("_p._h").alias("non_null"),
        F.approx_count_distinct("_p._h", rsd).cast("double").alias("approx_distinct"))
    names = F.array(*[F.lit(c) for c in cols])
    return per_column.select(F.element_at(names, F.col("_i") + 1).alias("column_name"), "rows", "non_null",
                             "approx_distinct")


# ---------------------------------------------------------------- runners over a table root

def _read(spark, root, name):
    return read_table(spark, root, name)


def run_null_profile_arrivals(spark, root):
    return null_profile_arrivals(_read(spark, root, "arrivals"))


def run_duplicate_report(spark, root):
    return duplicate_report({name: _read(spark, root, name) for name in RAW_TABLES})


def run_drop_sparse_columns(spark, root):
    return drop_sparse_columns(_read(spark, root, "arrivals"))


def run_log_constraint_check(spark, root):
    return log_constraint_check(_read(spark, root, "listen_log"))


def run_late_record_report(spark, root):
    return late_record_report(_read(spark, root, "listen_log"))


def run_travel_input_profile(spark, root):
    return travel_input_profile(_read(spark, root, "arrivals"), _read(spark, root, "city_temperatures"),
                                _read(spark, root, "airport_codes"), _read(spark, root, "demographic_csv"))


def run_approx_column_cardinality(spark, root):
    return approx_column_cardinality(_read(spark, root, "arrivals"))


# ---------------------------------------------------------------- equivalent SQL (DuckDB dialect)


ARRIVAL_DOUBLES = {"cicid", "i94yr", "i94mon", "i94cit", "i94res", "arrdate", "i94mode", "depdate", "i94bir",
                   "i94visa", "count", "biryear", "admnum"}


def _missing_sql(col: str, is_double: bool) -> str:
    q = f'"{col}"'
    return f"{q} IS NULL OR isnan({q})" if is_double else f"{q} IS NULL"


NULL_PROFILE_ARRIVALS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {_missing_sql(c, c in ARRIVAL_DOUBLES)}) AS BIGINT) "
    f"AS missing, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) FILTER (WHERE {_missing_sql(c, c in ARRIVAL_DOUBLES)}) AS DOUBLE) / count(*) AS missing_ratio "
    f"FROM arrivals" for c in ARRIVAL_FIELDS)


def _duplicates_sql(table: str) -> str:
    return (f"SELECT '{table}' AS table_name, CAST(sum(__n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS "
            f"distinct_rows, CAST(sum(__n) - count(*) AS BIGINT) AS duplicate_rows, "
            f"CAST(count(*) FILTER (WHERE __n > 1) AS BIGINT) AS repeated_groups "
            f"FROM (SELECT *, count(*) AS __n FROM {table} GROUP BY ALL)")


DUPLICATE_REPORT_SQL = " UNION ALL ".join(_duplicates_sql(t) for t in RAW_TABLES)

DROP_SPARSE_COLUMNS_SQL = "SELECT " + ", ".join(
    f'"{c}"' for c in ARRIVAL_FIELDS if c not in ("visapost", "occup", "entdepu", "insnum")) + " FROM arrivals"

_RULES = ([("not_null", c, f"{c} IS NULL") for c in EVENT_REQUIRED]
          + [("max_length_1", "gender", "length(gender) > 1"),
             ("integer", "userId", "userId <> '' AND NOT regexp_full_match(userId, '[ \\t]*[0-9]+[ \\t]*')")]
          + [("allowed_values", c, "{} NOT IN ({})".format(c, ", ".join(f"'{v}'" for v in vs)))
             for c, vs in EVENT_ALLOWED_VALUES.items()])

LOG_CONSTRAINT_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{r}' AS rule, '{c}' AS column_name, CAST(count(*) FILTER (WHERE coalesce({cond}, false)) AS BIGINT) "
    f"AS violations, CAST(count(*) AS BIGINT) AS rows FROM listen_log" for r, c, cond in _RULES)

LATE_RECORD_REPORT_SQL = r"""
WITH x AS (SELECT file_path, ts, CAST(regexp_extract(file_path, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS file_date,
                  CAST(make_timestamp(ts * 1000) AS DATE) AS ts_day FROM listen_log)
SELECT file_path, file_date, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE ts IS NULL) AS BIGINT) AS no_ts,
       CAST(count(*) FILTER (WHERE ts_day < file_date) AS BIGINT) AS late_records,
       CAST(coalesce(max(file_date - ts_day) FILTER (WHERE ts_day < file_date), 0) AS INTEGER) AS max_days_late,
       make_timestamp(min(ts) * 1000) AS first_ts, make_timestamp(max(ts) * 1000) AS last_ts
FROM x GROUP BY file_path, file_date
"""

_TEMPERATURE_FIELDS = ["dt", "AverageTemperature", "AverageTemperatureUncertainty", "City", "Country", "Latitude",
                       "Longitude"]
_AIRPORT_FIELDS = ["ident", "type", "name", "elevation_ft", "continent", "iso_country", "iso_region", "municipality",
                   "gps_code", "iata_code", "local_code", "coordinates"]
_DEMOGRAPHIC_VIEW = "(SELECT " + ", ".join(
    f"nullif(string_split(line, ';')[{i + 1}], '') AS \"{c}\"" for i, c in enumerate(DEMOGRAPHIC_FIELDS)) + \
    " FROM demographic_csv WHERE line_no <> 0)"


def _profile_sql(source: str, relation: str, fields: list[str], doubles: set[str]) -> str:
    dup = (f"(SELECT CAST(sum(__n) - count(*) AS BIGINT) FROM (SELECT *, count(*) AS __n FROM {relation} "
           f"GROUP BY ALL))")
    return " UNION ALL ".join(
        f"SELECT '{source}' AS source, '{c}' AS column_name, "
        f"CAST(count(*) FILTER (WHERE {_missing_sql(c, c in doubles)}) AS BIGINT) AS missing, "
        f"CAST(count(*) AS BIGINT) AS rows, {dup} AS duplicate_rows FROM {relation} t" for c in fields)


TRAVEL_INPUT_PROFILE_SQL = " UNION ALL ".join([
    _profile_sql("arrivals", "arrivals", ARRIVAL_FIELDS, ARRIVAL_DOUBLES),
    _profile_sql("city_temperatures", "city_temperatures", _TEMPERATURE_FIELDS, set()),
    _profile_sql("airport_codes", "airport_codes", _AIRPORT_FIELDS, set()),
    _profile_sql("demographic_csv", _DEMOGRAPHIC_VIEW, DEMOGRAPHIC_FIELDS, set()),
])
