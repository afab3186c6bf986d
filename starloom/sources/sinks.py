"""Writers: quoted CSV, Parquet (plain, partitioned, versioned, sorted),
typed catalog tables, appends, JDBC and period backfills."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.schemas import TableSpec
from starloom.session import scratch_path

CSV_WRITE_OPTIONS = {"header": "true", "quoteAll": "true", "escape": '"', "quote": '"',
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def sink_csv_quoted(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV parts with a header and every field quoted (quotes doubled)."""
    df.write.options(**CSV_WRITE_OPTIONS).mode(mode).csv(path)


def sink_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Parquet; by default fails if the path exists."""
    df.write.mode(mode).parquet(path)


def store_and_read(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    What several steps use is then computed once, and Spark knows its size
    when it plans the joins that follow.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def sink_partitioned(df: DataFrame, path: str, by: Sequence[str], mode: str = "errorifexists",
                     many_folders: bool = False) -> None:
    """Parquet in one folder per value of ``by``.

    The rebalance hint lets adaptive execution split a partition value that
    holds a large share of rows over several files instead of one task.  It
    deals by bytes, though.  With ``many_folders`` of few rows the time goes into
    making files, so they are spread over all shuffle partitions.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.repartition(tasks, *by) if many_folders else df.hint("rebalance", *by)
    dealt.write.partitionBy(*by).mode(mode).parquet(path)


def write_concurrently(writes: Mapping[str, Callable[[], object]], workers: int = 4) -> dict[str, object]:
    """Run independent writes as concurrent Spark jobs; returns each result.

    Jobs from several threads share the cluster, so small tables do not
    wait behind large ones.
    """
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(fn) for name, fn in writes.items()}
        return {name: f.result() for name, f in futures.items()}


def versioned_path(root: str, name: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/{name}_{run_id}"


def sink_versioned(df: DataFrame, root: str, name: str, run_id: str, by: Sequence[str] = (),
                   many_folders: bool = False) -> str:
    """Write a run's copy of a table to its own path, so earlier runs survive
    and no job overwrites what it reads.  Returns the path."""
    path = versioned_path(root, name, run_id)
    if by:
        sink_partitioned(df, path, by, many_folders=many_folders)
    else:
        sink_parquet(df, path)
    return path


def sink_sorted(df: DataFrame, path: str, keys: Sequence[str], mode: str = "errorifexists") -> None:
    """Store a table ordered by its key: range partitions, sorted within, so
    key lookups skip row groups by their min/max statistics."""
    df.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode(mode).parquet(path)


def table_ddl(spec: TableSpec) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields)


def reset_tables(spark: SparkSession, namespace: str, specs: Sequence[TableSpec], location: str) -> dict[str, str]:
    """Create the namespace (its folder below ``location``), then drop and
    recreate each table empty at a fresh folder below ``location``.  Dropping a
    table leaves its files, so a folder is never used twice.  Returns the table
    names."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{location.rstrip('/')}/_database'")
    names = {}
    for spec in specs:
        full = f"`{namespace}`.`{spec.name}`"
        spark.sql(f"DROP TABLE IF EXISTS {full}")
        spark.sql(f"CREATE TABLE {full} ({table_ddl(spec)}) USING parquet "
                  f"LOCATION '{location.rstrip('/')}/{spec.name}-{uuid.uuid4().hex[:12]}'")
        names[spec.name] = f"{namespace}.{spec.name}"
    return names


def append_table(df: DataFrame, table: str) -> None:
    """Append rows with no key check; a rerun duplicates them.  Columns are
    ordered by the table's schema, since inserts are positional."""
    target = df.sparkSession.table(table).columns
    df.select(*target).write.insertInto(table)


def sink_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", properties: Mapping[str, str] | None = None,
              batch_size: int = 10_000, column_types: str = "") -> None:
    """Load rows into a relational database in batches of inserts.

    ``column_types`` declares columns of a table that the write creates, such
    as ``id VARCHAR(40)``.
    """
    writer = df.write.option("batchsize", str(batch_size))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, mode=mode, properties=dict(properties or {}))


def sql_over_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Name DataFrames as temporary views and query them in SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def load_period(df: DataFrame, path: str, day_col: str, first_day: str, last_day: str) -> None:
    """Replace exactly the day partitions of ``[first_day, last_day]``.

    Rows outside the range are dropped before the write, and dynamic
    partition overwrite replaces only partitions that receive rows, so other
    days are never touched.  A day of the range that is stored but has no
    rows in this load is rewritten empty, so the stored range always equals
    the load; rerunning a range rewrites the same partitions.
    """
    spark = df.sparkSession
    in_range = F.col(day_col).between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    rows = df.where(in_range)
    try:
        stored = spark.read.parquet(path)
        stored_days = {r[0] for r in stored.where(in_range).select(F.col(day_col).cast("date")).distinct().collect()}
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored_days = set()  # nothing was loaded yet
    loaded_days = {r[0] for r in rows.select(day_col).distinct().collect()} if stored_days else set()
    (rows.hint("rebalance", day_col).write.option("partitionOverwriteMode", "dynamic")
     .partitionBy(day_col).mode("overwrite").parquet(path))
    empty = spark.createDataFrame([], rows.drop(day_col).schema)
    for day in sorted(stored_days - loaded_days):
        empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{day_col}={day.isoformat()}")
