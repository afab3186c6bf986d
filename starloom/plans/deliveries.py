"""The plays table as deliveries arrive: each is appended by itself, small files are merged on the way.

Deliveries are log files in the order of their names.  The table is split by day;
a late record adds a piece to its own day.  Snapshots say which delivery came last,
so a load that stopped goes on where it was, and readers see whole deliveries only.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.incremental import plays_by_day
from starloom.session import scratch_path
from starloom.sources.tables import read_table
from starloom.sources.tablestore import StoredTable, TableStore

TABLE = "plays"
# Deliveries whose files are written by one job; a day has at most so many small files more.
TOGETHER = 128


def append_deliveries(spark: SparkSession, log: DataFrame, out: str, split: str) -> TableStore:
    """Append the plays of every ``file_path`` of ``log`` to the table below ``out``.

    Deliveries up to the last one stored are skipped.  The log's plays are first
    stored by delivery at ``split``, so that no later step reads the log again.

    Every delivery has files of its own and is published by itself.  A job takes far
    longer than its few rows, though, so the files of many deliveries are written by
    one job, and small files are merged once these deliveries are in the table.
    """
    store = TableStore(spark, out)
    snapshot = store.snapshot()
    known = F.coalesce(F.col("file_path") <= snapshot.marks.get(TABLE, ""), F.lit(False))
    plays = plays_by_day(log).where(~known).withColumn("delivery", F.col("file_path"))
    plays.hint("rebalance", "delivery").write.partitionBy("delivery").parquet(split)
    stored = spark.read.schema(plays.schema).parquet(split)
    waiting = [x[0] for x in stored.select("delivery").distinct().orderBy("delivery").collect()]
    table = StoredTable(plays.drop("delivery").schema.json(), "day")
    for at in range(0, len(waiting), TOGETHER):
        together = waiting[at:at + TOGETHER]
        rows = stored.where(F.col("delivery").between(together[0], together[-1]))
        written = store.write_each(TABLE, rows, "delivery", together, "day")
        for delivery in together:
            grown = store.add_pieces(snapshot, TABLE, snapshot.tables.get(TABLE, table), written[delivery])
            published = store.publish(replace(grown, marks={TABLE: delivery}))
            # Whoever began to read before this step can still finish.
            store.remove_replaced(snapshot, published)
            snapshot = published
        merged = store.merge_pieces(snapshot, TABLE)
        if merged is not snapshot:
            published = store.publish(merged)
            store.remove_replaced(snapshot, published)
            snapshot = published
    return store


def merge_deliveries(store: TableStore) -> None:
    """Merge every day's pieces into one, and drop the replaced files this store wrote."""
    snapshot = store.snapshot()
    if TABLE in snapshot.tables:
        merged = store.merge_pieces(snapshot, TABLE, all_pieces=True)
        store.remove_replaced(merged if merged is snapshot else store.publish(merged))


def plays_by_delivery_day(store: TableStore) -> DataFrame:
    """Per day of the table: plays, how many deliveries brought some, and data files."""
    return store.read(store.snapshot(), TABLE).select("day", "file_path", F.col("_metadata.file_path").alias("data_file")) \
        .groupBy("day").agg(F.count("*").alias("plays"), F.countDistinct("file_path").alias("deliveries"),
                            F.countDistinct("data_file").alias("files"))


def run_plays_table_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Load the activity log delivery by delivery, merge, and describe the table."""
    store = append_deliveries(spark, read_table(spark, root, "listen_log"), scratch_path(spark, "plays-table"),
                              scratch_path(spark, "deliveries"))
    merge_deliveries(store)
    return plays_by_delivery_day(store)


# Equivalent SQL (DuckDB dialect) while no day has a million plays.
PLAYS_TABLE_COMPACTION_SQL = (
    "SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, count(*) AS plays, count(DISTINCT file_path) AS deliveries, "
    "CAST(1 AS BIGINT) AS files FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1")
