"""Keyed writes (insert-or-ignore, upserts) and surrogate keys.

Spark has no arrival order, so every operator that depends on it takes an
explicit total ``order``.  "First" and "last" per key are grouped
aggregates (``min``/``max`` of a struct led by the order columns) rather than
windows: they combine map-side, so a key holding a large share of the rows
does not land whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.sources.sinks import store_and_read


def _colname(c) -> str:
    return c if isinstance(c, str) else str(c)


def _ordered_struct(order: Sequence[Column | str], cols: Sequence[str]) -> Column:
    parts = [(F.col(o) if isinstance(o, str) else o).alias(f"_o{i}") for i, o in enumerate(order)]
    parts += [F.col(f"`{c}`").alias(f"_v{i}") for i, c in enumerate(cols)]
    return F.struct(*parts)


def _unpack(name: str, cols: Sequence[str]) -> list[Column]:
    return [F.col(f"{name}._v{i}").alias(c) for i, c in enumerate(cols)]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                  cols: Sequence[str]) -> DataFrame:
    """One row per key holding ``cols`` of the key's first row in ``order``.

    NULL order values sort first, as in an ascending SQL sort with NULLS FIRST.
    """
    return (df.groupBy(*keys).agg(F.min(_ordered_struct(order, cols)).alias("_first"))
            .select(*keys, *_unpack("_first", cols)))


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                 cols: Sequence[str]) -> DataFrame:
    """One row per key holding ``cols`` of the key's last row in ``order``."""
    return (df.groupBy(*keys).agg(F.max(_ordered_struct(order, cols)).alias("_last"))
            .select(*keys, *_unpack("_last", cols)))


def insert_ignore(target: DataFrame, rows: DataFrame, keys: Sequence[str],
                  order: Sequence[Column | str]) -> DataFrame:
    """``INSERT … ON CONFLICT DO NOTHING``: a stored row wins; otherwise the
    first incoming row of the key in ``order``.  Returns the new table."""
    cols = [c for c in target.columns]
    payload = [c for c in cols if c not in keys]
    fresh = first_per_key(rows, keys, order, payload).select(*cols)
    new = fresh.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new)


def upsert_columns(target: DataFrame, rows: DataFrame, keys: Sequence[str],
                   update: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """``ON CONFLICT DO UPDATE SET update = excluded.update``.

    Columns in ``update`` take the value of the last row (even NULL); the
    others keep the first value, stored rows ranking before incoming ones.
    """
    cols = target.columns
    keep = [c for c in cols if c not in keys and c not in update]
    both = _ranked_union(target, rows, cols, order)
    ord_cols = ["_rank"] + [f"_ord{i}" for i in range(len(order))]
    agg = both.groupBy(*keys).agg(
        F.min(_ordered_struct(ord_cols, keep)).alias("_first"),
        F.max(_ordered_struct(ord_cols, list(update))).alias("_last"),
    )
    return agg.select(*keys, *_unpack("_first", keep), *_unpack("_last", update)).select(*cols)


def _ranked_union(target: DataFrame, rows: DataFrame, cols: Sequence[str],
                  order: Sequence[Column | str]) -> DataFrame:
    """Stored rows (rank 0, no order values) followed by incoming rows
    (rank 1, with their order values)."""
    order_cols = [(F.col(o) if isinstance(o, str) else o).alias(f"_ord{i}") for i, o in enumerate(order)]
    incoming = rows.select(*cols, F.lit(1).alias("_rank"), *order_cols)
    stored = target.select(*cols, F.lit(0).alias("_rank"),
                           *[F.lit(None).cast(f.dataType).alias(f.name) for f in incoming.schema.fields[len(cols) + 1:]])
    return stored.unionByName(incoming)


def upsert_rows(target: DataFrame, rows: DataFrame, keys: Sequence[str],
                order: Sequence[Column | str]) -> DataFrame:
    """An insert on an existing key replaces the row: the last row per key in
    ``order`` wins, incoming rows ranking after stored ones."""
    cols = target.columns
    payload = [c for c in cols if c not in keys]
    both = _ranked_union(target, rows, cols, order)
    ord_cols = ["_rank"] + [f"_ord{i}" for i in range(len(order))]
    return last_per_key(both, keys, ord_cols, payload).select(*cols)


def unique_id(df: DataFrame, name: str) -> DataFrame:
    """A BIGINT id unique per row, at least 0; gaps allowed.

    Add it last: the expression is non-deterministic and blocks pushdown.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


def dense_id(df: DataFrame, name: str, order: Sequence[Column | str], bucket: Column,
             start: int = 1, chunk: int = 1_000_000) -> DataFrame:
    """Consecutive ids ``start, start+1, …`` in ``order`` without gaps.

    ``bucket`` must be a deterministic function of the leading order column
    that never decreases along ``order`` (for example the minute of a
    timestamp).  Exact copies of a row are first counted map-side, so the
    numbering sees each distinct row once with its weight; distinct rows are
    numbered within their bucket, and each bucket is offset by the total
    weight of the buckets before it.  Only the per-bucket totals (one row per
    bucket) are ordered as a whole.  A row's copies then take consecutive
    ids, produced in chunks of at most ``chunk`` that are spread over tasks,
    so a group of copies holding a large share of the data never sits in one
    task.  Rows tied on ``order`` take their ids in an unspecified order.

    The counted rows are stored, so that ``df`` is computed once and the bucket
    totals are taken from the stored rows.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    cols = df.columns
    weighted = store_and_read(
        df.withColumn("_bucket", bucket)
        .groupBy(*[F.col(f"`{c}`") for c in cols], "_bucket").agg(F.count(F.lit(1)).alias("_w")), "numbering")
    totals = weighted.groupBy("_bucket").agg(F.sum("_w").alias("_n"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    placed = (weighted.withColumn("_before", F.coalesce(F.sum("_w").over(within), F.lit(0)))
              .join(offsets, "_bucket")
              .withColumn("_first", F.col("_offset") + F.col("_before") + F.lit(start)))
    placed = placed.withColumn("_first", F.col("_first").cast("bigint"))
    single = placed.where(F.col("_w") == 1).withColumn(name, F.col("_first"))
    copies = (placed.where(F.col("_w") > 1)
              .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_w") - 1) / chunk))))
              .repartition("_first", "_chunk")
              .withColumn("_lo", F.col("_first") + F.col("_chunk") * chunk)
              .withColumn("_hi", F.least(F.col("_first") + F.col("_w") - 1, F.col("_lo") + chunk - 1))
              .withColumn(name, F.explode(F.sequence(F.col("_lo").cast("bigint"), F.col("_hi").cast("bigint")))))
    return single.select(*cols, name).unionByName(copies.select(*cols, name))


def previous_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                      value: str, bucket: Column, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the row before each row within its key, in
    ``order`` (NULL for the key's first row).

    Rows are windowed per (key, bucket), where ``bucket`` is a non-decreasing
    function of the leading order column, so one busy key is spread across
    many tasks.  The first row of each bucket takes the last value of the
    key's previous non-empty bucket, found on the one-row-per-bucket summary.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    staged = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order_cols)
    lagged = staged.withColumn("_prev", F.lag(value).over(w)).withColumn("_pos", F.row_number().over(w))
    ordered = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)], F.col(value).alias("_v"))
    tails = staged.groupBy(*keys, "_bucket").agg(F.max(ordered).alias("_tail"))
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    carry = tails.select(*keys, "_bucket", F.lag(F.col("_tail._v")).over(wb).alias("_carry"))
    out = lagged.join(carry, [*keys, "_bucket"], "left")
    return (out.withColumn(name, F.when(F.col("_pos") == 1, F.col("_carry")).otherwise(F.col("_prev")))
            .drop("_bucket", "_prev", "_pos", "_carry"))


def number_in_order(df: DataFrame, path: str, order: Sequence[str], name: str) -> DataFrame:
    """Store ``df`` at ``path`` in one global order and number its rows from 1.

    Rows are sorted into ranges; a row's number is its place in its range plus
    the sizes of the ranges before it, of which there is one per partition.
    """
    place = F.monotonically_increasing_id()
    df.orderBy(*order).select(*df.columns, F.shiftright(place, 33).alias("_part"),
                              place.bitwiseAND((1 << 33) - 1).alias("_place")).write.parquet(path)
    stored = df.sparkSession.read.parquet(path)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.groupBy("_part").count() \
        .select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    return stored.join(F.broadcast(starts), "_part") \
        .select((F.col("_start") + F.col("_place") + 1).alias(name), *df.columns)
