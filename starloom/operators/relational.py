"""Filters, projections, de-duplication, joins and sorts.

These are thin, declarative compositions of DataFrame calls so that Catalyst
can push filters and projections into the scans and choose join strategies
(broadcast only when the runtime size of a side is measured small by AQE).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.sources.sinks import store_and_read


def filter_plays(log: DataFrame, page_col: str = "page") -> DataFrame:
    """Rows whose page is exactly ``NextSong`` (case-sensitive; NULL dropped)."""
    return log.where(F.col(page_col) == "NextSong")


def filter_nonempty(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is neither NULL nor the empty string (no trimming)."""
    return df.where(F.col(col) != "")


def select_rename(df: DataFrame, mapping: Mapping[str, str] | Sequence[tuple[str, str]]) -> DataFrame:
    """Project and rename: ``{new_name: source_column}`` in output order.

    Source names may hold spaces or hyphens.
    """
    pairs = mapping.items() if isinstance(mapping, Mapping) else mapping
    return df.select([F.col(f"`{src}`").alias(new) for new, src in pairs])


def select_positions(df: DataFrame, positions: Sequence[int], names: Sequence[str]) -> DataFrame:
    """Pick columns by ordinal and name them."""
    cols = df.columns
    return df.select([F.col(f"`{cols[i]}`").alias(n) for i, n in zip(positions, names)])


def conform(df: DataFrame, schema: T.StructType, lenient: bool = True) -> DataFrame:
    """Cast and order columns to a declared schema.

    Empty strings become NULL for non-text targets; ``lenient`` uses
    ``try_cast`` so text that does not parse gives NULL instead of failing.
    """
    out = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if not isinstance(f.dataType, T.StringType):
            c = F.when(c.cast("string") != "", c)
            c = c.try_cast(f.dataType) if lenient else c.cast(f.dataType)
        out.append(c.alias(f.name))
    return df.select(out)


def key_lookup(df: DataFrame, columns: Sequence[str], **key) -> DataFrame:
    """Equality on a full key or key prefix, then a projection."""
    cond = F.lit(True)
    for k, v in key.items():
        cond = cond & (F.col(k) == F.lit(v))
    return df.where(cond).select(*columns)


def dedupe_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Remove exact repeats over ``cols`` (all columns by default); NULLs equal.

    The aggregate is computed map-side first, so a heavily repeated row
    collapses before the shuffle.
    """
    return df.dropDuplicates(list(cols)) if cols else df.dropDuplicates()


def row_digest(fields: Sequence[str]) -> list[Column]:
    """Two hashes, 96 bits together, that tell rows apart by all of ``fields``."""
    values = [F.col(f"`{x}`") for x in fields]
    # Hashes skip NULLs, so which fields are NULL is part of the digest.
    nulls = F.concat(*[x.isNull().cast("int").cast("string") for x in values])
    return [F.xxhash64(nulls, *values), F.hash(*reversed(values), nulls)]


def distinct_records(df: DataFrame, fields: Sequence[str], *columns: str) -> DataFrame:
    """``columns`` of every record, repeats removed that are equal in all ``fields``.

    Records are compared by a digest, so only that and the wanted columns are
    shuffled.
    """
    one, two = row_digest(fields)
    return df.select(one.alias("_one"), two.alias("_two"), *columns).distinct().select(*columns)


def distinct_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """DISTINCT over a projection."""
    return df.select(*cols).distinct()


def max_per_key(df: DataFrame, keys: Sequence[str], col: str, name: str | None = None) -> DataFrame:
    """Largest ``col`` per key."""
    return df.groupBy(*keys).agg(F.max(col).alias(name or col))


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def sort_rows(df: DataFrame, col: str, descending: bool = False) -> DataFrame:
    """Global sort on one column (a range exchange, then local sorts)."""
    return df.orderBy(F.col(col).desc() if descending else F.col(col).asc())


def sort_composite(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Global sort on several columns, compared in order."""
    return df.orderBy(*cols)


def ordered_partition(df: DataFrame, columns: Sequence[str], by: Sequence[str], **key) -> DataFrame:
    """One key's rows in clustering order, with a 1-based ``position`` column."""
    rows = df.where(_key_cond(key))
    w = Window.partitionBy(*key.keys()).orderBy(*by)
    return rows.select(*columns, F.row_number().over(w).alias("position"))


def _key_cond(key: Mapping[str, object]) -> Column:
    cond = F.lit(True)
    for k, v in key.items():
        cond = cond & (F.col(k) == F.lit(v))
    return cond


def preview(df: DataFrame, n: int, order: Sequence[str] | None = None) -> DataFrame:
    """Any ``n`` rows, or the first ``n`` in ``order`` (a top-k, not a sort)."""
    return df.orderBy(*order).limit(n) if order else df.limit(n)


def _eq_cond(left: DataFrame, right: DataFrame, on: Iterable[tuple[str, str]]) -> Column:
    cond = None
    for lcol, rcol in on:
        c = left[lcol] == right[rcol]
        cond = c if cond is None else cond & c
    return cond


def match_inner(events: DataFrame, catalog: DataFrame, on: Sequence[tuple[str, str]]) -> DataFrame:
    """Inner equi-join; misses dropped, several matches multiply the row."""
    return events.join(catalog, _eq_cond(events, catalog, on), "inner")


def match_left(events: DataFrame, catalog: DataFrame, on: Sequence[tuple[str, str]]) -> DataFrame:
    """Left equi-join; misses kept with NULLs, several matches multiply the row."""
    return events.join(catalog, _eq_cond(events, catalog, on), "left")


def lookup_first(events: DataFrame, index: DataFrame, on: Sequence[tuple[str, str]],
                 pick: Sequence[str]) -> DataFrame:
    """At most one match per event, misses kept: the row count never changes.

    The index is reduced to one row per key first (the smallest ``pick``
    struct wins), so the join is many-to-one.  The reduced index is stored: the
    join then shuffles both sides for itself alone, which lets adaptive
    execution split a key that holds a large share of the events.
    """
    rkeys = [r for _, r in on]
    reduced = store_and_read(
        index.groupBy(*rkeys).agg(F.min(F.struct(*pick)).alias("_pick"))
        .select(*rkeys, *[F.col(f"_pick.{p}").alias(p) for p in pick]), "lookup-index")
    joined = events.join(reduced, _eq_cond(events, reduced, on), "left")
    return joined.drop(*[reduced[r] for r in rkeys])


def latest_per_key(df: DataFrame, keys: Sequence[str], ts: str, where: Column | None = None) -> DataFrame:
    """Rows whose ``ts`` equals the largest ``ts`` of their key among rows
    satisfying ``where`` (ties kept; ``where`` applies only to the maximum).

    The maximum is a grouped aggregate joined back on ``(keys, ts)``, so a key
    holding many rows is spread across tasks by its timestamps.
    """
    cond = where if where is not None else F.lit(True)
    latest = (df.where(cond).groupBy(*keys).agg(F.max(ts).alias("_latest_ts"))
              .where(F.col("_latest_ts").isNotNull()))
    on = [F.col(f"l.{k}") == F.col(f"r.{k}") for k in keys] + [F.col(f"l.{ts}") == F.col("r._latest_ts")]
    return (df.alias("l").join(latest.alias("r"), on, "inner").select("l.*"))
