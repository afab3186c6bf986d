"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

64-bit codes are cut into segments, each with an index of its own.  A search
looks up all segment values within a small radius of the query's, compares the
codes found there exactly, and grows the radius.  After radius r in each of m
segments every code within m * (r + 1) - 1 differing bits has been seen, so a
query is done once its k-th neighbour lies within that distance: the answer is
proven exact without comparing all pairs.  In its last round a query looks up
only as many segments as that proof still needs.

Codes that repeat are folded first, and only their smallest ids are kept: no
answer can need more.

Rows: NULL codes and ids take no part; repeated rows count each on their own;
ties go to the smaller id; where fewer than k other rows exist all of them are
returned; an empty table gives no rows; further columns are ignored.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.session import scratch_path
from starloom.sources.tables import read_table

BITS = 64
NEIGHBOURS = 10
# Codes that share a segment value, on average.  Looking up a value (a shuffled,
# sorted row) costs as much as comparing some fifty codes.
CODES_PER_VALUE = 32


def sign_code(vector: Column) -> Column:
    """The signs of a vector's components as a 64-bit code.

    Component i sets bit i if it is positive; from the 65th on, components fold
    onto the same bits by exclusive or.  NULL for a NULL vector or component.
    """
    one = F.lit(1).cast("long")
    bits = F.transform(vector, lambda x, i: F.when(x > 0, F.call_function("shiftleft", one, i % BITS))
                       .when(x.isNotNull(), F.lit(0).cast("long")))
    return F.aggregate(bits, F.lit(0).cast("long"), lambda code, bit: code.bitwiseXOR(bit))


def cut_segments(codes: int) -> list[tuple[int, int]]:
    """(first bit, width) of the segments for an index of so many codes.

    Segments widen with the logarithm of the number of codes, so a segment value
    is shared by few of them at every size.
    """
    count = max(2, round(BITS / max(4.0, log2(max(codes, 2) / CODES_PER_VALUE))))
    edges = [BITS * k // count for k in range(count + 1)]
    return [(low, high - low) for low, high in zip(edges, edges[1:])]


def segment(code: Column, at: tuple[int, int]) -> Column:
    return F.shiftrightunsigned(code, at[0]).bitwiseAND((1 << at[1]) - 1)


def flips(width: int, radius: int) -> Column:
    """All masks of ``width`` bits with ``radius`` bits set."""
    masks = [sum(1 << bit for bit in bits) for bits in combinations(range(width), radius)]
    return F.array(*map(F.lit, masks)).cast("array<long>")


def segment_values(code: Column, segments: list[tuple[int, int]]) -> Column:
    """The code's segments as an array of (segment, value)."""
    return F.array(*[F.struct(F.lit(n).alias("segment"), segment(code, at).alias("value"))
                     for n, at in enumerate(segments)])


def first_seen_here(seek: Column, code: Column, segments: list[tuple[int, int]], radius: int) -> Column:
    """Whether the column ``segment`` at this radius is the first to bring the two codes together."""
    here, differ = F.col("segment"), seek.bitwiseXOR(code)
    return reduce(Column.__and__, [(here == n) | (F.bit_count(segment(differ, at)) >= radius + (here > n).cast("int"))
                                   for n, at in enumerate(segments)])


def nearest(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("seek").orderBy("distance", "first_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")


def search_codes(spark: SparkSession, known: DataFrame, seeks: DataFrame, k: int) -> DataFrame:
    """The k nearest codes (seek, code, first_id, distance) of every code in ``seeks``.

    ``known`` holds distinct codes (code, first_id) and must be stored.
    """
    total = known.count()
    segments = cut_segments(total)
    index = known.select("code", "first_id", F.inline(segment_values(F.col("code"), segments)))
    widths = [width for _, width in segments]
    wide = F.col("segment").isin([n for n, width in enumerate(widths) if width == max(widths)])
    path = scratch_path(spark, "code-search")
    seeks.select("seek", F.lit(BITS).alias("reach")).write.parquet(f"{path}/open-0")
    done, best = None, None
    for radius in range(max(widths) + 1):
        still = spark.read.parquet(f"{path}/open-{radius}")
        if still.isEmpty():
            break
        needed = F.least(F.lit(len(segments)), F.col("reach") - len(segments) * radius + 1)
        flipped = F.when(wide, flips(max(widths), radius)).otherwise(flips(min(widths), radius))
        looked_up = F.slice(segment_values(F.col("seek"), segments), F.lit(1), needed)
        probes = still.select("seek", "reach", F.inline(looked_up)) \
            .select("seek", "reach", "segment", "value", F.explode(flipped).alias("flip")) \
            .select("seek", "reach", "segment", F.col("value").bitwiseXOR(F.col("flip")).alias("value"))
        distance = F.bit_count(F.col("seek").bitwiseXOR(F.col("code")))
        # The probes grow with the radius, which Spark's size estimate doesn't see:
        # without the hint it might send all of them to every task.
        found = probes.join(index.hint("merge"), ["segment", "value"]) \
            .where((distance <= F.col("reach")) & first_seen_here(F.col("seek"), F.col("code"), segments, radius)) \
            .select("seek", "code", "first_id", distance.alias("distance"))
        if best is not None:
            found = found.unionByName(best.join(still.select("seek"), "seek"))
        nearest(found, k).write.parquet(f"{path}/best-{radius}")
        best = spark.read.parquet(f"{path}/best-{radius}")
        # A query without neighbours so far stays open with the full reach.
        state = still.join(best.groupBy("seek").agg(
            F.count("*").alias("many"), F.max("distance").alias("last")), "seek", "left") \
            .fillna({"many": 0, "last": BITS})
        proven = F.least("reach", F.lit(len(segments) * (radius + 1) - 1))
        closed = ((F.col("many") == k) & (F.col("last") <= proven)) | (F.col("many") >= total)
        state.where(~closed).select("seek", F.when(F.col("many") == k, F.col("last")).otherwise(BITS).alias("reach")) \
            .write.parquet(f"{path}/open-{radius + 1}")
        ended = best.join(state.where(closed).select("seek"), "seek")
        done = ended if done is None else done.unionByName(ended)
    if done is None:
        return known.select(F.col("code").alias("seek"), "code", "first_id", F.lit(0).alias("distance")).limit(0)
    return done


def nearest_codes(spark: SparkSession, rows: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The k rows nearest to each query in differing bits, the query's own row excepted.

    Both tables have an ``id`` and a ``code`` (long).  Returns query_id, rank
    (from 1), id and distance, ties to the smaller id.
    """
    path = scratch_path(spark, "codes")
    rows.where("id IS NOT NULL AND code IS NOT NULL") \
        .withColumn("place", F.row_number().over(Window.partitionBy("code").orderBy("id"))) \
        .where(F.col("place") <= k + 1) \
        .groupBy("code").agg(F.min("id").alias("first_id"), F.sort_array(F.collect_list("id")).alias("ids")) \
        .write.parquet(path)
    folded = spark.read.parquet(path)
    asked = queries.where("id IS NOT NULL AND code IS NOT NULL") \
        .select(F.col("id").alias("query_id"), F.col("code").alias("seek"))
    found = search_codes(spark, folded.select("code", "first_id"), asked.select("seek").distinct(), k + 1)
    answers = found.join(folded.select("code", "ids"), "code").select("seek", "distance", F.explode("ids").alias("id"))
    order = Window.partitionBy("seek").orderBy("distance", "id")
    short = answers.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1).drop("place")
    own = Window.partitionBy("query_id").orderBy("distance", "id")
    return asked.join(short, "seek").where("id <> query_id") \
        .withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "id", "distance")


def run_nearest_codes(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest sign codes of every fiftieth embedding."""
    codes = read_table(spark, root, "embeddings") \
        .select(F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code"))
    return nearest_codes(spark, codes, codes.where("id % 50 = 0")).withColumnRenamed("id", "vec_id")
