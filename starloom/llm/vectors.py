"""Approximate nearest neighbours by balanced posting lists.

A bounded sample is halved again and again, which gives clusters of equal size;
their centroids head the posting lists.  A vector near a border is written to
the lists of all clusters that are almost as near as its nearest one.  The
centroids form a graph in memory: a search walks from a few entry points to
ever nearer ones.  A query then reads every list whose centroid is within a
ratio of its nearest centroid's distance, a fixed share of all lists at least,
and further ones until they hold enough vectors for a full answer; it compares
the vectors there exactly.

The sample and the number of lists are bounded, so the graph fits in every
task; all vectors are indexed.  Equal vectors are folded first and only their
smallest ids are kept, which loses no answer.

Rows: vectors that are NULL, all zero, or hold NULL or non-finite components
take no part, nor do those of another length than most; repeated rows count
each on their own; ties go to the smaller id; where fewer than k others exist
all of them are candidates; an empty table gives no rows; further columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.session import scratch_path
from starloom.sources.tables import read_table

NEIGHBOURS = 10
# Vectors per posting list aimed at, and the most lists there can be.
LIST_VECTORS = 256
MAX_LISTS = 16_384
# Vectors on which the clusters are fitted.
SAMPLE_VECTORS = 65_536
# A vector is also written to clusters this much farther than its nearest, up to
# a number of copies; a query reads all lists this much farther, and at least this
# share of all lists, so that what it finds doesn't shrink as the table grows.
WRITE_RATIO, WRITE_LISTS = 1.04, 4
READ_RATIO, READ_SHARE = 1.15, 0.1
# Distances a scan holds at a time.
SCAN_CELLS = 1 << 22
# Links per centroid, and entry points of the graph.
LINKS, ENTRIES = 24, 32


def halve(points: np.ndarray, parts: int) -> list[np.ndarray]:
    """The centroids of ``parts`` clusters of equal size.

    Each cut is at right angles to the line between two means and leaves the
    sides in proportion to the clusters they still have to give.
    """
    if parts == 1 or len(points) < 2:
        return [points.mean(0)]
    a, b = points[0], points[((points - points[0]) ** 2).sum(1).argmax()]
    for _ in range(6):
        side = points @ (b - a) > ((b * b).sum() - (a * a).sum()) / 2
        if side.all() or not side.any():
            break
        a, b = points[~side].mean(0), points[side].mean(0)
    order = np.argsort(points @ (b - a), kind="stable")
    cut = max(1, min(len(points) - 1, len(points) * (parts // 2) // parts))
    return halve(points[order[:cut]], parts // 2) + halve(points[order[cut:]], parts - parts // 2)


class CentroidGraph:
    """Centroids linked to their nearest ones, searched from fixed entry points."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids.astype(np.float32)
        self.norms = (self.centroids ** 2).sum(1)
        links = min(LINKS, len(centroids) - 1)
        self.links = np.concatenate([
            np.argpartition(self.distances(self.centroids[at:at + 1024]), links, axis=1)[:, :links + 1]
            for at in range(0, len(centroids), 1024)])
        self.entries = np.linspace(0, len(centroids) - 1, min(ENTRIES, len(centroids))).astype(int)

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Squared distances to all centroids, less each vector's own square."""
        return self.norms - 2 * vectors @ self.centroids.T

    def search(self, vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """About the ``count`` nearest centroids of each vector, nearest first, and their distances."""
        vectors = vectors.astype(np.float32)
        count = min(count, len(self.centroids))
        beam = np.tile(self.entries, (len(vectors), 1))
        own, best = (vectors ** 2).sum(1)[:, None], None
        while True:
            linked = self.links[beam[:, :max(8, count // 4)]].reshape(len(vectors), -1)
            near = np.sort(np.concatenate([beam, linked], axis=1))
            apart = self.norms[near] - 2 * np.einsum("nd,nkd->nk", vectors, self.centroids[near])
            apart[:, 1:][near[:, 1:] == near[:, :-1]] = np.inf
            order = np.argsort(apart, axis=1)[:, :max(count, ENTRIES)]
            beam, apart = np.take_along_axis(near, order, 1), np.take_along_axis(apart, order, 1)
            total = np.where(np.isfinite(apart[:, :count]), apart[:, :count], 0).sum()
            if best is not None and total >= best - 1e-3 * len(vectors):
                return beam[:, :count], np.sqrt(np.maximum(apart[:, :count] + own, 0))
            best = total


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def fold_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Distinct usable vectors with their k + 1 smallest ids.

    ``rows`` has an ``id`` and a ``vector`` (array of numbers).
    """
    plain = rows.where("id IS NOT NULL").where(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        & F.exists("vector", lambda x: x != 0))
    return plain.withColumn("place", F.row_number().over(Window.partitionBy("vector").orderBy("id"))) \
        .where(F.col("place") <= k + 1) \
        .groupBy("vector").agg(F.min("id").alias("first_id"), F.sort_array(F.collect_list("id")).alias("ids"))


def fit_centroids(folded: DataFrame) -> np.ndarray:
    """Centroids of clusters of about ``LIST_VECTORS`` vectors, from a bounded sample."""
    total = folded.count()
    vectors = folded.select("vector")
    sample = vectors.sample(min(1.0, SAMPLE_VECTORS / total), seed=1).limit(2 * SAMPLE_VECTORS).toPandas()
    points = matrix((sample if len(sample) else vectors.limit(1).toPandas())["vector"])
    return np.stack(halve(points, max(1, min(MAX_LISTS, len(points), total // LIST_VECTORS))))


def to_lists(rows: DataFrame, choose) -> DataFrame:
    """Each row of (first_id, vector) once per posting list that ``choose`` names.

    ``choose`` gets a matrix of vectors and returns pairs of row and list.
    """
    def spread(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 256):
                part = frame.iloc[at:at + 256]
                row, lists = choose(matrix(part["vector"]))
                yield part.iloc[row].assign(list=lists)

    kind = rows.schema["vector"].dataType.simpleString()
    return rows.select("first_id", "vector").mapInPandas(spread, f"first_id long, vector {kind}, list long")


def lists_to_write(graph: CentroidGraph, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists that hold each vector: its nearest and those almost as near."""
    lists, apart = graph.search(vectors, WRITE_LISTS)
    row, place = np.nonzero(apart <= WRITE_RATIO * apart[:, :1] + 1e-6)
    return row, lists[row, place]


def lists_to_read(graph: CentroidGraph, sizes: np.ndarray, least: int,
                  vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All lists within the ratio or the nearest share, and the next ones until ``least`` entries are read."""
    vectors = vectors.astype(np.float32)
    apart = np.sqrt(np.maximum(graph.distances(vectors) + (vectors ** 2).sum(1)[:, None], 0))
    lists = np.argsort(apart, axis=1)
    apart, held = np.take_along_axis(apart, lists, 1), sizes[lists]
    row, place = np.nonzero((apart <= READ_RATIO * apart[:, :1] + 1e-6) | (held.cumsum(1) - held < least)
                            | (np.arange(len(sizes)) < READ_SHARE * len(sizes)))
    return row, lists[row, place]


def nearest_in_list(seeking: pd.DataFrame, posted: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k posted vectors nearest to each sought one, ties to the smaller id.

    Products of matrices tell which vectors can be among them; only for those
    the distance is computed in full.
    """
    found = [pd.DataFrame({"seek": [], "first_id": [], "distance": []})]
    if len(seeking) and len(posted):
        posted = posted.sort_values("first_id")
        ids, vectors, wanted = posted["first_id"].to_numpy(), matrix(posted["vector"]), matrix(seeking["vector"])
        squares, seeks, step = (vectors ** 2).sum(1), seeking["first_id"].to_numpy(), max(1, SCAN_CELLS // len(ids))
        for at in range(0, len(wanted), step):
            part = wanted[at:at + step]
            rough = squares - 2 * part @ vectors.T
            margin = 1e-9 * (squares.max() + (part ** 2).sum(1))
            bound = np.partition(rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1] + margin
            for seek, vector, near in zip(seeks[at:at + step], part, ~(rough > bound[:, None])):
                near = np.flatnonzero(near)
                apart = np.sqrt(((vectors[near] - vector) ** 2).sum(1))
                best = np.argsort(apart, kind="stable")[:k]
                found.append(pd.DataFrame({"seek": seek, "first_id": ids[near[best]], "distance": apart[best]}))
    return pd.concat(found)


def nearest_vectors(spark: SparkSession, rows: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The k rows found nearest to each query by Euclidean distance, its own row excepted.

    Both tables have an ``id`` and a ``vector``.  Returns query_id, rank (from
    1), id and distance, nearest first, ties to the smaller id.
    """
    path = scratch_path(spark, "vectors")
    fold_vectors(rows, k).write.parquet(f"{path}/all")
    folded = spark.read.parquet(f"{path}/all")
    usual = folded.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    result = "seek long, first_id long, distance double"
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, id long, distance double")
    folded = folded.where(F.size("vector") == usual["size"])
    graph = spark.sparkContext.broadcast(CentroidGraph(fit_centroids(folded)))
    # A query's vector is among the folded ones, whose first id names it.
    asked = queries.where("id IS NOT NULL").select(F.col("id").alias("query_id"), "vector") \
        .join(folded.select("vector", F.col("first_id").alias("seek")), "vector")
    asked.write.parquet(f"{path}/asked")
    asked = spark.read.parquet(f"{path}/asked")
    seeks = asked.select(F.col("seek").alias("first_id"), "vector").dropDuplicates(["first_id"])

    to_lists(folded, lambda x: lists_to_write(graph.value, x)).write.parquet(f"{path}/posted")
    posted = spark.read.parquet(f"{path}/posted")
    held = posted.groupBy("list").count().toPandas()
    sizes = np.zeros(len(graph.value.centroids), np.int64)
    sizes[held["list"]] = held["count"]
    # A vector stands in few lists, so these entries hold k + 1 different ones.
    least, sizes = WRITE_LISTS * (k + 1), spark.sparkContext.broadcast(sizes)
    met = to_lists(seeks, lambda x: lists_to_read(graph.value, sizes.value, least, x)).groupBy("list") \
        .cogroup(posted.groupBy("list")).applyInPandas(lambda x, y: nearest_in_list(x, y, k + 1), result)
    order = Window.partitionBy("seek").orderBy("distance", "first_id")
    near = met.dropDuplicates(["seek", "first_id"]) \
        .withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    answers = near.join(folded.select("first_id", "ids"), "first_id") \
        .select("seek", "distance", F.explode("ids").alias("id"))
    order = Window.partitionBy("seek").orderBy("distance", "id")
    short = answers.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1).drop("place")
    own = Window.partitionBy("query_id").orderBy("distance", "id")
    return asked.select("query_id", "seek").join(short, "seek").where("id <> query_id") \
        .withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "id", "distance")


def run_nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten embeddings found nearest to every hundredth one."""
    rows = read_table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_vectors(spark, rows, rows.where("id % 100 = 0")) \
        .select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))
