"""Short codes for vectors: product quantisation on whole numbers, exact and repeatable.

Every component becomes a whole number, and vectors are cut into parts of equal
length.  Each part position has a codebook of a few entries, which k-means moves
to the middle of the parts nearest to them.  A vector's code is the index of the
nearest entry for each of its parts.

Parts of one position are sorted along a Hilbert curve and stored in flat blocks,
so a block holds neighbours.  It comes with the box around its parts (their least
and greatest values) and their sum.  In every round, the distances between box and
entries leave a shortlist of entries that can be nearest to some part in the box.
If one is left, the stored sum is all that is needed; otherwise the parts are
compared with the shortlist alone.  All arithmetic is on 64-bit integers, so
results don't depend on the order of rows or on the number of tasks.

Rows: vectors that are NULL or empty, hold a NULL or non-finite component, or one
of 2**16 and more in size (whose squares don't fit), get no code.  Neither do
vectors of another length than the one with the smallest id.  Repeated rows count
each; equal ids are ordered by their vectors, NULL ids come last; fewer vectors
than entries give smaller codebooks; an empty table gives no rows; columns other
than the id, the vector and the label are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from starloom.session import scratch_path
from starloom.sources.tables import read_table

SCALE = 4096
LARGEST = 1 << 16
PARTS = 8
ENTRIES = 16
ROUNDS = 6
# Parts in one block.
BLOCK_PARTS = 256
# Blocks' parts that one task reads in a round.
TASK_PARTS = 1_000_000
# Bits of a place on the Hilbert curve.
CURVE_BITS = 62
BLOCK = "position int, rows binary, numbers binary, low array<long>, high array<long>, total array<long>"


def hilbert_places(points: np.ndarray, bits: int) -> np.ndarray:
    """The places of points on a Hilbert curve through a grid with ``bits`` bits per dimension.

    Works on all points at once, from the coarsest bit to the finest: each bit
    turns or mirrors the finer ones so that neighbouring cells follow each other.
    """
    axes = points.T.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        finer = (1 << bit) - 1
        for axis in axes:
            upper = (axis >> bit & 1).astype(bool)
            swapped = np.where(upper, 0, (axes[0] ^ axis) & finer)
            axes[0] ^= np.where(upper, finer, swapped)
            axis ^= swapped
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    turned = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= turned
    places = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            places = places << 1 | axis >> bit & 1
    return places


def whole_vectors(spark: SparkSession, vectors: DataFrame, vec_id: str, vector: str, label: str, parts: int) -> DataFrame:
    """Usable vectors as whole numbers, stored: ``row``, ``vec_id``, ``label`` and ``numbers``."""
    values, path = F.col(vector).cast("array<double>"), scratch_path(spark, "whole-vectors")
    fits = F.forall(values, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))  # false for NaN, too
    vectors.where(F.col(vector).isNotNull() & (F.size(values) > 0) & (F.size(values) % parts == 0) & fits) \
        .select(F.monotonically_increasing_id().alias("row"), F.col(vec_id).alias("vec_id"), F.col(label).alias("label"),
                F.transform(values, lambda x: F.floor(x * SCALE).cast("int")).alias("numbers")).write.parquet(path)
    stored = spark.read.parquet(path)
    first = in_order(stored).select(F.size("numbers")).first()
    return stored.where(F.size("numbers") == (first[0] if first else 0))


def in_order(whole: DataFrame) -> DataFrame:
    """Vectors by id, equal ids by their numbers."""
    return whole.orderBy(F.col("vec_id").asc_nulls_last(), "numbers")


def make_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Flat blocks of a partition whose parts are sorted by position and place."""
    for frame in frames:
        blocks = []
        for position, rows in frame.groupby("position"):
            for start in range(0, len(rows), BLOCK_PARTS):
                some = rows.iloc[start:start + BLOCK_PARTS]
                numbers = np.stack(some["part"].to_numpy()).astype(np.int64)
                blocks.append((position, some["row"].to_numpy(np.int64).tobytes(), numbers.astype("<i4").tobytes(),
                               numbers.min(0), numbers.max(0), numbers.sum(0)))
        yield pd.DataFrame(blocks, columns=["position", "rows", "numbers", "low", "high", "total"])


def store_blocks(spark: SparkSession, whole: DataFrame, parts: int) -> DataFrame:
    """The parts of all vectors in blocks of neighbours, stored."""
    least, most, count, width = whole.agg(F.min(F.array_min("numbers")), F.max(F.array_max("numbers")), F.count("*"),
                                          F.first(F.size("numbers"))).first()
    width //= parts
    bits = max(1, CURVE_BITS // width)

    @pandas_udf("long")
    def place(part: pd.Series) -> pd.Series:
        grid = (np.stack(part.to_numpy())[:, :CURVE_BITS].astype(np.int64) - least) * (1 << bits) // (most - least + 1)
        return pd.Series(hilbert_places(grid, bits))

    cut = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda n: F.slice("numbers", n * width + 1, width))
    tasks, path = max(int(spark.conf.get("spark.sql.shuffle.partitions")), count * parts // TASK_PARTS), \
        scratch_path(spark, "vector-blocks")
    # The row is part of the order, so that a vector repeated many times is spread over tasks.
    whole.select("row", F.posexplode(cut).alias("position", "part")).withColumn("place", place("part")) \
        .repartitionByRange(tasks, "position", "place", "row").sortWithinPartitions("position", "place", "row") \
        .mapInPandas(make_blocks, BLOCK).write.parquet(path)
    return spark.read.parquet(path)


def nearest_entries(numbers: np.ndarray, low: np.ndarray, high: np.ndarray,
                    entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries that are nearest to some part of a block, and which of them each part takes.

    The second array is empty if all parts take the same.  Of equally near entries
    the first one counts.
    """
    least = (np.maximum(np.maximum(low - entries, entries - high), 0) ** 2).sum(1)
    most = (np.maximum(np.abs(entries - low), np.abs(high - entries)) ** 2).sum(1)
    shortlist = np.flatnonzero(least <= most.min())
    if len(shortlist) == 1:
        return shortlist, np.zeros(0, np.int64)
    return shortlist, ((numbers[:, None] - entries[shortlist]) ** 2).sum(2).argmin(1)


def read_block(row, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A stored block's parts, one per row, and its box."""
    return (np.frombuffer(row.numbers, "<i4").reshape(-1, width).astype(np.int64), np.asarray(row.low, np.int64),
            np.asarray(row.high, np.int64))


def moved_codebooks(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """One round: every entry moves to the middle of the parts nearest to it, rounded down."""
    parts, entries, width = codebooks.shape

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals, counts = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for frame in frames:
            for row in frame.itertuples():
                numbers, low, high = read_block(row, width)
                shortlist, taken = nearest_entries(numbers, low, high, codebooks[row.position])
                if len(taken):
                    np.add.at(totals[row.position], shortlist[taken], numbers)
                    counts[row.position] += np.bincount(shortlist[taken], minlength=entries)
                else:
                    totals[row.position, shortlist[0]] += np.asarray(row.total, np.int64)
                    counts[row.position, shortlist[0]] += len(numbers)
        part, entry, at = np.nonzero(np.broadcast_to(counts[:, :, None] > 0, totals.shape))
        yield pd.DataFrame({"part": part, "entry": entry, "at": at, "total": totals[part, entry, at],
                            "many": counts[part, entry]})

    sums = blocks.mapInPandas(add, "part int, entry int, at int, total long, many long") \
        .groupBy("part", "entry", "at").agg(F.sum("total"), F.sum("many"))
    moved = codebooks.copy()
    for part, entry, at, total, many in sums.collect():  # as many rows as the codebooks have numbers
        moved[part, entry, at] = total // many
    return moved


def assigned_parts(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """The nearest entry of every part: ``row``, ``position``, ``entry`` and squared ``distance``."""
    width = codebooks.shape[2]

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                entries, (numbers, low, high) = codebooks[row.position], read_block(row, width)
                shortlist, taken = nearest_entries(numbers, low, high, entries)
                entry = shortlist[taken if len(taken) else np.zeros(len(numbers), np.int64)]
                yield pd.DataFrame({"row": np.frombuffer(row.rows, np.int64), "position": row.position, "entry": entry,
                                    "distance": ((numbers - entries[entry]) ** 2).sum(1)})

    return blocks.mapInPandas(assign, "row long, position int, entry int, distance long")


def encode_vectors(spark: SparkSession, vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                   rounds: int = ROUNDS, vec_id: str = "vec_id", vector: str = "embedding",
                   label: str = "label") -> DataFrame:
    """Learn codebooks from all vectors and encode every vector with them.

    Codebooks start from the vectors with the smallest ids; there are at most 256
    ``entries``.  Returns the id, ``code`` (two hexadecimal digits per part),
    ``error`` (the squared distance between the vector and what its code stands
    for), ``label_error`` (that of all vectors with its label) and
    ``codebooks_sha256``.
    """
    whole, path = whole_vectors(spark, vectors, vec_id, vector, label, parts), scratch_path(spark, "vector-codes")
    start = [x.numbers for x in in_order(whole).limit(entries).collect()]
    if not start:
        return whole.select(F.col("vec_id").alias(vec_id), F.lit("").alias("code"), F.lit(0).cast("long").alias("error"),
                            F.lit(0).cast("long").alias("label_error"), F.lit("").alias("codebooks_sha256"))
    codebooks = np.array(start, np.int64).reshape(len(start), parts, -1).swapaxes(0, 1)
    blocks = store_blocks(spark, whole, parts)
    for _ in range(rounds):
        codebooks = moved_codebooks(blocks, codebooks)
    digits = [F.lpad(F.lower(F.hex(F.max(F.when(F.col("position") == n, F.col("entry"))))), 2, "0") for n in range(parts)]
    codes = assigned_parts(blocks, codebooks).groupBy("row").agg(F.concat(*digits).alias("code"), F.sum("distance").alias("error"))
    whole.select("row", "vec_id", "label").join(codes, "row").write.parquet(path)
    coded = spark.read.parquet(path)
    errors = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(errors, F.col("label").eqNullSafe(F.col("same"))) \
        .select(F.col("vec_id").alias(vec_id), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def run_vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Encode all embeddings in eight parts of sixteen entries each."""
    return encode_vectors(spark, read_table(spark, root, "embeddings"))
