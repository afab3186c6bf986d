"""Near-duplicate documents by SimHash fingerprints.

Every text gets a 64-bit fingerprint: the majority vote, bit by bit, of the
hashes of its word shingles.  Texts whose fingerprints differ in few bits are
linked, and linked texts form components.

Links are found without comparing all pairs.  A fingerprint is cut into
segments and mapped to the number of set bits in each; the Manhattan distance
of two such vectors never exceeds the number of differing bits.  Distinct
fingerprints are therefore joined on a grid of these vectors, each looking up
the cells within that distance, and only what meets there is compared exactly.
Equal fingerprints are folded first, so thousands of copies cost one row.

Rows: a NULL text counts as an empty one; texts without words have fingerprint
zero and are linked like any other; repeated rows stay, each with its component;
an empty table gives no rows; columns other than the id and the text are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from xxhash import xxh64_intdigest

from starloom.llm.components import connected_components
from starloom.session import scratch_path
from starloom.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Words hashed at a time, so that a very long text needs little memory.
SLICE_WORDS = 100_000
# From this many distinct fingerprints on, a finer grid keeps its cells small.
FINE_GRID_FROM = 1 << 24


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text as a signed 64-bit number.

    Words are runs of characters other than ASCII white space, A-Z in lower
    case; repeated shingles count each time.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total, votes = len(words) - size + 1, np.zeros(64, np.int64)
    for at in range(0, total, SLICE_WORDS):
        part = words[at:min(at + SLICE_WORDS, total) + size - 1]
        shingles = map(b" ".join, zip(*[part[k:] for k in range(size)]))
        hashes = np.array([xxh64_intdigest(x, HASH_SEED) for x in shingles], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<i8")[0])


def fingerprint_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """One (doc_id, bits) row per document; ``bits`` is the fingerprint as a long."""
    @pandas_udf("long")
    def bits(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(x or "", shingle_words) for x in texts], dtype="int64")

    return docs.select(F.col(doc_id).alias("doc_id"), bits(F.col(text)).alias("bits"))


def segment_popcounts(bits: Column, segments: int) -> Column:
    """The vector of set bits per segment, packed into one long.

    Each count stands in the place of its segment, so moving a count by one
    adds or subtracts a fixed number.
    """
    width = 64 // segments
    counts = [F.shiftleft(F.bit_count(F.shiftrightunsigned(bits, k * width).bitwiseAND((1 << width) - 1)).cast("long"),
                          k * width) for k in range(segments)]
    packed = counts[0]
    for count in counts[1:]:
        packed = packed.bitwiseOR(count)
    return packed


def grid_steps(segments: int, max_bits: int) -> list[int]:
    """Packed steps to all cells within ``max_bits``, one of each opposite pair.

    The zero step comes first.
    """
    width, steps = 64 // segments, {0}
    for moved in range(1, min(segments, max_bits) + 1):
        for places in combinations(range(segments), moved):
            for by in product([x for x in range(-max_bits, max_bits + 1) if x], repeat=moved):
                if by[0] > 0 and sum(map(abs, by)) <= max_bits:
                    steps.add(sum(x << (p * width) for x, p in zip(by, places)))
    return sorted(steps, key=lambda x: (x != 0, x))


def near_fingerprints(known: DataFrame, max_bits: int = MAX_BITS, segments: int = 8) -> DataFrame:
    """Links (src, dst) between rows of ``known`` (first_doc, bits; bits distinct)."""
    cells = known.select("first_doc", "bits", segment_popcounts(F.col("bits"), segments).alias("cell"))
    steps = F.array(*[F.lit(x).cast("long") for x in grid_steps(segments, max_bits)])
    seekers = cells.select(F.col("first_doc").alias("src"), F.col("bits").alias("seek"), F.col("cell").alias("home"),
                           F.explode(steps).alias("step")) \
        .select("src", "seek", "home", (F.col("home") + F.col("step")).alias("cell"))
    return seekers.join(cells, "cell") \
        .where((F.bit_count(F.col("seek").bitwiseXOR(F.col("bits"))) <= max_bits)
               & ((F.col("home") != F.col("cell")) | (F.col("seek") < F.col("bits")))) \
        .select("src", F.col("first_doc").alias("dst"))


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's fingerprint (16 hex digits) and component.

    ``component_id`` is the smallest id that can be reached over links of at
    most ``max_bits`` differing bits.
    """
    prints, folded = scratch_path(spark, "fingerprints"), scratch_path(spark, "distinct-fingerprints")
    fingerprint_documents(docs, shingle_words, doc_id, text).write.parquet(prints)
    spark.read.parquet(prints).groupBy("bits").agg(F.min("doc_id").alias("first_doc")).write.parquet(folded)
    known = spark.read.parquet(folded)
    segments = 8 if known.count() < FINE_GRID_FROM else 16
    groups = connected_components(spark, near_fingerprints(known, max_bits, segments))
    labels = known.join(groups, known.first_doc == groups.node, "left") \
        .select("bits", F.coalesce("component", "first_doc").alias("component_id"))
    return spark.read.parquet(prints).join(labels, "bits") \
        .select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints and near-duplicate components of all documents."""
    return near_duplicates(spark, read_table(spark, root, "documents"))
