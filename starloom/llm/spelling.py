"""Spelling variants: words one edit apart, grouped under the commonest spelling.

Two words are near if one inserted, deleted or replaced letter turns one into the
other.  Such an edit leaves one half of the shorter word as it is, so words meet in
blocks that share a half and whose lengths are equal or adjacent.  Within a block,
words are vectors of letter counts.  One matrix product gives the squared distances
of all of them, an edit moves a word by two at most, and the few pairs that close
are compared letter by letter.  Blocks of many letters are cut into parts, and
each pair of parts is a block of its own, so a common beginning or ending is
spread over tasks.

A word's form is its commonest near word, where that is far more frequent.  Forms
are followed to their end, the root, by doubling the steps in every join.

Rows: NULL and too short words are left out; every row is one occurrence, repeated
rows included; of equally common near words the first in code-point order is the
form; words may have any length; an empty table gives no rows; other columns are
ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import scratch_path

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Letters in one part of a block: about a thousand words of usual length.
PART_LETTERS = 8_192
# Columns of a matrix of letter counts. Letters may share a column: that only adds pairs to compare.
COUNTED = 128
# Block entries that one task compares.
TASK_ENTRIES = 200_000
NEAR = "word string, near string, near_n long"


def lower_ascii(text: Column) -> Column:
    """The text with only A-Z lower-cased."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)) \
        .otherwise(F.translate(text, CAPITALS, CAPITALS.lower()))


def letter_runs(docs: DataFrame, min_letters: int = 7, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every longest run of Latin letters of the texts, A-Z lower-cased: the id and ``word``."""
    runs = F.regexp_extract_all(F.col(text), F.lit(rf"[A-Za-zÀ-ÿ]{{{min_letters},}}"), F.lit(0))
    return docs.select(F.col(doc_id), F.explode(runs).alias("word")).select(doc_id, lower_ascii(F.col("word")).alias("word"))


def halves(words: DataFrame) -> DataFrame:
    """Each word's four entries in blocks: by either half, for pairs with longer and with shorter words.

    ``base`` is the length of a block's shorter words.  Blocks are named by a hash
    of their half; words whose halves only share the hash are told apart later.
    """
    length, half = F.length("word"), F.floor(F.col("base") / 2).cast("int")
    shared = F.when(F.col("ending"), F.substr("word", length - F.col("base") + half + 1)) \
        .otherwise(F.substr("word", F.lit(1), half))
    return words.withColumn("base", F.explode(F.array(length, length - 1))) \
        .withColumn("ending", F.explode(F.array(F.lit(False), F.lit(True)))) \
        .withColumn("block", F.xxhash64("base", "ending", shared))


def split_blocks(entries: DataFrame) -> DataFrame:
    """Cut large blocks into parts: an entry appears once for each part that its own part meets."""
    parts = F.ceil(F.sum("base") / PART_LETTERS).cast("int")
    large = entries.groupBy("block").agg(parts.alias("parts")).where("parts > 1")
    own = F.pmod(F.xxhash64("word"), F.coalesce("parts", F.lit(1))).cast("int")
    return entries.join(large, "block", "left").withColumn("part", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))) \
        .select("base", "block", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                "part", "ending", "word", "n")


def letter_codes(words: np.ndarray, width: int) -> np.ndarray:
    """The words' code points, one row each, filled up with zeros."""
    return words.astype(f"U{width}").view(np.uint32).reshape(len(words), width)


def close_pairs(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows whose letter counts have a squared distance of at most two."""
    rows = np.arange(len(codes))[:, None] * COUNTED
    counts = np.bincount((rows + codes % COUNTED)[codes > 0], minlength=len(codes) * COUNTED) \
        .reshape(len(codes), COUNTED).astype(np.float64)
    squares = (counts * counts).sum(1)
    return np.nonzero(np.triu(squares[:, None] + squares - 2 * counts @ counts.T <= 2, 1))


def near_pairs(block: pd.DataFrame) -> pd.DataFrame:
    """All near pairs, in both directions, of whole blocks with one base length."""
    base, words, counts = int(block["base"].iat[0]), block["word"].to_numpy(object), block["n"].to_numpy()
    codes = letter_codes(words, base + 1)
    a, b = close_pairs(codes)
    name, low, high, part = (block[x].to_numpy() for x in ("block", "low", "high", "part"))
    longer = codes[:, base] > 0
    # Two parts meet only each other here; two longer words meet in the block of their own length.
    keep = (name[a] == name[b]) & (low[a] == low[b]) & (high[a] == high[b]) & ~(longer[a] & longer[b]) \
        & ((part[a] != part[b]) | (low[a] == high[a]))
    a, b = a[keep], b[keep]
    a, b = np.where(longer[a], b, a), np.where(longer[a], a, b)
    changed = codes[a, :base] != codes[b, :base]
    moved = codes[a, :base] != codes[b, 1:]
    first = np.where(changed.any(1), changed.argmax(1), base)
    last = np.where(moved.any(1), base - 1 - moved[:, ::-1].argmax(1), -1)
    near = np.where(longer[b], last < first, changed.sum(1) == 1)
    # A pair can share both halves; it counts in the block of its beginning.
    near &= (first < base // 2) == block["ending"].to_numpy()[a]
    a, b = a[near], b[near]
    return pd.DataFrame({"word": np.concatenate([words[a], words[b]]), "near": np.concatenate([words[b], words[a]]),
                         "near_n": np.concatenate([counts[b], counts[a]])})


def compare_whole(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Near pairs of whole, sorted blocks; small ones of one base length share a matrix."""
    sizes = np.diff(np.append(block_starts(rows), len(rows)))
    rows, sizes = rows[np.repeat(sizes > 1, sizes)], sizes[sizes > 1]
    ends, bases = np.cumsum(sizes), rows["base"].to_numpy()
    start = 0
    while start < len(rows):
        most = min(start + PART_LETTERS // bases[start], np.searchsorted(bases, bases[start], side="right"))
        end = ends[max(np.searchsorted(ends, most, side="right") - 1, np.searchsorted(ends, start, side="right"))]
        yield near_pairs(rows.iloc[start:end])
        start = end


def block_starts(rows: pd.DataFrame) -> np.ndarray:
    """Where blocks begin in sorted rows."""
    keys = rows[["block", "low", "high"]].to_numpy()
    return np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(1))[:len(keys)])


def compare_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Near pairs of a sorted partition; a block may continue in the next frame."""
    rest = pd.DataFrame()
    for frame in frames:
        rest = pd.concat([rest, frame], ignore_index=True)
        last = block_starts(rest)[-1]
        yield from compare_whole(rest.iloc[:last])
        rest = rest.iloc[last:]
    if len(rest):
        yield from compare_whole(rest)


def near_words(spark: SparkSession, words: DataFrame) -> DataFrame:
    """All pairs of near words, in both directions: ``word``, ``near`` and ``near_n``.

    ``words`` has distinct words and ``n``, and is read twice.
    """
    entries = halves(words)
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), words.count() * 4 // TASK_ENTRIES)
    return split_blocks(entries).repartition(tasks, "block", "low", "high") \
        .sortWithinPartitions("base", "block", "low", "high").mapInPandas(compare_blocks, NEAR)


def spelling_variants(spark: SparkSession, occurrences: DataFrame, min_letters: int = 7, min_count: int = 2,
                      ratio: int = 10) -> DataFrame:
    """Group the words of ``occurrences``, a table with one ``word`` per row, by their spelling.

    Words of at least ``min_letters`` letters and ``min_count`` occurrences take
    part.  Returns each with ``n``, ``n_near`` (how many near words it has),
    ``form`` and ``form_n`` (the commonest near word, if it occurs at least
    ``ratio`` times as often) and ``root`` (where its forms end).
    """
    if ratio < 2 or min_letters < 2:
        raise ValueError("ratio and min_letters must be at least 2")
    counted, linked = scratch_path(spark, "words"), scratch_path(spark, "near-words")
    occurrences.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")) \
        .where(F.col("n") >= min_count).write.parquet(counted)
    words = spark.read.parquet(counted)
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(spark, words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.order") >= ratio * F.col("n")
    words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.near")).alias("form"),
        F.when(common, -F.col("best.order")).alias("form_n")).write.parquet(linked)
    variants = spark.read.parquet(linked)
    # Each step multiplies the count by the ratio at least, which bounds the longest way to a root.
    most = variants.agg(F.max("form_n")).first()[0]
    steps = 1 + int(math.log(most / min_count, ratio)) if most else 0
    roots = variants.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(max(steps - 1, 0).bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return variants.join(roots, "word", "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
