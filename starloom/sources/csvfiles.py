"""CSV files of any size, each read by many tasks, also where fields hold line breaks.

A file is read in blocks, so most tasks start in the middle of it, where a line
can be a record or a piece of a quoted field.  Quotes tell: a first pass counts
the lines with an odd number of them in each block, and whether a block begins
within quotes follows from the counts before it.  Tasks then put together the
records of their block.  Only a record that crosses from one block to the next is
joined from its pieces.

Quotes stand around fields and are doubled within them.  A quote that is never
closed makes the rest of its file one record.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.sources.paths import relative_path
from starloom.sources.sinks import store_and_read

# Blanks are data and doubled quotes are one; an empty field is NULL.
FIELD_OPTIONS = {"escape": '"', "quote": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                 "mode": "PERMISSIVE", "multiLine": "true"}
# ``begun`` names the block in which a record that crosses blocks begins.
PIECES = "file string, place long, text string, begun long"


def block_lines(spark: SparkSession, path: str) -> DataFrame:
    """All lines below ``path`` in order, with their file, their block's first byte, and whether they turn quoting."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    return spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path) \
        .select(F.coalesce(F.nullif(relative_path(path), F.lit("")), "_metadata.file_path").alias("file"),
                F.col("_metadata.file_block_start").alias("block"), "value",
                (quotes % 2).alias("turns"))


def open_blocks(lines: DataFrame) -> DataFrame:
    """Blocks that begin within quotes, and in which block that record begins (``begun``)."""
    in_file = Window.partitionBy("file").orderBy("block")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    leaves_open = (F.sum("turns").over(in_file) % 2 == 1) & (F.col("turns") > 0)
    return lines.groupBy("file", "block").agg(F.sum("turns").alias("turns")) \
        .withColumn("opening", F.when(leaves_open, F.col("block"))) \
        .select("file", "block", F.last("opening", ignorenulls=True).over(before).alias("begun"),
                (F.sum("turns").over(before) % 2 == 1).alias("within")) \
        .where("within").drop("within")


class OpenRecord:
    """Lines of a block that may not be a whole record yet."""

    def __init__(self, file: str, block: int, begun: int | None):
        self.file, self.block, self.begun = file, block, begun
        self.place, self.lines, self.seen = block, [], 0

    def take(self, texts: np.ndarray, turns: np.ndarray) -> Iterator[tuple]:
        """Add the block's next lines; returns the records they complete."""
        within = (np.cumsum(turns) + (self.begun is not None)) % 2 == 1
        before = np.append(self.begun is not None, within[:-1])
        for at in np.flatnonzero(~before & ~within):
            yield self.file, self.block + self.seen + int(at), texts[at], None
        start = 0
        for at in np.flatnonzero(turns):
            if within[at]:
                start, self.begun, self.place = at, self.block, self.block + self.seen + int(at)
            else:
                self.lines += texts[start:at + 1].tolist()
                yield from self.close(self.begun if self.begun != self.block else None)
        if self.begun is not None:
            self.lines += texts[start:].tolist()
        self.seen += len(texts)

    def close(self, begun: int | None) -> Iterator[tuple]:
        """The record held so far, or a piece of it if it crosses blocks."""
        if self.lines:
            yield self.file, self.place, "\n".join(self.lines), begun
        self.begun, self.lines = None, []


def join_lines(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Records and pieces of records from the lines of whole blocks, in order.

    A record's place is its block's first byte plus its line in the block, so
    places follow the file.
    """
    open_record = None
    for frame in frames:
        records = []
        for (file, block), rows in frame.groupby(["file", "block"], sort=False):
            if open_record is None or (open_record.file, open_record.block) != (file, block):
                if open_record is not None:
                    records += open_record.close(open_record.begun)
                begun = rows["begun"].iat[0]
                open_record = OpenRecord(file, int(block), None if pd.isna(begun) else int(begun))
            records += open_record.take(rows["value"].to_numpy(object), rows["turns"].to_numpy())
        yield pd.DataFrame(records, columns=["file", "place", "text", "begun"]).astype({"begun": "Int64"})
    if open_record is not None:
        last = list(open_record.close(open_record.begun))
        yield pd.DataFrame(last, columns=["file", "place", "text", "begun"]).astype({"begun": "Int64"})


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The text of every record below ``path``: ``file``, ``place`` (increasing along the file) and ``text``."""
    lines = block_lines(spark, path)
    across = store_and_read(open_blocks(lines), "csv-blocks")  # a row for a block of the files at most
    marked = lines.join(F.broadcast(across), ["file", "block"], "left")
    records = marked.mapInPandas(join_lines, PIECES).where("begun IS NULL").select("file", "place", "text")
    if not across.isEmpty():
        # Only the blocks that such a record touches are read again.
        touched = across.select("file", F.explode(F.array("block", "begun")).alias("block")).distinct()
        pieces = F.array_sort(F.collect_list(F.struct("place", "text")))
        records = records.unionByName(
            marked.join(F.broadcast(touched), ["file", "block"], "left_semi").mapInPandas(join_lines, PIECES)
            .where("begun IS NOT NULL").groupBy("file", "begun")
            .agg(F.min("place").alias("place"), F.array_join(F.transform(pieces, lambda x: x["text"]), "\n").alias("text"))
            .drop("begun"))
    return records.withColumn("text", F.regexp_replace("text", r"\r\z", "")).where("text <> ''")


def read_csv(spark: SparkSession, path: str, sep: str = ",", columns: Sequence[str] | None = None) -> DataFrame:
    """The records of all CSV files below ``path`` as text columns, with ``file`` and ``place``.

    Every file begins with a header, which is left out.  Columns are named by the
    first header unless ``columns`` names them.
    """
    records = csv_records(spark, path)
    if columns is None:
        header = records.where("place = 0").select("text").first()
        columns = next(csv.reader([header["text"]], delimiter=sep)) if header else []
    fields = ", ".join(f"`{x}` string" for x in columns)
    parsed = F.from_csv("text", fields, {**FIELD_OPTIONS, "sep": sep}).alias("fields")
    return records.where("place > 0").select("file", "place", parsed).select("file", "place", "fields.*")
