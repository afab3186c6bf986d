"""Code lists: ``(format, code, label)`` triples from SAS-style format text.

The text is a table of lines.  A block opens with ``value NAME`` at the start
of a line and ends at the first ``;`` outside quotes; each ``CODE = 'LABEL'``
line inside is a pair.  ``/* … */`` comments are ignored, including ones that
span lines.  Everything is decided per line, except where a comment or block
begins and ends: those boundary lines are few, so only they are ordered as a
whole, and the lines they cover are attached by an equi-join on line number.
Many texts can be parsed in one job; ``doc_cols`` names the column(s) that
tell them apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A CODE = 'LABEL' pair at the start of a line: a quoted or bare code, then a
# quoted label in which '' stands for one quote.
PAIR_PATTERN = r"^\s*('[^']*'|[^=']+?)\s*=\s*'((?:[^']|'')*)'"
BLOCK_START_PATTERN = r"(?i)^\s*value\s+(\S+)"
QUOTED_PATTERN = r"'(?:[^']|'')*'"


def split_code_label(text: Column) -> tuple[Column, Column]:
    """``(code, label)`` of one pair line, or NULLs when it is not a pair.

    The code loses blanks, tabs and single quotes at both ends; the label has
    ``''`` read as one quote and blanks trimmed at both ends.
    """
    matched = text.rlike(PAIR_PATTERN)
    raw_code = F.regexp_extract(text, PAIR_PATTERN, 1)
    raw_label = F.regexp_extract(text, PAIR_PATTERN, 2)
    code = F.regexp_replace(raw_code, r"^[ \t']+|[ \t']+$", "")
    label = F.trim(F.regexp_replace(raw_label, "''", "'"))
    return F.when(matched, code), F.when(matched, label)


def _with_doc_ends(marks: DataFrame, lines: DataFrame, doc: list[str], no_col: str) -> DataFrame:
    """Boundary lines plus one row per text marking its last line, so that a
    comment or block left open runs to the end of its text."""
    ends = lines.groupBy(*doc).agg(F.max(no_col).alias(no_col)).withColumn("_doc_end", F.lit(True))
    return marks.withColumn("_doc_end", F.lit(False)).unionByName(ends, allowMissingColumns=True)


def _strip_comments(lines: DataFrame, doc: list[str], no_col: str) -> DataFrame:
    """Lines with comment text removed, lines wholly inside a comment dropped.

    A comment opened on a line (and not closed on it) ends at the next line
    holding a close, or at the end of the text.
    """
    staged = lines.withColumn("_t", F.regexp_replace(F.col("_t"), r"/\*.*?\*/", ""))
    has_open = F.instr("_t", "/*") > 0
    has_close = F.instr("_t", "*/") > 0
    marks = staged.where(has_open | has_close).select(*doc, no_col, has_open.alias("_o"), has_close.alias("_c"))
    marks = _with_doc_ends(marks, staged, doc, no_col)
    after = Window.partitionBy(*doc).orderBy(no_col).rowsBetween(1, Window.unboundedFollowing)
    spans = (marks.withColumn("_to", F.min(F.when(F.col("_c") | F.col("_doc_end"), F.col(no_col))).over(after))
             .where(F.col("_o")).select(*doc, F.col(no_col).alias("_from"), F.coalesce("_to", F.col(no_col)).alias("_to")))
    covered = (spans.select(*doc, "_from", "_to", F.explode(F.sequence("_from", "_to")).alias(no_col))
               .groupBy(*doc, no_col).agg(F.min("_from").alias("_from"), F.max("_to").alias("_to")))
    tagged = staged.join(covered, [*doc, no_col], "left")
    text = (F.when(F.col("_from").isNull(), F.col("_t"))
            .when(F.col(no_col) == F.col("_from"), F.substring_index("_t", "/*", 1))
            .when(F.col(no_col) == F.col("_to"), F.expr("substr(_t, instr(_t, '*/') + 2)")))
    return tagged.withColumn("_t", text).where(F.col("_t").isNotNull()).drop("_from", "_to")


def code_labels(lines: DataFrame, no_col: str = "line_no", text_col: str = "line",
                doc_cols: Sequence[str] = ()) -> DataFrame:
    """``(format, code, label)``: one row per code of each value block, a
    repeated code keeping its last label."""
    doc = list(doc_cols) or ["_doc"]
    source = lines if doc_cols else lines.withColumn("_doc", F.lit(0))
    base = source.select(*doc, no_col, F.regexp_replace(text_col, r"\r$", "").alias("_t"))
    clean = _strip_comments(base, doc, no_col)
    unquoted = F.regexp_replace("_t", QUOTED_PATTERN, "")
    is_start = F.col("_t").rlike(BLOCK_START_PATTERN)
    # A terminator after the block name on its start line ends the block there.
    is_term = F.instr(F.when(is_start, F.regexp_replace(unquoted, BLOCK_START_PATTERN, "")).otherwise(unquoted),
                      ";") > 0
    marks = clean.where(is_start | is_term).select(
        *doc, no_col, F.when(is_start, F.regexp_extract("_t", BLOCK_START_PATTERN, 1)).alias("format"),
        is_term.alias("_term"))
    marks = _with_doc_ends(marks, clean, doc, no_col)
    following = Window.partitionBy(*doc).orderBy(no_col).rowsBetween(0, Window.unboundedFollowing)
    blocks = (marks.withColumn("_end", F.min(F.when(F.col("_term") | F.col("_doc_end"), F.col(no_col)))
                               .over(following))
              .where(F.col("format").isNotNull())
              .select(*doc, "format", F.col(no_col).alias("_start"), "_end"))
    covered = blocks.select(*doc, "format", "_start", F.explode(F.sequence("_start", "_end")).alias(no_col))
    inside = clean.join(covered, [*doc, no_col], "inner")
    body = F.when(F.col(no_col) == F.col("_start"), F.regexp_replace("_t", BLOCK_START_PATTERN, "")) \
        .otherwise(F.col("_t"))
    code, label = split_code_label(body)
    pairs = inside.select(*doc, "format", no_col, code.alias("code"), label.alias("label")) \
        .where(F.col("code").isNotNull())
    out = (pairs.groupBy(*doc, "format", "code").agg(F.max(F.struct(no_col, "label")).alias("_l"))
           .select(*doc, "format", "code", F.col("_l.label").alias("label")))
    return out if doc_cols else out.drop("_doc")


def decode(df: DataFrame, key: Column, labels: DataFrame, name: str, default: str | None = None) -> DataFrame:
    """Add ``name``: the label of ``key`` in a two-column ``(code, label)``
    table; NULL keys give NULL, unlisted ones ``default``.

    The code list holds one row per code; adaptive execution broadcasts it
    when its measured size is small and shuffles otherwise.
    """
    lab = labels.toDF("_code", "_label")
    joined = df.withColumn("_key", key).join(lab, F.col("_key") == F.col("_code"), "left")
    value = F.when(F.col("_key").isNull(), F.lit(None)).otherwise(F.coalesce("_label", F.lit(default)))
    return joined.withColumn(name, value).drop("_key", "_code", "_label")
