"""CSV records from a table of raw text lines.

A stored table of ``(file, line number, line)`` rows is parsed as CSV where a
double-quoted field may hold a line break, so one record can span lines.  A
line starts inside a quoted field when the lines before it in its file hold an
odd number of quote characters.  Only lines with an odd count open or close
such a span; they are rare, so only they are ranked within their file, and the
lines between an opener and its closer are joined to the record that begins
at the opener.  All other lines are records by themselves.  Fields are then
split by Spark's own CSV parser (``from_csv``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Reader options matching RFC 4180 text: a doubled quote inside quotes is one
# quote, blanks are data, and an empty field is NULL.
CSV_OPTIONS = {"escape": '"', "quote": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"}


def assemble_records(lines: DataFrame, file_col: str = "file_path", no_col: str = "line_no",
                     text_col: str = "line") -> DataFrame:
    """``(file_col, no_col, record)``: one row per CSV record, ``no_col`` being
    the line where the record starts and ``record`` its text with the line
    breaks it spans."""
    quotes = F.length(text_col) - F.length(F.regexp_replace(text_col, '"', ""))
    odd = lines.where(quotes % 2 == 1).select(file_col, no_col)
    ranked = odd.withColumn("_k", F.row_number().over(Window.partitionBy(file_col).orderBy(no_col)))
    opens = ranked.where(F.col("_k") % 2 == 1).select(file_col, F.col(no_col).alias("_open"), "_k")
    closes = ranked.where(F.col("_k") % 2 == 0).select(file_col, F.col(no_col).alias("_close"),
                                                       (F.col("_k") - 1).alias("_k"))
    ends = (lines.join(opens.select(file_col).distinct(), file_col, "left_semi")
            .groupBy(file_col).agg(F.max(no_col).alias("_end")))
    spans = (opens.join(closes, [file_col, "_k"], "left").join(ends, file_col, "left")
             .select(file_col, "_open", F.coalesce("_close", "_end").alias("_close")))
    members = spans.select(file_col, "_open", F.explode(F.sequence("_open", "_close")).alias(no_col))
    tagged = lines.select(file_col, no_col, text_col).join(members, [file_col, no_col], "left")
    single = tagged.where(F.col("_open").isNull()).select(file_col, no_col, F.col(text_col).alias("record"))
    multi = (tagged.where(F.col("_open").isNotNull())
             .groupBy(file_col, F.col("_open").alias(no_col))
             .agg(F.sort_array(F.collect_list(F.struct(no_col, text_col))).alias("_parts"))
             .select(file_col, no_col,
                     F.array_join(F.transform("_parts", lambda p: p[text_col]), "\n").alias("record")))
    return single.unionByName(multi)


def parse_records(records: DataFrame, schema: T.StructType, record_col: str = "record",
                  keep: tuple[str, ...] = ("file_path", "line_no")) -> DataFrame:
    """Split CSV record texts into the columns of ``schema`` (all text)."""
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parsed = F.from_csv(F.col(record_col), ddl, CSV_OPTIONS).alias("_r")
    return records.where(F.col(record_col) != "").select(*keep, parsed).select(*keep, "_r.*")


def parse_csv_lines(lines: DataFrame, schema: T.StructType, header: bool = True,
                    file_col: str = "file_path", no_col: str = "line_no", text_col: str = "line") -> DataFrame:
    """CSV records of a lines table as text columns, with file and start line.

    With ``header`` the first line of every file (line number 0) is skipped.
    """
    records = assemble_records(lines, file_col, no_col, text_col)
    if header:
        records = records.where(F.col(no_col) != 0)
    return parse_records(records, schema, keep=(file_col, no_col))
