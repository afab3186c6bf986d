"""Web archives: write pages as WARC records, read them back, index them in order.

Pages become records of gzipped WARC files.  Pages with equal payloads share
one response record, the others are revisits that refer to it.  Reading an
archive gives a capture run: an index of its records, sorted by URL key and
time.  The runs are merged into one index in global order: every task takes one
range of keys and merges the slices of all runs within it by a loser tree, so a
URL's captures follow each other wherever they were stored.

Rows: a NULL html is an empty payload; a NULL url is left out of the record and
sorts first; repeated pages are each a record; pages of one payload that are all
smaller than the given size are all responses; an empty table gives no rows;
columns other than the id, url and html are ignored.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterable, Iterator
from io import BytesIO

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import scratch_path
from starloom.sources.tables import read_table

# Records per archive file, so that one file fits in a task's memory.
ARCHIVE_RECORDS = 10_000
# Index rows that one merging task takes.
RANGE_ROWS = 500_000
CAPTURED_AT = "2024-01-01T00:00:00Z"
LINE = "\r\n"
INDEX = ("url_key string, captured_at string, page_id long, url string, record_type string, refers_to long, "
         "payload_bytes long, payload_digest string, archive string, record_offset long, record_length long")


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of binary data in upper-case base32.

    Five hex digits are four base-32 digits, which are then renamed to the
    base32 alphabet.
    """
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, 1 + at, 5), 16, 32), 4, "0") for at in range(0, 40, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(spark: SparkSession, pages: DataFrame, path: str, min_revisit_bytes: int = 0,
                   captured_at: str = CAPTURED_AT) -> None:
    """Write one record per page below ``path``.

    ``pages`` has page_id, url and html.  Of pages with equal payloads of at
    least ``min_revisit_bytes``, the one with the largest id is the response.
    """
    payload = F.coalesce("html", F.lit(""))
    captures = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).alias("size"),
                            base32_sha1(payload.cast("binary")).alias("digest"))
    shared = scratch_path(spark, "payloads")
    captures.where(F.col("size") >= min_revisit_bytes).groupBy("digest") \
        .agg(F.max("page_id").alias("response"), F.count("*").alias("copies")).where("copies > 1") \
        .select("digest", "response").write.parquet(shared)
    revisit = F.coalesce(F.col("response") != F.col("page_id"), F.lit(False)) & (F.col("size") >= min_revisit_bytes)
    url = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
                    F.col("size"), F.lit(LINE * 2), F.when(revisit, "").otherwise(F.col("payload")))
    head = F.concat_ws(
        LINE, F.lit("WARC/1.1"), F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.format_string("WARC-Record-ID: <urn:page:%d>", "page_id"), F.lit(f"WARC-Date: {captured_at}"),
        F.concat(F.lit("WARC-Target-URI: "), url), F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisit, F.format_string("WARC-Refers-To: <urn:page:%d>", "response")),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("http")))
    # Each record ends in two line breaks, which the text writer adds.
    captures.join(spark.read.parquet(shared), "digest", "left").withColumn("http", http) \
        .select(F.concat(head, F.lit(LINE * 2), "http").alias("value")) \
        .write.option("compression", "gzip").option("lineSep", LINE * 2) \
        .option("maxRecordsPerFile", ARCHIVE_RECORDS).text(path)


def url_key(url: str) -> str:
    """The sort key of a URL: host names from the top domain down, then the path."""
    found = re.match(r"(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)(?::\d*)?([^#]*)", url, re.IGNORECASE)
    return f"{','.join(reversed(found[1].lower().split('.')))}){found[2] or '/'}" if found else url


def read_records(archive: str, content: bytes) -> Iterator[tuple]:
    """The records of a gzipped WARC file as rows of ``INDEX``."""
    with gzip.GzipFile(fileobj=BytesIO(content)) as file:
        while True:
            start = file.tell()
            if not file.readline():
                return
            head = dict(x.decode().rstrip(LINE).split(": ", 1) for x in iter(file.readline, LINE.encode()))
            http, _, payload = file.read(int(head["Content-Length"])).partition(LINE.encode() * 2)
            end = file.tell()
            file.read(4)
            size, digest = int(http.rpartition(b": ")[2]), head["WARC-Payload-Digest"].removeprefix("sha1:")
            refers_to = head.get("WARC-Refers-To")
            found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            if refers_to is None and (len(payload), found) != (size, digest):
                raise ValueError(f"damaged record at {start} in {archive}")
            url = head.get("WARC-Target-URI")
            yield (url_key(url or ""), head["WARC-Date"], int(head["WARC-Record-ID"][10:-1]), url, head["WARC-Type"],
                   refers_to and int(refers_to[10:-1]), size, digest, archive, start, end - start)


def merge_runs(runs: Iterable[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs by a loser tree.

    Every inner node holds the loser of its match, so the next winner is found
    by replaying the matches between one leaf and the root.
    """
    runs = [iter(x) for x in runs]
    heads, count = [next(x, None) for x in runs], len(runs)

    def beats(a: int, b: int) -> bool:
        return heads[b] is None or heads[a] is not None and heads[a] <= heads[b]

    winners, losers = [0] * count + list(range(count)), [0] * count
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    winner = winners[1] if count else 0
    while count and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = (winner + count) // 2
        while node:
            if beats(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """The index of all archives below ``path``, in order of URL key, time and page."""
    names = [x.split()[0] for x in INDEX.split(", ")]
    key = ["url_key", "captured_at", "page_id"]

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for archive, content in zip(frame["path"], frame["content"]):
                run = sorted(read_records(archive, content), key=lambda x: x[:3])
                rows = pd.DataFrame(run, columns=names).astype({"refers_to": "Int64"})
                yield rows.assign(run=archive, place=range(len(rows)))

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame(columns=[*names, "run", "place"]), *frames], ignore_index=True)
        slices = [zip(x["url_key"], x["captured_at"], x["page_id"], x.index)
                  for _, x in rows.groupby("run", sort=False)]
        yield rows.loc[[x[-1] for x in merge_runs(slices)], names]

    stored = scratch_path(spark, "capture-runs")
    spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content") \
        .mapInPandas(read, f"{INDEX}, run string, place long").write.parquet(stored)
    runs = spark.read.parquet(stored)
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), runs.count() // RANGE_ROWS)
    return runs.repartitionByRange(ranges, *key).sortWithinPartitions("run", "place").mapInPandas(merge, INDEX)


def run_page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages and return the merged index of the archives."""
    path = scratch_path(spark, "archives")
    write_archives(spark, read_table(spark, root, "pages").select("page_id", "url", "html"), path)
    index = index_archives(spark, path)
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key",
                        "captured_at", "archive", "record_offset", "record_length")
