"""Best-fit packing of documents into training sequences of a fixed length.

Documents are tokenised, closed with an end token and range-sorted by length.
Packing then runs in supersteps, longest documents first.  Each superstep takes
all documents of one length and all open gaps, sorted by size: documents go to
the smallest gap that still holds them (their successor in the sorted gaps),
those that want the same gap take it and its equals in the order of their rank,
and the gaps shrink by what they received.  Documents that find no gap open new
sequences.

Lengths are whole numbers up to the sequence length, so documents and gaps of
equal size are interchangeable and are held as runs with a count.  A superstep
therefore touches at most as many runs as there are lengths, whatever the
number of documents; the documents themselves are ranked and placed by
distributed tasks and never meet in one place.

Rows: a NULL text counts as an empty one (its end token is still packed); texts of
more tokens than a sequence are cut into pieces, however long they are;
repeated rows are packed each on their own; an empty table gives no rows;
columns other than the id and the text are ignored.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from tokenizers import Tokenizer

from starloom.llm.remembered import Remembered
from starloom.session import scratch_path
from starloom.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
CACHE_BYTES = 256 << 20
PIECES = "array<struct<piece:int,start:long,length:long,ids_crc32:long>>"


class WordTokens(Remembered):
    """Maps the blank-separated words of a text to their token ids.

    The vocabulary drops white space and never joins words over it, so a text's
    ids are those of its words in a row, and a word met before needs no second
    tokenisation.
    """

    def __init__(self, path: str, limit: int = CACHE_BYTES):
        super().__init__(limit)
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the cores belong to Spark's tasks
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def __missing__(self, word: str) -> bytes:
        ids = self.old.get(word)
        if ids is None:
            if len(word) > 1 and word[:-1].isalpha() and word[-1] in ".,!":
                ids = self[word[:-1]] + self[word[-1]]
            elif word.isalpha() and not word.islower() and word != (lower := word.lower()) and "Σ" not in word:
                ids = self[lower]  # the vocabulary is lower-case
            else:
                ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self.remember(word, ids)
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if text.isascii() and "<|" not in text:  # special tokens keep their case
            text = text.lower()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def load_tokens(path: str) -> WordTokens:
    """The vocabulary, read once per worker process."""
    return WordTokens(path)


def token_pieces(docs: DataFrame, vocabulary: str, limit: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ids and end token, cut into pieces of at most ``limit``.

    Returns the id, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length`` and the CRC-32 of the piece's ids.
    """
    end = np.array(end_token, "<u4").tobytes()

    @pandas_udf(PIECES)
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = load_tokens(vocabulary)
        for texts in batches:
            out = []
            for value in texts:
                ids = tokens.encode(value or "") + end
                out.append([{"piece": at // (4 * limit), "start": at // 4,
                             "length": len(part := ids[at:at + 4 * limit]) // 4, "ids_crc32": zlib.crc32(part)}
                            for at in range(0, len(ids), 4 * limit)])
            yield pd.Series(out)

    return docs.select(F.col(doc_id), F.inline(cut(F.col(text))))


def best_fit_runs(lengths: dict[int, int], limit: int) -> np.ndarray:
    """Where the documents of each length go, as runs over their ranks.

    ``lengths`` counts documents by length.  A run (length, rank, sequence,
    each, offset) says: from ``rank`` on, documents of this length fill the
    sequences from ``sequence`` on, ``each`` of them per sequence, the first at
    ``offset``.  Runs are ordered by length and rank.
    """
    gaps: list[tuple[int, int, int]] = []  # sorted runs of equal gaps: size, first sequence, how many
    runs, opened = [], 0
    for length in sorted(lengths, reverse=True):
        rank, left = 0, lengths[length]
        while left:
            at = bisect_left(gaps, (length, -1, -1))
            if at < len(gaps):
                gap, first, count = gaps.pop(at)
            else:
                gap, first, count = limit, opened, -(-left // (limit // length))
                opened += count
            each = gap // length
            taken, full = min(left, each * count), min(left // each, count)
            runs.append((length, rank, first, each, limit - gap))
            rest = taken - full * each  # documents in a last, partly used sequence
            for size, start, many in ((gap - each * length, first, full),
                                      (gap - rest * length, first + full, 1 if rest else 0),
                                      (gap, first + full + (rest > 0), count - full - (rest > 0))):
                if many and size:
                    insort(gaps, (size, start, many))
            rank, left = rank + taken, left - taken
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def pack_pieces(spark: SparkSession, pieces: DataFrame, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every piece in a sequence: adds ``sequence_id`` and ``offset``.

    ``pieces`` has the columns of ``token_pieces``.  Pieces are stored in the
    shared folder before and after the range sort: sampling for the sort then
    repeats no tokenisation, and ranks stay fixed when executors are lost.  The
    driver gets one count per length and one per partition.
    """
    names = pieces.columns
    order = ["length", *[x for x in names if x != "length"]]
    unsorted, stored = scratch_path(spark, "pieces"), scratch_path(spark, "packing")
    pieces.write.parquet(unsorted)
    spark.read.parquet(unsorted).repartitionByRange(*order).sortWithinPartitions(*order) \
        .select(*names, F.spark_partition_id().alias("sorted_part"),
                F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("sorted_place")) \
        .write.parquet(stored)
    ranked = spark.read.parquet(stored)
    parts = dict(ranked.groupBy("sorted_part").count().collect())
    lengths = dict(sorted(ranked.groupBy("length").count().collect()))
    part_start = np.zeros(max(parts, default=0) + 1, np.int64)
    part_start[1:] = np.cumsum([parts.get(k, 0) for k in range(len(part_start) - 1)])
    length_start = np.zeros(limit + 2, np.int64)
    length_start[1:] = np.cumsum([lengths.get(k, 0) for k in range(limit + 1)])
    runs = best_fit_runs(lengths, limit)
    fixed = spark.sparkContext.broadcast((part_start, length_start, runs))

    @pandas_udf("struct<sequence_id:long,offset:long>")
    def place(part: pd.Series, at: pd.Series, length: pd.Series) -> pd.DataFrame:
        part_start, length_start, runs = fixed.value
        length = length.to_numpy()
        rank = part_start[part.to_numpy()] + at.to_numpy() - length_start[length]
        keys = runs[:, 0] << 44 | runs[:, 1]  # ranks within a length stay below 2**44
        run = runs[np.searchsorted(keys, length << 44 | rank, side="right") - 1]
        nth = rank - run[:, 1]
        return pd.DataFrame({"sequence_id": run[:, 2] + nth // run[:, 3],
                             "offset": run[:, 4] + nth % run[:, 3] * length})

    return ranked.select(*names, place("sorted_part", "sorted_place", "length").alias("placed")) \
        .select(*names, "placed.*")


def run_sequence_packing(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of at most 4,096 tokens."""
    return pack_documents(spark, read_table(spark, root, "documents"))


def pack_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Tokenise and pack ``docs`` with the lower-case word vocabulary."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(spark, token_pieces(docs, vocabulary))
