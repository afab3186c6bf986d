"""Token ids of whole documents in files compressed by Re-Pair grammars.

Documents are sorted by id, encoded, closed with an end id and written one after
the other as a single sequence of ids.  Every record of the files holds a shard of
it.  In a shard, pairs of neighbouring ids that are frequent are replaced by new
symbols, and again pairs of these, until few are left.  A record keeps the rules
and how many ids each symbol stands for, so any range of ids is decoded without
the ids before it.

Files are Parquet, with one record per row; numbers within binary columns are
little-endian:

=============  ================================================================
part, start    the file's part of the order, and the ids before this record in it
n_tokens       ids in this record
terminals      unsigned 32-bit: the ids behind the first symbols
rules          unsigned 32-bit pairs: the two symbols behind each further symbol
lengths        unsigned 32-bit: how many ids each symbol stands for
symbols        the compressed sequence, unsigned, 16-bit where that is enough
documents      per document or piece of one: ``doc_id``, ``tokens`` (ids in this
               record), ``before`` and ``after`` (its ids in other records)
=============  ================================================================

Rows: a NULL text counts as an empty one, which leaves the end id; NULL ids come
first; repeated rows and ids are documents of their own, in any order; texts longer
than a shard continue in the next; an empty table gives no rows; other columns are
ignored.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm.bpe import byte_letters
from starloom.llm.remembered import Remembered
from starloom.session import scratch_path
from starloom.sources.tables import read_table

END_TOKEN = 0
SHARD_TOKENS = 1 << 20
# Text behind one part of the files.
PART_BYTES = 256 << 20
CACHE_BYTES = 288 << 20
# How rare a pair may be in each round to become a rule: the sequence's length over these powers of two.
ROUNDS = (8, 11, 14, 17)
RAREST_PAIR = 8
# Long parts of a text that end before a word, where no token reaches over the blank.
PASSAGE = re.compile(r"(?s).{100000,}?(?= \S)|.+")
DOCUMENTS = "array<struct<doc_id:long,tokens:long,before:long,after:long>>"
RECORD = ("part int, start long, n_tokens long, terminals binary, rules binary, lengths binary, symbols binary, "
          f"documents {DOCUMENTS}")


BYTE_LETTERS = byte_letters()
# ASCII marks that stay together after a word; the apostrophe can begin a contraction.
MARKS = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'


class WordIds(Remembered):
    """The ids of words that follow ``lead``; the tokenizers library encodes each word once.

    Byte-level vocabularies never join letters over the blank or line break before
    a word, so a text's ids are those of its words.
    """

    def __init__(self, tokenizer: Tokenizer, lead: str, limit: int):
        super().__init__(limit)
        self.tokenizer, self.model, self.lead = tokenizer, tokenizer.model, lead.replace(" ", BYTE_LETTERS[32])
        self.gaps = 0

    def __missing__(self, word: str) -> bytes:
        ids = self.old.get(word)
        if ids is None:
            letters = word.rstrip(MARKS)
            if not letters.isalpha():
                if not word or word[-1].isspace() or word[0].isspace() and word[0] != " ":
                    self.gaps += 1  # never remembered, so each one is counted
                    return b""
                # A leading blank stands for marks without one; no word has it.
                lead = "" if word[0] == " " or self.lead == "" else " "
                ids = library_ids(self.tokenizer, lead + word.removeprefix(" "))
            elif letters != word:
                ids = self[letters] + self[" " + word[len(letters):]]
            else:
                # Letters are one word to the vocabulary, so they need no splitting.
                coded = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_LETTERS)
                ids = np.array([x.id for x in self.model.tokenize(self.lead + coded)], "<u4").tobytes()
        self.remember(word, ids)
        return ids


def library_ids(tokenizer: Tokenizer, text: str) -> bytes:
    """The ids of a text as little-endian unsigned 32-bit integers."""
    return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()


class TextIds:
    """Encodes whole texts by a byte-level vocabulary."""

    def __init__(self, path: str, limit: int = CACHE_BYTES):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the cores belong to Spark's tasks
        tokenizer = self.tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.first, self.later = WordIds(tokenizer, "", limit // 4), WordIds(tokenizer, " ", limit // 4 * 3)
        self.line_break = library_ids(tokenizer, "\n")

    def encode(self, text: str) -> bytes:
        gaps = self.first.gaps + self.later.gaps
        lines = []
        for line in text.split("\n"):
            first, *later = line.split(" ")
            lines.append(self.first[first] + b"".join(map(self.later.__getitem__, later)))
        if self.first.gaps + self.later.gaps == gaps:
            return self.line_break.join(lines)
        # White space in a row can be one token, so this text isn't cut into words.
        return b"".join([library_ids(self.tokenizer, x) for x in PASSAGE.findall(text)])


def pair_hash(keys: np.ndarray) -> np.ndarray:
    """A 16-bit hash of pairs held in one number each."""
    return (keys ^ keys >> (8 * keys.itemsize // 2 - 5)).astype(np.uint16)


def re_pair(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Compress ids: their terminals, rules, symbol lengths and symbols.

    Each round replaces all pairs that are frequent enough, from left to right, and
    the next round is content with rarer ones.
    """
    present = np.zeros(int(ids.max(initial=0)) + 1, bool)
    present[ids] = True
    terminals, symbols = np.flatnonzero(present), (np.cumsum(present) - 1).astype("u4")[ids]
    rules, lengths = [np.zeros((0, 2), np.int64)], np.ones(len(terminals), np.int64)
    for power in ROUNDS:
        least = max(len(ids) >> power, RAREST_PAIR)
        bits = 16 if len(lengths) <= 1 << 16 else 32
        keys = symbols.astype(f"u{bits // 4}")
        keys = keys[:-1] << bits | keys[1:]
        # A pair can only be frequent if its hash is.
        hashes = pair_hash(keys)
        at = np.flatnonzero((np.bincount(hashes, minlength=1 << 16) >= least)[hashes])
        ordered = np.sort(keys[at])
        begins = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)])
        pairs = ordered[begins][np.diff(np.append(begins, len(ordered))) >= least]
        # One pair per hash, so that a pair's rule is found without a search; others wait for a later round.
        pairs = pairs[np.unique(pair_hash(pairs), return_index=True)[1]]
        rule_of = np.full(1 << 16, -1)
        rule_of[pair_hash(pairs)] = np.arange(len(pairs))
        rule = rule_of[hashes[at]]
        at, rule = at[rule >= 0], rule[rule >= 0]
        found = pairs[rule] == keys[at]
        at, rule = at[found], rule[found]
        # Of pairs that overlap, every other one is replaced.
        begins = np.flatnonzero(np.diff(at, prepend=-2) > 1)
        even = (np.arange(len(at)) - np.repeat(begins, np.diff(np.append(begins, len(at))))) % 2 == 0
        at, rule = at[even], rule[even]
        symbols[at] = len(lengths) + rule
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols = symbols[kept]
        rules.append(np.stack([pairs >> bits, pairs & ((1 << bits) - 1)], 1).astype(np.int64))
        lengths = np.append(lengths, lengths[rules[-1]].sum(1))
    return terminals, np.concatenate(rules), lengths, symbols


class Shard:
    """The ids of one record, any range of which can be decoded."""

    def __init__(self, terminals: bytes, rules: bytes, lengths: bytes, symbols: bytes):
        terminals, rules = np.frombuffer(terminals, "<u4"), np.frombuffer(rules, "<u4").reshape(-1, 2)
        self.lengths = np.frombuffer(lengths, "<u4").astype(np.int64)
        self.symbols = np.frombuffer(symbols, symbol_type(len(self.lengths)))
        self.ends = np.cumsum(self.lengths[self.symbols])
        # What each symbol stands for, one after the other.
        known = np.arange(len(self.lengths))
        while (wide := known >= len(terminals)).any():
            # Every rule gives way to its two sides, all at once.
            places = np.cumsum(wide + 1)[wide]
            sides = rules[known[wide] - len(terminals)]
            known = np.repeat(known, wide + 1)
            known[places - 2], known[places - 1] = sides[:, 0], sides[:, 1]
        self.expanded, self.begins = terminals[known], np.cumsum(self.lengths) - self.lengths

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to before ``stop``."""
        low, high = np.searchsorted(self.ends, [start, stop - 1], side="right")
        symbols, ends = self.symbols[low:high + 1], self.ends[low:high + 1]
        lengths = self.lengths[symbols]
        first = ends[0] - lengths[0]
        places = np.repeat(self.begins[symbols] - (ends - lengths), lengths) + np.arange(first, ends[-1])
        return self.expanded[places[start - first:stop - first]]


def symbol_type(known: int) -> str:
    """The type of stored symbols where a record has ``known`` different ones."""
    return "<u2" if known <= 1 << 16 else "<u4"


def write_records(path: str, end_token: int, shard_tokens: int):
    """The task that turns a sorted part of the documents into records."""
    end = np.array(end_token, "<u4").tobytes()

    def record(part: int, start: int, pieces: list[tuple], ids: bytes) -> tuple:
        terminals, rules, lengths, symbols = re_pair(np.frombuffer(ids, "<u4"))
        return (part, start, len(ids) // 4, terminals.astype("<u4").tobytes(), rules.astype("<u4").tobytes(),
                lengths.astype("<u4").tobytes(), symbols.astype(symbol_type(len(lengths))).tobytes(),
                [dict(zip(("doc_id", "tokens", "before", "after"), x)) for x in pieces])

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, columns = load_text_ids(path), [x.split()[0] for x in RECORD.split(", ")]
        part = start = 0
        held, size, pieces = [], 0, []
        for frame in frames:
            part = int(frame["part"].iat[0])
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids = encoder.encode(text or "") + end
                total, at = len(ids) // 4, 0
                while at < total:
                    taken = min(total - at, shard_tokens - size)
                    held.append(ids[4 * at:4 * (at + taken)])
                    pieces.append((None if pd.isna(doc_id) else int(doc_id), taken, at, total - at - taken))
                    size, at = size + taken, at + taken
                    if size == shard_tokens:
                        yield pd.DataFrame([record(part, start, pieces, b"".join(held))], columns=columns)
                        start, held, size, pieces = start + size, [], 0, []
        if size:
            yield pd.DataFrame([record(part, start, pieces, b"".join(held))], columns=columns)

    return write


@lru_cache(maxsize=2)
def load_text_ids(path: str) -> TextIds:
    """The vocabulary, read once per worker process."""
    return TextIds(path)


def write_token_files(spark: SparkSession, docs: DataFrame, path: str, vocabulary: str, end_token: int = END_TOKEN,
                      shard_tokens: int = SHARD_TOKENS, doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all texts in ascending order of ``doc_id`` below ``path``.

    ``vocabulary`` is a byte-level tokenizers file that every executor can read.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // PART_BYTES)
    docs.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id") \
        .select(F.spark_partition_id().alias("part"), "doc_id", "text") \
        .mapInPandas(write_records(vocabulary, end_token, shard_tokens), RECORD) \
        .write.option("compression", "zstd").parquet(path)


def shift_crc(crc: int, zeros: int) -> int:
    """What ``crc`` adds to the CRC-32 of its data followed by ``zeros`` further bytes."""
    def times(a: int, b: int) -> int:
        # Polynomials over two elements, the highest power in the lowest bit.
        product = 0
        for bit in range(31, -1, -1):
            product ^= b * (a >> bit & 1)
            b = b >> 1 ^ 0xEDB88320 * (b & 1)
        return product

    power = 1 << 23  # x to the 8th: one byte
    while zeros:
        if zeros & 1:
            crc = times(power, crc)
        power, zeros = times(power, power), zeros >> 1
    return crc


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document of the files below ``path``, from its decoded ids.

    Returns ``doc_id``, ``start`` (the ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` (of all its ids as little-endian unsigned 32-bit integers).
    """
    def decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                shard = Shard(row.terminals, row.rules, row.lengths, row.symbols)
                ids, at, out = memoryview(shard.read(0, row.n_tokens).tobytes()), 0, []
                for x in row.documents:
                    crc = zlib.crc32(ids[4 * at:4 * (at + x["tokens"])])
                    out.append((x["doc_id"], row.offset + row.start + at - x["before"], x["tokens"],
                                shift_crc(crc, 4 * x["after"])))
                    at += x["tokens"]
                yield pd.DataFrame(out, columns=["doc_id", "start", "n_tokens", "ids_crc32"]).astype({"doc_id": "Int64"})

    records = spark.read.parquet(path)
    # One row per part, and a part is a task's output, so this is small enough for every task.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = records.groupBy("part").agg(F.sum("n_tokens").alias("size")) \
        .select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))
    # The checksum of a document in several records is that of its pieces, each moved to its place.
    return records.join(F.broadcast(offsets), "part").mapInPandas(decode, "doc_id long, start long, n_tokens long, ids_crc32 long") \
        .groupBy("doc_id", "start").agg(F.sum("n_tokens").alias("n_tokens"), F.bit_xor("ids_crc32").alias("ids_crc32"))


def run_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' ids to compressed files and describe what these give back."""
    path = scratch_path(spark, "token-files")
    write_token_files(spark, read_table(spark, root, "documents"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, path)
