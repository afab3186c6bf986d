"""Byte-level BPE encoding and decoding of whole documents.

A word is merged on a contiguous array: its part boundaries and, beside each,
the rank of joining that part with the next.  The smallest rank is found by
scanning the array, its boundary is deleted and the two neighbouring ranks are
refreshed, until no pair can be joined.  For short words the scan beats a heap,
which takes over for long ones, and workers remember the words they have merged.

Rows: a NULL text encodes like an empty one, to no ids; texts and words may have
any length; repeated rows and ids
give repeated results; an empty table gives no rows; columns other than the
id and the text are ignored.  The vocabulary's special tokens are recognised
when they stand in a text, as the tokenizers library does.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from starloom.llm.remembered import Remembered
from starloom.sources.tables import read_table

# Words as byte-level vocabularies split them: contractions, then letters,
# digits or other marks with one leading blank, then the remaining blanks.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CACHE_BYTES = 256 << 20
# Words of more bytes are merged by a heap, as scanning them takes quadratic time.
SHORT_WORD = 200
ENCODED = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary file.

    Printable Latin-1 bytes stand for themselves; the others take the
    code points from 256 on, in order.
    """
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class RankArrayBpe(Remembered):
    """Maps a word to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str, limit: int = CACHE_BYTES):
        super().__init__(limit)
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        vocab, letters = stored["model"]["vocab"], byte_letters()
        self.byte_ids = [vocab[x] for x in letters]
        merges = [x.split(" ") if isinstance(x, str) else x for x in stored["model"]["merges"]]
        self.rank_of = {vocab[left] << 32 | vocab[right]: rank for rank, (left, right) in enumerate(merges)}
        self.joined = [vocab[left + right] for left, right in merges]
        self.specials = {x["content"]: x["id"] for x in stored["added_tokens"]}
        self.special = regex.compile("|".join(f"({regex.escape(x)})" for x in self.specials) or r"(?!)")
        byte_of = {x: b for b, x in enumerate(letters)}
        self.texts = {i: bytes(byte_of[x] for x in token) for token, i in vocab.items() if token not in self.specials}
        self.texts |= {i: token.encode() for token, i in self.specials.items()}

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word: joins the pair of lowest rank, leftmost first."""
        parts = [self.byte_ids[b] for b in word]
        if len(parts) > SHORT_WORD:
            return self.merge_long(parts)
        rank_of, none = self.rank_of.get, len(self.joined)
        ranks = [rank_of(left << 32 | right, none) for left, right in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < none:
            at = ranks.index(best)
            parts[at] = self.joined[best]
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank_of(parts[at - 1] << 32 | parts[at], none)
            if at < len(ranks):
                ranks[at] = rank_of(parts[at] << 32 | parts[at + 1], none)
        return parts

    def merge_long(self, parts: list[int]) -> list[int]:
        """As ``merge``, with the ranks in a heap and the parts linked to their neighbours."""
        rank_of, none, count = self.rank_of.get, len(self.joined), len(parts)
        before, after = list(range(-1, count - 1)), list(range(1, count + 1))
        heap = [rank << 40 | at for at, pair in enumerate(zip(parts, parts[1:]))
                if (rank := rank_of(pair[0] << 32 | pair[1], none)) < none]
        heapify(heap)
        while heap:
            best = heappop(heap)
            rank, at = best >> 40, best & (1 << 40) - 1
            right = after[at]
            # Entries of pairs that are gone are still in the heap.
            if parts[at] < 0 or right == count or rank_of(parts[at] << 32 | parts[right]) != rank:
                continue
            parts[at], parts[right] = self.joined[rank], -1
            after[at] = after[right]
            if after[at] < count:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < count \
                        and (rank := rank_of(parts[left] << 32 | parts[after[left]], none)) < none:
                    heappush(heap, rank << 40 | left)
        return [x for x in parts if x >= 0]

    def __missing__(self, chunk: str) -> bytes:
        ids = self.old.get(chunk)
        if ids is None:
            if chunk[1:-1].isalpha() and (chunk[0] == " " or chunk[0].isalpha()):
                # Most chunks are a word, or a word and one mark.
                words = [chunk] if chunk[1:].isalpha() else [chunk[:-1], chunk[-1]]
            else:
                words = WORD.findall(chunk)
            if len(words) == 1:
                parts = self.merge(chunk.encode())
                ids = pack(f"<{len(parts)}I", *parts)
            else:
                ids = b"".join([self[word] for word in words])
        self.remember(chunk, ids)
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        out, last = [], 0
        for found in self.special.finditer(text) if "<|" in text else ():
            out += [self.encode_plain(text[last:found.start()]), np.array(self.specials[found[0]], "<u4").tobytes()]
            last = found.end()
        return b"".join([*out, self.encode_plain(text[last:])])

    def encode_plain(self, text: str) -> bytes:
        """The ids of a text without special tokens.

        No word reaches from a mark over a blank, so a text falls apart before
        every blank that follows a mark and precedes one.  Runs of blanks stay
        together with the chunk before them.
        """
        first, *rest = text.split(" ")
        chunks = [first, *[" " + x for x in rest]]
        if "" in rest or not first or any(map(str.isspace, {x[-1] for x in chunks})):
            whole, chunks = chunks, []
            for x in whole:
                if chunks and (not chunks[-1] or chunks[-1][-1].isspace()):
                    chunks[-1] += x
                else:
                    chunks.append(x)
        return b"".join(map(self.__getitem__, chunks))

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.texts.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_bpe(path: str) -> RankArrayBpe:
    """The vocabulary, read once per worker process."""
    return RankArrayBpe(path)


def encode_documents(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every text: one row per row of ``docs``.

    ``vocabulary`` is the path of a byte-level tokenizers file that every
    executor can read.  Returns the id, ``n_tokens``, and the SHA-256 of the
    ids (little-endian unsigned 32-bit) and of the text decoded from them.
    """
    @pandas_udf(ENCODED)
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = load_bpe(vocabulary)
        for texts in batches:
            rows = []
            for value in texts:
                ids = bpe.encode(value or "")
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                             hashlib.sha256(bpe.decode(ids).encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(doc_id), encoded(F.col(text)).alias("encoded")).select(doc_id, "encoded.*")


def run_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with the byte-level vocabulary and decode it again."""
    return encode_documents(read_table(spark, root, "documents"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
