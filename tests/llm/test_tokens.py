"""Encoding and packing against the tokenizers library and sequential packing."""

import bisect
import hashlib
import os
import random
import sys
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm.bpe import RankArrayBpe, encode_documents, load_bpe
from starloom.llm.packing import WordTokens, best_fit_runs, load_tokens, pack_pieces, token_pieces

ODD_TEXTS = ["", " ", "a", "don't  stop\n\n now ", "x<|endoftext|>Y <|startoftext|>z", "é é Straße ΑΣ, ΑΣ", "\x1c\x1c a b",
             "😀 😀😀!!  ...", "word " * 3000, "(a) b,c.D's"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def random_texts(count):
    pick = random.Random(1).choice
    return ["".join(pick("ab'stRE \n\t\x1c1,.éÉ́<|>!Σ") for _ in range(n % 40)) for n in range(count)]


@pytest.mark.parametrize(("name", "load"), [("byte_bpe_50k.json", load_bpe), ("word_bpe_49k.json", load_tokens)])
def test_ids_equal_the_library(name, load):
    library = Tokenizer.from_file(path(name))
    for text in ODD_TEXTS + random_texts(3000):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(load(path(name)).encode(text), "<u4").tolist() == expected, repr(text)


def test_long_words_take_seconds():
    library, letters = Tokenizer.from_file(path("byte_bpe_50k.json")), random.Random(7)
    words = ["".join(letters.choice("acgt") for _ in range(count)) for count in (201, 5_000, 1_000_000)]
    start = time.perf_counter()
    found = [np.frombuffer(load_bpe(path("byte_bpe_50k.json")).encode(x), "<u4").tolist() for x in [*words, "ab" * 3000]]
    assert time.perf_counter() - start < 60
    assert found == [library.encode(x, add_special_tokens=False).ids for x in [*words, "ab" * 3000]]


@pytest.mark.parametrize("kind", [RankArrayBpe, WordTokens])
def test_remembered_words_stay_below_their_limit(kind):
    # Made-up text without blanks or marks: every sentence is a word of its own.
    draw, tokens = random.Random(8), kind(path("byte_bpe_50k.json" if kind is RankArrayBpe else "word_bpe_49k.json"), limit=400_000)
    for _ in range(3000):
        tokens.encode("".join(chr(draw.randrange(0x4E00, 0x5000)) for _ in range(draw.choice([3, 30, 300]))))
        held = [*tokens.items(), *tokens.old.items()]
    assert 0 < sum(sys.getsizeof(word) + sys.getsizeof(ids) for word, ids in held) < 400_000


def test_round_trip_of_documents(spark):
    texts = [*ODD_TEXTS, None, "a"]
    docs = spark.createDataFrame([(n, x, "extra") for n, x in enumerate(texts)], "doc_id long, text string, n_tokens string")
    rows = {x.doc_id: x for x in encode_documents(docs, path("byte_bpe_50k.json")).collect()}
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    for n, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[n].n_tokens == len(ids)
        assert rows[n].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert rows[n].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert encode_documents(docs.limit(0), path("byte_bpe_50k.json")).count() == 0


def sequential_best_fit(lengths, limit):
    """How many sequences best fit needs, one document at a time, longest first."""
    gaps, opened = [], 0
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(gaps, length)
        gap = gaps.pop(at) if at < len(gaps) else limit
        opened += gap == limit
        if gap > length:
            bisect.insort(gaps, gap - length)
    return opened


def test_runs_pack_as_well_as_sequential_best_fit():
    pick = random.Random(2)
    for limit in (10, 97, 4096):
        for most in (limit, limit // 4):
            lengths = [pick.randint(1, most) for _ in range(2000)]
            counts = {x: lengths.count(x) for x in set(lengths)}
            filled = {}
            for length, rank, first, each, offset in best_fit_runs(counts, limit).tolist():
                later = [r for x, r, *_ in best_fit_runs(counts, limit).tolist() if x == length and r > rank] if limit == 10 else []
                assert not later or min(later) > rank
                filled.setdefault(length, []).append((rank, first, each, offset))
            sequences = {}
            for length, runs in filled.items():
                for number in range(counts[length]):
                    rank, first, each, offset = max(x for x in runs if x[0] <= number)
                    nth = number - rank
                    sequences.setdefault(first + nth // each, []).append((offset + nth % each * length, length))
            for places in sequences.values():
                end = 0
                for offset, length in sorted(places):
                    assert offset == end
                    end += length
                assert end <= limit
            assert len(sequences) == sequential_best_fit(lengths, limit)


def test_packed_documents_are_whole_and_gapless(spark):
    texts = [*ODD_TEXTS, None, None, *["same text"] * 50]
    docs = spark.createDataFrame([(n, x, 1) for n, x in enumerate(texts)], "doc_id long, text string, offset int")
    rows = pack_pieces(spark, token_pieces(docs, path("word_bpe_49k.json"), limit=64), limit=64).collect()
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    pieces = {(x.doc_id, x.piece): x for x in rows}
    for n, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 64)):
            part, row = ids[start:start + 64], pieces.pop((n, piece))
            assert (row.start, row.length) == (start, len(part))
            assert row.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
    assert not pieces
    sequences = {}
    for x in rows:
        sequences.setdefault(x.sequence_id, []).append((x.offset, x.length))
    for places in sequences.values():
        ends = np.cumsum([0, *[length for _, length in sorted(places)]])
        assert [offset for offset, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 64
    assert len(sequences) == sequential_best_fit([x.length for x in rows], 64)


def test_packing_nothing(spark):
    docs = spark.range(0).select(F.col("id").alias("doc_id"), F.lit("").alias("text"))
    assert pack_pieces(spark, token_pieces(docs, path("word_bpe_49k.json"))).count() == 0
