"""Token files: ids against the tokenizers library, grammars and files by exact round trips."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from starloom.llm import grammars
from starloom.llm.grammars import Shard, re_pair, read_token_files, shift_crc, symbol_type, write_token_files

ODD_TEXTS = ["", " ", "a", "don't  stop\n\n now ", "x<|endoftext|>Y <|endoftext|> z", "é é Straße ΑΣ, ΑΣ", "\x1c\x1c a b", "a\n\t\tb",
             "😀 😀😀!!  ...", "word, " * 3000, "(a) b,c.D's\nLine. Line\nEnd\n", "x" * 5000]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_the_library(vocabulary, monkeypatch):
    monkeypatch.setattr(grammars, "PASSAGE", grammars.re.compile(r"(?s).{5,}?(?= \S)|.+"))
    pick = random.Random(1).choice
    texts = ["".join(pick("ab'stRE \n\t\x1c1,.éÉ́<|>!\xa0") for _ in range(n % 40)) for n in range(4000)]
    library, encoder = Tokenizer.from_file(vocabulary), grammars.TextIds(vocabulary, limit=20_000)
    for text in ODD_TEXTS + texts:
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected, repr(text)
        assert encoder.later.used <= encoder.later.limit


@pytest.mark.parametrize("ids", [
    [7], [5] * 10_000, [1, 2] * 500, list(range(70_000)) * 2, np.random.default_rng(1).geometric(0.2, 50_000),
    np.random.default_rng(2).integers(0, 50_000, 3000)])
def test_any_range_is_decoded(ids):
    ids = np.array(ids, "<u4")
    terminals, rules, lengths, symbols = re_pair(ids)
    shard = Shard(terminals.astype("<u4").tobytes(), rules.astype("<u4").tobytes(), lengths.astype("<u4").tobytes(),
                  symbols.astype(symbol_type(len(lengths))).tobytes())
    draw = random.Random(3)
    for start in [0, *[draw.randrange(len(ids)) for _ in range(50)]]:
        stop = draw.randint(start + 1, len(ids)) if start else len(ids)
        assert np.array_equal(shard.read(start, stop), ids[start:stop])


def test_frequent_pairs_become_rules():
    terminals, rules, lengths, symbols = re_pair(np.array([3, 9, 4] * 4096, np.uint32))
    assert terminals.tolist() == [3, 4, 9] and len(symbols) < 1000 and lengths.max() > 12


def test_checksums_of_pieces_combine():
    data = random.Random(4).randbytes(5000)
    for cut in (0, 1, 77, 4096, 5000):
        assert shift_crc(zlib.crc32(data[:cut]), len(data) - cut) ^ zlib.crc32(data[cut:]) == zlib.crc32(data)


def test_files_give_back_every_document(spark, tmp_path, vocabulary):
    # Ids are shuffled, one is missing and one is there twice; the word of 5,000 letters spans many shards.
    rows = [(n * 37 % 101, x, "extra") for n, x in enumerate([*ODD_TEXTS, None, "a"])] + [(None, "no id", ""), (37, "again", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    write_token_files(spark, docs, str(tmp_path / "ids"), vocabulary, shard_tokens=97)
    found = sorted(read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda x: x.start)
    library, start = Tokenizer.from_file(vocabulary), 0
    expected = sorted(((doc, *library.encode(text or "", add_special_tokens=False).ids, 0) for doc, text, _ in rows),
                      key=lambda x: -1 if x[0] is None else x[0])
    assert [x.doc_id for x in found] == [x[0] for x in expected]
    for x in found:
        assert x.start == start
        start += x.n_tokens
    as_rows = sorted((str(x.doc_id), x.n_tokens, x.ids_crc32) for x in found)
    assert as_rows == sorted((str(doc), len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for doc, *ids in expected)
    assert read_token_files(spark, str(tmp_path / "ids")).columns == ["doc_id", "start", "n_tokens", "ids_crc32"]


def test_no_documents(spark, tmp_path, vocabulary):
    write_token_files(spark, spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "ids"), vocabulary)
    assert read_token_files(spark, str(tmp_path / "ids")).count() == 0
