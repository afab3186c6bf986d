"""Spelling variants against a plain comparison of all words."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import spelling
from starloom.llm.spelling import letter_runs, near_words, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:k] + b[k + 1:] for k in range(len(b)))


def plain_variants(counts, ratio=10):
    """word: (form, root, n, n_near, form_n), comparing every pair."""
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    best = {a: min(found, key=lambda b: (-counts[b], b)) for a, found in near.items() if found}
    form = {a: b for a, b in best.items() if counts[b] >= ratio * counts[a]}
    rows = {}
    for a in counts:
        root = a
        while root in form:
            root = form[root]
        rows[a] = (form.get(a), root, counts[a], len(near[a]), counts.get(form.get(a)))
    return rows


def random_words(seed, count, letters="abcÀé", lengths=(7, 11)):
    draw = random.Random(seed)
    words = ["".join(draw.choice(letters) for _ in range(draw.randint(*lengths))) for _ in range(count)]
    for word in words[:count // 2]:
        at = draw.randrange(len(word))
        words.append(word[:at] + draw.choice(["", draw.choice(letters)]) + word[at + draw.randint(0, 1):])
    return sorted({x for x in words if len(x) >= 7})


def collected(variants):
    rows = variants.collect()
    found = {x.word: (x.form, x.root, x.n, x.n_near, x.form_n) for x in rows}
    assert len(found) == len(rows)
    return found


def test_variants_equal_a_plain_comparison(spark):
    draw = random.Random(3)
    counts = {x: draw.choice([2, 2, 3, 25, 30, 300, 3000]) for x in random_words(4, 300)}
    chain = {"aaaaaaa": 2, "aaaaaab": 20, "aaaaabb": 200, "aaaabbb": 2000, "aaabbbb": 20000, "y" * 70_000: 2, "y" * 69_999: 30}
    counts |= chain
    rows = spark.createDataFrame(list(counts.items()), "word string, many int")
    repeated = rows.select("word", F.explode(F.sequence(F.lit(1), "many")).alias("n"), F.lit(0).alias("form"))
    others = spark.createDataFrame([(None, 1, 1), ("short", 1, 1), ("short", 1, 1), ("onlyonce", 1, 1)], repeated.schema)
    assert collected(spelling_variants(spark, repeated.union(others))) == plain_variants(counts)


def test_large_blocks_are_cut_without_losing_a_pair(spark, monkeypatch):
    words = random_words(5, 600, letters="ab", lengths=(7, 9))
    monkeypatch.setattr(spelling, "PART_LETTERS", 64)
    table = spark.createDataFrame([(x, n) for n, x in enumerate(words)], "word string, n long")
    found = sorted((x.word, x.near, x.near_n) for x in near_words(spark, table).collect())
    assert found == sorted((a, b, n) for a in words for n, b in enumerate(words) if one_edit(a, b))


def test_close_letter_counts_include_every_edit():
    words = random_words(6, 200)
    codes = spelling.letter_codes(np.array(words, object), 12)
    close = set(zip(*spelling.close_pairs(codes)))
    assert {(i, k) for i, a in enumerate(words) for k, b in enumerate(words) if i < k and one_edit(a, b)} <= close


def test_runs_are_whole_and_lower_only_ascii(spark):
    docs = spark.createDataFrame([(1, "Ärzte-Ünïcodes, ABCDEFG1abcdef  Straßen×x"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(x) for x in letter_runs(docs).collect()] == [(1, "Ünïcodes"), (1, "abcdefg"), (1, "straßen×x")]


def test_no_words_and_bad_parameters(spark):
    nothing = spark.createDataFrame([], "word string")
    assert spelling_variants(spark, nothing).count() == 0
    with pytest.raises(ValueError, match="at least 2"):
        spelling_variants(spark, nothing, ratio=1)
