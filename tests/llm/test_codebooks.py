"""Vector codes against plain k-means on whole numbers."""

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from starloom.llm.codebooks import encode_vectors, hilbert_places, nearest_entries

SCHEMA = "vec_id long, embedding array<float>, label int, row string"


def plain_codes(rows, parts, entries, rounds):
    """(vec_id, code, error, label_error) of every usable row, and the codebooks' digest."""
    usable = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label, _ in rows
              if v and all(x is not None and math.isfinite(x) for x in v)]
    usable.sort(key=lambda x: (x[0] is None, x[0] or 0, x[1]))
    width = len(usable[0][1]) // parts
    books = [[v[p * width:(p + 1) * width] for _, v, _ in usable[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), n) for n, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            taken = defaultdict(list)
            for _, v, _ in usable:
                part = v[p * width:(p + 1) * width]
                taken[nearest(part, book)[1]].append(part)
            books[p] = [[sum(x) // len(taken[n]) for x in zip(*taken[n])] if n in taken else entry
                        for n, entry in enumerate(book)]
    found = []
    for i, v, label in usable:
        best = [nearest(v[p * width:(p + 1) * width], book) for p, book in enumerate(books)]
        found.append((i, "".join(f"{n:02x}" for _, n in best), sum(d for d, _ in best), label))
    errors = defaultdict(int)
    for _, _, error, label in found:
        errors[label] += error
    numbers = ",".join(str(x) for book in books for entry in book for x in entry)
    return sorted((str(i), code, error, errors[label]) for i, code, error, label in found), \
        hashlib.sha256(numbers.encode()).hexdigest()


@pytest.mark.parametrize(("count", "parts", "width", "entries"), [(700, 4, 3, 16), (9, 2, 1, 16), (300, 1, 70, 5)])
def test_codes_equal_plain_clustering(spark, count, parts, width, entries):
    draw = random.Random(count)
    rows = [(n * 7 % 1009, [float(np.float32(draw.gauss(n % 5, 0.3))) for _ in range(parts * width)],
             draw.choice([None, 1, 2]), "x") for n in range(count)]
    rows += [rows[0]] * 200 + [(None, [0.5] * parts * width, None, None), (3, None, 1, "x"), (4, [], 1, "x"),
                               (5, [None] * parts * width, 1, "x"), (-1, [math.nan] * parts * width, 1, "x"),
                               (-2, [math.inf] * parts * width, 1, "x")]
    found = encode_vectors(spark, spark.createDataFrame(rows, SCHEMA), parts, entries, rounds=3).collect()
    expected, digest = plain_codes(rows, parts, entries, rounds=3)
    assert sorted((str(x.vec_id), x.code, x.error, x.label_error) for x in found) == expected
    assert {x.codebooks_sha256 for x in found} == {digest}


def test_no_vectors(spark):
    for rows in ([], [(1, None, 1, "x")]):
        found = encode_vectors(spark, spark.createDataFrame(rows, SCHEMA))
        assert found.count() == 0
        assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 5), (3, 3), (4, 2)])
def test_the_curve_visits_neighbours(dimensions, bits):
    grid = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
    places = hilbert_places(grid, bits)
    assert sorted(places) == list(range(len(grid)))
    assert (np.abs(np.diff(grid[np.argsort(places)], axis=0)).sum(1) == 1).all()


def test_shortlists_keep_the_nearest_entry():
    draw = np.random.default_rng(1)
    for spread in (1, 10, 100):
        numbers, entries = draw.integers(0, spread, (40, 3)), draw.integers(-50, 150, (16, 3))
        shortlist, taken = nearest_entries(numbers, numbers.min(0), numbers.max(0), entries)
        exact = ((numbers[:, None] - entries) ** 2).sum(2).argmin(1)
        assert (shortlist[taken] if len(taken) else np.full(40, shortlist[0])).tolist() == exact.tolist()
