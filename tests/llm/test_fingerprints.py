"""Fingerprints, links and components against plain versions."""

import random

import pytest
from xxhash import xxh64_intdigest

from starloom.llm.components import connected_components
from starloom.llm.fingerprints import near_duplicates, near_fingerprints, simhash


def plain_simhash(text):
    words = "".join(chr(ord(x) + 32) if "A" <= x <= "Z" else x for x in text)
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [x for x in words.split(" ") if x]
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(x >> bit & 1 for x in hashes) > len(hashes))


TEXTS = ["", " \n ", "one", "One two", "a b c", "A b\tc", "a b c d", "a b c É d e f", "x " * 500, "no more words here"]


def test_fingerprints_equal_the_plain_version():
    for text in TEXTS:
        assert simhash(text) % (1 << 64) == plain_simhash(text), repr(text)


def plain_components(nodes, linked):
    group = {x: x for x in nodes}
    for a, b in linked:
        low, high = sorted((group[a], group[b]))
        group = {x: low if g == high else g for x, g in group.items()}
    return group


@pytest.mark.parametrize("segments", [4, 8, 16])
def test_links_of_near_fingerprints(spark, segments):
    pick = random.Random(segments)
    prints = {0, (1 << 64) - 1, 1 << 63}
    for _ in range(60):
        base = pick.getrandbits(64)
        prints |= {base, base ^ 1 << pick.randrange(64), base ^ 1 << pick.randrange(64) ^ 1 << pick.randrange(64),
                   base ^ 7 << pick.randrange(61)}
    signed = [(n, x - (1 << 64) * (x >> 63)) for n, x in enumerate(sorted(prints))]
    links = near_fingerprints(spark.createDataFrame(signed, "first_doc long, bits long"), 2, segments).collect()
    expected = {(a, b) for a, x in enumerate(sorted(prints)) for b, y in enumerate(sorted(prints))
                if a < b and (x ^ y).bit_count() <= 2}
    assert sorted(tuple(sorted(x)) for x in links) == sorted(expected)


def test_components(spark):
    pick = random.Random(5)
    links = [(n, n + 1) for n in range(100, 160)] + [(pick.randrange(60), pick.randrange(60)) for _ in range(40)]
    links += [(7, 7), links[0], links[0][::-1]]
    found = dict(connected_components(spark, spark.createDataFrame(links, "src long, dst long")).collect())
    nodes = {x for a, b in links if a != b for x in (a, b)}
    assert found == {x: g for x, g in plain_components(nodes | {7}, links).items() if x in nodes}


def test_groups_of_documents(spark):
    long = [f"w{n}" for n in range(400)]
    texts = [*TEXTS, None, " ".join(long), " ".join([*long[:200], "changed", *long[201:]]), " ".join(long), "one"]
    docs = spark.createDataFrame([(n + 3, x, 0) for n, x in enumerate(texts)], "doc_id long, text string, component_id int")
    rows = near_duplicates(spark, docs).collect()
    prints = {n + 3: plain_simhash(x or "") for n, x in enumerate(texts)}
    groups = plain_components(prints, [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2])
    assert {x.doc_id: (x.fingerprint, x.component_id) for x in rows} == {n: (f"{prints[n]:016x}", groups[n]) for n in prints}
    assert near_duplicates(spark, docs.limit(0)).count() == 0
