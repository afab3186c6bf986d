"""Findings, their places, and the filter's accuracy on held-out shapes.

All credentials here are made up for the tests.
"""

import hashlib
import random

from starloom.llm.secrets import dictionary_words, propose_findings, scan_secrets

WORDS = ["river", "window", "garden", "number", "letter", "market", "winter", "summer"]


def made_up(count, seed):
    """(is_secret, path, text, finding) rows; half of them are credentials."""
    pick = random.Random(seed)
    rows = []
    for n in range(count):
        code = hashlib.sha1(f"{seed}-{n}".encode()).hexdigest()
        secret = n % 2
        name = pick.choice(["token", "api_key", "password"] if secret else ["commit", "checksum", "digest"])
        value = code if pick.random() < 0.7 or not secret else code[:20].upper()
        if not secret and n % 4 == 0:
            name, value = "password", pick.choice(WORDS) + pick.choice(WORDS)
        rows.append((secret, "src/main", f'{pick.choice(WORDS)} {pick.choice(WORDS)} {name} = "{value}" {pick.choice(WORDS)}', value))
    return rows


def test_places_of_findings(spark):
    text = 'é token = "abcdefgh" and 0123456789abcdef0 then key: \'x y\' 99999999999999999999'
    texts = spark.createDataFrame([(1, None, text), (1, None, text), (2, "p", None), (3, "p", ""), (4, "p", "plain words")], "doc_id long, path string, text string")
    found = propose_findings(texts).collect()
    assert sorted((x.start, x.value) for x in found) == sorted(
        (text.index(x), x) for x in ("abcdefgh", "0123456789abcdef0", "99999999999999999999") for _ in range(2))
    assert all(text[x.start:x.end] == x.value for x in found)


def test_short_and_digitless_findings(spark):
    texts = {"password: Winter2024x": "Winter2024x", "api_key: Abcdefghij12": "Abcdefghij12",
             "token: abcdefghijklmnopqrstuvwx": "abcdefghijklmnopqrstuvwx", "pwd = 'Ab3$x'": "Ab3$x",
             "postgres://app:S3cretPw9@db.example/x": "S3cretPw9", "redis://:hidden@db.example": "hidden", "note: nothing": None}
    docs = spark.createDataFrame([(n, "p", x) for n, x in enumerate(texts)], "doc_id long, path string, text string")
    found = {(x.doc_id, x.value) for x in propose_findings(docs).collect()}
    assert found == {(n, x) for n, x in enumerate(texts.values()) if x}


def test_held_out_findings(spark):
    labelled = spark.createDataFrame([x[:3] for x in made_up(400, 1)], "is_secret int, path string, text string")
    unseen = made_up(200, 2)
    docs = spark.createDataFrame([(n, x[1], x[2], "extra") for n, x in enumerate(unseen)] + [(900, None, None, "x"), (901, None, "", "x")],
                                 "doc_id long, source string, text string, probability string")
    found = {x.doc_id: x for x in scan_secrets(spark, docs, labelled).collect()}
    assert set(found) == set(range(len(unseen)))
    right = sum(found[n].is_secret == bool(x[0]) for n, x in enumerate(unseen))
    assert right >= 0.95 * len(unseen)
    assert all(found[n].value_sha256 == hashlib.sha256(x[3].encode()).hexdigest() for n, x in enumerate(unseen))
    assert scan_secrets(spark, docs.limit(0), labelled).count() == 0


def test_scores_do_not_depend_on_unrelated_texts(spark):
    labelled = spark.createDataFrame([x[:3] for x in made_up(400, 1)], "is_secret int, path string, text string")
    rows = [(n, x[1], x[2]) for n, x in enumerate(made_up(60, 3))]
    # More distinct words than texts, each of them in two texts.
    others = [(1000 + n, "other", f"word{chr(97 + n % 26)}{hashlib.md5(str(n // 2).encode()).hexdigest().translate(str.maketrans('0123456789', 'ghijklmnop'))}")
              for n in range(2000)]
    schema = "doc_id long, source string, text string"
    alone, among = ({(x.doc_id, x.start): x.probability for x in scan_secrets(spark, spark.createDataFrame(docs, schema), labelled).collect()}
                    for docs in (rows, rows + others))
    assert alone and alone == {key: among[key] for key in alone}


def test_the_dictionary_grows_with_the_texts(spark):
    texts = spark.createDataFrame([(f"common common w{'abcdefghij'[n // 2 % 10]}{'klmnopqrst'[n // 20]}xyz",) for n in range(200)] + [("once",), (None,)], "text string")
    assert dictionary_words(texts).count() == 101
    assert [x.word for x in dictionary_words(texts, share=0.5).collect()] == ["common"]
    plan = dictionary_words(texts)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan and "Limit" not in plan
