"""Personal data, licence notices and languages on small texts."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from starloom.llm import language
from starloom.llm.language import keep_known_languages, learn_languages, predictor
from starloom.llm.notices import NOTICES, find_notices, notice_patterns, scan_text
from starloom.llm.personal_data import (ALWAYS, find_personal_data, luhn, mask_personal_data, masked, mod97,
                                        personal_spans)

# All names, numbers and addresses in this file are made up for the tests.
PARTS = ["4111111111111111", "4111 1111 1111 1112", "a@b.c", "%d@e.f-g.h", "1.2.3.4", "999.1.1.1", "001.2.3.255.", "+1 (22) 33-4444",
         "+12", "9", " ", "-", "x", "@", "+", ".", "é"]


def plain_spans(text):
    """The kinds always reported, by unoptimised patterns."""
    digits = lambda x: re.sub("[^0-9]", "", x)
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) <= 255 for p in x.split("."))),
             ("card", r"[0-9]([ -]?[0-9])+", lambda x: 13 <= len(digits(x)) <= 19 and luhn(digits(x))),
             ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda x: 9 <= len(digits(x)) <= 15)]
    return [(kind, *x.span()) for kind, pattern, right in rules for x in re.finditer(pattern, text) if right(x[0])]


def test_spans_equal_the_plain_patterns():
    pick = random.Random(3)
    for _ in range(5000):
        text = "".join(pick.choice(PARTS) for _ in range(pick.randint(0, 12)))
        assert [x[:3] for x in personal_spans(text) if x.kind in ALWAYS] == plain_spans(text), text


def test_checksums():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod97("GB82WEST12345698765432") and not mod97("GB82WEST12345698765431")


def test_context_decides_on_uncertain_kinds():
    assert [x.kind for x in personal_spans("call me: 555-123-4567")] == ["local_phone"]
    assert not personal_spans("part 555-123-4567")
    assert [x.kind for x in personal_spans("IBAN GB82 WEST 1234 5698 7654 32")] == ["account"]


def test_accounts_before_other_words():
    spain, belgium = "ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034"
    for account, after in ((spain, " BIC CAIX"), (spain.replace(" ", ""), " EUR 500"), (belgium, " 12 May"), (belgium, "")):
        assert [(x.kind, x.start, x.end) for x in personal_spans(f"to {account}{after}") if x.kind == "account"] \
            == [("account", 3, 3 + len(account))], after
    for first in (belgium, "AB12 3456 7890"):
        assert masked(f"{first} {spain}").endswith("[ACCOUNT]")
    assert masked(f"{belgium} {spain}") == "[ACCOUNT] [ACCOUNT]"


def test_long_runs_take_linear_time():
    for text in ("1" * 200_000, "a" * 200_000 + "@", "1." * 100_000, "+1 " * 70_000):
        personal_spans(text)


def test_personal_data_of_documents(spark):
    texts = [None, "", "é mail a@b.example, 10.0.0.1", "same", "same"]
    docs = spark.createDataFrame([(n, x, "keep") for n, x in enumerate(texts)], "doc_id long, text string, spans string")
    rows = {x.doc_id: x for x in find_personal_data(docs).collect()}
    assert rows[2].spans == "email:7:18,ip:20:28" and rows[0].spans == rows[1].spans == ""
    assert (rows[2].n_email, rows[2].n_ip, rows[2].n_card, rows[2].n_phone) == (1, 1, 0, 0)
    hidden = {x.doc_id: x for x in mask_personal_data(docs).collect()}
    assert hidden[2].text == "é mail [EMAIL], [IP]" and hidden[0].text is None and hidden[2].spans == "keep"
    assert masked("nothing here") == "nothing here"
    assert find_personal_data(docs.limit(0)).count() == 0


def test_exact_phrases():
    found = scan_text("All Rights, reserved! Ünder CC-BY cc by cc; by 4.0 GENERAL public license")
    assert found[4] == "cc-by,gpl,reserved"
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "all rights, reserved! Ünder cc-by cc by cc; by 4.0 general public license")
    places = [k for k in range(len(words)) for x in ("cc by", "all rights reserved", "general public license")
              if words[k:k + len(x.split())] == x.split()]
    assert found[:4] == (len(words), len(places), min(places), max(places))


def test_notices_with_errors():
    for notice, label in NOTICES.items():
        for changed in (notice, notice[:5] + "x" + notice[6:], notice[:-3] + notice[-2:], notice[:9] + "q" + notice[9:]):
            assert label in scan_text(f"Some words before. {changed}, and after")[5].split(","), changed
    assert scan_text("licensed to drive under the apache moon")[5] == ""
    assert scan_text("x y released undor the mit licence z")[6] == "mit:2:7"


def test_licence_names_are_not_mistaken():
    for name in ("mit", "bsd", "gpl", "isc", "zlib"):
        assert scan_text(f"x released undor the {name} licence y")[5] == name
    assert scan_text("released under the new license")[5] == ""
    assert scan_text("subject to the terms of the gorilla public license")[5] == ""


def test_usual_notices():
    texts = {"licensed under the MIT License": "mit", "distributed under the MIT license": "mit", "available under the MIT license": "mit",
             "licensed under the BSD license": "bsd", "licensed under the GPL license": "gpl", "SPDX-License-Identifier: MIT": "mit",
             "// SPDX-License-Identifier: Apache-2.0": "apache", "Permission is hereby granted, free of charge": "mit",
             "SPDX-License-Identifier: LGPL-3.0-only": "lgpl", "under the new license": "", "under the mat license": ""}
    assert {x: scan_text(f"This file is {x} and more.")[5] for x in texts} == texts
    assert scan_text("released under the mit license")[6] == "mit:0:5"


def test_every_notice_with_few_errors_is_found():
    """Errors anywhere but in the name, up to the allowed number, among words that hold pieces of notices."""
    draw = random.Random(9)
    words = " ".join(NOTICES).split()
    for notice, label, errors, _, _, name in notice_patterns():
        at, end = name.search(b" %b " % notice).span()
        for _ in range(30):
            changed = list(notice.decode())
            places = [k for k in range(len(changed)) if not at - 2 <= k <= end]
            for k in draw.sample(places, min(draw.randint(0, errors), len(places))):
                changed[k] = draw.choice(["", "x", changed[k] + "q"]) if changed[k] != " " else " "
            text = " ".join([*draw.choices(words, k=4), "".join(changed), *draw.choices(words, k=4)])
            assert label in scan_text(text)[5].split(","), text


def test_notices_of_documents(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "All rights reserved. " * 500, 5)], "doc_id long, text string, score int")
    rows = {x.doc_id: x for x in find_notices(docs).collect()}
    assert rows[1][1:] == rows[2][1:] and rows[1].first_word is None and rows[1].n_words == 0
    assert (rows[3].n_base, rows[3].last_word, rows[3].base_labels, rows[3].score) == (500, 1497, "reserved", 1.0)
    assert find_notices(docs.limit(0)).count() == 0


def test_languages_of_unseen_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    known, unseen = docs.where("doc_id % 4 <> 2"), docs.where("doc_id % 4 = 2")
    predict = predictor(learn_languages(spark, known), spark)
    right, rejected = unseen.select(predict("text").alias("found"), "lang") \
        .agg(F.avg((F.col("found.lang_pred") == F.col("lang")).cast("int")), F.sum(F.col("found.rejected").cast("int"))).first()
    assert right >= 0.98 and rejected == 0


def test_limits_score_every_labelled_text_once(spark):
    docs = spark.createDataFrame([("en", "the cat sat"), ("en", "the"), ("en", "a"), ("de", "12"), (None, "der hund")],
                                 "lang string, text string")
    highest = language.highest_entropies(docs, language.LanguageModels(language.count_grams(docs).toPandas()), spark)
    assert sorted(x.n_symbols for x in highest.collect()) == [2, 10]
    assert highest._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_small_language_beside_a_large_alphabet(spark):
    pick = random.Random(4)
    # Random characters, made up to give one language over a million 4-grams.
    large = [("aa", "".join(chr(pick.randrange(0x4E00, 0x9F00)) for _ in range(110_000))) for _ in range(10)]
    small = "der alte hund"
    models = learn_languages(spark, spark.createDataFrame([*large, ("zz", small)], "lang string, text string"))
    assert models.languages == ["aa", "zz"] and models.predict(small)[0] == "zz"


def test_large_models_give_the_same_results(spark, monkeypatch):
    rows = [("en", "the cat sat on the mat and the dog sat"), ("de", "die katze und der hund und die maus")]
    docs = spark.createDataFrame(rows, "lang string, text string")
    ahead = learn_languages(spark, docs)
    monkeypatch.setattr(language, "TABLE_CELLS", 0)
    later = language.LanguageModels(language.count_grams(docs).toPandas())
    for text in ("the dog and the mat", "der hund", "xyz"):
        a, b = ahead.cross_entropies(text), later.cross_entropies(text)
        assert abs(a[0] - b[0]).max() < 1e-5 and a[1] == b[1]


def test_texts_without_a_language(spark):
    rows = [(1, "the cat sat on the mat and the dog sat on the cat " * 5, "en"), (2, "die katze und der hund und die maus " * 5, "de"),
            (3, None, "en"), (4, "", None), (5, "12 34 !!", "de"), (6, "the dog and the mat", None), (7, "кошка и собака сидят дома", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    predict = predictor(learn_languages(spark, docs), spark)
    found = {x.doc_id: x.found for x in docs.select("doc_id", predict("text").alias("found")).collect()}
    assert [found[n].lang_pred for n in (1, 2, 3, 4, 5, 6)] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= x.score <= 1 for x in found.values())
    assert sorted(x.doc_id for x in keep_known_languages(spark, docs).collect()) == [1, 2, 6]
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert sorted(x.doc_id for x in keep_known_languages(spark, unlabelled).collect()) == [1, 2, 6, 7]


def test_every_labelled_text_counts_for_the_limits_of_rejection(spark):
    """Made-up texts: a few of 60,000 are unlike the others, and set the limits of their length."""
    odd = {10_001: "qxzjkvwp", 20_002: "wvqjxzkpqjvxzkwq", 30_003: "zqxjkvbwpqyzxkjvqwzxjkqvpwzjxqkv", 40_004: "jqxz"}
    text = " ".join(f"WHEN {key} THEN '{value}'" for key, value in odd.items())
    models = learn_languages(spark, spark.range(60_000).selectExpr("'en' AS lang", f"CASE id {text} ELSE 'the cat' END AS text"))
    chance = np.log(models.models[0].symbols)
    for value in odd.values():
        _, _, entropy, size, rejected = models.predict(value)
        assert not rejected and models.limits[size.bit_length()] >= (entropy + max(entropy, chance)) / 2 - 1e-6
