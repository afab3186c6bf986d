"""Licence notices in texts, exact and with small errors.

Texts are reduced to their lower-case words.  Fixed phrases are counted where
their words stand in a row.  Known short notices are also found when a few
characters differ: a notice cut into one part more than the errors allowed must
leave at least one part intact, so exact hits of the parts give all candidate
places, and the regex library's bounded-error matching then verifies each and
reports where it lies.  The words that tell a licence from others must stand
there with one error at most, and short names without any.

Rows: NULL and empty texts have no words and no notices; texts may have any
length; repeated rows give repeated results; an empty table gives no rows; columns other than the id and
the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from starloom.sources.tables import read_table

# Phrases counted exactly, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Short notices found with errors, with their labels.
NOTICES = {
    "all rights reserved": "reserved",
    "released under the mit license": "mit",
    "released under the bsd license": "bsd",
    "released under the gpl license": "gpl",
    "released under the isc license": "isc",
    "released under the zlib license": "zlib",
    "licensed under the apache license": "apache",
    "under the gnu general public license": "gpl",
    "under the gnu lesser general public license": "lgpl",
    "subject to the terms of the mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "licensed under a creative commons attribution": "cc-by",
    "licensed under cc by": "cc-by",
    "dedicated to the public domain": "public-domain",
    # Whatever stands before: licensed, distributed, available, ...
    "under the mit license": "mit",
    "under the bsd license": "bsd",
    "under the gpl license": "gpl",
    "under the isc license": "isc",
    "under the zlib license": "zlib",
    "under the apache license": "apache",
    # The opening words of licences without a name.
    "permission is hereby granted free of charge": "mit",
    "permission to use copy modify and or distribute this software": "isc",
    "this program is free software you can redistribute it": "gpl",
}
# The header of source files, and the label for the word after it.
HEADER = b" spdx license identifier "
IDENTIFIERS = {"mit": "mit", "bsd": "bsd", "gpl": "gpl", "lgpl": "lgpl", "isc": "isc", "zlib": "zlib", "apache": "apache",
               "mpl": "mpl", "cc": "cc-by"}
# What tells a notice from those of other licences; each notice holds one of these.
NAMES = ("reserved", "mit", "bsd", "gpl", "isc", "zlib", "apache", "gnu general", "gnu lesser", "mozilla",
         "source and binary", "creative commons", "cc by", "public domain", "hereby granted",
         "copy modify and or distribute", "program is free software")
# Names shorter than this must be exact, since others differ from them in one letter.
INEXACT_NAME_CHARS = 5
# One error (a character changed, added or missing) is allowed per so many characters.
CHARS_PER_ERROR = 10
FOUND = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
         "notice_spans string, score double")
# A-Z in lower case, digits and non-ASCII bytes as they are, all else a blank.
WORD_BYTES = bytes(x if x > 127 or chr(x).isdigit() or chr(x).islower() else x + 32 if chr(x).isupper() else 32
                   for x in range(256))


def word_text(text: str | None) -> tuple[bytes, int]:
    """The words of a text, each between single blanks, and their number."""
    words = (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split(b" ")
    words = [x for x in words if x]
    return b" %b " % b" ".join(words), len(words)


def phrase_places(words: bytes, phrase: bytes) -> Iterator[int]:
    """The word positions at which a phrase stands."""
    wanted, last, before = b" %b " % phrase, 0, 0
    at = words.find(wanted)
    while at >= 0:
        before += words.count(b" ", last, at)
        yield before
        last, at = at, words.find(wanted, at + 1)


@cache
def notice_patterns() -> list[tuple[bytes, str, int, list[tuple[int, bytes]], regex.Pattern, regex.Pattern]]:
    """Each notice with its label, errors allowed, exact parts, pattern and its name's pattern."""
    out = []
    for notice, label in NOTICES.items():
        errors = len(notice) // CHARS_PER_ERROR
        edges = [len(notice) * k // (errors + 1) for k in range(errors + 2)]
        parts = [(low, notice[low:high].encode()) for low, high in zip(edges, edges[1:])]
        pattern = regex.compile(rf"(?b)(?:{notice}){{e<={errors}}}".encode())
        name = next(x for x in NAMES if f" {x} " in f" {notice} ")
        named = rf"(?:{name}){{e<=1}}" if len(name) >= INEXACT_NAME_CHARS else f" {name} "
        out.append((notice.encode(), label, errors, parts, pattern, regex.compile(named.encode())))
    return out


def near_notices(words: bytes) -> Iterator[tuple[str, int, int, float]]:
    """(label, start, end, likeness) of every notice, as byte places in ``words``."""
    for notice, label, errors, parts, pattern, name in notice_patterns():
        windows = []
        for offset, part in parts:
            at = words.find(part)
            while at >= 0:
                windows.append((max(0, at - offset - errors), at - offset + len(notice) + errors))
                at = words.find(part, at + 1)
        last = 0
        for start, end in sorted(windows):
            found = pattern.search(words, max(start, last), end) if end - last >= len(notice) - errors else None
            if found and name.search(words, found.start(), found.end()):
                last = found.end()
                yield label, found.start(), last, 1 - sum(found.fuzzy_counts) / len(notice)


def file_headers(words: bytes) -> Iterator[tuple[str, int, int, float]]:
    """Licences named by source file headers, as ``near_notices`` reports them."""
    at = words.find(HEADER)
    while at >= 0:
        name = at + len(HEADER)
        end = words.find(b" ", name)
        if label := IDENTIFIERS.get(words[name:end].decode()):
            yield label, at + 1, end, 1.0
        at = words.find(HEADER, name - 1)


def outermost(found: Iterable[tuple[str, int, int, float]]) -> Iterator[tuple[str, int, int, float]]:
    """Notices by their start, without those that lie within another of their label."""
    ends: dict[str, int] = {}
    for label, start, end, likeness in sorted(found, key=lambda x: (x[1], -x[2])):
        if end > ends.get(label, 0):
            ends[label] = end
            yield label, start, end, likeness


def scan_text(text: str | None) -> tuple:
    """One row with the fields of ``FOUND``."""
    words, size = word_text(text)
    base = [(place, label) for phrase, label in PHRASES.items() for place in phrase_places(words, phrase.encode())]
    spans, last, before = [], 0, 0
    for label, start, end, likeness in outermost([*near_notices(words), *file_headers(words)]):
        before, last = before + words.count(b" ", last, start + 1), start + 1
        first = max(before - 1, 0)
        spans.append((label, first, first + words[start:end].strip().count(b" ") + 1, likeness))
    places, labels = [x for x, _ in base], {x for _, x in base}
    return (size, len(base), min(places, default=None), max(places, default=None), ",".join(sorted(labels)),
            ",".join(sorted(labels | {x[0] for x in spans})), ",".join(f"{a}:{b}:{c}" for a, b, c, _ in spans),
            1.0 if base else max((x[3] for x in spans), default=0.0))


def find_notices(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence phrases and notices per document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the
    fixed phrases; ``labels`` adds the notices found with errors, and
    ``notice_spans`` lists those as ``label:first word:word after the last``.
    ``score`` is the likeness of the best match, 1 if it is exact.
    """
    @pandas_udf(FOUND)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = pd.DataFrame([scan_text(x) for x in texts], columns=[x.split()[0] for x in FOUND.split(", ")])
            yield rows.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.select(F.col(doc_id), find(F.col(text)).alias("found")).select(doc_id, "found.*")


def run_licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_notices(read_table(spark, root, "documents"))
