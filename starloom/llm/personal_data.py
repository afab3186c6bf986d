"""Personal data in texts: find it, score it, and mask it.

Regular expressions propose spans.  Validators confirm them: the Luhn sum for
payment cards, the remainder by 97 for bank accounts, number ranges and digit
counts for addresses and phones.  Words shortly before a span raise its score.
E-mail and IP addresses, cards and international phone numbers are always
reported; account numbers and national phone numbers, which other numbers
resemble, only from a minimum score on.

Rows: NULL and empty texts have no spans; repeated rows give repeated results;
an empty table gives no rows; columns other than the id and the text are
ignored by ``find_personal_data`` and kept by ``mask_personal_data``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from starloom.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "account", "local_phone")
ALWAYS = KINDS[:4]
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# An address starts where its run of digits does, so no later start is tried.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ACCOUNT = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
# Characters of an account number, by country.
ACCOUNT_LENGTHS = {country: size for size, countries in {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}.items() for country in countries.split()}
LOCAL_PHONE = re.compile(r"(?<![0-9+])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])")
# Score of a confirmed span by kind, what a context word before it adds, and
# the score from which the less certain kinds are reported.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "account": 0.8, "local_phone": 0.4}
CONTEXT = {
    "email": "mail contact write", "ip": "ip address server host login", "card": "card visa credit debit payment",
    "phone": "phone call tel mobile fax", "account": "iban account bank transfer",
    "local_phone": "phone call tel mobile fax",
}
CONTEXT_BONUS, CONTEXT_CHARS, MIN_SCORE = 0.2, 40, 0.6
NEARBY = {kind: re.compile(rf"\b(?:{'|'.join(words.split())})", re.IGNORECASE) for kind, words in CONTEXT.items()}
DIGIT, WORD = re.compile("[0-9]"), re.compile("[A-Za-z0-9]")
FOUND = ("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, "
         "span_scores array<double>")


class Span(NamedTuple):
    """A piece of personal data: code points from ``start`` to before ``end``."""
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether a payment card number's check digit is right."""
    doubled = [int(x) * 2 for x in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(x - 9 * (x > 9) for x in doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international account number's check digits are right."""
    return int("".join(str(int(x, 36)) for x in account[4:] + account[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses, each found from its @: the local part is the run before it."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
            last = found.end()
        at = text.find("@", max(at + 1, last))


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers with right check digits.

    A proposed span may run on into the next word or number, so it is first
    tried at the length its country uses.
    """
    found = ACCOUNT.search(text)
    while found:
        start, end = found.span()
        places = [x for x in range(start, end) if text[x] != " "]
        size = ACCOUNT_LENGTHS.get(text[start:start + 2], len(places))
        ends = [places[size - 1] + 1, end] if size < len(places) else [end]
        right = [x for x in ends if not WORD.match(text, x) and mod97(text[start:x].replace(" ", ""))]
        if right:
            yield start, right[0]
        # Another number may start within a span that was cut or refused.
        found = ACCOUNT.search(text, right[0] if right else start + 4)


def confirmed(kind: str, text: str) -> bool:
    """Whether a proposed span passes the validator of its kind."""
    digits = "".join(DIGIT.findall(text))
    if kind == "ip":
        return all(len(x := part.lstrip("0")) <= 3 and int(x or 0) <= 255 for part in text.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind != "phone" or 9 <= len(digits) <= 15


def personal_spans(text: str | None) -> list[Span]:
    """All spans of a text, by kind and then by place."""
    proposed = [("email", *x) for x in emails(text or "")]
    if text and DIGIT.search(text):
        for kind, pattern in zip(ALWAYS[1:], (ADDRESS, CARD, PHONE)):
            proposed += [(kind, *x.span()) for x in pattern.finditer(text) if confirmed(kind, x[0])]
        proposed += [("account", *x) for x in accounts(text)]
        proposed += [("local_phone", *x.span()) for x in LOCAL_PHONE.finditer(text)]
    spans: list[Span] = []
    for kind, start, end in proposed:
        near = NEARBY[kind].search(text, max(0, start - CONTEXT_CHARS), start)
        score = round(SCORES[kind] + (CONTEXT_BONUS if near else 0), 2)
        if kind in ALWAYS or score >= MIN_SCORE:
            spans.append(Span(kind, start, end, min(score, 1.0)))
    return spans


def masked(text: str | None) -> str | None:
    """The text with every span replaced by its kind in brackets.

    Where spans overlap, the whole stretch gets the name of the first.
    """
    spans = sorted(personal_spans(text), key=lambda x: (x.start, -x.end))
    if not spans:
        return text
    out, last = [], 0
    for span in spans:
        if span.start >= last:
            out += [text[last:span.start], f"[{span.kind.upper()}]"]
        last = max(last, span.end)
    return "".join(out) + text[last:]


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: counts, all spans (``kind:start:end``, comma-joined) and their scores.

    ``base_sha256`` is the SHA-256 of the spans of the kinds always reported,
    in the same form.
    """
    @pandas_udf(FOUND)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for value in texts:
                spans = personal_spans(value)
                kinds, listed = [x.kind for x in spans], [f"{x.kind}:{x.start}:{x.end}" for x in spans]
                base = ",".join(x for x, kind in zip(listed, kinds) if kind in ALWAYS)
                rows.append((*map(kinds.count, ALWAYS), hashlib.sha256(base.encode()).hexdigest(), ",".join(listed),
                             [x.score for x in spans]))
            yield pd.DataFrame(rows, columns=[x.split()[0] for x in FOUND.split(", ")])

    return docs.select(F.col(doc_id), find(F.col(text)).alias("found")).select(doc_id, "found.*")


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data masked in its texts; other columns stay."""
    @pandas_udf("string")
    def mask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(masked, na_action="ignore")

    return docs.withColumn(text, mask(F.col(text)))


def run_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(read_table(spark, root, "documents"))
