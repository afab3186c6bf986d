"""Language identification by character language models.

For every language an interpolated Kneser-Ney model of character 4-grams is
learned from all labelled texts.  A text belongs to the language under which
its characters have the lowest cross-entropy, averaged over its length.  Texts
that fit no language are rejected: their best cross-entropy is nearer to chance
than to what labelled texts of like length reach.

Models see lower-case letters; every run of other characters is one blank.
Each 4-gram packs into one 64-bit number, and the models are sorted arrays of
these numbers.  Every 4-gram of every language is kept, so the models of all
languages together must fit in the memory of the driver and of each task.

Rows: a NULL text, or one without letters, is ``und`` with score 0 and is
rejected; rows without a label teach nothing; repeated rows count as often as
they stand; if nothing is labelled every row is ``und``, and those with letters
are not rejected; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from starloom.sources.tables import read_table

ORDER = 4
BLANK = 32
UNKNOWN = "und"
# Log-probabilities computed ahead: 4-grams times languages.  Larger models
# compute them text by text, with the same results.
TABLE_CELLS = 1 << 25
# Characters handled at a time, so that a very long text needs little memory.
SLICE = 1 << 20
PREDICTION = "lang_pred string, score double, cross_entropy double, n_symbols long, rejected boolean"


@cache
def symbol_table() -> np.ndarray:
    """What each UTF-16 unit counts as: a letter as itself, all else as a blank."""
    return np.array([x if chr(x).isalpha() else BLANK for x in range(1 << 16)], np.uint64)


def text_grams(text: str) -> Iterator[np.ndarray]:
    """The packed 4-grams of a text, blank before and after, slice by slice."""
    for at in range(0, len(text), SLICE):
        part = f" {text[max(0, at - ORDER + 1):at + SLICE].lower()} "
        units = np.frombuffer(part.encode("utf-16-le", "replace"), "<u2")
        symbols = symbol_table()[units]
        symbols = symbols[np.append(True, (symbols[1:] != BLANK) | (symbols[:-1] != BLANK))]
        grams = symbols[ORDER - 1:].copy()
        for back in range(1, ORDER):
            grams |= symbols[ORDER - 1 - back:-back] << np.uint64(16 * back)
        yield grams


def count_grams(labelled: DataFrame) -> DataFrame:
    """How often each 4-gram stands in the texts of each language.

    ``labelled`` has the columns lang and text.  Tasks count their own texts
    first, so only distinct 4-grams are shuffled.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                waiting, size = [], 0
                for last, text in zip([*[False] * (len(texts) - 1), True], texts):
                    for grams in text_grams(text):
                        waiting.append(grams)
                        size += len(grams)
                    if waiting and (last or size > 4 * SLICE):
                        counts = pd.Series(np.concatenate(waiting).view(np.int64)).value_counts(sort=False)
                        yield pd.DataFrame({"lang": lang, "gram": counts.index, "n": counts.to_numpy()})
                        waiting, size = [], 0

    return labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text") \
        .mapInPandas(count, "lang string, gram long, n long") \
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class KneserNey:
    """Interpolated Kneser-Ney model of one language over packed 4-grams."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, symbols: int):
        self.symbols, self.levels = symbols, []
        for order in range(ORDER, 0, -1):
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            contexts, at = np.unique(grams >> np.uint64(16), return_inverse=True)
            total = np.bincount(at, counts)
            left = discount * np.bincount(at) / total  # for characters not seen in this context
            self.levels.append((grams, (counts - discount) / total[at], contexts, left))
            # Shorter contexts count in how many longer ones a character was seen.
            grams, counts = np.unique(grams & np.uint64((1 << 16 * (order - 1)) - 1), return_counts=True)

    def probability(self, grams: np.ndarray, level: int = 0) -> np.ndarray:
        """The probability of each 4-gram's last character after the first three."""
        if level == ORDER:
            return np.full(len(grams), 1 / self.symbols)
        known, seen, contexts, left = self.levels[level]
        shorter = self.probability(grams & np.uint64((1 << 16 * (ORDER - 1 - level)) - 1), level + 1)
        return look_up(known, seen, grams, 0.0) + look_up(contexts, left, grams >> np.uint64(16), 1.0) * shorter


def look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    """The values of ``wanted`` in a sorted array of keys."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


class LanguageModels:
    """The models of all languages and the limits of rejection."""

    def __init__(self, counts: pd.DataFrame):
        grams = counts["gram"].to_numpy().view(np.uint64)
        self.languages = sorted(counts["lang"].unique())
        self.grams = np.unique(grams)
        symbols = len(np.unique(self.grams & np.uint64(0xFFFF))) + 1
        self.models = []
        for lang in self.languages:
            own = (counts["lang"] == lang).to_numpy()
            order = np.argsort(grams[own])
            self.models.append(KneserNey(grams[own][order], counts["n"].to_numpy()[own][order].astype(float), symbols))
        small = len(self.grams) * len(self.models) <= TABLE_CELLS
        self.cost = self.costs(self.grams) if self.models and small else None
        self.limits = np.full(64, np.inf)

    def costs(self, grams: np.ndarray) -> np.ndarray:
        """Negative log-probabilities, one column per language."""
        return np.stack([-np.log(x.probability(grams)) for x in self.models], axis=1).astype(np.float32)

    def cross_entropies(self, text: str) -> tuple[np.ndarray, int]:
        """Nats per character under each language, and the number of characters."""
        total, size = np.zeros(len(self.languages)), 0
        for grams in text_grams(text):
            size += len(grams)
            if self.cost is None:
                grams, counts = np.unique(grams, return_counts=True)
                total += [-np.log(x.probability(grams)) @ counts for x in self.models]
                continue
            at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
            seen = self.grams[at] == grams
            total += np.bincount(at[seen], minlength=0) @ self.cost[:at[seen].max(initial=-1) + 1] \
                if len(grams) > len(self.grams) else self.cost[at[seen]].sum(0, dtype=float)
            if not seen.all():
                total += self.costs(grams[~seen]).sum(0, dtype=float)
        return total / max(size, 1), size

    def predict(self, text: str | None) -> tuple[str, float, float | None, int, bool]:
        """Language, confidence, cross-entropy, characters, and whether the text is rejected.

        The confidence compares the languages over at most 32 characters, since
        neighbouring characters of a long text are not independent evidence.
        """
        if not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, None, 0, True
        if not self.languages:
            return UNKNOWN, 0.0, None, 0, False
        entropy, size = self.cross_entropies(text)
        best = int(entropy.argmin())
        score = 1 / np.exp(min(size, 32) * (entropy[best] - entropy)).sum()
        return self.languages[best], float(score), float(entropy[best]), size, \
            bool(entropy[best] > self.limits[size.bit_length()])

    def calibrate(self, sizes: np.ndarray, entropies: np.ndarray) -> None:
        """Set the limits from labelled texts.

        A limit lies halfway between chance (every character equally likely) and
        the highest cross-entropy among the labelled texts of the same power of
        two in length, or longer.
        """
        highest = np.full(64, -np.inf)
        np.maximum.at(highest, [int(x).bit_length() for x in sizes], entropies)
        reached = np.maximum.accumulate(highest[::-1])[::-1]
        longest = reached[np.isfinite(reached)][-1:] if np.isfinite(reached).any() else [np.inf]
        chance = np.log(self.models[0].symbols)
        reached = np.where(np.isfinite(reached), reached, longest[0])
        self.limits = (reached + np.maximum(reached, chance)) / 2


def predictor(models: LanguageModels, spark: SparkSession):
    """A column function from text to a struct with the fields of ``PREDICTION``."""
    shared = spark.sparkContext.broadcast(models)

    @pandas_udf(PREDICTION)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.predict(x) for x in texts],
                               columns=[x.split()[0] for x in PREDICTION.split(", ")])

    return predict


def highest_entropies(labelled: DataFrame, models: LanguageModels, spark: SparkSession) -> DataFrame:
    """The highest cross-entropy of labelled texts per power of two in length: a row each.

    Lengths of zero are left out only after the grouping, since a filter on
    predictions would have every text scored twice.
    """
    return labelled.where("lang IS NOT NULL AND text IS NOT NULL") \
        .select(predictor(models, spark)("text").alias("seen")).select("seen.*") \
        .groupBy(F.length(F.bin("n_symbols")).alias("bits")) \
        .agg(F.max("n_symbols").alias("n_symbols"), F.max("cross_entropy").alias("cross_entropy")) \
        .where("n_symbols > 0").drop("bits")


def learn_languages(spark: SparkSession, labelled: DataFrame) -> LanguageModels:
    """Models from the columns lang and text of all labelled rows."""
    models = LanguageModels(count_grams(labelled).toPandas())
    if models.languages:
        seen = highest_entropies(labelled, models, spark).toPandas()
        models.calibrate(seen["n_symbols"].to_numpy(), seen["cross_entropy"].to_numpy(float))
    return models


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: a quarter of the ids, by checksum."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def keep_known_languages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text fits one of the languages labelled in it.

    All columns stay as they are.
    """
    predict = predictor(learn_languages(spark, docs), spark)
    return docs.where(~predict("text")["rejected"])


def run_language_identification(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the documents not held out."""
    docs = read_table(spark, root, "documents")
    models = learn_languages(spark, docs.where(~held_out(F.col("doc_id"))).select("lang", "text"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       predictor(models, spark)("text").alias("found")).select("doc_id", "held_out", "found.*")
