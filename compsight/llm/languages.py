"""Languages of documents that may mix several.

A language is a distribution over letter trigrams, learned from labelled texts.
A document is taken as a mixture: expectation-maximisation estimates which
share of its trigrams each language, or none of them, has brought.  More
languages always explain a text better, so a further one counts only if the
log-likelihood grows by more than a penalty.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .columns import only

UNKNOWN = "und"
GRAM_BUCKETS = 1 << 16
SMOOTHING = 0.02      # weight of the uniform distribution in each language
PENALTY = 6.0         # log-likelihood that each further language must add, times the log of the trigrams
EM_STEPS, EM_CLOSE = 40, 1e-3

_LETTERS = np.array([chr(i).isalpha() for i in range(1 << 16)])


def letter_grams(text: str) -> np.ndarray:
    """Hashes of the trigrams of a text, in which anything between words is one boundary."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    letter = _LETTERS[np.minimum(codes, len(_LETTERS) - 1)]
    for i in np.flatnonzero(codes >= len(_LETTERS)):
        letter[i] = chr(codes[i]).isalpha()
    if not letter.any():
        return np.empty(0, np.uint32)
    kept = letter.copy()
    kept[1:] |= letter[:-1]  # the first character after a word is its end
    codes = np.concatenate(([0], np.where(letter, codes, 0)[kept], [0])).astype(np.uint32)
    if codes[1] == 0:
        codes = codes[1:]
    mixed = codes[:-2] * np.uint32(73856093) ^ codes[1:-1] * np.uint32(19349663) ^ codes[2:] * np.uint32(83492791)
    return (mixed ^ mixed >> np.uint32(16)) % np.uint32(GRAM_BUCKETS)


@dataclass
class LanguageModel:
    """Trigram probabilities: one column per language, and a last uniform one for text in none of them."""

    languages: list[str]
    table: np.ndarray

    def mixture(self, text: str | None) -> tuple[str, float, dict[str, float], float]:
        """Main language, its share, the shares of all languages found, and the share of none.

        Without a letter, or without any learned language, the answer is ``und``.
        """
        grams = letter_grams(text or "")
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0, {}, 0.0
        found = self.table[grams]
        single = np.log(found).sum(axis=0, dtype=np.float64)
        best = int(np.argmax(single[:-1]))
        shares, likelihood = _shares(found)
        penalty = PENALTY * np.log(len(grams) + 1)
        chosen, value = np.array([best]), single[best]
        if likelihood - value > penalty:  # else no larger set can win
            order = np.argsort(-shares, kind="stable")
            for n in range(2, len(order) + 1):
                some, reached = _shares(found[:, order[:n]])
                if reached - (n - 1) * penalty > value:
                    chosen, value = order[:n], reached - (n - 1) * penalty
                    shares = np.zeros(len(order))
                    shares[chosen] = some
        if len(chosen) == 1:
            shares = np.zeros(found.shape[1])
            shares[best] = 1.0
        main = int(np.argmax(shares[:-1])) if shares[:-1].any() else best
        parts = {self.languages[i]: float(shares[i]) for i in np.flatnonzero(shares[:-1] > 0)}
        return self.languages[main], float(min(shares[main], 1.0)), parts, float(min(shares[-1], 1.0))


def _shares(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Mixture weights of the columns by expectation-maximisation, and the log-likelihood."""
    n, k = likelihoods.shape
    shares = np.full(k, 1 / k, np.float32)
    for _ in range(EM_STEPS):
        step = shares * ((1 / (likelihoods @ shares)) @ likelihoods) / n
        moved = np.abs(step - shares).max()
        shares = step
        if moved < EM_CLOSE:
            break
    return shares, float(np.log(likelihoods @ shares).sum(dtype=np.float64))


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Count the trigrams of all texts per ``lang``. Rows without text or language teach nothing.

    The counts have at most ``GRAM_BUCKETS`` rows per language, however many texts there are.
    """
    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                grams = letter_grams(text)
                if len(grams):
                    if lang not in totals:
                        totals[lang] = np.zeros(GRAM_BUCKETS, np.int64)
                    np.add.at(totals[lang], grams, 1)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "gram": seen, "n": total[seen]})

    texts = only(labelled, "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    counts = (texts.mapInPandas(count, "lang string, gram bigint, n bigint")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.full((GRAM_BUCKETS, len(languages) + 1), 1 / GRAM_BUCKETS)
    for i, lang in enumerate(languages):
        rows = counts[counts["lang"] == lang]
        table[:, i] *= SMOOTHING
        table[rows["gram"], i] += (1 - SMOOTHING) * rows["n"] / rows["n"].sum()
    return LanguageModel(languages, table.astype(np.float32))


def language_mixture(text: Column, model: LanguageModel) -> Column:
    """The mixture of each text as a struct: ``lang``, ``share``, ``languages`` and ``other``."""
    @F.pandas_udf("lang string, share double, languages map<string,double>, other double")
    def mixtures(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.mixture(t) for t in texts], columns=["lang", "share", "languages", "other"])

    return mixtures(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all ``documents``, learned from three quarters of the labelled ones.

    The rest is held out, chosen by a checksum of the id, to measure accuracy on.
    """
    docs = only(read_table(spark, folder, "documents"), "doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_mixture(F.col("text"), model).alias("m"))
    return found.select("doc_id", "held_out", F.col("m.lang").alias("lang_pred"), F.col("m.share").alias("score"),
                        F.col("m.languages").alias("languages"), F.col("m.other").alias("other"))
