"""Toxicity scores by weak supervision.

Reviewers' labels are few and partly wrong, so no single one is trusted.  Many
simple voters look at each labelled text: lists of insults, patterns, word lists
that reviewers' labels suggest, and the label itself.  A generative model takes
the true class as hidden and estimates, from how often voters agree, how
accurate each one is and which of them repeat each other.  Its posterior
replaces the labels, and a linear classifier over words and stems learns from that.

Word counts cover all labelled texts.  Votes are summed up as counts per
pattern of votes, of which there are at most ``2 ** MAX_VOTERS``.  Only the
classifier is fitted on a sample, of at most ``FIT_ROWS`` texts.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from ..tables import read_table
from .columns import ascii_except, let, only

FIT_ROWS = 20_000
FEATURES = 1 << 17
STEMS = (4, 5)
TOXIC_FROM = 0.7
# How often a reviewer overlooks a toxic text, and marks a clean one.
REVIEWER_MISSES, REVIEWER_FALSE_ALARMS = 0.05, 0.01
MAX_VOTERS = 16

# Lists of insults by kind, in English, French, German and Spanish.
LEXICONS = {
    "intellect": "idiot idiots moron morons stupid dumb imbecile cretin dimwit fool idiote imbécile crétin stupide "
                 "dumm dummkopf trottel blöd estúpido estúpida imbécil tonto",
    "worth": "loser losers worthless pathetic useless failure nobody minable nul versager wertlos erbärmlich "
             "inútil patético perdedor",
    "disgust": "scum trash garbage filth vermin disgusting vile ordure déchet dégoûtant abschaum ekelhaft "
               "müll basura escoria asqueroso",
    "mockery": "clown clowns joker coward crybaby bouffon lâche feigling witzfigur payaso cobarde",
    "profanity": "damn crap bastard bitch asshole shit fuck fucking merde connard salaud scheiße arschloch "
                 "mierda cabrón puta",
}
PATTERNS = {
    "address": r"(?i)\byou(?:'re| are)? (?:such |all |just )?(?:an? )?(?:idiot|moron|loser|clown|scum|trash|pathetic"
               r"|stupid|worthless|disgusting)",
    "threat": r"(?i)\b(?:kill|hurt|shoot|hang) (?:you|yourself|them all)\b|\bhope you die\b|\bgo die\b",
    "masked": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]+t|b[*#!1]+tch|a[*#$]{2}hole)",
}
# Words that reviewers' labels suggest are dealt into this many further lists.
SUGGESTED_LISTS, SUGGESTED_WORDS = 4, 1_000
# The sample is small. With so few tasks gradients go straight to the driver instead of over a shuffle.
_FIT_TASKS = 4
_LEAST_DOCS, _LEAST_SHARE = 10, 0.6

_SPLIT = f"[{ascii_except(chr(39))}]+"


def _terms(text: Column) -> Column:
    """The distinct words of a text and the stems of its longer words, as insults are inflected.

    A stem is the first four or five letters, marked with ``*``.
    """
    return let(F.array_distinct(F.split(F.lower(text), _SPLIT)), lambda words: let(
        F.filter(words, lambda w: F.length(w) > STEMS[0]), lambda longer: F.array_distinct(F.concat(words, *[
            F.transform(longer, lambda w, n=n: F.concat(F.substring(w, 1, n), F.lit("*"))) for n in STEMS]))))


def suggested_words(words: DataFrame) -> list[str]:
    """Words and stems whose documents were mostly marked toxic, the most frequent first.

    ``words`` has one row per distinct word or stem of each document, with its label.
    """
    counts = words.groupBy("word").agg(F.count("*").alias("docs"), F.sum("toxic").alias("marked"))
    top = (counts.where((F.col("docs") >= _LEAST_DOCS) & (F.col("marked") >= F.col("docs") * _LEAST_SHARE)
                        & (F.col("word") != ""))
           .orderBy(F.desc("marked"), "word").limit(SUGGESTED_WORDS))
    return [r["word"] for r in top.collect()]


def fit_label_model(votes: np.ndarray, counts: np.ndarray, steps: int = 50) -> np.ndarray:
    """Posterior probability of the toxic class for each pattern of votes.

    ``votes`` has a row of zeros and ones per pattern, ``counts`` how many texts
    show it.  The last voter is the reviewer, whose error rates are given.  They
    anchor the classes.  Each step estimates how often every other voter fires
    in either class, and how strongly these voters are correlated within a
    class.  A voter's evidence is divided by the number of voters that it
    amounts to a copy of.  Only the reviewer's silence counts, since a list that
    finds nothing may be in another language.
    """
    votes, counts = votes.astype(float), counts.astype(float)
    lists, marked = votes[:, :-1], votes[:, -1] > 0
    prior = float(np.clip(counts[marked].sum() / counts.sum(), 1e-4, 1 - 1e-4))
    anchor = np.log(prior / (1 - prior)) + np.where(
        marked, np.log((1 - REVIEWER_MISSES) / REVIEWER_FALSE_ALARMS),
        np.log(REVIEWER_MISSES / (1 - REVIEWER_FALSE_ALARMS)))
    posterior = 1 / (1 + np.exp(-anchor))
    for _ in range(steps):
        overlap, rates = np.zeros((lists.shape[1], lists.shape[1])), []
        for weight in (counts * posterior, counts * (1 - posterior)):
            rate = (weight @ lists + 0.1) / (weight.sum() + 1)
            off, spread = lists - rate, np.sqrt(rate * (1 - rate)) + 1e-9
            overlap += (off * weight[:, None]).T @ off / (weight.sum() + 1e-9) / np.outer(spread, spread) / 2
            rates.append(rate)
        np.fill_diagonal(overlap, 0)
        copies = 1 + np.clip(overlap, 0, 1).sum(axis=1)
        evidence = anchor + lists @ (np.log(rates[0] / rates[1]) / copies)
        moved = 1 / (1 + np.exp(-np.clip(evidence, -30, 30)))
        done = np.abs(moved - posterior).max() < 1e-6
        posterior = moved
        if done:
            break
    return posterior


def _votes(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Each labelled text's votes as bits: lists, patterns, and the reviewer's label last."""
    lists = [v.split() for v in LEXICONS.values()]
    suggested = suggested_words(words)
    lists += [suggested[i::SUGGESTED_LISTS] for i in range(SUGGESTED_LISTS)]
    assert len(lists) + len(PATTERNS) < MAX_VOTERS
    by_word: dict[str, int] = {}
    for i, members in enumerate(lists):
        for word in members:
            by_word[word] = by_word.get(word, 0) | 1 << i
    spark = texts.sparkSession
    listed = spark.createDataFrame(list(by_word.items()), "word string, bits int")  # at most SUGGESTED_WORDS and the lists above
    fired = words.join(F.broadcast(listed), "word").groupBy("doc_id").agg(F.bit_or("bits").alias("bits"))
    seen = F.coalesce("bits", F.lit(0))
    for i, pattern in enumerate(PATTERNS.values(), len(lists)):
        seen = seen.bitwiseOR(F.when(F.col("text").rlike(pattern), 1 << i).otherwise(0))
    label = F.col("toxic").cast("int") * (1 << len(lists) + len(PATTERNS))
    return texts.join(fired, "doc_id", "left").select("doc_id", "text", seen.bitwiseOR(label).alias("votes"))


def learn_toxicity(spark: SparkSession, labelled: DataFrame) -> PipelineModel | None:
    """Learn from ``doc_id``, ``text`` and ``toxic`` (0 or 1); rows with a NULL teach nothing.

    Returns None if no text is left or all look alike.
    """
    path = fresh_dir(spark, "labelled-texts")
    only(labelled, "doc_id", "text", "toxic").where(
        "doc_id IS NOT NULL AND text IS NOT NULL AND toxic IS NOT NULL").write.parquet(path)
    texts = spark.read.parquet(path)
    words = texts.select("doc_id", "toxic", F.explode(_terms(F.col("text"))).alias("word"))
    voted_path = fresh_dir(spark, "voted-texts")
    _votes(texts, words).select("doc_id", "votes").write.parquet(voted_path)
    voted = spark.read.parquet(voted_path)
    patterns = voted.groupBy("votes").agg(F.count("*").alias("n")).orderBy("votes").toPandas()
    if len(patterns) < 2:
        return None
    bits = (patterns["votes"].to_numpy()[:, None] >> np.arange(len(LEXICONS) + SUGGESTED_LISTS + len(PATTERNS) + 1)) & 1
    posterior = fit_label_model(bits, patterns["n"].to_numpy())
    beliefs = spark.createDataFrame(
        [(int(v), float(p)) for v, p in zip(patterns["votes"], posterior, strict=True)], "votes int, belief double")
    share = FIT_ROWS / max(FIT_ROWS, int(patterns["n"].sum()))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    believed = voted.where(chosen).join(F.broadcast(beliefs), "votes").select("doc_id", "belief")
    sides = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("belief").alias("weight")),
                              F.struct(F.lit(0.0).alias("label"), (1 - F.col("belief")).alias("weight"))))
    features = HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES, binary=True)
    rows = (features.transform(texts.where(chosen).join(believed, "doc_id").withColumn("terms", _terms(F.col("text"))))
            .select("features", sides.alias("side")).select("features", "side.*").where("weight > 0.001")
            .coalesce(_FIT_TASKS))
    fitted = LogisticRegression(weightCol="weight", maxIter=60, regParam=3e-4, elasticNetParam=1.0,
                                standardization=False).fit(rows)
    return PipelineModel([features, fitted])


def toxicity_scores(texts: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``score``, the probability that a text is toxic. NULL counts as empty; without a model all get 0."""
    if model is None:
        return texts.withColumn("score", F.lit(0.0))
    scored = model.transform(texts.withColumn("terms", _terms(F.coalesce("text", F.lit("")))))
    return scored.withColumn("score", vector_to_array("probability")[1]).select(*texts.columns, "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from two thirds of those with ``labels``.

    The rest is held out, chosen by a checksum of the id, to measure accuracy on.
    """
    docs = only(read_table(spark, folder, "documents"), "doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = only(read_table(spark, folder, "labels"), "doc_id", "toxic").where(~held_out)
    model = learn_toxicity(spark, docs.where(~held_out).join(labels, "doc_id"))
    scored = toxicity_scores(docs.withColumn("held_out", held_out), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
