"""Winnowed document fingerprints.

A text becomes a sequence of words.  Every run of ``k`` words gets a hash, and
of every ``window`` consecutive hashes the smallest one is kept, the rightmost
of equal ones, together with its position.  Two texts that share a passage of
``k + window - 1`` words therefore keep at least one hash in common, wherever
the passage stands.

Everything is a column expression, so that fingerprints are computed next to
the scan and only the chosen hashes travel further.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..tables import read_table
from .columns import ascii_except, let, only

GRAM_WORDS = 5
WINDOW_GRAMS = 16

# Scripts without spaces between words; each such character is a word of its own.
_IDEOGRAPHS = r"⺀-꓏가-힯豈-﫿\x{20000}-\x{3FFFF}"
_WORD = f"[^{ascii_except('')}]+"
_WORD_OR_IDEOGRAPH = f"[{_IDEOGRAPHS}]|[^{ascii_except('')}{_IDEOGRAPHS}]+"
_ANY_IDEOGRAPH = r"[\x{2E80}-\x{3FFFF}]"  # one range, as every text is searched for it

# A kept gram is one long: 35 bits of hash above 28 bits that fall as the position grows.
_POSITION_BITS = 28
_LAST_POSITION = (1 << _POSITION_BITS) - 1

# Neighbours are found in ranges of ids. One row per range is broadcast, at most this many.
MAX_RANGES = 400_000
_RANGE_ROWS = 64
_QUANTILES = 128


def kept_grams(text: Column, k: int = GRAM_WORDS, window: int = WINDOW_GRAMS) -> Column:
    """The winnowed grams of a text as an array of longs, in text order.

    A text of fewer than ``k`` words is a single gram; without any word, or for
    NULL, the array is empty.
    """
    def gram(hashes: Column, at: Column) -> Column:
        code = F.shiftrightunsigned(F.xxhash64(F.slice(hashes, at + 1, k)), 64 - 35)
        return F.shiftleft(code, _POSITION_BITS) + (F.lit(_LAST_POSITION) - at)

    def grams(hashes: Column) -> Column:
        last = F.greatest(F.size(hashes) - k, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: gram(hashes, i))

    def winnow(codes: Column) -> Column:
        last = F.greatest(F.size(codes) - window, F.lit(0))
        return F.array_distinct(F.transform(
            F.sequence(F.lit(0), last), lambda i: F.array_min(F.slice(codes, i + 1, window))))

    def words(lowered: Column) -> Column:
        return F.when(lowered.rlike(_ANY_IDEOGRAPH), F.regexp_extract_all(lowered, F.lit(_WORD_OR_IDEOGRAPH), F.lit(0))
                      ).otherwise(F.regexp_extract_all(lowered, F.lit(_WORD), F.lit(0)))

    hashed = F.transform(let(F.lower(F.coalesce(text, F.lit(""))), words), lambda w: F.xxhash64(w))
    return let(hashed, lambda hashes: F.when(
        F.size(hashes) == 0, F.array().cast("array<bigint>")).otherwise(let(grams(hashes), winnow)))


def gram_hashes(kept: Column) -> Column:
    """The hashes of kept grams without their positions."""
    return F.transform(kept, lambda x: F.shiftright(x, _POSITION_BITS))


def fingerprint_text(kept: Column) -> Column:
    """Kept grams as text: ``hash@word`` in hexadecimal and decimal, separated by spaces."""
    return F.array_join(F.transform(kept, lambda x: F.concat(
        F.hex(F.shiftright(x, _POSITION_BITS)), F.lit("@"),
        (F.lit(_LAST_POSITION) - x.bitwiseAND(F.lit(_LAST_POSITION))).cast("string"))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard resemblance of the hashes of two arrays of kept grams; 1 if both are empty."""
    return let(gram_hashes(a), lambda x: let(gram_hashes(b), lambda y: let(
        F.size(F.array_union(x, y)), lambda n: F.when(n == 0, F.lit(1.0)).otherwise(
            F.size(F.array_intersect(x, y)) / n))))


def _id_range(spark: SparkSession, ids: DataFrame, key: str) -> Column:
    """A column that numbers ranges of ``key`` in ascending order, each with about as many rows.

    Quantiles cut the ids into pieces, and each piece is divided evenly. Rows
    without an id fall into range -1.
    """
    n = ids.count()
    ranges = max(1, min(MAX_RANGES // 2, n // _RANGE_ROWS))
    cuts = ids.approxQuantile(key, [i / _QUANTILES for i in range(_QUANTILES + 1)], 0.001)
    cuts = sorted(set(cuts)) or [0.0]
    each = math.ceil(ranges / max(1, len(cuts) - 1))
    bounds = F.array(*[F.lit(c) for c in cuts])
    at = F.col(key).cast("double")

    def within(i: Column) -> Column:
        low = F.element_at(bounds, i)
        high = F.coalesce(F.try_element_at(bounds, i + 1), low + 1)
        step = F.floor((at - low) / (high - low) * each).cast("long")
        return i.cast("long") * each + F.least(F.greatest(step, F.lit(0)), F.lit(each - 1))

    piece = F.greatest(F.size(F.filter(bounds, lambda c: c <= at)), F.lit(1))
    return F.when(F.col(key).isNull(), F.lit(-1).cast("long")).otherwise(let(piece, within))


def with_next(spark: SparkSession, rows: DataFrame, key: str, carried: dict[str, str]) -> DataFrame:
    """Add to each row columns of the row with the next larger ``key``; the last row gets the first.

    ``carried`` maps new column names to the columns they take from the next
    row.  The rows are dealt into ranges of ids.  The first row of each range is
    also sent to the range before it, so a single shuffle brings neighbours
    together and no task sees more than a range at a time.
    """
    number = _id_range(spark, rows.select(key), key)
    firsts = rows.select(key).withColumn("_range", number).groupBy("_range").agg(F.min(key).alias("_first"))
    order = Window.orderBy("_range")  # one narrow row per range, MAX_RANGES at most
    last = firsts.agg(F.max("_range").alias("_last"))
    guests = (firsts.withColumn("_before", F.lag("_range").over(order))
              .crossJoin(F.broadcast(last))  # a single row
              .select(F.col("_first"), F.coalesce("_before", "_last").alias("_before")))
    placed = (rows.withColumn("_range", number)
              .join(F.broadcast(guests), F.col(key).eqNullSafe(F.col("_first")), "left")
              .withColumn("_place", F.explode(F.filter(F.array(
                  F.struct(F.col("_range").alias("at"), F.lit(False).alias("guest")),
                  F.struct(F.col("_before").alias("at"), F.lit(True).alias("guest"))),
                  lambda p: p["at"].isNotNull())))
              .select(*rows.columns, "_place.at", "_place.guest"))
    beside = Window.partitionBy("at").orderBy("guest", F.col(key).asc_nulls_first())
    return (placed.withColumns({new: F.lead(old).over(beside) for new, old in carried.items()})
            .where(~F.col("guest")).drop("at", "guest"))


def fingerprint_edits(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Fingerprint every document and a copy of it whose second half comes from the next document.

    The copy shows how a fingerprint reacts to an edit.  NULL texts count as
    empty.  Repeated ids are neighbours of each other in no fixed order.
    """
    texts = only(docs, "doc_id", "text").withColumn("text", F.coalesce("text", F.lit("")))
    own = texts.withColumn("kept", kept_grams(F.col("text")))
    beside = with_next(spark, own, "doc_id", {"next_text": "text", "next_kept": "kept"})
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = (beside.withColumn("n_chars", n.cast("long"))
              .withColumn("edited", F.concat(F.substring(F.col("text"), F.lit(1), n - half),
                                             F.substring(F.col("next_text"), F.lit(1), half)))
              .withColumn("edited_kept", kept_grams(F.col("edited"))))
    return edited.select(
        "doc_id", "n_chars", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        fingerprint_text(F.col("kept")).alias("fingerprint"),
        fingerprint_text(F.col("edited_kept")).alias("edited_fingerprint"),
        likeness(F.col("kept"), F.col("edited_kept")).alias("near_edited"),
        likeness(F.col("kept"), F.col("next_kept")).alias("near_next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all ``documents`` and of their edited copies."""
    return fingerprint_edits(spark, read_table(spark, folder, "documents"))
