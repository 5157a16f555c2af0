"""Fill-in-the-middle transformation of training texts.

A text is cut at line ends into a prefix, a middle and a suffix, and the parts are
put in an order from which a model learns to write the middle.  The cuts are drawn
from a hash of the document's id, so reruns agree.

The number ``n`` of lines is counted first.  Two cuts ``a <= b`` then make a
pattern for this one row: a group of exactly ``a`` lines, one of ``b - a`` lines and
the rest.  One match captures all three parts.  Every quantifier is possessive:
nothing is ever tried again, and Java repeats possessive groups in a loop instead
of by recursion, so texts of any number of lines are safe.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .columns import only

# A line with its line end, or what is left after the last one.
LINE = r"[^\n]*+\n|[^\n]++"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


@dataclass(frozen=True)
class FillSettings:
    """``seed`` goes into every draw.

    ``changed`` percent of the texts are rearranged, ``suffix_first`` percent of these in form spm.
    """

    seed: int = 7
    changed: int = 100
    suffix_first: int = 50


def _draws(key: Column, seed: int) -> list[Column]:
    """Four whole numbers of 32 bits, drawn from the seed and a key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]


def _marked(text: Column) -> Column:
    return text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)


def _pattern(a: Column, b: Column) -> Column:
    """Captures the first ``a`` lines, those up to line ``b``, and the rest."""
    return F.concat(F.lit(rf"(?s)\A((?:{LINE}){{"), a, F.lit(rf"}}+)((?:{LINE}){{"), b - a, F.lit(r"}+)(.*+)\z"))


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    psm, spm = rf"(?s)\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*+)\z", rf"(?s)\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*+)\z"
    return (F.when(form == "psm", F.regexp_replace(output, psm, "$1$3$2"))
            .when(form == "spm", F.regexp_replace(output, spm, "$2$3$1")).otherwise(output))


def fill_in_middle(docs: DataFrame, settings: FillSettings = FillSettings()) -> DataFrame:
    """Rearrange each text for fill-in-the-middle training.

    Returns ``doc_id``, ``text``, the number ``n`` of its lines, ``form``, ``output``, and the
    characters of prefix and middle.  In form ``psm`` the output is prefix, suffix, middle, in
    ``spm`` suffix, prefix, middle, each after its mark.  Empty texts, NULL ones (which count as
    empty) and texts that hold a mark themselves stay as they are, in form ``plain``, without
    part lengths.  Every row gives one row, and rows of equal id and text equal results; a
    NULL id is drawn for like an empty one.  Other columns are ignored.
    """
    h1, h2, h3, h4 = _draws(F.col("doc_id"), settings.seed)
    counted = only(docs, "doc_id", "text").withColumn("text", F.coalesce("text", F.lit(""))).withColumn(
        "n", F.regexp_count("text", F.lit(LINE)).cast("bigint"))
    plain = (F.col("text") == "") | _marked(F.col("text")) | (h3 % 100 >= settings.changed)
    form = F.when(plain, "plain").when(h4 % 100 < settings.suffix_first, "spm").otherwise("psm")
    cuts = [h % (F.col("n") + 1) for h in (h1, h2)]
    drawn = counted.select("doc_id", "text", "n", form.alias("form"),
                           _pattern(F.least(*cuts), F.greatest(*cuts)).alias("pattern"))
    order = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(
        f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    output = drawn.withColumn("output", F.when(F.col("form") == "plain", F.col("text")).otherwise(
        F.regexp_replace(F.col("text"), F.col("pattern"), order)))

    def up_to(mark: str) -> Column:
        return F.char_length(F.substring_index("output", mark, 1))

    # A mark stands in the output once, as no text that holds one is rearranged.
    prefix = F.when(F.col("form") == "psm", up_to(SUFFIX) - len(PREFIX)).when(
        F.col("form") == "spm", up_to(MIDDLE) - up_to(PREFIX) - len(PREFIX))
    middle = F.when(F.col("form") != "plain", F.char_length("output") - up_to(MIDDLE) - len(MIDDLE))
    return output.select("doc_id", "text", "n", "form", "output", prefix.cast("bigint").alias("prefix_chars"),
                         middle.cast("bigint").alias("middle_chars"))


def filled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all ``documents`` rearranged for fill-in-the-middle training, and of the texts restored from them."""
    def digest(text: Column) -> Column:
        return F.sha2(F.encode(text, "UTF-8"), 256)

    return fill_in_middle(read_table(spark, folder, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
        digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256"))
