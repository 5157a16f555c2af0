"""Removal of lines that recur across documents, by a tree of line templates.

Lines made by the same template differ only in variable fields: a date, a
number, a name.  Tokens with a digit are variable from the start, as long as
letters remain in the line.  For other fields, as in log parsing, a tree of fixed
depth groups the lines first by their number of tokens and then by their leading
tokens.  A leaf can hold many templates, so its lines are grouped further:

- by all tokens but one stretch.  Lines of such a group are alike whatever else
  the leaf holds.
- by one stretch of tokens.  Lines that vary in several places still have one in
  common.  The most frequent tokens of the group, if at least half of its lines
  have them, make its template, and lines that agree with it closely enough
  belong to it.  The whole leaf is such a group too.

A line that recurs in enough documents is kept in the document with the smallest
id and dropped from all others.  Lines that only share a template can be alike by
chance, so these must be in more documents, and with several values.

Only DataFrame functions are used.  Lines travel as hashes.  Tokens are looked
at once per distinct line, and only in leaves in which different lines meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from ..tables import read_table
from .columns import SPACE, WORD, let, only

LEADING_TOKENS = 3
SIMILARITY = 0.8     # of the tokens behind the leading ones
LEAST_COMPARED = 5   # tokens behind the leading ones that a comparison needs

# Short lines recur by chance and by habit, long ones don't.  Characters count as
# well as tokens, as some scripts put no spaces between words.
LONG_TOKENS, LONG_CHARS, LONG_DOCS = 8, 40, 2
SHORT_TOKENS, SHORT_CHARS, SHORT_DOCS = 3, 12, 5
SHORTEST_DOCS = 10

# What lines that aren't equal need to count as one template.
VARIED_DOCS, VARIED_LINES = 5, 3

VARIABLE = "<*>"
# Thai, Lao, Burmese, Khmer, Chinese and Japanese: a token can be a whole paragraph, so only its digits vary.
_SPACELESS = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3000-\u9FFF"
_WITH_DIGIT = (rf"(?<![^{SPACE}])[^0123456789{SPACE}{_SPACELESS}]*+[0-9][^{SPACE}{_SPACELESS}]*+(?![^{SPACE}])"
               r"|[0-9]++")
_SKETCH_WORDS = 1 << 14


def _tokens(line: Column) -> Column:
    return F.regexp_extract_all(line, F.lit(WORD), F.lit(0))


def _form(line: Column, tokens: Column) -> Column:
    """Tokens of a line, with those that hold a digit made variable unless no letter would remain."""
    masked = let(F.regexp_replace(line, _WITH_DIGIT, VARIABLE),
                 lambda m: F.when(m.rlike(r"\p{L}"), _tokens(m)).otherwise(tokens))
    return F.when(line.rlike("[0-9]"), masked).otherwise(tokens)


def _needed_docs(tokens: Column) -> Column:
    size, chars = F.size(tokens), F.length(F.array_join(tokens, " "))
    return (F.when((size >= LONG_TOKENS) | (chars >= LONG_CHARS), LONG_DOCS)
            .when((size >= SHORT_TOKENS) | (chars >= SHORT_CHARS), SHORT_DOCS).otherwise(SHORTEST_DOCS))


def _key(line: Column) -> Column:
    """Where a line belongs in the tree, and what tells it from other lines there."""
    return let(_tokens(line), lambda t: let(_form(line, t), lambda f: F.struct(
        F.size(t).alias("tokens"), _needed_docs(t).alias("needed"),
        F.xxhash64(F.size(t), F.slice(f, 1, LEADING_TOKENS)).alias("leaf"),
        F.xxhash64(f).alias("form"), F.xxhash64(t).alias("line"))))


def _lines(docs: DataFrame) -> DataFrame:
    """The distinct lines of every document, as keys. Blank lines are left out."""
    keys = F.transform(F.split("text", "\n", -1), _key)
    return (docs.select("doc_id", F.explode(F.array_distinct(F.filter(keys, lambda k: k["tokens"] > 0))).alias("key"))
            .select("doc_id", "key.*"))


def _maybe_in(ids: DataFrame, value: Column) -> Column:
    """A test that every one of ``ids`` passes, and few others while these are few.

    It looks a bit up in a table of fixed size, so that most documents can be
    left out before they are read and shuffled.
    """
    hashed = F.xxhash64(F.col(ids.columns[0]))
    bits = (ids.select(F.pmod(hashed, F.lit(_SKETCH_WORDS)).alias("word"),
                       F.pmod(F.shiftright(hashed, 32), F.lit(63)).alias("bit"))
            .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, cast(bit AS int))")).alias("bits")).collect())
    table = [0] * _SKETCH_WORDS
    for row in bits:  # at most one row per word of the table
        table[row["word"]] = row["bits"]
    words = F.split(F.lit(",".join(map(str, table))), ",").cast("array<bigint>")
    sought = F.xxhash64(value)
    return F.getbit(F.get(words, F.pmod(sought, F.lit(_SKETCH_WORDS)).cast("int")),
                    F.pmod(F.shiftright(sought, 32), F.lit(63)).cast("int")) == 1


def _enough() -> Column:
    """Whether a group of forms is large enough to hold a template."""
    return ((F.count("*") >= VARIED_LINES) & (F.sum("docs") >= VARIED_DOCS)).alias("enough")


def _compared_tokens(spark: SparkSession, docs: DataFrame, forms: DataFrame) -> DataFrame:
    """Hashes of the tokens behind the leading ones and their places (``rest``), for forms that can have a template.

    They are read from the first document that holds the form.
    """
    long = forms.where(F.col("tokens") >= LEADING_TOKENS + LEAST_COMPARED)
    crowded = long.groupBy("leaf").agg(_enough()).where("enough").select("leaf")
    path = fresh_dir(spark, "compared-lines")
    long.join(crowded, "leaf").select("leaf", "form", "docs", "needed", "first_doc").write.parquet(f"{path}/met")
    met = spark.read.parquet(f"{path}/met")
    behind = F.transform(F.split("text", "\n", -1), lambda x: let(_form(x, _tokens(x)), lambda f: F.struct(
        F.xxhash64(f).alias("form"),
        F.transform(F.slice(f, F.lit(LEADING_TOKENS + 1), F.greatest(F.size(f), F.lit(1))),
                    lambda w, i: F.xxhash64(i, w)).alias("rest"))))
    held = (docs.where(_maybe_in(met.select("first_doc"), F.col("doc_id")))
            .select(F.col("doc_id").alias("first_doc"), F.explode(F.filter(
                behind, lambda b: F.size(b["rest"]) >= LEAST_COMPARED)).alias("held"))
            .select("first_doc", "held.*"))
    (met.join(held, ["first_doc", "form"]).groupBy("leaf", "form", "docs", "needed").agg(F.first("rest").alias("rest"))
     .write.parquet(f"{path}/rest"))
    return spark.read.parquet(f"{path}/rest")


def _alike(rest: DataFrame) -> DataFrame:
    """Forms that may come from one template: ``form`` with its counts and ``template``. A form can have several."""
    size = F.size("rest")
    may_differ = (size - F.ceil(size * SIMILARITY)).cast("int")
    step = F.greatest(F.floor(may_differ / 2).cast("int"), F.lit(1))
    starts = F.transform(F.sequence(F.lit(0), size - may_differ + step - 1, step),
                         lambda i: F.least(i, size - may_differ))
    but_one_stretch = F.transform(starts, lambda i: F.xxhash64(
        F.lit("without"), "leaf", i, F.slice("rest", F.lit(1), i), F.slice("rest", i + may_differ + 1, size)))
    counts = ["form", "docs", "needed"]
    same = rest.select(*counts, F.explode(but_one_stretch).alias("template"))

    # With one stretch more than there are places that may differ, one stretch is the same in any two lines that are alike.
    def border(b: Column) -> Column:
        return F.floor(b * size / (may_differ + 1)).cast("int")

    one_stretch = F.transform(F.sequence(F.lit(0), may_differ), lambda b: F.xxhash64(
        F.lit("with"), "leaf", b, F.slice("rest", border(b) + 1, border(b + 1) - border(b))))
    # Tokens follow only where enough lines have met, and once for all places at which the same lines meet.
    placed = rest.select("form", "docs", F.explode(F.concat(F.array(F.xxhash64("leaf")), one_stretch)).alias("template"))
    crowded = (placed.groupBy("template").agg(F.count("*").alias("of"), F.bit_xor("form").alias("held"), _enough())
               .where("enough").groupBy("of", "held").agg(F.min("template").alias("template")).drop("held"))
    placed = placed.drop("docs").join(crowded, "template").join(rest, "form")
    usual = (placed.select("template", "of", F.posexplode("rest").alias("place", "token"))
             .groupBy("template", "of", "place", "token").agg(F.count("*").alias("n")).where("n * 2 >= of")
             .groupBy("template", "place").agg(F.max(F.struct("n", "token")).alias("most"))
             .groupBy("template").agg(F.collect_list("most.token").alias("usual")))
    agree = F.size(F.array_intersect("rest", "usual"))
    return same.union(placed.join(usual, "template").where(agree >= size * SIMILARITY).select(*counts, "template"))


def _varied_templates(spark: SparkSession, docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """Lines that aren't equal but may recur as one: ``line``, ``template`` and the documents ``needed``."""
    needed = F.greatest(F.max("needed"), F.lit(VARIED_DOCS)).alias("needed")
    forms = distinct.groupBy("tokens", "leaf", "form").agg(
        F.count("*").alias("lines"), F.sum("docs").alias("docs"), F.min("first_doc").alias("first_doc"), needed)
    path = fresh_dir(spark, "line-templates")
    _alike(_compared_tokens(spark, docs, forms)).write.parquet(path)
    alike = spark.read.parquet(path)
    # Templates of the same forms are one.
    found = (alike.groupBy("template").agg(F.count("*").alias("forms"), F.sum("docs").alias("docs"), needed,
                                          F.bit_xor("form").alias("held"))
             .where((F.col("forms") >= VARIED_LINES) & (F.col("docs") >= F.col("needed")))
             .groupBy("forms", "held").agg(F.min("template").alias("template"), needed)
             .select("template", "needed"))
    by_digits = forms.where((F.col("lines") >= VARIED_LINES) & (F.col("docs") >= F.col("needed"))).select(
        "form", F.xxhash64(F.lit("digits"), "form").alias("template"), "needed")
    return (alike.drop("needed").join(found, "template").select("form", "template", "needed").union(by_digits)
            .join(distinct.select("form", "line"), "form").select("line", "template", "needed"))


def recurring_lines(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Lines to drop: ``doc_id`` and the hashes of its lines (``drop``) that are at home elsewhere.

    The documents' line keys are written to the shared folder, as they are
    counted first and looked up afterwards.  A line that stands in a document
    several times counts once, and so does a template.
    """
    texts = only(docs, "doc_id", "text")
    path = fresh_dir(spark, "line-keys")
    _lines(texts).write.parquet(f"{path}/lines")
    lines = spark.read.parquet(f"{path}/lines")
    (lines.groupBy("tokens", "needed", "leaf", "form", "line")
     .agg(F.count("*").alias("docs"), F.min("doc_id").alias("first_doc")).write.parquet(f"{path}/distinct"))
    distinct = spark.read.parquet(f"{path}/distinct")
    equal = distinct.where(F.col("docs") >= F.col("needed")).select("line", F.col("line").alias("template"), "needed")
    maybe = equal.union(_varied_templates(spark, texts, distinct))
    lines.select("doc_id", "line").join(maybe, "line").write.parquet(f"{path}/maybe")
    held = spark.read.parquet(f"{path}/maybe")
    homes = (held.select("template", "needed", "doc_id").distinct()
             .groupBy("template", "needed").agg(F.count("doc_id").alias("docs"), F.min("doc_id").alias("home"))
             .where(F.col("docs") >= F.col("needed")).select("template", "home"))
    return (held.join(homes, "template").where(F.col("doc_id") != F.col("home"))
            .groupBy("doc_id").agg(F.collect_set("line").alias("drop")))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, count_name: str = "lines_dropped") -> DataFrame:
    """The documents without recurring lines, and the number of lines dropped in a column ``count_name``.

    All columns stay.  NULL and empty texts stay as they are, and documents that
    lose every line stay with an empty text.  Rows that repeat an id count as one
    document, so they don't make a line recurrent.
    """
    path = fresh_dir(spark, "recurring-lines")
    recurring_lines(spark, docs).select(F.col("doc_id").alias("_id"), F.col("drop").alias("_drop")).write.parquet(path)
    found = spark.read.parquet(path)
    touched = F.coalesce(_maybe_in(found.select("_id"), docs["doc_id"]), F.lit(False))
    lines = F.split("text", "\n", -1)
    rest = F.filter(lines, lambda x: ~F.array_contains(F.col("_drop"), F.xxhash64(_tokens(x))))
    # Only documents that may lose lines are shuffled.
    joined = docs.where(touched).join(found, F.col("doc_id") == F.col("_id"), "left").drop("_id").unionByName(
        docs.where(~touched).withColumn("_drop", F.lit(None).cast("array<bigint>"))).withColumn(
        "_rest", F.when(F.col("_drop").isNotNull(), rest))
    dropped = F.when(F.col("_rest").isNotNull(), F.size(lines) - F.size("_rest")).otherwise(0)
    text = F.coalesce(F.array_join("_rest", "\n"), F.col("text"))
    return joined.select(*[text.alias(c) if c == "text" else F.col(c) for c in docs.columns],
                         dropped.alias(count_name))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` without lines that recur in other documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_recurring_lines(spark, docs)
