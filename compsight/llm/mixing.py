"""A training mix that draws sources by target weight.

The words of each source are laid end to end and cut into blocks of fixed
length.  A source's target, in words, becomes a number of slots.  Every slot is
thrown into an output shard at random, so the counts of the sources in a shard
are multinomial while each source's total stays exact.  Slot ``i`` of a source
takes the block at place ``i`` of a pseudorandom permutation of that source's
blocks.  The permutation is computed from the index alone, so shards can be
made in any order, again and again, and slots meet their blocks in one join on
the block index.  A source that is wanted more often than it is large is gone
through again in a new order.

Everything is built from DataFrame functions.  Only word counts and block
indexes are shuffled, never text, and all running sums go over groups whose
size grows with the square root of a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import fresh_dir
from ..tables import read_table
from .columns import SPACE, WORD, let, only

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5        # words of the mix per word of the input
MOST_REPEATS = 2   # no source gives more than this many times its words
BLOCK_WORDS = 1024
SHARD_SLOTS = 4096
SEED = 20_240

_SLOT_CHUNK = 512  # slots made from one row, so that a large source is spread over many tasks
_WALK = 64


def with_copy(rows: DataFrame, *also: str) -> DataFrame:
    """Number the rows that share a ``doc_id`` from 1 in column ``copy``, in an order set by their content."""
    order = Window.partitionBy("doc_id").orderBy(*[F.col(c).asc_nulls_first() for c in also])
    return rows.withColumn("copy", F.row_number().over(order))


def source_targets(sizes: DataFrame) -> DataFrame:
    """One row per source: its number, documents, words, and target in words.

    Weights repeat over the sources in code-point order, NULL last.  A target
    stops at ``MOST_REPEATS`` times the source's words and what is above goes to
    the others by weight, until none is above.  That is the same as one common
    rate of words per weight, the largest rate that any prefix of the sources,
    in the order in which they reach their limit, would give.
    """
    weights = F.array(*[F.lit(w) for w in WEIGHTS])
    named = Window.orderBy(F.col("source").asc_nulls_last())  # these windows see one row per source
    filled = Window.orderBy("reach", "source_no")
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    per = (sizes.groupBy("source").agg(F.count("*").alias("docs"), F.sum("size").alias("source_size"))
           .withColumn("source_no", F.row_number().over(named) - 1)
           .withColumn("weight", F.element_at(weights, (F.col("source_no") % len(WEIGHTS) + 1).cast("int")))
           .withColumn("limit", F.col("source_size") * float(MOST_REPEATS))
           .withColumn("reach", F.col("limit") / F.col("weight")))
    left = F.sum("source_size").over(whole) * SHARE - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (per.withColumn("rate", left / open_weight)
            .withColumn("target", F.least("limit", F.max("rate").over(whole) * F.col("weight")))
            .select("source", "source_no", "docs", "source_size", "target"))


def _placed(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """The rows with the place of their first word in their source.

    Rows are dealt into groups, about as many as each group has rows, and
    running sums are taken over the groups and within each group.
    """
    dealt = (sizes.join(sources, sizes["source"].eqNullSafe(sources["source"]))
             .select("doc_id", "copy", "size", "source_no",
                     F.pmod(F.xxhash64(F.lit(SEED), "doc_id", "copy"), F.ceil(F.sqrt("docs"))).alias("part")))
    groups = dealt.groupBy("source_no", "part").agg(F.sum("size").alias("group_size"))
    up_to = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("source_no", "part", F.coalesce(F.sum("group_size").over(up_to), F.lit(0)).alias("base"))
    within = (Window.partitionBy("source_no", "part").orderBy("doc_id", "copy")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (dealt.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(groups, ["source_no", "part"])
            .select("source_no", "doc_id", "copy", "size", (F.col("base") + F.col("ahead")).alias("place")))


def _pieces(placed: DataFrame) -> DataFrame:
    """Each row's words cut at block borders: one row per document and block."""
    first, last = F.col("place"), F.col("place") + F.col("size") - 1
    cut = placed.where(F.col("size") > 0).withColumn("block", F.explode(F.sequence(
        F.floor(first / BLOCK_WORDS), F.floor(last / BLOCK_WORDS))))
    start = F.greatest(first, F.col("block") * BLOCK_WORDS)
    end = F.least(last + 1, (F.col("block") + 1) * BLOCK_WORDS)
    return cut.select("source_no", "block", "doc_id", "copy", (start - first).alias("start"),
                      (start - F.col("block") * BLOCK_WORDS).alias("at"), (end - start).alias("words"))


def permuted(index: Column, n: Column, *key: Column) -> Column:
    """Place of ``index`` in a pseudorandom permutation of ``0 .. n-1`` that ``key`` selects.

    A four-round Feistel network permutes the square just above ``n``; results
    outside are permuted on until they fall inside.
    """
    def mixed(x: Column, side: Column) -> Column:
        left, right = F.floor(x / side), x % side
        for step in range(4):
            left, right = right, F.pmod(left + F.pmod(F.xxhash64(F.lit(SEED + step), right, *key), side), side)
        return left * side + right

    side = F.ceil(F.sqrt(n)).cast("long")
    return let(side, lambda s: F.aggregate(
        F.sequence(F.lit(1), F.lit(_WALK)), mixed(index.cast("long"), s),
        lambda x, _: F.when(x < n, x).otherwise(mixed(x, s))))


def _slots(sources: DataFrame) -> DataFrame:
    """One row per slot of the mix: its shard, its source's block and how many words it takes."""
    size, want = F.col("source_size"), F.round("target").cast("long")
    plan = (sources.where((size > 0) & (want > 0))
            .withColumn("full", F.floor(size / BLOCK_WORDS))
            .withColumn("per_round", F.ceil(size / BLOCK_WORDS))
            .withColumn("rounds", F.floor(want / size))
            .withColumn("rest", want - F.col("rounds") * size)
            .withColumn("whole", F.least("full", F.floor(F.col("rest") / BLOCK_WORDS)))
            .withColumn("part_words", F.col("rest") - F.col("whole") * BLOCK_WORDS)
            .withColumn("slots", F.col("rounds") * F.col("per_round") + F.col("whole")
                        + (F.col("part_words") > 0).cast("long")))
    shards = F.greatest(F.ceil(F.sum("slots").over(Window.partitionBy()) / SHARD_SLOTS), F.lit(1))
    chunks = (plan.withColumn("shards", shards)
              .withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"),
                                                        F.floor((F.col("slots") - 1) / _SLOT_CHUNK))))
              .repartition("source_no", "chunk"))
    low = F.col("chunk") * _SLOT_CHUNK
    slots = chunks.withColumn("slot", F.explode(F.sequence(
        low, F.least(low + _SLOT_CHUNK, F.col("slots")) - 1)))
    nth, index = F.floor(F.col("slot") / F.col("per_round")), F.col("slot") % F.col("per_round")
    last = (F.col("slot") == F.col("slots") - 1) & (F.col("part_words") > 0)
    return slots.select(
        F.pmod(F.xxhash64(F.lit(SEED), "source_no", "slot"), F.col("shards")).alias("shard"), "slot", "source_no",
        nth.alias("round"),
        F.when(index < F.col("full"), permuted(index, F.col("full"), F.col("source_no"), nth))
        .otherwise(F.col("full")).alias("block"),
        F.when(last, F.col("part_words")).otherwise(F.lit(BLOCK_WORDS)).alias("limit"))


def row_sizes(docs: DataFrame) -> DataFrame:
    """Key, source and number of words of every document; NULL texts have none."""
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = only(docs, "doc_id", "text", "source").select(
        "doc_id", "source", F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64(text).alias("text_hash"))
    return with_copy(counted, "text_hash", "source").drop("text_hash")


def mix_sources(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Draw the mix. Returns the documents' sizes, the sources' targets, and the mix.

    The mix has one row per piece of a document in a slot: ``shard``, ``slot``,
    ``source_no``, ``round`` (how often the source was gone through before),
    ``doc_id``, ``copy``, and ``words`` words from word ``start`` on.  Documents
    without words take no part.  Sizes are written to the shared folder first,
    as they are read several times.
    """
    path = fresh_dir(spark, "mix-sizes")
    row_sizes(docs).write.parquet(path)
    sizes = spark.read.parquet(path)
    targets_path = fresh_dir(spark, "mix-targets")
    source_targets(sizes).write.parquet(targets_path)
    sources = spark.read.parquet(targets_path)
    # Slots come out of few rows, so their number can't be judged by the size of those; never broadcast them.
    mix = (_slots(sources).hint("merge").join(_pieces(_placed(sizes, sources)), ["source_no", "block"])
           .withColumn("words", F.least("words", F.col("limit") - F.col("at")))
           .where(F.col("words") > 0)
           .select("shard", "slot", "source_no", "round", "doc_id", "copy", "start", "words"))
    return sizes, sources, mix


def mixed_sizes(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """How many words the mix takes from each document, beside its source's size and target."""
    sizes, sources, mix = mix_sources(spark, docs)
    taken = mix.groupBy(F.col("doc_id").alias("id"), F.col("copy").alias("no")).agg(F.sum("words").alias("taken"))
    rows = sizes.join(sources.select(F.col("source").alias("name"), "source_size", "target"),
                      F.col("source").eqNullSafe(F.col("name")))
    return (rows.join(taken, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("copy") == F.col("no")), "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The mix as documents: one row per document and time that its source was gone through.

    A document taken whole keeps its text; of others the taken words stay, with
    the white space after them.  ``n_chars`` follows the text.
    """
    _, _, mix = mix_sources(spark, docs)
    runs = (mix.groupBy("doc_id", "copy", "round")
            .agg(F.sum("words").alias("words"), F.sort_array(F.collect_list(F.struct("start", "words"))).alias("runs"))
            .groupBy(F.col("doc_id").alias("id"))
            .agg(F.collect_list(F.struct("copy", "round", "words", "runs")).alias("takes")))
    # Further columns may have any names, so they are renamed on the way.
    others = {c: f"_other_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "source", "text")}
    rows = with_copy(docs.withColumnsRenamed(others).withColumn("_hash", F.xxhash64(F.coalesce("text", F.lit("")))), "_hash", "source")
    words = F.regexp_extract_all("text", F.lit(rf"(?:^[{SPACE}]+)?{WORD}[{SPACE}]*"), F.lit(0))
    chosen = (rows.join(runs, F.col("doc_id").eqNullSafe(F.col("id")))
              .withColumn("take", F.explode(F.filter("takes", lambda t: t["copy"] == F.col("copy"))))
              .withColumn("_text", F.when(F.regexp_count("text", F.lit(WORD)) == F.col("take.words"), F.col("text"))
                          .otherwise(let(words, lambda w: F.array_join(F.flatten(F.transform(
                              F.col("take.runs"), lambda r: F.slice(
                                  w, (r["start"] + 1).cast("int"), r["words"].cast("int")))), "")))))
    new = {"text": F.col("_text").alias("text"), "n_chars": F.char_length("_text").cast("long").alias("n_chars")}
    return chosen.select(*[new[c] if c in new else F.col(others.get(c, c)).alias(c) for c in docs.columns])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from each of all ``documents``."""
    return mixed_sizes(spark, read_table(spark, folder, "documents"))
