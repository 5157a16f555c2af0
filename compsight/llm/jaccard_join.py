"""Near duplicates: groups of documents linked by the Jaccard similarity of their word shingles.

One minus the similarity is a distance that keeps the triangle inequality, so a
few documents, the pivots, can tell which others can't be linked.  That fails
for unrelated texts, which are all as far from any pivot as can be.  A first step
sets these apart: linked sets of about ``n`` shingles differ in a few of them at
most, say ``d``, so if the shingles are dealt into ``d + 1`` classes by hash, one
class at least is the same in both sets.  Each class, with what a set has in it,
is a key.  Sets are dealt with others of about their size, and also with the next
smaller ones, as links reach across that border.  In small sets classes would
often be empty; there the keys are the sets' first shingles in a common order, as
many as a linked set can't all lack.  All keys are sorted across the cluster.

Many documents that meet under a key are unlike all the same, and in a large corpus
such meetings would chain most documents together.  So each document also has a
sketch: how many of its shingles fall into each of some bins.  Sets whose counts
differ by more than linked sets can differ are not linked.  What the sketches leave
joined up forms a group.

Small groups are compared in one task.  In larger ones each document belongs to
the region of its nearest pivot.  Documents that are linked to that pivot are
joined by it and need no comparison with each other.  The others are compared
with all regions within reach: two blocks of documents are left apart if some
pivot is farther from all of one than from all of the other, by more than a link
can span.  All comparisons are exact, and each returns fewer links than it has
documents, however many pairs are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import BROADCAST_MAX_ROWS
from ..session import fresh_dir
from ..tables import read_table
from .columns import only
from .components import connected_components

SMALL_SET = 64
# Shingles that are compared at a time, each document counting for DOCUMENT_WEIGHT more.
BLOCK_WEIGHT = 200_000
DOCUMENT_WEIGHT = 200
PIVOTS = 16
# Documents that met the same one are told apart by their sketches if there are no more than this.
MOST_MET = 10_000
_TEXTS_AT_ONCE = 500
_COLUMNS = 1 << 12
_LEAST_BINS, _BIN_SHINGLES, _FULL = 64, 4, 255


def word_hashes(text: str | None) -> np.ndarray:
    """A hash per word. Words are split at ASCII white space, and A to Z are lower-cased."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False) if words else np.empty(0, np.uint64)


def _spread(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(27)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of the runs of ``size`` words. Fewer words make one run, no words make none."""
    size = min(size, len(words))
    if not size:
        return np.empty(0, np.int64)
    n = len(words) - size + 1
    mixed = np.full(n, size, np.uint64)
    for i in range(size):
        mixed = _spread(mixed * np.uint64(0x9E3779B97F4A7C15) + words[i:i + n])
    return np.unique(mixed.view(np.int64))


def size_borders(percent: int) -> np.ndarray:
    """Ascending set sizes, so that linked sets lie between the same two of them or in neighbouring gaps."""
    borders = [1]
    while borders[-1] < 1 << 31:
        borders.append(borders[-1] * 100 // percent + 1)
    return np.array(borders, np.int64)


def regions(held: np.ndarray, percent: int, borders: np.ndarray) -> np.ndarray:
    """Hashes of the regions of a set. Linked sets share one.

    For sets of more than ``SMALL_SET`` shingles, empty classes are left out.
    Linked sets could then miss each other only if all their differences fell
    into different classes and filled all others, which is far less likely than
    a collision of hashes.
    """
    n, found = len(held), []
    if 0 < n <= SMALL_SET * 100 // percent:
        found.append(held[:n + (-percent * n // 100) + 1])
    if n >= SMALL_SET:
        hashed = _spread(held.view(np.uint64))
        own = int(np.searchsorted(borders, n, side="right"))
        for gap in (own, own - 1):
            most = int(borders[gap] + borders[gap + 1] - 2) * (100 - percent) // (100 + percent)
            part = hashed % np.uint64(most + 1)
            order = np.argsort(part, kind="stable")
            part = part[order]
            first = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
            inside = np.add.reduceat(_spread(hashed[order] + np.uint64(1)), first)
            found.append(_spread(_spread(inside + part[first]) + np.uint64(gap)).view(np.int64))
    return np.concatenate(found) if found else held


def sketch(held: np.ndarray) -> bytes:
    """Number of shingles in each bin, up to ``_FULL``. Larger sets have more bins, always a power of two."""
    bins = 1 << (max(_LEAST_BINS, len(held) // _BIN_SHINGLES) - 1).bit_length()
    at = _spread(held.view(np.uint64) + np.uint64(2)) & np.uint64(bins - 1)
    return np.minimum(np.bincount(at.astype(np.int64), minlength=bins), _FULL).astype(np.uint8).tobytes()


def _folded(counts: np.ndarray, bins: int) -> np.ndarray:
    """The counts that the same sets have in fewer bins."""
    return np.minimum(counts.reshape(len(counts), -1, bins).sum(axis=1, dtype=np.int32), _FULL)


def likely_links(ids: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join up all documents whose sketches don't rule out that they are linked."""
    bins = np.array([len(s) for s in sketches])
    tables = [(rows, np.frombuffer(b"".join(sketches[rows]), np.uint8).reshape(len(rows), -1))
              for rows in (np.flatnonzero(bins == b) for b in np.unique(bins))]
    found, left = [], np.ones(len(ids), bool)
    for first in range(len(ids)):
        queue = [first] if left[first] else []
        left[first] = False
        while queue:
            at = queue.pop()
            own = np.frombuffer(sketches[at], np.uint8)[None]
            for rows, table in tables:
                open_rows = left[rows]
                others = rows[open_rows]
                if not len(others):
                    continue
                common = min(own.shape[1], table.shape[1])
                apart = np.abs(_folded(table[open_rows], common) - _folded(own, common)).sum(axis=1)
                new = others[(100 + percent) * apart <= (100 - percent) * (sizes[at] + sizes[others])]
                left[new] = False
                queue += new.tolist()
                found += [(int(ids[at]), int(ids[other])) for other in new]
    return found


def _few_at_once(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in small frames, as what is made of a text can take more memory than the text."""
    for batch in batches:
        for start in range(0, len(batch), _TEXTS_AT_ONCE):
            yield batch[start:start + _TEXTS_AT_ONCE].reset_index(drop=True)


def _described(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Each document's number of shingles, two hashes of its set, its regions and its sketch."""
    borders = size_borders(percent)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _few_at_once(batches):
            rows = []
            for text in batch["text"]:
                held = shingles(word_hashes(text), size)
                mix = _spread(held.view(np.uint64)).sum().astype(np.uint64).view(np.int64)
                rows.append((len(held), int(held.sum()), int(mix), regions(held, percent, borders), sketch(held)))
            yield batch.drop(columns="text").join(pd.DataFrame(rows, columns=["n", "sum", "mix", "regions", "sketch"]))

    # pandas would turn ids that stand beside a NULL into floating-point numbers.
    given = texts.select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.col("doc_id").isNotNull().alias("named"), "text")
    return (given.mapInPandas(describe, "doc_id bigint, named boolean, n int, sum bigint, mix bigint, "
                                        "regions array<bigint>, sketch binary")
            .withColumn("doc_id", F.when(F.col("named"), F.col("doc_id"))).drop("named"))


def similarity(sets: list[np.ndarray], rows: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Distances of the first ``rows`` sets from all sets, and which of them are linked."""
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = times[column] > 1
    order = np.argsort(column[shared], kind="stable")
    row, column = row[shared][order], np.unique(column[shared][order], return_inverse=True)[1]
    both = np.zeros((rows, len(sets)), np.float32)
    last = int(column[-1]) + 1 if len(column) else 0
    for start in range(0, last, _COLUMNS):
        low, high = np.searchsorted(column, (start, start + _COLUMNS))
        held = np.zeros((len(sets), min(_COLUMNS, last - start)), np.float32)
        held[row[low:high], column[low:high] - start] = 1
        both += held[:rows] @ held.T
    size = np.array([len(s) for s in sets], np.int64)
    both = both.astype(np.int64)
    union = size[:rows, None] + size - both
    return 1 - both / union, 100 * both >= percent * union


def spanning(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that join up all that is connected: one less than each connected group has members."""
    found, left = [], np.ones(len(linked), bool)
    for first in range(len(linked)):
        queue = [first] if left[first] else []
        left[first] = False
        while queue:
            at = queue.pop()
            new = np.flatnonzero(linked[at] & left).tolist()
            left[new] = False
            queue += new
            found += [(at, other) for other in new]
    return found


def links(ids: np.ndarray, sets: list[np.ndarray], rows: int, percent: int) -> list[tuple[int, int]]:
    """Enough links between the first ``rows`` documents and all of these to show which are connected."""
    linked = np.zeros((len(sets), len(sets)), bool)
    linked[:rows] = similarity(sets, rows, percent)[1]
    linked[:, :rows] |= linked[:rows].T
    return [(int(ids[a]), int(ids[b])) for a, b in spanning(linked)]


def _meetings(spark: SparkSession, usable: DataFrame, percent: int, path: str) -> DataFrame:
    """Links ``u``, ``v`` that join up the documents that met under a key and may be linked.

    Keys are sorted over all partitions, so that one that a large part of all
    documents share spreads over several.  Each partition links its documents to
    the first it has under their key, and names the firsts under its outermost
    keys, which may go on in the partitions beside it.  All documents that met the
    same first are then compared by their sketches.  Links under keys that may not be
    complete where they were found (``cut``) stay as they are, and so do those to a
    document that very many others met.
    """
    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            key, doc = batch["key"].to_numpy(), batch["doc_id"].to_numpy()
            if not len(key):
                continue
            begins = np.concatenate(([True], key[1:] != key[:-1]))
            first = doc[np.maximum.accumulate(np.where(begins, np.arange(len(key)), 0))]
            if last is None:
                yield pd.DataFrame({"u": doc[:1], "v": doc[:1], "edge": key[:1], "cut": True})
            elif last[0] == key[0]:
                first[:int(np.argmin(key == key[0])) or len(key)] = last[1]
            last = key[-1], first[-1]
            cut = (key == key[0]) | (key == key[-1])
            met = pd.DataFrame({"u": doc, "v": first, "cut": cut})[doc != first].drop_duplicates()
            yield met.assign(edge=pd.array([None] * len(met), dtype="Int64"))
        if last is not None:
            yield pd.DataFrame({"u": [last[1]], "v": [last[1]], "edge": [last[0]], "cut": True})

    (usable.select("doc_id", F.explode("regions").alias("key"))
     .repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id")
     .mapInPandas(meet, "u bigint, v bigint, edge bigint, cut boolean").write.parquet(f"{path}/meetings"))
    met = spark.read.parquet(f"{path}/meetings")
    edges = met.where("edge IS NOT NULL")
    firsts = edges.groupBy("edge").agg(F.min("u").alias("least"))

    whole = met.where("NOT cut").select("u", "v").distinct()
    whole = whole.join(whole.groupBy("v").agg((F.count("*") > MOST_MET).alias("many")), "v")
    around = whole.where("NOT many")
    around = around.select("v", F.col("u").alias("doc_id")).union(around.select("v", "v").distinct())
    sketched = around.join(usable.select("doc_id", "n", "sketch"), "doc_id").groupBy("v").agg(
        *[F.collect_list(c).alias(c) for c in ("doc_id", "n", "sketch")])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [link for row in batch.itertuples() for link in likely_links(row.doc_id, row.n, row.sketch, percent)]
            yield pd.DataFrame(found, columns=["u", "v"], dtype="int64")

    return (sketched.mapInPandas(compare, "u bigint, v bigint").union(whole.where("many").select("u", "v"))
            .union(met.where("edge IS NULL AND cut").select("u", "v")).union(edges.join(firsts, "edge").select("u", "least")))


def _weight(n: str) -> Column:
    """Number of blocks that documents with these numbers of shingles fill."""
    return F.ceil(F.sum(F.col(n) + DOCUMENT_WEIGHT) / BLOCK_WEIGHT)


def _packed(members: DataFrame, *by: str) -> DataFrame:
    return members.groupBy(*by).agg(F.collect_list("doc_id").alias("ids"), F.collect_list(F.size("held")).alias("sizes"),
                                    F.flatten(F.collect_list("held")).alias("held"))


def _unpacked(sizes: np.ndarray, held: np.ndarray) -> list[np.ndarray]:
    return np.split(held, np.cumsum(sizes)[:-1])


def _renamed(packed: DataFrame, prefix: str) -> DataFrame:
    return packed.withColumnsRenamed({c: f"{prefix}{c}" for c in ("ids", "sizes", "held")})


def _grouped(spark: SparkSession, sets: DataFrame, groups: DataFrame, path: str) -> DataFrame:
    """Each document that met others, with its group, the blocks that fills, and whether it is a pivot of it."""
    (groups.select(F.col("node").alias("doc_id"), F.col("component").alias("joined"))
     .join(sets.groupBy("doc_id").agg(F.sum("n").alias("n")), "doc_id").write.parquet(f"{path}/grouped"))
    met = spark.read.parquet(f"{path}/grouped")
    filled = met.groupBy("joined").agg(
        _weight("n").alias("blocks"), F.count("*").alias("docs"),
        F.greatest(F.lit(1), F.least(F.lit(PIVOTS), F.floor(BLOCK_WEIGHT / F.avg("n")))).alias("pivots")).where("docs > 1")
    met = met.join(filled.drop("docs"), "joined")
    pivots = (met.where("blocks > 1").groupBy("joined", F.pmod(F.xxhash64("doc_id"), "pivots"))
              .agg(F.min(F.struct(F.xxhash64("n", "doc_id"), "doc_id"))["doc_id"].alias("doc_id"))
              .select("doc_id", F.lit(True).alias("pivot")))
    (met.join(pivots, "doc_id", "left").select("doc_id", "joined", "blocks", F.coalesce("pivot", F.lit(False)).alias("pivot"))
     .write.parquet(f"{path}/members"))
    return spark.read.parquet(f"{path}/members")


def _measured(members: DataFrame, percent: int) -> DataFrame:
    """Documents of large groups with their nearest pivot, their distances from all, and the pivots linked to them.

    Pivots that are linked to each other share one region.
    """
    pivots = _renamed(_packed(members.where("pivot"), "joined"), "pivot_")
    blocks = _packed(members, "joined", "blocks", F.pmod(F.xxhash64("doc_id"), "blocks").alias("block"))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                order = np.lexsort((row.pivot_sizes, row.pivot_ids))
                pivot_ids = row.pivot_ids[order]
                around = _unpacked(row.pivot_sizes, row.pivot_held)
                around = [around[i] for i in order]
                k = len(around)
                far, linked = similarity(around + _unpacked(row.sizes, row.held), k, percent)
                region = np.arange(k)
                for a, b in spanning(linked[:, :k]):
                    region[region == region[b]] = region[a]
                far, linked = far[:, k:].T, linked[:, k:].T
                nearest = far.argmin(axis=1)
                yield pd.DataFrame({
                    "doc_id": row.ids, "joined": row.joined, "n": row.sizes, "region": region[nearest],
                    "inside": linked[np.arange(len(far)), nearest], "far": list(far),
                    "linked": [pivot_ids[near] for near in linked]})

    return blocks.join(pivots, "joined").mapInPandas(
        measure, "doc_id bigint, joined bigint, n int, region int, inside boolean, far array<double>, linked array<bigint>")


def _within_reach(percent: int) -> Column:
    """Whether documents of two blocks can be linked, by their distances from every pivot."""
    span = (100 - percent) / 100 + 1e-9
    apart = F.arrays_zip("low", "high", "other_low", "other_high")
    return ~F.exists(apart, lambda p: F.coalesce(
        (p["low"] - p["other_high"] > span) | (p["other_low"] - p["high"] > span), F.lit(False)))


def _large_groups(spark: SparkSession, members: DataFrame, percent: int, path: str) -> tuple[DataFrame, DataFrame]:
    """Links of documents to pivots, and the pairs of blocks that are left to compare."""
    _measured(members, percent).write.parquet(f"{path}/measured")
    measured = spark.read.parquet(f"{path}/measured")
    region = ["joined", "region", "inside"]
    parts = measured.groupBy(*region).agg(_weight("n").alias("parts"))
    placed = measured.join(parts, region).select(
        "doc_id", "far", F.struct(*region, F.pmod(F.xxhash64("doc_id"), "parts").alias("part")).alias("block"))
    _packed(members.select("doc_id", "held").join(placed.drop("far"), "doc_id"), "block").write.parquet(f"{path}/blocks")
    blocks = spark.read.parquet(f"{path}/blocks")

    reach = placed.groupBy("block").agg(*[F.array(*[of(F.get("far", F.lit(i))) for i in range(PIVOTS)]).alias(name)
                                          for of, name in ((F.min, "low"), (F.max, "high"))])
    reach = reach.withColumn("joined", F.col("block.joined"))
    others = reach.select("joined", *[F.col(c).alias(f"other_{c}") for c in ("block", "low", "high")])
    joined_by_pivot = F.col("block.inside") & F.col("other_block.inside") & (F.col("block.region") == F.col("other_block.region"))
    pairs = (reach.join(others, "joined").where((F.col("block") <= F.col("other_block")) & ~joined_by_pivot & _within_reach(percent))
             .select("block", "other_block"))
    same = F.col("block") == F.col("other_block")
    alone = pairs.where(same).select("block").join(blocks, "block").drop("block")
    crossed = (pairs.where(~same).join(blocks, "block").drop("block")
               .join(_renamed(blocks, "other_").withColumnRenamed("block", "other_block"), "other_block").drop("other_block"))
    return measured.select(F.col("doc_id").alias("u"), F.explode("linked").alias("v")), crossed.unionByName(alone, True)


def near_duplicates(spark: SparkSession, docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Number of shingles and component of every document.

    Documents are linked if their sets of ``size``-word shingles are similar by
    ``percent`` in a hundred at least.  ``component_id`` is the smallest
    ``doc_id`` that a document reaches over links.  Documents without words are
    linked with nothing, and neither are rows without an id; these have no
    component.  Documents with equal sets are compared as one, and repeated rows
    come back as often as they were given.  A text is held in memory whole.
    """
    texts = only(docs, "doc_id", "text")
    path = fresh_dir(spark, "jaccard-join")
    _described(texts, size, percent).write.parquet(f"{path}/documents")
    described = spark.read.parquet(f"{path}/documents")
    same = ["n", "sum", "mix"]
    usable = described.where("n > 0 AND doc_id IS NOT NULL")
    usable.groupBy(*same).agg(F.min("doc_id").alias("doc_id")).write.parquet(f"{path}/sets")
    sets = spark.read.parquet(f"{path}/sets")
    met = _meetings(spark, usable, percent, path)
    grouped = _grouped(spark, sets, connected_components(spark, met), path)

    def reshingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _few_at_once(batches):
            batch["held"] = [shingles(word_hashes(t), size) for t in batch["text"]]
            yield batch.drop(columns="text")

    # Where few documents are left to compare, the texts of all others needn't move.
    few = grouped.count() <= BROADCAST_MAX_ROWS
    (texts.join(F.broadcast(grouped) if few else grouped, "doc_id").mapInPandas(
        reshingle, "doc_id bigint, held array<bigint>, joined bigint, blocks bigint, pivot boolean")
     .where(F.size("held") > 0).write.parquet(f"{path}/held"))
    members = spark.read.parquet(f"{path}/held")
    to_pivots, pairs = _large_groups(spark, members.where("blocks > 1"), percent, path)
    small = _packed(members.where("blocks = 1"), "joined").drop("joined")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, sets, rows = row.ids, _unpacked(row.sizes, row.held), len(row.ids)
                if row.other_ids is not None:
                    ids, sets = np.concatenate((ids, row.other_ids)), sets + _unpacked(row.other_sizes, row.other_held)
                yield pd.DataFrame(links(ids, sets, rows, percent), columns=["u", "v"], dtype="int64")

    found = pairs.unionByName(small, True).mapInPandas(compare, "u bigint, v bigint")
    components = connected_components(spark, found.union(to_pivots))

    named = (sets.join(components, F.col("doc_id") == F.col("node"), "left")
             .select(*same, F.coalesce("component", "doc_id").alias("component_id")))
    return (described.drop("regions", "sketch").join(named, same, "left")
            .select("doc_id", F.col("n").cast("bigint").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all ``documents`` whose three-word shingles agree by nine tenths."""
    return near_duplicates(spark, read_table(spark, folder, "documents"), size=3, percent=90)
