"""Token counts, whitening and fill-in-the-middle against plain versions, on small rows made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from compsight.llm import fill_middle, token_counts, whitening

PARTS = ["a", "b", " ", "  ", "\n", "\n\n", "'", "'re", "'ll", "'s", "the", "1", "23", "é", "日本", "😀", "----", "=", "²", "Ⅷ",
         "<|endoftext|>", "<|endof", "\t", "_", "!", "ing", "\r\n", "Qu",
         *map(chr, (0x1C, 0x85, 0x200B, 0x3000))]
TEXTS = [None, "", "one", "\n" * 5000, "x<P>y\nz", "é😀\r\nb\n\nc", "<\nP>\n<S\n>", "$1\\n\n{}\n" * 50, "line\n" * 40_000,
         "x" * 300_000, "a<\n>b<\nS>\n" * 9, "one"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a repeated row, a NULL id, and extra columns named like computed ones."""
    rows = [*enumerate(TEXTS), (2, "one"), (None, "two\nlines")]
    return spark.createDataFrame(rows, "doc_id bigint, text string").withColumns(
        {c: F.lit("extra") for c in ("n", "form", "pattern", "n_tokens", "a", "output")}).cache()


@pytest.fixture(scope="module")
def counter():
    return token_counts.PrefixCounter.load(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE))


def test_every_prefix_has_the_library_s_count(counter, library):
    r = random.Random(1)
    for _ in range(500):
        text = "".join(r.choice(PARTS) for _ in range(r.randrange(14)))
        encoded = library.encode_batch([text[:i] for i in range(len(text) + 1)], add_special_tokens=False)
        assert counter.counts(text).tolist() == [len(e.ids) for e in encoded], text


def test_counts_stay_right_when_words_are_forgotten(counter, library):
    small = token_counts.PrefixCounter.load(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE))
    small.known.size = 3
    text = "some words come back, some words don't. " * 5
    assert small.counts(text).tolist() == counter.counts(text).tolist()
    assert len(small.known) <= 3 and len(small.known.older) <= 3


def test_other_kinds_of_tokenizers_are_refused():
    with pytest.raises(ValueError, match="byte-pair"):
        token_counts.PrefixCounter.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_token_counts_of_documents(spark, docs, library):
    got = {(r.doc_id, r.n_bytes, r.n_tokens, r.over_limit, r.fitting_chars)
           for r in token_counts.count_tokens(docs, budget=20).collect()}

    def fitting(text: str) -> int:
        cuts = range(min(len(text), 200), -1, -1)
        return next(i for i in cuts if len(library.encode(text[:i], add_special_tokens=False).ids) <= 20)

    for i, text in enumerate(TEXTS):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        found = next(g for g in got if g[0] == i)
        assert found[:4] == (i, len((text or "").encode()), n, n > 20)
        if len(text or "") < 5000:
            assert found[4] == fitting(text or "")
    assert token_counts.count_tokens(docs).count() == docs.count()
    assert token_counts.count_tokens(docs.limit(0)).collect() == []


def test_stored_tables_answer_truncation(spark, counter):
    table = spark.createDataFrame([("a few plain words", 5), ("", 3), ("abc", None)], "text string, cut int").select(
        "text", "cut", token_counts.prefix_steps(F.col("text"), counter).alias("table"))
    got = table.select("text", "cut", token_counts.tokens_of_prefix(F.col("table"), F.col("cut")).alias("n")).collect()
    assert [r.n for r in got] == [int(counter.counts(r.text[:r.cut or 0])[-1]) for r in got]


def plain_fill(doc_id, text):
    """Form, lines, prefix, middle and output of a text, cut by lists of lines instead of patterns."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or re.search("<[PSM]>", text):
        return "plain", len(lines), None, None, text
    if h[3] % 100 < 50:
        return "spm", len(lines), len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", len(lines), len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle_matches_a_plain_version(spark, docs):
    more = spark.createDataFrame([(100 + i, "a<\n>b<\nS>\n" * i) for i in range(40)], "doc_id bigint, text string")
    table = docs.select("doc_id", "text").union(more)
    got = fill_middle.fill_in_middle(table).withColumn("back", fill_middle.restored(F.col("output"), F.col("form")))
    rows = got.collect()
    assert len(rows) == table.count()
    for r in rows:
        assert (r.form, r.n, r.prefix_chars, r.middle_chars, r.output) == plain_fill(r.doc_id, r.text)
        assert r.back == r.text
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_fill_in_middle_ignores_extra_columns_and_takes_settings(spark, docs):
    kept = fill_middle.fill_in_middle(docs, fill_middle.FillSettings(changed=0))
    assert {r.form for r in kept.select("form").collect()} == {"plain"} and kept.count() == docs.count()
    assert fill_middle.fill_in_middle(docs.limit(0)).collect() == []


def vectors(spark, rows):
    return spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "vec_id bigint, vector array<bigint>")


def test_whitening_matches_an_eigendecomposition(spark):
    r = np.random.default_rng(3)
    x = np.floor(r.normal(size=(300, 7)) * [90, 50, 30, 20, 9, 5, 2]).astype(int)
    x = np.vstack([x, x[:1].repeat(200, axis=0)])  # one vector very often
    table = vectors(spark, [*x.tolist(), None]).withColumns({"n": F.lit(1), "component": F.lit("extra")})
    got = whitening.whiten(spark, table).orderBy("vec_id", "component").toPandas()
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    want = (x - sums / n) @ directions[:, :-5:-1] / np.sqrt(values[:-5:-1])
    found = got["whitened"].to_numpy().reshape(-1, 4)
    assert np.allclose(found * np.sign((found * want).sum(axis=0)), want, atol=1e-9)
    assert np.allclose(got["explained"][:4], values[:-5:-1] / values.sum(), rtol=1e-9)
    assert [int(d) for d in got["deviation"][::4]] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert got["identity_error"].max() < 1e-9 and set(got["n"]) == {n}


def test_whitening_of_few_or_equal_vectors(spark):
    line = whitening.whiten(spark, vectors(spark, [[0, 0, 0], [2, 2, 0], [4, 4]])).orderBy("vec_id", "component").collect()
    assert [r.component for r in line] == [1, 2, 3] * 3
    assert [abs(r.whitened) for r in line[::3]] == pytest.approx([1.5 ** 0.5, 0, 1.5 ** 0.5])
    assert [r.whitened for r in line if r.component > 1] == [None] * 6
    same = whitening.whiten(spark, vectors(spark, [[5, 6], [5, 6]])).collect()
    assert len(same) == 4 and {(r.n, int(r.deviation), r.whitened) for r in same} == {(1, 0, None)}
    assert whitening.whiten(spark, vectors(spark, [None])).collect() == []


def test_vectors_with_gaps_are_left_out(spark):
    rows = [(1, [0.5, -0.001]), (2, [float("nan"), 1.0]), (3, [None, 1.0]), (4, None), (5, [float("inf"), 0.0])]
    got = spark.createDataFrame(rows, "vec_id int, v array<float>").select(whitening.scaled(F.col("v"))).collect()
    assert [r[0] for r in got] == [[128, -1], None, None, None, None]
