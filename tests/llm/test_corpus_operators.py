"""Each corpus operator against a plain version of itself, on small and odd rows made up for the tests."""

import os
import random
import re
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from compsight.llm import (fingerprints, jaccard_join, languages, licenses, line_templates, mixing, piece_tokenizer,
                           toxicity, vector_search, web_archive)

DOC = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = "river stone cloud lamp paper glass wheel seed north silver quiet amber field copper thread".split()


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(50)) * (r.random() < 0.3) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Near copies, exact copies, repeated rows, NULLs in every column, empty, spaceless and long texts."""
    base = prose(1, 200)
    texts = [base, base, base + " tail", prose(2, 200), None, "", "   ", "one", "x" * 50_000, prose(3, 20_000)]
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (20, None, None, None, None)], DOC).cache()


def empty(spark):
    return spark.createDataFrame([], DOC)


def test_loser_tree_merges_any_runs():
    r = random.Random(5)
    for _ in range(200):
        runs = [sorted(r.randrange(20) for _ in range(r.randrange(6))) for _ in range(r.randrange(9))]
        assert list(web_archive.merge_runs(runs)) == sorted(sum(runs, []))


def test_archives_round_trip(spark, tmp_path):
    pages = [(3, "http://b.org/x", "same"), (1, "https://www.a.com/", "same"), (2, None, None), (5, "a b\nc", ""),
             (7, "http://a.com/é", "é\r\n\r\nWARC/1.1"), (7, "http://a.com/é", "é\r\n\r\nWARC/1.1")]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    web_archive.write_archives(spark, table, str(tmp_path / "w"))
    got = web_archive.capture_history(spark, web_archive.capture_runs(spark, str(tmp_path / "w"))).collect()
    keys = [(r.url_key, r.captured_at, r.page_id) for r in got]
    assert keys == sorted(keys) and len(got) == 6
    assert {(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in got} == {
        (1, 4, "response", None), (3, 4, "revisit", 1), (2, 0, "response", None), (5, 0, "revisit", 2),
        (7, 14, "response", None)}


@pytest.mark.parametrize("text", ["", " ", "Hello  world\n", "a ▁ b", "日本語 😀 é", "x" * 3000, prose(4, 300)])
def test_pieces_give_the_text_back(text):
    model = piece_tokenizer.PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], piece_tokenizer.MODEL_FILE))
    assert model.decode(model.encode(text)) == text


def test_streaming_search_finds_the_best_segmentation():
    pieces = {"a": (0, -2.0), "b": (1, -2.5), "ab": (2, -3.0), "ba": (3, -2.2), "aab": (4, -4.0), "▁": (5, -1.0)}
    model = piece_tokenizer.PieceModel(pieces, list(range(10, 266)))
    score = {i: s for i, s in pieces.values()}
    for seed in range(100):
        text = "".join(random.Random(seed).choices("ab", k=60))
        best = [0.0] + [-1e9] * len(text)
        for end in range(1, len(text) + 1):
            best[end] = max(best[i] + pieces[text[i:end]][1] for i in range(max(0, end - 3), end)
                            if text[i:end] in pieces)
        assert sum(score[i] for i in model.stream(text)) == pytest.approx(best[-1])


def test_ids_of_a_batch_are_held_compactly():
    model = piece_tokenizer.PieceModel({"▁a": (300, -1.0), "▁b": (301, -1.0)}, list(range(10, 266)))
    texts = pd.Series(["a b" + " a b" * 2_000] * 100 + [None])
    tracemalloc.start()
    found = piece_tokenizer.encoded_batch(model, texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found["intact"].tolist() == [True] * 100 + [None] and found["ids"][100] is None
    assert peak < 2 * sum(ids.nbytes for ids in found["ids"][:100])


def test_ids_leave_a_batch_in_portions(spark, monkeypatch):
    monkeypatch.setattr(piece_tokenizer, "TEXTS_AT_ONCE", 2)
    model = piece_tokenizer.PieceModel({"▁a": (300, -1.0), "▁b": (301, -1.0)}, list(range(10, 266)))
    docs = spark.createDataFrame([*enumerate(["", "a", "b", None, "a b"])], "doc_id long, text string").coalesce(1)
    encoded = piece_tokenizer.encoded(docs, model)
    assert [tuple(r) for r in encoded.orderBy("doc_id").collect()] == [
        (0, [], True), (1, [300], True), (2, [301], True), (3, None, None), (4, [300, 301], True)]


def test_language_mixtures(spark):
    rows = [("the house and the river are there with them", "en"), ("le fleuve et la maison sont dans les prés", "fr")]
    model = languages.learn_languages(spark.createDataFrame(rows * 3 + [(None, "en"), ("x", None)], "text string, lang string"))
    assert model.mixture("the river and the house")[0] == "en" and model.mixture("la maison et les fleuves")[0] == "fr"
    assert model.mixture(None)[0] == model.mixture("12 !")[0] == languages.UNKNOWN
    both = model.mixture((rows[0][0] + " ") * 20 + (rows[1][0] + " ") * 20)[2]
    assert set(both) == {"en", "fr"} and 0.3 < both["en"] < 0.7


def test_mix_meets_its_targets(spark, docs):
    rows = mixing.mixed_sizes(spark, docs).collect()
    assert len(rows) == docs.count() and all(r.taken <= 2 * r.size for r in rows)
    assert sum(r.taken for r in rows) == pytest.approx(1.5 * sum(r.size for r in rows), abs=4)
    assert sorted(rows) == sorted(mixing.mixed_sizes(spark, docs).collect())
    assert mixing.mixed_sizes(spark, empty(spark)).count() == 0


def test_recurring_lines_stay_in_one_document(spark):
    line = "this notice of ten words was last changed on {}"
    texts = [f"{prose(i, 12)}\n{line.format(i)}" for i in range(6)]
    table = spark.createDataFrame([*enumerate(texts), (8, None), (9, "")], "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(spark, table).collect()}
    assert got == {0: texts[0], **{i: texts[i].split("\n")[0] for i in range(1, 6)}, 8: None, 9: ""}


def kept_lines(spark, texts: list[str]) -> list[list[str]]:
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = line_templates.drop_recurring_lines(spark, table).orderBy("doc_id").collect()
    return [r.text.split("\n") if r.text else [] for r in rows]


def test_lines_of_few_tokens_recur(spark):
    # Notices made up for this test. Paragraphs that only share a digit, and bare numbers, are no repeats.
    notice = "本网站的所有内容均受版权保护，未经许可不得转载。"
    own = [f"{c * 30}在{i}年" for i, c in enumerate("山川木石火水土金日月星雨")]
    got = kept_lines(spark, [f"{own[i]}\n{i}\nMenu\n{notice}" for i in range(12)])
    assert got == [[own[0], "0", "Menu", notice], *([own[i], str(i)] for i in range(1, 12))]
    assert kept_lines(spark, ["Menu\na"] * 4) == [["Menu", "a"]] * 4


def test_templates_are_found_in_crowded_leaves(spark):
    places = ["garden", "kitchen", "harbour"]
    lines = [f"posted in the {p} section by {w} for all readers" for w in WORDS[:8] for p in places]
    noise = ["posted in the " + " ".join(f"{w}{c}" for w in random.Random(i).sample(WORDS, 7)) for i, c in
             enumerate("abcdefghijklmnopqrstuvwxyz" * 3)]
    got = kept_lines(spark, lines + noise)
    assert sum(map(len, got[:len(lines)])) <= len(places) and got[len(lines):] == [[x] for x in noise]


def test_chance_pairs_are_no_template(spark):
    lines = [f"The company was founded in {c} by two brothers" for c in ("Paris", "Rome")]
    assert kept_lines(spark, lines) == [[x] for x in lines]
    assert kept_lines(spark, lines * 2) == [[x] for x in lines] + [[], []]
    years = [f"The company was founded in {y} by two brothers" for y in (1950, 1960)]
    assert kept_lines(spark, years) == [[x] for x in years]


def test_vector_search_matches_brute_force(spark):
    r = np.random.default_rng(1)
    all_vectors = r.integers(-9, 9, (150, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(all_vectors)] + [(500, None)]
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    got = vector_search.nearest_vectors(spark, table, table.where("vec_id % 10 = 0"), k=7).collect()
    want = {(q, n + 1, int(i), int(all_vectors[i] @ all_vectors[q])) for q in range(0, 150, 10) for n, i in enumerate(
        [i for i in np.lexsort((np.arange(150), -(all_vectors @ all_vectors[q]))) if i != q][:7])}
    assert {tuple(x) for x in got} == want


def test_toxicity_learns_from_noisy_labels(spark):
    rows = [(i, prose(i, 30) + (" you idiot" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(150)]
    model = toxicity.learn_toxicity(spark, spark.createDataFrame(rows, "doc_id bigint, text string, toxic int"))
    new = spark.createDataFrame([(1, prose(900, 30)), (2, prose(901, 30) + " idiot"), (3, None)], "doc_id bigint, text string")
    score = {r.doc_id: r.score for r in toxicity.toxicity_scores(new, model).collect()}
    assert score[2] > 0.7 > 0.3 > max(score[1], score[3])


def test_license_notices(spark, docs):
    texts = ["Under the MIT License. under the mit license", "GNU Lesser General Public License v3", None, "summit licensed"]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    found = {r.doc_id: (r.n_words, r.places, r.first_word, r.last_word, r.labels) for r in rows}
    assert found == {0: (8, 2, 0, 4, "mit"), 1: (6, 0, None, None, "lgpl-3"), 2: (0, 0, None, None, ""),
                     3: (2, 0, None, None, "")}
    assert licenses.scan_licenses(docs).count() == docs.count()


def spelled_out(pattern: str) -> set[str]:
    """The texts that a licence pattern stands for. Character classes stay as they are."""
    pattern = re.sub(r"\(\?(?:<=|=|!)(?:[^()]|\([^()]*\))*\)", "", pattern)
    part = re.search(r"\(\?:([^()]*)\)(\??)", pattern) or re.search(r"(\[[^]]*\]|[^]])(\?)", pattern)
    if not part:
        return {pattern}
    choices = part[1].split("|") + [""] * bool(part[2])
    return set().union(*(spelled_out(pattern[:part.start()] + c + pattern[part.end():]) for c in choices))


def test_every_license_pattern_contains_its_keyword():
    for keyword, name, _ in licenses.LICENSES.values():
        assert all(keyword in text for text in spelled_out(name)), name
    for gate, pattern, *_ in licenses.signature_rules():
        if gate in ("licen", "spdx license"):
            assert all(gate in text for text in spelled_out(pattern)), pattern


def test_licenses_are_found_by_their_long_names(spark):
    texts = spark.createDataFrame([(1, "Licensed under the Zero-Clause BSD license.")], "doc_id bigint, text string")
    assert licenses.scan_licenses(texts).first().labels == "0bsd"


def test_usual_ways_to_name_a_license(spark):
    # Notices made up for this test, and ordinary prose that holds parts of them.
    notices = {
        "Licensed under GPLv3": "gpl-3", "GPL-3.0-or-later": "gpl-3", "BSD-3-Clause": "bsd-3",
        "released under the BSD license": "bsd", "licensed under LGPL v2.1": "lgpl-2", "MPL 2.0": "mpl-2",
        "Apache-2.0": "apache-2", "Distributed under the MIT licence": "mit",
        "Creative Commons Attribution 4.0": "cc-by", "Creative Commons Attribution-NonCommercial 4.0": "cc-by-nc",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
        "A simple example of creative work. Permission was granted to all who commit to it.": "",
        "She lost her driving licence near the Apache river in 2 days": ""}
    table = spark.createDataFrame(list(enumerate(notices)), "doc_id bigint, text string")
    found = {r.doc_id: r.labels for r in licenses.scan_licenses(table).collect()}
    assert {text: found[i] for i, text in enumerate(notices)} == notices


def test_rows_without_an_id_leave_copies_linked(spark):
    big = 2**60 + 1
    rows = [(None, prose(1, 50)), (big, prose(1, 50)), (big + 1, prose(1, 50)), (big + 2, prose(2, 50))]
    table = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    got = {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(spark, table).collect()}
    assert got == {None: None, big: big, big + 1: big, big + 2: big + 2}


def test_near_duplicates_match_brute_force(spark, docs):
    got = {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(spark, docs).collect()}
    assert got == {i: 0 if i < 3 else i for i in [*range(10), 20]}
    assert jaccard_join.near_duplicates(spark, empty(spark)).count() == 0


def components_by_brute_force(rows: list[tuple], size: int, percent: int) -> dict[int, int]:
    """Components of all documents, every pair compared."""
    sets = {}
    for i, text in rows:
        words = (text or "").split()
        sets[i] = {tuple(words[j:j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
    found = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((found[a], found[b]))
                found = {i: low if c == high else c for i, c in found.items()}
    return found


def edited(text: str, places: int, seed: int) -> str:
    r, words = random.Random(seed), text.split()
    for i in r.sample(range(len(words)), places):
        words[i] = f"edit{r.randrange(40)}"
    return " ".join(words)


@pytest.mark.parametrize("weight", [2_000, 200_000])
@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_groups_of_any_size_match_brute_force(spark, monkeypatch, weight, size, percent):
    # A small weight cuts the group of near copies into many blocks around pivots.
    monkeypatch.setattr(jaccard_join, "BLOCK_WEIGHT", weight)
    base = prose(50, 150)
    rows = [(i, edited(base, i % 7, i)) for i in range(150)]
    rows += [(200 + i, " ".join(prose(60 + i // 4, 19 + 3 * (i // 4)).split()[i % 4:])) for i in range(80)]
    rows += [(300, None), (301, ""), (302, "two words"), (303, "two words"), (304, "word")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(spark, table, size, percent).collect()}
    assert got == components_by_brute_force(rows, size, percent)


def test_documents_that_share_a_passage_form_no_group(spark, tmp_path):
    rows = [(i, f"{prose(i, 12)} one two three four five six {prose(1000 + i, 12)}") for i in range(300)]
    copies = [(1000 + i, f"{text} more") for i, text in rows[:20]]
    described = jaccard_join._described(spark.createDataFrame(rows + copies, "doc_id long, text string"), 5, 80)
    met = jaccard_join._meetings(spark, described.coalesce(1), 80, str(tmp_path)).where("u <> v").collect()
    pairs = {(min(r), max(r)) for r in met}
    assert {(i, 1000 + i) for i in range(20)} <= pairs and len(pairs) < 40


def test_sketches_never_part_linked_sets():
    rng = np.random.default_rng(5)
    for n in (3, 70, 255, 256, 260, 1030, 40_000):
        one = np.unique(rng.integers(-1 << 62, 1 << 62, n))
        for other in (one[n // 5:], np.concatenate((one, rng.integers(-1 << 62, 1 << 62, n // 4)))):
            sets = [one, other]
            found = jaccard_join.likely_links(np.array([1, 2]), np.array([len(s) for s in sets]), np.array(
                [jaccard_join.sketch(s) for s in sets], object), 80)
            assert bool(found) or not jaccard_join.similarity(sets, 1, 80)[1][0, 1]


def test_links_at_the_limit(spark):
    # 18 of 20 shingles are shared by the first two, 17 of 20 by the first and the last.
    words = [f"w{i}" for i in range(40)]
    rows = [(1, " ".join(words[:22])), (2, " ".join(words[:20])), (3, " ".join(words[:19]))]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(spark, table, 3, 90).collect()}
    assert got == {1: (20, 1), 2: (18, 1), 3: (17, 1)}
    got = jaccard_join.near_duplicates(spark, table.where("doc_id <> 2"), 3, 90).collect()
    assert {r.doc_id: r.component_id for r in got} == {1: 1, 3: 3}


def test_fingerprints_of_neighbours(spark, docs):
    rows = fingerprints.fingerprint_edits(spark, docs.where("doc_id < 8").distinct()).orderBy("doc_id").collect()
    assert rows[0].fingerprint == rows[1].fingerprint and rows[0].near_next == 1.0 and rows[2].near_next < 0.2
    assert rows[4].n_chars == 0 and rows[4].fingerprint == ""
    assert fingerprints.fingerprint_edits(spark, empty(spark)).count() == 0


def test_pipeline_runs_on_odd_rows(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.count() > 0 and out.where(~F.col("intact")).count() == 0


def test_further_columns_may_have_any_names(spark):
    """Columns named like ones that the stages compute come back as they were given."""
    line = "the quick brown fox jumps over the lazy dog near the old river bank"
    rows = [(i, "web", f"{line}\nown words of document {chr(97 + i) * 5}", f"i{i}", f"t{i}", f"c{i}", f"l{i}") for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, id string, takes string, copy string, "
                                       "lines_dropped string")
    rest = line_templates.drop_recurring_lines(spark, docs, "_n")
    assert {(r.doc_id, r._n, r.lines_dropped) for r in rest.collect()} == {(i, int(i > 0), f"l{i}") for i in range(4)}
    mix = mixing.mixed_documents(spark, docs)
    assert mix.columns == docs.columns
    got = mix.select("doc_id", "id", "takes", "copy", "lines_dropped").distinct().collect()
    assert got and all(tuple(r) == (r.doc_id, *(f"{c}{r.doc_id}" for c in "itcl")) for r in got)
