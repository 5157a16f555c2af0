"""Documents in every layout read whole, French streets stay together, and changed tables are taken up."""

import json

import pytest
from pyspark.sql import functions as F

from compsight.functions.addresses import match_key
from compsight.operators.geocoding import resolve_misspelled, standardize_addresses
from compsight.operators.pairs import MODEL_FEATURES
from compsight.plans.recommend import build_candidates, factors, store_unreviewed, stored_candidates
from compsight.sources.appraisals import read_appraisal_documents
from compsight.sources.geocode_cache import read_cache_documents

APPRAISALS = [{"orderID": str(i), "subject": {"address": f"{i} Elm St"}, "comps": [], "properties": []} for i in range(3)]


@pytest.mark.parametrize("layout,text", [
    ("document_per_file", json.dumps({"appraisals": APPRAISALS}, indent=2)),
    ("document_per_line", "\n".join(json.dumps({"appraisals": [a]}) for a in APPRAISALS)),
    ("appraisal_per_line", "\n".join(map(json.dumps, APPRAISALS)))])
def test_appraisal_documents_read_whole(spark, tmp_path, layout, text):
    (tmp_path / "a.json").write_text(text)
    got = read_appraisal_documents(spark, str(tmp_path), layout).select("orderID", "subject.address").collect()
    assert sorted(map(tuple, got)) == [(str(i), f"{i} Elm St") for i in range(3)]


def test_indented_cache_documents_read_whole(spark, tmp_path):
    (tmp_path / "cache.json").write_text(json.dumps({"1 elm st": {"lat": 1.5, "lon": 2.5}, "2 elm st": None}, indent=2))
    got = read_cache_documents(spark, str(tmp_path), document_per_file=True).collect()
    assert sorted(map(tuple, got)) == [("1 elm st", 1.5, 2.5), ("2 elm st", None, None)]


def test_french_avenues_precede_their_name(spark):
    rows = spark.createDataFrame([("77-2 avenue birchknoll",), ("5 birchknoll avenue stonefield",)], "address string")
    provinces = spark.createDataFrame([("ON", "Ontario")], "code string, name string")
    got = {r.civic: (r.street, r.town) for r in standardize_addresses(rows, provinces).collect()}
    assert got == {"2": ("avenue Birchknoll", None), "5": ("Birchknoll Avenue", "Stonefield")}


def test_french_street_names_of_several_words(spark):
    rows = spark.createDataFrame([("12 rue de la Montagne Montreal",), ("3 chemin sainte foy quebec qc",), ("7 rue du parc",),
                                  ("8 rue alderbank stonefield",)], "address string")
    provinces = spark.createDataFrame([("QC", "Quebec")], "code string, name string")
    got = {r.civic: (r.street, r.town) for r in standardize_addresses(rows, provinces).collect()}
    assert got == {"12": ("rue de la Montagne", "Montreal"), "3": ("chemin Sainte Foy", "Quebec"),
                   "7": ("rue du Parc", None), "8": ("rue Alderbank", "Stonefield")}


def test_misspelled_streets_resolve_if_clear(spark):
    gazetteer = spark.createDataFrame(
        [("12 Birchknoll Road", "Stonefield", "ON", 1.0, 2.0), ("14 Marlow Street", "Stonefield", "ON", 3.0, 4.0),
         ("14 Harlow Street", "Oakvale", "ON", 5.0, 6.0), ("9 15th Avenue", "Oakvale", "ON", 7.0, 8.0)],
        "address string, city string, province string, lat double, lon double")
    provinces = spark.createDataFrame([("ON", "Ontario")], "code string, name string")
    want = {"12 birchknol road": (1.0, 2.0), "12 Birchknolll Rd": (1.0, 2.0), "12 birchkmoll road, stonefield, on": (1.0, 2.0),
            "14 barlow street": None,              # two streets are as near
            "14 barlow street, oakvale": (5.0, 6.0),
            "12 birchknol road, oakvale": None,    # another town
            "12 birchnol road": None,              # two letters off
            "13 birchknol road": None,             # no such number
            "9 16th avenue": None, "": None, None: None}
    rows = spark.createDataFrame([(a,) for a in want], "address string")
    got = {r.address: (r.lat, r.lon) for r in resolve_misspelled(rows, gazetteer, provinces).collect()}
    assert got == {a: place for a, place in want.items() if place}


def test_match_keys(spark):
    want = {"12 Elm Street": "12 elm st", "12 Elm St.": "12 elm st", "Unit 4 - 9 Broadway Avenue": "4 9 broadway ave",
            "": "", " Suite ": "", None: None, "3 Streetsville Rd": "3 streetsville rd"}
    rows = spark.createDataFrame([(a,) for a in want], "address string")
    assert {r.address: r.k for r in rows.select("address", match_key(F.col("address")).alias("k")).collect()} == want


def test_factors_come_in_model_order(spark):
    shap = ", ".join(f"named_struct('feature', '{f}', 'shap', {s})" for f, s in zip(MODEL_FEATURES, [1, -1, 2, 0, 3, 4] + [0] * 14))
    pos, neg = factors(F.expr(f"array({shap})"))
    row = spark.range(1).select(pos["feature"].alias("pos"), neg["feature"].alias("neg")).first()
    assert row.pos == ["bath_score_diff", "half_baths_diff", "bedrooms_diff"] and row.neg == ["full_baths_diff"]


def test_new_feedback_changes_the_stored_candidates(spark, small_folder, tmp_path):
    for name in ("appraisals", "geocode_cache", "feedback_log"):
        spark.read.parquet(f"{small_folder}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    before = stored_candidates(spark, str(tmp_path))
    turned_down = before.where("NOT has_feedback").limit(5).selectExpr(
        "order_id AS orderID", "1D AS rank", "candidate_address", "subject_address", "0D AS score", "0D AS is_comp",
        "0 AS user_feedback", "1000000000000L + monotonically_increasing_id() AS seq")
    turned_down.write.mode("append").parquet(f"{tmp_path}/feedback_log.parquet")
    assert stored_candidates(spark, str(tmp_path)).count() == before.count() - 5


def test_candidates_of_another_log_are_relabelled_and_not_cleaned_again(spark, small_folder, tmp_path):
    for name in ("appraisals", "geocode_cache", "feedback_log", "review_votes", "explanation_responses", "gazetteer", "provinces"):
        spark.read.parquet(f"{small_folder}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    folder = str(tmp_path)
    log = spark.read.parquet(f"{folder}/feedback_log.parquet").where("seq % 2 = 0")
    store_unreviewed(spark, folder)
    found, want = stored_candidates(spark, folder, "half", log=log), build_candidates(spark, folder, log)
    assert found.columns == want.columns and found.where("has_feedback").count() > 0
    assert found.exceptAll(want).isEmpty() and want.exceptAll(found).isEmpty()
