"""Feature, label and feedback jobs agree with their reference SQL."""

from __future__ import annotations

import pytest

from compsight.functions.dates import parse_date
from compsight.plans import features, recommend, training
from compsight.plans.common import cleaned_records

from .conftest import assert_same, spark_rows

JOBS = [
    (features.property_type_lookup, features.PROPERTY_TYPE_LOOKUP_SQL),
    (features.needed_addresses, features.NEEDED_ADDRESSES_SQL),
    (features.uncached_addresses, features.UNCACHED_ADDRESSES_SQL),
    (features.subject_candidate_pairs, features.SUBJECT_CANDIDATE_PAIRS_SQL),
    (features.sold_recently, features.SOLD_RECENTLY_SQL),
    (features.attribute_differences, features.ATTRIBUTE_DIFFERENCES_SQL),
    (features.distance_to_subject, features.DISTANCE_TO_SUBJECT_SQL),
    (features.same_neighborhood, features.SAME_NEIGHBORHOOD_SQL),
    (features.same_city, features.SAME_CITY_SQL),
    (features.dedup_candidates, features.DEDUP_CANDIDATES_SQL),
    (features.label_candidates, features.LABEL_CANDIDATES_SQL),
    (features.ranking_group_sizes, features.RANKING_GROUP_SIZES_SQL),
    (features.candidate_attributes, features.CANDIDATE_ATTRIBUTES_SQL),
    (training.feedback_upsert, training.FEEDBACK_UPSERT_SQL),
    (training.latest_votes, training.LATEST_VOTES_SQL),
    (training.apply_feedback, training.APPLY_FEEDBACK_SQL),
    (recommend.fixed_model_scores, recommend.FIXED_MODEL_SCORES_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), folder, sql)


def test_only_needed_fields_are_read(spark, small_folder):
    plan = features.sold_recently(spark, small_folder)._jdf.queryExecution().optimizedPlan()
    scans = [leaf.schema() for leaf in (plan.collectLeaves().apply(i) for i in range(plan.collectLeaves().size()))]
    assert [{c for c in scan.fieldNames() if not c.startswith("_")} for scan in scans] == [
        {"order_id", "subject", "comps", "properties", "received_at"}]
    read = scans[0].simpleString()
    assert "subject:struct<effective_date:string>" in read
    assert "comps:array<struct<sale_date:string>>" in read
    assert "properties:array<struct<close_date:string>>" in read


def test_a_role_without_wanted_fields_still_counts(spark, folder):
    """Subjects have no price, but an appraisal without a subject isn't usable."""
    some = cleaned_records(spark, folder, fields=("price_raw",)).select("order_id", "role", "pos", "price")
    every = cleaned_records(spark, folder).select("order_id", "role", "pos", "price")
    assert spark_rows(some) == spark_rows(every)


def test_candidates_come_from_one_pass_over_the_pairs(spark, folder, monkeypatch):
    calls, unfold = [], features.pairs
    monkeypatch.setattr(features, "pairs", lambda *a, **k: calls.append(a) or unfold(*a, **k))
    columns = ["order_id", "match_key", *recommend.ATTRIBUTE_COLUMNS]
    rows = recommend.build_candidates(spark, folder, None).select(columns)
    assert len(calls) == 1
    assert_same(rows, folder, f"SELECT {', '.join(columns)} FROM ({features.CANDIDATE_ATTRIBUTES_SQL})")


def test_match_keys_are_found_once_to_choose_candidates_and_once_to_keep(spark, small_folder):
    plan = features.dedup_candidates(spark, small_folder)._jdf.queryExecution().optimizedPlan().toString()
    assert 1 <= plan.count("unit|suite|apt") <= 2


def test_dates_are_read_in_every_layout(spark):
    texts = ["2024-3-5", "2024-03-05T00:00:00", "Mar/5/2024", "3/5/2024", "Mar 5, 2024", "march 5, 2024", " 03/05/2024 "]
    rows = spark.createDataFrame([(t,) for t in [*texts, "5 March 2024", "-", "/", ","]], "text string")
    found = [r[0] for r in rows.select(parse_date(rows["text"]).cast("date").cast("string")).collect()]
    assert found == ["2024-03-05"] * len(texts) + [None] * 4
