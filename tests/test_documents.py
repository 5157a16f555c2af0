"""Appraisal documents in every arrangement are read whole, reported when broken, and cleaned in place."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from compsight.functions.dates import parse_date
from compsight.sources.appraisals import read_appraisal_documents, scan_appraisal_documents

COMP = {"address": "2 Elm St", "sale_date": "Apr/11/2025", "age": "1990", "gla": "139 SqM", "bed_count": "3+1",
        "bath_count": "2:1", "sale_price": "$1", "distance_to_subject": "0.15 KM", "lot_size": 6000}


def appraisal(i: int) -> dict:
    """Made-up appraisals; the list of comps has a gap."""
    return {"orderID": str(i), "subject": {"address": f"{i} Elm St", "effective_date": "2025-04-11", "subject_age": 12},
            "comps": [None, COMP], "properties": []}


def indented(*ids: int) -> str:
    return json.dumps({"appraisals": [appraisal(i) for i in ids]}, indent=2)


def orders(found):
    return sorted(r.orderID for r in found.where("problem IS NULL").collect())


def test_all_documents_of_a_file_are_read(spark, tmp_path):
    (tmp_path / "a.json").write_text("\n".join([indented(1), indented(2, 3), json.dumps(appraisal(4)), indented(5)]))
    (tmp_path / "b.json").write_text(indented(6) + indented(7))
    found = scan_appraisal_documents(spark, str(tmp_path))
    assert orders(found) == list("1234567") and found.where("problem IS NOT NULL").count() == 0
    assert found.select("comps").first()[0][1]["lot_size"] == "6000"


@pytest.mark.parametrize("text,problem", [
    ("", "no document"), (" \n ", "no document"), ("[1, 2]", "neither"), ('{"other": []}', "neither"),
    ('{"appraisals": null}', "neither"), ('{"appraisals": [{"orderID": "9", "subj', "no JSON"),
    ("plain text", "no JSON"),
    ('{"appraisals": [{"orderID": "9", "subject": ["a list"]}]}', "another form")])
def test_unreadable_documents_are_reported(spark, tmp_path, text, problem):
    (tmp_path / "bad.json").write_text(text)
    (tmp_path / "good.json").write_text(indented(1))
    found = scan_appraisal_documents(spark, str(tmp_path))
    assert orders(found) == ["1"]
    (row,) = found.where("problem IS NOT NULL").collect()
    assert problem in row.problem and row.path.endswith("bad.json")
    with pytest.raises(Exception, match="cannot read"):
        read_appraisal_documents(spark, str(tmp_path), "document_per_file").collect()


def test_reading_goes_on_after_a_broken_document(spark, tmp_path):
    cut = indented(2)
    (tmp_path / "a.json").write_text("\n".join([indented(1), cut[:len(cut) // 2], indented(3)]))
    found = scan_appraisal_documents(spark, str(tmp_path))
    assert orders(found) == ["1", "3"]
    (row,) = found.where("problem IS NOT NULL").collect()
    assert row.document == len(indented(1)) + 1


@pytest.mark.parametrize("zone", ["UTC", "America/Toronto", "America/Sao_Paulo"])
def test_dates_don_t_depend_on_the_time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = [("2025-03-09T02:30:00",), ("10/21/2018",), ("Nov 4, 2018",), ("2025-02-30",)]
        dates = spark.createDataFrame(rows, "d string")
        got = [r[0] for r in dates.select(parse_date(F.col("d")).cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2025-03-09 02:30:00", "2018-10-21 00:00:00", "2018-11-04 00:00:00", None]
