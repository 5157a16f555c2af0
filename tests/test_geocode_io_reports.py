"""Geocoding, document round trips, reports and streams agree with their reference SQL."""

from __future__ import annotations

import pytest

from compsight.plans import features


def test_missing_cache_document_reads_empty(spark):
    import tempfile

    from compsight.sources.geocode_cache import read_cache_documents
    missing = tempfile.mkdtemp(prefix="cache-doc-", dir="/tmp") + "/absent"
    df = read_cache_documents(spark, missing)
    assert df.count() == 0 and df.columns == ["address", "lat", "lon"]
