"""Canonical property types for records.

Raw types go through the fixed alias list first (a pure column lookup in a
map literal, no join).  Only the *distinct* normalised values that no alias
covers are scored against the canonical types; their number is bounded by
the vocabulary of type strings, not by the number of records.  The scored
vocabulary is joined back on the normalised value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.property_types import alias_lookup, fuzzy_canonical_type, normalise_type
from .joins import join_small


def property_type_lookup(records: DataFrame) -> DataFrame:
    """Add ``type_norm``, ``matched`` and alias ``type`` from ``type_raw``."""
    norm = normalise_type(F.col("type_raw"))
    df = records.withColumn("type_norm", norm)
    matched, t = alias_lookup(F.col("type_norm"))
    return df.withColumns({"matched": matched, "type": t})


def similar_types(records: DataFrame) -> DataFrame:
    """The most similar canonical type (``fuzzy_type``) of each distinct ``type_norm`` that no alias covers.

    Of ``records`` only ``type_raw`` is read.
    """
    return (property_type_lookup(records.select("type_raw").distinct()).filter(~F.col("matched")).select("type_norm").distinct()
            .withColumn("fuzzy_type", fuzzy_canonical_type(F.col("type_norm"))))


def canonical_property_type(records: DataFrame, similar: DataFrame | None = None) -> DataFrame:
    """Add ``type_norm``, ``matched``, alias ``type`` and the canonical ``property_type``.

    ``similar`` comes from :func:`similar_types` of these records or more, by default of these.
    """
    df = property_type_lookup(records)
    joined = join_small(df, similar_types(records) if similar is None else similar, "type_norm", "left")
    return joined.withColumn(
        "property_type", F.when(F.col("matched"), F.col("type")).otherwise(F.col("fuzzy_type"))
    ).drop("fuzzy_type")
