"""Current appraisal versions and the flat records table.

An appraisal row holds one subject, its comps and its listings.  The same
order can arrive several times (exact repeats, re-submissions, late rows);
the current version is the row with the latest ``received_at``.

Selecting it is a grouped ``max_by``, which Spark aggregates partially on
the map side, so an order id that carries a large share of all rows (for
instance the ``UNKNOWN`` group of rows without an id) never lands whole in
one task.  The result is hash-partitioned by ``order_id``; every later
per-order step (flattening, pairing, de-duplication, ranking) reuses that
partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN_ORDER = "UNKNOWN"
ROLE_ORDER = {"subject": -1, "comp": 0, "listing": 1}

# Role-neutral raw record fields and the source field per role (None = absent).
RECORD_FIELDS = {
    #  name:          (subject,          comp,                  listing)
    "address":        ("address",        "address",             "address"),
    "date_raw":       ("effective_date", "sale_date",           "close_date"),
    "age_raw":        ("subject_age",    "age",                 "year_built"),
    "effective_age_raw": ("effective_age", None,                None),
    "gla_raw":        ("gla",            "gla",                 "gla"),
    "lot_raw":        ("lot_size_sf",    "lot_size",            "lot_size_sf"),
    "rooms_raw":      ("room_count",     "room_count",          "room_count"),
    "beds_raw":       ("num_beds",       "bed_count",           "bedrooms"),
    "baths_raw":      ("num_baths",      "bath_count",          None),
    "full_raw":       (None,             None,                  "full_baths"),
    "half_raw":       (None,             None,                  "half_baths"),
    "type_raw":       ("structure_type", "prop_type",           "property_sub_type"),
    "price_raw":      (None,             "sale_price",          "close_price"),
    "distance_raw":   (None,             "distance_to_subject", None),
    "condition":      ("condition",      "condition",           None),
}
ROLE_COLUMNS = {"subject": "subject", "comp": "comps", "listing": "properties"}
# Read where none of a subject's, comp's or listing's fields is wanted: that it exists still counts.
_SMALL_FIELD = "room_count"


def order_key(order_id: Column) -> Column:
    return F.coalesce(order_id, F.lit(UNKNOWN_ORDER))


def usable(raw: DataFrame) -> DataFrame:
    """Rows that can be processed: those with a subject."""
    return raw.filter(F.col("subject").isNotNull())


def quarantined(raw: DataFrame) -> DataFrame:
    """Rows set aside before processing, with the reason."""
    return (raw.filter(F.col("subject").isNull())
            .withColumn("reason", F.lit("missing subject")))


def _element(column: T.StructField) -> T.StructType:
    return column.dataType.elementType if isinstance(column.dataType, T.ArrayType) else column.dataType


def schema_with(schema: T.StructType, fields: tuple[str, ...]) -> T.StructType:
    """The schema of raw appraisals without the leaves that the raw record ``fields`` don't come from.

    Record fields are chosen within lists of structs, where the optimizer doesn't
    prune a scan, so a job that needs few of them reads with this schema.
    """
    unknown = set(fields) - set(RECORD_FIELDS)
    if unknown:
        raise ValueError(f"no such record fields: {sorted(unknown)}")
    kept = []
    for column in schema:
        if column.name in ROLE_COLUMNS.values():
            place = list(ROLE_COLUMNS.values()).index(column.name)
            wanted = {RECORD_FIELDS[f][place] for f in fields} - {None} or {_SMALL_FIELD}
            struct = T.StructType([leaf for leaf in _element(column) if leaf.name in wanted])
            kind = T.ArrayType(struct) if isinstance(column.dataType, T.ArrayType) else struct
            kept.append(T.StructField(column.name, kind))
        elif column.name in ("order_id", "received_at"):
            kept.append(column)
    return T.StructType(kept)


def _held_fields(appraisals: DataFrame, roles: tuple[str, ...]) -> list[str]:
    """The record fields whose sources were read for all ``roles``."""
    leaves = {role: {None, *_element(appraisals.schema[ROLE_COLUMNS[role]]).names} for role in roles}
    places = {role: list(ROLE_COLUMNS).index(role) for role in roles}
    return [name for name, sources in RECORD_FIELDS.items() if all(sources[places[r]] in leaves[r] for r in roles)]


def current_appraisals(raw: DataFrame, tie: Column | None = None) -> DataFrame:
    """One row per order id: the latest version, rows without a subject excluded.

    Of different rows that arrived at the same instant, that with the largest
    ``tie`` is current, by default a hash of their content.

    Columns: order_id (``UNKNOWN`` for a NULL id), source_order_id, subject,
    comps, properties, received_at, n_rows (rows seen for the order).
    """
    rows = usable(raw).select(
        order_key(F.col("order_id")).alias("order_id"),
        F.col("order_id").alias("source_order_id"), "subject", "comps", "properties",
        F.col("received_at").cast("timestamp").alias("received_at"),
        (F.xxhash64("subject", "comps", "properties") if tie is None else tie).alias("tie"))
    payload = F.struct("source_order_id", "subject", "comps", "properties", "received_at")
    cur = rows.groupBy("order_id").agg(
        F.max_by(payload, F.struct("received_at", "tie")).alias("v"),
        F.count(F.lit(1)).alias("n_rows"))
    return cur.select("order_id", "v.*", "n_rows")


def _role_struct(role: str, elem: Column, pos: Column, names: list[str]) -> Column:
    idx = list(ROLE_COLUMNS).index(role)
    fields = [F.lit(role).alias("role"), pos.cast("int").alias("pos"),
              F.lit(ROLE_ORDER[role]).alias("role_order")]
    for name in names:
        src = RECORD_FIELDS[name][idx]
        value = elem[src] if src is not None else F.lit(None).cast("string")
        fields.append(value.alias(name))
    return F.struct(*fields)


def _element_to_record(role: str, names: list[str]):
    def convert(e: Column, i: Column) -> Column:
        return F.when(e.isNotNull(), _role_struct(role, e, i, names))
    return convert


def _record_array(roles: tuple[str, ...], names: list[str]) -> Column:
    parts = []
    if "subject" in roles:
        parts.append(F.array(_role_struct("subject", F.col("subject"), F.lit(0), names)))
    for role in ("comp", "listing"):
        if role in roles:
            arr = F.coalesce(F.col(ROLE_COLUMNS[role]), F.array())
            as_records = F.transform(arr, _element_to_record(role, names))
            parts.append(F.filter(as_records, lambda r: r.isNotNull()))
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def flatten_records(current: DataFrame,
                    roles: tuple[str, ...] = ("subject", "comp", "listing"),
                    extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per subject, comp and listing of each current appraisal.

    Keyed by (order_id, role, pos); ``pos`` is the 0-based array index, kept
    even when other elements are NULL.  ``extra`` names appraisal-level
    columns copied to every record.  Raw fields that weren't read are left out
    (see :func:`schema_with`).  Generating rows keeps the input's partitioning
    by order_id.
    """
    names = _held_fields(current, roles)
    return current.select("order_id", "received_at", *extra,
                          F.inline(_record_array(roles, names))).select(
        "order_id", "role", "pos", "role_order", *names, "received_at", *extra)


def mentioned(raw: DataFrame, field: str) -> DataFrame:
    """The raw record ``field`` of all subjects, comps and listings, those of replaced versions included.

    Needs no shuffle, for jobs that only ask which values there are.
    """
    values = [F.col(column)[source] for column, source in zip(ROLE_COLUMNS.values(), RECORD_FIELDS[field], strict=True)]
    lists = [F.array(values[0]), *[F.coalesce(v, F.array()) for v in values[1:]]]
    return raw.select(F.explode(F.concat(*lists)).alias(field))


def ingest_records(current: DataFrame) -> DataFrame:
    """The raw records table in its published column set."""
    return flatten_records(current).select(
        "order_id", "role", "pos", "address", "date_raw", "price_raw", "type_raw", "received_at")
