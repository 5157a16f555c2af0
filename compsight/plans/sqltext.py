"""DuckDB SQL text for the parsing rules, used by the jobs' reference SQL.

These build SQL expression strings that state the same rules as
``compsight.functions`` in a second engine, so that each rule is checked by
two independent implementations.
"""

from __future__ import annotations

from ..functions.text import WHITESPACE

_WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)


def strip(x: str) -> str:
    return f"trim({x}, ({_WS}))"


def is_empty(x: str) -> str:
    return f"({x} IS NULL OR {strip(x)} IN ('', '0', '0.0'))"


def first_number(x: str) -> str:
    return f"TRY_CAST(nullif(regexp_extract({x}, '\\d+(?:\\.\\d+)?', 0), '') AS DOUBLE)"


def parse_date(raw: str) -> str:
    fmts = "['%Y-%m-%d', '%Y-%m-%dT%H:%M:%S', '%b/%d/%Y', '%m/%d/%Y', '%b %d, %Y', '%B %d, %Y']"
    return f"try_strptime({strip(raw)}, {fmts})"


def parse_age(raw: str, date: str) -> str:
    n = f"TRY_CAST(nullif(regexp_extract({raw}, '\\d{{1,4}}', 0), '') AS BIGINT)"
    y = f"CAST(year({date}) AS BIGINT)"
    return (f"(CASE WHEN {is_empty(raw)} THEN NULL WHEN contains(lower({raw}), 'new') THEN 0 "
            f"WHEN {n} IS NULL OR {date} IS NULL THEN NULL "
            f"WHEN {n} >= 999 AND {n} <= {y} THEN {y} - {n} ELSE {n} END)::BIGINT")


def parse_living_area(raw: str) -> str:
    num = first_number(f"replace(lower({raw}), ',', '')")
    sqm = f"list_contains(string_split_regex({strip(f'lower({raw})')}, '\\s+'), 'sqm')"
    return (f"(CASE WHEN {is_empty(raw)} THEN NULL ELSE TRY_CAST(round_even("
            f"CASE WHEN {sqm} THEN {num} * 10.7639::DOUBLE ELSE {num} END, 0) AS BIGINT) END)")


def parse_lot_size(raw: str) -> str:
    t = strip(f"replace(lower({raw}), ',', '')")
    tail = f"string_split({t}, '/')[-1]"
    bare = f"regexp_replace({tail}, 'sf|sqft|sqm|acres?|\\+/-|±|m|ft|''', '', 'g')"
    num = first_number(bare)
    factor = (f"(CASE WHEN contains({t}, 'sqm') THEN 10.7639::DOUBLE "
              f"WHEN contains({t}, 'ac') THEN 43560.0::DOUBLE ELSE 1.0::DOUBLE END)")
    shared = f"(contains({t}, 'n/a') OR contains({t}, 'condo') OR contains({t}, 'common'))"
    return (f"(CASE WHEN {is_empty(raw)} OR {shared} THEN NULL "
            f"ELSE round_even({num} * {factor}, 0) END)::DOUBLE")


def _integer_text(x: str) -> str:
    t = strip(x)
    return f"(CASE WHEN regexp_matches({t}, '^[+-]?\\d+$') THEN TRY_CAST({t} AS BIGINT) END)"


def parse_count(raw: str) -> str:
    t = strip(raw)
    parts = f"string_split({t}, '+')"
    number = (f"(CASE WHEN regexp_matches({t}, '^[+-]?\\d+(\\.\\d+)?$') "
              f"THEN TRY_CAST(trunc(TRY_CAST({t} AS DOUBLE)) AS BIGINT) END)")
    return (f"(CASE WHEN {is_empty(raw)} THEN NULL WHEN contains({t}, '+') "
            f"THEN {_integer_text(parts + '[1]')} + {_integer_text(parts + '[2]')} "
            f"ELSE {number} END)::BIGINT")


def _truncated_count(x: str) -> str:
    t = strip(x)
    return (f"coalesce(CASE WHEN regexp_matches({t}, '^[+-]?(\\d+\\.?\\d*|\\.\\d+)$') "
            f"THEN TRY_CAST(trunc(TRY_CAST({t} AS DOUBLE)) AS BIGINT) END, 0)")


def parse_baths(text: str, full: str, half: str) -> tuple[str, str, str]:
    """SQL for (bath_score, full_baths, half_baths)."""
    t = f"upper({strip(text)})"
    has_text = f"({text} IS NOT NULL AND {strip(text)} NOT IN ('', '0'))"
    f = f"TRY_CAST(nullif(regexp_extract({t}, '(\\d+)\\s*F', 1), '') AS BIGINT)"
    h = f"TRY_CAST(nullif(regexp_extract({t}, '(\\d+)\\s*H', 1), '') AS BIGINT)"
    p1 = f"string_split({t}, ':')[1]"
    p2 = f"string_split({t}, ':')[2]"
    a = f"(CASE WHEN regexp_matches({strip(p1)}, '^\\d+$') THEN TRY_CAST({strip(p1)} AS BIGINT) END)"
    b = f"(CASE WHEN regexp_matches({strip(p2)}, '^\\d+$') THEN TRY_CAST({strip(p2)} AS BIGINT) END)"
    digits = f"(CASE WHEN regexp_matches({t}, '^\\d+$') THEN TRY_CAST({t} AS BIGINT) END)"
    fh = f"({f} IS NOT NULL OR {h} IS NOT NULL)"
    tf = f"(CASE WHEN {fh} THEN coalesce({f}, 0) WHEN contains({t}, ':') THEN {a} ELSE {digits} END)"
    th = (f"(CASE WHEN {fh} THEN coalesce({h}, 0) WHEN contains({t}, ':') THEN {b} "
          f"ELSE CASE WHEN {digits} IS NOT NULL THEN 0 END END)")
    ok = f"({tf} IS NOT NULL AND {th} IS NOT NULL)"
    full_n = (f"(CASE WHEN {has_text} THEN CASE WHEN {ok} THEN {tf} ELSE 0 END "
              f"ELSE {_truncated_count(full)} END)::BIGINT")
    half_n = (f"(CASE WHEN {has_text} THEN CASE WHEN {ok} THEN {th} ELSE 0 END "
              f"ELSE {_truncated_count(half)} END)::BIGINT")
    score = f"(CASE WHEN NOT {has_text} OR {ok} THEN {full_n} + 0.5 * {half_n} END)::DOUBLE"
    return score, full_n, half_n


def parse_reported_distance(raw: str) -> str:
    t = strip(f"replace(lower({raw}), 'km', '')")
    return f"(CASE WHEN regexp_matches({t}, '^[+-]?\\d+(\\.\\d+)?$') THEN TRY_CAST({t} AS DOUBLE) END)"


def parse_price(raw: str) -> str:
    t = strip(f"replace({raw}, ',', '')")
    return f"(CASE WHEN regexp_matches({t}, '^[+-]?\\d+$') AND {t} <> '0' THEN TRY_CAST({t} AS BIGINT) END)"


def match_key(address: str) -> str:
    key = f"lower({address})"
    for word, short in (("street", "st"), ("road", "rd"), ("avenue", "ave"), ("drive", "dr"),
                        ("unit", ""), ("suite", ""), ("apt", "")):
        key = f"regexp_replace({key}, '\\b{word}\\b', '{short}', 'g')"
    return strip(f"regexp_replace(translate({key}, '-,.', ' '), '\\s+', ' ', 'g')")


def write_key(address: str) -> str:
    return strip(f"lower({address})")


def check_key(address: str) -> str:
    t = write_key(address)
    for long, short in (("drive", "dr"), ("road", "rd"), ("street", "st"), ("avenue", "ave")):
        t = f"replace({t}, '{long}', '{short}')"
    return t


def town_key(address: str) -> str:
    return strip(f"regexp_replace(lower(split_part({address}, ',', 1)), '\\s+', ' ', 'g')")


def written_form_key(address: str) -> str:
    return strip(f"regexp_replace(lower({address}), '\\s+', ' ', 'g')")


def normalise_type(raw: str) -> str:
    return f"replace(replace({strip(f'lower({raw})')}, ',', ''), '-', ' ')"


# Current version per order id and the flat records of the three roles.
CURRENT_CTE = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT coalesce(order_id, 'UNKNOWN') AS order_id, order_id AS source_order_id,
           subject, comps, properties, CAST(received_at AS TIMESTAMP) AS received_at,
           row_number() OVER (PARTITION BY coalesce(order_id, 'UNKNOWN')
                              ORDER BY received_at DESC) AS rn
    FROM appraisals WHERE subject IS NOT NULL) WHERE rn = 1)"""

_SUBJECT_COLS = ("s.address, s.effective_date, s.subject_age, s.effective_age, s.gla, s.lot_size_sf, "
                 "s.room_count, s.num_beds, s.num_baths, NULL, NULL, s.structure_type, NULL, NULL, s.condition")
_COMP_COLS = ("c.address, c.sale_date, c.age, NULL, c.gla, c.lot_size, c.room_count, c.bed_count, "
              "c.bath_count, NULL, NULL, c.prop_type, c.sale_price, c.distance_to_subject, c.condition")
_LISTING_COLS = ("c.address, c.close_date, c.year_built, NULL, c.gla, c.lot_size_sf, c.room_count, "
                 "c.bedrooms, NULL, c.full_baths, c.half_baths, c.property_sub_type, c.close_price, NULL, NULL")
_RECORD_NAMES = ("address, date_raw, age_raw, effective_age_raw, gla_raw, lot_raw, rooms_raw, beds_raw, "
                 "baths_raw, full_raw, half_raw, type_raw, price_raw, distance_raw, condition")



def _aliased(cols: str) -> str:
    exprs = [c.strip() for c in cols.split(",")]
    names = [n.strip() for n in _RECORD_NAMES.split(",")]
    return ", ".join(f"CAST({e} AS VARCHAR) AS {n}" for e, n in zip(exprs, names))


RECORDS_CTE = CURRENT_CTE + f""",
subj AS (SELECT order_id, 'subject' AS role, 0 AS pos, -1 AS role_order, subject AS s, received_at FROM cur),
compx AS (SELECT order_id, 'comp' AS role, CAST(generate_subscripts(comps, 1) - 1 AS INTEGER) AS pos,
                 0 AS role_order, unnest(comps) AS c, received_at FROM cur WHERE comps IS NOT NULL),
listx AS (SELECT order_id, 'listing' AS role, CAST(generate_subscripts(properties, 1) - 1 AS INTEGER) AS pos,
                 1 AS role_order, unnest(properties) AS c, received_at FROM cur WHERE properties IS NOT NULL),
recs AS (
  SELECT order_id, role, CAST(pos AS INTEGER) AS pos, role_order, {_aliased(_SUBJECT_COLS)}, received_at FROM subj
  UNION ALL SELECT order_id, role, pos, role_order, {_COMP_COLS}, received_at FROM compx WHERE c IS NOT NULL
  UNION ALL SELECT order_id, role, pos, role_order, {_LISTING_COLS}, received_at FROM listx WHERE c IS NOT NULL)"""


def _cleaned_select() -> str:
    score, full, half = parse_baths("baths_raw", "full_raw", "half_raw")
    return (f"SELECT order_id, role, pos, role_order, address, {match_key('address')} AS match_key, "
            f"date, {parse_age('age_raw', 'date')} AS age, "
            f"{parse_age('effective_age_raw', 'date')} AS effective_age, "
            f"{parse_living_area('gla_raw')} AS gla, {parse_lot_size('lot_raw')} AS lot_size_sf, "
            f"{parse_count('rooms_raw')} AS rooms, {parse_count('beds_raw')} AS beds, "
            f"{score} AS bath_score, {full} AS full_baths, {half} AS half_baths, "
            f"{parse_reported_distance('distance_raw')} AS distance_km, {parse_price('price_raw')} AS price, "
            f"condition, type_raw, {normalise_type('type_raw')} AS type_norm, received_at "
            f"FROM (SELECT *, {parse_date('date_raw')} AS date FROM recs)")


CLEAN_CTE = RECORDS_CTE + f""",
clean AS ({_cleaned_select()})"""


def _alias_values() -> str:
    from ..functions.property_types import TYPE_ALIASES
    rows = []
    for k, v in TYPE_ALIASES.items():
        val = "NULL" if v is None else "'" + v + "'"
        rows.append(f"('{k}', {val})")
    return ", ".join(rows)


def geodesic_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Lambert's formula on WGS-84, in kilometres (same rule as the Spark expression)."""
    f = 1 / 298.257223563
    b1 = f"atan({1 - f!r} * tan(radians({lat1})))"
    b2 = f"atan({1 - f!r} * tan(radians({lat2})))"
    h = (f"(pow(sin(({b2} - {b1}) / 2), 2) + cos({b1}) * cos({b2}) * "
         f"pow(sin(radians({lon2} - {lon1}) / 2), 2))")
    sigma = f"(2 * asin(sqrt(least(greatest({h}, 0.0), 1.0))))"
    p = f"(({b1} + {b2}) / 2)"
    q = f"(({b2} - {b1}) / 2)"
    x = f"(({sigma} - sin({sigma})) * pow(sin({p}), 2) * pow(cos({q}), 2) / pow(cos({sigma} / 2), 2))"
    y = f"(({sigma} + sin({sigma})) * pow(cos({p}), 2) * pow(sin({q}), 2) / pow(sin({sigma} / 2), 2))"
    d = f"(6378.137 * ({sigma} - {f / 2!r} * ({x} + {y})))"
    valid = (f"({lat1} IS NOT NULL AND {lon1} IS NOT NULL AND {lat2} IS NOT NULL AND {lon2} IS NOT NULL "
             f"AND abs({lat1}) <= 90 AND abs({lat2}) <= 90)")
    return (f"(CASE WHEN NOT {valid} THEN NULL WHEN {sigma} = 0 THEN 0.0 "
            f"WHEN abs({sigma} - pi()) < 1e-12 THEN NULL ELSE {d} END)")


# Cleaned records with alias types and cached coordinates, and their pairs.
CACHE_KEYS_CTE = f"""
cache_keys AS (
  SELECT check_key, arg_min({{'lat': lat, 'lon': lon}}, (lat IS NULL OR lon IS NULL, address)) AS best,
         bool_or(lat IS NOT NULL AND lon IS NOT NULL) AS any_resolved
  FROM (SELECT *, {check_key('address')} AS check_key FROM geocode_cache WHERE address IS NOT NULL)
  GROUP BY check_key)"""

TYPED_CTE = CLEAN_CTE + f""",
aliases AS (SELECT * FROM (VALUES {_alias_values()}) t(k, v)),
typed AS (
  SELECT c.*, (c.type_norm IS NULL OR a.k IS NOT NULL) AS matched,
         CASE WHEN c.type_norm IS NOT NULL THEN a.v END AS type
  FROM clean c LEFT JOIN aliases a ON c.type_norm = a.k)"""

COORD_CTE = TYPED_CTE + "," + CACHE_KEYS_CTE + f""",
located AS (
  SELECT t.*, k.best.lat AS lat, k.best.lon AS lon
  FROM typed t LEFT JOIN cache_keys k ON {check_key('t.address')} = k.check_key)"""

PAIRS_CTE = COORD_CTE + """,
pairs AS (
  SELECT c.*, s.address AS s_address, s.date AS s_date, s.age AS s_age, s.effective_age AS s_effective_age,
         s.gla AS s_gla, s.lot_size_sf AS s_lot_size_sf, s.rooms AS s_rooms, s.beds AS s_beds,
         s.bath_score AS s_bath_score, s.full_baths AS s_full_baths, s.half_baths AS s_half_baths,
         s.type AS s_type, s.lat AS s_lat, s.lon AS s_lon
  FROM located c JOIN located s ON c.order_id = s.order_id AND s.role = 'subject'
  WHERE c.role <> 'subject')"""

DEDUP_CTE = PAIRS_CTE + """,
distinct_pairs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, match_key ORDER BY role_order, pos) AS rn
    FROM pairs WHERE match_key IS NOT NULL AND match_key <> '') WHERE rn = 1),
labelled AS (SELECT *, CAST(role = 'comp' AS INTEGER) AS is_comp FROM distinct_pairs)"""


def nz(x: str) -> str:
    return f"nullif({x}, 0)"


def differences_sql() -> str:
    from ..operators.pairs import ABS_NAMES, DIFFERENCES
    parts = []
    for name, (s_col, c_col, zero_missing) in DIFFERENCES.items():
        s, c = f"s_{s_col}", c_col
        parts.append(f"({nz(s)} - {nz(c)}) AS {name}" if zero_missing else f"({s} - {c}) AS {name}")
    for name, (s_col, c_col, zero_missing) in DIFFERENCES.items():
        s, c = f"s_{s_col}", c_col
        e = f"({nz(s)} - {nz(c)})" if zero_missing else f"({s} - {c})"
        parts.append(f"abs({e}) AS {ABS_NAMES[name]}")
    return ", ".join(parts)
