"""Geocoding as joins against a gazetteer and a cache table.

Addresses are resolved by equi-joins on normalised keys, never by per-row
remote calls.  Every lookup table (cache, gazetteer) is first reduced to one
row per key with a grouped ``min_by``, so joins never multiply rows, and the
joins are left to the planner: a small side is broadcast only after adaptive
execution has measured it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.addresses import check_key, written_form_key
from ..functions.text import strip

# Street types as written in the gazetteer, with the short forms seen in raw text.
ENGLISH_STREET_TYPES = {
    "road": "Road", "rd": "Road", "lane": "Lane", "ln": "Lane", "avenue": "Avenue",
    "ave": "Avenue", "drive": "Drive", "dr": "Drive", "way": "Way", "street": "Street",
    "st": "Street", "court": "Court", "crt": "Court", "crescent": "Crescent", "cres": "Crescent",
}
# French street types, which precede the street name and stay lower-case.
FRENCH_STREET_TYPES = ("côte", "rue", "croissant", "rang", "montée", "allée", "avenue", "chemin")
# Words that join a French street type and its name, or lead into the name. They stay lower-case.
FRENCH_LINKS = ("de", "du", "des", "la", "le", "les", "à", "au", "aux")
FRENCH_SAINTS = ("saint", "sainte", "st", "ste")
# Shorter streets, types included, often differ from other real ones in a single letter.
LEAST_CORRECTED = 10


def resolved(lat: Column, lon: Column) -> Column:
    return lat.isNotNull() & lon.isNotNull()


def needed_addresses(records: DataFrame) -> DataFrame:
    """Distinct non-empty cache-check keys of all records."""
    k = check_key(F.col("address"))
    return (records.select(k.alias("check_key"))
            .filter(F.col("check_key").isNotNull() & (F.col("check_key") != ""))
            .distinct())


def cache_by_check_key(cache: DataFrame) -> DataFrame:
    """One cache row per check key: resolved rows first, then the smallest address."""
    ok = resolved(F.col("lat"), F.col("lon"))
    return (cache.filter(F.col("address").isNotNull())
            .withColumn("check_key", check_key(F.col("address")))
            .groupBy("check_key")
            .agg(F.min_by(F.struct("lat", "lon", "address"),
                          F.struct((~ok).alias("failed"), F.col("address"))).alias("best"),
                 F.max(ok.cast("int")).alias("any_resolved"))
            .select("check_key", "best.lat", "best.lon", (F.col("any_resolved") == 1).alias("any_resolved")))


def uncached_addresses(needed: DataFrame, cache: DataFrame, retry_failed: bool = False) -> DataFrame:
    """Needed keys missing from the cache (and, optionally, those that only failed)."""
    keys = cache_by_check_key(cache).select("check_key", "any_resolved")
    joined = needed.join(keys, "check_key", "left")
    in_cache = F.col("any_resolved").isNotNull()
    keep = ~in_cache | (F.lit(retry_failed) & ~F.col("any_resolved"))
    return joined.filter(keep).select("check_key", in_cache.alias("in_cache"))


def scan_address_worklist(lines: DataFrame) -> DataFrame:
    """Non-blank worklist lines, trimmed and lower-cased; repeats kept."""
    t = strip(F.col("line"))
    return lines.filter(t != "").select(F.lower(t).alias("address"))


def gazetteer_by_written_form(gazetteer: DataFrame) -> DataFrame:
    """One gazetteer row per written-form key; the smallest address wins."""
    return (gazetteer.withColumn("form_key", written_form_key(F.col("address")))
            .groupBy("form_key")
            .agg(F.min_by(F.struct("lat", "lon", "city", "province"), F.col("address")).alias("g"))
            .select("form_key", "g.lat", "g.lon", "g.city", "g.province"))


def geocode_as_written(addresses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Resolve distinct addresses by exact written form; misses keep NULLs."""
    distinct = addresses.select("address").distinct()
    g = gazetteer_by_written_form(gazetteer).select("form_key", "lat", "lon")
    return (distinct.withColumn("form_key", written_form_key(F.col("address")))
            .join(g, "form_key", "left").select("address", "lat", "lon"))


def _street_words(street: Column) -> Column:
    """Capitalise a street, expanding a trailing short street type."""
    words = F.split(strip(street), r"\s+")
    last = F.regexp_replace(F.element_at(words, -1), r"\.$", "")
    eng = F.create_map(*[F.lit(x) for kv in ENGLISH_STREET_TYPES.items() for x in kv])
    first = F.element_at(words, 1)
    is_french = first.isin(*FRENCH_STREET_TYPES) & (F.size(words) > 1)
    french = F.array_join(F.transform(words, lambda w, i: F.when((i == 0) | w.isin(*FRENCH_LINKS), w).otherwise(
        F.initcap(w))), " ")
    body = F.slice(words, 1, F.size(words) - 1)
    english = F.when(F.map_contains_key(eng, last),
                     F.concat_ws(" ", F.initcap(F.array_join(body, " ")), F.element_at(eng, last))) \
        .otherwise(F.initcap(F.array_join(words, " ")))
    return F.when(is_french, french).otherwise(english)


def standardize_addresses(addresses: DataFrame, provinces: DataFrame) -> DataFrame:
    """Rewrite free-form addresses into mailing form.

    Output columns: address (input), unit, civic, street, town, province,
    postal_code, standardized (``unit-civic Street, Town, PR A1A 1A1`` with
    absent parts left out) and gazetteer_form (``Unit u - civic Street`` or
    ``civic Street``, the way the gazetteer writes addresses).
    """
    a = F.lower(strip(F.col("address")))
    postal_re = r"[\s,]*([a-z]\d[a-z])\s?(\d[a-z]\d)$"
    postal = F.when(a.rlike(postal_re), F.upper(F.concat_ws(
        " ", F.regexp_extract(a, postal_re, 1), F.regexp_extract(a, postal_re, 2))))
    rest = F.regexp_replace(a, postal_re, "")
    prov_re = r"[\s,]+([a-z]{2})$"
    prov_token = F.upper(F.nullif(F.regexp_extract(rest, prov_re, 1), F.lit("")))
    df = addresses.select("address").distinct().select(
        "address", postal.alias("postal_code"), rest.alias("rest"), prov_token.alias("prov_token"))
    codes = provinces.select(F.upper(F.col("code")).alias("prov_token"), F.lit(True).alias("is_prov"))
    df = df.join(codes, "prov_token", "left")
    rest2 = F.when(F.col("is_prov"), F.regexp_replace("rest", prov_re, "")).otherwise(F.col("rest"))
    df = df.withColumn("rest", strip(F.regexp_replace(rest2, r"[\s,]+$", "")))
    eng = "|".join(ENGLISH_STREET_TYPES)
    fr = "|".join(FRENCH_STREET_TYPES)
    head = r"^((?:unit\s+\d+\s*-\s*)?\d+(?:-\d+)?)\s+"
    split_eng = head + rf"(.*?\b(?:{eng})\b\.?)\s+([^,]+)$"
    # One word makes the name, with all that leads into it: "rue de la montagne", "chemin sainte foy".
    name_fr = rf"(?:{fr})\s+(?:(?:{'|'.join(FRENCH_LINKS + FRENCH_SAINTS)})\s+)*+\S+"
    split_fr = head + rf"({name_fr})\s+([^,]+)$"
    only_fr = head + rf"{name_fr}$"  # "avenue" comes first in French and last in English
    has_comma = F.col("rest").contains(",")
    street_comma = F.substring_index("rest", ",", 1)
    town_comma = strip(F.element_at(F.split("rest", ","), 2))
    street_nocomma = (F.when(F.col("rest").rlike(split_fr), F.regexp_replace("rest", split_fr, "$1 $2"))
                      .when(F.col("rest").rlike(only_fr), F.col("rest"))
                      .when(F.col("rest").rlike(split_eng), F.regexp_replace("rest", split_eng, "$1 $2"))
                      .otherwise(F.col("rest")))
    town_nocomma = (F.when(F.col("rest").rlike(split_fr), F.regexp_extract("rest", split_fr, 3))
                    .when(F.col("rest").rlike(only_fr), F.lit(None))
                    .when(F.col("rest").rlike(split_eng), F.regexp_extract("rest", split_eng, 3)))
    street_full = F.when(has_comma, street_comma).otherwise(street_nocomma)
    town = F.when(has_comma, town_comma).otherwise(town_nocomma)
    unit_re = r"^(?:unit\s+(\d+)\s*-\s*(\d+)|(\d+)-(\d+))\s+(.*)$"
    civic_re = r"^(\d+)\s+(.*)$"
    unit = F.coalesce(F.nullif(F.regexp_extract(street_full, unit_re, 1), F.lit("")),
                      F.nullif(F.regexp_extract(street_full, unit_re, 3), F.lit("")))
    civic = F.when(street_full.rlike(unit_re), F.coalesce(
        F.nullif(F.regexp_extract(street_full, unit_re, 2), F.lit("")),
        F.nullif(F.regexp_extract(street_full, unit_re, 4), F.lit("")))) \
        .otherwise(F.nullif(F.regexp_extract(street_full, civic_re, 1), F.lit("")))
    street_raw = F.when(street_full.rlike(unit_re), F.regexp_extract(street_full, unit_re, 5)) \
        .when(street_full.rlike(civic_re), F.regexp_extract(street_full, civic_re, 2)) \
        .otherwise(street_full)
    out = df.select(
        "address", unit.alias("unit"), civic.alias("civic"),
        _street_words(street_raw).alias("street"),
        F.initcap(F.nullif(town, F.lit(""))).alias("town"),
        F.when(F.col("is_prov"), F.col("prov_token")).alias("province"), "postal_code")
    number = F.when(F.col("unit").isNotNull(), F.concat_ws("-", "unit", "civic")).otherwise(F.col("civic"))
    line1 = F.concat_ws(" ", number, F.col("street"))
    tail = F.concat_ws(" ", F.col("province"), F.col("postal_code"))
    standardized = F.concat_ws(", ", line1, F.col("town"), F.nullif(tail, F.lit("")))
    gaz = F.when(F.col("unit").isNotNull(),
                 F.concat(F.lit("Unit "), F.col("unit"), F.lit(" - "), F.col("civic"), F.lit(" "), F.col("street"))) \
        .otherwise(F.concat_ws(" ", F.col("civic"), F.col("street")))
    return out.withColumns({"standardized": standardized, "gazetteer_form": gaz})


def resolve_addresses(addresses: DataFrame, gazetteer: DataFrame, provinces: DataFrame) -> DataFrame:
    """Resolve distinct addresses as written, then in standardised form.

    Columns: address, lat, lon, method ('as_written', 'standardized' or NULL
    when unresolved).
    """
    written = geocode_as_written(addresses, gazetteer)
    std = standardize_addresses(addresses, provinces).select(
        "address", written_form_key(F.col("gazetteer_form")).alias("form_key"))
    g = gazetteer_by_written_form(gazetteer).select(
        "form_key", F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"))
    via_std = std.join(g, "form_key", "left").select("address", "s_lat", "s_lon")
    both = written.join(via_std, "address", "left")
    hit_written = resolved(F.col("lat"), F.col("lon"))
    hit_std = resolved(F.col("s_lat"), F.col("s_lon"))
    return both.select(
        "address",
        F.when(hit_written, F.col("lat")).otherwise(F.col("s_lat")).alias("lat"),
        F.when(hit_written, F.col("lon")).otherwise(F.col("s_lon")).alias("lon"),
        F.when(hit_written, F.lit("as_written")).when(hit_std, F.lit("standardized")).alias("method"))


def _without_one_letter(text: Column) -> Column:
    """The text, and the text without any one character that isn't a digit: digits tell streets apart."""
    shorter = F.transform(
        F.filter(F.sequence(F.lit(1), F.length(text)), lambda i: ~F.substr(text, i, F.lit(1)).rlike("[0-9]")),
        lambda i: F.concat(F.left(text, i - 1), F.substr(text, i + 1)))
    return F.array_distinct(F.concat(F.array(text), shorter))


def resolve_misspelled(addresses: DataFrame, gazetteer: DataFrame, provinces: DataFrame) -> DataFrame:
    """Resolve distinct addresses whose street is one letter off: one wrong, missing or too many.

    Returns address, lat and lon, and only addresses for which the gazetteer has
    exactly one such place, in the town that the address names, if any.

    Two texts that differ in one letter become equal once each loses a letter at
    most, so streets meet by their shortened forms.  These are made of distinct
    streets, not of all addresses on them.
    """
    place_re = r"^((?:unit \d+ - )?\d+) (.+)$"

    def split(form: Column) -> tuple[Column, Column]:
        return F.regexp_extract(form, place_re, 1).alias("number"), F.regexp_extract(form, place_re, 2).alias("street")

    def shortened(rows: DataFrame) -> DataFrame:
        return (rows.where(F.length("street") >= LEAST_CORRECTED).select("street").distinct()
                .withColumn("short", F.explode(_without_one_letter(F.col("street")))))

    places = gazetteer_by_written_form(gazetteer).select(*split(F.col("form_key")), "lat", "lon", "city")
    asked = standardize_addresses(addresses, provinces).select(
        "address", "town", *split(written_form_key(F.col("gazetteer_form"))))
    known = shortened(places).withColumnRenamed("street", "known_street")
    alike = (shortened(asked).join(known, "short").select("street", "known_street").distinct()
             .where(F.levenshtein("street", "known_street") == 1))
    found = (asked.join(alike, "street").drop("street").withColumnRenamed("known_street", "street")
             .join(places, ["number", "street"])
             .where(F.col("town").isNull() | (F.lower("town") == F.lower("city"))))
    return (found.groupBy("address").agg(F.count("*").alias("n"), F.first("lat").alias("lat"), F.first("lon").alias("lon"))
            .where("n = 1").drop("n"))


def geocode_cache_upsert(cache: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge fresh lookups into the cache.

    A resolved cache row is kept; a failed one takes the fresh result when
    there is one; fresh addresses missing from the cache are inserted, failed
    ones included.  ``added`` marks inserted rows and rows that went from
    NULL to coordinates.  Merging the same fresh rows again changes nothing.
    """
    c = cache.select("address", F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon"),
                     F.lit(True).alias("in_cache"))
    f = fresh.select("address", F.col("lat").alias("f_lat"), F.col("lon").alias("f_lon"),
                     F.lit(True).alias("in_fresh"))
    j = c.join(f, "address", "full_outer")
    keep_cache = F.col("in_cache") & (resolved(F.col("c_lat"), F.col("c_lon")) | F.col("in_fresh").isNull())
    lat = F.when(keep_cache, F.col("c_lat")).otherwise(F.col("f_lat"))
    lon = F.when(keep_cache, F.col("c_lon")).otherwise(F.col("f_lon"))
    inserted = F.col("in_cache").isNull()
    filled = (F.col("in_cache") & ~resolved(F.col("c_lat"), F.col("c_lon")) & F.col("in_fresh").isNotNull()
              & resolved(F.col("f_lat"), F.col("f_lon")))
    return j.select("address", lat.alias("lat"), lon.alias("lon"),
                    F.coalesce(inserted | filled, F.lit(False)).alias("added"))


def spread_missing(key: Column) -> Column:
    """The join key of a record, or one that matches nothing, so that records without an address don't all meet."""
    return F.coalesce(key, F.concat(F.lit("\0"), F.xxhash64("order_id", "role", "pos")))


def attach_coordinates(records: DataFrame, cache: DataFrame) -> DataFrame:
    """Add lat and lon to every record by its check key; misses are NULL."""
    best = cache_by_check_key(cache).select("check_key", "lat", "lon")
    return (records.withColumn("check_key", spread_missing(check_key(F.col("address"))))
            .join(best, "check_key", "left").drop("check_key"))


def town_lookup(gazetteer: DataFrame) -> DataFrame:
    """One town per gazetteer key (``town_key``); the smallest address wins."""
    return (gazetteer.withColumn("town_key", written_form_key(F.col("address")))
            .groupBy("town_key").agg(F.min_by("city", "address").alias("town")))
