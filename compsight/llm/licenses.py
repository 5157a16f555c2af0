"""Licence notices in documents, found by ordered signature rules.

A text is reduced to its words, joined by single spaces, and rules are regular
expressions over that form.  Most texts name no licence at all, so one search
for the rules' keywords decides whether a text is looked at further, and each
rule runs only where its own keyword occurs.  Rules overlap on purpose: a
notice such as "licensed under the gnu lesser general public license version 3"
also matches rules for shorter names inside it.  A match is dropped if a match
of a rule of higher priority covers its whole interval.

Everything is a column expression; a text never leaves its row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .columns import ascii_except, ascii_lower, let, only

# Characters between words.
_BETWEEN = ascii_except("")

# Phrases that always count, wherever their words stand consecutively.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# label: (keyword, name in running text, identifier in tags).
LICENSES = {
    "0bsd": ("bsd", "(?:0bsd|zero clause bsd)", "0bsd"),
    "afl-3": ("academic free", "academic free license(?: (?:version|v) ?3(?: 0)?)?", "afl 3 0"),
    "agpl-3": ("affero", "(?:gnu )?affero general public license(?: (?:version|v) ?3(?: 0)?)?", "agpl 3 0"),
    "all-rights-reserved": ("rights reserved", "all rights reserved", "all rights reserved"),
    "apache-1": ("apache", "apache (?:software )?license (?:version |v )?1(?: [01])?", "apache 1 [01]"),
    "apache-2": ("apache", "apache (?:software )?license(?: (?:version|v))? ?2(?: 0)?", "apache 2 0"),
    "artistic-1": ("artistic", "artistic license(?: (?:version )?1(?: 0)?)?", "artistic 1 0"),
    "artistic-2": ("artistic", "artistic license (?:version )?2(?: 0)?", "artistic 2 0"),
    "beerware": ("beer", "beer ?ware license", "beerware"),
    "bsd-2": ("bsd", "(?:2 clause|simplified|freebsd) bsd(?: license)?", "bsd 2 clause"),
    "bsd-3": ("bsd", "(?:3 clause|new|revised|modified) bsd(?: license)?", "bsd 3 clause"),
    "bsd-4": ("bsd", "(?:4 clause|original|old) bsd(?: license)?", "bsd 4 clause"),
    "bsl-1": ("boost", "boost software license(?: (?:version )?1(?: 0)?)?", "bsl 1 0"),
    "cc-by": ("cc by", "cc by(?! (?:nc|nd|sa))", "cc by [1-4] [05]"),
    "cc-by-nc": ("cc by nc", "cc by nc(?! (?:nd|sa))", "cc by nc [1-4] [05]"),
    "cc-by-nc-nd": ("cc by nc nd", "cc by nc nd", "cc by nc nd [1-4] [05]"),
    "cc-by-nc-sa": ("cc by nc sa", "cc by nc sa", "cc by nc sa [1-4] [05]"),
    "cc-by-nd": ("cc by nd", "cc by nd", "cc by nd [1-4] [05]"),
    "cc-by-sa": ("cc by sa", "cc by sa", "cc by sa [1-4] [05]"),
    "cc0": ("cc0", "cc0(?: 1 0)?(?: universal)?", "cc0 1 0"),
    "cddl-1": ("development and distribution", "common development and distribution license", "cddl 1 [01]"),
    "cecill": ("cecill", "cecill(?: [bc])?(?: license)?", "cecill (?:1 [01]|2 [01]|b|c)"),
    "cpl-1": ("common public", "common public license(?: (?:version )?1(?: 0)?)?", "cpl 1 0"),
    "ecl-2": ("educational community", "educational community license(?: (?:version )?2(?: 0)?)?", "ecl 2 0"),
    "epl-1": ("eclipse", "eclipse public license (?:version |v )?1(?: 0)?", "epl 1 0"),
    "epl-2": ("eclipse", "eclipse public license(?: (?:version |v )?2(?: 0)?)?", "epl 2 0"),
    "eupl": ("european union public", "european union public licen[cs]e", "eupl 1 [012]"),
    "gfdl": ("free documentation", "(?:gnu )?free documentation license", "gfdl 1 [123]"),
    "gpl": ("general public", "(?:gnu )?general public license", "gpl"),
    "gpl-2": ("general public", "(?:gnu )?general public license (?:version|v) ?2(?: 0)?", "gpl 2 0"),
    "gpl-3": ("general public", "(?:gnu )?general public license (?:version|v) ?3(?: 0)?", "gpl 3 0"),
    "isc": ("isc", "isc license", "isc"),
    "lgpl-2": ("lesser general", "(?:gnu )?lesser general public license (?:version|v) ?2(?: [01])?", "lgpl 2 [01]"),
    "lgpl-3": ("lesser general", "(?:gnu )?lesser general public license(?: (?:version|v) ?3(?: 0)?)?", "lgpl 3 0"),
    "lppl": ("latex project", "latex project public license", "lppl 1 [0-3][ac]?"),
    "mit": ("mit", "mit(?: open source)? licen[cs]e", "mit"),
    "mpl-1": ("mozilla", "mozilla public license (?:version |v )?1(?: [01])?", "mpl 1 [01]"),
    "mpl-2": ("mozilla", "mozilla public license(?: (?:version |v )?2(?: 0)?)?", "mpl 2 0"),
    "ms-pl": ("microsoft public", "microsoft public license", "ms pl"),
    "ms-rl": ("microsoft reciprocal", "microsoft reciprocal license", "ms rl"),
    "ncsa": ("ncsa", "(?:university of illinois )?ncsa open source license", "ncsa"),
    "odbl": ("open database", "open database license", "odbl 1 0"),
    "ofl-1": ("open font", "(?:sil )?open font license(?: (?:version )?1(?: [01])?)?", "ofl 1 [01]"),
    "osl-3": ("open software", "open software license(?: (?:version )?3(?: 0)?)?", "osl 3 0"),
    "postgresql": ("postgresql", "postgresql license", "postgresql"),
    "psf-2": ("python software", "python software foundation license(?: (?:version )?2)?", "(?:psf|python) 2 0"),
    "public-domain": ("public domain", "public domain(?: dedication)?", "pddl 1 0"),
    "unlicense": ("unlicense", "unlicense", "unlicense"),
    "upl-1": ("universal permissive", "universal permissive license", "upl 1 0"),
    "wtfpl": ("wtfpl", "wtfpl", "wtfpl"),
    "zlib": ("zlib", "zlib(?: libpng)? license", "zlib"),
}

# Its letters stand in many common words, so that texts are searched for them with the version.
MPL = "mpl 2 0"
_VERSION = "(?: or later| only| or newer)?"
_CC = "creative commons attribution"

# Short names, identifiers without a tag, and key sentences of licence texts: (keyword, pattern, label).
SIGNATURES = [
    ("gpl", f"gpl ?v?2(?: 0)?{_VERSION}", "gpl-2"),
    ("gpl", f"gpl ?v?3(?: 0)?{_VERSION}", "gpl-3"),
    ("gpl", f"lgpl ?v?2(?: [01])?{_VERSION}", "lgpl-2"),
    ("gpl", f"lgpl ?v?3(?: 0)?{_VERSION}", "lgpl-3"),
    ("gpl", f"agpl ?v?3(?: 0)?{_VERSION}", "agpl-3"),
    ("apache", "apache ?v?2 0", "apache-2"),
    ("bsd", "bsd 2 clause(?: licen[cs]e)?", "bsd-2"),
    ("bsd", "bsd 3 clause(?: licen[cs]e)?", "bsd-3"),
    ("bsd", "bsd 4 clause(?: licen[cs]e)?", "bsd-4"),
    ("bsd", "(?<!(?:clause|simplified|new|revised|modified|original|old) )bsd licen[cs]e", "bsd"),
    ("licen", "licen[cs]ed? (?:under )?(?:the )?mpl ?v?2(?: 0)?", "mpl-2"),
    (MPL, MPL, "mpl-2"),
    ("creative commons", f"{_CC}(?! (?:non|no deriv|noderiv|share))", "cc-by"),
    ("creative commons", f"{_CC} non ?commercial(?! (?:no|share))", "cc-by-nc"),
    ("creative commons", f"{_CC} non ?commercial share ?alike", "cc-by-nc-sa"),
    ("creative commons", f"{_CC} non ?commercial no ?deriv(?:ative)?s?(?: works)?", "cc-by-nc-nd"),
    ("creative commons", f"{_CC} share ?alike", "cc-by-sa"),
    ("creative commons", f"{_CC} no ?deriv(?:ative)?s?(?: works)?", "cc-by-nd"),
    ("hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("hereby granted", "permission to use copy modify and or distribute this software for any purpose with or without fee "
     "is hereby granted", "isc"),
    ("source and binary", "redistribution and use in source and binary forms with or without modification are permitted",
     "bsd"),
    ("public domain", "this is free and unencumbered software released into the public domain", "unlicense"),
]

# (template, what it takes from LICENSES, priority, confidence), most telling first.
FORMS = [
    ("spdx license identifier {tag}(?: only| or later)?", 2, 60, 1.0),
    ("(?:licensed|relicensed|dual licensed) (?:to you )?under (?:the )?(?:terms of )?(?:the )?{name}", 1, 50, 0.98),
    ("(?:released|distributed|published|available|provided|shared) under (?:the )?(?:terms of )?(?:the )?{name}",
     1, 50, 0.95),
    ("(?:subject to|governed by|covered by|in accordance with) (?:the )?(?:terms of )?(?:the )?{name}", 1, 40, 0.9),
    ("(?:license|licence)(?: is)? {tag}", 2, 30, 0.8),
    ("{name}", 1, 20, 0.6),
]


def signature_rules() -> list[tuple[str, str, str, int, float]]:
    """All rules: keyword, pattern, label, priority and confidence.

    A keyword is text that every match of its rule contains.  A longer name
    outranks a shorter one in the same form.
    """
    rules = []
    for label, (keyword, name, tag) in LICENSES.items():
        for template, part, priority, confidence in FORMS:
            gate = keyword if part == 1 else "spdx license" if template.startswith("spdx") else "licen"
            body = template.format(name=name, tag=tag)
            rules.append((gate, f"(?<= ){body}(?= )", label, priority * 1000 + len(name), confidence))
    # A whole sentence outranks any name inside it.
    return rules + [(keyword, f"(?<= ){pattern}(?= )", label, 25_000 + 1000 * len(pattern.split()), 0.8)
                    for keyword, pattern, label in SIGNATURES]


def _least(words: set[str]) -> list[str]:
    """The words that contain no other of them."""
    return sorted(w for w in words if not any(o != w and o in w for o in words))


def _named(text: Column, rules: list[tuple]) -> Column:
    """Whether any rule or phrase can match a raw text.

    Plain searches for the longest word of each keyword rule out most texts. A
    pattern then looks for whole keywords in the others.
    """
    keywords = {r[0] for r in rules} | {"license", "cc by nc"}
    words = _least({max(k.split(), key=len) for k in keywords - {MPL}} | {"mpl 2", "mpl-2"})
    whole = "(?i)" + "|".join(k.replace(" ", f"[{_BETWEEN}]+") for k in _least(keywords))
    return let(F.lower(text), lambda t: reduce(Column.__or__, [F.contains(t, F.lit(w)) for w in words])) & text.rlike(whole)


def _places(words: Column, phrase: str) -> Column:
    """Word numbers at which the phrase begins, from 0."""
    parts = phrase.split()
    last = F.greatest(F.size(words) - len(parts), F.lit(0))
    return F.filter(F.sequence(F.lit(0), last), lambda i: reduce(
        Column.__and__, [F.get(words, i + j) == part for j, part in enumerate(parts)]))


def _matches(text: Column, rule: Column) -> Column:
    """Intervals at which a rule matches, as structs with the rule's label, priority and confidence."""
    found = F.regexp_extract_all(text, rule["pattern"], F.lit(0))
    gaps = F.split(text, rule["pattern"], -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    spans = F.aggregate(
        F.arrays_zip(F.slice(gaps, F.lit(1), F.size(found)).alias("gap"), found.alias("hit")), start,
        lambda a, x: let(a["at"] + F.length(x["gap"]), lambda s: let(s + F.length(x["hit"]), lambda e: F.struct(
            e.alias("at"), F.concat(a["spans"], F.array(F.struct(s.alias("start"), e.alias("end")))).alias("spans")))),
        lambda a: a["spans"])
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), rule["label"].alias("label"),
        rule["priority"].alias("priority"), rule["confidence"].alias("confidence")))


def _uncovered(hits: Column) -> Column:
    """The matches that no match of higher priority covers."""
    return F.filter(hits, lambda h: ~F.exists(hits, lambda o: (
        (o["priority"] > h["priority"]) & (o["start"] <= h["start"]) & (o["end"] >= h["end"]))))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Find licence notices in every document.

    Adds to ``doc_id``: the number of words, the places of the fixed phrases,
    their labels, all labels, the confidence of the best match (0 without any)
    and ``notices``, the matches as intervals of the normalised text.  NULL
    counts as an empty text.  Repeated rows are scanned each for itself.
    """
    rules = signature_rules()
    fields = ("keyword", "pattern", "label", "priority", "confidence")
    table = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(fields, r, strict=True)]) for r in rules])

    def read(text: Column) -> Column:
        words = F.filter(F.split(text, " "), lambda w: w != "")
        base = let(words, lambda w: F.array(*[
            F.struct(F.lit(label).alias("label"), _places(w, phrase).alias("at"))
            for phrase, label in PHRASES.items()]))
        hits = F.flatten(F.transform(F.filter(table, lambda r: F.contains(text, r["keyword"])),
                                     lambda r: _matches(text, r)))
        return F.struct(F.filter(base, lambda b: F.size(b["at"]) > 0).alias("base"),
                        let(hits, _uncovered).alias("notices"))

    text = F.coalesce(F.col("text"), F.lit(""))
    plain = F.concat(F.lit(" "), F.regexp_replace(ascii_lower(text), f"[{_BETWEEN}]+", " "), F.lit(" "))
    seen = only(docs, "doc_id", "text").select(
        "doc_id", F.regexp_count(text, F.lit(f"[^{_BETWEEN}]+")).cast("long").alias("n_words"),
        F.when(_named(text, rules), let(plain, read)).alias("seen"))
    places = F.flatten(F.col("seen.base.at"))
    base_labels = F.coalesce(F.col("seen.base.label"), F.array().cast("array<string>"))
    labels = F.coalesce(F.col("seen.notices.label"), F.array().cast("array<string>"))
    return seen.select(
        "doc_id", "n_words", F.greatest(F.size(places), F.lit(0)).cast("long").alias("places"),
        F.array_min(places).cast("long").alias("first_word"), F.array_max(places).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base_labels)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat(base_labels, labels))), ",").alias("labels"),
        F.greatest(F.coalesce(F.array_max(F.col("seen.notices.confidence")), F.lit(0.0)),
                   F.when(F.size(base_labels) > 0, F.lit(0.9)).otherwise(F.lit(0.0))).alias("score"),
        F.col("seen.notices").alias("notices"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all ``documents``."""
    found = scan_licenses(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", F.col("places").alias("n_base"), "first_word",
                        "last_word", "base_labels", "labels", "score")
