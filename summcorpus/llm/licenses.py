"""Licences named or granted in texts, found by ordered signature rules.

A rule is a regular expression over a text's words, keywords of which a
text it matches has one, the label it gives and a priority. Only rules whose keyword
the text holds are tried. A detection that lies inside another of the same or
a higher priority says nothing new and is left out: "GNU General Public
License, version 3" is one licence, not also an unversioned GPL.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from summcorpus.llm.wordlists import count_words, word_list

#: Phrases that always count, wherever their words stand in a row, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


class Rule(NamedTuple):
    priority: int  #: 1 name alone, 2 name with version, 3 grant or licence text, 4 identifier line
    keyword: str  #: one or more, between bars
    pattern: str
    label: str


#: Versioned licences: label, keyword, names, versions.
_VERSIONED = [
    ("gpl", "general public|gpl", "(?:gnu )?general public licen[cs]e|(?:gnu )?gpl", "1.0 2.0 3.0"),
    ("lgpl", "lesser general|library general|lgpl", "(?:gnu )?(?:lesser|library) general public licen[cs]e|(?:gnu )?lgpl", "2.0 2.1 3.0"),
    ("agpl", "affero|agpl", "(?:gnu )?affero general public licen[cs]e|(?:gnu )?agpl", "1.0 3.0"),
    ("gfdl", "free documentation|gfdl", "gnu free documentation licen[cs]e|gfdl", "1.1 1.2 1.3"),
    ("apache", "apache", "apache(?: software)?(?: licen[cs]e)?", "1.0 1.1 2.0"),
    ("mpl", "mozilla| mpl", "mozilla public licen[cs]e|mpl", "1.0 1.1 2.0"),
    ("epl", "eclipse| epl", "eclipse public licen[cs]e|epl", "1.0 2.0"),
    ("eupl", "european union|eupl", "european union public licen[cs]e|eupl", "1.0 1.1 1.2"),
    ("cddl", "common development|cddl", "common development and distribution licen[cs]e|cddl", "1.0 1.1"),
    ("cpl", "common public| cpl", "common public licen[cs]e|cpl", "1.0"),
    ("osl", "open software| osl", "open software licen[cs]e|osl", "1.0 2.0 2.1 3.0"),
    ("afl", "academic free| afl", "academic free licen[cs]e|afl", "1.1 2.0 2.1 3.0"),
    ("ofl", "open font| ofl", "(?:sil )?open font licen[cs]e|ofl", "1.0 1.1"),
    ("artistic", "artistic", "(?:perl )?artistic licen[cs]e", "1.0 2.0"),
    ("zpl", "zope| zpl", "zope public licen[cs]e|zpl", "1.1 2.0 2.1"),
    ("cecill", "cecill", "cecill(?: free software licen[cs]e(?: agreement)?)?", "1.0 2.0 2.1"),
    ("bsl", "boost", "boost software licen[cs]e", "1.0"),
    ("odc-by", "open data commons|odc by", "open data commons attribution licen[cs]e|odc by", "1.0"),
    ("odbl", "open database|odbl", "open database licen[cs]e|odbl", "1.0"),
    ("cc-by", "commons| cc ", "(?:creative commons|cc)(?: attribution| by)", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-sa", "commons| cc ", "(?:creative commons|cc) (?:attribution|by) (?:share ?alike|sa)", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc", "commons| cc ", "(?:creative commons|cc) (?:attribution|by) (?:non ?commercial|nc)", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nd", "commons| cc ", "(?:creative commons|cc) (?:attribution|by) (?:no ?deriv(?:ative)?s?|nd)", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc-sa", "commons| cc ", "(?:creative commons|cc) (?:attribution|by) (?:non ?commercial|nc) (?:share ?alike|sa)", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc-nd", "commons| cc ", "(?:creative commons|cc) (?:attribution|by) (?:non ?commercial|nc) (?:no ?deriv(?:ative)?s?|nd)", "1.0 2.0 2.5 3.0 4.0"),
]
#: Licences without versions: label, keyword, names.
_PLAIN = [
    ("mit", " mit |expat", "mit licen[cs]e|mit x11 licen[cs]e|expat licen[cs]e"),
    ("isc", " isc ", "isc licen[cs]e"),
    ("bsd", "bsd", "bsd(?: style)? licen[cs]e"),
    ("bsd-2-clause", "bsd", "(?:2|two) clause bsd(?: licen[cs]e)?|bsd 2 clause|simplified bsd|freebsd licen[cs]e"),
    ("bsd-3-clause", "bsd", "(?:3|three) clause bsd(?: licen[cs]e)?|bsd 3 clause|(?:new|modified|revised) bsd"),
    ("bsd-4-clause", "bsd", "(?:4|four) clause bsd(?: licen[cs]e)?|bsd 4 clause|original bsd licen[cs]e"),
    ("zlib", "zlib", "zlib(?: libpng)? licen[cs]e"),
    ("unlicense", "unlicense", "the unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("public-domain", "public domain", "(?:in|into|to) the public domain|public domain dedication"),
    ("ms-pl", "microsoft", "microsoft public licen[cs]e"),
    ("ms-rl", "microsoft", "microsoft reciprocal licen[cs]e"),
    ("postgresql", "postgresql", "postgresql licen[cs]e"),
    ("psf", "python", "(?:python software foundation|psf|python) licen[cs]e"),
    ("ruby", "ruby", "ruby licen[cs]e"),
    ("php", "php", "php licen[cs]e"),
    ("openssl", "openssl", "openssl licen[cs]e"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa open source licen[cs]e"),
    ("proprietary", "rights", "all rights reserved"),
]
#: Sentences of licence texts: label, keyword, words.
_NOTICES = [
    ("mit", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", "provided as is", "the software is provided as is without warranty of any kind express or implied"),
    ("isc", "permission to use", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse", "neither the name of .{1,80}? may be used to endorse or promote products"),
    ("bsd-4-clause", "advertising", "all advertising materials mentioning features or use of this software must display"),
    ("apache-2.0", "compliance", "you may not use this file except in compliance with the license"),
    ("apache-2.0", "apache org", "www apache org licenses license 2 0"),
    ("gpl", "free software", "this program is free software you can redistribute it and or modify it"),
    ("lgpl", "free software", "this library is free software you can redistribute it and or modify it"),
    ("gpl-3.0", "gnu org", "www gnu org licenses gpl 3 0"),
    ("gpl-2.0", "gnu org", "www gnu org licenses (?:old licenses )?gpl 2 0"),
    ("mpl-2.0", "mozilla", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("zlib", "altered source", "altered source versions must be plainly marked as such"),
    ("bsl-1.0", "boost", "distributed under the boost software license version 1 0"),
    ("cc-by", "creativecommons", "creativecommons org licenses by [1-4] \\d"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa [1-4] \\d"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc [1-4] \\d"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero 1 0"),
]
_GRANT = "(?:licen[cs]ed|released|distributed|published|available|covered|provided) under (?:the )?(?:terms (?:and conditions )?of (?:the )?)?"


def signature_rules() -> list[Rule]:
    """All rules, built from the tables above: names, names with versions, grants, notices and identifiers."""
    rules = []
    for label, key, names in _PLAIN:
        rules += [Rule(1, key, f"(?:{names})", label), Rule(3, key, f"{_GRANT}(?:{names})", label)]
        rules.append(Rule(4, "spdx", f"spdx license identifier {label.replace('-', ' ')}", label))
    for label, key, names, versions in _VERSIONED:
        rules += [Rule(1, key, f"(?:{names})", label), Rule(3, key, f"{_GRANT}(?:{names})", label)]
        for version in versions.split():
            major, minor = version.split(".")
            number = f"(?: licen[cs]e)?(?: version| v)? ?v?{major}" + (f"(?: {minor})?" if minor == "0" else f" {minor}")
            name = f"(?:{names}){number}"
            rules += [Rule(2, key, name, f"{label}-{version}"), Rule(3, key, _GRANT + name, f"{label}-{version}")]
            rules.append(Rule(4, "spdx", f"spdx license identifier {label.replace('-', ' ')} {major} {minor}", f"{label}-{version}"))
    return rules + [Rule(3, key, words, label) for label, key, words in _NOTICES]


#: A text in which none of these stands has no match: neither a rule's nor a phrase's.
KEYWORDS = """licen spdx gpl apache gfdl mpl epl eupl cddl cpl osl afl ofl zpl cecill odc odbl commons cc bsd wtfpl
    public reserved provided permission redistribut software advertising endorse altered""".split()
_SPAN = "struct<start:int,behind:int,less:int,label:string>"


def _spans(words: Column, rule: Column) -> Column:
    """A rule's matches in a text of words between single spaces: start, -end, -priority, label."""
    whole = F.concat(F.lit("(?<= )(?:"), rule["pattern"], F.lit(")(?= )"))
    found, between = F.regexp_extract_all(words, whole, F.lit(0)), F.split(words, whole, -1)
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["between"])
        end = start + F.length(pair["found"])
        span = F.struct(start.alias("start"), (-end).alias("behind"), (-rule["priority"]).alias("less"), rule["label"].alias("label")).cast(_SPAN)
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    # What follows the last match pairs with null.
    pairs = F.zip_with(between, found, lambda b, f: F.struct(b.alias("between"), f.alias("found")))
    return F.aggregate(F.filter(pairs, lambda p: p["found"].isNotNull()), empty, step, lambda s: s["spans"])


def _outermost(spans: Column) -> Column:
    """spans without those inside another of at least their priority; they come sorted, longest first at a start."""
    # reach[p]: how far spans of priority p + 1 or more have come.
    state = F.struct(F.array(*[F.lit(0)] * 4).alias("reach"), F.array().cast(f"array<{_SPAN}>").alias("kept"))

    def step(s: Column, d: Column) -> Column:
        inside = F.get(s["reach"], -d["less"] - 1) >= -d["behind"]
        reach = F.transform(s["reach"], lambda r, p: F.when(p < -d["less"], F.greatest(r, -d["behind"])).otherwise(r))
        return F.struct(reach.alias("reach"), F.when(inside, s["kept"]).otherwise(F.concat(s["kept"], F.array(d))).alias("kept"))

    return F.aggregate(spans, state, step, lambda s: s["kept"])


def detect_licenses(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """docs (text) with the licences its whole texts name; one row per row.

    Adds licenses (an array of first_word, last_word, label, priority in text
    order), n_words, n_base, first_word, last_word (places where PHRASES stand:
    how many, least and greatest start, null if none), base_labels and labels
    (distinct, sorted, comma-joined; labels has both kinds) and score (0 without
    a detection, else a quarter per priority of the surest). Null texts
    count as empty; columns of docs with these names are replaced.
    """
    rules = signature_rules() if rules is None else rules
    by_keyword: dict[str, list[Rule]] = {}
    for rule in rules:
        by_keyword.setdefault(rule.keyword, []).append(rule)
    # Rules that share their keywords stand together, so that a text is searched for these only once.
    listed = lambda rs: F.array(*[F.struct(*(F.lit(v).alias(k) for k, v in r._asdict().items())) for r in rs])
    table = F.array(*[F.struct(F.array(*map(F.lit, key.split("|"))).alias("keywords"), listed(rs).alias("rules")) for key, rs in by_keyword.items()])
    none = F.array().cast("array<string>")
    worth_a_look = reduce(or_, (F.contains("_lower", F.lit(k)) for k in KEYWORDS))
    lowered = docs.withColumn("_lower", F.lower(F.coalesce("text", F.lit(""))))
    words = lowered.withColumn("_words", F.when(worth_a_look, word_list(F.col("text"))).otherwise(none))

    def places(phrase: str) -> Column:
        first, *rest = phrase.split()
        at = lambda w, i: F.when((w == first) & F.forall(F.array(*[F.struct(F.lit(k).alias("k"), F.lit(r).alias("w")) for k, r in enumerate(rest, 1)]), lambda r: F.coalesce(F.get("_words", i + r["k"]) == r["w"], F.lit(False))), i)
        found = F.filter(F.transform("_words", at), lambda i: i.isNotNull())
        return F.when(F.contains("_line", F.lit(f" {phrase} ")), found).otherwise(F.array().cast("array<int>"))

    line = F.concat(F.lit(" "), F.array_join("_words", " "), F.lit(" "))
    lined = words.withColumn("_line", F.when(F.size("_words") > 0, line))
    based = lined.withColumn("_places", F.when(F.size("_words") > 0, F.array(*[F.struct(F.lit(label).alias("label"), places(p).alias("at")) for p, label in PHRASES.items()])))
    held = F.filter(table, lambda g: F.exists(g["keywords"], lambda k: F.contains(F.col("_line"), k)))
    tried = F.flatten(F.transform(held, lambda g: g["rules"]))
    spans = F.array_sort(F.flatten(F.transform(tried, lambda r: _spans(F.col("_line"), r))))
    found = based.withColumn("_spans", F.when(F.col("_line").isNotNull(), _outermost(spans)))
    word_at = lambda end: F.regexp_count(F.substring(F.col("_line"), F.lit(1), end), F.lit(" ")) - 1
    licenses = F.transform(F.coalesce("_spans", F.array().cast(f"array<{_SPAN}>")), lambda s: F.struct(
        word_at(s["start"]).alias("first_word"), word_at(-s["behind"]).alias("last_word"), s["label"].alias("label"), (-s["less"]).alias("priority")))
    starts = F.flatten(F.transform("_places", lambda p: p["at"]))
    base = F.transform(F.filter("_places", lambda p: F.size(p["at"]) > 0), lambda p: p["label"])
    added = {
        "licenses": licenses,
        "n_words": count_words(F.col("text")),
        "n_base": F.coalesce(F.size(starts), F.lit(0)).cast("long"),
        "first_word": F.array_min(starts).cast("long"),
        "last_word": F.array_max(starts).cast("long"),
        "base_labels": F.coalesce(F.array_join(F.array_sort(F.array_distinct(base)), ","), F.lit("")),
        "labels": F.coalesce(F.array_join(F.array_sort(F.array_union(base, F.transform("_spans", lambda s: s["label"]))), ","), F.lit("")),
        "score": F.coalesce(F.array_max(F.transform("_spans", lambda s: -s["less"])) / F.lit(4.0), F.lit(0.0)),
    }
    return found.select(*(F.col(f"`{c}`") for c in docs.columns if c not in added), *(v.alias(k) for k, v in added.items()))
