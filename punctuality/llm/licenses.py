"""Find license statements with ordered signature rules.

A rule is a regular expression over a text's words, joined by single blanks. It
runs only on texts that hold its keyword. Where detections overlap, one that
lies inside another of the same or a higher priority is dropped, so that
"apache license version 2 0" counts once and not also as "apache license".

Phrases given as ``base`` are counted at every place, whatever else lies there.

Only texts with a keyword are cut into words, and equal texts are searched
once. Matches are rows, so a text may hold any number of them.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punctuality.llm.tables import count_runs, kept

#: Characters of words (letters, digits, all beyond ASCII) and those between words.
WORD, GAP = r"[0-9A-Za-z\x{80}-\x{10FFFF}]", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Priorities: a statement that grants a license, a name with its version, a bare name or notice.
GRANTED, VERSIONED, NAMED = 3, 2, 1
GRANT = "(?:licensed|released|distributed|published|available) (?:under|subject to)(?: the)?(?: terms of)?(?: the)?"

#: Licenses that come in versions: label, keyword, name, versions.
FAMILIES = [
    ("agpl", "affero", "(?:gnu )?affero general public license", ["1 0", "3", "3 0"]),
    ("agpl", "agpl", "(?:gnu )?agpl", ["1 0", "3", "3 0"]),
    ("lgpl", "licen", "(?:gnu )?(?:lesser|library) general public license", ["2", "2 0", "2 1", "3", "3 0"]),
    ("lgpl", "lgpl", "(?:gnu )?lgpl", ["2", "2 0", "2 1", "3", "3 0"]),
    ("gpl", "licen", "(?:gnu )?general public license", ["1", "1 0", "2", "2 0", "3", "3 0"]),
    ("gpl", "gpl", "(?:gnu )?gpl", ["1", "1 0", "2", "2 0", "3", "3 0"]),
    ("gfdl", "licen", "(?:gnu )?free documentation license", ["1 1", "1 2", "1 3"]),
    ("apache", "apache", "apache(?: software)? license", ["1 0", "1 1", "2", "2 0"]),
    ("mpl", "mozilla", "mozilla public license", ["1 0", "1 1", "2", "2 0"]),
    ("epl", "eclipse", "eclipse public license", ["1 0", "2 0"]),
    ("eupl", "european", "european union public licen[cs]e", ["1 0", "1 1", "1 2"]),
    ("cddl", "cddl", "cddl", ["1 0", "1 1"]),
    ("cpl", "licen", "common public license", ["0 5", "1 0"]),
    ("osl", "licen", "open software license", ["1 0", "1 1", "2 0", "2 1", "3 0"]),
    ("afl", "academic", "academic free license", ["1 1", "1 2", "2 0", "2 1", "3 0"]),
    ("artistic", "artistic", "artistic license", ["1 0", "2 0"]),
    ("bsl", "boost", "boost software license", ["1 0"]),
    ("busl", "licen", "business source license", ["1 0", "1 1"]),
    ("zpl", "zope", "zope public license", ["1 1", "2 0", "2 1"]),
    ("lppl", "latex", "latex project public license", ["1 0", "1 1", "1 2", "1 3"]),
    ("odbl", "licen", "open (?:data commons open )?database license", ["1 0"]),
    ("ofl", "licen", "(?:sil )?open font license", ["1 0", "1 1"]),
]
CC_CODES = ["by", "by sa", "by nc", "by nd", "by nc sa", "by nc nd"]
CC_NAMES = {"by": "attribution", "sa": "share ?alike", "nc": "non ?commercial", "nd": "no ?deriv(?:ative)?s?(?: works)?"}
CC_VERSIONS = ["1 0", "2 0", "2 5", "3 0", "4 0"]

#: Licenses and notices without a version: label, keyword, words.
PLAIN = [
    ("mit", "licen", "mit license"),
    ("mit", "granted", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "licen", "isc license"),
    ("isc", "permission", "permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", "bsd", "(?:new |simplified |revised |original |[234] clause )?bsd(?: [234] clause)? license"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification"),
    ("zlib", "zlib", "zlib(?: libpng)? license"),
    ("unlicense", "unencumbered", "free and unencumbered software released into the public domain"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("public-domain", "domain", "(?:in|into|to) the public domain"),
    ("proprietary", "proprietary", "(?:proprietary and confidential|confidential and proprietary)"),
    ("no-copying", "permission", "(?:may|must|shall) not be (?:copied|reproduced|distributed) without (?:prior )?(?:written )?permission"),
    ("copyright", "copyright", "copyright (?:c )?(?:19|20)[0-9][0-9]"),
    ("reserved", "reserved", "(?:all|some) rights reserved"),
]

#: What can stand between a name and its version, as in "GPLv2", "GPL v2" and "GPL 2".
NUMBERED = "(?: version| v|v)? ?"
#: A license named in an SPDX header, also after others: "MIT OR Apache-2.0".
SPDX = "(?:(?<=spdx license identifier )|(?<=spdx license identifier [0-9a-z ]{1,60} (?:or|and) ))"
#: Short names: label, keyword, words, and whether they name a license wherever they stand.
#: The others, such as "MIT" or "EPL 2-0", do so only in an SPDX header or after a granting phrase.
SHORT = [
    ("mit", "mit", "mit(?: 0)?", False),
    ("isc", "isc", "isc", False),
    ("zlib", "zlib", "zlib", False),
    ("unlicense", "unlicense", "(?:the )?unlicense", True),
    ("bsd", "bsd", "(?:bsd [1-4] clause(?: clear| patent)?|[2-4] clause bsd)", True),
    ("bsd", "bsd", "(?:0|new |simplified |modified )?bsd", False),
    ("apache-2.0", "apache", f"apache{NUMBERED}2 0", True),
    ("apache-2.0", "apache", f"apache{NUMBERED}2", False),
    ("apache-1.1", "apache", "apache 1 1", False),
    ("apache-1.0", "apache", "apache 1 0", False),
    ("mpl-2.0", "mpl", f"mpl{NUMBERED}2(?: 0)?", True),
    ("mpl-1.1", "mpl", f"mpl{NUMBERED}1 1", True),
    ("mpl-1.0", "mpl", f"mpl{NUMBERED}1 0", True),
    ("epl-2.0", "epl", f"epl{NUMBERED}2 0", False),
    ("epl-1.0", "epl", f"epl{NUMBERED}1 0", False),
    ("eupl-1.2", "eupl", f"eupl{NUMBERED}1 2", True),
    ("eupl-1.1", "eupl", f"eupl{NUMBERED}1 1", True),
    ("gfdl-1.3", "gfdl", f"gfdl{NUMBERED}1 3", True),
    ("gfdl-1.2", "gfdl", f"gfdl{NUMBERED}1 2", True),
    ("artistic-2.0", "artistic", "artistic 2 0", True),
    ("artistic-1.0", "artistic", "artistic 1 0", False),
    ("bsl-1.0", "bsl", "bsl 1 0", True),
    ("busl-1.1", "busl", "busl 1 1", True),
    ("osl-3.0", "osl", f"osl{NUMBERED}3 0", False),
    ("afl-3.0", "afl", f"afl{NUMBERED}3 0", False),
    ("zpl-2.1", "zpl", "zpl 2 1", True),
    ("lppl-1.3", "lppl", "lppl 1 3c?", True),
    ("odbl-1.0", "odbl", f"odbl{NUMBERED}1 0", True),
    ("ofl-1.1", "ofl", f"ofl{NUMBERED}1 1", True),
]
#: Keywords that stand in many common words, so a text must have them as words of their own.
ALONE = ["cc", "mit", "isc", "mpl", "epl", "bsl", "busl", "osl", "afl", "zpl", "ofl"]


class Rule(NamedTuple):
    label: str
    priority: int
    keyword: str
    pattern: str


def signature_rules() -> list[Rule]:
    """All rules: each family's versions, granted and named, then short names, bare names and notices."""
    rules = []
    for label, keyword, name, versions in FAMILIES:
        for version in versions:
            numbered = f"{label}-{version.replace(' ', '.')}"
            pattern = f"{name}{NUMBERED}{version}"
            rules.append(Rule(numbered, GRANTED, keyword, f"{GRANT} {pattern}"))
            rules.append(Rule(numbered, VERSIONED, keyword, pattern))
        rules.append(Rule(label, NAMED, keyword, name))
    for code in CC_CODES:
        label = f"cc-{code.replace(' ', '-')}"
        names = {"cc": f"cc {code}", "creative": "creative commons " + " ".join(CC_NAMES[c] for c in code.split())}
        for keyword, name in names.items():
            for version in CC_VERSIONS:
                pattern = f"{name}(?: license)?(?: version)? {version}"
                rules.append(Rule(f"{label}-{version.replace(' ', '.')}", VERSIONED, keyword, pattern))
            rules.append(Rule(label, NAMED, keyword, name))
    for label, keyword, words, anywhere in SHORT:
        rules.append(Rule(label, GRANTED, keyword, f"(?:{GRANT} |{SPDX}){words}"))
        if anywhere:
            rules.append(Rule(label, VERSIONED, keyword, words))
    return rules + [Rule(label, NAMED, keyword, words) for label, keyword, words in PLAIN]


def _marked_places(marked: Column, mark: str, test) -> Column:
    """The places, in a text split at blanks, of the words that carry ``mark``."""
    return F.filter(F.transform(F.split(marked, " "), lambda word, i: F.when(test(word, F.lit(mark)), i)), F.isnotnull)


def _matches(texts: DataFrame, rules: list[Rule]) -> DataFrame:
    """(key, label, priority, first, last): every match of the rules whose keyword a text has.

    ``words`` is " w0 w1 ... ". The first and the last word of a match get a
    mark, which leaves the places of all words as they are.
    """
    table = F.array(*[F.struct(*[F.lit(value).alias(name) for name, value in rule._asdict().items()]) for rule in rules])
    tried = texts.select("key", "words", F.explode(F.filter(table, lambda r: F.contains(F.col("words"), r["keyword"]))).alias("rule"))
    pattern = F.concat(F.lit("(?<= )("), F.col("rule.pattern"), F.lit(")(?= )"))
    marked = tried.select(
        "key", "rule.label", "rule.priority", F.regexp_replace("words", pattern, F.lit("\x01$1\x02")).alias("marked")
    ).where(F.contains("marked", F.lit("\x01")))
    pairs = F.arrays_zip(
        _marked_places(F.col("marked"), "\x01", F.startswith).alias("first"),
        _marked_places(F.col("marked"), "\x02", F.endswith).alias("last"),
    )
    found = marked.select("key", "label", "priority", F.explode(pairs).alias("place"))
    return found.select("key", "label", "priority", (F.col("place.first") - 1).alias("first"), (F.col("place.last") - 1).alias("last"))


def _outermost(matches: DataFrame) -> DataFrame:
    """Drop what lies inside another match of the same or a higher priority."""
    wider_first = Window.partitionBy("key").orderBy("first", F.desc("last"), F.desc("priority"), "label")
    earlier = wider_first.rowsBetween(Window.unboundedPreceding, -1)
    reach = [
        F.when(F.col("priority") <= level, F.max(F.when(F.col("priority") >= level, F.col("last"))).over(earlier))
        for level in (NAMED, VERSIONED, GRANTED)
    ]
    own = F.element_at(F.array(*reach), F.col("priority"))
    return matches.withColumn("reach", own).where(F.col("reach").isNull() | (F.col("reach") < F.col("last")))


def scan_licenses(documents: DataFrame, base: Mapping[str, str] = BASE_PHRASES, rules: list[Rule] | None = None) -> DataFrame:
    """License labels of every document.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score``, one row for each input row. ``n_base`` counts the places
    of the ``base`` phrases, ``first_word`` and ``last_word`` are the smallest
    and the largest word number where one starts. Labels are distinct, sorted
    and joined by commas. The score is 0 without any label and nears 1 with
    several statements. Null and empty texts have no words and no labels; other
    columns are not read.
    """
    rules = signature_rules() if rules is None else rules
    # Every phrase is found through its longest word.
    phrases = [Rule(label, 0, max(phrase.split(), key=len), phrase) for phrase, label in base.items()]
    text = F.coalesce(F.col("text"), F.lit(""))
    small = F.lower(text)
    alone = small.rlike(rf"(?:{'|'.join(ALONE)})(?=v?[0-9]|[^0-9a-z]|$)(?<![0-9a-z](?:{'|'.join(ALONE)}))")
    keywords = sorted({rule.keyword for rule in [*rules, *phrases]} - set(ALONE))
    gate = reduce(lambda a, b: a | b, [F.contains(small, F.lit(word)) for word in keywords if not _covered(word, keywords)], alone)
    counted = kept(
        documents.select("doc_id", count_runs(text, WORD, GAP).alias("n_words"), F.when(gate, text).alias("text")).withColumn(
            "key", F.coalesce(F.md5("text"), F.concat(F.lit("-"), F.xxhash64("doc_id")))
        ),
        "licenses",
    )
    in_lower_case = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    texts = (
        counted.where(F.col("text").isNotNull())
        .groupBy("key")
        .agg(F.first("text").alias("text"))
        .select("key", F.concat(F.lit(" "), F.regexp_replace(in_lower_case, f"{GAP}+", " "), F.lit(" ")).alias("spaced"))
        .select("key", F.regexp_replace("spaced", "^ +", " ").alias("words"))
    )
    found = kept(_matches(texts, [*phrases, *rules]), "licenses-found")
    signed = _outermost(found.where(F.col("priority") > 0)).select("key", "label", "priority", "first", "last")
    in_base = F.col("priority") == 0
    labels = lambda which: F.array_join(F.array_sort(F.collect_set(which)), ",")
    per_text = kept(
        found.where(in_base)
        .unionByName(signed)
        .groupBy("key")
        .agg(
            F.count_if(in_base).alias("n_base"),
            F.min(F.when(in_base, F.col("first"))).cast("long").alias("first_word"),
            F.max(F.when(in_base, F.col("first"))).cast("long").alias("last_word"),
            labels(F.when(in_base, F.col("label"))).alias("base_labels"),
            labels(F.col("label")).alias("labels"),
            (1 - F.pow(F.lit(0.5), F.sum(F.greatest("priority", F.lit(1))))).alias("score"),
        ),
        "licenses-labels",
    )
    return counted.drop("text").join(per_text, "key", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def _covered(word: str, keywords: list[str]) -> bool:
    """Whether a text with ``word`` also has another, shorter keyword."""
    return any(other != word and other in word for other in keywords)
