"""Licence recognition from sentences, with DataFrame functions only.

A text is cut into sentences, which may run over several lines.  Each is normalised
and searched for the wordings that licences are made of.  The identifiers found, in
the order of the text, are then matched against rules: ordered lists of identifiers
that make up a licence notice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

_UNDER = "(released|licensed|licenses this file to you|distributed|available) under( the)?( terms of the)?"
#: Up to the first version named after the publisher.
_GPL = "(under|of) the( terms of the)? gnu general public license (as published (?:(?!version )[^ ]+ ){0,20})?(version|v) ?"

#: Identifier of each known wording, and a pattern for its normalised form (lower-case words).
SENTENCES = {
    "apache-2-grant": _UNDER + " apache (license (version )?2( 0)?|2( 0)? license)",
    "apache-comply": "you may not use this file except in compliance with the license",
    "apache-as-is": "unless required by applicable law or agreed to in writing software .*? as is",
    "mit-name": _UNDER + " mit licen[sc]e",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies",
    "as-is": "(the|this) software is provided( by .*?)? as is",
    "gpl-2-name": _GPL + "2",
    "gpl-3-name": _GPL + "3",
    "lgpl-name": "(under|of) the( terms of the)? gnu lesser general public license",
    "bsd-grant": "redistribution and use in source and binary forms .*? are permitted",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-endorse": "neither the name of .*? may be used to endorse or promote products",
    "agpl-name": "(under|of) the( terms of the)? gnu affero general public license",
    # The full stop of "v. 2.0" may end the sentence.
    "mpl-2-name": "subject to the( terms of the)? mozilla public license v(ersion)?(?! 1)",
    "isc-grant": "permission to use copy modify and( or)? distribute this software for any purpose with or without fee",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "reserved": "all rights reserved",
}
#: Conditions of the Creative Commons licences, as they are written out.
_CONDITIONS = {"nc": "non ?commercial", "sa": "share ?alike", "nd": "no ?deriv(ative)?s"}
CREATIVE_COMMONS = ["by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd"]
for _kind in CREATIVE_COMMONS:
    _words = " ".join(["attribution", *(_CONDITIONS[c] for c in _kind.split("-")[1:])])
    SENTENCES[f"cc-{_kind}-name"] = f"licensed under( an?| the)? (cc {_kind.replace('-', ' ')}|creative commons {_words}) [0-9] [0-9]"

#: Short names that follow "SPDX-License-Identifier:" or "License:", normalised like sentences.
TAGS = {
    "Apache-2.0": "apache 2 0", "MIT": "mit", "GPL-2.0": "gpl 2 0", "GPL-3.0": "gpl 3 0", "LGPL": "lgpl [23] [01]",
    "AGPL-3.0": "agpl 3 0", "MPL-2.0": "mpl 2 0", "ISC": "isc", "Unlicense": "unlicense", "BSD-3-Clause": "bsd 3 clause",
    "BSD-2-Clause": "bsd 2 clause", **{f"CC-{k.upper()}": f"cc {k.replace('-', ' ')} [0-9] [0-9]" for k in CREATIVE_COMMONS},
}
SENTENCES |= {f"{licence.lower()}-tag": f"(spdx )?licen[sc]e( identifier)? {name}" for licence, name in TAGS.items()}

#: Any known wording, as whole words and not denied by the word before.
KNOWN = f"(?<![^ ])(?<!(?:^| )(?:not|never|longer) )(?:{'|'.join(SENTENCES.values())})(?![^ ])"

#: Licence and the sentence identifiers that must follow one another, others between them allowed.
RULES = [
    ("Apache-2.0", ["apache-2-grant"]),
    ("MIT", ["mit-name"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("GPL-2.0", ["gpl-2-name"]),
    ("GPL-3.0", ["gpl-3-name"]),
    ("LGPL", ["lgpl-name"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("AGPL-3.0", ["agpl-name"]),
    ("MPL-2.0", ["mpl-2-name"]),
    ("ISC", ["isc-grant"]),
    ("Unlicense", ["unlicense-grant"]),
    *((f"CC-{kind.upper()}", [f"cc-{kind}-name"]) for kind in CREATIVE_COMMONS),
    *((licence, [f"{licence.lower()}-tag"]) for licence in TAGS),
]
#: What a text says that grants no licence; it counts only where nothing else is found.
RESERVED = "All-Rights-Reserved"

#: Every known wording holds one of these; sentences without them are passed over.
TRIGGER = r"(?i)licen[sc]e|unencumbered|permission|redistribution|reserved|copyright|endorse|as[^\p{L}\p{N}]+is"
_MARGIN = r"[ \t*#/;%>|]*"
#: Sentences end at a line without words, before a list item, or at a full stop that no lower-case word follows.
#: Other line ends only wrap a sentence.  A star at the start of a line is taken for the margin of a comment.
SENTENCE_END = "|".join([
    r"(?:\r?\n|\r(?!\n))[^\p{L}\p{N}]*?(?:\n|\r(?!\n))",
    rf"(?<!(?i:version)[ \t]{{0,4}})[\n\r]+(?={_MARGIN}(?:[-+\u2022]|\(?[0-9]{{1,2}}[.)]|\(?[a-z]\))\s)",
    rf"(?<=[.!?][^\s\p{{L}}\p{{N}}]{{0,4}})\s++(?!{_MARGIN}\p{{Ll}})",
])


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known wordings in the sentences of a text, in order."""
    candidates = F.filter(F.split(text, SENTENCE_END), lambda s: s.rlike(TRIGGER))
    normal = F.transform(candidates, lambda s: F.trim(F.regexp_replace(F.lower(s), r"[^\p{L}\p{N}]+", " ")))
    wordings = F.flatten(F.transform(normal, lambda s: F.regexp_extract_all(s, F.lit(KNOWN), F.lit(0))))

    def identifier(wording: Column) -> Column:
        found = F.when(F.lit(False), F.lit(""))
        for name, pattern in SENTENCES.items():
            found = found.when(wording.rlike(f"^(?:{pattern})$"), F.lit(name))
        return found

    return F.when(text.rlike(TRIGGER), F.transform(wordings, identifier)).otherwise(F.array().cast("array<string>"))


def _notice(rule: list[str]) -> str:
    """Pattern for a notice in a line of identifiers: all of a rule, with no second start of it in between."""
    others = f" (?:(?!{rule[0]} )[^ ]+ )*?"
    return f"(?<= ){others.join(rule)} "


def licences(ids: Column) -> Column:
    """Licences whose rule the ordered sentence identifiers meet.

    A notice that meets a longer rule doesn't count for the shorter one that it begins
    with, but another notice may.
    """
    line = F.concat(F.lit(" "), F.array_join(ids, " "), F.lit(" "))
    found = []
    for licence, rule in RULES:
        rest = line
        for _, longer in RULES:
            if len(longer) > len(rule) and longer[:len(rule)] == rule:
                rest = F.regexp_replace(rest, _notice(longer), "")
        found.append(F.when(rest.rlike(_notice(rule)), F.lit(licence)))
    granted = F.array_distinct(F.filter(F.array(*found), lambda x: x.isNotNull()))
    return F.when((F.size(granted) == 0) & F.array_contains(ids, "reserved"), F.array(F.lit(RESERVED))).otherwise(granted)


def scan_licences(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``sentence_ids`` and ``licences`` (both arrays, in order) of every document.

    Null and empty texts have none.  Each document is judged where it lies, so
    nothing is shuffled.
    """
    found = docs.select("doc_id", sentence_ids(F.coalesce("text", F.lit(""))).alias("sentence_ids"))
    return found.select("doc_id", "sentence_ids", F.when(F.size("sentence_ids") > 0, licences(F.col("sentence_ids")))
                        .otherwise(F.array().cast("array<string>")).alias("licences"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence sentences and licences of every stored document, as comma-joined text."""
    found = scan_licences(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.size("sentence_ids").cast("long").alias("n_sentences"),
                        F.array_join("sentence_ids", ",").alias("sentence_ids"),
                        F.array_join("licences", ",").alias("licences"))
