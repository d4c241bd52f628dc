"""Licence scan by sentence rules.

A text is cut into sentences, each is normalised and looked up among known
licence sentences, and the identifiers found, in order, are matched against
rules: a licence is present where all sentences of one of its rules occur in
the rule's order. Texts are read twice, once with line breaks ending sentences
(notices on a line of their own) and once with wrapped lines joined (full
licence texts). Only built-in SQL functions run, on whole texts.

Notices say the same in many ways: "This file is released under the ... License",
an SPDX line, the header of a GNU licence, the dated title of a full text. They are
first turned into "licensed under NAME", and the name is looked up.

NULL and empty texts have no sentences and no licences. Rows are judged one by
one, so repeated rows get equal results.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known sentences in normalised form (lower case, words and digits only) and their identifiers.
SENTENCES = {
    "released under the mit license": "mit-notice",
    "licensed under the mit license": "mit-notice",
    "this project is licensed under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation "
    "files the software to deal in the software without restriction including without limitation the rights to use copy modify "
    "merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is "
    "furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the "
    "software": "mit-condition",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties "
    "of merchantability fitness for a particular purpose and noninfringement": "mit-warranty",
    "licensed under the apache license version 2 0": "apache-notice",
    "licensed under the apache license version 2 0 the license": "apache-notice",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the "
    "license": "apache-notice",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is "
    "basis without warranties or conditions of any kind either express or implied": "apache-warranty",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following "
    "conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following "
    "disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
    "disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
    "from this software without specific prior written permission": "bsd-endorsement",
    "this work is licensed under the gnu general public license version 2": "gpl2-notice",
    "this work is licensed under the gnu general public license version 3": "gpl3-notice",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as "
    "published by the free software foundation either version 2 of the license or at your option any later version": "gpl2-grant",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as "
    "published by the free software foundation either version 3 of the license or at your option any later version": "gpl3-grant",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-notice",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided "
    "that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "this is free and unencumbered software released into the public domain": "unlicense-notice",
    "licensed under cc by 4 0": "cc-by-notice",
    "licensed under cc by sa 4 0": "cc-by-sa-notice",
    "licensed under cc by nc 4 0": "cc-by-nc-notice",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by-notice",
    "this work is licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa-notice",
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc-notice",
}

#: Licences and the sentences, in order, that establish each.
RULES = [
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-grant", "mit-condition", "mit-warranty")),
    ("Apache-2.0", ("apache-notice",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("GPL-2.0", ("gpl2-notice",)),
    ("GPL-2.0-or-later", ("gpl2-grant",)),
    ("GPL-3.0", ("gpl3-notice",)),
    ("GPL-3.0-or-later", ("gpl3-grant",)),
    ("MPL-2.0", ("mpl-notice",)),
    ("ISC", ("isc-grant",)),
    ("CC-BY-4.0", ("cc-by-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-notice",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-notice",)),
]
#: Licences by the names that notices use, without words like "the", "license" and "version"; SPDX names are added to them.
NAMES = {
    "0BSD": ["bsd zero clause"],
    "AFL-3.0": ["academic free 3 0"],
    "Apache-1.1": ["apache software 1 1"],
    "Apache-2.0": ["apache software 2 0", "apache2"],
    "Artistic-2.0": ["artistic 2 0"],
    "BSD-2-Clause": ["simplified bsd", "freebsd", "bsd 2 clause simplified"],
    "BSD-3-Clause": ["new bsd", "modified bsd", "revised bsd", "bsd 3 clause new or revised"],
    "BSL-1.0": ["boost software 1 0"],
    "CC0-1.0": ["creative commons zero 1 0 universal", "cc0 1 0 universal"],
    "CDDL-1.0": ["common development and distribution 1 0"],
    "CPL-1.0": ["common public 1 0"],
    "ECL-2.0": ["educational community 2 0"],
    "EPL-1.0": ["eclipse public 1 0"],
    "EPL-2.0": ["eclipse public 2 0"],
    "EUPL-1.2": ["european union public 1 2"],
    "ISC": [],
    "MIT": ["expat"],
    "MPL-1.1": ["mozilla public 1 1"],
    "MPL-2.0": ["mozilla public 2 0"],
    "MS-PL": ["microsoft public"],
    "MS-RL": ["microsoft reciprocal"],
    "NCSA": ["university of illinois ncsa open source"],
    "OFL-1.1": ["sil open font 1 1"],
    "OSL-3.0": ["open software 3 0"],
    "PostgreSQL": [],
    "Unlicense": [],
    "WTFPL": [],
    "Zlib": [],
}
for _short, _long, _versions in (
    ("GPL", "gnu general public", ("1.0", "2.0", "3.0")), ("LGPL", "gnu lesser general public", ("2.1", "3.0")),
    ("AGPL", "gnu affero general public", ("3.0",)),
):
    for _version in _versions:
        for _later, _words in (("", ("", " only")), ("-or-later", (" or later",))):
            _numbers = {_version.replace(".", " "), _version.removesuffix(".0").replace(".", " ")}
            NAMES[f"{_short}-{_version}{_later}"] = sorted(
                f"{name}{n}{w}" for name in (f"{_long} ", f"{_long.removeprefix('gnu ')} ", f"gnu {_short.lower()} ", f"{_short.lower()} ", f"{_short.lower()}v")
                for n in _numbers for w in _words
            )
for _short, _long in (
    ("BY", "attribution"), ("BY-SA", "attribution sharealike"), ("BY-NC", "attribution noncommercial"), ("BY-ND", "attribution noderivatives"),
    ("BY-NC-SA", "attribution noncommercial sharealike"), ("BY-NC-ND", "attribution noncommercial noderivatives"),
):
    for _version in ("3.0", "4.0"):
        NAMES[f"CC-{_short}-{_version}"] = [f"creative commons {_long} {_version.replace('.', ' ')}"]

#: How normalised notices become "licensed under NAME", one pattern after the other.
NOTICE_FORMS = [
    # The header of the GNU licences, with or without later versions.
    (r"^.{1,80}? (?:is|are) free software (?:and )?you can redistribute (?:it|them) and or modify (?:it|them) under the terms of the "
     r"(gnu (?:\w+ )?general public license)(?: version ([0-9 ]+?))? as published by the free software foundation"
     r"(?: (?:either )?version ([0-9 ]+?) of the license)?(?= or at|$)", "licensed under $1 $2$3"),
    (r"(?<=^licensed under .{1,80}) or at your option any later version$", " or later"),
    (r"^spdx license identifier ", "licensed under "),
    (r"^(?:(?:this|the|all|our) (?:\w+ ){1,4}(?:is|are) |\w+ is )?(?:also |now |dual )?(?:licensed|released|distributed|published|made available|available|covered|provided) "
     r"(?:under|by) (?:the terms (?:and conditions )?of )?", "licensed under "),
    # The title of a full text: name, version and date.
    (r"^((?:gnu|apache|boost) .{1,60}?version [0-9 ]+?) (?:\d\d )?(?:january|february|march|april|may|june|july|august|september|october|november|december)"
     r"(?: \d+(?:st|nd|rd|th))? \d{4}(?: http .*)?$", "licensed under $1"),
]
FILLERS = r"\b(?:the|a|an|license|licence|licenses|version|international|unported|terms|of(?! illinois))\b|\bv(?=\s?\d)"
#: A rule that contains another one rules the other out.
REPLACED = {"BSD-2-Clause": "BSD-3-Clause"}
#: Every known sentence holds one of these, so texts without them need no cutting.
TRIGGERS = "(?i)licen[sc]e|permission|redistribution|warrant|copyright|public domain|gpl"
#: Marks that end a sentence, but for those inside the GPL's and the MPL's notices ("free software; you can", "v. 2.0").
SENTENCE_END = (
    r"(?i)(?!(?<=free software)[;:,]\s+you can|(?<=software foundation)[;,]\s+(?:either )?version|(?<=license-identifier):|(?<=\bv)\.\s+\d)[.!?:;](?=\s|$)"
)


def _sentences(text: Column) -> Column:
    """Normalised sentences of a text whose sentence ends are line breaks."""
    # A dot inside a version number does not end a sentence.
    ended = F.regexp_replace(text, SENTENCE_END, "\n")
    plain = F.regexp_replace(F.lower(ended), r"[^\p{L}\p{N}\n]+", " ")
    return F.transform(F.split(plain, "\n"), lambda sentence: F.trim(sentence))


def _named(sentence: Column) -> Column:
    """The identifier of a notice that names its licence, or NULL."""
    for pattern, form in NOTICE_FORMS:
        sentence = F.regexp_replace(sentence, pattern, form)
    name = F.regexp_replace(F.regexp_extract(sentence, "^licensed under (.*)$", 1), FILLERS, " ")
    spdx = {re.sub("[^a-z0-9]+", " ", key.lower()): key for key in NAMES}
    names = spdx | {name: key for key, others in NAMES.items() for name in others}
    known = F.create_map(*[F.lit(x) for name, key in names.items() for x in (name, f"{key.lower()}-notice")])
    return F.when(sentence.startswith("licensed under "), F.try_element_at(known, F.trim(F.regexp_replace(name, " +", " "))))


def sentence_ids(text: Column, *, joined: bool) -> Column:
    """Identifiers of the known sentences in a text, in order; ``joined`` reads wrapped lines as one."""
    known = F.create_map(*[F.lit(x) for pair in SENTENCES.items() for x in pair])
    if joined:
        bare = F.regexp_replace(text, r"\r?\n[ \t]*(?:[*#;]+|//+|--+)?[ \t]*(?=\S)", " ")
        bare = F.regexp_replace(bare, r"\n\s*\n", "\n")
    else:
        bare = text
    # Licences that an SPDX line joins are notices of their own.
    bare = F.regexp_replace(bare, r"(?<=License-Identifier:[^\n]{1,100})\s(?:OR|AND)\s", "\nlicensed under ")
    return F.filter(
        F.transform(_sentences(bare), lambda s: F.coalesce(F.try_element_at(known, s), _named(s))), lambda found: found.isNotNull()
    )


def _licences(sequences: list[Column]) -> Column:
    """Licences with a rule whose sentences occur in order in one of the sequences."""
    marked = [F.concat(F.lit("<"), F.array_join(s, "><"), F.lit(">")) for s in sequences]
    hits = []
    for name, ids in RULES:
        pattern = "%" + "%".join(f"<{i}>" for i in ids) + "%"
        hits.append(F.when(reduce(Column.__or__, (m.like(pattern) for m in marked)), F.lit(name)))
    notices = F.create_map(*[F.lit(x) for key in NAMES for x in (f"{key.lower()}-notice", key)])
    named = F.array_compact(F.transform(F.concat(*sequences), lambda i: F.try_element_at(notices, i)))
    found = F.array_distinct(F.concat(F.array_compact(F.array(*hits)), named))
    for lesser, fuller in REPLACED.items():
        found = F.when(F.array_contains(found, fuller), F.array_remove(found, lesser)).otherwise(found)
    return F.array_sort(found)


def scan_licences(docs: DataFrame) -> DataFrame:
    """Per document the known licence sentences found, in order, and the licences they establish."""
    text = F.col("text").cast("string")
    relevant = F.coalesce(text.rlike(TRIGGERS), F.lit(False))
    nothing = F.array().cast("array<string>")
    found = docs.select(
        "doc_id",
        F.when(relevant, sentence_ids(text, joined=False)).otherwise(nothing).alias("by_line"),
        F.when(relevant, sentence_ids(text, joined=True)).otherwise(nothing).alias("by_paragraph"),
    )
    longer = F.when(F.size("by_paragraph") > F.size("by_line"), F.col("by_paragraph")).otherwise(F.col("by_line"))
    return found.select(
        "doc_id", longer.alias("sentence_ids"), _licences([F.col("by_line"), F.col("by_paragraph")]).alias("licences")
    )
