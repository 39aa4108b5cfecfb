"""Licence recognition by sentences.

Texts are normalised and searched for known licence sentences, whose identifiers
are kept in order; what a document holds is then read from that sequence by
ordered rules. A rule with more sentences comes before the rules that match a
part of it, and the sentences it matched are used up.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.llm.tables import corpus_table

# Notices: how they begin, and the names of the licences that follow.
OPENINGS = ("licensed under", "released under", "distributed under", "available under", "spdx license identifier")
GNU = {"GPL": "general", "LGPL": "lesser general", "AGPL": "affero general"}
LATER = ("or later", "or any later version", "or at your option any later version")
LICENSE_NAMES = {
    "MIT": ["mit license", "mit"],
    "BSD-2-Clause": ["bsd 2 clause license", "bsd 2 clause"],
    "BSD-3-Clause": ["bsd 3 clause license", "bsd 3 clause"],
    "Apache-2.0": ["apache license version 2 0", "apache license 2 0", "apache 2 0 license", "apache 2 0"],
    "MPL-2.0": ["mozilla public license version 2 0", "mozilla public license v 2 0", "mozilla public license 2 0", "mpl 2 0"],
    "ISC": ["isc license", "isc"],
    "Unlicense": ["unlicense"],
} | {f"CC-{kind.upper()}-{version}": [f"{name} {version.replace('.', ' ')}{end}"
                                       for name in (f"cc {kind.replace('-', ' ')}", f"creative commons {words}")
                                       for end in ("", " license", " international license")]
     for kind, words in {"by": "attribution", "by-sa": "attribution sharealike", "by-nd": "attribution noderivatives",
                         "by-nc": "attribution noncommercial", "by-nc-sa": "attribution noncommercial sharealike",
                         "by-nc-nd": "attribution noncommercial noderivatives"}.items()
     for version in ("2.0", "3.0", "4.0")}
for short, version in (("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0")):
    number = version.replace(".", " ")
    names = [f"{short.lower()} {number}", f"gnu {short.lower()} version {number}", f"gnu {GNU[short]} public license version {number}"]
    names += [n.removesuffix(" 0") for n in names[1:] if n.endswith(" 0")]
    LICENSE_NAMES[f"{short}-{version}"] = [*names, f"{short.lower()} {number} only"]
    LICENSE_NAMES[f"{short}-{version}-or-later"] = [f"{n} {later}" for n in names for later in LATER]

# Sentences of licence texts, normalised. A star stands for a name of up to twelve
# words.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "as-is": "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-names": "neither the name of * may be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-author": "the name of * may not be used to endorse or promote products derived from this software without specific prior written permission",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "apache-asf": "the asf licenses this file to you under the apache license version 2 0 the license",
    "apache-file": "you may not use this file except in compliance with the license",
    "mpl-file": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "public-domain": "this is free and unencumbered software released into the public domain",
    "all-rights": "all rights reserved",
}
# The notice of the GNU licences differs in the licence and its version.
for name in [n for n in LICENSE_NAMES if n.endswith("-or-later")]:
    short, version, *_ = name.split("-")
    number = version.removesuffix(".0").replace(".", " ")
    free = f"free software you can redistribute it and or modify it under the terms of the gnu {GNU[short]} public license"
    SENTENCES[f"{name}-file"] = (f"{free} as published by the free software foundation either version {number} of the license "
                                 "or at your option any later version")
    SENTENCES[f"{short}-{version}-file"] = f"{free} version {number} as published by the free software foundation"

# In order: the sentences that must follow each other, and the licence they make.
RULES = [
    (("mit-grant", "mit-notice", "as-is"), "MIT"),
    (("mit-grant", "mit-notice"), "MIT"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-author"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("isc-grant",), "ISC"),
    (("Apache-2.0", "apache-file"), "Apache-2.0"),
    (("apache-asf", "apache-file"), "Apache-2.0"),
    (("apache-asf",), "Apache-2.0"),
    (("mpl-file",), "MPL-2.0"),
    *(((f"{name}-file",), name) for name in LICENSE_NAMES if f"{name}-file" in SENTENCES),
    (("public-domain",), "Unlicense"),
    *(((name,), name) for name in LICENSE_NAMES),
    (("all-rights",), "all-rights-reserved"),
]

# Every known sentence holds one of these; texts without any aren't searched.
CUE = r"(?i)licen|permi|redistribut|copyright|warrant|rights\W+reserved|free\W+software|public\W+domain|neither\W+the\W+name|(released|distributed|available)\W+under"


def any_of(texts: Iterable[str]) -> str:
    """Finds the texts, the longest first. Lines and clauses may end between their
    words, but not inside a version number."""
    longest_first = (re.sub(r"(?<!\d) | (?!\d)", r"[ \\n]", t) for t in sorted(texts, key=len, reverse=True))
    return "(?:" + "|".join(longest_first).replace("*", r"(?:\S+[ \n]){0,11}?\S+") + ")"


NAME = any_of(name for names in LICENSE_NAMES.values() for name in names) + r"(?![ \n](?:style|like|compatible|\d)|\w)"


def sentence_pattern() -> str:
    """Finds the known sentences in a text from ``normalised``, and notices with one
    or more licence names, also inside other sentences."""
    terms = r"(?:[ \n]the[ \n]terms[ \n]of)?(?:[ \n]either(?:[ \n]of)?)?"
    the = r"[ \n](?:the[ \n])?"
    return rf"\b(?:{any_of(OPENINGS)}{terms}{the}{NAME}(?:[ \n](?:or|and){the}{NAME})*|{any_of(SENTENCES.values())}\b)"


def normalised(text: Column) -> Column:
    """Lower-case words of letters and digits. Between two words is a line break
    if a line ends there, or a full stop, colon, semicolon or the like stands
    before white space; otherwise a blank."""
    ends = F.regexp_replace(F.concat(F.lit("\n"), F.lower(text), F.lit("\n")), r"[.!?:;](?=\s)|\r", "\n")
    return F.regexp_replace(F.regexp_replace(ends, r"[^\p{L}\p{N}\n]+", " "), r" ?\n[ \n]*", "\n")


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known licence sentences of a text, in its order,
    whether or not they are wrapped over lines."""
    def mapping(pairs: dict[str, str]) -> Column:
        return F.from_json(F.lit(json.dumps(pairs)), "map<string,string>")

    # A sentence with a name in it is known by its beginning.
    exact = mapping({text: key for key, text in SENTENCES.items() if "*" not in text})
    names = mapping({name: key for key, names in LICENSE_NAMES.items() for name in names})

    def ids_of(found: Column) -> Column:
        sentence = F.translate(found, "\n", " ")
        known = F.element_at(exact, sentence)
        for key, known_text in SENTENCES.items():
            if "*" in known_text:
                known = F.when(sentence.startswith(known_text.split("*")[0]), F.lit(key)).otherwise(known)
        named = F.transform(F.regexp_extract_all(sentence, F.lit(NAME), F.lit(0)), lambda n: F.element_at(names, n))
        return F.when(known.isNotNull(), F.array(known)).otherwise(named)

    ids = F.flatten(F.transform(F.regexp_extract_all(normalised(text), F.lit(sentence_pattern()), F.lit(0)), ids_of))
    return F.when(text.rlike(CUE), ids).otherwise(F.array().cast("array<string>"))


def licenses_of(ids: Column) -> Column:
    """Licences in the order of their sentences; identifiers that no rule uses
    stay as ``sentence:<id>``."""
    left = F.concat(F.lit("|"), F.array_join(F.transform(ids, lambda i: F.concat(F.lit("<"), i, F.lit(">"))), "|"), F.lit("|"))
    for sequence, name in RULES:
        left = F.replace(left, F.lit("|" + "|".join(f"<{s}>" for s in sequence) + "|"), F.lit(f"|{name}|"))
        # Neighbours share a bar, so the second of two equal ones needs another look.
        left = F.replace(left, F.lit("|" + "|".join(f"<{s}>" for s in sequence) + "|"), F.lit(f"|{name}|"))
    rest = F.transform(F.array_remove(F.split(left, r"\|"), ""), lambda x: F.regexp_replace(x, "^<(.*)>$", "sentence:$1"))
    return F.when(F.size(ids) > 0, rest).otherwise(F.array().cast("array<string>"))


def scan_licenses(documents: DataFrame) -> DataFrame:
    """(doc_id, sentence_ids, licenses) of every document row; both are empty
    for texts that are NULL or name no known licence. Rows are read one by one,
    without a shuffle."""
    ids = F.coalesce(sentence_ids(F.col("text")), F.array().cast("array<string>"))
    return (documents.select("doc_id", ids.alias("sentence_ids"))
            .select("doc_id", "sentence_ids", licenses_of(F.col("sentence_ids")).alias("licenses")))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences named in every document."""
    return scan_licenses(corpus_table(spark, source_dir, "documents"))
