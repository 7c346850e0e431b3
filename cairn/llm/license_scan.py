"""Finds the licences that documents state.

Texts are split into sentences, each reduced to lower-case words. A sentence of
a known licence has an identifier; a licence is recognised where its
identifiers follow each other in the order of its rule. Everything runs as
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_VERSIONS = {"apache": ("1.0", "1.1", "2.0"), "gpl": ("1", "2", "3"), "lgpl": ("2", "2.1", "3"), "agpl": ("1", "3"),
             "cc": ("1.0", "2.0", "2.5", "3.0", "4.0"), "mpl": ("1.0", "1.1", "2.0")}

#: Names by which notices such as "This work is licensed under ..." call a licence; {v} stands for a version.
_NAMES = {
    "apache": ("Apache License, Version {v}", "Apache License {v}", "Apache {v} License"),
    "gpl": ("GNU General Public License, version {v}", "GNU General Public License v{v}", "GNU GPL v{v}", "GPL v{v}", "GPLv{v}"),
    "lgpl": ("GNU Lesser General Public License, version {v}", "GNU Lesser General Public License v{v}", "GNU LGPL v{v}", "LGPLv{v}"),
    "agpl": ("GNU Affero General Public License, version {v}", "GNU Affero General Public License v{v}", "GNU AGPL v{v}", "AGPLv{v}"),
    "mpl": ("Mozilla Public License, version {v}", "Mozilla Public License {v}", "MPL {v}"),
}
#: Creative Commons licences: the short name and the one in words.
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
       "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
       "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
#: How a notice begins and goes on after the name, both in normalised words.
_NOTICE = (r"^(?:(?:this|the|these|all|our|it)(?: (?!not |never )\S+){0,8}? )?(?:(?:is|are) )?(?:dual )?"
           r"(?:licen[sc]ed|released|distributed|available|published|licen[sc]es this file to you) under "
           r"(?:the terms of )?(?:the |an? )?")
_AFTER_NAME = r" (?:see|please see|as found in|which can be found in) .*$"
#: Dates in the headings of licence texts.
_HEADINGS = ("Apache License Version 2.0, January 2004", "GNU General Public License Version 1, February 1989",
             "GNU General Public License Version 2, June 1991", "GNU General Public License Version 3, 29 June 2007",
             "GNU Lesser General Public License Version 2.1, February 1999",
             "GNU Lesser General Public License Version 3, 29 June 2007",
             "GNU Affero General Public License Version 3, 19 November 2007", "Mozilla Public License Version 2.0")

#: Sentences of full licence texts, by identifier.
_TEXTS = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
                 "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
                 "subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial "
                  "portions of the Software",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and "
                  "the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
                  "the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                   "promote products derived from this software without specific prior written permission",
    "bsd-advert": "All advertising materials mentioning features or use of this software must display the following "
                  "acknowledgement",
    "mpl-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v",
    "mpl-2-copy": "If a copy of the MPL was not distributed with this file, You can obtain one at "
                  "https://mozilla.org/MPL/2.0/",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                 "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
                 "copies",
    "apache-obey": "you may not use this file except in compliance with the License",
    "rights-reserved": "All rights reserved",
    "unlicense": "This is free and unencumbered software released into the public domain",
}

#: Licences of full texts: their sentences, in this order, others may stand between.
_ORDERED = (("MIT", ("mit-grant", "mit-notice")), ("ISC", ("isc-grant",)), ("Unlicense", ("unlicense",)),
            ("MPL-2.0", ("mpl-terms", "mpl-2-copy")))
#: The BSD licences by their clauses. Only the longest that matches counts.
_BSD = (("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advert", "bsd-endorse")),
        ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
        ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")))

#: The GNU licences as their file headers name them.
_GNU = {"GPL": ("GNU General Public License",), "AGPL": ("GNU Affero General Public License",),
        "LGPL": ("GNU Lesser General Public License", "GNU Library General Public License")}


def _gnu_headers() -> tuple[dict[str, str], list[tuple[str, tuple[str, str]]]]:
    """Sentences of the GNU file headers by text, and the pairs that name a licence where one directly follows the other.

    A header says "free software: you can ... Foundation, either version 3 ..."
    or "free software; you can ... Foundation; either version 2 ...", so the
    version stands in the sentence of the terms or in one of its own.
    """
    known = {f"This {what} is free software": "free-software" for what in ("program", "library", "file", "software")}
    pairs = []
    for kind, titles in _GNU.items():
        for v in _VERSIONS[kind.lower()]:
            endings = {f"either version {v} of the License, or (at your option) any later version": "-or-later",
                       f"version {v} of the License": ""}
            for ending, later in endings.items():
                part = f"version-{v}{later}"
                known[ending] = part
                pairs.append((f"{kind}-{v}{later}", (f"{kind.lower()}-terms", part)))
            for title in titles:
                terms = "you can redistribute it and/or modify it under the terms of "
                by = "as published by the Free Software Foundation"
                known[f"{terms} the {title} {by}"] = f"{kind.lower()}-terms"
                known |= {f"{terms} the {title} {by}, {end}": f"notice:{kind}-{v}{later}" for end, later in endings.items()}
                known |= {f"{terms} {name} {by}": f"notice:{kind}-{v}"
                          for name in (f"the {title} version {v}", f"version {v} of the {title}")}
    return known, pairs


def normalised(sentence: str) -> str:
    """What ``_normal`` makes of a sentence, for the table of known ones."""
    return " ".join("".join(c if c.isalnum() else " " for c in sentence.lower()).split())


def known_sentences() -> dict[str, str]:
    """Normalised sentence to identifier."""
    known = {normalised(s): name for name, s in _TEXTS.items()}
    names = {"MIT License": "MIT", "MIT": "MIT", "BSD License": "BSD", "ISC License": "ISC", "Unlicense": "Unlicense"}
    names |= {f"BSD {n}-Clause License": f"BSD-{n}-Clause" for n in (2, 3, 4)}
    names |= {f"{n}-Clause BSD License": f"BSD-{n}-Clause" for n in (2, 3, 4)}
    for kind, patterns in _NAMES.items():
        names |= {pattern.format(v=v): f"{kind.upper()}-{v}" for pattern in patterns for v in _VERSIONS[kind]}
    for short, long in _CC.items():
        for v in _VERSIONS["cc"]:
            region = {"4.0": "International", "3.0": "Unported"}.get(v, "Generic")
            titles = (f"CC {short} {v}", f"Creative Commons {long} {v}", f"Creative Commons {long} {v} {region}")
            names |= {title: f"CC-{short}-{v}" for title in titles} | {f"{title} License": f"CC-{short}-{v}" for title in titles}
    # File headers go on with a short name for the licence.
    names |= {f'{name} (the "License")': code for name, code in names.items() if code.startswith("APACHE")}
    known |= {f"under {normalised(name)}": f"notice:{code}" for name, code in names.items()}
    for heading in _HEADINGS:
        code = next(c for n, c in names.items() if normalised(heading).startswith(normalised(n)))
        known |= {normalised(heading + end): f"notice:{code}" for end in ("", " http://www.apache.org/licenses/")}
    known |= {f"spdx license identifier {normalised(name)}": f"notice:{code}" for name, code in _spdx().items()}
    known |= {normalised(s): name for s, name in _gnu_headers()[0].items()}
    return known


def _spdx() -> dict[str, str]:
    """Identifiers in SPDX lines, and the names used here."""
    found = {name: name for name in ("MIT", "ISC", "Unlicense", "BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause")}
    found |= {f"{kind}-{v}": f"{kind.upper()}-{v}" for kind in ("Apache", "MPL") for v in _VERSIONS[kind.lower()]}
    found |= {f"CC-{c}-{v}": f"CC-{c}-{v}" for c in _CC for v in _VERSIONS["cc"]}
    for kind in _GNU:
        for v in _VERSIONS[kind.lower()]:
            full = v if "." in v else f"{v}.0"
            found |= {f"{kind}-{full}{end}": f"{kind}-{v}" for end in ("", "-only")} | {f"{kind}-{full}-or-later": f"{kind}-{v}-or-later"}
    return found


def _normal(sentence: Column) -> Column:
    """Lower-case words. Notices are reduced to "under" and the licence's name, and BSD texts get one name for the holder."""
    words = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))
    words = F.regexp_replace(words, r"^.*\bnor the names of (?:its|their|any) contributors",
                             "neither the name of the copyright holder nor the names of its contributors")
    words = F.regexp_replace(F.regexp_replace(words, " licence", " license"), "(^if a copy of the mpl .*) http ", "$1 https ")
    notice = words.rlike(_NOTICE)
    return F.when(notice, F.regexp_replace(F.regexp_replace(words, _NOTICE, "under "), _AFTER_NAME, "")).otherwise(words)


_STOP, _EMPTY_LINE = r"(?<=[.;:!?])(?<!SPDX-License-Identifier:)\s+", r"\r?\n[^\p{L}\p{N}\r\n]*\r?\n"


def _identifiers(value: Column, known: dict[str, str]) -> Column:
    """Identifiers of the known sentences of a text, in order. Only those that name a licence are normalised.

    A sentence of several lines is looked up as a whole and line by line.
    """
    table = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])

    def look_up(sentences: Column) -> Column:
        return F.transform(sentences, lambda s: table[_normal(s)])

    near = F.filter(F.split(value, f"{_STOP}|{_EMPTY_LINE}"), lambda s: s.rlike(
        r"(?i)licen[sc]e|permission|redistribut|copyright|free software|public domain|rights reserved|acknowledge?ment|\bMPL\b|under\s+(?:an?\s+)?(?:cc|creative|mit|bsd|isc|a?l?gpl|gnu|apache)|under\s+the"))
    found = F.transform(near, lambda s: F.concat(look_up(F.array(s)), F.when(
        s.rlike(r"[\r\n]"), look_up(F.split(s, r"[\r\n]+"))).otherwise(F.array().cast("array<string>"))))
    return F.array_compact(F.flatten(found))


def scan(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, sentences (identifiers in order) and licenses (sorted names).

    Sentences end at a stop followed by white space, or at an empty line. Lines
    count both as sentences of their own and as wrapped text. A null text, or one without a
    known sentence, has two empty lists; repeated rows are scanned each; other
    columns are ignored.
    """
    known = known_sentences()
    value = F.coalesce("text", F.lit(""))
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _identifiers(value, known).alias("sentences"))
    sequence = F.concat(F.lit(" "), F.array_join("sentences", "  "), F.lit(" "))
    full = [F.when(sequence.rlike(".*".join(f" {i} " for i in order)), F.lit(name)) for name, order in _ORDERED]
    full.append(F.coalesce(*[F.when(sequence.rlike(".*".join(f" {i} " for i in order)), F.lit(name)) for name, order in _BSD]))
    full += [F.when(sequence.contains("".join(f" {i} " for i in pair)), F.lit(name)) for name, pair in _gnu_headers()[1]]
    notices = F.transform(F.filter("sentences", lambda i: i.startswith("notice:")), lambda i: F.substring(i, 8, 99))
    found = found.select("doc_id", "sentences", F.array_sort(F.array_distinct(F.concat(
        notices, F.array_compact(F.array(*full))))).alias("licenses"))
    # Many licence texts start with a reservation of rights, which says something only where no licence follows.
    reserved = (F.size("licenses") == 0) & F.array_contains("sentences", "rights-reserved")
    return found.withColumn("licenses", F.when(reserved, F.array(F.lit("All-rights-reserved"))).otherwise(F.col("licenses")))
