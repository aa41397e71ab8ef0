"""Licence recognition by sentences.

Sentences are normalised and looked up among known licence sentences, also where
line breaks, comment signs or blank lines cut them; what is left of a text is a
short sequence of identifiers.  A rule is an ordered sequence
of identifiers, so a full licence text, its notice and a one-line reference are
told apart by rules, not by searching texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsurge.llm.lookups import constant, let, lookup
from loadsurge.sources.tables import read_table

#: Known sentences by identifier, as licences and their notices word them.
SENTENCES = {
    "apache-reference": "Licensed under the Apache License, Version 2.0.",
    "apache-notice": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "as-is": 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    "mit-reference": "Released under the MIT License.",
    "mit-title": "The MIT License (MIT)",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "gpl3-reference": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "cc-by-nc4": "Licensed under CC BY-NC 4.0.",
    "cc-by4": "Licensed under CC BY 4.0.",
    "cc0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    "reserved": "All rights reserved.",
    "apache-title": "Apache License Version 2.0, January 2004",
    "apache-definition": '"License" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 through 9 of this document.',
    "mit-short-title": "MIT License",
    "gpl3-title": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "gpl3-preamble": "The GNU General Public License is a free, copyleft license for software and other kinds of works.",
    "gpl2-title": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "gpl2-preamble": "The licenses for most software are designed to take away your freedom to share and change it.",
    "gpl2-free": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "gpl2-only": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.",
    "lgpl3-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "lgpl3-terms": "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License, supplemented by the additional permissions listed below.",
    "lgpl3-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "lgpl3-library": "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "lgpl21-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "lgpl21-free": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "agpl3-title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "agpl3-preamble": "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, specifically designed to ensure cooperation with the community in the case of network server software.",
    "agpl3-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "mpl2-title": "Mozilla Public License Version 2.0",
    "mpl2-contributor": "means each individual or legal entity that creates, contributes to the creation of, or owns Covered Software.",
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement:",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-as-is": 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.',
}
#: Licence, kind of mention, and the identifiers that must follow one another.
RULES = (
    ("Apache-2.0", "reference", ("apache-reference",)),
    ("Apache-2.0", "notice", ("apache-notice",)),
    ("Apache-2.0", "full notice", ("apache-notice", "apache-copy", "as-is")),
    ("MIT", "reference", ("mit-reference",)),
    ("MIT", "reference", ("mit-title",)),
    ("MIT", "text", ("mit-grant", "mit-notice")),
    ("GPL-3.0", "reference", ("gpl3-reference",)),
    ("GPL-3.0-or-later", "notice", ("gpl-free",)),
    ("CC-BY-NC-4.0", "reference", ("cc-by-nc4",)),
    ("CC-BY-4.0", "reference", ("cc-by4",)),
    ("CC0-1.0", "notice", ("cc0",)),
    ("all-rights-reserved", "notice", ("reserved",)),
    # a title alone only names its licence
    ("Apache-2.0", "reference", ("apache-title",)),
    ("Apache-2.0", "text", ("apache-title", "apache-definition")),
    ("MIT", "reference", ("mit-short-title",)),
    ("GPL-3.0", "reference", ("gpl3-title",)),
    ("GPL-3.0", "text", ("gpl3-title", "gpl3-preamble")),
    ("GPL-2.0", "reference", ("gpl2-title",)),
    ("GPL-2.0", "text", ("gpl2-title", "gpl2-preamble")),
    ("GPL-2.0-or-later", "notice", ("gpl2-free",)),
    ("GPL-2.0-only", "notice", ("gpl2-only",)),
    ("LGPL-3.0", "reference", ("lgpl3-title",)),
    ("LGPL-3.0", "text", ("lgpl3-title", "lgpl3-terms")),
    ("LGPL-3.0-or-later", "notice", ("lgpl3-free",)),
    ("LGPL-3.0-or-later", "notice", ("lgpl3-library",)),
    ("LGPL-2.1", "reference", ("lgpl21-title",)),
    ("LGPL-2.1", "text", ("lgpl21-title", "gpl2-preamble")),
    ("LGPL-2.1-or-later", "notice", ("lgpl21-free",)),
    ("AGPL-3.0", "reference", ("agpl3-title",)),
    ("AGPL-3.0", "text", ("agpl3-title", "agpl3-preamble")),
    ("AGPL-3.0-or-later", "notice", ("agpl3-free",)),
    ("MPL-2.0", "reference", ("mpl2-title",)),
    ("MPL-2.0", "text", ("mpl2-title", "mpl2-contributor")),
    ("MPL-2.0", "notice", ("mpl2-notice",)),
    ("ISC", "text", ("isc-grant",)),
    ("BSD-2-Clause", "text", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-as-is")),
    ("BSD-3-Clause", "text", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names", "bsd-as-is")),
    ("BSD-4-Clause", "text", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names", "bsd-as-is")),
)
_ENDS = r"\n|(?<=[.!?:])[ \t\r]+"


def normalised(sentence: Column) -> Column:
    """Lower-case words and numbers with one space between them."""
    return F.btrim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))


def plain(sentence: str) -> str:
    """The same for a sentence of the list."""
    return " ".join("".join(c if c.isascii() and c.isalnum() else " " for c in sentence.lower()).split())


def find(df: DataFrame, text: str = "text") -> DataFrame:
    """One row for each row of ``df`` and rule that its text satisfies.

    Adds ``licence``, ``mention`` and ``sentence``, the number (from 0) of the
    sentence or line where the rule first applies; the text is dropped.  Other sentences
    may stand between those of a rule.  Null, empty and unlicensed texts give no
    rows; repeated rows of ``df`` give repeated rows.
    """
    numbers = {name: i for i, name in enumerate(SENTENCES)}
    listed = [{"words": plain(s), "number": numbers[name]} for name, s in SENTENCES.items()]
    starts: dict[str, list[dict]] = {}
    for sentence in listed:
        starts.setdefault(" ".join(sentence["words"].split()[:2]), []).append(sentence)
    known = lookup([{"start": a, "sentences": b} for a, b in starts.items()], "start", "struct<start:string,sentences:array<struct<words:string,number:int>>>")
    longest = max(len(sentence["words"].split()) for sentence in listed)
    rules = constant(
        [{"licence": a, "mention": b, "code": "".join(f" {numbers[n]};" for n in names)} for a, b, names in RULES],
        "array<struct<licence:string,mention:string,code:string>>")

    def identified(sentences: Column) -> Column:
        """(sentence number, identifier) of the known sentences, in order."""
        numbered = F.transform(sentences, lambda s, i: F.struct(i.alias("at"), normalised(s).alias("words")))
        return let(F.filter(numbered, lambda p: p["words"] != ""), lambda pieces: F.filter(
            F.transform(pieces, lambda p, i: F.struct(p["at"].alias("at"), beginning(pieces["words"], i).alias("number"))),
            lambda h: h["number"].isNotNull()))

    def beginning(pieces: Column, i: Column) -> Column:
        """The longest known sentence that consists of whole pieces from number ``i`` on."""
        start = F.substring_index(F.concat_ws(" ", F.slice(pieces, i + 1, 2)), " ", 2)
        return let(F.get(known(start), F.lit(0))["sentences"], lambda found: F.when(found.isNotNull(), let(
            worded(F.concat_ws("|", F.slice(pieces, i + 1, longest))),
            lambda rest: F.array_max(F.transform(
                F.filter(found, lambda s: F.startswith(F.translate(rest, "|", " "), s["words"])
                         & F.substr(rest, F.length(s["words"]) + 1, F.lit(1)).isin("", "|")),
                lambda s: F.struct(F.length(s["words"]), s["number"].alias("number"))))["number"])))

    def worded(rest: Column) -> Column:
        """Addresses and names of holders as the list words them."""
        rest = F.regexp_replace(rest, r"\bhttps\b", "http")
        return F.regexp_replace(rest, r"^(neither[ |]the[ |]name[ |]of[ |]).{1,200}?([ |]nor[ |]the[ |]names[ |]of[ |]its[ |])", "$1the copyright holder$2")

    def matched(hits: Column) -> Column:
        code = F.concat_ws("", F.transform(hits, lambda h: F.format_string(" %d;", h["number"])))
        return let(code, lambda code: F.transform(
            F.filter(rules, lambda r: F.contains(code, r["code"])),
            lambda r: F.struct(
                r["licence"].alias("licence"), r["mention"].alias("mention"),
                F.get(hits, F.length(F.regexp_replace(F.left(code, F.position(r["code"], code) - 1), "[^;]", "")))["at"].alias("sentence"))))

    found = let(identified(F.split(F.col(text), _ENDS)), lambda hits: F.when(F.size(hits) > 0, matched(hits)))
    kept = [c for c in df.columns if c not in (text, "licence", "mention", "sentence")]
    return df.select(*kept, F.inline(found))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names or quotes, one row per document and rule."""
    return find(read_table(spark, data_dir, "documents").select("doc_id", "text"))
