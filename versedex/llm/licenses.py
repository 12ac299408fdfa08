"""Recognising licences by their sentences.

A text is split into sentences, which are normalised to lower-case words.
Sentences known from licences become identifiers, all others are skipped, and
the sequence of identifiers is matched against rules.  A rule is an ordered run
of identifiers, so a licence is found whatever its line breaks and punctuation
are, and a sentence that several licences share does not decide alone.  Texts are
read twice, with sentences running on over line ends and with each line apart,
because a notice may follow a line that lacks its full stop.  For the same reason,
a sentence that runs on over lines may also begin at any of them.  Names that
notices fill in, of holders and of projects, are brought to one wording first.

Defined results: a null, empty or blank text has no licence; a licence found
twice is listed once; repeated rows are judged each; an empty table gives an
empty result.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What the BSD licences share, without the numbers of their conditions.
_BSD = [
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met:",
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following"
    " disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following"
    " disclaimer in the documentation and/or other materials provided with the distribution.",
]
#: Licences and the sentences, in order, by which each is recognised.
RULES: list[tuple[str, list[str]]] = [
    ("Apache-2.0", ["Licensed under the Apache License, Version 2.0."]),
    ("Apache-2.0", [
        'Licensed under the Apache License, Version 2.0 (the "License");'
        " you may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"]),
    ("MIT", ["Released under the MIT License."]),
    ("MIT", ["Licensed under the MIT License."]),
    ("MIT", [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of"
        " the Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
        " conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial"
        " portions of the Software."]),
    ("ISC", [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies."]),
    ("GPL-3.0", ["This work is licensed under the GNU General Public License, version 3."]),
    ("GPL-3.0-or-later", [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your"
        " option) any later version."]),
    ("GPL-2.0-or-later", [
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation; either version 2 of the License, or (at your"
        " option) any later version."]),
    ("CC-BY-NC-4.0", ["Licensed under CC BY-NC 4.0."]),
    ("CC-BY-NC-4.0", [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."]),
    ("CC-BY-4.0", ["Licensed under CC BY 4.0."]),
    ("CC-BY-4.0", ["This work is licensed under a Creative Commons Attribution 4.0 International License."]),
    ("CC-BY-SA-4.0", ["Licensed under CC BY-SA 4.0."]),
    ("CC-BY-SA-4.0", [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."]),
    ("BSD-2-Clause", [
        *_BSD,
        'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED'
        " WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A"
        " PARTICULAR PURPOSE ARE DISCLAIMED."]),
    ("BSD-3-Clause", [
        *_BSD,
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
        " products derived from this software without specific prior written permission."]),
    ("BSD-3-Clause", [
        *_BSD,
        "The name of the author may not be used to endorse or promote products derived from this software without"
        " specific prior written permission."]),
    ("BSD-4-Clause", [
        *_BSD,
        "All advertising materials mentioning features or use of this software must display the following"
        " acknowledgement:"]),
    ("LGPL-2.1-or-later", [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser"
        " General Public License as published by the Free Software Foundation; either version 2.1 of the License, or"
        " (at your option) any later version."]),
    ("LGPL-3.0-or-later", [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser"
        " General Public License as published by the Free Software Foundation, either version 3 of the License, or"
        " (at your option) any later version."]),
    ("AGPL-3.0-or-later", [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero"
        " General Public License as published by the Free Software Foundation, either version 3 of the License, or"
        " (at your option) any later version."]),
    ("MPL-2.0", [
        "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."]),
    ("MPL-2.0", [
        "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."]),
    ("EPL-2.0", [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License"
        " 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"]),
    ("CC0-1.0", [
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring"
        " rights to this software to the public domain worldwide."]),
    ("Unlicense", ["This is free and unencumbered software released into the public domain."]),
]
#: Names that licences go by in statements such as "This project is licensed under the MIT License."
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0 License", "Apache-2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "GPL-2.0": ["GNU General Public License v2.0", "GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License v3.0", "GNU General Public License, version 3", "GPLv3"],
    "LGPL-2.1": ["GNU Lesser General Public License v2.1", "GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License v3.0", "GNU Lesser General Public License, version 3", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License v3.0", "GNU Affero General Public License, version 3", "AGPLv3"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "MPL 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License, version 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International"],
    "Unlicense": ["Unlicense"],
}
#: First lines of the licences' full texts.
TITLES = {
    "Apache-2.0": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "GPL-2.0": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "AGPL-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "MPL-2.0": "Mozilla Public License Version 2.0",
    "EPL-2.0": "Eclipse Public License - v 2.0",
}
#: Short statements, identifier lines in source files, and titles.
STATEMENTS: list[tuple[str, list[str]]] = [
    *((licence, [f"Licensed under the {name}."]) for licence, names in NAMES.items() for name in names),
    *((licence + end, [f"SPDX-License-Identifier: {licence}{end}"]) for licence in NAMES
      for end in (["", "-only", "-or-later"] if "GPL" in licence else [""])),
    *((licence, [title]) for licence, title in TITLES.items()),
]
#: Places where notices name somebody, and the wording that stands for all names.  A name may hold a full stop.
_FILLED_IN = {
    r"(?is)\bneither\W+the\W+names?\W+of\s.{1,300}?\snor\W+the\W+names?\W+of\W+(?:\w+\W+)?contributors\W+may\W+be\W+used"
    r"\W+to\W+endorse\W+or\W+promote\W+products\W+derived\W+from\W+this\W+software\W+without\W+specific\W+prior\W+written"
    r"\W+permission\b":
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
        " products derived from this software without specific prior written permission",
    r"(?is)\bthis\s+software\s+is\s+provided\s+by\s.{1,300}?\s\W{0,3}as\s+is\b":
        "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS",
    r"(?i)\bSPDX-License-Identifier:": "SPDX-License-Identifier",
}
#: What comes before and after the licence's name in a normalised statement.
_STATED = (
    r"^(?:(?:[^ ]+ ){1,6}(?:is|are) )?(?:licensed|released|distributed|published|available|made available) under"
    r" (?:the )?(?:terms of (?:the )?)?(.*?)(?: see (?:the )?licen[sc]e.*)?$")
#: After a full stop, colon or semicolon that white space follows.
_SENTENCE = r"(?<=[.:;!?])\s+(?=\S)"
_BREAK = r"\n[ \t\r]*\n"


def _normal(sentence: Column) -> Column:
    return F.btrim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def _plain(sentence: Column) -> Column:
    """A normalised statement without the name of the work; other sentences stay as they are."""
    return F.when(sentence.contains(" under "), F.regexp_replace(sentence, _STATED, "under $1")).otherwise(sentence)


def _unnamed(text: Column) -> Column:
    for pattern, usual in _FILLED_IN.items():
        text = F.regexp_replace(text, pattern, usual)
    return text


def _sentences(text: Column, between: str) -> Column:
    return F.flatten(F.transform(F.split(text, between), lambda block: F.split(block, _SENTENCE)))


def _from_lines(sentence: Column, most: int) -> Column:
    """A normalised sentence as it reads from each of its last lines on; ``most`` are the words of the longest known."""
    lines = F.array_remove(F.transform(F.split(sentence, "\n"), _normal), "")
    last = F.slice(lines, F.greatest(F.lit(1), F.size(lines) - most + 1), most)
    return F.transform(last, lambda _, at: F.array_join(F.slice(last, at + 1, most), " "))


def _hints(known: list[str]) -> str:
    """A pattern of few, mostly long words, at least one of which is in every known sentence."""
    found: list[str] = []
    left = [set(sentence.split()) for sentence in known]
    while left:
        counts = Counter(word for words in left for word in words)
        found.append(max(counts, key=lambda word: (min(len(word), 7), counts[word], word)))
        left = [words for words in left if found[-1] not in words]
    return "|".join(found)


def recognise(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
              rules: list[tuple[str, list[str]]] = [*RULES, *STATEMENTS]) -> DataFrame:
    """``licences`` of every document in order of name, and its known ``sentences`` as identifiers."""
    spark = docs.sparkSession
    rows = spark.createDataFrame([(i, name, " ".join(lines)) for i, (name, lines) in enumerate(rules)],
                                 "rule int, name string, text string")
    split = {r["rule"]: r["parts"] for r in rows.select(
        "rule", F.transform(_sentences(_unnamed(F.col("text")), _BREAK), lambda part: _plain(_normal(part))).alias("parts")).collect()}
    known = list(dict.fromkeys(part for parts in split.values() for part in parts))
    wanted = [(rules[i][0], "".join(f" {known.index(part) + 1} " for part in parts)) for i, parts in split.items()]
    hints = _hints(known)
    most = max(len(part.split()) for part in known)
    # Short lists by checksum, so that the time for a sentence does not grow with the number of rules.
    lists: list[list[int]] = [[] for _ in range(2 * len(known) + 1)]
    for at, part in enumerate(known):
        lists[zlib.crc32(part.encode()) % len(lists)].append(at)
    numbers = F.from_json(F.lit(json.dumps([[at + 1 for at in some] for some in lists])), "array<array<int>>")
    parts = F.from_json(F.lit(json.dumps([[known[at] for at in some] for some in lists])), "array<array<string>>")

    def identifier(sentence: Column) -> Column:
        short = (F.crc32(sentence) % len(lists)).cast("int")
        return F.get(F.get(numbers, short), (F.array_position(F.get(parts, short), sentence) - 1).cast("int"))

    def identifiers(sentences: Column) -> Column:
        # Only sentences with a word of a known one need a closer look.
        return F.filter(F.transform(
            F.filter(sentences, lambda s: F.lower(s).rlike(hints)),
            lambda s: F.array_max(F.transform(F.transform(_from_lines(s, most), _plain), identifier))), lambda i: i > 0)

    texts = docs.select(F.col(f"`{doc_id}`").alias("doc_id"),
                        _unnamed(F.coalesce(F.col(f"`{text}`"), F.lit(""))).alias("text"))
    found = texts.select(
        "doc_id", identifiers(_sentences(F.col("text"), _BREAK)).alias("_running"),
        identifiers(_sentences(F.col("text"), "\n")).alias("_by_line"))
    sequence = F.concat(F.lit(" "), F.array_join("_running", "  "), F.lit(" | "), F.array_join("_by_line", "  "),
                        F.lit(" "))
    names = F.array_compact(F.array(*(F.when(sequence.contains(run), F.lit(name)) for name, run in wanted)))
    return found.select("doc_id", F.array_sort(F.array_distinct(names)).alias("licences"),
                        F.array_union("_running", "_by_line").alias("sentences"))
