"""Finding licences in texts by their sentences.

The standard texts and notices are cut into sentences and normalised in the same way as the texts searched.  The
known sentences found in a text, in order, are then matched against the rules: a rule names the notices, or the
characteristic passages of a licence text, whose sentences must follow each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import in_small_batches

#: Passages of public licences and of the usual notices that name them, each in full; ``{name}`` stands for any name of a few words.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-header": """Licensed under the Apache License, Version 2.0 (the "License");
        you may not use this file except in compliance with the License.""",
    "apache-header-begin": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache-as-is": """Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
        "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "apache-title": "Apache License Version 2.0, January 2004",
    "mit-notice": "Released under the MIT License",
    "mit-notice-2": "Licensed under the MIT License",
    "mit-grant": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
        files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify,
        merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
        furnished to do so, subject to the following conditions""",
    "mit-keep": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "isc-grant": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies.""",
    "isc-grant-2": """Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies.""",
    "bsd-redistribute": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-endorse": """Neither the name of {name} nor the names of its contributors may be used to endorse or promote products derived
        from this software without specific prior written permission""",
    "gpl2-notice": "This work is licensed under the GNU General Public License, version 2",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl2-free": """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License
        as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.""",
    "gpl3-free": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License
        as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
    "gpl2-title": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "gpl3-title": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mpl2-title": "Mozilla Public License Version 2.0",
    "cc-by": "Licensed under CC BY 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc0": "Licensed under CC0 1.0",
    "lgpl21-free": """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public
        License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.""",
    "lgpl21-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "lgpl3-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "agpl3-free": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License
        as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
    "agpl3-title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "epl2-notice": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "epl2-title": "Eclipse Public License - v 2.0",
    "zlib-grant": """Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and
        redistribute it freely, subject to the following restrictions""",
    "bsl-notice": "Distributed under the Boost Software License, Version 1.0",
    "bsl-title": "Boost Software License - Version 1.0 - August 17th, 2003",
    "unlicense": "This is free and unencumbered software released into the public domain",
}
#: Ordered passages of each rule; a licence may have several.  A licence's own text ends with the notice to use, hence the rules with a title.
RULES = [
    ("Apache-2.0", ["apache-title", "apache-header", "apache-as-is"]), ("Apache-2.0", ["apache-title"]),
    ("Apache-2.0", ["apache-header", "apache-as-is"]), ("Apache-2.0", ["apache-header-begin"]), ("Apache-2.0", ["apache-notice"]),
    ("MIT", ["mit-grant", "mit-keep"]), ("MIT", ["mit-notice"]), ("MIT", ["mit-notice-2"]),
    ("ISC", ["isc-grant"]), ("ISC", ["isc-grant-2"]),
    ("BSD-3-Clause", ["bsd-redistribute", "bsd-endorse"]), ("BSD-2-Clause", ["bsd-redistribute"]),
    ("GPL-2.0", ["gpl2-title", "gpl2-free"]), ("GPL-2.0", ["gpl2-title"]), ("GPL-2.0", ["gpl2-notice"]), ("GPL-2.0-or-later", ["gpl2-free"]),
    ("GPL-3.0", ["gpl3-title", "gpl3-free"]), ("GPL-3.0", ["gpl3-title"]), ("GPL-3.0", ["gpl3-notice"]), ("GPL-3.0-or-later", ["gpl3-free"]),
    ("MPL-2.0", ["mpl2-title", "mpl2-notice"]), ("MPL-2.0", ["mpl2-title"]), ("MPL-2.0", ["mpl2-notice"]),
    ("CC-BY-4.0", ["cc-by"]), ("CC-BY-SA-4.0", ["cc-by-sa"]), ("CC-BY-NC-4.0", ["cc-by-nc"]), ("CC0-1.0", ["cc0"]),
    ("LGPL-2.1", ["lgpl21-title", "lgpl21-free"]), ("LGPL-2.1", ["lgpl21-title"]), ("LGPL-2.1-or-later", ["lgpl21-free"]), ("LGPL-3.0", ["lgpl3-title"]),
    ("AGPL-3.0", ["agpl3-title", "agpl3-free"]), ("AGPL-3.0", ["agpl3-title"]), ("AGPL-3.0-or-later", ["agpl3-free"]),
    ("EPL-2.0", ["epl2-title"]), ("EPL-2.0", ["epl2-notice"]), ("Zlib", ["zlib-grant"]), ("BSL-1.0", ["bsl-title"]), ("BSL-1.0", ["bsl-notice"]),
    ("Unlicense", ["unlicense"]),
]
# Each licence may also be named by its identifier on a line of its own.
for _licence in dict.fromkeys(name for name, _ in RULES):
    SENTENCES[f"spdx-{_licence}"] = f"SPDX-License-Identifier: {_licence}"
    RULES.append((_licence, [f"spdx-{_licence}"]))
    if _licence[:4] in ("GPL-", "LGPL", "AGPL") and not _licence.endswith("later"):
        SENTENCES[f"spdx-{_licence}-only"] = f"SPDX-License-Identifier: {_licence}-only"
        RULES.append((_licence, [f"spdx-{_licence}-only"]))
#: A sentence ends at a sign followed by white space (but not in "v. 2.0", "Inc. nor" or before a licence's identifier), or at a line without letters or digits.
END = re.compile(r"(?<!\bv)(?<!License-Identifier)[.;:!?]+(?=\s|$)(?!\s+nor\b)|\n[^\w\n]*(?=\n)")
NOISE = re.compile(r"[^a-z0-9]+")
NAME, NAME_WORDS, NAME_CHARS = "{name}", 15, 200


def normalised(sentence: str) -> str:
    """Lower-case letters and digits with single blanks: line breaks, comment signs and punctuation don't count."""
    return NOISE.sub(" ", sentence.lower()).strip()


def sentences(text: str) -> Iterator[tuple[int, int]]:
    """Offsets of the text's sentences, without the signs that end them."""
    start = 0
    for m in END.finditer(text):
        yield start, m.start()
        start = m.end()
    yield start, len(text)


class LicenceScanner:
    def __init__(self, passages: Mapping[str, str] = SENTENCES, rules: Sequence[tuple[str, Sequence[str]]] = RULES):
        parts = {name: [x for a, b in sentences(text) if (x := normalised(text[a:b]))] for name, text in passages.items()}
        #: Longer rules first, so that a full text isn't taken for the shorter notice it begins with.
        self.rules = sorted(((licence, [x for name in rule for x in parts[name]]) for licence, rule in rules), key=lambda rule: -len(rule[1]))
        self.known = {x for _, rule in self.rules for x in rule}
        #: All beginnings of known sentences, by whole words.
        self.begun = {x[:m.start()] for x in self.known for m in re.finditer(" |$", x)}
        #: Sentences with a free name: how they begin, and their pattern.
        self.free = {normalised(text): (normalised(text.split(NAME)[0]), re.compile(rf"(?: \S+){{1,{NAME_WORDS}}} ".join(map(normalised, text.split(NAME)))))
                     for text in passages.values() if NAME in text}
        self.longest = max(map(len, self.known)) + NAME_CHARS
        # The longest word of each rule tells quickly that a text can't meet any.
        self.hint = re.compile("|".join(sorted({max(" ".join(rule).split(), key=len) for _, rule in self.rules})))

    def known_sentences(self, text: str) -> list[tuple[str, int, int]]:
        """Known sentences of the text in order, with their offsets.

        A notice may follow or precede other lines without a full stop, so a sentence's runs of whole lines are looked up, the longest first.
        """
        if not self.hint.search(text.lower()):
            return []
        found = []
        for start, end in sentences(text):
            lines = [(start + m.start(), start + m.end(), x) for m in re.finditer(r"[^\n]+", text[start:end]) if (x := normalised(m.group()))]
            at = 0
            while at < len(lines):
                run, best, after = "", None, at + 1
                for i in range(at, len(lines)):
                    run = f"{run} {lines[i][2]}".strip()
                    free = [x for x, (begin, _) in self.free.items() if run.startswith(begin)]
                    if run not in self.begun and not free or len(run) > self.longest:
                        break
                    name = run if run in self.known else next((x for x in free if self.free[x][1].fullmatch(run)), None)
                    if name:
                        first = text[lines[at][0]:lines[at][1]]
                        best, after = (name, lines[at][0] + len(first) - len(first.lstrip()), lines[i][1]), i + 1
                if best:
                    found.append(best)
                at = after
        return found

    def licences(self, text: str) -> list[tuple[str, int, int]]:
        """Licences of the text with the offsets of their first and last sentence; each sentence serves one rule."""
        found = self.known_sentences(text)
        out = []
        for licence, rule in self.rules:
            while True:
                places, at = [], 0
                for wanted in rule:
                    at = next((i for i in range(at, len(found)) if found[i][0] == wanted), None)
                    if at is None:
                        break
                    places.append(at)
                    at += 1
                if at is None:
                    break
                out.append((licence, found[places[0]][1], found[places[-1]][2]))
                found = [x for i, x in enumerate(found) if i not in places]
        return sorted(out, key=lambda x: x[1:])


def scan_licences(docs: DataFrame, scanner: LicenceScanner | None = None, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences of every whole text: ``doc_id`` and ``licences`` (licence, start, end) in order of place.

    Null and empty texts have none.  Rows are returned as they come, repeated ones and those without id
    too; an empty table gives an empty result.
    """
    scanner = scanner or LicenceScanner()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            yield pd.DataFrame({"doc_id": part["id"].astype("Int64"), "licences": [
                [{"licence": name, "start": start, "end": end} for name, start, end in scanner.licences(text)] for text in part["text"]]})

    texts = in_small_batches(docs).select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInPandas(run, "doc_id long, licences array<struct<licence:string,start:int,end:int>>")
