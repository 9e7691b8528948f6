"""License notices, found by shared words and told apart by conditional compression.

A notice differs from its template in at most one word in ten and 100 words in all,
missing or added, and lacks no version number.  Each template is cut into one piece more than words may
differ, so every notice has at least one piece unchanged.  The scan looks up these
pieces and compares the words on both sides of them, wherever they stand and however
long the text is.  Where notices of several templates overlap, their text is compressed
with each template as a raw zstandard dictionary: the template that saves the most
bytes explains it best.

Known are the full texts in ``license_texts`` (MIT, BSD with two and three clauses, ISC,
Zlib, BSL-1.0, Unlicense, Apache-2.0, MPL-1.1 and 2.0, GPL-1.0 to 3.0, LGPL-2.0 to 3.0,
AGPL-3.0, GFDL-1.2 and 1.3, Artistic-1.0-Perl, CC0-1.0), the usual short notices of these
and of EPL-2.0 and the Creative Commons licenses, and ``SPDX-License-Identifier`` lines of
any license.

Case, punctuation and comment marks do not count.  Defined cases: a missing or empty
text has no notices.
"""

from __future__ import annotations

import re
import string
from bisect import bisect
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from plateia.session import ship_with_tasks

#: Names of licenses in short notices.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache 2.0", "Apache-2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "Unlicense": ["Unlicense"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License, Version 2.0", "Eclipse Public License v2.0"],
    "MPL-1.1": ["Mozilla Public License 1.1", "Mozilla Public License, Version 1.1"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0", "MPL 2.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0", "CC0 1.0 Universal"],
}
#: The GNU licenses by the start of their SPDX name, with their versions.
GNU = {"GPL": ("General", ["2", "3"]), "LGPL": ("Lesser General", ["2.1", "3"]), "AGPL": ("Affero General", ["3"])}
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
USES = ["Licensed under", "Released under", "Distributed under", "Available under", "Provided under"]
#: Longer notices.  The last one opens every BSD license and counts where no full text follows.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
                   "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met:"),
]
#: A license expression in the form that SPDX gives for source files, for any license.
DECLARED = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]*[\w+]\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]*[\w+]\)*)*)")
WORD = re.compile(r"\S+")
#: Marks around words that do not count.
MARKS = string.punctuation + "\u201c\u201d\u2018\u2019\u00ab\u00bb\u2013\u2014\u2022\u00a9"
#: A version number: a single digit, with or without decimals, unlike years and street numbers.
VERSION = re.compile(r"(?<![0-9])[0-9](?![0-9])")

#: Longer templates are refused: every task holds them all, and a comparison reads all their words.
MOST_WORDS = 10_000
#: A long text in which more words differ is another license; those of one family are that much alike.
MOST_DIFFERING = 100

ship_with_tasks(__name__)


def plain_words(text: str) -> list[str]:
    """The words as they are compared, one for each run without white space; marks alone leave an empty word."""
    text = text.lower().replace("licence", "license").replace("https://", "http://")
    return [word.strip(MARKS) for word in text.split()]


def known_templates() -> list[tuple[str, str]]:
    """License names with the notices and full texts that the library knows."""
    found = list(NOTICES)
    named = [(license, name) for license, names in NAMES.items() for name in names]
    for short, (kind, versions) in GNU.items():
        for version in versions:
            license = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
            written = {version, license.rpartition("-")[2]}
            full = f"GNU {kind} Public License"
            for number in written:
                names = [f"{full}, version {number}", f"{full} v{number}", f"{full} {number}", f"GNU {short} version {number}", f"GNU {short} v{number}",
                         f"{short} version {number}", f"{short} v{number}", f"{short}-{number}", f"{short}v{number}"]
                named += [(license, name) for name in names]
                named += [(f"{license}-or-later", name + later) for name in names for later in (" or later", " or any later version", "+")]
            for work in ("program", "library"):
                start = f"This {work} is free software: you can redistribute it and/or modify it under the terms of the {full}"
                by = "as published by the Free Software Foundation"
                found += [(f"{license}-or-later", f"{start} {by}, either version {version} of the License, or (at your option) any later version."),
                          (f"{license}-only", f"{start} version {version} {by}."), (f"{license}-only", f"{start} {by}, version {version}."),
                          (f"{license}-only", f"{start} {by}, version {version} of the License.")]
    for short, kind in CREATIVE_COMMONS.items():
        for version in ("2.0", "2.5", "3.0", "4.0"):
            scope = "International" if version == "4.0" else "Unported" if version == "3.0" else "Generic"
            named += [(f"CC-{short}-{version}", name) for name in (
                f"CC {short} {version}", f"CC-{short}-{version}", f"CC-{short} {version}", f"Creative Commons {kind} {version}",
                f"Creative Commons {kind} {version} License", f"Creative Commons {kind} {version} {scope} License")]
    for license, name in named:
        found += [(license, f"{start}{use} {article}{name}") for use in USES for start in ("", "This work is ") for article in ("", "the ", "a ")]
    for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        text = path.read_text(encoding="utf-8")
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        found += [(path.stem, text)] + ([(path.stem, terms)] if end else [])
    return list(dict.fromkeys(found))


def may_differ(words: list[str]) -> int:
    """How many words may differ from a template of these words."""
    return min(len(words) // 10, MOST_DIFFERING)


def follow(wanted: list[str], words: list[str], most: int) -> tuple[int, int] | None:
    """Least number of differing words, ``most`` at most, with which ``words`` begin with all of ``wanted``, and where it ends."""
    reached = {0: 0}  # by the lead of ``words``: how far in ``wanted``
    for differing in range(most + 1):
        for lead, n in reached.items():
            while n < len(wanted) and n + lead < len(words) and wanted[n] == words[n + lead]:
                n += 1
            if n == len(wanted):
                return differing, n + lead
            reached[lead] = n
        further: dict[int, int] = {}
        for lead, n in reached.items():
            if n + lead < len(words):
                further[lead + 1] = max(n, further.get(lead + 1, 0))
            if not VERSION.search(wanted[n]):
                further[lead - 1] = max(n + 1, further.get(lead - 1, 0))
        reached = further
    return None


class Scanner:
    """The templates, ready for comparing and compressing; built once per task."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.plain = zstandard.ZstdCompressor(level=3)
        self.templates, self.dictionaries = [], {}
        # By their first two words, their length and all their words: template and place in it.
        self.pieces: dict[tuple[str, str], dict[int, dict[tuple[str, ...], list[tuple[int, int]]]]] = {}
        for number, (name, text) in enumerate(templates):
            words = [word for word in plain_words(text) if word]
            if not 2 <= len(words) <= MOST_WORDS:
                raise ValueError(f"a template of {name} has {len(words)} words; 2 to {MOST_WORDS} are possible")
            self.templates.append((name, text, words, Counter(words)))
            count = may_differ(words) + 1
            for start, end in pairwise(len(words) * n // count for n in range(count + 1)):
                alike = self.pieces.setdefault((words[start], words[start + 1]), {}).setdefault(end - start, {})
                alike.setdefault(tuple(words[start:end]), []).append((number, start))

    def compare(self, number: int, start: int, words: list[str], place: int, free: int) -> tuple[int, int, int] | None:
        """First and last word and differing words of the notice whose word ``start`` is at ``place``; none begins before ``free``."""
        _, _, wanted, counts = self.templates[number]
        most = may_differ(wanted)
        before = words[max(free, place - start - most):place]
        after = words[place:place - start + len(wanted) + most]
        if most and (counts - Counter(before) - Counter(after)).total() > most:
            return None
        left = follow(wanted[:start][::-1], before[::-1], most)
        right = left and follow(wanted[start:], after, most - left[0])
        return right and (place - left[1], place + right[1], left[0] + right[0])

    def saved(self, number: int, passage: bytes) -> int:
        """Bytes that a template saves when a passage is compressed."""
        if number not in self.dictionaries:
            text = zstandard.ZstdCompressionDict(self.templates[number][1].encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            self.dictionaries[number] = zstandard.ZstdCompressor(level=3, dict_data=text)
        return len(self.plain.compress(passage)) - len(self.dictionaries[number].compress(passage))

    def scan(self, text: str) -> list[tuple[str, int, int, int]]:
        """Notices in a text, by place: license, start, end and number of differing words."""
        every = plain_words(text)
        words = [word for word in every if word]
        found, ends, compared = [], defaultdict(int), set()
        for place, pair in enumerate(pairwise(words)):
            if pair not in self.pieces:
                continue
            for size, alike in self.pieces[pair].items():
                for number, start in alike.get(tuple(words[place:place + size]), ()):
                    if place < ends[number] or (number, place - start) in compared:
                        continue
                    compared.add((number, place - start))
                    notice = self.compare(number, start, words, place, ends[number])
                    if notice:
                        found.append((number, *notice))
                        ends[number] = notice[1]
        declared = [(m.start(), m.end(), m[1], 0) for m in DECLARED.finditer(text)]
        if not found:
            return [(name, start, end, differing) for start, end, name, differing in declared]
        places = [m.span() for m, word in zip(WORD.finditer(text), every) if word]
        ranked = []
        for number, first, last, differing in found:
            start, end = places[first][0], places[last - 1][1]
            ranked.append((-self.saved(number, text[start:end].encode("utf-8", "replace")), differing, start, end, self.templates[number][0]))
        kept = declared
        for _, differing, start, end, name in sorted(ranked):
            n = bisect(kept, (start, end))
            if (n == 0 or kept[n - 1][1] <= start) and (n == len(kept) or end <= kept[n][0]):
                kept.insert(n, (start, end, name, differing))
        return [(name, start, end, differing) for start, end, name, differing in kept]


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """``doc_id`` and ``notices`` of every document: license, start, end (code points) and differing words.

    ``templates`` are pairs of a license's name and the text of a notice, of ``MOST_WORDS``
    words at most; by default, those of :func:`known_templates`.
    """
    templates = known_templates() if templates is None else templates

    def run(batches):
        scanner = Scanner(templates)
        for batch in batches:
            found = [[dict(zip(("license", "start", "end", "differing"), notice)) for notice in scanner.scan(text or "")]
                     for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind)], ["doc_id", "notices"])

    kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("differing", pa.int64())]))
    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                "notices array<struct<license:string,start:bigint,end:bigint,differing:bigint>>")
