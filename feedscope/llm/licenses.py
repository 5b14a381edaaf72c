"""License notices and whole licenses in texts, found by patience alignment with templates.

A stretch of text is aligned with a template at the words that are unique in both: the
longest run of them that keeps its order holds, and the gaps between are aligned in the
same way. Coverage is the share of the template's words that found their place.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import cache
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.llm import words

COVERAGE = 0.9
SLACK = 1.5  # words of a stretch of text for each word of the template, at most

_NO_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT."""

_MIT = (
    """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including
    without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
    copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
    following conditions: The above copyright notice and this permission notice shall be included in all
    copies or substantial portions of the Software. """
    + _NO_WARRANTY
)

_ISC = """Permission to use, copy, modify, and/or distribute this software {for any purpose with or without fee
is hereby granted, provided that} the above copyright notice and this permission notice appear in all copies."""

_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE
FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE,
DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
"""

_BSD_ADVERTISING = """3. All {advertising materials mentioning features or use of this software} must display the
following acknowledgement: This product includes software developed by the copyright holder. 4. """

_BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to {endorse or
promote products derived from this software} without specific prior written permission. """

_BSD_WARRANTY = """BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def _gnu(name: str, title: str, version: str) -> list[tuple[str, str]]:
    """The notices of one version of a GNU license, with and without later versions."""
    title = f"GNU {title} Public License"
    terms = "you can redistribute it and/or modify it under the terms of the"
    out = [
        (name, f"{terms} {{{title} version {version} as published by}} the Free Software Foundation"),
        (name, f"{terms} {{{title} as published by}} the Free Software {{Foundation, version {version}}} of the License"),
        (
            f"{name}-or-later",
            f"""{terms} {{{title} as published by}} the Free Software Foundation, {{either version {version}}} of the
            License, or (at your option) {{any later version}}""",
        ),
    ]
    numbers = [version] if "." in version else [version, f"{version}.0"]
    for number in [f"{v}{n}" for v in ("version ", "v") for n in numbers]:
        out.append((name, f"licensed under the {{{title}, {number}}}"))
        for later in ("or later", "or any later version", "or (at your option) any later version"):
            out.append((f"{name}-or-later", f"licensed under the {{{title}, {number} {later}}}"))
    return out


def _creative_commons() -> list[tuple[str, str]]:
    parts = {"NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}
    out = []
    for kind in ("", "-SA", "-ND", "-NC", "-NC-SA", "-NC-ND"):
        title = "-".join(["Attribution", *(parts[k] for k in kind.split("-")[1:])])
        out.append((f"CC-BY{kind}-4.0", f"licensed under {{CC BY{kind} 4.0}}"))
        out.append((f"CC-BY{kind}-4.0", f"licensed under a {{Creative Commons {title} 4.0 International License}}"))
    return out


#: How the whole texts in ``license_texts`` begin, which tells their versions apart.
_TITLES = {
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "Artistic-1.0-Perl": 'The "Artistic License" Preamble',
    "CC0-1.0": "Creative Commons Legal Code CC0 1.0 Universal",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "GPL-1.0": "GNU GENERAL PUBLIC LICENSE Version 1, February 1989",
    "GPL-2.0": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "LGPL-2.0": "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991",
    "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "MPL-1.1": "MOZILLA PUBLIC LICENSE Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}


def _whole_texts() -> list[tuple[str, str]]:
    out = []
    for name, title in _TITLES.items():
        text = " ".join(files(__package__).joinpath("license_texts", f"{name}.txt").read_text("utf-8").split())
        out.append((name, f"{{{title}}}{text.removeprefix(title)}"))
    return out


#: License identifiers and the words that grant each; a license may have several templates.
#: Words in braces tell it from other licenses and versions: a notice has them all, in a row.
#: A template that begins with such words is looked for only where they stand.
TEMPLATES = (
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", _MIT),
    (
        "MIT",
        _MIT
        + """ IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
        WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE
        OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ),
    ("Apache-2.0", "Licensed under the {Apache License, Version 2.0}"),
    (
        "Apache-2.0",
        """Licensed under the {Apache License, Version 2.0} (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See
        the License for the specific language governing permissions and limitations under the License.""",
    ),
    ("ISC", _ISC),
    ("ISC", f"{_ISC} {_ISC_WARRANTY}"),
    ("BSD-2-Clause", _BSD + "provided {with the distribution. THIS SOFTWARE IS PROVIDED} " + _BSD_WARRANTY),
    ("BSD-3-Clause", _BSD + "provided with the distribution. 3. " + _BSD_NAMES + "THIS SOFTWARE IS PROVIDED " + _BSD_WARRANTY),
    (
        "BSD-4-Clause",
        _BSD + "provided with the distribution. " + _BSD_ADVERTISING + _BSD_NAMES + "THIS SOFTWARE IS PROVIDED " + _BSD_WARRANTY,
    ),
    *_gnu("GPL-2.0", "General", "2"),
    *_gnu("GPL-3.0", "General", "3"),
    *_gnu("LGPL-2.1", "Lesser General", "2.1"),
    *_gnu("LGPL-3.0", "Lesser General", "3"),
    *_gnu("AGPL-3.0", "Affero General", "3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}"),
    *_creative_commons(),
    (
        "CC0-1.0",
        """To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring
        rights to this software to the {public domain worldwide}. This software is distributed without any warranty.""",
    ),
    ("CC0-1.0", "licensed under {CC0 1.0}"),
    (
        "Unlicense",
        """This is {free and unencumbered software} released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means.""",
    ),
    *_whole_texts(),
)


def _longest_rising(values: Sequence[int]) -> list[int]:
    """The places of a longest rising subsequence, found by sorting values onto piles."""
    tops, piles, before = [], [], []
    for n, value in enumerate(values):
        pile = bisect_left(tops, value)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile : pile + 1] = [value]
        piles[pile : pile + 1] = [n]
    out, n = [], piles[-1] if piles else -1
    while n >= 0:
        out.append(n)
        n = before[n]
    return out[::-1]


def align(text: Sequence, template: Sequence) -> list[tuple[int, int]]:
    """Pairs of places that match in order. Where a gap has no word that is unique in both,
    only its equal beginning and end are matched."""
    out, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and text[a] == template[b]:
            out.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == template[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            out.append((a_end, b_end))
        here, there = Counter(text[a:a_end]), Counter(template[b:b_end])
        place = {template[k]: k for k in range(b, b_end) if there[template[k]] == 1}
        shared = [(k, place[text[k]]) for k in range(a, a_end) if here[text[k]] == 1 and text[k] in place]
        anchors = [shared[n] for n in _longest_rising([k for _, k in shared])]
        out += anchors
        if anchors:
            starts = [(a, b)] + [(x + 1, y + 1) for x, y in anchors]
            gaps += [(x, x_end, y, y_end) for (x, y), (x_end, y_end) in zip(starts, [*anchors, (a_end, b_end)])]
    return sorted(out)


def _holds(text: Sequence, phrase: Sequence) -> bool:
    """Whether ``phrase`` is in ``text``, its words in a row."""
    return any(text[k : k + len(phrase)] == phrase for k, word in enumerate(text) if word == phrase[0])


class Scanner:
    """Templates prepared for scanning many texts at once."""

    def __init__(self, templates: Sequence[tuple[str, str]], coverage: float):
        split = words.split(pa.array([t for _, t in templates], pa.string()), words.ALPHANUMERIC, lower=True)
        self.names, self.coverage = [name for name, _ in templates], coverage
        self.templates = [split.hashes[a:b] for a, b in zip(split.bounds, split.bounds[1:])]
        if not all(len(t) for t in self.templates):
            raise ValueError("a template has no words")
        self.vocabulary = np.unique(split.hashes)
        self.has = np.array([np.isin(self.vocabulary, t) for t in self.templates])
        self.phrases = []
        for _, text in templates:
            marked = words.split(pa.array(re.findall(r"\{(.*?)\}", text, re.S), pa.string()), words.ALPHANUMERIC, lower=True)
            self.phrases.append([marked.hashes[a:b].tolist() for a, b in zip(marked.bounds, marked.bounds[1:]) if a < b])
        self.titled = [text.startswith("{") for _, text in templates]

    def scan(self, texts: pa.Array) -> list[tuple[int, str, int, int, float]]:
        """(text, license, first word, word after the last, coverage), in order."""
        found = words.split(texts, words.ALPHANUMERIC, lower=True)
        if not len(found.hashes):
            return []
        bounds = found.bounds
        word = np.minimum(np.searchsorted(self.vocabulary, found.hashes), len(self.vocabulary) - 1)
        known = np.flatnonzero(self.vocabulary[word] == found.hashes)
        word = word[known]
        often = np.bincount(word, minlength=len(self.vocabulary))

        @cache
        def beside(rare: int) -> np.ndarray:
            """Places in ``known`` of the texts that have this word of the vocabulary."""
            docs = np.unique(np.searchsorted(bounds, known[word == rare], "right") - 1)
            ends = zip(np.searchsorted(known, bounds[docs]), np.searchsorted(known, bounds[docs + 1]))
            return np.concatenate([np.zeros(0, np.int64), *(np.arange(a, b) for a, b in ends)])

        matches = []
        for name, template, has, phrases, titled in zip(self.names, self.templates, self.has, self.phrases, self.titled):
            if phrases:
                needed = np.searchsorted(self.vocabulary, np.array(sum(phrases, []), np.uint64))
                inside = beside(int(needed[often[needed].argmin()]))
                at = known[inside[has[word[inside]]]]
            else:
                at = known[has[word]]
            need = int(np.ceil(self.coverage * len(template) - 1e-9))
            if len(at) < need:
                continue
            # Only where enough of the template's words stand close together is it aligned.
            width = int(SLACK * len(template))
            doc = np.searchsorted(bounds, at[: len(at) - need + 1], "right") - 1
            stop = np.minimum(at[: len(doc)] + width, bounds[doc + 1])
            close, free = np.flatnonzero(at[need - 1 :] < stop), 0
            if titled:
                for n, expected in enumerate(phrases[0]):  # of close stretches, all have this many words
                    close = close[found.hashes[at[close] + n] == expected]
            wanted = template.tolist()
            for k in close:
                start = int(at[k])
                if start < free:
                    continue
                text = found.hashes[start : stop[k]].tolist()
                if not all(_holds(text, phrase) for phrase in phrases):
                    continue
                pairs = align(text, wanted)
                if titled:  # what follows may be another license, with scattered words of this one
                    gains = [2 * n - at_text for n, (at_text, _) in enumerate(pairs)]
                    pairs = pairs[: gains.index(max(gains)) + 1]
                if len(pairs) >= need and all(_holds(text[pairs[0][0] : pairs[-1][0] + 1], phrase) for phrase in phrases):
                    free = start + pairs[-1][0] + 1
                    matches.append((len(pairs), len(pairs) / len(template), start + pairs[0][0], free, int(doc[k]), name))
        # Of templates that match the same words, the one that has most of them counts.
        best: list = []
        taken: Mapping[int, list] = {}
        for match in sorted(matches, key=lambda m: (-m[0], -m[1], m[2:])):
            others = taken.setdefault(match[4], [])
            if all(match[3] <= a or b <= match[2] for a, b in others):
                others.append((match[2], match[3]))
                best.append(match)
        return sorted((doc, name, int(a - bounds[doc]), int(b - bounds[doc]), share) for _, share, a, b, doc, name in best)


def _scan(templates, coverage: float):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(templates, coverage)
        for batch in batches:
            rows = scanner.scan(batch.column(1))
            doc, *rest = zip(*rows) if rows else [()] * 5
            types = (pa.string(), pa.int64(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc, pa.int64())), *(pa.array(x, t) for x, t in zip(rest, types))],
                ["doc_id", "license", "start", "stop", "coverage"],
            )

    return scan


def find_licenses(documents: DataFrame, templates=TEMPLATES, coverage: float = COVERAGE) -> DataFrame:
    """One row for each license notice or whole license: doc_id, license, the words from ``start`` to before
    ``stop`` that hold it, and the share of the template that they cover.

    Words are stretches of ASCII letters and digits and of any non-ASCII characters; case
    doesn't count. A text that is null or without words has no notice. Of notices that
    overlap, the one with most words of its template is returned, then the best covered.
    Words that a template has in braces must all be there, in a row. A row without an id gives
    notices without one, and repeated rows give theirs each.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, license string, start long, stop long, coverage double"
    return rows.mapInArrow(_scan(tuple(templates), coverage), schema)


def licensed_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """The license notices of all documents."""
    return find_licenses(spark.read.parquet(f"{table_dir}/documents.parquet"))
