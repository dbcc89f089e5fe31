"""Licence notices in documents, found by conditional compression.

A sentence that follows a notice's wording becomes much smaller when the notice
serves as the compressor's dictionary. Words of the templates themselves point to
candidates, which may run across single line breaks. Those that keep the wording
and name the same licence, variant and version are compressed with each such
template, and the largest saving wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from difflib import SequenceMatcher
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivables.llm.words import slices

# Usual short notices by SPDX identifier.
NOTICES = {
    "All-rights-reserved": "All rights reserved.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This file is subject to the terms of the Mozilla Public License, version 2.0.",
}
# Other wordings, and licences that are usually given in full. Each sentence is a template.
_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
TEXTS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "BSD-3-Clause": f"""Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. {_WARRANTY}""",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "GPL-2.0": "Licensed under GPL 2.",
    "GPL-3.0": "Licensed under GPL 3.",
    "GPL-2.0-or-later": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "GPL-3.0-or-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
# Words that tell licences apart, each with the name it stands for.
_NAMES = {x: x for x in ("apache", "mit", "bsd", "isc", "gpl", "lgpl", "agpl", "mpl", "cc", "nc", "sa", "nd", "later")} | {
    "gnu": "gpl", "gplv": "gpl", "lesser": "lgpl", "lgplv": "lgpl", "affero": "agpl", "agplv": "agpl", "mozilla": "mpl", "creative": "cc",
    "noncommercial": "nc", "commercial": "nc", "sharealike": "sa", "alike": "sa", "noderivatives": "nd", "noderivs": "nd", "derivatives": "nd",
}
# A sentence ends at a full stop or a blank line, not at a line break.
_END = re.compile(r"[.!?](?<!\bv\.)(?=\s|$)|\n[^\S\n]*(?=\n)")


def _templates(notices: Mapping[str, str], texts: Mapping[str, str]) -> list[tuple[str, str]]:
    """(licence, sentence) of all wordings, with an SPDX tag for each licence."""
    tags = [(name, f"SPDX-License-Identifier: {name}") for name in {**notices, **texts}]
    return sorted({(name, text[a:b].strip()) for name, text in [*notices.items(), *texts.items(), *tags] for a, b in _sentences(text)})


def _sentences(text: str) -> list[tuple[int, int]]:
    ends = [0, *(m.end() for m in _END.finditer(text)), len(text)]
    return [(a, b) for a, b in zip(ends, ends[1:], strict=False) if text[a:b].strip()]


def _names(text: str) -> set[str]:
    """Names of licences and variants, and version numbers without a final zero."""
    found = re.findall(r"[a-z]+|(?<![\d.])\d{1,2}(?:\.\d+)*", text.lower())
    return {_NAMES[x] for x in found if x in _NAMES} | {re.sub(r"(\.0)+$", "", x) for x in found if x[0].isdigit()}


def _cues(sentence: str, most_changed: float = 0.34) -> list[str]:
    """Words of which every candidate has at least one: all spellings of the licence's name, or else the template's
    longest words, one more than a candidate can lack without too many changes. Words of up to four letters, which
    any text has, only count where the template has no others."""
    if name := next((x for x in _NAMES.values() if x in _names(sentence)), None):
        return [word for word, stands_for in _NAMES.items() if stands_for == name]
    wording = sorted(_words(sentence), key=lambda x: (-len(x), x))
    most_missing = int(2 * most_changed / (1 + most_changed) * len(wording))
    cues = {x[0] for word in wording[: most_missing + 1] if (x := re.search("[a-z]+", word))}
    return sorted({x for x in cues if len(x) > 4} or cues)


def find_notices(documents: DataFrame, notices: Mapping[str, str] = NOTICES, texts: Mapping[str, str] = TEXTS, most_changed: float = 0.34) -> DataFrame:
    """One row for each sentence of a notice: ``doc_id, start, end, licence, saved, changed, missing, added``.

    ``start`` and ``end`` are characters of the whole text. ``saved`` is the share of
    the sentence's compressed size that the template saves, ``changed`` the share of
    words that differ from it, ignoring case and punctuation, and ``missing`` and
    ``added`` are those words. Sentences with more than ``most_changed`` are no
    notices, nor are those that name another licence, variant or version than the
    template, or that keep none but its shortest words (up to four letters). Null texts have none; a repeated row is searched each time.
    """
    templates: dict[str, list] = {}
    for name, sentence in _templates(notices, texts):
        for word in _cues(sentence, most_changed):
            templates.setdefault(word, []).append((name, sentence, _words(sentence), _names(sentence)))
    cues = rf"(?i)\b(?:{'|'.join(sorted(templates))})(?=[0-9]|\b)"
    reach = 2 * max(len(x[1]) for group in templates.values() for x in group)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        plain = zstandard.ZstdCompressor(level=19, write_content_size=False)

        @cache
        def primed(sentence: str) -> zstandard.ZstdCompressor:
            wording = zstandard.ZstdCompressionDict(sentence.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            return zstandard.ZstdCompressor(level=19, write_content_size=False, dict_data=wording)

        cue = re.compile(cues)
        for batch in slices(batches):
            found = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                done = 0
                for match in cue.finditer(text):
                    if match.start() < done:
                        continue
                    fits = []
                    lines = _lines(text, done, match.start(), reach)
                    there = set(_words(text[lines[0][0] : lines[-1][1]]))
                    for name, sentence, wording, names in templates[match[0].lower()]:
                        # With fewer words in common, more than ``most_changed`` would differ.
                        if sum(x in there for x in wording) * (1 + most_changed) < len(wording) * (1 - most_changed):
                            continue
                        start, end, *changes = _fitted(text, lines, match.start(), wording)
                        if changes[0] <= most_changed and (not names or names == _names(text[start:end])):
                            block = text[start:end].encode()
                            fits.append((len(primed(sentence).compress(block)) / len(plain.compress(block)), start, end, name, changes))
                    if fits:
                        # Sizes are whole bytes, so near ties go to the wording with fewer changes.
                        least = min(x[0] for x in fits)
                        share, start, done, name, changes = min((x for x in fits if x[0] <= least + 0.05), key=lambda x: (x[4][0], x[3]))
                        found.append((doc_id, start, done, name, 1 - share, *changes))
            if found:
                yield pa.RecordBatch.from_pylist([dict(zip(_FOUND.names, row, strict=True)) for row in found], _FOUND)

    cued = documents.select(F.col("doc_id").cast("long"), "text").filter(F.col("text").rlike(cues))
    return cued.mapInArrow(search, "doc_id long, start long, end long, licence string, saved double, changed double, missing string, added string")


_FOUND = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("licence", pa.string())]
    + [("saved", pa.float64()), ("changed", pa.float64()), ("missing", pa.string()), ("added", pa.string())]
)


def _lines(text: str, done: int, at: int, reach: int) -> list[tuple[int, int]]:
    """Lines of the sentence around a place, without the space around them, as far as a template can reach."""
    start = max([done, at - reach, *(m.end() for m in _END.finditer(text, max(done, at - reach), at) if m.end() < at)])
    end = _END.search(text, at, at + reach)
    return [m.span() for m in re.compile(r"[^\s](?:[^\n]*[^\s])?").finditer(text, start, end.end() if end else at + reach)]


def _fitted(text: str, lines: list[tuple[int, int]], at: int, wording: list[str]) -> tuple[int, int, float, str, str]:
    """The run of lines around a place that differs least from a template, and how it differs."""
    first = last = next(i for i, (_, end) in enumerate(lines) if at < end)
    best = _changes(wording, _words(text[slice(*lines[first])]))
    while True:
        for a, b in ((first - 1, last), (first, last + 1)):
            if a >= 0 and b < len(lines) and (changes := _changes(wording, _words(text[lines[a][0] : lines[b][1]])))[0] < best[0]:
                first, last, best = a, b, changes
                break
        else:
            return lines[first][0], lines[last][1], *best


def _words(text: str) -> list[str]:
    return re.findall(r"[\w.-]*\w", text.lower())


def _changes(template: list[str], block: list[str]) -> tuple[float, str, str]:
    """Share of words that differ, the template's missing ones, and those added."""
    missing, added = [], []
    for kind, a, b, c, d in SequenceMatcher(None, template, block, autojunk=False).get_opcodes():
        if kind != "equal":
            missing += template[a:b]
            added += block[c:d]
    return (len(missing) + len(added)) / max(1, len(template) + len(block)), " ".join(missing), " ".join(added)
