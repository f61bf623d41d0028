"""Find license notices in documents.

Overlapping windows of a text are compared with license templates by MinHash:
a window that holds a template shares at least one of its minima with it, with
a probability of at least ``CERTAINTY``.  The windows found are then checked for
the share of the template's word shingles that they really contain.

Licenses of one family share most of their notice.  The words that tell them
apart (version, Affero, Lesser, further clauses) are read from the notice found
and name the license; a notice without them is no match.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wharf.llm.byte_bpe import by_size
from wharf.llm.common import table
from wharf.llm.shingles import WIDTH, mix, random_words, text_buffers

#: Least share of a template's shingles that a match contains.
CONTAINMENT = 0.75
CERTAINTY = 0.999

#: Common notices, by SPDX license identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", 'you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0'),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software'),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("GPL-2.0", "it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal"),
    ("CC0-1.0", "dedicated all copyright and related and neighboring rights to this software to the public domain worldwide"),
    ("CC0-1.0", "waived all copyright and related or neighboring rights to this work"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution"),
    ("CC-BY-4.0", "licensed under the Creative Commons Attribution"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    *((f"CC-BY-{more}", f"Licensed under CC BY-{more}") for more in ("NC", "SA", "ND", "4", "3", "2", "1")),
]
for _name, _title, _version in [
    ("GPL-3.0", "General", "3"),
    ("GPL-2.0", "General", "2"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-2.0", "Library General", "2"),
    ("AGPL-3.0", "Affero General", "3"),
]:
    TEMPLATES += [
        (_name, f"licensed under the GNU {_title} Public License, version {_version}"),
        (f"{_name}-or-later", f"it under the terms of the GNU {_title} Public License as published by the Free Software Foundation, either version {_version} of the License, or (at your option) any later version"),
    ]

#: Words read before and after a notice for those that tell siblings apart;
#: the clauses of the longest BSD license fit in.
BEFORE, AFTER = 2, 250

_GNU = re.compile(r"(?:\b(affero|lesser|library) )?\bgeneral public license(?: \S+){0,10}? v(?:ersion)? ?(\d)\b(?: (\d)\b)?(?P<later>(?: \S+){0,8}? (?:any later version|or later|or newer)\b)?")
_CC = re.compile(r"\b(?:creative commons attribution|cc by)((?: (?:nc|non ?commercial|sa|share ?alike|nd|no ?deriv\w*))*)(?: license)?(?: version| v)? v?(\d) (\d)\b")
_PUBLIC = re.compile(r"\b(mozilla|eclipse) public license(?: version| v)? v?(\d) (\d)\b")


def _apache(words: str) -> str | None:
    """Other licenses share the notice up to the address of their text."""
    before, _, address = words.partition("license at ")
    return "Apache-2.0" if "apache" in before + " ".join(address.split(" ")[:4]) else None


def _gnu(words: str) -> str | None:
    if not (found := _GNU.search(words)):
        return None
    kind = {None: "GPL", "affero": "AGPL"}.get(found[1], "LGPL")
    minor = found[3] if kind == "LGPL" and found[2] == "2" and found[3] else "0"
    return f"{kind}-{found[2]}.{minor}" + ("-or-later" if found["later"] else "")


def _creative_commons(words: str) -> str | None:
    if not (found := _CC.search(words)):
        return None
    terms = found[1].replace(" ", "")
    more = [short for short, sign in (("NC", "nc|noncommercial"), ("ND", "nd|noderiv"), ("SA", "sa|sharealike")) if re.search(sign, terms)]
    return "-".join(["CC-BY", *more, f"{found[2]}.{found[3]}"])


def _public(words: str) -> str | None:
    found = _PUBLIC.search(words)
    return found and f"{found[1][0].upper()}PL-{found[2]}.{found[3]}"


def _bsd(words: str) -> str:
    clauses = words.split("software is provided")[0]
    for name, sign in (
        ("Apache-1.1", "end user documentation included with the redistribution"),
        ("BSD-4-Clause", "advertising materials mentioning"),
        ("BSD-3-Clause", "endorse or promote"),
        ("BSD-2-Clause", "in binary form must reproduce"),
    ):
        if sign in clauses:
            return name
    # The text ends before the clauses; SPDX has no name for that.
    return "LicenseRef-BSD"


#: By the first part of a template's license: names the license from the words
#: of a notice, or gives None where the telling words are missing.
SIBLINGS: dict[str, Callable[[str], str | None]] = {
    "Apache": _apache,
    "MIT": lambda words: "MIT-0" if words.partition("furnished to do so ")[2].startswith("the software is") else "MIT",
    "ISC": lambda words: "0BSD" if words.partition("hereby granted ")[2].startswith("the software is") else "ISC",
    "GPL": _gnu,
    "CC": _creative_commons,
    "MPL": _public,
    "BSD": _bsd,
}
SIBLINGS |= {"0BSD": SIBLINGS["ISC"], "LGPL": _gnu, "AGPL": _gnu, "EPL": _public}

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_CODE = np.zeros(256, np.uint64)
_CODE[48:58] = np.arange(48, 58)
_CODE[65:91] = np.arange(97, 123)
_CODE[97:123] = np.arange(97, 123)
_CODE[128:] = np.arange(128, 256)


def word_list(text: bytes) -> list[bytes]:
    """Words without punctuation, A to Z lower-cased."""
    return [w.lower() for w in _WORD.findall(text)]


def shingle_set(words: list[bytes]) -> set[tuple[bytes, ...]]:
    return {tuple(words[i : i + WIDTH]) for i in range(len(words) - WIDTH + 1)}


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and start of every word, and each text's range of words."""
    codes = _CODE[data]
    first = codes > 0
    first[1:] &= codes[:-1] == 0
    inner = offsets[:-1][offsets[:-1] < len(data)]
    first[inner] = codes[inner] > 0
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.empty(0, np.uint64), starts, bounds
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    weights = random_words(int(place.max()) + 1, 3)
    return mix(np.add.reduceat(codes[starts[0] :] * weights[place], starts - starts[0])), starts, bounds


def _shingles(words: np.ndarray) -> np.ndarray:
    out = np.zeros(max(len(words) - WIDTH + 1, 0), np.uint64)
    for k, weight in enumerate(random_words(WIDTH, 4)):
        out += words[k : k + len(out)] * weight
    return mix(out)


def _tightest(found: list[tuple[int, tuple]]) -> tuple[int, int]:
    """First and last place of the shortest run of ``(place, shingle)`` that
    holds every shingle in ``found``; the first one of equals."""
    missing, inside, first = len({s for _, s in found}), Counter(), 0
    best = (found[0][0], found[-1][0])
    for last, shingle in found:
        inside[shingle] += 1
        missing -= inside[shingle] == 1
        while not missing:
            place, dropped = found[first]
            if last - place < best[1] - best[0]:
                best = (place, last)
            inside[dropped] -= 1
            missing += not inside[dropped]
            first += 1
    return best


class LicenseScanner:
    """Finds templates ``(license, text)`` of five words or more in texts."""

    def __init__(self, templates: list[tuple[str, str]]):
        self._templates = [(name, shingle_set(word_list(text.encode()))) for name, text in templates]
        # Templates of similar size share their windows: sizes up to ``most``,
        # steps of a quarter, windows that hold any run of ``most`` shingles.
        self._classes: dict[int, list[int]] = {}
        for i, (_, shingles) in enumerate(self._templates):
            if shingles:
                self._classes.setdefault(1 << (len(shingles) - 1).bit_length(), []).append(i)
        hashed = [_shingles(_words(*text_buffers(pa.array([text])))[0]) for _, text in templates]
        self._plans = []
        for most, members in self._classes.items():
            step = max(1, most // 4)
            blocks = -(-most // step) + (step > 1)
            fewest = min(len(self._templates[i][1]) for i in members)
            shared = CONTAINMENT * fewest
            alike = shared / (blocks * step + fewest - shared)
            # With one minimum per band, b bands find a share of 1 - (1 - alike) ** b.
            bands = 1 if alike >= CERTAINTY else math.ceil(math.log(1 - CERTAINTY) / math.log(1 - alike))
            weights = random_words(bands, 5)
            minima = np.array([[(mix(hashed[i] * w)).min() for i in members] for w in weights])
            self._plans.append((step, blocks, weights, minima, np.array(members)))

    def scan(self, texts: pa.Array) -> list[tuple[int, str, float, int, int]]:
        """``(text number, license, containment, start, end)`` with the best
        match of each license in each text; places count characters."""
        data, offsets = text_buffers(texts)
        words, starts, bounds = _words(data, offsets)
        shingles = _shingles(words)
        best: dict[tuple[int, str], tuple] = {}
        for text_no, at, most, template in sorted(set(self._windows(shingles, bounds))):
            name, wanted = self._templates[template]
            last = min(at + most + WIDTH - 1, bounds[text_no + 1])
            end = starts[last] if last < len(starts) else len(data)
            end = min(end, offsets[text_no + 1])
            window = data[starts[at] : end].tobytes()
            found = word_list(window)
            hits = [(i, s) for i in range(len(found) - WIDTH + 1) if (s := tuple(found[i : i + WIDTH])) in wanted]
            share = len({s for _, s in hits}) / len(wanted)
            if share < CONTAINMENT:
                continue
            first, last = _tightest(hits)
            if tell := SIBLINGS.get(name.split("-")[0]):
                around = max(at + first - BEFORE, bounds[text_no]), min(at + last + WIDTH + AFTER, bounds[text_no + 1])
                stop = starts[around[1]] if around[1] < len(starts) else len(data)
                notice = word_list(data[starts[around[0]] : min(stop, offsets[text_no + 1])].tobytes())
                name = tell(b" ".join(notice).decode())
            key = (text_no, name)
            # Of equally good matches the first one counts, then the longest template.
            rank = (share, -int(at + first), len(wanted))
            if name and (key not in best or rank > best[key][0]):
                spans = [m.span() for m in _WORD.finditer(window)]
                place = starts[at] - offsets[text_no]
                best[key] = (rank, place + spans[first][0], place + spans[last + WIDTH - 1][1])
        out = []
        taken: list[tuple[int, int, int]] = []
        for (text_no, name), ((share, *_), begin, end) in sorted(best.items(), key=lambda match: (match[0][0], -match[1][0][0], match[0][1])):
            if any(t == text_no and begin < e and b < end for t, b, e in taken):
                continue
            taken = [x for x in taken if x[0] == text_no] + [(text_no, begin, end)]
            whole = data[offsets[text_no] : offsets[text_no + 1]].tobytes()
            out.append((text_no, name, share, len(whole[:begin].decode()), len(whole[:end].decode())))
        return out

    def _windows(self, shingles: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Text, first word, length in shingles and template of each window
        that shares a minimum with the template."""
        sizes = np.maximum(np.diff(bounds) - WIDTH + 1, 0)
        for step, blocks, weights, minima, members in self._plans:
            per_text = -(-sizes // step)
            text_no = np.repeat(np.arange(len(sizes)), per_text)
            if not len(text_no):
                continue
            order = np.arange(len(text_no)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
            begins = bounds[text_no] + order * step
            # Ends of blocks cut off shingles that reach into the next text.
            edges = np.stack([begins, np.minimum(begins + step, bounds[text_no] + sizes[text_no])], 1).ravel()
            padded = np.append(shingles, np.uint64(0))
            for weight, wanted in zip(weights, minima):
                low = np.minimum.reduceat(mix(padded * weight), edges)[::2]
                hit = np.flatnonzero(np.isin(low, wanted))
                for b in hit:
                    for template in members[wanted == low[b]]:
                        # The minimum of a block is that of a window if no
                        # other block of the window has a smaller one.
                        for first in range(max(b - blocks + 1, b - order[b]), b + 1):
                            inside = low[first : first + blocks][text_no[first : first + blocks] == text_no[b]]
                            if inside.min() == low[b]:
                                yield int(text_no[b]), int(begins[first]), blocks * step, int(template)


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """License notices in every whole text.

    Returns ``doc_id``, ``license``, ``containment`` (share of the template's
    shingles of five words found, ``CONTAINMENT`` or more), ``start`` and
    ``end`` (characters), a row for each document and license with its best
    match, the first one of equals.  Where notices overlap, as two versions of one
    license do, the one with the higher containment counts.  Documents without notice, null and empty
    ones included, give no row; repeated rows are scanned each; other columns
    are left out."""
    schema = pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("containment", pa.float64()), ("start", pa.int64()), ("end", pa.int64())])

    def batches(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(templates)
        for whole in incoming:
            for batch in by_size(whole):
                ids = batch.column(0).to_pylist()
                rows = [(ids[i], *rest) for i, *rest in scanner.scan(batch.column(1))]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"])
    return rows.mapInArrow(batches, "doc_id long, license string, containment double, start long, end long")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices in all documents."""
    return scan_licenses(table(spark, sf_dir, "documents"))
