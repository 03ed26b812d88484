"""License notices in documents, found by MinHash and confirmed word by word."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The elements of Creative Commons licenses, as their names write them.
_ELEMENTS = {"BY": ["Attribution"], "NC": ["NonCommercial", "Non-Commercial"], "SA": ["ShareAlike", "Share Alike"],
             "ND": ["NoDerivatives", "NoDerivs", "No Derivative Works"]}
_CODES = ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")


def _creative_commons(code: str, version: str) -> list[tuple[str, str]]:
    """Short and long forms of one license."""
    names = product(*(_ELEMENTS[element] for element in code.split("-")))
    forms = [f"CC {code} {version}", *(f"Creative Commons {'-'.join(name)} {version}" for name in names)]
    return [(f"CC-{code}-{version}", form) for form in forms]


def _any_version(code: str) -> list[tuple[str, str]]:
    """Long forms that name no version."""
    names = product(*(_ELEMENTS[element] for element in code.split("-")))
    return [(f"LicenseRef-CC-{code}", f"Creative Commons {'-'.join(name)} License") for name in names]


def _gnu(code: str, kind: str, version: str) -> list[tuple[str, str]]:
    """Short and long forms of one license, for this version alone and for later ones too."""
    name, number = f"GNU {kind} Public License", version.removesuffix(".0")
    return [(f"{code}-{version}-only", f"under the {name}, version {number}"),
            (f"{code}-{version}-only", f"GNU {code} version {number}"), (f"{code}-{version}-only", f"GNU {code} v{number}"),
            (f"{code}-{version}-or-later", f"under the {name}, version {number} or later"),
            (f"{code}-{version}-or-later", f"redistribute it and/or modify it under the terms of the {name} as published by "
                                           f"the Free Software Foundation, either version {number} of the License, or")]


#: Wordings of public licenses' standard notices, by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "under the terms of the MIT license"),
    ("MIT", "The MIT License"),
    ("MIT", "MIT License Copyright"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    *_gnu("GPL", "General", "2.0"), *_gnu("GPL", "General", "3.0"),
    *_gnu("LGPL", "Lesser General", "2.1"), *_gnu("LGPL", "Lesser General", "3.0"),
    *_gnu("AGPL", "Affero General", "3.0"),
    # Both BSD licenses begin alike; they differ in what follows the second condition.
    ("LicenseRef-BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                       "provided that the following conditions are met"),
    ("BSD-2-Clause", "provided with the distribution. This software is provided by the"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "may be used to endorse or promote products derived from this software without specific prior "
                     "written permission"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("ISC", "under the ISC License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "under the Mozilla Public License, version 2.0"),
    ("EPL-2.0", "under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "under the terms of the Eclipse Public License v. 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
             "be held liable for any damages arising from the use of this software"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "CC0 1.0"),
    *(notice for code in _CODES for notice in _any_version(code)),
    *(notice for code in _CODES for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
      for notice in _creative_commons(code, version)),
    ("LicenseRef-all-rights-reserved", "All rights reserved"),
]
NOTICES += [(name, f"SPDX-License-Identifier: {name}") for name in dict.fromkeys(name for name, _ in NOTICES)
            if not name.startswith(("CC-", "LicenseRef-"))]

#: The share of a notice's word pairs that a passage must hold, and how rarely retrieval may miss such a passage.
CONTAINMENT, MISS = 0.9, 1e-4
#: Word pairs in the smallest half window; notices up to that length are sought in two neighbouring halves.
HALF = 4
#: Words that are hashed at once; documents are put together up to this size.
BATCH_WORDS = 1 << 17
REMEMBERED_WORDS = 1_000_000

_WORD = re.compile(r"\w+")
MATCHES = "doc_id bigint, license string, containment double, start bigint, end bigint"


class _WordHashes(dict):
    """Hashes of words in lower case; texts keep theirs, as some letters grow longer in lower case."""

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh32_intdigest(word.lower().encode("utf-8", "surrogatepass"))
        return value


def _pairs(words: np.ndarray) -> np.ndarray:
    """A hash of each two neighbouring words."""
    mixed = words[:-1] * np.uint32(0x9E3779B1) + words[1:]
    return (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x85EBCA6B)


class _Templates:
    """Notices with their pairs, window sizes and hash minima."""

    def __init__(self, notices: list[tuple[str, str]], containment: float):
        self.hashes = _WordHashes()
        self.names, self.pairs, self.halves, likeness = [], [], [], []
        for name, text in notices:
            pairs = np.unique(_pairs(self.words(_WORD.findall(text))))
            half = HALF
            while half < len(pairs):
                half *= 2
            shared = math.ceil(containment * len(pairs))
            likeness.append(shared / (2 * half + len(pairs) - shared))
            self.names.append(name)
            self.pairs.append(pairs)
            self.halves.append(half)
        # Windows and notices are at least this alike; one hash agrees with that probability, and any of them will do.
        bands = math.ceil(math.log(MISS) / math.log(1 - min(likeness)))
        random = np.random.default_rng(7)
        self.factors = random.integers(0, 1 << 31, bands, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.minima = [[self.band(p, f).min() for f in self.factors] for p in self.pairs]

    def words(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.hashes.__getitem__, words), np.uint32, len(words))

    @staticmethod
    def band(pairs: np.ndarray, factor: np.uint32) -> np.ndarray:
        mixed = pairs * factor
        return (mixed ^ mixed >> np.uint32(16)) * np.uint32(0xC2B2AE35)

    def candidates(self, pairs: np.ndarray) -> set[tuple[int, int]]:
        """Notices and first places of the windows that agree with them in any band."""
        found = set()
        whole = np.pad(pairs, (0, -len(pairs) % (2 * max(self.halves))), constant_values=pairs[-1])
        for band, factor in enumerate(self.factors):
            low, half = self.band(whole, factor).reshape(-1, HALF).min(axis=1), HALF
            while True:
                windows = np.minimum(low, np.append(low[1:], low[-1]))
                for k in (k for k, h in enumerate(self.halves) if h == half):
                    found.update((k, int(at) * half) for at in np.flatnonzero(windows == self.minima[k][band]))
                if half == max(self.halves):
                    break
                low, half = low.reshape(-1, 2).min(axis=1), half * 2
        return found


def _matches(templates: _Templates, texts: list[str], words: list[list[str]], containment: float) -> dict:
    """By text and license: the best containment and the characters that it spans."""
    sizes = np.array([len(w) for w in words])
    starts = np.cumsum(sizes) - sizes
    pairs = _pairs(np.concatenate([templates.words(w) for w in words]))
    owner = np.repeat(np.arange(len(words)), sizes)
    inside = owner[:-1] == owner[1:]
    best: dict[tuple[int, str], tuple[float, int, int]] = {}
    if not len(pairs):
        return best
    shared: dict[int, np.ndarray] = {}
    found = []
    for k, at in templates.candidates(pairs):
        if k not in shared:
            shared[k] = np.flatnonzero(np.isin(pairs, templates.pairs[k]) & inside)
        places = shared[k][slice(*np.searchsorted(shared[k], [at, at + 2 * templates.halves[k]]))]
        if len(places) < containment * len(templates.pairs[k]):
            continue
        for text in np.unique(owner[places]):
            own = places[owner[places] == text]
            held = len(np.unique(pairs[own]))
            share = held / len(templates.pairs[k])
            if share >= containment:
                found.append((held, share, int(text), k, own))
    # Some notices differ in a word or a version only: the one that shares most with a passage has it.
    holder = np.full(len(pairs), -1)
    for _, share, text, k, own in sorted(found, key=lambda match: match[:2], reverse=True):
        name = templates.names.index(templates.names[k])
        if np.mean((holder[own] >= 0) & (holder[own] != name)) > 0.5:
            continue
        holder[own] = name
        key = text, templates.names[k]
        if (-share, own[0]) < (-best.get(key, (0,))[0], best.get(key, (0, 0))[1]):
            best[key] = share, int(own[0]), int(own[-1]) + 1
    out = {}
    for (text, name), (share, first, last) in best.items():
        spans = [m.span() for m in _WORD.finditer(texts[text])]
        out[text, name] = share, spans[first - starts[text]][0], spans[last - starts[text]][1]
    return out


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None,
                  containment: float = CONTAINMENT) -> DataFrame:
    """License notices in whole texts: one row per document and license, with the best match and its characters.

    Texts are read in overlapping windows, twice as long as a notice or more, so that one window holds any passage
    whole. A window is compared with a notice if one of its hash minima agrees; the number of hashes follows from the
    required ``containment``, so that a passage is missed once in ten thousand at most. Then the notice's word pairs
    are counted exactly; where notices resemble each other, a passage has the one it shares most with. Case, punctuation and line ends don't matter. Null, empty and wordless texts have no notices,
    repeated rows are searched each, other columns are ignored.
    """
    notices = NOTICES if notices is None else notices

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = _Templates(notices, containment)
        for batch in batches:
            rows: list[tuple] = []
            ids, texts, words, size = [], [], [], 0
            for k, (doc_id, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()), 1):
                if text:
                    ids.append(doc_id)
                    texts.append(text)
                    words.append(_WORD.findall(text))
                    size += len(words[-1])
                if ids and (size > BATCH_WORDS or k == batch.num_rows):
                    found = _matches(templates, texts, words, containment)
                    rows += [(ids[at], name, *match) for (at, name), match in found.items()]
                    ids, texts, words, size = [], [], [], 0
            columns = list(zip(*rows)) or [[]] * 5
            types = (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["doc_id", "license", "containment", "start", "end"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(search, MATCHES)


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every license notice in the corpus."""
    return find_licenses(spark.read.parquet(f"{root}/documents.parquet"))
