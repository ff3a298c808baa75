"""Licence notices in documents, by a paragraph classifier that templates confirm.

A logistic regression on hashed words and word pairs names the licence family
of each span of a paragraph, or none. How sure it must be is calibrated on
paragraphs it did not learn from. Passages around such a span that have most
word pairs of a template confirm or correct the family. Without one, the span
keeps its family if it names it, and is else a notice of an unknown licence.
Notices may be wrapped over lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.words import mix, slices, text_bytes, word_hashes

# Common notices of licence families: their own recommended wording or a usual short form.
TEMPLATES = [
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("apache", "This project is released under the Apache License 2.0"),
    ("mit", "Released under the MIT License"),
    ("mit", "This software is licensed under the MIT license"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute"),
    ("mit", "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"),
    ("bsd", "Licensed under the BSD 3-Clause License"),
    ("bsd", "Use of this source code is governed by a BSD-style license"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("gpl", "Released under the GPL version 2 or later"),
    ("lgpl", "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("lgpl", "Licensed under the GNU Lesser General Public License, version 3"),
    ("agpl", "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("agpl", "Licensed under the GNU Affero General Public License, version 3"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("mpl", "Licensed under the Mozilla Public License, version 2.0"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc0", "Released under CC0 1.0 Universal"),
    ("cc0", "has waived all copyright and related or neighboring rights to this work and dedicated it to the public domain"),
    *(
        (family, f"SPDX-License-Identifier: {name}")
        for family, name in [
            ("apache", "Apache-2.0"), ("mit", "MIT"), ("isc", "ISC"), ("bsd", "BSD-3-Clause"), ("gpl", "GPL-3.0-or-later"), ("lgpl", "LGPL-3.0-or-later"),
            ("agpl", "AGPL-3.0-or-later"), ("mpl", "MPL-2.0"), ("cc-by", "CC-BY-4.0"), ("cc-by-sa", "CC-BY-SA-4.0"), ("cc-by-nc", "CC-BY-NC-4.0"), ("cc0", "CC0-1.0"),
        ]
    ),
]
# Word pairs that name a family. A passage like a template that names one must do so too:
# notices of other licences often differ in nothing else.
NAMES = {
    "apache": ["apache license", "identifier apache"],
    "mit": ["mit license", "identifier mit"],
    "isc": ["isc license", "identifier isc"],
    "bsd": ["bsd 3", "bsd style", "bsd license"],
    "gpl": ["gnu general", "gpl version", "identifier gpl"],
    "lgpl": ["gnu lesser", "identifier lgpl"],
    "agpl": ["gnu affero", "identifier agpl"],
    "mpl": ["mozilla public", "identifier mpl"],
    "cc-by": ["by 4", "attribution 4"],
    "cc-by-sa": ["by sa", "attribution sharealike"],
    "cc-by-nc": ["nc 4", "noncommercial 4"],
    "cc0": ["cc 0"],
}
UNKNOWN = "unknown"
# Different word pairs of templates that a notice of an unknown licence has at least.
LEAST_PAIRS = 2
# Share of a template's word pairs that a passage must have.
CONFIRMED = 0.7
# Documents whose paragraphs stand for text without a licence in training, about and at most twice so many, with characters of each.
SAMPLE = 1500
STRETCH = 1000
# Longer paragraphs are judged in overlapping stretches of so many words.
SPAN = 32
_TABLE = 1 << 16
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:48] = _FOLD[58:65] = _FOLD[91:97] = _FOLD[123:128] = 32
_FOLD[48:58] = 48
_WORD = re.compile("[^\\W\\d_]+|\\d+")


def pairs(text: str) -> set[tuple[str, str]]:
    """The word pairs of a text, with all numbers alike."""
    words = ["0" if w[0].isdigit() else w for w in _WORD.findall(text.lower())]
    return set(zip(words[:-1], words[1:], strict=True))


_TEMPLATE_PAIRS = [(family, pairs(text)) for family, text in TEMPLATES]
_NAMES = {family: set().union(*map(pairs, names)) for family, names in NAMES.items()}
_TEMPLATES_WITH: dict[tuple[str, str], list[int]] = {}
for _k, (_, _own) in enumerate(_TEMPLATE_PAIRS):
    for _pair in _own:
        _TEMPLATES_WITH.setdefault(_pair, []).append(_k)


def lines(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the lines of all rows of UTF-8 text start, and the end."""
    return np.union1d(np.flatnonzero(data == 10) + 1, offsets)


def paragraphs(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the paragraphs of all rows start, which blank lines part, and the end."""
    printed = np.flatnonzero(data > 32)
    breaks = np.diff((data == 10).cumsum()[printed])
    return np.union1d(printed[1:][breaks > 1], offsets)


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the words start that :func:`hashed` counts, and the end."""
    inside = np.append(_FOLD[data] != 32, True)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[offsets] = inside[offsets]
    first[-1] = True
    return np.flatnonzero(first)


def hashed(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's two features, itself and the pair it begins, and the first word of each paragraph."""
    words, rows = word_hashes(_FOLD[data], starts)
    after = np.append(words[1:], np.uint64(0))
    after[rows[1:][rows[1:] > rows[:-1]] - 1] = 0
    both = (words, mix(words + after * np.uint64(3)))
    return *((h % np.uint64(_TABLE)).astype(np.int64) for h in both), rows


def spans(line: str) -> list[str]:
    """A line in stretches as long as those that are judged."""
    words = line.split()
    return [" ".join(words[at : at + SPAN]) for at in range(0, len(words), SPAN)]


@dataclass
class Model:
    """Feature weights and bias by family, the first being none, and the calibration of its margin."""

    weights: np.ndarray
    bias: np.ndarray
    families: list[str]
    slope: float = 1.0
    shift: float = 0.0

    def judged(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The overlapping spans of all paragraphs: first word, end, likeliest family and the calibrated probability of a notice."""
        one, two, rows = hashed(data, starts)
        sums = np.concatenate([np.zeros((1, len(self.bias))), (self.weights[one] + self.weights[two]).cumsum(axis=0, dtype=np.float64)])
        sizes = np.diff(rows)
        parts = np.maximum(-(-(sizes - SPAN // 2) // (SPAN // 2)), 1)
        owner = np.repeat(np.arange(len(sizes)), parts)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
        a = rows[owner] + nth * (SPAN // 2)
        b = np.minimum(a + SPAN, rows[owner + 1])
        score = sums[b] - sums[a] + self.bias
        family = score[:, 1:].argmax(axis=1) + 1
        margin = self.slope * (score[np.arange(len(score)), family] - score[:, 0]) + self.shift
        return a, b, family, 1 / (1 + np.exp(-np.clip(margin, -50, 50)))


def variants(rng: np.random.Generator, others: list[str]) -> list[tuple[str, str]]:
    """Each template as it stands, with words missing, and with words of other text around it."""
    out = []
    for family, text in TEMPLATES:
        words = text.split()
        for k in range(24):
            own = [w for w in words if k < 4 or rng.random() > 0.08]
            around = others[int(rng.integers(len(others)))].split() if others and k % 2 else []
            cut = int(rng.integers(0, 9))
            out.append((family, " ".join([*around[:cut], *own, *around[cut : 2 * cut]])))
    return out


def fit(others: list[str], seed: int = 3) -> Model:
    """Learn the families from varied templates and ``none`` from paragraphs of other text."""
    rng = np.random.default_rng(seed)
    # A paragraph that has a template is no example of other text.
    others = [t for t in others if not passages(t)]
    families = ["none", *dict.fromkeys(family for family, _ in TEMPLATES)]
    rows = [*variants(rng, others), *(("none", t) for t in others), *[("none", w) for w in ("license", "version 2.0", "the terms of the", "all rights reserved")]]
    rows = [rows[i] for i in rng.permutation(len(rows))]
    label = np.array([families.index(family) for family, _ in rows])
    data, offsets = text_bytes(pa.array([text for _, text in rows]))
    one, two, first = hashed(data, offsets)
    size = np.diff(first)
    row = np.repeat(np.arange(len(rows)), size)
    model = Model(np.zeros((_TABLE, len(families))), np.zeros(len(families)), families)
    learn = np.arange(len(rows)) % 4 != 0
    squares = np.full_like(model.weights, 1e-2)
    used, place = np.unique(np.concatenate([one, two]), return_inverse=True)
    for _ in range(60):
        score = np.stack([np.bincount(row, model.weights[one, k] + model.weights[two, k], len(rows)) for k in range(len(families))], axis=1) + model.bias
        p = np.exp(score - score.max(axis=1, keepdims=True))
        error = -p / p.sum(axis=1, keepdims=True)
        error[np.arange(len(rows)), label] += 1
        error[~learn] = 0
        both = np.concatenate([row, row])
        slope = np.stack([np.bincount(place, error[both, k], len(used)) for k in range(len(families))], axis=1)
        slope -= 0.02 * model.weights[used]
        squares[used] += slope**2
        model.weights[used] += 0.3 * slope / np.sqrt(squares[used])
        model.bias += 0.5 * error.mean(axis=0)
    # Platt scaling on the quarter left out.
    rest = ~learn
    margin = score[rest, 1:].max(axis=1) - score[rest, 0]
    truth = (label[rest] > 0).astype(float)
    truth = np.where(truth > 0, (truth.sum() + 1) / (truth.sum() + 2), 1 / (len(truth) - truth.sum() + 2))
    x, usual = np.stack([margin, np.ones(len(margin))], axis=1), np.array([1.0, 0.0])
    w = usual.copy()
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2), x.T @ (truth - p) - (w - usual))
        # Short steps: few or well separated paragraphs would otherwise throw it far off.
        w += step * min(1.0, 0.2 / max(float(np.abs(step).max()), 1e-9))
    model.slope, model.shift = max(float(w[0]), 1e-3), float(w[1])
    model.weights = model.weights.astype(np.float32)
    return model


def passages(text: str) -> list[tuple[int, int, str]]:
    """The passages that have enough of a template, as start, end and family, in order and apart."""
    found = list(_WORD.finditer(text))
    words = ["0" if w[0][0].isdigit() else w[0].lower() for w in found]
    hits: dict[int, list[tuple[int, tuple[str, str]]]] = {}
    for at, pair in enumerate(zip(words[:-1], words[1:], strict=True)):
        for k in _TEMPLATES_WITH.get(pair, ()):
            hits.setdefault(k, []).append((at, pair))
    fits = []
    for k, places in hits.items():
        size = len(_TEMPLATE_PAIRS[k][1])
        if len(places) < CONFIRMED * size:
            continue
        for n, (first, _) in enumerate(places):
            own, last = set(), first
            for at, pair in places[n : n + 2 * SPAN]:
                if at >= first + SPAN:
                    break
                if pair not in own:
                    own.add(pair)
                    last = at
            family, template = _TEMPLATE_PAIRS[k]
            named = template & _NAMES[family]
            if len(own) >= CONFIRMED * size and (own & named or not named):
                # Of equal shares the longer template says more, and the shorter passage has less beside it.
                fits.append((-len(own) / size, -size, last - first, first, last + 1, k))
    taken = np.zeros(len(words), bool)
    chosen = []
    for *_, first, last, k in sorted(fits):
        if not taken[first : last + 1].any():
            taken[first : last + 1] = True
            chosen.append((first, last, k))
    out: list[tuple[int, int, str]] = []
    held: set[int] = set()
    end = 0
    for first, last, k in sorted(chosen):
        family = _TEMPLATE_PAIRS[k][0]
        # One notice may consist of several templates.
        if out and out[-1][2] == family and k not in held and first - end <= SPAN // 2:
            out[-1] = (out[-1][0], found[last].end(), family)
        else:
            out.append((found[first].start(), found[last].end(), family))
            held = set()
        held.add(k)
        end = last
    return out


def notices_of(data: np.ndarray, offsets: np.ndarray, model: Model) -> list[list[dict]]:
    """The notices of each row of UTF-8 text."""
    line, paragraph, word = lines(data, offsets), paragraphs(data, offsets), word_starts(data, offsets)
    # Lines are also judged alone: a short notice stands out less among its neighbours.
    first, end, family, probability = (np.concatenate(x) for x in zip(model.judged(data, line), model.judged(data, paragraph), strict=True))
    likely = (probability >= 0.5) & (end > first)
    first, end, family, probability = first[likely], end[likely], family[likely], probability[likely]
    bounds = np.searchsorted(word, paragraph)
    own = np.searchsorted(bounds, first, "right") - 1
    # A notice may begin before a span and end behind it, but not outside its paragraph.
    low, high = np.maximum(first - SPAN // 2, bounds[own]), np.minimum(end + SPAN // 2, bounds[own + 1])
    order = np.lexsort((high, low))
    areas: list[list] = []
    for k in order.tolist():
        if areas and own[k] == areas[-1][0] and low[k] <= areas[-1][2]:
            areas[-1][2] = max(areas[-1][2], int(high[k]))
            areas[-1][3].append(k)
        else:
            areas.append([int(own[k]), int(low[k]), int(high[k]), [k]])
    found = []
    for _, a, b, judged in areas:
        start = int(word[a])
        text = data[start : word[b]].tobytes().decode()
        judged = np.array(judged)
        unmatched = np.ones(len(judged), bool)
        done, here = 0, []
        for x, y, name in passages(text):
            start, done = start + len(text[done:x].encode()), x
            stop = start + len(text[x:y].encode())
            near = (word[first[judged]] < stop) & (word[end[judged]] > start)
            if near.any():
                here.append((start, stop, name, float(probability[judged[near]].max())))
                unmatched &= ~near
        # Spans without a confirmed passage, overlapping ones as one notice.
        rest = judged[unmatched]
        rest = rest[np.argsort(first[rest], kind="stable")]
        for together in np.split(rest, np.flatnonzero(first[rest][1:] >= np.maximum.accumulate(end[rest])[:-1]) + 1):
            if len(together):
                best = together[probability[together].argmax()]
                start, stop = int(word[first[together[0]]]), int(word[end[together].max()])
                name = model.families[family[best]]
                own_pairs = pairs(data[start:stop].tobytes().decode())
                if not own_pairs & _NAMES[name]:
                    name = UNKNOWN
                # A word repeated over and over can look like a notice, too.
                if name != UNKNOWN or len(own_pairs & _TEMPLATES_WITH.keys()) >= LEAST_PAIRS:
                    here.append((start, stop, name, float(probability[best])))
        found += sorted(here)
    notices: list[list[dict]] = [[] for _ in offsets[1:]]
    before = 0
    for k, (start, stop, family, sure) in enumerate(found):
        # Whole lines, shared out if they hold several notices.
        a = max(int(line[np.searchsorted(line, start, "right") - 1]), before)
        before = int(line[np.searchsorted(line, stop)])
        if k + 1 < len(found):
            before = min(before, found[k + 1][0])
        row = int(np.searchsorted(offsets, start, "right")) - 1
        notices[row].append({"family": family, "text": data[a:before].tobytes().decode().strip(), "probability": sure})
    return notices


def _found(shared):
    notice = pa.struct([("family", pa.string()), ("text", pa.string()), ("probability", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for a, b in slices(offsets):
                notices = notices_of(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], shared.value)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[a:b], pa.array(notices, pa.list_(notice))], names=["doc_id", "notices"]
                )

    return run


def licence_notices(docs: DataFrame) -> DataFrame:
    """Find the licence notices in each text of ``docs`` (doc_id, text; other columns are ignored).

    Returns one row per document: ``doc_id`` and ``notices``, an array of
    ``family`` (``unknown`` for a likely notice of no known family), ``text`` (the lines that hold the notice, shared out between
    several on one line) and ``probability``, in the order of the text; empty
    for a null or empty text.
    Repeated rows are scanned each; an empty table gives an empty result.
    """
    start = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.greatest(F.length("text") - STRETCH, F.lit(1))) + 1
    # About SAMPLE documents by their hash, so that no task sends more than its share to the driver.
    every = max(1, docs.count() // SAMPLE)
    drawn = docs.where("text is not null").where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(every)) == 0)
    stretches = drawn.select(F.col("text").substr(start.cast("int"), F.lit(STRETCH)).alias("stretch"))
    sample = [r["stretch"] for r in stretches.limit(2 * SAMPLE).collect()]
    others = [part for stretch in sample for line in stretch.split("\n") for part in spans(line)]
    shared = docs.sparkSession.sparkContext.broadcast(fit(others))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(_found(shared), "doc_id long, notices array<struct<family: string, text: string, probability: double>>")
