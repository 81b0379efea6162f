"""Find licence notices in documents and name their family.

A logistic regression over one- and two-word terms tells licence families from
each other and from other text. It learns from pieces of the known notices and
from ordinary paragraphs, and its scale is set on pieces it has not seen, so
that weak evidence stays with "none". Notices of licences without a family of
their own are "other". A comparison with the family's own
notices then confirms each prediction.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailscope.llm.common import read_table

# Usual wording of short notices, by family.
NOTICES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "This project is released under the Apache License 2.0.",
    ),
    "mit": (
        "Released under the MIT License.",
        "This software is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction",
    ),
    "bsd": (
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Released under the 3-clause BSD License.",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "Released under the GPL, version 2 or later.",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ),
    "cc": (
        "Licensed under CC BY 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "This work is dedicated to the public domain under CC0 1.0.",
    ),
    "cc-nc": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "lgpl": (
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "Released under the LGPL, version 3 or later.",
    ),
    "agpl": (
        "This program is licensed under the GNU Affero General Public License, version 3.",
        "Released under the AGPL, version 3 or later.",
    ),
    "epl": (
        "Licensed under the Eclipse Public License 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License",
    ),
    "isc": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ),
    "boost": (
        "Distributed under the Boost Software License, Version 1.0.",
        "Licensed under the Boost Software License.",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain.",
        "Released under the Unlicense.",
    ),
    "reserved": (
        "All rights reserved.",
        "Copyright (c) 2020 by the authors. All rights reserved.",
        "No part of this publication may be reproduced without prior written permission of the publisher.",
    ),
    # A licence, but none of the above.
    "other": (
        "Licensed under the Artistic License 2.0.",
        "Licensed under the European Union Public Licence.",
        "Released under the zlib License.",
        "This software is licensed under the terms of the license in the LICENSE file.",
        "This work is licensed under a custom license.",
        "Distributed under the Community License.",
        "Use of this software is subject to the license agreement.",
    ),
}
# Usual headers of source files. The GNU licences share one, with the kind of work and the licence's name in it.
GNU_HEADER = (
    "This {work} is free software; you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation; "
    "either version {version} of the License, or (at your option) any later version. This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
    "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."
)
HEADERS = {
    "apache": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.",
    ),
    "gpl": (GNU_HEADER.format(work="program", name="GNU General Public License", version="3"),),
    "lgpl": (GNU_HEADER.format(work="library", name="GNU Lesser General Public License", version="2.1"),),
    "agpl": (GNU_HEADER.format(work="program", name="GNU Affero General Public License", version="3"),),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, "
        "You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
}
NOTICES = {family: (*notices, *HEADERS.get(family, ())) for family, notices in NOTICES.items()}
# Short names as tags give them, by family.
TAGS = {
    "apache": ("Apache-2.0", "Apache 2.0", "Apache"),
    "mit": ("MIT", "MIT-0"),
    "bsd": ("BSD-3-Clause", "BSD-2-Clause", "BSD"),
    "gpl": ("GPL-3.0-or-later", "GPL-2.0-only", "GPLv3", "GPLv2", "GPL"),
    "mpl": ("MPL-2.0", "MPL"),
    "cc": ("CC-BY-4.0", "CC-BY-SA-4.0", "CC0-1.0", "CC0"),
    "cc-nc": ("CC-BY-NC-4.0", "CC-BY-NC-SA-4.0", "CC-BY-NC-ND-4.0"),
    "lgpl": ("LGPL-2.1-or-later", "LGPL-3.0-only", "LGPLv3", "LGPL"),
    "agpl": ("AGPL-3.0-or-later", "AGPLv3", "AGPL"),
    "epl": ("EPL-2.0", "EPL"),
    "isc": ("ISC",),
    "boost": ("BSL-1.0",),
    "unlicense": ("Unlicense",),
    "other": ("Zlib", "Artistic-2.0", "EUPL-1.2", "LicenseRef-Custom"),
}
NOTICES = {family: (*notices, *(form + tag for tag in TAGS.get(family, ()) for form in ("", "License: ", "SPDX-License-Identifier: "))) for family, notices in NOTICES.items()}
# Ordinary sentences that share words with notices.
OTHER_TEXT = (
    "The driver must carry a license and show it on request.",
    "Version 2.0 of the report was released under the new title in May.",
    "Permission to enter the building is granted by the office.",
    "The general public was free to use the park under certain conditions.",
    "This work was done under the terms of the contract.",
    "You may obtain a copy of the report at the front desk.",
    "All rights reserved by the hotel for changes of the program.",
    "The software was sold with documentation and source files.",
    "The rights of all members were reserved for the next meeting.",
    "He lost his driving license after the accident.",
    "A license costs ten dollars a year.",
    "She studied physics at MIT before the war.",
    "Researchers at MIT and Harvard wrote the paper.",
    "Er kam mit dem Zug und ging mit ihr nach Hause.",
    "The Apache lived in the south and west of the country.",
    "Please send the letter to me and CC the office.",
)
NONE = "none"  # ordinary text
NOTICE_LIKE = re.compile("licen|rights reserved", re.IGNORECASE)  # not to be learned as ordinary text
WORD = re.compile(r"[a-z0-9]+(?:\.[a-z0-9]+)*")  # hyphens part words, so that CC-BY reads like CC BY
# Lines that may be short tags: the word licence itself, or a short name as it is usually written.
TAG_LIKE = re.compile(r"[Ll]icen|LICEN|SPDX|spdx|\b(?:" + "|".join(sorted({re.split("[- ]", tag)[0] for tags in TAGS.values() for tag in tags}, key=len, reverse=True)) + r")\b")

# How wrapped headers begin, beside those that name a licence in their first line.
HEADER_START = re.compile(r"free software|Source Code Form")


def grams(text: str) -> list[str]:
    """One- and two-word terms of a text."""
    words = WORD.findall(text.lower())
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


@dataclass(frozen=True)
class LicenceModel:
    families: tuple[str, ...]  # none last
    place: dict[str, int]
    weights: np.ndarray  # one row per term, the bias last
    notices: dict[str, tuple[frozenset, ...]]
    scale: float = 1.0

    def vector(self, found: list[str]) -> np.ndarray:
        x = np.zeros(len(self.place) + 1)
        x[[self.place[g] for g in found if g in self.place]] = 1
        x /= max(1.0, np.sqrt(len(found)))  # words outside the vocabulary dilute the rest
        x[-1] = 1
        return x

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        z = x @ self.weights * self.scale
        z = np.exp(z - z.max(axis=-1, keepdims=True))
        return z / z.sum(axis=-1, keepdims=True)

    def judge(self, text: str) -> tuple[str, float, float]:
        """Family, its probability, and how much of the closest notice's or the text's terms they share."""
        found = grams(text)
        p = self.probabilities(self.vector(found))
        family = self.families[int(p.argmax())]
        own = set(found)
        shared = max((len(own & notice) / min(len(own), len(notice)) for notice in self.notices.get(family, ()) if own), default=0.0)
        return family, float(p.max()), shared


def train_licences(ordinary: list[str], seed: int = 3, steps: int = 500) -> LicenceModel:
    """Fit the classifier on pieces of the notices against ordinary paragraphs."""
    rng = np.random.default_rng(seed)
    families = (*NOTICES, NONE)

    def piece(text: str) -> str:
        words = text.split()
        keep = int(rng.integers(min(len(words), max(3, len(words) * 2 // 3)), len(words) + 1))
        start = int(rng.integers(0, len(words) - keep + 1))
        return " ".join(words[start : start + keep])

    known = [(n, f) for f, notices in NOTICES.items() for n in notices]
    known += [(piece(n), f) for n, f in known for _ in range(12)]
    other = [(t, NONE) for t in (*OTHER_TEXT, *ordinary)] + [(piece(t), NONE) for t in OTHER_TEXT for _ in range(12)]
    rows = known + other
    terms = sorted({g for text in (*(t for t, _ in known), *OTHER_TEXT) for g in grams(text)})
    model = LicenceModel(families, {g: i for i, g in enumerate(terms)}, np.zeros((len(terms) + 1, len(families))), {f: tuple(frozenset(grams(n)) for n in notices) for f, notices in NOTICES.items()})
    x = np.array([model.vector(grams(t)) for t, _ in rows])
    y = np.array([[f == name for name in families] for _, f in rows], float)
    aside = rng.random(len(rows)) < 0.2  # sets the scale
    each = y / np.maximum(y[~aside].sum(axis=0), 1)  # families count alike
    for _ in range(steps):
        miss = (each.sum(axis=1, keepdims=True) * (y - model.probabilities(x)))[~aside]
        model.weights[...] += 8 * (x[~aside].T @ miss) / len(families) - 1e-4 * model.weights
    scales = np.linspace(0.5, 4, 15)
    losses = [-np.log((LicenceModel(families, model.place, model.weights, {}, s).probabilities(x[aside]) * y[aside]).sum(axis=1) + 1e-9).mean() for s in scales]
    return LicenceModel(families, model.place, model.weights, model.notices, float(scales[int(np.argmin(losses))]))


def paragraphs(text: str, headers: list[frozenset], alike: float = 0.8) -> Iterator[tuple[int, str]]:
    """First line number and text of each paragraph: a line, or the lines over which one header is wrapped.

    Lines belong together when the same header holds ``alike`` of the terms of
    each; comment marks are no terms, and lines without words may stand between.
    """
    first, lines, shared = 0, [], set()
    for i, line in enumerate(text.split("\n")):
        found = set(grams(line)) if lines or TAG_LIKE.search(line) or HEADER_START.search(line) else None
        if lines and not found:
            lines.append(line)
            continue
        fitting = {j for j, header in enumerate(headers) if len(found & header) >= alike * len(found)} if found else set()
        if lines and shared & fitting:
            lines.append(line)
            shared &= fitting
            continue
        if lines:
            yield first, "\n".join(lines).rstrip()
        first, lines, shared = i, [line], fitting
        if not fitting:
            yield i, line
            lines = []
    if lines:
        yield first, "\n".join(lines).rstrip()


def find_licences(docs: DataFrame, least: float = 0.5, alike: float = 0.6, sample: int = 500, longest: int = 400) -> DataFrame:
    """One row per notice found: doc_id, paragraph (its first line's number from 0), family, probability, similarity, confirmed, notice.

    A paragraph counts when a family other than none reaches ``least``; it is
    confirmed when it shares ``alike`` of its terms with a notice of the family.
    Ordinary text to learn from are the first lines of about ``sample``
    documents, at most ``longest`` characters of each, chosen by a hash of
    doc_id and text. Null and empty texts hold no notice; documents that are
    repeated return their notices each.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("text IS NOT NULL")
    # About twice the sample passes the bound on the hash, so tasks send few lines whatever their number.
    order, apart = F.xxhash64("doc_id", "text"), max(1, texts.count() // (2 * sample))
    first_line = F.left(F.substring_index("text", "\n", 1), F.lit(longest)).alias("line")
    chosen = texts.where(F.pmod(order, F.lit(apart)) == 0).select(order.alias("order"), first_line).orderBy("order", "line").limit(sample)
    ordinary = [r["line"] for r in chosen.collect() if not NOTICE_LIKE.search(r["line"])]
    model = train_licences(ordinary)
    # A paragraph with neither a two-word term of a notice nor a licence's name has no evidence for a family.
    pairs = {g for notices in model.notices.values() for notice in notices for g in notice if " " in g}
    starts = {g.split(" ")[0] for g in pairs}
    headers = [frozenset(grams(h)) for known in HEADERS.values() for h in known]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                for i, line in paragraphs(text.as_py(), headers):
                    words = WORD.findall(line.lower())
                    if (starts.isdisjoint(words) or pairs.isdisjoint(f"{a} {b}" for a, b in zip(words, words[1:]) if a in starts)) and not TAG_LIKE.search(line):
                        continue
                    family, probability, shared = model.judge(line)
                    if family != NONE and probability >= least:
                        rows.append((doc_id, i, family, probability, shared, shared >= alike, line))
            types = (pa.int64(), pa.int32(), pa.string(), pa.float64(), pa.float64(), pa.bool_(), pa.string())
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "paragraph", "family", "probability", "similarity", "confirmed", "notice"])

    return texts.mapInArrow(run, "doc_id long, paragraph int, family string, probability double, similarity double, confirmed boolean, notice string")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in the whole ``documents`` table."""
    return find_licences(read_table(spark, root, "documents"))
