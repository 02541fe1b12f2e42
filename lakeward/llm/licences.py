"""Licences of files, from their own notices or from the nearest directory that has one.

A file's lines and paragraphs are compared with templates of licence notices,
titles and file headers, and whole files and comment blocks with full licence
texts, by the cosine of their TF-IDF vectors.  A repeated word counts by the logarithm
of its number, so that the likes of "the" do not decide about long texts.
Each file is scored inside its row; only its path and best match are shuffled.
Licence files (``LICENSE``,
``COPYING`` and the like) also speak for their directory: a file without a
notice inherits from the nearest directory above it.  Everything is a
DataFrame expression.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from itertools import accumulate, groupby
from math import log, sqrt
from operator import or_
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Licence notices as their publishers recommend them, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
}
_GNU = (
    "This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General Public License"
    " as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)
# Titles of licence files, and the paragraphs of the standard file headers that name the licence.
HEADERS = {
    "Apache-2.0": (
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'
        " You may obtain a copy of the License at",
    ),
    "MIT": ("MIT License", "The MIT License (MIT)"),
    "GPL-2.0": ("GNU GENERAL PUBLIC LICENSE Version 2, June 1991", _GNU.format(what="program", kind="", version=2)),
    "GPL-3.0": ("GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007", _GNU.format(what="program", kind="", version=3)),
    "LGPL-2.1": ("GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999", _GNU.format(what="library", kind="Lesser ", version=2.1)),
    "LGPL-3.0": ("GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007", _GNU.format(what="library", kind="Lesser ", version=3)),
    "AGPL-3.0": ("GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007", _GNU.format(what="program", kind="Affero ", version=3)),
    "MPL-2.0": (
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed"
        " with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International Public License",),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0 International Public License",),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0 International Public License",),
}
# Full texts, without the lines that name a copyright holder.
TEXTS = {p.stem: p.read_text("utf-8") for p in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))}
# Every full text has one of these.
_LEGAL = r"(?i)licen[cs]e|hereby\s+granted|redistribution"
COSINE = 0.8
WORD = r"[a-z0-9]+(?:\.[0-9]+)*"
LICENCE_FILE = r"(?i)(^|/)(un)?(licen[cs]e|copying|notice)([._-][^/]*)?$"


# Words of the templates that texts of any kind hold too, the most frequent first.
_USUAL = (
    "the of and to a in is that for it as with on this or not be by at you from was if can any may your file work use later form free"
    " under 2 3 v however either except copy source code program version public software general terms subject option above"
).split()


class _Templates:
    """Weights of the templates' words."""

    def __init__(self, templates: Iterable[tuple[str, str]], cosine: float):
        words = {(name, n): Counter(re.findall(WORD, text.lower())) for n, (name, text) in enumerate(templates)}
        seen = Counter(w for counts in words.values() for w in counts)
        # A word that no template holds weighs the most.
        self.unseen = log(1 + len(words)) + 1
        self.idf = {w: log((1 + len(words)) / (1 + n)) + 1 for w, n in seen.items()}
        self.names = list(words)
        self.weights = {}
        # A passage that reaches the cosine holds at least one of these words:
        # the template's other words together weigh too little.
        self.telling: set[str] = set()
        # It also holds at least so many of the template's words: fewer weigh too little, even the heaviest.
        self.least: dict[tuple[str, int], int] = {}
        for name, counts in words.items():
            raw = {w: (1 + log(n)) * self.idf[w] for w, n in counts.items()}
            length = sqrt(sum(x * x for x in raw.values()))
            self.weights[name] = {w: x / length for w, x in raw.items()}
            heaviest = accumulate(sorted((x * x for x in self.weights[name].values()), reverse=True))
            self.least[name] = 1 + sum(x < cosine * cosine - 1e-9 for x in heaviest)
            common = 0.0
            rank = lambda w: _USUAL.index(w) if w in _USUAL else len(_USUAL) + w.startswith("licen")
            for w in sorted(raw, key=lambda w: (rank(w), w)):
                common += self.weights[name][w] ** 2
                if common >= cosine * cosine - 1e-9:
                    self.telling.add(w)


_BLOCK = r"\r?\n[ \t]*\r?\n"
# Lines of comment marks alone also end a paragraph.
_PARAGRAPH = r"\r?\n[ \t/*#;%!-]*(?=\r?\n)"


def _may_match(words: F.Column, known: _Templates) -> F.Column:
    """Whether ``words`` hold enough of any template's words."""
    literal = lambda each: F.split(F.lit(" ".join(sorted(each))), " ")
    # Bound to a variable, so that the words are taken from the text once.
    shared = F.transform(F.array(words), lambda w: F.array_intersect(w, literal(known.idf)))
    return F.exists(
        shared, lambda w: reduce(or_, [F.size(F.array_intersect(w, literal(known.weights[t]))) >= n for t, n in known.least.items()])
    )


def _let(value: F.Column, body: Callable[[F.Column], F.Column]) -> F.Column:
    """``body(value)``, with ``value`` worked out once per row however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _counted(words: F.Column) -> F.Column:
    """``array<(word, n)>``: the different words of an array and how often each occurs."""
    firsts = lambda w: F.filter(F.transform(w, lambda x, i: F.when((i == 0) | (F.get(w, i - 1) != x), i)), lambda i: i.isNotNull())
    runs = lambda w, first: F.transform(
        first, lambda i, k: F.struct(F.get(w, i).alias("word"), (F.coalesce(F.get(first, k + 1), F.size(w)) - i).alias("n"))
    )
    return _let(F.sort_array(words), lambda w: _let(firsts(w), lambda first: runs(w, first)))


def _best_match(words: F.Column, known: _Templates) -> F.Column:
    """``(score, licence)`` of the template nearest to ``words``, found inside the row."""
    table = {w: {"idf": idf, "t": [known.weights[t].get(w, 0.0) for t in known.names]} for w, idf in known.idf.items()}
    weights = F.from_json(F.lit(json.dumps(table)), "map<string, struct<idf: double, t: array<double>>>")
    names = F.array(*[F.lit(name) for name, _ in known.names])

    def add(total: F.Column, term: F.Column) -> F.Column:
        tf = 1 + F.log(term["n"].cast("double"))
        seen = lambda k: F.struct(
            (total["square"] + F.pow(tf * F.coalesce(k["idf"], F.lit(known.unseen)), F.lit(2.0))).alias("square"),
            F.when(k.isNull(), total["dots"]).otherwise(F.zip_with(total["dots"], k["t"], lambda d, t: d + tf * k["idf"] * t)).alias("dots"),
        )
        return _let(F.try_element_at(weights, term["word"]), seen)

    start = F.struct(F.lit(0.0).alias("square"), F.array_repeat(F.lit(0.0), len(known.names)).alias("dots"))
    nearest = lambda total: F.array_max(
        F.transform(total["dots"], lambda d, i: F.struct((d / F.sqrt(total["square"])).alias("score"), F.get(names, i).alias("licence")))
    )
    return F.aggregate(_counted(words), start, add, nearest)


def own_licences(
    files: DataFrame, path: str = "path", text: str = "text", templates: Mapping[str, str] = TEMPLATES, cosine: float = COSINE,
    headers: Mapping[str, Iterable[str]] = HEADERS, texts: Mapping[str, str] = TEXTS,
) -> DataFrame:
    """``(path, licence, score)`` of the files that hold a licence or a notice: the best match of each.

    Passages are single lines and whole paragraphs, so notices wrapped over
    several lines count too.  Only passages with a telling word are compared.
    Files without a text have no licence, and rows that repeat a path share the
    best match of any of them.
    Whole files and comment blocks are compared with the full texts; such a
    match goes before one with a notice, as licences name others.
    """
    notices = _Templates([*templates.items(), *((name, t) for name, each in headers.items() for t in each)], cosine)
    full = _Templates(texts.items(), cosine)
    by_letter = groupby(sorted(notices.telling), lambda w: w[0])
    telling = r"(?i)(?<![a-z0-9])(?:" + "|".join(f"{c}(?:{'|'.join(re.escape(w[1:]) for w in each)})" for c, each in by_letter) + ")(?![a-z0-9])"
    words = lambda passage: F.transform(F.regexp_extract_all(passage, F.lit("(?i)" + WORD), F.lit(0)), F.lower)

    def best(passages: Callable[[F.Column], F.Column], telling: str, known: _Templates, whole: int) -> F.Column:
        """The best match among the passages of a text, all within the row."""

        some = F.transform(F.filter(passages(F.col("text")), lambda p: p.rlike(telling)), words)
        scored = F.transform(F.filter(some, lambda w: _may_match(w, known)), lambda w: _best_match(w, known))
        found = F.when(F.col("text").rlike(telling), F.array_max(F.filter(scored, lambda m: m["score"] >= cosine)))
        return _let(found, lambda m: F.when(m.isNotNull(), F.struct(F.lit(whole).alias("whole"), m.alias("best"))))

    blocks = best(lambda t: F.array_union(F.array(t), F.split(t, _BLOCK)), _LEGAL, full, 1)
    lines = best(lambda t: F.array_union(F.array_union(F.split(t, r"\r?\n"), F.split(t, _BLOCK)), F.split(t, _PARAGRAPH)), telling, notices, 0)
    return (
        files.where(F.col(path).isNotNull())
        .select(F.col(path).alias("path"), F.col(text).alias("text"))
        .select("path", F.explode(F.filter(F.array(F.coalesce(blocks, lines)), lambda m: m.isNotNull())).alias("found"))
        .groupBy("path")
        .agg(F.max("found").alias("found"))
        .select("path", "found.best.licence", F.round("found.best.score", 9).alias("score"))
    )


def _directory(path) -> F.Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def file_licences(
    files: DataFrame, path: str = "path", text: str = "text", templates: Mapping[str, str] = TEMPLATES, cosine: float = COSINE
) -> DataFrame:
    """``(path, licence, score, licence_from)``: one row per row of ``files``.

    ``licence_from`` is the file itself or the directory it inherits from; all
    three are NULL where neither has a licence.  Of several licence files in a
    directory, the best match speaks for it, then the last by name.  Rows
    without a path have no licence.  Rows that repeat a path share the best
    notice found in any of them.

    Directories are matched with their ancestors once each, not once per file.
    """
    own = own_licences(files, path, text, templates, cosine).checkpoint()
    granted = (
        own.where(F.col("path").rlike(LICENCE_FILE))
        .groupBy(_directory("path").alias("above"))
        .agg(F.max(F.struct("score", "licence")).alias("grant"))
    )
    names = files.select(F.col(path).alias("path"))
    folders = names.where("path IS NOT NULL").select(_directory("path").alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.concat_ws("/", F.slice(parts, 1, n)))
    inherited = (
        folders.select("folder", F.explode(F.array_distinct(above)).alias("above"))
        .join(granted, "above")
        .groupBy("folder")
        .agg(F.max_by(F.struct("grant", "above"), F.length("above")).alias("from"))
    )
    return (
        names.withColumn("folder", _directory("path"))
        .join(own, "path", "left")
        .join(inherited, "folder", "left")
        .select(
            "path",
            F.coalesce("licence", "from.grant.licence").alias("licence"),
            F.coalesce("score", "from.grant.score").alias("score"),
            F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("from.above")).alias("licence_from"),
        )
    )
