"""Licences of files: from their own notices, or from the nearest licence file above them.

Every passage of a text is compared with licence templates by the cosine of
their term weights, with document frequencies counted over all files. Passages
are lines, blocks, sentences and all runs of terms as long as a template, so a
notice is also found amid other words. Related licences differ in a word or a
version; a passage must have those of its template and none of another's. An
SPDX line names its licence outright. A file
without a notice of its own takes the licence of the nearest directory above
it that holds a licence file.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log, sqrt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogflow.llm.common import map_texts, stored

# Customary notices, and the opening terms of licences that are copied whole.
TEMPLATES = {
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3.",
                 "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
                 "License as published by the Free Software Foundation, either version 3 of the License"],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at"],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License."],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-NC-ND-4.0": ["Licensed under CC BY-NC-ND 4.0.",
                        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0.",
                        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.",
                "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
                "License as published by the Free Software Foundation; either version 2 of the License"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
                "License as published by the Free Software Foundation, either version 3 of the License"],
    "ISC": ["Licensed under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."],
    "LGPL-2.1": ["This work is licensed under the GNU Lesser General Public License, version 2.1.",
                 "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
                 "License as published by the Free Software Foundation; either version 2.1 of the License"],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3.",
                 "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
                 "License as published by the Free Software Foundation, either version 3 of the License"],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
            "files (the Software), to deal in the Software without restriction"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}
TERM = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")
SENTENCE_END = re.compile(r"(?<=[.!?;])\s+|\n[^\S\n]*\n")
SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[A-Za-z0-9.+-]+)*)")
# Parts of a licence's name that tell it from its relatives. Those in OWN_WORDS also occur in any text.
NAME_PART = re.compile(r"lesser|affero|by(-\w+)*|attribution(-\w+)*|[23]-clause|isc|mit|apache|mozilla|\d(\.\d)?")
OWN_WORDS = re.compile(r"by|attribution|\d(\.\d)?")
# The opening of the BSD licences is the same; only the longer one has this clause.
BSD, THIRD_CLAUSE = "BSD-3-Clause", re.compile(r"neither the name|names? of .{0,200}may not be used to endorse", re.I | re.S)
REDISTRIBUTION = re.compile(r"redistribution\s+and\s+use\s+in\s+source\s+and\s+binary", re.I)
LICENCE_FILE = r"(?i)(?:^|/)(?:licen[cs]e|copying|unlicense)(?:[._-][^/]*)?$"


def terms(text: str) -> list[str]:
    return TERM.findall(text.lower())


VOCABULARY = sorted({t for notices in TEMPLATES.values() for notice in notices for t in terms(notice)})


def term_weights(files: DataFrame) -> dict[str, float]:
    """Inverse document frequency of each template term over all files; the key '' holds that of an unseen term."""
    known = frozenset(VOCABULARY)
    found = map_texts(files, ["path"], "text", lambda texts: [(sorted(known.intersection(terms(t))),) for t in texts], "terms array<string>")
    held = {r["term"]: r["count"] for r in found.select(F.explode(F.concat("terms", F.array(F.lit("")))).alias("term")).groupBy("term").count().collect()}
    files_seen = held.pop("", 0)
    return {t: log((1 + files_seen) / (1 + held.get(t, 0))) + 1 for t in VOCABULARY} | {"": log(1 + files_seen) + 1}


class Matcher:
    """Finds the licence whose template is most like a passage of a text."""

    def __init__(self, weights: dict[str, float], least: float) -> None:
        self.weights, self.least = weights, least
        self.templates = []
        for licence, notices in TEMPLATES.items():
            for notice in notices:
                counts = Counter(terms(notice))
                self.templates.append((licence, {t: n * weights[t] for t, n in counts.items()}, self.length(counts, 0), counts.total()))
        self.parts = [frozenset(t for t in template if NAME_PART.fullmatch(t)) for _, template, _, _ in self.templates]
        self.foreign = frozenset(t for parts in self.parts for t in parts if not OWN_WORDS.fullmatch(t))
        self.telling = frozenset(t for _, template, size, _ in self.templates for t in self.telling_terms(template, size))

    def telling_terms(self, template: dict[str, float], size: float) -> list[str]:
        """Terms of which a passage must hold one: the others' share of the template is below the threshold."""
        told, rest = [], size ** 2
        for term, weight in sorted(template.items(), key=lambda x: -x[1]):
            if rest < (self.least * size) ** 2 - 1e-6:
                break
            told.append(term)
            rest -= weight ** 2
        return told

    def length(self, counts: Counter, others: int) -> float:
        return sqrt(sum((n * self.weights[t]) ** 2 for t, n in counts.items()) + others * self.weights[""] ** 2)

    def counted(self, found: list[str]) -> tuple[Counter, int]:
        """How often each template term is among the terms, and how many others there are."""
        counts = Counter(t for t in found if t in self.weights)
        return counts, len(found) - counts.total()

    def best(self, counts: Counter, others: int) -> tuple[float, str | None]:
        """Cosine and licence of the nearest template; (0, None) if none reaches the threshold."""
        known, length = self.length(counts, 0), self.length(counts, others)
        if not counts or known < self.least * length:  # no template can have a greater cosine than this share
            return 0.0, None
        vector = {t: n * self.weights[t] for t, n in counts.items()}
        named = self.foreign & counts.keys()
        scores = ((sum(w * vector.get(t, 0.0) for t, w in template.items()) / (size * length), licence)
                  for (licence, template, size, _), parts in zip(self.templates, self.parts) if parts <= counts.keys() and named <= parts)
        return max((s for s in scores if s[0] >= self.least), default=(0.0, None))

    def best_run(self, found: list[str], best: tuple[float, str | None]) -> tuple[float, str | None]:
        """``best``, or the best match of a run of terms as long as a template if that is greater.

        Running sums give each run's cosine as if no term came twice. It is
        never below the true one, so only runs where it beats the best match
        are compared in full.
        """
        sums = lambda values: np.cumsum(np.fromiter(values, float, len(found) + 1))
        squares = sums([0.0, *(self.weights.get(t, self.weights[""]) ** 2 for t in found)])
        for _, template, size, n in self.templates:
            if len(found) < n or template.keys().isdisjoint(found):
                continue
            shared = sums([0.0, *(template.get(t, 0.0) * self.weights.get(t, 0.0) for t in found)])
            most = (shared[n:] - shared[:-n]) / (size * np.sqrt(squares[n:] - squares[:-n]))
            likely = np.flatnonzero(most >= self.least - 1e-6)
            for at in likely[np.argsort(-most[likely], kind="stable")]:
                if most[at] <= best[0] + 1e-9:
                    break
                match = self.best(*self.counted(found[at:at + n]))
                best = match if match[0] > best[0] + 1e-9 else best
        return best

    def licence_of(self, text: str) -> tuple[str | None, float]:
        """The best match of the text's lines, blocks between empty lines, sentences and runs of terms, and of the whole."""
        if stated := SPDX.search(text):
            return " ".join(stated[1].split()), 1.0
        all_terms = terms(text)
        if self.telling.isdisjoint(all_terms):
            return None, 0.0
        best, block = (0.0, None), []
        for line in [*text.split("\n"), ""]:
            found = terms(line)
            best = max(best, self.best(*self.counted(found or block)), key=lambda x: x[0])
            if found:
                block += found
            else:
                block = []
        for found in [all_terms, *map(terms, SENTENCE_END.split(text))]:
            best = max(best, self.best(*self.counted(found)), key=lambda x: x[0])
        if best[0] < 1 - 1e-9:
            best = self.best_run(all_terms, best)
        if best[1] == BSD and REDISTRIBUTION.search(text) and not THIRD_CLAUSE.search(text):
            return "BSD-2-Clause", min(1.0, best[0])
        return best[1], min(1.0, best[0])


def parent(path: str) -> str:
    """SQL for the directory of a path; '' for the top, null for a null path."""
    return f"regexp_replace({path}, '(?:^|/)[^/]*$', '')"


def scan_licences(files: DataFrame, least: float = 0.75) -> DataFrame:
    """file_id, path, licence, score and ``licence_dir`` of every file.

    licence_dir is null for a file with a notice of its own; else it names the
    directory that the licence comes from. Files with neither have a null
    licence. If a directory holds several licence files, the best match counts,
    then the first name. A null path inherits nothing; null and empty texts
    have no notice; repeated rows come back as given.
    """
    matcher = Matcher(term_weights(files), least)
    own = stored(map_texts(files, ["file_id", "path"], "text", lambda texts: [matcher.licence_of(t) for t in texts],
                           "licence string, score double").withColumn("dir", F.expr(parent("path"))), "licences")
    dirs = (own.where(F.col("path").rlike(LICENCE_FILE) & F.col("licence").isNotNull())
            .groupBy("dir").agg(F.min(F.struct(-F.col("score"), "path", "licence")).alias("first"))
            .selectExpr("dir licence_dir", "first.licence dir_licence"))
    # Every directory that needs a licence, beside each directory above it.
    above = (own.where("licence is null and dir is not null").select("dir").distinct()
             .selectExpr("dir", "split(dir, '/') names")
             .selectExpr("dir", "explode(sequence(0, size(names))) depth", "names")
             .selectExpr("dir", "depth", "array_join(slice(names, 1, depth), '/') licence_dir"))
    nearest = (above.join(dirs, "licence_dir").groupBy("dir")
               .agg(F.max(F.struct("depth", "licence_dir", "dir_licence")).alias("found"))
               .selectExpr("dir", "found.licence_dir", "found.dir_licence"))
    return own.join(nearest, "dir", "left").selectExpr(
        "file_id", "path", "coalesce(licence, dir_licence) licence", "score", "if(licence is null, licence_dir, null) licence_dir")
