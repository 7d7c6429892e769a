from __future__ import annotations

from smogflow.llm.licences import TEMPLATES, VOCABULARY, Matcher, scan_licences
from tests.llm.conftest import made_up_text


def test_own_notices_and_nearest_licence_file(spark):
    rows = [(1, "LICENSE", "Released under the MIT License."), (2, "a/b/COPYING.txt", made_up_text(1, 9) + "\nLicensed under the Apache License, Version 2.0."),
            (3, "a/x.txt", made_up_text(2, 50)), (4, "a/b/c/d/y.txt", made_up_text(3, 50)),
            (5, "a/b/z.txt", made_up_text(4, 50) + "\nThis work is licensed under the GNU General Public License,\nversion 3.\n\n" + made_up_text(5, 50)),
            (6, None, made_up_text(6, 50)), (7, "ab/x.txt", None), (7, "ab/x.txt", None), (8, "a/b", "")]
    files = spark.createDataFrame(rows, "file_id long, path string, text string").selectExpr("*", "1 dir")
    got = sorted((r.file_id, r.licence, r.licence_dir) for r in scan_licences(files).collect())
    assert got == [(1, "MIT", None), (2, "Apache-2.0", None), (3, "MIT", ""), (4, "Apache-2.0", "a/b"), (5, "GPL-3.0", None),
                   (6, None, None), (7, "MIT", ""), (7, "MIT", ""), (8, "MIT", "")]
    assert scan_licences(files.limit(0)).count() == 0


def test_notices_amid_other_words(spark):
    words = made_up_text(6, 400).split()
    notices = [(licence, notice) for licence, several in TEMPLATES.items() for notice in several]
    rows = [(0, "LICENSE", "Licensed under the Apache License, Version 2.0."),
            (1, "a/x.txt", "Copyright (c) Acme Corporation. Licensed under the MIT License."),
            (2, "a/y.txt", "Page 7 of 9 " + " ".join(words[:90]) + " released under the\nMIT license " + " ".join(words[90:])),
            (3, "a/z.txt", " ".join(words[:200]) + " under the license of the city " + " ".join(words[200:]))]
    rows += [(10 + i, f"b/{i}.txt", " ".join([*words[:50 + i], notice, *words[50 + i:]])) for i, (_, notice) in enumerate(notices)]
    got = {r.file_id: (r.licence, r.licence_dir) for r in scan_licences(spark.createDataFrame(rows, "file_id long, path string, text string")).collect()}
    assert got == {0: ("Apache-2.0", None), 1: ("MIT", None), 2: ("MIT", None), 3: ("Apache-2.0", ""),
                   **{10 + i: (licence.replace("BSD-3", "BSD-2") if notice.startswith("Redistribution") else licence, None)
                      for i, (licence, notice) in enumerate(notices)}}


def test_relatives_are_told_apart():
    matcher = Matcher({t: 1.0 for t in VOCABULARY} | {"": 5.0}, 0.75)
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
    wanted = {
        "Licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0",
        "This work is licensed under the GNU Affero General Public License, version 3.": "AGPL-3.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "Licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0", "Licensed under CC BY 4.0.": "CC-BY-4.0",
        bsd + ": keep this notice.": "BSD-2-Clause", bsd + ": keep this notice. Neither the name of Acme may be used.": "BSD-3-Clause",
        "Released under the ISC License.": "ISC", "# SPDX-License-Identifier: MIT\nimport os": "MIT",
        "/* SPDX-License-Identifier: Zlib OR  GPL-2.0-only */": "Zlib OR GPL-2.0-only",
        "Licensed under the Apache License, Version 1.1.": None, "Licensed under CC BY-XY 4.0.": None, "Licensed under the Acme License.": None,
        "This work is licensed under the GNU Lesser General Public License, version 9.": None}
    assert {text: matcher.licence_of(text)[0] for text in wanted} == wanted
