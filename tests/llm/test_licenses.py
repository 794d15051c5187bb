"""Licence texts, headers and tags as they stand in files. The holders' names are made up."""

import math
import re
from collections import Counter

import pytest

from heatline.llm import licenses
from heatline.llm.license_texts import BSD_COPIES, BSD_GRANT, BSD_NAMES, MIT_CONDITIONS, MIT_GRANT, MIT_NOTICE, MIT_WARRANTY, RESERVED


def test_usual_texts_headers_and_tags_are_told_apart(spark):
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version.
#
import os"""
    files = {
        "mit/LICENSE": ("MIT", f"MIT License\n\nCopyright (c) 2020 A. Holder\n\n{MIT_GRANT}{MIT_CONDITIONS}\n\n{MIT_NOTICE}\n\n{MIT_WARRANTY}"),
        "bsd2/LICENSE": ("BSD-2-Clause", f"Copyright 2020 A. Holder\nAll rights reserved.\n\n{BSD_GRANT}\n\n{BSD_COPIES}"),
        "bsd3/LICENSE": ("BSD-3-Clause", f"Copyright 2020 A. Holder\nAll rights reserved.\n\n{BSD_GRANT}\n\n{BSD_COPIES}\n\n{BSD_NAMES}"),
        "apache/LICENSE": ("Apache-2.0", "      Apache License\n   Version 2.0, January 2004\n http://www.apache.org/licenses/\n\n   TERMS AND CONDITIONS"),
        "gpl/COPYING": ("GPL-3.0-only", f"  GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\nPreamble\n\n{gpl.format(3)}"),
        "a/2.py": ("GPL-2.0-or-later", gpl.format(2)), "a/3.py": ("GPL-3.0-or-later", gpl.format(3)),
        "a/notice": ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
        "a/tag.c": ("MIT", "/* SPDX-License-Identifier: MIT */"), "a/tags.c": ("MIT OR Apache-2.0", "// SPDX-License-Identifier: MIT OR Apache-2.0\nint x;"),
        "a/own": (RESERVED, "text\nAll rights reserved.\ntext"), "a/holder": (RESERVED, "Copyright (c) 2020 A. Holder, Inc. All rights reserved."),
        "a/none": (None, "They reserved all rights to the licensed seats."),
    }
    rows = licenses.scan_licenses(spark.createDataFrame([(path, text) for path, (_, text) in files.items()], "path string, text string")).collect()
    assert {r["path"]: r["license"] for r in rows} == {path: name for path, (name, _) in files.items()}


def test_an_unknown_licence_file_ends_the_search(spark):
    files = [("LICENSE", "Licensed under the Apache License, Version 2.0."), ("x.py", ""), ("vendor/LICENSE", "Ask A. Holder before any use."), ("vendor/lib/x.py", "")]
    rows = licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r["path"]: (r["license"], r["found_in"]) for r in rows} == {
        "LICENSE": ("Apache-2.0", "LICENSE"), "x.py": ("Apache-2.0", ""), "vendor/LICENSE": (None, "vendor"), "vendor/lib/x.py": (None, "vendor")}


def plain_cosines(text):
    """The cosine of a text to every template, from plain TF-IDF vectors."""
    templates = [(name, set(re.findall("[a-z0-9]+", t.lower()))) for name, texts in licenses.TEMPLATES.items() for t in texts]
    holders, words = Counter(w for _, c in templates for w in c), set(re.findall("[a-z0-9]+", text.lower()))

    def product(common):
        return sum((math.log((1 + len(templates)) / (1 + holders[w])) + 1) ** 2 for w in common)

    for name, c in templates:
        if len(words & c) > 1 and not any(w.isdigit() and int(w) and w not in words for w in c):
            yield product(words & c) / math.sqrt(product(words) * product(c)), name


def test_notices_are_found_wherever_their_cosine_is_high_enough(spark):
    """Templates with every single word left out, and with others put in, against all cosines."""
    notices = {"Released under the BSD Zero Clause", "the of and to", "mit", "Some text that has nothing to do with it", ""}
    for template in [t for texts in licenses.TEMPLATES.values() for t in texts if len(t) < 90 and "reserved" not in t]:
        words = template.split()
        notices |= {" ".join(words[:n] + words[n + 1:]) for n in range(len(words))} | {f"{template} so there {template}", f"{template} of some other words"}
    notices = {text: max(plain_cosines(text), default=(0, None)) for text in notices}
    files = {f"{n}/x": text for n, text in enumerate(notices)}
    rows = {files[row["path"]]: row for row in licenses.scan_licenses(spark.createDataFrame(list(files.items()), "path string, text string")).collect()}
    assert rows.keys() == notices.keys()
    for text, row in rows.items():
        cosine, _ = notices[text]
        if abs(cosine - licenses.LEAST_COSINE) > 1e-9:
            assert (row["license"] is not None) == (cosine > licenses.LEAST_COSINE), (text, row, cosine)
    named = rows["Released under the BSD Zero Clause"]
    assert (named["license"], named["found_by"]) == ("0BSD", "cosine") and named["similarity"] == pytest.approx(notices["Released under the BSD Zero Clause"][0])


def test_long_licence_files_are_compared_as_a_whole(spark):
    text = "\n".join(f"{MIT_GRANT}{MIT_CONDITIONS} {MIT_NOTICE} {MIT_WARRANTY}".split(" ")) + "\n"
    row, = licenses.scan_licenses(spark.createDataFrame([("LICENSE", text * 5)], "path string, text string")).collect()
    assert row["license"] == "MIT" and row["similarity"] == pytest.approx(1)
