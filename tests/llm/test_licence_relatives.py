"""Notices of related licences keep apart. The notices follow the licences' usual wording."""

from turnstile.llm import licences

EXPECTED = {
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation.": ["lgpl"],
    "This program is licensed under the GNU Affero General Public License, version 3.": ["agpl"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl"],
    "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": ["cc-by-nd"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": ["cc-by"],
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["cc-by-sa"],
    "Licensed under the BSD 2-Clause License.": ["bsd"],
    "Licensed under the ISC License.": ["isc"],
    "Made available under the terms of the Eclipse Public License 2.0.": ["epl"],
    "SPDX-License-Identifier: MIT": ["mit"],
    "SPDX-License-Identifier: CC-BY-NC-4.0": ["cc-by-nc"],
    "This code is not released under the MIT License.": [],
    "Released under the MIT License.": ["mit"],
}


def test_each_notice_gives_its_own_family(spark):
    plain = [f"Paragraph {k} speaks of other things, such as the weather in town." for k in range(200)]
    rows = list(enumerate([*EXPECTED, *plain, "SPDX-License-Identifier: MIT", None]))
    # Columns named like the operator's own, and a repeated row.
    docs = spark.createDataFrame([(k, t, "x", 1, "y") for k, t in [*rows, rows[0]]], "doc_id long, text string, family string, lines int, words string")
    found = licences.licence_report(docs).collect()
    assert len(found) == len(rows) + 1
    got = {r.doc_id: r.families for r in found}
    assert {notice: got[k] for k, notice in enumerate(EXPECTED)} == EXPECTED
    assert all(got[k] == [] for k in range(len(EXPECTED), len(EXPECTED) + len(plain)))
