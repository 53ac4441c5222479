"""Test license detection on common notice formats. The works and copyright holders are fictional."""

import random
import re

from ridetide.llm.license_rules import RULES, SENTENCES
from ridetide.llm.licenses import with_licenses
from tests.comparing import values
from tests.llm import samples

BSD = """ * 1. Redistributions of source code must retain the above copyright notice, this
 *    list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice,
 *    this list of conditions and the following disclaimer in the documentation
 *    and/or other materials provided with the distribution.
{}
 * THIS SOFTWARE IS PROVIDED BY EXAMPLE WORKS "AS IS" AND ANY EXPRESS OR IMPLIED
 * WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
 * MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""

ENDORSEMENT = """ * 3. Neither the name of Example Works nor the names of its contributors may be used to endorse
 *    or promote products derived from this software without specific prior written permission."""

NOTICES = {
    "Some prose. Released under the MIT License. More prose.": ["MIT"],
    "a menu | without | an end\nLicensed under CC BY-NC 4.0.\nnext line": [
        "CC-BY-NC-4.0"
    ],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0"
    ],
    "The code is distributed under the terms of the GPLv2": ["GPL-2.0"],
    "// SPDX-License-Identifier: LGPL-2.1-or-later\nint x;": ["LGPL-2.1"],
    '# Licensed under the Apache License,\r\n# Version 2.0 (the "License");': [
        "Apache-2.0"
    ],
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": [
        "MPL-2.0"
    ],
    "It is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": [
        "CC-BY-SA-4.0"
    ],
    "© 2031 Example Works, ALL RIGHTS RESERVED": ["All-Rights-Reserved"],
    "All rights reserved. Released under the MIT licence.": [
        "MIT",
        "All-Rights-Reserved",
    ],
    "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public"
    " License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any"
    " later version.": ["GPL-3.0"],
    BSD.format(ENDORSEMENT): ["BSD-3-Clause"],
    BSD.format(" *"): ["BSD-2-Clause"],
    "This is not released under the MIT License. She studied at MIT. Are all rights reserved for us?": [],
    "Licensed under the Apache License, Version 1.1.": [],
}


def make_license_text(*sentence_ids: str) -> str:
    return " ".join(
        f"{SENTENCES.get(sentence_id, ['Something else'])[0]}."
        for sentence_id in sentence_ids
    )


def test_detects_common_license_notices(spark):
    result_df = with_licenses(samples.documents(spark, NOTICES))
    assert dict(values(result_df, "text", "licenses")) == NOTICES
    assert not re.findall("Python|Arrow|Pandas", samples.get_physical_plan(result_df))


def test_rules_match_sentences_only_in_order_and_within_max_gap(spark):
    near, far = (
        make_license_text("mit:notice", *["other"] * gap, "mit:as-is") for gap in (1, 2)
    )
    texts = [
        *(make_license_text(*rule.sentences) for rule in RULES),
        near,
        far,
        make_license_text("mit:as-is", "mit:notice"),
    ]
    actual = with_licenses(samples.documents(spark, texts)).orderBy("doc_id").collect()
    expected = [
        *(rule[:2] for rule in RULES),
        ("MIT", "permissive"),
        (None, None),
        (None, None),
    ]
    assert [(row.license, row.license_category) for row in actual] == expected
    assert actual[-1].license_sentences == ["mit:as-is", "mit:notice"]


def test_scans_full_text_of_edge_case_rows(spark):
    long_text = f"{samples.prose(random.Random(1), 100_000)}\nAll rights reserved."
    rows = [
        *enumerate(samples.EDGE_CASE_TEXTS),
        (None, long_text),
        *[(7, "Released under CC0")] * 2,
    ]
    docs = samples.with_conflicting_columns(
        samples.table(spark, "documents", rows), "license", "sentence"
    )
    actual = values(with_licenses(docs), "license", "sentence")
    expected = [None] * len(samples.EDGE_CASE_TEXTS) + [
        "All-Rights-Reserved",
        "CC0-1.0",
        "CC0-1.0",
    ]
    assert actual == [(license_id, "mine") for license_id in expected]
