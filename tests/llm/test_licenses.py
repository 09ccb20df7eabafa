"""Test license detection on synthetic documents. The notices quote well-known public licenses."""

from __future__ import annotations

from shiftbite.llm import licenses
from shiftbite.llm.license_rules import RULES
from tests.comparison import values
from tests.llm.corpora import create_documents_df, prose

BSD = [
    "Redistribution and use in source and binary forms, with or without\nmodification, are"
    " permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice, this list of"
    " conditions and the following disclaimer.",
    "2. Redistributions in binary form must reproduce the above copyright\n   notice.",
    "3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse"
    " or promote products derived from this software without specific prior written permission.",
]
MIT = (
    " * Permission is hereby granted, free of charge, to any person\n * obtaining a copy of this"
    " software, subject to the following conditions:\n *\n * The above copyright notice and this"
    " permission notice shall be\n * included in all copies."
)
GPL = (
    "# This program is free software; you can redistribute it and/or modify it under the terms of"
    "\n# the GNU General Public License as published by the Free Software Foundation; either"
    " version 2\n# of the License, or (at your option) any later version."
)
NOTICES = [
    ("\n\n".join(["Copyright Example. All rights reserved.", *BSD]), "BSD-3-Clause"),
    ("\n".join(BSD[:3]), "BSD-2-Clause"),
    ("\n\n".join(reversed(BSD)), "UNKNOWN"),
    (MIT, "MIT"),
    (GPL, "GPL-2.0"),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        "GPL-3.0",
    ),
    ("Distributed under the GNU Lesser General Public Licence v2.1", "LGPL-2.1"),
    ("Released under the GPL.", "GPL"),
    ('Licensed under the Apache License, Version 2.0 (the "License");', "Apache-2.0"),
    ("It is subject to the terms of the Mozilla Public License, v. 2.0.", "MPL-2.0"),
    ("// SPDX-License-Identifier: MIT\nint main", "MIT"),
    ("junk### RELEASED UNDER THE MIT LICENSE", "MIT"),
    ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
    (
        "Licensed under a Creative Commons Attribution-ShareAlike 3.0 License.",
        "CC-BY-SA-3.0",
    ),
    ("Available under CC BY.", "CC-BY"),
    ("All rights reserved.", "All-Rights-Reserved"),
    ("This is not licensed under the MIT License.", "UNKNOWN"),
    ("She studied at MIT and was right to stand under the Apache helicopter.", "NONE"),
]
GRANT_PHRASES = [
    *(f"{verb} under" for verb in ("Licensed", "Released", "Distributed", "Published")),
    *(f"{verb} under the" for verb in ("Available", "Provided", "You may modify it")),
    "SPDX-License-Identifier:",
    "This file is subject to the terms of the",
    "This work is governed by",
]
LICENSE_NAMES = [rule.license for rule in RULES if rule.sequence.startswith("grant_")]


def test_detects_license_from_sentence_sequence(spark):
    texts = [
        f"{prose(seed)}\n{notice}\n\n{prose(seed)}"
        for seed, (notice, _) in enumerate(NOTICES)
    ]
    result_df = licenses.scan_licenses(create_documents_df(spark, texts))
    assert values(result_df, "license", by="doc_id") == [name for _, name in NOTICES]


def test_keyword_prefilter_keeps_all_license_grants(spark):
    docs = create_documents_df(
        spark, [f"{grant} {name}." for grant in GRANT_PHRASES for name in LICENSE_NAMES]
    )
    filtered, unfiltered = (
        values(result_df, "license", "sentence_ids", "permissive", by="doc_id")
        for result_df in (
            licenses.scan_licenses(docs),
            licenses.scan_licenses(docs, cues=[""]),
        )
    )
    assert filtered == unfiltered
    assert [row[0] for row in filtered] == LICENSE_NAMES * len(GRANT_PHRASES)


def test_restrictive_license_overrides_permissive_license(spark):
    text = "Released under the MIT License. This work is governed by CC BY-NC 4.0."
    result_df = licenses.scan_licenses(create_documents_df(spark, [text]))
    assert values(result_df, "licenses", "permissive") == [
        (["CC-BY-NC-4.0", "MIT"], False)
    ]


def test_handles_edge_case_rows_and_multiple_licenses(spark):
    dual_license_text = (
        "Released under the MIT License\nLicensed under the GPLv3. Released under MIT."
    )
    trailing_notice_text = prose(1, 20_000) + " Released under the ISC licence."
    rows = [
        (None, None, None, None),
        (1, ""),
        (2, dual_license_text),
        (2, dual_license_text),
        (3, trailing_notice_text),
    ]
    result_df = licenses.scan_licenses(create_documents_df(spark, rows))
    assert values(result_df, "licenses", "category", "permissive", by="doc_id") == [
        *[([], "none", False)] * 2,
        *[(["GPL-3.0", "MIT"], "copyleft", False)] * 2,
        (["ISC"], "permissive", True),
    ]
    assert licenses.scan_licenses(create_documents_df(spark, [])).isEmpty()
