"""Tests for license detection. Notices use standard license wording with fictional copyright holders."""

import pytest

from flightlake.llm.licenses import detect_licenses, scan_licenses
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, table

BSD_HEADER = """/*
 * Copyright (c) 2020 Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice, this list of conditions and the following disclaimer.
 {}
 * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS".
 */"""
NON_ENDORSEMENT_CLAUSE = """* 3. Neither the name of Example nor the names of its contributors may be used to endorse
 *    or promote products derived from this software without specific prior written permission."""

MIT = """# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software and associated documentation files, to deal in the Software.
#
# The above copyright notice and this permission notice shall be included in
# all copies or substantial portions of the Software.
#
# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""

LGPL = """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser
General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your
option) any later version."""


@pytest.mark.parametrize(
    "text, wanted",
    [
        (BSD_HEADER.format("*"), ["BSD-2-Clause"]),
        (BSD_HEADER.format(NON_ENDORSEMENT_CLAUSE), ["BSD-3-Clause"]),
        (MIT, ["MIT"]),
        (LGPL, ["LGPL-2.1-or-later"]),
        ("junk*** without a stop\nRELEASED UNDER THE MIT LICENCE", ["MIT"]),
        ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            ["GPL-3.0-only"],
        ),
        (
            "Released under AGPLv3 or later. Also available under CC BY-SA 4.0.",
            ["AGPL-3.0-or-later", "CC-BY-SA-4.0"],
        ),
        (
            "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 License.",
            ["CC-BY-NC-ND-3.0"],
        ),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            ["MPL-2.0"],
        ),
        ("Provided under the 3-clause BSD license.", ["BSD-3-Clause"]),
        ("// SPDX-License-Identifier: MIT OR Apache-2.0", ["MIT OR Apache-2.0"]),
        ("© 2024 Example. All rights reserved.", ["LicenseRef-All-Rights-Reserved"]),
        (
            "This is not licensed under the MIT License. My driving licence is under the mitten.",
            [],
        ),
    ],
)
def test_detects_license_notices(text, wanted):
    assert [finding.license for finding in detect_licenses(text)[0]] == wanted


def test_unknown_or_reordered_clauses_match_no_rule():
    findings, unmatched = detect_licenses(
        BSD_HEADER.format("* 3. Use on Mondays is forbidden.").replace(
            "All rights reserved.", ""
        )
    )
    assert (findings, unmatched) == (
        [],
        ["AsIs", "BsdBinary", "BsdGrant", "BsdSource", "Copyright"],
    )
    assert detect_licenses("\n\n".join(reversed(MIT.split("\n#\n"))))[0] == []


def test_edge_case_rows_and_notice_at_end_of_long_text(spark):
    notice = "Released under the MIT License."
    long_text = f"🙂 {generate_text(1, 100_000)}.{' ' * 100_000}{notice}"
    actual = scan_licenses(
        table(spark, [*EDGE_CASE_ROWS, (1, long_text), (2, BSD_HEADER.format("*"))])
    ).collect()
    assert [tuple(row) for row in actual[:-2]] == [
        (doc_id, [], [], []) for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert [
        (name, long_text[start:end]) for name, start, end in actual[-2].findings
    ] == [("MIT", notice)]
    assert actual[-1].licenses == ["BSD-2-Clause"]
    assert scan_licenses(table(spark, [])).isEmpty()
