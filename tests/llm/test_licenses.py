import textwrap

import pytest

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    apply_text_function,
    index_by_doc_id,
    generate_text,
    sample,
)
from tests.support import get_sample_dir
from tickloom.llm.licenses import (
    license_findings,
    match_rules,
    scan_licenses,
    extract_sentence_identifiers,
)

# Excerpts from public licenses, with a fictitious copyright holder.
COPYRIGHT_NOTICE = "Copyright (c) 2020 Example Ltd. All rights reserved.\n\n"
BSD_TEXT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met: 1. Redistributions of source code must retain"
    " the above copyright notice, this list of conditions and the following disclaimer. 2."
    " Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation."
)
BSD_ADVERTISING_CLAUSE = (
    " 3. All advertising materials mentioning features or use of this software must display the"
    " following acknowledgement: This product includes software developed by Example Ltd."
)
BSD_ENDORSEMENT_CLAUSE = (
    " 3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse"
    " or promote products derived from this software without specific prior written permission."
)
MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    ' and associated documentation files (the "Software"), to deal in the Software without'
    " restriction, subject to the following conditions: "
)
MIT_CONDITION = (
    "The above copyright notice and this permission notice shall be included in all copies or"
    " substantial portions of the Software. "
)
MIT_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND. '
ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
    " without fee is hereby granted"
)
ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies."
GNU_NOTICE_TEMPLATE = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the"
    " GNU {} Public License as published by the Free Software Foundation; {}."
)
OR_LATER_CLAUSE = (
    "either version 2.1 of the License, or (at your option) any later version"
)
LGPL_TITLE = "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007. "
VERBATIM_COPY_CLAUSE = "Everyone is permitted to copy and distribute verbatim copies of this license document. "
APACHE_TEXT = (
    "Apache License Version 2.0, January 2004 TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND"
    " DISTRIBUTION 1. Definitions."
)
PSF_TEXT = (
    "The GPL-compatible licenses make it possible to combine Python with other software that is"
    " released under the GPL. 1. This LICENSE AGREEMENT is between the Python Software Foundation"
    " and the Licensee. 2. PSF hereby grants Licensee a nonexclusive, royalty-free, world-wide"
    " license to reproduce Python."
)

LICENSE_CASES = [
    (LGPL_TITLE + VERBATIM_COPY_CLAUSE, ["LGPL-3.0-only"]),
    (VERBATIM_COPY_CLAUSE + LGPL_TITLE, ["NOASSERTION"]),
    (APACHE_TEXT, ["Apache-2.0"]),
    (PSF_TEXT, ["PSF-2.0"]),
    (
        "The contents of this file are subject to the Mozilla Public License 1.1.",
        ["MPL-1.1"],
    ),
    (
        COPYRIGHT_NOTICE
        + "Use of this source code is governed by a BSD-style license.",
        ["LicenseRef-BSD"],
    ),
    ('{"name": "example", "license": "ISC"}', ["ISC"]),
    ("Name: example License-Expression: EUPL-1.2 OR MIT", ["EUPL-1.2", "MIT"]),
    ("Licensed under the MIT License: see the file beside this one.", ["MIT"]),
    (
        "This font is licensed under the SIL Open Font License, Version 1.1.",
        ["OFL-1.1"],
    ),
    ("Driving licence: class B.", ["NOASSERTION"]),
    (COPYRIGHT_NOTICE + BSD_TEXT, ["BSD-2-Clause"]),
    (COPYRIGHT_NOTICE + BSD_TEXT + BSD_ENDORSEMENT_CLAUSE, ["BSD-3-Clause"]),
    (BSD_TEXT + BSD_ADVERTISING_CLAUSE + BSD_ENDORSEMENT_CLAUSE, ["BSD-4-Clause"]),
    (MIT_GRANT + MIT_CONDITION + MIT_DISCLAIMER, ["MIT"]),
    (MIT_GRANT + MIT_DISCLAIMER, ["MIT-0"]),
    (MIT_CONDITION + MIT_GRANT, ["NOASSERTION"]),
    (ISC + ISC_CONDITION, ["ISC"]),
    (ISC + ".", ["0BSD"]),
    (
        GNU_NOTICE_TEMPLATE.format("Lesser General", OR_LATER_CLAUSE),
        ["LGPL-2.1-or-later"],
    ),
    (
        GNU_NOTICE_TEMPLATE.format("General", "version 2 of the License"),
        ["GPL-2.0-only"],
    ),
    ("Distributed under AGPLv3+.", ["AGPL-3.0-or-later"]),
    ("Released under the GPL.", ["LicenseRef-GPL"]),
    (
        "This is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
    ),
    ('Licenced under the Apache Licence, Version 2.0 (the "Licence");', ["Apache-2.0"]),
    ("SPDX-License-Identifier: GPL-2.0-only OR MIT", ["GPL-2.0-only", "MIT"]),
    (
        "Available under a Creative Commons Attribution-ShareAlike 3.0 License.",
        ["CC-BY-SA-3.0"],
    ),
    (
        "Licensed under CC0. Licensed under the MIT license. Licensed under CC0.",
        ["CC0-1.0", "MIT"],
    ),
    (
        "This is free and unencumbered software released into the public domain.",
        ["Unlicense"],
    ),
    (COPYRIGHT_NOTICE, ["LicenseRef-All-Rights-Reserved"]),
    ("This file is not licensed under the MIT License.", ["NOASSERTION"]),
    (
        "It was previously distributed under the GPL. Now it is licensed under MIT.",
        ["MIT"],
    ),
    ("Er kam mit der Bahn. They studied at MIT under an Apache pilot.", []),
]


@pytest.mark.parametrize(
    ("text", "licenses"), LICENSE_CASES, ids=range(len(LICENSE_CASES))
)
@pytest.mark.parametrize("comment", ["", " * ", "# "])
def test_detects_licenses_regardless_of_line_wrapping_and_comment_prefix(
    text, licenses, comment
):
    wrapped = textwrap.indent(textwrap.fill(text, 50), comment)
    document = f"{generate_text(1, 30)}\n{wrapped}\n{generate_text(2, 30)}"
    assert match_rules(extract_sentence_identifiers(document)) == licenses


def test_keyword_filter_keeps_all_matches_and_edge_case_texts_have_no_license(spark):
    texts = [text for text, _ in LICENSE_CASES] + [
        f"{LONG_TEXT}\nRELEASED UNDER THE MIT LICENSE"
    ] * 2
    actual = [
        row.licenses
        for row in apply_text_function(spark, scan_licenses, texts + EDGE_CASE_TEXTS)
    ]
    assert actual == [licenses for _, licenses in LICENSE_CASES] + [["MIT"]] * 2 + [
        []
    ] * len(EDGE_CASE_TEXTS)
    assert apply_text_function(spark, scan_licenses, []) == []


def test_detects_licenses_in_sample_data(spark):
    license_by_phrase = {
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "General Public License, version 3": "GPL-3.0-only",
        "Apache License, Version 2.0": "Apache-2.0",
        "MIT License": "MIT",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    actual = index_by_doc_id(license_findings(spark, get_sample_dir("sf0.01")))
    assert {i: row.licenses for i, row in actual.items()} == {
        doc["doc_id"]: ",".join(
            spdx_id
            for phrase, spdx_id in license_by_phrase.items()
            if phrase in doc["text"]
        )
        for doc in sample()
    }
