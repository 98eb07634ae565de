"""Sentence patterns and matching rules for the licence scanner.

Patterns match normalised sentences: lower case, American spelling, single spaces between words,
and no punctuation except the dots in numbers. Licences are named by their SPDX identifiers.
"""

# Prefilter: every known sentence contains one of these keywords, so other sentences are skipped.
KEYWORD_PATTERN = (
    "licen[cs]|copyright|©|warrant|distribut|permission|reserved|liable|domain|advertising|released"
    "|under"
)

# Maps spelling variants to the canonical form used in the patterns.
SYNONYMS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "acknowledgement": "acknowledgment",
    "v": "version",
    "ver": "version",
    "©": "copyright",
}

_ANY_WORDS_PATTERN = r"(?: \S+){0,12}?"

# Titles of the full GNU licence texts: name, version and date.
_GNU_TITLES = {
    "GPL-1.0-only": "gnu general public license version 1 february 1989",
    "GPL-2.0-only": "gnu general public license version 2 june 1991",
    "GPL-3.0-only": "gnu general public license version 3 29 june 2007",
    "LGPL-2.0-only": "gnu library general public license version 2 june 1991",
    "LGPL-2.1-only": r"gnu lesser general public license version 2\.1 february 1999",
    "LGPL-3.0-only": "gnu lesser general public license version 3 29 june 2007",
    "AGPL-3.0-only": "gnu affero general public license version 3 19 november 2007",
}

# Key phrases from full licence texts and standard headers, keyed by sentence identifier.
SENTENCE_PATTERNS = {
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy of"
    f"{_ANY_WORDS_PATTERN} to deal in the \\S+ without restriction",
    "mit_condition": f"the above copyright notice and this permission notice{_ANY_WORDS_PATTERN} shall be"
    " included in all copies",
    "mit_disclaimer": "is provided as is without warranty of any kind",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification"
    " are permitted",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must"
    " display the following acknowledgment",
    "bsd_endorsement": "be used to endorse or promote products derived from this software without"
    " specific prior written permission",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any"
    " purpose with or without fee is hereby granted",
    "isc_condition": "provided that the above copyright notice and this permission notice appear"
    " in all copies",
    "zlib_disclaimer": "is provided as is without any express or implied warranty",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose including"
    " commercial applications",
    "boost_grant": "permission is hereby granted free of charge to any person or organization"
    " obtaining a copy of the software and accompanying documentation",
    "unlicense_grant": "this is free and unencumbered software released into the public domain",
    "artistic_intent": "the intent of this document is to state the conditions under which a"
    " package may be copied",
    "psf_agreement": "this license agreement is between the python software foundation",
    "psf_grant": "psf hereby grants licensee a nonexclusive royalty free world wide license",
    "psf_compatibility": "combine python with other software that is released under the gpl",
    "apache_title": r"apache license version 2\.0 january 2004",
    "apache_terms": "terms and conditions for use reproduction and distribution",
    "apache_compliance": "you may not use this file except in compliance with the license",
    "apache_copy": "you may obtain a copy of the license at",
    "mpl_copy": "if a copy of the mpl was not distributed with this file",
    **{f"title:{license_id}": title for license_id, title in _GNU_TITLES.items()},
    "gnu_verbatim": "everyone is permitted to copy and distribute verbatim copies of this license",
    "gnu_disclaimer": "is distributed in the hope that it will be useful but without any warranty",
    "public_domain": "(?<!not )(?:is|placed|released|dedicated) (?:in|into|to) the public domain",
    "rights_reserved": "all rights reserved",
}


def _build_version_pattern(version: str) -> str:
    """Return a regex for a version number, with an optional "version" prefix and ``.0`` suffix."""
    escaped_version = version.removesuffix(".0").replace(".", r"\.")
    return rf"(?:version )?{escaped_version}(?:\.0)?"


def _build_gnu_name_patterns() -> dict[str, str]:
    families = {
        "AGPL": ("(?:affero general public license|agpl)", ["3.0"]),
        "LGPL": (
            "(?:(?:lesser|library) general public license|lgpl)",
            ["2.0", "2.1", "3.0"],
        ),
        "GPL": ("(?:general public license|gpl)", ["1.0", "2.0", "3.0"]),
        "GFDL": ("(?:free documentation license|gfdl)", ["1.1", "1.2", "1.3"]),
    }
    publisher_clause = "(?: as published by the free software foundation)?(?: either)?"
    or_later_clause = "(?: of the license)? or(?: at your option)?(?: any)? later"
    patterns = {}
    for family, (title, versions) in families.items():
        for version in versions:
            pattern = (
                f"(?:gnu )?{title}{publisher_clause} {_build_version_pattern(version)}"
            )
            patterns[f"{family}-{version}-or-later"] = pattern + or_later_clause
            patterns[f"{family}-{version}-only"] = pattern
        patterns[f"LicenseRef-{family}"] = f"(?:gnu )?{title}"
    return patterns


def _build_creative_commons_name_patterns() -> dict[str, str]:
    terms = {
        "BY": "(?:by|attribution)",
        "NC": "(?:nc|non ?commercial)",
        "SA": "(?:sa|share ?alike)",
        "ND": "(?:nd|no ?deriv(?:s|atives|ative works))",
    }
    patterns = {}
    for variant in ("BY-NC-ND", "BY-NC-SA", "BY-NC", "BY-ND", "BY-SA", "BY"):
        title = " ".join(
            ["(?:cc|creative commons)", *(terms[t] for t in variant.split("-"))]
        )
        for version in ("2.0", "2.5", "3.0", "4.0"):
            patterns[f"CC-{variant}-{version}"] = (
                f"{title}(?: license)? {_build_version_pattern(version)}"
            )
        patterns[f"LicenseRef-CC-{variant}"] = title
    return patterns


# Licence names as they appear in notices. Order matters: more specific patterns come first.
LICENSE_NAME_PATTERNS = {
    "MIT-0": "mit (?:0|no attribution)",
    "MIT": "(?:mit|expat)",
    "Apache-1.1": f"apache(?: software)?(?: license)? {_build_version_pattern('1.1')}",
    "Apache-2.0": f"apache(?: software)?(?: license)? {_build_version_pattern('2.0')}",
    "BSD-2-Clause": "(?:bsd 2 clause|(?:2 clause|simplified) bsd)",
    "BSD-3-Clause": "(?:bsd 3 clause|(?:3 clause|new|modified) bsd)",
    "BSD-4-Clause": "(?:bsd 4 clause|(?:4 clause|original) bsd)",
    "LicenseRef-BSD": "bsd",
    "0BSD": "0 bsd",
    "ISC": "isc",
    "Zlib": "zlib",
    "Unlicense": "unlicense",
    "BSL-1.0": f"(?:boost software license|bsl) {_build_version_pattern('1.0')}",
    "MPL-1.1": f"(?:mozilla public license|mpl) {_build_version_pattern('1.1')}",
    "MPL-2.0": f"(?:mozilla public license|mpl) {_build_version_pattern('2.0')}",
    "EPL-1.0": f"(?:eclipse public license|epl) {_build_version_pattern('1.0')}",
    "EPL-2.0": f"(?:eclipse public license|epl) {_build_version_pattern('2.0')}",
    "CDDL-1.0": f"(?:common development and distribution license|cddl) {_build_version_pattern('1.0')}",
    "CDDL-1.1": f"(?:common development and distribution license|cddl) {_build_version_pattern('1.1')}",
    "EUPL-1.1": f"(?:european union public license|eupl) {_build_version_pattern('1.1')}",
    "EUPL-1.2": f"(?:european union public license|eupl) {_build_version_pattern('1.2')}",
    "Artistic-2.0": f"artistic(?: license)? {_build_version_pattern('2.0')}",
    "PSF-2.0": f"(?:python software foundation|psf)(?: license)? {_build_version_pattern('2.0')}",
    "OFL-1.1": f"(?:sil )?(?:open font license|ofl) {_build_version_pattern('1.1')}",
    "ODbL-1.0": "(?:(?:open data commons )?open database license|odbl)",
    "CC0-1.0": "(?:cc 0|creative commons (?:zero|cc 0))",
    **_build_gnu_name_patterns(),
    **_build_creative_commons_name_patterns(),
}

# Phrases that mark a sentence as a licence notice when followed by a licence name.
NOTICE_PREFIX_PATTERN = (
    "(?:(?<!not )(?<!never )(?<!longer )(?<!previously )(?<!formerly )"
    "(?:licensed|released|distributed|published|available|provided|modify (?:it|this \\S+))"
    "(?: to you)? under(?: the terms(?: and conditions)? of)?"
    "|licenses this file to you under|subject to the terms of|this file (?:is|are) subject to"
    "|use of this source code is governed by|spdx license identifier)"
)

# Each rule pairs a licence with a sequence of sentence identifiers. The first matching rule applies.
LICENSE_RULES = [
    ("BSD-4-Clause", ("bsd_grant", "bsd_source", "bsd_binary", "bsd_advertising")),
    ("BSD-3-Clause", ("bsd_grant", "bsd_source", "bsd_binary", "bsd_endorsement")),
    ("BSD-2-Clause", ("bsd_grant", "bsd_source", "bsd_binary")),
    ("MIT", ("mit_grant", "mit_condition")),
    ("MIT-0", ("mit_grant", "mit_disclaimer")),
    ("ISC", ("isc_grant", "isc_condition")),
    ("0BSD", ("isc_grant",)),
    ("Zlib", ("zlib_disclaimer", "unknown", "zlib_grant")),
    ("Zlib", ("zlib_disclaimer", "zlib_grant")),
    ("BSL-1.0", ("boost_grant",)),
    ("Unlicense", ("unlicense_grant",)),
    ("Apache-2.0", ("notice:Apache-2.0", "apache_compliance", "apache_copy")),
    ("Apache-2.0", ("apache_title", "apache_terms")),
    ("Artistic-1.0", ("artistic_intent",)),
    ("PSF-2.0", ("psf_agreement", "psf_grant")),
    *(
        (license_id, (f"title:{license_id}", "gnu_verbatim"))
        for license_id in _GNU_TITLES
    ),
    ("MPL-2.0", ("notice:MPL-2.0", "mpl_copy")),
    *((license_id, (f"notice:{license_id}",)) for license_id in LICENSE_NAME_PATTERNS),
    ("LicenseRef-Public-Domain", ("public_domain",)),
]
