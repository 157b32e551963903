"""Sentence patterns for well-known licences, and the rules that map sentence sequences to licences.

Patterns are matched against normalised sentences: lower case, "license" spelled with an s, "+" replaced by "or later",
and all punctuation collapsed to a single space, except the dot in a version number.
"""

from __future__ import annotations

from typing import NamedTuple

# Ordered from most to least restrictive.
CATEGORIES = ("restricted", "copyleft", "permissive", "public_domain")


class LicenseRule(NamedTuple):
    """Maps consecutive ``sentences`` to a ``license``, named by its SPDX identifier where one exists."""

    license: str
    category: str
    sentences: tuple[str, ...]


# Require grant wording, so that mere mentions of a licence and "not licensed under" do not match.
_GRANT_PATTERN = (
    r"(?:(?<!not )\b(?:licensed|released|distributed|published|provided|available|modify it) under"
    r"|subject to the terms of|governed by|spdx license identifier|^license)\b.{0,80}?\b"
)
_VERSION_PATTERN = r"(?: license| [al]?gpl)?(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?"

# Licences granted by name: (SPDX identifier, category, name pattern).
_NAMED_LICENSES = (
    ("MIT", "permissive", "mit"),
    ("Apache-2.0", "permissive", rf"apache(?: software)?{_VERSION_PATTERN}2"),
    (
        "BSD-3-Clause",
        "permissive",
        "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    ),
    ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("ISC", "permissive", "isc"),
    ("Zlib", "permissive", "zlib"),
    ("BSL-1.0", "permissive", r"(?:boost software license|bsl 1\.0)"),
    ("MPL-2.0", "copyleft", rf"(?:mozilla public|mpl){_VERSION_PATTERN}2"),
    ("EPL-2.0", "copyleft", rf"(?:eclipse public|epl){_VERSION_PATTERN}2"),
    ("CC0-1.0", "public_domain", "(?:cc0|creative commons zero)"),
    ("Unlicense", "public_domain", "unlicense"),
)
# GNU licences: (short name, name pattern, versions).
_GNU_LICENSES = (
    ("AGPL", "(?:affero general public|agpl)", ("3.0",)),
    ("LGPL", "(?:(?:lesser|library) general public|lgpl)", ("2.0", "2.1", "3.0")),
    ("GPL", "(?<!affero |lesser |library )(?:general public|gpl)", ("2.0", "3.0")),
    ("GFDL", "(?:free documentation|gfdl)", ("1.2", "1.3")),
)
# Creative Commons licence categories, term patterns and versions.
_CC_CATEGORIES = {
    "BY-NC-ND": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC": "restricted",
    "BY-ND": "restricted",
    "BY-SA": "copyleft",
    "BY": "permissive",
}
_CC_TERM_PATTERNS = {
    "BY": "by|attribution",
    "NC": "nc|non ?commercial",
    "ND": r"nd|no ?deriv\w+",
    "SA": "sa|share ?alike",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# Clauses of licences that are usually quoted in full, plus notices that do not grant a licence.
_CLAUSE_PATTERNS = {
    "mit_permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice.{0,40} shall be included in all copies",
    "bsd_permission": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "isc_permission": "to use copy modify and(?: or)? distribute this software for any purpose with or without fee",
    "zlib_permission": "permission is granted to anyone to use this software for any purpose including commercial",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "unlicense_release": "free and unencumbered software released into the public domain",
    "public_domain": "(?<!not )(?:dedicated to|placed in|(?<!software )released into|work is in) the public domain",
    "no_warranty": "provided.{0,60} as is|on an as is basis|without any warranty",
    "copyright": r"\bcopyright (?:copyright )?\d{4}",
    "all_rights_reserved": "all rights reserved",
}
_CLAUSE_RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        ("bsd_permission", "bsd_source", "bsd_binary", "bsd_advertising"),
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        ("bsd_permission", "bsd_source", "bsd_binary", "bsd_endorsement"),
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", ("bsd_permission", "bsd_source", "bsd_binary")
    ),
    LicenseRule("MIT", "permissive", ("mit_permission", "mit_notice")),
    LicenseRule("MIT-0", "permissive", ("mit_permission", "no_warranty")),
    LicenseRule("ISC", "permissive", ("isc_permission",)),
    LicenseRule("Zlib", "permissive", ("zlib_permission", "zlib_origin")),
    LicenseRule("Unlicense", "public_domain", ("unlicense_release",)),
    LicenseRule("LicenseRef-public-domain", "public_domain", ("public_domain",)),
)


def _version_number_pattern(version: str) -> str:
    """Return a regex for a version number, treating a trailing ".0" as optional."""
    major, minor = version.split(".")
    return rf"{major}(?:\.0)?(?![.\d])" if minor == "0" else rf"{major}\.{minor}"


def _build_catalogue() -> tuple[dict[str, str], tuple[LicenseRule, ...]]:
    patterns, rules = {}, list(_CLAUSE_RULES)

    def register_grant(name: str, name_pattern: str) -> str:
        patterns[f"grant_{name}"] = rf"{_GRANT_PATTERN}{name_pattern}\b"
        return f"grant_{name}"

    for name, category, name_pattern in _NAMED_LICENSES:
        rules.append(LicenseRule(name, category, (register_grant(name, name_pattern),)))
    for family, name_pattern, versions in _GNU_LICENSES:
        for version in versions:
            grant_id = register_grant(
                f"{family}-{version}",
                name_pattern + _VERSION_PATTERN + _version_number_pattern(version),
            )
            rules.append(
                LicenseRule(
                    f"{family}-{version}-or-later", "copyleft", (grant_id, "or_later")
                )
            )
            rules.append(
                LicenseRule(f"{family}-{version}-only", "copyleft", (grant_id,))
            )
        rules.append(
            LicenseRule(
                f"LicenseRef-{family}",
                "copyleft",
                (register_grant(family, rf"{name_pattern}(?!{_VERSION_PATTERN}\d)"),),
            )
        )
    any_term_pattern = "|".join(_CC_TERM_PATTERNS[term] for term in ("NC", "ND", "SA"))
    for terms, category in _CC_CATEGORIES.items():
        name_pattern = " ".join(
            f"(?:{_CC_TERM_PATTERNS[term]})" for term in terms.split("-")
        )
        grant_id = register_grant(
            f"CC-{terms}",
            rf"(?:cc|creative commons) {name_pattern}(?! (?:{any_term_pattern})\b)",
        )
        rules += [
            LicenseRule(f"CC-{terms}-{version}", category, (grant_id, f"cc_{version}"))
            for version in _CC_VERSIONS
        ]
        rules.append(LicenseRule(f"LicenseRef-CC-{terms}", category, (grant_id,)))

    # These qualify a grant in the same sentence, so they are listed after all grants.
    patterns["or_later"] = (
        r"\d (?:or later|(?:of the license )?or (?:at your option )?any later version)"
    )
    for version in _CC_VERSIONS:
        patterns[f"cc_{version}"] = (
            rf"\b(?:cc|creative commons) [a-z ]+ {_version_number_pattern(version)}"
        )
    return patterns | _CLAUSE_PATTERNS, tuple(rules)


# Rules are applied in order, and each consumes the sentences it matches.
SENTENCES, RULES = _build_catalogue()
# Open licences often start with this notice, so it is only a fallback for when no other rule matches.
ALL_RIGHTS_RESERVED_RULE = LicenseRule(
    "LicenseRef-all-rights-reserved", "restricted", ("all_rights_reserved",)
)
# Case-insensitive prefilter: only sentences containing one of these keywords are scanned.
LEGAL_KEYWORD_PATTERN = (
    r"licen[cs]|copyright|©|rights\W+reserved|permission\W|redistribut|warrant[yi]|public\W+domain|this\W+software"
    r"|(?:released|distributed|published|provided|available)\W+under"
)
