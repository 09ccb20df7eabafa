"""Patterns for known license sentences, and rules that map sentence sequences to licenses.

Patterns are matched against normalized sentences: lowercased, with punctuation collapsed to single
spaces and "licence" replaced by "license". Licenses use their SPDX identifiers where available.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseRule:
    """Consecutive sentence ids that declare a license. ``a|b`` matches either; ``a?`` is optional."""

    license: str
    category: str
    sequence: str
    fallback: bool = False

    def pattern(self) -> str:
        """Return the sequence as a regular expression over sentence ids in angle brackets."""
        tokens = self.sequence.split()
        return "".join(
            f"(?:<(?:{token.rstrip('?')})>){'?' * token.endswith('?')}"
            for token in tokens
        )


# Prefilter: every known sentence contains one of these, so all others can skip regex matching.
LICENSE_KEYWORDS = (
    "licen",
    "right",
    "under",
    "subject",
    "governed",
    "permission",
    "redistribut",
    "warrant",
    "advertising",
    "domain",
)

_GRANT = (
    r"\b(?<!not )(?<!never )(?<!no longer )"
    r"(?:(?:licensed|released|distributed|published|available|provided|modify it) under"
    r"|license identifier|subject to|governed by)"
    r"(?: the terms(?: and conditions)? of)?(?: the| an?)? "
)
_VERSION = r"(?: as published by the free software foundation)?(?: either)?(?: version | ?v ?| )"

# Name pattern and versions of each GNU license family.
_GNU_LICENSES = {
    "AGPL": (r"(?:gnu )?(?:affero general public license|agpl)(?: agpl)?", ("3.0",)),
    "GPL": (r"(?:gnu )?(?:general public license|gpl)(?: gpl)?", ("3.0", "2.0")),
    "LGPL": (
        r"(?:gnu )?(?:(?:lesser|library) general public license|lgpl)(?: lgpl)?",
        ("3.0", "2.1", "2.0"),
    ),
}
_GNU_VERSIONS = {"3.0": r"3\b", "2.1": r"2 1\b", "2.0": r"2\b(?! 1\b)"}

# Creative Commons license terms, abbreviated or spelled out, and the combinations in use.
_CC_TERMS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
    "SA": "(?:sa|share ?alike)",
}
_CC_CATEGORIES = {
    "BY-NC-ND": "non_commercial",
    "BY-NC-SA": "non_commercial",
    "BY-NC": "non_commercial",
    "BY-ND": "no_derivatives",
    "BY-SA": "copyleft",
    "BY": "permissive",
}
_CC_VERSIONS = {"-4.0": r" 4 0\b", "-3.0": r" 3 0\b", "": r"\b(?! [34] 0\b)"}


def _creative_commons_pattern(terms: str) -> str:
    required_terms = " ".join(_CC_TERMS[term] for term in terms.split("-"))
    any_term = "|".join(_CC_TERMS.values())
    return rf"(?:cc|creative commons) {required_terms}(?! (?:{any_term})\b)"


# Category and name pattern of each license one sentence can grant by name, most restrictive first.
_NAMED_LICENSES = {
    **{
        f"CC-{terms}{version}": (
            category,
            _creative_commons_pattern(terms) + version_pattern,
        )
        for terms, category in _CC_CATEGORIES.items()
        for version, version_pattern in _CC_VERSIONS.items()
    },
    **{
        f"{family}-{version}": (
            "copyleft",
            name_pattern + _VERSION + _GNU_VERSIONS[version],
        )
        for family, (name_pattern, versions) in _GNU_LICENSES.items()
        for version in versions
    },
    **{
        family: ("copyleft", rf"(?>{name_pattern})\b(?!{_VERSION}[23]\b)")
        for family, (name_pattern, _) in _GNU_LICENSES.items()
    },
    "MPL-2.0": ("copyleft", rf"(?:mozilla public license|mpl){_VERSION}2\b"),
    "EPL-2.0": ("copyleft", rf"(?:eclipse public license|epl){_VERSION}2\b"),
    "Apache-2.0": ("permissive", rf"apache(?: software)?(?: license)?{_VERSION}2\b"),
    "BSD-3-Clause": ("permissive", r"(?:bsd 3 clause|3 clause bsd|new bsd)\b"),
    "BSD-2-Clause": ("permissive", r"(?:bsd 2 clause|2 clause bsd|simplified bsd)\b"),
    "MIT": ("permissive", r"(?:(?<=identifier )mit\b|mit(?: license\b|$))"),
    "ISC": ("permissive", r"isc\b"),
    "CC0-1.0": ("public_domain", r"(?:cc0|creative commons (?:zero|cc0))\b"),
    "Unlicense": ("public_domain", r"unlicense\b"),
}

# Distinctive phrases from full license texts, plus a grant pattern for each named license.
SENTENCE_PATTERNS = {
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"above copyright notice and this permission notice shall be included",
    "isc_grant": r"permission to use copy modify and(?: or)? distribute this software for any"
    r" purpose",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification",
    "bsd_source": r"redistributions of source code must retain the above copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software",
    "bsd_endorsement": r"to endorse or promote products derived from this software without specific"
    r" prior written permission",
    "unencumbered": r"free and unencumbered software released into the public domain",
    "public_domain": r"(?<!not )(?:dedicated to|placed in(?:to)?|is in) the public domain",
    "as_is": r"provided (?:by .{0,80} )?as is .{0,60}warrant",
    "rights_reserved": r"\ball rights reserved\b",
    **{
        f"grant_{name}": _GRANT + name_pattern
        for name, (_, name_pattern) in _NAMED_LICENSES.items()
    },
}

_CATEGORY_ORDER = (
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "permissive",
    "public_domain",
)
# Clause numbers are split into separate sentences, hence the optional prose between clauses.
_BSD_2 = "bsd_grant prose? bsd_source prose? bsd_binary"

RULES = (
    *sorted(
        (
            LicenseRule(name, category, f"grant_{name}")
            for name, (category, _) in _NAMED_LICENSES.items()
        ),
        key=lambda rule: _CATEGORY_ORDER.index(rule.category),
    ),
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD_2} prose? bsd_advertising prose? bsd_endorsement",
    ),
    LicenseRule("BSD-3-Clause", "permissive", f"{_BSD_2} prose? bsd_endorsement"),
    LicenseRule("BSD-2-Clause", "permissive", _BSD_2),
    LicenseRule("MIT", "permissive", "mit_grant prose? mit_notice"),
    LicenseRule("MIT-0", "permissive", "mit_grant prose? as_is"),
    LicenseRule("ISC", "permissive", "isc_grant prose? as_is"),
    LicenseRule("Unlicense", "public_domain", "unencumbered"),
    LicenseRule("Public-Domain", "public_domain", "public_domain"),
    # This phrase often precedes an open license, so it applies only when no other rule matches.
    LicenseRule("All-Rights-Reserved", "proprietary", "rights_reserved", fallback=True),
)
