"""Sentence patterns from license texts and notices, and the rules that map sequences of them to licenses.

Patterns match normalised sentences: lower case, American spelling, single spaces, and no punctuation
except the dots in version numbers. A pattern's named groups fill the placeholders in a rule's license name.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A rule that identifies `license` when its `sentences` appear consecutively."""

    license: str
    sentences: tuple[str, ...]


# Every text that matches a sentence pattern contains one of these keywords.
PREFILTER_PATTERN = "licen[cs]|copyright|©|permission|redistribut|rights|warrant|software|domain|under|endorse|advertising"

_LICENSED_UNDER_PATTERN = (
    r"(?<!not )(?<!never )(?<!longer )(?:licensed|released|distributed|published|available|provided) under "
    r"(?:the terms of )?(?:the |an? )?"
)
_VERSION_PATTERN = r"(?: license)? ?(?:version |v ?)?(?P<version>\d(?:\.\d)?)"
_GNU_PATTERN = (
    r"(?:gnu )?(?P<family>(?:lesser |library |affero )?general public license|[la]?gpl)"
    r"(?: as published by the free software foundation)?(?: either)?"
    rf"(?:{_VERSION_PATTERN}(?: of the license)?(?P<later> or (?:at your option )?(?:any )?later)?)?"
)
_CC_TERMS_PATTERN = (
    r"(?: (?:nc|nd|sa|non ?commercial|no ?deriv(?:ative)?s|share ?alike))*"
)

# Phrases from license texts, their standard notices, and common references to them.
SENTENCE_PATTERNS = {
    "AllRightsReserved": "all rights reserved",
    "Copyright": r"copyright (?:c )?\d{4}",
    "MitGrant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "MitNotice": "the above copyright notice and this permission notice shall be included in all copies",
    "AsIs": r"(?:the|this) software is provided (?:by (?:\w+ ){1,12})?as is",
    "IscGrant": "permission to use copy modify and (?:or )?distribute this software for any purpose",
    "BsdGrant": "redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": "redistributions of source code must retain the above copyright notice",
    "BsdBinary": "redistributions in binary form must reproduce the above copyright notice",
    "BsdAdvertising": "all advertising materials mentioning features or use of this software must display",
    "BsdEndorsement": "be used to endorse or promote products derived from this software",
    "ApacheCompliance": "you may not use this file except in compliance with the license",
    "ApacheTitle": "apache license version (?P<version>2.0) january 2004",
    "GnuGrant": f"you can redistribute it and or modify it under the terms of the {_GNU_PATTERN}",
    "GnuWarranty": "is distributed in the hope that it will be useful but without any warranty",
    "MozillaNotice": f"subject to the terms of the mozilla public{_VERSION_PATTERN}",
    "UnlicenseGrant": "this is free and unencumbered software released into the public domain",
    "PublicDomain": "(?<!not )(?:released|dedicated|placed) (?:in|to|into) the public domain",
    "SeeMit": f"{_LICENSED_UNDER_PATTERN}mit",
    "SeeIsc": f"{_LICENSED_UNDER_PATTERN}isc",
    "SeeBsd": rf"{_LICENSED_UNDER_PATTERN}(?=bsd|\d clause bsd)(?:bsd )?(?P<clauses>[234]) clause",
    "SeeApache": f"{_LICENSED_UNDER_PATTERN}apache(?: software)?(?:{_VERSION_PATTERN}| license)",
    "SeeGnu": f"{_LICENSED_UNDER_PATTERN}{_GNU_PATTERN}",
    "SeeMozilla": f"{_LICENSED_UNDER_PATTERN}(?:mozilla public|mpl)(?:{_VERSION_PATTERN}| license)",
    "SeeCcZero": f"{_LICENSED_UNDER_PATTERN}(?:cc0|creative commons (?:cc0|zero))",
    "SeeCc": f"{_LICENSED_UNDER_PATTERN}(?:cc by|creative commons attribution)(?P<terms>{_CC_TERMS_PATTERN})(?:{_VERSION_PATTERN})?",
}

# Names are SPDX identifiers where available. The first matching rule consumes its sentences, so longer rules go first.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        ("BsdGrant", "BsdSource", "BsdBinary", "BsdAdvertising", "BsdEndorsement"),
    ),
    LicenseRule(
        "BSD-3-Clause", ("BsdGrant", "BsdSource", "BsdBinary", "BsdEndorsement")
    ),
    LicenseRule("BSD-2-Clause", ("BsdGrant", "BsdSource", "BsdBinary", "AsIs")),
    LicenseRule("MIT", ("MitGrant", "MitNotice", "AsIs")),
    LicenseRule("MIT-0", ("MitGrant", "AsIs")),
    LicenseRule("ISC", ("IscGrant", "AsIs")),
    LicenseRule("Apache{version}", ("SeeApache", "ApacheCompliance")),
    LicenseRule("{family}{version}{later}", ("GnuGrant", "GnuWarranty")),
    LicenseRule("{family}{version}{later}", ("GnuGrant",)),
    LicenseRule("Apache{version}", ("ApacheTitle",)),
    LicenseRule("MPL{version}", ("MozillaNotice",)),
    LicenseRule("Unlicense", ("UnlicenseGrant",)),
    LicenseRule("{expression}", ("SpdxTag",)),
    LicenseRule("MIT", ("SeeMit",)),
    LicenseRule("ISC", ("SeeIsc",)),
    LicenseRule("BSD-{clauses}-Clause", ("SeeBsd",)),
    LicenseRule("Apache{version}", ("SeeApache",)),
    LicenseRule("{family}{version}{later}", ("SeeGnu",)),
    LicenseRule("MPL{version}", ("SeeMozilla",)),
    LicenseRule("CC0-1.0", ("SeeCcZero",)),
    LicenseRule("CC-BY{terms}{version}", ("SeeCc",)),
    LicenseRule("LicenseRef-Public-Domain", ("PublicDomain",)),
)

# Fallback for a text that says "all rights reserved" and grants no license.
ALL_RIGHTS_RESERVED_RULE = LicenseRule(
    "LicenseRef-All-Rights-Reserved", ("AllRightsReserved",)
)


def format_license_name(rule: LicenseRule, details: dict[str, str]) -> str:
    """Fill in the rule's license name template with the `details` captured from its sentences."""
    version, family, terms = (
        details.get(name, "") for name in ("version", "family", "terms")
    )
    words = terms.replace("non ", "non").replace("no ", "no").split()
    cc_prefixes = {
        "-NC": ("nc", "noncommercial"),
        "-ND": ("nd", "noderiv"),
        "-SA": ("sa", "share"),
    }
    return rule.license.format_map(
        details
        | {
            "version": version and f"-{float(version)}",
            "family": {"l": "LGPL", "a": "AGPL"}.get(family[:1], "GPL"),
            "later": version and ("-or-later" if "later" in details else "-only"),
            "terms": "".join(
                code
                for code, prefixes in cc_prefixes.items()
                if any(w.startswith(prefixes) for w in words)
            ),
        }
    )
