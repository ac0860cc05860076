"""Sentence patterns and matching rules for identifying common licences.

Patterns are Java regular expressions over normalised sentences: lowercased, stripped of
punctuation, and with ``NORMALISATIONS`` applied. ``$1`` in a name refers to a capture group.
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """Maps a sequence of sentence IDs to a licence name."""

    license: str
    sentences: tuple[str, ...]


# Prefilter: every known sentence contains one of these, so other text can skip normalisation.
LICENSE_KEYWORDS = (
    "licen",
    "right",
    "permi",
    "warrant",
    "redistribut",
    "public",
    "commons",
    "advertising",
    "misrepresented",
    "under",
    "cc by",
    "cc-by",
    "cc0",
)

# (pattern, replacement) pairs that canonicalise licence names and versions, applied in order.
NORMALISATIONS = (
    (r"licence", "license"),
    (r"(?:gnu )?affero (?:general public license|gpl)", "agpl"),
    (r"(?:gnu )?(?:lesser|library) (?:general public license|gpl)", "lgpl"),
    (r"(?:gnu )?general public license", "gpl"),
    (r"mozilla public license", "mpl"),
    (r"eclipse public license", "epl"),
    (r"creative commons zero", "cc0"),
    (r"(?:creative commons|cc) (?:attribution|by)", "cc by"),
    (r"non ?commercial", "nc"),
    (r"share ?alike", "sa"),
    (r"no ?deriv(?:ative works|atives|s)", "nd"),
    (r"(?:\bversion |\bv ?|(?<=gpl)v?)(?=\d)", " "),
    (r" +(\d)(?![\w.]| clause)", " $1.0"),
    (r"  +", " "),
)

_GRANT = (
    r"(?:\b(?:licensed|released|distributed|available|published|provided|offered|covered|governed"
    r"|modify it|licenses this file|subject to the terms)\b|\blicense (?:identifier|is)\b"
    r"|^license\b).{0,100}?\b"
)
# Short names are ambiguous, so require the word "license" next to them.
_BY_SHORT_NAME = rf"(?:{_GRANT}|^(?:the )?)NAME license\b|(?:licensed under|license identifier|^license) NAME\b"
_VERSION = r"(?: license)? (\d\.\d)"
_GNU = r"([al]?gpl)\b"
_GNU_VERSION = r"(?: license| as published by.{0,50}?)?(?: either)? (\d\.\d)"

# Matches a negation and the rest of its sentence, which must not count as a licence grant.
NEGATION = r"\b(?:not|never|no longer)(?: be| been)? (?:licensed|released|available|covered)\b.*"

# Fallback for sentences that mention a licence but match no known pattern.
UNRECOGNISED = (
    r"\b(?:licensed under|under the terms of|license agreement|license identifier)\b"
)

# Patterns keyed by sentence ID, in the order the sentences appear in licence texts.
SENTENCE_PATTERNS = {
    "rights-reserved": r"\ball rights reserved\b",
    "mit-statement": _BY_SHORT_NAME.replace("NAME", "mit"),
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": r"copyright notice and this permission notice shall be included in all copies",
    "isc-statement": _BY_SHORT_NAME.replace("NAME", "isc"),
    "isc-grant": r"permission to use copy modify and(?: or)? distribute this software for any"
    r" purpose with or without fee",
    "isc-notice": r"copyright notice and this permission notice appear in all copies",
    "bsd-statement:$1": _GRANT
    + r"(?:bsd (?=\d clause)|(?=\d clause bsd))(\d) clause(?: bsd)?",
    "bsd-grant": r"redistribution and use in source and binary forms",
    "bsd-source": r"redistributions of source code must retain the",
    "bsd-binary": r"redistributions in binary form must reproduce the",
    "bsd-advertising": r"all advertising materials mentioning features or use of this software",
    "bsd-endorsement": r"promote products derived from this software without.{0,30}permi",
    "zlib-grant": r"permission is granted to anyone to use this software for any purpose",
    "zlib-origin": r"the origin of this software must not be misrepresented",
    "apache-statement:$1": rf"(?:{_GRANT}|^)apache(?: software)?{_VERSION}",
    "apache-statement": _GRANT + r"apache(?: software)? license(?! \d)",
    "mpl-statement:$1": rf"(?:{_GRANT}|^)mpl{_VERSION}",
    "epl-statement:$1": rf"(?:{_GRANT}|^)epl{_VERSION}",
    "gnu-statement:$1-$2": rf"(?:{_GRANT}|^){_GNU}{_GNU_VERSION}",
    "gnu-statement:$1": rf"{_GRANT}{_GNU}(?!{_GNU_VERSION})",
    "gnu-later": r"gpl.{0,100}?(?:\bor (?:at your option )?(?:any )?later\b|\d\+)",
    "cc-statement:$1": r"\bcc (by(?: nc)?(?: sa| nd)?(?: \d\.\d)?)\b",
    "cc0-statement": r"\bcc0\b",
    "unlicense-statement": rf"free and unencumbered software released into the|{_GRANT}unlicense\b",
    "public-domain": r"\b(?:is|are|released|placed|dedicated) (?:in|into|to) the public domain\b",
    "no-warranty": r"\bas is\b.{0,60}\bwarrant|\bwithout any warranty\b",
}

# Rules consume the sentences they match, so a longer licence must precede any shorter subset.
RULES = (
    LicenseRule(
        "BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising")
    ),
    LicenseRule(
        "BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement")
    ),
    LicenseRule("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    LicenseRule("BSD-$1-Clause", (r"bsd-statement:(\d)",)),
    LicenseRule("MIT", ("mit-grant", "mit-notice")),
    LicenseRule("MIT-0", ("mit-grant", "no-warranty")),
    LicenseRule("MIT", ("mit-statement",)),
    LicenseRule("ISC", ("isc-grant", "isc-notice")),
    LicenseRule("0BSD", ("isc-grant", "no-warranty")),
    LicenseRule("ISC", ("isc-statement",)),
    LicenseRule("Zlib", ("zlib-grant", "zlib-origin")),
    LicenseRule("Apache-$1", (r"apache-statement:(\S+)",)),
    LicenseRule("Apache", ("apache-statement",)),
    LicenseRule("MPL-$1", (r"mpl-statement:(\S+)",)),
    LicenseRule("EPL-$1", (r"epl-statement:(\S+)",)),
    LicenseRule("$1-or-later", (r"gnu-statement:(\S+\d)", "gnu-later")),
    LicenseRule("$1-only", (r"gnu-statement:(\S+\d)",)),
    LicenseRule("$1", (r"gnu-statement:(\S+)",)),
    LicenseRule("CC-$1", (r"cc-statement:(\S+)",)),
    LicenseRule("CC0-1.0", ("cc0-statement",)),
    LicenseRule("Unlicense", ("unlicense-statement", "public-domain")),
    LicenseRule("Unlicense", ("unlicense-statement",)),
    LicenseRule("Public-Domain", ("public-domain",)),
)

# Licence-name pattern for each category of terms, ordered from most to least restrictive.
TERMS = {
    "reserved": "^All-Rights-Reserved$",
    "unknown": "^Unknown$",
    "restricted": "^CC-.*-N[CD]",
    "copyleft": "GPL|^MPL|^EPL|^CC-.*-SA",
    "permissive": "",
}
